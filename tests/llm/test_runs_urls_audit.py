"""Periodic runs, URL filtering and the filter audit against brute-force versions, on made-up rows."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np
import pytest

from benthica.llm import audit, runs, urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _runs(words: list[str], least: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, found by trying each period at each place."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for at in range(len(words) - period + 1):
            same = at < len(words) - period and words[at] == words[at + period]
            if same and start is None:
                start = at
            elif not same and start is not None:
                if at + period - start >= max(least, 2 * period):
                    found.setdefault((start, at + period), period)
                start = None
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _repetitive_texts() -> list[str | None]:
    rng = random.Random(3)
    texts: list[str | None] = [None, "", " \n\t", "ha " * 40, "é ß " * 9, "a b c d e f " * 2, "a b c d e f " + "a b c d e"]
    for _ in range(150):
        words = [f"w{rng.randrange(rng.choice([2, 3, 40]))}" for _ in range(rng.randrange(150))]
        if words and rng.random() < 0.7:
            start = rng.randrange(len(words))
            period = rng.randint(1, max(1, (len(words) - start) // 2))
            words[start:] = [words[start + i % period] for i in range(len(words) - start)]
        texts.append(rng.choice([" ", "\n", "  \v"]).join(words))
    return texts


def test_runs(spark):
    texts = _repetitive_texts()
    rows = [(i if i % 9 else None, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = {r.doc_id: r for r in runs.find_runs(docs).collect() if r.doc_id is not None}
    assert runs.find_runs(docs).count() == len(texts)
    for i, text in enumerate(texts):
        if i % 9 == 0:
            continue
        words = WORD.findall(text or "")
        expected = _runs(words, 12)
        gone = {k for start, length, period in expected for k in range(start + period, start + length)}
        assert found[i].n_words == len(words)
        assert [tuple(r) for r in found[i].runs] == expected
        assert found[i].collapsed_text == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert runs.find_runs(docs.limit(0)).count() == 0


def test_run_digests_pick_the_longest_run(spark):
    words = ["a", "b"] * 8 + ["."] + ["c", "d"] * 8  # made up: two runs of equal length
    row = runs.run_digests(runs.find_runs(spark.createDataFrame([(1, " ".join(words)), (2, "a")], "doc_id long, text string"))) \
        .orderBy("doc_id").collect()
    assert row[0][2:7] == (2, 0, 16, 2, 8000) and row[1][2:7] == (0, None, None, None, None)
    assert row[1].runs_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"  # of no bytes


def test_transform_round_trip_and_long_run():
    values = np.random.default_rng(1).integers(0, runs.PRIME, (3, 64))
    assert (runs.restore(runs.transform(values)) == values).all()
    words = np.arange(60_000) % 20_000
    assert runs.word_runs(words, np.array([0, len(words)]), 12).tolist() == [[0, 60_000, 20_000]]


URLS = ["http://A.example.org/es/1?x", "https://example.org/en/12", "https://notexample.org/en/12", "http://x.com/fr/", "http://x.com/de/a#b",
        "http://x.com", "http://x.com?/de/", "no scheme", None, "", "http://shop.co.uk:80/a", "a\nb://Q.net/p q"]
RULES = [urls.Rule("allow", "org"), urls.Rule("block", "example.org", "/es/"), urls.Rule("block", "example.org", "/en/1"),
         urls.Rule("block", "com", "/de/")]


def test_url_parts_and_rules(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")
    found = {r.page_id: r[1:] for r in urls.judge_urls(pages, spark.createDataFrame([], "page_id long, good boolean"), RULES).collect()}
    assert list(map(found.get, range(len(URLS)))) == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"),
        ("notexample.org", "/en/12", "org/", "allow"), ("x.com", "/fr/", None, "allow"), ("x.com", "/de/a", "com/de/", "block"),
        ("x.com", "", None, "allow"), ("x.com", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("shop.co.uk:80", "/a", None, "allow"), ("q.net", "/p q", None, "allow")]
    assert urls.judge_urls(pages.limit(0), spark.createDataFrame([], "page_id long, good boolean"), RULES).count() == 0


def test_registered_domains(spark):
    rows = spark.createDataFrame([("a.b.example.com:8080",), ("x.shop.co.uk",), ("localhost",), ("",)], "host string")
    assert [tuple(r) for r in rows.select(*urls.domain_and_suffix(rows["host"])).collect()] == [
        ("example.com", "com"), ("shop.co.uk", "co.uk"), ("localhost", "localhost"), ("", "")]


def test_reputation_shrinks_towards_the_domain(spark):
    """Made-up hosts: a bad domain condemns its new host, and a good domain excuses one bad page but not very many."""
    good = [(f"h{i}.good.net", k % 10 != 0) for i in range(20) for k in range(30)]
    bad = [(f"h{i}.bad.net", k % 10 == 0) for i in range(20) for k in range(30)]
    outcomes = good + bad + [("new.bad.net", None), ("new.good.net", False), ("lost.good.net", None)]
    hosts = {r.host: r for r in urls.host_reputations(spark.createDataFrame(outcomes, "host string, good boolean")).collect()}
    assert len(hosts) == 43 and hosts["h0.good.net"].pages == 30
    assert hosts["new.good.net"].upper > 0.5 and hosts["lost.good.net"].share > hosts["new.good.net"].share > 0.5
    pages = spark.createDataFrame([(k, f"http://{host}/") for k, (host, _) in enumerate(outcomes)], "page_id long, url string")
    known = spark.createDataFrame([(k, good) for k, (_, good) in enumerate(outcomes) if good is not None], "page_id long, good boolean")
    assert {r.host for r in urls.judge_urls(pages, known, []).collect() if r.verdict == "block"} == {h for h in hosts if h.endswith("bad.net")}
    fallen = urls.host_reputations(spark.createDataFrame(good + [("fallen.good.net", False)] * 200, "host string, good boolean"))
    assert [r.host for r in fallen.where("upper < 0.5").collect()] == ["fallen.good.net"]


def _failures(texts: list[tuple[int, str | None]]) -> list[set[str]]:
    found = []
    for i, text in texts:
        text = text or ""
        words = WORD.findall(text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": any(j < i and (other or "") == text for j, other in texts)}
        found.append({f for f, failed in fails.items() if failed})
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_filter_audit(spark, seed):
    rng = random.Random(seed)
    made = [" ".join(f"{rng.choice(['w', 'w', 'É', 'W'])}{rng.randrange(rng.choice([20, 900]))}" for _ in range(rng.choice([10, 80])))
            + rng.choice(["", "", " #"]) for _ in range(20)]
    rows = [(i, rng.choice([*made, None, ""]), rng.choice([None, "", "s1", "s2"])) for i in range(60)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 80, 2)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, good string")
    found = audit.audit_orders(audit.text_failures(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")),
                               "part", list("ABCDE"), "good", "toxic").collect()
    failures, label = _failures([r[:2] for r in rows]), {i: (q, t) for i, q, t in labels}
    expected = {}
    for part in {r[2] or "" for r in rows}:
        own = [(failures[k], label.get(i, (0, 0))) for k, (i, _, source) in enumerate(rows) if (source or "") == part]
        share = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            alive = own
            for step, f in enumerate(order, 1):
                lost = [r for r in alive if f in r[0]]
                failing = sum(f in r[0] for r in own)
                alive = [r for r in alive if f not in r[0]]
                share[f] += len(lost)
                expected[part, order, step] = (len(alive), len(lost), failing - len(lost), sum(r[0] == {f} for r in own),
                                               sum(r[1][0] == 1 for r in lost), sum(r[1][1] == 1 for r in lost))
        for key in [k for k in expected if k[0] == part]:
            expected[key] += (share[key[1][key[2] - 1]],)
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == expected and len(found) == len(expected)


def test_audit_of_nothing_and_of_missing_ids(spark):
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1)], "doc_id long, quality int, toxic int")
    rows = spark.createDataFrame([(None, "a", None), (None, "b", None), (1, "a", "s"), (1, "a", "s")], "doc_id long, text string, source string")
    failed = audit.text_failures(rows, labels)
    # a row without an id comes after those with one; rows of equal id are not copies of a smaller one
    assert sorted((r.part or "", r.E, r.good, r.toxic) for r in failed.collect()) == [
        ("", False, False, False), ("", True, False, False), ("s", False, True, True), ("s", False, True, True)]
    assert audit.audit_orders(failed.limit(0), "part", ["A", "B"], "good", "toxic").count() == 0
    with pytest.raises(ValueError):
        audit.audit_orders(failed, "part", ["A", "long"], "good", "toxic")
