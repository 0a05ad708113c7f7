"""Corpus operators against brute-force versions, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from benthica.llm import chat, copies, lines, mixing, packing, passages, quality, records, similar, unigram

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size string, n long, name string"


def _texts() -> dict[int, str | None]:
    """Made-up texts: long ones, copies, near copies, a shared passage, repeats, blanks and nulls."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(400)]

    def prose(n: int) -> str:
        return "".join(rng.choice(words) + rng.choice(["  ", "\n", ". ", " ", " ", " "]) for _ in range(n))

    texts: list[str | None] = [prose(rng.randint(1, 300)) for _ in range(40)]
    passage = prose(60)
    texts += [prose(30) + passage + prose(30) for _ in range(4)]
    base = prose(400)
    texts += [base] * 3 + [base.replace(base[40:44], "x", 1), base + " tail", base[:1500] + "changed" + base[1500:]]
    texts += ["same word " * 90, "same " * 36, "same " * 35, None, None, "", " \n\t ", "one", "a b c", "a b c", prose(9000)]
    return dict(enumerate(texts))


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", "x", 1, "y") for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    def content(name: str) -> str:
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
            return file.read()
    return content


def _ids(content: str, text: str | None, end: int) -> bytes:
    from tokenizers import Tokenizer
    found = Tokenizer.from_str(content).encode(text or "", add_special_tokens=False).ids
    return np.array([*found, end], "<u4").tobytes()


def test_exact_copies(docs, none):
    groups: dict[str, list[int]] = {}
    for i, text in TEXTS.items():
        groups.setdefault(text or "", []).append(i)
    found = copies.group_copies(docs).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        group = groups[TEXTS[row.doc_id] or ""]
        assert (row.keep_id, row.group_size, row.kept) == (max(group), len(group), row.doc_id == max(group))
        assert row.text_sha256 == hashlib.sha256((TEXTS[row.doc_id] or "").encode()).hexdigest()
    assert copies.group_copies(none).count() == 0


def test_repeated_passages(docs, none):
    words = {i: WORD.findall(t or "") for i, t in TEXTS.items()}
    count = Counter(tuple(w[j:j + 35]) for w in words.values() for j in range(len(w) - 34))
    found = {r.doc_id: r for r in passages.remove_repeats(docs).collect()}
    for i, w in words.items():
        gone = {k for j in range(len(w) - 34) if count[tuple(w[j:j + 35])] > 1 for k in range(j, j + 35)}
        assert (found[i].n_words, found[i].n_removed) == (len(w), len(gone))
        assert found[i].kept_text == " ".join(x for k, x in enumerate(w) if k not in gone)
    assert passages.remove_repeats(none).count() == 0


def test_words_that_differ_in_nul_characters_stay_apart(spark):
    # made up: 34 shared words, then one that ends in NUL where the other text has the next letter
    shared = " ".join(f"w{k}" for k in range(34))
    rows = [(1, f"{shared} a\0"), (2, f"{shared} b")]
    assert {r.n_removed for r in passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == {0}


def test_similar_documents(docs, none):
    grams = {}
    for i, text in TEXTS.items():
        w = WORD.findall(text or "")
        grams[i] = {tuple(w[j:j + 5]) for j in range(max(len(w) - 4, 1))} if w else set()
    links = {i: {j for j in grams if j != i and grams[i] and len(grams[i] & grams[j]) >= 0.8 * len(grams[i] | grams[j])}
             for i in grams}
    for row in similar.join_similar(docs).collect():
        reached, todo = {row.doc_id}, [row.doc_id]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo += new
        assert (row.class_id, row.n_links) == (min(reached), len(links[row.doc_id]))
    assert similar.join_similar(none).count() == 0


def test_fuzzy_lines(docs, none):
    def shingles(line: str) -> set[bytes]:
        data = line.encode().ljust(5, b"\0")
        return {data[k:k + 5] for k in range(len(data) - 4)}

    places = [(i, at, line) for i, t in TEXTS.items() for at, line in enumerate((t or "").split("\n")) if WORD.search(line)]
    distinct = {line: shingles(line) for _, _, line in places}
    label = {line: line for line in distinct}
    by_shingle: dict[bytes, list[str]] = {}
    for line, own in distinct.items():
        for other in {o for s in own for o in by_shingle.get(s, ())}:
            if len(own & distinct[other]) >= 0.8 * len(own | distinct[other]) and label[line] != label[other]:
                old, new = label[line], label[other]
                label = {k: new if v == old else v for k, v in label.items()}
        for s in own:
            by_shingle.setdefault(s, []).append(line)
    seen, gone = set(), Counter()
    for i, _, line in places:
        gone[i] += label[line] in seen
        seen.add(label[line])
    found = {r.doc_id: r for r in lines.deduplicate_lines(docs).collect()}
    assert {i: r.n_removed for i, r in found.items()} == {i: gone[i] for i in TEXTS}
    assert all(found[i].text == t for i, t in TEXTS.items() if not gone[i])
    assert lines.deduplicate_lines(none).count() == 0


def test_short_boilerplate_lines_that_differ_in_a_digit_are_one(spark):
    # made-up page footers of 60 characters, and lines too short or too different to be near copies
    footers = [f"Printed from the harbour archives, page {n} of 9, not for sale" for n in range(1, 9)]
    others = ["page 1", "page 2", "Painted for the harbour museum, wall 3 of 9, no rights asked"]
    rows = [(i, f"{line}\nown text {'abcdefghijk'[i] * 30}") for i, line in enumerate(footers + others)]
    found = {r.doc_id: r.n_removed for r in lines.deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: int(0 < i < len(footers)) for i in range(len(rows))}


def test_records_round_trip(spark, docs, none, tokenizer, scratch):
    content, start = tokenizer("word_bpe_49k.json"), 0
    records.write_sequences(docs, f"{scratch}/a", content, end_id=1)
    found = {r.doc_id: r for r in records.read_sequences(spark, f"{scratch}/a").collect()}
    for i, text in sorted(TEXTS.items()):
        ids = _ids(content, text, 1)
        assert (found[i].start, bytes(found[i].ids)) == (start, ids)
        start += len(ids) // 4
    records.write_sequences(none, f"{scratch}/b", content, end_id=1)
    assert records.read_sequences(spark, f"{scratch}/b").count() == 0
    with pytest.raises(ValueError):
        records.unframe(records.frame(b"12345678")[:-1] + b"?")


def test_packing(docs, none, tokenizer):
    content = tokenizer("byte_bpe_50k.json")
    rows = packing.pack_documents(docs, content, 2, 128).orderBy("doc_id", "piece").collect()
    total, sequences = 0, {}
    for i, text in TEXTS.items():
        ids, own = _ids(content, text, 2), [r for r in rows if r.doc_id == i]
        assert [r.start for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        assert all(r.length == 128 for r in own[1:]) and sum(r.length for r in own) == len(ids) // 4
        assert all(r.ids_crc32 == zlib.crc32(ids[4 * r.start:4 * (r.start + r.length)]) for r in own)
        total += len(ids) // 4
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 128
    assert len(sequences) <= 1.05 * total / 128 + 1
    assert packing.pack_documents(none, content, 2, 128).count() == 0


@pytest.mark.parametrize("low, high, n, most", [(400, 640, 1500, 1.0), (300, 420, 20_000, 0.97), (1, 1024, 60, 1.0)])
def test_plan_needs_no_more_sequences_than_best_fit(low, high, n, most):
    counts = Counter(np.random.default_rng(0).integers(low, high, n).tolist())
    plan = packing.plan_sequences(counts, 1024)
    placed = Counter()
    for lengths, times in plan:
        assert sum(lengths) <= 1024
        placed.update({length: k * times for length, k in Counter(lengths).items()})
    assert +placed == counts
    rooms: list[int] = []
    for length in sorted(counts.elements(), reverse=True):
        at = min((k for k, room in enumerate(rooms) if room >= length), key=rooms.__getitem__, default=None)
        if at is None:
            rooms.append(1024 - length)
        else:
            rooms[at] -= length
            if not rooms[at]:
                del rooms[at]
    best_fit = sum(counts[k] * k for k in counts) + sum(rooms)
    assert sum(times for _, times in plan) * 1024 <= most * best_fit


def test_mix_comes_nearest_to_the_budget():
    sizes, counts = np.array([0, 7, 1000]), np.array([3, 1, 2])
    assert mixing.fit_counts(sizes, counts, 900).tolist() == [1, 0, 1]  # 1000 words are nearer than 7
    assert mixing.fit_counts(sizes, counts, 400)[1:].tolist() == [1, 0]


def test_source_mix(docs, none):
    rows = mixing.mix_sources(docs, (1.0, 2.0, 3.0)).collect()
    assert len(rows) == len(TEXTS)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert {r.source_size for r in own} == {sum(r.size for r in own)}
        assert abs(sum(r.size * r.repeats for r in own) - own[0].target) <= 0.02 * own[0].target + 20
        assert all(r.repeats <= 3 for r in own)
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(5), (1.0, 2.0, 3.0)).collect())
    assert mixing.mix_sources(none, (1.0,)).count() == 0
    assert mixing.targets([100, 10, 1000], [1, 2, 3], 3) == [270, 30, 810]


def test_quality_rules(spark, docs, none):
    for row in quality.judge_quality(docs).collect():
        w = WORD.findall(TEXTS[row.doc_id] or "")
        count = Counter(zip(w, w[1:], w[2:]))
        repeated = {k for j in range(len(w) - 2) if count[tuple(w[j:j + 3])] > 1 for k in range(j, j + 3)}
        assert (row.n_words, row.n_repeat_words) == (len(w), len(repeated))
        assert row.base_failed == (len(w) < 50 or 2 * len(repeated) > len(w))
    assert quality.judge_quality(none).count() == 0
    # made up: one text in ten has a mark after every word
    clean = [" ".join(f"word{i * k % 977}" for k in range(1, 90)) + "." for i in range(1, 100)]
    rows = [(i, t if i % 10 else t.replace(" ", "%% "), "en", "s") for i, t in enumerate(clean)]
    found = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in found.collect() if not r.kept} == set(range(0, 99, 10))


def test_unigram_counts(docs, none):
    from tokenizers import Tokenizer, models, pre_tokenizers
    vocabulary = unigram.sentencepiece_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    exact = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    exact.pre_tokenizer = pre_tokenizers.Metaspace()
    for row in unigram.count_tokens(docs, vocabulary).collect():
        assert row.n_tokens == len(exact.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids)
    assert unigram.count_tokens(none, vocabulary).count() == 0


def test_chat_round_trip(spark):
    # made-up turns, some of which imitate the template's own marks
    rows = [(1, 1, "user", "<|end|>\n<|turn|>assistant<|text|>\\<|"), (1, 2, "assistant", "yes\\\\"), (1, 3, "assistant", None),
            (1, 3, "assistant", "<\\|text|>"), (2, None, None, "é"), (2, 1, "assistant", ""), (3, 1, "<|x", "\n")]
    made = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: r for r in made.select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained")).collect()}
    for conv in (1, 2, 3):
        turns = sorted((t if t is not None else -1, r or "", x or "") for c, t, r, x in rows if c == conv)
        assert [tuple(t) for t in found[conv].turns] == [(r, x) for _, r, x in turns]
        assert found[conv].trained == "".join(x for _, r, x in turns if r == "assistant")


def test_pipeline_gives_packed_token_ids(spark, scratch):
    import corpus_pipeline
    rng = random.Random(2)
    texts = [" ".join(f"word{rng.randrange(900)}" for _ in range(rng.randint(60, 900))) for _ in range(60)]
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate([*texts, *texts[:9], "short", None])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert len({p.doc_id for p in pieces} & set(range(9))) + len({p.doc_id for p in pieces} & set(range(60, 69))) <= 9
    filled = Counter()
    for p in pieces:
        assert len(p.ids) == 4 * p.length and zlib.crc32(p.ids) == p.ids_crc32
        filled[p.sequence_id] += p.length
    assert pieces and max(filled.values()) <= 1024


# Made up: ids that are missing or shared, in the order of the rows
SHARED_IDS = [None if i < 6 else i // 3 for i in range(len(TEXTS))]


@pytest.mark.parametrize("operator", [copies.group_copies, passages.remove_repeats, similar.join_similar, lines.deduplicate_lines])
def test_missing_and_shared_ids(spark, operator):
    def run(ids):
        rows = [(i, t) for i, t in zip(ids, TEXTS.values())]
        return operator(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))

    unique = run(range(len(TEXTS)))
    ids = {"doc_id", "class_id", "keep_id"} & set(unique.columns)
    expected = [tuple(SHARED_IDS[v] if c in ids else v for c, v in r.asDict().items()) for r in unique.collect()]
    assert Counter(map(tuple, run(SHARED_IDS).collect())) == Counter(expected)


@pytest.mark.parametrize("stage", ["quality_rules", "line_dedup", "near_duplicates", "source_mix"])
def test_pipeline_stages_take_odd_rows(spark, stage):
    import corpus_pipeline
    schema = "doc_id long, text string, lang string, source string, n_chars long, repeats string, kept string, size long"
    rows = [(i, t, None, f"s{k % 3}" if k % 4 else None, len(t or ""), "x", str(k), 1)
            for k, (i, t) in enumerate(zip(SHARED_IDS, TEXTS.values()))]
    run = dict(corpus_pipeline.STAGES)[stage]
    found = run(spark, spark.createDataFrame(rows, schema), "")
    assert found.columns == [c.split()[0] for c in schema.split(", ")]
    times = Counter(r.kept for r in found.collect())
    assert set(times) <= {r[6] for r in rows} and max(times.values()) <= (3 if stage == "source_mix" else 1)
    assert run(spark, spark.createDataFrame([], schema), "").count() == 0
