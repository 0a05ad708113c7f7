"""Counts, diversity and column statistics, checked against hand values and brute force."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from benthica.operators import abundance, stats


def counts_df(spark, rows):
    return spark.createDataFrame(rows, "sample_id string, asv_id string, abundance string")


def test_count_cells_become_integers(spark):
    rows = [("s", "A1", "3.7"), ("s", "A2", "x"), ("s", "A3", ""), ("s", "A4", "-2"), ("s", "A5", "1e3"),
            ("s", "A6", "12.0"), ("s", "A7", "0.4"), ("s", "A8", None), ("s", "A9", "NA"),
            ("s", "A1", "2"), ("taxonomy", "A1", "Phylum"), (None, "A1", "5")]
    got = {r["asv_id"]: r["abundance"] for r in abundance.clean_counts(counts_df(spark, rows)).collect()}
    assert got == {"A1": 5, "A2": 0, "A3": 0, "A4": -2, "A5": 1000, "A6": 12, "A7": 0, "A8": 0, "A9": 0}


def test_taxonomy_row(spark):
    rows = [("taxonomy", "A1", "Zeta"), ("taxonomy", "A1", "Alpha"), ("taxonomy", "A2", ""), ("s", "A3", "4")]
    got = {r["asv_id"]: r["taxon"] for r in abundance.variant_taxonomy(counts_df(spark, rows)).collect()}
    assert got == {"A1": "Alpha", "A2": None}


def test_phylum_abundance_against_a_hand_count(spark):
    # A2 has an empty taxon and A4 no marker row: both count under a null taxon.
    # Zero and negative counts, unparsable cells and repeated cells are included.
    rows = [("taxonomy", "A1", "Pa"), ("taxonomy", "A2", ""), ("taxonomy", "A3", "Pa"), ("taxonomy", "A5", "Pb"),
            ("s1", "A1", "4"), ("s1", "A1", "6"), ("s1", "A3", "5"), ("s1", "A2", "2"),
            ("s2", "A1", "1"), ("s2", "A4", "3"), ("s2", "A5", "0"), ("s3", "A5", "-1"), ("s3", "A3", "x"),
            (None, "A5", "9")]
    counts = counts_df(spark, rows)
    got = {r["taxon"]: (r["reads"], r["samples"], r["variants"], round(r["percent_reads"], 6))
           for r in abundance.phylum_abundance(abundance.clean_counts(counts),
                                               abundance.variant_taxonomy(counts)).collect()}
    assert got == {"Pa": (16, 2, 2, round(1600 / 21, 6)), None: (5, 2, 2, round(500 / 21, 6))}


def test_species_diversity_weights_repeated_ids(spark):
    # "a" is on two valid rows, "c" has no counts, "d" has a null species.
    valid = spark.createDataFrame([("a", "Sp1"), ("a", "Sp1"), ("b", "Sp1"), ("c", "Sp2"), ("d", None)],
                                  "sample_id string, species string")
    diversity = spark.createDataFrame([("a", 1.0, 0.5), ("b", 0.4, 0.2), ("d", 0.0, 0.0)],
                                      "sample_id string, shannon double, simpson double")
    got = {r["species"]: r.asDict() for r in abundance.species_diversity(valid, diversity).collect()}
    assert set(got) == {"Sp1", None}
    sp1 = got["Sp1"]
    assert sp1["samples"] == 3
    assert sp1["mean_shannon"] == pytest.approx(2.4 / 3) and sp1["mean_simpson"] == pytest.approx(1.2 / 3)
    assert (sp1["min_shannon"], sp1["max_shannon"], sp1["min_simpson"], sp1["max_simpson"]) == (0.4, 1.0, 0.2, 0.5)
    assert got[None]["samples"] == 1 and got[None]["mean_shannon"] == 0.0


def test_diversity_laws_on_hand_cases(spark):
    rows = [("one", "A1", "7"), ("eq", "A1", "5"), ("eq", "A2", "5"), ("eq", "A3", "5"), ("eq", "A4", "5"),
            ("zero", "A1", "0"), ("neg", "A1", "-3")]
    alpha = {r["sample_id"]: r for r in abundance.alpha_diversity(
        abundance.clean_counts(counts_df(spark, rows))).collect()}
    assert set(alpha) == {"one", "eq"}
    assert (alpha["one"]["shannon"], alpha["one"]["simpson"]) == (0.0, 0.0)
    assert alpha["eq"]["shannon"] == pytest.approx(math.log(4))
    assert alpha["eq"]["simpson"] == pytest.approx(0.75)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=10_000), min_size=1, max_size=30))
def test_diversity_matches_definition(spark, counts):
    rows = [("s", f"A{i:03d}", str(c)) for i, c in enumerate(counts)]
    r = abundance.alpha_diversity(abundance.clean_counts(counts_df(spark, rows))).first()
    total = sum(counts)
    p = np.array(counts) / total
    assert r["total_count"] == total and r["asv_count"] == len(counts)
    assert r["shannon"] == pytest.approx(float(-(p * np.log(p)).sum()), abs=1e-9)
    assert r["simpson"] == pytest.approx(float(1 - (p * p).sum()), abs=1e-12)
    assert 0 <= r["shannon"] <= math.log(len(counts)) + 1e-12
    assert 0 <= r["simpson"] < 1


def test_top_variants_break_ties_by_id(spark):
    rows = [("s", f"A{i:02d}", "10") for i in range(20, 0, -1)]
    top = abundance.top_variants(abundance.clean_counts(counts_df(spark, rows)), n=15).orderBy("rank").collect()
    assert [r["asv_id"] for r in top] == [f"A{i:02d}" for i in range(1, 16)]
    shares = abundance.relative_abundance(abundance.top_variants(abundance.clean_counts(counts_df(spark, rows))))
    assert shares.agg(F.sum("percent")).first()[0] == pytest.approx(100.0, abs=0.1)


def survey_rows(spark, rows):
    schema = ("sample_id string, latitude double, longitude double, depth_m double, env_temperature double, "
              "asv_counts map<string,bigint>")
    return spark.createDataFrame(rows, schema)


def test_quartiles_interpolate(spark):
    df = survey_rows(spark, [(f"s{i}", None, None, v, None, None) for i, v in enumerate([1.0, 2.0, 3.0, 10.0])])
    row = {r["column"]: r for r in stats.describe_columns(df).collect()}["depth_m"]
    assert (row["q25"], row["q50"], row["q75"]) == pytest.approx((1.75, 2.5, 4.75))
    assert row["std"] == pytest.approx(float(np.std([1, 2, 3, 10], ddof=1)))
    assert {r["column"]: r["count"] for r in stats.describe_columns(df).collect()}["latitude"] == 0


def test_describe_dates(spark):
    times = [dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 4)]
    df = spark.createDataFrame([(t,) for t in times], "collection_date_parsed timestamp_ntz")
    r = stats.describe_dates(df).first()
    assert r["count"] == 3 and r["q25"] == dt.datetime(2020, 1, 1, 12) and r["q50"] == times[1]
    assert r["q75"] == dt.datetime(2020, 1, 3)


def brute_force_correlation(rows, columns):
    """Pearson r over pairwise-complete rows, computed directly."""
    out = {}
    for i, a in enumerate(columns):
        for b in columns[i:]:
            pairs = [(r[a], r[b]) for r in rows if r[a] is not None and r[b] is not None]
            x, y = [p[0] for p in pairs], [p[1] for p in pairs]
            n = len(pairs)
            r = None
            if n >= 2 and np.std(x) > 0 and np.std(y) > 0:
                r = float(np.corrcoef(x, y)[0, 1])
            out[tuple(sorted((a, b)))] = (n, r)
    return out


def test_correlation_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    rows, dense = [], []
    variants = ["ASV1", "ASV2", "ASV3"]
    for i in range(40):
        counts = None if i % 7 == 0 else {v: int(c) for v, c in zip(variants, rng.integers(0, 4, 3)) if c}
        lat = None if i % 5 == 0 else float(rng.normal())
        rows.append((f"s{i}", lat, float(i), 3.0, None, counts))
        values = {"latitude": lat, "longitude": float(i), "depth_m": 3.0, "env_temperature": None}
        for v in variants:
            values[v] = None if counts is None else float(counts.get(v, 0))
        dense.append(values)
    df = survey_rows(spark, rows)
    names = spark.createDataFrame([(v,) for v in variants], "column string")
    got = {(r["col_a"], r["col_b"]): (r["n"], r["r"]) for r in stats.correlation_matrix(df, names).collect()}
    want = brute_force_correlation(dense, ["latitude", "longitude", "depth_m", "env_temperature"] + variants)
    assert set(got) == set(want)
    for key, (n, r) in want.items():
        assert got[key][0] == n, key
        if r is None:
            assert got[key][1] is None, key
        else:
            assert got[key][1] == pytest.approx(r, abs=1e-9), key


def test_histogram_closes_last_bin(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 4, 10]], "depth_m double")
    bins = {r["bin"]: r["n"] for r in stats.depth_histogram(df, bins=5).collect()}
    assert bins == {1: 2, 2: 2, 3: 1, 5: 1}
    same = spark.createDataFrame([(2.0,), (2.0,)], "depth_m double")
    assert [(r["bin"], r["n"]) for r in stats.depth_histogram(same).collect()] == [(1, 2)]


def test_approximate_quartiles_are_values_within_rank_bounds(spark):
    rng = np.random.default_rng(3)
    depths = [float(v) for v in rng.integers(0, 300, 500)]
    counts = [{"ASV1": int(v)} if v else {} for v in rng.integers(0, 3, 500)]
    df = survey_rows(spark, [(f"s{i}", None, None, d, None, c) for i, (d, c) in enumerate(zip(depths, counts))])
    names = spark.createDataFrame([("ASV1",)], "column string")
    rows = {r["column"]: r for r in stats.describe_columns_approx(df, names).collect()}
    for column, values in (("depth_m", depths), ("ASV1", [float(c.get("ASV1", 0)) for c in counts])):
        ordered = sorted(values)
        row = rows[column]
        assert row["min"] <= row["q25"] <= row["q50"] <= row["q75"] <= row["max"]
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert row[name] in ordered
            ranks = [i for i, v in enumerate(ordered) if v == row[name]]
            assert min(abs(r - q * len(ordered)) for r in ranks) <= max(1, 0.01 * len(ordered))


@pytest.mark.parametrize("step", [1e-5, 1e-6, 1e-7])
def test_correlation_of_close_latitudes_far_from_the_mean(spark, step):
    """Made-up rows: only those of one small bay have a temperature, and they lie far from all others."""
    bay = [(78.5 + step * (i * 37 % 101), float(i * i % 89 + i * 37 % 101)) for i in range(1000)]
    rows = [(lat, t, {"ASV1": i % 7}) for i, (lat, t) in enumerate(bay)] + [(i / 100 - 40, None, None) for i in range(5000)]
    df = spark.createDataFrame(rows, "latitude double, env_temperature double, asv_counts map<string, bigint>")
    got = {(r["col_a"], r["col_b"]): r["r"] for r in stats.correlation_matrix(df, df.sparkSession.createDataFrame([("ASV1",)], "column string")).collect()}
    want = df.where("env_temperature is not null").selectExpr(
        "corr(env_temperature, latitude)", "corr(cast(asv_counts['ASV1'] as double), latitude)").first()
    assert got["env_temperature", "latitude"] == pytest.approx(want[0], abs=1e-6)
    assert got["ASV1", "latitude"] == pytest.approx(want[1], abs=1e-6)


def test_variant_pairs_of_several_blocks_are_whole_and_never_broadcast(spark):
    rng = np.random.default_rng(5)
    variants = [f"ASV{i}" for i in range(30)]
    counts = [{v: int(c) for v, c in zip(variants, rng.integers(0, 3, 30)) if c} for _ in range(50)]
    df = survey_rows(spark, [(f"s{i}", None, None, None, None, c) for i, c in enumerate(counts)])
    names = spark.createDataFrame([(v,) for v in variants + ["never seen"]], "column string")
    with_counts = df.select("asv_counts")
    entries = with_counts.selectExpr("explode(asv_counts) as (column, value)").selectExpr("column", "cast(value as double) as value")
    pairs = stats._variant_pairs(with_counts, entries, names, block_size=7)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    got = {(r["col_a"], r["col_b"]): r["cov"] for r in pairs.collect()}
    values = {v: np.array([c.get(v, 0) for c in counts]) for v in variants + ["never seen"]}
    assert got == {(a, b): 50 * (values[a] @ values[b]) - values[a].sum() * values[b].sum() for a in values for b in values if a <= b}
    assert pairs.count() == len(got)


def test_correlation_keeps_every_variant_when_few_or_no_rows_match(spark):
    df = survey_rows(spark, [("s1", 1.0, 1.0, 5.0, None, {"ASV1": 2}), ("s2", 2.0, 1.0, 7.0, None, {"ASV2": 3})])
    names = spark.createDataFrame([("ASV1",), ("ASV2",)], "column string")
    for rows, n, r in ((df, 2, -1.0), (df.where("depth_m > 9"), 0, None)):
        found = {(x["col_a"], x["col_b"]): (x["n"], x["r"]) for x in stats.correlation_matrix(rows, names).collect()}
        assert len(found) == 6 * 7 // 2 and found["ASV1", "ASV2"] == (n, r)
    # blocks may have no variant at all, or none that meets another
    only = spark.createDataFrame([(f"ASV{i}",) for i in range(1, 9)], "column string")
    entries = df.selectExpr("explode(asv_counts) as (column, value)").selectExpr("column", "cast(value as double) as value")
    assert stats._variant_pairs(df, entries, only, block_size=1).count() == 36
