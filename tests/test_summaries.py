"""Survey summaries against hand-worked values, and joins on ids that very many rows share."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from benthica.operators import abundance, explore, stats, validation

SCHEMA = ("sample_id string, species string, latitude double, longitude double, depth_m double, env_temperature double, "
          "collection_date_parsed timestamp_ntz, image_available boolean, has_coordinates boolean, has_asv boolean, "
          "asv_counts map<string,bigint>")


def _day(month: int, day: int) -> dt.datetime:
    return dt.datetime(2023, month, day, 12)


ROWS = [("a", "Cod", 10.0, 20.0, 5.5, 1.0, _day(1, 31), True, True, True, {"A1": 4, "A2": 1}),
        ("a", "Cod", -5.0, None, 7.25, 2.0, _day(1, 1), False, False, True, {"A1": 4}),
        ("b", "Eel", 12.0, -30.0, None, None, _day(3, 2), False, True, False, None),
        ("c", None, None, None, 40.0, 3.0, None, True, False, False, None),
        ("d", "Ray", 11.0, 1.0, 6.0, 6.0, _day(3, 9), False, True, True, {"A2": 7})]


@pytest.fixture(scope="module")
def survey(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_headline_figures(survey):
    assert tuple(stats.dataset_summary(survey).first()) == (
        5, 2, 3, 3, 3, dt.date(2023, 1, 1), dt.date(2023, 3, 9), 5.5, 40.0, 10.0, 12.0, -30.0, 20.0)
    assert tuple(stats.coverage_kpis(survey).first()) == (40.0, 60.0, 60.0, pytest.approx(58.75 / 4))
    assert tuple(stats.filter_domains(survey).first()) == (
        ["Cod", "Eel", "Ray"], 5, 40, dt.date(2023, 1, 1), dt.date(2023, 3, 9), 10.0, 12.0, -30.0, 20.0)
    assert [tuple(r) for r in stats.quality_checks(survey).collect()] == [
        ("ingestion", 5.0, True), ("image_coverage", 0.4, True), ("asv_coverage", 0.6, False), ("geographic_coverage", 0.6, True)]


def test_species_months_and_extent(survey):
    counts = stats.species_counts(survey)
    assert {tuple(r) for r in counts.collect()} == {("Cod", 2), ("Eel", 1), ("Ray", 1)}
    assert [tuple(r) for r in stats.top_species(counts, 2).orderBy("rank").collect()] == [(1, "Cod", 2), (2, "Eel", 1)]
    assert {tuple(r) for r in stats.monthly_counts(survey).collect()} == {("2023-01", 2), ("2023-03", 2)}
    assert tuple(stats.geo_extent(explore.geolocated(survey)).first()) == (3, 10.0, 12.0, 2.0, -30.0, 20.0, 50.0)


def test_no_rows_give_empty_summaries(survey):
    none = survey.where("false")
    assert tuple(stats.dataset_summary(none).first()) == (0,) * 5 + (None,) * 8
    assert tuple(stats.coverage_kpis(none).first()) == (None,) * 4
    assert stats.quality_checks(none).where("passed").count() == 0
    assert stats.species_counts(none).count() == stats.monthly_counts(none).count() == 0


def test_approximate_columns_agree_with_exact_ones(spark, survey):
    variants = spark.createDataFrame([("A1",), ("A2",), ("A3",)], "column string")
    approx = {r["column"]: r for r in stats.describe_columns_approx(survey, variants).collect()}
    for exact in stats.describe_columns(survey, variants).collect():
        found = approx[exact["column"]]
        for name in ("count", "mean", "std", "min", "max"):
            assert found[name] == pytest.approx(exact[name])
        assert found["min"] <= found["q25"] <= found["q50"] <= found["q75"] <= found["max"]
    assert [approx["A2"][q] for q in ("q25", "q50", "q75")] == [0.0, 1.0, 7.0]
    assert [approx["A3"][q] for q in ("min", "q25", "q75", "max", "std")] == [0.0] * 5


def test_deep_pages_equal_shallow_ones(spark, monkeypatch):
    rows = spark.range(500).select(*[
        (F.col("id") * 7 % 500).cast("string").alias(c) if c == "sample_id" else F.lit(None).cast("string").alias(c)
        for c in explore.ORDER_COLUMNS])
    shallow = explore.paginate(rows, page=8, size=50).orderBy("position").collect()
    monkeypatch.setattr(explore, "DEEP_ROWS", 0)
    assert explore.paginate(rows, page=8, size=50).orderBy("position").collect() == shallow
    assert [r.position for r in shallow] == list(range(351, 401))
    assert explore.paginate(rows, page=11, size=50).count() == 0


@pytest.fixture()
def small_partitions(spark):
    """Lets adaptive execution take kilobytes for a skewed partition."""
    own = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
    for key, value in own.items():
        spark.conf.set(key, value)
    yield
    for key in own:
        spark.conf.unset(key)


def _run(df) -> tuple[list, str]:
    rows = df.collect()
    return rows, df._jdf.queryExecution().executedPlan().toString()


def test_an_id_on_half_the_rows_is_split(spark, small_partitions):
    n = 40_000
    sample = F.when(F.col("id") % 2 == 0, "hot").when(F.col("id") % 8 == 1, None).otherwise(F.col("id").cast("string"))
    rows = spark.range(0, n, 1, 16).select(sample.alias("sample_id"), F.col("id").cast("double").alias("depth_m"))
    flagged, plan = _run(validation.flag_duplicates(rows))
    assert len(flagged) == n and sum(r["_duplicate"] for r in flagged) == n // 2 + n // 8
    assert "skew=true" in plan

    ids = rows.where("sample_id is not null").select("sample_id").distinct()
    clean = ids.select("sample_id", F.lit("A1").alias("asv_id"), F.lit(3).cast("bigint").alias("abundance"))
    joined, plan = _run(abundance.diversity_by_depth(rows, abundance.alpha_diversity(clean)))
    assert len(joined) == n - n // 8 and {r["total_count"] for r in joined} == {3}
    assert "skew=true" in plan
