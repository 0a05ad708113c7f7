"""Filters, ordering and pages over small survey tables built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from benthica.operators import explore
from benthica.operators.integration import SURVEY_COLUMNS

SCHEMA = ("sample_id string, collection_date string, latitude double, longitude double, depth_m double, "
          "species string, image_ref string, asv_table_ref string, env_temperature double, remarks string, "
          "collection_date_parsed timestamp_ntz, invalid_reasons string, thumbnail_path string, "
          "image_available boolean, has_coordinates boolean, has_asv boolean, asv_counts map<string,bigint>")


def survey(spark, n: int = 57):
    rows = []
    for i in range(n):
        depth = None if i % 9 == 0 else float(i % 13)
        lat = None if i % 11 == 0 else float(i % 50 - 25)
        day = dt.datetime(2021, 1, 1) + dt.timedelta(days=i, hours=i % 3)
        rows.append((f"SMP-{i % 40:03d}", day.date().isoformat(), lat, float(i - 30), depth,
                     None if i % 10 == 0 else f"Species {'ABC'[i % 3]}", None, "c.tsv", None, None, day, "",
                     None, i % 2 == 0, lat is not None, i % 4 != 0, {"ASV1": i} if i % 4 != 0 else None))
    return spark.createDataFrame(rows, SCHEMA)


def test_empty_spec_keeps_every_row(spark):
    df = survey(spark)
    assert explore.apply_filters(df, explore.FilterSpec()).count() == df.count()


def test_filters_drop_nulls_and_respect_bounds(spark):
    df = survey(spark)
    rows = explore.filter_depth(df, 2, 5).collect()
    assert rows and all(2 <= r["depth_m"] <= 5 for r in rows)
    assert explore.filter_depth(df).count() == df.count()
    ends = explore.filter_dates(df, dt.date(2021, 1, 2), dt.date(2021, 1, 5)).collect()
    assert all(dt.datetime(2021, 1, 2) <= r["collection_date_parsed"] <= dt.datetime(2021, 1, 5) for r in ends)
    assert dt.datetime(2021, 1, 5, 1) not in [r["collection_date_parsed"] for r in ends]
    assert explore.filter_bbox(df, (-5, 5), None).count() == df.count()
    assert explore.filter_bbox(df, (-90, 90), (10, -10)).count() == 0


def test_spec_order_does_not_matter(spark):
    df = survey(spark)
    spec = explore.FilterSpec(species=("Species A", "Species B"), depth=(1, 10), has_asv=True, search="a$")
    once = sorted(map(tuple, explore.apply_filters(df, spec).drop("asv_counts").collect()))
    step = explore.filter_species(df, spec.species)
    step = explore.filter_presence(explore.search_samples(explore.filter_depth(step, 1, 10), "a$"), asv=True)
    assert once == sorted(map(tuple, step.drop("asv_counts").collect()))


def test_search_keeps_the_pattern_and_rejects_bad_ones(spark):
    df = survey(spark)
    assert explore.search_samples(df, r"smp-\D").count() == 0
    assert explore.search_samples(df, r"SMP-00\d$").count() > 0
    with pytest.raises(PySparkException):
        explore.search_samples(df, "(unclosed")


def test_pages_partition_the_sorted_rows(spark):
    df = survey(spark).repartition(5)
    numbered = explore.sort_samples(df, "depth_m", ascending=False)
    positions = [r["position"] for r in numbered.orderBy("position").collect()]
    assert positions == list(range(1, df.count() + 1))
    pages = [explore.paginate(df, "depth_m", False, page, 25) for page in (1, 2, 3, 4)]
    paged = sorted(r["position"] for p in pages for r in p.collect())
    assert paged == positions
    assert pages[3].count() == 0
    nulls_last = numbered.orderBy("position").select("depth_m").collect()
    assert all(r["depth_m"] is None for r in nulls_last[-7:])


def test_order_does_not_depend_on_partitioning(spark):
    df = survey(spark)
    one = explore.sort_samples(df.coalesce(1), "species").drop("asv_counts").collect()
    many = explore.sort_samples(df.repartition(7), "species").drop("asv_counts").collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


def test_lookup_picks_smallest_row_and_metadata_text(spark):
    df = survey(spark)
    row = explore.lookup_sample(df, "SMP-001").collect()
    assert len(row) == 1 and row[0]["collection_date"] == "2021-01-02"
    assert explore.lookup_sample(df, "nope").count() == 0
    meta = explore.sample_metadata(explore.lookup_sample(df, "SMP-001")).collect()
    assert [m["property"] for m in meta] == list(explore.METADATA_FIELDS)
    assert meta[4]["value"] == "1.0"


def test_result_counts_and_columns(spark):
    df = survey(spark)
    counts = explore.result_counts(df, explore.FilterSpec(has_asv=True), 25).first()
    assert counts["total"] == df.count() and counts["pages"] == (counts["matching"] - 1) // 25 + 1
    none = explore.result_counts(df, explore.FilterSpec(search="^$"), 25).first()
    assert (none["matching"], none["pages"]) == (0, 0)
    assert explore.select_columns(df, []).columns == list(SURVEY_COLUMNS)
    assert explore.select_columns(df, ["species", "sample_id"]).columns == ["species", "sample_id"]
    with pytest.raises(ValueError):
        explore.select_columns(df, ["nope"])


def test_map_points_limit_and_richness(spark):
    df = survey(spark)
    diversity = spark.createDataFrame([("SMP-001", 3)], "sample_id string, asv_count bigint")
    points = explore.map_points(df, diversity, limit=10).collect()
    assert len(points) == 10
    assert [p["richness"] for p in points if p["sample_id"] == "SMP-001"] == [3, 3]
    assert explore.map_points(df.where(F.lit(False)), diversity).count() == 0
