"""Physical plans: filters reach the scan, columns are pruned, Python runs only where meant."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from benthica.operators import abundance, cleaning, explore, integration, validation
from benthica.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def survey(spark, sf0001, tmp_path_factory):
    from benthica.plans import jobs
    root = str(tmp_path_factory.mktemp("plans"))
    unified = jobs.run_pipeline(spark, read_table(spark, sf0001, "survey_samples"),
                                read_table(spark, sf0001, "asv_counts"), read_table(spark, sf0001, "image_files"),
                                read_table(spark, sf0001, "thumbnail_index"), root, table=None)
    return integration.survey_view(unified)


def test_range_filters_reach_the_scan(survey):
    text = plan(explore.filter_depth(survey, 20, 120).select("sample_id", "depth_m"))
    assert "PushedFilters: [IsNotNull(depth_m), GreaterThanOrEqual(depth_m,20.0), LessThanOrEqual(depth_m,120.0)]" in text
    assert "ReadSchema: struct<sample_id:string,depth_m:double>" in text


def test_date_filters_reach_the_scan(survey):
    import datetime as dt
    text = plan(explore.filter_dates(survey, dt.date(2021, 1, 1), dt.date(2021, 12, 31)).select("sample_id"))
    assert "GreaterThanOrEqual(collection_date_parsed" in text


def test_counts_and_validation_stay_in_the_jvm(spark, sf0001):
    counts = read_table(spark, sf0001, "asv_counts")
    clean = cleaning.clean_samples(read_table(spark, sf0001, "survey_samples"))
    for df in (abundance.alpha_diversity(abundance.clean_counts(counts)),
               abundance.relative_abundance(abundance.top_variants(abundance.clean_counts(counts))),
               validation.validate_samples(clean, read_table(spark, sf0001, "image_files"))):
        text = plan(df)
        assert not any(node in text for node in PYTHON_NODES), text


def nodes(text: str, name: str) -> list[str]:
    """The detail entries of one kind of plan node, e.g. every Exchange."""
    return re.findall(rf"^\(\d+\) {name}\b.*?(?=^\(\d+\) |\Z)", text, re.M | re.S)


def test_top_k_is_limited_before_the_shuffle(spark, sf0001):
    text = plan(abundance.top_variants(abundance.clean_counts(read_table(spark, sf0001, "asv_counts"))))
    limits = nodes(text, "WindowGroupLimit")
    assert any("Partial" in n for n in limits) and any("Final" in n for n in limits)


def test_counts_shuffle_once_before_grouping(spark, sf0001):
    text = plan(abundance.clean_counts(read_table(spark, sf0001, "asv_counts")))
    exchanges = nodes(text, "Exchange")
    assert len(exchanges) == 1 and "hashpartitioning(sample_id" in exchanges[0]


def test_phylum_counts_are_scanned_once(spark, sf0001):
    counts = read_table(spark, sf0001, "asv_counts")
    text = plan(abundance.phylum_abundance(abundance.clean_counts(counts), abundance.variant_taxonomy(counts)))
    scans = nodes(text, "Scan parquet")
    # One scan feeds the counts (marker rows excluded), the other only the taxonomy marker rows.
    assert len(scans) == 2
    assert sum("Not(EqualTo(sample_id,taxonomy))" in s for s in scans) == 1


def test_count_maps_are_shuffled_only_for_their_own_join(spark, sf0001):
    samples, images = read_table(spark, sf0001, "survey_samples"), read_table(spark, sf0001, "image_files")
    valid = validation.validate_samples(cleaning.clean_samples(samples), images)
    clean = abundance.clean_counts(read_table(spark, sf0001, "asv_counts"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(integration.integrate_samples(valid, clean, validation.image_names(images)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    exchanges = nodes(text, "Exchange")
    assert sum("asv_counts" in e for e in exchanges) == 1
    # single counts are shuffled, not lists begun in every task
    assert not any("buf#" in e for e in exchanges)
