"""Provenance and acceptance reports: one-row or few-row summaries.

Each report is one aggregation over its input (so one pass with partial
combining), shaped into rows with built-in expressions.
"""

from __future__ import annotations

import platform

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from benthica.operators.taxa import MATCH_THRESHOLD
from benthica.operators.validation import DEFAULT_THRESHOLD, REASONS, reason_flags

IMAGE_THRESHOLD = 0.2
GRID_THRESHOLD = 1


def runtime_description(spark: SparkSession) -> str:
    return f"Apache Spark {spark.version}; Python {platform.python_version()}"


def provenance_record(validated: DataFrame, job: str, runtime: str) -> DataFrame:
    """One row: job, UTC run time, runtime versions, totals and rows per reason."""
    flags = reason_flags(validated.select("invalid_reasons", "is_valid"))
    agg = flags.agg(F.count(F.lit(1)).alias("total_rows"),
                    F.count_if(F.col("is_valid")).alias("valid_rows"),
                    F.count_if(~F.col("is_valid")).alias("invalid_rows"),
                    *[F.count_if(F.col(f"_has_{r}")).alias(f"_r_{r}") for r in REASONS])
    entries = F.array(*[F.struct(F.lit(r).alias("key"), F.col(f"_r_{r}").alias("value")) for r in REASONS])
    occurring = F.filter(entries, lambda e: e["value"] > 0)
    return agg.select(F.lit(job).alias("job"), F.current_timestamp().alias("run_at"),
                      F.lit(runtime).alias("runtime"), "total_rows", "valid_rows", "invalid_rows",
                      F.map_from_entries(occurring).alias("reason_counts"))


PROVENANCE_SCHEMA = ("job string, run_at timestamp, runtime string, total_rows bigint, valid_rows bigint, "
                     "invalid_rows bigint, reason_counts map<string,bigint>")


def acceptance_report(validated: DataFrame, survey: DataFrame | None) -> DataFrame:
    """Valid and invalid counts, the rounded valid fraction and its criterion,
    whether the unified table exists and how many of its rows lack an image."""
    counts = validated.agg(F.count_if(F.col("is_valid")).alias("total_samples"),
                           F.count_if(~F.col("is_valid")).alias("invalid_samples"))
    total = F.col("total_samples").cast("decimal(20,0)")
    exact = total / (F.col("total_samples") + F.col("invalid_samples")).cast("decimal(20,0)")
    fraction = F.when(F.col("total_samples") > 0, F.round(exact, 3)).otherwise(F.lit(0)).cast("double")
    report = counts.select("total_samples", "invalid_samples", fraction.alias("valid_fraction"))
    report = report.withColumn("criterion_valid_fraction",
                               (F.col("total_samples") > 0) & (F.col("valid_fraction") >= DEFAULT_THRESHOLD))
    if survey is None:
        return report.select("*", F.lit(False).alias("unified_exists"),
                             F.lit(None).cast("bigint").alias("missing_images"))
    missing = survey.agg(F.count_if(~F.coalesce(F.col("image_available"), F.lit(False))).alias("missing_images"))
    return report.withColumn("_one", F.lit(1)).join(
        F.broadcast(missing.withColumn("_one", F.lit(1))), "_one").select(
        "total_samples", "invalid_samples", "valid_fraction", "criterion_valid_fraction",
        F.lit(True).alias("unified_exists"), "missing_images")


def _check(name: str, value: Column, passed: Column, defined: Column) -> Column:
    status = F.when(~defined, F.lit("skip")).when(passed, F.lit("pass")).otherwise(F.lit("fail"))
    return F.struct(F.lit(name).alias("check"), status.alias("status"),
                    F.when(defined, value.cast("double")).alias("value"))


def acceptance_checks(validated: DataFrame, taxa_rate: DataFrame, survey: DataFrame,
                      dangling: DataFrame, grid: DataFrame | None) -> DataFrame:
    """Pass, fail or skip for valid share, species match, image availability and grid."""
    v = validated.agg(F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("is_valid")).alias("_valid"))
    s = survey.agg(F.count(F.lit(1)).alias("_survey"), F.count_if(F.col("image_available")).alias("_img"))
    d = dangling.agg(F.count(F.lit(1)).alias("_dangling"))
    t = taxa_rate.select(F.col("match_rate").alias("_rate"))
    g = (grid.agg(F.count_distinct("variable").alias("_vars")) if grid is not None
         else v.sparkSession.range(1).select(F.lit(None).cast("bigint").alias("_vars")))
    parts = [x.withColumn("_one", F.lit(1)) for x in (v, s, d, t, g)]
    one = parts[0]
    for p in parts[1:]:
        one = one.join(F.broadcast(p), "_one")
    valid_share = F.try_divide(F.col("_valid").cast("double"), F.col("_rows").cast("double"))
    image_share = F.try_divide(F.col("_img").cast("double"), F.col("_survey").cast("double"))
    rows = [
        _check("valid_fraction", valid_share, valid_share >= DEFAULT_THRESHOLD, valid_share.isNotNull()),
        _check("species_match", F.col("_rate"), F.col("_rate") >= MATCH_THRESHOLD, F.col("_rate").isNotNull()),
        _check("image_availability", image_share,
               (image_share >= IMAGE_THRESHOLD) & (F.col("_dangling") == 0), image_share.isNotNull()),
        _check("grid_loaded", F.col("_vars"), F.col("_vars") >= GRID_THRESHOLD, F.col("_vars").isNotNull()),
    ]
    return one.select(F.inline(F.array(*rows)))
