"""Totals of reads and samples by sea area, month and phylum that grow month by month.

The store keeps one row per area, month and phylum: the sum of reads and a sketch
of the sample ids. Sums add up and sketches merge, so subtotals of any level
come from the stored rows, and a new month is appended without reading the
samples or counts of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benthica.operators.areas import COMMUNITY_DEGREES, area_corner

# Registers of a sketch, as a power of two: a standard error of 0.8 %.
SKETCH_BITS = 14
_AREA = ["lat", "lon"]


def month_totals(valid: DataFrame, clean: DataFrame, taxonomy: DataFrame, degrees: int = COMMUNITY_DEGREES) -> DataFrame:
    """Reads and a sketch of the samples per area, month and phylum.

    A sample belongs once to every area and month in which it has a valid row,
    and its reads count in each. Reads are added up by sample and phylum first,
    so a variant found everywhere meets no area row by row.
    """
    lat, lon = area_corner(F.col("latitude"), F.col("longitude"), degrees)
    month = F.trunc("collection_date_parsed", "month").alias("month")
    places = valid.select("sample_id", lat.alias("lat"), lon.alias("lon"), month).distinct()
    reads = clean.where(F.col("abundance") > 0).join(taxonomy.withColumnRenamed("taxon", "phylum"), "asv_id", "left") \
        .groupBy("sample_id", "phylum").agg(F.sum("abundance").alias("reads"))
    return places.join(reads, "sample_id").groupBy(*_AREA, "month", "phylum").agg(
        F.sum("reads").alias("reads"), F.hll_sketch_agg("sample_id", F.lit(SKETCH_BITS)).alias("samples"))


def add_months(months: DataFrame, store: str) -> None:
    """Appends ``month_totals`` to the store; a month that is there already is superseded as a whole."""
    months.withColumn("added", F.current_timestamp()).write.mode("append").parquet(store)


def stored_months(spark: SparkSession, store: str) -> DataFrame:
    """The store's rows, those of each month as last added."""
    rows = spark.read.parquet(store)
    last = rows.groupBy("month").agg(F.max("added").alias("added"))
    return rows.join(last, ["month", "added"]).drop("added")


def survey_totals(months: DataFrame) -> DataFrame:
    """(level, lat, lon, month, phylum, reads, samples) with subtotals, from the rows of ``stored_months``.

    Level 3 holds area, month and phylum, level 2 area and month, level 1 the
    area, and level 0 everything; ``samples`` is estimated from merged sketches.
    Each level is summed from the one below it.
    """
    merged = [F.sum("reads").alias("reads"), F.hll_union_agg("samples").alias("samples")]
    levels, found = {3: months}, None
    for level, keys in ((2, [*_AREA, "month"]), (1, _AREA), (0, [])):
        levels[level] = levels[level + 1].groupBy(*keys).agg(*merged)
    for level, rows in levels.items():
        own = rows.where(F.col("reads").isNotNull()).select(
            F.lit(level).alias("level"), *[F.col(c) if c in rows.columns else F.lit(None).cast(t).alias(c)
                                           for c, t in (("lat", "int"), ("lon", "int"), ("month", "date"), ("phylum", "string"))],
            "reads", F.hll_sketch_estimate("samples").alias("samples"))
        found = own if found is None else found.unionByName(own)
    return found
