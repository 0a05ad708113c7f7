"""Readers for the survey's stored tables.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers return lazy DataFrames, so column pruning and filters reach the scan.

A table stored as a single small file gives a single scan task, and every
narrow step after it (text parsing, partial aggregation) would then run on
one core. When the scan yields fewer partitions than the session's default
parallelism, the reader spreads the rows by a hash of a few key columns;
large inputs with many splits are left as they are. For the count table the
key is the (sample, variant) pair, the very grouping of its first
aggregation, so that aggregation reuses the spread instead of shuffling again.
"""

from __future__ import annotations

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession

SAMPLES = "survey_samples"
COUNTS = "asv_counts"
IMAGES = "image_files"
THUMBNAILS = "thumbnail_index"
GRID = "env_cells"
CHECKLIST = "taxon_checklist"
MATRIX_LINES = "count_matrix_lines"
SHEETS = "survey_sheet_csv"

# Hash keys used to spread a table read as too few partitions; photo bytes
# are never moved this way.
SPREAD_KEYS: dict[str, tuple[str, ...]] = {
    SAMPLES: ("sample_id", "collection_date"),
    COUNTS: ("sample_id", "asv_id"),
    GRID: ("lat", "lon"),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def arriving_files(tables_dir: str, name: str) -> str:
    """What a stream reads of a stored table, be it a single file or a folder of files.

    A stream takes the path of a single file only as a pattern, so the last letter stands in brackets.
    """
    path = table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def spread(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``df`` hash-partitioned on ``keys`` when it has fewer partitions than the cluster has cores."""
    if not keys:
        return df
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except (AttributeError, PySparkNotImplementedError):
        # A session without a local context (Spark Connect) cannot tell; leave the input as is.
        return df
    return df if partitions >= target else df.repartition(target, *keys)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table of the folder ``tables_dir``."""
    df = spark.read.parquet(table_path(tables_dir, name))
    keys = tuple(k for k in SPREAD_KEYS.get(name, ()) if k in df.columns)
    return spread(df, keys)
