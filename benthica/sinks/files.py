"""Writers for the survey's outputs: CSV and JSON Lines folders, catalog tables.

Outputs are folders of part files written by the executors in parallel, so
no row passes through the driver. CSV settings are chosen so that a folder
reads back to the same rows: quotes are doubled, white space is kept, empty
text is quoted while null is left empty, and timestamps are ISO 8601 with
microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_WRITE_OPTIONS = {
    "header": True, "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT, "timestampFormat": TIMESTAMP_FORMAT,
}
# On reading, an unquoted empty field is null and a quoted one is empty text:
# the reader's null marker is set to a text no writer produces unquoted.
_NULL_MARKER = "\u0000null\u0000"
CSV_READ_OPTIONS = dict(CSV_WRITE_OPTIONS, multiLine=True, nullValue=_NULL_MARKER)
JSON_OPTIONS = {"ignoreNullFields": False, "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
                "timestampFormat": TIMESTAMP_FORMAT, "encoding": "UTF-8"}


def write_csv(df: DataFrame, path: str) -> str:
    """Replaces ``path`` with a header CSV folder of ``df``."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A CSV folder written by ``write_csv``, read with the given schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def write_tsv(df: DataFrame, path: str) -> str:
    """Replaces ``path`` with a folder of tab-separated text with headers."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS, sep="\t").csv(path)
    return path


def read_tsv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A folder written by ``write_tsv``, read with the given schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS, sep="\t").csv(path)


def write_json(df: DataFrame, path: str) -> str:
    """Replaces ``path`` with a JSON Lines folder; nulls are written as null."""
    df.write.mode("overwrite").options(**JSON_OPTIONS).json(path)
    return path


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A JSON Lines folder written by ``write_json``, read with the given schema."""
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)


def write_report(df: DataFrame, path: str) -> str:
    """Writes a small report (a handful of rows) as one JSON Lines file."""
    return write_json(df.coalesce(1), path)


def write_table(df: DataFrame, name: str, path: str) -> str:
    """Replaces the catalog table ``name`` with the rows of ``df``, stored at ``path``.

    The table is external: its data lives at a path the caller owns, so a
    later session can replace it even when its catalog has forgotten it.
    """
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return name


def write_parquet(df: DataFrame, path: str) -> str:
    """Replaces ``path`` with a Parquet folder of ``df``."""
    df.write.mode("overwrite").parquet(path)
    return path
