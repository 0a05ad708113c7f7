"""Readers for sample sheets, count matrices and processed outputs.

Sheets and matrices are read with every cell as text, exactly as submitted,
so that cleaning decides what each cell means.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from benthica.operators.abundance import counts_to_long
from benthica.sinks.files import read_csv
from benthica.workspace import read_parquet_or_none

SHEET_OPTIONS = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8",
                 "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
                 "nullValue": "\u0000null\u0000", "mode": "PERMISSIVE"}

# The columns of validated sample rows, as written by the ingest job.
VALIDATED_SCHEMA = (
    "sample_id string, collection_date string, latitude double, longitude double, "
    "depth_m double, species string, image_ref string, asv_table_ref string, "
    "env_temperature double, remarks string, collection_date_parsed timestamp_ntz, "
    "image_available boolean, invalid_reasons string, is_valid boolean")


def read_samples(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """A sample sheet CSV with a header, every column as text.

    ``multiline`` allows quoted cells with line breaks; turn it off for very
    large sheets without them, so that files can be split across tasks.
    """
    return spark.read.options(**SHEET_OPTIONS, multiLine=multiline).csv(path)


def read_counts(spark: SparkSession, path: str, optional: bool = False,
                prefix: str = "ASV", max_columns: int = 200_000) -> DataFrame | None:
    """A tab-separated sample by variant matrix, as long text rows.

    With ``optional`` a missing file gives None instead of an error.
    """
    try:
        wide = spark.read.options(**SHEET_OPTIONS, sep="\t", maxColumns=max_columns).csv(path)
        columns = wide.columns
    except AnalysisException as exc:
        if optional and exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    variants = [c for c in columns if c != columns[0]]
    return counts_to_long(wide, columns[0], prefix, variants)


def read_processed(spark: SparkSession, valid_csv: str, unified: str) -> DataFrame | None:
    """A stage's processed samples: the cleaned valid rows if written, else the unified table.

    Returns None when neither exists.
    """
    try:
        return read_csv(spark, valid_csv, VALIDATED_SCHEMA)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
    return read_parquet_or_none(spark, unified)
