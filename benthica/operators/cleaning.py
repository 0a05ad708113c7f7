"""Typing of the raw sample sheet.

A sheet arrives with every cell as text. Cleaning repairs the header, turns
missing-value markers into nulls, reads coordinates, depth and temperature
as numbers and parses the collection date. All steps are one narrow
projection: no shuffle, no Python evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from benthica.functions.parse import as_double, parse_day, parse_timestamp
from benthica.functions.text import (DECIMAL, ISO_DATETIME, MISSING_MARKERS, WHITESPACE,
                                     null_markers)
from benthica.sqlref import sql_list

# The columns every sample sheet must carry, in their canonical spelling.
REQUIRED_COLUMNS: tuple[str, ...] = (
    "sample_id", "collection_date", "latitude", "longitude",
    "depth_m", "species", "image_ref", "asv_table_ref",
)
# Columns read as numbers when present; the temperature is optional.
NUMERIC_COLUMNS: tuple[str, ...] = ("latitude", "longitude", "depth_m", "env_temperature")
DATE_COLUMN = "collection_date"
PARSED_DATE_COLUMN = "collection_date_parsed"


class MissingColumnError(ValueError):
    """A required column is absent from a sample sheet."""


def repaired_names(raw_names: list[str], required: tuple[str, ...] = REQUIRED_COLUMNS) -> list[str]:
    """Header names trimmed of white space, with case variants of required names repaired.

    A name that equals a required name ignoring case becomes that name unless
    the exact name is already present. A name that would then repeat an
    earlier one (Spark resolves names ignoring case) gets its position as a
    suffix, so every column stays addressable.
    """
    trimmed = [name.strip() for name in raw_names]
    present = set(trimmed)
    by_lower = {name.lower(): name for name in required}
    names: list[str] = []
    for name in trimmed:
        canonical = by_lower.get(name.lower())
        if canonical is not None and canonical != name and canonical not in present:
            present.add(canonical)
            name = canonical
        names.append(name)
    seen: set[str] = set()
    unique: list[str] = []
    for position, name in enumerate(names, start=1):
        if name.lower() in seen:
            name = f"{name}_{position}"
        seen.add(name.lower())
        unique.append(name)
    return unique


def repair_headers(df: DataFrame, required: tuple[str, ...] = REQUIRED_COLUMNS) -> DataFrame:
    """The sheet with its header repaired by position."""
    return df.toDF(*repaired_names(df.columns, required))


def require_columns(df: DataFrame, required: tuple[str, ...] = REQUIRED_COLUMNS) -> DataFrame:
    """The sheet unchanged, or an error naming the first missing required column."""
    present = set(df.columns)
    for name in required:
        if name not in present:
            raise MissingColumnError(f"required column missing: {name}")
    return df


def sample_headers(spark: SparkSession, df: DataFrame,
                   required: tuple[str, ...] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per header column: position, raw name, repaired name, required flag.

    Fails, naming the column, when a required column is missing after repair.
    Only the schema is read.
    """
    raw = list(df.columns)
    names = repaired_names(raw, required)
    missing = [name for name in required if name not in names]
    if missing:
        raise MissingColumnError(f"required column missing: {missing[0]}")
    schema = StructType([
        StructField("position", IntegerType(), False),
        StructField("raw_name", StringType(), False),
        StructField("name", StringType(), False),
        StructField("required", BooleanType(), False),
    ])
    rows = [(i, r, n, n in required) for i, (r, n) in enumerate(zip(raw, names), start=1)]
    return spark.createDataFrame(rows, schema)


def normalize_missing(df: DataFrame, markers: tuple[str, ...] = MISSING_MARKERS) -> DataFrame:
    """Every text cell equal to a missing-value marker becomes null."""
    return df.select(*[
        null_markers(F.col(f.name), markers).alias(f.name) if isinstance(f.dataType, StringType)
        else F.col(f.name)
        for f in df.schema.fields
    ])


def coerce_numeric(df: DataFrame, cols: tuple[str, ...] = NUMERIC_COLUMNS) -> DataFrame:
    """The given columns, where present, as doubles; text that is no number is null."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: as_double(F.col(c), types[c]) for c in cols if c in types})


def parse_dates(df: DataFrame, col: str = DATE_COLUMN, out: str = PARSED_DATE_COLUMN,
                formats: tuple[str, ...] = ()) -> DataFrame:
    """Adds the parsed collection date and keeps its text.

    Text that is no ISO date is read by the first fitting pattern of ``formats``.
    """
    return df.withColumn(out, F.coalesce(parse_timestamp(F.col(col)), parse_day(F.col(col), formats)) if formats
                         else parse_timestamp(F.col(col)))


def clean_samples(raw: DataFrame, markers: tuple[str, ...] = MISSING_MARKERS,
                  required: tuple[str, ...] = REQUIRED_COLUMNS, date_formats: tuple[str, ...] = ()) -> DataFrame:
    """The raw sheet typed: header repaired, markers nulled, numbers and dates read."""
    df = require_columns(repair_headers(raw, required), required)
    return parse_dates(coerce_numeric(normalize_missing(df, markers)), formats=date_formats)


# Reference SQL over the view survey_samples: what clean_samples returns.
_MARKERS_SQL = sql_list(MISSING_MARKERS)
_SHEET_COLUMNS = ("sample_id", "collection_date", "latitude", "longitude", "depth_m",
                  "species", "image_ref", "asv_table_ref", "env_temperature", "remarks")
_NUMBER_SQL = "TRY_CAST(NULLIF(regexp_extract({c}, '^" + WHITESPACE + "*(" + DECIMAL + ")" + \
    WHITESPACE + "*$', 1), '') AS DOUBLE)"
_DATE_SQL = "TRY_CAST(NULLIF(regexp_extract({c}, '^" + WHITESPACE + "*(" + ISO_DATETIME + ")" + \
    WHITESPACE + "*$', 1), '') AS TIMESTAMP)"

CLEAN_SAMPLES_SQL = (
    "SELECT " + ", ".join(
        _NUMBER_SQL.replace("{c}", c) + f" AS {c}" if c in NUMERIC_COLUMNS else c
        for c in _SHEET_COLUMNS)
    + ", " + _DATE_SQL.replace("{c}", "collection_date") + " AS collection_date_parsed\n"
    + "FROM (SELECT " + ", ".join(
        f"CASE WHEN {c} IN {_MARKERS_SQL} THEN NULL ELSE {c} END AS {c}" for c in _SHEET_COLUMNS)
    + " FROM survey_samples) AS marked"
)
