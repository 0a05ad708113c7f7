"""Typed readings of text cells: decimals, timestamps and integer counts.

Spark's own casts accept more than a sheet reader should (``1d``, ``2f``,
``0x1p3`` as numbers, ``2023-1-1`` as a date), so each cast is guarded by a
pattern first. Text the pattern rejects becomes null rather than an error,
which keeps the expressions safe under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from benthica.functions.text import COUNT_NUMBER, DECIMAL, ISO_DATETIME, WHITESPACE, trim_ws


def _is_text(dtype: DataType) -> bool:
    return isinstance(dtype, StringType)


def parse_double(c: Column) -> Column:
    """A plain decimal number, ignoring surrounding white space; else null."""
    digits = F.regexp_extract(c, f"^{WHITESPACE}*({DECIMAL}){WHITESPACE}*$", 1)
    return F.when(digits != "", digits.try_cast("double"))


def parse_timestamp(c: Column) -> Column:
    """An ISO date or date-time, trimmed, as a zoneless timestamp.

    Dates that do not exist on the calendar, and times out of range, give null.
    """
    text = F.regexp_extract(c, f"^{WHITESPACE}*({ISO_DATETIME}){WHITESPACE}*$", 1)
    return F.when(text != "", text.try_cast("timestamp_ntz"))


def parse_day(c: Column, formats: tuple[str, ...]) -> Column:
    """Midnight of the day that the first fitting pattern of ``formats`` reads from the whole trimmed text, else null.

    A fitting pattern gives a date of the calendar; others are tried in turn.
    """
    days = [F.try_to_date(trim_ws(c), f) for f in formats]
    real = [F.when(d.between(F.lit("0001-01-01").cast("date"), F.lit("9999-12-31").cast("date")), d) for d in days]
    return (F.coalesce(*real) if real else F.lit(None).cast("date")).cast("timestamp_ntz")


def parse_count(c: Column) -> Column:
    """An integer read count: decimals truncate toward zero, anything else is 0.

    Forms without an exponent are cut at the decimal point, so long integers
    stay exact; forms with one go through a wide decimal.
    """
    valid = c.rlike(rf"^{COUNT_NUMBER}\z")
    has_exponent = c.contains("e") | c.contains("E")
    whole = F.regexp_extract(c, r"^([+-]?[0-9]+)", 1).try_cast("bigint")
    scaled = c.try_cast("decimal(38,18)").try_cast("bigint")
    value = F.when(valid & has_exponent, scaled).when(valid, whole)
    return F.coalesce(value, F.lit(0).cast("bigint"))


def as_double(c: Column, dtype: DataType) -> Column:
    """A numeric column as double, parsing it first when it is stored as text."""
    return parse_double(c) if _is_text(dtype) else c.cast("double")


def as_timestamp(c: Column, dtype: DataType) -> Column:
    """A date column as timestamp_ntz, parsing it first when it is text."""
    return parse_timestamp(c) if _is_text(dtype) else c.cast("timestamp_ntz")
