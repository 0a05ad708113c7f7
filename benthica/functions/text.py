"""Column expressions for the text cells of raw survey sheets.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and is evaluated on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cells that mean "no value" on a sample sheet, matched against the whole,
# untrimmed cell, case-sensitive: the sheet's own markers first, then the
# tokens a pandas CSV reader also treats as missing.
MISSING_MARKERS: tuple[str, ...] = (
    "", "NA", "N/A", "NULL", "-999", "-9999",
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "NaN", "None", "n/a", "nan", "null",
)

# One white-space character: ASCII controls plus every Unicode separator,
# written so that Java regular expressions and RE2 read it the same way.
WHITESPACE = r"[\t\n\x0B\f\r\x85\p{Z}]"

# A plain decimal number: sign, digits with an optional fraction (or a
# fraction alone), optional exponent.
DECIMAL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# A count cell: sign, digits, optional fraction, optional exponent.
COUNT_NUMBER = r"[+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?"

# An ISO date, optionally followed by 'T' or a space and a time of day.
ISO_DATETIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?"


def null_markers(c: Column, markers: tuple[str, ...] = MISSING_MARKERS) -> Column:
    """The cell, or null when it is one of the missing-value markers."""
    return F.when(~c.isin(*markers), c)


def is_blank(c: Column) -> Column:
    """True for null text or text made only of white space."""
    return c.isNull() | c.rlike(f"^{WHITESPACE}*$")


def trim_ws(c: Column) -> Column:
    """Text without surrounding white space (tabs and line breaks included)."""
    return F.regexp_replace(c, f"^{WHITESPACE}+|{WHITESPACE}+$", "")


def basename(c: Column) -> Column:
    """The part of a path after its last '/', or the whole text without one."""
    return F.substring_index(c, "/", -1)


def image_join_key(image_ref: Column, *row: Column) -> Column:
    """The file-name join key of an image reference, spread when the reference is null.

    Most rows have no image; as a join key their nulls would all hash to one
    task. A null reference gets instead a text that no file name can equal (it
    starts with a NUL character), made from a hash of the row so that the rows
    spread over all tasks and land in the same place on a retry.
    """
    salt = F.concat(F.lit("\u0000"), F.xxhash64(*row).cast("string"))
    return F.coalesce(basename(image_ref), salt)


def split_key(name: str) -> Column:
    """A text column as a join key whose most frequent values adaptive execution can split.

    It splits a key only where both sides are shuffled for the join. A side grouped
    by the plain column would not be; this expression of equal value makes it so.
    """
    return F.concat(F.col(name), F.lit(""))
