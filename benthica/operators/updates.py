"""Bringing the stored survey up to date with submitted sheets.

The rows that the latest sheet has for a sample replace all rows stored for it.
Before and after are compared as counted values, column by column, so repeated
rows and nulls take part and no sample's rows are gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benthica.operators.validation import CONSOLIDATED_FIELDS
from benthica.sources.sheets import OPTIONAL_COLUMNS

# Where a stored row comes from: null for those of the survey's first sheet.
ORIGIN = ("received_at", "file_name")


def latest_rows(submitted: DataFrame, stored: DataFrame) -> DataFrame:
    """Of the valid ``submitted`` rows (with ``ORIGIN``) those of each sample's latest file, unless the store has a later one."""
    order = F.struct(*ORIGIN)
    files = submitted.groupBy("sample_id").agg(F.max(order).alias("_latest"))
    known = stored.where(F.col("file_name").isNotNull()).groupBy("sample_id").agg(F.max(order).alias("_known"))
    wanted = files.join(known, "sample_id", "left").where(F.col("_known").isNull() | (F.col("_latest") > F.col("_known")))
    wanted = wanted.select(F.col("sample_id").alias("_id"), "_latest")
    return submitted.join(wanted, (F.col("sample_id") == F.col("_id")) & (order == F.col("_latest"))).select(submitted.columns)


def fill_lacking_columns(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """``rows`` (with the ``columns`` of their file) where a column that the file lacks holds the sample's only stored value."""
    kept = stored.groupBy(F.col("sample_id").alias("_id")).agg(
        *[F.when(F.min(c) == F.max(c), F.min(c)).alias(f"_only_{c}") for c in OPTIONAL_COLUMNS])
    has = {c: F.array_contains("columns", c) for c in OPTIONAL_COLUMNS}
    return rows.join(kept, F.col("sample_id") == F.col("_id"), "left").withColumns(
        {c: F.when(has[c], F.col(c)).otherwise(F.col(f"_only_{c}")) for c in OPTIONAL_COLUMNS}).select(rows.columns)


def _counted_values(rows: DataFrame, side: int) -> DataFrame:
    """Each field of each row, and the row as a whole, as text, with +1 or -1."""
    numbers = {name for name, dtype in rows.dtypes if dtype == "double"}
    # adding zero makes -0.0 the same as 0.0
    own = {c: (F.col(c) + F.lit(0.0) if c in numbers else F.col(c)).cast("string") for c in CONSOLIDATED_FIELDS}
    whole = F.to_json(F.struct(*[v.alias(c) for c, v in own.items()]))
    values = F.array(F.struct(F.lit("").alias("field"), whole.alias("value")),
                     *[F.struct(F.lit(c).alias("field"), v.alias("value")) for c, v in own.items()])
    return rows.select("sample_id", F.lit(side).alias("side"), F.inline(values))


def compare_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """(sample_id, change, rows_before, rows_after, changed_columns) for every sample of either table.

    ``change`` is ``added``, ``removed``, ``unchanged`` or ``changed``. A column
    has changed if its values, counted, are not the same.
    """
    values = _counted_values(before, -1).unionByName(_counted_values(after, 1)) \
        .groupBy("sample_id", "field", "value").agg(F.sum("side").alias("more"), F.count_if(F.col("side") < 0).alias("_before"),
                                                    F.count_if(F.col("side") > 0).alias("_after"))
    whole = F.col("field") == ""
    found = values.groupBy("sample_id").agg(
        F.sum(F.when(whole, F.col("_before"))).alias("rows_before"), F.sum(F.when(whole, F.col("_after"))).alias("rows_after"),
        F.collect_set(F.when(F.col("more") != 0, F.col("field"))).alias("_differ"))
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed") \
        .when(F.array_contains("_differ", ""), "changed").otherwise("unchanged")
    columns = F.filter(F.array(*map(F.lit, CONSOLIDATED_FIELDS)),
                       lambda c: (F.col("rows_before") > 0) & F.array_contains("_differ", c))
    return found.select("sample_id", change.alias("change"), "rows_before", "rows_after", columns.alias("changed_columns"))
