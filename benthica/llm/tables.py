"""Written tables and row numbers shared by the corpus operators."""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from benthica.workspace import shared_root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """An unused folder under the cluster's shared checkpoint folder."""
    return f"{shared_root(spark)}/benthica/llm/{purpose}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as a Parquet table in the shared folder and read again.

    Lineage ends here, so a lost executor costs no recomputation of what came
    before, and every later reader sees the same rows.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, keys: list[str], order: list[str | Column], out: str = "nth") -> DataFrame:
    """``df`` with ``out``: each row's position, from 0, among the rows of equal ``keys`` in ``order``.

    The rows are range-partitioned on keys and order together, so a key with
    very many rows spreads over many tasks. Each task's rows are numbered in
    place; one count for each key and task then moves them to their place.
    """
    placed = written(df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
                     .withColumn("_at", F.monotonically_increasing_id()), "numbered")
    placed = placed.withColumn("_task", F.shiftright("_at", 33))
    own = [F.col(k).alias(f"_key_{k}") for k in keys]
    spans = placed.groupBy(*own, F.col("_task").alias("_of")).agg(F.min("_at").alias("_from"), F.count("*").alias("_n"))
    before = Window.partitionBy(*[f"_key_{k}" for k in keys]).orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    same = F.col("_task") == F.col("_of")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    return placed.join(spans, same).withColumn(out, F.col("_before") + F.col("_at") - F.col("_from")) \
        .drop("_at", "_task", "_of", "_from", "_n", "_before", *[f"_key_{k}" for k in keys])


def with_unique_ids(docs: DataFrame, work: Callable[[DataFrame], DataFrame], *others: str) -> DataFrame:
    """``work(docs)`` for a ``docs`` whose doc_id may be null or repeat.

    Such a table is written with its rows numbered in the order of doc_id, nulls
    first, and ``work`` sees the numbers as doc_id. In the result doc_id and the
    columns ``others`` hold the rows' own ids again. Other tables are used as they are.
    """
    if docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null").isEmpty():
        return work(docs)
    # the place in the input splits an id that very many rows share
    rows = written(docs.withColumn("_at", F.monotonically_increasing_id()).repartitionByRange("doc_id", "_at")
                   .sortWithinPartitions("doc_id", "_at").withColumn("_row", F.monotonically_increasing_id()).drop("_at"), "rows")
    found = work(rows.withColumn("doc_id", F.col("_row")).drop("_row"))
    columns = found.columns
    for column in ("doc_id", *others):
        own = rows.select(F.col("_row").alias(column), F.col("doc_id").alias("_own"))
        found = found.join(own, column).drop(column).withColumnRenamed("_own", column)
    return found.select(columns)


def takes_any_ids(*others: str):
    """Makes an operator on documents of unique doc_id take any table, see ``with_unique_ids``."""
    def wrap(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(operator)
        def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
            return with_unique_ids(docs, lambda rows: operator(rows, *args, **kwargs), *others)
        return run
    return wrap


# Bytes of a small table that may be sent whole to every executor.
BROADCAST_BYTES = 64 << 20


def join_small(large: DataFrame, small: DataFrame, key: str, how: str, row_bytes: str = "16") -> DataFrame:
    """``large`` joined to the written table ``small``, which is sent to all executors if it is measured to be small.

    ``row_bytes`` is the SQL expression of a row's size. Beyond the limit both sides are shuffled.
    """
    size = small.agg(F.sum(F.expr(row_bytes).cast("long"))).first()[0] or 0
    return large.join(F.broadcast(small) if size <= BROADCAST_BYTES else small, key, how)


# A key with more than one in this many rows is joined apart from the others, so there are fewer such keys than this.
HOT_SHARE = 10_000


def join_counted(rows: DataFrame, table: DataFrame, key: str | list[str], count: str, hot_share: int = HOT_SHARE) -> DataFrame:
    """The inner join of ``rows`` to ``table``, which has each ``key`` once and in ``count`` its number of rows.

    Keys that hold more than one in ``hot_share`` rows are sent to all executors;
    they are fewer than that by definition. The others are spread by a shuffle.
    Both tables are read more than once, so they should be written. ``count`` is not returned.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    often = F.col(count) * hot_share > total
    hot = F.broadcast(table.where(often).drop(count))
    rare = rows.join(F.broadcast(table.where(often).select(key)), key, "left_anti").join(table.where(~often).drop(count), key)
    return rows.join(hot, key).unionByName(rare)
