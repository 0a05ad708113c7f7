"""Global running totals and exact quantiles without single-task windows.

A running total over a global order is computed in three distributed steps:
Spark range-partitions and sorts the rows; each task adds up its own rows
in order (Arrow batches, NumPy cumulative sums); the per-partition totals,
one row per partition, become offsets that are broadcast back. The sorted,
tagged rows are checkpointed to the shared checkpoint folder in between, so
both uses see the same partitioning.

Exact quantiles then pick, per group, the values at the two ranks around
q * (n - 1) and interpolate. The wanted ranks are a few rows per group and
meet the values in a join on the group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from benthica.workspace import checkpointed

QUARTILES = (0.25, 0.5, 0.75)


def number_rows(df: DataFrame, order: list[Column], out: str = "position") -> DataFrame:
    """Adds ``out``: the row number from 1 in a global order, computed without one-task windows.

    Rows are range-partitioned and sorted by Spark, tagged with
    ``monotonically_increasing_id`` (partition index in the high bits, row
    index within the partition in the low bits) and checkpointed to the
    shared checkpoint folder, so that the per-partition row counts and the
    tagged rows come from the same materialised partitioning. The counts (one
    row per partition) are turned into offsets and broadcast back.
    """
    tagged = checkpointed(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), 33)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.withColumn(out, (F.col("_offset") + local + 1).cast("bigint")) \
        .drop("_mid", "_part", "_offset")


def _local_totals(batches):
    carried = {}
    for batch in batches:
        part = batch.column("_pid").to_numpy(zero_copy_only=False)
        weight = batch.column("_w").to_numpy(zero_copy_only=False).astype(np.int64)
        if len(weight) == 0:
            continue
        pid = int(part[0])
        local = np.cumsum(weight) + carried.get(pid, 0)
        carried[pid] = int(local[-1])
        yield batch.append_column("_local_end", pa.array(local, pa.int64()))


def running_total(df: DataFrame, order: list[Column], weight: Column, out: str = "_cum_end") -> DataFrame:
    """Adds ``out``: the sum of ``weight`` over all rows up to and including this one."""
    sorted_rows = df.orderBy(*order).withColumn("_w", weight.cast("bigint")) \
        .withColumn("_pid", F.spark_partition_id())
    schema = StructType(sorted_rows.schema.fields + [StructField("_local_end", LongType())])
    tagged = checkpointed(sorted_rows.mapInArrow(_local_totals, schema))
    sizes = tagged.groupBy("_pid").agg(F.max("_local_end").alias("_size"))
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    joined = tagged.join(F.broadcast(offsets), "_pid")
    return joined.withColumn(out, F.col("_offset") + F.col("_local_end")) \
        .drop("_pid", "_w", "_local_end", "_offset")


def exact_quantiles(counts: DataFrame, group: str, value: str, weight: str,
                    qs: tuple[float, ...] = QUARTILES) -> DataFrame:
    """Interpolated quantiles per group from a (group, value, weight) table.

    Quantile q is the value at position q * (n - 1) of the group's sorted
    values (from 0), interpolated linearly between neighbours. Returns
    (group, q, lo_value, hi_value, fraction) so callers interpolate in their
    own type.
    """
    ranked = running_total(counts, [F.col(group).asc(), F.col(value).asc()], F.col(weight))
    ranked = ranked.withColumn("_start", F.col("_cum_end") - F.col(weight))
    bounds = ranked.groupBy(group).agg(F.min("_start").alias("_base"), F.sum(weight).alias("_n"))
    wanted = bounds.withColumn("q", F.explode(F.array(*[F.lit(float(q)) for q in qs]))) \
        .withColumn("_pos", F.col("q") * (F.col("_n") - 1)) \
        .withColumn("_lo", F.floor("_pos")).withColumn("_hi", F.ceil("_pos")) \
        .withColumn("fraction", F.col("_pos") - F.col("_lo"))
    ranks = wanted.select(group, "q", "_base", F.explode(F.array(
        F.struct(F.lit("lo").alias("side"), F.col("_lo").alias("rank")),
        F.struct(F.lit("hi").alias("side"), F.col("_hi").alias("rank")))).alias("_r")) \
        .select(group, "q", (F.col("_base") + F.col("_r.rank")).alias("_at"), F.col("_r.side").alias("side"))
    hits = ranked.alias("v").join(
        ranks.alias("w"),
        (F.col(f"v.{group}") == F.col(f"w.{group}")) & (F.col("v._start") <= F.col("w._at"))
        & (F.col("w._at") < F.col("v._cum_end")))
    picked = hits.groupBy(F.col(f"w.{group}").alias(group), F.col("w.q").alias("q")).agg(
        F.max(F.when(F.col("side") == "lo", F.col(f"v.{value}"))).alias("lo_value"),
        F.max(F.when(F.col("side") == "hi", F.col(f"v.{value}"))).alias("hi_value"))
    return picked.join(wanted.select(group, "q", "fraction"), [group, "q"])


from benthica.functions.tasks import ship_with_tasks

ship_with_tasks(__name__)
