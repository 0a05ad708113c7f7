"""Marine heatwaves in the gridded environment, and the samples taken during them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from benthica.functions.text import split_key
from benthica.operators.environment import match_environment

HEATWAVE_QUANTILE = 0.9
HEATWAVE_STEPS = 5
_CELL = ["lat", "lon"]


def marine_heatwaves(cells: DataFrame, quantile: float = HEATWAVE_QUANTILE, least_steps: int = HEATWAVE_STEPS) -> DataFrame:
    """One row per run of ``least_steps`` or more consecutive time steps at which a cell is warmer than its own threshold.

    The threshold is the given quantile of all of the cell's temperatures. The
    steps are those of the whole grid, so a step at which the cell has no value
    ends a run. All rows of a cell are brought together once; a cell holds no more
    of them than the grid has steps.
    """
    times = cells.where(F.col("time").isNotNull()).select("time").distinct() \
        .withColumn("step", F.row_number().over(Window.orderBy("time")))
    known = cells.where(F.col("time").isNotNull() & F.col("sea_surface_temp").isNotNull() & ~F.isnan("sea_surface_temp"))
    values = known.join(times, "time").repartition(*_CELL).groupBy(*_CELL, "step") \
        .agg(F.max("time").cast("timestamp_ntz").alias("time"), F.max("sea_surface_temp").alias("value"))
    cell = Window.partitionBy(*_CELL)
    threshold = F.percentile("value", F.lit(quantile)).over(cell)
    # within a run, the step and the row's number among the warm rows grow alike
    warm = values.withColumn("threshold", threshold).where(F.col("value") > F.col("threshold")) \
        .withColumn("_run", F.col("step") - F.row_number().over(cell.orderBy("step")))
    return warm.groupBy(*_CELL, "_run").agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.count(F.lit(1)).alias("steps"),
        F.max("threshold").alias("threshold"), F.max("value").alias("peak_temp"), F.avg("value").alias("mean_temp")) \
        .where(F.col("steps") >= least_steps).drop("_run")


def heatwave_samples(valid: DataFrame, cells: DataFrame, heatwaves: DataFrame) -> DataFrame:
    """Every valid row whose grid cell was in a heatwave in the row's week, with the heatwave and its day.

    Rows meet the heatwaves of their own cell only, of which at most one covers the week.
    """
    matched = match_environment(valid, cells, keep=("species", "depth_m"))
    waves = heatwaves.select(F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), "start_time", "end_time", "peak_temp")
    here = (split_key("cell_lat") == split_key("_lat")) & (split_key("cell_lon") == split_key("_lon"))
    day = F.datediff("collection_date_parsed", "start_time")
    return matched.join(waves, here & F.col("week").between(F.col("start_time"), F.col("end_time"))).select(
        "sample_id", "collection_date_parsed", "species", "depth_m", "cell_lat", "cell_lon", "distance_km",
        "start_time", "end_time", "peak_temp", day.cast("bigint").alias("day"))
