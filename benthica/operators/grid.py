"""Statistics over the gridded ocean environment.

The grid arrives as one row per cell and time step with one column per
variable (a static variable lives on rows whose time is null). It is
turned once into the long form ``(variable, time, lat, lon, value)``; every
statistic is then a ``groupBy`` on the variable, with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benthica.operators.areas import area_corner
from benthica.sqlref import with_views

TIMED_VARIABLES: tuple[str, ...] = ("sea_surface_temp", "chlorophyll_a", "salinity", "dissolved_oxygen")
STATIC_VARIABLES: tuple[str, ...] = ("bathymetry",)
VARIABLES = TIMED_VARIABLES + STATIC_VARIABLES


def load_grid(cells: DataFrame, variables: tuple[str, ...] = VARIABLES) -> DataFrame:
    """One row per cell, time step and variable with a value; NaN and null are left out."""
    present = [v for v in variables if v in cells.columns]
    typed = cells.select(F.col("time").cast("timestamp_ntz").alias("time"),
                         F.col("lat").cast("double").alias("lat"),
                         F.col("lon").cast("double").alias("lon"),
                         *[F.col(v).cast("double").alias(v) for v in present])
    long = typed.unpivot(["time", "lat", "lon"], present, "variable", "value")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value")) \
        .select("variable", "time", "lat", "lon", "value")


REGRID_DEGREES = 5


def regrid(long: DataFrame, degrees: int = REGRID_DEGREES) -> DataFrame:
    """The long grid on cells of ``degrees``, a divisor of 90: (variable, time, cell_lat, cell_lon, value, n_cells, filled).

    A value is the mean of the source cells in it, weighted by area. A cell without
    any takes the weighted mean of the cells that touch it, also across the 180th
    meridian; such filled values fill no other cell.
    """
    def mean(value: str, lat: Column) -> Column:
        weight = F.cos(F.radians(lat))
        # rounding must not push a mean out of the range of its values
        return F.greatest(F.least(F.sum(F.col(value) * weight) / F.sum(weight), F.max(value)), F.min(value))

    lat, lon = area_corner(F.col("lat"), F.col("lon"), degrees)
    field = ["variable", "time"]
    cells = long.withColumns({"cell_lat": lat, "cell_lon": lon}).groupBy(*field, "cell_lat", "cell_lon").agg(
        mean("value", F.col("lat")).alias("value"), F.count(F.lit(1)).alias("n_cells"))
    steps = [(a, b) for a in (-degrees, 0, degrees) for b in (-degrees, 0, degrees)]
    # every value goes to its own cell and the eight around it; a cell that gets its own keeps only that
    around = F.explode(F.array(*[F.struct((F.col("cell_lat") + a).alias("lat"), (F.pmod(F.col("cell_lon") + 180 + b, F.lit(360)) - 180)
                                          .alias("lon"), F.lit(a == b == 0).alias("own")) for a, b in steps]))
    spread = cells.withColumn("_to", around).where(F.col("_to.lat").between(-90, 90 - degrees))
    own = F.max(F.when(F.col("_to.own"), F.struct("value", "n_cells")))
    return spread.groupBy(*field, F.col("_to.lat").alias("cell_lat"), F.col("_to.lon").alias("cell_lon")).agg(
        own.alias("_own"), mean("value", spread["cell_lat"] + degrees / 2).alias("_near")).select(
            *field, "cell_lat", "cell_lon", F.coalesce("_own.value", "_near").alias("value"),
            F.coalesce("_own.n_cells", F.lit(0)).cast("bigint").alias("n_cells"), F.col("_own").isNull().alias("filled"))


def grid_catalog(cells: DataFrame, timed: tuple[str, ...] = TIMED_VARIABLES,
                 static: tuple[str, ...] = STATIC_VARIABLES) -> DataFrame:
    """Each variable with its dimensions and the number of distinct coordinates.

    Timed variables are measured over rows with a time, static ones over
    rows without; missing values still count as grid positions.
    """
    kinds = cells.select(F.col("time").isNull().alias("_static"), "time", "lat", "lon") \
        .groupBy("_static").agg(F.count_distinct("time").alias("n_time"),
                                F.count_distinct("lat").alias("n_lat"),
                                F.count_distinct("lon").alias("n_lon"))
    names = [(v, False) for v in timed if v in cells.columns] + \
            [(v, True) for v in static if v in cells.columns]
    spark = cells.sparkSession
    variables = spark.createDataFrame(names, "variable string, _static boolean")
    joined = variables.join(F.broadcast(kinds), "_static", "left")
    return joined.select(
        "variable",
        F.when(F.col("_static"), F.array(F.lit("lat"), F.lit("lon")))
         .otherwise(F.array(F.lit("time"), F.lit("lat"), F.lit("lon"))).alias("dims"),
        F.when(~F.col("_static"), F.coalesce(F.col("n_time"), F.lit(0))).cast("bigint").alias("n_time"),
        F.coalesce(F.col("n_lat"), F.lit(0)).cast("bigint").alias("n_lat"),
        F.coalesce(F.col("n_lon"), F.lit(0)).cast("bigint").alias("n_lon"),
    )


def grid_slice(grid: DataFrame, variable: str | None = None, time_index: int = 0,
               cells: DataFrame | None = None) -> DataFrame:
    """One variable's lat-lon field at the time_index-th distinct time, or all of a static one.

    The default variable is the first name in binary order; distinct times
    come from ``cells`` when given (all rows of the grid), else from ``grid``.
    """
    if variable is None:
        variable = grid.agg(F.min("variable")).first()[0]
        if variable is None:
            return grid.where(F.lit(False))
    rows = grid.where(F.col("variable") == variable)
    times = (cells if cells is not None else grid).select("time").where(F.col("time").isNotNull()).distinct()
    # The time_index-th distinct time: a sorted offset and limit of one row.
    picked = times.orderBy("time").offset(time_index).limit(1) \
        .select(F.col("time").cast("timestamp_ntz").alias("_t"))
    static = rows.where(F.col("time").isNull())
    timed = rows.where(F.col("time").isNotNull()).join(F.broadcast(picked), F.col("time") == F.col("_t"),
                                                       "left_semi")
    return static.unionByName(timed)


def timed_grid_slice(cells: DataFrame, variable: str, time_index: int = 0) -> DataFrame:
    """One timed variable's lat-lon field at the time_index-th distinct time step, counted from 0.

    A step counts whether or not the variable has values there; an index past
    the last step gives no rows.
    """
    timed = cells.where(F.col("time").isNotNull())
    return grid_slice(load_grid(timed, (variable,)), variable, time_index, timed)


def grid_stats(grid: DataFrame) -> DataFrame:
    """Per variable: values, minimum, maximum, mean, population standard deviation."""
    return grid.groupBy("variable").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))


def grid_spatial_mean(grid: DataFrame) -> DataFrame:
    """Per timed variable and time step: the plain mean over cells and their number."""
    return grid.where(F.col("time").isNotNull()).groupBy("variable", "time").agg(
        F.avg("value").alias("mean"), F.count(F.lit(1)).alias("n_cells"))


# Reference SQL over env_cells. NaN is recognised by its text, which does
# not depend on how an engine reads Parquet statistics.
LOAD_GRID_BODY_SQL = " UNION ALL ".join(
    f"SELECT '{v}' AS variable, time, lat, lon, {v} AS value FROM env_cells "
    f"WHERE {v} IS NOT NULL AND lower(CAST({v} AS VARCHAR)) NOT IN ('nan', '-nan')" for v in VARIABLES)
LOAD_GRID_SQL = LOAD_GRID_BODY_SQL
_GRID_VIEWS = [("grid", LOAD_GRID_BODY_SQL)]
GRID_CATALOG_SQL = " UNION ALL ".join(
    [f"""SELECT '{v}' AS variable, ['time', 'lat', 'lon'] AS dims,
    CAST(count(DISTINCT time) AS BIGINT) AS n_time, CAST(count(DISTINCT lat) AS BIGINT) AS n_lat,
    CAST(count(DISTINCT lon) AS BIGINT) AS n_lon FROM env_cells WHERE time IS NOT NULL""" for v in TIMED_VARIABLES]
    + [f"""SELECT '{v}', ['lat', 'lon'], CAST(NULL AS BIGINT), CAST(count(DISTINCT lat) AS BIGINT),
    CAST(count(DISTINCT lon) AS BIGINT) FROM env_cells WHERE time IS NULL""" for v in STATIC_VARIABLES])
GRID_SLICE_SQL = with_views(_GRID_VIEWS, """
SELECT * FROM grid WHERE variable = (SELECT min(variable) FROM grid)
  AND (time IS NULL OR time = (SELECT time FROM (SELECT DISTINCT time FROM env_cells WHERE time IS NOT NULL)
                               ORDER BY time LIMIT 1 OFFSET 0))""")
GRID_STATS_SQL = with_views(_GRID_VIEWS, """
SELECT variable, CAST(count(*) AS BIGINT) AS n, min(value) AS min, max(value) AS max, avg(value) AS mean,
       stddev_pop(value) AS std FROM grid GROUP BY variable""")
GRID_SPATIAL_MEAN_SQL = with_views(_GRID_VIEWS, """
SELECT variable, time, avg(value) AS mean, CAST(count(*) AS BIGINT) AS n_cells
FROM grid WHERE time IS NOT NULL GROUP BY variable, time""")
