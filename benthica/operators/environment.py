"""Ocean conditions at each sample's place and week, from the gridded environment.

The nearest cell is searched week by week. Places and cells are points on the
unit sphere, which has no edge at the poles or the 180th meridian. The places of
a week are dealt into blocks of bounded size, and so are its cells; each block of
places meets each block of cells in one group. There, the places are halved again
and again into patches, and each patch looks only at the cells that its parent
left as possibly nearest, so the work grows little faster than the rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benthica.operators.grid import TIMED_VARIABLES
from benthica.workspace import checkpointed

EARTH_KM = 6371.0
# Places and cells of one week that meet in a group, on average.
PLACES_PER_BLOCK = 200_000
CELLS_PER_BLOCK = 1_000_000
# Places of a patch that is compared with its cells one by one.
_NEIGHBOURS = 64
# In radii of the sphere. Far more than the rounding of distances, so that cells at equal rounded distance are all compared.
_SLACK = 1e-6


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """The great-circle distance between two positions, to the metre."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    h = F.pow(F.sin((a - b) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon_a - lon_b) / 2), 2)
    return F.round(2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0)))), 3)


def _points(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    phi, theta = np.radians(lat), np.radians(lon)
    return np.stack([np.cos(phi) * np.cos(theta), np.cos(phi) * np.sin(theta), np.sin(phi)], axis=1)


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The straight distance of every point of ``a`` from every point of ``b``."""
    return np.sqrt(np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T), 0))


def _near_cells(places: pa.Table, cells: pa.Table) -> pa.Table:
    """Each place with the nearest of the cells, and with any other that only the exact distance can tell from it."""
    points = _points(places["latitude"].to_numpy(), places["longitude"].to_numpy())
    targets = _points(cells["lat"].to_numpy(), cells["lon"].to_numpy())
    place, cell = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    patches = [(np.arange(len(points)), np.arange(len(targets)))] if len(points) and len(targets) else []
    while patches:
        patch, able = patches.pop()
        centre = points[patch].mean(axis=0, keepdims=True)
        away = _apart(centre, targets[able])[0]
        able = able[away <= away.min() + 2 * _apart(centre, points[patch]).max() + _SLACK]
        if len(patch) > _NEIGHBOURS:
            # halved across its longest side, so that patches become compact and hand on few cells
            half = len(patch) // 2
            parts = patch[np.argpartition(points[patch, np.ptp(points[patch], axis=0).argmax()], half)]
            patches += [(parts[:half], able), (parts[half:], able)]
            continue
        distance = _apart(points[patch], targets[able])
        i, j = np.nonzero(distance <= distance.min(axis=1, keepdims=True) + _SLACK)
        place.append(patch[i])
        cell.append(able[j])
    found = places.select(["week", "latitude", "longitude"]).take(pa.array(np.concatenate(place)))
    near = cells.drop_columns(["week", "_places", "_cells"]).take(pa.array(np.concatenate(cell)))
    return pa.table(found.columns + near.columns, names=found.column_names + near.column_names)


def sample_weeks(valid: DataFrame, weeks: DataFrame) -> DataFrame:
    """Each distinct collection date with the latest week that began in the seven days up to it."""
    def span(time: str) -> Column:
        return F.floor(F.unix_date(F.col(time).cast("date")) / 7)

    dates = valid.select("collection_date_parsed").distinct().withColumn("_span", span("collection_date_parsed"))
    near = weeks.withColumn("_span", F.explode(F.array(span("week"), span("week") + 1)))
    begun = (F.col("week") <= F.col("collection_date_parsed")) & \
        (F.col("collection_date_parsed") < F.col("week") + F.expr("INTERVAL 7 DAYS"))
    return dates.join(near, "_span").where(begun).groupBy("collection_date_parsed").agg(F.max("week").alias("week"))


def nearest_cells(places: DataFrame, cells: DataFrame, values: tuple[str, ...], places_per_block: int = PLACES_PER_BLOCK,
                  cells_per_block: int = CELLS_PER_BLOCK) -> DataFrame:
    """For each (week, latitude, longitude) the nearest of the week's cells; ties go to the smallest lat, then lon."""
    def blocks(df: DataFrame, size: int, out: str) -> DataFrame:
        return df.groupBy("week").agg(F.ceil(F.count("*") / size).cast("int").alias(out))

    # one row a week
    sizes = F.broadcast(blocks(places, places_per_block, "_p").join(blocks(cells, cells_per_block, "_c"), "week"))

    def dealt(df: DataFrame, place: Column, cell: Column) -> DataFrame:
        return df.join(sizes, "week").withColumn("_places", place).withColumn("_cells", cell).drop("_p", "_c")

    def one(count: str, *position: str) -> Column:
        return F.pmod(F.xxhash64(*position), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    group = ["week", "_places", "_cells"]
    left = dealt(places.dropna(), one("_p", "latitude", "longitude"), every("_c"))
    right = dealt(cells.select("week", "lat", "lon", *values).dropna(subset=["lat", "lon"]), every("_p"), one("_c", "lat", "lon"))
    near = left.groupBy(*group).cogroup(right.groupBy(*group)).applyInArrow(
        _near_cells, "week timestamp_ntz, latitude double, longitude double, lat double, lon double, "
                     + ", ".join(f"{v} double" for v in values))
    distance = distance_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    best = F.min(F.struct(distance.alias("distance_km"), F.col("lat").alias("cell_lat"), F.col("lon").alias("cell_lon"), *values))
    return near.groupBy("week", "latitude", "longitude").agg(best.alias("_best")) \
        .select("week", "latitude", "longitude", "_best.*")


def match_environment(valid: DataFrame, cells: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every valid row with the conditions of the nearest cell in its week, or nulls without a week.

    Only cells with a sea surface temperature count. Rows of the same place
    and week share one search. The rows are used more than once, so they are
    written to the checkpoint folder first. The columns ``keep`` of ``valid`` are returned too.
    """
    known = {v: F.when(~F.isnan(v), F.col(v)) for v in TIMED_VARIABLES}
    usable = cells.select(F.col("time").cast("timestamp_ntz").alias("week"), "lat", "lon",
                          *[c.alias(v) for v, c in known.items()]) \
        .where(F.col("week").isNotNull() & F.col("sea_surface_temp").isNotNull())
    valid = checkpointed(valid.select("sample_id", "collection_date_parsed", "latitude", "longitude", *keep))
    rows = valid \
        .join(sample_weeks(valid, usable.select("week").distinct()), "collection_date_parsed", "left")
    places = rows.where(F.col("week").isNotNull()).select("week", "latitude", "longitude").distinct()
    return rows.join(nearest_cells(places, usable, TIMED_VARIABLES), ["week", "latitude", "longitude"], "left").select(
        "sample_id", "collection_date_parsed", "latitude", "longitude", *keep, "week", "cell_lat", "cell_lon", "distance_km",
        *TIMED_VARIABLES)


from benthica.functions.tasks import ship_with_tasks

ship_with_tasks(__name__)
