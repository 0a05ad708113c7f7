"""Sampling sites: densely sampled areas without a gap, found by density clustering.

The globe is cut into cubes so small that any two places in one are near each
other. Cubes work alike at the poles and across the 180th meridian, and their
number is bounded by the size of the globe. A cube with enough samples needs no
further look: all its places are dense and belong together. Only places in thinly
sampled cubes are compared with those around them, and of two dense cubes side by
side only those that nothing else has connected yet.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benthica.operators.groups import connected_groups
from benthica.workspace import checkpointed

EARTH_RADIUS_KM = 6371.0
NEAR_KM = 25.0
DENSE_SAMPLES = 5
_PLACE = ("latitude", "longitude")


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance, rounded to metres."""
    half = F.sin(F.radians(lat_b - lat_a) / 2) ** 2 \
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.sin(F.radians(lon_b - lon_a) / 2) ** 2
    return F.round(2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0)))), 3)


def _cube(side: float) -> Column:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return F.struct(*[F.floor(EARTH_RADIUS_KM * v / side).cast("int").alias(k) for k, v in axes.items()])


def _cubes_around(cubes: DataFrame) -> DataFrame:
    """(cube, other): each cube with every one in which a near place may lie, itself included."""
    steps = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in zip("xyz", (x, y, z))])
                      for x in range(-2, 3) for y in range(-2, 3) for z in range(-2, 3)])
    step = F.col("step")
    moved = F.struct(*[(F.col("cube")[k] + step[k]).alias(k) for k in "xyz"])
    return cubes.withColumn("step", F.explode(steps)).select("cube", moved.alias("other")) \
        .join(cubes.select(F.col("cube").alias("other")), "other")


def _near(within_km: float) -> Column:
    return distance_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")) <= within_km


def _others(places: DataFrame, *more: str) -> DataFrame:
    return places.select(F.col("cube").alias("other"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), *more)


def _joined_cubes(dense: DataFrame, around: DataFrame, within_km: float) -> DataFrame:
    """(cube, site): the cubes with dense places, those that near places connect under one name.

    One place of each cube is compared first. Cubes that this leaves in
    different groups are then compared place by place.
    """
    cubes = dense.groupBy("cube").agg(F.min(F.struct(*_PLACE)).alias("one"))
    pairs = around.where("cube < other").join(cubes.select("cube", "one.*"), "cube") \
        .join(cubes.select(F.col("cube").alias("other"), F.col("one.latitude").alias("lat"), F.col("one.longitude").alias("lon")), "other")
    pairs = checkpointed(pairs.select("cube", "other", _near(within_km).alias("linked")))
    links = pairs.where("linked").select(F.col("cube").alias("a"), F.col("other").alias("b"))
    group = connected_groups(links)
    apart = pairs.where("not linked").join(group.select(F.col("id").alias("cube"), F.col("group").alias("of_cube")), "cube", "left") \
        .join(group.select(F.col("id").alias("other"), F.col("group").alias("of_other")), "other", "left") \
        .where(F.coalesce("of_cube", "cube") != F.coalesce("of_other", "other")).select("cube", "other")
    found = dense.select("cube", *_PLACE).join(apart, "cube").join(_others(dense), "other").where(_near(within_km)) \
        .select(F.col("cube").alias("a"), F.col("other").alias("b")).distinct()
    whole = connected_groups(links.unionByName(found))
    return cubes.join(whole, F.col("cube") == F.col("id"), "left").select("cube", F.coalesce("group", "cube").alias("site"))


def sampling_sites(valid: DataFrame, within_km: float = NEAR_KM, least_samples: int = DENSE_SAMPLES) -> DataFrame:
    """Every sampled place with its samples, whether it is dense, and its site, named by the site's smallest dense place.

    A place is dense if ``least_samples`` different samples were taken within
    ``within_km`` of it. Dense places near each other share a site; another place
    joins the site of the closest dense place near it, if there is one.
    """
    # The longest line within a cube is a little shorter than the one between places just near each other.
    chord = 2 * EARTH_RADIUS_KM * math.sin(min(within_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    side = chord / math.sqrt(3) * (1 - 1e-9)
    taken = valid.select("sample_id", *[(F.col(c) + F.lit(0.0)).alias(c) for c in _PLACE]).dropna(subset=list(_PLACE)).distinct()
    taken = checkpointed(taken.withColumn("cube", _cube(side)))
    places = taken.groupBy("cube", *_PLACE).agg(F.count("sample_id").alias("samples"))
    full = taken.groupBy("cube").agg((F.count_distinct("sample_id") >= least_samples).alias("full"))
    places = checkpointed(places.join(full, "cube"))
    around = checkpointed(_cubes_around(full.select("cube")))

    thin = places.where("not full").select("cube", *_PLACE)
    crowded = thin.join(around, "cube").join(_others(taken, "sample_id"), "other").where(_near(within_km)) \
        .groupBy(*_PLACE).agg(F.count_distinct("sample_id").alias("nearby")).where(F.col("nearby") >= least_samples)
    judged = places.join(crowded, list(_PLACE), "left").withColumn("dense", F.col("full") | F.col("nearby").isNotNull())
    judged = checkpointed(judged.select("cube", *_PLACE, "samples", "dense"))

    dense = judged.where("dense")
    of_cube = checkpointed(dense.select("cube", *_PLACE).join(_joined_cubes(dense, around, within_km), "cube"))
    names = of_cube.groupBy("site").agg(F.min(F.struct(*_PLACE)).alias("named"))
    sites = of_cube.select("cube", "site").distinct().join(names, "site").select("cube", "named")

    near = judged.where("not dense").select("cube", *_PLACE).join(around, "cube").join(_others(dense), "other").where(_near(within_km))
    closest = near.groupBy(*_PLACE).agg(F.min(F.struct(
        distance_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")).alias("km"), "lat", "lon", "other")).alias("closest"))
    return judged.join(closest, list(_PLACE), "left") \
        .withColumn("cube", F.when(F.col("dense"), F.col("cube")).otherwise(F.col("closest.other"))).join(sites, "cube", "left") \
        .select(*_PLACE, "samples", "dense", F.col("named.latitude").alias("site_lat"), F.col("named.longitude").alias("site_lon"))
