"""Matching samples to the gridded environment, against a search of every cell."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pyarrow as pa

from benthica.operators import environment
from benthica.operators.environment import match_environment, nearest_cells

WEEKS = [dt.datetime(2023, 1, 2), dt.datetime(2023, 1, 9)]


def _km(a, b, c, d) -> float:
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((a - c) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((b - d) / 2) ** 2
    return round(2 * 6371 * math.asin(min(1.0, math.sqrt(h))), 3)


def test_nearest_cell_of_the_week(spark):
    rng = random.Random(3)
    spots = {(rng.randrange(-240, 240) / 4 + .125, rng.randrange(-720, 720) / 4 + .125) for _ in range(150)}
    spots |= {(40 + i / 4 + .125, 10 + j / 4 + .125) for i in range(12) for j in range(12)} | {(0.125, 179.875), (0.125, -179.875)}
    cells = [(week, lat, lon, rng.choice([None, float("nan"), 1.0, 2.0]), float("nan"), 3.0, None)
             for week in WEEKS for lat, lon in sorted(spots)] + [(None, 0.0, 0.0, 1.0, 1.0, 1.0, 1.0)]
    places = [(90.0, 0.0), (-90.0, 12.0), (0.125, 180.0), (0.125, -180.0), (41.0, 11.0), (41.125, 11.125)]
    places += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    times = [dt.datetime(2023, 1, 2), dt.datetime(2023, 1, 8, 23, 59), dt.datetime(2023, 1, 15, 23), dt.datetime(2023, 1, 1, 23),
             dt.datetime(2023, 1, 16)]
    rows = [(f"s{i}", times[i % 5], lat, lon) for i, (lat, lon) in enumerate(places * 2)] + [("s0", times[0], *places[0])]
    got = match_environment(
        spark.createDataFrame(rows, "sample_id string, collection_date_parsed timestamp_ntz, latitude double, longitude double"),
        spark.createDataFrame(cells, "time timestamp_ntz, lat double, lon double, sea_surface_temp double, chlorophyll_a double, "
                                     "salinity double, dissolved_oxygen double")).collect()
    want = []
    for row in rows:
        week = max((w for w in WEEKS if w <= row[1] < w + dt.timedelta(days=7)), default=None)
        near = min(((_km(row[2], row[3], c[1], c[2]), c[1], c[2], c[3]) for c in cells
                    if week and c[0] == week and c[3] in (1.0, 2.0)), default=None)
        want.append((*row, week, near[1], near[2], near[0], near[3], None, 3.0, None) if near else (*row, *[None] * 8))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_search_in_several_blocks_of_places_and_cells(spark):
    rng = random.Random(8)
    cells = [(WEEKS[0], rng.randrange(-60, 61) / 1.0, rng.randrange(-180, 180) / 1.0) for _ in range(400)]
    places = [(WEEKS[0], rng.randrange(-180, 181) / 2, rng.randrange(-360, 360) / 2) for _ in range(900)]
    found = nearest_cells(
        spark.createDataFrame(places, "week timestamp_ntz, latitude double, longitude double").distinct(),
        spark.createDataFrame([(*c, c[1]) for c in cells], "week timestamp_ntz, lat double, lon double, value double"),
        ("value",), places_per_block=300, cells_per_block=150)
    got = {tuple(r)[1:3]: tuple(r)[3:] for r in found.collect()}
    assert set(got) == {p[1:] for p in places}
    for place, (km, lat, lon, value) in got.items():
        assert (km, lat, lon) == min((_km(*place, *c[1:]), *c[1:]) for c in cells) and value == lat


def test_looks_at_cells_grow_little_faster_than_the_rows(monkeypatch):
    rng, apart, looks = np.random.default_rng(5), environment._apart, []
    monkeypatch.setattr(environment, "_apart", lambda a, b: looks.append(len(b) if len(a) == 1 else 0) or apart(a, b))

    def looked_at(n: int) -> int:
        looks.clear()
        lat, lon = np.degrees(np.arcsin(rng.uniform(-1, 1, (2, n)))), rng.uniform(-180, 180, (2, n))
        week, zero = np.full(n, WEEKS[0], "datetime64[us]"), np.zeros(n, np.int32)
        found = environment._near_cells(
            pa.table({"week": week, "latitude": lat[0], "longitude": lon[0]}),
            pa.table({"week": week, "lat": lat[1], "lon": lon[1], "_places": zero, "_cells": zero}))
        assert found.num_rows >= n
        return sum(looks)

    assert looked_at(32_000) < 16 * looked_at(4_000)
