"""Marine heatwaves and the samples taken during them, on made-up cells and against brute force."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from benthica.operators import heatwaves
from benthica.operators.environment import match_environment
from benthica.operators.validation import validate_samples
from benthica.operators.cleaning import clean_samples
from benthica.sources.tables import read_table

START = dt.datetime(2023, 1, 2)
CELLS = "time timestamp_ntz, lat double, lon double, sea_surface_temp double"


def _week(n):
    return START + dt.timedelta(weeks=n)


def test_runs_end_at_missing_and_cool_steps(spark):
    warm = {"a": {3, 4, 5, 8, 9, 10}, "b": {3, 4, 5, 6}, "c": set(), "d": {3, 4, 5, 7, 8, 9}}
    rows = [(_week(n), 1.0, float(k), 20.0 + n / 10 if n in weeks else 10.0)
            for k, weeks in enumerate(warm.values()) for n in range(20) if not (k == 3 and n == 6)]
    rows += [(_week(6), 1.0, 3.0, float("nan")), (None, 1.0, 1.0, 99.0), (_week(3), 1.0, 0.0, 20.3)]  # static and repeated rows
    found = heatwaves.marine_heatwaves(spark.createDataFrame(rows, CELLS).repartition(5), quantile=0.5, least_steps=3)
    got = sorted(tuple(r)[1:5] for r in found.collect())
    assert got == [(0.0, _week(3), _week(5), 3), (0.0, _week(8), _week(10), 3), (1.0, _week(3), _week(6), 4),
                   (3.0, _week(3), _week(5), 3), (3.0, _week(7), _week(9), 3)]
    first = found.where("lon = 1").first()
    assert (first.threshold, first.peak_temp, round(first.mean_temp, 9)) == (10.0, 20.6, 20.45)
    assert heatwaves.marine_heatwaves(spark.createDataFrame(rows[:0], CELLS)).count() == 0


def test_threshold_is_interpolated(spark):
    rows = [(_week(n), 0.0, 0.0, float(t)) for n, t in enumerate([1, 2, 3, 10])]
    found = heatwaves.marine_heatwaves(spark.createDataFrame(rows, CELLS), quantile=0.75, least_steps=1).first()
    assert (found.threshold, found.steps, found.start_time) == (4.75, 1, _week(3))


def test_samples_in_heatwaves_equal_a_search_through_all(spark, sf001):
    valid = validate_samples(clean_samples(read_table(spark, sf001, "survey_samples"))).where("is_valid").cache()
    cells = read_table(spark, sf001, "env_cells").cache()
    waves = heatwaves.marine_heatwaves(cells, quantile=0.8, least_steps=3).cache()
    found = heatwaves.heatwave_samples(valid, cells, waves)
    spans = {}
    for w in waves.collect():
        spans.setdefault((w.lat, w.lon), []).append(w)
    expected = []
    for r in match_environment(valid, cells, keep=("depth_m",)).where(F.col("week").isNotNull()).collect():
        for w in spans.get((r.cell_lat, r.cell_lon), ()):
            if w.start_time <= r.week <= w.end_time:
                expected.append((r.sample_id, r.depth_m, w.start_time, (r.collection_date_parsed.date() - w.start_time.date()).days))
    assert expected and sorted(map(str, expected)) == sorted(
        str(tuple(r)) for r in found.select("sample_id", "depth_m", "start_time", "day").collect())
    assert "CartesianProduct" not in (plan := found._jdf.queryExecution().toString()) and "BroadcastNestedLoopJoin" not in plan
