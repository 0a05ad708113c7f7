"""Growing survey totals, weekly counts of arriving sheets and regridding, against brute force and hand-worked values."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from benthica.operators import grid, totals
from benthica.plans import catalog
from benthica.streaming import weekly

VALID = "sample_id string, latitude double, longitude double, collection_date_parsed timestamp_ntz"


def _survey(spark):
    rng = random.Random(4)
    rows = [(f"s{rng.randrange(300)}", rng.choice([-75.0, 3.5, 88.0, 90.0]), rng.choice([-180.0, 12.0, 180.0]),
             dt.datetime(2023, rng.randint(1, 3), rng.randint(1, 28), 5)) for _ in range(900)]
    counts = [(f"s{rng.randrange(320)}", f"A{k}", rng.choice([0, -1, 3, 10**12])) for k in range(6) for _ in range(250)]
    counts = list({(s, a): (s, a, n) for s, a, n in counts}.values())
    taxa = [("A0", "P"), ("A1", "P"), ("A2", "Q"), ("A3", None), ("A9", "R")]
    return rows, counts, taxa, (spark.createDataFrame(rows, VALID), spark.createDataFrame(counts, "sample_id string, asv_id string, abundance bigint"),
                                spark.createDataFrame(taxa, "asv_id string, taxon string"))


def test_totals_grow_month_by_month(spark, scratch):
    rows, counts, taxa, (valid, clean, taxonomy) = _survey(spark)
    for month in (2, 1, 3, 1):  # one month is given again
        one = valid.where(F.month("collection_date_parsed") == month)
        totals.add_months(totals.month_totals(one, clean, taxonomy), f"{scratch}/apart")
    totals.add_months(totals.month_totals(valid, clean, taxonomy), f"{scratch}/whole")

    def read(name):
        found = totals.survey_totals(totals.stored_months(spark, f"{scratch}/{name}")).collect()
        return {tuple(r)[:5]: (r.reads, r.samples) for r in found}

    phylum, reads, samples = dict(taxa), defaultdict(int), defaultdict(set)
    places = {(s, min(math.floor(a / 10) * 10, 80), -180 if o == 180 else math.floor(o / 10) * 10, d.date().replace(day=1)) for s, a, o, d in rows}
    of_sample = defaultdict(list)
    for sample, lat, lon, month in places:
        of_sample[sample].append((lat, lon, month))
    for sample, asv, n in counts:
        for lat, lon, month in of_sample[sample] if n > 0 else ():
            for key in ((3, lat, lon, month, phylum.get(asv)), (2, lat, lon, month, None), (1, lat, lon, None, None), (0, None, None, None, None)):
                reads[key] += n
                samples[key].add(sample)
    found = read("apart")
    assert {k: v[0] for k, v in found.items()} == reads and found == read("whole")
    assert all(abs(found[k][1] - len(ids)) <= 0.05 * len(ids) for k, ids in samples.items())


def test_samples_are_estimated_closely_at_size(spark, scratch):
    n = 200_000
    sample = F.concat(F.lit("s"), F.col("id")).alias("sample_id")
    valid = spark.range(n).select(sample, F.lit(1.0).alias("latitude"), F.lit(1.0).alias("longitude"),
                                  F.make_timestamp_ntz(F.lit(2023), (F.col("id") % 3 + 1).cast("int"), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
                                  .alias("collection_date_parsed"))
    clean = spark.range(n).select(sample, F.lit("A").alias("asv_id"), F.lit(2).alias("abundance"))
    months = totals.month_totals(valid, clean, spark.createDataFrame([], "asv_id string, taxon string"))
    top = totals.survey_totals(months).where("level = 0").first()
    assert top.reads == 2 * n and abs(top.samples - n) <= 0.05 * n
    assert totals.survey_totals(months.limit(0)).count() == 0


HEADER = "sample_id,collection_date,latitude,longitude,depth_m,species,image_ref,asv_table_ref"


def _sheet(name, received, *dates):
    rows = [f"s,{date},1,2,3,x,,t" for date in dates]
    return name, received, "\n".join([HEADER, *rows])


def test_weekly_counts_read_a_table_of_several_files(spark, scratch):
    received = dt.datetime(2024, 1, 9, tzinfo=dt.timezone.utc)
    sheets = [_sheet(f"{i}.csv", received, "2024-01-02") for i in range(3)]
    spark.createDataFrame(sheets, weekly.SHEETS_SCHEMA).repartition(3).write.parquet(f"{scratch}/survey_sheet_csv.parquet")
    assert [tuple(r) for r in catalog.weekly_counts_stream(spark, scratch).collect()] == [(dt.date(2024, 1, 1), 3, 0)]


@pytest.mark.parametrize("at_once", [1, 10])
def test_weeks_close_once_and_late_records_are_counted_apart(spark, scratch, at_once):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    monday, close = dt.date(2024, 1, 1), dt.datetime(2024, 2, 5, tzinfo=dt.timezone.utc)
    first = [_sheet("a", close - dt.timedelta(seconds=1), "2024-01-01", "2024-01-07T23:59:59", "07/01/2024", "bad", "2024-01-08"),
             _sheet("b", close, "2024-01-03"), ("c", close, "no,header")]
    second = [_sheet("d", close + dt.timedelta(days=7), "2024-01-02", "2024-02-05"), _sheet("e", close - dt.timedelta(days=9), "2024-01-09")]

    def arrive(*files):
        for file in files:
            spark.createDataFrame([file], weekly.SHEETS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        weekly.run_weekly_counts(spark, landing, out, ("dd/MM/yyyy",), files_per_batch=at_once)
        return {r.week: (r.on_time, r.late) for r in weekly.weekly_counts(spark, out).collect()}

    def published():
        return sorted(map(tuple, weekly.published_weeks(spark, out).collect()))

    next_week = monday + dt.timedelta(days=7)
    assert arrive(*first) == {monday: (3, 1), next_week: (1, 0)}
    assert published() == [(monday, 3)]
    assert arrive(*second) == {monday: (3, 2), next_week: (2, 0), dt.date(2024, 2, 5): (1, 0)}
    closed = published()
    assert [week for week, _ in closed] == [monday, next_week] and closed[0] == (monday, 3)
    assert arrive() == {monday: (3, 2), next_week: (2, 0), dt.date(2024, 2, 5): (1, 0)} and published() == closed


def test_regridding_fills_from_touching_cells(spark):
    rng = random.Random(8)
    source = [(variable, time, rng.uniform(-90, 90), rng.uniform(-180, 180), rng.uniform(-5, 30))
              for variable, time, n in (("t", dt.datetime(2023, 1, 2), 60), ("t", dt.datetime(2023, 1, 9), 5), ("b", None, 30)) for _ in range(n)]
    source += [("t", dt.datetime(2023, 1, 9), 90.0, 180.0, 7.0), ("c", None, -89.0, -179.0, 0.1), ("c", None, -88.0, -179.0, 0.1)]
    rows = grid.regrid(spark.createDataFrame(source, "variable string, time timestamp_ntz, lat double, lon double, value double"), 30)
    found = {tuple(r)[:4]: (r.value, r.n_cells, r.filled) for r in rows.collect()}

    own = defaultdict(list)
    for variable, time, lat, lon, value in source:
        cell = min(math.floor(lat / 30) * 30, 60), -180 if lon == 180 else math.floor(lon / 30) * 30
        own[variable, time, *cell].append((value, math.cos(math.radians(lat))))

    def mean(values):
        return sum(v * w for v, w in values) / sum(w for _, w in values)

    expected = {key: (mean(values), len(values), False) for key, values in own.items()}
    near = defaultdict(list)
    for (variable, time, lat, lon), (value, *_) in expected.items():
        for a in (-30, 0, 30):
            for b in (-30, 0, 30):
                to = variable, time, lat + a, (lon + b + 180) % 360 - 180
                if to not in own and -90 <= lat + a < 90:
                    near[to].append((value, math.cos(math.radians(lat + 15))))
    expected |= {key: (mean(values), 0, True) for key, values in near.items()}
    assert {k: v[1:] for k, v in found.items()} == {k: v[1:] for k, v in expected.items()}
    assert all(found[k][0] == pytest.approx(expected[k][0]) for k in expected)
    assert {v[0] for k, v in found.items() if k[0] == "c"} == {0.1}
