"""Submitted matrices, released and merged samples, areas and refreshes, against hand-worked values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from benthica.operators import abundance, grid, stats, validation
from benthica.plans import catalog, jobs
from benthica.sinks.files import read_csv, write_csv
from benthica.sources.files import VALIDATED_SCHEMA
from benthica.sources.tables import read_table, table_path
from benthica.workspace import publish

LINES = "file_name string, line_no bigint, line string"
VALID = ("sample_id string, collection_date_parsed timestamp_ntz, latitude double, longitude double, depth_m double, "
         "species string, image_ref string, asv_table_ref string, env_temperature double, remarks string")
# Made-up matrices: short lines, an empty id, a blank line, an unnamed column, a repeated cell and a file without header.
MATRICES = [("a", 1, "id\tA1\tA2\t\tA3"), ("a", 2, "taxonomy\tPhylum\t"), ("a", 3, "s1\t3\t\t9\tx"), ("a", 4, "\t 5"),
            ("a", 5, ""), ("a", 6, "s2\t1\t2\t3\t4\t5"), ("b", 1, "id\tA2\tA1"), ("b", 2, "s1\t0\t3.7"),
            ("b", 3, "s1\t0\t3.7"), ("c", 2, "s9\t1")]


def test_submitted_matrices_become_text_rows(spark):
    got = abundance.read_count_matrices(spark.createDataFrame(MATRICES, LINES)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("taxonomy", "A1", "Phylum"), ("s1", "A1", "3"), ("s1", "A3", "x"), (None, "A1", " 5"), ("s2", "A1", "1"),
        ("s2", "A2", "2"), ("s2", "A3", "4"), *[("s1", "A2", "0"), ("s1", "A1", "3.7")] * 2], key=str)


def test_matrices_are_added_once_and_in_any_order(spark, scratch):
    stored = spark.createDataFrame([("s1", "A1", "10"), ("s7", "A1", "-2")], "sample_id string, asv_id string, abundance string")
    lines = spark.createDataFrame(MATRICES, LINES)

    def add(rows, root):
        return sorted(map(tuple, jobs.add_count_matrices(spark, stored, rows, root).collect()))

    together = add(lines, f"{scratch}/together")
    assert together == [("s1", "A1", 19), ("s1", "A2", 0), ("s1", "A3", 0), ("s2", "A1", 1), ("s2", "A2", 2),
                        ("s2", "A3", 4), ("s7", "A1", -2)]
    assert add(lines.where("file_name = 'b'"), f"{scratch}/apart") != together
    assert add(lines, f"{scratch}/apart") == together
    assert add(lines, f"{scratch}/apart") == together


def test_release_moves_rows_once(spark, scratch):
    def row(i, date, reasons, parsed=None):
        return (i, date, 1.0, 2.0, 3.0, "x", None, None, None, None, parsed, False, reasons, reasons == "")

    day = dt.datetime(2023, 3, 5)
    rows = [row("ok", "2023-03-05", "", day), row("a", " 05/03/2023 ", "invalid_collection_date;image_missing"),
            row("b", "31/02/2023", "invalid_collection_date"), row("c", "05/03/2023", "invalid_latitude;invalid_collection_date"),
            row("d", None, "invalid_collection_date"), row("e", "5/3/2023", "invalid_collection_date"),
            row("f", "2023-03-05", "invalid_depth", day)]
    paths = jobs.IngestPaths(f"{scratch}/first")
    sheet = spark.createDataFrame(rows, VALIDATED_SCHEMA)
    write_csv(sheet.where("is_valid"), paths.valid_csv)
    write_csv(sheet.where("not is_valid"), paths.quarantine_csv)
    publish(spark, scratch, paths.root)
    none = jobs.release_quarantined(spark, scratch, ())
    assert sorted(map(tuple, none.collect()), key=str) == sorted((r for r in rows if not r[-1]), key=str)
    got = {r["sample_id"]: (r["collection_date_parsed"], r["invalid_reasons"], r["is_valid"])
           for r in jobs.release_quarantined(spark, scratch, ("dd/MM/yyyy",)).collect()}
    assert got == {"a": (day, "image_missing", True), "b": (None, "invalid_collection_date", False),
                   "c": (day, "invalid_latitude", False), "d": (None, "invalid_collection_date", False),
                   "e": (None, "invalid_collection_date", False), "f": (day, "invalid_depth", False)}
    again = jobs.release_quarantined(spark, scratch, ("dd/MM/yyyy",))
    assert {r["sample_id"] for r in again.collect()} == {"b", "c", "d", "e", "f"}
    valid = read_csv(spark, jobs.IngestPaths(jobs.current_run(spark, scratch)).valid_csv, VALIDATED_SCHEMA)
    assert sorted(r["sample_id"] for r in valid.collect()) == ["a", "ok"]


def test_consolidated_samples(spark):
    day = dt.datetime(2023, 3, 5)
    rows = [("s", day, 0.0, 5.0, None, "Sp", None, None, 1.0, "n"), ("s", day, -0.0, 6.0, 3.0, "sp", None, None, None, "n"),
            ("t", day, 1.0, 1.0, None, None, None, None, None, None)]
    got = {r["sample_id"]: tuple(r)[1:] for r in validation.consolidate_samples(spark.createDataFrame(rows, VALID)).collect()}
    assert got == {"s": (2, day, 0.0, None, 3.0, None, None, None, 1.0, "n", ["longitude", "species"]),
                   "t": (1, day, 1.0, 1.0, None, None, None, None, None, None, [])}


def _placed(spark, rows):
    return spark.createDataFrame([(i, None, lat, lon, None, sp, None, None, None, None) for i, lat, lon, sp in rows], VALID)


def test_correlation_of_large_counts_that_hardly_vary(spark):
    # A1 and A2 move together around a million, A3 never changes, A4 is stored for some rows only.
    rows = [(float(i % 2), 2.5, {"A1": 1_000_000 + i % 2, "A2": 1_000_001 - i % 2, "A3": 7, **({"A4": 1} if i % 2 else {})})
            for i in range(400)]
    df = spark.createDataFrame(rows, "latitude double, depth_m double, asv_counts map<string,bigint>")
    variants = spark.createDataFrame([("A1",), ("A2",), ("A3",), ("A4",), ("A5",)], "column string")
    got = {(r["col_a"], r["col_b"]): r["r"] for r in stats.correlation_matrix(df, variants).collect()}
    assert len(got) == 28
    for pair, r in {("A1", "A1"): 1, ("A1", "A2"): -1, ("A1", "A4"): 1, ("A2", "latitude"): -1, ("A4", "latitude"): 1}.items():
        assert got[pair] == pytest.approx(r, abs=1e-9)
    assert all(r is None for pair, r in got.items() if {"A3", "A5", "depth_m"} & set(pair))


def test_slice_of_a_timed_variable(spark):
    steps = [dt.datetime(2023, 1, d) for d in (2, 9)]
    cells = spark.createDataFrame(
        [(steps[0], 1.0, 1.0, None), (steps[1], 1.0, 1.0, 4.0), (steps[1], 2.0, 1.0, float("nan")), (None, 1.0, 1.0, 5.0)],
        "time timestamp_ntz, lat double, lon double, salinity double")
    assert [tuple(r) for r in grid.timed_grid_slice(cells, "salinity", 1).collect()] == [("salinity", steps[1], 1.0, 1.0, 4.0)]
    assert grid.timed_grid_slice(cells, "salinity", 0).count() == grid.timed_grid_slice(cells, "salinity", 2).count() == 0


def test_validity_needs_no_join(spark, sf0001):
    judged = catalog.validation_summary(spark, sf0001)
    assert "Join" not in judged._jdf.queryExecution().optimizedPlan().toString()
    full = validation.validation_summary(catalog.validate_samples(spark, sf0001))
    assert judged.collect() == full.collect()


def test_survey_follows_its_files_and_open_views_stay_readable(spark, sf0001, scratch):
    for name in ("survey_samples", "asv_counts", "image_files", "thumbnail_index"):
        read_table(spark, sf0001, name).write.parquet(table_path(scratch, name))
    view = catalog.survey_view(spark, scratch)
    rows = view.count()
    catalog.refresh_survey(spark, scratch)
    assert len(view.collect()) == rows
    read_table(spark, sf0001, "survey_samples").where(F.col("sample_id") < "SMP-000000100") \
        .write.mode("overwrite").parquet(table_path(scratch, "survey_samples"))
    assert 0 < catalog.survey_view(spark, scratch).count() < rows
