"""Edge cases of sheet cleaning and validation, on small sheets built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from benthica.operators import cleaning, validation

COLUMNS = ["sample_id", "collection_date", "latitude", "longitude", "depth_m", "species",
           "image_ref", "asv_table_ref", "env_temperature", "remarks"]
GOOD = {"sample_id": "SMP-1", "collection_date": "2023-05-01", "latitude": "10.5", "longitude": "20.25",
        "depth_m": "12", "species": "Genus species", "image_ref": "images/a.png",
        "asv_table_ref": "counts.tsv", "env_temperature": "7.5", "remarks": None}


def sheet(spark, *changes: dict):
    rows = [tuple({**GOOD, **c}[k] for k in COLUMNS) for c in changes]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS))


def images(spark, *names: str):
    return spark.createDataFrame([(f"file:/media/images/{n}",) for n in names], "path string")


def validate(spark, *changes: dict):
    return validation.validate_samples(cleaning.clean_samples(sheet(spark, *changes)),
                                       images(spark, "a.png", "b.png"))


def test_header_repair_trims_and_fixes_case():
    names = cleaning.repaired_names([" Latitude ", "SAMPLE_ID", "latitude2", "Species"])
    assert names == ["latitude", "sample_id", "latitude2", "species"]
    assert cleaning.repaired_names(["latitude", "LATITUDE"]) == ["latitude", "LATITUDE_2"]


def test_missing_required_column_is_named(spark):
    df = sheet(spark, {}).drop("species")
    with pytest.raises(cleaning.MissingColumnError, match="species"):
        cleaning.clean_samples(df)
    with pytest.raises(cleaning.MissingColumnError, match="species"):
        cleaning.sample_headers(spark, df)


def test_markers_numbers_and_dates(spark):
    cases = [
        ({"latitude": "1d"}, "latitude", None), ({"latitude": "2f"}, "latitude", None),
        ({"latitude": "0x1p3"}, "latitude", None), ({"latitude": "north"}, "latitude", None),
        ({"depth_m": "-999"}, "depth_m", None), ({"depth_m": "-999.0"}, "depth_m", -999.0),
        ({"depth_m": " 12.5\t"}, "depth_m", 12.5), ({"depth_m": "1.5e3"}, "depth_m", 1500.0),
        ({"depth_m": ".5"}, "depth_m", 0.5), ({"env_temperature": "NaN"}, "env_temperature", None),
        ({"species": "N/A"}, "species", None), ({"species": " NA"}, "species", " NA"),
        ({"collection_date": "2023-02-30"}, "collection_date_parsed", None),
        ({"collection_date": "05/03/2023"}, "collection_date_parsed", None),
        ({"collection_date": "2023-1-1"}, "collection_date_parsed", None),
        ({"collection_date": " 2023-01-01T10:00 "}, "collection_date_parsed", dt.datetime(2023, 1, 1, 10, 0)),
        ({"collection_date": "2023-01-01 10:00:05.25"}, "collection_date_parsed",
         dt.datetime(2023, 1, 1, 10, 0, 5, 250000)),
    ]
    clean = cleaning.clean_samples(sheet(spark, *[c for c, _, _ in cases])).collect()
    values = [r[column] for r, (_, column, _) in zip(clean, cases)]
    assert values == [expected for _, _, expected in cases]


def reasons_of(rows):
    return [r["invalid_reasons"] for r in rows]


@pytest.mark.parametrize("sample_id", [None, "NA", "   ", "\t"])
def test_missing_id_is_severe(spark, sample_id):
    row = validate(spark, {"sample_id": sample_id}).first()
    assert row["invalid_reasons"].split(";")[0] == "missing_sample_id"
    assert row["is_valid"] is False


def test_null_ids_are_duplicates_of_each_other(spark):
    rows = validate(spark, {"sample_id": None}, {"sample_id": None}).collect()
    assert reasons_of(rows) == ["missing_sample_id;duplicate_sample_id"] * 2


def test_duplicate_warning_does_not_reject(spark):
    rows = validate(spark, {"sample_id": "X"}, {"sample_id": "X", "latitude": "91"}).orderBy("latitude").collect()
    assert [r["is_valid"] for r in rows] == [True, False]
    assert all("duplicate_sample_id" in r["invalid_reasons"] for r in rows)


@pytest.mark.parametrize("lat, lon, valid", [
    ("90", "180", True), ("-90", "-180", True), ("90.0001", "0", False), ("-999", "0", False),
    ("", "0", False), ("north", "0", False), ("1d", "0", False), ("0", "-180.5", False)])
def test_coordinate_bounds(spark, lat, lon, valid):
    assert validate(spark, {"latitude": lat, "longitude": lon}).first()["is_valid"] is valid


@pytest.mark.parametrize("depth, valid", [("0", True), ("", True), ("-999", True), ("deep", True),
                                          ("-0.1", False), ("-999.0", False)])
def test_depth_rule(spark, depth, valid):
    assert validate(spark, {"depth_m": depth}).first()["is_valid"] is valid


def test_image_rules(spark):
    rows = validate(spark, {"sample_id": "1", "image_ref": None}, {"sample_id": "2", "image_ref": "images/zz.png"},
                    {"sample_id": "3", "image_ref": "raw/cruise_07/b.png"}).orderBy("sample_id").collect()
    assert reasons_of(rows) == ["image_missing", "image_not_found", ""]
    assert [r["image_available"] for r in rows] == [False, False, True]
    assert all(r["is_valid"] for r in rows)


@pytest.mark.parametrize("bad, passed, fraction", [(1, True, 0.95), (2, False, 0.9)])
def test_acceptance_gate(spark, bad, passed, fraction):
    changes = [{"sample_id": f"S{i}"} for i in range(20 - bad)] + [{"sample_id": None}] * bad
    gate = validation.acceptance_gate(validate(spark, *changes)).first()
    assert gate["passed"] is passed and gate["valid_fraction"] == pytest.approx(fraction)


def test_acceptance_gate_without_rows(spark):
    empty = validate(spark, {}).where(F.lit(False))
    gate = validation.acceptance_gate(empty).first()
    assert (gate["total_rows"], gate["valid_fraction"], gate["passed"]) == (0, 0.0, False)
    with pytest.raises(validation.AcceptanceError):
        validation.enforce_gate(gate, enforce=True)


def test_valid_plus_invalid_is_all(spark, sf001):
    from benthica.sources.tables import read_table
    validated = validation.validate_samples(cleaning.clean_samples(read_table(spark, sf001, "survey_samples")),
                                            read_table(spark, sf001, "image_files"))
    summary = validation.validation_summary(validated).first()
    valid, invalid = validation.split_valid(validated)
    assert summary["total_rows"] == summary["valid_rows"] + summary["invalid_rows"]
    assert valid.count() + invalid.count() == summary["total_rows"]


def test_duplicate_ids_count_distinct_rows(spark):
    clean = cleaning.clean_samples(sheet(spark, {"sample_id": "A"}, {"sample_id": "A"},
                                         {"sample_id": "A", "depth_m": "3"}, {"sample_id": "B"},
                                         {"sample_id": "NA"}, {"sample_id": ""}))
    rows = {r["sample_id"]: (r["n_rows"], r["n_variants"]) for r in validation.duplicate_sample_ids(clean).collect()}
    assert rows == {"A": (3, 2), None: (2, 1)}
