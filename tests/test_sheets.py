"""Submitted sheet files, survey updates and misspelt names, against hand-worked values and brute force."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random

import pytest
from pyspark.sql import functions as F

from benthica.operators import taxa, updates
from benthica.plans import jobs
from benthica.sinks.files import read_csv
from benthica.sources.files import VALIDATED_SCHEMA
from benthica.sources.sheets import csv_records
from benthica.workspace import current_run

HEADER = "sample_id,collection_date,latitude,longitude,depth_m,species,image_ref,asv_table_ref"
SHEETS = "file_name string, received_at timestamp, content string"


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_records_round_trip(end, quoting):
    rng = random.Random(7)
    cells = ["", "a", " b ", 'say "hi"', '"', '""', "x,y", "two\nlines", "é\r\nß", ",", "\n"]
    records = [[rng.choice(cells) for _ in range(rng.randint(2, 5))] for _ in range(200)]
    text = io.StringIO(newline="")
    csv.writer(text, lineterminator=end, quoting=quoting).writerows(records)
    assert csv_records(text.getvalue()) == records
    assert csv_records(text.getvalue().rstrip("\r\n")) == records
    assert csv_records(end + text.getvalue() + end) == records
    assert csv_records("") == []


def _import(spark, scratch, files, name="import"):
    images = spark.createDataFrame([("file:/m/a.png",)], "path string")
    rows = spark.createDataFrame([(f, dt.datetime(2024, 1, 1), text) for f, text in files], SHEETS)
    return jobs.import_sheets(spark, rows, images, f"{scratch}/{name}", ("dd/MM/yyyy",))


def test_sheets_of_differing_layout_become_one(spark, scratch):
    files = [("NA", f"{HEADER}\ns1,2024-03-01,1,2,3,Ab c,images/a.png,t\n\ns1,05/03/2024,1,2,3\ns2,2024-03-01,1,2,3,x,,t,extra\n"),
             ("b", ' Species ,SAMPLE_ID,depth_m,own,latitude,longitude,collection_date,image_ref,asv_table_ref,species\r\n'
                   '"x, ""y""\r\nz",s3,-1,q,5,6,31/02/2024,,,other\r\n'),
             ("c", "sample_id,collection_date\ns9,2024-01-01\n"), ("d", ""), ("e", HEADER)]
    found = _import(spark, scratch, files)
    got = sorted(map(tuple, found.select("file_name", "sample_id", "species", "collection_date_parsed", "depth_m",
                                         "image_available", "invalid_reasons", "is_valid").collect()), key=str)
    assert got == sorted([
        ("NA", "s1", "Ab c", dt.datetime(2024, 3, 1), 3.0, True, "duplicate_sample_id", True),
        ("NA", "s1", None, dt.datetime(2024, 3, 5), 3.0, False, "image_missing;duplicate_sample_id", True),
        ("b", "s3", 'x, "y"\r\nz', None, -1.0, False, "invalid_collection_date;invalid_depth;image_missing", False)], key=str)
    paths = jobs.IngestPaths(f"{scratch}/import")
    rejected = spark.read.json(paths.rejected).select("file_name", "record", "problem").collect()
    assert sorted(map(tuple, rejected), key=str) == sorted([
        ("NA", 3, "more cells than the header"), ("c", None, "required column missing: latitude"),
        ("d", None, "required column missing: sample_id")], key=str)
    assert read_csv(spark, paths.valid_csv, "file_name string, " + VALIDATED_SCHEMA).count() == 2
    assert read_csv(spark, paths.quarantine_csv, "file_name string, " + VALIDATED_SCHEMA).first()["species"] == 'x, "y"\r\nz'


def test_updates_apply_each_file_once_and_never_undo_a_later_one(spark, scratch):
    def row(i, depth, temperature=None):
        return (i, "2024-01-01", 1.0, 2.0, depth, "x", None, "t", temperature, None, dt.datetime(2024, 1, 1), False, "image_missing", True)

    def sheet(name, day, *rows):
        return (name, dt.datetime(2024, 5, day), "\n".join([HEADER, *(f"{i},2024-01-01,1,2,{depth},x,,t" for i, depth in rows)]))

    stored = spark.createDataFrame([row("a", 1.0, 9.5), row("a", 1.0, 9.5), row("b", 5.0), row("c", 7.0), row("e", 1.0, 2.0),
                                    row("e", 1.0, 3.0)], VALIDATED_SCHEMA)
    images = spark.createDataFrame([], "path string")

    def update(*files):
        found = jobs.update_survey(spark, stored, spark.createDataFrame(files, SHEETS), images, f"{scratch}/store")
        return {r[0]: tuple(r)[1:] for r in found.collect()}

    def survey():
        rows = spark.read.parquet(f"{current_run(spark, f'{scratch}/store')}/survey")
        return sorted(map(tuple, rows.select("sample_id", "depth_m", F.coalesce("env_temperature", F.lit(-1.0))).collect()))

    first = [sheet("f1", 3, ("a", 2), ("b", 5), ("n", 1)), sheet("f2", 4, ("a", 1), ("a", 1), ("e", 1))]
    assert update(*first) == {
        "a": ("f2", "unchanged", 2, 2, []), "b": ("f1", "unchanged", 1, 1, []), "n": ("f1", "added", 0, 1, []),
        "e": ("f2", "changed", 2, 1, ["collection_date_parsed", "latitude", "longitude", "depth_m", "species", "image_ref",
                                     "asv_table_ref", "env_temperature", "remarks"])}
    after = [("a", 1.0, 9.5), ("a", 1.0, 9.5), ("b", 5.0, -1.0), ("c", 7.0, -1.0), ("e", 1.0, -1.0), ("n", 1.0, -1.0)]
    assert survey() == after
    assert update(*first) == {} and survey() == after
    # an older file that arrives late changes only what no later file has
    assert update(*first, sheet("f0", 3, ("a", 8), ("b", 6), ("c", 8))) == {"c": ("f0", "changed", 1, 1, ["depth_m"])}
    assert update(sheet("f3", 9, ("b", 6))) == {"b": ("f3", "changed", 1, 1, ["depth_m"])}


def test_comparison_lists_removed_samples(spark):
    schema = ", ".join(c for c in VALIDATED_SCHEMA.split(", ") if not c.startswith("is_valid"))
    row = ("a", "", 1.0, 2.0, -0.0, "x", None, "t", None, None, None, False, "")
    before = spark.createDataFrame([row, ("b", *row[1:])], schema)
    after = spark.createDataFrame([("a", "", 1.0, 2.0, 0.0, *row[5:])], schema)
    assert {r[0]: r[1] for r in updates.compare_rows(before, after).collect()} == {"a": "unchanged", "b": "removed"}


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2])
def test_species_names_against_brute_force(spark, most):
    rng = random.Random(most)
    names = ["".join(rng.choices("aébc ", k=rng.randint(1, 6))).strip() or "a" for _ in range(60)]
    checklist = [(100 - k, name.title(), "SPECIES", "ACCEPTED", None) for k, name in enumerate(names)]
    typed = {" " + "".join(rng.choices("aébcd ", k=rng.randint(1, 7))).upper() for _ in range(80)} | {"  ", "a" * 5000}
    species = spark.createDataFrame([(t,) for t in typed] * 2 + [(None,)], "species string")
    found = taxa.correct_species_names(species, spark.createDataFrame(
        checklist, "usage_key long, name string, rank string, status string, accepted_key long"), most).collect()
    keys = {}
    for key, name, *_ in checklist:
        keys[name.lower()] = min(key, keys.get(name.lower(), key))
    expected = {}
    for text in typed:
        own = text.strip().lower()
        if own and own not in keys:
            near = sorted((_distance(own, name), key) for name, key in keys.items() if len(own) < 100)
            best = [n for n in near if n[0] == near[0][0] <= most]
            expected[text] = (2, best[0][1], best[0][0], len(best) - 1) if best else (2, None, None, None)
    assert {r.species: (r.n_rows, r.usage_key, r.distance, r.rivals) for r in found} == expected
    assert len(found) == len(expected) and any(e[1] for e in expected.values())
    assert all(r.matched_name.lower() in keys for r in found if r.usage_key)
