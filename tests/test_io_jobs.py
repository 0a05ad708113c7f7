"""Round trips of the file outputs, the streams and the whole pipeline."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from benthica.functions.images import encode_png
from benthica.operators import cleaning, validation
from benthica.plans import catalog, jobs
from benthica.sinks.files import read_csv, read_json, write_csv, write_json
from benthica.sources.tables import read_table
from benthica.streaming import ingest as ingest_stream
from benthica.streaming import thumbnails as thumbnail_stream

# Made-up text cells for the round trips: quotes, separators, line breaks,
# surrounding white space and non-ASCII letters.
TRICKY = [("a", None, " x ", 'he said "hi", ok\nline 2', 1.5, True, dt.datetime(2023, 1, 2, 3, 4, 5, 123456)),
          ("", "", "\t", None, None, None, None),
          ("\\N", "é ü", ",", '"', -0.0, False, dt.datetime(2020, 1, 1))]
SCHEMA = "a string, b string, c string, d string, e double, f boolean, g timestamp_ntz"


def test_csv_round_trip_is_lossless(spark, scratch):
    df = spark.createDataFrame(TRICKY, SCHEMA)
    write_csv(df, f"{scratch}/csv")
    assert sorted(map(tuple, read_csv(spark, f"{scratch}/csv", SCHEMA).collect()), key=str) == \
        sorted(map(tuple, df.collect()), key=str)


def test_json_round_trip_keeps_nulls(spark, scratch):
    df = spark.createDataFrame(TRICKY, SCHEMA).withColumn("m", F.create_map(F.lit("k"), F.lit(1)))
    write_json(df, f"{scratch}/json")
    text = "".join(open(os.path.join(f"{scratch}/json", f)).read()
                   for f in os.listdir(f"{scratch}/json") if f.endswith(".json"))
    assert '"b":null' in text and '"g":"2023-01-02T03:04:05.123456"' in text
    back = read_json(spark, f"{scratch}/json", SCHEMA + ", m map<string,int>")
    assert sorted(map(tuple, back.drop("m").collect()), key=str) == sorted(map(tuple, df.drop("m").collect()), key=str)


RAW = ("sample_id string, collection_date string, latitude string, longitude string, depth_m string, "
       "species string, image_ref string, asv_table_ref string, env_temperature string, remarks string")


def raw_rows(ids):
    return [(i, "2023-03-01", "1.5", "2.5", "10", "Genus species", f"images/{i}.png", "c.tsv", None, None)
            for i in ids]


def _data_files(folder):
    found = [os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")]
    return {path: os.stat(path).st_mtime_ns for path in found}


def test_stream_revises_earlier_rows_and_resumes(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    images = spark.createDataFrame([("file:/m/A.png",)], "path string")
    batches = [["A", "B", None], ["C", "D"], ["B", "E", None]]
    for ids in batches[:2]:
        spark.createDataFrame(raw_rows(ids), RAW).coalesce(1).write.mode("append").parquet(landing)
    ingest_stream.run_ingest_stream(spark, landing, images, out, files_per_batch=1)
    assert ingest_stream.ingested_rows(spark, out).count() == 5
    written = _data_files(out)
    spark.createDataFrame(raw_rows(batches[2]), RAW).coalesce(1).write.mode("append").parquet(landing)
    ingest_stream.run_ingest_stream(spark, landing, images, out, files_per_batch=1)
    streamed = ingest_stream.ingested_rows(spark, out)
    whole = spark.createDataFrame(raw_rows([i for ids in batches for i in ids]), RAW)
    batch = validation.validate_samples(cleaning.clean_samples(whole), images)
    assert sorted(map(tuple, streamed.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)
    first_b = [r["invalid_reasons"] for r in streamed.collect() if r["sample_id"] == "B"]
    assert first_b == ["image_not_found;duplicate_sample_id"] * 2
    # the files of earlier batches stay as they were
    assert written and written.items() <= _data_files(out).items()
    published = ingest_stream.publish_ingested(spark, out)
    assert sorted(map(tuple, published.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)


def test_ingest_stream_reads_a_table_of_several_files(spark, scratch):
    spark.createDataFrame(raw_rows(["A", "B", "B", "C"]), RAW).repartition(3).write.parquet(f"{scratch}/survey_samples.parquet")
    spark.createDataFrame([("file:/m/A.png",)], "path string").write.parquet(f"{scratch}/image_files.parquet")
    assert sorted(r["sample_id"] for r in catalog.ingest_samples_stream(spark, scratch).collect()) == ["A", "B", "B", "C"]


def test_thumbnail_stream_makes_each_file_once(spark, scratch):
    folder, out = f"{scratch}/photos", f"{scratch}/out"
    png = encode_png(np.zeros((10, 900, 3), np.uint8))
    rows = [(f"file:/m/{n}.png", None, len(png), png) for n in "abc"]
    schema = "path string, modification_time timestamp, length bigint, content binary"
    spark.createDataFrame(rows[:2], schema).coalesce(1).write.mode("append").parquet(folder)
    index = spark.createDataFrame([("a.png",)], "file_name string")
    thumbnail_stream.run_thumbnail_stream(spark, folder, index, out)
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    thumbnail_stream.run_thumbnail_stream(spark, folder, index, out)
    got = sorted((r["file_name"], r["width"], r["height"]) for r in thumbnail_stream.stream_results(spark, out).collect())
    assert got == [("b.png", 400, 4), ("c.png", 400, 4)]


def test_pipeline_twice_gives_same_tables_and_no_new_thumbnails(spark, sf0001, scratch):
    args = (read_table(spark, sf0001, "survey_samples"), read_table(spark, sf0001, "asv_counts"),
            read_table(spark, sf0001, "image_files"), read_table(spark, sf0001, "thumbnail_index"))
    first = sorted(map(tuple, jobs.run_pipeline(spark, *args, scratch, table=None).drop("asv_counts").collect()),
                   key=str)
    store = spark.read.parquet(f"{scratch}/thumbnail_store").count()
    second = sorted(map(tuple, jobs.run_pipeline(spark, *args, scratch, table=None).drop("asv_counts").collect()),
                    key=str)
    assert first == second
    assert spark.read.parquet(f"{scratch}/thumbnail_store").count() == store
    names = spark.read.parquet(f"{scratch}/thumbnail_store").select("file_name")
    assert names.distinct().count() == names.count()


def test_sheet_and_matrix_readers(spark, scratch):
    from benthica.operators.abundance import clean_counts, variant_taxonomy
    from benthica.sources.files import read_counts, read_samples
    # A made-up sheet: a quoted comma, a doubled quote, a line break and empty cells.
    with open(f"{scratch}/sheet.csv", "w", encoding="utf-8") as f:
        f.write('sample_id,collection_date,remarks\n"SMP-1",2023-01-01,"a, b"\n'
                'SMP-2,,"say ""hi""\nnext line"\nSMP-3,"",\n')
    rows = read_samples(spark, f"{scratch}/sheet.csv").orderBy("sample_id").collect()
    assert [r["remarks"] for r in rows] == ["a, b", 'say "hi"\nnext line', None]
    assert rows[1]["collection_date"] is None and rows[2]["collection_date"] == ""
    with open(f"{scratch}/matrix.tsv", "w", encoding="utf-8") as f:
        f.write("sample_id\tASV1\tASV2\ntaxonomy\tPhylumA\t\nS1\t3\t\nS2\t1.5\tx\n")
    long = read_counts(spark, f"{scratch}/matrix.tsv")
    assert {r["asv_id"]: r["taxon"] for r in variant_taxonomy(long).collect()} == {"ASV1": "PhylumA", "ASV2": None}
    got = sorted((r["sample_id"], r["asv_id"], r["abundance"]) for r in clean_counts(long).collect())
    assert got == [("S1", "ASV1", 3), ("S1", "ASV2", 0), ("S2", "ASV1", 1), ("S2", "ASV2", 0)]
    assert read_counts(spark, f"{scratch}/missing.tsv", optional=True) is None


def test_thumbnail_stream_reads_a_table_of_several_files(spark, scratch):
    photos = [(f"file:/m/{name}.png", None, 0, encode_png(np.zeros((4, 4, 3), np.uint8))) for name in "abc"]
    spark.createDataFrame(photos, thumbnail_stream.IMAGE_LISTING_SCHEMA).repartition(3).write.parquet(f"{scratch}/image_files.parquet")
    spark.createDataFrame([("c.png",)], "file_name string").write.parquet(f"{scratch}/thumbnail_index.parquet")
    assert sorted(r["file_name"] for r in catalog.thumbnail_stream(spark, scratch).collect()) == ["a.png", "b.png"]
