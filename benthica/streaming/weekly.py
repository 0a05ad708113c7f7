"""Samples per week of collection, counted as sheet files arrive.

A week takes samples until it closes, a fixed number of days after its Monday.
Whether a record is on time depends on when its file was received and not on the
batch that reads it, so the counts are the same however the files are divided.
The stream keeps one count per week, for records on time and late ones each.
That is little, so no week is ever forgotten and no record is dropped.

Every batch writes the counts of all weeks as of then, one short row each, and the
weeks that have closed since the batch before. A batch that is redone after a stop
replaces only its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benthica.operators.cleaning import clean_samples
from benthica.operators.validation import judge_rows
from benthica.sources.sheets import SHEET_COLUMNS, read_sheets
from benthica.workspace import read_parquet_or_none

SHEETS_SCHEMA = "file_name string, received_at timestamp, content string"
# Days from a week's Monday to its close: the week itself and four more.
OPEN_DAYS = 35
_DAY_MICROS = 86_400_000_000
_COUNTS = "week date, late boolean, n bigint, clock timestamp, ingest_batch int"


def _closes(week: str, open_days: int):
    """The moment, in microseconds of UTC, at which a week closes."""
    return (F.unix_date(week) + open_days).cast("bigint") * _DAY_MICROS


def week_records(sheets: DataFrame, date_formats: tuple[str, ...], open_days: int = OPEN_DAYS) -> DataFrame:
    """(week, late, received_at) for every valid record of ``sheets``, and a row without a week for every other one."""
    records = read_sheets(sheets).select(F.struct("received_at", "problem").alias("_file"), *SHEET_COLUMNS)
    judged = judge_rows(clean_samples(records, date_formats=date_formats))
    counts = F.col("is_valid") & F.col("_file.problem").isNull()
    weeks = judged.select(F.when(counts, F.date_trunc("week", "collection_date_parsed").cast("date")).alias("week"),
                          F.col("_file.received_at").alias("received_at"))
    return weeks.select("week", (F.unix_micros("received_at") >= _closes("week", open_days)).alias("late"), "received_at")


def run_weekly_counts(spark: SparkSession, landing: str, out: str, date_formats: tuple[str, ...] = (),
                      glob: str | None = None, files_per_batch: int | None = None, open_days: int = OPEN_DAYS) -> None:
    """Counts every sheet file that has arrived in ``landing`` and stops; resumes from the checkpoint in ``out``."""
    reader = spark.readStream.schema(SHEETS_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def write(rows: DataFrame, name: str, batch_id: int) -> None:
        (rows.withColumn("ingest_batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("ingest_batch").parquet(f"{out}/{name}"))

    def update(counts: DataFrame, batch_id: int) -> None:
        write(counts, "counts", batch_id)
        written = spark.read.schema(_COUNTS).parquet(f"{out}/counts").where(F.col("ingest_batch") == batch_id)
        clock = written.agg(F.max("clock")).first()[0]
        closed = _by_week(written).where(_closes("week", open_days) <= F.unix_micros(F.lit(clock)))
        published = read_parquet_or_none(spark, f"{out}/published")
        if published is not None:
            earlier = published.where(F.col("ingest_batch") < batch_id).select("week")
            closed = closed.join(earlier, "week", "left_anti")
        write(closed.select("week", "on_time"), "published", batch_id)

    counts = week_records(reader.parquet(landing), date_formats, open_days).groupBy("week", "late") \
        .agg(F.count(F.lit(1)).alias("n"), F.max("received_at").alias("clock"))
    counts.writeStream.outputMode("complete").foreachBatch(update).option("checkpointLocation", f"{out}/checkpoint") \
        .trigger(availableNow=True).start().awaitTermination()


def _by_week(counts: DataFrame) -> DataFrame:
    """(week, on_time, late) from the counts that one batch wrote."""
    return counts.where(F.col("week").isNotNull()).groupBy("week").agg(
        F.coalesce(F.sum(F.when(~F.col("late"), F.col("n"))), F.lit(0)).alias("on_time"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("n"))), F.lit(0)).alias("late"))


def weekly_counts(spark: SparkSession, out: str) -> DataFrame:
    """(week, on_time, late) for every week with a valid record so far, closed or not."""
    counts = spark.read.schema(_COUNTS).parquet(f"{out}/counts")
    return _by_week(counts.where(F.col("ingest_batch") == counts.agg(F.max("ingest_batch")).first()[0]))


def published_weeks(spark: SparkSession, out: str) -> DataFrame:
    """(week, on_time) of every closed week, as it was when it closed."""
    return spark.read.schema("week date, on_time bigint, ingest_batch int").parquet(f"{out}/published").drop("ingest_batch")
