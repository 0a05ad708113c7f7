"""Continuous ingest of sample sheet rows with validation and quarantine.

Rows arrive as files in a landing folder and are read by two streams:

1. Every row is cleaned, checked against all rules but the duplicate rule, and
   appended to ``rows``, once and for good.
2. Sample ids are counted in a state store keyed by id. Ids that now occur on two
   or more rows are appended to ``repeated_ids``.

Reading joins the two, so the duplicate warning also appears on rows that
arrived before the repeat, and nothing written is ever written again: a batch
costs as much as its own rows, however many came before. Each stream resumes
from its checkpoint; if only one of them got through before a stop, the next run
brings the other up to date. Warnings never change validity, so no row moves
between the valid and the quarantined ones.

The state store holds one count per sample id. For more ids than fit in the
executors' memory, set ``spark.sql.streaming.stateStore.providerClass`` to
Spark's RocksDB provider before the first run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benthica.functions.text import image_join_key
from benthica.operators.cleaning import clean_samples
from benthica.operators.validation import collect_reasons, image_names, sample_rules, split_valid
from benthica.sinks.files import read_csv, write_csv
from benthica.sources.files import VALIDATED_SCHEMA
from benthica.workspace import current_run, new_run, publish, read_parquet_or_none

RAW_SHEET_SCHEMA = ("sample_id string, collection_date string, latitude string, longitude string, "
                    "depth_m string, species string, image_ref string, asv_table_ref string, "
                    "env_temperature string, remarks string")
OUTPUT_COLUMNS = [c.split()[0] for c in VALIDATED_SCHEMA.split(", ")]
DUPLICATE_REASON = "duplicate_sample_id"


def _paths(out: str) -> dict[str, str]:
    return {name: f"{out}/{name}" for name in ("rows", "repeated_ids", "checkpoint", "outputs")}


def checked_rows(raw: DataFrame, names: DataFrame) -> DataFrame:
    """Cleaned rows with image availability, their reasons except the duplicate warning, and their validity."""
    clean = clean_samples(raw)
    found = names.select(F.col("file_name").alias("_image_name"), F.lit(True).alias("_image_found"))
    key = image_join_key(F.col("image_ref"), *[F.col(c) for c in clean.columns])
    rules = [r for r in sample_rules(check_images=True) if r.reason != DUPLICATE_REASON]
    reasons, valid = collect_reasons(rules)
    return clean.join(found, key == F.col("_image_name"), "left") \
        .withColumn("image_available", F.coalesce(F.col("_image_found"), F.lit(False))) \
        .withColumns({"invalid_reasons": reasons, "is_valid": valid}).select(*OUTPUT_COLUMNS)


def run_ingest_stream(spark: SparkSession, landing: str, images: DataFrame, out: str,
                      glob: str | None = None, files_per_batch: int | None = None) -> None:
    """Ingest every sheet file that has arrived in ``landing`` and stop.

    Resumes from the checkpoints in ``out``: files already read are skipped,
    and a batch cut short by a failure is redone.
    """
    paths = _paths(out)
    reader = spark.readStream.schema(RAW_SHEET_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def add_repeated(counts: DataFrame, batch_id: int) -> None:
        # a batch that is redone replaces its own ids only
        (counts.where(F.col("n") > 1).select("sample_id").withColumn("ingest_batch", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("ingest_batch").parquet(paths["repeated_ids"]))

    arriving = reader.parquet(landing)
    ids = clean_samples(arriving).groupBy("sample_id").agg(F.count(F.lit(1)).alias("n"))
    queries = [
        checked_rows(arriving, image_names(images)).writeStream.format("parquet").option("path", paths["rows"])
        .option("checkpointLocation", f"{paths['checkpoint']}/rows").trigger(availableNow=True).start(),
        ids.writeStream.outputMode("update").foreachBatch(add_repeated)
        .option("checkpointLocation", f"{paths['checkpoint']}/ids").trigger(availableNow=True).start()]
    for query in queries:
        query.awaitTermination()


def ingested_rows(spark: SparkSession, out: str) -> DataFrame | None:
    """All rows that have arrived, valid and quarantined, with their current reasons; None before the first."""
    paths = _paths(out)
    rows = read_parquet_or_none(spark, paths["rows"])
    if rows is None:
        return None
    repeated = read_parquet_or_none(spark, paths["repeated_ids"])
    if repeated is None:
        return rows
    repeated = repeated.select(F.col("sample_id").alias("_id")).distinct().withColumn("_repeated", F.lit(DUPLICATE_REASON))
    reasons = F.concat_ws(";", F.nullif("invalid_reasons", F.lit("")), "_repeated")
    return rows.join(repeated, F.col("sample_id").eqNullSafe(F.col("_id")), "left") \
        .withColumn("invalid_reasons", reasons).select(*OUTPUT_COLUMNS)


def publish_ingested(spark: SparkSession, out: str) -> DataFrame:
    """Writes the rows that have arrived as a valid and a quarantined CSV folder and returns them as written.

    This reads everything once, so it belongs at the end of a day or a survey and not after each batch.
    """
    root = _paths(out)["outputs"]
    run = new_run(root)
    for name, rows in zip(("valid_samples", "quarantined_samples"), split_valid(ingested_rows(spark, out))):
        write_csv(rows, f"{run}/{name}")
    publish(spark, root, run)
    return published_rows(spark, out)


def published_rows(spark: SparkSession, out: str) -> DataFrame:
    """The valid and the quarantined rows last written by ``publish_ingested``."""
    run = current_run(spark, _paths(out)["outputs"])
    return read_csv(spark, f"{run}/valid_samples", VALIDATED_SCHEMA) \
        .unionByName(read_csv(spark, f"{run}/quarantined_samples", VALIDATED_SCHEMA))
