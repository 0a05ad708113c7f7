"""Continuous thumbnail making as photos arrive in the photo folder.

The photo listing is read as a stream of arriving rows (path, time, length,
content). Each micro-batch, in ``foreachBatch``, keeps the photos whose file
name has no thumbnail yet (in the index of earlier thumbnails or the store
of earlier batches), decodes and shrinks them, and writes its results and
its thumbnails under ``batch=N`` partitions with dynamic partition
overwrite. A batch replayed after a failure therefore rewrites its own
partitions and makes nothing twice; the checkpoint records which files have
been read, so a restart skips none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benthica.functions.text import basename
from benthica.operators.assets import (DECODE_BATCH_BYTES, DECODE_BATCH_ROWS, THUMBNAIL_BOX,
                                       THUMBNAIL_FOLDER, render_thumbnails, thumbnail_names)
from benthica.workspace import read_parquet_or_none

IMAGE_LISTING_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


def _paths(out: str) -> dict[str, str]:
    return {name: f"{out}/{name}" for name in ("results", "store", "checkpoint")}


def _process_batch(spark: SparkSession, index: DataFrame, paths: dict[str, str], box):
    def process(batch: DataFrame, batch_id: int) -> None:
        store = read_parquet_or_none(spark, paths["store"])
        if store is not None:
            store = store.where(F.col("batch") < batch_id)
        made = thumbnail_names(index, store)
        photos = batch.select(basename(F.col("path")).alias("file_name"), "path", "content") \
            .join(made, "file_name", "left_anti")
        spread = photos.repartition(max(1, spark.sparkContext.defaultParallelism), "path")
        results = render_thumbnails(spread, box).withColumn("batch", F.lit(batch_id))
        (results.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(paths["results"]))
        done = spark.read.parquet(paths["results"]).where((F.col("batch") == batch_id) & F.col("ok"))
        (done.select("file_name",
                     F.concat(F.lit(THUMBNAIL_FOLDER + "/"), F.col("file_name")).alias("thumb_path"),
                     F.current_timestamp().alias("made_at"),
                     F.length("thumbnail").cast("bigint").alias("size_bytes"),
                     "width", "height", F.col("thumbnail").alias("content"), "batch")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(paths["store"]))
    return process


def run_thumbnail_stream(spark: SparkSession, folder: str, index: DataFrame, out: str,
                         glob: str | None = None, files_per_batch: int | None = None,
                         box: tuple[int, int] = THUMBNAIL_BOX) -> None:
    """Make thumbnails for every photo listing row that has arrived in ``folder``, then stop."""
    paths = _paths(out)
    reader = spark.readStream.schema(IMAGE_LISTING_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    saved = {k: spark.conf.get(k) for k in ("spark.sql.execution.arrow.maxRecordsPerBatch",
                                            "spark.sql.execution.arrow.maxBytesPerBatch")}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(DECODE_BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", DECODE_BATCH_BYTES)
    try:
        query = (reader.parquet(folder).writeStream
                 .foreachBatch(_process_batch(spark, index, paths, box))
                 .option("checkpointLocation", paths["checkpoint"])
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def stream_results(spark: SparkSession, out: str) -> DataFrame | None:
    """One row per photo handled so far: file_name, ok, width, height."""
    results = read_parquet_or_none(spark, _paths(out)["results"])
    return None if results is None else results.select("file_name", "ok", "width", "height")
