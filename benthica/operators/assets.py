"""Photo listing, thumbnail bookkeeping and the incremental thumbnail job.

The photo folder is a listing table ``(path, modification_time, length,
content)``, the shape Spark's ``binaryFile`` source gives. Thumbnails live
in a store table that each run appends to; a photo is pending while its
file name is in neither the store nor the index of thumbnails made before.

Scale notes. Everything up to the decode uses only names and paths, so the
photo bytes are read once, by the scan that feeds the decoder: pending paths
are found with an anti join on names, and the scan is then narrowed to them
with a semi join that is broadcast only when the pending list is small
enough (checked by its bytes), and shuffled otherwise. The decode runs in
Arrow batches bounded in both rows and bytes.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benthica.functions.images import ImageDecodeError, decode_png, encode_png, shrink, thumbnail_size
from benthica.functions.text import basename

THUMBNAIL_BOX = (400, 400)
THUMBNAIL_FOLDER = "thumbnails"
# Pending lists up to this many bytes of paths are broadcast to the photo scan.
BROADCAST_PENDING_BYTES = 32 << 20
# Arrow batch bounds for the decoder: photos can be large.
DECODE_BATCH_ROWS = 64
DECODE_BATCH_BYTES = "64m"
# Most pending photos and photo bytes per decode task, on average.
PHOTOS_PER_TASK = 1000
BYTES_PER_TASK = 32 << 20

RENDER_SCHEMA = pa.schema([
    ("file_name", pa.string()), ("ok", pa.bool_()), ("width", pa.int32()), ("height", pa.int32()),
    ("source_width", pa.int32()), ("source_height", pa.int32()), ("error", pa.string()),
    ("thumbnail", pa.binary()),
])
RENDER_DDL = ("file_name string, ok boolean, width int, height int, source_width int, "
              "source_height int, error string, thumbnail binary")
STORE_COLUMNS = ("file_name", "thumb_path", "made_at", "size_bytes", "width", "height", "content")


def image_listing(images: DataFrame) -> DataFrame:
    """The photo folder without contents: file name, path, size and time."""
    return images.select(basename(F.col("path")).alias("file_name"), "path", "length",
                         "modification_time")


def thumbnail_names(index: DataFrame, store: DataFrame | None = None) -> DataFrame:
    """Distinct file names that have a thumbnail, in the index or the store."""
    names = index.select("file_name")
    if store is not None:
        names = names.unionByName(store.select("file_name"))
    return names.where(F.col("file_name").isNotNull()).distinct()


def pending_thumbnails(images: DataFrame, made: DataFrame) -> DataFrame:
    """Photos whose file name has no thumbnail yet: file name, path, length."""
    listing = images.select(basename(F.col("path")).alias("file_name"), "path", "length")
    return listing.join(made.select("file_name"), "file_name", "left_anti")


def dangling_thumbnails(survey: DataFrame, made: DataFrame) -> DataFrame:
    """Survey rows flagged available whose thumbnail file does not exist."""
    flagged = survey.where(F.col("image_available")).select(
        "sample_id", "thumbnail_path", basename(F.col("thumbnail_path")).alias("_name"))
    missing = flagged.join(made.select(F.col("file_name").alias("_name")), "_name", "left_anti")
    return missing.select("sample_id", "thumbnail_path")


def _render_one(name: str, content: bytes | None, box: tuple[int, int]) -> dict:
    try:
        image = decode_png(content or b"")
        width, height = thumbnail_size(image.width, image.height, box)
        png = encode_png(*shrink(image, width, height))
        return dict(file_name=name, ok=True, width=width, height=height,
                    source_width=image.width, source_height=image.height, error=None, thumbnail=png)
    except (ImageDecodeError, ValueError, MemoryError) as exc:
        return dict(file_name=name, ok=False, width=None, height=None, source_width=None,
                    source_height=None, error=f"{type(exc).__name__}: {exc}"[:500], thumbnail=None)


def _renderer(box: tuple[int, int]):
    def render(batches):
        for batch in batches:
            names = batch.column("file_name").to_pylist()
            contents = batch.column("content").to_pylist()
            rows = [_render_one(n, c, box) for n, c in zip(names, contents)]
            yield pa.RecordBatch.from_pylist(rows, schema=RENDER_SCHEMA)
    return render


def render_thumbnails(photos: DataFrame, box: tuple[int, int] = THUMBNAIL_BOX) -> DataFrame:
    """Decode and shrink each photo: one result row per input row, failures included."""
    return photos.select("file_name", "content").mapInArrow(_renderer(box), RENDER_DDL)


def pending_photos(spark: SparkSession, images: DataFrame, made: DataFrame) -> DataFrame:
    """The pending photos with their bytes, reading the bytes in a single scan.

    Decoding costs far more than moving a photo, so the pending photos are
    spread over enough tasks (by a hash of their path, which is stable on
    retry) to keep every core busy even when they sit in a few large files.
    """
    pending = pending_thumbnails(images, made)
    size = pending.agg(F.count("*").alias("photos"), F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"),
                       F.coalesce(F.sum(F.octet_length("path") + 16), F.lit(0)).alias("paths")).first()
    keys = pending.select("path")
    keys = F.broadcast(keys) if size["paths"] <= BROADCAST_PENDING_BYTES else keys
    photos = images.join(keys, "path", "left_semi")
    tasks = max(1, -(-size["photos"] // PHOTOS_PER_TASK), -(-size["bytes"] // BYTES_PER_TASK),
                min(spark.sparkContext.defaultParallelism, size["photos"]))
    return photos.repartition(tasks, "path").select(basename(F.col("path")).alias("file_name"), "content")


def make_thumbnails(spark: SparkSession, images: DataFrame, index: DataFrame, store_path: str,
                    run_path: str, box: tuple[int, int] = THUMBNAIL_BOX) -> DataFrame:
    """Make thumbnails for pending photos and append them to the store.

    Writes every result to ``run_path`` first, so that the decode runs once
    and the store append reads finished rows. Returns one row per pending
    photo: file_name, ok, width, height. Failed photos stay pending and are
    retried by the next run.
    """
    from benthica.workspace import read_parquet_or_none

    store = read_parquet_or_none(spark, store_path)
    made = thumbnail_names(index, store)
    photos = pending_photos(spark, images, made)
    saved = {k: spark.conf.get(k) for k in ("spark.sql.execution.arrow.maxRecordsPerBatch",
                                            "spark.sql.execution.arrow.maxBytesPerBatch")}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(DECODE_BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", DECODE_BATCH_BYTES)
    try:
        render_thumbnails(photos, box).write.mode("overwrite").parquet(run_path)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    results = spark.read.parquet(run_path)
    made_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    (results.where(F.col("ok")).select(
        "file_name",
        F.concat(F.lit(THUMBNAIL_FOLDER + "/"), F.col("file_name")).alias("thumb_path"),
        F.lit(made_at).cast("timestamp").alias("made_at"),
        F.length("thumbnail").cast("bigint").alias("size_bytes"),
        "width", "height", F.col("thumbnail").alias("content"))
     .write.mode("append").parquet(store_path))
    return results.select("file_name", "ok", "width", "height")


def failed_thumbnails(run_results: DataFrame) -> DataFrame:
    """The photos of a run that could not be decoded, with the reason."""
    return run_results.where(~F.col("ok")).select("file_name", "error")


# Reference SQL over image_files and thumbnail_index.
IMAGE_LISTING_SQL = """
SELECT regexp_extract(path, '[^/]*$') AS file_name, path, length, modification_time FROM image_files"""
PENDING_THUMBNAILS_SQL = """
SELECT regexp_extract(path, '[^/]*$') AS file_name, path, length FROM image_files
WHERE regexp_extract(path, '[^/]*$') NOT IN (SELECT file_name FROM thumbnail_index WHERE file_name IS NOT NULL)"""
# A photo decodes when it is a complete PNG: signature first, end chunk last.
# (An engine without an image decoder can state it only this way; the tests
# check it against the decoder.)
DECODABLE_SQL = ("(content[1:8] = '\\x89PNG\\x0D\\x0A\\x1A\\x0A'::BLOB "
                 "AND content[-12:] = '\\x00\\x00\\x00\\x00IEND\\xAE\\x42\\x60\\x82'::BLOB)")
THUMBNAILS_AFTER_RUN_SQL = f"""
SELECT file_name FROM thumbnail_index
UNION SELECT regexp_extract(path, '[^/]*$') FROM image_files WHERE {DECODABLE_SQL}"""


from benthica.functions.tasks import ship_with_tasks

ship_with_tasks(__name__)
