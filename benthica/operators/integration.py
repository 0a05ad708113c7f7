"""The unified survey table and its typed read-back, the survey view.

The unified table has one row per valid sample row, its variant counts as a
map, the path of its thumbnail and presence flags. It is the input of every
sample-level analysis.

Scale notes. Counts are folded to one map per sample by a ``groupBy`` on
sample_id, so the join to the sample rows is one-to-one per key and never
multiplies rows. The thumbnail test is a join to distinct file names, which
adaptive execution broadcasts when small; it comes first, so that the count
maps, which hold most of the bytes, are not shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from benthica.functions.parse import as_double, as_timestamp
from benthica.functions.text import basename, image_join_key, split_key
from benthica.operators.abundance import CLEAN_COUNTS_SQL
from benthica.operators.assets import THUMBNAIL_FOLDER, THUMBNAILS_AFTER_RUN_SQL
from benthica.operators.cleaning import NUMERIC_COLUMNS
from benthica.operators.validation import VALIDATED_VIEWS
from benthica.sqlref import with_views

SURVEY_COLUMNS: tuple[str, ...] = (
    "sample_id", "collection_date", "latitude", "longitude", "depth_m", "species", "image_ref",
    "asv_table_ref", "env_temperature", "remarks", "collection_date_parsed", "invalid_reasons",
    "thumbnail_path", "image_available", "has_coordinates", "has_asv", "asv_counts",
)
# The survey columns other than the count map, in output order: the total
# order used to break ties when rows are sorted or one row is picked.
ORDER_COLUMNS: tuple[str, ...] = SURVEY_COLUMNS[:-1]


def counts_map(clean: DataFrame) -> DataFrame:
    """One row per sample: its variant counts as a map ordered by variant.

    The counts are dealt out by sample before they are listed: lists begun
    where the counts lie would have about one entry each and save nothing.
    """
    entries = F.sort_array(F.collect_list(F.struct("asv_id", "abundance")))
    return clean.repartition("sample_id").groupBy("sample_id").agg(F.map_from_entries(entries).alias("asv_counts"))


def thumbnail_path(image_ref) -> F.Column:
    return F.when(image_ref.isNotNull(),
                  F.concat(F.lit(THUMBNAIL_FOLDER + "/"), basename(image_ref)))


def integrate_samples(valid: DataFrame, clean: DataFrame, made: DataFrame) -> DataFrame:
    """The unified rows: valid samples with counts, thumbnail path and flags.

    ``made`` holds the file names that have a thumbnail once the thumbnail
    job has run.
    """
    names = made.select(F.col("file_name").alias("_thumb"), F.lit(True).alias("_made"))
    rows = valid.drop("image_available", "is_valid")
    rows = rows.withColumn("_thumb_key", image_join_key(F.col("image_ref"), *[F.col(c) for c in rows.columns]))
    counts = counts_map(clean).withColumnRenamed("sample_id", "_counted")
    joined = rows.join(names, F.col("_thumb_key") == F.col("_thumb"), "left").drop("_thumb_key", "_thumb") \
        .join(counts, split_key("sample_id") == split_key("_counted"), "left")
    return joined.select(
        *SURVEY_COLUMNS[:12],
        thumbnail_path(F.col("image_ref")).alias("thumbnail_path"),
        F.coalesce(F.col("_made"), F.lit(False)).alias("image_available"),
        (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("has_coordinates"),
        F.col("asv_counts").isNotNull().alias("has_asv"),
        "asv_counts",
    )


def survey_view(unified: DataFrame) -> DataFrame:
    """The unified table typed again, with presence flags; the survey view.

    Numbers stored as text are parsed, the collection date is parsed from its
    text unless a typed parsed date is stored, ``has_coordinates`` is
    recomputed, and absent flags take their defaults. Extra columns follow
    the survey columns unchanged.
    """
    types = {f.name: f.dataType for f in unified.schema.fields}

    def stored(name: str, default_type: str):
        return F.col(name) if name in types else F.lit(None).cast(default_type)

    cols = {name: stored(name, "string") for name in SURVEY_COLUMNS}
    for name in NUMERIC_COLUMNS:
        cols[name] = as_double(F.col(name), types[name]) if name in types else F.lit(None).cast("double")
    # A parsed date stored by this library was derived from the same text by
    # the same rule; keeping it lets date filters reach the Parquet scan.
    stored_date = types.get("collection_date_parsed")
    cols["collection_date_parsed"] = (F.col("collection_date_parsed") if isinstance(stored_date, TimestampNTZType)
                                      else as_timestamp(F.col("collection_date"), types["collection_date"]))
    cols["has_coordinates"] = cols["latitude"].isNotNull() & cols["longitude"].isNotNull()
    cols["image_available"] = F.coalesce(stored("image_available", "boolean").cast("boolean"),
                                         F.lit(False))
    cols["asv_counts"] = stored("asv_counts", "map<string,bigint>")
    cols["has_asv"] = (F.col("has_asv").cast("boolean") if "has_asv" in types
                       else cols["asv_counts"].isNotNull())
    extras = [c for c in unified.columns if c not in SURVEY_COLUMNS]
    return unified.select(*[cols[n].alias(n) for n in SURVEY_COLUMNS], *extras)


def integration_report(unified: DataFrame) -> DataFrame:
    """One row: unified rows and how many have an available image."""
    return unified.agg(F.count(F.lit(1)).alias("rows"),
                       F.count_if(F.col("image_available")).alias("images_available"))


# Reference SQL: the unified rows (and so the survey view) from the raw tables.
UNIFIED_BODY_SQL = f"""
SELECT v.sample_id, v.collection_date, v.latitude, v.longitude, v.depth_m, v.species, v.image_ref,
  v.asv_table_ref, v.env_temperature, v.remarks, v.collection_date_parsed, v.invalid_reasons,
  CASE WHEN v.image_ref IS NOT NULL THEN '{THUMBNAIL_FOLDER}/' || regexp_extract(v.image_ref, '[^/]*$') END
    AS thumbnail_path,
  coalesce(regexp_extract(v.image_ref, '[^/]*$') IN (SELECT file_name FROM thumbnails), false)
    AS image_available,
  v.latitude IS NOT NULL AND v.longitude IS NOT NULL AS has_coordinates,
  m.asv_counts IS NOT NULL AS has_asv,
  m.asv_counts
FROM validated v
LEFT JOIN (SELECT sample_id, map(list(asv_id ORDER BY asv_id), list(abundance ORDER BY asv_id)) AS asv_counts
           FROM clean_counts GROUP BY sample_id) m ON v.sample_id = m.sample_id
WHERE v.is_valid"""
SURVEY_VIEWS = VALIDATED_VIEWS + [
    ("clean_counts", CLEAN_COUNTS_SQL),
    ("thumbnails", THUMBNAILS_AFTER_RUN_SQL),
    ("survey", UNIFIED_BODY_SQL),
]
SURVEY_VIEW_SQL = with_views(SURVEY_VIEWS, "SELECT * FROM survey")
INTEGRATION_REPORT_SQL = with_views(SURVEY_VIEWS, """
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count_if(image_available) AS BIGINT) AS images_available
FROM survey""")
