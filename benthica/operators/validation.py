"""Validation of cleaned sample rows.

Each rule is data: a reason name, a predicate and whether it is severe. A
severe reason quarantines the row; a warning is recorded and the row stays.
No row is dropped here: the result carries ``invalid_reasons`` and
``is_valid`` and the split is two filters over it.

Scale notes. The duplicate rule counts ids with an aggregation (partial
counts are combined map-side, so a hot id costs one row per task) and joins
only the repeated ids back, null-safely; the image rule joins to the distinct
file names of the photo listing. Spark's adaptive execution broadcasts either
side when its measured size is small and splits skewed partitions otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benthica.functions.parse import parse_day
from benthica.functions.text import WHITESPACE, basename, image_join_key, is_blank
from benthica.operators.cleaning import CLEAN_SAMPLES_SQL
from benthica.sqlref import with_views

SEVERE_REASONS: tuple[str, ...] = (
    "missing_sample_id", "invalid_latitude", "invalid_longitude",
    "invalid_collection_date", "invalid_depth",
)
WARNING_REASONS: tuple[str, ...] = ("image_missing", "image_not_found", "duplicate_sample_id")
REASONS: tuple[str, ...] = SEVERE_REASONS + WARNING_REASONS
DEFAULT_THRESHOLD = 0.95


@dataclass(frozen=True)
class Rule:
    reason: str
    violated: Column
    severe: bool


def image_names(images: DataFrame, path_col: str = "path") -> DataFrame:
    """Distinct file names (text after the last '/') of a photo listing."""
    return images.select(basename(F.col(path_col)).alias("file_name")).distinct()


def _with_image_flag(df: DataFrame, names: DataFrame | None) -> DataFrame:
    key = image_join_key(F.col("image_ref"), *[F.col(c) for c in df.columns])
    if names is None:
        return df.withColumn("image_available", F.lit(False))
    found = names.select(F.col("file_name").alias("_image_name"), F.lit(True).alias("_image_found"))
    joined = df.withColumn("_image_key", key).join(
        found, F.col("_image_key") == F.col("_image_name"), "left")
    return joined.withColumn("image_available", F.coalesce(F.col("_image_found"), F.lit(False))) \
        .drop("_image_key", "_image_name", "_image_found")


def flag_duplicates(df: DataFrame, key: str = "sample_id", out: str = "_duplicate",
                    counted: DataFrame | None = None) -> DataFrame:
    """Adds ``out``: whether the key occurs on more than one row (all nulls equal).

    Keys are counted over ``counted`` (default ``df``); passing the rows before
    any join lets the count read only the key column.
    """
    repeated = ((counted if counted is not None else df).select(key).groupBy(key)
                .agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
                .select(F.col(key).alias("_repeated_key"), F.lit(True).alias("_repeated")))
    joined = df.join(repeated, F.col(key).eqNullSafe(F.col("_repeated_key")), "left")
    return joined.withColumn(out, F.coalesce(F.col("_repeated"), F.lit(False))) \
        .drop("_repeated_key", "_repeated")


def sample_rules(check_images: bool = True) -> list[Rule]:
    """The rules in reason order; image rules only when a listing is given."""
    lat, lon, depth = F.col("latitude"), F.col("longitude"), F.col("depth_m")
    rules = [
        Rule("missing_sample_id", is_blank(F.col("sample_id")), True),
        Rule("invalid_latitude", ~F.coalesce(lat.between(-90.0, 90.0), F.lit(False)), True),
        Rule("invalid_longitude", ~F.coalesce(lon.between(-180.0, 180.0), F.lit(False)), True),
        Rule("invalid_collection_date", F.col("collection_date_parsed").isNull(), True),
        Rule("invalid_depth", F.coalesce(depth < 0, F.lit(False)), True),
    ]
    if check_images:
        rules += [
            Rule("image_missing", F.col("image_ref").isNull(), False),
            Rule("image_not_found", F.col("image_ref").isNotNull() & ~F.col("image_available"), False),
        ]
    rules.append(Rule("duplicate_sample_id", F.col("_duplicate"), False))
    return rules


def collect_reasons(rules: list[Rule]) -> tuple[Column, Column]:
    """``invalid_reasons`` (names joined by ';', empty when clean) and ``is_valid``."""
    reasons = F.array_join(
        F.array_compact(F.array(*[F.when(r.violated, F.lit(r.reason)) for r in rules])), ";")
    severe = [r.violated for r in rules if r.severe]
    rejected = severe[0]
    for c in severe[1:]:
        rejected = rejected | c
    return reasons, ~rejected


def validate_samples(clean: DataFrame, images: DataFrame | None = None,
                     key: str = "sample_id") -> DataFrame:
    """Every cleaned row with ``image_available``, ``invalid_reasons`` and ``is_valid``.

    ``images`` is a photo listing with a ``path`` column; without one the
    image rules are skipped and no image counts as available.
    """
    columns = clean.columns
    names = image_names(images) if images is not None else None
    df = flag_duplicates(_with_image_flag(clean, names), key, counted=clean)
    reasons, valid = collect_reasons(sample_rules(check_images=images is not None))
    return df.select(*columns, "image_available",
                     reasons.alias("invalid_reasons"), valid.alias("is_valid"))


def judge_rows(clean: DataFrame) -> DataFrame:
    """Cleaned rows with ``is_valid`` alone: no severe rule looks beyond its row, so nothing is joined."""
    severe = [r for r in sample_rules() if r.severe]
    return clean.withColumn("is_valid", collect_reasons(severe)[1])


def reread_dates(quarantined: DataFrame, formats: tuple[str, ...]) -> DataFrame:
    """Quarantined rows with unread dates read by the first fitting pattern of ``formats``.

    A pattern must fit the whole trimmed text and give a date of the calendar;
    the result is midnight of that day. A row whose date was found loses that
    reason, and is valid if no severe reason remains.
    """
    found = parse_day(F.col("collection_date"), formats)
    rows = quarantined.withColumn("_found", F.when(F.col("collection_date_parsed").isNull(), found))
    reasons = F.split("invalid_reasons", ";", -1)
    left = F.when(F.col("_found").isNotNull(), F.array_remove(reasons, "invalid_collection_date")).otherwise(reasons)
    severe = F.array(*[F.lit(r) for r in SEVERE_REASONS])
    return rows.withColumn("_left", left).withColumns({
        "collection_date_parsed": F.coalesce("collection_date_parsed", "_found"),
        "invalid_reasons": F.array_join("_left", ";"),
        "is_valid": ~F.arrays_overlap("_left", severe)}).select(quarantined.columns)


# The fields of a sample that its sheet rows should agree on.
CONSOLIDATED_FIELDS: tuple[str, ...] = (
    "collection_date_parsed", "latitude", "longitude", "depth_m", "species", "image_ref",
    "asv_table_ref", "env_temperature", "remarks")


def consolidate_samples(valid: DataFrame) -> DataFrame:
    """One record per sample id: each field's only value, and the fields on which the rows disagree.

    A field is filled from whichever row has it and is null where rows hold
    different values. Smallest and largest value decide this, so a sample on
    very many rows is combined in every task before the shuffle.
    """
    numbers = {name for name, dtype in valid.dtypes if dtype == "double"}
    # Adding zero makes -0.0 the same text as 0.0.
    fields = valid.select("sample_id", *[(F.col(c) + F.lit(0.0)).alias(c) if c in numbers else F.col(c)
                                         for c in CONSOLIDATED_FIELDS])
    ends = fields.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.min(c).alias(f"_lo_{c}") for c in CONSOLIDATED_FIELDS],
        *[F.max(c).alias(f"_hi_{c}") for c in CONSOLIDATED_FIELDS])
    same = {c: F.col(f"_lo_{c}") == F.col(f"_hi_{c}") for c in CONSOLIDATED_FIELDS}
    return ends.select("sample_id", "n_rows", *[F.when(same[c], F.col(f"_lo_{c}")).alias(c) for c in CONSOLIDATED_FIELDS],
                       F.array_compact(F.array(*[F.when(~same[c], F.lit(c)) for c in CONSOLIDATED_FIELDS]))
                       .alias("conflicts"))


def split_valid(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The valid rows and the quarantined rows, each with every column."""
    return validated.where(F.col("is_valid")), validated.where(~F.col("is_valid"))


def quarantine_samples(validated: DataFrame) -> DataFrame:
    """The rows a severe reason rejects, unchanged."""
    return validated.where(~F.col("is_valid"))


def validation_summary(validated: DataFrame) -> DataFrame:
    """One row: total, valid and invalid row counts."""
    return validated.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("is_valid")).alias("valid_rows"),
        F.count_if(~F.col("is_valid")).alias("invalid_rows"),
    )


def reason_flags(validated: DataFrame, reasons: tuple[str, ...] = REASONS) -> DataFrame:
    """One boolean column per reason, from a single split of ``invalid_reasons``."""
    split = validated.select("*", F.split(F.col("invalid_reasons"), ";", -1).alias("_reasons"))
    return split.select("*", *[F.array_contains(F.col("_reasons"), r).alias(f"_has_{r}") for r in reasons])


def reason_counts(validated: DataFrame, reasons: tuple[str, ...] = REASONS) -> DataFrame:
    """Rows carrying each reason that occurs, warnings included.

    One aggregation pass counts every reason at once; the one-row result is
    then turned into one row per reason.
    """
    wide = reason_flags(validated.select("invalid_reasons"), reasons).agg(
        *[F.count_if(F.col(f"_has_{r}")).alias(r) for r in reasons])
    long = wide.unpivot([], list(reasons), "reason", "n")
    return long.where(F.col("n") > 0)


def acceptance_gate(validated: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One row: totals, unrounded valid fraction, threshold and whether it passed."""
    summary = validation_summary(validated)
    fraction = F.col("valid_rows") / F.greatest(F.lit(1), F.col("total_rows"))
    return summary.select(
        "total_rows", "valid_rows",
        fraction.cast("double").alias("valid_fraction"),
        F.lit(float(threshold)).alias("threshold"),
        (fraction >= F.lit(float(threshold))).alias("passed"),
    )


class AcceptanceError(RuntimeError):
    """The share of valid rows is below the enforced threshold."""


def enforce_gate(gate_row, enforce: bool) -> None:
    """Raises when the gate is enforced and did not pass."""
    if enforce and not gate_row["passed"]:
        raise AcceptanceError(
            f"valid fraction {gate_row['valid_fraction']:.4f} is below {gate_row['threshold']}")


def duplicate_sample_ids(clean: DataFrame, key: str = "sample_id") -> DataFrame:
    """Ids on two or more rows, with their row count and number of distinct rows.

    Only the rows of repeated ids take part in the wide distinct: the ids are
    counted first (a narrow aggregate), then those rows are picked out by a
    null-safe semi join.
    """
    repeated = (clean.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
                .where(F.col("n_rows") > 1))
    rows = clean.join(repeated.select(F.col(key).alias("_k")),
                      F.col(key).eqNullSafe(F.col("_k")), "left_semi")
    variants = rows.groupBy(*clean.columns).count() \
        .groupBy(key).agg(F.count(F.lit(1)).alias("n_variants"))
    return repeated.join(variants, repeated[key].eqNullSafe(variants[key]), "inner") \
        .select(repeated[key].alias(key), F.col("n_rows"), F.col("n_variants"))


def shared_samples(valid: DataFrame, counts: DataFrame, key: str = "sample_id",
                   taxonomy_id: str = "taxonomy") -> DataFrame:
    """Distinct non-null valid ids that also appear in the count matrix."""
    ids = valid.select(key).where(F.col(key).isNotNull()).distinct()
    counted = counts.select(key).where(
        F.col(key).isNotNull() & (F.col(key) != taxonomy_id)).distinct()
    return ids.join(counted, key, "left_semi")


def distinct_species(valid: DataFrame) -> DataFrame:
    """Distinct non-null species texts, exact, so case variants stay apart."""
    return valid.select("species").where(F.col("species").isNotNull()).distinct()


# Reference SQL: what validate_samples returns over clean_samples and image_files.
_BLANK_SQL = "(sample_id IS NULL OR regexp_matches(sample_id, '^" + WHITESPACE + "*$'))"
VALIDATE_BODY_SQL = f"""
SELECT c.* EXCLUDE (dup_rows),
  array_to_string(list_filter([
    CASE WHEN {_BLANK_SQL} THEN 'missing_sample_id' END,
    CASE WHEN latitude IS NULL OR latitude NOT BETWEEN -90 AND 90 THEN 'invalid_latitude' END,
    CASE WHEN longitude IS NULL OR longitude NOT BETWEEN -180 AND 180 THEN 'invalid_longitude' END,
    CASE WHEN collection_date_parsed IS NULL THEN 'invalid_collection_date' END,
    CASE WHEN depth_m < 0 THEN 'invalid_depth' END,
    CASE WHEN image_ref IS NULL THEN 'image_missing' END,
    CASE WHEN image_ref IS NOT NULL AND NOT image_available THEN 'image_not_found' END,
    CASE WHEN dup_rows > 1 THEN 'duplicate_sample_id' END], lambda x: x IS NOT NULL), ';') AS invalid_reasons,
  NOT ({_BLANK_SQL} OR latitude IS NULL OR latitude NOT BETWEEN -90 AND 90
       OR longitude IS NULL OR longitude NOT BETWEEN -180 AND 180
       OR collection_date_parsed IS NULL OR coalesce(depth_m < 0, false)) AS is_valid
FROM (
  SELECT s.*,
    coalesce(regexp_extract(s.image_ref, '[^/]*$') IN (
      SELECT regexp_extract(path, '[^/]*$') FROM image_files), false) AS image_available,
    count(*) OVER (PARTITION BY s.sample_id) AS dup_rows
  FROM clean_samples s) AS c
"""
VALIDATE_SAMPLES_SQL = with_views([("clean_samples", CLEAN_SAMPLES_SQL)], VALIDATE_BODY_SQL)
# The columns of validate_samples, for queries that select from it.
VALIDATED_COLUMNS = ("sample_id, collection_date, latitude, longitude, depth_m, species, image_ref, "
                     "asv_table_ref, env_temperature, remarks, collection_date_parsed, "
                     "image_available, invalid_reasons, is_valid")
VALIDATED_VIEWS = [("clean_samples", CLEAN_SAMPLES_SQL),
                   ("validated", "SELECT " + VALIDATED_COLUMNS + " FROM (" + VALIDATE_BODY_SQL + ")")]

QUARANTINE_SAMPLES_SQL = with_views(VALIDATED_VIEWS, "SELECT * FROM validated WHERE NOT is_valid")
VALIDATION_SUMMARY_SQL = with_views(VALIDATED_VIEWS, """
SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(count_if(is_valid) AS BIGINT) AS valid_rows,
       CAST(count_if(NOT is_valid) AS BIGINT) AS invalid_rows FROM validated""")
REASON_COUNTS_SQL = with_views(VALIDATED_VIEWS, """
SELECT reason, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(string_split(invalid_reasons, ';')) AS reason FROM validated) AS r
WHERE reason <> '' GROUP BY reason""")
ACCEPTANCE_GATE_SQL = with_views(VALIDATED_VIEWS, """
SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(count_if(is_valid) AS BIGINT) AS valid_rows,
       count_if(is_valid) / greatest(1, count(*)) AS valid_fraction, 0.95::DOUBLE AS threshold,
       count_if(is_valid) / greatest(1, count(*)) >= 0.95 AS passed FROM validated""")
DUPLICATE_SAMPLE_IDS_SQL = with_views([("clean_samples", CLEAN_SAMPLES_SQL)], """
SELECT sample_id, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_variants
FROM (SELECT *, count(*) AS n FROM clean_samples GROUP BY ALL) AS d
GROUP BY sample_id HAVING sum(n) > 1""")
SHARED_SAMPLES_SQL = with_views(VALIDATED_VIEWS, """
SELECT DISTINCT sample_id FROM validated
WHERE is_valid AND sample_id IS NOT NULL
  AND sample_id IN (SELECT sample_id FROM asv_counts WHERE sample_id <> 'taxonomy')""")
DISTINCT_SPECIES_SQL = with_views(VALIDATED_VIEWS, """
SELECT DISTINCT species FROM validated WHERE is_valid AND species IS NOT NULL""")
