"""Sequence-variant counts: cleaning, diversity and top-k per sample.

Counts are kept in long form, one row per (sample, variant), because real
matrices have thousands of variant columns. Every per-sample statistic is a
single ``groupBy`` whose partial aggregates are combined map-side, so a sample
or a variant holding a large share of the rows never lands whole in one task.

Diversity is computed in one pass from sums: with counts c and total T,
Shannon = ln T - sum(c ln c) / T and Simpson = 1 - sum(c^2) / T^2.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from benthica.functions.parse import parse_count
from benthica.functions.text import split_key
from benthica.operators.validation import VALIDATED_VIEWS
from benthica.sqlref import with_views

TAXONOMY_ID = "taxonomy"
TOP_N = 15
HISTOGRAM_BINS = 20


def variant_taxonomy(counts: DataFrame, taxonomy_id: str = TAXONOMY_ID) -> DataFrame:
    """Variant to phylum, from the marker rows of the count matrix.

    Empty text counts as no taxon; of several texts the smallest wins.
    """
    marker = counts.where(F.col("sample_id") == taxonomy_id)
    taxon = F.when(F.col("abundance") != "", F.col("abundance"))
    return marker.groupBy("asv_id").agg(F.min(taxon).alias("taxon"))


def clean_counts(counts: DataFrame, taxonomy_id: str = TAXONOMY_ID) -> DataFrame:
    """Integer counts, one row per (sample, variant), repeated cells summed.

    The taxonomy marker rows and rows without a sample id are left out.
    """
    rows = counts.where(F.col("sample_id").isNotNull() & (F.col("sample_id") != taxonomy_id))
    return (rows.select("sample_id", "asv_id", parse_count(F.col("abundance")).alias("abundance"))
            .groupBy("sample_id", "asv_id")
            .agg(F.sum("abundance").cast("bigint").alias("abundance")))


def counts_to_long(wide: DataFrame, id_col: str = "sample_id", prefix: str = "ASV",
                   cols: list[str] | None = None) -> DataFrame:
    """A wide matrix (one column per variant) as long text rows.

    Variant columns are the explicit list ``cols`` or those whose name starts
    with ``prefix`` (case-sensitive). Cells stay text so that ``clean_counts``
    reads both shapes alike.
    """
    variants = cols if cols is not None else [c for c in wide.columns if c.startswith(prefix)]
    typed = wide.select(id_col, *[F.col(c).cast("string").alias(c) for c in variants])
    return typed.unpivot([id_col], variants, "asv_id", "abundance").withColumnRenamed(id_col, "sample_id")


def read_count_matrices(lines: DataFrame) -> DataFrame:
    """Submitted tab-separated matrices, given as numbered lines, as long text rows.

    ``lines`` has file_name, line_no and line. A file's first line names a
    variant for each column; every other line is a sample id and its cells.
    Non-empty cells under a named column become (sample_id, asv_id, abundance)
    rows, their text unchanged; an empty id is null. Only whole lines meet
    their header in the join, and cells are taken apart after it.
    """
    cells = F.split("line", "\t", -1)
    header = lines.where(F.col("line_no") == 1).select("file_name", cells.alias("_codes"))
    rows = lines.where(F.col("line_no") != 1).select("file_name", cells.alias("_cells")).join(header, "file_name")
    named = F.transform("_cells", lambda cell, i: F.struct(F.get("_codes", i).alias("asv_id"), cell.alias("abundance"),
                                                           (i > 0).alias("counts")))
    filled = F.filter(named, lambda c: c["counts"] & (c["abundance"] != "") & (c["asv_id"] != ""))
    return rows.select(F.nullif(F.col("_cells")[0], F.lit("")).alias("sample_id"), F.explode(filled).alias("_c")) \
        .select("sample_id", "_c.asv_id", "_c.abundance")


def _diversity(total: Column, n: Column, sum_clnc: Column, sum_c2: Column) -> tuple[Column, Column]:
    t = total.cast("double")
    shannon = F.when(n == 1, F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), F.ln(t) - sum_clnc / t))
    simpson = F.when(n == 1, F.lit(0.0)).otherwise(1.0 - sum_c2 / (t * t))
    return shannon, simpson


def _positive(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("abundance") > 0)


def alpha_diversity(clean: DataFrame) -> DataFrame:
    """Per sample over all positive counts: total, richness, Shannon, Simpson."""
    c = F.col("abundance").cast("double")
    agg = _positive(clean).groupBy("sample_id").agg(
        F.sum("abundance").cast("bigint").alias("total_count"),
        F.count(F.lit(1)).alias("asv_count"),
        F.sum(c * F.ln(c)).alias("_clnc"),
        F.sum(c * c).alias("_c2"),
    )
    shannon, simpson = _diversity(F.col("total_count"), F.col("asv_count"), F.col("_clnc"), F.col("_c2"))
    return agg.select("sample_id", "total_count", "asv_count",
                      shannon.alias("shannon"), simpson.alias("simpson"))


def top_variants(clean: DataFrame, n: int = TOP_N) -> DataFrame:
    """Each sample's n largest positive counts, ranked from 1; ties by smaller asv_id.

    Spark plans the rank filter as a group limit ahead of the shuffle, so
    each task forwards at most n rows per sample.
    """
    order = Window.partitionBy("sample_id").orderBy(F.col("abundance").desc(), F.col("asv_id").asc())
    ranked = _positive(clean).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select("sample_id", "asv_id", "abundance", "rank")


def relative_abundance(top: DataFrame) -> DataFrame:
    """Each top variant's share of its sample's top total, in percent, two places.

    Computed in exact decimals so that halves round away from zero.
    """
    total = F.sum("abundance").over(Window.partitionBy("sample_id"))
    share = (F.col("abundance").cast("decimal(20,0)") * 100) / total.cast("decimal(20,0)")
    return top.withColumn("percent", F.round(share, 2).cast("double"))


def top_variant_stats(top: DataFrame) -> DataFrame:
    """Per sample over its top rows only: total, number, Shannon, Simpson, max, min."""
    c = F.col("abundance").cast("double")
    agg = top.groupBy("sample_id").agg(
        F.sum("abundance").cast("bigint").alias("total_count"),
        F.count(F.lit(1)).alias("n_variants"),
        F.sum(c * F.ln(c)).alias("_clnc"),
        F.sum(c * c).alias("_c2"),
        F.max("abundance").alias("max_count"),
        F.min("abundance").alias("min_count"),
    )
    shannon, simpson = _diversity(F.col("total_count"), F.col("n_variants"), F.col("_clnc"), F.col("_c2"))
    return agg.select("sample_id", "total_count", "n_variants", shannon.alias("shannon"),
                      simpson.alias("simpson"), "max_count", "min_count")


def diversity_by_depth(valid: DataFrame, diversity: DataFrame) -> DataFrame:
    """Each valid row beside its id's diversity; an id on m rows gives m rows."""
    of = diversity.withColumnRenamed("sample_id", "_of")
    return valid.select("sample_id", "depth_m").join(of, split_key("sample_id") == split_key("_of"), "inner").select(
        "sample_id", "depth_m", "shannon", "simpson", "asv_count", "total_count")


def species_diversity(valid: DataFrame, diversity: DataFrame) -> DataFrame:
    """Per species: valid rows with counts, and mean, min and max Shannon and Simpson.

    Rows are weighted as in ``diversity_by_depth`` (an id on m rows counts m
    times). Valid rows are first reduced to (sample, species, rows), so an id
    repeated on many rows joins as one row, and the per-species step combines
    partial sums per task, so one species holding most rows is no hot task.
    """
    keyed = valid.groupBy("sample_id", "species").agg(F.count(F.lit(1)).alias("_rows"))
    joined = keyed.join(diversity.select("sample_id", "shannon", "simpson"), "sample_id", "inner")
    metrics = []
    for m in ("shannon", "simpson"):
        metrics += [(F.sum(F.col("_rows") * F.col(m)) / F.sum("_rows")).alias(f"mean_{m}"),
                    F.min(m).alias(f"min_{m}"), F.max(m).alias(f"max_{m}")]
    return joined.groupBy("species").agg(F.sum("_rows").alias("samples"), *metrics)


def equal_width_histogram(df: DataFrame, value_col: str, group_col: str,
                          bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins of ``value_col`` within each group; the last bin is closed.

    The per-group minimum and maximum are one row per group, so they are
    broadcast; the values are then counted with a partial aggregation.
    """
    values = df.select(group_col, F.col(value_col).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v"))
    bounds = values.groupBy(group_col).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    near = F.floor((F.col("_v") - F.col("_lo")) / width) + 1
    # The division may round across an edge, so the value is held against the edges themselves.
    raw_bin = near + F.when(F.col("_v") < F.col("_lo") + (near - 1) * width, -1) \
        .when(F.col("_v") >= F.col("_lo") + near * width, 1).otherwise(0)
    bin_col = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.greatest(raw_bin, F.lit(1)), F.lit(bins))).cast("int")
    binned = values.join(F.broadcast(bounds), group_col).withColumn("bin", bin_col)
    counted = binned.groupBy(group_col, "bin", "_lo", "_hi").agg(F.count(F.lit(1)).alias("n"))
    return counted.select(
        group_col, "bin",
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("_lo") + F.col("bin") * width).alias("upper"),
        "n")


def phylum_abundance(clean: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Reads, samples and variants per phylum over the positive counts.

    Returns (taxon, reads, samples, variants, percent_reads). A variant with
    no taxon (no marker row, or an empty one) counts under a null taxon.
    The taxonomy has one row per variant, so the planner broadcasts it when
    its measured size is under the broadcast threshold and otherwise joins
    by variant, with adaptive skew splitting for a variant that holds many
    rows. The counts are read and joined once: each tagged row is keyed both
    by its sample and by its variant, reduced per (taxon, key) with partial
    sums per task, so a phylum holding most reads is still spread over its
    samples and variants, and the last step counts those keys per phylum.
    """
    tagged = _positive(clean).join(taxonomy, "asv_id", "left")
    keyed = tagged.select("taxon", "abundance", F.explode(F.array(
        F.struct(F.lit(0).alias("kind"), F.col("sample_id").alias("key")),
        F.struct(F.lit(1).alias("kind"), F.col("asv_id").alias("key")))).alias("_k"))
    per_key = keyed.groupBy("taxon", F.col("_k.kind").alias("kind"), F.col("_k.key").alias("key")) \
        .agg(F.sum("abundance").alias("_reads"))
    by_sample = F.col("kind") == 0
    per_taxon = per_key.groupBy("taxon").agg(
        F.sum(F.when(by_sample, F.col("_reads"))).cast("bigint").alias("reads"),
        F.count_if(by_sample).alias("samples"), F.count_if(~by_sample).alias("variants"))
    # One row per phylum here, so the share of all reads is a window over a small table.
    share = 100.0 * F.col("reads") / F.sum("reads").over(Window.partitionBy())
    return per_taxon.select("taxon", "reads", "samples", "variants", share.alias("percent_reads"))


def diversity_histograms(diversity: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Shannon and Simpson distributions across samples, in equal-width bins."""
    long = diversity.unpivot(["sample_id"], ["shannon", "simpson"], "metric", "value")
    return equal_width_histogram(long, "value", "metric", bins)


# Reference SQL over the view asv_counts.
VARIANT_TAXONOMY_SQL = f"""
SELECT asv_id, min(NULLIF(abundance, '')) AS taxon
FROM asv_counts WHERE sample_id = '{TAXONOMY_ID}' GROUP BY asv_id"""

CLEAN_COUNTS_SQL = f"""
SELECT sample_id, asv_id, CAST(sum(CASE
    WHEN regexp_matches(abundance, '^[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?$')
    THEN TRY_CAST(trunc(CAST(abundance AS DOUBLE)) AS BIGINT) ELSE 0 END) AS BIGINT) AS abundance
FROM asv_counts
WHERE sample_id IS NOT NULL AND sample_id <> '{TAXONOMY_ID}'
GROUP BY sample_id, asv_id"""

ALPHA_BODY_SQL = """
SELECT sample_id, CAST(sum(abundance) AS BIGINT) AS total_count, CAST(count(*) AS BIGINT) AS asv_count,
  -sum((abundance / t) * ln(abundance / t)) AS shannon,
  1 - sum((abundance / t) * (abundance / t)) AS simpson
FROM (SELECT *, sum(abundance) OVER (PARTITION BY sample_id)::DOUBLE AS t
      FROM clean_counts WHERE abundance > 0) AS p
GROUP BY sample_id"""
ALPHA_DIVERSITY_SQL = with_views([("clean_counts", CLEAN_COUNTS_SQL)], ALPHA_BODY_SQL)

TOP_BODY_SQL = f"""
SELECT sample_id, asv_id, abundance, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY abundance DESC, asv_id) AS rank
  FROM clean_counts WHERE abundance > 0) AS r
WHERE rank <= {TOP_N}"""
TOP_VARIANTS_SQL = with_views([("clean_counts", CLEAN_COUNTS_SQL)], TOP_BODY_SQL)
_TOP_VIEWS = [("clean_counts", CLEAN_COUNTS_SQL), ("top_variants", TOP_BODY_SQL)]

RELATIVE_ABUNDANCE_SQL = with_views(_TOP_VIEWS, """
SELECT *, round(100.0 * abundance / sum(abundance) OVER (PARTITION BY sample_id), 2) AS percent
FROM top_variants""")

TOP_VARIANT_STATS_SQL = with_views(_TOP_VIEWS, """
SELECT sample_id, CAST(sum(abundance) AS BIGINT) AS total_count, CAST(count(*) AS BIGINT) AS n_variants,
  -sum((abundance / t) * ln(abundance / t)) AS shannon,
  1 - sum((abundance / t) * (abundance / t)) AS simpson,
  max(abundance) AS max_count, min(abundance) AS min_count
FROM (SELECT *, sum(abundance) OVER (PARTITION BY sample_id)::DOUBLE AS t FROM top_variants) AS p
GROUP BY sample_id""")

DIVERSITY_BY_DEPTH_SQL = with_views(
    VALIDATED_VIEWS + [("clean_counts", CLEAN_COUNTS_SQL), ("alpha", ALPHA_BODY_SQL)], """
SELECT v.sample_id, v.depth_m, a.shannon, a.simpson, a.asv_count, a.total_count
FROM validated v JOIN alpha a ON v.sample_id = a.sample_id
WHERE v.is_valid""")


def histogram_sql(source: str, value: str, group: str, bins: int) -> str:
    """Reference SQL for equal-width bins of ``value`` per ``group`` over ``source``."""
    return f"""
SELECT {group}, CAST(bin AS INTEGER) AS bin, lo + (bin - 1) * w AS lower, lo + bin * w AS upper,
       CAST(count(*) AS BIGINT) AS n
FROM (SELECT {group}, lo, w,
        CASE WHEN hi = lo THEN 1 ELSE least(greatest(floor((v - lo) / w) + 1, 1), {bins}) END AS bin
      FROM (SELECT {group}, v, min(v) OVER (PARTITION BY {group}) AS lo, max(v) OVER (PARTITION BY {group}) AS hi,
                   (max(v) OVER (PARTITION BY {group}) - min(v) OVER (PARTITION BY {group})) / {bins} AS w
            FROM (SELECT {group}, CAST({value} AS DOUBLE) AS v FROM {source}) AS s
            WHERE v IS NOT NULL AND NOT isnan(v)) AS b) AS c
GROUP BY {group}, bin, lo, w"""


DIVERSITY_HISTOGRAMS_SQL = with_views(
    [("clean_counts", CLEAN_COUNTS_SQL), ("alpha", ALPHA_BODY_SQL),
     ("metrics", "SELECT 'shannon' AS metric, shannon AS value FROM alpha "
                 "UNION ALL SELECT 'simpson', simpson FROM alpha")],
    histogram_sql("metrics", "value", "metric", HISTOGRAM_BINS))

PHYLUM_ABUNDANCE_SQL = with_views(
    [("clean_counts", CLEAN_COUNTS_SQL), ("variant_taxonomy", VARIANT_TAXONOMY_SQL)], """
SELECT taxon, CAST(sum(abundance) AS BIGINT) AS reads, count(DISTINCT sample_id) AS samples,
  count(DISTINCT asv_id) AS variants,
  100.0 * sum(abundance) / sum(sum(abundance)) OVER () AS percent_reads
FROM clean_counts c LEFT JOIN variant_taxonomy t USING (asv_id)
WHERE abundance > 0
GROUP BY taxon""")

SPECIES_DIVERSITY_SQL = with_views(
    VALIDATED_VIEWS + [("clean_counts", CLEAN_COUNTS_SQL), ("alpha", ALPHA_BODY_SQL)], """
SELECT v.species, count(*) AS samples,
  avg(a.shannon) AS mean_shannon, min(a.shannon) AS min_shannon, max(a.shannon) AS max_shannon,
  avg(a.simpson) AS mean_simpson, min(a.simpson) AS min_simpson, max(a.simpson) AS max_simpson
FROM validated v JOIN alpha a ON v.sample_id = a.sample_id
WHERE v.is_valid
GROUP BY v.species""")
