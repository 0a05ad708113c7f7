"""Summary statistics of the survey view.

Headline figures are single aggregations with partial (map-side) combining.
Per-column statistics work on a (column, value, count) table: numeric
columns are unpivoted, and each variant column is read from the sparse count
maps, its implicit zeros (rows with counts but not that variant) added as one
weighted row. Nothing is densified to one column per variant.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from benthica.operators.abundance import HISTOGRAM_BINS, equal_width_histogram
from benthica.operators.ranking import QUARTILES, exact_quantiles
from benthica.workspace import checkpointed

NUMERIC_COLUMNS: tuple[str, ...] = ("latitude", "longitude", "depth_m", "env_temperature")
TOP_SPECIES = 10
# Ranks from a quantile sketch of this size are off by about 0.4 % of the values.
SKETCH_SIZE = 800
SKETCH_RANKS = 400
# Variants in a block of the correlation matrix, on average; two blocks at a time are held in memory.
VARIANTS_PER_BLOCK = 1000
COVERAGE_THRESHOLDS = {"image_coverage": 0.2, "asv_coverage": 0.8, "geographic_coverage": 0.5}


def _both_coordinates() -> Column:
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def dataset_summary(df: DataFrame) -> DataFrame:
    """One row of headline counts and ranges; ranges without values are null."""
    both = _both_coordinates()
    return df.agg(
        F.count(F.lit(1)).alias("total_samples"),
        F.count_if(F.col("image_available")).alias("samples_with_images"),
        F.count_if(F.col("has_asv")).alias("samples_with_asv"),
        F.count_if(F.col("has_coordinates")).alias("samples_with_coordinates"),
        F.count_distinct("species").alias("unique_species"),
        F.to_date(F.min("collection_date_parsed")).alias("date_min"),
        F.to_date(F.max("collection_date_parsed")).alias("date_max"),
        F.min("depth_m").alias("depth_min"), F.max("depth_m").alias("depth_max"),
        F.min(F.when(both, F.col("latitude"))).alias("lat_min"),
        F.max(F.when(both, F.col("latitude"))).alias("lat_max"),
        F.min(F.when(both, F.col("longitude"))).alias("lon_min"),
        F.max(F.when(both, F.col("longitude"))).alias("lon_max"),
    )


def coverage_kpis(df: DataFrame) -> DataFrame:
    """Percent of rows with images, counts and coordinates, and the mean depth."""
    n = F.count(F.lit(1)).cast("double")

    def pct(flag: str) -> Column:
        return F.try_divide(100.0 * F.count_if(F.col(flag)), n)

    return df.agg(pct("image_available").alias("pct_images"), pct("has_asv").alias("pct_asv"),
                  pct("has_coordinates").alias("pct_coordinates"), F.avg("depth_m").alias("mean_depth"))


def filter_domains(df: DataFrame) -> DataFrame:
    """The values each filter control can take."""
    both = _both_coordinates()
    return df.agg(
        F.sort_array(F.collect_set("species")).alias("species"),
        F.floor(F.min("depth_m")).cast("bigint").alias("depth_lo"),
        F.ceil(F.max("depth_m")).cast("bigint").alias("depth_hi"),
        F.to_date(F.min("collection_date_parsed")).alias("date_lo"),
        F.to_date(F.max("collection_date_parsed")).alias("date_hi"),
        F.min(F.when(both, F.col("latitude"))).alias("lat_lo"),
        F.max(F.when(both, F.col("latitude"))).alias("lat_hi"),
        F.min(F.when(both, F.col("longitude"))).alias("lon_lo"),
        F.max(F.when(both, F.col("longitude"))).alias("lon_hi"),
    )


def species_counts(df: DataFrame) -> DataFrame:
    """Rows per non-null species text."""
    return df.where(F.col("species").isNotNull()).groupBy("species").agg(F.count(F.lit(1)).alias("n"))


def top_species(counts: DataFrame, k: int = TOP_SPECIES) -> DataFrame:
    """The k most frequent species, ranked from 1; ties by species text."""
    order = [F.col("n").desc(), F.col("species").asc()]
    top = counts.orderBy(*order).limit(k)
    # At most k rows remain, so ranking them in one task is bounded.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "species", "n")


def depth_histogram(df: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Non-null depths in equal-width bins, the last bin closed."""
    keyed = df.select(F.lit("depth_m").alias("_g"), "depth_m")
    return equal_width_histogram(keyed, "depth_m", "_g", bins).drop("_g")


def monthly_counts(df: DataFrame) -> DataFrame:
    """Rows per calendar month ('yyyy-MM') of the parsed collection date."""
    month = F.date_format("collection_date_parsed", "yyyy-MM")
    return df.where(F.col("collection_date_parsed").isNotNull()).groupBy(month.alias("month")) \
        .agg(F.count(F.lit(1)).alias("n"))


def geo_extent(geo: DataFrame) -> DataFrame:
    """Count, bounds and spread of geolocated rows."""
    agg = geo.agg(F.count(F.lit(1)).alias("n"),
                  F.min("latitude").alias("lat_min"), F.max("latitude").alias("lat_max"),
                  F.min("longitude").alias("lon_min"), F.max("longitude").alias("lon_max"))
    return agg.select("n", "lat_min", "lat_max", (F.col("lat_max") - F.col("lat_min")).alias("lat_span"),
                      "lon_min", "lon_max", (F.col("lon_max") - F.col("lon_min")).alias("lon_span"))


def quality_checks(df: DataFrame) -> DataFrame:
    """Four pass-or-fail coverage checks, one row each."""
    agg = df.agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("image_available")).alias("_img"),
                 F.count_if(F.col("has_asv")).alias("_asv"),
                 F.count_if(F.col("has_coordinates")).alias("_geo"))
    d = F.greatest(F.col("_n"), F.lit(1)).cast("double")

    def check(name: str, value: Column, passed: Column) -> Column:
        return F.struct(F.lit(name).alias("check"), value.cast("double").alias("value"), passed.alias("passed"))

    rows = [check("ingestion", F.col("_n"), F.col("_n") > 0)]
    for name, col in (("image_coverage", "_img"), ("asv_coverage", "_asv"), ("geographic_coverage", "_geo")):
        value = F.col(col) / d
        rows.append(check(name, value, value >= COVERAGE_THRESHOLDS[name]))
    return agg.select(F.inline(F.array(*rows)))


def variant_names(clean: DataFrame) -> DataFrame:
    """The distinct variant ids of a clean count table: the variant columns."""
    return clean.select(F.col("asv_id").alias("column")).distinct()


def column_values(df: DataFrame, variants: DataFrame | None,
                  numeric: tuple[str, ...] = NUMERIC_COLUMNS) -> DataFrame:
    """(column, value, c): how many rows hold each non-null value of each numeric column.

    A variant column holds the row's count for it, 0 when the row has counts
    but not that variant, and null when the row has no counts.
    """
    present = [c for c in numeric if c in df.columns]
    dense = df.select(*[F.col(c).cast("double").alias(c) for c in present]) \
        .unpivot([], present, "column", "value").where(F.col("value").isNotNull()) \
        .groupBy("column", "value").agg(F.count(F.lit(1)).alias("c"))
    if variants is None:
        return dense
    with_counts = df.where(F.col("asv_counts").isNotNull())
    rows_with_counts = with_counts.count()
    entries = with_counts.select(F.explode("asv_counts").alias("column", "value")) \
        .select("column", F.col("value").cast("double").alias("value"))
    stored = entries.groupBy("column", "value").agg(F.count(F.lit(1)).alias("c"))
    per_variant = stored.groupBy("column").agg(F.sum("c").alias("_stored"))
    zeros = variants.join(per_variant, "column", "left").select(
        "column", F.lit(0.0).alias("value"),
        (F.lit(rows_with_counts) - F.coalesce(F.col("_stored"), F.lit(0))).alias("c")).where(F.col("c") > 0)
    sparse = stored.join(variants, "column", "left_semi").unionByName(zeros) \
        .groupBy("column", "value").agg(F.sum("c").alias("c"))
    return dense.unionByName(sparse)


def _moments(values: DataFrame) -> DataFrame:
    first = values.groupBy("column").agg(
        F.sum("c").alias("count"), (F.sum(F.col("c") * F.col("value")) / F.sum("c")).alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    spread = values.join(first.select("column", F.col("mean").alias("_m")), "column") \
        .groupBy("column").agg(F.sum(F.col("c") * (F.col("value") - F.col("_m")) ** 2).alias("_ss"))
    std = F.when(F.col("count") >= 2, F.sqrt(F.col("_ss") / (F.col("count") - 1)))
    return first.join(spread, "column").select("column", "count", "mean", std.alias("std"), "min", "max")


def _all_columns(df: DataFrame, variants: DataFrame | None, numeric: tuple[str, ...]) -> DataFrame:
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in numeric if c in df.columns], "column string")
    return names if variants is None else names.unionByName(variants)


def describe_columns(df: DataFrame, variants: DataFrame | None = None,
                     numeric: tuple[str, ...] = NUMERIC_COLUMNS) -> DataFrame:
    """Per numeric column: count, mean, sample std, min, exact interpolated quartiles, max."""
    values = checkpointed(column_values(df, variants, numeric))
    moments = _moments(values)
    quantiles = exact_quantiles(values, "column", "value", "c")
    interpolated = quantiles.select("column", "q", (F.col("lo_value") + (F.col("hi_value") - F.col("lo_value"))
                                                    * F.col("fraction")).alias("v"))
    wide = interpolated.groupBy("column").agg(*[
        F.max(F.when(F.col("q") == q, F.col("v"))).alias(f"q{int(q * 100)}") for q in QUARTILES])
    return _describe_frame(_all_columns(df, variants, numeric), moments, wide)


def _describe_frame(columns: DataFrame, moments: DataFrame, quartiles: DataFrame) -> DataFrame:
    joined = columns.join(moments, "column", "left").join(quartiles, "column", "left")
    return joined.select("column", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
                         "mean", "std", "min", "q25", "q50", "q75", "max")


def describe_columns_approx(df: DataFrame, variants: DataFrame | None = None,
                            numeric: tuple[str, ...] = NUMERIC_COLUMNS,
                            sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """describe_columns with approximate quartiles, each an actual value of its column.

    One pass: every task keeps moments and a quantile sketch for each column, and
    these are merged. A variant's implicit zeros are in no sketch; they are added
    to its moments and ranks afterwards.
    """
    present = [c for c in numeric if c in df.columns]
    values = df.select(*[F.col(c).cast("double").alias(c) for c in present]) \
        .unpivot([], present, "column", "value").where(F.col("value").isNotNull())
    columns = _all_columns(df, None, numeric).withColumn("_rows", F.lit(0))
    if variants is not None:
        with_counts = df.where(F.col("asv_counts").isNotNull())
        values = values.unionByName(with_counts.select(F.explode("asv_counts").alias("column", "value"))
                                    .withColumn("value", F.col("value").cast("double")))
        columns = columns.unionByName(variants.withColumn("_rows", F.lit(with_counts.count())))
    found = values.groupBy("column").agg(
        F.count("value").alias("_k"), F.count_if(F.col("value") < 0).alias("_below"), F.avg("value").alias("_m"),
        F.var_pop("value").alias("_var"), F.min("value").alias("_lo"), F.max("value").alias("_hi"),
        F.kll_sketch_agg_double("value", F.lit(sketch_size)).alias("_sketch"))
    k = F.coalesce("_k", F.lit(0))
    # a sketch is asked for evenly spaced ranks, of which the nearest is taken
    found = found.withColumn("_values", F.kll_sketch_get_quantile_double(
        "_sketch", F.array(*[F.lit(i / SKETCH_RANKS) for i in range(SKETCH_RANKS + 1)])))
    joined = columns.join(found, "column", "left").withColumn("_zeros", F.greatest(F.col("_rows") - k, F.lit(0))) \
        .withColumn("count", k + F.col("_zeros")).withColumn("mean", F.try_divide(k * F.coalesce("_m", F.lit(0.0)), "count"))
    squares = F.coalesce(k * (F.col("_var") + (F.col("_m") - F.col("mean")) ** 2), F.lit(0.0)) + F.col("_zeros") * F.col("mean") ** 2

    def quartile(q: float) -> Column:
        rank = q * F.col("count")
        after = rank > F.col("_below") + F.col("_zeros")
        share = F.least(F.try_divide(F.when(after, rank - F.col("_zeros")).otherwise(rank), k), F.lit(1.0))
        stored = (k > 0) & (after | (rank <= F.col("_below")) | (F.col("_zeros") == 0))
        return F.when(stored, F.get("_values", F.round(share * SKETCH_RANKS).cast("int"))).when(F.col("_zeros") > 0, 0.0)

    zero = F.when(F.col("_zeros") > 0, 0.0)
    return joined.select(
        "column", F.col("count").cast("bigint").alias("count"), "mean",
        F.when(F.col("count") >= 2, F.sqrt(squares / (F.col("count") - 1))).alias("std"), F.least("_lo", zero).alias("min"),
        *[quartile(q).alias(f"q{int(q * 100)}") for q in QUARTILES], F.greatest("_hi", zero).alias("max"))


_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def describe_dates(df: DataFrame, col: str = "collection_date_parsed") -> DataFrame:
    """Count, range and interpolated quartiles of a timestamp column, to the microsecond."""
    micros = F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, {col})")
    values = df.where(F.col(col).isNotNull()).select(F.lit(col).alias("column"), micros.alias("value")) \
        .groupBy("column", "value").agg(F.count(F.lit(1)).alias("c"))
    quantiles = exact_quantiles(values, "column", "value", "c")
    offset = F.floor((F.col("hi_value") - F.col("lo_value")).cast("double") * F.col("fraction")).cast("bigint")
    as_time = F.expr(f"timestampadd(MICROSECOND, _us, {_EPOCH})")
    picked = quantiles.select("column", "q", (F.col("lo_value") + offset).alias("_us")) \
        .select("column", "q", as_time.alias("t"))
    wide = picked.groupBy("column").agg(*[
        F.max(F.when(F.col("q") == q, F.col("t"))).alias(f"q{int(q * 100)}") for q in QUARTILES])
    base = df.agg(F.count(col).alias("count"), F.min(col).alias("min"), F.max(col).alias("max")) \
        .withColumn("column", F.lit(col))
    return base.join(wide, "column", "left").select("count", "min", "q25", "q50", "q75", "max")


# Correlation -----------------------------------------------------------------

# Of each pair: rows with both values, whether both columns vary over them, and
# n^2 times the variances and the covariance.
_PAIR_STATS = ("n", "varies", "va", "vb", "cov")


def _pearson() -> Column:
    spread = F.col("va") * F.col("vb")
    r = F.col("cov") / F.sqrt(F.when(spread > 0, spread))
    return F.when(F.col("varies"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def centred(n: Column, product: Column, a: Column, b: Column) -> Column:
    """n * product - a * b for sums of whole numbers, exact where they fit 19 digits."""
    # doubles hold whole numbers up to 2^53 exactly; only larger ones need the slower decimals
    left, right = n.cast("double") * product.cast("double"), a.cast("double") * b.cast("double")
    small = F.greatest(F.abs(left), F.abs(right)) <= F.lit(float(1 << 53))
    n_, p_, a_, b_ = (c.try_cast("decimal(19,0)") for c in (n, product, a, b))
    exact = (n_ * p_).try_cast("decimal(38,0)") - (a_ * b_).try_cast("decimal(38,0)")
    return F.when(small, left - right).otherwise(F.coalesce(exact.cast("double"), n * product - a * b))


def _varies(n: Column, entries: Column, lo: Column, hi: Column) -> Column:
    """Whether a variant varies over n rows of which only ``entries`` store a value; the others hold 0."""
    sparse = entries < n
    return F.coalesce(F.when(sparse, F.least(lo, F.lit(0.0))).otherwise(lo)
                      < F.when(sparse, F.greatest(hi, F.lit(0.0))).otherwise(hi), F.lit(False))


def _numeric_pairs(df: DataFrame, numeric: list[str]) -> DataFrame:
    aggs, pairs = [], []
    ordered = sorted(numeric)
    for i, a in enumerate(ordered):
        for b in ordered[i:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
            n = F.count(x).cast("double")
            pairs.append((a, b, f"_{len(pairs)}"))
            aggs.append(F.struct(
                n.alias("n"), ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("varies"),
                (n * n * F.var_pop(x)).alias("va"), (n * n * F.var_pop(y)).alias("vb"),
                (n * n * F.covar_pop(x, y)).alias("cov")).alias(pairs[-1][2]))
    rows = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                     *[F.col(key)[s].alias(s) for s in _PAIR_STATS]) for a, b, key in pairs]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def _numeric_variant_pairs(entries: DataFrame, with_counts: DataFrame, numeric: list[str],
                           shift: dict[str, float], variants: DataFrame) -> DataFrame:
    # Per numeric column a, over rows that have counts and a value of a.
    base = with_counts.agg(*[F.struct(
        F.count(a).cast("double").alias("n"), (F.min(a) < F.max(a)).alias("varies"),
        F.coalesce(F.sum(F.col(a) - shift[a]), F.lit(0.0)).alias("s"),
        F.coalesce(F.sum((F.col(a) - shift[a]) ** 2), F.lit(0.0)).alias("ss")).alias(f"_{a}") for a in numeric])
    sums = []
    for a in numeric:
        v = F.when(F.col(a).isNotNull(), F.col("value"))
        sums.append(F.struct(
            F.count(v).alias("k"), F.min(v).alias("lo"), F.max(v).alias("hi"), F.sum(v).alias("s"),
            F.sum(v * v).alias("ss"), F.sum((F.col(a) - shift[a]) * v).alias("sx")).alias(a))
    per_variant = variants.join(entries.groupBy("column").agg(*sums), "column", "left").withColumn("_one", F.lit(1))
    # The base figures are one row: attach them to every variant by a constant key.
    stacked = per_variant.join(F.broadcast(base.withColumn("_one", F.lit(1))), "_one")
    rows = []
    for a in numeric:
        of, s = F.col(f"_{a}"), {k: F.coalesce(F.col(a)[k], F.lit(0.0)) for k in ("s", "ss", "sx")}
        rows.append(F.struct(
            F.lit(a).alias("num"), of["n"].alias("n"),
            (of["varies"] & _varies(of["n"], F.coalesce(F.col(a)["k"], F.lit(0)), F.col(a)["lo"], F.col(a)["hi"]))
            .alias("varies"), (of["n"] * of["ss"] - of["s"] * of["s"]).alias("vx"),
            centred(of["n"], s["ss"], s["s"], s["s"]).alias("vv"),
            (of["n"] * s["sx"] - of["s"] * s["s"]).alias("cov")))
    long = stacked.select("column", F.inline(F.array(*rows)))
    # Orient each pair so that col_a <= col_b in binary order.
    a_first = F.col("num") <= F.col("column")
    return long.select(F.when(a_first, F.col("num")).otherwise(F.col("column")).alias("col_a"),
                       F.when(a_first, F.col("column")).otherwise(F.col("num")).alias("col_b"),
                       "n", "varies", F.when(a_first, F.col("vx")).otherwise(F.col("vv")).alias("va"),
                       F.when(a_first, F.col("vv")).otherwise(F.col("vx")).alias("vb"), "cov")


_PAIRS_PER_CHUNK = 4_000_000


def _pair_sums(keys: np.ndarray, vals: np.ndarray, lengths: np.ndarray):
    names, codes = np.unique(keys, return_inverse=True)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    row_of = np.repeat(np.arange(lengths.size), lengths)
    span = lengths[row_of]
    # Entry i is paired with every entry of its own row, in vectorised form.
    left = np.repeat(np.arange(keys.size), span)
    block_start = np.repeat(np.cumsum(span) - span, span)
    right = np.repeat(offsets[:-1][row_of], span) + (np.arange(left.size) - block_start)
    a, b = codes[left], codes[right]
    # Names come sorted from np.unique, so comparing codes orders the names.
    keep = a <= b
    pair = a[keep].astype(np.int64) * names.size + b[keep]
    uniq, inverse = np.unique(pair, return_inverse=True)
    sums = np.bincount(inverse, weights=vals[left[keep]] * vals[right[keep]])
    return names[uniq // names.size], names[uniq % names.size], sums


def _cooccurrence_sums(batches):
    """Per chunk of count maps: summed products of every co-occurring variant pair.

    Rows are taken in chunks of bounded pair count, so a sample with many
    variants never needs more than one chunk's memory.
    """
    import pyarrow.compute as pc

    for batch in batches:
        lengths = pc.list_value_length(batch.column("keys")).to_numpy(zero_copy_only=False).astype(np.int64)
        keys = pc.list_flatten(batch.column("keys")).to_numpy(zero_copy_only=False).astype(object)
        vals = pc.list_flatten(batch.column("vals")).to_numpy(zero_copy_only=False).astype(np.float64)
        entry_start = np.concatenate([[0], np.cumsum(lengths)])
        cost = np.cumsum(lengths ** 2)
        row = 0
        while row < lengths.size:
            limit = (cost[row - 1] if row else 0) + _PAIRS_PER_CHUNK
            stop = max(row + 1, int(np.searchsorted(cost, limit, side="right")))
            lo, hi = entry_start[row], entry_start[stop]
            col_a, col_b, sab = _pair_sums(keys[lo:hi], vals[lo:hi], lengths[row:stop])
            yield pa.RecordBatch.from_arrays(
                [pa.array(col_a.tolist(), pa.string()), pa.array(col_b.tolist(), pa.string()),
                 pa.array(sab, pa.float64())], names=["col_a", "col_b", "sab"])
            row = stop


def _block_pairs(variants: pa.Table, products: pa.Table) -> pa.Table:
    """Every pair col_a <= col_b of the variants of two blocks, with the sum of products of those that occur together."""
    import pyarrow.compute as pc

    names = np.array(variants["column"].to_pylist(), dtype=object)
    order = np.argsort(names)
    column, block = pa.array(names[order], pa.string()), variants["block"].to_numpy()[order]
    left, right = np.triu_indices(len(order))
    if block.size and variants["_low"][0] != variants["_high"][0]:
        # pairs within one block are made where that block meets itself
        across = block[left] != block[right]
        left, right = left[across], right[across]
    sums = np.zeros((len(order), len(order)))
    a, b = (pc.fill_null(pc.index_in(products[c], value_set=column), -1).to_numpy() for c in ("col_a", "col_b"))
    asked = (a >= 0) & (b >= 0)
    sums[a[asked], b[asked]] = products["sab"].to_numpy()[asked]
    of = {c: variants[c].to_numpy()[order] for c in ("s", "v", "varies")}
    return pa.table({"col_a": column.take(pa.array(left)), "col_b": column.take(pa.array(right)),
                     "varies": of["varies"][left] & of["varies"][right], "va": of["v"][left], "vb": of["v"][right],
                     "sa": of["s"][left], "sb": of["s"][right], "sab": sums[left, right]})


def _variant_pairs(with_counts: DataFrame, entries: DataFrame, variants: DataFrame, block_size: int = VARIANTS_PER_BLOCK) -> DataFrame:
    """The figures of every pair of variants, occurring together or not.

    Variants are dealt into blocks by a hash of their name, and each pair of blocks is one
    group: it meets its own sums of products only, so neither the pairs nor the sums are
    ever broadcast, and a group's memory does not grow with the number of variants.
    """
    n = F.lit(float(with_counts.count()))
    sums = entries.groupBy("column").agg(
        F.count("value").alias("k"), F.min("value").alias("lo"), F.max("value").alias("hi"), F.sum("value").alias("s"),
        F.sum(F.col("value") * F.col("value")).alias("ss"))
    s, ss = F.coalesce("s", F.lit(0.0)), F.coalesce("ss", F.lit(0.0))
    per_variant = checkpointed(variants.join(sums, "column", "left").select(
        "column", s.alias("s"), centred(n, ss, s, s).alias("v"),
        _varies(n, F.coalesce("k", F.lit(0)), F.col("lo"), F.col("hi")).alias("varies")))
    blocks = max(1, -(-per_variant.count() // block_size))
    groups = max(with_counts.sparkSession.sparkContext.defaultParallelism, blocks * (blocks + 1) // 2)

    def block(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(blocks)).cast("int")

    def grouped(df: DataFrame, a: Column, b: Column) -> DataFrame:
        return df.withColumns({"_low": F.least(a, b), "_high": F.greatest(a, b)}).repartition(groups, "_low", "_high")

    dealt = grouped(per_variant.withColumn("block", block("column")).withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))),
                    F.col("block"), F.col("_other"))
    nonzero = with_counts.select(F.map_filter("asv_counts", lambda k, v: v != 0).alias("m")) \
        .select(F.map_keys("m").alias("keys"), F.transform(F.map_values("m"), lambda v: v.cast("double"))
                .alias("vals")).where(F.size("keys") > 0)
    products = grouped(nonzero.mapInArrow(_cooccurrence_sums, "col_a string, col_b string, sab double"), block("col_a"), block("col_b")) \
        .groupBy("_low", "_high", "col_a", "col_b").agg(F.sum("sab").alias("sab"))
    pairs = dealt.groupBy("_low", "_high").cogroup(products.groupBy("_low", "_high")).applyInArrow(
        _block_pairs, "col_a string, col_b string, varies boolean, va double, vb double, sa double, sb double, sab double")
    return pairs.select("col_a", "col_b", n.alias("n"), "varies", "va", "vb",
                        centred(n, F.col("sab"), F.col("sa"), F.col("sb")).alias("cov"))


def correlation_matrix(df: DataFrame, variants: DataFrame | None = None,
                       numeric: tuple[str, ...] = NUMERIC_COLUMNS) -> DataFrame:
    """Pearson r and pairwise-complete n for every pair col_a <= col_b of numeric columns.

    Spreads are taken around the means of the pair's own rows, and sums of counts
    are combined in exact decimals, so large values with a small spread stay
    accurate. r is null for fewer than two rows or a column constant over them.
    """
    present = [c for c in numeric if c in df.columns]
    typed = df.select(*[F.col(c).cast("double").alias(c) for c in present], "asv_counts")
    parts = [_numeric_pairs(typed, present)]
    if variants is not None:
        with_counts = typed.where(F.col("asv_counts").isNotNull())
        means = with_counts.agg(*[F.avg(c).alias(c) for c in present]).first()
        shift = {c: float(means[c]) if means[c] is not None else 0.0 for c in present}
        entries = with_counts.select(*present, F.explode("asv_counts").alias("column", "value")) \
            .withColumn("value", F.col("value").cast("double"))
        parts.append(_numeric_variant_pairs(entries, with_counts, present, shift, variants))
        parts.append(_variant_pairs(with_counts, entries, variants))
    stats = parts[0]
    for p in parts[1:]:
        stats = stats.unionByName(p)
    return stats.select("col_a", "col_b", F.col("n").cast("bigint").alias("n"),
                        _pearson().alias("r"))


from benthica.functions.tasks import ship_with_tasks

ship_with_tasks(__name__)
