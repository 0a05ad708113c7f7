"""Sequence variants that rise and fall together across samples.

Pearson's r of two sparse variants follows from a few sums of each and the sum
of their products, to which only samples that hold both add anything. So pairs
are made within samples, and most of them are never made: the largest value of
one variant and the total of the other bound the sum of products, which rules
out, for example, nearly all pairs of a variant found everywhere with rare ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benthica.operators.groups import connected_groups
from benthica.operators.stats import centred
from benthica.workspace import checkpointed

LEAST_CORRELATION = 0.3
# What a bound may fall short by through rounding.
_SLACK = 1e-6


def _variant_sums(entries: DataFrame, n: int) -> DataFrame:
    """Per variant that varies over the ``n`` samples: total, size and peak of its values, n^2 times their variance, and its root."""
    value, samples = F.col("value"), F.lit(float(n))
    sums = entries.groupBy("asv_id").agg(F.sum(value).alias("total"), F.sum(F.abs(value)).alias("size"), F.max(F.abs(value)).alias("peak"),
                                         F.sum(value * value).alias("squares"), F.count("*").alias("held"))
    deviation = centred(samples, F.col("squares"), F.col("total"), F.col("total"))
    return sums.withColumn("deviation", deviation).where("deviation > 0").withColumn("spread", F.sqrt("deviation")).drop("squares")


def _opposite_pairs(variants: DataFrame, n: int, least: float) -> DataFrame:
    """Pairs of variants with totals of opposite sign that may correlate without sharing a sample.

    Negative counts make this possible. Then r is at most the product of both
    variants' total / spread, so variants meet by the binary exponent of that ratio.
    """
    lean = variants.where(F.col("held") < n).select("asv_id", "total", F.floor(F.log2(F.abs(F.col("total")) / F.col("spread"))).alias("scale")) \
        .where("total != 0")
    most = math.ceil(math.log2(n) / 2) + 1  # the ratio of a variant missing from a sample is below the root of n
    lowest = F.floor(F.lit(math.log2(least) - 2) - F.col("scale")).cast("long")
    below = lean.where("total < 0").where(lowest <= most) \
        .select(F.col("asv_id").alias("x"), F.explode(F.sequence(lowest, F.lit(most).cast("long"))).alias("scale"))
    above = lean.where("total > 0").select(F.col("asv_id").alias("y"), "scale")
    return below.join(above, "scale").select(F.least("x", "y").alias("asv_a"), F.greatest("x", "y").alias("asv_b"))


def correlated_variants(clean: DataFrame, least: float = LEAST_CORRELATION) -> DataFrame:
    """(asv_a, asv_b, r, shared_samples) for the pairs of variants with r of at least ``least``, which must be above 0.

    r is taken over all samples of ``clean``; a variant has 0 where it has no
    row. Variants with the same value everywhere correlate with none.
    """
    n = clean.select("sample_id").distinct().count()
    entries = clean.where("abundance != 0").select("sample_id", "asv_id", F.col("abundance").cast("double").alias("value"))
    variants = checkpointed(_variant_sums(entries, n))
    described = entries.join(variants, "asv_id")

    def side(name: str) -> DataFrame:
        return described.select("sample_id", F.col("asv_id").alias(f"asv_{name}"), F.struct("value", "total", "size", "peak", "spread").alias(name))

    a, b, samples = F.col("a"), F.col("b"), F.lit(float(n))
    most = samples * F.least(a["peak"] * b["size"], b["peak"] * a["size"]) - a["total"] * b["total"]
    together = side("a").join(side("b"), "sample_id").where("asv_a < asv_b") \
        .where(most >= (least - _SLACK) * a["spread"] * b["spread"])
    products = together.select("asv_a", "asv_b", (a["value"] * b["value"]).alias("product"),
                               ((a["value"] > 0) & (b["value"] > 0)).cast("long").alias("shared"))
    if n > 1:
        products = products.unionByName(_opposite_pairs(variants, n, least).select(
            "asv_a", "asv_b", F.lit(0.0).alias("product"), F.lit(0).cast("long").alias("shared")))
    sums = products.groupBy("asv_a", "asv_b").agg(F.sum("product").alias("product"), F.sum("shared").alias("shared_samples"))

    def of(name: str) -> DataFrame:
        return variants.select(F.col("asv_id").alias(f"asv_{name}"), F.col("total").alias(f"total_{name}"), F.col("deviation").alias(f"deviation_{name}"))

    r: Column = centred(samples, F.col("product"), F.col("total_a"), F.col("total_b")) \
        / F.sqrt(F.col("deviation_a") * F.col("deviation_b"))
    return sums.join(of("a"), "asv_a").join(of("b"), "asv_b") \
        .select("asv_a", "asv_b", F.least(r, F.lit(1.0)).alias("r"), "shared_samples").where(F.col("r") >= least)


def variant_network(clean: DataFrame, least: float = LEAST_CORRELATION) -> DataFrame:
    """The correlated pairs, each with the smallest variant of the group that such pairs connect."""
    pairs = checkpointed(correlated_variants(clean, least))
    groups = connected_groups(pairs.select(F.col("asv_a").alias("a"), F.col("asv_b").alias("b")))
    return pairs.join(groups.select(F.col("id").alias("asv_a"), F.col("group").alias("group_id")), "asv_a") \
        .select("asv_a", "asv_b", "r", "shared_samples", "group_id")
