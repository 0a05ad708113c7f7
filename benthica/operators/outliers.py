"""Samples found far outside the usual range of their species."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benthica.operators.areas import accepted_taxa
from benthica.operators.ranking import exact_quantiles
from benthica.workspace import checkpointed

MEASURES = ("latitude", "depth_m", "env_temperature")
LEAST_VALUES = 20
REACH = 3.0


def usual_ranges(values: DataFrame, least_values: int = LEAST_VALUES, reach: float = REACH) -> DataFrame:
    """(taxon, measure, lower, upper): the quartiles of ``values`` (taxon, measure, value), widened by ``reach`` times their distance.

    Equal values are counted before they are ranked, and ranks come from one sort
    over all taxa, so a very common species is spread over many tasks. A taxon
    with fewer than ``least_values`` values of a measure has no range.
    """
    key = F.struct("taxon", "measure").alias("of")
    enough = values.groupBy("taxon", "measure").count().where(F.col("count") >= least_values).select("taxon", "measure")
    counted = values.join(enough, ["taxon", "measure"]).groupBy(key, "value").agg(F.count("*").alias("n"))
    quartile = F.col("lo_value") + (F.col("hi_value") - F.col("lo_value")) * F.col("fraction")
    ends = exact_quantiles(counted, "of", "value", "n", (0.25, 0.75)).groupBy("of").agg(
        F.max(F.when(F.col("q") == 0.25, quartile)).alias("q25"), F.max(F.when(F.col("q") == 0.75, quartile)).alias("q75"))
    width = reach * (F.col("q75") - F.col("q25"))
    return ends.select("of.*", F.round(F.col("q25") - width, 6).alias("lower"), F.round(F.col("q75") + width, 6).alias("upper"))


def species_outliers(valid: DataFrame, checklist: DataFrame, least_values: int = LEAST_VALUES, reach: float = REACH) -> DataFrame:
    """One row per valid row and measure whose value lies outside its taxon's usual range, repeats kept."""
    measured = F.array(*[F.struct(F.lit(m).alias("measure"), (F.col(m) + F.lit(0.0)).alias("value")) for m in MEASURES])
    values = checkpointed(valid.join(accepted_taxa(valid, checklist), "species")
                          .select("sample_id", "taxon", F.inline(measured)).where("value is not null"))
    return values.join(usual_ranges(values, least_values, reach), ["taxon", "measure"]).where("value < lower or value > upper") \
        .select("sample_id", "taxon", "measure", "value", "lower", "upper")
