"""Reconciliation of collectors' species names against a taxon checklist.

Names are matched on their trimmed, lower-cased text. Each distinct name is
looked up once: the distinct names are joined to the checklist reduced to
one entry per matching key (the smallest usage key), so the join never
multiplies rows and the checklist side stays one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benthica.functions.text import WHITESPACE, trim_ws
from benthica.operators.validation import VALIDATED_VIEWS
from benthica.sqlref import with_views

MATCH_THRESHOLD = 0.9


def match_key(c):
    """The text names are matched on: trimmed of white space and lower-cased."""
    key = F.lower(trim_ws(c))
    return F.when(key != "", key)


def reconcile_taxa(valid: DataFrame, checklist: DataFrame) -> DataFrame:
    """One row per distinct species text with its checklist match, if any."""
    names = valid.select("species").where(F.col("species").isNotNull()).distinct() \
        .withColumn("_key", match_key(F.col("species")))
    entries = checklist.where(F.col("name").isNotNull()).withColumn("_key", match_key(F.col("name"))) \
        .where(F.col("_key").isNotNull()) \
        .groupBy("_key").agg(F.min(F.struct("usage_key", "name", "status", "accepted_key")).alias("_m"))
    joined = names.join(entries, "_key", "left")
    return joined.select(
        "species",
        F.col("_m.usage_key").alias("usage_key"),
        F.col("_m.name").alias("matched_name"),
        F.col("_m.status").alias("status"),
        F.col("_m.accepted_key").alias("accepted_key"),
        F.col("_m").isNotNull().alias("matched"),
    )


def taxon_match_rate(taxa: DataFrame, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """One row: distinct names, matched names, their share and whether it passes."""
    agg = taxa.agg(F.count(F.lit(1)).alias("species"), F.count_if(F.col("matched")).alias("matched"))
    rate = F.try_divide(F.col("matched").cast("double"), F.col("species").cast("double"))
    return agg.select("species", "matched", rate.alias("match_rate"),
                      F.coalesce(rate >= threshold, F.lit(False)).alias("passed"))


MOST_EDITS = 2


def _with_letters_left_out(text: Column, most: int) -> Column:
    """``text`` and every text that leaves out up to ``most`` of its characters."""
    found = F.array(text)
    for _ in range(most):
        shorter = F.transform(found, lambda t: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))), lambda i: F.concat(F.substr(t, F.lit(1), i - 1), F.substr(t, i + 1))))
        found = F.array_distinct(F.concat(found, F.flatten(shorter)))
    return found


def correct_species_names(valid: DataFrame, checklist: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """The checklist entry that each unmatched species text most likely means.

    An entry is at most ``most_edits`` inserted, deleted or replaced characters
    away. Two such names share a text that leaves out that many characters of
    each, so names are joined on those texts and only the pairs found are
    compared. The nearest entry is taken, of several the one with the smallest
    key; ``rivals`` counts the other names at the same distance. A text longer
    than any entry could be is not taken apart.
    """
    texts = valid.groupBy("species").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("_key", match_key(F.col("species"))) \
        .where(F.col("_key").isNotNull())
    entries = checklist.withColumn("_key", match_key(F.col("name"))).where(F.col("_key").isNotNull()) \
        .groupBy("_key").agg(F.min(F.struct("usage_key", "name", "status", "accepted_key")).alias("_entry"))
    unmatched = texts.join(entries, "_key", "left_anti")
    longest = entries.agg(F.max(F.length("_key"))).first()[0] or 0

    names = unmatched.select(F.col("_key").alias("_typed")).distinct().where(F.length("_typed") <= longest + most_edits)
    typed = names.withColumn("_part", F.explode(_with_letters_left_out(F.col("_typed"), most_edits)))
    listed = entries.withColumn("_part", F.explode(_with_letters_left_out(F.col("_key"), most_edits)))
    pairs = typed.join(listed, "_part").select("_typed", "_entry").distinct() \
        .withColumn("_distance", F.levenshtein("_typed", match_key(F.col("_entry.name")), most_edits)).where("_distance >= 0")
    nearest = pairs.groupBy("_typed", "_distance").agg(F.min("_entry").alias("_entry"), (F.count(F.lit(1)) - 1).alias("_rivals")) \
        .groupBy("_typed").agg(F.min(F.struct("_distance", "_entry", "_rivals")).alias("_best"))
    return unmatched.join(nearest, F.col("_key") == F.col("_typed"), "left").select(
        "species", "n_rows", F.col("_best._entry.usage_key").alias("usage_key"), F.col("_best._entry.name").alias("matched_name"),
        F.col("_best._entry.status").alias("status"), F.col("_best._entry.accepted_key").alias("accepted_key"),
        F.col("_best._distance").alias("distance"), F.col("_best._rivals").alias("rivals"))


# Reference SQL over validated rows and taxon_checklist.
_KEY_SQL = "NULLIF(lower(regexp_replace({c}, '^" + WHITESPACE + "+|" + WHITESPACE + "+$', '', 'g')), '')"
RECONCILE_BODY_SQL = f"""
SELECT s.species, m.usage_key, m.name AS matched_name, m.status, m.accepted_key,
       m.usage_key IS NOT NULL AS matched
FROM (SELECT DISTINCT species, {_KEY_SQL.replace('{c}', 'species')} AS k
      FROM validated WHERE is_valid AND species IS NOT NULL) AS s
LEFT JOIN (SELECT k, arg_min(usage_key, usage_key) AS usage_key, arg_min(name, usage_key) AS name,
                  arg_min(status, usage_key) AS status, arg_min(accepted_key, usage_key) AS accepted_key
           FROM (SELECT *, {_KEY_SQL.replace('{c}', 'name')} AS k FROM taxon_checklist) AS c
           WHERE k IS NOT NULL GROUP BY k) AS m ON s.k = m.k"""
RECONCILE_TAXA_SQL = with_views(VALIDATED_VIEWS, RECONCILE_BODY_SQL)
TAXA_VIEWS = VALIDATED_VIEWS + [("taxa", RECONCILE_BODY_SQL)]
TAXON_MATCH_RATE_SQL = with_views(TAXA_VIEWS, """
SELECT CAST(count(*) AS BIGINT) AS species, CAST(count_if(matched) AS BIGINT) AS matched,
       CASE WHEN count(*) > 0 THEN count_if(matched) / count(*) END AS match_rate,
       coalesce(count_if(matched) / NULLIF(count(*), 0) >= 0.9, false) AS passed
FROM taxa""")
