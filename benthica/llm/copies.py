"""Exact duplicates found by deterministic block naming, without trusting a hash.

A text is cut into fixed-size blocks. The distinct blocks are sorted and
numbered, so equal blocks and only they share an integer name. Adjacent names
are then paired, and the distinct pairs sorted and named in turn, until one
name is left of each text: its identity, equal exactly for equal texts.

A text whose length and 64-bit fingerprint occur once can have no copy and
skips the naming; texts that share them are named, so that a collision of
fingerprints never joins two different texts. Names come from distinct values,
so a text repeated in a third of all rows is one row where blocks are sorted.

Null texts count as empty; all empty texts are copies of each other. An empty
table gives no rows. Everything is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benthica.llm.tables import join_counted, takes_any_ids, written

BLOCK_CHARS = 4096
# A block in more than one of this many rows is named without a shuffle; so many blocks fit in any executor.
HOT_BLOCKS = 1000


def _named(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The written ``rows`` with ``name``: the place of the row's ``keys`` among their sorted distinct values."""
    names = written(rows.groupBy(*keys).agg(F.count("*").alias("n")).sortWithinPartitions(*keys)
                    .withColumn("name", F.monotonically_increasing_id()), "names")
    return join_counted(rows, names, keys, "n", HOT_BLOCKS)


def identities(texts: DataFrame) -> DataFrame:
    """(doc_id, identity) for ``texts`` (doc_id, text without nulls); identities are equal exactly for equal texts."""
    blocks = F.when(F.length("text") == 0, F.array(F.lit(""))) \
        .otherwise(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0)))
    cut = written(texts.select("doc_id", F.posexplode(blocks).alias("at", "block")), "blocks")
    names = written(_named(cut, ["block"]).select("doc_id", "at", "name"), "names")
    longest = names.agg(F.max("at")).first()[0] or 0
    while longest:
        half = F.col("at") % 2 == 0
        pairs = names.groupBy("doc_id", F.floor(F.col("at") / 2).alias("at")).agg(
            F.max(F.when(half, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(~half, F.col("name"))), F.lit(-1)).alias("right"))
        names = written(_named(written(pairs, "pairs"), ["left", "right"]).select("doc_id", "at", "name"), "names")
        longest //= 2
    return names.select("doc_id", F.col("name").alias("identity"))


@takes_any_ids("keep_id")
def group_copies(docs: DataFrame, normalized: Column | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are compared as ``normalized``, by default unchanged. Of equal texts
    the largest doc_id stays; where rows share it, one of them, and a null one is the smallest.
    """
    text = F.coalesce(F.col("text") if normalized is None else normalized, F.lit(""))
    texts = docs.select("doc_id", text.alias("text"))
    mark = [F.xxhash64("text").alias("mark"), F.octet_length("text").alias("bytes")]
    marked = written(texts.select("doc_id", *mark, F.sha2("text", 256).alias("text_sha256")), "marks")
    shared = written(marked.groupBy("mark", "bytes").agg(F.count("*").alias("n")).where("n > 1"), "shared")
    candidates = join_counted(texts.select("doc_id", "text", *mark), shared, ["mark", "bytes"], "n")
    named = identities(candidates.select("doc_id", "text"))
    groups = named.groupBy("identity").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    members = named.join(groups, "identity").select("doc_id", "keep_id", "group_size")
    keep = F.coalesce("keep_id", "doc_id")
    return marked.join(members, "doc_id", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (keep == F.col("doc_id")).alias("kept"), "text_sha256")
