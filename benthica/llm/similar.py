"""N-gram Jaccard join by chosen paths: which documents share most of their word n-grams.

Each document is a set of n-gram hashes. In a run, a shared random function
chooses about 1 / threshold of a document's n-grams, and the document joins one
bucket for each; similar documents tend to choose the same n-gram. Buckets that
are still large are split again in the same way by further n-grams, down to
``DEPTH``; small ones are compared exactly. A run finds a pair right at the
threshold with a known chance, so runs repeat until the target recall. Links are
then counted exactly within each component, which finds even those that no run met.

Documents of equal n-gram sets are one member with a weight, whatever their
number. A text of fewer words than an n-gram has all its words as its only one.
Texts without words, null ones too, have no links. An empty table gives no rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benthica.llm.hashing import mixed, range_hashes, text_blocks, window_hashes, word_hashes
from benthica.llm.links import components, distinct_groups, in_blocks, link_counts, spanning_links
from benthica.llm.tables import join_small, takes_any_ids, written

# Buckets with more members are split again, as long as there are levels left.
BUCKET_MEMBERS = 200
DEPTH = 3


def runs_needed(recall: float, depth: int) -> int:
    """How many runs find a pair right at the threshold with chance ``recall``, if all its buckets are split ``depth`` times."""
    found = 1.0
    for _ in range(depth):
        found = 1 - math.exp(-found)  # one shared choice on average, each surviving below with the chance so far
    return math.ceil(math.log(1 - recall) / math.log(1 - found))


def ngram_sets(docs: DataFrame, n: int) -> DataFrame:
    """(id, content) for each of ``docs`` (doc_id, text): its n-gram hashes as sorted unsigned 32-bit integers."""

    def collect(batches):
        for batch in batches:
            for rows, data, bounds in text_blocks(batch):
                words, at = word_hashes(data, bounds)
                grams, whole = window_hashes(words, at, n)
                lengths = np.diff(at)
                short = np.flatnonzero((lengths > 0) & (lengths < n))
                own = np.concatenate([np.searchsorted(at, np.flatnonzero(whole), side="right") - 1, short])
                grams = np.concatenate([grams[whole], range_hashes(words, at[short], at[short + 1])])
                pairs = np.unique(own.astype(np.uint64) << np.uint64(32) | grams >> np.uint64(32))
                ends = np.searchsorted(pairs, np.arange(len(rows) + 1, dtype=np.uint64) << np.uint64(32)) * 4
                content = (pairs & np.uint64(0xFFFFFFFF)).astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array([content[a:b] for a, b in zip(ends, ends[1:])], pa.binary())], ["id", "content"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(collect, "id long, content binary")


def _choose(least: float):
    """Splits: for each of a row's paths, the longer paths by the n-grams that a function of the path chooses."""
    def choose(batches):
        for batch in batches:
            for at in range(0, len(batch), 512):
                rows = batch.slice(at, 512)
                ids, buckets = [], []
                for one, content, paths in zip(*(rows[c].to_pylist() for c in ("id", "content", "paths"))):
                    grams = np.frombuffer(content, np.uint32).astype(np.uint64)
                    if not len(grams):
                        continue
                    paths = np.array(paths, np.int64).view(np.uint64)
                    chance = mixed(grams + paths[:, None])
                    path, gram = np.nonzero(chance < np.uint64(min(2**64 / (least * len(grams)), 2**64 - 1025)))
                    buckets.append(mixed(paths[path] * np.uint64(5) + chance[path, gram]))
                    ids.append(np.full(len(path), one))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([np.zeros(0, np.uint64), *buckets]).view(np.int64)),
                     pa.array(np.concatenate([np.zeros(0, np.int64), *ids]))], ["bucket", "id"])
    return choose


def candidate_buckets(members: DataFrame, least: float, recall: float) -> DataFrame:
    """(bucket, id): small groups of the sets ``members`` (id, content) that hold nearly all pairs above ``least``."""
    place = "bucket long, id long"
    seeds = mixed(np.arange(1, runs_needed(recall, DEPTH) + 1, dtype=np.uint64)).view(np.int64).tolist()
    found = members.withColumn("paths", F.array(*map(F.lit, seeds))).mapInArrow(_choose(least), place)
    done = None
    for level in range(1, DEPTH + 1):
        found = written(found, "paths")
        sizes = found.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
        most = BUCKET_MEMBERS if level < DEPTH else 2**62
        small = found.join(sizes.where(F.col("n") <= most), "bucket", "left_semi")
        done = small if done is None else done.unionByName(small)
        if level < DEPTH:
            large = written(found.join(sizes.where(F.col("n") > most), "bucket", "left_semi")
                            .groupBy("id").agg(F.collect_list("bucket").alias("paths")), "paths")
            found = join_small(members, large, "id", "inner", "24 + 8 * size(paths)").mapInArrow(_choose(least), place)
    return done


@takes_any_ids("class_id")
def join_similar(docs: DataFrame, n: int = 5, least: float = 0.8, recall: float = 0.995) -> DataFrame:
    """(doc_id, class_id, n_links) for each row of ``docs`` (doc_id, text).

    ``class_id`` is the smallest doc_id that can be reached over links, the
    document's own if it has none; ``n_links`` counts the other documents whose
    n-gram sets have a Jaccard similarity of ``least`` or more, copies included.
    Rows that share a doc_id are documents of their own; a null one is the smallest.
    """
    sets = written(ngram_sets(docs, n).withColumn("mark", F.when(F.octet_length("content") > 0, F.md5("content"))), "sets")
    classes = sets.where("mark is not null").groupBy("mark").agg(F.min("id").alias("first"), F.count("*").alias("weight")).where("weight > 1")
    copies = written(sets.select("id", "mark").join(classes, "mark").select("id", "first", "weight"), "copies")
    members = join_small(sets.select("id", "content"), copies.where("id != first").select("id"), "id", "left_anti")

    buckets = written(distinct_groups(written(candidate_buckets(members, least, recall), "buckets")), "buckets")
    placed = written(in_blocks(buckets), "blocks")
    links = spanning_links(join_small(members, placed, "id", "inner", "40"), least)
    found = written(components(links), "components")

    weighted = found.select("id", F.col("component").alias("bucket")).join(
        copies.select("id", "weight"), "id", "left").withColumn("weight", F.coalesce("weight", F.lit(1)))
    placed = written(in_blocks(weighted), "blocks")
    counts = link_counts(join_small(members, placed, "id", "inner", "48"), least)

    of_first = found.join(counts, "id", "left").withColumnRenamed("id", "first")
    first = F.coalesce("first", F.col("id"))
    return sets.select("id").join(copies, "id", "left").select("id", first.alias("first"), F.coalesce("weight", F.lit(1)).alias("weight")) \
        .join(of_first, "first", "left").select(
            F.col("id").alias("doc_id"), F.coalesce("component", "first").alias("class_id"),
            (F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))


from benthica.functions.tasks import ship_with_tasks

ship_with_tasks(__name__)
