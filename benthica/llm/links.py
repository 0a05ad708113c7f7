"""Verified similarity links within groups of candidates, and the components that links form.

Groups may be of any size: a large one is dealt into blocks, and each pair of
blocks is compared in a task of its own, so memory stays bounded and no pair is
skipped. Only links that hold a component together, or counts of links, leave a
task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benthica.llm.tables import join_small, written

# Members of a block; a task compares two blocks at a time.
BLOCK_MEMBERS = 1000
_COLUMNS = 4096


def id_array(data: bytes) -> np.ndarray:
    """A set stored as sorted unsigned 32-bit integers."""
    return np.frombuffer(data, np.uint32)


def distinct_groups(members: DataFrame) -> DataFrame:
    """``members`` (bucket, id) without buckets of one member and without all but one of buckets with equal members."""
    found = members.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("mark"),
                                          F.bit_xor(F.xxhash64("id", F.lit(1))).alias("mark2")).where("n > 1")
    one = written(found.groupBy("n", "mark", "mark2").agg(F.min("bucket").alias("bucket")).select("bucket"), "buckets")
    return join_small(members, one, "bucket", "left_semi")


def in_blocks(members: DataFrame) -> DataFrame:
    """``members`` (bucket, id, ...) with the pairs of blocks in which each is compared: pair, block."""
    blocks = members.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_MEMBERS).alias("blocks"))
    dealt = members.join(blocks, "bucket").withColumn("block", F.pmod(F.xxhash64("id", F.lit(2)), "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return dealt.withColumn("other", other).withColumn(
        "pair", F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")).drop("blocks", "other")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
    """The columns of each (bucket, pair) of sorted batches."""
    held: dict[str, list] = {}
    last = None
    for batch in batches:
        if not len(batch):
            continue
        bucket, pair = (batch[c].to_numpy() for c in ("bucket", "pair"))
        cuts = np.flatnonzero((bucket[1:] != bucket[:-1]) | (pair[1:] != pair[:-1])) + 1
        columns = {c: batch[c].to_pylist() for c in batch.schema.names if c not in ("bucket", "pair")}
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
            key = (bucket[start], pair[start])
            rows = {c: values[start:end] for c, values in columns.items()}
            if key == last:
                rows = {c: held[c] + values for c, values in rows.items()}
            elif held:
                yield held
            held, last = rows, key
    if held:
        yield held


def _in_batches(results: Iterator[tuple[list[int], list[int]]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Pairs of columns, gathered into batches of a useful size."""
    first: list[int] = []
    second: list[int] = []
    for a, b in results:
        first += a
        second += b
        if len(first) > 20_000:
            yield pa.RecordBatch.from_arrays([pa.array(first, pa.int64()), pa.array(second, pa.int64())], names)
            first, second = [], []
    yield pa.RecordBatch.from_arrays([pa.array(first, pa.int64()), pa.array(second, pa.int64())], names)


def similar(sets: list[np.ndarray], least: float) -> np.ndarray:
    """Whether the Jaccard similarity of each two of the ``sets`` (each without repeats) is ``least`` or more."""
    sizes = np.array([len(s) for s in sets], np.float64)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    often = count > 1  # the others are in no intersection
    column, owner = (np.cumsum(often) - 1)[column][often[column]], owner[often[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    width = min(_COLUMNS, int(often.sum()))
    for first in range(0, int(often.sum()), _COLUMNS):
        part = slice(*np.searchsorted(column, [first, first + _COLUMNS]))
        holds = np.zeros((len(sets), width), np.float32)
        holds[owner[part], column[part] - first] = 1
        shared += holds @ holds.T
    union = sizes[:, None] + sizes - shared
    return (shared >= least * union - 1e-9) & (union > 0)


def _near(sets: list[np.ndarray], hub: int, least: float) -> np.ndarray:
    """Whether each of the ``sets``, sorted and not empty, is similar to the one at ``hub``."""
    sizes = np.array([len(s) for s in sets])
    values, center = np.concatenate(sets), sets[hub]
    found = center[np.minimum(np.searchsorted(center, values), len(center) - 1)] == values
    shared = np.add.reduceat(found.astype(np.int64), np.cumsum(sizes) - sizes)
    return shared >= least * (sizes + len(center) - shared) - 1e-9


def _sorted_groups(members: DataFrame) -> DataFrame:
    return members.repartition("bucket", "pair").sortWithinPartitions("bucket", "pair", "id")


def spanning_links(members: DataFrame, least: float, read: Callable[[bytes], np.ndarray] = id_array) -> DataFrame:
    """(a, b): links that connect exactly the members (bucket, pair, id, content) that similar sets connect within a bucket."""

    def connect(group: dict[str, list]) -> tuple[list[int], list[int]]:
        ids = group["id"]
        sets = [read(c) for c in group["content"]]
        if len(ids) == 2:  # by far the most groups
            return ([ids[1]], [ids[0]]) if _near(sets, 0, least).all() else ([], [])
        for hub in range(min(len(ids), 3)):  # most groups hang together around any of their members
            if _near(sets, hub, least).all():
                others = ids[:hub] + ids[hub + 1:]
                return others, [ids[hub]] * len(others)
        linked = similar(sets, least)
        np.fill_diagonal(linked, True)
        label = np.arange(len(ids))
        while True:
            lower = np.where(linked, label, len(ids)).min(axis=1)
            if (lower == label).all():
                break
            label = lower
        joined = np.flatnonzero(label != np.arange(len(ids)))
        return [ids[i] for i in joined], [ids[i] for i in label[joined]]

    return _sorted_groups(members).mapInArrow(
        lambda batches: _in_batches(map(connect, _groups(batches)), ["a", "b"]), "a long, b long")


def link_counts(members: DataFrame, least: float) -> DataFrame:
    """(id, n_links): to how many others, counted by ``weight``, each of the members (bucket, pair, block, id, weight, content) is similar."""

    def count(group: dict[str, list]) -> tuple[list[int], list[int]]:
        linked = similar([id_array(c) for c in group["content"]], least)
        np.fill_diagonal(linked, False)
        block = np.array(group["block"])
        if block.min() != block.max():  # links within a block are counted where it is alone
            linked &= block[:, None] != block
        return group["id"], (linked @ np.array(group["weight"])).tolist()

    return _sorted_groups(members).mapInArrow(
        lambda batches: _in_batches(map(count, _groups(batches)), ["id", "n_links"]), "id long, n_links long") \
        .groupBy("id").agg(F.sum("n_links").alias("n_links"))


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); a component is named by its smallest id.

    Each round ties every id to the smallest one near it, first among larger
    neighbours, then among smaller ones, until only stars are left. Links per
    round never grow beyond those given.
    """
    edges = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")

    def state(of: DataFrame):
        return of.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()

    before, now = None, state(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = written(large, "links")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = written(small.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


from benthica.functions.tasks import ship_with_tasks

ship_with_tasks(__name__)
