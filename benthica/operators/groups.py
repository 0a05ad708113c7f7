"""Groups of things that links connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benthica.workspace import checkpointed


def connected_groups(links: DataFrame) -> DataFrame:
    """(id, group) for every id in ``links`` (a, b), named by the smallest id that links lead to.

    Ids may be of any type that can be ordered. Each round hangs the larger
    neighbours of an id, then the smaller ones, onto the smallest id near it, so
    chains shorten quickly and the number of links never grows. A round's links
    are written to the checkpoint folder; only their count and a hash of them
    reach the driver.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    edges = checkpointed(ordered.distinct())
    seen = None
    while (mark := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != seen:
        seen = mark
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = around.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        hung = checkpointed(around.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        smallest = hung.groupBy("a").agg(F.min("b").alias("low"))
        rest = hung.join(smallest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = checkpointed(rest.unionByName(smallest.select("a", F.col("low").alias("b"))).distinct())
    return edges.select(F.col("a").alias("id"), F.col("b").alias("group")) \
        .unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("group")).distinct())
