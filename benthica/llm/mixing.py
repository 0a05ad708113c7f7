"""Mixing sources to target weights by fitting document sizes to a word budget.

Every source gets a target: its weight's share of all words, but at most
``most_repeats`` times what it has; what such sources leave is shared again by
weight. A source whose target is k times its size and a rest takes all its
documents k times. The rest is a subset-sum problem over the number of
documents of each exact size: an equal share of every size first, then a
bounded-knapsack dynamic program over what is left of the budget. Which
documents of a size are taken follows a seeded hash, so reruns agree.

Null texts have size 0, and a null source is a source of its own, the last.
An empty table gives no rows. One row per source goes to the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benthica.llm.tables import numbered, written

WORD = r"[^\x20\x09-\x0D]+"
# Words of the budget that the dynamic program fits exactly; the steps before it leave less.
_EXACT_WORDS = 1 << 17


def targets(sizes: list[int], weights: list[float], most_repeats: float) -> list[float]:
    """Each source's target: shares by weight, none above ``most_repeats`` times the source's size."""
    found, free = [0.0] * len(sizes), set(range(len(sizes)))
    budget = float(sum(sizes))
    while free:
        unit = budget / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit > most_repeats * sizes[i]}
        if not full:
            for i in free:
                found[i] = weights[i] * unit
            break
        for i in full:
            found[i] = float(most_repeats * sizes[i])
            budget -= found[i]
        free -= full
    return found


def _sums(sizes: np.ndarray, free: np.ndarray, most: int, enough: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """For each sum up to ``most`` the part that first reached it (-1: none), and the parts (size's place, number).

    No more parts are added once the sum ``enough`` is reached.
    """
    last = np.full(most + 1, -1)
    last[0] = -2
    parts: list[tuple[int, int]] = []
    for i in np.flatnonzero((sizes > 0) & (sizes <= most) & (free > 0)):
        left, power = min(int(free[i]), most // int(sizes[i])), 1
        while left and (enough > most or last[enough] == -1):
            number = min(power, left)
            words = number * int(sizes[i])
            reached = np.flatnonzero((last[:most + 1 - words] != -1) & (last[words:] == -1)) + words
            last[reached] = len(parts)
            parts.append((i, number))
            left, power = left - number, 2 * power
    return last, parts


def fit_counts(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their words come as near to ``budget`` as can be.

    Of a sum below and one above it that are equally near, the one below is taken.
    """
    total = int((sizes * counts).sum())
    if total <= budget:
        return counts.copy()
    taken = counts * budget // max(total, 1)
    rest = budget - int((sizes * taken).sum())
    for i in np.argsort(-sizes, kind="stable"):
        if rest <= _EXACT_WORDS:
            break
        more = min(int(counts[i] - taken[i]), (rest - _EXACT_WORDS // 2) // max(int(sizes[i]), 1), 1)
        if more > 0:
            taken[i] += more
            rest -= more * int(sizes[i])
    goal = min(rest, _EXACT_WORDS)
    free = counts - taken
    reached, parts = _sums(sizes, free, goal, goal)
    at = int(np.flatnonzero(reached != -1)[-1])
    if at < goal:  # a sum above the goal may be nearer
        over, over_parts = _sums(sizes, free, 2 * goal - at - 1, goal + 1)
        above = np.flatnonzero(over[goal + 1:] != -1)
        if len(above):
            reached, parts, at = over, over_parts, goal + 1 + int(above[0])
    while at:
        i, number = parts[reached[at]]
        taken[i] += number
        at -= number * int(sizes[i])
    return taken


def _fit(most_repeats: int):
    def fit(group: pd.DataFrame) -> pd.DataFrame:
        """How many copies of each size the rest of a source's budget takes, again from all its documents if one round falls short."""
        group = group.sort_values("size")
        sizes, counts, left = group["size"].to_numpy(), group["n"].to_numpy(), int(group["budget"].iloc[0])
        extra = np.zeros(len(group), np.int64)
        for _ in range(int(group["whole"].iloc[0]), most_repeats):
            more = fit_counts(sizes, counts, left)
            extra += more
            left = max(left - int((sizes * more).sum()), 0)
        return pd.DataFrame({"at": group["at"], "size": sizes, "extra": extra, "n": counts})
    return fit


def mix_sources(docs: DataFrame, weights: tuple[float, ...], most_repeats: int = 3, seed: int = 0) -> DataFrame:
    """(doc_id, source, size, source_size, target, repeats) for each row of ``docs`` (doc_id, text, source).

    ``weights`` are given to the sources in code-point order and repeat; ``size``
    is the number of words, and ``repeats`` how often the mix takes the document.
    """
    spark = docs.sparkSession
    sized = written(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                                .cast("long").alias("size")), "sizes")
    sources = sorted(((r["source"], r["n"]) for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()),
                     key=lambda s: (s[0] is None, s[0] or ""))
    aims = targets([n for _, n in sources], [weights[i % len(weights)] for i in range(len(sources))], most_repeats)
    rows = []
    for at, ((source, n), aim) in enumerate(zip(sources, aims)):
        whole = min(int(aim // n), most_repeats) if n else 0
        rows.append((at, source, n, aim, whole, round(aim - whole * n) if whole < most_repeats else 0))
    table = spark.createDataFrame(rows, "at int, source string, source_size long, target double, whole long, budget long")
    placed = sized.alias("d").join(table.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))) \
        .select("d.doc_id", "d.source", "d.size", "t.at", "t.source_size", "t.target", "t.whole", "t.budget")
    extra = placed.groupBy("at", "size", "whole", "budget").agg(F.count("*").alias("n")) \
        .groupBy("at").applyInPandas(_fit(most_repeats), "at int, size long, extra long, n long")
    chosen = numbered(placed.drop("budget"), ["at", "size"], [F.xxhash64(F.lit(seed), "doc_id"), "doc_id"])
    return chosen.join(extra, ["at", "size"]).select(
        "doc_id", "source", "size", "source_size", "target",
        F.expr("whole + extra div n + if(nth < extra % n, 1, 0)").alias("repeats"))


from benthica.functions.tasks import ship_with_tasks

ship_with_tasks(__name__)
