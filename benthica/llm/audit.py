"""Filter interaction audit: what each of several filters removes, in every order in which they could run.

Rows that fail the same filters are one mask cell, with its number of rows and
of those labelled good or toxic. A part (a source, say) has at most two to the
power of the number of filters such cells, however many rows it holds, so only
cells are shuffled. Each cell is folded along the array of all filter orders,
which gives its weights at every step of every order, and the cells of a part
are merged by sums of equal places.

Null flags count as passed and null weights as 0. A null part is reported as an
empty string, together with empty ones. An empty table gives no rows.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benthica.llm.tables import written

# What a step counts, in the order of the output columns.
_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
# More filters have too many orders to report one by one.
_MOST_FILTERS = 6


def audit_orders(rows: DataFrame, part: str, filters: list[str], good: str, toxic: str) -> DataFrame:
    """(part, filter_order, step, counts) for each part of ``rows``, order of the ``filters`` and step.

    ``filters`` names boolean columns, true where a row fails, one letter each;
    ``good`` and ``toxic`` are boolean columns too. A step counts the rows still
    ``kept`` after it, ``removed`` by it, ``redundant`` (its filter fails them, but
    they went earlier) and ``unique_fails`` (only its filter fails them), and the
    good and toxic rows lost by it. ``shapley`` sums what its filter removes over all orders.
    """
    if len(filters) > _MOST_FILTERS or any(len(f) != 1 for f in filters):
        raise ValueError(f"filters must be at most {_MOST_FILTERS} columns named by one letter each")
    bits = {f: 1 << at for at, f in enumerate(filters)}
    mask = sum((F.when(F.col(f), bit).otherwise(0) for f, bit in bits.items()), F.lit(0))
    cells = rows.groupBy(F.coalesce(part, F.lit("")).alias("part"), mask.alias("mask")).agg(
        F.count("*").alias("n"), F.count_if(good).alias("good"), F.count_if(toxic).alias("toxic"))

    orders = ["".join(order) for order in permutations(filters)]
    steps = F.array(*[F.array(*[F.lit(bits[f]) for f in order]) for order in orders])
    # one entry a step; `alive` tells whether the cell passed all filters so far
    fold = """flatten(transform(orders, steps -> aggregate(steps,
        named_struct('alive', true, 'counts', cast(array() as array<array<bigint>>)),
        (state, bit) -> named_struct(
            'alive', state.alive and cell.mask & bit = 0,
            'counts', array_append(state.counts, array(
                if(state.alive and cell.mask & bit = 0, cell.n, 0L),
                if(state.alive and cell.mask & bit != 0, cell.n, 0L),
                if(not state.alive and cell.mask & bit != 0, cell.n, 0L),
                if(cell.mask = bit, cell.n, 0L),
                if(state.alive and cell.mask & bit != 0, cell.good, 0L),
                if(state.alive and cell.mask & bit != 0, cell.toxic, 0L)))),
        state -> state.counts)))"""
    places = len(orders) * len(filters)
    merged = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells")) \
        .withColumn("orders", steps).withColumn("sums", F.expr(f"""aggregate(cells,
            array_repeat(array_repeat(0L, {len(_COUNTS)}), {places}),
            (sums, cell) -> zip_with(sums, {fold}, (a, b) -> zip_with(a, b, (x, y) -> x + y)))"""))
    removed = F.expr("""transform(orders[0], own -> aggregate(zip_with(flatten(orders), sums,
        (bit, counts) -> if(bit = own, counts[1], 0L)), 0L, (total, n) -> total + n))""")
    names = F.array(*map(F.lit, orders))
    return merged.withColumn("shares", removed).select("part", "shares", F.posexplode("sums").alias("at", "counts")) \
        .select("part", names[F.floor(F.col("at") / len(filters)).cast("int")].alias("filter_order"),
                (F.col("at") % len(filters) + 1).cast("int").alias("step"),
                *[F.col("counts")[i].alias(name) for i, name in enumerate(_COUNTS)], "shares") \
        .withColumn("shapley", F.expr(f"shares[instr('{orders[0]}', substr(filter_order, step, 1)) - 1]")).drop("shares")


def text_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, A, B, C, D, E, good, toxic) for each of ``docs`` (doc_id, text, source): which of five text filters it fails.

    A: under 50 words; B: under 65 % distinct words; C: over 5 % capitals A-Z; D:
    a character of ``#$%&*|``; E: a smaller doc_id has the same text. Null texts
    are empty; a null doc_id comes after all others. ``labels`` (doc_id, quality,
    toxic) may cover any of the documents, also more than once.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    measured = written(docs.select(
        "doc_id", F.col("source").alias("part"), F.unhex(F.sha2(text, 256)).alias("same"),
        F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("distinct")))[0]
        .alias("words"), F.length(text).alias("size"), F.regexp_count(text, F.lit("[A-Z]")).alias("capitals"),
        text.rlike("[#$%&*|]").alias("D")), "measured")
    # the first of each text is one row, so no hot text meets in one task
    last = F.lit(2**63 - 1)
    first = measured.groupBy("same").agg(F.min(F.coalesce("doc_id", last)).alias("first")) \
        .withColumn("is_first", F.lit(True)).withColumnRenamed("same", "first_same")
    judged = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return measured.join(judged, "doc_id", "left") \
        .join(first, (F.coalesce("doc_id", last) == F.col("first")) & (F.col("same") == F.col("first_same")), "left") \
        .select("part", (F.col("words.n") < 50).alias("A"), (100 * F.col("words.distinct") < 65 * F.col("words.n")).alias("B"),
                (100 * F.col("capitals") > 5 * F.col("size")).alias("C"), "D", F.col("is_first").isNull().alias("E"),
                F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
