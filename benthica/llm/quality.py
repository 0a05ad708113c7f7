"""Quality rules whose thresholds follow each language and source.

Every document is measured (words, marks, repeated lines and word windows).
Quantile sketches of the measures are kept for each language and source and
merge into sketches for the language and for all documents; a group with too
few documents takes its thresholds from the next wider one. A document is
rejected when a measure lies far above what is usual for its group: above the
median by more than ``spreads`` times the distance from the low decile to the
median, and by more than the measure's own slack. The lower half sets the spread, so a group
keeps its clean documents even if almost half of it is junk.

Null texts count as empty and fail the base rules; null languages and sources
are groups of their own. Sketches are approximate: a document right at a
threshold may fall on either side in another run. An empty table gives no rows.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benthica.llm.tables import written

SYMBOLS = "#*$%&|<>"
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_MARK = re.compile(r"[^\w\s]")
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks"]
# What is compared within a group, and how far above the median it may always be.
MEASURES = {
    "mark_share": ("try_divide(n_marks, word_chars)", 0.05),
    "symbol_share": ("try_divide(n_symbols, word_chars)", 0.05),
    "repeat_share": ("try_divide(n_repeat_words, n_words)", 0.35),
}


def text_counts(text: str | None) -> tuple[int, ...]:
    """Words, characters in words, symbols, repeated lines, words in repeated 3-word windows, and marks of one text."""
    text = text or ""
    words = _WORD.findall(text)
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    first: dict[tuple[str, str, str], int] = {}
    repeated = bytearray(len(words))
    for at, window in enumerate(zip(words, words[1:], words[2:])):
        earlier = first.setdefault(window, at)
        if earlier != at:
            repeated[earlier:earlier + 3] = repeated[at:at + 3] = b"\1\1\1"
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            sum(repeated), len(_MARK.findall(text)))


def measure(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source) with the counts of ``text_counts``, a row for each of ``docs``."""

    def count(batches):
        for batch in batches:
            rows = [text_counts(text.as_py()) for text in batch["text"]]
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * len(_COUNTS)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["lang"], batch["source"], *columns],
                                             ["doc_id", "lang", "source", *_COUNTS])

    return docs.select(F.col("doc_id").cast("long"), "lang", "source", "text").mapInArrow(
        count, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in _COUNTS))


def thresholds(measured: DataFrame, spreads: float, least_docs: int) -> DataFrame:
    """One row per language and source: the highest value of each measure that is kept there."""
    sketches = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(F.coalesce(F.expr(m), F.lit(0.0)).cast("double")).alias(name)
                                   for name, (m, _) in MEASURES.items()])
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(name).alias(name) for name in MEASURES]]
    by_lang = sketches.groupBy("lang").agg(*merged).alias("l")
    overall = sketches.agg(*merged).alias("o")
    joined = sketches.alias("s").join(by_lang, F.col("s.lang").eqNullSafe(F.col("l.lang"))).crossJoin(F.broadcast(overall))

    def highest(name: str, slack: float):
        sketch = F.when(F.col("s.n") >= least_docs, F.col(f"s.{name}")) \
            .when(F.col("l.n") >= least_docs, F.col(f"l.{name}")).otherwise(F.col(f"o.{name}"))
        middle = F.kll_sketch_get_quantile_double(sketch, F.lit(0.5))
        low = F.kll_sketch_get_quantile_double(sketch, F.lit(0.1))
        return (middle + F.greatest(spreads * (middle - low), F.lit(slack))).alias(f"most_{name}")

    return joined.select(F.col("s.lang").alias("lang"), F.col("s.source").alias("source"),
                         *[highest(name, slack) for name, (_, slack) in MEASURES.items()])


def judge_quality(docs: DataFrame, least_words: int = 50, most_repeat_percent: int = 50, spreads: float = 4.0,
                  least_docs: int = 200) -> DataFrame:
    """The counts of each document with base_failed and kept.

    ``base_failed``: fewer than ``least_words`` words, or more than
    ``most_repeat_percent`` percent of them in repeated windows. ``kept``: not
    so, and within all thresholds of the document's language and source.
    """
    measured = written(measure(docs), "measured")
    limits = thresholds(measured, spreads, least_docs).alias("t")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeat_percent * F.col("n_words"))
    within = F.lit(True)
    for name, (value, _) in MEASURES.items():
        within &= F.coalesce(F.expr(value), F.lit(0.0)) <= F.col(f"most_{name}")
    same = F.col("m.lang").eqNullSafe(F.col("t.lang")) & F.col("m.source").eqNullSafe(F.col("t.source"))
    return measured.alias("m").join(limits, same).select(
        "m.doc_id", *_COUNTS, failed.alias("base_failed"), (~failed & within).alias("kept"))


from benthica.functions.tasks import ship_with_tasks

ship_with_tasks(__name__)
