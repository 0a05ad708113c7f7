"""Repeated passages: removes every word inside a long window that occurs elsewhere.

Repeats are found by symbols that grow in rounds: neighbouring symbols, at first
words, are paired and named. Whether two symbols pair depends on their names alone, and a
pair's name on its parts alone, so equal passages get equal symbols except for
a few at their ends. After two rounds a symbol spans at most four words, and a
repeated window holds a stretch of equal symbols wherever it stands. The symbol
with the lowest name of each such stretch is its anchor, and the twelve words
from there on name a longer symbol. Only windows around longer symbols that
occur more than once can repeat; these are compared as a whole, by 128 bits.

Names are hashes of what they stand for, so they agree over all tasks
without a shuffle; equal neighbours stay apart, so long runs of one word keep
whole symbols in every window. Null and empty texts have no words. Copies of a
document repeat each other's windows. An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from benthica.llm.hashing import mixed, text_blocks, window_hashes, word_hashes
from benthica.llm.tables import join_small, takes_any_ids, written

_ROUNDS = 2
# Words that an anchor's longer symbol spans; they are part of every window that shares the anchor.
_SPAN = 12


def symbols(words: np.ndarray, bounds: np.ndarray, rounds: int = _ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """The names after ``rounds`` of pairing and the word at which each symbol starts."""
    names, starts = words, np.arange(len(words))
    begins = np.zeros(len(words) + 1, bool)
    begins[bounds] = True
    for number in range(rounds):
        right = (mixed(names + np.uint64(number + 1)) & np.uint64(1)).astype(bool)
        pair = ~right[:-1] & right[1:] & ~begins[starts[1:]]
        left = np.flatnonzero(pair)
        names = names.copy()
        names[left] = mixed(names[left] * np.uint64(3) + mixed(names[left + 1]))
        stays = np.ones(len(names), bool)
        stays[left + 1] = False
        names, starts = names[stays], starts[stays]
    return names, starts


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each ``width`` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def anchors(words: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Names and first words of the longer symbols at the lowest symbol of every stretch that a repeated window must hold."""
    names, starts = symbols(words, bounds)
    # the first symbols of a window may be paired with words before it, and the longer symbol must fit in
    stretch = window - (2**_ROUNDS - 1) - _SPAN + 1
    highest = np.uint64(2**64 - 1)
    # texts stand apart, so that no stretch reaches into the next one
    text = np.searchsorted(bounds, starts, side="right") - 1
    place = starts + text * stretch + stretch
    line = np.full(len(words) + (len(bounds) + 1) * stretch, highest)
    line[place] = names
    lowest = _sliding(line, stretch, np.minimum)
    lowest = np.concatenate([np.zeros(stretch - 1, np.uint64), np.where(lowest == highest, 0, lowest),
                             np.zeros(stretch - 1, np.uint64)])
    chosen = _sliding(lowest, stretch, np.maximum)[place] == names
    longer, whole = window_hashes(words, bounds, _SPAN)
    starts = starts[chosen]
    starts = starts[starts < len(longer)]
    starts = starts[whole[starts]]
    return longer[starts], starts


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _find_anchors(window: int):
    def find(batches):
        for batch in batches:
            for rows, data, bounds in text_blocks(batch):
                words, at = word_hashes(data, bounds)
                if len(words):
                    names, starts = anchors(words, at, window)
                    text = np.searchsorted(at, starts, side="right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [_signed(names), rows["doc_id"].take(pa.array(text)), pa.array((starts - at[text]).astype(np.int32))],
                        ["name", "doc_id", "at"])
    return find


def _windows_near(window: int):
    """The windows around the ``anchors`` of each text, named by two hashes of their words that know nothing of each other."""
    def hashes(batches):
        for batch in batches:
            for rows, data, bounds in text_blocks(batch):
                words, at = word_hashes(data, bounds)
                names, whole = window_hashes(words, at, window)
                more = window_hashes(mixed(words + np.uint64(1)), at, window)[0]
                found = rows["anchors"]
                text = np.repeat(np.arange(len(rows)), np.diff(found.offsets.to_numpy()))
                anchor = at[text] + found.flatten().to_numpy()
                # from the first window that holds the longer symbol to the last
                change = np.zeros(len(words) + 1, np.int32)
                np.add.at(change, np.maximum(anchor + _SPAN - window, at[text]), 1)
                np.add.at(change, anchor + 1, -1)
                near = np.flatnonzero((np.cumsum(change)[:len(names)] > 0) & whole)
                text = np.searchsorted(at, near, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [_signed(names[near]), _signed(more[near]), rows["doc_id"].take(pa.array(text)),
                     pa.array((near - at[text]).astype(np.int32))], ["name", "more", "doc_id", "at"])
    return hashes


def _covered(window: int):
    def join_up(batches):
        for batch in batches:
            firsts, lasts = [], []
            for starts in batch["at"]:
                starts = np.sort(starts.values.to_numpy())
                gap = np.flatnonzero(np.diff(starts) > window)
                firsts.append(starts[np.concatenate([[0], gap + 1])])
                lasts.append(starts[np.concatenate([gap, [len(starts) - 1]])] + window)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(firsts, pa.list_(pa.int32())), pa.array(lasts, pa.list_(pa.int32()))],
                ["doc_id", "firsts", "ends"])
    return join_up


def _cut(batches):
    for batch in batches:
        for at in range(0, len(batch), 256):
            rows, out = batch.slice(at, 256), []
            for text, firsts, ends in zip(*(rows[c].to_pylist() for c in ("text", "firsts", "ends"))):
                words = (text or "").encode().split()
                kept, done = [], 0
                for first, end in zip(firsts or [], ends or []):
                    kept += words[done:first]
                    done = end
                kept += words[done:]
                out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pa.RecordBatch.from_arrays([rows["doc_id"], *map(pa.array, zip(*out))],
                                             ["doc_id", "n_words", "n_removed", "kept_text"])


def _repeated(found: DataFrame, *name: str) -> DataFrame:
    """The rows of ``found`` whose ``name`` occurs more than once, as (doc_id, at: array).

    Counting beside the rows moves them once; a name with very many rows spills to disk.
    """
    return found.withColumn("n", F.count("*").over(Window.partitionBy(*name))).where("n > 1") \
        .groupBy("doc_id").agg(F.collect_list("at").alias("at"))


@takes_any_ids()
def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) for each row of ``docs`` (doc_id, text).

    A word goes if a window of ``window`` words around it also starts anywhere
    else, in this or another document. Kept words are joined by one space.
    Rows that share a doc_id, or have none, are documents of their own.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    place = "name long, doc_id long, at int"
    near = written(_repeated(written(texts.mapInArrow(_find_anchors(window), place), "anchors"), "name")
                   .withColumnRenamed("at", "anchors"), "anchors")
    windows = written(join_small(texts, near, "doc_id", "inner", "32 + 4 * size(anchors)")
                      .mapInArrow(_windows_near(window), "name long, more long, doc_id long, at int"), "windows")
    covered = written(_repeated(windows, "name", "more").mapInArrow(
        _covered(window), "doc_id long, firsts array<int>, ends array<int>"), "covered")
    return join_small(texts, covered, "doc_id", "left", "48 + 8 * size(firsts)") \
        .mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept_text string")


from benthica.functions.tasks import ship_with_tasks

ship_with_tasks(__name__)
