"""Periodic runs: stretches of words that repeat themselves with a fixed period.

A run is a stretch whose words are the same ``period`` words apart, at least two
periods and ``least_words`` long, that neither neighbouring word extends; the
period is the smallest one the stretch has. Its words after the first period
say nothing new, so the collapsed text leaves them out.

At each scale the words are cut into aligned blocks of a power of two. A block
of ``size`` words serves the periods from ``2 * size - 1`` to ``4 * size - 2``:
whatever has such a period holds a whole block in its first period, and the
block occurs again one period later. The sum of squared differences between a
block and every place of its following window is a convolution, done by an exact
integer transform (NTT); where it is zero, the distance is a seed. Seeds are
extended to both sides by range hashes and the resulting runs are compared word
by word. Blocks with a word that does not recur within the window have no
such place and skip the transform.

Null and empty texts have no words and no runs. Texts of any length are read
whole. Rows are independent, so repeated or missing ids change nothing, and
columns other than doc_id and text are not read. An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benthica.llm.hashing import text_blocks
from benthica.llm.workers import kept

# A prime of 31 bits; transforms of up to 2**27 values exist modulo it.
PRIME, ROOT = 15 * 2**27 + 1, 31
# Values transformed at a time.
_CHUNK = 1 << 18


def _power_table(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo the prime; ``n`` is a power of two."""
    table = np.ones(n, np.int64)
    have, step = 1, base % PRIME
    while have < n:
        table[have:2 * have] = table[:have] * step % PRIME
        have, step = 2 * have, step * step % PRIME
    return table


def _twiddles(half: int, inverse: bool) -> np.ndarray:
    root = pow(ROOT, (PRIME - 1) // (2 * half), PRIME)
    return kept(("ntt", half, inverse), lambda: _power_table(pow(root, -1, PRIME) if inverse else root, half))


def transform(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each row, in bit-reversed order; the length is a power of two."""
    count, size = rows.shape
    rows, half = rows % PRIME, size // 2
    while half:
        pairs = rows.reshape(count, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        difference = (low - high + PRIME) * _twiddles(half, False) % PRIME
        pairs[:, :, 0] = (low + high) % PRIME
        pairs[:, :, 1] = difference
        half //= 2
    return rows


def restore(rows: np.ndarray) -> np.ndarray:
    """Undoes ``transform``."""
    count, size = rows.shape
    rows, half = rows.copy(), 1
    while half < size:
        pairs = rows.reshape(count, -1, 2, half)
        low, high = pairs[:, :, 0].copy(), pairs[:, :, 1] * _twiddles(half, True) % PRIME
        pairs[:, :, 0] = (low + high) % PRIME
        pairs[:, :, 1] = (low - high) % PRIME
        half *= 2
    return rows * pow(size, -1, PRIME) % PRIME


def equal_places(words: np.ndarray, starts: np.ndarray, size: int, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, distance) wherever the block of ``size`` words at a start occurs again ``first`` to ``last`` words later.

    ``words`` must go on for ``last + size`` words after every start. A place may
    be wrong by a sum that is a multiple of the prime, but none is missing.
    """
    found = [(starts[:0], starts[:0])]
    width = 4 * size
    for at in range(0, len(starts), max(_CHUNK // width, 1)):
        own = starts[at:at + max(_CHUNK // width, 1)]
        block = words[own[:, None] + np.arange(size)]
        window = words[own[:, None] + np.arange(first, last + size)]
        left, right = np.zeros((2, len(own), width), np.int64)
        left[:, :size] = block[:, ::-1]
        right[:, :window.shape[1]] = window
        products = restore(transform(left) * transform(right) % PRIME)[:, size - 1:size + last - first]
        squares = np.cumsum(np.pad(window * window % PRIME, ((0, 0), (1, 0))), axis=1)
        differences = (block * block % PRIME).sum(1)[:, None] + squares[:, size:] - squares[:, :-size] - 2 * products
        row, distance = np.nonzero(differences % PRIME == 0)
        found.append((own[row], distance + first))
    return tuple(np.concatenate(c) for c in zip(*found))


class _Prefixes:
    """Range hashes of ``words`` that tell how far two places agree."""

    def __init__(self, words: np.ndarray):
        self.powers = _power_table(1_000_003, 1 << len(words).bit_length())
        self.sums = np.concatenate([[0], np.cumsum((words + 1) * self.powers[:len(words)] % PRIME)]) % PRIME

    def agree(self, at: np.ndarray, distance: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``at`` equal those ``distance`` further on."""
        here = (self.sums[at + length] - self.sums[at]) % PRIME
        there = (self.sums[at + distance + length] - self.sums[at + distance]) % PRIME
        return here * self.powers[distance] % PRIME == there

    def reach(self, at: np.ndarray, distance: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """For how many words, ``most`` at most, the places agree from ``at`` on, or before ``at``."""
        length = np.zeros_like(at)
        for bit in reversed(range(int(most.max(initial=0)).bit_length())):
            longer = length + (1 << bit)
            fits = np.flatnonzero(longer <= most)
            start = at[fits] - longer[fits] if back else at[fits]
            fits = fits[self.agree(start, distance[fits], longer[fits])]
            length[fits] = longer[fits]
        return length


def _exact(words: np.ndarray, low: int, high: int, at: int, period: int) -> tuple[int, int]:
    """The bounds of the stretch of ``period`` around ``at`` in ``words[low:high]``, compared word by word."""
    differ = np.flatnonzero(words[low:high - period] != words[low + period:high]) + low
    after = np.searchsorted(differ, at)
    return (int(differ[after - 1]) + 1 if after else low,
            int(differ[after]) + period if after < len(differ) else high)


def _inside(found: dict[tuple[int, int], int], period: int, length: int, n: int) -> np.ndarray:
    """Whether ``length`` words from each of ``n`` places lie in one run found with ``period`` or less.

    A longer period that holds for all of them is a multiple of that run's, so it shows the same run.
    """
    change = np.zeros(n + 1, np.int64)
    for (start, end), own in found.items():
        if own <= period and end - start >= length:
            change[start] += 1
            change[end - length + 1] -= 1
    return np.cumsum(change[:-1]) > 0


def word_runs(words: np.ndarray, bounds: np.ndarray, least_words: int) -> np.ndarray:
    """(start, end, period) of every run in texts of ``words`` (numbers from 0) with these bounds, in order."""
    sizes = np.diff(bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)
    longest = int(sizes.max(initial=0))
    order = np.argsort(words, kind="stable")
    again = np.full(len(words), len(words) + 1)  # words until the same word recurs in its text
    here, there = order[:-1], order[1:]
    same = (words[here] == words[there]) & (text[here] == text[there])
    again[here[same]] = there[same] - here[same]

    prefixes, found, size = _Prefixes(words), {}, 1
    while 2 * (2 * size - 1) <= longest:
        first, last = 2 * size - 1, 4 * size - 2
        recurs = again[:len(words) // size * size].reshape(-1, size).max(1) <= last
        starts = np.flatnonzero(recurs & ~_inside(found, size, last + size, len(words))[:len(recurs) * size:size]) * size
        starts = starts[text[starts] == text[starts + size - 1]]
        if len(starts):
            padded = np.concatenate([words, np.full(last + size, words.max() + 1)])
            at, distance = equal_places(padded, starts, size, first, last)
            within = at + distance + size <= bounds[text[at] + 1]
            at, distance = at[within], distance[within]
            low, high = bounds[text[at]], bounds[text[at] + 1]
            start = at - prefixes.reach(at, distance, at - low, True)
            end = at + distance + prefixes.reach(at, distance, high - at - distance, False)
            seeds = np.stack([start, end, distance, at], 1)[end - start >= np.maximum(least_words, 2 * distance)]
            seeds = seeds[np.lexsort(seeds.T[2::-1])]
            # a stretch also shows with multiples of its period, which come later
            seeds = seeds[np.append(True, (seeds[1:, :2] != seeds[:-1, :2]).any(1))[:len(seeds)]]
            for start, end, period, at in seeds.tolist():
                if not np.array_equal(words[start:end - period], words[start + period:end]):
                    start, end = _exact(words, int(bounds[text[at]]), int(bounds[text[at] + 1]), at, period)
                    if end - start < max(least_words, 2 * period):
                        continue
                found[start, end] = min(period, found.get((start, end), period))
        size *= 2
    return np.array([(*span, period) for span, period in sorted(found.items())], np.int64).reshape(-1, 3)


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all ``texts`` and each text's bounds among them."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    return words.filter(filled), before[np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])]


def find_runs(docs: DataFrame, least_words: int = 12) -> DataFrame:
    """(doc_id, n_words, runs, collapsed_text) for each row of ``docs`` (doc_id, text).

    ``runs`` lists start, length and period, in words, by start and period;
    ``collapsed_text`` joins the words kept by one space.
    """

    def search(batches):
        for batch in batches:
            for rows, _, _ in text_blocks(batch):
                words, bounds = _split(pc.fill_null(rows["text"], ""))
                numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
                runs = word_runs(numbers, bounds, least_words)
                start, end, period = runs.T
                change = np.zeros(len(numbers) + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, end, -1)
                stays = np.cumsum(change[:-1]) == 0
                before = np.concatenate([[0], np.cumsum(stays)])
                text = np.searchsorted(bounds, start, side="right") - 1
                listed = pa.StructArray.from_arrays([start - bounds[text], end - start, period], ["start", "length", "period"])
                collapsed = pa.ListArray.from_arrays(before[bounds].astype(np.int32), words.filter(pa.array(stays)))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], np.diff(bounds),
                     pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(bounds))).astype(np.int32), listed),
                     pc.binary_join(collapsed, " ")],
                    ["doc_id", "n_words", "runs", "collapsed_text"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        search, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string")


def run_digests(found: DataFrame) -> DataFrame:
    """For each row of ``find_runs``: its number of runs, the longest one, and digests of all runs and of the collapsed text.

    Among runs of equal length the one that starts first counts, then the one of smaller period.
    """
    longest = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return found.withColumn("_longest", longest).select(
        "doc_id", "n_words", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.start")).alias("start"), F.col("_longest.length").alias("length"),
        (-F.col("_longest.period")).alias("period"),
        F.floor(1000 * F.col("_longest.length") / -F.col("_longest.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))


from benthica.functions.tasks import ship_with_tasks

ship_with_tasks(__name__)
