"""Hashes of words and word windows, computed over many texts at once.

Works on the UTF-8 bytes of an Arrow column. Words are runs of bytes other than
ASCII white space. All arithmetic is modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from benthica.llm.workers import kept

# Bytes of text hashed at a time; a longer text is taken alone.
BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_LENGTH = 0xD6E8FEB86659FD93


def mixed(x: np.ndarray) -> np.ndarray:
    """``x`` (unsigned 64-bit) with every bit spread over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    def make(size: int) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.concatenate([[np.uint64(1)], np.cumprod(np.full(size - 1, b, np.uint64))])
                     for b in (_BASE, pow(_BASE, -1, 1 << 64)))
    size = 1 << max(21, (n - 1).bit_length())
    if size == 1 << 21:
        return kept("hash powers", lambda: make(size))
    return make(size)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each ``values[start:end]``, equal for equal contents."""
    power, inverse = _powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values.astype(np.uint64) * power[:len(values)], out=total[1:])
    # a length is worth a large odd number, which no zero or other last value can make up for
    return mixed((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64) * np.uint64(_LENGTH))


def text_blocks(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of ``batch`` with their texts' bytes and each text's bounds in them; null is empty."""
    texts = pc.fill_null(batch[column], "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, side="right")) - 1)
        yield batch.slice(at, to - at), data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, text by text, and the bounds of each text's words among them."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    first, last = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    first[bounds] = last[bounds] = True
    first[1:-1] |= space[:-1]
    last[1:-1] |= space[1:]
    starts = np.flatnonzero(first[:-1] & ~space)
    ends = np.flatnonzero(last[1:] & ~space) + 1
    return range_hashes(data, starts, ends), np.searchsorted(starts, bounds)


def window_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the ``size`` words from each word on, and whether they lie within one text."""
    starts = np.arange(max(len(words) - size + 1, 0))
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return range_hashes(words, starts, starts + size), text[:len(starts)] == text[size - 1:]


from benthica.functions.tasks import ship_with_tasks

ship_with_tasks(__name__)
