"""Packing documents into as few fixed-length training sequences as possible.

Only the number of pieces of each length matters for the packing, and there are
at most ``capacity`` lengths, so the plan is made on that histogram whatever
the corpus size. A configuration is a set of lengths that fits one sequence.
The linear program "cover every piece with as few configurations as possible"
is solved by multiplicative weights: lengths that are covered least get the
highest price, and a knapsack dynamic program finds the dearest configurations.
Whole multiples are taken from that solution, prices are made anew for what is
left, and the last few pieces are placed by best fit. Where best fit alone needs
fewer sequences, its plan is taken. Each piece then finds its place from its
length and its number among the pieces of that length.

Null texts count as empty and give a piece that holds only the end id. Repeated
documents are packed as often as they occur. An empty table gives no pieces.
"""

from __future__ import annotations

import struct
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benthica.llm.encode import encoder
from benthica.llm.tables import numbered, written

Plan = list[tuple[tuple[int, ...], int]]
_GROUP = 256


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """(doc_id, piece, start, length, ids): each document's ids and ``end_id``, cut only if longer than ``capacity``.

    All pieces of a cut document but the first are ``capacity`` long.
    ``tokenizer`` is the content of a tokenizer file; ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    end = struct.pack("<I", end_id)

    def cut(batches):
        encode = encoder(tokenizer).encode
        for batch in batches:
            for at in range(0, batch.num_rows, _GROUP):
                group, rows = batch.slice(at, _GROUP), []
                for doc_id, ids in zip(group["doc_id"].to_pylist(), encode(group["text"].to_pylist())):
                    ids += end
                    total = len(ids) // 4
                    stops = range(total % capacity or capacity, total + 1, capacity)
                    for piece, stop in enumerate(stops):
                        start = stop - capacity if piece else 0
                        rows.append((doc_id, piece, start, stop - start, ids[4 * start:4 * stop]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text") \
        .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def _best_fills(value: np.ndarray) -> np.ndarray:
    """For each room, the length to place first in its dearest filling (0: leave a token free)."""
    best, first = np.zeros(len(value)), np.zeros(len(value), dtype=np.int64)
    for room in range(1, len(value)):
        worth = value[1:room + 1] + best[room - 1::-1]
        top = int(worth.argmax())
        best[room], first[room] = (worth[top], top + 1) if worth[top] > best[room - 1] else (best[room - 1], 0)
    return first


def _configurations(left: np.ndarray, rounds: int, at_once: int) -> dict[tuple[int, ...], float]:
    """How often each configuration is used by a fractional covering of the pieces ``left`` of each length."""
    lengths = np.flatnonzero(left)
    need = left[lengths].astype(float)
    covered = np.zeros(len(lengths))
    used: Counter = Counter()
    for number in range(rounds):
        share = covered / need
        price = np.exp(-5 * np.clip(share / max(share.mean(), 1e-9) - 1, -10, 10)) / need
        value = np.full(len(left), -np.inf)
        value[lengths] = price
        first = _best_fills(value)
        for rarest in lengths[np.argsort(share, kind="stable")[:max(at_once, len(lengths) // at_once)]]:
            lengths_in, room = [int(rarest)], len(left) - 1 - int(rarest)
            while room > 0:
                if first[room]:
                    lengths_in.append(int(first[room]))
                room -= int(first[room]) or 1
            counts = Counter(lengths_in)
            step = min(left[n] / k for n, k in counts.items()) / 5
            if 2 * number >= rounds:  # until then prices only settle
                used[tuple(sorted(lengths_in, reverse=True))] += step
            for n, k in counts.items():
                covered[np.searchsorted(lengths, n)] += k * step
    settled = np.zeros(len(left))
    for lengths_in, times in used.items():
        for n in lengths_in:
            settled[n] += times
    share = settled[lengths] / need
    scale = 1 / np.median(share[share > 0])
    return {c: x * scale for c, x in used.items()}


def _best_fit(left: np.ndarray, capacity: int) -> Plan:
    """The pieces ``left``, longest first, each in the open sequence with the least room that takes it."""
    open_: dict[int, Counter] = {capacity: Counter()}
    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        while n:
            room = min((r for r, c in open_.items() if r >= length and c), default=None)
            if room is None:
                per = min(n, capacity // length)
                contents, times = (length,) * per, n // per
                open_.setdefault(capacity - per * length, Counter())[contents] += times
                n -= per * times
                continue
            contents, times = next(iter(open_[room].items()))
            moved = min(times, n)
            open_[room][contents] -= moved
            if not open_[room][contents]:
                del open_[room][contents]
            open_.setdefault(room - length, Counter())[contents + (length,)] += moved
            n -= moved
    return [(contents, times) for group in open_.values() for contents, times in group.items()]


def plan_sequences(counts: dict[int, int], capacity: int, rounds: int = 100, at_once: int = 16) -> Plan:
    """Configurations (lengths in one sequence) and how many sequences each fills; every piece is in exactly one."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    plan: Plan = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    whole_fit = plan + _best_fit(left, capacity)
    while left.any():
        before = left.sum()
        for lengths, times in sorted(_configurations(left, rounds, at_once).items(), key=lambda x: (-x[1], x[0])):
            each = Counter(lengths)
            whole = min(int(times), *(int(left[n]) // k for n, k in each.items()))
            if whole:
                plan.append((lengths, whole))
                for n, k in each.items():
                    left[n] -= k * whole
        if left.sum() > 0.9 * before:
            break
    plan += _best_fit(left, capacity)
    return min(plan, whole_fit, key=lambda p: sum(times for _, times in p))


def _slots(plan: Plan) -> tuple[np.ndarray, ...]:
    """Runs of equal places, sorted by length and first piece number: (length, first number, first sequence, sequences, offset)."""
    runs, taken, sequence = [], Counter(), 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            runs.append((length, taken[length], sequence, times, offset))
            taken[length] += times
            offset += length
        sequence += times
    return tuple(np.array(c, dtype=np.int64) for c in zip(*sorted(runs))) if runs else (np.zeros(0, np.int64),) * 5


def pack(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place among sequences of ``capacity`` tokens.

    ``length`` must be between 1 and ``capacity``; ``order`` numbers pieces of equal length.
    """
    counted = numbered(pieces, ["length"], order)
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    length_of, first, sequence, _, offset = _slots(plan_sequences(counts, capacity))
    keys = length_of << 44 | first

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(keys, length.to_numpy() << 44 | nth.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[run] + nth.to_numpy() - first[run], "offset": offset[run]})

    return counted.withColumn("_place", place("length", "nth")).select(
        *pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, keep_ids: bool = False) -> DataFrame:
    """Each token piece of ``docs`` (doc_id, text) with its place: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    With ``keep_ids`` also its ``ids``, as ``token_pieces`` gives them.
    """
    pieces = written(token_pieces(docs, tokenizer, end_id, capacity)
                     .withColumn("ids_crc32", F.crc32("ids")), "pieces")
    return pack(pieces if keep_ids else pieces.drop("ids"), capacity, ["doc_id", "piece"])


from benthica.functions.tasks import ship_with_tasks

ship_with_tasks(__name__)
