"""Fuzzy line deduplication: of lines that are nearly equal across the corpus, one stays.

Every line that holds more than white space is taken as a set of character
shingles, five UTF-8 bytes each (a shorter line is one shingle), so that at a
similarity of 0.8 lines from 49 bytes on may differ in a character. MinHash
signatures are cut into bands; lines that agree in a whole band are candidates,
and 18 bands of six find 99.5 % of the pairs right at the threshold. Candidates
are compared by exact Jaccard similarity. Distributed union-find joins the links
into components, and the line that comes first by document and place stays.

Equal lines are one candidate, however many there are. Blank lines always stay.
Null texts stay null. A document may lose all its lines and then has an empty
text. An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benthica.llm.hashing import mixed, text_blocks
from benthica.llm.links import components, distinct_groups, in_blocks, spanning_links
from benthica.llm.tables import join_small, takes_any_ids, written

SHINGLE_BYTES = 5
# Shingles are read as integers of eight bytes, of which these bits are theirs.
_WORD_BYTES = 8
_OWN_BITS = np.uint64((1 << 8 * SHINGLE_BYTES) - 1)
# Unlike lines share common shingles; six rows keep them from meeting by chance.
BANDS, ROWS = 18, 6
_LINES = "doc_id long, at int, id long, line string, bands array<long>"


def shingles(line: bytes) -> np.ndarray:
    """The distinct shingles of one line, each as the integer its bytes spell."""
    line = line.ljust(SHINGLE_BYTES, b"\0")
    padded = line + bytes(_WORD_BYTES - SHINGLE_BYTES)
    found = np.sort(np.ndarray(len(line) - SHINGLE_BYTES + 1, "<u8", padded, strides=1) & _OWN_BITS)
    return found[np.append(True, found[1:] != found[:-1])]


def _spelled(data: np.ndarray) -> np.ndarray:
    """The shingle from each position on as an integer; ``data`` is padded by eight bytes."""
    found = np.empty(len(data) - _WORD_BYTES, np.uint64)
    for shift in range(_WORD_BYTES):
        part = data[shift:shift + len(found[shift::_WORD_BYTES]) * _WORD_BYTES]
        found[shift::_WORD_BYTES] = np.frombuffer(part.tobytes(), "<u8")
    found &= _OWN_BITS
    return found


def line_bands(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row of band hashes, 48 bits each, for each line ``data[start:end]``; no line is empty."""
    padded = np.concatenate([data, np.zeros(2 * _WORD_BYTES, np.uint8)])
    values = _spelled(padded)
    short = np.flatnonzero(ends - starts < SHINGLE_BYTES)
    values[starts[short]] &= (np.uint64(1) << (8 * (ends - starts)[short]).astype(np.uint64)) - np.uint64(1)
    hashed = (mixed(values) >> np.uint64(32)).astype(np.uint32)
    bounds = np.stack([starts, np.maximum(ends - SHINGLE_BYTES + 1, starts + 1)], 1).ravel()
    random = np.random.default_rng(0).integers(0, 2**32, (BANDS * ROWS, 2), np.uint32)
    bands = np.zeros((len(starts), BANDS), np.uint64)
    turned = np.empty_like(hashed)
    for number, (flip, factor) in enumerate(random):
        np.multiply(np.bitwise_xor(hashed, flip, out=turned), factor | np.uint32(1), out=turned)
        lowest = np.minimum.reduceat(turned, bounds)[::2]
        band = number // ROWS
        bands[:, band] = mixed(bands[:, band] + lowest + np.uint64(band + 1))
    return bands >> np.uint64(16)


def _sign(batches):
    for batch in batches:
        seen: set[bytes] = set()  # a line that repeats within the batch is signed once
        for rows, data, bounds in text_blocks(batch):
            breaks = data == 10
            newlines = np.append(np.flatnonzero(breaks), len(data))
            starts = np.unique(np.concatenate([bounds[:-1], newlines[:-1] + 1]))
            starts = starts[starts < len(data)]
            text = np.searchsorted(bounds, starts, side="right") - 1
            ends = np.minimum(newlines[np.searchsorted(newlines, starts)], bounds[text + 1])
            solid = np.concatenate([[0], np.cumsum(~((data == 32) | ((data >= 9) & (data <= 13))))])
            filled = solid[ends] > solid[starts]
            starts, ends, text = starts[filled], ends[filled], text[filled]
            if not len(starts):
                continue
            before = np.concatenate([[0], np.cumsum(breaks)])
            whole = data.tobytes()
            lines = [whole[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
            new = np.fromiter((not (line in seen or seen.add(line)) for line in lines), bool, len(lines))
            stops = np.cumsum((ends - starts)[new])
            signed = np.frombuffer(b"".join([line for line, first in zip(lines, new.tolist()) if first]), np.uint8)
            bands = line_bands(signed, np.append(0, stops[:-1]), stops).view(np.int64) if len(stops) else np.zeros((0, BANDS), np.int64)
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"].take(pa.array(text)), pa.array((before[starts] - before[bounds[text]]).astype(np.int32)),
                 pa.nulls(len(lines), pa.int64()), pa.array(lines, pa.binary()).cast(pa.string()),
                 pa.ListArray.from_arrays(pa.array(np.concatenate([[0], BANDS * np.cumsum(new)]).astype(np.int32)), pa.array(bands.ravel()))],
                ["doc_id", "at", "id", "line", "bands"])


def _drop(batches):
    for batch in batches:
        for start in range(0, len(batch), 256):
            rows, texts = batch.slice(start, 256), []
            for text, removed in zip(rows["text"].to_pylist(), rows["removed"].to_pylist()):
                if removed:
                    removed = set(removed)
                    text = "\n".join(line for at, line in enumerate(text.split("\n")) if at not in removed)
                texts.append(text)
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.array(texts, pa.string()),
                 pa.array([len(r or ()) for r in rows["removed"].to_pylist()], pa.int64())], ["doc_id", "text", "n_removed"])


@takes_any_ids()
def deduplicate_lines(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """(doc_id, text, n_removed) for each row of ``docs`` (doc_id, text).

    Rows that share a doc_id are documents of their own; those with a null one come first.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    lines = written(texts.mapInArrow(_sign, _LINES).withColumn("id", F.xxhash64("line")), "lines")

    # a band shows a candidate only if it holds two different lines; half of an id tells them apart and is less to shuffle
    banded = lines.select("id", F.explode("bands").alias("bucket"))
    half = F.shiftright("id", 32).cast("int")
    met = written(banded.groupBy("bucket").agg(F.min(half).alias("low"), F.max(half).alias("high"))
                  .where("low < high").select("bucket"), "bands")
    buckets = written(join_small(banded, met, "bucket", "left_semi").distinct(), "buckets")
    placed = written(in_blocks(distinct_groups(buckets)), "blocks")
    wanted = written(placed.select("id").distinct(), "candidates")
    contents = join_small(lines.select("id", F.col("line").cast("binary").alias("content")), wanted, "id", "left_semi") \
        .dropDuplicates(["id"])
    found = written(components(spanning_links(placed.join(contents, "id"), least, shingles)), "components")

    # the first line of every group: a component, or equal lines that are in none
    place = F.struct("doc_id", "at")
    own = lines.groupBy("id").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    groups = own.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    stays = groups.groupBy("component").agg(F.min("first").alias("stays"), F.sum("n").alias("n")).where("n > 1")
    repeated = written(groups.join(stays.select("component", "stays"), "component").select("id", "stays"), "repeated")
    removed = written(join_small(lines.select("doc_id", "at", "id"), repeated, "id", "inner", "32")
                      .where(place != F.col("stays")).groupBy("doc_id").agg(F.collect_list("at").alias("removed")), "removed")
    return join_small(texts, removed, "doc_id", "left", "32 + 4 * size(removed)") \
        .mapInArrow(_drop, "doc_id long, text string, n_removed long")


from benthica.functions.tasks import ship_with_tasks

ship_with_tasks(__name__)
