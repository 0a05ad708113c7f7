"""Token sequences as length-delimited binary record files with a separate offset index.

A record is framed as: payload length (unsigned 64-bit), masked CRC-32 of
those eight bytes, payload, masked CRC-32 of the payload; all little-endian.
The payload is the number of bytes per id (2 if the vocabulary allows, else 4)
and then the document's ids as unsigned integers of that size. Files follow
each other in ascending document id. The index is a Parquet table with one row
per record (doc_id, file, offset, size, part, start, n_tokens), so a loader can
read any record in any order.

Each task writes a file of its own under a new name and reports it in the
index; a file left by a lost task is in no index and is never read. Null texts
count as empty and give a record that holds only the end id. An empty table
gives an empty index.
"""

from __future__ import annotations

import struct
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from benthica.llm.encode import encoder

_INDEX = "doc_id long, file string, offset long, size long, part long, start long, n_tokens long"
# Documents encoded at a time, and bytes read at a time.
_GROUP = 256
_READ_BYTES = 4 << 20


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and shifted so that checksums of data that holds checksums stay strong."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return length + struct.pack("<I", masked_crc(length)) + payload + struct.pack("<I", masked_crc(payload))


def unframe(record: bytes) -> bytes:
    """The payload of one framed record; raises ValueError if the record is damaged."""
    length, check = struct.unpack_from("<QI", record)
    payload = record[12:12 + length]
    if masked_crc(record[:8]) != check or len(record) != length + 16 \
            or struct.unpack_from("<I", record, 12 + length)[0] != masked_crc(payload):
        raise ValueError("damaged record")
    return payload


def write_sequences(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encodes ``docs`` (doc_id, text) and writes record files and their index under ``folder``.

    ``tokenizer`` is the content of a tokenizer file; ``end_id`` closes every document.
    """

    def write(batches):
        part = TaskContext.get().partitionId()
        store, base = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(f"{base}/records")
        name = f"records/part-{part:06d}-{uuid.uuid4().hex}.rec"
        encoding = encoder(tokenizer)
        width = 2 if max(encoding.tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else 4
        offset = start = 0
        with store.open_output_stream(f"{base}/{name}") as out:
            for batch in batches:
                for at in range(0, batch.num_rows, _GROUP):
                    rows = []
                    group = batch.slice(at, _GROUP)
                    for doc_id, ids in zip(group["doc_id"].to_pylist(), encoding.encode(group["text"].to_pylist())):
                        ids = np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id))
                        record = frame(bytes([width]) + ids.astype(f"<u{width}").tobytes())
                        out.write(record)
                        tokens = len(ids)
                        rows.append((doc_id, name, offset, len(record), part, start, tokens))
                        offset += len(record)
                        start += tokens
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in zip(*rows)],
                        ["doc_id", "file", "offset", "size", "part", "start", "n_tokens"])

    docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id") \
        .mapInArrow(write, _INDEX).write.parquet(f"{folder}/index")


def read_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of ``folder`` as (doc_id, start, ids).

    ``start`` counts the ids of all records before it; ``ids`` holds
    little-endian unsigned 32-bit integers.
    """

    def read(batches):
        store, base = pyarrow.fs.FileSystem.from_uri(folder)
        opened, name, window, window_at = None, None, b"", 0
        for batch in batches:
            for at in range(0, batch.num_rows, _GROUP):
                group, payloads = batch.slice(at, _GROUP), []
                for file, offset, size in zip(*(group[c].to_pylist() for c in ("file", "offset", "size"))):
                    if file != name:
                        opened, name, window = store.open_input_file(f"{base}/{file}"), file, b""
                    if not window_at <= offset <= offset + size <= window_at + len(window):
                        # the last window may be asked for more bytes than the file has left
                        window, window_at = opened.read_at(min(max(size, _READ_BYTES), opened.size() - offset), offset), offset
                    payload = unframe(window[offset - window_at:offset - window_at + size])
                    payloads.append(np.frombuffer(payload, f"<u{payload[0]}", offset=1).astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [group["doc_id"], group["part"], group["start"], pa.array(payloads, pa.binary())],
                    ["doc_id", "part", "start", "ids"])

    index = spark.read.schema(_INDEX).parquet(f"{folder}/index")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("_n")) \
        .select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return index.mapInArrow(read, "doc_id long, part long, start long, ids binary").join(parts, "part") \
        .select("doc_id", (F.col("_before") + F.col("start")).alias("start"), "ids")


from benthica.functions.tasks import ship_with_tasks

ship_with_tasks(__name__)
