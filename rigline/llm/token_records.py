"""Token ids in length-delimited binary record files with a separate offset index.

A file is a row of records, each framed as

    length    unsigned 64-bit, bytes of the payload
    check     unsigned 32-bit, masked CRC-32 of the length field
    payload   document id (signed 64-bit, the smallest value for none), width of an id (1 byte), ids
    check     unsigned 32-bit, masked CRC-32 of the payload

All numbers are little-endian.  Checksums are masked (rotated and shifted by a
constant), so that the checksum of data that holds checksums stays useful.
The index is a Parquet table of one row per record; a shuffled reader seeks to
``position`` and reads ``record_bytes``.  Only files named in the index count:
each task attempt writes a file of its own, and Spark commits the index rows
of one attempt, so lost executors and repeated tasks leave no wrong data.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigline.llm.shared import id_or_null, plain_id
from rigline.llm.tokens import encoder

HEAD = struct.Struct("<QI")
CHECK = struct.Struct("<I")
OWNER = "<qB"
INDEX = "file string, file_number int, position long, record_bytes long, doc_id long, n_tokens long"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return length + CHECK.pack(masked_crc(length)) + payload + CHECK.pack(masked_crc(payload))


def read_frames(source: BinaryIO) -> Iterator[bytes]:
    """Payloads of a record file in order; damaged or cut records raise ValueError."""
    while head := source.read(HEAD.size):
        if len(head) < HEAD.size or masked_crc(head[:8]) != HEAD.unpack(head)[1]:
            raise ValueError("damaged record length")
        size = HEAD.unpack(head)[0]
        body = source.read(size + CHECK.size)
        if len(body) < size + CHECK.size or masked_crc(body[:size]) != CHECK.unpack(body[size:])[0]:
            raise ValueError("damaged record payload")
        yield body[:size]


def write_token_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write them in ascending doc_id order; returns the index.

    Every text is encoded whole and followed by ``end_id``; a null text counts
    as empty and a null doc_id comes first.  Repeated rows give repeated
    records, an empty table gives no file and an empty index.
    """

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        number = TaskContext.get().partitionId()
        store, base = fs.FileSystem.from_uri(folder)
        name = f"tokens-{number:06d}-{uuid.uuid4().hex}.bin"
        out, position, end = None, 0, struct.pack("<I", end_id)
        for rows in frames:
            if out is None:
                store.create_dir(base, recursive=True)
                out = store.open_output_stream(f"{base}/{name}")
            for start in range(0, len(rows), 500):
                part = rows.iloc[start : start + 500]
                index = []
                for doc_id, ids in zip(part.doc_id, encoder(tokenizer).encode(part.text.tolist()), strict=True):
                    ids = np.frombuffer(ids + end, dtype="<u4")
                    width = 2 if ids.max() < 1 << 16 else 4
                    record = frame(struct.pack(OWNER, doc_id, width) + ids.astype(f"<u{width}").tobytes())
                    out.write(record)
                    index.append((f"{folder}/{name}", number, position, len(record), doc_id, len(ids)))
                    position += len(record)
                yield pd.DataFrame(index, columns=["file", "file_number", "position", "record_bytes", "doc_id", "n_tokens"])
        if out is not None:
            out.close()

    rows = (
        docs.select(plain_id("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    rows.mapInPandas(write, INDEX).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def read_token_records(spark: SparkSession, index: DataFrame) -> DataFrame:
    """Documents of the indexed files: file_number, doc_id, first (ids before it in its file), ids (unsigned 32-bit)."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        for files in frames:
            for file, number in zip(files.file, files.file_number, strict=True):
                store, path = fs.FileSystem.from_uri(file)
                first, rows = 0, []
                with store.open_input_stream(path, buffer_size=1 << 20) as source:
                    for payload in read_frames(source):
                        doc_id, width = struct.unpack_from(OWNER, payload)
                        ids = np.frombuffer(payload, dtype=f"<u{width}", offset=struct.calcsize(OWNER))
                        rows.append((number, doc_id, first, ids.astype("<u4").tobytes()))
                        first += len(ids)
                        if len(rows) == 500:
                            yield pd.DataFrame(rows, columns=["file_number", "doc_id", "first", "ids"])
                            rows = []
                yield pd.DataFrame(rows, columns=["file_number", "doc_id", "first", "ids"])

    files = index.select("file", "file_number").distinct()
    return (
        files.repartition(max(1, files.count()), "file")
        .mapInPandas(read, "file_number int, doc_id long, first long, ids binary")
        .withColumn("doc_id", id_or_null("doc_id"))
    )
