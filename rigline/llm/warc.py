"""Web archives in Zstandard: a file holds a dictionary and one frame per WARC record.

The dictionary lies in a leading skippable frame and is trained by each writer
on the first records of its own file.  Pages with equal payloads are stored
once; the others are revisit records that refer to it.  Each task attempt
writes a file of its own, and only files in the list that Spark commits count.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, islice
from typing import BinaryIO

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigline.llm.shared import NO_ID, id_or_null, plain_id, stored

SKIPPABLE = struct.Struct("<II")
DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 32_768
SAMPLE_RECORDS, SAMPLE_BYTES = 200, 8192
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def record_name(page_id: int) -> str:
    return f"<urn:x-page:{page_id}>"


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if ``refers_to`` names the page that has it."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_name(page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
    }
    if url is not None:
        head["WARC-Target-URI"] = " ".join(url.split())
    if refers_to is None:
        block += payload
    else:
        head |= {"WARC-Refers-To": record_name(refers_to), "WARC-Profile": PROFILE}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def fields(head: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = head.decode("utf-8", "surrogateescape").split("\r\n")
    return first, {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(record: bytes) -> tuple:
    """The columns of ``RECORDS``, NO_ID for no reference; a wrong version, length, end or digest raises ValueError."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, named = fields(head)
    if not version.startswith("WARC/1.") or len(rest) != int(named["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError("damaged record")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    size = int(fields(http)[1]["content-length"])
    digest = base64.b32decode(named["warc-payload-digest"].removeprefix("sha1:")).hex()
    kind, refers_to = named["warc-type"], named.get("warc-refers-to")
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError("damaged payload")
    number = lambda name: int(name.rpartition(":")[2].rstrip(">"))
    return (
        number(named["warc-record-id"]),
        named.get("warc-target-uri"),
        kind,
        number(refers_to) if refers_to else NO_ID,
        digest,
        size,
        payload if kind == "response" else None,
    )


def write_archive(records: Iterator[bytes], out: BinaryIO) -> int:
    """Write records as frames after a dictionary frame; too few or too small records go without a dictionary."""
    first = list(islice(records, SAMPLE_RECORDS))
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:SAMPLE_BYTES] for r in first])
        out.write(SKIPPABLE.pack(DICTIONARY_MAGIC, len(dictionary.as_bytes())) + dictionary.as_bytes())
    except zstandard.ZstdError:
        dictionary = None
    packer, n = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True), 0
    for part in (first, records):
        for record in part:
            out.write(packer.compress(record))
            n += 1
    return n


def read_archive(source: BinaryIO) -> Iterator[bytes]:
    """Records of an archive, one frame at a time; a cut file raises ValueError."""
    data = source.read(SKIPPABLE.size)
    dictionary = None
    if len(data) == SKIPPABLE.size and SKIPPABLE.unpack(data)[0] == DICTIONARY_MAGIC:
        content = source.read(SKIPPABLE.unpack(data)[1])
        if content[:4] == zstandard.FRAME_HEADER:  # the dictionary may be compressed itself
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        dictionary, data = zstandard.ZstdCompressionDict(content), b""
    opener = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data := data or source.read(1 << 20):
        frame, parts = opener.decompressobj(), []
        while not frame.eof:
            if not (data := data or source.read(1 << 20)):
                raise ValueError("cut frame")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else b""
        yield b"".join(parts)


def write_archives(pages: DataFrame, folder: str, min_shared_bytes: int = 1000) -> DataFrame:
    """Write ``pages`` (page_id, url, html) below ``folder`` and return the list of files (file, records).

    Of pages with equal payloads of ``min_shared_bytes`` or more, the one with
    the largest page_id keeps it.  A null html is an empty payload, a null url
    has no header, and a null page_id counts as the smallest one.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = (
        pages.select(plain_id("page_id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
        .withColumn("digest", F.sha1("payload"))
        .withColumn("shared", F.when(F.octet_length("payload") >= min_shared_bytes, F.col("digest")))
    )
    keepers = stored(
        rows.filter("shared is not null").groupBy("shared").agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).filter("n > 1"),
        "shared-payloads",
    ).drop("n")
    rows = (
        rows.join(keepers, "shared", "left")
        .withColumn("refers_to", F.when(F.col("keeper") != F.col("page_id"), F.col("keeper")))
        .select("page_id", "url", "payload", "digest", plain_id("refers_to"))
    )

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        records = (
            warc_record(page_id, url, payload, digest, None if refers_to == NO_ID else refers_to, date)
            for part in frames
            for page_id, url, payload, digest, refers_to in part.itertuples(index=False)
        )
        first = next(records, None)
        if first is None:
            return
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.warc.zst"
        with store.open_output_stream(f"{base}/{name}") as out:
            n = write_archive(chain([first], records), out)
        yield pd.DataFrame({"file": [f"{folder}/{name}"], "records": [n]})

    rows.mapInPandas(write, "file string, records long").write.parquet(f"{folder}/files")
    return pages.sparkSession.read.schema("file string, records long").parquet(f"{folder}/files")


def read_archives(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Records of the listed files with the columns of ``RECORDS``; revisit records have no payload of their own."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        for part in frames:
            for file in part.file:
                store, path = fs.FileSystem.from_uri(file)
                with store.open_input_stream(path) as source:
                    records = map(parse_record, read_archive(source))
                    while some := list(islice(records, 200)):
                        yield pd.DataFrame(some, columns=[c.split()[0] for c in RECORDS.split(", ")])

    return (
        files.select("file")
        .repartition(max(1, files.count()), "file")
        .mapInPandas(read, RECORDS)
        .withColumns({"page_id": id_or_null("page_id"), "refers_to": id_or_null("refers_to")})
    )
