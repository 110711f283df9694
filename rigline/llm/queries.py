"""Corpus jobs over a data folder: each applies one operator to a whole table with production settings.

``tokenizer`` is the path of a tokenizer file and defaults to the byte-level
one in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigline.llm.decontamination import find_leaks
from rigline.llm.html_text import extract_text
from rigline.llm.merkle import build_manifest, prove, row_digest
from rigline.llm.near_duplicates import near_duplicate_groups
from rigline.llm.packing import assign_sequences, cut_documents
from rigline.llm.personal_data import KINDS, find_personal_data, written
from rigline.llm.repeated_passages import remove_repeats
from rigline.llm.shards import assign_shards
from rigline.llm.shared import stored, work_folder
from rigline.llm.source_quality import judge_documents
from rigline.llm.token_alignment import alignment_counts
from rigline.llm.token_records import read_token_records, write_token_records
from rigline.llm.token_rollups import commit_batch, token_deltas, token_totals
from rigline.llm.tokens import tokenizer_file
from rigline.llm.warc import read_archives, write_archives
from rigline.sources.tables import read_table


def remove_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the passages that earlier documents hold, and the places of the cuts."""
    return remove_repeats(read_table(spark, base, "documents").select("doc_id", "text"))


def token_totals_by_source(spark: SparkSession, batches: list[DataFrame], tokenizer: str | None = None) -> DataFrame:
    """Token totals by source and language after ``batches`` of changes (source, lang, text, sign), committed one by one."""
    tokenizer, store = tokenizer or tokenizer_file(), work_folder(spark, "token-totals")
    for number, changes in enumerate(batches):
        commit_batch(token_deltas(changes, tokenizer, "byte_bpe_50k"), store, number)
    return token_totals(spark, store)


def token_record_digests(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token records, read the files back and digest each document's ids."""
    index = write_token_records(read_table(spark, base, "documents"), work_folder(spark, "token-records"), tokenizer or tokenizer_file())
    earlier = Window.orderBy("file_number").rowsBetween(Window.unboundedPreceding, -1)  # over one row per file
    shifts = index.groupBy("file_number").agg(F.sum("n_tokens").alias("n"))
    shifts = shifts.select("file_number", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    records = read_token_records(spark, index).select(
        "file_number", "doc_id", "first", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    return records.join(shifts, "file_number").select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32"
    )


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold benchmark items, also re-parameterised ones."""
    return find_leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Rule counts and verdict of every document, with the verdict on its source."""
    return judge_documents(read_table(spark, base, "documents")).drop("source", "text_key")


def packed_pieces(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a digest of its ids."""
    pieces = cut_documents(read_table(spark, base, "documents"), tokenizer or tokenizer_file())
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return assign_sequences(stored(digests, "token-pieces"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(read_table(spark, base, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_shards(spark: SparkSession, base: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document by its id, and its shard after one more is added."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, base, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law")
    )
    return assign_shards(stored(docs, "document-sizes"), "doc_id", shards)


def document_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, base, "documents")).drop("text_key", "component_text")


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write every page to web archives, read them back and list the records."""
    files = write_archives(read_table(spark, base, "pages"), work_folder(spark, "web-archives"))
    return read_archives(spark, files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def tokenizer_alignment(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """How the byte-level and the piece tokenizer in ``folder`` align on every document."""
    paths = (tokenizer_file(name, folder) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment_counts(read_table(spark, base, "documents"), *paths)


def document_proofs(docs: DataFrame) -> DataFrame:
    """Merkle manifest of ``docs``, and a check that finds documents whose length isn't the one in ``claimed_chars``."""
    fields = [F.col(c) for c in ("doc_id", "source", "lang")]
    digests = docs.select(
        "doc_id",
        "lang",
        row_digest(*fields, F.col("n_chars"), F.col("text")).alias("leaf"),
        row_digest(*fields, F.col("claimed_chars"), F.col("text")).alias("claimed"),
    )
    manifest = build_manifest(digests, "lang", "doc_id")
    return prove(manifest, manifest.leaves).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the values' places, and all spans."""
    found = find_personal_data(read_table(spark, base, "documents"))
    kinds = F.col("values.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS[:-1])]
    return found.select("doc_id", *counts, F.sha2(written("values"), 256).alias("base_sha256"), written("spans").alias("spans"))
