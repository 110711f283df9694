"""Training-corpus pipeline: from raw documents to packed token sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents that it
keeps, with their columns; the last one returns the packed pieces.  ``run``
writes what a stage returns as Parquet and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigline.llm.decontamination import find_leaks
from rigline.llm.near_duplicates import near_duplicate_groups
from rigline.llm.packing import pack_documents
from rigline.llm.repeated_passages import remove_repeats
from rigline.llm.shared import stored
from rigline.llm.source_quality import judge_documents
from rigline.llm.tokens import tokenizer_file
from rigline.sources.tables import read_table


def without(docs: DataFrame, named: DataFrame, how: str = "left_anti") -> DataFrame:
    """``docs`` but those that ``named`` (doc_id, text_key) lists, or only those with ``left_semi``; a missing id counts as one."""
    named = named.select(F.col("doc_id").alias("named_id"), F.col("text_key").alias("named_text")).distinct()
    same = docs["doc_id"].eqNullSafe(named["named_id"]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == named["named_text"])
    return docs.join(named, same, how)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return without(docs, judge_documents(docs).filter(~F.col("kept")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by similarities of 0.8 or more, and one row of those that repeat its id and text."""
    groups = near_duplicate_groups(docs, percent=80)
    stays = F.col("kept") & (F.col("text_key") == F.col("component_text"))
    rows = groups.filter(stays & (F.col("n_shingles") > 0)).groupBy("doc_id", "text_key").count()
    repeated = stored(rows.filter("count > 1").drop("count"), "repeated-rows")
    once = without(docs, groups.filter(~stays).select("doc_id", "text_key").union(repeated))
    return once.union(without(docs, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that earlier ones hold."""
    cut = remove_repeats(docs)
    places = cut.columns[-1]
    n_chars = F.when(F.size(places) > 0, F.length("text")).otherwise(F.col("n_chars")).alias("n_chars")
    return cut.select(*[n_chars if c == "n_chars" else c for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without(docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
