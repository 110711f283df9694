"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Each batch of changes is reduced to additive deltas and written once to a log
below the store.  Totals are sums over the log, so inserts, deletes and revised
counts cost only the changed documents.  A batch that is sent again changes
nothing: of a batch's complete writes, the first by name counts.
"""

from __future__ import annotations

import uuid
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigline.llm.tokens import encoder

KEYS = ["source", "lang", "tokenizer"]
DELTAS = "source string, lang string, tokenizer string, documents long, tokens long"


def token_deltas(changes: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """Additive totals of ``changes`` (source, lang, text, sign).

    ``sign`` is 1 for a document that arrives and -1 for one that leaves; a
    revised document is both, with its old and its new text.  Null texts hold
    no tokens, and null sources and languages have totals of their own.
    """

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([len(ids) // 4 for ids in encoder(tokenizer).encode(texts.tolist())], dtype="int64")

    return (
        changes.select("source", "lang", F.col("sign").cast("long").alias("sign"), count(F.coalesce("text", F.lit(""))).alias("n"))
        .groupBy("source", "lang", F.lit(version).alias("tokenizer"))
        .agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("n")).alias("tokens"))
    )


def _committed(spark: SparkSession, store: str) -> dict[str, str]:
    """Folder of the write that counts, by batch."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{store}/batch=*/write=*/_SUCCESS")
    found = defaultdict(list)
    for status in pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []:
        write = status.getPath().getParent()
        found[write.getParent().getName()].append(write.toString())
    return {batch: min(writes) for batch, writes in found.items()}


def commit_batch(deltas: DataFrame, store: str, batch: int) -> bool:
    """Add the deltas of ``batch`` to ``store``; False if the batch was there already."""
    if f"batch={batch}" in _committed(deltas.sparkSession, store):
        return False
    deltas.write.parquet(f"{store}/batch={batch}/write={uuid.uuid4().hex}")
    return True


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """Current documents and tokens by source, lang and tokenizer; totals that fell back to nothing are left out."""
    folders = list(_committed(spark, store).values())
    log = spark.read.schema(DELTAS).parquet(*folders) if folders else spark.createDataFrame([], DELTAS)
    totals = log.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.filter((F.col("documents") != 0) | (F.col("tokens") != 0))
