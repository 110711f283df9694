"""Ordered numbering and bounded overlapping chunks for per-key sequences.

Per-key row numbers and count-based sliding windows normally need one task
per key.  These helpers keep every task bounded: numbering is done per
(key, bucket) plus a small carried offset table, and sliding windows run
over chunks of a fixed number of rows that overlap by the window length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def sequence_numbers(df: DataFrame, key: str, order: list, bucket, name: str = "seq") -> DataFrame:
    """Number rows 1, 2, ... per ``key`` in ``order``.

    ``bucket`` must be monotone in ``order`` (e.g. the day of the first order
    column); rows are numbered inside (key, bucket) and shifted by the row
    count of the key's earlier buckets.
    """
    # Repartition on both keys explicitly: an existing partitioning on ``key``
    # alone would also satisfy the window and put a hot key in one task.
    df = df.withColumn("_bucket", bucket).repartition(key, "_bucket")
    inner = Window.partitionBy(key, "_bucket").orderBy(*order)
    df = df.withColumn("_rn", F.row_number().over(inner))
    counts = df.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    return (
        df.join(counts, [key, "_bucket"])
        .withColumn(name, (F.col("_offset") + F.col("_rn")).cast("int"))
        .drop("_bucket", "_rn", "_offset")
    )


def overlapping_chunks(df: DataFrame, seq: str = "seq", size: int = 4096, overlap: int = 199) -> DataFrame:
    """Assign rows to chunks of ``size`` rows by ``seq``; rows within ``overlap`` of a
    chunk's end are copied into the next chunk too.

    Adds ``chunk`` and ``own`` (true in the row's home chunk).  A window of
    ``overlap + 1`` rows ending at any own row lies entirely inside its chunk.
    The result is hash-partitioned on (vehicle, chunk), so the chunks of one
    vehicle are spread over tasks.
    """
    if overlap >= size:
        raise ValueError("overlap must be smaller than the chunk size")
    home = F.floor((F.col(seq) - 1) / size).cast("int")
    tail = (F.col(seq) - 1) % size >= size - overlap
    chunks = F.when(tail, F.array(F.struct(home.alias("c"), F.lit(True).alias("o")), F.struct((home + 1).alias("c"), F.lit(False).alias("o")))).otherwise(
        F.array(F.struct(home.alias("c"), F.lit(True).alias("o")))
    )
    return (
        df.withColumn("_ch", F.explode(chunks))
        .withColumn("chunk", F.col("_ch.c"))
        .withColumn("own", F.col("_ch.o"))
        .drop("_ch")
        .repartition("vehicle", "chunk")
    )
