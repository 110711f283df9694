"""Storage and numbering helpers of the corpus operators."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


# Stands for a null id inside pandas code, where a null would turn all ids of a batch into floats.
NO_ID = -(1 << 63)
# Bits of one value of Spark's bitmap aggregate.
BITMAP_BITS = 32768


def plain_id(name: str) -> Column:
    return F.coalesce(F.col(name).cast("long"), F.lit(NO_ID)).alias(name)


def id_or_null(name: str) -> Column:
    return F.when(F.col(name) != NO_ID, F.col(name)).alias(name)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or with underscores after it if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, also set for ``DataFrame.checkpoint()``.

    A local session without that setting gets a temporary folder; a cluster
    without it is refused, since its machines share no local disk.
    """
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
        base = tempfile.mkdtemp(prefix="rigline-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(base)
    return base.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder name below the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, so that later steps never recompute it."""
    path = work_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def maybe_among(rows: DataFrame, key: Column, wanted: DataFrame, wanted_key: Column) -> DataFrame:
    """``rows`` without most of those whose 64-bit ``key`` no row of ``wanted`` has; none that one has is lost.

    For a join of long rows with few short ones: what goes here need not be
    shuffled.  Each wanted key sets one of at least 16 bits a key, so that a row
    too many stays in one of 16 cases, and 2 bytes a key are broadcast.
    ``wanted`` is read twice and should be stored.
    """
    blocks = 1 + wanted.count() * 16 // BITMAP_BITS
    place = lambda k: F.pmod(k, F.lit(blocks * BITMAP_BITS))
    block, bits = free_name(rows, "bitmap_block"), free_name(rows, "bitmap_bits")
    bitmaps = wanted.select(place(wanted_key).alias("place")).groupBy(F.floor(F.col("place") / BITMAP_BITS).alias(block))
    bitmaps = bitmaps.agg(F.bitmap_construct_agg(F.col("place") % BITMAP_BITS).alias(bits))
    at = place(key) % BITMAP_BITS
    byte = F.conv(F.hex(F.substring(bits, (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        rows.withColumn(block, F.floor(place(key) / BITMAP_BITS))
        .join(F.broadcast(bitmaps), block)
        .filter(F.getbit(byte, (at % 8).cast("int")) == 1)
        .drop(block, bits)
    )


def numbered_within(df: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... without gaps inside each ``group``.

    A group of any size is spread over buckets by the hash of the ``order``
    columns; rows are numbered inside their bucket and shifted by the rows of
    the buckets before it, so no task has to hold a whole group.  ``df`` is
    read twice and should be stored.
    """
    buckets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket, before = f"{name}_bucket", f"{name}_before"
    dealt = df.withColumn(bucket, F.pmod(F.xxhash64(*order), F.lit(buckets)))
    earlier = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        dealt.groupBy(*group, bucket)
        .count()
        .select(*group, bucket, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(before))
    )
    inside = Window.partitionBy(*group, bucket).orderBy(*order)
    return (
        dealt.withColumn(name, F.row_number().over(inside) - 1)
        .join(shifts, [*group, bucket])
        .withColumn(name, F.col(name) + F.col(before))
        .drop(bucket, before)
    )


def with_window_hashes(rows: DataFrame, words: str, name: str, power: int = 3) -> DataFrame:
    """Add ``name``: 64-bit hashes of all windows of ``2 ** power`` consecutive ``words``; empty for shorter texts.

    Hashes of neighbouring windows are combined pairwise, doubling their
    length each time.  Every step is a column of its own: an expression that
    holds another one twice would also compute it twice.
    """
    rows = rows.withColumn(name, F.transform(words, lambda w: F.xxhash64(w)))
    for step in range(power):
        rows = rows.withColumn(name, F.zip_with(name, F.slice(name, 1 + 2**step, 1 << 30), lambda a, b: F.xxhash64(a, b)))
    return rows.withColumn(name, F.slice(name, F.lit(1), F.greatest(F.size(name) - (2**power - 1), F.lit(0))))
