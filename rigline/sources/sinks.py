"""Table sinks: idempotent appends, versioned snapshots, the lake and report files.

All writes are plain Spark writes to paths given by the caller.  Jobs that
replace state write a new snapshot version and never overwrite the one they
read, so a failed or repeated run leaves a readable state behind.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT_COLUMN = "snapshot_version"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def append_new(
    spark: SparkSession, batch: DataFrame, target: str, keys: list[str], fmt: str = "parquet", prune_on: str | None = None
) -> DataFrame:
    """Append rows of ``batch`` whose key is not yet in ``target``; the first row per key wins.

    ``batch`` must already hold one row per key (see ``first_arrival``).
    Returns the rows appended.  Replaying a batch appends nothing.  With
    ``prune_on`` (a key column the target is partitioned or sorted by) only the
    stored rows inside the batch's range of that column are read for the
    anti-join, so the check does not grow with the whole target.
    """
    new = batch
    if path_exists(spark, target):
        stored = spark.read.format(fmt).load(target)
        if prune_on is not None:
            lo, hi = batch.agg(F.min(prune_on), F.max(prune_on)).first()
            if lo is None:
                return batch
            stored = stored.filter(F.col(prune_on).between(F.lit(lo), F.lit(hi)))
        stored = stored.select(*[F.col(k).alias(f"_stored_{k}") for k in keys])
        # Null-safe equality: a null in a key column matches a stored null.
        cond = None
        for k in keys:
            c = F.col(k).eqNullSafe(F.col(f"_stored_{k}"))
            cond = c if cond is None else cond & c
        new = batch.join(stored, cond, "left_anti")
    new.write.format(fmt).mode("append").save(target)
    return new


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _numbers(spark: SparkSession, base: str, column: str) -> list[int]:
    """Numbers of the ``column=<n>`` folders under ``base``, in order (one listing, whatever their count)."""
    if not path_exists(spark, base):
        return []
    fs, root = _fs(spark, base)
    names = [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()]
    values = [n.split("=", 1)[1] for n in names if n.startswith(f"{column}=")]
    return sorted(int(v) for v in values if v.isdigit())


def _folder(base: str, column: str, n: int) -> str:
    return f"{base.rstrip('/')}/{column}={n}"


def _is_committed(spark: SparkSession, base: str, column: str, n: int) -> bool:
    """Whether the folder's write finished; a lost executor or a killed job never exposes half of one."""
    return path_exists(spark, f"{_folder(base, column, n)}/_SUCCESS")


def _save_marked(rows: DataFrame, fmt: str, folder: str) -> None:
    """Write a new folder and mark it as finished, also where the session is set to write no ``_SUCCESS`` files."""
    rows.write.format(fmt).mode("errorifexists").save(folder)
    fs, marker = _fs(rows.sparkSession, f"{folder}/_SUCCESS")
    fs.createNewFile(marker)


def _newest(spark: SparkSession, base: str) -> int | None:
    """The newest committed snapshot version."""
    return next((n for n in reversed(_numbers(spark, base, SNAPSHOT_COLUMN)) if _is_committed(spark, base, SNAPSHOT_COLUMN, n)), None)


def latest_snapshot(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame | None:
    """Rows of the newest committed snapshot version under ``base``, or None when there is none."""
    n = _newest(spark, base)
    return None if n is None else spark.read.format(fmt).load(_folder(base, SNAPSHOT_COLUMN, n))


def write_snapshot(spark: SparkSession, state: DataFrame, base: str, fmt: str = "parquet") -> int:
    """Write ``state`` as the next snapshot version under ``base`` and return the version.

    Earlier versions stay untouched, so ``state`` may be derived from them.
    """
    version = max(_numbers(spark, base, SNAPSHOT_COLUMN), default=0) + 1
    _save_marked(state, fmt, _folder(base, SNAPSHOT_COLUMN, version))
    return version


BATCH_COLUMN, WRITE_COLUMN = "batch_id", "write"


def _committed_write(spark: SparkSession, base: str, n: int) -> str | None:
    """The finished write of a batch: each attempt has a folder of its own, and the first finished one by name counts."""
    folder = _folder(base, BATCH_COLUMN, n)
    if not path_exists(spark, folder):
        return None
    fs, root = _fs(spark, folder)
    writes = sorted(s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory())
    return next((f"{folder}/{w}" for w in writes if path_exists(spark, f"{folder}/{w}/_SUCCESS")), None)


def write_batch(batch: DataFrame, base: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows as the partition ``batch_id`` of an append-only log.

    A batch that was committed before is skipped, and what a failed attempt
    left behind never counts, so at-least-once delivery leaves exactly one copy
    and nothing is ever overwritten or deleted.  Read such a log with
    ``read_log`` or ``read_batches``.
    """
    if _committed_write(batch.sparkSession, base, int(batch_id)) is None:
        target = f"{_folder(base, BATCH_COLUMN, int(batch_id))}/{WRITE_COLUMN}=w{uuid.uuid4().hex}"
        _save_marked(batch, fmt, target)


def read_batches(spark: SparkSession, base: str, after: int = -1, fmt: str = "parquet") -> DataFrame | None:
    """Committed batches of a log with their ``batch_id``, from the first one after ``after``; None if there are none."""
    writes = [_committed_write(spark, base, n) for n in _numbers(spark, base, BATCH_COLUMN) if n > after]
    found = [w for w in writes if w]
    if not found:
        return None
    return spark.read.format(fmt).option("basePath", base).load(found).drop(WRITE_COLUMN)


def read_log(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame | None:
    rows = read_batches(spark, base, fmt=fmt)
    return None if rows is None else rows.drop(BATCH_COLUMN)


COMPACTED_THROUGH = "through_batch"


def _snapshot_and_newer(spark: SparkSession, log_base: str, snapshot_base: str, fmt: str):
    """The newest compacted snapshot, the last batch in it, and the batches logged after that one."""
    snap = latest_snapshot(spark, snapshot_base, fmt)
    through = None if snap is None else snap.agg(F.max(COMPACTED_THROUGH)).first()[0]
    through = -1 if through is None else through
    return None if snap is None else snap.drop(COMPACTED_THROUGH), read_batches(spark, log_base, through, fmt)


def compact_log(spark: SparkSession, log_base: str, snapshot_base: str, merge, fmt: str = "parquet") -> int | None:
    """Merge the newest snapshot with the batches logged after it into a new version; None if there are none.

    ``merge`` combines any number of rows per key into one (the same
    aggregates the stream uses).  Batches that a snapshot covers are not read again.
    """
    through = next((n for n in reversed(_numbers(spark, log_base, BATCH_COLUMN)) if _committed_write(spark, log_base, n)), None)
    snap, newer = _snapshot_and_newer(spark, log_base, snapshot_base, fmt)
    if through is None or newer is None:
        return None
    newer = newer.filter(F.col(BATCH_COLUMN) <= through).drop(BATCH_COLUMN)
    merged = merge(newer if snap is None else snap.unionByName(newer))
    return write_snapshot(spark, merged.withColumn(COMPACTED_THROUGH, F.lit(through)), snapshot_base, fmt)


def read_merged(spark: SparkSession, log_base: str, snapshot_base: str, merge, fmt: str = "parquet") -> DataFrame:
    """Current state: the newest compacted snapshot merged with the batches logged after it."""
    snap, newer = _snapshot_and_newer(spark, log_base, snapshot_base, fmt)
    if newer is None:
        return merge(snap)
    newer = newer.drop(BATCH_COLUMN)
    return merge(newer if snap is None else snap.unionByName(newer))


def write_lake(positions: DataFrame, path: str, max_records_per_file: int = 1_000_000) -> None:
    """Append landed positions partitioned by local date and zone label; a busy date and zone is split over tasks."""
    (
        positions.hint("rebalance", "local_date", "zone_label")
        .write.mode("append")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("local_date", "zone_label")
        .parquet(path)
    )


def write_table(df: DataFrame, path: str, mode: str = "append", fmt: str = "parquet", partition_by=None) -> None:
    """Append to ``path`` (``mode='errorifexists'`` for a run's own new output); never overwrites."""
    if mode not in ("append", "errorifexists"):
        raise ValueError("tables are appended or written fresh; replace state with write_snapshot")
    w = df.write.format(fmt).mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def write_report(
    df: DataFrame,
    path: str,
    fmt: str = "xml",
    row_tag: str = "row",
    root_tag: str = "rows",
    gzip: bool = False,
    max_files: int = 10,
    sort_by: list[str] | None = None,
) -> None:
    """Write a nested report as XML (row and root tags) or JSON lines in at most ``max_files`` files.

    ``repartition`` (not ``coalesce``) bounds the file count, so the report
    itself is still computed with full parallelism; ``sort_by`` orders rows
    inside each file.  ``path`` must not exist yet: an export never replaces
    an earlier one.
    """
    out = df.repartition(max_files)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    w = out.write.mode("errorifexists")
    if gzip:
        w = w.option("compression", "gzip")
    if fmt == "xml":
        w.format("xml").option("rowTag", row_tag).option("rootTag", root_tag).save(path)
    elif fmt == "json":
        w.json(path)
    else:
        raise ValueError(f"unknown report format {fmt!r}")
