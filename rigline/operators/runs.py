"""Job run log upkeep and export high-water marks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def keep_latest_runs(ledger: DataFrame, k: int = 30) -> DataFrame:
    """The k newest runs per (job, parameters) by run_start, ties kept (rank, not row_number)."""
    w = Window.partitionBy("job", "parameters").orderBy(F.col("run_start").desc())
    return ledger.withColumn("_rank", F.rank().over(w)).filter(F.col("_rank") <= k).drop("_rank")


def next_window_start(ledger: DataFrame) -> DataFrame:
    """Where each (job, parameters) resumes: its newest recorded window end."""
    return ledger.groupBy("job", "parameters").agg(F.max("window_end").alias("next_start"))


def in_window(ts, start, end):
    """Half-open window (start, end]."""
    return (ts > F.lit(start).cast("timestamp")) & (ts <= F.lit(end).cast("timestamp"))


def high_water_mark(exported: DataFrame, time_col: str, default, key: dict) -> DataFrame:
    """Newest exported time, or ``default`` for an empty export, as one row with ``key`` columns."""
    agg = exported.agg(F.max(time_col).alias("_m"))
    cols = [F.lit(v).alias(k) for k, v in key.items()]
    return agg.select(*cols, F.coalesce(F.col("_m"), F.lit(default).cast("timestamp")).alias("high_water_mark"))
