"""The position lake: landing JSON files and windowed scans that prune partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigline import schemas as S
from rigline.sources import broker

# Partition padding around a window of event times: local dates can differ from UTC by a day.
EVENT_PAD_DAYS = 1


def read_positions_json(spark: SparkSession, paths) -> DataFrame:
    """Landed message files (one JSON envelope per line) in the lake's nested shape.

    The declared envelope schema is used, never inferred; each file's
    modification time stands for the arrival time; malformed lines are dropped.
    """
    raw = spark.read.schema(S.POSITION_ENVELOPE_COLUMNS).option("mode", "PERMISSIVE").json(paths)
    raw = raw.select(
        F.col("summaryDevice.jsonData").alias("j"),
        F.col("_metadata.file_modification_time").alias("broker_time"),
        F.xxhash64(F.col("_metadata.file_path"), F.to_json(F.col("summaryDevice"))).alias("message_id"),
    ).filter(F.col("j").isNotNull())
    return broker.as_position_rows(raw).drop("message_id", "broker_time")


def stream_positions_json(spark: SparkSession, folder: str) -> DataFrame:
    """Landed message files as a stream: each file is read exactly once across restarts."""
    raw = spark.readStream.schema(S.POSITION_ENVELOPE_COLUMNS).json(folder)
    raw = raw.select(
        F.col("summaryDevice.jsonData").alias("j"),
        F.col("_metadata.file_modification_time").alias("broker_time"),
        F.lit(None).cast("bigint").alias("message_id"),
    ).filter(F.col("j").isNotNull())
    return broker.as_position_rows(raw).drop("message_id", "broker_time")


def scan_window(lake: DataFrame, start, end, by: str = "event", include_start: bool = False) -> DataFrame:
    """Lake rows in the window (start, end] by event time or arrival time.

    Windows of event time add a padded ``local_date`` bound, so that the scan
    prunes partitions.  Messages can arrive any number of days late, so windows
    of arrival time filter on that column alone.
    """
    lo = F.lit(start).cast("timestamp")
    hi = F.lit(end).cast("timestamp")
    if by == "event":
        col = F.col("position_ts")
        date = F.col("local_date")
        lake = lake.filter(date.between(F.date_sub(F.to_date(lo), EVENT_PAD_DAYS), F.date_add(F.to_date(hi), EVENT_PAD_DAYS)))
    elif by == "arrival":
        col = F.col("received_at")
    else:
        raise ValueError(f"unknown window basis {by!r}")
    return lake.filter(((col >= lo) if include_start else (col > lo)) & (col <= hi))
