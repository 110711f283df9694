"""Stream jobs run to completion over a data folder's broker file (for backfills and checks)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rigline.functions import kernels
from rigline.sources.tables import Tables
from rigline.streaming import jobs


def stream_tyre_readings(spark: SparkSession, base: str) -> DataFrame:
    """The tyre-reading stream over the whole broker table; result read back from its target."""
    out = jobs.run_to_completion(spark, "tyre-readings", jobs.start_tyre_readings, base)
    return jobs.tyre_readings(spark, out)


def stream_position_facts(spark: SparkSession, base: str) -> DataFrame:
    out = jobs.run_to_completion(spark, "position-facts", jobs.start_position_facts, base)
    return jobs.stored_facts(spark, out)


def stream_sensor_health(spark: SparkSession, base: str) -> DataFrame:
    out = jobs.run_to_completion(spark, "sensor-health", jobs.start_sensor_health, base)
    return jobs.sensor_health_state(spark, out)


def stream_heartbeat_events(spark: SparkSession, base: str) -> DataFrame:
    out = jobs.run_to_completion(spark, "heartbeats", jobs.start_heartbeats, base)
    return spark.read.parquet(out).select("message_id", "ro_name", "event_time", "arrival_date")


def stream_tyre_snapshots(spark: SparkSession, base: str) -> DataFrame:
    out = jobs.run_to_completion(spark, "tyre-snapshots", jobs.start_tyre_snapshots, base)
    return spark.read.schema("key string, value string").json(out)


def stream_brake_scores(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    dimensions = lambda: (Tables(spark, base).entitlements, Tables(spark, base).vehicle_versions)
    out = jobs.run_to_completion(spark, "brake-scores", jobs.start_brake_scores, base, "br*_messages*.parquet", dimensions=dimensions)
    scores = jobs.brake_scores(spark, out, t.vehicle_versions)
    return spark.createDataFrame([], f"{kernels.SCORE_SCHEMA}, flag_change_load int") if scores is None else scores
