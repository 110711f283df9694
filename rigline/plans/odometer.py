"""Odometer jobs: per-position lifetime totals and the carried state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigline.operators import mileage
from rigline.operators import odometer as odo
from rigline.sources.day_table import new_table
from rigline.sources.tables import Tables


def cumulative_odometer(spark: SparkSession, base: str) -> DataFrame:
    return odo.cumulative_odometer(Tables(spark, base).positions)


def odometer_state(spark: SparkSession, base: str) -> DataFrame:
    per_position = odo.cumulative_odometer(Tables(spark, base).positions)
    return odo.odometer_state(per_position)


def daily_mileage(spark: SparkSession, base: str) -> DataFrame:
    """Kilometres per vehicle and day, kept in a table that takes the positions in two batches.

    The later arrivals go in first, so the second batch holds only late readings.
    """
    log, days = new_table(spark, "odometer_readings"), new_table(spark, "mileage_days")
    rows = mileage.readings(Tables(spark, base).positions)
    middle = rows.agg(F.timestamp_micros(F.expr("(unix_micros(min(received_at)) + unix_micros(max(received_at))) div 2")).alias("t"))
    middle = middle.first().t
    for part in (F.col("received_at") > F.lit(middle), F.col("received_at") <= F.lit(middle)):
        mileage.merge_readings(rows.filter(part), log, days)
    return mileage.daily_mileage(days.read())


# Reference SQL (DuckDB dialect) stating what each job returns.

CUMULATIVE_ODOMETER_SQL = """
WITH p AS (
  SELECT vehicle, position_time, coalesce(odometer, 0) AS odometer FROM positions
  QUALIFY row_number() OVER (PARTITION BY vehicle, position_time ORDER BY received_at DESC, odometer DESC) = 1
), s AS (
  SELECT *, coalesce(lag(odometer) OVER (PARTITION BY vehicle ORDER BY position_time), 0) AS prev FROM p
), t AS (
  SELECT *, CASE WHEN odometer >= prev THEN odometer - prev ELSE odometer END AS step FROM s
)
SELECT vehicle, make_timestamp(CAST(trunc(position_time * 1000000) AS BIGINT)) AS position_ts, odometer, step,
  CAST(sum(step) OVER (PARTITION BY vehicle ORDER BY position_time ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total
FROM t
"""

ODOMETER_STATE_SQL = f"""
SELECT vehicle, arg_max(total, position_ts) AS total, arg_max(odometer, position_ts) AS last_reading,
  min(position_ts) AS started_at, max(position_ts) AS last_position_ts
FROM ({CUMULATIVE_ODOMETER_SQL}) GROUP BY vehicle
"""

DAILY_MILEAGE_SQL = f"""
WITH r AS (
  SELECT *, CAST(position_ts AS DATE) AS utc_date,
    coalesce(lag(total) OVER (PARTITION BY vehicle ORDER BY position_ts), total) AS before
  FROM ({CUMULATIVE_ODOMETER_SQL})
)
SELECT vehicle, utc_date, count(*) AS positions, arg_min(odometer, position_ts) AS first_reading,
  arg_max(odometer, position_ts) AS last_reading, (max(total) - arg_min(before, position_ts)) / 10.0 AS km, max(total) / 10.0 AS total_km
FROM r GROUP BY vehicle, utc_date
"""
