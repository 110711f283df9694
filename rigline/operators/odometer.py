"""Cumulative odometer: raw readings to a lifetime distance, resets absorbed.

A reading that falls below the previous one is a device reset and counts
whole.  The running sum is computed in two levels so a chatty vehicle never
lands in one task: a window per (vehicle, day) inside the day, and a small
per-day table carrying totals and last readings across days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from rigline.functions.time import epoch_to_ts
from rigline.operators.positions import latest_arrival

STATE_COLUMNS = ["vehicle", "total", "last_reading", "started_at", "last_position_ts"]


def _step(reading, previous):
    return F.when(reading >= previous, reading - previous).otherwise(reading)


def cumulative_odometer(positions: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Per (vehicle, position_ts): odometer, step and running lifetime total.

    ``state`` (vehicle, total, last_reading, ...) seeds each vehicle's first
    previous reading and starting total; without it both are 0.
    """
    p = latest_arrival(
        positions.select("vehicle", "position_time", "received_at", "odometer"), tiebreak=F.col("odometer")
    )
    p = p.select(
        "vehicle",
        "position_time",
        epoch_to_ts(F.col("position_time")).alias("position_ts"),
        F.coalesce(F.col("odometer"), F.lit(0).cast("bigint")).alias("odometer"),
    ).withColumn("day", F.to_date("position_ts"))
    p = p.repartition("vehicle", "day")

    in_day = Window.partitionBy("vehicle", "day").orderBy("position_time")
    p = p.withColumn("_prev", F.lag("odometer").over(in_day))
    p = p.withColumn("_step_in", F.when(F.col("_prev").isNotNull(), _step(F.col("odometer"), F.col("_prev"))))

    days = p.groupBy("vehicle", "day").agg(
        F.sum("_step_in").alias("_sum_in"),
        F.min_by("odometer", "position_time").alias("_first"),
        F.max_by("odometer", "position_time").alias("_last"),
    )
    if state is not None:
        days = days.join(
            state.select("vehicle", F.col("total").alias("_t0"), F.col("last_reading").alias("_r0")), "vehicle", "left"
        )
    else:
        days = days.withColumn("_t0", F.lit(None).cast("bigint")).withColumn("_r0", F.lit(None).cast("bigint"))
    by_day = Window.partitionBy("vehicle").orderBy("day")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.coalesce(F.lag("_last").over(by_day), F.col("_r0"), F.lit(0).cast("bigint"))
    days = days.withColumn("_first_step", _step(F.col("_first"), prev_last))
    days = days.withColumn("_day_total", F.col("_first_step") + F.coalesce(F.col("_sum_in"), F.lit(0)))
    days = days.withColumn(
        "_carry", F.coalesce(F.col("_t0"), F.lit(0)) + F.coalesce(F.sum("_day_total").over(before), F.lit(0))
    ).select("vehicle", "day", "_first_step", "_carry")

    p = p.join(days, ["vehicle", "day"])
    step = F.coalesce(F.col("_step_in"), F.col("_first_step")).cast("bigint")
    p = p.withColumn("step", step)
    running = Window.partitionBy("vehicle", "day").orderBy("position_time").rowsBetween(Window.unboundedPreceding, 0)
    p = p.withColumn("total", (F.col("_carry") + F.sum("step").over(running)).cast("bigint"))
    return p.select("vehicle", "position_ts", "odometer", "step", "total")


def odometer_state(per_position: DataFrame) -> DataFrame:
    """Per vehicle: lifetime total, last reading, first and last position time."""
    return per_position.groupBy("vehicle").agg(
        F.max_by("total", "position_ts").alias("total"),
        F.max_by("odometer", "position_ts").alias("last_reading"),
        F.min("position_ts").alias("started_at"),
        F.max("position_ts").alias("last_position_ts"),
    )


def merge_odometer_state(state: DataFrame, batch_state: DataFrame) -> DataFrame:
    """Vehicles seen in the batch take its total and last reading but keep their start."""
    kept = state.join(batch_state.select("vehicle"), "vehicle", "left_anti")
    updated = batch_state.alias("b").join(state.select("vehicle", "started_at").alias("s"), "vehicle", "left").select(
        "vehicle",
        F.col("b.total"),
        F.col("b.last_reading"),
        F.coalesce(F.col("s.started_at"), F.col("b.started_at")).alias("started_at"),
        F.col("b.last_position_ts"),
    )
    return kept.select(*STATE_COLUMNS).unionByName(updated.select(*STATE_COLUMNS))
