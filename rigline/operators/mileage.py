"""Mileage per vehicle and day from odometer readings that may arrive in any order.

A day is summed up by its first and last reading and the distance between its
readings.  None of these depends on other days, so a late reading changes only
its own day; distances between days and running totals follow from the
summaries when they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigline.functions.time import epoch_to_ts
from rigline.operators.positions import latest_arrival
from rigline.session import materialize
from rigline.sources.day_table import KEY, DayTable

READING = [*KEY, "position_time", "received_at", "odometer"]


def gained(reading, previous):
    """Distance between two readings; one that fell means a device that started anew."""
    return F.when(reading >= previous, reading - previous).otherwise(reading)


def readings(positions: DataFrame) -> DataFrame:
    """The odometer reading of each position with its UTC day; null counts as 0."""
    day = F.to_date(epoch_to_ts(F.col("position_time")))
    odometer = F.coalesce("odometer", F.lit(0).cast("bigint"))
    return positions.select("vehicle", day.alias("day"), "position_time", "received_at", odometer.alias("odometer"))


def day_summaries(rows: DataFrame) -> DataFrame:
    """Per vehicle and day: positions, first and last reading, and the distance between its readings.

    Of copies of a position the latest-received one counts, then the greatest reading.
    """
    rows = latest_arrival(rows, keys=[*KEY, "position_time"], tiebreak=F.col("odometer")).repartition(*KEY)
    previous = F.lag("odometer").over(Window.partitionBy(*KEY).orderBy("position_time"))
    rows = rows.withColumn("step", F.when(previous.isNotNull(), gained(F.col("odometer"), previous)))
    return rows.groupBy(*KEY).agg(
        F.count("*").alias("positions"),
        F.min_by("odometer", "position_time").alias("first_reading"),
        F.max_by("odometer", "position_time").alias("last_reading"),
        F.coalesce(F.sum("step"), F.lit(0)).alias("inside"),
    )


def merge_readings(batch: DataFrame, log: DayTable, days: DayTable) -> None:
    """Merge a batch of ``readings`` into the stored days.

    ``log`` keeps all readings by day and ``days`` the newest summary of each
    vehicle-day.  Only the vehicle-days of the batch are read and written;
    batches can come in any order and more than once.
    """
    batch = materialize(batch.select(*READING).distinct())
    first, last = batch.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return
    log.write(batch)
    touched = batch.select(*KEY).distinct()
    days.write(day_summaries(log.read(first, last, every_run=True).join(touched, KEY, "left_semi")))


def with_totals(days: DataFrame) -> DataFrame:
    """Add to ``day_summaries`` the distance since the day before (null on the first one) and the vehicle's running total."""
    by_day = Window.partitionBy("vehicle").orderBy("day")  # one row per day
    previous = F.lag("last_reading").over(by_day)
    days = days.withColumn("between", F.when(previous.isNotNull(), gained(F.col("first_reading"), previous)))
    driven = F.col("inside") + F.coalesce("between", "first_reading")
    return days.withColumn("total", F.sum(driven).over(by_day.rowsBetween(Window.unboundedPreceding, 0)))


def daily_mileage(days: DataFrame) -> DataFrame:
    """Kilometres per vehicle and day from ``day_summaries``, and the vehicle's total up to then.

    Distance gained between two days belongs to the later one; the reading that
    a vehicle starts with counts in its total only.
    """
    km = F.col("inside") + F.coalesce("between", F.lit(0))
    return with_totals(days).select(
        "vehicle",
        F.col("day").alias("utc_date"),
        "positions",
        "first_reading",
        "last_reading",
        (km / 10).alias("km"),
        (F.col("total") / 10).alias("total_km"),
    )
