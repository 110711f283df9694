"""What partner reports need to know of the past, kept up to date by each day's arrivals.

Reports on a window read the stored trips of its days, the odometer total and
the firmware of each vehicle, and only the window's own positions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigline.operators import mileage
from rigline.operators.positions import newest_firmware
from rigline.operators.stored_trips import update_trips
from rigline.session import materialize, shared_folder
from rigline.sources import sinks
from rigline.sources.day_table import DayTable, new_table


@dataclass
class ReportState:
    """``trips``: episodes by day; ``readings`` and ``mileage``: odometers by day; ``firmware_path``: snapshots per vehicle."""

    trips: DayTable
    readings: DayTable
    mileage: DayTable
    firmware_path: str

    def odometers(self) -> DataFrame:
        """Lifetime ``total`` of each vehicle, from one row per vehicle and day."""
        totals = mileage.with_totals(self.mileage.read())
        return totals.groupBy("vehicle").agg(F.max_by("total", "day").alias("total"))

    def firmware(self) -> DataFrame:
        return sinks.latest_snapshot(self.mileage.spark, self.firmware_path).select("vehicle", F.col("newest.firmware").alias("firmware"))


def new_state(spark: SparkSession) -> ReportState:
    tables = [new_table(spark, name) for name in ("trip_days", "odometer_readings", "mileage_days")]
    return ReportState(*tables, f"{shared_folder(spark)}/firmware-{tables[0].name}")


def update_state(positions: DataFrame, state: ReportState, since, until) -> None:
    """Add the positions received after ``since`` (None: all), up to ``until``; a window can run again."""
    update_trips(positions, state.trips, since, until)
    arrived = positions.filter(F.col("received_at") <= F.lit(until).cast("timestamp"))
    if since is not None:
        arrived = arrived.filter(F.col("received_at") > F.lit(since).cast("timestamp"))
    mileage.merge_readings(mileage.readings(arrived), state.readings, state.mileage)
    firmware = newest_firmware(arrived)
    stored = sinks.latest_snapshot(positions.sparkSession, state.firmware_path)
    if stored is not None:
        firmware = stored.unionByName(firmware).groupBy("vehicle").agg(F.max("newest").alias("newest"))
    sinks.write_snapshot(positions.sparkSession, materialize(firmware), state.firmware_path)
