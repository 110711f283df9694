"""Stored trips after late arrivals against a run over all positions known at that time."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rigline.operators import trips
from rigline.operators.stored_trips import SHOWN, update_trips
from rigline.sources.day_table import new_table
from tests.compare import spark_rows


def whole_run(positions, until):
    """Trips by their key from all positions received up to ``until``."""
    rows = trips.trip_summary(trips.segment_trips(positions.filter(F.col("received_at") <= F.lit(until).cast("timestamp"))))
    return {(r.vehicle, r.trip_begin_ts): tuple(r[c] for c in SHOWN) for r in rows.select(*trips.TRIP_KEY, *SHOWN).collect()}


def test_daily_updates_equal_a_whole_run(spark, sf01):
    """Also where late positions change whether a vehicle was moving at midnight."""
    positions = spark.read.parquet(f"{sf01}/positions.parquet").filter("vehicle % 3 = 0")
    stored, since = new_table(spark, "trips"), None
    for until in (datetime(2024, 3, 9), datetime(2024, 3, 9, 12), datetime(2024, 3, 10), datetime(2024, 4, 1)):
        update_trips(positions, stored, since, until)
        since = until
    found = trips.trip_summary(stored.read()).select(*trips.TRIP_KEY, *SHOWN).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in found} == whole_run(positions, since)
    assert update_trips(positions, stored, since - timedelta(days=25), since).count() == 0


MINUTE = 60
MIDNIGHT = 1709683200  # 2024-03-06


@pytest.fixture(scope="module")
def night_drive(spark, sf01):
    """A made-up vehicle that drives through two midnights; its last position before the first one arrives late."""
    template = spark.read.parquet(f"{sf01}/positions.parquet").filter("diag.content.power_source").limit(1)
    times = [MIDNIGHT - 60 * MINUTE + 20 * MINUTE * i for i in range(80)]
    moments = spark.createDataFrame([(float(t), i == 0) for i, t in enumerate(times)], "at double, starts boolean")
    late = F.col("at").between(MIDNIGHT - 45 * MINUTE, MIDNIGHT - 1)
    content = F.col("diag.content").withField("vehicle_motion", F.lit(3)).withField("gnss_distance", F.lit(0).cast("long"))
    header = F.col("diag.header").withField("payload_cause", F.when(F.col("starts"), 4).otherwise(1))
    return template.crossJoin(moments).select(
        *[c for c in template.columns if c not in ("diag", "position_time", "received_at", "odometer")],
        F.col("at").alias("position_time"),
        F.when(late, F.timestamp_seconds(F.lit(MIDNIGHT + 90000))).otherwise(F.timestamp_seconds("at")).alias("received_at"),
        (F.col("at") / 60).cast("long").alias("odometer"),
        F.col("diag").withField("header", header).withField("content", content).alias("diag"),
    )


def test_changes_move_on_over_midnights(spark, night_drive):
    stored, since = new_table(spark, "trips"), datetime(2024, 3, 7, 0, 50)
    update_trips(night_drive, stored, None, since)
    assert trips.trip_summary(stored.read()).count() == 1  # the gap before midnight ends the trip
    changes = update_trips(night_drive, stored, since, datetime(2024, 3, 8))
    assert {r.trip_begin_ts.day for r in changes.collect()} == {5, 6, 7}
    found = trips.trip_summary(stored.read()).select(*trips.TRIP_KEY, *SHOWN).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in found} == whole_run(night_drive, datetime(2024, 3, 8))
    assert len(found) == 3


def test_days_without_changes_are_not_written(spark, sf01):
    positions = spark.read.parquet(f"{sf01}/positions.parquet").filter("vehicle % 5 = 0")
    stored = new_table(spark, "trips")
    update_trips(positions, stored, None, "2024-03-12 00:00:00")
    files = len(spark.table(stored.name).inputFiles())
    update_trips(positions, stored, "2024-03-05 00:00:00", "2024-03-12 00:00:00")
    spark.catalog.refreshTable(stored.name)
    assert len(spark.table(stored.name).inputFiles()) == files
    assert spark_rows(stored.read().select("vehicle").distinct())
