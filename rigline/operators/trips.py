"""Trip segmentation and the per-trip statistics built on it.

Positions of a vehicle are cut into stop and move episodes by a sequential
rule set (trip start on a motion cause; end on unmotion timeout, GNSS reset,
lack of messages, transport-mode change, safety message or power/bus change).
The rules run per (vehicle, UTC day): rows are hash-partitioned on that key,
sorted, and streamed through a pandas kernel batch by batch, so memory holds
one Arrow batch plus at most one vehicle-day whatever the vehicle's history.  The only state crossing days is
"was the vehicle moving at its last position": each day is segmented for
both answers and a small per-vehicle scan over days picks the right one.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigline.functions import codes, kernels
from rigline.functions.time import epoch_to_ts
from rigline.operators import odometer as odo
from rigline.operators.positions import backfill_firmware, copy_order, latest_arrival
from rigline.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[kernels.__name__])

TRIP_KEY = ["vehicle", "trip_begin_ts"]

_INPUT_SCHEMA = (
    "vehicle bigint, customer bigint, day date, position_time double, cause int, motion int, power_source int, "
    "can_activity int, gnss_distance bigint, latitude double, longitude double, odometer bigint, "
    "prev_time double, prev_odometer bigint"
)
_KERNEL_SCHEMA = (
    _INPUT_SCHEMA
    + ", carry int, stop_move int, episode int, trip_begin double, trip_end double, end_cause string, "
    "begin_latitude double, begin_longitude double, end_latitude double, end_longitude double, trip_motion int, "
    "trip_power_source int, km double, is_last boolean"
)


def position_rows(positions: DataFrame) -> DataFrame:
    """Latest-received copy of each position with its UTC day, odometer reading and the diag fields that the rules read."""
    d = F.col("diag")
    slim = positions.select(
        "vehicle",
        "customer",
        "position_time",
        "received_at",
        "latitude",
        "longitude",
        F.coalesce("odometer", F.lit(0).cast("bigint")).alias("reading"),
        d["header"]["payload_cause"].alias("cause"),
        d["content"]["vehicle_motion"].alias("motion"),
        F.when(d["content"]["power_source"], F.lit(1)).otherwise(F.lit(0)).alias("power_source"),
        d["content"]["can_activity"].alias("can_activity"),
        d["content"]["gnss_distance"].alias("gnss_distance"),
        copy_order().alias("_order"),
    )
    p = latest_arrival(slim, tiebreak=F.col("_order")).withColumn("position_ts", epoch_to_ts(F.col("position_time")))
    return p.select(
        "vehicle", "customer", "position_time", "position_ts", "reading", "cause", "motion", "power_source", "can_activity",
        "gnss_distance", "latitude", "longitude",
    ).withColumn("day", F.to_date("position_ts"))


def trip_input(positions: DataFrame, per_position_odometer: DataFrame) -> DataFrame:
    """The rows of each vehicle-day with the cumulative odometer, and the previous day's last time and odometer."""
    p = position_rows(positions).drop("reading")
    p = p.join(per_position_odometer.select("vehicle", "position_ts", F.col("total").alias("odometer")), ["vehicle", "position_ts"])
    days = p.groupBy("vehicle", "day").agg(
        F.max("position_time").alias("_last_time"), F.max_by("odometer", "position_time").alias("_last_odo")
    )
    w = Window.partitionBy("vehicle").orderBy("day")
    days = days.select(
        "vehicle", "day", F.lag("_last_time").over(w).alias("prev_time"), F.lag("_last_odo").over(w).alias("prev_odometer")
    )
    return p.join(days, ["vehicle", "day"])


def _chosen_carries(labelled: DataFrame, state: DataFrame | None) -> DataFrame:
    """(vehicle, day, carry): which carry-in variant each vehicle-day really had."""
    ends = labelled.filter("is_last").groupBy("vehicle", "day").agg(
        F.max(F.when(F.col("carry").isin(0, kernels.ANY_CARRY), F.col("stop_move"))).alias("end0"),
        F.max(F.when(F.col("carry").isin(1, kernels.ANY_CARRY), F.col("stop_move"))).alias("end1"),
    )
    per_vehicle = ends.groupBy("vehicle").agg(F.array_sort(F.collect_list(F.struct("day", "end0", "end1"))).alias("days"))
    if state is not None:
        per_vehicle = per_vehicle.join(state.select("vehicle", F.col("stop_move").alias("_s0")), "vehicle", "left")
    else:
        per_vehicle = per_vehicle.withColumn("_s0", F.lit(None).cast("int"))
    start = F.struct(
        F.coalesce(F.col("_s0"), F.lit(0)).alias("s"),
        F.array().cast("array<struct<day:date,carry:int>>").alias("out"),
    )
    scan = F.aggregate(
        "days",
        start,
        lambda acc, d: F.struct(
            F.when(acc["s"] == 1, d["end1"]).otherwise(d["end0"]).alias("s"),
            F.array_append(acc["out"], F.struct(d["day"].alias("day"), acc["s"].cast("int").alias("carry"))).alias("out"),
        ),
    )
    chosen = per_vehicle.select("vehicle", F.explode(scan["out"]).alias("c")).select("vehicle", "c.day", "c.carry")
    return chosen.withColumn("carry", F.explode(F.array(F.col("carry"), F.lit(kernels.ANY_CARRY))))


def segment_trips(positions: DataFrame, per_position_odometer: DataFrame | None = None, state: DataFrame | None = None) -> DataFrame:
    """Stop/move labelling of every position (one row per vehicle and position time).

    ``state`` (vehicle, position_ts, odometer, stop_move) is the carried last
    position of an earlier run; its time and odometer seed the first day.
    """
    if per_position_odometer is None:
        per_position_odometer = odo.cumulative_odometer(positions)
    rows = trip_input(positions, per_position_odometer)
    if state is not None:
        s = state.select(
            "vehicle",
            (F.unix_micros("position_ts") / 1e6).alias("_st"),
            F.col("odometer").alias("_so"),
        )
        rows = rows.join(s, "vehicle", "left").withColumn("prev_time", F.coalesce("prev_time", "_st")).withColumn(
            "prev_odometer", F.coalesce("prev_odometer", "_so")
        ).drop("_st", "_so")
    labelled = label_days(rows)
    chosen = _chosen_carries(labelled, state)
    return as_episodes(labelled.join(chosen, ["vehicle", "day", "carry"], "left_semi"))


def label_days(rows: DataFrame, more: list[str] | None = None) -> DataFrame:
    """Both carry variants of every vehicle-day, with the columns ``more`` of the input.

    They are read twice (to resolve the carry chain, then to keep the chosen
    variant); checkpointing runs the kernel once.
    """
    kernel_in = (
        rows.select(*kernels.SEGMENT_INPUT, *(more or []))
        .repartition("vehicle", "day")
        .sortWithinPartitions("vehicle", "day", "position_time")
    )
    types = "".join(f", {c} {rows.schema[c].dataType.simpleString()}" for c in more or [])
    return materialize(kernel_in.mapInPandas(kernels.segment_partition, _KERNEL_SCHEMA + types))


def as_episodes(out: DataFrame, more: list[str] | None = None) -> DataFrame:
    """Labelled positions with times as timestamps and the trip's mode by name."""
    mode = codes.lookup(codes.TRIP_MODES, F.col("trip_motion"), "UNDEFINED")
    return out.select(
        "vehicle",
        "customer",
        "day",
        "position_time",
        epoch_to_ts(F.col("position_time")).alias("position_ts"),
        "cause",
        "motion",
        "power_source",
        "can_activity",
        "gnss_distance",
        "latitude",
        "longitude",
        "odometer",
        "stop_move",
        "episode",
        epoch_to_ts(F.col("trip_begin")).alias("trip_begin_ts"),
        epoch_to_ts(F.col("trip_end")).alias("trip_end_ts"),
        F.when(F.col("stop_move") == 1, mode).alias("trip_mode"),
        "end_cause",
        "begin_latitude",
        "begin_longitude",
        "end_latitude",
        "end_longitude",
        "trip_power_source",
        "km",
        "is_last",
        *(more or []),
    )


def trip_summary(episodes: DataFrame, positions: DataFrame | None = None, firmware: DataFrame | None = None) -> DataFrame:
    """Per trip: bounds, coordinates, mode, end cause, GNSS range, minutes, km and speed.

    ``reported_begin`` is midnight for a trip carried in from the previous day
    (episode 1), the real start otherwise.  With ``positions`` each trip also
    names the newest firmware version that its vehicle reported, which can also
    be given as ``firmware`` (vehicle, firmware).
    """
    moving = episodes.filter(F.col("stop_move") == 1)
    agg = moving.groupBy(*TRIP_KEY).agg(
        F.first("trip_end_ts").alias("trip_end_ts"),
        F.min("episode").alias("episode"),
        F.min("day").alias("day"),
        F.first("trip_mode").alias("trip_mode"),
        F.first("end_cause").alias("end_cause"),
        F.first("begin_latitude").alias("begin_latitude"),
        F.first("begin_longitude").alias("begin_longitude"),
        F.first("end_latitude").alias("end_latitude"),
        F.first("end_longitude").alias("end_longitude"),
        F.min("gnss_distance").alias("begin_gnss_distance"),
        F.max("gnss_distance").alias("end_gnss_distance"),
        F.sum("km").alias("odometer_km"),
        F.count(F.lit(1)).alias("positions"),
    )
    minutes = F.round((F.unix_micros("trip_end_ts") - F.unix_micros("trip_begin_ts")) / 6e7, 2)
    km = F.round((F.col("end_gnss_distance") - F.col("begin_gnss_distance")) / 1000.0, 2)
    hours = F.round(F.col("minutes") / 60, 2)
    out = agg.withColumn("minutes", minutes).withColumn("km", km)
    out = out.withColumn(
        "speed_avg", F.when((hours > 0) & (F.col("km") > 0), F.round(F.col("km") / hours, 2)).otherwise(F.lit(0.0))
    )
    out = out.withColumn(
        "reported_begin_ts", F.when(F.col("episode") == 1, F.col("day").cast("timestamp")).otherwise(F.col("trip_begin_ts"))
    )
    if firmware is None and positions is not None:
        firmware = backfill_firmware(positions)
    if firmware is not None:
        out = out.join(firmware.withColumnRenamed("firmware", "software_version"), "vehicle", "left")
    return out.drop("day")


def stop_move_table(episodes: DataFrame) -> DataFrame:
    """One row per vehicle and position time: stop/move, episode, km and minutes to the next position.

    The first position of a day counts from midnight, the last runs to 23:59:59.
    """
    w = Window.partitionBy("vehicle", "day").orderBy("position_time")
    start = F.col("day").cast("timestamp")
    end = start + F.expr("INTERVAL 23 HOURS 59 MINUTES 59 SECONDS")
    nxt = F.coalesce(F.lead("position_ts").over(w), end)
    first = F.lag("position_ts").over(w).isNull()
    since = F.when(first, start).otherwise(F.col("position_ts"))
    minutes = F.round((F.unix_micros(nxt) - F.unix_micros(since)) / 6e7, 4)
    return episodes.select(
        "vehicle",
        "day",
        "position_ts",
        "stop_move",
        "episode",
        "km",
        "odometer",
        "latitude",
        "longitude",
        minutes.alias("minutes"),
    )


def last_position_state(episodes: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Per vehicle its last position time, odometer and stop/move; idle vehicles carried over."""
    last = episodes.groupBy("vehicle").agg(
        F.max_by(F.struct("position_ts", "odometer", "stop_move"), "position_time").alias("l")
    ).select("vehicle", "l.position_ts", "l.odometer", "l.stop_move")
    if previous is None:
        return last
    kept = previous.join(last.select("vehicle"), "vehicle", "left_anti")
    return kept.select(*last.columns).unionByName(last)
