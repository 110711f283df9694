"""Trip segmentation on Spark against a plain walk over each vehicle's positions."""

import os
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from rigline.functions import kernels
from rigline.operators import trips

def lowest_null(*values):
    return tuple((v is not None, v if v is not None else 0) for v in values)


def kept_copies(messages):
    """Of the copies of each position the one received last, then the one with the greatest values."""
    best = {}
    for m in messages:
        h, c = (m.diag.header, m.diag.content) if m.diag else (None, None)
        row = {
            "vehicle": m.vehicle, "t": m.position_time, "reading": m.odometer or 0, "cause": h and h.payload_cause,
            "motion": c and c.vehicle_motion, "power": bool(c and c.power_source), "can": c and c.can_activity, "gnss": c and c.gnss_distance,
        }
        order = (m.received_at, *lowest_null(m.odometer, h and h.payload_cause, c and c.vehicle_motion, c and c.power_source, c and c.gnss_distance, c and c.can_activity, m.latitude, m.longitude))
        key = (m.vehicle, m.position_time)
        if key not in best or order > best[key][0]:
            best[key] = (order, row)
    return [row for _, row in sorted(best.values(), key=lambda x: (x[1]["vehicle"], x[1]["t"]))]


def why_it_ends(row, after, start, unmotion):
    """The first reason for which a trip ends at ``row``, or None; ``after`` is the day's next row."""
    limit = 2700 if start["power"] else 900
    if row["cause"] != 4 and unmotion is not None and row["t"] - unmotion >= 300:
        return kernels.END_UNMOTION
    if after and row["gnss"] and after["gnss"] is not None and row["gnss"] > max(0, after["gnss"]):
        return kernels.END_GNSS
    if after and after["t"] - row["t"] >= limit:
        return kernels.END_LACK
    if not after:
        return kernels.END_LOSS
    if row["motion"] == 4 and start["motion"] in (3, 5):
        return kernels.END_MODE
    if row["cause"] == 11:
        return kernels.END_SAFETY
    both, at_start = ((r["power"], r["can"] == 2) for r in (row, start))
    if {both, at_start} == {(True, True), (False, False)}:
        return kernels.END_POWER
    return None


def walk(rows):
    """(vehicle, time, stop_move, episode, trip begin, trip end, end cause, km) of every position."""
    out = []
    for vehicle, own in groupby(rows, key=lambda r: r["vehicle"]):
        previous = None  # last row of the day before, and whether it was moving
        for _, day in groupby(own, key=lambda r: int(r["t"] // 86400)):
            day = list(day)
            episode, trip, unmotion = 1, None, None
            labels = []
            for i, row in enumerate(day):
                after = day[i + 1] if i + 1 < len(day) else None
                gain = lambda a, b: b["reading"] - a["reading"] if b["reading"] >= a["reading"] else b["reading"]
                km = gain(row, after) / 10 if after else 0.0
                cause = row["cause"]
                if i == 0 and previous and previous[1] and row["t"] - previous[0]["t"] < (2700 if row["power"] else 900):
                    cause = 4
                    km += gain(previous[0], row) / 10
                if trip is None and cause == 4:
                    trip, unmotion = {"start": row}, None
                    episode += i > 0
                moving = trip is not None
                label = {"row": row, "moving": moving, "episode": episode, "trip": trip, "km": km}
                labels.append(label)
                if moving:
                    if cause == 4:
                        unmotion = None
                    ends = why_it_ends(row | {"cause": cause}, after, trip["start"], unmotion)
                    if cause == 5 and unmotion is None:
                        unmotion = row["t"]
                    if ends:
                        trip |= {"end": row["t"], "why": ends}
                        trip = None
                        episode += 1
            previous = (day[-1], labels[-1]["moving"])
            for x in labels:
                trip = x["trip"] or {"start": {"t": None}, "end": None, "why": None}
                out.append((vehicle, x["row"]["t"], int(x["moving"]), x["episode"], trip["start"]["t"], trip["end"], trip["why"], round(x["km"], 1)))
    return out


def moment(seconds):
    return None if seconds is None else datetime(1970, 1, 1) + timedelta(microseconds=int(seconds * 1_000_000))


def test_segmentation_ignores_input_order_and_partitioning(spark, sf01):
    positions = spark.read.parquet(os.path.join(sf01, "positions.parquet"))
    a = trips.segment_trips(positions).select("vehicle", "position_time", "episode", "trip_begin_ts", "end_cause")
    shuffled = positions.repartition(7).orderBy(F.rand(3))
    b = trips.segment_trips(shuffled).select("vehicle", "position_time", "episode", "trip_begin_ts", "end_cause")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_every_end_cause_occurs(spark, sf01):
    positions = spark.read.parquet(os.path.join(sf01, "positions.parquet"))
    causes = {r.end_cause for r in trips.trip_summary(trips.segment_trips(positions)).select("end_cause").distinct().collect()}
    assert causes == {
        kernels.END_UNMOTION, kernels.END_GNSS, kernels.END_LACK, kernels.END_LOSS, kernels.END_MODE,
        kernels.END_SAFETY, kernels.END_POWER,
    }


def test_summary_speed_rules(spark):
    ep = spark.createDataFrame(
        [(1, "2024-01-01 10:00:00", "2024-01-01 11:00:00", 2, 0, 30000), (1, "2024-01-01 10:00:00", "2024-01-01 11:00:00", 2, 1, 90000)],
        "vehicle bigint, b string, e string, episode int, k int, gnss_distance bigint",
    ).selectExpr(
        "vehicle", "timestamp(b) AS trip_begin_ts", "timestamp(e) AS trip_end_ts", "episode", "to_date(b) AS day",
        "1 AS stop_move", "'POWERED' AS trip_mode", "'LOSS OF MESSAGES' AS end_cause", "0.0D AS begin_latitude",
        "0.0D AS begin_longitude", "0.0D AS end_latitude", "0.0D AS end_longitude", "gnss_distance", "0.0D AS km",
    )
    r = trips.trip_summary(ep).collect()[0]
    assert (r.minutes, r.km, r.speed_avg) == (60.0, 60.0, 60.0)
