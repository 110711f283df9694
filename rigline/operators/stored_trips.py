"""Stored trips by vehicle and day, kept up to date as positions arrive late.

The episodes of each vehicle-day are kept in a table of days.  An update
segments the vehicle-days that got positions.  Whether a vehicle was moving at
its last position carries over midnight, so where that changes, the following
day is segmented too, and so on while it keeps changing.  All other days are
neither read nor written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigline.functions import kernels
from rigline.functions.time import epoch_to_ts
from rigline.operators import trips
from rigline.operators.mileage import gained
from rigline.session import materialize
from rigline.sources.day_table import KEY, DayTable

LAST_POSITIONS = "vehicle long, day date, last_time double, last_reading long, moving int"
LAST = ["last_time", "last_reading", "moving"]
# What a trip shows; a trip counts as changed if one of these does.
SHOWN = [
    "trip_end_ts", "begin_latitude", "begin_longitude", "end_latitude", "end_longitude", "trip_mode", "end_cause",
    "begin_gnss_distance", "end_gnss_distance", "minutes", "km", "speed_avg",
]


def with_day(positions: DataFrame) -> DataFrame:
    return positions.withColumn("day", F.to_date(epoch_to_ts(F.col("position_time"))))


def last_positions(episodes: DataFrame) -> DataFrame:
    """Per vehicle-day its last position time, odometer reading and whether it was moving."""
    return episodes.filter("is_last").select(
        *KEY, F.col("position_time").alias("last_time"), F.col("reading").alias("last_reading"), F.col("stop_move").alias("moving")
    )


def segment_days(positions: DataFrame, before: DataFrame) -> DataFrame:
    """Episodes of whole vehicle-days from all their ``positions`` (with their day).

    ``before`` holds what ``last_positions`` says of the days before, for those
    that are not segmented here.  ``odometer`` counts from the start of the day.
    """
    rows = trips.position_rows(positions)
    ends = rows.groupBy(*KEY).agg(F.max("position_time").alias("last_time"), F.max_by("reading", "position_time").alias("last_reading"))
    ends = ends.withColumn("moving", F.lit(None).cast("int"))  # known once these days are segmented
    others = before.join(ends, KEY, "left_anti")
    previous = ends.unionByName(others.select(*ends.columns)).select(
        "vehicle", F.date_add("day", 1).alias("day"), F.col("last_time").alias("prev_time"), "last_reading", F.col("moving").alias("carried")
    )
    rows = rows.join(previous, KEY, "left").repartition(*KEY)
    in_day = Window.partitionBy(*KEY).orderBy("position_time")
    earlier = F.coalesce(F.lag("reading").over(in_day), F.col("last_reading"), F.lit(0))
    rows = rows.withColumn("step", gained(F.col("reading"), earlier))
    rows = rows.withColumn("odometer", F.sum("step").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.withColumn("prev_odometer", F.when(F.col("prev_time").isNotNull(), F.lit(0).cast("bigint")))
    labelled = trips.label_days(rows, ["reading", "carried"])
    return trips.as_episodes(_really_carried(labelled), ["reading"])


def _really_carried(labelled: DataFrame) -> DataFrame:
    """The variant of each vehicle-day that follows from how the day before ended."""
    end = lambda carry: F.max(F.when(F.col("carry").isin(carry, kernels.ANY_CARRY), F.col("stop_move")))
    ends = labelled.filter("is_last").groupBy(*KEY).agg(
        end(0).alias("end0"), end(1).alias("end1"), F.max("carried").alias("carried"), F.max("prev_time").isNotNull().alias("follows")
    )
    days = ends.groupBy("vehicle").agg(F.array_sort(F.collect_list(F.struct("day", "end0", "end1", "carried", "follows"))).alias("days"))
    start = F.struct(F.lit(0).alias("moving"), F.array().cast("array<struct<day:date,carry:int>>").alias("chosen"))

    def step(state, day):
        carry = F.when(day["follows"], F.coalesce(day["carried"], state["moving"])).otherwise(0)
        moving = F.when(carry == 1, day["end1"]).otherwise(day["end0"])
        chosen = F.struct(day["day"].alias("day"), carry.alias("carry"))
        return F.struct(moving.alias("moving"), F.array_append(state["chosen"], chosen).alias("chosen"))

    chosen = days.select("vehicle", F.explode(F.aggregate("days", start, step)["chosen"]).alias("c")).select("vehicle", "c.*")
    chosen = chosen.withColumn("carry", F.explode(F.array("carry", F.lit(kernels.ANY_CARRY))))
    return labelled.join(chosen, [*KEY, "carry"], "left_semi")


def _newest(parts: list[DataFrame]) -> DataFrame:
    """Rows of all parts, where a vehicle-day of a later part replaces that of earlier ones."""
    return reduce(lambda older, newer: older.join(newer.select(*KEY).distinct(), KEY, "left_anti").unionByName(newer), parts)


def update_trips(positions: DataFrame, stored: DayTable, since, until) -> DataFrame:
    """Bring ``stored`` up to date with the positions received after ``since``, up to ``until``.

    Returns the trips that this adds, removes or changes: their columns as they
    are now, or were if removed, and ``change``.  A window that runs again
    changes nothing.  ``since`` may be None, for all positions.
    """
    known = with_day(positions.filter(F.col("received_at") <= F.lit(until).cast("timestamp")))
    arrived = known if since is None else known.filter(F.col("received_at") > F.lit(since).cast("timestamp"))
    wanted = materialize(arrived.select(*KEY).distinct(), always=True)
    done: list[DataFrame] = []
    while bounds := wanted.agg(F.date_sub(F.min("day"), 1).alias("first"), F.date_add(F.max("day"), 1).alias("last")).filter("first is not null").first():
        old = [stored.read(bounds.first, bounds.last)] if stored.exists() else []
        ends = [last_positions(part) for part in [*old, *done]]
        ends = materialize(_newest(ends)) if ends else None
        begin = F.unix_timestamp(F.lit(bounds.first).cast("timestamp"))
        rows = known.filter(F.col("position_time").between(begin, begin + 86400 * ((bounds.last - bounds.first).days + 1)))
        rows = rows.join(wanted, KEY, "left_semi")
        before = ends if ends is not None else wanted.sparkSession.createDataFrame([], LAST_POSITIONS)
        new = materialize(segment_days(rows, before))
        done.append(new)
        if ends is None:
            break
        now = last_positions(new)
        was = ends.select(*KEY, *[F.col(c).alias(f"old_{c}") for c in LAST])
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in LAST])
        carried = (F.col("moving") == 1) | (F.coalesce("old_moving", F.lit(0)) == 1)
        following = now.join(was, KEY, "left").filter(~same & carried).select("vehicle", F.date_add("day", 1).alias("day"))
        # Days segmented just now already know how the day before ended.
        wanted = materialize(following.join(wanted, KEY, "left_anti").join(ends.select(*KEY), KEY, "left_semi"))
    if not done:  # nothing arrived
        none = trips.trip_summary(segment_days(known.filter(F.lit(False)), wanted.sparkSession.createDataFrame([], LAST_POSITIONS)))
        return _changes(none, none)
    new = materialize(_newest(done))
    first, last = new.agg(F.min("day"), F.max("day")).first()
    old = stored.read(first, last).join(new.select(*KEY).distinct(), KEY, "left_semi") if stored.exists() else new.limit(0)
    old = materialize(old.select(*new.columns))
    digest = lambda rows, name: rows.groupBy(*KEY).agg(F.sum(F.xxhash64(*new.columns).cast("decimal(38,0)")).alias(name))
    unchanged = digest(new, "n").join(digest(old, "o"), KEY).filter("n = o").select(*KEY)
    new = materialize(new.join(unchanged, KEY, "left_anti"))
    changes = materialize(_changes(trips.trip_summary(old.join(unchanged, KEY, "left_anti")), trips.trip_summary(new)))
    if not new.isEmpty():
        stored.write(new)
    return changes


def _changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Trips that only one of two summaries has, or that differ in what they show."""
    row = F.struct(*SHOWN)
    both = old.select(*trips.TRIP_KEY, row.alias("old")).join(new.select(*trips.TRIP_KEY, row.alias("new")), trips.TRIP_KEY, "full")
    change = F.when(F.col("old").isNull(), "ADDED").when(F.col("new").isNull(), "REMOVED").otherwise("CHANGED")
    differs = ~F.col("old").eqNullSafe(F.col("new"))
    return both.filter(differs).select(*trips.TRIP_KEY, change.alias("change"), F.coalesce("new", "old").alias("t")).select(
        *trips.TRIP_KEY, "change", "t.*"
    )
