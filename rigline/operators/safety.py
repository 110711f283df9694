"""Safety infractions: lateral instability, harsh braking and speeding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigline.functions.time import epoch_to_ts
from rigline.operators import dimensions as dim
from rigline.operators.positions import first_active_slot_id, first_arrival, has_payload

LATERAL = 1
HARSH_BRAKING = 2
SPEEDING = 3
HARSH_BRAKING_MIN_COUNTER = 2

INFRACTION_KEY = ["vehicle", "position_ts", "infraction_type"]


def infractions(positions: DataFrame, entitlements: DataFrame, policies: DataFrame) -> DataFrame:
    """One row per (position, infraction type) for safety-entitled vehicles with a live limit.

    Uses the earliest-received copy of each position (on a tie the one with
    braking data, then the lowest values) and the vehicle's least live speed
    limit.  Types are emitted by a single explode over the
    conditions, so a position is read once whatever the number of types.
    """
    safe = dim.holders(entitlements, dim.SAFETY_FEATURE)
    limits = dim.least_speed_limit(policies)
    p = positions.select("vehicle", "customer", "position_time", "received_at", "speed", "ebs", "wsn")
    p = p.join(safe, "vehicle", "left_semi").join(limits, "vehicle")
    truck_id = first_active_slot_id(F.get(F.col("wsn"), 0)["content"]["vid"])
    p = p.withColumn("truck_id", truck_id).drop("wsn")
    p = first_arrival(p, prefer=F.struct(has_payload("ebs"), F.get(F.col("ebs"), 0), "speed", "truck_id", "customer"))
    e = F.get(F.col("ebs"), 0)["content"]
    types = F.filter(
        F.array(
            F.when(e["vdc_active_towed_counter"] > 0, F.lit(LATERAL)),
            F.when(e["abs_active_towed_counter"] >= HARSH_BRAKING_MIN_COUNTER, F.lit(HARSH_BRAKING)),
            F.when(F.col("speed") > F.col("speed_limit"), F.lit(SPEEDING)),
        ),
        lambda x: x.isNotNull(),
    )
    x = p.select("*", F.explode(types).alias("infraction_type"))
    lateral = F.col("infraction_type") == LATERAL
    position_ts = epoch_to_ts(F.col("position_time"))
    return x.select(
        "vehicle",
        "customer",
        position_ts.alias("position_ts"),
        F.col("infraction_type").cast("int").alias("infraction_type"),
        "speed",
        "speed_limit",
        "truck_id",
        F.when(lateral, e["lateral_acc_min"]).otherwise(F.lit(0.0)).alias("lateral_min"),
        F.when(lateral, e["lateral_acc_max"]).otherwise(F.lit(0.0)).alias("lateral_max"),
        F.to_date(position_ts).alias("utc_date"),
    )


def daily_counts(infr: DataFrame) -> DataFrame:
    """Infractions per customer, vehicle, UTC date and type."""
    return infr.groupBy("customer", "vehicle", "utc_date", "infraction_type").agg(F.count(F.lit(1)).alias("infractions"))


def restage_late_days(
    spark: SparkSession, positions: DataFrame, zones: DataFrame, zone_group, start, end, lookback_days: int = 5
) -> DataFrame:
    """Distinct rows of vehicle-days (in the group's local time) that received data in (start, end].

    Rows arriving in (start - lookback, end] are restaged; ``is_new`` marks
    arrivals inside (start, end].
    """
    live = dim.live_zones(zones).filter(F.col("zone").isin(list(zone_group)))
    lo = F.lit(start).cast("timestamp")
    hi = F.lit(end).cast("timestamp")
    back = lo - F.make_interval(days=F.lit(lookback_days))
    p = positions.select("vehicle", "position_time", "received_at").filter(
        (F.col("received_at") > back) & (F.col("received_at") <= hi)
    )
    p = p.join(live, "vehicle")
    p = p.withColumn("local_date", F.to_date(F.from_utc_timestamp(epoch_to_ts(F.col("position_time")), F.col("zone"))))
    p = p.withColumn("is_new", (F.col("received_at") > lo) & (F.col("received_at") <= hi))
    touched = p.filter("is_new").select("vehicle", "local_date").distinct()
    return p.join(touched, ["vehicle", "local_date"], "left_semi").select(
        "vehicle", "position_time", "received_at", "local_date", "is_new"
    ).distinct()


def staged_positions(positions: DataFrame, staged: DataFrame, start, end, lookback_days: int = 5) -> DataFrame:
    """All columns of the restaged rows; the arrival bounds reach the scan."""
    back = F.lit(start).cast("timestamp") - F.make_interval(days=F.lit(lookback_days))
    arrived = positions.filter((F.col("received_at") > back) & (F.col("received_at") <= F.lit(end).cast("timestamp")))
    return arrived.join(staged, ["vehicle", "position_time", "received_at"], "left_semi")


def customer_safety(infr: DataFrame, monitored: DataFrame, customer_vehicles: DataFrame, driven: DataFrame, tree: DataFrame) -> DataFrame:
    """Infractions and distance of the ``monitored`` vehicles of each customer and its descendants.

    ``driven`` has the distance of each vehicle in 100 m.  Vehicles are summed
    up before they are paired with their customers and those above them.
    """
    count = lambda kind, name: F.count(F.when(F.col("infraction_type") == kind, 1)).alias(name)
    kinds = {"lateral": LATERAL, "harsh_braking": HARSH_BRAKING, "speeding": SPEEDING}
    counts = infr.groupBy("vehicle").agg(*[count(kind, name) for name, kind in kinds.items()])
    vehicles = driven.join(monitored, "vehicle", "left_semi").join(counts, "vehicle", "left")
    totals = customer_vehicles.join(vehicles, "vehicle").groupBy("customer").agg(
        F.count("*").alias("vehicles"), (F.sum("driven") / 10).alias("km"), *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in kinds]
    )
    every = sum((F.col(n) for n in kinds), F.lit(0))
    rate = F.when(F.col("km") != 0, every * 1000 / F.col("km"))
    return totals.join(tree.select("customer", "name"), "customer", "left").select(
        "customer", "name", "vehicles", "km", *kinds, rate.alias("per_1000_km")
    )


def new_only(candidates: DataFrame, stored: DataFrame | None, key=INFRACTION_KEY) -> DataFrame:
    """Rows of ``candidates`` whose key is not yet stored."""
    if stored is None:
        return candidates
    return candidates.join(stored.select(*key), list(key), "left_anti")
