"""Dimension lookups: zones, entitlements, speed limits, customers and devices."""

from __future__ import annotations

import zoneinfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from rigline.session import materialize

MISSING_ZONE = "without-gmt"

# Entitlement features.
TYRE_FEATURE_PREFIX = "TPMS_MONITOR"
SAFETY_FEATURE = "SAFETY_INDICATORS"
TRUCK_SLOT0_FEATURE = "TRUCK_TAG_SLOT0"
BRAKE_FEATURE = "BRAKE_PERFORMANCE"

INSTALLED = 1
SPEED_RESTRICTION = 1


def region_zone_ids(spark: SparkSession) -> DataFrame:
    """The IANA region ids the JVM knows (a few hundred rows; broadcast-sized by nature)."""
    try:
        names = sorted(spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds())
    except Exception:
        names = sorted(zoneinfo.available_timezones())
    return spark.createDataFrame([(n,) for n in names], "zone_id string")


def live_zones(zones: DataFrame) -> DataFrame:
    """One live zone assignment per vehicle: null deleted_at, latest assigned_at, then highest id."""
    live = zones.filter(F.col("deleted_at").isNull())
    best = F.max_by(F.col("zone"), F.struct("assigned_at", "assignment_id"))
    return live.groupBy("vehicle").agg(best.alias("zone"))


def with_zone(df: DataFrame, zones: DataFrame, spark: SparkSession) -> DataFrame:
    """Adds ``zone`` (as stored, or 'without-gmt') and ``tz`` (a valid id, UTC if none)."""
    valid = region_zone_ids(spark)
    z = live_zones(zones).join(valid, F.col("zone") == F.col("zone_id"), "left")
    z = z.select(
        "vehicle",
        F.when(F.col("zone_id").isNotNull(), F.col("zone")).otherwise(F.lit(MISSING_ZONE)).alias("zone"),
        F.coalesce(F.col("zone_id"), F.lit("UTC")).alias("tz"),
    )
    return (
        df.join(z, "vehicle", "left")
        .withColumn("zone", F.coalesce(F.col("zone"), F.lit(MISSING_ZONE)))
        .withColumn("tz", F.coalesce(F.col("tz"), F.lit("UTC")))
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """Per vehicle its newest (highest version, then version_id) and previous load settings."""
    w = Window.partitionBy("vehicle").orderBy(F.col("version").desc(), F.col("version_id").desc())
    ranked = versions.withColumn("rn", F.row_number().over(w))
    newest = ranked.filter("rn = 1").select(
        "vehicle", "valid_from", "max_load_kg", "low_load", "version"
    )
    previous = ranked.filter("rn = 2").select(
        "vehicle",
        F.col("max_load_kg").alias("prev_max_load_kg"),
        F.col("low_load").alias("prev_low_load"),
        F.lit(True).alias("has_previous"),
    )
    return newest.join(previous, "vehicle", "left").withColumn(
        "has_previous", F.coalesce(F.col("has_previous"), F.lit(False))
    )


def entitled_vehicles(entitlements: DataFrame, versions: DataFrame) -> DataFrame:
    """Distinct (vehicle, entitlement) for tyre, safety, truck_slot0 and brake features."""
    f = F.col("feature")
    name = (
        F.when(f.startswith(TYRE_FEATURE_PREFIX), F.lit("tyre"))
        .when(f == SAFETY_FEATURE, F.lit("safety"))
        .when(f == TRUCK_SLOT0_FEATURE, F.lit("truck_slot0"))
        .when(f == BRAKE_FEATURE, F.lit("brake"))
    )
    e = entitlements.select("vehicle", name.alias("entitlement")).filter(F.col("entitlement").isNotNull()).distinct()
    loaded = newest_versions(versions).filter(F.col("max_load_kg") > 0).select("vehicle")
    brake = e.filter(F.col("entitlement") == "brake").join(loaded, "vehicle", "left_semi")
    return e.filter(F.col("entitlement") != "brake").unionByName(brake)


def holders(entitlements: DataFrame, feature: str, prefix: bool = False) -> DataFrame:
    """Distinct vehicles holding a feature, by exact name or by prefix."""
    cond = F.col("feature").startswith(feature) if prefix else F.col("feature") == F.lit(feature)
    return entitlements.filter(cond).select("vehicle").distinct()


def speed_limits(policies: DataFrame) -> DataFrame:
    """Distinct (vehicle, speed_limit) of live speed memberships, with the vehicle's least limit."""
    live = policies.filter(
        F.col("deleted_at").isNull() & (F.col("restriction_type") == SPEED_RESTRICTION) & F.col("speed_limit").isNotNull()
    )
    pairs = live.select("vehicle", "speed_limit").distinct()
    least = live.groupBy("vehicle").agg(F.min("speed_limit").alias("min_limit"))
    return pairs.join(least, "vehicle")


def least_speed_limit(policies: DataFrame) -> DataFrame:
    live = policies.filter(
        F.col("deleted_at").isNull() & (F.col("restriction_type") == SPEED_RESTRICTION) & F.col("speed_limit").isNotNull()
    )
    return live.groupBy("vehicle").agg(F.min("speed_limit").alias("speed_limit"))


def installed_equipment(equipment: DataFrame, domains=None) -> DataFrame:
    e = equipment.filter((F.col("status") == INSTALLED) & F.col("removed_at").isNull())
    if domains is not None:
        e = e.filter(F.col("domain").isin(list(domains)))
    return e


def ro_name(model, serial):
    """Device name used on the second feed: family prefix plus serial."""
    family = F.when(F.lower(model).contains("tcu"), F.lit("LDL_CRCU2_")).otherwise(F.lit("LDL_CRCU1_"))
    return F.concat(family, serial)


def preferred_external_id(external_ids) -> F.Column:
    """Id of the entry named EMC2, else TYC, else any entry; null for an empty list."""
    def named(n):
        return F.get(F.filter(external_ids, lambda x: x["name"] == F.lit(n)), 0)["id"]

    return F.coalesce(named("EMC2"), named("TYC"), F.get(external_ids, 0)["id"])


def device_directory(equipment: DataFrame, domains=(1, 2), installed_only: bool = True) -> DataFrame:
    """A partner's devices with external id, plate/fleet id and device name.

    Position reports take installed devices only; trip status and work-order
    reports (``installed_only=False``) also cover removed or serviced ones.
    """
    if installed_only:
        e = installed_equipment(equipment, domains)
    else:
        e = equipment if domains is None else equipment.filter(F.col("domain").isin(list(domains)))
    return e.select(
        "equipment_id",
        "vehicle",
        "customer",
        preferred_external_id(F.col("external_ids")).alias("external_id"),
        F.concat(F.col("plate"), F.lit("/"), F.col("fleet_number")).alias("vid"),
        ro_name(F.col("model"), F.col("serial")).alias("ro_name"),
    )


def customer_ancestors(spark: SparkSession, tree: DataFrame, extra_customers: DataFrame | None = None) -> DataFrame:
    """(customer, ancestor) pairs, each customer paired with itself and every ancestor.

    Pairs are joined with themselves until none is new, so each round doubles
    the levels covered and a tree of any depth takes few rounds.  A parent
    missing from the tree ends the chain; customers in a cycle are ancestors of
    each other.
    """
    seeds = tree.select("customer")
    if extra_customers is not None:
        seeds = seeds.unionByName(extra_customers.select("customer"))
    known = tree.select(F.col("customer").alias("parent")).distinct()
    parents = tree.join(known, "parent").select("customer", F.col("parent").alias("ancestor"))
    pairs = materialize(seeds.distinct().select("customer", F.col("customer").alias("ancestor")).union(parents).distinct(), always=True)
    found, before = pairs.count(), -1
    while found != before:
        higher = pairs.select(F.col("customer").alias("ancestor"), F.col("ancestor").alias("higher"))
        pairs = materialize(pairs.join(higher, "ancestor").select("customer", F.col("higher").alias("ancestor")).distinct(), always=True)
        found, before = pairs.count(), found
    return pairs


def customer_vehicles(spark: SparkSession, tree: DataFrame, equipment: DataFrame) -> DataFrame:
    """Distinct (customer, vehicle): live equipped vehicles of a customer and all its descendants."""
    owned = installed_equipment(equipment).select("customer", "vehicle").distinct()
    anc = customer_ancestors(spark, tree, owned.select("customer"))
    return (
        owned.join(anc, "customer")
        .select(F.col("ancestor").alias("customer"), "vehicle")
        .distinct()
    )


def heartbeat_last_seen(hb: DataFrame) -> DataFrame:
    """Greatest readable event time per device name (exact name match)."""
    return (
        hb.filter(F.col("event_time").isNotNull())
        .groupBy("ro_name")
        .agg(F.max("event_time").alias("last_seen"))
    )


def merge_last_seen(state: DataFrame, batch_heartbeats: DataFrame) -> DataFrame:
    """Newest event time per device over a stored (ro_name, last_seen) state and new heartbeats."""
    new = batch_heartbeats.filter(F.col("event_time").isNotNull()).select("ro_name", F.col("event_time").alias("last_seen"))
    return state.select("ro_name", "last_seen").unionByName(new).groupBy("ro_name").agg(F.max("last_seen").alias("last_seen"))


def partner_device_last_seen(equipment: DataFrame, last_seen: DataFrame, domains=(1, 2)) -> DataFrame:
    devices = installed_equipment(equipment, domains).select(
        "equipment_id", "vehicle", ro_name(F.col("model"), F.col("serial")).alias("ro_name")
    )
    return devices.join(last_seen, "ro_name", "left").select("equipment_id", "vehicle", "ro_name", "last_seen")


def exclude_covered(positions: DataFrame, equipment: DataFrame, last_seen: DataFrame, domains=None) -> DataFrame:
    """Positions of installed devices not yet covered by the second feed.

    Keeps rows with ``position_ts`` after the device's last heartbeat (all
    rows when it has none), tagged with the device name.
    """
    devices = installed_equipment(equipment, domains).select(
        "vehicle", ro_name(F.col("model"), F.col("serial")).alias("ro_name")
    )
    tagged = positions.join(devices, "vehicle").join(last_seen, "ro_name", "left")
    return tagged.filter(F.col("last_seen").isNull() | (F.col("position_ts") > F.col("last_seen"))).drop("last_seen")
