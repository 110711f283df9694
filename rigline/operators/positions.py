"""Position-level operators: deduplication, landing, flattening and sensor lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigline.functions import codes
from rigline.functions.time import epoch_to_ts
from rigline.operators import dimensions as dim
from rigline.schemas import EBS_COUNTERS

KEY = ("vehicle", "position_time")


def with_position_ts(df: DataFrame) -> DataFrame:
    return df.withColumn("position_ts", epoch_to_ts(F.col("position_time")))


def first_arrival(positions: DataFrame, keys=KEY, with_copies: bool = False, prefer=None) -> DataFrame:
    """One row per key: the earliest-received message, all its columns.

    ``prefer`` breaks ties on received_at: rows where it is smaller win (e.g.
    0 for a copy carrying the payload a job reads, 1 for one without).  A
    keyed aggregate rather than a window, so a chatty vehicle's rows still
    spread across tasks (the key includes the position time) and partial
    aggregation runs before the shuffle.
    """
    order = F.struct(F.col("received_at"), prefer if prefer is not None else F.lit(0))
    return _pick(positions, keys, F.min_by, with_copies, order)


def latest_arrival(positions: DataFrame, keys=KEY, tiebreak=None) -> DataFrame:
    """One row per key: the latest-received message; ``tiebreak`` (larger wins) settles equal arrival times."""
    order = F.struct(F.col("received_at"), tiebreak if tiebreak is not None else F.lit(0))
    return _pick(positions, keys, F.max_by, False, order)


def copy_order():
    """Which copy of a position counts among those that arrived last: the one with the greatest readings, nulls lowest."""
    d = F.col("diag")
    return F.struct(
        "odometer",
        d["header"]["payload_cause"],
        d["content"]["vehicle_motion"],
        d["content"]["power_source"],
        d["content"]["gnss_distance"],
        d["content"]["can_activity"],
        "latitude",
        "longitude",
        "customer",
    )


def has_payload(name: str):
    """0 when the payload list is non-empty, 1 otherwise (for tie-breaking)."""
    return F.when(F.size(F.col(name)) > 0, F.lit(0)).otherwise(F.lit(1))


def _pick(positions: DataFrame, keys, chooser, with_copies: bool, order) -> DataFrame:
    keys = list(keys)
    rest = [c for c in positions.columns if c not in keys]
    aggs = [chooser(F.struct(*rest), order).alias("_row")]
    if with_copies:
        aggs.append(F.count(F.lit(1)).alias("copies"))
    out = positions.groupBy(*keys).agg(*aggs).select(*keys, "_row.*", *(["copies"] if with_copies else []))
    return out.select(*positions.columns, *(["copies"] if with_copies else []))


def normalize_payloads(positions: DataFrame) -> DataFrame:
    """Empty payload lists become null; diag is kept only with a positive session number."""
    out = positions
    for name in ("ebs", "tpm", "wsn", "reefer"):
        out = out.withColumn(name, F.when(F.size(name) > 0, F.col(name)))
    return out.withColumn("diag", F.when(F.col("diag.header.session_number") > 0, F.col("diag")))


def land_positions(spark: SparkSession, positions: DataFrame, zones: DataFrame) -> DataFrame:
    """Positions with UTC and vehicle-local time, local date and zone label.

    The zone is the vehicle's live assignment; a missing, null or unknown
    zone is labelled 'without-gmt' and converted as UTC.
    """
    df = with_position_ts(normalize_payloads(positions))
    df = dim.with_zone(df, zones, spark)
    local = F.from_utc_timestamp(F.col("position_ts"), F.col("tz")).cast("timestamp_ntz")
    return (
        df.withColumn("local_ts", local)
        .withColumn("local_date", F.to_date(F.col("local_ts")))
        .withColumn("zone_label", F.regexp_replace(F.col("zone"), "/", "-"))
        .drop("tz")
    )


def position_details(positions: DataFrame) -> DataFrame:
    """Distinct warehouse row per position and braking payload."""
    d = F.col("diag")
    df = positions.select("*", F.explode_outer("ebs").alias("e"))
    supply = (
        F.when(F.col("battery_ext") == 1, d["content"]["vehicle_voltage"])
        .when(F.col("battery_ext") == 0, d["content"]["battery_voltage"])
    )
    return df.select(
        "vehicle",
        epoch_to_ts(F.col("position_time")).alias("position_ts"),
        "speed",
        "ignition",
        "battery_ext",
        "latitude",
        "longitude",
        "odometer",
        "hour_meter",
        supply.alias("supply_voltage"),
        "battery_int",
        codes.battery_percent(d["content"]["battery_charge_level"], "batch").alias("battery_percent"),
        F.col("e.content.axle_load_sum_mean").alias("load"),
        d["header"]["message_arrival_date"]["date_time"].alias("arrival"),
        d["content"]["gnss_heading"].alias("heading"),
        d["content"]["gnss_altitude"].alias("altitude"),
        d["header"]["payload_cause"].alias("cause"),
    ).distinct()


def wsn_payloads(positions: DataFrame) -> DataFrame:
    """One row per wsn element with its 1-based ``payload_ordinal``."""
    return positions.select(
        "*", F.posexplode("wsn").alias("_pos", "w")
    ).withColumn("payload_ordinal", (F.col("_pos") + 1).cast("int")).drop("_pos")


def _by_index(arr):
    return F.array_sort(arr, lambda a, b: F.when(a["index"] < b["index"], -1).when(a["index"] > b["index"], 1).otherwise(0))


def _or_empty(arr, element: str):
    return F.coalesce(arr, F.array().cast(f"array<{element}>"))


def door_list(dos):
    kept = F.filter(dos, lambda x: x["status"].isNotNull() & (x["status"] != 0))
    return _by_index(
        F.transform(
            kept,
            lambda x: F.struct(
                x["index"].alias("index"),
                F.when(x["status"] == 1, F.lit("OPEN")).otherwise(F.lit("CLOSED")).alias("state"),
            ),
        )
    )


def temperature_list(tes):
    kept = F.filter(tes, lambda x: x["temperature"] > -50)
    return _by_index(
        F.transform(kept, lambda x: F.struct(x["index"].alias("index"), x["temperature"].alias("temperature")))
    )


def active_slot(x):
    return (x["status"] == F.lit("active")) & (x["id"] != 0)


def asset_list(vid):
    kept = F.filter(vid, active_slot)
    return _by_index(
        F.transform(kept, lambda x: F.struct(x["index"].alias("index"), x["id"].alias("id"), x["tag"].alias("tag")))
    )


def wsn_sensor_lists(positions: DataFrame) -> DataFrame:
    """Per wsn payload: doors open/closed, present temperature probes, active assets."""
    w = wsn_payloads(positions)
    return w.select(
        "vehicle",
        epoch_to_ts(F.col("position_time")).alias("position_ts"),
        "payload_ordinal",
        _or_empty(door_list(F.col("w.content.dos")), "struct<index:int,state:string>").alias("doors"),
        _or_empty(temperature_list(F.col("w.content.tes")), "struct<index:int,temperature:double>").alias("temperatures"),
        _or_empty(asset_list(F.col("w.content.vid")), "struct<index:int,id:bigint,tag:string>").alias("assets"),
    ).dropDuplicates(["vehicle", "position_ts", "payload_ordinal", "doors", "temperatures", "assets"])


def active_assets(positions: DataFrame, since) -> DataFrame:
    """Distinct (customer, asset_id, tag) of active coupled assets since a time."""
    p = positions.filter(F.col("position_time") >= F.unix_micros(F.lit(since).cast("timestamp")) / 1e6)
    slots = p.select("customer", F.explode("wsn").alias("w")).select(
        "customer", F.explode("w.content.vid").alias("v")
    )
    return slots.filter(active_slot(F.col("v"))).select(
        "customer", F.col("v.id").alias("asset_id"), F.col("v.tag").alias("tag")
    ).distinct()


def first_active_slot_id(vid):
    """Id of the active slot with the lowest index, else 0."""
    return F.coalesce(F.get(asset_list(vid), 0)["id"], F.lit(0).cast("bigint"))


def coupled_truck(positions: DataFrame, entitlements: DataFrame) -> DataFrame:
    """Truck coupled to each position from the first wsn payload's asset slots.

    Copies with different slots give the greatest truck id, then the greatest slot ids.
    """
    slot0 = dim.holders(entitlements, dim.TRUCK_SLOT0_FEATURE).withColumn("slot0", F.lit(True))
    p = positions.select("vehicle", "position_time", "received_at", F.get(F.col("wsn"), 0).alias("w"))
    p = p.join(slot0, "vehicle", "left")
    vid = F.col("w.content.vid")
    zero = F.get(F.filter(vid, lambda x: (x["index"] == 0) & active_slot(x)), 0)["id"]
    truck = F.when(F.col("slot0").isNotNull(), F.coalesce(zero, F.lit(0).cast("bigint"))).otherwise(first_active_slot_id(vid))
    ids = F.coalesce(F.transform(_by_index(vid), lambda x: x["id"]), F.array().cast("array<bigint>"))
    slots = F.struct(truck.cast("bigint").alias("truck_id"), ids.alias("slot_ids"))
    best = p.groupBy("vehicle", "position_time", "received_at").agg(F.max(slots).alias("s"))
    return best.select("vehicle", epoch_to_ts(F.col("position_time")).alias("position_ts"), "received_at", "s.*")


def newest_firmware(positions: DataFrame) -> DataFrame:
    """Per vehicle its newest position with a real (>0) software version, as a struct that orders by time.

    The greater number wins a tie.  Rows of several runs merge by the greatest struct.
    """
    sv = F.col("software_version")
    digits = F.regexp_replace(sv, "^0+", "")
    real = sv.rlike("^[0-9]+$") & (digits != "")
    order = F.struct("position_time", "received_at", F.length(digits).alias("length"), digits.alias("digits"), sv.alias("firmware"))
    return positions.filter(real).groupBy("vehicle").agg(F.max(order).alias("newest"))


def backfill_firmware(positions: DataFrame) -> DataFrame:
    """Per vehicle the software version of its latest position with a real one."""
    vehicles = positions.select("vehicle").distinct()
    return vehicles.join(newest_firmware(positions).select("vehicle", "newest.firmware"), "vehicle", "left")


def retain_recent(positions: DataFrame, as_of, days: int = 20) -> DataFrame:
    """Rows received since midnight UTC ``days`` before ``as_of``."""
    cutoff = F.date_trunc("day", F.lit(as_of).cast("timestamp")) - F.make_interval(days=F.lit(days))
    return positions.filter(F.col("received_at") >= cutoff)


def ebs_counter_states(positions: DataFrame) -> DataFrame:
    """Per first-arrived position: each of the 18 EBS counters as activations and state."""
    prefer = F.struct(has_payload("ebs"), F.col("ebs"))
    p = first_arrival(positions.select("vehicle", "position_time", "received_at", "ebs"), prefer=prefer)
    e = F.get(F.col("ebs"), 0)
    p = p.filter(e.isNotNull()).select("vehicle", "position_time", e["content"].alias("c"))
    pairs = F.array(*[F.struct(F.lit(n).alias("counter"), F.col("c")[f"{n}_counter"].alias("n")) for n in EBS_COUNTERS])
    x = p.select("vehicle", "position_time", F.explode(pairs).alias("k"))
    n = F.col("k.n")
    return x.select(
        "vehicle",
        "position_time",
        F.col("k.counter").alias("counter"),
        codes.counter_activations(n).alias("activations"),
        codes.counter_state(n).alias("state"),
    )


def position_labels(positions: DataFrame) -> DataFrame:
    """Distinct (cause, motion) pairs with trip mode, trigger, transport and labels."""
    pairs = positions.filter(F.col("diag").isNotNull()).select(
        F.col("diag.header.payload_cause").alias("cause"), F.col("diag.content.vehicle_motion").alias("motion")
    ).distinct()
    c, m = F.col("cause"), F.col("motion")
    return pairs.select(
        "cause",
        "motion",
        codes.lookup(codes.TRIP_MODES, m, "UNDEFINED").alias("trip_mode"),
        codes.lookup(codes.TRIGGERS, c).alias("trigger"),
        codes.lookup(codes.TRANSPORTS, m).alias("transport"),
        codes.lookup(codes.CAUSE_LABELS, c).alias("cause_label"),
        codes.lookup(codes.MOTION_LABELS, m).alias("motion_label"),
    )


def battery_percent_table(positions: DataFrame) -> DataFrame:
    levels = positions.select(F.col("diag.content.battery_charge_level").alias("level")).distinct()
    lv = F.col("level")
    return levels.select(
        "level",
        *[codes.battery_percent(lv, v).alias(v) for v in ("batch", "stream", "status", "monitoring")],
    )


def firmware_release_table(positions: DataFrame) -> DataFrame:
    v = positions.select("software_version").filter(F.col("software_version").isNotNull()).distinct()
    return v.select("software_version", codes.firmware_release(F.col("software_version")).alias("release"))


def tyre_location_codes(positions: DataFrame) -> DataFrame:
    s = positions.select(F.explode("tpm").alias("t")).select(
        F.col("t.content.device_position").alias("device_position"), F.explode("t.content.sensors").alias("s")
    )
    pairs = s.select("device_position", F.col("s.index").alias("sensor_index")).distinct()
    return pairs.select(
        "device_position",
        "sensor_index",
        codes.tyre_location(F.col("device_position"), F.col("sensor_index")).alias("tyre_location"),
    )
