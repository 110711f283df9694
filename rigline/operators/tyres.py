"""Tyre-pressure operators: readings, daily summaries, snapshots and sensor health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigline.functions import codes
from rigline.functions.time import epoch_to_ts
from rigline.operators import dimensions as dim


def sensor_rows(positions: DataFrame, keep=("vehicle", "customer", "position_time", "received_at", "odometer")) -> DataFrame:
    """One row per valid sensor of each tpm payload with a real receiver serial.

    Columns: ``keep`` plus payload_ordinal, device_position, sensor_index,
    sensor_id, pressure, temperature, alert_battery, the sensor struct ``s``
    and the receiver content ``t``.
    """
    t = positions.select(*keep, F.posexplode("tpm").alias("_tp", "tp")).filter(F.col("tp.content.device_serial") > 0)
    s = t.select(*keep, (F.col("_tp") + 1).alias("payload_ordinal"), F.col("tp.content").alias("t"),
                 F.posexplode("tp.content.sensors").alias("_sp", "s"))
    s = s.filter(codes.valid_sensor(F.col("s")))
    return s.select(
        *keep,
        "payload_ordinal",
        F.col("_sp").alias("sensor_ordinal"),
        F.col("t.device_position").alias("device_position"),
        F.col("s.index").alias("sensor_index"),
        F.col("s.identifier").alias("sensor_id"),
        F.col("s.pressure").alias("pressure"),
        F.col("s.temperature").alias("temperature"),
        F.col("s.alert_battery").alias("alert_battery"),
        "s",
        "t",
    )


def tyre_readings(positions: DataFrame, entitlements: DataFrame) -> DataFrame:
    """Distinct valid sensor readings of tyre-entitled vehicles, with location code."""
    tyre = dim.holders(entitlements, dim.TYRE_FEATURE_PREFIX, prefix=True)
    p = positions.join(tyre, "vehicle", "left_semi")
    r = sensor_rows(p)
    return r.select(
        "vehicle",
        "customer",
        epoch_to_ts(F.col("position_time")).alias("position_ts"),
        "received_at",
        "device_position",
        "sensor_index",
        "sensor_id",
        codes.tyre_location(F.col("device_position"), F.col("sensor_index")).alias("tyre_location"),
        "pressure",
        "temperature",
        "odometer",
    ).distinct()


def tyre_daily(spark: SparkSession, readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Per local date, vehicle and customer: least non-zero pressure, greatest non-zero temperature, km."""
    r = dim.with_zone(readings, zones, spark)
    r = r.withColumn("local_date", F.to_date(F.from_utc_timestamp(F.col("position_ts"), F.col("tz"))))
    return r.groupBy("local_date", "vehicle", "customer").agg(*_day_measures())


def _day_measures() -> list:
    return [
        F.coalesce(F.min(F.nullif(F.col("pressure"), F.lit(0))), F.lit(0).cast("bigint")).alias("min_pressure"),
        F.coalesce(F.max(F.nullif(F.col("temperature"), F.lit(0.0))), F.lit(0.0)).alias("max_temperature"),
        ((F.max("odometer") - F.min("odometer")) / 10.0).alias("km"),
    ]


def late_readings(readings: DataFrame, zones: DataFrame, start, end) -> DataFrame:
    """Readings of restaged rows with their local date; ``is_new`` marks those that arrived in (start, end]."""
    r = readings.join(dim.live_zones(zones), "vehicle")
    arrived = (F.col("received_at") > F.lit(start).cast("timestamp")) & (F.col("received_at") <= F.lit(end).cast("timestamp"))
    local_date = F.to_date(F.from_utc_timestamp(F.col("position_ts"), F.col("zone")))
    return r.select("*", local_date.alias("local_date"), arrived.alias("is_new")).select("local_date", *readings.columns, "is_new")


def late_day_summary(late: DataFrame) -> DataFrame:
    """Daily summary over old and new readings of restaged days, with the number of new ones."""
    return late.groupBy("local_date", "vehicle", "customer").agg(*_day_measures(), F.count_if("is_new").alias("new_readings"))


def tyre_snapshots(full: DataFrame) -> DataFrame:
    """One snapshot per tpm payload of each full message, valid sensors hottest first."""
    t = full.select(
        "message_id", "vehicle", "position_ts", "latitude", "longitude", F.posexplode("tpm").alias("_p", "tp")
    )
    valid = F.filter(F.col("tp.content.sensors"), codes.valid_sensor)
    slim = F.transform(
        valid,
        lambda s: F.struct(
            s["index"].alias("index"), s["identifier"].alias("identifier"),
            s["pressure"].alias("pressure"), s["temperature"].alias("temperature"),
        ),
    )
    hottest_first = F.array_sort(
        slim,
        lambda a, b: F.when(a["temperature"] > b["temperature"], -1)
        .when(a["temperature"] < b["temperature"], 1)
        .when(a["index"] < b["index"], -1)
        .when(a["index"] > b["index"], 1)
        .otherwise(0),
    )
    sensors = F.coalesce(
        hottest_first, F.array().cast("array<struct<index:int,identifier:bigint,pressure:bigint,temperature:double>>")
    )
    return t.select(
        "message_id",
        (F.col("_p") + 1).cast("int").alias("payload_ordinal"),
        "vehicle",
        "position_ts",
        "latitude",
        "longitude",
        sensors.alias("sensors"),
    ).withColumn("max_temperature", F.array_max(F.transform("sensors", lambda s: s["temperature"]))).withColumn(
        "min_pressure", F.array_min(F.transform("sensors", lambda s: s["pressure"]))
    )


def stream_readings(full: DataFrame) -> DataFrame:
    """Valid sensor readings of full messages keyed by (vehicle, position_ts, receiver, index).

    Candidates carry the tie-break order (broker_time, message_id, payload
    ordinal); :func:`first_reading` keeps one per key.
    """
    r = sensor_rows(full, keep=("message_id", "broker_time", "vehicle", "customer", "position_ts"))
    return r.select(
        "vehicle",
        "customer",
        "position_ts",
        "device_position",
        "sensor_index",
        "sensor_id",
        codes.tyre_location(F.col("device_position"), F.col("sensor_index")).alias("tyre_location"),
        "pressure",
        F.col("temperature").cast("bigint").alias("temperature"),
        F.struct("broker_time", "message_id", "payload_ordinal", "sensor_ordinal").alias("arrival"),
    )


READING_KEY = ["vehicle", "position_ts", "device_position", "sensor_index"]


def first_reading(readings: DataFrame) -> DataFrame:
    """Keep the earliest-delivered reading per key (an aggregate, so partial aggregation applies).

    Columns keep the order of ``readings``.
    """
    cols = [c for c in readings.columns if c not in READING_KEY and c != "arrival"]
    best = F.min_by(F.struct(*cols), F.col("arrival"))
    picked = readings.groupBy(*READING_KEY).agg(best.alias("r"), F.min("arrival").alias("arrival")).select(
        *READING_KEY, "r.*", "arrival"
    )
    return picked.select(*readings.columns)


def sensor_parts(full: DataFrame) -> DataFrame:
    """Per (customer, vehicle, sensor) the mergeable parts of its health.

    first_seen and first_battery_alert are minima; the location is the code
    of the latest reading (ties: highest receiver position, then index),
    kept with its ordering key ``location_at`` so parts merge by max_by.
    """
    r = sensor_rows(full, keep=("vehicle", "customer", "position_ts"))
    at = F.struct("position_ts", "device_position", "sensor_index")
    return r.groupBy("customer", "vehicle", "sensor_id").agg(
        F.min("position_ts").alias("first_seen"),
        F.min(F.when(F.col("alert_battery"), F.col("position_ts"))).alias("first_battery_alert"),
        F.max_by(codes.tyre_location(F.col("device_position"), F.col("sensor_index")), at).alias("tyre_location"),
        F.max(at).alias("location_at"),
    )


def vehicle_seen(full: DataFrame) -> DataFrame:
    """Latest event time of any accepted full message per vehicle, with or without tyre data."""
    return full.groupBy("vehicle").agg(F.max("position_ts").alias("last_seen"))


def merge_sensor_parts(state: DataFrame, batch: DataFrame | None = None) -> DataFrame:
    """Combine sensor parts (any number of rows per sensor) into one row per sensor."""
    rows = state if batch is None else state.unionByName(batch)
    return rows.groupBy("customer", "vehicle", "sensor_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.min("first_battery_alert").alias("first_battery_alert"),
        F.max_by("tyre_location", "location_at").alias("tyre_location"),
        F.max("location_at").alias("location_at"),
    )


def merge_vehicle_seen(state: DataFrame, batch: DataFrame | None = None) -> DataFrame:
    rows = state if batch is None else state.unionByName(batch)
    return rows.groupBy("vehicle").agg(F.max("last_seen").alias("last_seen"))


def sensor_health_view(parts: DataFrame, seen: DataFrame) -> DataFrame:
    return parts.join(seen, "vehicle").select(
        "customer", "vehicle", "sensor_id", "first_seen", "last_seen", "first_battery_alert", "tyre_location"
    )


def sensor_health(full: DataFrame) -> DataFrame:
    """Per (customer, vehicle, sensor): first seen, vehicle last seen, first battery alert, location."""
    return sensor_health_view(sensor_parts(full), vehicle_seen(full))
