"""Wide position fact: one flat row per accepted full-device message.

Reads the first braking, tyre and wireless-sensor payload of each message:
four temperature slots, three asset slots, labels, supply voltage, battery
percent, infraction flags and the towing/towed speed difference.  Missing
braking data gives zero counters; zero sensor values become null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigline.functions import codes
from rigline.operators.brakes import speed_difference_pct
from rigline.schemas import EBS_COUNTERS

TEMPERATURE_SLOTS = 4
ASSET_SLOTS = 3
TPM_SETTINGS = ["nominal_pressure", "low_pressure_warning_thr", "low_pressure_alert_thr", "high_temperature_thr"]


def position_facts(full: DataFrame) -> DataFrame:
    d = F.col("diag")
    e = F.get(F.col("ebs"), 0)["content"]
    w = F.get(F.col("wsn"), 0)["content"]
    t = F.get(F.col("tpm"), 0)["content"]
    valid = F.filter(t["sensors"], codes.valid_sensor)
    tes = F.array_sort(F.coalesce(w["tes"], F.array()))
    vid = F.array_sort(F.coalesce(w["vid"], F.array()))
    temps = [
        F.nullif(F.when(F.get(tes, i)["temperature"] > -50, F.get(tes, i)["temperature"]), F.lit(0.0)).alias(f"temperature_{i + 1}")
        for i in range(TEMPERATURE_SLOTS)
    ]
    assets = []
    for i in range(ASSET_SLOTS):
        slot = F.get(vid, i)
        active = (slot["status"] == "active") & (slot["id"] != 0)
        assets += [F.when(active, slot["id"]).alias(f"asset_id_{i + 1}"), F.when(active, slot["tag"]).alias(f"asset_tag_{i + 1}")]
    supply = F.when(F.col("battery_ext") == 1, d["content"]["vehicle_voltage"]).when(
        F.col("battery_ext") == 0, d["content"]["battery_voltage"]
    )
    return full.select(
        "message_id",
        "vehicle",
        "customer",
        "position_ts",
        "received_at",
        "protocol",
        "device_class",
        "latitude",
        "longitude",
        "speed",
        "heading",
        "odometer",
        "hour_meter",
        "battery_ext",
        "battery_int",
        "ignition",
        "gps_valid",
        "from_memory",
        "software_version",
        "driver_id",
        d["header"]["payload_cause"].alias("cause"),
        codes.lookup(codes.CAUSE_LABELS, d["header"]["payload_cause"]).alias("cause_label"),
        d["content"]["vehicle_motion"].alias("motion"),
        codes.lookup(codes.MOTION_LABELS, d["content"]["vehicle_motion"]).alias("motion_label"),
        d["header"]["session_number"].alias("session_number"),
        d["header"]["owner_id"].alias("owner_id"),
        d["content"]["threshold_motion"].alias("threshold_motion"),
        d["content"]["threshold_unmotion"].alias("threshold_unmotion"),
        d["content"]["threshold_hdop"].alias("threshold_hdop"),
        d["content"]["power_source"].alias("power_source"),
        d["content"]["can_activity"].alias("can_activity"),
        supply.alias("supply_voltage"),
        codes.battery_percent(d["content"]["battery_charge_level"], "stream").alias("battery_percent"),
        codes.firmware_release(F.col("software_version")).alias("firmware_release"),
        d["content"]["gnss_distance"].alias("gnss_distance"),
        d["content"]["gnss_altitude"].alias("altitude"),
        d["content"]["device_temperature"].alias("device_temperature"),
        F.coalesce(e["axle_load_sum_mean"], F.lit(0.0)).alias("axle_load_mean"),
        F.coalesce(e["axle_load_sum_min"], F.lit(0.0)).alias("axle_load_min"),
        F.coalesce(e["axle_load_sum_max"], F.lit(0.0)).alias("axle_load_max"),
        F.coalesce(e["lateral_acc_min"], F.lit(0.0)).alias("lateral_acc_min"),
        F.coalesce(e["lateral_acc_max"], F.lit(0.0)).alias("lateral_acc_max"),
        F.coalesce(e["brake_temperature_mean"], F.lit(0.0)).alias("brake_temperature_mean"),
        F.coalesce(e["wheel_based_speed_towing_mean"], F.lit(0.0)).alias("speed_towing_mean"),
        F.coalesce(e["wheel_based_speed_towed_mean"], F.lit(0.0)).alias("speed_towed_mean"),
        F.coalesce(speed_difference_pct(e["wheel_based_speed_towing_mean"], e["wheel_based_speed_towed_mean"]), F.lit(0.0))
        .alias("speed_difference_pct"),
        *[F.coalesce(e[f"{c}_counter"], F.lit(0)).alias(f"{c}_counter") for c in EBS_COUNTERS],
        e["vhdr_vehicle_distance"].alias("ebs_distance"),
        *temps,
        *assets,
        t["device_serial"].alias("tpm_serial"),
        t["device_position"].alias("tpm_position"),
        *[F.nullif(t[c], F.lit(0)).alias(f"tpm_{c}") for c in TPM_SETTINGS],
        F.size(F.coalesce(valid, F.array())).alias("valid_tyres"),
        F.array_min(F.transform(valid, lambda s: F.nullif(s["pressure"], F.lit(0)))).alias("min_pressure"),
        F.array_max(F.transform(valid, lambda s: F.nullif(s["temperature"], F.lit(0.0)))).alias("max_tyre_temperature"),
        (F.coalesce(e["vdc_active_towed_counter"], F.lit(0)) > 0).alias("lateral_infraction"),
        (F.coalesce(e["abs_active_towed_counter"], F.lit(0)) >= 2).alias("harsh_braking_infraction"),
    )


# Motion thresholds reported for basic devices, which do not send them.
BASIC_THRESHOLD_MOTION = 8
BASIC_THRESHOLD_UNMOTION = 0


def basic_position_facts(basic: DataFrame) -> DataFrame:
    """Flat fact of a basic (TTU) device message, in the same table as the full facts."""
    return basic.select(
        "message_id",
        "vehicle",
        "customer",
        "position_ts",
        "received_at",
        "protocol",
        "device_class",
        "latitude",
        "longitude",
        "speed",
        "heading",
        "odometer",
        "hour_meter",
        "battery_ext",
        "battery_int",
        "ignition",
        "gps_valid",
        "from_memory",
        F.when(F.col("battery_ext") == 1, F.lit("MAIN")).otherwise(F.lit("BATTERY")).alias("power_label"),
        F.lit(BASIC_THRESHOLD_MOTION).alias("threshold_motion"),
        F.lit(BASIC_THRESHOLD_UNMOTION).alias("threshold_unmotion"),
    )


def all_position_facts(full: DataFrame, basic: DataFrame) -> DataFrame:
    """Full and basic facts in one table; columns a kind lacks are null."""
    return position_facts(full).unionByName(basic_position_facts(basic), allowMissingColumns=True)
