"""Partner report documents: index, monitoring, status, interventions, fleet status.

Each builder returns one nested row per document; ``sources.sinks.write_report``
turns them into XML (row tags trailerIndex, trailerMonitoring, trailerStatus,
alert) or JSON.  Sensor lists are built with higher-order functions on each
position's own arrays, so no family is multiplied by another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigline.functions import codes
from rigline.operators import dimensions as dim
from rigline.operators import positions as pos
from rigline.operators.trips import TRIP_KEY
from rigline.schemas import EBS_COUNTERS, EBS_MEASURES

ISO = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
CANCELLED = 3


def iso(ts: Column) -> Column:
    return F.date_format(ts, ISO)


def in_window(ts: Column, start, end, closed_start: bool = False) -> Column:
    lo = F.lit(start).cast("timestamp")
    hi = F.lit(end).cast("timestamp")
    return ((ts >= lo) if closed_start else (ts > lo)) & (ts <= hi)


def partner_positions(positions: DataFrame, directory: DataFrame, last_seen: DataFrame, start, end) -> DataFrame:
    """Positions of the partner's devices in (start, end] not yet covered by the second feed, one per vehicle and time.

    Of several messages for one position the first to arrive stands for it;
    ties are settled by a hash of the whole message, so reruns agree.
    The scan filter is on ``position_time`` so it reaches the Parquet reader.
    """
    lo = F.unix_micros(F.lit(start).cast("timestamp")) / 1e6
    hi = F.unix_micros(F.lit(end).cast("timestamp")) / 1e6
    p = positions.filter((F.col("position_time") > lo) & (F.col("position_time") <= hi))
    p = p.join(directory.select("vehicle").distinct(), "vehicle", "left_semi")
    message = F.struct(*p.columns)
    first = F.min_by(message, F.struct("received_at", F.xxhash64(*p.columns))).alias("m")
    p = pos.with_position_ts(p.groupBy("vehicle", "position_time").agg(first).select("m.*").drop("received_at"))
    tagged = p.join(directory.drop("customer"), "vehicle")
    seen = last_seen.withColumnRenamed("last_seen", "_seen")
    tagged = tagged.join(seen, "ro_name", "left")
    return tagged.filter(F.col("_seen").isNull() | (F.col("position_ts") > F.col("_seen"))).drop("_seen")


def firmware_by_vehicle(positions: DataFrame, directory: DataFrame, firmware: DataFrame | None = None) -> DataFrame:
    """Release text of the ``firmware`` (vehicle, firmware), by default the newest that the partner's vehicles reported."""
    if firmware is None:
        firmware = pos.backfill_firmware(positions.join(directory.select("vehicle"), "vehicle", "left_semi"))
    return firmware.select("vehicle", codes.firmware_release(F.col("firmware")).alias("RORelease"))


def vid_list(wsn: Column) -> Column:
    vid = F.get(wsn, 0)["content"]["vid"]
    kept = F.filter(vid, lambda v: v["id"].isNotNull() & (v["id"] != 0))
    return F.transform(
        kept,
        lambda v: F.struct(
            (v["index"] + 1).cast("string").alias("WSNVIDPosition"),
            v["id"].cast("string").alias("WSNVIDId"),
            v["tag"].alias("WSNVIDTag"),
            v["battery_status"].cast("string").alias("WSNVIDBatteryStatus"),
        ),
    )


def index_documents(
    positions: DataFrame, directory: DataFrame, odometer_state: DataFrame, last_seen: DataFrame, start, end,
    firmware: DataFrame | None = None,
) -> DataFrame:
    """One index document per distinct position of the partner's devices in the window."""
    p = partner_positions(positions, directory, last_seen, start, end)
    p = p.join(odometer_state.select("vehicle", (F.col("total") * 100).alias("VDist")), "vehicle", "left")
    p = p.join(firmware_by_vehicle(positions, directory, firmware), "vehicle", "left")
    docs = p.select(
        "vehicle",
        "position_ts",
        F.col("ro_name").alias("ROName"),
        iso(F.col("position_ts")).alias("EvtDateTime"),
        F.col("external_id").alias("TyreCheckID"),
        F.col("vid").alias("VID"),
        "RORelease",
        F.col("latitude").cast("float").alias("GPSLatitude"),
        F.col("longitude").cast("float").alias("GPSLongitude"),
        F.lit("").alias("GPSFixQuality"),
        iso(F.col("position_ts")).alias("GPSDateTime"),
        "VDist",
        F.col("odometer").alias("GPSTripDist"),
        F.when(F.col("diag.content.power_source"), 1).otherwise(0).alias("PowerSource"),
        vid_list(F.col("wsn")).alias("WSNVIDList"),
    ).distinct()
    return docs.sortWithinPartitions("position_ts").drop("vehicle", "position_ts")


def _camel(name: str) -> str:
    return "".join(part[:1].upper() + part[1:] for part in name.split("_"))


def ebs_measures(e: Column) -> list[Column]:
    """EBS measures (min/max/mean), counters halved (rounded down) and their on/off states."""
    cols = []
    for m in EBS_MEASURES:
        for s in ("min", "max", "mean"):
            cols.append(e[f"{m}_{s}"].alias(f"EBS{_camel(m)}{_camel(s)}"))
    for c in EBS_COUNTERS:
        n = e[f"{c}_counter"]
        cols.append(codes.counter_activations(n).alias(f"EBS{_camel(c)}Counter"))
        cols.append(codes.counter_state(n).alias(f"EBS{_camel(c)}State"))
    for k in (11, 12, 21, 22, 23):
        cols.append(e[f"msg_counter_{k}"].alias(f"EBS{k}MsgCounter"))
    return cols


def tyre_list(tpm: Column) -> Column:
    first = F.get(tpm, 0)["content"]
    valid = F.filter(first["sensors"], codes.valid_sensor)
    return F.transform(
        valid,
        lambda s: F.struct(
            codes.tyre_location(first["device_position"], s["index"]).alias("TyreLocation"),
            codes.lower_hex(s["identifier"]).alias("TyreSensorId"),
            s["pressure"].alias("TyrePressure"),
            s["temperature"].alias("TyreTemperature"),
            s["alert_pressure"].alias("TyrePressureAlert"),
            s["alert_battery"].alias("TyreBatteryAlert"),
            s["alert_temp"].alias("TyreTemperatureAlert"),
            (s["conf"] != 1).alias("TyreError"),
        ),
    )


def reefer_compartments(reefer: Column) -> Column:
    """Compartments of the first reefer payload, each paired with the probe at the same position."""
    r = F.get(reefer, 0)["content"]
    return F.transform(
        F.coalesce(r["compartment"], F.array()),
        lambda c, i: F.struct(
            c["index"].alias("CompartmentIndex"),
            c["state"].alias("CompartmentState"),
            c["mode"].alias("CompartmentMode"),
            c["setpoint"].alias("Setpoint"),
            c["supply_air_value"].alias("SupplyAirTemperature"),
            c["return_air_value"].alias("ReturnAirTemperature"),
            F.get(r["temperature"], i)["value"].alias("ProbeTemperature"),
        ),
    )


def monitoring_documents(
    positions: DataFrame, directory: DataFrame, last_seen: DataFrame, start, end, firmware: DataFrame | None = None
) -> DataFrame:
    """One monitoring document per distinct position of the partner's devices (first payload of each kind)."""
    p = partner_positions(positions, directory, last_seen, start, end)
    p = p.join(firmware_by_vehicle(positions, directory, firmware), "vehicle", "left")
    d = F.col("diag")
    e = F.get(F.col("ebs"), 0)["content"]
    w = F.get(F.col("wsn"), 0)["content"]
    r = F.get(F.col("reefer"), 0)["content"]
    t = F.get(F.col("tpm"), 0)["content"]
    power = F.array(
        F.struct(F.lit("MAIN").alias("PowerType"), d["content"]["vehicle_voltage"].alias("Voltage"),
                 F.when(d["content"]["power_source"], 1).otherwise(0).alias("Active"),
                 F.lit(None).cast("int").alias("ChargePercent"), F.lit(None).cast("int").alias("ChargeState"),
                 F.lit(None).cast("double").alias("Temperature")),
        F.struct(F.lit("BATTERY").alias("PowerType"), d["content"]["battery_voltage"].alias("Voltage"),
                 F.when(~d["content"]["power_source"], 1).otherwise(0).alias("Active"),
                 codes.battery_percent(d["content"]["battery_charge_level"], "monitoring").cast("int").alias("ChargePercent"),
                 d["content"]["battery_charge_state"].cast("int").alias("ChargeState"),
                 F.when(d["content"]["battery_temperature"] > -50, d["content"]["battery_temperature"]).cast("double").alias("Temperature")),
    )
    docs = p.select(
        "position_ts",
        F.col("ro_name").alias("ROName"),
        iso(F.col("position_ts")).alias("EvtDateTime"),
        F.col("external_id").alias("TyreCheckID"),
        F.col("vid").alias("VID"),
        "RORelease",
        F.struct(
            d["content"]["gnss_latitude"].alias("GPSLatitude"),
            d["content"]["gnss_longitude"].alias("GPSLongitude"),
            d["content"]["gnss_altitude"].alias("GPSAltitude"),
            d["content"]["gnss_speed"].alias("GPSSpeed"),
            d["content"]["gnss_heading"].alias("GPSHeading"),
            d["content"]["gnss_hdop"].alias("GPSHdop"),
            d["content"]["gnss_distance"].alias("GPSTripDist"),
        ).alias("GNSS"),
        power.alias("PowerSourceList"),
        d["content"]["device_temperature"].alias("ROTemperature"),
        d["content"]["vehicle_motion"].alias("VMotion"),
        (d["content"]["can_activity"] == 2).alias("EBSCanConnection"),
        d["content"]["threshold_motion"].alias("ThresholdMotionStart"),
        d["content"]["threshold_unmotion"].alias("ThresholdMotionEnd"),
        d["content"]["threshold_hdop"].alias("ThresholdHdop"),
        d["content"]["scheduled_period"].alias("ScheduledPeriod"),
        codes.lookup(codes.TRANSPORTS, d["content"]["vehicle_motion"]).alias("VTransportMode"),
        tyre_list(F.col("tpm")).alias("TPMSList"),
        F.struct(
            codes.lower_hex(t["device_serial"]).alias("TPMSRcuId"),
            t["device_position"].alias("TPMSRcuPosition"),
        ).alias("TPMSRcu"),
        t["system_pairing"].alias("TPMSPairing"),
        t["nominal_pressure"].alias("TPMSNominalPressure"),
        t["low_pressure_warning_thr"].alias("TPMSLowPressureWarningThreshold"),
        t["low_pressure_alert_thr"].alias("TPMSLowPressureAlertThreshold"),
        t["high_temperature_thr"].alias("TPMSHighTemperatureThreshold"),
        vid_list(F.col("wsn")).alias("WSNVIDList"),
        pos.temperature_list(w["tes"]).alias("WSNTesList"),
        pos.door_list(w["dos"]).alias("WSNDosList"),
        F.struct(*ebs_measures(e)).alias("EBS"),
        e["vhdr_vehicle_distance"].alias("EBSDist"),
        r["reefer_type"].alias("ReeferBrandModel"),
        r["unit_run_mode"].alias("ReeferUnitRunMode"),
        r["unit_power_mode"].alias("ReeferUnitPowerType"),
        r["unit_city_mode"].alias("ReeferUnitCityMode"),
        reefer_compartments(F.col("reefer")).alias("ReeferCompartmentList"),
        r["digital_input"].alias("ReeferDigitalInputsList"),
        r["fuel_state"].alias("ReeferFuelGaugeState"),
        r["fuel_level"].alias("ReeferFuelLevel"),
        r["time_engine"].alias("ReeferEngineUpTime"),
        r["time_standby"].alias("ReeferStandbyTime"),
        r["time_electric"].alias("ReeferElectricUpTime"),
        r["maintenance"].alias("ReeferToNextMaintenanceList"),
        r["reefer_battery_state"].alias("ReeferBatteryState"),
        r["reefer_battery_voltage"].alias("ReeferBatteryVoltage"),
        r["reefer_alarm_number"].alias("ReeferAlarmCode"),
    ).distinct()
    return docs.sortWithinPartitions("position_ts").drop("position_ts")


def uncovered_trips(device_trips: DataFrame, last_seen: DataFrame, name: str = "ro_name") -> DataFrame:
    """Trips that begin after their device's last time on the second feed; a device never seen there keeps all."""
    seen = last_seen.select(F.col("ro_name").alias(name), "last_seen")
    fresh = F.col("last_seen").isNull() | (F.col("trip_begin_ts") > F.col("last_seen"))
    return device_trips.join(seen, name, "left").filter(fresh).select(*device_trips.columns)


def status_documents(
    summary: DataFrame,
    brake_power: DataFrame,
    elevation: DataFrame,
    tyre_stats: DataFrame,
    temperature_stats: DataFrame,
    asset_stats: DataFrame,
    directory: DataFrame,
    start,
    end,
    trip_mode: str | None = None,
    closed_start: bool = False,
) -> DataFrame:
    """One status document per trip beginning in the window for the partner's devices.

    Per-trip statistics are aggregated to one row per trip before the joins,
    so every join is one-to-one on the trip key.
    """
    trips = summary.filter(in_window(F.col("trip_begin_ts"), start, end, closed_start))
    if trip_mode is not None:
        trips = trips.filter(F.col("trip_mode") == trip_mode)
    trips = trips.join(directory.select("vehicle", "ro_name", "external_id", "vid"), "vehicle")
    tyres = tyre_stats.groupBy(*TRIP_KEY).agg(
        F.array_sort(F.collect_list(F.struct(
            "device_position", "sensor_index", "sensor_id", "first_pressure", "last_pressure", "min_pressure",
            "max_pressure", "first_temperature", "last_temperature", "min_temperature", "max_temperature",
            "alert_battery", "com", "conf",
        ))).alias("TPMSStatusList"),
        F.array_sort(F.collect_set(F.struct("device_serial", "device_position", "nominal_pressure",
                                            "low_pressure_warning_thr", "low_pressure_alert_thr",
                                            "high_temperature_thr"))).alias("TPMSRcuList"),
    )
    temps = temperature_stats.groupBy(*TRIP_KEY).agg(
        F.array_sort(F.collect_list(F.struct("probe_index", "first_temperature", "min_temperature", "max_temperature")))
        .alias("WSNTesStatusList")
    )
    assets = asset_stats.groupBy(*TRIP_KEY).agg(
        F.array_sort(F.collect_list(F.struct("slot", "asset_id", "tag", "battery_status"))).alias("WSNVIDStatusList")
    )
    doc = (
        trips.join(brake_power, TRIP_KEY, "left")
        .join(elevation, TRIP_KEY, "left")
        .join(tyres, TRIP_KEY, "left")
        .join(temps, TRIP_KEY, "left")
        .join(assets, TRIP_KEY, "left")
    )
    return doc.select(
        F.col("ro_name").alias("ROName"),
        iso(F.col("trip_end_ts")).alias("EvtDateTime"),
        iso(F.col("reported_begin_ts")).alias("EventDateTimeFirstIndex"),
        F.col("vid").alias("VID"),
        F.col("external_id").alias("TyreCheckID"),
        F.col("software_version").alias("RORelease"),
        F.col("begin_latitude").alias("GPSStartLatitude"),
        F.col("end_latitude").alias("GPSEndLatitude"),
        F.col("begin_longitude").alias("GPSStartLongitude"),
        F.col("end_longitude").alias("GPSEndLongitude"),
        iso(F.col("trip_begin_ts")).alias("GPSStartDateTime"),
        iso(F.col("trip_end_ts")).alias("GPSEndDateTime"),
        F.col("km").alias("GPSVehDist"),
        F.col("begin_gnss_distance").alias("GPSStartVehDist"),
        F.col("end_gnss_distance").alias("GPSStopVehDist"),
        "trip_mode",
        "end_cause",
        F.col("load_average").alias("EBSLoadAverage"),
        F.col("service_brake_events").alias("EBSBrakeCount"),
        F.col("bus_connected").alias("EBSCanConnectionState"),
        F.col("amber_warning_events").alias("EBSWarningYellowCount"),
        F.col("red_warning_events").alias("EBSWarningRedCount"),
        F.col("abs_events").alias("EBSABSCount"),
        F.col("first_battery_voltage").alias("PowerBatteryStartVoltage"),
        F.col("last_battery_voltage").alias("PowerBatteryStopVoltage"),
        F.col("vdc_towing_events").alias("EBS11ebsVdcActiveTowedCounter"),
        F.col("rollover_events").alias("EBS12ropSystemCounter"),
        F.col("yaw_events").alias("EBS12ycSystemCounter"),
        F.col("vdc_towed_events").alias("EBS21ebsVdcActiveTowedCounter"),
        F.col("power_source").alias("PowerSource"),
        F.col("first_charge").alias("PowerChargeLevelFirst"),
        F.col("last_charge").alias("PowerChargeLevelLast"),
        F.col("climb_m").alias("PositCumulGradient"),
        F.col("descent_m").alias("NegatCumulGradient"),
        F.col("battery_powered_positions").alias("NumberOfPowerOff"),
        "TPMSStatusList",
        "TPMSRcuList",
        "WSNTesStatusList",
        "WSNVIDStatusList",
        "vehicle",
        "trip_begin_ts",
    )


def intervention_documents(orders: DataFrame, equipment: DataFrame, start, end) -> DataFrame:
    """Work orders with a status change in (start, end], one document per order.

    External ids come from all equipment rows of the vehicle, installed or not
    (all of their entries, deduplicated); items are counted by (type, action) without
    cancelled ones; empty lists become null.
    """
    changed = F.exists(F.col("history"), lambda h: in_window(h["changed_at"], start, end))
    o = orders.filter(changed)
    ids = (
        equipment
        .select("vehicle", F.explode("external_ids").alias("x"), dim.ro_name(F.col("model"), F.col("serial")).alias("ro"))
        .groupBy("vehicle")
        .agg(
            F.array_sort(F.collect_set(F.struct(F.col("x.id").alias("id"), F.col("x.name").alias("name")))).alias("ids"),
            F.min("ro").alias("ROName"),
        )
    )
    items = (
        o.select("order_id", F.explode("items").alias("i"))
        .filter(F.coalesce(F.col("i.status"), F.lit(0)) != CANCELLED)
        .groupBy("order_id", F.col("i.component_type").alias("componentType"), F.col("i.component_action").alias("componentAction"))
        .agg(F.sum("i.quantity").cast("int").alias("componentQuantity"))
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_list(F.struct("componentType", "componentAction", "componentQuantity"))).alias("items_"))
    )
    history = F.array_sort(
        F.transform("history", lambda h: F.struct(h["changed_at"].alias("at"), h["status"].alias("status"))),
    )
    mileage = F.when(
        F.col("mileage_value").isNotNull() & F.col("mileage_unit").isNotNull(),
        F.array(
            F.struct(F.lit("mileage").alias("key"), F.col("mileage_value").alias("value")),
            F.struct(F.lit("mileageUnit").alias("key"), F.col("mileage_unit").alias("value")),
        ),
    ).otherwise(F.array().cast("array<struct<key:string,value:string>>"))
    comments = F.transform(
        F.array_sort(F.transform(F.coalesce("comments", F.array()), lambda c: F.struct(c["written_at"].alias("at"), c["comment"].alias("c")))),
        lambda c: F.struct(F.lit("comment").alias("key"), c["c"].alias("value")),
    )
    fields = F.concat(mileage, comments)
    doc = o.join(ids, "vehicle", "left").join(items, "order_id", "left")
    return doc.select(
        F.col("order_id").alias("identifierIntervention"),
        F.when(F.size("ids") > 0, F.col("ids")).alias("vehicleExternalIdList"),
        "ROName",
        F.col("provider_id").alias("identifierInstallationCompany"),
        F.col("provider_name").alias("installationCompanyName"),
        F.col("provider_external_id").alias("externalInstallationCompanyId"),
        F.transform(history, lambda h: F.struct(h["status"].alias("status"), iso(h["at"]).alias("updateDateTime")))
        .alias("interventionStatusList"),
        F.col("order_type").alias("identifierInterventionType"),
        F.when(F.size("items_") > 0, F.col("items_")).alias("installationComponents"),
        F.col("customer").cast("string").alias("customerExternalId"),
        F.when(F.size(fields) > 0, fields).alias("onFieldInformation"),
    )


def fleet_status_records(positions: DataFrame) -> DataFrame:
    """27-column fleet status (rFMS-style) record per position."""
    d = F.col("diag")
    w = F.get(F.col("wsn"), 0)["content"]
    t = F.get(F.col("tpm"), 0)["content"]
    p = pos.with_position_ts(positions)

    def json_or_null(arr):
        return F.when(F.size(arr) > 0, F.to_json(arr))

    assets = json_or_null(pos.asset_list(w["vid"]))
    temps = json_or_null(
        F.transform(pos.temperature_list(w["tes"]), lambda x: F.struct(x["index"].alias("index"), F.round(x["temperature"], 1).alias("temperature")))
    )
    doors = json_or_null(
        F.transform(w["dos"], lambda x: F.struct(x["index"].alias("index"), x["status"].alias("status"), x["counter"].alias("counter")))
    )
    tyres = json_or_null(
        F.transform(
            F.filter(t["sensors"], codes.valid_sensor),
            lambda s: F.struct(
                codes.tyre_location(t["device_position"], s["index"]).alias("location"),
                F.round(s["pressure"] / 100000.0, 2).alias("pressure_bar"),
                F.round(s["temperature"], 1).alias("temperature_c"),
            ),
        )
    )
    motion = d["content"]["vehicle_motion"]
    return p.select(
        "vehicle",
        "customer",
        iso(F.col("position_ts")).alias("created_datetime"),
        iso(F.col("received_at")).alias("received_datetime"),
        F.lit("TRAILER").alias("vehicle_type"),
        F.lit("rFMS").alias("origin"),
        codes.lookup(codes.TRIGGERS, d["header"]["payload_cause"]).alias("trigger_type"),
        codes.lookup(codes.CAUSE_LABELS, d["header"]["payload_cause"]).alias("trigger_info"),
        codes.lookup(codes.TRANSPORTS, motion).alias("transport_type"),
        codes.lookup(codes.MOTION_LABELS, motion).alias("motion_state"),
        F.when(d["content"]["power_source"], F.lit("MAIN")).otherwise(F.lit("BATTERY")).alias("power_source"),
        "latitude",
        "longitude",
        d["content"]["gnss_altitude"].alias("altitude"),
        F.col("heading"),
        F.col("speed"),
        d["content"]["gnss_hdop"].alias("hdop"),
        (F.col("odometer") * 100).alias("total_distance_m"),
        d["content"]["vehicle_voltage"].alias("main_voltage"),
        d["content"]["battery_voltage"].alias("battery_voltage"),
        codes.battery_percent(d["content"]["battery_charge_level"], "stream").alias("battery_percent"),
        (d["content"]["can_activity"] == 2).alias("brake_bus_connected"),
        F.get(F.col("ebs"), 0)["content"]["axle_load_sum_mean"].alias("axle_load_kg"),
        assets.alias("assets_json"),
        temps.alias("temperatures_json"),
        doors.alias("doors_json"),
        tyres.alias("tyres_json"),
    )


def alerts_documents(parsed_alerts: DataFrame) -> DataFrame:
    return parsed_alerts.drop("raised_at")
