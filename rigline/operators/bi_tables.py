"""Flat tables of the BI exports: one row per list entry of every position of a product's customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigline.functions import codes
from rigline.functions.time import epoch_to_ts
from rigline.operators import dimensions as dim


def product_positions(positions: DataFrame, equipment: DataFrame, product: str) -> DataFrame:
    """Positions of all customers that have, or had, a device of ``product``."""
    customers = equipment.filter(F.col("product") == product).select("customer").distinct()
    return positions.join(customers, "customer", "left_semi").withColumn("position_ts", epoch_to_ts(F.col("position_time")))


def _entries(positions: DataFrame, payloads: str, entry_list: str, keep_empty: bool = False) -> DataFrame:
    """``e``: entries of a list in every payload; with ``keep_empty`` one null entry where there is none."""
    explode = F.explode_outer if keep_empty else F.explode
    elements = positions.select("vehicle", "position_ts", explode(payloads).alias("p"))
    return elements.select("vehicle", "position_ts", "p", explode(f"p.content.{entry_list}").alias("e"))


def _rows(entries: DataFrame, kind: str, columns: dict[str, str], values: dict[str, Column]) -> DataFrame:
    """Rows of ``kind`` with the typed ``columns``, null where ``values`` has none."""
    filled = [values.get(name, F.lit(None)).cast(type_).alias(name) for name, type_ in columns.items()]
    return entries.select("vehicle", "position_ts", F.lit(kind).alias("kind"), *filled)


def asset_slots(positions: DataFrame) -> DataFrame:
    """Distinct coupled-asset slots, empty ones included; positions without any have one row of nulls."""
    e = F.col("e")
    return (
        _entries(positions, "wsn", "vid", keep_empty=True)
        .select("vehicle", "position_ts", e["index"].alias("slot"), e["id"].alias("asset_id"), e["tag"].alias("tag"), e["battery_status"].alias("battery_status"))
        .distinct()
    )


def tyre_readings(positions: DataFrame) -> DataFrame:
    """Distinct readings of valid tyre sensors."""
    s, receiver = F.col("e"), F.col("p.content")
    flag = lambda value: F.when(value.cast("int") == 1, 1).otherwise(0)
    return (
        _entries(positions, "tpm", "sensors")
        .filter(codes.valid_sensor(s))
        .select(
            "vehicle",
            "position_ts",
            receiver["device_serial"].alias("receiver_id"),
            s["identifier"].alias("sensor_id"),
            codes.tyre_location(receiver["device_position"], s["index"]).alias("tyre_location"),
            s["pressure"].alias("pressure"),
            s["temperature"].alias("temperature"),
            flag(s["alert_battery"]).alias("low_battery"),
            flag(s["alert_pressure"]).alias("alert_pressure"),
            flag(s["alert_temp"]).alias("alert_temperature"),
            s["com"].alias("com_state"),
            flag(s["conf"]).alias("config_error"),
            s["mode"].alias("mode"),
        )
        .distinct()
    )


SENSOR_COLUMNS = {
    "sensor_index": "int", "asset_id": "long", "tag": "string", "temperature": "double",
    "door_status": "int", "door_counter": "int", "battery_status": "int",
}


def wireless_sensors(positions: DataFrame) -> DataFrame:
    """Distinct coupled-asset slots, temperature probes and doors, told apart by ``kind``."""
    e = F.col("e")
    common = {"sensor_index": e["index"], "battery_status": e["battery_status"]}
    rows = lambda kind, name, **values: _rows(_entries(positions, "wsn", name), kind, SENSOR_COLUMNS, common | values)
    assets = rows("ASSET", "vid", asset_id=e["id"], tag=e["tag"])
    probes = rows("TEMPERATURE", "tes", temperature=e["temperature"])
    return assets.union(probes).union(rows("DOOR", "dos", door_status=e["status"], door_counter=e["counter"])).distinct()


REEFER_COLUMNS = {
    "element_index": "int", "state": "int", "mode": "int", "setpoint": "double", "probe_state": "int", "probe_value": "double",
    "supply_air_state": "int", "supply_air_value": "double", "return_air_state": "int", "return_air_value": "double", "time_left": "long",
}


def refrigeration(positions: DataFrame) -> DataFrame:
    """Distinct compartments with the probe at their index, digital inputs and maintenance timers."""
    e = F.col("e")
    probe = F.when(e["index"] >= 0, F.get(F.col("p.content.temperature"), e["index"]))
    rows = lambda kind, name, **values: _rows(_entries(positions, "reefer", name), kind, REEFER_COLUMNS, {"element_index": e["index"]} | values)
    sent = ("state", "mode", "setpoint", "supply_air_state", "supply_air_value", "return_air_state", "return_air_value")
    compartments = rows("COMPARTMENT", "compartment", probe_state=probe["state"], probe_value=probe["value"], **{c: e[c] for c in sent})
    inputs = rows("INPUT", "digital_input", state=e["state"])
    return compartments.union(inputs).union(rows("MAINTENANCE", "maintenance", time_left=e["time"])).distinct()


def power_sources(positions: DataFrame) -> DataFrame:
    """Main supply and battery of each position with diagnostics, one distinct row each."""
    c = F.col("diag.content")
    source = lambda name, active, voltage, percent, state, temperature: F.struct(
        F.lit(name).alias("source"),
        F.when(active, 1).otherwise(0).alias("active"),
        voltage.alias("voltage"),
        percent.cast("int").alias("charge_percent"),
        state.cast("int").alias("charge_state"),
        temperature.cast("double").alias("temperature"),
    )
    none, warm = F.lit(None), F.when(c["battery_temperature"] > -50, c["battery_temperature"])
    both = F.array(
        source("MAIN", c["power_source"], c["vehicle_voltage"], none, none, none),
        source("BATTERY", ~c["power_source"], c["battery_voltage"], c["battery_charge_level"] * 20, c["battery_charge_state"], warm),
    )
    rows = positions.filter(F.col("diag").isNotNull()).select("vehicle", epoch_to_ts(F.col("position_time")).alias("position_ts"), F.explode(both).alias("s"))
    return rows.select("vehicle", "position_ts", "s.*").distinct()


def product_devices(equipment: DataFrame, last_seen: DataFrame, product: str) -> DataFrame:
    """Installed devices of all vehicles that have, or had, a device of ``product``, with their last time on the second feed."""
    vehicles = equipment.filter(F.col("product") == product).select("vehicle").distinct()
    return dim.device_directory(equipment, None).join(vehicles, "vehicle", "left_semi").join(last_seen, "ro_name", "left")


def device_positions(positions: DataFrame, devices: DataFrame, firmware: DataFrame) -> DataFrame:
    """Distinct positions of ``devices`` that the second feed has not covered: identity, place, active power source, diagnostics."""
    h, c = F.col("diag.header"), F.col("diag.content")
    on_battery = F.coalesce(~c["power_source"], F.lit(False))
    known = lambda value: F.when(F.col("diag").isNotNull(), value)
    flag = lambda condition: F.when(condition, 1).otherwise(0)
    rows = positions.withColumn("position_ts", epoch_to_ts(F.col("position_time"))).join(devices.drop("customer"), "vehicle")
    rows = rows.filter(F.col("last_seen").isNull() | (F.col("position_ts") > F.col("last_seen")))
    return (
        rows.join(firmware, "vehicle", "left")
        .select(
            "equipment_id",
            "vehicle",
            "position_ts",
            "ro_name",
            "vid",
            codes.firmware_release(F.col("firmware")).alias("release"),
            "latitude",
            "longitude",
            "odometer",
            h["payload_cause"].alias("cause"),
            c["gnss_altitude"].alias("altitude"),
            c["gnss_heading"].alias("heading"),
            c["gnss_hdop"].alias("hdop"),
            c["device_temperature"].alias("device_temperature"),
            c["vehicle_motion"].alias("transport_mode"),
            known(flag(~c["vehicle_motion"].eqNullSafe(1))).alias("in_motion"),
            known(flag(c["can_activity"] == 2)).alias("can_connected"),
            flag(on_battery).alias("on_battery"),
            F.when(on_battery, c["battery_voltage"]).otherwise(c["vehicle_voltage"]).alias("voltage"),
            F.when(on_battery, c["battery_charge_level"] * 20).cast("int").alias("charge_percent"),
            F.when(on_battery, c["battery_charge_state"]).cast("int").alias("charge_state"),
            F.when(on_battery, c["battery_temperature"]).alias("battery_temperature"),
        )
        .distinct()
    )


def trip_messages(episodes: DataFrame, positions: DataFrame, devices: DataFrame) -> DataFrame:
    """All copies of the positions of trips that the second feed has not covered for at least one device of the vehicle."""
    seen = devices.groupBy("vehicle").agg(F.min(F.coalesce("last_seen", F.lit("1900-01-01").cast("timestamp"))).alias("seen"))
    moving = episodes.filter("stop_move = 1").select("vehicle", "position_ts", F.col("trip_begin_ts").alias("trip_begin"))
    moving = moving.join(seen, "vehicle").filter(F.col("trip_begin") > F.col("seen")).drop("seen")
    rows = positions.select("vehicle", epoch_to_ts(F.col("position_time")).alias("position_ts"), "received_at", "tpm", "wsn")
    return rows.join(moving, ["vehicle", "position_ts"])


def _first(value: Column, name: str) -> Column:
    """The earliest non-null value; of several at the same time the greatest."""
    order = F.struct("position_ts", "received_at", (-value).alias("less"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), order))["value"].alias(name)


def _last(value: Column, name: str) -> Column:
    return F.max(F.when(value.isNotNull(), F.struct("position_ts", "received_at", value.alias("value"))))["value"].alias(name)


def trip_tyres(messages: DataFrame) -> DataFrame:
    """Per trip and valid tyre sensor the first, last, lowest and highest pressure and temperature."""
    when = ["vehicle", "trip_begin", "position_ts", "received_at"]
    receivers = messages.select(*when, F.explode("tpm.content").alias("c")).filter("c.device_serial IS NOT NULL")
    readings = receivers.select(*when, "c.device_serial", "c.device_position", F.explode("c.sensors").alias("s")).filter(codes.valid_sensor(F.col("s")))
    key = ["vehicle", "trip_begin", F.col("device_serial").alias("receiver_id"), "device_position", F.col("s.identifier").alias("sensor_id"), F.col("s.index").alias("sensor_index")]
    values = [
        f(F.col(f"s.{v}"), f"{n}_{v}") for v in ("pressure", "temperature")
        for n, f in (("first", _first), ("last", _last), ("min", lambda c, name: F.min(c).alias(name)), ("max", lambda c, name: F.max(c).alias(name)))
    ]
    return readings.groupBy(*key).agg(*values)


def trip_sensors(messages: DataFrame) -> DataFrame:
    """Per trip the temperature probes with their first, lowest and highest value, and the coupled assets with their last state."""
    when = ["vehicle", "trip_begin", "position_ts", "received_at"]
    entries = lambda name: messages.select(*when, F.explode("wsn.content").alias("c")).select(*when, F.explode(f"c.{name}").alias("e"))
    t, none = F.col("e.temperature"), F.lit(None)
    trip = ["vehicle", "trip_begin"]
    probes = entries("tes").filter(t > 0).groupBy(*trip, F.col("e.index").alias("sensor_index")).agg(
        _first(t, "first_temperature"), F.min(t).alias("min_temperature"), F.max(t).alias("max_temperature")
    )
    assets = entries("vid").filter("e.id > 0").groupBy(*trip, F.col("e.index").alias("sensor_index"), F.col("e.id").alias("asset_id")).agg(
        _last(F.col("e.tag"), "last_tag"), _last(F.col("e.battery_status"), "last_battery_status")
    )
    temperatures = ["first_temperature", "min_temperature", "max_temperature"]
    probes = probes.select(
        *trip, F.lit("TEMPERATURE").alias("kind"), "sensor_index", F.lit(0).cast("long").alias("asset_id"), *temperatures,
        none.cast("string").alias("last_tag"), none.cast("int").alias("last_battery_status"),
    )
    return probes.union(
        assets.select(*trip, F.lit("ASSET"), "sensor_index", "asset_id", *[none.cast("double") for _ in temperatures], "last_tag", "last_battery_status")
    )
