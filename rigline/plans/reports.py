"""Partner report jobs (nested documents) and their flat BI forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigline.functions import codes
from rigline.operators import bi_tables as bi
from rigline.operators import dimensions as dim
from rigline.operators import odometer as odo
from rigline.operators import positions as pos
from rigline.operators import reports as rep
from rigline.operators import runs as run_ops
from rigline.operators import trip_stats as ts
from rigline.operators import trips
from rigline.operators.report_state import ReportState
from rigline.plans.feeds import DEVICES_SQL, LAST_SEEN_STATE_SQL
from rigline.plans.lake import BACKFILL_FIRMWARE_SQL, FIRMWARE_RELEASE_SQL, POSITION_TS_SQL
from rigline.plans.runs import partner_alerts
from rigline.session import materialize
from rigline.sources import broker, sinks
from rigline.sources.tables import Tables

PARTNER_DOMAINS = (1, 2)
REPORT_WINDOW = ("2024-03-16 00:00:00", "2024-03-18 00:00:00")
BI_PRODUCT = "TRAILER_BI"
INTERVENTION_WINDOW = ("2024-03-04 00:00:00", "2024-03-18 00:00:00")


def _context(spark: SparkSession, base: str, domains):
    t = Tables(spark, base)
    directory = dim.device_directory(t.equipment, domains)
    seen = dim.heartbeat_last_seen(broker.heartbeats(t.broker_messages))
    return t, directory, seen


def index_report(spark: SparkSession, base: str, start: str = REPORT_WINDOW[0], end: str = REPORT_WINDOW[1],
                 domains=PARTNER_DOMAINS, state: ReportState | None = None) -> DataFrame:
    """Index documents of a partner's devices; with ``state`` only the window's positions are read."""
    t, directory, seen = _context(spark, base, domains)
    return rep.index_documents(t.positions, directory, _odometers(t.positions, state), seen, start, end, _firmware(state))


def monitoring_report(spark: SparkSession, base: str, start: str = REPORT_WINDOW[0], end: str = REPORT_WINDOW[1],
                      domains=PARTNER_DOMAINS, state: ReportState | None = None) -> DataFrame:
    """Monitoring documents of a partner's devices; with ``state`` only the window's positions are read."""
    t, directory, seen = _context(spark, base, domains)
    return rep.monitoring_documents(t.positions, directory, seen, start, end, _firmware(state))


def _odometers(positions: DataFrame, state: ReportState | None) -> DataFrame:
    return state.odometers() if state else odo.odometer_state(odo.cumulative_odometer(positions))


def _firmware(state: ReportState | None) -> DataFrame | None:
    return state.firmware() if state else None


def _trip_tables(positions: DataFrame, devices: DataFrame, start: str, end: str, closed_start: bool = False,
                 state: ReportState | None = None):
    """Summary and statistics of the devices' trips that begin in the window.

    Payloads are read and stored only for the positions of those trips.  With
    ``state`` the trips are those stored for the window's days, and no other
    positions are read.
    """
    positions = positions.join(devices.select("vehicle"), "vehicle", "left_semi")
    begins = rep.in_window(F.col("trip_begin_ts"), start, end, closed_start)
    if state is None:
        episodes = trips.segment_trips(positions)
    else:
        first, last = F.to_date(F.lit(start)), F.to_date(F.lit(end))  # a trip lies within one day
        episodes = state.trips.read(first, last).join(devices.select("vehicle"), "vehicle", "left_semi")
        low, high = (F.unix_timestamp(d.cast("timestamp")) for d in (first, F.date_add(last, 1)))
        positions = positions.filter((F.col("position_time") >= low) & (F.col("position_time") < high))
    episodes = materialize(episodes.filter(begins))
    summary = trips.trip_summary(episodes, positions, _firmware(state))
    # Five statistics read the trip positions; materialise them once.
    tp = materialize(ts.trip_positions(episodes, positions))
    return (
        summary,
        ts.trip_brake_power_stats(tp),
        ts.trip_elevation(tp),
        ts.trip_tyre_stats(tp),
        ts.trip_temperature_stats(tp),
        ts.trip_asset_stats(tp),
    )


def status_report(spark: SparkSession, base: str, start: str = REPORT_WINDOW[0], end: str = REPORT_WINDOW[1],
                  domains=PARTNER_DOMAINS, trip_mode: str | None = None, state: ReportState | None = None) -> DataFrame:
    """Status documents of a partner's devices; with ``state`` only the window's days are read."""
    t = Tables(spark, base)
    directory = dim.device_directory(t.equipment, domains, installed_only=False)
    docs = rep.status_documents(*_trip_tables(t.positions, directory, start, end, state=state), directory, start, end, trip_mode)
    return _uncovered(docs, t).drop("vehicle", "trip_begin_ts")


def _uncovered(trips: DataFrame, t: Tables) -> DataFrame:
    """Trips that begin after their device's last heartbeat on the second feed, with the firmware's release text."""
    seen = dim.heartbeat_last_seen(broker.heartbeats(t.broker_messages))
    release = codes.firmware_release(F.col("RORelease").cast("string"))
    return rep.uncovered_trips(trips, seen, "ROName").withColumn("RORelease", release)


def uncovered_trips(spark: SparkSession, base: str, domains=PARTNER_DOMAINS) -> DataFrame:
    """Trips of a partner's devices that the second feed has not covered, with device identity and firmware release."""
    t = Tables(spark, base)
    devices = dim.device_directory(t.equipment, domains, installed_only=False).drop("customer")
    positions = t.positions.join(devices.select("vehicle"), "vehicle", "left_semi")
    summary = trips.trip_summary(trips.segment_trips(positions), positions)
    seen = dim.heartbeat_last_seen(broker.heartbeats(t.broker_messages))
    return rep.uncovered_trips(summary.join(devices, "vehicle"), seen).select(
        "equipment_id",
        "vehicle",
        F.col("trip_begin_ts").alias("trip_begin"),
        F.col("trip_end_ts").alias("trip_end"),
        "ro_name",
        "external_id",
        "vid",
        codes.firmware_release(F.col("software_version")).alias("release"),
    )


def intervention_report(spark: SparkSession, base: str, start: str = INTERVENTION_WINDOW[0],
                        end: str = INTERVENTION_WINDOW[1]) -> DataFrame:
    t = Tables(spark, base)
    return rep.intervention_documents(t.work_orders, t.equipment, start, end)


def fleet_status_export(spark: SparkSession, base: str) -> DataFrame:
    return rep.fleet_status_records(Tables(spark, base).positions)


def _product_directory(t: Tables, product: str) -> DataFrame:
    e = dim.installed_equipment(t.equipment).filter(F.col("product") == product)
    return dim.device_directory(e, None)


def bi_index(spark: SparkSession, base: str, start: str = REPORT_WINDOW[0], end: str = REPORT_WINDOW[1],
             product: str = BI_PRODUCT, state: ReportState | None = None) -> DataFrame:
    """Index export as flat rows for devices of a product; ``bi_index_slots`` has their coupled assets."""
    t = Tables(spark, base)
    seen = dim.heartbeat_last_seen(broker.heartbeats(t.broker_messages))
    docs = rep.index_documents(t.positions, _product_directory(t, product), _odometers(t.positions, state), seen, start, end, _firmware(state))
    return docs.drop("WSNVIDList").distinct()


def bi_monitoring(spark: SparkSession, base: str, start: str = REPORT_WINDOW[0], end: str = REPORT_WINDOW[1],
                  product: str = BI_PRODUCT) -> DataFrame:
    """Scalar table of the monitoring export for devices of a product."""
    t = Tables(spark, base)
    seen = dim.heartbeat_last_seen(broker.heartbeats(t.broker_messages))
    docs = rep.monitoring_documents(t.positions, _product_directory(t, product), seen, start, end)
    nested = {"TPMSList", "WSNVIDList", "WSNTesList", "WSNDosList", "ReeferCompartmentList", "PowerSourceList",
              "ReeferDigitalInputsList", "ReeferToNextMaintenanceList"}
    main, battery = (F.get("PowerSourceList", i) for i in (0, 1))
    power = [main["Active"].alias("PowerSource"), main["Voltage"].alias("MainVoltage")]
    power += [battery[c].alias(f"Battery{c}") for c in ("Voltage", "ChargePercent", "ChargeState", "Temperature")]
    scalars = docs.select(*[c for c in docs.columns if c not in nested], *power, "GNSS.*", "EBS.*", "TPMSRcu.*")
    return scalars.drop("GNSS", "EBS", "TPMSRcu").distinct()


def bi_status(spark: SparkSession, base: str, start: str = REPORT_WINDOW[0], end: str = REPORT_WINDOW[1],
              product: str = BI_PRODUCT) -> DataFrame:
    """Status export as one row per trip (window closed at both ends) for devices of a product.

    ``bi_status_tyres`` and ``bi_status_sensors`` have the statistics of its sensors.
    """
    t = Tables(spark, base)
    directory = _product_directory(t, product)
    docs = rep.status_documents(*_trip_tables(t.positions, directory, start, end, closed_start=True), directory, start, end,
                                closed_start=True)
    return _uncovered(docs.drop("TPMSStatusList", "TPMSRcuList", "WSNTesStatusList", "WSNVIDStatusList"), t)


def write_alerts_report(spark: SparkSession, base: str, out: str, partner_id: int = 11,
                        start: str = REPORT_WINDOW[0], end: str = REPORT_WINDOW[1]) -> DataFrame:
    """Write the partner's alerts as XML (row tag 'alert') and return the high-water mark row."""
    alerts = partner_alerts(Tables(spark, base).alerts, partner_id, start, end)
    sinks.write_report(alerts.drop("raised_at"), f"{out}/alerts", "xml", row_tag="alert", root_tag="alerts")
    return run_ops.high_water_mark(alerts, "raised_at", start, {"partner_id": partner_id})


def write_partner_reports(spark: SparkSession, base: str, out: str, gzip: bool = True) -> None:
    """Write index, monitoring and status XML documents and the intervention JSON."""
    sinks.write_report(index_report(spark, base), f"{out}/index", "xml", "trailerIndex", "trailerIndexList", gzip,
                       sort_by=["EvtDateTime"])
    sinks.write_report(monitoring_report(spark, base), f"{out}/monitoring", "xml", "trailerMonitoring",
                       "trailerMonitoringList", gzip, sort_by=["EvtDateTime"])
    sinks.write_report(status_report(spark, base), f"{out}/status", "xml", "trailerStatus", "trailerStatusList", gzip)
    sinks.write_report(intervention_report(spark, base), f"{out}/intervention", "json", gzip=gzip)


def write_bi_exports(spark: SparkSession, base: str, out: str, start: str = REPORT_WINDOW[0], end: str = REPORT_WINDOW[1],
                     product: str = BI_PRODUCT) -> None:
    """Write the BI tables (index, monitoring and status rows, and the tables of their lists)
    into the new folder ``out``."""
    tables = {
        "index": bi_index(spark, base, start, end, product),
        "index_slots": bi_index_slots(spark, base, product),
        "monitoring": bi_monitoring(spark, base, start, end, product),
        "monitoring_positions": bi_monitoring_positions(spark, base, product),
        "monitoring_tyres": bi_monitoring_tyres(spark, base, product),
        "monitoring_sensors": bi_monitoring_sensors(spark, base, product),
        "monitoring_reefer": bi_monitoring_reefer(spark, base, product),
        "status": bi_status(spark, base, start, end, product),
        "status_tyres": bi_status_tyres(spark, base, product),
        "status_sensors": bi_status_sensors(spark, base, product),
    }
    for name, table in tables.items():
        sinks.write_table(table, f"{out}/{name}", mode="errorifexists")


def _product_positions(spark: SparkSession, base: str, product: str) -> DataFrame:
    t = Tables(spark, base)
    return bi.product_positions(t.positions, t.equipment, product)


def _product_devices(t: Tables, product: str) -> DataFrame:
    return bi.product_devices(t.equipment, dim.heartbeat_last_seen(broker.heartbeats(t.broker_messages)), product)


def bi_monitoring_positions(spark: SparkSession, base: str, product: str = BI_PRODUCT) -> DataFrame:
    """Identity, place, active power source and diagnostics of every position of the BI monitoring export."""
    t = Tables(spark, base)
    devices = _product_devices(t, product)
    positions = t.positions.join(devices.select("vehicle"), "vehicle", "left_semi")
    return bi.device_positions(positions, devices, pos.backfill_firmware(positions))


def _trip_messages(spark: SparkSession, base: str, product: str) -> DataFrame:
    t = Tables(spark, base)
    devices = _product_devices(t, product)
    positions = t.positions.join(devices.select("vehicle"), "vehicle", "left_semi")
    return bi.trip_messages(trips.segment_trips(positions), positions, devices)


def bi_status_tyres(spark: SparkSession, base: str, product: str = BI_PRODUCT) -> DataFrame:
    """Tyre sensors of every trip of the BI status export."""
    return bi.trip_tyres(_trip_messages(spark, base, product))


def bi_status_sensors(spark: SparkSession, base: str, product: str = BI_PRODUCT) -> DataFrame:
    """Temperature probes and coupled assets of every trip of the BI status export."""
    return bi.trip_sensors(materialize(_trip_messages(spark, base, product)))


def bi_index_slots(spark: SparkSession, base: str, product: str = BI_PRODUCT) -> DataFrame:
    """Coupled-asset slots of the BI index export."""
    return bi.asset_slots(_product_positions(spark, base, product))


def bi_monitoring_tyres(spark: SparkSession, base: str, product: str = BI_PRODUCT) -> DataFrame:
    """Valid tyre readings of the BI monitoring export."""
    return bi.tyre_readings(_product_positions(spark, base, product))


def bi_monitoring_sensors(spark: SparkSession, base: str, product: str = BI_PRODUCT) -> DataFrame:
    """Wireless sensors of the BI monitoring export."""
    return bi.wireless_sensors(_product_positions(spark, base, product))


def bi_monitoring_reefer(spark: SparkSession, base: str, product: str = BI_PRODUCT) -> DataFrame:
    """Refrigeration units of the BI monitoring export."""
    return bi.refrigeration(_product_positions(spark, base, product))


def power_sources(spark: SparkSession, base: str) -> DataFrame:
    """Main supply and battery of every position."""
    return bi.power_sources(Tables(spark, base).positions)


# Reference SQL (DuckDB dialect).

_BI_DEVICES = f"""
SELECT d.*, s.last_seen::TIMESTAMP AS last_seen FROM ({DEVICES_SQL}) d LEFT JOIN ({LAST_SEEN_STATE_SQL}) s USING (ro_name)
WHERE d.vehicle IN (SELECT vehicle FROM equipment WHERE product = '{BI_PRODUCT}')
"""

BI_MONITORING_POSITIONS_SQL = f"""
WITH f AS (SELECT b.vehicle, r.release FROM ({BACKFILL_FIRMWARE_SQL}) b LEFT JOIN ({FIRMWARE_RELEASE_SQL}) r ON r.software_version = b.firmware),
p AS (SELECT *, {POSITION_TS_SQL} AS position_ts, diag.content AS c, diag.content.power_source = false AS battery FROM positions)
SELECT DISTINCT d.equipment_id, p.vehicle, p.position_ts, d.ro_name, d.vid, f.release, p.latitude, p.longitude, p.odometer,
  p.diag.header.payload_cause AS cause, c.gnss_altitude AS altitude, c.gnss_heading AS heading, c.gnss_hdop AS hdop,
  c.device_temperature AS device_temperature, c.vehicle_motion AS transport_mode,
  CASE WHEN diag IS NOT NULL THEN CASE WHEN c.vehicle_motion = 1 THEN 0 ELSE 1 END END AS in_motion,
  CASE WHEN diag IS NOT NULL THEN CASE WHEN c.can_activity = 2 THEN 1 ELSE 0 END END AS can_connected,
  CASE WHEN battery THEN 1 ELSE 0 END AS on_battery,
  CASE WHEN battery THEN c.battery_voltage ELSE c.vehicle_voltage END AS voltage,
  CASE WHEN battery THEN c.battery_charge_level * 20 END AS charge_percent,
  CASE WHEN battery THEN c.battery_charge_state END AS charge_state,
  CASE WHEN battery THEN c.battery_temperature END AS battery_temperature
FROM p JOIN ({_BI_DEVICES}) d USING (vehicle) LEFT JOIN f USING (vehicle)
WHERE d.last_seen IS NULL OR p.position_ts > d.last_seen
"""
