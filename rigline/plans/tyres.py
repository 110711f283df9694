"""Tyre jobs: readings of entitled vehicles, daily summaries, stream-equivalent batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rigline.operators import safety, tyres
from rigline.plans.safety import RESTAGE_LATE_DAYS_SQL, RESTAGE_WINDOW, ZONE_GROUP
from rigline.session import materialize
from rigline.sources import broker, sinks
from rigline.sources.tables import Tables


def daily_tyre_readings(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return tyres.tyre_readings(t.positions, t.entitlements)


def tyre_daily(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    readings = tyres.tyre_readings(t.positions, t.entitlements)
    return tyres.tyre_daily(spark, readings, t.vehicle_zones)


def _late_days(spark: SparkSession, base: str, zone_group, start: str, end: str, lookback_days: int):
    """Restaged rows of the zone group and the tyre readings in them."""
    t = Tables(spark, base)
    staged = safety.restage_late_days(spark, t.positions, t.vehicle_zones, zone_group, start, end, lookback_days)
    rows = safety.staged_positions(t.positions, staged, start, end, lookback_days)
    return staged, tyres.late_readings(tyres.tyre_readings(rows, t.entitlements), t.vehicle_zones, start, end)


def late_day_tyre_rerun(
    spark: SparkSession, base: str, zone_group=ZONE_GROUP, start: str = RESTAGE_WINDOW[0], end: str = RESTAGE_WINDOW[1],
    lookback_days: int = 5,
) -> DataFrame:
    """Daily tyre summary of the vehicle-days that received late data in (start, end]."""
    return tyres.late_day_summary(_late_days(spark, base, zone_group, start, end, lookback_days)[1])


def stream_tyre_readings(spark: SparkSession, base: str) -> DataFrame:
    """Batch form of the tyre-reading stream: first delivery per reading key."""
    full = broker.full_positions(Tables(spark, base).broker_messages)
    return tyres.first_reading(tyres.stream_readings(full)).drop("arrival")


def tyre_snapshot_messages(spark: SparkSession, base: str) -> DataFrame:
    full = broker.full_positions(Tables(spark, base).broker_messages)
    return tyres.tyre_snapshots(full)


def sensor_health(spark: SparkSession, base: str) -> DataFrame:
    full = broker.full_positions(Tables(spark, base).broker_messages)
    return tyres.sensor_health(full)


def run_daily_tyre_readings(spark: SparkSession, base: str, target: str) -> DataFrame:
    """Append readings not stored yet (every column is part of the key)."""
    readings = daily_tyre_readings(spark, base)
    return sinks.append_new(spark, readings, target, readings.columns, prune_on="position_ts")


def run_late_day_tyre_rerun(
    spark: SparkSession, base: str, readings: str, summary_snapshot: str, zone_group=ZONE_GROUP,
    start: str = RESTAGE_WINDOW[0], end: str = RESTAGE_WINDOW[1], lookback_days: int = 5,
) -> int:
    """Append the new readings of late days to ``readings`` and replace the summary rows of those days.

    A window that runs twice leaves the readings and the newest summary as they were.
    """
    staged, late = _late_days(spark, base, zone_group, start, end, lookback_days)
    late = materialize(late)
    new = late.filter("is_new").drop("local_date", "is_new")
    sinks.append_new(spark, new, readings, new.columns, prune_on="position_ts")
    summary = tyres.late_day_summary(late)
    stored = sinks.latest_snapshot(spark, summary_snapshot)
    if stored is not None:
        touched = staged.select("local_date", "vehicle").distinct()
        summary = stored.join(touched, ["local_date", "vehicle"], "left_anti").unionByName(summary)
    return sinks.write_snapshot(spark, summary, summary_snapshot)


# Reference SQL (DuckDB dialect) stating what each job returns.

_LOCATION = (
    "CASE WHEN device_position BETWEEN 1 AND 3 AND sensor_index BETWEEN 0 AND 11 THEN "
    "'0x' || lpad(upper(hex((device_position - 1) * 64 + (sensor_index // 4) * 16 + sensor_index % 4)), 2, '0') END"
)

_VALID = "s.status = 'activated' AND s.com = 2 AND s.identifier > 0 AND s.identifier < 4294967293"

DAILY_TYRE_READINGS_SQL = f"""
WITH r AS (
  SELECT vehicle, customer, position_time, received_at, odometer, t.content.device_position AS device_position,
         unnest(t.content.sensors) AS s
  FROM (SELECT *, unnest(tpm) AS t FROM positions
        WHERE vehicle IN (SELECT vehicle FROM entitlements WHERE starts_with(feature, 'TPMS_MONITOR')))
  WHERE t.content.device_serial > 0
)
SELECT DISTINCT vehicle, customer, make_timestamp(CAST(trunc(position_time * 1000000) AS BIGINT)) AS position_ts,
  received_at, device_position, s.index AS sensor_index, s.identifier AS sensor_id,
  {_LOCATION.replace('sensor_index', 's.index')} AS tyre_location, s.pressure AS pressure, s.temperature AS temperature,
  odometer
FROM r WHERE {_VALID}
"""

TYRE_DAILY_SQL = f"""
WITH live AS (
  SELECT vehicle, zone FROM vehicle_zones WHERE deleted_at IS NULL
  QUALIFY row_number() OVER (PARTITION BY vehicle ORDER BY assigned_at DESC, assignment_id DESC) = 1
), z AS (
  SELECT vehicle, CASE WHEN zone IN (SELECT name FROM pg_timezone_names()) THEN zone END AS tz FROM live
), r AS ({DAILY_TYRE_READINGS_SQL})
SELECT CAST(timezone(coalesce(z.tz, 'UTC'), r.position_ts AT TIME ZONE 'UTC') AS DATE) AS local_date,
  r.vehicle, r.customer,
  coalesce(min(nullif(pressure, 0)), 0) AS min_pressure,
  coalesce(max(nullif(temperature, 0)), 0) AS max_temperature,
  (max(odometer) - min(odometer)) / 10.0 AS km
FROM r LEFT JOIN z USING (vehicle)
GROUP BY ALL
"""

LATE_DAY_TYRE_RERUN_SQL = f"""
WITH live AS (
  SELECT vehicle, zone FROM vehicle_zones WHERE deleted_at IS NULL
  QUALIFY row_number() OVER (PARTITION BY vehicle ORDER BY assigned_at DESC, assignment_id DESC) = 1
), r AS (
  SELECT r.*, CAST(timezone('America/Sao_Paulo', r.position_ts AT TIME ZONE 'UTC') AS DATE) AS local_date
  FROM ({DAILY_TYRE_READINGS_SQL}) r
  WHERE r.vehicle IN (SELECT vehicle FROM live WHERE zone = 'America/Sao_Paulo')
), staged AS ({RESTAGE_LATE_DAYS_SQL})
SELECT r.local_date, r.vehicle, r.customer,
  coalesce(min(nullif(pressure, 0)), 0) AS min_pressure,
  coalesce(max(nullif(temperature, 0)), 0) AS max_temperature,
  (max(odometer) - min(odometer)) / 10.0 AS km,
  count(*) FILTER (WHERE r.received_at > TIMESTAMPTZ '2024-03-10 00:00:00+00') AS new_readings
FROM r WHERE (r.vehicle, r.local_date, r.received_at) IN (SELECT (vehicle, local_date, received_at) FROM staged)
GROUP BY ALL
"""

_FULL_SQL = """
WITH m AS (
  SELECT message_id, broker_time,
    CASE WHEN json_valid(value) AND json_type(value, '$.summaryDevice.jsonData') = 'OBJECT'
      THEN json_extract(value, '$.summaryDevice.jsonData') END AS j
  FROM broker_messages WHERE topic = 'positions'
), full_messages AS (
  SELECT message_id, broker_time,
    TRY_CAST(json_extract(j, '$.veiculo') AS BIGINT) AS vehicle,
    TRY_CAST(json_extract(j, '$.cliente') AS BIGINT) AS customer,
    TRY_CAST(json_extract(j, '$.data_posicao') AS DOUBLE) AS position_time,
    TRY_CAST(json_extract(j, '$.latitude') AS DOUBLE) AS latitude,
    TRY_CAST(json_extract(j, '$.longitude') AS DOUBLE) AS longitude,
    json_transform(json_extract(j, '$.payload_tpm'),
      '[{"content": {"device_serial": "BIGINT", "device_position": "INTEGER", "sensors": [{"index": "INTEGER",
        "identifier": "BIGINT", "status": "VARCHAR", "com": "INTEGER", "pressure": "BIGINT", "temperature": "DOUBLE",
        "alert_battery": "BOOLEAN"}]}}]') AS tpm
  FROM m
  WHERE j IS NOT NULL AND TRY_CAST(json_extract(j, '$.protocolo') AS INTEGER) IN (83, 131)
    AND json_type(j, '$.pyaload_diag') = 'OBJECT'
    AND TRY_CAST(json_extract(j, '$.data_posicao') AS DOUBLE) <= epoch(broker_time) + 300
)
"""

STREAM_TYRE_READINGS_SQL = (
    _FULL_SQL
    + f""", r AS (
  SELECT message_id, broker_time, vehicle, customer, position_time, t.p AS p, t.c.device_position AS device_position,
         unnest(t.c.sensors) AS s
  FROM (SELECT *, unnest(list_transform(tpm, lambda x, i: {{'c': x.content, 'p': i}})) AS t FROM full_messages)
  WHERE t.c.device_serial > 0
)
SELECT vehicle, make_timestamp(CAST(trunc(position_time * 1000000) AS BIGINT)) AS position_ts, device_position,
  s.index AS sensor_index, customer, s.identifier AS sensor_id,
  {_LOCATION.replace('sensor_index', 's.index')} AS tyre_location,
  s.pressure AS pressure, CAST(trunc(s.temperature) AS BIGINT) AS temperature
FROM r WHERE {_VALID}
QUALIFY row_number() OVER (PARTITION BY vehicle, position_time, device_position, s.index
                           ORDER BY broker_time, message_id, p) = 1
"""
)

SENSOR_HEALTH_SQL = (
    _FULL_SQL
    + f""", r AS (
  SELECT vehicle, customer, make_timestamp(CAST(trunc(position_time * 1000000) AS BIGINT)) AS position_ts,
    t.c.device_position AS device_position, unnest(t.c.sensors) AS s
  FROM (SELECT *, unnest(list_transform(tpm, lambda x: {{'c': x.content}})) AS t FROM full_messages)
  WHERE t.c.device_serial > 0
), v AS (
  SELECT vehicle, max(make_timestamp(CAST(trunc(position_time * 1000000) AS BIGINT))) AS last_seen
  FROM full_messages GROUP BY vehicle
)
SELECT customer, vehicle, s.identifier AS sensor_id, min(position_ts) AS first_seen, any_value(v.last_seen) AS last_seen,
  min(CASE WHEN s.alert_battery THEN position_ts END) AS first_battery_alert,
  arg_max_null({_LOCATION.replace('sensor_index', 's.index')}, (position_ts, device_position, s.index)) AS tyre_location
FROM r JOIN v USING (vehicle)
WHERE {_VALID}
GROUP BY customer, vehicle, s.identifier
"""
)

TYRE_SNAPSHOT_MESSAGES_SQL = (
    _FULL_SQL
    + f""", p AS (
  SELECT message_id, vehicle, position_time, latitude, longitude, t.p AS payload_ordinal,
    list_filter(t.c.sensors, lambda s: {_VALID}) AS valid
  FROM (SELECT *, unnest(list_transform(tpm, lambda x, i: {{'c': x.content, 'p': i}})) AS t FROM full_messages)
)
SELECT message_id, CAST(payload_ordinal AS INTEGER) AS payload_ordinal, vehicle,
  make_timestamp(CAST(trunc(position_time * 1000000) AS BIGINT)) AS position_ts, latitude, longitude,
  coalesce(list_transform(
    list_sort(list_transform(valid, lambda s: {{'k': -s.temperature, 'i': s.index, 'id': s.identifier,
                                               'p': s.pressure, 't': s.temperature}})),
    lambda s: {{'index': s.i, 'identifier': s.id, 'pressure': s.p, 'temperature': s.t}}),
    CAST([] AS STRUCT("index" INTEGER, identifier BIGINT, pressure BIGINT, temperature DOUBLE)[])) AS sensors,
  list_max(list_transform(valid, lambda s: s.temperature)) AS max_temperature,
  list_min(list_transform(valid, lambda s: s.pressure)) AS min_pressure
FROM p
"""
)
