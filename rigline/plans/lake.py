"""Jobs over the landed position table: landing, deduplication and flat exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigline.operators import arrivals, couplings
from rigline.operators import odometer as odo
from rigline.operators import positions as pos
from rigline.plans.odometer import CUMULATIVE_ODOMETER_SQL
from rigline.sources import sinks
from rigline.schemas import EBS_COUNTERS
from rigline.sources.tables import Tables


def load_position_lake(spark: SparkSession, base: str) -> DataFrame:
    """Positions with UTC/local time, local date and zone label, ready to append
    to the lake partitioned by (local_date, zone_label)."""
    t = Tables(spark, base)
    landed = pos.land_positions(spark, t.positions, t.vehicle_zones)
    return landed.select(
        "vehicle", "position_time", "received_at", "position_ts", "local_ts", "local_date", "zone", "zone_label"
    )


def run_load_position_lake(spark: SparkSession, base: str, lake_path: str, log_path: str | None = None) -> None:
    """Land all input columns plus the derived time and zone columns in the lake.

    With ``log_path`` the vehicle-days that these messages belong to are logged by arrival date.
    """
    t = Tables(spark, base)
    landed = pos.land_positions(spark, t.positions, t.vehicle_zones)
    sinks.write_lake(landed, lake_path)
    if log_path is not None:
        sinks.write_table(arrivals.arrival_log(landed), log_path, partition_by=["arrival_date"])


def arrival_log(spark: SparkSession, base: str) -> DataFrame:
    """Which vehicle-days each arrival date touched, with the number of messages and the times of arrival."""
    t = Tables(spark, base)
    slim = t.positions.select("vehicle", "position_time", "received_at", "diag", "ebs", "tpm", "wsn", "reefer")
    log = arrivals.arrival_log(pos.land_positions(spark, slim, t.vehicle_zones))
    return log.select("arrival_date", "vehicle", "local_date", "zone_label", "messages", "first_received", "last_received")


def run_first_arrival_positions(spark: SparkSession, base: str, target: str) -> DataFrame:
    """Insert the first-arrived message of every (vehicle, position_time) not yet stored, all columns."""
    kept = pos.first_arrival(Tables(spark, base).positions)
    return sinks.append_new(spark, kept, target, list(pos.KEY), prune_on="position_time")


def run_retain_recent(spark: SparkSession, base: str, snapshot: str, as_of: str, days: int = 20) -> int:
    """Write the trimmed position snapshot as a new version (the one read stays intact)."""
    return sinks.write_snapshot(spark, pos.retain_recent(Tables(spark, base).positions, as_of, days), snapshot)


def first_arrival_positions(spark: SparkSession, base: str) -> DataFrame:
    """One row per (vehicle, position_time): the first-arrived message and the copy count."""
    t = Tables(spark, base)
    slim = t.positions.select("vehicle", "position_time", "received_at")
    return pos.first_arrival(slim, with_copies=True)


def retain_recent(spark: SparkSession, base: str, as_of: str = "2024-03-18 00:00:00", days: int = 7) -> DataFrame:
    """Position snapshot trimmed to rows received since midnight ``days`` before ``as_of``."""
    t = Tables(spark, base)
    return pos.retain_recent(t.positions, as_of, days).select("vehicle", "position_time", "received_at")


def position_details(spark: SparkSession, base: str) -> DataFrame:
    return pos.position_details(Tables(spark, base).positions)


def wsn_sensor_lists(spark: SparkSession, base: str) -> DataFrame:
    return pos.wsn_sensor_lists(Tables(spark, base).positions)


def active_assets(spark: SparkSession, base: str, since: str = "2024-03-17 00:00:00") -> DataFrame:
    return pos.active_assets(Tables(spark, base).positions, since)


def coupled_truck(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return pos.coupled_truck(t.positions, t.entitlements)


def coupling_periods(spark: SparkSession, base: str) -> DataFrame:
    """Which truck pulled which trailer, from when to when and how far."""
    positions = Tables(spark, base).positions
    return couplings.coupling_periods(coupled_truck(spark, base), odo.cumulative_odometer(positions))


def backfill_firmware(spark: SparkSession, base: str) -> DataFrame:
    return pos.backfill_firmware(Tables(spark, base).positions)


def ebs_counter_states(spark: SparkSession, base: str) -> DataFrame:
    return pos.ebs_counter_states(Tables(spark, base).positions)


def position_labels(spark: SparkSession, base: str) -> DataFrame:
    return pos.position_labels(Tables(spark, base).positions)


def battery_percent(spark: SparkSession, base: str) -> DataFrame:
    return pos.battery_percent_table(Tables(spark, base).positions)


def firmware_release(spark: SparkSession, base: str) -> DataFrame:
    return pos.firmware_release_table(Tables(spark, base).positions)


def tyre_location_codes(spark: SparkSession, base: str) -> DataFrame:
    return pos.tyre_location_codes(Tables(spark, base).positions)


def run_position_details(spark: SparkSession, base: str, target: str) -> DataFrame:
    """Append warehouse detail rows not stored yet."""
    rows = position_details(spark, base)
    return sinks.append_new(spark, rows, target, rows.columns, prune_on="position_ts")


def run_wsn_sensor_lists(spark: SparkSession, base: str, target: str) -> None:
    """Store the three sensor lists serialised as JSON text."""
    lists = wsn_sensor_lists(spark, base)
    sinks.write_table(
        lists.select("vehicle", "position_ts", "payload_ordinal",
                     *[F.to_json(c).alias(f"{c}_json") for c in ("doors", "temperatures", "assets")]),
        target,
        mode="append",
    )


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what each job returns; the tests compare the jobs with these.

POSITION_TS_SQL = "make_timestamp(CAST(trunc(position_time * 1000000) AS BIGINT))"

ACTIVE_ASSETS_SQL = """
SELECT DISTINCT customer, v.id AS asset_id, v.tag AS tag
FROM (SELECT customer, unnest(w.content.vid) AS v
      FROM (SELECT customer, unnest(wsn) AS w FROM positions
            WHERE position_time >= epoch(TIMESTAMPTZ '2024-03-17 00:00:00+00')))
WHERE v.status = 'active' AND v.id <> 0
"""

BACKFILL_FIRMWARE_SQL = """
SELECT v.vehicle, f.firmware
FROM (SELECT DISTINCT vehicle FROM positions) v
LEFT JOIN (
  SELECT vehicle, software_version AS firmware FROM positions
  WHERE regexp_full_match(software_version, '[0-9]+') AND TRY_CAST(software_version AS HUGEINT) > 0
  QUALIFY row_number() OVER (PARTITION BY vehicle ORDER BY position_time DESC, received_at DESC,
    CAST(software_version AS HUGEINT) DESC) = 1
) f USING (vehicle)
"""

BATTERY_PERCENT_SQL = """
SELECT level,
  CASE WHEN level = 0 THEN -1 WHEN level > 5 THEN NULL ELSE (level - 1) * 25 END AS batch,
  CASE WHEN level = 0 THEN -1 WHEN level > 5 THEN 100 ELSE (level - 1) * 25 END AS stream,
  CASE WHEN level IS NULL THEN NULL WHEN level = 0 THEN 0 WHEN level > 5 THEN NULL ELSE greatest((level - 1) * 25, 0) END
    AS status,
  level * 20 AS monitoring
FROM (SELECT DISTINCT diag.content.battery_charge_level AS level FROM positions)
"""

FIRMWARE_RELEASE_SQL = """
SELECT software_version,
  CASE WHEN v > 0 THEN substr(h, 1, length(h) - 2) || '/' || substr(h, length(h) - 1, 1) || '.' || substr(h, length(h), 1) END
    AS release
FROM (
  SELECT software_version, v, CASE WHEN length(hex(v)) < 2 THEN lpad(lower(hex(v)), 2, '0') ELSE lower(hex(v)) END AS h
  FROM (SELECT software_version,
          CASE WHEN regexp_full_match(software_version, '[0-9]{1,18}') THEN CAST(software_version AS BIGINT) END AS v
        FROM (SELECT DISTINCT software_version FROM positions WHERE software_version IS NOT NULL)))
"""

TYRE_LOCATION_CODES_SQL = """
SELECT DISTINCT device_position, sensor_index,
  CASE WHEN device_position BETWEEN 1 AND 3 AND sensor_index BETWEEN 0 AND 11
    THEN '0x' || lpad(upper(hex((device_position - 1) * 64 + (sensor_index // 4) * 16 + sensor_index % 4)), 2, '0')
  END AS tyre_location
FROM (SELECT device_position, s.index AS sensor_index
      FROM (SELECT t.content.device_position AS device_position, unnest(t.content.sensors) AS s
            FROM (SELECT unnest(tpm) AS t FROM positions)))
"""

FIRST_ARRIVAL_POSITIONS_SQL = """
SELECT vehicle, position_time, min(received_at) AS received_at, count(*) AS copies
FROM positions GROUP BY vehicle, position_time
"""

RETAIN_RECENT_SQL = """
SELECT vehicle, position_time, received_at FROM positions
WHERE received_at >= TIMESTAMPTZ '2024-03-11 00:00:00+00'
"""

POSITION_LABELS_SQL = """
SELECT cause, motion,
  CASE motion WHEN 2 THEN 'POWERED' WHEN 3 THEN 'BATTERY' WHEN 4 THEN 'MULTIMODAL' ELSE 'UNDEFINED' END AS trip_mode,
  CASE WHEN cause IN (1, 10) THEN 'TIMER' WHEN cause = 2 THEN 'IGNITION_ON' WHEN cause = 3 THEN 'IGNITION_OFF'
       WHEN cause = 4 THEN 'VEHICLE_MOTION_START' WHEN cause = 5 THEN 'VEHICLE_MOTION_END' WHEN cause = 6 THEN 'GPS_FIX'
       WHEN cause IN (9, 11) THEN 'TELL_TALE' END AS trigger,
  CASE WHEN motion IN (2, 3) THEN 'STANDARD' WHEN motion = 4 THEN 'COMBINED' WHEN motion IN (0, 1, 5, 6) THEN 'OMITTED' END
    AS transport,
  CASE cause WHEN 0 THEN 'UNDEFINED' WHEN 1 THEN 'SCHEDULED' WHEN 2 THEN 'POWER ON' WHEN 3 THEN 'POWER OFF'
       WHEN 4 THEN 'MOTION' WHEN 5 THEN 'UNMOTION' WHEN 6 THEN 'GNSS FIX' WHEN 7 THEN 'REQUEST' WHEN 8 THEN 'TPM'
       WHEN 9 THEN 'DOOR' WHEN 10 THEN 'MOVING' WHEN 11 THEN 'SAFETY' WHEN 12 THEN 'N/A' WHEN 13 THEN 'N/A' END AS cause_label,
  CASE motion WHEN 1 THEN 'STATIC' WHEN 2 THEN 'TRIP' WHEN 3 THEN 'UNPOWERED' WHEN 4 THEN 'MODAL'
       WHEN 5 THEN 'ABNORMAL' WHEN 6 THEN 'N/A' END AS motion_label
FROM (SELECT DISTINCT diag.header.payload_cause AS cause, diag.content.vehicle_motion AS motion
      FROM positions WHERE diag IS NOT NULL)
"""

EBS_COUNTER_STATES_SQL = (
    """
WITH p AS (
  SELECT vehicle, position_time, ebs[1].content AS c FROM positions
  QUALIFY row_number() OVER (
    PARTITION BY vehicle, position_time
    ORDER BY received_at, CASE WHEN len(ebs) > 0 THEN 0 ELSE 1 END, ebs NULLS FIRST) = 1
)
SELECT vehicle, position_time, k.counter AS counter, k.n // 2 AS activations, CAST(k.n % 2 AS INTEGER) AS state
FROM (SELECT vehicle, position_time, unnest(["""
    + ", ".join(f"{{'counter': '{n}', 'n': c.{n}_counter}}" for n in EBS_COUNTERS)
    + """]) AS k FROM p WHERE c IS NOT NULL)
"""
)

LOAD_POSITION_LAKE_SQL = f"""
WITH live AS (
  SELECT vehicle, zone FROM vehicle_zones WHERE deleted_at IS NULL
  QUALIFY row_number() OVER (PARTITION BY vehicle ORDER BY assigned_at DESC, assignment_id DESC) = 1
), z AS (
  SELECT vehicle, CASE WHEN zone IN (SELECT name FROM pg_timezone_names()) THEN zone END AS tz FROM live
)
SELECT p.vehicle, p.position_time, p.received_at, {POSITION_TS_SQL} AS position_ts,
  timezone(coalesce(z.tz, 'UTC'), {POSITION_TS_SQL} AT TIME ZONE 'UTC') AS local_ts,
  CAST(timezone(coalesce(z.tz, 'UTC'), {POSITION_TS_SQL} AT TIME ZONE 'UTC') AS DATE) AS local_date,
  coalesce(z.tz, 'without-gmt') AS zone,
  replace(coalesce(z.tz, 'without-gmt'), '/', '-') AS zone_label
FROM positions p LEFT JOIN z USING (vehicle)
"""

ARRIVAL_LOG_SQL = f"""
SELECT CAST(received_at AS DATE) AS arrival_date, vehicle, local_date, zone_label, count(*) AS messages,
  min(received_at) AS first_received, max(received_at) AS last_received
FROM ({LOAD_POSITION_LAKE_SQL}) GROUP BY ALL
"""

POSITION_DETAILS_SQL = f"""
SELECT DISTINCT vehicle, {POSITION_TS_SQL} AS position_ts, speed, ignition, battery_ext, latitude, longitude, odometer,
  hour_meter,
  CASE WHEN battery_ext = 1 THEN diag.content.vehicle_voltage WHEN battery_ext = 0 THEN diag.content.battery_voltage END
    AS supply_voltage,
  battery_int,
  CASE WHEN diag.content.battery_charge_level = 0 THEN -1 WHEN diag.content.battery_charge_level > 5 THEN NULL
       ELSE (diag.content.battery_charge_level - 1) * 25 END AS battery_percent,
  e.content.axle_load_sum_mean AS load,
  diag.header.message_arrival_date.date_time AS arrival,
  diag.content.gnss_heading AS heading,
  diag.content.gnss_altitude AS altitude,
  diag.header.payload_cause AS cause
FROM (SELECT *, unnest(CASE WHEN len(ebs) > 0 THEN ebs ELSE [NULL] END) AS e FROM positions)
"""

WSN_SENSOR_LISTS_SQL = f"""
SELECT DISTINCT vehicle, {POSITION_TS_SQL} AS position_ts, payload_ordinal,
  coalesce(list_transform(list_sort(list_filter(w.content.dos, lambda d: d.status IS NOT NULL AND d.status <> 0)),
    lambda d: {{'index': d.index, 'state': CASE WHEN d.status = 1 THEN 'OPEN' ELSE 'CLOSED' END}}),
    CAST([] AS STRUCT("index" INTEGER, state VARCHAR)[])) AS doors,
  coalesce(list_transform(list_sort(list_filter(w.content.tes, lambda x: x.temperature > -50)),
    lambda x: {{'index': x.index, 'temperature': x.temperature}}),
    CAST([] AS STRUCT("index" INTEGER, temperature DOUBLE)[])) AS temperatures,
  coalesce(list_transform(list_sort(list_filter(w.content.vid, lambda x: x.status = 'active' AND x.id <> 0)),
    lambda x: {{'index': x.index, 'id': x.id, 'tag': x.tag}}),
    CAST([] AS STRUCT("index" INTEGER, id BIGINT, tag VARCHAR)[])) AS assets
FROM (SELECT vehicle, position_time, unnest(wsn) AS w, generate_subscripts(wsn, 1) AS payload_ordinal FROM positions)
"""

COUPLED_TRUCK_SQL = f"""
WITH p AS (
  SELECT vehicle, position_time, received_at, wsn[1].content.vid AS vid FROM positions
)
SELECT vehicle, {POSITION_TS_SQL} AS position_ts, received_at,
  CASE WHEN vehicle IN (SELECT vehicle FROM entitlements WHERE feature = 'TRUCK_TAG_SLOT0')
       THEN coalesce(list_filter(vid, lambda v: v.index = 0 AND v.status = 'active' AND v.id <> 0)[1].id, 0)
       ELSE coalesce(list_filter(list_sort(vid), lambda v: v.status = 'active' AND v.id <> 0)[1].id, 0) END AS truck_id,
  coalesce(list_transform(list_sort(vid), lambda v: v.id), CAST([] AS BIGINT[])) AS slot_ids
FROM p
QUALIFY row_number() OVER (PARTITION BY vehicle, position_time, received_at ORDER BY truck_id DESC, slot_ids DESC) = 1
"""

COUPLING_PERIODS_SQL = f"""
WITH c AS (
  SELECT vehicle, position_ts, truck_id FROM ({COUPLED_TRUCK_SQL}) WHERE len(slot_ids) > 0
  QUALIFY row_number() OVER (PARTITION BY vehicle, position_ts ORDER BY received_at DESC) = 1
), r AS (
  SELECT *, row_number() OVER (PARTITION BY vehicle ORDER BY position_ts)
    - row_number() OVER (PARTITION BY vehicle, truck_id ORDER BY position_ts) AS run, max(position_ts) OVER (PARTITION BY vehicle) AS last
  FROM c
)
SELECT vehicle, min(position_ts) AS begin_ts, truck_id, max(position_ts) AS end_ts, count(*) AS positions,
  (arg_max(total, position_ts) - arg_min(total, position_ts)) / 10.0 AS km, max(position_ts) = any_value(last) AS is_open
FROM r JOIN ({CUMULATIVE_ODOMETER_SQL}) o USING (vehicle, position_ts)
WHERE truck_id <> 0 GROUP BY vehicle, truck_id, run
"""
