"""Jobs over the broker topics and the device directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigline.functions.time import epoch_to_ts
from rigline.operators import dimensions as dim
from rigline.operators.facts import all_position_facts
from rigline.sources import broker
from rigline.sources.tables import Tables

PARTNER_DOMAINS = (1, 2)


def route_position_messages(spark: SparkSession, base: str) -> DataFrame:
    """Route of every positions-topic message: full, basic, ignored or invalid."""
    m = broker.routed_positions(Tables(spark, base).broker_messages)
    valid = F.col("route") != "invalid"
    return m.select(
        "message_id",
        F.when(valid, F.col("j.veiculo")).alias("vehicle"),
        F.when(valid, F.col("j.protocolo")).alias("protocol"),
        "route",
    )


def position_facts(spark: SparkSession, base: str) -> DataFrame:
    """Flat facts of every accepted position message, full and basic devices in one table."""
    m = Tables(spark, base).broker_messages
    return all_position_facts(broker.full_positions(m), broker.basic_positions(m))


def heartbeat_events(spark: SparkSession, base: str) -> DataFrame:
    """Device name and event time of each heartbeat, with its UTC arrival date."""
    hb = broker.heartbeats(Tables(spark, base).broker_messages)
    return hb.select("message_id", "ro_name", "event_time", F.to_date("broker_time").alias("arrival_date"))


def last_seen_state(spark: SparkSession, base: str) -> DataFrame:
    """Newest readable event time per device name."""
    return dim.heartbeat_last_seen(broker.heartbeats(Tables(spark, base).broker_messages))


def device_directory(spark: SparkSession, base: str, domains=PARTNER_DOMAINS) -> DataFrame:
    return dim.device_directory(Tables(spark, base).equipment, domains)


def partner_device_last_seen(spark: SparkSession, base: str, domains=PARTNER_DOMAINS) -> DataFrame:
    t = Tables(spark, base)
    seen = dim.heartbeat_last_seen(broker.heartbeats(t.broker_messages))
    return dim.partner_device_last_seen(t.equipment, seen, domains)


def exclude_covered(spark: SparkSession, base: str) -> DataFrame:
    """Positions of installed devices after the device's last heartbeat."""
    t = Tables(spark, base)
    seen = dim.heartbeat_last_seen(broker.heartbeats(t.broker_messages))
    p = t.positions.select("vehicle", "position_time", "received_at").withColumn(
        "position_ts", epoch_to_ts(F.col("position_time"))
    )
    return dim.exclude_covered(p, t.equipment, seen).select("vehicle", "position_time", "received_at", "ro_name")


# Reference SQL (DuckDB dialect) stating what each job returns.

_J = "'$.summaryDevice.jsonData'"

ROUTE_POSITION_MESSAGES_SQL = """
WITH m AS (
  SELECT message_id, broker_time, value,
    CASE WHEN json_valid(value) THEN coalesce(json_type(value, '$.summaryDevice.jsonData') = 'OBJECT', false) ELSE false END AS ok
  FROM broker_messages WHERE topic = 'positions'
), p AS (
  SELECT message_id, broker_time, ok,
    CASE WHEN ok THEN TRY_CAST(json_extract(value, '$.summaryDevice.jsonData.veiculo') AS BIGINT) END AS vehicle,
    CASE WHEN ok THEN TRY_CAST(json_extract(value, '$.summaryDevice.jsonData.protocolo') AS INTEGER) END AS protocol,
    CASE WHEN ok THEN json_type(value, '$.summaryDevice.jsonData.pyaload_diag') = 'OBJECT' END AS has_diag,
    CASE WHEN ok THEN TRY_CAST(json_extract(value, '$.summaryDevice.jsonData.data_posicao') AS DOUBLE) END AS t
  FROM m
)
SELECT message_id, vehicle, protocol,
  CASE WHEN NOT ok THEN 'invalid'
       WHEN protocol IN (81, 82) THEN 'basic'
       WHEN protocol IN (83, 131) AND coalesce(has_diag, false) AND t <= epoch(broker_time) + 300 THEN 'full'
       ELSE 'ignored' END AS route
FROM p
"""

HEARTBEATS_SQL = """
SELECT message_id, broker_time,
  CASE WHEN json_valid(value) THEN json_extract_string(value, '$.ROName') END AS ro_name,
  TRY_CAST(CASE WHEN json_valid(value) THEN json_extract_string(value, '$.EvtDateTime') END AS TIMESTAMPTZ) AS event_time
FROM broker_messages
WHERE topic = 'device-heartbeats'
  AND (CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' AND json_type(value, '$.ROName') = 'VARCHAR'
       ELSE false END)
"""

HEARTBEAT_EVENTS_SQL = f"""
SELECT message_id, ro_name, event_time, CAST(broker_time AS DATE) AS arrival_date FROM ({HEARTBEATS_SQL})
"""

LAST_SEEN_STATE_SQL = f"""
SELECT ro_name, max(event_time) AS last_seen FROM ({HEARTBEATS_SQL}) WHERE event_time IS NOT NULL GROUP BY ro_name
"""

DEVICES_SQL = """
SELECT equipment_id, vehicle, customer,
  coalesce(list_filter(external_ids, lambda x: x.name = 'EMC2')[1].id,
           list_filter(external_ids, lambda x: x.name = 'TYC')[1].id,
           external_ids[1].id) AS external_id,
  plate || '/' || fleet_number AS vid,
  CASE WHEN contains(lower(model), 'tcu') THEN 'LDL_CRCU2_' ELSE 'LDL_CRCU1_' END || serial AS ro_name,
  domain
FROM equipment WHERE status = 1 AND removed_at IS NULL
"""

DEVICE_DIRECTORY_SQL = f"""
SELECT equipment_id, vehicle, customer, external_id, vid, ro_name FROM ({DEVICES_SQL}) WHERE domain IN (1, 2)
"""

PARTNER_DEVICE_LAST_SEEN_SQL = f"""
SELECT d.equipment_id, d.vehicle, d.ro_name, s.last_seen
FROM ({DEVICES_SQL}) d LEFT JOIN ({LAST_SEEN_STATE_SQL}) s USING (ro_name)
WHERE d.domain IN (1, 2)
"""

EXCLUDE_COVERED_SQL = f"""
SELECT p.vehicle, p.position_time, p.received_at, d.ro_name
FROM positions p
JOIN ({DEVICES_SQL}) d USING (vehicle)
LEFT JOIN ({LAST_SEEN_STATE_SQL}) s USING (ro_name)
WHERE s.last_seen IS NULL OR make_timestamp(CAST(trunc(p.position_time * 1000000) AS BIGINT)) > s.last_seen::TIMESTAMP
"""
