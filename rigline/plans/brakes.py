"""Brake performance jobs, from raw frames to scores and consumed flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigline.operators import brakes
from rigline.sources import broker, sinks
from rigline.sources.tables import Tables


def decode_brake_frames(spark: SparkSession, base: str) -> DataFrame:
    return brakes.decode_brake_frames(Tables(spark, base).broker_messages).drop("broker_time")


def enrich_brake_events(spark: SparkSession, base: str) -> DataFrame:
    m = Tables(spark, base).broker_messages
    events = brakes.decode_brake_frames(m)
    out = brakes.enrich_brake_events(events, brakes.brake_facts(m))
    return out.select("message_id", *brakes.ENRICHED)


def invalidate_on_load_change(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return brakes.invalidate_on_load_change(t.brake_events, t.vehicle_versions).select("event_id", "flag_change_load")


def _eligible(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return brakes.eligible_brake_events(t.brake_events, t.entitlements, t.vehicle_versions)


def eligible_brake_events(spark: SparkSession, base: str) -> DataFrame:
    return _eligible(spark, base).select("event_id", "vehicle", "message_time", "seq")


FEATURE_COLUMNS = [
    "event_id", "vehicle", "seq", "speed_begin_corr", "speed_end_corr", "deceleration", "distance", "slope", "y",
    "retarder_share", "retarder_mean", "pressure_adj", "load_t",
]


def brake_features(spark: SparkSession, base: str) -> DataFrame:
    return brakes.brake_features(_eligible(spark, base)).select(*FEATURE_COLUMNS)


def brake_performance_scores(spark: SparkSession, base: str) -> DataFrame:
    return brakes.brake_performance(brakes.brake_features(_eligible(spark, base)))


def mark_consumed_events(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    eligible = brakes.eligible_brake_events(t.brake_events, t.entitlements, t.vehicle_versions)
    return brakes.mark_consumed(t.brake_events, eligible).select("event_id", "flag_calc")


EVENT_COLUMNS = [
    "event_id", "unit_identifier", "session_key", "software_version", "hdr_payload_cause", "hdr_generation_number",
    "message_time", "brake_begin", "retarder", "duration", "speed_average", "altitude_variation", "speed_begin",
    "speed_end", "brake_average", "speed_variation",
]


def frame_events(messages: DataFrame) -> DataFrame:
    """Decoded frames shaped as braking-event rows, before enrichment (flags cleared)."""
    decoded = brakes.decode_brake_frames(messages).withColumnRenamed("message_id", "event_id")
    return decoded.select(
        *EVENT_COLUMNS,
        F.lit(0).alias("flag_change_load"),
        F.lit(0).alias("flag_calc"),
        F.col("broker_time").alias("received_at"),
    )


def events_from_frames(messages: DataFrame) -> DataFrame:
    """Decoded frames enriched from their position messages, as braking-event rows."""
    enriched = brakes.enrich_brake_events(frame_events(messages), brakes.brake_facts(messages))
    return enriched.select(*EVENT_COLUMNS, *brakes.ENRICHED, "flag_change_load", "flag_calc", "received_at")


def frames_to_brake_scores(spark: SparkSession, base: str) -> DataFrame:
    """Frames -> decoded, enriched, invalidated events -> scores per vehicle window.

    Vehicles that brake most can have a table of messages of their own, ``brake_messages``.
    """
    t = Tables(spark, base)
    messages = t.broker_messages
    if sinks.path_exists(spark, f"{base}/brake_messages.parquet"):
        messages = messages.unionByName(t.brake_messages)
    events = brakes.invalidate_on_load_change(events_from_frames(messages), t.vehicle_versions)
    eligible = brakes.eligible_brake_events(events, t.entitlements, t.vehicle_versions)
    return brakes.brake_performance(brakes.brake_features(eligible))


def run_decode_brake_frames(spark: SparkSession, base: str, events: str, rejected: str) -> DataFrame:
    """Append decoded events to the braking-event table and log the rejected frames."""
    messages = Tables(spark, base).broker_messages
    decoded = brakes.decode_brake_frames(messages).drop("broker_time")
    frames = broker.topic(messages, broker.FRAMES_TOPIC)
    sinks.write_table(frames.join(decoded.select("message_id"), "message_id", "left_anti"), rejected, mode="append")
    return sinks.append_new(spark, decoded, events, ["message_id"])


def run_enrich_brake_events(spark: SparkSession, base: str, events_snapshot: str) -> int:
    """Fill enrichment columns of stored events whose load is still null (new snapshot version)."""
    stored = sinks.latest_snapshot(spark, events_snapshot)
    m = Tables(spark, base).broker_messages
    matched = brakes.enrich_brake_events(stored.select("event_id", "unit_identifier", "session_key", "message_time"),
                                         brakes.brake_facts(m))
    return sinks.write_snapshot(spark, brakes.fill_unmatched(stored, matched), events_snapshot)


def brake_flag_changes(spark: SparkSession, base: str) -> DataFrame:
    """Flags that one scoring run sets on the stored events: invalidated by a load change, or consumed by a window."""
    t = Tables(spark, base)
    checked = brakes.invalidate_on_load_change(t.brake_events, t.vehicle_versions)
    eligible = brakes.eligible_brake_events(checked, t.entitlements, t.vehicle_versions)
    return brakes.flag_changes(t.brake_events, brakes.mark_consumed(checked, eligible))


def run_brake_scores(spark: SparkSession, base: str, scores_snapshot: str, flag_log: str, events_snapshot: str | None = None) -> int:
    """Score, replace stored scores by (vehicle, window_end_ts), flag invalidated ones and log the events' new flags.

    Events are those of ``events_snapshot``, if given, under the flags logged so
    far.  Their rows stay as they are; each run adds one batch to the log.
    """
    t = Tables(spark, base)
    stored = sinks.latest_snapshot(spark, events_snapshot) if events_snapshot else None
    events = brakes.with_flags(t.brake_events if stored is None else stored, sinks.read_log(spark, flag_log))
    checked = brakes.invalidate_on_load_change(events, t.vehicle_versions)
    eligible = brakes.eligible_brake_events(checked, t.entitlements, t.vehicle_versions)
    scores = brakes.brake_performance(brakes.brake_features(eligible))
    known = sinks.latest_snapshot(spark, scores_snapshot)
    merged = scores if known is None else brakes.merge_scores(known.drop("flag_change_load"), scores)
    version = sinks.write_snapshot(spark, brakes.invalidate_scores(merged, t.vehicle_versions), scores_snapshot)
    # The scores come first: a run that fails before it logs the flags scores the same events again.
    sinks.write_batch(brakes.flag_changes(events, brakes.mark_consumed(checked, eligible)), flag_log, version)
    return version


# Reference SQL (DuckDB dialect) stating what each job returns.

_NEWEST_VERSION = """
SELECT * FROM vehicle_versions
QUALIFY row_number() OVER (PARTITION BY vehicle ORDER BY version DESC, version_id DESC) = 1
"""

_ELIGIBLE = f"""
SELECT e.*, nv.max_load_kg,
  CAST(row_number() OVER (PARTITION BY e.vehicle ORDER BY e.message_time, e.event_id) AS INTEGER) AS seq
FROM brake_events e JOIN ({_NEWEST_VERSION}) nv USING (vehicle)
WHERE e.vehicle IN (SELECT vehicle FROM entitlements WHERE feature = 'BRAKE_PERFORMANCE')
  AND nv.max_load_kg > 0
  AND e.duration < 25 AND e.speed_begin > 10 AND e.ebs_load > 0 AND e.ebs_load < 40000
  AND e.abs_active_towing_counter = 0 AND e.speed_variation <> 0 AND e.flag_change_load = 0 AND e.flag_calc = 0
  AND (coalesce(nv.low_load, '0') <> '1' OR e.ebs_load >= nv.max_load_kg / 2)
"""

ELIGIBLE_BRAKE_EVENTS_SQL = f"SELECT event_id, vehicle, message_time, seq FROM ({_ELIGIBLE})"

BRAKE_FEATURES_SQL = f"""
WITH e AS ({_ELIGIBLE}), f AS (
  SELECT *, 1 + coalesce(diff_towing_towed_pct, 0) / 100 AS c, speed_average * duration / 3.6 AS distance,
    retarder / duration AS retarder_share
  FROM e
), g AS (
  SELECT *, speed_begin * c AS speed_begin_corr, speed_end * c AS speed_end_corr,
    ((speed_end * c - speed_begin * c) / 3.6) / duration / 9.81 AS deceleration,
    CASE WHEN distance <> 0 THEN altitude_variation / distance END AS slope,
    CASE WHEN count(*) OVER w = 200 THEN avg(retarder_share) OVER w END AS retarder_mean
  FROM f
  WINDOW w AS (PARTITION BY vehicle ORDER BY seq ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
)
SELECT event_id, vehicle, seq, speed_begin_corr, speed_end_corr, deceleration, distance, slope,
  -deceleration - slope AS y, retarder_share, retarder_mean,
  CASE WHEN retarder_mean < 0.3 THEN 0.3 + (brake_average - 0.3) * (1 - 0.23 * (1 - 3.3 * retarder_mean))
       ELSE brake_average END AS pressure_adj,
  ebs_load / 1000 AS load_t
FROM g
"""

MARK_CONSUMED_EVENTS_SQL = f"""
WITH e AS ({_ELIGIBLE}), opens AS (
  SELECT event_id FROM e QUALIFY seq <= (max(seq) OVER (PARTITION BY vehicle)) - 199
)
SELECT b.event_id, CASE WHEN b.flag_calc = 1 OR b.event_id IN (SELECT event_id FROM opens) THEN 1 ELSE 0 END AS flag_calc
FROM brake_events b
"""

INVALIDATE_ON_LOAD_CHANGE_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY vehicle ORDER BY version DESC, version_id DESC) AS rn FROM vehicle_versions
), ch AS (
  SELECT n.vehicle, n.valid_from FROM r n JOIN r pv ON pv.vehicle = n.vehicle AND pv.rn = 2
  WHERE n.rn = 1 AND (
    (n.max_load_kg IS NOT NULL AND pv.max_load_kg IS NOT NULL AND n.max_load_kg <> pv.max_load_kg)
    OR coalesce(n.low_load, '0') <> coalesce(pv.low_load, '0'))
)
SELECT e.event_id,
  CASE WHEN e.flag_change_load = 1 OR (ch.vehicle IS NOT NULL AND e.message_time <= ch.valid_from) THEN 1
       ELSE e.flag_change_load END AS flag_change_load
FROM brake_events e LEFT JOIN ch USING (vehicle)
"""

_CHECKED = _ELIGIBLE.replace("FROM brake_events e", f"""FROM (
  SELECT b.* REPLACE (c.flag_change_load AS flag_change_load) FROM brake_events b JOIN ({INVALIDATE_ON_LOAD_CHANGE_SQL}) c USING (event_id)) e""")

BRAKE_FLAG_CHANGES_SQL = f"""
SELECT b.event_id, 'LOAD_CHANGE' AS flag, b.vehicle FROM brake_events b JOIN ({INVALIDATE_ON_LOAD_CHANGE_SQL}) c USING (event_id)
WHERE c.flag_change_load = 1 AND b.flag_change_load IS DISTINCT FROM 1
UNION ALL
SELECT event_id, 'CONSUMED', vehicle FROM ({_CHECKED}) QUALIFY seq <= (max(seq) OVER (PARTITION BY vehicle)) - 199
"""

DECODE_BRAKE_FRAMES_SQL = """
WITH f AS (
  SELECT message_id, json_extract_string(value, '$.Payload') AS payload,
    json_extract_string(value, '$.SoftwareVersion') AS software_version,
    json_extract_string(value, '$.UnitIdentifier') AS unit_hex, json_extract_string(value, '$.SessionKey') AS session_hex
  FROM broker_messages
  WHERE topic = 'brake-frames' AND (CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)
), b AS (
  SELECT *, TRY(decode(unhex(substr(payload, 31, 68)))) AS body FROM f
  WHERE starts_with(payload, '01FD')
    AND software_version IN ('41603828', '41314328', '41603833', '41314333', '41603844')
    AND regexp_full_match(payload, '([0-9A-Fa-f]{2})+') AND length(payload) >= 98
), g AS (
  SELECT *, regexp_extract(body,
    '^([0-9A-Fa-f]{2})/([0-9A-Fa-f]{8})-([0-9A-Fa-f]{4})/([0-9A-Fa-f]{2})/([+-])([0-9A-Fa-f]{2})/([0-9A-Fa-f]{2})-([0-9A-Fa-f]{2})/([0-9A-Fa-f]{4})$',
    ['rr', 't', 'd', 'a', 'sign', 'h', 'bb', 'ee', 'p']) AS x
  FROM b WHERE regexp_full_match(body,
    '([0-9A-Fa-f]{2})/([0-9A-Fa-f]{8})-([0-9A-Fa-f]{4})/([0-9A-Fa-f]{2})/([+-])([0-9A-Fa-f]{2})/([0-9A-Fa-f]{2})-([0-9A-Fa-f]{2})/([0-9A-Fa-f]{4})')
)
SELECT message_id,
  CAST('0x' || unit_hex AS BIGINT) AS unit_identifier,
  CAST('0x' || session_hex AS BIGINT) AS session_key,
  software_version,
  CAST(CAST('0x' || substr(payload, 1, 2) AS BIGINT) AS INTEGER) AS hdr_payload_version,
  CAST(CAST('0x' || substr(payload, 3, 2) AS BIGINT) AS INTEGER) AS hdr_payload_type,
  CAST(CAST('0x' || substr(payload, 5, 2) AS BIGINT) AS INTEGER) AS hdr_payload_cause,
  CAST(CAST('0x' || substr(payload, 7, 2) AS BIGINT) AS INTEGER) AS hdr_generation_number,
  CAST(CAST('0x' || substr(payload, 9, 2) AS BIGINT) AS INTEGER) AS hdr_payload_number,
  make_timestamp(CAST('0x' || substr(payload, 17, 2) || substr(payload, 15, 2) || substr(payload, 13, 2)
    || substr(payload, 11, 2) AS BIGINT) * 1000000) AS message_time,
  make_timestamp(CAST('0x' || x.t AS BIGINT) * 1000000) AS brake_begin,
  CAST('0x' || x.rr AS BIGINT) * CAST(0.1 AS DOUBLE) AS retarder,
  CAST('0x' || x.d AS BIGINT) * CAST(0.001 AS DOUBLE) AS duration,
  CAST(CAST('0x' || x.a AS BIGINT) AS INTEGER) AS speed_average,
  CAST((CASE WHEN x.sign = '-' THEN -1 ELSE 1 END) * CAST('0x' || x.h AS BIGINT) AS INTEGER) AS altitude_variation,
  CAST(CAST('0x' || x.bb AS BIGINT) AS INTEGER) AS speed_begin,
  CAST(CAST('0x' || x.ee AS BIGINT) AS INTEGER) AS speed_end,
  CAST('0x' || x.p AS BIGINT) * CAST(0.01 AS DOUBLE) AS brake_average,
  (CAST('0x' || x.ee AS BIGINT) - CAST('0x' || x.bb AS BIGINT)) / 3.6 AS speed_variation
FROM g WHERE CAST('0x' || x.t AS BIGINT) <> 0
"""

ENRICH_BRAKE_EVENTS_SQL = f"""
WITH ev AS (SELECT message_id, unit_identifier, session_key, message_time FROM ({DECODE_BRAKE_FRAMES_SQL})),
m AS (
  SELECT message_id, broker_time,
    CASE WHEN json_valid(value) AND coalesce(json_type(value, '$.summaryDevice.jsonData') = 'OBJECT', false)
      THEN json_extract(value, '$.summaryDevice.jsonData') END AS j
  FROM broker_messages WHERE topic = 'positions'
), full_messages AS (
  SELECT message_id, broker_time,
    TRY_CAST(json_extract(j, '$.veiculo') AS BIGINT) AS vehicle,
    TRY_CAST(json_extract(j, '$.cliente') AS BIGINT) AS customer,
    TRY_CAST(json_extract(j, '$.data_posicao') AS DOUBLE) AS t,
    json_transform(json_extract(j, '$.payload_ebs[0]'),
      '{{"header": {{"owner_id": "BIGINT", "session_number": "BIGINT"}}, "content": {{"axle_load_sum_mean": "DOUBLE",
        "abs_active_towing_counter": "BIGINT", "abs_active_towed_counter": "BIGINT",
        "wheel_based_speed_towing_mean": "DOUBLE", "wheel_based_speed_towed_mean": "DOUBLE"}}}}') AS e
  FROM m
  WHERE j IS NOT NULL AND TRY_CAST(json_extract(j, '$.protocolo') AS INTEGER) IN (83, 131)
    AND json_type(j, '$.pyaload_diag') = 'OBJECT'
    AND TRY_CAST(json_extract(j, '$.data_posicao') AS DOUBLE) <= epoch(broker_time) + 300
), facts AS (
  SELECT e.header.owner_id AS unit, e.header.session_number AS sess, CAST(floor(t) AS BIGINT) AS sec, vehicle, customer, e
  FROM full_messages WHERE e IS NOT NULL AND e.content.axle_load_sum_mean > 0
  QUALIFY row_number() OVER (PARTITION BY unit, sess, sec ORDER BY broker_time DESC, message_id DESC) = 1
)
SELECT ev.message_id, f.vehicle, f.customer,
  f.e.content.abs_active_towing_counter AS abs_active_towing_counter,
  f.e.content.abs_active_towed_counter AS abs_active_towed_counter,
  f.e.content.axle_load_sum_mean AS ebs_load,
  CASE WHEN f.e IS NULL THEN NULL
       WHEN f.e.content.wheel_based_speed_towing_mean = 0 OR f.e.content.wheel_based_speed_towed_mean = 0 THEN 0.0
       ELSE (f.e.content.wheel_based_speed_towing_mean / f.e.content.wheel_based_speed_towed_mean - 1) * 100 END
    AS diff_towing_towed_pct
FROM ev LEFT JOIN facts f
  ON f.unit = ev.unit_identifier AND f.sess = ev.session_key AND f.sec = CAST(epoch(ev.message_time) AS BIGINT)
"""
