"""Parsing of the three broker topics (positions, brake frames, heartbeats).

The broker table (or a Kafka source, which has the same ``value`` column)
is read with declared JSON schemas; malformed values parse to null and are
routed, never raised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigline import schemas as S
from rigline.functions.time import epoch_to_ts, iso_instant

POSITIONS_TOPIC = "positions"
FRAMES_TOPIC = "brake-frames"
HEARTBEATS_TOPIC = "device-heartbeats"

FULL_PROTOCOLS = (83, 131)
BASIC_PROTOCOLS = (81, 82)
# A full-device message may be at most this far ahead of its arrival.
MAX_CLOCK_AHEAD_S = 300


def topic(messages: DataFrame, name: str) -> DataFrame:
    return messages.filter(F.col("topic") == F.lit(name))


def position_json(messages: DataFrame) -> DataFrame:
    """Positions topic with its value parsed: adds struct column ``j`` (jsonData)."""
    parsed = F.from_json(F.col("value"), S.POSITION_ENVELOPE)
    return topic(messages, POSITIONS_TOPIC).withColumn("j", parsed["summaryDevice"]["jsonData"])


def route_column(j: Column, broker_time: Column) -> Column:
    """'invalid', 'basic', 'full' or 'ignored' for a parsed position message."""
    p = j["protocolo"]
    ahead_ok = j["data_posicao"] <= F.unix_micros(broker_time) / 1e6 + MAX_CLOCK_AHEAD_S
    return (
        F.when(j.isNull(), F.lit("invalid"))
        .when(p.isin(*BASIC_PROTOCOLS), F.lit("basic"))
        .when(p.isin(*FULL_PROTOCOLS) & j["pyaload_diag"].isNotNull() & ahead_ok, F.lit("full"))
        .otherwise(F.lit("ignored"))
    )


def routed_positions(messages: DataFrame) -> DataFrame:
    """Every positions-topic message with ``j`` and its ``route``."""
    df = position_json(messages)
    return df.withColumn("route", route_column(F.col("j"), F.col("broker_time")))


def as_position_rows(parsed: DataFrame) -> DataFrame:
    """Map a parsed message (column ``j``) onto the lake's nested position schema.

    Keeps ``message_id`` and ``broker_time``; ``received_at`` is the broker time.
    """
    j = F.col("j")
    cols = [F.col("message_id"), F.col("broker_time")]
    for wire, name, _ in S.POSITION_WIRE_FIELDS:
        cols.append(j[wire].alias(name))
    cols.append(F.col("broker_time").alias("received_at"))
    for wire, name, _ in S.PAYLOAD_WIRE_FIELDS:
        cols.append(j[wire].alias(name))
    return parsed.select(*cols).withColumn("position_ts", epoch_to_ts(F.col("position_time")))


def basic_positions(messages: DataFrame) -> DataFrame:
    """Basic-device (TTU) position messages in the lake's nested shape."""
    return as_position_rows(routed_positions(messages).filter(F.col("route") == "basic"))


def full_positions(messages: DataFrame) -> DataFrame:
    """Accepted full-device (CRCU) position messages in the lake's nested shape."""
    return as_position_rows(routed_positions(messages).filter(F.col("route") == "full"))


def heartbeats(messages: DataFrame) -> DataFrame:
    """Heartbeats with a string ROName: message_id, ro_name, event_time, broker_time.

    A value that is not a JSON object or whose ROName is not a JSON string is
    dropped.  ``event_time`` is null when EvtDateTime is missing or unreadable.
    """
    return (
        topic(messages, HEARTBEATS_TOPIC)
        .filter(
            F.expr("schema_of_variant(try_parse_json(value))").startswith("OBJECT")
            & (F.expr("schema_of_variant(variant_get(try_parse_json(value), '$.ROName'))") == F.lit("STRING"))
        )
        .select(
            "message_id",
            F.expr("variant_get(try_parse_json(value), '$.ROName', 'string')").alias("ro_name"),
            iso_instant(F.expr("try_variant_get(try_parse_json(value), '$.EvtDateTime', 'string')")).alias("event_time"),
            "broker_time",
        )
    )
