"""Brake performance: frames to events, enrichment, validation and rolling scores.

The score of a vehicle is a robust (Huber) regression of deceleration on
brake pressure and load over each window of 200 consecutive eligible
brakings.  Windows are evaluated in bounded chunks with Arrow-batched
pandas functions; everything else is native Spark.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from rigline.functions import frames as fr
from rigline.functions import kernels
from rigline.functions.time import epoch_to_ts
from rigline.operators import dimensions as dim
from rigline.operators.sequence import overlapping_chunks, sequence_numbers
from rigline.sources import broker

cloudpickle.register_pickle_by_value(sys.modules[kernels.__name__])

WINDOW = kernels.BRAKE_WINDOW
CHUNK = 4096
MAX_DURATION_S = 25
MIN_BEGIN_SPEED = 10
MAX_LOAD_KG = 40000


def decode_brake_frames(messages: DataFrame) -> DataFrame:
    """Decoded braking events, one per accepted frame message (repeats kept)."""
    f = broker.topic(messages, broker.FRAMES_TOPIC).withColumn("j", F.from_json("value", broker.S.BRAKE_FRAME_JSON))
    payload = F.col("j.Payload")
    f = f.filter(F.col("j").isNotNull() & fr.is_decodable(payload, F.col("j.SoftwareVersion"), F.col("j.UnitIdentifier"), F.col("j.SessionKey")))
    body = fr.frame_body(payload)

    def g(i):
        return fr.body_field(body, i)

    begin = fr.hex_number(g(2))
    sign = F.when(g(5) == "-", F.lit(-1)).otherwise(F.lit(1))
    speed_begin = fr.hex_number(g(7)).cast("int")
    speed_end = fr.hex_number(g(8)).cast("int")
    return f.select(
        "message_id",
        fr.hex_number(F.col("j.UnitIdentifier")).alias("unit_identifier"),
        fr.hex_number(F.col("j.SessionKey")).alias("session_key"),
        F.col("j.SoftwareVersion").alias("software_version"),
        fr.frame_byte(payload, 0).alias("hdr_payload_version"),
        fr.frame_byte(payload, 1).alias("hdr_payload_type"),
        fr.frame_byte(payload, 2).alias("hdr_payload_cause"),
        fr.frame_byte(payload, 3).alias("hdr_generation_number"),
        fr.frame_byte(payload, 4).alias("hdr_payload_number"),
        epoch_to_ts(fr.little_endian(payload, 5, 4)).alias("message_time"),
        epoch_to_ts(begin).alias("brake_begin"),
        (fr.hex_number(g(1)) * 0.1).alias("retarder"),
        (fr.hex_number(g(3)) * 0.001).alias("duration"),
        fr.hex_number(g(4)).cast("int").alias("speed_average"),
        (sign * fr.hex_number(g(6))).cast("int").alias("altitude_variation"),
        speed_begin.alias("speed_begin"),
        speed_end.alias("speed_end"),
        (fr.hex_number(g(9)) * 0.01).alias("brake_average"),
        ((speed_end - speed_begin) / 3.6).alias("speed_variation"),
        "broker_time",
    )


def speed_difference_pct(towing, towed):
    """(towing/towed - 1)*100, 0 when either speed is 0."""
    return F.when((towing == 0) | (towed == 0), F.lit(0.0)).otherwise((towing / towed - 1) * 100)


def brake_facts(messages: DataFrame) -> DataFrame:
    """Per (unit, session, second): the latest-delivered full position with braking load.

    Reduced to one row per match key before any join, so the join with the
    events is one-to-one.
    """
    full = broker.full_positions(messages)
    e = F.get(F.col("ebs"), 0)
    facts = full.filter(e.isNotNull() & (e["content"]["axle_load_sum_mean"] > 0)).select(
        e["header"]["owner_id"].alias("unit_identifier"),
        e["header"]["session_number"].alias("session_key"),
        F.floor("position_time").cast("bigint").alias("second"),
        F.struct("broker_time", "message_id").alias("_order"),
        F.struct(
            F.col("vehicle"),
            F.col("customer"),
            e["content"]["abs_active_towing_counter"].alias("abs_active_towing_counter"),
            e["content"]["abs_active_towed_counter"].alias("abs_active_towed_counter"),
            e["content"]["axle_load_sum_mean"].alias("ebs_load"),
            speed_difference_pct(
                e["content"]["wheel_based_speed_towing_mean"], e["content"]["wheel_based_speed_towed_mean"]
            ).alias("diff_towing_towed_pct"),
        ).alias("_fact"),
    )
    return latest_facts(facts.withColumnsRenamed({"_fact": "f", "_order": "delivered"}))


def latest_facts(facts: DataFrame) -> DataFrame:
    """The latest-delivered fact of each match key."""
    newest = [F.max_by("f", "delivered").alias("f"), F.max("delivered").alias("delivered")]
    return facts.groupBy("unit_identifier", "session_key", "second").agg(*newest)


ENRICHED = ["vehicle", "customer", "abs_active_towing_counter", "abs_active_towed_counter", "ebs_load", "diff_towing_towed_pct"]


def enrich_brake_events(events: DataFrame, facts: DataFrame) -> DataFrame:
    """Events with vehicle, customer, ABS counters, load and speed difference from their position."""
    ev = events.withColumn("second", F.unix_seconds("message_time"))
    joined = ev.join(facts, ["unit_identifier", "session_key", "second"], "left")
    return joined.select(*[c for c in events.columns], *[F.col(f"f.{c}").alias(c) for c in ENRICHED])


def fill_unmatched(stored: DataFrame, enriched: DataFrame) -> DataFrame:
    """Fill enrichment columns only on stored events whose load is still null."""
    e = enriched.select("event_id", *[F.col(c).alias(f"_n_{c}") for c in ENRICHED])
    j = stored.join(e, "event_id", "left")
    open_ = F.col("ebs_load").isNull()
    for c in ENRICHED:
        j = j.withColumn(c, F.when(open_, F.col(f"_n_{c}")).otherwise(F.col(c)))
    return j.drop(*[f"_n_{c}" for c in ENRICHED])


def load_changes(versions: DataFrame) -> DataFrame:
    """Vehicles whose newest version changed max load or the low-load flag (null = '0'),
    with the newest version's start time."""
    v = dim.newest_versions(versions)
    changed = (
        F.col("max_load_kg").isNotNull()
        & F.col("prev_max_load_kg").isNotNull()
        & (F.col("max_load_kg") != F.col("prev_max_load_kg"))
    ) | (F.coalesce(F.col("low_load"), F.lit("0")) != F.coalesce(F.col("prev_low_load"), F.lit("0")))
    return v.filter(F.col("has_previous") & changed).select("vehicle", F.col("valid_from").alias("change_from"))


def invalidate_on_load_change(events: DataFrame, versions: DataFrame) -> DataFrame:
    """flag_change_load = 1 for events at or before a load-changing version's start."""
    ch = load_changes(versions)
    j = events.join(ch, "vehicle", "left")
    hit = F.col("change_from").isNotNull() & (F.col("message_time") <= F.col("change_from"))
    return j.withColumn(
        "flag_change_load", F.when((F.col("flag_change_load") == 1) | hit, F.lit(1)).otherwise(F.col("flag_change_load"))
    ).drop("change_from")


def invalidate_scores(scores: DataFrame, versions: DataFrame) -> DataFrame:
    """Flag stored scores whose window ends at or before a load-changing version's start."""
    ch = load_changes(versions)
    j = scores.join(ch, "vehicle", "left")
    hit = F.col("change_from").isNotNull() & (F.col("window_end_ts") <= F.col("change_from"))
    return j.withColumn("flag_change_load", F.when(hit, F.lit(1)).otherwise(F.lit(0))).drop("change_from")


def eligible_brake_events(events: DataFrame, entitlements: DataFrame, versions: DataFrame) -> DataFrame:
    """Events fit for scoring, numbered ``seq`` per vehicle by (message_time, event_id).

    Adds ``max_load_kg`` of the vehicle's newest version.
    """
    ok = (
        F.col("vehicle").isNotNull()
        & (F.col("duration") < MAX_DURATION_S)
        & (F.col("speed_begin") > MIN_BEGIN_SPEED)
        & (F.col("ebs_load") > 0)
        & (F.col("ebs_load") < MAX_LOAD_KG)
        & (F.col("abs_active_towing_counter") == 0)
        & (F.col("speed_variation") != 0)
        & (F.col("flag_change_load") == 0)
        & (F.col("flag_calc") == 0)
    )
    brake = dim.holders(entitlements, dim.BRAKE_FEATURE)
    newest = dim.newest_versions(versions).filter(F.col("max_load_kg") > 0).select("vehicle", "max_load_kg", "low_load")
    e = events.filter(F.coalesce(ok, F.lit(False))).join(brake, "vehicle", "left_semi").join(newest, "vehicle")
    e = e.filter((F.coalesce(F.col("low_load"), F.lit("0")) != "1") | (F.col("ebs_load") >= F.col("max_load_kg") / 2))
    return sequence_numbers(e.drop("low_load"), "vehicle", ["message_time", "event_id"], F.to_date("message_time"))


def brake_features(eligible: DataFrame, window: int = WINDOW, chunk: int = CHUNK) -> DataFrame:
    """Per eligible event: corrected speeds, deceleration, distance, slope, y,
    retarder share and its ``window``-event mean, adjusted pressure and load in tonnes."""
    c = 1 + F.coalesce(F.col("diff_towing_towed_pct"), F.lit(0.0)) / 100
    df = eligible.withColumn("speed_begin_corr", F.col("speed_begin") * c).withColumn("speed_end_corr", F.col("speed_end") * c)
    dv = (F.col("speed_end_corr") - F.col("speed_begin_corr")) / 3.6
    df = df.withColumn("distance", F.col("speed_average") * F.col("duration") / 3.6)
    df = df.withColumn("deceleration", F.try_divide(dv, F.col("duration")) / 9.81)
    df = df.withColumn("slope", F.when(F.col("distance") != 0, F.col("altitude_variation") / F.col("distance")))
    df = df.withColumn("y", -F.col("deceleration") - F.col("slope"))
    df = df.withColumn("retarder_share", F.try_divide("retarder", "duration"))
    df = df.withColumn("load_t", F.col("ebs_load") / 1000)

    ch = overlapping_chunks(df.select("vehicle", "seq", "retarder_share"), size=chunk, overlap=window - 1)
    w = Window.partitionBy("vehicle", "chunk").orderBy("seq").rowsBetween(-(window - 1), 0)
    ch = ch.withColumn("_mean", F.avg("retarder_share").over(w)).withColumn("_n", F.count(F.lit(1)).over(w))
    means = ch.filter("own").select("vehicle", "seq", F.when(F.col("_n") == window, F.col("_mean")).alias("retarder_mean"))
    df = df.join(means, ["vehicle", "seq"])
    p = F.col("brake_average")
    r = F.col("retarder_mean")
    adj = F.when(r.isNotNull() & (r < 0.3), 0.3 + (p - 0.3) * (1 - 0.23 * (1 - 3.3 * r))).otherwise(p)
    return df.withColumn("pressure_adj", adj)


def brake_performance(features: DataFrame, window: int = WINDOW, chunk: int = CHUNK) -> DataFrame:
    """One score per full window of ``window`` consecutive eligible events per vehicle.

    Rows are grouped into (vehicle, chunk) groups of at most chunk + window - 1
    events, so no group grows with a vehicle's history.
    """
    cols = ["vehicle", "seq", "event_id", "message_time", "brake_average", "pressure_adj", "load_t", "y", "max_load_kg"]
    ch = overlapping_chunks(features.select(*cols), size=chunk, overlap=window - 1)
    out = ch.groupBy("vehicle", "chunk").applyInPandas(kernels.window_scorer(window), kernels.SCORE_SCHEMA)
    return out.withColumn("bpv", F.nanvl("bpv", F.lit(None))).withColumn("inc", F.nanvl("inc", F.lit(None))).withColumn(
        "confidence", F.nanvl("confidence", F.lit(None))
    ).withColumn("bpv_low", F.nanvl("bpv_low", F.lit(None))).withColumn("bpv_high", F.nanvl("bpv_high", F.lit(None)))


def mark_consumed(events: DataFrame, eligible: DataFrame, window: int = WINDOW) -> DataFrame:
    """flag_calc = 1 for each event that opens a full window (window-1 eligible events follow)."""
    counts = eligible.groupBy("vehicle").agg(F.max("seq").alias("_n"))
    opens = eligible.join(counts, "vehicle").filter(F.col("seq") <= F.col("_n") - (window - 1)).select(
        "event_id", F.lit(1).alias("_open")
    )
    j = events.join(opens, "event_id", "left")
    consumed = (F.col("flag_calc") == 1) | (F.col("_open") == 1)
    return j.withColumn("flag_calc", F.when(consumed, F.lit(1)).otherwise(F.lit(0))).drop("_open")


LOAD_CHANGE, CONSUMED = "LOAD_CHANGE", "CONSUMED"


def flag_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """(event_id, flag, vehicle) for each flag that is set in ``after`` and wasn't in ``before``."""
    old = before.select("event_id", F.col("flag_change_load").alias("_load"), F.col("flag_calc").alias("_calc"))
    newly = lambda now, was: (F.col(now) == 1) & ~F.col(was).eqNullSafe(1)
    flags = F.array(
        F.when(newly("flag_change_load", "_load"), LOAD_CHANGE),
        F.when(newly("flag_calc", "_calc"), CONSUMED),
    )
    changed = after.select("event_id", "vehicle", "flag_change_load", "flag_calc").join(old, "event_id")
    return changed.select("event_id", F.explode(F.array_compact(flags)).alias("flag"), "vehicle")


def with_flags(events: DataFrame, log: DataFrame | None) -> DataFrame:
    """Stored events with the flags that a log of ``flag_changes`` sets; entries that repeat count once."""
    if log is None:
        return events
    has = lambda flag: F.max(F.when(F.col("flag") == flag, 1))
    flags = log.groupBy("event_id").agg(has(LOAD_CHANGE).alias("_load"), has(CONSUMED).alias("_calc"))
    return (
        events.join(flags, "event_id", "left")
        .withColumn("flag_change_load", F.coalesce("_load", "flag_change_load"))
        .withColumn("flag_calc", F.coalesce("_calc", "flag_calc"))
        .drop("_load", "_calc")
    )


def merge_scores(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Replace stored scores by (vehicle, window_end_ts) with the new ones."""
    kept = stored.join(new.select("vehicle", "window_end_ts"), ["vehicle", "window_end_ts"], "left_anti")
    return kept.unionByName(new)
