"""Streaming jobs: heartbeats, tyre readings, sensor health, tyre snapshots,
position facts and brake scores.

Each ``start_*`` function starts a query and returns it; the sink logic is a
plain batch function applied to every micro-batch, so the same code runs on a
replayed batch or on the whole table at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigline.operators import brakes, tyres
from rigline.operators import dimensions as dim
from rigline.operators.facts import all_position_facts, position_facts
from rigline.plans.brakes import frame_events
from rigline.session import materialize
from rigline.sources import broker, sinks
from rigline.sources.day_table import DayTable
from rigline.streaming.sources import broker_file_stream, run_folder

HEARTBEAT_TRIGGER = "10 seconds"


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def heartbeat_rows(messages: DataFrame) -> DataFrame:
    hb = broker.heartbeats(messages)
    return hb.select("message_id", "ro_name", "event_time", F.to_date("broker_time").alias("arrival_date"))


def start_heartbeats(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str, available_now: bool = False):
    """Append heartbeat events partitioned by arrival date, every 10 s."""
    w = (
        heartbeat_rows(stream)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .partitionBy("arrival_date")
        .outputMode("append")
    )
    return _trigger(w, available_now, HEARTBEAT_TRIGGER).start()


def tyre_reading_batch(spark: SparkSession, batch: DataFrame, target: str, batch_id: int = 0) -> None:
    """Log the batch's first delivery of each reading key with its arrival; a batch that runs again adds nothing."""
    sinks.write_batch(tyres.first_reading(tyres.stream_readings(broker.full_positions(batch))), target, batch_id)


def tyre_readings(spark: SparkSession, target: str) -> DataFrame:
    """The earliest delivery of each reading key over all batches, in whatever order their files came."""
    return tyres.first_reading(sinks.read_log(spark, target)).drop("arrival")


def start_tyre_readings(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str, available_now: bool = False):
    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: tyre_reading_batch(spark, df, target, batch_id)
    )
    return _trigger(w, available_now, None).start()


def sensor_health_batch(spark: SparkSession, batch: DataFrame, state_base: str, batch_id: int) -> None:
    """Append the batch's mergeable sensor parts and vehicle sightings to the state logs.

    Each micro-batch writes only its own rows (its ``batch_id`` partition), so
    the cost of a batch does not grow with the state; readers merge the log
    with the same aggregates (see :func:`sensor_health_state`).
    """
    full = broker.full_positions(batch)
    sinks.write_batch(tyres.sensor_parts(full), f"{state_base}/sensor_log", batch_id)
    sinks.write_batch(tyres.vehicle_seen(full), f"{state_base}/vehicle_log", batch_id)


def sensor_health_state(spark: SparkSession, state_base: str) -> DataFrame:
    """The current sensor-health table: compacted snapshots plus newer log batches, merged."""
    parts = sinks.read_merged(spark, f"{state_base}/sensor_log", f"{state_base}/sensor_compacted", tyres.merge_sensor_parts)
    seen = sinks.read_merged(spark, f"{state_base}/vehicle_log", f"{state_base}/vehicle_compacted", tyres.merge_vehicle_seen)
    return tyres.sensor_health_view(parts, seen)


def compact_sensor_health(spark: SparkSession, state_base: str) -> None:
    """Fold the sensor-health logs into snapshots so reads stay proportional to the state."""
    sinks.compact_log(spark, f"{state_base}/sensor_log", f"{state_base}/sensor_compacted", tyres.merge_sensor_parts)
    sinks.compact_log(spark, f"{state_base}/vehicle_log", f"{state_base}/vehicle_compacted", tyres.merge_vehicle_seen)


def start_sensor_health(spark: SparkSession, stream: DataFrame, state_base: str, checkpoint: str, available_now: bool = False):
    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: sensor_health_batch(spark, df, state_base, batch_id)
    )
    return _trigger(w, available_now, None).start()


def start_tyre_snapshots(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str, available_now: bool = False):
    """Publish one JSON message per tyre payload (a Kafka sink takes the same ``value`` column)."""
    snaps = tyres.tyre_snapshots(broker.full_positions(stream))
    msgs = snaps.select(
        F.concat_ws(":", F.col("message_id").cast("string"), F.col("payload_ordinal").cast("string")).alias("key"),
        F.to_json(F.struct(*snaps.columns)).alias("value"),
    )
    w = msgs.writeStream.format("json").option("path", out).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, None).start()


def position_batch(spark: SparkSession, batch: DataFrame, store: str, batch_id: int = 0) -> None:
    """One micro-batch of the position consumer: route, count and quarantine invalid messages, then
    log facts (full and basic devices) and tyre readings.  Nothing stored is read."""
    routed = broker.routed_positions(batch)
    sinks.write_batch(routed.groupBy("route").count(), f"{store}/route_counts", batch_id)
    invalid = routed.filter(F.col("route") == "invalid").select("message_id", "kafka_partition", "kafka_offset", "value")
    sinks.write_batch(invalid, f"{store}/quarantine", batch_id)
    facts = all_position_facts(broker.full_positions(batch), broker.basic_positions(batch))
    sinks.write_batch(facts, f"{store}/facts", batch_id)
    tyre_reading_batch(spark, batch, f"{store}/tyre_readings", batch_id)


def stored_facts(spark: SparkSession, target: str) -> DataFrame:
    """The logged position facts, once for each message."""
    return sinks.read_log(spark, target).dropDuplicates(["message_id"])


def start_positions(spark: SparkSession, stream: DataFrame, store: str, checkpoint: str, available_now: bool = False):
    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: position_batch(spark, df, store, batch_id)
    )
    return _trigger(w, available_now, None).start()


def last_seen_batch(spark: SparkSession, batch: DataFrame, state_base: str, batch_id: int) -> None:
    """Append the batch's newest time per device to the last-seen log (one partition per batch)."""
    sinks.write_batch(dim.heartbeat_last_seen(broker.heartbeats(batch)), state_base, batch_id)


def _merge_last_seen(rows: DataFrame) -> DataFrame:
    return rows.groupBy("ro_name").agg(F.max("last_seen").alias("last_seen"))


def last_seen_state(spark: SparkSession, state_base: str) -> DataFrame:
    """Newest time per device (replays and splits change nothing)."""
    return sinks.read_merged(spark, state_base, f"{state_base}_compacted", _merge_last_seen)


def compact_last_seen(spark: SparkSession, state_base: str) -> None:
    sinks.compact_log(spark, state_base, f"{state_base}_compacted", _merge_last_seen)


def start_last_seen(spark: SparkSession, stream: DataFrame, state_base: str, checkpoint: str, available_now: bool = False):
    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: last_seen_batch(spark, df, state_base, batch_id)
    )
    return _trigger(w, available_now, HEARTBEAT_TRIGGER).start()


def position_fact_batch(spark: SparkSession, batch: DataFrame, target: str, batch_id: int = 0) -> None:
    sinks.write_batch(position_facts(broker.full_positions(batch)), target, batch_id)


def start_position_facts(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str, available_now: bool = False):
    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: position_fact_batch(spark, df, target, batch_id)
    )
    return _trigger(w, available_now, None).start()


def _with_late_pieces(spark: SparkSession, batch: DataFrame, store: str) -> DataFrame:
    """Braking events that this batch completes or changes: new frames, and stored ones whose position came now.

    Frames and position facts are kept by day; only the batch's days are read.
    """
    new = {
        "facts": brakes.brake_facts(batch).withColumn("day", F.to_date(F.timestamp_seconds("second"))),
        "frames": frame_events(batch).withColumn("day", F.to_date("message_time")),
    }
    new = {name: materialize(rows, always=True) for name, rows in new.items()}
    days = [r.day for r in new["facts"].select("day").union(new["frames"].select("day")).distinct().collect()]
    for name, rows in new.items():
        sinks.write_table(rows, f"{store}/{name}", partition_by=["day"])
    kept = {name: spark.read.schema(rows.schema).parquet(f"{store}/{name}").filter(F.col("day").isin(days)) for name, rows in new.items()}
    keys = ["unit_identifier", "session_key", "second"]
    frames = kept["frames"].dropDuplicates(["event_id"]).withColumn("second", F.unix_seconds("message_time"))
    touched = frames.join(new["facts"].select(*keys), keys, "left_semi").unionByName(
        frames.join(new["frames"].select("event_id"), "event_id", "left_semi")
    )
    events = touched.dropDuplicates(["event_id"]).drop("second")
    return brakes.enrich_brake_events(events, brakes.latest_facts(kept["facts"])).filter("vehicle IS NOT NULL")


def _days_in_reach(counts: DataFrame, touched: DataFrame, reach: int) -> DataFrame:
    """The vehicle-days that hold the ``reach`` events before and after those of ``touched`` days."""
    rows = counts.join(touched.groupBy("vehicle").agg(F.min("day").alias("first"), F.max("day").alias("last")), "vehicle")
    by_day = Window.partitionBy("vehicle").orderBy("day")  # one row per day
    between = lambda low, high: F.coalesce(F.sum("events").over(by_day.rowsBetween(low, high)), F.lit(0))
    rows = rows.withColumn("through", between(Window.unboundedPreceding, 0)).withColumn("before", F.col("through") - F.col("events"))
    ends = rows.groupBy("vehicle").agg(
        F.max(F.when(F.col("day") < F.col("first"), F.col("through"))).alias("below"),
        F.max(F.when(F.col("day") <= F.col("last"), F.col("through"))).alias("above"),
    )
    rows = rows.join(ends, "vehicle")
    near = (F.col("through") > F.coalesce("below", F.lit(0)) - reach) & (F.col("before") < F.col("above") + reach)
    return rows.filter(near).select("vehicle", "day")


def brake_score_batch(
    spark: SparkSession, batch: DataFrame, store: str, entitlements: DataFrame, versions: DataFrame, batch_id: int = 0
) -> None:
    """One micro-batch of the brake pipeline: match frames with positions and score the windows that they change.

    Messages may arrive in any order.  Eligible events are kept by vehicle and
    day; a new one changes only the windows that hold it, so as many events
    before and after it as a window has are read, and those windows scored anew.
    """
    eligible_now = brakes.eligible_brake_events(_with_late_pieces(spark, batch, store), entitlements, versions)
    new = materialize(eligible_now.drop("seq", "max_load_kg").withColumn("day", F.to_date("message_time")), always=True)
    events, counts = (DayTable(spark, _table_name(store, name), f"{store}/{name}") for name in ("events", "event_counts"))
    first, last = new.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return
    touched = materialize(new.select("vehicle", "day").distinct())
    merged = new
    if events.exists():
        old = events.read(first, last).join(touched, ["vehicle", "day"], "left_semi").join(new.select("event_id"), "event_id", "left_anti")
        merged = materialize(new.unionByName(old))
    events.write(merged)
    counts.write(merged.groupBy("vehicle", "day").agg(F.count("*").alias("events")))
    near = materialize(_days_in_reach(counts.read(), touched, brakes.WINDOW - 1))
    first, last = near.agg(F.min("day"), F.max("day")).first()
    around = events.read(first, last).join(near, ["vehicle", "day"], "left_semi").drop("day")
    scores = brakes.brake_performance(brakes.brake_features(materialize(brakes.eligible_brake_events(around, entitlements, versions))))
    # Windows that end before the first new event are as they were, or lack their oldest events here.
    since = new.groupBy("vehicle").agg(F.min("message_time").alias("since"))
    scores = scores.join(since, "vehicle").filter(F.col("window_end_ts") >= F.col("since")).drop("since")
    sinks.write_batch(scores, f"{store}/scores", batch_id)


def _table_name(store: str, name: str) -> str:
    return f"{name}_{zlib.crc32(store.encode()):08x}"


def brake_scores(spark: SparkSession, store: str, versions: DataFrame) -> DataFrame | None:
    """Scores of all batches, the newest of each window.

    ``flag_change_load`` marks those that a later change of the vehicle's load
    settings made invalid; windows that began before such a change and ended
    after it are withdrawn.  None before the first score.
    """
    log = sinks.read_batches(spark, f"{store}/scores")
    if log is None:
        return None
    newest = F.max(sinks.BATCH_COLUMN).over(Window.partitionBy("vehicle", "newest_event_id"))
    scores = log.withColumn("_newest", newest).filter(F.col(sinks.BATCH_COLUMN) == F.col("_newest")).drop("_newest", sinks.BATCH_COLUMN)
    changes = brakes.load_changes(versions)
    across = (F.col("window_start_ts") <= F.col("change_from")) & (F.col("window_end_ts") > F.col("change_from"))
    scores = scores.join(changes, "vehicle", "left").filter(~F.coalesce(across, F.lit(False))).drop("change_from")
    return brakes.invalidate_scores(scores, versions)


def start_brake_scores(spark: SparkSession, stream: DataFrame, store: str, checkpoint: str,
                       dimensions: Callable[[], tuple[DataFrame, DataFrame]], available_now: bool = False):
    """Score brake performance as messages come; ``dimensions`` returns the current entitlements and vehicle versions for each batch."""
    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: brake_score_batch(spark, df, store, *dimensions(), batch_id)
    )
    return _trigger(w, available_now, None).start()


def run_to_completion(spark: SparkSession, name: str, start, folder: str, file_glob: str = "broker_messages*.parquet", **kwargs) -> str:
    """Run a streaming job over everything available in ``folder``; returns the run's output location."""
    run = run_folder(spark, name)
    stream = broker_file_stream(spark, folder, file_glob)
    query = start(spark, stream, f"{run}/out", f"{run}/checkpoint", available_now=True, **kwargs)
    query.awaitTermination()
    return f"{run}/out"
