"""State carried between runs: split batches equal one batch; replays change nothing."""

import os
import tempfile

from pyspark.sql import functions as F

from rigline.operators import dimensions as dim
from rigline.operators import odometer as odo
from rigline.operators import tyres
from rigline.sources import broker, sinks


def test_odometer_batches_with_state_equal_one_run(spark, sf01):
    positions = spark.read.parquet(os.path.join(sf01, "positions.parquet"))
    whole = odo.cumulative_odometer(positions)
    cut = 1710201600.0  # 2024-03-12 00:00 UTC
    first = odo.cumulative_odometer(positions.filter(F.col("position_time") < cut))
    state = odo.odometer_state(first)
    second = odo.cumulative_odometer(positions.filter(F.col("position_time") >= cut), state)
    both = first.unionByName(second)
    assert whole.exceptAll(both).count() == 0 and both.exceptAll(whole).count() == 0
    merged = odo.merge_odometer_state(state, odo.odometer_state(second))
    expected = odo.odometer_state(whole)
    cols = ["vehicle", "total", "last_reading", "started_at"]
    assert merged.select(*cols).exceptAll(expected.select(*cols)).count() == 0


def test_odometer_reset_and_stray_zero(spark):
    rows = [(1, 1.0, 100), (1, 2.0, 110), (1, 3.0, 5), (1, 4.0, 0), (1, 5.0, 50), (1, 6.0, None)]
    df = spark.createDataFrame(rows, "vehicle bigint, position_time double, odometer bigint").withColumn(
        "received_at", F.current_timestamp()
    )
    got = [(r.step, r.total) for r in odo.cumulative_odometer(df).orderBy("position_ts").collect()]
    assert got == [(100, 100), (10, 110), (5, 115), (0, 115), (50, 165), (0, 165)]


def test_last_seen_merge_is_replay_safe(spark, sf01):
    hb = broker.heartbeats(spark.read.parquet(os.path.join(sf01, "broker_messages.parquet")))
    whole = dim.heartbeat_last_seen(hb)
    a, b = hb.filter("message_id % 2 = 0"), hb.filter("message_id % 2 = 1")
    state = dim.heartbeat_last_seen(a)
    merged = dim.heartbeat_last_seen(state.select("ro_name", F.col("last_seen").alias("event_time")).unionByName(b.select("ro_name", "event_time")))
    replay = dim.heartbeat_last_seen(merged.select("ro_name", F.col("last_seen").alias("event_time")).unionByName(b.select("ro_name", "event_time")))
    for df in (merged, replay):
        assert df.exceptAll(whole).count() == 0 and whole.exceptAll(df).count() == 0


def test_sensor_health_parts_merge_equals_whole(spark, sf01):
    full = broker.full_positions(spark.read.parquet(os.path.join(sf01, "broker_messages.parquet")))
    whole = tyres.sensor_health(full)
    a, b = full.filter("message_id % 3 = 0"), full.filter("message_id % 3 <> 0")
    parts = tyres.merge_sensor_parts(tyres.sensor_parts(a), tyres.sensor_parts(b))
    seen = tyres.merge_vehicle_seen(tyres.vehicle_seen(a), tyres.vehicle_seen(b))
    merged = tyres.sensor_health_view(parts, seen)
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0


def test_append_new_is_idempotent(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="rigline-sink-"), "t")
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    sinks.append_new(spark, batch, target, ["k"])
    sinks.append_new(spark, batch, target, ["k"])
    more = spark.createDataFrame([(2, "z"), (3, "c")], "k bigint, v string")
    sinks.append_new(spark, more, target, ["k"])
    assert sorted(tuple(r) for r in spark.read.parquet(target).collect()) == [(1, "a"), (2, "b"), (3, "c")]


def test_snapshots_never_overwrite(spark):
    base = os.path.join(tempfile.mkdtemp(prefix="rigline-snap-"), "s")
    assert sinks.latest_snapshot(spark, base) is None
    v1 = sinks.write_snapshot(spark, spark.createDataFrame([(1, 10)], "k bigint, n bigint"), base)
    state = sinks.latest_snapshot(spark, base)
    v2 = sinks.write_snapshot(spark, state.withColumn("n", F.col("n") + 1), base)
    assert (v1, v2) == (1, 2)
    assert [tuple(r) for r in sinks.latest_snapshot(spark, base).collect()] == [(1, 11)]


def test_xml_report_round_trip(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="rigline-xml-"), "r")
    df = spark.createDataFrame([(1, "A", [1.5, 2.0])], "alert_id bigint, ROName string, RaisedValueList array<double>")
    sinks.write_report(df, out, "xml", row_tag="alert", root_tag="alerts", max_files=1)
    back = spark.read.format("xml").option("rowTag", "alert").load(out)
    r = back.collect()[0]
    assert (r.alert_id, r.ROName) == (1, "A")


def test_batch_log_replay_keeps_one_copy(spark):
    base = os.path.join(tempfile.mkdtemp(prefix="rigline-log-"), "log")
    b0 = spark.createDataFrame([(1, 5)], "k bigint, n bigint")
    b1 = spark.createDataFrame([(1, 7), (2, 1)], "k bigint, n bigint")
    sinks.write_batch(b0, base, 0)
    sinks.write_batch(b1, base, 1)
    sinks.write_batch(b1, base, 1)
    assert sorted(tuple(r) for r in sinks.read_log(spark, base).collect()) == [(1, 5), (1, 7), (2, 1)]


def test_uncommitted_snapshot_is_ignored(spark):
    base = os.path.join(tempfile.mkdtemp(prefix="rigline-snapfail-"), "s")
    sinks.write_snapshot(spark, spark.createDataFrame([(1, 10)], "k bigint, n bigint"), base)
    # A version folder left by a failed write (no _SUCCESS marker), made up for the test.
    broken = os.path.join(base, "snapshot_version=2")
    spark.createDataFrame([(9, 99)], "k bigint, n bigint").write.parquet(broken)
    os.remove(os.path.join(broken, "_SUCCESS"))
    assert [tuple(r) for r in sinks.latest_snapshot(spark, base).collect()] == [(1, 10)]
    assert sinks.write_snapshot(spark, spark.createDataFrame([(1, 11)], "k bigint, n bigint"), base) == 3
    assert [tuple(r) for r in sinks.latest_snapshot(spark, base).collect()] == [(1, 11)]


def test_compaction_reads_only_batches_after_the_last_one(spark):
    base = os.path.join(tempfile.mkdtemp(prefix="rigline-log-"), "log")
    files = []

    def merge(rows):
        files.append(rows.inputFiles())
        return rows.groupBy("k").agg({"v": "max"}).withColumnRenamed("max(v)", "v")

    for batch_id in (0, 1, 2):
        sinks.write_batch(spark.createDataFrame([(1, batch_id), (batch_id, 5)], "k int, v int"), base, batch_id)
        if batch_id < 2:
            assert sinks.compact_log(spark, base, f"{base}_compacted", merge) == batch_id + 1
    assert not [f for f in files[1] if "batch_id=0" in f] and [f for f in files[1] if "batch_id=1" in f]
    state = {r.k: r.v for r in sinks.read_merged(spark, base, f"{base}_compacted", merge).collect()}
    assert state == {0: 5, 1: 5, 2: 5}
    assert not [f for f in files[-1] if "batch_id=0" in f or "batch_id=1" in f]
