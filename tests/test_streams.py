"""Streams run over the broker table equal the batch jobs; restarts from the checkpoint add nothing."""

import json
import os
import shutil
import tempfile

import pytest

from rigline.operators import tyres
from rigline.operators.facts import position_facts
from rigline.plans import feeds, streams
from rigline.plans import tyres as tyre_jobs
from rigline.sources import broker, sinks
from rigline.sources.tables import Tables
from rigline.streaming import jobs
from rigline.streaming.sources import broker_file_stream


def same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_tyre_reading_stream_equals_batch(spark, sf01):
    same(streams.stream_tyre_readings(spark, sf01), tyre_jobs.stream_tyre_readings(spark, sf01))


def test_heartbeat_stream_equals_batch(spark, sf01):
    same(streams.stream_heartbeat_events(spark, sf01), feeds.heartbeat_events(spark, sf01))


def in_parts(spark, folder):
    """A data folder whose broker table is a folder of several files."""
    parts = tempfile.mkdtemp(prefix="rigline-parts-")
    messages = spark.read.parquet(os.path.join(folder, "broker_messages.parquet"))
    messages.repartition(3).write.parquet(os.path.join(parts, "broker_messages.parquet"))
    return parts


def test_heartbeat_stream_reads_a_table_of_several_files(spark, sf001):
    got = streams.stream_heartbeat_events(spark, in_parts(spark, sf001))
    assert got.count() > 0
    same(got, feeds.heartbeat_events(spark, sf001))


def test_position_fact_stream_reads_a_table_of_several_files(spark, sf001):
    got = streams.stream_position_facts(spark, in_parts(spark, sf001)).orderBy("message_id").collect()
    assert got
    assert got == position_facts(broker.full_positions(Tables(spark, sf001).broker_messages)).orderBy("message_id").collect()


def test_sensor_health_stream_reads_a_table_of_several_files(spark, sf001):
    got = streams.stream_sensor_health(spark, in_parts(spark, sf001))
    assert got.count() > 0
    same(got, tyre_jobs.sensor_health(spark, sf001))


def test_tyre_reading_stream_reads_a_table_of_several_files(spark, sf001):
    got = streams.stream_tyre_readings(spark, in_parts(spark, sf001))
    assert got.count() > 0
    same(got, tyre_jobs.stream_tyre_readings(spark, sf001))


def test_sensor_health_stream_equals_batch(spark, sf01):
    same(streams.stream_sensor_health(spark, sf01), tyre_jobs.sensor_health(spark, sf01))


def test_restart_in_small_batches_neither_loses_nor_repeats(spark, sf01):
    src = tempfile.mkdtemp(prefix="rigline-src-")
    messages = spark.read.parquet(os.path.join(sf01, "broker_messages.parquet"))
    parts = messages.randomSplit([1.0, 1.0, 1.0], seed=5)
    run = tempfile.mkdtemp(prefix="rigline-run-")
    target, ckpt = os.path.join(run, "out"), os.path.join(run, "ckpt")
    for i, part in enumerate(parts):
        staged = os.path.join(src, f"part{i}")
        part.write.parquet(staged)
        for f in os.listdir(staged):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(staged, f), os.path.join(src, f"broker_messages_{i}_{f}"))
        stream = broker_file_stream(spark, src, max_files_per_trigger=1)
        q = jobs.start_tyre_readings(spark, stream, target, ckpt, available_now=True)
        q.awaitTermination()
    got = jobs.tyre_readings(spark, target)
    expected = tyres.first_reading(tyres.stream_readings(broker.full_positions(messages))).drop("arrival")
    assert got.count() == got.dropDuplicates(tyres.READING_KEY).count()
    assert got.exceptAll(expected).count() == 0
    assert expected.exceptAll(got).count() == 0


def test_tyre_snapshot_stream_publishes_every_snapshot(spark, sf01):
    from pyspark.sql import functions as F

    published = streams.stream_tyre_snapshots(spark, sf01)
    batch = tyre_jobs.tyre_snapshot_messages(spark, sf01)
    parsed = published.select(F.from_json("value", batch.schema).alias("m")).select("m.*")
    keys = ["message_id", "payload_ordinal", "vehicle", "max_temperature", "min_pressure"]
    assert parsed.select(*keys).exceptAll(batch.select(*keys)).count() == 0
    assert batch.select(*keys).exceptAll(parsed.select(*keys)).count() == 0
    assert published.select("key").distinct().count() == published.count()


def test_sensor_health_over_restarts_equals_batch(spark, sf01):
    src = tempfile.mkdtemp(prefix="rigline-src-")
    messages = spark.read.parquet(os.path.join(sf01, "broker_messages.parquet"))
    run = tempfile.mkdtemp(prefix="rigline-run-")
    state, ckpt = os.path.join(run, "state"), os.path.join(run, "ckpt")
    for i, part in enumerate(messages.randomSplit([1.0, 1.0, 1.0], seed=11)):
        staged = os.path.join(src, f"part{i}")
        part.write.parquet(staged)
        for f in os.listdir(staged):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(staged, f), os.path.join(src, f"broker_messages_{i}_{f}"))
        q = jobs.start_sensor_health(spark, broker_file_stream(spark, src, max_files_per_trigger=1), state, ckpt, available_now=True)
        q.awaitTermination()
        if i == 1:
            jobs.compact_sensor_health(spark, state)
    same(jobs.sensor_health_state(spark, state), tyre_jobs.sensor_health(spark, sf01))


@pytest.fixture
def no_success_files(spark):
    """The session leaves no _SUCCESS file in the folders that it writes."""
    setting = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    spark.conf.set(setting, "false")
    yield
    spark.conf.unset(setting)


@pytest.fixture
def one_message(spark):
    """A data folder with one position message, made up for the test: vehicle 7 and its tyre sensor 21."""
    sensor = {"index": 5, "identifier": 21, "status": "activated", "com": 2, "pressure": 800000, "temperature": 30.5, "alert_battery": False}
    position = {"veiculo": 7, "cliente": 3, "protocolo": 83, "data_posicao": 1709633700.0, "pyaload_diag": {"header": {}, "content": {}},
                "payload_tpm": [{"header": {}, "content": {"device_serial": 9, "device_position": 1, "sensors": [sensor]}}]}
    rows = [(1, "positions", 0, 0, "7", json.dumps({"summaryDevice": {"jsonData": position}}))]
    messages = spark.createDataFrame(rows, "message_id long, topic string, kafka_partition int, kafka_offset long, message_key string, value string")
    folder = tempfile.mkdtemp(prefix="rigline-message-")
    messages.selectExpr("*", "timestamp'2024-03-05 10:20:00' broker_time").write.parquet(os.path.join(folder, "broker_messages.parquet"))
    return folder


def test_position_fact_stream_without_success_files(spark, one_message, no_success_files):
    got = streams.stream_position_facts(spark, one_message).collect()
    assert [(r.message_id, r.vehicle, r.tpm_serial, r.valid_tyres) for r in got] == [(1, 7, 9, 1)]


def test_sensor_health_stream_without_success_files(spark, one_message, no_success_files):
    def sensors(rows):
        return [(r.customer, r.vehicle, r.sensor_id, r.tyre_location) for r in rows.collect()]

    assert sensors(streams.stream_sensor_health(spark, one_message)) == [(3, 7, 21, "0x11")]
    state = os.path.join(tempfile.mkdtemp(prefix="rigline-state-"), "state")
    jobs.sensor_health_batch(spark, Tables(spark, one_message).broker_messages, state, 0)
    jobs.compact_sensor_health(spark, state)
    assert sinks.latest_snapshot(spark, f"{state}/sensor_compacted").count() == 1
    assert sensors(jobs.sensor_health_state(spark, state)) == [(3, 7, 21, "0x11")]


@pytest.fixture
def no_checkpoint_folder(spark, monkeypatch):
    """The session names no folder for checkpoints."""
    conf = type(spark.conf)
    get = conf.get
    monkeypatch.setattr(conf, "get", lambda self, key, *default: None if key == "spark.checkpoint.dir" else get(self, key, *default))
    monkeypatch.setattr(type(spark.sparkContext), "getCheckpointDir", lambda self: None)


def test_tyre_reading_stream_in_a_plain_local_session(spark, one_message, no_success_files, no_checkpoint_folder):
    got = streams.stream_tyre_readings(spark, one_message).collect()
    assert [(r.vehicle, r.device_position, r.sensor_index, r.sensor_id, r.pressure, r.temperature) for r in got] == [(7, 1, 5, 21, 800000, 30)]
