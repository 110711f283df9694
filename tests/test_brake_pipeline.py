"""Frames to scores end to end, on a broker table built here (one unit with enough brakings).

All messages and frames in this module are made up for the test.
"""

import json
import os
import random
import shutil
import struct
import tempfile
from datetime import datetime, timedelta, timezone

from rigline.plans import brakes as brake_jobs
from rigline.plans import streams
from rigline.streaming import jobs

UNIT, SESSION, VEHICLE, CUSTOMER = 0x8321564D, 0x65E51792, 4242, 77
START = datetime(2024, 3, 5, tzinfo=timezone.utc)


def frame_hex(msg_time, begin, rr, duration_ms, avg, alt, speed_begin, speed_end, pressure):
    body = f"{rr:02X}/{begin:08X}-{duration_ms:04X}/{avg:02X}/{'+' if alt >= 0 else '-'}{abs(alt):02X}/{speed_begin:02X}-{speed_end:02X}/{pressure:04X}"
    raw = bytes([1, 0xFD, 1, 7, 3]) + struct.pack("<I", msg_time) + b"EBPMS=" + body.encode() + b"\x00\x00"
    return raw.hex().upper()


def build_folder(spark, n=230, seed=3):
    rng = random.Random(seed)
    rows = []
    mid = 1
    for i in range(n):
        t = int((START + timedelta(minutes=3 * i)).timestamp())
        load = rng.uniform(12000, 30000)
        pressure = rng.randint(80, 500)
        decel = 0.02 * pressure / 100 + 0.0000015 * load + rng.gauss(0, 0.005)
        sb = rng.randint(30, 80)
        se = max(1, int(sb - decel * 9.81 * 3.6 * 4))
        position = {"summaryDevice": {"jsonData": {
            "veiculo": VEHICLE, "cliente": CUSTOMER, "protocolo": 83, "data_posicao": t + 0.5,
            "pyaload_diag": {"header": {"session_number": SESSION, "owner_id": UNIT}},
            "payload_ebs": [{"header": {"session_number": SESSION, "owner_id": UNIT},
                             "content": {"axle_load_sum_mean": load, "abs_active_towing_counter": 0,
                                         "abs_active_towed_counter": 0, "wheel_based_speed_towing_mean": 60.0,
                                         "wheel_based_speed_towed_mean": 59.0}}]}}}
        rows.append((mid, "positions", 0, mid, str(VEHICLE), json.dumps(position), datetime.fromtimestamp(t + 20, timezone.utc)))
        mid += 1
        payload = frame_hex(t, t - 30, rng.randint(0, 40), 4000, (sb + se) // 2, rng.randint(-20, 20), sb, se, pressure)
        value = {"SoftwareVersion": "41603828", "UnitIdentifier": f"{UNIT:08X}", "SessionKey": f"{SESSION:08X}",
                 "Payload": payload, "ProtocolVersion": "2", "ReceptionDateTime": "x"}
        rows.append((mid, "brake-frames", 1, mid, f"{UNIT:08X}", json.dumps(value), datetime.fromtimestamp(t + 25, timezone.utc)))
        mid += 1
    folder = tempfile.mkdtemp(prefix="rigline-brake-")
    staged = os.path.join(folder, "staged")
    spark.createDataFrame(
        rows, "message_id bigint, topic string, kafka_partition int, kafka_offset bigint, message_key string, value string, broker_time timestamp"
    ).coalesce(1).write.parquet(staged)
    part = [f for f in os.listdir(staged) if f.startswith("part-") and f.endswith(".parquet")][0]
    shutil.copy(os.path.join(staged, part), os.path.join(folder, "broker_messages.parquet"))
    spark.createDataFrame([(VEHICLE, "BRAKE_PERFORMANCE", START)], "vehicle bigint, feature string, granted_at timestamp").write.parquet(
        os.path.join(folder, "entitlements.parquet"))
    spark.createDataFrame([(1, VEHICLE, 1, START - timedelta(days=30), 36000.0, "0")],
                          "version_id bigint, vehicle bigint, version int, valid_from timestamp, max_load_kg double, low_load string").write.parquet(
        os.path.join(folder, "vehicle_versions.parquet"))
    return folder


def test_frames_to_scores_batch_and_stream_agree(spark):
    folder = build_folder(spark)
    batch = brake_jobs.frames_to_brake_scores(spark, folder)
    rows = batch.collect()
    assert len(rows) == 230 - 199
    assert all(r.n_events == 200 and r.bpv is not None and r.inc > 0 for r in rows)
    stream = streams.stream_brake_scores(spark, folder)
    cols = ["vehicle", "window_start_ts", "window_end_ts", "newest_event_id", "n_events"]
    assert stream.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert batch.select(*cols).exceptAll(stream.select(*cols)).count() == 0
    got = {r.newest_event_id: r.bpv for r in stream.collect()}
    for r in rows:
        assert abs(got[r.newest_event_id] - r.bpv) < 1e-9


def test_scores_do_not_depend_on_how_messages_are_split_into_batches(spark):
    """Frames first, positions first and mixed batches give the batch job's scores; a replayed batch adds nothing."""
    folder = build_folder(spark, n=206)
    messages, entitlements, versions = [
        spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("broker_messages", "entitlements", "vehicle_versions")
    ]
    want = {r.newest_event_id: round(r.bpv, 9) for r in brake_jobs.frames_to_brake_scores(spark, folder).collect()}
    assert len(want) == 7
    splits = {
        "frames first": ["topic = 'brake-frames'", "topic = 'positions'"],
        "positions first": ["topic = 'positions'", "topic = 'brake-frames'"],
        "mixed": ["message_id <= 403", "message_id > 403"],
        "newest first": ["message_id % 206 >= 150", "message_id % 206 < 150"],
        "gaps filled later": ["message_id % 206 % 7 != 3", "message_id % 206 % 7 = 3"],
    }
    for name, parts in splits.items():
        store = os.path.join(tempfile.mkdtemp(prefix="rigline-brakes-"), "store")
        for i, part in enumerate([*parts, parts[-1]]):
            jobs.brake_score_batch(spark, messages.filter(part), store, entitlements, versions, min(i, 1))
        got = jobs.brake_scores(spark, store, versions).collect()
        assert {r.newest_event_id: round(r.bpv, 9) for r in got} == want and len(got) == 7, name
    changed = versions.selectExpr("2L AS version_id", "vehicle", "2 AS version", "timestamp'2025-01-01' AS valid_from",
                                  "20000D AS max_load_kg", "low_load").unionByName(versions)
    assert {r.flag_change_load for r in got} == {0}
    assert {r.flag_change_load for r in jobs.brake_scores(spark, store, changed).collect()} == {1}


def test_scores_of_the_busiest_vehicles(spark, sf01):
    """All messages at once, as a stream and as a batch."""
    columns = ["vehicle", "window_start_ts", "window_end_ts", "newest_event_id"]
    batch = brake_jobs.frames_to_brake_scores(spark, sf01)
    found = {tuple(r): r for r in batch.select(*columns).collect()}
    assert found
    assert {tuple(r) for r in streams.stream_brake_scores(spark, sf01).filter("flag_change_load = 0").select(*columns).collect()} == set(found)
