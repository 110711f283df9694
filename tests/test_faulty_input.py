"""Input that a job must survive: damaged frames, times without a date, deep hierarchies. All values are made up for the tests."""

import json

from pyspark.sql import functions as F

from rigline.functions import codes
from rigline.functions.time import iso_instant
from rigline.operators import bi_tables, brakes
from rigline.operators.dimensions import customer_ancestors
from rigline.sources.lake import scan_window


def frame(body, unit="0000002A"):
    payload = "01FD" + "00" * 13 + body.encode("latin-1").hex() + "00"
    value = {"SoftwareVersion": "41603828", "UnitIdentifier": unit, "SessionKey": "0B", "Payload": payload, "ProtocolVersion": "1", "ReceptionDateTime": ""}
    return json.dumps(value)


def test_damaged_frames_are_dropped(spark):
    body = "05/65E5D000-03E8/20/+01/30-20/0064"
    values = [frame(body), frame(body.replace("+", "é")), frame(body, unit="not hex"), frame(body, unit="7FFFFFFFFFFFFFFF"), frame(body, unit="F" * 16)]
    rows = [(i, "brake-frames", 0, i, None, v) for i, v in enumerate(values)]
    messages = spark.createDataFrame(rows, "message_id long, topic string, kafka_partition int, kafka_offset long, message_key string, value string")
    found = brakes.decode_brake_frames(messages.withColumn("broker_time", F.current_timestamp()))
    assert sorted((r.message_id, r.unit_identifier) for r in found.collect()) == [(0, 42), (3, 2**63 - 1)]


def test_events_without_duration_have_no_deceleration(spark):
    eligible = spark.createDataFrame(
        [(1, 1, 0.0, 0.0, 60, 50, 55, 1, 2.0, 9000.0, 0.0)],
        "vehicle long, seq long, retarder double, duration double, speed_begin int, speed_end int, speed_average int,"
        " altitude_variation int, brake_average double, ebs_load double, diff_towing_towed_pct double",
    )
    row = brakes.brake_features(eligible).first()
    assert (row.deceleration, row.slope, row.retarder_share) == (None, None, None)


def test_times_need_a_date(spark):
    texts = ["10:15:00", "2024-03-05T10:15:00Z", "2024-03-05T10:15:00+02:00", "2024-03-05", "soon", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(iso_instant(F.col("t")).cast("long")).collect()
    assert [r[0] for r in found] == [None, 1709633700, 1709626500, None, None, None]


def test_customers_of_any_depth(spark):
    chain = [(i, i - 1 if i else None) for i in range(300)] + [(1000, 1001), (1001, 1000), (2000, 5555)]
    found = customer_ancestors(spark, spark.createDataFrame(chain, "customer long, parent long"))
    pairs = {tuple(r) for r in found.select("customer", "ancestor").collect()}
    expected = {(i, j) for i in range(300) for j in range(i + 1)} | {(a, b) for a in (1000, 1001) for b in (1000, 1001)} | {(2000, 2000)}
    assert pairs == expected


def test_long_firmware_numbers(spark):
    values = spark.createDataFrame([("16843010",), ("0" * 20 + "16843010",), ("9" * 30,), ("x",)], "v string")
    assert [r[0] for r in values.select(codes.firmware_release(F.col("v"))).collect()] == ["10101/0.2", "10101/0.2", None, None]


def test_arrival_windows_hold_very_late_rows(spark):
    lake = spark.sql("SELECT date'2024-01-01' local_date, timestamp'2024-03-05 12:00:00' received_at, timestamp'2024-01-01 08:00:00' position_ts")
    assert scan_window(lake, "2024-03-05", "2024-03-06", by="arrival").count() == 1
    assert scan_window(lake, "2024-03-05", "2024-03-06").count() == 0


def test_bi_tables_hold_every_entry(spark, sf01):
    """Entries counted in plain Python over the same messages."""
    positions = spark.read.parquet(f"{sf01}/positions.parquet")
    rows = positions.select("vehicle", "position_time", "wsn", "reefer", "tpm", "diag").collect()
    key = lambda r: (r.vehicle, r.position_time)
    contents = lambda r, name: [p.content for p in (r[name] or []) if p.content]
    slots = {(key(r), v) for r in rows for c in contents(r, "wsn") for v in c.vid or []}
    probes = {(key(r), v) for r in rows for c in contents(r, "wsn") for v in c.tes or []}
    doors = {(key(r), v) for r in rows for c in contents(r, "wsn") for v in c.dos or []}
    timed = positions.withColumn("position_ts", F.timestamp_seconds("position_time"))
    kinds = {r.kind: r["count"] for r in bi_tables.wireless_sensors(timed).groupBy("kind").count().collect()}
    assert kinds == {"ASSET": len(slots), "TEMPERATURE": len(probes), "DOOR": len(doors)}
    assert bi_tables.asset_slots(timed).filter("slot is not null").count() == len(slots)
    power = bi_tables.power_sources(positions)
    assert power.filter("source = 'MAIN'").select("vehicle", "position_ts").distinct().count() == len({key(r) for r in rows if r.diag})
    assert bi_tables.refrigeration(timed).filter("kind = 'COMPARTMENT' and probe_value is not null").count() > 0
    valid = {
        (key(r), c.device_serial, s.identifier) for r in rows for c in contents(r, "tpm") for s in c.sensors or []
        if s.status == "activated" and s.com == 2 and 0 < (s.identifier or 0) < 4294967293
    }
    tyres = bi_tables.tyre_readings(timed).select("vehicle", "position_ts", "receiver_id", "sensor_id").distinct()
    assert tyres.count() == len(valid)
