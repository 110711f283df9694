"""Sensor tables of the BI status export against loops over the messages of each trip."""

from collections import defaultdict

import pytest

from rigline.operators import trips
from rigline.plans import feeds, reports
from tests.compare import rows_of, spark_rows


@pytest.fixture(scope="module")
def messages(spark, sf01):
    """(vehicle, trip begin) -> all its messages by time, for trips not covered by the second feed."""
    positions = spark.read.parquet(f"{sf01}/positions.parquet")
    equipment = spark.read.parquet(f"{sf01}/equipment.parquet").collect()
    seen = {r.ro_name: r.last_seen for r in feeds.last_seen_state(spark, sf01).collect()}
    ours = {e.vehicle for e in equipment if e.product == "TRAILER_BI"}
    times = defaultdict(list)
    for e in equipment:
        if e.vehicle in ours and e.status == 1 and e.removed_at is None:
            times[e.vehicle].append(seen.get(f"LDL_CRCU{2 if 'tcu' in e.model.lower() else 1}_{e.serial}"))
    trip_of = {}
    for r in trips.segment_trips(positions).filter("stop_move = 1").select("vehicle", "position_time", "trip_begin_ts").collect():
        if any(t is None or r.trip_begin_ts > t for t in times[r.vehicle]):
            trip_of[r.vehicle, r.position_time] = (r.vehicle, r.trip_begin_ts)
    found = defaultdict(list)
    for m in positions.select("vehicle", "position_time", "received_at", "tpm", "wsn").collect():
        if trip := trip_of.get((m.vehicle, m.position_time)):
            found[trip].append(m)
    return found


def first_and_last(values):
    """The earliest and latest non-null value; of several at one time the greatest."""
    known = [(t, v) for t, v in values if v is not None]
    if not known:
        return None, None
    first, last = min(known)[0], max(known)[0]
    return max(v for t, v in known if t == first), max(v for t, v in known if t == last)


def least_and_greatest(values):
    known = [v for _, v in values if v is not None]
    return (min(known), max(known)) if known else (None, None)


def test_trip_tyres(spark, sf01, messages):
    readings = defaultdict(list)
    for trip, own in messages.items():
        for m in own:
            for c in (t.content for t in m.tpm or []):
                for s in c.sensors or [] if c.device_serial is not None else []:
                    if s.status == "activated" and s.com == 2 and 0 < s.identifier < 4294967293:
                        key = (*trip, c.device_serial, c.device_position, s.identifier, s["index"])
                        readings[key].append(((m.position_time, m.received_at), s.pressure, s.temperature))
    want = []
    for key, own in readings.items():
        parts = [[(r[0], r[i]) for r in own] for i in (1, 2)]
        want.append((*key, *(x for p in parts for x in (*first_and_last(p), *least_and_greatest(p)))))
    columns, found = spark_rows(reports.bi_status_tyres(spark, sf01))
    assert found == rows_of([dict(zip(columns, row, strict=True)) for row in want], columns)
    assert found


def test_trip_sensors(spark, sf01, messages):
    probes, assets = defaultdict(list), defaultdict(list)
    for trip, own in messages.items():
        for m in own:
            at = (m.position_time, m.received_at)
            for c in (w.content for w in m.wsn or []):
                for e in c.tes or []:
                    if e.temperature is not None and e.temperature > 0:
                        probes[(*trip, "TEMPERATURE", e["index"], 0)].append((at, e.temperature))
                for e in c.vid or []:
                    if e.id is not None and e.id > 0:
                        assets[(*trip, "ASSET", e["index"], e.id)].append((at, e.tag, e.battery_status))
    want = [(*key, first_and_last(own)[0], *least_and_greatest(own), None, None) for key, own in probes.items()]
    for key, own in assets.items():
        want.append((*key, None, None, None, *(first_and_last([(r[0], r[i]) for r in own])[1] for i in (1, 2))))
    columns, found = spark_rows(reports.bi_status_sensors(spark, sf01))
    assert found == rows_of([dict(zip(columns, row, strict=True)) for row in want], columns)
    assert {row[2] for row in found} == {"TEMPERATURE", "ASSET"}


def test_bi_rows_are_flat(spark, sf01):
    for job in (reports.bi_index, reports.bi_monitoring, reports.bi_status):
        assert not [f.name for f in job(spark, sf01).schema if f.dataType.typeName() in ("array", "struct", "map")]
    powered = reports.bi_monitoring(spark, sf01).filter("MainVoltage IS NOT NULL AND BatteryVoltage IS NOT NULL")
    assert powered.count() > 0
