import json
import os
import tempfile
from collections import Counter
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

from rigline.plans import reports

POWER = (
    "vehicle_motion", "battery_charge_level", "power_source", "gnss_altitude", "gnss_hdop", "vehicle_voltage", "battery_voltage", "can_activity",
)


def test_partner_reports_write_and_read_back(spark, sf01):
    out = os.path.join(tempfile.mkdtemp(prefix="rigline-rep-"), "r")
    reports.write_partner_reports(spark, sf01, out, gzip=False)
    idx = spark.read.format("xml").option("rowTag", "trailerIndex").load(f"{out}/index")
    assert idx.count() == reports.index_report(spark, sf01).count() > 0
    assert len([f for f in os.listdir(f"{out}/index") if f.startswith("part-")]) <= 10
    status = spark.read.format("xml").option("rowTag", "trailerStatus").load(f"{out}/status")
    assert status.count() == reports.status_report(spark, sf01).count()


def test_alert_export_high_water_mark(spark, sf01):
    out = os.path.join(tempfile.mkdtemp(prefix="rigline-alerts-"), "a")
    mark = reports.write_alerts_report(spark, sf01, out).collect()[0]
    back = spark.read.format("xml").option("rowTag", "alert").load(f"{out}/alerts")
    assert back.count() >= 1
    assert mark.high_water_mark is not None


def test_covered_trips_are_left_out(spark):
    """Made-up trips of one device on either side of its last heartbeat, and one of a device without any."""
    from types import SimpleNamespace

    trips = spark.sql(
        "SELECT * FROM VALUES ('RO1', timestamp'2024-03-05 10:00:00', 16843010), ('RO1', timestamp'2024-03-05 12:00:00', 16843010),"
        " ('RO2', timestamp'2024-03-05 10:00:00', null) AS t(ROName, trip_begin_ts, RORelease)"
    )
    beat = '{"ROName": "RO1", "EvtDateTime": "2024-03-05T10:00:00Z"}'
    messages = spark.createDataFrame(
        [(1, "device-heartbeats", 0, 1, None, beat)],
        "message_id long, topic string, kafka_partition int, kafka_offset long, message_key string, value string",
    ).selectExpr("*", "timestamp'2024-03-05 10:00:01' AS broker_time")
    rows = reports._uncovered(trips, SimpleNamespace(broker_messages=messages)).collect()
    assert sorted((r.ROName, r.trip_begin_ts.hour, r.RORelease) for r in rows) == [("RO1", 12, "10101/0.2"), ("RO2", 10, None)]


def test_one_document_per_position(spark, sf01):
    for report in (reports.index_report, reports.monitoring_report):
        docs = report(spark, sf01)
        assert docs.count() == docs.select("ROName", "EvtDateTime").distinct().count()


def test_status_documents_one_per_trip(spark, sf01):
    docs = reports.status_report(spark, sf01)
    assert docs.count() == docs.select("ROName", "GPSStartDateTime").distinct().count()


def test_monitoring_lists_only_valid_tyres(spark, sf01):
    docs = reports.monitoring_report(spark, sf01)
    bad = docs.selectExpr("explode(TPMSList) AS t").filter("t.TyreLocation IS NULL AND t.TyreSensorId IS NULL")
    assert bad.count() == 0


def rounded(value, digits):
    """Half away from zero on the decimal digits of the value."""
    return None if value is None else float(Decimal(repr(value)).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP))


def fleet_status(r):
    """The fleet status record of one position, in plain Python."""

    def first(payloads):
        return payloads[0]["content"] if payloads else None

    def moment(t):
        return None if t is None else t.isoformat(timespec="milliseconds")[:23] + "Z"

    def text(items):
        rows = [{k: v for k, v in i.items() if v is not None} for i in items]
        return json.dumps(rows, separators=(",", ":")) if rows else None

    def location(position, index):
        if position in (1, 2, 3) and index in range(12):
            return f"0x{(position - 1) * 64 + index // 4 * 16 + index % 4:02X}"
        return None

    head, d = (r["diag"]["header"], r["diag"]["content"]) if r["diag"] else ({"payload_cause": None}, dict.fromkeys(POWER))
    w, t, e = first(r["wsn"]), first(r["tpm"]), first(r["ebs"])
    cause, motion, level = head["payload_cause"], d["vehicle_motion"], d["battery_charge_level"]
    triggers = {1: "TIMER", 10: "TIMER", 2: "IGNITION_ON", 3: "IGNITION_OFF", 4: "VEHICLE_MOTION_START", 5: "VEHICLE_MOTION_END"}
    triggers |= {6: "GPS_FIX", 9: "TELL_TALE", 11: "TELL_TALE"}
    causes = ["UNDEFINED", "SCHEDULED", "POWER ON", "POWER OFF", "MOTION", "UNMOTION", "GNSS FIX", "REQUEST", "TPM", "DOOR", "MOVING", "SAFETY", "N/A", "N/A"]
    motions = [None, "STATIC", "TRIP", "UNPOWERED", "MODAL", "ABNORMAL", "N/A"]
    transports = ["OMITTED", "OMITTED", "STANDARD", "STANDARD", "COMBINED", "OMITTED", "OMITTED"]
    by_index = lambda rows: sorted(rows, key=lambda x: x["index"])
    assets = [{"index": v["index"], "id": v["id"], "tag": v["tag"]} for v in by_index((w and w["vid"]) or []) if v["status"] == "active" and v["id"]]
    probes = [p for p in by_index((w and w["tes"]) or []) if p["temperature"] is not None and p["temperature"] > -50]
    doors = [{"index": x["index"], "status": x["status"], "counter": x["counter"]} for x in (w and w["dos"]) or []]
    tyres = [
        {
            "location": location(t["device_position"], s["index"]),
            "pressure_bar": None if s["pressure"] is None else rounded(s["pressure"] / 100000, 2),
            "temperature_c": rounded(s["temperature"], 1),
        }
        for s in (t and t["sensors"]) or []
        if s["status"] == "activated" and s["com"] == 2 and 0 < (s["identifier"] or 0) < 4294967293
    ]
    return (
        r["vehicle"],
        r["customer"],
        moment(datetime.fromtimestamp(r["position_time"], timezone.utc)),
        moment(r["received_at"]),
        "TRAILER",
        "rFMS",
        triggers.get(cause),
        causes[cause] if cause in range(14) else None,
        transports[motion] if motion in range(7) else None,
        motions[motion] if motion in range(7) else None,
        "MAIN" if d["power_source"] else "BATTERY",
        r["latitude"],
        r["longitude"],
        d["gnss_altitude"],
        r["heading"],
        r["speed"],
        d["gnss_hdop"],
        None if r["odometer"] is None else r["odometer"] * 100,
        d["vehicle_voltage"],
        d["battery_voltage"],
        None if level is None else 100 if level > 5 else (level - 1) * 25 if level else -1,
        None if d["can_activity"] is None else d["can_activity"] == 2,
        e and e["axle_load_sum_mean"],
        text(assets),
        text([{"index": p["index"], "temperature": rounded(p["temperature"], 1)} for p in probes]),
        text(doors),
        text(tyres),
    )


def test_fleet_status_export(spark, sf001):
    positions = spark.read.parquet(os.path.join(sf001, "positions.parquet"))
    found = reports.fleet_status_export(spark, sf001).collect()
    assert Counter(tuple(r) for r in found) == Counter(fleet_status(r) for r in positions.collect())


def test_intervention_documents(spark, sf01):
    docs = reports.intervention_report(spark, sf01).collect()
    orders = spark.read.parquet(os.path.join(sf01, "work_orders.parquet"))
    assert len(docs) == len({d.identifierIntervention for d in docs}) <= orders.count()
    for d in docs:
        assert d.installationComponents is None or len(d.installationComponents) > 0
        assert d.onFieldInformation is None or len(d.onFieldInformation) > 0
        times = [s.updateDateTime for s in d.interventionStatusList]
        assert times == sorted(times)
