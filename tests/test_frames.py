import json
import math
import struct

from rigline.operators.brakes import decode_brake_frames


# Frames below are made up for the tests, following the documented layout.
def frame(version=1, ptype=0xFD, cause=1, generation=110, number=6, msg_time=1591636351,
          body="00/5EDE7102-1DB4/05/+01/0F-01/009B", prefix="EBPMS="):
    head = bytes([version, ptype, cause, generation, number]) + struct.pack("<I", msg_time)
    raw = head + prefix.encode() + body.encode() + b"\x12\x34"
    return raw.hex().upper()


def message(mid, payload, version="41603828", unit="8DD20000", session="5EDE717F"):
    value = json.dumps({"SoftwareVersion": version, "UnitIdentifier": unit, "SessionKey": session,
                        "Payload": payload, "ProtocolVersion": "2", "ReceptionDateTime": "2020-06-08T17:12:31Z"})
    return (mid, "brake-frames", 0, mid, unit, value)


def broker(spark, rows):
    return spark.createDataFrame(
        rows, "message_id bigint, topic string, kafka_partition int, kafka_offset bigint, message_key string, value string"
    ).selectExpr("*", "timestamp'2020-06-08 17:12:31' AS broker_time")


def test_decodes_sample_frame(spark):
    out = decode_brake_frames(broker(spark, [message(1, frame())])).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.hdr_payload_version, r.hdr_payload_type, r.hdr_payload_cause, r.hdr_generation_number, r.hdr_payload_number) == (
        1, 253, 1, 110, 6)
    assert int(r.message_time.timestamp()) == 1591636351
    assert int(r.brake_begin.timestamp()) == 1591636226
    assert r.retarder == 0
    assert math.isclose(r.duration, 7.604)
    assert (r.speed_average, r.altitude_variation, r.speed_begin, r.speed_end) == (5, 1, 15, 1)
    assert math.isclose(r.brake_average, 1.55)
    assert math.isclose(r.speed_variation, (1 - 15) / 3.6)
    assert r.unit_identifier == 0x8DD20000
    assert r.session_key == 0x5EDE717F


def test_negative_altitude_and_repeats(spark):
    body = "0A/5EDE7102-1DB4/05/-1E/0F-01/009B"
    out = decode_brake_frames(broker(spark, [message(1, frame(body=body)), message(2, frame(body=body))])).collect()
    assert sorted(r.message_id for r in out) == [1, 2]
    assert all(r.altitude_variation == -30 and math.isclose(r.retarder, 1.0) for r in out)


def test_rejects_foreign_unknown_and_malformed(spark):
    # Deliberately corrupted frames, made up for the test.
    rows = [
        message(1, frame(ptype=0xFC)),                                   # another payload type
        message(2, frame(), version="12345678"),                         # unknown firmware
        message(3, frame(body="00/5EDE71G2-1DB4/05/+01/0F-01/009B")),    # non-hex digit in the text
        message(4, frame()[:-7] + "ZZ" + frame()[-5:]),                  # non-hex payload
        message(5, frame(body="00/00000000-1DB4/05/+01/0F-01/009B")),    # zero brake time
        message(6, frame()[:60]),                                        # truncated
        (7, "brake-frames", 0, 7, None, "not json"),
    ]
    assert decode_brake_frames(broker(spark, rows)).count() == 0
