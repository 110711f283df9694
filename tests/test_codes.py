import math

from pyspark.sql import functions as F

from rigline.functions import codes
from rigline.operators.brakes import speed_difference_pct


def test_tyre_location_codes(spark):
    df = spark.createDataFrame([(1, 11), (3, 8), (4, 8), (1, 0), (2, 12), (None, 1)], "d int, i int")
    got = [r.c for r in df.select(codes.tyre_location(F.col("d"), F.col("i")).alias("c")).collect()]
    assert got == ["0x23", "0xA0", None, "0x00", None, None]


def test_firmware_release(spark):
    df = spark.createDataFrame([("16843010",), ("5",), ("0",), ("",), ("abc",), ("-3",), (None,)], "v string")
    got = [r.r for r in df.select(codes.firmware_release(F.col("v")).alias("r")).collect()]
    assert got == ["10101/0.2", "/0.5", None, None, None, None, None]


def test_battery_percent_variants(spark):
    df = spark.createDataFrame([(0,), (1,), (5,), (6,), (None,)], "l int")
    rows = df.select(*[codes.battery_percent(F.col("l"), v).alias(v) for v in ("batch", "stream", "status", "monitoring")]).collect()
    assert [tuple(r) for r in rows] == [
        (-1, -1, 0, 0),
        (0, 0, 0, 20),
        (100, 100, 100, 100),
        (None, 100, None, 120),
        (None, None, None, None),
    ]


def test_speed_difference_zero_speed(spark):
    df = spark.createDataFrame([(0.0, 80.0), (81.0, 80.0)], "a double, b double")
    got = [r.d for r in df.select(speed_difference_pct(F.col("a"), F.col("b")).alias("d")).collect()]
    assert got[0] == 0.0
    assert math.isclose(got[1], 1.25)


def test_counter_split(spark):
    df = spark.createDataFrame([(0,), (1,), (7,), (None,)], "n bigint")
    rows = df.select(codes.counter_activations(F.col("n")).alias("a"), codes.counter_state(F.col("n")).alias("s")).collect()
    assert [tuple(r) for r in rows] == [(0, 0), (0, 1), (3, 1), (None, None)]


def test_label_lookup_defaults(spark):
    df = spark.createDataFrame([(2,), (7,), (None,)], "m int")
    got = [r.t for r in df.select(codes.lookup(codes.TRIP_MODES, F.col("m"), "UNDEFINED").alias("t")).collect()]
    assert got == ["POWERED", "UNDEFINED", "UNDEFINED"]
