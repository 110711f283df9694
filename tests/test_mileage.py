"""The mileage table against SQL over all positions, and against any order of batches."""

import random

from tests.compare import assert_same, duck, spark_rows

from rigline.operators import mileage
from rigline.plans import odometer
from rigline.sources.day_table import DayTable, new_table


def test_daily_mileage_equals_sql(spark, sf01):
    assert_same(odometer.daily_mileage(spark, sf01), duck(sf01), odometer.DAILY_MILEAGE_SQL)


def test_any_order_of_batches_gives_the_same_table(spark):
    """Made-up readings with resets, copies that arrived twice, missing values and days without positions."""
    rng = random.Random(4)
    schema = "vehicle long, position_time double, received_at timestamp, odometer long"
    start = 1709596800
    rows = []
    for _ in range(120):
        at = start + rng.randrange(4 * 86400)
        reading = None if rng.random() < 0.1 else rng.randrange(1000)
        rows += [(rng.randrange(3), float(at), at + rng.randrange(5) * 3600, reading)] * rng.choice([1, 1, 2])
    rows = [(v, t, __import__("datetime").datetime.fromtimestamp(r), o) for v, t, r, o in rows]
    want = None
    for batches in (1, 4):
        rng.shuffle(rows)
        log, days = new_table(spark, "readings"), new_table(spark, "days")
        for i in range(batches):
            batch = spark.createDataFrame(rows[i::batches] + rows[:3], schema)
            mileage.merge_readings(mileage.readings(batch), log, days)
        found = spark_rows(mileage.daily_mileage(days.read()))
        assert found == (want := want or found)


def test_joins_of_day_tables_need_no_shuffle(spark):
    rows = spark.sql("SELECT id AS vehicle, date'2024-03-05' AS day, id AS n FROM range(100)")
    tables = [new_table(spark, name) for name in ("left", "right")]
    for table in tables:
        table.write(rows)
    left, right = (spark.table(t.name) for t in tables)
    joined = left.hint("merge").join(right.select("vehicle", "n"), "vehicle")
    assert joined.count() == 100
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()


def test_rows_of_a_run_that_failed_do_not_count(spark):
    table = new_table(spark, "days")
    rows = spark.sql("SELECT id AS vehicle, date'2024-03-05' AS day, 1 AS n FROM range(3)")
    table.write(rows)
    stored = spark.table(table.name)
    stored.withColumn("run", stored["run"].substr(1, 5)).write.mode("append").format("parquet").partitionBy("day").bucketBy(
        16, "vehicle"
    ).option("path", table.path).saveAsTable(table.name)
    assert table.read().count() == 3
    table.write(rows.filter("vehicle = 1").selectExpr("vehicle", "day", "2 AS n"))
    assert {(r.vehicle, r.n) for r in table.read().collect()} == {(0, 1), (1, 2), (2, 1)}


def test_a_later_session_opens_the_table(spark):
    table = new_table(spark, "days")
    table.write(spark.sql("SELECT id AS vehicle, date'2024-03-05' AS day, 1 AS n FROM range(3)"))
    again = DayTable(spark, f"{table.name}_again", table.path)
    assert spark_rows(again.read()) == spark_rows(table.read())
