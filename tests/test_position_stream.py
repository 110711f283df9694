import os

from rigline.plans import feeds
from rigline.sources import broker
from rigline.streaming import jobs
from rigline.streaming.sources import broker_file_stream, run_folder


def test_position_consumer_stream(spark, sf01):
    run = run_folder(spark, "positions-test")
    q = jobs.start_positions(spark, broker_file_stream(spark, sf01), f"{run}/store", f"{run}/ckpt", available_now=True)
    q.awaitTermination()
    messages = spark.read.parquet(os.path.join(sf01, "broker_messages.parquet"))
    routes = {r.route: r.n for r in feeds.route_position_messages(spark, sf01).groupBy("route").count().withColumnRenamed("count", "n").collect()}
    facts = jobs.stored_facts(spark, f"{run}/store/facts")
    assert facts.count() == routes["full"] + routes["basic"]
    assert facts.filter("power_label IS NOT NULL").count() == routes["basic"]
    counted = {r.route: r["sum(count)"] for r in spark.read.parquet(f"{run}/store/route_counts").groupBy("route").sum("count").collect()}
    assert counted == routes
    assert broker.full_positions(messages).count() == routes["full"]


def test_last_seen_stream_equals_batch(spark, sf01):
    run = run_folder(spark, "last-seen-test")
    q = jobs.start_last_seen(spark, broker_file_stream(spark, sf01), f"{run}/state", f"{run}/ckpt", available_now=True)
    q.awaitTermination()
    got = jobs.last_seen_state(spark, f"{run}/state")
    expected = feeds.last_seen_state(spark, sf01)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_sensor_health_compaction_keeps_the_state(spark, sf01):
    from rigline.plans import tyres as tyre_jobs

    run = run_folder(spark, "compaction-test")
    messages = spark.read.parquet(os.path.join(sf01, "broker_messages.parquet"))
    a, b = messages.filter("message_id % 2 = 0"), messages.filter("message_id % 2 = 1")
    jobs.sensor_health_batch(spark, a, f"{run}/state", 0)
    jobs.compact_sensor_health(spark, f"{run}/state")
    jobs.sensor_health_batch(spark, b, f"{run}/state", 1)
    got = jobs.sensor_health_state(spark, f"{run}/state")
    expected = tyre_jobs.sensor_health(spark, sf01)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_position_consumer_keeps_the_first_delivery_in_any_order(spark, sf01):
    from rigline.plans import streams

    messages = spark.read.parquet(os.path.join(sf01, "broker_messages.parquet"))
    late, early = messages.filter("broker_time > '2024-03-10'"), messages.filter("broker_time <= '2024-03-10'")
    run = run_folder(spark, "order-test")
    for i, batch in enumerate((late, early, early)):
        jobs.position_batch(spark, batch, f"{run}/store", min(i, 1))
    got, expected = jobs.tyre_readings(spark, f"{run}/store/tyre_readings"), streams.stream_tyre_readings(spark, sf01)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert expected.count() > 0
