"""Jobs that write: each write step runs, and rerunning it adds nothing."""

import os
import tempfile

from rigline.plans import brakes, fleet, lake, safety, tyres
from rigline.operators import brakes as ops
from rigline.sources import sinks
from rigline.sources.tables import Tables


def fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix=f"rigline-{name}-"), name)


def test_infraction_job_appends_once_and_recounts(spark, sf01):
    target, counts = fresh("infr"), fresh("counts")
    first = safety.run_daily_infractions(spark, sf01, target, counts).count()
    again = safety.run_daily_infractions(spark, sf01, target, counts).count()
    assert first > 0 and again == 0
    stored = sinks.latest_snapshot(spark, counts)
    expected = safety.infraction_daily_counts(spark, sf01)
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0


def test_tyre_and_detail_appends_are_idempotent(spark, sf01):
    t1, t2 = fresh("tyres"), fresh("details")
    tyres.run_daily_tyre_readings(spark, sf01, t1)
    tyres.run_daily_tyre_readings(spark, sf01, t1)
    assert spark.read.parquet(t1).count() == tyres.daily_tyre_readings(spark, sf01).count()
    lake.run_position_details(spark, sf01, t2)
    lake.run_position_details(spark, sf01, t2)
    assert spark.read.parquet(t2).count() == lake.position_details(spark, sf01).count()


def test_late_day_tyre_rerun_changes_nothing_the_second_time(spark, sf01):
    readings, summary = fresh("late-readings"), fresh("late-summary")
    states = []
    for _ in range(2):
        tyres.run_late_day_tyre_rerun(spark, sf01, readings, summary)
        states.append((spark.read.parquet(readings).count(), sinks.latest_snapshot(spark, summary)))
    (n1, first), (n2, second) = states
    expected = tyres.late_day_tyre_rerun(spark, sf01)
    assert n1 == n2 == expected.agg({"new_readings": "sum"}).first()[0] > 0
    for state in (first, second):
        assert state.exceptAll(expected).count() == 0 and expected.exceptAll(state).count() == 0


def test_frame_decoding_job_logs_rejects(spark, sf01):
    events, rejected = fresh("events"), fresh("rejected")
    brakes.run_decode_brake_frames(spark, sf01, events, rejected)
    brakes.run_decode_brake_frames(spark, sf01, events, rejected)
    n_frames = spark.read.parquet(os.path.join(sf01, "broker_messages.parquet")).filter("topic = 'brake-frames'").count()
    decoded = spark.read.parquet(events).count()
    assert decoded == brakes.decode_brake_frames(spark, sf01).count()
    assert spark.read.parquet(rejected).select("message_id").distinct().count() == n_frames - decoded


def test_brake_score_job_versions_events_and_scores(spark, sf01):
    scores, events = fresh("scores"), fresh("events")
    brakes.run_brake_scores(spark, sf01, scores, events)
    t = Tables(spark, sf01)
    checked = ops.invalidate_on_load_change(t.brake_events, t.vehicle_versions)
    eligible = ops.eligible_brake_events(checked, t.entitlements, t.vehicle_versions)
    expected_scores = ops.brake_performance(ops.brake_features(eligible))
    s = sinks.latest_snapshot(spark, scores)
    assert s.count() == expected_scores.count()
    assert s.filter("flag_change_load = 1").count() == 0
    log = sinks.read_log(spark, events)
    flags = ops.with_flags(t.brake_events, log).select("event_id", "flag_calc", "flag_change_load")
    expected = ops.mark_consumed(checked, eligible).select("event_id", "flag_calc", "flag_change_load")
    assert flags.exceptAll(expected).count() == 0 and expected.exceptAll(flags).count() == 0
    assert 0 < log.count() < t.brake_events.count()


def test_customer_vehicle_overwrite(spark, sf01):
    target = fresh("cv")
    assert fleet.run_customer_vehicles(spark, sf01, target) == 1
    assert fleet.run_customer_vehicles(spark, sf01, target) == 2
    assert sinks.latest_snapshot(spark, target).count() == fleet.customer_vehicles(spark, sf01).count()


def test_late_day_rerun_stores_only_new(spark, sf01):
    target, counts = fresh("late"), fresh("late_counts")
    safety.run_daily_infractions(spark, sf01, target, fresh("c0"))
    before = spark.read.parquet(target).count()
    added = safety.run_late_day_infraction_rerun(spark, sf01, target, counts).count()
    assert added == 0
    assert spark.read.parquet(target).count() == before


def test_bi_exports_write_all_tables(spark, sf01):
    from rigline.plans import reports

    out = fresh("bi")
    reports.write_bi_exports(spark, sf01, out)
    for name in ("index", "index_slots", "monitoring", "monitoring_tyres", "monitoring_sensors", "monitoring_reefer", "status"):
        assert spark.read.parquet(f"{out}/{name}").count() > 0, name
