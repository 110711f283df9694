"""Plan checks: Python runs only in the trip rules and the brake regression; filters reach the scan."""

import contextlib
import io

import pytest

from rigline.plans import brakes, feeds, fleet, lake, odometer, runs, safety, tyres

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

NATIVE_JOBS = [
    lake.active_assets, lake.backfill_firmware, lake.coupled_truck, lake.ebs_counter_states, lake.first_arrival_positions,
    lake.load_position_lake, lake.position_details, lake.wsn_sensor_lists, lake.retain_recent,
    feeds.route_position_messages, feeds.exclude_covered, feeds.partner_device_last_seen, feeds.position_facts,
    fleet.customer_vehicles, fleet.entitled_vehicles, odometer.cumulative_odometer, odometer.odometer_state,
    safety.daily_infractions, safety.restage_late_days, tyres.daily_tyre_readings, tyres.tyre_daily,
    tyres.sensor_health, tyres.tyre_snapshot_messages, tyres.stream_tyre_readings, brakes.decode_brake_frames,
    brakes.enrich_brake_events, brakes.brake_features, brakes.mark_consumed_events, runs.alerts_report,
]


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", NATIVE_JOBS, ids=[j.__name__ for j in NATIVE_JOBS])
def test_no_python_evaluation(spark, sf01, job):
    text = plan_text(job(spark, sf01))
    assert not any(node in text for node in PYTHON_NODES)


def test_brake_scores_use_python_only_for_the_regression(spark, sf01):
    text = plan_text(brakes.brake_performance_scores(spark, sf01))
    assert "FlatMapGroupsInPandas" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


@pytest.mark.parametrize(
    "job,needle",
    [
        (lake.retain_recent, "GreaterThanOrEqual(received_at"),
        (lake.active_assets, "GreaterThanOrEqual(position_time"),
        (safety.restage_late_days, "LessThanOrEqual(received_at"),
        (runs.alerts_report, "EqualTo(partner_id,11)"),
    ],
)
def test_window_filters_reach_the_scan(spark, sf01, job, needle):
    assert needle in plan_text(job(spark, sf01))


def test_two_column_projection_reads_two_columns(spark, sf01):
    text = plan_text(runs.next_window_start(spark, sf01))
    assert "ReadSchema: struct<job:string,parameters:string,window_end:timestamp>" in text


@pytest.mark.parametrize(
    "job,keys",
    [
        (odometer.cumulative_odometer, ("vehicle", "day")),
        (brakes.eligible_brake_events, ("vehicle", "_bucket")),
        (brakes.brake_performance_scores, ("vehicle", "chunk")),
    ],
)
def test_hot_vehicles_split_by_a_second_key(spark, sf01, job, keys):
    import re

    pattern = r"hashpartitioning\(" + r"#\d+L?, ".join(keys) + r"#\d+L?,"
    assert re.search(pattern, plan_text(job(spark, sf01)))
