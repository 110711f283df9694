import pytest

from rigline.plans import brakes, lake, reports, safety, tyres
from tests.compare import assert_same, duck

CASES = [
    (lake.position_details, lake.POSITION_DETAILS_SQL),
    (lake.wsn_sensor_lists, lake.WSN_SENSOR_LISTS_SQL),
    (lake.coupled_truck, lake.COUPLED_TRUCK_SQL),
    (lake.arrival_log, lake.ARRIVAL_LOG_SQL),
    (lake.coupling_periods, lake.COUPLING_PERIODS_SQL),
    (safety.customer_safety_report, safety.CUSTOMER_SAFETY_REPORT_SQL),
    (reports.bi_monitoring_positions, reports.BI_MONITORING_POSITIONS_SQL),
    (brakes.brake_flag_changes, brakes.BRAKE_FLAG_CHANGES_SQL),
    (tyres.sensor_health, tyres.SENSOR_HEALTH_SQL),
    (brakes.decode_brake_frames, brakes.DECODE_BRAKE_FRAMES_SQL),
    (brakes.enrich_brake_events, brakes.ENRICH_BRAKE_EVENTS_SQL),
    (tyres.tyre_snapshot_messages, tyres.TYRE_SNAPSHOT_MESSAGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), duck(sf01), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, job, sql):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(job(spark, odd), duck(odd), sql)


def test_enrichment_matches_most_frames(spark, sf01):
    out = brakes.enrich_brake_events(spark, sf01)
    assert out.filter("ebs_load IS NOT NULL").count() > out.count() / 2
