import pytest

from rigline.plans import feeds, fleet, runs
from tests.compare import assert_same, duck

CASES = [
    (feeds.route_position_messages, feeds.ROUTE_POSITION_MESSAGES_SQL),
    (feeds.heartbeat_events, feeds.HEARTBEAT_EVENTS_SQL),
    (feeds.last_seen_state, feeds.LAST_SEEN_STATE_SQL),
    (feeds.device_directory, feeds.DEVICE_DIRECTORY_SQL),
    (feeds.partner_device_last_seen, feeds.PARTNER_DEVICE_LAST_SEEN_SQL),
    (feeds.exclude_covered, feeds.EXCLUDE_COVERED_SQL),
    (fleet.entitled_vehicles, fleet.ENTITLED_VEHICLES_SQL),
    (fleet.speed_limits, fleet.SPEED_LIMITS_SQL),
    (fleet.customer_vehicles, fleet.CUSTOMER_VEHICLES_SQL),
    (runs.keep_latest_runs, runs.KEEP_LATEST_RUNS_SQL),
    (runs.next_window_start, runs.NEXT_WINDOW_START_SQL),
    (runs.alerts_report, runs.ALERTS_REPORT_SQL),
    (runs.report_high_water_mark, runs.REPORT_HIGH_WATER_MARK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), duck(sf01), sql)
