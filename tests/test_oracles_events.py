import pytest

from rigline.plans import brakes, odometer, safety
from tests.compare import assert_same, duck

CASES = [
    (odometer.cumulative_odometer, odometer.CUMULATIVE_ODOMETER_SQL),
    (odometer.odometer_state, odometer.ODOMETER_STATE_SQL),
    (safety.daily_infractions, safety.DAILY_INFRACTIONS_SQL),
    (safety.infraction_daily_counts, safety.INFRACTION_DAILY_COUNTS_SQL),
    (safety.restage_late_days, safety.RESTAGE_LATE_DAYS_SQL),
    (brakes.eligible_brake_events, brakes.ELIGIBLE_BRAKE_EVENTS_SQL),
    (brakes.brake_features, brakes.BRAKE_FEATURES_SQL),
    (brakes.mark_consumed_events, brakes.MARK_CONSUMED_EVENTS_SQL),
    (brakes.invalidate_on_load_change, brakes.INVALIDATE_ON_LOAD_CHANGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), duck(sf01), sql)
