import os

import pytest

from rigline.plans import lake, odometer, safety, tyres
from tests.compare import assert_same, duck

CASES = [
    (tyres.daily_tyre_readings, tyres.DAILY_TYRE_READINGS_SQL),
    (tyres.tyre_daily, tyres.TYRE_DAILY_SQL),
    (tyres.stream_tyre_readings, tyres.STREAM_TYRE_READINGS_SQL),
    (tyres.late_day_tyre_rerun, tyres.LATE_DAY_TYRE_RERUN_SQL),
]
TIED = [
    (tyres.late_day_tyre_rerun, tyres.LATE_DAY_TYRE_RERUN_SQL),
    (safety.daily_infractions, safety.DAILY_INFRACTIONS_SQL),
    (lake.ebs_counter_states, lake.EBS_COUNTER_STATES_SQL),
    (lake.backfill_firmware, lake.BACKFILL_FIRMWARE_SQL),
    (odometer.cumulative_odometer, odometer.CUMULATIVE_ODOMETER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), duck(sf01), sql)


@pytest.mark.parametrize("job,sql", TIED, ids=[c[0].__name__ for c in TIED])
def test_repeated_and_tied_rows_match_reference_sql(spark, job, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(job(spark, odd), duck(odd), sql)
