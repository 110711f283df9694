import pytest

from rigline.plans import lake
from tests.compare import assert_same, duck

CASES = [
    (lake.active_assets, lake.ACTIVE_ASSETS_SQL),
    (lake.backfill_firmware, lake.BACKFILL_FIRMWARE_SQL),
    (lake.battery_percent, lake.BATTERY_PERCENT_SQL),
    (lake.firmware_release, lake.FIRMWARE_RELEASE_SQL),
    (lake.tyre_location_codes, lake.TYRE_LOCATION_CODES_SQL),
    (lake.first_arrival_positions, lake.FIRST_ARRIVAL_POSITIONS_SQL),
    (lake.retain_recent, lake.RETAIN_RECENT_SQL),
    (lake.position_labels, lake.POSITION_LABELS_SQL),
    (lake.ebs_counter_states, lake.EBS_COUNTER_STATES_SQL),
    (lake.load_position_lake, lake.LOAD_POSITION_LAKE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), duck(sf01), sql)
