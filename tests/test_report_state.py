"""Reports from stored trips, odometers and firmware against reports over all positions."""

import re

import pytest

from rigline.operators.report_state import new_state, update_state
from rigline.plans import reports
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def state(spark, sf01):
    positions = spark.read.parquet(f"{sf01}/positions.parquet")
    state, since = new_state(spark), None
    for until in ("2024-03-16 12:00:00", "2024-04-01 00:00:00"):
        update_state(positions, state, since, until)
        since = until
    return state


@pytest.mark.parametrize("report", [reports.index_report, reports.monitoring_report, reports.status_report])
def test_same_documents_from_stored_state(spark, sf01, state, report):
    found = report(spark, sf01, state=state)
    assert spark_rows(found) == spark_rows(report(spark, sf01))
    assert found.count() > 0


@pytest.mark.parametrize("report", [reports.index_report, reports.monitoring_report])
def test_every_scan_of_positions_is_bounded_in_time(spark, sf01, state, report):
    plan = report(spark, sf01, state=state)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "positions.parquet" in line]
    assert scans
    assert all(re.search(r"PushedFilters: \[.*position_time", line) for line in scans)
