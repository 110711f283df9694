"""Jobs over the run log and the alert exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigline import schemas as S
from rigline.operators import runs
from rigline.sources import sinks
from rigline.sources.tables import Tables

ALERT_PARTNER = 11
ALERT_WINDOW = ("2024-03-10 00:00:00", "2024-03-11 00:00:00")


def keep_latest_runs(spark: SparkSession, base: str, k: int = 30) -> DataFrame:
    led = Tables(spark, base).run_ledger
    return runs.keep_latest_runs(led, k).select("run_id", "job", "parameters", "run_start")


def next_window_start(spark: SparkSession, base: str) -> DataFrame:
    return runs.next_window_start(Tables(spark, base).run_ledger)


def partner_alerts(alerts: DataFrame, partner_id: int, start, end) -> DataFrame:
    """A partner's alerts raised in (start, end], with the 16 stored fields parsed."""
    a = alerts.filter((F.col("partner_id") == partner_id) & runs.in_window(F.col("raised_at"), start, end))
    parsed = a.withColumn("j", F.from_json("alert_json", S.ALERT_JSON))
    return parsed.select("alert_id", "raised_at", *[F.col("j")[n].alias(n) for n, _ in S.ALERT_FIELDS])


def alerts_report(
    spark: SparkSession, base: str, partner_id: int = ALERT_PARTNER, start: str = ALERT_WINDOW[0], end: str = ALERT_WINDOW[1]
) -> DataFrame:
    a = partner_alerts(Tables(spark, base).alerts, partner_id, start, end)
    return a.drop("raised_at")


def report_high_water_mark(
    spark: SparkSession, base: str, partner_id: int = ALERT_PARTNER, start: str = ALERT_WINDOW[0], end: str = ALERT_WINDOW[1]
) -> DataFrame:
    a = partner_alerts(Tables(spark, base).alerts, partner_id, start, end)
    out = runs.high_water_mark(a, "raised_at", start, {"partner_id": partner_id})
    return out.withColumn("partner_id", F.col("partner_id").cast("bigint"))


def run_keep_latest_runs(spark: SparkSession, ledger_snapshot: str, k: int = 30) -> int:
    """Replace the run log by a new snapshot version holding only the kept runs."""
    ledger = sinks.latest_snapshot(spark, ledger_snapshot)
    if ledger is None:
        raise ValueError(f"no run log snapshot under {ledger_snapshot}")
    return sinks.write_snapshot(spark, runs.keep_latest_runs(ledger, k), ledger_snapshot)


# Reference SQL (DuckDB dialect) stating what each job returns.

KEEP_LATEST_RUNS_SQL = """
SELECT run_id, job, parameters, run_start FROM run_ledger
QUALIFY rank() OVER (PARTITION BY job, parameters ORDER BY run_start DESC) <= 30
"""

NEXT_WINDOW_START_SQL = """
SELECT job, parameters, max(window_end) AS next_start FROM run_ledger GROUP BY job, parameters
"""

_ALERT_SHAPE = (
    '{"ROName": "VARCHAR", "EvtDateTime": "VARCHAR", "vehicleExternalIdList": [{"id": "VARCHAR", "name": "VARCHAR"}], '
    '"DriverId": "VARCHAR", "GPSLatitude": "DOUBLE", "GPSLongitude": "DOUBLE", "AlertUserLabel": "VARCHAR", '
    '"AlertType": "VARCHAR", "NotificationList": [{"channel": "VARCHAR", "target": "VARCHAR"}], "AlertLevel": "BIGINT", '
    '"ThresholdLabel": "VARCHAR", "ThresholdValue": "DOUBLE", "ThresholdUnit": "VARCHAR", "ThresholdOperator": "VARCHAR", '
    '"RaisedValueList": ["DOUBLE"], "WSNVIDList": ["VARCHAR"]}'
)

ALERTS_REPORT_SQL = f"""
SELECT alert_id, j.* FROM (
  SELECT alert_id, json_transform(alert_json, '{_ALERT_SHAPE}') AS j FROM alerts
  WHERE partner_id = 11 AND raised_at > TIMESTAMPTZ '2024-03-10 00:00:00+00' AND raised_at <= TIMESTAMPTZ '2024-03-11 00:00:00+00')
"""

REPORT_HIGH_WATER_MARK_SQL = """
SELECT CAST(11 AS BIGINT) AS partner_id, coalesce(max(raised_at), TIMESTAMPTZ '2024-03-10 00:00:00+00') AS high_water_mark
FROM alerts
WHERE partner_id = 11 AND raised_at > TIMESTAMPTZ '2024-03-10 00:00:00+00' AND raised_at <= TIMESTAMPTZ '2024-03-11 00:00:00+00'
"""
