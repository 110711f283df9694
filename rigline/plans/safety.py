"""Safety jobs: infractions, daily counts and the late-data rerun per zone group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigline.operators import dimensions as dim
from rigline.operators import odometer as odo
from rigline.operators import safety
from rigline.plans.fleet import CUSTOMER_VEHICLES_SQL
from rigline.plans.odometer import CUMULATIVE_ODOMETER_SQL
from rigline.sources import sinks
from rigline.sources.tables import Tables

ZONE_GROUP = ("America/Sao_Paulo",)
RESTAGE_WINDOW = ("2024-03-10 00:00:00", "2024-03-11 00:00:00")


def daily_infractions(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return safety.infractions(t.positions, t.entitlements, t.speed_policies)


def customer_safety_report(spark: SparkSession, base: str) -> DataFrame:
    """Infractions per 1000 km of each customer's monitored vehicles, those of its descendants included."""
    t = Tables(spark, base)
    totals = odo.cumulative_odometer(t.positions).groupBy("vehicle").agg(
        (F.max_by("total", "position_ts") - F.min_by("total", "position_ts")).alias("driven")
    )
    monitored = dim.holders(t.entitlements, dim.SAFETY_FEATURE).join(dim.least_speed_limit(t.speed_policies), "vehicle")
    owned = dim.customer_vehicles(spark, t.customer_tree, t.equipment)
    return safety.customer_safety(daily_infractions(spark, base), monitored, owned, totals, t.customer_tree)


def infraction_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return safety.daily_counts(safety.infractions(t.positions, t.entitlements, t.speed_policies))


def restage_late_days(
    spark: SparkSession, base: str, zone_group=ZONE_GROUP, start: str = RESTAGE_WINDOW[0], end: str = RESTAGE_WINDOW[1],
    lookback_days: int = 5,
) -> DataFrame:
    t = Tables(spark, base)
    return safety.restage_late_days(spark, t.positions, t.vehicle_zones, zone_group, start, end, lookback_days)


def late_day_infraction_rerun(
    spark: SparkSession, base: str, zone_group=ZONE_GROUP, start: str = RESTAGE_WINDOW[0], end: str = RESTAGE_WINDOW[1],
    lookback_days: int = 5, stored: DataFrame | None = None,
) -> DataFrame:
    """Infractions of the restaged vehicle-days that are not stored yet.

    The restaged keys select full position rows (all columns) from the
    positions table; detection then runs on exactly those rows.
    """
    t = Tables(spark, base)
    staged = safety.restage_late_days(spark, t.positions, t.vehicle_zones, zone_group, start, end, lookback_days)
    rows = safety.staged_positions(t.positions, staged, start, end, lookback_days)
    found = safety.infractions(rows, t.entitlements, t.speed_policies)
    return safety.new_only(found, stored)


def run_daily_infractions(spark: SparkSession, base: str, target: str, counts_snapshot: str) -> DataFrame:
    """Append infractions not stored yet, then rewrite the daily counts over old and new rows."""
    new = sinks.append_new(spark, daily_infractions(spark, base), target, safety.INFRACTION_KEY, prune_on="position_ts")
    sinks.write_snapshot(spark, safety.daily_counts(spark.read.parquet(target)), counts_snapshot)
    return new


def run_restage_late_days(spark: SparkSession, base: str, staging: str, **window) -> int:
    """Write the zone group's staging table as a new snapshot version (one per run)."""
    return sinks.write_snapshot(spark, restage_late_days(spark, base, **window), staging)



def run_late_day_infraction_rerun(spark: SparkSession, base: str, target: str, counts_snapshot: str, **window) -> DataFrame:
    """Store only infractions of restaged vehicle-days that are new, then recount the daily totals."""
    stored = spark.read.parquet(target) if sinks.path_exists(spark, target) else None
    new = late_day_infraction_rerun(spark, base, stored=stored, **window)
    sinks.write_table(new, target, mode="append")
    sinks.write_snapshot(spark, safety.daily_counts(spark.read.parquet(target)), counts_snapshot)
    return new

# Reference SQL (DuckDB dialect) stating what each job returns.

DAILY_INFRACTIONS_SQL = """
WITH lim AS (
  SELECT vehicle, min(speed_limit) AS speed_limit FROM speed_policies
  WHERE deleted_at IS NULL AND restriction_type = 1 AND speed_limit IS NOT NULL GROUP BY vehicle
), p AS (
  SELECT p.*, lim.speed_limit,
    coalesce(list_filter(list_sort(wsn[1].content.vid), lambda v: v.status = 'active' AND v.id <> 0)[1].id, 0) AS truck_id
  FROM positions p JOIN lim USING (vehicle)
  WHERE p.vehicle IN (SELECT vehicle FROM entitlements WHERE feature = 'SAFETY_INDICATORS')
  QUALIFY row_number() OVER (
    PARTITION BY p.vehicle, p.position_time
    ORDER BY p.received_at, CASE WHEN len(p.ebs) > 0 THEN 0 ELSE 1 END, p.ebs[1] NULLS FIRST, speed NULLS FIRST,
      truck_id, customer NULLS FIRST) = 1
), x AS (
  SELECT *, ebs[1].content AS e, make_timestamp(CAST(trunc(position_time * 1000000) AS BIGINT)) AS ts,
    unnest(list_filter([
      CASE WHEN ebs[1].content.vdc_active_towed_counter > 0 THEN 1 END,
      CASE WHEN ebs[1].content.abs_active_towed_counter >= 2 THEN 2 END,
      CASE WHEN speed > speed_limit THEN 3 END], lambda v: v IS NOT NULL)) AS infraction_type
  FROM p
)
SELECT vehicle, customer, ts AS position_ts, infraction_type, speed, speed_limit, truck_id,
  CASE WHEN infraction_type = 1 THEN e.lateral_acc_min ELSE 0 END AS lateral_min,
  CASE WHEN infraction_type = 1 THEN e.lateral_acc_max ELSE 0 END AS lateral_max,
  CAST(ts AS DATE) AS utc_date
FROM x
"""

INFRACTION_DAILY_COUNTS_SQL = f"""
SELECT customer, vehicle, utc_date, infraction_type, count(*) AS infractions
FROM ({DAILY_INFRACTIONS_SQL}) GROUP BY ALL
"""

RESTAGE_LATE_DAYS_SQL = """
WITH live AS (
  SELECT vehicle, zone FROM vehicle_zones WHERE deleted_at IS NULL
  QUALIFY row_number() OVER (PARTITION BY vehicle ORDER BY assigned_at DESC, assignment_id DESC) = 1
), p AS (
  SELECT p.vehicle, p.position_time, p.received_at,
    CAST(timezone(live.zone, make_timestamp(CAST(trunc(p.position_time * 1000000) AS BIGINT)) AT TIME ZONE 'UTC') AS DATE)
      AS local_date,
    p.received_at > TIMESTAMPTZ '2024-03-10 00:00:00+00' AND p.received_at <= TIMESTAMPTZ '2024-03-11 00:00:00+00' AS is_new
  FROM positions p JOIN live USING (vehicle)
  WHERE live.zone IN ('America/Sao_Paulo')
    AND p.received_at > TIMESTAMPTZ '2024-03-05 00:00:00+00' AND p.received_at <= TIMESTAMPTZ '2024-03-11 00:00:00+00'
)
SELECT DISTINCT * FROM p
WHERE (vehicle, local_date) IN (SELECT (vehicle, local_date) FROM p WHERE is_new)
"""

CUSTOMER_SAFETY_REPORT_SQL = f"""
WITH driven AS (
  SELECT vehicle, max(total) - min(total) AS driven FROM ({CUMULATIVE_ODOMETER_SQL})
  WHERE vehicle IN (SELECT vehicle FROM entitlements WHERE feature = 'SAFETY_INDICATORS') AND vehicle IN (
    SELECT vehicle FROM speed_policies WHERE deleted_at IS NULL AND restriction_type = 1 AND speed_limit IS NOT NULL)
  GROUP BY vehicle
), found AS (
  SELECT vehicle, count(*) FILTER (infraction_type = 1) AS "lateral", count(*) FILTER (infraction_type = 2) AS harsh_braking,
    count(*) FILTER (infraction_type = 3) AS speeding
  FROM ({DAILY_INFRACTIONS_SQL}) GROUP BY vehicle
), sums AS (
  SELECT c.customer, count(*) AS vehicles, sum(driven) / 10.0 AS km, CAST(coalesce(sum(found."lateral"), 0) AS BIGINT) AS "lateral",
    CAST(coalesce(sum(harsh_braking), 0) AS BIGINT) AS harsh_braking, CAST(coalesce(sum(speeding), 0) AS BIGINT) AS speeding
  FROM ({CUSTOMER_VEHICLES_SQL}) c JOIN driven USING (vehicle) LEFT JOIN found USING (vehicle) GROUP BY c.customer
)
SELECT s.customer, t.name, s.vehicles, s.km, s."lateral", s.harsh_braking, s.speeding,
  CASE WHEN km <> 0 THEN (s."lateral" + s.harsh_braking + s.speeding) * 1000 / km END AS per_1000_km
FROM sums s LEFT JOIN customer_tree t USING (customer)
"""
