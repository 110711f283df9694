"""Jobs over the fleet dimensions: entitlements, speed limits and the customer tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rigline.operators import dimensions as dim
from rigline.sources import sinks
from rigline.sources.tables import Tables


def entitled_vehicles(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return dim.entitled_vehicles(t.entitlements, t.vehicle_versions)


def speed_limits(spark: SparkSession, base: str) -> DataFrame:
    return dim.speed_limits(Tables(spark, base).speed_policies)


def customer_vehicles(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return dim.customer_vehicles(spark, t.customer_tree, t.equipment)


def run_customer_vehicles(spark: SparkSession, base: str, target: str) -> int:
    """Replace the warehouse customer-vehicle table: a new snapshot version that readers take as current."""
    return sinks.write_snapshot(spark, customer_vehicles(spark, base), target)


# Reference SQL (DuckDB dialect) stating what each job returns.

NEWEST_VERSION_SQL = """
SELECT * FROM vehicle_versions
QUALIFY row_number() OVER (PARTITION BY vehicle ORDER BY version DESC, version_id DESC) = 1
"""

ENTITLED_VEHICLES_SQL = f"""
SELECT DISTINCT vehicle,
  CASE WHEN starts_with(feature, 'TPMS_MONITOR') THEN 'tyre'
       WHEN feature = 'SAFETY_INDICATORS' THEN 'safety'
       WHEN feature = 'TRUCK_TAG_SLOT0' THEN 'truck_slot0'
       WHEN feature = 'BRAKE_PERFORMANCE' THEN 'brake' END AS entitlement
FROM entitlements
WHERE starts_with(feature, 'TPMS_MONITOR') OR feature IN ('SAFETY_INDICATORS', 'TRUCK_TAG_SLOT0')
   OR (feature = 'BRAKE_PERFORMANCE' AND vehicle IN (SELECT vehicle FROM ({NEWEST_VERSION_SQL}) WHERE max_load_kg > 0))
"""

SPEED_LIMITS_SQL = """
WITH live AS (
  SELECT vehicle, speed_limit FROM speed_policies
  WHERE deleted_at IS NULL AND restriction_type = 1 AND speed_limit IS NOT NULL
)
SELECT DISTINCT vehicle, speed_limit, min(speed_limit) OVER (PARTITION BY vehicle) AS min_limit FROM live
"""

CUSTOMER_VEHICLES_SQL = """
WITH RECURSIVE owned AS (
  SELECT DISTINCT customer, vehicle FROM equipment WHERE status = 1 AND removed_at IS NULL
), seeds AS (
  SELECT customer FROM customer_tree UNION SELECT customer FROM owned
), up(customer, ancestor, path) AS (
  SELECT customer, customer, [customer] FROM seeds
  UNION ALL
  SELECT u.customer, t.parent, list_append(u.path, t.parent)
  FROM up u JOIN customer_tree t ON t.customer = u.ancestor
  WHERE t.parent IS NOT NULL AND t.parent IN (SELECT customer FROM customer_tree)
    AND NOT list_contains(u.path, t.parent)
)
SELECT DISTINCT up.ancestor AS customer, o.vehicle FROM owned o JOIN up ON up.customer = o.customer
"""
