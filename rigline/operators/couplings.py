"""Which truck pulled which trailer, from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def _runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Join neighbouring rows (by begin_ts) of the same truck within ``keys``."""
    order = Window.partitionBy(*keys).orderBy("begin_ts")
    starts = ~F.col("truck_id").eqNullSafe(F.lag("truck_id").over(order))
    numbered = rows.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(order))
    return numbered.groupBy(*keys, "run", "truck_id").agg(
        F.min("begin_ts").alias("begin_ts"), F.max("end_ts").alias("end_ts"), F.sum("positions").alias("positions")
    )


def coupling_periods(coupled: DataFrame, odometer: DataFrame) -> DataFrame:
    """One row per stretch of positions at which a vehicle was coupled to the same truck.

    ``coupled`` is the output of ``coupled_truck`` and ``odometer`` that of
    ``cumulative_odometer``.  Stretches are found inside each day first, so that
    a vehicle's positions never meet in one task, and then joined over midnight.
    """
    rows = coupled.filter(F.size("slot_ids") > 0).groupBy("vehicle", "position_ts").agg(F.max_by("truck_id", "received_at").alias("truck_id"))
    ts = F.col("position_ts")
    rows = rows.select("vehicle", "truck_id", F.to_date(ts).alias("day"), ts.alias("begin_ts"), ts.alias("end_ts"), F.lit(1).alias("positions"))
    runs = _runs(_runs(rows.repartition("vehicle", "day"), ["vehicle", "day"]), ["vehicle"])
    runs = runs.withColumn("is_open", F.col("end_ts") == F.max("end_ts").over(Window.partitionBy("vehicle"))).filter("truck_id != 0")
    at = lambda end: odometer.select("vehicle", F.col("position_ts").alias(f"{end}_ts"), F.col("total").alias(f"{end}_total"))
    runs = runs.join(at("begin"), ["vehicle", "begin_ts"]).join(at("end"), ["vehicle", "end_ts"])
    km = (F.col("end_total") - F.col("begin_total")) / 10
    return runs.select("vehicle", "begin_ts", "truck_id", "end_ts", "positions", km.alias("km"), "is_open")
