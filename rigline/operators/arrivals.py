"""Which vehicle-days each day of arrivals touched, so that late data is found without searching the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY = ["vehicle", "local_date"]


def arrival_log(landed: DataFrame) -> DataFrame:
    """Messages per arrival date (UTC) and vehicle-day (local), with the first and last time of arrival."""
    return landed.groupBy(F.to_date("received_at").alias("arrival_date"), *DAY, "zone_label").agg(
        F.count("*").alias("messages"), F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received")
    )


def touched_days(log: DataFrame, start, end, zone_labels=None) -> DataFrame:
    """Vehicle-days that may have got messages in (start, end]; only the log of these arrival dates is read."""
    low, high = (F.lit(t).cast("timestamp") for t in (start, end))
    rows = log.filter(F.col("arrival_date").between(F.to_date(low), F.to_date(high)))
    rows = rows.filter((F.col("last_received") > low) & (F.col("first_received") <= high))
    if zone_labels is not None:
        rows = rows.filter(F.col("zone_label").isin(list(zone_labels)))
    return rows.select(*DAY).distinct()


def late_day_positions(lake: DataFrame, log: DataFrame, start, end, zone_labels=None) -> DataFrame:
    """All lake rows of vehicle-days that got messages in (start, end], with ``is_new`` for those messages.

    The log names the days, so only their partitions of the lake are read.
    """
    touched = touched_days(log, start, end, zone_labels)
    dates = [r.local_date for r in touched.select("local_date").distinct().collect()]  # one per day
    low, high = (F.lit(t).cast("timestamp") for t in (start, end))
    is_new = (F.col("received_at") > low) & (F.col("received_at") <= high)
    rows = lake.filter(F.col("local_date").isin(dates)).join(touched, DAY, "left_semi").withColumn("is_new", is_new)
    # A day's first and last arrival can lie on both sides of a short window.
    return rows.join(rows.filter("is_new").select(*DAY).distinct(), DAY, "left_semi")
