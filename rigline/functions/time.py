"""Time conversions used across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_to_ts(seconds: Column) -> Column:
    """Epoch seconds (fraction kept to the microsecond) as a UTC timestamp."""
    return F.timestamp_seconds(seconds)


def iso_instant(text: Column) -> Column:
    """ISO-8601 text as an instant: 'Z' or a numeric offset is honoured, none means UTC.

    Relies on the session time zone being UTC (see ``rigline.session``);
    text without a full date and time gives null instead of failing the job or
    standing for a time of the current day.
    """
    return F.when(text.rlike(r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"), F.try_to_timestamp(text))


def utc_midnight(ts: Column) -> Column:
    return F.date_trunc("day", ts)
