"""Date and time helpers (the session zone is UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_utc(local_ts: Column, zone: str) -> Column:
    """Wall-clock time in ``zone`` to UTC; the zone's rules handle daylight-saving changes."""
    return F.to_utc_timestamp(local_ts, zone)


def date_parts(ts: Column) -> list[Column]:
    return [F.year(ts).alias("year"), F.quarter(ts).alias("quarter"), F.month(ts).alias("month"),
            F.dayofmonth(ts).alias("day"), F.dayofyear(ts).alias("day_of_year")]


def whole_seconds_between(start: Column, end: Column) -> Column:
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / 1_000_000).cast("bigint")
