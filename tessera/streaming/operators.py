"""Streaming operators: each takes a streaming DataFrame and returns one.

They are ordinary DataFrame transformations, so the same functions run on a
static DataFrame, which is how tests compare a stream with its batch result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tumbling(df: DataFrame, ts: str, size: str, by: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Half-open windows ``[start, start + size)`` aligned to the epoch (UTC)."""
    return df.groupBy(F.window(ts, size).alias("w"), *by).agg(*aggs)


def sliding(df: DataFrame, ts: str, size: str, slide: str, by: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Overlapping windows of ``size`` starting every ``slide``."""
    return df.groupBy(F.window(ts, size, slide).alias("w"), *by).agg(*aggs)


def sessions(df: DataFrame, ts: str, gap: str, by: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Session windows: a session ends ``gap`` after its last event; events exactly ``gap`` apart merge."""
    return df.groupBy(F.session_window(ts, gap).alias("w"), *by).agg(*aggs)


def distinct_count(col: str) -> Column:
    """Exact distinct count usable in a streaming aggregation (kept as a set in state)."""
    return F.size(F.collect_set(col))


def late_rows(df: DataFrame, event_ts: str, arrival_ts: str, delay_seconds: int) -> DataFrame:
    """Rows that arrived more than ``delay_seconds`` after they happened (a row predicate, so
    independent of how arrivals are batched)."""
    lag = F.unix_micros(arrival_ts) - F.unix_micros(event_ts)
    return df.where(lag > F.lit(delay_seconds * 1_000_000))


def on_time(event_ts: str, arrival_ts: str, delay_seconds: int) -> Column:
    return (F.unix_micros(arrival_ts) - F.unix_micros(event_ts)) <= F.lit(delay_seconds * 1_000_000)


def dedup_replays(df: DataFrame, keys: Sequence[str], arrival_ts: str, horizon: str) -> DataFrame:
    """Drop redelivered rows with duplicate state bounded by ``horizon`` of arrival time.

    The watermark is on arrival time, which only grows for first deliveries,
    so an original row is never late; a replayed copy carries its original
    arrival time and is either matched in state or falls behind the
    watermark and is dropped.  Either way it is not stored twice.
    """
    return df.withWatermark(arrival_ts, horizon).dropDuplicatesWithinWatermark(list(keys))


def merged_sessions(parts: DataFrame, key: str, start: str, end: str, aggs: dict[str, Column]) -> DataFrame:
    """Joins partial sessions that touch or overlap; ``end`` includes the gap that closes a session.

    Whatever share of the events each part has seen, in whatever order, the result is the sessions of all of them.
    """
    w = Window.partitionBy(key).orderBy(start, end)
    reach = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    opened = parts.withColumn("_new", F.when(F.col(start) <= reach, 0).otherwise(1))
    numbered = opened.withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    found = numbered.groupBy(key, "_session").agg(F.min(start).alias(start), F.max(end).alias(end), *[c.alias(n) for n, c in aggs.items()])
    return found.drop("_session")
