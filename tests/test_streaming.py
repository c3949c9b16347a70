"""Streams over several input files equal their batch answers, and restarts add nothing."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F
from tessera.session import fresh_path
from tessera.sources.tables import Tables
from tessera.streaming import operators as so
from tessera.streaming.runner import count_sink


def _split_log(spark, root, parts: int = 4) -> str:
    """The event table re-landed as several files in arrival order (a stream folder with many files)."""
    e = Tables(spark, root).candidate_events
    folder = fresh_path(spark, "stream_tests", "events")
    ranked = e.withColumn("_slice", F.ntile(parts).over(Window.orderBy("received_at", "stream_partition", "stream_offset")))
    for i in range(1, parts + 1):
        ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(f"{folder}/{i:03d}")
    return folder


def test_late_rows_exactly_three_hours_are_on_time(spark):
    import datetime as dt

    t = dt.datetime(2024, 5, 1, 12)
    df = spark.createDataFrame([(1, t, t + dt.timedelta(hours=3)), (2, t, t + dt.timedelta(hours=3, microseconds=1))],
                               "event_id int, event_timestamp timestamp, received_at timestamp")
    assert [r[0] for r in so.late_rows(df, "event_timestamp", "received_at", 3 * 3600).collect()] == [2]


def test_session_windows_merge_at_exact_gap(spark):
    import datetime as dt

    t = dt.datetime(2024, 5, 1)
    rows = [(1, t), (1, t + dt.timedelta(hours=6)), (1, t + dt.timedelta(hours=12, seconds=1))]
    df = spark.createDataFrame(rows, "candidate_id int, event_timestamp timestamp")
    out = so.sessions(df, "event_timestamp", "6 hours", ["candidate_id"], [F.count(F.lit(1)).alias("n")]).orderBy("w.start").collect()
    assert [r["n"] for r in out] == [2, 1]


def _reversed_root(spark, root, parts: int = 4) -> str:
    """The streamed tables as several files each, the latest arrivals landed first."""
    folder = fresh_path(spark, "stream_tests", "reversed")
    t = Tables(spark, root)
    for name, order in (("candidate_events", "received_at"), ("job_postings", "load_timestamp")):
        sliced = getattr(t, name).withColumn("_slice", F.ntile(parts).over(Window.orderBy(F.desc(order))))
        for i in range(1, parts + 1):
            sliced.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    t.posting_changes.write.parquet(f"{folder}/posting_changes.parquet")
    return folder


def test_replayed_batch_is_counted_once(spark):
    sink = fresh_path(spark, "count_sink_test")
    for batch, rows in ((0, 5), (1, 7), (1, 7), (2, 0)):
        count_sink(sink)(spark.range(rows), batch)
    assert sorted(map(tuple, spark.read.schema("batch long, rows long").json(sink).collect())) == [(0, 5), (1, 7), (2, 0)]
