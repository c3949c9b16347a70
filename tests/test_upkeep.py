"""Upkeep jobs and the split window operators: laws, second runs and brute force with one dominant group."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from helpers import bag
from tessera.operators.windows import equal_runs, last_rows
from tessera.plans import upkeep
from tessera.session import fresh_path
from tessera.sources.tables import Tables


def test_clustered_layout_keeps_rows_and_skips_files(spark, root):
    postings = Tables(spark, root).job_postings
    got = upkeep.clustered_postings_layout(spark, root)
    want = postings.groupBy("company_id").agg(F.count("*").alias("rows"), F.min("job_posted_date").alias("min_date"), F.max("job_posted_date").alias("max_date"))
    assert bag(got.select(want.columns).collect()) == bag(want.collect())
    rows = got.collect()
    assert all(1 <= r.files <= r.total_files and r.total_files >= 8 for r in rows)
    assert sum(r.files for r in rows) < len(rows) * rows[0].total_files / 2  # most companies are in few files


def test_unclustered_files_fail_the_check(spark, root):
    postings = Tables(spark, root).job_postings
    path = fresh_path(spark, "unclustered")
    postings.repartition(8).write.parquet(path)
    table = spark.read.parquet(path)
    ranges = upkeep.file_ranges(table, ["company_id", "job_posted_date"])
    companies = [(1, "2024-01-01"), (50, "2024-02-01"), (99, "2024-03-01")]
    mixed = spark.createDataFrame(companies * 20, "company_id long, day string").select("company_id", F.to_date("day").alias("job_posted_date")).coalesce(1)
    path = fresh_path(spark, "unclustered")
    for _ in range(3):
        mixed.write.mode("append").parquet(path)
    table = spark.read.parquet(path)
    with pytest.raises(AssertionError, match="reads all"):
        upkeep.check_skipping(table, table, upkeep.file_ranges(table, ["company_id", "job_posted_date"]))
    assert ranges.agg(F.sum("rows")).first()[0] == postings.count()


@pytest.mark.parametrize("n,piece", [(1, 4), (3, 4), (30, 7), (5, 1000)])
def test_last_rows_of_a_dominant_group(spark, n, piece):
    values = {"a": [random.Random(1).choice([None, *range(50)]) for _ in range(400)], "b": [7], "c": [None, 1]}
    rows = [(g, i + 1, v) for g, vs in values.items() for i, v in enumerate(vs)]
    table = spark.createDataFrame(rows, "g string, row long, v long").repartition(3)
    got = last_rows(table, ["g"], "row", n, {"s": lambda w: F.sum("v").over(w), "c": lambda w: F.count("*").over(w)}, piece)
    want = []
    for g, i, v in rows:
        frame = values[g][max(0, i - n) : i]
        known = [x for x in frame if x is not None]
        want.append((g, i, v, sum(known) if known else None, len(frame)))
    assert bag(got.collect()) == bag(want)


def test_equal_runs_of_a_dominant_group(spark):
    rng = random.Random(5)
    values = {1: [v for _ in range(60) for v in [rng.choice("xyz")] * rng.choice([1, 2, 9])], 2: ["x"] * 300, 3: [None, None, "x"], 4: []}
    rows = [(g, i, v) for g, vs in values.items() for i, v in enumerate(vs)]
    got = equal_runs(spark.createDataFrame(rows, "g long, i long, v string").repartition(5), ["g"], [F.col("i")], "v")
    want = [(g, v, len(list(run))) for g, vs in values.items() for v, run in groupby(vs)]
    assert bag(got.collect()) == bag(want)


def test_deletions_leave_no_reference_and_happen_once(spark, root):
    t = Tables(spark, root)
    deleted = upkeep.deleted_keys(t.posting_changes, "job_id", ["changed_at", "source_lsn"])
    tables = {"tags": (t.job_skills, "deleted"), "events": (t.candidate_events, "detached")}
    changed, report = upkeep.cascade_deletions(tables, deleted, "job_id")
    assert changed["events"].columns == t.candidate_events.columns and changed["events"].count() == t.candidate_events.count()
    removed = report.where("action = 'deleted'").agg(F.sum("rows_affected")).first()[0]
    assert removed > 0 and changed["tags"].count() == t.job_skills.count() - removed
    again = {name: (changed[name], action) for name, (_, action) in tables.items()}
    unchanged, nothing = upkeep.cascade_deletions(again, deleted, "job_id")
    assert nothing.count() == 0 and bag(unchanged["tags"].collect()) == bag(changed["tags"].collect())


def test_upsert_keeps_unlisted_columns_and_is_idempotent(spark):
    schema = "id long, a string, b int"
    old = spark.createDataFrame([(1, "x", 1), (2, "y", 2), (4, None, None)], schema)
    new = spark.createDataFrame([(2, None, 9), (3, "z", 3), (4, "w", 4)], schema)
    got = upkeep.upsert_columns(old, new, "id", ["a"])
    assert bag(got.collect()) == bag([(1, "x", 1), (2, None, 2), (3, "z", 3), (4, "w", None)])
    assert bag(upkeep.upsert_columns(got, new, "id", ["a"]).collect()) == bag(got.collect())
    with pytest.raises(ValueError, match="unknown"):
        upkeep.upsert_columns(old, new, "id", ["c"])


def test_second_vault_delivery_adds_nothing(spark, root):
    t = Tables(spark, root)
    path = fresh_path(spark, "vault_test")
    cut = F.lit("2024-07-01").cast("timestamp")
    upkeep.deliver_to_vault(spark, path, t.job_postings.where(F.col("load_timestamp") < cut), t.companies.where(F.col("updated_at") < cut), first=True)
    before = bag(spark.read.parquet(f"{path}/sat_job").collect())
    later = (t.job_postings.where(F.col("load_timestamp") >= cut), t.companies.where(F.col("updated_at") >= cut))
    added = upkeep.deliver_to_vault(spark, path, *later)
    assert all(rows.where("hash_key IS NULL OR record_source IS NULL OR loaded_at IS NULL").count() == 0 for rows in added.values())
    after = bag(spark.read.parquet(f"{path}/sat_job").collect())
    assert set(before) < set(after)
    assert [rows.count() for rows in upkeep.deliver_to_vault(spark, path, *later).values()] == [0] * 5


def test_compaction_rewrites_crowded_days_once(spark, root):
    got = upkeep.event_log_compaction(spark, root).collect()
    arrivals = Tables(spark, root).candidate_events.groupBy(F.to_date("event_timestamp").alias("day")).agg(
        F.count("*").alias("n"), F.count_distinct(F.to_date("received_at")).alias("loads")).collect()
    assert {(r.event_day, r.rows) for r in got} == {(r.day, r.n) for r in arrivals}
    loads = {r.day: r.loads for r in arrivals}
    assert all(r.files_before >= loads[r.event_day] and r.rewritten == (r.files_before > 1) and r.files_after == 1 for r in got)
    assert any(r.rewritten for r in got)
    files = [("a", 10), ("a", 20), ("b", 10), ("b", 200), ("c", 150), ("c", 160), ("d", 90), ("d", 95), ("d", 700)]
    listed = spark.createDataFrame(files, "day string, bytes long")
    assert bag(upkeep.small_file_partitions(listed, "day", 100).collect()) == bag([("a", 1), ("d", 4)])


def test_merged_staff_keep_no_loose_ends(spark):
    # made-up staff: 1, 3 and 6 are one person, whose manager is a record of themselves
    rows = [(1, "a@x", 6), (2, "b@x", 3), (3, " A@x", 9), (4, None, 3), (5, None, 4), (6, "a@X ", 2), (7, " ", 99), (8, "", 8)]
    staff = spark.createDataFrame(rows, "id long, email string, boss long")
    merge = lambda table: upkeep.merge_duplicates(table, "id", F.nullif(F.lower(F.trim("email")), F.lit("")), "boss")
    got = merge(staff)
    want = [(1, "a@x", None, [3, 6], 2), (2, "b@x", 1, [], 0), (4, None, 1, [], 0), (5, None, 4, [], 0), (7, " ", 99, [], 0), (8, "", 8, [], 0)]
    assert bag(got.select("id", "email", "boss", "merged_ids", "reports_moved").collect()) == bag(want)
    again = merge(got.select("id", "email", "boss"))
    assert bag(again.select("id", "email", "boss").collect()) == bag(got.select("id", "email", "boss").collect()) and again.where("size(merged_ids) > 0").isEmpty()
