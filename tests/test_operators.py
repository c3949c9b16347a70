"""Operators on small hand-built inputs: boundaries, NULLs, ties and the worked examples."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from tessera.functions.pii import mask_digits, mask_email, mask_words, token
from tessera.functions.text import normalise_place, years_of_experience
from tessera.operators import aggregates as agg
from tessera.operators import events as ev
from tessera.operators import modelling as md
from tessera.operators.relational import anti_join, band, delete_where, nth_highest, top_n_per_group
from tessera.operators.windows import global_row_number, ntile_of
from tessera.plans.changes import ATTRS, ORDER, merge_changes, scd2_history


def test_remote_dated_high_salary_filter(spark):
    # four made-up postings: (job, salary, remote, posted)
    rows = [(1, 120000, True, dt.date(2024, 1, 5)), (2, None, False, dt.date(2024, 1, 6)),
            (3, 95000, True, dt.date(2024, 1, 7)), (4, 150000, True, None)]
    df = spark.createDataFrame(rows, "job_id int, salary int, remote boolean, posted date")
    out = df.where(F.col("remote") & F.col("posted").isNotNull() & (F.col("salary") > 100000)).select("job_id")
    assert [r[0] for r in out.collect()] == [1]


def test_location_normalisation(spark):
    df = spark.createDataFrame([("new york, ny",), ("NEW YORK, NY ",), ("New York,NY",), ("  new   york ,ny",)], "loc string")
    assert {r[0] for r in df.select(normalise_place(F.col("loc"))).collect()} == {"New York, Ny"}


def test_years_of_experience_phrasings(spark):
    titles = ["Engineer 5+ years", "Analyst 3 yrs exp", "7+ yrs experience", "2 years of experience", "10 YEARS", "no number", None, "2024 team 4year"]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    got = [r[0] for r in df.select(years_of_experience(F.col("t"))).collect()]
    assert got == [5, 3, 7, 2, 10, None, None, 4]


def test_sessions_split_on_strict_gap(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [(1, base), (1, base + dt.timedelta(days=7)), (1, base + dt.timedelta(days=15))]
    df = spark.createDataFrame(rows, "k int, ts timestamp")
    out = ev.sessionise(df, ["k"], "ts", 7 * 86400)
    assert [r["session_no"] for r in out.orderBy("ts").collect()] == [1, 1, 2]


def test_session_days_gap_of_exactly_seven_continues(spark):
    rows = [(1, dt.date(2024, 1, 1)), (1, dt.date(2024, 1, 8)), (1, dt.date(2024, 1, 16))]
    out = ev.sessionise_days(spark.createDataFrame(rows, "k int, d date"), ["k"], "d", 7)
    assert [r["session_no"] for r in out.orderBy("d").collect()] == [1, 1, 2]


def test_median_and_discrete_percentile(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "a"), (4, "a"), (None, "a")], "v int, g string")
    r = agg.percentiles(df, ["g"], "v", {"median": 0.5}, {"p75": 0.75}).first()
    assert r["median"] == 2.5 and r["p75"] == 3 and r["n"] == 4


def test_nth_highest_single_distinct_value_gives_one_null_row(spark):
    df = spark.createDataFrame([(Decimal("100.00"),), (Decimal("100.00"),)], "s decimal(10,2)")
    rows = nth_highest(df, "s", 2, "nth").collect()
    assert len(rows) == 1 and rows[0]["nth"] is None
    empty = nth_highest(df.limit(0), "s", 1, "nth").collect()
    assert len(empty) == 1 and empty[0]["nth"] is None


def test_top_n_keeps_ties(spark):
    df = spark.createDataFrame([("a", 10), ("a", 10), ("a", 9), ("a", 8), ("a", 7)], "g string, v int")
    out = top_n_per_group(df, ["g"], [F.col("v").desc()], 3, "dense", "r")
    assert sorted(r["v"] for r in out.collect()) == [8, 9, 10, 10]


def test_band_edges_inclusive(spark):
    df = spark.createDataFrame([(150000,), (149999,), (100000,), (1,), (None,)], "s int")
    got = [r[0] for r in df.select(band(F.col("s"), (150000, 100000), ("High", "Mid"), "Low", "Unknown")).collect()]
    assert got == ["High", "Mid", "Mid", "Low", "Unknown"]


def test_null_aware_anti_join(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    right_with_null = spark.createDataFrame([(1,), (None,)], "k int")
    right = spark.createDataFrame([(1,)], "k int")
    empty = spark.createDataFrame([], "k int")
    assert anti_join(left, right_with_null, "k", null_aware=True).count() == 0
    assert [r[0] for r in anti_join(left, right, "k", null_aware=True).collect()] == [2]
    assert anti_join(left, empty, "k", null_aware=True).count() == 2
    assert anti_join(left, right, "k").count() == 2


def test_delete_keeps_rows_where_predicate_is_null(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "v int")
    assert sorted((r[0] is None, r[0]) for r in delete_where(df, F.col("v") > 2).collect()) == [(False, 1), (True, None)]


def test_global_row_number_and_ntile(spark):
    df = spark.range(0, 103).withColumn("v", (F.col("id") * 7919) % 103)
    numbered = global_row_number(df.repartition(7), [F.col("v"), F.col("id")], "rn")
    got = sorted((r["v"], r["rn"]) for r in numbered.collect())
    assert [rn for _, rn in got] == list(range(1, 104))
    sizes = numbered.select(ntile_of(F.col("rn"), F.lit(103), 4).alias("b")).groupBy("b").count().orderBy("b").collect()
    assert [r["count"] for r in sizes] == [26, 26, 26, 25]


def test_strict_funnel_equal_times_do_not_count(spark):
    t = dt.datetime(2024, 1, 1, 12)
    rows = [(1, 9, "view", t), (1, 9, "apply", t), (2, 9, "view", t), (2, 9, "apply", t + dt.timedelta(seconds=1)),
            (2, 9, "interview", t + dt.timedelta(seconds=1)), (3, 9, "apply", t), (3, 9, "view", t + dt.timedelta(hours=1))]
    df = spark.createDataFrame(rows, "c int, j int, kind string, ts timestamp")
    got = {r["c"]: (r["step1"], r["step2"], r["step3"]) for r in ev.strict_funnel(df, ["c", "j"], "ts", "kind", ["view", "apply", "interview"]).collect()}
    assert got == {1: (1, 0, 0), 2: (1, 1, 0), 3: (1, 0, 0)}


def test_islands(spark):
    rows = [(1, dt.date(2024, 1, d), 1) for d in (1, 2, 3, 5, 6, 9)]
    out = ev.islands(spark.createDataFrame(rows, "k int, d date, n int"), ["k"], "d", "n").orderBy("island_start").collect()
    assert [(r["island_start"].day, r["days"], r["rows"]) for r in out] == [(1, 3, 3), (5, 2, 2), (9, 1, 1)]


def _changes(spark, rows):
    return spark.createDataFrame(
        rows,
        "change_id bigint, job_id bigint, operation_type string, changed_at timestamp, effective_date date, "
        "job_title_short string, salary_year_avg decimal(10,2), job_location string, job_work_from_home boolean, source_lsn bigint",
    )


def test_change_log_replay_insert_update_delete_restart(spark):
    t = dt.datetime(2024, 1, 1)
    d = dt.date(2024, 1, 1)
    rows = [
        (1, 7, "I", t, d, "Data Engineer", None, "Austin, TX", True, 1),
        (2, 7, "U", t + dt.timedelta(days=1), d, None, Decimal("95000.00"), None, None, 2),
        (3, 7, "D", t + dt.timedelta(days=2), d, None, None, None, None, 3),
        (4, 7, "U", t + dt.timedelta(days=3), d, None, None, "Boston, MA", None, 4),
        (5, 8, "I", t, d, "Data Analyst", Decimal("1.00"), None, None, 5),
        (6, 8, "D", t + dt.timedelta(days=1), d, None, None, None, None, 6),
    ]
    st = md.latest_state(md.replay_states(_changes(spark, rows), "job_id", ORDER, "operation_type", ATTRS), "job_id", ORDER).collect()
    assert len(st) == 1
    r = st[0]
    assert (r["job_id"], r["job_title_short"], r["salary_year_avg"], r["job_location"]) == (7, None, None, "Boston, MA")


def test_scd2_history_versions_and_same_instant(spark):
    t = dt.datetime(2024, 1, 1)
    d = dt.date(2024, 1, 1)
    rows = [
        (1, 7, "I", t, d, "A", Decimal("1.00"), "X", True, 1),
        (2, 7, "U", t + dt.timedelta(days=1), d, "B", None, None, None, 2),  # title only: no new version
        (3, 7, "U", t + dt.timedelta(days=2), d, None, Decimal("2.00"), None, None, 3),
        (4, 7, "U", t + dt.timedelta(days=2), d, None, Decimal("3.00"), None, None, 4),  # same instant: later wins
        (5, 7, "D", t + dt.timedelta(days=3), d, None, None, None, None, 5),
    ]
    v = scd2_history(_changes(spark, rows)).orderBy("valid_from").collect()
    assert [(r["salary_year_avg"], r["valid_from"].day, r["valid_to"].day, r["is_current"]) for r in v] == [
        (Decimal("1.00"), 1, 3, False), (Decimal("3.00"), 3, 4, False)]


def test_merge_keeps_old_values_over_null_and_skips_older_changes(spark):
    t = dt.datetime(2024, 1, 10)
    target = spark.createDataFrame(
        [(1, "A", Decimal("10.00"), "X", True, t), (2, "B", Decimal("20.00"), "Y", False, t), (3, "C", None, "Z", None, t)],
        "job_id bigint, job_title_short string, salary_year_avg decimal(10,2), job_location string, job_work_from_home boolean, updated_at timestamp",
    )
    source = spark.createDataFrame(
        [(1, "U", t + dt.timedelta(days=1), None, Decimal("11.00"), None, None),
         (2, "U", t - dt.timedelta(days=1), "old", None, None, None),
         (3, "D", t + dt.timedelta(days=1), None, None, None, None),
         (4, "I", t, "D", None, "W", True)],
        "job_id bigint, operation_type string, changed_at timestamp, job_title_short string, salary_year_avg decimal(10,2), job_location string, job_work_from_home boolean",
    )
    once = merge_changes(target, source)
    got = {r["job_id"]: (r["job_title_short"], r["salary_year_avg"]) for r in once.collect()}
    assert got == {1: ("A", Decimal("11.00")), 2: ("B", Decimal("20.00")), 4: ("D", None)}
    twice = merge_changes(once, source)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_bitemporal_example(spark, tmp_path):
    from tessera.plans.changes import bitemporal_salary_as_of

    rows = [
        (1, 1001, "I", dt.datetime(2024, 3, 1), dt.date(2024, 3, 1), "Data Engineer", Decimal("95000.00"), None, None, 1),
        (2, 1001, "U", dt.datetime(2024, 3, 20), dt.date(2024, 3, 1), None, Decimal("105000.00"), None, None, 2),
    ]
    root = str(tmp_path)
    _changes(spark, rows).write.parquet(f"{root}/posting_changes.parquet")
    then = bitemporal_salary_as_of(spark, root, "2024-03-15", "2024-03-16 00:00:00").first()
    now = bitemporal_salary_as_of(spark, root, "2024-03-15", "2024-04-01 00:00:00").first()
    assert then["salary_year_avg"] == Decimal("95000.00") and now["salary_year_avg"] == Decimal("105000.00")


def test_pii_masks_and_tokens(spark):
    # made-up staff contact details
    df = spark.createDataFrame([("Ana María López", " Ana.Lopez@Example.com", "+1 (555) 123-4567"), (None, None, None)],
                               "name string, email string, phone string")
    r = df.select(mask_words(F.col("name")), mask_email(F.trim(F.col("email"))), mask_digits(F.col("phone"))).first()
    assert r[0] == "Axx Mxxxx Lxxxx"
    assert r[1] == "A********@Example.com"
    assert r[2] == "+# (###) ###-4567"
    toks = df.select(token(F.col("email"), "s1").alias("a"), token(F.lit("ana.lopez@example.com"), "s1").alias("b"),
                     token(F.col("email"), "s2").alias("c")).collect()
    assert toks[0]["a"] == toks[0]["b"] and toks[0]["a"] != toks[0]["c"] and "ana" not in toks[0]["a"]
    assert toks[1]["a"] is None


def test_surrogate_key_separates_null_and_empty(spark):
    df = spark.createDataFrame([(None,), ("",), ("N",), ("a",), ("a",)], "v string")
    keys = [r[0] for r in df.select(md.surrogate_key("dim", F.col("v"))).collect()]
    assert len(set(keys)) == 4 and keys[3] == keys[4]


def test_split_sessions_equal_single_window_sessions(spark):
    import random

    rnd = random.Random(11)
    base = dt.datetime(2024, 1, 1, 22, 0)
    rows = []
    for k in range(5):
        t = base
        for i in range(300):
            # gaps around the one-hour limit, so sessions chain across midnights and split often
            t = t + dt.timedelta(seconds=rnd.choice([60, 1800, 3600, 3601, 7200, 30000]))
            rows.append((k, i, t))
    rows.append((0, 999, rows[5][2]))  # a tie on time, ordered by the id
    df = spark.createDataFrame(rows, "k int, id int, ts timestamp")
    a = {(r["k"], r["id"]): r["session_no"] for r in ev.sessionise(df, ["k"], "ts", 3600, ["id"]).collect()}
    b = {(r["k"], r["id"]): r["session_no"] for r in ev.sessionise_split(df, ["k"], "ts", 3600, ["id"]).collect()}
    assert a == b and max(a.values()) > 20


def test_next_value_split_equals_lead(spark):
    from pyspark.sql import Window

    base = dt.datetime(2024, 1, 1, 23, 0)
    rows = [(k, i, base + dt.timedelta(minutes=37 * i * (k + 1)), f"v{(i * 7 + k) % 5}") for k in range(3) for i in range(200)]
    df = spark.createDataFrame(rows, "k int, id int, ts timestamp, v string")
    want = {(r["k"], r["id"]): r["n"] for r in df.withColumn("n", F.lead("v").over(Window.partitionBy("k").orderBy("ts", "id"))).collect()}
    got = {(r["k"], r["id"]): r["n"] for r in ev.next_value_split(df, ["k"], "ts", ["id"], "v", "n").collect()}
    assert got == want
