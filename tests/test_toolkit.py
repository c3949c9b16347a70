"""Generic operators on small hand-built inputs, each against its expected answer."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from tessera.functions.dates import to_utc
from tessera.functions.json import json_build, json_set, variant_get
from tessera.functions.sql_functions import register_posting_functions
from tessera.operators import events as ev
from tessera.operators import joins as jn
from tessera.operators import relational as rel
from tessera.operators import windows as win
from tessera.operators.quality import check_contract
from tessera.operators.vectorised import vectorised_transform
from tessera.plans import postings


def test_upsert_all_and_some_columns(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k int, name string, v int")
    source = spark.createDataFrame([(2, "B", 21), (3, "c", 30)], "k int, name string, v int")
    got = sorted(tuple(r) for r in rel.upsert(target, source, ["k"]).collect())
    assert got == [(1, "a", 10), (2, "B", 21), (3, "c", 30)]
    some = sorted(tuple(r) for r in rel.upsert(target, source, ["k"], ["v"]).collect())
    assert some == [(1, "a", 10), (2, "b", 21), (3, "c", 30)]


def test_incremental_merge_lookback(spark):
    t0 = dt.datetime(2024, 1, 1)
    target = spark.createDataFrame([(1, "old", t0), (2, "keep", t0)], "k int, v string, ts timestamp")
    source = spark.createDataFrame([(1, "new", t0 + dt.timedelta(days=2)), (2, "stale", t0 - dt.timedelta(days=9))],
                                   "k int, v string, ts timestamp")
    got = {r["k"]: r["v"] for r in rel.incremental_merge(target, source, ["k"], "ts", "2023-12-30 00:00:00").collect()}
    assert got == {1: "new", 2: "keep"}


def test_null_profile_and_safe_casts(spark):
    df = spark.createDataFrame([("a", "1.6", None), ("a", "x", 2.5), ("b", None, -2.5)], "g string, s string, d double")
    prof = {r["g"]: (r["rows"], r["s_non_null"], r["s_nulls"]) for r in rel.null_profile(df, ["g"], ["s"]).collect()}
    assert prof == {"a": (2, 2, 0), "b": (1, 0, 1)}
    cast = rel.cast_columns(df, {"s": "double", "d": "int"}).collect()
    assert [r["s"] for r in cast] == [1.6, None, None]
    assert [r["d"] for r in cast] == [None, 3, -3]


def test_recent_rows_and_global_comparison(spark):
    base = dt.datetime(2024, 6, 30)
    df = spark.createDataFrame([(i, base - dt.timedelta(days=i)) for i in range(10)], "v int, ts timestamp")
    assert rel.recent_rows(df, "ts", 3).count() == 4
    assert rel.recent_rows(df, "ts", 3, "2024-06-29 00:00:00").count() == 4
    assert sorted(r["v"] for r in rel.compare_with_total(df, "v", F.avg("v")).collect()) == [5, 6, 7, 8, 9]


def test_group_means_rates_extremes_votes(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("a", 3), ("b", 5), ("b", None)], "g string, v int")
    assert sorted(r["v"] for r in rel.above_group_mean(df, ["g"], "v").collect()) == [3, 3]
    rates = {r["g"]: r["rate"] for r in rel.rate_by(df, ["g"], F.col("v") > 2).collect()}
    assert rates == {"a": 0.67, "b": 0.5}
    assert sorted(tuple(r)[:2] for r in rel.group_extreme_rows(df, ["g"], "v").collect()) == [("a", 3), ("a", 3), ("b", 5)]
    votes = rel.most_frequent(df, "v").collect()
    assert [(r["v"], r["votes"]) for r in votes] == [(3, 2)]


def test_period_change_and_relative_rank(spark):
    rows = [("x", dt.datetime(2024, 1, 5), 10.0), ("x", dt.datetime(2024, 1, 9), 20.0), ("x", dt.datetime(2024, 3, 1), 45.0)]
    df = spark.createDataFrame(rows, "g string, ts timestamp, v double")
    pc = win.period_change(df, ["g"], "ts", "month", F.sum("v"), "total").orderBy("period").collect()
    assert [(r["total"], r["prev_total"], r["change"]) for r in pc] == [(30.0, None, None), (45.0, 30.0, 15.0)]
    rr = win.relative_rank(df, ["g"], [F.col("v")], "v").orderBy("v").collect()
    assert [r["percent_rank"] for r in rr] == [0.0, 0.5, 1.0] and rr[0]["last_value"] == 45.0


def test_ntile_summary_and_consecutive_values(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(1, 11)], "id int, v double")
    sizes = [r["rows"] for r in win.ntile_summary(df, "v", "id", 3).orderBy("bucket").collect()]
    assert sizes == [4, 3, 3]
    logs = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 2), (5, 1), (6, 2), (7, 2)], "id int, num int")
    assert [r["num"] for r in win.consecutive_values(logs, "id", "num", 3).collect()] == [1]


def test_series_gaps_calendar_and_milestones(spark):
    assert [r[0] for r in ev.generate_series(spark, 1, 5, 2).collect()] == [1, 3, 5]
    days = ev.generate_series(spark, "2024-02-27", "2024-03-01", "1 day", "date")
    assert days.count() == 4
    cal = ev.date_dimension(days).where(F.col("date") == "2024-02-29").first()
    assert (cal["quarter"], cal["day_of_year"], cal["is_weekend"]) == (1, 60, False)
    counts = spark.createDataFrame([("a", dt.date(2024, 1, 1), 2), ("a", dt.date(2024, 1, 3), 1), ("b", dt.date(2024, 1, 2), 5)],
                                   "g string, d date, n long")
    filled = ev.fill_gaps(counts, "d", ["g"], {"n": 0})
    assert filled.count() == 6 and filled.where("n = 0").count() == 3
    t = dt.datetime(2024, 1, 1)
    steps = spark.createDataFrame([(1, "apply", t), (1, "hire", t + dt.timedelta(days=3)), (1, "apply", t + dt.timedelta(days=1))],
                                  "k int, kind string, ts timestamp")
    m = ev.milestones(steps, ["k"], "kind", "ts", {"applied": "apply", "hired": "hire", "offered": "offer"}).first()
    assert (m["applied"], m["hired"].day, m["offered"]) == (t, 4, None)


def test_bridge_asof_and_ladder(spark):
    facts = spark.createDataFrame([(1,), (2,)], "job_id int")
    bridge = spark.createDataFrame([(1, 10), (1, 10), (1, 11), (2, 10)], "job_id int, skill_id int")
    dim = spark.createDataFrame([(10, "sql"), (11, "python")], "skill_id int, name string")
    assert sorted(r["name"] for r in jn.bridge_join(facts, bridge, dim, "job_id", "skill_id", 2).collect()) == ["python", "sql"]
    t = dt.datetime(2024, 1, 10)
    left = spark.createDataFrame([(1, "e1", t), (1, "e2", t - dt.timedelta(days=20)), (2, "e3", t)], "k int, id string, ts timestamp")
    right = spark.createDataFrame([(1, t - dt.timedelta(days=5), 1.0), (1, t - dt.timedelta(days=1), 2.0), (1, t + dt.timedelta(days=1), 3.0)],
                                  "k int, at timestamp, v double")
    got = {r["id"]: r["v"] for r in jn.asof_latest(left, right, "k", "ts", "at", ["id"], ["v"]).collect()}
    assert got == {"e1": 2.0, "e2": None, "e3": None}
    edges = spark.createDataFrame([("A", "B"), ("A", "C"), ("B", "C"), ("C", "A")], "src string, dst string")
    lad = {(r["node"], r["level"]): r["paths"] for r in jn.progression_ladder(spark, edges, "src", "dst", ["A"], 2).collect()}
    assert lad == {("A", 0): 1, ("B", 1): 1, ("C", 1): 1, ("C", 2): 1, ("A", 2): 1}


def test_json_helpers_and_time_zone(spark):
    df = spark.createDataFrame([('{"a":1,"b":{"c":[1,2]},"d":"x"}', 5, None)], "j string, n int, s string")
    r = df.select(json_build("n", "s").alias("o"), json_set(F.col("j"), "d", F.col("n")).alias("p"),
                  variant_get(F.col("j"), "$.b.c[1]", "int").alias("q")).first()
    assert r["o"] == '{"n":5,"s":null}' and r["p"] == '{"a":1,"b":{"c":[1,2]},"d":5}' and r["q"] == 2
    local = spark.createDataFrame([(dt.datetime(2024, 3, 10, 1, 30), dt.datetime(2024, 3, 10, 3, 30))], "a timestamp, b timestamp")
    u = local.select(to_utc(F.col("a"), "America/New_York").alias("a"), to_utc(F.col("b"), "America/New_York").alias("b")).first()
    assert (u["a"].hour, u["b"].hour) == (6, 7)


def test_contract_check(spark):
    df = spark.createDataFrame([(1, "x"), (None, "y")], "id bigint, name string")
    res = {r["check"]: r["failures"] for r in check_contract(df, {"id": ("bigint", True), "name": ("int", False), "gone": ("string", False)},
                                                               {"name_short": F.length("name") > 1}).collect()}
    assert res == {"column:id": 0, "type:id": 0, "column:name": 0, "type:name": 1, "column:gone": 1, "type:gone": 1,
                   "not_null:id": 1, "name_short": 0}


def test_sql_functions_match_dataframe_jobs(spark, root):
    postings.postings_current(spark, root).createOrReplaceTempView("current_postings")
    register_posting_functions(spark, "current_postings")
    via_sql = [tuple(r) for r in spark.sql("SELECT * FROM postings_above(100000, 10)").collect()]
    via_df = [tuple(r) for r in postings.postings_above_salary(spark, root).collect()]
    assert via_sql == via_df
    stats = spark.sql("SELECT * FROM salary_stats()").first()
    assert tuple(stats) == tuple(postings.salary_summary_stats(spark, root).first())
    bands = spark.sql("SELECT salary_band(CAST(NULL AS DECIMAL(10,2))) AS a, salary_band(150000) AS b").first()
    assert (bands["a"], bands["b"]) == ("Entry", "Senior")


def test_vectorised_transform(spark):
    df = spark.range(0, 1000, numPartitions=4).withColumn("v", F.col("id") * 2)

    def add_one(b: pd.DataFrame) -> pd.DataFrame:
        return b.assign(v=b["v"] + 1)

    out = vectorised_transform(df, add_one, "id long, v long")
    assert out.agg(F.sum("v")).first()[0] == sum(i * 2 + 1 for i in range(1000))


def test_exact_quantiles_large_groups_match_numpy(spark):
    import math

    import numpy as np

    from tessera.operators.aggregates import exact_quantiles

    rng = np.random.default_rng(7)
    groups = {"hot": rng.integers(0, 400, 20000), "mid": rng.normal(100, 15, 3000).round(1), "tiny": np.array([5.0, 1.0, 3.0])}
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals] + [("hot", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    specs = {"p10": (0.1, "cont"), "med": (0.5, "cont"), "p95d": (0.95, "disc"), "p99": (0.99, "cont")}
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", specs).collect()}
    for g, vals in groups.items():
        xs = np.sort(vals.astype(float))
        n = len(xs)
        assert got[g]["n"] == n
        for name, (p, kind) in specs.items():
            want = xs[max(math.ceil(p * n) - 1, 0)] if kind == "disc" else np.quantile(xs, p, method="linear")
            assert abs(got[g][name] - want) < 1e-9, (g, name)


def test_data_dictionary_and_catalog_search(spark, root):
    from tessera.plans.governance import catalog_search, table_catalog
    from tessera.sources.tables import Tables, describe_tables

    t = Tables(spark, root)
    dic = describe_tables(spark, {"skills": t.skills, "fx_rates": t.fx_rates}).collect()
    assert [(r["table_name"], r["position"], r["column_name"]) for r in dic][:2] == [("skills", 1, "skill_id"), ("skills", 2, "skills")]
    assert {r["data_type"] for r in dic if r["column_name"] == "usd_per_unit"} == {"decimal(12,6)"}
    cat = table_catalog(t.query_history).cache()
    some = cat.where(F.size("producers") > 0).first()
    found = catalog_search(cat, producer=some["producers"][0]).collect()
    assert some["table_name"] in {r["table_name"] for r in found}
    assert all(some["producers"][0] in r["producers"] for r in found)


def test_grouped_running_totals_across_partitions(spark):
    from tessera.operators.windows import grouped_running_totals

    rows = [("a", i, (i * 37) % 11) for i in range(1000)] + [("b", i, 1) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, k int, v int").repartition(5)
    got = {(r["g"], r["k"]): (r["run"], r["rn"]) for r in grouped_running_totals(df, ["g"], [F.col("k").desc()], "v", "run", "rn").collect()}
    for g in ("a", "b"):
        ks = sorted((k for gg, k, _ in rows if gg == g), reverse=True)
        vals = {k: v for gg, k, v in rows if gg == g}
        run = 0
        for i, k in enumerate(ks, start=1):
            run += vals[k]
            assert got[(g, k)] == (run, i)
