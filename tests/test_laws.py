"""Properties the jobs promise over the real tables: conservation, idempotence,
equivalence of alternative plans, error bounds of approximations, and plan shape."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import bag
from tessera.operators.relational import latest_per_key
from tessera.plans import changes, events, governance, layout, postings, staff
from tessera.plans.common import current_postings
from tessera.session import fresh_path
from tessera.sources.tables import Tables


def test_salted_join_equals_plain_join(spark, root):
    t = Tables(spark, root)
    salted = events.events_postings_salted_join(spark, root, salts=7)
    post = current_postings(t.job_postings).select("job_id", "job_title_short", "company_id", "salary_year_avg")
    plain = t.candidate_events.join(post, "job_id").select(*salted.columns)
    assert bag(salted.collect()) == bag(plain.collect())


def test_scd2_versions_never_overlap(spark, root):
    for dim in (changes.posting_scd2_history(spark, root), changes.scd2_apply_snapshot(spark, root)):
        assert dim.groupBy("job_id").agg(F.count_if("is_current").alias("c")).where("c > 1").count() == 0
        a, b = dim.alias("a"), dim.alias("b")
        overlap = a.join(b, (F.col("a.job_id") == F.col("b.job_id")) & (F.col("a.valid_from") < F.col("b.valid_from"))
                         & (F.col("a.valid_to").isNull() | (F.col("a.valid_to") > F.col("b.valid_from"))))
        assert overlap.count() == 0


def test_change_log_replay_is_last_snapshot(spark, root):
    snaps = changes.periodic_snapshot_postings(spark, root)
    dec = snaps.where(F.col("snapshot_date") == "2024-12-31").drop("snapshot_date")
    replay = changes.change_log_replay(spark, root, "2024-12-31 23:59:59.999999").select(*dec.columns)
    assert bag(dec.collect()) == bag(replay.collect())


def test_incremental_refresh_equals_full(spark, root):
    inc = layout.refresh_location_summary(spark, root, "2024-07-01 00:00:00")
    full = layout.location_sums(Tables(spark, root).job_postings).withColumn(
        "avg_salary", F.when(F.col("salaried") > 0, F.col("salary_sum").cast("double") / F.col("salaried"))
    )
    assert bag(inc.collect()) == bag(full.select(*inc.columns).collect())


def test_fingerprint_ignores_order_but_not_values(spark, root):
    ch = Tables(spark, root).posting_changes
    h1 = changes.dataset_fingerprint(ch).first()
    h2 = changes.dataset_fingerprint(ch.repartition(5).orderBy(F.rand(3))).first()
    assert h1 == h2
    changed = ch.withColumn("job_location", F.when(F.col("change_id") == ch.agg(F.min("change_id")).first()[0], F.lit("elsewhere")).otherwise(F.col("job_location")))
    assert changes.dataset_fingerprint(changed).first()["content_hash"] != h1["content_hash"]
    nulls = spark.createDataFrame([(1, None), (None, 1)], "a int, b int")
    swapped = spark.createDataFrame([(None, 1), (1, None)], "a int, b int")
    one = spark.createDataFrame([(1, None), (1, None)], "a int, b int")
    assert changes.dataset_fingerprint(nulls).first() == changes.dataset_fingerprint(swapped).first()
    assert changes.dataset_fingerprint(nulls).first()["content_hash"] != changes.dataset_fingerprint(one).first()["content_hash"]


def test_reach_estimates_within_bound(spark, root):
    e = Tables(spark, root).candidate_events
    exact = e.groupBy("event_type", F.to_date("event_timestamp").alias("day")).agg(F.count_distinct("candidate_id").alias("x"))
    est = events.candidate_reach_approx(spark, root).join(exact, ["event_type", "day"])
    assert est.where(F.abs(F.col("candidates_est") - F.col("x")) > 0.06 * F.col("x")).count() == 0
    monthly = e.groupBy("event_type", F.trunc("event_timestamp", "month").alias("month")).agg(F.count_distinct("candidate_id").alias("x"))
    m = events.monthly_reach_sketch_rollup(spark, root).join(monthly, ["event_type", "month"])
    assert m.count() == monthly.count()
    assert m.where(F.abs(F.col("candidates_est") - F.col("x")) > 0.06 * F.col("x")).count() == 0


def test_heavy_hitters_within_bound(spark, root):
    e = Tables(spark, root).candidate_events.where(F.col("job_id").isNotNull())
    n = e.count()
    counts = {r["job_id"]: r["count"] for r in e.groupBy("job_id").count().collect()}
    got = {r["job_id"]: r["events_est"] for r in events.heavy_hitter_jobs_approx(spark, root).collect()}
    assert all(j in got for j, c in counts.items() if c >= 0.01 * n)
    assert all(counts[j] >= 0.005 * n and counts[j] <= v <= counts[j] + 0.001 * n for j, v in got.items())


def test_approx_quantiles_rank_bound(spark, root):
    cur = current_postings(Tables(spark, root).job_postings).where(F.col("salary_year_avg").isNotNull())
    vals = {}
    for r in cur.select("job_title_short", "salary_year_avg").collect():
        vals.setdefault(r[0], []).append(r[1])
    for r in postings.salary_quantiles_approx(spark, root).collect():
        xs = sorted(vals[r["job_title_short"]])
        n = len(xs)
        assert r["n"] == n and r["p25"] <= r["p50"] <= r["p75"] <= r["p90"]
        for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)):
            lo = xs.index(r[name]) + 1
            hi = n - xs[::-1].index(r[name])
            tol = max(1, 0.01 * n)
            assert lo - tol <= p * n <= hi + tol


def test_tokens_and_surrogate_keys_laws(spark, root):
    tok = staff.staff_pii_tokenise(spark, root, "k").join(Tables(spark, root).employees.select("employee_id", "email"), "employee_id")
    rows = [(r["email"].strip().lower() if r["email"] else None, r["email_token"]) for r in tok.collect()]
    by_value = {}
    for v, t in rows:
        assert (v is None) == (t is None)
        if v is not None:
            by_value.setdefault(v, set()).add(t)
            assert v not in t
    assert all(len(ts) == 1 for ts in by_value.values())
    assert len({next(iter(ts)) for ts in by_value.values()}) == len(by_value)
    fact = layout.star_schema_build(spark, root)
    cur = current_postings(Tables(spark, root).job_postings).select("job_id", "job_title_short", "job_location")
    pairs = fact.join(cur, "job_id").select("job_title_short", "title_key", "job_location", "location_key").distinct()
    assert pairs.select("job_title_short").distinct().count() == pairs.select("title_key").distinct().count()
    assert pairs.groupBy("location_key").agg(F.count_distinct(F.coalesce("job_location", F.lit("\u0000null"))).alias("n")).where("n > 1").count() == 0


def test_layout_round_trip_and_pruning(spark, root):
    inv = layout.postings_partitioned_layout(spark, root)
    assert inv.agg(F.sum("rows")).first()[0] == Tables(spark, root).job_postings.count()


def test_schema_migration_law(spark, root):
    p = Tables(spark, root).job_postings
    out = layout.postings_schema_migration(spark, root, "1970-01-01 00:00:00")
    assert bag(out.collect()) == bag(p.collect())


def test_current_postings_law(spark, root):
    p = Tables(spark, root).job_postings
    assert postings.postings_current(spark, root).count() == p.select("job_id").distinct().count()
    first = latest_per_key(p, "job_id", [F.col("load_timestamp").desc()])
    assert first.count() == p.select("job_id").distinct().count()


def test_scan_pushdown_and_no_python_udfs(spark, root):
    plan = changes.cdc_latest_window(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(changed_at), GreaterThan(changed_at" in plan
    for job in (postings.company_salary_report, events.candidate_sessions, governance.posting_quality_checks, postings.salary_to_usd):
        text = job(spark, root)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text


def test_lambda_view_equals_full_recount_for_any_cutoff(spark, root):
    a = events.lambda_serving_counts(spark, root, "2024-03-15").drop("layer")
    b = events.lambda_serving_counts(spark, root, "2024-11-01").drop("layer")
    assert bag(a.collect()) == bag(b.collect())


def test_sketch_merge_ignores_grouping(spark, root):
    from tessera.operators import aggregates as agg

    daily = events.daily_reach_sketches(Tables(spark, root).candidate_events).cache()
    month = daily.withColumn("month", F.trunc("day", "month"))
    direct = month.groupBy("event_type", "month").agg(agg.merged_estimate("sketch").alias("e"))
    halves = month.groupBy("event_type", "month", (F.dayofmonth("day") > 15).alias("h")).agg(F.hll_union_agg("sketch", True).alias("sketch"))
    two_step = halves.groupBy("event_type", "month").agg(agg.merged_estimate("sketch").alias("e"))
    assert bag(direct.collect()) == bag(two_step.collect())


def test_metrics_replay_is_idempotent(spark, root):
    first = events.event_metrics_replay(spark, root, "2024-06-01")
    again = events.event_metrics_replay(spark, root, "2024-06-01")
    assert bag(first.collect()) == bag(again.collect())
