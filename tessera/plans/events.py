"""Jobs over the candidate clickstream (``candidate_events``) and feature store.

The event table is the largest one and one posting draws about a tenth of
it, so per-posting work is either pre-aggregated before any shuffle on
job_id or spread with salts; windows are partitioned by candidate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import aggregates as agg
from tessera.operators import events as ev
from tessera.operators.joins import salted_join
from tessera.plans.changes import SCD2_CTE, scd2_history
from tessera.plans.common import current_postings, distinct_events
from tessera.session import fresh_path
from tessera.sources.files import write_report
from tessera.sources.tables import Tables

FEATURES = ("views_7d", "apply_rate_7d", "salary_zscore", "company_rating")

UTC_DAY = "CAST(timezone('UTC', event_timestamp) AS DATE)"
DISTINCT_EVENTS_CTE = "ev AS (SELECT DISTINCT ON (event_id) * FROM candidate_events)"


def _events(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).candidate_events


def candidate_reach_approx(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct candidates and exact distinct events per event type and day.

    The estimate is a DataSketches HLL: it keeps exact coupon lists while a
    group is small and about 1% relative error (lg_k = 14) once large, with a
    fixed-size, mergeable state per group.
    """
    e = _events(spark, root)
    day = F.to_date("event_timestamp").alias("day")
    reach = e.groupBy("event_type", day).agg(F.hll_sketch_estimate(agg.sketch("candidate_id", lg_k)).cast("double").alias("candidates_est"))
    # apart from the sketches, which would otherwise be kept per event to count distinct events
    exact = e.select("event_type", day, "event_id").distinct().groupBy("event_type", "day").agg(F.count(F.lit(1)).alias("events"))
    return reach.join(exact, ["event_type", "day"])


def daily_reach_sketches(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """One mergeable HLL sketch of candidates per (event_type, day)."""
    return events.groupBy("event_type", F.to_date("event_timestamp").alias("day")).agg(
        agg.sketch("candidate_id", lg_k).alias("sketch")
    )


def monthly_reach_sketch_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Monthly distinct candidates answered only from stored daily sketches.

    The daily summaries are written once (a new day adds rows, it never
    rewrites a month); months are the union of their days' sketches.
    """
    path = fresh_path(spark, "monthly_reach_sketch_rollup", "daily_sketches")
    daily_reach_sketches(_events(spark, root)).write.parquet(path)
    stored = spark.read.parquet(path)
    return stored.groupBy("event_type", F.trunc("day", "month").alias("month")).agg(agg.merged_estimate("sketch").alias("candidates_est"))


def key_counts(spark: SparkSession, events: DataFrame, key: str, job: str) -> DataFrame:
    """Rows per key value (NULL included as its own row), combined map-side and stored once,
    so totals, medians and top keys are read from one row per key instead of rescanning events."""
    path = fresh_path(spark, job, "key_counts")
    events.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return spark.read.parquet(path)


def heavy_hitter_jobs_approx(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Postings with at least ``share`` of all posting events.

    Counts are combined map-side and stored once (one row per posting); the
    reported count is exact, which satisfies the estimate bounds.
    """
    counts = key_counts(spark, _events(spark, root), "job_id", "heavy_hitter_jobs_approx").where(F.col("job_id").isNotNull())
    total = counts.agg(F.sum("rows").alias("_n"))
    hot = counts.join(F.broadcast(total), how="inner").where(F.col("rows") >= F.col("_n") * share)
    return hot.select("job_id", F.col("rows").alias("events_est"))


HEAVY_HITTER_JOBS_APPROX_SQL = """WITH c AS (SELECT job_id, count(*) AS events_est FROM candidate_events WHERE job_id IS NOT NULL GROUP BY 1)
SELECT job_id, events_est FROM c WHERE events_est >= 0.01 * (SELECT count(*) FROM candidate_events WHERE job_id IS NOT NULL)"""


def daily_metrics(events: DataFrame) -> DataFrame:
    """Corrected daily metrics: each event once, rows without a posting ignored."""
    e = distinct_events(events.where(F.col("job_id").isNotNull()))
    return e.groupBy(F.to_date("event_timestamp").alias("day"), "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("candidate_id").alias("candidates")
    )


def event_metrics_replay(spark: SparkSession, root: str, since: str = "2024-07-01") -> DataFrame:
    """Replay the log from ``since`` with corrected logic and replace those days in the metrics table.

    The stored table first holds the old counts (copies counted); the replay
    keeps stored days before ``since`` and replaces the rest.  The merged
    table goes to a new location, so rerunning gives the same table.
    """
    e = _events(spark, root)
    old = e.groupBy(F.to_date("event_timestamp").alias("day"), "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("candidate_id").alias("candidates")
    )
    stored = fresh_path(spark, "event_metrics_replay", "metrics_v1")
    old.write.parquet(stored)
    replayed = daily_metrics(e.where(F.col("event_timestamp") >= F.lit(since).cast("timestamp")))
    kept = spark.read.parquet(stored).where(F.col("day") < F.lit(since).cast("date"))
    merged = fresh_path(spark, "event_metrics_replay", "metrics_v2")
    # a daily summary is small: one file per day partition
    kept.unionByName(replayed).repartition("day").write.partitionBy("day").parquet(merged)
    out = spark.read.parquet(merged).where(F.col("day") >= F.lit(since).cast("date"))
    return out.select("day", "event_type", "events", "candidates")


EVENT_METRICS_REPLAY_SQL = f"""WITH {DISTINCT_EVENTS_CTE}
SELECT {UTC_DAY} AS day, event_type, count(*) AS events, count(DISTINCT candidate_id) AS candidates
FROM ev WHERE job_id IS NOT NULL AND {UTC_DAY} >= DATE '2024-07-01' GROUP BY ALL"""


def lambda_serving_counts(spark: SparkSession, root: str, cutoff: str = "2024-07-01") -> DataFrame:
    """Daily applications served from a batch layer before ``cutoff`` and a speed layer from it on."""
    apps = distinct_events(_events(spark, root).where((F.col("event_type") == "apply") & F.col("job_id").isNotNull()))
    day = F.to_date("event_timestamp")
    cut = F.lit(cutoff).cast("date")
    batch = apps.where(day < cut).groupBy("job_id", day.alias("day")).agg(F.count(F.lit(1)).alias("applications"))
    speed = apps.where(day >= cut).groupBy("job_id", day.alias("day")).agg(F.count(F.lit(1)).alias("applications"))
    view = batch.withColumn("layer", F.lit("batch")).unionByName(speed.withColumn("layer", F.lit("speed")))
    return view


LAMBDA_SERVING_COUNTS_SQL = f"""WITH {DISTINCT_EVENTS_CTE}
SELECT job_id, {UTC_DAY} AS day, count(*) AS applications,
       CASE WHEN {UTC_DAY} < DATE '2024-07-01' THEN 'batch' ELSE 'speed' END AS layer
FROM ev WHERE event_type = 'apply' AND job_id IS NOT NULL GROUP BY ALL"""


def candidate_strict_funnel(spark: SparkSession, root: str, steps: Sequence[str] = ("view", "apply", "interview")) -> DataFrame:
    """Per posting, candidates reaching view, then apply, then interview at strictly later times."""
    e = _events(spark, root).where(F.col("job_id").isNotNull())
    pairs = ev.strict_funnel(e, ["candidate_id", "job_id"], "event_timestamp", "event_type", steps)
    out = pairs.groupBy("job_id").agg(
        F.count_if(F.col("step1") == 1).alias("viewed"), F.count_if(F.col("step2") == 1).alias("applied"),
        F.count_if(F.col("step3") == 1).alias("interviewed"),
    )
    return out.where(F.col("viewed") > 0)


CANDIDATE_STRICT_FUNNEL_SQL = """WITH e AS (SELECT DISTINCT candidate_id, job_id, event_type, event_timestamp FROM candidate_events WHERE job_id IS NOT NULL),
v AS (SELECT candidate_id, job_id, min(event_timestamp) AS t1 FROM e WHERE event_type = 'view' GROUP BY ALL),
a AS (SELECT v.candidate_id, v.job_id, min(e.event_timestamp) AS t2 FROM v JOIN e USING (candidate_id, job_id)
      WHERE e.event_type = 'apply' AND e.event_timestamp > v.t1 GROUP BY ALL),
i AS (SELECT a.candidate_id, a.job_id FROM a JOIN e USING (candidate_id, job_id)
      WHERE e.event_type = 'interview' AND e.event_timestamp > a.t2 GROUP BY ALL)
SELECT v.job_id, count(*) AS viewed, count(a.candidate_id) AS applied, count(i.candidate_id) AS interviewed
FROM v LEFT JOIN a USING (candidate_id, job_id) LEFT JOIN i USING (candidate_id, job_id) GROUP BY v.job_id"""


def candidate_sessions(spark: SparkSession, root: str, gap_seconds: int = 3600) -> DataFrame:
    """Sessions per candidate with a one-hour inactivity gap, summarised.

    Sessions are numbered per (candidate, day) and stitched across day edges,
    so a candidate with a large share of all events is split by day.
    """
    e = distinct_events(_events(spark, root))
    s = ev.sessionise_split(e, ["candidate_id"], "event_timestamp", gap_seconds, ["event_id"])
    out = s.groupBy("candidate_id", "session_no").agg(
        F.min("event_timestamp").alias("session_start"), F.max("event_timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("events"), F.count_distinct("job_id").alias("distinct_jobs"),
    )
    span = F.floor((F.unix_micros("session_end") - F.unix_micros("session_start")) / 1_000_000).cast("bigint")
    return out.withColumn("span_seconds", span)


CANDIDATE_SESSIONS_SQL = f"""WITH {DISTINCT_EVENTS_CTE},
f AS (SELECT *, CASE WHEN lag(event_timestamp) OVER w IS NULL
        OR epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER w) > 3600000000 THEN 1 ELSE 0 END AS st
      FROM ev WINDOW w AS (PARTITION BY candidate_id ORDER BY event_timestamp, event_id)),
s AS (SELECT *, CAST(sum(st) OVER (PARTITION BY candidate_id ORDER BY event_timestamp, event_id ROWS UNBOUNDED PRECEDING) AS INTEGER) AS session_no FROM f)
SELECT candidate_id, session_no, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       count(*) AS events, count(DISTINCT job_id) AS distinct_jobs,
       CAST((epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp))) // 1000000 AS BIGINT) AS span_seconds
FROM s GROUP BY candidate_id, session_no"""


def candidate_monthly_cohorts(spark: SparkSession, root: str, horizon: int = 6) -> DataFrame:
    """Share of each first-activity month cohort active again 0..horizon months later."""
    return ev.cohort_retention(_events(spark, root), "candidate_id", "event_timestamp", horizon)


CANDIDATE_MONTHLY_COHORTS_SQL = """WITH m AS (SELECT DISTINCT candidate_id, CAST(date_trunc('month', timezone('UTC', event_timestamp)) AS DATE) AS m FROM candidate_events),
f AS (SELECT candidate_id, min(m) AS cohort_month FROM m GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1),
a AS (SELECT f.cohort_month, CAST(datediff('month', f.cohort_month, m.m) AS INTEGER) AS months_since, count(*) AS active
      FROM m JOIN f USING (candidate_id) GROUP BY ALL),
g AS (SELECT cohort_month, cohort_size, CAST(unnest(range(0, 7)) AS INTEGER) AS months_since FROM sz)
SELECT g.cohort_month, g.months_since, g.cohort_size, CAST(coalesce(a.active, 0) AS BIGINT) AS active,
       CAST(CAST((20000 * coalesce(a.active, 0) + g.cohort_size) // (2 * g.cohort_size) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS retention_pct
FROM g LEFT JOIN a USING (cohort_month, months_since)"""


def next_day_return_rate(spark: SparkSession, root: str) -> DataFrame:
    """Fraction of candidates active on the day after their first active day."""
    e = _events(spark, root).select("candidate_id", F.to_date("event_timestamp").alias("day"))
    return ev.next_day_retention(e, "candidate_id", "day")


NEXT_DAY_RETURN_RATE_SQL = f"""WITH d AS (SELECT DISTINCT candidate_id, {UTC_DAY} AS day FROM candidate_events),
f AS (SELECT candidate_id, min(day) AS first FROM d GROUP BY 1),
r AS (SELECT DISTINCT f.candidate_id FROM f JOIN d ON d.candidate_id = f.candidate_id AND d.day = f.first + 1)
SELECT count(*) AS candidates, count(r.candidate_id) AS returned,
       CAST(CAST((200 * count(r.candidate_id) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(3,2)) AS fraction
FROM f LEFT JOIN r USING (candidate_id)"""


def candidate_active_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive active days per candidate, with length and event count.

    Events are deduplicated by event id and counted per (candidate, day) with
    map-side combine, so the island window sees one row per active day.
    """
    e = distinct_events(_events(spark, root))
    daily = e.groupBy("candidate_id", F.to_date("event_timestamp").alias("day")).agg(F.count(F.lit(1)).alias("_n"))
    out = ev.islands(daily, ["candidate_id"], "day", "_n")
    return out.select(
        "candidate_id", F.col("island_start").alias("streak_start"), F.col("island_end").alias("streak_end"), "days",
        F.col("rows").cast("bigint").alias("events"),
    )


CANDIDATE_ACTIVE_STREAKS_SQL = f"""WITH {DISTINCT_EVENTS_CTE},
d AS (SELECT candidate_id, {UTC_DAY} AS d, count(*) AS n FROM ev GROUP BY ALL),
g AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY candidate_id ORDER BY d) AS INTEGER) AS grp FROM d)
SELECT candidate_id, min(d) AS streak_start, max(d) AS streak_end, CAST(max(d) - min(d) + 1 AS INTEGER) AS days,
       CAST(sum(n) AS BIGINT) AS events FROM g GROUP BY candidate_id, grp"""


MILESTONES = {"first_view": "view", "first_apply": "apply", "first_interview": "interview", "first_offer": "offer", "hire_date": "hire"}


def application_milestones(spark: SparkSession, root: str) -> DataFrame:
    """Accumulating snapshot per (candidate, posting): milestone dates and the lags between them.

    The snapshot is written as a table and the median days to hire is
    reported from it.
    """
    e = _events(spark, root).where(F.col("job_id").isNotNull())
    day = F.to_date("event_timestamp")
    out = e.groupBy("candidate_id", "job_id").agg(
        *[F.min(F.when(F.col("event_type") == t, day)).alias(n) for n, t in MILESTONES.items()],
        F.max(F.col("event_type") == "withdraw").alias("withdrawn"),
    )
    snapshot = out.select(
        "candidate_id", "job_id", *MILESTONES,
        F.datediff("first_apply", "first_view").cast("int").alias("days_to_apply"),
        F.datediff("hire_date", "first_apply").cast("int").alias("days_to_hire"), "withdrawn",
    )
    path = fresh_path(spark, "application_milestones", "snapshot")
    snapshot.write.parquet(path)
    stored = spark.read.parquet(path)
    write_report(spark, "application_milestones", "median_days_to_hire", median_days_to_hire(stored))
    return stored


def median_days_to_hire(milestones: DataFrame) -> DataFrame:
    """The reported median lag from first application to hire."""
    return agg.exact_quantiles(milestones, [], "days_to_hire", {"median_days_to_hire": (0.5, "cont")}).select("median_days_to_hire")


APPLICATION_MILESTONES_SQL = f"""SELECT candidate_id, job_id,
  {", ".join(f"min({UTC_DAY}) FILTER (WHERE event_type = '{t}') AS {n}" for n, t in MILESTONES.items())},
  CAST(min({UTC_DAY}) FILTER (WHERE event_type = 'apply') - min({UTC_DAY}) FILTER (WHERE event_type = 'view') AS INTEGER) AS days_to_apply,
  CAST(min({UTC_DAY}) FILTER (WHERE event_type = 'hire') - min({UTC_DAY}) FILTER (WHERE event_type = 'apply') AS INTEGER) AS days_to_hire,
  bool_or(event_type = 'withdraw') AS withdrawn
FROM candidate_events WHERE job_id IS NOT NULL GROUP BY candidate_id, job_id"""


def job_audience_exact(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct candidates and events per posting and month."""
    e = distinct_events(_events(spark, root).where(F.col("job_id").isNotNull()))
    return e.groupBy("job_id", F.trunc("event_timestamp", "month").alias("month")).agg(
        F.count_distinct("candidate_id").alias("candidates"), F.count(F.lit(1)).alias("events")
    )


JOB_AUDIENCE_EXACT_SQL = """SELECT job_id, CAST(date_trunc('month', timezone('UTC', event_timestamp)) AS DATE) AS month,
  count(DISTINCT candidate_id) AS candidates, count(DISTINCT event_id) AS events
FROM candidate_events WHERE job_id IS NOT NULL GROUP BY ALL"""


def first_device_per_candidate(spark: SparkSession, root: str) -> DataFrame:
    """The device or devices of each candidate's first event (NULL is a device of its own).

    A device belongs to the answer exactly when its own earliest event is the
    candidate's earliest event, so events are first reduced to one row per
    (candidate, device) with map-side combine; the window then sees only a
    candidate's handful of devices.
    """
    e = _events(spark, root)
    per_device = e.groupBy("candidate_id", "device").agg(F.min("event_timestamp").alias("first_seen"))
    first = F.min("first_seen").over(Window.partitionBy("candidate_id"))
    return per_device.withColumn("_first", first).where(F.col("first_seen") == F.col("_first")).drop("_first")


FIRST_DEVICE_PER_CANDIDATE_SQL = """SELECT DISTINCT candidate_id, device, event_timestamp AS first_seen FROM candidate_events
QUALIFY rank() OVER (PARTITION BY candidate_id ORDER BY event_timestamp) = 1"""


def apply_features_asof(spark: SparkSession, root: str, features: Sequence[str] = FEATURES) -> DataFrame:
    """Point-in-time feature values per application, NULL when the latest known value has expired.

    Feature rows become validity intervals that end where the next value of the
    posting's feature begins, so each application meets one row per feature; the
    hot posting is split by AQE's skew join.
    """
    t = Tables(spark, root)
    apps = distinct_events(t.candidate_events.where((F.col("event_type") == "apply") & F.col("job_id").isNotNull())).select(
        "event_id", "job_id", "event_timestamp"
    )
    feats = t.job_features.where(F.col("feature_name").isin(list(features))).select(
        F.col("job_id").alias("_job"), "feature_name", "feature_value", "feature_computed_at", "feature_valid_from", "feature_ttl_hours"
    )
    order = Window.partitionBy("_job", "feature_name").orderBy("feature_valid_from", "feature_computed_at", "feature_value")
    ended = feats.withColumn("_next", F.lead("feature_valid_from").over(order)).where("_next IS NULL OR _next > feature_valid_from")
    at = F.col("event_timestamp")
    known = (F.col("job_id") == F.col("_job")) & (F.col("feature_valid_from") <= at) & (F.col("_next").isNull() | (at < F.col("_next")))
    live = F.unix_micros(at) < F.unix_micros("feature_computed_at") + F.col("feature_ttl_hours").cast("bigint") * 3_600_000_000
    best = apps.join(ended, known).select("event_id", "feature_name", F.when(live, F.col("feature_value")).alias("_v"))
    wide = best.groupBy("event_id").pivot("feature_name", list(features)).agg(F.first("_v"))
    out = apps.join(wide, "event_id", "left")
    return out.select("event_id", "job_id", "event_timestamp", *[F.col(f).cast("double").alias(f) for f in features])


APPLY_FEATURES_ASOF_SQL = """WITH a AS (SELECT DISTINCT event_id, job_id, event_timestamp FROM candidate_events WHERE event_type = 'apply' AND job_id IS NOT NULL),
c AS (SELECT a.event_id, f.feature_name,
        CASE WHEN epoch_us(a.event_timestamp) < epoch_us(f.feature_computed_at) + CAST(f.feature_ttl_hours AS BIGINT) * 3600000000
             THEN f.feature_value END AS v
      FROM a JOIN job_features f ON f.job_id = a.job_id AND f.feature_valid_from <= a.event_timestamp
      QUALIFY row_number() OVER (PARTITION BY a.event_id, f.feature_name
              ORDER BY f.feature_valid_from DESC, f.feature_computed_at DESC, f.feature_value DESC) = 1)
SELECT a.event_id, a.job_id, a.event_timestamp,
  max(v) FILTER (WHERE feature_name = 'views_7d') AS views_7d, max(v) FILTER (WHERE feature_name = 'apply_rate_7d') AS apply_rate_7d,
  max(v) FILTER (WHERE feature_name = 'salary_zscore') AS salary_zscore, max(v) FILTER (WHERE feature_name = 'company_rating') AS company_rating
FROM a LEFT JOIN c USING (event_id) GROUP BY a.event_id, a.job_id, a.event_timestamp"""


def events_postings_salted_join(spark: SparkSession, root: str, salts: int = 16) -> DataFrame:
    """Every event enriched with its current posting; hot postings are spread over salts."""
    t = Tables(spark, root)
    post = current_postings(t.job_postings).select("job_id", "job_title_short", "company_id", "salary_year_avg")
    e = t.candidate_events.select("event_id", "candidate_id", "job_id", "event_type", "event_timestamp", "stream_partition", "stream_offset")
    out = salted_join(e.where(F.col("job_id").isNotNull()), post, "job_id", ["event_id", "stream_partition", "stream_offset"], salts)
    return out.select("event_id", "candidate_id", "job_id", "event_type", "event_timestamp", "job_title_short", "company_id", "salary_year_avg")


EVENTS_POSTINGS_SALTED_JOIN_SQL = """WITH cur AS (SELECT * FROM job_postings QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY load_timestamp DESC) = 1)
SELECT e.event_id, e.candidate_id, e.job_id, e.event_type, e.event_timestamp, c.job_title_short, c.company_id, c.salary_year_avg
FROM candidate_events e JOIN cur c ON c.job_id = e.job_id"""


EVENT_COLUMNS = ["event_id", "candidate_id", "job_id", "event_type", "event_timestamp", "received_at"]


def insert_new(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``INSERT ... ON CONFLICT DO NOTHING``: batch rows with new keys, deduplicated, appended."""
    fresh = batch.join(target.select(*keys), list(keys), "left_anti").dropDuplicates(list(keys))
    return target.unionByName(fresh)


def insert_new_events(spark: SparkSession, root: str, cutoff: str = "2024-07-01 00:00:00") -> DataFrame:
    """Idempotent append of an overlapping event batch into the stored event table."""
    e = _events(spark, root).select(*EVENT_COLUMNS)
    cut = F.lit(cutoff).cast("timestamp")
    first = fresh_path(spark, "insert_new_events", "target_v1")
    distinct_events(e.where(F.col("received_at") < cut)).write.parquet(first)
    target = spark.read.parquet(first)
    batch = e.where(F.col("received_at") >= cut - F.expr("INTERVAL 1 HOUR"))
    second = fresh_path(spark, "insert_new_events", "target_v2")
    insert_new(target, batch, ["event_id"]).write.parquet(second)
    return spark.read.parquet(second)


INSERT_NEW_EVENTS_SQL = f"SELECT DISTINCT ON (event_id) {', '.join(EVENT_COLUMNS)} FROM candidate_events"


def backfill_event_days(spark: SparkSession, root: str, start: str = "2024-03-01", end: str = "2024-03-08") -> DataFrame:
    """Replace the days ``[start, end)`` of a stored daily summary with recomputed rows.

    The summary is partitioned by day.  The backfill overwrites exactly the
    range's partitions (dynamic partition overwrite) and removes range
    partitions that no longer have rows; partitions outside are untouched.
    """
    e = _events(spark, root)
    day = F.to_date("event_timestamp")
    path = fresh_path(spark, "backfill_event_days", "summary")
    summary = e.groupBy(day.alias("event_date"), "event_type").agg(F.count(F.lit(1)).alias("events"))
    summary.repartition("event_date").write.partitionBy("event_date").parquet(path)
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    fresh = distinct_events(e.where((day >= lo) & (day < hi))).groupBy(day.alias("event_date"), "event_type").agg(
        F.count(F.lit(1)).alias("events")
    ).cache()
    fresh.repartition("event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(path)
    _drop_empty_range_partitions(spark, path, "event_date", start, end, fresh)
    return spark.read.parquet(path).select("event_date", "event_type", "events")


def _drop_empty_range_partitions(spark: SparkSession, path: str, col: str, start: str, end: str, fresh: DataFrame) -> None:
    """Delete partitions of [start, end) that this run wrote earlier and that the backfill left without rows."""
    import datetime as dt

    kept = {r[0] for r in fresh.select(col).distinct().collect()}
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    day, stop = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    while day < stop:
        if day not in kept:
            part = jvm.org.apache.hadoop.fs.Path(f"{path}/{col}={day.isoformat()}")
            if fs.exists(part):
                fs.delete(part, True)
        day += dt.timedelta(days=1)


BACKFILL_EVENT_DAYS_SQL = f"""WITH {DISTINCT_EVENTS_CTE},
old AS (SELECT {UTC_DAY} AS event_date, event_type, count(*) AS events FROM candidate_events GROUP BY ALL),
new AS (SELECT {UTC_DAY} AS event_date, event_type, count(*) AS events FROM ev
        WHERE {UTC_DAY} >= DATE '2024-03-01' AND {UTC_DAY} < DATE '2024-03-08' GROUP BY ALL)
SELECT * FROM old WHERE event_date < DATE '2024-03-01' OR event_date >= DATE '2024-03-08'
UNION ALL SELECT * FROM new"""


def dev_sample_subset(
    spark: SparkSession, root: str, as_of: str = "2024-07-01 00:00:00", days: int = 7, cap: int = 10000
) -> DataFrame:
    """A recent, size-capped copy of the event table written to a development location.

    The cap is the feature (a bounded dev copy); it is a distributed top-k.
    """
    e = _events(spark, root).select(*EVENT_COLUMNS)
    hi = F.lit(as_of).cast("timestamp")
    recent = distinct_events(e.where((F.col("event_timestamp") >= hi - F.expr(f"INTERVAL {int(days)} DAYS")) & (F.col("event_timestamp") < hi)))
    subset = recent.orderBy(F.col("event_timestamp").desc(), F.col("event_id").desc()).limit(cap)
    path = fresh_path(spark, "dev_sample_subset", "dev_events")
    subset.write.parquet(path)
    return spark.read.parquet(path)


DEV_SAMPLE_SUBSET_SQL = f"""WITH {DISTINCT_EVENTS_CTE}
SELECT {', '.join(EVENT_COLUMNS)} FROM ev
WHERE event_timestamp >= TIMESTAMPTZ '2024-06-24 00:00:00+00' AND event_timestamp < TIMESTAMPTZ '2024-07-01 00:00:00+00'
ORDER BY event_timestamp DESC, event_id DESC LIMIT 10000"""


def key_skew_report(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Heaviest join keys of the event table against the median key (one scan of the events)."""
    all_counts = key_counts(spark, _events(spark, root), "job_id", "key_skew_report")
    counts = all_counts.where(F.col("job_id").isNotNull())
    med = agg.exact_quantiles(counts, [], "rows", {"_med": (0.5, "cont")}).select("_med")
    stats = med.join(F.broadcast(all_counts.agg(F.sum("rows").alias("_total"))), how="inner")
    top = counts.orderBy(F.col("rows").desc(), "job_id").limit(k)
    return top.join(F.broadcast(stats), how="inner").select(
        "job_id", "rows", (F.col("rows") / F.col("_total")).alias("share"), (F.col("rows") / F.col("_med")).alias("ratio_to_median")
    )


KEY_SKEW_REPORT_SQL = """WITH c AS (SELECT job_id, count(*) AS rows FROM candidate_events WHERE job_id IS NOT NULL GROUP BY 1),
s AS (SELECT quantile_cont(CAST(rows AS DOUBLE), 0.5) AS med FROM c)
SELECT job_id, rows, rows / (SELECT count(*) FROM candidate_events) AS share, rows / s.med AS ratio_to_median
FROM c, s ORDER BY rows DESC, job_id LIMIT 10"""


def daily_volume_drift(spark: SparkSession, root: str) -> DataFrame:
    """Daily volume drop and median-delay shift against the day before and the week before."""
    e = _events(spark, root)
    delay = (F.unix_micros("received_at") - F.unix_micros("event_timestamp")) / F.lit(1_000_000.0)
    d = e.select(F.to_date("received_at").alias("day"), delay.alias("_d"))
    daily = agg.exact_quantiles(d, ["day"], "_d", {"median_delay_s": (0.5, "cont"), "p95_delay_s": (0.95, "disc")})
    daily = daily.withColumnRenamed("n", "events")
    bounds = daily.agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    spine = bounds.select(F.explode(F.sequence("_lo", "_hi")).alias("day"))
    full = spine.join(daily, "day", "left").withColumn("events", F.coalesce("events", F.lit(0)).cast("bigint"))
    prev = full.select(F.date_add("day", 1).alias("day"), F.col("events").alias("_prev"))
    week = full.select(F.date_add("day", 7).alias("day"), F.col("median_delay_s").alias("_wk"))
    out = full.join(prev, "day", "left").join(week, "day", "left")
    return out.select(
        "day", "events", "median_delay_s", F.col("p95_delay_s").cast("double"),
        F.coalesce(F.col("events") < F.col("_prev") * 0.5, F.lit(False)).alias("volume_drop"),
        F.coalesce(F.col("median_delay_s") > F.col("_wk") * 2, F.lit(False)).alias("median_shift"),
    )


DAILY_VOLUME_DRIFT_SQL = """WITH d AS (SELECT CAST(timezone('UTC', received_at) AS DATE) AS day,
        (epoch_us(received_at) - epoch_us(event_timestamp)) / 1000000.0 AS dl FROM candidate_events),
g AS (SELECT day, count(*) AS events, quantile_cont(dl, 0.5) AS median_delay_s,
             CAST(percentile_disc(0.95) WITHIN GROUP (ORDER BY dl) AS DOUBLE) AS p95_delay_s FROM d GROUP BY day),
s AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
f AS (SELECT s.day, CAST(coalesce(g.events, 0) AS BIGINT) AS events, g.median_delay_s, g.p95_delay_s FROM s LEFT JOIN g USING (day))
SELECT f.day, f.events, f.median_delay_s, f.p95_delay_s,
       coalesce(f.events < p.events * 0.5, false) AS volume_drop, coalesce(f.median_delay_s > w.median_delay_s * 2, false) AS median_shift
FROM f LEFT JOIN f p ON p.day = f.day - 1 LEFT JOIN f w ON w.day = f.day - 7"""


DEFAULT_COMMITTED = ((0, 1000), (1, 500))


def offset_lag(events: DataFrame, committed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lag per partition, pending rows): rows past each committed offset, -1 when none is stored.

    The committed table has one row per log partition, so it is broadcast.
    """
    c = F.broadcast(committed)
    joined = events.join(c, "stream_partition", "left").withColumn("committed_offset", F.coalesce("committed_offset", F.lit(-1)).cast("bigint"))
    pending = joined.where(F.col("stream_offset") > F.col("committed_offset"))
    lag = joined.groupBy("stream_partition", "committed_offset").agg(
        F.max("stream_offset").alias("latest_offset"), F.count_if(F.col("stream_offset") > F.col("committed_offset")).alias("pending_rows")
    ).withColumn("lag", F.greatest(F.col("latest_offset") - F.col("committed_offset"), F.lit(0)))
    return lag.select("stream_partition", "committed_offset", "latest_offset", "lag", "pending_rows"), pending


def stream_offset_lag(spark: SparkSession, root: str, committed: Sequence[tuple[int, int]] = DEFAULT_COMMITTED) -> DataFrame:
    """Consumer lag per log partition against committed offsets; processing resumes from the
    pending rows only, which are written partitioned by log partition."""
    c = spark.createDataFrame(list(committed), "stream_partition int, committed_offset bigint")
    lag, pending = offset_lag(_events(spark, root), c)
    resumed = fresh_path(spark, "stream_offset_lag", "resumed_rows")
    pending.drop("committed_offset").write.partitionBy("stream_partition").parquet(resumed)
    return lag


STREAM_OFFSET_LAG_SQL = """WITH c AS (SELECT * FROM (VALUES (0, 1000), (1, 500)) t(stream_partition, committed_offset)),
j AS (SELECT e.stream_partition, e.stream_offset, CAST(coalesce(c.committed_offset, -1) AS BIGINT) AS committed_offset
      FROM candidate_events e LEFT JOIN c USING (stream_partition))
SELECT stream_partition, committed_offset, max(stream_offset) AS latest_offset,
       greatest(max(stream_offset) - committed_offset, 0) AS lag, count(*) FILTER (WHERE stream_offset > committed_offset) AS pending_rows
FROM j GROUP BY stream_partition, committed_offset"""


def monthly_closing_feature(spark: SparkSession, root: str, feature: str = "views_7d") -> DataFrame:
    """Semi-additive month-end value per posting, summed across postings per month."""
    f = Tables(spark, root).job_features.where(F.col("feature_name") == feature)
    closing = f.groupBy("job_id", F.trunc("feature_computed_at", "month").alias("month")).agg(
        agg.closing_value("feature_value", "feature_computed_at").alias("_v")
    )
    return closing.groupBy("month").agg(F.count(F.lit(1)).alias("jobs"), F.sum("_v").alias("closing_views"))


MONTHLY_CLOSING_FEATURE_SQL = """WITH c AS (SELECT job_id, CAST(date_trunc('month', timezone('UTC', feature_computed_at)) AS DATE) AS month, feature_value
      FROM job_features WHERE feature_name = 'views_7d'
      QUALIFY row_number() OVER (PARTITION BY job_id, date_trunc('month', timezone('UTC', feature_computed_at))
              ORDER BY feature_computed_at DESC, feature_value DESC) = 1)
SELECT month, count(*) AS jobs, sum(feature_value) AS closing_views FROM c GROUP BY month"""


def most_applied_title(spark: SparkSession, root: str) -> DataFrame:
    """The title (or tied titles) whose current postings received the most applications.

    Applications are counted per posting before the join, so the hot posting
    reaches the join as one row.
    """
    t = Tables(spark, root)
    apps = distinct_events(t.candidate_events.where((F.col("event_type") == "apply") & F.col("job_id").isNotNull()))
    per_job = apps.groupBy("job_id").agg(F.count(F.lit(1)).alias("_n"))
    cur = current_postings(t.job_postings).select("job_id", "job_title_short")
    per_title = per_job.join(cur, "job_id").groupBy("job_title_short").agg(F.sum("_n").alias("applications"))
    best = per_title.agg(F.max("applications").alias("_max"))
    return per_title.join(F.broadcast(best), F.col("applications") == F.col("_max")).select("job_title_short", "applications")


MOST_APPLIED_TITLE_SQL = """WITH cur AS (SELECT * FROM job_postings QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY load_timestamp DESC) = 1),
a AS (SELECT DISTINCT event_id, job_id FROM candidate_events WHERE event_type = 'apply' AND job_id IS NOT NULL),
t AS (SELECT c.job_title_short, count(*) AS applications FROM a JOIN cur c USING (job_id) GROUP BY 1)
SELECT * FROM t WHERE applications = (SELECT max(applications) FROM t)"""


def application_title_moves(spark: SparkSession, root: str) -> DataFrame:
    """Title-to-title moves: for each candidate's application, the title of their next application.

    Built from the event log joined to current postings; the next application
    is found per (candidate, day) and stitched across days.
    """
    t = Tables(spark, root)
    apps = distinct_events(t.candidate_events.where((F.col("event_type") == "apply") & F.col("job_id").isNotNull()))
    titled = apps.join(current_postings(t.job_postings).select("job_id", "job_title_short"), "job_id")
    nxt = ev.next_value_split(titled, ["candidate_id"], "event_timestamp", ["event_id"], "job_title_short", "to_title")
    moves = nxt.select(F.col("job_title_short").alias("from_title"), "to_title")
    return moves.where(F.col("to_title").isNotNull())


def title_progression_ladder(
    spark: SparkSession, root: str, seeds: Sequence[str] = ("Data Analyst",), max_level: int = 3
) -> DataFrame:
    """Where applications lead from a starting title: each title reached at each step of the
    application sequence, with the number of move paths arriving there."""
    from tessera.operators.joins import progression_ladder

    moves = application_title_moves(spark, root)
    out = progression_ladder(spark, moves, "from_title", "to_title", list(seeds), max_level)
    return out.select(F.col("node").alias("job_title_short"), "level", "paths")


def daily_withdrawal_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the share of application events (applies and withdrawals) that are withdrawals."""
    from tessera.operators.relational import rate_by

    e = distinct_events(_events(spark, root).where(F.col("event_type").isin("apply", "withdraw") & F.col("job_id").isNotNull()))
    out = rate_by(e.withColumn("day", F.to_date("event_timestamp")), ["day"], F.col("event_type") == "withdraw", "withdrawal_rate", None)
    return out.select("day", F.col("rows").alias("application_events"), "withdrawal_rate")


DAILY_WITHDRAWAL_RATE_SQL = f"""WITH {DISTINCT_EVENTS_CTE}
SELECT {UTC_DAY} AS day, count(*) AS application_events,
  CAST(count(*) FILTER (WHERE event_type = 'withdraw') AS DOUBLE) / count(*) AS withdrawal_rate
FROM ev WHERE event_type IN ('apply', 'withdraw') AND job_id IS NOT NULL GROUP BY ALL"""


def application_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Applications with their posting and features as they were known then, labelled by whether an interview followed.

    Interviews are reduced to the last one per candidate and posting before they meet the applications.
    """
    t = Tables(spark, root)
    events = t.candidate_events.where("job_id IS NOT NULL")
    apps = distinct_events(events.where("event_type = 'apply'")).select("event_id", "candidate_id", "job_id", "event_timestamp")
    attrs = ["job_location", "job_work_from_home", "salary_year_avg"]
    versions = scd2_history(t.posting_changes).select(F.col("job_id").alias("_job"), "valid_from", "valid_to", *attrs)
    valid = (F.col("valid_from") <= F.col("event_timestamp")) & (F.col("valid_to").isNull() | (F.col("event_timestamp") < F.col("valid_to")))
    known = apps.join(versions, (F.col("job_id") == F.col("_job")) & valid, "left").drop("_job", "valid_from", "valid_to")
    interviews = events.where("event_type = 'interview'").groupBy("candidate_id", "job_id").agg(F.max("event_timestamp").alias("_interview"))
    labelled = known.join(interviews, ["candidate_id", "job_id"], "left").join(apply_features_asof(spark, root).drop("job_id", "event_timestamp"), "event_id")
    interviewed = F.coalesce(F.col("_interview") > F.col("event_timestamp"), F.lit(False))
    return labelled.select("event_id", "candidate_id", "job_id", "event_timestamp", *attrs, *FEATURES, interviewed.alias("interviewed"))


APPLICATION_TRAINING_SET_SQL = f"""WITH ch AS (SELECT * FROM posting_changes), {SCD2_CTE},
feat AS ({APPLY_FEATURES_ASOF_SQL}),
apps AS (SELECT DISTINCT event_id, candidate_id, job_id, event_timestamp FROM candidate_events WHERE event_type = 'apply' AND job_id IS NOT NULL)
SELECT p.event_id, p.candidate_id, p.job_id, p.event_timestamp, v.job_location, v.job_work_from_home, v.salary_year_avg,
  feat.views_7d, feat.apply_rate_7d, feat.salary_zscore, feat.company_rating,
  EXISTS (SELECT 1 FROM candidate_events i WHERE i.event_type = 'interview' AND i.candidate_id = p.candidate_id AND i.job_id = p.job_id
          AND i.event_timestamp > p.event_timestamp) AS interviewed
FROM apps p JOIN feat ON feat.event_id = p.event_id
LEFT JOIN ver v ON v.job_id = p.job_id AND v.valid_from <= p.event_timestamp AND (v.valid_to IS NULL OR p.event_timestamp < v.valid_to)"""
