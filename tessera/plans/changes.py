"""Jobs over the posting change feed (CDC): replay, SCD history, bitemporal
reads, merges, incremental pulls, outbox and fingerprints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import modelling as md
from tessera.operators.relational import latest_per_key
from tessera.plans.common import current_postings
from tessera.session import fresh_path
from tessera.sources.state import JobState
from tessera.sources.tables import Tables

ATTRS = ["job_title_short", "salary_year_avg", "job_location", "job_work_from_home"]
TRACKED = ["job_location", "job_work_from_home", "salary_year_avg"]
ORDER = ["changed_at", "source_lsn"]
CHANGE_COLUMNS = [
    "change_id", "job_id", "operation_type", "changed_at", "effective_date", "job_title_short", "salary_year_avg",
    "job_location", "job_work_from_home", "source_lsn",
]


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).posting_changes


def states(changes: DataFrame) -> DataFrame:
    """Replayed state of each posting after every change."""
    return md.replay_states(changes, "job_id", ORDER, "operation_type", ATTRS)


# DuckDB form of the replay: a life starts at an insert, at an update after a
# delete or opening the feed, and at a delete; attributes carry the last
# non-NULL value within the life.
STATES_CTE = """lg AS (SELECT *, lag(operation_type) OVER (PARTITION BY job_id ORDER BY changed_at, source_lsn) AS prev_op FROM ch),
lf AS (
  SELECT *, sum(CASE WHEN operation_type IN ('I', 'D') OR (operation_type = 'U' AND (prev_op IS NULL OR prev_op = 'D')) THEN 1 ELSE 0 END)
      OVER (PARTITION BY job_id ORDER BY changed_at, source_lsn ROWS UNBOUNDED PRECEDING) AS life
  FROM lg
),
st AS (
  SELECT change_id, job_id, operation_type, changed_at, effective_date, source_lsn, operation_type <> 'D' AS live,
    CASE WHEN operation_type <> 'D' THEN last_value(job_title_short IGNORE NULLS) OVER l END AS job_title_short,
    CASE WHEN operation_type <> 'D' THEN last_value(salary_year_avg IGNORE NULLS) OVER l END AS salary_year_avg,
    CASE WHEN operation_type <> 'D' THEN last_value(job_location IGNORE NULLS) OVER l END AS job_location,
    CASE WHEN operation_type <> 'D' THEN last_value(job_work_from_home IGNORE NULLS) OVER l END AS job_work_from_home
  FROM lf WINDOW l AS (PARTITION BY job_id, life ORDER BY changed_at, source_lsn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""


def change_log_replay(spark: SparkSession, root: str, until: str | None = None) -> DataFrame:
    """State of every live posting after replaying the feed up to ``until``; written to a new location."""
    ch = _changes(spark, root)
    if until is not None:
        ch = ch.where(F.col("changed_at") <= F.lit(until).cast("timestamp"))
    last = md.latest_state(states(ch), "job_id", ORDER)
    out = last.select("job_id", *ATTRS, F.col("change_id").alias("last_change_id"), F.col("changed_at").alias("last_changed_at"))
    path = fresh_path(spark, "change_log_replay", "restored")
    out.write.parquet(path)
    return spark.read.parquet(path)


CHANGE_LOG_REPLAY_SQL = f"""WITH ch AS (SELECT * FROM posting_changes), {STATES_CTE}
SELECT job_id, job_title_short, salary_year_avg, job_location, job_work_from_home, change_id AS last_change_id, changed_at AS last_changed_at
FROM st QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY changed_at DESC, source_lsn DESC) = 1 AND live"""


def cdc_latest_window(spark: SparkSession, root: str, lo: str = "2024-06-01 00:00:00", hi: str = "2024-07-01 00:00:00") -> DataFrame:
    """Latest change per posting with ``lo < changed_at <= hi``; the range reaches the Parquet scan."""
    ch = _changes(spark, root).where(
        (F.col("changed_at") > F.lit(lo).cast("timestamp")) & (F.col("changed_at") <= F.lit(hi).cast("timestamp"))
    )
    return latest_per_key(ch, "job_id", [F.col("changed_at").desc(), F.col("source_lsn").desc()]).select(*CHANGE_COLUMNS)


CDC_LATEST_WINDOW_SQL = f"""SELECT {', '.join(CHANGE_COLUMNS)} FROM posting_changes
WHERE changed_at > TIMESTAMPTZ '2024-06-01 00:00:00+00' AND changed_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY changed_at DESC, source_lsn DESC) = 1"""


def scd2_history(changes: DataFrame) -> DataFrame:
    """Type 2 versions of location, remote flag and salary from a change feed."""
    return md.scd2_versions(states(changes), "job_id", "changed_at", ORDER, TRACKED)


def posting_scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """One version per real change of the tracked attributes, half-open validity."""
    return scd2_history(_changes(spark, root))


SCD2_CTE = f"""{STATES_CTE},
mk AS (
  SELECT *, live AND (lag(live) OVER w IS NULL OR NOT lag(live) OVER w
      OR NOT (job_location IS NOT DISTINCT FROM lag(job_location) OVER w
              AND job_work_from_home IS NOT DISTINCT FROM lag(job_work_from_home) OVER w
              AND salary_year_avg IS NOT DISTINCT FROM lag(salary_year_avg) OVER w)) AS is_start,
    NOT live AND coalesce(lag(live) OVER w, false) AS is_end
  FROM st WINDOW w AS (PARTITION BY job_id ORDER BY changed_at, source_lsn)
),
mk2 AS (SELECT *, lead(changed_at) OVER (PARTITION BY job_id ORDER BY changed_at, source_lsn) AS valid_to FROM mk WHERE is_start OR is_end),
ver AS (
  SELECT job_id, job_location, job_work_from_home, salary_year_avg, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
  FROM mk2 WHERE is_start
  QUALIFY row_number() OVER (PARTITION BY job_id, changed_at ORDER BY source_lsn DESC) = 1
)"""

POSTING_SCD2_HISTORY_SQL = f"WITH ch AS (SELECT * FROM posting_changes), {SCD2_CTE} SELECT * FROM ver"


def scd2_apply_snapshot(spark: SparkSession, root: str, as_of: str = "2025-03-01 00:00:00") -> DataFrame:
    """Apply the current postings snapshot to the type 2 dimension; write the new dimension."""
    t = Tables(spark, root)
    dim = scd2_history(t.posting_changes)
    snap = current_postings(t.job_postings).select("job_id", *TRACKED)
    out = md.scd2_apply(dim, snap, "job_id", TRACKED, F.lit(as_of).cast("timestamp"))
    path = fresh_path(spark, "scd2_apply_snapshot", "dimension")
    out.write.parquet(path)
    return spark.read.parquet(path)


SCD2_APPLY_SNAPSHOT_SQL = f"""WITH ch AS (SELECT * FROM posting_changes), {SCD2_CTE},
cur AS (SELECT job_id, job_location, job_work_from_home, salary_year_avg FROM job_postings
        QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY load_timestamp DESC) = 1),
j AS (SELECT v.job_id AS vj, c.job_id AS cj, coalesce(v.job_id, c.job_id) AS job_id,
        (v.job_location IS NOT DISTINCT FROM c.job_location AND v.job_work_from_home IS NOT DISTINCT FROM c.job_work_from_home
         AND v.salary_year_avg IS NOT DISTINCT FROM c.salary_year_avg) AS same,
        c.job_location, c.job_work_from_home, c.salary_year_avg
      FROM (SELECT * FROM ver WHERE is_current) v FULL JOIN cur c ON c.job_id = v.job_id),
closed AS (SELECT job_id FROM j WHERE vj IS NOT NULL AND cj IS NOT NULL AND NOT same)
SELECT v.job_id, v.job_location, v.job_work_from_home, v.salary_year_avg, v.valid_from,
  CASE WHEN v.is_current AND v.job_id IN (SELECT job_id FROM closed) THEN TIMESTAMPTZ '2025-03-01 00:00:00+00' ELSE v.valid_to END AS valid_to,
  CASE WHEN v.is_current AND v.job_id IN (SELECT job_id FROM closed) THEN false ELSE v.is_current END AS is_current
FROM ver v
UNION ALL
SELECT job_id, job_location, job_work_from_home, salary_year_avg, TIMESTAMPTZ '2025-03-01 00:00:00+00', NULL, true
FROM j WHERE cj IS NOT NULL AND (vj IS NULL OR NOT same)"""


def bitemporal_salary_as_of(
    spark: SparkSession, root: str, valid_at: str = "2024-06-30", known_at: str = "2024-09-30 00:00:00"
) -> DataFrame:
    """Salary true on ``valid_at`` as the system knew it at ``known_at`` (valid time x transaction time)."""
    ch = _changes(spark, root).where(
        (F.col("changed_at") <= F.lit(known_at).cast("timestamp")) & (F.col("effective_date") <= F.lit(valid_at).cast("date"))
        & ((F.col("operation_type") == "D") | F.col("salary_year_avg").isNotNull())
    )
    win = latest_per_key(ch, "job_id", [F.col("effective_date").desc(), F.col("changed_at").desc(), F.col("source_lsn").desc()])
    return win.where(F.col("operation_type") != "D").select("job_id", "salary_year_avg", "effective_date", "changed_at")


BITEMPORAL_SALARY_AS_OF_SQL = """SELECT job_id, salary_year_avg, effective_date, changed_at FROM (
  SELECT * FROM posting_changes
  WHERE changed_at <= TIMESTAMPTZ '2024-09-30 00:00:00+00' AND effective_date <= DATE '2024-06-30'
    AND (operation_type = 'D' OR salary_year_avg IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY effective_date DESC, changed_at DESC, source_lsn DESC) = 1)
WHERE operation_type <> 'D'"""


def late_corrections_apply(spark: SparkSession, root: str, as_of: str = "2024-09-30 00:00:00") -> DataFrame:
    """Current postings with the latest salary correction known by ``as_of`` applied."""
    t = Tables(spark, root)
    corr = t.posting_changes.where(
        (F.col("operation_type") == "U") & F.col("salary_year_avg").isNotNull() & (F.col("changed_at") <= F.lit(as_of).cast("timestamp"))
    )
    corr = latest_per_key(corr, "job_id", [F.col("changed_at").desc(), F.col("source_lsn").desc()]).select(
        "job_id", F.col("salary_year_avg").alias("_corr")
    )
    cur = current_postings(t.job_postings).select("job_id", F.col("salary_year_avg").alias("original_salary"))
    out = cur.join(corr, "job_id", "left")
    return out.select(
        "job_id", F.coalesce("_corr", "original_salary").alias("salary_year_avg"), "original_salary", F.col("_corr").isNotNull().alias("corrected")
    )


LATE_CORRECTIONS_APPLY_SQL = """WITH cur AS (SELECT * FROM job_postings QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY load_timestamp DESC) = 1),
c AS (SELECT job_id, salary_year_avg AS s FROM posting_changes
      WHERE operation_type = 'U' AND salary_year_avg IS NOT NULL AND changed_at <= TIMESTAMPTZ '2024-09-30 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY changed_at DESC, source_lsn DESC) = 1)
SELECT cur.job_id, coalesce(c.s, cur.salary_year_avg) AS salary_year_avg, cur.salary_year_avg AS original_salary, c.s IS NOT NULL AS corrected
FROM cur LEFT JOIN c USING (job_id)"""


def month_ends(spark: SparkSession, year: int = 2024) -> DataFrame:
    """Last day of each month of ``year`` (twelve rows)."""
    return spark.range(1, 13).select(F.last_day(F.make_date(F.lit(year), F.col("id").cast("int"), F.lit(1))).alias("snapshot_date"))


def periodic_snapshot_postings(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Month-end state of every live posting, written one partition per snapshot date."""
    st = states(_changes(spark, root))
    snap = md.as_of_dates(st, "job_id", "changed_at", ORDER, month_ends(spark, year), "snapshot_date")
    out = snap.select("snapshot_date", "job_id", *ATTRS)
    path = fresh_path(spark, "periodic_snapshot_postings", "snapshots")
    out.write.partitionBy("snapshot_date").parquet(path)
    return spark.read.parquet(path).select("snapshot_date", "job_id", *ATTRS)


PERIODIC_SNAPSHOT_POSTINGS_SQL = f"""WITH ch AS (SELECT * FROM posting_changes), {STATES_CTE},
d AS (SELECT CAST(last_day(make_date(2024, m, 1)) AS DATE) AS snapshot_date FROM range(1, 13) t(m)),
sp AS (SELECT *, lead(changed_at) OVER (PARTITION BY job_id ORDER BY changed_at, source_lsn) AS until FROM st)
SELECT d.snapshot_date, sp.job_id, sp.job_title_short, sp.salary_year_avg, sp.job_location, sp.job_work_from_home
FROM sp JOIN d ON sp.changed_at < timezone('UTC', CAST(d.snapshot_date + 1 AS TIMESTAMP))
  AND (sp.until IS NULL OR sp.until >= timezone('UTC', CAST(d.snapshot_date + 1 AS TIMESTAMP)))
WHERE sp.live"""


def posting_location_type3(spark: SparkSession, root: str) -> DataFrame:
    """Type 1 latest location and type 3 previous distinct location per posting."""
    ch = _changes(spark, root).where(F.col("job_location").isNotNull() & (F.col("operation_type") != "D"))
    out = md.type3_latest(ch, "job_id", ORDER, "job_location")
    return out.select("job_id", "job_location", "previous_job_location", F.col("_set_at").alias("location_changed_at"))


POSTING_LOCATION_TYPE3_SQL = """WITH c AS (SELECT * FROM posting_changes WHERE job_location IS NOT NULL AND operation_type <> 'D'),
r AS (SELECT * FROM c QUALIFY lag(job_location) OVER (PARTITION BY job_id ORDER BY changed_at, source_lsn) IS DISTINCT FROM job_location),
k AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY changed_at DESC, source_lsn DESC) AS rn FROM r)
SELECT job_id, max(job_location) FILTER (WHERE rn = 1) AS job_location, max(job_location) FILTER (WHERE rn = 2) AS previous_job_location,
       max(changed_at) FILTER (WHERE rn = 1) AS location_changed_at
FROM k WHERE rn <= 2 GROUP BY job_id"""


MERGE_ATTRS = ["job_title_short", "salary_year_avg", "job_location", "job_work_from_home"]


def merge_changes(target: DataFrame, source: DataFrame) -> DataFrame:
    """MERGE of one change per key into a target: newer-only updates keeping
    old values over NULL, deletes, and inserts of new keys.

    Both sides are keyed once (the source is deduplicated first), so the
    full outer join is one shuffle by job_id and the result is idempotent.
    """
    t = target.select("job_id", *[F.col(a).alias(f"_t_{a}") for a in MERGE_ATTRS], F.col("updated_at").alias("_t_at"), F.lit(True).alias("_in_t"))
    s = source.select("job_id", "operation_type", "changed_at", *[F.col(a).alias(f"_s_{a}") for a in MERGE_ATTRS])
    j = t.join(s, "job_id", "full_outer")
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    has_s = F.col("operation_type").isNotNull()
    newer = has_s & (~in_t | (F.col("changed_at") > F.col("_t_at")))
    keep = (newer & (F.col("operation_type") != "D")) | (in_t & ~newer)
    cols = [F.when(newer, F.coalesce(F.col(f"_s_{a}"), F.col(f"_t_{a}"))).otherwise(F.col(f"_t_{a}")).alias(a) for a in MERGE_ATTRS]
    return j.where(keep).select("job_id", *cols, F.when(newer, F.col("changed_at")).otherwise(F.col("_t_at")).alias("updated_at"))


def postings_merge_changes(spark: SparkSession, root: str) -> DataFrame:
    """Latest change per posting merged into current postings, written to a new location."""
    t = Tables(spark, root)
    target = current_postings(t.job_postings).select("job_id", *MERGE_ATTRS, F.col("load_timestamp").alias("updated_at"))
    source = latest_per_key(t.posting_changes, "job_id", [F.col("changed_at").desc(), F.col("source_lsn").desc()])
    path = fresh_path(spark, "postings_merge_changes", "merged")
    merge_changes(target, source).write.parquet(path)
    return spark.read.parquet(path)


POSTINGS_MERGE_CHANGES_SQL = """WITH t AS (SELECT job_id, job_title_short, salary_year_avg, job_location, job_work_from_home, load_timestamp AS updated_at
      FROM job_postings QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY load_timestamp DESC) = 1),
s AS (SELECT * FROM posting_changes QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY changed_at DESC, source_lsn DESC) = 1),
j AS (SELECT coalesce(t.job_id, s.job_id) AS job_id, t.job_id IS NOT NULL AS in_t, s.job_id IS NOT NULL AND (t.job_id IS NULL OR s.changed_at > t.updated_at) AS newer,
        s.operation_type, s.changed_at, t.updated_at,
        t.job_title_short AS tt, t.salary_year_avg AS ts, t.job_location AS tl, t.job_work_from_home AS tw,
        s.job_title_short AS st, s.salary_year_avg AS ss, s.job_location AS sl, s.job_work_from_home AS sw
      FROM t FULL JOIN s ON s.job_id = t.job_id)
SELECT job_id,
  CASE WHEN newer THEN coalesce(st, tt) ELSE tt END AS job_title_short, CASE WHEN newer THEN coalesce(ss, ts) ELSE ts END AS salary_year_avg,
  CASE WHEN newer THEN coalesce(sl, tl) ELSE tl END AS job_location, CASE WHEN newer THEN coalesce(sw, tw) ELSE tw END AS job_work_from_home,
  CASE WHEN newer THEN changed_at ELSE updated_at END AS updated_at
FROM j WHERE (newer AND operation_type <> 'D') OR (in_t AND NOT newer)"""


def incremental_extract(changes: DataFrame, mark) -> tuple[DataFrame, DataFrame]:
    """(batch, new mark): rows above the high-water mark, and the mark to store after the write.

    An empty batch keeps the old mark (``max`` of nothing is NULL)."""
    batch = changes if mark is None else changes.where(F.col("changed_at") > F.lit(mark).cast("timestamp"))
    new_mark = batch.agg(F.coalesce(F.max("changed_at"), F.lit(mark).cast("timestamp")).alias("new_mark"))
    return batch, new_mark


def incremental_extract_changes(spark: SparkSession, root: str, mark: str | None = "2024-10-01 00:00:00", state_dir: str | None = None) -> DataFrame:
    """Changes above the stored mark; the batch is written before the mark advances.

    With ``state_dir`` a run starts from the mark that the last one stored there; ``mark`` is that of the first run.
    """
    cols = ["change_id", "job_id", "operation_type", "changed_at", "salary_year_avg", "job_location"]
    state = JobState(spark, "incremental_extract_changes", state_dir)
    mark = state.last.get("new_mark", mark)
    batch, _ = incremental_extract(_changes(spark, root).select(*cols), mark)
    batch.write.parquet(state.path("batch"))
    written = spark.read.parquet(state.path("batch"))
    _, new_mark = incremental_extract(written, mark)
    stored_mark = state.record(new_mark.withColumn("pipeline_name", F.lit("posting_changes"))).select("new_mark")
    return written.join(F.broadcast(stored_mark), how="inner").select(*cols, "new_mark")


INCREMENTAL_EXTRACT_CHANGES_SQL = """SELECT change_id, job_id, operation_type, changed_at, salary_year_avg, job_location,
  (SELECT max(changed_at) FROM posting_changes WHERE changed_at > TIMESTAMPTZ '2024-10-01 00:00:00+00') AS new_mark
FROM posting_changes WHERE changed_at > TIMESTAMPTZ '2024-10-01 00:00:00+00'"""


EVENT_TYPES = {"I": "posting.created", "U": "posting.updated", "D": "posting.deleted"}


def outbox_batch(changes: DataFrame, published_lsn: int, as_of) -> DataFrame:
    """Unpublished changes as event payloads (JSON with explicit nulls)."""
    batch = changes.where((F.col("source_lsn") > published_lsn) & (F.col("changed_at") <= as_of))
    kind = F.create_map(*[x for k, v in EVENT_TYPES.items() for x in (F.lit(k), F.lit(v))])[F.col("operation_type")]
    payload = F.to_json(
        F.struct("job_id", "operation_type", "changed_at", "salary_year_avg", "job_location"), {"ignoreNullFields": "false"}
    )
    return batch.select("change_id", "job_id", kind.alias("event_type"), payload.alias("payload"), "source_lsn", "changed_at")


def outbox_publish_batch(
    spark: SparkSession, root: str, published_lsn: int = 10000, as_of: str = "2024-12-31 00:00:00", retention_days: int = 7, state_dir: str | None = None
) -> DataFrame:
    """Builds the outbox batch of changes not yet published and purges old published entries.

    The new outbox holds the batch and what earlier runs published within ``retention_days`` before ``as_of``; only after
    it is written does the published mark advance. With ``state_dir`` a run continues from the last one's mark and outbox.
    """
    ts = F.lit(as_of).cast("timestamp")
    state = JobState(spark, "outbox_publish_batch", state_dir)
    published_lsn = state.last.get("published_lsn", published_lsn)
    entries = outbox_batch(_changes(spark, root), published_lsn, ts)
    entries.write.parquet(state.path("batch"))
    written = spark.read.parquet(state.path("batch"))
    earlier = state.earlier("outbox")
    box = written if earlier is None else written.unionByName(earlier.where(F.col("changed_at") >= ts - F.make_dt_interval(F.lit(retention_days))))
    box.write.parquet(state.path("outbox"))
    state.record(written.agg(F.coalesce(F.max("source_lsn"), F.lit(published_lsn)).cast("bigint").alias("published_lsn")))
    return written.select("change_id", "job_id", "event_type", "payload")


def dataset_fingerprint(df: DataFrame) -> DataFrame:
    """One-row version record: row count, schema text and an order-independent content hash.

    Each row hashes its values together with their NULL flags (so NULL never
    equals a value); the table hash is the sum of row hashes under two seeds,
    which is independent of order and partitioning.
    """
    parts = []
    for c in df.columns:
        parts += [F.col(c), F.col(c).isNull()]
    h1 = F.xxhash64(*parts).cast("decimal(38,0)")
    h2 = F.hash(*parts).cast("decimal(38,0)")
    schema_text = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    out = df.agg(F.count(F.lit(1)).alias("row_count"), F.sum(h1).alias("_a"), F.sum(h2).alias("_b"))
    digest = F.sha2(F.concat_ws(":", F.coalesce(F.col("_a").cast("string"), F.lit("0")), F.coalesce(F.col("_b").cast("string"), F.lit("0"))), 256)
    return out.select("row_count", F.lit(schema_text).alias("schema_text"), digest.alias("content_hash"))


def posting_changes_fingerprint(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Fingerprint of the change feed, appended to the version log in ``state_dir`` with the next version number."""
    record = JobState(spark, "dataset_fingerprint", state_dir).record(dataset_fingerprint(_changes(spark, root)))
    return record.select("row_count", "schema_text", "content_hash")


def version_at(postings: DataFrame, ts: str) -> DataFrame:
    """The current-postings table as it was at ``ts`` (latest delivery at or before it)."""
    rows = postings.where(F.col("load_timestamp") <= F.lit(ts).cast("timestamp"))
    return latest_per_key(rows, "job_id", [F.col("load_timestamp").desc()])


def restore_version(spark: SparkSession, postings: DataFrame, ts: str) -> str:
    """Write a copy of the version at ``ts`` as a new version; returns its location."""
    path = fresh_path(spark, "postings_version_restore", "version")
    version_at(postings, ts).write.parquet(path)
    return path


DIFF_COLUMNS = ["job_title_short", "job_location", "job_work_from_home", "salary_year_avg", "job_posted_date"]


def table_diff(old: DataFrame, new: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Added, removed and changed keys between two versions (NULL equal to NULL)."""
    o = old.select(key, *[F.col(c).alias(f"_o_{c}") for c in cols], F.lit(True).alias("_in_o"))
    n = new.select(key, *[F.col(c).alias(f"_n_{c}") for c in cols], F.lit(True).alias("_in_n"))
    j = o.join(n, key, "full_outer")
    same = None
    for c in cols:
        eq = F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}"))
        same = eq if same is None else same & eq
    kind = F.when(F.col("_in_o").isNull(), "added").when(F.col("_in_n").isNull(), "removed").when(~same, "changed")
    return j.withColumn("change_type", kind).where(F.col("change_type").isNotNull())


def postings_version_diff(spark: SparkSession, root: str, t1: str = "2024-06-30 00:00:00", t2: str = "2024-12-31 00:00:00") -> DataFrame:
    """Rows added, removed and changed between the postings versions at ``t1`` and ``t2``;
    the version at ``t1`` is also restored as a new copy."""
    p = Tables(spark, root).job_postings
    restore_version(spark, p, t1)
    d = table_diff(version_at(p, t1), version_at(p, t2), "job_id", DIFF_COLUMNS)
    return d.select(
        "job_id", "change_type", F.col("_o_salary_year_avg").alias("old_salary"), F.col("_n_salary_year_avg").alias("new_salary"),
        F.col("_o_job_location").alias("old_location"), F.col("_n_job_location").alias("new_location"),
    )


POSTINGS_VERSION_DIFF_SQL = """WITH a AS (SELECT * FROM job_postings WHERE load_timestamp <= TIMESTAMPTZ '2024-06-30 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY load_timestamp DESC) = 1),
b AS (SELECT * FROM job_postings WHERE load_timestamp <= TIMESTAMPTZ '2024-12-31 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY load_timestamp DESC) = 1),
j AS (SELECT coalesce(a.job_id, b.job_id) AS job_id,
  CASE WHEN a.job_id IS NULL THEN 'added' WHEN b.job_id IS NULL THEN 'removed'
       WHEN NOT (a.job_title_short IS NOT DISTINCT FROM b.job_title_short AND a.job_location IS NOT DISTINCT FROM b.job_location
            AND a.job_work_from_home IS NOT DISTINCT FROM b.job_work_from_home AND a.salary_year_avg IS NOT DISTINCT FROM b.salary_year_avg
            AND a.job_posted_date IS NOT DISTINCT FROM b.job_posted_date) THEN 'changed' END AS change_type,
  a.salary_year_avg AS old_salary, b.salary_year_avg AS new_salary, a.job_location AS old_location, b.job_location AS new_location
  FROM a FULL JOIN b ON a.job_id = b.job_id)
SELECT * FROM j WHERE change_type IS NOT NULL"""
