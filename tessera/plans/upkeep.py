"""Jobs that keep stored tables in order: clustering, compaction, deletions across tables, upserts, merged
duplicates and later deliveries to a data vault. Every job writes its tables to a new location."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.modelling import hash_diff, surrogate_key
from tessera.operators.relational import delete_where, latest_per_key, update_where
from tessera.plans.changes import dataset_fingerprint
from tessera.session import fresh_path, stored
from tessera.sources import files
from tessera.sources.tables import Tables


# ---------------------------------------------------------------- clustering


def file_ranges(table: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows and the least and greatest value of each column, per data file of a stored table."""
    bounds = [f(c).alias(f"{name}_{c}") for c in cols for name, f in (("min", F.min), ("max", F.max))]
    return table.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"), *bounds)


def files_to_read(ranges: DataFrame, **values) -> int:
    """How many files can hold rows in the given closed ranges, judged by their least and greatest values."""
    for col, (low, high) in values.items():
        ranges = ranges.where((F.col(f"min_{col}") <= F.lit(high)) & (F.col(f"max_{col}") >= F.lit(low)))
    return ranges.count()


def check_skipping(source: DataFrame, table: DataFrame, ranges: DataFrame) -> None:
    """Fails unless reads of one company, and of one company and day, skip files and still return the source's rows."""
    found = source.where("company_id IS NOT NULL AND job_posted_date IS NOT NULL").agg(
        F.min(F.struct("company_id", "job_posted_date")).alias("first"), F.max("company_id").alias("last")
    ).first()
    if found["first"] is None or found["first"][0] == found["last"]:
        return  # one company has all rows, so there is nothing to skip
    company, day = found["first"]
    total = ranges.count()
    one_company = F.col("company_id") == company
    for values, wanted in (
        ({"company_id": (company, company)}, one_company),
        ({"company_id": (company, company), "job_posted_date": (day, day)}, one_company & (F.col("job_posted_date") == F.lit(day))),
    ):
        if files_to_read(ranges, **values) >= total:
            raise AssertionError(f"a filter on {list(values)} reads all {total} files")
        if table.where(wanted).count() != source.where(wanted).count():
            raise AssertionError(f"a filter on {list(values)} gives other rows than the source")


def clustered_postings_layout(spark: SparkSession, root: str, target_bytes: int = 128 * 1024 * 1024, least_files: int = 16) -> DataFrame:
    """All postings in files Z-ordered on company and posting date, so that reads of one company or period skip most files.

    Returns per company its rows, dates, and the files that hold them, out of all files of the table.
    """
    postings = Tables(spark, root).job_postings
    path = fresh_path(spark, "clustered_postings_layout", "postings")
    n = max(least_files, files.file_count_for(files.input_bytes(spark, postings), target_bytes))
    files.write_clustered(postings, path, ["company_id", "job_posted_date"], n, zorder=True)
    table = spark.read.schema(postings.schema).parquet(path)
    ranges = stored(file_ranges(table, ["company_id", "job_posted_date"]), "clustered_postings_ranges")
    check_skipping(postings, table, ranges)
    parts = table.groupBy("company_id", F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("job_posted_date").alias("min_date"), F.max("job_posted_date").alias("max_date")
    )
    companies = parts.groupBy("company_id").agg(
        F.sum("rows").alias("rows"), F.min("min_date").alias("min_date"), F.max("max_date").alias("max_date"), F.count(F.lit(1)).alias("files")
    )
    return companies.withColumn("total_files", F.lit(ranges.count()).cast("bigint"))


# ---------------------------------------------------------------- deletions across tables


def deleted_keys(changes: DataFrame, key: str, order: Sequence[str], op: str = "operation_type", delete: str = "D") -> DataFrame:
    """Keys whose last change is a deletion."""
    last = changes.groupBy(key).agg(F.max_by(op, F.struct(*order)).alias("_op"))
    return last.where(F.col("_op") == delete).select(key)


def cascade_deletions(tables: dict[str, tuple[DataFrame, str]], deleted: DataFrame, key: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Carries deleted keys over to the tables that refer to them; each is given with ``deleted`` or ``detached``.

    Rows of a deleted key are removed, or keep everything but the key. Returns the changed tables, and per key and
    table how many rows that concerns. ``deleted`` holds each key once.
    """
    gone = deleted.select(key, F.lit(True).alias("_gone"))
    changed, reports = {}, []
    for name, (table, action) in tables.items():
        marked = table.join(gone, key, "left").select(*table.columns, "_gone")
        if action == "deleted":
            changed[name] = delete_where(marked, F.col("_gone")).drop("_gone")
        else:
            changed[name] = update_where(marked, F.col("_gone"), {key: F.lit(None).cast(table.schema[key].dataType)}).drop("_gone")
        counts = table.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows_affected"))
        reports.append(counts.join(deleted, key, "left_semi").select(key, F.lit(name).alias("table_name"), F.lit(action).alias("action"), "rows_affected"))
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    return changed, report


def posting_delete_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Removes the tags and features of postings deleted at the source, and detaches their candidate events.

    Returns per deleted posting and table the rows affected. Only the keys of deleted postings are exchanged beside the
    tables' own rows; counts are made per posting before any join.
    """
    t = Tables(spark, root)
    deleted = stored(deleted_keys(t.posting_changes, "job_id", ["changed_at", "source_lsn"]), "deleted_postings")
    tables = {"job_skills": (t.job_skills, "deleted"), "job_features": (t.job_features, "deleted"), "candidate_events": (t.candidate_events, "detached")}
    changed, report = cascade_deletions(tables, deleted, "job_id")
    for name, table in changed.items():
        table.write.parquet(fresh_path(spark, "posting_delete_cascade", name))
    return report


POSTING_DELETE_CASCADE_SQL = """WITH d AS (
  SELECT job_id FROM posting_changes GROUP BY job_id HAVING arg_max(operation_type, (changed_at, source_lsn)) = 'D')
SELECT job_id, 'job_skills' AS table_name, 'deleted' AS action, count(*) AS rows_affected FROM job_skills JOIN d USING (job_id) GROUP BY job_id
UNION ALL SELECT job_id, 'job_features', 'deleted', count(*) FROM job_features JOIN d USING (job_id) GROUP BY job_id
UNION ALL SELECT job_id, 'candidate_events', 'detached', count(*) FROM candidate_events JOIN d USING (job_id) GROUP BY job_id"""


# ---------------------------------------------------------------- upsert


UPSERT_COLUMNS = ["job_title_short", "salary_year_avg", "job_work_from_home", "job_posted_date", "job_location"]


def upsert_columns(target: DataFrame, source: DataFrame, key: str, update: Sequence[str]) -> DataFrame:
    """Inserts new keys whole and overwrites the ``update`` columns of known ones, NULL included.

    Both tables have the same columns and each key once.
    """
    cols = [c for c in target.columns if c != key]
    unknown = set(update) - set(cols)
    if unknown:
        raise ValueError(f"unknown columns: {sorted(unknown)}")
    old = target.select(key, F.struct(*cols).alias("_old"))
    both = old.join(source.select(key, F.struct(*cols).alias("_new")), key, "full_outer")
    fresh, known = F.col("_new").isNotNull(), F.col("_old").isNotNull()
    value = lambda c: F.when(fresh & (F.lit(c in update) | ~known), F.col("_new")[c]).otherwise(F.col("_old")[c])
    return both.select(key, *[value(c).alias(c) for c in cols])


def postings_upsert_snapshot(
    spark: SparkSession, root: str, cutoff: str = "2024-07-01 00:00:00",
    update: Sequence[str] = ("job_title_short", "salary_year_avg", "job_work_from_home", "job_location"),
) -> DataFrame:
    """The posting dimension of ``cutoff`` with a fresh extract, all rows loaded since, upserted into it.

    Known postings keep their posting date unless ``update`` names it. The new dimension is written to a new location;
    applying the same extract again changes nothing.
    """
    postings = Tables(spark, root).job_postings.select("job_id", *UPSERT_COLUMNS, "load_timestamp")
    is_old = F.col("load_timestamp") < F.lit(cutoff).cast("timestamp")
    latest = lambda rows: latest_per_key(rows, "job_id", [F.col("load_timestamp").desc()]).drop("load_timestamp")
    return stored(upsert_columns(latest(postings.where(is_old)), latest(postings.where(~is_old)), "job_id", update), "postings_upsert_snapshot")


POSTINGS_UPSERT_SNAPSHOT_SQL = """WITH p AS (
  SELECT *, load_timestamp < TIMESTAMPTZ '2024-07-01 00:00:00+00' AS old FROM job_postings),
l AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY job_id, old ORDER BY load_timestamp DESC) = 1)
SELECT coalesce(t.job_id, s.job_id) AS job_id,
  CASE WHEN s.job_id IS NULL THEN t.job_title_short ELSE s.job_title_short END AS job_title_short,
  CASE WHEN s.job_id IS NULL THEN t.salary_year_avg ELSE s.salary_year_avg END AS salary_year_avg,
  CASE WHEN s.job_id IS NULL THEN t.job_work_from_home ELSE s.job_work_from_home END AS job_work_from_home,
  CASE WHEN t.job_id IS NULL THEN s.job_posted_date ELSE t.job_posted_date END AS job_posted_date,
  CASE WHEN s.job_id IS NULL THEN t.job_location ELSE s.job_location END AS job_location
FROM (SELECT * FROM l WHERE old) t FULL JOIN (SELECT * FROM l WHERE NOT old) s ON s.job_id = t.job_id"""


# ---------------------------------------------------------------- data vault


VAULT_ATTRIBUTES = ["job_title_short", "salary_year_avg", "job_work_from_home"]
#: Tables of the vault with the natural key of their rows.
VAULT_TABLES = {
    "hub_job": ["job_id"], "hub_company": ["company_id"], "link_job_company": ["job_id", "company_id"],
    "sat_job": ["job_id", "loaded_at"], "sat_company": ["company_id", "loaded_at"],
}


def vault_rows(postings: DataFrame, companies: DataFrame, vault: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """What a delivery adds to a vault, or the first vault if there is none.

    Hubs and links get keys they lack, with the time and source of the earliest row that brings them. A satellite row of
    a posting is added whenever the hash of its attributes differs from that of the row before it, which for the first
    row of a delivery is the latest stored one. The delivery must be newer than what the vault holds.
    """
    p = postings.dropDuplicates(["job_id", "load_timestamp"]).withColumnsRenamed({"load_timestamp": "loaded_at", "source_system": "record_source"})
    c = companies.withColumnRenamed("updated_at", "loaded_at").withColumn("record_source", F.lit("companies"))
    brought = {"hub_job": p, "hub_company": p.select("company_id", "loaded_at", "record_source").unionByName(c.select("company_id", "loaded_at", "record_source")), "link_job_company": p}
    added = {}
    for name, rows in brought.items():
        keys = VAULT_TABLES[name]
        first = rows.dropna(subset=keys).groupBy(*keys).agg(F.min(F.struct("loaded_at", "record_source")).alias("_first"))
        added[name] = first.select(*keys, "_first.*")
    versions = p.select("job_id", "loaded_at", "record_source", hash_diff(*[F.col(a) for a in VAULT_ATTRIBUTES]).alias("hash_diff"), *VAULT_ATTRIBUTES)
    if vault:
        kept = vault["sat_job"].join(p.select("job_id").distinct(), "job_id", "left_semi").select(*versions.columns)
        versions = versions.withColumn("_stored", F.lit(False)).unionByName(kept.withColumn("_stored", F.lit(True)))
    else:
        versions = versions.withColumn("_stored", F.lit(False))
    before = F.lag("hash_diff").over(Window.partitionBy("job_id").orderBy("loaded_at", F.desc("_stored")))
    added["sat_job"] = versions.withColumn("_before", before).where(~F.col("_stored") & ~F.col("hash_diff").eqNullSafe(F.col("_before"))).drop("_before", "_stored")
    added["sat_company"] = c.dropDuplicates(["company_id", "loaded_at"])
    if vault:
        added = {name: rows.join(vault[name].select(VAULT_TABLES[name]), VAULT_TABLES[name], "left_anti") for name, rows in added.items()}
    keyed = lambda name, rows: rows.withColumn("hash_key", surrogate_key(name, *[F.col(k) for k in VAULT_TABLES[name] if k != "loaded_at"]))
    return {name: keyed(name, rows) for name, rows in added.items()}


def deliver_to_vault(spark: SparkSession, path: str, postings: DataFrame, companies: DataFrame, first: bool = False) -> dict[str, DataFrame]:
    """Adds a delivery to the vault stored at ``path`` and returns the added rows; stored rows are never touched."""
    vault = None if first else {name: spark.read.parquet(f"{path}/{name}") for name in VAULT_TABLES}
    delivery, added = uuid.uuid4().hex[:12], {}
    for name, rows in vault_rows(postings, companies, vault).items():
        rows.write.parquet(f"{path}/{name}/delivery={delivery}")
        added[name] = spark.read.parquet(f"{path}/{name}/delivery={delivery}")
    return added


def vault_later_delivery(spark: SparkSession, root: str, cutoff: str = "2024-07-01 00:00:00") -> DataFrame:
    """Writes a vault of postings and companies as of ``cutoff``, then loads everything newer into it.

    Returns one row per vault row that the later delivery adds: ``vault_table, job_id, company_id, loaded_at``.
    """
    t = Tables(spark, root)
    time = F.lit(cutoff).cast("timestamp")
    path = fresh_path(spark, "vault_later_delivery", "vault")
    deliver_to_vault(spark, path, t.job_postings.where(F.col("load_timestamp") < time), t.companies.where(F.col("updated_at") < time), first=True)
    added = deliver_to_vault(spark, path, t.job_postings.where(F.col("load_timestamp") >= time), t.companies.where(F.col("updated_at") >= time))
    found = None
    for name, rows in added.items():
        ids = [F.col(c) if c in VAULT_TABLES[name] else F.lit(None).cast("bigint").alias(c) for c in ("job_id", "company_id")]
        part = rows.select(F.lit(name).alias("vault_table"), *ids, "loaded_at")
        found = part if found is None else found.unionByName(part)
    return found


VAULT_LATER_DELIVERY_SQL = """WITH p AS (SELECT DISTINCT job_id, company_id, load_timestamp AS ts, job_title_short AS a, salary_year_avg AS b, job_work_from_home AS c FROM job_postings),
v AS (SELECT *, row_number() OVER w AS n, lag(a) OVER w AS pa, lag(b) OVER w AS pb, lag(c) OVER w AS pc FROM p WINDOW w AS (PARTITION BY job_id ORDER BY ts)),
r AS (
  SELECT 'hub_job' AS vault_table, job_id, CAST(NULL AS BIGINT) AS company_id, min(ts) AS loaded_at FROM p GROUP BY job_id
  UNION ALL SELECT 'hub_company', NULL, company_id, min(ts) FROM (SELECT company_id, ts FROM p UNION ALL SELECT company_id, updated_at FROM companies)
    WHERE company_id IS NOT NULL GROUP BY company_id
  UNION ALL SELECT 'link_job_company', job_id, company_id, min(ts) FROM p WHERE company_id IS NOT NULL GROUP BY job_id, company_id
  UNION ALL SELECT 'sat_job', job_id, NULL, ts FROM v WHERE n = 1 OR a IS DISTINCT FROM pa OR b IS DISTINCT FROM pb OR c IS DISTINCT FROM pc
  UNION ALL SELECT 'sat_company', NULL, company_id, updated_at FROM companies)
SELECT * FROM r WHERE loaded_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00'"""


# ---------------------------------------------------------------- event log compaction


def write_daily_loads(events: DataFrame, path: str) -> None:
    """Stores events by event day, the rows of each arrival day in files of their own, as daily loads leave them."""
    arrived = F.to_date("received_at")
    first = events.agg(F.min(arrived).alias("first"), F.max(arrived).alias("last")).first()
    days = 1 if first["first"] is None else (first["last"] - first["first"]).days + 1
    dealt = events.withColumn("event_day", F.to_date("event_timestamp")).repartitionById(days, F.datediff(arrived, F.lit(first["first"])))
    dealt.write.partitionBy("event_day").parquet(path)


def data_files(table: DataFrame, partition: str) -> DataFrame:
    """Rows and bytes of every data file of a stored table."""
    return table.groupBy(partition, F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("_metadata.file_size").alias("bytes")
    )


def small_file_partitions(listed: DataFrame, partition: str, small_bytes: int) -> DataFrame:
    """Partitions with several files below ``small_bytes``, and how many files of about twice that size they need."""
    per = listed.groupBy(partition).agg(F.sum("bytes").alias("_bytes"), F.count_if(F.col("bytes") < small_bytes).alias("_small"))
    return per.where(F.col("_small") > 1).select(partition, F.greatest(F.lit(1), F.floor(F.col("_bytes") / (2 * small_bytes))).cast("int").alias("parts"))


def event_log_compaction(spark: SparkSession, root: str, small_mb: int = 50) -> DataFrame:
    """Merges the small files that daily loads leave in an event log, rewriting only the days that have several of them.

    Returns per event day its rows, its files before and after, and whether it was rewritten. The log is checked to hold
    the same rows before and after.
    """
    path = fresh_path(spark, "event_log_compaction", "events")
    write_daily_loads(Tables(spark, root).candidate_events, path)
    before = stored(data_files(spark.read.parquet(path), "event_day"), "event_log_files")
    crowded = stored(small_file_partitions(before, "event_day", small_mb << 20), "event_log_crowded_days")
    log = spark.read.parquet(path)
    fingerprint = dataset_fingerprint(log).first()
    merged = stored(log.join(F.broadcast(crowded), "event_day"), "event_log_merged").withColumn("_part", F.pmod(F.xxhash64("event_id", "stream_offset"), F.col("parts")))
    merged.repartition("event_day", "_part").drop("_part", "parts").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_day").parquet(path)
    compacted = spark.read.parquet(path)
    if dataset_fingerprint(compacted.select(log.columns)).first() != fingerprint:
        raise AssertionError("compaction changed the rows")
    count = lambda files, name: files.groupBy("event_day").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias(name))
    result = count(before, "files_before").join(count(data_files(compacted, "event_day"), "files_after").drop("rows"), "event_day")
    result = result.join(F.broadcast(crowded.select("event_day", F.lit(True).alias("rewritten"))), "event_day", "left")
    return stored(result.fillna(False, ["rewritten"]), "event_log_compaction")


# ---------------------------------------------------------------- merged duplicates


def merge_duplicates(staff: DataFrame, key: str, same: Column, parent: str) -> DataFrame:
    """Keeps the row with the smallest key of those that agree in ``same``, and points references to the others to it.

    NULL in ``same`` agrees with nothing. A reference that would lead a row to itself becomes NULL. Adds ``merged_ids``,
    the deleted keys, and ``reports_moved``, how many rows were pointed to this one.
    """
    groups = staff.select(same.alias("_same"), key).where("_same IS NOT NULL").groupBy("_same").agg(F.sort_array(F.collect_set(key)).alias("_ids"))
    groups = stored(groups.where(F.size("_ids") > 1).select(F.col("_ids")[0].alias("_kept"), F.slice("_ids", 2, F.size("_ids")).alias("merged_ids")), "merged_duplicates")
    moved = groups.select(F.explode("merged_ids").alias("_gone"), F.col("_kept").alias("_to"))
    left = staff.join(moved.select(F.col("_gone").alias(key)), key, "left_anti").join(moved, F.col(parent) == F.col("_gone"), "left")
    led = F.when(F.col("_to").isNull(), F.col(parent)).when(F.col("_to") != F.col(key), F.col("_to"))
    changed = left.withColumn(parent, led)
    reports = changed.where(F.col("_to").isNotNull() & F.col(parent).isNotNull()).groupBy(F.col(parent).alias("_kept")).agg(F.count(F.lit(1)).alias("reports_moved"))
    out = changed.drop("_gone", "_to").join(groups.withColumnRenamed("_kept", key), key, "left").join(reports.withColumnRenamed("_kept", key), key, "left")
    ids = F.coalesce("merged_ids", F.array().cast(groups.schema["merged_ids"].dataType))
    return out.withColumns({"merged_ids": ids, "reports_moved": F.coalesce("reports_moved", F.lit(0).cast("bigint"))})


def staff_duplicates_merge(spark: SparkSession, root: str) -> DataFrame:
    """Staff recorded more than once under one email address, merged into the row with the smallest id."""
    email = F.nullif(F.lower(F.trim("email")), F.lit(""))
    merged = merge_duplicates(Tables(spark, root).employees, "employee_id", email, "manager_id")
    written = stored(merged, "staff_duplicates_merge")
    return written.select("employee_id", "name", "email", "manager_id", "merged_ids", "reports_moved")


STAFF_DUPLICATES_MERGE_SQL = """WITH e AS (SELECT *, nullif(lower(trim(email)), '') AS k FROM employees),
g AS (SELECT *, CASE WHEN k IS NULL THEN employee_id ELSE min(employee_id) OVER (PARTITION BY k) END AS kept FROM e),
m AS (SELECT a.employee_id, a.name, a.email, b.kept <> b.employee_id AS moved,
        CASE WHEN b.kept IS NULL OR b.kept = b.employee_id THEN a.manager_id WHEN b.kept <> a.employee_id THEN b.kept END AS manager_id
      FROM g a LEFT JOIN g b ON b.employee_id = a.manager_id WHERE a.kept = a.employee_id)
SELECT employee_id, name, email, manager_id,
  coalesce((SELECT list(g.employee_id ORDER BY g.employee_id) FROM g WHERE g.kept = m.employee_id AND g.employee_id <> m.employee_id), []) AS merged_ids,
  (SELECT count(*) FROM m r WHERE r.moved AND r.manager_id = m.employee_id) AS reports_moved
FROM m"""
