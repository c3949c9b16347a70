"""Quality, observability and cost-governance jobs over the warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import quality as q
from tessera.operators.joins import reachable
from tessera.session import fresh_path, work_root
from tessera.sources.tables import Tables

# The ten canonical short job titles.
CANONICAL_TITLES = (
    "Data Engineer", "Data Analyst", "Data Scientist", "Senior Data Engineer", "Machine Learning Engineer",
    "Software Engineer", "Business Analyst", "Senior Data Scientist", "Cloud Engineer", "Senior Data Analyst",
)


def posting_quality_checks(spark: SparkSession, root: str, as_of: str = "2024-12-31") -> DataFrame:
    """Declared data tests over every posting delivery, with violating-row counts.

    Row-level rules run in one aggregation; the delivery-uniqueness rule
    needs the (job_id, load_timestamp) groups and is one more grouped pass.
    """
    p = Tables(spark, root).job_postings
    s = F.col("salary_year_avg")
    rules = {
        "job_id_not_null": F.col("job_id").isNull(),
        "title_accepted": F.col("job_title_short").isNotNull() & ~F.col("job_title_short").isin(*CANONICAL_TITLES),
        "salary_range": s.isNotNull() & ((s < 20000) | (s > 500000)),
        "posted_not_future": F.col("job_posted_date") > F.lit(as_of).cast("date"),
        "location_not_null": F.col("job_location").isNull(),
    }
    row_rules = q.run_checks(p, rules)
    dup = p.groupBy("job_id", "load_timestamp").agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("violations")
    ).select(F.lit("delivery_unique").alias("rule"), F.col("violations").cast("bigint"), (F.col("violations") == 0).alias("passed"))
    return row_rules.unionByName(dup)


POSTING_QUALITY_CHECKS_SQL = f"""SELECT 'job_id_not_null' AS rule, count(*) FILTER (WHERE job_id IS NULL) AS violations FROM job_postings
UNION ALL SELECT 'title_accepted', count(*) FILTER (WHERE job_title_short NOT IN ({", ".join(f"'{t}'" for t in CANONICAL_TITLES)})) FROM job_postings
UNION ALL SELECT 'salary_range', count(*) FILTER (WHERE salary_year_avg < 20000 OR salary_year_avg > 500000) FROM job_postings
UNION ALL SELECT 'posted_not_future', count(*) FILTER (WHERE job_posted_date > DATE '2024-12-31') FROM job_postings
UNION ALL SELECT 'location_not_null', count(*) FILTER (WHERE job_location IS NULL) FROM job_postings
UNION ALL SELECT 'delivery_unique', count(*) - (SELECT count(*) FROM (SELECT DISTINCT job_id, load_timestamp FROM job_postings)) FROM job_postings"""
POSTING_QUALITY_CHECKS_SQL = f"SELECT rule, violations, violations = 0 AS passed FROM ({POSTING_QUALITY_CHECKS_SQL})"


def key_checks(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Grain and foreign-key checks of the posting star as one-row count frames."""
    t = Tables(spark, root)
    p, c, js, sk = t.job_postings, t.companies, t.job_skills, t.skills

    def one(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("failures"))

    return {
        "grain_job_id": one(p.groupBy("job_id").count().where(F.col("count") > 1)),
        "company_orphans": one(p.where(F.col("company_id").isNotNull()).join(c.select("company_id"), "company_id", "left_anti")),
        "bridge_job_orphans": one(js.join(p.select("job_id").distinct(), "job_id", "left_anti")),
        "bridge_skill_orphans": one(js.join(sk.select("skill_id"), "skill_id", "left_anti")),
        "parent_orphans": one(
            c.where(F.col("parent_company_id").isNotNull()).join(
                c.select(F.col("company_id").alias("parent_company_id")), "parent_company_id", "left_anti"
            )
        ),
    }


def posting_key_checks(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate grains and orphan references of the posting star, one row per check."""
    out = None
    for name, df in key_checks(spark, root).items():
        row = df.select(F.lit(name).alias("check_name"), "failures", (F.col("failures") == 0).alias("passed"))
        out = row if out is None else out.unionByName(row)
    return out


POSTING_KEY_CHECKS_SQL = """SELECT check_name, failures, failures = 0 AS passed FROM (
  SELECT 'grain_job_id' AS check_name, (SELECT count(*) FROM (SELECT job_id FROM job_postings GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'company_orphans', (SELECT count(*) FROM job_postings p WHERE company_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM companies c WHERE c.company_id = p.company_id))
  UNION ALL SELECT 'bridge_job_orphans', (SELECT count(*) FROM job_skills s WHERE NOT EXISTS (SELECT 1 FROM job_postings p WHERE p.job_id = s.job_id))
  UNION ALL SELECT 'bridge_skill_orphans', (SELECT count(*) FROM job_skills s WHERE NOT EXISTS (SELECT 1 FROM skills k WHERE k.skill_id = s.skill_id))
  UNION ALL SELECT 'parent_orphans', (SELECT count(*) FROM companies c WHERE parent_company_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM companies p WHERE p.company_id = c.parent_company_id)))"""


DEFAULT_RULES = (
    ("salary_year_avg", "min", "0", "error"),
    ("salary_year_avg", "max", "500000", "warn"),
    ("job_location", "not_null", None, "warn"),
    ("job_schedule_type", "accepted", "Full-time,Contractor,Part-time,Internship", "warn"),
)


def config_rule_validation(spark: SparkSession, root: str, rules: Sequence[tuple] = DEFAULT_RULES) -> DataFrame:
    """Postings validated against rules stored as rows; failing rows are logged with rule and severity."""
    rule_df = spark.createDataFrame(list(rules), "column_name string, rule_type string, rule_value string, severity string")
    p = Tables(spark, root).job_postings
    summary, log = q.validate_from_config(p, rule_df)
    log.select("job_id", "load_timestamp", "column_name", "rule_type", "rule_value", "severity").write.parquet(
        fresh_path(spark, "config_rule_validation", "failure_log")
    )
    return summary


CONFIG_RULE_VALIDATION_SQL = """SELECT 'salary_year_avg' AS column_name, 'min' AS rule_type, '0' AS rule_value, 'error' AS severity,
  count(*) FILTER (WHERE salary_year_avg < 0) AS failures FROM job_postings
UNION ALL SELECT 'salary_year_avg', 'max', '500000', 'warn', count(*) FILTER (WHERE salary_year_avg > 500000) FROM job_postings
UNION ALL SELECT 'job_location', 'not_null', NULL, 'warn', count(*) FILTER (WHERE job_location IS NULL) FROM job_postings
UNION ALL SELECT 'job_schedule_type', 'accepted', 'Full-time,Contractor,Part-time,Internship', 'warn',
  count(*) FILTER (WHERE job_schedule_type NOT IN ('Full-time', 'Contractor', 'Part-time', 'Internship')) FROM job_postings"""


SCORECARD_THRESHOLDS = {"completeness": 0.3, "validity": 0.95, "uniqueness": 0.9, "consistency": 0.99, "timeliness": 0.5}


def quality_scorecard(spark: SparkSession, root: str, as_of: str = "2025-03-01 00:00:00") -> DataFrame:
    """Completeness, validity, uniqueness, consistency and timeliness of postings against thresholds."""
    t = Tables(spark, root)
    known = t.companies.select("company_id").distinct().withColumn("_known", F.lit(True))
    p = t.job_postings.join(known, "company_id", "left")
    s = F.col("salary_year_avg")
    posted = F.to_timestamp(F.col("job_posted_date"))
    on_time = (F.unix_micros("load_timestamp") - F.unix_micros(posted)) <= 24 * 3_600_000_000
    scores = p.agg(
        F.try_divide(F.count(s).cast("double"), F.count(F.lit(1))).alias("completeness"),
        F.try_divide(F.count_if(s.between(20000, 500000)).cast("double"), F.count(s)).alias("validity"),
        F.try_divide(F.count_distinct("job_id").cast("double"), F.count(F.lit(1))).alias("uniqueness"),
        F.try_divide(F.count_if(F.col("_known")).cast("double"), F.count("company_id")).alias("consistency"),
        F.try_divide(F.count_if(posted.isNotNull() & on_time).cast("double"), F.count(posted)).alias("timeliness"),
    )
    return q.scorecard(scores, SCORECARD_THRESHOLDS)


QUALITY_SCORECARD_SQL = """WITH p AS (SELECT j.*, c.company_id IS NOT NULL AS known FROM job_postings j
      LEFT JOIN (SELECT DISTINCT company_id FROM companies) c ON c.company_id = j.company_id),
s AS (SELECT count(salary_year_avg) / count(*) AS completeness,
        count(*) FILTER (WHERE salary_year_avg BETWEEN 20000 AND 500000) / nullif(count(salary_year_avg), 0) AS validity,
        count(DISTINCT job_id) / count(*) AS uniqueness,
        count(*) FILTER (WHERE known AND company_id IS NOT NULL) / nullif(count(company_id), 0) AS consistency,
        count(*) FILTER (WHERE job_posted_date IS NOT NULL
            AND epoch_us(load_timestamp) - epoch_us(timezone('UTC', CAST(job_posted_date AS TIMESTAMP))) <= 86400000000) / nullif(count(job_posted_date), 0) AS timeliness
      FROM p),
l AS (SELECT 'completeness' AS dimension, completeness AS score, 0.3 AS threshold FROM s
      UNION ALL SELECT 'validity', validity, 0.95 FROM s UNION ALL SELECT 'uniqueness', uniqueness, 0.9 FROM s
      UNION ALL SELECT 'consistency', consistency, 0.99 FROM s UNION ALL SELECT 'timeliness', timeliness, 0.5 FROM s)
SELECT dimension, CAST(score AS DOUBLE) AS score, CAST(threshold AS DOUBLE) AS threshold,
       CASE WHEN score >= threshold THEN 'pass' ELSE 'fail' END AS status FROM l"""


def posting_metric_alerts(spark: SparkSession, root: str, as_of: str = "2024-12-31") -> DataFrame:
    """Alert on the last seven days of deliveries: low volume, null salaries or staleness (first rule wins)."""
    day = F.lit(as_of).cast("date")
    p = Tables(spark, root).job_postings.where((F.col("job_posted_date") >= F.date_sub(day, 7)) & (F.col("job_posted_date") <= day))
    m = p.agg(
        F.count(F.lit(1)).alias("record_count"),
        F.try_divide(F.count_if(F.col("salary_year_avg").isNull()).cast("double"), F.count(F.lit(1))).alias("null_salary_pct"),
        F.max("job_posted_date").alias("latest_post_date"),
    )
    stale = F.datediff(day, F.col("latest_post_date"))
    status = (
        F.when(F.col("record_count") < 100, "ALERT: Low record count")
        .when(F.col("null_salary_pct") > 0.5, "ALERT: High null salary rate")
        .when(stale > 2, "ALERT: Data staleness exceeded")
        .otherwise("OK")
    )
    return m.select(day.alias("check_date"), "record_count", status.alias("status"), "null_salary_pct", "latest_post_date")


POSTING_METRIC_ALERTS_SQL = """WITH w AS (SELECT * FROM job_postings WHERE job_posted_date >= DATE '2024-12-24' AND job_posted_date <= DATE '2024-12-31'),
m AS (SELECT count(*) AS record_count, CAST(count(*) FILTER (WHERE salary_year_avg IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_salary_pct,
        max(job_posted_date) AS latest_post_date FROM w)
SELECT DATE '2024-12-31' AS check_date, record_count,
  CASE WHEN record_count < 100 THEN 'ALERT: Low record count' WHEN null_salary_pct > 0.5 THEN 'ALERT: High null salary rate'
       WHEN DATE '2024-12-31' - latest_post_date > 2 THEN 'ALERT: Data staleness exceeded' ELSE 'OK' END AS status,
  null_salary_pct, latest_post_date FROM m"""


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every scalar posting column."""
    return q.profile_columns(Tables(spark, root).job_postings)


def workload_cost_attribution(spark: SparkSession, root: str, rate: float = 3.0) -> DataFrame:
    """Warehouse cost per scheduled job (or ad hoc) and month, with cost per million rows produced."""
    h = Tables(spark, root).query_history
    out = h.groupBy(F.coalesce("pipeline_name", F.lit("ad_hoc")).alias("workload"), F.trunc("started_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("queries"), F.sum("credits_used").alias("credits"), F.sum("rows_produced").alias("rows_produced")
    )
    return out.select(
        "workload", "month", "queries", "credits", (F.col("credits") * rate).alias("cost"), "rows_produced",
        F.when(F.col("rows_produced") != 0, F.col("credits") * rate / F.col("rows_produced") * 1_000_000).alias("cost_per_million_rows"),
    )


WORKLOAD_COST_ATTRIBUTION_SQL = """SELECT coalesce(pipeline_name, 'ad_hoc') AS workload, CAST(date_trunc('month', timezone('UTC', started_at)) AS DATE) AS month,
  count(*) AS queries, sum(credits_used) AS credits, sum(credits_used) * 3.0 AS cost, sum(rows_produced) AS rows_produced,
  CASE WHEN sum(rows_produced) <> 0 THEN sum(credits_used) * 3.0 / sum(rows_produced) * 1000000 END AS cost_per_million_rows
FROM query_history GROUP BY ALL"""


def expensive_recent_queries(
    spark: SparkSession, root: str, as_of: str = "2024-12-31 00:00:00", days: int = 7, min_bytes: int = 1_000_000_000, k: int = 20
) -> DataFrame:
    """Heaviest recent queries by bytes scanned (a top-k report)."""
    hi = F.lit(as_of).cast("timestamp")
    h = Tables(spark, root).query_history.where(
        (F.col("started_at") >= hi - F.expr(f"INTERVAL {int(days)} DAYS")) & (F.col("started_at") < hi) & (F.col("bytes_scanned") >= min_bytes)
    )
    top = h.orderBy(F.col("bytes_scanned").desc(), "query_id").limit(k)
    dur = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    return top.select("query_id", "user_name", "pipeline_name", "bytes_scanned", dur.alias("duration_s"), F.substring("query_text", 1, 200).alias("query_text"))


EXPENSIVE_RECENT_QUERIES_SQL = """SELECT query_id, user_name, pipeline_name, bytes_scanned,
  (epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0 AS duration_s, substr(query_text, 1, 200) AS query_text
FROM query_history WHERE started_at >= TIMESTAMPTZ '2024-12-24 00:00:00+00' AND started_at < TIMESTAMPTZ '2024-12-31 00:00:00+00'
  AND bytes_scanned >= 1000000000 ORDER BY bytes_scanned DESC, query_id LIMIT 20"""


def lineage_edges(history: DataFrame) -> DataFrame:
    """(source, target) table edges from successful pipeline queries; self edges dropped."""
    ok = history.where((F.col("status") == "SUCCESS") & F.col("target_table").isNotNull())
    e = ok.select(F.explode("source_tables").alias("source"), F.col("target_table").alias("target"))
    return e.where(F.col("source").isNotNull() & (F.col("source") != F.col("target"))).distinct()


def table_lineage_impact(spark: SparkSession, root: str, node: str = "silver.job_postings") -> DataFrame:
    """Upstream sources and downstream dependants of ``node`` with the fewest hops."""
    work_root(spark)
    edges = lineage_edges(Tables(spark, root).query_history).cache()
    down = reachable(spark, edges, "source", "target", node).select(F.lit("downstream").alias("direction"), F.col("node").alias("table_name"), "hops")
    up = reachable(spark, edges, "target", "source", node).select(F.lit("upstream").alias("direction"), F.col("node").alias("table_name"), "hops")
    return down.unionByName(up)


TABLE_LINEAGE_IMPACT_SQL = """WITH RECURSIVE e AS (SELECT DISTINCT s AS src, target_table AS dst FROM
      (SELECT unnest(source_tables) AS s, target_table FROM query_history WHERE status = 'SUCCESS' AND target_table IS NOT NULL)
      WHERE s IS NOT NULL AND s <> target_table),
dn(t, hops) AS (SELECT 'silver.job_postings', 0 UNION SELECT e.dst, dn.hops + 1 FROM dn JOIN e ON e.src = dn.t WHERE dn.hops < 1000),
up(t, hops) AS (SELECT 'silver.job_postings', 0 UNION SELECT e.src, up.hops + 1 FROM up JOIN e ON e.dst = up.t WHERE up.hops < 1000)
SELECT 'downstream' AS direction, t AS table_name, CAST(min(hops) AS INTEGER) AS hops FROM dn WHERE t <> 'silver.job_postings' GROUP BY t
UNION ALL SELECT 'upstream', t, CAST(min(hops) AS INTEGER) FROM up WHERE t <> 'silver.job_postings' GROUP BY t"""


# The declared contract of the posting fact: column -> (type, required).
POSTING_CONTRACT = {
    "job_id": ("bigint", True), "company_id": ("bigint", False), "job_title_short": ("string", True),
    "job_location": ("string", False), "job_work_from_home": ("boolean", False), "salary_year_avg": ("decimal(10,2)", False),
    "salary_currency": ("string", False), "job_posted_date": ("date", False), "job_flags": ("int", True),
    "tenant_id": ("int", True), "source_system": ("string", True), "load_timestamp": ("timestamp", True),
}


def posting_contract_check(spark: SparkSession, root: str) -> DataFrame:
    """Postings against their published contract: columns, types, required fields and value rules."""
    from tessera.operators.quality import check_contract

    p = Tables(spark, root).job_postings
    s = F.col("salary_year_avg")
    rules = {
        "salary_positive": s.isNotNull() & (s <= 0),
        "currency_with_salary": s.isNotNull() & F.col("salary_currency").isNull(),
        "flags_in_range": (F.col("job_flags") < 0) | (F.col("job_flags") > 15),
        "loaded_after_posted": F.col("job_posted_date").isNotNull() & (F.to_date("load_timestamp") < F.col("job_posted_date")),
    }
    return check_contract(p, POSTING_CONTRACT, rules)


def table_catalog(history: DataFrame) -> DataFrame:
    """A catalog of warehouse tables from the query log: producing and consuming pipelines,
    reads, and the last successful write."""
    ok = history.where(F.col("status") == "SUCCESS")
    workload = F.coalesce(F.col("pipeline_name"), F.lit("ad_hoc"))
    writes = ok.where(F.col("target_table").isNotNull()).groupBy(F.col("target_table").alias("table_name")).agg(
        F.array_sort(F.collect_set(workload)).alias("producers"), F.max(F.coalesce("ended_at", "started_at")).alias("last_written")
    )
    reads = ok.select(F.explode("source_tables").alias("table_name"), workload.alias("_w")).groupBy("table_name").agg(
        F.array_sort(F.collect_set("_w")).alias("consumers"), F.count(F.lit(1)).alias("reads")
    )
    empty = F.array().cast("array<string>")
    out = writes.join(reads, "table_name", "full_outer")
    return out.select(
        "table_name", F.coalesce("producers", empty).alias("producers"), F.coalesce("consumers", empty).alias("consumers"),
        F.coalesce("reads", F.lit(0)).alias("reads"), "last_written",
    )


def catalog_search(catalog: DataFrame, producer: str | None = None, consumer: str | None = None, name_contains: str | None = None) -> DataFrame:
    """Tables matching every given filter: produced by a pipeline, consumed by one, or named like a text."""
    cond = F.lit(True)
    if producer is not None:
        cond = cond & F.array_contains("producers", producer)
    if consumer is not None:
        cond = cond & F.array_contains("consumers", consumer)
    if name_contains is not None:
        cond = cond & F.col("table_name").contains(name_contains)
    return catalog.where(cond)


def table_catalog_search(spark: SparkSession, root: str, name_contains: str = "job_postings") -> DataFrame:
    """Catalog entries of the tables whose name contains ``name_contains``, with their producers and consumers."""
    return catalog_search(table_catalog(Tables(spark, root).query_history), name_contains=name_contains)


TABLE_CATALOG_SEARCH_SQL = """WITH ok AS (SELECT *, coalesce(pipeline_name, 'ad_hoc') AS w FROM query_history WHERE status = 'SUCCESS'),
wr AS (SELECT target_table AS table_name, list_sort(list(DISTINCT w)) AS producers, max(coalesce(ended_at, started_at)) AS last_written
       FROM ok WHERE target_table IS NOT NULL GROUP BY 1),
rd AS (SELECT t AS table_name, list_sort(list(DISTINCT w)) AS consumers, count(*) AS reads FROM (SELECT unnest(source_tables) AS t, w FROM ok) GROUP BY 1),
c AS (SELECT coalesce(wr.table_name, rd.table_name) AS table_name, coalesce(producers, []) AS producers, coalesce(consumers, []) AS consumers,
        coalesce(reads, 0) AS reads, last_written FROM wr FULL JOIN rd ON wr.table_name = rd.table_name)
SELECT * FROM c WHERE contains(table_name, 'job_postings')"""
