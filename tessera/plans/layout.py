"""Table layout, lifecycle and modelling jobs: partitioned layouts, schema
evolution, retention, exports, star schemas, data vault, entitlements,
fan-in validation and incrementally refreshed summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.modelling import hash_diff, surrogate_key
from tessera.operators.relational import band, latest_per_key
from tessera.plans.changes import dataset_fingerprint
from tessera.plans.common import POSTING_COLUMNS, current_postings
from tessera.session import fresh_path
from tessera.sources import files
from tessera.sources.tables import Tables


def postings_partitioned_layout(
    spark: SparkSession, root: str, target_bytes: int = 128 * 1024 * 1024, verify: bool = True
) -> DataFrame:
    """Postings rewritten as year/month partitions with sorted, target-sized files; returns the partition inventory.

    The file count comes from the input size over ``target_bytes`` and rows
    are range-partitioned on (year, month, company_id, job_id), so every
    partition gets a few large sorted files and no small files are produced
    (``sources.files.compact`` rewrites an existing layout the same way).
    The read-back is checked to hold the same bag of rows, and a one-month
    filter is checked to read that partition only.
    """
    p = Tables(spark, root).job_postings
    laid = p.withColumns({"year": F.year("job_posted_date"), "month": F.month("job_posted_date")})
    path = fresh_path(spark, "postings_partitioned_layout", "postings")
    n = files.file_count_for(files.input_bytes(spark, p), target_bytes)
    files.write_partitioned(laid, path, ["year", "month"], ["company_id", "job_id"], n)
    back = spark.read.parquet(path)
    if verify:
        a = dataset_fingerprint(p.select(*POSTING_COLUMNS)).first()
        b = dataset_fingerprint(back.select(*POSTING_COLUMNS)).first()
        if (a["row_count"], a["content_hash"]) != (b["row_count"], b["content_hash"]):
            raise AssertionError("partitioned layout changed the rows")
        sample = back.where(F.col("year").isNotNull()).select("year", "month").limit(1).collect()
        if sample:
            y, m = sample[0]
            files.assert_pruned(back.where((F.col("year") == y) & (F.col("month") == m)), f"year={y}/month={m}")
    inv = files.partition_inventory(back, ["year", "month"], [F.min("job_posted_date").alias("min_date"), F.max("job_posted_date").alias("max_date")])
    return inv.select(F.col("year").cast("int"), F.col("month").cast("int"), "rows", "min_date", "max_date", "files")


NEW_COLUMNS = ("job_details", "required_skills")


def postings_schema_migration(spark: SparkSession, root: str, switch: str = "2024-07-01 00:00:00") -> DataFrame:
    """Old-schema and new-schema files in one table location, read together by column name."""
    p = Tables(spark, root).job_postings
    cut = F.lit(switch).cast("timestamp")
    path = fresh_path(spark, "postings_schema_migration", "postings")
    p.where(F.col("load_timestamp") < cut).drop(*NEW_COLUMNS).write.mode("append").parquet(path)
    p.where(F.col("load_timestamp") >= cut).write.mode("append").parquet(path)
    return spark.read.option("mergeSchema", True).parquet(path).select(*POSTING_COLUMNS)


POSTINGS_SCHEMA_MIGRATION_SQL = "SELECT " + ", ".join(
    f"CASE WHEN load_timestamp < TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN NULL ELSE {c} END AS {c}" if c in NEW_COLUMNS else c
    for c in POSTING_COLUMNS
) + " FROM job_postings"


def retention_tiers(
    spark: SparkSession, root: str, as_of: str = "2024-12-31", hot_days: int = 90, cool_days: int = 365, cutoff: str = "2024-03-01"
) -> DataFrame:
    """Hot, cool and archive tiers by age; rows posted before ``cutoff`` are dropped. Written partitioned by tier."""
    p = Tables(spark, root).job_postings.select("job_id", "load_timestamp", "job_posted_date")
    d = F.col("job_posted_date")
    kept = p.where(d.isNull() | (d >= F.lit(cutoff).cast("date")))
    age = F.datediff(F.lit(as_of).cast("date"), d)
    tier = F.when(d.isNull(), "archive").when(age < hot_days, "hot").when(age < cool_days, "cool").otherwise("archive")
    path = fresh_path(spark, "retention_tiers", "postings")
    kept.withColumn("tier", tier).write.partitionBy("tier").parquet(path)
    files.write_report(spark, "retention_tiers", "deleted_rows", retention_deleted_rows(spark, root, cutoff))
    return spark.read.parquet(path).select("job_id", "load_timestamp", "job_posted_date", "tier")


def retention_deleted_rows(spark: SparkSession, root: str, cutoff: str = "2024-03-01") -> DataFrame:
    """How many rows the retention cutoff removes."""
    p = Tables(spark, root).job_postings
    return p.agg(F.count_if(F.col("job_posted_date") < F.lit(cutoff).cast("date")).alias("deleted_rows"))


RETENTION_TIERS_SQL = """SELECT job_id, load_timestamp, job_posted_date,
  CASE WHEN job_posted_date IS NULL THEN 'archive' WHEN DATE '2024-12-31' - job_posted_date < 90 THEN 'hot'
       WHEN DATE '2024-12-31' - job_posted_date < 365 THEN 'cool' ELSE 'archive' END AS tier
FROM job_postings WHERE job_posted_date IS NULL OR job_posted_date >= DATE '2024-03-01'"""


def reverse_etl_recent_postings(spark: SparkSession, root: str, as_of: str = "2024-12-31", days: int = 30) -> DataFrame:
    """Recent current postings with business flags and salary band, exported to a sink folder as JSON lines."""
    t = Tables(spark, root)
    day = F.lit(as_of).cast("date")
    cur = current_postings(t.job_postings).where((F.col("job_posted_date") >= F.date_sub(day, days)) & (F.col("job_posted_date") <= day))
    comp = t.companies.select("company_id", F.trim("name").alias("company_name"))
    s = F.col("salary_year_avg")
    out = cur.join(comp, "company_id", "left").select(
        "job_id", "company_name", F.coalesce(F.col("job_work_from_home"), F.lit(False)).alias("is_remote"),
        (s >= 150000).alias("is_high_pay"), band(s, (150000, 100000), ("High", "Mid"), "Low", "Unknown").alias("salary_band"),
        F.datediff(day, F.col("job_posted_date")).cast("int").alias("days_open"),
    )
    files.write_jsonl(out, fresh_path(spark, "reverse_etl_recent_postings", "export"))
    return out


REVERSE_ETL_RECENT_POSTINGS_SQL = """WITH cur AS (SELECT * FROM job_postings QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY load_timestamp DESC) = 1)
SELECT c.job_id, trim(m.name) AS company_name, coalesce(c.job_work_from_home, false) AS is_remote, c.salary_year_avg >= 150000 AS is_high_pay,
  CASE WHEN c.salary_year_avg IS NULL THEN 'Unknown' WHEN c.salary_year_avg >= 150000 THEN 'High' WHEN c.salary_year_avg >= 100000 THEN 'Mid' ELSE 'Low' END AS salary_band,
  CAST(DATE '2024-12-31' - c.job_posted_date AS INTEGER) AS days_open
FROM cur c LEFT JOIN companies m ON m.company_id = c.company_id
WHERE c.job_posted_date >= DATE '2024-12-01' AND c.job_posted_date <= DATE '2024-12-31'"""


STAR_DIMENSIONS = {"title": "job_title_short", "location": "job_location", "schedule": "job_schedule_type"}


def star_schema(cur: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """(dimensions, fact): distinct members with hash surrogate keys and a fact keyed by them.

    Keys depend only on the dimension name and the value, so the fact
    computes them row by row without joining back to the dimensions.
    """
    dims = {
        name: cur.select(F.col(col).alias("natural_value")).distinct().withColumn(f"{name}_key", surrogate_key(name, F.col("natural_value")))
        for name, col in STAR_DIMENSIONS.items()
    }
    fact = cur.select(
        "job_id", *[surrogate_key(name, F.col(col)).alias(f"{name}_key") for name, col in STAR_DIMENSIONS.items()],
        "salary_year_avg", "job_posted_date",
    )
    return dims, fact


def star_schema_build(spark: SparkSession, root: str) -> DataFrame:
    """Title, location and schedule dimensions plus a keyed fact; all four tables are written."""
    dims, fact = star_schema(current_postings(Tables(spark, root).job_postings))
    for name, d in dims.items():
        d.write.parquet(fresh_path(spark, "star_schema_build", f"dim_{name}"))
    path = fresh_path(spark, "star_schema_build", "fact_postings")
    fact.write.parquet(path)
    return spark.read.parquet(path)


VAULT_ATTRS = ["job_title_short", "job_location", "job_work_from_home", "salary_year_avg", "job_posted_date"]


def data_vault(postings: DataFrame) -> dict[str, DataFrame]:
    """Insert-only hubs and link, a satellite historised by hash diff, and the current view."""
    job_hk = surrogate_key("job", F.col("job_id"))
    comp_hk = surrogate_key("company", F.col("company_id"))
    hub_job = postings.groupBy("job_id").agg(F.min("load_timestamp").alias("load_ts"), F.min_by("source_system", "load_timestamp").alias("record_source")).withColumn("job_hk", job_hk)
    hub_company = postings.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(F.min("load_timestamp").alias("load_ts")).withColumn("company_hk", comp_hk)
    link = postings.where(F.col("company_id").isNotNull()).groupBy("job_id", "company_id").agg(F.min("load_timestamp").alias("load_ts")).select(
        surrogate_key("job_company", F.col("job_id"), F.col("company_id")).alias("link_hk"), job_hk.alias("job_hk"), comp_hk.alias("company_hk"), "load_ts"
    )
    deliveries = postings.dropDuplicates(["job_id", "load_timestamp"]).withColumn("hash_diff", hash_diff(*[F.col(a) for a in VAULT_ATTRS]))
    w = Window.partitionBy("job_id").orderBy("load_timestamp")
    sat = deliveries.withColumn("_prev", F.lag("hash_diff").over(w)).where(F.col("_prev").isNull() | (F.col("_prev") != F.col("hash_diff")))
    sat = sat.select(job_hk.alias("job_hk"), "job_id", F.col("load_timestamp").alias("load_ts"), "hash_diff", *VAULT_ATTRS, F.col("source_system").alias("record_source"))
    current = latest_per_key(sat, "job_hk", [F.col("load_ts").desc()])
    return {"hub_job": hub_job, "hub_company": hub_company, "link_job_company": link, "sat_job": sat, "current": current}


def data_vault_postings(spark: SparkSession, root: str) -> DataFrame:
    """Vault tables of postings written to their own folders; the current view is returned."""
    parts = data_vault(Tables(spark, root).job_postings)
    for name, df in parts.items():
        if name != "current":
            df.write.parquet(fresh_path(spark, "data_vault_postings", name))
    return parts["current"]


DEFAULT_GRANTS = (("mgr_001", 1, "New York"), ("mgr_002", 2, None), ("recruiter_all", None, None))


def entitled_rows(rows: DataFrame, grants: DataFrame, principals: DataFrame) -> DataFrame:
    """Rows each principal may see by tenant and location-prefix grants; no grant, no rows.

    Grants are a small policy table and are broadcast; a posting visible
    through several grants appears once per principal.
    """
    g = F.broadcast(grants.join(principals, "principal", "left_semi"))
    tenant_ok = F.col("g_tenant").isNull() | (F.col("tenant_id") == F.col("g_tenant"))
    loc_ok = F.col("g_prefix").isNull() | (F.col("job_location").isNotNull() & F.col("job_location").startswith(F.col("g_prefix")))
    return rows.join(g, tenant_ok & loc_ok).dropDuplicates(["principal", "job_id"])


def tenant_entitled_rows(spark: SparkSession, root: str, grants: Sequence[tuple] = DEFAULT_GRANTS) -> DataFrame:
    """Current postings visible to each granted principal (and to an unknown one, who sees none)."""
    g = spark.createDataFrame(list(grants), "principal string, g_tenant int, g_prefix string")
    principals = g.select("principal").union(spark.createDataFrame([("unknown",)], "principal string")).distinct()
    cur = current_postings(Tables(spark, root).job_postings)
    out = entitled_rows(cur, g, principals)
    return out.select("principal", "job_id", "job_title_short", "job_location", "salary_year_avg")


TENANT_ENTITLED_ROWS_SQL = """WITH cur AS (SELECT * FROM job_postings QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY load_timestamp DESC) = 1),
g AS (SELECT * FROM (VALUES ('mgr_001', 1, 'New York'), ('mgr_002', 2, NULL), ('recruiter_all', NULL, NULL)) t(principal, tenant, prefix))
SELECT DISTINCT g.principal, c.job_id, c.job_title_short, c.job_location, c.salary_year_avg
FROM cur c JOIN g ON (g.tenant IS NULL OR c.tenant_id = g.tenant)
  AND (g.prefix IS NULL OR (c.job_location IS NOT NULL AND starts_with(c.job_location, g.prefix)))"""


def fan_in(df: DataFrame, source_col: str, invalid_by_source: dict[str, object], default_invalid, key: str, order) -> tuple[DataFrame, DataFrame]:
    """(current valid rows, rejects): each source validated by its own rule, in one scan.

    The per-source rules become one ``CASE`` on the source column, so
    validation fans out by source without reading the table once per source;
    the valid rows of all sources are then deduplicated globally per key.
    """
    rule = None
    for src, pred in invalid_by_source.items():
        rule = F.when(F.col(source_col) == src, pred) if rule is None else rule.when(F.col(source_col) == src, pred)
    rule = default_invalid if rule is None else rule.otherwise(default_invalid)
    tagged = df.withColumn("_invalid", F.coalesce(rule, F.lit(False)))
    valid = tagged.where(~F.col("_invalid")).drop("_invalid")
    rejects = tagged.where(F.col("_invalid")).drop("_invalid")
    return latest_per_key(valid, key, order), rejects


def source_fan_in(spark: SparkSession, root: str) -> DataFrame:
    """Per-source validation, rejects written partitioned by source, one current valid row per job across sources."""
    p = Tables(spark, root).job_postings
    invalid = (F.col("salary_year_avg") > 500000) | F.col("job_posted_date").isNull()
    best, rejects = fan_in(p, "source_system", {}, invalid, "job_id", [F.col("load_timestamp").desc()])
    rejects.write.partitionBy("source_system").parquet(fresh_path(spark, "source_fan_in", "rejects"))
    return best.select("job_id", "source_system", "load_timestamp", "salary_year_avg")


SOURCE_FAN_IN_SQL = """SELECT job_id, source_system, load_timestamp, salary_year_avg FROM job_postings
WHERE NOT coalesce(salary_year_avg > 500000 OR job_posted_date IS NULL, false)
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY load_timestamp DESC) = 1"""


def location_sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("job_location").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count("salary_year_avg").alias("salaried"),
        F.sum("salary_year_avg").cast("decimal(20,2)").alias("salary_sum"),
    )


def refresh_summary(summary: DataFrame, delta: DataFrame) -> DataFrame:
    """Add a delta's sums and counts to the touched groups and insert new ones (NULL is a group)."""
    d = delta.select(F.col("job_location").alias("_loc"), F.col("deliveries").alias("_d"), F.col("salaried").alias("_s"), F.col("salary_sum").alias("_sum"))
    j = summary.join(d, summary["job_location"].eqNullSafe(d["_loc"]), "full_outer")

    def add(a: str, b: str):
        return F.coalesce(F.col(a), F.lit(0)) + F.coalesce(F.col(b), F.lit(0))

    total = F.when(F.col("salary_sum").isNull() & F.col("_sum").isNull(), F.lit(None)).otherwise(add("salary_sum", "_sum"))
    return j.select(
        F.when(F.col("deliveries").isNotNull(), F.col("job_location")).otherwise(F.col("_loc")).alias("job_location"),
        add("deliveries", "_d").cast("bigint").alias("deliveries"), add("salaried", "_s").cast("bigint").alias("salaried"),
        total.cast("decimal(20,2)").alias("salary_sum"),
    )


def refresh_location_summary(spark: SparkSession, root: str, split: str = "2024-07-01 00:00:00") -> DataFrame:
    """Location salary summary built before ``split`` and refreshed incrementally with later deliveries."""
    p = Tables(spark, root).job_postings
    cut = F.lit(split).cast("timestamp")
    first = fresh_path(spark, "refresh_location_summary", "summary_v1")
    location_sums(p.where(F.col("load_timestamp") < cut)).write.parquet(first)
    refreshed = refresh_summary(spark.read.parquet(first), location_sums(p.where(F.col("load_timestamp") >= cut)))
    second = fresh_path(spark, "refresh_location_summary", "summary_v2")
    refreshed.write.parquet(second)
    out = spark.read.parquet(second)
    return out.withColumn("avg_salary", F.when(F.col("salaried") > 0, F.col("salary_sum").cast("double") / F.col("salaried")))


REFRESH_LOCATION_SUMMARY_SQL = """SELECT job_location, count(*) AS deliveries, count(salary_year_avg) AS salaried,
  CAST(sum(salary_year_avg) AS DECIMAL(20,2)) AS salary_sum,
  CASE WHEN count(salary_year_avg) > 0 THEN CAST(sum(salary_year_avg) AS DOUBLE) / count(salary_year_avg) END AS avg_salary
FROM job_postings GROUP BY job_location"""


def resolve_references(refs: DataFrame, targets: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Resolve (target_type, target_id) references to the matching row of one of several tables.

    Targets are unioned into one (type, id, label) table, so the references
    need a single equi-join on (type, id) instead of one join per type.
    """
    union = None
    for kind, (df, id_col, label_col) in targets.items():
        part = df.select(
            F.lit(kind).alias("target_type"), F.col(id_col).cast("bigint").alias("target_id"),
            F.col(label_col).cast("string").alias("target_label"), F.lit(True).alias("_hit"),
        )
        union = part if union is None else union.unionByName(part)
    union = union.dropDuplicates(["target_type", "target_id"])
    out = refs.join(union, ["target_type", "target_id"], "left")
    return out.withColumn("resolved", F.col("_hit").isNotNull()).drop("_hit")


def posting_reference_targets(spark: SparkSession, root: str) -> dict[str, tuple[DataFrame, str, str]]:
    """The three reference targets: companies, employees and current postings."""
    t = Tables(spark, root)
    return {
        "company": (t.companies, "company_id", "name"),
        "employee": (t.employees, "employee_id", "name"),
        "job_posting": (current_postings(t.job_postings), "job_id", "job_title_short"),
    }
