"""Reporting jobs over current job postings.

Every job works on the current version of each posting (the latest delivery
per job_id) and returns a DataFrame.  Constants named ``*_SQL`` state the same
result in DuckDB SQL over views named like the tables; the tests compare the
two.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.flags import POSTING_FLAGS, has_all_bits, unpack
from tessera.functions.text import normalise_place, skill_key, years_of_experience
from tessera.operators import aggregates as agg
from tessera.operators.relational import band, nth_highest, top_n_per_group
from tessera.operators.windows import daily_range_average, global_row_number, grouped_running_totals, ntile_of
from tessera.plans.common import POSTING_COLUMNS, current_postings
from tessera.sources.tables import Tables

CURRENT_CTE = """cur AS (
  SELECT * FROM job_postings
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY load_timestamp DESC) = 1
)"""


def _current(spark: SparkSession, root: str) -> DataFrame:
    return current_postings(Tables(spark, root).job_postings)


def postings_current(spark: SparkSession, root: str) -> DataFrame:
    """Current version of every posting, all columns unchanged."""
    return _current(spark, root).select(*POSTING_COLUMNS)


POSTINGS_CURRENT_SQL = f"WITH {CURRENT_CTE} SELECT {', '.join(POSTING_COLUMNS)} FROM cur"


def company_salary_report(spark: SparkSession, root: str, threshold: float = 120000) -> DataFrame:
    """Companies whose mean posted salary exceeds ``threshold``, highest first.

    Salaries are averaged per company first (partial aggregation), then the
    one-row-per-company result meets the company dimension.
    """
    t = Tables(spark, root)
    cur = _current(spark, root).where(F.col("company_id").isNotNull() & F.col("salary_year_avg").isNotNull())
    per_company = cur.groupBy("company_id").agg(
        F.sum("salary_year_avg").alias("_sum"), F.count(F.lit(1)).alias("postings")
    ).where(F.col("_sum") > F.lit(Decimal(str(threshold))) * F.col("postings"))
    out = per_company.join(t.companies.select("company_id", F.col("name").alias("company_name")), "company_id")
    return out.select(
        "company_id", "company_name", agg.rounded_ratio(F.col("_sum"), F.col("postings")).cast("decimal(12,0)").alias("avg_salary"), "postings"
    ).orderBy(F.col("avg_salary").desc(), "company_id")


COMPANY_SALARY_REPORT_SQL = f"""WITH {CURRENT_CTE},
agg AS (
  SELECT company_id, sum(salary_year_avg) AS s, count(*) AS postings
  FROM cur WHERE company_id IS NOT NULL AND salary_year_avg IS NOT NULL GROUP BY company_id
)
SELECT a.company_id, c.name AS company_name,
       CAST(floor((CAST(a.s * 100 AS HUGEINT) * 2 + a.postings * 100) // (a.postings * 200)) AS DECIMAL(12,0)) AS avg_salary,
       a.postings
FROM agg a JOIN companies c ON c.company_id = a.company_id
WHERE a.s > 120000 * a.postings
ORDER BY avg_salary DESC, a.company_id"""


def company_posting_counts(spark: SparkSession, root: str, min_postings: int = 10) -> DataFrame:
    """Current postings per company, zero for companies without any."""
    t = Tables(spark, root)
    counts = _current(spark, root).where(F.col("company_id").isNotNull()).groupBy("company_id").agg(
        F.count(F.lit(1)).alias("postings")
    )
    out = t.companies.select("company_id", "name").join(counts, "company_id", "left")
    out = out.withColumn("postings", F.coalesce("postings", F.lit(0)).cast("bigint"))
    return out.withColumn("is_major", F.col("postings") > min_postings)


COMPANY_POSTING_COUNTS_SQL = f"""WITH {CURRENT_CTE},
n AS (SELECT company_id, count(*) AS postings FROM cur WHERE company_id IS NOT NULL GROUP BY company_id)
SELECT c.company_id, c.name, CAST(coalesce(n.postings, 0) AS BIGINT) AS postings, coalesce(n.postings, 0) > 10 AS is_major
FROM companies c LEFT JOIN n ON n.company_id = c.company_id"""


def postings_star_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One wide reporting row per current posting: company, parent company and skill names.

    The company dimension plays two roles (company and parent); skill names
    are collected per job from the bridge before the join, so the fact side
    is never multiplied by its skills.
    """
    t = Tables(spark, root)
    comp = t.companies.select(
        "company_id", F.col("name").alias("company_name"), "industry", F.col("parent_company_id").alias("_parent")
    )
    parent = t.companies.select(F.col("company_id").alias("_parent"), F.col("name").alias("parent_company_name"))
    links = t.job_skills.select("job_id", "skill_id").distinct().join(
        t.skills.select("skill_id", skill_key(F.col("skills")).alias("_name")), "skill_id"
    )
    names = links.groupBy("job_id").agg(F.array_sort(F.collect_set("_name")).alias("skill_names"))
    cur = _current(spark, root).select("job_id", "job_title_short", "salary_year_avg", "job_posted_date", "company_id")
    out = cur.join(comp, "company_id", "left").join(parent, "_parent", "left").join(names, "job_id", "left")
    return out.select(
        "job_id", "job_title_short", "salary_year_avg", "job_posted_date", "company_id", "company_name",
        "parent_company_name", "industry",
        F.coalesce("skill_names", F.array().cast("array<string>")).alias("skill_names"),
    )


def salary_summary_stats(spark: SparkSession, root: str) -> DataFrame:
    """One row: count, mean, highest and lowest salary of current postings."""
    s = F.col("salary_year_avg")
    return _current(spark, root).agg(
        F.count(s).alias("n"), agg.exact_mean(s).alias("avg_salary"), F.max(s).alias("max_salary"), F.min(s).alias("min_salary")
    )


SALARY_SUMMARY_STATS_SQL = f"""WITH {CURRENT_CTE}
SELECT count(salary_year_avg) AS n, CAST(sum(salary_year_avg) AS DOUBLE) / nullif(count(salary_year_avg), 0) AS avg_salary,
       max(salary_year_avg) AS max_salary, min(salary_year_avg) AS min_salary FROM cur"""


def postings_above_salary(spark: SparkSession, root: str, min_salary: float = 100000, row_limit: int = 10) -> DataFrame:
    """Best-paid current postings at or above ``min_salary``, at most ``row_limit`` rows, ranked.

    The limit is part of the feature (a table function with a row limit);
    Spark plans it as a distributed top-k.
    """
    cur = _current(spark, root).where(F.col("salary_year_avg") >= F.lit(min_salary))
    top = cur.select("job_id", "job_title_short", "salary_year_avg").orderBy(
        F.col("salary_year_avg").desc(), "job_id"
    ).limit(row_limit)
    w = Window.orderBy(F.col("salary_year_avg").desc(), "job_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "job_id", "job_title_short", "salary_year_avg")


POSTINGS_ABOVE_SALARY_SQL = f"""WITH {CURRENT_CTE}
SELECT CAST(row_number() OVER (ORDER BY salary_year_avg DESC, job_id) AS INTEGER) AS rank, job_id, job_title_short, salary_year_avg
FROM cur WHERE salary_year_avg >= 100000 ORDER BY salary_year_avg DESC, job_id LIMIT 10"""


def top_salaries_per_title(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Postings at one of the ``n`` highest distinct salaries of their title (ties kept)."""
    cur = _current(spark, root).where(F.col("salary_year_avg").isNotNull())
    ranked = top_n_per_group(cur, ["job_title_short"], [F.col("salary_year_avg").desc()], n, "dense", "salary_rank")
    return ranked.select("job_title_short", "job_id", "salary_year_avg", F.col("salary_rank").cast("int"))


TOP_SALARIES_PER_TITLE_SQL = f"""WITH {CURRENT_CTE},
r AS (SELECT job_title_short, job_id, salary_year_avg,
        CAST(dense_rank() OVER (PARTITION BY job_title_short ORDER BY salary_year_avg DESC) AS INTEGER) AS salary_rank
      FROM cur WHERE salary_year_avg IS NOT NULL)
SELECT * FROM r WHERE salary_rank <= 3"""


def nth_highest_salary(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """The n-th highest distinct current salary; one NULL row when there is none."""
    return nth_highest(_current(spark, root), "salary_year_avg", n, "nth_salary")


NTH_HIGHEST_SALARY_SQL = f"""WITH {CURRENT_CTE},
d AS (SELECT DISTINCT salary_year_avg AS v FROM cur WHERE salary_year_avg IS NOT NULL)
SELECT (SELECT v FROM d ORDER BY v DESC LIMIT 1 OFFSET 1) AS nth_salary"""


def weighted_salary_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Location means re-aggregated from (location, title) cells by salary sums and counts."""
    cur = _current(spark, root)
    cells = cur.groupBy("job_location", "job_title_short").agg(
        F.sum("salary_year_avg").alias("salary_sum"), F.count("salary_year_avg").alias("salaried"), F.count(F.lit(1)).alias("postings")
    )
    out = cells.groupBy("job_location").agg(
        F.sum("postings").alias("postings"), F.sum("salaried").alias("salaried"), F.sum("salary_sum").alias("_sum")
    )
    return out.select(
        "job_location", "postings", "salaried",
        F.when(F.col("salaried") > 0, F.col("_sum").cast("double") / F.col("salaried")).alias("avg_salary"),
    )


WEIGHTED_SALARY_ROLLUP_SQL = f"""WITH {CURRENT_CTE}
SELECT job_location, count(*) AS postings, count(salary_year_avg) AS salaried,
       CASE WHEN count(salary_year_avg) > 0 THEN CAST(sum(salary_year_avg) AS DOUBLE) / count(salary_year_avg) END AS avg_salary
FROM cur GROUP BY job_location"""


def daily_postings_spine(spark: SparkSession, root: str) -> DataFrame:
    """Posting counts per (date, title) over a min-to-max date spine, zero-filled.

    The spine is generated per title from the one-row date bounds with
    ``explode(sequence())``; its size is days x titles, independent of rows.
    """
    cur = _current(spark, root).where(F.col("job_posted_date").isNotNull())
    counts = cur.groupBy(F.col("job_posted_date").alias("date"), "job_title_short").agg(
        F.count(F.lit(1)).alias("postings"), F.count("salary_year_avg").alias("salaried")
    )
    bounds = counts.agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    titles = _current(spark, root).select("job_title_short").distinct()
    grid = titles.join(F.broadcast(bounds), how="inner").select(
        F.explode(F.sequence("_lo", "_hi")).alias("date"), "job_title_short"
    )
    out = grid.join(counts, ["date", "job_title_short"], "left")
    return out.select(
        "date", "job_title_short",
        F.coalesce("postings", F.lit(0)).cast("bigint").alias("postings"),
        F.coalesce("salaried", F.lit(0)).cast("bigint").alias("salaried"),
    )


DAILY_POSTINGS_SPINE_SQL = f"""WITH {CURRENT_CTE},
b AS (SELECT min(job_posted_date) AS lo, max(job_posted_date) AS hi FROM cur),
spine AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b),
t AS (SELECT DISTINCT job_title_short FROM cur),
c AS (SELECT job_posted_date AS date, job_title_short, count(*) AS postings, count(salary_year_avg) AS salaried
      FROM cur WHERE job_posted_date IS NOT NULL GROUP BY ALL)
SELECT s.date, t.job_title_short, CAST(coalesce(c.postings, 0) AS BIGINT) AS postings, CAST(coalesce(c.salaried, 0) AS BIGINT) AS salaried
FROM spine s CROSS JOIN t LEFT JOIN c ON c.date = s.date AND c.job_title_short = t.job_title_short"""


def company_posting_islands(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive posting days per company."""
    from tessera.operators.events import islands

    cur = _current(spark, root).where(F.col("company_id").isNotNull() & F.col("job_posted_date").isNotNull())
    daily = cur.groupBy("company_id", "job_posted_date").agg(F.count(F.lit(1)).alias("_n"))
    out = islands(daily, ["company_id"], "job_posted_date", "_n")
    return out.select("company_id", "island_start", "island_end", "days", F.col("rows").cast("bigint").alias("postings"))


COMPANY_POSTING_ISLANDS_SQL = f"""WITH {CURRENT_CTE},
d AS (SELECT company_id, job_posted_date AS d, count(*) AS n FROM cur
      WHERE company_id IS NOT NULL AND job_posted_date IS NOT NULL GROUP BY ALL),
g AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY company_id ORDER BY d) AS INTEGER) AS grp FROM d)
SELECT company_id, min(d) AS island_start, max(d) AS island_end, CAST(max(d) - min(d) + 1 AS INTEGER) AS days,
       CAST(sum(n) AS BIGINT) AS postings
FROM g GROUP BY company_id, grp"""


def location_posting_sessions(spark: SparkSession, root: str, gap_days: int = 7) -> DataFrame:
    """Bursts of postings per location, split after more than ``gap_days`` quiet days.

    Sessions are found over distinct (location, date) pairs, so a location
    holding many postings costs one row per day in the window.
    """
    from tessera.operators.events import sessionise_days

    cur = _current(spark, root).where(F.col("job_location").isNotNull() & F.col("job_posted_date").isNotNull())
    days = cur.select("job_location", F.col("job_posted_date").alias("d")).distinct()
    sess = sessionise_days(days, ["job_location"], "d", gap_days)
    titled = cur.select("job_location", F.col("job_posted_date").alias("d"), "job_title_short").join(sess, ["job_location", "d"])
    out = titled.groupBy("job_location", "session_no").agg(
        F.count_distinct("job_title_short").alias("distinct_titles"), F.min("d").alias("session_start"), F.max("d").alias("session_end")
    )
    return out.withColumn("span_days", F.datediff("session_end", "session_start").cast("int"))


LOCATION_POSTING_SESSIONS_SQL = f"""WITH {CURRENT_CTE},
d AS (SELECT DISTINCT job_location, job_posted_date AS d FROM cur WHERE job_location IS NOT NULL AND job_posted_date IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(d) OVER w IS NULL OR d - lag(d) OVER w > 7 THEN 1 ELSE 0 END AS st
      FROM d WINDOW w AS (PARTITION BY job_location ORDER BY d)),
s AS (SELECT job_location, d, CAST(sum(st) OVER (PARTITION BY job_location ORDER BY d ROWS UNBOUNDED PRECEDING) AS INTEGER) AS session_no FROM f)
SELECT s.job_location, s.session_no, count(DISTINCT c.job_title_short) AS distinct_titles,
       min(s.d) AS session_start, max(s.d) AS session_end, CAST(max(s.d) - min(s.d) AS INTEGER) AS span_days
FROM s JOIN cur c ON c.job_location = s.job_location AND c.job_posted_date = s.d
GROUP BY s.job_location, s.session_no"""


def skill_top_locations(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Per skill, the ``k`` locations whose current postings ask for it most."""
    cur = _current(spark, root).where(F.col("job_location").isNotNull())
    skills = cur.select("job_id", "job_location", F.explode("required_skills").alias("_s")).select(
        "job_id", "job_location", skill_key(F.col("_s.skill_name")).alias("skill")
    ).where(F.col("skill").isNotNull()).distinct()
    counts = skills.groupBy("skill", "job_location").agg(F.count(F.lit(1)).alias("postings"))
    ranked = top_n_per_group(counts, ["skill"], [F.col("postings").desc(), F.col("job_location")], k, "row", "rank")
    return ranked.select("skill", "job_location", "postings", F.col("rank").cast("int"))


SKILL_TOP_LOCATIONS_SQL = f"""WITH {CURRENT_CTE},
s AS (SELECT DISTINCT job_id, job_location, lower(trim(u.s.skill_name)) AS skill
      FROM (SELECT job_id, job_location, unnest(required_skills) AS s FROM cur WHERE job_location IS NOT NULL) u),
c AS (SELECT skill, job_location, count(*) AS postings FROM s WHERE skill IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY skill ORDER BY postings DESC, job_location) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 3"""


def company_postings_nested(spark: SparkSession, root: str) -> DataFrame:
    """One document per company: attributes as a struct, current postings as an ordered array."""
    t = Tables(spark, root)
    cur = _current(spark, root).where(F.col("company_id").isNotNull())
    docs = cur.groupBy("company_id").agg(
        F.sort_array(F.collect_list(F.struct("job_posted_date", "job_id", "job_title_short", "salary_year_avg"))).alias("_p"),
        F.count_if(F.col("job_work_from_home")).alias("n_remote"),
    )
    postings = F.transform(
        "_p",
        lambda p: F.struct(
            p["job_id"].alias("job_id"), p["job_title_short"].alias("job_title_short"),
            p["salary_year_avg"].alias("salary_year_avg"), p["job_posted_date"].alias("job_posted_date"),
        ),
    )
    comp = t.companies.select("company_id", F.struct("name", "industry", "hq_country").alias("company"))
    return comp.join(docs, "company_id").select("company_id", "company", postings.alias("postings"), "n_remote")


def job_details_extract(spark: SparkSession, root: str) -> DataFrame:
    """Typed columns from the details JSON; missing keys and documents give NULL."""
    d = F.col("job_details")
    keys = F.json_object_keys(d)
    return _current(spark, root).select(
        "job_id",
        F.get_json_object(d, "$.seniority").alias("seniority"),
        F.get_json_object(d, "$.remote_policy").alias("remote_policy"),
        F.get_json_object(d, "$.requirements.years").try_cast("int").alias("required_years"),
        F.get_json_object(d, "$.requirements.degree").alias("degree"),
        F.json_array_length(F.get_json_object(d, "$.benefits")).alias("benefit_count"),
        F.when(keys.isNotNull(), F.array_contains(keys, "requirements")).alias("has_requirements"),
    )


def salary_percentiles_by_title(spark: SparkSession, root: str, min_median: float | None = None) -> DataFrame:
    """Exact interpolated median and quartiles, and the discrete 75th percentile, per title."""
    out = agg.percentiles(
        _current(spark, root), ["job_title_short"], "salary_year_avg",
        {"median": 0.5, "p25": 0.25, "p75": 0.75}, {"p75_disc": 0.75},
    )
    out = out.select("job_title_short", "n", "median", "p25", "p75", F.col("p75_disc").cast("decimal(10,2)"))
    return out if min_median is None else out.where(F.col("median") > F.lit(min_median))


SALARY_PERCENTILES_BY_TITLE_SQL = f"""WITH {CURRENT_CTE}
SELECT job_title_short, count(salary_year_avg) AS n,
  quantile_cont(CAST(salary_year_avg AS DOUBLE), 0.5) AS median,
  quantile_cont(CAST(salary_year_avg AS DOUBLE), 0.25) AS p25,
  quantile_cont(CAST(salary_year_avg AS DOUBLE), 0.75) AS p75,
  CAST(percentile_disc(0.75) WITHIN GROUP (ORDER BY salary_year_avg) AS DECIMAL(10,2)) AS p75_disc
FROM cur WHERE salary_year_avg IS NOT NULL GROUP BY job_title_short"""


def salary_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Counts and mean salary by (location, title), location subtotals and a grand total."""
    out = agg.grouping_sets(
        _current(spark, root), [["job_location", "job_title_short"], ["job_location"], []],
        [F.count(F.lit(1)).alias("postings"), agg.exact_mean("salary_year_avg").alias("avg_salary")],
        "level",
    )
    return out.select("job_location", "job_title_short", F.col("level").cast("int"), "postings", "avg_salary")


SALARY_ROLLUP_SQL = f"""WITH {CURRENT_CTE}
SELECT job_location, job_title_short, CAST(grouping(job_location, job_title_short) AS INTEGER) AS level,
       count(*) AS postings, CAST(sum(salary_year_avg) AS DOUBLE) / nullif(count(salary_year_avg), 0) AS avg_salary
FROM cur GROUP BY GROUPING SETS ((job_location, job_title_short), (job_location), ())"""


def posting_cube(spark: SparkSession, root: str) -> DataFrame:
    """Every grouping of title, schedule type and remote flag with counts and salary totals."""
    out = agg.cube(
        _current(spark, root), ["job_title_short", "job_schedule_type", "job_work_from_home"],
        [F.count(F.lit(1)).alias("postings"), F.sum("salary_year_avg").alias("salary_sum")],
    )
    return out.select(
        "job_title_short", "job_schedule_type", "job_work_from_home", F.col("grouping_id").cast("int"), "postings",
        F.col("salary_sum").cast("decimal(20,2)"),
    )


POSTING_CUBE_SQL = f"""WITH {CURRENT_CTE}
SELECT job_title_short, job_schedule_type, job_work_from_home,
       CAST(grouping(job_title_short, job_schedule_type, job_work_from_home) AS INTEGER) AS grouping_id,
       count(*) AS postings, CAST(sum(salary_year_avg) AS DECIMAL(20,2)) AS salary_sum
FROM cur GROUP BY CUBE (job_title_short, job_schedule_type, job_work_from_home)"""


def location_normalised_counts(spark: SparkSession, root: str) -> DataFrame:
    """Postings per normalised location, with the number of raw spellings folded into it."""
    cur = _current(spark, root).where(F.col("job_location").isNotNull())
    return cur.groupBy(normalise_place(F.col("job_location")).alias("location")).agg(
        F.count(F.lit(1)).alias("postings"), F.count_distinct("job_location").alias("distinct_raw_forms")
    )


def salary_band_counts(
    spark: SparkSession, root: str, edges: Sequence[float] = (150000, 100000), labels: Sequence[str] = ("High", "Mid"),
    low_label: str = "Low", null_label: str = "Unknown",
) -> DataFrame:
    """Postings and mean salary per (title, salary band)."""
    cur = _current(spark, root).withColumn("band", band(F.col("salary_year_avg"), edges, labels, low_label, null_label))
    return cur.groupBy("job_title_short", "band").agg(
        F.count(F.lit(1)).alias("postings"), agg.exact_mean("salary_year_avg").alias("avg_salary")
    )


SALARY_BAND_COUNTS_SQL = f"""WITH {CURRENT_CTE}
SELECT job_title_short,
  CASE WHEN salary_year_avg IS NULL THEN 'Unknown' WHEN salary_year_avg >= 150000 THEN 'High'
       WHEN salary_year_avg >= 100000 THEN 'Mid' ELSE 'Low' END AS band,
  count(*) AS postings, CAST(sum(salary_year_avg) AS DOUBLE) / nullif(count(salary_year_avg), 0) AS avg_salary
FROM cur GROUP BY ALL"""


def title_month_pivot(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Crosstab: one row per title, one count column per month of ``year``."""
    cur = _current(spark, root).where(F.year("job_posted_date") == year)
    names = [f"m{m:02d}" for m in range(1, 13)]
    wide = agg.pivot_counts(cur, ["job_title_short"], F.month("job_posted_date"), list(range(1, 13)), names)
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    return wide.withColumn("total", total.cast("bigint"))


TITLE_MONTH_PIVOT_SQL = f"""WITH {CURRENT_CTE}
SELECT job_title_short,
  {", ".join(f"count(*) FILTER (WHERE month(job_posted_date) = {m}) AS m{m:02d}" for m in range(1, 13))},
  count(*) AS total
FROM cur WHERE year(job_posted_date) = 2024 GROUP BY job_title_short"""


def salary_above_title_average(spark: SparkSession, root: str) -> DataFrame:
    """Current postings paid strictly above their title's mean salary.

    The mean is an aggregate per title joined back (one row per title), not a
    window, so no task has to hold a whole title.
    """
    cur = _current(spark, root)
    means = cur.groupBy("job_title_short").agg(
        agg.exact_mean("salary_year_avg").alias("title_avg"), F.sum("salary_year_avg").alias("_sum"), F.count("salary_year_avg").alias("_n")
    )
    out = cur.join(means, "job_title_short").where(F.col("salary_year_avg") * F.col("_n") > F.col("_sum"))
    return out.select("job_id", "job_title_short", "salary_year_avg", "title_avg")


SALARY_ABOVE_TITLE_AVERAGE_SQL = f"""WITH {CURRENT_CTE},
m AS (SELECT job_title_short, CAST(sum(salary_year_avg) AS DOUBLE) / nullif(count(salary_year_avg), 0) AS title_avg,
  sum(salary_year_avg) AS s, count(salary_year_avg) AS n FROM cur GROUP BY 1)
SELECT c.job_id, c.job_title_short, c.salary_year_avg, m.title_avg
FROM cur c JOIN m USING (job_title_short) WHERE c.salary_year_avg * m.n > m.s"""


def default_anchor_jobs(cur: DataFrame, n: int = 3) -> DataFrame:
    """A reproducible handful of anchors: the ``n`` salaried current postings with the smallest ids."""
    return cur.where(F.col("salary_year_avg").isNotNull()).select("job_id").orderBy("job_id").limit(n)


def salary_peer_matches(spark: SparkSession, root: str, anchors: Sequence[int] | None = None, tolerance: float = 0.15) -> DataFrame:
    """Other postings of an anchor's title paid within +-``tolerance`` of it.

    The anchors are a caller-given handful and are broadcast; the fact side is read
    once and joined on title with a salary-range residual.
    """
    cur = _current(spark, root)
    ids = default_anchor_jobs(cur) if anchors is None else spark.createDataFrame([(int(a),) for a in anchors], "job_id bigint")
    a = cur.join(ids, "job_id", "left_semi").where(F.col("salary_year_avg").isNotNull()).select(
        F.col("job_id").alias("anchor_job_id"), F.col("job_title_short").alias("_t"), F.col("salary_year_avg").alias("_s")
    )
    lo = F.col("_s") * F.lit(1 - tolerance).cast("decimal(10,8)")
    hi = F.col("_s") * F.lit(1 + tolerance).cast("decimal(10,8)")
    cond = (F.col("job_title_short") == F.col("_t")) & (F.col("salary_year_avg") >= lo) & (F.col("salary_year_avg") <= hi) & (
        F.col("job_id") != F.col("anchor_job_id")
    )
    out = cur.join(F.broadcast(a), cond)
    return out.select(
        "anchor_job_id", F.col("job_id").alias("peer_job_id"), "job_title_short", "salary_year_avg",
        (F.col("salary_year_avg") - F.col("_s")).cast("decimal(11,2)").alias("salary_diff"),
    )


SALARY_PEER_MATCHES_SQL = f"""WITH {CURRENT_CTE},
a AS (SELECT job_id AS anchor_job_id, job_title_short AS t, salary_year_avg AS s FROM cur
      WHERE job_id IN (SELECT job_id FROM cur WHERE salary_year_avg IS NOT NULL ORDER BY job_id LIMIT 3))
SELECT a.anchor_job_id, c.job_id AS peer_job_id, c.job_title_short, c.salary_year_avg,
       CAST(c.salary_year_avg - a.s AS DECIMAL(11,2)) AS salary_diff
FROM a JOIN cur c ON c.job_title_short = a.t AND c.job_id <> a.anchor_job_id
  AND c.salary_year_avg >= a.s * 0.85 AND c.salary_year_avg <= a.s * 1.15"""


def monthly_salary_change(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month change of each title's mean salary against its previous month with postings."""
    cur = _current(spark, root).where(F.col("salary_year_avg").isNotNull() & F.col("job_posted_date").isNotNull())
    monthly = cur.groupBy("job_title_short", F.trunc("job_posted_date", "month").alias("month")).agg(
        agg.rounded_ratio(F.sum("salary_year_avg"), F.count("salary_year_avg"), 2).cast("decimal(12,2)").alias("avg_salary")
    )
    w = Window.partitionBy("job_title_short").orderBy("month")
    out = monthly.withColumn("prev_avg", F.lag("avg_salary").over(w))
    out = out.withColumn("change", (F.col("avg_salary") - F.col("prev_avg")).cast("decimal(12,2)"))
    pct = (F.signum("change").cast("int") * agg.rounded_ratio(F.abs("change") * F.lit(100), F.col("prev_avg"), 2)).cast("decimal(10,2)")
    return out.withColumn("pct_change", F.when(F.col("prev_avg") != 0, pct))


def salary_rolling_7d(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Rolling mean salary over posting dates ``d - days .. d`` across all titles."""
    cur = _current(spark, root).where(F.col("salary_year_avg").isNotNull() & F.col("job_posted_date").isNotNull())
    out = daily_range_average(cur, [], "job_posted_date", "salary_year_avg", days, "rolling_avg")
    return out.select("job_id", "job_title_short", "job_posted_date", "salary_year_avg", "rolling_avg")


SALARY_ROLLING_7D_SQL = f"""WITH {CURRENT_CTE},
c AS (SELECT * FROM cur WHERE salary_year_avg IS NOT NULL AND job_posted_date IS NOT NULL),
d AS (SELECT job_posted_date AS d, sum(salary_year_avg) AS s, count(*) AS n FROM c GROUP BY 1),
r AS (SELECT d, CAST(sum(s) OVER w AS DOUBLE) / sum(n) OVER w AS rolling_avg FROM d
      WINDOW w AS (ORDER BY d RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND CURRENT ROW))
SELECT c.job_id, c.job_title_short, c.job_posted_date, c.salary_year_avg, r.rolling_avg
FROM c JOIN r ON r.d = c.job_posted_date"""


def salary_impute_title_median(spark: SparkSession, root: str) -> DataFrame:
    """Missing salaries filled with the interpolated median of the posting's title."""
    cur = _current(spark, root)
    med = agg.percentiles(cur, ["job_title_short"], "salary_year_avg", {"_med": 0.5}).select("job_title_short", "_med")
    out = cur.join(med, "job_title_short", "left")
    own = F.col("salary_year_avg").cast("double")
    return out.select(
        "job_id", "job_title_short", F.coalesce(own, F.col("_med")).alias("salary"),
        (own.isNull() & F.col("_med").isNotNull()).alias("imputed"),
    )


SALARY_IMPUTE_TITLE_MEDIAN_SQL = f"""WITH {CURRENT_CTE},
m AS (SELECT job_title_short, quantile_cont(CAST(salary_year_avg AS DOUBLE), 0.5) AS med FROM cur
      WHERE salary_year_avg IS NOT NULL GROUP BY 1)
SELECT c.job_id, c.job_title_short, coalesce(CAST(c.salary_year_avg AS DOUBLE), m.med) AS salary,
       (c.salary_year_avg IS NULL AND m.med IS NOT NULL) AS imputed
FROM cur c LEFT JOIN m USING (job_title_short)"""


def rising_posting_days(spark: SparkSession, root: str) -> DataFrame:
    """Days with more current postings than the previous calendar day."""
    cur = _current(spark, root).where(F.col("job_posted_date").isNotNull())
    daily = cur.groupBy(F.col("job_posted_date").alias("day")).agg(F.count(F.lit(1)).alias("postings"))
    prev = daily.select(F.date_add("day", 1).alias("day"), F.col("postings").alias("previous_postings"))
    return daily.join(prev, "day").where(F.col("postings") > F.col("previous_postings"))


RISING_POSTING_DAYS_SQL = f"""WITH {CURRENT_CTE},
d AS (SELECT job_posted_date AS day, count(*) AS postings FROM cur WHERE job_posted_date IS NOT NULL GROUP BY 1)
SELECT a.day, a.postings, b.postings AS previous_postings FROM d a JOIN d b ON b.day = a.day - 1
WHERE a.postings > b.postings"""


def salary_relative_rank(spark: SparkSession, root: str) -> DataFrame:
    """Percent rank, cumulative share, title maximum and dense-rank tier per salaried posting.

    Postings are reduced to distinct (title, salary) values with their row
    counts; running counts over salaries (descending) come from a
    range-partitioned prefix sum, so a title with most of the rows is still
    spread over all tasks.  The per-title totals and maxima are one
    aggregate; everything joins back on (title, salary), so equal salaries
    share their values by construction.
    """
    cur = _current(spark, root).where(F.col("salary_year_avg").isNotNull())
    vals = cur.groupBy("job_title_short", "salary_year_avg").agg(F.count(F.lit(1)).alias("_c"))
    run = grouped_running_totals(vals, ["job_title_short"], [F.col("salary_year_avg").desc()], "_c", "_cum", "_dr")
    titles = vals.groupBy("job_title_short").agg(F.sum("_c").alias("_n"), F.max("salary_year_avg").alias("top_salary"))
    ranked = run.join(titles, "job_title_short")
    rank = F.col("_cum") - F.col("_c") + 1
    tier = F.when(F.col("_dr") <= F.ceil(F.col("_n") * 0.1), "top").when(F.col("_dr") <= F.ceil(F.col("_n") * 0.5), "upper").otherwise("lower")
    ranked = ranked.select(
        "job_title_short", "salary_year_avg",
        F.when(F.col("_n") == 1, F.lit(0.0)).otherwise((rank - 1) / (F.col("_n") - 1)).alias("rank_pct"),
        (F.col("_cum") / F.col("_n")).alias("cume"), "top_salary", tier.alias("tier"),
    )
    out = cur.select("job_id", "job_title_short", "salary_year_avg").join(ranked, ["job_title_short", "salary_year_avg"])
    return out.select("job_id", "job_title_short", "salary_year_avg", "rank_pct", "cume", "top_salary", "tier")


SALARY_RELATIVE_RANK_SQL = f"""WITH {CURRENT_CTE},
c AS (SELECT * FROM cur WHERE salary_year_avg IS NOT NULL)
SELECT job_id, job_title_short, salary_year_avg,
  CASE WHEN count(*) OVER t = 1 THEN 0.0 ELSE (rank() OVER w - 1) / (count(*) OVER t - 1) END AS rank_pct,
  cume_dist() OVER w AS cume, max(salary_year_avg) OVER t AS top_salary,
  CASE WHEN dense_rank() OVER w <= ceil(count(*) OVER t * 0.1) THEN 'top'
       WHEN dense_rank() OVER w <= ceil(count(*) OVER t * 0.5) THEN 'upper' ELSE 'lower' END AS tier
FROM c WINDOW w AS (PARTITION BY job_title_short ORDER BY salary_year_avg DESC), t AS (PARTITION BY job_title_short)"""


SEMANTIC_DIMENSIONS = ("job_title_short", "job_schedule_type", "posting_month")


def posting_metrics() -> dict:
    """The metric layer: each metric declared once as an aggregate expression."""
    s = F.col("salary_year_avg")
    return {
        "postings": F.count(F.lit(1)),
        "salaried": F.count(s),
        "avg_salary": agg.exact_mean(s),
        "remote_share": F.avg(F.when(F.col("job_work_from_home"), 1.0).otherwise(0.0)),
    }


def semantic_posting_metrics(spark: SparkSession, root: str, dims: Sequence[str] = SEMANTIC_DIMENSIONS) -> DataFrame:
    """Declared metrics at the grain the caller picks from title, schedule and posting month."""
    unknown = set(dims) - set(SEMANTIC_DIMENSIONS)
    if unknown:
        raise ValueError(f"unknown dimensions: {sorted(unknown)}")
    base = _current(spark, root).withColumn("posting_month", F.trunc("job_posted_date", "month"))
    return agg.query_metrics(base, list(dims), posting_metrics())


SEMANTIC_POSTING_METRICS_SQL = f"""WITH {CURRENT_CTE}
SELECT job_title_short, job_schedule_type, CAST(date_trunc('month', job_posted_date) AS DATE) AS posting_month,
  count(*) AS postings, count(salary_year_avg) AS salaried, CAST(sum(salary_year_avg) AS DOUBLE) / nullif(count(salary_year_avg), 0) AS avg_salary,
  avg(CASE WHEN job_work_from_home THEN 1.0 ELSE 0.0 END) AS remote_share
FROM cur GROUP BY ALL"""


def salary_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile per title with rank error about n/accuracy."""
    out = agg.approx_quantiles(
        _current(spark, root), ["job_title_short"], "salary_year_avg", {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}, accuracy
    )
    return out.select("job_title_short", "n", *[F.col(c).cast("decimal(10,2)") for c in ("p25", "p50", "p75", "p90")])


def salary_quartile_buckets(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """Equal-count salary buckets (sizes differ by at most one, larger first) with range and mean.

    Row numbers come from a range-partitioned global numbering, so the sort
    is spread over all tasks instead of one ``ntile`` window.
    """
    cur = _current(spark, root).where(F.col("salary_year_avg").isNotNull()).select("job_id", "salary_year_avg")
    numbered = global_row_number(cur, [F.col("salary_year_avg"), F.col("job_id")], "_rn")
    total = cur.agg(F.count(F.lit(1)).alias("_total"))
    bucketed = numbered.join(F.broadcast(total), how="inner").withColumn("bucket", ntile_of(F.col("_rn"), F.col("_total"), n))
    return bucketed.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("postings"), F.min("salary_year_avg").alias("min_salary"),
        F.max("salary_year_avg").alias("max_salary"), agg.exact_mean("salary_year_avg").alias("avg_salary"),
    )


SALARY_QUARTILE_BUCKETS_SQL = f"""WITH {CURRENT_CTE},
b AS (SELECT salary_year_avg, CAST(ntile(4) OVER (ORDER BY salary_year_avg, job_id) AS INTEGER) AS bucket
      FROM cur WHERE salary_year_avg IS NOT NULL)
SELECT bucket, count(*) AS postings, min(salary_year_avg) AS min_salary, max(salary_year_avg) AS max_salary,
       CAST(sum(salary_year_avg) AS DOUBLE) / nullif(count(salary_year_avg), 0) AS avg_salary FROM b GROUP BY bucket"""


def flag_mask_filter(spark: SparkSession, root: str, mask: int = 5) -> DataFrame:
    """Current postings whose flags contain every bit of ``mask``, flags unpacked."""
    cur = _current(spark, root).where(has_all_bits(F.col("job_flags"), mask))
    return cur.select("job_id", "job_flags", *unpack(F.col("job_flags"), POSTING_FLAGS))


FLAG_MASK_FILTER_SQL = f"""WITH {CURRENT_CTE}
SELECT job_id, job_flags, (job_flags & 1) <> 0 AS health_insurance, (job_flags & 2) <> 0 AS no_degree,
       (job_flags & 4) <> 0 AS visa_sponsor, (job_flags & 8) <> 0 AS urgent
FROM cur WHERE (job_flags & 5) = 5"""


def benefits_explode_counts(spark: SparkSession, root: str) -> DataFrame:
    """Postings (and remote postings) per benefit listed in the details JSON."""
    cur = _current(spark, root)
    arr = F.from_json(F.get_json_object("job_details", "$.benefits"), "array<string>")
    items = cur.select("job_id", "job_work_from_home", F.explode(arr).alias("benefit")).distinct()
    return items.groupBy("benefit").agg(
        F.count(F.lit(1)).alias("postings"), F.count_if(F.col("job_work_from_home")).alias("remote_postings")
    )


def experience_years_extract(spark: SparkSession, root: str) -> DataFrame:
    """Years of experience read from free-text titles, NULL when no phrasing matches."""
    return _current(spark, root).select("job_id", "job_title", years_of_experience(F.col("job_title")).alias("years_experience"))


EXPERIENCE_YEARS_EXTRACT_SQL = f"""WITH {CURRENT_CTE}
SELECT job_id, job_title,
  TRY_CAST(nullif(regexp_extract(job_title, '(\\d+)\\+? ?(years|yrs|year)', 1, 'i'), '') AS INTEGER) AS years_experience
FROM cur"""


def salary_to_usd(spark: SparkSession, root: str) -> DataFrame:
    """Salaries in US dollars at the latest reference rate on or before the posting date.

    Each rate is repeated for the days until the next one, so a posting finds
    its rate by currency and day; the filled table has one row per currency
    and calendar day and is broadcast.
    """
    t = Tables(spark, root)
    cur = _current(spark, root).where(
        F.col("salary_year_avg").isNotNull() & F.col("salary_currency").isNotNull() & F.col("job_posted_date").isNotNull()
    )
    rates = t.fx_rates.dropDuplicates(["currency_code", "rate_date"])
    w = Window.partitionBy("currency_code").orderBy("rate_date")
    last = t.job_postings.agg(F.max("job_posted_date").alias("_last"))
    until = F.greatest(F.col("rate_date"), F.coalesce(F.date_sub(F.lead("rate_date").over(w), 1), F.col("_last")))
    daily = rates.join(F.broadcast(last), how="inner").select(
        F.col("currency_code").alias("salary_currency"), "rate_date", F.col("usd_per_unit").alias("rate"), until.alias("_until")
    ).select("salary_currency", "rate_date", "rate", F.explode(F.sequence("rate_date", "_until")).alias("job_posted_date"))
    out = cur.join(F.broadcast(daily), ["salary_currency", "job_posted_date"], "left")
    usd = F.round(F.col("salary_year_avg") * F.col("rate"), 2).cast("decimal(14,2)")
    return out.select("job_id", "salary_year_avg", "salary_currency", "rate", "rate_date", usd.alias("salary_usd"))


SALARY_TO_USD_SQL = f"""WITH {CURRENT_CTE},
c AS (SELECT * FROM cur WHERE salary_year_avg IS NOT NULL AND salary_currency IS NOT NULL AND job_posted_date IS NOT NULL),
m AS (SELECT c.job_id, max(f.rate_date) AS rd FROM c JOIN fx_rates f
      ON f.currency_code = c.salary_currency AND f.rate_date <= c.job_posted_date GROUP BY c.job_id),
r AS (SELECT DISTINCT currency_code, rate_date, usd_per_unit FROM fx_rates)
SELECT c.job_id, c.salary_year_avg, c.salary_currency, r.usd_per_unit AS rate, m.rd AS rate_date,
       CAST(round(c.salary_year_avg * r.usd_per_unit, 2) AS DECIMAL(14,2)) AS salary_usd
FROM c LEFT JOIN m USING (job_id) LEFT JOIN r ON r.currency_code = c.salary_currency AND r.rate_date = m.rd"""


def skill_demand_by_type(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Most demanded skills per skill type over distinct tagged postings, with mean salary."""
    t = Tables(spark, root)
    jobs = t.job_postings.select("job_id").distinct()
    pairs = t.job_skills.select("job_id", "skill_id").distinct().join(jobs, "job_id", "left_semi")
    sk = t.skills.select("skill_id", skill_key(F.col("skills")).alias("skill"), F.coalesce("type", F.lit("unknown")).alias("type"))
    sal = _current(spark, root).select("job_id", "salary_year_avg")
    per = pairs.join(sk, "skill_id").join(sal, "job_id", "left").groupBy("type", "skill_id", "skill").agg(
        F.count(F.lit(1)).alias("postings"), agg.exact_mean("salary_year_avg").alias("avg_salary")
    )
    ranked = top_n_per_group(per, ["type"], [F.col("postings").desc()], n, "rank", "rank")
    return ranked.select("type", "skill_id", "skill", "postings", "avg_salary", F.col("rank").cast("int"))


SKILL_DEMAND_BY_TYPE_SQL = f"""WITH {CURRENT_CTE},
p AS (SELECT DISTINCT job_id, skill_id FROM job_skills WHERE job_id IN (SELECT job_id FROM job_postings)),
s AS (SELECT skill_id, lower(trim(skills)) AS skill, coalesce(type, 'unknown') AS type FROM skills),
g AS (SELECT s.type, s.skill_id, s.skill, count(*) AS postings, CAST(sum(c.salary_year_avg) AS DOUBLE) / nullif(count(c.salary_year_avg), 0) AS avg_salary
      FROM p JOIN s USING (skill_id) LEFT JOIN cur c USING (job_id) GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY type ORDER BY postings DESC) AS INTEGER) AS rank FROM g)
SELECT * FROM r WHERE rank <= 5"""


def jobs_with_all_skills(
    spark: SparkSession, root: str, required: Sequence[str] = ("python", "sql", "spark"), min_links: int = 3
) -> DataFrame:
    """Relational division: postings linked to every required skill, or to at least ``min_links`` skills."""
    t = Tables(spark, root)
    names = [r.strip().lower() for r in required]
    sk = t.skills.select("skill_id", skill_key(F.col("skills")).alias("_name"))
    links = t.job_skills.select("job_id", "skill_id").distinct().join(sk, "skill_id")
    known = sk.where(F.col("_name").isin(names)).agg(F.count_distinct("_name").alias("_known"))
    per = links.groupBy("job_id").agg(
        F.count_distinct(F.when(F.col("_name").isin(names), F.col("_name"))).alias("_req"),
        F.count_distinct("skill_id").alias("skills_linked"),
    )
    out = per.join(F.broadcast(known), how="inner").withColumn(
        "has_all", (F.col("_known") == len(set(names))) & (F.col("_req") == len(set(names)))
    )
    return out.where(F.col("has_all") | (F.col("skills_linked") >= min_links)).select("job_id", "has_all", "skills_linked")


JOBS_WITH_ALL_SKILLS_SQL = """WITH s AS (SELECT skill_id, lower(trim(skills)) AS name FROM skills),
l AS (SELECT DISTINCT j.job_id, j.skill_id, s.name FROM job_skills j JOIN s USING (skill_id)),
k AS (SELECT count(DISTINCT name) AS known FROM s WHERE name IN ('python', 'sql', 'spark')),
p AS (SELECT job_id, count(DISTINCT name) FILTER (WHERE name IN ('python', 'sql', 'spark')) AS req,
             count(DISTINCT skill_id) AS skills_linked FROM l GROUP BY job_id)
SELECT job_id, (k.known = 3 AND req = 3) AS has_all, skills_linked FROM p, k
WHERE (k.known = 3 AND req = 3) OR skills_linked >= 3"""


PROFICIENCY_ORDER = ("beginner", "intermediate", "advanced", "expert")


def skills_bridge(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(bridge, unmatched): unique (job_id, skill_id) pairs from the nested skill list, and
    the count of listed names that match no skill."""
    t = Tables(spark, root)
    items = _current(spark, root).select("job_id", F.explode("required_skills").alias("_s")).select(
        "job_id", skill_key(F.col("_s.skill_name")).alias("_name"), F.col("_s.proficiency_level").alias("_lvl")
    )
    sk = t.skills.select("skill_id", skill_key(F.col("skills")).alias("_name"))
    order = F.array(*[F.lit(x) for x in PROFICIENCY_ORDER])
    pos = F.array_position(order, F.lower(F.col("_lvl")))
    matched = items.join(sk, "_name")
    bridge = matched.groupBy("job_id", "skill_id").agg(F.max(F.when(pos > 0, pos)).alias("_p"))
    bridge = bridge.select("job_id", "skill_id", F.when(F.col("_p").isNotNull(), F.element_at(order, F.col("_p").cast("int"))).alias("proficiency"))
    unmatched = items.join(sk, "_name", "left_anti").agg(F.count(F.lit(1)).alias("unmatched_names"))
    return bridge, unmatched


def skills_bridge_from_nested(spark: SparkSession, root: str) -> DataFrame:
    """Unique posting-to-skill bridge from the nested list, with the highest listed proficiency;
    the number of listed names matching no skill is reported."""
    from tessera.sources.files import write_report

    bridge, unmatched = skills_bridge(spark, root)
    write_report(spark, "skills_bridge_from_nested", "unmatched_names", unmatched)
    return bridge


def company_tops(spark: SparkSession, companies: DataFrame) -> DataFrame:
    """(company_id, top_company_id): follow parents to a root, a missing parent or a loop.

    Each step joins the open chains to the parent table once; chains close
    when the next parent is NULL, unknown or already on the chain.
    """
    par = companies.select(F.col("company_id").alias("_c"), F.col("parent_company_id").alias("_p"))
    state = par.select(F.col("_c").alias("company_id"), F.col("_c").alias("cur"), F.array("_c").alias("seen"))
    done = None
    while True:
        nxt = state.join(par, state["cur"] == par["_c"], "left").join(
            par.select(F.col("_c").alias("_known")), F.col("_p") == F.col("_known"), "left"
        )
        stop = F.col("_p").isNull() | F.col("_known").isNull() | F.array_contains("seen", F.col("_p"))
        finished = nxt.where(stop).select("company_id", F.col("cur").alias("top_company_id"))
        done = finished if done is None else done.unionByName(finished)
        state = nxt.where(~stop).select("company_id", F.col("_p").alias("cur"), F.concat("seen", F.array("_p")).alias("seen"))
        state = state.checkpoint()
        if state.isEmpty():
            break
    return done


def company_group_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Current postings rolled up to each company's top parent company."""
    from tessera.session import work_root

    work_root(spark)
    t = Tables(spark, root)
    tops = company_tops(spark, t.companies)
    cur = _current(spark, root).where(F.col("company_id").isNotNull()).join(tops, "company_id")
    return cur.groupBy("top_company_id").agg(
        F.count_distinct("company_id").alias("companies"), F.count(F.lit(1)).alias("postings"),
        agg.exact_mean("salary_year_avg").alias("avg_salary"),
    )


COMPANY_GROUP_ROLLUP_SQL = f"""WITH RECURSIVE {CURRENT_CTE},
walk(company_id, cur, seen, done) AS (
  SELECT company_id, company_id, [company_id], false FROM companies
  UNION ALL
  SELECT w.company_id,
         CASE WHEN p.parent_company_id IS NULL OR k.company_id IS NULL OR list_contains(w.seen, p.parent_company_id)
              THEN w.cur ELSE p.parent_company_id END,
         list_append(w.seen, p.parent_company_id),
         p.parent_company_id IS NULL OR k.company_id IS NULL OR list_contains(w.seen, p.parent_company_id)
  FROM walk w JOIN companies p ON p.company_id = w.cur LEFT JOIN companies k ON k.company_id = p.parent_company_id
  WHERE NOT w.done
),
tops AS (SELECT company_id, cur AS top_company_id FROM walk WHERE done)
SELECT t.top_company_id, count(DISTINCT c.company_id) AS companies, count(*) AS postings,
       CAST(sum(c.salary_year_avg) AS DOUBLE) / nullif(count(c.salary_year_avg), 0) AS avg_salary
FROM cur c JOIN tops t USING (company_id) GROUP BY t.top_company_id"""


def salary_cleaning(cur: DataFrame, cap: float = 500000, floor: float = 20000) -> DataFrame:
    """Cap absurd salaries, null implausibly low ones, and record a status."""
    s = F.col("salary_year_avg")
    clean = F.when(s > F.lit(cap), F.lit(cap).cast("decimal(10,2)")).when(s < F.lit(floor), F.lit(None)).otherwise(s)
    status = F.when((s > F.lit(cap)) | (s < F.lit(floor)), "outlier_cleaned").when(s.isNull(), "missing").otherwise("pass")
    return cur.withColumn("clean_salary", clean.cast("decimal(10,2)")).withColumn("status", status)


def salary_outlier_cleaning(spark: SparkSession, root: str, cap: float = 500000, floor: float = 20000) -> DataFrame:
    """Original and cleaned salary with a cleaning status per current posting."""
    return salary_cleaning(_current(spark, root), cap, floor).select("job_id", "salary_year_avg", "clean_salary", "status")


SALARY_OUTLIER_CLEANING_SQL = f"""WITH {CURRENT_CTE}
SELECT job_id, salary_year_avg,
  CAST(CASE WHEN salary_year_avg > 500000 THEN 500000 WHEN salary_year_avg < 20000 THEN NULL ELSE salary_year_avg END AS DECIMAL(10,2)) AS clean_salary,
  CASE WHEN salary_year_avg > 500000 OR salary_year_avg < 20000 THEN 'outlier_cleaned'
       WHEN salary_year_avg IS NULL THEN 'missing' ELSE 'pass' END AS status
FROM cur"""


def canary_salary_compare(spark: SparkSession, root: str, pct: int = 10) -> DataFrame:
    """Old against new salary logic on the ``job_id mod 100 < pct`` canary slice."""
    cur = salary_cleaning(_current(spark, root).where(F.pmod("job_id", F.lit(100)) < pct))
    old, new = F.col("salary_year_avg"), F.col("clean_salary")
    out = cur.agg(
        F.count(F.lit(1)).alias("canary_rows"),
        agg.exact_mean(old).alias("old_mean"), agg.exact_mean(new).alias("new_mean"),
        F.coalesce(F.max(F.abs(old - new)), F.lit(0)).cast("decimal(10,2)").alias("max_abs_diff"),
        F.count_if(old.isNotNull() & new.isNull()).alias("nulls_added"),
        F.count_if(old.isNull() & new.isNotNull()).alias("nulls_removed"),
    )
    return out


def junk_dimension(cur: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(dimension, fact): one key per distinct flag combination, and the fact keyed by it.

    The combinations are few by nature, so numbering them in one window and
    broadcasting them back is bounded work.
    """
    flags = cur.select(
        "*", (F.col("job_flags").bitwiseAND(1) != 0).alias("health_insurance"), (F.col("job_flags").bitwiseAND(8) != 0).alias("urgent")
    )
    cols = ["job_work_from_home", "job_schedule_type", "health_insurance", "urgent"]
    combos = flags.groupBy(*cols).agg(F.count(F.lit(1)).alias("postings"))
    dim = combos.withColumn("junk_key", F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_first() for c in cols])).cast("int"))
    keyed = dim.select("junk_key", *cols)
    cond = [flags[c].eqNullSafe(keyed[c]) for c in cols]
    fact = flags.join(F.broadcast(keyed), cond).select("job_id", "junk_key", "salary_year_avg", "job_posted_date")
    return dim.select("junk_key", *cols, "postings"), fact


def junk_flag_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Junk dimension of posting flags with postings per combination; the fact is written with the key."""
    from tessera.session import fresh_path

    dim, fact = junk_dimension(_current(spark, root))
    fact.write.parquet(fresh_path(spark, "junk_flag_dimension", "fact"))
    return dim


JUNK_FLAG_DIMENSION_SQL = f"""WITH {CURRENT_CTE},
f AS (SELECT job_work_from_home, job_schedule_type, (job_flags & 1) <> 0 AS health_insurance, (job_flags & 8) <> 0 AS urgent FROM cur),
g AS (SELECT job_work_from_home, job_schedule_type, health_insurance, urgent, count(*) AS postings FROM f GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY job_work_from_home NULLS FIRST, job_schedule_type NULLS FIRST,
       health_insurance NULLS FIRST, urgent NULLS FIRST) AS INTEGER) AS junk_key, * FROM g"""


COMPANY_ATTRIBUTES = ("industry", "hq_country", "size_band")


def company_attributes_long(spark: SparkSession, root: str) -> DataFrame:
    """Company descriptive columns as one row per (company, attribute) with a value."""
    return agg.unpivot_non_null(Tables(spark, root).companies, ["company_id"], list(COMPANY_ATTRIBUTES), "attribute", "value")


COMPANY_ATTRIBUTES_LONG_SQL = """SELECT company_id, attribute, value FROM (
  UNPIVOT (SELECT company_id, industry, hq_country, size_band FROM companies)
  ON industry, hq_country, size_band INTO NAME attribute VALUE value)"""


POSTINGS_STAR_FLATTEN_SQL = f"""WITH {CURRENT_CTE},
n AS (SELECT j.job_id, list_sort(list(DISTINCT lower(trim(k.skills)))) AS skill_names
      FROM (SELECT DISTINCT job_id, skill_id FROM job_skills) j JOIN skills k USING (skill_id) GROUP BY j.job_id)
SELECT c.job_id, c.job_title_short, c.salary_year_avg, c.job_posted_date, c.company_id, m.name AS company_name,
       p.name AS parent_company_name, m.industry, coalesce(n.skill_names, []) AS skill_names
FROM cur c LEFT JOIN companies m ON m.company_id = c.company_id LEFT JOIN companies p ON p.company_id = m.parent_company_id
LEFT JOIN n ON n.job_id = c.job_id"""


COMPANY_POSTINGS_NESTED_SQL = f"""WITH {CURRENT_CTE}
SELECT m.company_id, {{'name': m.name, 'industry': m.industry, 'hq_country': m.hq_country}} AS company,
  list({{'job_id': c.job_id, 'job_title_short': c.job_title_short, 'salary_year_avg': c.salary_year_avg, 'job_posted_date': c.job_posted_date}}
       ORDER BY c.job_posted_date NULLS FIRST, c.job_id) AS postings,
  count(*) FILTER (WHERE c.job_work_from_home) AS n_remote
FROM cur c JOIN companies m ON m.company_id = c.company_id GROUP BY m.company_id, m.name, m.industry, m.hq_country"""


JOB_DETAILS_EXTRACT_SQL = f"""WITH {CURRENT_CTE},
d AS (SELECT job_id, CASE WHEN json_valid(job_details) THEN job_details END AS j FROM cur)
SELECT job_id, json_extract_string(j, '$.seniority') AS seniority, json_extract_string(j, '$.remote_policy') AS remote_policy,
  TRY_CAST(json_extract_string(j, '$.requirements.years') AS INTEGER) AS required_years,
  json_extract_string(j, '$.requirements.degree') AS degree,
  CAST(CASE WHEN json_type(j, '$.benefits') = 'ARRAY' THEN json_array_length(j, '$.benefits') END AS INTEGER) AS benefit_count,
  CASE WHEN json_type(j) = 'OBJECT' THEN json_exists(j, '$.requirements') END AS has_requirements
FROM d"""


LOCATION_NORMALISED_COUNTS_SQL = f"""WITH {CURRENT_CTE},
s AS (SELECT job_location, regexp_replace(trim(regexp_replace(job_location, '\\s+', ' ', 'g')), ' ?, ?', ', ', 'g') AS x
      FROM cur WHERE job_location IS NOT NULL),
t AS (SELECT job_location, array_to_string(list_transform(string_split(lower(x), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS location FROM s)
SELECT location, count(*) AS postings, count(DISTINCT job_location) AS distinct_raw_forms FROM t GROUP BY location"""


MONTHLY_SALARY_CHANGE_SQL = f"""WITH {CURRENT_CTE},
m AS (SELECT job_title_short, CAST(date_trunc('month', job_posted_date) AS DATE) AS month,
        CAST(CAST((CAST(sum(salary_year_avg) * 100 AS HUGEINT) * 2 + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS avg_salary
      FROM cur WHERE salary_year_avg IS NOT NULL AND job_posted_date IS NOT NULL GROUP BY ALL),
l AS (SELECT *, lag(avg_salary) OVER (PARTITION BY job_title_short ORDER BY month) AS prev_avg FROM m)
SELECT job_title_short, month, avg_salary, prev_avg, CAST(avg_salary - prev_avg AS DECIMAL(12,2)) AS change,
  CASE WHEN prev_avg <> 0 THEN CAST(CAST(sign(c) * sign(p) * ((2 * abs(10000 * c) + abs(p)) // (2 * abs(p))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS pct_change
FROM (SELECT *, CAST((avg_salary - prev_avg) * 100 AS HUGEINT) AS c, CAST(prev_avg * 100 AS HUGEINT) AS p FROM l)"""


BENEFITS_EXPLODE_COUNTS_SQL = f"""WITH {CURRENT_CTE},
b AS (SELECT DISTINCT job_id, job_work_from_home, unnest(json_extract_string(job_details, '$.benefits[*]')) AS benefit
      FROM cur WHERE json_valid(job_details) AND json_type(job_details, '$.benefits') = 'ARRAY')
SELECT benefit, count(*) AS postings, count(*) FILTER (WHERE job_work_from_home) AS remote_postings FROM b GROUP BY benefit"""


SKILLS_BRIDGE_FROM_NESTED_SQL = f"""WITH {CURRENT_CTE},
i AS (SELECT job_id, lower(trim(s.skill_name)) AS name, s.proficiency_level AS lvl FROM (SELECT job_id, unnest(required_skills) AS s FROM cur)),
k AS (SELECT skill_id, lower(trim(skills)) AS name FROM skills),
g AS (SELECT i.job_id, k.skill_id, max(list_position(['beginner', 'intermediate', 'advanced', 'expert'], lower(i.lvl))) AS p
      FROM i JOIN k USING (name) GROUP BY ALL)
SELECT job_id, skill_id, ['beginner', 'intermediate', 'advanced', 'expert'][p] AS proficiency FROM g"""


CANARY_SALARY_COMPARE_SQL = f"""WITH {CURRENT_CTE},
c AS (SELECT salary_year_avg AS o,
        CASE WHEN salary_year_avg > 500000 THEN 500000 WHEN salary_year_avg < 20000 THEN NULL ELSE salary_year_avg END AS n
      FROM cur WHERE job_id % 100 < 10)
SELECT count(*) AS canary_rows, CAST(sum(o) AS DOUBLE) / nullif(count(o), 0) AS old_mean, CAST(sum(n) AS DOUBLE) / nullif(count(n), 0) AS new_mean,
  CAST(coalesce(max(abs(o - n)), 0) AS DECIMAL(10,2)) AS max_abs_diff,
  count(*) FILTER (WHERE o IS NOT NULL AND n IS NULL) AS nulls_added, count(*) FILTER (WHERE o IS NULL AND n IS NOT NULL) AS nulls_removed
FROM c"""
