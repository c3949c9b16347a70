"""Jobs over platform staff: reporting hierarchy, salary puzzles, PII handling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.pii import mask_digits, mask_email, mask_words, normalised, token
from tessera.operators.joins import walk_tree
from tessera.operators.relational import top_n_per_group
from tessera.session import fresh_path, work_root
from tessera.sources.tables import Tables


def _staff(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).employees


def staff_hierarchy_walk(spark: SparkSession, root: str, max_depth: int = 50) -> DataFrame:
    """Depth and management path of every employee reachable from the top; loops stop the walk."""
    work_root(spark)
    e = _staff(spark, root)
    reached = walk_tree(spark, e, "employee_id", "manager_id", max_depth)
    reports = e.join(reached.select("employee_id"), "employee_id", "left_semi").select(F.col("manager_id").alias("employee_id"))
    reports = reports.where(F.col("employee_id").isNotNull()).distinct().withColumn("_has_reports", F.lit(True))
    out = reached.join(e.select("employee_id", "manager_id"), "employee_id").join(reports, "employee_id", "left")
    return out.select(
        "employee_id", "manager_id", F.col("depth").cast("int"), F.col("path").cast("array<bigint>"),
        F.col("_has_reports").isNull().alias("is_leaf"),
    )


STAFF_HIERARCHY_WALK_SQL = """WITH RECURSIVE walk(employee_id, depth, path) AS (
  SELECT employee_id, 0, [employee_id] FROM employees WHERE manager_id IS NULL
  UNION ALL
  SELECT e.employee_id, w.depth + 1, list_append(w.path, e.employee_id)
  FROM walk w JOIN employees e ON e.manager_id = w.employee_id
  WHERE NOT list_contains(w.path, e.employee_id) AND w.depth < 50
),
best AS (SELECT employee_id, min(depth) AS depth FROM walk GROUP BY 1),
r AS (SELECT w.* FROM walk w JOIN best b USING (employee_id, depth)
      QUALIFY row_number() OVER (PARTITION BY w.employee_id ORDER BY CAST(w.path AS VARCHAR)) = 1)
SELECT r.employee_id, e.manager_id, CAST(r.depth AS INTEGER) AS depth, CAST(r.path AS BIGINT[]) AS path,
       NOT EXISTS (SELECT 1 FROM employees c JOIN r r2 ON r2.employee_id = c.employee_id WHERE c.manager_id = r.employee_id) AS is_leaf
FROM r JOIN employees e USING (employee_id)"""


def staff_above_manager(spark: SparkSession, root: str) -> DataFrame:
    """Employees paid strictly more than their own manager (self join on manager_id)."""
    e = _staff(spark, root)
    m = e.select(F.col("employee_id").alias("manager_id"), F.col("salary").alias("manager_salary"))
    return e.join(m, "manager_id").where(F.col("salary") > F.col("manager_salary")).select(
        "employee_id", "name", "salary", "manager_id", "manager_salary"
    )


STAFF_ABOVE_MANAGER_SQL = """SELECT e.employee_id, e.name, e.salary, e.manager_id, m.salary AS manager_salary
FROM employees e JOIN employees m ON m.employee_id = e.manager_id WHERE e.salary > m.salary"""


def department_top_salaries(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Employees at one of the ``n`` highest distinct salaries of their department."""
    ranked = top_n_per_group(_staff(spark, root), ["department_name"], [F.col("salary").desc()], n, "dense", "salary_rank")
    return ranked.select("department_name", "employee_id", "name", "salary", F.col("salary_rank").cast("int"))


DEPARTMENT_TOP_SALARIES_SQL = """SELECT * FROM (SELECT department_name, employee_id, name, salary,
  CAST(dense_rank() OVER (PARTITION BY department_name ORDER BY salary DESC) AS INTEGER) AS salary_rank FROM employees)
WHERE salary_rank <= 3"""


def duplicate_staff_emails(spark: SparkSession, root: str) -> DataFrame:
    """Emails held by several employees, compared trimmed and lower-cased, with the id to keep."""
    e = _staff(spark, root).select("employee_id", normalised(F.col("email")).alias("email")).where(F.col("email").isNotNull())
    return e.groupBy("email").agg(F.count(F.lit(1)).alias("holders"), F.min("employee_id").alias("keep_id")).where(F.col("holders") >= 2)


DUPLICATE_STAFF_EMAILS_SQL = """SELECT lower(trim(email)) AS email, count(*) AS holders, min(employee_id) AS keep_id
FROM employees WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""


def staff_pii_tokenise(spark: SparkSession, root: str, secret: str = "rotate-me") -> DataFrame:
    """Emails and phones replaced by keyed tokens; a restricted lookup table keeps the way back."""
    e = _staff(spark, root)
    out = e.select("employee_id", "department_name", token(F.col("email"), secret).alias("email_token"), token(F.col("phone"), secret).alias("phone_token"))
    lookup = e.select(token(F.col("email"), secret).alias("token"), F.col("email").alias("value")).unionByName(
        e.select(token(F.col("phone"), secret).alias("token"), F.col("phone").alias("value"))
    ).where(F.col("token").isNotNull()).distinct()
    path = fresh_path(spark, "staff_pii_tokenise", "restricted_lookup")
    _restricted_folder(spark, path)
    lookup.write.parquet(f"{path}/tokens")
    return out


def _restricted_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that only its owner may open, before anything is written to it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(hpath)
    fs.setPermission(hpath, jvm.org.apache.hadoop.fs.permission.FsPermission.valueOf("drwx------"))


def staff_pii_mask(spark: SparkSession, root: str) -> DataFrame:
    """Shape-preserving masks of names, emails and phone numbers."""
    e = _staff(spark, root)
    return e.select(
        "employee_id", mask_words(F.col("name")).alias("name_masked"), mask_email(F.col("email")).alias("email_masked"),
        mask_digits(F.col("phone")).alias("phone_masked"),
    )


def reidentification_risk(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Quasi-identifier combinations held by fewer than ``k`` employees."""
    e = _staff(spark, root)
    return e.groupBy("department_name", "region", F.year("hire_date").alias("hire_year")).agg(
        F.count(F.lit(1)).alias("holders")
    ).where(F.col("holders") < k)


REIDENTIFICATION_RISK_SQL = """SELECT department_name, region, CAST(year(hire_date) AS INTEGER) AS hire_year, count(*) AS holders
FROM employees GROUP BY ALL HAVING count(*) < 5"""


STAFF_PII_MASK_SQL = """SELECT employee_id,
  array_to_string(list_transform(string_split(name, ' '), lambda w: left(w, 1) || repeat('x', greatest(length(w) - 1, 0))), ' ') AS name_masked,
  CASE WHEN email IS NOT NULL THEN
    CASE WHEN strpos(email, '@') > 0
         THEN left(email, 1) || repeat('*', greatest(strpos(email, '@') - 2, 0)) || substr(email, strpos(email, '@'))
         ELSE left(email, 1) || repeat('*', greatest(length(email) - 1, 0)) END END AS email_masked,
  CASE WHEN phone IS NOT NULL THEN array_to_string(list_transform(string_split(phone, ''), lambda ch, i:
    CASE WHEN regexp_full_match(ch, '[0-9]') AND length(regexp_replace(substr(phone, i + 1), '[^0-9]', '', 'g')) >= 4 THEN '#' ELSE ch END), '') END AS phone_masked
FROM employees"""
