"""SQL functions registered in a session: a scalar salary band and parameterised table functions.

They are SQL user-defined functions (bodies in SQL), so Catalyst inlines them
like any expression; no Python runs when they are called.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Lower edges and labels of the bands; lower and missing salaries are 'Entry'.
SALARY_BAND_FUNCTION = """CREATE OR REPLACE TEMPORARY FUNCTION salary_band(salary DECIMAL(10,2))
RETURNS STRING
RETURN CASE WHEN salary >= 150000 THEN 'Senior' WHEN salary >= 100000 THEN 'Mid' WHEN salary >= 60000 THEN 'Junior' ELSE 'Entry' END"""


def register_posting_functions(spark: SparkSession, postings_view: str) -> None:
    """Register ``salary_band(salary)``, ``postings_above(min_salary, row_limit)`` and
    ``salary_stats()`` over a view of current postings.

    ``LIMIT`` cannot take a function parameter, so the table function filters
    on a row number instead.
    """
    spark.sql(SALARY_BAND_FUNCTION)
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION postings_above(min_salary DECIMAL(10,2), row_limit INT)
RETURNS TABLE (rank INT, job_id BIGINT, job_title_short STRING, salary_year_avg DECIMAL(10,2))
RETURN SELECT CAST(rn AS INT), job_id, job_title_short, salary_year_avg FROM (
  SELECT job_id, job_title_short, salary_year_avg,
         row_number() OVER (ORDER BY salary_year_avg DESC, job_id) AS rn
  FROM {postings_view} WHERE salary_year_avg >= postings_above.min_salary)
WHERE rn <= postings_above.row_limit""")
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION salary_stats()
RETURNS TABLE (n BIGINT, avg_salary DOUBLE, max_salary DECIMAL(10,2), min_salary DECIMAL(10,2))
RETURN SELECT count(salary_year_avg), CAST(sum(salary_year_avg) AS DOUBLE) / count(salary_year_avg),
  max(salary_year_avg), min(salary_year_avg) FROM {postings_view}""")
