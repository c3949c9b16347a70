"""Values at the edges of rounding, comparison and parsing, worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.functions.pii import normalised
from tessera.operators.aggregates import rounded_ratio
from tessera.operators.joins import reachable
from tessera.operators.windows import global_row_number
from tessera.plans import postings, staff


def test_means_and_shares_are_rounded_once(spark):
    rows = [(12000049999999, 100000000, 0), (123449999, 10000000, 2), (5, 2, 0), (0, 7, 2)]
    df = spark.createDataFrame(rows, "a long, b long, places int")
    got = [df.filter(f"places = {p}").select(rounded_ratio(F.col("a").cast("decimal(30,2)"), F.col("b"), p)).collect() for p in (0, 2)]
    assert [[str(r[0]) for r in part] for part in got] == [["120000", "3"], ["12.34", "0.00"]]


def test_emails_lose_all_white_space_around_them(spark):
    df = spark.createDataFrame([("\tAnn@Example.org\n",), ("ann@example.org ",), (None,)], "email string")
    assert [r[0] for r in df.select(normalised(F.col("email"))).collect()] == ["ann@example.org", "ann@example.org", None]


def test_salaries_equal_to_the_average_are_not_above_it(spark, root, monkeypatch):
    rows = [(i, "Data Analyst", "117170.19") for i in range(19)]
    current = spark.createDataFrame(rows, "job_id long, job_title_short string, s string").withColumn("salary_year_avg", F.col("s").cast("decimal(10,2)"))
    monkeypatch.setattr(postings, "_current", lambda *_: current)
    assert postings.salary_above_title_average(spark, root).count() == 0


def test_walks_have_no_step_limit(spark):
    edges = spark.createDataFrame([(str(i), str(i + 1)) for i in range(12)], "a string, b string")
    assert reachable(spark, edges, "a", "b", "0").agg(F.max("hops")).first()[0] == 12


def test_tokens_lead_back_to_the_original_value(spark, root, monkeypatch):
    # made up for the test
    people = spark.createDataFrame([(1, "d", " Ann@Example.org", "+1 555")], "employee_id long, department_name string, email string, phone string")
    monkeypatch.setattr(staff, "_staff", lambda *_: people)
    paths = []
    monkeypatch.setattr(staff, "fresh_path", lambda *a, f=staff.fresh_path: paths.append(f(*a)) or paths[-1])
    token = staff.staff_pii_tokenise(spark, root).first()["email_token"]
    lookup = {r["token"]: r["value"] for r in spark.read.parquet(f"{paths[0]}/tokens").collect()}
    assert lookup[token] == " Ann@Example.org"


def test_row_numbers_are_gapless_with_further_columns(spark):
    rows = spark.range(2_000_000).select((F.hash("id") % 1000).alias("v"), "id", F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    found = global_row_number(rows, [F.col("v"), F.col("id")], "n").agg(F.count_distinct("n"), F.min("n"), F.max("n")).first()
    assert tuple(found) == (2_000_000, 1, 2_000_000)
