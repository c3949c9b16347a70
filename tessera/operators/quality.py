"""Data-quality operators: declared checks, rule tables, scorecards, profiles.

Checks run as one aggregation of ``count_if`` columns per table (single
scan); rule tables are small metadata and are turned into Column predicates
on the driver, never shipped row by row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def run_checks(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Violating-row count per named rule (a rule is a Column that is TRUE on violating rows)."""
    counts = df.agg(*[F.count_if(F.coalesce(pred, F.lit(False))).alias(f"_r{i}") for i, pred in enumerate(rules.values())])
    stack = ", ".join(f"'{name}', _r{i}" for i, name in enumerate(rules))
    return counts.select(F.expr(f"stack({len(rules)}, {stack}) AS (rule, violations)")).withColumn(
        "passed", F.col("violations") == 0
    )


def rule_predicate(column: str, rule_type: str, rule_value: str | None) -> Column:
    """Failure predicate of one configured rule; NULL values fail only ``not_null``."""
    c = F.col(column)
    if rule_type == "not_null":
        return c.isNull()
    if rule_type == "min":
        return c.isNotNull() & (c.cast("double") < F.lit(float(rule_value)))
    if rule_type == "max":
        return c.isNotNull() & (c.cast("double") > F.lit(float(rule_value)))
    if rule_type == "accepted":
        allowed = [v for v in (rule_value or "").split(",")]
        return c.isNotNull() & ~c.cast("string").isin(allowed)
    raise ValueError(f"unknown rule type: {rule_type}")


def validate_from_config(df: DataFrame, rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(summary, failure log) for rules stored as rows (column_name, rule_type, rule_value, severity).

    The rule table is collected (it is configuration, a handful of rows);
    the data is scanned once for the summary and once for the failure log,
    which carries each failing row's key columns with rule and severity.
    """
    specs = [r.asDict() for r in rules.select("column_name", "rule_type", "rule_value", "severity").collect()]
    preds = [rule_predicate(s["column_name"], s["rule_type"], s["rule_value"]) for s in specs]
    counts = df.agg(*[F.count_if(p).alias(f"_f{i}") for i, p in enumerate(preds)]).first()
    spark = df.sparkSession
    summary = spark.createDataFrame(
        [(s["column_name"], s["rule_type"], s["rule_value"], s["severity"], int(counts[f"_f{i}"])) for i, s in enumerate(specs)],
        "column_name string, rule_type string, rule_value string, severity string, failures bigint",
    )
    failed = F.filter(
        F.array(*[F.when(p, F.struct(F.lit(s["column_name"]).alias("column_name"), F.lit(s["rule_type"]).alias("rule_type"),
                                     F.lit(s["rule_value"]).alias("rule_value"), F.lit(s["severity"]).alias("severity")))
                  for p, s in zip(preds, specs, strict=True)]),
        lambda x: x.isNotNull(),
    )
    log = df.select("*", F.explode(failed).alias("_rule")).select("*", "_rule.*").drop("_rule")
    return summary, log


def scorecard(scores: DataFrame, thresholds: Mapping[str, float]) -> DataFrame:
    """One row per dimension from a one-row table of scores: score, threshold, pass/fail."""
    stack = ", ".join(f"'{d}', CAST(`{d}` AS DOUBLE), CAST({t} AS DOUBLE)" for d, t in thresholds.items())
    out = scores.select(F.expr(f"stack({len(thresholds)}, {stack}) AS (dimension, score, threshold)"))
    return out.withColumn("status", F.when(F.col("score") >= F.col("threshold"), "pass").otherwise("fail"))


INT_TYPES = (("tinyint", -(2**7), 2**7 - 1), ("smallint", -(2**15), 2**15 - 1), ("int", -(2**31), 2**31 - 1))


def profile_columns(df: DataFrame, skip_types: Sequence[type] = (T.ArrayType, T.MapType, T.StructType)) -> DataFrame:
    """NULL share, exact distinct count, text min/max and narrowest safe integer type per scalar column.

    Min, max and NULL counts come from one aggregation; distinct counts from
    one shuffle of distinct (column, value-as-text) pairs, so no per-column
    distinct aggregate multiplies the data.
    """
    cols = [f for f in df.schema.fields if not isinstance(f.dataType, tuple(skip_types))]
    stats = []
    for f in cols:
        c = F.col(f"`{f.name}`")
        stats += [F.count_if(c.isNull()).alias(f"{f.name}__nulls"), F.min(c).cast("string").alias(f"{f.name}__min"),
                  F.max(c).cast("string").alias(f"{f.name}__max")]
    one = df.agg(F.count(F.lit(1)).alias("__rows"), *stats)
    stack = ", ".join(f"'{f.name}', `{f.name}__nulls`, `{f.name}__min`, `{f.name}__max`" for f in cols)
    long = one.select("__rows", F.expr(f"stack({len(cols)}, {stack}) AS (column_name, _nulls, min_value, max_value)"))
    values = df.select(F.explode(F.array(*[F.struct(F.lit(f.name).alias("n"), F.col(f"`{f.name}`").cast("string").alias("v")) for f in cols])).alias("_p"))
    distinct = values.where(F.col("_p.v").isNotNull()).select("_p.n", "_p.v").distinct().groupBy(F.col("n").alias("column_name")).agg(
        F.count(F.lit(1)).alias("distinct_values")
    )
    ints = {f.name for f in cols if isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))}
    lo, hi = F.col("min_value").cast("bigint"), F.col("max_value").cast("bigint")
    narrow = F.lit("bigint")
    for name, a, b in reversed(INT_TYPES):
        narrow = F.when((lo >= a) & (hi <= b), F.lit(name)).otherwise(narrow)
    out = long.join(distinct, "column_name", "left").select(
        "column_name", (F.col("_nulls") / F.col("__rows")).alias("null_share"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"), "min_value", "max_value",
        F.when(F.col("column_name").isin(list(ints) or [""]) & F.col("min_value").isNotNull(), narrow).alias("int_type"),
    )
    return out


def check_contract(df: DataFrame, columns: Mapping[str, tuple[str, bool]], rules: Mapping[str, Column] | None = None) -> DataFrame:
    """Check a table against a contract: each declared column must exist with its type, a
    required column must hold no NULL, and value rules must not be violated.

    ``columns`` maps a name to (Spark simple type, required).  One row per
    check: check, failures (rows, or 1 for a schema mismatch) and passed.
    """
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    spark = df.sparkSession
    schema_rows = []
    for name, (typ, _) in columns.items():
        schema_rows.append((f"column:{name}", 0 if name in actual else 1))
        schema_rows.append((f"type:{name}", 0 if actual.get(name) == typ else 1))
    schema_checks = spark.createDataFrame(schema_rows, "rule string, violations bigint")
    row_rules = {f"not_null:{n}": F.col(n).isNull() for n, (_, req) in columns.items() if req and n in actual}
    row_rules.update(rules or {})
    out = schema_checks
    if row_rules:
        out = out.unionByName(run_checks(df, row_rules).select("rule", "violations"))
    return out.select(F.col("rule").alias("check"), F.col("violations").alias("failures"), (F.col("violations") == 0).alias("passed"))
