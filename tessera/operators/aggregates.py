"""Aggregations and reshaping: grouping sets, percentiles, sketches, pivots.

All of these plan as partial aggregation before the shuffle (map-side
combine), so the shuffle carries one row per task and group, never raw rows.
"""

from __future__ import annotations

from decimal import Decimal
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.windows import grouped_running_totals


def grouping_sets(df: DataFrame, sets: Sequence[Sequence[str]], aggs: Sequence[Column], level: str = "level") -> DataFrame:
    """Chosen groupings in one pass; ``level`` is ``GROUPING_ID()`` so totals
    are told apart from real NULL keys."""
    cols = list(dict.fromkeys(c for s in sets for c in s))
    gsets = [[F.col(c) for c in s] for s in sets]
    return df.groupingSets(gsets, *[F.col(c) for c in cols]).agg(*aggs, F.grouping_id().alias(level))


def cube(df: DataFrame, dims: Sequence[str], aggs: Sequence[Column], level: str = "grouping_id") -> DataFrame:
    """All 2^n groupings of ``dims``; bit i of ``level`` is set when dim n-1-i is rolled up."""
    return df.cube(*dims).agg(*aggs, F.grouping_id().alias(level))


def rollup(df: DataFrame, dims: Sequence[str], aggs: Sequence[Column], level: str = "grouping_id") -> DataFrame:
    """Hierarchical subtotals and a grand total."""
    return df.rollup(*dims).agg(*aggs, F.grouping_id().alias(level))


def exact_quantiles(df: DataFrame, by: Sequence[str], col: str, specs: Mapping[str, tuple[float, str]]) -> DataFrame:
    """Exact quantiles per group without holding a group, or its tied values, in one task.

    ``specs`` maps an output name to ``(p, "cont")`` -- interpolated at
    0-based position p*(n-1) -- or ``(p, "disc")`` -- the value at 1-based
    rank ceil(p*n).  NULLs are ignored.

    Rows are counted per distinct value, map-side first; running counts over
    the range-partitioned values give each value the ranks it covers, and the
    value at a wanted rank is the least one whose running count exceeds it.
    """
    group = F.struct(*by) if by else F.struct(F.lit(0))
    data = df.where(F.col(col).isNotNull()).select(group.alias("_g"), F.col(col).cast("double").alias("_x"))
    values = data.groupBy("_g", "_x").agg(F.count(F.lit(1)).alias("_rows"))
    running = grouped_running_totals(values, ["_g"], [F.col("_x")], "_rows", "_upto", "_no")
    totals = running.groupBy("_g").agg(F.max("_upto").alias("n"))
    at = lambda rank: F.min(F.when(F.col("_upto") > rank, F.col("_x")))
    aggs, out = [], []
    for i, (name, (p, kind)) in enumerate(specs.items()):
        if kind == "disc":
            aggs.append(at(F.greatest(F.ceil(F.lit(p) * F.col("n")) - 1, F.lit(0))).alias(f"_v{i}"))
            out.append(F.col(f"_v{i}").alias(name))
        else:
            position = F.lit(p) * (F.col("n") - 1)
            aggs += [at(F.floor(position)).alias(f"_v{i}"), at(F.ceil(position)).alias(f"_w{i}")]
            out.append((F.col(f"_v{i}") + (F.col(f"_w{i}") - F.col(f"_v{i}")) * (position - F.floor(position))).alias(name))
    picked = running.join(totals, "_g").groupBy("_g", "n").agg(*aggs)
    return picked.select(*[F.col("_g")[c].alias(c) for c in by], "n", *out)


def percentiles(
    df: DataFrame, by: Sequence[str], col: str, ps: Mapping[str, float], discrete: Mapping[str, float] | None = None,
) -> DataFrame:
    """Exact percentiles per group, NULLs ignored: ``ps`` interpolated (position p*(n-1)),
    ``discrete`` as PostgreSQL ``percentile_disc`` (rank ceil(p*n)).  See :func:`exact_quantiles`."""
    specs = {name: (p, "cont") for name, p in ps.items()}
    specs.update({name: (p, "disc") for name, p in (discrete or {}).items()})
    return exact_quantiles(df, by, col, specs)


def approx_quantiles(df: DataFrame, by: Sequence[str], col: str, ps: Mapping[str, float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles with rank error about n/accuracy (Greenwald-Khanna sketches merged across tasks)."""
    names = list(ps)
    q = F.percentile_approx(F.col(col), [ps[n] for n in names], accuracy).alias("_q")
    out = df.where(F.col(col).isNotNull()).groupBy(*by).agg(F.count(col).alias("n"), q)
    return out.select(*by, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct(col: str, rsd: float = 0.02) -> Column:
    """HyperLogLog++ distinct count with relative standard deviation ``rsd``."""
    return F.approx_count_distinct(col, rsd)


def sketch(col: str, lg_k: int = 14) -> Column:
    """A mergeable HLL sketch (binary) of the distinct values of ``col``."""
    return F.hll_sketch_agg(col, lg_k)


def merged_estimate(sketch_col: str) -> Column:
    """Estimate from the union of stored sketches; order and grouping of the merge do not matter."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col, True)).cast("double")


def exact_mean(col: str | Column) -> Column:
    """Mean of a decimal column as a double: exact decimal sum divided by the count (NULL when empty).

    Summing in decimal keeps the result independent of row order and
    partitioning, unlike a running double sum.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def rounded_ratio(numerator: Column, denominator: Column, places: int = 0) -> Column:
    """``numerator / denominator`` of non-negative exact numbers, rounded half up once.

    Decimal division keeps few digits, so rounding its result would round twice.
    """
    doubled = F.call_function("div", numerator * F.lit(2 * 10**places) + denominator, denominator * F.lit(2))
    return doubled.cast("decimal(19,0)") * F.lit(Decimal(1).scaleb(-places))


def weighted_average(sum_col: str, weight_col: str) -> Column:
    """Re-aggregated mean from stored numerators and denominators (never an average of averages)."""
    return F.try_divide(F.sum(sum_col).cast("double"), F.sum(weight_col).cast("double"))


def closing_value(value: str, ts: str) -> Column:
    """Semi-additive closing value: the value at the latest time, ties by the larger value."""
    return F.max_by(F.col(value), F.struct(F.col(ts), F.col(value)))


def pivot_counts(df: DataFrame, index: Sequence[str], column: Column, values: Sequence, names: Sequence[str]) -> DataFrame:
    """Long to wide counts: one column per listed value (0 when absent).

    The value list is fixed by the caller, so no extra job runs to discover it.
    """
    out = df.withColumn("_pv", column).groupBy(*index).pivot("_pv", list(values)).agg(F.count(F.lit(1)))
    renames = {str(v): n for v, n in zip(values, names, strict=True)}
    return out.select(*index, *[F.coalesce(F.col(f"`{v}`"), F.lit(0)).cast("bigint").alias(n) for v, n in renames.items()])


def unpivot_non_null(df: DataFrame, ids: Sequence[str], cols: Sequence[str], var: str, val: str) -> DataFrame:
    """Wide to long, one row per id and non-NULL cell, in column order."""
    long = df.select(*ids, *[F.col(c).cast("string").alias(c) for c in cols]).unpivot(list(ids), list(cols), var, val)
    return long.where(F.col(val).isNotNull())


def query_metrics(df: DataFrame, dims: Sequence[str], metrics: Mapping[str, Column]) -> DataFrame:
    """Metrics declared once as Column expressions, evaluated at any grain from base rows."""
    return df.groupBy(*dims).agg(*[expr.alias(name) for name, expr in metrics.items()])
