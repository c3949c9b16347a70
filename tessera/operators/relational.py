"""Relational building blocks: deduplication, banding, set operations, top-k.

Every function takes and returns DataFrames (or Columns) and is generic in its
column names.  Nothing here collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def latest_per_key(df: DataFrame, keys: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order`` (give a total order).

    Planned as a shuffle on the keys followed by a sort within each partition;
    the ``rn = 1`` filter becomes a window group limit, so each task keeps one
    row per key.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def deduplicate(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """One row per key where rows equal on the key are identical copies."""
    return df.dropDuplicates(_cols(keys))


def band(col: Column, edges: Sequence[float], labels: Sequence[str], low_label: str, null_label: str) -> Column:
    """Ordered ``CASE`` bucketing: first inclusive lower edge that matches wins.

    ``edges`` are given from high to low with one label each; a non-NULL value
    below every edge gets ``low_label`` and NULL gets ``null_label``.
    """
    expr = F.when(col.isNull(), F.lit(null_label))
    for edge, label in zip(edges, labels, strict=True):
        expr = expr.when(col >= F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(low_label))


def find_duplicates(df: DataFrame, keys: str | Sequence[str], min_count: int = 2) -> DataFrame:
    """Keys occurring at least ``min_count`` times, with their count."""
    return df.groupBy(*_cols(keys)).count().where(F.col("count") >= min_count)


def child_counts(parents: DataFrame, children: DataFrame, key: str, name: str = "children") -> DataFrame:
    """Children per parent with zero for parents without any.

    Children are aggregated before the join so the join sees one row per key.
    """
    counts = children.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return parents.join(counts, key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)))


def top_n_per_group(
    df: DataFrame, by: str | Sequence[str], order: Sequence[Column], n: int, ties: str = "dense", name: str = "rank"
) -> DataFrame:
    """Top rows per group: ``ties='dense'`` keeps the n highest distinct values,
    ``'rank'`` ranks with gaps, ``'row'`` keeps exactly n rows (give a total order)."""
    fn = {"dense": F.dense_rank, "rank": F.rank, "row": F.row_number}[ties]
    w = Window.partitionBy(*_cols(by)).orderBy(*order)
    return df.withColumn(name, fn().over(w)).where(F.col(name) <= n)


def nth_highest(df: DataFrame, col: str, n: int, name: str) -> DataFrame:
    """The n-th highest distinct non-NULL value as exactly one row (NULL if absent).

    The distinct values go through a distributed top-k (each task keeps n),
    and the one-row result comes from a global aggregate, so a missing answer
    still yields one NULL row.
    """
    values = df.select(F.col(col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    top = values.orderBy(F.col("_v").desc()).limit(n)
    return top.agg(F.when(F.count(F.lit(1)) == n, F.min("_v")).alias(name))


def anti_join(left: DataFrame, right: DataFrame, on: str | Sequence[str], null_aware: bool = False) -> DataFrame:
    """Rows of ``left`` without a match.  ``null_aware`` gives SQL ``NOT IN``
    semantics: a NULL on the right empties the result, a NULL on the left never passes."""
    keys = _cols(on)
    if not null_aware:
        return left.join(right.select(*keys), keys, "left_anti")
    (k,) = keys
    has_null = right.where(F.col(k).isNull()).limit(1).select(F.lit(True).alias("_has_null"))
    kept = left.where(F.col(k).isNotNull()).join(right.select(k).where(F.col(k).isNotNull()), k, "left_anti")
    # an anti join without a condition keeps every row only when the one-row side is empty
    return kept.join(has_null, how="left_anti")


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where the predicate is TRUE; NULL keeps the row, as in SQL DELETE."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def update_where(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Conditional update: assigned columns change only where the predicate is TRUE."""
    cond = F.coalesce(predicate, F.lit(False))
    return df.withColumns({c: F.when(cond, v).otherwise(F.col(c)) for c, v in assignments.items()})


def null_profile(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """``COUNT(*)`` against ``COUNT(col)`` per group: rows, and non-NULL and NULL counts per column."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        aggs += [F.count(c).alias(f"{c}_non_null"), F.count_if(F.col(c).isNull()).alias(f"{c}_nulls")]
    return df.groupBy(*by).agg(*aggs)


def cast_columns(df: DataFrame, types: dict[str, str], safe: bool = True) -> DataFrame:
    """Casts by name; ``safe`` turns unparseable values into NULL.  Fractions are rounded
    (half up) before an integer cast instead of truncated."""
    out = {}
    for c, t in types.items():
        col = F.col(c)
        if t in ("int", "bigint", "smallint", "tinyint") and dict(df.dtypes).get(c, "").startswith(("double", "float", "decimal")):
            col = F.round(col, 0)
        out[c] = col.try_cast(t) if safe else col.cast(t)
    return df.withColumns(out)


def recent_rows(df: DataFrame, ts: str, days: int, as_of: str | None = None) -> DataFrame:
    """Rows in the ``days`` before ``as_of`` (half-open), or before the table's newest row when
    ``as_of`` is omitted (a one-row maximum joined back by broadcast)."""
    if as_of is not None:
        hi = F.lit(as_of).cast("timestamp")
        return df.where((F.col(ts) >= hi - F.expr(f"INTERVAL {int(days)} DAYS")) & (F.col(ts) <= hi))
    top = df.agg(F.max(ts).alias("_hi"))
    joined = df.join(F.broadcast(top), how="inner")
    return joined.where(F.col(ts) >= F.col("_hi") - F.expr(f"INTERVAL {int(days)} DAYS")).drop("_hi")


def compare_with_total(df: DataFrame, col: str, agg: Column, op: str = ">") -> DataFrame:
    """Rows whose ``col`` compares with one global aggregate (a scalar subquery), e.g. above the overall mean."""
    total = df.agg(agg.alias("_total"))
    cond = {">": F.col(col) > F.col("_total"), "<": F.col(col) < F.col("_total"), ">=": F.col(col) >= F.col("_total")}[op]
    return df.join(F.broadcast(total), how="inner").where(cond).drop("_total")


def above_group_mean(df: DataFrame, by: Sequence[str], col: str, name: str = "group_mean") -> DataFrame:
    """Rows above the mean of their own group (the correlated subquery, decorrelated as an
    aggregate joined back on the group keys)."""
    means = df.groupBy(*by).agg(F.avg(F.col(col).cast("double")).alias(name))
    return df.join(means, list(by)).where(F.col(col).cast("double") > F.col(name))


def rate_by(df: DataFrame, by: Sequence[str], flag: Column, name: str = "rate", decimals: int | None = 2) -> DataFrame:
    """Share of rows where ``flag`` holds, per group (NULL flags count as not holding)."""
    r = F.try_divide(F.count_if(F.coalesce(flag, F.lit(False))).cast("double"), F.count(F.lit(1)).cast("double"))
    return df.groupBy(*by).agg((F.round(r, decimals) if decimals is not None else r).alias(name), F.count(F.lit(1)).alias("rows"))


def group_extreme_rows(df: DataFrame, by: Sequence[str], col: str, which: str = "max") -> DataFrame:
    """All rows at their group's maximum (or minimum) of ``col``, ties included."""
    order = F.col(col).desc() if which == "max" else F.col(col).asc()
    w = Window.partitionBy(*by).orderBy(order)
    return df.withColumn("_r", F.rank().over(w)).where((F.col("_r") == 1) & F.col(col).isNotNull()).drop("_r")


def most_frequent(df: DataFrame, col: str, name: str = "votes") -> DataFrame:
    """The value (or tied values) occurring most often, with its count."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))
    best = counts.agg(F.max(name).alias("_best"))
    return counts.join(F.broadcast(best), F.col(name) == F.col("_best")).drop("_best")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], update_cols: Sequence[str] | None = None) -> DataFrame:
    """``INSERT ... ON CONFLICT DO UPDATE``: source rows replace the listed columns of matching
    target rows (all non-key columns by default) and are inserted otherwise.

    The source must hold one row per key; one full outer join on the keys.
    """
    keys = list(keys)
    cols = [c for c in target.columns if c not in keys]
    upd = set(cols if update_cols is None else update_cols)
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in cols], F.lit(True).alias("_in_t"))
    s = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in cols if c in source.columns], F.lit(True).alias("_in_s"))
    j = t.join(s, keys, "full_outer")
    out = []
    for c in cols:
        if c in upd and c in source.columns:
            out.append(F.when(F.col("_in_s").isNotNull(), F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
        elif c in source.columns:
            out.append(F.coalesce(F.col(f"_t_{c}"), F.when(F.col("_in_t").isNull(), F.col(f"_s_{c}"))).alias(c))
        else:
            out.append(F.col(f"_t_{c}").alias(c))
    return j.select(*keys, *out)


def incremental_merge(target: DataFrame, source: DataFrame, keys: Sequence[str], ts: str, lookback_from=None) -> DataFrame:
    """Reprocess a lookback window of the source and merge it: per key the newest row by ``ts``
    wins between target and source.  ``lookback_from`` (a timestamp) limits the source; a full
    refresh passes the whole source."""
    src = source if lookback_from is None else source.where(F.col(ts) >= F.lit(lookback_from).cast("timestamp"))
    both = target.unionByName(src)
    return latest_per_key(both, keys, [F.col(ts).desc()])
