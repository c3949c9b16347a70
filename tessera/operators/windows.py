"""Window operators: ranks, tiers, frames and a scalable global row number."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tessera.session import work_root


def daily_range_average(df: DataFrame, by: Sequence[str], day: str, col: str, days: int, name: str) -> DataFrame:
    """Mean of ``col`` over rows dated ``day - days .. day`` (value range, both ends inclusive).

    Rows are first summed per (group, day), the range frame then runs over
    days only, and the result joins back on (group, day): the window never
    sees raw rows, so a group with a third of all rows costs one row per day.
    """
    daily = df.where(F.col(col).isNotNull() & F.col(day).isNotNull()).groupBy(*by, day).agg(
        F.sum(F.col(col)).alias("_s"), F.count(col).alias("_c")
    )
    w = Window.partitionBy(*by).orderBy(F.unix_date(F.col(day))).rangeBetween(-days, 0)
    rolled = daily.select(*by, day, (F.sum("_s").over(w).cast("double") / F.sum("_c").over(w)).alias(name))
    return df.join(rolled, [*by, day], "left")


def rank_tiers(df: DataFrame, by: Sequence[str], order: Sequence[Column], cuts: Sequence[float], labels: Sequence[str], name: str) -> DataFrame:
    """Tier by dense rank against ``ceil(rows * cut)``; the last label takes the rest."""
    w = Window.partitionBy(*by).orderBy(*order)
    n = F.count(F.lit(1)).over(Window.partitionBy(*by))
    dr = F.dense_rank().over(w)
    expr = None
    for cut, label in zip(cuts, labels[:-1], strict=True):
        cond = dr <= F.ceil(n * F.lit(cut))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return df.withColumn(name, expr.otherwise(F.lit(labels[-1])))


def _range_partitioned(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Rows with the number ``_pid`` of their range, stored once: Spark may draw other ranges when it reads again."""
    work_root(df.sparkSession)
    return df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()).checkpoint()


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_no") -> DataFrame:
    """1-based row number under a total ``order`` without a single-task window.

    Rows are range-partitioned on the order, numbered within each partition,
    and shifted by the sizes of the partitions before them (a table with one
    row per partition).  Work stays spread over all tasks at any scale.
    """
    parted = _range_partitioned(df, order)
    local = parted.withColumn("_lrn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    )
    out = local.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, F.coalesce(F.col("_off"), F.lit(0)) + F.col("_lrn")).drop("_pid", "_lrn", "_off")


def ntile_of(row_no: Column, total: Column, n: int) -> Column:
    """NTILE(n) of a 1-based row number: sizes differ by at most one, larger buckets first."""
    q = F.floor(total / n)
    r = total - q * n
    big = r * (q + 1)
    return F.when(row_no <= big, F.floor((row_no - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((row_no - big - 1) / q) + 1
    ).cast("int")


def period_change(df: DataFrame, by: Sequence[str], ts: str, unit: str, value: Column, name: str = "value") -> DataFrame:
    """Aggregate per (group, period) and compare with the previous observed period of the group.

    ``unit`` is a ``date_trunc`` unit; the window runs over one row per period.
    """
    per = df.groupBy(*by, F.date_trunc(unit, F.col(ts)).alias("period")).agg(value.alias(name))
    w = Window.partitionBy(*by).orderBy("period")
    prev = F.lag(name).over(w)
    return per.withColumn(f"prev_{name}", prev).withColumn("change", F.col(name) - F.col(f"prev_{name}")).withColumn(
        "pct_change", F.try_divide((F.col(name) - F.col(f"prev_{name}")) * 100.0, F.col(f"prev_{name}"))
    )


def ntile_summary(df: DataFrame, col: str, tiebreak: str, n: int) -> DataFrame:
    """Equal-count buckets over ``col`` (ties by ``tiebreak``), larger buckets first, with size, range and mean."""
    rows = df.where(F.col(col).isNotNull()).select(col, tiebreak)
    numbered = global_row_number(rows, [F.col(col), F.col(tiebreak)], "_rn")
    total = rows.agg(F.count(F.lit(1)).alias("_total"))
    b = numbered.join(F.broadcast(total), how="inner").withColumn("bucket", ntile_of(F.col("_rn"), F.col("_total"), n))
    return b.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("rows"), F.min(col).alias("min_value"), F.max(col).alias("max_value"),
        F.avg(F.col(col).cast("double")).alias("mean_value"),
    )


def relative_rank(df: DataFrame, by: Sequence[str], order: Sequence[Column], value: str) -> DataFrame:
    """``PERCENT_RANK``, ``CUME_DIST`` and the first and last value of each group under ``order``."""
    w = Window.partitionBy(*by).orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.withColumns({
        "percent_rank": F.percent_rank().over(w), "cume_dist": F.cume_dist().over(w),
        "first_value": F.first(value).over(whole), "last_value": F.last(value).over(whole),
    })


def consecutive_values(df: DataFrame, id_col: str, col: str, n: int) -> DataFrame:
    """Values that appear on at least ``n`` consecutive ids (gaps and islands on ``id - row_number``).

    Islands of equal values are found per value, so the window is partitioned by
    the value rather than spanning the table.
    """
    w = Window.partitionBy(col).orderBy(id_col)
    runs = df.withColumn("_grp", F.col(id_col) - F.row_number().over(w))
    return runs.groupBy(col, "_grp").agg(F.count(F.lit(1)).alias("_len")).where(F.col("_len") >= n).select(col).distinct()


def grouped_running_totals(df: DataFrame, by: Sequence[str], order: Sequence[Column], value: str, total: str, ordinal: str) -> DataFrame:
    """Per group, the running sum of ``value`` and the running row number under ``order``,
    without placing a whole group in one task.

    Rows are range-partitioned on (group, order), so a large group spans
    several tasks; each task computes local running values, and the sums of
    the earlier partitions of the same group (one row per partition and
    group) are added as offsets.  ``order`` must be a total order within a group.
    """
    parted = _range_partitioned(df, [*[F.col(c) for c in by], *order])
    local_w = Window.partitionBy("_pid", *by).orderBy(*order)
    local = parted.withColumns({
        "_lsum": F.sum(value).over(local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "_lrn": F.row_number().over(local_w),
    })
    sizes = local.groupBy("_pid", *by).agg(F.sum(value).alias("_psum"), F.count(F.lit(1)).alias("_pn"))
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_pid", *by, F.coalesce(F.sum("_psum").over(before), F.lit(0)).alias("_osum"),
        F.coalesce(F.sum("_pn").over(before), F.lit(0)).alias("_on"),
    )
    out = local.join(offsets, ["_pid", *by])
    return out.withColumns({total: F.col("_lsum") + F.col("_osum"), ordinal: F.col("_lrn") + F.col("_on")}).drop(
        "_pid", "_lsum", "_lrn", "_osum", "_on"
    )


def last_rows(df: DataFrame, by: Sequence[str], ordinal: str, n: int, aggs: dict[str, Callable[[WindowSpec], Column]], piece: int = 100_000) -> DataFrame:
    """Aggregates over each row and the ``n - 1`` before it in its group, by the dense row number ``ordinal``.

    A group is cut into pieces of ``piece`` rows that are windowed apart, each with the last ``n - 1`` rows of the
    piece before it, so a group that holds most of the table is spread over many tasks.
    """
    own = F.floor((F.col(ordinal) - 1) / piece)
    left = piece - 1 - F.pmod(F.col(ordinal) - 1, F.lit(piece))  # rows of the piece still to come
    reach = own + F.ceil(F.greatest(F.lit(0), n - 1 - left) / piece)
    dealt = df.withColumn("_own", own).withColumn("_piece", F.explode(F.sequence("_own", reach)))
    w = Window.partitionBy(*by, "_piece").orderBy(ordinal).rowsBetween(-(n - 1), Window.currentRow)
    framed = dealt.withColumns({name: agg(w) for name, agg in aggs.items()})
    return framed.where(F.col("_piece") == F.col("_own")).drop("_piece", "_own")


def equal_runs(df: DataFrame, by: Sequence[str], order: Sequence[Column], value: str, length: str = "run_length") -> DataFrame:
    """Longest stretches of neighbouring rows with one value, as ``by, value, length``; ``order`` must be total in a group.

    Rows are range-partitioned, so a large group spans several tasks. Each task finds the runs of its own part; only the
    first and last run of a part can go on in the next, and those few rows are joined per group.
    """
    part = ["_pid", *by]
    parted = _range_partitioned(df.select(*by, value, *[c.alias(f"_o{i}") for i, c in enumerate(order)]), [F.col(c) for c in by] + [F.col(f"_o{i}") for i in range(len(order))])
    w = Window.partitionBy(*part).orderBy(*[f"_o{i}" for i in range(len(order))])
    starts = (F.row_number().over(w) == 1) | ~F.lag(value).over(w).eqNullSafe(F.col(value))
    numbered = parted.withColumn("_start", starts.cast("int")).withColumn("_run", F.sum("_start").over(w))
    runs = numbered.groupBy(*part, "_run", value).agg(F.count(F.lit(1)).alias(length))
    ends = runs.groupBy(*part).agg(F.max("_run").alias("_last"))
    runs = runs.join(ends, part)
    inner = (F.col("_run") > 1) & (F.col("_run") < F.col("_last"))
    w = Window.partitionBy(*by).orderBy("_pid", "_run")
    follows = (F.lag("_pid").over(w) != F.col("_pid")) & F.lag(value).over(w).eqNullSafe(F.col(value))
    edges = runs.where(~inner).withColumn("_new", F.when(follows, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(w))
    joined = edges.groupBy(*by, value, "_run").agg(F.sum(length).alias(length))
    return runs.where(inner).select(*by, value, length).unionByName(joined.select(*by, value, length))
