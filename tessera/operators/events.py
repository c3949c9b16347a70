"""Event analytics: sessions, islands, cohorts, retention and funnels.

Windows are partitioned by the entity (and job where the logic is per pair),
never globally; a posting that draws a tenth of all events is split across
candidates, so no single task holds it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.aggregates import rounded_ratio


def sessionise(
    df: DataFrame, by: Sequence[str], ts: str, gap_seconds: int, tiebreak: Sequence[str] = (), name: str = "session_no"
) -> DataFrame:
    """Number sessions per entity: a new one starts when the time since the
    previous event is strictly greater than the gap."""
    order = [F.col(ts), *[F.col(c) for c in tiebreak]]
    w = Window.partitionBy(*by).orderBy(*order)
    prev = F.lag(ts).over(w)
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(prev)
    start = F.when(prev.isNull() | (gap > F.lit(gap_seconds * 1_000_000)), 1).otherwise(0)
    flagged = df.withColumn("_start", start)
    running = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.withColumn(name, F.sum("_start").over(running).cast("int")).drop("_start")


def sessionise_days(df: DataFrame, by: Sequence[str], day: str, gap_days: int, name: str = "session_no") -> DataFrame:
    """Date version of :func:`sessionise`: a new session after more than ``gap_days`` days."""
    w = Window.partitionBy(*by).orderBy(F.col(day))
    prev = F.lag(day).over(w)
    start = F.when(prev.isNull() | (F.datediff(F.col(day), prev) > gap_days), 1).otherwise(0)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("_start", start).withColumn(name, F.sum("_start").over(running).cast("int")).drop("_start")


def islands(daily: DataFrame, by: Sequence[str], day: str, count_col: str) -> DataFrame:
    """Runs of consecutive calendar days per entity from one row per (entity, day).

    Consecutive days share ``day - row_number``; grouping on it gives each
    run's start, end, length and summed count.
    """
    w = Window.partitionBy(*by).orderBy(F.col(day))
    keyed = daily.withColumn("_grp", F.date_sub(F.col(day), F.row_number().over(w)))
    return keyed.groupBy(*by, "_grp").agg(
        F.min(day).alias("island_start"),
        F.max(day).alias("island_end"),
        F.sum(count_col).alias("rows"),
    ).withColumn("days", (F.datediff("island_end", "island_start") + 1).cast("int")).drop("_grp")


def cohort_retention(df: DataFrame, entity: str, ts: str, horizon: int) -> DataFrame:
    """Share of each first-activity month cohort active k = 0..horizon months later.

    Activity is reduced to distinct (entity, month) before anything else; the
    cohort grid (cohorts x 0..horizon) is built from the cohort list, so
    periods without activity appear with zero.
    """
    months = df.select(entity, F.trunc(F.col(ts), "month").alias("_m")).distinct()
    first = months.groupBy(entity).agg(F.min("_m").alias("cohort_month"))
    activity = months.join(first, entity).withColumn(
        "months_since", F.months_between("_m", "cohort_month").cast("int")
    ).where(F.col("months_since").between(0, horizon))
    active = activity.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.withColumn("months_since", F.explode(F.sequence(F.lit(0), F.lit(horizon))))
    out = grid.join(active, ["cohort_month", "months_since"], "left").withColumn(
        "active", F.coalesce(F.col("active"), F.lit(0)).cast("bigint")
    )
    pct = rounded_ratio(F.lit(100) * F.col("active"), F.col("cohort_size"), 2)
    return out.select(
        "cohort_month", F.col("months_since").cast("int").alias("months_since"), "cohort_size", "active",
        pct.cast("decimal(5,2)").alias("retention_pct"),
    )


def next_day_retention(df: DataFrame, entity: str, day: str) -> DataFrame:
    """One row: entities, those active the day after their first day, and the fraction."""
    days = df.select(entity, day).distinct()
    first = days.groupBy(entity).agg(F.min(day).alias("_first"))
    back = days.join(first, entity).where(F.col(day) == F.date_add("_first", 1)).select(entity).distinct()
    flagged = first.join(back.withColumn("_ret", F.lit(1)), entity, "left")
    out = flagged.agg(F.count(F.lit(1)).alias("candidates"), F.count("_ret").alias("returned"))
    frac = F.when(F.col("candidates") > 0, F.round(F.col("returned").cast("decimal(20,4)") / F.col("candidates"), 2))
    return out.withColumn("fraction", frac.cast("decimal(3,2)"))


def strict_funnel(df: DataFrame, pair: Sequence[str], ts: str, kind: str, steps: Sequence[str]) -> DataFrame:
    """Per pair, which funnel steps were reached at strictly increasing times.

    Step 1 is reached at the pair's first step-1 event; step k at the first
    step-k event strictly after the time step k-1 was reached (other events
    may come between).  Each step is a minimum per pair (combined map-side)
    and a join of the next step's rows to one row per pair, so a pair with
    very many events is split by AQE rather than sorted in one task; no
    pairs of events are formed.
    """
    keys = list(pair)
    rows = df.where(F.col(kind).isin(list(steps))).select(*keys, kind, ts)
    reached = rows.where(F.col(kind) == steps[0]).groupBy(*keys).agg(F.min(ts).alias("_t1"))
    out = reached
    prev = reached
    for i, step in enumerate(steps[1:], start=2):
        nxt = rows.where(F.col(kind) == step).join(prev, keys).where(F.col(ts) > F.col(f"_t{i - 1}"))
        prev = nxt.groupBy(*keys).agg(F.min(ts).alias(f"_t{i}"))
        out = out.join(prev, keys, "left")
    flags = [F.col(f"_t{i}").isNotNull().cast("int").alias(f"step{i}") for i in range(1, len(steps) + 1)]
    return out.select(*keys, *flags)


def generate_series(spark, start, stop, step: str | int = 1, name: str = "value") -> DataFrame:
    """Inclusive number or date series: integers via ``spark.range``, dates via ``sequence``."""
    if isinstance(start, int):
        return spark.range(start, stop + 1, int(step)).select(F.col("id").alias(name))
    one = spark.range(1).select(F.lit(start).cast("date").alias("_a"), F.lit(stop).cast("date").alias("_b"))
    return one.select(F.explode(F.sequence("_a", "_b", F.expr(f"INTERVAL {step}"))).alias(name))


def fill_gaps(counts: DataFrame, day: str, by: Sequence[str], fill: dict) -> DataFrame:
    """Every (group, day) from each table-wide first to last day, with missing rows filled.

    The spine is generated per group from one-row bounds (groups x days
    rows), never by joining the fact to itself.
    """
    bounds = counts.agg(F.min(day).alias("_lo"), F.max(day).alias("_hi"))
    groups = counts.select(*by).distinct()
    grid = groups.join(F.broadcast(bounds), how="inner").select(*by, F.explode(F.sequence("_lo", "_hi")).alias(day))
    out = grid.join(counts, [*by, day], "left")
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in fill.items()})


def date_dimension(dates: DataFrame, day: str = "date") -> DataFrame:
    """Calendar attributes for a column of dates."""
    d = F.col(day)
    return dates.select(
        d, F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"),
        F.dayofyear(d).alias("day_of_year"), F.dayofweek(d).alias("day_of_week"), F.weekofyear(d).alias("week"),
        (F.dayofweek(d).isin(1, 7)).alias("is_weekend"),
    )


def milestones(df: DataFrame, keys: Sequence[str], kind: str, ts: str, steps: dict) -> DataFrame:
    """Accumulating snapshot: per key the first time of each named milestone (NULL when absent)."""
    return df.groupBy(*keys).agg(*[F.min(F.when(F.col(kind) == v, F.col(ts))).alias(n) for n, v in steps.items()])


def sessionise_split(
    df: DataFrame, by: Sequence[str], ts: str, gap_seconds: int, tiebreak: Sequence[str] = (), bucket: str = "day",
    name: str = "session_no",
) -> DataFrame:
    """Same numbering as :func:`sessionise`, with each entity's timeline split into time buckets.

    Sessions are first numbered inside each (entity, bucket), so one entity
    with a third of all rows is spread over as many tasks as it has buckets.
    A small table with one row per (entity, bucket) -- first and last time,
    local session count -- decides whether a bucket's first session continues
    the previous bucket's last one and gives each bucket its offset; rows
    then get ``offset + local number`` (minus one when continuing).
    """
    micros = F.unix_micros(F.col(ts))
    b = F.date_trunc(bucket, F.col(ts))
    keyed = df.withColumn("_bucket", b)
    order = [F.col(ts), *[F.col(c) for c in tiebreak]]
    local_w = Window.partitionBy(*by, "_bucket").orderBy(*order)
    prev = F.lag(ts).over(local_w)
    start = F.when(prev.isNull() | ((micros - F.unix_micros(prev)) > F.lit(gap_seconds * 1_000_000)), 1).otherwise(0)
    local = keyed.withColumn("_start", start).withColumn(
        "_local", F.sum("_start").over(local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    buckets = local.groupBy(*by, "_bucket").agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.max("_local").alias("_n")
    )
    bw = Window.partitionBy(*by).orderBy("_bucket")
    prev_last = F.lag("_last").over(bw)
    cont = F.when(prev_last.isNotNull() & ((F.unix_micros("_first") - F.unix_micros(prev_last)) <= F.lit(gap_seconds * 1_000_000)), 1).otherwise(0)
    buckets = buckets.withColumn("_cont", cont).withColumn("_new", F.col("_n") - F.col("_cont"))
    buckets = buckets.withColumn(
        "_offset", F.coalesce(F.sum("_new").over(bw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select(*by, "_bucket", "_cont", "_offset")
    out = local.join(buckets, [*by, "_bucket"])
    number = (F.col("_offset") + F.col("_local") - F.col("_cont")).cast("int")
    return out.withColumn(name, number).drop("_bucket", "_start", "_local", "_cont", "_offset")


def next_value_split(
    df: DataFrame, by: Sequence[str], ts: str, tiebreak: Sequence[str], value: str, name: str, bucket: str = "day"
) -> DataFrame:
    """``lead(value)`` per entity in (ts, tiebreak) order, computed inside time buckets.

    Each (entity, bucket) is ordered on its own; the last row of a bucket
    takes the first value of the entity's next non-empty bucket, found on a
    table with one row per (entity, bucket).  One entity with a large share
    of the rows is therefore spread over its buckets.
    """
    keyed = df.withColumn("_bucket", F.date_trunc(bucket, F.col(ts)))
    order = [F.col(ts), *[F.col(c) for c in tiebreak]]
    w = Window.partitionBy(*by, "_bucket").orderBy(*order)
    local = keyed.withColumn("_lead", F.lead(value).over(w)).withColumn("_last", F.lead(F.lit(1)).over(w).isNull())
    firsts = keyed.groupBy(*by, "_bucket").agg(F.min_by(F.col(value), F.struct(*order)).alias("_first"))
    bw = Window.partitionBy(*by).orderBy("_bucket")
    nexts = firsts.select(*by, "_bucket", F.lead("_first").over(bw).alias("_next_first"))
    out = local.join(nexts, [*by, "_bucket"])
    return out.withColumn(name, F.when(F.col("_last"), F.col("_next_first")).otherwise(F.col("_lead"))).drop(
        "_bucket", "_lead", "_last", "_next_first"
    )
