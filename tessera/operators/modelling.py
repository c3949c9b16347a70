"""Dimensional and temporal modelling: change-log replay, SCD types 1-3,
bitemporal reads, snapshots, surrogate keys and vault hashes.

Change feeds are replayed with windows partitioned by the business key: a
key's changes are few, so each window partition is small however large the
feed grows, and no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def surrogate_key(name: str, *cols: Column) -> Column:
    """Stable key from a dimension name and natural values; NULL is encoded
    apart from every text (including the empty string)."""
    parts = [F.when(c.isNull(), F.lit("N")).otherwise(F.concat(F.lit("V"), c.cast("string"))) for c in cols]
    encoded = [F.concat(F.lit(f"{len(name)}:{name}"))] + [F.concat(F.length(p).cast("string"), F.lit(":"), p) for p in parts]
    return F.sha2(F.concat(*encoded), 256)


def hash_diff(*cols: Column) -> Column:
    """Change-detection hash over attribute values, NULL-safe."""
    return surrogate_key("diff", *cols)


def replay_states(
    changes: DataFrame, key: str, order: Sequence[str], op: str, attrs: Sequence[str],
    insert: str = "I", update: str = "U", delete: str = "D",
) -> DataFrame:
    """State of each key after every change of a change log.

    An insert sets every attribute (NULLs included); an update replaces the
    attributes it carries non-NULL and starts the row when none is live; a
    delete removes the live row.  Each row gets ``_live`` (the row exists
    after this change) and the attribute values after it.

    A "life" starts at an insert, or at an update that follows a delete or
    opens the feed; within a life an attribute is the last non-NULL value
    so far, which also keeps an insert's NULL until an update fills it.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c) for c in order])
    prev_op = F.lag(op).over(w)
    starts = (F.col(op) == insert) | ((F.col(op) == update) & (prev_op.isNull() | (prev_op == delete))) | (F.col(op) == delete)
    marked = changes.withColumn("_life", F.sum(F.when(starts, 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    life = Window.partitionBy(key, "_life").orderBy(*[F.col(c) for c in order]).rowsBetween(Window.unboundedPreceding, 0)
    live = F.col(op) != delete
    return marked.select(
        *[c for c in changes.columns if c not in attrs],
        *[F.when(live, F.last(F.col(a), ignorenulls=True).over(life)).alias(a) for a in attrs],
        live.alias("_live"),
    )


def latest_state(states: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Per key the state after its last change, only where that change left a live row."""
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in order])
    last = states.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    return last.where(F.col("_live"))


def scd2_versions(
    states: DataFrame, key: str, ts: str, order: Sequence[str], tracked: Sequence[str]
) -> DataFrame:
    """Type 2 versions from replayed states: a version starts where the live
    tracked values change (NULL equal to NULL) or the row starts; it ends at
    the next version or the delete.  Same-instant starts keep the later one."""
    w = Window.partitionBy(key).orderBy(*[F.col(c) for c in order])
    prev_live = F.lag("_live").over(w)
    same = None
    for a in tracked:
        eq = F.col(a).eqNullSafe(F.lag(a).over(w))
        same = eq if same is None else same & eq
    start = F.col("_live") & (prev_live.isNull() | ~prev_live | ~same)
    ends = ~F.col("_live") & F.coalesce(prev_live, F.lit(False))
    marks = states.withColumn("_start", start).withColumn("_end", ends).where(F.col("_start") | F.col("_end"))
    nxt = Window.partitionBy(key).orderBy(*[F.col(c) for c in order])
    marks = marks.withColumn("valid_to", F.lead(ts).over(nxt))
    same_instant = Window.partitionBy(key, ts).orderBy(*[F.col(c).desc() for c in order])
    versions = marks.where(F.col("_start")).withColumn("_rn", F.row_number().over(same_instant)).where("_rn = 1")
    return versions.select(
        key, *tracked, F.col(ts).alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def scd2_apply(dim: DataFrame, snapshot: DataFrame, key: str, tracked: Sequence[str], as_of: Column) -> DataFrame:
    """Check-strategy snapshot: close changed current versions at ``as_of`` and
    open new ones; keys without a current version open one; everything else is kept."""
    cur = dim.where(F.col("is_current")).select(key, *tracked, F.lit(True).alias("_has_cur"))
    snap = snapshot.select(key, *[F.col(a).alias(f"_s_{a}") for a in tracked], F.lit(True).alias("_in_snap"))
    j = cur.join(snap, key, "full_outer")
    same = None
    for a in tracked:
        eq = F.col(a).eqNullSafe(F.col(f"_s_{a}"))
        same = eq if same is None else same & eq
    has_cur = F.coalesce(F.col("_has_cur"), F.lit(False))
    in_snap = F.coalesce(F.col("_in_snap"), F.lit(False))
    closed = j.where(has_cur & in_snap & ~same).select(key, F.lit(True).alias("_close"))
    opened = j.where(in_snap & (~has_cur | ~same)).select(
        key, *[F.col(f"_s_{a}").alias(a) for a in tracked], as_of.alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"), F.lit(True).alias("is_current"),
    )
    close = F.coalesce(F.col("_close"), F.lit(False)) & F.col("is_current")
    kept = dim.join(closed, key, "left").select(
        key, *tracked, "valid_from",
        F.when(close, as_of).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(close, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    )
    return kept.unionByName(opened)


def as_of_dates(states: DataFrame, key: str, ts: str, order: Sequence[str], dates: DataFrame, date_col: str) -> DataFrame:
    """State of every key at each date (changes strictly before the next midnight).

    Each change state is valid until the key's next change; the snapshot
    dates are few, so they are broadcast and range-joined to the intervals.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c) for c in order])
    spans = states.withColumn("_until", F.lead(ts).over(w))
    cut = F.to_timestamp(F.date_add(F.col(date_col), 1))
    cond = (F.col(ts) < cut) & (F.col("_until").isNull() | (F.col("_until") >= cut))
    return spans.join(F.broadcast(dates), cond).where(F.col("_live"))


def type3_latest(changes: DataFrame, key: str, order: Sequence[str], col: str) -> DataFrame:
    """Type 1 value (latest), type 3 previous distinct value, and when the latest was set."""
    w = Window.partitionBy(key).orderBy(*[F.col(c) for c in order])
    runs = changes.withColumn("_prev", F.lag(col).over(w)).where(F.col("_prev").isNull() | (F.col("_prev") != F.col(col)))
    rw = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in order])
    ranked = runs.withColumn("_r", F.row_number().over(rw)).where(F.col("_r") <= 2)
    return ranked.groupBy(key).agg(
        F.max(F.when(F.col("_r") == 1, F.col(col))).alias(col),
        F.max(F.when(F.col("_r") == 2, F.col(col))).alias(f"previous_{col}"),
        F.max(F.when(F.col("_r") == 1, F.col(order[0]))).alias("_set_at"),
    )
