"""Join semantics that need more than ``DataFrame.join``: skew salting, as-of and
validity-range joins, bounded graph walks.

Broadcasts are only requested for inputs whose size is bounded by
construction (a hot-key list, a parameter table); everything else is left to
AQE, which broadcasts at runtime only under ``autoBroadcastJoinThreshold``
and otherwise keeps a sort-merge join.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, min_share: float) -> list:
    """Keys holding at least ``min_share`` of all rows.

    There can be at most ``1/min_share`` of them, so the list is collected:
    one aggregation of the key column, then two small reads of its result.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).cache()
    total = counts.agg(F.sum("_n")).first()[0] or 0
    limit = int(1 / min_share) + 1
    hot = [r[0] for r in counts.where(F.col(key).isNotNull() & (F.col("_n") >= total * min_share)).limit(limit).collect()]
    counts.unpersist()
    return hot


def salted_join(
    left: DataFrame, right: DataFrame, key: str, salt_by: Sequence[str], n: int = 16, min_share: float = 0.01, how: str = "inner",
    hot: Sequence | None = None,
) -> DataFrame:
    """Equi-join that spreads hot keys over ``n`` salts; same rows as a plain join.

    Left rows of a hot key get a salt from a hash of ``salt_by`` (stable on
    retries); right rows of hot keys are copied once per salt; other keys use
    salt 0 on both sides.  Hot keys are found on the left side unless given;
    the list is bounded by ``1/min_share`` entries and travels as a literal.
    """
    keys = list(hot_keys(left, key, min_share) if hot is None else hot)
    is_hot = F.col(key).isin(keys) if keys else F.lit(False)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), F.lit(n)).cast("int")
    lsalted = left.withColumn("_salt", F.when(is_hot, salt).otherwise(F.lit(0)))
    rsalted = right.withColumn(
        "_salt", F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(n - 1))).otherwise(F.array(F.lit(0))))
    )
    return lsalted.join(rsalted, [key, "_salt"], how).drop("_salt")


def point_in_time_join(
    left: DataFrame, versions: DataFrame, key: str, ts: str, valid_from: str, valid_to: str, how: str = "left"
) -> DataFrame:
    """Join each left row to the version valid at ``ts``: ``from <= ts < to``, NULL ``to`` open.

    The range is part of the join condition (so a left join keeps unmatched
    rows) and the equi-key lets Spark hash-partition both sides.
    """
    cond = (
        (left[key] == versions[key])
        & (versions[valid_from] <= left[ts])
        & (versions[valid_to].isNull() | (left[ts] < versions[valid_to]))
    )
    return left.join(versions, cond, how)


def band_join(left: DataFrame, right: DataFrame, key: str, lo: Column, hi: Column, how: str = "inner") -> DataFrame:
    """Equi-key plus ``lo <= right value <= hi`` residual (callers alias the sides)."""
    return left.join(right, (F.col(f"l.{key}") == F.col(f"r.{key}")) & lo & hi, how)


def walk_tree(
    spark: SparkSession, nodes: DataFrame, node: str, parent: str, max_depth: int, checkpoint_every: int = 4
) -> DataFrame:
    """Descend from the roots (NULL parent) one level per join.

    Each level joins the frontier to the children of its nodes; a child
    already on its path is not appended, so a reporting loop ends there.
    With unique node ids and one parent per node, every node is reached at
    most once, at its smallest depth.  Each level is one Spark job (the
    frontier is materialised and counted); every ``checkpoint_every`` levels
    it is checkpointed instead, so a lost executor recomputes few joins.
    The loop runs at most ``max_depth`` times.
    """
    edges = nodes.select(F.col(node).alias("_child"), F.col(parent).alias("_parent")).where(F.col("_parent").isNotNull())
    frontier = nodes.where(F.col(parent).isNull()).select(
        F.col(node).alias("_id"), F.lit(0).alias("depth"), F.array(F.col(node)).alias("path")
    ).cache()
    levels = [frontier]
    for level in range(1, max_depth + 1):
        step = frontier.join(edges, frontier["_id"] == edges["_parent"]).where(~F.array_contains("path", F.col("_child")))
        step = step.select(
            F.col("_child").alias("_id"), F.lit(level).alias("depth"), F.concat("path", F.array("_child")).alias("path")
        )
        step = step.checkpoint() if level % checkpoint_every == 0 else step.cache()
        if step.count() == 0:
            break
        levels.append(step)
        frontier = step
    reached = levels[0]
    for lv in levels[1:]:
        reached = reached.unionByName(lv)
    return reached.withColumnRenamed("_id", node)


def reachable(spark: SparkSession, edges: DataFrame, src: str, dst: str, start: str) -> DataFrame:
    """Nodes reachable from ``start`` along ``src -> dst`` edges with the fewest hops.

    Breadth-first frontier joins; visited nodes are never expanded again, so
    the loop ends after at most the graph's diameter.
    """
    e = edges.select(F.col(src).alias("_s"), F.col(dst).alias("_d")).where(F.col("_s") != F.col("_d")).distinct().cache()
    visited = spark.createDataFrame([(start, 0)], "node string, hops int")
    frontier = visited
    for hop in itertools.count(1):
        nxt = frontier.join(e, frontier["node"] == e["_s"]).select(F.col("_d").alias("node")).distinct()
        nxt = nxt.join(visited.select("node"), "node", "left_anti").withColumn("hops", F.lit(hop))
        nxt = nxt.checkpoint()  # keeps the plan small on long chains
        if nxt.count() == 0:
            break
        visited = visited.unionByName(nxt)
        frontier = nxt
    return visited.where(F.col("node") != start)


def bridge_join(facts: DataFrame, bridge: DataFrame, dim: DataFrame, key: str, member: str, min_links: int = 1) -> DataFrame:
    """Many-to-many lookup through a bridge: fact rows with their linked members, kept when a
    fact has at least ``min_links`` distinct members.  Repeated bridge pairs count once."""
    links = bridge.select(key, member).distinct().join(dim, member)
    enough = links.groupBy(key).agg(F.count_distinct(member).alias("_links")).where(F.col("_links") >= min_links)
    return facts.join(enough.select(key), key, "left_semi").join(links, key)


def asof_latest(
    left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str, left_id: Sequence[str], values: Sequence[str],
    order: Sequence[str] | None = None,
) -> DataFrame:
    """For each left row, the right row of the same key with the latest ``right_ts <= left_ts``.

    An equi-join on the key with a time residual, then one ``max_by`` per
    left row; the key keeps both sides hash-partitioned and AQE splits a hot
    key's partition.  Ties are broken by ``order`` (default: the value columns).
    """
    r = right.select(F.col(key).alias("_k"), F.col(right_ts).alias("_rts"), *values)
    cand = left.join(r, (left[key] == r["_k"]) & (r["_rts"] <= left[left_ts]), "left")
    rank = F.struct(F.col("_rts"), *[F.col(c) for c in (order or values)])
    best = cand.groupBy(*left_id).agg(F.max_by(F.struct(*values), rank).alias("_best"))
    return left.join(best, list(left_id), "left").select(*left.columns, *[F.col(f"_best.{v}").alias(v) for v in values])


def progression_ladder(
    spark: SparkSession, edges: DataFrame, src: str, dst: str, seeds: Sequence[str], max_level: int, weight: str | None = None
) -> DataFrame:
    """Bounded walk along ``src -> dst`` edges from the seeds: each node at each level reached,
    with the number of paths (or summed edge weight) arriving there.  Levels beyond
    ``max_level`` are not expanded, so cycles end there."""
    w = F.col(weight) if weight else F.lit(1)
    e = edges.groupBy(F.col(src).alias("_s"), F.col(dst).alias("_d")).agg(F.sum(w).alias("_w")).cache()
    level = spark.createDataFrame([(s, 0, 1) for s in seeds], "node string, level int, paths long")
    out = level
    for lv in range(1, max_level + 1):
        nxt = level.join(e, level["node"] == e["_s"]).groupBy(F.col("_d").alias("node")).agg(
            F.sum(F.col("paths") * F.col("_w")).cast("long").alias("paths")
        ).withColumn("level", F.lit(lv))
        nxt = nxt.select("node", "level", "paths").cache()
        if nxt.count() == 0:
            break
        out = out.unionByName(nxt)
        level = nxt
    return out
