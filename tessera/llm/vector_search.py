"""Exact search for the vectors of largest inner product, by an index of distances to pivots.

Every vector is keyed by its nearest pivot and its distance to it; the vectors of a pivot are cut into rings of about
equal size. For a query ``q`` and a vector ``x`` at distance ``r`` from pivot ``p`` the triangle inequality gives
``|q - x| >= | |q - p| - r |``, and with it a limit for the product, as ``2 qx = |q|^2 + |x|^2 - |q - x|^2``. A query
first searches the rings that hold it and its neighbours, which gives it a tenth best product; then it visits only rings
whose limit reaches that, nearest first, and inside a ring only stretches whose own limit does.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tessera.llm.vectors import matrices, products
from tessera.session import stored

#: Queries that are searched together, rings per pivot, and tasks that share the candidates of one group of queries.
GROUP, RINGS, LANES = 8192, 16, 16
#: Candidates and queries that are multiplied at once.
TILE = 2048
NOTHING = np.iinfo(np.int64).min

_PLACED = "vec_id long, vector array<long>, norm double, pivot int, distance double"


class Ring(NamedTuple):
    pivot: int
    ring: int
    low: float
    high: float
    norm: float
    queries: int


def best_products(vectors: DataFrame, queries: DataFrame, k: int = 10, pivots: int = 64) -> DataFrame:
    """For each query the ``k`` vectors of largest inner product: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``vector`` (whole numbers, see ``vectors.whole_components``); other columns are
    ignored. Rows without id or vector take no part, nor does a row with the query's own id. Ties go to the smaller
    id; a query with fewer than ``k`` candidates has them all. Vectors of different lengths are compared as if the
    shorter one ended in zeros, and a product beyond 64 bits counts as the largest number of its sign. Repeated rows are found once each; a repeated query is answered once. Empty tables
    give no rows. The pivots are a fixed number of rows with the smallest id hashes; every row is indexed and the
    result is exact.
    """
    spark = vectors.sparkSession
    known = _known(vectors)
    centres = [np.array([row.vector], np.int64).reshape(1, -1) for row in known.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()]
    if not centres:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    asked = _known(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    index = stored(known.mapInArrow(_placing(centres), _PLACED), "vector_index")
    # stored, as approximate percentiles may differ when they are computed again, and rows would change their rings
    edges = stored(index.groupBy("pivot").agg(F.percentile_approx("distance", [i / RINGS for i in range(1, RINGS)], 1000).alias("edges")), "vector_rings")
    ring = F.size(F.filter("edges", lambda e: e < F.col("distance")))
    within = lambda placed: placed.join(F.broadcast(edges), "pivot", "left").withColumn("ring", F.when(F.col("edges").isNull(), 0).otherwise(ring)).drop("edges")
    index = within(index)
    asked = within(asked.mapInArrow(_placing(centres), _PLACED))
    rings = _rings(index, asked)
    asked = stored(_grouped(asked, rings), "vector_queries")

    home = asked.select("group", "pivot", "ring").distinct().withColumn("order", F.lit(0.0))
    near = stored(_search(index, asked.withColumn("least", F.lit(NOTHING)), home, centres, k), "vector_neighbours")
    least = near.groupBy("query_id").agg(F.sort_array(F.collect_list("score"), asc=False).alias("scores"))
    least = least.select(F.col("query_id").alias("vec_id"), F.try_element_at("scores", F.lit(k)).alias("least"))
    asked = asked.join(least, "vec_id", "left").fillna(NOTHING, ["least"])
    reach = asked.mapInArrow(_reaching(centres, rings), "group long, pivot int, ring int, reach double")
    more = reach.groupBy("group", "pivot", "ring").agg((-F.max("reach")).alias("order")).join(home, ["group", "pivot", "ring"], "left_anti")
    found = near.unionByName(_search(index, asked, more, centres, k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _known(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return typed.filter("vec_id IS NOT NULL AND vector IS NOT NULL")


def _rough_products(matrix: np.ndarray, centre: np.ndarray) -> np.ndarray:
    n = min(matrix.shape[1], centre.shape[1])
    return matrix[:, :n].astype(np.float64) @ centre[0, :n].astype(np.float64)


def _distances(matrix: np.ndarray, centres: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of the vectors and their distances to all pivots."""
    squares = (matrix.astype(np.float64) ** 2).sum(1)
    away = [squares + float((c.astype(np.float64) ** 2).sum()) - 2.0 * _rough_products(matrix, c) for c in centres]
    return np.sqrt(squares), np.sqrt(np.maximum(0, np.stack(away, axis=1)))


def _placing(centres: list[np.ndarray]):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in matrices(batch.column("vector")):
                norms, away = _distances(matrix, centres)
                nearest = away.argmin(1)
                columns = [batch.column(c).take(pa.array(rows)) for c in ("vec_id", "vector")]
                columns += [pa.array(norms), pa.array(nearest.astype(np.int32)), pa.array(away[np.arange(len(rows)), nearest])]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "norm", "pivot", "distance"])

    return place


def _rings(index: DataFrame, asked: DataFrame) -> list[Ring]:
    """Bounds of every ring, and the number of queries in it: ``pivots * RINGS`` rows at most."""
    held = index.groupBy("pivot", "ring").agg(F.min("distance").alias("low"), F.max("distance").alias("high"), F.max("norm").alias("norm"))
    counts = asked.groupBy("pivot", "ring").agg(F.count("*").alias("queries"))
    rows = held.join(counts, ["pivot", "ring"], "full").collect()
    return sorted(Ring(r.pivot, r.ring, *((r.low, r.high, r.norm) if r.low is not None else (0.0, 0.0, -1.0)), r.queries or 0) for r in rows)


def _grouped(asked: DataFrame, rings: list[Ring]) -> DataFrame:
    """Puts queries of neighbouring rings into groups of about ``GROUP``; a ring with more of them has several groups."""
    before, rows = 0, []
    for r in rings:
        rows.append((r.pivot, r.ring, before // GROUP, -(-max(1, r.queries) // GROUP)))
        before += r.queries
    places = asked.sparkSession.createDataFrame(rows, "pivot int, ring int, first long, parts long")
    group = F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    return asked.join(F.broadcast(places), ["pivot", "ring"]).withColumn("group", group).drop("first", "parts")


def _limits(norms: np.ndarray, away: np.ndarray, low: float, high: float, norm: float) -> np.ndarray:
    """What the product of each query with a vector of the ring can be at most; rounding is allowed for."""
    rounding = 2e-6 * (2 * norms + norm + away)  # of two distances, each the root of a difference of squares
    gap = np.maximum(0, np.maximum(away - high, low - away) - rounding)
    squares = norms**2 + norm**2
    return np.maximum(float(NOTHING), np.minimum((squares - gap**2) / 2, norms * norm) + 1 + 1e-9 * squares)


def _reaching(centres: list[np.ndarray], rings: list[Ring]):
    """The rings that may hold a product as large as the least that a query has found."""

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = batch.column("least").to_numpy().astype(np.float64)
            groups = batch.column("group").to_numpy()
            for rows, matrix in matrices(batch.column("vector")):
                norms, away = _distances(matrix, centres)
                for r in rings:
                    limits = _limits(norms, away[:, r.pivot], r.low, r.high, r.norm)
                    open_ = limits >= least[rows] if r.norm >= 0 else np.zeros(len(rows), bool)
                    if open_.any():
                        group, at = np.unique(groups[rows][open_], return_inverse=True)
                        most = np.full(len(group), -np.inf)
                        np.maximum.at(most, at, limits[open_])
                        ring = [np.full(len(group), x, np.int32) for x in (r.pivot, r.ring)]
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (group, *ring, most)], ["group", "pivot", "ring", "reach"])

    return reach


def _search(index: DataFrame, asked: DataFrame, visits: DataFrame, centres: list[np.ndarray], k: int) -> DataFrame:
    """Best products of each group of queries within the rings it visits: up to ``k`` rows per query and lane."""
    columns = ["group", "lane", "order", "vec_id", "vector", "norm", "pivot", "distance", "least"]
    lanes = F.explode(F.array(*[F.lit(i) for i in range(LANES)])).alias("lane")
    wanted = visits.select("group").distinct()
    asked = asked.join(wanted, "group", "left_semi").select("*", lanes).withColumn("order", F.lit(float("-inf")))
    rows = index.join(visits, ["pivot", "ring"]).withColumns({"lane": F.pmod(F.xxhash64("vec_id"), F.lit(LANES)).cast("int"), "least": F.lit(None).cast("long")})
    dealt = asked.select(columns).unionByName(rows.select(columns)).repartition("group", "lane")
    ordered = dealt.sortWithinPartitions("group", "lane", "order", "pivot", "distance")
    return ordered.mapInArrow(_searching(centres, k), "query_id long, vec_id long, score long")


class _Queries:
    """Queries of one length with the best products found so far."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, least: np.ndarray, centres: list[np.ndarray], k: int):
        self.ids, self.matrix, self.least, self.k = ids, matrix, least.copy(), k
        self.norms, self.away = _distances(matrix, centres)
        self.scores = np.full((len(ids), k), NOTHING)
        self.found = np.zeros((len(ids), k), np.int64)

    def meet(self, stretches: list[tuple[int, float, float, float]], ids: np.ndarray, matrix: np.ndarray) -> None:
        """Compares candidates with the queries that one of their stretches ``(pivot, low, high, norm)`` can still serve."""
        least, open_ = self.least.astype(np.float64), np.zeros(len(self.ids), bool)
        for pivot, low, high, norm in stretches:
            open_ |= _limits(self.norms, self.away[:, pivot], low, high, norm) >= least
            if open_.all():
                break
        rows = np.flatnonzero(open_)
        for part in (rows[i : i + TILE] for i in range(0, len(rows), TILE)):
            scores = products(self.matrix[part], matrix)
            scores[self.ids[part][:, None] == ids] = NOTHING
            floor = np.maximum(self.least[part], NOTHING + 1)
            if len(ids) > self.k:
                floor = np.maximum(floor, np.partition(scores, -self.k, axis=1)[:, -self.k])
            at, of = np.nonzero(scores >= floor[:, None])
            self._keep(part, at, scores[at, of], ids[of])

    def _keep(self, part: np.ndarray, at: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        old = np.repeat(np.arange(len(part)), self.k)
        at, scores, ids = np.r_[old, at], np.r_[self.scores[part].ravel(), scores], np.r_[self.found[part].ravel(), ids]
        order = np.lexsort((ids, ~scores, at))
        first = np.searchsorted(at[order], np.arange(len(part)))
        best = order[first[:, None] + np.arange(self.k)]
        self.scores[part], self.found[part] = scores[best], ids[best]
        self.least[part] = np.maximum(self.least[part], self.scores[part, -1])

    def result(self) -> pa.RecordBatch:
        row, at = np.nonzero(self.scores > NOTHING)
        columns = [self.ids[row], self.found[row, at], self.scores[row, at]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def _stretches(piece: pa.RecordBatch) -> list[tuple[int, float, float, float]]:
    """Pivot, least and greatest distance and greatest length of each run of rows with one pivot and order."""
    pivots, order, distances, norms = (piece.column(c).to_numpy() for c in ("pivot", "order", "distance", "norm"))
    starts = np.r_[0, np.flatnonzero((np.diff(pivots) != 0) | (order[1:] != order[:-1])) + 1]
    bounds = (np.minimum.reduceat(distances, starts), np.maximum.reduceat(distances, starts), np.maximum.reduceat(norms, starts))
    return list(zip(pivots[starts].tolist(), *(b.tolist() for b in bounds)))


def _searching(centres: list[np.ndarray], k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lane, queries = None, []
        for batch in batches:
            keys = [batch.column(c).to_numpy() for c in ("group", "lane")]
            asks = np.isneginf(batch.column("order").to_numpy())
            changes = np.flatnonzero(np.any([np.diff(x) != 0 for x in (*keys, asks)], axis=0)) + 1
            for start, end in zip([0, *changes.tolist()], [*changes.tolist(), len(asks)]):
                if lane != (keys[0][start], keys[1][start]):
                    yield from (q.result() for q in queries)
                    lane, queries = (keys[0][start], keys[1][start]), []
                for at in range(start, end, TILE):
                    piece = batch.slice(at, min(TILE, end - at))
                    ids, stretches = piece.column("vec_id").to_numpy(), _stretches(piece)
                    for rows, matrix in matrices(piece.column("vector")):
                        if asks[start]:
                            queries.append(_Queries(ids[rows], matrix, piece.column("least").to_numpy()[rows], centres, k))
                        else:
                            for q in queries:
                                q.meet(stretches, ids[rows], matrix)
        yield from (q.result() for q in queries)

    return search
