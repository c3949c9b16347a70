"""K-means over compressed vectors: most distances are settled by a few bits per component.

Every vector is stored with its cells, one small number per component. For a centroid, a lookup table gives the least and
the greatest squared difference that each cell allows; their sums bound the distance. Only where the intervals of two
centroids overlap is the full vector read and its exact distance computed. All numbers are whole, so that the result is
the same however the rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tessera.llm.vectors import products
from tessera.session import fresh_path

_FAR = np.iinfo(np.int64).max


class Clusters(NamedTuple):
    """``members``: ``vec_id, cluster, distance`` (squared); ``centroids``: one row per cluster."""

    members: DataFrame
    centroids: np.ndarray


class _Grid(NamedTuple):
    """Lowest value and cell width of each component."""

    low: np.ndarray
    width: np.ndarray


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, seed: int = 2, cell_bits: int = 8) -> Clusters:
    """Clusters the rows ``vec_id, vector`` (whole numbers, see ``vectors.whole_components``).

    The first centroids are the vectors with the smallest SHA-256 of ``seed:vec_id``. Each round assigns every vector to
    the nearest centroid, the lower number on a tie, and moves each centroid to the rounded-down mean of its vectors; one
    without vectors stays. Vectors that are null or of another length take no part; other columns are ignored. Repeated
    rows count each time. With fewer rows than clusters each row starts one; an empty table gives no rows.
    ``cell_bits`` (1 to 8) sets the size of the compressed vectors, never the result.
    """
    whole = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<int>")).filter(F.size("vector") == dimensions)
    first = whole.orderBy(F.sha2(F.concat_ws(":", F.lit(seed), "vec_id").cast("binary"), 256), "vector").limit(clusters).collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(len(first), dimensions)
    if not first:
        return Clusters(whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids)
    grid = _grid(whole, dimensions, cell_bits)
    path = fresh_path(vectors.sparkSession, "vector_cells")
    whole.mapInArrow(_compressing(grid), "vec_id long, vector array<int>, cells binary").write.parquet(path)
    stored = vectors.sparkSession.read.parquet(path)
    for _ in range(rounds):
        centroids = _moved(stored, grid, centroids)
    return Clusters(stored.mapInArrow(_assigning(grid, centroids), "vec_id long, cluster int, distance long"), centroids)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The full vectors of a batch, as a view."""
    return batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)


def _totals(parts: DataFrame, *how) -> dict[tuple[int, int], tuple]:
    """Adds up per-task arrays by cluster and component."""
    cells = parts.select("cluster", "n", F.posexplode("values").alias("at", "value"))
    return {(r.cluster, r.at): r for r in cells.groupBy("cluster", "at").agg(*how).collect()}


def _grid(vectors: DataFrame, dimensions: int, bits: int) -> _Grid:
    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ends = [_matrix(batch).min(0), _matrix(batch).max(0)]
                columns = [pa.array([0, 1], pa.int32()), pa.array([1, 1], pa.int64()), pa.array([e.astype(np.int64) for e in ends])]
                yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "values"])

    ends = _totals(vectors.mapInArrow(bounds, "cluster int, n long, values array<long>"), F.min("value").alias("low"), F.max("value").alias("high"))
    low = np.array([ends[0, d].low for d in range(dimensions)], np.int64)
    high = np.array([ends[1, d].high for d in range(dimensions)], np.int64)
    return _Grid(low, (high - low >> bits) + 1)


def _compressing(grid: _Grid):
    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = ((_matrix(batch) - grid.low) // grid.width).astype(np.uint8) if batch.num_rows else ()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([row.tobytes() for row in cells], pa.binary())], ["vec_id", "vector", "cells"])

    return compress


class _Lookup:
    """Bounds of the squared difference to every centroid, for each component and cell."""

    def __init__(self, grid: _Grid, centroids: np.ndarray):
        self.centroids = centroids
        self.squares = (centroids**2).sum(1)
        low = grid.low[:, None] + np.arange(256) * grid.width[:, None]
        below = low[:, :, None] - centroids.T[:, None, :]
        above = below + grid.width[:, None, None] - 1
        self.least = np.maximum(0, np.maximum(below, -above)) ** 2
        self.most = np.maximum(below**2, above**2)

    def nearest(self, batch: pa.RecordBatch) -> np.ndarray:
        """The nearest centroid of each vector; full vectors are used only where the cells leave a choice."""
        cells = np.frombuffer(b"".join(batch.column("cells").to_pylist()), np.uint8).reshape(batch.num_rows, -1)
        least = np.zeros((len(cells), len(self.centroids)), np.int64)
        most = np.zeros_like(least)
        for d in range(cells.shape[1]):
            least += self.least[d][cells[:, d]]
            most += self.most[d][cells[:, d]]
        open_ = least <= most.min(1)[:, None]
        nearest = open_.argmax(1)
        rows = np.flatnonzero(open_.sum(1) > 1)
        exact = self.squares - 2 * products(_matrix(batch)[rows].astype(np.int64), self.centroids)
        nearest[rows] = np.where(open_[rows], exact, _FAR).argmin(1)
        return nearest


def _moved(stored: DataFrame, grid: _Grid, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round; each task sends one sum per cluster and component."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, total, n = _Lookup(grid, centroids), np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if batch.num_rows:
                nearest = lookup.nearest(batch)
                order = np.argsort(nearest, kind="stable")
                found, first = np.unique(nearest[order], return_index=True)
                total[found] += np.add.reduceat(_matrix(batch)[order].astype(np.int64), first, axis=0)
                n += np.bincount(nearest, minlength=len(n))
        rows = np.flatnonzero(n)
        columns = [pa.array(rows.astype(np.int32)), pa.array(n[rows]), pa.array(list(total[rows]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "values"])

    parts = stored.mapInArrow(sums, "cluster int, n long, values array<long>")
    moved = centroids.copy()
    for (cluster, at), row in _totals(parts, F.sum("value").alias("total"), F.sum("n").alias("count")).items():
        moved[cluster, at] = row.total // row["count"]
    return moved


def _assigning(grid: _Grid, centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _Lookup(grid, centroids)
        for batch in batches:
            if batch.num_rows:
                nearest = lookup.nearest(batch)
                distance = ((_matrix(batch) - centroids[nearest]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(nearest.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return assign
