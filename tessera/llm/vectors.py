"""Float vectors as vectors of whole numbers, so that products, distances and sums are exact in any order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

#: With components within this bound, squared distances of vectors of a hundred components fit 64 bits.
LARGEST = 1 << 27
_MOST = np.iinfo(np.int64).max


def usable(vector: str) -> Column:
    """True for vectors that are not null and hold only finite numbers."""
    finite = lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def whole_components(vector: str, scale: int) -> Column:
    """``floor(scale * x)`` of every component, as ``array<long>``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def within_largest(vector: str) -> Column:
    """Whole components held within ``LARGEST``, as ``array<int>``."""
    return F.transform(vector, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x)).cast("int"))


def matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(rows, matrix)`` for each length of vector in an Arrow list column without nulls."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    values = column.values.to_numpy(zero_copy_only=False).astype(np.int64)
    lengths = np.diff(offsets)
    for n in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == n)
        yield rows, values[offsets[rows][:, None] + np.arange(n)]


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two matrices of whole numbers; the shorter vectors count as ending in zeros.

    A product beyond 64 bits is given as the largest number of its sign.
    """
    n = min(left.shape[1], right.shape[1])
    left, right = left[:, :n], right[:, :n]
    near = left.astype(np.float64) @ right.T.astype(np.float64)
    sizes = [np.abs(m.astype(np.float64)).max(1, initial=0) for m in (left, right)]
    if not near.size or sizes[0].max() * sizes[1].max() * n < 2.0**53:
        return near.astype(np.int64)
    most = np.outer(*sizes) * n
    rows, columns = (np.flatnonzero((most >= 2.0**53).any(axis)) for axis in (1, 0))
    exact = np.where(most < 2.0**53, near, 0).astype(np.int64)
    exact[np.ix_(rows, columns)] = left[rows] @ right[columns].T  # right modulo 2**64
    doubt = most * 2.0**-40
    exact = np.where(np.abs(near) - doubt >= 2.0**63, np.where(near > 0, _MOST, -_MOST), exact)
    for i, j in np.argwhere(np.abs(np.abs(near) - 2.0**63) <= doubt):
        exact[i, j] = max(-_MOST, min(_MOST, sum(a * b for a, b in zip(left[i].tolist(), right[j].tolist()))))
    return exact
