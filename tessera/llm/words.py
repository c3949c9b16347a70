"""Words and word hashes of many texts at once, on the raw UTF-8 bytes of an Arrow batch."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def _byte_table(members: range | list[int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


#: Every byte but space and the five white-space controls 0x09 to 0x0D.
NON_SPACE = ~_byte_table([0x20, *range(0x09, 0x0E)])
#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


class Words(NamedTuple):
    """Byte bounds of all words, and the index of each text's first word (one entry more than texts)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about a megabyte of text, or one longer text."""
    for batch in batches:
        lengths = np.diff(text_bytes(batch.column(column))[1])
        start, size = 0, 0
        for i, n in enumerate(lengths.tolist()):
            if size and size + n > SLICE_BYTES:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n
        if start < len(lengths):
            yield batch.slice(start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of a string column and the offset of each text; null counts as empty."""
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    at = at.astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def find_words(buffer: np.ndarray, offsets: np.ndarray, members: np.ndarray = NON_SPACE) -> Words:
    """Maximal runs of member bytes that lie within one text."""
    inside = members[buffer]
    begins, lasts = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    lasts[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(buffer))]
    begins[edges] = inside[edges]
    lasts[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(lasts) + 1, np.searchsorted(starts, offsets))


_powers = np.ones((2, 1), dtype=np.uint64)


def _power_tables(n: int) -> np.ndarray:
    """Powers of an odd base modulo 2**64 and of its inverse, grown when a longer slice comes."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.ones((2, max(n, 2 * SLICE_BYTES)), dtype=np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that close inputs give unrelated outputs."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(buffer: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash per word that depends on its bytes alone, from running polynomial sums."""
    up, down = _power_tables(len(buffer) + 1)
    sums = np.zeros(len(buffer) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[buffer] * up[: len(buffer)], out=sums[1:])
    return mix((sums[words.ends] - sums[words.starts]) * down[words.starts])


def shingle_sets(hashes: np.ndarray, first: np.ndarray, size: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``size`` words.

    A text of fewer words gives its whole sequence as one run; a text without words an empty set.
    """
    runs = np.zeros(max(0, len(hashes) - size + 1), dtype=np.uint64)
    for k in range(size if len(runs) else 0):
        runs = mix(runs + hashes[k : k + len(runs)])
    found = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            found.append(np.unique(runs[a : b - size + 1]))
        else:
            whole = np.full(min(1, b - a), b - a, dtype=np.uint64)
            for k in range(a, b):
                whole = mix(whole + hashes[k : k + 1])
            found.append(whole)
    return found
