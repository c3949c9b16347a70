"""Benchmark passages in documents, found by Wu-Manber search for many strings at once.

Texts are reduced to lower-case words with one space between. A table gives for each block of bytes how far the
search may jump, as no sought string can end its first part there. Where the jump is zero, the block and the
string's beginning select a bucket of strings, and comparing bytes confirms an occurrence. A batch of texts is
cut into many lanes that jump side by side.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tessera.llm.words import text_slices

LANE_BYTES = 512
_TABLE_BITS = 18
_SPACE, _EDGE = 32, 0

#: Digits, lower-cased letters and all bytes above ASCII stay; the rest separates words.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_NORMAL).split(b" ") if text else []


class PassageSearch:
    """Wu-Manber tables for strings of at least ``shortest`` bytes."""

    def __init__(self, patterns: list[bytes], shortest: int):
        self.length = shortest
        self.block = min(8, shortest)
        self._mask = np.uint64((1 << (8 * self.block)) - 1)
        self.shifts = np.full(1 << _TABLE_BITS, shortest - self.block + 1, dtype=np.int64)
        self.buckets: dict[tuple[int, int], list[bytes]] = defaultdict(list)
        heads = np.frombuffer(b"".join(p[:shortest] for p in patterns), np.uint8).reshape(-1, shortest)
        padded = np.pad(heads, ((0, 0), (0, 8)))
        for end in range(self.block, shortest + 1):
            blocks = np.ascontiguousarray(padded[:, end - self.block : end - self.block + 8]).view("<u8").ravel() & self._mask
            np.minimum.at(self.shifts, self._slot(blocks), shortest - end)
        firsts = np.ascontiguousarray(padded[:, :8]).view("<u8").ravel() & self._mask
        for pattern, last, first in zip(patterns, blocks.tolist(), firsts.tolist()):
            self.buckets[last, first].append(pattern)
        self._pairs = np.unique(self._pair(blocks, firsts))

    @staticmethod
    def _slot(blocks: np.ndarray) -> np.ndarray:
        return ((blocks * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    @staticmethod
    def _pair(last: np.ndarray, first: np.ndarray) -> np.ndarray:
        return last * np.uint64(0xBF58476D1CE4E5B9) ^ first

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Every occurrence as (byte position, string), overlapping ones included."""
        last = len(text) - self.length
        if last < 0:
            return
        padded = text + bytes(8)
        eight = np.ndarray((len(text) + 1,), "<u8", padded, strides=(1,))
        at = np.arange(0, last + 1, LANE_BYTES)
        stop = np.minimum(at + LANE_BYTES, last + 1)
        found = []
        while len(at):
            blocks = eight[at + (self.length - self.block)] & self._mask
            jump = self.shifts[self._slot(blocks)]
            zero = np.flatnonzero(jump == 0)
            if len(zero):
                pairs = self._pair(blocks[zero], eight[at[zero]] & self._mask)
                near = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
                found.append(at[zero[self._pairs[near] == pairs]])
            at = at + np.maximum(jump, 1)
            live = at < stop
            at, stop = at[live], stop[live]
        for start in np.concatenate(found).tolist() if found else []:
            key = int(eight[start + self.length - self.block] & self._mask), int(eight[start] & self._mask)
            for pattern in self.buckets.get(key, ()):
                if text.startswith(pattern, start):
                    yield start, pattern


class Benchmark:
    """The windows of a block of benchmark items, ready to search."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.items: dict[bytes, set[str]] = defaultdict(set)
        for item_id, text in items:
            words = [w for w in normal_words(text) if w]
            for i in range(max(1, len(words) - window + 1) if words else 0):
                self.items[b" " + b" ".join(words[i : i + window]) + b" "].add(item_id)
        self.searches = []
        edges = [3, 8, 24, 40, 1 << 62]  # short strings would shorten the jumps of long ones
        for low, high in zip(edges, edges[1:]):
            if own := [p for p in self.items if low <= len(p) < high]:
                self.searches.append(PassageSearch(own, min(map(len, own))))

    def scan(self, texts: list[str | None]) -> list[tuple[int, list[tuple[int, int]], set[str]]]:
        """Per text: its words, merged spans of hit words (end exclusive) and the items that occur."""
        edge = b" %c " % _EDGE
        joined = np.frombuffer(edge + edge.join((t or "").encode().translate(_NORMAL) for t in texts) + edge, np.uint8)
        keep = np.ones(len(joined), dtype=bool)
        keep[1:] = (joined[1:] != _SPACE) | (joined[:-1] != _SPACE)
        text = joined[keep]
        edges = np.flatnonzero(text == _EDGE)
        words = np.flatnonzero((text[:-1] == _SPACE) & (text[1:] != _EDGE)) + 1
        words = words[words < len(text)]
        first = np.searchsorted(words, edges)
        spans: dict[int, list[tuple[int, int]]] = defaultdict(list)
        hit: dict[int, set[str]] = defaultdict(set)
        content = text.tobytes()
        for search in self.searches:
            for start, pattern in search.find(content):
                doc = int(np.searchsorted(edges, start, side="right")) - 1
                word = int(np.searchsorted(words, start)) - int(first[doc])
                spans[doc].append((word, word + pattern.count(b" ") - 1))
                hit[doc] |= self.items[pattern]
        return [(int(first[i + 1] - first[i]), merged(spans.get(i, [])), hit.get(i, set())) for i in range(len(texts))]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined."""
    result: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if result and start <= result[-1][1]:
            result[-1] = (result[-1][0], max(end, result[-1][1]))
        else:
            result.append((start, end))
    return result


def benchmark_blocks(benchmark: DataFrame, window: int, block_bytes: int) -> Iterator[Benchmark]:
    """The benchmark in blocks of about ``block_bytes`` of text, so that one block always fits a worker."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.col("text").cast("string")).filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes)
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield Benchmark([tuple(row) for row in own.collect()], window)


HITS = "struct<n_words: bigint, spans: array<struct<start: bigint, end: bigint>>, items: array<string>>"


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 4 << 20) -> DataFrame:
    """``doc_id, text`` of every document with a struct ``hits`` of its benchmark passages.

    A passage is any ``window`` consecutive words of an item, or a whole item that has fewer. ``hits`` has the
    document's number of words, the merged word spans that lie in passages, and the sorted ids of their items.

    Null and empty texts have no words and no hits, and items without words are never found. Repeated rows give
    equal results, a repeated item id counts once, items without an id count as one with an empty id, and an empty
    benchmark hits nothing. Texts of any length are read whole.
    """
    result = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.lit(None).cast(HITS).alias("hits"))
    schema = f"doc_id long, text string, hits {HITS}"
    kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string()))])
    for block in [*benchmark_blocks(benchmark, window, block_bytes)] or [Benchmark([], window)]:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                hits = []
                for (n, spans, items), before in zip(shared.value.scan(batch.column("text").to_pylist()), batch.column("hits").to_pylist()):
                    if before:
                        spans = merged(spans + [(s["start"], s["end"]) for s in before["spans"]])
                        items = items | set(before["items"])
                    hits.append({"n_words": n, "spans": [{"start": a, "end": b} for a, b in spans], "items": sorted(items)})
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), pa.array(hits, kind)], ["doc_id", "text", "hits"])

        result = result.mapInArrow(scan, schema)
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 4 << 20) -> DataFrame:
    """The rows, with all their columns, of documents that hold no benchmark passage.

    Rows with a null or empty text stay, repeated rows stay or go together, and an empty table or benchmark drops nothing.
    """
    for block in benchmark_blocks(benchmark, window, block_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                found = shared.value.scan(batch.column("text").to_pylist())
                yield batch.filter(pa.array([not items for _, _, items in found]))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
