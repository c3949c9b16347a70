"""Near-duplicate documents by the Jaccard similarity of their word shingles.

1. Each text becomes the set of its distinct shingles and a SetSketch: per register, the minimum of
   exponentially distributed hashes, truncated to an exponentially spaced scale. Sketches of parts merge by
   their maximum, and two sketches agree in a register with about the sets' similarity.
2. Equal sets collapse to one class, so copies cost nothing further.
3. Classes that agree in all registers of a band are neighbours. Components of neighbours hold every link.
4. Inside a component, register comparisons give the most likely similarity of two sets; pairs that can reach
   the threshold are confirmed on the full sets. Large components are cut into blocks that meet pairwise,
   and a task returns a spanning forest of its links, never the links themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tessera.llm.components import connected_components
from tessera.llm.words import LOWER, find_words, mix, shingle_sets, text_bytes, text_slices, word_hashes
from tessera.session import fresh_path

_BASE, _RATE, _TOP = 1.001, 20.0, 65534


@dataclass(frozen=True)
class Similarity:
    """What counts as near, and how it is searched.

    ``bands`` of ``rows`` registers miss a pair at similarity s with chance (1 - s**rows)**bands: five in a
    million at 0.8. ``slack`` is how many standard deviations an estimate may lie below the threshold.
    ``block_shingles`` bounds the sets compared with each other in one piece.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 6
    slack: float = 5.0
    block_shingles: int = 200_000

    @property
    def registers(self) -> int:
        return self.bands * self.rows


def register_factors(count: int) -> np.ndarray:
    """One odd 32-bit multiplier per register."""
    return np.random.default_rng(7919).integers(1 << 20, 1 << 31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def sketch_sets(sets: list[np.ndarray], registers: int) -> np.ndarray:
    """SetSketch registers, one row per set; an empty set has all registers zero."""
    lowest = np.full((registers, len(sets)), 0xFFFFFFFF, dtype=np.uint32)
    factors = register_factors(registers)
    sizes = np.array([len(s) for s in sets])
    full = np.flatnonzero(sizes)
    start = 0
    while start < len(full):  # pieces that stay in the processor's cache
        end = start + max(1, int(np.searchsorted(np.cumsum(sizes[full[start:]]), 1 << 15)))
        part = full[start:end]
        values = (np.concatenate([sets[i] for i in part]) >> np.uint64(32)).astype(np.uint32)
        bounds = np.concatenate([[0], np.cumsum(sizes[part])[:-1]])
        scaled = np.empty_like(values)
        for j in range(registers):
            np.multiply(values, factors[j], out=scaled)
            lowest[j, part] = np.minimum.reduceat(scaled, bounds)
        start = end
    exponential = -np.log1p(-(lowest + 0.5) / 2.0**32) / _RATE
    values = np.clip(np.floor(1 - np.log(exponential) / math.log(_BASE)), 0, _TOP + 1).astype(np.uint16).T
    values[sizes == 0] = 0
    return values


def likely_similarity(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of one set to others from larger, smaller and equal registers.

    With known set sizes the three counts are multinomial in the similarity; the likelihood is concave, so
    bisection on its slope finds the maximum.
    """
    above = (one > others).sum(axis=1)
    below = (one < others).sum(axis=1)
    equal = others.shape[1] - above - below
    u, v = size / (size + sizes), sizes / (size + sizes)
    low, high = np.zeros(len(sizes)), np.minimum(u / v, v / u)
    step = (_BASE - 1) / _BASE
    chance = lambda x: -np.log1p(-np.maximum(x, 1e-12) * step) / math.log(_BASE)
    slope = lambda x: step / (1 - np.maximum(x, 1e-12) * step) / math.log(_BASE)
    for _ in range(20):
        j = (low + high) / 2
        more, less = chance(u - v * j), chance(v - u * j)
        grow = -above * v * slope(u - v * j) / more - below * u * slope(v - u * j) / less
        grow += equal * (v * slope(u - v * j) + u * slope(v - u * j)) / np.maximum(1 - more - less, 1e-12)
        low, high = np.where(grow > 0, j, low), np.where(grow > 0, high, j)
    return (low + high) / 2


def _batch_sets(batch: pa.RecordBatch, words: int) -> list[np.ndarray]:
    buffer, offsets = text_bytes(batch.column("text"))
    buffer = LOWER[buffer]
    found = find_words(buffer, offsets)
    return shingle_sets(word_hashes(buffer, found), found.first, words)


def _marks(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit sums that name a set."""
    one = np.array([mix(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64)
    two = np.array([mix(s ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64) for s in sets], dtype=np.uint64)
    return one.view(np.int64), two.view(np.int64)


def _texts(docs: DataFrame) -> DataFrame:
    """``doc_id, text, text_mark``; id and mark together name a row, as ids can be null or repeated."""
    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("text_mark"))


def shingle_signatures(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """``doc_id, text_mark, n_shingles, mark_a, mark_b, keys``: set size, set name and one key per band of registers."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = _batch_sets(batch, similarity.shingle_words)
            sketch = sketch_sets(sets, similarity.registers).astype(np.uint64)
            keys = np.tile(np.arange(similarity.bands, dtype=np.uint64), (len(sets), 1))
            for row in range(similarity.rows):
                keys = mix(keys * np.uint64(65537) + sketch[:, row :: similarity.rows])
            a, b = _marks(sets)
            lists = pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * similarity.bands, keys.view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_mark"), pa.array([len(s) for s in sets], pa.int64()), pa.array(a), pa.array(b), lists], ["doc_id", "text_mark", "n_shingles", "mark_a", "mark_b", "keys"])

    return _texts(docs).mapInArrow(sign, "doc_id long, text_mark long, n_shingles long, mark_a long, mark_b long, keys array<long>")


def link_forest(sets: list[np.ndarray], sides: np.ndarray, similarity: Similarity) -> np.ndarray:
    """For each set the index of a set it is connected to by confirmed links, the same for a whole component.

    With two sides, only links across them are looked for.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    labels = np.arange(n)
    if n < 2:
        return labels
    sketches = sketch_sets(sets, similarity.registers)
    local = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    present = np.zeros(local.max() + 1, dtype=bool)
    two = sides.min() != sides.max()
    share = similarity.percent / 100
    least = share - similarity.slack * math.sqrt(share * (1 - share) / similarity.registers)
    for i in range(n - 1):
        later = np.arange(i + 1, n)
        small, large = np.minimum(sizes[i], sizes[later]), np.maximum(sizes[i], sizes[later])
        later = later[(labels[later] != labels[i]) & (100 * small >= similarity.percent * large) & (sides[later] != sides[i] if two else True)]
        if len(later):
            later = later[likely_similarity(sketches[i], sizes[i], sketches[later], sizes[later]) >= least]
        if not len(later):
            continue
        own = local[ends[i] : ends[i + 1]]
        present[own] = True
        shared = np.array([np.count_nonzero(present[local[ends[k] : ends[k + 1]]]) for k in later])
        present[own] = False
        linked = later[100 * shared >= similarity.percent * (sizes[i] + sizes[later] - shared)]
        if len(linked):
            labels[np.isin(labels, labels[linked])] = labels[i]
    return labels


def _confirmed_links(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Spanning links ``(node, root)`` of each meeting of blocks; rows arrive grouped by their meeting."""
    keys = ["cluster", "left", "right"]

    def solve(nodes: list[int], texts: list[tuple[int, np.ndarray]]) -> Iterator[tuple[int, int]]:
        labels = link_forest([s for _, s in texts], np.array([side for side, _ in texts]), similarity)
        for i in np.flatnonzero(labels != np.arange(len(labels))).tolist():
            yield nodes[i], nodes[labels[i]]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, nodes, texts = None, [], []
        for batch in text_slices(batches):
            links = []
            sets = _batch_sets(batch, similarity.shingle_words)
            marks = _marks(sets)[0].tolist()
            columns = [batch.column(c).to_pylist() for c in (*keys, "node", "mark_a", "side")]
            for *key, node, mark, side, own, words in zip(*columns, marks, sets):
                if key != now:
                    links += solve(nodes, texts)
                    now, nodes, texts = key, [], []
                if mark == own and (not nodes or nodes[-1] != node):  # a repeat otherwise
                    nodes.append(node)
                    texts.append((side, words))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["node", "root"])
        links = list(solve(nodes, texts))
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["node", "root"])

    return members.repartition(*keys).sortWithinPartitions(*keys, "node").mapInArrow(compare, "node long, root long")


def _place() -> Column:
    """Orders the rows of a group, null ids last; the first row stands for the group."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_mark")


def _grouped_rows(docs: DataFrame, similarity: Similarity | None) -> DataFrame:
    """``doc_id, text_mark, n_shingles, first`` per row; ``first`` is the place of the row that stands for its group."""
    similarity = similarity or Similarity()
    spark = docs.sparkSession
    path = fresh_path(spark, "shingle_signatures")
    shingle_signatures(docs, similarity).write.parquet(path)
    signatures = spark.read.parquet(path)
    name = ["mark_a", "mark_b", "n_shingles"]

    path = fresh_path(spark, "shingle_classes")
    classes = signatures.filter("n_shingles > 0").groupBy(*name).agg(F.min(_place()).alias("first"), F.any_value("keys").alias("keys"))
    classes.withColumn("node", F.monotonically_increasing_id()).write.parquet(path)
    classes = spark.read.parquet(path)

    banded = classes.select("node", F.explode("keys").alias("key"))
    shared = banded.groupBy("key").agg(F.min("node").alias("root"), F.max("node").alias("last")).filter("root < last").select("key", "root")
    clusters = connected_components(banded.join(shared, "key").select("node", "root")).select("node", F.col("root").alias("cluster"))

    placed = clusters.join(classes.select("node", "first.doc_id", "first.text_mark", "mark_a", "n_shingles"), "node")
    blocks = placed.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / similarity.block_shingles).alias("blocks"))
    side = F.pmod(F.xxhash64("node"), F.col("blocks"))
    placed = (
        placed.join(blocks, "cluster")
        .withColumn("side", side)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("doc_id", "text_mark", "node", "mark_a", "cluster", "side", F.least("side", "other").alias("left"), F.greatest("side", "other").alias("right"))
    )
    texts = _texts(docs)
    same = texts["doc_id"].eqNullSafe(placed["doc_id"]) & (texts["text_mark"] == placed["text_mark"])
    members = texts.join(placed, same).drop("doc_id", "text_mark")
    groups = connected_components(_confirmed_links(members, similarity))

    rooted = classes.select("node", "first", *name).join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("first"))
    named = rooted.drop("first").join(smallest, "root").select(*name, "first")
    return signatures.drop("keys").join(named, name, "left").select("doc_id", "text_mark", "n_shingles", "first")


def near_duplicate_groups(docs: DataFrame, similarity: Similarity | None = None) -> DataFrame:
    """One row per document with its group of near duplicates.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id, n_shingles,
    component_id, kept``: the set's size, the smallest doc_id that links reach, and whether that is this
    document. Words are runs without white space, with A-Z lower-cased.

    A null, empty or blank text has no shingles and stands alone. Rows with equal texts are linked, also
    under one doc_id. A null doc_id joins its group but never names it, unless all ids there are null.
    """
    component = F.when(F.col("n_shingles") > 0, F.col("first.doc_id")).otherwise(F.col("doc_id"))
    found = _grouped_rows(docs, similarity)
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, similarity: Similarity | None = None) -> DataFrame:
    """One row per group of near duplicates, with all its columns.

    Each row is judged by its own text, also where ids are null or stand for several texts. Texts without words
    stay, but for rows that repeat both an id and its text.
    """
    path = fresh_path(docs.sparkSession, "near_duplicates")
    _grouped_rows(docs, similarity).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    names = [F.col("doc_id").alias("_doc_id"), F.col("text_mark").alias("_text_mark")]
    dropped = rows.filter((F.col("n_shingles") > 0) & (_place() != F.col("first"))).select(*names).distinct()
    named = rows.filter((F.col("n_shingles") > 0) | F.col("doc_id").isNotNull())
    repeated = named.groupBy("doc_id", "text_mark").count().filter("count > 1").select(*names)
    mark = F.xxhash64(docs["text"].cast("string"))
    same = lambda keys: docs["doc_id"].cast("long").eqNullSafe(keys["_doc_id"]) & (mark == keys["_text_mark"])
    kept = docs.join(dropped, same(dropped), "left_anti")
    return kept.join(repeated, same(repeated), "left_anti").unionByName(kept.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text"]))
