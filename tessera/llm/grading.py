"""Expected grade of documents from an ordinal cumulative-link regression on rated texts.

The model gives a text one score, the sum of its words' weights from a hashed table, and compares it with ordered
thresholds: the chance that the grade is at most k is logistic in threshold k less the score. All grades share the
weights, so scarce grades profit from the others. The expected grade ranks documents; the chance of reaching a
grade selects them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tessera.llm.words import LOWER, Words, find_words, mix, shingle_sets, text_bytes, text_slices, word_hashes

TABLE_BITS = 18
_LETTERS = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
_SYMBOLS = np.array([33 <= b < 128 and not _LETTERS[b] and not 65 <= b <= 90 and chr(b) not in ".,;:'\"()!?-" for b in range(256)])


def text_features(column: pa.Array) -> list[np.ndarray]:
    """Distinct places in the weight table per text: its words, runs of symbols, size, and share of distinct words."""
    buffer, offsets = text_bytes(column)
    buffer = LOWER[buffer]

    def distinct(words: Words) -> list[np.ndarray]:
        return shingle_sets(word_hashes(buffer, words), words.first, 1)

    found = find_words(buffer, offsets, _LETTERS)
    counts = np.diff(found.first)
    features = []
    for n, words, symbols in zip(counts.tolist(), distinct(found), distinct(find_words(buffer, offsets, _SYMBOLS))):
        shape = np.array([1 + int(np.log2(n + 1)), 100 + int(10 * len(words) / max(n, 1)), 200 + int(np.log2(len(symbols) + 1))], dtype=np.uint64)
        features.append(np.unique(np.concatenate([words, symbols, mix(shape)]) >> np.uint64(64 - TABLE_BITS)).astype(np.int32))
    return features


@dataclass(frozen=True)
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def scores(self, features: list[np.ndarray]) -> np.ndarray:
        """Every text has features, if only its size."""
        starts = np.cumsum([0, *map(len, features)])[:-1]
        return np.add.reduceat(self.weights[np.concatenate(features)], starts) if features else np.zeros(0)

    def reaching(self, scores: np.ndarray) -> np.ndarray:
        """Chance of grade 1 or more, of 2 or more, and so on; one row per text."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -500, 500)))


def fit_grades(features: list[np.ndarray], grades: np.ndarray, steps: int = 300, penalty: float = 0.1, least_texts: int = 3) -> GradeModel:
    """Penalised maximum likelihood by full-batch adaptive gradient steps.

    Grades are 0 to the highest present. Features of fewer than ``least_texts`` texts keep the weight zero.
    """
    top = int(grades.max())
    if top == 0:
        return GradeModel(np.zeros(1 << TABLE_BITS), np.full(1, 30.0))
    flat, owner = np.concatenate(features), np.repeat(np.arange(len(features)), [len(f) for f in features])
    common = np.bincount(flat, minlength=1 << TABLE_BITS) >= least_texts
    used, place = np.unique(flat[common[flat]], return_inverse=True)
    owner = owner[common[flat]]
    share = np.array([(grades < k).mean() for k in range(1, top + 1)]).clip(1e-3, 1 - 1e-3)
    start = np.log(share / (1 - share))
    # ordered thresholds: the first, then the logarithms of the gaps
    values = np.concatenate([np.zeros(len(used)), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    first, second = np.zeros_like(values), np.zeros_like(values)
    rows = np.arange(len(grades))
    for step in range(1, steps + 1):
        weights, gaps = values[: len(used)], np.exp(values[len(used) + 1 :])
        thresholds = values[len(used)] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(owner, weights[place], len(grades))
        below = np.concatenate([np.zeros((len(grades), 1)), 1 / (1 + np.exp(np.clip(score[:, None] - thresholds, -500, 500))), np.ones((len(grades), 1))], axis=1)
        lower, upper = below[rows, grades], below[rows, grades + 1]
        chance = np.maximum(upper - lower, 1e-12)
        pull = np.zeros((len(grades), top + 2))
        pull[rows, grades + 1] -= upper * (1 - upper) / chance
        pull[rows, grades] += lower * (1 - lower) / chance
        pull = pull[:, 1:-1].sum(axis=0)
        later = np.cumsum(pull[::-1])[::-1]
        slope = np.concatenate([np.bincount(place, (1 - lower - upper)[owner], len(used)) + penalty * len(grades) / 100 * weights, later[:1], later[1:] * gaps]) / len(grades)
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        values = values - 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    table = np.zeros(1 << TABLE_BITS)
    table[used] = values[: len(used)]
    return GradeModel(table, values[len(used)] + np.concatenate([[0], np.cumsum(np.exp(values[len(used) + 1 :]))]))


def train_grades(docs: DataFrame, ratings: DataFrame, most_ratings: int = 8000) -> GradeModel:
    """Fit on at most ``most_ratings`` rated documents, chosen by the hash of their ids.

    ``ratings`` has ``doc_id, grade`` with grades from 0. Null ids and grades are left out, a document rated more
    than once takes its lowest grade, and without any rated document every text gets grade 0.
    """
    rated = ratings.select(F.col("doc_id").cast("long").alias("_rated"), F.col("grade").cast("int")).filter("_rated is not null and grade >= 0").groupBy("_rated").agg(F.min("grade").alias("grade"))
    chosen = rated.orderBy(F.xxhash64("_rated"), "_rated").limit(most_ratings)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.array(text_features(batch.column("text")), pa.list_(pa.int32()))], ["grade", "features"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    joined = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("_rated")).groupBy("doc_id").agg(F.first("grade").alias("grade"), F.min("text").alias("text"))
    rows = joined.orderBy("doc_id").select("grade", "text").mapInArrow(read, "grade int, features array<int>").toArrow()
    if not rows.num_rows:
        return GradeModel(np.zeros(1 << TABLE_BITS), np.full(1, 30.0))
    return fit_grades([np.asarray(f, dtype=np.int64) for f in rows.column("features").to_pylist()], rows.column("grade").to_numpy())


def grade_documents(docs: DataFrame, model: GradeModel, least_grade: int, least_chance: float = 0.5) -> DataFrame:
    """``doc_id, expected_grade, tail_probability, kept`` per document.

    ``tail_probability`` is the chance of ``least_grade`` or more, and documents where it is at least
    ``least_chance`` are kept. A null text counts as empty and is graded by its size alone. Repeated rows are graded
    alike and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            reaching = shared.value.reaching(shared.value.scores(text_features(batch.column("text"))))
            tail = reaching[:, least_grade - 1] if least_grade <= reaching.shape[1] else np.zeros(len(reaching))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(reaching.sum(axis=1)), pa.array(tail), pa.array(tail >= least_chance)], ["doc_id", "expected_grade", "tail_probability", "kept"])

    wanted = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return wanted.mapInArrow(grade, "doc_id long, expected_grade double, tail_probability double, kept boolean")
