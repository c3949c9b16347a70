"""Spelling variants: words that differ from a far more frequent one by a single letter.

Two words are one inserted, deleted or replaced letter apart exactly when their common start and common end together
reach the longer word's length less one. So one half of the longer word is whole in both, and only words that share a
half need to meet. Those that do are laid out as padded matrices of code points and compared tile by tile.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tessera.session import stored

LETTERS = "[A-Za-zÀ-ÿ]"
#: Words per block, comparisons of single letters per tile, distinct words a task counts before it hands them on.
BLOCK, TILE, HELD = 1024, 1 << 22, 200_000
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_RUN, _OTHER = re.compile(f"{LETTERS}+"), re.compile(f"[^{LETTERS[1:]}")


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """The words of all texts with the form each is a variant of: ``word, form, root, n, n_near, form_n``.

    A word is a run of Latin letters, A to Z in lower case, of ``least_letters`` or more that occurs ``least_count``
    times or more (``n``). ``n_near`` counts the words one letter away; ``form`` is the most frequent of them (the first
    in code-point order on a tie) if it occurs ``times`` times as often, else null; ``root`` follows the forms to the
    last. Null and empty texts have no words, repeated rows count each time, texts of any length are read whole, and a
    table without words gives no rows. Columns other than ``text`` are ignored.
    """
    words = stored(count_words(docs, least_letters).filter(F.col("n") >= least_count), "words")
    near = single_edits(words)
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form"))).alias("best"))
    best = words.join(best, "word", "left").withColumn("form_n", -F.col("best.n"))
    taken = F.col("form_n") >= times * F.col("n")
    found = stored(best.select(
        "word", F.when(taken, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(taken, F.col("form_n")).alias("form_n")
    ), "word_forms")
    roots = _roots(found.filter("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def text_pieces(text: str | None, size: int = 1 << 20) -> Iterator[str]:
    """A text with A to Z in lower case, in pieces of about ``size`` letters that cut no word."""
    text = (text or "").encode("utf-8", "replace").translate(_LOWER).decode()
    start = 0
    while start < len(text):
        cut = _OTHER.search(text, start + size)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def count_words(docs: DataFrame, least_letters: int = 1) -> DataFrame:
    """``word, n`` over all texts; counted in each task before anything is exchanged."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                for piece in text_pieces(text.as_py()):
                    counts.update(_RUN.findall(piece))
                    if len(counts) >= HELD:
                        yield _counted(counts, least_letters)
                        counts.clear()
        yield _counted(counts, least_letters)

    parts = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def _counted(counts: Counter[str], least_letters: int) -> pa.RecordBatch:
    kept = [(w, n) for w, n in counts.items() if len(w) >= least_letters]
    return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"])


def single_edits(words: DataFrame) -> DataFrame:
    """All ordered pairs of the words ``word, n`` that are one letter apart: ``word, near, near_n``.

    A pair meets once: under the shared start of the longer word's half length, else under the shared end. A start or end
    that more than ``BLOCK`` words share is cut into blocks, and each pair of blocks is compared on its own.
    """
    size = F.char_length("word")
    halves = [
        F.struct(longest.alias("longest"), F.lit(at_end).alias("at_end"), (F.right if at_end else F.left)(F.col("word"), F.floor(longest / 2).cast("int")).alias("half"))
        for longest in (size, size + 1)
        for at_end in (False, True)
    ]
    keyed = words.select("word", "n", F.explode(F.array(*halves)).alias("key"))
    large = keyed.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).filter("blocks > 1")
    keyed = keyed.join(large, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    keyed = keyed.withColumn("block", F.pmod(F.xxhash64("word"), "blocks"))
    meetings = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.struct(F.least("block", other).alias("left"), F.greatest("block", other).alias("right")))
    dealt = keyed.select("key", "word", "n", "block", F.explode(meetings).alias("meeting"))
    groups = dealt.groupBy("key", "meeting").agg(F.collect_list(F.struct("word", "n", "block")).alias("words")).filter(F.size("words") > 1)
    return groups.select("key.longest", "key.at_end", "meeting.left", "meeting.right", "words").mapInArrow(_comparing, "word string, near string, near_n long")


def _comparing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: tuple[list, list, list] = ([], [], [])
        lists = batch.column("words")
        offsets, fields = lists.offsets.to_numpy(), lists.values
        words, counts, blocks = (fields.field(i) for i in range(3))
        words, counts, blocks = np.array(words.to_pylist(), object), counts.to_numpy(), blocks.to_numpy()
        groups = zip(*(batch.column(c).to_pylist() for c in ("longest", "at_end", "left", "right")), offsets[:-1].tolist(), offsets[1:].tolist())
        for longest, at_end, left, right, start, end in groups:
            group, n = words[start:end], counts[start:end]
            one = np.arange(end - start) if left == right else np.flatnonzero(blocks[start:end] == left)
            two = one if left == right else np.flatnonzero(blocks[start:end] == right)
            step = max(1, math.isqrt(TILE // longest))
            for i in range(0, len(one), step):
                for j in range(i if left == right else 0, len(two), step):
                    a, b = one[i : i + step], two[j : j + step]
                    near = one_letter_apart(group[a], group[b], longest, at_end)
                    x, y = np.nonzero(np.triu(near) if left == right and i == j else near)
                    for word, other in ((a[x], b[y]), (b[y], a[x])):
                        found[0].extend(group[word])
                        found[1].extend(group[other])
                        found[2].extend(n[other].tolist())
        yield pa.RecordBatch.from_arrays([pa.array(found[0], pa.string()), pa.array(found[1], pa.string()), pa.array(found[2], pa.int64())], ["word", "near", "near_n"])


def one_letter_apart(left: np.ndarray, right: np.ndarray, longest: int, at_end: bool = False) -> np.ndarray:
    """Which words of two blocks are one letter apart, for pairs whose longer word has ``longest`` letters.

    With ``at_end`` pairs that also share the first half of ``longest`` letters are left out.
    """
    same = _common(_codes(left, longest), _codes(right, longest))
    ends = _common(_codes([w.rjust(longest, "\0") for w in left], longest)[:, ::-1], _codes([w.rjust(longest, "\0") for w in right], longest)[:, ::-1])
    sizes = np.maximum.outer([len(w) for w in left], [len(w) for w in right])
    near = (same + ends >= longest - 1) & (same < longest) & (sizes == longest)
    return near & (same < longest // 2) if at_end else near


def _codes(words, longest: int) -> np.ndarray:
    """Code points of the words, one row each, filled up with zeros."""
    return np.array(list(words), f"U{longest}").view(np.uint32).reshape(len(words), longest)


def _common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many leading columns each pair of rows has in common."""
    return np.logical_and.accumulate(left[:, None, :] == right[None, :, :], axis=2).sum(2)


def _roots(forms: DataFrame) -> DataFrame:
    """Follows ``word -> root`` to the end, twice as far in each step; every form is more frequent, so none comes back."""
    while True:
        on = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = stored(forms.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word_roots")
        forms = stepped.select("word", "root")
        if stepped.filter("moved").isEmpty():
            return forms
