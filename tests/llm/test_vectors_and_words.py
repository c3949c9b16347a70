"""Vector search, vector clusters and spelling variants against brute force, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import jobs, spelling, vector_search
from tessera.llm.clustering import cluster_vectors
from tessera.llm.spelling import single_edits, spelling_variants
from tessera.llm.vector_search import best_products
from tessera.session import fresh_path

VECTORS = "vec_id long, vector array<int>, norm string, pivot string"


def found(frame) -> list[tuple]:
    return sorted(map(tuple, frame.select("query_id", "rank", "vec_id", "score").collect()))


def expected_products(rows, queries, k=10, most=math.inf) -> list[tuple]:
    out = []
    for q, v in queries:
        scores = sorted((max(-most, min(most, -sum(a * b for a, b in zip(v, x)))), i) for i, x in rows if i != q)[:k]
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)]
    return sorted(out)


def test_best_products_equal_brute_force(spark, monkeypatch):
    # small groups, so that rings are left out and several groups of queries arise
    monkeypatch.setattr(vector_search, "GROUP", 40)
    rng = np.random.default_rng(3)
    centres = rng.integers(-900, 900, (12, 6))
    rows = [(i, (centres[i % 12] + rng.integers(-40, 40, 6)).tolist()) for i in range(1500)]
    rows += [(2000 + i, centres[0].tolist()) for i in range(300)]  # ties
    rows += [(3000, []), (3001, [5]), (3002, [1] * 9), (3003, [1 << 27] * 6), (3004, [0] * 6), (-7, [-(1 << 27)] * 6)]
    table = spark.createDataFrame([(i, v, "x", "y") for i, v in rows] + [(None, [1], "x", "y"), (4000, None, "x", "y")], VECTORS).repartition(5)
    asked = [r for r in rows if r[0] % 10 == 0 or r[0] > 2900]
    got = best_products(table, table.filter("vec_id % 10 = 0 OR vec_id > 2900"), pivots=10)
    assert found(got) == expected_products(rows, asked)


def test_best_products_of_few_rows(spark):
    table = spark.createDataFrame([(1, [3, 4]), (2, [1, 0]), (2, [1, 0]), (5, [0, 0])], "vec_id long, vector array<int>")
    assert found(best_products(table, table)) == [(1, 1, 2, 3), (1, 2, 2, 3), (1, 3, 5, 0), (2, 1, 1, 3), (2, 2, 5, 0), (5, 1, 1, 0), (5, 2, 2, 0), (5, 3, 2, 0)]
    assert found(best_products(table.limit(0), table)) == found(best_products(table, table.limit(0))) == []


def test_best_products_of_very_long_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, rng.normal(0, 0.125, 8).tolist()) for i in range(0, 4000, 10)]
    vectors += [(i, rng.normal(0, 3e5, 8).tolist()) for i in range(4000, 4500, 10)] + [(5001, [1e9, *[0.25] * 7]), (5002, [-1e9, *[0.25] * 7]), (5003, [3e12] + [0.0] * 7)]
    root = fresh_path(spark, "long_vectors_test")
    spark.createDataFrame(vectors, "vec_id long, embedding array<double>").write.parquet(f"{root}/embeddings.parquet")
    rows = [(i, [math.floor(1024 * x) for x in v]) for i, v in vectors]
    assert found(jobs.similar_vectors(spark, root)) == expected_products(rows, [r for r in rows if r[0] % 100 == 0], most=(1 << 63) - 1)


def test_best_products_hold_whatever_the_rings(spark, monkeypatch):
    # approximate percentiles that differ at every computation, as they may when rows arrive in another order
    shift = F.udf(lambda edges: [e + random.SystemRandom().uniform(-60, 60) for e in edges], "array<double>").asNondeterministic()
    percentiles = F.percentile_approx
    monkeypatch.setattr(vector_search.F, "percentile_approx", lambda *of: shift(percentiles(*of)))
    rng = np.random.default_rng(7)
    centres = rng.integers(-900, 900, (12, 6))
    rows = [(i, (centres[i % 12] + rng.integers(-90, 90, 6)).tolist()) for i in range(1500)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<int>")
    assert found(best_products(table, table.filter("vec_id % 10 = 0"), pivots=10)) == expected_products(rows, [r for r in rows if r[0] % 10 == 0])


def expected_clusters(rows, clusters, rounds):
    ordered = sorted(rows, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    centroids = [list(v) for _, v in ordered[:clusters]]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((square(v, c), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, v in rows:
            groups[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in rows), centroids


@pytest.mark.parametrize("bits", [2, 8])
def test_clusters_equal_brute_force(spark, bits):
    rng = np.random.default_rng(4)
    rows = [(i, rng.integers(-300, 300, 5).tolist()) for i in range(400)] + [(1000 + i, [7, 7, 7, 7, 7]) for i in range(200)] + [(9, [1 << 27] * 5)]
    odd = [(5000, None), (5001, []), (5002, [1, 2])]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<int>").withColumn("cells", F.lit("x")).repartition(4)
    members, centroids = cluster_vectors(table, clusters=7, rounds=3, dimensions=5, cell_bits=bits)
    expected, expected_centroids = expected_clusters(rows, 7, 3)
    assert sorted(map(tuple, members.collect())) == expected and centroids.tolist() == expected_centroids
    assert cluster_vectors(table.limit(0), dimensions=5).members.count() == 0
    assert cluster_vectors(table.filter("vec_id < 3"), dimensions=5).members.agg(F.sum("distance")).first()[0] == 0


def test_jobs_on_embeddings(spark):
    nan, inf = float("nan"), float("inf")
    rng = np.random.default_rng(6)
    vectors = [(i * 20, rng.normal(0, 0.125, 64).astype(np.float32).tolist()) for i in range(90)]
    odd = [(100_000, None), (100_100, [0.5, None]), (100_200, [nan] * 64), (100_300, [inf] * 64)]
    root = fresh_path(spark, "embeddings_test")
    spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>").write.parquet(f"{root}/embeddings.parquet")
    whole = lambda scale: [(i, np.floor(scale * np.array(v, float)).astype(int).tolist()) for i, v in vectors]
    rows = whole(1024)
    assert found(jobs.similar_vectors(spark, root)) == expected_products(rows, [r for r in rows if r[0] % 100 == 0])

    expected, centroids = expected_clusters(whole(256), 40, 5)
    sums = Counter()
    for _, cluster, distance in expected:
        sums[cluster] += distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    got = jobs.embedding_clusters(spark, root)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, got.collect())) == [(i, c, d, sums[c], sum(sums.values()), digest[c]) for i, c, d in expected]


def edits_of(words) -> set[tuple[str, str]]:
    """Pairs one letter apart: equal after leaving out the same place, or one letter of the longer word."""
    cut = lambda w: [(w[:i], w[i + 1 :]) for i in range(len(w))]
    pairs = set()
    for a in words:
        for b in words:
            if a != b and (len(a) == len(b) and set(cut(a)) & set(cut(b)) or b in map("".join, cut(a)) or a in map("".join, cut(b))):
                pairs.add((a, b))
    return pairs


def test_single_edits_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", 20)
    monkeypatch.setattr(spelling, "TILE", 500)
    rng = np.random.default_rng(8)
    words = {"".join(rng.choice(list("abé"), rng.integers(1, 8))) for _ in range(700)} | {"shared" + "".join(rng.choice(list("xyz"), 4)) for _ in range(60)}
    table = spark.createDataFrame([(w, i) for i, w in enumerate(sorted(words))], "word string, n long")
    pairs = [tuple(r) for r in single_edits(table).select("word", "near").collect()]
    assert len(pairs) == len(set(pairs)) and set(pairs) == edits_of(words)


def test_spelling_variants(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD", 3)
    # made-up misspellings, each with its number of occurrences
    counts = {"mountain": 200, "mountan": 30, "mounta": 6, "mountein": 40, "fountain": 200, "Château": 7, "short": 50, "rarely": 4, "separate": 5, "seperate": 25}
    text = " ".join(f"{w}, " * n for w, n in counts.items())
    docs = spark.createDataFrame([(1, text.upper().replace("CHÂTEAU", "CHâTEAU"), "x"), (2, None, "y"), (3, "", "z"), (4, " \n", None)], "doc_id long, text string, word string")
    got = {r.word: tuple(r)[1:] for r in spelling_variants(docs).collect()}
    assert got == {
        "mountain": (None, "mountain", 200, 3, None), "fountain": (None, "fountain", 200, 1, None), "mountan": ("mountain", "mountain", 30, 2, 200),
        "mounta": ("mountan", "mountain", 6, 1, 30), "mountein": ("mountain", "mountain", 40, 1, 200), "château": (None, "château", 7, 0, None),
        "separate": ("seperate", "seperate", 5, 1, 25), "seperate": (None, "seperate", 25, 1, None),
    }
    assert spelling_variants(docs.limit(0)).count() == 0 and spelling_variants(docs.filter("doc_id > 1")).count() == 0


def test_long_texts_are_cut_between_words():
    text = "Abc défG " * 50 + "x" * 300 + " end"
    pieces = list(spelling.text_pieces(text, 16))
    assert "".join(pieces) == re.sub("[A-Z]", lambda m: m[0].lower(), text) and len(pieces) > 10
    count = lambda t: Counter(re.findall("[A-Za-zÀ-ÿ]+", t))
    assert sum((count(p) for p in pieces), Counter()) == count("".join(pieces))
