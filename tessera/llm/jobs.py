"""The corpus jobs: each applies one operator to a whole table of the folder ``root``.

Token ids, spans and texts are reduced to counts and checksums, so that results stay small and runs can be
compared; the operators themselves return them in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.llm import clustering, decontamination, grading, html_text, licences, near_duplicates, outliers, packing, secrets, shuffling, token_files, vector_search
from tessera.llm.tokens import default_tokenizer
from tessera.llm.vectors import usable, whole_components, within_largest
from tessera.session import fresh_path, stored
from tessera.sources.tables import table


def token_file_digest(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as token-id files and reads them back: ``doc_id, start, n_tokens, ids_crc32``."""
    path = fresh_path(spark, "token_files")
    token_files.write_token_files(table(spark, root, "documents"), path, default_tokenizer(), end_id=1)
    read = token_files.read_token_files(spark, path, fresh_path(spark, "token_file_starts"))
    return read.select("doc_id", "start", _ids("tokens").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def _ids(column: str) -> Column:
    return (F.octet_length(column) / 4).cast("long")


def document_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document, learned from the rated ones: toxic 0, poor 1, good 2.

    Returns ``doc_id, expected_grade, tail_probability, kept``; documents that are more likely good than not are kept.
    """
    docs = table(spark, root, "documents")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 1, 2).when(F.col("quality") == 0, 1)
    model = grading.train_grades(docs, table(spark, root, "labels").select("doc_id", grade.alias("grade")))
    return grading.grade_documents(docs, model, least_grade=2)


def document_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether it passes the fixed rules and is no outlier of its kind.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, distance``.
    """
    found = outliers.document_quality(table(spark, root, "documents"))
    return found.select("doc_id", "statistics.*", "base_failed", "kept", "distance")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``."""
    return html_text.extract_pages(table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents: ``doc_id, paragraph, word, family, probability, likeness``."""
    docs = table(spark, root, "documents")
    return licences.find_licences(docs, licences.train_licences(docs))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens, one row per piece of a document.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.
    """
    pieces = packing.pack_documents(table(spark, root, "documents"), default_tokenizer(), end_id=2)
    return pieces.select("doc_id", "start", _ids("tokens").alias("length"), F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials of every document as counts and spans: ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``.

    Counts and checksum cover those in plain sight; ``spans`` lists all, encoded ones at their encoded place, as
    ``kind:start:end`` joined by commas.
    """
    plain = F.filter("secrets", lambda s: F.size(s["layers"]) == 0)
    joined = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    found = secrets.scan_secrets(table(spark, root, "documents")).withColumn("plain", plain)
    return found.select("doc_id", *map(count, secrets.KINDS), F.sha2(joined(F.col("plain")), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles: ``doc_id, n_shingles, component_id, kept``."""
    return near_duplicates.near_duplicate_groups(table(spark, root, "documents"), near_duplicates.Similarity(shingle_words=4))


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in all documents: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``."""
    found = decontamination.find_benchmark_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))
    n_hit = F.aggregate("hits.spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "hits.n_words",
        n_hit.alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (F.size("hits.spans") > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents shuffled into 40 shards whose row counts differ by one at most.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``; sizes are UTF-8 bytes and 16 more.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = table(spark, root, "documents").select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    dealt = shuffling.shuffle_into_shards(docs, shards=40)
    return dealt.select("row.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def _whole_vectors(spark: SparkSession, root: str, scale: int) -> DataFrame:
    vectors = table(spark, root, "embeddings").filter(usable("embedding"))
    return vectors.select("vec_id", whole_components("embedding", scale).alias("vector"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten embeddings of largest inner product with every hundredth one: ``query_id, rank, vec_id, score``."""
    vectors = _whole_vectors(spark, root, 1024)
    return vector_search.best_products(vectors, vectors.filter("vec_id % 100 = 0"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings in 40 clusters, with distances and a checksum of the centroid.

    Returns ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``; the inertias are the squared
    distances summed over the cluster and over all rows.
    """
    vectors = _whole_vectors(spark, root, 256).withColumn("vector", within_largest("vector"))
    members, centroids = clustering.cluster_vectors(vectors)
    members = stored(members, "vector_clusters")
    sums = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.crossJoin(sums.agg(F.sum("cluster_inertia").alias("inertia")))
    texts = spark.createDataFrame([(i, ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())], "cluster int, centroid string")
    described = sums.join(texts, "cluster").withColumn("centroid_sha256", F.sha2(F.col("centroid").cast("binary"), 256)).drop("centroid")
    return members.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
