"""Token-id files: tokenised documents in id order, Simple-8b coded, written and read by Spark.

The files are Parquet with one coded record per document, so every store that Spark reaches can hold them and
a lost task leaves no half-written file. ``shard`` numbers the files' ranges of ids in ascending order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.llm import simple8b
from tessera.llm.tokens import shared_encoder
from tessera.llm.words import text_slices


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Tokenise ``doc_id, text`` and write the ids, each document closed by ``end_id``.

    Null texts count as empty and give the end id alone. Rows with equal ids stand in the order of their
    texts' hashes; null ids come first. Other columns are ignored, and no rows give an empty table.
    """

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, start = shared_encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = end_id.to_bytes(4, "little")
        for batch in text_slices(batches):
            ids = [x + end for x in encoder.encode(batch.column("text").to_pylist())]
            lengths = np.array([len(x) // 4 for x in ids])
            starts = start + np.cumsum(lengths) - lengths
            start += int(lengths.sum())
            records = simple8b.encode(np.frombuffer(b"".join(ids), "<u4"), lengths)
            yield pa.RecordBatch.from_arrays([pa.array([shard] * len(ids), pa.int32()), batch.column("doc_id"), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(records, pa.binary())], ["shard", "doc_id", "shard_start", "n_tokens", "record"])

    order = ["doc_id", F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(coded, "shard int, doc_id long, shard_start long, n_tokens long, record binary").write.parquet(path)


def read_token_files(spark: SparkSession, path: str, shard_starts: str) -> DataFrame:
    """``doc_id, start, tokens`` per document: ids of all documents before it, and its own ids as
    little-endian unsigned 32-bit integers. ``shard_starts`` is where the first id of each file range is noted.
    """
    files = spark.read.parquet(path)
    ends = files.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("shard")) - F.col("n")
    ends.select("shard", before.alias("before")).write.parquet(shard_starts)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "record"):
            tokens = [simple8b.decode(x).astype("<u4").tobytes() for x in batch.column("record").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), pa.array(tokens, pa.binary())], ["doc_id", "start", "tokens"])

    placed = files.join(spark.read.parquet(shard_starts), "shard").select("doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "record")
    return placed.mapInArrow(decoded, "doc_id long, start long, tokens binary")
