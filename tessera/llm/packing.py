"""Harmonic packing of tokenised documents into training sequences of a fixed length.

Lengths fall into classes by the reciprocal of the capacity: class k holds pieces of which k fill a sequence.
A sequence takes exactly k pieces of class k, so each worker packs its own documents in one pass, with one open
sequence per class. A document is cut where its rest would leave a class's slot too empty, and what a worker
has left at the end is joined and cut to full sequences and to powers of two.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from tessera.llm.tokens import shared_encoder
from tessera.llm.words import text_slices

Piece = tuple[int, int, int, memoryview]  # doc_id, start and all ids of its document, own ids


def cut_lengths(length: int, capacity: int, loss: int = 64) -> list[int]:
    """Lengths of a document's pieces; none leaves more than 1/``loss`` of its slot empty."""
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        per_sequence = capacity // rest
        slot = capacity // per_sequence
        piece = rest if (slot - rest) * loss <= slot else capacity // (per_sequence + 1)
        pieces.append(piece)
        rest -= piece
    return pieces


class HarmonicPacker:
    """Packs a stream of documents; yields closed sequences as lists of pieces."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self._open: dict[int, list[Piece]] = {}

    def add(self, doc_id: int, tokens: bytes) -> Iterator[list[Piece]]:
        view, total, start = memoryview(tokens), len(tokens) // 4, 0
        for length in cut_lengths(total, self.capacity):
            per_sequence = self.capacity // length
            pieces = self._open.setdefault(per_sequence, [])
            pieces.append((doc_id, start, total, view[4 * start : 4 * (start + length)]))
            start += length
            if len(pieces) == per_sequence:
                yield self._open.pop(per_sequence)

    def close(self) -> Iterator[list[Piece]]:
        """What is left, in full sequences and then in sequences whose lengths are powers of two."""
        left = [piece for k in sorted(self._open) for piece in self._open[k]][::-1]
        self._open = {}
        size = sum(len(ids) // 4 for *_, ids in left)
        while size:
            room = self.capacity if size >= self.capacity else 1 << (size.bit_length() - 1)
            size -= room
            sequence = []
            while room:
                doc_id, start, total, ids = left.pop()
                if len(ids) > 4 * room:
                    left.append((doc_id, start + room, total, ids[4 * room :]))
                    ids = ids[: 4 * room]
                sequence.append((doc_id, start, total, ids))
                room -= len(ids) // 4
            yield sequence


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """``doc_id, start, doc_tokens, tokens, sequence_id, offset`` per piece of a document.

    ``start`` counts the document's ids before the piece and ``offset`` the sequence's; ``tokens`` holds
    little-endian unsigned 32-bit ids. Every document ends with ``end_id``; a null text counts as empty and is
    that id alone. Repeated rows and null ids are packed like any other, further columns are ignored, and no
    rows give no pieces.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = shared_encoder(tokenizer), HarmonicPacker(capacity)
        end, number = end_id.to_bytes(4, "little"), TaskContext.get().partitionId() << 40

        def rows(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal number
            found = []
            for sequence in sequences:
                offset = 0
                for doc_id, start, total, ids in sequence:
                    found.append((doc_id, start, total, bytes(ids), number, offset))
                    offset += len(ids) // 4
                number += 1
            columns = list(zip(*found)) or [()] * 6
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "start", "doc_tokens", "tokens", "sequence_id", "offset"])

        for batch in text_slices(batches):
            tokens = encoder.encode(batch.column("text").to_pylist())
            yield rows([s for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokens) for s in packer.add(doc_id, ids + end)])
        yield rows(list(packer.close()))

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(packed, "doc_id long, start long, doc_tokens long, tokens binary, sequence_id long, offset long")
