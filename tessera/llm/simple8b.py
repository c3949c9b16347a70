"""Simple-8b coding of integer sequences, encoded and decoded many sequences at a time.

A 64-bit word starts with a 4-bit selector, which says how many ids share the other 60 bits; all of them get
the same width. An id beyond 60 bits is an escape: the word then holds its place in a list of full values.
Ids are coded in blocks, so that all blocks of a batch are packed in step and any block can be read alone.

A record is, in little-endian order: ids, blocks and escapes as unsigned 32-bit counts and one zero; each
block's first word as unsigned 32-bit offset, padded to whole words; the words; the escaped values.
"""

from __future__ import annotations

import numpy as np

BLOCK_IDS = 256
#: Ids per word for the selectors 0 to 13.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
ESCAPE = 15
_SELECTOR = {int(c): i for i, c in enumerate(COUNTS)}


def _pack_blocks(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of each block, one row per block, and how many each has."""
    words = np.zeros((len(starts), int((ends - starts).max(initial=0))), dtype=np.uint64)
    used = np.zeros(len(starts), dtype=np.int64)
    at, live, step = starts.copy(), np.flatnonzero(starts < ends), 0
    while len(live):
        here = at[live]
        selector = np.full(len(live), _SELECTOR[1])
        open_, widest = np.arange(len(live)), ids[here]
        for count in range(2, 61):  # ids that still fit if one more joins them
            inside = here[open_] + count <= ends[live[open_]]
            open_, widest = open_[inside], widest[inside]
            widest = np.maximum(widest, ids[here[open_] + count - 1])
            fits = widest < np.uint64(1 << (60 // count))
            open_, widest = open_[fits], widest[fits]
            if not len(open_):
                break
            if count in _SELECTOR:
                selector[open_] = _SELECTOR[count]
        counts, widths = COUNTS[selector], WIDTHS[selector].astype(np.uint64)
        word = selector.astype(np.uint64) << np.uint64(60)
        for k in range(int(counts.max())):
            more = np.flatnonzero(counts > k)
            word[more] |= ids[here[more] + k] << (widths[more] * np.uint64(k))
        words[live, step] = word
        used[live] += 1
        at[live] += counts
        live = live[at[live] < ends[live]]
        step += 1
    return words, used


def encode(ids: np.ndarray, lengths: np.ndarray) -> list[bytes]:
    """One record per sequence; ``ids`` holds the sequences one after the other."""
    ids = ids.astype(np.uint64)
    stops = np.cumsum(lengths)
    blocks = -(-lengths // BLOCK_IDS)
    owner = np.repeat(np.arange(len(lengths)), blocks)
    first = np.cumsum(blocks) - blocks
    starts = (stops - lengths)[owner] + (np.arange(len(owner)) - first[owner]) * BLOCK_IDS
    wide = np.flatnonzero(ids >> np.uint64(60))
    escaped = ids[wide]
    owner_of_wide = np.searchsorted(stops, wide, side="right")
    if len(wide):
        ids[wide] = (1 << 60) - 1  # fits a word of its own only; the word is replaced below
    words, used = _pack_blocks(ids, starts, np.minimum(starts + BLOCK_IDS, stops[owner]))
    flat = words[np.arange(words.shape[1]) < used[:, None]]
    if len(wide):
        selectors = (flat >> np.uint64(60)).astype(np.int64)
        word_of_wide = np.searchsorted(np.cumsum(COUNTS[selectors]), wide, side="right")
        rank = np.arange(len(wide)) - np.searchsorted(owner_of_wide, owner_of_wide)
        flat[word_of_wide] = np.uint64(ESCAPE << 60) | rank.astype(np.uint64)
    edge = np.concatenate([[0], np.cumsum(used)])
    records = []
    for i, (n, a, k) in enumerate(zip(lengths.tolist(), first.tolist(), blocks.tolist())):
        own = escaped[owner_of_wide == i] if len(wide) else escaped
        offsets = np.zeros(k + k % 2, dtype="<u4")
        offsets[:k] = edge[a : a + k] - edge[a]
        records.append(np.array([n, k, len(own), 0], "<u4").tobytes() + offsets.tobytes() + flat[edge[a] : edge[a + k]].astype("<u8").tobytes() + own.astype("<u8").tobytes())
    return records


def _unpack(words: np.ndarray, escaped: np.ndarray) -> np.ndarray:
    selectors = (words >> np.uint64(60)).astype(np.int64)
    escapes = selectors == ESCAPE
    selectors[escapes] = _SELECTOR[1]
    counts = COUNTS[selectors]
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    width = np.repeat(WIDTHS[selectors], counts).astype(np.uint64)
    ids = (np.repeat(words & np.uint64((1 << 60) - 1), counts) >> (width * place.astype(np.uint64))) & ((np.uint64(1) << width) - np.uint64(1))
    if escapes.any():
        at = np.repeat(escapes, counts)
        ids[at] = escaped[ids[at].astype(np.int64)]
    return ids


def decode(record: bytes) -> np.ndarray:
    """All ids of one record."""
    n, blocks, escapes, _ = np.frombuffer(record, "<u4", 4).tolist()
    words = np.frombuffer(record, "<u8", offset=16 + 4 * (blocks + blocks % 2))
    return _unpack(words[: len(words) - escapes], words[len(words) - escapes :])


def decode_block(record: bytes, block: int) -> np.ndarray:
    """The ids of one block of a record, without reading the blocks before it."""
    _, blocks, escapes, _ = np.frombuffer(record, "<u4", 4).tolist()
    offsets = np.frombuffer(record, "<u4", blocks, 16)
    words = np.frombuffer(record, "<u8", offset=16 + 4 * (blocks + blocks % 2))
    end = offsets[block + 1] if block + 1 < blocks else len(words) - escapes
    return _unpack(words[offsets[block] : end], words[len(words) - escapes :])
