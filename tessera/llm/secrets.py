"""Credentials in texts, also inside nested encodings.

A text is scanned for credentials, and so are its encoded parts: URL escapes, Unicode escapes, base64 on one line or
wrapped over several, and zlib or gzip data inside base64. Each decoded layer is scanned and unwrapped the same way
until nothing new appears; a layer seen before at the same place is not opened again, which ends cycles. Every
character of a layer knows the span of the original text it came from, so a find in any layer points back to the text.

All that is looked for is ASCII, so decoded bytes are read one character each and need not be clean text.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tessera.llm.words import text_slices

#: Kinds of credentials in their order. A run of the characters of the last two is matched whole or not at all.
PATTERNS = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
KINDS = list(PATTERNS)
#: An assigned value is a credential from this length on; a shorter one still uses up its text.
SHORTEST_VALUE = 6
#: Any assignment of that length holds this, which is much quicker to look for.
_ASSIGNED = re.compile(r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{%d}""" % SHORTEST_VALUE)

_URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
#: Escape signs that were themselves escaped eight times or more, and the sign; they are undone in one step.
_DEEP = {"%": re.compile(r"%(?:25){8,}"), "\\": re.compile(r"\\(?:u005[Cc]|x5[Cc]){8,}")}
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: A line end, also an escaped one, with the next line's indentation.
_BREAK = re.compile(r"(?:(?:\\r)?\\n|\r?\n)[\x20\t]*")
#: Runs that line ends part; an ordinary word or a dashed rule does not go on with the run before it.
_WRAPPED = re.compile(rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]++(?:{_BREAK.pattern}(?!--|(?:[A-Z]?[a-z-]*|[0-9]+)[\x20,.;:!?'])[A-Za-z0-9+/_-]++)+={{0,2}}")
_URL_SAFE = str.maketrans("-_", "+/", "=")
#: Inflated data is read in pieces of this size, which overlap so that nothing is cut at their ends.
_PIECE, _OVERLAP, _CHUNK = 1 << 24, 1 << 16, 1 << 16


class Secret(NamedTuple):
    """A credential: code-point span in the original text (end exclusive), the text found and the layers around it."""

    kind: str
    start: int
    end: int
    value: str
    layers: tuple[str, ...]


class Layer(NamedTuple):
    """A decoded text; ``within`` gives the span in the layer around it of its characters from start to end."""

    text: str
    layers: tuple[str, ...] = ()
    around: Layer | None = None
    within: Callable[[int, int], tuple[int, int]] | None = None

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """The span in the original text."""
        layer = self
        while layer.around:
            start, end = layer.within(start, end)
            layer = layer.around
        return start, end


def plain_secrets(text: str) -> Iterator[tuple[str, int, int]]:
    """Leftmost non-overlapping matches of each kind that are long enough."""
    for kind, pattern in PATTERNS.items():
        if kind == "assign" and not _ASSIGNED.search(text):
            continue
        for match in pattern.finditer(text):
            if kind != "assign" or len(match[2]) >= SHORTEST_VALUE:
                yield kind, *match.span()


def _utf16(escapes: str) -> str:
    units = [int(x, 16) for x in re.findall(r"\\[ux]([0-9A-Fa-f]+)", escapes)]
    return b"".join(u.to_bytes(2, "little") for u in units).decode("utf-16-le", "replace")


def _escaped(layer: Layer, pattern: re.Pattern, name: str, decode: Callable[[str], str]) -> Layer | None:
    """The layer with all its escapes replaced, each decoded run standing for its whole source."""
    parts, edges, at, length = [], [], 0, 0
    for match in pattern.finditer(layer.text):
        plain, decoded = layer.text[at : match.start()], decode(match[0])
        edges += [(length, at, 1), (length + len(plain), match.start(), 0)]
        parts += [plain, decoded]
        length += len(plain) + len(decoded)
        at = match.end()
    if not parts:
        return None
    edges.append((length, at, 1))
    parts.append(layer.text[at:])
    starts = [e[0] for e in edges]

    def within(start: int, end: int) -> tuple[int, int]:
        first, last = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
        low = edges[first][1] + (start - starts[first]) * edges[first][2]
        high = edges[last][1] + (end - starts[last]) if edges[last][2] else edges[last + 1][1]
        return low, high

    return Layer("".join(parts), (*layer.layers, name), layer, within)


def _inflated(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """The content of all members of zlib or gzip data, as far as it can be read."""
    inflater = zlib.decompressobj(47)
    try:
        for data in chunks:
            while data:
                if inflater.eof:
                    inflater = zlib.decompressobj(47)
                yield inflater.decompress(data, _CHUNK)
                data = inflater.unused_data if inflater.eof else inflater.unconsumed_tail
        yield inflater.flush()
    except zlib.error:
        return


def _is_compressed(head: bytes) -> bool:
    if head[:2] != b"\x1f\x8b" and (len(head) < 2 or head[0] & 15 != 8 or head[0] > 0x78 or int.from_bytes(head[:2]) % 31):
        return False
    try:
        return bool(zlib.decompressobj(47).decompress(head[:4096], _CHUNK))
    except zlib.error:
        return False


def _unpacked(data: bytes) -> tuple[int, Iterator[bytes]]:
    """How many compressed layers lie directly around each other, and the content of the innermost in chunks."""
    chunks, heads = iter([data]), []
    while True:
        head = next(filter(None, chunks), b"")
        chunks = chain([head], chunks)
        if head in heads or not _is_compressed(head):  # data can be its own content
            return len(heads), chunks
        heads.append(head)
        chunks = _inflated(chunks)


def _pieces(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Overlapping pieces; an encoded run at the end of one is whole in the next, unless it fills half a piece."""
    held = bytearray()
    for chunk in chunks:
        held += chunk
        if len(held) >= _PIECE:
            yield bytes(held)
            parted = max(held.rfind(x) for x in (b" ", b"\0", b'"', b"<", b",")) - 256
            del held[: min(parted, len(held) - _OVERLAP) if parted > _PIECE // 2 else len(held) - _OVERLAP]
    yield bytes(held)


def _readings(data: bytes) -> Iterator[tuple[str, int, int]]:
    """The bytes as text, and as UTF-16 of either order where that is possible; with the first byte and the width."""
    yield data.decode("latin-1"), 0, 1
    if b"\0" in data:
        for first in (0, 1):
            for order in "<>":
                units = np.frombuffer(data, f"{order}u2", (len(data) - first) // 2, first)
                yield np.where(units < 128, units, 255).astype(np.uint8).tobytes().decode("latin-1"), first, 2


def _decoded(body: str) -> bytes:
    body = body.translate(_URL_SAFE)
    body = body[: len(body) - (len(body) % 4 == 1)]
    return base64.b64decode(body + "=" * (-len(body) % 4))


def _base64_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """The lines of each run: every line alone, and wrapped lines together.

    The lines before a wrapped run can be ordinary words, so it is read from the first line of each offset within
    four characters, and from each line that starts compressed data.
    """
    for match in _BASE64.finditer(text):
        yield [match.span()]
    for match in _WRAPPED.finditer(text):
        breaks = [b.span() for b in _BREAK.finditer(text, *match.span())]
        lines = list(zip([match.start(), *[end for _, end in breaks]], [*[start for start, _ in breaks], match.end()]))
        offsets, before = set(), 0
        for i, (start, end) in enumerate(lines[:-1]):
            if before % 4 not in offsets or _is_compressed(_decoded(text[start:end])):
                yield lines[i:]
            offsets.add(before % 4)
            before += end - start


def _base64_layers(layer: Layer) -> Iterator[Layer]:
    """Decoded runs. A find stands for the lines that hold it, and one in compressed data for all lines."""
    for lines in _base64_runs(layer.text):
        ends = list(accumulate(end - start for start, end in lines))
        if ends[-1] < 16:
            continue
        depth, chunks = _unpacked(_decoded("".join(layer.text[start:end] for start, end in lines)))
        for piece in _pieces(chunks):
            for text, first, width in _readings(piece):

                def within(start: int, end: int, lines=lines, ends=ends, first=first, width=width, whole=depth > 0) -> tuple[int, int]:
                    if whole:
                        return lines[0][0], lines[-1][1]
                    low, high = (first + width * start) * 4 // 3, ((first + width * end) * 8 - 1) // 6
                    return lines[bisect_right(ends, low)][0], lines[min(bisect_right(ends, high), len(lines) - 1)][1]

                yield Layer(text, (*layer.layers, "base64", *["compressed"] * depth), layer, within)


def unwrapped(layer: Layer) -> Iterator[Layer]:
    """The layers directly inside one layer."""
    for sign, name in (("%", "url"), ("\\", "unicode")):
        if sign in layer.text and (inner := _escaped(layer, _DEEP[sign], name, lambda _, sign=sign: sign)):
            layer = inner
            yield inner
    if "%" in layer.text and (inner := _escaped(layer, _URL, "url", lambda x: bytes.fromhex(x.replace("%", "")).decode("utf-8", "replace"))):
        yield inner
    if "\\" in layer.text and (inner := _escaped(layer, _UNICODE, "unicode", _utf16)):
        yield inner
    yield from _base64_layers(layer)


def find_secrets(text: str | None) -> list[Secret]:
    """All credentials of a text in the order of start and kind; a span is given once per kind."""
    text = text or ""
    found = {(start, KINDS.index(kind), end): Secret(kind, start, end, text[start:end], ()) for kind, start, end in plain_secrets(text)}
    opened, seen = [unwrapped(Layer(text))], set()
    while opened:
        inner = next(opened[-1], None)
        if inner is None:
            opened.pop()
        elif inner.text:
            place = (hashlib.sha256(inner.text.encode("utf-8", "surrogatepass")).digest(), inner.origin(0, len(inner.text)))
            if place in seen:
                continue
            seen.add(place)
            opened.append(unwrapped(inner))
            for kind, start, end in plain_secrets(inner.text):
                low, high = inner.origin(start, end)
                found.setdefault((low, KINDS.index(kind), high), Secret(kind, low, high, inner.text[start:end], inner.layers))
    return [found[key] for key in sorted(found)]


def redacted(text: str | None, secrets: list[Secret]) -> str | None:
    """The text with each credential's span replaced by a mark of its kind; overlapping spans become one mark."""
    if not secrets:
        return text
    parts, at, reach = [], 0, -1
    for secret in sorted(secrets, key=lambda s: (s.start, -s.end)):
        if secret.start >= reach:
            parts += [text[max(at, reach) : secret.start], f"[{secret.kind} removed]"]
        reach = max(reach, secret.end)
    return "".join([*parts, text[reach:]])


SECRETS = "array<struct<kind: string, start: bigint, end: bigint, value: string, layers: array<string>>>"


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, secrets`` per document: the credentials of its whole text with their original spans.

    Null and empty texts have none, repeated rows give equal lists, an empty table gives no rows, and other columns are
    ignored. Texts of any length and encodings of any depth are read whole.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string()), ("layers", pa.list_(pa.string()))]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [[{**s._asdict(), "layers": list(s.layers)} for s in find_secrets(text)] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, f"doc_id long, secrets {SECRETS}")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """All rows and columns, with the credentials in ``text`` replaced by marks.

    Null and empty texts stay as they are, repeated rows stay repeated and equal, and an empty table stays empty.
    """

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            at = batch.schema.get_field_index("text")
            texts = [redacted(text, find_secrets(text)) for text in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(clean, docs.schema)
