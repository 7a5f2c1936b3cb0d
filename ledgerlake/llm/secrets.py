"""Secrets in texts, also where URL escapes, Unicode escapes, base64 or compression hide them.

A worklist starts with the text itself. Every layer taken from it is searched for
secrets, then unwrapped into further layers, until none is new. A layer knows for each
of its characters which part of the original text it came from, so every finding has a
span there.
"""

from __future__ import annotations

import base64
import codecs
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_WORDS = re.compile(r"passw|secret|token|api", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")  # a shorter run never is part of a longer one

URL_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE_ESCAPES = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
LEAST_ENCODED = 22  # letters of base64; room for the shortest secret
LETTERS = re.compile(r"[A-Za-z0-9+/_-]+")
# Letters of base64, also over line breaks: a long word, or one that goes on in the next line.
ENCODED = re.compile(
    r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{22,}+|[A-Za-z0-9+/_-]++(?=[^\S\n]*\n))(?:[^\S\n]*+\n[^\S\n]*+[A-Za-z0-9+/_-]++)*+={0,2}"
)
STANDARD = str.maketrans("-_", "+/")
PIECE_BYTES = 4 << 20  # compressed data are unpacked and searched in pieces of this size
OVERLAP = 1 << 16  # characters that neighbouring pieces share, for secrets across their border


class Layer(NamedTuple):
    """A text and, per character, the span of the original it stands for; none for the original itself."""

    text: str
    starts: np.ndarray | None
    ends: np.ndarray | None
    depth: int

    def source(self, start: int, end: int) -> tuple[int, int]:
        if self.starts is None:
            return start, end
        return int(self.starts[start:end].min()), int(self.ends[start:end].max())


def matches(text: str) -> Iterator[tuple[int, int, int]]:
    """``(kind, start, end)`` of every plain secret: leftmost matches of each kind that do not overlap."""
    if ASSIGN_WORDS.search(text):
        yield from ((0, *found.span()) for found in ASSIGN.finditer(text) if len(found[2]) >= 12)
    if "AKIA" in text:
        yield from ((1, *found.span()) for found in ACCESS.finditer(text) if len(found[0]) >= 18)
    yield from ((2, *found.span()) for found in HEX.finditer(text))


def unescaped(layer: Layer, escapes: re.Pattern, width: int, codec) -> Layer | None:
    """The whole layer with its escapes resolved, so that a secret may run across them; none without escapes."""
    starts = np.arange(len(layer.text)) if layer.starts is None else layer.starts
    ends = np.arange(1, len(layer.text) + 1) if layer.ends is None else layer.ends
    texts, lows, highs, done = [], [], [], 0
    for found in escapes.finditer(layer.text):
        plain = codec(found[0])
        a, b = found.span()
        texts += [layer.text[done:a], plain]
        low, high = starts[a:b:width], ends[a + width - 1 : b : width]
        if len(plain) != len(low):  # several escapes make one character: each stands for the whole run
            low, high = np.full(len(plain), low.min()), np.full(len(plain), high.max())
        lows += [starts[done:a], low]
        highs += [ends[done:a], high]
        done = b
    if not texts:
        return None
    return Layer(
        "".join(texts) + layer.text[done:], np.concatenate([*lows, starts[done:]]), np.concatenate([*highs, ends[done:]]), layer.depth + 1
    )


def from_url(run: str) -> str:
    return bytes.fromhex(run.replace("%", "")).decode("utf-8", "replace")


def from_unicode(run: str) -> str:
    return bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be", "replace")


def is_compressed(data: bytes) -> bool:
    return data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and int.from_bytes(data[:2]) % 31 == 0


def is_text(text: str) -> bool:
    return all(character.isprintable() or character.isspace() for character in text)


def may_begin(data: bytes) -> bool:
    """Whether the first bytes of a fragment look like text or like compressed data."""
    try:
        return is_compressed(data) or is_text(data.decode())
    except UnicodeDecodeError as error:  # the last character may be cut off
        return error.reason == "unexpected end of data" and is_text(data[: error.start].decode())


def unpacked(data: memoryview) -> Iterator[tuple[str, int]]:
    """The text of compressed data in overlapping pieces, each with the number of bytes read so far.

    Members that follow one another, as in joined gzip files, are one text. What is
    broken or no text ends it.
    """
    decode = codecs.getincrementaldecoder("utf-8")().decode
    rest, tail = bytes(data), ""
    while is_compressed(rest):
        unpacker = zlib.decompressobj(zlib.MAX_WBITS | 32)
        while not unpacker.eof:
            try:
                piece = unpacker.decompress(rest, PIECE_BYTES)
                text = decode(piece)
            except (zlib.error, UnicodeDecodeError):
                return
            rest = unpacker.unconsumed_tail
            if not is_text(text) or not piece and not unpacker.eof:
                return
            if text:
                yield tail + text, len(data) - len(rest) - len(unpacker.unused_data)
                tail = (tail + text)[-OVERLAP:]
        rest = unpacker.unused_data


def plain(data: memoryview) -> tuple[Iterable[str], int]:
    """The text in decoded base64, in pieces if it is compressed, and how many bytes it took.

    If the data are no text, there is none and the number is that of the first byte known to spoil it.
    """
    if is_compressed(bytes(data[:2])):
        used = 0
        for _, used in unpacked(data):
            pass
        return (text for text, _ in unpacked(data)) if used else (), used
    try:
        text = str(data, "utf-8")
    except UnicodeDecodeError as error:
        return (), error.start
    if is_text(text):
        return (text,) if text else (), len(data)
    return (), len(text[: next(i for i, character in enumerate(text) if not is_text(character))].encode())


def encoded_texts(run: str) -> Iterator[tuple[int, int, Iterable[str]]]:
    """``(start, end, pieces)`` of every base64 text in a match of ``ENCODED``.

    A text starts with a line or, as after a path, behind a sign that is no letter or
    digit. Wrapped, it has lines of one width, of which the last may be shorter.
    """
    lines = [found.span() for found in LETTERS.finditer(run)]
    widths = [b - a for a, b in lines]
    bounds = [0, *accumulate(widths)]
    letters = "".join(run[a:b] for a, b in lines).translate(STANDARD)
    alike = list(range(1, len(lines) + 1))  # for each line, the first after it of another width
    for line in range(len(lines) - 2, -1, -1):
        if widths[line] == widths[line + 1]:
            alike[line] = alike[line + 1]
    aligned: dict[int, memoryview] = {}
    spoiled: dict[int, int] = {}
    done = 0
    for start in sorted({*bounds[:-1], *(found.end() for found in re.finditer(r"[+/]", letters))}):
        if start < done or len(letters) - start < LEAST_ENCODED or not may_begin(base64.b64decode(letters[start : start + 20])):
            continue
        shift = start % 4
        if shift not in aligned:
            body = letters[shift:]
            body = body[: len(body) - (len(body) % 4 == 1)]
            aligned[shift] = memoryview(base64.b64decode(body + "=" * (-len(body) % 4)))
        first = (start - shift) // 4 * 3
        line = bisect_right(bounds, start) - 1
        # The first line may be shorter than the next, as it can begin behind other text.
        full = alike[line + 1] if line + 1 < len(lines) and widths[line + 1] > widths[line] else alike[line]
        farthest = full + (full < len(lines) and widths[full] < widths[full - 1])
        for last in sorted({farthest, full, line + 1}, reverse=True):
            size, rest = bounds[last] - start, (bounds[last] - start) % 4
            if size < LEAST_ENCODED or rest == 1 or first <= spoiled.get(shift, -1) < first + size * 3 // 4:
                continue
            if last > line + 1 and rest:  # a plain word in the next line seldom leaves the unused bits empty
                tail = letters[bounds[last] - rest : bounds[last]] + "=" * (4 - rest)
                if base64.b64encode(base64.b64decode(tail)).decode() != tail:
                    continue
            pieces, used = plain(aligned[shift][first : first + size * 3 // 4])
            if pieces == ():
                spoiled[shift] = first + used
            elif last == full or last == line + 1 or -(-used * 4 // 3) > bounds[last - 1] - start:  # else compressed data end before the last line
                yield lines[line][0] + start - bounds[line], len(run) if last == len(lines) else lines[last - 1][1], pieces
                done = bounds[last]
                break


def unwrapped(layer: Layer) -> Iterator[Layer]:
    """The layers directly below this one."""
    if "%" in layer.text and (found := unescaped(layer, URL_ESCAPES, 3, from_url)):
        yield found
    if "\\u" in layer.text and (found := unescaped(layer, UNICODE_ESCAPES, 6, from_unicode)):
        yield found
    for found in ENCODED.finditer(layer.text):
        if len(found[0]) < LEAST_ENCODED:
            continue
        for first, last, pieces in encoded_texts(found[0]):
            start, end = layer.source(found.start() + first, found.start() + last)
            for text in pieces:
                yield Layer(text, np.broadcast_to(start, len(text)), np.broadcast_to(end, len(text)), layer.depth + 1)


def find_secrets(text: str) -> list[tuple[int, int, int, int]]:
    """``(start, kind, end, depth)`` of all secrets in order, each span and kind once, at its least depth.

    Starts and ends count code points. Depth 0 is the text as written. A layer whose
    text came up before at the same place is not opened again.
    """
    found: dict[tuple[int, int, int], int] = {}
    seen: dict[tuple[int, int], int] = {}
    work = [iter([Layer(text, None, None, 0)])]  # only one layer of each depth is held at a time
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        key = hash(layer.text), 0 if layer.starts is None or not layer.text else int(layer.starts[0])
        if seen.get(key, layer.depth + 1) <= layer.depth:
            continue
        seen[key] = layer.depth
        for kind, start, end in matches(layer.text):
            start, end = layer.source(start, end)
            found[start, kind, end] = min(layer.depth, found.get((start, kind, end), layer.depth))
        work.append(unwrapped(layer))
    return [(*span, depth) for span, depth in sorted(found.items())]


def secret_spans(text: Column) -> Column:
    """``array<struct<kind, start, end, depth>>`` of a text column; empty for null and empty texts."""

    @F.arrow_udf("array<struct<kind: int, start: long, end: long, depth: int>>")
    def spans(texts: pa.Array) -> pa.Array:
        rows, offsets = [], [0]
        for item in texts:
            rows += find_secrets(item.as_py() or "")
            offsets.append(len(rows))
        start, kind, end, depth = np.array(rows, np.int64).reshape(-1, 4).T
        fields = [pa.array(kind.astype(np.int32)), pa.array(start), pa.array(end), pa.array(depth.astype(np.int32))]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, ["kind", "start", "end", "depth"]))

    return spans(text)


@F.arrow_udf(StringType())
def masked(texts: pa.Array) -> pa.Array:
    """A column of texts with ``[secret]`` in place of every finding; a null stays null."""

    def mask(text: str) -> str:
        parts, done = [], 0
        for start, _, end, _ in find_secrets(text):
            if start >= done:
                parts += [text[done:start], "[secret]"]
            done = max(done, end)
        return "".join(parts) + text[done:]

    return pa.array([None if item.as_py() is None else mask(item.as_py()) for item in texts], pa.string())


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ",")


def secret_scan(spark: SparkSession, data_root: str) -> DataFrame:
    """Findings per document: ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``.

    The counts and the SHA-256 cover the secrets that stand in the text as written;
    ``spans`` also has those inside encoded parts. Each input row gives one row.
    """
    docs = spark.read.parquet(f"{data_root}/documents.parquet")
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("found"))
    base = F.filter("found", lambda x: x["depth"] == 0)
    kinds = F.transform(base, lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))
