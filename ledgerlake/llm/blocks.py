"""Document texts of an Arrow batch as flat byte arrays, cut into words and hashed in bulk.

Tasks see a batch as blocks of half a megabyte; every step below is a handful of
array operations on a block, so its cost is per byte, not per document. Memory is
about 60 bytes for each byte of a block, and a document longer than a block forms
a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_ROWS = 1000
BLOCK_BYTES = 1 << 19
_STEP = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_GRAM = np.uint64(0xD6E8FEB86659FD93)

SEPARATORS = np.zeros(256, bool)
SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True


class Block(NamedTuple):
    """Rows ``first`` to ``last`` of a batch: their bytes, and where each text starts and ends."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a block in order; document i owns words ``offsets[i]`` to ``offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def limit_batches(spark: SparkSession) -> None:
    """Have the session hand texts to Python in batches of at most :data:`BATCH_ROWS`.

    A batch is held several times over, in the JVM and by each Python worker of a task, so
    Spark's usual 10,000 texts take most of a small executor's memory. The setting stays,
    since results are computed when they are read.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, BATCH_ROWS)


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts as UTF-8 bytes, a null text as an empty one."""
    column = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Block(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@cache
def _byte_codes(lower: bool) -> np.ndarray:
    letters = np.arange(256)
    if lower:
        letters[ord("A") : ord("Z") + 1] += 32
    return mixed(letters.astype(np.uint64) + np.uint64(0x51ED270B))


def byte_values(data: np.ndarray) -> np.ndarray:
    """A random number for each byte, for :func:`run_hashes`."""
    return _byte_codes(False)[data]


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse; kept for the usual block, made anew for longer ones."""
    if length <= len(_powers[0]):
        return _powers[0], _powers[1]
    size = max(length, BLOCK_BYTES + 1)
    made = []
    for step in (_STEP, pow(_STEP, -1, 1 << 64)):
        powers = np.full(size, step, np.uint64)
        powers[0] = 1
        made.append(np.cumprod(powers, dtype=np.uint64))
    if size == BLOCK_BYTES + 1:
        _powers[:] = made
    return made[0], made[1]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of runs of values, equal for equal runs wherever they lie."""
    powers, inverses = _powers_to(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """The same for spans of bytes, with A-Z lower-cased if asked."""
    return run_hashes(_byte_codes(lower)[data], starts, ends)


def words(block: Block, lower: bool = True) -> Words:
    """Runs of bytes between ASCII white space, with A-Z lower-cased for the hash if asked."""
    space = SEPARATORS[block.data]
    edges = np.zeros(len(space) + 1, bool)
    edges[block.offsets] = True
    before, after = edges[:-1].copy(), edges[1:].copy()
    before[1:] |= space[:-1]
    after[:-1] |= space[1:]
    starts, ends = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
    return Words(starts, ends, span_hashes(block.data, starts, ends, lower), np.searchsorted(starts, block.offsets))


def document_of(offsets: np.ndarray) -> np.ndarray:
    """For each item, the document that owns it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def gram_hashes(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First items and hashes of every run of ``size`` items that stays in one document."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = hashes[:count].copy()
    for i in range(1, size):
        total *= _GRAM
        total += hashes[i : i + count]
    owner = document_of(offsets)
    inside = np.flatnonzero(owner[:count] == owner[size - 1 :])
    return inside, mixed(total[inside])


def per_document(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of the items of each document; zero where there are none."""
    sums = np.zeros(len(values) + 1, np.float64)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]
