"""Training sequences packed along a space-filling curve.

Each document's hashed words are projected to three dimensions, and the position of
that point on a Hilbert curve is its sort key, so that documents with common words lie
close together. Range partitions follow the curve; each task strings its documents'
ids together in that order and cuts the string into full sequences.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerlake.llm.blocks import Block, mixed, per_document, text_blocks, words
from ledgerlake.llm.tokens import encoder

SEQUENCE_TOKENS = 1024
DIMENSIONS, BITS = 3, 12


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions on the Hilbert curve of points with integer coordinates below ``2**bits``.

    From the highest bit down, each coordinate's bit either inverts the first
    coordinate's lower bits or swaps them with its own; a Gray code of the result
    numbers the cells along the curve.
    """
    axes = [column.astype(np.int64) for column in points.T]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i, axis in enumerate(axes):
            high = (axis >> bit & 1).astype(bool)
            swap = np.where(high, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(high, axes[0] ^ low, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    keys = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((axis ^ flips) >> bit & 1)
    return keys


def document_points(block: Block) -> np.ndarray:
    """Grid coordinates per document: the direction of its word vector after a random projection.

    A word's hash gives its random signs, so no vocabulary is needed. A document
    without words sits in the middle of the grid.
    """
    found = words(block)
    signs = mixed(found.hashes)
    sums = [per_document((signs >> np.uint64(i) & np.uint64(1)).astype(np.int8) * 2.0 - 1, found.offsets) for i in range(DIMENSIONS)]
    point = np.column_stack(sums)
    point /= np.maximum(np.linalg.norm(point, axis=1, keepdims=True), 1e-9)
    return np.minimum((point + 1) / 2 * (1 << BITS), (1 << BITS) - 1).astype(np.int64)


@F.arrow_udf(LongType())
def curve_key(texts: pa.Array) -> pa.Array:
    """A column of Hilbert keys of texts; a null text counts as empty."""
    parts = [hilbert_keys(document_points(block)) for block in text_blocks(texts)]
    return pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64), pa.int64())


def pack_documents(docs: DataFrame, tokenizer_path: str, tokens: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document: where its ids lie in the document and in which sequence.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` and,
    if asked, ``ids``. A document's ids end with id 0, also for an empty or null text.
    Sequences hold ``tokens`` ids, except for the last few of a task, whose lengths are
    powers of two. Equal texts share a key, so the id's hash spreads them over
    partitions; repeated rows are packed each on their own.
    """
    ordered = (
        docs.select("doc_id", "text", curve_key(F.col("text")).alias("key"), F.xxhash64("doc_id").alias("tie"))
        .repartitionByRange("key", "tie").sortWithinPartitions("key", "tie", "doc_id")
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        sequence, filled = TaskContext.get().partitionId() << 32, 0
        waiting: list[tuple] = []  # pieces of the sequence that is not full yet

        def piece(doc_id, start: int, size: int, ids: np.ndarray, total: int, offset: int) -> tuple:
            part = ids[start : start + size].astype("<u4").tobytes()
            return doc_id, start, size, zlib.crc32(part), total, sequence, offset, part

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*pieces)) or [[]] * len(schema)
            arrays = [pa.array(column, field.type) for column, field in zip(columns[: len(schema) - with_ids], schema)]
            if with_ids:
                arrays.append(pa.array([np.frombuffer(part, "<i4") for part in columns[-1]], schema.field("ids").type))
            return pa.RecordBatch.from_arrays(arrays, schema=schema)

        schema = None
        for batch in batches:
            if schema is None:
                numbers = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
                fields = [batch.schema.field("doc_id"), *((name, pa.int64()) for name in numbers)]
                schema = pa.schema([*fields, *[("ids", pa.list_(pa.int32()))] * with_ids])
            names = batch.column("doc_id").to_pylist()
            for block in text_blocks(batch.column("text")):
                ids, offsets = encode(block)
                done = []
                for i, doc_id in enumerate(names[block.first : block.last]):
                    own, start = ids[offsets[i] : offsets[i + 1]], 0
                    while start < len(own):
                        size = min(tokens - filled, len(own) - start)
                        waiting.append(piece(doc_id, start, size, own, len(own), filled))
                        start, filled = start + size, filled + size
                        if filled == tokens:
                            done += waiting
                            waiting, sequence, filled = [], sequence + 1, 0
                yield rows(done)
        if waiting:
            yield rows(cut_rest(waiting, sequence, filled))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return ordered.select("doc_id", "text").mapInArrow(pack, columns + ", ids array<int>" * with_ids)


def cut_rest(pieces: list[tuple], sequence: int, total: int) -> list[tuple]:
    """The last pieces of a task, cut anew into sequences whose lengths are powers of two."""
    cut, bounds, first = [], [], 0
    for size in [1 << i for i in range(total.bit_length() - 1, -1, -1) if total >> i & 1]:
        bounds.append((first, first + size))
        first += size
    for doc_id, start, size, _, doc_tokens, _, offset, part in pieces:
        for i, (low, high) in enumerate(bounds):
            a, b = max(low, offset), min(high, offset + size)
            if a < b:
                own = part[4 * (a - offset) : 4 * (b - offset)]
                cut.append((doc_id, start + a - offset, b - a, zlib.crc32(own), doc_tokens, sequence + i, a - low, own))
    return cut


def packed_documents(spark: SparkSession, data_root: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens; see :func:`pack_documents`.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names,
    unless a path is given; every executor must be able to read it.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{data_root}/documents.parquet"), path, with_ids=False)
