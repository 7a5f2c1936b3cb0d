"""Benchmark passages in documents, found by spaced seeds despite replaced words.

A seed is a mask over at most 13 consecutive words that looks at 6 of them. Documents
and benchmark items are hashed under a few fixed masks; equal hashes put a document and
an item on a common diagonal, where the longest stretch of mostly equal words is
measured. A replaced word spoils only the seeds that look at it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.blocks import document_of, mixed, text_blocks, words
from ledgerlake.llm.sieves import passes, sieve_of
from ledgerlake.session import new_workspace

# Which consecutive words each mask looks at. Wherever a fifth of 13 or more words is
# replaced, at least one mask still fits between the replaced ones.
MASKS = ("1111011", "11001000111", "1101010000101")
SPAN = max(map(len, MASKS))
MARGIN = 64  # words kept on either side of a seed for the comparison
_STEP = np.uint64(0xA24BAED4963EE407)


def seed_hashes(hashes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask, first words and hashes of all seeds that stay in one document."""
    owner = document_of(offsets)
    for number, mask in enumerate(MASKS):
        count = len(hashes) - len(mask) + 1
        if count <= 0:
            continue
        inside = np.flatnonzero(owner[:count] == owner[len(mask) - 1 :])
        total = np.full(len(inside), number + 1, np.uint64)
        for i, looks in enumerate(mask):
            if looks == "1":
                total = total * _STEP + hashes[inside + i]
        yield inside, mixed(total)


def benchmark_seeds(items: DataFrame) -> DataFrame:
    """``(seed, item_id, place)`` of every seed of ``(item_id, text)``."""

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                found = words(block)
                owner = document_of(found.offsets)
                for first, hashes in seed_hashes(found.hashes, found.offsets):
                    rows = block.first + owner[first]
                    yield pa.RecordBatch.from_pydict({
                        "seed": hashes.view(np.int64), "item_id": batch.column("item_id").take(pa.array(rows)),
                        "place": first - found.offsets[owner[first]],
                    })

    id_type = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(seeds, f"seed long, item_id {id_type}, place long")


def word_lists(items: DataFrame) -> DataFrame:
    """``(item_id, item_words)``: the word hashes of each item as bytes."""

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                found = words(block)
                parts = [found.hashes[a:b].tobytes() for a, b in zip(found.offsets, found.offsets[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("item_id")[block.first : block.last], pa.array(parts, pa.binary())], ["item_id", "item_words"])

    id_type = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(lists, f"item_id {id_type}, item_words binary")


def document_regions(docs: DataFrame, sieve: np.ndarray) -> DataFrame:
    """Stretches of documents around seeds that pass the sieve.

    One row per stretch: ``doc_id``, the first word's number ``start``, the word hashes
    as bytes, and the seeds with their places in the stretch. Seeds less than two
    margins apart share a stretch, up to its greatest length.
    """

    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                found = words(block)
                places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
                for first, seeds in seed_hashes(found.hashes, found.offsets):
                    pass_on = np.flatnonzero(passes(sieve, seeds))
                    places.append(first[pass_on])
                    hashes.append(seeds[pass_on])
                place, seed = np.concatenate(places), np.concatenate(hashes)
                if not len(place):
                    continue
                order = np.argsort(place, kind="stable")
                place, seed = place[order], seed[order]
                owner = np.searchsorted(found.offsets, place, "right") - 1
                # A new stretch begins with a document, after a gap, and every 8 margins.
                new = np.ones(len(place), bool)
                new[1:] = (np.diff(owner) > 0) | (np.diff(place) > 2 * MARGIN) | (np.diff(place // (8 * MARGIN)) > 0)
                begins = np.flatnonzero(new)
                ends = np.append(begins[1:], len(place))
                low = np.maximum(place[begins] - MARGIN, found.offsets[owner[begins]])
                high = np.minimum(place[ends - 1] + SPAN + MARGIN, found.offsets[owner[begins] + 1])
                seeds = pa.StructArray.from_arrays(
                    [pa.array(seed.view(np.int64)), pa.array(place - np.repeat(low, ends - begins))], ["seed", "at"]
                )
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array(block.first + owner[begins])),
                    pa.array(low - found.offsets[owner[begins]]),
                    pa.array([found.hashes[a:b].tobytes() for a, b in zip(low, high)], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.append(begins, len(place)), pa.int32()), seeds),
                ], ["doc_id", "start", "words", "seeds"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(regions, f"doc_id {id_type}, start long, words binary, seeds array<struct<seed: long, at: long>>")


def longest_overlap(equal: np.ndarray, share: float) -> tuple[int, int, int]:
    """The longest stretch with at least ``share`` equal words that starts and ends with one.

    Gives its first word, its end and its number of equal words. Sums of
    ``equal - share`` never fall below their value at the start of such a stretch.
    """
    hits = np.flatnonzero(equal)
    if not len(hits):
        return 0, 0, 0
    number = np.arange(len(hits))
    before = number - share * hits  # equal words less what the share asks for, before each hit
    after = number + 1 - share * (hits + 1)
    least = np.minimum.accumulate(before)
    first = np.searchsorted(-least, -after - 1e-9)  # earliest start that leaves each end a surplus
    best = int(np.argmax(hits + 1 - hits[first]))
    return int(hits[first[best]]), int(hits[best] + 1), best - int(first[best]) + 1


def overlaps(equal: np.ndarray, share: float, least_words: int) -> list[tuple[int, int, int]]:
    """All passages of one alignment, each as :func:`longest_overlap` gives it.

    The longest comes first, then the longest of what is left on either side of it, and
    so on, as long as they span ``least_words`` words.
    """
    left, found = [(0, len(equal))], []
    while left:
        low, high = left.pop()
        if high - low < least_words:
            continue
        first, end, count = longest_overlap(equal[low:high], share)
        if end - first >= least_words:
            found.append((low + first, low + end, count))
            left += [(low, low + first), (low + end, high)]
    return found


def benchmark_overlaps(docs: DataFrame, items: DataFrame, least_words: int = 13, share: float = 0.8) -> DataFrame:
    """Passages that documents share with benchmark items.

    Returns one row per passage: ``doc_id, item_id``, the document's word range
    ``start`` to ``end``, and ``equal_words``. A passage spans ``least_words`` words or
    more, of which at least ``share`` are equal; an item whose middle was replaced gives one
    passage for each end. From 13 words and a share of 0.8 on, none
    is missed; below, some have no seed. Words lie between white space, with A-Z in lower case. Null texts count as
    empty, null ids stay null, and of repeated items each is reported.
    """
    spark = docs.sparkSession
    seeds = benchmark_seeds(items)
    store = f"{new_workspace(spark, 'regions')}/rows"
    document_regions(docs, sieve_of(seeds, F.col("seed"))).withColumn("region", F.monotonically_increasing_id()).write.parquet(store)
    regions = spark.read.parquet(store)
    diagonals = (
        regions.select("region", F.explode("seeds").alias("found")).select("region", "found.seed", "found.at")
        .join(seeds, "seed").select("region", "item_id", (F.col("at") - F.col("place")).alias("shift")).distinct()
    )
    compared = (
        diagonals.join(regions.drop("seeds"), "region")
        .join(word_lists(items).withColumnRenamed("item_id", "other_id"), F.col("item_id").eqNullSafe(F.col("other_id")))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, kept = [], []
            columns = (batch.column(name).to_pylist() for name in ("shift", "start", "words", "item_words"))
            for i, (shift, start, own, other) in enumerate(zip(*columns)):
                own, other = np.frombuffer(own, np.uint64), np.frombuffer(other, np.uint64)
                low = max(shift, 0)
                size = min(len(own) - low, len(other) - (low - shift))
                for first, end, equal in overlaps(own[low : low + size] == other[low - shift : low - shift + size], share, least_words):
                    kept.append(i)
                    rows.append((start + low + first, start + low + end, equal))
            values = np.array(rows, np.int64).reshape(-1, 3).T
            ids = [batch.column(name).take(pa.array(kept, pa.int64())) for name in ("doc_id", "item_id")]
            yield pa.RecordBatch.from_arrays([*ids, *map(pa.array, values)], ["doc_id", "item_id", "start", "end", "equal_words"])

    types = [f"{name} {compared.schema[name].dataType.simpleString()}" for name in ("doc_id", "item_id")]
    columns = ("doc_id", "item_id", "shift", "start", "words", "item_words")
    return compared.select(*columns).mapInArrow(compare, ", ".join([*types, "start long, end long, equal_words long"])).distinct()


def contaminated_documents(spark: SparkSession, data_root: str) -> DataFrame:
    """Documents that hold passages of the ``benchmark`` table; see :func:`benchmark_overlaps`."""
    return benchmark_overlaps(spark.read.parquet(f"{data_root}/documents.parquet"), spark.read.parquet(f"{data_root}/benchmark.parquet"))
