"""Long byte strings that repeat anywhere, by interval expansion on a Burrows-Wheeler transform.

Short anchors thin out the corpus first: a long repeat holds none that occurs only
once. What remains is cut into segments of windows with a common minimizer, so that
equal windows lie in segments of one group. Groups are bundled into pieces of bounded
size. In each, the suffixes are sorted; starting from all suffixes that share a few
bytes, every interval of equal prefixes is extended backwards by the bytes before it,
breadth first. Prefixes thus grow step by step, single suffixes drop out, and what is left at
the least length repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.blocks import Block, byte_values, run_hashes, text_blocks
from ledgerlake.llm.minimizers import window_paths
from ledgerlake.llm.sieves import passes, sieve_of
from ledgerlake.session import new_workspace

GRAM_BYTES = 32
BLOCK_BYTES = 1 << 18  # keeps the arrays of one block in a core's cache
BUNDLE_BYTES = 4 << 20


def anchors(block: Block, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Paths of windows of about a third of the least length."""
    window = max(length // 3, 1)
    gram = min(GRAM_BYTES, window)
    return *window_paths(byte_values(block.data), block.offsets, window, gram, window - gram + 1), window


def repeated_anchors(docs: DataFrame, length: int) -> np.ndarray:
    """A sieve of the anchors that occur more than once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(block, length)[2] for block in text_blocks(batch.column("text"), BLOCK_BYTES)]
            distinct, n = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(n)], ["anchor", "n"])

    counted = docs.select("text").mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    return sieve_of(counted.where("n > 1"), F.col("anchor"))


def candidate_runs(block: Block, sieve: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last-but-one starts of all runs of windows whose anchors all pass the sieve."""
    starts, ends, hashes, window = anchors(block, length)
    kept = passes(sieve, hashes)
    change = np.zeros(len(block.data) + 1, np.int32)
    np.add.at(change, starts[kept], 1)
    np.add.at(change, ends[kept], -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])
    inner = length - window + 1  # anchor windows inside a window of the least length
    count = len(block.data) - length + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Anchor windows never cross documents, so a fully covered window does not either.
    whole = np.concatenate([[False], covered[inner : inner + count] - covered[:count] == inner, [False]])
    edges = np.flatnonzero(whole[1:] != whole[:-1])
    return edges[::2], edges[1::2]


def candidate_segments(docs: DataFrame, sieve: np.ndarray, length: int) -> DataFrame:
    """``(segment, minimizer, doc_id, version, start, windows, bytes)``.

    ``segment`` is a hash of the segment's bytes, ``start`` its first byte's number in
    the document, and ``windows`` how many windows of the least length start in it.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text"), BLOCK_BYTES):
                lows, highs = candidate_runs(block, sieve, length)
                if not len(lows):
                    continue
                sizes = highs - lows + length - 1
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                data = np.concatenate([block.data[a : a + n] for a, n in zip(lows, sizes)])
                values = byte_values(data)
                gram = min(GRAM_BYTES, length)
                starts, ends, minimizers = window_paths(values, offsets, length, gram, length - gram + 1)
                run = np.searchsorted(offsets, starts, "right") - 1
                place = lows[run] + starts - offsets[run]
                owner = np.searchsorted(block.offsets, place, "right") - 1
                text, rows = data.tobytes(), pa.array(block.first + owner)
                yield pa.RecordBatch.from_arrays([
                    pa.array(run_hashes(values, starts, ends + length - 1).view(np.int64)), pa.array(minimizers.view(np.int64)),
                    batch.column("doc_id").take(rows), batch.column("version").take(rows),
                    pa.array(place - block.offsets[owner]), pa.array(ends - starts),
                    pa.array([text[a : b + length - 1] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                ], ["segment", "minimizer", "doc_id", "version", "start", "windows", "bytes"])

    columns = "segment long, minimizer long, doc_id long, version long, start long, windows long, bytes binary"
    return docs.select("doc_id", "version", "text").mapInArrow(segments, columns)


def suffix_order(letters: np.ndarray, step: int, length: int) -> np.ndarray:
    """Starts of suffixes in the order of at least their first ``length`` bytes.

    ``letters`` has a number for the ``step`` bytes from each place on, and the order of
    letters is that of these numbers. Ranks by one letter give ranks by two, then four.
    Suffixes whose first letter occurs once are left out, as nothing repeats there.
    """
    active, keys, reach = np.arange(len(letters)), letters, step
    while True:
        order = np.argsort(keys)
        active, keys = active[order], keys[order]
        new = np.ones(len(active), bool)
        new[1:] = keys[1:] != keys[:-1]
        rank = np.cumsum(new) - 1
        if reach == step:
            several = np.bincount(rank, minlength=1)[rank] > 1
            active, rank = active[several], rank[several]
        if reach >= length or not len(active):
            return active
        ranks = np.full(len(letters) + reach, -1, np.int64)
        ranks[active] = rank
        keys, reach = rank * (len(letters) + 1) + ranks[active + reach] + 1, 2 * reach


def repeated_starts(data: np.ndarray, length: int) -> np.ndarray:
    """A class for each place whose next ``length`` bytes occur again in ``data``, and -1 elsewhere.

    The transform's letters are strings of ``step`` bytes, an eighth of the length or
    the next smaller divisor of it. The first intervals hold the suffixes that share one
    letter; each round extends all intervals by the letter before.
    """
    size = len(data)
    step = next(n for n in range(max(length // 8, 1), 0, -1) if length % n == 0)
    values = byte_values(np.concatenate([data, np.zeros(step, np.uint8)]))
    places = np.arange(size)
    letters = run_hashes(values, places, places + step)
    active = suffix_order(letters, step, length)
    classes = np.full(size + step, 0, np.int64)
    for _ in range(length // step):
        tails = classes[active + step]
        active, tails = active[tails >= 0], tails[tails >= 0]
        heads = letters[active]
        new = np.ones(len(active), bool)
        new[1:] = (heads[1:] != heads[:-1]) | (tails[1:] != tails[:-1])
        interval = np.cumsum(new) - 1
        several = np.bincount(interval, minlength=1)[interval] > 1
        active = active[several]
        classes = np.full(size + step, -1, np.int64)
        classes[active] = interval[several]
    return classes[:size]


def search_bundle(group: pa.Table, length: int) -> pa.Table:
    """Runs of repeated windows of each segment of a bundle.

    Returns ``(segment, low, high, edge)``. A group that fills several bundles also
    gives the hash of every window once (``edge``), for the other bundles to meet; its
    length there is 1 if the window was single here, else 0.
    """
    sizes = np.array([len(x) for x in group["bytes"].to_pylist()], np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    data = np.frombuffer(b"".join(group["bytes"].to_pylist()), np.uint8)
    segments = group["segment"].to_numpy()
    classes = repeated_starts(data, length)
    place = np.arange(len(data))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    inside = place + length <= offsets[owner + 1]
    # A class whose members lie in windows proper only once is no repeat.
    members = np.bincount(classes[inside & (classes >= 0)], minlength=1) if (classes >= 0).any() else np.zeros(1, np.int64)
    hit = inside & (classes >= 0)
    hit[hit] = members[classes[hit]] > 1
    change = np.flatnonzero(np.diff(np.concatenate([[0], np.where(hit, owner + 1, 0), [0]])))
    lows, highs = change[:-1], change[1:]
    kept = hit[lows] if len(lows) else np.zeros(0, bool)
    lows, highs = lows[kept], highs[kept]
    found = [(segments[owner[lows]], lows - offsets[owner[lows]], highs - offsets[owner[lows]], np.zeros(len(lows), np.int64))]
    edge_known = [np.zeros(len(lows), bool)]
    if group["parts"][0].as_py() > 1:
        single = np.flatnonzero(inside & ~hit)
        shared = np.flatnonzero(hit)
        shared = shared[np.unique(classes[shared], return_index=True)[1]]
        at = np.concatenate([single, shared])
        hashes = run_hashes(byte_values(data), at, at + length).view(np.int64)
        low = at - offsets[owner[at]]
        found.append((segments[owner[at]], low, low + np.repeat([1, 0], [len(single), len(shared)]), hashes))
        edge_known.append(np.ones(len(at), bool))
    columns = [np.concatenate(x) for x in zip(*found)]
    return pa.table({
        "segment": columns[0], "low": columns[1], "high": columns[2], "edge": pa.array(columns[3], mask=~np.concatenate(edge_known)),
    })


def repeated_runs(compacted: DataFrame, length: int, bundle_bytes: int) -> DataFrame:
    """``(segment, low, high)``: runs of windows that other segments have too.

    ``compacted`` has each distinct segment once, with its number ``n``. Groups whose
    segments all repeat as a whole need no search; a segment on its own does, as it may
    repeat a string within itself.
    """
    groups = (
        compacted.groupBy("minimizer").agg(F.min("n").alias("least"), F.sum(F.length("bytes")).alias("size"))
        .where("least = 1").select("minimizer", F.ceil(F.col("size") / bundle_bytes).cast("int").alias("parts"), "size")
    )
    bundles = max(1, -(-(groups.agg(F.sum("size")).first()[0] or 0) // bundle_bytes))
    placed = compacted.join(groups, "minimizer").select(
        "segment", "bytes", "parts",
        F.when(F.col("parts") > 1, F.col("minimizer")).otherwise(F.pmod("minimizer", F.lit(bundles))).alias("bundle"),
        F.when(F.col("parts") > 1, F.pmod("segment", "parts") + 1).otherwise(0).alias("part"),
    )
    searched = placed.groupBy("bundle", "part").applyInArrow(lambda group: search_bundle(group, length), "segment long, low long, high long, edge long")
    store = f"{new_workspace(compacted.sparkSession, 'repeats')}/runs"
    searched.write.parquet(store)
    found = compacted.sparkSession.read.parquet(store)
    met = found.where("edge is not null")
    across = met.groupBy("edge").agg(F.count("*").alias("bundles")).where("bundles > 1").select("edge")
    return found.where("edge is null").drop("edge").union(met.where("high > low").join(across, "edge").select("segment", "low", "high"))


def remove_repeated_bytes(docs: DataFrame, length: int = 400, bundle_bytes: int = BUNDLE_BYTES) -> DataFrame:
    """Drop every byte inside a string of ``length`` bytes that also starts anywhere else.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept`` for each row, where ``kept``
    has the remaining bytes. Texts count as UTF-8, matches never cross documents, and
    strings are judged on the input: all copies go, also those within one document and
    those that overlap. A null text has no bytes; rows with a null id take part like
    others.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))  # rows that share an id differ in version
    store = f"{new_workspace(spark, 'segments')}/rows"
    candidate_segments(texts, repeated_anchors(texts, length), length).write.parquet(store)
    segments = spark.read.parquet(store)
    store = f"{new_workspace(spark, 'segments')}/compacted"
    segments.groupBy("segment").agg(
        F.count("*").alias("n"), F.first("minimizer").alias("minimizer"), F.first("bytes").alias("bytes")
    ).write.parquet(store)
    compacted = spark.read.parquet(store)
    runs = repeated_runs(compacted, length, bundle_bytes)
    known = compacted.where("n > 1").select("segment", F.lit(0).cast("long").alias("low"), (F.length("bytes") - length + 1).cast("long").alias("high"))
    runs = runs.join(known.select("segment"), "segment", "left_anti").union(known)
    placed = F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))
    removals = (
        segments.select("segment", "doc_id", "version", "start").join(runs, "segment")
        .groupBy("doc_id", "version").agg(F.collect_set(placed).alias("removals"))
        .withColumnsRenamed({"doc_id": "gone_id", "version": "gone_version"})
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("removals")
            bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])
            lows, highs = (lists.flatten().field(name).to_numpy() for name in ("low", "high"))
            for block in text_blocks(batch.column("text")):
                part = slice(bounds[block.first], bounds[block.last])
                base = np.repeat(block.offsets[:-1], np.diff(bounds[block.first : block.last + 1]))
                change = np.zeros(len(block.data) + 1, np.int64)
                np.add.at(change, base + lows[part], 1)
                np.add.at(change, base + highs[part] + length - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                heads = block.offsets[:-1][np.diff(block.offsets) > 0]
                begins[heads] = gone[heads]  # a span ends with its document
                removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[block.offsets]) for x in (gone, begins))
                kept = [block.data[a:b][~gone[a:b]].tobytes() for a, b in zip(block.offsets, block.offsets[1:])]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[block.first : block.last], pa.array(np.diff(block.offsets)),
                    pa.array(removed), pa.array(spans), pa.array(kept, pa.binary()),
                ], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    same = F.col("doc_id").eqNullSafe(F.col("gone_id")) & (F.col("version") == F.col("gone_version"))
    joined = texts.join(removals, same, "left").select("doc_id", "text", "removals")
    return joined.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, data_root: str) -> DataFrame:
    """All documents without strings of 400 bytes that occur more than once.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``; see :func:`remove_repeated_bytes`.
    """
    cleaned = remove_repeated_bytes(spark.read.parquet(f"{data_root}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
