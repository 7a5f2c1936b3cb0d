"""Passages of words that repeat across documents, by compaction of a de Bruijn graph.

Every window of consecutive words is an edge of the graph, between the word sequences it
starts and ends with. Neighbouring edges of a document that share a minimizer form a
path. Equal paths are compacted to one row each, with the smallest document that holds
them: that settles the inside of every repeat. (Copies of whole texts are settled
before.) Only the paths themselves are opened to
single edges, which are joined to find where repeats begin and end; the coordinates of a
path in its sources then tell which words go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.blocks import Words, document_of, limit_batches, run_hashes, text_blocks, words
from ledgerlake.llm.minimizers import window_paths
from ledgerlake.llm.sieves import may_match, passes, sieve_of
from ledgerlake.session import new_workspace

GRAM_WORDS = 4  # of a minimizer
MOST_EDGES = 16  # of a path


def later_copies(texts: DataFrame) -> DataFrame:
    """``(doc_id, version)`` of documents whose whole text a smaller id has too."""
    slim = texts.select("doc_id", "version")
    firsts = slim.groupBy("version").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    return slim.join(firsts, "version").where("doc_id > first_id").select("doc_id", "version").distinct()


def without(texts: DataFrame, gone: DataFrame) -> DataFrame:
    """The texts whose ``(doc_id, version)`` is not in ``gone``; only those that may be are shuffled."""
    sieve = sieve_of(gone, F.xxhash64("doc_id", "version"))
    doubtful = may_match(sieve, F.xxhash64("doc_id", "version"))
    return texts.where(~doubtful).union(texts.where(doubtful).join(gone, ["doc_id", "version"], "left_anti").select(texts.columns))


def repeated_minimizers(docs: DataFrame, window: int) -> np.ndarray:
    """A sieve of the minimizers that start more than one path."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                found = words(block, lower=False)
                distinct, n = np.unique(window_paths(found.hashes, found.offsets, window, GRAM_WORDS, MOST_EDGES)[2], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(n)], ["minimizer", "n"])

    counted = docs.select("text").mapInArrow(count, "minimizer long, n long").groupBy("minimizer").agg(F.sum("n").alias("n"))
    return sieve_of(counted.where("n > 1"), F.col("minimizer"))


def document_paths(docs: DataFrame, sieve: np.ndarray, window: int) -> DataFrame:
    """``(path, doc_id, version, start, edges)`` of every path whose minimizer passes the sieve.

    ``path`` is a hash of all words of the path, ``start`` its first word's number in
    the document, and ``edges`` holds the hashes of its windows.
    """

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                found = words(block, lower=False)
                starts, ends, minimizers = window_paths(found.hashes, found.offsets, window, GRAM_WORDS, MOST_EDGES)
                kept = passes(sieve, minimizers)
                starts, ends = starts[kept], ends[kept]
                owner = np.searchsorted(found.offsets, starts, "right") - 1
                counts = ends - starts
                offsets = np.concatenate([[0], np.cumsum(counts)])
                edges = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)
                rows = pa.array(block.first + owner)
                yield pa.RecordBatch.from_arrays([
                    pa.array(run_hashes(found.hashes, starts, ends + window - 1).view(np.int64)),
                    batch.column("doc_id").take(rows), batch.column("version").take(rows),
                    pa.array((starts - found.offsets[owner]).astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(run_hashes(found.hashes, edges, edges + window).view(np.int64))),
                ], ["path", "doc_id", "version", "start", "edges"])

    return docs.select("doc_id", "version", "text").mapInArrow(paths, "path long, doc_id long, version long, start int, edges array<long>")


def kept_words(found: Words, data: np.ndarray, offsets: np.ndarray, gone: np.ndarray) -> list[bytes]:
    """Each document's words that are not ``gone``, joined by single blanks."""
    kept = np.flatnonzero(~gone)
    starts, ends = found.starts[kept], found.ends[kept]
    followed = ends < offsets[1:][document_of(found.offsets)[kept]]  # by white space of the same document
    change = np.zeros(len(data) + 1, np.int64)
    change[starts] += 1
    np.subtract.at(change, ends + followed, 1)
    chosen = np.cumsum(change) > 0
    text = data.copy()
    text[ends[followed]] = ord(" ")
    return [text[low:high][chosen[low:high]].tobytes().rstrip(b" ") for low, high in zip(offsets, offsets[1:])]


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Drop every word inside a window that also starts in a document with a smaller id.

    Returns ``doc_id, n_words, n_removed, kept`` for each row; ``kept`` has the remaining
    words joined by single blanks, as bytes. Words lie between white space and count as
    written. All windows are judged on the input, so a passage stays in the smallest
    document that has it. Repeats within one document stay. Rows with a null id neither
    lose words nor make others lose any; a null text has no words.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    # Rows that share an id are told apart by their texts.
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    store = f"{new_workspace(spark, 'paths')}/copies"
    later_copies(texts.where("doc_id is not null")).write.parquet(store)
    copies = spark.read.parquet(store)
    known = without(texts.where("doc_id is not null"), copies)
    store = f"{new_workspace(spark, 'paths')}/rows"
    document_paths(known, repeated_minimizers(known, window), window).write.parquet(store)
    paths = spark.read.parquet(store)
    store = f"{new_workspace(spark, 'paths')}/compacted"
    paths.groupBy("path").agg(F.min("doc_id").alias("first_id"), F.first("edges").alias("edges")).write.parquet(store)
    compacted = spark.read.parquet(store)

    edges = compacted.select("path", "first_id", F.posexplode("edges").alias("place", "edge"))
    firsts = edges.groupBy("edge").agg(F.min("first_id").alias("edge_id"), F.max("first_id").alias("last_id")).where("edge_id < last_id")
    opened = (
        edges.join(firsts.select("edge", "edge_id"), "edge").where("edge_id < first_id")
        .groupBy("path").agg(F.bit_or(F.expr("shiftleft(1, place)")).alias("mask"))
    )
    settled = compacted.select("path", "first_id").join(opened, "path", "left")
    whole = F.expr("shiftleft(1, size(edges)) - 1").alias("whole")  # before the join, which then moves no edges
    removals = (
        paths.select("path", "doc_id", "version", "start", whole).join(settled, "path")
        .select("doc_id", "version", "start", F.when(F.col("doc_id") > F.col("first_id"), F.col("whole")).otherwise(F.coalesce("mask", F.lit(0))).alias("mask"))
        .where("mask <> 0").groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "mask")).alias("removals"))
        .withColumn("copy", F.lit(False))
    )
    removals = removals.unionByName(copies.withColumn("copy", F.lit(True)), allowMissingColumns=True)
    store = f"{new_workspace(spark, 'paths')}/removals"
    removals.write.parquet(store)
    removals = spark.read.parquet(store)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("removals")
            bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])
            starts, masks = (lists.flatten().field(name).to_numpy() for name in ("start", "mask"))
            copies = batch.column("copy").fill_null(False).to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column("text")):
                found = words(block, lower=False)
                low, high = bounds[block.first], bounds[block.last]
                begin = starts[low:high] + np.repeat(found.offsets[:-1], np.diff(bounds[block.first : block.last + 1]))
                change = np.zeros(len(found.hashes) + 1, np.int64)
                for place in range(MOST_EDGES):
                    at = begin[masks[low:high] >> place & 1 == 1] + place
                    np.add.at(change, at, 1)
                    np.add.at(change, at + window, -1)
                whole = copies[block.first : block.last] & (np.diff(found.offsets) >= window)
                gone = (np.cumsum(change[:-1]) > 0) | whole[document_of(found.offsets)]
                totals = np.concatenate([[0], np.cumsum(gone)])[found.offsets]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[block.first : block.last], pa.array(np.diff(found.offsets)), pa.array(np.diff(totals)),
                    pa.array(kept_words(found, block.data, block.offsets, gone), pa.binary()),
                ], ["doc_id", "n_words", "n_removed", "kept"])

    key = F.xxhash64("doc_id", "version")
    touched = may_match(sieve_of(removals, key), key)
    changed = texts.where(touched).join(removals, ["doc_id", "version"], "left").select("doc_id", "text", "removals", "copy")
    same = texts.where(~touched).select("doc_id", "text", F.lit(None).cast(removals.schema["removals"].dataType), F.lit(False))
    return changed.union(same).mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept binary")


def documents_without_passages(spark: SparkSession, data_root: str) -> DataFrame:
    """All documents without passages of 13 words and more that a smaller id has already.

    Returns ``doc_id, n_words, n_removed, kept_sha256``; see :func:`remove_repeated_passages`.
    """
    cleaned = remove_repeated_passages(spark.read.parquet(f"{data_root}/documents.parquet"), window=13)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
