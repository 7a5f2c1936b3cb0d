"""Which tokens of two tokenizers cover the same bytes, and how often they do so over a corpus.

Tokens of a text are byte ranges, so two token lists are aligned by merging their ends.
How many documents hold an id pair is counted outside memory: tasks write records of
pairs and documents as sorted, zstd-packed runs, one for each residue of the first
tokenizer's id; a heap merges the runs of a residue in the order of that id and counts
each pair; and the same runs then carry counts and maxima back to their documents.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerlake.llm.blocks import Block, text_blocks
from ledgerlake.llm.tokens import UnitEncoder
from ledgerlake.session import new_workspace

RADIX = 16  # residues of the first id, each with runs of its own
RUN_RECORDS = 1 << 20  # pair-document records that a task gathers before it writes runs
GROUP_BYTES = 32 << 20  # packed runs merged by one task
PIECE = 1 << 16  # bytes of a run unpacked at a time while merging
NUMBER_BITS, FLUSH_BITS = 21, 18  # of a row number: the document's place in its run, and the run's in its task
SPACE = 0x20
DOCUMENT = "row long, doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string"
RUN = "run long, radix int, pairs binary, holders binary, documents binary, times binary"


class ByteTokens(UnitEncoder):
    """A byte-level BPE tokenizer that reads the names of special tokens as plain text."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        super().__init__(path)
        self.tokenizer.encode_special_tokens = True
        bytes_of = {character: byte for byte, character in byte_characters().items()}
        entries = {i: entry for entry, i in self.tokenizer.get_vocab(with_added_tokens=False).items()}
        self.texts = token_texts([bytes(bytes_of[c] for c in entries.get(i, "")) for i in range(max(entries) + 1)])


class PieceTokens(UnitEncoder):
    """A SentencePiece BPE model. No piece holds a space after another character, so texts are cut before spaces."""

    def __init__(self, path: str):
        self.tokenizer = self
        self.model = SentencePieceProcessor(model_file=path)
        size = self.model.vocab_size()
        self.kind = np.uint16 if size <= 1 << 16 else np.uint32
        self.forget()
        pieces = [self.model.id_to_piece(i) for i in range(size)]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError(f"{path} has pieces that span words")
        self.texts = token_texts([
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else b"" if self.model.is_control(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ])

    def units(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Cuts before each run of spaces; every text of the block begins with one."""
        space = block.data == SPACE
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        cut[block.offsets[:-1][np.diff(block.offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        return starts, np.append(starts[1:], len(space)) if len(starts) else starts

    def encode_batch_fast(self, units: list[str], add_special_tokens: bool) -> list[Ids]:
        """Ids of units that begin with a space, which the model adds itself."""
        lone = [self.model.piece_to_id("▁")]
        return [Ids(ids if len(unit) > 1 else lone) for unit, ids in zip(units, self.model.encode([x[1:] for x in units], num_threads=1))]


class Ids(NamedTuple):
    ids: list[int]


class TokenTexts(NamedTuple):
    """The bytes of every token, one after the other."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in order for
    the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {byte: chr(byte) for byte in plain} | {byte: chr(0x100 + i) for i, byte in enumerate(others)}


def token_texts(texts: list[bytes]) -> TokenTexts:
    sizes = np.array([len(x) for x in texts], np.int64)
    return TokenTexts(np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes) - sizes, sizes)


@cache
def byte_tokens(path: str) -> ByteTokens:
    return ByteTokens(path)


@cache
def piece_tokens(path: str) -> PieceTokens:
    return PieceTokens(path)


def gathered(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The given stretches of an array, joined."""
    before = np.cumsum(sizes) - sizes
    return data[np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)]


class Tokens(NamedTuple):
    """Ids of a block's texts in order, where each token ends in the block, and whether each text is spelled by its tokens."""

    ids: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    exact: np.ndarray


def tokens_of(encoder: UnitEncoder, block: Block) -> Tokens:
    found, offsets = encoder.encode(block)
    token = np.ones(len(found), bool)
    token[offsets[1:] - 1] = False  # the mark after each text
    ids = found[token].astype(np.int64)
    owners = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets) - 1)
    sizes = encoder.texts.sizes[ids]
    lengths = np.diff(block.offsets)
    exact = np.bincount(owners, sizes, len(lengths)) == lengths
    kept = exact[owners]
    ids, owners, sizes = ids[kept], owners[kept], sizes[kept]
    text = block.data[np.repeat(exact, lengths)]
    left_out = np.cumsum(np.where(exact, 0, lengths))  # bytes of the texts left out so far
    wrong = np.flatnonzero(gathered(encoder.texts.data, encoder.texts.starts[ids], sizes) != text)
    if len(wrong):
        exact[owners[np.searchsorted(np.cumsum(sizes), wrong, "right")]] = False
    return Tokens(ids, np.cumsum(sizes) + left_out[owners], owners, exact)


class Alignment(NamedTuple):
    """Counts per text of a block, the text of its groups, and the links between tokens of the two kinds."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: list[bytes]
    link_owners: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


def align(block: Block, first: UnitEncoder, second: UnitEncoder) -> Alignment:
    """Two token lists of each text, aligned by their byte ranges.

    Between two neighbouring ends of either kind lies exactly one token of each, so the
    ends of both lists together number the links. Where both end, a group closes.
    """
    a, b = tokens_of(first, block), tokens_of(second, block)
    exact, count = a.exact & b.exact, len(a.exact)
    (ids_a, ends_a, own_a), (ids_b, ends_b, own_b) = ([x[exact[t.owners]] for x in (t.ids, t.ends, t.owners)] for t in (a, b))
    both = np.zeros(len(block.data) + 1, np.uint8)  # by byte: 1 where a token of the first kind ends, 2 of the second
    both[ends_a] = 1
    both[ends_b] += 2
    ended_a, ended_b, closed = (np.cumsum(x, dtype=np.int32) for x in (both & 1, both >> 1, both == 3))  # so far, by byte
    ends = np.flatnonzero(both)
    place_a, owners, closing = ended_a[ends - 1], own_a[ended_a[ends - 1]], both[ends] == 3

    # In the text of the groups, a group's tokens of the first kind come before those of the second.
    upto_a, upto_b = ended_a[ends[closing]], ended_b[ends[closing]]
    group_a, group_b = closed[ends_a - 1], closed[ends_b - 1]
    numbers_a, numbers_b = np.arange(1, len(ids_a) + 1), np.arange(1, len(ids_b) + 1)
    ids, marks = np.zeros(len(ids_a) + len(ids_b), np.int64), np.zeros(len(ids_a) + len(ids_b), np.uint8)
    at = numbers_a - 1 + np.append(0, upto_b)[group_a]
    ids[at], marks[at] = ids_a, np.where(numbers_a == upto_a[group_a], ord("|"), ord(","))
    at = numbers_b - 1 + upto_a[group_b]
    ids[at], marks[at] = ids_b, np.where(numbers_b == upto_b[group_b], ord(";"), ord(","))
    n_a, n_b = np.bincount(own_a, minlength=count), np.bincount(own_b, minlength=count)
    bounds = np.append(0, np.cumsum(n_a + n_b))
    marks[bounds[1:][n_a > 0] - 1] = 0
    return Alignment(
        n_a, n_b, np.bincount(owners[closing], minlength=count), np.bincount(owners, minlength=count),
        joined_numbers(ids, marks, bounds), owners, ids_a[place_a], ids_b[ended_b[ends - 1]],
    )


@cache
def decimal_digits(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal digits of the numbers below ``count``, with zero bytes before them, and how many each has."""
    width = len(str(count))
    texts = np.frombuffer("".join(f"{i:>{width}}" for i in range(count)).encode(), np.uint8).reshape(count, width)
    digits = np.where(texts == SPACE, 0, texts)
    return digits, (digits > 0).sum(axis=1)


def joined_numbers(numbers: np.ndarray, marks: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Numbers as decimal text, each followed by its mark unless that is zero, cut at the bounds."""
    digits, widths = decimal_digits(1 << int(numbers.max(initial=0)).bit_length())
    text = np.column_stack([digits[numbers], marks])
    sizes = np.append(0, np.cumsum(widths[numbers] + (marks > 0)))[bounds].tolist()
    joined = text[text > 0].tobytes()
    return [joined[a:b] for a, b in zip(sizes, sizes[1:])]


def packed(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(values.tobytes())


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


def runs_of(pairs: np.ndarray, documents: np.ndarray, times: np.ndarray, second_ids: int) -> Iterator[tuple]:
    """For each residue of the first id: the sorted pairs, how many documents hold each, which, and how often.

    A record is a pair, a document number and how often the document links the pair.
    """
    residues = pairs // second_ids % RADIX
    order = np.lexsort((documents, pairs, residues))
    pairs, documents, times = pairs[order], documents[order], times[order]
    bounds = np.searchsorted(residues[order], np.arange(RADIX + 1))
    for radix, (low, high) in enumerate(zip(bounds, bounds[1:])):
        if low < high:
            distinct, holders = np.unique(pairs[low:high], return_counts=True)
            yield radix, packed(distinct.astype(np.int64)), packed(holders.astype(np.uint32)), packed(documents[low:high].astype(np.uint32)), packed(times[low:high].astype(np.uint32))


def aligned_documents(docs: DataFrame, byte_path: str, piece_path: str, with_groups: bool) -> DataFrame:
    """A row per document with its counts, and a row per run of pair-document records, told apart by null columns."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"{DOCUMENT.format(id_type=id_type)}, {RUN}"

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = byte_tokens(byte_path), piece_tokens(piece_path)
        second_ids = len(second.texts.sizes)
        run, number, held, waiting = TaskContext.get().partitionId() << FLUSH_BITS, 0, 0, []
        schema = None

        def rows(columns: dict, size: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema], schema=schema)

        def flushed() -> pa.RecordBatch:
            found = list(runs_of(*(np.concatenate(x) for x in zip(*waiting)), second_ids))
            columns = dict(zip(("radix", "pairs", "holders", "documents", "times"), zip(*found)))
            return rows(columns | {"run": [run] * len(found)}, len(found))

        for batch in batches:
            if schema is None:
                numbers = [(name, pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links")]
                binary = [(name, pa.binary()) for name in ("pairs", "holders", "documents", "times")]
                schema = pa.schema([("row", pa.int64()), batch.schema.field("doc_id").with_nullable(True), *numbers, ("groups_sha256", pa.string()), ("groups", pa.string()), ("run", pa.int64()), ("radix", pa.int32()), *binary])
            texts = batch.column("text").cast(pa.large_string())
            texts = pc.if_else(pc.equal(texts, ""), None, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))
            for block in text_blocks(texts):
                found = align(block, first, second)
                count = block.last - block.first
                columns = {"row": (run << NUMBER_BITS) + number + np.arange(count), "doc_id": batch.column("doc_id")[block.first : block.last]}
                columns |= {name: getattr(found, name) for name in ("n_a", "n_b", "n_groups", "n_links")}
                columns["groups_sha256"] = [hashlib.sha256(x).hexdigest() if x else "" for x in found.groups]
                if with_groups:
                    columns["groups"] = [x.decode() for x in found.groups]
                yield rows(columns, count)
                keys = found.link_owners * len(first.texts.sizes) * second_ids + found.link_a * second_ids + found.link_b
                keys, times = np.unique(keys, return_counts=True)
                owners, pairs = np.divmod(keys, len(first.texts.sizes) * second_ids)
                if len(keys):
                    waiting.append((pairs, owners + number, times))
                number, held = number + count, held + len(keys)
                if max(held, number) >= RUN_RECORDS:
                    if waiting:
                        yield flushed()
                    run, number, held, waiting = run + 1, 0, 0, []
        if waiting:
            yield flushed()

    return docs.select("doc_id", "text").mapInArrow(work, schema)


def merged_counts(runs: list[tuple[bytes, bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct pairs of sorted runs in ascending order, with their summed counts.

    A heap holds the last pair unpacked of each run. Up to the least of these, every
    run's pairs are at hand and can be summed; then that run is unpacked further.
    """
    readers = [[zstandard.ZstdDecompressor().stream_reader(x) for x in run] for run in runs]
    loaded: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.uint32))] * len(runs)
    left = [zstandard.frame_content_size(pairs) for pairs, _ in runs]  # bytes of pairs still packed
    heap: list[tuple[int, int]] = []

    def load(i: int) -> None:
        if left[i]:
            pairs = np.frombuffer(readers[i][0].read(min(PIECE, left[i])), np.int64)
            left[i] -= pairs.nbytes
            counts = np.frombuffer(readers[i][1].read(4 * len(pairs)), np.uint32)
            loaded[i] = np.concatenate([loaded[i][0], pairs]), np.concatenate([loaded[i][1], counts])
            heapq.heappush(heap, (int(pairs[-1]), i))

    for i in range(len(runs)):
        load(i)
    while heap:
        bound, least = heapq.heappop(heap)
        parts = []
        for i, (pairs, counts) in enumerate(loaded):
            if at := int(np.searchsorted(pairs, bound, "right")):
                parts.append((pairs[:at], counts[:at]))
                loaded[i] = pairs[at:], counts[at:]
        if parts:
            distinct, place = np.unique(np.concatenate([x for x, _ in parts]), return_inverse=True)
            yield distinct, np.bincount(place, np.concatenate([x for _, x in parts])).astype(np.int64)
        load(least)


def count_pairs(runs: DataFrame) -> DataFrame:
    """``(radix, pair, count)``: in how many documents each pair is linked, from runs with a ``part``."""

    def merge(group: pa.Table) -> Iterator[pa.RecordBatch]:
        radix = group["radix"][0].as_py()
        for pairs, counts in merged_counts(list(zip(group["pairs"].to_pylist(), group["holders"].to_pylist()))):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), radix, np.int32)), pa.array(pairs), pa.array(counts)], ["radix", "pair", "count"])

    def merge_all(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(merge(group), pa.schema([("radix", pa.int32()), ("pair", pa.int64()), ("count", pa.int64())]))

    merged = runs.select("radix", "part", "pairs", "holders").groupBy("radix", "part").applyInArrow(merge_all, "radix int, pair long, count long")
    return merged.groupBy("radix", "pair").agg(F.sum("count").alias("count"))


def carried_back(runs: DataFrame, counted: DataFrame) -> DataFrame:
    """``(row, n_best, count_sum)``: what the links of each run add to its documents."""

    def carry(group: pa.Table, totals: pa.Table) -> pa.Table:
        order = np.argsort(totals["pair"].to_numpy())
        pairs, counts, best = (totals[name].to_numpy()[order] for name in ("pair", "count", "best"))
        found = []
        for row in group.select(["run", "pairs", "holders", "documents", "times"]).to_pylist():
            place = np.repeat(np.searchsorted(pairs, unpacked(row["pairs"], np.int64)), unpacked(row["holders"], np.uint32))
            documents, times = unpacked(row["documents"], np.uint32), unpacked(row["times"], np.uint32).astype(np.int64)
            held, own = np.unique(documents, return_inverse=True)
            sums = np.zeros((2, len(held)), np.int64)
            np.add.at(sums[0], own, times * best[place])
            np.add.at(sums[1], own, times * counts[place])
            found.append(((row["run"] << NUMBER_BITS) + held.astype(np.int64), *sums))
        return pa.table(dict(zip(("row", "n_best", "count_sum"), map(np.concatenate, zip(*found)))))

    both = runs.groupBy("radix", "part").cogroup(counted.groupBy("radix", "part"))
    return both.applyInArrow(carry, "row long, n_best long, count_sum long")


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str, with_groups: bool = False) -> DataFrame:
    """How the tokens of a byte-level BPE tokenizer (A) and a SentencePiece model (B) line up in each document.

    Both read a text with a space before it. Where a token of A and one of B end at the
    same byte, a group closes. Two tokens are linked if their byte ranges overlap, and a
    pair of ids counts once for every document that links it anywhere. Returns a row per
    document: ``doc_id, n_a, n_b, n_groups, n_links``; ``n_best``, the links whose pair
    has the highest count of all pairs of its A id, ties included; ``count_sum`` over
    links; ``groups_sha256`` over the ids by group; and, if asked, ``groups`` itself.

    A text that is null or empty, or that its tokens do not spell (U+2581, say), has
    zeros and an empty digest. Repeated rows and rows with a null id count each on their
    own; other columns are ignored. A text longer than a block is aligned whole.
    """
    store = f"{new_workspace(docs.sparkSession, 'alignment')}/rows"
    aligned_documents(docs, byte_path, piece_path, with_groups).write.parquet(store)
    stored = docs.sparkSession.read.parquet(store)
    runs = stored.where("run is not null").select("run", "radix", "pairs", "holders", "documents", "times")
    bytes_held = sum((F.octet_length(name) for name in ("pairs", "holders", "documents", "times")), F.lit(0))
    parts = {x.radix: -(-x.held // GROUP_BYTES) for x in runs.groupBy("radix").agg(F.sum(bytes_held).alias("held")).collect()}
    sizes = F.get(F.array(*[F.lit(parts.get(i, 1)) for i in range(RADIX)]), F.col("radix"))
    runs = runs.withColumn("part", F.pmod(F.xxhash64("run"), sizes).cast("int"))

    second_ids = len(piece_tokens(piece_path).texts.sizes)
    counts = f"{new_workspace(docs.sparkSession, 'alignment')}/counts"
    count_pairs(runs).write.parquet(counts)
    counted = docs.sparkSession.read.parquet(counts).withColumn("a", F.expr(f"pair div {second_ids}"))
    highest = counted.groupBy("a").agg(F.max("count").alias("highest"))
    counted = counted.join(highest, "a").select("radix", "pair", "count", (F.col("count") == F.col("highest")).cast("long").alias("best"))
    counted = counted.withColumn("part", F.explode(F.sequence(F.lit(0), (sizes - 1).cast("int"))))
    sums = carried_back(runs, counted).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))

    zero = F.lit(0).cast("long")
    return stored.where("row is not null").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256", *["groups"] * with_groups,
    )


def aligned_tokenizers(spark: SparkSession, data_root: str, tokenizer_folder: str | None = None) -> DataFrame:
    """All documents by ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``; see :func:`align_tokenizers`.

    The files lie in the folder that ``TOKENIZER_DIR`` names, unless one is given; every
    executor must be able to read them.
    """
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_root}/documents.parquet")
    return align_tokenizers(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
