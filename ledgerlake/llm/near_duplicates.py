"""Near-duplicate documents by a multi-index join of MinHash signatures.

A signature has eight chunks of six 16-bit symbols. Two signatures that differ in at
most fifteen symbols have a chunk with one difference at most, so they share one of the
keys that leave out a symbol of a chunk. Shared keys and close signatures tie
documents into families; within a family every pair is compared on its full shingle
sets, in blocks of bounded size, and only a spanning forest of the links is kept.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.blocks import Block, document_of, gram_hashes, limit_batches, mixed, text_blocks, words
from ledgerlake.llm.components import components
from ledgerlake.llm.sieves import passes, sieve_of
from ledgerlake.session import new_workspace

CHUNKS, CHUNK_SYMBOLS = 8, 6
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
GUARANTEED = 2 * CHUNKS - 1  # differing symbols up to which two signatures always share a key
FAMILY_DIFFERENCES = SYMBOLS // 2  # differing symbols up to which a document joins its hub's family
BLOCK_SET_BYTES, BLOCK_DOCUMENTS = 8 << 20, 1000
_FACTORS = mixed(np.arange(1, SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each document, and where each document's begin.

    A document of fewer words than ``size`` has its whole sequence as its only shingle;
    one without words has none.
    """
    found = words(block)
    first, hashes = gram_hashes(found.hashes, found.offsets, size)
    owners = document_of(found.offsets)[first]
    counts = np.diff(found.offsets)
    for length in range(1, size):
        few = np.flatnonzero(counts == length)
        whole = np.full(len(few), length, np.uint64)
        for i in range(length):
            whole = mixed(whole + found.hashes[found.offsets[few] + i])
        hashes, owners = np.concatenate([hashes, whole]), np.concatenate([owners, few])
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(order), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], np.searchsorted(owners[new], np.arange(len(counts) + 1))


def set_hashes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One hash for each document's whole set; zero for an empty one."""
    some = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(offsets) - 1, np.uint64)
    if len(some):
        sums[some] = np.add.reduceat(mixed(hashes), offsets[some])
    return sums.view(np.int64)


def signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of symbols per document that has shingles."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    symbols = np.zeros((len(starts), SYMBOLS), np.uint16)
    if len(starts):
        for i, factor in enumerate(_FACTORS):
            least = np.minimum.reduceat(hashes * factor, starts)
            symbols[:, i] = mixed(least) & np.uint64(0xFFFF)
    return symbols


def chunk_keys(symbols: np.ndarray) -> np.ndarray:
    """Per signature, a key for every chunk and every symbol of it left out."""
    keys = []
    for chunk in range(CHUNKS):
        for gap in range(CHUNK_SYMBOLS):
            total = np.full(len(symbols), chunk * CHUNK_SYMBOLS + gap + 1, np.uint64)
            for i in range(CHUNK_SYMBOLS):
                if i != gap:
                    total = mixed(total + symbols[:, chunk * CHUNK_SYMBOLS + i])
            keys.append(total)
    return np.column_stack(keys)


def signed_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, the size and a hash of each document's shingle set, and its signature (null for no shingles)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                hashes, offsets = shingle_sets(block, shingle_words)
                sizes = np.diff(offsets)
                some = np.flatnonzero(sizes)
                rows = [None] * len(sizes)
                for i, row in zip(some.tolist(), signatures(hashes, offsets)):
                    rows[i] = row.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[block.first : block.last], pa.array(sizes), pa.array(set_hashes(hashes, offsets)), pa.array(rows, pa.binary())],
                    ["doc_id", "n_shingles", "set_hash", "signature"],
                )

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, set_hash long, signature binary")


def differences(left, right):
    """A column of the number of symbols in which two signature columns differ."""

    @F.arrow_udf("int")
    def count(a: pa.Array, b: pa.Array) -> pa.Array:
        rows = [np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(-1, SYMBOLS) for x in (a, b)]
        return pa.array((rows[0] != rows[1]).sum(axis=1), pa.int32())

    return count(left, right)


def keyed(signed: DataFrame) -> DataFrame:
    """``(key, id)`` for every key of every signature."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = chunk_keys(np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, SYMBOLS))
                ids = np.repeat(batch.column("id").to_numpy(), found.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(found.ravel().view(np.int64)), pa.array(ids)], ["key", "id"])

    return signed.select("id", "signature").mapInArrow(keys, "key long, id long")


def families(signed: DataFrame, rounds: int = 3) -> DataFrame:
    """``(node, root)`` of documents that may be near-duplicates, over distinct sets ``(id, signature)``.

    Under each key the smallest id is the hub, and ids whose signatures are close to
    the hub's join its family. If some are not, they choose a hub among themselves in
    the next round, together with all that could still be near one of them by the
    triangle inequality. What is left after the last round is put together, which costs
    comparisons but loses none.
    """
    spark = signed.sparkSession
    shared = keyed(signed)
    several = shared.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("hub")).where("n > 1").select("key", "hub")
    rest = shared.join(several, "key").where("id <> hub")
    links = None
    for _ in range(rounds):
        judged = (
            rest.groupBy("hub", "id").agg(F.collect_set("key").alias("keys"))
            .join(signed.select("id", F.col("signature").alias("own")), "id")
            .join(signed.select(F.col("id").alias("hub"), F.col("signature").alias("other")), "hub")
            .select("hub", "id", "keys", differences(F.col("own"), F.col("other")).alias("gap"))
        )
        store = f"{new_workspace(spark, 'families')}/links"
        judged.write.parquet(store)
        judged = spark.read.parquet(store)
        close = judged.where(F.col("gap") <= FAMILY_DIFFERENCES).select(F.col("hub").alias("a"), F.col("id").alias("b"))
        links = close if links is None else links.union(close)
        if judged.where(F.col("gap") > FAMILY_DIFFERENCES).isEmpty():
            return components(links)
        far = judged.where(F.col("gap") > FAMILY_DIFFERENCES - GUARANTEED).select(F.explode("keys").alias("key"), "id", "gap")
        hubs = (
            far.groupBy("key").agg(F.max("gap").alias("widest"), F.min("id").alias("hub"))
            .where(F.col("widest") > FAMILY_DIFFERENCES).select("key", "hub")
        )
        rest = far.join(hubs, "key").where("id <> hub").select("key", "hub", "id")
    return components(links.union(rest.select("hub", "id")))


def linked_pairs(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of left and right sets have ``percent`` of their union in common, as a matrix.

    Only hashes in two sets or more matter; they become columns of 0 and 1, a thousand
    at a time, whose products count the common ones.
    """
    sizes = np.array([len(x) for x in sets])
    owners, values = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    _, column, counts = np.unique(values, return_inverse=True, return_counts=True)
    often = counts > 1
    number = np.cumsum(often) - 1
    owners, column = owners[often[column]], number[column[often[column]]]
    order = np.argsort(column, kind="stable")
    owners, column = owners[order], column[order]
    common = np.zeros((len(left), len(right)), np.float64)
    for low in range(0, int(often.sum()), 1024):
        a, b = np.searchsorted(column, [low, low + 1024])
        cells = np.zeros((len(sets), 1024), np.float32)
        cells[owners[a:b], column[a:b] - low] = 1
        common += cells[left] @ cells[right].T
    common *= 100 + percent  # of 100 * common >= percent * (left + right - common)
    return common >= percent * (sizes[left][:, None] + sizes[right][None, :])


def spanning_links(ids: np.ndarray, left: np.ndarray, right: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One link from each document to the smallest place reachable over the links of the matrix."""
    labels = np.arange(len(ids))
    far = len(ids)
    while True:
        new = labels.copy()
        if linked.size:
            np.minimum.at(new, left, np.where(linked, labels[right][None, :], far).min(axis=1))
            np.minimum.at(new, right, np.where(linked, new[left][:, None], far).min(axis=0))
        new = new[new]
        if (new == labels).all():
            break
        labels = new
    tied = np.flatnonzero(labels != np.arange(len(ids)))
    return ids[labels[tied]], ids[tied]


def paired_blocks(sets: DataFrame, members: DataFrame) -> DataFrame:
    """The ``sets`` by ``id``, each once for every pair of blocks ``(family, low, high)`` that its own ``block`` is in.

    A large family is cut into blocks by an id hash, and every two blocks meet in a task of
    their own, so that no task grows with the family.
    """
    blocks = members.groupBy("family").agg(
        F.greatest(F.ceil(F.sum("n_shingles") * 8 / BLOCK_SET_BYTES), F.ceil(F.count("*") / BLOCK_DOCUMENTS)).cast("int").alias("blocks")
    )
    placed = members.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")).drop("n_shingles")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        sets.join(placed, "id").withColumn("other", other)
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("blocks", "other")
    )


def confirmed_links(docs: DataFrame, members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect exactly what all true links within each family connect.

    ``members`` has ``(id, family, n_shingles)``.
    """
    sieve = sieve_of(members, F.xxhash64("id"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Tested here and not in a filter, which would take a second Python worker.
            batch = batch.filter(pa.array(passes(sieve, batch.column("hash").to_numpy())))
            for block in text_blocks(batch.column("text")):
                hashes, offsets = shingle_sets(block, shingle_words)
                rows = [hashes[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("id")[block.first : block.last], pa.array(rows, pa.binary())], ["id", "hashes"])

    texts = docs.where("doc_id is not null").select(F.col("doc_id").alias("id"), "text", F.xxhash64("doc_id").alias("hash"))
    rows = paired_blocks(texts.mapInArrow(sets, "id long, hashes binary"), members)

    def link(group: pa.Table) -> pa.Table:
        ids, block = group["id"].to_numpy(), group["block"].to_numpy()
        found = [np.frombuffer(x, np.uint64) for x in group["hashes"].to_pylist()]
        left = np.flatnonzero(block == group["low"][0].as_py())
        right = np.flatnonzero(block == group["high"][0].as_py())
        a, b = spanning_links(ids, left, right, linked_pairs(found, left, right, percent))
        return pa.table({"a": a, "b": b})

    return rows.groupBy("family", "low", "high").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicates: ``doc_id, n_shingles, component_id, kept`` for each document.

    Two documents are linked if their sets of ``shingle_words``-word shingles have at
    least ``percent`` of their union in common; ``component_id`` is the smallest id
    reachable over links, and only that document is ``kept``. Words lie between white
    space, with A-Z in lower case. Documents without words are linked with nothing.
    Rows with a null id are compared with nothing: they are kept, with a null group.
    Every pair is found whose signatures differ in at most fifteen of 48 symbols. Of
    pairs with exactly 80 percent in common, about one in five thousand shares no key;
    of closer pairs, fewer.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    store = f"{new_workspace(spark, 'signatures')}/rows"
    signed_documents(docs, shingle_words).write.parquet(store)
    signed = spark.read.parquet(store)
    some = signed.where("doc_id is not null and n_shingles > 0")
    distinct = some.groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature"))
    store = f"{new_workspace(spark, 'signatures')}/sets"
    distinct.write.parquet(store)
    distinct = spark.read.parquet(store)
    members = families(distinct.select("id", "signature")).select(F.col("node").alias("id"), F.col("root").alias("family"))
    members = members.join(distinct.select("id", "n_shingles"), "id")
    roots = components(confirmed_links(docs, members, shingle_words, percent))
    grouped = distinct.join(roots, F.col("id") == F.col("node"), "left").select("set_hash", "n_shingles", F.coalesce("root", "id").alias("component_id"))
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        signed.select("doc_id", "n_shingles", "set_hash").join(grouped, ["set_hash", "n_shingles"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_within(corpora: Sequence[DataFrame], shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``(corpus, doc_id)`` of each document that some other document of its own corpus nearly repeats.

    ``corpora`` have ``doc_id`` and ``text`` and are numbered from 0, 63 at most. Links are
    those of :func:`near_duplicates`. Corpora that overlap, such as the stages of a clean-up,
    are searched together: a set of shingles is compared once, with a bit for each corpus
    that holds it.
    """
    spark = corpora[0].sparkSession
    limit_batches(spark)
    store, numbers = new_workspace(spark, "signatures"), range(len(corpora))
    for number, docs in enumerate(corpora):
        signed_documents(docs, shingle_words).write.parquet(f"{store}/rows/corpus={number}")
    signed = spark.read.parquet(f"{store}/rows").where("doc_id is not null and n_shingles > 0")
    copies = [F.when(F.count_if(F.col("corpus") == number) > 1, 1 << number).otherwise(0).cast("long") for number in numbers]
    signed.groupBy(F.col("set_hash").alias("id")).agg(
        F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"), F.min(F.struct("corpus", "doc_id")).alias("example"),
        F.expr("bit_or(shiftleft(1L, corpus))").alias("held"), sum(copies, F.lit(0).cast("long")).alias("copied"),
    ).write.parquet(f"{store}/sets")
    distinct = spark.read.parquet(f"{store}/sets")
    members = families(distinct.select("id", "signature")).select(F.col("node").alias("id"), F.col("root").alias("family"))
    members = members.join(distinct.select("id", "n_shingles", "held", "example"), "id")
    sieve = sieve_of(members, F.xxhash64("example.corpus", "example.doc_id"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(passes(sieve, batch.column("hash").to_numpy())))
            for block in text_blocks(batch.column("text")):
                hashes, offsets = shingle_sets(block, shingle_words)
                rows = [hashes[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(set_hashes(hashes, offsets)), pa.array(rows, pa.binary())], ["id", "hashes"])

    def link(group: pa.Table) -> pa.Table:
        ids, block, held = (group[name].to_numpy() for name in ("id", "block", "held"))
        found = [np.frombuffer(x, np.uint64) for x in group["hashes"].to_pylist()]
        left = np.flatnonzero(block == group["low"][0].as_py())
        right = np.flatnonzero(block == group["high"][0].as_py())
        linked = linked_pairs(found, left, right, percent) & (ids[left][:, None] != ids[right])
        near = np.zeros(len(ids), np.int64)
        for number in numbers:
            here = (held >> number & 1).astype(bool)
            both = linked & here[left][:, None] & here[right]
            near[left] |= both.any(axis=1).astype(np.int64) << number
            near[right] |= both.any(axis=0).astype(np.int64) << number
        return pa.table({"id": ids, "near": near})

    texts = None
    for number, docs in enumerate(corpora):
        own = docs.where("doc_id is not null").select("text", F.xxhash64(F.lit(number), F.col("doc_id").cast("long")).alias("hash"))
        texts = own if texts is None else texts.union(own)
    rows = paired_blocks(texts.mapInArrow(sets, "id long, hashes binary"), members.drop("example"))
    linked = rows.groupBy("family", "low", "high").applyInArrow(link, "id long, near long").groupBy("id").agg(F.bit_or("near").alias("near"))
    repeated = distinct.select("id", "copied").join(linked, "id", "left").select(
        F.col("id").alias("set_hash"), F.col("copied").bitwiseOR(F.coalesce("near", F.lit(0))).alias("near")
    )
    return signed.join(repeated.where("near <> 0"), "set_hash").where("getbit(near, corpus) = 1").select("corpus", "doc_id")


def near_duplicate_groups(spark: SparkSession, data_root: str) -> DataFrame:
    """Near-duplicates among all documents at 85 percent of three-word shingles; see :func:`near_duplicates`."""
    return near_duplicates(spark.read.parquet(f"{data_root}/documents.parquet"), shingle_words=3, percent=85)
