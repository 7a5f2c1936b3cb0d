"""A uniform shuffle into shards of exact size, by a hypergeometric communication matrix.

Cutting a uniform random permutation of all rows into bins gives bins of fixed size
whose rows come from each input partition in hypergeometric numbers. So the numbers
are drawn first; each task then permutes its own rows and deals them out by its line
of the matrix; after the exchange each bin is permuted again. Rows move once, and no
task holds more than a bin.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ledgerlake.session import shared_root

EXACT_ROWS = 1_000_000_000  # numpy draws exactly up to here


def split_counts(capacity: np.ndarray, rows: int, random: np.random.Generator) -> np.ndarray:
    """How many of ``rows`` rows fall into each bin, if any free place is equally likely.

    Beyond a billion free places the numbers come from the normal approximation,
    within what is possible; the totals stay exact at any size.
    """
    if capacity.sum() < EXACT_ROWS:
        return random.multivariate_hypergeometric(capacity, rows, method="marginals")
    counts, left, places = np.zeros_like(capacity), rows, int(capacity.sum())
    for i, size in enumerate(capacity.tolist()):
        rest = places - size
        if places < EXACT_ROWS:
            counts[i:] = random.multivariate_hypergeometric(capacity[i:], left, method="marginals")
            break
        mean = left * size / places
        spread = np.sqrt(max(mean * (rest / places) * ((places - left) / max(places - 1, 1)), 0))
        counts[i] = min(max(round(random.normal(mean, spread)), left - rest, 0), size, left)
        left, places = left - int(counts[i]), rest
    return counts


def matrix_line(partition: int, rows: list[int], bins: np.ndarray, seed: int) -> np.ndarray:
    """One partition's numbers of rows per bin.

    The partitions are halved down to the one asked for, and each split is drawn from
    a seed of its own. Every task thus finds its own line of one common matrix, which
    is never held as a whole.
    """
    totals = [0, *accumulate(rows)]
    low, high, capacity = 0, len(rows), bins
    while high - low > 1:
        middle = (low + high) // 2
        first = split_counts(capacity, totals[middle] - totals[low], np.random.default_rng([seed, low, high]))
        if partition < middle:
            high, capacity = middle, first
        else:
            low, capacity = middle, capacity - first
    return capacity


def bin_sizes(total: int, shards: int, bin_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of all bins and the shard of each: shards differ by one row at most, bins hold ``bin_rows`` at most."""
    sizes, owners = [], []
    for shard in range(shards):
        rows = total // shards + (shard < total % shards)
        count = max(1, -(-rows // bin_rows))
        sizes += [rows // count + (i < rows % count) for i in range(count)]
        owners += [shard] * count
    return np.array(sizes, np.int64), np.array(owners, np.int32)


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0, bin_rows: int = 200_000) -> DataFrame:
    """Every row once, with ``shard`` (0 to ``shards - 1``) and its place ``slot`` there, gapless from 0.

    Row counts of any two shards differ by one at most, and every order of the rows is
    equally likely. The rows are stored once beneath the checkpoint folder, so their
    partitions stay as counted when an executor is lost and its work is done again.
    Columns named ``shard`` or ``slot`` are refused; nulls and repeated rows are rows
    like any other, and an empty input gives an empty result.
    """
    if clash := {"shard", "slot"} & {name.lower() for name in rows.columns}:
        raise ValueError(f"columns {sorted(clash)} would be overwritten")
    shared_root(rows.sparkSession)  # names the checkpoint folder
    stored = rows.checkpoint()
    counts = [0] * stored.rdd.getNumPartitions()
    for row in stored.groupBy(F.spark_partition_id().alias("partition")).count().collect():
        counts[row.partition] = row["count"]
    sizes, owners = bin_sizes(sum(counts), shards, bin_rows)
    starts = np.cumsum(sizes) - sizes
    starts -= starts[np.searchsorted(owners, owners)]  # within the shard

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        line = matrix_line(partition, counts, sizes, seed)
        bins = np.random.default_rng([seed, partition]).permutation(np.repeat(np.arange(len(line), dtype=np.int32), line))
        done = 0
        for batch in batches:
            chosen = bins[done : done + batch.num_rows]
            row = np.arange(done, done + batch.num_rows, dtype=np.int64) + (partition << 40)
            place = pa.StructArray.from_arrays([pa.array(starts[chosen]), pa.array(row)], ["start", "row"])
            done += batch.num_rows
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(owners[chosen]), place], [*batch.schema.names, "shard", "slot"])

    place = T.StructType([T.StructField("start", T.LongType()), T.StructField("row", T.LongType())])
    schema = T.StructType([*stored.schema, T.StructField("shard", T.IntegerType()), T.StructField("slot", place)])
    again = Window.partitionBy("shard", "slot.start").orderBy(F.xxhash64(F.lit(seed), "slot.row"), "slot.row")
    return stored.mapInArrow(deal, schema).withColumn("slot", F.col("slot.start") + F.row_number().over(again) - 1)


def text_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def shard_documents(spark: SparkSession, data_root: str) -> DataFrame:
    """All documents in 24 shuffled shards whose row counts differ by one at most.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``: a document's
    UTF-8 bytes plus 8, its text's CRC-32 (that of no bytes for a null), and its place.
    ``grown_shard`` is null, as places depend on all rows and not on the id alone.
    """
    docs = spark.read.parquet(f"{data_root}/documents.parquet").select(
        "doc_id",
        (text_bytes(F.col("text")) + 8).alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return shuffle_into_shards(docs, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
