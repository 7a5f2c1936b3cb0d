"""Approximate nearest neighbours by a permutation index.

Every vector is represented by the order in which it sees 256 pivots. For each pivot an
inverted file lists at which place of the order it comes for every vector. A query reads
the files of its own nearest pivots, ranks vectors by the footrule distance between the
two orders, and compares the best tenth exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.llm.learning import hashed_sample
from ledgerlake.session import new_workspace

PIVOTS = 256  # places in an order fit a byte
FILES_READ = 64
SHARE_COMPARED, LEAST_COMPARED = 0.1, 1000
BLOCK_ROWS = 16_384


def usable(rows: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` as doubles, without vectors that are null, zero, or hold null or non-finite components.

    Vectors must agree in length; those of another length than most are left out too.
    """
    wide = rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where("vec_id is not null and embedding is not null")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fine = wide.where(finite & F.exists("embedding", lambda x: x != 0))
    usual = fine.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return fine.where(F.size("embedding") == (usual["size"] if usual else 0))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long lists as rows."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = (pa.concat_arrays(values.chunks) if isinstance(values, pa.ChunkedArray) else values).flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def pivot_order(pivots: np.ndarray, embedding: Column) -> Column:
    """The numbers of all pivots from the nearest on, one byte each."""

    @F.arrow_udf("binary")
    def order(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.binary())
        ranked = np.argsort(-(matrix(vectors) @ pivots.T), axis=1, kind="stable").astype(np.uint8)
        return pa.array([row.tobytes() for row in ranked], pa.binary())

    return order(embedding)


def search_block(group: pa.Table, neighbours: int) -> pa.Table:
    """The nearest found within one block of the index, for one block of queries."""
    asks = group["asks"].to_numpy()
    ids, vectors = group["vec_id"].to_numpy(), matrix(group["embedding"])
    orders = np.frombuffer(b"".join(group["pivots"].to_pylist()), np.uint8).reshape(len(ids), -1)
    stored = np.flatnonzero(~asks)
    files = np.empty((orders.shape[1], len(stored)), np.int16)  # by pivot: its place in each vector's order
    np.put_along_axis(files, orders[stored].T.astype(np.int64), np.arange(orders.shape[1], dtype=np.int16)[:, None], axis=0)
    compared = max(LEAST_COMPARED, int(SHARE_COMPARED * len(stored)))
    places = np.arange(min(FILES_READ, orders.shape[1]), dtype=np.int16)[:, None]
    found = []
    for query in np.flatnonzero(asks) if len(stored) else []:
        near = stored
        if compared < len(stored):
            footrule = np.abs(files[orders[query, : len(places)]] - places).sum(axis=0, dtype=np.int32)
            near = stored[np.argpartition(footrule, compared)[:compared]]
        near = near[ids[near] != ids[query]]
        scores = (vectors[near] * vectors[query]).sum(axis=1)  # row by row, so that copies score the same
        best = np.lexsort((ids[near], -scores))[:neighbours]
        found.append((np.full(len(best), ids[query]), ids[near[best]], scores[best]))
    columns = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest_neighbours(rows: DataFrame, queries: Column, neighbours: int = 20) -> DataFrame:
    """The ``neighbours`` rows with the greatest inner product found for each query row.

    Returns ``query_id, rank, vec_id, score``, nearest first and ties to the smaller id.
    ``queries`` picks the query rows; all rows but the query's own are searched, so each
    query has fewer results only if there are fewer rows. Unusable vectors take no part.
    The pivots are a fixed sample of 256 vectors; every vector is indexed. Of equal
    vectors only the first few ids can be a result, so the index holds no more of them.
    Queries and index meet in blocks of at most some 16,000 rows each.
    """
    spark = rows.sparkSession
    vectors = usable(rows)
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    indexed = vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= neighbours + 1)
    different = vectors.agg(F.approx_count_distinct(F.xxhash64("embedding"))).first()[0]
    sample = hashed_sample(vectors.select("embedding").distinct(), "embedding", PIVOTS, different).toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    order = pivot_order(matrix(sample["embedding"]), F.col("embedding")).alias("pivots")
    store = f"{new_workspace(spark, 'permutations')}/rows"
    asked = vectors.where(queries).select("vec_id", "embedding", F.lit(True).alias("asks"))
    indexed.select("vec_id", "embedding", F.lit(False).alias("asks")).union(asked).select("*", order).write.parquet(store)
    placed = spark.read.parquet(store)
    counts = {row.asks: row["count"] for row in placed.groupBy("asks").count().collect()}
    blocks = {asks: -(-counts.get(asks, 0) // BLOCK_ROWS) or 1 for asks in (True, False)}
    own = F.pmod(F.xxhash64("vec_id"), F.when(F.col("asks"), blocks[True]).otherwise(blocks[False])).cast("int")
    every = F.explode(F.when(F.col("asks"), F.sequence(F.lit(0), F.lit(blocks[False] - 1))).otherwise(F.sequence(F.lit(0), F.lit(blocks[True] - 1))))
    met = placed.withColumn("own", own).withColumn("other", every)
    met = met.select(
        F.when(F.col("asks"), F.col("other")).otherwise(F.col("own")).alias("index_block"),
        F.when(F.col("asks"), F.col("own")).otherwise(F.col("other")).alias("query_block"),
        "vec_id", "embedding", "asks", "pivots",
    )
    found = met.groupBy("index_block", "query_block").applyInArrow(lambda group: search_block(group, neighbours), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_root: str) -> DataFrame:
    """The 20 nearest embeddings of every row whose id is divisible by 20; see :func:`nearest_neighbours`."""
    return nearest_neighbours(spark.read.parquet(f"{data_root}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
