"""Whitened principal components of embeddings, by spectral divide and conquer.

Spark sums the covariance of the distinct vectors; the matrix has a side for each
dimension only, so the Spark driver splits it. The polar factor of the covariance less a
shift, found by QR-based dynamically weighted Halley steps, tells the directions with
more variance than the shift from the others. Both halves are split again until single
components are left, and their matrix goes to all tasks to whiten every vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import new_workspace

UNIT = 256  # steps into which a component's unit is rounded
COMPONENTS = 4
PRECISION = np.finfo(float).eps
LARGEST_LONG = (1 << 63) - 1


def polar_factor(symmetric: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: its eigenvectors with the signs of its eigenvalues."""
    size = len(symmetric)
    factor, least = symmetric / np.linalg.norm(symmetric), PRECISION  # a lower bound of the singular values
    for _ in range(30):
        square = least * least
        d = np.cbrt(4 * (1 - square) / (square * square))
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)]))
        new = b / c * factor + (a - b / c) / np.sqrt(c) * (q[:size] @ q[size:].T)
        new = (new + new.T) / 2
        moved, factor = np.linalg.norm(new - factor), new
        least = min(1.0, least * (a + b * square) / (1 + c * square))
        if moved < np.cbrt(PRECISION) and 1 - least < 1e-8:
            break
    return factor


def split(symmetric: np.ndarray, scale: float) -> tuple[np.ndarray, int]:
    """An orthonormal basis whose first ``k`` columns span the eigenvectors above some shift, and ``k``.

    A shift close to an eigenvalue gives a poor projector, so some are tried; the one
    that leaves the least between the two halves counts.
    """
    diagonal, size = np.sort(np.diag(symmetric)), len(symmetric)
    spread = np.linalg.norm(symmetric - diagonal.mean() * np.eye(size)) / np.sqrt(size)
    draw = np.random.default_rng(0).standard_normal((size, size))
    best = None
    for shift in (np.median(diagonal), *(diagonal.mean() + spread * np.array([0, 0.07, -0.07, 0.31, -0.31, 0.61, -0.61, 0.93, -0.93]))):
        above = (polar_factor(symmetric - shift * np.eye(size)) + np.eye(size)) / 2
        count = int(round(np.trace(above)))
        if not 0 < count < size:
            continue
        basis, _ = np.linalg.qr(above @ draw[:, :count])
        basis, _ = np.linalg.qr(above @ basis, mode="complete")
        left = np.linalg.norm(basis[:, count:].T @ symmetric @ basis[:, :count])
        if best is None or left < best[0]:
            best = left, basis, count
        if left <= 10 * size * PRECISION * scale:
            break
    return best[1:] if best else (np.eye(size), 1)


def principal_components(symmetric: np.ndarray, wanted: int, scale: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    scale = np.linalg.norm(symmetric) if scale is None else scale
    across = symmetric - np.diag(np.diag(symmetric))
    if np.linalg.norm(across) <= len(symmetric) * PRECISION * scale:
        order = np.argsort(-np.diag(symmetric), kind="stable")[:wanted]
        return np.diag(symmetric)[order], np.eye(len(symmetric))[:, order]
    basis, count = split(symmetric, scale)
    values, vectors = [], []
    for part in (basis[:, :count], basis[:, count:]):
        if len(values) < wanted:
            inner = part.T @ symmetric @ part
            found = principal_components((inner + inner.T) / 2, wanted - len(values), scale)
            values, vectors = [*values, *found[0]], [*vectors, *(part @ found[1]).T]
    order = np.argsort(-np.array(values), kind="stable")
    return np.array(values)[order], np.array(vectors).T[:, order]


def whole_steps(rows: DataFrame, embedding: str) -> DataFrame:
    """All columns and ``steps``: each component times :data:`UNIT`, rounded down.

    Vectors that are null, empty, or hold null or non-finite entries are left out, and so
    are those of another length than most.
    """
    wide = F.col(embedding).cast("array<double>")
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fine = rows.where(F.col(embedding).isNotNull()).where(finite & (F.size(embedding) > 0))
    usual = fine.groupBy(F.size(embedding).alias("size")).count().orderBy(F.desc("count"), "size").first()
    fine = fine.where(F.size(embedding) == (usual["size"] if usual else 0))
    return fine.withColumn("steps", F.transform(wide, lambda x: F.floor(x * UNIT).cast("long")))


def integers(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def step_sums(fitted: DataFrame) -> tuple[int, list[int]]:
    """How many vectors there are, and the exact sum of each of their components."""
    each = fitted.select(F.posexplode("steps").alias("i", "x")).groupBy("i").agg(F.count("*").alias("n"), F.sum(F.col("x").cast("decimal(20,0)")).alias("sum"))
    found = sorted(each.collect())
    return (found[0].n if found else 0), [int(x["sum"]) for x in found]


def centred(steps: np.ndarray, count: int, sums: list[int]) -> np.ndarray:
    """``n * x - S`` for each component: exact 64-bit integers, or Python's where these might overflow."""
    largest = max(float(np.abs(steps.astype(float)).max(initial=0)) * count, *(abs(x) for x in sums))
    if steps.shape[1] * (2 * largest) ** 2 < LARGEST_LONG / 2:
        return steps * count - np.array(sums, np.int64)
    return steps.astype(object) * count - np.array(sums, object)


def covariance(fitted: DataFrame, count: int, sums: list[int], directions: np.ndarray) -> np.ndarray:
    """The covariance of all vectors along the given directions, centred before multiplying.

    Each task sums its own products; what it sends on has a size of directions squared.
    """
    side = directions.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((side, side))
        for batch in batches:
            along = (centred(integers(batch.column(0)), count, sums) / count).astype(float) @ directions
            total += along.T @ along
        i, j = np.triu_indices(side)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "total"])

    found = fitted.select("steps").mapInArrow(products, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
    result = np.zeros((side, side))
    for i, j, total in found.collect():
        result[i, j] = result[j, i] = total / count
    return result


def whitened_components(rows: DataFrame, components: int = COMPONENTS, identifier: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The largest principal components of every vector, scaled to a variance of one.

    Vectors are first rounded down to steps of 1/256, and each distinct one counts once
    for mean and covariance. Returns a row per vector and component (from 1, by falling
    variance): the identifier, ``component``, ``n`` distinct vectors, ``deviation``, the
    exact sum over dimensions of ``(n * x - S)^2`` with the sums ``S`` (null beyond 64
    bits), ``whitened``, ``explained``, the component's share of all variance, and
    ``identity_error``, how far the whitened covariance is from the identity.

    Vectors that are null, empty, or hold null or non-finite entries have no rows, and
    neither have those of another length than most. Repeated rows give repeated results.
    A component without variance, as with one distinct vector, has a null ``whitened``.
    """
    spark = rows.sparkSession
    id_type = rows.schema[identifier].dataType.simpleString()
    schema = f"{identifier} {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    steps = whole_steps(rows.select(identifier, embedding), embedding).select(identifier, "steps")
    store = f"{new_workspace(spark, 'whitening')}/distinct"
    steps.select("steps").distinct().write.parquet(store)
    fitted = spark.read.schema("steps array<long>").parquet(store)
    count, sums = step_sums(fitted)
    if not count:
        return spark.createDataFrame([], schema)
    spread = covariance(fitted, count, sums, np.eye(len(sums)))
    values, vectors = principal_components(spread, min(components, len(sums)))
    varied = values > len(sums) * PRECISION * np.trace(spread)
    scaled = vectors[:, varied] / np.sqrt(values[varied])
    error = float(np.abs(covariance(fitted, count, sums, scaled) - np.eye(varied.sum())).max()) if varied.any() else None
    explained = values / np.trace(spread) if varied.any() else np.zeros(len(values))

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            apart = centred(integers(batch.column(1)), count, sums)
            deviations = [x if x <= LARGEST_LONG else None for x in (apart * apart).sum(axis=1).tolist()]
            found = np.full((batch.num_rows, len(values)), np.nan)
            found[:, varied] = (apart / count).astype(float) @ scaled
            row = np.repeat(np.arange(batch.num_rows), len(values))
            columns = [
                batch.column(0).take(pa.array(row)), pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), batch.num_rows)),
                pa.array(np.full(len(row), count)), pa.array(deviations, pa.int64()).take(pa.array(row)), pa.array(found.ravel(), from_pandas=True),
                pa.array(np.tile(explained, batch.num_rows)), pa.array([error] * len(row), pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, [identifier, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return steps.mapInArrow(whiten, schema)


def whitened_embeddings(spark: SparkSession, data_root: str) -> DataFrame:
    """The four largest whitened components of all embeddings; see :func:`whitened_components`."""
    return whitened_components(spark.read.parquet(f"{data_root}/embeddings.parquet"))
