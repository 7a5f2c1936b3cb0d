"""Quality scores by a regularised quadratic discriminant over document statistics.

Each class of labelled documents gives a mean and a covariance of eleven transformed
statistics; the covariance is shrunk towards a multiple of the identity and kept as a
Cholesky factor. A document's score is the posterior of the good class, from the
difference of the two Mahalanobis log densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.blocks import SEPARATORS, Block, document_of, per_document, text_blocks, words
from ledgerlake.llm.learning import in_fold, labelled_sample

STATISTICS = 11


class Discriminant(NamedTuple):
    """Per class: log prior less log determinant, mean and inverse Cholesky factor, in scaled statistics."""

    centre: np.ndarray
    scale: np.ndarray
    constants: np.ndarray
    means: np.ndarray
    whiteners: np.ndarray


def document_statistics(block: Block) -> np.ndarray:
    """One row per document: shares of kinds of characters, repetition, and word and text lengths.

    Shares go through a square root and lengths through a logarithm, which brings
    them closer to the normal shape that the discriminant assumes. Empty texts give
    finite rows.
    """
    data, found = block.data, words(block)
    size = np.maximum(np.diff(block.offsets), 1)
    count = np.maximum(np.diff(found.offsets), 1)
    owner = document_of(found.offsets)

    upper = (data >= ord("A")) & (data <= ord("Z"))
    digit = (data >= ord("0")) & (data <= ord("9"))
    stop = (data == ord(".")) | (data == ord(","))
    letter = upper | (data >= 128) | ((data >= ord("a")) & (data <= ord("z")))
    symbol = ~(letter | digit | stop | SEPARATORS[data])
    shares = [np.sqrt(per_document(kind, block.offsets) / size) for kind in (upper, digit, symbol, data == ord("\n"), stop)]

    repeats = np.zeros(len(owner), bool)
    repeats[1:] = (found.hashes[1:] == found.hashes[:-1]) & (owner[1:] == owner[:-1])
    order = np.lexsort((found.hashes, owner))
    ordered = found.hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = (ordered[1:] != ordered[:-1]) | (owner[1:] != owner[:-1])  # owner is in order already
    distinct = per_document(new, found.offsets) / count

    lengths = (found.ends - found.starts).astype(np.float64)
    mean = per_document(lengths, found.offsets) / count
    spread = np.sqrt(np.maximum(per_document(lengths**2, found.offsets) / count - mean**2, 0))
    return np.column_stack([
        *shares, np.sqrt(per_document(repeats, found.offsets) / count), distinct, distinct * np.log1p(count),
        np.log1p(size), np.log1p(mean), np.log1p(spread),
    ])


def class_moments(labelled: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Per label of ``(text, label)`` rows: their number, sum and sum of outer products.

    Every task reduces its rows to one number per moment and Spark adds them up, so
    the few hundred sums that reach the caller do not grow with the input.
    """

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 1 + STATISTICS, 1 + STATISTICS))
        for batch in batches:
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column("text")):
                rows = np.column_stack([np.ones(block.last - block.first), document_statistics(block)])
                for label in (0, 1):
                    chosen = rows[labels[block.first : block.last] == label]
                    sums[label] += chosen.T @ chosen
        label, cell = np.divmod(np.arange(sums.size), sums[0].size)
        yield pa.RecordBatch.from_pydict({"label": label.astype(np.int32), "cell": cell.astype(np.int32), "total": sums.ravel()})

    sums = np.zeros((2, 1 + STATISTICS, 1 + STATISTICS))
    totals = labelled.select("text", "label").mapInArrow(moments, "label int, cell int, total double")
    for row in totals.groupBy("label", "cell").agg(F.sum("total").alias("total")).collect():
        sums[row.label].flat[row.cell] = row.total
    return {label: (sums[label, 0, 0], sums[label, 0, 1:], sums[label, 1:, 1:]) for label in (0, 1)}


def fit_discriminant(moments: dict[int, tuple[float, np.ndarray, np.ndarray]], shrinkage: float = 0.1) -> Discriminant | None:
    """The model of both classes, or none unless each has two rows at least."""
    if min(count for count, _, _ in moments.values()) < 2:
        return None
    total = sum(count for count, _, _ in moments.values())
    centre = sum(first for _, first, _ in moments.values()) / total
    scale = np.sqrt(np.maximum(np.diag(sum(second for _, _, second in moments.values())) / total - centre**2, 1e-12))
    constants, means, whiteners = [], [], []
    for _, (count, first, second) in sorted(moments.items()):
        mean = first / count
        covariance = (second / count - np.outer(mean, mean)) / np.outer(scale, scale)
        target = np.eye(STATISTICS) * max(np.trace(covariance) / STATISTICS, 1e-6)
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * target)
        constants.append(np.log(count / total) - np.log(np.diag(factor)).sum())
        means.append((mean - centre) / scale)
        whiteners.append(np.linalg.inv(factor))
    return Discriminant(centre, scale, np.array(constants), np.array(means), np.array(whiteners))


def posterior(model: Discriminant | None, statistics: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each row; one half without a model."""
    if model is None:
        return np.full(len(statistics), 0.5)
    scaled = (statistics - model.centre) / model.scale
    densities = [
        constant - 0.5 * (((scaled - mean) @ whitener.T) ** 2).sum(axis=1)
        for constant, mean, whitener in zip(model.constants, model.means, model.whiteners)
    ]
    return 1 / (1 + np.exp(np.clip(densities[0] - densities[1], -700, 700)))


def quality_scorer(model: Discriminant | None):
    """A column function from text to the probability of good quality; null texts count as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [posterior(model, document_statistics(block)) for block in text_blocks(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return score


def learn_quality(
    docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1, sample_rows: int = 50_000, shrinkage: float = 0.1
) -> Discriminant | None:
    """Fit the discriminant to ``labels.quality`` on at most ``sample_rows`` labelled documents.

    Documents of the held-out fold take no part. The sample is small enough to send
    to every task, so the texts are read in place and not shuffled.
    """
    sample = labelled_sample(labels, "quality", folds, held_out, sample_rows)
    return fit_discriminant(class_moments(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")), shrinkage)


def quality_scores(spark: SparkSession, data_root: str) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``.

    ``score`` is the probability of good quality from the whole text alone, and
    ``predicted`` is 1 from one half on. ``held_out`` marks the third of the
    documents whose labels were not learned from. Each input row gives one row;
    empty and null texts get the score of an empty document.
    """
    docs = spark.read.parquet(f"{data_root}/documents.parquet")
    model = learn_quality(docs, spark.read.parquet(f"{data_root}/labels.parquet"))
    return docs.select(
        "doc_id", in_fold(F.col("doc_id"), 3, 1).alias("held_out"), quality_scorer(model)(F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
