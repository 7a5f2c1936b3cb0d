"""Labelled rows to learn from, and the fold that stays out of learning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to one fold, by the CRC-32 of its id's digits; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def hashed_sample(rows: DataFrame, key: str, limit: int, expected: int) -> DataFrame:
    """The ``limit`` rows with the smallest hashes of ``key``, of about ``expected`` rows with different keys.

    Only hashes that some twice ``limit`` rows stay below are brought together, so the one
    task that orders them has no more work on larger tables.
    """
    below = min(1.0, (2 * limit + 1000) / max(expected, 1))
    hashed = F.xxhash64(key)
    return rows.where(hashed <= F.lit(min(int((below - 0.5) * 2**64), 2**63 - 1))).orderBy(hashed, key).limit(limit)


def labelled_sample(labels: DataFrame, target: str, folds: int, held_out: int, limit: int) -> DataFrame:
    """``(doc_id, label)`` for at most ``limit`` labelled documents outside the held-out fold.

    The rows are those with the smallest id hashes, so a rerun takes the same ones.
    Repeated labels of a document count once, the higher one; null labels are left out.
    The limit bounds what a later join may broadcast.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(target).isin(0, 1) & ~in_fold(F.col("doc_id"), folds, held_out))
    labelled = usable.groupBy("doc_id").agg(F.max(target).cast("int").alias("label"))
    return hashed_sample(labelled, "doc_id", limit, usable.agg(F.approx_count_distinct("doc_id")).first()[0])
