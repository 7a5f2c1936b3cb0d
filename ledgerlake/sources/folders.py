"""Looking up and moving folders in whatever file store Spark reads."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrameWriter, SparkSession


def _in_store(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    store, found = _in_store(spark, path)
    return bool(store.exists(found))


def folders_with(spark: SparkSession, pattern: str) -> set[str]:
    """Names of the folders that hold the last part of ``pattern``, in one listing however many there are."""
    store, found = _in_store(spark, pattern)
    return {x.getPath().getParent().getName() for x in store.globStatus(found) or []}


def names_like(spark: SparkSession, pattern: str) -> set[str]:
    """Names that match the last part of ``pattern``; the folders of that name are not opened."""
    store, found = _in_store(spark, pattern)
    return {x.getPath().getName() for x in store.globStatus(found) or []}


def publish(spark: SparkSession, writer: DataFrameWriter, source: str, root: str, name: str) -> str:
    """Write a dataset to ``<root>/<name>``, in place of the one published there before.

    The files are written aside and moved in once complete, so readers never find half a
    dataset. The earlier one is moved to ``<root>/_replaced``; nothing is removed.
    """
    fresh, path = f"{root}/_written/{uuid.uuid4().hex}", f"{root}/{name}"
    writer.format(source).save(fresh)
    moves = [(fresh, path)]
    if path_exists(spark, path):
        moves.insert(0, (path, f"{root}/_replaced/{uuid.uuid4().hex}/{name}"))
    for old, new in moves:
        store, target = _in_store(spark, new)
        store.mkdirs(target.getParent())
        if not store.rename(_in_store(spark, old)[1], target):
            raise OSError(f"cannot move {old} to {new}")
    return path
