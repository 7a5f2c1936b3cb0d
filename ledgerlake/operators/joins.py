"""Joins with a stated cost at scale.

* :func:`left_enrich` attaches per-key results that are already aggregated to
  one row per key, so joins never multiply rows.
* :func:`outer_join_indicator`, :func:`key_sides` and :func:`semi_join` compare
  snapshots and key sets without collecting anything to the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_enrich(base: DataFrame, key: str, frames: Sequence[DataFrame]) -> DataFrame:
    """Attach each frame (one row per ``key``) to ``base``, keeping unmatched base rows."""
    out = base
    for frame in frames:
        out = out.join(frame, key, "left")
    return out


def outer_join_indicator(
    new: DataFrame, old: DataFrame, key: str, suffix: str = "_old", side_col: str = "merge_side"
) -> DataFrame:
    """Full outer join on ``key``; old columns get ``suffix``; rows are tagged by side.

    ``side_col`` is ``both``, ``left_only`` (only in ``new``) or ``right_only``
    (only in ``old``).
    """
    old_renamed = old.select(
        F.col(key), *[F.col(c).alias(c + suffix) for c in old.columns if c != key], F.lit(True).alias("_in_old")
    )
    new_marked = new.withColumn("_in_new", F.lit(True))
    joined = new_marked.join(old_renamed, key, "full_outer")
    side = (
        F.when(F.col("_in_new") & F.col("_in_old"), F.lit("both"))
        .when(F.col("_in_new"), F.lit("left_only"))
        .otherwise(F.lit("right_only"))
    )
    return joined.withColumn(side_col, side).drop("_in_new", "_in_old")


def key_sides(new_keys: DataFrame, old_keys: DataFrame, key: str, side_col: str = "side") -> DataFrame:
    """Keys found on one side only: ``new`` when only in ``new_keys``, ``deleted`` when only in ``old_keys``."""
    n = new_keys.select(key).distinct()
    o = old_keys.select(key).distinct()
    added = n.join(o, key, "left_anti").withColumn(side_col, F.lit("new"))
    deleted = o.join(n, key, "left_anti").withColumn(side_col, F.lit("deleted"))
    return added.unionByName(deleted)


def semi_join(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``keys``, each once however often the key repeats.

    Adaptive execution splits the partitions of keys that hold very many rows.
    """
    return df.join(keys.select(key), key, "left_semi").select(df.columns)
