"""Effective-dated history: numbering, latest row and latest-two pairs per entity.

An entity's history is a set of rows with no end date; the current row is the
one with the greatest effective date (a future date counts), ties going to the
greater value. Rows with a null entity key form one group of their own.

Selections of the latest one or two rows are planned so that a single key
holding a large share of all rows costs no extra: the latest row is a packed
``max`` (hash aggregate with a map-side partial step) and the latest two rows
use a ``row_number() <= 2`` filter, which Spark plans as a partial
``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.scalars import (
    latest_date_then_int_key,
    percent_change,
    unpack_date,
    unpack_int,
)


def newest_first(key: str, date: str, value: str):
    """Window of one entity's rows, newest date first, greater value first on ties."""
    return Window.partitionBy(key).orderBy(F.desc(date), F.desc(value))


def history_row_number(
    df: DataFrame, key: str = "employee_id", date: str = "effective_date", value: str = "salary", rank_col: str = "rank"
) -> DataFrame:
    """Number each entity's rows 1..n, newest first; tied rows get distinct numbers.

    A row's number is the count of its entity's rows with newer dates plus its place
    among the rows of its own date. The counts take one small row per entity and date,
    and the places one group per entity and date, so an entity with very many rows (the
    null group, for one) is never sorted in one task.
    """
    per_date = df.groupBy(F.col(key).alias("_key"), F.col(date).alias("_date")).agg(F.count("*").alias("_rows"))
    newer = Window.partitionBy("_key").orderBy(F.desc("_date")).rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_date.select("_key", "_date", F.coalesce(F.sum("_rows").over(newer), F.lit(0)).alias("_newer"))
    same = F.col(key).eqNullSafe(F.col("_key")) & F.col(date).eqNullSafe(F.col("_date"))
    place = F.row_number().over(Window.partitionBy("_key", "_date").orderBy(F.desc(value)))
    return df.join(earlier, same).withColumn(rank_col, (F.col("_newer") + place).cast("int")).drop("_key", "_date", "_newer")


def nth_latest(
    df: DataFrame, n: int, key: str = "employee_id", date: str = "effective_date", value: str = "salary"
) -> DataFrame:
    """Each entity's ``n``-th newest row; entities with fewer rows give none.

    The ``rank <= n`` filter plans as a partial ``WindowGroupLimit`` before the
    shuffle, so at most ``n`` rows per group leave each input task.
    """
    ranked = df.withColumn("_rank", F.row_number().over(newest_first(key, date, value)))
    return ranked.where(F.col("_rank") <= n).where(F.col("_rank") == n).drop("_rank")


def latest_per_key(
    df: DataFrame, key: str = "employee_id", date: str = "effective_date", value: str = "salary"
) -> DataFrame:
    """One newest row per entity: ``key``, ``value``, ``date`` of the current row.

    ``date`` must be a ``DATE`` and ``value`` an ``INT``; they are packed into one
    ``BIGINT`` so the selection is a single hash aggregate.
    """
    packed = df.groupBy(key).agg(F.max(latest_date_then_int_key(date, value)).alias("_latest"))
    return packed.select(
        F.col(key),
        unpack_int("_latest").alias(value),
        unpack_date("_latest").alias(date),
    )


def latest_two(
    df: DataFrame, key: str = "employee_id", date: str = "effective_date", value: str = "salary"
) -> DataFrame:
    """Pair each entity's newest row with the one before it.

    Columns: ``key``, ``current_<value>``, ``current_date``, ``previous_<value>``,
    ``previous_date``. Entities with a single row drop out; null keys are ignored.
    """
    ranked = df.where(F.col(key).isNotNull()).withColumn("_rank", F.row_number().over(newest_first(key, date, value)))
    top = ranked.where(F.col("_rank") <= 2)

    def pick(rank: int, col: str) -> F.Column:
        return F.max(F.when(F.col("_rank") == rank, F.col(col)))

    pairs = top.groupBy(key).agg(
        pick(1, value).alias(f"current_{value}"),
        pick(1, date).alias("current_date"),
        pick(2, value).alias(f"previous_{value}"),
        pick(2, date).alias("previous_date"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return pairs.where(F.col("_rows") == 2).drop("_rows")


def change_pct(pairs: DataFrame, value: str = "salary", out: str = "pct") -> DataFrame:
    """Add the unrounded percentage change from previous to current value."""
    return pairs.withColumn(out, percent_change(f"current_{value}", f"previous_{value}"))
