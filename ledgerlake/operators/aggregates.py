"""Per-key aggregates of the commerce facts.

All of them are ``groupBy(...).agg(...)`` with a map-side partial aggregation,
so a key that holds a large share of all rows (a wholesale account) is reduced
inside each input task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.scalars import elapsed_days, ntz_epoch_micros

ONE_PERCENT = Decimal("0.01")


def time_then_id(time: str, tie_id: str) -> Column:
    """A ``DECIMAL(38,0)`` that orders rows by time, then by falling id.

    ``max`` over it is a fixed-width hash aggregate, where one over a struct sorts its
    input first.
    """
    falling = F.lit(Decimal(2**63 - 1)) - F.col(tie_id).cast("decimal(19,0)")
    return (ntz_epoch_micros(time).cast("decimal(18,0)") * F.lit(Decimal(10**19)) + falling).cast("decimal(38,0)")


def latest_by(df: DataFrame, keys: Sequence[str], order: str, tie_id: str, label: str, extra: Sequence[Column] = ()) -> DataFrame:
    """The latest row of each group of ``keys``, reduced per label: ``keys, label, _latest, _time`` and ``extra``.

    One row is left per group and ``label`` value; :func:`best_label` picks among those.
    """
    return df.groupBy(*keys, label).agg(F.max(time_then_id(order, tie_id)).alias("_latest"), F.max(order).alias("_time"), *extra)


def best_label(label: str) -> Column:
    """An aggregate over rows of :func:`latest_by`: the struct whose ``_time`` and ``_label`` are those of the latest row."""
    return F.max(F.struct("_latest", F.col(label).alias("_label"), "_time"))


def group_min_max(df: DataFrame, key: str, time: str, first: str, last: str) -> DataFrame:
    """Earliest and latest ``time`` per ``key``."""
    return df.groupBy(key).agg(F.min(time).alias(first), F.max(time).alias(last))


def group_count_sum(df: DataFrame, key: str, amount: str, count_out: str, sum_out: str) -> DataFrame:
    """Row count (repeats counted) and exact sum of ``amount`` per ``key``."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias(count_out), F.sum(amount).cast("decimal(18,3)").alias(sum_out)
    )


def membership_days(
    purchases: DataFrame,
    types: Sequence[str],
    key: str = "user_id",
    type_col: str = "membership_type",
    start: str = "purchase_date",
    end: str = "expiry_date",
) -> list[Column]:
    """Aggregates summing floored elapsed days per named type, 0 when none.

    Other types add nothing; overlapping terms count twice.
    """
    days = elapsed_days(start, end)
    return [
        F.coalesce(F.sum(F.when(F.col(type_col) == F.lit(t), days)), F.lit(0).cast("bigint"))
        .cast("bigint")
        .alias(f"{t.lower()}_membership_duration_days")
        for t in types
    ]


def pivot_sum(purchases: DataFrame, types: Sequence[str], key: str = "user_id") -> DataFrame:
    """One row per ``key`` with one summed-duration column per named type.

    The type list is given, so the pivot is a single conditional aggregation
    with no extra pass to discover the values.
    """
    return purchases.groupBy(key).agg(*membership_days(purchases, types, key))


def first_row(df: DataFrame, order: str) -> DataFrame:
    """The row with the smallest ``order``; no row when ``df`` is empty."""
    return df.orderBy(F.asc(order)).limit(1)


def first_row_value(df: DataFrame, order: str, value: str) -> Column:
    """``value`` of the row with the smallest ``order``, as a scalar subquery column."""
    return df.select(F.min_by(value, order)).scalar()


def money_times_rate(amount: Column, rate_percent: Column) -> Column:
    """``amount * rate / 100`` exactly, rounded half up to 3 decimals.

    ``amount`` is narrowed to ``DECIMAL(18,3)`` and the rate to ``DECIMAL(9,4)``
    first, so the product is exact and only one rounding happens.
    """
    exact = amount.cast("decimal(18,3)") * rate_percent.cast("decimal(9,4)") * F.lit(ONE_PERCENT)
    return F.round(exact, 3).cast("decimal(18,3)")


def rate_weighted_sum(df: DataFrame, key: str, amount: str, rate: Column, out: str) -> DataFrame:
    """Per ``key``, the sum of ``amount * rate / 100`` rounded half up once per key."""
    return df.groupBy(key).agg(F.sum(amount).alias("_total")).select(
        key, money_times_rate(F.col("_total"), rate).alias(out)
    )
