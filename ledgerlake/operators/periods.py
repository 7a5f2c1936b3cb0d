"""Many point-in-time snapshots in one pass.

A snapshot "as of cutoff c" aggregates the facts whose time is before c. For a
sorted list of cutoffs c_1 < ... < c_P, a fact counts in every snapshot from
the first cutoff after its time onwards. So facts are aggregated once per key
and *first period*, running aggregates over at most P rows per key give each
key's state at the periods where it changed, and :func:`carry_forward` repeats
a state for the periods until the next change. The work is one pass over the
facts plus (keys x periods) small rows, instead of one pass per snapshot.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_period(time: Column, cutoffs: Sequence[dt.datetime | None]) -> Column:
    """1-based index of the first cutoff after ``time``; null when no cutoff is after it.

    A cutoff of ``None`` (last in the list) stands for "all facts".
    """
    out = None
    for i, cutoff in enumerate(cutoffs, start=1):
        condition = F.lit(True) if cutoff is None else time < F.lit(cutoff).cast("timestamp_ntz")
        out = F.when(condition, F.lit(i)) if out is None else out.when(condition, F.lit(i))
    return out


def in_periods(df: DataFrame, time: str, cutoffs: Sequence[dt.datetime | None]) -> DataFrame:
    """Rows that count in some snapshot, with the ``period`` from which they do.

    They are chosen by the last cutoff alone. A filter on ``period`` would move below the
    column ``time`` and work it out anew, from text, for each cutoff.
    """
    if cutoffs[-1] is not None:
        df = df.where(F.col(time) < F.lit(cutoffs[-1]).cast("timestamp_ntz"))
    return df.withColumn("period", first_period(F.col(time), cutoffs))


def running(keys: Sequence[str], period: str = "period"):
    """Window over one key's rows, period by period, from the first up to the current."""
    return Window.partitionBy(*keys).orderBy(period).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def carry_forward(states: DataFrame, keys: Sequence[str], periods: int, period: str = "period") -> DataFrame:
    """Repeat each key's state for every period until its next change (or the last period)."""
    following = F.lead(period).over(Window.partitionBy(*keys).orderBy(period))
    bounded = states.withColumn("_until", F.coalesce(following - F.lit(1), F.lit(periods)))
    return bounded.withColumn(period, F.explode(F.sequence(F.col(period), F.col("_until")))).drop("_until")


def every_period(df: DataFrame, periods: int, period: str = "period") -> DataFrame:
    """Each row of ``df`` once per period 1..``periods``."""
    return df.withColumn(period, F.explode(F.sequence(F.lit(1), F.lit(periods))))
