"""Daily merges that are held when their snapshot has lost too many keys.

A merge closes every active version that its snapshot lacks. If an extract breaks, that
would close much of a history, so the missing keys are counted first.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.history_store import HistoryStore

MOST_MISSING = 0.2  # share of the active versions that a snapshot may lack


@dataclass(frozen=True)
class GuardedRun:
    """What became of one run; a held one leaves the history as it was."""

    run_time: dt.datetime
    active_before: int
    missing_users: int
    merged: bool
    active_after: int


def guarded_merge(store: HistoryStore, snapshot: DataFrame, run_ts: dt.datetime, most_missing: float = MOST_MISSING) -> GuardedRun:
    """Merge a snapshot unless it lacks more than ``most_missing`` of the active versions.

    Exactly that share still merges. An empty snapshot is held unless nothing is active.
    A run time that the history holds already is not applied again.
    """
    key = store.spec.natural_key
    active = store.active([key])
    present = snapshot.select(key).distinct().withColumn("_present", F.lit(True))
    before, missing = active.join(present, key, "left").agg(F.count(F.lit(1)), F.count_if(F.col("_present").isNull())).first()
    merged = missing <= most_missing * before and (missing < before or not before) and store.merge(snapshot, run_ts)
    return GuardedRun(run_ts, before, missing, merged, store.active([key]).count() if merged else before)
