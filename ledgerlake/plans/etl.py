"""The daily commerce job and its type 2 histories.

``daily_etl`` cleans the five sources, builds the user profile and the
transaction summary, merges each into its history (one write per table and
run) and exports the day's reports from the stored active rows. A rerun of a
day that stopped between the two history commits skips the table already
committed for that run time and completes the other, so the result equals one
uninterrupted run.

``replay_history`` rebuilds a history from period-end snapshots in order, one
merge per period, which is also how two-run histories are produced.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.scd2 import (
    current_versions,
    expire_versions,
    run_changes,
    stamp_open,
    versions_from_snapshots,
)
from ledgerlake.plans.commerce import (
    TRANSACTION_SUMMARY_SQL,
    build_profile_changes,
    build_summary_changes,
    build_summary_snapshots,
    build_transaction_summary,
    build_user_profile,
    clean_sources,
    facts_before,
)
from ledgerlake.schemas import (
    TRANSACTION_SUMMARY,
    TRANSACTION_SUMMARY_HISTORY,
    USER_PROFILE,
    USER_PROFILING_HISTORY,
    HistorySpec,
)
from ledgerlake.session import new_workspace
from ledgerlake.sources.delimited import publish_csv
from ledgerlake.sources.folders import publish
from ledgerlake.sources.history_store import HistoryStore
from ledgerlake.sources.store import ensure_table as create_if_missing
from ledgerlake.sources.store import new_database, replace_table

# Cutoff and run time of the two daily runs kept by the history queries.
MID_YEAR_CUTOFF = dt.datetime(2024, 7, 1)
FIRST_RUN = dt.datetime(2025, 1, 1)
SECOND_RUN = dt.datetime(2025, 1, 2)
REPORT_DATE = dt.date(2025, 1, 2)

Snapshot = Callable[[dict[str, DataFrame]], DataFrame]


def profile_snapshot(tables: dict[str, DataFrame]) -> DataFrame:
    return build_user_profile(
        tables["users"], tables["transactions"], tables["membership_purchases"], tables["user_activity"]
    )


def summary_snapshot(tables: dict[str, DataFrame]) -> DataFrame:
    return build_transaction_summary(tables["transactions"], tables["membership_purchases"], tables["mdr_data"])


@dataclass(frozen=True)
class HistoryJob:
    """A history table, how its snapshot is built, and where it lives under a root."""

    spec: HistorySpec
    snapshot: Snapshot

    def store(self, spark: SparkSession, history_root: str) -> HistoryStore:
        return HistoryStore(spark, f"{history_root}/{self.spec.name}", self.spec)


PROFILE_JOB = HistoryJob(USER_PROFILING_HISTORY, profile_snapshot)
SUMMARY_JOB = HistoryJob(TRANSACTION_SUMMARY_HISTORY, summary_snapshot)


def replay_history(
    job: HistoryJob,
    tables: dict[str, DataFrame],
    store: HistoryStore,
    runs: Sequence[tuple[dt.datetime | None, dt.datetime]],
) -> DataFrame:
    """Merge one snapshot per (cutoff, run time), in order, and return the history.

    Each snapshot is built from facts before its cutoff (all facts for
    ``None``). Runs already committed are skipped.
    """
    for cutoff, run_ts in runs:
        store.merge(job.snapshot(facts_before(tables, cutoff)), run_ts)
    return store.read()


def replay_period_snapshots(
    store: HistoryStore, snapshots: DataFrame, run_times: Sequence[dt.datetime], staging: str
) -> DataFrame:
    """Merge each period's snapshot into ``store`` in period order; return the history.

    ``snapshots`` holds every period's rows with a ``period`` column (1-based,
    in the order of ``run_times``). It is written once, partitioned by period,
    which also cuts its lineage; each merge then reads one period's folder.
    """
    spark = snapshots.sparkSession
    path = f"{staging}/snapshots"
    snapshots.write.partitionBy("period").parquet(path)
    staged = spark.read.schema(snapshots.schema).parquet(path)
    for k, run_ts in enumerate(run_times, start=1):
        store.merge(staged.where(F.col("period") == k).drop("period"), run_ts)
    return store.read()


def replay_in_one_job(
    store: HistoryStore, snapshots: DataFrame, run_times: Sequence[dt.datetime], staging: str
) -> DataFrame:
    """Build the history that merging each period's snapshot in order would leave, in one job.

    For snapshots of accumulating facts (a key never leaves once present) the
    result equals :func:`replay_period_snapshots`, without one merge and one
    full write of the active set per period. ``snapshots`` may also hold only
    the periods where a key's state may change, since a key's state between
    two of its rows is the earlier row's.
    """
    versions = versions_from_snapshots(snapshots, store.spec, run_times)
    store.load_replayed(versions, run_times, f"{staging}/versions")
    return store.read()


def month_starts(first: dt.date, last: dt.date) -> list[dt.datetime]:
    """First instant of each month after ``first``'s month up to the one after ``last``'s."""
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(dt.datetime(y, m, 1))
    return out


def quarter_starts(first: dt.date, last: dt.date) -> list[dt.datetime]:
    """First instant of the quarter after each quarter from ``first`` to ``last``."""
    return [d for d in month_starts(first, last) if d.month in (1, 4, 7, 10)]


def transaction_summary_history(
    spark: SparkSession, root: str, history_root: str | None = None
) -> DataFrame:
    """The transaction summary kept as a type 2 history over two daily runs.

    Run 1 merges the summary of facts before mid-2024 at 2025-01-01; run 2 the
    summary of all facts at 2025-01-02.
    """
    history_root = history_root or new_workspace(spark, "history")
    c = clean_sources(spark, root)
    snapshots = build_summary_snapshots(
        c["transactions"], c["membership_purchases"], c["mdr_data"], [MID_YEAR_CUTOFF, None]
    )
    store = SUMMARY_JOB.store(spark, history_root)
    return replay_period_snapshots(store, snapshots, [FIRST_RUN, SECOND_RUN], f"{history_root}/staging")


def summary_history_replay(spark: SparkSession, root: str, history_root: str | None = None) -> DataFrame:
    """Rebuild the summary history from month-end snapshots of 2023 and 2024.

    Month m's snapshot covers transactions and purchases before the first
    instant of the next month, merged at that instant. All 24 snapshots come
    from one pass over the facts, and the history from one more job.
    """
    history_root = history_root or new_workspace(spark, "summary_replay")
    starts = month_starts(dt.date(2023, 1, 1), dt.date(2024, 12, 1))
    c = clean_sources(spark, root)
    changes = build_summary_changes(c["transactions"], c["membership_purchases"], c["mdr_data"], starts)
    store = SUMMARY_JOB.store(spark, history_root)
    return replay_in_one_job(store, changes, starts, f"{history_root}/staging")


def profile_history_replay(spark: SparkSession, root: str, history_root: str | None = None) -> DataFrame:
    """Rebuild the profile history from quarter-end snapshots of 2023 and 2024, over all users.

    All 8 snapshots come from one pass over the facts, and the history from
    one more job.
    """
    history_root = history_root or new_workspace(spark, "profile_replay")
    starts = quarter_starts(dt.date(2023, 1, 1), dt.date(2024, 12, 1))
    c = clean_sources(spark, root)
    changes = build_profile_changes(
        c["users"], c["transactions"], c["membership_purchases"], c["user_activity"], starts
    )
    store = PROFILE_JOB.store(spark, history_root)
    return replay_in_one_job(store, changes, starts, f"{history_root}/staging")


def history_backfill(
    spark: SparkSession, root: str, missed: dt.datetime = dt.datetime(2024, 1, 1), history_root: str | None = None
) -> DataFrame:
    """Put a missed quarter's snapshot into the replayed profile history, after the later runs.

    The history first holds the runs of :func:`profile_history_replay` but for the one at
    ``missed``. Afterwards it equals the full replay, apart from surrogate keys.
    """
    history_root = history_root or new_workspace(spark, "history_backfill")
    kept = [x for x in quarter_starts(dt.date(2023, 1, 1), dt.date(2024, 12, 1)) if x != missed]
    c = clean_sources(spark, root)
    changes = build_profile_changes(c["users"], c["transactions"], c["membership_purchases"], c["user_activity"], kept)
    store = PROFILE_JOB.store(spark, history_root)
    replay_in_one_job(store, changes, kept, f"{history_root}/staging")
    store.backfill(PROFILE_JOB.snapshot(facts_before(c, missed)), missed)
    return store.read()


# ---------------------------------------------------------------- reports


def export_report(
    history: DataFrame, business: list[str], report_root: str, report_date: dt.date, table: str, text: bool = False
) -> str:
    """Publish a history's active rows, business columns only, under the report date.

    The dataset lives at ``<report_root>/<date>/<table>``; a rerun replaces that
    dataset only, every other table and date stays as it was. With ``text`` it is
    comma-separated text with header lines, for people to open, at
    ``<report_root>/<date>/<table>_text``. Returns the path.
    """
    rows, name = current_versions(history, business), f"{report_date.isoformat()}/{table}"
    if text:
        return publish_csv(rows, report_root, f"{name}_text")
    return publish(rows.sparkSession, rows.write, "parquet", report_root, name)


def lapsed_members(active: DataFrame, report_date: dt.date) -> DataFrame:
    """Users whose latest membership expired before the report date and who bought nothing since.

    ``active`` holds the stored profile history's active versions. A transaction at the
    very moment of expiry counts as one since.
    """
    expiry, bought = F.col("last_membership_expiry_date"), F.col("last_transaction_date")
    lapsed = expiry < F.lit(report_date).cast("timestamp_ntz")
    return active.where(lapsed & (bought.isNull() | (bought < expiry))).select(
        "user_id", "name", "email", "phone", "last_membership", "last_membership_expiry_date", "last_transaction_date", "total_spent"
    )


def read_report(spark: SparkSession, report_root: str, report_date: dt.date, table: str) -> DataFrame:
    return spark.read.parquet(f"{report_root}/{report_date.isoformat()}/{table}")


# ---------------------------------------------------------------- the daily job


@dataclass(frozen=True)
class DailyRun:
    report_date: dt.date
    run_ts: dt.datetime
    history_root: str
    report_root: str


def publish_cleaned(tables: dict[str, DataFrame], target: str) -> dict[str, DataFrame]:
    """Store the cleaned sources in the database ``target`` and return them read back.

    Parsing and validation then run once per day, and both results are built
    from the stored tables, which also cuts the lineage back to the raw text.
    """
    out = {}
    for name, df in tables.items():
        replace_table(df, f"{target}.{name}")
        out[name] = df.sparkSession.table(f"{target}.{name}")
    return out


def daily_etl_run(
    spark: SparkSession, tables: dict[str, DataFrame], run: DailyRun, staging: str | None = None
) -> dict[str, bool]:
    """Build both snapshots, merge them into their histories and export both reports.

    With ``staging``, the cleaned sources are first stored in that database and both
    results read them; without it each result reads only the raw columns it
    needs, which avoids a full extra write of the sources. Returns, per
    history, whether this call applied the run (False when the run time was
    already committed for that table).
    """
    if staging:
        tables = publish_cleaned(tables, staging)
    applied = {}
    for job, business in ((PROFILE_JOB, USER_PROFILE.names), (SUMMARY_JOB, TRANSACTION_SUMMARY.names)):
        store = job.store(spark, run.history_root)
        applied[job.spec.name] = store.merge(job.snapshot(tables), run.run_ts)
    for job, business in ((PROFILE_JOB, USER_PROFILE.names), (SUMMARY_JOB, TRANSACTION_SUMMARY.names)):
        store = job.store(spark, run.history_root)
        export_report(store.active(), list(business), run.report_root, run.report_date, job.spec.name)
    return applied


def daily_etl(
    spark: SparkSession,
    root: str,
    report_date: dt.date = REPORT_DATE,
    run_ts: dt.datetime = SECOND_RUN,
    history_root: str | None = None,
    report_root: str | None = None,
) -> DataFrame:
    """The daily job over the full source tables; returns the profile report read back."""
    workspace = new_workspace(spark, "daily_etl")
    run = DailyRun(report_date, run_ts, history_root or f"{workspace}/history", report_root or f"{workspace}/reports")
    daily_etl_run(spark, clean_sources(spark, root), run)
    return read_report(spark, run.report_root, report_date, PROFILE_JOB.spec.name)


# ---------------------------------------------------------------- building blocks


def _summary_after_first_run(spark: SparkSession, root: str) -> HistoryStore:
    store = SUMMARY_JOB.store(spark, new_workspace(spark, "history"))
    replay_history(SUMMARY_JOB, clean_sources(spark, root), store, [(MID_YEAR_CUTOFF, FIRST_RUN)])
    return store


def scd2_stamp(spark: SparkSession, root: str, run_ts: dt.datetime = SECOND_RUN) -> DataFrame:
    """The full transaction summary stamped as new open versions at ``run_ts``."""
    return stamp_open(summary_snapshot(clean_sources(spark, root)), run_ts)


def scd2_initial_load(spark: SparkSession, root: str) -> DataFrame:
    """An empty summary history created, then the mid-2024 snapshot merged at 2025-01-01."""
    return _summary_after_first_run(spark, root).read()


def scd2_expire(spark: SparkSession, root: str, end_ts: dt.datetime = SECOND_RUN) -> DataFrame:
    """The first-run summary history with its active 'Premium' version closed at ``end_ts``."""
    history = _summary_after_first_run(spark, root).read()
    premium = history.where(F.col("is_active") & (F.col("membership_type") == "Premium")).select(
        "transaction_summary_sk"
    )
    return expire_versions(history, premium, "transaction_summary_sk", end_ts)


def scd2_apply(spark: SparkSession, root: str) -> DataFrame:
    """The two-run summary history, then the same snapshot again and an empty one."""
    tables = clean_sources(spark, root)
    store = SUMMARY_JOB.store(spark, new_workspace(spark, "history"))
    replay_history(SUMMARY_JOB, tables, store, [(MID_YEAR_CUTOFF, FIRST_RUN), (None, SECOND_RUN), (None, dt.datetime(2025, 1, 3))])
    store.merge(spark.createDataFrame([], TRANSACTION_SUMMARY), dt.datetime(2025, 1, 4))
    return store.read()


def ensure_table(spark: SparkSession, root: str) -> DataFrame:
    """Create-if-missing on a database that already holds the summary history.

    A missing name gets an empty table with the declared schema; an existing table is
    left untouched and read back.
    """
    database = new_database(spark, "ensure_table")
    create_if_missing(spark, f"{database}.created", TRANSACTION_SUMMARY_HISTORY.schema)
    replace_table(transaction_summary_history(spark, root), f"{database}.existing")
    return create_if_missing(spark, f"{database}.existing", TRANSACTION_SUMMARY_HISTORY.schema)


SCD2_STAMP_SQL = TRANSACTION_SUMMARY_SQL.replace(
    "FROM triples GROUP BY membership_type",
    ", TIMESTAMP '2025-01-02 00:00:00' AS effective_start_date,"
    " CAST(NULL AS TIMESTAMP) AS effective_end_date, TRUE AS is_active"
    " FROM triples GROUP BY membership_type",
)


def profile_changes_per_run(spark: SparkSession, root: str, history_root: str | None = None) -> DataFrame:
    """Opened, closed, active and kept user versions per run of the replayed profile history.

    The window runs over one small row per run time, so it stays tiny however
    large the history is.
    """
    starts = quarter_starts(dt.date(2023, 1, 1), dt.date(2024, 12, 1))
    return run_changes(profile_history_replay(spark, root, history_root), starts)
