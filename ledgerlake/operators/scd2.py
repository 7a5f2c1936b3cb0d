"""Type 2 slowly changing dimensions as pure DataFrame functions.

A history holds versions of each natural key: a surrogate key, the business
columns and ``[effective_start_date, effective_end_date)`` with an
``is_active`` flag. Merging a full snapshot at a run time:

=================  ===========  ==========================================
key in snapshot    active row   result
=================  ===========  ==========================================
yes                no           open a version
yes                yes, differ  close the active version, open a new one
yes                yes, equal   leave the row, its key and start alone
no                 yes          close the version, open nothing
=================  ===========  ==========================================

Values are compared at the stored types and null-safely, so two nulls are
equal and a sum that rounds to the stored value is unchanged.
:func:`merge_snapshot` does the whole merge as one full outer join on the
natural key followed by one ``explode`` that emits each joined row's kept,
closed and opened versions, so the join runs once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.scalars import any_column_changed, run_clock
from ledgerlake.schemas import HistorySpec


def conform_snapshot(snapshot: DataFrame, spec: HistorySpec) -> DataFrame:
    """The snapshot's business columns cast to the stored types, in stored order."""
    return snapshot.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.business.fields])


def stamp_open(snapshot: DataFrame, run_ts) -> DataFrame:
    """Mark every row as a new open version starting at ``run_ts``."""
    return snapshot.withColumns(
        {
            "effective_start_date": run_clock(run_ts),
            "effective_end_date": F.lit(None).cast("timestamp_ntz"),
            "is_active": F.lit(True),
        }
    )


def current_versions(history: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Active rows of a history, optionally only ``columns``."""
    active = history.where(F.col("is_active"))
    return active.select(*columns) if columns else active


def validated_keys(snapshot: DataFrame, key: str) -> DataFrame:
    """The snapshot, failing the job on a null or repeated natural key.

    The check is a count over a window partitioned by the key, which the
    following join on the same key reuses without another shuffle.
    """
    holders = F.count(F.lit(1)).over(Window.partitionBy(key))
    bad = F.col(key).isNull() | (holders > 1)
    message = F.concat(F.lit(f"snapshot has a null or repeated {key}: "), F.coalesce(F.col(key).cast("string"), F.lit("null")))
    return snapshot.withColumn("_bad", F.when(bad, F.raise_error(message)).otherwise(F.lit(False))).where(~F.col("_bad")).drop("_bad")


def _diff_join(snapshot: DataFrame, active: DataFrame, spec: HistorySpec) -> DataFrame:
    key = spec.natural_key
    new = validated_keys(conform_snapshot(snapshot, spec), key).select(
        F.col(key), *[F.col(c).alias(f"_new_{c}") for c in spec.tracked], F.lit(True).alias("_in_new")
    )
    old = active.select(
        F.col(key),
        F.col(spec.surrogate_key).alias("_old_sk"),
        F.col("effective_start_date").alias("_old_start"),
        *[F.col(c).alias(f"_old_{c}") for c in spec.tracked],
        F.lit(True).alias("_in_old"),
    )
    joined = new.join(old, key, "full_outer")
    changed = any_column_changed(
        [F.col(f"_new_{c}") for c in spec.tracked], [F.col(f"_old_{c}") for c in spec.tracked]
    )
    change = (
        F.when(F.col("_in_new").isNull(), F.lit("delete"))
        .when(F.col("_in_old").isNull(), F.lit("insert"))
        .when(changed, F.lit("update"))
    )
    return joined.withColumn("change_type", change)


def snapshot_diff(snapshot: DataFrame, active: DataFrame, spec: HistorySpec) -> DataFrame:
    """Keys needing work: ``change_type`` is ``insert``, ``update`` or ``delete``."""
    joined = _diff_join(snapshot, active, spec)
    return joined.where(F.col("change_type").isNotNull()).select(spec.natural_key, "change_type")


def expire_versions(history: DataFrame, surrogate_keys: DataFrame, sk_col: str, end_ts) -> DataFrame:
    """Close the active versions whose surrogate key is listed; all else unchanged."""
    keys = surrogate_keys.select(F.col(surrogate_keys.columns[0]).alias("_close")).distinct()
    marked = history.join(keys, F.col(sk_col) == F.col("_close"), "left")
    closing = F.col("_close").isNotNull() & F.col("is_active")
    return marked.select(
        *[
            F.when(closing, run_clock(end_ts)).otherwise(F.col(c)).alias(c)
            if c == "effective_end_date"
            else F.when(closing, F.lit(False)).otherwise(F.col(c)).alias(c)
            if c == "is_active"
            else F.col(c)
            for c in history.columns
        ]
    )


def surrogate_key_column(start_above: Column) -> Column:
    """Unique surrogate keys above ``start_above``, assigned inside each task.

    ``monotonically_increasing_id`` is unique across the tasks of one write, so
    no key repeats and none reaches back to ``start_above``; keys are not dense.
    """
    return F.coalesce(start_above, F.lit(0).cast("bigint")) + F.lit(1) + F.monotonically_increasing_id()


def merge_snapshot(
    snapshot: DataFrame, active: DataFrame, spec: HistorySpec, run_ts, last_surrogate_key: Column
) -> DataFrame:
    """The rows a run writes: the new active set plus the versions this run closes.

    ``active`` is the history's active rows before the run; ``last_surrogate_key``
    the greatest surrogate key ever used (a scalar column). Closed versions
    from earlier runs are untouched and not part of the result.
    """
    key = spec.natural_key
    ts = run_clock(run_ts)
    joined = _diff_join(snapshot, active, spec)
    change = F.col("change_type")
    unchanged = F.col("_in_new").isNotNull() & F.col("_in_old").isNotNull() & change.isNull()

    def version(kind: str, sk: Column, start: Column, end: Column, active_flag: bool, prefix: str) -> Column:
        return F.struct(
            F.lit(kind).alias("_kind"),
            sk.alias(spec.surrogate_key),
            F.col(key).alias(key),
            *[F.col(f"{prefix}{c}").alias(c) for c in spec.tracked],
            start.alias("effective_start_date"),
            end.alias("effective_end_date"),
            F.lit(active_flag).alias("is_active"),
        )

    no_time = F.lit(None).cast("timestamp_ntz")
    no_key = F.lit(None).cast("bigint")
    kept = F.when(unchanged, version("kept", F.col("_old_sk"), F.col("_old_start"), no_time, True, "_old_"))
    closed = F.when(
        change.isin("update", "delete"), version("closed", F.col("_old_sk"), F.col("_old_start"), ts, False, "_old_")
    )
    opened = F.when(change.isin("insert", "update"), version("opened", no_key, ts, no_time, True, "_new_"))
    rows = joined.select(F.explode(F.array(kept, closed, opened)).alias("_v")).where(F.col("_v").isNotNull())
    flat = rows.select("_v.*")
    new_sk = surrogate_key_column(last_surrogate_key)
    with_keys = flat.withColumn(
        spec.surrogate_key,
        F.when(F.col("_kind") == "opened", new_sk).otherwise(F.col(spec.surrogate_key)),
    )
    return with_keys.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])


def splice_snapshot(
    history: DataFrame, snapshot: DataFrame, spec: HistorySpec, run_ts, next_run_ts, last_surrogate_key: Column
) -> DataFrame:
    """The history as if ``snapshot`` had been merged at ``run_ts``, although later runs are already in it.

    ``next_run_ts`` is the first of those later runs. Only versions that are valid at
    ``run_ts`` or start at ``next_run_ts`` can change:

    ==============================  ====================================================
    version valid at ``run_ts``     equal to the snapshot: stays; else ends at ``run_ts``,
                                    and if it was still valid at the next run, a new
                                    version takes it up from there
    row of the snapshot             opens a version that ends at the next run, unless the
                                    version that starts there is equal and now starts here
    ==============================  ====================================================

    Versions whose key and start were there before keep their surrogate key; the others
    get new ones above ``last_surrogate_key``.
    """
    key, late, following = spec.natural_key, run_clock(run_ts), run_clock(next_run_ts)
    start, end = F.col("effective_start_date"), F.col("effective_end_date")
    valid = (start < late) & (end.isNull() | (end > late))
    touched = valid | (start == following)

    def marked(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col(key), F.struct(*[c for c in spec.schema.names if c in df.columns]).alias(name))

    new = marked(validated_keys(conform_snapshot(snapshot, spec), key), "_new")
    joined = new.join(marked(history.where(valid), "_old"), key, "full_outer").join(marked(history.where(start == following), "_next"), key, "full_outer")

    def equal(a: str, b: str) -> Column:
        same = ~any_column_changed([F.col(f"{a}.{c}") for c in spec.tracked], [F.col(f"{b}.{c}") for c in spec.tracked])
        return F.col(a).isNotNull() & F.col(b).isNotNull() & same

    def version(of: str, **changes: Column) -> Column:
        return F.struct(*[(changes[f.name] if f.name in changes else F.col(f"{of}.{f.name}")).cast(f.dataType).alias(f.name) for f in spec.schema.fields])

    no_key, closed = F.lit(None), F.lit(False)
    stays, taken = equal("_old", "_new"), equal("_new", "_next") & ~equal("_old", "_new")
    went_on = F.col("_old").isNotNull() & (F.col("_old.effective_end_date").isNull() | (F.col("_old.effective_end_date") > following))
    opened = F.when(taken, version("_next", **{spec.surrogate_key: no_key, "effective_start_date": late})).otherwise(
        version("_new", **{spec.surrogate_key: no_key, "effective_start_date": late, "effective_end_date": following, "is_active": closed})
    )
    rows = F.array(
        F.when(stays, F.col("_old")).when(F.col("_old").isNotNull(), version("_old", effective_end_date=late, is_active=closed)),
        F.when(~stays & F.col("_new").isNotNull(), opened),
        F.when(~stays & went_on, version("_old", **{spec.surrogate_key: no_key, "effective_start_date": following})),
        F.when(~taken, F.col("_next")),
    )
    changed = joined.select(F.explode(rows).alias("_v")).where("_v is not null").select("_v.*")
    keyed = changed.withColumn(spec.surrogate_key, F.coalesce(spec.surrogate_key, surrogate_key_column(last_surrogate_key)))
    return history.where(~touched).select(*spec.schema.names).unionByName(keyed)


def versions_at(history: DataFrame, moment) -> DataFrame:
    """The version of each key valid at ``moment``: start inclusive, end exclusive."""
    t = run_clock(moment)
    return history.where(
        (F.col("effective_start_date") <= t)
        & (F.col("effective_end_date").isNull() | (F.col("effective_end_date") > t))
    )


def audit_history(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Broken invariants of a stored history as (check_name, key, row_count).

    ``many_active``: more than one active version of a key. ``overlap``: versions
    of a key whose half-open intervals intersect (row_count = versions
    involved). ``bad_flag``: active with an end time, closed without one, or an
    end not after the start. ``repeated_sk``: a surrogate key on several rows,
    reported under its smallest natural key. A correct history gives no row.
    Every check is an aggregate or a window over one key's versions.
    """
    key, sk = spec.natural_key, spec.surrogate_key
    start, end = F.col("effective_start_date"), F.col("effective_end_date")
    far_future = F.lit("9999-12-31 23:59:59").cast("timestamp_ntz")
    by_start = Window.partitionBy(key).orderBy(start.asc_nulls_first(), F.col(sk))
    earlier = by_start.rowsBetween(Window.unboundedPreceding, -1)
    ordered = history.select(
        key,
        start.alias("_start"),
        F.coalesce(end, far_future).alias("_end"),
        F.max(F.coalesce(end, far_future)).over(earlier).alias("_prev_end"),
        F.lead(start).over(by_start).alias("_next_start"),
    )
    overlapping = (F.col("_prev_end").isNotNull() & (F.col("_start") < F.col("_prev_end"))) | (
        F.col("_next_start").isNotNull() & (F.col("_next_start") < F.col("_end"))
    )
    overlap = (
        ordered.where(overlapping)
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit("overlap").alias("check_name"), key, "row_count")
    )
    many_active = (
        history.groupBy(key)
        .agg(F.count_if(F.col("is_active")).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(F.lit("many_active").alias("check_name"), key, "row_count")
    )
    bad = (
        (F.col("is_active") & end.isNotNull())
        | (~F.col("is_active") & end.isNull())
        | F.col("is_active").isNull()
        | (end.isNotNull() & (end <= start))
    )
    bad_flag = (
        history.where(bad)
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit("bad_flag").alias("check_name"), key, "row_count")
    )
    repeated_sk = (
        history.groupBy(sk)
        .agg(F.min(key).alias(key), F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(F.lit("repeated_sk").alias("check_name"), key, "row_count")
    )
    return many_active.unionByName(overlap).unionByName(bad_flag).unionByName(repeated_sk)


def run_changes(history: DataFrame, run_times: Sequence) -> DataFrame:
    """Per run time of a history: versions opened, closed, active after it and kept.

    Each version is an event +1 at its start and -1 at its end. Events are
    summed per run time (one small row per run) and a running sum over the run
    times gives the active count after each run; ``kept`` = active - opened.
    ``run_times`` lists all runs: one that changed nothing leaves no trace in a history
    and shows zero versions opened and closed.
    The window without partitions runs over these per-run rows only.
    """
    starts = history.select(F.col("effective_start_date").alias("run_time"), F.lit(1).alias("_open"), F.lit(0).alias("_close"))
    ends = history.where(F.col("effective_end_date").isNotNull()).select(
        F.col("effective_end_date").alias("run_time"), F.lit(0).alias("_open"), F.lit(1).alias("_close")
    )
    runs = history.sparkSession.createDataFrame([(t, 0, 0) for t in run_times], "run_time timestamp_ntz, _open int, _close int")
    per_run = starts.unionByName(ends).unionByName(runs).groupBy("run_time").agg(
        F.sum("_open").cast("bigint").alias("opened"), F.sum("_close").cast("bigint").alias("closed")
    )
    so_far = Window.orderBy("run_time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    active = F.sum(F.col("opened") - F.col("closed")).over(so_far)
    return per_run.select(
        "run_time", "opened", "closed", active.cast("bigint").alias("active_after"),
        (active - F.col("opened")).cast("bigint").alias("kept"),
    )


def versions_from_snapshots(
    snapshots: DataFrame, spec: HistorySpec, run_times: Sequence, period: str = "period"
) -> DataFrame:
    """The history that merging snapshots 1..P in order would leave, in one job.

    ``snapshots`` holds each period's full snapshot with a ``period`` column
    (1-based, matching ``run_times``), or only the rows of the periods where a
    key's state may change; a key, once present, must stay present in every
    later period, as it does when facts only accumulate. A key's
    versions are the runs of equal consecutive states (compared null-safely at
    the stored types): each opens at the run time of its first period and
    closes at the run time where the state next changes, or stays active.
    Every window covers one key's rows, at most P of them. Surrogate keys are
    left null for the writer to assign.
    """
    key = spec.natural_key
    states = snapshots.select(
        F.col(period).cast("int").alias(period),
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.business.fields],
    )
    holders = F.count(F.lit(1)).over(Window.partitionBy(period, key))
    bad = F.col(key).isNull() | (holders > 1)
    message = F.concat(F.lit(f"snapshot has a null or repeated {key}: "), F.coalesce(F.col(key).cast("string"), F.lit("null")))
    checked = states.withColumn("_bad", F.when(bad, F.raise_error(message)).otherwise(F.lit(False))).where(~F.col("_bad")).drop("_bad")
    by_period = Window.partitionBy(key).orderBy(period)
    changed = F.lag(period).over(by_period).isNull() | any_column_changed(
        [F.col(c) for c in spec.tracked], [F.lag(c).over(by_period) for c in spec.tracked]
    )
    starts = checked.withColumn("_start", changed).where(F.col("_start")).drop("_start")
    next_start = F.lead(period).over(by_period)
    bounded = starts.withColumn("_next", next_start)

    def run_time_of(col: Column) -> Column:
        out = None
        for i, ts in enumerate(run_times, start=1):
            out = F.when(col == i, run_clock(ts)) if out is None else out.when(col == i, run_clock(ts))
        return out

    return bounded.select(
        F.col(period).alias("_start_period"),
        F.lit(None).cast("bigint").alias(spec.surrogate_key),
        *spec.business.names,
        run_time_of(F.col(period)).alias("effective_start_date"),
        run_time_of(F.col("_next")).alias("effective_end_date"),
        F.col("_next").isNull().alias("is_active"),
    )
