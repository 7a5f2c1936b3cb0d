"""Storage of a type 2 history as one folder per committed run.

Parquet files cannot be updated in place, so each merge run makes exactly one
write, to its own folder, partitioned by ``is_active``::

    <history>/run=20250102T000000000000-1a2b3c4d/is_active=true/   new active set
    <history>/run=20250102T000000000000-1a2b3c4d/is_active=false/  versions closed by this run
    <history>/run=20250102T000000000000-1a2b3c4d/_SUCCESS

A run is committed once ``_SUCCESS`` exists; a run that died half-way is
invisible and a retry writes a fresh folder. The whole history is the closed
rows of every committed run plus the active rows of the last one, so closed
versions are written once and never rewritten. A run time equal to the last
committed one is skipped (a restart does not apply a day twice); an earlier
one is refused. One writer per history is assumed.

A replay, or a snapshot put in between earlier runs, writes the history anew::

    <history>/whole=20250102T000000000000-0001-5e6f7a8b/   every version up to that run

Folders of runs up to that time are then no longer read.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.operators.scd2 import current_versions, merge_snapshot, splice_snapshot
from ledgerlake.schemas import HistorySpec
from ledgerlake.sources.folders import folders_with

_STAMP = "%Y%m%dT%H%M%S%f"
_CREATED = "00000000T000000000000"


def _run_stamp(run_ts: dt.datetime) -> str:
    return run_ts.strftime(_STAMP).rjust(len(_CREATED), "0")


class Run(NamedTuple):
    """A committed folder; of one time, the creation comes first and rewritten histories last."""

    stamp: str
    whole: str  # the number of a rewritten history, else empty
    name: str


class RunTimeError(ValueError):
    """A merge was asked to run at a time earlier than the last committed run."""


class HistoryStore:
    """A type 2 history kept under ``path`` for the table described by ``spec``."""

    def __init__(self, spark: SparkSession, path: str, spec: HistorySpec):
        self.spark = spark
        self.path = path.rstrip("/")
        self.spec = spec

    # ------------------------------------------------------------ runs

    def runs(self) -> list[Run]:
        """The committed folders that make up the history, in order of time."""
        found = []
        for name in folders_with(self.spark, f"{self.path}/*=*/_SUCCESS"):
            kind, _, rest = name.partition("=")
            parts = rest.split("-")
            found.append(Run(parts[0], parts[1] if kind == "whole" else "", name))
        live: list[Run] = []
        for run in sorted(found):
            if run.whole:
                live = []
            elif live and live[-1].stamp == run.stamp:
                continue
            live.append(run)
        return live

    def exists(self) -> bool:
        return bool(self.runs())

    def last_run_stamp(self) -> str | None:
        merged = [run.stamp for run in self.runs() if run.stamp != _CREATED]
        return merged[-1] if merged else None

    def run_times(self) -> list[dt.datetime]:
        """The times of all runs in the history, also of those that changed nothing."""
        times = []
        for run in self.runs():
            if run.whole:
                times += [x.run_time for x in self.spark.read.parquet(f"{self.path}/_times/{run.name}").collect()]
            elif run.stamp != _CREATED:
                times.append(dt.datetime.strptime(run.stamp, _STAMP))
        return sorted(times)

    def _write_run(self, rows: DataFrame, name: str) -> str:
        folder = f"{self.path}/{name}-{uuid.uuid4().hex[:8]}"
        rows.write.mode("errorifexists").partitionBy("is_active").parquet(folder)
        return folder

    def _write_whole(self, rows: DataFrame, run_times: Sequence[dt.datetime]) -> str:
        """Commit a rewritten history; its run times are noted first, as nothing else tells them."""
        earlier = max((int(run.whole) for run in self.runs() if run.whole), default=0)
        name = f"whole={_run_stamp(max(run_times))}-{earlier + 1:04d}-{uuid.uuid4().hex[:8]}"
        times = self.spark.createDataFrame([(x,) for x in run_times], "run_time timestamp_ntz")
        times.write.parquet(f"{self.path}/_times/{name}")
        rows.write.mode("errorifexists").partitionBy("is_active").parquet(f"{self.path}/{name}")
        return f"{self.path}/{name}"

    def greatest_key(self) -> int:
        """The greatest surrogate key ever used.

        Each merge notes it next to its run, so only the last note is read. Where a run
        has none, because it stopped before or is a replay, the history is searched.
        """
        runs = self.runs()
        if runs and runs[-1].name in folders_with(self.spark, f"{self.path}/*=*/_keys"):
            return self.spark.read.schema("greatest bigint").parquet(f"{self.path}/{runs[-1].name}/_keys").first().greatest
        return self.read().agg(F.max(self.spec.surrogate_key)).first()[0] or 0

    def _note_keys(self, folder: str, before: int) -> None:
        used = self.spark.read.schema(self.spec.schema).parquet(folder).agg(F.max(self.spec.surrogate_key).alias("used"))
        used.select(F.greatest("used", F.lit(before)).cast("bigint").alias("greatest")).write.parquet(f"{folder}/_keys")

    def create_if_missing(self) -> None:
        """Create an empty history with the declared schema unless one exists."""
        if not self.exists():
            self._write_run(self.spark.createDataFrame([], self.spec.schema), f"run={_CREATED}")

    # ------------------------------------------------------------ reads

    def _read_parts(self, runs: list[Run], active: bool) -> DataFrame | None:
        leaf = "is_active=true" if active else "is_active=false"
        present = folders_with(self.spark, f"{self.path}/*=*/{leaf}")
        paths = [f"{self.path}/{run.name}/{leaf}" for run in runs if run.name in present]
        if not paths:
            return None
        schema = StructType([f for f in self.spec.schema.fields if f.name != "is_active"])
        return self.spark.read.schema(schema).parquet(*paths).withColumn("is_active", F.lit(active))

    def read(self) -> DataFrame:
        """The whole history: every closed version plus the current active set."""
        runs = self.runs()
        parts = [x for x in (self._read_parts(runs, active=False), self._read_parts(runs[-1:], active=True)) if x is not None]
        if not parts:
            return self.spark.createDataFrame([], self.spec.schema)
        out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return out.select(*self.spec.schema.names)

    def active(self, columns: list[str] | None = None) -> DataFrame:
        """Active versions only; reads just the last run's active partition."""
        part = self._read_parts(self.runs()[-1:], active=True)
        if part is None:
            part = self.spark.createDataFrame([], self.spec.schema)
        return current_versions(part.select(*self.spec.schema.names), columns)

    # ------------------------------------------------------------ merge

    def load_replayed(self, versions: DataFrame, run_times: Sequence[dt.datetime], staging: str) -> bool:
        """Store a whole replayed history, the result of runs at ``run_times``, in one write.

        ``versions`` comes from ``versions_from_snapshots`` (``_start_period``
        and null surrogate keys). It is staged once so its partitions are fixed;
        keys then rise with the start period: versions of period p get keys in
        their own block above every block of earlier periods. Only an empty
        history can take a replay; a history whose last run is the last of
        ``run_times`` is left as it is.
        """
        last = self.last_run_stamp()
        if last is not None:
            if last == _run_stamp(max(run_times)):
                return False
            raise RunTimeError(f"{self.path} already holds runs; a replay needs an empty history")
        versions.write.parquet(staging)
        staged = self.spark.read.schema(versions.schema).parquet(staging)
        block = staged.rdd.getNumPartitions() << 33
        keyed = staged.withColumn(
            self.spec.surrogate_key,
            F.lit(1).cast("bigint")
            + (F.col("_start_period").cast("bigint") - F.lit(1)) * F.lit(block)
            + F.monotonically_increasing_id(),
        )
        self._write_whole(keyed.select(*self.spec.schema.names), run_times)
        return True

    def merge(self, snapshot: DataFrame, run_ts: dt.datetime) -> bool:
        """Merge a full snapshot at ``run_ts`` in one write; False when already applied.

        Creates the history if it is missing. A null or repeated natural key in
        the snapshot fails the write, so nothing becomes visible.
        """
        self.create_if_missing()
        stamp = _run_stamp(run_ts)
        last = self.last_run_stamp()
        if last is not None and stamp == last:
            return False
        if last is not None and stamp < last:
            raise RunTimeError(f"run time {run_ts} is earlier than the last run of {self.path}")
        before = self.greatest_key()
        folder = self._write_run(merge_snapshot(snapshot, self.active(), self.spec, run_ts, F.lit(before)), f"run={stamp}")
        self._note_keys(folder, before)
        return True

    def backfill(self, snapshot: DataFrame, run_ts: dt.datetime) -> bool:
        """Put a missed run's snapshot into its place in time; False when that run is there already.

        The history becomes what merging every snapshot in order would have left, apart
        from surrogate keys. It is written anew in one job, in which only the versions
        around ``run_ts`` are joined; a stop half-way leaves the history as it was. A run
        time later than all others is an ordinary merge.
        """
        times = self.run_times()
        if run_ts in times:
            return False
        later = [x for x in times if x > run_ts]
        if not later:
            return self.merge(snapshot, run_ts)
        before = self.greatest_key()
        spliced = splice_snapshot(self.read(), snapshot, self.spec, run_ts, min(later), F.lit(before))
        self._note_keys(self._write_whole(spliced, [*times, run_ts]), before)
        return True
