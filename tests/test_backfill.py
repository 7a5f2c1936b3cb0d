"""A snapshot put in late gives the history that merging in order would have left."""

import datetime as dt
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerlake.operators.scd2 import audit_history
from ledgerlake.schemas import HistorySpec
from ledgerlake.sources.history_store import HistoryStore

SPEC = HistorySpec("kv", StructType([StructField("key", StringType()), StructField("value", LongType())]), "key", "sk")


def day(i: int) -> dt.datetime:
    return dt.datetime(2024, 1, i + 1)


def merged(spark, snapshots: list[dict], late: int) -> HistoryStore:
    """A history of one run a day; the run at ``late`` is put in after all others."""
    store = HistoryStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/kv", SPEC)
    frames = [spark.createDataFrame(list(x.items()), "key string, value bigint") for x in snapshots]
    for i, frame in enumerate(frames):
        if i != late:
            store.merge(frame, day(i))
    before = {(row.key, row.effective_start_date): row.sk for row in store.read().collect()}
    assert store.backfill(frames[late], day(late))
    after = {(row.key, row.effective_start_date): row.sk for row in store.read().collect()}
    assert all(after[x] == before[x] for x in after.keys() & before.keys())
    assert not {after[x] for x in after.keys() - before.keys()} & set(before.values())
    assert store.backfill(frames[late], day(late)) is False
    return store


def versions(store: HistoryStore) -> list[tuple]:
    return sorted((tuple(row)[1:] for row in store.read().collect()), key=str)


def in_order(snapshots: list[dict]) -> list[tuple]:
    """The versions that merging one snapshot a day leaves: each key's runs of equal states."""
    found = []
    for key in {key for x in snapshots for key in x}:
        opened = None
        for i, state in enumerate([*snapshots, None]):
            here = state is not None and key in state
            if opened is not None and (state is None or not here or state[key] != snapshots[opened][key]):
                found.append((key, snapshots[opened][key], day(opened), None if state is None else day(i), state is None))
                opened = None
            if opened is None and here:
                opened = i
    return sorted(found, key=str)


CASES = [
    # Each key is another case: states before, at and after the late run.
    [{"a": 1, "b": 1, "c": 1, "d": 1, "e": 1, "f": 1, "g": None}, {"a": 1, "b": 2, "c": 2, "e": 2, "h": 3, "i": 3, "g": None}, {"a": 1, "b": 2, "c": 1, "d": 1, "f": 4, "h": 3, "j": 5, "g": 6}, {"a": 7, "b": 2, "c": 1, "d": 1}],
    [{}, {"a": 1}, {}],
    [{"a": 1}, {}, {"a": 1}],
]


@pytest.mark.parametrize("snapshots", CASES)
def test_late_run_equals_runs_in_order(spark, snapshots):
    for late in range(2):
        store = merged(spark, snapshots, late)
        assert versions(store) == in_order(snapshots)
        assert audit_history(store.read(), SPEC).count() == 0
        assert store.run_times() == [day(i) for i in range(len(snapshots))]


states = st.dictionaries(st.sampled_from("abcd"), st.one_of(st.none(), st.integers(0, 1)), max_size=4)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(states, min_size=3, max_size=4), st.integers(0, 2), states)
def test_any_late_run_and_an_ordinary_one_after_it(spark, snapshots, late, then):
    store = merged(spark, snapshots, late)
    store.merge(spark.createDataFrame(list(then.items()), "key string, value bigint"), day(len(snapshots)))
    assert versions(store) == in_order([*snapshots, then])
    keys = [row.sk for row in store.read().collect()]
    assert len(set(keys)) == len(keys) and min(keys, default=1) > 0


def test_bad_late_snapshot_changes_nothing(spark):
    store = merged(spark, [{"a": 1}, {"a": 2}], 0)
    before = versions(store)
    with pytest.raises(PySparkException):
        store.backfill(spark.createDataFrame([("a", 1), ("a", 3)], "key string, value bigint"), day(0) + dt.timedelta(hours=1))
    assert versions(store) == before and store.run_times() == [day(0), day(1)]


def test_missed_quarter_of_the_profile_history(spark, sf001):
    from ledgerlake.plans import etl

    found = etl.history_backfill(spark, sf001).drop("user_sk")
    expected = etl.profile_history_replay(spark, sf001).drop("user_sk")
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
