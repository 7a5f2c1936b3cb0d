import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerlake.operators.scd2 import audit_history, expire_versions, versions_at
from ledgerlake.schemas import HistorySpec
from ledgerlake.sources.history_store import HistoryStore, RunTimeError

SPEC = HistorySpec(
    "kv", StructType([StructField("key", StringType()), StructField("value", LongType())]), "key", "sk"
)


def run(day):
    return dt.datetime(2024, 1, day)


def snap(spark, pairs):
    return spark.createDataFrame(list(pairs), "key string, value bigint")


def test_sequence_of_runs(spark, scratch):
    store = HistoryStore(spark, f"{scratch}/kv", SPEC)
    store.merge(snap(spark, [("a", 1), ("b", None), ("c", 3)]), run(1))
    store.merge(snap(spark, [("a", 1), ("b", None), ("c", 3)]), run(2))
    assert store.read().count() == 3
    store.merge(snap(spark, [("a", 9), ("b", None), ("d", 4)]), run(3))
    store.merge(snap(spark, [("a", 9), ("b", 2), ("c", 3)]), run(4))
    store.merge(snap(spark, []), run(5))
    store.merge(snap(spark, [("a", 9)]), run(6))
    rows = store.read().collect()
    versions = sorted((r.key, r.effective_start_date.day, r.value,
                       r.effective_end_date.day if r.effective_end_date else 0) for r in rows)
    assert versions == [
        ("a", 1, 1, 3), ("a", 3, 9, 5), ("a", 6, 9, 0), ("b", 1, None, 4), ("b", 4, 2, 5),
        ("c", 1, 3, 3), ("c", 4, 3, 5), ("d", 3, 4, 4),
    ]
    sks = [r.sk for r in rows]
    assert len(set(sks)) == len(sks) and min(sks) > 0
    assert audit_history(store.read(), SPEC).count() == 0
    at = {r.key: r.value for r in versions_at(store.read(), run(4)).collect()}
    assert at == {"a": 9, "b": 2, "c": 3}
    from ledgerlake.operators.scd2 import run_changes

    changes = {r.run_time.day: (r.opened, r.closed, r.active_after, r.kept) for r in run_changes(store.read(), [run(i) for i in range(1, 7)]).collect()}
    assert changes == {1: (3, 0, 3, 0), 2: (0, 0, 3, 3), 3: (2, 2, 3, 1), 4: (2, 2, 3, 1), 5: (0, 3, 0, 0), 6: (1, 0, 1, 0)}


def test_rerun_skips_and_earlier_run_refused(spark, scratch):
    store = HistoryStore(spark, f"{scratch}/kv", SPEC)
    store.merge(snap(spark, [("a", 1)]), run(2))
    assert store.merge(snap(spark, [("a", 5)]), run(2)) is False
    with pytest.raises(RunTimeError):
        store.merge(snap(spark, [("a", 5)]), run(1))
    assert [r.value for r in store.read().collect()] == [1]


@pytest.mark.parametrize("pairs", [[("a", 1), ("a", 2)], [(None, 1)]])
def test_bad_snapshot_writes_nothing(spark, scratch, pairs):
    store = HistoryStore(spark, f"{scratch}/kv", SPEC)
    store.merge(snap(spark, [("a", 1)]), run(1))
    with pytest.raises(PySparkException):
        store.merge(snap(spark, pairs), run(2))
    assert store.last_run_stamp().startswith("20240101")
    assert [(r.key, r.value) for r in store.read().collect()] == [("a", 1)]


def test_expire_closes_only_listed_active_rows(spark, scratch):
    store = HistoryStore(spark, f"{scratch}/kv", SPEC)
    store.merge(snap(spark, [("a", 1), ("b", 2)]), run(1))
    history = store.read()
    sk_a = history.where("key = 'a'").select("sk")
    closed = expire_versions(history, sk_a, "sk", run(5)).collect()
    by_key = {r.key: (r.is_active, r.effective_end_date) for r in closed}
    assert by_key == {"a": (False, run(5)), "b": (True, None)}


snapshots = st.lists(
    st.dictionaries(st.sampled_from("abcde"), st.one_of(st.none(), st.integers(0, 3)), max_size=5),
    min_size=1, max_size=4,
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(snapshots)
def test_history_laws(spark, seq):
    import tempfile

    store = HistoryStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/kv", SPEC)
    for i, s in enumerate(seq):
        store.merge(snap(spark, s.items()), run(i + 1))
    history = store.read().collect()
    active = {r.key: r.value for r in history if r.is_active}
    assert active == seq[-1]
    assert len({r.sk for r in history}) == len(history)
    assert audit_history(store.read(), SPEC).count() == 0
    before = store.read().count()
    store.merge(snap(spark, seq[-1].items()), run(len(seq) + 1))
    assert store.read().count() == before
