"""A merge is held exactly when its snapshot lacks more than the allowed share of keys."""

import datetime as dt

from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerlake.plans.guards import guarded_merge
from ledgerlake.schemas import HistorySpec
from ledgerlake.sources.history_store import HistoryStore

SPEC = HistorySpec("kv", StructType([StructField("key", StringType()), StructField("value", LongType())]), "key", "sk")


def test_held_runs_change_nothing(spark, scratch):
    store = HistoryStore(spark, f"{scratch}/kv", SPEC)
    runs = [
        ("", (0, 0, True, 0)),  # nothing is active yet
        ("abcdefghij", (0, 0, True, 10)),
        ("abcdefghx", (10, 2, True, 9)),  # exactly a fifth
        ("abcdefz", (9, 3, False, 9)),
        ("", (9, 9, False, 9)),
        ("abcdefghxy", (9, 0, True, 10)),
    ]
    for i, (keys, expected) in enumerate(runs):
        snapshot = spark.createDataFrame([(key, i // 2) for key in keys], "key string, value bigint")
        before = store.read().count()
        run = guarded_merge(store, snapshot, dt.datetime(2024, 1, i + 1))
        assert (run.active_before, run.missing_users, run.merged, run.active_after) == expected
        assert run.merged or store.read().count() == before
    assert {row.key for row in store.active().collect()} == set("abcdefghxy")
