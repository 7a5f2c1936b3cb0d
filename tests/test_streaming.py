import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from ledgerlake.plans.commerce import clean_sources
from ledgerlake.streaming import running as S


def split_into_files(data_dir, scratch, table, parts, first=0):
    """Write a source table as a folder of part files, from part ``first`` on, next to one with a similar name."""
    folder = f"{scratch}/{table}.parquet"
    os.makedirs(folder, exist_ok=True)
    os.makedirs(f"{scratch}/{table}_old.parquet", exist_ok=True)
    t = pq.read_table(f"{data_dir}/sf0.01/{table}.parquet")
    step = -(-t.num_rows // parts)
    for i in range(first, parts):
        pq.write_table(t.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")
    pq.write_table(t.slice(0, 5), f"{scratch}/{table}_old.parquet/part-000.parquet")


def test_user_spend_stream_equals_batch_answer(spark, data_dir, scratch):
    source = f"{scratch}/source"
    split_into_files(data_dir, source, "transactions", 5)
    ws = f"{scratch}/ws"
    updates = S.user_spend_updates(S.cleaned_stream(spark, source, "transactions", files_per_batch=2))
    S.run_to_end(updates, f"{ws}/output", f"{ws}/checkpoint")
    # A second start after the end finds nothing new and counts nothing twice.
    S.run_to_end(updates, f"{ws}/output", f"{ws}/checkpoint")
    got = S.latest_changes(spark, f"{ws}/output", ["user_id"], updates)
    batch = S.user_spend_updates(clean_sources(spark, f"{data_dir}/sf0.01")["transactions"])
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in batch.collect())


def test_daily_revenue_stream_equals_batch_answer(spark, data_dir, scratch):
    source = f"{scratch}/source"
    split_into_files(data_dir, source, "transactions", 4)
    got = S.run_stream(spark, source, "transactions", S.daily_revenue_updates, ["day"], f"{scratch}/ws", 1)
    tx = clean_sources(spark, f"{data_dir}/sf0.01")["transactions"]
    from pyspark.sql import functions as F

    batch = tx.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("transaction_amount").cast("decimal(18,3)").alias("a")
    )
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in batch.collect())


def test_latest_activity_stream_resumes_after_a_stop(spark, data_dir, scratch):
    source, ws = f"{scratch}/source", f"{scratch}/ws"
    split_into_files(data_dir, source, "user_activity", 6, first=3)
    S.run_stream(spark, source, "user_activity", S.latest_activity_updates, ["user_id"], ws, 1)
    split_into_files(data_dir, f"{scratch}/more", "user_activity", 6)
    for i in range(3):  # earlier rows arrive late, after the stop
        os.link(f"{scratch}/more/user_activity.parquet/part-{i:03d}.parquet", f"{source}/user_activity.parquet/part-{i:03d}.parquet")
    got = S.run_stream(spark, source, "user_activity", S.latest_activity_updates, ["user_id"], ws, 1)
    batch = S.latest_activity_updates(clean_sources(spark, f"{data_dir}/sf0.01")["user_activity"])
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))


def test_folds_between_batches_change_no_result(spark, data_dir, scratch):
    source, ws = f"{scratch}/source", f"{scratch}/ws"
    output, keys = f"{ws}/output", ["user_id"]
    split_into_files(data_dir, f"{scratch}/more", "user_activity", 6)
    os.makedirs(f"{source}/user_activity.parquet")
    for first in (3, 0):  # the earlier rows arrive last, after a fold
        for i in range(first, first + 3):
            os.link(f"{scratch}/more/user_activity.parquet/part-{i:03d}.parquet", f"{source}/user_activity.parquet/part-{i:03d}.parquet")
        got = S.run_stream(spark, source, "user_activity", S.activity_state_updates, keys, ws, 1)
        before = sorted(map(tuple, got.collect()))
        through = S.fold_changes(spark, output, keys, got)
        assert through == 5 - first and S.fold_changes(spark, output, keys, got) is None
        folded = S.latest_changes(spark, output, keys, got)
        assert sorted(map(tuple, folded.collect())) == before
        assert not [x for x in folded.inputFiles() if "/changes/" in x]
    batch = S.activity_state_updates(clean_sources(spark, f"{data_dir}/sf0.01")["user_activity"])
    assert before == sorted(map(tuple, batch.collect()))


def test_a_stop_during_a_fold_and_a_repeated_batch_lose_nothing(spark, scratch):
    schema = spark.createDataFrame([], "user_id long, n long")

    def store(batch, rows):
        spark.createDataFrame([(*row, batch) for row in rows], "user_id long, n long, batch long").write.partitionBy("batch").mode("append").parquet(f"{scratch}/changes")

    def result():
        return sorted(map(tuple, S.latest_changes(spark, scratch, ["user_id"], schema).collect()))

    store(0, [(1, 1), (2, 1)])
    store(1, [(1, 2)])
    spark.createDataFrame([(9, 9)], "user_id long, n long").write.parquet(f"{scratch}/fold-1-stopped")  # written, but never noted
    assert result() == [(1, 2), (2, 1)]
    assert S.fold_changes(spark, scratch, ["user_id"], schema, ended=False) == 0
    store(1, [(1, 2), (3, 5)])  # the newest batch had been half written and is repeated
    assert result() == [(1, 2), (2, 1), (3, 5)]
    assert S.fold_changes(spark, scratch, ["user_id"], schema) == 1 and result() == [(1, 2), (2, 1), (3, 5)]


def test_running_state_has_a_part_for_each_core_whatever_the_shuffles_have(spark, data_dir, scratch):
    setting, cores = "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    before = spark.conf.get(setting)
    spark.conf.set(setting, 3 * cores)
    try:
        S.user_spend_stream(spark, f"{data_dir}/sf0.001", scratch)
        assert spark.conf.get(setting) == str(3 * cores)
    finally:
        spark.conf.set(setting, before)
    assert len([x for x in os.listdir(f"{scratch}/checkpoint/state/0") if x.isdigit()]) == cores


@pytest.mark.parametrize("query", [S.user_spend_stream, S.latest_activity_stream, S.daily_revenue_stream])
def test_streams_read_single_files_and_fail_without_the_table(spark, data_dir, scratch, query):
    assert query(spark, f"{data_dir}/sf0.001", f"{scratch}/ws").count() > 0
    with pytest.raises(AnalysisException):
        query(spark, scratch, f"{scratch}/none")
