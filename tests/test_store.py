import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerlake.plans.etl import export_report, read_report
from ledgerlake.sources.store import append_rows, ensure_table, new_database, replace_table


def test_replace_append_and_ensure(spark):
    name = f"{new_database(spark, 'test')}.t"
    schema = "a bigint, b string"
    created = ensure_table(spark, name, spark.createDataFrame([], schema).schema)
    assert created.count() == 0 and created.columns == ["a", "b"]
    replace_table(spark.createDataFrame([(1, "x")], schema), name)
    earlier = spark.table(name)
    replace_table(spark.createDataFrame([(2, "y"), (2, "y")], schema), name)
    assert [tuple(row) for row in earlier.collect()] == [(1, "x")]  # who still reads them finds the earlier rows
    append_rows(spark.createDataFrame([("z", 3)], "b string, a bigint"), name)
    assert sorted(tuple(row) for row in spark.table(name).collect()) == [(2, "y"), (2, "y"), (3, "z")]
    assert ensure_table(spark, name, spark.createDataFrame([], schema).schema).count() == 3
    replace_table(spark.table(name).where("a = 3").select("b"), name)  # other columns, from the table itself
    assert [tuple(row) for row in spark.table(name).collect()] == [("z",)]


def test_failed_writes_leave_the_table(spark):
    name = f"{new_database(spark, 'test')}.t"
    replace_table(spark.createDataFrame([(1, "x")], "a bigint, b string"), name)
    with pytest.raises(ValueError):
        append_rows(spark.createDataFrame([(1,)], "a bigint"), name)
    with pytest.raises(PySparkException):
        replace_table(spark.range(3).select(F.raise_error(F.lit("broken row")).cast("string").alias("a")), name)
    assert [tuple(row) for row in spark.table(name).collect()] == [(1, "x")]


def files(path: str) -> set[tuple[str, float]]:
    return {(x.path, x.stat().st_mtime) for x in os.scandir(path)}


def test_report_rerun_replaces_only_its_table_and_date(spark, scratch):
    history = spark.createDataFrame(
        [("k", 1, True), ("k", 0, False)], "membership_type string, total_transactions bigint, is_active boolean"
    )
    day, columns = dt.date(2025, 1, 2), ["membership_type", "total_transactions"]
    other = export_report(history, columns, scratch, day - dt.timedelta(1), "t")
    before = files(other)
    for text in (False, True, False, True):
        export_report(history, columns, scratch, day, "t", text=text)
    assert sorted(os.listdir(f"{scratch}/{day}")) == ["t", "t_text"]
    assert [tuple(row) for row in read_report(spark, scratch, day, "t").collect()] == [("k", 1)]
    assert files(other) == before


def test_daily_run_with_published_sources_matches_direct_run(spark, sf001, scratch):
    from ledgerlake.plans import etl
    from ledgerlake.plans.commerce import clean_sources

    day = dt.date(2025, 1, 2)
    direct = etl.DailyRun(day, dt.datetime(2025, 1, 2), f"{scratch}/a/history", f"{scratch}/a/reports")
    staged = etl.DailyRun(day, dt.datetime(2025, 1, 2), f"{scratch}/b/history", f"{scratch}/b/reports")
    etl.daily_etl_run(spark, clean_sources(spark, sf001), direct)
    etl.daily_etl_run(spark, clean_sources(spark, sf001), staged, staging=new_database(spark, 'cleaned'))
    for table in ("user_profiling", "transaction_summary"):
        a = etl.read_report(spark, direct.report_root, day, table).collect()
        b = etl.read_report(spark, staged.report_root, day, table).collect()
        assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_lapsed_members_and_text_reports(spark, scratch):
    from ledgerlake.plans.etl import lapsed_members
    from ledgerlake.sources.delimited import read_records

    def at(day, hour=0):
        return dt.datetime(2024, 12, day, hour)

    # Made-up people for the test: lapsed, bought at the moment of expiry, never bought, still a member, never a member.
    rows = [(1, "A, B", at(5), at(4)), (2, "C", at(5), at(5)), (3, 'D "x"', at(5), None), (4, "E", dt.datetime(2025, 1, 2), at(4)), (5, "F", None, at(4))]
    active = spark.createDataFrame(rows, "user_id long, name string, last_membership_expiry_date timestamp_ntz, last_transaction_date timestamp_ntz")
    active = active.selectExpr("*", "'e' AS email", "'' AS phone", "'Basic' AS last_membership", "CAST(0 AS DECIMAL(18,3)) AS total_spent", "true AS is_active")
    assert sorted(row.user_id for row in lapsed_members(active, dt.date(2025, 1, 2)).collect()) == [1, 3]
    columns = ["user_id", "name", "phone", "last_transaction_date", "total_spent"]
    for _ in range(2):  # the second publication replaces the first
        path = export_report(active.where("user_id in (1, 3)"), columns, scratch, dt.date(2025, 1, 2), "t", text=True)
    assert sorted(row.record for row in read_records(spark, path).collect()) == ['1,"A, B",,2024-12-04 00:00:00,0.000', '3,"D ""x""",,,0.000']


def test_text_reports_keep_every_kind_of_text(spark, scratch):
    from ledgerlake.sources.delimited import publish_csv, read_records

    names = ["a\nb", " outer ", "é\r\nx", "", None, "#1", "'q'", "\t", 'say "hi"', "a,b", "last\n", "\\"]
    rows = spark.createDataFrame([(i, name, "z") for i, name in enumerate(names)], "id int, name string, z string")
    path = publish_csv(rows, scratch, "names")
    texts = ['"a\nb"', " outer ", '"é\r\nx"', "", "", "#1", "'q'", "\t", '"say ""hi"""', '"a,b"', '"last\n"', "\\"]
    assert sorted(row.record for row in read_records(spark, path).collect()) == sorted(f"{i},{text},z" for i, text in enumerate(texts))
