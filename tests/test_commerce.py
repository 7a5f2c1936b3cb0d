import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from ledgerlake.plans import commerce as C
from oracle import diff_rows, duckdb_rows

CASES = {
    "user_profile": (C.user_profile, C.USER_PROFILE_SQL),
    "transaction_summary": (C.transaction_summary, C.TRANSACTION_SUMMARY_SQL),
    "transaction_summary_per_type": (C.transaction_summary_per_type, C.TRANSACTION_SUMMARY_PER_TYPE_SQL),
    "extract_rejects": (C.extract_rejects, C.EXTRACT_REJECTS_SQL),
    "fanout_join": (C.fanout_join, C.FANOUT_JOIN_SQL),
    "left_enrich": (C.left_enrich, C.LEFT_ENRICH_SQL),
    "fill_zero": (C.fill_zero_query, C.FILL_ZERO_SQL),
    "conform_schema": (C.conform_schema, C.CONFORM_SCHEMA_SQL),
    "stage_source_sheets": (C.stage_source_sheets, C.STAGE_SOURCE_SHEETS_SQL),
    "membership_revenue_by_month": (C.membership_revenue_by_month, C.MEMBERSHIP_REVENUE_BY_MONTH_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_result_sql(spark, sf001, name):
    fn, sql = CASES[name]
    df = fn(spark, sf001)
    names, expected = duckdb_rows(sf001, sql)
    assert df.columns == names
    assert diff_rows([tuple(r) for r in df.collect()], expected) is None


@pytest.mark.parametrize("name", ["left_enrich", "fill_zero", "transaction_summary", "fanout_join", "user_profile"])
def test_odd_tables_match(spark, data_dir, name):
    fn, sql = CASES[name]
    root = f"{data_dir}/odd"
    names, expected = duckdb_rows(root, sql)
    assert diff_rows([tuple(r) for r in fn(spark, root).collect()], expected) is None


def test_the_smallest_users_row_counts_and_the_others_are_reported(spark):
    # Made-up people for the test.
    rows = [(1, "Bo", "b@example.test", None), (1, "Bo", "b@example.test", "7"), (1, "Bo", "b@example.test", "7"),
            (1, "Cy", "a@example.test", "1"), (2, "Di", "d@example.test", None), (2, "Di", "d@example.test", None)]
    users = spark.createDataFrame(rows, "user_id bigint, name string, email string, phone string")
    assert sorted(map(tuple, C.distinct_users(users).collect())) == [rows[1], rows[4]]
    assert sorted(map(tuple, C.users_set_aside(users).collect()), key=str) == sorted([rows[0], rows[3]], key=str)


def ts(*a):
    return dt.datetime(*a)


def test_summary_counts_each_purchase_and_charges_first_rate(spark):
    tx = spark.createDataFrame(
        [(1, 7, Decimal("100.000"), ts(2024, 1, 1)), (2, 7, Decimal("200.000"), ts(2024, 1, 2)),
         (3, 8, Decimal("50.000"), ts(2024, 1, 3))],
        "transaction_id bigint, user_id bigint, transaction_amount decimal(18,3), timestamp timestamp_ntz",
    )
    buys = spark.createDataFrame(
        [(1, 7, "Basic", ts(2024, 1, 1), ts(2024, 2, 1)), (2, 7, "Basic", ts(2024, 3, 1), ts(2024, 4, 1)),
         (3, 7, "Premium", ts(2024, 1, 1), ts(2024, 2, 1)), (4, 9, "Gold", ts(2024, 1, 1), ts(2024, 2, 1))],
        "membership_id bigint, user_id bigint, membership_type string, purchase_date timestamp_ntz, "
        "expiry_date timestamp_ntz",
    )
    rates = spark.createDataFrame(
        [(1, "Basic", Decimal("2.5")), (2, "Premium", Decimal("1.5"))],
        "row_id bigint, membership_type string, mdr_percentage decimal(9,4)",
    )
    first = {r.membership_type: tuple(r)[1:] for r in C.build_transaction_summary(tx, buys, rates).collect()}
    assert first == {"Basic": (4, Decimal("600.000"), Decimal("15.000")),
                     "Premium": (2, Decimal("300.000"), Decimal("7.500"))}
    per_type = {r.membership_type: r.mdr_revenue for r in C.build_transaction_summary(tx, buys, rates, "per_type").collect()}
    assert per_type == {"Basic": Decimal("15.000"), "Premium": Decimal("4.500")}


def test_profile_defaults_and_last_membership(spark):
    # Made-up people for the test.
    users = spark.createDataFrame(
        [(1, "Ana", "ana@example.test", None), (1, "Ana", "ana@example.test", None), (2, "Budi", "b@example.test", "1")],
        "user_id bigint, name string, email string, phone string",
    )
    tx = spark.createDataFrame([], "transaction_id bigint, user_id bigint, transaction_amount decimal(18,3), timestamp timestamp_ntz")
    buys = spark.createDataFrame(
        [(1, 1, "Basic", ts(2024, 1, 1), ts(2024, 6, 1)), (2, 1, "Premium", ts(2024, 2, 1), ts(2024, 3, 1)),
         (3, 2, "Basic", ts(2024, 1, 1), ts(2024, 1, 31)), (4, 2, "Basic", ts(2024, 1, 15), ts(2024, 2, 14))],
        "membership_id bigint, user_id bigint, membership_type string, purchase_date timestamp_ntz, "
        "expiry_date timestamp_ntz",
    )
    act = spark.createDataFrame(
        [(5, 2, "login", ts(2024, 1, 1)), (4, 2, "logout", ts(2024, 1, 1))],
        "activity_id bigint, user_id bigint, activity_type string, activity_date timestamp_ntz",
    )
    rows = {r.user_id: r for r in C.build_user_profile(users, tx, buys, act).collect()}
    assert len(rows) == 2
    a, b = rows[1], rows[2]
    assert (a.total_transactions, a.total_spent, a.first_transaction_date) == (0, Decimal("0.000"), None)
    assert (a.last_membership, a.basic_membership_duration_days, a.premium_membership_duration_days) == ("Basic", 152, 29)
    assert (a.last_activity, a.last_activity_date) == (None, None)
    assert (b.basic_membership_duration_days, b.premium_membership_duration_days) == (60, 0)
    assert b.last_activity == "logout"


def test_packed_line_wider_than_header_fails(spark):
    from ledgerlake.sources.delimited import split_packed_records

    lines = spark.createDataFrame([("1,2,3",), ("1,,3",), ("1,2",)], "packed string")
    got = [tuple(r) for r in split_packed_records(lines, ["a", "b", "c"]).collect()]
    assert got == [("1", "2", "3"), ("1", "", "3"), ("1", "2", None)]
    wide = spark.createDataFrame([("1,2,3,4",)], "packed string")
    with pytest.raises(PySparkException):
        split_packed_records(wide, ["a", "b", "c"]).collect()


def test_lines_of_a_sheet_without_a_header_fail(spark, scratch):
    from ledgerlake.sources.delimited import stage_sheets
    from ledgerlake.sources.store import new_database

    lines = spark.createDataFrame([("a", "1,2"), ("b", "3")], "sheet string, packed string")
    with pytest.raises(ValueError, match="'b'"):
        stage_sheets(lines, {"a": ["x", "y"]}, new_database(spark, "sheets"))


def test_a_source_can_name_its_timestamp_layout(spark):
    from dataclasses import replace

    from ledgerlake.operators.cleaning import clean_source
    from ledgerlake.schemas import COMMERCE_SOURCES

    spec = replace(COMMERCE_SOURCES["user_activity"], time_layout="dd/MM/yyyy HH:mm")
    columns = "Activity_ID string, User_ID string, Activity_Type string, Activity_Date string"
    good = spark.createDataFrame([("1", "2", "login", "31/12/2024 08:05"), ("1", "2", "login", "")], columns)
    assert [r.activity_date for r in clean_source(good, spec).collect()] == [ts(2024, 12, 31, 8, 5)]
    bad = spark.createDataFrame([("1", "2", "login", "2024-12-31 08:05:00")], columns)
    with pytest.raises(PySparkException):
        clean_source(bad, spec).collect()


def test_user_profile_stores_the_rows_set_aside(spark, data_dir):
    from ledgerlake.plans.commerce import clean_sources, user_profile, users_set_aside
    from ledgerlake.sources.store import new_database

    target = new_database(spark, "profile")
    profile = user_profile(spark, f"{data_dir}/odd", target)
    expected = users_set_aside(clean_sources(spark, f"{data_dir}/odd")["users"]).collect()
    assert sorted(map(str, spark.table(f"{target}.users_set_aside").collect())) == sorted(map(str, expected))
    assert profile.count() == profile.select("user_id").distinct().count()
