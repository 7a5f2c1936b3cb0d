import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerlake.functions import scalars as S


def one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_elapsed_days_floors_exact_time(spark):
    rows = [(dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 1)),
            (dt.datetime(2024, 1, 2, 1), dt.datetime(2024, 1, 1, 23)),
            (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 31))]
    got = one(spark, rows, "s timestamp_ntz, e timestamp_ntz", S.elapsed_days("s", "e"))
    assert got == [0, -1, 30]


def test_integer_divide_truncates_toward_zero(spark):
    got = one(spark, [(2189,), (2190,), (-400,)], "d int", S.integer_divide("d", 365))
    assert got == [5, 6, -1]


def test_percent_change_null_after_zero(spark):
    got = one(spark, [(110, 100), (90, 100), (50, 0)], "c int, p int", S.percent_change("c", "p"))
    assert got[0] == pytest.approx(10.0) and got[1] == pytest.approx(-10.0) and got[2] is None


def test_parse_timestamp_formats_and_blanks(spark):
    got = one(spark, [("2024-03-01 10:11:12",), ("2024-03-01",), ("",), (None,)], "t string", S.parse_timestamp("t"))
    assert got == [dt.datetime(2024, 3, 1, 10, 11, 12), dt.datetime(2024, 3, 1), None, None]


@pytest.mark.parametrize("bad", ["12/31/2023", "2024-13-01", "soon"])
def test_parse_timestamp_fails_on_other_text(spark, bad):
    with pytest.raises(PySparkException):
        one(spark, [(bad,)], "t string", S.parse_timestamp("t"))


def test_strict_number(spark):
    got = one(spark, [("7.9",), ("-1.2345",), ("",), (None,)], "a string", S.strict_number("a"))
    assert got == [Decimal("7.900"), Decimal("-1.235"), None, None]
    with pytest.raises(PySparkException):
        one(spark, [("x",)], "a string", S.strict_number("a"))


def test_lenient_int(spark):
    got = one(spark, [("7.9",), ("x",), (None,), ("",), ("-3.7",)], "a string", S.lenient_int("a"))
    assert got == [7, 0, 0, 0, -3]


def test_nullable_string_keeps_text_and_nulls(spark):
    got = one(spark, [("nan",), (None,)], "a string", S.nullable_string("a"))
    assert got == ["nan", None]


def test_split_string_keeps_empty_fields(spark):
    got = one(spark, [("1,,3",), ("a,b",), ("",)], "p string", S.split_string("p"))
    assert got == [["1", "", "3"], ["a", "b"], [""]]


def test_any_column_changed_is_null_safe(spark):
    rows = [(None, None, 1, 1), (None, 1, 1, 1), ("a", "a", 1, 2), ("a", "a", 1, 1)]
    expr = S.any_column_changed([F.col("a"), F.col("c")], [F.col("b"), F.col("d")])
    got = one(spark, rows, "a string, b string, c int, d int", expr)
    assert got == [False, True, True, False]


def test_packed_date_int_key_orders_like_the_pair(spark):
    rows = [(dt.date(1960, 1, 1), -5), (dt.date(2024, 1, 1), 0), (dt.date(2024, 1, 1), 200000)]
    df = spark.createDataFrame(rows, "d date, v int").select(S.latest_date_then_int_key("d", "v").alias("k"))
    back = df.select(S.unpack_date("k"), S.unpack_int("k")).collect()
    assert [tuple(r) for r in back] == rows
    keys = [r.k for r in df.collect()]
    assert keys == sorted(keys)


@pytest.mark.parametrize("bad", ["2023-01-01T00:00:00", " 2023-01-01", "2023-1-1", "2023-01-01 1:00:00",
                                 "2023-01-01 00:00:00.5", "20230101", "2023-02-30", "2023-01-01 24:00:00"])
def test_parse_timestamp_rejects_near_misses(spark, bad):
    with pytest.raises(PySparkException):
        one(spark, [(bad,)], "t string", S.parse_timestamp("t"))
