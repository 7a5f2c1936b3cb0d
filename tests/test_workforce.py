import datetime as dt

import pytest

from ledgerlake.operators.constraints import cascade_delete, check_foreign_key
from ledgerlake.operators.history import latest_per_key, latest_two
from ledgerlake.plans import workforce as W
from oracle import diff_rows, duckdb_rows

CASES = {
    "salary_band_distribution": (W.salary_band_distribution, W.SALARY_BAND_DISTRIBUTION_SQL),
    "employee_tenure": (W.employee_tenure, W.EMPLOYEE_TENURE_SQL),
    "departments_above_average": (W.departments_above_average, W.DEPARTMENTS_ABOVE_AVERAGE_SQL),
    "top_paid_employees": (W.top_paid_employees, W.TOP_PAID_EMPLOYEES_SQL),
    "salary_increase_pct": (W.salary_increase_pct, W.SALARY_INCREASE_PCT_SQL),
    "history_row_number": (W.history_row_number, W.HISTORY_ROW_NUMBER_SQL),
    "shared_subquery": (W.shared_subquery, W.SHARED_SUBQUERY_SQL),
    "workforce_constraint_report": (W.workforce_constraint_report, W.WORKFORCE_CONSTRAINT_REPORT_SQL),
    "cascade_delete": (W.cascade_delete, W.CASCADE_DELETE_SQL),
    "department_payroll_trend": (W.department_payroll_trend, W.DEPARTMENT_PAYROLL_TREND_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_result_sql(spark, data_dir, name, folder):
    fn, sql = CASES[name]
    root = f"{data_dir}/{folder}"
    df = fn(spark, root)
    names, expected = duckdb_rows(root, sql)
    assert df.columns == names
    assert diff_rows([tuple(r) for r in df.collect()], expected) is None


def test_top_paid_output_is_ordered(spark, sf001):
    rows = W.top_paid_employees(spark, sf001).collect()
    assert len(rows) == 5
    assert [(-r.salary, r.employee_id) for r in rows] == sorted((-r.salary, r.employee_id) for r in rows)


def test_tenure_boundary(spark):
    as_of = dt.date(2025, 1, 1)
    df = spark.createDataFrame(
        [(1, "a", 1, 1, as_of - dt.timedelta(days=2189)), (2, "b", 1, 1, as_of - dt.timedelta(days=2190)),
         (3, "c", 1, 1, as_of + dt.timedelta(days=10))],
        "id bigint, name string, department_id bigint, first_salary int, hire_date date",
    )
    from ledgerlake.functions.scalars import date_diff_days, whole_years
    from pyspark.sql import functions as F

    years = df.select("id", whole_years(date_diff_days(F.lit(as_of), "hire_date")).alias("y"))
    assert {r.id: r.y for r in years.collect()} == {1: 5, 2: 6, 3: 0}


def test_current_and_previous_with_ties(spark):
    d = dt.date(2024, 1, 1)
    sal = spark.createDataFrame(
        [(1, 100, d), (1, 120, d), (2, 100, d), (2, 110, dt.date(2024, 2, 1)), (3, 0, d),
         (3, 50, dt.date(2024, 2, 1)), (4, 100, d), (None, 7, d), (None, 9, d)],
        "employee_id bigint, salary int, effective_date date",
    )
    current = {r.employee_id: r.salary for r in latest_per_key(sal).collect()}
    assert current == {1: 120, 2: 110, 3: 50, 4: 100, None: 9}
    pairs = {r.employee_id: (r.current_salary, r.previous_salary) for r in latest_two(sal).collect()}
    assert pairs == {1: (120, 100), 2: (110, 100), 3: (50, 0)}


def test_foreign_key_null_passes(spark):
    child = spark.createDataFrame([(1,), (9,), (None,)], "k bigint")
    parent = spark.createDataFrame([(1,)], "id bigint")
    assert [r.k for r in check_foreign_key(child, "k", parent, "id").collect()] == [9]


def test_cascade_keeps_null_and_dangling_salaries(spark):
    deps = spark.createDataFrame([(1, "x"), (2, "y")], "id bigint, name string")
    emps = spark.createDataFrame([(10, 1), (20, 2)], "id bigint, department_id bigint")
    sal = spark.createDataFrame([(10, 1), (20, 2), (None, 3), (99, 4)], "employee_id bigint, salary int")
    ids = spark.createDataFrame([(1,)], "id bigint")
    d, e, s = cascade_delete([(deps, "id", None), (emps, "id", "department_id"), (sal, None, "employee_id")], ids)
    assert [r.id for r in d.collect()] == [2]
    assert [r.id for r in e.collect()] == [20]
    assert sorted(r.salary for r in s.collect()) == [2, 3, 4]


def test_one_group_with_most_rows_is_numbered_across_tasks(spark):
    from ledgerlake.operators.history import history_row_number

    rows = [(None if i % 3 else 7, 1000 + (i * 37) % 500, dt.date(2000, 1, 1) + dt.timedelta(days=i % 900))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "employee_id bigint, salary int, effective_date date").repartition(6)
    got = history_row_number(df).collect()
    ranks = {}
    for r in got:
        ranks.setdefault(r.employee_id, []).append((r["rank"], r.effective_date, r.salary))
    for group in ranks.values():
        group.sort()
        assert [g[0] for g in group] == list(range(1, len(group) + 1))
        keys = [(g[1], g[2]) for g in group]
        assert keys == sorted(keys, reverse=True)


def test_numbering_keeps_every_row_of_a_wide_table_with_a_dominant_group(spark):
    from pyspark.sql import functions as F

    from ledgerlake.operators.history import history_row_number

    rows = spark.range(0, 300_000, 1, 8).select(
        F.when(F.col("id") % 3 == 0, F.col("id") % 100).alias("employee_id"), (F.col("id") % 7).cast("int").alias("salary"),
        F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") % 900).cast("int")).alias("effective_date"), "id",
    )
    found = history_row_number(rows).groupBy("employee_id").agg(
        F.count("*").alias("n"), F.countDistinct("rank").alias("ranks"), F.min("rank").alias("low"), F.max("rank").alias("high")
    ).collect()
    assert sum(r.n for r in found) == 300_000 and all(r.n == r.ranks == r.high and r.low == 1 for r in found)


def test_salary_bands_on_their_edges(spark, scratch):
    spark.createDataFrame([(1, "a", 5, 1, dt.date(2020, 1, 1)), (2, "b", 5, 1, dt.date(2020, 1, 1)), (3, "c", 5, 1, dt.date(2020, 1, 1))],
                          "id bigint, name string, department_id bigint, first_salary int, hire_date date").write.parquet(f"{scratch}/employees.parquet")
    spark.createDataFrame([(1, 49_999, dt.date(2021, 1, 1)), (2, 50_000, dt.date(2021, 1, 1)), (3, 59_999, dt.date(2021, 1, 1)), (9, 1, dt.date(2021, 1, 1))],
                          "employee_id bigint, salary int, effective_date date").write.parquet(f"{scratch}/salaries.parquet")
    found = sorted(map(tuple, W.salary_band_distribution(spark, scratch).collect()))
    assert found == [(5, 40_000, 1, 159_998 / 3), (5, 50_000, 2, 159_998 / 3)]


@pytest.mark.parametrize("line", ["1,Ana,2,xx,2020-01-01", "1,Ana,2,3,2020-13-01", "1,Ana,2,3,2020-01-01,9", "1,Ana,2"])
def test_a_malformed_field_fails_the_whole_load(spark, scratch, line):
    from py4j.protocol import Py4JError
    from pyspark.errors import PySparkException

    from ledgerlake.schemas import EMPLOYEES
    from ledgerlake.sources.delimited import load_csv_table
    from ledgerlake.sources.store import new_database

    # Made-up lines for the test.
    with open(f"{scratch}/in.csv", "w") as out:
        out.write("a,b,c,d,e\n7,Bo,2,3,2020-01-01\n" + line + "\n")
    with pytest.raises((PySparkException, Py4JError)):
        load_csv_table(spark, f"{scratch}/in.csv", EMPLOYEES, f"{new_database(spark, 'load')}.out").count()
