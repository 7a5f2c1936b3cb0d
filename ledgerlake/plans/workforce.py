"""Workforce analytics over departments, employees and effective-dated salaries.

Each public function takes a session and the data root holding the Parquet
tables and returns a lazy DataFrame. The ``*_SQL`` constants state the same
results in plain SQL over the stored tables; the test suite runs them in DuckDB
and compares.

"Current salary" of an employee id is its salaries row with the greatest
effective date, a future one included, the higher salary winning a tie. Rows
with a null employee id form one group and give one current salary.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.scalars import (
    date_diff_days,
    integer_divide,
    latest_date_then_int_key,
    nullable_string,
    unpack_int,
    whole_years,
)
from ledgerlake.operators.constraints import (
    cascade_delete as cascade_levels,
)
from ledgerlake.operators.constraints import (
    check_foreign_key as foreign_key_orphans,
)
from ledgerlake.operators.constraints import (
    check_not_null as not_null_counts,
)
from ledgerlake.operators.constraints import (
    constraint_report,
)
from ledgerlake.operators.history import (
    change_pct,
    history_row_number as number_history,
    latest_per_key as current_rows,
    latest_two,
    nth_latest as nth_latest_rows,
)
from ledgerlake.operators.periods import carry_forward, first_period, running
from ledgerlake.schemas import DEPARTMENTS, EMPLOYEES, SALARIES
from ledgerlake.sources.delimited import load_csv_table
from ledgerlake.sources.store import new_database, replace_table
from ledgerlake.sources.tables import SourceTables

REPORT_DATE = dt.date(2025, 1, 1)

CURRENT_SALARIES_SQL = """
current_salaries AS (
  SELECT employee_id, salary, effective_date FROM (
    SELECT employee_id, salary, effective_date,
           row_number() OVER (PARTITION BY employee_id
                              ORDER BY effective_date DESC, salary DESC) AS rn
    FROM salaries) WHERE rn = 1)"""


def current_salaries(salaries: DataFrame) -> DataFrame:
    """Current salary per employee id, the null group included."""
    return current_rows(salaries, "employee_id", "effective_date", "salary")


# ---------------------------------------------------------------- headline queries


def employee_tenure(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE, min_years: int = 5) -> DataFrame:
    """Employees whose whole 365-day years of service up to ``as_of`` exceed ``min_years``.

    ``working_years`` truncates, so a row is kept exactly when ``hire_date`` is at
    least ``(min_years + 1) * 365`` days before ``as_of``. That cutoff is also
    applied as a plain date comparison, which the Parquet scan can push down.
    """
    cutoff = as_of - dt.timedelta(days=(min_years + 1) * 365)
    employees = SourceTables(spark, root)["employees"]
    years = whole_years(date_diff_days(F.lit(as_of), "hire_date"))
    return (
        employees.where(F.col("hire_date") <= F.lit(cutoff))
        .select("name", years.alias("working_years"))
        .where(F.col("working_years") > min_years)
    )


EMPLOYEE_TENURE_SQL = """
SELECT name, CAST(trunc((DATE '2025-01-01' - hire_date) / 365) AS BIGINT) AS working_years
FROM employees
WHERE trunc((DATE '2025-01-01' - hire_date) / 365) > 5"""


def departments_above_average(spark: SparkSession, root: str) -> DataFrame:
    """Departments whose mean current salary is strictly above the overall mean.

    The overall mean runs over every current salary, the null group and ids
    missing from employees included; it is one scalar subquery.
    """
    t = SourceTables(spark, root)
    current = current_salaries(t["salaries"])
    overall = current.select(F.avg("salary")).scalar()
    employees = t["employees"].select(F.col("id").alias("employee_id"), "department_id")
    per_department = (
        current.join(employees, "employee_id")
        .groupBy("department_id")
        .agg(F.avg("salary").alias("avg_salary"))
    )
    departments = t["departments"].select(F.col("id").alias("department_id"), "name")
    return (
        per_department.where(F.col("avg_salary") > overall)
        .join(departments, "department_id")
        .select("department_id", "name", "avg_salary")
    )


DEPARTMENTS_ABOVE_AVERAGE_SQL = f"""
WITH {CURRENT_SALARIES_SQL},
dept AS (
  SELECT e.department_id, avg(c.salary) AS avg_salary
  FROM current_salaries c, employees e WHERE e.id = c.employee_id
  GROUP BY e.department_id)
SELECT a.department_id, d.name, a.avg_salary
FROM dept a, departments d
WHERE a.department_id = d.id
  AND a.avg_salary > (SELECT avg(salary) FROM current_salaries)"""


def top_paid_employees(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` highest current salaries of existing employees in existing departments.

    Ordered by salary descending, the smaller id first on ties; planned as one
    ``TakeOrderedAndProject`` after the joins.
    """
    t = SourceTables(spark, root)
    current = current_salaries(t["salaries"]).where(F.col("employee_id").isNotNull())
    employees = t["employees"].select(
        F.col("id").alias("employee_id"), F.col("name").alias("employee_name"), "department_id"
    )
    departments = t["departments"].select(
        F.col("id").alias("department_id"), F.col("name").alias("department_name")
    )
    return (
        current.join(employees, "employee_id")
        .join(departments, "department_id")
        .orderBy(F.desc("salary"), F.asc("employee_id"))
        .limit(k)
        .select("employee_id", "employee_name", "department_name", "salary")
    )


TOP_PAID_EMPLOYEES_SQL = f"""
WITH {CURRENT_SALARIES_SQL}
SELECT c.employee_id, e.name AS employee_name, d.name AS department_name, c.salary
FROM current_salaries c
JOIN employees e ON c.employee_id = e.id
JOIN departments d ON e.department_id = d.id
ORDER BY c.salary DESC, c.employee_id
LIMIT 5"""


def salary_increase_pct(spark: SparkSession, root: str) -> DataFrame:
    """Percentage change from each employee's previous salary to the current one.

    Null when the previous salary is 0; employees with one row, and ids missing
    from employees, give no row.
    """
    t = SourceTables(spark, root)
    pairs = change_pct(latest_two(t["salaries"]), "salary", "increase_pct")
    employees = t["employees"].select(F.col("id").alias("employee_id"), "name")
    return pairs.join(employees, "employee_id").select("name", "employee_id", "increase_pct")


HISTORY_PAIRS_SQL = """
ranked AS (
  SELECT employee_id, salary, effective_date,
         row_number() OVER (PARTITION BY employee_id
                            ORDER BY effective_date DESC, salary DESC) AS rn
  FROM salaries WHERE employee_id IS NOT NULL),
pairs AS (
  SELECT c.employee_id, c.salary AS current_salary, c.effective_date AS current_date,
         p.salary AS previous_salary, p.effective_date AS previous_date
  FROM ranked c JOIN ranked p ON c.employee_id = p.employee_id AND c.rn = 1 AND p.rn = 2)"""

SALARY_INCREASE_PCT_SQL = f"""
WITH {HISTORY_PAIRS_SQL}
SELECT e.name, p.employee_id,
       (p.current_salary - p.previous_salary) * 100.0 / NULLIF(p.previous_salary, 0) AS increase_pct
FROM pairs p JOIN employees e ON e.id = p.employee_id"""


# ---------------------------------------------------------------- building blocks


def group_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean current salary and head count per department id of existing employees."""
    t = SourceTables(spark, root)
    employees = t["employees"].select(F.col("id").alias("employee_id"), "department_id")
    return (
        current_salaries(t["salaries"])
        .join(employees, "employee_id")
        .groupBy("department_id")
        .agg(F.avg("salary").alias("avg_salary"), F.count(F.lit(1)).alias("employee_count"))
    )


GROUP_AVG_SQL = f"""
WITH {CURRENT_SALARIES_SQL}
SELECT e.department_id, avg(c.salary) AS avg_salary, count(*) AS employee_count
FROM current_salaries c JOIN employees e ON e.id = c.employee_id
GROUP BY e.department_id"""


def salary_band_distribution(spark: SparkSession, root: str, width: int = 10_000) -> DataFrame:
    """Current salaries per department and band of ``width``, next to the department's mean.

    Counts salaries of existing employees, in the department that the employees table
    gives; bands without a salary have no row. The mean comes from the bands' sums.
    """
    t = SourceTables(spark, root)
    employees = t["employees"].select(F.col("id").alias("employee_id"), "department_id")
    salary = F.col("salary").cast("bigint")
    bands = (
        current_salaries(t["salaries"]).join(employees, "employee_id")
        .groupBy("department_id", (salary - F.pmod(salary, F.lit(width))).alias("band_start"))
        .agg(F.count("*").alias("employee_count"), F.sum(salary).alias("_sum"))
    )
    department = Window.partitionBy("department_id")
    mean = F.sum("_sum").over(department).cast("double") / F.sum("employee_count").over(department)
    return bands.select("department_id", "band_start", "employee_count", mean.alias("avg_salary"))


SALARY_BAND_DISTRIBUTION_SQL = f"""
WITH {CURRENT_SALARIES_SQL},
placed AS (SELECT e.department_id, c.salary FROM current_salaries c JOIN employees e ON e.id = c.employee_id)
SELECT department_id, CAST(floor(salary / 10000.0) * 10000 AS BIGINT) AS band_start, count(*) AS employee_count,
       (SELECT avg(salary) FROM placed q WHERE q.department_id = p.department_id) AS avg_salary
FROM placed p GROUP BY 1, 2"""


def global_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean over all current salaries (not a mean of department means), with their count."""
    current = current_salaries(SourceTables(spark, root)["salaries"])
    return current.agg(F.avg("salary").alias("avg_salary"), F.count(F.lit(1)).alias("salary_count"))


GLOBAL_AVG_SQL = f"""
WITH {CURRENT_SALARIES_SQL}
SELECT avg(salary) AS avg_salary, count(*) AS salary_count FROM current_salaries"""


def shared_subquery(spark: SparkSession, root: str) -> DataFrame:
    """Current salaries together with their overall mean on every row.

    The current-salary result is one plan used twice: once as rows and once
    inside the scalar subquery for the mean.
    """
    current = current_salaries(SourceTables(spark, root)["salaries"])
    return current.select(
        "employee_id", "salary", "effective_date",
        current.select(F.avg("salary")).scalar().alias("overall_avg"),
    )


SHARED_SUBQUERY_SQL = f"""
WITH {CURRENT_SALARIES_SQL}
SELECT employee_id, salary, effective_date,
       (SELECT avg(salary) FROM current_salaries) AS overall_avg
FROM current_salaries"""


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """One newest salary row per employee id group, the null group included."""
    return current_salaries(SourceTables(spark, root)["salaries"])


LATEST_PER_KEY_SQL = f"WITH {CURRENT_SALARIES_SQL} SELECT * FROM current_salaries"


def history_row_number(spark: SparkSession, root: str) -> DataFrame:
    """Every salaries row numbered 1..n within its employee id, newest first."""
    return number_history(SourceTables(spark, root)["salaries"])


HISTORY_ROW_NUMBER_SQL = """
SELECT employee_id, salary, effective_date,
       CAST(row_number() OVER (PARTITION BY employee_id
                               ORDER BY effective_date DESC, salary DESC) AS INTEGER) AS rank
FROM salaries"""


def nth_latest(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """Each employee id group's ``n``-th newest salary row (the previous salary for n = 2)."""
    return nth_latest_rows(SourceTables(spark, root)["salaries"], n)


NTH_LATEST_SQL = """
SELECT employee_id, salary, effective_date FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id
                               ORDER BY effective_date DESC, salary DESC) AS rn
  FROM salaries) WHERE rn = 2"""


def history_self_join(spark: SparkSession, root: str) -> DataFrame:
    """Each employee's latest salary row paired with the one before it."""
    return latest_two(SourceTables(spark, root)["salaries"]).select(
        "employee_id", "current_salary", "current_date", "previous_salary", "previous_date"
    )


HISTORY_SELF_JOIN_SQL = f"WITH {HISTORY_PAIRS_SQL} SELECT * FROM pairs"


def percent_change(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded percentage change of each latest-two salary pair; null after a 0."""
    return change_pct(latest_two(SourceTables(spark, root)["salaries"])).select("employee_id", "pct")


PERCENT_CHANGE_SQL = f"""
WITH {HISTORY_PAIRS_SQL}
SELECT employee_id,
       (current_salary - previous_salary) * 100.0 / NULLIF(previous_salary, 0) AS pct
FROM pairs"""


def sort_multi_key(spark: SparkSession, root: str) -> DataFrame:
    """All salaries rows, employee id ascending (nulls first), then date descending.

    A global range-partitioned sort: each task sorts one key range.
    """
    return SourceTables(spark, root)["salaries"].orderBy(
        F.asc_nulls_first("employee_id"), F.desc("effective_date")
    )


SORT_MULTI_KEY_SQL = """
SELECT employee_id, salary, effective_date FROM salaries
ORDER BY employee_id ASC NULLS FIRST, effective_date DESC"""


def top_k(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` highest current salaries of non-null ids, smaller id first on ties."""
    current = current_salaries(SourceTables(spark, root)["salaries"])
    return (
        current.where(F.col("employee_id").isNotNull())
        .orderBy(F.desc("salary"), F.asc("employee_id"))
        .limit(k)
        .select("employee_id", "salary")
    )


TOP_K_SQL = f"""
WITH {CURRENT_SALARIES_SQL}
SELECT employee_id, salary FROM current_salaries WHERE employee_id IS NOT NULL
ORDER BY salary DESC, employee_id LIMIT 5"""


def inner_join(spark: SparkSession, root: str) -> DataFrame:
    """Salaries rows chained to their employee and department; unmatched rows drop."""
    t = SourceTables(spark, root)
    employees = t["employees"].select(
        F.col("id").alias("employee_id"), F.col("name").alias("employee_name"), "department_id"
    )
    departments = t["departments"].select(
        F.col("id").alias("department_id"), F.col("name").alias("department_name")
    )
    return (
        t["salaries"]
        .join(employees, "employee_id")
        .join(departments, "department_id")
        .select("employee_id", "salary", "effective_date", "employee_name", "department_id", "department_name")
    )


INNER_JOIN_SQL = """
SELECT s.employee_id, s.salary, s.effective_date, e.name AS employee_name,
       e.department_id, d.name AS department_name
FROM salaries s JOIN employees e ON s.employee_id = e.id
JOIN departments d ON e.department_id = d.id"""


def implicit_join(spark: SparkSession, root: str) -> DataFrame:
    """Employees listed beside departments with the key equality as a filter.

    Catalyst turns the filtered pair into an inner equi-join, never a product.
    """
    t = SourceTables(spark, root)
    e = t["employees"].alias("e")
    d = t["departments"].alias("d")
    return e.join(d, F.col("e.department_id") == F.col("d.id")).select(
        F.col("e.id").alias("id"), F.col("e.name").alias("name"), F.col("d.name").alias("department_name")
    )


IMPLICIT_JOIN_SQL = """
SELECT e.id, e.name, d.name AS department_name
FROM employees e, departments d WHERE e.department_id = d.id"""


def project_rename(spark: SparkSession, root: str) -> DataFrame:
    """Employees with renamed columns and the computed hire year."""
    return SourceTables(spark, root)["employees"].select(
        F.col("id").alias("employee_id"),
        F.col("name").alias("employee_name"),
        "department_id",
        F.year("hire_date").alias("hire_year"),
    )


PROJECT_RENAME_SQL = """
SELECT id AS employee_id, name AS employee_name, department_id,
       CAST(year(hire_date) AS INTEGER) AS hire_year
FROM employees"""


def filter_predicate(spark: SparkSession, root: str) -> DataFrame:
    """Salaries rows above 100,000 that took effect after 2024-01-01 (pushed to the scan)."""
    return SourceTables(spark, root)["salaries"].where(
        (F.col("salary") > 100000) & (F.col("effective_date") > F.lit(dt.date(2024, 1, 1)))
    )


FILTER_PREDICATE_SQL = """
SELECT * FROM salaries WHERE salary > 100000 AND effective_date > DATE '2024-01-01'"""


def filter_scalar_subquery(spark: SparkSession, root: str) -> DataFrame:
    """Employees whose first salary is strictly above the mean first salary."""
    employees = SourceTables(spark, root)["employees"]
    mean = employees.select(F.avg("first_salary")).scalar()
    return employees.where(F.col("first_salary") > mean).select("id", "name", "first_salary")


FILTER_SCALAR_SUBQUERY_SQL = """
SELECT id, name, first_salary FROM employees
WHERE first_salary > (SELECT avg(first_salary) FROM employees)"""


def date_diff_days_query(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Calendar days from each employee's hire date to ``as_of``."""
    return SourceTables(spark, root)["employees"].select(
        "id", date_diff_days(F.lit(as_of), "hire_date").alias("days")
    )


DATE_DIFF_DAYS_SQL = """
SELECT id, CAST(DATE '2025-01-01' - hire_date AS INTEGER) AS days FROM employees"""


def integer_divide_query(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Days of service and the whole 365-day years in them, truncated toward zero."""
    days = date_diff_days(F.lit(as_of), "hire_date")
    return SourceTables(spark, root)["employees"].select(
        "id", days.alias("days"), integer_divide(days, 365).alias("years")
    )


INTEGER_DIVIDE_SQL = """
SELECT id, CAST(DATE '2025-01-01' - hire_date AS INTEGER) AS days,
       CAST(trunc((DATE '2025-01-01' - hire_date) / 365) AS BIGINT) AS years
FROM employees"""


def nullable_string_query(spark: SparkSession, root: str) -> DataFrame:
    """Salaries' employee ids as text, nulls kept as nulls."""
    return SourceTables(spark, root)["salaries"].select(
        "employee_id", nullable_string("employee_id").alias("employee_id_text")
    )


NULLABLE_STRING_SQL = """
SELECT employee_id, CAST(employee_id AS VARCHAR) AS employee_id_text FROM salaries"""


# ---------------------------------------------------------------- constraints

WORKFORCE_NOT_NULL = {
    "departments": ["id", "name"],
    "employees": ["id", "name", "department_id", "first_salary", "hire_date"],
    "salaries": ["salary", "effective_date"],
}
WORKFORCE_UNIQUE = {"departments": ["id", "name"], "employees": ["id"]}
WORKFORCE_FOREIGN_KEYS = [
    ("employees", "department_id", "departments", "id"),
    ("salaries", "employee_id", "employees", "id"),
]


def workforce_constraint_report_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Every declared-constraint violation of the three workforce tables."""
    return constraint_report(tables, WORKFORCE_NOT_NULL, WORKFORCE_UNIQUE, WORKFORCE_FOREIGN_KEYS)


def workforce_constraint_report(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return workforce_constraint_report_of({n: t[n] for n in ("departments", "employees", "salaries")})


WORKFORCE_CONSTRAINT_REPORT_SQL = """
SELECT 'departments' AS table_name, 'not_null' AS check_name, c AS column_name,
       CAST(NULL AS VARCHAR) AS key_value, n AS row_count
FROM (SELECT 'id' AS c, count(*) FILTER (WHERE id IS NULL) AS n FROM departments
      UNION ALL SELECT 'name', count(*) FILTER (WHERE name IS NULL) FROM departments) WHERE n > 0
UNION ALL
SELECT 'employees', 'not_null', c, NULL, n
FROM (SELECT 'id' AS c, count(*) FILTER (WHERE id IS NULL) AS n FROM employees
      UNION ALL SELECT 'name', count(*) FILTER (WHERE name IS NULL) FROM employees
      UNION ALL SELECT 'department_id', count(*) FILTER (WHERE department_id IS NULL) FROM employees
      UNION ALL SELECT 'first_salary', count(*) FILTER (WHERE first_salary IS NULL) FROM employees
      UNION ALL SELECT 'hire_date', count(*) FILTER (WHERE hire_date IS NULL) FROM employees) WHERE n > 0
UNION ALL
SELECT 'salaries', 'not_null', c, NULL, n
FROM (SELECT 'salary' AS c, count(*) FILTER (WHERE salary IS NULL) AS n FROM salaries
      UNION ALL SELECT 'effective_date', count(*) FILTER (WHERE effective_date IS NULL) FROM salaries) WHERE n > 0
UNION ALL
SELECT 'departments', 'unique', 'id', CAST(id AS VARCHAR), count(*) FROM departments
GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'departments', 'unique', 'name', name, count(*) FROM departments
GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'employees', 'unique', 'id', CAST(id AS VARCHAR), count(*) FROM employees
GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'employees', 'foreign_key', 'department_id', CAST(department_id AS VARCHAR), count(*)
FROM employees WHERE department_id IS NOT NULL
  AND department_id NOT IN (SELECT id FROM departments WHERE id IS NOT NULL)
GROUP BY department_id
UNION ALL
SELECT 'salaries', 'foreign_key', 'employee_id', CAST(employee_id AS VARCHAR), count(*)
FROM salaries WHERE employee_id IS NOT NULL
  AND employee_id NOT IN (SELECT id FROM employees WHERE id IS NOT NULL)
GROUP BY employee_id"""


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Null counts of the salaries columns, one row per column even when zero."""
    return not_null_counts(SourceTables(spark, root)["salaries"], ["employee_id", "salary", "effective_date"])


CHECK_NOT_NULL_SQL = """
SELECT 'employee_id' AS column_name, count(*) FILTER (WHERE employee_id IS NULL) AS null_count FROM salaries
UNION ALL SELECT 'salary', count(*) FILTER (WHERE salary IS NULL) FROM salaries
UNION ALL SELECT 'effective_date', count(*) FILTER (WHERE effective_date IS NULL) FROM salaries"""


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """Salaries rows whose non-null employee id matches no employee."""
    t = SourceTables(spark, root)
    return foreign_key_orphans(t["salaries"], "employee_id", t["employees"], "id")


CHECK_FOREIGN_KEY_SQL = """
SELECT * FROM salaries s
WHERE s.employee_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM employees e WHERE e.id = s.employee_id)"""


def cascade_delete_tables(tables: dict[str, DataFrame], department_ids: DataFrame) -> dict[str, DataFrame]:
    """Departments, employees and salaries left after deleting ``department_ids``."""
    departments, employees, salaries = cascade_levels(
        [
            (tables["departments"], "id", None),
            (tables["employees"], "id", "department_id"),
            (tables["salaries"], None, "employee_id"),
        ],
        department_ids,
    )
    return {"departments": departments, "employees": employees, "salaries": salaries}


CASCADE_DELETE_SQL = """
SELECT * FROM salaries s
WHERE s.employee_id IS NULL
   OR s.employee_id NOT IN (SELECT id FROM employees WHERE department_id IN (3))"""


def cascade_delete(
    spark: SparkSession, root: str, department_ids: tuple[int, ...] = (3,), target: str | None = None
) -> DataFrame:
    """Delete departments with their employees and those employees' salaries.

    Stores the three remaining tables in the database ``target`` (a new one by
    default) and returns the remaining salaries as read back.
    """
    t = SourceTables(spark, root)
    ids = spark.createDataFrame([(int(i),) for i in department_ids], "id BIGINT")
    remaining = cascade_delete_tables({n: t[n] for n in ("departments", "employees", "salaries")}, ids)
    target = target or new_database(spark, "cascade_delete")
    for name, df in remaining.items():
        replace_table(df, f"{target}.{name}")
    return spark.table(f"{target}.salaries")


WORKFORCE_SCHEMAS = {"departments": DEPARTMENTS, "employees": EMPLOYEES, "salaries": SALARIES}


def load_workforce(spark: SparkSession, csv_paths: dict[str, str], target: str) -> DataFrame:
    """Load the three comma-separated workforce files, parents before children.

    Fields map to the declared schemas by position and a field that does not
    parse fails the load. Each typed table is stored in the database ``target`` as it
    is loaded, then the constraint violations as its table ``constraint_report``; violations are reported, they do not stop the
    load. Returns the loaded salaries as read back.
    """
    loaded = {}
    for name in ("departments", "employees", "salaries"):
        loaded[name] = load_csv_table(spark, csv_paths[name], WORKFORCE_SCHEMAS[name], f"{target}.{name}")
    replace_table(workforce_constraint_report_of(loaded), f"{target}.constraint_report")
    return loaded["salaries"]


# ---------------------------------------------------------------- payroll over time


def build_payroll_trend(
    salaries: DataFrame, employees: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Per year end and department: head count and mean current salary at that date.

    An employee's current salary at a year end is its newest salaries row
    effective on or before 31 December (the higher salary on equal dates); it
    counts in the department the employees table gives. All years come from
    one pass: each row is keyed to the first year end it counts at, and a
    running ``max`` of the packed (date, salary) key per employee carries the
    current salary forward, so the work is the rows plus employees x years.
    """
    years = list(range(first_year, last_year + 1))
    cutoffs = [dt.datetime(y + 1, 1, 1) for y in years]
    dated = salaries.where(F.col("employee_id").isNotNull()).withColumn(
        "period", first_period(F.col("effective_date").cast("timestamp_ntz"), cutoffs)
    ).where(F.col("period").isNotNull())
    per_period = dated.groupBy("employee_id", "period").agg(
        F.max(latest_date_then_int_key("effective_date", "salary")).alias("_key")
    )
    state = per_period.select(
        "employee_id", "period", F.max("_key").over(running(["employee_id"])).alias("_key")
    )
    current = carry_forward(state, ["employee_id"], len(years)).select(
        "employee_id", "period", unpack_int("_key").alias("salary")
    )
    staff = employees.select(F.col("id").alias("employee_id"), "department_id")
    return (
        current.join(staff, "employee_id")
        .groupBy("period", "department_id")
        .agg(F.count(F.lit(1)).alias("head_count"), F.avg("salary").alias("avg_salary"))
        .select(
            (F.col("period") + F.lit(first_year - 1)).cast("int").alias("year"),
            "department_id",
            "head_count",
            "avg_salary",
        )
    )


def department_payroll_trend(
    spark: SparkSession, root: str, first_year: int = 2000, last_year: int = 2024
) -> DataFrame:
    """Head count and mean current salary per department at each year end."""
    t = SourceTables(spark, root)
    return build_payroll_trend(t["salaries"], t["employees"], first_year, last_year)


DEPARTMENT_PAYROLL_TREND_SQL = """
WITH years AS (SELECT CAST(range AS INTEGER) AS year FROM range(2000, 2025)),
ranked AS (
  SELECT y.year, s.employee_id, s.salary,
         row_number() OVER (PARTITION BY y.year, s.employee_id
                            ORDER BY s.effective_date DESC, s.salary DESC) AS rn
  FROM years y JOIN salaries s
    ON s.employee_id IS NOT NULL AND s.effective_date <= make_date(y.year, 12, 31))
SELECT r.year, e.department_id, count(*) AS head_count, avg(r.salary) AS avg_salary
FROM ranked r JOIN employees e ON e.id = r.employee_id
WHERE r.rn = 1
GROUP BY r.year, e.department_id"""
