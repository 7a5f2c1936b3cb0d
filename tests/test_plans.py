"""Physical plans stay scalable: pushed filters, pruned columns, no Python, no products."""

from ledgerlake.plans import commerce as C
from ledgerlake.plans import workforce as W


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_tenure_cutoff_reaches_the_scan(spark, sf001):
    p = plan(W.employee_tenure(spark, sf001))
    assert "PushedFilters: [IsNotNull(hire_date), LessThanOrEqual(hire_date" in p
    assert "ReadSchema: struct<name:string,hire_date:date>" in p


def test_no_python_or_cartesian_products(spark, sf001):
    for df in [C.user_profile(spark, sf001), C.transaction_summary(spark, sf001), W.salary_increase_pct(spark, sf001),
               C.fanout_join(spark, sf001)]:
        p = plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in p


def test_latest_two_limits_before_the_shuffle(spark, sf001):
    p = plan(W.salary_increase_pct(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_current_salary_is_a_hash_aggregate(spark, sf001):
    p = plan(W.top_paid_employees(spark, sf001))
    assert "HashAggregate" in p and "SortAggregate" not in p


def scans(df, column):
    """Scans in the plan that read the column."""
    return sum(column in line for line in plan(df).splitlines() if "FileScan" in line)


def test_joins_read_the_transactions_once(spark, sf001):
    for query in (C.semi_join, C.fanout_join):
        assert scans(query(spark, sf001), "Transaction_ID") == 1


def test_facts_are_reduced_by_hash_aggregates(spark, sf001):
    for query in (C.user_profile, C.group_argmax):
        lines = plan(query(spark, sf001)).splitlines()
        for i, line in enumerate(lines):
            if "FileScan" in line:  # look at what stands above it, up to the shuffle
                above = []
                while "Exchange" not in lines[i]:
                    above.append(lines[i])
                    i -= 1
                assert not any("SortAggregate" in x for x in above) or "User_ID" in line and "Phone" in line


def test_required_columns_reach_the_scan_and_values_are_parsed_once(spark, sf001):
    p = plan(C.clean_sources(spark, sf001)["transactions"])
    assert "PushedFilters: [IsNotNull(Transaction_ID), Not(EqualTo(Transaction_ID,))" in p
    project = next(line for line in p.splitlines() if "Project [" in line)
    assert project.lower().count("try_cast") + project.lower().count("trycast") <= 3


def test_a_hot_key_is_split(spark, sf001):
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k", "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        many = spark.range(0, 200_000, 1, 8).selectExpr("if(id % 3 > 0, 7, id) AS k", "uuid() AS v")
        joined = many.join(spark.range(1000).withColumnRenamed("id", "k"), "k")
        joined.collect()
        assert "skew=true" in plan(joined)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
