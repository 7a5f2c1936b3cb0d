import pytest

from ledgerlake.plans import finance
from oracle import diff_rows, duckdb_rows

CASES = {
    "membership_cover": (finance.membership_cover, finance.MEMBERSHIP_COVER_SQL),
    "customer_retention": (finance.customer_retention, finance.CUSTOMER_RETENTION_SQL),
    "ledger_reconciliation": (finance.ledger_reconciliation, finance.LEDGER_RECONCILIATION_SQL),
    "merchant_fee_ledger": (finance.merchant_fee_ledger, finance.MERCHANT_FEE_LEDGER_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_result_sql(spark, data_dir, name, folder):
    query, sql = CASES[name]
    found = query(spark, f"{data_dir}/{folder}")
    names, expected = duckdb_rows(f"{data_dir}/{folder}", sql)
    assert found.columns == names
    assert diff_rows([tuple(row) for row in found.collect()], expected) is None


def test_reach_is_near_the_exact_number_and_adds_only_new_months(spark):
    import datetime as dt

    from ledgerlake.sources.store import new_database

    def bought(month, users):
        return [(user, dt.datetime(2024, month, 1 + user % 28)) for user in users]

    table = f"{new_database(spark, 'test')}.monthly_buyers"
    held = {1: range(3000), 2: range(2000, 5000), 5: range(100), 6: range(50, 9000)}
    for months in ((1, 2), (5,), (6, 6)):  # a month that arrives twice changes nothing
        rows = [row for month in months for row in bought(month, held[month])]
        finance.add_buyers(spark.createDataFrame(rows, "user_id long, timestamp timestamp_ntz"), table)
    found = {(row.last_month.month, row.span_months): row.buyers for row in finance.reach(spark.table(table)).collect()}
    assert found.keys() == {(month, span) for month in held for span in range(1, 13)}
    for (month, span), buyers in found.items():
        exact = len({user for x, users in held.items() if month - span < x <= month for user in users})
        assert abs(buyers - exact) <= 0.05 * exact


def test_memberships_without_a_real_end_are_charged_once(spark):
    import datetime as dt
    from decimal import Decimal

    far = dt.datetime(9999, 12, 31)
    transactions = spark.createDataFrame([(i, 1, Decimal(100), dt.datetime(2024, i, 2)) for i in (1, 3, 12)] * 2, "transaction_id long, user_id long, transaction_amount decimal(18,3), timestamp timestamp_ntz")
    purchases = spark.createDataFrame([(7, 1, "Basic", dt.datetime(2024, 3, 1), far)], "membership_id long, user_id long, membership_type string, purchase_date timestamp_ntz, expiry_date timestamp_ntz")
    rates = spark.createDataFrame([(1, "Basic", Decimal("2.5"))], "row_id long, membership_type string, mdr_percentage decimal(9,4)")
    found = finance.charged_transactions(transactions, purchases, rates).collect()
    assert sorted((row.transaction_id, row.mdr_fee) for row in found if row.mdr_fee) == [(3, Decimal("2.5")), (3, Decimal("2.5")), (12, Decimal("2.5")), (12, Decimal("2.5"))]
    assert len(found) == 6 and finance.charged_transactions(transactions.where("false"), purchases, rates).count() == 0
