"""Fees kept from two streams equal those over whole tables, whichever stream is ahead."""

import datetime as dt
import random
import shutil
from pathlib import Path

from pyspark.sql import functions as F

from ledgerlake.operators.cleaning import clean_source
from ledgerlake.plans.finance import charged_transactions
from ledgerlake.schemas import COMMERCE_SOURCES
from ledgerlake.sources.tables import read_source
from ledgerlake.streaming import fees

COLUMNS = {
    "transactions": "Transaction_ID string, User_ID string, Transaction_Amount string, Timestamp string",
    "membership_purchases": "Membership_ID string, User_ID string, Membership_Type string, Purchase_Date string, Expiry_Date string",
}


def made_up(make: random.Random) -> dict[str, list[tuple]]:
    """Raw rows of both tables, invented for the test."""
    start = dt.datetime(2024, 1, 1)

    def at() -> dt.datetime:
        return start + dt.timedelta(hours=make.randrange(24 * 200))

    sales = [(str(i), str(make.randrange(5)), f"{make.randrange(-500, 9999) / 100}", f"{at()}") for i in range(240)]
    bought = [(str(i), str(make.randrange(5)), make.choice(("Basic", "Premium", "Gold")), begin := at(), begin + dt.timedelta(days=make.choice((-2, 30, 90)))) for i in range(24)]
    return {"transactions": sales + sales[:9], "membership_purchases": [(*row[:3], f"{row[3]}", f"{row[4]}") for row in bought]}


def test_late_purchases_correct_earlier_fees(spark, scratch):
    rows, source, folder = made_up(random.Random(10)), f"{scratch}/source", f"{scratch}/fees"

    def arrive(table: str, low: int, high: int) -> None:
        part = spark.createDataFrame(rows[table][low:high], COLUMNS[table])
        part.coalesce(1).write.mode("append").parquet(f"{source}/{table}.parquet")

    rates = spark.createDataFrame([(1, "Basic", "2.5"), (2, "Premium", "1.25"), (3, "Basic", "9")], "row_id bigint, Membership_Type string, MDR_Percentage string")
    rates.write.parquet(f"{source}/mdr_data.parquet")
    arrive("membership_purchases", 0, 4)
    arrive("transactions", 0, 120)
    for table, low, high in (("membership_purchases", 4, 24), ("transactions", 120, 249)):  # all purchases of the second half come late
        found = fees.fee_accrual_stream(spark, source, folder, files_per_batch=1)
        arrive(table, low, high)
    # As a stop leaves them: a batch stored twice, and one stored in part.
    first = next(Path(folder, "transactions").glob("batch-*/*"))
    shutil.copytree(first, first.with_name("second"))
    shutil.copytree(first, first.with_name("0-partial"), ignore=shutil.ignore_patterns("*_SUCCESS*"))
    found = fees.fee_accrual_stream(spark, source, folder, files_per_batch=1)
    again = fees.fee_accrual_stream(spark, source, folder, files_per_batch=1)  # nothing new

    read = {name: clean_source(read_source(spark, source, name), COMMERCE_SOURCES[name]) for name in (*COLUMNS, "mdr_data")}
    charged = charged_transactions(read["transactions"], read["membership_purchases"], read["mdr_data"])
    expected = charged.groupBy(F.to_date("timestamp"), "membership_type").agg(
        F.count("*"), F.sum("transaction_amount").cast("decimal(18,3)"), F.sum("mdr_fee").cast("decimal(18,3)")
    )
    wanted = sorted(map(str, map(tuple, expected.collect())))
    assert sorted(map(str, map(tuple, found.collect()))) == wanted == sorted(map(str, map(tuple, again.collect())))
    assert sum(row.transaction_count for row in found.collect()) == 249
