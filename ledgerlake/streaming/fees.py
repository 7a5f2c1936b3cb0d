"""Discount fees per day and membership type, while transactions and purchases arrive as two streams.

Each stream stores its cleaned rows as they come. A customer's month is charged anew
whenever a batch brings a transaction of that month or a purchase that covers part of it,
from all rows stored so far, so a purchase that arrives late corrects what was counted.
The totals of a customer's month replace the earlier ones, which makes a repeated batch
harmless, and a customer with very many transactions is still spread over months.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.cleaning import clean_source
from ledgerlake.plans.finance import MERCHANT_FEE_LEDGER_SQL, charged_transactions, month_of
from ledgerlake.schemas import COMMERCE_SOURCES
from ledgerlake.session import new_workspace
from ledgerlake.sources.folders import names_like, path_exists
from ledgerlake.sources.tables import read_source
from ledgerlake.streaming.running import cleaned_stream, latest_changes, run_batches

TOTAL = "struct<day:date,membership_type:string,transaction_count:bigint,total_amount:decimal(18,3),mdr_fee:decimal(18,3)>"
STORED = f"user_id bigint, month date, totals array<{TOTAL}>"


def arrived(spark: SparkSession, folder: str, table: str, like: DataFrame) -> DataFrame:
    """The rows that a stream has stored so far: of each batch, one complete attempt."""
    attempts = {}
    for batch in sorted(names_like(spark, f"{folder}/{table}/batch-*")):
        for attempt in sorted(names_like(spark, f"{folder}/{table}/{batch}/*"), reverse=True):
            if path_exists(spark, f"{folder}/{table}/{batch}/{attempt}/_SUCCESS"):
                attempts[batch] = f"{folder}/{table}/{batch}/{attempt}"
    if not attempts:
        return spark.createDataFrame([], like.schema)
    return spark.read.schema(like.schema).parquet(*attempts.values())


def covered_months(purchases: DataFrame, transactions: DataFrame) -> DataFrame:
    """``(user_id, month)`` of the stored transactions that a purchase may cover."""
    bought = purchases.where("expiry_date > purchase_date").select(
        "user_id", month_of("purchase_date").alias("_from"), month_of("expiry_date").alias("_to")
    ).distinct()
    months = transactions.select("user_id", month_of("timestamp").alias("month")).distinct()
    return months.join(bought, "user_id").where("month BETWEEN _from AND _to").select("user_id", "month").distinct()


def totals_by_month(transactions: DataFrame, purchases: DataFrame, rates: DataFrame) -> DataFrame:
    """Each customer's month with its totals per day and membership type."""
    charged = charged_transactions(transactions, purchases, rates)
    daily = charged.groupBy("user_id", month_of("timestamp").alias("month"), F.to_date("timestamp").alias("day"), "membership_type").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("transaction_amount").cast("decimal(18,3)").alias("total_amount"),
        F.sum("mdr_fee").cast("decimal(18,3)").alias("mdr_fee"),
    )
    return daily.groupBy("user_id", "month").agg(
        F.collect_list(F.struct("day", "membership_type", "transaction_count", "total_amount", "mdr_fee")).alias("totals")
    )


def accrue_fees(transactions: DataFrame, purchases: DataFrame, rates: DataFrame, folder: str) -> DataFrame:
    """Take in everything that has arrived on both streams; return the totals per day and type.

    ``transactions`` and ``purchases`` are cleaned streams, ``rates`` the cleaned table.
    Progress lies in ``folder``; calling again goes on from there, also after a stop.
    """
    spark = rates.sparkSession
    stored_as = spark.createDataFrame([], STORED)
    keys = ["user_id", "month"]

    def take_in(table: str, stream: DataFrame) -> None:
        def write_batch(batch: DataFrame, batch_id: int) -> None:
            own = batch.sparkSession
            attempt = f"{folder}/{table}/batch-{batch_id:012d}/{uuid.uuid4().hex}"
            batch.write.parquet(attempt)
            new = own.read.schema(batch.schema).parquet(attempt)
            sales, terms = arrived(own, folder, "transactions", transactions), arrived(own, folder, "purchases", purchases)
            touched = new.select("user_id", month_of("timestamp").alias("month")).distinct() if table == "transactions" else covered_months(new, sales)
            due = sales.withColumn("month", month_of("timestamp")).join(touched, keys, "left_semi").drop("month")
            held = terms.join(touched.select("user_id").distinct(), "user_id", "left_semi").select(*terms.columns)
            totals = totals_by_month(due.select(*sales.columns), held, rates)
            # Numbers of both streams in one order: every batch sees all that was stored before it.
            number = len(names_like(own, f"{folder}/*/batch-*/*"))
            totals.withColumn("batch", F.lit(number)).write.partitionBy("batch").mode("append").parquet(f"{folder}/output/changes")

        run_batches(stream, write_batch, f"{folder}/checkpoints/{table}")

    take_in("purchases", purchases)
    take_in("transactions", transactions)
    daily = latest_changes(spark, f"{folder}/output", keys, stored_as).select(F.inline("totals"))
    return daily.groupBy("day", "membership_type").agg(
        F.sum("transaction_count").alias("transaction_count"), F.sum("total_amount").cast("decimal(18,3)").alias("total_amount"),
        F.sum("mdr_fee").cast("decimal(18,3)").alias("mdr_fee"),
    )


def fee_accrual_stream(spark: SparkSession, root: str, workspace: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Fees earned per day and membership type, from transactions and purchases read as streams."""
    streams = [cleaned_stream(spark, root, table, files_per_batch) for table in ("transactions", "membership_purchases")]
    rates = clean_source(read_source(spark, root, "mdr_data"), COMMERCE_SOURCES["mdr_data"])
    return accrue_fees(*streams, rates, workspace or new_workspace(spark, "fee_accrual_stream"))


FEE_ACCRUAL_STREAM_SQL = f"""
SELECT CAST(timestamp AS DATE) AS day, membership_type, count(*) AS transaction_count,
       CAST(sum(transaction_amount) AS DECIMAL(18,3)) AS total_amount, CAST(sum(mdr_fee) AS DECIMAL(18,3)) AS mdr_fee
FROM ({MERCHANT_FEE_LEDGER_SQL}) GROUP BY 1, 2"""
