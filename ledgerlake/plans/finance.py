"""Finance and membership reports over the cleaned commerce tables.

Each report reduces transactions per user, month or distinct row before it joins them,
so an account that holds a large share of the rows is never handled whole by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.scalars import elapsed_days, ntz_epoch_micros, strict_number
from ledgerlake.operators.aggregates import money_times_rate
from ledgerlake.plans.commerce import CLEAN_SOURCES_SQL, clean_sources
from ledgerlake.schemas import COMMERCE_SOURCES
from ledgerlake.sources.store import append_rows, ensure_table, new_database
from ledgerlake.sources.tables import SourceTables


def month_of(time: str) -> Column:
    return F.trunc(F.to_date(time), "month")


def membership_cover(spark: SparkSession, root: str) -> DataFrame:
    """Each user's unbroken periods of membership, whatever the types.

    Purchases that overlap or touch belong to one period, also through others between
    them. Purchases that do not expire after their date cover nothing.
    """
    purchases = clean_sources(spark, root)["membership_purchases"].where("expiry_date > purchase_date")
    starts = purchases.groupBy("user_id", "purchase_date").agg(F.max("expiry_date").alias("_end"), F.count("*").alias("_rows"))
    by_start = Window.partitionBy("user_id").orderBy("purchase_date")
    covered_to = F.max("_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("purchase_date") > covered_to, F.lit(True))
    numbered = starts.withColumn("_opens", opens).withColumn("_period", F.count_if("_opens").over(by_start))
    return numbered.groupBy("user_id", "_period").agg(
        F.min("purchase_date").alias("cover_start"), F.max("_end").alias("cover_end"), F.sum("_rows").alias("purchases")
    ).select("user_id", "cover_start", "cover_end", "purchases", elapsed_days("cover_start", "cover_end").alias("covered_days"))


MEMBERSHIP_COVER_SQL = f"""
WITH {CLEAN_SOURCES_SQL},
valid AS (SELECT user_id, purchase_date AS s, expiry_date AS e FROM c_purchases WHERE expiry_date > purchase_date),
opening AS (SELECT DISTINCT user_id, s FROM valid v
            WHERE NOT EXISTS (SELECT 1 FROM valid o WHERE o.user_id = v.user_id AND o.s < v.s AND o.e >= v.s)),
placed AS (SELECT v.*, (SELECT max(o.s) FROM opening o WHERE o.user_id = v.user_id AND o.s <= v.s) AS cover_start FROM valid v)
SELECT user_id, cover_start, max(e) AS cover_end, count(*) AS purchases,
       CAST(floor((epoch_us(max(e)) - epoch_us(cover_start)) / 86400000000.0) AS BIGINT) AS covered_days
FROM placed GROUP BY user_id, cover_start"""


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per month of first purchase and later month: how many of its customers bought, and their spend."""
    transactions = clean_sources(spark, root)["transactions"]
    monthly = transactions.groupBy("user_id", month_of("timestamp").alias("_month")).agg(F.sum("transaction_amount").alias("_amount"))
    first = F.min("_month").over(Window.partitionBy("user_id"))
    since = F.months_between("_month", "cohort_month").cast("int").alias("months_since")
    cohorts = monthly.withColumn("cohort_month", first).groupBy("cohort_month", since).agg(
        F.count("*").alias("active_users"), F.sum("_amount").cast("decimal(18,3)").alias("amount")
    )
    users = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return cohorts.select("cohort_month", "months_since", users.alias("cohort_users"), "active_users", "amount")


CUSTOMER_RETENTION_SQL = f"""
WITH {CLEAN_SOURCES_SQL},
firsts AS (SELECT user_id, CAST(date_trunc('month', min(timestamp)) AS DATE) AS cohort_month FROM c_transactions GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM firsts GROUP BY cohort_month)
SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, CAST(t.timestamp AS DATE)) AS INT) AS months_since,
       any_value(s.cohort_users) AS cohort_users, count(DISTINCT t.user_id) AS active_users,
       CAST(sum(t.transaction_amount) AS DECIMAL(18,3)) AS amount
FROM c_transactions t JOIN firsts f USING (user_id) JOIN sizes s ON s.cohort_month = f.cohort_month GROUP BY 1, 2"""


def ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """What becomes of every raw transaction: rejected, of a known user, or of an unknown one.

    Next to the rows and their amount stand the pairs with memberships and rates that
    they give in the transaction summary, which explains why its totals differ from the
    user profile's.
    """
    cleaned, raw = clean_sources(spark, root), SourceTables(spark, root)["transactions"]
    blank = F.lit(False)
    for column in COMMERCE_SOURCES["transactions"].required_columns:
        blank = blank | F.col(column).isNull() | (F.col(column) == "")
    rejected = raw.where(blank).agg(
        F.count("*").alias("_rows"), F.sum(strict_number("Transaction_Amount")).alias("_amount"), F.lit(0).cast("bigint").alias("_pairs")
    ).select(F.lit("rejected").alias("outcome"), "_rows", "_amount", "_pairs")
    per_user = cleaned["transactions"].groupBy("user_id").agg(F.count("*").alias("_rows"), F.sum("transaction_amount").alias("_amount"))
    rates = cleaned["mdr_data"].groupBy("membership_type").agg(F.count("*").alias("_rates"))
    pairs = cleaned["membership_purchases"].join(rates, "membership_type").groupBy("user_id").agg(F.sum("_rates").alias("_pairs"))
    known = cleaned["users"].select("user_id").distinct().withColumn("_known", F.lit(True))
    kept = per_user.join(pairs, "user_id", "left").join(known, "user_id", "left").select(
        F.when(F.col("_known"), "known_user").otherwise("unknown_user").alias("outcome"), "_rows", "_amount", F.coalesce("_pairs", F.lit(0)).alias("_pairs")
    )
    every = spark.createDataFrame([(x,) for x in ("rejected", "known_user", "unknown_user")], "outcome string")
    nothing = every.select("outcome", F.lit(0).alias("_rows"), F.lit(0).alias("_amount"), F.lit(0).alias("_pairs"))
    zero = F.lit(0)
    return kept.union(rejected).union(nothing).groupBy("outcome").agg(
        F.sum("_rows").cast("bigint").alias("transaction_rows"),
        F.coalesce(F.sum("_amount"), zero).cast("decimal(18,3)").alias("amount"),
        F.sum(F.col("_rows") * F.col("_pairs")).cast("bigint").alias("summary_rows"),
        F.coalesce(F.sum(F.col("_amount").cast("decimal(18,3)") * F.col("_pairs").cast("decimal(10,0)")), zero).cast("decimal(18,3)").alias("summary_amount"),
    )


LEDGER_RECONCILIATION_SQL = f"""
WITH {CLEAN_SOURCES_SQL},
pairs AS (SELECT m.user_id, count(*) AS n FROM c_purchases m JOIN c_rates r ON r.membership_type = m.membership_type GROUP BY 1),
kept AS (SELECT CASE WHEN t.user_id IN (SELECT user_id FROM c_users) THEN 'known_user' ELSE 'unknown_user' END AS outcome,
                t.transaction_amount AS amount, coalesce(p.n, 0) AS n FROM c_transactions t LEFT JOIN pairs p USING (user_id)),
lost AS (SELECT 'rejected' AS outcome, CAST(NULLIF(Transaction_Amount, '') AS DECIMAL(18,3)) AS amount, 0 AS n FROM transactions
         WHERE NULLIF(Transaction_ID, '') IS NULL OR NULLIF(User_ID, '') IS NULL OR NULLIF(Transaction_Amount, '') IS NULL OR NULLIF(Timestamp, '') IS NULL),
every AS (SELECT unnest(['rejected', 'known_user', 'unknown_user']) AS outcome)
SELECT e.outcome, count(x.outcome) AS transaction_rows, CAST(coalesce(sum(x.amount), 0) AS DECIMAL(18,3)) AS amount,
       CAST(coalesce(sum(x.n), 0) AS BIGINT) AS summary_rows, CAST(coalesce(sum(x.amount * x.n), 0) AS DECIMAL(18,3)) AS summary_amount
FROM every e LEFT JOIN (SELECT * FROM kept UNION ALL SELECT * FROM lost) x USING (outcome) GROUP BY e.outcome"""


def merchant_fee_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction once, with the fee at the rate of the membership in force at that moment.

    Of several memberships the one that expires last counts, then the smaller id, then
    the smaller type. Equal transactions are looked up once, under their month, so only
    memberships of that user and month are compared. A membership is listed only under
    months between the first and the last transaction, so one without a real end costs no
    more than others.
    """
    cleaned = clean_sources(spark, root)
    return charged_transactions(cleaned["transactions"], cleaned["membership_purchases"], cleaned["mdr_data"])


def charged_transactions(transactions: DataFrame, purchases: DataFrame, rates: DataFrame) -> DataFrame:
    """:func:`merchant_fee_ledger` over cleaned tables."""
    columns = transactions.columns
    distinct = transactions.groupBy(*columns).agg(F.count("*").cast("int").alias("_copies"))
    bought = purchases.where("expiry_date > purchase_date")
    first, last = (transactions.agg(f(month_of("timestamp"))).scalar() for f in (F.min, F.max))
    bought = bought.withColumns({"_from": F.greatest(month_of("purchase_date"), first), "_to": F.least(month_of("expiry_date"), last)})
    months = F.sequence("_from", "_to", F.expr("interval 1 month"))
    bought = bought.where("_from <= _to").withColumn("_month", F.explode(months)).drop("_from", "_to").withColumnRenamed("user_id", "_holder").distinct()
    in_force = (
        (F.col("user_id") == F.col("_holder")) & (month_of("timestamp") == F.col("_month"))
        & (F.col("purchase_date") <= F.col("timestamp")) & (F.col("timestamp") < F.col("expiry_date"))
    )
    order = F.struct((-ntz_epoch_micros("expiry_date")).alias("_last"), "membership_id", "membership_type")
    best = F.min(F.when(F.col("_holder").isNotNull(), order)).alias("_best")
    charged = distinct.join(bought, in_force, "left").groupBy(*columns, "_copies").agg(best)
    first_rates = rates.groupBy("membership_type").agg(F.min_by("mdr_percentage", "row_id").alias("mdr_percentage"))
    return (
        charged.select(*columns, "_copies", "_best.membership_id", "_best.membership_type").join(first_rates, "membership_type", "left")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(
            "transaction_id", "user_id", "timestamp", "transaction_amount", "membership_id", "membership_type", "mdr_percentage",
            money_times_rate(F.col("transaction_amount"), F.col("mdr_percentage")).alias("mdr_fee"),
        )
    )


MERCHANT_FEE_LEDGER_SQL = f"""
WITH {CLEAN_SOURCES_SQL},
numbered AS (SELECT *, row_number() OVER () AS n FROM c_transactions),
held AS (SELECT t.n, m.membership_id, m.membership_type FROM numbered t
         JOIN c_purchases m ON m.user_id = t.user_id AND m.purchase_date <= t.timestamp AND t.timestamp < m.expiry_date
         QUALIFY row_number() OVER (PARTITION BY t.n ORDER BY m.expiry_date DESC, m.membership_id, m.membership_type) = 1),
rates AS (SELECT membership_type, arg_min(mdr_percentage, row_id) AS mdr_percentage FROM c_rates GROUP BY 1)
SELECT t.transaction_id, t.user_id, t.timestamp, t.transaction_amount, h.membership_id, h.membership_type, r.mdr_percentage,
       CAST(round(t.transaction_amount * r.mdr_percentage * 0.01, 3) AS DECIMAL(18,3)) AS mdr_fee
FROM numbered t LEFT JOIN held h USING (n) LEFT JOIN rates r ON r.membership_type = h.membership_type"""


# ---------------------------------------------------------------- customers over spans of months

SKETCH_BITS = 14  # a standard error of 0.8 percent, in at most 16 KB a month


def add_buyers(transactions: DataFrame, table: str) -> None:
    """Add a summary of each month's buyers in newly arrived transactions to the stored table.

    Summaries can be united, so those stored before stay as they are, and a month may
    have several. Counting a transaction again changes nothing.
    """
    monthly = transactions.groupBy(month_of("timestamp").alias("month")).agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("buyers"))
    ensure_table(transactions.sparkSession, table, monthly.schema)
    append_rows(monthly, table)


def reach(summaries: DataFrame, longest: int = 12) -> DataFrame:
    """Distinct buyers of the 1 to ``longest`` months up to each month, from monthly summaries alone."""
    monthly = summaries.groupBy("month").agg(F.hll_union_agg("buyers").alias("buyers"))
    later = monthly.select("buyers", "month", F.explode(F.sequence(F.lit(0), F.lit(longest - 1))).alias("_since"))
    later = later.select("buyers", F.add_months("month", F.col("_since")).alias("last_month"), F.explode(F.sequence(F.col("_since") + 1, F.lit(longest))).alias("span_months"))
    united = later.groupBy("last_month", "span_months").agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("buyers"))
    return united.join(monthly.select(F.col("month").alias("last_month")), "last_month", "left_semi")


def buyer_reach(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """How many different customers bought within the last 1 to 12 months, for every month.

    Each month's buyers are summarised once and stored in ``table`` (a new one by default);
    every span is answered from there.
    """
    table = table or f"{new_database(spark, 'buyer_reach')}.monthly_buyers"
    add_buyers(clean_sources(spark, root)["transactions"], table)
    return reach(spark.table(table))


def membership_transitions(spark: SparkSession, root: str) -> DataFrame:
    """What holders of each membership type buy next, and how many days after expiry on average.

    Purchases equal in all columns count once. The last purchase of a customer has a null
    next type.
    """
    purchases = clean_sources(spark, root)["membership_purchases"].distinct()
    in_order = Window.partitionBy("user_id").orderBy("purchase_date", "membership_id", "membership_type", "expiry_date")
    following = purchases.select(
        "membership_type", F.lead("membership_type").over(in_order).alias("next_membership_type"),
        "expiry_date", F.lead("purchase_date").over(in_order).alias("_next"),
    )
    return following.groupBy("membership_type", "next_membership_type").agg(
        F.count(F.lit(1)).alias("purchases"), F.avg(elapsed_days("expiry_date", "_next")).alias("avg_gap_days")
    )


MEMBERSHIP_TRANSITIONS_SQL = f"""
WITH {CLEAN_SOURCES_SQL},
placed AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY purchase_date, membership_id, membership_type, expiry_date) AS n
           FROM (SELECT DISTINCT * FROM c_purchases))
SELECT a.membership_type, b.membership_type AS next_membership_type, count(*) AS purchases,
       avg(floor((epoch_us(b.purchase_date) - epoch_us(a.expiry_date)) / 86400000000.0)) AS avg_gap_days
FROM placed a LEFT JOIN placed b ON b.user_id = a.user_id AND b.n = a.n + 1 GROUP BY 1, 2"""
