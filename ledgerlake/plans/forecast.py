"""How likely each customer is to buy in the coming quarter.

A logistic regression learns from the quarter before the cut-off: what was known of each
customer when that quarter began, and whether they bought in it. The same facts as of the
cut-off then give the forecast, so no later row has a part in it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans.commerce import clean_sources
from ledgerlake.session import new_workspace

QUARTERS = (dt.datetime(2024, 7, 1), dt.datetime(2024, 10, 1), dt.datetime(2025, 1, 1))
SPANS = (30, 90, 365)  # days before a quarter over which events are counted


def moment(at: dt.datetime) -> Column:
    return F.lit(at).cast("timestamp_ntz")


def within(time: str, begin: dt.datetime, end: dt.datetime) -> Column:
    return (F.col(time) >= moment(begin)) & (F.col(time) < moment(end))


def counts(time: str, name: str, start: dt.datetime) -> list[Column]:
    """Events of the last 30, 90 and 365 days before ``start``, as logarithms: the first few tell the most."""
    return [F.log1p(F.count_if(within(time, start - dt.timedelta(days), start))).alias(f"{name}_{days}") for days in SPANS]


def customers_at(tables: dict[str, DataFrame], starts: list[tuple[dt.datetime, dt.datetime]]) -> tuple[list[DataFrame], list[str]]:
    """For each quarter (start, end): its customers so far, what was known of them, and whether they ``bought`` in it.

    Also gives the names of the columns that may be learned from. Each table is read and
    reduced to a row per user once, for all quarters together.
    """

    def spending(start: dt.datetime, end: dt.datetime) -> Column:
        before = F.col("timestamp") < moment(start)
        idle = F.datediff(moment(start), F.max(F.when(before, F.col("timestamp"))))
        known_for = F.datediff(moment(start), F.min(F.when(before, F.col("timestamp"))))
        return F.struct(
            (F.count_if(within("timestamp", start, end)) > 0).alias("bought"), F.log1p(idle).alias("idle"), F.log1p(known_for).alias("known_for"),
            *counts("timestamp", "purchases", start),
        )

    def terms(start: dt.datetime, end: dt.datetime) -> Column:
        held = (F.col("purchase_date") < moment(start)) & (F.col("expiry_date") > moment(start))
        return F.struct(F.log1p(F.count_if(held)).alias("memberships_held"), *counts("purchase_date", "memberships", start))

    def activity(start: dt.datetime, end: dt.datetime) -> Column:
        return F.struct(*counts("activity_date", "activities", start))

    def per_user(table: str, facts) -> DataFrame:
        return tables[table].groupBy("user_id").agg(*[facts(*quarter).alias(f"{table}_{i}") for i, quarter in enumerate(starts)])

    joined = per_user("transactions", spending).join(per_user("membership_purchases", terms), "user_id", "left").join(per_user("user_activity", activity), "user_id", "left")
    store = f"{new_workspace(joined.sparkSession, 'customers')}/rows"
    joined.write.parquet(store)  # learned from, then predicted from
    joined = joined.sparkSession.read.parquet(store)
    frames = [joined.select("user_id", *[f"{table}_{i}.*" for table in ("transactions", "membership_purchases", "user_activity")]).where("idle IS NOT NULL") for i in range(len(starts))]
    learned_from = [name for name in frames[0].columns if name not in ("user_id", "bought")]
    return [frame.fillna(0.0, learned_from) for frame in frames], learned_from


def forecast(tables: dict[str, DataFrame], learn: dt.datetime, cutoff: dt.datetime, end: dt.datetime) -> DataFrame:
    """``user_id, probability, bought`` of everyone with a transaction before ``cutoff`` (cleaned tables).

    ``bought`` tells whether the customer bought from ``cutoff`` until ``end``; the model
    learns from what happened between ``learn`` and ``cutoff``. One made-up buyer and one
    non-buyer without any history join the learned rows, so that a forecast is defined,
    at one half, even where nobody was a customer before ``learn``.
    """
    (past, present), names = customers_at(tables, [(learn, cutoff), (cutoff, end)])
    spark = past.sparkSession
    prior = spark.range(2).select((F.col("id") == 1).alias("bought"), *[F.lit(0.0).alias(name) for name in names])
    gather = VectorAssembler(inputCols=names, outputCol="known")
    learned = gather.transform(past.select("bought", *names).union(prior)).select(F.col("bought").cast("double").alias("label"), "known")
    model = LogisticRegression(featuresCol="known", probabilityCol="chances", regParam=1e-3, tol=1e-8).fit(learned)
    return model.transform(gather.transform(present)).select("user_id", vector_to_array("chances")[1].alias("probability"), "bought")


def repurchase_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's chance of a purchase in the last quarter of 2024, next to what happened."""
    return forecast(clean_sources(spark, root), *QUARTERS)
