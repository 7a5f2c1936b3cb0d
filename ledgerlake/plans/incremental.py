"""The user profile brought up to date from newly arrived rows alone.

Every column of the profile can be put together from parts: counts and sums add up, and
the first, last and latest facts are minima and maxima. So each day stores one row of such
parts per user, made from the day before's and from the rows that have arrived since.
Facts of users not yet known are kept too, and count once the user appears.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans.commerce import activity_facts, distinct_users, membership_facts, profile_columns, transaction_facts
from ledgerlake.sources.store import replace_table

# How two parts of each column become one.
PARTS = {
    "first_transaction_date": F.min,
    "last_transaction_date": F.max,
    "total_transactions": F.sum,
    "total_spent": F.sum,
    "last_purchase": F.max,
    "basic_membership_duration_days": F.sum,
    "premium_membership_duration_days": F.sum,
    "latest_activity": F.max,
}


class LaterDayStored(ValueError):
    """A day can be run again only while no later day builds on it."""


def add_arrivals(arrived: dict[str, DataFrame], before: DataFrame | None = None) -> DataFrame:
    """One row of parts per user from cleaned fact tables, put together with those stored ``before``."""
    new = (
        transaction_facts(arrived["transactions"])
        .unionByName(membership_facts(arrived["membership_purchases"]).withColumnRenamed("_last", "last_purchase"), allowMissingColumns=True)
        .unionByName(activity_facts(arrived["user_activity"]).withColumnRenamed("_last", "latest_activity"), allowMissingColumns=True)
    )
    parts = new if before is None else new.unionByName(before)
    return parts.groupBy("user_id").agg(*[joined(name).cast(new.schema[name].dataType).alias(name) for name, joined in PARTS.items()])


def profile_from_parts(users: DataFrame, parts: DataFrame) -> DataFrame:
    """The profile of all ``users`` (cleaned) from their stored parts."""
    last, latest = F.col("last_purchase"), F.col("latest_activity")
    named = parts.select(
        "*", last["_label"].alias("last_membership"), last["_time"].alias("last_membership_expiry_date"),
        latest["_label"].alias("last_activity"), latest["_time"].alias("last_activity_date"),
    )
    return profile_columns(distinct_users(users).join(named, "user_id", "left"))


def stored_days(spark: SparkSession, database: str) -> list[str]:
    """Names of the days' tables in ``database``, in order; unfinished ones have other names."""
    names = [row.tableName for row in spark.sql(f"SHOW TABLES IN {database} LIKE 'parts_*'").collect()]
    return sorted(name for name in names if re.fullmatch(r"parts_\d{8}", name))


def update_profile(users: DataFrame, arrived: dict[str, DataFrame], database: str, day: dt.date) -> DataFrame:
    """Add the fact rows that arrived on ``day`` to what ``database`` holds, and return the profile after it.

    ``users`` is the day's full list, ``arrived`` holds only new rows; all are cleaned. A
    day that is run again, or that stopped half-way, starts from the day before it and
    takes its own place, so nothing counts twice. Raises :class:`LaterDayStored` for a
    day before the last one stored.
    """
    spark, name = users.sparkSession, f"parts_{day:%Y%m%d}"
    days = stored_days(spark, database)
    if days and days[-1] > name:
        raise LaterDayStored(f"{days[-1]} builds on the days before it; {name} can no longer change")
    earlier = [x for x in days if x < name]
    before = spark.table(f"{database}.{earlier[-1]}") if earlier else None
    replace_table(add_arrivals(arrived, before), f"{database}.{name}")
    return profile_from_parts(users, spark.table(f"{database}.{name}"))
