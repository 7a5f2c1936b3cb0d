"""Commerce ETL: cleaned sources, the user profile and the transaction summary.

``clean_sources`` gives the five cleaned tables lazily. ``build_user_profile``
and ``build_transaction_summary`` take cleaned DataFrames, so the same code
serves daily runs, point-in-time snapshots and tests. The public functions of
(session, data root) are the published queries; ``*_SQL`` constants state
their results in SQL over the raw stored tables for comparison in DuckDB.

Scale notes. Facts are reduced to one row per user (or per user and type)
before any join, with map-side partial aggregation, so the wholesale account
that holds a tenth of all transactions never lands whole in one task. The
revenue summary never builds the many-to-many pairs of transactions and
purchases: it multiplies per-user counts and sums instead, which is exact for
decimals.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.scalars import (
    elapsed_days,
    fill_zero,
    lenient_int,
    parse_timestamp,
    split_string,
    strict_number,
)
from ledgerlake.operators.aggregates import (
    best_label,
    first_row,
    first_row_value,
    group_count_sum,
    group_min_max,
    latest_by,
    money_times_rate,
    pivot_sum as pivot_durations,
    rate_weighted_sum as weighted_sum,
)
from ledgerlake.operators.cleaning import (
    blank_to_null as blanks_to_null,
    clean_source,
    conform_schema as conform,
    drop_missing_required as drop_missing,
    lowercase_columns as lower_names,
    rejected_rows,
)
from ledgerlake.operators.constraints import check_unique as unique_violations
from ledgerlake.operators.joins import left_enrich as enrich, semi_join as keep_keys
from ledgerlake.operators.periods import carry_forward, every_period, in_periods, running
from ledgerlake.schemas import COMMERCE_SOURCES, PROFILE_MEMBERSHIP_TYPES, USER_PROFILE
from ledgerlake.sources.delimited import sheet_headers, split_sheet, stage_sheets
from ledgerlake.sources.store import new_database, replace_table
from ledgerlake.sources.tables import SourceTables, table_extract as read_as_stored

# Event-time column of each fact table, used for point-in-time snapshots.
FACT_TIME = {
    "transactions": "timestamp",
    "membership_purchases": "purchase_date",
    "user_activity": "activity_date",
}


# Id, time and end of each event, by fact table.
EVENT_COLUMNS = {
    "transactions": ("transaction_id", "timestamp", None),
    "membership_purchases": ("membership_id", "purchase_date", "expiry_date"),
    "user_activity": ("activity_id", "activity_date", None),
}


def clean_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five cleaned commerce tables, lazily, keyed by table name."""
    t = SourceTables(spark, root)
    return {name: clean_source(t[name], spec) for name, spec in COMMERCE_SOURCES.items()}


def facts_before(tables: dict[str, DataFrame], cutoff: dt.datetime | None) -> dict[str, DataFrame]:
    """Fact tables restricted to rows whose own time is before ``cutoff``."""
    if cutoff is None:
        return dict(tables)
    out = dict(tables)
    for name, col in FACT_TIME.items():
        out[name] = tables[name].where(F.col(col) < F.lit(cutoff).cast("timestamp_ntz"))
    return out


# ---------------------------------------------------------------- user profile


PERSON = ("name", "email", "phone")


def distinct_users(users: DataFrame) -> DataFrame:
    """One row per user id: the smallest by name, then email, then phone, nulls last.

    :func:`users_set_aside` gives the rows that lose.
    """
    ordered = F.struct(*[x for name in PERSON for x in (F.col(name).isNull().alias(f"_no_{name}"), F.col(name))])
    per_id = users.groupBy("user_id").agg(F.min(ordered).alias("_person"))
    return per_id.select("user_id", *[F.col(f"_person.{name}").alias(name) for name in PERSON])


def users_set_aside(users: DataFrame) -> DataFrame:
    """Distinct users rows that differ from the one that counts for their user id."""
    kept = distinct_users(users).select("user_id", F.struct(*PERSON).alias("_kept"))
    rows = users.select("user_id", *PERSON).distinct().join(kept, "user_id")
    return rows.where(~F.struct(*PERSON).eqNullSafe(F.col("_kept"))).drop("_kept")


def transaction_facts(transactions: DataFrame) -> DataFrame:
    return transactions.groupBy("user_id").agg(
        F.min("timestamp").alias("first_transaction_date"),
        F.max("timestamp").alias("last_transaction_date"),
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("transaction_amount").cast("decimal(18,3)").alias("total_spent"),
    )


def membership_facts(purchases: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Per group of ``keys``: ``_last``, the purchase that expires last, and the summed days per named type."""
    days = [F.sum(elapsed_days("purchase_date", "expiry_date")).alias("_days")]
    per_type = latest_by(purchases, keys, "expiry_date", "membership_id", "membership_type", days)
    zero = F.lit(0).cast("bigint")
    sums = [
        F.coalesce(F.sum(F.when(F.col("membership_type") == t, F.col("_days"))), zero).alias(f"{t.lower()}_membership_duration_days")
        for t in PROFILE_MEMBERSHIP_TYPES
    ]
    return per_type.groupBy(*keys).agg(best_label("membership_type").alias("_last"), *sums)


def activity_facts(activity: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Per group of ``keys``: ``_last``, the latest activity."""
    per_type = latest_by(activity, keys, "activity_date", "activity_id", "activity_type")
    return per_type.groupBy(*keys).agg(best_label("activity_type").alias("_last"))


def named_last(df: DataFrame, label: str, time: str) -> DataFrame:
    """``_last`` as its two columns, before the other columns."""
    others = [c for c in df.columns if c != "_last"]
    keys = [c for c in others if c in ("user_id", "period")]
    return df.select(*keys, F.col("_last._label").alias(label), F.col("_last._time").alias(time), *[c for c in others if c not in keys])


def build_user_profile(
    users: DataFrame, transactions: DataFrame, purchases: DataFrame, activity: DataFrame
) -> DataFrame:
    """One row per user with spend, membership and activity facts (cleaned inputs).

    Facts of user ids absent from ``users`` are ignored. Users with no facts get
    zero counts, sums and durations, and null dates and labels.
    """
    joined = enrich(
        distinct_users(users),
        "user_id",
        [
            transaction_facts(transactions),
            named_last(membership_facts(purchases), "last_membership", "last_membership_expiry_date"),
            named_last(activity_facts(activity), "last_activity", "last_activity_date"),
        ],
    )
    return profile_columns(joined)


def profile_columns(joined: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The profile's columns in order and type, with zero for missing counts and sums."""
    zero_long = F.lit(0).cast("bigint")
    fills = {
        "total_transactions": zero_long,
        "total_spent": F.lit(0).cast("decimal(18,3)"),
        "basic_membership_duration_days": zero_long,
        "premium_membership_duration_days": zero_long,
    }
    return joined.select(
        *extra,
        *[
            fill_zero(f.name, fills[f.name]).cast(f.dataType).alias(f.name)
            if f.name in fills
            else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in USER_PROFILE.fields
        ],
    )


def period_states(
    transactions: DataFrame, purchases: DataFrame, activity: DataFrame, cutoffs: Sequence[dt.datetime]
) -> list[DataFrame]:
    """Each fact table's part of the profile, per user and period in which one of its facts first counts.

    Facts are aggregated once per user and first period; running aggregates over at
    most ``len(cutoffs)`` rows per user give the state at each of those periods.
    """
    w = running(["user_id"])
    keys = ["user_id", "period"]

    spend = in_periods(transactions, "timestamp", cutoffs).groupBy(*keys).agg(
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
        F.count(F.lit(1)).alias("_n"),
        F.sum("transaction_amount").alias("_amount"),
    ).select(
        *keys,
        F.min("_first").over(w).alias("first_transaction_date"),
        F.max("_last").over(w).alias("last_transaction_date"),
        F.sum("_n").over(w).alias("total_transactions"),
        F.sum("_amount").over(w).cast("decimal(18,3)").alias("total_spent"),
    )
    day_cols = [f"{t.lower()}_membership_duration_days" for t in PROFILE_MEMBERSHIP_TYPES]
    terms = membership_facts(in_periods(purchases, "purchase_date", cutoffs), keys).select(
        *keys, F.max("_last").over(w).alias("_last"), *[F.sum(c).over(w).alias(c) for c in day_cols]
    )
    latest = activity_facts(in_periods(activity, "activity_date", cutoffs), keys).select(*keys, F.max("_last").over(w).alias("_last"))
    return [
        spend,
        named_last(terms, "last_membership", "last_membership_expiry_date"),
        named_last(latest, "last_activity", "last_activity_date"),
    ]


def build_profile_snapshots(
    users: DataFrame,
    transactions: DataFrame,
    purchases: DataFrame,
    activity: DataFrame,
    cutoffs: Sequence[dt.datetime],
) -> DataFrame:
    """The user profile as of every cutoff, in one pass, with a ``period`` column.

    Rows of ``period`` k equal :func:`build_user_profile` over the facts before
    ``cutoffs[k - 1]``.
    """
    periods = len(cutoffs)
    joined = every_period(distinct_users(users), periods)
    for state in period_states(transactions, purchases, activity, cutoffs):
        joined = joined.join(carry_forward(state, ["user_id"], periods), ["user_id", "period"], "left")
    return profile_columns(joined, extra=["period"])


def user_profile_snapshot(spark: SparkSession, root: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """The user profile from facts before ``cutoff`` (all facts when ``None``)."""
    c = facts_before(clean_sources(spark, root), cutoff)
    return build_user_profile(c["users"], c["transactions"], c["membership_purchases"], c["user_activity"])


def user_profile(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """One row per user with transaction, membership and activity facts.

    Where rows of ``users`` share an id but differ, only one counts. The others are
    stored as the table ``users_set_aside`` in the database ``target`` (a new one by
    default), for whoever has to correct them.
    """
    target = target or new_database(spark, "user_profile")
    replace_table(users_set_aside(clean_sources(spark, root)["users"]), f"{target}.users_set_aside")
    return user_profile_snapshot(spark, root)


def build_profile_changes(
    users: DataFrame,
    transactions: DataFrame,
    purchases: DataFrame,
    activity: DataFrame,
    cutoffs: Sequence[dt.datetime],
) -> DataFrame:
    """The user profile at the periods where it may change, with a ``period`` column.

    Each user has a row at period 1 and at every period in which any of its
    facts first counts; between those rows its profile stays the same. This
    is the compact form of :func:`build_profile_snapshots` for replays: rows
    grow with users plus fact-bearing (user, period) pairs, not users times
    periods.
    """
    people = distinct_users(users)
    frames = period_states(transactions, purchases, activity, cutoffs)
    types = {f.name: f.dataType for frame in frames for f in frame.schema.fields if f.name not in ("user_id", "period")}
    schema_cols = list(types)
    w = running(["user_id"])

    def aligned(df: DataFrame) -> DataFrame:
        return df.select(
            "user_id", "period", *[F.col(c) if c in df.columns else F.lit(None).cast(types[c]).alias(c) for c in schema_cols]
        )

    changes = aligned(people.select("user_id", F.lit(1).alias("period")))
    for frame in frames:
        changes = changes.unionByName(aligned(frame))
    # One row per user and period: each column is set by one fact table only.
    collapsed = changes.groupBy("user_id", "period").agg(*[F.max(c).alias(c) for c in schema_cols])
    filled = collapsed.select(
        "user_id", "period", *[F.last(c, ignorenulls=True).over(w).alias(c) for c in schema_cols]
    )
    return profile_columns(people.join(filled, "user_id"), extra=["period"])


# ---------------------------------------------------------------- transaction summary


def build_transaction_summary(
    transactions: DataFrame, purchases: DataFrame, rates: DataFrame, rate: str = "first_row"
) -> DataFrame:
    """Count, amount and merchant-discount revenue per membership type (cleaned inputs).

    Every transaction pairs with every purchase of its user, whatever the dates,
    and with every rate row of the purchase's type (exact text). So a
    transaction counts once per purchase of its user and once per rate row.
    ``rate="first_row"`` charges every type the percentage of the rate row with
    the smallest ``row_id``; ``rate="per_type"`` charges each pair its own
    row's percentage. Revenue is rounded half up to 3 decimals once per type.
    """
    per_user = transactions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_tx"), F.sum("transaction_amount").alias("_amount")
    )
    per_user_type = purchases.groupBy("user_id", "membership_type").agg(F.count(F.lit(1)).alias("_buys"))
    return summary_from_parts(per_user, per_user_type, rates, rate)


def summary_from_parts(
    per_user: DataFrame, per_user_type: DataFrame, rates: DataFrame, rate: str = "first_row",
    extra: Sequence[str] = (),
) -> DataFrame:
    """The summary from per-user transaction counts and sums (``_tx``, ``_amount``)
    and per-user, per-type purchase counts (``_buys``), grouped also by ``extra``."""
    per_type = (
        per_user_type.join(per_user, ["user_id", *extra])
        .groupBy(*extra, "membership_type")
        .agg(
            F.sum(F.col("_tx") * F.col("_buys")).alias("_pairs"),
            F.sum(F.col("_amount") * F.col("_buys")).alias("_pair_amount"),
        )
    )
    return summary_from_pair_totals(per_type, rates, rate, extra)


def summary_from_pair_totals(
    per_type: DataFrame, rates: DataFrame, rate: str = "first_row", extra: Sequence[str] = ()
) -> DataFrame:
    """The summary from per-type pair counts (``_pairs``) and pair amounts (``_pair_amount``)."""
    if rate not in ("first_row", "per_type"):
        raise ValueError(f"rate must be 'first_row' or 'per_type', not {rate!r}")
    per_type_rates = rates.groupBy("membership_type").agg(
        F.count(F.lit(1)).alias("_rate_rows"), F.sum("mdr_percentage").alias("_rate_sum")
    )
    summary = per_type.join(per_type_rates, "membership_type").select(
        *extra,
        "membership_type",
        (F.col("_pairs") * F.col("_rate_rows")).cast("bigint").alias("total_transactions"),
        (F.col("_pair_amount") * F.col("_rate_rows")).cast("decimal(18,3)").alias("total_amount"),
        "_pair_amount",
        "_rate_sum",
    )
    if rate == "first_row":
        revenue = money_times_rate(F.col("total_amount"), first_row_value(rates, "row_id", "mdr_percentage"))
    else:
        revenue = money_times_rate(F.col("_pair_amount"), F.col("_rate_sum"))
    return summary.select(
        *extra, "membership_type", "total_transactions", "total_amount", revenue.alias("mdr_revenue")
    )


def build_summary_changes(
    transactions: DataFrame, purchases: DataFrame, rates: DataFrame, cutoffs: Sequence[dt.datetime],
    rate: str = "first_row",
) -> DataFrame:
    """The transaction summary at the periods where it may change, with a ``period`` column.

    A type's totals are sums over all pairs of a user's transaction and a purchase of the
    type, and a pair counts from the later of its two periods on. So each user's counts per
    period are joined, summed per type and later period, and running sums of those few rows
    give the totals. A type appears from the first period in which it has a pair.
    """
    tx = in_periods(transactions, "timestamp", cutoffs).groupBy("user_id", F.col("period").alias("_paid")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("transaction_amount").alias("_a")
    )
    buys = in_periods(purchases, "purchase_date", cutoffs).groupBy("user_id", "membership_type", F.col("period").alias("_bought")).agg(
        F.count(F.lit(1)).alias("_b")
    )
    per_type = tx.join(buys, "user_id").groupBy("membership_type", F.greatest("_paid", "_bought").alias("period")).agg(
        F.sum(F.col("_n") * F.col("_b")).alias("_dp"), F.sum(F.col("_a") * F.col("_b")).alias("_dpa")
    )
    w_type = running(["membership_type"])
    totals = per_type.select(
        "membership_type", "period", F.sum("_dp").over(w_type).alias("_pairs"), F.sum("_dpa").over(w_type).alias("_pair_amount")
    )
    return summary_from_pair_totals(totals, rates, rate, extra=["period"])


def build_summary_snapshots(
    transactions: DataFrame, purchases: DataFrame, rates: DataFrame, cutoffs: Sequence[dt.datetime],
    rate: str = "first_row",
) -> DataFrame:
    """The transaction summary as of every cutoff, in one pass, with a ``period`` column.

    Rows of ``period`` k equal :func:`build_transaction_summary` over the
    transactions and purchases before ``cutoffs[k - 1]``.
    """
    periods = len(cutoffs)
    tx = (
        in_periods(transactions, "timestamp", cutoffs)
        .groupBy("user_id", "period")
        .agg(F.count(F.lit(1)).alias("_tx"), F.sum("transaction_amount").alias("_amount"))
    )
    w_user = running(["user_id"])
    tx_state = tx.select(
        "user_id", "period", F.sum("_tx").over(w_user).alias("_tx"), F.sum("_amount").over(w_user).alias("_amount")
    )
    buys = (
        in_periods(purchases, "purchase_date", cutoffs)
        .groupBy("user_id", "membership_type", "period")
        .agg(F.count(F.lit(1)).alias("_buys"))
    )
    buys_state = buys.select(
        "user_id", "membership_type", "period",
        F.sum("_buys").over(running(["user_id", "membership_type"])).alias("_buys"),
    )
    return summary_from_parts(
        carry_forward(tx_state, ["user_id"], periods),
        carry_forward(buys_state, ["user_id", "membership_type"], periods),
        rates,
        rate,
        extra=["period"],
    )


def transaction_summary_snapshot(
    spark: SparkSession, root: str, cutoff: dt.datetime | None = None, rate: str = "first_row"
) -> DataFrame:
    """The transaction summary from transactions and purchases before ``cutoff``."""
    c = facts_before(clean_sources(spark, root), cutoff)
    return build_transaction_summary(c["transactions"], c["membership_purchases"], c["mdr_data"], rate)


def transaction_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per membership type: members' transactions, amount and revenue at the first rate row."""
    return transaction_summary_snapshot(spark, root)


def transaction_summary_per_type(spark: SparkSession, root: str) -> DataFrame:
    """The transaction summary with each type charged its own rate rows' percentages."""
    return transaction_summary_snapshot(spark, root, rate="per_type")


# ---------------------------------------------------------------- extraction


def extract_sources(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Clean the five sources, store them in the database ``target`` and return the cleaned transactions."""
    target = target or new_database(spark, "extract_sources")
    for name, df in clean_sources(spark, root).items():
        replace_table(df, f"{target}.{name}")
    return spark.table(f"{target}.transactions")


def source_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows of all five sources that cleaning drops, with the first missing column."""
    t = SourceTables(spark, root)
    parts = [rejected_rows(t[name], name, spec) for name, spec in COMMERCE_SOURCES.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def extract_rejects(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the rejected raw rows as the table ``rejects``, apart from the cleaned tables, and return them."""
    target = target or new_database(spark, "extract_rejects")
    replace_table(source_rejects(spark, root), f"{target}.rejects")
    return spark.table(f"{target}.rejects")


def event_timeline(tables: dict[str, DataFrame]) -> DataFrame:
    """Transactions, purchases and activity of cleaned tables as one list of events, repeats kept."""
    parts = []
    for source, (record, time, end) in EVENT_COLUMNS.items():
        end_time = F.col(end) if end else F.lit(None).cast("timestamp_ntz")
        parts.append(tables[source].select(
            F.lit(source).alias("source"), F.col(record).alias("record_id"), "user_id", F.col(time).alias("event_time"), end_time.alias("end_time")
        ))
    return parts[0].union(parts[1]).union(parts[2])


def table_extract(spark: SparkSession, root: str) -> DataFrame:
    """Every stored transactions row and column exactly as stored."""
    return read_as_stored(spark, root, "transactions")


# ---------------------------------------------------------------- building blocks


def group_min_max_query(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest transaction time per user id (unknown users included)."""
    tx = clean_sources(spark, root)["transactions"]
    return group_min_max(tx, "user_id", "timestamp", "first_transaction_date", "last_transaction_date")


def group_count_sum_query(spark: SparkSession, root: str) -> DataFrame:
    """Transaction rows and exact summed amount per user id."""
    tx = clean_sources(spark, root)["transactions"]
    return group_count_sum(tx, "user_id", "transaction_amount", "total_transactions", "total_spent")


def group_argmax(spark: SparkSession, root: str) -> DataFrame:
    """Per user, the purchase expiring last (smaller membership id on ties)."""
    purchases = clean_sources(spark, root)["membership_purchases"]
    last = latest_by(purchases, ["user_id"], "expiry_date", "membership_id", "membership_type")
    last = last.groupBy("user_id").agg(best_label("membership_type").alias("_last"))
    return named_last(last, "last_membership", "last_membership_expiry_date")


def pivot_sum(spark: SparkSession, root: str) -> DataFrame:
    """Summed membership days per user, one column per named type, zero when none."""
    return pivot_durations(clean_sources(spark, root)["membership_purchases"], PROFILE_MEMBERSHIP_TYPES)


def rate_weighted_sum(spark: SparkSession, root: str) -> DataFrame:
    """Merchant discount fee per user at the first rate row's percentage."""
    c = clean_sources(spark, root)
    rate = first_row_value(c["mdr_data"], "row_id", "mdr_percentage")
    return weighted_sum(c["transactions"], "user_id", "transaction_amount", rate, "mdr_fee")


def first_row_scalar(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned rate row with the smallest row id (none when no row remains)."""
    rates = clean_sources(spark, root)["mdr_data"]
    return first_row(rates, "row_id").select("row_id", "membership_type", "mdr_percentage")


def blank_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Raw users with the empty string turned into null; white space stays."""
    return blanks_to_null(SourceTables(spark, root)["users"])


def drop_missing_required(spark: SparkSession, root: str) -> DataFrame:
    """Raw users after blanks become null, without rows missing id, name or email."""
    users = blanks_to_null(SourceTables(spark, root)["users"])
    return drop_missing(users, COMMERCE_SOURCES["users"].required_columns)


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Raw purchases coerced: lenient integer ids, text type, strict timestamps."""
    raw = SourceTables(spark, root)["membership_purchases"]
    return conform(
        raw,
        integers=["Membership_ID", "User_ID"],
        strings=["Membership_Type"],
        timestamps=["Purchase_Date", "Expiry_Date"],
    ).select(
        F.col("Membership_ID").cast("bigint"),
        F.col("User_ID").cast("bigint"),
        "Membership_Type",
        "Purchase_Date",
        "Expiry_Date",
    )


def lowercase_columns(spark: SparkSession, root: str) -> DataFrame:
    """Raw user activity with lower-cased column names."""
    return lower_names(SourceTables(spark, root)["user_activity"])


def left_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct users row with its transaction count and latest activity time (null when none).

    Exact repeated rows count once; every other users row is kept, so no user
    is dropped or doubled by the enrichment.
    """
    c = clean_sources(spark, root)
    counts = c["transactions"].groupBy("user_id").agg(F.count(F.lit(1)).alias("transaction_count"))
    latest = c["user_activity"].groupBy("user_id").agg(F.max("activity_date").alias("last_activity_date"))
    users = c["users"].dropDuplicates().select("user_id", "name")
    return enrich(users, "user_id", [counts, latest])


def fill_zero_query(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct users row with transaction count and spend, zero (not null) when none."""
    c = clean_sources(spark, root)
    facts = c["transactions"].groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("transaction_amount").cast("decimal(18,3)").alias("total_spent"),
    )
    users = c["users"].dropDuplicates().select("user_id")
    return enrich(users, "user_id", [facts]).select(
        "user_id",
        fill_zero("total_transactions").cast("bigint").alias("total_transactions"),
        fill_zero("total_spent", F.lit(0).cast("decimal(18,3)")).cast("decimal(18,3)").alias("total_spent"),
    )


def fanout_join(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of a transaction and a membership purchase of the same user.

    Adaptive execution splits the partition of a user who holds a large share of the
    transactions, so such an account's pairs are produced in parallel.
    """
    c = clean_sources(spark, root)
    tx = c["transactions"].select("transaction_id", "user_id", "transaction_amount")
    buys = c["membership_purchases"].select("user_id", "membership_id", "membership_type")
    return tx.join(buys, "user_id").select(
        "transaction_id", "user_id", "transaction_amount", "membership_id", "membership_type"
    )


def lookup_join(spark: SparkSession, root: str) -> DataFrame:
    """Each purchase with the rate rows of its exact type; types without a rate drop out.

    A type with several rate rows gives one row for each.
    """
    c = clean_sources(spark, root)
    buys = c["membership_purchases"].select("membership_id", "user_id", "membership_type")
    rates = c["mdr_data"].select("membership_type", "mdr_percentage")
    return buys.join(rates, "membership_type").select(
        "membership_id", "user_id", "membership_type", "mdr_percentage"
    )


def semi_join(spark: SparkSession, root: str) -> DataFrame:
    """Transactions of users holding at least one 'Premium' purchase, never multiplied."""
    c = clean_sources(spark, root)
    premium = c["membership_purchases"].where(F.col("membership_type") == "Premium").select("user_id")
    return keep_keys(c["transactions"], premium, "user_id")


def elapsed_days_query(spark: SparkSession, root: str) -> DataFrame:
    """Whole days from purchase to expiry per purchase, floored."""
    purchases = clean_sources(spark, root)["membership_purchases"]
    return purchases.select("membership_id", elapsed_days("purchase_date", "expiry_date").alias("duration_days"))


def parse_timestamp_query(spark: SparkSession, root: str) -> DataFrame:
    """Raw transaction times parsed strictly to zoneless timestamps."""
    raw = SourceTables(spark, root)["transactions"]
    return raw.select("Transaction_ID", "Timestamp", parse_timestamp("Timestamp").alias("ts"))


def strict_number_query(spark: SparkSession, root: str) -> DataFrame:
    """Raw transaction amounts parsed strictly to ``DECIMAL(18,3)``."""
    raw = SourceTables(spark, root)["transactions"]
    return raw.select("Transaction_ID", "Transaction_Amount", strict_number("Transaction_Amount").alias("amount"))


def lenient_int_query(spark: SparkSession, root: str) -> DataFrame:
    """Raw transaction user ids read leniently: truncated, 0 for bad or missing text."""
    raw = SourceTables(spark, root)["transactions"]
    return raw.select("User_ID", lenient_int("User_ID").alias("user_id_int"))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Raw ``User_ID`` values held by more than one users row."""
    return unique_violations(SourceTables(spark, root)["users"], "User_ID")


# ---------------------------------------------------------------- packed workbook sheets


def split_string_query(spark: SparkSession, root: str) -> DataFrame:
    """Each packed line split on every comma into its fields."""
    rows = SourceTables(spark, root)["sheet_rows"]
    return rows.select("line_no", split_string("packed").alias("fields"))


def split_packed_records(spark: SparkSession, root: str, sheet: str = "membership_purchases") -> DataFrame:
    """One sheet's packed lines as string columns named by its header."""
    t = SourceTables(spark, root)
    return split_sheet(t["sheet_rows"], sheet_headers(t["sheet_headers"]), sheet)


def stage_source_sheets(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store every sheet as a table named after it and return the staged transactions."""
    t = SourceTables(spark, root)
    target = target or new_database(spark, "stage_source_sheets")
    tables = stage_sheets(t["sheet_rows"], sheet_headers(t["sheet_headers"]), target)
    return spark.table(tables["transactions"])


# ---------------------------------------------------------------- the same results stated in SQL

CLEAN_SOURCES_SQL = """
c_users AS (
  SELECT CAST(User_ID AS BIGINT) AS user_id, Name AS name, Email AS email, NULLIF(Phone, '') AS phone
  FROM users
  WHERE NULLIF(User_ID, '') IS NOT NULL AND NULLIF(Name, '') IS NOT NULL AND NULLIF(Email, '') IS NOT NULL),
c_transactions AS (
  SELECT CAST(Transaction_ID AS BIGINT) AS transaction_id, CAST(User_ID AS BIGINT) AS user_id,
         CAST(Transaction_Amount AS DECIMAL(18,3)) AS transaction_amount,
         CAST(Timestamp AS TIMESTAMP) AS timestamp
  FROM transactions
  WHERE NULLIF(Transaction_ID, '') IS NOT NULL AND NULLIF(User_ID, '') IS NOT NULL
    AND NULLIF(Transaction_Amount, '') IS NOT NULL AND NULLIF(Timestamp, '') IS NOT NULL),
c_purchases AS (
  SELECT CAST(Membership_ID AS BIGINT) AS membership_id, CAST(User_ID AS BIGINT) AS user_id,
         Membership_Type AS membership_type,
         CAST(Purchase_Date AS TIMESTAMP) AS purchase_date, CAST(Expiry_Date AS TIMESTAMP) AS expiry_date
  FROM membership_purchases
  WHERE NULLIF(Membership_ID, '') IS NOT NULL AND NULLIF(User_ID, '') IS NOT NULL
    AND NULLIF(Membership_Type, '') IS NOT NULL AND NULLIF(Purchase_Date, '') IS NOT NULL
    AND NULLIF(Expiry_Date, '') IS NOT NULL),
c_activity AS (
  SELECT CAST(Activity_ID AS BIGINT) AS activity_id, CAST(User_ID AS BIGINT) AS user_id,
         Activity_Type AS activity_type, CAST(Activity_Date AS TIMESTAMP) AS activity_date
  FROM user_activity
  WHERE NULLIF(Activity_ID, '') IS NOT NULL AND NULLIF(User_ID, '') IS NOT NULL
    AND NULLIF(Activity_Type, '') IS NOT NULL AND NULLIF(Activity_Date, '') IS NOT NULL),
c_rates AS (
  SELECT row_id, Membership_Type AS membership_type, CAST(MDR_Percentage AS DECIMAL(9,4)) AS mdr_percentage
  FROM mdr_data
  WHERE NULLIF(Membership_Type, '') IS NOT NULL AND NULLIF(MDR_Percentage, '') IS NOT NULL)"""

EXTRACT_SOURCES_SQL = f"WITH {CLEAN_SOURCES_SQL} SELECT * FROM c_transactions"

USER_PROFILE_SQL = f"""
WITH {CLEAN_SOURCES_SQL},
u AS (SELECT user_id, name, email, phone FROM c_users
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY name NULLS LAST, email NULLS LAST, phone NULLS LAST) = 1),
t AS (SELECT user_id, min(timestamp) AS first_transaction_date, max(timestamp) AS last_transaction_date,
             count(*) AS total_transactions, CAST(sum(transaction_amount) AS DECIMAL(18,3)) AS total_spent
      FROM c_transactions GROUP BY user_id),
m AS (SELECT user_id,
             arg_max(membership_type, (expiry_date, -membership_id)) AS last_membership,
             max(expiry_date) AS last_membership_expiry_date,
             CAST(sum(CASE WHEN membership_type = 'Basic'
                           THEN floor((epoch_us(expiry_date) - epoch_us(purchase_date)) / 86400000000.0) END) AS BIGINT) AS b,
             CAST(sum(CASE WHEN membership_type = 'Premium'
                           THEN floor((epoch_us(expiry_date) - epoch_us(purchase_date)) / 86400000000.0) END) AS BIGINT) AS p
      FROM c_purchases GROUP BY user_id),
a AS (SELECT user_id, arg_max(activity_type, (activity_date, -activity_id)) AS last_activity,
             max(activity_date) AS last_activity_date
      FROM c_activity GROUP BY user_id)
SELECT u.user_id, u.name, u.email, u.phone, t.first_transaction_date, t.last_transaction_date,
       coalesce(t.total_transactions, 0) AS total_transactions,
       coalesce(t.total_spent, 0)::DECIMAL(18,3) AS total_spent,
       m.last_membership, m.last_membership_expiry_date,
       coalesce(m.b, 0) AS basic_membership_duration_days,
       coalesce(m.p, 0) AS premium_membership_duration_days,
       a.last_activity, a.last_activity_date
FROM u LEFT JOIN t USING (user_id) LEFT JOIN m USING (user_id) LEFT JOIN a USING (user_id)"""

TRIPLES_SQL = """
triples AS (
  SELECT m.membership_type, t.transaction_amount, r.mdr_percentage
  FROM c_transactions t JOIN c_purchases m ON t.user_id = m.user_id
  JOIN c_rates r ON r.membership_type = m.membership_type)"""

TRANSACTION_SUMMARY_SQL = f"""
WITH {CLEAN_SOURCES_SQL}, {TRIPLES_SQL}
SELECT membership_type, count(*) AS total_transactions,
       CAST(sum(transaction_amount) AS DECIMAL(18,3)) AS total_amount,
       CAST(round(CAST(sum(transaction_amount) AS DECIMAL(18,3))
                  * (SELECT mdr_percentage FROM c_rates ORDER BY row_id LIMIT 1) * 0.01, 3) AS DECIMAL(18,3))
         AS mdr_revenue
FROM triples GROUP BY membership_type"""

TRANSACTION_SUMMARY_PER_TYPE_SQL = f"""
WITH {CLEAN_SOURCES_SQL}, {TRIPLES_SQL}
SELECT membership_type, count(*) AS total_transactions,
       CAST(sum(transaction_amount) AS DECIMAL(18,3)) AS total_amount,
       CAST(round(sum(transaction_amount * mdr_percentage) * 0.01, 3) AS DECIMAL(18,3)) AS mdr_revenue
FROM triples GROUP BY membership_type"""

GROUP_MIN_MAX_SQL = f"""
WITH {CLEAN_SOURCES_SQL}
SELECT user_id, min(timestamp) AS first_transaction_date, max(timestamp) AS last_transaction_date
FROM c_transactions GROUP BY user_id"""

GROUP_COUNT_SUM_SQL = f"""
WITH {CLEAN_SOURCES_SQL}
SELECT user_id, count(*) AS total_transactions, CAST(sum(transaction_amount) AS DECIMAL(18,3)) AS total_spent
FROM c_transactions GROUP BY user_id"""

GROUP_ARGMAX_SQL = f"""
WITH {CLEAN_SOURCES_SQL}
SELECT user_id, arg_max(membership_type, (expiry_date, -membership_id)) AS last_membership,
       max(expiry_date) AS last_membership_expiry_date
FROM c_purchases GROUP BY user_id"""

PIVOT_SUM_SQL = f"""
WITH {CLEAN_SOURCES_SQL}
SELECT user_id,
  coalesce(CAST(sum(CASE WHEN membership_type = 'Basic'
    THEN floor((epoch_us(expiry_date) - epoch_us(purchase_date)) / 86400000000.0) END) AS BIGINT), 0)
    AS basic_membership_duration_days,
  coalesce(CAST(sum(CASE WHEN membership_type = 'Premium'
    THEN floor((epoch_us(expiry_date) - epoch_us(purchase_date)) / 86400000000.0) END) AS BIGINT), 0)
    AS premium_membership_duration_days
FROM c_purchases GROUP BY user_id"""

RATE_WEIGHTED_SUM_SQL = f"""
WITH {CLEAN_SOURCES_SQL}
SELECT user_id,
  CAST(round(sum(transaction_amount) * (SELECT mdr_percentage FROM c_rates ORDER BY row_id LIMIT 1) * 0.01, 3)
       AS DECIMAL(18,3)) AS mdr_fee
FROM c_transactions GROUP BY user_id"""

FIRST_ROW_SCALAR_SQL = f"""
WITH {CLEAN_SOURCES_SQL}
SELECT row_id, membership_type, mdr_percentage FROM c_rates ORDER BY row_id LIMIT 1"""

BLANK_TO_NULL_SQL = """
SELECT NULLIF(User_ID, '') AS User_ID, NULLIF(Name, '') AS Name, NULLIF(Email, '') AS Email,
       NULLIF(Phone, '') AS Phone FROM users"""

DROP_MISSING_REQUIRED_SQL = f"""
SELECT * FROM ({BLANK_TO_NULL_SQL})
WHERE User_ID IS NOT NULL AND Name IS NOT NULL AND Email IS NOT NULL"""

CONFORM_SCHEMA_SQL = """
SELECT coalesce(TRY_CAST(trunc(TRY_CAST(Membership_ID AS DECIMAL(38,9))) AS BIGINT), 0) AS Membership_ID,
       coalesce(TRY_CAST(trunc(TRY_CAST(User_ID AS DECIMAL(38,9))) AS BIGINT), 0) AS User_ID,
       Membership_Type,
       CAST(NULLIF(Purchase_Date, '') AS TIMESTAMP) AS Purchase_Date,
       CAST(NULLIF(Expiry_Date, '') AS TIMESTAMP) AS Expiry_Date
FROM membership_purchases"""

LOWERCASE_COLUMNS_SQL = """
SELECT Activity_ID AS activity_id, User_ID AS user_id, Activity_Type AS activity_type,
       Activity_Date AS activity_date FROM user_activity"""

LEFT_ENRICH_SQL = f"""
WITH {CLEAN_SOURCES_SQL},
u AS (SELECT DISTINCT user_id, name, email, phone FROM c_users)
SELECT u.user_id, u.name,
       (SELECT count(*) FROM c_transactions t WHERE t.user_id = u.user_id HAVING count(*) > 0)
         AS transaction_count,
       (SELECT max(activity_date) FROM c_activity a WHERE a.user_id = u.user_id) AS last_activity_date
FROM u"""

FILL_ZERO_SQL = f"""
WITH {CLEAN_SOURCES_SQL},
u AS (SELECT DISTINCT user_id, name, email, phone FROM c_users),
t AS (SELECT user_id, count(*) AS n, sum(transaction_amount) AS s FROM c_transactions GROUP BY user_id)
SELECT u.user_id, coalesce(t.n, 0) AS total_transactions,
       CAST(coalesce(t.s, 0) AS DECIMAL(18,3)) AS total_spent
FROM u LEFT JOIN t USING (user_id)"""

FANOUT_JOIN_SQL = f"""
WITH {CLEAN_SOURCES_SQL}
SELECT t.transaction_id, t.user_id, t.transaction_amount, m.membership_id, m.membership_type
FROM c_transactions t JOIN c_purchases m ON t.user_id = m.user_id"""

LOOKUP_JOIN_SQL = f"""
WITH {CLEAN_SOURCES_SQL}
SELECT m.membership_id, m.user_id, m.membership_type, r.mdr_percentage
FROM c_purchases m JOIN c_rates r ON r.membership_type = m.membership_type"""

SEMI_JOIN_SQL = f"""
WITH {CLEAN_SOURCES_SQL}
SELECT * FROM c_transactions t
WHERE t.user_id IN (SELECT user_id FROM c_purchases WHERE membership_type = 'Premium')"""

ELAPSED_DAYS_SQL = f"""
WITH {CLEAN_SOURCES_SQL}
SELECT membership_id,
       CAST(floor((epoch_us(expiry_date) - epoch_us(purchase_date)) / 86400000000.0) AS BIGINT) AS duration_days
FROM c_purchases"""

PARSE_TIMESTAMP_SQL = """
SELECT Transaction_ID, Timestamp, CAST(NULLIF(Timestamp, '') AS TIMESTAMP) AS ts FROM transactions"""

STRICT_NUMBER_SQL = """
SELECT Transaction_ID, Transaction_Amount,
       CAST(NULLIF(Transaction_Amount, '') AS DECIMAL(18,3)) AS amount FROM transactions"""

LENIENT_INT_SQL = """
SELECT User_ID, coalesce(TRY_CAST(trunc(TRY_CAST(User_ID AS DECIMAL(38,9))) AS BIGINT), 0) AS user_id_int
FROM transactions"""

CHECK_UNIQUE_SQL = """
SELECT User_ID AS key_value, count(*) AS row_count FROM users
GROUP BY User_ID HAVING count(*) > 1"""

TABLE_EXTRACT_SQL = "SELECT * FROM transactions"

SPLIT_PACKED_RECORDS_SQL = """
SELECT fields[1] AS Membership_ID, fields[2] AS User_ID, fields[3] AS Membership_Type,
       fields[4] AS Purchase_Date, fields[5] AS Expiry_Date
FROM (SELECT string_split(packed, ',') AS fields FROM sheet_rows WHERE sheet = 'membership_purchases')"""

STAGE_SOURCE_SHEETS_SQL = """
SELECT fields[1] AS Transaction_ID, fields[2] AS User_ID, fields[3] AS Transaction_Amount,
       fields[4] AS Timestamp
FROM (SELECT string_split(packed, ',') AS fields FROM sheet_rows WHERE sheet = 'transactions')"""

SPLIT_STRING_SQL = "SELECT line_no, string_split(packed, ',') AS fields FROM sheet_rows"

EXTRACT_REJECTS_SQL = """
SELECT 'users' AS table_name,
       concat_ws(',', coalesce(User_ID, ''), coalesce(Name, ''), coalesce(Email, ''), coalesce(Phone, ''))
         AS row_text,
       CASE WHEN coalesce(User_ID, '') = '' THEN 'User_ID' WHEN coalesce(Name, '') = '' THEN 'Name'
            WHEN coalesce(Email, '') = '' THEN 'Email' END AS missing_column
FROM users
WHERE coalesce(User_ID, '') = '' OR coalesce(Name, '') = '' OR coalesce(Email, '') = ''
UNION ALL
SELECT 'transactions',
       concat_ws(',', coalesce(Transaction_ID, ''), coalesce(User_ID, ''), coalesce(Transaction_Amount, ''),
                 coalesce(Timestamp, '')),
       CASE WHEN coalesce(Transaction_ID, '') = '' THEN 'Transaction_ID' WHEN coalesce(User_ID, '') = '' THEN 'User_ID'
            WHEN coalesce(Transaction_Amount, '') = '' THEN 'Transaction_Amount'
            WHEN coalesce(Timestamp, '') = '' THEN 'Timestamp' END
FROM transactions
WHERE coalesce(Transaction_ID, '') = '' OR coalesce(User_ID, '') = '' OR coalesce(Transaction_Amount, '') = ''
   OR coalesce(Timestamp, '') = ''
UNION ALL
SELECT 'membership_purchases',
       concat_ws(',', coalesce(Membership_ID, ''), coalesce(User_ID, ''), coalesce(Membership_Type, ''),
                 coalesce(Purchase_Date, ''), coalesce(Expiry_Date, '')),
       CASE WHEN coalesce(Membership_ID, '') = '' THEN 'Membership_ID' WHEN coalesce(User_ID, '') = '' THEN 'User_ID'
            WHEN coalesce(Membership_Type, '') = '' THEN 'Membership_Type'
            WHEN coalesce(Purchase_Date, '') = '' THEN 'Purchase_Date'
            WHEN coalesce(Expiry_Date, '') = '' THEN 'Expiry_Date' END
FROM membership_purchases
WHERE coalesce(Membership_ID, '') = '' OR coalesce(User_ID, '') = '' OR coalesce(Membership_Type, '') = ''
   OR coalesce(Purchase_Date, '') = '' OR coalesce(Expiry_Date, '') = ''
UNION ALL
SELECT 'user_activity',
       concat_ws(',', coalesce(Activity_ID, ''), coalesce(User_ID, ''), coalesce(Activity_Type, ''),
                 coalesce(Activity_Date, '')),
       CASE WHEN coalesce(Activity_ID, '') = '' THEN 'Activity_ID' WHEN coalesce(User_ID, '') = '' THEN 'User_ID'
            WHEN coalesce(Activity_Type, '') = '' THEN 'Activity_Type'
            WHEN coalesce(Activity_Date, '') = '' THEN 'Activity_Date' END
FROM user_activity
WHERE coalesce(Activity_ID, '') = '' OR coalesce(User_ID, '') = '' OR coalesce(Activity_Type, '') = ''
   OR coalesce(Activity_Date, '') = ''
UNION ALL
SELECT 'mdr_data',
       concat_ws(',', coalesce(CAST(row_id AS VARCHAR), ''), coalesce(Membership_Type, ''),
                 coalesce(MDR_Percentage, '')),
       CASE WHEN coalesce(Membership_Type, '') = '' THEN 'Membership_Type'
            WHEN coalesce(MDR_Percentage, '') = '' THEN 'MDR_Percentage' END
FROM mdr_data
WHERE coalesce(Membership_Type, '') = '' OR coalesce(MDR_Percentage, '') = ''"""


# ---------------------------------------------------------------- revenue over time


def build_monthly_revenue(transactions: DataFrame, purchases: DataFrame, rates: DataFrame) -> DataFrame:
    """Per calendar month of the transaction time and membership type: the summary's totals.

    Pairs are formed as in :func:`build_transaction_summary` (every purchase of
    the user, every rate row of the type, first rate row's percentage), then
    split by the month the transaction happened. Facts are reduced per user and
    month before the join, so no pair is ever built.
    """
    per_user_month = transactions.groupBy("user_id", F.trunc("timestamp", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("_tx"), F.sum("transaction_amount").alias("_amount")
    )
    per_user_type = purchases.groupBy("user_id", "membership_type").agg(F.count(F.lit(1)).alias("_buys"))
    per_type_rates = rates.groupBy("membership_type").agg(F.count(F.lit(1)).alias("_rate_rows"))
    monthly = (
        per_user_type.join(per_user_month, "user_id")
        .groupBy("month", "membership_type")
        .agg(
            F.sum(F.col("_tx") * F.col("_buys")).alias("_pairs"),
            F.sum(F.col("_amount") * F.col("_buys")).alias("_pair_amount"),
        )
        .join(per_type_rates, "membership_type")
    )
    total = (F.col("_pair_amount") * F.col("_rate_rows")).cast("decimal(18,3)")
    return monthly.select(
        "month",
        "membership_type",
        (F.col("_pairs") * F.col("_rate_rows")).cast("bigint").alias("total_transactions"),
        total.alias("total_amount"),
        money_times_rate(total, first_row_value(rates, "row_id", "mdr_percentage")).alias("mdr_revenue"),
    )


def membership_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Members' transactions, amount and merchant-discount revenue per month and type."""
    c = clean_sources(spark, root)
    return build_monthly_revenue(c["transactions"], c["membership_purchases"], c["mdr_data"])


MEMBERSHIP_REVENUE_BY_MONTH_SQL = f"""
WITH {CLEAN_SOURCES_SQL},
triples AS (
  SELECT CAST(date_trunc('month', t.timestamp) AS DATE) AS month, m.membership_type, t.transaction_amount
  FROM c_transactions t JOIN c_purchases m ON t.user_id = m.user_id
  JOIN c_rates r ON r.membership_type = m.membership_type)
SELECT month, membership_type, count(*) AS total_transactions,
       CAST(sum(transaction_amount) AS DECIMAL(18,3)) AS total_amount,
       CAST(round(CAST(sum(transaction_amount) AS DECIMAL(18,3))
                  * (SELECT mdr_percentage FROM c_rates ORDER BY row_id LIMIT 1) * 0.01, 3) AS DECIMAL(18,3))
         AS mdr_revenue
FROM triples GROUP BY month, membership_type"""
