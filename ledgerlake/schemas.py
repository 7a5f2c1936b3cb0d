"""Declared schemas, required columns and tracked columns of every table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 3)
RATE = DecimalType(9, 4)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


# Workforce tables, typed as declared for the comma-separated loads.
DEPARTMENTS = _schema(("id", LongType(), False), ("name", StringType(), False))
EMPLOYEES = _schema(
    ("id", LongType(), False),
    ("name", StringType(), False),
    ("department_id", LongType(), False),
    ("first_salary", IntegerType(), False),
    ("hire_date", DateType(), False),
)
SALARIES = _schema(
    ("employee_id", LongType(), True),
    ("salary", IntegerType(), False),
    ("effective_date", DateType(), False),
)


@dataclass(frozen=True)
class SourceSpec:
    """How one raw operational table (all text) is cleaned and typed.

    ``required`` names raw columns that must hold a value; ``None`` means all.
    ``time_layout`` is the layout of this source's timestamps if it has one of its own,
    such as ``dd/MM/yyyy HH:mm``.
    """

    raw_columns: tuple[str, ...]
    required: tuple[str, ...] | None
    ids: tuple[str, ...] = ()
    money: tuple[str, ...] = ()
    rates: tuple[str, ...] = ()
    timestamps: tuple[str, ...] = ()
    time_layout: str | None = None

    @property
    def required_columns(self) -> tuple[str, ...]:
        return self.raw_columns if self.required is None else self.required


# The five operational commerce tables, in raw column order.
COMMERCE_SOURCES: dict[str, SourceSpec] = {
    "users": SourceSpec(
        raw_columns=("User_ID", "Name", "Email", "Phone"),
        required=("User_ID", "Name", "Email"),
        ids=("User_ID",),
    ),
    "transactions": SourceSpec(
        raw_columns=("Transaction_ID", "User_ID", "Transaction_Amount", "Timestamp"),
        required=None,
        ids=("Transaction_ID", "User_ID"),
        money=("Transaction_Amount",),
        timestamps=("Timestamp",),
    ),
    "membership_purchases": SourceSpec(
        raw_columns=("Membership_ID", "User_ID", "Membership_Type", "Purchase_Date", "Expiry_Date"),
        required=None,
        ids=("Membership_ID", "User_ID"),
        timestamps=("Purchase_Date", "Expiry_Date"),
    ),
    "user_activity": SourceSpec(
        raw_columns=("Activity_ID", "User_ID", "Activity_Type", "Activity_Date"),
        required=None,
        ids=("Activity_ID", "User_ID"),
        timestamps=("Activity_Date",),
    ),
    "mdr_data": SourceSpec(
        raw_columns=("row_id", "Membership_Type", "MDR_Percentage"),
        required=("Membership_Type", "MDR_Percentage"),
        ids=("row_id",),
        rates=("MDR_Percentage",),
    ),
}

# Membership types that get their own duration column in the user profile.
PROFILE_MEMBERSHIP_TYPES = ("Basic", "Premium")

USER_PROFILE = _schema(
    ("user_id", LongType(), True),
    ("name", StringType(), True),
    ("email", StringType(), True),
    ("phone", StringType(), True),
    ("first_transaction_date", TimestampNTZType(), True),
    ("last_transaction_date", TimestampNTZType(), True),
    ("total_transactions", LongType(), True),
    ("total_spent", MONEY, True),
    ("last_membership", StringType(), True),
    ("last_membership_expiry_date", TimestampNTZType(), True),
    ("basic_membership_duration_days", LongType(), True),
    ("premium_membership_duration_days", LongType(), True),
    ("last_activity", StringType(), True),
    ("last_activity_date", TimestampNTZType(), True),
)

TRANSACTION_SUMMARY = _schema(
    ("membership_type", StringType(), True),
    ("total_transactions", LongType(), True),
    ("total_amount", MONEY, True),
    ("mdr_revenue", MONEY, True),
)

VERSION_COLUMNS = _schema(
    ("effective_start_date", TimestampNTZType(), True),
    ("effective_end_date", TimestampNTZType(), True),
    ("is_active", BooleanType(), True),
)


@dataclass(frozen=True)
class HistorySpec:
    """A type 2 slowly changing dimension: business schema, key and surrogate key."""

    name: str
    business: StructType
    natural_key: str
    surrogate_key: str

    @property
    def tracked(self) -> list[str]:
        return [f.name for f in self.business.fields if f.name != self.natural_key]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(self.surrogate_key, LongType(), True)]
            + list(self.business.fields)
            + list(VERSION_COLUMNS.fields)
        )


USER_PROFILING_HISTORY = HistorySpec("user_profiling", USER_PROFILE, "user_id", "user_sk")
TRANSACTION_SUMMARY_HISTORY = HistorySpec(
    "transaction_summary", TRANSACTION_SUMMARY, "membership_type", "transaction_summary_sk"
)
