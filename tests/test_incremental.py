"""The profile kept from arrivals, and the forecast of purchases, on rows that the tests make up."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from ledgerlake.plans import forecast, incremental
from ledgerlake.plans.commerce import build_user_profile
from ledgerlake.sources.store import new_database

SCHEMAS = {
    "transactions": "transaction_id long, user_id long, transaction_amount decimal(18,3), timestamp timestamp_ntz",
    "membership_purchases": "membership_id long, user_id long, membership_type string, purchase_date timestamp_ntz, expiry_date timestamp_ntz",
    "user_activity": "activity_id long, user_id long, activity_type string, activity_date timestamp_ntz",
}


def made_up(make: random.Random, rows: int) -> dict[str, list[tuple]]:
    """Facts of ten users with few different times, so that ties are common."""

    def time():
        return dt.datetime(2024, 1, make.randrange(1, 6))

    return {
        "transactions": [(i, make.randrange(10), Decimal(make.randrange(-500, 9000)) / 100, time()) for i in range(rows)],
        "membership_purchases": [(i, make.randrange(10), make.choice(["Basic", "Premium", "basic"]), time(), time()) for i in range(rows)],
        "user_activity": [(i, make.randrange(10), make.choice(["login", "checkout", "search"]), time()) for i in range(rows)],
    }


def test_any_spread_over_days_equals_the_whole(spark):
    make = random.Random(1)
    rows = made_up(make, 120)
    users = spark.createDataFrame([(i, f"n{i}", None, None) for i in range(12)], "user_id long, name string, email string, phone string")

    def tables(day=None):
        return {name: spark.createDataFrame([x for x in rows[name] if day is None or spread[name, x[0]] == day], schema) for name, schema in SCHEMAS.items()}

    spread = {(name, i): make.randrange(3) for name in SCHEMAS for i in range(120)}
    database = new_database(spark, "test")
    expected = sorted(build_user_profile(users, *tables().values()).collect())
    for day in (0, 1, 1, 3, 2, 2):  # repeated days, and one without any rows
        known = users.where("user_id <> 3") if day < 2 else users
        if day == 2:
            with pytest.raises(incremental.LaterDayStored):
                incremental.update_profile(known, tables(2), database, dt.date(2024, 2, 3))
            found = incremental.update_profile(known, tables(2), database, dt.date(2024, 2, 5))
        else:
            found = incremental.update_profile(known, tables(day), database, dt.date(2024, 2, 1 + day))
    assert sorted(found.collect()) == expected


def quality(rows) -> float:
    """Share of pairs of a buyer and a non-buyer in which the buyer has the higher chance."""
    yes, no = ([row.probability for row in rows if row.bought is bought] for bought in (True, False))
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def test_forecast_ranks_buyers_and_rests_on_earlier_rows_alone(spark, sf001):
    from ledgerlake.plans.commerce import clean_sources

    tables = clean_sources(spark, sf001)
    found = {row.user_id: row for row in forecast.forecast(tables, *forecast.QUARTERS).collect()}
    customers = tables["transactions"].where("timestamp < timestamp_ntz'2024-10-01'").select("user_id").distinct().count()
    assert len(found) == customers and all(0 <= row.probability <= 1 for row in found.values())
    assert quality(found.values()) >= 0.7
    assert abs(sum(row.probability - row.bought for row in found.values())) <= 0.1 * len(found)
    earlier = {name: tables[name].where(f"{time} < timestamp_ntz'2024-10-01'") for name, time in
               (("transactions", "timestamp"), ("membership_purchases", "purchase_date"), ("user_activity", "activity_date"))}
    blind = forecast.forecast(earlier, *forecast.QUARTERS).collect()
    assert len(blind) == customers
    assert all(not row.bought and abs(row.probability - found[row.user_id].probability) < 1e-4 for row in blind)


def test_forecast_without_anything_to_learn_from(spark):
    empty = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    assert forecast.forecast(empty, *forecast.QUARTERS).count() == 0
    new = empty | {"transactions": spark.createDataFrame([(1, 5, Decimal(3), dt.datetime(2024, 9, 1))], SCHEMAS["transactions"])}
    row = forecast.forecast(new, *forecast.QUARTERS).first()
    assert (row.user_id, row.bought) == (5, False) and abs(row.probability - 0.5) < 1e-6
