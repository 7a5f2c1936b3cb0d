import datetime as dt

import pytest

from ledgerlake.plans import commerce as C
from ledgerlake.plans.etl import month_starts, quarter_starts


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is not None, str(x)) for x in r))


@pytest.fixture(scope="module")
def cleaned(spark, sf001):
    return C.clean_sources(spark, sf001)


def test_profile_snapshots_equal_one_snapshot_per_cutoff(spark, cleaned):
    cutoffs = quarter_starts(dt.date(2023, 1, 1), dt.date(2024, 12, 1))[::3]
    snaps = C.build_profile_snapshots(
        cleaned["users"], cleaned["transactions"], cleaned["membership_purchases"], cleaned["user_activity"], cutoffs
    )
    for k, cutoff in enumerate(cutoffs, start=1):
        c = C.facts_before(cleaned, cutoff)
        one = C.build_user_profile(c["users"], c["transactions"], c["membership_purchases"], c["user_activity"])
        assert rows(snaps.where(f"period = {k}").drop("period")) == rows(one)


@pytest.mark.parametrize("rate", ["first_row", "per_type"])
def test_summary_snapshots_equal_one_snapshot_per_cutoff(spark, cleaned, rate):
    cutoffs = [dt.datetime(2022, 1, 1)] + month_starts(dt.date(2023, 1, 1), dt.date(2024, 12, 1))[::5]
    snaps = C.build_summary_snapshots(
        cleaned["transactions"], cleaned["membership_purchases"], cleaned["mdr_data"], cutoffs, rate
    )
    for k, cutoff in enumerate(cutoffs, start=1):
        c = C.facts_before(cleaned, cutoff)
        one = C.build_transaction_summary(c["transactions"], c["membership_purchases"], c["mdr_data"], rate)
        assert rows(snaps.where(f"period = {k}").drop("period")) == rows(one)


def test_replay_from_period_snapshots_equals_merging_one_snapshot_at_a_time(spark, sf001, cleaned, scratch):
    from ledgerlake.plans import etl

    cols = ["membership_type", "total_transactions", "total_amount", "mdr_revenue",
            "effective_start_date", "effective_end_date", "is_active"]
    fast = etl.summary_history_replay(spark, sf001, f"{scratch}/fast")
    keys = [r.transaction_summary_sk for r in fast.orderBy("effective_start_date").collect()]
    assert len(set(keys)) == len(keys) and keys == sorted(keys)
    fast = fast.select(*cols)
    starts = month_starts(dt.date(2023, 1, 1), dt.date(2024, 12, 1))
    store = etl.SUMMARY_JOB.store(spark, f"{scratch}/slow")
    slow = etl.replay_history(etl.SUMMARY_JOB, cleaned, store, [(s, s) for s in starts]).select(*cols)
    assert rows(fast) == rows(slow)


def test_profile_replay_in_one_job_equals_merging_each_quarter(spark, sf001, cleaned, scratch):
    from ledgerlake.plans import etl

    cols = [c for c in etl.PROFILE_JOB.spec.schema.names if c != "user_sk"]
    starts = quarter_starts(dt.date(2023, 1, 1), dt.date(2024, 12, 1))
    snaps = C.build_profile_snapshots(
        cleaned["users"], cleaned["transactions"], cleaned["membership_purchases"], cleaned["user_activity"], starts
    )
    one = etl.replay_in_one_job(etl.PROFILE_JOB.store(spark, f"{scratch}/one"), snaps, starts, f"{scratch}/s1")
    each = etl.replay_period_snapshots(etl.PROFILE_JOB.store(spark, f"{scratch}/each"), snaps, starts, f"{scratch}/s2")
    assert rows(one.select(*cols)) == rows(each.select(*cols))
    by_start = {}
    for r in one.collect():
        by_start.setdefault(r.effective_start_date, []).append(r.user_sk)
    blocks = [by_start[t] for t in sorted(by_start)]
    assert all(max(a) < min(b) for a, b in zip(blocks, blocks[1:]))
    assert len({k for b in blocks for k in b}) == sum(len(b) for b in blocks)


def test_profile_change_points_give_the_same_history(spark, cleaned, scratch):
    from ledgerlake.plans import etl

    starts = quarter_starts(dt.date(2023, 1, 1), dt.date(2024, 12, 1))
    args = (cleaned["users"], cleaned["transactions"], cleaned["membership_purchases"], cleaned["user_activity"], starts)
    full = C.build_profile_snapshots(*args)
    compact = C.build_profile_changes(*args)
    assert compact.count() < full.count()
    cols = [c for c in etl.PROFILE_JOB.spec.schema.names if c != "user_sk"]
    a = etl.replay_in_one_job(etl.PROFILE_JOB.store(spark, f"{scratch}/a"), full, starts, f"{scratch}/sa")
    b = etl.replay_in_one_job(etl.PROFILE_JOB.store(spark, f"{scratch}/b"), compact, starts, f"{scratch}/sb")
    assert rows(a.select(*cols)) == rows(b.select(*cols))


@pytest.mark.parametrize("rate", ["first_row", "per_type"])
def test_summary_change_points_match_full_snapshots(spark, cleaned, rate):
    cutoffs = [dt.datetime(2022, 1, 1)] + month_starts(dt.date(2023, 1, 1), dt.date(2024, 12, 1))
    args = (cleaned["transactions"], cleaned["membership_purchases"], cleaned["mdr_data"], cutoffs, rate)
    full = {(r.membership_type, r.period): tuple(r) for r in C.build_summary_snapshots(*args).collect()}
    changes = {(r.membership_type, r.period): tuple(r) for r in C.build_summary_changes(*args).collect()}
    assert changes and set(changes) <= set(full)
    for (t, p), row in changes.items():
        assert full[(t, p)] == row
    for (t, p), row in full.items():
        earlier = [q for (u, q) in changes if u == t and q <= p]
        assert earlier, (t, p)
        assert changes[(t, max(earlier))][2:] == row[2:]


def test_times_are_read_from_text_equally_often_for_any_number_of_cutoffs(spark):
    from ledgerlake.functions.scalars import parse_timestamp
    from ledgerlake.operators.periods import in_periods

    raw = spark.createDataFrame([("2023-01-31 23:59:59",), ("2023-02-01",), ("2025-01-01",), (None,)], "text string").repartition(2)
    parsed = raw.select(parse_timestamp("text").alias("time"))
    months = month_starts(dt.date(2023, 1, 1), dt.date(2024, 12, 1))
    plans = [in_periods(parsed, "time", x)._jdf.queryExecution().optimizedPlan().toString() for x in (months[-2:], months)]
    assert plans[0].count("gettimestamp") == plans[1].count("gettimestamp") > 0
    assert sorted(r.period for r in in_periods(parsed, "time", months).collect()) == [1, 2]


def test_summary_changes_sort_no_windows_of_users(spark, cleaned):
    changes = C.build_summary_changes(cleaned["transactions"], cleaned["membership_purchases"], cleaned["mdr_data"], month_starts(dt.date(2023, 1, 1), dt.date(2024, 12, 1)))
    windows = [x for x in changes._jdf.queryExecution().optimizedPlan().toString().splitlines() if "windowspecdefinition" in x]
    assert windows and not [x for x in windows if "user_id" in x]


def test_profile_changes_read_times_equally_often_for_any_number_of_runs(spark, cleaned):
    starts = quarter_starts(dt.date(2023, 1, 1), dt.date(2024, 12, 1))
    tables = [cleaned[name] for name in ("users", "transactions", "membership_purchases", "user_activity")]
    plans = [C.build_profile_changes(*tables, x)._jdf.queryExecution().optimizedPlan().toString() for x in (starts[-2:], starts)]
    assert plans[0].count("gettimestamp") == plans[1].count("gettimestamp") > 0
