"""Accounts of one person equal what a search over shared addresses finds."""

import random

import pytest

from ledgerlake.operators.identities import connected, one_person_accounts


def reachable(pairs: set[tuple[int, int]]) -> dict[int, int]:
    """Each member's smallest reachable member, by following links one at a time."""
    beside: dict[int, set[int]] = {}
    for a, b in pairs:
        beside.setdefault(a, set()).add(b)
        beside.setdefault(b, set()).add(a)
    found: dict[int, int] = {}
    for first in sorted(beside):
        waiting = [first] if first not in found else []
        while waiting:
            member = waiting.pop()
            if member not in found:
                found[member] = first
                waiting += beside[member]
    return found


def shapes():
    make = random.Random(8)
    yield {(i, i + 1) for i in range(60)}  # a chain in order
    shuffled = make.sample(range(1000), 60)
    yield set(zip(shuffled, shuffled[1:]))  # a chain out of order
    yield {(500, i) for i in range(80)}  # one member with very many links
    yield {(make.randrange(90), make.randrange(90)) for _ in range(60)}
    yield {(3, 3)}
    yield set()


@pytest.mark.parametrize("pairs", list(shapes()))
def test_connected_members_have_the_smallest_as_root(spark, pairs):
    links = spark.createDataFrame(sorted(pairs) * 2, "a long, b long")
    found = {row.member: row.root for row in connected(links).collect()}
    assert found == reachable({x for x in pairs if x[0] != x[1]})


def test_accounts_share_addresses_directly_or_through_others(spark):
    # Made-up accounts for the test.
    rows = [(1, "a@x", None), (2, "A@X", "1"), (3, "b@x", "1"), (4, None, None), (5, "c@x", "2"), (5, "d@x", "2"), (6, "D@x", None), (7, None, "3"), (7, None, "3"), (9, "office", "8")]
    rows += [(i, "Office", None) for i in range(100, 160)]
    accounts = spark.createDataFrame(rows, "user_id long, email string, phone string")
    found = {row.user_id: (row.person_id, row.accounts) for row in one_person_accounts(accounts).collect()}
    assert found == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 2), 6: (5, 2), 7: (7, 1), 9: (9, 61)} | {i: (9, 61) for i in range(100, 160)}
    assert one_person_accounts(accounts.where("false")).count() == 0
