"""Accounts that belong to one person, found through the addresses that they share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import shared_root


def connected(links: DataFrame) -> DataFrame:
    """``(member, root)`` for every member of ``(a, b)`` links; the root is the smallest member reachable.

    In each round, members point to the smallest one that they are linked with, and every
    link is then redrawn between what its ends point to. Links within a group vanish, and
    chains shrink by a factor, so rounds grow with the logarithm of the longest chain. A
    member with very many links is never gathered: only minima are taken per member. Each
    round is stored beneath the checkpoint folder.
    """
    shared_root(links.sparkSession)  # names the checkpoint folder
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    found = links.select(F.col("a").alias("member")).union(links.select("b")).distinct().withColumn("root", F.col("member")).checkpoint()
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("member"), F.least("a", "least").alias("target")).checkpoint()
        while True:  # follow what members point to until it points to itself
            ahead = nearest.select(F.col("member").alias("target"), F.col("target").alias("next"))
            moved = nearest.join(ahead, "target").select("member", "target", "next").checkpoint()
            nearest = moved.select("member", F.col("next").alias("target"))
            if moved.where("next <> target").isEmpty():
                break
        to = nearest.withColumnRenamed("member", "root")
        found = found.join(to, "root", "left").select("member", F.coalesce("target", "root").alias("root")).checkpoint()
        for end in ("a", "b"):
            links = links.join(nearest.withColumnRenamed("member", end), end).drop(end).withColumnRenamed("target", end)
        links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    return found


def one_person_accounts(accounts: DataFrame, addresses: Sequence[str] = ("email", "phone")) -> DataFrame:
    """Which person each account belongs to: ``user_id, person_id, accounts``.

    Accounts belong together if they share one of the ``addresses``, ignoring letter
    case, or if a chain of such accounts links them. A missing address links nothing.
    Every account of an address is tied to the smallest one that has it, so an address
    shared by very many accounts gives as many links, not all pairs. Repeated rows count
    once; an account with several addresses of a kind is linked by each.
    """
    links = None
    for kind in addresses:
        held = accounts.where(F.col(kind).isNotNull()).select("user_id", F.lower(kind).alias("address")).distinct()
        first = held.groupBy("address").agg(F.min("user_id").alias("first"))
        shared = held.join(first, "address").where("user_id <> first").select(F.col("user_id").alias("a"), F.col("first").alias("b"))
        links = shared if links is None else links.union(shared)
    persons = connected(links).withColumnRenamed("member", "user_id")
    placed = accounts.select("user_id").distinct().join(persons, "user_id", "left").select("user_id", F.coalesce("root", "user_id").alias("person_id"))
    sizes = placed.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts"))
    return placed.join(sizes, "person_id").select("user_id", "person_id", "accounts")
