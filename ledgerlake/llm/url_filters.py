"""Blocked and allowed urls: by rules, and elsewhere by a logistic regression on hashed character n-grams.

Everything is a DataFrame expression. A url's host and path are cut into runs of three
characters, each hashed to one of a few thousand weights; the mean weight gives the
odds. The weights are learned from a small table of labelled urls in steps that each are
one aggregate over that table.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import new_workspace

WEIGHTS = 1 << 12
STEPS = 30
SHRINKAGE = 1e-3  # pull of every weight towards zero, per labelled url
MOST_LABELLED = 2000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict for the urls of a host and its subdomains whose path begins with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path; both empty for a null url or one without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def rule_columns(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null where none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda x: len(x.host + x.path)):
        fits = F.concat(F.lit("."), host).endswith(f".{rule.host}") & path.startswith(rule.path)
        name = F.when(fits, rule.host + rule.path).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def grams(host: Column, path: Column) -> Column:
    """A weight's number for each character of host and path, from it and the two that follow."""

    def hashed(letters: Column, kind: str) -> Column:
        return F.transform(letters, lambda x, i: F.pmod(F.xxhash64(F.lit(kind), x, F.get(letters, i + 1), F.get(letters, i + 2)), F.lit(WEIGHTS)).cast("int"))

    def runs(text: Column, kind: str) -> Column:  # as the element of an array, the split text is computed once
        return F.get(F.transform(F.array(F.split(text, "")), lambda letters: hashed(letters, kind)), F.lit(0))

    return F.concat(runs(host, "host"), runs(path, "path"))


def chance(numbers: Column, weights: Sequence[float], base: float) -> Column:
    """The chance of a block from the mean weight of a url's n-grams."""
    known = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")
    total = F.aggregate(numbers, F.lit(0.0), lambda sum_, i: sum_ + F.get(known, i))
    return 1 / (1 + F.exp(-(F.lit(base) + total / F.greatest(F.size(numbers), F.lit(1)))))


def learn_weights(labelled: DataFrame) -> tuple[list[float], float]:
    """Weights and base from ``(url, blocked)``, a small table of distinct urls.

    Each step raises a bound of the likelihood for all weights at once, with momentum;
    it brings one number per weight to the Spark driver. Without labelled urls nothing
    is blocked.
    """
    store = f"{new_workspace(labelled.sparkSession, 'labelled_urls')}/rows"
    host, path = host_and_path(F.col("url"))
    labelled.select(grams(host, path).alias("numbers"), F.col("blocked").cast("double").alias("blocked")).write.parquet(store)
    rows = labelled.sparkSession.read.parquet(store)
    share = 1 / F.greatest(F.size("numbers"), F.lit(1))
    count, blocked = rows.agg(F.count("*"), F.sum("blocked")).first()
    if not count:
        return [0.0] * WEIGHTS, -30.0
    base = 0.0 if 0 < blocked < count else 5.0 if blocked else -5.0

    def by_weight(each: Column) -> list:
        """A number of each url, summed over the n-grams of every weight."""
        known = rows.select("numbers", each.alias("x"))  # before the urls are cut up, so once for each
        return known.select(F.explode("numbers").alias("i"), "x").groupBy("i").agg(F.sum("x")).collect()

    held = [0.0] * WEIGHTS  # how much each n-gram occurs in all urls together
    for i, x in by_weight(share):
        held[i] = x
    weights, ahead = [0.0] * WEIGHTS, [0.0] * WEIGHTS
    for step in range(STEPS):
        missed = (F.col("blocked") - chance(F.col("numbers"), ahead, base)) * share
        moved = weights.copy()
        for i, slope in by_weight(missed):
            pull = SHRINKAGE * held[i]
            moved[i] = ahead[i] + (slope - pull * ahead[i]) / (held[i] / 4 + pull)
        momentum = step / (step + 3)
        ahead = [new + momentum * (new - old) for new, old in zip(moved, weights)]
        weights = moved
    return weights, base


def decided_urls(pages: DataFrame, rules: Sequence[Rule], limit: int = MOST_LABELLED) -> DataFrame:
    """``(url, blocked)``: at most ``limit`` distinct urls that a rule decides, those with the smallest hashes."""
    _, verdict = rule_columns(*host_and_path(F.col("url")), rules)
    decided = pages.select("url", (verdict == "block").alias("blocked")).where("blocked is not null")
    found = decided.agg(F.approx_count_distinct("url")).first()[0]
    place = F.pmod(F.xxhash64("url"), F.lit(1 << 30))
    few = decided.where(place <= int(min(1, 1.5 * limit / max(found, 1)) * (1 << 30)))
    return few.distinct().orderBy(F.xxhash64("url"), "url").limit(limit)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], labelled: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for each row of ``(page_id, url)``.

    The longest rule that fits a url decides; ``rule`` names it. Where none fits, the
    regression learned from ``labelled`` (``url, blocked``) does: block from a ``score``
    of 0.5. A url that is null or has no ``://`` has an empty host and path and gets the
    score of an empty url. Repeated rows are judged alike; a null ``page_id`` stays null.
    Every rule is an expression of its own, so this suits lists of up to some hundreds.
    """
    weights, base = learn_weights(labelled)
    host, path = host_and_path(F.col("url"))
    rule, verdict = rule_columns(F.col("host"), F.col("path"), rules)
    score = chance(grams(F.col("host"), F.col("path")), weights, base)
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).select("*", rule.alias("rule"), verdict.alias("ruled"), score.alias("score"))
    learned = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), "score")


def judged_urls(spark: SparkSession, data_root: str) -> DataFrame:
    """Every page's url judged by :data:`RULES`, the regression learning from urls that these decide."""
    pages = spark.read.parquet(f"{data_root}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, RULES, decided_urls(pages, RULES))
