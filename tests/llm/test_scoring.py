"""Quality and toxicity scores on made-up texts, and the segment search against brute force."""

import random

import numpy as np
from helpers import documents, sentence
from pyspark.sql import functions as F

from ledgerlake.llm import quality, toxicity
from ledgerlake.llm.learning import hashed_sample, in_fold


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_quality_separates_junk_on_the_held_out_fold(spark, scratch):
    make = random.Random(1)
    junk = {i: " ".join(make.choice(["$$ ##", "BUY!! NOW!!", "x x x"]) for _ in range(make.randrange(20, 90))) for i in range(0, 300, 2)}
    good = {i: sentence(make, make.randrange(20, 200)) + "." for i in range(1, 300, 2)}
    odd = {1000: None, 1001: "", 1002: "a" * 3_000_000}
    documents(spark, junk | good | odd).write.parquet(f"{scratch}/documents.parquet")
    marks = [(i, i % 2, 0) for i in range(300)] + [(3, None, None), (None, 1, 1), (5, 1, 0)]
    labels(spark, marks).write.parquet(f"{scratch}/labels.parquet")
    found = {row.doc_id: row for row in quality.quality_scores(spark, scratch).collect()}
    assert found.keys() == (junk | good | odd).keys() and all(0 <= row.score <= 1 for row in found.values())
    held = [row for i, row in found.items() if row.held_out and i < 300]
    assert len(held) > 60 and np.mean([row.predicted == row.doc_id % 2 for row in held]) > 0.95
    assert found[1000].score == found[1001].score


def test_scores_without_labels_or_rows(spark):
    docs = documents(spark, {1: "some words", 2: None})
    none = labels(spark, [(1, 1, 0)]).where("false")
    assert quality.learn_quality(docs, none) is None
    assert [row[0] for row in docs.select(quality.quality_scorer(None)("text")).collect()] == [0.5, 0.5]
    model = toxicity.learn_toxicity(docs, none)
    assert all(0 <= row[0].score <= 1 and row[0].passages == [] for row in docs.select(toxicity.toxicity_scorer(model)("text")).collect())
    empty = docs.where("false")
    assert empty.select(toxicity.toxicity_scorer(toxicity.learn_toxicity(empty, none))("text")).count() == 0


def test_toxicity_finds_the_passage(spark, scratch):
    make = random.Random(2)
    # "grumple" and "snork" stand for insults; both are made up for the test.
    clean = {i: sentence(make, 120, 300) for i in range(400) if i % 4}
    toxic = {i: f"{sentence(make, 60, 300)} Grumple, snork grumpling {sentence(make, 60, 300)}" for i in range(0, 400, 4)}
    documents(spark, clean | toxic).write.parquet(f"{scratch}/documents.parquet")
    labels(spark, [(i, 1, int(i % 4 == 0)) for i in range(400)]).write.parquet(f"{scratch}/labels.parquet")
    found = toxicity.toxicity_scores(spark, scratch).collect()
    assert np.mean([row.predicted == (row.doc_id % 4 == 0) for row in found if row.held_out]) > 0.95
    row = next(row for row in found if row.doc_id == 8)
    assert toxic[8].encode()[row.passages[0].start : row.passages[0].end].startswith(b"Grumple, snork grumpling")


def test_segments_are_the_maximal_ones():
    """Taking the best segment, then the best of what lies on either side, gives the same set."""

    def best_first(scores, base=0):
        sums = np.concatenate([[0], np.cumsum(scores)])
        spans = [(sums[b] - sums[a], a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        gain, _, a, b = max(spans, default=(0, 0, 0, 0))
        if gain <= 1e-9:
            return []
        return best_first(scores[:a], base) + [(base + a, base + b - 1)] + best_first(scores[b:], base + b)

    random_scores = np.random.default_rng(7)
    for _ in range(200):
        scores = random_scores.choice([-1.3, -0.7, 0.9, 1.1, 2.3], 15) + random_scores.random(15) * 0.01
        after = np.cumsum(scores)
        positive = np.flatnonzero(scores > 0)
        found = toxicity.maximal_segments((after - scores)[positive].tolist(), after[positive].tolist())
        assert [(positive[a], positive[b]) for a, b in found] == best_first(scores)


def test_a_null_id_is_in_no_fold(spark):
    frame = spark.createDataFrame([(None,), (7,)], "doc_id long")
    assert sum(row[0] for fold in range(3) for row in frame.select(in_fold(frame.doc_id, 3, fold)).collect()) == 1


def test_hashed_sample_is_that_of_the_smallest_hashes(spark):
    rows = spark.range(40_000)
    ordered = [row.id for row in rows.orderBy(F.xxhash64("id"), "id").limit(200).collect()]
    for limit, expected in ((200, 40_000), (200, 36_000), (200, 0), (5, 44_000)):
        assert [row.id for row in hashed_sample(rows, "id", limit, expected).collect()] == ordered[:limit]
    assert hashed_sample(spark.range(30), "id", 200, 30).count() == 30
