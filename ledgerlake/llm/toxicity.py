"""Toxic passages as maximum-scoring segments of word scores.

Words are cut to their first four and first six bytes, crude stems that also hold for
inflected languages. A stem's score is its log-odds between toxic and clean documents under a
Dirichlet prior taken from the whole corpus; a word takes the better of
its two, and a word with neither costs a little. All
maximal segments of a document come from one linear scan. Extreme-value statistics of
such segments turn their sums into evidence that can be compared between documents of
any length, and a logistic curve turns the evidence into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.blocks import Block, Words, document_of, mixed, span_hashes, text_blocks, words
from ledgerlake.llm.learning import in_fold, labelled_sample
from ledgerlake.session import shared_root

STEM_BYTES = (4, 6)
GAP_COST = 0.1  # what a word without a score takes off a passage
SEARCH_SPACE = 0.1  # the constant K of the extreme-value law, for which any small value serves
EVIDENCE_STEP, EVIDENCE_STEPS = 0.25, 400
UNLEARNED = -3.0  # log-odds of toxicity where nothing could be learned


class ToxicityModel(NamedTuple):
    """Sorted stem hashes with their scores, the decay rate of chance scores, and the logistic curve."""

    stems: np.ndarray
    scores: np.ndarray
    decay: float
    intercept: float
    slope: float


class Passages(NamedTuple):
    """Maximal segments of a block: owning document, byte range within it, and sum of scores."""

    documents: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scores: np.ndarray


def stems_of(block: Block) -> tuple[Words, list[np.ndarray]]:
    """The words of a block, and their stems of each length; short words are their own stems."""
    found = words(block)
    return found, [span_hashes(block.data, found.starts, np.minimum(found.ends, found.starts + size), lower=True) for size in STEM_BYTES]


def stem_counts(docs: DataFrame) -> DataFrame:
    """``(stem, total, toxic, clean)`` documents over all rows of ``(text, label)``, whose label may be null.

    A stem counts once in a document, so that no single text can make a word look toxic.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").fill_null(-1).to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column("text")):
                found, lengths = stems_of(block)
                stems, owners = np.concatenate(lengths), np.tile(document_of(found.offsets), len(lengths))
                once = np.unique(mixed(stems + owners.astype(np.uint64)), return_index=True)[1]
                owners = labels[block.first : block.last][owners[once]]
                distinct, place = np.unique(stems[once], return_inverse=True)
                counts = [np.bincount(place[owners == label], minlength=len(distinct)) for label in (1, 0)]
                yield pa.RecordBatch.from_pydict({
                    "stem": distinct.view(np.int64), "total": np.bincount(place, minlength=len(distinct)).astype(np.int64),
                    "toxic": counts[0].astype(np.int64), "clean": counts[1].astype(np.int64),
                })

    counted = docs.select("text", "label").mapInArrow(count, "stem long, total long, toxic long, clean long")
    return counted.groupBy("stem").agg(*(F.sum(name).alias(name) for name in ("total", "toxic", "clean")))


def stem_scores(counts: DataFrame, prior_share: float = 0.1, least_z: float = 3.0) -> tuple[np.ndarray, np.ndarray, float]:
    """Stems that toxic documents favour beyond chance, their log-odds, and the decay rate of chance scores.

    The prior is worth ``prior_share`` of the labelled words, spread as the whole corpus is. All stems that pass
    are kept; as they must be frequent in toxic labelled documents, whose number is bounded, they stay few.
    """
    total, toxic, clean = (float(x or 0) for x in counts.agg(F.sum("total"), F.sum("toxic"), F.sum("clean")).first())
    if not toxic or not clean:
        return np.zeros(0, np.uint64), np.zeros(0), 1.0
    prior_words = prior_share * (toxic + clean)
    prior = F.col("total") * (prior_words / total)
    in_toxic, in_clean = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(in_toxic / (toxic + prior_words - in_toxic)) - F.log(in_clean / (clean + prior_words - in_clean))
    chosen = (
        counts.where("toxic > 0")
        .select("stem", odds.alias("odds"), (odds / F.sqrt(1 / in_toxic + 1 / in_clean)).alias("z"), (in_clean / (clean + prior_words)).alias("share"))
        .where((F.col("z") >= least_z) & (F.col("odds") > 1))
        .toPandas()
    )
    stems, scores, shares = chosen["stem"].to_numpy(np.int64).view(np.uint64), chosen["odds"].to_numpy(float), chosen["share"].to_numpy(float)
    order = np.argsort(stems)
    low, high = 1e-3, 5.0
    for _ in range(60):  # the positive root of E[exp(decay * score)] = 1 over clean text
        middle = (low + high) / 2
        above = (shares * np.exp(middle * scores)).sum() + (1 - shares.sum()) * np.exp(-middle * GAP_COST) > 1
        low, high = (low, middle) if above else (middle, high)
    return stems[order], scores[order], low


def maximal_segments(before: list[float], after: list[float]) -> list[tuple[int, int]]:
    """All maximal-scoring segments of a sequence given by its positive items.

    ``before`` and ``after`` are the running totals around each positive item. Gives
    the first and last item of each segment, in order. ``lower`` links a candidate to
    the nearest earlier one with a smaller total before it, which keeps the scan linear.
    """
    kept: list[tuple[float, float, int, int, int]] = []
    for item, (left, right) in enumerate(zip(before, after)):
        first = item
        while True:
            lower = len(kept) - 1
            while lower >= 0 and kept[lower][0] >= left:
                lower = kept[lower][4]
            if lower < 0 or kept[lower][1] >= right:
                break
            left, first = kept[lower][0], kept[lower][2]
            del kept[lower:]
        kept.append((left, right, first, item, lower))
    return [(first, last) for _, _, first, last, _ in kept]


def toxic_passages(block: Block, model: ToxicityModel) -> tuple[Passages, np.ndarray]:
    """Every significant passage of a block, and each document's evidence.

    A segment of sum S among n words is worth ``decay * S - log(K * n)``: below zero,
    chance alone would give one like it. The evidence of a document adds up what its
    significant segments are worth.
    """
    found, lengths = stems_of(block)
    evidence, best = np.zeros(len(block.offsets) - 1), np.zeros(len(found.hashes))
    for stems in lengths if len(model.stems) else []:
        place = np.minimum(np.searchsorted(model.stems, stems), len(model.stems) - 1)
        np.maximum(best, np.where(model.stems[place] == stems, model.scores[place], 0), out=best)
    hits = np.flatnonzero(best)
    gains = best[hits]
    after = np.cumsum(gains) - GAP_COST * (hits - np.arange(len(hits)))
    before = after - gains
    segments = []
    bounds = np.searchsorted(hits, found.offsets)
    for document in np.flatnonzero(np.diff(bounds)):
        low, high = bounds[document], bounds[document + 1]
        floor = np.log(SEARCH_SPACE * (found.offsets[document + 1] - found.offsets[document]))
        for first, last in maximal_segments(before[low:high].tolist(), after[low:high].tolist()):
            gain = after[low + last] - before[low + first]
            if (worth := model.decay * gain - floor) > 0:
                evidence[document] += worth
                segments.append((document, found.starts[hits[low + first]], found.ends[hits[low + last]], gain))
    owners, starts, ends, gains = np.array(segments, float).reshape(-1, 4).T
    owners = owners.astype(np.int64)
    return Passages(owners, starts.astype(np.int64) - block.offsets[owners], ends.astype(np.int64) - block.offsets[owners], gains), evidence


def fit_curve(clean: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression on the logarithm of evidence, from counts per step of evidence."""
    x = np.log1p(np.arange(EVIDENCE_STEPS) * EVIDENCE_STEP)
    design, weights = np.column_stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (toxic - (clean + toxic) * chance) - 0.1 * weights
        curvature = (design * ((clean + toxic) * chance * (1 - chance))[:, None]).T @ design + 0.1 * np.eye(2)
        weights = weights + np.clip(np.linalg.solve(curvature, gradient), -2, 2)
    return float(weights[0]), float(max(weights[1], 0.0))


def evidence_counts(labelled: DataFrame, model: ToxicityModel) -> np.ndarray:
    """Documents per label and step of evidence, over rows of ``(text, label)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, EVIDENCE_STEPS), np.int64)
        for batch in batches:
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column("text")):
                steps = np.minimum(toxic_passages(block, model)[1] / EVIDENCE_STEP, EVIDENCE_STEPS - 1).astype(int)
                np.add.at(counts, (labels[block.first : block.last], steps), 1)
        label, step = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"label": label, "step": step, "n": counts[label, step]})

    counts = np.zeros((2, EVIDENCE_STEPS))
    found = labelled.select("text", "label").mapInArrow(count, "label long, step long, n long")
    for row in found.groupBy("label", "step").agg(F.sum("n").alias("n")).collect():
        counts[row.label, row.step] = row.n
    return counts


def learn_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2, sample_rows: int = 50_000) -> ToxicityModel:
    """Fit word scores and the curve to ``labels.toxic``.

    Labels come from at most ``sample_rows`` documents outside the held-out fold, few
    enough to send to every task; the prior comes from every document. If the labels
    tell no word of toxic documents, as when there are none, no passage is found and
    every document scores about 0.05, so that none counts as toxic.
    """
    shared_root(docs.sparkSession)  # names the checkpoint folder
    sample = F.broadcast(labelled_sample(labels, "toxic", folds, held_out, sample_rows))
    texts = docs.select("doc_id", "text")
    stems, scores, decay = stem_scores(stem_counts(texts.join(sample, "doc_id", "left")).checkpoint())
    model = ToxicityModel(stems, scores, decay, UNLEARNED, 0.0)
    if not len(stems):
        return model
    intercept, slope = fit_curve(*evidence_counts(texts.join(sample, "doc_id"), model))
    return model._replace(intercept=intercept, slope=slope)


def toxicity_scorer(model: ToxicityModel):
    """A column function from text to its score and its passages, as byte ranges of the text."""

    @F.arrow_udf("struct<score: double, passages: array<struct<start: long, end: long, score: double>>>")
    def score(texts: pa.Array) -> pa.Array:
        scores, counts, found = [np.zeros(0)], [np.zeros(1, np.int64)], []
        for block in text_blocks(texts):
            passages, evidence = toxic_passages(block, model)
            scores.append(1 / (1 + np.exp(-np.clip(model.intercept + model.slope * np.log1p(evidence), -30, 30))))
            counts.append(np.bincount(passages.documents, minlength=len(evidence)))
            found.append(passages)
        parts = [np.concatenate([getattr(x, name) for x in found] or [np.zeros(0)]) for name in ("starts", "ends", "scores")]
        items = pa.StructArray.from_arrays([pa.array(x, kind) for x, kind in zip(parts, (pa.int64(), pa.int64(), pa.float64()))], ["start", "end", "score"])
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), items)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores), pa.float64()), lists], ["score", "passages"])

    return score


def toxicity_scores(spark: SparkSession, data_root: str) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted, passages``.

    ``score`` is the probability of toxicity from the whole text alone and
    ``predicted`` is 1 from 0.3 on, as toxic documents are few. ``held_out`` marks the
    quarter of the documents whose labels were not learned from. Each input row gives
    one row; empty and null texts have no passages.
    """
    docs = spark.read.parquet(f"{data_root}/documents.parquet")
    model = learn_toxicity(docs, spark.read.parquet(f"{data_root}/labels.parquet"))
    return docs.select(
        "doc_id", in_fold(F.col("doc_id"), 4, 2).alias("held_out"), toxicity_scorer(model)(F.col("text")).alias("found")
    ).select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.3).cast("int").alias("predicted"), "found.passages")
