"""From raw documents to packed training sequences, in five stages.

Toxic documents go, one document of each near-duplicate group stays, documents that hold
benchmark passages go, secrets are masked, and what is left is packed into sequences.
Each stage reads what the one before it wrote.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.decontamination import benchmark_overlaps
from ledgerlake.llm.language_mix import mix_by_stage
from ledgerlake.llm.near_duplicates import near_duplicates
from ledgerlake.llm.packing import pack_documents
from ledgerlake.llm.secrets import masked
from ledgerlake.llm.sieves import without
from ledgerlake.llm.toxicity import learn_toxicity, toxicity_scorer
from ledgerlake.session import new_workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose chance of toxicity is below 0.3; null and empty texts stay."""
    model = learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity_scorer(model)(F.col("text"))["score"] < 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group at 80 percent of five-word shingles; null ids stay."""
    gone = near_duplicates(docs, shingle_words=5, percent=80).where(~F.col("kept")).select("doc_id")
    return without(docs, gone, "doc_id")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    found = benchmark_overlaps(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return without(docs, found.select("doc_id").distinct(), "doc_id")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked and ``n_chars`` counted anew."""
    clean = docs.withColumn("text", masked(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their ids, in sequences of at most 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", mask_secrets),
    ("packing", pack),
]


def stage_results(spark: SparkSession, sf_dir: str) -> Iterator[tuple[str, DataFrame]]:
    """Each stage's name and what it makes of the ``documents`` table, stored beneath the checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_workspace(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.option("compression", "zstd").parquet(path)
        docs = spark.read.parquet(path)
        yield name, docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table and returns what the last one stored."""
    *_, (_, packed) = stage_results(spark, sf_dir)
    return packed


def language_mix_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents, bytes and share of near-duplicates per source and language, before the pipeline and after each stage.

    Of packed documents, the texts are those that packing was given.
    """
    left = []
    for name, docs in stage_results(spark, sf_dir):
        if "text" not in docs.columns:
            given = left[-1][1].where("doc_id is not null")
            docs = without(given, given.select("doc_id").join(docs, "doc_id", "left_anti"), "doc_id")
        left.append((name, docs))
    return mix_by_stage(spark.read.parquet(f"{sf_dir}/documents.parquet"), left)
