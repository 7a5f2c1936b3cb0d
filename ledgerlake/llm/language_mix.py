"""What a corpus holds per source and language, and how it changes from stage to stage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.near_duplicates import near_within


def language_mixes(corpora: Sequence[DataFrame]) -> DataFrame:
    """``corpus, source, lang, documents, bytes, near_duplicates`` of corpora numbered from 0, each with unique ids.

    Bytes are those of the texts in UTF-8, none for a null text. A near-duplicate shares at
    least 80 percent of its five-word shingles with some other document of its corpus, wherever
    that one comes from; upper and lower case are alike. Null is a source and a language of its own.
    """
    near = near_within([docs.select("doc_id", F.lower("text").alias("text")) for docs in corpora], shingle_words=5, percent=80)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    sized = None
    for number, docs in enumerate(corpora):
        own = docs.select(F.lit(number).alias("corpus"), "doc_id", "source", "lang", size.alias("size"))
        sized = own if sized is None else sized.union(own)
    return sized.join(near.withColumn("near", F.lit(True)), ["corpus", "doc_id"], "left").groupBy("corpus", "source", "lang").agg(
        F.count("*").alias("documents"), F.sum("size").alias("bytes"), F.count("near").alias("near_duplicates")
    )


def language_mix(docs: DataFrame) -> DataFrame:
    """The mix of one corpus, as in :func:`language_mixes`."""
    return language_mixes([docs]).drop("corpus")


def mix_by_stage(whole: DataFrame, stages: list[tuple[str, DataFrame]]) -> DataFrame:
    """The mix of the ``whole`` corpus, and in ``after_stages`` that of what each stage has left.

    ``stages`` has a name and documents for each stage. Only documents with text count after
    a stage; a source and language of which none is left has zeros there and no share.
    """
    every = language_mixes([whole, *[docs.where("text <> ''") for _, docs in stages]])

    def figures(number: int) -> list:
        documents, size, near = (F.coalesce(F.sum(F.when(F.col("corpus") == number, F.col(name))), F.lit(0)) for name in ("documents", "bytes", "near_duplicates"))
        return [documents.alias("documents"), size.alias("bytes"), F.try_divide(near, documents).alias("near_duplicate_share")]

    after = [F.struct(F.lit(name).alias("stage"), *figures(number)) for number, (name, _) in enumerate(stages, start=1)]
    return every.groupBy("source", "lang").agg(*figures(0), F.array(*after).alias("after_stages"))
