"""Small document tables for the tests of this folder."""

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: dict | list) -> DataFrame:
    """A documents table of ``{doc_id: text}`` or ``[(doc_id, text)]``, with columns whose names clash with results."""
    pairs = list(texts.items()) if isinstance(texts, dict) else texts
    rows = [(doc_id, text, "en", "src", len(text or "")) for doc_id, text in pairs]
    frame = spark.createDataFrame(rows, SCHEMA)
    for name in ("score", "kept", "path", "n_words", "version", "removals", "id", "key"):
        frame = frame.selectExpr("*", f"'x' AS {name}")
    return frame


def sentence(random, words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{random.randrange(vocabulary)}" for _ in range(words))
