"""The corpus pipeline on planted cases, all made up for the test."""

import random

import corpus_pipeline
import pytest
from helpers import documents, sentence

from ledgerlake.llm.language_mix import language_mix, mix_by_stage


def test_every_stage_takes_effect_and_clean_documents_stay(spark, scratch):
    make = random.Random(6)
    clean = {i: sentence(make, 80) for i in range(200)}
    # "grumple" and "snork" stand for insults, the token for a credential.
    toxic = {i: f"{sentence(make, 40)} grumple snork {sentence(make, 40)}" for i in range(200, 260)}
    passage = sentence(make, 40)
    texts = clean | toxic | {300: clean[5] + " more", 301: clean[5], 302: f"{sentence(make, 60)} {passage}", 303: "token=abcdef0123456789ab", 304: None, 305: ""}
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    marks = [(i, 1, int(i >= 200)) for i in range(260)]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    left, columns = [], docs.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/stage{number}")
        docs = spark.read.parquet(f"{scratch}/stage{number}")
        left.append({row.doc_id for row in docs.select("doc_id").collect()})
        assert docs.columns == columns or number == 4
    kept = set(texts) - set(toxic)
    assert left == [kept, kept - {300, 301}, kept - {300, 301, 302}, kept - {300, 301, 302}, kept - {300, 301, 302}]
    masked = spark.read.parquet(f"{scratch}/stage3").where("doc_id = 303").first()
    assert (masked.text, masked.n_chars) == ("[secret]", 8)


@pytest.mark.parametrize("labels", [[], [(1, 1, None)], [(99, 1, 1)], [(1, 1, 1)]])
def test_documents_stay_where_nothing_tells_toxic_ones(spark, scratch, labels):
    make = random.Random(7)
    docs = documents(spark, {i: sentence(make, 30) for i in range(20)} | {20: None})
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, scratch).count() == 21


def test_language_mix_equals_brute_force(spark):
    make = random.Random(9)
    texts = [sentence(make, 60) for _ in range(30)]
    texts += [texts[0], texts[1].upper(), texts[2] + " more", f"{sentence(make, 30)} {texts[3]}", "three words only", "Three words  only", None, None, "", " ", "é"]
    rows = [(i, text, make.choice(["en", "de", None]), make.choice(["web", None]), 0) for i, text in enumerate(texts)]

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))}

    sets = [shingles(text) for text in texts]
    near = {i for i, a in enumerate(sets) for j, b in enumerate(sets) if i != j and a and b and 5 * len(a & b) >= 4 * len(a | b)}
    expected = {}
    for i, text, lang, source, _ in rows:
        counts = expected.setdefault((source, lang), [0, 0, 0])
        counts[:] = counts[0] + 1, counts[1] + len((text or "").encode()), counts[2] + (i in near)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert {(row.source, row.lang): [row.documents, row.bytes, row.near_duplicates] for row in language_mix(docs).collect()} == expected
    assert len(near) == 8

    stages = [("first", docs.where("lang = 'en'")), ("second", docs.where("false"))]
    for row in mix_by_stage(docs, stages).collect():
        counts = expected[row.source, row.lang]
        assert (row.documents, row.bytes, row.near_duplicate_share) == (*counts[:2], counts[2] / counts[0])
        first, second = row.after_stages
        assert (first.stage, second.stage, *second[1:]) == ("first", "second", 0, 0, None)
        with_text = sum(bool(text) for _, text, lang, source, _ in rows if (source, lang) == (row.source, row.lang) and lang == "en")
        assert first.documents == with_text and first.bytes == (counts[1] if row.lang == "en" else 0)


def test_stages_are_searched_together_and_judged_apart(spark, monkeypatch):
    from ledgerlake.llm import near_duplicates

    make, searches, families = random.Random(10), [], near_duplicates.families
    monkeypatch.setattr(near_duplicates, "families", lambda signed: searches.append(1) or families(signed))
    first, other = sentence(make, 60), sentence(make, 60)
    docs = documents(spark, {1: first, 2: first + " more", 3: first + " more", 4: other, 5: other, 6: sentence(make, 60)})
    changed = documents(spark, {1: first, 2: other, 6: other + " more"})
    found = near_duplicates.near_within([docs, docs.where("doc_id in (1, 2, 4)"), docs.where("doc_id in (1, 4, 6)"), changed]).collect()
    assert sorted(map(tuple, found)) == [(0, 1), (0, 2), (0, 3), (0, 4), (0, 5), (1, 1), (1, 2), (3, 2), (3, 6)]
    assert len(searches) == 1


def test_rows_go_by_key_and_null_keys_stay(spark):
    from ledgerlake.llm.sieves import without

    rows = spark.range(1000).selectExpr("if(id = 0, null, id) as doc_id", "string(id) as text")
    left = without(rows, spark.range(5, 20).toDF("doc_id"), "doc_id")
    assert {row.doc_id for row in left.collect()} == {None, *range(1, 5), *range(20, 1000)}
