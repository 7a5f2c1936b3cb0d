"""Removal of repeated passages and byte strings against brute force."""

import random
from collections import Counter

import pytest
from helpers import documents, sentence

from ledgerlake.llm import repeated_bytes, repeated_passages


@pytest.fixture(scope="module")
def texts():
    """Shared passages at several places, copies, periodic text and odd rows, all made up for the test."""
    make = random.Random(5)
    passages = [sentence(make, n) for n in (4, 9, 25, 60)]
    rows = {i: " ".join([sentence(make, make.randrange(12)), make.choice(passages), sentence(make, make.randrange(12))]) for i in range(60)}
    rows |= {60: rows[3], 61: rows[3], 62: None, 63: "", 64: "  \n ", 65: "a b a b a b a b a b a b", 66: "a b a b a b", 67: "ü " * 60, 68: "one"}
    return rows


def test_passages_equal_brute_force(spark, texts):
    window, first = 6, {}
    split = {i: (text or "").split() for i, text in texts.items()}
    for i, words in sorted(split.items()):
        for k in range(len(words) - window + 1):
            first.setdefault(tuple(words[k : k + window]), i)
    found = {row.doc_id: row for row in repeated_passages.remove_repeated_passages(documents(spark, texts), window).collect()}
    assert found.keys() == texts.keys()
    for i, words in split.items():
        gone = {k + j for k in range(len(words) - window + 1) if first[tuple(words[k : k + window])] < i for j in range(window)}
        kept = " ".join(word for k, word in enumerate(words) if k not in gone)
        assert (found[i].n_words, found[i].n_removed, bytes(found[i].kept).decode()) == (len(words), len(gone), kept)


@pytest.mark.parametrize("bundle_bytes", [1 << 22, 400])
def test_bytes_equal_brute_force(spark, texts, bundle_bytes):
    """Small bundles split every group, as very common strings do in large corpora."""
    length = 40
    data = {i: (text or "").encode() for i, text in texts.items()}
    count = Counter(x[k : k + length] for x in data.values() for k in range(len(x) - length + 1))
    found = {row.doc_id: row for row in repeated_bytes.remove_repeated_bytes(documents(spark, texts), length, bundle_bytes).collect()}
    assert found.keys() == texts.keys()
    for i, x in data.items():
        gone = {k + j for k in range(len(x) - length + 1) if count[x[k : k + length]] > 1 for j in range(length)}
        spans = sum(k - 1 not in gone for k in gone)
        kept = bytes(byte for k, byte in enumerate(x) if k not in gone)
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans, bytes(found[i].kept)) == (len(x), len(gone), spans, kept)


def test_rows_with_equal_or_null_ids(spark):
    shared = "a b c d e f g h"
    rows = [(1, shared), (1, "x " + shared), (None, shared), (2, shared), (2, shared)]
    found = repeated_passages.remove_repeated_passages(documents(spark, rows), 4).collect()
    assert sorted((row.doc_id or 0, row.n_words, row.n_removed) for row in found) == [(0, 8, 0), (1, 8, 0), (1, 9, 0), (2, 8, 8), (2, 8, 8)]


def test_empty_tables(spark):
    empty = documents(spark, {1: "x"}).where("false")
    assert repeated_passages.remove_repeated_passages(empty).count() == 0
    assert repeated_bytes.remove_repeated_bytes(empty).count() == 0
