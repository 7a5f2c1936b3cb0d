"""Near-duplicate groups against all pairs, and the pieces they are made of."""

import random

import numpy as np
from helpers import documents, sentence

from ledgerlake.llm import near_duplicates as near
from ledgerlake.llm.components import components


LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def shingles(text, size):
    words = (text or "").translate(LOWER).split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(texts, size, percent):
    sets = {i: shingles(text, size) for i, text in texts.items()}
    root = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                common = len(sets[a] & sets[b])
                if sets[a] and sets[b] and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common) and root[a] > root[b]:
                    root[a] = root[b]
                    changed = True
    return {i: (len(sets[i]), root[i]) for i in texts}


def near_copies(make, text, edits):
    words = text.split()
    for _ in range(edits):
        words[make.randrange(len(words))] = f"edit{make.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_all_pairs(spark):
    make = random.Random(3)
    bases = [sentence(make, 120) for _ in range(4)]
    texts = {i: near_copies(make, bases[i % 4], make.choice([0, 1, 2, 3, 5, 9, 20])) for i in range(100)}
    texts |= {100: None, 101: "", 102: "  ", 103: "One two", 104: "one  TWO", 105: "two one", 106: "one", 107: texts[0].upper(), 108: "É e", 109: "é e"}
    found = near.near_duplicates(documents(spark, texts), 3, 85).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == brute_force(texts, 3, 85)
    assert all(row.kept == (row.doc_id == row.component_id) for row in found)


def test_large_families_meet_in_blocks(spark, monkeypatch):
    make = random.Random(4)
    base = sentence(make, 60)
    texts = {i: near_copies(make, base, make.choice([0, 1, 2, 4])) for i in range(80)}
    monkeypatch.setattr(near, "BLOCK_DOCUMENTS", 15)
    found = near.near_duplicates(documents(spark, texts), 3, 85).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == brute_force(texts, 3, 85)


def test_signatures_within_the_guaranteed_distance_share_a_key():
    make = np.random.default_rng(1)
    one = make.integers(0, 1 << 16, (300, near.SYMBOLS), dtype=np.uint16)
    other = one.copy()
    for row in other:
        row[make.choice(near.SYMBOLS, near.GUARANTEED, replace=False)] ^= 1
    assert (near.chunk_keys(one) == near.chunk_keys(other)).any(axis=1).all()


def test_null_ids_and_repeated_rows(spark):
    found = near.near_duplicates(documents(spark, [(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (9, "a b c d")]), 3, 85).collect()
    assert sorted((row.doc_id or 0, row.component_id or 0, row.kept) for row in found) == [(0, 0, True), (5, 5, True), (5, 5, True), (9, 5, False)]
    assert near.near_duplicates(documents(spark, {1: "x"}).where("false")).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (95, 100), (7, 7)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}
