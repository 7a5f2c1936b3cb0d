"""Benchmark overlaps, secrets, nearest neighbours and the pipeline on rows that the tests make up."""

import base64
import gzip
import itertools
import random
import re
import urllib.parse

import numpy as np
import pytest
from helpers import documents, sentence
from pyspark.sql import functions as F

from ledgerlake.llm import decontamination, neighbours, secrets


def test_overlaps_survive_replaced_words_and_leave_clean_documents(spark):
    make = random.Random(1)
    items = {i: sentence(make, 40) for i in range(5)}

    def changed(text, every):
        return " ".join(f"new{i}" if i % every == every - 1 else word for i, word in enumerate(text.split()))

    texts = {1: f"{sentence(make, 300)} {items[0].upper()} {sentence(make, 9)}", 2: changed(items[1], 9), 3: sentence(make, 900), 4: None,
             5: "", 6: " ".join(items[2].split()[5:25]), 7: " ".join(items[3].split()[:8]), 8: f"{items[4]} {sentence(make, 700)} {items[4]}"}
    benchmark = spark.createDataFrame([*items.items(), (9, None), (10, "too short")], "item_id long, text string")
    found = decontamination.benchmark_overlaps(documents(spark, texts), benchmark).collect()
    assert {(row.doc_id, row.item_id) for row in found} == {(1, 0), (2, 1), (6, 2), (8, 4)}
    row = next(row for row in found if row.doc_id == 1)
    assert (row.start, row.end, row.equal_words) == (300, 340, 40)
    assert sorted((row.start, row.end) for row in found if row.doc_id == 8) == [(0, 40), (740, 780)]
    assert decontamination.benchmark_overlaps(documents(spark, texts), benchmark.where("false")).count() == 0


def test_verbatim_items_of_the_least_length_are_found(spark):
    make = random.Random(2)
    items = {size: sentence(make, size) for size in (12, 13, 14, 15)}
    texts = {size: f"{sentence(make, 50)} {item} {sentence(make, 50)}" for size, item in items.items()}
    benchmark = spark.createDataFrame([*items.items()], "item_id long, text string")
    found = decontamination.benchmark_overlaps(documents(spark, texts | {1: items[13]}), benchmark).collect()
    expected = {(size, size, 50, 50 + size) for size in (13, 14, 15)} | {(1, 13, 0, 13)}
    assert {(row.doc_id, row.item_id, row.start, row.end) for row in found} == expected


def test_a_seed_is_left_wherever_a_fifth_of_the_words_is_replaced():
    make = np.random.default_rng(4)
    for size in (13, 15, 20, 25):  # passages of any other length hold one of these
        places = np.array(list(itertools.combinations(range(size), size // 5)))
        original = make.integers(1 << 62, size=size, dtype=np.uint64)
        changed = np.tile(original, (len(places), 1))
        np.put_along_axis(changed, places, make.integers(1 << 62, size=places.shape, dtype=np.uint64), axis=1)
        left = np.zeros(len(places), bool)
        wanted = decontamination.seed_hashes(original, np.array([0, size]))
        found = decontamination.seed_hashes(changed.ravel(), np.arange(len(places) + 1) * size)
        for (_, seeds), (first, hashes) in zip(wanted, found):
            left[first[np.isin(hashes, seeds)] // size] = True
        assert left.all()


def test_longest_overlap_equals_brute_force():
    make = np.random.default_rng(3)
    for _ in range(300):
        equal = make.random(25) < 0.7
        spans = [b - a for a in range(25) for b in range(a + 1, 26) if equal[a] and equal[b - 1] and equal[a:b].sum() >= 0.8 * (b - a) - 1e-9]
        first, end, count = decontamination.longest_overlap(equal, 0.8)
        assert end - first == max(spans, default=0) and count == equal[first:end].sum()


def longest_first(equal, share, least):
    """Brute force: the longest passage (the first of equals), then those on either side of it."""
    spans = [(a - b, a, b) for a in range(len(equal)) for b in range(a + least, len(equal) + 1)
             if equal[a] and equal[b - 1] and sum(equal[a:b]) >= share * (b - a) - 1e-9]
    if not spans:
        return []
    _, a, b = min(spans)
    return [*longest_first(equal[:a], share, least), (a, b, sum(equal[a:b])), *((b + x, b + y, n) for x, y, n in longest_first(equal[b:], share, least))]


def test_all_passages_equal_brute_force(spark):
    make = random.Random(11)
    items = {i: sentence(make, make.randrange(5, 60), 10_000) for i in range(12)} | {20: None, 21: ""}
    items[22] = items[0]
    texts = {0: " ".join(items[1].split()[:15] + ["other"] * 30 + items[1].split()[-15:]), 1: None, 2: "", 3: f"{items[2]} {items[2]}"}
    for i in range(4, 60):
        words = " ".join([sentence(make, make.randrange(20)), items[make.randrange(12)], items[make.randrange(12)]]).split()
        middle = make.randrange(len(words))
        texts[i] = " ".join("new" if make.random() < 0.15 or abs(k - middle) < 6 else word for k, word in enumerate(words))
    expected = set()
    for i, text in texts.items():
        for j, item in items.items():
            own, other = (text or "").split(), (item or "").split()
            for shift in range(-len(other) + 1, len(own)):
                low, high = max(shift, 0), min(len(own), shift + len(other))
                found = longest_first([own[k] == other[k - shift] for k in range(low, high)], 0.8, 13)
                expected |= {(i, j, low + a, low + b, n) for a, b, n in found}
    benchmark = spark.createDataFrame([*items.items()], "item_id long, text string")
    rows = decontamination.benchmark_overlaps(documents(spark, texts), benchmark).collect()
    assert len(rows) == len(expected) and {tuple(row) for row in rows} == expected


def test_an_item_whose_middle_was_replaced_gives_two_passages(spark):
    make = random.Random(12)
    item = sentence(make, 60).split()
    text = " ".join(item[:15] + [f"new{i}" for i in range(30)] + item[-15:])
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = decontamination.benchmark_overlaps(documents(spark, {1: text}), benchmark).collect()
    assert sorted((row.start, row.end) for row in found) == [(0, 15), (45, 60)]


# A credential made up for the tests.
SECRET = "token=abcdef0123456789ab"


@pytest.mark.parametrize("wrap", [
    lambda s: s, lambda s: urllib.parse.quote(s, safe=""), lambda s: urllib.parse.quote(urllib.parse.quote(s, safe=""), safe=""),
    lambda s: base64.b64encode(s.encode()).decode(), lambda s: "".join(f"\\u{ord(c):04x}" for c in s),
    lambda s: base64.urlsafe_b64encode(gzip.compress(base64.b64encode(s.encode()))).decode(),
])
def test_nested_secrets_map_to_the_text(wrap):
    hidden = wrap(SECRET)
    text = f"é før {hidden} end"
    found = [(start, end) for start, kind, end, _ in secrets.find_secrets(text) if kind == 0]
    assert [text[start:end].rstrip("=") for start, end in found] == [hidden.rstrip("=")]


@pytest.mark.parametrize("pack", [lambda data: data, lambda data: gzip.compress(data, mtime=0)])
@pytest.mark.parametrize("width", [16, 64, 76])
@pytest.mark.parametrize("ending", ["\n", "\r\n", "\n    "])
def test_secrets_in_wrapped_base64(pack, width, ending):
    make = random.Random(8)
    for size in range(0, 60, 3):  # the secret crosses line breaks at different places
        hidden = base64.b64encode(pack(f"{sentence(make, size)} {SECRET} {sentence(make, 20)}".encode())).decode()
        wrapped = ending.join(hidden[i : i + width] for i in range(0, len(hidden), width))
        for text in (f"see {wrapped} end", f"see below\n{wrapped}\nregards\n"):
            found = {text[start:end] for start, kind, end, _ in secrets.find_secrets(text) if kind == 0}
            assert found == {wrapped}


@pytest.mark.parametrize("before", ["cfg/", "a/bc/", "my-key_", "x+"])
@pytest.mark.parametrize("after", ["", "\nend", " end"])
def test_secrets_in_base64_after_a_path(before, after):
    hidden = base64.b64encode(SECRET.encode()).decode()
    assert [(start, end) for start, kind, end, _ in secrets.find_secrets(before + hidden + after) if kind == 0] == [(len(before), len(before + hidden))]


def test_plain_secrets_equal_the_plain_rules():
    make = random.Random(5)
    parts = ["password", "PASSWD", "api_key", "token", "=", ": ", '"', "AKIA", "AKIAABCDEFGH", "0123456789abcdef", "abc", "XYZ12", " ", "secret"]
    rules = [(secrets.ASSIGN, lambda m: len(m[2]) >= 12), (secrets.ACCESS, lambda m: len(m[0]) >= 18), (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 16)]
    for _ in range(500):
        text = "".join(make.choice(parts) for _ in range(14))
        expected = {(kind, *m.span()) for kind, (rule, fits) in enumerate(rules) for m in rule.finditer(text) if fits(m)}
        assert set(secrets.matches(text)) == expected


def test_secret_columns(spark, scratch):
    documents(spark, {1: f"x {SECRET}", 2: None, 3: "%41%zz \\u12 " + "A" * 50}).write.parquet(f"{scratch}/documents.parquet")
    found = {row.doc_id: row for row in secrets.secret_scan(spark, scratch).collect()}
    assert (found[1].n_assign, found[1].n_access, found[1].n_hex, found[1].spans) == (1, 0, 1, "assign:2:26,hex:8:26")
    assert found[2].spans == "" and found[2].base_sha256 == found[3].base_sha256
    masked = spark.read.parquet(f"{scratch}/documents.parquet").select("doc_id", secrets.masked(F.col("text")).alias("text"))
    assert dict(masked.collect())[1] == "x [secret]" and dict(masked.collect())[2] is None


def test_neighbours_against_brute_force(spark, monkeypatch):
    make = np.random.default_rng(1)
    vectors = {i: make.normal(size=16).tolist() for i in range(3000)}
    vectors |= {i: vectors[0] for i in range(3000, 3040)}
    odd = {5000: None, 5020: [0.0] * 16, 5040: [float("nan")] * 16, 5060: [None] * 16, 5080: [1.0]}
    rows = spark.createDataFrame(list((vectors | odd).items()), "vec_id long, embedding array<double>").withColumn("rank", F.lit("x"))
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 800)
    monkeypatch.setattr(neighbours, "LEAST_COMPARED", 100)
    found = neighbours.nearest_neighbours(rows, F.col("vec_id") % 20 == 0, 20).collect()
    ids, table = np.array(list(vectors)), np.array(list(vectors.values()))
    hits = []
    for query in ids[ids % 20 == 0]:
        scores = (table * table[query if query < 3000 else 0]).sum(axis=1)
        scores[ids == query] = -np.inf
        expected = ids[np.lexsort((ids, -scores))[:20]]
        own = sorted((row for row in found if row.query_id == query), key=lambda row: row.rank)
        assert [row.rank for row in own] == list(range(1, 21)) and np.allclose([row.score for row in own], scores[[row.vec_id for row in own]])
        if query in (0, 3000, 3020):
            assert [row.vec_id for row in own] == expected.tolist()
        hits.append(len({row.vec_id for row in own} & set(expected)) / 20)
    assert len({row.query_id for row in found}) == len(hits) and np.mean(hits) >= 0.9
    assert neighbours.nearest_neighbours(rows.where("false"), F.col("vec_id") % 20 == 0).count() == 0
    few = neighbours.nearest_neighbours(rows.where("vec_id in (0, 1, 2)"), F.col("vec_id") == 0).collect()
    assert len(few) == 2


def test_compressed_data_are_searched_to_their_end(monkeypatch):
    # Made-up credentials for the test.
    word, secret = "plain words é ", "token=abcdefghij0123456789"
    monkeypatch.setattr(secrets, "PIECE_BYTES", 1000)
    monkeypatch.setattr(secrets, "OVERLAP", 100)
    for before in (0, 50, 66, 70, 71, 500):  # also across the border of two pieces, and with a letter cut in two
        behind = gzip.compress((word * before + secret + " " + word * 90).encode(), mtime=0)
        joined = gzip.compress((word * 90).encode(), mtime=0) + behind
        for data in (behind, joined):
            encoded = base64.b64encode(data).decode()
            found = secrets.find_secrets(f"see {encoded} there")
            assert [(start, kind, end) for start, kind, end, _ in found if kind == 0] == [(4, 0, 4 + len(encoded))]
