"""Token alignment equals a walk over both token lists of every text."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from helpers import documents, sentence
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerlake.llm import alignment

ODD = [
    None, "", " ", "  ", "a ", "  a", "\n\nx\ty", "a▁b", "<|endoftext|> <s> </s> x", "café \U0001f600 中文", "a b　c", "\x00a\x01 b",
    "word " * 20_000, "x" * 50_000, " " * 5000 + "a", "a\r\n  b\n", "ﬁ Å é", "<0x0A>",
]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def walked(texts: dict[int, str | None], paths: tuple[str, str]) -> dict[int, tuple]:
    """The expected result, one token at a time."""
    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    byte = {character: byte for byte, character in alignment.byte_characters().items()}

    def spelled(piece: str) -> bytes:
        code = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        return bytes([int(code[1], 16)]) if code else piece.replace("▁", " ").encode()

    found, held = {}, Counter()
    for name, text in texts.items():
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        parts_a = [bytes(byte[c] for c in first.id_to_token(i)) for i in a]
        parts_b = [spelled(second.id_to_piece(i)) for i in b]
        if not text or not b"".join(parts_a) == b"".join(parts_b) == f" {text}".encode():
            found[name] = (0, 0, 0, [], "")
            continue
        links, groups, i, j, end_a, end_b = [], [([], [])], 0, 0, len(parts_a[0]), len(parts_b[0])
        while i < len(a):
            links.append((a[i], b[j]))
            last_a, last_b = end_a <= end_b, end_b <= end_a
            if last_a:
                groups[-1][0].append(str(a[i]))
                i += 1
                end_a += len(parts_a[i]) if i < len(a) else 0
            if last_b:
                groups[-1][1].append(str(b[j]))
                j += 1
                end_b += len(parts_b[j]) if j < len(b) else 0
            if last_a and last_b:
                groups.append(([], []))
        groups.pop()
        found[name] = len(a), len(b), len(groups), links, ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in groups)
        held.update(set(links))
    most = Counter()
    for (a, _), count in held.items():
        most[a] = max(most[a], count)
    return {
        name: (n_a, n_b, n_groups, len(links), sum(held[x] == most[x[0]] for x in links), sum(held[x] for x in links), hashlib.sha256(text.encode()).hexdigest() if text else "", text)
        for name, (n_a, n_b, n_groups, links, text) in found.items()
    }


def test_counts_links_and_groups_equal_a_walk(spark, paths, monkeypatch):
    make = random.Random(3)
    letters = "ab 1'.,é▁\n\t-中"
    texts = ODD + ["".join(make.choice(letters) for _ in range(60)) for _ in range(150)] + [sentence(make, 40, 90) for _ in range(60)] + ["same text"] * 40
    texts = dict(enumerate(texts))
    monkeypatch.setattr(alignment, "RUN_RECORDS", 500)  # many runs, and radix groups in several parts
    monkeypatch.setattr(alignment, "GROUP_BYTES", 20_000)
    found = alignment.align_tokenizers(documents(spark, texts), *paths, with_groups=True).collect()
    assert {row.doc_id: tuple(row)[1:] for row in found} == walked(texts, paths) and len(found) == len(texts)


def test_null_ids_repeated_rows_and_no_rows(spark, paths):
    rows = documents(spark, [(None, "a b"), (None, "a b"), (7, "a b")])
    found = alignment.align_tokenizers(rows, *paths).collect()
    assert sorted(str(row.doc_id) for row in found) == ["7", "None", "None"]
    assert {tuple(row)[1:5] + (row.n_best, row.count_sum) for row in found} == {(2, 2, 2, 2, 2, 6)}
    assert alignment.align_tokenizers(rows.where("false"), *paths).count() == 0


def test_runs_merge_in_order_whatever_their_length(monkeypatch):
    monkeypatch.setattr(alignment, "PIECE", 80)  # ten pairs at a time
    make = np.random.default_rng(4)
    runs = [np.unique(make.integers(0, 900, size)) for size in (0, 1, 30, 400, 2000)]
    merged = list(alignment.merged_counts([(alignment.packed(run), alignment.packed(np.ones(len(run), np.uint32))) for run in runs]))
    pairs, counts = (np.concatenate(x) for x in zip(*merged))
    expected, times = np.unique(np.concatenate(runs), return_counts=True)
    assert (pairs == expected).all() and (counts == times).all()
