"""Shards, packed sequences and token ids keep every row and every id."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from helpers import documents, sentence
from tokenizers import Tokenizer

from ledgerlake.llm import packing, sharding
from ledgerlake.llm.blocks import text_blocks
from ledgerlake.llm.tokens import UnitEncoder

ODD = ["", None, "a\n\nb", "a \n b", "a\n b\tc  d", "\n\n x", "x   y 　z", "it's 'tis <|endoftext|> x<|endoftext|>", "  ", "\n", "a\n", "é\r\nè"]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_shards_hold_every_row_once_with_gapless_slots(spark):
    rows = documents(spark, {i: str(i) for i in range(1000)} | {1000: None}).repartition(7).select("doc_id", "text")
    found = sharding.shuffle_into_shards(rows, 6, bin_rows=50).collect()
    assert sorted(row.doc_id for row in found) == list(range(1001))
    for shard in range(6):
        slots = sorted(row.slot for row in found if row.shard == shard)
        assert slots == list(range(167 if shard < 5 else 166))
    assert sharding.shuffle_into_shards(rows.where("false"), 6).count() == 0
    with pytest.raises(ValueError):
        sharding.shuffle_into_shards(rows.withColumnRenamed("text", "Shard"), 2)


def test_matrix_lines_add_up_and_are_hypergeometric():
    rows, bins = [40, 0, 25, 35], np.array([30, 30, 40])
    lines = np.array([[sharding.matrix_line(p, rows, bins, seed) for p in range(4)] for seed in range(400)])
    assert (lines.sum(axis=2) == rows).all() and (lines.sum(axis=1) == bins).all()
    assert np.allclose(lines.mean(axis=0), np.outer(rows, bins) / 100, atol=0.5)
    large = sharding.split_counts(np.full(5, 10**9), 2 * 10**9 + 1, np.random.default_rng(0))
    assert large.sum() == 2 * 10**9 + 1 and (abs(large - 4 * 10**8) < 10**6).all()


def test_ids_equal_the_tokenizers(tokenizer_path):
    make, tokenizer = random.Random(1), Tokenizer.from_file(tokenizer_path)
    texts = ODD + ["".join(make.choice("ab 1'.,é\n\t-") for _ in range(60)) for _ in range(400)]
    encoder, found = UnitEncoder(tokenizer_path), []
    for block in text_blocks(pa.array(texts), 500):
        ids, offsets = encoder.encode(block)
        found += [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])]
    assert found == [tokenizer.encode(text or "", add_special_tokens=False).ids + [0] for text in texts]


def test_packing_is_an_exact_round_trip(spark, tokenizer_path):
    make, tokenizer = random.Random(2), Tokenizer.from_file(tokenizer_path)
    texts = dict(enumerate(ODD + [sentence(make, make.randrange(90)) for _ in range(60)] + ["same text"] * 9))
    pieces = packing.pack_documents(documents(spark, texts), tokenizer_path, tokens=64).collect()
    ids, sequences = {}, {}
    for piece in sorted(pieces, key=lambda x: x.start):
        assert piece.start == len(ids.setdefault(piece.doc_id, [])) and piece.length == len(piece.ids)
        assert piece.ids_crc32 == zlib.crc32(np.array(piece.ids, "<u4").tobytes())
        ids[piece.doc_id] += piece.ids
        sequences.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    assert ids == {i: tokenizer.encode(text or "", add_special_tokens=False).ids + [0] for i, text in texts.items()}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0  # full, or a power of two
    assert packing.pack_documents(documents(spark, texts).where("false"), tokenizer_path).count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
