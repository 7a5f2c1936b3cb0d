"""Byte-level BPE ids of whole texts, encoding every distinct piece of text once per task.

A byte-level tokenizer splits a text before it merges, and never joins what lies
before a run of white space to the run itself. Cut at such places, a text falls into
short units whose ids do not depend on their neighbours; a task keeps the ids of the
units it has seen.
"""

from __future__ import annotations

import re
from functools import cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from ledgerlake.llm.blocks import SEPARATORS, Block, span_hashes

END_OF_TEXT = 0
MOST_UNITS = 500_000
# White space beyond ASCII, in UTF-8: texts that hold any are encoded whole.
_WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2(?:\x80[\x80-\x8a\xa8\xa9\xaf]|\x81\x9f)|\xe3\x80\x80")


@cache
def encoder(path: str) -> UnitEncoder:
    """The encoder of one tokenizer file, made once in a worker."""
    return UnitEncoder(path)


class UnitEncoder:
    """Ids of whole texts by the byte-level BPE tokenizer file at ``path``."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.forget()

    def forget(self) -> None:
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, self.kind)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block, an end-of-text id after each document, and where each document starts."""
        starts, ends = self.units(block)
        hashes = span_hashes(block.data, starts, ends)
        distinct, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > MOST_UNITS:
            self.forget()
        at = np.searchsorted(self.hashes, distinct)
        known = np.zeros(len(distinct), bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == distinct[inside]
        self.learn(block, distinct[~known], starts[first[~known]], ends[first[~known]])
        unit = np.searchsorted(self.hashes, distinct)[place]

        sizes = self.sizes[unit]
        documents = np.searchsorted(starts, block.offsets)
        totals = np.concatenate([[0], np.cumsum(sizes)])
        offsets = totals[documents] + np.arange(len(documents))  # one end-of-text id for each document before
        ids = np.full(offsets[-1], END_OF_TEXT, self.kind)
        target = np.ones(len(ids), bool)
        target[offsets[1:] - 1] = False
        ids[target] = self.ids[np.arange(totals[-1]) + np.repeat(self.starts[unit] - totals[:-1], sizes)]
        return ids, offsets

    def units(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Cuts before each run of white space, and after a single character of it that is no blank."""
        data = block.data
        space = np.concatenate([[True, True], SEPARATORS[data]])  # two before the first byte
        cut = np.zeros(len(data) + 1, bool)
        cut[:-1] = space[2:] & ~space[1:-1]
        if len(data) > 2:
            cut[2:-1] |= ~space[4:] & space[3:-1] & ~space[2:-2] & (data[1:-1] != ord(" "))
        text = data.tobytes()
        for found in _WIDE_SPACE.finditer(text):
            document = np.searchsorted(block.offsets, found.start(), "right") - 1
            cut[block.offsets[document] : block.offsets[document + 1]] = False
        cut[block.offsets] = True
        starts = np.flatnonzero(cut[:-1])
        return starts, np.append(starts[1:], len(data)) if len(starts) else starts

    def learn(self, block: Block, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        if not len(hashes):
            return
        text, spans, found = block.data.tobytes(), list(zip(starts.tolist(), ends.tolist())), []
        for low in range(0, len(spans), 5000):  # an encoding takes far more memory than its ids
            units = [text[a:b].decode() for a, b in spans[low : low + 5000]]
            found += [x.ids for x in self.tokenizer.encode_batch_fast(units, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        begins = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), self.kind, sizes.sum())])
        places = np.searchsorted(self.hashes, hashes)  # both are in order
        self.hashes = np.insert(self.hashes, places, hashes)
        self.starts = np.insert(self.starts, places, begins)
        self.sizes = np.insert(self.sizes, places, sizes)
