"""Runs of neighbouring windows that share a minimizer."""

from __future__ import annotations

import numpy as np

from ledgerlake.llm.blocks import run_hashes


def window_paths(values: np.ndarray, offsets: np.ndarray, window: int, gram: int, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First windows, ends and minimizers of all paths of a block.

    Window i covers ``window`` items from item i on, within one document. Its minimizer
    is the least hash of the ``gram``-item runs in it, so equal windows have equal
    minimizers wherever they lie. Neighbouring windows with the same one form a path of
    at most ``most`` windows.
    """
    count, gram = len(values) - window + 1, min(gram, window)
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    places = np.arange(len(values) - gram + 1)
    least = run_hashes(values, places, places + gram)
    reach, wanted = 1, window - gram + 1
    while reach < wanted:  # minima over twice as many runs each time
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    sizes = np.diff(offsets)
    inside = np.zeros(len(values) + 1, np.int8)  # windows that start here end in the same document
    np.add.at(inside, offsets[:-1], (sizes >= window).astype(np.int8))
    np.subtract.at(inside, offsets[1:] - np.minimum(window - 1, sizes), (sizes >= window).astype(np.int8))
    inside = np.cumsum(inside[:count]) > 0
    new = np.ones(count, bool)
    new[1:] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
    new[offsets[offsets < count]] = True
    runs = np.flatnonzero(new)
    lengths = np.diff(np.append(runs, count))
    if lengths.max() > most:
        new |= (np.arange(count) - np.repeat(runs, lengths)) % most == 0
        runs = np.flatnonzero(new)
        lengths = np.diff(np.append(runs, count))
    kept = inside[runs]
    return runs[kept], (runs + lengths)[kept], least[runs[kept]]
