"""Hashes of overlapping word sequences."""

from __future__ import annotations

import numpy as np

from taktline.llm.text import hashed_words, mix, spread, word_counts


def shingle_sequence(data: np.ndarray, offsets: np.ndarray, words: int,
                     short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``words`` consecutive words of each text, in order and
    end to end, and the offsets of each text's share. A-Z are folded.

    A text with fewer words has none, or with ``short`` one for all its words
    together.
    """
    value, _, _, owner = hashed_words(data, offsets, lower=True)
    ends = word_counts(owner, len(offsets) - 1)
    counts = np.diff(ends)
    lengths = np.maximum(counts - words + 1, 0)
    starts = spread(ends[:-1], lengths)
    hashes = np.full(len(starts), words, np.uint64)
    for i in range(words):
        hashes = mix(hashes) + value[starts + i]
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    if short:
        few = np.flatnonzero((counts > 0) & (counts < words))
        whole = counts[few].astype(np.uint64)
        for i in range(words - 1):
            held = counts[few] > i
            whole[held] = mix(whole[held]) + value[ends[few[held]] + i]
        hashes = np.insert(hashes, bounds[few], whole)
        lengths[few] = 1
        bounds = np.concatenate(([0], np.cumsum(lengths)))
    return mix(hashes), bounds
