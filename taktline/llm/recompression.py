"""Repeated passages of words, found by recompression.

Every round replaces runs of equal symbols and then pairs of neighbouring
symbols by new ones. A symbol's name follows from its parts alone, so all
tasks give equal passages equal symbols, except near their ends.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from taktline.llm.repeats import NamedWindows, remove_repeats
from taktline.llm.text import PrefixHash, hashed_words, mix, word_counts

ROUNDS = 3


class WordWindows(NamedWindows):
    """Windows of words, marked by the highest symbols they determine."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int):
        self._raw, self._length = data, length
        self._words, self._start, self._stop, owner = hashed_words(data, offsets)
        self.ends = word_counts(owner, len(offsets) - 1)
        self._owner = owner

    def _join(self, symbols: tuple[np.ndarray, ...], joined: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, ...]:
        """Merge each symbol that ``joined`` marks into the one before it.

        ``low`` and ``high`` bound the words on which a symbol depends: its own
        and those of the neighbours that decided where it ends.
        """
        owner, _, low, high = symbols
        first = np.flatnonzero(~joined)
        last = np.append(first[1:], len(joined)) - 1
        low_before = np.concatenate(([-1], low[:-1]))
        low_before[self._text_start(owner)] = -1
        high_after = np.append(high[1:], np.iinfo(np.int64).max)
        high_after[np.append(self._text_start(owner)[1:], True)] = np.iinfo(np.int64).max
        return owner[first], names[first], low_before[first], high_after[last]

    @staticmethod
    def _text_start(owner: np.ndarray) -> np.ndarray:
        return np.concatenate(([True], owner[1:] != owner[:-1]))

    def _symbols(self) -> tuple[np.ndarray, ...]:
        places = np.arange(len(self._words))
        symbols = (self._owner, self._words, places, places + 1)
        for number in range(ROUNDS):
            owner, names = symbols[:2]
            start = self._text_start(owner)
            run = np.concatenate(([False], names[1:] == names[:-1])) & ~start
            first = np.flatnonzero(~run)
            lengths = np.diff(np.append(first, len(run)))
            named = names.copy()
            named[first] = np.where(lengths > 1, mix(names[first] + lengths.astype(np.uint64)), names[first])
            symbols = self._join(symbols, run, named)
            owner, names = symbols[:2]
            left = (mix(names + np.uint64(number + 1)) & np.uint64(1)).astype(bool)
            second = np.concatenate(([False], left[:-1] & ~left[1:])) & ~self._text_start(owner)
            named = names.copy()
            at = np.flatnonzero(second)
            named[at - 1] = mix(mix(names[at - 1]) + names[at])
            symbols = self._join(symbols, second, named)
        return symbols

    def marks(self) -> tuple[np.ndarray, np.ndarray]:
        """For each window the lowest name among the symbols it determines,
        which also tells runs apart. Windows inside long periodic passages
        determine none and get 0."""
        out = np.zeros(len(self._words), np.uint64)
        if not len(out):
            return out, out
        _, names, low, high = self._symbols()
        # Bounds beyond a text's ends belong to no window; they must not
        # disturb the order by which the symbols of a window are found.
        usable = (low >= 0) & (high < np.iinfo(np.int64).max)
        names, low, high = names[usable] | np.uint64(1), low[usable], high[usable]
        if not len(names):
            return out, out
        starts = np.arange(len(out))
        first = np.searchsorted(low, starts)
        count = np.searchsorted(high, starts + self._length, "right") - first
        levels = [names]
        while len(levels[-1]) > 1 << (len(levels) - 1) and 1 << len(levels) <= max(1, count.max()):
            step = 1 << (len(levels) - 1)
            levels.append(np.minimum(levels[-1][:-step], levels[-1][step:]))
        for level, lowest in enumerate(levels):
            own = np.flatnonzero((count >= 1 << level) & (count < 2 << level))
            out[own] = np.minimum(lowest[first[own]], lowest[first[own] + count[own] - (1 << level)])
        return out, out

    def names(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        names = []
        for words in (self._words, mix(self._words)):
            names.append(mix(PrefixHash(words).span(starts, starts + self._length)))
        return names[0], names[1]

    def keep(self, text: int, kept: np.ndarray) -> bytes:
        first = self.ends[text]
        at = np.flatnonzero(kept) + first
        return b" ".join(self._raw[a:b].tobytes() for a, b in zip(self._start[at].tolist(), self._stop[at].tolist(), strict=True))


def remove_repeated_words(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove from ``docs`` (doc_id, text) the words of every passage of
    ``length`` words that also starts in a document with a smaller doc_id.

    The columns are those of ``remove_repeats``, with words as units; what is
    kept is joined by single spaces.
    """
    return remove_repeats(docs, WordWindows, length)
