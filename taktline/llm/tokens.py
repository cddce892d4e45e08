"""Token ids of whole text columns."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from taktline.llm.text import distinct, runs_in_words, spread, word_counts

_GROUP = 20_000
_KEPT = 2_000_000


@lru_cache(maxsize=2)
def load_encoder(path: str) -> ColumnEncoder:
    """The encoder of a tokenizer file, loaded once per Python worker."""
    return ColumnEncoder(path)


def _ids(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the texts end to end and the number of ids of each."""
    ids, counts = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
    for i in range(0, len(texts), _GROUP):
        got = [e.ids for e in tokenizer.encode_batch_fast(texts[i:i + _GROUP], add_special_tokens=False)]
        counts.append(np.array([len(x) for x in got], np.int64))
        ids.append(np.fromiter(chain.from_iterable(got), np.uint32))
    return np.concatenate(ids), np.concatenate(counts)


class ColumnEncoder:
    """Encodes the texts of a column.

    Some tokenizers drop white space and treat words, and the runs of letters
    and of punctuation in them, each for itself. For those, a worker encodes
    each distinct run once and remembers its ids. Runs of plain Latin letters
    need no normalisation but lower case, so they skip the tokenizer's own.
    Words that hold one of the tokenizer's added tokens, which have ids of
    their own wherever they stand, are encoded whole.
    Other tokenizers encode the texts whole. Which kind a file holds is found
    by encoding a sample in either way.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._full, self._plain = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self._plain.normalizer = normalizers.Lowercase()
        self._plain.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        whole, _ = _ids(self._full, ["  Some wörds,\t(Été) \r\n\n12 can't!! \x0b\x0cÀB"])
        parts = [_ids(self._plain, ["Some", "wörds", ",", "(", "Été", ")"])[0],
                 _ids(self._full, ["12", "can't!!"])[0], _ids(self._plain, ["ÀB"])[0]]
        added = [t.content for t in self._full.get_added_tokens_decoder().values() if t.content]
        self._added = [t.encode() for t in added]
        self.by_word = (np.array_equal(whole, np.concatenate(parts))
                        and all(t.isascii() and len(t.split()) == 1 and t == t.strip() for t in added))
        self._forget()

    def _forget(self) -> None:
        self._known = np.empty(0, np.uint64)
        self._begin, self._count = np.empty(0, np.int64), np.empty(0, np.int64)
        self._stock = np.empty(0, np.uint32)

    def _learn(self, values: np.ndarray, texts: list[str], plain: np.ndarray) -> None:
        """Encode and remember new runs."""
        for tokenizer, chosen in ((self._plain, plain), (self._full, ~plain)):
            own = np.flatnonzero(chosen)
            ids, counts = _ids(tokenizer, [texts[i] for i in own])
            begins = np.cumsum(counts) - counts + len(self._stock)
            # Few are new in a block, so they are put between those known, which
            # stay in order without sorting them again.
            order = np.argsort(values[own])
            places = np.searchsorted(self._known, values[own][order])
            self._known = np.insert(self._known, places, values[own][order])
            self._begin = np.insert(self._begin, places, begins[order])
            self._count = np.insert(self._count, places, counts[order])
            self._stock = np.concatenate((self._stock, ids))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the offsets of each text's ids."""
        raw = data.tobytes()
        if not self.by_word:
            texts = [raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            ids, counts = _ids(self._full, texts)
            return ids, np.concatenate(([0], np.cumsum(counts)))
        value, start, stop, owner, plain = runs_in_words(data, offsets, self._added)
        first, which = distinct(value)
        value, plain = value[first], plain[first]
        if len(self._known) > _KEPT:
            self._forget()
        near = np.minimum(np.searchsorted(self._known, value), max(0, len(self._known) - 1))
        new = np.flatnonzero(self._known[near] != value) if len(self._known) else np.arange(len(value))
        chosen = first[new]
        self._learn(value[new], [raw[a:b].decode() for a, b in zip(start[chosen], stop[chosen], strict=True)],
                    plain[new])
        place = np.searchsorted(self._known, value)[which]
        lengths = self._count[place]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        return self._stock[spread(self._begin[place], lengths)], ends[word_counts(owner, len(offsets) - 1)]
