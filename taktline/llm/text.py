"""Words and hashes of whole text columns, computed with numpy inside tasks."""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

# Bytes looked at together; bounds the memory of byte-level arrays.
BLOCK = 1 << 18
# Bytes tokenised together; every one costs about a hundred bytes of memory.
ENCODED = 1 << 20

_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(1 << (n - 1).bit_length(), BLOCK + 1), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


class PrefixHash:
    """Polynomial hashes of every prefix of a sequence, from which the hash
    of any span follows by one subtraction."""

    def __init__(self, codes: np.ndarray):
        power, self._inverse = _power_tables(len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * power[:len(codes)], dtype=np.uint64, out=self._sums[1:])

    @classmethod
    def of_bytes(cls, data: np.ndarray) -> PrefixHash:
        return cls(_CODES[data])

    def span(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Hashes of the spans [start, stop); equal spans hash alike."""
        return (self._sums[stop] - self._sums[start]) * self._inverse[start]

    def spans(self, length: int) -> np.ndarray:
        """Hashes of all spans of one length, by their start."""
        sums = self._sums[length:] - self._sums[:-length]
        return np.multiply(sums, self._inverse[:len(sums)], out=sums)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end and the offsets where its texts
    begin and end. A null text reads as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, places, content = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(content or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def blocks(offsets: np.ndarray, size: int = BLOCK) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes together, at least one text each."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield i, min(j, n)
        i = j


def in_blocks(batches: Iterator[pa.RecordBatch], size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``size`` bytes of text, which bounds
    what is held of their words."""
    for batch in batches:
        _, offsets = text_bytes(batch.column("text"))
        for i, j in blocks(offsets, size):
            yield batch.slice(i, j - i)


def _edges(kind: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and stops of maximal runs of one kind above 0 within a text."""
    change = np.ones(len(kind) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    change[offsets] = True
    places = np.flatnonzero(change)
    inside = kind[places[:-1]] > 0
    return places[:-1][inside], places[1:][inside]


def _owners(offsets: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The number of the text that holds each of the ascending places."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(places, offsets)))


def hashed_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False,
                 kinds: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Hash, start, stop and text number of every word.

    Words are runs of bytes other than ASCII white space; with ``kinds``
    (a class number per byte value, 0 for separators) runs of one class.
    ``lower`` folds A-Z before hashing.
    """
    table = (~_SPACES).astype(np.uint8) if kinds is None else kinds
    found: list[tuple[np.ndarray, ...]] = []
    for i, j in blocks(offsets):
        part = data[offsets[i]:offsets[j]]
        if not len(part):
            continue
        start, stop = _edges(table[part], offsets[i:j + 1] - offsets[i])
        value = PrefixHash.of_bytes(_LOWER[part] if lower else part).span(start, stop)
        owner = _owners(offsets[i:j + 1] - offsets[i], start) + i
        found.append((mix(value + (stop - start).astype(np.uint64)), start + offsets[i],
                      stop + offsets[i], owner))
    if not found:
        return np.empty(0, np.uint64), *(np.empty(0, np.int64) for _ in range(3))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def word_counts(owner: np.ndarray, texts: int) -> np.ndarray:
    """Offsets into the words of each text."""
    return np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=texts))))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of every (start, length) span, end to end."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct value occurs first, and the number of its distinct
    value for every entry."""
    which, found = pd.factorize(values)
    first = np.empty(len(found), np.int64)
    first[which[::-1]] = np.arange(len(values))[::-1]
    return first, which


def _run_kinds() -> tuple[np.ndarray, np.ndarray]:
    kinds = (~_SPACES).astype(np.uint8)
    letters = [*range(65, 91), *range(97, 123), *range(128, 256)]
    kinds[letters] = 2
    other = np.zeros(256, bool)
    other[[ord("'"), *range(48, 58), 0xC2, *range(0xC4, 256)]] = True
    return kinds, other


_KINDS, _OTHER = _run_kinds()


def _places(data: bytes, sought: bytes) -> Iterator[int]:
    place = data.find(sought)
    while place >= 0:
        yield place
        place = data.find(sought, place + 1)


def runs_in_words(data: np.ndarray, offsets: np.ndarray, kept: Collection[bytes] = ()) -> tuple[np.ndarray, ...]:
    """Hash, start, stop, text number and plainness of the parts of words.

    Words made of ASCII and Latin-1 letters and ASCII punctuation are split
    into runs of letters and runs of punctuation, which are plain. A word
    with digits, apostrophes or any other character stays whole, and so does
    one that holds any of the ``kept`` ASCII strings in upper or lower case.
    Hashes ignore the case of A-Z, but not in words with a kept string.
    """
    found: list[tuple[np.ndarray, ...]] = []
    for i, j in blocks(offsets):
        part, own = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        if not len(part):
            continue
        kinds = _KINDS[part]
        word_start, word_stop = _edges(np.minimum(kinds, 1), own)
        odd = _OTHER[part]
        odd[1:] |= (part[:-1] == 0xC3) & ((part[1:] == 0x97) | (part[1:] == 0xB7))
        folded = _LOWER[part]
        content = folded.tobytes() if kept else b""
        places = np.array([p for k in kept for p in _places(content, k.lower())], np.int64)
        odd[places] = True
        cased = np.unique(np.searchsorted(word_start, places, "right") - 1)
        exact = spread(word_start[cased], (word_stop - word_start)[cased])
        folded[exact] = part[exact]
        before = np.concatenate(([0], np.cumsum(odd)))
        whole = np.flatnonzero(before[word_stop] > before[word_start])
        kinds[spread(word_start[whole], (word_stop - word_start)[whole])] = 3
        start, stop = _edges(kinds, own)
        value = mix(PrefixHash.of_bytes(folded).span(start, stop) + (stop - start).astype(np.uint64))
        owner = _owners(own, start) + i
        found.append((value, start + offsets[i], stop + offsets[i], owner, kinds[start] < 3))
    if not found:
        return np.empty(0, np.uint64), *(np.empty(0, np.int64) for _ in range(3)), np.empty(0, bool)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))
