"""Repeated byte strings, found by sorting suffixes.

Of every window's short substrings the one with the lowest hash is its anchor.
Equal windows have equal anchors at equal places, so only the suffixes and the
reversed prefixes that meet at anchors are sorted, about one for fourteen bytes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from taktline.llm.repeats import Runs, least_of, lowest_in_windows, pack_rising, packed, remove_repeats, split, unpack_rising
from taktline.llm.text import PrefixHash, blocks, distinct, mix

_SEED = 24
_PLACE = np.uint64(0xFFFFFFFF)


def _reach(length: int) -> int:
    """How far before its anchor a window starts at most."""
    return length - min(_SEED, length // 2)


def _order(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of bytes in ascending order, and how many bytes each has in common
    with the one before it."""
    rows = np.ascontiguousarray(rows)
    order = np.argsort(rows.view(f"S{rows.shape[1]}").ravel(), kind="stable")
    differ = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[order[1:]], rows[order[:-1]], out=differ[1:, :-1])
    return order, differ.argmax(axis=1)


class SuffixWindows:
    """Windows of bytes, compared by what lies on both sides of their anchors."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int):
        self._data, self.ends, self._length = data, offsets, length
        self._before = _reach(length)

    def marks(self) -> tuple[np.ndarray, np.ndarray]:
        """For each window the hash and the place of its anchor, the first of
        its short substrings with the lowest upper half of a hash."""
        marks, self._anchors = np.zeros(len(self._data), np.uint64), np.zeros(len(self._data), np.int64)
        for i, j in blocks(self.ends, 1 << 20):
            begin, end = self.ends[i], self.ends[j]
            if end - begin >= self._length:
                values = mix(PrefixHash.of_bytes(self._data[begin:end]).spans(self._length - self._before))
                keys = (values & ~_PLACE) | np.arange(len(values), dtype=np.uint64)
                anchors = (lowest_in_windows(keys, self._before + 1) & _PLACE).astype(np.int64)
                marks[begin:begin + len(anchors)] = values[anchors] | np.uint64(1)
                self._anchors[begin:begin + len(anchors)] = anchors + begin
        return marks, self._anchors

    def _contexts(self, runs: Runs) -> np.ndarray:
        """The bytes of each run's windows, laid out around the anchor, with how
        many of them come before it and the number of windows."""
        width, anchors = self._before + self._length, self._anchors[runs.start]
        around = np.concatenate((np.zeros(self._before, np.uint8), self._data, np.zeros(self._length, np.uint8)))
        rows = np.empty((len(anchors), width + 8), np.uint8)
        rows[:, :width] = np.lib.stride_tricks.sliding_window_view(around, width)[anchors]
        before = anchors - runs.start
        first, last = self._before - before, self._before - before + runs.size + self._length - 1
        for place in range(width):
            rows[(place < first) | (place >= last), place] = 0
        rows[:, width:] = np.stack((before, runs.size), axis=1).astype("<u4").view(np.uint8)
        return rows

    def compare(self, runs: Runs, buckets: int) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
        """Runs that agree byte by byte are settled within the group; of each
        such kind the earliest document's runs are sent, with their bytes once."""
        rows = self._contexts(runs)
        _, kind = np.unique(rows.view(f"S{rows.shape[1]}").ravel(), return_inverse=True)
        later = least_of(kind, runs.doc) < runs.doc
        own = np.flatnonzero(~later)
        bucket = runs.mark[own] % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        own, bucket = own[order], bucket[order]
        first, which = distinct(kind[own])
        sent = []
        for b, part in split(bucket):
            held = slice(*np.searchsorted(first, (part.start, part.stop)))
            sent.append((b, rows[own[first[held]]].tobytes(), pack_rising(runs.doc[own[part]], "<i8"),
                         pack_rising(runs.start[own[part]]),
                         packed(np.array([self._length]), "<u4") + pack_rising(which[part] - held.start)))
        return runs.start[later], runs.size[later], sent

    @staticmethod
    def later(messages: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows agree if as many bytes of the suffixes and of the reversed
        prefixes at their anchors do as lie within the windows."""
        length = int(np.frombuffer(messages[0]["lengths"], "<u4", 1)[0])
        most = _reach(length)
        held = [np.frombuffer(m["names"], np.uint8).reshape(-1, most + length + 8) for m in messages]
        places = np.cumsum([0, *map(len, held)])
        which = np.concatenate([unpack_rising(m["lengths"][4:]) + p for m, p in zip(messages, places[:-1], strict=True)])
        doc = np.concatenate([unpack_rising(m["docs"], "<i8") for m in messages])
        starts = [unpack_rising(m["starts"]) for m in messages]
        group = np.repeat([m["group"] for m in messages], [len(x) for x in starts])
        start = np.concatenate(starts)

        rows = np.concatenate(held)
        _, first, kind = np.unique(rows.view(f"S{rows.shape[1]}").ravel(), return_index=True, return_inverse=True)
        rows, which = rows[first], kind[which]
        least = np.full(len(rows), np.iinfo(np.int64).max)
        np.minimum.at(least, which, doc)
        before, size = rows[:, -8:].copy().view("<u4").astype(np.int64).T
        whole = least[which] < doc
        found = [(group[whole], start[whole], size[which[whole]])]

        # Only runs that begin to agree at their anchors can share single windows.
        order, common = _order(rows[:, most:-8])
        near = common >= length - most
        near[:-1] |= near[1:]
        mixed = np.zeros(len(rows), bool)
        mixed[order[near]] = True
        open_runs = np.flatnonzero(~whole & mixed[which])
        kinds = np.flatnonzero(mixed)
        (after, shared_after), (ahead, shared_ahead) = _order(rows[kinds, most:-8]), _order(rows[kinds, :most][:, ::-1])
        sides = np.empty((2, len(kinds)), np.int64)
        lowest = np.empty(len(rows), np.int64)
        for back in range(most + 1):
            sides[0, after] = np.cumsum(shared_after < length - back)
            sides[1, ahead] = np.cumsum(shared_ahead < back)
            inside = (back <= before[kinds]) & (back > before[kinds] - size[kinds])
            lowest[:] = np.iinfo(np.int64).max
            lowest[kinds[inside]] = least_of(sides[0, inside] * (len(kinds) + 1) + sides[1, inside], least[kinds[inside]])
            runs = open_runs[lowest[which[open_runs]] < doc[open_runs]]
            found.append((group[runs], start[runs] + before[which[runs]] - back, np.ones(len(runs), np.int64)))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def keep(self, text: int, kept: np.ndarray) -> bytes:
        return self._data[self.ends[text]:self.ends[text + 1]][kept].tobytes()


def remove_repeated_bytes(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove from ``docs`` (doc_id, text) the bytes of every string of
    ``length`` bytes, eight at least, that also starts in a document with a
    smaller doc_id.

    The columns are those of ``remove_repeats``, with bytes as units.
    """
    if length < 8:
        raise ValueError("strings of under eight bytes are too short to compare")
    return remove_repeats(docs, SuffixWindows, length)
