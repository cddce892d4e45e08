"""Removal of passages that an earlier document holds already.

Documents are dealt into groups of bounded size. Groups tell each other, in
packed messages, first which marks of their windows they hold, then what tells
the windows under shared marks apart. How marks are made and windows compared
is up to the caller; see ``recompression`` and ``suffixes``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taktline.llm.storage import stored
from taktline.llm.text import spread, text_bytes

GROUP_BYTES = 4 << 20
# Up to so many digests are sent to every task; more are joined by a shuffle.
_SENT = 100_000
_MARKS = "bucket long, group long, marks binary"
_NAMES = "bucket long, group long, names binary, docs binary, starts binary, lengths binary"
_COVERED = "group long, starts binary, lengths binary"


class Windows(Protocol):
    """The windows of one group's texts, laid end to end in units (words or bytes)."""

    ends: np.ndarray
    """Offsets of the texts' units."""

    def marks(self) -> tuple[np.ndarray, np.ndarray]:
        """A mark per unit where a window starts, made from the window alone,
        and a number that changes wherever a new run of windows begins. Windows
        marked 0 are compared in any case."""

    def compare(self, runs: Runs, buckets: int) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
        """First start and number of the windows that an earlier document of the
        group holds too, and what to send of the others: bucket, names, docs,
        starts, lengths."""

    @staticmethod
    def later(messages: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group, first start and number of the windows sent to one bucket that
        an earlier document of any group holds too."""

    def keep(self, text: int, kept: np.ndarray) -> bytes:
        """What is left of a text, given whether each of its units is kept."""


class Runs(NamedTuple):
    """Consecutive windows of one document under one mark."""

    mark: np.ndarray
    start: np.ndarray
    size: np.ndarray
    doc: np.ndarray


Maker = type[Windows]


def packed(values: np.ndarray, kind: str) -> bytes:
    return values.astype(kind).tobytes()


def pack_rising(values: np.ndarray, kind: str = "<u4") -> bytes:
    """Mostly ascending numbers as differences, lowest bytes first, so that the
    mostly empty high bytes lie together and shrink to nothing when compressed."""
    steps = np.diff(values, prepend=0).astype(kind)
    return steps.view(np.uint8).reshape(-1, steps.itemsize).T.tobytes()


def unpack_rising(packed: bytes, kind: str = "<u4") -> np.ndarray:
    steps = np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()
    return np.cumsum(steps, dtype=kind).astype(np.int64)


class _Group:
    """One group's texts in a fixed order, without the later copies of a text."""

    def __init__(self, rows: pa.Table, make: Maker, length: int):
        self.rows = rows.take(pa.array(np.lexsort((np.array(rows["digest"].to_pylist(), dtype=bytes),
                                                   rows["doc_id"].fill_null(-1 << 63).to_numpy()))))
        self.docs = self.rows["doc_id"].fill_null(-1 << 63).to_numpy()
        digests = self.rows["digest"].to_pylist()
        first: dict[bytes, int] = {}
        self.copy = np.array([first.setdefault(d, doc) < doc for d, doc in zip(digests, self.docs.tolist(), strict=True)], bool)
        self.windows, self.length = make(*text_bytes(self.rows["text"]), length), length
        self.ends = self.windows.ends

    def runs(self) -> tuple[np.ndarray, ...]:
        """Consecutive windows with one mark: mark, first start, number, text."""
        (marks, turns), ends = self.windows.marks(), self.ends
        counts = np.where(self.copy, 0, np.maximum(np.diff(ends) - self.length + 1, 0))
        change = np.zeros(len(marks) + 1, bool)
        np.not_equal(turns[1:], turns[:-1], out=change[1:-1])
        change[ends] = True
        change[ends[:-1] + counts] = True
        places = np.flatnonzero(change)
        first, lengths = places[:-1], np.diff(places)
        owner = np.searchsorted(ends, first, "right") - 1
        inside = np.flatnonzero(first - ends[owner] < counts[owner])
        return marks[first[inside]], first[inside], lengths[inside], owner[inside]

    @property
    def number(self) -> int:
        return self.rows["group"][0].as_py()

    def shared(self, marks: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct marks of runs, and which of them several documents hold."""
        docs = self.docs[owner]
        if not len(marks):
            return marks, np.empty(0, bool)
        order = np.lexsort((docs, marks))
        marks, docs = marks[order], docs[order]
        first = np.flatnonzero(np.concatenate(([True], marks[1:] != marks[:-1])))
        last = np.append(first[1:], len(marks)) - 1
        return marks[first], docs[first] != docs[last]


def split(buckets: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Ranges of equal numbers in an ascending array."""
    edges = np.flatnonzero(np.concatenate(([True], buckets[1:] != buckets[:-1], [True]))) if len(buckets) else []
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        yield int(buckets[a]), slice(a, b)


def _table(rows: list[tuple], schema: str) -> pa.Table:
    names, kinds = zip(*(x.split() for x in schema.split(", ")), strict=True)
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.table([pa.array(c, pa.int64() if k == "long" else pa.binary()) for c, k in zip(columns, kinds, strict=True)],
                    names=names)


def _mark_places(marks: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each mark, and the 32 bits that tell marks of a bucket apart."""
    return marks % np.uint64(buckets), marks >> np.uint64(32)


def _common_marks(messages: pa.Table) -> pa.Table:
    """Which marks of a bucket several groups hold, told to each of them."""
    held = [unpack_rising(x) for x in messages["marks"].to_pylist()]
    _, which, counts = np.unique(np.concatenate(held), return_inverse=True, return_counts=True)
    common = np.split(counts[which] > 1, np.cumsum([len(x) for x in held])[:-1])
    bucket = messages["bucket"][0].as_py()
    return _table([(bucket, group, pack_rising(own[told])) for group, own, told
                   in zip(messages["group"].to_pylist(), held, common, strict=True) if told.any()], _MARKS)


class NamedWindows:
    """Windows that are compared by two independent 64-bit names."""

    def names(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Names of the windows at ``starts``; only equal windows share both."""
        raise NotImplementedError

    def compare(self, runs: Runs, buckets: int) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
        starts = spread(runs.start, runs.size)
        names, second = self.names(starts)
        doc = np.repeat(runs.doc, runs.size)
        order = np.lexsort((doc, names))
        new = np.ones(len(order), bool)
        new[1:] = names[order[1:]] != names[order[:-1]]
        least = doc[order[new]][np.cumsum(new) - 1] if len(order) else doc
        later = np.sort(starts[order[doc[order] > least]])
        jumps = np.flatnonzero(np.concatenate(([True], np.diff(later) != 1))) if len(later) else np.empty(0, int)
        first = order[doc[order] == least]
        target = second[first] % np.uint64(buckets)
        place = np.lexsort((starts[first], target))
        first, target = first[place], target[place]
        return later[jumps], np.diff(np.append(jumps, len(later))), [
            (b, packed(names[first[part]], "<u8"), pack_rising(doc[first[part]], "<i8"),
             pack_rising(starts[first[part]]), None) for b, part in split(target)]

    @staticmethod
    def later(messages: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        name = np.concatenate([np.frombuffer(m["names"], "<u8") for m in messages])
        doc = np.concatenate([unpack_rising(m["docs"], "<i8") for m in messages])
        starts = [unpack_rising(m["starts"]) for m in messages]
        group = np.repeat([m["group"] for m in messages], [len(x) for x in starts])
        later = np.flatnonzero(least_of(name, doc) < doc)
        return group[later], np.concatenate(starts)[later], np.ones(len(later), np.int64)


def least_of(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each key the smallest of the numbers beside it and its equals."""
    _, which = np.unique(keys, return_inverse=True)
    least = np.full(which.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, which, docs)
    return least[which]


def remove_repeats(docs: DataFrame, make: Maker, length: int, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Remove every unit of ``docs`` (doc_id, text) that lies in a window of
    ``length`` units which also starts in a document with a smaller doc_id.

    Returns doc_id, n_units, n_removed, n_spans (runs removed), text,
    kept_sha256 (of what ``make``'s windows keep), and after them the other
    columns of ``docs``, those with these names left out. A text of which
    nothing is removed stays as it was, null included; from others, characters
    of which only a part is left go too. Rows with one doc_id do not remove
    anything from each other.

    Groups hold about ``group_bytes`` of text. Equal texts meet in one group,
    where the later ones need no comparison, unless they are so many that they
    would fill it; those are dealt over all groups.
    """
    results = ("doc_id", "n_units", "n_removed", "n_spans", "text", "kept_sha256")
    others = [c for c in docs.columns if c.lower() not in results]
    digest = F.unhex(F.md5(F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), digest.alias("digest"),
                       F.struct(*others, F.lit(0).alias("_")).alias("others"))
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 64
    copies = rows.groupBy("digest").agg(F.sum(size.cast("long")).alias("size"))
    groups = 1 + (copies.agg(F.sum("size")).first()[0] or 0) // group_bytes
    buckets = min(groups, 100 + groups // 10)
    heavy = stored(copies.filter(F.col("size") > group_bytes // 4).select("digest", F.lit(True).alias("heavy")))
    if heavy.count() <= _SENT:
        heavy = F.broadcast(heavy)
    place = F.when(F.col("heavy"), F.xxhash64("digest", "doc_id")).otherwise(F.xxhash64("digest"))
    dealt = (rows.join(heavy, "digest", "left")
             .select("doc_id", "text", "digest", "others", F.pmod(place, F.lit(groups)).alias("group"))
             .repartition("group"))

    def announce(texts: pa.Table) -> pa.Table:
        group = _Group(texts, make, length)
        marks, _, _, owner = group.runs()
        marks, _ = group.shared(marks, owner)
        bucket, rest = _mark_places(marks[marks > 0], buckets)
        order = np.lexsort((rest, bucket))
        return _table([(b, group.number, pack_rising(np.unique(rest[order[part]])))
                       for b, part in split(bucket[order])], _MARKS)

    def compare(texts: pa.Table, told: pa.Table) -> pa.Table:
        if not len(texts):
            return _table([], _NAMES)
        group = _Group(texts, make, length)
        marked, start, size, text = group.runs()
        marks, several = group.shared(marked, text)
        bucket, rest = _mark_places(marks, buckets)
        known = [(np.uint64(b) << np.uint64(32)) | unpack_rising(m).astype(np.uint64)
                 for b, m in zip(told["bucket"].to_pylist(), told["marks"].to_pylist(), strict=True)]
        shared = several | (marks == 0) | np.isin((bucket << np.uint64(32)) | rest, np.concatenate([np.empty(0, np.uint64), *known]))
        chosen = np.isin(marked, marks[shared])
        runs = Runs(marked[chosen], start[chosen], size[chosen], group.docs[text[chosen]])
        starts, lengths, sent = group.windows.compare(runs, buckets)
        # Negative buckets only pass on what a group has found itself.
        return _table([(-1 - group.number, group.number, None, None, pack_rising(starts), packed(lengths, "<u4")),
                       *((b, group.number, *message) for b, *message in sent)], _NAMES)

    def covered(messages: pa.Table) -> pa.Table:
        rows = messages.to_pylist()
        if rows[0]["names"] is None:
            return _table([(row["group"], row["starts"], row["lengths"]) for row in rows], _COVERED)
        group, starts, lengths = make.later(rows)
        order = np.lexsort((starts, group))
        return _table([(number, pack_rising(starts[order[part]]), packed(lengths[order[part]], "<u4"))
                       for number, part in split(group[order])], _COVERED)

    def cut(texts: pa.Table, told: pa.Table) -> pa.Table:
        group = _Group(texts, make, length)
        ends = group.windows.ends
        change = np.zeros(ends[-1] + 1, np.int64)
        starts = np.concatenate([np.empty(0, np.int64), *map(unpack_rising, told["starts"].to_pylist())])
        lengths = np.frombuffer(b"".join(told["lengths"].to_pylist()), "<u4").astype(np.int64)
        change += np.bincount(starts, minlength=len(change))
        change -= np.bincount(starts + lengths + length - 1, minlength=len(change))
        kept = np.cumsum(change)[:-1] == 0
        found = []
        before = group.rows["text"]
        for text, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)):
            own = kept[a:b]
            if group.copy[text]:
                own = np.full(b - a, b - a < length)
            left = group.windows.keep(text, own)
            spans = int((~own[:1]).sum() + (own[:-1] & ~own[1:]).sum())
            rest = before[text].as_py() if own.all() else left.decode(errors="ignore")
            found.append((b - a, int((~own).sum()), spans, rest, hashlib.sha256(left).hexdigest()))
        columns = list(zip(*found, strict=True))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
        return pa.table([group.rows["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True)),
                         group.rows["others"]], names=[*results, "others"])

    marks = dealt.groupBy("group").applyInArrow(announce, _MARKS)
    common = marks.groupBy("bucket").applyInArrow(_common_marks, _MARKS)
    names = dealt.groupBy("group").cogroup(common.groupBy("group")).applyInArrow(compare, _NAMES)
    told = names.groupBy("bucket").applyInArrow(covered, _COVERED)
    kinds = ("long", "long", "long", "long", "string", "string")
    schema = StructType()
    for name, kind in zip(results, kinds, strict=True):
        schema = schema.add(name, kind)
    schema = schema.add(dealt.schema["others"])
    cleaned = dealt.groupBy("group").cogroup(told.groupBy("group")).applyInArrow(cut, schema)
    return cleaned.select(*results, *(F.col("others").getField(c).alias(c) for c in others))


def lowest_in_windows(values: np.ndarray, length: int) -> np.ndarray:
    """The lowest of each ``length`` consecutive values; the last few places
    see only what is left."""
    out, reach = values, 1
    while reach < length:
        step = min(reach, length - reach)
        out = np.concatenate((np.minimum(out[:-step], out[step:]), out[-step:])) if len(out) > step else out
        reach += step
    return out
