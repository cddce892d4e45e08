"""Documents rearranged so that a model learns to fill in their middle.

A text is cut at two line ends into prefix, middle and suffix. Where the cuts
lie follows from counts of lines and characters. These are taken per chunk:
a rolling hash chooses chunk borders by content, so texts that share passages
share chunks, and a task counts every distinct chunk once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktline.llm.text import blocks, mix, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_TEXTS = 2 << 20
_SHORTEST = 64
# One place in 1024 can end a chunk.
_BORDER = np.uint32(1023)
_GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


class Chunk(NamedTuple):
    """What a chunk adds to the counts of the text that holds it."""

    content: bytes
    lines: np.ndarray
    """Places just after its line breaks."""
    chars: int


def _count_chars(content: bytes) -> int:
    """Characters that begin in a piece of UTF-8, whose ends may lie inside one."""
    return int(np.count_nonzero(np.frombuffer(content, np.uint8) & 0xC0 != 0x80))


def borders(data: np.ndarray) -> np.ndarray:
    """Places after which a chunk may end, each decided by the 32 bytes up to it."""
    value = _GEAR[data]
    for step in (1, 2, 4, 8, 16):
        value[step:] = value[step:] + (value[:-step] << np.uint32(step))
    return np.flatnonzero(value >> np.uint32(16) & _BORDER == 0) + 1


class ChunkCounts:
    """The counts of the chunks that a task has met.

    A chunk is found by a hash and then compared with the content kept, so
    two chunks with one hash never share counts. When the contents kept exceed
    ``limit`` bytes, all are forgotten and counted anew.
    """

    def __init__(self, limit: int = 16 << 20):
        self._known: dict[int, Chunk] = {}
        self._held, self._limit = 0, limit

    def of(self, content: bytes) -> Chunk:
        name = hash(content)
        known = self._known.get(name)
        if known is not None and known.content == content:
            return known
        lines = np.flatnonzero(np.frombuffer(content, np.uint8) == 10) + 1
        known = Chunk(content, lines, _count_chars(content))
        self._held += len(content) + lines.nbytes
        if self._held > self._limit:
            self._known, self._held = {}, len(content) + lines.nbytes
        self._known[name] = known
        return known


class CountedText:
    """A text as a sequence of counted chunks."""

    def __init__(self, text: bytes, ends: np.ndarray, counts: ChunkCounts):
        self._text, self._chunks, self._starts = text, [], []
        start = 0
        for end in (*ends.tolist(), len(text)):
            if end - start >= _SHORTEST or end == len(text) > start:
                self._chunks.append(counts.of(text[start:end]))
                self._starts.append(start)
                start = end
        self._breaks = np.cumsum([0, *(len(c.lines) for c in self._chunks)])
        self._chars = np.cumsum([0, *(c.chars for c in self._chunks)])
        self.lines = int(self._breaks[-1]) + (len(text) > 0 and not text.endswith(b"\n"))

    def cut(self, line: int) -> tuple[int, int]:
        """Bytes and characters before the end of the ``line``-th line."""
        if line == 0:
            return 0, 0
        if line > self._breaks[-1]:
            return len(self._text), int(self._chars[-1])
        at = int(np.searchsorted(self._breaks, line)) - 1
        inside = int(self._chunks[at].lines[line - self._breaks[at] - 1])
        return self._starts[at] + inside, int(self._chars[at]) + _count_chars(self._chunks[at].content[:inside])


def _draws(seed: int, doc: int | None) -> tuple[int, ...]:
    """Four repeatable 32-bit numbers for a document."""
    digest = hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).digest()
    return tuple(int.from_bytes(digest[i:i + 4]) for i in range(0, 16, 4))


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """Rearrange the texts of ``docs`` (doc_id, text).

    Returns doc_id, n (lines), form, prefix_chars, middle_chars and output.
    ``percent`` of the documents are cut; of these, ``suffix_first`` percent
    take the form ``spm`` (suffix, prefix, middle), the others ``psm``. Each
    part follows its mark. A text that is empty or holds a mark stays as it is
    (form ``plain``, no counts), and so do the other documents. What happens to
    a document follows from ``seed`` and its id alone; rows that repeat an id
    draw alike. A null text is empty, an empty table gives no rows, and further
    columns are ignored.
    """
    first, last, centre = (m.encode() for m in (PREFIX, SUFFIX, MIDDLE))

    def arrange(doc: int | None, text: bytes, ends: np.ndarray, counts: ChunkCounts) -> tuple:
        counted = CountedText(text, ends, counts)
        one, two, chance, order = _draws(seed, doc)
        if not text or chance % 100 >= percent or any(m in text for m in (first, last, centre)):
            return doc, counted.lines, "plain", None, None, text
        lines = sorted((one % (counted.lines + 1), two % (counted.lines + 1)))
        (a, before), (b, until) = (counted.cut(line) for line in lines)
        prefix, middle, suffix = first + text[:a], centre + text[a:b], last + text[b:]
        form, parts = ("spm", (suffix, prefix, middle)) if order % 100 < suffix_first else ("psm", (prefix, suffix, middle))
        return doc, counted.lines, form, before, until - before, b"".join(parts)

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = ChunkCounts()
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for i, j in blocks(offsets, _TEXTS):
                part = data[offsets[i]:offsets[j]]
                own, ends, raw = offsets[i:j + 1] - offsets[i], borders(part), part.tobytes()
                places = np.searchsorted(ends, own, "right")
                names = batch.column("doc_id").slice(i, j - i).to_pylist()
                rows = [arrange(doc, raw[a:b], ends[p:q] - a, counts) for doc, a, b, p, q in zip(
                    names, own[:-1].tolist(), own[1:].tolist(), places[:-1], places[1:], strict=True)]
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.record_batch([*columns[:-1], columns[-1].cast(pa.string())],
                                      names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(form: Column, output: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    def between(start: str, end: str | None) -> Column:
        rest = F.substring(output, F.instr(output, start) + F.lit(len(start)), F.length(output))
        return F.substring_index(rest, end, 1) if end else rest

    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), between(MIDDLE, None), between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), between(MIDDLE, None), between(SUFFIX, PREFIX)))
            .otherwise(output))
