"""Packing tokenised documents into training sequences of fixed capacity."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.llm.storage import stored
from taktline.llm.text import ENCODED, blocks, text_bytes
from taktline.llm.tokens import load_encoder

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Cut each document's ids, closed by ``end_id``, into pieces of at most
    ``capacity``; only the last piece of a document may be shorter.

    One row per piece with its place in the document, its length and the
    CRC-32 of its ids as little-endian 32-bit integers. A null or empty text
    is the closing id alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for i, j in blocks(offsets, ENCODED):
                ids, ends = encoder.encode(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
                rows: list[tuple[int, int, int, int, int]] = []
                names = batch.column("doc_id").slice(i, j - i).to_pylist()
                for name, a, b in zip(names, ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), capacity)):
                        part = own[start:start + capacity]
                        rows.append((name, piece, start, len(part), zlib.crc32(part.tobytes())))
                columns = list(zip(*rows, strict=True)) or [()] * 5
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_SCHEMA)


class OpenBins:
    """A bounded number of open bins, found by free space through a bitset.

    Bit ``f`` is set while some open bin has ``f`` free places, so the best
    fit for a length is the lowest set bit at or above it. When one bin too
    many is open, the fullest closes.
    """

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self._bits, self._open, self._count, self._next = 0, defaultdict(list), 0, 0

    def _take(self, free: int) -> int:
        name = self._open[free].pop()
        if not self._open[free]:
            self._bits ^= 1 << free
        self._count -= 1
        return name

    def place(self, length: int) -> tuple[int, int]:
        """The bin a piece goes to and its offset there."""
        fitting = self._bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            name = self._take(free)
        else:
            free, name = self.capacity, self._next
            self._next += 1
        left = free - length
        if left:
            self._open[left].append(name)
            self._bits |= 1 << left
            self._count += 1
            if self._count > self.limit:
                self._take((self._bits & -self._bits).bit_length() - 1)
        return name, self.capacity - free


def pack_sequences(pieces: DataFrame, capacity: int = 2048, open_bins: int = 1024,
                   per_task: int = 20_000) -> DataFrame:
    """Place pieces (``length`` up to ``capacity``) into sequences by
    bounded-space best fit, adding ``sequence_id`` and ``offset``.

    Each task packs the pieces of about ``per_task`` full sequences in an
    order given by a hash, so only the bins still open at a task's end can be
    poorly filled and the result does not depend on the order of arrival.
    Pieces are small rows without ids; ``pieces`` is read twice, so pass a
    stored table.
    """
    total = pieces.agg(F.sum("length")).first()[0] or 0
    tasks = 1 + int(total // (capacity * per_task))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, open_bins)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [bins.place(n) for n in batch.column("length").to_pylist()]
            names = pa.array([first + name for name, _ in placed], pa.int64())
            places = pa.array([place for _, place in placed], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, names, places],
                                             names=[*batch.schema.names, "sequence_id", "offset"])

    order = F.xxhash64("doc_id", "piece")
    schema = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    return (pieces.repartition(tasks, order).sortWithinPartitions(order, *pieces.columns)
            .mapInArrow(pack, f"{schema}, sequence_id long, offset long"))


def best_fit_packing(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                     open_bins: int = 1024) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack every document.

    Repeated rows are packed as often as they occur; an empty table gives an
    empty result; further columns are ignored.
    """
    return pack_sequences(stored(token_pieces(docs, tokenizer, capacity, end_id)), capacity, open_bins)
