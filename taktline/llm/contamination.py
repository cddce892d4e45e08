"""Benchmark items inside training documents."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.llm.shingles import shingle_sequence
from taktline.llm.text import distinct, in_blocks, mix, spread, text_bytes

HASHES = 32
SHARED_SHINGLES = 1_000_000
_STEP = 2 ** 0.5

_draws = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64))
_FACTORS, _SHIFTS = _draws[:HASHES] | np.uint64(1), _draws[HASHES:]


class ItemIndex:
    """MinHash signatures of short items, partitioned by size.

    An item fills only a small part of a long document, so their signatures
    would hardly ever meet. Documents are therefore compared in windows twice
    as long as the largest item of a size class, which keeps the similarity
    of an item with the window that holds it at 0.26 or more.
    """

    def __init__(self, names: list[int], shingles: np.ndarray, ends: np.ndarray):
        self.names = names
        self.sets = [np.unique(shingles[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        sizes = np.array([len(x) for x in self.sets])
        steps = np.ceil(np.log(np.maximum(sizes, 1)) / np.log(_STEP) - 1e-9).astype(int)
        self.classes = []
        for step in np.unique(steps[sizes > 0]):
            own = np.flatnonzero((steps == step) & (sizes > 0))
            tables = []
            for factor, shift in zip(_FACTORS, _SHIFTS, strict=True):
                lowest = np.array([(self.sets[i] * factor + shift).min() for i in own])
                order = np.argsort(lowest)
                tables.append((lowest[order], own[order]))
            self.classes.append((int(np.ceil(_STEP ** step)), tables))

    def candidates(self, shingles: np.ndarray, ends: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of text and item number that share a minimum in some window."""
        plans = []
        for size, tables in self.classes:
            counts = -(-np.diff(ends) // size)
            owner = np.repeat(np.arange(len(counts)), counts)
            starts = np.repeat(ends[:-1], counts) + spread(np.zeros(len(counts), np.int64), counts) * size
            plans.append((starts, owner, owner[1:] == owner[:-1], tables))
        found: set[tuple[int, int]] = set()
        for k, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS, strict=True)):
            values = shingles * factor + shift
            for starts, owner, same, tables in plans:
                lowest = np.minimum.reduceat(values, starts)
                joined = np.minimum(lowest[:-1], lowest[1:])
                lowest[:-1] = np.where(same, joined, lowest[:-1])
                known, items = tables[k]
                first = np.searchsorted(known, lowest)
                hit = np.flatnonzero(known[np.minimum(first, len(known) - 1)] == lowest)
                many = np.searchsorted(known, lowest[hit], "right") - first[hit]
                which = items[spread(first[hit], many)]
                found.update(zip(np.repeat(owner[hit], many).tolist(), which.tolist(), strict=True))
        return found


def find_items(docs: DataFrame, items: DataFrame, words: int = 5, containment: float = 0.8,
               shared: int = SHARED_SHINGLES) -> DataFrame:
    """Items of ``items`` (item_id, text) that documents of ``docs`` (doc_id,
    text) contain: doc_id, item_id, containment.

    An item is contained when a document holds at least the given share of its
    distinct ``words``-word sequences, with A-Z folded. Items with fewer words
    are too short to tell and match nothing, like null and empty texts. Each
    pair is returned once, however often its rows repeat. Items are compared
    in groups of at most about ``shared`` words, so what tasks receive has a
    fixed bound and a larger table takes more passes over the documents.
    """
    items = items.select(F.col("item_id").cast("long"), "text").dropna().distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = 1 + int(total) // (4 * shared)
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def search(group: int) -> DataFrame:
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).toArrow()
        index = ItemIndex(own["item_id"].to_pylist(), *shingle_sequence(*text_bytes(own["text"]), words))
        sent = docs.sparkSession.sparkContext.broadcast(index)

        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = sent.value
            for batch in in_blocks(batches):
                shingles, ends = shingle_sequence(*text_bytes(batch.column("text")), words)
                rows = []
                if len(shingles) and index.classes:
                    for doc, item in sorted(index.candidates(shingles, ends)):
                        inside = np.isin(index.sets[item], shingles[ends[doc]:ends[doc + 1]]).sum()
                        if inside >= containment * len(index.sets[item]):
                            rows.append((doc, index.names[item], inside / len(index.sets[item])))
                which, found, share = zip(*rows, strict=True) if rows else ((), (), ())
                yield pa.record_batch({"doc_id": batch.column("doc_id").take(pa.array(which, pa.int64())),
                                       "item_id": pa.array(found, pa.int64()), "containment": pa.array(share, pa.float64())})

        return docs.mapInArrow(match, "doc_id long, item_id long, containment double")

    found = reduce(DataFrame.unionAll, [search(group) for group in range(groups)])
    return found.groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))
