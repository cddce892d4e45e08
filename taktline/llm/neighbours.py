"""Nearest neighbours by inner product, found by comparing blocks of vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HELD = 1 << 22  # numbers in the queries that one task holds
_PARTS, _PART_ROWS = 64, 1 << 18
_PAIRS = 1 << 16


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


class _Best:
    """The ``k`` best of all vectors seen so far for each of a block of queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self._ids, self._queries = ids, queries
        self._lengths = np.sqrt((queries ** 2).sum(axis=1))
        self._scores = np.full((len(ids), k), -np.inf)
        self._found = np.zeros((len(ids), k), np.int64)

    def see(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        k = self._scores.shape[1]
        # Matrix products round differently from sums over one pair, which decide.
        slack = 1e-11 * self._lengths * np.sqrt((vectors ** 2).sum(axis=1).max())
        for start in range(0, len(self._ids), 512):
            part = slice(start, start + 512)
            queries, best, found = self._queries[part], self._scores[part], self._found[part]
            scores = queries @ vectors.T
            least = best[:, -1]
            if len(ids) > k and np.isinf(least).any():
                least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
            a, b = np.nonzero(scores >= (least - slack[part])[:, None])
            exact = [(queries[a[i:i + _PAIRS]] * vectors[b[i:i + _PAIRS]]).sum(axis=1) for i in range(0, len(a), _PAIRS)]
            row = np.concatenate((np.repeat(np.arange(len(queries)), k), a))
            score, name = np.concatenate((best.ravel(), *exact)), np.concatenate((found.ravel(), ids[b]))
            order = np.lexsort((name, -score, row))
            row = row[order]
            order = order[np.arange(len(row)) - np.searchsorted(row, np.arange(len(queries)))[row] < k]
            best[:], found[:] = score[order].reshape(-1, k), name[order].reshape(-1, k)

    def rows(self) -> pa.RecordBatch:
        a, b = np.nonzero(self._scores > -np.inf)
        return pa.record_batch({"class_id": self._ids[a], "vec_id": self._found[a, b], "score": self._scores[a, b]})


def nearest_neighbours(vectors: DataFrame, wanted: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every row of
    ``vectors`` (vec_id, embedding) that meets ``wanted``.

    Returns query_id, rank, vec_id and score, ties to the smaller vec_id. Every
    query is compared with every row of another id, so none is missed however
    large or crowded the table is; the work grows with queries times rows and
    is dealt out in blocks of both. Vectors that are null, empty, all zero or hold null
    or non-finite components take no part, nor do those of another length
    than most. Repeated rows count once. Of equal vectors only the ``k`` + 1
    smallest ids can ever be returned, so only those are searched, and equal
    queries are searched once.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.filter(fine & F.exists("embedding", lambda x: x != 0))
              .select(F.col("vec_id").cast("long"), "embedding", wanted.alias("wanted"))
              .filter(F.col("vec_id").isNotNull()).distinct())
    length = F.size("embedding")
    known = (usable.groupBy(length.alias("size")).agg(F.count("*").alias("count"), F.count_if("wanted"))
             .orderBy(F.desc("count"), "size").first())
    if not known:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, total, sought = known
    usable = usable.filter(length == size)
    groups, parts = 1 + sought * size // _HELD, max(_PARTS, total // _PART_ROWS)

    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    candidates = usable.withColumn("copy", copy).filter(F.col("copy") <= k + 1)
    queries = usable.filter("wanted")
    classes = queries.groupBy("embedding").agg(F.min("vec_id").alias("class_id"))
    group, part = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (groups, parts))
    own_part = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(parts))
    own_group = F.pmod(F.xxhash64("class_id"), F.lit(groups))
    rows = (candidates.select("vec_id", "embedding", F.lit(False).alias("sought"), own_part.alias("part"), group.alias("group"))
            .unionAll(classes.select("class_id", "embedding", F.lit(True), part.alias("part"), own_group.alias("group")))
            .select((F.col("group") * parts + F.col("part")).alias("block"), "sought", "vec_id", "embedding"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, asked, best = None, [], None
        for batch in batches:
            kind = batch.column("block").to_numpy() * 2 + ~batch.column("sought").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.diff(kind, prepend=-1, append=-1))
            for start, stop in zip(edges[:-1], edges[1:], strict=True):
                own = batch.slice(start, stop - start)
                ids, places = own.column("vec_id").to_numpy(), _matrix(own.column("embedding"), size)
                if kind[start] // 2 != block:
                    if best:
                        yield best.rows()
                    block, asked, best = kind[start] // 2, [], None
                if kind[start] % 2 == 0:
                    asked.append((ids, places))
                elif asked:
                    best = best or _Best(*map(np.concatenate, zip(*asked, strict=True)), k + 1)
                    best.see(ids, places)
        if best:
            yield best.rows()

    hits = (rows.repartitionByRange(groups * parts, "block").sortWithinPartitions("block", F.desc("sought"))
            .mapInArrow(search, "class_id long, vec_id long, score double"))
    best = Window.partitionBy("class_id").orderBy(F.desc("score"), "vec_id")
    hits = hits.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k + 1)
    named = queries.join(classes, "embedding").select("class_id", F.col("vec_id").alias("query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (named.join(hits, "class_id").filter(F.col("vec_id") != F.col("query_id"))
            .groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
