"""Text quality by logistic regression over hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.llm.text import hashed_words, mix, text_bytes, word_counts

BITS = 20
SAMPLE = 20_000

# Letters and digits form words of one class, other visible characters of another.
_CLASSES = np.full(256, 2, np.uint8)
_CLASSES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_CLASSES[[9, 10, 11, 12, 13, 32]] = 0


def ngram_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word pairs of each text, end to end, and their offsets.

    Every word gives one place for itself and one for the pair with its
    predecessor; a text's first word is paired with the text's start. All
    pairs of a word with itself share one place, since repetition says the
    same whatever the word.
    """
    value, _, _, owner = hashed_words(data, offsets, kinds=_CLASSES)
    ends = word_counts(owner, len(offsets) - 1)
    before = np.roll(value, 1)
    before[ends[:-1][np.diff(ends) > 0]] = 1
    pair = np.where(before == value, np.uint64(0), mix(before * np.uint64(3) + value))
    places = np.stack((value, pair), axis=1).ravel() >> np.uint64(64 - BITS)
    return places.astype(np.int64), ends * 2


class FollowTheLeader:
    """Logistic regression by follow-the-regularised-leader updates."""

    def __init__(self, rate: float = 0.5, l1: float = 0.01, l2: float = 0.1):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self._sums, self._squares = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(self, places: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self._sums[places], self._squares[places]
        return np.where(np.abs(z) <= self.l1, 0,
                        -(z - np.sign(z) * self.l1) / ((1 + np.sqrt(n)) / self.rate + self.l2))

    def learn(self, places: np.ndarray, label: int) -> None:
        """Update with one text's n-grams."""
        if not len(places):
            return
        places, counts = np.unique(places, return_counts=True)
        values = counts / np.sqrt(counts.sum())
        weights = self.weights(places)
        slope = (1 / (1 + np.exp(-np.clip(weights @ values, -35, 35))) - label) * values
        squares = self._squares[places]
        self._sums[places] += slope - (np.sqrt(squares + slope ** 2) - np.sqrt(squares)) / self.rate * weights
        self._squares[places] = squares + slope ** 2


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, passes: int = 3) -> np.ndarray:
    """Weights learnt from whole texts of ``docs`` labelled 0 or 1 in
    ``labels`` (doc_id, quality).

    At most about ``sample`` labelled rows are used, chosen by a hash of
    doc_id, so learning takes one task of bounded size. Without labelled
    texts every weight is 0.
    """
    labels = labels.select("doc_id", F.col("quality").cast("int").alias("label")).dropna().distinct()
    share = min(1.0, sample / max(1, labels.count()))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = FollowTheLeader(), []
        for batch in batches:
            places, ends = ngram_features(*text_bytes(batch.column("text")))
            seen.append((places.astype(np.int32), ends, batch.column("label").to_pylist()))
        for _ in range(passes):
            for places, ends, known in seen:
                for a, b, label in zip(ends[:-1], ends[1:], known, strict=True):
                    model.learn(places[a:b], label)
        yield pa.record_batch({"weights": pa.array([model.weights().astype("<f4").tobytes()], pa.binary())})

    # The sample has a fixed bound, so it may be sent to every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    order = F.xxhash64("doc_id", "text")
    found = (rows.repartition(1).sortWithinPartitions(order, "label").select("text", "label")
             .mapInArrow(fit, "weights binary").collect())
    return np.frombuffer(found[0][0], "<f4") if found else np.zeros(1 << BITS, np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Probability that each whole text of ``docs`` (doc_id, text) is good.

    Returns doc_id and score. Texts without words, null ones included, score
    0.5, the value of an empty dot product. Repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, ends = ngram_features(*text_bytes(batch.column("text")))
            before = np.concatenate(([0.0], np.cumsum(shared.value[places], dtype=float)))
            product = (before[ends[1:]] - before[ends[:-1]]) / np.sqrt(np.maximum(np.diff(ends), 1))
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "score": pa.array(1 / (1 + np.exp(-np.clip(product, -35, 35))))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
