"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model over the characters of
its words. A text belongs to the language whose model gives it the lowest
cross-entropy per character; a text that even this model finds too surprising
is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.llm.text import blocks, distinct, hashed_words, in_blocks, mix, text_bytes

UNDETERMINED = "und"
ORDER = 4
_BLOCK = 1 << 16
# Bytes of text whose words are held at once.
_TEXTS = 1 << 20
_EDGE = 32  # stands for everything between words


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _grams(words: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Every letter, and the edge after every run of letters, each as the last
    of ``order`` characters; and the number of its word. Characters before
    the start of a run of letters read as edges."""
    text = "\n".join([*words, ""]).lower()
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    letter = _letters()[codes]
    line = np.cumsum(codes == 10) - (codes == 10)
    codes = np.concatenate((np.full(order, _EDGE, np.uint32), np.where(letter, codes, _EDGE).astype(np.uint32)))
    places = np.flatnonzero(letter | np.concatenate(([False], letter[:-1])))
    grams = np.empty((len(places), order), np.uint32)
    grams[:, -1] = codes[places + order]
    for back in range(1, order):
        before = codes[places + order - back]
        if back > 1:
            before[grams[:, order - back] == _EDGE] = _EDGE
        grams[:, order - 1 - back] = before
    return grams, line[places]


def _keys(grams: np.ndarray, language: np.ndarray | int = 0) -> np.ndarray:
    key = np.zeros(len(grams), np.uint64) + np.asarray(language, np.uint64) + np.uint64(grams.shape[1] << 32)
    for column in grams.T:
        key = mix(key) + column
    return mix(key)


class _Table:
    """Values under sorted hash keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]

    def find(self, keys: np.ndarray, missing: np.ndarray | float) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[place] == keys, self.values[place], missing)


class LanguageModels:
    """One interpolated Kneser-Ney model per language.

    ``grams`` are distinct character sequences per language with ``counts``.
    The highest order uses the counts themselves, lower orders the number of
    different characters that a sequence follows.
    """

    def __init__(self, names: list[str], language: np.ndarray, grams: np.ndarray, counts: np.ndarray):
        self.names, self.order = names, grams.shape[1]
        order = np.argsort(_keys(grams, language))
        language, grams, counts = language[order], grams[order], counts[order].astype(float)
        symbols = len(np.unique(grams[:, -1])) + 1
        levels = [(language, grams, counts)]
        while levels[0][1].shape[1] > 1:
            owner, longer, _ = levels[0]
            first, which = distinct(_keys(longer[:, 1:], owner))
            levels.insert(0, (owner[first], longer[first, 1:], np.bincount(which).astype(float)))
        self._chance: list[_Table] = []
        self._lower: list[_Table] = []
        chance = np.array([])
        for owner, own, n in levels:
            once, twice = np.sum(n == 1), np.sum(n == 2)
            discount = once / (once + 2 * twice) if once and twice else 0.5
            first, context = distinct(_keys(own[:, :-1], owner))
            total = np.bincount(context, n)
            share = discount * np.bincount(context) / total
            if own.shape[1] == 1:
                shorter = np.full(len(n), 1 / symbols)
            else:
                shorter = self._chance[-1].find(_keys(own[:, 1:], owner), 0.0)
            chance = np.maximum(n - discount, 0) / total[context] + share[context] * shorter
            self._chance.append(_Table(_keys(own, owner), chance))
            self._lower.append(_Table(_keys(own[:, :-1], owner)[first], share))
        self._unseen = 1 / symbols
        self._calibrate(language, grams, counts)

    def surprise(self, grams: np.ndarray) -> np.ndarray:
        """Negative log-probability of each sequence's last character, by language."""
        out = np.empty((len(grams), len(self.names)))
        for k in range(len(self.names)):
            chance = np.full(len(grams), self._unseen)
            for n, (seen, lower) in enumerate(zip(self._chance, self._lower, strict=True), 1):
                own = grams[:, self.order - n:]
                chance = seen.find(_keys(own, k), lower.find(_keys(own[:, :-1], k), 1.0) * chance)
            out[:, k] = -np.log(chance)
        return out

    def _calibrate(self, language: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> None:
        """The cross-entropy up to which a text counts as a language: what the
        nearest text has that is not of this language."""
        n = len(self.names)
        cross, self.spread = np.empty((n, n)), np.empty(n)
        for k in range(n):
            places = np.flatnonzero(language == k)
            total, own = np.zeros(n), []
            for part in np.array_split(places, len(places) // _BLOCK + 1):
                surprise = self.surprise(grams[part])
                total += counts[part] @ surprise
                own.append(surprise[:, k])
            cross[k] = total / counts[places].sum()
            self.spread[k] = np.sqrt(np.average((np.concatenate(own) - cross[k, k]) ** 2, weights=counts[places]))
        strange = self.surprise(np.zeros((1, self.order), np.uint32))
        self.limit = np.where(np.eye(n, dtype=bool), strange, cross).min(axis=0)

    def judge(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language number (-1 without letters), score and acceptance of each text.

        The score is the language's share of the evidence, which grows with the
        square root of the length since neighbouring characters depend on each
        other.
        """
        parts = [self._judge(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]) for i, j in blocks(offsets, _TEXTS)]
        return tuple(np.concatenate(x) for x in zip(*parts, strict=True))

    def _judge(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        texts = len(offsets) - 1
        value, start, stop, owner = hashed_words(data, offsets)
        first, which = distinct(value)
        raw = data.tobytes()
        words = [raw[a:b].decode() for a, b in zip(start[first], stop[first], strict=True)]
        grams, word = _grams(words, self.order)
        seen, event = distinct(_keys(grams))
        table = self.surprise(grams[seen])
        size = np.bincount(owner, np.bincount(word, minlength=len(words))[which], texts)
        entropy = np.stack([np.bincount(owner, np.bincount(word, table[event, k], len(words))[which], texts)
                            for k in range(len(self.names))], axis=1) / np.maximum(size, 1)[:, None]
        best = entropy.argmin(axis=1)
        lowest = entropy.min(axis=1)
        weight = np.exp((lowest[:, None] - entropy) * np.sqrt(size)[:, None])
        accepted = lowest <= self.limit[best] + 3 * self.spread[best] / np.sqrt(np.maximum(size, 1))
        return np.where(size > 0, best, -1), np.where(size > 0, 1 / weight.sum(axis=1), 0.0), accepted & (size > 0)


def count_grams(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """How often each character sequence ends at each character of the words
    of each language: lang, gram, n. Rows without text or lang are left out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            spoken = batch.column("lang").dictionary_encode()
            for i, j in blocks(offsets, _TEXTS):
                part = data[offsets[i]:offsets[j]]
                value, start, stop, owner = hashed_words(part, offsets[i:j + 1] - offsets[i])
                raw, language = part.tobytes(), spoken.indices.to_numpy()[i:j][owner]
                for k, name in enumerate(spoken.dictionary.to_pylist()):
                    own = np.flatnonzero(language == k)
                    if not len(own):
                        continue
                    first, which = distinct(value[own])
                    words = [raw[a:b].decode() for a, b in zip(start[own[first]], stop[own[first]], strict=True)]
                    grams, word = _grams(words, order)
                    seen, event = distinct(_keys(grams))
                    n = np.bincount(event, np.bincount(which, minlength=len(words))[word], len(seen))
                    joined = grams[seen].tobytes().decode("utf-32-le")
                    yield pa.record_batch({"lang": pa.array([name] * len(seen), pa.string()),
                                           "gram": pa.array([joined[i:i + order] for i in range(0, len(joined), order)],
                                                            pa.string()),
                                           "n": pa.array(n.astype(np.int64))})

    known = texts.select("text", "lang").dropna()
    return known.mapInArrow(count, "lang string, gram string, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def learn_languages(texts: DataFrame, order: int = ORDER) -> LanguageModels | None:
    """Models of every language in ``texts`` (text, lang), counted over all rows.

    Every character sequence counts, so no language loses any to a larger one;
    the models grow with the number of distinct sequences. None without any
    usable row.
    """
    table = count_grams(texts, order).toArrow()
    if not len(table):
        return None
    spoken = table["lang"].combine_chunks().dictionary_encode()
    found = spoken.dictionary.to_pylist()
    names = sorted(found)
    language = np.array([names.index(x) for x in found])[spoken.indices.to_numpy()]
    codes = np.frombuffer(text_bytes(table["gram"])[0].tobytes().decode().encode("utf-32-le"), np.uint32)
    return LanguageModels(names, language, codes.reshape(-1, order), table["n"].to_numpy())


def identify_language(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """Language of every whole text of ``docs`` (doc_id, text).

    Returns doc_id, lang_pred, score (0 to 1) and accepted. A text that is
    null, empty or without letters is ``und`` with score 0 and not accepted,
    and so is every text when there are no models. Repeated rows are judged
    alike; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            names, best, score, accepted = [], np.full(n, -1), np.zeros(n), np.zeros(n, bool)
            if shared.value and n:
                names = shared.value.names
                best, score, accepted = shared.value.judge(*text_bytes(batch.column("text")))
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "lang_pred": pa.array([*names, UNDETERMINED]).take(pa.array(best % (len(names) + 1))),
                                   "score": pa.array(score), "accepted": pa.array(accepted)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        judge, "doc_id long, lang_pred string, score double, accepted boolean")


def keep_identified(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """The rows of ``docs`` whose whole text is accepted as a known language,
    with all their columns. Without models nothing can be judged and all stay."""
    if models is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_blocks(batches, _TEXTS):
            yield batch.filter(pa.array(shared.value.judge(*text_bytes(batch.column("text")))[2]))

    return docs.mapInArrow(choose, docs.schema)
