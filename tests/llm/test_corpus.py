"""Corpus operators on small tables with odd rows. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from taktline.llm import archive, components, neighbours, packing, shards
from taktline.llm.contamination import find_items
from taktline.llm.jobs import document_languages, document_quality, tokenizer_file
from taktline.llm.language import LanguageModels, identify_language, learn_languages
from taktline.llm.near_duplicates import near_duplicates
from taktline.llm.neighbours import nearest_neighbours
from taktline.llm.recompression import WordWindows, remove_repeated_words
from taktline.llm.repeats import Runs, remove_repeats
from taktline.llm.suffixes import SuffixWindows, remove_repeated_bytes
from taktline.llm.text import in_blocks, text_bytes
from taktline.llm.tokens import ColumnEncoder
from tests.llm import brute_force

DOCS = "doc_id long, text string, lang string, size int"


def texts(seed: int) -> list[tuple[int, str | None]]:
    """Documents with copies, near copies, shared passages, runs and odd rows."""
    draw = random.Random(seed)
    word = lambda: draw.choice("abcde") * draw.randint(1, 3) + draw.choice(["", "é", ",", "X"])
    text = lambda n: " ".join(word() for _ in range(n))
    base, passage = text(150), text(60)
    rows: list[str | None] = [None, "", " \n\t", "one", "One", "x " * 130, "x " * 90, "y x " * 70, text(900), base, base]
    for _ in range(12):
        own = base.split(" ")
        own[draw.randrange(150)] = word()
        rows.append(" ".join(own))
    rows += [f"{text(draw.randint(0, 40))} {passage}\n{text(30)}" for _ in range(6)]
    draw.shuffle(rows)
    return list(enumerate(rows))


@pytest.fixture(params=[1, 2])
def rows(request):
    return texts(request.param)


def frame(spark, rows):
    return spark.createDataFrame([(d, t, None, 1) for d, t in rows], DOCS)


def test_near_duplicates_equal_brute_force(spark, rows):
    got = {r.doc_id: r for r in near_duplicates(frame(spark, rows), words=4).collect()}
    want = brute_force.groups(rows, 4, 80)
    assert {d: r.component_id for d, r in got.items()} == want
    assert all(r.kept == (want[d] == d) for d, r in got.items())
    assert all(got[d].n_shingles == len(brute_force.shingles(t, 4)) for d, t in rows)


@pytest.mark.parametrize("remove, units, join", [
    (remove_repeated_words, brute_force.words, lambda kept: " ".join(kept).encode()),
    (remove_repeated_bytes, lambda t: (t or "").encode(), bytes)])
def test_repeats_equal_brute_force(spark, rows, remove, units, join):
    got = {r.doc_id: r for r in remove(frame(spark, rows)).collect()}
    for (doc, text), gone in zip(rows, brute_force.removed(rows, units, 50), strict=True):
        kept = join([u for u, g in zip(units(text), gone, strict=True) if not g])
        assert (got[doc].n_units, got[doc].n_removed) == (len(gone), sum(gone))
        assert got[doc].kept_sha256 == hashlib.sha256(kept).hexdigest()
        assert sum(gone) or got[doc].text == text
    assert got[0].size == 1


@pytest.mark.parametrize("windows, units", [(WordWindows, brute_force.words), (SuffixWindows, lambda t: (t or "").encode())])
def test_repeats_across_groups(spark, rows, windows, units):
    rows = rows + [(100 + i, t) for i, t in enumerate(["\0" * 90, "a" + "\0" * 70, rows[3][1], "\0" * 49])]
    got = {r.doc_id: r.n_removed for r in remove_repeats(frame(spark, rows), windows, 50, group_bytes=1000).collect()}
    assert got == {doc: sum(gone) for (doc, _), gone in zip(rows, brute_force.removed(rows, units, 50), strict=True)}


def test_shared_bytes_are_sent_in_few_messages():
    passage = np.random.default_rng(8).integers(97, 123, 100_000).astype(np.uint8)
    windows = SuffixWindows(passage, np.array([0, len(passage)]), 50)
    marks, turns = windows.marks()
    start = np.flatnonzero(np.diff(turns[:-49], prepend=-1))
    size = np.diff(np.append(start, len(passage) - 49))
    _, _, sent = windows.compare(Runs(marks[start], start, size, np.zeros(len(start), np.int64)), 1)
    assert sum(len(part) for _, *parts in sent for part in parts) < 10 * len(passage)


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
@pytest.mark.parametrize("long", [0, 1])
def test_texts_shorter_than_a_window_stay(spark, remove, long):
    rows = [(i, f"short {i}") for i in range(3000)] + [(3000 + i, "long text " * 40) for i in range(long)]
    assert remove(frame(spark, rows)).filter("n_removed > 0").isEmpty()


def test_long_batches_are_looked_at_in_small_blocks():
    batch = pa.record_batch({"text": ["x" * 200_000] * 30})
    parts = list(in_blocks(iter([batch])))
    assert pa.Table.from_batches(parts).num_rows == 30
    assert max(part.num_rows for part in parts) * 200_000 <= 2 << 20


def test_languages_of_long_batches_take_little_memory():
    grams = np.frombuffer("  ab abcabcd  xy xyz".encode("utf-32-le"), np.uint32).reshape(-1, 4)
    models = LanguageModels(["a", "x"], np.array([0, 0, 0, 1, 1]), grams, np.array([3, 2, 1, 2, 1]))
    data, offsets = text_bytes(pa.array(["abcd ab xyz " * 500] * 2000))
    tracemalloc.start()
    best, _, _ = models.judge(data, offsets)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(best) == 2000 and most < 64 << 20


@pytest.mark.parametrize(("links", "groups", "passes"), [
    ([(2, 1), (3, 1), (1, 4), (8, 7)], {2: 1, 3: 1, 4: 1, 8: 7}, 0),
    ([(i, i + 1) for i in range(1, 9)] + [(12, 11), (None, 3), (5, 5)], {**{i: 1 for i in range(2, 10)}, 12: 11}, None),
    ([], {}, 0),
])
def test_components_are_stars(spark, monkeypatch, links, groups, passes):
    tables, stored = [], components.stored
    monkeypatch.setattr(components, "stored", lambda df: tables.append(df) or stored(df))
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.group for r in found.collect()} == groups and found.count() == len(groups)
    assert passes is None or len(tables) == 1 + passes


def test_packing_holds_every_token_once(spark, rows):
    encoder = Tokenizer.from_file(tokenizer_file())
    got = packing.best_fit_packing(frame(spark, rows), tokenizer_file(), capacity=100).collect()
    want = {}
    for doc, text in rows:
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want |= {(doc, i // 100): (i, zlib.crc32(ids[i:i + 100].tobytes())) for i in range(0, len(ids), 100)}
    assert {(r.doc_id, r.piece): (r.start, r.ids_crc32) for r in got} == want
    bins = defaultdict(list)
    for r in got:
        bins[r.sequence_id].append((r.offset, r.length))
    for held in bins.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))]
        assert sum(n for _, n in held) <= 100


def test_items_inside_documents(spark):
    item = "the quick brown fox jumps over the lazy dog and runs away"
    docs = [(1, f"{'some words ' * 400}{item.upper()}{' more text' * 400}"), (2, "nothing of the kind"), (3, None), (4, "")]
    items = spark.createDataFrame([(7, item), (7, item), (8, "too short"), (9, None)], "item_id long, text string")
    assert [tuple(r) for r in find_items(frame(spark, docs), items).collect()] == [(1, 7, 1.0)]


def test_archives_give_pages_back(spark, scratch):
    page = "<p>é</p>" * 200
    rows = [(1, "a", page), (2, None, page), (3, "c\nd", None), (4, "d", "short"), (5, "e", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in archive.read_archives(archive.write_archives(pages, scratch)).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 2), **{i: ("response", None) for i in (2, 3, 4, 5)}}
    for i, _, html in rows:
        payload = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert got[i].payload is None if i == 1 else bytes(got[i].payload) == payload


def test_archive_records_are_fetched_by_several_tasks(spark, scratch):
    pages = spark.range(400).select(F.col("id").alias("page_id"), F.lit("u").alias("url"),
                                    F.repeat(F.sha2(F.col("id").cast("string"), 256), 20).alias("html"))
    got = archive.read_archives(archive.write_archives(pages.coalesce(1), scratch))
    shares = got.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in shares) == 400
    assert max(r["count"] for r in shares) < 250


def test_neighbours_equal_brute_force_within_one_window(spark):
    draw = np.random.default_rng(3)
    vectors = [(i, v.tolist()) for i, v in enumerate(draw.standard_normal((300, 8)))]
    vectors[10:60] = [(i, vectors[5][1]) for i in range(10, 60)]
    odd = [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, [None] * 8), (304, [1.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    for q in range(0, 300, 20):
        score = {i: float(np.dot(vectors[q][1], v)) for i, v in vectors if i != q}
        assert found[q] == sorted(score, key=lambda i: (-round(score[i], 9), i))[:5]
    assert len(found) == 15


def found_share(spark, vectors: np.ndarray) -> float:
    """The share of the true 20 nearest that the search finds for every hundredth vector."""
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)}))
    found = {(r.query_id, r.vec_id) for r in nearest_neighbours(table, F.col("vec_id") % 100 == 0).collect()}
    scores = vectors[::100] @ vectors.T
    scores[np.arange(len(scores)), np.arange(0, len(vectors), 100)] = -np.inf
    nearest = np.argsort(-scores, axis=1)[:, :20]
    return np.mean([(100 * q, v) in found for q, row in enumerate(nearest) for v in row.tolist()])


def test_neighbours_in_a_large_table(spark):
    vectors = np.random.default_rng(4).standard_normal((60_000, 64))
    assert found_share(spark, vectors / np.linalg.norm(vectors, axis=1)[:, None]) == 1


def test_neighbours_across_blocks_of_queries(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_HELD", 512)
    assert found_share(spark, np.random.default_rng(7).standard_normal((3000, 64))) == 1


def test_neighbours_among_nearly_equal_vectors(spark):
    draw = np.random.default_rng(5)
    vectors = draw.standard_normal((1, 64)) + 1e-4 * draw.standard_normal((12_000, 64))
    assert found_share(spark, vectors) == 1


def test_shards_hold_sequences_at_their_slots(spark, rows, scratch):
    got = sorted(shards.write_token_shards(frame(spark, rows), tokenizer_file(), scratch, 64, per_shard=10).collect(),
                 key=lambda r: r.slot)
    assert [r.slot for r in got] == list(range(len(got)))
    held = list(shards.read_slots(scratch))
    assert [zlib.crc32(ids[:r.length].tobytes()) for r, ids in zip(got, held, strict=True)] == [r.ids_crc32 for r in got]
    assert len(list(shards.read_slots(scratch, len(got) - 13))) == 13


def test_added_tokens_inside_texts():
    words = ["<|endoftext|>", "a<|endoftext|>b,", "<|ENDOFTEXT|>", "(<|startoftext|>)<|endoftext|>", "endoftext", "<|", "|>", "Été"]
    rows = [" ".join(words), *words, *reversed(words), "x<|endof", "text|>", ""]
    ids, ends = ColumnEncoder(tokenizer_file()).encode(*text_bytes(pa.array(rows)))
    whole = Tokenizer.from_file(tokenizer_file())
    assert [ids[a:b].tolist() for a, b in itertools.pairwise(ends)] == [
        whole.encode(t, add_special_tokens=False).ids for t in rows]


def test_small_language_beside_a_large_one(spark):
    letters = np.random.default_rng(6).integers(0x4E00, 0x9FA5, (220, 10_000)).astype(np.uint32)
    small = "the quick brown fox jumps over a lazy dog"
    rows = [(i, x.tobytes().decode("utf-32-le"), "large") for i, x in enumerate(letters)] + [(220, small, "small")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = learn_languages(docs)
    assert models.names == ["large", "small"]
    assert identify_language(docs.filter("doc_id = 220"), models).first().lang_pred == "small"


def test_held_out_accuracy(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels"))
    spoken = document_languages(spark, base).filter("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert spoken.filter("lang = lang_pred AND accepted").count() >= 0.995 * spoken.count()
    judged = document_quality(spark, base).filter("held_out").join(labels, "doc_id")
    assert judged.filter("predicted = quality").count() >= 0.95 * judged.count()


def test_empty_tables(spark):
    docs = frame(spark, [])
    for result in (near_duplicates(docs), remove_repeated_words(docs), remove_repeated_bytes(docs),
                   packing.best_fit_packing(docs, tokenizer_file())):
        assert result.isEmpty()
