"""Infilled documents and repaired conversations. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from taktline.llm import infill
from taktline.llm.conversations import plan_repairs, repair_report, repaired
from taktline.llm.jobs import infilled_documents
from tests.llm import brute_force

TURNS = "conv_id long, turn long, role string, text string"


def test_infilled_documents_equal_brute_force(spark, sf001):
    texts = ["", None, "\n", "\n\n", "a", "a\nb", "x<M>y", "é\n" * 5000, "\n" * 9000, "a" * 100_000 + "\n", "<\n>P<\nS>",
             "ab\n" * 40_000]
    odd = spark.createDataFrame([(i, t, 0) for i, t in enumerate([*texts, *texts], 10 ** 6)], "doc_id long, text string, n int")
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").union(odd.select("doc_id", "text"))
    before = {r.doc_id: r.text for r in docs.collect()}
    found = infill.fill_in_middle(docs).withColumn("text", infill.original_text(F.col("form"), F.col("output"))).collect()
    assert len(found) == len(before)
    for row in found:
        assert tuple(row[1:6]) == brute_force.infilled(row.doc_id, before[row.doc_id])
        assert row.text == (before[row.doc_id] or "")
    assert infill.fill_in_middle(odd.limit(0)).isEmpty()
    assert infill.fill_in_middle(odd).columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]


def test_infilled_documents_rebuild_their_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("want"))
    assert infilled_documents(spark, sf001).join(docs, "doc_id").filter("want = restored_sha256").count() == docs.count()


def test_chunks_with_one_hash_are_told_apart(monkeypatch):
    monkeypatch.setattr(infill, "hash", lambda content: 1, raising=False)
    counts = infill.ChunkCounts(limit=100)
    assert [counts.of(c).chars for c in (b"abc", b"abc", "éé".encode(), b"abc", b"x" * 200)] == [3, 3, 2, 3, 200]


def test_repairs_equal_brute_force(spark):
    draw = random.Random(5)
    rows, want = [], {}
    for conv in range(1500):
        own = [(draw.choice([None, t, t, t, t, t + 1]), draw.choice(["user", "assistant"] * 2 + ["system", "tool", ""]),
                draw.choice(["a.", "b!", "c", "", " \n", "d? ", "e.", "f.", "g."])) for t in range(draw.randint(1, 9))]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).digest()))
        want[conv] = brute_force.repair(own)
        rows += [(conv, *r) for r in own]
    draw.shuffle(rows)
    got = {r[0]: tuple(r[1:]) for r in repair_report(spark.createDataFrame(rows, TURNS)).collect()}
    assert got == want


def test_repair_of_odd_conversations(spark):
    rows = [(None, 0, "user", "hi."), (None, 1, "assistant", "yes."), (1, None, None, None),
            *((2, t, "tool", f"{t}.") for t in range(9000)), *((3, t, "user", "again.") for t in range(9000))]
    table = spark.createDataFrame(rows, TURNS).withColumn("cost", F.lit("own"))
    plans = plan_repairs(table, spark.createDataFrame([(i,) for i in (None, 1, 2, 3, 4, 4)], "conv_id long"))
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.illegal, r.cost, r.audit) for r in plans.collect()}
    assert found == {None: (0, 0, 0, 0, 0, "KK"), 1: (0, 1, 0, 0, 2, "D"), 2: (0, 0, 0, 8999, 9000, "R" * 9000),
                     3: (0, 0, 8999, 8999, 2 * 9000, "D" * 9000), 4: (0, 0, 0, 0, 0, "")}
    messages = repaired(table, plans).filter("conv_id = 2").orderBy("place").collect()
    assert [(r.role, r.text) for r in messages] == [(("user", "assistant")[t % 2], f"{t}.") for t in range(9000)]
    assert repair_report(table.limit(0)).isEmpty()
