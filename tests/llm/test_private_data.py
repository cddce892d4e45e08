"""Search for personal data. All addresses and numbers are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from taktline.llm.private_data import find_private_data, learn_judge, listed
from tests.llm import brute_force

CARD = "4465758382889437"
TEXTS = [None, "", "a@b.c_d@e.f x@y z@.com a@b@c.d", "300.1.2.3.4 1.2.3.4.5.6.7.8 001.002.3.255", "5 4", f"{CARD} {CARD}",
         f"+1 (663) 555-6869 {CARD}", f"{'é' * 50} a@b.co \uffff 1.2.3.4", "1.2.3.4 " * 3000, "9" * 50_000, "a" * 50_000 + "@",
         "+1 555 123 4567 or 555-123-4567 \U0001f389 1.2.3.4", "4111 1111 1111 1111, 4111-1111-1111-1111", "1234567890123456"]


def test_private_data_follows_rules_and_adds_what_looks_alike(spark, sf001):
    odd = spark.createDataFrame([(10 ** 6 + i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, spans string")
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", F.lit("x").alias("spans")).union(odd)
    before = {r.doc_id: r.text for r in docs.collect()}
    judge = learn_judge(docs)
    found = find_private_data(docs, judge).select("doc_id", listed(F.col("base")), listed(F.col("spans"))).collect()
    more = {}
    for doc, base, spans in found:
        assert base == ",".join(brute_force.private_data(before[doc]))
        more[doc - 10 ** 6] = set(spans.split(",")) - set(base.split(","))
    assert len(found) == len(before)
    # Rules take neighbouring numbers for one that is too long.
    assert more[5] == {"card:0:16", "card:17:33"}
    assert more[6] == {"phone:0:17", "card:18:34"}
    assert not more[13]
    assert sum(map(bool, more.values())) < 0.01 * len(found)


def test_rules_find_numbers_with_few_digits_in_a_row(spark):
    texts = ["+33 1 23 45 67 89", "44 65 75 83 82 88 94 37", "-".join(CARD), "+4 9 3 0 1 2 3 4 5", f"{CARD[:8]}\uffff{CARD[8:]}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.base for r in find_private_data(docs, learn_judge(docs)).select("doc_id", listed(F.col("base")).alias("base")).collect()}
    assert found == {0: "phone:0:17", 1: "card:0:23", 2: "card:0:31", 3: "phone:0:18", 4: ""}
    assert found == {i: ",".join(brute_force.private_data(t)) for i, t in enumerate(texts)}


def test_private_data_without_examples(spark):
    docs = spark.createDataFrame([(1, "nothing here"), (1, None)], "doc_id long, text string")
    assert [len(r.spans) for r in find_private_data(docs, learn_judge(docs)).collect()] == [0, 0]
    assert find_private_data(docs.limit(0), learn_judge(docs.limit(0))).isEmpty()
