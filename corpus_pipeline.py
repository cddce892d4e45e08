"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and works on what its predecessor
kept. All but the last return the columns of the documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taktline.llm.contamination import find_items
from taktline.llm.jobs import tokenizer_file
from taktline.llm.language import keep_identified, learn_languages
from taktline.llm.near_duplicates import near_duplicates
from taktline.llm.packing import best_fit_packing
from taktline.llm.recompression import remove_repeated_words
from taktline.session import shared_dir
from taktline.sources.tables import table_path


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages the labelled ones have."""
    return keep_identified(docs, learn_languages(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    surplus = near_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds too."""
    cleaned = remove_repeated_words(docs)
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = find_items(docs, spark.read.parquet(table_path(sf_dir, "benchmark"))).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents' tokens into sequences of 2048."""
    return best_fit_packing(docs, tokenizer_file())


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", without_near_duplicates),
    ("repeated passage removal", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_items),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written to the shared folder
    and read again, so a lost executor costs no more than its stage."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
