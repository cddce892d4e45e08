"""Corpus jobs over a data folder: ``job(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taktline.llm.archive import read_archives, write_archives
from taktline.llm.contamination import find_items
from taktline.llm.infill import fill_in_middle, original_text
from taktline.llm.language import identify_language, learn_languages
from taktline.llm.near_duplicates import near_duplicates
from taktline.llm.neighbours import nearest_neighbours
from taktline.llm.packing import best_fit_packing
from taktline.llm.private_data import KINDS, find_private_data, learn_judge, listed, number_of
from taktline.llm.quality import learn_quality, score_quality
from taktline.llm.recompression import remove_repeated_words
from taktline.llm.shards import write_token_shards
from taktline.llm.suffixes import remove_repeated_bytes
from taktline.session import shared_dir
from taktline.sources.tables import table_path


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A fifth of the documents, by checksum of their id, kept out of learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, by models learnt from the documents
    that are not held out."""
    docs = _read(spark, base, "documents")
    models = learn_languages(docs.filter(~held_out()))
    return identify_language(docs, models).select("doc_id", held_out().alias("held_out"),
                                                  "lang_pred", "score", "accepted")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document is of good quality; 1 is predicted from 0.3 up."""
    docs, labels = _read(spark, base, "documents"), _read(spark, base, "labels")
    weights = learn_quality(docs, labels.filter(~held_out()))
    return score_quality(docs, weights).select("doc_id", held_out().alias("held_out"), "score",
                                               (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where every piece of every tokenised document lies in the training
    sequences of 2048 tokens."""
    return best_fit_packing(_read(spark, base, "documents"), tokenizer_file()).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items that documents contain: at least 0.8 of an item's
    distinct five-word sequences."""
    return find_items(_read(spark, base, "documents"), _read(spark, base, "benchmark"))


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page as read back from web archives written in the shared folder,
    where pages with the payload of another one are stored as revisits."""
    packages = write_archives(_read(spark, base, "pages"), _new_folder(spark, "archives"))
    return read_archives(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector by inner product."""
    return nearest_neighbours(_read(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)


def training_order(spark: SparkSession, base: str) -> DataFrame:
    """Every document's token sequences and their places in the binary training
    files written in the shared folder."""
    return write_token_shards(_read(spark, base, "documents"), tokenizer_file(), _new_folder(spark, "token-shards"))


def duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share 80 percent of their four-word shingles."""
    return near_duplicates(_read(spark, base, "documents"), words=4)


def _documents(spark: SparkSession, base: str) -> DataFrame:
    return _read(spark, base, "documents").select("doc_id", "text")


def without_repeated_words(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the passages of 50 words that an
    earlier document holds."""
    return remove_repeated_words(_documents(spark, base)).select(
        "doc_id", F.col("n_units").alias("n_words"), "n_removed", "kept_sha256")


def without_repeated_bytes(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the strings of 50 bytes that an
    earlier document holds."""
    return remove_repeated_bytes(_documents(spark, base)).select(
        "doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", "kept_sha256")


def infilled_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document rearranged for filling in its middle, with digests of the
    rearranged text and of the text rebuilt from it."""
    return fill_in_middle(_documents(spark, base)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("form"), F.col("output")), 256).alias("restored_sha256"))


def private_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: how many spans of each kind the rules
    confirm, their digest, and all spans found."""
    docs = _documents(spark, base)
    found = find_private_data(docs, learn_judge(docs))
    return found.select(
        "doc_id", *(number_of(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
