"""The corpus jobs over a folder of tables: whole tables in, whole results out."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.llm import (decontamination, exact_dedup, html_text, language_model, merge_replay, packing, quality,
                           repeats, simhash, source_divergence, token_counts, token_matrices)
from venuelens.llm.words import read_corpus


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each set of equal texts."""
    return exact_dedup.copy_groups(read_corpus(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 1024-token context."""
    counts = token_counts.token_counts(read_corpus(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack_documents(read_corpus(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return simhash.near_copy_groups(read_corpus(spark, folder, "documents"), shingle=3, radius=3)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, 13 words at a time."""
    found = decontamination.contamination(read_corpus(spark, folder, "documents"),
                                          read_corpus(spark, folder, "benchmark"), size=13, percent=5)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every crawled page."""
    pages = read_corpus(spark, folder, "pages")
    texts = html_text.extract_text(pages)
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def matrices(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed matrices of token ids."""
    return token_matrices.token_matrices(
        read_corpus(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), end_id=49407)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, and whether it is good enough to keep."""
    return quality.quality_scores(read_corpus(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without passages that occur elsewhere too."""
    kept = repeats.drop_repeats(read_corpus(spark, folder, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is by a model of the others; a fifth is held out."""
    docs = read_corpus(spark, folder, "documents")
    return language_model.score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 5 == 1)


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    docs = read_corpus(spark, folder, "documents")
    return merge_replay.encode_texts(docs, _tokenizer("byte_bpe_multi_50k.tiktoken"), decode_back=True).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def divergent_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much the sources of each language differ, and the words that set each apart."""
    return source_divergence.source_divergence(read_corpus(spark, folder, "documents"), least=3, most=200)
