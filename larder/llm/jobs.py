"""Runnable corpus jobs: functions of ``(spark, folder)`` over the tables landed in that folder.

The tables are ``documents`` (doc_id, text, lang, source), ``embeddings``, ``pages``,
``benchmark`` and ``conversations``, each as ``<name>.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from larder.config import new_run_dir
from larder.llm import bpe, decontaminate, language, near_duplicates, neighbours, repeats, shards, simhash, token_files, url_filter
from larder.llm.tables import read_table

# Hosts and paths that the crawl may and may not use; the longest fitting rule decides.
URL_RULES = (
    url_filter.Rule("net", "/", "block"),
    url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"),
    url_filter.Rule("org", "/fr/", "allow"),
)


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` of ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents into eight shards that keep their rows when a ninth is added."""
    return shards.place_documents(read_table(spark, folder, "documents"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by the host and path rules."""
    return url_filter.judge_urls(spark, read_table(spark, folder, "pages"), URL_RULES)


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Count, for every document, the words that occur in ten-word windows of benchmark items."""
    return decontaminate.contamination_report(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def write_token_file(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into token-id files and list, from the files, where each document lies."""
    path = new_run_dir(spark, "token_files")
    token_files.write_token_files(read_table(spark, folder, "documents"), tokenizer_json("byte_bpe_50k.json"), path)
    return token_files.read_token_files(spark, path)


def encode_words(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with the lower-casing word tokenizer."""
    return bpe.encoding_digests(read_table(spark, folder, "documents"), tokenizer_json("word_bpe_49k.json"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least three quarters of their five-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Cut every passage of 100 bytes or more that a document shares with an earlier place."""
    return repeats.repeat_report(read_table(spark, folder, "documents"))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language from profiles learned on three quarters of them."""
    return language.predict_languages(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, by greedy search in a neighbour graph."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"))


def group_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most three bits."""
    return simhash.group_by_fingerprint(read_table(spark, folder, "documents"))
