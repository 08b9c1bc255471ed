"""From raw documents to token ids: five stages, each working on all that the one before has kept.

Every stage is a function of (spark, docs, folder) that returns a DataFrame; :func:`run` writes each
result as Parquet and reads it back for the next stage. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.config import new_run_dir
from larder.llm.bpe import encode_documents
from larder.llm.decontaminate import drop_contaminated
from larder.llm.jobs import tokenizer_json
from larder.llm.language import keep_identified
from larder.llm.near_duplicates import drop_near_duplicates
from larder.llm.repeats import without_repeats
from larder.llm.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in none of the corpus's languages."""
    return keep_identified(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 100 bytes or more that an earlier document already has."""
    return without_repeats(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts; ``ids`` replaces ``text`` and ``decoded`` shows what the ids stand for."""
    return encode_documents(docs, tokenizer_json("word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", deduplicate),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents landed in ``folder``."""
    path = new_run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, folder, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}_{name}")
        docs = spark.read.parquet(f"{path}/{number}_{name}")
    return docs
