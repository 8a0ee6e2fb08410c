"""Prepares a text corpus for training, stage by stage.

Each stage takes the documents that the one before kept and is written as
Parquet before the next one reads it, so a lost executor or a stopped run costs
one stage at most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meterflow.llm.byte_pairs import RANK_FILE, encode_documents
from meterflow.llm.contamination import drop_contaminated
from meterflow.llm.languages import drop_unidentified
from meterflow.llm.near_duplicates import drop_near_duplicates
from meterflow.llm.scratch import Scratch
from meterflow.llm.suffixes import drop_repeated_passages
from meterflow.sources.tables import table_path


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return drop_unidentified(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds already; all documents stay."""
    return drop_repeated_passages(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``."""
    return drop_contaminated(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of each text, and what they decode to."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


STAGES = [
    ("identify_languages", identify_languages),
    ("deduplicate", deduplicate),
    ("cut_repeated_passages", cut_repeated_passages),
    ("decontaminate", decontaminate),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    scratch = Scratch(spark)
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, tables_dir))
    return docs
