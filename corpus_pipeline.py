"""Prepares a document table for language-model training, stage by stage.

``run`` writes each stage's result to the session's shared folder and reads it back, so that a
lost executor repeats at most one stage.  The input is the Parquet table ``documents`` of a
data folder, with the columns doc_id, text, lang, source and n_chars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelens.llm.bpe import encode_documents
from racelens.llm.common import read, stored
from racelens.llm.line_dedup import drop_repeated_lines
from racelens.llm.quality_rules import keep_quality
from racelens.llm.simhash_dedup import drop_near_duplicates
from racelens.llm.source_mixing import sample_to_targets


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return keep_quality(docs)


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier line of any document, and count the characters again."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics have their target weights."""
    return sample_to_targets(docs)


def encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of each document."""
    return encode_documents(docs)


STAGES = [("quality rules", quality), ("line dedup", lines), ("near-duplicate dedup", near_duplicates),
          ("source mixing", mixing), ("encoding", encoding)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
