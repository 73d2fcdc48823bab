"""Exact duplicate documents by merging runs of text digests in rounds.

The rows of each input partition are first reduced to a run: one entry per
digest, sorted by digest.  In each round the runs whose numbers differ only in the next bits meet and are merged,
until one run per digest range is left.  Copies so shrink at every level before they
travel, and a text that makes up a third of the table never meets in one
task as rows.  Entries merge only if SHA-256, length and a second hash all agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelens.llm.common import read, stored

RUN_BITS = 6
ROUND_BITS = 2
_TEXT = ("text_sha256", "n_bytes", "check")


def exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs(doc_id, text)``.

    Texts are equal if identical; a null text counts as empty.  Of each group the
    row with the ``keep`` ("smallest" or "largest") doc_id stays; a null doc_id
    stays only in a group without any other.  Rows repeated with the same doc_id
    count in ``group_size`` and share the verdict.  An empty table gives no rows.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.select(
        F.col("doc_id"), F.sha2(text, 256).alias("text_sha256"), F.octet_length(text).alias("n_bytes"),
        F.xxhash64(text).alias("check"), (F.spark_partition_id() % (1 << RUN_BITS)).alias("run")), "exact")
    pick = F.min if keep == "smallest" else F.max
    missing = F.col("doc_id").isNull() if keep == "smallest" else F.col("doc_id").isNotNull()
    merged = rows.groupBy("run", *_TEXT).agg(
        pick(F.struct(missing.alias("order"), "doc_id")).alias("best"), F.count("*").alias("group_size"))
    for _ in range(0, RUN_BITS, ROUND_BITS):
        merged = merged.groupBy(F.shiftright("run", ROUND_BITS).alias("run"), *_TEXT).agg(
            pick("best").alias("best"), F.sum("group_size").alias("group_size"))
    groups = merged.select(*_TEXT, F.col("best.doc_id").alias("keep_id"), "group_size")
    return rows.drop("run").join(groups, list(_TEXT)).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def run_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays: the one with the largest doc_id."""
    return exact_duplicates(read(spark, data_dir, "documents"), keep="largest")
