"""Helpers shared by the corpus operators.

A *word* is a maximal run of characters other than the six ASCII white-space
characters; in Python that is ``text.encode().split()``, in Spark ``words``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racelens.session import job_dir

ASCII_SPACE = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def words(text: Column) -> Column:
    """Words of a text as an array; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), ASCII_SPACE), lambda w: w != "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the session's shared folder and read it back.

    This cuts the lineage: an executor lost later costs no recomputation of
    ``df``.  The folder is new on every call and stays until the shared folder
    is cleaned.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def worker_memory() -> dict:
    """Values that live as long as a Python worker, which outlasts a task; variables of shipped code do not."""
    return vars(sys.modules.setdefault("_corpus_worker_memory", ModuleType("_corpus_worker_memory")))


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns in one struct ``doc``, so that columns an operator adds cannot clash."""
    return docs.select(F.struct("*").alias("doc"))
