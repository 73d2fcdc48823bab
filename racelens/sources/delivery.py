"""Imports a delivered folder of CSV files, each table on its own.

A file that is absent, unreadable or short of a column fails alone: the others load, and the
table keeps what an earlier import gave it.  Each import writes new folders
``<target>/<table>/<run id>/``; its report, written last, is what makes them current.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.columns import NULL_MARKER
from ..session import new_run_id
from .loader import typed_columns
from .tables import DELIVERED_NAMES, RAW_SCHEMAS, cast_to_schema, clean_column_name, read_csv_text

SCHEMAS = {**RAW_SCHEMAS, "seasons": "year int, url string"}
# The delivered file of each table.
FILES = {name: f"{DELIVERED_NAMES.get(name, name)}.csv" for name in SCHEMAS}
REPORT_SCHEMA = "table_name string, file_name string, loaded boolean, rows_loaded bigint, error string"


def read_delivered(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One delivered file as its typed table: the null marker is null, all other text is unchanged."""
    text = read_csv_text(spark, path, nullValue=NULL_MARKER)
    named = text.toDF(*map(clean_column_name, text.columns))
    raw = cast_to_schema(named, StructType.fromDDL(SCHEMAS[name]))
    return raw.select(*typed_columns(raw))


def import_files(spark: SparkSession, source_dir: str, target_dir: str,
                 files: dict[str, str] | None = None) -> DataFrame:
    """Import the files of ``files`` (table to file name, by default all) and report each of them.

    ``rows_loaded`` counts all data rows of a file, and is null with the whole message in
    ``error`` where it failed.  A file with only a header gives an empty table.
    """
    files, run = files or FILES, new_run_id()

    def load(name: str) -> tuple:
        target = os.path.join(target_dir, name, run)
        try:
            table = read_delivered(spark, os.path.join(source_dir, files[name]), name)
            table.write.parquet(target)
            return name, files[name], True, spark.read.schema(table.schema).parquet(target).count(), None
        except (PySparkException, Py4JError, ValueError) as error:
            return name, files[name], False, None, str(error)

    with ThreadPoolExecutor(len(files)) as pool:
        rows = list(pool.map(load, files))
    report = os.path.join(target_dir, "imports", run)
    spark.createDataFrame(rows, REPORT_SCHEMA).withColumn("run", F.lit(run)).coalesce(1).write.json(report)
    return spark.read.schema(REPORT_SCHEMA).json(report)


def imported_table(spark: SparkSession, target_dir: str, name: str) -> DataFrame:
    """A table as the latest import that could load it left it."""
    reports = spark.read.schema(REPORT_SCHEMA + ", run string").json(os.path.join(target_dir, "imports", "*"))
    run = reports.filter(F.col("loaded") & (F.col("table_name") == name)).agg(F.max("run")).first()[0]
    if run is None:
        raise FileNotFoundError(f"no import under {target_dir} has loaded {name}")
    raw = spark.createDataFrame([], SCHEMAS[name])
    return spark.read.schema(raw.select(*typed_columns(raw)).schema).parquet(os.path.join(target_dir, name, run))
