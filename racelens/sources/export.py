"""Export an ordered query result to a folder of CSV files with a header row.

An ordered DataFrame is range-partitioned by its sort keys, so the part files
come out in order (part-00000 holds the first rows) and each file is sorted.
Small results such as top-k reports can be written as one file; large ones
stay distributed -- pulling them into one task would not scale.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators.drivers import driver_career_stats
from ..session import job_dir
from ..sources.tables import RaceTables


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as CSV with a header to the new folder ``path`` (which must not exist)."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode("errorifexists").option("header", True).option("quoteAll", False)
     .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def read_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an exported folder back with the schema of the exported result."""
    # An empty text is written as "" and a null as nothing; a marker keeps the reader from mixing them up.
    df = (spark.read.schema(schema).option("header", True).option("escape", '"')
          .option("multiLine", True).option("emptyValue", "\0").csv(path))
    return df.replace("\0", "")


def run_export_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the career table (ordered by wins) and read the written files back."""
    t = RaceTables(spark, data_dir)
    result = driver_career_stats(t.results, t.drivers)
    path = export_csv(result, os.path.join(job_dir(spark, "export"), "driver_career_stats"))
    return read_export(spark, path, result.schema).orderBy("wins", "driverId", ascending=[False, True])
