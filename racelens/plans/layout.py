"""Rewrite the large fact tables laid out by season year.

Per-season readers (a season's standings, laps or stops) then prune whole
folders instead of scanning every file.  Each fact row gets the year of its
race by a left join (unknown races go to year null); rows and values are not
changed.  Before writing, rows are rebalanced on year: adaptive execution
hash-partitions them by season, merges small seasons into one task and
splits a season holding a large share of the rows into as many tasks as its
shuffled size needs, so each writer task writes a few files of a season
instead of one file per season it happens to see.  Unlike a range
partitioning, this needs no sampling pass over the input.  The splitting is
done by adaptive execution (``spark.sql.adaptive.enabled``, set by
:func:`racelens.session.build_session`); without it the hint is a plain hash
repartitioning on year.

Runs are versioned like the loader's: each writes into a new folder and
commits by writing its report last; nothing is deleted.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from ..session import new_run_id, shared_dir
from ..sources.loader import latest_run
from ..sources.tables import RaceTables, raw_schema

FACT_TABLES = ("results", "lap_times", "pit_stops")
REPORT_SCHEMA = "table_name string, year int, rows_written bigint"


def with_year(facts: DataFrame, races: DataFrame) -> DataFrame:
    """Fact rows with the year of their race (null when the race is unknown)."""
    years = races.select("raceId", "year").dropDuplicates(["raceId"])
    return facts.join(years, "raceId", "left").select(*facts.columns, "year")


def write_by_year(df: DataFrame, path: str, partitions: int | None = None) -> None:
    balanced = df.hint("rebalance", partitions, "year") if partitions else df.hint("rebalance", "year")
    balanced.write.mode("errorifexists").partitionBy("year").parquet(path)


def facts_by_season(spark: SparkSession, tables: dict[str, DataFrame], races: DataFrame,
                    target_dir: str, partitions: int | None = None) -> DataFrame:
    """Write each fact table partitioned by year into a new run; report rows per table and year."""
    run_dir = os.path.join(target_dir, new_run_id())

    def write(name: str) -> None:
        write_by_year(with_year(tables[name], races), os.path.join(run_dir, name), partitions)

    with ThreadPoolExecutor(max_workers=len(tables) or 1) as pool:
        list(pool.map(write, tables))
    report = None
    for name in tables:
        part = (spark.read.schema("year int").parquet(os.path.join(run_dir, name)).groupBy("year")
                .agg(F.count(F.lit(1)).alias("rows_written"))
                .select(F.lit(name).alias("table_name"), F.col("year").cast("int").alias("year"),
                        "rows_written"))
        report = part if report is None else report.unionByName(part)
    report = report.orderBy("table_name", "year")
    report.coalesce(1).write.mode("errorifexists").json(os.path.join(run_dir, "_report"))
    return (spark.read.schema(REPORT_SCHEMA).json(os.path.join(run_dir, "_report"))
            .orderBy("table_name", F.asc_nulls_first("year")))


def read_season(spark: SparkSession, run_dir: str, name: str, year: int) -> DataFrame:
    """One season of a laid-out raw fact table; only that year's folder is read."""
    schema = raw_schema(name).add("year", IntegerType())
    return spark.read.schema(schema).parquet(os.path.join(run_dir, name)).filter(F.col("year") == year)


def read_latest_season(spark: SparkSession, target_dir: str, name: str, year: int) -> DataFrame:
    """One season of a fact table from the newest committed layout under ``target_dir``."""
    return read_season(spark, latest_run(spark, target_dir), name, year)


def run_facts_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    facts = {name: t.table(name) for name in FACT_TABLES}
    return facts_by_season(spark, facts, t.races,
                           os.path.join(shared_dir(spark), "racelens", "by_season"))
