"""Fact tables kept by season and brought up to date delivery by delivery.

A store is a folder of runs.  Each update writes only the seasons that its delivery touches, as
``<store>/<run>/<table>/year=<year>/``, and then a manifest, ``<store>/<run>/_report``, that says for every table and
year which run holds its current rows.  The manifest is written last and in one piece, so readers see the state
before an update or the one after it, and an update that stops halfway leaves no trace in what they see.

Which races a store holds, and in which year, is kept beside the facts (``_races``), so an update need not look for
earlier rows of a race.  One update runs at a time; nothing is ever deleted.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from ..session import new_run_id
from ..sources.loader import latest_run
from ..sources.tables import raw_schema
from .layout import with_year, write_by_year

MANIFEST_SCHEMA = "table_name string, year int, run string, rows bigint, rows_before bigint"


def _in_years(years: list[int | None]) -> Column:
    known = [year for year in years if year is not None]
    return F.col("year").isin(known) | (F.col("year").isNull() if None in years else F.lit(False))


def read_manifest(spark: SparkSession, store: str) -> DataFrame:
    """The newest complete state: per table and year the run that holds its rows, and how many they are."""
    return spark.read.schema(MANIFEST_SCHEMA).json(os.path.join(latest_run(spark, store), "_report"))


def _rows(spark: SparkSession, store: str, manifest: list, name: str, years: list[int | None] | None) -> DataFrame:
    """Current rows of a table with their ``year``; only folders of ``years`` are read, by default of all."""
    schema = raw_schema(name).add("year", IntegerType())
    runs: dict[str, list[int | None]] = {}
    for entry in manifest:
        if entry["table_name"] == name and entry["rows"] and (years is None or entry["year"] in years):
            runs.setdefault(entry["run"], []).append(entry["year"])
    parts = [spark.read.schema(schema).parquet(os.path.join(store, run, name)).filter(_in_years(held))
             for run, held in runs.items()]
    return reduce(DataFrame.unionAll, parts, spark.createDataFrame([], schema))


def read_seasons(spark: SparkSession, store: str, name: str, years: list[int | None] | None = None) -> DataFrame:
    """Current rows of a fact table with their ``year``, of some seasons or all; year null holds unknown races."""
    return _rows(spark, store, read_manifest(spark, store).collect(), name, years)


def update_seasons(spark: SparkSession, delivery: dict[str, DataFrame], races: DataFrame, store: str) -> DataFrame:
    """Apply a delivery of fact tables to the store, which need not exist yet, and report every table and year.

    The delivery replaces, in each of its tables, all rows of the races that any of them carries; rows of other races stay, and
    so do repeated rows.  So applying it again changes nothing.  ``races`` gives the years.  The report has a row per
    (table_name, year) that has rows afterwards, with the rows before and after and whether the year was rewritten.
    """
    try:
        manifest = read_manifest(spark, store).collect()
        held = spark.read.schema("raceId bigint, year int").parquet(os.path.join(latest_run(spark, store), "_races"))
    except FileNotFoundError:
        manifest, held = [], spark.createDataFrame([], "raceId bigint, year int")
    run = new_run_id()
    folder = os.path.join(store, run)

    carried = reduce(DataFrame.unionAll, (table.select("raceId").distinct() for table in delivery.values())).distinct()
    # A race whose year was corrected is found under its old year, too.
    moved = with_year(carried, races).withColumn("carried", F.lit(True))
    same_race = lambda a, b: a["raceId"].eqNullSafe(b["raceId"])
    kept = held.join(carried, same_race(held, carried), "left_anti").withColumn("carried", F.lit(False))
    left = held.join(carried, same_race(held, carried), "left_semi").select("year")
    moved.unionByName(kept).write.parquet(os.path.join(folder, "_races"))
    index = spark.read.schema("raceId bigint, year int, carried boolean").parquet(os.path.join(folder, "_races"))
    carried = index.filter("carried").select("raceId")
    # At most one value per season.
    touched = [row["year"] for row in index.filter("carried").select("year").unionAll(left).distinct().collect()]

    def write(name: str) -> list[tuple]:
        old = _rows(spark, store, manifest, name, touched)
        old = old.join(carried, same_race(old, carried), "left_anti")
        write_by_year(old.unionByName(with_year(delivery[name], races)), os.path.join(folder, name))
        written = spark.read.schema("year int").parquet(os.path.join(folder, name)).groupBy("year").count()
        return [(name, row["year"], run, row["count"]) for row in written.collect()]

    with ThreadPoolExecutor(len(delivery)) as pool:
        written = [row for rows in pool.map(write, delivery) for row in rows]
    before = {(entry["table_name"], entry["year"]): entry["rows"] for entry in manifest}
    stay = [(e["table_name"], e["year"], e["run"], e["rows"]) for e in manifest
            if e["table_name"] not in delivery or e["year"] not in touched]
    state = [(*row, before.get(row[:2], 0)) for row in written + stay]
    spark.createDataFrame(state, MANIFEST_SCHEMA).coalesce(1).write.json(os.path.join(folder, "_report"))
    return spark.read.schema(MANIFEST_SCHEMA).json(os.path.join(folder, "_report")).select(
        "table_name", "year", "rows_before", F.col("rows").alias("rows_after"), (F.col("run") == run).alias("rewritten"))
