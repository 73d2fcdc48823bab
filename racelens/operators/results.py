"""Row-level views of the results tables, the status classification, season ends and the summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import sql
from ..functions.columns import (FAILURE_KEYWORDS, MODERN_POINTS, is_failure, lookup_points,
                                 whole_number)
from ..sources.tables import RaceTables


def typed_results(results: DataFrame) -> DataFrame:
    """Results with number text parsed: ``rank``, ``race_ms``, ``fastest_lap`` and ``classified``.

    Works the same for ``sprint_results``.  One row per input row, repeats kept.
    """
    rank = whole_number("position", "int")
    return results.select(
        "resultId", "raceId", "driverId", "constructorId", "grid", "positionOrder", "points",
        "laps", "statusId", rank.alias("rank"),
        whole_number("milliseconds", "bigint").alias("race_ms"),
        whole_number("fastestLap", "int").alias("fastest_lap"),
        rank.isNotNull().alias("classified"))


def result_points(results: DataFrame, table: Sequence[int] = MODERN_POINTS) -> DataFrame:
    """Points each result would score under ``table`` applied to the finishing order."""
    return results.select("resultId", "raceId", "driverId", "constructorId", "positionOrder",
                          lookup_points("positionOrder", table).alias("lookup_points"))


def failure_statuses(status_codes: DataFrame,
                     keywords: Sequence[str] = FAILURE_KEYWORDS) -> DataFrame:
    """Each status code with ``is_failure`` (keyword substring match, ignoring case)."""
    return status_codes.select("statusId", "status", is_failure("status", keywords).alias("is_failure"))


def season_last_races(races: DataFrame, by: str = "raceId") -> DataFrame:
    """The last race of each year: the largest raceId (``by="raceId"``) or the highest round."""
    if by == "raceId":
        return races.groupBy("year").agg(F.max("raceId").alias("last_raceId"))
    if by == "round":
        return races.groupBy("year").agg(
            F.max(F.struct("round", "raceId"))["raceId"].alias("last_raceId"))
    raise ValueError(f"by must be 'raceId' or 'round', not {by!r}")


def summary_stats(races: DataFrame, drivers: DataFrame, constructors: DataFrame,
                  circuits: DataFrame, results: DataFrame) -> DataFrame:
    """One row of headline counts.

    Each table is reduced to one partial row by its own aggregation; the
    partial rows are stacked and folded with ``max`` into a single row, so no
    cross join is needed and every scan is a plain aggregate.
    """
    po = F.col("positionOrder")
    parts = [
        races.agg(F.count(F.lit(1)).alias("total_races"), F.min("year").alias("first_season"),
                  F.max("year").alias("latest_season")),
        drivers.agg(F.count(F.lit(1)).alias("total_drivers")),
        constructors.agg(F.count(F.lit(1)).alias("total_constructors")),
        circuits.agg(F.count(F.lit(1)).alias("total_circuits")),
        results.agg(F.count_if(po == 1).alias("total_wins_recorded"),
                    F.count_if(po.between(1, 3)).alias("total_podiums_recorded")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    cols = ["total_races", "total_drivers", "total_constructors", "total_circuits",
            "first_season", "latest_season", "total_wins_recorded", "total_podiums_recorded"]
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


# ---------------------------------------------------------------- jobs over a data folder

def run_typed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race results with the number text (position, milliseconds, fastest lap) parsed."""
    return typed_results(RaceTables(spark, data_dir).results)


def run_typed_sprint_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sprint results with the number text (position, milliseconds, fastest lap) parsed."""
    return typed_results(RaceTables(spark, data_dir).sprint_results)


def run_lookup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points each race result would score under the fixed modern scoring table."""
    return result_points(RaceTables(spark, data_dir).results)


def run_failure_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return failure_statuses(RaceTables(spark, data_dir).status_codes)


def run_season_last_races(spark: SparkSession, data_dir: str) -> DataFrame:
    return season_last_races(RaceTables(spark, data_dir).races)


def run_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return summary_stats(t.races, t.drivers, t.constructors, t.circuits, t.results)


# ---------------------------------------------------------------- check SQL (DuckDB)

def _typed_sql(table: str) -> str:
    return f"""
SELECT resultId, raceId, driverId, constructorId, grid, positionOrder, points, laps, statusId,
       {sql.whole_number('position')} AS rank,
       {sql.whole_number('milliseconds', 'BIGINT')} AS race_ms,
       {sql.whole_number('fastestLap')} AS fastest_lap,
       {sql.whole_number('position')} IS NOT NULL AS classified
FROM {table}
"""


TYPED_RESULTS_SQL = _typed_sql("results")
TYPED_SPRINT_RESULTS_SQL = _typed_sql("sprint_results")

LOOKUP_POINTS_SQL = f"""
SELECT resultId, raceId, driverId, constructorId, positionOrder,
       {sql.lookup_points('positionOrder')} AS lookup_points
FROM results
"""

FAILURE_STATUSES_SQL = f"""
SELECT statusId, status, {sql.failure('status')} AS is_failure FROM status_codes
"""

SEASON_LAST_RACES_SQL = "SELECT year, max(raceId) AS last_raceId FROM races GROUP BY year"

SUMMARY_STATS_SQL = """
SELECT (SELECT count(*) FROM races) AS total_races,
       (SELECT count(*) FROM drivers) AS total_drivers,
       (SELECT count(*) FROM constructors) AS total_constructors,
       (SELECT count(*) FROM circuits) AS total_circuits,
       (SELECT min(year) FROM races) AS first_season,
       (SELECT max(year) FROM races) AS latest_season,
       (SELECT count(*) FROM results WHERE positionOrder = 1) AS total_wins_recorded,
       (SELECT count(*) FROM results WHERE positionOrder BETWEEN 1 AND 3) AS total_podiums_recorded
"""
