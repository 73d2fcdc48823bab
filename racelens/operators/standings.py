"""Running championship points, and a check of published standings against results.

A championship table after a race is the running total of race and sprint
points (and race wins) of each driver -- or each constructor, over all its
cars -- in that series and season.  The queries here compute it with one
running-sum window partitioned by (seriesId, year, driver or constructor)
and ordered by round -- a partition is one entrant's season in one series,
bounded by the calendar.

Checking a published standings row needs the running total "as of" its
round, even for a driver who did not race that round.  Instead of a range
join, result rows and standings rows are stacked in one frame (standings
rows carry zero points and sort after the results of the same round), so
the running sum read on a standings row is exactly the total up to and
including its round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import classified_win
from ..sources.tables import RaceTables


def _race_points(results: DataFrame, sprint_results: DataFrame,
                 entrant: str = "driverId") -> DataFrame:
    """(raceId, entrant) -> points scored in the race and its sprint, and race wins."""
    win = classified_win().cast("int")
    race = results.select("raceId", entrant, "points", win.alias("win"))
    sprint = sprint_results.select("raceId", entrant, "points", F.lit(0).alias("win"))
    return (race.unionByName(sprint).groupBy("raceId", entrant)
            .agg(F.sum("points").alias("race_points"), F.sum("win").alias("race_wins")))


def _season_order(entrant: str = "driverId") -> Window:
    return (Window.partitionBy("seriesId", "year", entrant)
            .orderBy("round", "kind", "raceId")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def _points_progression(results: DataFrame, sprint_results: DataFrame, races: DataFrame,
                        entrant: str) -> DataFrame:
    calendar = races.select("raceId", "seriesId", "year", "round")
    per_race = _race_points(results, sprint_results, entrant).join(calendar, "raceId").withColumn(
        "kind", F.lit(0))
    w = _season_order(entrant)
    return per_race.select(
        "raceId", entrant, "seriesId", "year", "round", "race_points",
        F.sum("race_points").over(w).alias("season_points"),
        F.sum("race_wins").over(w).cast("bigint").alias("season_wins"))


def driver_points_progression(results: DataFrame, sprint_results: DataFrame,
                              races: DataFrame) -> DataFrame:
    """Per race and driver: points scored there and the running season totals of the series."""
    return _points_progression(results, sprint_results, races, "driverId")


def constructor_points_progression(results: DataFrame, sprint_results: DataFrame,
                                   races: DataFrame) -> DataFrame:
    """Per race and constructor: points of all its cars there and the running season totals."""
    return _points_progression(results, sprint_results, races, "constructorId")


def _consistency(standings: DataFrame, row_id: str, entrant: str, results: DataFrame,
                 sprint_results: DataFrame, races: DataFrame) -> DataFrame:
    """Published standings rows next to the entrant's totals recomputed as of their round."""
    calendar = races.select("raceId", "seriesId", "year", "round")
    scored = (_race_points(results, sprint_results, entrant).join(calendar, "raceId")
              .select("raceId", entrant, "seriesId", "year", "round", "race_points",
                      "race_wins", F.lit(0).alias("kind"),
                      F.lit(None).cast("bigint").alias(row_id),
                      F.lit(None).cast("decimal(10,2)").alias("published_points"),
                      F.lit(None).cast("int").alias("published_wins")))
    published = (standings.join(calendar, "raceId")
                 .select("raceId", entrant, "seriesId", "year", "round",
                         F.lit(None).cast("decimal(20,2)").alias("race_points"),
                         F.lit(None).cast("bigint").alias("race_wins"), F.lit(1).alias("kind"),
                         row_id, F.col("points").alias("published_points"),
                         F.col("wins").alias("published_wins")))
    w = _season_order(entrant)
    running = scored.unionByName(published).select(
        "*", F.coalesce(F.sum("race_points").over(w), F.lit(0)).cast("decimal(20,2)")
        .alias("recomputed_points"),
        F.coalesce(F.sum("race_wins").over(w), F.lit(0)).cast("bigint").alias("recomputed_wins"))
    return (running.filter(F.col("kind") == 1)
            .select(row_id, "raceId", entrant, "year", "round", "published_points",
                    "recomputed_points", "published_wins", "recomputed_wins",
                    ((F.col("published_points") == F.col("recomputed_points"))
                     & (F.col("published_wins") == F.col("recomputed_wins"))).alias("consistent")))


def standings_consistency(driver_standings: DataFrame, results: DataFrame,
                          sprint_results: DataFrame, races: DataFrame) -> DataFrame:
    """Every published driver standings row next to the totals recomputed from results."""
    return _consistency(driver_standings, "driverStandingsId", "driverId", results,
                        sprint_results, races)


def constructor_standings_consistency(constructor_standings: DataFrame, results: DataFrame,
                                      sprint_results: DataFrame, races: DataFrame) -> DataFrame:
    """Every published constructor standings row next to the team's totals recomputed from results.

    A team's points are those of all its cars in the race and the sprint; its
    wins are its race results with finishing order 1 and position 1.
    """
    return _consistency(constructor_standings, "constructorStandingsId", "constructorId",
                        results, sprint_results, races)


# ---------------------------------------------------------------- jobs over a data folder

def run_driver_points_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return driver_points_progression(t.results, t.sprint_results, t.races)


def run_constructor_points_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return constructor_points_progression(t.results, t.sprint_results, t.races)


def run_standings_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return standings_consistency(t.driver_standings, t.results, t.sprint_results, t.races)


def run_constructor_standings_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return constructor_standings_consistency(t.constructor_standings, t.results, t.sprint_results,
                                             t.races)


# ---------------------------------------------------------------- check SQL (DuckDB)

def _per_race_sql(entrant: str) -> str:
    return f"""
SELECT raceId, {entrant}, sum(points) AS race_points, sum(win) AS race_wins FROM (
  SELECT raceId, {entrant}, points,
         CASE WHEN positionOrder = 1 AND regexp_full_match(trim(position), '[+-]?[0-9]+')
                   AND TRY_CAST(trim(position) AS INTEGER) = 1 THEN 1 ELSE 0 END AS win
  FROM results
  UNION ALL SELECT raceId, {entrant}, points, 0 FROM sprint_results) u
GROUP BY raceId, {entrant}
"""


def _progression_sql(entrant: str) -> str:
    return f"""
WITH p AS (SELECT p.*, ra.seriesId, ra.year, ra.round
           FROM ({_per_race_sql(entrant)}) p JOIN races ra ON ra.raceId = p.raceId)
SELECT a.raceId, a.{entrant}, a.seriesId, a.year, a.round,
       CAST(a.race_points AS DECIMAL(20,2)) AS race_points,
       (SELECT CAST(sum(b.race_points) AS DECIMAL(30,2)) FROM p b
        WHERE b.seriesId = a.seriesId AND b.year = a.year AND b.{entrant} = a.{entrant}
          AND b.round <= a.round) AS season_points,
       (SELECT CAST(sum(b.race_wins) AS BIGINT) FROM p b
        WHERE b.seriesId = a.seriesId AND b.year = a.year AND b.{entrant} = a.{entrant}
          AND b.round <= a.round) AS season_wins
FROM p a
"""


DRIVER_POINTS_PROGRESSION_SQL = _progression_sql("driverId")

CONSTRUCTOR_POINTS_PROGRESSION_SQL = _progression_sql("constructorId")


def _consistency_sql(table: str, row_id: str, entrant: str) -> str:
    return f"""
WITH p AS (SELECT p.*, ra.seriesId, ra.year, ra.round
           FROM ({_per_race_sql(entrant)}) p JOIN races ra ON ra.raceId = p.raceId),
s AS (SELECT s.*, ra.seriesId, ra.year, ra.round
      FROM {table} s JOIN races ra ON ra.raceId = s.raceId),
c AS (
  SELECT s.{row_id}, s.raceId, s.{entrant}, s.year, s.round,
         s.points AS published_points,
         CAST(coalesce((SELECT sum(p.race_points) FROM p WHERE p.seriesId = s.seriesId
                        AND p.year = s.year AND p.{entrant} = s.{entrant} AND p.round <= s.round), 0)
              AS DECIMAL(20,2)) AS recomputed_points,
         s.wins AS published_wins,
         CAST(coalesce((SELECT sum(p.race_wins) FROM p WHERE p.seriesId = s.seriesId
                        AND p.year = s.year AND p.{entrant} = s.{entrant} AND p.round <= s.round), 0)
              AS BIGINT) AS recomputed_wins
  FROM s)
SELECT *, published_points = recomputed_points AND published_wins = recomputed_wins AS consistent
FROM c
"""


STANDINGS_CONSISTENCY_SQL = _consistency_sql("driver_standings", "driverStandingsId", "driverId")

CONSTRUCTOR_STANDINGS_CONSISTENCY_SQL = _consistency_sql(
    "constructor_standings", "constructorStandingsId", "constructorId")
