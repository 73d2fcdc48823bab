"""Championship trends: mid-season leaders, repeat titles, final-standings gaps.

"Last race of a season" is the race with the largest raceId of the year
(:func:`racelens.operators.results.season_last_races`).  Leaders are picked
with ``max`` over a (points, -id) struct -- an ordinary aggregate that
combines map-side -- rather than a window over a whole season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import sql
from ..functions.columns import full_name
from ..sources.tables import RaceTables
from .results import season_last_races


def _leader(points: str, name_col: str = "driver_name", id_col: str = "driverId"):
    """max over (points, -id): the highest total, ties to the lowest id; nulls never lead."""
    return F.max(F.when(F.col(points).isNotNull(),
                        F.struct(F.col(points).alias("pts"), (-F.col(id_col)).alias("neg_id"),
                                 F.col(id_col).alias("id"), F.col(name_col).alias("name"))))


def season_leaders(results: DataFrame, races: DataFrame, drivers: DataFrame, since: int = 2010,
                   checkpoint_round: int = 10) -> DataFrame:
    """Per year: the points leader over rounds <= ``checkpoint_round`` and over the whole season.

    Points are the stored results points of existing drivers (sprints are
    not included).  Years lacking either leader are absent.
    """
    season = races.filter(F.col("year") >= since).select("raceId", "year", "round")
    totals = (results.join(season, "raceId").groupBy("year", "driverId").agg(
        F.sum(F.when(F.col("round") <= checkpoint_round, F.col("points"))).alias("first_half"),
        F.sum("points").alias("season")))
    named = totals.join(drivers.select("driverId", full_name().alias("driver_name")), "driverId")
    leaders = named.groupBy("year").agg(_leader("first_half").alias("fh"),
                                        _leader("season").alias("fs"))
    return leaders.filter(F.col("fh").isNotNull() & F.col("fs").isNotNull())


def championship_leadership(results: DataFrame, races: DataFrame, drivers: DataFrame,
                            since: int = 2010, checkpoint_round: int = 10) -> DataFrame:
    """Leader after ``checkpoint_round`` rounds against the season's top scorer, per year."""
    return season_leaders(results, races, drivers, since, checkpoint_round).select(
        "year",
        F.col("fh.id").alias("first_half_leader_id"), F.col("fh.name").alias("first_half_leader"),
        F.col("fh.pts").alias("first_half_points"),
        F.col("fs.id").alias("season_champion_id"), F.col("fs.name").alias("season_champion"),
        F.col("fs.pts").alias("full_season_points"),
        F.when(F.col("fh.id") == F.col("fs.id"), "Same").otherwise("Different")
        .alias("leadership_consistency"))


def midseason_leader_vs_champion(results: DataFrame, races: DataFrame, drivers: DataFrame,
                                 since: int = 2010, checkpoint_round: int = 10) -> DataFrame:
    """Names of the mid-season leader and the season's top scorer, by year."""
    return (season_leaders(results, races, drivers, since, checkpoint_round)
            .select("year", F.col("fh.name").alias("first_half_leader"),
                    F.col("fs.name").alias("season_champion"))
            .orderBy("year"))


def _final_constructor_standings(constructor_standings: DataFrame, races: DataFrame,
                                 constructors: DataFrame) -> DataFrame:
    """Standings rows at each year's last race for existing constructors, numbered by points."""
    last = season_last_races(races)
    final = (constructor_standings.join(F.broadcast(last), constructor_standings["raceId"] == last["last_raceId"])
             .join(F.broadcast(constructors.select("constructorId",
                                                   F.col("name").alias("constructor_name"))),
                   "constructorId"))
    order = Window.partitionBy("year").orderBy(F.desc("points"), "constructorId")
    return final.withColumn("championship_position", F.row_number().over(order))


def back_to_back_constructor_titles(constructor_standings: DataFrame, races: DataFrame,
                                    constructors: DataFrame) -> DataFrame:
    """Constructors first in the final published standings of a season and of the one before."""
    last = season_last_races(races)
    titles = (constructor_standings.filter(F.col("position") == 1)
              .join(F.broadcast(last), constructor_standings["raceId"] == last["last_raceId"])
              .select("year", "constructorId"))
    previous = titles.select((F.col("year") + 1).alias("year"), "constructorId")
    return (titles.join(previous, ["year", "constructorId"], "left_semi")
            .join(F.broadcast(constructors.select("constructorId",
                                                  F.col("name").alias("constructor_name"))),
                  "constructorId")
            .select(F.col("year").alias("current_year"), "constructorId", "constructor_name")
            .orderBy("current_year", "constructorId"))


def title_fight_gaps(constructor_standings: DataFrame, races: DataFrame, constructors: DataFrame,
                     top: int = 3) -> DataFrame:
    """Top ``top`` constructors of each final standings with gaps to the next below and to the leader."""
    kept = _final_constructor_standings(constructor_standings, races, constructors).filter(
        F.col("championship_position") <= top)
    order = Window.partitionBy("year").orderBy("championship_position")
    return kept.select(
        "year", "constructorId", "constructor_name", "points", "championship_position",
        (F.col("points") - F.lead("points").over(order)).alias("gap_to_next_below"),
        (F.first("points").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("points")).alias("points_behind_leader"))


def close_title_deciders(constructor_standings: DataFrame, races: DataFrame,
                         constructors: DataFrame, max_gap: float = 10) -> DataFrame:
    """Seasons whose final top two constructors finished within ``max_gap`` points."""
    top2 = _final_constructor_standings(constructor_standings, races, constructors).filter(
        F.col("championship_position") <= 2)
    pos = F.col("championship_position")
    pair = top2.groupBy("year").agg(
        F.max(F.when(pos == 1, F.struct("constructor_name", "points"))).alias("w"),
        F.max(F.when(pos == 2, F.struct("constructor_name", "points"))).alias("r"))
    return (pair.filter(F.col("w").isNotNull() & F.col("r").isNotNull())
            .select("year", F.col("w.constructor_name").alias("winner"),
                    F.col("r.constructor_name").alias("runner_up"),
                    F.col("w.points").alias("winner_pts"), F.col("r.points").alias("runner_up_pts"),
                    (F.col("w.points") - F.col("r.points")).alias("point_gap"))
            .filter(F.col("point_gap") <= max_gap)
            .orderBy("year"))


# ---------------------------------------------------------------- jobs over a data folder

def run_championship_leadership(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return championship_leadership(t.results, t.races, t.drivers)


def run_midseason_leader_vs_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return midseason_leader_vs_champion(t.results, t.races, t.drivers)


def run_back_to_back_constructor_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return back_to_back_constructor_titles(t.constructor_standings, t.races, t.constructors)


def run_title_fight_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return title_fight_gaps(t.constructor_standings, t.races, t.constructors)


def run_close_title_deciders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return close_title_deciders(t.constructor_standings, t.races, t.constructors)


# ---------------------------------------------------------------- check SQL (DuckDB)

_DRIVER_TOTALS = f"""
SELECT ra.year, r.driverId, {sql.name()} AS driver_name,
       CAST(sum(r.points) FILTER (WHERE ra.round <= 10) AS DECIMAL(20,2)) AS first_half,
       CAST(sum(r.points) AS DECIMAL(20,2)) AS season
FROM results r JOIN races ra ON ra.raceId = r.raceId JOIN drivers d ON d.driverId = r.driverId
WHERE ra.year >= 2010
GROUP BY ra.year, r.driverId, d.forename, d.surname
"""

_LEADERS = f"""
WITH t AS ({_DRIVER_TOTALS}),
fh AS (SELECT year, driverId, driver_name, first_half,
              row_number() OVER (PARTITION BY year ORDER BY first_half DESC, driverId) AS rn
       FROM t WHERE first_half IS NOT NULL),
fs AS (SELECT year, driverId, driver_name, season,
              row_number() OVER (PARTITION BY year ORDER BY season DESC, driverId) AS rn
       FROM t)
SELECT fh.year, fh.driverId AS first_half_leader_id, fh.driver_name AS first_half_leader,
       fh.first_half AS first_half_points, fs.driverId AS season_champion_id,
       fs.driver_name AS season_champion, fs.season AS full_season_points,
       CASE WHEN fh.driverId = fs.driverId THEN 'Same' ELSE 'Different' END
         AS leadership_consistency
FROM fh JOIN fs ON fh.year = fs.year AND fh.rn = 1 AND fs.rn = 1
"""

CHAMPIONSHIP_LEADERSHIP_SQL = _LEADERS

MIDSEASON_LEADER_VS_CHAMPION_SQL = f"""
SELECT year, first_half_leader, season_champion FROM ({_LEADERS}) l ORDER BY year
"""

BACK_TO_BACK_CONSTRUCTOR_TITLES_SQL = f"""
WITH titles AS (
  SELECT l.year, s.constructorId FROM constructor_standings s
  JOIN {sql.LAST_RACES} l ON s.raceId = l.last_raceId WHERE s.position = 1)
SELECT t.year AS current_year, t.constructorId, c.name AS constructor_name
FROM titles t JOIN constructors c ON c.constructorId = t.constructorId
WHERE EXISTS (SELECT 1 FROM titles p WHERE p.constructorId = t.constructorId AND p.year = t.year - 1)
ORDER BY current_year, t.constructorId
"""

_FINAL_STANDINGS = f"""
SELECT l.year, s.constructorId, c.name AS constructor_name, s.points,
       CAST(row_number() OVER (PARTITION BY l.year ORDER BY s.points DESC, s.constructorId)
            AS INTEGER) AS championship_position
FROM constructor_standings s JOIN {sql.LAST_RACES} l ON s.raceId = l.last_raceId
JOIN constructors c ON c.constructorId = s.constructorId
"""

TITLE_FIGHT_GAPS_SQL = f"""
WITH f AS ({_FINAL_STANDINGS})
SELECT a.year, a.constructorId, a.constructor_name, a.points, a.championship_position,
       CAST(a.points - b.points AS DECIMAL(11,2)) AS gap_to_next_below,
       CAST(t.points - a.points AS DECIMAL(11,2)) AS points_behind_leader
FROM f a
LEFT JOIN f b ON b.year = a.year AND b.championship_position = a.championship_position + 1
          AND b.championship_position <= 3
JOIN f t ON t.year = a.year AND t.championship_position = 1
WHERE a.championship_position <= 3
"""

CLOSE_TITLE_DECIDERS_SQL = f"""
WITH f AS ({_FINAL_STANDINGS})
SELECT a.year, a.constructor_name AS winner, b.constructor_name AS runner_up,
       a.points AS winner_pts, b.points AS runner_up_pts,
       CAST(a.points - b.points AS DECIMAL(11,2)) AS point_gap
FROM f a JOIN f b ON a.year = b.year AND a.championship_position = 1 AND b.championship_position = 2
WHERE a.points - b.points <= 10
ORDER BY a.year
"""
