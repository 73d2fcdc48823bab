"""Season points read from published standings: when a title was decided, and what a total is made of.

All windows hold one race's standings, one season's calendar or one constructor's season.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import RaceTables

SEASON = ("seriesId", "year")


def _leads(driver_standings: DataFrame) -> DataFrame:
    """Per race the leader of the standings and the points by which that driver leads all others."""
    first = Window.partitionBy("raceId").orderBy("position", "driverId", "driverStandingsId")
    rows = driver_standings.select(
        "raceId", "driverId", "points",
        F.first(F.struct("driverId", "points")).over(first).alias("leader"))
    others = F.max(F.when(F.col("driverId") != F.col("leader.driverId"), F.col("points")))
    return rows.groupBy("raceId", "leader").agg(others.alias("next")).select(
        "raceId", "leader.driverId",
        (F.col("leader.points") - F.coalesce("next", F.lit(0).cast("decimal(10,2)"))).alias("lead_points"))


def title_deciding_races(driver_standings: DataFrame, races: DataFrame, results: DataFrame,
                         sprint_results: DataFrame) -> DataFrame:
    """Per season the first race after which the leader could not be caught any more.

    A race still to come is worth the most points that one result of the season
    scored, and the same again for its sprint if it has one.  A title still open at the last race is
    decided there; a season whose last race has no standings then has no row.
    """
    best = results.groupBy("raceId").agg(F.max("points").alias("race_best"))
    best_sprint = sprint_results.groupBy("raceId").agg(
        F.max("points").alias("sprint_best"), F.lit(1).alias("has_sprint"))
    season = Window.partitionBy(*SEASON)
    later = season.orderBy("round").rangeBetween(1, Window.unboundedFollowing)

    def to_win(most: str, count: str) -> Column:
        return F.coalesce(F.max(most).over(season), F.lit(0)) * F.coalesce(F.col(count), F.lit(0))

    calendar = (races.select("raceId", *SEASON, "round").join(best, "raceId", "left").join(best_sprint, "raceId", "left")
                .withColumns({"races_left": F.count(F.lit(1)).over(later), "sprints_left": F.sum("has_sprint").over(later)})
                .withColumn("to_win", to_win("race_best", "races_left") + to_win("sprint_best", "sprints_left")))
    decided = calendar.join(_leads(driver_standings), "raceId").filter("lead_points > to_win OR races_left = 0")
    return decided.groupBy(*SEASON).agg(
        F.min(F.struct("round", "raceId", "races_left", "driverId", "lead_points")).alias("d")).select(
        *SEASON, "d.raceId", "d.round", "d.races_left", "d.driverId", "d.lead_points")


def constructor_points_ledger(constructor_standings: DataFrame, constructor_results: DataFrame,
                              sprint_results: DataFrame, races: DataFrame) -> DataFrame:
    """Each published constructor total as carried-over, race and sprint points and an adjustment.

    Standings and scores of a constructor's season are stacked, so that one window gives both
    the total published before and the points scored since then.
    """
    def scored(rows: DataFrame, kind: str) -> DataFrame:
        return rows.groupBy("raceId", "constructorId").agg(F.sum("points").alias(kind))

    published = constructor_standings.select("raceId", "constructorId", F.struct(
        "constructorStandingsId", "raceId", "points").alias("row"))
    stacked = (published.unionByName(scored(constructor_results, "race"), allowMissingColumns=True)
               .unionByName(scored(sprint_results, "sprint"), allowMissingColumns=True)
               .join(races.select("raceId", *SEASON, "round"), "raceId"))
    season = Window.partitionBy(*SEASON, "constructorId").orderBy("round")
    so_far = season.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = season.rangeBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("decimal(20,2)")
    summed = stacked.withColumns({kind: F.coalesce(F.sum(kind).over(so_far).cast("decimal(20,2)"), zero)
                                  for kind in ("race", "sprint")})
    entry = F.when(F.col("row").isNotNull(), F.struct(
        "round", "row.constructorStandingsId", "row.points", "race", "sprint"))
    parts = summed.withColumn("last", F.max(entry).over(before)).filter("row IS NOT NULL").select(
        "row.constructorStandingsId", "row.raceId", "constructorId",
        F.coalesce("last.points", zero).cast("decimal(10,2)").alias("carried_over"),
        *((F.col(kind) - F.coalesce(f"last.{kind}", zero)).cast("decimal(20,2)").alias(f"{kind}_points")
          for kind in ("race", "sprint")), "row.points")
    adjustment = F.col("points") - F.col("carried_over") - F.col("race_points") - F.col("sprint_points")
    return parts.select("constructorStandingsId", "raceId", "constructorId", "carried_over", "race_points",
                        "sprint_points", adjustment.cast("decimal(22,2)").alias("adjustment"), "points")


# ---------------------------------------------------------------- jobs over a data folder

def run_title_deciding_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """The race that decided the title of every season."""
    t = RaceTables(spark, data_dir)
    return title_deciding_races(t.driver_standings, t.races, t.results, t.sprint_results)


def run_constructor_points_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parts of every published constructor total."""
    t = RaceTables(spark, data_dir)
    return constructor_points_ledger(t.constructor_standings, t.constructor_results, t.sprint_results, t.races)


# ---------------------------------------------------------------- check SQL (DuckDB)

TITLE_DECIDING_RACES_SQL = """
WITH lead AS (
  SELECT s.raceId, s.driverId, s.points - coalesce((SELECT max(o.points) FROM driver_standings o
           WHERE o.raceId = s.raceId AND o.driverId <> s.driverId), 0) AS lead_points
  FROM driver_standings s
  QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY position, driverId, driverStandingsId) = 1),
most AS (
  SELECT seriesId, year,
         coalesce(max((SELECT max(points) FROM results r WHERE r.raceId = ra.raceId)), 0) AS race_best,
         coalesce(max((SELECT max(points) FROM sprint_results r WHERE r.raceId = ra.raceId)), 0) AS sprint_best
  FROM races ra GROUP BY ALL),
ahead AS (
  SELECT a.raceId, count(b.raceId) AS races_left,
         count(b.raceId) FILTER (b.raceId IN (SELECT raceId FROM sprint_results)) AS sprints_left
  FROM races a LEFT JOIN races b ON b.seriesId = a.seriesId AND b.year = a.year AND b.round > a.round
  GROUP BY a.raceId)
SELECT ra.seriesId, ra.year, ra.raceId, ra.round, races_left, driverId, CAST(lead_points AS DECIMAL(11,2)) AS lead_points
FROM races ra JOIN lead USING (raceId) JOIN ahead USING (raceId) JOIN most USING (seriesId, year)
WHERE lead_points > races_left * race_best + sprints_left * sprint_best OR races_left = 0
QUALIFY row_number() OVER (PARTITION BY ra.seriesId, ra.year ORDER BY ra.round, ra.raceId) = 1
"""

CONSTRUCTOR_POINTS_LEDGER_SQL = """
WITH s AS (SELECT cs.*, seriesId, year, round FROM constructor_standings cs JOIN races USING (raceId)),
p AS (SELECT s.*, q.round AS last_round, coalesce(q.points, 0) AS carried_over
      FROM s LEFT JOIN s q ON q.seriesId = s.seriesId AND q.year = s.year AND q.constructorId = s.constructorId
                          AND q.round < s.round
      QUALIFY row_number() OVER (PARTITION BY s.constructorStandingsId
                                 ORDER BY q.round DESC NULLS LAST, q.constructorStandingsId DESC) = 1),
scored AS (
  SELECT 1 AS race, raceId, constructorId, points FROM constructor_results
  UNION ALL SELECT 0, raceId, constructorId, points FROM sprint_results),
c AS (SELECT scored.*, seriesId, year, round FROM scored JOIN races USING (raceId)),
t AS (SELECT p.constructorStandingsId, coalesce(sum(c.points) FILTER (race = 1), 0) AS race_points,
             coalesce(sum(c.points) FILTER (race = 0), 0) AS sprint_points
      FROM p LEFT JOIN c ON c.seriesId = p.seriesId AND c.year = p.year AND c.constructorId = p.constructorId
                        AND c.round <= p.round AND c.round > coalesce(p.last_round, -1)
      GROUP BY ALL)
SELECT constructorStandingsId, raceId, constructorId, carried_over, race_points, sprint_points,
       points - carried_over - race_points - sprint_points AS adjustment, points
FROM p JOIN t USING (constructorStandingsId)
"""
