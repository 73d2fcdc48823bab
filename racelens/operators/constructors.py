"""Constructor (team) analytics under the fixed scoring table: seasons, decades, rivals, pairings.

Season totals are aggregated per (constructorId, year) before any ranking or
pairing, so windows and the rival self join run over at most one row per
team and season.  The constructors list is a fixed reference table and is
broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import sql
from ..functions.columns import (FAILURE_KEYWORDS, MODERN_POINTS, full_name, half_up_div,
                                 is_failure, lookup_points, pct)
from ..sources.tables import RaceTables

ALL_YEARS = (1950, 2024)


def _team_names(constructors: DataFrame) -> DataFrame:
    return F.broadcast(constructors.select("constructorId", F.col("name").alias("constructor_name")))


def season_totals(results: DataFrame, races: DataFrame, years: tuple[int, int] | None = ALL_YEARS,
                  table: Sequence[int] = MODERN_POINTS) -> DataFrame:
    """(constructorId, year, total_points): fixed-table points summed over all series of a year."""
    season = races.select("raceId", "year")
    if years is not None:
        season = season.filter(F.col("year").between(*years))
    return (results.join(season, "raceId").groupBy("constructorId", "year")
            .agg(F.sum(lookup_points("positionOrder", table)).cast("bigint").alias("total_points")))


def constructor_season_points(results: DataFrame, races: DataFrame, constructors: DataFrame,
                              years: tuple[int, int] = ALL_YEARS,
                              table: Sequence[int] = MODERN_POINTS) -> DataFrame:
    """Every constructor's season total and its rank in the season (ties share, gaps follow)."""
    ranked = season_totals(results, races, years, table).withColumn(
        "championship_position",
        F.rank().over(Window.partitionBy("year").orderBy(F.desc("total_points"))))
    return ranked.join(_team_names(constructors), "constructorId").select(
        "year", "constructorId", "constructor_name", "total_points", "championship_position")


def constructor_champions(results: DataFrame, races: DataFrame, constructors: DataFrame,
                          years: tuple[int, int] = ALL_YEARS,
                          table: Sequence[int] = MODERN_POINTS) -> DataFrame:
    """The top constructor of each season, tied leaders all kept."""
    return (constructor_season_points(results, races, constructors, years, table)
            .filter(F.col("championship_position") == 1)
            .select("year", "constructorId", "constructor_name", "total_points")
            .orderBy("year", "constructorId"))


def _season_rates(results: DataFrame, races: DataFrame, years: tuple[int, int],
                  table: Sequence[int]) -> DataFrame:
    race_count = (races.filter(F.col("year").between(*years)).groupBy("year")
                  .agg(F.count(F.lit(1)).alias("race_count")))
    return season_totals(results, races, years, table).join(race_count, "year")


def constructor_season_avg_points(results: DataFrame, races: DataFrame, constructors: DataFrame,
                                  years: tuple[int, int] = ALL_YEARS,
                                  table: Sequence[int] = MODERN_POINTS) -> DataFrame:
    """Season points divided by the number of races held that season (all series)."""
    return (_season_rates(results, races, years, table)
            .join(_team_names(constructors), "constructorId")
            .select("constructorId", "constructor_name", "year", "total_points", "race_count",
                    half_up_div("total_points", "race_count").alias("avg_points_per_race")))


def top_avg_points_per_race(results: DataFrame, races: DataFrame, constructors: DataFrame,
                            n: int = 5, years: tuple[int, int] = ALL_YEARS,
                            table: Sequence[int] = MODERN_POINTS) -> DataFrame:
    """The ``n`` constructors with the highest mean over their seasons of points per race held.

    The mean across seasons is rounded half-up to 2 places.  Season rates are
    kept to 18 places; rounding their mean to 15 first undoes what they lack, so that
    a mean of exactly 0.125 gives 0.13.
    """
    rate = (F.col("total_points").cast("decimal(20,0)")
            / F.col("race_count").cast("decimal(19,0)"))
    per_team = (_season_rates(results, races, years, table)
                .groupBy("constructorId").agg(F.avg(rate).alias("mean_rate")))
    return (per_team.join(_team_names(constructors), "constructorId")
            .select("constructorId", "constructor_name",
                    F.round(F.round("mean_rate", 15), 2).cast("decimal(20,2)").alias("avg_points_across_seasons"))
            .orderBy(F.desc("avg_points_across_seasons"), "constructorId").limit(n))


def constructor_decade_points(results: DataFrame, races: DataFrame, constructors: DataFrame,
                              years: tuple[int, int] = ALL_YEARS,
                              table: Sequence[int] = MODERN_POINTS) -> DataFrame:
    """Fixed-table points per constructor and decade with the rank inside the decade."""
    season = (races.filter(F.col("year").between(*years))
              .select("raceId", (F.floor(F.col("year") / 10) * 10).cast("bigint").alias("decade")))
    ranked = (results.join(season, "raceId").groupBy("constructorId", "decade")
              .agg(F.sum(lookup_points("positionOrder", table)).cast("bigint").alias("total_points"))
              .withColumn("decade_rank",
                          F.rank().over(Window.partitionBy("decade").orderBy(F.desc("total_points")))))
    return ranked.join(_team_names(constructors), "constructorId").select(
        "decade", "constructorId", "constructor_name", "total_points", "decade_rank")


def decade_champions(results: DataFrame, races: DataFrame, constructors: DataFrame,
                     years: tuple[int, int] = ALL_YEARS,
                     table: Sequence[int] = MODERN_POINTS) -> DataFrame:
    """The top constructor of each decade, ties kept."""
    return (constructor_decade_points(results, races, constructors, years, table)
            .filter(F.col("decade_rank") == 1)
            .select("decade", "constructorId", "constructor_name", "total_points")
            .orderBy("decade", "constructorId"))


def constructor_head_to_head(results: DataFrame, races: DataFrame, constructors: DataFrame,
                             table: Sequence[int] = MODERN_POINTS) -> DataFrame:
    """For each ordered pair of constructors: seasons both scored in and who had more points.

    The pairing is an equi join on the year of two season-total tables, i.e.
    at most (constructors per season)^2 rows per season; the constructor list
    is a fixed table, which bounds it.  A tied season counts as a B win.
    """
    names = _team_names(constructors)
    season = season_totals(results, races, None, table).join(names.select("constructorId"),
                                                             "constructorId", "left_semi")
    a = season.select(F.col("constructorId").alias("constructor_A_id"), "year",
                      F.col("total_points").alias("pa"))
    b = season.select(F.col("constructorId").alias("constructor_B_id"), "year",
                      F.col("total_points").alias("pb"))
    pairs = (a.join(b, "year").filter(F.col("constructor_A_id") != F.col("constructor_B_id"))
             .groupBy("constructor_A_id", "constructor_B_id")
             .agg(F.count(F.lit(1)).alias("seasons_compared"),
                  F.count_if(F.col("pa") > F.col("pb")).alias("A_wins")))
    name_a = names.select(F.col("constructorId").alias("constructor_A_id"),
                          F.col("constructor_name").alias("constructor_A"))
    name_b = names.select(F.col("constructorId").alias("constructor_B_id"),
                          F.col("constructor_name").alias("constructor_B"))
    return (pairs.join(name_a, "constructor_A_id").join(name_b, "constructor_B_id")
            .select("constructor_A_id", "constructor_A", "constructor_B_id", "constructor_B",
                    "seasons_compared", "A_wins",
                    (F.col("seasons_compared") - F.col("A_wins")).alias("B_wins"))
            .orderBy(F.desc("A_wins"), F.desc("seasons_compared"), "constructor_A_id",
                     "constructor_B_id"))


def constructor_dnf_stats(results: DataFrame, races: DataFrame, status_codes: DataFrame,
                          constructors: DataFrame,
                          keywords: Sequence[str] = FAILURE_KEYWORDS) -> DataFrame:
    """Per constructor and season: results, failure results and their share -- team reliability.

    A failure is a status containing one of ``keywords`` ignoring case, as in
    the driver failure statistics; results with an unknown status are left
    out.  Every results row counts, so each car of a team counts.  Rows are
    reduced per (race, team) before the season is attached.
    """
    flags = F.broadcast(status_codes.select("statusId",
                                            is_failure("status", keywords).alias("failed")))
    per_race = (results.join(flags, "statusId").groupBy("raceId", "constructorId")
                .agg(F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("dnf")))
    per_season = (per_race.join(races.select("raceId", "year"), "raceId")
                  .groupBy("constructorId", "year")
                  .agg(F.sum("n").alias("total_results"), F.sum("dnf").alias("dnf_count")))
    return per_season.join(_team_names(constructors), "constructorId").select(
        "constructorId", "constructor_name", "year", "total_results", "dnf_count",
        pct("dnf_count", "total_results").alias("dnf_percentage"))


def _combo_totals(results: DataFrame, drivers: DataFrame, constructors: DataFrame,
                  table: Sequence[int]) -> DataFrame:
    po = F.col("positionOrder")
    per = results.groupBy("driverId", "constructorId").agg(
        F.count(F.lit(1)).alias("races_together"),
        F.sum(lookup_points("positionOrder", table)).cast("bigint").alias("total_points"),
        F.count_if(po == 1).alias("wins"),
        F.count_if(po.between(1, 3)).alias("podiums"),
        F.sum(po).alias("finish_sum"))
    return (per.join(drivers.select("driverId", "forename", "surname"), "driverId")
            .join(_team_names(constructors), "constructorId")
            .withColumn("combo_name", F.concat(full_name(), F.lit(" - "), F.col("constructor_name"))))


_COMBO_COLUMNS = ["driverId", "constructorId", "forename", "surname", "constructor_name",
                  "combo_name", "races_together", "total_points", "wins", "podiums"]


def driver_constructor_combos(results: DataFrame, drivers: DataFrame, constructors: DataFrame,
                              table: Sequence[int] = MODERN_POINTS) -> DataFrame:
    """Totals for every driver and constructor pairing over classified-order rows."""
    return (_combo_totals(results.filter(F.col("positionOrder") > 0), drivers, constructors, table)
            .select(*_COMBO_COLUMNS,
                    half_up_div("finish_sum", "races_together").alias("avg_finish_position")))


def top_driver_constructor_combos(results: DataFrame, drivers: DataFrame,
                                  constructors: DataFrame, n: int = 20,
                                  table: Sequence[int] = MODERN_POINTS) -> DataFrame:
    """The ``n`` driver and constructor pairings with the most fixed-table points."""
    return (_combo_totals(results, drivers, constructors, table).select(*_COMBO_COLUMNS)
            .orderBy(F.desc("total_points"), "driverId", "constructorId").limit(n))


def constructor_circuit_totals(results: DataFrame, races: DataFrame, constructors: DataFrame,
                               circuits: DataFrame, status_codes: DataFrame,
                               keywords: Sequence[str] = FAILURE_KEYWORDS) -> DataFrame:
    """Totals by constructor, circuit and season, with every subtotal down to one grand total.

    A key left out of a subtotal is null.  Results are first summed per constructor and race,
    so the eight levels are built from those sums and not from the result rows.
    """
    keys = ["constructorId", "circuitId", "year"]
    failure_ids = status_codes.filter(is_failure("status", keywords)).select("statusId").distinct()
    failed = failure_ids.withColumn("failed", F.lit(1))
    per_race = (results.join(F.broadcast(failed), "statusId", "left")
                .groupBy("constructorId", "raceId")
                .agg(F.count(F.lit(1)).alias("entries"),
                     F.count_if(F.col("positionOrder") == 1).alias("wins"),
                     F.count_if(F.col("positionOrder").between(1, 3)).alias("podiums"),
                     F.sum("points").alias("points"), F.count("failed").alias("failures")))
    known = (per_race.join(races.select("raceId", "circuitId", "year"), "raceId")
             .join(constructors.select("constructorId"), "constructorId", "left_semi")
             .join(circuits.select("circuitId"), "circuitId", "left_semi"))
    totals = known.cube(*keys).agg(
        F.count_distinct("raceId").alias("races"),
        *(F.sum(c).cast("decimal(20,2)" if c == "points" else "bigint").alias(c)
          for c in ("entries", "wins", "podiums", "points", "failures")))
    return (totals.join(constructors.select("constructorId", F.col("name").alias("constructor_name")),
                        "constructorId", "left")
            .join(circuits.select("circuitId", F.col("name").alias("circuit_name")), "circuitId", "left")
            .select(*keys, "constructor_name", "circuit_name", "entries", "races", "wins", "podiums",
                    "points", "failures"))


# ---------------------------------------------------------------- jobs over a data folder

def run_constructor_season_points(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return constructor_season_points(t.results, t.races, t.constructors)


def run_constructor_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return constructor_champions(t.results, t.races, t.constructors)


def run_constructor_season_avg_points(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return constructor_season_avg_points(t.results, t.races, t.constructors)


def run_top_avg_points_per_race(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return top_avg_points_per_race(t.results, t.races, t.constructors)


def run_constructor_decade_points(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return constructor_decade_points(t.results, t.races, t.constructors)


def run_decade_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return decade_champions(t.results, t.races, t.constructors)


def run_constructor_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return constructor_head_to_head(t.results, t.races, t.constructors)


def run_constructor_dnf_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return constructor_dnf_stats(t.results, t.races, t.status_codes, t.constructors)


def run_driver_constructor_combos(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return driver_constructor_combos(t.results, t.drivers, t.constructors)


def run_top_driver_constructor_combos(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return top_driver_constructor_combos(t.results, t.drivers, t.constructors)


def run_constructor_circuit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of constructors at circuits by season, with all subtotals."""
    t = RaceTables(spark, data_dir)
    return constructor_circuit_totals(t.results, t.races, t.constructors, t.circuits, t.status_codes)


# ---------------------------------------------------------------- check SQL (DuckDB)

_LP = sql.lookup_points("r.positionOrder")

_SEASON_TOTALS = f"""
SELECT r.constructorId, ra.year, CAST(sum({_LP}) AS BIGINT) AS total_points
FROM results r JOIN races ra ON ra.raceId = r.raceId
WHERE ra.year BETWEEN 1950 AND 2024
GROUP BY r.constructorId, ra.year
"""

CONSTRUCTOR_SEASON_POINTS_SQL = f"""
SELECT s.year, s.constructorId, c.name AS constructor_name, s.total_points,
       CAST(1 + (SELECT count(*) FROM ({_SEASON_TOTALS}) o
                 WHERE o.year = s.year AND o.total_points > s.total_points) AS INTEGER)
         AS championship_position
FROM ({_SEASON_TOTALS}) s JOIN constructors c ON c.constructorId = s.constructorId
"""

CONSTRUCTOR_CHAMPIONS_SQL = f"""
SELECT year, constructorId, constructor_name, total_points
FROM ({CONSTRUCTOR_SEASON_POINTS_SQL}) t WHERE championship_position = 1
ORDER BY year, constructorId
"""

_RACE_COUNT = """
SELECT year, count(*) AS race_count FROM races WHERE year BETWEEN 1950 AND 2024 GROUP BY year
"""

CONSTRUCTOR_SEASON_AVG_POINTS_SQL = f"""
SELECT s.constructorId, c.name AS constructor_name, s.year, s.total_points, n.race_count,
       {sql.half_up('s.total_points', 'n.race_count')} AS avg_points_per_race
FROM ({_SEASON_TOTALS}) s JOIN ({_RACE_COUNT}) n ON n.year = s.year
JOIN constructors c ON c.constructorId = s.constructorId
"""

# Season rates are kept as integers scaled by 10^18 (rounded half-up), the
# precision the Spark plan carries, and only their mean is rounded.
TOP_AVG_POINTS_PER_RACE_SQL = f"""
WITH rate AS (
  SELECT s.constructorId,
         (2 * CAST(s.total_points AS HUGEINT) * CAST(1000000000000000000 AS HUGEINT)
          + n.race_count) // (2 * n.race_count) AS v
  FROM ({_SEASON_TOTALS}) s JOIN ({_RACE_COUNT}) n ON n.year = s.year)
SELECT r.constructorId, c.name AS constructor_name,
       {sql.half_up('(2 * sum(r.v) + 1000 * count(*)) // (2000 * count(*))', 'CAST(1000000000000000 AS HUGEINT)')}
         AS avg_points_across_seasons
FROM rate r JOIN constructors c ON c.constructorId = r.constructorId
GROUP BY r.constructorId, c.name
ORDER BY avg_points_across_seasons DESC, r.constructorId LIMIT 5
"""

_DECADE_TOTALS = f"""
SELECT r.constructorId, CAST(floor(ra.year / 10) * 10 AS BIGINT) AS decade,
       CAST(sum({_LP}) AS BIGINT) AS total_points
FROM results r JOIN races ra ON ra.raceId = r.raceId
WHERE ra.year BETWEEN 1950 AND 2024
GROUP BY r.constructorId, CAST(floor(ra.year / 10) * 10 AS BIGINT)
"""

CONSTRUCTOR_DECADE_POINTS_SQL = f"""
SELECT s.decade, s.constructorId, c.name AS constructor_name, s.total_points,
       CAST(1 + (SELECT count(*) FROM ({_DECADE_TOTALS}) o
                 WHERE o.decade = s.decade AND o.total_points > s.total_points) AS INTEGER)
         AS decade_rank
FROM ({_DECADE_TOTALS}) s JOIN constructors c ON c.constructorId = s.constructorId
"""

DECADE_CHAMPIONS_SQL = f"""
SELECT decade, constructorId, constructor_name, total_points
FROM ({CONSTRUCTOR_DECADE_POINTS_SQL}) t WHERE decade_rank = 1
ORDER BY decade, constructorId
"""

CONSTRUCTOR_DNF_STATS_SQL = f"""
WITH c AS (
  SELECT r.constructorId, co.name AS constructor_name, ra.year, count(*) AS total_results,
         count(*) FILTER (WHERE {sql.failure('s.status')}) AS dnf_count
  FROM results r JOIN status_codes s ON s.statusId = r.statusId
  JOIN races ra ON ra.raceId = r.raceId
  JOIN constructors co ON co.constructorId = r.constructorId
  GROUP BY r.constructorId, co.name, ra.year)
SELECT constructorId, constructor_name, year, total_results, dnf_count,
       {sql.pct('dnf_count', 'total_results')} AS dnf_percentage
FROM c
"""

CONSTRUCTOR_HEAD_TO_HEAD_SQL = f"""
WITH s AS (
  SELECT r.constructorId, ra.year, sum({_LP}) AS pts
  FROM results r JOIN races ra ON ra.raceId = r.raceId
  WHERE r.constructorId IN (SELECT constructorId FROM constructors)
  GROUP BY r.constructorId, ra.year)
SELECT a.constructorId AS constructor_A_id, ca.name AS constructor_A,
       b.constructorId AS constructor_B_id, cb.name AS constructor_B,
       count(*) AS seasons_compared,
       count(*) FILTER (WHERE a.pts > b.pts) AS A_wins,
       count(*) - count(*) FILTER (WHERE a.pts > b.pts) AS B_wins
FROM s a JOIN s b ON a.year = b.year AND a.constructorId <> b.constructorId
JOIN constructors ca ON ca.constructorId = a.constructorId
JOIN constructors cb ON cb.constructorId = b.constructorId
GROUP BY a.constructorId, ca.name, b.constructorId, cb.name
ORDER BY A_wins DESC, seasons_compared DESC, constructor_A_id, constructor_B_id
"""

_COMBOS = f"""
SELECT r.driverId, r.constructorId, d.forename, d.surname, c.name AS constructor_name,
       d.forename || ' ' || d.surname || ' - ' || c.name AS combo_name,
       count(*) AS races_together, CAST(sum({_LP}) AS BIGINT) AS total_points,
       count(*) FILTER (WHERE r.positionOrder = 1) AS wins,
       count(*) FILTER (WHERE r.positionOrder BETWEEN 1 AND 3) AS podiums,
       {sql.half_up('sum(r.positionOrder)', 'count(*)')} AS avg_finish_position
FROM results r JOIN drivers d ON d.driverId = r.driverId
JOIN constructors c ON c.constructorId = r.constructorId
"""

_COMBO_GROUP = "GROUP BY r.driverId, r.constructorId, d.forename, d.surname, c.name"

DRIVER_CONSTRUCTOR_COMBOS_SQL = f"{_COMBOS} WHERE r.positionOrder > 0 {_COMBO_GROUP}"

TOP_DRIVER_CONSTRUCTOR_COMBOS_SQL = f"""
SELECT driverId, constructorId, forename, surname, constructor_name, combo_name,
       races_together, total_points, wins, podiums
FROM ({_COMBOS} {_COMBO_GROUP}) t
ORDER BY total_points DESC, driverId, constructorId LIMIT 20
"""

CONSTRUCTOR_CIRCUIT_TOTALS_SQL = f"""
WITH r AS (SELECT r.*, ra.circuitId, ra.year, coalesce({sql.failure()}, false) AS failed
           FROM results r JOIN races ra USING (raceId) LEFT JOIN status_codes USING (statusId)
           WHERE constructorId IN (SELECT constructorId FROM constructors)
             AND circuitId IN (SELECT circuitId FROM circuits)),
t AS (SELECT constructorId, circuitId, year, count(*) AS entries, count(DISTINCT raceId) AS races,
             count(*) FILTER (positionOrder = 1) AS wins,
             count(*) FILTER (positionOrder BETWEEN 1 AND 3) AS podiums,
             CAST(sum(points) AS DECIMAL(20,2)) AS points, count(*) FILTER (failed) AS failures
      FROM r GROUP BY CUBE (constructorId, circuitId, year))
SELECT constructorId, circuitId, year, c.name AS constructor_name, ci.name AS circuit_name,
       entries, races, wins, podiums, points, failures
FROM t LEFT JOIN constructors c USING (constructorId) LEFT JOIN circuits ci USING (circuitId)
"""
