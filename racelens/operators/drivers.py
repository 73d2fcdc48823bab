"""Driver-level analytics: career totals, re-scored points, failures, grid gains, team-mates.

Every operator aggregates the fact table first and attaches driver names
afterwards, so the join with ``drivers`` sees one row per driver (or driver
and season) instead of one per result.  The hot driver who starts every race
is harmless: aggregations combine map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import sql
from ..functions.columns import (FAILURE_KEYWORDS, MODERN_POINTS, full_name, half_up_div,
                                 is_failure, lookup_points, pct, whole_number)
from ..sources.tables import RaceTables
from .results import season_last_races


def driver_details(drivers: DataFrame) -> DataFrame:
    """Driver id with ``driver_name`` = forename, space, surname as stored."""
    return drivers.select("driverId", full_name().alias("driver_name"), "forename", "surname")


def _names(drivers: DataFrame) -> DataFrame:
    return drivers.select("driverId", full_name().alias("driver_name"))


# ---------------------------------------------------------------- career totals

def driver_career_stats(results: DataFrame, drivers: DataFrame,
                        null_rank: str = "exclude") -> DataFrame:
    """Result rows, wins, podiums and top-ten finishes per driver.

    ``null_rank="exclude"``: an unclassified result (position marker) is no
    place.  ``null_rank="zero"``: it reads as rank 0, which counts as a podium
    and a points finish but never a win -- the reading of career tables that
    compare the text position with numbers directly.  Ordered by wins
    descending, then driverId.
    """
    rank = whole_number("position")
    if null_rank == "zero":
        rank = F.coalesce(rank, F.lit(0))
        podium, points_finish = rank <= 3, rank <= 10
    elif null_rank == "exclude":
        podium, points_finish = rank.between(1, 3), rank.between(1, 10)
    else:
        raise ValueError(f"null_rank must be 'exclude' or 'zero', not {null_rank!r}")
    per_driver = results.groupBy("driverId").agg(
        F.count(F.lit(1)).alias("total_races"),
        F.count_if(rank == 1).alias("wins"),
        F.count_if(podium).alias("podiums"),
        F.count_if(points_finish).alias("points_finishes"),
    )
    return (per_driver.join(_names(drivers), "driverId")
            .select("driverId", "driver_name", "total_races", "wins", "podiums", "points_finishes")
            .orderBy(F.desc("wins"), "driverId"))


def driver_normalized_points(results: DataFrame, drivers: DataFrame,
                             table: Sequence[int] = MODERN_POINTS) -> DataFrame:
    """Career points re-scored with one fixed table by finishing order, with wins and races."""
    per_driver = results.groupBy("driverId").agg(
        F.sum(lookup_points("positionOrder", table)).cast("bigint").alias("normalized_total_points"),
        F.count_if(F.col("positionOrder") == 1).alias("total_wins"),
        F.count(F.lit(1)).alias("total_races"),
    )
    return per_driver.join(_names(drivers), "driverId").select(
        "driverId", "driver_name", "normalized_total_points", "total_wins", "total_races")


def top_normalized_points(results: DataFrame, drivers: DataFrame, n: int = 10,
                          table: Sequence[int] = MODERN_POINTS) -> DataFrame:
    """The ``n`` drivers with the most re-scored career points (ties by driverId)."""
    return (driver_normalized_points(results, drivers, table)
            .orderBy(F.desc("normalized_total_points"), "driverId").limit(n)
            .select("driverId", "driver_name", "normalized_total_points", "total_wins"))


def driver_yearly_progression(driver_standings: DataFrame, races: DataFrame, drivers: DataFrame,
                              since: int = 2010) -> DataFrame:
    """Published points and rank of each driver after the last race of every season >= ``since``."""
    last = season_last_races(races).filter(F.col("year") >= since)
    final = driver_standings.join(F.broadcast(last), driver_standings["raceId"] == last["last_raceId"])
    return (final.join(_names(drivers), "driverId")
            .select("driverStandingsId", "driverId", "driver_name", "year", "points",
                    F.col("position").alias("final_rank"))
            .orderBy("driver_name", "year", "driverStandingsId"))


# ---------------------------------------------------------------- failures

def failure_flags(status_codes: DataFrame, keywords: Sequence[str] = FAILURE_KEYWORDS) -> DataFrame:
    """(statusId, is_failure) for the fixed status list, marked for broadcast."""
    return F.broadcast(status_codes.select("statusId", is_failure("status", keywords).alias("is_failure")))


def driver_dnf_stats(results: DataFrame, status_codes: DataFrame, drivers: DataFrame,
                     keywords: Sequence[str] = FAILURE_KEYWORDS) -> DataFrame:
    """Failure results per driver and their share of all results (unknown statuses dropped)."""
    per_driver = (results.join(failure_flags(status_codes, keywords), "statusId")
                  .groupBy("driverId").agg(F.count(F.lit(1)).alias("total_races"),
                                           F.count_if("is_failure").alias("dnf_count")))
    return per_driver.join(_names(drivers), "driverId").select(
        "driverId", "driver_name", "total_races", "dnf_count",
        pct("dnf_count", "total_races").alias("dnf_percentage"))


def top_dnf_rate(results: DataFrame, status_codes: DataFrame, drivers: DataFrame, n: int = 20,
                 keywords: Sequence[str] = FAILURE_KEYWORDS) -> DataFrame:
    """The ``n`` drivers with the most failure results."""
    return (driver_dnf_stats(results, status_codes, drivers, keywords)
            .orderBy(F.desc("dnf_count"), F.desc("dnf_percentage"), "driverId").limit(n))


# ---------------------------------------------------------------- grid versus finish

def _started(results: DataFrame) -> DataFrame:
    """Results of cars that started from the grid (grid 0 is a pit-lane start)."""
    return results.filter((F.col("grid") > 0) & (F.col("positionOrder") > 0))


def _in_years(results: DataFrame, races: DataFrame, years: tuple[int, int]) -> DataFrame:
    season = races.filter(F.col("year").between(*years)).select("raceId", "year")
    return results.join(season, "raceId")


def driver_grid_performance(results: DataFrame, races: DataFrame, drivers: DataFrame,
                            years: tuple[int, int] = (2019, 2024)) -> DataFrame:
    """Per driver and season: races, mean places gained, mean grid and mean finish."""
    per = (_in_years(_started(results), races, years).groupBy("driverId", "year").agg(
        F.count(F.lit(1)).alias("races_counted"),
        F.sum(F.col("grid") - F.col("positionOrder")).alias("gain"),
        F.sum("grid").alias("grid_sum"),
        F.sum("positionOrder").alias("finish_sum")))
    return per.join(_names(drivers), "driverId").select(
        "driverId", "driver_name", "year", "races_counted",
        half_up_div("gain", "races_counted").alias("avg_positions_gained"),
        half_up_div("grid_sum", "races_counted").alias("avg_grid_position"),
        half_up_div("finish_sum", "races_counted").alias("avg_finish_position"))


def top_grid_gain(results: DataFrame, races: DataFrame, drivers: DataFrame,
                  years: tuple[int, int] = (2019, 2024), min_races: int = 20,
                  n: int = 10) -> DataFrame:
    """The ``n`` drivers with the best mean grid-to-finish gain over ``years``."""
    per = (_in_years(_started(results), races, years).groupBy("driverId").agg(
        F.count(F.lit(1)).alias("races"),
        F.sum(F.col("grid") - F.col("positionOrder")).alias("gain"))
        .filter(F.col("races") >= min_races))
    return (per.join(_names(drivers), "driverId")
            .select("driverId", "driver_name", "races",
                    half_up_div("gain", "races").alias("avg_positions_gained"))
            .orderBy(F.desc("avg_positions_gained"), "driverId").limit(n))


def _grid_vs_finish_totals(results: DataFrame, drivers: DataFrame) -> DataFrame:
    per = _started(results).groupBy("driverId").agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("grid").alias("grid_sum"),
        F.sum("positionOrder").alias("finish_sum"),
        F.sum(F.col("positionOrder") - F.col("grid")).alias("change_sum"),
        F.count_if(F.col("positionOrder") > F.col("grid")).alias("races_lost_positions"),
        F.count_if(F.col("positionOrder") < F.col("grid")).alias("races_gained_positions"))
    return per.join(_names(drivers), "driverId")


def driver_grid_vs_finish(results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per driver over grid starts: mean grid, finish and change; races with places lost or gained."""
    return _grid_vs_finish_totals(results, drivers).select(
        "driverId", "driver_name", "total_races",
        half_up_div("grid_sum", "total_races").alias("avg_qualifying_pos"),
        half_up_div("finish_sum", "total_races").alias("avg_finish_position"),
        half_up_div("change_sum", "total_races").alias("avg_position_change"),
        "races_lost_positions", "races_gained_positions")


def drivers_losing_positions(results: DataFrame, drivers: DataFrame,
                             min_races: int = 30) -> DataFrame:
    """Drivers with at least ``min_races`` grid starts whose rounded mean loss is above zero."""
    return (_grid_vs_finish_totals(results, drivers)
            .filter(F.col("total_races") >= min_races)
            .select("driverId", "driver_name", "total_races",
                    half_up_div("grid_sum", "total_races").alias("avg_qualifying_pos"),
                    half_up_div("finish_sum", "total_races").alias("avg_finish_position"),
                    half_up_div("change_sum", "total_races").alias("avg_position_loss"))
            .filter(F.col("avg_position_loss") > 0)
            .orderBy(F.desc("total_races"), "driverId"))


# ---------------------------------------------------------------- team-mates

def teammate_battles(results: DataFrame, races: DataFrame,
                     years: tuple[int, int] = (2019, 2024)) -> DataFrame:
    """Per driver: team-mate battles and battles won, without materialising the pairs.

    A battle is an ordered pair of result rows (A, B) of one race and one
    constructor with different drivers; A wins when its finishing order is
    lower.  Rows are first collapsed to (race, team, driver, order) with a
    multiplicity, so repeated rows multiply battles as pairs would.  Then, per
    row, ``battles = team rows - own rows`` and ``wins = team rows behind it -
    own rows behind it``, both read from running counts over the finishing
    order inside the (race, team) partition.  Work is linear in the results;
    a self join would be quadratic in the cars per team.
    """
    # One shuffle: rows are hash-partitioned by (race, team), which already
    # satisfies the collapse to (race, team, driver, order) and both windows.
    rows = (_in_years(results.filter(F.col("positionOrder") > 0), races, years)
            .repartition("raceId", "constructorId")
            .groupBy("raceId", "constructorId", "driverId", "positionOrder")
            .agg(F.count(F.lit(1)).alias("m")))
    team = Window.partitionBy("raceId", "constructorId").orderBy("positionOrder")
    own = Window.partitionBy("raceId", "constructorId", "driverId").orderBy("positionOrder")
    whole = Window.unboundedPreceding, Window.unboundedFollowing
    upto = Window.unboundedPreceding, Window.currentRow
    counted = rows.select(
        "driverId", "m",
        F.sum("m").over(team.rowsBetween(*whole)).alias("team_rows"),
        F.sum("m").over(team.rangeBetween(*upto)).alias("team_upto"),
        F.sum("m").over(own.rowsBetween(*whole)).alias("own_rows"),
        F.sum("m").over(own.rangeBetween(*upto)).alias("own_upto"))
    behind_others = ((F.col("team_rows") - F.col("team_upto"))
                     - (F.col("own_rows") - F.col("own_upto")))
    return counted.groupBy("driverId").agg(
        F.sum(F.col("m") * behind_others).cast("bigint").alias("wins"),
        F.sum(F.col("m") * (F.col("team_rows") - F.col("own_rows"))).cast("bigint").alias("battles"))


def teammate_comparison(results: DataFrame, races: DataFrame, drivers: DataFrame,
                        years: tuple[int, int] = (2019, 2024)) -> DataFrame:
    """Each driver's record against team-mates: battles, wins and win percentage."""
    per = teammate_battles(results, races, years).filter(F.col("battles") > 0)
    return per.join(_names(drivers), "driverId").select(
        "driverId", "driver_name",
        F.col("wins").alias("times_beaten_teammate"), F.col("wins").alias("wins_vs_teammate"),
        F.col("battles").alias("total_teammate_battles"),
        pct("wins", "battles").alias("teammate_win_percentage"))


def teammate_wins(results: DataFrame, races: DataFrame, drivers: DataFrame,
                  years: tuple[int, int] = (2019, 2024)) -> DataFrame:
    """How often each driver finished ahead of a team-mate, most first; drivers without wins absent."""
    per = teammate_battles(results, races, years).filter(F.col("wins") > 0)
    return (per.join(_names(drivers), "driverId")
            .select("driverId", "driver_name", F.col("wins").alias("times_beaten_teammate"))
            .orderBy(F.desc("times_beaten_teammate"), "driverId"))


# ---------------------------------------------------------------- jobs over a data folder

def run_driver_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return driver_details(RaceTables(spark, data_dir).drivers)


def run_driver_career_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return driver_career_stats(t.results, t.drivers)


def run_driver_career_stats_null_as_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career totals per driver with an unclassified result read as rank zero."""
    t = RaceTables(spark, data_dir)
    return driver_career_stats(t.results, t.drivers, null_rank="zero")


def run_driver_normalized_points(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return driver_normalized_points(t.results, t.drivers)


def run_top_normalized_points(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return top_normalized_points(t.results, t.drivers)


def run_driver_yearly_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return driver_yearly_progression(t.driver_standings, t.races, t.drivers)


def run_driver_dnf_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return driver_dnf_stats(t.results, t.status_codes, t.drivers)


def run_top_dnf_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return top_dnf_rate(t.results, t.status_codes, t.drivers)


def run_driver_grid_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return driver_grid_performance(t.results, t.races, t.drivers)


def run_top_grid_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return top_grid_gain(t.results, t.races, t.drivers)


def run_teammate_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return teammate_comparison(t.results, t.races, t.drivers)


def run_teammate_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return teammate_wins(t.results, t.races, t.drivers)


def run_driver_grid_vs_finish(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return driver_grid_vs_finish(t.results, t.drivers)


def run_drivers_losing_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return drivers_losing_positions(t.results, t.drivers)


# ---------------------------------------------------------------- check SQL (DuckDB)

_RANK = sql.whole_number("r.position")

DRIVER_DETAILS_SQL = f"""
SELECT driverId, {sql.name('d')} AS driver_name, forename, surname FROM drivers d
"""

DRIVER_CAREER_STATS_SQL = f"""
SELECT r.driverId, {sql.name()} AS driver_name, count(*) AS total_races,
       count(*) FILTER (WHERE rk = 1) AS wins,
       count(*) FILTER (WHERE rk BETWEEN 1 AND 3) AS podiums,
       count(*) FILTER (WHERE rk BETWEEN 1 AND 10) AS points_finishes
FROM (SELECT r.driverId, {_RANK} AS rk FROM results r) r JOIN drivers d ON d.driverId = r.driverId
GROUP BY r.driverId, d.forename, d.surname
ORDER BY wins DESC, r.driverId
"""

DRIVER_CAREER_STATS_NULL_AS_ZERO_SQL = f"""
SELECT r.driverId, {sql.name()} AS driver_name, count(*) AS total_races,
       count(*) FILTER (WHERE rk = 1) AS wins,
       count(*) FILTER (WHERE rk <= 3) AS podiums,
       count(*) FILTER (WHERE rk <= 10) AS points_finishes
FROM (SELECT r.driverId, coalesce({_RANK}, 0) AS rk FROM results r) r
JOIN drivers d ON d.driverId = r.driverId
GROUP BY r.driverId, d.forename, d.surname
ORDER BY wins DESC, r.driverId
"""

DRIVER_NORMALIZED_POINTS_SQL = f"""
SELECT r.driverId, {sql.name()} AS driver_name,
       CAST(sum({sql.lookup_points('r.positionOrder')}) AS BIGINT) AS normalized_total_points,
       count(*) FILTER (WHERE r.positionOrder = 1) AS total_wins, count(*) AS total_races
FROM results r JOIN drivers d ON d.driverId = r.driverId
GROUP BY r.driverId, d.forename, d.surname
"""

TOP_NORMALIZED_POINTS_SQL = f"""
SELECT driverId, driver_name, normalized_total_points, total_wins
FROM ({DRIVER_NORMALIZED_POINTS_SQL}) t
ORDER BY normalized_total_points DESC, driverId LIMIT 10
"""

DRIVER_YEARLY_PROGRESSION_SQL = f"""
SELECT s.driverStandingsId, s.driverId, {sql.name()} AS driver_name, l.year, s.points,
       s.position AS final_rank
FROM driver_standings s
JOIN {sql.LAST_RACES} l ON s.raceId = l.last_raceId
JOIN drivers d ON d.driverId = s.driverId
WHERE l.year >= 2010
ORDER BY driver_name, l.year, s.driverStandingsId
"""

DRIVER_DNF_STATS_SQL = f"""
SELECT r.driverId, {sql.name()} AS driver_name, count(*) AS total_races,
       count(*) FILTER (WHERE {sql.failure('s.status')}) AS dnf_count,
       {sql.pct(f"count(*) FILTER (WHERE {sql.failure('s.status')})", 'count(*)')} AS dnf_percentage
FROM results r JOIN status_codes s ON s.statusId = r.statusId
JOIN drivers d ON d.driverId = r.driverId
GROUP BY r.driverId, d.forename, d.surname
"""

TOP_DNF_RATE_SQL = f"""
SELECT * FROM ({DRIVER_DNF_STATS_SQL}) t
ORDER BY dnf_count DESC, dnf_percentage DESC, driverId LIMIT 20
"""

_STARTED_IN_YEARS = """
FROM results r JOIN races ra ON ra.raceId = r.raceId JOIN drivers d ON d.driverId = r.driverId
WHERE r.grid > 0 AND r.positionOrder > 0 AND ra.year BETWEEN 2019 AND 2024
"""

DRIVER_GRID_PERFORMANCE_SQL = f"""
SELECT r.driverId, {sql.name()} AS driver_name, ra.year, count(*) AS races_counted,
       {sql.half_up('sum(r.grid - r.positionOrder)', 'count(*)')} AS avg_positions_gained,
       {sql.half_up('sum(r.grid)', 'count(*)')} AS avg_grid_position,
       {sql.half_up('sum(r.positionOrder)', 'count(*)')} AS avg_finish_position
{_STARTED_IN_YEARS}
GROUP BY r.driverId, d.forename, d.surname, ra.year
"""

TOP_GRID_GAIN_SQL = f"""
SELECT r.driverId, {sql.name()} AS driver_name, count(*) AS races,
       {sql.half_up('sum(r.grid - r.positionOrder)', 'count(*)')} AS avg_positions_gained
{_STARTED_IN_YEARS}
GROUP BY r.driverId, d.forename, d.surname
HAVING count(*) >= 20
ORDER BY avg_positions_gained DESC, r.driverId LIMIT 10
"""

_BATTLES = """
SELECT a.driverId, count(*) AS battles,
       count(*) FILTER (WHERE a.positionOrder < b.positionOrder) AS wins
FROM results a
JOIN results b ON a.raceId = b.raceId AND a.constructorId = b.constructorId
                AND a.driverId <> b.driverId
JOIN races ra ON ra.raceId = a.raceId
WHERE a.positionOrder > 0 AND b.positionOrder > 0 AND ra.year BETWEEN 2019 AND 2024
GROUP BY a.driverId
"""

TEAMMATE_COMPARISON_SQL = f"""
SELECT t.driverId, {sql.name()} AS driver_name, t.wins AS times_beaten_teammate,
       t.wins AS wins_vs_teammate, t.battles AS total_teammate_battles,
       {sql.pct('t.wins', 't.battles')} AS teammate_win_percentage
FROM ({_BATTLES}) t JOIN drivers d ON d.driverId = t.driverId
"""

TEAMMATE_WINS_SQL = f"""
SELECT t.driverId, {sql.name()} AS driver_name, t.wins AS times_beaten_teammate
FROM ({_BATTLES}) t JOIN drivers d ON d.driverId = t.driverId
WHERE t.wins > 0
ORDER BY times_beaten_teammate DESC, t.driverId
"""

_GRID_VS_FINISH = f"""
SELECT r.driverId, {sql.name()} AS driver_name, count(*) AS total_races,
       {sql.half_up('sum(r.grid)', 'count(*)')} AS avg_qualifying_pos,
       {sql.half_up('sum(r.positionOrder)', 'count(*)')} AS avg_finish_position,
       {sql.half_up('sum(r.positionOrder - r.grid)', 'count(*)')} AS avg_position_change,
       count(*) FILTER (WHERE r.positionOrder > r.grid) AS races_lost_positions,
       count(*) FILTER (WHERE r.positionOrder < r.grid) AS races_gained_positions
FROM results r JOIN drivers d ON d.driverId = r.driverId
WHERE r.grid > 0 AND r.positionOrder > 0
GROUP BY r.driverId, d.forename, d.surname
"""

DRIVER_GRID_VS_FINISH_SQL = _GRID_VS_FINISH

DRIVERS_LOSING_POSITIONS_SQL = f"""
SELECT driverId, driver_name, total_races, avg_qualifying_pos, avg_finish_position,
       avg_position_change AS avg_position_loss
FROM ({_GRID_VS_FINISH}) t
WHERE total_races >= 30 AND avg_position_change > 0
ORDER BY total_races DESC, driverId
"""
