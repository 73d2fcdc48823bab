"""Race and circuit analytics: retirements, net places gained, failure rates, venues, sprints.

Results are aggregated per race before they meet ``races``, and per circuit
before they meet ``circuits``; circuits and status codes are fixed reference
tables and are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import sql
from ..functions.columns import (FAILURE_KEYWORDS, FINISHED_STATUS_ID, classified_win, full_name,
                                 half_up_div, is_failure, pct, whole_number)
from ..sources.tables import RaceTables


def _circuit_names(circuits: DataFrame, *extra: str) -> DataFrame:
    return F.broadcast(circuits.select("circuitId", F.col("name").alias("circuit_name"), *extra))


def _race_info(races: DataFrame) -> DataFrame:
    return races.select("raceId", "year", F.col("name").alias("race_name"), "circuitId")


def _known_status(results: DataFrame, status_codes: DataFrame) -> DataFrame:
    return results.join(F.broadcast(status_codes.select("statusId")), "statusId", "left_semi")


# ---------------------------------------------------------------- retirements

def race_retirements(results: DataFrame, status_codes: DataFrame, races: DataFrame,
                     circuits: DataFrame, finished_id: int = FINISHED_STATUS_ID) -> DataFrame:
    """Per race: cars not classified as finishers, finishers and the non-finisher share.

    Any status other than ``finished_id`` is a retirement, so lapped cars
    count.  Finishers are counted over all the race's rows, before the
    retirement filter, so the share is a real proportion.
    """
    sid = F.col("statusId")
    per_race = (_known_status(results, status_codes).groupBy("raceId")
                .agg(F.count_if(sid > finished_id).alias("num_retirements"),
                     F.count_if(sid == finished_id).alias("finishers"))
                .filter(F.col("num_retirements") > 0))
    return (per_race.join(_race_info(races), "raceId").join(_circuit_names(circuits), "circuitId")
            .select("raceId", "year", "race_name", "circuit_name", "num_retirements", "finishers",
                    pct("num_retirements", F.col("num_retirements") + F.col("finishers"))
                    .alias("retirement_percentage")))


def top_retirement_races(results: DataFrame, status_codes: DataFrame, races: DataFrame,
                         n: int = 3, finished_id: int = FINISHED_STATUS_ID) -> DataFrame:
    """The ``n`` races with the most non-finished results (ties by raceId)."""
    per_race = (_known_status(results.filter(F.col("statusId") > finished_id), status_codes)
                .groupBy("raceId").agg(F.count(F.lit(1)).alias("num_retirements")))
    return (per_race.join(_race_info(races), "raceId")
            .select("raceId", "year", "race_name", "num_retirements")
            .orderBy(F.desc("num_retirements"), "raceId").limit(n))


# ---------------------------------------------------------------- places gained

def _grid_gain_per_race(results: DataFrame) -> DataFrame:
    started = results.filter((F.col("grid") > 0) & (F.col("positionOrder") > 0))
    return started.groupBy("raceId").agg(
        F.sum(F.col("grid") - F.col("positionOrder")).cast("bigint").alias("total_position_changes"),
        F.count(F.lit(1)).alias("total_classified_finishers"))


def race_overtakes(results: DataFrame, races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Per race: net places gained from grid to finish, summed and averaged over grid starters."""
    return (_grid_gain_per_race(results).join(_race_info(races), "raceId")
            .join(_circuit_names(circuits), "circuitId")
            .select("raceId", "year", "race_name", "circuit_name", "total_position_changes",
                    (F.col("total_position_changes") / F.col("total_classified_finishers"))
                    .cast("double").alias("avg_position_change"),
                    "total_classified_finishers"))


def top_overtake_races(results: DataFrame, races: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` races with the largest net gain of places (ties by raceId)."""
    return (_grid_gain_per_race(results).join(_race_info(races), "raceId")
            .select("raceId", "year", "race_name",
                    F.col("total_position_changes").alias("total_overtakes"))
            .orderBy(F.desc("total_overtakes"), "raceId").limit(n))


def grid_position_outcomes(results: DataFrame) -> DataFrame:
    """Per starting slot (grid > 0): starts, wins, podiums, their shares and the mean finish.

    A win is a result with finishing order 1 whose position is the number 1
    (a classified winner); a podium is a position of 1 to 3.  Every results
    row counts, repeats and second cars included.  One aggregate over the
    fact table, keyed by a value with a few dozen slots, combined map-side.
    """
    rank = whole_number("position")
    per_slot = (results.filter(F.col("grid") > 0).groupBy("grid").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(classified_win()).alias("wins"),
        F.count_if(rank.between(1, 3)).alias("podiums"),
        F.sum("positionOrder").alias("finish_sum")))
    return per_slot.select(
        "grid", "starts", "wins", "podiums",
        pct("wins", "starts").alias("win_percentage"),
        pct("podiums", "starts").alias("podium_percentage"),
        half_up_div("finish_sum", "starts").alias("avg_finish_position"))


# ---------------------------------------------------------------- failure rates per circuit

def circuit_dnf_rates(results: DataFrame, races: DataFrame, circuits: DataFrame,
                      status_codes: DataFrame, min_results: int = 50,
                      keywords: Sequence[str] = FAILURE_KEYWORDS) -> DataFrame:
    """Failure count and share per circuit with more than ``min_results`` results.

    Results with an unknown status count in the total but never as failures:
    the failure set is a broadcast list of status ids joined with a left join.
    """
    failing = F.broadcast(status_codes.filter(is_failure("status", keywords))
                          .select("statusId", F.lit(True).alias("failed")))
    per_race = (results.join(failing, "statusId", "left").groupBy("raceId")
                .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("failed")).alias("dnf")))
    per_circuit = (per_race.join(races.select("raceId", "circuitId"), "raceId")
                   .groupBy("circuitId").agg(F.sum("n").alias("total_results"),
                                             F.sum("dnf").alias("total_dnfs"))
                   .filter(F.col("total_results") > min_results))
    return per_circuit.join(_circuit_names(circuits, "country"), "circuitId").select(
        "circuitId", "circuit_name", "country", "total_results", "total_dnfs",
        pct("total_dnfs", "total_results").alias("dnf_percentage"))


def top_circuit_dnf_rates(results: DataFrame, races: DataFrame, circuits: DataFrame,
                          status_codes: DataFrame, n: int = 10, min_results: int = 50,
                          keywords: Sequence[str] = FAILURE_KEYWORDS) -> DataFrame:
    """The ``n`` circuits with the highest failure share (ties by circuitId)."""
    return (circuit_dnf_rates(results, races, circuits, status_codes, min_results, keywords)
            .select("circuitId", "circuit_name", "total_results", "total_dnfs", "dnf_percentage")
            .orderBy(F.desc("dnf_percentage"), "circuitId").limit(n))


# ---------------------------------------------------------------- drivers at circuits

def _venue_totals(results: DataFrame, races: DataFrame) -> DataFrame:
    po = F.col("positionOrder")
    return (results.join(races.select("raceId", "circuitId"), "raceId")
            .groupBy("driverId", "circuitId").agg(
                F.count(F.lit(1)).alias("starts"),
                F.sum("points").alias("total_points"),
                F.count_if(po == 1).alias("wins"),
                F.count_if(po.between(1, 3)).alias("podiums"),
                F.sum(po).alias("finish_sum"),
                F.sum("grid").alias("grid_sum")))


def driver_circuit_performance(results: DataFrame, races: DataFrame, circuits: DataFrame,
                               drivers: DataFrame) -> DataFrame:
    """Per driver and circuit over grid starts: starts, points, wins, podiums, mean finish and grid."""
    started = results.filter((F.col("grid") > 0) & (F.col("positionOrder") > 0))
    return (_venue_totals(started, races).join(_circuit_names(circuits), "circuitId")
            .join(drivers.select("driverId", full_name().alias("driver_name")), "driverId")
            .select("driverId", "driver_name", "circuitId", "circuit_name",
                    F.col("starts").alias("races_at_circuit"), "total_points", "wins", "podiums",
                    half_up_div("finish_sum", "starts").alias("avg_finish_position"),
                    half_up_div("grid_sum", "starts").alias("avg_grid_position")))


def busiest_circuit_name(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """One-row frame (venue) naming the circuit that held the most races (ties: lowest id)."""
    top = (races.groupBy("circuitId").agg(F.count(F.lit(1)).alias("n"))
           .join(circuits.select("circuitId", "name"), "circuitId")
           .agg(F.max(F.struct("n", (-F.col("circuitId")).alias("neg_id"), "name")).alias("top")))
    return top.select(F.col("top.name").alias("venue"))


def circuit_specialists(results: DataFrame, races: DataFrame, circuits: DataFrame,
                        drivers: DataFrame, venue: str | DataFrame = "Circuit de Monaco") -> DataFrame:
    """Each driver's record at one named circuit (name matched ignoring case), best first.

    ``venue`` is a circuit name, or a one-row frame with a ``venue`` column
    (see :func:`busiest_circuit_name`), which keeps the choice inside the plan.
    """
    if isinstance(venue, DataFrame):
        wanted = venue.select(F.lower("venue").alias("wanted"))
        matching = (circuits.join(F.broadcast(wanted), F.lower(circuits["name"]) == wanted["wanted"])
                    .select("circuitId", F.col("name").alias("circuit_name")))
    else:
        matching = circuits.filter(F.lower("name") == venue.lower()).select(
            "circuitId", F.col("name").alias("circuit_name"))
    at_venue = races.join(F.broadcast(matching.select("circuitId")), "circuitId")
    return (_venue_totals(results, at_venue).join(F.broadcast(matching), "circuitId")
            .join(drivers.select("driverId", full_name().alias("driver_name")), "driverId")
            .select("driverId", "driver_name", "circuitId", "circuit_name", "total_points",
                    "wins", "podiums", half_up_div("finish_sum", "starts").alias("avg_finish_position"),
                    F.col("starts").alias("total_races"))
            .orderBy(F.desc("total_points"), "driverId", "circuitId"))


# ---------------------------------------------------------------- sprint weekends

def _weekend_winners(races: DataFrame, sprint_results: DataFrame, results: DataFrame,
                     drivers: DataFrame, constructors: DataFrame, since: int) -> DataFrame:
    weekends = races.filter(F.col("year") >= since).select(
        "raceId", "year", "round", F.col("name").alias("race_name"))
    sprint = sprint_results.filter(F.col("positionOrder") == 1).select(
        "raceId", F.col("driverId").alias("sd"), F.col("constructorId").alias("sc"))
    race = results.filter(F.col("positionOrder") == 1).select(
        "raceId", F.col("driverId").alias("rd"), F.col("constructorId").alias("rc"))
    names = drivers.select("driverId", full_name().alias("n"))
    teams = F.broadcast(constructors.select("constructorId", F.col("name").alias("t")))
    return (weekends.join(sprint, "raceId").join(race, "raceId")
            .join(names.toDF("sd", "sprint_winner"), "sd")
            .join(names.toDF("rd", "race_winner"), "rd")
            .join(teams.toDF("sc", "sprint_team"), "sc")
            .join(teams.toDF("rc", "race_team"), "rc"))


def sprint_vs_race_winners(races: DataFrame, sprint_results: DataFrame, results: DataFrame,
                           drivers: DataFrame, constructors: DataFrame,
                           since: int = 2021) -> DataFrame:
    """Sprint winner against race winner per weekend: same driver, same team or different."""
    label = (F.when(F.col("sd") == F.col("rd"), "Same Driver")
             .when(F.col("sc") == F.col("rc"), "Same Team").otherwise("Different"))
    return (_weekend_winners(races, sprint_results, results, drivers, constructors, since)
            .orderBy("year", "round", "raceId", "sd", "rd", "sc", "rc")
            .select("raceId", "year", "round", "race_name", "sprint_winner", "sprint_team",
                    "race_winner", "race_team", label.alias("winner_comparison")))


def sprint_winner_match(races: DataFrame, sprint_results: DataFrame, results: DataFrame,
                        drivers: DataFrame, constructors: DataFrame, since: int = 2021) -> DataFrame:
    """Whether the sprint winner also won the race of the same weekend."""
    label = F.when(F.col("sd") == F.col("rd"), "Same").otherwise("Different")
    return (_weekend_winners(races, sprint_results, results, drivers, constructors, since)
            .orderBy("year", "round", "raceId", "sd", "rd", "sc", "rc")
            .select("raceId", "year", "race_name", "sprint_winner", "sprint_team", "race_winner",
                    "race_team", label.alias("sprint_vs_race_winner")))


# ---------------------------------------------------------------- jobs over a data folder

def run_race_retirements(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return race_retirements(t.results, t.status_codes, t.races, t.circuits)


def run_top_retirement_races(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return top_retirement_races(t.results, t.status_codes, t.races)


def run_race_overtakes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return race_overtakes(t.results, t.races, t.circuits)


def run_top_overtake_races(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return top_overtake_races(t.results, t.races)


def run_grid_position_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_position_outcomes(RaceTables(spark, data_dir).results)


def run_circuit_dnf_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return circuit_dnf_rates(t.results, t.races, t.circuits, t.status_codes)


def run_top_circuit_dnf_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return top_circuit_dnf_rates(t.results, t.races, t.circuits, t.status_codes)


def run_driver_circuit_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return driver_circuit_performance(t.results, t.races, t.circuits, t.drivers)


def run_circuit_specialists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specialists of the circuit that held the most races in the folder's data."""
    t = RaceTables(spark, data_dir)
    return circuit_specialists(t.results, t.races, t.circuits, t.drivers,
                               venue=busiest_circuit_name(t.races, t.circuits))


def run_sprint_vs_race_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return sprint_vs_race_winners(t.races, t.sprint_results, t.results, t.drivers, t.constructors)


def run_sprint_winner_match(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return sprint_winner_match(t.races, t.sprint_results, t.results, t.drivers, t.constructors)


# ---------------------------------------------------------------- check SQL (DuckDB)

RACE_RETIREMENTS_SQL = f"""
SELECT r.raceId, ra.year, ra.name AS race_name, c.name AS circuit_name,
       count(*) FILTER (WHERE r.statusId > 1) AS num_retirements,
       count(*) FILTER (WHERE r.statusId = 1) AS finishers,
       {sql.pct('count(*) FILTER (WHERE r.statusId > 1)',
                'count(*) FILTER (WHERE r.statusId > 1) + count(*) FILTER (WHERE r.statusId = 1)')}
         AS retirement_percentage
FROM results r JOIN races ra ON ra.raceId = r.raceId
JOIN circuits c ON c.circuitId = ra.circuitId
WHERE r.statusId IN (SELECT statusId FROM status_codes)
GROUP BY r.raceId, ra.year, ra.name, c.name
HAVING count(*) FILTER (WHERE r.statusId > 1) > 0
"""

TOP_RETIREMENT_RACES_SQL = """
SELECT r.raceId, ra.year, ra.name AS race_name, count(*) AS num_retirements
FROM results r JOIN races ra ON ra.raceId = r.raceId
WHERE r.statusId > 1 AND r.statusId IN (SELECT statusId FROM status_codes)
GROUP BY r.raceId, ra.year, ra.name
ORDER BY num_retirements DESC, r.raceId LIMIT 3
"""

RACE_OVERTAKES_SQL = """
SELECT r.raceId, ra.year, ra.name AS race_name, c.name AS circuit_name,
       CAST(sum(r.grid - r.positionOrder) AS BIGINT) AS total_position_changes,
       CAST(sum(r.grid - r.positionOrder) AS DOUBLE) / count(*) AS avg_position_change,
       count(*) AS total_classified_finishers
FROM results r JOIN races ra ON ra.raceId = r.raceId
JOIN circuits c ON c.circuitId = ra.circuitId
WHERE r.grid > 0 AND r.positionOrder > 0
GROUP BY r.raceId, ra.year, ra.name, c.name
"""

TOP_OVERTAKE_RACES_SQL = """
SELECT r.raceId, ra.year, ra.name AS race_name,
       CAST(sum(r.grid - r.positionOrder) AS BIGINT) AS total_overtakes
FROM results r JOIN races ra ON ra.raceId = r.raceId
WHERE r.grid > 0 AND r.positionOrder > 0
GROUP BY r.raceId, ra.year, ra.name
ORDER BY total_overtakes DESC, r.raceId LIMIT 10
"""

GRID_POSITION_OUTCOMES_SQL = f"""
WITH r AS (SELECT grid, positionOrder, {sql.whole_number('position')} AS rank
           FROM results WHERE grid > 0),
g AS (SELECT grid, count(*) AS starts,
             count(*) FILTER (WHERE positionOrder = 1 AND rank = 1) AS wins,
             count(*) FILTER (WHERE rank BETWEEN 1 AND 3) AS podiums,
             sum(positionOrder) AS finish_sum
      FROM r GROUP BY grid)
SELECT grid, starts, wins, podiums, {sql.pct('wins', 'starts')} AS win_percentage,
       {sql.pct('podiums', 'starts')} AS podium_percentage,
       {sql.half_up('finish_sum', 'starts')} AS avg_finish_position
FROM g
"""

CIRCUIT_DNF_RATES_SQL = f"""
SELECT c.circuitId, c.name AS circuit_name, c.country, count(*) AS total_results,
       count(*) FILTER (WHERE r.statusId IN (SELECT statusId FROM status_codes
                                             WHERE {sql.failure('status')})) AS total_dnfs,
       {sql.pct(f"count(*) FILTER (WHERE r.statusId IN (SELECT statusId FROM status_codes WHERE {sql.failure('status')}))", 'count(*)')}
         AS dnf_percentage
FROM results r JOIN races ra ON ra.raceId = r.raceId
JOIN circuits c ON c.circuitId = ra.circuitId
GROUP BY c.circuitId, c.name, c.country
HAVING count(*) > 50
"""

TOP_CIRCUIT_DNF_RATES_SQL = f"""
SELECT circuitId, circuit_name, total_results, total_dnfs, dnf_percentage
FROM ({CIRCUIT_DNF_RATES_SQL}) t
ORDER BY dnf_percentage DESC, circuitId LIMIT 10
"""

DRIVER_CIRCUIT_PERFORMANCE_SQL = f"""
SELECT r.driverId, {sql.name()} AS driver_name, c.circuitId, c.name AS circuit_name,
       count(*) AS races_at_circuit, CAST(sum(r.points) AS DECIMAL(20,2)) AS total_points,
       count(*) FILTER (WHERE r.positionOrder = 1) AS wins,
       count(*) FILTER (WHERE r.positionOrder BETWEEN 1 AND 3) AS podiums,
       {sql.half_up('sum(r.positionOrder)', 'count(*)')} AS avg_finish_position,
       {sql.half_up('sum(r.grid)', 'count(*)')} AS avg_grid_position
FROM results r JOIN races ra ON ra.raceId = r.raceId
JOIN circuits c ON c.circuitId = ra.circuitId JOIN drivers d ON d.driverId = r.driverId
WHERE r.positionOrder > 0 AND r.grid > 0
GROUP BY r.driverId, d.forename, d.surname, c.circuitId, c.name
"""

CIRCUIT_SPECIALISTS_SQL = f"""
WITH busiest AS (
  SELECT c.name FROM races ra JOIN circuits c ON c.circuitId = ra.circuitId
  GROUP BY c.circuitId, c.name ORDER BY count(*) DESC, c.circuitId LIMIT 1)
SELECT r.driverId, {sql.name()} AS driver_name, c.circuitId, c.name AS circuit_name,
       CAST(sum(r.points) AS DECIMAL(20,2)) AS total_points,
       count(*) FILTER (WHERE r.positionOrder = 1) AS wins,
       count(*) FILTER (WHERE r.positionOrder BETWEEN 1 AND 3) AS podiums,
       {sql.half_up('sum(r.positionOrder)', 'count(*)')} AS avg_finish_position,
       count(*) AS total_races
FROM results r JOIN races ra ON ra.raceId = r.raceId
JOIN circuits c ON c.circuitId = ra.circuitId JOIN drivers d ON d.driverId = r.driverId
WHERE lower(c.name) = (SELECT lower(name) FROM busiest)
GROUP BY r.driverId, d.forename, d.surname, c.circuitId, c.name
ORDER BY total_points DESC, r.driverId, c.circuitId
"""

_WEEKENDS = """
FROM races ra
JOIN sprint_results s ON s.raceId = ra.raceId AND s.positionOrder = 1
JOIN results w ON w.raceId = ra.raceId AND w.positionOrder = 1
JOIN drivers ds ON ds.driverId = s.driverId JOIN drivers dw ON dw.driverId = w.driverId
JOIN constructors cs ON cs.constructorId = s.constructorId
JOIN constructors cw ON cw.constructorId = w.constructorId
WHERE ra.year >= 2021
ORDER BY ra.year, ra.round, ra.raceId, s.driverId, w.driverId, s.constructorId, w.constructorId
"""

SPRINT_VS_RACE_WINNERS_SQL = f"""
SELECT ra.raceId, ra.year, ra.round, ra.name AS race_name,
       {sql.name('ds')} AS sprint_winner, cs.name AS sprint_team,
       {sql.name('dw')} AS race_winner, cw.name AS race_team,
       CASE WHEN s.driverId = w.driverId THEN 'Same Driver'
            WHEN s.constructorId = w.constructorId THEN 'Same Team' ELSE 'Different' END
         AS winner_comparison
{_WEEKENDS}
"""

SPRINT_WINNER_MATCH_SQL = f"""
SELECT ra.raceId, ra.year, ra.name AS race_name,
       {sql.name('ds')} AS sprint_winner, cs.name AS sprint_team,
       {sql.name('dw')} AS race_winner, cw.name AS race_team,
       CASE WHEN s.driverId = w.driverId THEN 'Same' ELSE 'Different' END AS sprint_vs_race_winner
{_WEEKENDS}
"""
