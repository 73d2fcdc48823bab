"""Lap and pit-stop timing analytics.

``lap_times`` is the largest table and one driver holds a large share of it.
Every operator here first collapses timing rows to one row per (raceId,
driverId) -- count, sum, min and max combine map-side before the shuffle --
and only then joins ``races`` for the season and ``drivers`` or ``results``
for names and teams.  The joins therefore see one row per car per race, and
the hot driver's rows never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import sql
from ..functions.columns import full_name, half_up_div, mean_seconds, ms_to_seconds
from ..sources.tables import RaceTables


def _per_car(timing: DataFrame, ms: str = "milliseconds") -> DataFrame:
    """(raceId, driverId) -> rows, rows with a time, sum, min and max of the time."""
    return timing.groupBy("raceId", "driverId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(ms).alias("timed"),
        F.sum(ms).alias("ms_sum"),
        F.min(ms).alias("ms_min"),
        F.max(ms).alias("ms_max"))


def _names(drivers: DataFrame) -> DataFrame:
    return drivers.select("driverId", full_name().alias("driver_name"))


def _season_of(per_car: DataFrame, races: DataFrame) -> DataFrame:
    return per_car.join(races.select("raceId", "year"), "raceId")


def _per_driver_season(timing: DataFrame, races: DataFrame) -> DataFrame:
    return (_season_of(_per_car(timing), races).groupBy("driverId", "year").agg(
        F.sum("timed").alias("n"), F.sum("ms_sum").alias("ms_sum"),
        F.min("ms_min").alias("ms_min"), F.max("ms_max").alias("ms_max"),
        F.count(F.lit(1)).alias("races")))


# ---------------------------------------------------------------- laps

def driver_laptime_performance(lap_times: DataFrame, races: DataFrame,
                               drivers: DataFrame) -> DataFrame:
    """Per driver and season: laps timed, mean, fastest and slowest lap in seconds."""
    return (_per_driver_season(lap_times, races).join(_names(drivers), "driverId")
            .select("driverId", "driver_name", "year", F.col("n").alias("total_laps"),
                    mean_seconds("ms_sum", "n").alias("avg_laptime_sec"),
                    ms_to_seconds("ms_min").alias("fastest_laptime_sec"),
                    ms_to_seconds("ms_max").alias("slowest_laptime_sec")))


def fastest_avg_laps(lap_times: DataFrame, races: DataFrame, drivers: DataFrame,
                     n: int = 10) -> DataFrame:
    """The ``n`` driver-seasons with the lowest rounded mean lap time."""
    return (_per_driver_season(lap_times, races).join(_names(drivers), "driverId")
            .select("driverId", "driver_name", "year",
                    mean_seconds("ms_sum", "n").alias("avg_laptime_sec"))
            .orderBy("avg_laptime_sec", "driverId", "year").limit(n))


# ---------------------------------------------------------------- pit stops per driver

def _timed(pit_stops: DataFrame) -> DataFrame:
    return pit_stops.filter(F.col("milliseconds").isNotNull())


def driver_pitstop_stats(pit_stops: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per driver and season: stops with a known duration, their mean, fastest and slowest."""
    return (_per_driver_season(_timed(pit_stops), races).join(_names(drivers), "driverId")
            .select("driverId", "driver_name", "year", F.col("n").alias("total_pitstops"),
                    mean_seconds("ms_sum", "n").alias("avg_pitstop_time_sec"),
                    ms_to_seconds("ms_min").alias("fastest_pitstop_sec"),
                    ms_to_seconds("ms_max").alias("slowest_pitstop_sec"),
                    F.col("races").alias("races_with_pitstops")))


def most_pitstops_in_race(pit_stops: DataFrame, races: DataFrame, drivers: DataFrame,
                          n: int = 1) -> DataFrame:
    """The ``n`` (race, driver) pairs with the most recorded stops, untimed and repeated rows included."""
    per_car = pit_stops.groupBy("raceId", "driverId").agg(F.count(F.lit(1)).alias("total_pitstops"))
    return (per_car.join(races.select("raceId", "year", F.col("name").alias("race_name")), "raceId")
            .join(_names(drivers), "driverId")
            .select("raceId", "year", "race_name", "driverId", "driver_name", "total_pitstops")
            .orderBy(F.desc("total_pitstops"), "raceId", "driverId").limit(n))


# ---------------------------------------------------------------- pit stops per team

def _stops_by_team(pit_stops: DataFrame, results: DataFrame) -> DataFrame:
    """Stop aggregates per (raceId, driverId, constructorId), fanned out like a row join.

    A stop matches every results row of its race and driver, so a driver with
    two results rows in one race counts each stop twice.  Both sides are
    collapsed first -- stops per car, results rows per car and team with a
    multiplicity ``m`` -- and the counts and sums are multiplied by ``m``.
    """
    cars = results.groupBy("raceId", "driverId", "constructorId").agg(F.count(F.lit(1)).alias("m"))
    m = F.col("m")
    return (_per_car(pit_stops).join(cars, ["raceId", "driverId"])
            .select("raceId", "constructorId", (F.col("rows") * m).alias("rows"),
                    (F.col("timed") * m).alias("timed"), (F.col("ms_sum") * m).alias("ms_sum"),
                    "ms_min", "ms_max"))


def _team_names(constructors: DataFrame) -> DataFrame:
    return F.broadcast(constructors.select("constructorId", F.col("name").alias("team_name")))


def _per_season_team(pit_stops: DataFrame, races: DataFrame, results: DataFrame) -> DataFrame:
    return (_season_of(_stops_by_team(pit_stops, results), races)
            .groupBy("year", "constructorId").agg(
                F.sum("timed").alias("n"), F.sum("ms_sum").alias("ms_sum"),
                F.min("ms_min").alias("ms_min"), F.max("ms_max").alias("ms_max")))


def team_pitstop_performance(pit_stops: DataFrame, races: DataFrame, results: DataFrame,
                             constructors: DataFrame) -> DataFrame:
    """Per season and team: timed stops with their mean, fastest and slowest time."""
    return (_per_season_team(_timed(pit_stops), races, results)
            .join(_team_names(constructors), "constructorId")
            .select("year", "constructorId", "team_name", F.col("n").alias("total_pitstops"),
                    mean_seconds("ms_sum", "n").alias("avg_pit_time_sec"),
                    ms_to_seconds("ms_min").alias("fastest_pit_time_sec"),
                    ms_to_seconds("ms_max").alias("slowest_pit_time_sec")))


def team_pit_season_first10(pit_stops: DataFrame, races: DataFrame, results: DataFrame,
                            constructors: DataFrame, n: int = 10) -> DataFrame:
    """Mean stop time per season and team, earliest seasons and quickest teams first, first ``n``."""
    return (_per_season_team(pit_stops, races, results)
            .join(_team_names(constructors), "constructorId")
            .select("year", "constructorId", "team_name",
                    mean_seconds("ms_sum", "n").alias("avg_pit_time_sec"))
            .orderBy("year", F.asc_nulls_last("avg_pit_time_sec"), "constructorId").limit(n))


def pit_crew_by_circuit(pit_stops: DataFrame, races: DataFrame, circuits: DataFrame,
                        results: DataFrame, constructors: DataFrame) -> DataFrame:
    """Mean timed stop of each team at each circuit, quickest first."""
    per = (_stops_by_team(_timed(pit_stops), results)
           .join(races.select("raceId", "circuitId"), "raceId")
           .groupBy("circuitId", "constructorId")
           .agg(F.sum("timed").alias("n"), F.sum("ms_sum").alias("ms_sum")))
    return (per.join(F.broadcast(circuits.select("circuitId", F.col("name").alias("circuit_name"))),
                     "circuitId")
            .join(_team_names(constructors), "constructorId")
            .select("circuitId", "circuit_name", "constructorId", "team_name",
                    mean_seconds("ms_sum", "n").alias("avg_pit_time_sec"))
            .orderBy("avg_pit_time_sec", "circuitId", "constructorId"))


# ---------------------------------------------------------------- stints

def pit_stop_stints(pit_stops: DataFrame, results: DataFrame, races: DataFrame,
                    drivers: DataFrame) -> DataFrame:
    """Per car and race with a pit stop: the stints, in laps, between the start, the stops and the flag.

    A stint ends at a stop's lap; the first starts at lap 0 and the last ends
    at the race distance of the car -- the largest ``laps`` of its results rows
    in that race (null without one, and so is every figure that needs it).
    Repeated stop rows count once.  Stints inside the race come from a window
    over one car's stops in one race, a handful of rows; the mean stint is
    the race distance over stops + 1, rounded half-up to 2 places.
    """
    stops = pit_stops.groupBy("raceId", "driverId", "stop").agg(F.min("lap").alias("lap"))
    in_car = Window.partitionBy("raceId", "driverId").orderBy("stop")
    stints = stops.withColumn("stint", F.col("lap") - F.coalesce(F.lag("lap").over(in_car), F.lit(0)))
    per_car = stints.groupBy("raceId", "driverId").agg(
        F.count(F.lit(1)).alias("pit_stops"),
        F.min_by("stint", "stop").alias("first_stint_laps"),
        F.max_by("lap", "stop").alias("last_stop_lap"),
        F.max("stint").alias("longest_before_flag"),
        F.min("stint").alias("shortest_before_flag"))
    distance = results.groupBy("raceId", "driverId").agg(F.max("laps").alias("race_laps"))
    final = F.col("race_laps") - F.col("last_stop_lap")
    return (per_car.join(distance, ["raceId", "driverId"], "left")
            .join(races.select("raceId", "year"), "raceId")
            .join(_names(drivers), "driverId")
            .select("raceId", "year", "driverId", "driver_name", "pit_stops", "race_laps",
                    "first_stint_laps", final.alias("final_stint_laps"),
                    F.when(final.isNotNull(), F.greatest("longest_before_flag", final))
                    .alias("longest_stint_laps"),
                    F.when(final.isNotNull(), F.least("shortest_before_flag", final))
                    .alias("shortest_stint_laps"),
                    half_up_div("race_laps", F.col("pit_stops") + 1).alias("avg_stint_laps")))


# ---------------------------------------------------------------- pit stops per lap

def _per_lap_race(pit_stops: DataFrame) -> DataFrame:
    return (pit_stops.filter(F.col("lap") > 1).groupBy("lap", "raceId")
            .agg(F.count(F.lit(1)).alias("rows"), F.count("milliseconds").alias("timed"),
                 F.sum("milliseconds").alias("ms_sum")))


def pitstop_strategy(pit_stops: DataFrame) -> DataFrame:
    """Per lap after the first: timed stops, their mean time and the races with a stop then.

    Distinct races are counted exactly by a two-level aggregation -- (lap,
    race) first, then lap -- which shuffles one row per lap and race.
    """
    return (_per_lap_race(_timed(pit_stops)).groupBy("lap").agg(
        F.sum("rows").alias("pitstop_count"), F.sum("ms_sum").alias("ms_sum"),
        F.count(F.lit(1)).alias("races_with_pitstops_this_lap"))
        .select("lap", "pitstop_count", mean_seconds("ms_sum", "pitstop_count")
                .alias("avg_pitstop_time_sec"), "races_with_pitstops_this_lap"))


def pit_lap_histogram(pit_stops: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` laps after the first with the most stops (all rows, ties by lap)."""
    return (pit_stops.filter(F.col("lap") > 1).groupBy("lap")
            .agg(F.count(F.lit(1)).alias("pitstop_count"))
            .orderBy(F.desc("pitstop_count"), "lap").limit(n))


# Log2 of the HLL sketch size: 2^14 buckets, about 0.8% relative standard error.
HLL_LG_K = 14


def approx_pitstop_races(pit_stops: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct races with a timed stop on each lap after the first.

    Each lap keeps a mergeable HLL sketch of raceIds (built map-side, merged
    after the shuffle), so the cost per lap is fixed however many stops it
    has.  A sketch this large keeps up to some hundred different races as they
    are, so small counts come out exact.
    """
    rows = _timed(pit_stops).filter(F.col("lap") > 1).select("lap", "raceId")
    return rows.groupBy("lap").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("raceId", lg_k)).cast("bigint").alias("approx_races"))


# ---------------------------------------------------------------- lap records

# Factor that leaves room for any lap number behind a time.
LAP_NUMBERS = 1 << 31


def fastest_lap_records(lap_times: DataFrame, races: DataFrame, circuits: DataFrame,
                        drivers: DataFrame) -> DataFrame:
    """Fastest timed lap at each circuit in each season, with the driver, race and lap number.

    Only laps of existing races, circuits and drivers count.  The record is
    the minimum of (milliseconds, driverId, raceId, lap), so ties go to the
    lowest driverId, then raceId, then lap.

    Time and lap number are packed into one whole number, so each car's best
    lap is a plain ``min`` (a hash aggregate that combines map-side): the large
    table is read once and never sorted.
    """
    packed = F.col("milliseconds") * LAP_NUMBERS + F.col("lap")
    best = (lap_times.groupBy("raceId", "driverId").agg(F.min(packed).alias("best")).filter("best IS NOT NULL")
            .select("raceId", "driverId", F.shiftright("best", 31).alias("ms"),
                    (F.col("best") % LAP_NUMBERS).cast("int").alias("lap")))
    venues = races.select("raceId", "year", "circuitId").join(
        F.broadcast(circuits.select("circuitId")), "circuitId", "left_semi")
    per_car = best.join(drivers.select("driverId"), "driverId", "left_semi").join(venues, "raceId")
    record = (per_car.groupBy("circuitId", "year")
              .agg(F.min(F.struct("ms", "driverId", "raceId", "lap")).alias("r"))
              .select("circuitId", "year", F.col("r.ms").alias("milliseconds"),
                      F.col("r.driverId").alias("driverId"), F.col("r.raceId").alias("raceId"),
                      F.col("r.lap").alias("lap")))
    return (record
            .join(F.broadcast(circuits.select("circuitId", F.col("name").alias("circuit_name"))),
                  "circuitId")
            .join(_names(drivers), "driverId")
            .select("circuitId", "circuit_name", "year",
                    ms_to_seconds("milliseconds").alias("fastest_lap_sec"), "driverId",
                    "driver_name", "raceId", "lap"))


# ---------------------------------------------------------------- jobs over a data folder

def run_driver_laptime_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return driver_laptime_performance(t.lap_times, t.races, t.drivers)


def run_fastest_avg_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return fastest_avg_laps(t.lap_times, t.races, t.drivers)


def run_driver_pitstop_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return driver_pitstop_stats(t.pit_stops, t.races, t.drivers)


def run_most_pitstops_in_race(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return most_pitstops_in_race(t.pit_stops, t.races, t.drivers)


def run_team_pitstop_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return team_pitstop_performance(t.pit_stops, t.races, t.results, t.constructors)


def run_team_pit_season_first10(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return team_pit_season_first10(t.pit_stops, t.races, t.results, t.constructors)


def run_pit_crew_by_circuit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return pit_crew_by_circuit(t.pit_stops, t.races, t.circuits, t.results, t.constructors)


def run_pit_stop_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return pit_stop_stints(t.pit_stops, t.results, t.races, t.drivers)


def run_pitstop_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    return pitstop_strategy(RaceTables(spark, data_dir).pit_stops)


def run_pit_lap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return pit_lap_histogram(RaceTables(spark, data_dir).pit_stops)


def run_approx_pitstop_races(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_pitstop_races(RaceTables(spark, data_dir).pit_stops)


def run_fastest_lap_records(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return fastest_lap_records(t.lap_times, t.races, t.circuits, t.drivers)


# ---------------------------------------------------------------- check SQL (DuckDB)

DRIVER_LAPTIME_PERFORMANCE_SQL = f"""
SELECT l.driverId, {sql.name()} AS driver_name, ra.year, count(*) AS total_laps,
       {sql.mean_seconds('sum(l.milliseconds)', 'count(*)')} AS avg_laptime_sec,
       {sql.seconds('min(l.milliseconds)')} AS fastest_laptime_sec,
       {sql.seconds('max(l.milliseconds)')} AS slowest_laptime_sec
FROM lap_times l JOIN races ra ON ra.raceId = l.raceId JOIN drivers d ON d.driverId = l.driverId
GROUP BY l.driverId, d.forename, d.surname, ra.year
"""

FASTEST_AVG_LAPS_SQL = f"""
SELECT driverId, driver_name, year, avg_laptime_sec FROM ({DRIVER_LAPTIME_PERFORMANCE_SQL}) t
ORDER BY avg_laptime_sec, driverId, year LIMIT 10
"""

DRIVER_PITSTOP_STATS_SQL = f"""
SELECT p.driverId, {sql.name()} AS driver_name, ra.year, count(*) AS total_pitstops,
       {sql.mean_seconds('sum(p.milliseconds)', 'count(*)')} AS avg_pitstop_time_sec,
       {sql.seconds('min(p.milliseconds)')} AS fastest_pitstop_sec,
       {sql.seconds('max(p.milliseconds)')} AS slowest_pitstop_sec,
       count(DISTINCT p.raceId) AS races_with_pitstops
FROM pit_stops p JOIN races ra ON ra.raceId = p.raceId JOIN drivers d ON d.driverId = p.driverId
WHERE p.milliseconds IS NOT NULL
GROUP BY p.driverId, d.forename, d.surname, ra.year
"""

MOST_PITSTOPS_IN_RACE_SQL = f"""
SELECT p.raceId, ra.year, ra.name AS race_name, p.driverId, {sql.name()} AS driver_name,
       count(*) AS total_pitstops
FROM pit_stops p JOIN races ra ON ra.raceId = p.raceId JOIN drivers d ON d.driverId = p.driverId
GROUP BY p.raceId, ra.year, ra.name, p.driverId, d.forename, d.surname
ORDER BY total_pitstops DESC, p.raceId, p.driverId LIMIT 1
"""

_STOPS_WITH_TEAM = """
FROM pit_stops p JOIN results r ON r.raceId = p.raceId AND r.driverId = p.driverId
JOIN races ra ON ra.raceId = p.raceId JOIN constructors c ON c.constructorId = r.constructorId
"""

TEAM_PITSTOP_PERFORMANCE_SQL = f"""
SELECT ra.year, r.constructorId, c.name AS team_name, count(*) AS total_pitstops,
       {sql.mean_seconds('sum(p.milliseconds)', 'count(*)')} AS avg_pit_time_sec,
       {sql.seconds('min(p.milliseconds)')} AS fastest_pit_time_sec,
       {sql.seconds('max(p.milliseconds)')} AS slowest_pit_time_sec
{_STOPS_WITH_TEAM}
WHERE p.milliseconds IS NOT NULL
GROUP BY ra.year, r.constructorId, c.name
"""

TEAM_PIT_SEASON_FIRST10_SQL = f"""
SELECT ra.year, r.constructorId, c.name AS team_name,
       CASE WHEN count(p.milliseconds) > 0 THEN
         {sql.mean_seconds('sum(p.milliseconds)', 'count(p.milliseconds)')} END AS avg_pit_time_sec
{_STOPS_WITH_TEAM}
GROUP BY ra.year, r.constructorId, c.name
ORDER BY ra.year, avg_pit_time_sec NULLS LAST, r.constructorId LIMIT 10
"""

PIT_CREW_BY_CIRCUIT_SQL = f"""
SELECT ra.circuitId, ci.name AS circuit_name, r.constructorId, c.name AS team_name,
       {sql.mean_seconds('sum(p.milliseconds)', 'count(*)')} AS avg_pit_time_sec
{_STOPS_WITH_TEAM}
JOIN circuits ci ON ci.circuitId = ra.circuitId
WHERE p.milliseconds IS NOT NULL
GROUP BY ra.circuitId, ci.name, r.constructorId, c.name
ORDER BY avg_pit_time_sec, ra.circuitId, r.constructorId
"""

PITSTOP_STRATEGY_SQL = f"""
SELECT lap, count(*) AS pitstop_count,
       {sql.mean_seconds('sum(milliseconds)', 'count(*)')} AS avg_pitstop_time_sec,
       count(DISTINCT raceId) AS races_with_pitstops_this_lap
FROM pit_stops WHERE lap > 1 AND milliseconds IS NOT NULL
GROUP BY lap
"""

PIT_LAP_HISTOGRAM_SQL = """
SELECT lap, count(*) AS pitstop_count FROM pit_stops WHERE lap > 1
GROUP BY lap ORDER BY pitstop_count DESC, lap LIMIT 10
"""

FASTEST_LAP_RECORDS_SQL = f"""
WITH laps AS (
  SELECT ra.circuitId, c.name AS circuit_name, ra.year, l.milliseconds, l.driverId,
         {sql.name()} AS driver_name, l.raceId, l.lap,
         row_number() OVER (PARTITION BY ra.circuitId, ra.year
                            ORDER BY l.milliseconds, l.driverId, l.raceId, l.lap) AS rn
  FROM lap_times l JOIN races ra ON ra.raceId = l.raceId
  JOIN circuits c ON c.circuitId = ra.circuitId JOIN drivers d ON d.driverId = l.driverId)
SELECT circuitId, circuit_name, year, {sql.seconds('milliseconds')} AS fastest_lap_sec,
       driverId, driver_name, raceId, lap
FROM laps WHERE rn = 1
"""

PIT_STOP_STINTS_SQL = f"""
WITH s AS (SELECT raceId, driverId, stop, min(lap) AS lap FROM pit_stops GROUP BY raceId, driverId, stop),
st AS (SELECT *, lap - coalesce(lag(lap) OVER (PARTITION BY raceId, driverId ORDER BY stop), 0) AS stint
       FROM s),
c AS (SELECT raceId, driverId, count(*) AS pit_stops, arg_min(stint, stop) AS first_stint,
             arg_max(lap, stop) AS last_lap, max(stint) AS longest, min(stint) AS shortest
      FROM st GROUP BY raceId, driverId),
d AS (SELECT raceId, driverId, max(laps) AS race_laps FROM results GROUP BY raceId, driverId)
SELECT c.raceId, ra.year, c.driverId, {sql.name('d2')} AS driver_name, c.pit_stops, d.race_laps,
       c.first_stint AS first_stint_laps, d.race_laps - c.last_lap AS final_stint_laps,
       CASE WHEN d.race_laps IS NOT NULL
            THEN greatest(c.longest, d.race_laps - c.last_lap) END AS longest_stint_laps,
       CASE WHEN d.race_laps IS NOT NULL
            THEN least(c.shortest, d.race_laps - c.last_lap) END AS shortest_stint_laps,
       {sql.half_up('d.race_laps', 'c.pit_stops + 1')} AS avg_stint_laps
FROM c LEFT JOIN d ON d.raceId = c.raceId AND d.driverId = c.driverId
JOIN races ra ON ra.raceId = c.raceId JOIN drivers d2 ON d2.driverId = c.driverId
"""
