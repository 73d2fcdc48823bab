"""One row per driver and season combining results, laps and pit stops.

Each fact table is reduced to (driverId, year) on its own -- timing tables
via a per-car pre-aggregation -- and the three reductions are joined on that
key.  No fact rows are joined to each other, so nothing fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import sql
from ..functions.columns import classified_win, full_name, mean_seconds
from ..sources.tables import RaceTables


def _per_driver_year(per_car: DataFrame, races: DataFrame, *aggs) -> DataFrame:
    return (per_car.join(races.select("raceId", "year"), "raceId")
            .groupBy("driverId", "year").agg(*aggs))


def driver_season_summary(results: DataFrame, races: DataFrame, drivers: DataFrame,
                          lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Starts, points, wins, laps timed, mean lap and pit stops per driver and season.

    Only (driver, year) pairs with results appear; laps and stops default to
    0 when the driver has none that season, the mean lap to null.
    """
    win = classified_win()
    starts = (results.join(races.select("raceId", "year"), "raceId")
              .groupBy("driverId", "year").agg(
                  F.count(F.lit(1)).alias("starts"), F.sum("points").alias("points"),
                  F.count_if(win).alias("wins")))
    laps = _per_driver_year(
        lap_times.groupBy("raceId", "driverId").agg(F.count(F.lit(1)).alias("n"),
                                                    F.sum("milliseconds").alias("ms")),
        races, F.sum("n").alias("laps_timed"), F.sum("ms").alias("lap_ms"))
    stops = _per_driver_year(
        pit_stops.groupBy("raceId", "driverId").agg(F.count(F.lit(1)).alias("n")),
        races, F.sum("n").alias("pit_stops"))
    return (starts.join(drivers.select("driverId", full_name().alias("driver_name")), "driverId")
            .join(laps, ["driverId", "year"], "left")
            .join(stops, ["driverId", "year"], "left")
            .select("driverId", "year", "driver_name", "starts", "points", "wins",
                    F.coalesce("laps_timed", F.lit(0)).cast("bigint").alias("laps_timed"),
                    mean_seconds("lap_ms", "laps_timed").alias("avg_lap_sec"),
                    F.coalesce("pit_stops", F.lit(0)).cast("bigint").alias("pit_stops")))


def run_driver_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return driver_season_summary(t.results, t.races, t.drivers, t.lap_times, t.pit_stops)


DRIVER_SEASON_SUMMARY_SQL = f"""
WITH s AS (
  SELECT r.driverId, ra.year, count(*) AS starts, CAST(sum(r.points) AS DECIMAL(20,2)) AS points,
         count(*) FILTER (WHERE r.positionOrder = 1 AND {sql.whole_number('r.position')} = 1) AS wins
  FROM results r JOIN races ra ON ra.raceId = r.raceId GROUP BY r.driverId, ra.year),
l AS (
  SELECT l.driverId, ra.year, count(*) AS laps_timed, sum(l.milliseconds) AS lap_ms
  FROM lap_times l JOIN races ra ON ra.raceId = l.raceId GROUP BY l.driverId, ra.year),
p AS (
  SELECT p.driverId, ra.year, count(*) AS pit_stops
  FROM pit_stops p JOIN races ra ON ra.raceId = p.raceId GROUP BY p.driverId, ra.year)
SELECT s.driverId, s.year, {sql.name()} AS driver_name, s.starts, s.points, s.wins,
       coalesce(l.laps_timed, 0) AS laps_timed,
       CASE WHEN l.laps_timed > 0 THEN {sql.mean_seconds('l.lap_ms', 'l.laps_timed')} END
         AS avg_lap_sec,
       coalesce(p.pit_stops, 0) AS pit_stops
FROM s JOIN drivers d ON d.driverId = s.driverId
LEFT JOIN l ON l.driverId = s.driverId AND l.year = s.year
LEFT JOIN p ON p.driverId = s.driverId AND p.year = s.year
"""
