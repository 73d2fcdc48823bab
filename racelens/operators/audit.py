"""Checks of every race across all fact tables.

Each fact table is read once and reduced to a row per car and race, with what concerns the whole race on
a row of its own.  These are brought together, and a table of rules is evaluated over them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import RaceTables

# Problems of one car.  A comparison with a missing table's count is null, and so no problem.
CAR_RULES = {
    "repeated_driver": "CAST(entries > 1 AS int)",
    "unknown_status": "unknown_statuses",
    "lap_count": "CAST(timed_laps <> laps AS int)",
    "late_stop": "size(filter(stops, stop -> stop.lap > laps))",
}
# Problems of a whole race, over the sums of its rows.
RACE_RULES = {
    "no_results": "CAST(entries IS NULL AS int)",
    "winner_count": "IF(entries > 0, abs(winners - 1), 0)",
    "repeated_grid": "repeated_grids",
    "shared_position": "shared_positions",
    "no_standings": "CAST(entries > 0 AND standings IS NULL AS int)",
}


def _of_results(results: DataFrame, status_codes: DataFrame) -> DataFrame:
    known = F.broadcast(status_codes.select("statusId", F.lit(True).alias("known")).distinct())
    # Cars and grid places are counted in the same pass.
    rows = results.join(known, "statusId", "left").select("raceId", "driverId", "grid", "positionOrder", "laps", "known")
    counted = rows.groupingSets([["raceId", "driverId"], ["raceId", "grid"]], "raceId", "driverId", "grid").agg(
        (F.grouping("driverId") == 0).alias("of_car"), F.count("*").alias("entries"), F.count_if(F.col("positionOrder") == 1).alias("winners"),
        F.count_if(F.col("known").isNull()).alias("unknown_statuses"), F.max("laps").alias("laps"))
    repeated = (~F.col("of_car") & (F.col("grid") > 0) & (F.col("entries") > 1)).cast("int")
    return counted.select("raceId", "of_car", "driverId", repeated.alias("repeated_grids"), *(
        F.when(F.col("of_car"), F.col(name)).alias(name) for name in ("entries", "winners", "unknown_statuses", "laps")))


def _of_laps(lap_times: DataFrame) -> DataFrame:
    # A car's laps in one position are the bits of a few numbers, one for every 64 laps, so few rows are shuffled.
    # A missing lap number counts as one lap.
    held = lap_times.groupBy("raceId", "driverId", "position", F.shiftright("lap", 6).alias("part")).agg(
        F.expr("bit_or(coalesce(shiftleft(1L, CAST(lap & 63 AS int)), 1L))").alias("laps"))
    others = (Window.partitionBy("raceId", "position", "part").orderBy("driverId")
              .rowsBetween(Window.unboundedPreceding, -1))
    named = F.when(F.col("driverId").isNotNull(), F.col("laps"))
    shared = held.withColumn("shared", named.bitwiseAND(F.bit_or(named).over(others)))
    counted = shared.groupingSets([["raceId", "driverId", "part"], ["raceId", "position", "part"]], "raceId", "driverId", "position", "part").agg(
        (F.grouping("driverId") == 0).alias("of_car"), F.bit_or("laps").alias("laps"), F.bit_or("shared").alias("shared"))
    return counted.groupBy("raceId", "of_car", "driverId").agg(
        F.sum(F.when(F.col("of_car"), F.bit_count("laps"))).alias("timed_laps"),
        F.sum(F.when(~F.col("of_car"), F.bit_count("shared"))).alias("shared_positions"))


def race_data_audit(races: DataFrame, results: DataFrame, lap_times: DataFrame, pit_stops: DataFrame,
                    driver_standings: DataFrame, status_codes: DataFrame) -> DataFrame:
    """Per race and rule the number of problems, where there are any; a clean race has no row.

    ``no_results`` and ``no_standings`` are 1 for a race that lacks them.  ``winner_count`` is how far the number
    of first places is from one.  ``repeated_driver`` and ``repeated_grid`` count drivers and grid places with several results,
    ``unknown_status`` results with a status that has no code, ``lap_count`` drivers whose timed laps are not as many as their
    results say, ``shared_position`` places held by several drivers at the end of a lap, and ``late_stop`` pit stops after a
    driver's last lap.  Repeated lap and stop rows count once.
    """
    stops = pit_stops.groupBy("raceId", "driverId").agg(F.collect_set(F.struct(
        *(name for name in pit_stops.columns if name not in ("raceId", "driverId")))).alias("stops"))
    published = driver_standings.groupBy("raceId").agg(F.count("*").alias("standings"))
    summaries = [_of_results(results, status_codes), _of_laps(lap_times), stops.withColumn("of_car", F.lit(True)),
                 published.withColumn("of_car", F.lit(False))]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), summaries)
    sums = ["entries", "winners", "unknown_statuses", "repeated_grids", "timed_laps", "shared_positions", "standings"]
    cars = merged.groupBy("raceId", "of_car", "driverId").agg(
        *(F.sum(name).alias(name) for name in sums), F.max("laps").alias("laps"), F.first("stops", ignorenulls=True).alias("stops"))
    # A car without results has nothing that its laps and stops could contradict.
    judged = cars.select("*", *(F.expr(rule).alias(name) for name, rule in CAR_RULES.items()))
    per_race = judged.groupBy("raceId").agg(*(F.sum(name).alias(name) for name in [*sums, *CAR_RULES]))
    checks = {**{name: name for name in CAR_RULES}, **RACE_RULES}
    found = races.select("raceId").distinct().join(per_race, "raceId", "left").select("raceId", F.explode(F.array(*(
        F.struct(F.lit(name).alias("check_name"), F.expr(rule).cast("bigint").alias("problems")) for name, rule in checks.items()))).alias("check"))
    return found.select("raceId", "check.*").filter("problems > 0")


# DuckDB: the same problems, each counted on its own.
RACE_DATA_AUDIT_SQL = """
WITH r AS (SELECT * FROM results), l AS (SELECT DISTINCT * FROM lap_times), p AS (SELECT DISTINCT * FROM pit_stops),
car AS (SELECT raceId, driverId, count(*) AS n, max(laps) AS laps FROM r GROUP BY ALL),
timed AS (SELECT raceId, driverId, count(DISTINCT lap) AS laps FROM l GROUP BY ALL),
found AS (
    SELECT raceId, 'no_results' AS check_name, 1 AS problems FROM races WHERE raceId NOT IN (SELECT raceId FROM r)
    UNION ALL SELECT raceId, 'winner_count', abs(count(*) FILTER (WHERE positionOrder = 1) - 1) FROM r GROUP BY raceId
    UNION ALL SELECT raceId, 'repeated_driver', count(*) FROM car WHERE n > 1 GROUP BY raceId
    UNION ALL SELECT raceId, 'repeated_grid', count(*) FROM (
        SELECT raceId, grid FROM r WHERE grid > 0 GROUP BY ALL HAVING count(*) > 1) GROUP BY raceId
    UNION ALL SELECT raceId, 'unknown_status', count(*) FROM r WHERE statusId NOT IN (SELECT statusId FROM status_codes) GROUP BY raceId
    UNION ALL SELECT raceId, 'lap_count', count(*) FROM car JOIN timed USING (raceId, driverId) WHERE car.laps <> timed.laps GROUP BY raceId
    UNION ALL SELECT raceId, 'shared_position', count(*) FROM (
        SELECT raceId, lap, position FROM l GROUP BY ALL HAVING count(DISTINCT driverId) > 1) GROUP BY raceId
    UNION ALL SELECT raceId, 'late_stop', count(*) FROM p JOIN car USING (raceId, driverId) WHERE p.lap > car.laps GROUP BY raceId
    UNION ALL SELECT DISTINCT raceId, 'no_standings', 1 FROM r WHERE raceId NOT IN (SELECT raceId FROM driver_standings))
SELECT raceId, check_name, CAST(problems AS BIGINT) AS problems FROM found
WHERE problems > 0 AND raceId IN (SELECT raceId FROM races)
"""


def run_race_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return race_data_audit(t.races, t.results, t.lap_times, t.pit_stops, t.driver_standings, t.status_codes)
