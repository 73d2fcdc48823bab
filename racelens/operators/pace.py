"""Pace of cars within a race: elapsed time and gaps lap by lap, and qualifying against race pace.

Rows of ``lap_times`` that repeat (race, driver, lap) are copies of one lap and are combined.
The laps of a race are brought together by one shuffle, which serves the combining and every
window after it: each holds one car's laps in a race, or one race's cars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import sql
from ..functions.columns import half_up_div
from ..sources.tables import RaceTables

# Minutes, seconds and thousandths of a qualifying time.
LAP_TIME = r"^\s*([0-9]+):([0-9]{1,2})\.([0-9]{3})\s*$"


def _single_laps(lap_times: DataFrame) -> DataFrame:
    """The laps without their copies, with all laps of a race in one partition."""
    laps = lap_times.select("raceId", "driverId", "lap", "milliseconds").repartition("raceId")
    return laps.groupBy("raceId", "driverId", "lap").agg(F.min("milliseconds").alias("ms"))


def race_trace(lap_times: DataFrame) -> DataFrame:
    """Per car and lap: time since the start, place by that time, gaps to the leader and the car ahead.

    A car with a lap missing has no elapsed time from there on, and so no place or gap.
    """
    so_far = (Window.partitionBy("raceId", "driverId").orderBy("lap")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    timed = F.when(F.col("lap") >= 1, F.col("ms"))
    elapsed = F.when(F.count(timed).over(so_far) == F.col("lap"), F.sum(timed).over(so_far))
    on_lap = Window.partitionBy("raceId", "lap").orderBy(F.asc_nulls_last("elapsed_ms"), "driverId")
    has_time = F.col("elapsed_ms").isNotNull()
    return (_single_laps(lap_times).withColumn("elapsed_ms", elapsed)
            .select("raceId", "driverId", "lap", "elapsed_ms",
                    F.when(has_time, F.row_number().over(on_lap)).alias("place"),
                    (F.col("elapsed_ms") - F.first("elapsed_ms").over(on_lap)).alias("gap_to_leader_ms"),
                    (F.col("elapsed_ms") - F.lag("elapsed_ms").over(on_lap)).alias("gap_ahead_ms")))


def lap_time_ms(text: str) -> Column:
    """A time written as minutes:seconds.thousandths in milliseconds; null for any other text."""
    minutes, seconds, thousandths = (F.regexp_extract(text, LAP_TIME, i).try_cast("bigint") for i in (1, 2, 3))
    return minutes * 60000 + seconds * 1000 + thousandths


def qualifying_vs_race_pace(qualifying: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Per driver and race: best qualifying time and median race lap, each as a gap to the fastest car.

    The first lap, run from a standing start, is left out.  ``race_gain_pct`` is above zero for
    a driver who was closer to the fastest in the race than in qualifying.
    """
    best = qualifying.groupBy("raceId", "driverId").agg(
        F.min(F.least(*(lap_time_ms(q) for q in ("q1", "q2", "q3")))).alias("qualifying_ms"))
    # Ten times the median, which is a whole number.
    pace = (_single_laps(lap_times.filter(F.col("lap") > 1)).groupBy("raceId", "driverId")
            .agg((F.median("ms") * 10).cast("bigint").alias("pace"), F.count("ms").alias("race_laps")))
    # The fastest car may lack the other time, so both sides stay until the gaps are known.
    in_race = Window.partitionBy("raceId")

    def gap(value: str) -> Column:
        fastest = F.min(value).over(in_race)
        return half_up_div((F.col(value) - fastest) * 100, fastest, 3)

    gaps = best.join(pace, ["raceId", "driverId"], "full").select(
        "*", gap("qualifying_ms").alias("qualifying_gap_pct"), gap("pace").alias("race_gap_pct"))
    return gaps.filter("qualifying_ms IS NOT NULL AND pace IS NOT NULL").select(
        "raceId", "driverId", "qualifying_ms",
        (F.col("pace").cast("decimal(20,0)") / 10).cast("decimal(20,1)").alias("race_pace_ms"), "race_laps",
        "qualifying_gap_pct", "race_gap_pct",
        (F.col("qualifying_gap_pct") - F.col("race_gap_pct")).alias("race_gain_pct"))


# ---------------------------------------------------------------- jobs over a data folder

def run_race_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elapsed time, place and gaps of every car on every lap."""
    return race_trace(RaceTables(spark, data_dir).lap_times)


def run_qualifying_vs_race_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying and race pace of every driver and race, relative to the fastest car."""
    t = RaceTables(spark, data_dir)
    return qualifying_vs_race_pace(t.qualifying, t.lap_times)


# ---------------------------------------------------------------- check SQL (DuckDB)

RACE_TRACE_SQL = """
WITH l AS (SELECT raceId, driverId, lap, min(milliseconds) AS ms FROM lap_times GROUP BY ALL),
e AS (SELECT a.raceId, a.driverId, a.lap,
             CASE WHEN count(b.ms) = a.lap THEN CAST(sum(b.ms) AS BIGINT) END AS elapsed_ms
      FROM l a LEFT JOIN l b ON b.raceId = a.raceId AND b.driverId = a.driverId
                            AND b.lap BETWEEN 1 AND a.lap
      GROUP BY a.raceId, a.driverId, a.lap),
p AS (SELECT *, row_number() OVER (PARTITION BY raceId, lap ORDER BY elapsed_ms, driverId) AS place
      FROM e WHERE elapsed_ms IS NOT NULL)
SELECT e.raceId, e.driverId, e.lap, e.elapsed_ms, p.place,
       p.elapsed_ms - lead.elapsed_ms AS gap_to_leader_ms,
       p.elapsed_ms - ahead.elapsed_ms AS gap_ahead_ms
FROM e
LEFT JOIN p ON p.raceId = e.raceId AND p.driverId = e.driverId AND p.lap = e.lap
LEFT JOIN p lead ON lead.raceId = p.raceId AND lead.lap = p.lap AND lead.place = 1
LEFT JOIN p ahead ON ahead.raceId = p.raceId AND ahead.lap = p.lap AND ahead.place = p.place - 1
"""

QUALIFYING_VS_RACE_PACE_SQL = f"""
WITH times AS (SELECT raceId, driverId, trim(unnest([q1, q2, q3])) AS q FROM qualifying),
b AS (SELECT raceId, driverId,
             min(CAST(split_part(q, ':', 1) AS BIGINT) * 60000
                 + CAST(replace(split_part(q, ':', 2), '.', '') AS BIGINT)) AS ms
      FROM times WHERE regexp_full_match(q, '[0-9]+:[0-9]{{1,2}}[.][0-9]{{3}}') GROUP BY ALL),
l AS (SELECT raceId, driverId, lap, min(milliseconds) AS ms FROM lap_times WHERE lap > 1 GROUP BY ALL),
r AS (SELECT raceId, driverId, CAST(median(ms) * 10 AS BIGINT) AS pace, count(ms) AS race_laps
      FROM l GROUP BY ALL HAVING count(ms) > 0),
fb AS (SELECT raceId, min(ms) AS ms FROM b GROUP BY ALL),
fr AS (SELECT raceId, min(pace) AS pace FROM r GROUP BY ALL),
g AS (SELECT b.raceId, b.driverId, b.ms AS qualifying_ms,
             CAST(r.pace / 10.0 AS DECIMAL(20,1)) AS race_pace_ms, r.race_laps,
             {sql.half_up("100 * (b.ms - fb.ms)", "fb.ms", 3)} AS qualifying_gap_pct,
             {sql.half_up("100 * (r.pace - fr.pace)", "fr.pace", 3)} AS race_gap_pct
      FROM b JOIN r ON r.raceId = b.raceId AND r.driverId = b.driverId
      JOIN fb ON fb.raceId = b.raceId JOIN fr ON fr.raceId = b.raceId)
SELECT *, qualifying_gap_pct - race_gap_pct AS race_gain_pct FROM g
"""
