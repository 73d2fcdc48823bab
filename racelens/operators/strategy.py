"""Pit strategy: what stopping before a rival was worth, and how long stops usually take.

Rows of ``lap_times`` and ``pit_stops`` that repeat are combined before they are shuffled by car.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import RaceTables

# Most laps between the stops of two cars that are compared.
WINDOW = 5

# Size parameter of the quantile sketches; it keeps the error in rank near a thousandth.
SKETCH_K = 4096

CAR = ("raceId", "driverId")


def _laps_so_far(lap_times: DataFrame) -> DataFrame:
    """Per car and lap ``mark``: the position, and the laps recorded and time taken up to there."""
    laps = lap_times.groupBy(*CAR, "lap").agg(F.min("milliseconds").alias("ms"), F.min("position").alias("position"))
    so_far = Window.partitionBy(*CAR).orderBy("lap")
    return laps.select(*CAR, F.col("lap").alias("at"), F.struct(
        "position", F.count(F.lit(1)).over(so_far).alias("laps"), F.sum("ms").over(so_far).alias("ms")).alias("mark"))


def _stops(pit_stops: DataFrame, lap_times: DataFrame, window: int) -> DataFrame:
    """Every stop with the laps of the car's stops before and after it, and its marks around the stop by lap."""
    in_order = Window.partitionBy(*CAR).orderBy("lap")
    stops = pit_stops.select(*CAR, "lap").distinct().select(
        *CAR, "lap", F.lag("lap").over(in_order).alias("before"), F.lead("lap").over(in_order).alias("after"))
    near = stops.join(_laps_so_far(lap_times), list(CAR)).filter(F.abs(F.col("at") - F.col("lap")) <= window + 1)
    return near.groupBy(*CAR, "lap", "before", "after").agg(
        F.map_from_entries(F.collect_list(F.struct("at", "mark"))).alias("marks"))


def pit_window_rivals(pit_stops: DataFrame, lap_times: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per two cars that stop within ``window`` laps of each other: time and place that the first to stop gained.

    The cars are compared from the lap before the first stop to the lap after the second.  Pairs
    with another stop of either car in between, or with a lap missing, are left out.

    Stops meet by ranges of ``window`` laps: a later stop lies in the range of the first one or in the next,
    so cars are only compared with those that stop at about the same time.
    """
    stops = _stops(pit_stops, lap_times, window)
    bucket = F.floor(F.col("lap") / window)

    def side(name: str, range_: Column) -> DataFrame:
        return stops.select("raceId", range_.alias("range"), *(
            F.col(c).alias(f"{name}_{c}") for c in ("driverId", "lap", "before", "after", "marks")))

    start, end = F.col("first_lap") - 1, F.col("second_lap") + 1
    alone = (F.coalesce(F.col("first_after") > end, F.lit(True)) & F.coalesce(F.col("second_after") > end, F.lit(True))
             & F.coalesce(F.col("second_before") < F.col("first_lap"), F.lit(True)))
    pairs = side("first", F.explode(F.array(bucket, bucket + 1))).join(side("second", bucket), ["raceId", "range"]).filter(
        F.col("second_lap").between(F.col("first_lap") + 1, F.col("first_lap") + window)
        & (F.col("first_driverId") != F.col("second_driverId")) & alone)

    def mark(name: str, lap: Column, field: str) -> Column:
        return F.try_element_at(f"{name}_marks", lap)[field]

    def between(name: str, field: str) -> Column:
        return mark(name, end, field) - mark(name, start, field)

    def is_behind(lap: Column) -> Column:
        return mark("first", lap, "position") > mark("second", lap, "position")

    def is_ahead(lap: Column) -> Column:
        return mark("first", lap, "position") < mark("second", lap, "position")

    whole = (between("first", "laps") == end - start) & (between("second", "laps") == end - start)
    return pairs.filter(whole).select(
        "raceId", "first_driverId", "first_lap", "second_driverId", "second_lap",
        (between("second", "ms") - between("first", "ms")).alias("gained_ms"),
        is_behind(start).alias("behind_before"), is_ahead(end).alias("ahead_after"))


def pit_stop_percentiles(pit_stops: DataFrame, races: DataFrame, results: DataFrame) -> DataFrame:
    """Usual, slow and very slow stops per season and team, per season, per team and overall (null means all).

    Stops are gathered in quantile sketches, first per car, then per season and team.  The subtotals
    merge these, so no row of a stop is read or sorted twice.  Small groups are exact, in large ones
    a time's rank is off by about a thousandth of the stops.  A car entered twice in a race counts for each entry.
    """
    cars = (pit_stops.filter(F.col("milliseconds").isNotNull()).groupBy(*CAR)
            .agg(F.kll_sketch_agg_bigint("milliseconds", SKETCH_K).alias("times")))
    merged = F.kll_merge_agg_bigint("times", SKETCH_K).alias("times")
    teams = (cars.join(results.select(*CAR, "constructorId"), list(CAR)).join(races.select("raceId", "year"), "raceId")
             .groupBy("year", "constructorId").agg(merged))

    def time(share: float) -> Column:
        return F.kll_sketch_get_quantile_bigint("times", F.lit(share))

    # With no stops at all there is no total either.
    return teams.cube("year", "constructorId").agg(merged, F.count(F.lit(1)).alias("parts")).filter("parts > 0").select(
        "year", "constructorId", F.kll_sketch_get_n_bigint("times").alias("stops"),
        time(0.5).alias("p50_ms"), time(0.9).alias("p90_ms"), time(0.99).alias("p99_ms"))


# ---------------------------------------------------------------- jobs over a data folder

def run_pit_window_rivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stopping first gained or lost against every car that stopped within five laps."""
    t = RaceTables(spark, data_dir)
    return pit_window_rivals(t.pit_stops, t.lap_times)


def run_pit_stop_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of pit-stop times per season and team with all subtotals."""
    t = RaceTables(spark, data_dir)
    return pit_stop_percentiles(t.pit_stops, t.races, t.results)


# ---------------------------------------------------------------- check SQL (DuckDB)

PIT_WINDOW_RIVALS_SQL = """
WITH s AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops),
l AS (SELECT raceId, driverId, lap, min(milliseconds) AS ms, min(position) AS position FROM lap_times GROUP BY ALL),
p AS (SELECT a.raceId, a.driverId AS d1, a.lap AS l1, b.driverId AS d2, b.lap AS l2
      FROM s a JOIN s b ON a.raceId = b.raceId AND a.driverId <> b.driverId AND b.lap BETWEEN a.lap + 1 AND a.lap + 5),
other AS (SELECT DISTINCT p.* FROM p JOIN s ON s.raceId = p.raceId AND s.lap BETWEEN l1 AND l2 + 1
          AND (s.driverId = d1 AND s.lap <> l1 OR s.driverId = d2 AND s.lap <> l2)),
alone AS (SELECT * FROM p EXCEPT SELECT * FROM other),
c AS (SELECT p.*, count(*) AS n,
             sum(CASE WHEN l.lap < l1 THEN 0 WHEN l.driverId = d2 THEN ms ELSE -ms END) AS gained,
             sum(CASE WHEN l.lap = l1 - 1 THEN CASE WHEN l.driverId = d1 THEN position ELSE -position END END) AS before,
             sum(CASE WHEN l.lap = l2 + 1 THEN CASE WHEN l.driverId = d1 THEN position ELSE -position END END) AS after
      FROM alone p JOIN l ON l.raceId = p.raceId AND l.driverId IN (d1, d2) AND l.lap BETWEEN l1 - 1 AND l2 + 1
      GROUP BY ALL)
SELECT raceId, d1 AS first_driverId, l1 AS first_lap, d2 AS second_driverId, l2 AS second_lap,
       CAST(gained AS BIGINT) AS gained_ms, before > 0 AS behind_before, after < 0 AS ahead_after
FROM c WHERE n = 2 * (l2 - l1 + 3)
"""
