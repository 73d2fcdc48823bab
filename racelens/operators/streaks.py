"""Longest runs of wins, podiums, points finishes and classified finishes in each driver's career.

Races of one streak have the same number of races before them that broke it.  That number is
summed up in two steps, over the days of a career and over the races of one day, so that no task sorts a whole
career: a driver with very many races has at most one row a day in the first step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import full_name, whole_number
from ..sources.tables import RaceTables

DAY = ("driverId", "date")


def driver_streaks(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per driver and kind of result the longest streak, the races at its ends and whether it is still going.

    A career is the races that the driver has results in, by date and raceId; missed races don't
    matter.  Of equally long streaks the earliest is named.  Drivers without any race of a kind have no row for it.
    """
    kinds = {"win": F.col("positionOrder") == 1, "podium": F.col("positionOrder").between(1, 3),
             "points": F.col("points") > 0, "classified": whole_number("position").isNotNull()}
    career = (results.groupBy("driverId", "raceId").agg(
        *(F.max(F.coalesce(counts, F.lit(False)).cast("int")).alias(kind) for kind, counts in kinds.items()))
        .join(races.select("raceId", "date"), "raceId"))

    # ``races`` and the breaks of each kind: in earlier days of the career, then earlier on the same day.
    breaks = {"races": F.lit(1)} | {kind: 1 - F.col(kind) for kind in kinds}
    of_driver = Window.partitionBy("driverId")
    earlier_days = of_driver.orderBy(F.asc_nulls_first("date")).rowsBetween(Window.unboundedPreceding, -1)
    days = career.groupBy(*DAY).agg(*(F.sum(n).alias(name) for name, n in breaks.items())).select(
        F.col("driverId").alias("of_driver"), F.col("date").alias("day"), F.sum("races").over(of_driver).alias("career_races"),
        *(F.coalesce(F.sum(name).over(earlier_days), F.lit(0)).alias(f"{name}_before") for name in breaks))
    same_day = Window.partitionBy(*DAY).orderBy("raceId").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = career.select("*", *(F.sum(n).over(same_day).alias(f"{name}_today") for name, n in breaks.items())).join(
        days, (F.col("driverId") == F.col("of_driver")) & F.col("date").eqNullSafe(F.col("day")))

    kind = F.explode(F.array(*(F.struct(
        F.lit(name).alias("kind"), (F.col(name) == 1).alias("counts"),
        (F.col(f"{name}_before") + F.col(f"{name}_today")).alias("breaks")) for name in kinds)))
    streaks = (placed.select("driverId", "raceId", "career_races",
                             (F.col("races_before") + F.col("races_today")).alias("place"), kind.alias("k"))
               .filter("k.counts").groupBy("driverId", "career_races", "k.kind", "k.breaks").agg(
                   F.count(F.lit(1)).alias("streak"), F.max("place").alias("last_place"),
                   F.min_by("raceId", "place").alias("first_raceId"), F.max_by("raceId", "place").alias("last_raceId")))
    longest = streaks.groupBy("driverId", "kind").agg(F.max(F.struct(
        "streak", (-F.col("last_place")).alias("earliest"), "first_raceId", "last_raceId",
        (F.col("last_place") == F.col("career_races")).alias("ongoing"))).alias("s"))
    return longest.join(drivers.select("driverId", full_name().alias("driver_name")), "driverId").select(
        "driverId", "driver_name", "kind", "s.streak", "s.first_raceId", "s.last_raceId", "s.ongoing")


# ---------------------------------------------------------------- job over a data folder

def run_driver_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest streaks of every driver over all series."""
    t = RaceTables(spark, data_dir)
    return driver_streaks(t.results, t.races, t.drivers)


# ---------------------------------------------------------------- check SQL (DuckDB)

DRIVER_STREAKS_SQL = """
WITH c AS (SELECT driverId, raceId, date, max(positionOrder = 1) AS win, max(positionOrder BETWEEN 1 AND 3) AS podium,
                  max(points > 0) AS points, max(regexp_full_match(trim(position), '[0-9]+')) AS classified
           FROM results JOIN races USING (raceId) GROUP BY ALL),
n AS (SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY date, raceId) AS i, count(*) OVER (PARTITION BY driverId) AS n
      FROM c),
k AS (SELECT driverId, raceId, i, n, unnest(['win', 'podium', 'points', 'classified']) AS kind,
             unnest([win, podium, points, classified]) AS counts FROM n),
g AS (SELECT *, i - row_number() OVER (PARTITION BY driverId, kind ORDER BY i) AS island FROM k WHERE counts),
s AS (SELECT driverId, kind, count(*) AS streak, min(i) AS first_i, max(i) = any_value(n) AS ongoing,
             arg_min(raceId, i) AS first_raceId, arg_max(raceId, i) AS last_raceId
      FROM g GROUP BY driverId, kind, island)
SELECT driverId, forename || ' ' || surname AS driver_name, kind, streak, first_raceId, last_raceId, ongoing
FROM s JOIN drivers USING (driverId)
QUALIFY row_number() OVER (PARTITION BY driverId, kind ORDER BY streak DESC, first_i) = 1
"""
