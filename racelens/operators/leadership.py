"""Race leadership read from the lap-by-lap running order: laps led and lead changes.

``lap_times.position`` is a car's place in the running order at the end of a
lap.  The leader of a lap is the car in position 1.  Rows repeating (race,
driver, lap) are copies of one lap and count once; should two cars both be
shown in position 1 on the same lap, the lower driverId is taken, so every
(race, lap) has at most one leader.

Only the position-1 rows are used (about one row per race and lap, a small
slice of ``lap_times``, and the filter is pushed into the scan).  They are
reduced to one leader per (race, lap) by an aggregate that combines map-side,
so copies and the driver who leads most often never meet in one task.  Lead
changes compare each leader row with the one before it in the same race: a
window over the leader rows of one race -- at most one row per lap, so its
size is bounded by the race distance, not by the number of lap rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import sql
from ..functions.columns import full_name
from ..sources.tables import RaceTables


def lap_leaders(lap_times: DataFrame) -> DataFrame:
    """(raceId, lap, leaderId): the car in position 1 at the end of each lap."""
    return (lap_times.filter(F.col("position") == 1)
            .groupBy("raceId", "lap").agg(F.min("driverId").alias("leaderId")))


def driver_laps_led(lap_times: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per driver and season: laps led and races with at least one lap led.

    Laps of unknown races or drivers are not counted.  Laps are first counted
    per (driver, race), so races led is an exact count without a distinct
    aggregate.
    """
    per_race = (lap_leaders(lap_times).groupBy("leaderId", "raceId")
                .agg(F.count(F.lit(1)).alias("laps")))
    per_season = (per_race.join(races.select("raceId", "year"), "raceId")
                  .groupBy(F.col("leaderId").alias("driverId"), "year")
                  .agg(F.sum("laps").alias("laps_led"), F.count(F.lit(1)).alias("races_led")))
    return (per_season.join(drivers.select("driverId", full_name().alias("driver_name")),
                            "driverId")
            .select("driverId", "driver_name", "year", "laps_led", "races_led"))


def race_lead_changes(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Per race with a leader on some lap: laps with a leader, lead changes, leaders, final leader.

    A lead change is a lap whose leader differs from the leader of the lap
    just before; a lap without a leader row breaks the comparison, so no
    change is counted across it.  ``final_leader_id`` leads the last lap
    with a leader.  Races unknown to ``races`` are left out.
    """
    in_race = Window.partitionBy("raceId").orderBy("lap")
    leaders = lap_leaders(lap_times).select(
        "raceId", "lap", "leaderId",
        F.lag("lap").over(in_race).alias("previous_lap"),
        F.lag("leaderId").over(in_race).alias("previous_leader"))
    changed = ((F.col("previous_lap") == F.col("lap") - 1)
               & (F.col("previous_leader") != F.col("leaderId")))
    # The rows are already clustered by race, so these aggregates add no shuffle.
    per_race = leaders.groupBy("raceId").agg(
        F.count(F.lit(1)).alias("laps_with_leader"),
        F.count_if(changed).alias("lead_changes"),
        F.count_distinct("leaderId").alias("distinct_leaders"),
        F.max_by("leaderId", "lap").alias("final_leader_id"))
    return (per_race.join(races.select("raceId", "year", F.col("name").alias("race_name")),
                          "raceId")
            .select("raceId", "year", "race_name", "laps_with_leader", "lead_changes",
                    "distinct_leaders", "final_leader_id"))


# ---------------------------------------------------------------- jobs over a data folder

def run_driver_laps_led(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return driver_laps_led(t.lap_times, t.races, t.drivers)


def run_race_lead_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return race_lead_changes(t.lap_times, t.races)


# ---------------------------------------------------------------- check SQL (DuckDB)

_LEADERS = """
SELECT raceId, lap, min(driverId) AS leaderId FROM lap_times WHERE position = 1 GROUP BY raceId, lap
"""

DRIVER_LAPS_LED_SQL = f"""
WITH l AS ({_LEADERS})
SELECT l.leaderId AS driverId, {sql.name()} AS driver_name, ra.year,
       count(*) AS laps_led, count(DISTINCT l.raceId) AS races_led
FROM l JOIN races ra ON ra.raceId = l.raceId JOIN drivers d ON d.driverId = l.leaderId
GROUP BY l.leaderId, d.forename, d.surname, ra.year
"""

RACE_LEAD_CHANGES_SQL = f"""
WITH l AS ({_LEADERS})
SELECT l.raceId, ra.year, ra.name AS race_name, count(*) AS laps_with_leader,
       count(*) FILTER (WHERE p.leaderId <> l.leaderId) AS lead_changes,
       count(DISTINCT l.leaderId) AS distinct_leaders,
       arg_max(l.leaderId, l.lap) AS final_leader_id
FROM l LEFT JOIN l p ON p.raceId = l.raceId AND p.lap = l.lap - 1
JOIN races ra ON ra.raceId = l.raceId
GROUP BY l.raceId, ra.year, ra.name
"""
