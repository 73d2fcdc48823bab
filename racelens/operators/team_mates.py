"""Which drivers of all eras can be compared through chains of team-mates, and how long the chains are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..session import through_storage
from ..sources.tables import RaceTables


def team_mates(results: DataFrame) -> DataFrame:
    """``(driverId, mateId)``: all drivers who drove for one team in one race, each pair in both directions once."""
    cars = results.select("raceId", "constructorId", "driverId").distinct()
    # A team has few cars in a race, so the pairs stay in proportion to the results.
    return (cars.join(cars.withColumnRenamed("driverId", "mateId"), ["raceId", "constructorId"])
            .filter("driverId <> mateId").select("driverId", "mateId").distinct())


def _nearest_centres(drivers: DataFrame, mates: DataFrame) -> DataFrame:
    """``(driverId, centre)`` for ``drivers(driverId, starts)``; ``centre`` holds starts, -driverId and -links of the centre.

    Every driver first is a centre.  In each round all drivers hear of their team-mates' centres and keep the
    greatest; news travels one link a round, so the first to arrive came the shortest way.  Rounds end once
    nobody changes, which takes as many as the longest chain has links.
    """
    state = through_storage(drivers.select("driverId", F.struct(
        "starts", (-F.col("driverId")).alias("minus_id"), F.lit(0).alias("minus_links")).alias("centre")), "centres")
    while True:
        heard = state.select(F.col("driverId").alias("mateId"), F.struct(
            "centre.starts", "centre.minus_id", (F.col("centre.minus_links") - 1).alias("minus_links")).alias("heard"))
        best = mates.join(heard, "mateId").groupBy("driverId").agg(F.max("heard").alias("heard"))
        changes = Observation()
        state = through_storage(
            state.join(best, "driverId", "left")
            .observe(changes, F.count_if(F.col("heard") > F.col("centre")).alias("n"))
            .select("driverId", F.greatest("centre", "heard").alias("centre")), "centres")
        if not changes.get["n"]:
            return state


def team_mate_links(results: DataFrame) -> DataFrame:
    """Per driver the centre of their group, the group's size, the fewest links to the centre and the next driver on the way.

    A group is all drivers connected through team-mates.  Its centre is the driver with the most results (the lowest id, if
    several have).  A driver who never had a team-mate is a group alone.
    """
    mates = through_storage(team_mates(results), "team_mates")
    drivers = results.groupBy("driverId").agg(F.count(F.lit(1)).alias("starts"))
    found = _nearest_centres(drivers, mates).select(
        "driverId", (-F.col("centre.minus_id")).alias("centre_driverId"), (-F.col("centre.minus_links")).alias("links"))
    sizes = found.groupBy("centre_driverId").agg(F.count(F.lit(1)).alias("group_size"))
    closer = found.select(F.col("driverId").alias("mateId"), (F.col("links") + 1).alias("links"))
    via = (mates.join(closer, "mateId").join(found.select("driverId", "links"), ["driverId", "links"])
           .groupBy("driverId").agg(F.min("mateId").alias("via_driverId")))
    return found.join(sizes, "centre_driverId").join(via, "driverId", "left").select(
        "driverId", "centre_driverId", "group_size", "links", "via_driverId")


def run_team_mate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains of team-mates from every driver to the centre of their group."""
    return team_mate_links(RaceTables(spark, data_dir).results)
