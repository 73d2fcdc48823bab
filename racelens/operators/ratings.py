"""Strengths of drivers of all eras on one scale, from duels between team-mates.

Team-mates drive the same car, so who finishes ahead says something about the driver alone.  The probability that a driver
of strength s beats one of strength t is taken as s / (s + t).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import full_name
from ..session import through_storage
from ..sources.tables import RaceTables

# Imaginary duels of every driver with an opponent of strength 1, half of them won.
IMAGINARY = 10
# Largest error of a strength, as a share of it.
TOLERANCE = 0.005
MEMORY = 8
MOST_ROUNDS = 1000

# DuckDB: duels and wins of every driver, which the strengths are fitted to.
DUEL_COUNTS_SQL = """
SELECT a.driverId, concat(d.forename, ' ', d.surname) AS driver_name, count(*) AS duels,
       count(*) FILTER (WHERE a.positionOrder < b.positionOrder) AS duels_won
FROM results a JOIN results b USING (raceId, constructorId) JOIN drivers d ON d.driverId = a.driverId
WHERE a.driverId <> b.driverId AND a.positionOrder <> b.positionOrder AND a.positionOrder > 0 AND b.positionOrder > 0
GROUP BY a.driverId, d.forename, d.surname
"""


def team_mate_duels(results: DataFrame) -> DataFrame:
    """Per driver and team-mate how often they met (``duels``) and how often the driver finished ahead (``won``).

    Every pair of results of one team in one race counts if both have a finishing order and these differ.
    """
    placed = results.filter(F.col("positionOrder") > 0).select("raceId", "constructorId", "driverId", "positionOrder")
    other = placed.withColumnsRenamed({"driverId": "opponentId", "positionOrder": "opponentOrder"})
    # A team has few cars in a race, so the pairs stay in proportion to the results.
    met = placed.join(other.hint("merge"), ["raceId", "constructorId"]).filter(
        (F.col("driverId") != F.col("opponentId")) & (F.col("positionOrder") != F.col("opponentOrder")))
    return met.groupBy("driverId", "opponentId").agg(
        F.count("*").alias("duels"), F.count_if(F.col("positionOrder") < F.col("opponentOrder")).alias("won"))


def _with_step(duels: DataFrame, drivers: DataFrame) -> DataFrame:
    """``drivers`` with ``step``: how far the log strength ``x`` is from wins over what a unit of strength would win.

    The joins are made by shuffles at any size: broadcasts would pass all strengths through one process in every round.
    """
    opponents = drivers.select(F.col("driverId").alias("opponentId"), F.exp("x").alias("other")).hint("shuffle_hash")
    own = drivers.select("driverId", F.exp("x").alias("own")).hint("shuffle_hash")
    expected = (duels.join(opponents, "opponentId").join(own, "driverId").groupBy("driverId")
                .agg(F.sum(F.col("duels") / (F.col("own") + F.col("other"))).alias("per_strength")))
    share = F.col("per_strength") + IMAGINARY / (F.exp("x") + 1)
    step = F.log((F.col("won") + IMAGINARY / 2) / share) - F.col("x")
    return drivers.join(expected.hint("shuffle_hash"), "driverId").withColumn("step", step).drop("per_strength")


def strengths(duels: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``(driverId, duels, won, strength)``: the strengths under which each driver's expected wins equal the actual ones.

    Each round takes a step towards the solution from the strengths so far.  The next strengths are the mixture of the
    last ``MEMORY`` rounds whose steps cancel out best, which needs a tenth of the rounds of plain steps.  The wins that a
    driver's strength leaves unexplained, over those that the imaginary duels would give back for a change of
    it, bound the error of all strengths, so rounds end when that is below ``tolerance``.
    """
    duels = through_storage(duels, "duels")
    none = F.array().cast("array<double>")
    state = duels.groupBy("driverId").agg(F.sum("duels").alias("duels"), F.sum("won").alias("won")).select(
        "*", F.lit(0.0).alias("x"), none.alias("steps"), none.alias("reached"))
    unexplained = (F.col("won") + IMAGINARY / 2) * F.abs(1 - F.exp(-F.element_at("steps", 1)))
    given_back = IMAGINARY * F.exp("x") / F.pow(F.exp("x") + 1, F.lit(2))
    for done in range(1, MOST_ROUNDS + 1):
        rounds = range(min(done, MEMORY))
        stepped = _with_step(duels, state).select(
            "driverId", "duels", "won", "x", F.slice(F.concat(F.array("step"), "steps"), 1, MEMORY).alias("steps"),
            F.slice(F.concat(F.array(F.col("x") + F.col("step")), "reached"), 1, MEMORY).alias("reached"))
        totals = Observation()
        products = [F.sum(F.get("steps", i) * F.get("steps", j)).alias(f"{i},{j}") for i in rounds for j in rounds]
        state = through_storage(stepped.observe(totals, F.max(unexplained / given_back).alias("error"), *products), "strengths")
        if totals.get["error"] is None or totals.get["error"] < tolerance:
            return state.select("driverId", "duels", "won", F.exp("x").alias("strength"))
        overlap = np.array([[totals.get[f"{i},{j}"] for j in rounds] for i in rounds])
        mixture = np.linalg.solve(overlap + 1e-14 * np.trace(overlap) * np.eye(len(overlap)), np.ones(len(overlap)))
        mixed = sum((float(part) * F.get("reached", i) for i, part in enumerate(mixture / mixture.sum())), F.lit(0.0))
        state = state.withColumn("x", mixed)
    raise ArithmeticError(f"strengths still change after {MOST_ROUNDS} rounds")


def driver_skill_ratings(results: DataFrame, drivers: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Strength of every driver who ever met a team-mate, with the duels it rests on; above 1 is better than average."""
    rated = strengths(team_mate_duels(results), tolerance)
    return rated.join(drivers.select("driverId", full_name().alias("driver_name")), "driverId").select(
        "driverId", "driver_name", "duels", F.col("won").alias("duels_won"), "strength")


def run_driver_skill_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return driver_skill_ratings(t.results, t.drivers)
