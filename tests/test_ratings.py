"""Strengths from duels against a plain solution of the same equations. All duels are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from racelens.operators.ratings import (DUEL_COUNTS_SQL, _with_step, driver_skill_ratings, run_driver_skill_ratings, strengths,
                                        team_mate_duels)

from .conftest import data_root, duck_over
from .test_plans import formatted_plan


def exact(duels):
    """Strengths of a dict of {(winner, loser): count}, by plain repetition until nothing changes."""
    drivers = {d for pair in duels for d in pair}
    own = dict.fromkeys(drivers, 1.0)
    for _ in range(5_000):
        wins, share = dict.fromkeys(drivers, 5.0), {d: 10 / (own[d] + 1) for d in drivers}
        for (winner, loser), n in duels.items():
            wins[winner] += n
            for d in (winner, loser):
                share[d] += n / (own[winner] + own[loser])
        own = {d: wins[d] / share[d] for d in drivers}
    return own


def table(spark, duels):
    both = {(a, b) for pair in duels for a, b in (pair, pair[::-1])}
    rows = [(a, b, duels.get((a, b), 0) + duels.get((b, a), 0), duels.get((a, b), 0)) for a, b in both]
    return spark.createDataFrame(rows, "driverId long, opponentId long, duels long, won long")


def test_strengths_equal_the_exact_solution(spark):
    draw = random.Random(11)
    duels = {(a, b): draw.randrange(1, 40) for a in range(6) for b in range(6) if a != b and draw.random() < 0.3} | {(0, 20): 90, (20, 21): 1}
    found = {r.driverId: r.strength for r in strengths(table(spark, duels)).collect()}
    assert found == pytest.approx(exact(duels), rel=0.01)
    turned = {r.driverId: 1 / r.strength for r in strengths(table(spark, {pair[::-1]: n for pair, n in duels.items()})).collect()}
    assert found == pytest.approx(turned, rel=0.01)


def test_duels_of_team_mates(spark):
    # Race, team, driver, order: driver 1 has two cars in race 1; orders that are equal, zero or missing make no duel.
    rows = [(1, 1, 1, 1), (1, 1, 1, 4), (1, 1, 2, 2), (1, 2, 3, 3), (2, 1, 1, 5), (2, 1, 2, 5), (3, 1, 1, 0), (3, 1, 2, 1), (4, 1, 2, None), (4, 1, 1, 1)]
    results = spark.createDataFrame(rows, "raceId long, constructorId long, driverId long, positionOrder int")
    assert {tuple(r) for r in team_mate_duels(results).collect()} == {(1, 2, 2, 1), (2, 1, 2, 1)}
    drivers = spark.createDataFrame([(1, "A", "B"), (3, "C", "D")], "driverId long, forename string, surname string")
    assert [tuple(r)[:4] for r in driver_skill_ratings(results, drivers).collect()] == [(1, "A B", 2, 1)]
    assert driver_skill_ratings(results.limit(0), drivers).count() == 0


def test_duels_of_the_tables_match_sql(spark):
    folder = f"{data_root()}/odd"
    want = set(duck_over(folder).execute(DUEL_COUNTS_SQL).fetchall())
    assert {tuple(r)[:4] for r in run_driver_skill_ratings(spark, folder).collect()} == want


def test_rounds_send_no_strengths_to_every_task(spark, capsys, tmp_path):
    def stored(df, name):
        # Spark knows the size of stored tables, and these are small.
        df.write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    duels = stored(table(spark, {(1, 2): 3, (2, 3): 1}), "duels")
    none = F.array().cast("array<double>")
    drivers = duels.groupBy("driverId").agg(F.sum("won").alias("won")).select("*", F.lit(0.0).alias("x"), none.alias("steps"))
    results = spark.createDataFrame([(1, 1, 1, 1), (1, 1, 2, 2)], "raceId long, constructorId long, driverId long, positionOrder int")
    for made in (_with_step(duels, stored(drivers, "drivers")), team_mate_duels(stored(results, "results"))):
        assert "Broadcast" not in formatted_plan(made, capsys)
