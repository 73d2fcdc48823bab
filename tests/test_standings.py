"""Published constructor standings checked against totals recomputed from results.

All ids, names and points below are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

from racelens.operators import standings
from racelens.streaming import live_points

from .test_fixtures import result, table


def test_constructor_standings_checked_against_results(spark):
    races_df = table(spark, "races", [
        {"raceId": 1, "seriesId": 1, "year": 2021, "round": 1, "name": "A"},
        {"raceId": 2, "seriesId": 1, "year": 2021, "round": 2, "name": "B"},
        {"raceId": 3, "seriesId": 2, "year": 2021, "round": 1, "name": "C"},   # another series
    ])
    res = table(spark, "results", [
        result(1, 1, 10, team=7, order=1, points="25"),
        result(2, 1, 11, team=7, order=2, points="18"),
        result(3, 1, 12, team=8, order=3, points="15"),
        result(4, 2, 12, team=8, order=1, points="25"),   # team 7 misses round 2
        result(5, 3, 10, team=7, order=1, points="9"),
    ])
    sprints = table(spark, "sprint_results", [result(6, 2, 12, team=8, order=1, points="8")])
    published = table(spark, "constructor_standings", [
        {"constructorStandingsId": 100, "raceId": 1, "constructorId": 7, "points": Decimal("43"),
         "position": 1, "wins": 1},
        {"constructorStandingsId": 101, "raceId": 2, "constructorId": 7, "points": Decimal("43"),
         "position": 2, "wins": 1},
        {"constructorStandingsId": 102, "raceId": 2, "constructorId": 8, "points": Decimal("48"),
         "position": 1, "wins": 1},
        {"constructorStandingsId": 103, "raceId": 3, "constructorId": 7, "points": Decimal("10"),
         "position": 1, "wins": 1},                       # made-up wrong total: 9 scored
    ])
    got = {r["constructorStandingsId"]: (r["recomputed_points"], r["recomputed_wins"], r["consistent"])
           for r in standings.constructor_standings_consistency(published, res, sprints,
                                                                races_df).collect()}
    assert got == {100: (Decimal("43.00"), 1, True), 101: (Decimal("43.00"), 1, True),
                   102: (Decimal("48.00"), 1, True), 103: (Decimal("9.00"), 1, False)}


def test_constructor_points_progression_runs_per_series(spark):
    races_df = table(spark, "races", [
        {"raceId": 1, "seriesId": 1, "year": 2021, "round": 1, "name": "A"},
        {"raceId": 2, "seriesId": 1, "year": 2021, "round": 2, "name": "B"},
        {"raceId": 3, "seriesId": 2, "year": 2021, "round": 1, "name": "C"},   # another series
    ])
    res = table(spark, "results", [
        result(1, 1, 10, team=7, order=1, points="25"),
        result(2, 1, 11, team=7, order=2, points="18"),
        result(3, 2, 10, team=7, order=3, points="15"),
        result(4, 3, 10, team=7, order=1, points="9"),
    ])
    sprints = table(spark, "sprint_results", [result(5, 2, 11, team=7, order=1, points="8")])
    got = {r["raceId"]: (r["race_points"], r["season_points"], r["season_wins"])
           for r in standings.constructor_points_progression(res, sprints, races_df).collect()}
    assert got == {1: (Decimal("43.00"), Decimal("43.00"), 1),
                   2: (Decimal("23.00"), Decimal("66.00"), 1),
                   3: (Decimal("9.00"), Decimal("9.00"), 1)}


def test_unclassified_first_place_is_no_win_not_null(spark):
    races_df = table(spark, "races", [
        {"raceId": 1, "seriesId": 1, "year": 2006, "round": 1, "name": "A"}])
    # the only result of driver 3: first in the finishing order but not classified
    res = table(spark, "results", [result(1, 1, 3, order=1, position="\\N", points="0")])
    sprints = table(spark, "sprint_results", [])
    progression = standings.driver_points_progression(res, sprints, races_df).first()
    assert (progression["season_points"], progression["season_wins"]) == (Decimal("0.00"), 0)
    totals = live_points.batch_season_points(res, sprints, races_df).first()
    assert totals["wins"] == 0
