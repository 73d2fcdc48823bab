"""Two short seasons with every expected value worked out by hand. All names and values are made up for the tests."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from racelens.operators import championship, constructors, pace, races, season_points, timing
from racelens.plans import season_summary

from .test_fixtures import people, result, table


@pytest.fixture(scope="module")
def t(spark):
    def race(i, year, round_, circuit):
        return {"raceId": i, "seriesId": 1, "year": year, "round": round_, "circuitId": circuit, "name": f"R{i}"}

    def stop(race, driver, number, ms):
        return {"raceId": race, "driverId": driver, "stop": number, "lap": number + 5, "milliseconds": ms}

    rows = {
        "races": [race(1, 2011, 1, 1), race(2, 2011, 11, 1), race(3, 2012, 1, 2)],
        "circuits": [{"circuitId": 1, "name": "Ring", "country": "X"}, {"circuitId": 2, "name": "Bay", "country": "Y"}],
        "constructors": [{"constructorId": 1, "name": "Ayo"}, {"constructorId": 2, "name": "Bex"}],
        "status_codes": [{"statusId": 1, "status": "Finished"}, {"statusId": 5, "status": "Engine"}],
        "results": [result(1, 1, 7, 1, order=1, grid=2, points="10"), result(2, 1, 8, 2, order=2, status=5, points="6"),
                    result(3, 2, 8, 2, order=1, points="10"), result(4, 2, 7, 1, order=4, grid=3, status=5),
                    result(5, 3, 7, 1, order=1, points="10.5")],
        "pit_stops": [stop(1, 7, 1, 20000), stop(1, 7, 2, 21001), stop(1, 8, 1, None), stop(2, 8, 1, 30000), stop(3, 7, 1, 19999)],
        "lap_times": [{"raceId": 1, "driverId": 7, "lap": lap, "milliseconds": 90000 + lap} for lap in (1, 2)],
        "constructor_standings": [
            {"constructorStandingsId": i, "raceId": race, "constructorId": team, "points": D(points)}
            for i, (race, team, points) in enumerate([(1, 1, 10), (2, 1, 10), (2, 2, 20), (3, 1, 30), (3, 2, 19)])],
    }
    frames = {name: table(spark, name, data) for name, data in rows.items()}
    return type("Tables", (), frames | {"drivers": people(spark, [7, 8])})


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_constructor_season_averages(t):
    assert found(constructors.constructor_season_avg_points(t.results, t.races, t.constructors)) == [
        (1, "Ayo", 2011, 37, 2, D("18.50")), (1, "Ayo", 2012, 25, 1, D("25.00")), (2, "Bex", 2011, 43, 2, D("21.50"))]


def test_circuits(t):
    assert found(races.circuit_dnf_rates(t.results, t.races, t.circuits, t.status_codes, min_results=1)) == [
        (1, "Ring", "X", 4, 2, D("50.00"))]
    assert found(races.driver_circuit_performance(t.results, t.races, t.circuits, t.drivers)) == [
        (7, "F7 S7", 1, "Ring", 2, D("10.00"), 1, 1, D("2.50"), D("2.50")),
        (7, "F7 S7", 2, "Bay", 1, D("10.50"), 1, 1, D("1.00"), D("1.00")),
        (8, "F8 S8", 1, "Ring", 2, D("16.00"), 1, 2, D("1.50"), D("1.00"))]
    best = races.circuit_specialists(t.results, t.races, t.circuits, t.drivers, venue="rING").collect()
    assert list(map(tuple, best)) == [(8, "F8 S8", 1, "Ring", D("16.00"), 1, 2, D("1.50"), 2),
                                      (7, "F7 S7", 1, "Ring", D("10.00"), 1, 1, D("2.50"), 2)]


def test_pit_crews(t):
    assert found(timing.team_pitstop_performance(t.pit_stops, t.races, t.results, t.constructors)) == [
        (2011, 1, "Ayo", 2, D("20.501"), D("20.000"), D("21.001")), (2011, 2, "Bex", 1, *[D("30.000")] * 3),
        (2012, 1, "Ayo", 1, *[D("19.999")] * 3)]
    crews = timing.pit_crew_by_circuit(t.pit_stops, t.races, t.circuits, t.results, t.constructors).collect()
    assert list(map(tuple, crews)) == [(2, "Bay", 1, "Ayo", D("19.999")), (1, "Ring", 1, "Ayo", D("20.501")),
                                       (1, "Ring", 2, "Bex", D("30.000"))]


def test_titles(t):
    assert found(championship.championship_leadership(t.results, t.races, t.drivers)) == [
        (2011, 7, "F7 S7", D("10.00"), 8, "F8 S8", D("16.00"), "Different"),
        (2012, 7, "F7 S7", D("10.50"), 7, "F7 S7", D("10.50"), "Same")]
    assert found(championship.close_title_deciders(t.constructor_standings, t.races, t.constructors)) == [
        (2011, "Bex", "Ayo", D("20.00"), D("10.00"), D("10.00"))]


def test_season_summary(t):
    assert found(season_summary.driver_season_summary(t.results, t.races, t.drivers, t.lap_times, t.pit_stops)) == [
        (7, 2011, "F7 S7", 2, D("10.00"), 1, 2, D("90.002"), 2), (7, 2012, "F7 S7", 1, D("10.50"), 1, 0, None, 1),
        (8, 2011, "F8 S8", 2, D("16.00"), 1, 0, None, 2)]


@pytest.mark.parametrize("sprint_points,decided", [(None, (1, 1, 1, 7, D("11.00"))), ("2", (2, 11, 0, 8, D("1.00")))])
def test_title_is_open_while_a_sprint_can_turn_it(spark, t, sprint_points, decided):
    standings = table(spark, "driver_standings", [
        {"driverStandingsId": i, "raceId": race, "driverId": driver, "points": D(points), "position": position}
        for i, (race, driver, points, position) in enumerate([(1, 7, 21, 1), (1, 8, 10, 2), (2, 7, 21, 2), (2, 8, 22, 1)])])
    sprints = table(spark, "sprint_results", [result(1, 2, 8, points=sprint_points)] if sprint_points else [])
    assert found(season_points.title_deciding_races(standings, t.races, t.results, sprints)) == [(1, 2011, *decided)]


def test_docked_points_are_an_adjustment(spark, t):
    standings = table(spark, "constructor_standings", [
        {"constructorStandingsId": i, "raceId": i, "constructorId": 1, "points": D(points)} for i, points in ((1, 10), (2, 8))])
    scored = table(spark, "constructor_results", [{"raceId": 1, "constructorId": 1, "points": D(10)}])
    sprints = table(spark, "sprint_results", [result(1, 2, 7, team=1, points="3")])
    assert found(season_points.constructor_points_ledger(standings, scored, sprints, t.races)) == [
        (1, 1, 1, 0, 10, 0, 0, 10), (2, 2, 1, 10, 0, 3, -5, 8)]


def test_a_missing_lap_ends_the_trace(spark):
    laps = table(spark, "lap_times", [{"raceId": 1, "driverId": driver, "lap": lap, "milliseconds": ms} for driver, lap, ms in (
        (7, 1, 100), (7, 2, 110), (7, 2, 110), (8, 1, 105), (8, 3, 100))])
    assert found(pace.race_trace(laps)) == [(1, 7, 1, 100, 1, 0, None), (1, 7, 2, 210, 1, 0, None), (1, 8, 1, 105, 2, 5, 5),
                                            (1, 8, 3, None, None, None, None)]


def test_pace_is_relative_to_the_fastest(spark):
    grid = table(spark, "qualifying", [{"raceId": 1, "driverId": 7, "q1": "1:02.000", "q2": "1:00.000", "q3": "\\N"},
                                       {"raceId": 1, "driverId": 8, "q1": "1:01.500"}, {"raceId": 1, "driverId": 9, "q1": "0:50.x"}])
    laps = table(spark, "lap_times", [{"raceId": 1, "driverId": driver, "lap": lap, "milliseconds": ms} for driver, lap, ms in (
        (7, 1, 1), (7, 2, 90000), (7, 3, 90001), (8, 2, 99000), (9, 2, 95000))])
    assert found(pace.qualifying_vs_race_pace(grid, laps)) == [
        (1, 7, 60000, D("90000.5"), 2, D("0.000"), D("0.000"), D("0.000")),
        (1, 8, 61500, D("99000.0"), 1, D("2.500"), D("9.999"), D("-7.499"))]
