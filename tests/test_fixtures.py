"""Hand-built rows aimed at the semantic edge cases of each operator.

All names and values below are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from racelens.functions.columns import half_up_div, lookup_points, pct, whole_number
from racelens.operators import championship, constructors, drivers, races, results, timing
from racelens.sources.tables import raw_schema, read_csv_table

D = Decimal


def table(spark, name, rows):
    """A raw-shaped table from dicts; unspecified columns are null."""
    schema = raw_schema(name)
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def result(rid, race, driver, team=1, order=1, grid=1, position=None, status=1, points="0"):
    pos = position if position is not None else str(order)
    return {"resultId": rid, "raceId": race, "driverId": driver, "constructorId": team,
            "grid": grid, "position": pos, "positionText": pos, "positionOrder": order,
            "points": D(points), "statusId": status, "milliseconds": "\\N", "fastestLap": "\\N"}


def people(spark, ids):
    return table(spark, "drivers", [{"driverId": i, "forename": f"F{i}", "surname": f"S{i}"}
                                    for i in ids])


def test_null_rank_policies(spark):
    res = table(spark, "results", [result(1, 1, 7, position="\\N", order=20),
                                   result(2, 2, 7, order=1), result(3, 3, 7, order=3)])
    d = people(spark, [7])
    excl = drivers.driver_career_stats(res, d).first()
    zero = drivers.driver_career_stats(res, d, null_rank="zero").first()
    assert (excl.wins, excl.podiums, excl.total_races) == (1, 2, 3)
    assert (zero.wins, zero.podiums, zero.points_finishes) == (1, 3, 3)


def test_whole_number_parsing(spark):
    df = spark.createDataFrame([(" 3 ",), ("1.5",), ("\\N",), ("abc",), ("12",)], "p string")
    got = [r[0] for r in df.select(whole_number("p")).collect()]
    assert got == [3, None, None, None, 12]


def test_failure_keywords_ignore_case(spark):
    status = table(spark, "status_codes", [
        {"statusId": i, "status": s} for i, s in enumerate(
            ["Accident", "Engine misfire", "Collision", "+1 Lap", "Finished", "Did not qualify",
             "ENGINE FAILURE", "Élément électrique"], start=1)])
    flags = dict(results.failure_statuses(status).select("status", "is_failure").collect())
    assert flags["Accident"] and flags["Engine misfire"] and flags["ENGINE FAILURE"]
    assert not flags["Collision"] and not flags["Did not qualify"] and not flags["Élément électrique"]
    res = table(spark, "results", [result(i, 1, 7, status=i) for i in range(1, 6)])
    row = drivers.driver_dnf_stats(res, status, people(spark, [7])).first()
    assert (row.dnf_count, row.total_races, row.dnf_percentage) == (2, 5, D("40.00"))


def test_retirement_counts_finishers_before_filter(spark):
    res = table(spark, "results", [result(1, 1, 7, status=1), result(2, 1, 8, status=1),
                                   result(3, 1, 9, status=11), result(4, 1, 10, status=31)])
    status = table(spark, "status_codes", [{"statusId": s, "status": "x"} for s in (1, 11, 31)])
    rc = table(spark, "races", [{"raceId": 1, "year": 2000, "round": 1, "circuitId": 1, "name": "R"}])
    circ = table(spark, "circuits", [{"circuitId": 1, "name": "C"}])
    row = races.race_retirements(res, status, rc, circ).first()
    assert (row.num_retirements, row.finishers, row.retirement_percentage) == (2, 2, D("50.00"))


def test_teammate_battles_match_brute_force(spark):
    rows, rid = [], 1
    # 2 teams x 2 drivers x 2 races, plus a repeated row and a second car
    for race, team in itertools.product((1, 2), (1, 2)):
        for k, driver in enumerate((team * 10 + 1, team * 10 + 2)):
            order = (k + race + team) % 2 + 2 * (team - 1) + 1
            rows.append(result(rid, race, driver, team=team, order=order))
            rid += 1
    rows.append(dict(rows[0], resultId=99))
    rows.append(result(100, 1, 11, team=1, order=9))
    res = table(spark, "results", rows)
    rc = table(spark, "races", [{"raceId": r, "year": 2020, "round": r, "circuitId": 1,
                                 "name": "R"} for r in (1, 2)])
    got = {r.driverId: (r.wins, r.battles) for r in drivers.teammate_battles(res, rc).collect()}
    want = {}
    for a, b in itertools.product(rows, rows):
        if (a is not b and a["raceId"] == b["raceId"] and a["constructorId"] == b["constructorId"]
                and a["driverId"] != b["driverId"]):
            w, n = want.get(a["driverId"], (0, 0))
            want[a["driverId"]] = (w + (a["positionOrder"] < b["positionOrder"]), n + 1)
    assert got == want


def test_gap_to_next_below_and_leader(spark):
    rc = table(spark, "races", [{"raceId": 5, "year": 2001, "round": 1, "circuitId": 1, "name": "R"}])
    cons = table(spark, "constructors", [{"constructorId": i, "name": f"T{i}"} for i in (1, 2, 3, 4)])
    st = table(spark, "constructor_standings", [
        {"constructorStandingsId": i, "raceId": 5, "constructorId": i, "points": D(p), "position": i}
        for i, p in ((1, "100"), (2, "90"), (3, "70"), (4, "10"))])
    rows = championship.title_fight_gaps(st, rc, cons).orderBy("championship_position").collect()
    assert [r.gap_to_next_below for r in rows] == [D("10.00"), D("20.00"), None]
    assert [r.points_behind_leader for r in rows] == [D("0.00"), D("10.00"), D("30.00")]


def test_rounding_before_filter_and_half_up(spark):
    df = spark.createDataFrame([(1, 250), (201, 20000), (-1, 8), (5, 1000)], "n long, d long")
    got = [r[0] for r in df.select(half_up_div("n", "d")).collect()]
    assert got == [D("0.00"), D("0.01"), D("-0.13"), D("0.01")]
    assert df.select(pct("n", "d")).collect()[1][0] == D("1.01")
    # 250 starts with one place lost in total: mean 0.004 rounds to 0.00 and is dropped
    rows = [result(i, i, 7, grid=5, order=5) for i in range(1, 250)] + [result(250, 250, 7, grid=5, order=6)]
    res = table(spark, "results", rows)
    assert drivers.drivers_losing_positions(res, people(spark, [7])).count() == 0


def test_top_k_tie_break_by_id(spark):
    res = table(spark, "results", [result(1, 1, 5, order=1), result(2, 2, 3, order=1)])
    top = drivers.top_normalized_points(res, people(spark, [3, 5]), n=1).collect()
    assert [r.driverId for r in top] == [3]


def test_rank_keeps_ties(spark):
    rc = table(spark, "races", [{"raceId": 1, "year": 2000, "round": 1, "circuitId": 1, "name": "R"}])
    cons = table(spark, "constructors", [{"constructorId": i, "name": f"T{i}"} for i in (3, 5)])
    res = table(spark, "results", [result(1, 1, 1, team=5, order=1), result(2, 1, 2, team=3, order=1)])
    champs = constructors.constructor_champions(res, rc, cons).collect()
    assert [r.constructorId for r in champs] == [3, 5]


def test_namesakes_stay_apart(spark):
    d = table(spark, "drivers", [{"driverId": 1, "forename": "Ana", "surname": "Roe"},
                                 {"driverId": 2, "forename": "Ana", "surname": "Roe"}])
    res = table(spark, "results", [result(1, 1, 1), result(2, 1, 2, order=2)])
    assert drivers.driver_career_stats(res, d).count() == 2


def test_head_to_head_tied_season_goes_to_b(spark):
    rc = table(spark, "races", [{"raceId": 1, "year": 2000, "round": 1, "circuitId": 1, "name": "R"}])
    cons = table(spark, "constructors", [{"constructorId": i, "name": n} for i, n in ((1, "A"), (2, "B"))])
    res = table(spark, "results", [result(1, 1, 1, team=1, order=1), result(2, 1, 2, team=2, order=1)])
    rows = {(r.constructor_A_id, r.constructor_B_id): (r.A_wins, r.B_wins, r.seasons_compared)
            for r in constructors.constructor_head_to_head(res, rc, cons).collect()}
    assert rows == {(1, 2): (0, 1, 1), (2, 1): (0, 1, 1)}


def test_grid_zero_is_excluded(spark):
    rc = table(spark, "races", [{"raceId": 1, "year": 2020, "round": 1, "circuitId": 1, "name": "R"}])
    circ = table(spark, "circuits", [{"circuitId": 1, "name": "C"}])
    res = table(spark, "results", [result(1, 1, 7, grid=0, order=1), result(2, 1, 8, grid=3, order=2)])
    row = races.race_overtakes(res, rc, circ).first()
    assert (row.total_position_changes, row.total_classified_finishers) == (1, 1)


def test_points_table(spark):
    df = spark.range(0, 12).select(F.col("id").cast("int").alias("positionOrder"))
    got = [r[0] for r in df.select(lookup_points()).collect()]
    assert got == [0, 25, 18, 15, 12, 10, 8, 6, 4, 2, 1, 0] and sum(got) == 101


def test_decade_edge(spark):
    rc = table(spark, "races", [{"raceId": 1, "year": 1959, "round": 1, "circuitId": 1, "name": "R"},
                                {"raceId": 2, "year": 1960, "round": 1, "circuitId": 1, "name": "R"}])
    cons = table(spark, "constructors", [{"constructorId": 1, "name": "T"}])
    res = table(spark, "results", [result(1, 1, 7), result(2, 2, 7)])
    decades = sorted(r.decade for r in constructors.constructor_decade_points(res, rc, cons).collect())
    assert decades == [1950, 1960]


def test_consecutive_titles(spark):
    rc = table(spark, "races", [{"raceId": y, "year": y, "round": 1, "circuitId": 1, "name": "R"}
                                for y in (2000, 2001, 2002, 2003)])
    cons = table(spark, "constructors", [{"constructorId": i, "name": f"T{i}"} for i in (1, 2)])
    st = table(spark, "constructor_standings", [
        {"constructorStandingsId": y, "raceId": y, "constructorId": 2 if y == 2002 else 1,
         "points": D("10"), "position": 1} for y in (2000, 2001, 2002, 2003)])
    rows = championship.back_to_back_constructor_titles(st, rc, cons).collect()
    assert [(r.current_year, r.constructorId) for r in rows] == [(2001, 1)]


def test_null_duration_counted_only_where_asked(spark):
    rc = table(spark, "races", [{"raceId": 1, "year": 2020, "round": 1, "circuitId": 1, "name": "R"}])
    pits = table(spark, "pit_stops", [
        {"raceId": 1, "driverId": 7, "stop": 1, "lap": 5, "milliseconds": 20000},
        {"raceId": 1, "driverId": 7, "stop": 2, "lap": 5, "milliseconds": None}])
    d = people(spark, [7])
    assert timing.most_pitstops_in_race(pits, rc, d).first().total_pitstops == 2
    assert timing.pit_lap_histogram(pits).first().pitstop_count == 2
    stats = timing.driver_pitstop_stats(pits, rc, d).first()
    assert (stats.total_pitstops, stats.avg_pitstop_time_sec) == (1, D("20.000"))


def test_sprint_labels(spark):
    rc = table(spark, "races", [{"raceId": r, "year": 2022, "round": r, "circuitId": 1, "name": "R"}
                                for r in (1, 2, 3)])
    d = people(spark, [7, 8])
    cons = table(spark, "constructors", [{"constructorId": i, "name": f"T{i}"} for i in (1, 2)])
    sprint = table(spark, "sprint_results", [result(1, 1, 7, team=1), result(2, 2, 7, team=1),
                                             result(3, 3, 7, team=1)])
    race = table(spark, "results", [result(1, 1, 7, team=1), result(2, 2, 8, team=1),
                                    result(3, 3, 8, team=2)])
    labels = [r.winner_comparison for r in races.sprint_vs_race_winners(rc, sprint, race, d, cons).collect()]
    assert labels == ["Same Driver", "Same Team", "Different"]


def test_csv_source(spark):
    folder = tempfile.mkdtemp(prefix="racelens-csv-")
    path = os.path.join(folder, "laps.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('id,name,fast lap-time\n1,"Circuit, Nord",\\N\n2,Zoë Ring,1:31.2\n')
    df = read_csv_table(spark, path)
    assert df.columns == ["id", "name", "fast_lap_time"]
    rows = df.orderBy("id").collect()
    assert rows[0]["name"] == "Circuit, Nord" and rows[0]["fast_lap_time"] == "\\N"
    assert rows[1]["name"] == "Zoë Ring"
    typed = read_csv_table(spark, path, "id bigint, name string, fast_lap_time string")
    assert dict(typed.dtypes)["id"] == "bigint"


def test_grid_position_outcomes(spark):
    rows = [result(1, 1, 1, order=1, grid=1), result(2, 1, 2, order=2, grid=2),
            result(3, 2, 1, order=3, grid=1), result(4, 2, 2, order=1, grid=2, position="\\N"),
            result(5, 2, 3, order=2, grid=0)]                  # pit-lane start: no slot
    got = {r["grid"]: tuple(r)[1:] for r in
           races.grid_position_outcomes(table(spark, "results", rows)).collect()}
    # slot 2 has a first place whose position is the marker: not a win, not a podium
    assert got == {1: (2, 1, 2, D("50.00"), D("100.00"), D("2.00")),
                   2: (2, 0, 1, D("0.00"), D("50.00"), D("1.50"))}


def test_constructor_reliability_counts_every_car(spark):
    status = table(spark, "status_codes", [
        {"statusId": 1, "status": "Finished"}, {"statusId": 2, "status": "GEARBOX"},
        {"statusId": 3, "status": "Collision"}])
    races_df = table(spark, "races", [{"raceId": 1, "year": 2001}, {"raceId": 2, "year": 2001},
                                      {"raceId": 3, "year": 2002}])
    teams = table(spark, "constructors", [{"constructorId": 5, "name": "Made-up Racing"}])
    res = table(spark, "results", [
        result(1, 1, 7, team=5, status=1), result(2, 1, 8, team=5, status=2),
        result(3, 2, 7, team=5, status=3), result(4, 2, 8, team=5, status=99),  # unknown status
        result(5, 3, 7, team=5, status=2)])
    got = {r["year"]: tuple(r)[3:] for r in
           constructors.constructor_dnf_stats(res, races_df, status, teams).collect()}
    assert got == {2001: (3, 1, D("33.33")), 2002: (1, 1, D("100.00"))}


def test_pit_stop_stints(spark):
    def stop(race, driver, n, lap_no):
        return {"raceId": race, "driverId": driver, "stop": n, "lap": lap_no, "time": "14:00:00",
                "duration": "22.000", "milliseconds": 22000}

    stops = table(spark, "pit_stops", [
        stop(1, 7, 1, 10), stop(1, 7, 2, 25), stop(1, 7, 2, 25),   # a repeated stop row
        stop(1, 8, 1, 20),                                          # two results rows: 52 laps
        stop(2, 7, 1, 5),                                           # no results row
        stop(1, 9, 1, 3)])                                          # unknown driver
    res = table(spark, "results", [
        dict(result(1, 1, 7), laps=50), dict(result(2, 1, 8), laps=30),
        dict(result(3, 1, 8, order=20), laps=52)])
    races_df = table(spark, "races", [{"raceId": 1, "year": 2020}, {"raceId": 2, "year": 2020}])
    got = {(r["raceId"], r["driverId"]): tuple(r)[4:] for r in
           timing.pit_stop_stints(stops, res, races_df, people(spark, [7, 8])).collect()}
    assert got == {(1, 7): (2, 50, 10, 25, 25, 10, D("16.67")),
                   (1, 8): (1, 52, 20, 32, 32, 20, D("26.00")),
                   (2, 7): (1, None, 5, None, None, None, None)}
