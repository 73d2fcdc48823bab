"""One planted fault per rule of the race audit, in races made up for the tests."""

from __future__ import annotations

from racelens.operators.audit import _of_laps, race_data_audit

from .test_plans import formatted_plan, plan_nodes

CLEAN = {"cars": {1: (1, 1, 3), 2: (2, 2, 3)}, "standings": [1, 2]}      # driver: (order, grid, laps)


def build(spark, races):
    results, laps, stops, standings = [], [], [], []
    for race, facts in races.items():
        for driver, (order, grid, n) in facts["cars"].items():
            results.append((race, driver, order, grid, n, 1))
            laps += [(race, driver, lap, order) for lap in range(1, n + 1)] * 2        # every lap is delivered twice
            stops += [(race, driver, 1, 2)] * 2
        results += [(race, *row) for row in facts.get("results", [])]
        laps += [(race, *row) for row in facts.get("laps", [])]
        stops += [(race, *row) for row in facts.get("stops", [])]
        standings += [(race, driver) for driver in facts["standings"]]
    frames = [([(race,) for race in races], "raceId long"),
              (results, "raceId long, driverId long, positionOrder int, grid int, laps int, statusId long"),
              (laps, "raceId long, driverId long, lap int, position int"), (stops, "raceId long, driverId long, stop int, lap int"),
              (standings, "raceId long, driverId long"), ([(1,)], "statusId long")]
    found = race_data_audit(*(spark.createDataFrame(rows, schema) for rows, schema in frames)).collect()
    return {tuple(r) for r in found}


def test_each_rule_finds_its_fault(spark):
    races = {
        1: CLEAN,
        2: {"cars": {}, "standings": []},                                            # no results
        3: {"cars": {1: (2, 1, 3), 2: (3, 2, 3)}, "standings": [1]},                 # no winner
        4: {**CLEAN, "results": [(1, 3, 0, 3, 1)]},                                  # a driver with two results
        5: {"cars": {1: (1, 7, 3), 2: (2, 7, 3), 3: (3, 0, 3), 4: (4, 0, 3)}, "standings": [1]},    # one grid place for two
        6: {**CLEAN, "results": [(3, 3, 0, 0, 77), (4, 4, 0, 0, None)]},             # unknown status codes
        7: {**CLEAN, "laps": [(1, 4, 1), (9, 1, 9)]},                                # more laps than the result; no result
        8: {**CLEAN, "laps": [(3, 2, 1), (4, 2, 1), (3, 3, 2)]},                     # two shared positions
        9: {**CLEAN, "stops": [(1, 2, 4), (1, 2, 4), (1, 3, 4), (9, 1, 9)]},         # two stops after the last lap
        10: {**CLEAN, "standings": []},                                              # standings never published
    }
    assert build(spark, races) == {
        (2, "no_results", 1), (3, "winner_count", 1), (4, "repeated_driver", 1), (5, "repeated_grid", 1), (6, "unknown_status", 2),
        (7, "lap_count", 1), (8, "shared_position", 2), (9, "late_stop", 2), (10, "no_standings", 1)}


def test_laps_beyond_the_first_64(spark):
    # Three cars share position 2 on laps 63 to 65 and 128; car 1 has a lap too many.
    cars = {1: (1, 1, 129), 2: (2, 2, 130), 3: (3, 3, 130), 4: (4, 4, 130)}
    extra = [(car, lap, 2) for car in (3, 4) for lap in (63, 64, 65, 128)]
    assert build(spark, {1: {"cars": cars, "standings": [1], "laps": [*extra, (1, 130, 1)]}}) == {
        (1, "shared_position", 4), (1, "lap_count", 1)}


def test_laps_are_combined_before_they_are_counted_in_two_ways(spark, capsys):
    laps = spark.createDataFrame([(1, 1, 1, 1)], "raceId long, driverId long, lap int, position int")
    names = [name for _, name, _ in plan_nodes(formatted_plan(_of_laps(laps), capsys))]
    # The plan is printed from the result down to the rows.
    assert "Exchange" in names[names.index("Expand"):]
