"""Laps led, lead changes and lap records on hand-built lap rows, checked by brute force.

All ids, names and times below are made up for the tests.
"""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal

from racelens.operators import leadership, timing

from .test_fixtures import people, table


def race_rows(spark, race_ids, year=2020, circuit=1):
    return table(spark, "races", [{"raceId": r, "seriesId": 1, "year": year, "round": i + 1,
                                   "circuitId": circuit, "name": f"Race {r}"}
                                  for i, r in enumerate(race_ids)])


def lap(race, driver, lap_no, position, ms=90000):
    return {"raceId": race, "driverId": driver, "lap": lap_no, "position": position,
            "time": "1:30.000", "milliseconds": ms}


def leaders_of(rows):
    """(race, lap) -> leader: the lowest driverId shown in position 1 on that lap."""
    out = {}
    for r in rows:
        if r["position"] == 1:
            key = (r["raceId"], r["lap"])
            out[key] = min(out.get(key, r["driverId"]), r["driverId"])
    return out


def brute_lead_changes(rows):
    leaders = leaders_of(rows)
    per_race = defaultdict(lambda: [0, 0, set(), (None, None)])
    for (race, lap_no), who in leaders.items():
        acc = per_race[race]
        acc[0] += 1
        prev = leaders.get((race, lap_no - 1))
        if prev is not None and prev != who:
            acc[1] += 1
        acc[2].add(who)
        if acc[3][0] is None or lap_no > acc[3][0]:
            acc[3] = (lap_no, who)
    return {race: (a[0], a[1], len(a[2]), a[3][1]) for race, a in per_race.items()}


def test_lead_changes_edge_cases(spark):
    rows = [
        lap(1, 10, 1, 1), lap(1, 20, 1, 2),
        lap(1, 10, 2, 1), lap(1, 10, 2, 1),          # a copy of one lap counts once
        lap(1, 20, 3, 1), lap(1, 30, 3, 1),          # two cars shown first: lower id leads
        # lap 4 has no leader row: no change is counted across the gap
        lap(1, 30, 5, 1),
        lap(1, 10, 6, 1),
        lap(2, 40, 1, 1), lap(2, 40, 2, 1),          # one leader throughout
        lap(9, 50, 1, 1),                            # unknown race: left out
    ]
    got = {r["raceId"]: (r["laps_with_leader"], r["lead_changes"], r["distinct_leaders"],
                         r["final_leader_id"])
           for r in leadership.race_lead_changes(table(spark, "lap_times", rows),
                                                 race_rows(spark, [1, 2])).collect()}
    assert got == {1: (5, 2, 3, 10), 2: (2, 0, 1, 40)}
    want = brute_lead_changes(rows)
    del want[9]
    assert got == want


def test_laps_led_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for race in (1, 2, 3):
        for lap_no in range(1, 30):
            order = rng.sample([1, 2, 3, 4], 4)
            for driver, pos in zip((1, 2, 3, 4), order):
                rows.append(lap(race, driver, lap_no, pos))
                if rng.random() < 0.1:
                    rows.append(lap(race, driver, lap_no, pos))   # a delivered copy
    got = {(r["driverId"], r["year"]): (r["laps_led"], r["races_led"])
           for r in leadership.driver_laps_led(table(spark, "lap_times", rows),
                                               race_rows(spark, [1, 2, 3]),
                                               people(spark, [1, 2, 3])).collect()}
    laps, races_led = defaultdict(int), defaultdict(set)
    for (race, _), who in leaders_of(rows).items():
        laps[who] += 1
        races_led[who].add(race)
    want = {(d, 2020): (laps[d], len(races_led[d])) for d in laps if d != 4}  # driver 4 unknown
    assert got == want


def test_fastest_lap_record_ties(spark):
    rows = [
        lap(1, 2, 1, 1, 80000), lap(1, 2, 5, 1, 80000),   # same car, same best twice: lap 1
        lap(1, 1, 3, 2, 80000),                            # same time, lower driverId wins
        lap(1, 1, 4, 2, 85000),
        lap(2, 1, 2, 1, 80000),                            # same driver and time, later race
        lap(3, 3, 1, 1, 70000),                            # faster, but driver unknown
    ]
    races_df = race_rows(spark, [1, 2, 3])
    circuits = table(spark, "circuits", [{"circuitId": 1, "name": "Made-up Ring"}])
    got = [tuple(r) for r in timing.fastest_lap_records(
        table(spark, "lap_times", rows), races_df, circuits, people(spark, [1, 2])).collect()]
    assert got == [(1, "Made-up Ring", 2020, Decimal("80.000"), 1, "F1 S1", 1, 3)]

