"""Pit strategy and streaks on small made-up careers, against plain loops and exact percentiles."""

from __future__ import annotations

import datetime
import os
import random
from collections import defaultdict
from itertools import groupby

import pytest

from racelens.operators.strategy import pit_stop_percentiles, pit_window_rivals, run_pit_stop_percentiles
from racelens.operators.streaks import driver_streaks

from .conftest import data_root, duck_over
from .test_fixtures import people, result, table

SHARES = (0.5, 0.9, 0.99)
ALLOWED = 0.005


def laps(driver, position, ms, count=12, race=1):
    return [{"raceId": race, "driverId": driver, "lap": lap, "position": position(lap), "milliseconds": ms(lap)}
            for lap in range(1, count + 1)]


def stop(driver, lap, race=1):
    return {"raceId": race, "driverId": driver, "stop": 1, "lap": lap, "milliseconds": 20_000}


def test_first_to_stop_gains_time_and_place(spark):
    times = (laps(7, lambda n: 2 if n < 7 else 1, lambda n: 110_000 if n == 4 else 89_000)
             + laps(8, lambda n: 1 if n < 7 else 2, lambda n: 110_000 if n == 6 else 90_000))
    found = pit_window_rivals(table(spark, "pit_stops", [stop(7, 4), stop(7, 4), stop(8, 6)]),
                              table(spark, "lap_times", times + times[:5])).collect()
    # Laps 4 to 7: 3 x 90 + 110 seconds against 3 x 89 + 110.
    assert list(map(tuple, found)) == [(1, 7, 4, 8, 6, 3000, True, True)]


@pytest.mark.parametrize("stops,missing", [
    ([(7, 4), (8, 4)], None),            # on the same lap
    ([(7, 3), (8, 9)], None),            # six laps apart
    ([(7, 4), (8, 6), (8, 7)], None),    # the second car stops twice
    ([(7, 4), (8, 6)], (8, 5)),          # a lap is missing in between
    ([(7, 1), (8, 3)], None),            # no lap before the first stop
    ([(7, 10), (8, 12)], None),          # no lap after the second stop
])
def test_stops_that_are_not_compared(spark, stops, missing):
    times = [t for d in (7, 8) for t in laps(d, lambda n: d, lambda n: 90_000) if (d, t["lap"]) != missing]
    assert pit_window_rivals(table(spark, "pit_stops", [stop(*s) for s in stops]), table(spark, "lap_times", times)).count() == 0


def within_allowed_error(times, row):
    for share, found in zip(SHARES, row[3:]):
        at_most, below = (sum(f(t) for t in times) / len(times) for f in (lambda t: t <= found, lambda t: t < found))
        assert at_most >= share - ALLOWED and below <= share + ALLOWED, (row, share, at_most, below)


def test_percentiles_of_skewed_stops(spark):
    """One team holds most stops, which are long-tailed; a season has a single stop."""
    random.seed(5)
    entries = {race: race % 3 + 1 for race in range(1, 1501)}
    stops = [{"raceId": race, "driverId": 7, "stop": i, "lap": i, "milliseconds": int(20_000 * random.paretovariate(3))}
             for race in entries for i in range(60 if entries[race] == 1 else 2)]
    stops.append({"raceId": 9999, "driverId": 7, "stop": 1, "lap": 1, "milliseconds": 5})
    got = pit_stop_percentiles(
        table(spark, "pit_stops", stops + [dict(stops[0], milliseconds=None)]),
        table(spark, "races", [{"raceId": r, "year": 2000 + (r > 1499)} for r in entries]),
        table(spark, "results", [result(r, r, 7, team) for r, team in entries.items()])).collect()
    groups = defaultdict(list)
    for s in stops[:-1]:
        year, team = 2000 + (s["raceId"] > 1499), entries[s["raceId"]]
        for key in ((year, team), (year, None), (None, team), (None, None)):
            groups[key].append(s["milliseconds"])
    assert {(r.year, r.constructorId): r.stops for r in got} == {k: len(v) for k, v in groups.items()}
    for row in got:
        within_allowed_error(groups[row.year, row.constructorId], row)


def test_percentiles_without_stops(spark):
    assert pit_stop_percentiles(*(table(spark, n, []) for n in ("pit_stops", "races", "results"))).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_percentiles_of_whole_tables(spark, folder):
    path = os.path.join(data_root(), folder)
    got = run_pit_stop_percentiles(spark, path).collect()
    want = duck_over(path).execute("""
        SELECT year, constructorId, list(s.milliseconds)
        FROM pit_stops s JOIN results r ON r.raceId = s.raceId AND r.driverId = s.driverId JOIN races ON races.raceId = s.raceId
        WHERE s.milliseconds IS NOT NULL GROUP BY CUBE (year, constructorId)""").fetchall()
    times = {(year, team): found for year, team, found in want}
    assert {(r.year, r.constructorId): r.stops for r in got} == {k: len(v) for k, v in times.items()}
    for row in got:
        assert row.p50_ms <= row.p90_ms <= row.p99_ms
        within_allowed_error(times[row.year, row.constructorId], row)


def test_streaks_equal_a_plain_loop(spark):
    """Careers with several races a day, double entries, unknown drivers and races, and ties."""
    random.seed(3)
    dates = {race: datetime.date(2000, 1, 1) + datetime.timedelta(days=race * 7 % 40) for race in range(1, 121)}
    rows = [result(i, random.randint(1, 125), random.choice([1, 1, 1, 2, 3, 4]), order=random.choice([1, 1, 2, 3, 4, 12]),
                   position=random.choice([None, None, "\\N"]), points=random.choice(["0", "1.5"])) for i in range(400)]
    got = driver_streaks(table(spark, "results", rows), table(spark, "races", [
        {"raceId": r, "date": d} for r, d in dates.items()]), people(spark, [1, 2, 3, 9])).collect()

    kinds = {"win": lambda r: r["positionOrder"] == 1, "podium": lambda r: r["positionOrder"] <= 3,
             "points": lambda r: float(r["points"]) > 0, "classified": lambda r: r["position"] != "\\N"}
    want = set()
    for driver in (1, 2, 3):
        of_race = defaultdict(list)
        for r in rows:
            if r["driverId"] == driver and r["raceId"] in dates:
                of_race[r["raceId"]].append(r)
        career = sorted(of_race, key=lambda race: (dates[race], race))
        for kind, counts in kinds.items():
            runs = [list(g) for hit, g in groupby(career, lambda race: any(map(counts, of_race[race]))) if hit]
            if runs:
                best = max(runs, key=len)
                want.add((driver, f"F{driver} S{driver}", kind, len(best), best[0], best[-1], best[-1] == career[-1]))
    assert len(got) == len(want) and set(map(tuple, got)) == want
