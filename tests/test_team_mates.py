"""Chains of team-mates against a plain breadth-first search."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest

from racelens.operators.team_mates import run_team_mate_links, team_mate_links

from .conftest import data_root, duck_over
from .test_fixtures import result, table


def plain_search(entries):
    """Expected rows for a list of (raceId, constructorId, driverId)."""
    starts, teams, mates = Counter(d for *_, d in entries), defaultdict(set), defaultdict(set)
    for race, team, driver in entries:
        teams[race, team].add(driver)
    for cars in teams.values():
        for driver in cars:
            mates[driver] |= cars - {driver}
    rows, seen = set(), set()
    for centre in sorted(starts, key=lambda d: (-starts[d], d)):
        if centre in seen:
            continue
        links, queue = {centre: 0}, [centre]
        for driver in queue:
            for mate in mates[driver] - links.keys():
                links[mate] = links[driver] + 1
                queue.append(mate)
        seen |= links.keys()
        rows |= {(d, centre, len(links), n, min((m for m in mates[d] if links[m] == n - 1), default=None))
                 for d, n in links.items()}
    return rows


def search(spark, entries):
    return team_mate_links(table(spark, "results", [result(i, r, d, t) for i, (r, t, d) in enumerate(entries)])).collect()


def test_a_long_chain_a_pair_and_a_driver_alone(spark):
    """Drivers 1 to 9 in a row, with the most results at one end; 20 and 21 drove together; 30 had two cars alone."""
    entries = [(n, 1, n) for n in range(1, 9)] + [(n, 1, n + 1) for n in range(1, 9)] + [(50 + i, 5, 9) for i in range(4)]
    entries += [(1, 2, 20), (1, 2, 21), (1, 3, 30), (1, 3, 30)]
    got = {r.driverId: tuple(r)[1:] for r in search(spark, entries)}
    assert got[1] == (9, 9, 8, 2) and got[9] == (9, 9, 0, None)
    assert got[20] == (20, 2, 0, None) and got[21] == (20, 2, 1, 20) and got[30] == (30, 1, 0, None)


def test_random_teams_and_no_results(spark):
    random.seed(8)
    entries = [(random.randint(1, 40), random.randint(1, 12), random.randint(1, 60)) for _ in range(130)]
    got = search(spark, entries)
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_search(entries)
    assert search(spark, []) == []


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_whole_tables(spark, folder):
    path = os.path.join(data_root(), folder)
    got = run_team_mate_links(spark, path).collect()
    want = plain_search(duck_over(path).execute("SELECT raceId, constructorId, driverId FROM results").fetchall())
    assert len(got) == len(want) and set(map(tuple, got)) == want
