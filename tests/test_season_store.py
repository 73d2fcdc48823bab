"""The season store over small deliveries made up for the tests."""

from __future__ import annotations

import collections
import os

from racelens.plans.season_store import read_manifest, read_seasons, update_seasons
from racelens.sources.tables import RAW_SCHEMAS


def races(spark, years):
    return spark.createDataFrame(list(years.items()), "raceId long, year int")


def stops(spark, rows):
    """Pit stops as (raceId, driverId, stop)."""
    return spark.createDataFrame([(race, driver, stop, 1, "", "", None) for race, driver, stop in rows], RAW_SCHEMAS["pit_stops"])


def laps(spark, rows):
    """Laps as (raceId, driverId, lap)."""
    return spark.createDataFrame([(race, driver, lap, 1, "", 1) for race, driver, lap in rows], RAW_SCHEMAS["lap_times"])


def held(spark, store, name, column, years=None):
    found = read_seasons(spark, store, name, years).select("year", "raceId", "driverId", column).collect()
    return collections.Counter(map(tuple, found))


def test_deliveries_replace_whole_races(spark, tmp_path):
    store, years = str(tmp_path / "store"), {1: 2020, 2: 2020, 3: 2021}
    first = {"pit_stops": stops(spark, [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 1), (99, 1, 1)]), "lap_times": laps(spark, [(1, 1, 1), (3, 1, 1)])}
    report = update_seasons(spark, first, races(spark, years), store).collect()
    assert {tuple(r) for r in report} == {("pit_stops", 2020, 0, 3, True), ("pit_stops", 2021, 0, 1, True), ("pit_stops", None, 0, 1, True),
                                          ("lap_times", 2020, 0, 1, True), ("lap_times", 2021, 0, 1, True)}

    # The second delivery has no laps of race 1, so its old laps go; race 2 and the other seasons stay.
    second = {"pit_stops": stops(spark, [(1, 7, 1), (1, 7, 2)]), "lap_times": laps(spark, [])}
    for _ in range(2):
        report = {tuple(r) for r in update_seasons(spark, second, races(spark, years), store).collect()}
        assert {(r[0], r[1], r[3], r[4]) for r in report} == {
            ("pit_stops", 2020, 3, True), ("pit_stops", 2021, 1, False), ("pit_stops", None, 1, False), ("lap_times", 2021, 1, False)}
        assert held(spark, store, "pit_stops", "stop") == {(2020, 1, 7, 1): 1, (2020, 1, 7, 2): 1, (2020, 2, 1, 1): 1, (2021, 3, 1, 1): 1, (None, 99, 1, 1): 1}
        assert held(spark, store, "lap_times", "lap") == {(2021, 3, 1, 1): 1}
    assert held(spark, store, "pit_stops", "stop", [None, 2021]) == {(2021, 3, 1, 1): 1, (None, 99, 1, 1): 1}


def test_a_race_moves_with_its_year(spark, tmp_path):
    store = str(tmp_path / "store")
    update_seasons(spark, {"pit_stops": stops(spark, [(5, 1, 1), (6, 1, 1)])}, races(spark, {6: 2020}), store)
    update_seasons(spark, {"pit_stops": stops(spark, [(5, 1, 2)])}, races(spark, {5: 2020, 6: 2020}), store)
    assert held(spark, store, "pit_stops", "stop") == {(2020, 5, 1, 2): 1, (2020, 6, 1, 1): 1}


def test_a_stopped_update_changes_nothing(spark, tmp_path):
    store = str(tmp_path / "store")
    update_seasons(spark, {"pit_stops": stops(spark, [(1, 1, 1)])}, races(spark, {1: 2020}), store)
    before = read_manifest(spark, store).collect()
    stops(spark, [(1, 2, 2)]).write.parquet(os.path.join(store, "99990101T000000000000-stopped0", "pit_stops", "year=2020"))
    assert read_manifest(spark, store).collect() == before
    assert held(spark, store, "pit_stops", "stop") == {(2020, 1, 1, 1): 1}
