"""Queries over the tables of a committed load match their check SQL over cleaned rows.

The cleaned rows are stated in DuckDB the way the loader defines them: each
table's distinct rows whose foreign keys all exist in the raw parent table.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from racelens.operators import championship, drivers, leadership, races, results, timing
from racelens.plans import season_summary
from racelens.plans.catalog import VIEWS, register_views
from racelens.sources.loader import KEYS, PARENTS, LoadedTables, load_tables
from racelens.sources.tables import RAW_TABLES, raw_schema

from .conftest import data_root, rows_of, sort_key

CASES = [
    ("typed_results", lambda t: results.typed_results(t.results), results.TYPED_RESULTS_SQL),
    ("driver_career_stats", lambda t: drivers.driver_career_stats(t.results, t.drivers),
     drivers.DRIVER_CAREER_STATS_SQL),
    ("race_retirements", lambda t: races.race_retirements(t.results, t.status_codes, t.races,
                                                          t.circuits),
     races.RACE_RETIREMENTS_SQL),
    ("team_pitstop_performance", lambda t: timing.team_pitstop_performance(
        t.pit_stops, t.races, t.results, t.constructors), timing.TEAM_PITSTOP_PERFORMANCE_SQL),
    ("title_fight_gaps", lambda t: championship.title_fight_gaps(
        t.constructor_standings, t.races, t.constructors), championship.TITLE_FIGHT_GAPS_SQL),
    ("race_lead_changes", lambda t: leadership.race_lead_changes(t.lap_times, t.races),
     leadership.RACE_LEAD_CHANGES_SQL),
    ("driver_season_summary", lambda t: season_summary.driver_season_summary(
        t.results, t.races, t.drivers, t.lap_times, t.pit_stops),
     season_summary.DRIVER_SEASON_SUMMARY_SQL),
]


@pytest.fixture(scope="module")
def loaded(spark):
    source = os.path.join(data_root(), "odd")
    target = tempfile.mkdtemp(prefix="racelens-loaded-")
    load_tables(spark, source, target).collect()
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW raw_{name} AS SELECT * FROM "
                    f"read_parquet('{os.path.join(source, name + '.parquet')}')")
    for name in RAW_TABLES:
        columns = [f.name for f in raw_schema(name).fields]
        checks = [f"{c} IN (SELECT {KEYS[PARENTS[c]]} FROM raw_{PARENTS[c]})"
                  for c in PARENTS if c in columns and KEYS.get(name) != c]
        where = " WHERE " + " AND ".join(checks) if checks else ""
        con.execute(f"CREATE VIEW {name} AS SELECT DISTINCT * FROM raw_{name}{where}")
    return LoadedTables(spark, target), con


@pytest.mark.parametrize("name,build,check_sql", CASES, ids=[c[0] for c in CASES])
def test_query_over_loaded_tables(loaded, name, build, check_sql):
    tables, con = loaded
    got = sorted(rows_of(build(tables).collect()), key=sort_key)
    want = sorted(rows_of(con.execute(check_sql).fetchall()), key=sort_key)
    assert got and got == want


def test_loaded_tables_are_typed(loaded):
    tables, _ = loaded
    types = dict(tables.results.dtypes)
    assert types["position"] == "int" and types["milliseconds"] == "bigint"
    assert "load_status" not in types and "failing_columns" not in types


def test_catalog_registers_over_loaded_tables(spark, loaded):
    tables, _ = loaded
    report = register_views(spark, tables).collect()
    assert len(report) == len(VIEWS) and all(r["ok"] for r in report)
    assert spark.sql("SELECT count(*) FROM driver_career_stats").first()[0] > 0
