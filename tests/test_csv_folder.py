"""A folder of delivered CSV files gives the same answers as the Parquet copy.

The CSV files are written from the small table copy with nulls and repeated
rows; every query reads them through the same raw schemas.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from racelens.operators import (championship, constructors, drivers, leadership, races, standings,
                                timing)
from racelens.plans import season_summary
from racelens.sources.loader import load_tables
from racelens.sources.tables import RAW_TABLES, read_table, table_format
from racelens.streaming import live_points

from .conftest import data_root, rows_of, sort_key

JOBS = [
    drivers.run_driver_career_stats, drivers.run_teammate_comparison,
    drivers.run_driver_yearly_progression, constructors.run_constructor_season_avg_points,
    races.run_circuit_dnf_rates, races.run_sprint_vs_race_winners,
    timing.run_team_pitstop_performance, timing.run_fastest_lap_records,
    leadership.run_race_lead_changes, championship.run_title_fight_gaps,
    standings.run_constructor_standings_consistency, season_summary.run_driver_season_summary,
    live_points.run_live_season_points,
]


@pytest.fixture(scope="module")
def folders(spark):
    parquet_dir = os.path.join(data_root(), "odd")
    csv_dir = tempfile.mkdtemp(prefix="racelens-csvdir-")
    for name in RAW_TABLES:
        (read_table(spark, parquet_dir, name, "parquet").write.option("header", True)
         .option("escape", '"').csv(os.path.join(csv_dir, f"{name}.csv")))
    return parquet_dir, csv_dir


def test_format_is_detected(spark, folders):
    parquet_dir, csv_dir = folders
    assert table_format(spark, parquet_dir, "results") == "parquet"
    assert table_format(spark, csv_dir, "results") == "csv"


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_csv_folder_matches_parquet(spark, folders, job):
    parquet_dir, csv_dir = folders
    want = sorted(rows_of(job(spark, parquet_dir).collect()), key=sort_key)
    got = sorted(rows_of(job(spark, csv_dir).collect()), key=sort_key)
    assert got and got == want


def test_loader_reads_csv_folder(spark, folders):
    parquet_dir, csv_dir = folders
    report = [tuple(r) for r in load_tables(spark, csv_dir, tempfile.mkdtemp(prefix="racelens-l-"))
              .collect()]
    assert report == [tuple(r) for r in load_tables(
        spark, parquet_dir, tempfile.mkdtemp(prefix="racelens-l-")).collect()]
