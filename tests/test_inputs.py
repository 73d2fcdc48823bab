"""Incomplete, empty and oddly named inputs, and exact text and rounding in results."""

import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from racelens.operators.constructors import top_avg_points_per_race
from racelens.operators.timing import approx_pitstop_races, fastest_lap_records
from racelens.plans.catalog import VIEWS, ViewRegistrationError, register_views
from racelens.plans.layout import FACT_TABLES, facts_by_season, read_latest_season
from racelens.sources.export import export_csv, read_export
from racelens.sources.loader import LoadedTables, load_tables
from racelens.sources.tables import RAW_SCHEMAS, RAW_TABLES, RaceTables, raw_schema, read_table


def empty_folder(spark, folder):
    for name in RAW_SCHEMAS:
        spark.createDataFrame([], raw_schema(name)).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return str(folder)


def test_missing_column_is_an_error(spark, tmp_path):
    folder = empty_folder(spark, tmp_path)
    short = raw_schema("lap_times").fieldNames()[:-1]
    shutil.rmtree(tmp_path / "lap_times.parquet")
    spark.createDataFrame([], raw_schema("lap_times")).select(short).write.parquet(f"{folder}/lap_times.parquet")
    with pytest.raises(ValueError, match="milliseconds"):
        read_table(spark, folder, "lap_times")
    with pytest.raises(ViewRegistrationError, match="milliseconds") as failure:
        register_views(spark, RaceTables(spark, folder))
    assert [name for name, ok, _ in failure.value.report if not ok] == ["driver_laptime_performance"]
    assert len(failure.value.report) == len(VIEWS)


def test_missing_csv_column_is_an_error(spark, tmp_path):
    (tmp_path / "status.csv").write_text("statusId\n1\n")
    with pytest.raises(ValueError, match="status"):
        read_table(spark, str(tmp_path), "status_codes")


def test_delivered_status_file(spark, tmp_path):
    (tmp_path / "status.csv").write_text("statusId,status\n1,Finished\n")
    assert [tuple(r) for r in read_table(spark, str(tmp_path), "status_codes").collect()] == [(1, "Finished")]


def test_empty_tables_load_and_read_back(spark, tmp_path):
    folder = empty_folder(spark, tmp_path / "raw")
    report = load_tables(spark, folder, str(tmp_path / "loaded")).collect()
    assert {r.table_name for r in report} == set(RAW_TABLES) and all(r.rows_written == 0 for r in report)
    loaded = LoadedTables(spark, str(tmp_path / "loaded"))
    assert all(loaded.table(name).count() == 0 for name in RAW_TABLES)


def test_season_layout_with_an_empty_table(spark, tmp_path):
    t = RaceTables(spark, empty_folder(spark, tmp_path / "raw"))
    races = t.races.unionByName(spark.range(1).select(
        F.lit(7).alias("raceId"), F.lit(2020).alias("year")), allowMissingColumns=True)
    stops = t.pit_stops.unionByName(spark.range(3).select(F.lit(7).alias("raceId")), allowMissingColumns=True)
    facts = {name: stops if name == "pit_stops" else t.table(name) for name in FACT_TABLES}
    report = facts_by_season(spark, facts, races, str(tmp_path / "by_season")).collect()
    assert [tuple(r) for r in report] == [("pit_stops", 2020, 3)]
    assert read_latest_season(spark, str(tmp_path / "by_season"), "pit_stops", 2020).count() == 3
    assert read_latest_season(spark, str(tmp_path / "by_season"), "lap_times", 2020).count() == 0


def test_export_keeps_text(spark, tmp_path):
    texts = [" Ann ", "B\tC", 'say "hi", twice', "two\nlines", "", None, "back\\slash"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, name string")
    path = export_csv(df.coalesce(1), str(tmp_path / "out"))
    assert [r.name for r in read_export(spark, path, df.schema).orderBy("id").collect()] == texts


def test_mean_of_season_rates_is_rounded_once(spark):
    # One team scores 1 point in three seasons of three races and none in five: the mean is exactly 0.125.
    races = [(100 * year + i, year) for year in range(2000, 2008) for i in range(3)]
    results = [(race, 1, 10 if year < 2003 and race % 100 == 0 else 11) for race, year in races]
    top = top_avg_points_per_race(
        spark.createDataFrame(results, "raceId long, constructorId long, positionOrder int"),
        spark.createDataFrame(races, "raceId long, year int"),
        spark.createDataFrame([(1, "Team")], "constructorId long, name string")).collect()
    assert [r.avg_points_across_seasons for r in top] == [Decimal("0.13")]


def test_approximate_races_are_exact_when_few(spark):
    rows = [(race, 2 + lap, 1) for lap in range(0, 99, 7) for race in range(lap + 1)] + [(r, 200, 1) for r in range(20000)]
    found = approx_pitstop_races(spark.createDataFrame(
        rows, "raceId long, lap int, milliseconds long").withColumn("driverId", F.lit(1)).withColumn("stop", F.lit(1)))
    counts = {r.lap: r.approx_races for r in found.collect()}
    assert all(counts[2 + lap] == lap + 1 for lap in range(0, 99, 7))
    assert abs(counts[200] - 20000) < 1000


def test_fastest_lap_ties_go_to_the_first_lap(spark):
    laps = [(1, 1, 9, 80000), (1, 1, 5, 80000), (1, 2, 3, 80000), (1, 1, 2, 90000)]
    record = fastest_lap_records(
        spark.createDataFrame(laps, "raceId long, driverId long, lap int, milliseconds long"),
        spark.createDataFrame([(1, 2020, 1)], "raceId long, year int, circuitId long"),
        spark.createDataFrame([(1, "Ring")], "circuitId long, name string"),
        spark.createDataFrame([(1, "A", "B"), (2, "C", "D")], "driverId long, forename string, surname string")).collect()
    assert [(r.driverId, r.lap, r.fastest_lap_sec) for r in record] == [(1, 5, Decimal("80.000"))]
