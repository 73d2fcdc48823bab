"""Writing jobs: loader, year layout, view catalog, export, and the approximate lap counts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from racelens.operators.timing import approx_pitstop_races
from racelens.plans.catalog import VIEWS, ViewRegistrationError, register_views, registered_views
from racelens.plans.layout import FACT_TABLES, facts_by_season, read_season
from racelens.sources.export import export_csv, read_export
from racelens.sources.loader import latest_run, load_tables, read_loaded
from racelens.sources.tables import RAW_TABLES, RaceTables

from .conftest import data_root, duck_over


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(data_root(), "odd")


def test_load_tables_report_and_typed_tables(spark, odd_dir):
    target = tempfile.mkdtemp(prefix="racelens-load-")
    report = {r["table_name"]: r for r in load_tables(spark, odd_dir, target).collect()}
    assert sorted(report) == sorted(RAW_TABLES)
    con = duck_over(odd_dir)
    for name, r in report.items():
        total, distinct = con.execute(
            f"SELECT count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) FROM {name}"
        ).fetchone()
        assert r["rows_read"] == total
        assert r["rows_duplicate"] == total - distinct
        assert r["rows_read"] == r["rows_duplicate"] + r["rows_quarantined"] + r["rows_written"]
    orphans = con.execute("""
        SELECT count(*) FROM (SELECT DISTINCT * FROM results) r
        WHERE raceId NOT IN (SELECT raceId FROM races) OR driverId NOT IN (SELECT driverId FROM drivers)
           OR constructorId NOT IN (SELECT constructorId FROM constructors)
           OR statusId NOT IN (SELECT statusId FROM status_codes)""").fetchone()[0]
    assert report["results"]["rows_quarantined"] == orphans > 0

    run = latest_run(spark, target)
    typed = read_loaded(spark, run, "results")
    assert dict(typed.dtypes)["position"] == "int"
    assert dict(typed.dtypes)["milliseconds"] == "bigint"
    assert typed.columns == spark.read.parquet(os.path.join(odd_dir, "results.parquet")).columns
    marker = typed.filter(F.col("time") == "\\N").count()
    assert marker == 0
    quarantine = read_loaded(spark, run, "results", quarantine=True)
    assert {tuple(r[0]) for r in quarantine.select("failing_columns").distinct().collect()} == {("statusId",)}

    # a stopped run (tables written, no report) is never read
    stopped = os.path.join(target, "99991231T000000000000-stopped0")
    spark.read.parquet(os.path.join(odd_dir, "races.parquet")).write.parquet(
        os.path.join(stopped, "races"))
    assert latest_run(spark, target) == run

    # a rerun writes a new run with identical tables
    load_tables(spark, odd_dir, target)
    rerun = latest_run(spark, target)
    assert rerun != run
    for name in ("results", "lap_times", "pit_stops"):
        a = read_loaded(spark, run, name)
        b = read_loaded(spark, rerun, name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_facts_by_season_counts(spark, odd_dir):
    t = RaceTables(spark, odd_dir)
    target = tempfile.mkdtemp(prefix="racelens-layout-")
    report = facts_by_season(spark, {n: t.table(n) for n in FACT_TABLES}, t.races, target)
    rows = report.collect()
    con = duck_over(odd_dir)
    for name in FACT_TABLES:
        want = dict(con.execute(f"""SELECT ra.year, count(*) FROM {name} f
                                    LEFT JOIN races ra USING (raceId) GROUP BY ra.year""").fetchall())
        got = {r["year"]: r["rows_written"] for r in rows if r["table_name"] == name}
        assert got == want
        assert sum(got.values()) == t.table(name).count()
    run = os.path.join(target, os.listdir(target)[0])
    read_season(spark, run, "lap_times", 2010).createOrReplaceTempView("season_laps")
    plan = spark.sql("EXPLAIN FORMATTED SELECT * FROM season_laps").first()[0]
    assert "PartitionFilters: [isnotnull(year" in plan


def test_register_views_all_ok(spark, odd_dir):
    report = register_views(spark, RaceTables(spark, odd_dir)).collect()
    assert [r["view_name"] for r in report] == sorted(VIEWS)
    assert len(report) == 24 and all(r["ok"] and r["error"] is None for r in report)
    assert set(VIEWS) <= set(registered_views(spark))
    assert spark.sql("SELECT count(*) FROM summary_stats").first()[0] == 1


def test_register_views_reports_failure(spark, odd_dir):
    views = dict(VIEWS)
    views["broken_view"] = lambda t: t.results.select("no_such_column")
    with pytest.raises(ViewRegistrationError):
        register_views(spark, RaceTables(spark, odd_dir), views)
    report = register_views(spark, RaceTables(spark, odd_dir), views, fail_on_error=False).collect()
    broken = [r for r in report if r["view_name"] == "broken_view"][0]
    assert not broken["ok"] and "no_such_column" in broken["error"]
    assert sum(r["ok"] for r in report) == 24


def test_export_round_trip(spark):
    # made-up rows for the test: a comma inside text, a non-ASCII name, nulls
    df = spark.createDataFrame(
        [(1, "Ørjan, Jr.", None, 2.5), (2, "Zoë", "x", None), (3, 'say "hi"', "", 1.0)],
        "id bigint, name string, note string, score double").orderBy("id")
    path = export_csv(df, os.path.join(tempfile.mkdtemp(prefix="racelens-export-"), "out"))
    back = read_export(spark, path, df.schema).orderBy("id")
    got = [tuple(r) for r in back.collect()]
    assert [g[:2] for g in got] == [(1, "Ørjan, Jr."), (2, "Zoë"), (3, 'say "hi"')]
    assert got[0][2] is None and got[1][3] is None


def test_approx_pitstop_races_accuracy(spark, odd_dir):
    pit = RaceTables(spark, odd_dir).pit_stops
    got = {r["lap"]: r["approx_races"] for r in approx_pitstop_races(pit).collect()}
    con = duck_over(odd_dir)
    exact = dict(con.execute("""SELECT lap, count(DISTINCT raceId) FROM pit_stops
                                WHERE lap > 1 AND milliseconds IS NOT NULL GROUP BY lap""").fetchall())
    assert set(got) == set(exact)
    for lap, n in exact.items():
        if n < 100:
            assert got[lap] == n
        else:
            assert abs(got[lap] - n) <= 0.05 * n


def test_approx_pitstop_races_large_laps(spark):
    # synthetic stops: lap 2 in 5,000 distinct races, lap 3 in 40
    rows = spark.range(0, 20000).select(
        (F.col("id") % 5000).alias("raceId"), F.lit(7).cast("bigint").alias("driverId"),
        F.lit(1).alias("stop"), F.lit(2).alias("lap"), F.lit(25000).cast("bigint").alias("milliseconds"))
    small = spark.range(0, 40).select(
        F.col("id").alias("raceId"), F.lit(7).cast("bigint").alias("driverId"),
        F.lit(1).alias("stop"), F.lit(3).alias("lap"), F.lit(25000).cast("bigint").alias("milliseconds"))
    got = {r["lap"]: r["approx_races"] for r in approx_pitstop_races(rows.unionByName(small)).collect()}
    assert got[3] == 40
    assert abs(got[2] - 5000) <= 250


def test_driver_season_summary_totals_match_inputs(spark, odd_dir):
    from racelens.plans.season_summary import run_driver_season_summary
    df = run_driver_season_summary(spark, odd_dir)
    con = duck_over(odd_dir)
    starts = con.execute("""SELECT count(*) FROM results r JOIN races USING (raceId)
                            WHERE driverId IN (SELECT driverId FROM drivers)""").fetchone()[0]
    assert df.agg(F.sum("starts")).first()[0] == starts


def test_register_views_reports_missing_table(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="racelens-views-")
    for name in RAW_TABLES:
        if name != "pit_stops":
            os.symlink(os.path.join(odd_dir, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    report = {r["view_name"]: r for r in
              register_views(spark, RaceTables(spark, folder), fail_on_error=False).collect()}
    failed = sorted(n for n, r in report.items() if not r["ok"])
    assert failed == ["driver_pitstop_stats", "pitstop_strategy", "team_pitstop_performance"]
    assert report["driver_details"]["ok"]
