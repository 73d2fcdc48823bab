"""Streaming season points: staged deliveries, re-delivered ids, late rows, restart, a running query."""

from __future__ import annotations

import os
import tempfile
import time
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from racelens.sources.tables import RaceTables
from racelens.streaming.live_points import (LIVE_SEASON_POINTS_SQL, current_season_points,
                                            run_live_season_points, start_season_points)

from .conftest import data_root, duck_over, rows_of, sort_key
from .test_fixtures import result, table


def test_stream_resumes_without_double_counting(spark):
    src = os.path.join(data_root(), "odd")
    t = RaceTables(spark, src)
    work = tempfile.mkdtemp(prefix="racelens-stream-")
    res_dir, spr_dir = os.path.join(work, "results"), os.path.join(work, "sprints")
    sink, ckpt = os.path.join(work, "totals"), os.path.join(work, "checkpoint")
    years = t.races.select("raceId", "year")
    results = t.results.join(years, "raceId", "left")
    early = results.filter(F.col("year") <= 2012).drop("year")
    late = results.filter(~(F.col("year") <= 2012) | F.col("year").isNull()).drop("year")
    # first delivery: early seasons, minus a few rows that only arrive later
    held_back = early.filter(F.col("resultId") % 7 == 0)
    early.subtract(held_back).write.mode("append").parquet(res_dir)
    t.sprint_results.write.mode("append").parquet(spr_dir)
    start_season_points(spark, res_dir, spr_dir, t.races, sink, ckpt,
                        max_files_per_trigger=1).awaitTermination()
    first = current_season_points(spark, sink).count()
    assert first > 0
    # second delivery after a restart: later seasons, the held-back rows of old
    # seasons, and a re-delivery of rows that were already counted
    late.unionByName(held_back).write.mode("append").parquet(res_dir)
    early.limit(50).write.mode("append").parquet(res_dir)
    t.sprint_results.limit(20).write.mode("append").parquet(spr_dir)
    start_season_points(spark, res_dir, spr_dir, t.races, sink, ckpt,
                        max_files_per_trigger=1).awaitTermination()
    got = rows_of(current_season_points(spark, sink).collect())
    want = rows_of(duck_over(src).execute(LIVE_SEASON_POINTS_SQL).fetchall())
    assert sorted(got, key=sort_key) == sorted(want, key=sort_key)


def test_running_stream_picks_up_new_files(spark):
    src = os.path.join(data_root(), "odd")
    t = RaceTables(spark, src)
    work = tempfile.mkdtemp(prefix="racelens-live-")
    res_dir, spr_dir = os.path.join(work, "results"), os.path.join(work, "sprints")
    sink, ckpt = os.path.join(work, "totals"), os.path.join(work, "checkpoint")
    first = t.results.filter(F.col("resultId") % 2 == 0)
    second = t.results.filter(F.col("resultId") % 2 == 1)
    first.write.parquet(res_dir)
    t.sprint_results.write.parquet(spr_dir)
    query = start_season_points(spark, res_dir, spr_dir, t.races, sink, ckpt, available_now=False)
    try:
        query.processAllAvailable()
        # a later delivery lands in the same folder while the query runs
        second.write.mode("append").parquet(res_dir)
        query.processAllAvailable()
    finally:
        query.stop()
    got = rows_of(current_season_points(spark, sink).collect())
    want = rows_of(duck_over(src).execute(LIVE_SEASON_POINTS_SQL).fetchall())
    assert sorted(got, key=sort_key) == sorted(want, key=sort_key)


def test_first_delivery_counts_within_and_across_batches(spark, tmp_path):
    table(spark, "races", [{"raceId": 1, "seriesId": 1, "year": 2021, "round": 1, "name": "A"}]).write.parquet(
        str(tmp_path / "races.parquet"))
    races = RaceTables(spark, str(tmp_path)).races
    res_dir, spr_dir, sink, ckpt = (str(tmp_path / name) for name in ("results", "sprints", "totals", "checkpoint"))

    def deliver(points: dict[int, str], age: int) -> None:
        before = set(Path(res_dir).glob("*.parquet"))
        rows = [result(driver, 1, driver, order=2, points=p) for driver, p in points.items()]
        table(spark, "results", rows).coalesce(1).write.mode("append").parquet(res_dir)
        for file in set(Path(res_dir).glob("*.parquet")) - before:
            os.utime(file, (time.time() - age, time.time() - age))

    def totals() -> dict:
        start_season_points(spark, res_dir, spr_dir, races, sink, ckpt).awaitTermination()
        return {r.driverId: r.total_points for r in current_season_points(spark, sink).collect()}

    table(spark, "sprint_results", [result(1, 1, 1, points="3")]).write.parquet(spr_dir)
    deliver({1: "10", 2: "4"}, age=60)
    deliver({1: "4", 2: "10"}, age=3000)   # delivered before the file above
    deliver({1: "25", 2: "1"}, age=30)
    want = {1: Decimal(7), 2: Decimal(10)}
    assert totals() == want
    deliver({1: "2", 2: "18", 3: "6"}, age=0)
    assert totals() == want | {3: Decimal(6)}
    assert totals() == want | {3: Decimal(6)}


def test_job_resumes_in_its_work_folder(spark, tmp_path):
    src = os.path.join(data_root(), "odd")
    first = rows_of(run_live_season_points(spark, src, str(tmp_path / "work")).collect())
    again = rows_of(run_live_season_points(spark, src, str(tmp_path / "work")).collect())
    assert sorted(first, key=sort_key) == sorted(again, key=sort_key)
