"""Podium forecasts: better than the usual share, and blind to what happens from the day of the race on."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from racelens.operators.forecast import podium_forecast
from racelens.sources.tables import RaceTables

from .conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecasts_beat_the_usual_share(spark, folder):
    t = RaceTables(spark, os.path.join(data_root(), folder))
    latest = t.races.agg(F.max("year")).first()[0]
    earlier = t.results.join(t.races.filter(F.col("year") < latest), "raceId")
    share = earlier.agg(F.avg(F.col("positionOrder").between(1, 3).cast("int"))).first()[0]
    rows = podium_forecast(t.results, t.races, t.qualifying).collect()
    assert len(rows) == t.results.join(t.races.filter(F.col("year") == latest), "raceId").count()
    assert all(0 < r.podium_probability < 1 for r in rows)
    loss = lambda chance: -sum(math.log(chance(r) if r.podium else 1 - chance(r)) for r in rows) / len(rows)
    assert loss(lambda r: r.podium_probability) < 0.97 * loss(lambda r: share)


def test_later_finishes_change_no_earlier_forecast(spark):
    t = RaceTables(spark, os.path.join(data_root(), "sf0.01"))
    dates = [r.date for r in t.races.filter("year = 2024").select("date").distinct().orderBy("date").collect()]
    day = dates[len(dates) // 2]
    turned = t.results.join(t.races.select("raceId", "date"), "raceId", "left").withColumn("positionOrder", F.when(
        F.col("date") >= day, 30 - F.col("positionOrder")).otherwise(F.col("positionOrder"))).select(*t.results.columns)
    until = t.races.filter((F.col("date") <= day) & (F.col("year") == 2024))
    known = lambda results: {r.resultId: r.podium_probability for r in podium_forecast(results, t.races, t.qualifying).join(until, "raceId").collect()}
    before, after = known(t.results), known(turned)
    assert before and after == pytest.approx(before, rel=1e-9)


def test_without_earlier_seasons_all_cars_are_alike(spark):
    t = RaceTables(spark, os.path.join(data_root(), "sf0.01"))
    only = t.races.filter("year = 2024")
    rows = podium_forecast(t.results, only, t.qualifying.limit(0)).select("podium_probability").distinct().collect()
    assert len(rows) == 1
    assert podium_forecast(t.results.limit(0), t.races, t.qualifying).count() == 0
