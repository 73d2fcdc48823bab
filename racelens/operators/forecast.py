"""Chance of a podium for every car before the start of a race, learned from earlier seasons.

What is known before the start: the grid, the place in qualifying, and how often the driver and the team finished among
the first three in the twelve months before the race's month.  Form is summed up from monthly totals, so a driver with
very many races is combined before the shuffle.  A logistic model is fitted to counts of all earlier starts per
combination of rounded features.  There are at most some hundred thousand such combinations, however many starts there were.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import RaceTables

PODIUM_PLACES = 3
FORM_MONTHS = 12
# Form starts from this share of podiums, with the weight of this many starts.
USUAL_SHARE, USUAL_STARTS = 0.125, 5
LAST_SLOT, MOST_LOST = 30, 5
FORM_STEPS = 40
# Penalty on large weights.  A bolder model is a little better in most seasons, but worse in those unlike the ones before.
CAUTION = 0.01
# Forecasts are never closer to certainty than this.
LEAST_DOUBT = 1e-6

CELL = ("slot", "lost", "driver_form", "team_form")


def _form(starts: DataFrame, entrant: str, name: str) -> DataFrame:
    """Rounded share of podiums of a driver or team in the months before each month in which it starts."""
    monthly = starts.groupBy(entrant, "month").agg(F.count("*").alias("starts"), F.count_if("podium").alias("podiums"))
    before = Window.partitionBy(entrant).orderBy("month").rangeBetween(-FORM_MONTHS, -1)
    total = lambda column: F.coalesce(F.sum(column).over(before), F.lit(0))
    share = (total("podiums") + USUAL_SHARE * USUAL_STARTS) / (total("starts") + USUAL_STARTS)
    return monthly.select(entrant, "month", F.round(share * FORM_STEPS).cast("int").alias(name))


def known_before_start(results: DataFrame, races: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Every result whose race is known, with its year, whether it was a podium, and the features of its forecast.

    ``slot`` is the place on the grid (0: no place), ``lost`` how many places the grid is behind qualifying,
    ``driver_form`` and ``team_form`` the share of podiums in ``FORM_STEPS`` steps.
    """
    dated = races.select("raceId", "year", (F.year("date") * 12 + F.month("date")).alias("month"))
    podium = F.coalesce(F.col("positionOrder").between(1, PODIUM_PLACES), F.lit(False))
    starts = results.join(dated, "raceId").select("resultId", "raceId", "driverId", "constructorId", "grid", "year", "month",
                                                  podium.alias("podium"))
    qualified = qualifying.groupBy("raceId", "driverId").agg(F.min("position").alias("qualified"))
    slot = F.when(F.col("grid") > 0, F.least("grid", F.lit(LAST_SLOT))).otherwise(0)
    lost = F.when(F.col("grid") > 0, F.greatest(F.lit(0), F.least(F.col("grid") - F.col("qualified"), F.lit(MOST_LOST))))
    return (starts.join(qualified, ["raceId", "driverId"], "left")
            .join(_form(starts, "driverId", "driver_form"), ["driverId", "month"], "left")
            .join(_form(starts, "constructorId", "team_form"), ["constructorId", "month"], "left")
            .select("resultId", "raceId", "driverId", "year", "podium", slot.alias("slot"), F.coalesce(lost, F.lit(0)).alias("lost"),
                    *(F.coalesce(form, F.lit(round(USUAL_SHARE * FORM_STEPS))).alias(form) for form in ("driver_form", "team_form"))))


def _features() -> list[Column]:
    def log_odds(form: str) -> Column:
        share = (F.col(form) + 0.5) / (FORM_STEPS + 1)
        return F.log(share / (1 - share))

    slot = F.when(F.col("slot") > 0, F.col("slot")).otherwise(LAST_SLOT)
    return [F.log(slot), slot.cast("double"), (F.col("slot") == 0).cast("double"), F.col("lost") / slot,
            log_odds("driver_form"), log_odds("team_form")]


def podium_forecast(results: DataFrame, races: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Chance of a podium of every car in the latest season, from a model of all seasons before it.

    A forecast depends on no race on or after its own date.  Without earlier seasons every car gets the usual share.
    """
    starts = known_before_start(results, races, qualifying)
    latest = races.agg(F.max("year").alias("latest"))
    counted = (starts.join(F.broadcast(latest), F.col("year") < F.col("latest")).groupBy(*CELL)
               .agg(F.count_if("podium").cast("double").alias("hits"), F.count_if(~F.col("podium")).cast("double").alias("misses")))
    named = [column.alias(f"f{i}") for i, column in enumerate(_features())]
    weighted = counted.select(*named, F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("hits").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), F.col("misses").alias("weight")))).alias("seen")).select("*", "seen.*").filter("weight > 0")
    vectors = VectorAssembler(inputCols=[f"f{i}" for i in range(len(named))], outputCol="features").transform(weighted).select(
        "features", "label", "weight").cache()
    chance = F.lit(USUAL_SHARE)
    if vectors.select("label").distinct().count() == 2:
        model = LogisticRegression(weightCol="weight", regParam=CAUTION, maxIter=100).fit(vectors)
        score = F.lit(float(model.intercept))
        for weight, feature in zip(model.coefficients.toArray().tolist(), _features()):
            score = score + weight * feature
        chance = 1 / (1 + F.exp(-score))
    vectors.unpersist()
    doubted = F.greatest(F.lit(LEAST_DOUBT), F.least(F.lit(1 - LEAST_DOUBT), chance))
    return starts.join(F.broadcast(latest), F.col("year") == F.col("latest")).select(
        "resultId", "raceId", "driverId", "podium", doubted.alias("podium_probability"))


def run_podium_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RaceTables(spark, data_dir)
    return podium_forecast(t.results, t.races, t.qualifying)
