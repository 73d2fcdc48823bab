"""Keep each driver's season points and wins current while results arrive.

Race results and sprint results are read as Structured Streaming file
sources; ``races`` is a static lookup.  State keyed by table and resultId holds
the first delivery of every result, so that one delivered again counts once.
There is no watermark: a late row of an old season must still update that
season, so the state lives as long as the query (a RocksDB state store keeps it
off-heap on a cluster).

Every micro-batch adds its new results to the totals before it and writes the
whole table of totals, one row per driver and season, under its batch id.  The
current table is that of the highest batch id; older ones are never read
again.  A batch replayed after a failure starts from the same earlier totals
and writes the same rows, so a replay can never double count, and the
checkpoint makes a restarted query resume from its saved offsets and state.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import classified_win
from ..session import job_dir
from ..sources.tables import (RaceTables, cast_to_schema, raw_schema, table_format,
                              table_path, text_schema)

TOTALS_SCHEMA = ("year int, driverId bigint, race_points decimal(20,2), "
                 "sprint_points decimal(20,2), total_points decimal(21,2), wins bigint, "
                 "batch_id bigint")


def _result_rows(results: DataFrame, sprint_results: DataFrame, *kept: str) -> DataFrame:
    """Rows of both tables as ``source``, ``resultId``, the columns ``kept`` and ``row``, what it adds to a season."""
    zero = F.lit(0).cast("decimal(10,2)")
    points = F.col("points")

    def rows(table: DataFrame, source: str, race_points: Column, sprint_points: Column, win: Column) -> DataFrame:
        return table.select(F.lit(source).alias("source"), "resultId", *kept, F.struct(
            "raceId", "driverId", race_points.alias("race_points"), sprint_points.alias("sprint_points"),
            win.cast("bigint").alias("wins")).alias("row"))

    return rows(results, "race", points, zero, classified_win()).unionByName(
        rows(sprint_results, "sprint", zero, points, F.lit(0)))


def _season_totals(rows: DataFrame) -> DataFrame:
    """Sums of points and wins per (year, driverId)."""
    sums = rows.groupBy("year", "driverId").agg(
        F.sum("race_points").cast("decimal(20,2)").alias("race_points"),
        F.sum("sprint_points").cast("decimal(20,2)").alias("sprint_points"), F.sum("wins").alias("wins"))
    return sums.select("year", "driverId", "race_points", "sprint_points",
                       (F.col("race_points") + F.col("sprint_points")).alias("total_points"), "wins")


def new_results(results: DataFrame, sprint_results: DataFrame) -> DataFrame:
    """Streaming: the rows of each micro-batch whose resultId has not come before in their table.

    Of several copies within one batch the one delivered first counts, by the sources' column ``delivery``.
    """
    # The time is the same for all rows of a batch, and for the batch when it is replayed.
    rows = _result_rows(results, sprint_results, "delivery").withColumn("arrived", F.current_timestamp())
    seen = rows.groupBy("source", "resultId").agg(
        F.min(F.struct("arrived", "delivery", "row")).alias("first"), F.max("arrived").alias("last"))
    return seen.filter(F.col("first.arrived") == F.col("last")).select("first.row.*")


def start_season_points(spark: SparkSession, results_path: str, sprint_path: str,
                        races: DataFrame, sink_dir: str, checkpoint_dir: str,
                        available_now: bool = True,
                        max_files_per_trigger: int | None = None,
                        fmt: str = "parquet") -> StreamingQuery:
    """Start the streaming job over two file sources; returns the running query.

    Each source path is a folder that new files arrive in, or a glob pattern
    (see :func:`single_file_pattern`).  ``fmt`` is ``"parquet"`` or ``"csv"``
    (delivered files with a header row, columns in delivery order).
    """
    # Place of a row among the deliveries: by its file's time and name, then within the file.
    place = "row_index" if fmt == "parquet" else "file_block_start"
    delivery = F.struct("_metadata.file_modification_time", "_metadata.file_path", f"_metadata.{place}")

    def source(path: str, name: str) -> DataFrame:
        reader = spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if fmt == "csv":
            text = (reader.schema(text_schema(name)).option("header", True).option("quote", '"')
                    .option("escape", '"').option("encoding", "UTF-8").csv(path))
            return cast_to_schema(text, raw_schema(name)).select("*", delivery.alias("delivery"))
        return reader.schema(raw_schema(name)).parquet(path).select("*", delivery.alias("delivery"))

    results = source(results_path, "results")
    sprints = source(sprint_path, "sprint_results")
    added = new_results(results, sprints).join(races.select("raceId", "year"), "raceId").drop("raceId")
    spark.createDataFrame([], TOTALS_SCHEMA).write.mode("ignore").partitionBy("batch_id").parquet(sink_dir)

    def write_totals(batch: DataFrame, batch_id: int) -> None:
        earlier = current_season_points(batch.sparkSession, sink_dir, before_batch=batch_id).drop("total_points")
        (_season_totals(earlier.unionByName(batch)).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("append").partitionBy("batch_id").parquet(sink_dir))

    writer = (added.writeStream.outputMode("update").foreachBatch(write_totals)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def single_file_pattern(path: str) -> str:
    """A glob matching exactly one file.

    A streaming file source reads a plain path as a folder of arriving files;
    bracketing the last character turns the path into a pattern that matches
    only that file, so a single delivered file can be streamed too.
    """
    return f"{path[:-1]}[{path[-1]}]"


def current_season_points(spark: SparkSession, sink_dir: str, before_batch: int | None = None) -> DataFrame:
    """The latest totals per (year, driverId), or those that stood before a micro-batch."""
    totals = spark.read.schema(TOTALS_SCHEMA).parquet(sink_dir)
    if before_batch is not None:
        totals = totals.filter(F.col("batch_id") < before_batch)
    newest = totals.agg(F.max("batch_id")).first()[0]
    # A replayed batch may have written its rows twice.
    return totals.filter(F.col("batch_id") == F.lit(newest)).drop("batch_id").dropDuplicates(["year", "driverId"])


def batch_season_points(results: DataFrame, sprint_results: DataFrame,
                        races: DataFrame) -> DataFrame:
    """The same totals over static tables in one batch pass."""
    rows = _result_rows(results, sprint_results).dropDuplicates(["source", "resultId"]).select("row.*")
    return _season_totals(rows.join(races.select("raceId", "year"), "raceId"))


def run_live_season_points(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the folder's results and sprint results to completion; return current totals.

    With the ``work_dir`` of an earlier run the job resumes there and reads only files that are new.
    """
    work = work_dir or job_dir(spark, "live_season_points")
    sink, checkpoint = os.path.join(work, "totals"), os.path.join(work, "checkpoint")
    fmt = table_format(spark, data_dir, "results")
    query = start_season_points(spark, single_file_pattern(table_path(data_dir, "results", fmt)),
                                single_file_pattern(table_path(data_dir, "sprint_results", fmt)),
                                RaceTables(spark, data_dir).races, sink, checkpoint, fmt=fmt)
    query.awaitTermination()
    return current_season_points(spark, sink)


# Check SQL (DuckDB) for the final totals over the same rows.
LIVE_SEASON_POINTS_SQL = """
WITH r AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId) = 1),
s AS (SELECT * FROM sprint_results QUALIFY row_number() OVER (PARTITION BY resultId) = 1),
u AS (
  SELECT raceId, driverId, points AS race_points, CAST(0 AS DECIMAL(10,2)) AS sprint_points,
         CASE WHEN positionOrder = 1 AND regexp_full_match(trim(position), '[+-]?[0-9]+')
                   AND TRY_CAST(trim(position) AS INTEGER) = 1 THEN 1 ELSE 0 END AS win
  FROM r
  UNION ALL
  SELECT raceId, driverId, CAST(0 AS DECIMAL(10,2)), points, 0 FROM s)
SELECT ra.year, u.driverId, CAST(sum(u.race_points) AS DECIMAL(20,2)) AS race_points,
       CAST(sum(u.sprint_points) AS DECIMAL(20,2)) AS sprint_points,
       CAST(sum(u.race_points) + sum(u.sprint_points) AS DECIMAL(21,2)) AS total_points,
       CAST(sum(u.win) AS BIGINT) AS wins
FROM u JOIN races ra ON ra.raceId = u.raceId
GROUP BY ra.year, u.driverId
"""
