"""Batch loader: raw tables -> typed tables plus a quarantine of orphan rows.

For each of the eleven raw tables the loader

1. drops exact repeats (a row identical in every column to another row),
2. marks orphans -- kept rows whose raceId, driverId, constructorId,
   circuitId or statusId is absent from the parent table -- by checking the
   distinct combinations of these keys and joining back those that fail,
3. types the text columns: the null marker becomes null; ``position``,
   ``fastestLap`` (int) and ``milliseconds`` (bigint) become integers,
4. writes the rows once, partitioned by ``load_status`` (``written`` or
   ``quarantined``), so the typed table and the quarantine come from a
   single pass over the joined data.

Every run writes into a new folder ``<target>/<run id>/``; only after all
tables are written is the run's report written to ``<run id>/_report``,
which is the commit.  Readers use the latest committed run, so a table is
replaced whole or not at all, a stopped run is simply never committed, and a
rerun on the same input writes identical tables.  Nothing is ever deleted.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.columns import unmark, whole_number
from ..session import new_run_id, shared_dir
from .tables import RAW_TABLES, RaceTables, raw_schema, read_table

# Foreign-key columns and the parent table whose key they must match.
PARENTS = {"raceId": "races", "driverId": "drivers", "constructorId": "constructors",
           "circuitId": "circuits", "statusId": "status_codes"}
# Key column of each parent table.
KEYS = {"races": "raceId", "drivers": "driverId", "constructors": "constructorId",
        "circuits": "circuitId", "status_codes": "statusId"}
# Text columns that hold whole numbers, with their typed type.
NUMBER_TEXT = {"position": "int", "fastestLap": "int", "milliseconds": "bigint"}

STATUS = "load_status"
WRITTEN, QUARANTINED = "written", "quarantined"
REPORT_SCHEMA = ("table_name string, rows_read bigint, rows_duplicate bigint, "
                 "rows_quarantined bigint, rows_written bigint")


def typed_columns(df: DataFrame) -> list:
    """Typed form of every column: marker -> null, number text -> integers, rest unchanged."""
    cols = []
    for field in df.schema.fields:
        name = field.name
        if field.dataType.simpleString() != "string":
            cols.append(F.col(name))
        elif name in NUMBER_TEXT:
            cols.append(whole_number(name, NUMBER_TEXT[name]).alias(name))
        else:
            cols.append(unmark(name).alias(name))
    return cols


def foreign_keys(name: str, df: DataFrame) -> list[str]:
    """Foreign-key columns of a table (its own key is not one)."""
    return [c for c in PARENTS if c in df.columns and KEYS.get(name) != c]


def orphan_keys(name: str, df: DataFrame, raw: dict[str, DataFrame]) -> DataFrame | None:
    """Combinations of a table's foreign keys (named ``_<key>``) that fail, with the failing ones as ``_failing``.

    None for a table without foreign keys.
    """
    fks = foreign_keys(name, df)
    if not fks:
        return None
    checked = df.select(*fks).distinct()
    for c in fks:
        parent = raw[PARENTS[c]]
        keys = (parent.select(F.col(KEYS[PARENTS[c]]).alias(c)).distinct()
                .withColumn(f"_has_{c}", F.lit(True)))
        checked = checked.join(keys, c, "left")
    orphaned = F.array_compact(F.array(*[F.when(F.col(f"_has_{c}").isNull(), F.lit(c)) for c in fks]))
    return (checked.select(*[F.col(c).alias(f"_{c}") for c in fks], orphaned.alias("_failing"))
            .filter(F.size("_failing") > 0))


def flag_orphans(name: str, df: DataFrame, raw: dict[str, DataFrame], orphans: DataFrame | None = None) -> DataFrame:
    """Deduplicated, typed rows plus ``failing_columns`` and ``load_status``.

    ``failing_columns`` names every foreign key (in the order raceId,
    driverId, constructorId, circuitId, statusId) whose value is missing from
    its parent, null for a clean row.  A null key has no parent and fails.
    ``orphans`` are the table's :func:`orphan_keys` where they are stored already.
    """
    # Repeats are dropped by an aggregation over all columns: copies collapse
    # map-side before the shuffle, so a row delivered a million times costs
    # one shuffled row.
    flagged = df.dropDuplicates()
    fks = foreign_keys(name, df)
    failing = F.lit(None).cast("array<string>")
    if fks:
        # Keys are checked on their distinct combinations, and only those that
        # fail are joined back: few rows in a sound delivery, so the table
        # itself need not be shuffled by any of its keys.
        orphans = orphan_keys(name, df, raw) if orphans is None else orphans
        same_keys = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in fks]
        flagged, failing = flagged.join(orphans, same_keys, "left"), F.col("_failing")
    typed = typed_columns(flagged.select(*df.columns))
    return flagged.select(*typed, failing.alias("failing_columns"),
                          F.when(failing.isNull(), F.lit(WRITTEN)).otherwise(F.lit(QUARANTINED))
                          .alias(STATUS))


def load_tables(spark: SparkSession, source_dir: str, target_dir: str, fmt: str = "auto",
                tables: tuple[str, ...] = RAW_TABLES, parallel_jobs: int | None = None) -> DataFrame:
    """Load every raw table of ``source_dir`` into a new committed run under ``target_dir``.

    The tables are independent, so their write jobs are submitted at once
    (at most ``parallel_jobs`` at a time, by default all) and share the
    cluster's cores.  Returns the
    load report: per table rows_read, rows_duplicate, rows_quarantined and
    rows_written (read = duplicate + quarantined + written).
    """
    run_dir = os.path.join(target_dir, new_run_id())
    raw = {name: read_table(spark, source_dir, name, fmt) for name in RAW_TABLES}

    def write(name: str) -> StructType:
        orphans = orphan_keys(name, raw[name], raw)
        if orphans is not None:
            # Once stored, their size is known before the join is planned: few are sent to the table's rows,
            # which are then not shuffled again.
            path = os.path.join(run_dir, "_orphan_keys", name)
            orphans.write.mode("errorifexists").parquet(path)
            orphans = spark.read.schema(orphans.schema).parquet(path)
        out = flag_orphans(name, raw[name], raw, orphans)
        out.write.mode("errorifexists").partitionBy(STATUS).parquet(os.path.join(run_dir, name))
        return out.schema

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs or len(tables))) as pool:
        schemas = dict(zip(tables, pool.map(write, tables), strict=True))
    read = None
    for name in tables:
        part = raw[name].agg(F.count(F.lit(1)).alias("rows_read")).select(
            F.lit(name).alias("table_name"), "rows_read")
        read = part if read is None else read.unionByName(part)
    loaded = None
    for name in tables:
        part = (spark.read.schema(schemas[name]).parquet(os.path.join(run_dir, name))
                .groupBy(STATUS).count()
                .select(F.lit(name).alias("table_name"), STATUS, "count"))
        loaded = part if loaded is None else loaded.unionByName(part)
    per_status = loaded.groupBy("table_name").agg(
        F.sum(F.when(F.col(STATUS) == QUARANTINED, F.col("count")).otherwise(0))
        .cast("bigint").alias("rows_quarantined"),
        F.sum(F.when(F.col(STATUS) == WRITTEN, F.col("count")).otherwise(0))
        .cast("bigint").alias("rows_written"))
    report = (read.join(per_status, "table_name", "left")
              .select("table_name", "rows_read",
                      (F.col("rows_read") - F.coalesce("rows_quarantined", F.lit(0))
                       - F.coalesce("rows_written", F.lit(0))).alias("rows_duplicate"),
                      F.coalesce("rows_quarantined", F.lit(0)).alias("rows_quarantined"),
                      F.coalesce("rows_written", F.lit(0)).alias("rows_written"))
              .orderBy("table_name"))
    report.coalesce(1).write.mode("errorifexists").json(os.path.join(run_dir, "_report"))
    return spark.read.schema(REPORT_SCHEMA).json(os.path.join(run_dir, "_report")).orderBy("table_name")


def latest_run(spark: SparkSession, target_dir: str) -> str:
    """Folder of the most recent committed load under ``target_dir``."""
    try:
        reports = spark.read.schema(REPORT_SCHEMA).json(os.path.join(target_dir, "*", "_report"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no committed load under {target_dir}") from error
    runs = (reports.select(F.regexp_extract(F.input_file_name(), r"([^/]+)/_report/[^/]+$", 1).alias("run"))
            .agg(F.max("run").alias("run")).first())
    if runs is None or runs["run"] is None:
        raise FileNotFoundError(f"no committed load under {target_dir}")
    return os.path.join(target_dir, runs["run"])


def read_loaded(spark: SparkSession, run_dir: str, name: str, quarantine: bool = False) -> DataFrame:
    """A typed table (or, with ``quarantine``, its orphan rows) of one committed load."""
    # The schema comes from the loader's own plan, since an empty table leaves no file to read it from.
    empty = {table: spark.createDataFrame([], raw_schema(table)) for table in RAW_TABLES}
    df = spark.read.schema(flag_orphans(name, empty[name], empty).schema).parquet(os.path.join(run_dir, name))
    if quarantine:
        return df.filter(F.col(STATUS) == QUARANTINED).drop(STATUS)
    return df.filter(F.col(STATUS) == WRITTEN).drop(STATUS, "failing_columns")


class LoadedTables(RaceTables):
    """The typed tables of a committed load, for the same operators as the raw tables.

    ``LoadedTables(spark, target_dir)`` reads the latest committed run under
    ``target_dir`` (or ``run_dir`` when given).  Repeated rows and orphans
    are gone and number text is typed; the operators read a typed number
    like the raw text, so every query runs unchanged over the cleaned data.
    """

    def __init__(self, spark: SparkSession, target_dir: str, run_dir: str | None = None):
        super().__init__(spark, run_dir or latest_run(spark, target_dir))

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_loaded(self.spark, self.data_dir, name)
        return self._frames[name]


def run_load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the folder's raw tables into a new run of the shared ``racelens/loaded`` folder."""
    return load_tables(spark, data_dir, os.path.join(shared_dir(spark), "racelens", "loaded"))
