"""Raw source tables: names, schemas and readers.

The source export delivers eleven tables with camelCase column names.  Text
columns may hold the two characters ``\\N`` where a value is missing; the raw
readers keep that marker as text (``racelens.functions.columns`` parses it),
so every operator works on the data exactly as delivered.
"""

from __future__ import annotations

import os
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Raw schemas of the source export, in delivery column order.
RAW_SCHEMAS = {
    "status_codes": "statusId bigint, status string",
    "circuits": ("circuitId bigint, circuitRef string, name string, location string, "
                 "country string, lat double, lng double, alt int, url string"),
    "constructors": ("constructorId bigint, constructorRef string, name string, "
                     "nationality string, url string"),
    "drivers": ("driverId bigint, driverRef string, number int, code string, forename string, "
                "surname string, dob date, nationality string, url string"),
    "races": ("raceId bigint, seriesId bigint, year int, round int, circuitId bigint, "
              "name string, date date, start_ts timestamp, url string"),
    "results": ("resultId bigint, raceId bigint, driverId bigint, constructorId bigint, "
                "number int, grid int, position string, positionText string, positionOrder int, "
                "points decimal(10,2), laps int, time string, milliseconds string, "
                "fastestLap string, fastestLapTime string, statusId bigint"),
    "sprint_results": ("resultId bigint, raceId bigint, driverId bigint, constructorId bigint, "
                       "number int, grid int, position string, positionText string, "
                       "positionOrder int, points decimal(10,2), laps int, time string, "
                       "milliseconds string, fastestLap string, fastestLapTime string, "
                       "statusId bigint"),
    "driver_standings": ("driverStandingsId bigint, raceId bigint, driverId bigint, "
                         "points decimal(10,2), position int, positionText string, wins int"),
    "constructor_standings": ("constructorStandingsId bigint, raceId bigint, "
                              "constructorId bigint, points decimal(10,2), position int, "
                              "positionText string, wins int"),
    "lap_times": ("raceId bigint, driverId bigint, lap int, position int, time string, "
                  "milliseconds bigint"),
    "pit_stops": ("raceId bigint, driverId bigint, stop int, lap int, time string, "
                  "duration string, milliseconds bigint"),
    "qualifying": ("qualifyId bigint, raceId bigint, driverId bigint, constructorId bigint, "
                   "number int, position int, q1 string, q2 string, q3 string"),
    "constructor_results": ("constructorResultsId bigint, raceId bigint, constructorId bigint, "
                            "points decimal(10,2), status string"),
}

# Tables that not every delivery has; only the queries that name them need them.
OPTIONAL_TABLES = ("qualifying", "constructor_results")
RAW_TABLES = tuple(name for name in RAW_SCHEMAS if name not in OPTIONAL_TABLES)

# Delivered CSV files that are not named like their table.
DELIVERED_NAMES = {"status_codes": "status"}


def raw_schema(name: str) -> StructType:
    return StructType.fromDDL(RAW_SCHEMAS[name])


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{fmt}")


def clean_column_name(name: str) -> str:
    """Header cleanup used on delivered CSV files: strip, then spaces and dashes to ``_``."""
    return name.strip().replace(" ", "_").replace("-", "_")


def read_csv_text(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """A delivered CSV file or folder with every cell as text, line breaks in quoted text included.

    Spark cuts large files at line ends and reads the parts in parallel, which would split a row at a line break in its text.
    A first pass finds the files that hold such breaks by lines with an odd number of quotes.  Only these are read by one
    task each.
    """
    def read(paths: list[str] | str, whole: bool) -> DataFrame:
        return spark.read.csv(paths, header=True, quote='"', escape='"', encoding="UTF-8", multiLine=whole, **options)

    lines = spark.read.text(path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    broken = {unquote(row[0]) for row in lines.filter(quotes % 2 == 1).select(F.input_file_name()).distinct().collect()}
    if not broken:
        return read(path, whole=False)
    others = [file for file in map(unquote, lines.inputFiles()) if file not in broken]
    text = read(sorted(broken), whole=True)
    return text.unionByName(read(others, whole=False)) if others else text


def read_csv_table(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a delivered CSV file: header row, comma, double-quoted text, UTF-8.

    Every cell is read as text first so that the ``\\N`` marker survives; the
    header is cleaned with :func:`clean_column_name` and, when a schema is
    given, columns are cast to it by name (text that is not a valid value of
    the target type, such as the marker in a number column, becomes null).
    """
    df = read_csv_text(spark, path)
    df = df.toDF(*[clean_column_name(c) for c in df.columns])
    if schema is None:
        return df
    return cast_to_schema(df, schema)


def cast_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Text columns cast by name to ``schema``; text that is not a valid value becomes null.

    A column of the schema that ``df`` lacks is an error.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    require_columns("the input", df.columns, schema)
    return df.select(*(
        F.col(field.name) if field.dataType.simpleString() == "string"
        else F.col(field.name).try_cast(field.dataType).alias(field.name) for field in schema.fields))


def require_columns(name: str, found: list[str], schema: StructType) -> None:
    """Raise an error that names the columns of ``schema`` missing from ``found``.

    Spark would read them as nulls, and every result built on them would be wrong without notice.
    """
    present = {column.lower() for column in found}
    missing = [field.name for field in schema.fields if field.name.lower() not in present]
    if missing:
        raise ValueError(f"{name} lacks the columns {', '.join(missing)}")


def text_schema(name: str) -> StructType:
    """The raw schema of a table with every column as text, in delivery order."""
    return StructType.fromDDL(", ".join(f"{f.name} string" for f in raw_schema(name).fields))


def _parquet_or_none(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """The Parquet copy of a table, or None when the folder has none.

    The path is listed through Spark's reader, so this works on any file
    system the session can read.
    """
    try:
        return _parquet(spark, table_path(data_dir, name, "parquet"), name)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A Parquet table under its raw schema; a file without all its columns is an error."""
    try:
        require_columns(path, spark.read.parquet(path).columns, raw_schema(name))
    except AnalysisException as exc:
        if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":  # an empty folder is an empty table
            raise
    return spark.read.schema(raw_schema(name)).parquet(path)


def table_format(spark: SparkSession, data_dir: str, name: str) -> str:
    """``"parquet"`` when ``data_dir`` holds ``<name>.parquet``, else ``"csv"``."""
    return "csv" if _parquet_or_none(spark, data_dir, name) is None else "parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "auto") -> DataFrame:
    """Read one raw table from ``data_dir`` (``<name>.parquet`` or ``<name>.csv``).

    ``fmt`` is ``"parquet"``, ``"csv"`` or ``"auto"``: the Parquet copy when
    the folder has one, else the delivered CSV file, which may have its
    delivered name (``status.csv``).  A missing column is an error.
    """
    if fmt == "auto":
        df = _parquet_or_none(spark, data_dir, name)
        if df is not None:
            return df
        fmt = "csv"
    path = table_path(data_dir, name, fmt)
    if fmt == "csv":
        try:
            return read_csv_table(spark, path, raw_schema(name))
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND" or name not in DELIVERED_NAMES:
                raise
            return read_csv_table(spark, table_path(data_dir, DELIVERED_NAMES[name], fmt), raw_schema(name))
    if fmt == "parquet":
        return _parquet(spark, path, name)
    raise ValueError(f"fmt must be 'auto', 'parquet' or 'csv', not {fmt!r}")


class RaceTables:
    """Lazy accessor for the raw tables of one data folder.

    ``RaceTables(spark, "/data/export").results`` reads ``results.parquet``
    (or, without it, ``results.csv``) on first use.  The DataFrame (a plan, not data) is kept so that file listing
    and schema discovery happen once per table; every query still scans the
    files afresh, so Spark prunes columns and pushes filters per query.
    """

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "auto"):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.data_dir, name, self.fmt)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
