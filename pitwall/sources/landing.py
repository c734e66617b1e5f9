"""Landing session tables in a store and reporting what landed.

Stores are partitioned by ``(series_id, year)`` rather than by full session: at
millions of sessions a directory per session would swamp the file system, while a
series-year directory holds a bounded number of rounds.  Re-landing a session
replaces its rows for later readers; what was read before stays as it is (see
``versions``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.sources.schemas import SESSION_KEY, SESSION_MANIFEST, SESSION_RESULTS, LAP_TIMES, WEATHER_SAMPLES
from pitwall.sources.stores import new_attempt
from pitwall.sources.versions import add_batch, read_latest

SK = list(SESSION_KEY)

# The lap columns the feature jobs use, after the session key.
LAP_COLUMNS = (
    "Time", "DriverNumber", "LapNumber", "LapTime", "Stint", "Sector1Time", "Sector2Time",
    "Sector3Time", "SpeedI1", "SpeedI2", "SpeedFL", "SpeedST", "IsPersonalBest", "Compound",
    "TyreLife", "FreshTyre", "LapStartTime", "TrackStatus", "Position", "Deleted",
)

# The result columns the feature jobs use, after the session key (Time becomes RaceTime).
RESULT_COLUMNS = (
    "Abbreviation", "DriverNumber", "TeamId", "Position", "ClassifiedPosition", "GridPosition",
    "Q1", "Q2", "Q3", "RaceTime", "Status", "Points", "Laps",
)

# Landed table name -> (raw table, declared schema).
LANDED_TABLES = {
    "laps": ("lap_times", LAP_TIMES),
    "results": ("session_results", SESSION_RESULTS),
    "weather": ("weather_samples", WEATHER_SAMPLES),
}

MANIFEST_OUT = T.StructType(
    [f for f in SESSION_MANIFEST.fields if f.name in SK + ["table", "rows"]]
)


def _project(schema: T.StructType, names: tuple[str, ...]) -> T.StructType:
    by_name = {f.name: f for f in schema.fields}
    return T.StructType([by_name[n] for n in names])


PROCESSED_LAPS = _project(LAP_TIMES, tuple(SK) + LAP_COLUMNS)
PROCESSED_RESULTS = _project(
    T.StructType(SESSION_RESULTS.fields + [T.StructField("RaceTime", T.StringType(), True)]),
    tuple(SK) + RESULT_COLUMNS,
)


def read_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a landed table back under its schema, columns in schema order."""
    return read_latest(spark, path, schema, SK)


def read_sessions(spark: SparkSession, path: str, schema: T.StructType, landed: DataFrame) -> DataFrame:
    """The stored rows of the sessions in ``landed``; a store may also hold sessions landed earlier."""
    return read_store(spark, path, schema).join(landed.select(*SK).distinct(), SK, "left_semi").select(*schema.fieldNames())


def replace_sessions(spark: SparkSession, rows: DataFrame, path: str, schema: T.StructType) -> None:
    """Store ``rows`` so that each session in them replaces that session's stored rows."""
    add_batch(rows.select(*schema.fieldNames()), path, SK)


def landed_counts(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows stored per session and landed table, for the sessions in ``tables``."""
    parts = []
    for table, (_, schema) in LANDED_TABLES.items():
        if table in tables:
            parts.append(
                read_sessions(spark, os.path.join(root, table), schema, tables[table]).groupBy(*SK).agg(F.count(F.lit(1)).alias("rows"))
                .select(*SK, F.lit(table).alias("table"), "rows")
            )
    if not parts:
        return spark.createDataFrame([], MANIFEST_OUT)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_sessions(spark: SparkSession, tables: dict[str, DataFrame], manifest: DataFrame, root: str) -> DataFrame:
    """Land laps, results and weather under ``root`` and store the resulting manifest.

    ``tables`` maps ``laps``, ``results`` and ``weather`` to raw DataFrames.  The
    manifest has one row per session and landed table with its stored row count,
    and an ``ERROR`` row with 0 rows for each session listed in ``manifest``
    that landed nothing.
    """
    for table, (_, schema) in LANDED_TABLES.items():
        if table in tables:
            replace_sessions(spark, tables[table], os.path.join(root, table), schema)
    counts = landed_counts(spark, root, tables)
    failed = (
        manifest.select(*SK).distinct()
        .join(counts.select(*SK).distinct(), SK, "left_anti")
        .select(*SK, F.lit("ERROR").alias("table"), F.lit(0).cast("long").alias("rows"))
    )
    report = counts.unionByName(failed)
    out = new_attempt(os.path.join(root, "manifest"))
    report.write.parquet(out)
    return spark.read.schema(MANIFEST_OUT).parquet(out)


def select_lap_columns(spark: SparkSession, laps: DataFrame, out_path: str) -> DataFrame:
    """Store the twenty feature lap columns per session and return the stored rows."""
    replace_sessions(spark, laps.select(*SK, *LAP_COLUMNS), out_path, PROCESSED_LAPS)
    return read_sessions(spark, out_path, PROCESSED_LAPS, laps)


def select_result_columns(spark: SparkSession, results: DataFrame, out_path: str) -> DataFrame:
    """Store the thirteen feature result columns (``Time`` as ``RaceTime``) per session."""
    res = results
    if "RaceTime" not in res.columns and "Time" in res.columns:
        res = res.withColumnRenamed("Time", "RaceTime")
    replace_sessions(spark, res.select(*SK, *RESULT_COLUMNS), out_path, PROCESSED_RESULTS)
    return read_sessions(spark, out_path, PROCESSED_RESULTS, res)


def replace_sessions_any(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """``replace_sessions`` for rows of any schema that carries the session key."""
    replace_sessions(spark, rows, path, rows.schema)
