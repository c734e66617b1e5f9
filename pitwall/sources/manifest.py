"""The ingestion manifest: reading, stitching, event discovery and input lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources.schemas import EVENT_KEY, MANIFEST_REQUIRED, SESSION_MANIFEST
from pitwall.sources.stores import new_attempt

EK = list(EVENT_KEY)

# (session, table) pairs an event's features are built from, and their path columns.
EVENT_INPUTS = (
    ("Q", "laps", "q_laps_path"),
    ("R", "laps", "r_laps_path"),
    ("R", "results", "r_results_path"),
    ("Q", "weather", "q_weather_path"),
    ("R", "weather", "r_weather_path"),
)


def normalize_path(c: Column | str) -> Column:
    """Doubled, then single backslashes replaced by '/'."""
    col = F.col(c) if isinstance(c, str) else c
    return F.replace(F.replace(col, F.lit("\\\\"), F.lit("/")), F.lit("\\"), F.lit("/"))


def require_manifest_columns(df: DataFrame) -> None:
    missing = [c for c in MANIFEST_REQUIRED if c not in df.columns]
    if missing:
        raise ValueError(f"manifest lacks required columns {missing}")


def scan_manifest(manifest: DataFrame) -> DataFrame:
    """The manifest with its six required columns checked and paths normalized."""
    require_manifest_columns(manifest)
    return manifest.withColumn("path", normalize_path("path"))


def read_manifests(spark: SparkSession, location: str) -> DataFrame:
    """Every manifest file under ``location``, concatenated without deduplication.

    Files that cannot be read are skipped rather than failing the job.
    """
    return (
        spark.read.schema(SESSION_MANIFEST)
        .option("recursiveFileLookup", "true")
        .option("ignoreCorruptFiles", "true")
        .parquet(location)
    )


def stitch_manifests(spark: SparkSession, location: str, out_path: str) -> DataFrame:
    """Store the global manifest read from ``location`` in a new folder under ``out_path`` and return the stored rows."""
    stored = new_attempt(out_path)
    read_manifests(spark, location).write.parquet(stored)
    return spark.read.schema(SESSION_MANIFEST).parquet(stored)


def discover_events(manifest: DataFrame) -> DataFrame:
    """Events with a race results row in the manifest, by year then round."""
    events = manifest.where((F.col("session") == "R") & (F.col("table") == "results")).select(*EK).distinct()
    code = F.concat_ws("_", F.col("year").cast("string"), F.col("round").cast("string"))
    return events.withColumn("event_code", code).orderBy("year", "round", "series_id")


def event_inputs(manifest: DataFrame) -> DataFrame:
    """Per event, the latest stored path of each input table, or NULL.

    One ``groupBy(event)`` with a conditional ``max_by`` per input; ERROR rows
    never match a table name.
    """
    m = manifest.withColumn("path", normalize_path("path"))
    aggs = []
    for session, table, name in EVENT_INPUTS:
        hit = (F.col("session") == session) & (F.col("table") == table)
        aggs.append(
            F.max_by(F.when(hit, F.col("path")), F.when(hit, F.struct("ingested_at", "path"))).alias(name)
        )
    return m.groupBy(*EK).agg(*aggs)

