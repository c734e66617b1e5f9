"""Cleaning, qualifying-sheet and storage jobs over a folder of raw tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators import impute as im
from pitwall.operators import laps as lp
from pitwall.operators import quali_sheet as qs
from pitwall.session import store_root
from pitwall.sources import exports, landing, manifest
from pitwall.sources.schemas import SESSION_KEY, SESSION_MANIFEST
from pitwall.sources.stores import new_attempt
from pitwall.sources.tables import read_table, scan_session_tables as scan_raw, table_path

SK = list(SESSION_KEY)
# Column lists the models were trained on, used when no stored run is given.
ALIGN_CATEGORICAL = ("Abbreviation", "team", "status")
ALIGN_NUMERIC = ("grid_pos", "driver_number", "year", "round", "q_best_lap_s")


def _store(spark: SparkSession, data_dir: str, name: str) -> str:
    """The store of one landed output of a data folder, the same on every run."""
    return store_root(spark, "landed", hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16], name)


def impute_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lap seconds filled from the car's, else the session's, median."""
    return im.impute_lap_times(read_table(spark, data_dir, "lap_times"))


def impute_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled session results; also stored per session with durations as text."""
    filled = im.impute_results(read_table(spark, data_dir, "session_results")).checkpoint(eager=True)
    stored = im.as_duration_text(filled, im.RESULT_DURATIONS)
    landing.replace_sessions_any(spark, stored, _store(spark, data_dir, "results_imputed"))
    return filled.select(
        *SK, "DriverNumber", "Abbreviation", "q1_s", "q2_s", "q3_s", "race_time_s", *im.RESULT_NUMERICS
    )


def impute_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled laps with drivers; stores them per session and reports unmatched laps."""
    root = _store(spark, data_dir, "imputed")
    filled = im.impute_laps(read_table(spark, data_dir, "lap_times"), read_table(spark, data_dir, "session_results"))
    filled = filled.checkpoint(eager=True)
    lp.unmatched_lap_counts(filled).write.parquet(new_attempt(os.path.join(root, "laps_without_driver")))
    landing.replace_sessions_any(spark, im.as_duration_text(filled, im.LAP_DURATIONS), os.path.join(root, "laps_imputed"))
    return filled.select(
        *SK, "DriverNumber", "Abbreviation", *im.LAP_DURATIONS.values(), *im.LAP_NUMERICS
    )


def quali_times_to_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying sheet clock times as seconds."""
    return qs.quali_times(read_table(spark, data_dir, "quali_sheets")).select(
        "series_id", "event_code", "NO", "q1_s", "q2_s", "q3_s"
    )


def quali_best_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sheet entrant's best qualifying time."""
    return qs.quali_times(read_table(spark, data_dir, "quali_sheets")).select("series_id", "event_code", "NO", "quali_best_s")


def normalize_quali_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheets renamed to training names with parsed times."""
    return qs.normalize_quali_sheet(read_table(spark, data_dir, "quali_sheets"))


def align_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized sheets conformed to the training column lists."""
    sheet = qs.normalize_quali_sheet(read_table(spark, data_dir, "quali_sheets"))
    return qs.align_to_schema(sheet, list(ALIGN_CATEGORICAL), list(ALIGN_NUMERIC))


def scan_session_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lap rows under the declared schema; fails on a missing or retyped column."""
    return scan_raw(spark, data_dir, "lap_times")


def scan_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest with required columns checked and path separators normalized."""
    return manifest.scan_manifest(spark.read.parquet(table_path(data_dir, "session_manifest")))


def stitch_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """All manifest rows concatenated into one stored global manifest."""
    out = _store(spark, data_dir, "manifest_all")
    return manifest.stitch_manifests(spark, table_path(data_dir, "session_manifest"), out).select(
        *SESSION_MANIFEST.fieldNames()
    )


def discover_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with race results in the manifest, by year then round."""
    return manifest.discover_events(read_table(spark, data_dir, "session_manifest"))


def event_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's latest stored input paths."""
    return manifest.event_inputs(read_table(spark, data_dir, "session_manifest"))


def select_lap_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature lap columns, stored as processed laps."""
    return landing.select_lap_columns(spark, read_table(spark, data_dir, "lap_times"), _store(spark, data_dir, "processed_laps"))


def select_result_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature result columns, stored as processed results."""
    return landing.select_result_columns(spark, read_table(spark, data_dir, "session_results"), _store(spark, data_dir, "processed_results"))


def ingest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all session tables and report the manifest of what landed."""
    tables = {
        table: read_table(spark, data_dir, raw) for table, (raw, _) in landing.LANDED_TABLES.items()
    }
    man = read_table(spark, data_dir, "session_manifest")
    return landing.ingest_sessions(spark, tables, man, _store(spark, data_dir, "raw"))


def land_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all exported CSV files and report on each of them."""
    files, man = (read_table(spark, data_dir, t) for t in ("export_files", "session_manifest"))
    return exports.land_exports(spark, files, man, _store(spark, data_dir, "exports"))
