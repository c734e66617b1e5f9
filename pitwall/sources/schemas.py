"""Declared schemas and key columns of the raw timing tables.

Raw tables are read under these schemas, never inferred, so that a file with a
missing or retyped column fails at the read instead of producing silent nulls.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Session key: one qualifying or race session of one event.
SESSION_KEY = ("series_id", "year", "round", "session")
# Event key: one race weekend of one series.
EVENT_KEY = ("series_id", "year", "round")
# Promised unique key of a lap (rows equal on it are exact copies).
LAP_KEY = SESSION_KEY + ("DriverNumber", "LapNumber")
# Promised unique key of a weather sample.
WEATHER_KEY = SESSION_KEY + ("Time",)

_S, _D, _I, _L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_KEY_FIELDS = [("series_id", _L), ("year", _I), ("round", _I), ("session", _S)]

LAP_TIMES = _struct(
    _KEY_FIELDS
    + [
        ("Time", _S), ("Driver", _S), ("DriverNumber", _S), ("LapTime", _S),
        ("LapNumber", _D), ("Stint", _D), ("PitOutTime", _S), ("PitInTime", _S),
        ("Sector1Time", _S), ("Sector2Time", _S), ("Sector3Time", _S),
        ("SpeedI1", _D), ("SpeedI2", _D), ("SpeedFL", _D), ("SpeedST", _D),
        ("IsPersonalBest", _S), ("Compound", _S), ("TyreLife", _D), ("FreshTyre", _S),
        ("Team", _S), ("LapStartTime", _S), ("LapStartDate", T.TimestampNTZType()),
        ("TrackStatus", _S), ("Position", _D), ("Deleted", _S), ("DeletedReason", _S),
    ]
)

SESSION_RESULTS = _struct(
    _KEY_FIELDS
    + [
        ("DriverNumber", _S), ("BroadcastName", _S), ("Abbreviation", _S), ("DriverId", _S),
        ("TeamName", _S), ("TeamId", _S), ("FullName", _S), ("Position", _D),
        ("ClassifiedPosition", _S), ("GridPosition", _D), ("Q1", _S), ("Q2", _S), ("Q3", _S),
        ("Time", _S), ("Status", _S), ("Points", _D), ("Laps", _D),
    ]
)

WEATHER_SAMPLES = _struct(
    _KEY_FIELDS
    + [
        ("Time", _S), ("AirTemp", _D), ("Humidity", _D), ("Pressure", _D), ("Rainfall", _S),
        ("TrackTemp", _D), ("WindDirection", _D), ("WindSpeed", _D),
    ]
)

SESSION_MANIFEST = _struct(
    _KEY_FIELDS
    + [("table", _S), ("rows", _L), ("path", _S), ("ingested_at", T.TimestampNTZType())]
)

EXPORT_FILES = _struct([("series_id", _L), ("path", _S), ("content", _S)])

QUALI_SHEETS = _struct(
    [
        ("series_id", _L), ("event_code", _S), ("POS", _I), ("NO", _I), ("DRIVER", _S),
        ("TEAM", _S), ("Abbreviation", _S), ("Q1", _S), ("Q2", _S), ("Q3", _S), ("LAPS", _I),
    ]
)

PREDICTION_LOG = _struct(
    [
        ("log_id", _L), ("run_id", _L), ("model", _S), ("series_id", _L), ("event_code", _S),
        ("year", _I), ("round", _I), ("driver_number", _I), ("Abbreviation", _S),
        ("proba", _D), ("scored_at", T.TimestampNTZType()),
    ]
)

MODEL_CATALOG = _struct(
    [
        ("model", _S), ("family", _S), ("enabled", T.BooleanType()), ("calibration", _S),
        (
            "params",
            T.ArrayType(_struct([("name", _S), ("value", _S)]), True),
        ),
    ]
)

# Raw table name -> declared schema.
TABLES: dict[str, T.StructType] = {
    "lap_times": LAP_TIMES,
    "session_results": SESSION_RESULTS,
    "weather_samples": WEATHER_SAMPLES,
    "session_manifest": SESSION_MANIFEST,
    "export_files": EXPORT_FILES,
    "quali_sheets": QUALI_SHEETS,
    "prediction_log": PREDICTION_LOG,
    "model_catalog": MODEL_CATALOG,
}

# Manifest columns a reader requires.
MANIFEST_REQUIRED = ("year", "round", "session", "table", "rows", "path")
