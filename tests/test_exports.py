"""Features built from exported CSV files equal those built from the Parquet tables; files with differing headers land whole."""

import os
import tempfile

import pytest

from pitwall.plans.features import build_feature_table
from pitwall.sources.exports import land_exports, parse_file, read_exports
from pitwall.sources.landing import read_store
from pitwall.sources.schemas import SESSION_RESULTS, WEATHER_SAMPLES
from pitwall.sources.tables import read_table

TABLES = {"laps": "lap_times", "results": "session_results", "weather": "weather_samples"}


@pytest.fixture(scope="module")
def exported(spark, data_root):
    """The smallest folder's sessions, written one CSV file each."""
    root, data = tempfile.mkdtemp(prefix="run-", dir="/tmp"), os.path.join(data_root, "sf0.001")
    for name, source in TABLES.items():
        rows = read_table(spark, data, source).toPandas()
        for (series, year, rnd, session), own in rows.groupby(["series_id", "year", "round", "session"]):
            folder = os.path.join(root, str(series), f"{year}_{rnd}_{session}")
            os.makedirs(folder, exist_ok=True)
            own.drop(columns=["series_id", "year", "round", "session"]).to_csv(os.path.join(folder, f"{name}.csv"), index=False)
    return root, data


def test_features_from_exports(spark, exported):
    root, data = exported
    got = build_feature_table(*(read_exports(spark, root, t) for t in TABLES))
    want = build_feature_table(*(read_table(spark, data, t) for t in TABLES.values()))
    assert got.schema.simpleString() == want.schema.simpleString()
    assert want.count() > 0 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_only_listed_sessions_count(spark, exported):
    root, data = exported
    manifest = read_table(spark, data, "session_manifest")
    one = manifest.where("table = 'laps'").orderBy("year", "round", "session").limit(1)
    keys = ["series_id", "year", "round", "session"]
    assert read_exports(spark, root, "laps", one).select(*keys).distinct().collect() == one.select(*keys).collect()
    with pytest.raises(ValueError):
        read_exports(spark, root, "laps", manifest.drop("path"))


# Invented files: columns in another order, absent ones, extra ones, quotes, interrupted records and unreadable files.
FILES = {
    "7/2024_1_R/results.csv": "\ufeffRaceTime,DriverNumber,Unnamed: 0,Abbreviation,Points\r\n0 days 01:30:00,44.0,0,\"H,\"\"A\"\"\",25\r\n,63,1\r\n,63,1,\"R\nS\",x\r\n",
    "7/2024_1_Q/weather.csv": "Humidity,AirTemp,Time\n50,20.5,0 days 00:00:01\n50,20.5,0 days 00:00:01\n",
    "7/2024_2_Q/weather.csv": "AirTemp,Humidity,Time\n19,70,0 days 00:00:02\n",
    "7/2024_1_Q/laps.csv": "LapNumber,LapTime\n1,0 days 00:01:20\n",
    "7/2024_1_R/manifest.csv": "path,table,session,round,year,rows\n7/2024_1_R/results.csv,results,R,1,2024,2.0\n",
    "7/2024_2_Q/manifest.csv": "year,round,session,table,path\n2024,2,Q,weather,x\n",
    "7/2024_3_Q/manifest.csv": "",
}


@pytest.fixture(scope="module")
def landed(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = spark.createDataFrame([(7, p, c) for p, c in FILES.items()] + [(7, "7/2024_4_Q/laps.csv", None)], "series_id long, path string, content string")
    listed = [(2024, 1, "R", "results", rows, "7\\\\2024_1_R\\\\results.csv", at) for rows, at in ((9, "2024-01-01"), (3, "2024-01-02"), (4, "2024-01-02"))]
    manifest = spark.createDataFrame(listed, "year int, round int, session string, `table` string, rows long, path string, at string").selectExpr(
        "7L AS series_id", "*", "cast(at AS timestamp_ntz) AS ingested_at")
    return root, {r["path"]: r for r in land_exports(spark, files, manifest, root).collect()}


def test_every_file_is_reported(landed):
    _, report = landed
    found = {p: (r["readable"], r["n_rows"], r["n_bad"], r["listed_rows"]) for p, r in report.items()}
    assert found == {
        "7/2024_1_R/results.csv": (True, 2, 1, 4), "7/2024_1_Q/weather.csv": (True, 2, 0, None), "7/2024_2_Q/weather.csv": (True, 1, 0, None),
        "7/2024_1_Q/laps.csv": (False, 0, 0, None), "7/2024_1_R/manifest.csv": (True, 1, 0, None),
        "7/2024_2_Q/manifest.csv": (False, 0, 0, None), "7/2024_3_Q/manifest.csv": (False, 0, 0, None), "7/2024_4_Q/laps.csv": (False, 0, 0, None)}
    assert report["7/2024_1_Q/weather.csv"]["missing"] == ["Pressure", "Rainfall", "TrackTemp", "WindDirection", "WindSpeed"]
    assert "Time" not in report["7/2024_1_R/results.csv"]["missing"]
    assert report["7/2024_2_Q/manifest.csv"]["missing"] == ["rows"]


def test_values_are_taken_by_column_name(spark, landed):
    root, _ = landed
    weather = read_store(spark, f"{root}/weather", WEATHER_SAMPLES).select("round", "AirTemp", "Humidity", "WindSpeed").orderBy("round").collect()
    assert [tuple(r) for r in weather] == [(1, 20.5, 50.0, None)] * 2 + [(2, 19.0, 70.0, None)]
    results = read_store(spark, f"{root}/results", SESSION_RESULTS).select("session", "DriverNumber", "Abbreviation", "Points", "Time").collect()
    assert sorted(map(tuple, results), key=repr) == sorted([("R", "44.0", 'H,"A"', 25.0, "0 days 01:30:00"), ("R", "63", "R\nS", None, None)], key=repr)


def test_bad_records_and_unreadable_files_are_kept_aside(spark, landed):
    root, _ = landed
    bad = spark.read.parquet(f"{root}/runs/*/bad_records").collect()
    assert [(r["path"], r["line"], list(r["record"])) for r in bad] == [("7/2024_1_R/results.csv", 2, ["", "63", "1"])]
    assert spark.read.parquet(f"{root}/runs/*/unreadable").count() == 4
    stitched = spark.read.parquet(f"{root}/runs/*/manifest").collect()
    assert [tuple(r) for r in stitched] == [(7, 2024, 1, "R", "results", 2, "7/2024_1_R/results.csv")]


def test_unknown_and_repeated_names():
    assert parse_file("notes", "a,b\n1,2\n")[1] is None
    assert parse_file("weather", "Time,AirTemp,AirTemp\n1,2,3\n\n")[1] == [(1, ["1", "2", None, None, None, None, None, None])]
