"""Incremental feature builds equal a full build; a forced rebuild changes nothing else."""

import os
import tempfile

from pyspark.sql import functions as F

from pitwall.plans.features import build_feature_table
from pitwall.sources.tables import read_table
from pitwall.streaming.incremental import events_to_build, incremental_feature_build
from sqlcheck import compare


def test_incremental_equals_full(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    laps, results, weather = (read_table(spark, data, t) for t in ("lap_times", "session_results", "weather_samples"))
    full = build_feature_table(laps, results, weather).toPandas()
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "features")
    first_year = results.agg(F.min("year")).first()[0]
    early = results.where(F.col("year") <= first_year + 2)
    part = incremental_feature_build(spark, laps, early, weather, out).count()
    assert 0 < part < len(full)
    rebuild = results.where(F.col("session") == "R").select("series_id", "year", "round").limit(1)
    done = incremental_feature_build(spark, laps, results, weather, out, rebuild=rebuild).toPandas()
    assert compare(done, full) == []


def test_editing_one_lap_rebuilds_exactly_its_event(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    laps, results, weather = (read_table(spark, data, t) for t in ("lap_times", "session_results", "weather_samples"))
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "features")
    incremental_feature_build(spark, laps, results, weather, out)
    assert events_to_build(spark, [laps.repartition(3, "LapNumber"), results, weather], out).count() == 0
    key = ["series_id", "year", "round"]
    event = results.where("session = 'R'").select(*key).orderBy(*key).first()
    own = (F.col("series_id") == event[0]) & (F.col("year") == event[1]) & (F.col("round") == event[2])
    edited = laps.withColumn("LapTime", F.when(own & (F.col("LapNumber") == 3), F.lit("0 days 00:01:00")).otherwise(F.col("LapTime")))
    assert [tuple(r)[:3] for r in events_to_build(spark, [edited, results, weather], out).collect()] == [tuple(event)]
