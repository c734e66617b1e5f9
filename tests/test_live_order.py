"""The order of races depends on the laps alone: not on when they arrive, how often, or where the stream stopped."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pitwall.sources.tables import read_table
from pitwall.streaming import live_order as lo
from sqlcheck import compare


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_late_and_repeated_laps_and_restarts_change_nothing(spark, data_root, folder):
    laps = read_table(spark, os.path.join(data_root, "sf0.001"), "lap_times").checkpoint(eager=True)
    whole = lo.race_order(lo.car_standings(laps)).toPandas()
    source, out, stream = (os.path.join(folder, x) for x in ("laps", "order", "stream"))
    shuffled = laps.withColumn("turn", F.pmod(F.xxhash64("LapNumber", "DriverNumber", "round"), F.lit(3)))
    for turn in (2, 0, 1):
        # Laps arrive in no order, and a third of them once more with the last.
        again = shuffled.where(F.col("turn") == (turn if turn != 1 else 2)).drop("turn")
        shuffled.where(F.col("turn") == turn).drop("turn").union(again).coalesce(2).write.mode("append").parquet(source)
        before = lo.read_order(spark, out)
        found = lo.follow_races(spark, source, out, stream, files_a_batch=1)
        if turn != 2:
            assert before.count() > 0
    assert compare(found.toPandas(), whole) == []
    files = sorted(os.listdir(os.path.join(out, "groups")))
    lo.follow_races(spark, source, out, stream)
    assert sorted(os.listdir(os.path.join(out, "groups"))) == files


def test_positions_gaps_and_stops(spark):
    # Made-up laps: car 7 leads on time, 9 has no time on its last lap, 5 is a lap down and stopped twice.
    clock = lambda s: f"0 days 00:{s // 60:02d}:{s % 60:02d}"
    rows = [
        ("7", 1.0, clock(100), clock(100), None), ("7.0", 2.0, clock(190), clock(90), None),
        ("8", 1.0, clock(101), clock(101), None), ("8", 2.0, clock(195), clock(94), clock(194)), ("8", 2.0, clock(195), clock(94), clock(194)),
        ("9", 2.0, "NaT", clock(99), None), ("5", 1.0, clock(120), None, clock(119)), ("5", 0.0, None, None, clock(1)),
        ("x", 3.0, clock(50), clock(50), None),
    ]
    laps = spark.createDataFrame(rows, "DriverNumber string, LapNumber double, Time string, LapTime string, PitInTime string")
    laps = laps.select(F.lit(1).cast("long").alias("series_id"), F.lit(2024).alias("year"), F.lit(3).alias("round"), F.lit("R").alias("session"), "*")
    found = lo.race_order(lo.car_standings(laps)).orderBy("position").collect()
    assert [(r.driver_number, r.laps_down, r.gap_s, r.best_lap_s, r.pit_stops) for r in found] == [
        (7, 0, 0, 90, 0), (8, 0, 5, 94, 1), (9, 0, None, 99, 0), (5, 1, None, None, 2)]
