"""Hand-worked cases for driver identity, manifests, ranks and picks; all rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from pitwall.operators import laps as lp
from pitwall.operators import results as rs
from pitwall.operators import scores as sc
from pitwall.plans import features
from pitwall.sources import manifest as mf
from pitwall.sources.schemas import TABLES

SESSION = "series_id long, year int, round int, session string"


def identity_tables(spark):
    laps = spark.createDataFrame([
        (1, 2024, 1, "R", "AAA", "7", 1.0), (1, 2024, 1, "R", None, "8", 1.0),
        (1, 2024, 1, "Q", None, "7.0", 1.0), (1, 2024, 1, "Q", None, "9", 1.0), (1, 2024, 1, "Q", None, "55", 1.0),
    ], f"{SESSION}, Driver string, DriverNumber string, LapNumber double")
    results = spark.createDataFrame([
        (1, 2024, 1, "R", "7", "AAA"), (1, 2024, 1, "R", "8", "BBB"), (1, 2024, 1, "R", "9.0", "CCC"), (1, 2024, 1, "R", "9", "DDD"),
        (1, 2024, 1, "Q", "7", "QQQ"), (1, 2024, 2, "R", "55", "EEE"),
    ], f"{SESSION}, DriverNumber string, Abbreviation string")
    return laps, results


def test_laps_without_drivers_take_the_race_entrants(spark):
    """Race laps keep their own driver, also a missing one; the driverless qualifying is matched by number."""
    laps, results = identity_tables(spark)
    expected = [("Q", "55", None), ("Q", "7.0", "AAA"), ("Q", "9", "CCC"), ("Q", "9", "DDD"), ("R", "7", "AAA"), ("R", "8", None)]
    rows = lp.harmonize_driver(laps, results).select("session", "DriverNumber", "Abbreviation").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)
    more = laps.selectExpr("*", "'0 days 00:01:20' AS LapTime", "'False' AS Deleted")
    rows = lp.feature_laps(more.union(more), results, "Q", "R").select("session", "DriverNumber", "Abbreviation").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)


def test_processed_laps_take_their_own_session(spark):
    laps, results = identity_tables(spark)
    rows = lp.attach_session_driver(laps, results).select("session", "DriverNumber", "Abbreviation").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [("R", "7", "AAA"), ("R", "8", "BBB"), ("Q", "7.0", "QQQ"), ("Q", "9", None), ("Q", "55", None)], key=str)


def test_finishing_order_breaks_ties_by_gap_then_number(spark):
    rows = [(1, 2024, 1, "A", 5, 2.0, 3.0), (1, 2024, 1, "B", 4, 2.0, 3.0), (1, 2024, 1, "C", 9, 2.0, 1.0),
            (1, 2024, 1, "D", 1, None, None), (1, 2024, 2, "E", 1, None, 0.0)]
    df = spark.createDataFrame(rows, "series_id long, year int, round int, Abbreviation string, driver_number int, finish_pos double, race_gap_s double")
    assert [r["Abbreviation"] for r in rs.finishing_order(df).orderBy("order_rank").collect()] == ["C", "B", "A", "D"]


def test_latest_input_paths_and_events(spark):
    rows = [
        (1, 2024, 10, "R", "results", 1, "a\\\\b\\old.csv", "2024-01-01 00:00:00"), (1, 2024, 10, "R", "results", 1, "a/b/new.csv", "2024-02-01 00:00:00"),
        (1, 2024, 9, "R", "results", 1, "r9.csv", "2024-01-01 00:00:00"), (1, 2024, 8, "Q", "laps", 1, "q\\laps.csv", "2024-01-01 00:00:00"),
        (1, 2024, 8, "R", "ERROR", 0, "timeout", "2024-03-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, f"{SESSION}, `table` string, rows long, path string, at string").selectExpr("*", "cast(at AS timestamp) AS ingested_at").drop("at")
    found = {r["round"]: r for r in mf.event_inputs(df).collect()}
    assert found[10]["r_results_path"] == "a/b/new.csv" and found[8]["q_laps_path"] == "q/laps.csv"
    assert found[8]["r_results_path"] is None and found[9]["q_weather_path"] is None
    assert [r["event_code"] for r in mf.discover_events(df).collect()] == ["2024_9", "2024_10"]


def test_ranks_picks_and_scaling(spark):
    rows = [("m", 1, "e", 44, 0.5), ("m", 1, "e", 3, 0.5), ("m", 1, "e", 7, 0.9), ("m", 1, "f", 1, 0.2), ("n", 1, "e", 44, 0.1)]
    df = spark.createDataFrame(rows, "model string, series_id long, event string, driver_number int, proba double")
    race = ["series_id", "event"]
    place = {(r["model"], r["event"], r["driver_number"]): r["rank_proba"] for r in sc.score_ranks(df, race=race).collect()}
    assert place == {("m", "e", 7): 1, ("m", "e", 3): 2, ("m", "e", 44): 3, ("m", "f", 1): 1, ("n", "e", 44): 1}
    picks = sc.top_k_picks(df, 2, race).where("model = 'm' AND event = 'e'").orderBy("pick").collect()
    assert [r["driver_number"] for r in picks] == [7, 3]
    scaled = {(r["model"], r["event"], r["driver_number"]): r["scaled"] for r in sc.minmax_scores(df, race=race).collect()}
    assert scaled[("m", "e", 7)] == pytest.approx(1, abs=1e-8) and scaled[("m", "e", 3)] == 0 == scaled[("m", "f", 1)]


def test_many_laps_are_dealt_to_more_tasks(spark):
    rows = spark.range(10).select(F.col("id").alias("series_id"), F.lit(2020).alias("year"), F.lit(1).alias("round"))
    assert lp.deal_by_event(rows, 25 * lp.LAPS_PER_TASK + 1).rdd.getNumPartitions() == 26


def test_partitions_of_many_laps_are_not_merged(spark):
    rows = spark.range(10).select(F.col("id").alias("series_id"), F.lit(2020).alias("year"), F.lit(1).alias("round"))
    default = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert lp.deal_by_event(rows, lp.LAPS_PER_TASK + 1).rdd.getNumPartitions() == default
    assert lp.deal_by_event(rows, lp.LAPS_PER_TASK).rdd.getNumPartitions() < default


def test_feature_table_of_many_entrants_keeps_its_partitions(spark, monkeypatch):
    def table(name, rows):
        fields = TABLES[name].fields
        return spark.createDataFrame([tuple(r.get(f.name) for f in fields) for r in rows], TABLES[name])

    results = [{"series_id": 1, "year": 2024, "round": n, "session": "R", "DriverNumber": "7", "Abbreviation": "AAA"} for n in range(60)]
    monkeypatch.setattr(features, "ENTRANTS_PER_TASK", 2)
    built = features.build_feature_table(table("lap_times", []), table("session_results", results), table("weather_samples", []))
    assert built.count() == 60
    assert built.rdd.getNumPartitions() == 30
