"""Hand-worked cases for the operators: nulls, ties, single laps, absent values.

All rows here are made up for the tests; expected values follow from each
operator's definition.
"""

import math

import pytest
from pyspark.sql import functions as F

from pitwall.functions import car_number, clock_to_seconds, duration_to_seconds, flag_to_bool, seconds_to_duration
from pitwall.operators import lap_features as lf
from pitwall.operators import laps as lp
from pitwall.operators import metrics as mt
from pitwall.operators import preprocess as pp
from pitwall.operators import results as rs
from pitwall.operators import weather as wx
from pitwall.operators.impute import fill_group_median
from pitwall.operators.prefix import number_by_hash


def col_values(df, name):
    """Values of one column (by name or position), in row order."""
    return [r[name] for r in df.collect()]


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {typ}").orderBy("i")


def test_duration_parsing(spark):
    df = one_col(spark, ["0 days 00:01:18.792000", "1 days 00:00:01", "-1 days +23:59:59.100000", "junk", None,
                         "NaT", "1:23.456", " 0 days 00:00:30 "])
    got = col_values(df.select(duration_to_seconds("x")), 0)
    assert got[:3] == [pytest.approx(78.792), 86401.0, pytest.approx(-0.9)]
    assert got[3:7] == [None, None, None, None]
    assert got[7] == 30.0


def test_duration_round_trip(spark):
    text = ["0 days 00:01:18.792000", "-1 days +23:59:59.100000", "2 days 03:04:05.000001"]
    df = one_col(spark, text).select(seconds_to_duration(duration_to_seconds("x")).alias("t"))
    assert col_values(df, "t") == text


def test_clock_parsing(spark):
    df = one_col(spark, ["1:18.792", "78.5", "-", "", "1:02:03.5", "DNF", " 1 : 05.5 ", "NaN", None])
    got = col_values(df.select(clock_to_seconds("x")), 0)
    assert got[0] == pytest.approx(78.792)
    assert got[1] == 78.5
    assert got[2:6] == [None, None, None, None]
    assert got[6] == pytest.approx(65.5)
    assert got[7:] == [None, None]


def test_flags(spark):
    df = one_col(spark, [" Yes ", "1", "1.0", "no", None, " True", "False ", "", "\tt\t"])
    assert col_values(df.select(flag_to_bool("x")), 0) == [True, True, False, False, False, True, False, False, True]


def test_car_numbers(spark):
    df = one_col(spark, ["7", "7.0", "7.5", "R", "", None, " 44 "])
    assert col_values(df.select(car_number("x")), 0) == [7, 7, None, None, None, None, 44]


RESULT_SCHEMA = (
    "series_id bigint, year int, round int, session string, DriverNumber string, Abbreviation string, "
    "TeamId string, GridPosition double, ClassifiedPosition string, Position double, Status string, "
    "Points double, Laps double, Time string"
)


def test_standardize_results(spark):
    rows = [
        (1, 2024, 1, "R", "7", "AAA", "t1", 5.0, "2", 2.0, "Finished", 18.0, 50.0, "0 days 01:30:10.000000"),
        (1, 2024, 1, "R", "8.0", "BBB", "t2", 3.0, "R", 18.0, "Retired", 0.0, 20.0, None),
        (1, 2024, 1, "R", "9", "CCC", "t3", 1.0, "1", 1.0, "Finished", 25.0, 50.0, "0 days 01:30:00.000000"),
        (1, 2024, 1, "R", "9", "CCC", "t3", 1.0, "1", 1.0, "Finished", 25.0, 50.0, "0 days 01:30:00.000000"),
    ]
    df = rs.standardize_results(rs.race_rows(spark.createDataFrame(rows, RESULT_SCHEMA)))
    got = {r["Abbreviation"]: r for r in df.collect()}
    assert len(got) == 3 and df.count() == 3
    assert (got["AAA"]["finish_pos"], got["AAA"]["pos_gain"], got["AAA"]["race_gap_s"]) == (2.0, 3.0, 10.0)
    assert (got["BBB"]["finish_pos"], got["BBB"]["pos_gain"], got["BBB"]["race_gap_s"]) == (None, None, None)
    assert got["BBB"]["driver_number"] == 8
    assert got["CCC"]["race_gap_s"] == 0.0
    labelled = {r["Abbreviation"]: r["is_winner"] for r in rs.derive_label(df).collect()}
    assert labelled == {"AAA": 0, "BBB": 0, "CCC": 1}


LAP_SCHEMA = "series_id bigint, year int, round int, session string, Abbreviation string, LapNumber double, lap_time_s double, deleted boolean, Compound string, Stint double"


def laps_df(spark, rows, session="R"):
    return spark.createDataFrame(
        [(1, 2024, 1, session, d, float(n), t, dl, c, s) for d, n, t, dl, c, s in rows], LAP_SCHEMA
    )


def test_quali_validity(spark):
    rows = [("A", i, t, False, "SOFT", 1.0) for i, t in enumerate([29.999, 30.0, 200.0, 200.001, None], 1)]
    rows.append(("A", 6, 80.0, True, "SOFT", 1.0))
    kept = lp.valid_quali_laps(laps_df(spark, rows, "Q"))
    assert sorted(col_values(kept, "lap_time_s")) == [30.0, 200.0]


def test_race_fences_drop_outlier(spark):
    rows = [("A", i, t, False, "SOFT", 1.0) for i, t in enumerate([80.0, 81.0, 82.0, 83.0, 120.0], 1)]
    kept = lp.valid_race_laps(laps_df(spark, rows))
    r = kept.first()
    assert (r["fence_lo"], r["fence_hi"]) == (78.0, 86.0)
    assert sorted(col_values(kept, "lap_time_s")) == [80.0, 81.0, 82.0, 83.0]


def test_race_fences_count_deleted_laps(spark):
    rows = [("A", i, t, False, "SOFT", 1.0) for i, t in enumerate([80.0, 81.0, 82.0, 90.0], 1)]
    rows += [("A", 5, 100.0, True, "SOFT", 1.0), ("A", 6, 110.0, True, "SOFT", 1.0)]
    kept = lp.valid_race_laps(laps_df(spark, rows))
    r = kept.first()
    assert (r["fence_lo"], r["fence_hi"]) == (56.875, 121.875)
    assert 90.0 in col_values(kept, "lap_time_s")


def test_race_fences_with_few_laps(spark):
    rows = [("A", 1, 39.0, False, "SOFT", 1.0), ("A", 2, 100.0, False, "SOFT", 1.0)]
    assert col_values(lp.valid_race_laps(laps_df(spark, rows)), "lap_time_s") == [100.0]


def test_pace_summary(spark):
    rows = [("A", i, t, False, "SOFT", 1.0) for i, t in enumerate([80.0, 81.0, 82.0, 90.0], 1)]
    rows += [("B", 1, 80.0, False, "SOFT", 1.0)]
    aggs = lf.pace_aggs("race")
    out = laps_df(spark, rows).groupBy(*lp.DK).agg(*[e.alias(n) for n, e in aggs.items()])
    got = {r["Abbreviation"]: r for r in out.collect()}
    a = got["A"]
    assert (a["race_best_lap_s"], a["race_median_pace_s"]) == (80.0, 81.5)
    assert a["race_pace_std_s"] == pytest.approx(4.573474, abs=1e-6)
    assert a["race_p95_s"] == pytest.approx(88.8)
    assert a["race_top3_mean_s"] == pytest.approx(81.0)
    b = got["B"]
    assert (b["race_pace_std_s"], b["race_median_pace_s"], b["race_p95_s"], b["race_top3_mean_s"]) == (0.0, 80.0, 80.0, 80.0)


def test_best_lap_compound(spark):
    rows = [("A", 1, 80.0, False, None, 1.0), ("A", 2, 81.0, False, "SOFT", 1.0)]
    rows += [("B", 1, 80.0, False, None, 1.0), ("B", 2, 80.0, False, "HARD", 1.0), ("B", 3, 81.0, False, "SOFT", 1.0)]
    df = laps_df(spark, rows, "Q").withColumn("IsPersonalBest", F.lit("False"))
    out = lf.quali_feature_family(df, {"q_best_compound": lf.best_lap_compound_agg()})
    assert {r["Abbreviation"]: r["q_best_compound"] for r in out.collect()} == {"A": None, "B": "HARD"}


def test_stints_and_compounds(spark):
    rows = [("A", 1, 80.0, False, None, 1.0), ("A", 2, 80.5, False, "SOFT", 1.0),
            ("A", 3, 81.0, False, "HARD", 3.0), ("A", 4, 80.7, False, None, None)]
    rows += [("B", 1, 80.0, False, None, None), ("B", 2, 80.1, False, None, None), ("B", 3, 80.2, False, None, None)]
    rows += [("C", 1, 80.0, False, "SOFT", 1.0), ("C", 2, 80.1, False, "SOFT", 1.0), ("C", 3, 80.2, False, "UNKNOWN", 1.0)]
    aggs = {}
    aggs.update(lf.stint_aggs())
    aggs.update(lf.first_last_compound_aggs())
    aggs.update(lf.compound_count_aggs())
    got = {r["Abbreviation"]: r for r in lf.race_feature_family(laps_df(spark, rows), aggs).collect()}
    assert (got["A"]["stints"], got["A"]["pit_stop_count"]) == (2, 1)
    assert (got["A"]["first_compound"], got["A"]["last_compound"]) == ("SOFT", "HARD")
    assert (got["B"]["stints"], got["B"]["pit_stop_count"]) == (0, 0)
    assert [got["B"][f"laps_{c}"] for c in lf.STANDARD_COMPOUNDS] == [None] * 5
    assert [got["C"][f"laps_{c}"] for c in lf.STANDARD_COMPOUNDS] == [2, 0, 0, 0, 0]


WX_SCHEMA = ("series_id bigint, year int, round int, session string, Time string, AirTemp double, Humidity double, "
             "Pressure double, Rainfall string, TrackTemp double, WindDirection double, WindSpeed double")


def test_weather_summary(spark):
    rows = [
        (1, 2024, 1, "R", "0 days 00:00:00", None, 50.0, 1000.0, "True", 30.0, 80.0, 1.0),
        (1, 2024, 1, "R", "0 days 00:01:00", None, 52.0, 1001.0, None, 31.0, 100.0, 2.0),
        (1, 2024, 1, "R", "0 days 00:01:00", None, 52.0, 1001.0, None, 31.0, 100.0, 2.0),
        (1, 2024, 1, "Q", "0 days 00:00:00", 20.0, 50.0, 1000.0, "False", 30.0, 350.0, 1.0),
        (1, 2024, 1, "Q", "0 days 00:02:00", 21.0, 50.0, 1000.0, "False", 30.0, 10.0, 1.0),
    ]
    sessions = spark.createDataFrame([(1, 2024, 1, "R"), (1, 2024, 1, "Q"), (1, 2024, 2, "R")],
                                     "series_id bigint, year int, round int, session string")
    out = wx.weather_summary(spark.createDataFrame(rows, WX_SCHEMA), sessions)
    got = {(r["round"], r["session"]): r for r in out.collect()}
    r = got[(1, "R")]
    assert (r["wx_samples"], r["wx_span_s"], r["rain_rate"], r["rain_any"]) == (2, 60.0, 0.5, True)
    assert (r["air_temp_std"], r["air_temp_mean"], r["air_temp_min"]) == (0.0, None, None)
    assert r["wind_dir_deg_mean"] == pytest.approx(90.0)
    q = got[(1, "Q")]
    assert q["wind_dir_x_mean"] == pytest.approx(0.984808, abs=1e-6)
    assert q["wind_dir_y_mean"] == pytest.approx(0.0, abs=1e-9)
    assert min(q["wind_dir_deg_mean"], 360.0 - q["wind_dir_deg_mean"]) == pytest.approx(0.0, abs=1e-6)
    empty = got[(2, "R")]
    assert all(empty[c] is None for c in wx.SUMMARY_COLUMNS)


def test_group_median_fill(spark):
    rows = [("A", 80.0), ("A", None), ("A", 84.0), ("B", None), ("C", 100.0), (None, None)]
    df = spark.createDataFrame([(1, 2024, 1, "R", d, x) for d, x in rows],
                               "series_id bigint, year int, round int, session string, car string, x double")
    got = sorted((r["car"] or "", r["x"]) for r in fill_group_median(df, ["x"], ["car"]).collect())
    assert got == [("", 84.0), ("A", 80.0), ("A", 82.0), ("A", 84.0), ("B", 84.0), ("C", 100.0)]


def scored_df(spark, rows):
    return spark.createDataFrame(rows, "model string, run_id bigint, series_id bigint, event_code string, driver_number int, y_true int, proba double")


def test_classification_metrics(spark):
    s = scored_df(spark, [("m", 1, 1, "e", i, y, p) for i, (y, p) in enumerate([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)])])
    t = mt.threshold_metrics(s).first()
    assert (t["accuracy"], t["precision"], t["recall"]) == (0.75, 1.0, 0.5)
    assert t["f1"] == pytest.approx(2 / 3)
    c = mt.curve_metrics(s).first()
    assert c["roc_auc"] == pytest.approx(0.75)
    assert c["pr_auc"] == pytest.approx(0.833333, abs=1e-6)
    p = mt.probability_losses(s).first()
    assert p["log_loss"] == pytest.approx(0.472288, abs=1e-6)
    assert p["brier"] == pytest.approx(0.158125)
    cells = {(r["actual"], r["predicted"]): r["count"] for r in mt.confusion_matrix(s).collect()}
    assert cells == {(0, 0): 2, (0, 1): 0, (1, 0): 1, (1, 1): 1}


def test_auc_ties_count_half(spark):
    s = scored_df(spark, [("m", 1, 1, "e", 1, 1, 0.5), ("m", 1, 1, "e", 2, 0, 0.5), ("m", 1, 1, "e", 3, 0, 0.2)])
    assert mt.curve_metrics(s).first()["roc_auc"] == pytest.approx(0.75)


def test_one_class_curves_are_null(spark):
    s = scored_df(spark, [("m", 1, 1, "e", 1, 0, 0.5), ("m", 1, 1, "e", 2, 0, 0.2)])
    r = mt.curve_metrics(s).first()
    assert (r["roc_auc"], r["pr_auc"]) == (None, None)


def test_topk_hit_rate(spark):
    rows = [("m", 1, 1, "e1", 1, 1, 0.9), ("m", 1, 1, "e1", 2, 0, 0.5), ("m", 1, 1, "e1", 3, 0, 0.1)]
    rows += [("m", 1, 1, "e2", 1, 0, 0.9), ("m", 1, 1, "e2", 2, 0, 0.5), ("m", 1, 1, "e2", 3, 1, 0.1)]
    rows += [("m", 1, 1, "e3", 1, 0, 0.9), ("m", 1, 1, "e3", 2, 0, 0.5)]
    r = mt.topk_hit_rate(scored_df(spark, rows), ["run_id", "series_id", "event_code"]).first()
    assert (r["n_races"], r["race_top1"], r["race_top3"]) == (2, 0.5, 1.0)


def test_split_sizes_and_stability(spark):
    assert pp.split_sizes(30) == (20, 5, 5)
    events = spark.createDataFrame([(1, f"2024_{i}") for i in range(1, 31)], "series_id bigint, event_code string")
    split = {r["event_code"]: r["split"] for r in pp.split_events(events, ["series_id", "event_code"]).collect()}
    counts = {k: list(split.values()).count(k) for k in ("train", "val", "test")}
    assert counts == {"train": 20, "val": 5, "test": 5}
    again = {r["event_code"]: r["split"] for r in pp.split_events(events.union(events), ["series_id", "event_code"]).collect()}
    assert again == split


def test_global_numbering_by_hash(spark):
    df = spark.range(5000).select(F.md5(F.col("id").cast("string")).alias("h"))
    out = number_by_hash(df, "h")
    rows = sorted((r["h"], r["position"]) for r in out.collect())
    assert [p for _, p in rows] == list(range(1, 5001))


def test_exact_medians(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, "x"), (10.0, None), (None, None)], "a double, b string")
    assert pp.exact_medians(df.select("a"), ["a"]) == {"a": 2.5}
    big = spark.range(100_001).select((F.col("id") * 3 % 100_003).cast("double").alias("v"))
    values = sorted(r[0] for r in big.collect())
    assert pp.exact_medians(big, ["v"], accuracy=100)["v"] == values[50_000]


def test_modes_and_categories(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,)], "c string")
    modes = {r["column"]: r["fill_value"] for r in pp.categorical_modes(df, ["c"]).collect()}
    assert modes == {"c": "a"}
    cats = [(r["category"], r["slot"]) for r in pp.category_lists(df, ["c"], modes).orderBy("slot").collect()]
    assert cats == [("a", 0), ("b", 1)]


def test_class_weights_need_both_classes(spark):
    from pitwall.plans.training import class_weights

    one_pos = spark.createDataFrame([(1,)] + [(0,)] * 19, "is_winner int")
    w = class_weights(one_pos)
    assert (w["pos_weight"], w["weight_pos"]) == (19.0, 10.0)
    assert w["weight_neg"] == pytest.approx(0.526316, abs=1e-6)
    with pytest.raises(ValueError):
        class_weights(spark.createDataFrame([(0,)] * 3, "is_winner int"))


def test_leakage_guard_keeps_event_columns(spark):
    df = spark.createDataFrame([(1, 2024, 1, 1.0)], "series_id bigint, year int, round int, finish_pos double")
    assert rs.drop_leakage(df).columns == ["series_id", "year", "round"]
    with pytest.raises(ValueError):
        rs.drop_leakage(df, guard=("round",))


def test_no_python_evaluation_in_feature_plan(spark, data_root):
    import os

    from pitwall.plans.features import feature_table

    plan = feature_table(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert not math.isnan(0.0)


def test_score_plans_stay_in_the_jvm(spark, data_root):
    import os

    from pitwall.plans import scoring

    data = os.path.join(data_root, "sf0.001")
    for job in (scoring.roc_auc, scoring.topk_hit_rate, scoring.ensemble_rrf, scoring.threshold_metrics):
        plan = job(spark, data)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "CartesianProduct" not in plan
