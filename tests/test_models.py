"""Model invariants: probabilities in range, stored models score alike, test rows never change a fit.

These tests exercise the training mechanics with a small catalog built here
(few trees and rounds, made up for the test) so they run in minutes; the
configured catalog presets are what the registered model queries train.
"""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from pitwall.operators import calibration as cal
from pitwall.operators import metrics as mt
from pitwall.plans import importance
from pitwall.plans import training as tr
from pitwall.sources.stores import new_attempt, publish, published
from pitwall.sources.tables import read_table

CATALOG = [
    ("logistic_regression", "logistic_regression", True, None, [("C", "1.0"), ("max_iter", "200")]),
    ("random_forest", "random_forest", True, "sigmoid", [("n_estimators", "20"), ("max_depth", None), ("min_samples_leaf", "1")]),
    ("xgboost", "boosted_trees", True, "isotonic",
     [("n_estimators", "5"), ("learning_rate", "0.1"), ("max_depth", "3"), ("subsample", "0.8"), ("colsample_bytree", "0.8")]),
    ("catboost", "boosted_trees", False, None, [("n_estimators", "5")]),
]
CATALOG_SCHEMA = "model string, family string, enabled boolean, calibration string, params array<struct<name:string,value:string>>"


@pytest.fixture(scope="module")
def table(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    laps, results, weather = (read_table(spark, data, t) for t in ("lap_times", "session_results", "weather_samples"))
    return tr.training_table(laps, results, weather).checkpoint(eager=True)


def new_root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def run(spark, table):
    return tr.train_models_to(spark, table, spark.createDataFrame(CATALOG, CATALOG_SCHEMA), new_root())


def by_entrant(scores):
    return {(x["model"], x["series_id"], x["event_code"], x["driver_number"]): x["proba"] for x in scores.collect()}


def test_metrics_in_range(spark, run):
    rows = mt.all_metrics(tr.stored_scores(spark, run, "val"), tr.EVENT_RACE).collect()
    assert sorted(r["model"] for r in rows) == ["logistic_regression", "random_forest", "xgboost"]
    for r in rows:
        for c in ("accuracy", "precision", "recall", "f1", "race_top1", "race_top3"):
            assert 0.0 <= r[c] <= 1.0
        assert r["race_top3"] >= r["race_top1"]
        assert r["log_loss"] >= 0.0 and 0.0 <= r["brier"] <= 1.0
    assert sorted(r["rank"] for r in rows) == [1, 2, 3]


def test_stored_scores_equal_scoring_with_reloaded_models(spark, run):
    test = tr.stored_split(spark, run, "test")
    stored, again = by_entrant(tr.stored_scores(spark, run, "test")), by_entrant(tr.score_with_models(spark, run, test))
    assert len(stored) == 3 * test.count() and stored.keys() == again.keys()
    assert all(0 <= stored[k] <= 1 and again[k] == pytest.approx(stored[k], abs=1e-9) for k in stored)
    auc = {x["model"]: x["roc_auc"] for x in mt.curve_metrics(tr.stored_scores(spark, run, "test")).collect()}
    assert auc["logistic_regression"] > 0.5


def test_fits_do_not_depend_on_shuffle_partitions(spark, run):
    """Sampled rows must be the same however the session deals out shuffles."""
    prep, weights = tr.load_preprocessing(spark, run)
    entries = {e["model"]: e for e in tr.catalog_rows(spark.createDataFrame(CATALOG, CATALOG_SCHEMA))}
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            train = tr.stored_split(spark, run, "train").repartition(int(n))
            for name in ("random_forest", "xgboost"):
                model = tr.fit_model(entries[name], train, prep, weights)
                found.append(by_entrant(tr.score_rows(model, name, tr.stored_split(spark, run, "test"))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[2] and found[1] == found[3]


def test_test_rows_never_change_the_fit(spark, table, run):
    garbled = tr.split_table(table).withColumn(
        "grid_pos", F.when(F.col("split") == "test", F.lit(99.0)).otherwise(F.col("grid_pos"))
    ).drop("split")
    other = tr.train_models_to(spark, garbled, spark.createDataFrame([CATALOG[0]], CATALOG_SCHEMA), new_root())
    assert tr.load_preprocessing(spark, other)[0].medians == tr.load_preprocessing(spark, run)[0].medians
    only = ["logistic_regression"]
    a, b = (by_entrant(tr.stored_scores(spark, r, "val", only)) for r in (run, other))
    assert a.keys() == b.keys() and all(a[k] == pytest.approx(b[k], abs=1e-9) for k in a)


def test_a_run_fits_only_what_it_lacks(spark, table, run, monkeypatch):
    root, catalog = new_root(), spark.createDataFrame(CATALOG, CATALOG_SCHEMA)
    first = tr.train_models_to(spark, table, catalog, root, only=["logistic_regression"])
    assert list(tr.model_paths(spark, first)) == ["logistic_regression"]
    fitted, fit = [], tr.fit_model
    monkeypatch.setattr(tr, "fit_model", lambda entry, *rest: fitted.append(entry["model"]) or fit(entry, *rest))
    both = tr.train_models_to(spark, table, catalog, root, only=["logistic_regression", "xgboost"])
    assert fitted == ["xgboost"]
    assert tr.model_paths(spark, both)["logistic_regression"] == tr.model_paths(spark, first)["logistic_regression"]


def test_an_unfinished_attempt_is_not_read(spark, run):
    folder = new_root()
    attempts = [new_attempt(folder) for _ in range(2)]
    for a in attempts:
        spark.range(1).write.parquet(os.path.join(a, "data"))
    assert published(spark, folder) is None
    publish(spark, attempts[1])
    first = published(spark, folder)
    publish(spark, attempts[0])
    assert first.endswith(os.path.basename(attempts[1])) and published(spark, folder) is not None


def test_model_selection(spark, run):
    assert list(tr.load_models(spark, run)) == ["logistic_regression", "random_forest", "xgboost"]
    assert list(tr.load_models(spark, run, ["xgboost"])) == ["xgboost"]
    with pytest.raises(FileNotFoundError):
        tr.load_models(spark, tr.TrainedRun(new_root(), run.base))


@pytest.mark.parametrize("bad", [("mystery", "boosted_trees", None), ("xgboost", "neural_net", None), ("xgboost", "boosted_trees", "beta")])
def test_unknown_catalog_entries_fail_before_any_fit(spark, table, bad, monkeypatch):
    monkeypatch.setattr(tr, "fit_model", lambda *_: pytest.fail("a model was fitted"))
    rows = [CATALOG[0], (bad[0], bad[1], True, bad[2], [("n_estimators", "3")])]
    with pytest.raises(ValueError):
        tr.train_models_to(spark, table, spark.createDataFrame(rows, CATALOG_SCHEMA), new_root())


def test_a_replaced_input_file_starts_a_new_run(spark, data_root):
    source, folder = os.path.join(data_root, "sf0.001"), new_root()
    for name in ("lap_times", "session_results", "weather_samples", "model_catalog"):
        shutil.copyfile(os.path.join(source, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    before = tr.run_fingerprint(spark, folder)
    assert tr.run_fingerprint(spark, folder) == before
    os.utime(os.path.join(folder, "lap_times.parquet"), (1, 1))
    assert tr.run_fingerprint(spark, folder) != before


def test_platt_lowers_log_loss_on_skewed_scores(spark):
    # Made-up scores that are systematically too high for the observed win rate.
    rows = [("m", 1, 1, "e", i, 1 if i % 10 == 0 else 0, 0.6 + (0.3 if i % 10 == 0 else 0.0) + (i % 7) * 0.01)
            for i in range(200)]
    s = spark.createDataFrame(rows, "model string, run_id bigint, series_id bigint, event_code string, driver_number int, y_true int, proba double")
    params = cal.fit_platt(s)
    assert params["m"][1] < 0
    before = mt.probability_losses(s).first()["log_loss"]
    after = mt.probability_losses(cal.apply_platt(s, params)).first()["log_loss"]
    assert after < before


def test_isotonic_is_monotone(spark):
    rows = [("m", i, 1 if i % 3 == 0 and i > 30 else 0, i / 100.0) for i in range(100)]
    s = spark.createDataFrame(rows, "model string, driver_number int, y_true int, proba double")
    fitted = [r["calibrated"] for r in cal.fit_isotonic(s, ["m"]).orderBy("proba").collect()]
    assert all(0.0 <= x <= 1.0 for x in fitted)
    assert all(a <= b + 1e-12 for a, b in zip(fitted, fitted[1:]))


def test_shuffling_deals_out_every_value_once_and_changes_one_column(spark):
    rows = spark.range(50).select(F.col("id").alias("a"), F.when(F.col("id") > 5, -F.col("id")).alias("b"), F.lit("x").alias("c"))
    dealt = importance.with_donors(rows, ["a", "b"], repeats=2).checkpoint(eager=True)
    found = importance.shuffled_copies(dealt, ["a", "b"]).toPandas()
    assert len(found) == 50 * 2 * 2
    own = sorted(rows.toPandas()["a"])
    orders = set()
    for _, copy in found.groupby(["repeat", "shuffled"]):
        assert sorted(copy["a"]) == own and copy["b"].isna().sum() == 6
        orders.add(tuple(copy.sort_values("b")["a"]))
    assert len(orders) > 2
    again = importance.with_donors(rows.repartition(7), ["a", "b"], repeats=2)
    assert dealt.exceptAll(again).isEmpty()


def test_importances_rise_from_the_stored_loss_and_unused_features_have_none(spark, run):
    prep, _ = tr.load_preprocessing(spark, run)
    used = {source for _, _, source in prep.layout()}
    losses = {r["model"]: r["log_loss"] for r in mt.probability_losses(tr.stored_scores(spark, run, "test")).collect()}
    test = tr.stored_split(spark, run, "test")
    constant = [c for c in used if test.select(c).distinct().count() == 1]
    for name in ("logistic_regression", "xgboost"):
        rows = spark.read.parquet(importance.model_importance(spark, run, name)).orderBy("rank").collect()
        assert sorted(r["column"] for r in rows) == sorted(prep.roles.categorical + prep.roles.numeric)
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert all(r["log_loss"] == pytest.approx(losses[name]) for r in rows)
        assert all(abs(r["importance"]) < 1e-9 for r in rows if r["column"] not in used or r["column"] in constant)
        assert rows[0]["importance"] > 0
