"""Jobs over logged model scores: ranks, picks, metrics, ensembles and calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import calibration as cal
from pitwall.operators import ensemble as ens
from pitwall.operators import metrics as mt
from pitwall.operators import scores as sc
from pitwall.operators.preprocess import split_events
from pitwall.sources.tables import read_table

SPLIT_KEY = ["series_id", "event_code"]


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored set: latest write per model and entrant, valid scores, with outcomes."""
    return sc.scored_set(read_table(spark, data_dir, "prediction_log"), read_table(spark, data_dir, "session_results"))


def enabled_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_catalog").where(F.col("enabled"))


def validation_rows(s: DataFrame) -> DataFrame:
    """Scored rows of events the grouped split puts in validation."""
    splits = split_events(s.select(*SPLIT_KEY), SPLIT_KEY)
    return s.join(splits.where(F.col("split") == "val").select(*SPLIT_KEY), SPLIT_KEY, "left_semi")


def threshold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    out = mt.threshold_predictions(scored(spark, data_dir))
    return out.select(*sc.SCORE_KEY, "y_true", "proba", "y_pred")


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.threshold_metrics(scored(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.curve_metrics(scored(spark, data_dir)).select("model", "roc_auc")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.curve_metrics(scored(spark, data_dir)).select("model", "pr_auc")


def probability_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.probability_losses(scored(spark, data_dir))


def topk_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.topk_hit_rate(scored(spark, data_dir), sc.RACE)


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.roc_points(scored(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.confusion_matrix(scored(spark, data_dir))


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    s = scored(spark, data_dir)
    board = mt.topk_hit_rate(s, sc.RACE).select("model", "race_top1").join(
        mt.curve_metrics(s).select("model", "roc_auc"), "model", "full"
    )
    return mt.leaderboard(board).select("model", "race_top1", "roc_auc", "position")


def model_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.model_ranks(scored(spark, data_dir)).select(*sc.SCORE_KEY, "proba", "rank")


def score_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.score_ranks(scored(spark, data_dir)).select(*sc.SCORE_KEY, "proba", "rank_proba")


def minmax_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.minmax_scores(scored(spark, data_dir)).select(*sc.SCORE_KEY, "proba", "scaled")


def top_k_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    picks = sc.top_k_picks(scored(spark, data_dir), 3)
    return picks.select("model", *sc.RACE, "pick", "driver_number", "proba", "y_true")


def ensemble_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights from each enabled model's top-1 hit rate on validation events."""
    val = validation_rows(scored(spark, data_dir))
    hits = mt.topk_hit_rate(val, sc.RACE).where(F.col("n_races") > 0).select("model", "race_top1")
    return ens.ensemble_weights(enabled_models(spark, data_dir), hits)


def ensemble_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return ens.ensemble_mean(scored(spark, data_dir))


def ensemble_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    return ens.ensemble_weighted(scored(spark, data_dir), ensemble_weights(spark, data_dir))


def ensemble_rrf(spark: SparkSession, data_dir: str) -> DataFrame:
    return ens.ensemble_rrf(scored(spark, data_dir), ensemble_weights(spark, data_dir))


def calibrate_sigmoid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platt parameters per sigmoid-calibrated model, fitted on validation events."""
    wanted = [r["model"] for r in read_table(spark, data_dir, "model_catalog").where(F.col("calibration") == "sigmoid").select("model").collect()]
    val = validation_rows(scored(spark, data_dir)).where(F.col("model").isin(wanted))
    params = cal.fit_platt(val)
    rows = [(m, n, a, b) for m, (n, a, b) in sorted(params.items())]
    return spark.createDataFrame(rows, "model string, n_val bigint, a double, b double")


def calibrate_isotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isotonic calibration map per model, fitted on validation events."""
    val = validation_rows(scored(spark, data_dir))
    models = sorted(r["model"] for r in val.select("model").distinct().collect())
    return cal.fit_isotonic(val, models)
