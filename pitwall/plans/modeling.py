"""Jobs over a folder of raw tables for the training table, its statistics and the models.

Statistics jobs (roles, split, weights, medians, modes, categories, scales,
constant features, layout) need no model fit.  Model jobs share one stored
training run per data folder and session (see ``training.trained_run``).
"""

from __future__ import annotations

import hashlib
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators import ensemble as ens
from pitwall.operators import metrics as mt
from pitwall.operators import preprocess as pp
from pitwall.operators import quali_sheet as qs
from pitwall.operators import scores as sc
from pitwall.plans import training as tr
from pitwall.operators.models import MODEL_FAMILIES
from pitwall.sources.stores import file_identity, new_attempt, publish, published
from pitwall.sources.stores import write_reports as write_report_tables
from pitwall.sources.tables import read_table

PREDICTION_ENTRANT = ["series_id", "event_code", "driver_number"]
PREDICTION_RACE = ["series_id", "event_code"]


def labelled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.training_table(
        read_table(spark, data_dir, "lap_times"),
        read_table(spark, data_dir, "session_results"),
        read_table(spark, data_dir, "weather_samples"),
    )


def _train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    split = tr.split_table(labelled_table(spark, data_dir))
    return split.where(F.col("split") == "train")


def _prep(spark: SparkSession, data_dir: str) -> tr.Preprocessing:
    return tr.fit_preprocessing(_train_rows(spark, data_dir).checkpoint(eager=True))


def infer_feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical and numeric feature columns with their position in each role."""
    roles = pp.infer_feature_roles(labelled_table(spark, data_dir), exclude=(tr.TARGET, tr.GROUP))
    return roles.table(spark)


def grouped_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validation or test for every event of the feature table."""
    return pp.split_events(labelled_table(spark, data_dir), tr.SPLIT_KEY)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts and weights of the training split."""
    w = tr.class_weights(_train_rows(spark, data_dir))
    cols = ["n_train", "n_pos", "n_neg", "pos_weight", "weight_pos", "weight_neg"]
    schema = "n_train bigint, n_pos bigint, n_neg bigint, pos_weight double, weight_pos double, weight_neg double"
    return spark.createDataFrame([tuple(w[c] for c in cols)], schema)


def impute_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training median of each numeric feature that has a value."""
    train = _train_rows(spark, data_dir).checkpoint(eager=True)
    roles = pp.infer_feature_roles(train, exclude=(tr.TARGET, tr.GROUP, "split"))
    medians = pp.exact_medians(pp.numeric_view(train, roles), roles.numeric)
    return spark.createDataFrame(
        [(c, float(medians[c])) for c in roles.numeric if c in medians], "column string, fill_value double")


def impute_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mode of each categorical feature that has a value."""
    train = _train_rows(spark, data_dir)
    roles = pp.infer_feature_roles(train, exclude=(tr.TARGET, tr.GROUP, "split"))
    return pp.categorical_modes(pp.numeric_view(train, roles), roles.categorical)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training category list and slot of each categorical feature."""
    p = _prep(spark, data_dir)
    rows = [(c, v, i) for c in p.categorical for i, v in enumerate(p.categories[c])]
    return spark.createDataFrame(rows, "column string, category string, slot int")


def standardize_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean and scale of each kept numeric feature."""
    p = _prep(spark, data_dir)
    return spark.createDataFrame([(c, *map(float, p.scales[c])) for c in p.numeric], "column string, mean double, scale double")


def drop_constant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded features that are constant on the training split."""
    return spark.createDataFrame(list(_prep(spark, data_dir).constants), "feature string, kind string")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each encoded feature in the model's feature vector."""
    return spark.createDataFrame(_prep(spark, data_dir).layout(), "position int, feature string, source_column string")


def _test_scores(spark: SparkSession, data_dir: str, names: list[str] | None, score: str) -> DataFrame:
    return tr.stored_scores(spark, tr.trained_run(spark, data_dir, names), "test", names, score)


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by the class-weighted L2 logistic regression."""
    return _test_scores(spark, data_dir, ["logistic_regression"], "raw")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by the class-balanced random forest."""
    return _test_scores(spark, data_dir, ["random_forest"], "raw")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by each boosted-tree preset of the catalog."""
    return _test_scores(spark, data_dir, [m for m, f in MODEL_FAMILIES.items() if f == "boosted_trees"], "raw")


def score_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by every stored model, calibrated where the catalog says so."""
    return _test_scores(spark, data_dir, None, "proba")


def _measured(spark: SparkSession, run: tr.TrainedRun, split: str) -> str:
    """The folder with a split's scores measured: metrics, leaderboard, curve points and confusion counts."""
    folder = run.path("measured", split)
    if not published(spark, folder):
        out = new_attempt(folder)
        scores = tr.stored_scores(spark, run, split)
        scores.write.partitionBy("model").parquet(os.path.join(out, "predictions"))
        mt.roc_points(scores).write.parquet(os.path.join(out, "roc_points"))
        mt.confusion_matrix(scores).write.parquet(os.path.join(out, "confusion"))
        mt.all_metrics(scores, tr.EVENT_RACE).write.parquet(os.path.join(out, "metrics"))
        metrics = spark.read.parquet(os.path.join(out, "metrics"))
        metrics.select("model", "race_top1", "roc_auc", "rank").write.parquet(os.path.join(out, "leaderboard"))
        publish(spark, out)
    return published(spark, folder)


def train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation metrics and leaderboard rank of every trained model; stores them with the models' parameters."""
    run = tr.trained_run(spark, data_dir)
    metrics = spark.read.parquet(os.path.join(_measured(spark, run, "val"), "metrics"))
    return metrics.select("model", *mt.METRIC_COLUMNS, "rank")


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics and leaderboard rank of every stored model; stores predictions, curves and counts."""
    run = tr.trained_run(spark, data_dir)
    metrics = spark.read.parquet(os.path.join(_measured(spark, run, "test"), "metrics"))
    return metrics.select("model", *mt.METRIC_COLUMNS, "rank")


def stored_ensemble_weights(spark: SparkSession, run: tr.TrainedRun, catalog: DataFrame) -> DataFrame:
    """Weights from the stored validation top-1 hit rates of the enabled models.

    A model without a validation race that has a winner gets no hit rate, so its
    raw weight is 1.0.
    """
    val = tr.stored_scores(spark, run, "val")
    hits = mt.topk_hit_rate(val, tr.EVENT_RACE).where(F.col("n_races") > 0).select("model", "race_top1")
    return ens.ensemble_weights(catalog.where(F.col("enabled")), hits)


def _sheet_scores(spark: SparkSession, data_dir: str, run: tr.TrainedRun, names: list[str]) -> tuple[DataFrame, DataFrame]:
    """Who stands on each qualifying sheet, and the models' stored scores of them."""
    sheet = qs.normalize_quali_sheet(read_table(spark, data_dir, "quali_sheets"))
    folder = run.path("sheet_scores", _inputs(spark, data_dir, "quali_sheets"), "-".join(sorted(names)))
    if not published(spark, folder):
        prep, _ = tr.load_preprocessing(spark, run)
        aligned = qs.align_to_schema(sheet, prep.roles.categorical, prep.roles.numeric, carry=["event_code"])
        rows = aligned.withColumn("driver_number", F.col("driver_number").cast("int"))
        out = new_attempt(folder)
        tr.score_with_models(spark, run, rows, names).write.parquet(os.path.join(out, "scores"))
        publish(spark, out)
    ident = sheet.select("series_id", "event_code", "driver", "team", "grid_pos", "driver_number", "Abbreviation")
    return ident, spark.read.parquet(os.path.join(published(spark, folder), "scores"))


def _inputs(spark: SparkSession, data_dir: str, table: str) -> str:
    files = sorted(file_identity(spark, x) for x in read_table(spark, data_dir, table, check=False).inputFiles())
    return hashlib.sha256("\n".join(files).encode()).hexdigest()[:16]


def _fused(ident: DataFrame, scores: DataFrame, weights: DataFrame, mode: str, names: list[str]) -> DataFrame:
    """Sheet rows with one probability column per model, the fused score and its rank in the event."""
    wide = scores.groupBy(*PREDICTION_ENTRANT).agg(
        *[F.max(F.when(F.col("model") == m, F.col("proba"))).alias(f"proba_{m}") for m in names])
    order = Window.partitionBy(*PREDICTION_RACE).orderBy(F.col("proba_ensemble").desc(), F.col("driver_number").asc())
    return (
        ident.join(wide, PREDICTION_ENTRANT, "left")
        .join(ens.fuse(scores, weights, mode, PREDICTION_ENTRANT), PREDICTION_ENTRANT, "left")
        .withColumn("rank_ensemble", F.row_number().over(order).cast("int"))
        .select(*ident.columns, *[f"proba_{m}" for m in names], "proba_ensemble", "rank_ensemble")
    )


def _store_predictions(out: DataFrame, target: str) -> DataFrame:
    """Store predictions and top picks; partitions are series, as one folder per event would be too many."""
    spark = out.sparkSession
    out.write.partitionBy("series_id").parquet(os.path.join(target, "by_event"))
    stored = spark.read.schema(out.schema).parquet(os.path.join(target, "by_event")).select(*out.columns)
    stored.where(F.col("rank_ensemble") <= 3).write.parquet(os.path.join(target, "top3_ensemble"))
    return stored


def _predictions(spark: SparkSession, data_dir: str, run: tr.TrainedRun) -> tuple[DataFrame, str]:
    catalog = read_table(spark, data_dir, "model_catalog")
    enabled = {r["model"] for r in catalog.where("enabled").select("model").collect()}
    names = [m for m in MODEL_FAMILIES if m in enabled]
    ident, scores = _sheet_scores(spark, data_dir, run, names)
    weights = stored_ensemble_weights(spark, run, catalog)
    target = new_attempt(run.path("predictions"))
    stored = _store_predictions(_fused(ident, scores, weights, "rank_rrf", names), target)
    sc.top_k_picks(scores, 3, PREDICTION_RACE).write.parquet(os.path.join(target, "top3_by_model"))
    return stored, target


def predict_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every qualifying sheet with all stored models, fuse and rank; store predictions and picks."""
    return _predictions(spark, data_dir, tr.trained_run(spark, data_dir))[0]


def predict_with_settings(spark: SparkSession, data_dir: str, models: tuple[str, ...] = ("catboost", "xgboost"),
                          modes: tuple[str, ...] = ("mean", "weighted", "rank_rrf"), k: int = 3) -> DataFrame:
    """The best k entrants of every sheet by chosen models, once per fusion mode; names ignore case."""
    names = sorted(m.lower() for m in models)
    run = tr.trained_run(spark, data_dir, names)
    if missing := set(names) - set(tr.model_paths(spark, run, names)):
        raise FileNotFoundError(f"no stored model {', '.join(sorted(missing))}")
    ident, scores = _sheet_scores(spark, data_dir, run, names)
    catalog = read_table(spark, data_dir, "model_catalog").where(F.col("model").isin(names))
    weights = stored_ensemble_weights(spark, run, catalog)
    target = new_attempt(run.path("predictions"))
    weights.write.parquet(os.path.join(target, "weights"))
    parts = []
    for mode in (m.lower() for m in modes):
        stored = _store_predictions(_fused(ident, scores, weights, mode, names), os.path.join(target, mode))
        parts.append(stored.where(F.col("rank_ensemble") <= k).select(
            F.lit(mode).alias("mode"), "series_id", "event_code", F.col("rank_ensemble").alias("pick"), "driver", "team",
            "grid_pos", "driver_number", "Abbreviation", *[f"proba_{m}" for m in names], "proba_ensemble"))
    return reduce(DataFrame.unionByName, parts)


def model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored models in name order, each loaded back, with its stage count."""
    run = tr.trained_run(spark, data_dir)
    paths = tr.model_paths(spark, run)
    rows = [(n, paths[n], len(m.stages)) for n, m in tr.load_models(spark, run).items()]
    return spark.createDataFrame(rows, "model string, path string, stages int")


def write_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write predictions, metrics with parameters, leaderboards, top-k picks and weights; list them."""
    run = tr.trained_run(spark, data_dir)
    catalog = read_table(spark, data_dir, "model_catalog")
    val, test = _measured(spark, run, "val"), _measured(spark, run, "test")
    predictions, target = _predictions(spark, data_dir, run)
    stored = spark.read.parquet
    reports = {
        "val_metrics": stored(os.path.join(val, "metrics")).join(catalog.select("model", "family", "params"), "model", "left"),
        "val_leaderboard": stored(os.path.join(val, "leaderboard")),
        "test_metrics": stored(os.path.join(test, "metrics")),
        "test_leaderboard": stored(os.path.join(test, "leaderboard")),
        "predictions": predictions,
        "top3_ensemble": stored(os.path.join(target, "top3_ensemble")),
        "top3_by_model": stored(os.path.join(target, "top3_by_model")),
        "ensemble_weights": stored_ensemble_weights(spark, run, catalog),
    }
    return write_report_tables(spark, reports, new_attempt(run.path("reports")))
