"""Training, evaluation and prediction: from the feature table to stored models and ranked picks.

The training table is the event feature table with an ``is_winner`` label and
the outcome columns removed.  Whole events are split into train, validation and
test; preprocessing statistics come from training rows only and are baked into
stock pipeline stages (``SQLTransformer``, ``StringIndexerModel``,
``OneHotEncoderModel``, ``VectorAssembler``, ``VectorSlicer``), so a stored
``PipelineModel`` reloads anywhere.  Each catalog model is one distributed MLlib
fit over the checkpointed training split.
"""

from __future__ import annotations

import hashlib
import json
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import boosting
from pitwall.operators import calibration as cal
from pitwall.operators import metrics as mt
from pitwall.operators import preprocess as pp
from pitwall.operators import results as rs
from pitwall.operators import scores as sc
from pitwall.operators.models import MODEL_FAMILIES, boosting_settings, build_estimator, fit_forest
from pitwall.plans.features import build_feature_table
from pitwall.session import store_root
from pitwall.sources.stores import file_identity, new_attempt, path_exists, publish, published
from pitwall.sources.tables import read_table

TARGET = "is_winner"
GROUP = "event_code"
SPLIT_KEY = ["series_id", "event_code"]
ID_COLUMNS = ["series_id", "event_code", "Abbreviation", "driver_number"]
EVENT_RACE = ["series_id", "event_code"]

# Training rows per partition of a fit.
FIT_ROWS_PER_PARTITION = 100_000
# The same for boosted trees, whose partitions wait a second for each other whenever they exchange sums.
BOOSTING_ROWS_PER_PARTITION = 250_000


def training_table(laps: DataFrame, results: DataFrame, weather: DataFrame) -> DataFrame:
    """Feature table rows labelled ``is_winner`` with the outcome columns dropped."""
    ft = build_feature_table(laps, results, weather)
    return rs.drop_leakage(rs.derive_label(ft, TARGET))


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"CAST({float(v)!r} AS DOUBLE)"


@dataclass
class Preprocessing:
    """Train-only statistics of the feature matrix."""

    roles: pp.FeatureRoles
    medians: dict[str, float]
    modes: dict[str, tuple[str, int]]
    categories: dict[str, list[str]]
    scales: dict[str, tuple[float, float]]
    constants: list[tuple[str, str]]

    @property
    def numeric(self) -> list[str]:
        return [c for c in self.roles.numeric if c in self.medians]

    @property
    def categorical(self) -> list[str]:
        return [c for c in self.roles.categorical if self.categories.get(c)]

    def encoded(self) -> list[tuple[str, str, str]]:
        """Every encoded feature as (name, kind, source column), indicators first."""
        out = [(f"{c}={v}", "indicator", c) for c in self.categorical for v in self.categories[c]]
        return out + [(c, "numeric", c) for c in self.numeric]

    def layout(self) -> list[tuple[int, str, str]]:
        """(position, feature, source column) of the features kept after dropping constants."""
        dropped = {f for f, _ in self.constants}
        kept = [(f, src) for f, _, src in self.encoded() if f not in dropped]
        return [(i, f, src) for i, (f, src) in enumerate(kept)]

    def to_json(self) -> str:
        return json.dumps(
            {
                "categorical": self.roles.categorical, "numeric": self.roles.numeric,
                "booleans": self.roles.booleans, "medians": self.medians, "modes": self.modes,
                "categories": self.categories, "scales": self.scales, "constants": self.constants,
            }
        )

    @staticmethod
    def from_json(text: str) -> "Preprocessing":
        d = json.loads(text)
        return Preprocessing(
            pp.FeatureRoles(d["categorical"], d["numeric"], d["booleans"]), d["medians"],
            {k: tuple(v) for k, v in d["modes"].items()}, d["categories"],
            {k: tuple(v) for k, v in d["scales"].items()}, [tuple(x) for x in d["constants"]],
        )


def split_table(table: DataFrame) -> DataFrame:
    """The training table with each row's event split."""
    return table.join(pp.split_events(table, SPLIT_KEY), SPLIT_KEY)


def fit_preprocessing(train: DataFrame) -> Preprocessing:
    """Medians, modes, category lists, scales and constant features from training rows."""
    roles = pp.infer_feature_roles(train, exclude=(TARGET, GROUP, "split"))
    view = pp.numeric_view(train, roles)
    medians = pp.exact_medians(view, roles.numeric)
    modes = {r["column"]: (r["fill_value"], r["freq"]) for r in pp.categorical_modes(view, roles.categorical).collect()}
    fill = {c: v for c, (v, _) in modes.items()}
    cats: dict[str, list[str]] = {c: [] for c in roles.categorical}
    for r in pp.category_lists(view, roles.categorical, fill).orderBy("column", "slot").collect():
        cats[r["column"]].append(r["category"])
    numeric = [c for c in roles.numeric if c in medians]
    scales = pp.numeric_scales(view, numeric, medians)
    constants = pp.constant_features(view, {c: v for c, v in cats.items() if v}, numeric, medians)
    return Preprocessing(roles, medians, modes, cats, scales, constants)


def preprocessing_stages(prep: Preprocessing, train: DataFrame, scaled: bool) -> list:
    """Stock pipeline stages that fill, encode, assemble and slice the features."""
    exprs = []
    for c in prep.numeric:
        x = f"COALESCE(CAST({_quote(c)} AS DOUBLE), {_lit(prep.medians[c])})"
        if scaled:
            mean, scale = prep.scales[c]
            x = f"(({x}) - {_lit(mean)}) / {_lit(scale)}"
        exprs.append(f"{x} AS {_quote('__num_' + c)}")
    for c in prep.categorical:
        exprs.append(f"COALESCE(CAST({_quote(c)} AS STRING), {_lit(prep.modes[c][0])}) AS {_quote('__cat_' + c)}")
    fill = SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")
    stages: list = [fill]
    ohe_out = []
    if prep.categorical:
        indexer = StringIndexerModel.from_arrays_of_labels(
            [prep.categories[c] for c in prep.categorical],
            inputCols=[f"__cat_{c}" for c in prep.categorical],
            outputCols=[f"__idx_{c}" for c in prep.categorical],
            handleInvalid="keep",
        )
        # Plain index columns (no label metadata): the encoder sizes each block from
        # the training indexes, 0..k-1, plus one dropped slot for unseen values.
        plain = SQLTransformer(
            statement="SELECT *, "
            + ", ".join(f"(`__idx_{c}` + 0.0) AS `__ix_{c}`" for c in prep.categorical)
            + " FROM __THIS__"
        )
        ohe_out = [f"__ohe_{c}" for c in prep.categorical]
        encoder = OneHotEncoder(
            inputCols=[f"__ix_{c}" for c in prep.categorical], outputCols=ohe_out, dropLast=True, handleInvalid="keep"
        ).fit(plain.transform(indexer.transform(fill.transform(train))))
        stages += [indexer, plain, encoder]
    assembler = VectorAssembler(
        inputCols=ohe_out + [f"__num_{c}" for c in prep.numeric], outputCol="__raw", handleInvalid="keep"
    )
    dropped = {f for f, _ in prep.constants}
    keep = [i for i, (f, _, _) in enumerate(prep.encoded()) if f not in dropped]
    stages += [assembler, VectorSlicer(inputCol="__raw", outputCol="features", indices=keep)]
    return stages


def class_weights(train: DataFrame) -> dict[str, float]:
    """Negatives per positive and balanced class weights; fails if a class is empty."""
    r = train.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(TARGET) == 1).alias("pos"), F.count_if(F.col(TARGET) != 1).alias("neg")
    ).first()
    n, pos, neg = r["n"], r["pos"], r["neg"]
    if pos == 0 or neg == 0:
        raise ValueError(f"training split lacks a class: {pos} positives, {neg} negatives")
    return {
        "n_train": n, "n_pos": pos, "n_neg": neg, "pos_weight": neg / pos,
        "weight_pos": n / (2.0 * pos), "weight_neg": n / (2.0 * neg),
    }


def with_weights(df: DataFrame, w_pos: float, w_neg: float) -> DataFrame:
    return df.withColumn("__w", F.when(F.col(TARGET) == 1, F.lit(w_pos)).otherwise(F.lit(w_neg)))


def catalog_rows(catalog: DataFrame) -> list[dict]:
    """Enabled catalog models in name order with their parameters (a fixed, tiny table)."""
    rows = catalog.where(F.col("enabled")).orderBy("model").collect()
    return [
        {
            "model": r["model"], "family": r["family"], "calibration": r["calibration"],
            "params": {p["name"]: p["value"] for p in (r["params"] or [])},
        }
        for r in rows
    ]


def fit_model(entry: dict, train: DataFrame, prep: Preprocessing, weights: dict[str, float],
              progress: str | None = None) -> PipelineModel:
    """Fit one catalog model on the training rows; returns preprocessing and model as one pipeline.

    Boosted trees keep their finished rounds in the folder ``progress`` and go on
    from those it holds.

    The assembled features are stored first, so the many small jobs of a fit do
    not carry the feature plan.  Rows are dealt to a number of partitions that
    depends on the data alone and sorted by key, so that row sampling, and with
    it the fit, does not depend on the session's shuffle settings.
    """
    family = entry["family"]
    if family == "random_forest":
        w_pos, w_neg = weights["weight_pos"], weights["weight_neg"]
    else:
        w_pos, w_neg = weights["pos_weight"], 1.0
    stages = preprocessing_stages(prep, train, scaled=(family == "logistic_regression"))
    ready = PipelineModel(stages).transform(with_weights(train, w_pos, w_neg))
    boosted = family in ("boosted_trees", "race_ranker")
    parts = -(-weights["n_train"] // (BOOSTING_ROWS_PER_PARTITION if boosted else FIT_ROWS_PER_PARTITION))
    rows = ready.repartition(parts, *EVENT_RACE).sortWithinPartitions(*ID_COLUMNS)
    if boosted:
        named = rows.select("features", F.col(TARGET).alias("label"), F.col("__w").alias("weight"), F.xxhash64(*EVENT_RACE).alias("race"))
        folder = progress or new_attempt(store_root(train.sparkSession, "boosting"))
        return PipelineModel([*stages, boosting.fit(named, boosting_settings(family, entry["params"]), folder)])
    total = w_pos * weights["n_pos"] + w_neg * weights["n_neg"]
    estimator = build_estimator(entry["model"], family, entry["params"], "__w", total)
    rows = rows.select("features", TARGET, "__w").checkpoint(eager=True)
    fitted = fit_forest(estimator, rows, weights["n_train"]) if family == "random_forest" else estimator.fit(rows)
    return PipelineModel([*stages, fitted])


def score_rows(model: PipelineModel, name: str, rows: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Positive-class probability of each row under one model, with its keys and label.

    Scores of a model without probabilities are scaled to 0-1 within each race.
    """
    out = model.transform(rows)
    label = F.col(TARGET).cast("int") if TARGET in rows.columns else F.lit(None).cast("int")
    keys = [*carry, F.lit(name).alias("model"), *ID_COLUMNS, label.alias("y_true")]
    if "probability" in out.columns:
        return out.select(*keys, vector_to_array("probability").getItem(1).alias("proba"))
    return sc.minmax_scores(out.select(*keys, "score"), "score", "proba", EVENT_RACE).drop("score")


def fit_calibration(kind: str | None, raw: DataFrame, name: str, path: str) -> None:
    """Fit a model's calibration on its validation scores and store it; none if they hold one class."""
    spark = raw.sparkSession
    if kind is None or raw.select("y_true").distinct().count() < 2:
        return
    if kind == "sigmoid":
        rows = [(m, *p) for m, p in cal.fit_platt(raw).items()]
        spark.createDataFrame(rows, "model string, n_val bigint, a double, b double").write.parquet(os.path.join(path, "sigmoid"))
    else:
        cal.isotonic_model(raw).save(os.path.join(path, "isotonic"))


def calibrated(scores: DataFrame, path: str) -> DataFrame:
    """Scores of one model under the calibration stored in ``path``, unchanged if there is none."""
    spark = scores.sparkSession
    if path_exists(spark, os.path.join(path, "sigmoid")):
        rows = spark.read.parquet(os.path.join(path, "sigmoid")).collect()
        return cal.apply_platt(scores, {r["model"]: (r["n_val"], r["a"], r["b"]) for r in rows})
    if path_exists(spark, os.path.join(path, "isotonic")):
        model = IsotonicRegressionModel.load(os.path.join(path, "isotonic"))
        return model.transform(scores).withColumn("proba", F.col("calibrated")).drop("calibrated")
    return scores


@dataclass
class TrainedRun:
    """A training run: ``root`` holds one folder per model, ``base`` what all of them share."""

    root: str
    base: str

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)


def prepare_run(spark: SparkSession, table: DataFrame, root: str) -> TrainedRun:
    """Store the event split, preprocessing statistics and column lists, unless a run has them."""
    base = published(spark, os.path.join(root, "base"))
    if not base:
        base = new_attempt(os.path.join(root, "base"))
        split_table(table).write.partitionBy("split").parquet(os.path.join(base, "splits"))
        train = stored_split(spark, TrainedRun(root, base), "train")
        prep, weights = fit_preprocessing(train), class_weights(train)
        spark.createDataFrame([(prep.to_json(), json.dumps(weights))], "prep string, weights string").write.parquet(
            os.path.join(base, "preprocessing"))
        prep.roles.table(spark).write.parquet(os.path.join(base, "columns"))
        publish(spark, base)
        base = published(spark, os.path.join(root, "base"))
    return TrainedRun(root, base)


def train_one(spark: SparkSession, run: TrainedRun, entry: dict) -> str:
    """The folder of one stored model, fitted if the run lacks it.

    It holds the pipeline, its calibration, and its scores of validation and
    test rows before (``raw``) and after calibration (``proba``).  Processes
    that fit the same model write to folders of their own, and the first to
    finish is kept.
    """
    folder = run.path("models", entry["model"])
    if not published(spark, folder):
        attempt = new_attempt(folder)
        prep, weights = load_preprocessing(spark, run)
        model = fit_model(entry, stored_split(spark, run, "train"), prep, weights, run.path("rounds", entry["model"]))
        model.write().save(os.path.join(attempt, "model"))
        rows = spark.read.parquet(os.path.join(run.base, "splits")).where(F.col("split") != "train")
        score_rows(model, entry["model"], rows, carry=("split",)).write.parquet(os.path.join(attempt, "raw"))
        raw = spark.read.parquet(os.path.join(attempt, "raw"))
        fit_calibration(entry["calibration"], raw.where(F.col("split") == "val"), entry["model"], attempt)
        calibrated(raw.withColumn("raw", F.col("proba")), attempt).write.parquet(os.path.join(attempt, "scores"))
        publish(spark, attempt)
    return published(spark, folder)


def train_models_to(spark: SparkSession, table: DataFrame, catalog: DataFrame, root: str,
                    only: list[str] | None = None) -> TrainedRun:
    """Train the enabled catalog models (or those in ``only``) that ``root`` lacks.

    Unknown names, families and calibrations fail before any fit starts.  A
    stopped run goes on with the first model that is missing.
    """
    entries = check_entries(catalog_rows(catalog))
    run = prepare_run(spark, table, root)
    chosen = [e for e in entries if only is None or e["model"] in only]
    # Fits are independent, and each waits for many small jobs of its own.
    with ThreadPoolExecutor(max_workers=max(1, len(chosen))) as pool:
        list(pool.map(lambda e: train_one(spark, run, e), chosen))
    return run


def check_entries(entries: list[dict]) -> list[dict]:
    """The catalog entries, if every name, family and calibration is known."""
    for e in entries:
        if MODEL_FAMILIES.get(e["model"]) != e["family"] or e["calibration"] not in (None, "sigmoid", "isotonic"):
            raise ValueError(f"unknown model, family or calibration: {e['model']}, {e['family']}, {e['calibration']}")
    return entries


# Bumped whenever training changes what a stored run contains.
RUN_FORMAT = "4"


def run_fingerprint(spark: SparkSession, data_dir: str, catalog: bool = True) -> str:
    """Identity of a training run: its input files with sizes and times, the run format, and the catalog rows if it uses them."""
    parts = [RUN_FORMAT]
    for t in ("lap_times", "session_results", "weather_samples"):
        parts += sorted(file_identity(spark, x) for x in read_table(spark, data_dir, t, check=False).inputFiles())
    if catalog:
        parts += [repr(r.asDict(recursive=True)) for r in read_table(spark, data_dir, "model_catalog").orderBy("model").collect()]
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:32]


def trained_run(spark: SparkSession, data_dir: str, only: list[str] | None = None) -> TrainedRun:
    """The stored training run of a data folder with the asked models, training those it lacks.

    Runs live under the shared folder, keyed by ``run_fingerprint``, so every
    job over the same inputs uses the same models, and changed inputs start a
    new run.
    """
    table = training_table(
        read_table(spark, data_dir, "lap_times"),
        read_table(spark, data_dir, "session_results"),
        read_table(spark, data_dir, "weather_samples"),
    )
    root = store_root(spark, "runs", run_fingerprint(spark, data_dir))
    return train_models_to(spark, table, read_table(spark, data_dir, "model_catalog"), root, only)


def model_paths(spark: SparkSession, run: TrainedRun, only: list[str] | None = None) -> dict[str, str]:
    """Folders of the stored models in name order, or of the chosen subset; none found is an error."""
    found = {m: published(spark, run.path("models", m)) for m in sorted(MODEL_FAMILIES) if only is None or m in only}
    found = {m: p for m, p in found.items() if p}
    if not found:
        raise FileNotFoundError(f"no stored models under {run.root}")
    return found


def load_models(spark: SparkSession, run: TrainedRun, only: list[str] | None = None) -> dict[str, PipelineModel]:
    """Stored models in name order, or the chosen subset."""
    return {m: _load(p) for m, p in model_paths(spark, run, only).items()}


# Stored models already loaded in this process, by path (published models are never rewritten).
_LOADED: dict[str, PipelineModel] = {}


def _load(path: str) -> PipelineModel:
    if path not in _LOADED:
        _LOADED[path] = PipelineModel.load(os.path.join(path, "model"))
    return _LOADED[path]


def load_preprocessing(spark: SparkSession, run: TrainedRun) -> tuple[Preprocessing, dict]:
    r = spark.read.parquet(os.path.join(run.base, "preprocessing")).first()
    return Preprocessing.from_json(r["prep"]), json.loads(r["weights"])


def stored_split(spark: SparkSession, run: TrainedRun, split: str) -> DataFrame:
    return spark.read.parquet(os.path.join(run.base, "splits")).where(F.col("split") == split)


def stored_scores(spark: SparkSession, run: TrainedRun, split: str, only: list[str] | None = None,
                  score: str = "proba") -> DataFrame:
    """(model, keys, y_true, proba) of validation or test rows as scored when each model was trained."""
    paths = [os.path.join(p, "scores") for p in model_paths(spark, run, only).values()]
    rows = spark.read.parquet(*paths).where(F.col("split") == split)
    return rows.select("model", *ID_COLUMNS, "y_true", F.col(score).alias("proba"))


def score_with_models(spark: SparkSession, run: TrainedRun, rows: DataFrame, only: list[str] | None = None) -> DataFrame:
    """One long table of (model, keys, y_true, proba) over new rows, calibrated as each model was."""
    paths = model_paths(spark, run, only)
    parts = [calibrated(score_rows(_load(p), m, rows), p) for m, p in paths.items()]
    return reduce(DataFrame.unionByName, parts)
