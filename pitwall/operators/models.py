"""Classifiers built from the model catalog's configured parameters.

The catalog names five models in three families: logistic regression and the
forest are MLlib's, boosted trees those of ``boosting``.  The presets keep their
configured rounds, learning rate, depth and sampling; a leaf budget maps to the
depth whose full binary tree has at least that many leaves.  Unbounded forest
depth maps to the deepest tree MLlib grows (30).
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import LogisticRegression, RandomForestClassificationModel, RandomForestClassifier
from pyspark.sql import DataFrame

from pitwall.operators.boosting import Boosting

SEED = 42
MAX_TREE_DEPTH = 30
# Training rows for which a forest is grown in one piece; larger tables get a group of trees for each such number.
FOREST_ROWS = 2_000

# The models that can be trained, with their families.
MODEL_FAMILIES = {
    "xgboost": "boosted_trees",
    "catboost": "boosted_trees",
    "lightgbm": "boosted_trees",
    "random_forest": "random_forest",
    "logistic_regression": "logistic_regression",
}


def _num(params: dict[str, str | None], *names: str, default=None):
    for n in names:
        v = params.get(n)
        if v is not None and str(v).strip().lower() not in ("", "none", "null"):
            return float(v)
    return default


def build_estimator(name: str, family: str, params: dict[str, str | None], weight_col: str,
                    n_weight: float, features: str = "features", label: str = "is_winner"):
    """An MLlib estimator for a catalog row of the other families; raises for an unknown family.

    ``n_weight`` is the total training weight, which turns the inverse
    regularization strength C into MLlib's per-weight penalty.
    """
    common = dict(featuresCol=features, labelCol=label, weightCol=weight_col)
    if family == "logistic_regression":
        c = _num(params, "C", default=1.0)
        return LogisticRegression(
            regParam=1.0 / (c * n_weight), elasticNetParam=0.0, standardization=False,
            maxIter=int(_num(params, "max_iter", default=100)), tol=1e-6, **common,
        )
    if family == "random_forest":
        depth = _num(params, "max_depth")
        return RandomForestClassifier(
            numTrees=int(_num(params, "n_estimators", default=100)),
            maxDepth=MAX_TREE_DEPTH if depth is None else int(min(depth, MAX_TREE_DEPTH)),
            minInstancesPerNode=int(_num(params, "min_samples_leaf", default=1)),
            # Deep trees take longer to walk than to grow, so each row's place in them is kept.
            featureSubsetStrategy="sqrt", seed=SEED, cacheNodeIds=True, **common,
        )
    raise ValueError(f"unknown model family {family!r} for model {name!r}")


def fit_forest(estimator: RandomForestClassifier, rows: DataFrame, n_rows: int) -> RandomForestClassificationModel:
    """The estimator's forest; over large tables groups of its trees grow side by side.

    A fit walks through its trees' nodes in many small jobs, one after the other, so
    a single fit leaves most of a cluster idle.  Every tree draws from all rows, and
    the number of groups depends on the table alone.
    """
    trees = estimator.getNumTrees()
    # A forest of one tree would not draw its rows, so a group has two at least.
    groups = max(1, min(-(-n_rows // FOREST_ROWS), trees // 2))
    ends = [trees * i // groups for i in range(groups + 1)]

    def grown(i: int) -> RandomForestClassificationModel:
        return estimator.copy({estimator.numTrees: ends[i + 1] - ends[i], estimator.seed: SEED + i}).fit(rows)

    context = rows.sparkSession.sparkContext
    with ThreadPoolExecutor(context.defaultParallelism) as pool:
        parts = list(pool.map(grown, range(groups)))
    if groups == 1:
        return parts[0]
    ml = context._jvm.org.apache.spark.ml.classification
    found = [tree for part in parts for tree in part._java_obj.trees()]
    joined = context._gateway.new_array(ml.DecisionTreeClassificationModel, len(found))
    for i, tree in enumerate(found):
        joined[i] = tree
    whole = ml.RandomForestClassificationModel(parts[0].uid, joined, parts[0].numFeatures, parts[0].numClasses)
    model = estimator._copyValues(RandomForestClassificationModel(whole))
    model._transfer_params_to_java()
    return model


def boosting_settings(family: str, params: dict[str, str | None]) -> Boosting:
    """Settings of a boosted-tree preset, or of trees that rank a race's entrants."""
    depth, leaves = _num(params, "max_depth", "depth"), _num(params, "num_leaves")
    if depth is None:
        depth = math.ceil(math.log2(leaves)) if leaves else 6
    return Boosting(
        rounds=int(_num(params, "n_estimators", "iterations", default=100)), rate=_num(params, "learning_rate", default=0.1),
        depth=int(depth), row_share=_num(params, "subsample", default=1.0), column_share=_num(params, "colsample_bytree", default=1.0),
        seed=SEED, **(dict(objective="race", least_weight=0.1) if family == "race_ranker" else {}),
    )
