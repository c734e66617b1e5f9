"""Classification and per-race ranking metrics over a long score table.

Input rows carry a group (by default ``model``), ``y_true`` (0/1) and a score.
All metrics for all models come out of grouped aggregates; the curve-based
ones (ROC area, average precision, ROC points) use ``prefix.score_curve`` so no
task ever sorts a whole model's scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.prefix import score_curve

# Decision threshold of hard predictions.
THRESHOLD = 0.5
# Probability clip of the log loss.
LOGLOSS_EPS = 1e-6
# Cut-offs of the per-race hit rate.
TOPK = (1, 3)

METRIC_COLUMNS = (
    "accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc", "log_loss", "brier",
    "race_top1", "race_top3",
)


def _ratio(num: Column, den: Column) -> Column:
    """``num / den``, 0.0 when the denominator is zero."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def threshold_predictions(scored: DataFrame, score: str = "proba", threshold: float = THRESHOLD) -> DataFrame:
    """``y_pred`` = 1 when the score is at least the threshold."""
    return scored.withColumn("y_pred", (F.col(score) >= F.lit(threshold)).cast("int"))


def threshold_metrics(scored: DataFrame, group: list[str] | None = None, score: str = "proba") -> DataFrame:
    """Row count, accuracy and positive-class precision, recall and F-score at 0.5."""
    group = group or ["model"]
    y, p = F.col("y_true") == 1, F.col(score) >= F.lit(THRESHOLD)
    counts = scored.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(y & p).alias("_tp"),
        F.count_if(~y & p).alias("_fp"),
        F.count_if(y & ~p).alias("_fn"),
        F.count_if(~y & ~p).alias("_tn"),
    )
    tp, fp, fn, tn = (F.col(c) for c in ("_tp", "_fp", "_fn", "_tn"))
    precision, recall = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    return counts.select(
        *group,
        "n",
        _ratio(tp + tn, F.col("n")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.when(precision + recall == 0, F.lit(0.0))
        .otherwise(F.lit(2.0) * precision * recall / (precision + recall))
        .alias("f1"),
    )


def confusion_matrix(scored: DataFrame, group: list[str] | None = None, score: str = "proba") -> DataFrame:
    """Four rows per group, one per (actual, predicted) cell, empty cells as 0."""
    group = group or ["model"]
    y, p = F.col("y_true") == 1, F.col(score) >= F.lit(THRESHOLD)
    cells = scored.groupBy(*group).agg(
        F.count_if(~y & ~p).alias("c00"),
        F.count_if(~y & p).alias("c01"),
        F.count_if(y & ~p).alias("c10"),
        F.count_if(y & p).alias("c11"),
    )
    stacked = cells.select(
        *group,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(a).alias("actual"), F.lit(b).alias("predicted"), F.col(f"c{a}{b}").alias("count"))
                    for a in (0, 1)
                    for b in (0, 1)
                ]
            )
        ).alias("_cell"),
    )
    return stacked.select(*group, "_cell.actual", "_cell.predicted", F.col("_cell.count").cast("long").alias("count"))


def probability_losses(scored: DataFrame, group: list[str] | None = None, score: str = "proba") -> DataFrame:
    """Log loss (probabilities clipped to [1e-6, 1 - 1e-6]) and unclipped Brier score."""
    group = group or ["model"]
    y = F.col("y_true").cast("double")
    q = F.least(F.greatest(F.col(score), F.lit(LOGLOSS_EPS)), F.lit(1.0 - LOGLOSS_EPS))
    ll = -(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))
    return scored.groupBy(*group).agg(
        F.avg(ll).alias("log_loss"), F.avg(F.pow(F.col(score) - y, F.lit(2.0))).alias("brier")
    )


def roc_points(scored: DataFrame, group: list[str] | None = None, score: str = "proba") -> DataFrame:
    """One point per group and distinct score: share of negatives and positives at or above it."""
    group = group or ["model"]
    c = score_curve(scored, group, score)
    return c.select(
        *group,
        "threshold",
        F.when(F.col("n_neg") > 0, F.col("cum_neg") / F.col("n_neg")).alias("fpr"),
        F.when(F.col("n_pos") > 0, F.col("cum_pos") / F.col("n_pos")).alias("tpr"),
    )


def curve_metrics(scored: DataFrame, group: list[str] | None = None, score: str = "proba") -> DataFrame:
    """Exact ROC area (ties count half) and step-wise average precision per group.

    ROC area = sum over distinct scores of negatives there times (positives
    above plus half the positives there), over ``n_pos * n_neg``.  Average
    precision = sum over distinct scores of (positives there / ``n_pos``) times
    the precision at that threshold.  NULL when a class is empty.
    """
    group = group or ["model"]
    c = score_curve(scored, group, score)
    above = F.col("cum_pos") - F.col("pos")
    auc_term = F.col("neg") * (above + F.col("pos") * F.lit(0.5))
    ap_term = F.col("pos") * (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg")))
    agg = c.groupBy(*group).agg(
        F.sum(auc_term).alias("_auc"),
        F.sum(ap_term).alias("_ap"),
        F.first("n_pos").alias("_p"),
        F.first("n_neg").alias("_n"),
    )
    return agg.select(
        *group,
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_auc") / (F.col("_p") * F.col("_n"))).alias("roc_auc"),
        F.when(F.col("_p") > 0, F.col("_ap") / F.col("_p")).alias("pr_auc"),
    )


def topk_hit_rate(
    scored: DataFrame,
    race: list[str],
    group: list[str] | None = None,
    score: str = "proba",
    tiebreak: str = "driver_number",
    ks: tuple[int, ...] = TOPK,
) -> DataFrame:
    """Share of races with a winner whose winner is ranked within the top k.

    Ranks follow the score, ties by ``tiebreak``.  Races without a positive are
    left out; a group with no such race gets 0.0.  Per race only the best rank
    of a positive is kept, then one aggregate per group gives every k.
    """
    group = group or ["model"]
    w = Window.partitionBy(*group, *race).orderBy(F.col(score).desc(), F.col(tiebreak).asc())
    ranked = scored.withColumn("_rank", F.row_number().over(w))
    per_race = ranked.groupBy(*group, *race).agg(F.min(F.when(F.col("y_true") == 1, F.col("_rank"))).alias("_best"))
    has = F.col("_best").isNotNull()
    aggs = [F.count_if(has).alias("n_races")]
    for k in ks:
        aggs.append(
            F.coalesce(F.avg(F.when(has, (F.col("_best") <= k).cast("double"))), F.lit(0.0)).alias(f"race_top{k}")
        )
    return per_race.groupBy(*group).agg(*aggs)


def leaderboard(metrics: DataFrame, out: str = "position") -> DataFrame:
    """Number models by race_top1, then ROC area (both descending, NULLs last), then name.

    The window spans the whole (one row per model) metrics table.
    """
    order = Window.orderBy(
        F.col("race_top1").desc_nulls_last(), F.col("roc_auc").desc_nulls_last(), F.col("model").asc()
    )
    return metrics.withColumn(out, F.row_number().over(order).cast("int"))


def all_metrics(scored: DataFrame, race: list[str], score: str = "proba") -> DataFrame:
    """The ten metrics per model plus its leaderboard rank."""
    tm = threshold_metrics(scored, score=score).drop("n")
    joined = (
        tm.join(curve_metrics(scored, score=score), "model", "left")
        .join(probability_losses(scored, score=score), "model", "left")
        .join(topk_hit_rate(scored, race, score=score).drop("n_races"), "model", "left")
    )
    return leaderboard(joined.select("model", *METRIC_COLUMNS), "rank")
