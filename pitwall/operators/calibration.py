"""Probability calibration fitted on validation scores.

Both fits first collapse the scores to one row per model and distinct score
with its positive and negative counts, a map-side-combined aggregate, so the
iterations run over a table whose size is bounded by the distinct scores.
"""

from __future__ import annotations

import math

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLATT_MAX_ITER = 100
PLATT_TOL = 1e-12


def score_counts(scored: DataFrame, group: str = "model", score: str = "proba") -> DataFrame:
    """One row per group and distinct score with its positive and negative counts."""
    return scored.groupBy(group, F.col(score).alias("f")).agg(
        F.count_if(F.col("y_true") == 1).cast("double").alias("n1"),
        F.count_if(F.col("y_true") != 1).cast("double").alias("n0"),
    )


def _softplus(z):
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


def fit_platt(scored: DataFrame, group: str = "model", score: str = "proba") -> dict[str, tuple[int, float, float]]:
    """Platt (1999) sigmoid ``1 / (1 + exp(A f + B))`` per group with both classes.

    Targets are ``(N+ + 1) / (N+ + 2)`` for positives and ``1 / (N- + 2)`` for
    negatives.  Newton's method with step halving; each iteration is one
    aggregate over the collapsed score table for all groups at once, and only
    the 2x2 systems come back to the driver.  Returns group -> (n, A, B).
    """
    counts = score_counts(scored, group, score)
    totals = counts.groupBy(group).agg(F.sum("n1").alias("p"), F.sum("n0").alias("q")).collect()
    state: dict[str, list[float]] = {}
    info: dict[str, tuple[float, float]] = {}
    for r in totals:
        if r["p"] > 0 and r["q"] > 0:
            state[r[group]] = [0.0, math.log((r["q"] + 1.0) / (r["p"] + 1.0))]
            info[r[group]] = (r["p"], r["q"])
    if not state:
        return {}
    tp = {g: (p + 1.0) / (p + 2.0) for g, (p, q) in info.items()}
    tn = {g: 1.0 / (q + 2.0) for g, (p, q) in info.items()}
    data = counts.where(F.col(group).isin(list(state))).checkpoint(eager=True)

    def evaluate(params: dict[str, list[float]]) -> dict[str, tuple[float, ...]]:
        a = F.create_map(*[x for g, v in params.items() for x in (F.lit(g), F.lit(v[0]))])[F.col(group)]
        b = F.create_map(*[x for g, v in params.items() for x in (F.lit(g), F.lit(v[1]))])[F.col(group)]
        t1 = F.create_map(*[x for g in params for x in (F.lit(g), F.lit(tp[g]))])[F.col(group)]
        t0 = F.create_map(*[x for g in params for x in (F.lit(g), F.lit(tn[g]))])[F.col(group)]
        z = a * F.col("f") + b
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(z))
        # Loss of a row with target t: t * softplus(z) + (1 - t) * softplus(-z).
        def loss(t):
            return t * _softplus(z) + (F.lit(1.0) - t) * _softplus(-z)

        w1, w0 = F.col("n1"), F.col("n0")
        g_term = w1 * (t1 - p) + w0 * (t0 - p)
        h_term = (w1 + w0) * p * (F.lit(1.0) - p)
        rows = data.where(F.col(group).isin(list(params))).groupBy(group).agg(
            F.sum(w1 * loss(t1) + w0 * loss(t0)).alias("L"),
            F.sum(g_term * F.col("f")).alias("ga"),
            F.sum(g_term).alias("gb"),
            F.sum(h_term * F.col("f") * F.col("f")).alias("haa"),
            F.sum(h_term * F.col("f")).alias("hab"),
            F.sum(h_term).alias("hbb"),
        ).collect()
        return {r[group]: (r["L"], r["ga"], r["gb"], r["haa"], r["hab"], r["hbb"]) for r in rows}

    current = evaluate(state)
    active = set(state)
    for _ in range(PLATT_MAX_ITER):
        if not active:
            break
        steps = {}
        for g in active:
            _, ga, gb, haa, hab, hbb = current[g]
            haa, hbb = haa + 1e-12, hbb + 1e-12
            det = haa * hbb - hab * hab
            if det <= 0:
                steps[g] = (-ga / haa, -gb / hbb)
            else:
                steps[g] = (-(hbb * ga - hab * gb) / det, -(haa * gb - hab * ga) / det)
        scale = {g: 1.0 for g in active}
        pending = set(active)
        accepted: dict[str, tuple[float, ...]] = {}
        while pending:
            trial = {g: [state[g][0] + scale[g] * steps[g][0], state[g][1] + scale[g] * steps[g][1]] for g in pending}
            res = evaluate(trial)
            for g in list(pending):
                if res[g][0] <= current[g][0] + 1e-12 * abs(current[g][0]) or scale[g] < 1e-10:
                    state[g] = trial[g]
                    accepted[g] = res[g]
                    pending.discard(g)
                else:
                    scale[g] /= 2.0
        for g, r in accepted.items():
            done = abs(current[g][0] - r[0]) <= PLATT_TOL * max(1.0, abs(r[0])) or (
                abs(steps[g][0]) + abs(steps[g][1]) < 1e-10
            )
            current[g] = r
            if done:
                active.discard(g)
    return {g: (int(info[g][0] + info[g][1]), state[g][0], state[g][1]) for g in state}


def apply_platt(scored: DataFrame, params: dict[str, tuple[int, float, float]], group: str = "model",
                score: str = "proba") -> DataFrame:
    """Replace the score of calibrated groups by ``1 / (1 + exp(A f + B))``."""
    if not params:
        return scored
    a = F.create_map(*[x for g, v in params.items() for x in (F.lit(g), F.lit(v[1]))])[F.col(group)]
    b = F.create_map(*[x for g, v in params.items() for x in (F.lit(g), F.lit(v[2]))])[F.col(group)]
    cal = F.lit(1.0) / (F.lit(1.0) + F.exp(a * F.col(score) + b))
    return scored.withColumn(score, F.when(a.isNotNull(), cal).otherwise(F.col(score)))


def isotonic_model(scored: DataFrame, score: str = "proba") -> IsotonicRegressionModel:
    """Non-decreasing calibration of one model's scores; it writes column ``calibrated``."""
    points = score_counts(scored.withColumn("_all", F.lit(1)), "_all", score)
    points = points.select(F.col("f").alias(score), (F.col("n1") + F.col("n0")).alias("n"),
                           (F.col("n1") / (F.col("n1") + F.col("n0"))).alias("label"))
    return IsotonicRegression(featuresCol=score, labelCol="label", weightCol="n", isotonic=True,
                              predictionCol="calibrated").fit(points)


def fit_isotonic(scored: DataFrame, groups: list[str], group: str = "model", score: str = "proba") -> DataFrame:
    """Per group and distinct score: row count and the fitted non-decreasing calibrated value.

    MLlib's isotonic regression (pool adjacent violators, parallel over
    partitions) is fitted per group on the collapsed points, weighted by count,
    with the label being the share of positives at that score.
    """
    counts = score_counts(scored, group, score).withColumn("n", F.col("n1") + F.col("n0"))
    points = counts.select(group, "f", "n", (F.col("n1") / F.col("n")).alias("label")).checkpoint(eager=True)
    parts = []
    for g in groups:
        mine = points.where(F.col(group) == g)
        model = IsotonicRegression(featuresCol="f", labelCol="label", weightCol="n", isotonic=True,
                                   predictionCol="calibrated").fit(mine)
        parts.append(model.transform(mine))
    if not parts:
        return points.sparkSession.createDataFrame([], f"{group} string, {score} double, n bigint, calibrated double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(group, F.col("f").alias(score), F.col("n").cast("long").alias("n"), "calibrated")
