"""Logged model scores: the scored set, per-race ranks, rescaling and top-k picks.

A race is ``(run_id, series_id, event_code)``; an entrant is a car number in a
race.  Every window here is partitioned by race and model, groups of a few dozen
rows, so the work spreads over as many tasks as there are races.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import car_number

RACE = ["run_id", "series_id", "event_code"]
ENTRANT = RACE + ["driver_number"]
SCORE_KEY = ["model"] + ENTRANT

# Denominator guard of min-max rescaling.
MINMAX_EPS = 1e-9


def race_winners(results: DataFrame) -> DataFrame:
    """Distinct (event, car number) pairs classified first in their race."""
    return (
        results.where((F.col("session") == "R") & (F.col("ClassifiedPosition") == "1"))
        .select("series_id", "year", "round", car_number("DriverNumber").alias("driver_number"))
        .where(F.col("driver_number").isNotNull())
        .distinct()
        .withColumn("_won", F.lit(1))
    )


def scored_set(log: DataFrame, results: DataFrame) -> DataFrame:
    """The latest logged score per model and entrant, with its outcome ``y_true``.

    Later retries supersede earlier writes (latest ``scored_at``, then larger
    ``log_id``); NULL and NaN scores are then dropped.  The latest-write pick is a
    hash aggregate with a map-side combine, not a sort.
    """
    latest = log.groupBy(*SCORE_KEY, "year", "round").agg(
        F.max_by(F.struct("proba", "Abbreviation", "log_id"), F.struct("scored_at", "log_id")).alias("_last")
    )
    kept = latest.select(
        *SCORE_KEY, "year", "round",
        F.col("_last.proba").alias("proba"),
        F.col("_last.Abbreviation").alias("Abbreviation"),
    ).where(F.col("proba").isNotNull() & ~F.isnan("proba"))
    keys = ["series_id", "year", "round", "driver_number"]
    return kept.join(race_winners(results), keys, "left").select(
        *SCORE_KEY, "year", "round", "Abbreviation", "proba",
        F.coalesce(F.col("_won"), F.lit(0)).cast("int").alias("y_true"),
    )


def _race_model(race: list[str]) -> Window:
    return Window.partitionBy("model", *race)


def model_ranks(scored: DataFrame, race: list[str] = RACE, score: str = "proba") -> DataFrame:
    """Rank per race and model by score, ties sharing the best rank (0.9, 0.9, 0.1 -> 1, 1, 3)."""
    w = _race_model(race).orderBy(F.col(score).desc())
    return scored.withColumn("rank", F.rank().over(w).cast("int"))


def score_ranks(scored: DataFrame, out: str = "rank_proba", race: list[str] = RACE, score: str = "proba") -> DataFrame:
    """Unique rank per race and model by score, ties broken by car number."""
    w = _race_model(race).orderBy(F.col(score).desc(), F.col("driver_number").asc())
    return scored.withColumn(out, F.row_number().over(w).cast("int"))


def minmax_scores(scored: DataFrame, score: str = "proba", out: str = "scaled", race: list[str] = RACE) -> DataFrame:
    """``(s - min) / (max - min + 1e-9)`` within each race and model."""
    w = _race_model(race)
    lo, hi = F.min(score).over(w), F.max(score).over(w)
    return scored.withColumn(out, (F.col(score) - lo) / (hi - lo + F.lit(MINMAX_EPS)))


def top_k_picks(scored: DataFrame, k: int = 3, race: list[str] = RACE, score: str = "proba") -> DataFrame:
    """The ``k`` best-scored entrants of each race for each model (``pick`` = 1..k)."""
    ranked = score_ranks(scored, "pick", race, score)
    return ranked.where(F.col("pick") <= k)
