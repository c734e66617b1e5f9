"""Season by season: how well winners are predicted from earlier seasons alone."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators import metrics as mt
from pitwall.operators import results as rs
from pitwall.plans import features
from pitwall.plans import training as tr
from pitwall.session import store_root
from pitwall.sources.stores import new_attempt, publish, published

# What is known before a race starts, besides qualifying (q_*) and its weather (wx_q_*).
KNOWN = ["series_id", "year", "round", "Abbreviation", "driver_number", "team", "grid_pos"]
MODEL = {"model": "logistic_regression", "family": "logistic_regression", "calibration": None, "params": {"C": "1.0", "max_iter": "2000"}}
# Seasons fitted side by side.
AT_ONCE = 4


def before_the_start(table: DataFrame) -> DataFrame:
    """The feature table's rows with label, event code and only those features that are known before the start."""
    known = [*KNOWN, *(c for c in table.columns if c.startswith(("q_", "wx_q_")))]
    return rs.derive_label(table, tr.TARGET).select(tr.GROUP, *known, tr.TARGET)


def score_season(rows: DataFrame, year: int, folder: str) -> str | None:
    """The folder with every entrant's score in ``year``, by a model of the earlier years; None if these lack a class."""
    spark = rows.sparkSession
    earlier = rows.where(F.col("year") < year)
    if earlier.select(tr.TARGET).distinct().count() < 2:
        return None
    if not published(spark, folder):
        attempt = new_attempt(folder)
        model = tr.fit_model(MODEL, earlier, tr.fit_preprocessing(earlier), tr.class_weights(earlier))
        scores = tr.score_rows(model, MODEL["model"], rows.where(F.col("year") == year), carry=("year", "grid_pos"))
        scores.write.parquet(os.path.join(attempt, "scores"))
        publish(spark, attempt)
    return os.path.join(published(spark, folder), "scores")


def hit_rates(scores: DataFrame) -> DataFrame:
    """Per year, the share of races whose winner is among the model's first and first three.

    Equal scores rank by car number, then abbreviation, nulls last.
    """
    order = Window.partitionBy("year", *tr.EVENT_RACE).orderBy(
        F.desc("proba"), F.asc_nulls_last("driver_number"), F.asc_nulls_last("Abbreviation"))
    placed = scores.withColumn("order", -F.row_number().over(order))
    return mt.topk_hit_rate(placed, tr.EVENT_RACE, ["year"], "order").select("year", "race_top1", "race_top3")


def front_row_wins(rows: DataFrame) -> DataFrame:
    """Per year, the number of races and the share of those with a winner that the front of the grid won."""
    won, grid = F.col(tr.TARGET) == 1, F.when(F.col("grid_pos") > 0, F.col("grid_pos"))
    races = rows.groupBy("year", *tr.EVENT_RACE).agg(
        F.max(won).alias("won"), F.min(grid).alias("front"), F.min(F.when(won, grid)).alias("winner"))
    from_front = F.coalesce((F.col("winner") == F.col("front")).cast("double"), F.lit(0.0))
    return races.groupBy("year").agg(
        F.count("*").alias("n_races"), F.coalesce(F.avg(F.when(F.col("won"), from_front)), F.lit(0.0)).alias("grid_top1"))


def backtest(table: DataFrame, folder: str) -> DataFrame:
    """One row per year but the first, from a stored feature table; every entrant's scores are stored under ``folder``.

    A year's fit reads earlier years only.  Seasons already scored in ``folder`` are not fitted again.
    """
    rows = before_the_start(table)
    spark = rows.sparkSession
    # One row per season.
    races = front_row_wins(rows).orderBy("year").collect()
    scored = [r["year"] for r in races[1:]]
    with ThreadPoolExecutor(AT_ONCE) as pool:
        found = list(pool.map(lambda y: score_season(rows, y, os.path.join(folder, str(y))), scored))
    stored = [f for f in found if f]
    rates = {r["year"]: r for r in hit_rates(spark.read.parquet(*stored)).collect()} if stored else {}
    out, before = [], 0
    for r in races:
        hits = rates.get(r["year"])
        out.append((r["year"], before, r["n_races"], hits and hits["race_top1"], hits and hits["race_top3"], r["grid_top1"]))
        before += r["n_races"]
    return spark.createDataFrame(
        out[1:], "year int, n_train_races bigint, n_races bigint, race_top1 double, race_top3 double, grid_top1 double")


def season_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """backtest() of all events; the feature table is built once for all seasons."""
    root = store_root(spark, "backtests", tr.run_fingerprint(spark, data_dir, catalog=False))
    place = os.path.join(root, "table")
    if not published(spark, place):
        attempt = new_attempt(place)
        features.feature_table(spark, data_dir).write.parquet(os.path.join(attempt, "rows"))
        publish(spark, attempt)
    return backtest(spark.read.parquet(os.path.join(published(spark, place), "rows")), os.path.join(root, "seasons"))
