"""Which features the stored models' predictions rest on: how much worse they get when one is shuffled."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators import metrics as mt
from pitwall.operators.prefix import number_by_hash
from pitwall.plans import training as tr
from pitwall.sources.stores import new_attempt, publish, published

REPEATS = 5
SEED = 42


def with_donors(rows: DataFrame, columns: list[str], repeats: int = REPEATS, seed: int = SEED) -> DataFrame:
    """``rows``, once per repeat, with another row's ``columns`` as the struct ``donor``.

    Each repeat deals all rows out as donors, once each, in an order that depends on
    the seed and the rows' values alone.
    """
    def place(text: str) -> DataFrame:
        return number_by_hash(rows.withColumn("_order", F.md5(F.concat(F.lit(text), F.to_json(F.struct(*rows.columns))))), "_order", "_place")

    own = place(f"{seed}:").drop("_order", "total")
    dealt = [
        own.join(place(f"{seed}:{r}:").select("_place", F.struct(*columns).alias("donor")), "_place").withColumn("repeat", F.lit(r))
        for r in range(1, repeats + 1)
    ]
    return reduce(DataFrame.unionByName, dealt).drop("_place")


def shuffled_copies(dealt: DataFrame, columns: list[str]) -> DataFrame:
    """Each row once per column, named in ``shuffled``, which then holds the donor's value."""
    copies = dealt.withColumn("shuffled", F.explode(F.array(*map(F.lit, columns))))
    return copies.withColumns({
        c: F.when(F.col("shuffled") == c, F.col("donor")[c]).otherwise(F.col(c)) for c in columns
    }).drop("donor")


def model_importance(spark: SparkSession, run: tr.TrainedRun, name: str) -> str:
    """The folder with one stored model's importances, measured on the test rows if the run lacks them."""
    folder = run.path("importance", name)
    if not published(spark, folder):
        attempt = new_attempt(folder)
        prep, _ = tr.load_preprocessing(spark, run)
        every = [*prep.roles.categorical, *prep.roles.numeric]
        # Columns without a place in the feature vector can't change a score.
        used = {source for _, _, source in prep.layout()}
        used = [c for c in every if c in used]
        copies = shuffled_copies(with_donors(tr.stored_split(spark, run, "test"), used), used)
        path = tr.model_paths(spark, run, [name])[name]
        scores = tr.calibrated(tr.score_rows(tr.load_models(spark, run, [name])[name], name, copies, ("shuffled", "repeat")), path)
        losses = mt.probability_losses(scores, ["shuffled", "repeat"]).groupBy(F.col("shuffled").alias("column")).agg(
            F.avg("log_loss").alias("shuffled_log_loss"))
        whole = mt.probability_losses(tr.stored_scores(spark, run, "test", [name])).select("model", "log_loss")
        columns = whole.withColumn("column", F.explode(F.array(*map(F.lit, every))))
        loss = F.coalesce("shuffled_log_loss", "log_loss")
        # One row per feature column.
        order = Window.partitionBy("model").orderBy(F.desc("importance"), "column")
        columns.join(losses, "column", "left").select(
            "model", "column", "log_loss", loss.alias("shuffled_log_loss"), (loss - F.col("log_loss")).alias("importance"),
        ).withColumn("rank", F.row_number().over(order).cast("int")).write.parquet(attempt)
        publish(spark, attempt)
    return published(spark, folder)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored model's log loss on the test rows, and how much it rises when one feature column is shuffled."""
    run = tr.trained_run(spark, data_dir)
    return spark.read.parquet(*(model_importance(spark, run, m) for m in tr.model_paths(spark, run)))
