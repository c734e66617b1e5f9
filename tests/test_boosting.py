"""Boosted trees, the race ranker's scores and the season backtest, on tables made up for the tests."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from pitwall.operators import models
from pitwall.plans import backtest
from pitwall.session import store_root
from pitwall.sources.stores import new_attempt

RACE_SIZE = 8


@pytest.fixture(scope="module")
def rows(spark):
    """Entrants of 40 races: the lowest sum of the first two features wins; the third one is noise."""
    random = np.random.default_rng(2)
    x = random.integers(0, 30, (40 * RACE_SIZE, 3)).astype(float)
    race = np.arange(len(x)) // RACE_SIZE
    won = [int(i == race[i] * RACE_SIZE + np.argmin(x[race == race[i]][:, :2].sum(axis=1))) for i in range(len(x))]
    data = [(i, [float(v) for v in x[i]], won[i], 3.0 if won[i] else 1.0, int(race[i])) for i in range(len(x))]
    return spark.createDataFrame(data, "i int, x array<double>, label int, weight double, race long")


def stripes(rows, n):
    dealt = rows.repartition(n, "race").sortWithinPartitions("i")
    return dealt.select(array_to_vector("x").alias("features"), "label", "weight", "race")


def folder(spark):
    return new_attempt(store_root(spark, "boosting"))


def values(rows):
    got = [(r["x"], r["label"], r["weight"]) for r in rows.collect()]
    return np.array([g[0] for g in got]), np.array([g[1] for g in got], float), np.array([g[2] for g in got])


def test_forests_keep_the_place_of_each_row_in_their_trees(spark):
    assert models.build_estimator("random_forest", "random_forest", {}, "w", 1.0).getCacheNodeIds()


def test_a_large_forest_grows_in_groups_and_reloads(spark, rows, monkeypatch):
    monkeypatch.setattr(models, "FOREST_ROWS", 100)
    fits = []
    fit_once = RandomForestClassifier._fit
    monkeypatch.setattr(RandomForestClassifier, "_fit", lambda self, r: fits.append(self.getNumTrees()) or fit_once(self, r))
    data = stripes(rows, 1).withColumn("label", F.col("label").cast("double"))
    forest = models.fit_forest(RandomForestClassifier(numTrees=11, seed=1), data, 40 * RACE_SIZE)
    assert sorted(fits) == [2, 3, 3, 3] and forest.getNumTrees == 11 == len(forest.trees)
    assert len({tree.toDebugString.split("\n", 1)[1] for tree in forest.trees}) == 11
    path = folder(spark)
    forest.write().save(path)
    both = [[r["probability"][1] for r in m.transform(data).collect()] for m in (forest, RandomForestClassificationModel.load(path))]
    assert both[0] == both[1]
    label = [r["label"] for r in data.collect()]
    assert np.mean([p for p, y in zip(both[0], label) if y]) > 0.5 > np.mean([p for p, y in zip(both[0], label) if not y])


def seasons(spark, changed=None):
    """Invented results of four seasons; the first has no winner, and the front of the grid mostly wins."""
    random = np.random.default_rng(5)
    out = []
    for year in range(2018, 2022):
        for race in range(6):
            grid = random.permutation(6) + 1
            winner = 0 if year == 2018 else 1 + int(random.random() < 0.3)
            for car in range(6):
                q = float(80 + grid[car] + random.random())
                out.append((1, f"{year}_{race}", year, race, "ABCDEF"[car], car, "T", float(grid[car]), q if year != changed else -q,
                            20.0, 1.0 if grid[car] == winner else 5.0, 99.0))
    return spark.createDataFrame(out, "series_id long, event_code string, year int, round int, Abbreviation string, driver_number int, team string, "
                                      "grid_pos double, q_best_s double, wx_q_air double, finish_pos double, race_pace double")


def test_backtest_uses_earlier_seasons_only(spark):
    found = {r["year"]: r for r in backtest.backtest(seasons(spark), folder(spark)).collect()}
    assert [(y, r["n_train_races"], r["n_races"]) for y, r in sorted(found.items())] == [(2019, 6, 6), (2020, 12, 6), (2021, 18, 6)]
    assert found[2019]["race_top1"] is None
    wins = seasons(spark).where("finish_pos = 1").groupBy("year").agg(F.avg((F.col("grid_pos") == 1).cast("double")).alias("p"))
    assert {r["year"]: r["p"] for r in wins.collect()} == {y: r["grid_top1"] for y, r in found.items()}
    assert all(found[y]["race_top3"] >= found[y]["race_top1"] for y in (2020, 2021))
    assert "race_pace" not in backtest.before_the_start(seasons(spark)).columns
    rows = [backtest.before_the_start(seasons(spark, c)) for c in (None, 2021)]
    scores = [spark.read.parquet(backtest.score_season(r, 2020, folder(spark))).orderBy("event_code", "driver_number").collect() for r in rows]
    assert scores[0] == scores[1]
