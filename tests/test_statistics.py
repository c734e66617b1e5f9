"""Training statistics and calibration fits against brute-force versions in plain Python.

The training table at sf0.01 has a few hundred rows, so the train split is
collected here and every statistic recomputed directly.
"""

import hashlib
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pitwall.operators import calibration as cal
from pitwall.plans import modeling, scoring
from pitwall.plans import training as tr
from pitwall.sources.tables import read_table


@pytest.fixture(scope="module")
def data(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def table(spark, data):
    laps, results, weather = (read_table(spark, data, t) for t in ("lap_times", "session_results", "weather_samples"))
    return tr.training_table(laps, results, weather).checkpoint(eager=True)


def brute_split(events: list[tuple[int, str]]) -> dict[tuple[int, str], str]:
    order = sorted(events, key=lambda e: hashlib.md5(f"42:{e[0]}_{e[1]}".encode()).hexdigest())
    g = len(order)
    n_test = math.ceil(0.15 * g)
    n_val = math.ceil((0.15 / 0.85) * (g - n_test))
    return {e: "test" if i < n_test else "val" if i < n_test + n_val else "train" for i, e in enumerate(order)}


@pytest.fixture(scope="module")
def train_pd(table):
    pdf = table.toPandas()
    pdf.attrs["string_columns"] = [n for n, t in table.dtypes if t == "string"]
    split = brute_split(sorted({(int(a), b) for a, b in zip(pdf["series_id"], pdf["event_code"])}))
    pdf["split"] = [split[(int(a), b)] for a, b in zip(pdf["series_id"], pdf["event_code"])]
    train = pdf[pdf["split"] == "train"].reset_index(drop=True)
    train.attrs["string_columns"] = pdf.attrs["string_columns"]
    return train


def roles(train_pd):
    text = set(train_pd.attrs["string_columns"])
    cat = [c for c in train_pd.columns if c not in ("is_winner", "event_code", "split") and c in text]
    num = [c for c in train_pd.columns if c not in ("is_winner", "event_code", "split") and c not in cat]
    return cat, num


def test_grouped_split(spark, data, table):
    got = {(r["series_id"], r["event_code"]): r["split"] for r in modeling.grouped_split(spark, data).collect()}
    events = sorted({(r["series_id"], r["event_code"]) for r in table.select("series_id", "event_code").collect()})
    assert got == brute_split(events)


def test_class_weights(spark, data, train_pd):
    r = modeling.class_weights(spark, data).first()
    pos = int((train_pd["is_winner"] == 1).sum())
    n = len(train_pd)
    assert (r["n_train"], r["n_pos"], r["n_neg"]) == (n, pos, n - pos)
    assert r["pos_weight"] == pytest.approx((n - pos) / pos)
    assert r["weight_pos"] == pytest.approx(n / (2 * pos))


def test_medians_modes_scales(spark, data, train_pd):
    cat, num = roles(train_pd)
    values = {c: pd.to_numeric(train_pd[c].astype("float64"), errors="coerce") for c in num}
    medians = {r["column"]: r["fill_value"] for r in modeling.impute_numeric(spark, data).collect()}
    want = {c: float(np.median(v.dropna())) for c, v in values.items() if v.notna().any()}
    assert medians.keys() == want.keys()
    assert all(medians[c] == pytest.approx(want[c]) for c in want)

    modes = {r["column"]: (r["fill_value"], r["freq"]) for r in modeling.impute_categorical(spark, data).collect()}
    for c in cat:
        counts = train_pd[c].dropna().value_counts()
        if counts.empty:
            assert c not in modes
            continue
        top = counts.max()
        best = sorted(v for v, k in counts.items() if k == top)[0]
        assert modes[c] == (best, top)

    scales = {r["column"]: (r["mean"], r["scale"]) for r in modeling.standardize_numeric(spark, data).collect()}
    for c, m in want.items():
        filled = values[c].fillna(m)
        sd = float(filled.std(ddof=0))
        assert scales[c][0] == pytest.approx(float(filled.mean()))
        assert scales[c][1] == pytest.approx(sd if sd != 0 else 1.0)


def test_categories_constants_layout(spark, data, train_pd):
    cat, num = roles(train_pd)
    modes = {}
    for c in cat:
        counts = train_pd[c].dropna().value_counts()
        if not counts.empty:
            modes[c] = sorted(v for v, k in counts.items() if k == counts.max())[0]
    cats = {c: sorted(set(train_pd[c].fillna(modes[c]))) for c in modes}
    got = {}
    for r in modeling.one_hot_encode(spark, data).collect():
        got.setdefault(r["column"], []).append((r["slot"], r["category"]))
    assert {c: [v for _, v in sorted(x)] for c, x in got.items()} == cats

    medians = {r["column"]: r["fill_value"] for r in modeling.impute_numeric(spark, data).collect()}
    constant = {f"{c}={v[0]}" for c, v in cats.items() if len(v) == 1}
    for c in num:
        if c in medians:
            filled = pd.to_numeric(train_pd[c].astype("float64")).fillna(medians[c])
            if filled.min() == filled.max():
                constant.add(c)
    assert {r["feature"] for r in modeling.drop_constant_features(spark, data).collect()} == constant

    encoded = [f"{c}={v}" for c in cat if c in cats for v in cats[c]] + [c for c in num if c in medians]
    layout = [r["feature"] for r in modeling.assemble_features(spark, data).orderBy("position").collect()]
    assert layout == [f for f in encoded if f not in constant]


def _val_scores(spark, data):
    return scoring.validation_rows(scoring.scored(spark, data)).toPandas()


def brute_platt(f: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Platt's sigmoid fit by plain Newton iterations on the row-level log loss."""
    n1, n0 = y.sum(), len(y) - y.sum()
    t = np.where(y == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    a, b = 0.0, math.log((n0 + 1) / (n1 + 1))
    for _ in range(200):
        p = 1 / (1 + np.exp(a * f + b))
        g = np.array([((t - p) * f).sum(), (t - p).sum()])
        w = p * (1 - p)
        h = np.array([[(w * f * f).sum(), (w * f).sum()], [(w * f).sum(), w.sum()]]) + 1e-12 * np.eye(2)
        step = np.linalg.solve(h, -g)
        a, b = a + step[0], b + step[1]
        if abs(step).sum() < 1e-12:
            break
    return a, b


def test_platt_against_brute_force(spark, data):
    val = _val_scores(spark, data)
    got = {r["model"]: (r["n_val"], r["a"], r["b"]) for r in scoring.calibrate_sigmoid(spark, data).collect()}
    assert got
    for model, (n, a, b) in got.items():
        rows = val[val["model"] == model]
        wa, wb = brute_platt(rows["proba"].to_numpy(), rows["y_true"].to_numpy())
        assert n == len(rows)
        assert a == pytest.approx(wa, rel=1e-4, abs=1e-6)
        assert b == pytest.approx(wb, rel=1e-4, abs=1e-6)


def brute_isotonic(x: np.ndarray, y: np.ndarray) -> dict[float, float]:
    """Pool adjacent violators over distinct scores, weighted by their counts."""
    df = pd.DataFrame({"x": x, "y": y}).groupby("x")["y"].agg(["sum", "count"]).sort_index()
    blocks = []
    for xv, s, c in zip(df.index, df["sum"], df["count"]):
        blocks.append([[xv], s, c])
        while len(blocks) > 1 and blocks[-2][1] / blocks[-2][2] > blocks[-1][1] / blocks[-1][2]:
            xs, s2, c2 = blocks.pop()
            blocks[-1][0] += xs
            blocks[-1][1] += s2
            blocks[-1][2] += c2
    return {xv: s / c for xs, s, c in blocks for xv in xs}


def test_isotonic_against_brute_force(spark, data):
    val = _val_scores(spark, data)
    got = scoring.calibrate_isotonic(spark, data).toPandas()
    for model, rows in val.groupby("model"):
        want = brute_isotonic(rows["proba"].to_numpy(), rows["y_true"].to_numpy())
        mine = got[got["model"] == model]
        assert len(mine) == len(want)
        for p, c in zip(mine["proba"], mine["calibrated"]):
            assert c == pytest.approx(want[p], abs=1e-9)


def test_platt_params_apply(spark):
    # Made-up scores: one model, both classes present.
    rows = [("m", 1, 1, "e", i, int(i % 4 == 0), (i % 10) / 10.0) for i in range(40)]
    s = spark.createDataFrame(rows, "model string, run_id bigint, series_id bigint, event_code string, driver_number int, y_true int, proba double")
    params = cal.fit_platt(s)
    out = cal.apply_platt(s, params).agg(F.min("proba"), F.max("proba")).first()
    assert 0.0 < out[0] <= out[1] < 1.0
