"""Event-grouped splits and the train-only statistics of the feature matrix.

Every statistic here is fitted on training rows only and comes back to the
driver as a handful of numbers per column (a median, a mode, a category list,
a mean and scale), which are then baked into plain pipeline stages.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators.prefix import number_by_hash

SPLIT_SEED = 42
TEST_SIZE = 0.15
VAL_SIZE = 0.15
# Text columns always treated as categorical.
CATEGORICAL_HINTS = ("Abbreviation", "team", "status")
# Rank accuracy of the first, approximate pass of the exact median.
MEDIAN_SKETCH_ACCURACY = 100_000


def split_events(events: DataFrame, key: list[str], seed: int = SPLIT_SEED, test_size: float = TEST_SIZE,
                 val_size: float = VAL_SIZE) -> DataFrame:
    """Assign whole events to ``test``, ``val`` or ``train``.

    Events are ordered by the MD5 of ``"{seed}:" + key values joined by "_"``;
    the first ``ceil(test * G)`` are test, the next ``ceil(val / (1 - test) * R)``
    val, the rest train.  The order depends only on the event itself, so adding
    rows to an event never moves it, and the numbering is bucketed so it never
    runs in a single task.
    """
    text = F.concat(F.lit(f"{seed}:"), F.concat_ws("_", *[F.col(k).cast("string") for k in key]))
    hashed = events.select(*key).distinct().withColumn("_md5", F.md5(text))
    numbered = number_by_hash(hashed, "_md5", "_pos")
    g = F.col("total").cast("double")
    n_test = F.ceil(F.lit(test_size) * g)
    rest = g - n_test
    n_val = F.ceil(F.lit(val_size / (1.0 - test_size)) * rest)
    split = (
        F.when(F.col("_pos") <= n_test, F.lit("test"))
        .when(F.col("_pos") <= n_test + n_val, F.lit("val"))
        .otherwise(F.lit("train"))
    )
    return numbered.select(*key, split.alias("split"))


def split_sizes(g: int, test_size: float = TEST_SIZE, val_size: float = VAL_SIZE) -> tuple[int, int, int]:
    """(train, val, test) event counts for ``g`` events."""
    n_test = math.ceil(test_size * g)
    n_val = math.ceil((val_size / (1.0 - test_size)) * (g - n_test))
    return g - n_test - n_val, n_val, n_test


@dataclass
class FeatureRoles:
    """Categorical and numeric feature columns, each in table order."""

    categorical: list[str]
    numeric: list[str]
    booleans: list[str] = field(default_factory=list)

    def table(self, spark) -> DataFrame:
        rows = [(c, "categorical", i) for i, c in enumerate(self.categorical)]
        rows += [(c, "numeric", i) for i, c in enumerate(self.numeric)]
        schema = "column string, role string, position int"
        return spark.createDataFrame(rows, schema)


def infer_feature_roles(df: DataFrame, exclude: tuple[str, ...], hints: tuple[str, ...] = CATEGORICAL_HINTS) -> FeatureRoles:
    """Text and hinted columns are categorical, all others numeric (booleans as 0/1)."""
    cat, num, boo = [], [], []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        if isinstance(f.dataType, T.StringType) or f.name in hints:
            cat.append(f.name)
        else:
            num.append(f.name)
            if isinstance(f.dataType, T.BooleanType):
                boo.append(f.name)
    return FeatureRoles(cat, num, boo)


def numeric_view(df: DataFrame, roles: FeatureRoles) -> DataFrame:
    """Numeric features as doubles (booleans 0/1), categorical ones as text."""
    cols = [F.col(c).cast("double").alias(c) for c in roles.numeric]
    cols += [F.col(c).cast("string").alias(c) for c in roles.categorical]
    keep = [c for c in df.columns if c not in set(roles.numeric) | set(roles.categorical)]
    return df.select(*keep, *cols)


def exact_medians(df: DataFrame, cols: list[str], accuracy: int = MEDIAN_SKETCH_ACCURACY) -> dict[str, float]:
    """Exact median (mean of the middle two for even counts) of each column's non-null values.

    A quantile sketch brackets each median within a rank window of about
    ``4n / accuracy`` values.  A second pass counts the rows below the bracket
    and each distinct value inside it, and running counts give the middle
    values, so tied values are one row however many there are.  Columns with no
    value are absent from the result.
    """
    if not cols:
        return {}
    eps = 2.0 / accuracy
    qs = F.array(F.lit(max(0.0, 0.5 - eps)), F.lit(min(1.0, 0.5 + eps)))
    first = df.agg(
        *[F.count(c).alias(f"n{i}") for i, c in enumerate(cols)],
        *[F.percentile_approx(F.col(c), qs, accuracy).alias(f"b{i}") for i, c in enumerate(cols)],
    ).first()
    present = [i for i in range(len(cols)) if first[f"n{i}"] > 0]
    if not present:
        return {}
    # Values below the bracket collapse to one row per column, which sorts before the others.
    values = F.explode(F.array(*[
        F.struct(
            F.lit(i).alias("i"), F.lit((first[f"n{i}"] - 1) // 2).alias("k1"), F.lit(first[f"n{i}"] // 2).alias("k2"),
            (F.col(cols[i]) >= first[f"b{i}"][0]).alias("inside"),
            F.when(F.col(cols[i]) >= first[f"b{i}"][0], F.col(cols[i])).alias("x"),
        )
        for i in present
    ]))
    highest = F.create_map(*[x for i in present for x in (F.lit(i), F.lit(first[f"b{i}"][1]))])
    counts = (
        df.select(values.alias("v")).select("v.*").where(F.col("inside").isNotNull())
        .where(~F.col("inside") | (F.col("x") <= highest[F.col("i")]))
        .groupBy("i", "k1", "k2", "inside", "x").agg(F.count(F.lit(1)).alias("n"))
    )
    upto = F.sum("n").over(Window.partitionBy("i").orderBy("inside", "x"))
    ranked = counts.select("i", "k1", "k2", "x", (upto - F.col("n")).alias("low"), upto.alias("high"))

    def holds(k: str) -> Column:
        return (F.col("low") <= F.col(k)) & (F.col(k) < F.col("high"))

    middle = ranked.groupBy("i").agg(F.max(F.when(holds("k1"), F.col("x"))).alias("a"), F.max(F.when(holds("k2"), F.col("x"))).alias("b"))
    return {cols[r["i"]]: (r["a"] + r["b"]) / 2.0 for r in middle.collect()}


def categorical_modes(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: most frequent non-null text (smallest text on ties) and its count."""
    if not cols:
        return df.sparkSession.createDataFrame([], "column string, fill_value string, freq bigint")
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cols])).alias("_kv")
    ).select("_kv.column", "_kv.value").where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("freq"))
    best = counts.groupBy("column").agg(
        F.min_by(F.struct("value", "freq"), F.struct(-F.col("freq"), F.col("value"))).alias("_m")
    )
    return best.select("column", F.col("_m.value").alias("fill_value"), F.col("_m.freq").alias("freq"))


def category_lists(df: DataFrame, cols: list[str], modes: dict[str, str]) -> DataFrame:
    """Per column: distinct mode-filled training values with their 0-based slot in binary order."""
    if not cols:
        return df.sparkSession.createDataFrame([], "column string, category string, slot int")
    filled = [F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c), F.lit(modes.get(c))).alias("category")) for c in cols]
    long = df.select(F.explode(F.array(*filled)).alias("_kv")).select("_kv.column", "_kv.category")
    distinct = long.where(F.col("category").isNotNull()).distinct()
    w = Window.partitionBy("column").orderBy("category")
    return distinct.withColumn("slot", (F.row_number().over(w) - 1).cast("int"))


def numeric_scales(df: DataFrame, cols: list[str], medians: dict[str, float]) -> dict[str, tuple[float, float]]:
    """Per column: mean and population std of median-filled values (scale 1.0 when the std is 0)."""
    if not cols:
        return {}
    filled = {c: F.coalesce(F.col(c), F.lit(float(medians[c]))) for c in cols}
    row = df.agg(
        *[F.avg(filled[c]).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(filled[c]).alias(f"s{i}") for i, c in enumerate(cols)],
    ).first()
    out = {}
    for i, c in enumerate(cols):
        sd = row[f"s{i}"] or 0.0
        out[c] = (row[f"m{i}"], sd if sd != 0 else 1.0)
    return out


def constant_features(df: DataFrame, categories: dict[str, list[str]], numeric: list[str],
                      medians: dict[str, float]) -> list[tuple[str, str]]:
    """Encoded features that take one value on every training row, as (feature, kind).

    An indicator is constant when its column has a single training category; a
    numeric feature when its filled minimum equals its maximum.
    """
    out = [(f"{c}={cats[0]}", "indicator") for c, cats in categories.items() if len(cats) == 1]
    if numeric:
        filled = {c: F.coalesce(F.col(c), F.lit(float(medians[c]))) for c in numeric}
        row = df.agg(
            *[F.min(filled[c]).alias(f"lo{i}") for i, c in enumerate(numeric)],
            *[F.max(filled[c]).alias(f"hi{i}") for i, c in enumerate(numeric)],
        ).first()
        out += [(c, "numeric") for i, c in enumerate(numeric) if row[f"lo{i}"] == row[f"hi{i}"]]
    return out
