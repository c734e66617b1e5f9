"""Comparing a Spark job with its DuckDB restatement over the same raw tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from pitwall.plans import cleaning, features, modeling, scoring
from pitwall.sources.schemas import TABLES
from pitwall.streaming import live_order

# Query name -> job; the feature table's job has a shorter name than its query.
JOB_MODULES = (features, cleaning, scoring, modeling, live_order)
ALIASES = {"build_feature_table": features.feature_table}


def job(name: str):
    if name in ALIASES:
        return ALIASES[name]
    for m in JOB_MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _key(row: tuple) -> tuple:
    return tuple((x is None, f"{x:.4f}" if isinstance(x, float) else str(x)) for x in row)


def normalize(df: pd.DataFrame) -> list[tuple]:
    cols = sorted(df.columns)
    rows = [tuple(_norm(v) for v in rec) for rec in df[cols].astype(object).itertuples(index=False)]
    return sorted(rows, key=_key)


def _same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def compare(spark_df: pd.DataFrame, duck_df: pd.DataFrame) -> list[str]:
    """Differences between two result tables, compared as multisets (floats to 1e-9)."""
    problems = []
    if sorted(spark_df.columns) != sorted(duck_df.columns):
        problems.append(f"columns differ: {sorted(spark_df.columns)} vs {sorted(duck_df.columns)}")
        return problems
    if len(spark_df) != len(duck_df):
        problems.append(f"row counts differ: {len(spark_df)} vs {len(duck_df)}")
    a, b = normalize(spark_df), normalize(duck_df)
    diff = [(x, y) for x, y in zip(a, b) if len(x) != len(y) or not all(_same(p, q) for p, q in zip(x, y))]
    if diff:
        problems.append(f"{len(diff)} rows differ, first: {diff[:2]}")
    return problems
