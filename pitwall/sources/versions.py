"""Stores that keep every version: writing adds a batch beside the older ones and never changes them.

A store holds groups of rows, such as sessions or events.  ``rows`` has one folder
per batch, partitioned by series and year; ``groups`` lists which groups a batch
holds, and is written last, so a batch counts only once it is whole.  Readers take
each group's rows from the latest batch that lists it.  A result read earlier stays
readable, and processes that write at the same time don't touch each other's files.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.sources.stores import path_exists

PARTITIONS = ("series_id", "year")


def add_batch(rows: DataFrame, path: str, key: list[str], groups: DataFrame | None = None) -> None:
    """Store ``rows`` so that each of their groups replaces what the store holds of it.

    ``key`` names a group and must contain the partition columns and ``round``.
    ``groups`` may list the replaced groups, with further columns of the caller;
    groups without rows become empty.
    """
    batch = f"batch={uuid.uuid4().hex}"
    target = os.path.join(path, "rows", batch)
    rows.repartition(*PARTITIONS, "round").sortWithinPartitions(*PARTITIONS, "round").write.partitionBy(*PARTITIONS).parquet(target)
    if groups is None:
        groups = rows.sparkSession.read.schema(rows.schema).parquet(target).select(*key).distinct()
    groups.withColumn("stored_at", F.current_timestamp()).coalesce(1).write.parquet(os.path.join(path, "groups", batch))


def latest_groups(spark: SparkSession, path: str, key: list[str]) -> DataFrame | None:
    """Each group's latest listing, with the ``batch`` that holds it; None if nothing was stored."""
    listing = os.path.join(path, "groups")
    if not path_exists(spark, listing):
        return None
    found = spark.read.parquet(listing)
    others = [c for c in found.columns if c not in key]
    newest = F.max_by(F.struct(*others), F.struct("stored_at", "batch")).alias("newest")
    return found.groupBy(*key).agg(newest).select(*key, *(F.col("newest")[c].alias(c) for c in others))


def read_latest(spark: SparkSession, path: str, schema: T.StructType, key: list[str]) -> DataFrame:
    """The store's current rows under their schema; an empty table if nothing was stored."""
    groups = latest_groups(spark, path, key)
    batches = [r["batch"] for r in groups.select("batch").distinct().collect()] if groups else []
    if not batches:
        return spark.createDataFrame([], schema)
    base = os.path.join(path, "rows")
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.StringType())])).option("basePath", base)
    stored = rows.parquet(*(os.path.join(base, f"batch={b}") for b in batches))
    return stored.join(groups.select(*key, "batch"), [*key, "batch"], "left_semi").select(*schema.fieldNames())
