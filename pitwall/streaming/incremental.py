"""Incremental feature builds: only events that are new, changed, or listed for rebuild are computed.

``incremental_feature_build`` is the batch form.  The feature store keeps a digest
of each event's input rows.  Events with race results whose digest the store lacks
are selected, the raw inputs are cut down to them with semi joins before any
aggregation, and the new rows replace their events in the store.

``stream_feature_updates`` drives the same build from a Structured Streaming source
over the sessions that landed: each micro-batch names the events whose results
arrived, and ``foreachBatch`` rebuilds them.  With the ``availableNow`` trigger it
processes everything landed since the last run and stops, its progress kept in the
stream checkpoint.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.features import build_feature_table
from pitwall.sources.landing import read_store
from pitwall.sources.schemas import EVENT_KEY, LAP_TIMES, SESSION_RESULTS, WEATHER_SAMPLES
from pitwall.sources.versions import add_batch, latest_groups, read_latest

EK = list(EVENT_KEY)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """The stored feature table."""
    tables = [spark.createDataFrame([], schema) for schema in (LAP_TIMES, SESSION_RESULTS, WEATHER_SAMPLES)]
    return read_latest(spark, path, build_feature_table(*tables).schema, EK)


def input_digests(tables: list[DataFrame]) -> DataFrame:
    """(event key, digest) of all events: the same for the same input rows, in whatever order they are stored."""
    rows = [t.select(*EK, F.xxhash64(F.lit(i), *t.columns).cast("decimal(38,0)").alias("h")) for i, t in enumerate(tables)]
    summed = reduce(DataFrame.unionByName, rows).groupBy(*EK).agg(F.sum("h").alias("h"), F.count("*").alias("n"))
    return summed.select(*EK, F.concat_ws(" ", "h", "n").alias("digest"))


def events_to_build(spark: SparkSession, tables: list[DataFrame], out_path: str, rebuild: DataFrame | None = None) -> DataFrame:
    """(event key, digest) of events with race results whose inputs are not those in the store, plus the forced rebuilds.

    ``tables`` are laps, results and weather.
    """
    events = input_digests(tables).join(tables[1].where(F.col("session") == "R").select(*EK).distinct(), EK, "left_semi")
    built = latest_groups(spark, out_path, EK)
    if built is None:
        return events
    new = events.join(built.select(*EK, "digest"), [*EK, "digest"], "left_anti")
    return new if rebuild is None else new.unionByName(events.join(rebuild, EK, "left_semi")).distinct()


def incremental_feature_build(spark: SparkSession, laps: DataFrame, results: DataFrame, weather: DataFrame,
                              out_path: str, rebuild: DataFrame | None = None) -> DataFrame:
    """Build the feature rows of new, changed and forced events into ``out_path``; return the store."""
    todo = events_to_build(spark, [laps, results, weather], out_path, rebuild).checkpoint(eager=True)
    if not todo.isEmpty():
        cut = [df.join(todo, EK, "left_semi") for df in (laps, results, weather)]
        add_batch(build_feature_table(*cut), out_path, EK, todo)
    return read_features(spark, out_path)


def stream_feature_updates(spark: SparkSession, landed_root: str, out_path: str, stream_checkpoint: str):
    """Rebuild the events whose race results landed since the last run, then stop.

    ``landed_root`` is a store written by ``sources.landing.ingest_sessions``.
    Returns the finished ``StreamingQuery``.
    """
    results_path = os.path.join(landed_root, "results")
    listed = os.path.join(results_path, "groups")
    arrivals = spark.readStream.schema(spark.read.parquet(listed).schema).parquet(listed)

    def rebuild(batch: DataFrame, batch_id: int) -> None:
        events = batch.where(F.col("session") == "R").select(*EK).distinct()
        if events.isEmpty():
            return
        laps = read_store(spark, os.path.join(landed_root, "laps"), LAP_TIMES)
        res = read_store(spark, results_path, SESSION_RESULTS)
        wx = read_store(spark, os.path.join(landed_root, "weather"), WEATHER_SAMPLES)
        incremental_feature_build(spark, laps, res, wx, out_path, rebuild=events)

    query = (
        arrivals.writeStream.foreachBatch(rebuild)
        .option("checkpointLocation", stream_checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query

