"""Spark session settings and the shared storage root.

Jobs that persist data (landed sessions, models, splits, reports) or cut
lineage write under the folder the cluster names in ``spark.checkpoint.dir``.
It is read from the session, never invented here.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution (runtime join choice,
# partition coalescing, skew splitting), exact ANSI arithmetic, and UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(app: str = "pitwall", cores: int | str = "*", shuffle_partitions: int = 8,
                  checkpoint: str | None = None) -> SparkSession:
    """A local session with the recommended settings, for tests and single-machine runs.

    ``checkpoint`` names the shared folder for stored outputs and lineage cuts
    when the environment does not already set ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    if checkpoint:
        builder = builder.config("spark.checkpoint.dir", checkpoint)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises if the session has none."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that store data need a shared folder")
    spark.sparkContext.setCheckpointDir(d)
    return d


# Optional session setting naming the folder for stored outputs; by default they
# go under the shared checkpoint folder.
STORE_DIR_CONF = "pitwall.store.dir"


def store_root(spark: SparkSession, *parts: str) -> str:
    """A folder for stored outputs: ``pitwall.store.dir``, else ``<spark.checkpoint.dir>/pitwall``."""
    checkpoint_dir(spark)
    base = spark.conf.get(STORE_DIR_CONF, None) or os.path.join(checkpoint_dir(spark), "pitwall")
    return os.path.join(base, *parts)
