"""Stored outputs: report tables, and attempts that several processes can publish safely."""

from __future__ import annotations

import os
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

DONE = "_DONE"


def _file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; any other failure to look it up is raised."""
    files, location = _file_system(spark, path)
    return files.exists(location)


def file_identity(spark: SparkSession, path: str) -> str:
    """Path, size and modification time of a file, which change when it is replaced."""
    files, location = _file_system(spark, path)
    found = files.getFileStatus(location)
    return f"{found.getPath()} {found.getLen()} {found.getModificationTime()}"


def new_attempt(folder: str) -> str:
    """A path of its own for one attempt to produce what belongs in ``folder``."""
    return os.path.join(folder, uuid.uuid4().hex)


def publish(spark: SparkSession, attempt: str) -> None:
    """Mark an attempt as complete; until then nobody reads it."""
    files, location = _file_system(spark, os.path.join(attempt, DONE))
    files.create(location).close()


def published(spark: SparkSession, folder: str) -> str | None:
    """The first complete attempt in ``folder``, so that later ones never change what is read."""
    files, location = _file_system(spark, os.path.join(folder, "*", DONE))
    done = [(x.getModificationTime(), x.getPath().getParent().toString()) for x in files.globStatus(location) or []]
    return min(done)[1] if done else None


def write_reports(spark: SparkSession, reports: dict[str, DataFrame], root: str, fmt: str = "parquet") -> DataFrame:
    """Write each report under ``root/<name>`` and list (report, path, rows) of what was stored.

    Row counts are read back from the stored files, so the listing describes
    what landed rather than what was planned.
    """
    listing = []
    for name, df in sorted(reports.items()):
        path = os.path.join(root, name)
        df.write.mode("overwrite").format(fmt).option("header", "true").save(path)
        listing.append((name, path, spark.read.format(fmt).option("header", "true").load(path).count()))
    return spark.createDataFrame(listing, "report string, path string, rows bigint")
