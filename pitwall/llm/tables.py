"""Reading the input tables, keeping intermediate ones, and choosing labelled samples."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import store_root


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write a table to the shared folder and read it back.

    This cuts lineage on storage that every executor sees, and the reread table
    has a known size, so the planner broadcasts it only when it is small.
    """
    return scratch_table(df).rows


@dataclass(frozen=True)
class ScratchTable:
    """A table in a folder of its own under the shared folder, which its maker can remove."""

    rows: DataFrame
    path: str

    def remove(self) -> None:
        """Delete the folder; only for tables that no later result reads."""
        spark = self.rows.sparkSession
        location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(location, True)


def scratch_table(df: DataFrame) -> ScratchTable:
    """Like stored(), for a step of a loop that is needed only until the next one is stored."""
    path = store_root(df.sparkSession, "llm", uuid.uuid4().hex)
    df.write.parquet(path)
    return ScratchTable(df.sparkSession.read.schema(df.schema).parquet(path), path)


def id_remainder(column: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``; ids of null count as the text "null"."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("null")).cast("binary")) % divisor


def labelled_sample(rows: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """The rows of at most ``limit`` labelled ids, chosen by a hash of the id, with their ``label``.

    The choice does not depend on row order or on the number of partitions.
    Only ids and labels are ranked and broadcast, never texts.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    return rows.join(F.broadcast(chosen), "doc_id")
