"""Connected components of a link table, and groups cut into parts of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); component is its smallest reachable node.

    Each round points the larger neighbours of a node to its smallest one, then
    the smaller ones, which keeps every link's ends connected and shortens paths
    until each node hangs on its component's smallest.  Rounds grow with the
    logarithm of the longest path, and a node's links are never gathered.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        down = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = down.groupBy("a").agg(F.min("b").alias("low"))
        links = stored(
            down.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(least.select("a", F.col("low").alias("b"))).distinct()
        )
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if now == before:
            roots = links.select("b").distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("b", "b"))
        before = now


def parts(members: DataFrame, key: list[str], item: str, most: int) -> DataFrame:
    """Rows of each group of two or more, cut so that any two of them meet in a part of about 2 * ``most``.

    A group within ``most`` rows is one part.  A larger one is dealt into chunks
    by a hash of ``item``, and every pair of chunks is a part, so its rows are
    repeated once per chunk and no task holds the group.  Adds column ``part``.
    """
    sizes = members.groupBy(*key).agg(F.count("*").alias("_n")).where("_n > 1")
    chunks = F.ceil(F.col("_n") / most).cast("int")
    own = F.pmod(F.xxhash64(item), F.col("_chunks")).cast("int")
    other = F.explode(F.when(F.col("_chunks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("_chunks") - 1), lambda x: x != F.col("_own"))))
    return (
        members.join(sizes, key).withColumn("_chunks", chunks).withColumn("_own", own).withColumn("_other", other)
        .withColumn("part", F.least("_own", "_other") * F.col("_chunks") + F.greatest("_own", "_other"))
        .drop("_n", "_chunks", "_own", "_other")
    )
