"""Running counts and global numbering without funnelling rows into one task.

A window without a partition key, or partitioned by a key that holds a large
share of the rows (such as a model name), sorts everything in one task.  These
helpers split the order into buckets: bucket totals are small and get a running
sum of their own, rows inside a bucket get a running sum per bucket, and the two
are added.  Each task sorts at most one bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets for scores in [0, 1]; values outside are clipped into the end buckets.
SCORE_BUCKETS = 4096
# Hex digits of an MD5 used as its bucket (16**3 = 4096 buckets).
HASH_BUCKET_DIGITS = 3


def score_bucket(score: Column, buckets: int = SCORE_BUCKETS) -> Column:
    clipped = F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0))
    return F.least(F.floor(clipped * F.lit(float(buckets))), F.lit(buckets - 1)).cast("int")


def score_curve(scored: DataFrame, group: list[str], score: str = "proba", label: str = "y_true") -> DataFrame:
    """Per group and distinct score ``t`` (descending): counts at ``t`` and at or above ``t``.

    Output columns: group columns, ``threshold``, ``pos``, ``neg`` (rows at the
    score), ``cum_pos``, ``cum_neg`` (rows scoring at least the threshold), and
    the group totals ``n_pos``, ``n_neg``.  Rows are first collapsed to distinct
    scores with a map-side combine, so ties and duplicates cost nothing.
    """
    pts = (
        scored.groupBy(*group, F.col(score).alias("threshold"))
        .agg(
            F.count_if(F.col(label) == 1).alias("pos"),
            F.count_if(F.col(label) != 1).alias("neg"),
        )
        .withColumn("_bucket", score_bucket(F.col("threshold")))
    )
    totals = pts.groupBy(*group, "_bucket").agg(F.sum("pos").alias("_bpos"), F.sum("neg").alias("_bneg"))
    higher = Window.partitionBy(*group).orderBy(F.col("_bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    everything = Window.partitionBy(*group)
    offsets = totals.select(
        *group,
        "_bucket",
        F.coalesce(F.sum("_bpos").over(higher), F.lit(0)).alias("_opos"),
        F.coalesce(F.sum("_bneg").over(higher), F.lit(0)).alias("_oneg"),
        F.sum("_bpos").over(everything).alias("n_pos"),
        F.sum("_bneg").over(everything).alias("n_neg"),
    )
    inside = Window.partitionBy(*group, "_bucket").orderBy(F.col("threshold").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        pts.join(offsets, group + ["_bucket"])
        .withColumn("cum_pos", F.col("_opos") + F.sum("pos").over(inside))
        .withColumn("cum_neg", F.col("_oneg") + F.sum("neg").over(inside))
        .select(*group, "threshold", "pos", "neg", "cum_pos", "cum_neg", "n_pos", "n_neg")
    )


def number_by_hash(df: DataFrame, hex_col: str, out: str = "position") -> DataFrame:
    """Number rows 1..n by a uniformly distributed lower-case hex text, ascending.

    Rows are bucketed by the first hex digits; the bucket counts get a running
    sum (a table of at most 4096 rows) and rows are numbered inside their bucket.
    Also adds ``total`` = number of rows.
    """
    b = F.substring(F.col(hex_col), 1, HASH_BUCKET_DIGITS)
    tagged = df.withColumn("_hb", b)
    counts = tagged.groupBy("_hb").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_hb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_hb",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        F.sum("_n").over(Window.partitionBy(F.lit(0))).alias("total"),
    )
    inside = Window.partitionBy("_hb").orderBy(F.col(hex_col))
    return (
        tagged.join(offsets, "_hb")
        .withColumn(out, (F.col("_off") + F.row_number().over(inside)).cast("long"))
        .drop("_hb", "_off")
    )
