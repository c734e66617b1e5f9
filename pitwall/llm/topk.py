"""Exact top-k inner products over norm-sorted vectors.

An inner product is at most the product of the two lengths, so candidates are
read from the longest down until the rest cannot reach a query's k-th best
score.  Vectors are rotated so that their first dimensions carry most of their
length: a partial sum over these plus the product of the remaining lengths
bounds the score closely (Cauchy-Schwarz), and only candidates within the bound
are scored in full, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.tables import stored

# Queries compared at once, candidates per task row, and the longest vectors that set first limits.
QUERY_BLOCK = 1024
CANDIDATE_SLICE = 8192
HEAD = 2048
# Candidates scored between two updates of the limits.
STEP = 1024


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(id, vector) with every component x as floor(scale * x), so that scores are exact.

    ``vectors`` has columns id and vector.  Vectors that are null or empty, or
    hold a null or non-finite component, take no part.  Rows that repeat an id
    count once, with the smallest vector.
    """
    number = lambda x: x.cast("double")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(number(x)) & (F.abs(number(x)) < float("inf")))
    whole = F.transform("vector", lambda x: F.floor(number(x) * scale).cast("long"))
    usable = vectors.where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite)
    return usable.select("id", whole.alias("vector")).groupBy("id").agg(F.min("vector").alias("vector"))


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Rows of whole numbers, shorter vectors filled with zeros."""
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _best(score: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    best = np.lexsort((ids, -score))[:k]
    return score[best], ids[best]


class Search:
    """The top k of a block of queries over candidates offered in any number of steps."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, rotation: np.ndarray, k: int):
        self.ids, self.queries, self.rotation, self.k = ids, queries, rotation, k
        self.turned = queries @ rotation
        self.leading = max(rotation.shape[0] // 4, 1)
        self.length = np.sqrt((self.turned**2).sum(axis=1))
        self.rest = np.sqrt((self.turned[:, self.leading:] ** 2).sum(axis=1))
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in ids]
        self.least = np.full(len(ids), -np.inf)

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score candidates, longest first."""
        turned = vectors @ self.rotation
        length = np.sqrt((turned**2).sum(axis=1))
        order = np.lexsort((ids, -length))
        ids, vectors, turned, length = ids[order], vectors[order], turned[order], length[order]
        rest = np.sqrt((turned[:, self.leading:] ** 2).sum(axis=1))
        for a in range(0, len(ids), STEP):
            # Room for rounding errors of the rotated vectors.
            slack = 0.5 + 1e-9 * self.length * length[a]
            open_queries = np.flatnonzero(self.length * length[a] >= self.least - slack)
            if not len(open_queries):
                break
            b = a + STEP
            partial = self.turned[open_queries, : self.leading] @ turned[a:b, : self.leading].T
            bound = partial + np.outer(self.rest[open_queries], rest[a:b])
            within = (bound >= (self.least - slack)[open_queries, None]) & (self.ids[open_queries, None] != ids[None, a:b])
            for i, near in zip(open_queries, within, strict=True):
                own = a + np.flatnonzero(near)
                if len(own):
                    score, found = self.found[i]
                    score = np.concatenate([score, vectors[own] @ self.queries[i]])
                    self.found[i] = _best(score, np.concatenate([found, ids[own]]), self.k)
                    if len(self.found[i][0]) == self.k:
                        self.least[i] = self.found[i][0][-1]


def rotation_of(vectors: DataFrame, width: int) -> np.ndarray:
    """The right singular vectors of all rows, strongest first, from their summed outer products."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _matrix(batch.column("vector"), width).astype(float)
            total += rows.T @ rows
        yield pa.record_batch({"row": pa.array(np.arange(width)), "sums": pa.array(list(total), pa.list_(pa.float64()))})

    sums = vectors.select("vector").mapInArrow(products, "row long, sums array<double>")
    summed = sums.groupBy("row").agg(*(F.sum(F.col("sums")[i]).alias(f"c{i}") for i in range(width))).orderBy("row")
    moments = np.array([r[1:] for r in summed.collect()], float).reshape(width, width)
    return np.linalg.eigh(moments)[1][:, ::-1]


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest inner products with the other vectors.

    ``vectors`` is a result of quantised(); equal scores rank by the smaller id.
    Vectors of different widths are compared over their common part.  Blocks of
    queries meet slices of candidates in tasks of bounded size.
    """
    vectors = stored(vectors)
    n, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = width or 1
    rotation = rotation_of(vectors, width) if n else np.eye(width)
    slices = -(-n // CANDIDATE_SLICE) or 1
    blocks = -(-vectors.where(is_query).count() // QUERY_BLOCK) or 1
    longest = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    head = vectors.orderBy(longest.desc(), "id").limit(HEAD).toArrow()
    head_ids = head.column("id").to_numpy()
    head_rows = _matrix(head.column("vector").combine_chunks(), width) if n else np.zeros((0, width), np.int64)

    def grouped(rows: DataFrame, groups: int, name: str) -> DataFrame:
        return rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(groups)).alias(name)).agg(
            F.collect_list(F.struct("id", "vector")).alias(f"{name}_rows"))

    # Blocks are copied to every slice, which the planner's estimate of their size leaves out; a
    # merge join keeps it from sending all copies through the driver.
    pairs = (
        grouped(vectors.where(is_query), blocks, "block")
        .withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))))
        .join(grouped(vectors, slices, "slice").hint("merge"), "slice")
    )

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, own in zip(batch.column("block_rows"), batch.column("slice_rows"), strict=True):
                queries, own = block.values, own.values
                search = Search(queries.field("id").to_numpy(), _matrix(queries.field("vector"), width), rotation, k)
                # The longest vectors of all set the limits; the slice may hold some of them again.
                search.offer(head_ids, head_rows)
                ids = own.field("id").to_numpy()
                new = ~np.isin(ids, head_ids)
                search.offer(ids[new], _matrix(own.field("vector"), width)[new])
                yield pa.record_batch({
                    "query_id": pa.array(np.repeat(search.ids, [len(x[0]) for x in search.found])),
                    "vec_id": pa.array(np.concatenate([x[1] for x in search.found])),
                    "score": pa.array(np.concatenate([x[0] for x in search.found])),
                })

    found = pairs.select("block_rows", "slice_rows").mapInArrow(searched, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
