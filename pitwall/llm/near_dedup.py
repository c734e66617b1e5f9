"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

Documents with equal sets of five-word shingles are one class, and only one of
them is compared.  Bands of its minima put it into buckets with likely
duplicates.  Within a bucket, packed low bits of the minima estimate similarity
by bit counts, corrected for chance matches, which leaves small clusters.  Only
clusters are compared on full sets.  Both comparisons return the links that
join a group, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import Words, byte_table, mix, small, text_slices
from pitwall.llm.components import components, parts
from pitwall.llm.tables import stored

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.75

# Two documents at the least similarity share none of the 32 bands once in 200,000 times.
BANDS, BAND_ROWS = 32, 4
MINIMA = BANDS * BAND_ROWS
LOW_BITS = 4
# Estimates err by 0.04 (one standard deviation), so this loses no pair at the least similarity.
LEAST_ESTIMATE = 0.55

# Rows of a chunk of a large bucket or cluster; two chunks meet in one task.
BUCKET_CHUNK = 2048
CLUSTER_CHUNK = 256

_VISIBLE = byte_table((0, 8), (14, 31), (33, 255))
_ODD = mix(np.arange(1, MINIMA + 1, dtype=np.uint64)) | np.uint64(1)
_PLACE = _ODD[:SHINGLE_WORDS]
_EACH_NIBBLE = np.uint64(0x1111111111111111)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted 64-bit codes of every text's distinct shingles.

    A text of fewer than five words is one shingle; one without words has none.
    """
    for start, stop, data, offsets in text_slices(texts):
        words = Words(data, offsets, _VISIBLE)
        code = words.hashes()
        size = max(len(code) - SHINGLE_WORDS + 1, 0)
        shingles = np.zeros(size, np.uint64)
        for i in range(SHINGLE_WORDS):
            shingles += code[i: i + size] * _PLACE[i]
        shingles = mix(shingles)
        edges = np.concatenate([[0], np.cumsum(np.bincount(words.row, minlength=stop - start))])
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(shingles[a: b - SHINGLE_WORDS + 1])
            else:
                short = (code[a:b] * _PLACE[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield mix(np.array([short] if b > a else [], np.uint64))


def set_key(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that tell sets apart, as two signed numbers."""
    sums = np.array([shingles.sum(dtype=np.uint64), mix(shingles ^ _ODD[0]).sum(dtype=np.uint64)], np.uint64)
    return tuple(sums.view(np.int64).tolist())


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each hash function."""
    least = np.full(MINIMA, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 2048):
        np.minimum(least, np.multiply.outer(_ODD, shingles[i: i + 2048]).min(axis=1), out=least)
    return mix(least)


def packed_low_bits(least: np.ndarray) -> bytes:
    low = (least & np.uint64(2**LOW_BITS - 1)).astype(np.uint8)
    return (low[0::2] | low[1::2] << LOW_BITS).tobytes()


def estimates(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated similarity of packed signatures, rows of 64-bit words, to one of them."""
    differ = others ^ one
    differ |= differ >> np.uint64(2)
    differ |= differ >> np.uint64(1)
    equal = 1 - np.bitwise_count(differ & _EACH_NIBBLE).sum(axis=1) / MINIMA
    chance = 2.0**-LOW_BITS
    return (equal - chance) / (1 - chance)


def joining_links(n: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links from the first member of each connected group among ``n`` rows to its others.

    ``alike(i, rest)`` flags the rows of ``rest`` that row i is linked with.
    Rows already reached are not compared again.
    """
    links, rest = [], np.arange(n)
    while len(rest) > 1:
        root, rest = int(rest[0]), rest[1:]
        waiting = [root]
        while waiting and len(rest):
            near = alike(waiting.pop(), rest)
            found, rest = rest[near].tolist(), rest[~near]
            links += [(root, x) for x in found]
            waiting += found
    return links


def sketches(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, key_a, key_b, bits, bands) of every document's whole text."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = mix(np.arange(BANDS, dtype=np.uint64))
        for batch in small(batches):
            size, keys, bits, bands = [], [], [], []
            for shingles in shingle_sets(batch.column("text")):
                least = minima(shingles)
                size.append(len(shingles))
                keys.append(set_key(shingles))
                bits.append(packed_low_bits(least))
                rows = (least.reshape(BANDS, BAND_ROWS) * _ODD[:BAND_ROWS]).sum(axis=1, dtype=np.uint64)
                bands.append(mix(rows + seeds).view(np.int64))
            keys = np.array(keys, np.int64).reshape(-1, 2)
            yield pa.record_batch([
                batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1]),
                pa.array(bits, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
            ], ["doc_id", "n_shingles", "key_a", "key_b", "bits", "bands"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(
        sketched, "doc_id long, n_shingles long, key_a long, key_b long, bits binary, bands array<long>")


def _links(groups: DataFrame, find: Callable[[pa.StructArray], list[tuple[int, int]]]) -> DataFrame:
    """Links (a, b) between nodes; ``find`` returns them as positions in each row's list ``members``."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for row in batch.column("members"):
                node = row.values.field("node").to_numpy()
                for i, j in find(row.values):
                    a.append(node[i])
                    b.append(node[j])
            yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return groups.select("members").mapInArrow(linked, "a long, b long")


def _alike_by_bits(members: pa.StructArray) -> list[tuple[int, int]]:
    bits = np.frombuffer(b"".join(members.field("bits").to_pylist()), np.uint64).reshape(len(members), -1)
    return joining_links(len(members), lambda i, rest: estimates(bits[i], bits[rest]) >= LEAST_ESTIMATE)


def _alike_by_sets(members: pa.StructArray) -> list[tuple[int, int]]:
    sets = list(shingle_sets(members.field("text")))
    sizes = np.array([len(x) for x in sets])
    edges = np.concatenate([[0], np.cumsum(sizes)])
    kinds, every = np.unique(np.concatenate(sets), return_inverse=True)
    held = np.zeros(len(kinds), bool)

    def alike(i: int, rest: np.ndarray) -> np.ndarray:
        own = every[edges[i]: edges[i + 1]]
        held[own] = True
        shared = np.add.reduceat(held[every], edges[:-1], dtype=np.int64)[rest]
        held[own] = False
        return shared >= LEAST_SIMILARITY * (sizes[i] + sizes[rest] - shared)

    return joining_links(len(sets), alike)


def duplicate_groups(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``documents``.

    Documents whose shingle sets have a Jaccard similarity of 0.75 or more are
    linked; ``component_id`` is the smallest id reachable over links and is kept.
    Documents without words, or without an id, are linked with nothing and kept.
    Rows that repeat an id each get a row; links of one hold for all of them.
    """
    sketch = stored(sketches(documents))
    classes = sketch.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = stored(classes.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("node")))

    # Likely duplicates: one row per class and band.
    one = classes.withColumnRenamed("node", "doc_id")
    compared = sketch.join(one, ["doc_id", "key_a", "key_b"]).dropDuplicates(["doc_id", "key_a", "key_b"])
    compared = stored(compared.select(F.col("doc_id").alias("node"), "key_a", "key_b", "bits", "bands"))
    buckets = parts(compared.select("node", F.explode("bands").alias("band")), ["band"], "node", BUCKET_CHUNK)
    buckets = buckets.join(compared.select("node", "bits"), "node").groupBy("band", "part")
    likely = components(_links(buckets.agg(F.collect_list(F.struct("node", "bits")).alias("members")), _alike_by_bits))

    # Confirmed duplicates: whole texts of the clusters only.
    clusters = stored(parts(likely, ["component"], "node", CLUSTER_CHUNK))
    texts = documents.select(F.col("doc_id").cast("long").alias("node"), "text").join(clusters, "node")
    clusters = texts.groupBy("component", "part").agg(F.collect_list(F.struct("node", "text")).alias("members"))
    confirmed = components(_links(clusters, _alike_by_sets))

    labels = classes.join(confirmed, "node", "left").select("key_a", "key_b", F.coalesce("component", "node").alias("label"))
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("label")).otherwise(F.col("doc_id"))
    return (
        sketch.select("doc_id", "n_shingles", "key_a", "key_b").join(labels, ["key_a", "key_b"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def keep_one_each(documents: DataFrame) -> DataFrame:
    """The documents without near duplicates: one of each group stays, with all columns.

    Of rows that repeat both id and text one stays; documents without an id all stay.
    """
    ids = duplicate_groups(documents).groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
    ids = stored(ids.where("NOT kept OR rows > 1"))
    repeated = ids.where("kept").select("doc_id")
    once = documents.join(ids.select("doc_id"), "doc_id", "left_anti")
    again = documents.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.select(documents.columns).unionByName(again.select(documents.columns))
