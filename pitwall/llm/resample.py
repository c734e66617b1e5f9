"""Importance resampling of documents towards a target collection.

Runs of words fall into hashed buckets.  A bucket weighs as much as it is more
frequent in the target texts than in the documents, and a document as much as its
features together.  Gumbel noise turns "the highest scores" into a draw without
replacement whose chances follow these weights.  The scores are put in order by a
distributed radix sort, so no task and no driver ever holds all of them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.batches import Words, byte_table, small, text_slices
from pitwall.llm.tables import scratch_table

BUCKETS = 10_000
# Documents with fewer words are never drawn.
LEAST_WORDS = 20

# Digits of the radix sort, and the rows that one task puts in order at a time.
DIGIT_BITS = 12
BLOCK_ROWS = 1 << 20

# Digits, letters and all characters beyond ASCII.
_WORD = byte_table((48, 57), (65, 90), (97, 122), (128, 255))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Longer words are hashed one by one.
_LONG_WORD = 64


def _crc_table() -> np.ndarray:
    """What each byte value adds to a CRC-32 (reflected polynomial 0xEDB88320)."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def crc32_after(crc: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of texts that already have ``crc``, each continued by its own stretch of ``data``."""
    order = np.argsort(start - end, kind="stable")  # longest first
    length = (end - start)[order]
    out = crc[order]
    n_long = int(np.searchsorted(-length, -_LONG_WORD))
    for i in range(n_long):
        at = order[i]
        out[i] = zlib.crc32(data[start[at]: end[at]].tobytes(), int(out[i]))
    state, place, length = ~out[n_long:], start[order[n_long:]], length[n_long:]
    for i in range(int(length[0]) if len(length) else 0):
        live = int(np.searchsorted(-length, -i))
        state[:live] = _CRC[(state[:live] ^ data[place[:live] + i]) & 255] ^ (state[:live] >> 8)
    out[n_long:] = ~state
    back = np.empty_like(out)
    back[order] = out
    return back


def _features(data: np.ndarray, offsets: np.ndarray, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, bucket) of all runs of one word, then of two, up to ``longest`` words."""
    words = Words(data, offsets, _WORD)
    text = np.append(_LOWER[data], np.uint8(32))
    first, crc = np.arange(len(words.start)), np.zeros(len(words.start), np.uint32)
    for more in range(longest):
        if more:
            inside = first + more < len(words.start)
            inside[inside] = words.row[first[inside] + more] == words.row[first[inside]]
            first, crc = first[inside], crc[inside]
            space = np.full(len(first), len(data))
            crc = crc32_after(crc, text, space, space + 1)
        crc = crc32_after(crc, text, words.start[first + more], words.end[first + more])
        yield words.row[first], crc % buckets


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall in each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in small(batches):
            for _, _, data, offsets in text_slices(batch.column("text")):
                for _, bucket in _features(data, offsets, longest, buckets):
                    total += np.bincount(bucket, minlength=buckets)
        yield pa.record_batch({"bucket": np.flatnonzero(total), "seen": total[total > 0]})

    seen = texts.select("text").mapInArrow(counted, "bucket long, seen long").groupBy("bucket").agg(F.sum("seen").alias("seen"))
    counts = np.zeros(buckets, np.int64)
    for r in seen.collect():
        counts[r["bucket"]] = r["seen"]
    return counts


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of each bucket's smoothed share in the target over that in the documents, rounded down."""
    s, t, size = documents.astype(float), target.astype(float), float(len(documents))
    return np.floor(1000 * np.log((t + 1) * (s.sum() + size) / ((s + 1) * (t.sum() + size)))).astype(np.int64)


def weighed(documents: DataFrame, gain: np.ndarray, longest: int = 1) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every document; null texts have no words."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            n = batch.num_rows
            words, features, weight = (np.zeros(n, np.int64) for _ in range(3))
            for start, stop, data, offsets in text_slices(batch.column("text")):
                for more, (row, bucket) in enumerate(_features(data, offsets, longest, len(gain))):
                    edges = np.searchsorted(row, np.arange(stop - start + 1))
                    total = np.append(0, np.cumsum(gain[bucket]))
                    features[start:stop] += np.diff(edges)
                    weight[start:stop] += np.diff(total[edges])
                    if not more:
                        words[start:stop] = features[start:stop]
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, (words, features, weight))],
                                  ["doc_id", "n_words", "n_features", "weight"])

    rows = documents.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(summed, f"doc_id {kind}, n_words long, n_features long, weight long")


def noise(seed: str) -> Column:
    """1000 times a Gumbel variable that depends on the seed and the document's id alone, rounded down."""
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null")))
    drawn = F.conv(F.substring(F.sha2(named.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0))).cast("long")


def in_order(rows: DataFrame, keys: list[Column], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(row, place): every row as a struct, with its place from 1 in ascending order of whole-number keys.

    A radix sort from the lowest digit of the last key to the highest of the
    first.  Each pass counts the digits of every block of rows; the rows of
    smaller digits, and those of the same digit in earlier blocks, tell where a
    block's rows go, and the next pass deals the rows out by these places.  So
    every block but the last holds ``block_rows`` rows, however often a key
    repeats.  Null keys come last; rows with equal keys keep one fixed order.
    """
    names = [f"key{i}" for i in range(len(keys))]
    held = scratch_table(rows.select(
        F.struct("*").alias("row"), *(k.try_cast("long").alias(n) for k, n in zip(keys, names, strict=True)),
        F.monotonically_increasing_id().alias("at")))
    ends = held.rows.agg(F.count("*").alias("n"), *(f(n).alias(f"{f.__name__}{n}") for n in names for f in (F.min, F.max))).first()
    blocks = -(-ends["n"] // block_rows) or 1
    block = F.pmod(F.xxhash64("at"), F.lit(blocks))
    for name in reversed(names):
        low, high = ends[f"min{name}"] or 0, ends[f"max{name}"] or 0
        bits = (high - low + 1).bit_length()
        width = -(-bits // -(-bits // DIGIT_BITS))
        for shift in range(0, bits, width):
            value = F.coalesce(F.col(name) - F.lit(low), F.lit(high - low + 1))
            digit = F.shiftright(value, shift).bitwiseAND(F.lit((1 << width) - 1))
            before, held = held, scratch_table(_moved(held.rows.select("*", block.alias("block"), digit.alias("digit")), 1 << width))
            before.remove()
            block = F.floor(F.col("at") / block_rows)
    return held.rows.select("row", (F.col("at") + 1).alias("place"))


def _moved(rows: DataFrame, digits: int) -> DataFrame:
    """One pass: rows with their new place in ``at``, stable in its old order."""
    counts = rows.groupBy("digit", "block").agg(F.count("*").alias("n"))
    totals = np.zeros(digits, np.int64)
    for r in counts.groupBy("digit").agg(F.sum("n").alias("n")).collect():
        totals[r["digit"]] = r["n"]
    smaller = np.cumsum(totals) - totals
    earlier = F.sum("n").over(Window.partitionBy("digit").orderBy("block")) - F.col("n")
    kept = rows.drop("block", "digit")
    names = kept.columns

    def placed(own: pa.Table, offsets: pa.Table) -> pa.Table:
        digit = own.column("digit").to_numpy()
        next_place = smaller.copy()
        next_place[offsets.column("digit").to_numpy()] += offsets.column("earlier").to_numpy()
        order = np.argsort(own.column("at").to_numpy())
        order = order[np.argsort(digit[order].astype(np.uint16), kind="stable")]
        count = np.bincount(digit, minlength=digits)
        at = np.empty(len(order), np.int64)
        at[order] = np.repeat(next_place - (np.cumsum(count) - count), count) + np.arange(len(order))
        return own.select(names).set_column(names.index("at"), "at", pa.array(at))

    offsets = counts.select("block", "digit", earlier.alias("earlier"))
    return rows.groupBy("block").cogroup(offsets.groupBy("block")).applyInArrow(placed, kept.schema)


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, seed: str = "2024", longest: int = 1,
             buckets: int = BUCKETS, least_words: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every document; ``rank`` is null unless it is drawn.

    Both tables have a column ``text``, and ``documents`` a column ``doc_id``.
    Of the documents with enough words, ``percent`` of a hundred are drawn:
    those with the highest scores, equal ones by the smaller id, ids that are no
    whole numbers last.  Null and empty texts weigh 0.  Repeated rows count, and
    can be drawn, as often as they occur.  Without target texts the weights
    prefer documents whose words are rare.
    """
    gain = gains(bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets))
    scored = scratch_table(weighed(documents, gain, longest).withColumn("score", F.col("weight") + noise(seed))).rows
    enough = F.col("n_words") >= least_words
    ordered = in_order(scored.where(enough), [-F.col("score"), F.col("doc_id")])
    drawn = percent * ordered.count() // 100
    rank = F.when(F.col("place") <= drawn, F.col("place"))
    columns = ["doc_id", "n_features", "weight", "score"]
    return ordered.select(*(F.col("row")[c].alias(c) for c in columns), rank.alias("rank")).unionByName(
        scored.where(~enough).select(*columns, F.lit(None).cast("long").alias("rank")))
