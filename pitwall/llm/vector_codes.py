"""Vectors as short codes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted by k-means in whole numbers.  Between two rounds every part
keeps, beside its own entry, the next closest ones with lower bounds of their
distances in ascending order, and one bound for all entries further out (Drake and
Hamerly).  When entries move, bounds shrink by as much, and distances are computed
only for parts whose own entry is no longer closer than the bounds.  The number of
bounds kept follows how many of them the last round needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import small
from pitwall.llm.tables import scratch_table

SCALE = 1024
# Scaled components beyond this count as this, so that squared distances stay exact.
LARGEST = 1 << 26
# Bounds kept per part at first, at least, and the share of parts they should do for.
FIRST_BOUNDS = 16
LEAST_BOUNDS = 2
COVERED = 0.98

# Sums of products below this are exact in double precision.
_EXACT = float(1 << 52)


def _down(x: np.ndarray) -> np.ndarray:
    """As 32-bit numbers, never larger than before."""
    return np.nextafter(x.astype(np.float32), np.float32(-np.inf))


def _squares(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of rows (n, width) to their own entries (n, m, width)."""
    return ((x[:, None, :] - entries) ** 2).sum(axis=2)


class Bounds:
    """The entries closest to some parts: own entry, next ones with lower bounds, and a bound for the rest."""

    def __init__(self, own: np.ndarray, near: np.ndarray, lower: np.ndarray, outer: np.ndarray):
        self.own, self.near, self.lower, self.outer = own, near, lower, outer

    @staticmethod
    def searched(x: np.ndarray, book: np.ndarray, keep: int) -> Bounds:
        """From the distances to all entries; of equally close ones the first is a part's own."""
        a, c = x.astype(float), book.astype(float)
        a2, c2 = (a**2).sum(axis=1), (c**2).sum(axis=1)
        square = a2[:, None] - 2 * a @ c.T + c2
        size = 4 * (a2.max() + c2.max())
        slack = 0.0 if size < _EXACT else size * 2.0**-48
        own = square.argmin(axis=1)
        if slack:
            # Rounding may hide which entry is closest: decide in whole numbers.
            least = square[np.arange(len(x)), own]
            for i in np.flatnonzero((square <= least[:, None] + 2 * slack).sum(axis=1) > 1):
                own[i] = ((x[i] - book) ** 2).sum(axis=1).argmin()
        square[np.arange(len(x)), own] = np.inf
        keep = min(keep, len(book) - 1)
        # The own entry comes last, so that there is always one beyond those kept.
        near = np.argpartition(square, keep, axis=1)[:, : keep + 1]
        distance = np.sqrt(np.maximum(np.take_along_axis(square, near, axis=1) - slack, 0))
        order = np.argsort(distance, axis=1, kind="stable")
        near, distance = (np.take_along_axis(v, order, axis=1) for v in (near, distance))
        return Bounds(own, near[:, :keep], _down(distance[:, :keep]), _down(distance[:, keep]))

    def moved(self, x: np.ndarray, book: np.ndarray, by: np.ndarray, keep: int) -> tuple[Bounds, np.ndarray]:
        """The same after entries moved ``by`` so much; also how many bounds each part needed (all and one more: a search)."""
        lower = self.lower - by[self.near]
        outer = np.minimum(self.outer - by.max(), lower[:, keep:].min(axis=1, initial=np.inf))
        near, lower = self.near[:, :keep], lower[:, :keep]
        ordered = np.minimum.accumulate(np.minimum(lower, outer[:, None])[:, ::-1], axis=1)[:, ::-1]
        upper = np.sqrt(_squares(x, book[self.own][:, None])[:, 0].astype(float)) * (1 + 1e-12)
        needed = (ordered <= upper[:, None]).sum(axis=1)
        out = Bounds(self.own.copy(), near.copy(), _down(ordered), _down(outer))
        search = outer <= upper
        needed[search] = near.shape[1] + 1
        if search.any():
            out._put(search, Bounds.searched(x[search], book, near.shape[1]))
        doubtful = (needed > 0) & ~search
        if doubtful.any():
            choice = np.sort(np.column_stack([self.own[doubtful], near[doubtful]]), axis=1)
            square = _squares(x[doubtful], book[choice])
            order = np.argsort(square, axis=1, kind="stable")  # of equally close entries the first
            choice, square = (np.take_along_axis(v, order, axis=1) for v in (choice, square))
            bound = _down(np.sqrt(square[:, 1:].astype(float)))
            out._put(doubtful, Bounds(choice[:, 0], choice[:, 1:], bound, out.outer[doubtful]))
        return out, needed

    def _put(self, rows: np.ndarray, other: Bounds) -> None:
        self.own[rows], self.near[rows], self.lower[rows], self.outer[rows] = other.own, other.near, other.lower, other.outer


def _lists(rows: np.ndarray) -> pa.Array:
    """A two-dimensional array as a column of lists."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(rows).reshape(-1)))


def _array(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _assign(rows: DataFrame, book: np.ndarray, parts: int, by: np.ndarray | None, keep: int) -> DataFrame:
    """Every part's own entry with its bounds, from those of the last round if there was one."""

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            x = _array(batch.column("vector")).astype(np.int64)
            width, n = x.shape[1] // parts, len(x)
            error = np.zeros(n, np.int64)
            out = {name: [] for name in ("codes", "near", "lower", "outer", "needed")}
            if by is not None:
                codes, near, lower, outer = (_array(batch.column(c)) for c in ("codes", "near", "lower", "outer"))
                held = near.shape[1] // parts
            for p in range(parts):
                own, entries = x[:, p * width: (p + 1) * width], book[:, p * width: (p + 1) * width]
                if by is None:
                    found, needed = Bounds.searched(own, entries, keep), np.zeros(n, np.int64)
                else:
                    kept = slice(p * held, (p + 1) * held)
                    found, needed = Bounds(codes[:, p], near[:, kept], lower[:, kept], outer[:, p]).moved(own, entries, by[p], keep)
                error += _squares(own, entries[found.own][:, None])[:, 0]
                for name, values in zip(out, (found.own, found.near, found.lower, found.outer, needed), strict=True):
                    out[name].append(values)
            columns = {k: np.column_stack(v).astype(np.float32 if k in ("lower", "outer") else np.int32) for k, v in out.items()}
            yield pa.record_batch([batch.column("row"), batch.column("vector"), pa.array(error), *map(_lists, columns.values())],
                                  ["row", "vector", "error", *columns])

    kind = rows.select("row").schema["row"].dataType.simpleString()
    before = [] if by is None else ["codes", "near", "lower", "outer"]
    return rows.select("row", "vector", *before).mapInArrow(
        assigned, f"row {kind}, vector array<int>, error long, codes array<int>, near array<int>, lower array<float>, "
                  "outer array<float>, needed array<int>")


def _summed(rows: DataFrame, parts: int, entries: int, width: int, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By part and entry: how many parts it holds and their sums; and how many parts needed so many bounds."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        depth = np.zeros(keep + 2, np.int64)
        for batch in small(batches):
            x, codes = _array(batch.column("vector")), _array(batch.column("codes"))
            depth += np.bincount(_array(batch.column("needed")).reshape(-1), minlength=keep + 2)
            for p in range(parts):
                count[p] += np.bincount(codes[:, p], minlength=entries)
                for i in range(width):
                    total[p, :, i] += np.bincount(codes[:, p], x[:, p * width + i], entries).astype(np.int64)
        held = np.flatnonzero(count)
        yield pa.record_batch([pa.array(held), pa.array(count.reshape(-1)[held]), _lists(total.reshape(-1, width)[held])],
                              ["place", "n", "sums"])
        used = np.flatnonzero(depth)
        yield pa.record_batch([pa.array(-1 - used), pa.array(depth[used]), _lists(np.zeros((len(used), width), np.int64))],
                              ["place", "n", "sums"])

    found = rows.select("vector", "codes", "needed").mapInArrow(sums, "place long, n long, sums array<long>")
    count, total = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, width), np.int64)
    depth = np.zeros(keep + 2, np.int64)
    summed = found.groupBy("place").agg(F.sum("n"), *(F.sum(F.col("sums")[i]) for i in range(width)))
    for place, n, *values in summed.collect():
        if place < 0:
            depth[-1 - place] = n
        else:
            count[place], total[place] = n, values
    return count.reshape(parts, entries), total.reshape(parts, entries, width), depth


def whole_vectors(vectors: DataFrame, vector: str, scale: int = SCALE) -> DataFrame:
    """(row, vector): the other columns as a struct, and every component x as floor(scale * x).

    Vectors that are null or empty, or hold a null or non-finite component, are left out.
    """
    number = lambda x: x.cast("double")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(number(x)) & (F.abs(number(x)) < float("inf")))
    clipped = lambda x: F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), number(x) * scale))
    others = [F.col(f"`{c}`") for c in vectors.columns if c != vector]
    return vectors.where((F.size(vector) > 0) & finite).select(
        F.struct(*others).alias("row"), F.transform(vector, lambda x: F.floor(clipped(x)).cast("int")).alias("vector"))


def compress(vectors: DataFrame, vector: str, order: str, parts: int = 4, entries: int = 256,
             rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """(row, codes, error) of every usable vector, and the codebooks side by side.

    ``row`` holds the other columns of the vector, ``codes`` an entry number per part
    and ``error`` the squared distances to these entries.  The codebooks start as the
    vectors that come first by ``order``, then move to the means of their parts,
    rounded down, once a round; unused entries stay.  Of equally close entries the
    first counts.  Shorter vectors are filled with zeros.  Repeated rows count as
    often as they occur; with fewer vectors than entries, the codebooks are shorter.
    """
    held = scratch_table(whole_vectors(vectors, vector))
    width = held.rows.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-width // parts)
    filled = F.slice(F.concat("vector", F.array_repeat(F.lit(0), width * parts)), 1, width * parts)
    rows = held.rows.withColumn("vector", filled)
    first = rows.orderBy(F.col("row")[order], "vector").limit(entries).select("vector").collect()
    book = np.array([r["vector"] for r in first], np.int64).reshape(len(first), width * parts)
    by, keep = None, min(FIRST_BOUNDS, max(len(book) - 1, 0))
    for more in range(rounds, -1, -1):
        before, held = held, scratch_table(_assign(rows, book, parts, by, keep))
        before.remove()
        rows = held.rows
        if more and len(book):
            count, total, depth = _summed(rows, parts, len(book), width, keep)
            means = total // np.maximum(count, 1)[:, :, None]
            new = np.where(count[:, :, None] > 0, means, book.reshape(len(book), parts, width).transpose(1, 0, 2))
            new = new.transpose(1, 0, 2).reshape(book.shape)
            shift = (new - book).reshape(len(book), parts, width).astype(float)
            by, book = np.sqrt((shift**2).sum(axis=2)).T * (1 + 1e-12), new
            if depth[1:].any():
                met = np.cumsum(depth[: keep + 1])
                keep = min(keep, max(LEAST_BOUNDS, int(np.searchsorted(met, COVERED * met[-1]))))
    return rows.select("row", "codes", "error"), book


def digest(book: np.ndarray, parts: int) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
    sides = np.split(book, parts, axis=1)
    return hashlib.sha256(",".join(str(x) for side in sides for x in side.reshape(-1)).encode()).hexdigest()
