"""Language identification by prediction by partial matching over bytes.

Every language gets a variable-order context tree: for each context of up to
three bytes, how often each byte follows.  A text's code length under a language
is the sum over its bytes of -log2 of the predicted chance; a byte unseen in a
context pays an escape and is predicted by the next shorter one.  The statistics
are frozen after training, so code lengths come from one table and the language
with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import small, text_slices

# Documents used for training, and the size of the frozen table of code lengths for up to
# TABLE_LANGUAGES languages.  Each further one adds its part, so that no language loses contexts.
SAMPLE_DOCUMENTS = 20_000
TABLE_BYTES = 24 << 20
TABLE_LANGUAGES = 4
# A context is kept when it was seen this often over all languages.
LEAST_SEEN = 8

UNDETERMINED = "und"

# Bytes fold into symbols: letters without case, one symbol each for digits, white
# space and other ASCII, and every byte of a multi-byte character for itself.
# Symbol 0 stands before the start of a text.
_SYMBOL = np.full(256, 3)
_SYMBOL[48:58] = 1
_SYMBOL[[9, 10, 11, 12, 13, 32]] = 2
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(4, 30)
_SYMBOL[128:245] = np.arange(30, 147)
_SYMBOL[245:] = 3
SYMBOLS = 147


def _symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of a slice and, per byte, the number of its three-symbol context (never across texts)."""
    symbols = _SYMBOL[data]
    context = np.zeros(len(data), np.int64)
    lengths = np.diff(offsets)
    place = np.arange(len(data)) - np.repeat(offsets[:-1], lengths)
    for back in (3, 2, 1):
        context *= SYMBOLS
        context[back:] += np.where(place[back:] >= back, symbols[:-back], 0)
    return symbols, context


@dataclass(frozen=True)
class ContextTrees:
    """Frozen code lengths: ``node`` finds a context's row, ``bits`` holds bits per (row, symbol, language)."""

    languages: list[str]
    node: np.ndarray
    bits: np.ndarray

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits of every text under every language, over whole texts."""
        parts = [np.zeros((0, len(self.languages)))]
        for start, stop, data, offsets in text_slices(texts):
            symbols, context = _symbols(data, offsets)
            bits = self.bits[self.node[context] * SYMBOLS + symbols]
            total = np.zeros((stop - start, len(self.languages)))
            filled = np.flatnonzero(np.diff(offsets))
            if len(filled):
                total[filled] = np.add.reduceat(bits, offsets[filled], axis=0, dtype=float)
            parts.append(total)
        return np.concatenate(parts)

    def best(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The language with the shortest code and its share of the likelihood, 0 to 1."""
        bits = self.code_lengths(texts)
        ahead = 2.0 ** -np.minimum(bits - bits.min(axis=1, keepdims=True), 1000)
        winner = bits.argmin(axis=1)
        return np.array(self.languages, object)[winner], 1 / ahead.sum(axis=1)


def _chances(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Chances of each symbol: seen ones by count, the rest share the escape by the shorter context.

    The escape weighs as much as the number of different symbols seen.  Symbols
    already seen are excluded from the shorter context, so every row sums to 1.
    """
    seen = counts > 0
    total, kinds = counts.sum(axis=1, keepdims=True), seen.sum(axis=1, keepdims=True)
    rest = np.where(seen, 0, shorter)
    left = rest.sum(axis=1, keepdims=True)
    escape = np.where(left > 0, kinds, 0)
    whole = np.maximum(total + escape, 1)
    with_escape = np.where(seen, counts / whole, escape / whole * rest / np.maximum(left, 1e-300))
    return np.where(total > 0, with_escape, shorter)


def freeze(languages: list[str], language: np.ndarray, gram: np.ndarray, count: np.ndarray,
           table_bytes: int = TABLE_BYTES) -> ContextTrees:
    """Trees from counts of four-symbol runs per language.

    Contexts too rare to keep, or beyond the table's size, use their next
    shorter context.
    """
    context, symbol = gram // SYMBOLS, gram % SYMBOLS
    most = table_bytes // (4 * SYMBOLS * min(len(languages), TABLE_LANGUAGES))
    table = np.full((1, SYMBOLS, len(languages)), 1 / SYMBOLS, np.float32)
    row_of = np.zeros(1, np.int64)  # the table row of every context of the current length
    for length in range(4):
        size = SYMBOLS**length
        code = context % size
        seen = np.bincount(code, weights=count, minlength=size)
        kept = np.flatnonzero(seen >= LEAST_SEEN) if length else np.zeros(1, np.int64)
        kept = np.sort(kept[np.argsort(-seen[kept], kind="stable")][: max(most - len(table), 1)])
        place = np.full(size, -1)
        place[kept] = np.arange(len(kept))
        counts = np.zeros((len(kept), SYMBOLS, len(languages)), np.float32)
        inside = place[code] >= 0
        np.add.at(counts, (place[code[inside]], symbol[inside], language[inside]), count[inside])
        # The next shorter context drops the oldest symbol.
        shorter = row_of[np.arange(size) % max(size // SYMBOLS, 1)]
        level = table[shorter[kept]]
        for k in range(len(languages)):
            level[:, :, k] = _chances(counts[:, :, k], level[:, :, k])
        shorter[kept] = np.arange(len(kept)) + (len(table) if length else 0)
        table = np.concatenate([table, level]) if length else level
        row_of = shorter
    np.log2(np.maximum(table, 1e-12, out=table), out=table)
    np.negative(table, out=table)
    return ContextTrees(languages, row_of.astype(np.int32), table.reshape(-1, len(languages)))


def train(documents: DataFrame, limit: int = SAMPLE_DOCUMENTS) -> ContextTrees:
    """Trees for every language named in ``lang``, from about ``limit`` documents.

    Each language gives an equal share as far as it has documents, chosen by a
    hash of the id.  The runs of symbols are counted by Spark; the driver gets
    their counts only.
    """
    named = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in named.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return ContextTrees([UNDETERMINED], np.zeros(SYMBOLS**3, np.int32), np.zeros((SYMBOLS, 1), np.float32))
    share = F.element_at(F.create_map(*[F.lit(x) for lang in languages for x in (
        lang, min(1.0, limit / len(languages) / sizes[lang]))]), F.col("lang"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    place = {lang: i for i, lang in enumerate(languages)}

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            own = np.array([place[x] for x in batch.column("lang").to_pylist()], np.int64)
            for start, stop, data, offsets in text_slices(batch.column("text")):
                symbols, context = _symbols(data, offsets)
                code = np.repeat(own[start:stop], np.diff(offsets)) * SYMBOLS**4 + context * SYMBOLS + symbols
                code, count = np.unique(code, return_counts=True)
                yield pa.record_batch({"code": code, "seen": count})

    counts = (
        named.where(chance < share).select("lang", "text").mapInArrow(runs, "code long, seen long")
        .groupBy("code").agg(F.sum("seen").alias("seen")).where(F.col("seen") > 1).toArrow()  # single runs tell nothing
    )
    code, seen = (counts.column(c).to_numpy() for c in ("code", "seen"))
    return freeze(languages, code // SYMBOLS**4, code % SYMBOLS**4, seen)


def shared(documents: DataFrame, trees: ContextTrees) -> Broadcast:
    """The trees for all workers; TABLE_BYTES, and a part of it for each language above TABLE_LANGUAGES."""
    return documents.sparkSession.sparkContext.broadcast(trees)


def identify(documents: DataFrame, trees: Broadcast) -> DataFrame:
    """(doc_id, lang_pred, score) of every document.

    Null texts and texts without a letter are UNDETERMINED with score 0.
    """

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            language, score = trees.value.best(batch.column("text"))
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False)
            yield pa.record_batch([
                batch.column("doc_id"), pa.array(np.where(lettered, language, UNDETERMINED), pa.string()),
                pa.array(np.where(lettered, score, 0.0)),
            ], ["doc_id", "lang_pred", "score"])

    rows = documents.select("doc_id", "text", F.coalesce(_has_letter(), F.lit(False)).alias("lettered"))
    return rows.mapInArrow(named, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def keep_identified(documents: DataFrame, trees: Broadcast, wanted: list[str] | None = None,
                    least_score: float = 0.5) -> DataFrame:
    """The documents in one of the wanted languages (default: all learned ones), with all their columns.

    Documents without a letter, or whose best language has less than
    ``least_score`` of the likelihood, go.
    """
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            language, score = trees.value.best(batch.column("text"))
            keep = (score >= least_score) & np.isin(language.astype(str), wanted or trees.value.languages)
            yield batch.filter(pa.array(keep))

    return documents.where(_has_letter()).mapInArrow(kept, documents.schema)
