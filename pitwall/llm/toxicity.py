"""Toxicity from the nearest labelled examples by exact TF-IDF cosine.

Terms are whole words and word beginnings, so that inflected forms share a term;
all those tied to toxic labels form the vocabulary.  Labelled examples lie in an
inverted index cut into blocks.  Each block knows the largest weight of every
term, which bounds the cosine of all its examples: blocks are read by falling
bound until none can hold a nearer example.  The nearest examples vote with
their similarity, and how often such votes were right on the examples themselves
turns a vote into a calibrated score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import Words, byte_table, small, text_slices
from pitwall.llm.tables import labelled_sample, stored

# Labelled documents used as examples.
SAMPLE_DOCUMENTS = 20_000
NEIGHBOURS = 15
BLOCK = 64

# A term needs this many toxic examples, this part of all toxic examples, and this
# share of toxic ones among the examples that hold it.  Copies of a text count once.
LEAST_EXAMPLES = 3
LEAST_PART = 0.01
LEAST_SHARE = 0.6

CUT_SCORE = 0.3

_LETTERS = byte_table((65, 90), (97, 122), (128, 255))
# Lengths in bytes of the word beginnings that count as terms, besides whole words.
_BEGINNINGS = (4, 5, 6)


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, term) of every term of a slice; a word gives its beginnings and itself."""
    words = Words(data, offsets, _LETTERS)
    length = words.end - words.start
    rows, terms = [words.row[length >= 3]], [words.hashes()[length >= 3]]
    for n in _BEGINNINGS:
        longer = length > n
        rows.append(words.row[longer])
        terms.append(words.hashes(n)[longer] + np.uint64(n))
    return np.concatenate(rows), np.concatenate(terms)


def vocabulary(documents: DataFrame, labels: DataFrame, limit: int = SAMPLE_DOCUMENTS) -> np.ndarray:
    """Sorted codes of all terms tied to toxic documents among the labelled sample.

    Every distinct text counts once, however many labelled documents hold it; it
    is toxic if one of them is.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            toxic = batch.column("label").to_numpy()
            # Term 0 stands for the text itself.
            yield pa.record_batch({"term": [0], "docs": [len(toxic)], "toxic": [int(toxic.sum())]})
            for start, stop, data, offsets in text_slices(batch.column("text")):
                rows, terms = _terms(data, offsets)
                pairs = np.unique(np.rec.fromarrays([terms, rows]))
                term, first = np.unique(pairs.f0, return_index=True)
                if len(term):
                    positive = np.add.reduceat(toxic[start:stop][pairs.f1].astype(np.int64), first)
                    yield pa.record_batch({"term": term.view(np.int64), "docs": np.diff([*first, len(pairs)]), "toxic": positive})

    sample = labelled_sample(documents.select("doc_id", "text"), labels, "toxic", limit)
    texts = sample.groupBy("text").agg(F.max("label").alias("label"))
    counts = stored(
        texts.mapInArrow(found, "term long, docs long, toxic long")
        .groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))
        .where(F.col("toxic") >= LEAST_EXAMPLES)
    )
    examples = counts.where("term = 0").first()
    chosen = counts.where(
        (F.col("term") != 0) & (F.col("toxic") >= LEAST_PART * (examples["toxic"] if examples else 0))
        & (F.col("toxic") >= LEAST_SHARE * F.col("docs"))
    )
    return np.sort(chosen.select("term").toArrow().column("term").to_numpy().view(np.uint64))


def term_counts(documents: DataFrame, terms: np.ndarray) -> DataFrame:
    """(doc_id, copy, terms, counts): how often each document holds the vocabulary's terms, over its whole text.

    Documents with the same text have the same ``copy``.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            offsets_all, places, counts = [np.zeros(1, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for start, stop, data, offsets in text_slices(batch.column("text")):
                rows, found = _terms(data, offsets)
                place = np.minimum(np.searchsorted(terms, found), max(len(terms) - 1, 0))
                hit = terms[place] == found if len(terms) else np.zeros(len(found), bool)
                key, count = np.unique(rows[hit] * max(len(terms), 1) + place[hit], return_counts=True)
                row = key // max(len(terms), 1)
                offsets_all.append(offsets_all[-1][-1] + np.cumsum(np.bincount(row, minlength=stop - start)))
                places.append(key % max(len(terms), 1))
                counts.append(count)
            ends = pa.array(np.concatenate(offsets_all).astype(np.int32))
            yield pa.record_batch([
                batch.column("doc_id"), batch.column("copy"),
                pa.ListArray.from_arrays(ends, pa.array(np.concatenate(places).astype(np.int32))),
                pa.ListArray.from_arrays(ends, pa.array(np.concatenate(counts).astype(np.int32))),
            ], ["doc_id", "copy", "terms", "counts"])

    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("copy"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(counted, f"doc_id {kind}, copy long, terms array<int>, counts array<int>")


def _ranges(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of the ranges one after another, and the number of the range each is from."""
    length = end - start
    of = np.repeat(np.arange(len(length)), length)
    return np.arange(len(of)) + (start - np.cumsum(length) + length)[of], of


class BlockMaxIndex:
    """Exact nearest examples by cosine, reading only blocks that can hold one.

    ``vectors`` are the examples' weights, one row each, of length 1; or the row,
    term and weight of everything above 0 in them.  Examples are ordered by their
    heaviest term so that blocks hold similar ones.
    """

    def __init__(self, vectors: np.ndarray | tuple[np.ndarray, np.ndarray, np.ndarray], ids: np.ndarray,
                 toxic: np.ndarray, block: int = BLOCK):
        row, term, weight = vectors if isinstance(vectors, tuple) else (*np.nonzero(vectors), vectors[np.nonzero(vectors)])
        heaviest, most = np.zeros(len(ids), np.int64), np.zeros(len(ids))
        by_weight = np.lexsort((term, -weight, row))
        filled, first = np.unique(row[by_weight], return_index=True)
        heaviest[filled], most[filled] = term[by_weight[first]], weight[by_weight[first]]
        order = np.lexsort((ids, -most, heaviest))
        self.ids, self.toxic = ids[order], toxic[order].astype(float)
        self.n_blocks = -(-len(ids) // block)
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        # Postings by term and row, cut into one part per (term, block) with its largest weight.
        row = place[row]
        by_term = np.lexsort((row, term))
        self.row, self.weight, term = row[by_term], weight[by_term], term[by_term]
        fresh = np.ones(len(term), bool)
        fresh[1:] = (np.diff(term) != 0) | (np.diff(self.row // block) != 0)
        parts = np.flatnonzero(fresh)
        self.part_start = np.append(parts, len(term))
        self.part_term, self.part_block = term[parts], self.row[parts] // block
        self.largest = np.maximum.reduceat(self.weight, parts) if len(parts) else self.weight

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the k nearest examples that share a term, ties to smaller ids."""
        part, of = _ranges(np.searchsorted(self.part_term, terms), np.searchsorted(self.part_term, terms, side="right"))
        weight, block = weights[of], self.part_block[part]
        bounds = np.bincount(block, weight * self.largest[part], minlength=self.n_blocks)
        order = np.argsort(-bounds, kind="stable")
        turn = np.empty(self.n_blocks, np.int64)
        turn[order] = np.arange(self.n_blocks)
        by_turn = np.argsort(turn[block], kind="stable")
        part, weight, turn = part[by_turn], weight[by_turn], turn[block[by_turn]]
        rows, cosines, least = np.zeros(0, np.int64), np.zeros(0), 0.0
        read, more = 0, 2
        # Rounding may lift a cosine above its bound by a few units in the last place.
        while read < self.n_blocks and bounds[order[read]] > 0 and bounds[order[read]] >= least - 1e-9:
            a, b = np.searchsorted(turn, (read, read + more))
            posting, of = _ranges(self.part_start[part[a:b]], self.part_start[part[a:b] + 1])
            found = np.bincount(self.row[posting], weight[a:b][of] * self.weight[posting])
            near = np.flatnonzero((found > 0) & (found >= least - 1e-9))
            rows, cosines = np.concatenate([rows, near]), np.concatenate([cosines, found[near]])
            if len(rows) > k:
                best = np.lexsort((self.ids[rows], -np.round(cosines, 9)))[:k]
                rows, cosines = rows[best], cosines[best]
                least = cosines.min()
            read, more = read + more, 2 * more
        best = np.lexsort((self.ids[rows], -np.round(cosines, 9)))
        return rows[best], cosines[best]


@dataclass
class ToxicityModel:
    """The example index with what turns votes into scores."""

    idf: np.ndarray
    index: BlockMaxIndex
    # Votes of the examples in rising order with the smoothed share of toxic ones at each.
    votes: np.ndarray
    chance: np.ndarray
    # The share of toxic documents among examples without any term.
    without: float

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(counts)) * self.idf[terms]
        return weights / np.sqrt((weights**2).sum())

    def score(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, list[int]]:
        """The calibrated score of one document and the ids of its nearest examples."""
        if len(terms):
            rows, cosines = self.index.nearest(terms, self.vector(terms, counts))
            if len(rows):
                vote = float(cosines @ self.index.toxic[rows] / cosines.sum())
                return float(np.interp(vote, self.votes, self.chance)), self.index.ids[rows].tolist()
        return self.without, []


def _calibrated(votes: np.ndarray, toxic: np.ndarray, points: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """The smoothed share of toxic examples at evenly spaced votes, never falling."""
    at = np.linspace(0, 1, points)
    near = np.rint(votes * (points - 1)).astype(int)
    total = np.bincount(near, minlength=points)
    share = (np.bincount(near, weights=toxic, minlength=points) + at) / (total + 1)
    return at, np.maximum.accumulate(share)


def fit(counts: DataFrame, labels: DataFrame, n_terms: int, limit: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Index at most ``limit`` labelled documents; ``counts`` is the table of term_counts().

    Document frequencies cover all documents, not the examples alone.  Copies of a
    text are one example, under their smallest id, and toxic if one of them is.
    """
    frequency = np.zeros(n_terms)
    for r in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[r["term"]] = r["count"]
    idf = np.log((counts.count() + 1) / (frequency + 1)) + 1
    rows = labelled_sample(counts, labels, "toxic", limit).dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id")
    _, first, copy = np.unique(rows["copy"].to_numpy(), return_index=True, return_inverse=True)
    toxic = np.bincount(copy, rows["label"].to_numpy()) > 0
    rows, toxic = rows.take(np.sort(first)).combine_chunks(), toxic[np.argsort(first)].astype(float)
    ids = rows["doc_id"].to_numpy().astype(np.int64)
    length = pc.list_value_length(rows["terms"]).to_numpy()
    term, count = (pc.list_flatten(rows[c]).to_numpy() for c in ("terms", "counts"))
    bare = toxic[length == 0]
    ids, toxic, length = ids[length > 0], toxic[length > 0], length[length > 0]
    model = ToxicityModel(idf, None, None, None, (bare.sum() + 0.1) / (len(bare) + 1))
    ends = np.cumsum(length)
    weight = np.zeros(len(term), np.float32)
    for a, b in zip(ends - length, ends, strict=True):
        weight[a:b] = model.vector(term[a:b], count[a:b])
    model.index = BlockMaxIndex((np.repeat(np.arange(len(ids)), length), term, weight), ids, toxic)
    votes = np.zeros(len(ids))
    for i, (a, b) in enumerate(zip(ends - length, ends, strict=True)):
        near, cosines = model.index.nearest(term[a:b], weight[a:b], NEIGHBOURS + 1)
        others = model.index.ids[near] != ids[i]
        votes[i] = cosines[others] @ model.index.toxic[near[others]] / max(cosines[others].sum(), 1e-12)
    model.votes, model.chance = _calibrated(votes, toxic)
    return model


def score(counts: DataFrame, model: Broadcast) -> DataFrame:
    """(doc_id, score, evidence) of every row of term_counts(); evidence lists the nearest examples' ids."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[tuple, tuple[float, list[int]]] = {}
            found = []
            for terms, counts in zip(batch.column("terms").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                key = (*terms, *counts)
                if key not in known:
                    known[key] = model.value.score(np.array(terms, np.int64), np.array(counts))
                found.append(known[key])
            yield pa.record_batch([
                batch.column("doc_id"), pa.array([x[0] for x in found], pa.float64()),
                pa.array([x[1] for x in found], pa.list_(pa.int64())),
            ], ["doc_id", "score", "evidence"])

    kind = counts.schema["doc_id"].dataType.simpleString()
    return counts.mapInArrow(scored, f"doc_id {kind}, score double, evidence array<long>")


def rate(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score, evidence) of every document, learned from ``labels`` (doc_id, toxic).

    Empty and null texts have no terms, so they get the share of toxic examples
    without terms, and no evidence.
    """
    terms = vocabulary(documents, labels)
    counts = stored(term_counts(documents, terms))
    model = fit(counts, labels, len(terms))
    return score(counts, documents.sparkSession.sparkContext.broadcast(model))
