"""Log probabilities of texts by context-tree weighting over bytes.

Every byte is eight yes-or-no decisions down a binary tree.  For each decision and
each context of up to DEPTH preceding bytes, a Krichevsky-Trofimov estimate tells
how often it went which way, and context-tree weighting mixes the estimates of all
depths by how well each would have coded the training texts.  After training the
mixture is frozen, so a byte's probability depends on the run of bytes that ends in
it alone.  Each distinct run is therefore weighed once, in Spark, and texts look
their runs up: frequent ones in a table of bounded size, the others by a join.

A unigram model of words, smoothed by a constant, is scored beside it the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import Words, byte_table, small, text_slices
from pitwall.llm.tables import scratch_table

# Preceding bytes that a byte's chance depends on.
DEPTH = 5
# Added to the count of every word, and of one word for all unseen ones.
SMOOTHING = 0.1

# At most so many runs, and so many words, are looked up in memory: the most frequent ones.
MOST_FREQUENT = 1 << 21
# Distinct runs weighed at once, and runs a counting task gathers before it hands them on.
GROUP_RUNS = 1 << 19
GATHERED = 1 << 21

_VISIBLE = byte_table((0, 8), (14, 31), (33, 255))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# The end of a text: a byte that UTF-8 never uses, and a word without letters.
_END = 255
_END_WORD = 0


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with its context as one number, the nearest context byte highest, and the rows' offsets.

    Every text gains an end; what precedes a text counts as zero bytes.
    """
    rows = len(offsets) - 1
    lengths = np.diff(offsets)
    text = np.full(len(data) + rows, _END, np.int64)
    text[np.arange(len(data)) + np.repeat(np.arange(rows), lengths)] = _LOWER[data]
    offsets = offsets + np.arange(rows + 1)
    place = np.arange(len(text)) - np.repeat(offsets[:-1], lengths + 1)
    run = text.copy()
    for back in range(1, DEPTH + 1):
        run[back:] |= np.where(place[back:] >= back, text[:-back], 0) << (8 * (DEPTH + 1 - back))
    return run, offsets


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of every text's words and its end, and the rows' offsets."""
    words = Words(data, offsets, _VISIBLE)
    ends = np.arange(len(offsets) - 1)
    row = np.concatenate([words.row, ends])
    order = np.argsort(row, kind="stable")
    codes = np.concatenate([words.hashes().view(np.int64), np.full(len(ends), _END_WORD)])[order]
    return codes, np.searchsorted(row[order], np.arange(len(offsets)))


_KINDS = {False: _runs, True: _words}


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with their summed counts (rows of seen, trained)."""
    keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    counts = np.concatenate([c for _, c in parts])
    return keys, np.stack([np.bincount(place, counts[:, i], len(keys)) for i in (0, 1)], axis=1).astype(np.int64)


def count_all(documents: DataFrame, learn: Column) -> DataFrame:
    """(word, key, seen, trained): occurrences of every run and word in all texts and in those to learn from."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {kind: [] for kind in _KINDS}

        def handed_on(kind: bool) -> pa.RecordBatch:
            keys, counts = _merged(held[kind])
            held[kind] = []
            return pa.record_batch({"word": np.full(len(keys), kind), "key": keys, "seen": counts[:, 0], "trained": counts[:, 1]})

        for batch in small(batches):
            learned = batch.column("learn").to_numpy(zero_copy_only=False)
            for start, stop, data, offsets in text_slices(batch.column("text")):
                for kind, split in _KINDS.items():
                    keys, own = split(data, offsets)
                    trained = np.repeat(learned[start:stop], np.diff(own)).astype(np.int64)
                    held[kind].append(_merged([(keys, np.stack([np.ones_like(trained), trained], axis=1))]))
                    if sum(len(k) for k, _ in held[kind]) > GATHERED:
                        held[kind] = [_merged(held[kind])]
                        if len(held[kind][0][0]) > GATHERED // 2:
                            yield handed_on(kind)
        for kind in _KINDS:
            if held[kind]:
                yield handed_on(kind)

    rows = documents.select("text", F.coalesce(learn, F.lit(False)).alias("learn"))
    return rows.mapInArrow(counted, "word boolean, key long, seen long, trained long").groupBy("word", "key").agg(
        F.sum("seen").alias("seen"), F.sum("trained").alias("trained"))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, eight steps further up where it is exact to double precision."""
    shift = np.prod([x + i for i in range(8)], axis=0)
    y = x + 8
    series = (1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * y**2)) / y**2) / y**2) / y
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series - np.log(shift)


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a sequence with so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(zeros + ones + 1.0)


def _weighted(own: np.ndarray, deeper: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log weighted probability of a context, and the share that its own estimate has in it."""
    log = np.logaddexp(own, deeper) - np.log(2)
    return log, np.exp(own - np.log(2) - log)


def _mixed(share: np.ndarray, estimate: np.ndarray, deeper: np.ndarray) -> np.ndarray:
    """Chances mixed with those of the next deeper context, where training met it (else NaN)."""
    return np.where(np.isnan(deeper), estimate, share * estimate + (1 - share) * deeper)


def weigh_subtrees(key: np.ndarray, trained: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The part of the tree below contexts of two bytes.

    ``key`` holds all distinct runs of these contexts.  Returns each run's eight
    chances (NaN where training never met the two bytes before that decision),
    the nearest bytes, and by nearest byte and decision the summed log weighted
    probabilities of its contexts of two bytes.
    """
    symbol, context = key & 255, key >> 8
    chances = np.empty((len(key), 8))
    nearest, place = np.unique(context >> (8 * (DEPTH - 1)), return_inverse=True)
    upward = np.zeros((len(nearest), 256))
    levels = []  # per depth, deepest first: distinct (context, symbol), their counts, and where each run went
    for depth in range(DEPTH, 1, -1):
        code, own = np.unique(context >> (8 * (DEPTH - depth)) << 8 | symbol, return_inverse=True)
        levels.append((code, np.bincount(own, trained, len(code)), own))
    for bit in range(8):
        below = None
        steps = []
        for code, count, own in levels:
            node = code >> (8 - bit)
            fresh = np.append(True, node[1:] != node[:-1])
            of_code = np.cumsum(fresh) - 1
            went = (code >> (7 - bit)) & 1
            ones, total = np.bincount(of_code, count * went), np.bincount(of_code, count)
            own_log = log_estimate(total - ones, ones)
            node_of_run = of_code[own]
            if below is None:
                log, share = own_log, np.ones(len(own_log))
            else:
                parent = np.empty(len(below[0]), np.int64)
                parent[below[1]] = node_of_run
                log, share = _weighted(own_log, np.bincount(parent, below[0], len(own_log)))
            below = log, node_of_run
            taken = np.where((symbol >> (7 - bit)) & 1, ones[node_of_run], (total - ones)[node_of_run])
            estimate = np.where(total[node_of_run] > 0, (taken + 0.5) / (total[node_of_run] + 1), np.nan)
            steps.append((share[node_of_run], estimate))
        deeper = np.full(len(key), np.nan)
        for share, estimate in steps:
            deeper = _mixed(share, estimate, deeper)
        chances[:, bit] = deeper
        log, node_of_run = below
        first = np.zeros(len(log), np.int64)
        first[node_of_run] = np.arange(len(key))
        np.add.at(upward, (place[first], (1 << bit) | (symbol[first] >> (8 - bit))), log)
    return chances, nearest, upward


@dataclass(frozen=True)
class Top:
    """The tree's contexts of no and of one byte: own shares and estimates by [context, decision]."""

    shares: tuple[np.ndarray, np.ndarray]
    ones: tuple[np.ndarray, np.ndarray]

    @staticmethod
    def of(pairs: np.ndarray, upward: np.ndarray) -> Top:
        """From training counts by [nearest byte, symbol] and the sums that weigh_subtrees() returns."""
        counts = np.zeros((2, 256, 256))  # by way taken, context and decision
        for bit in range(8):
            for symbol in range(256):
                counts[(symbol >> (7 - bit)) & 1, :, (1 << bit) | (symbol >> (8 - bit))] += pairs[:, symbol]
        log, near = _weighted(log_estimate(*counts), upward)
        none = counts.sum(axis=1, keepdims=True)
        _, far = _weighted(log_estimate(*none), log.sum(axis=0, keepdims=True))
        with np.errstate(invalid="ignore"):
            ones = [np.where(c.sum(axis=0) > 0, (c[1] + 0.5) / (c.sum(axis=0) + 1), np.nan) for c in (none, counts)]
        return Top((far, near), tuple(ones))

    def log10(self, key: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """Log10 probability of every run's last byte, given the chances below two bytes."""
        symbol, nearest = key & 255, key >> (8 * DEPTH)
        total = np.zeros(len(key))
        for bit in range(8):
            decision, went = (1 << bit) | (symbol >> (8 - bit)), (symbol >> (7 - bit)) & 1
            mixed = chances[:, bit]
            for context, share, ones in zip((nearest, 0), self.shares[::-1], self.ones[::-1], strict=True):
                one = ones[context, decision]
                mixed = _mixed(share[context, decision], np.where(went, one, 1 - one), mixed)
            total += np.log10(np.where(np.isnan(mixed), 0.5, mixed))
        return total


def run_values(runs: DataFrame) -> DataFrame:
    """(key, seen, value): the log10 probability of each distinct run's last byte after its context.

    Runs are weighed in groups that hold all runs of a context of two bytes.  What
    the shorter contexts need is summed to at most 65,536 numbers.
    """
    groups = -(-runs.count() // GROUP_RUNS) or 1
    near_two = F.shiftright("key", 8 * (DEPTH - 1))

    def weighed(rows: pa.Table) -> pa.Table:
        key, seen = rows.column("key").to_numpy(), rows.column("seen").to_numpy()
        chances, nearest, upward = weigh_subtrees(key, rows.column("trained").to_numpy())
        return pa.table({
            "key": pa.array(np.concatenate([key, nearest])),
            "seen": pa.array(np.concatenate([seen, np.zeros_like(nearest)])),
            "numbers": pa.array([*chances, *upward], pa.list_(pa.float64())),
        })

    mixed = scratch_table(
        runs.groupBy(F.pmod(F.xxhash64(near_two), F.lit(groups)).alias("part"))
        .applyInArrow(weighed, "key long, seen long, numbers array<double>")).rows
    pairs, upward = np.zeros((256, 256)), np.zeros((256, 256))
    by_pair = runs.groupBy(F.shiftright("key", 8 * DEPTH).alias("near"), F.col("key").bitwiseAND(F.lit(255)).alias("symbol"))
    for r in by_pair.agg(F.sum("trained").alias("n")).collect():
        pairs[r["near"], r["symbol"]] = r["n"]
    sums = mixed.where("seen = 0").select("key", F.posexplode("numbers").alias("decision", "log"))
    for r in sums.groupBy("key", "decision").agg(F.sum("log").alias("log")).collect():
        upward[r["key"], r["decision"]] = r["log"]
    top = Top.of(pairs, upward)

    def valued(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column("key").to_numpy()
            chances = batch.column("numbers").flatten().to_numpy().reshape(-1, 8)
            yield pa.record_batch([batch.column("key"), batch.column("seen"), pa.array(top.log10(key, chances))],
                                  ["key", "seen", "value"])

    return mixed.where("seen > 0").mapInArrow(valued, "key long, seen long, value double")


class Known:
    """Values by key: a hash table for most keys, and a sorted list for those that share its slots."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.shift = np.uint64(64 - max(2 * len(keys), 2).bit_length())
        self.slots = np.zeros(1 << int(np.uint64(64) - self.shift), np.int32)
        self.slots[self._slot(self.keys)] = np.arange(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key, and whether it is known (else the value is 0)."""
        if not len(self.keys):
            return np.zeros(len(keys)), np.zeros(len(keys), bool)
        at = self.slots[self._slot(keys)]
        missed = np.flatnonzero(self.keys[at] != keys)
        at[missed] = np.minimum(np.searchsorted(self.keys, keys[missed]), len(self.keys) - 1)
        known = self.keys[at] == keys
        return np.where(known, self.values[at], 0.0), known


def _looked_up(documents: DataFrame, frequent: DataFrame) -> DataFrame:
    """Every document's sums over frequent keys, and its other keys as lists."""
    found = {kind: frequent.where(F.col("word") == kind).select("key", "value", "known").toArrow() for kind in _KINDS}
    columns = {k: [t.column(c).to_numpy() for c in ("key", "value", "known")] for k, t in found.items()}
    # Values of unseen words share one number, so their keys tell which they are.
    unseen = columns[True][0][~columns[True][2].astype(bool)]
    tables = documents.sparkSession.sparkContext.broadcast(({k: Known(c[0], c[1]) for k, c in columns.items()}, unseen))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, unseen = tables.value
        for batch in small(batches):
            for start, stop, data, offsets in text_slices(batch.column("text")):
                out = {"doc_id": batch.column("doc_id").slice(start, stop - start)}
                for kind, name in ((True, "word"), (False, "run")):
                    keys, own = _KINDS[kind](data, offsets)
                    value, inside = known[kind].find(keys)
                    # Every text has an end, so no row is empty.
                    out[f"{name}_sum"] = pa.array(np.add.reduceat(value, own[:-1]))
                    rest = np.append(0, np.cumsum(~inside))[own]
                    out[f"{name}_rest"] = pa.ListArray.from_arrays(pa.array(rest.astype(np.int32)), pa.array(keys[~inside]))
                    if kind:
                        out["n_tokens"] = pa.array(np.diff(own))
                        met = inside & ~np.isin(keys, unseen)
                        out["n_known"] = pa.array(np.add.reduceat(met.astype(np.int64), own[:-1]))
                yield pa.record_batch(out)

    rows = documents.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scored, f"doc_id {kind}, word_sum double, word_rest array<long>, n_tokens long, n_known long, "
                                   "run_sum double, run_rest array<long>")


def _is_frequent(values: DataFrame, most: int) -> Column:
    """Whether a key is among the ``most`` seen of its kind; keys of about the same count are taken or left together."""
    level = F.floor(8 * F.log2("seen"))
    sizes = values.groupBy("word", level.alias("level")).agg(F.count("*").alias("n"))
    least = {True: float("inf"), False: float("inf")}
    taken = dict.fromkeys(least, 0)
    for r in sorted(sizes.collect(), key=lambda r: -r["level"]):
        taken[r["word"]] += r["n"]
        if taken[r["word"]] <= most:
            least[r["word"]] = r["level"]
    return level >= F.when(F.col("word"), least[True]).otherwise(least[False])


def score(documents: DataFrame, learn: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every document.

    ``learn`` tells which rows the models learn from.  A-Z counts as lower case.
    ``score`` is the log10 probability of the whole text and its end by context-tree
    weighting; ``base_score`` is that of its words and end by their smoothed
    frequencies.  Contexts that training never met have no part in the mixture, and
    without training texts every decision has an even chance.  Null texts are empty:
    they hold an end alone.  Repeated rows count, and are scored, each for itself.
    """
    counts = scratch_table(count_all(documents, learn)).rows
    words, runs = counts.where("word"), counts.where("NOT word")
    n, v = words.agg(F.coalesce(F.sum("trained"), F.lit(0)), F.count_if(F.col("trained") > 0)).first()
    chance = (F.col("trained") + SMOOTHING) / F.lit(n + SMOOTHING * (v + 1))
    values = scratch_table(
        words.select(F.lit(True).alias("word"), "key", "seen", F.log10(chance).alias("value"), (F.col("trained") > 0).alias("known"))
        .unionByName(run_values(runs).select(F.lit(False).alias("word"), "*", F.lit(True).alias("known")))).rows
    is_frequent = _is_frequent(values, MOST_FREQUENT)
    rows = scratch_table(_looked_up(documents, values.where(is_frequent)).withColumn("row", F.monotonically_increasing_id())).rows
    rest = rows.select("row", F.lit(True).alias("word"), F.explode("word_rest").alias("key")).unionByName(
        rows.select("row", F.lit(False).alias("word"), F.explode("run_rest").alias("key")))
    more = rest.join(values.where(~is_frequent), ["word", "key"]).groupBy("row").agg(
        F.sum(F.when(F.col("word"), F.col("value"))).alias("more_word"),
        F.sum(F.when(~F.col("word"), F.col("value"))).alias("more_run"),
        F.count_if(F.col("word") & F.col("known")).alias("more_known"))
    plus = lambda own, other: (F.col(own) + F.coalesce(F.col(other), F.lit(0))).alias(own)
    return rows.join(more, "row", "left").select(
        "doc_id", "n_tokens", plus("n_known", "more_known"), F.lit(n).cast("long").alias("train_tokens"),
        plus("word_sum", "more_word").alias("base_score"), plus("run_sum", "more_run").alias("score"))
