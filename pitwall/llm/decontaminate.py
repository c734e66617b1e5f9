"""Benchmark decontamination: find test questions and answers inside documents.

All windows of 13 benchmark words form one Aho-Corasick automaton, so a document
is read once however many windows there are.  Texts are matched in a normal
form (lower-case words with single spaces); matches are mapped back to character
offsets of the original.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import small

WINDOW_WORDS = 13

# Benchmark text per automaton.  More text makes more automata, each read over all documents in turn.
AUTOMATON_BYTES = 8 << 20

# A document is contaminated when at least this share of its words lies in benchmark windows.
LEAST_SHARE = 0.05

# Word bytes are digits, letters and everything outside ASCII; the rest separates words.
_NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

FOUND = "contamination"
_PASSAGE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_FOUND_TYPE = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("words", pa.list_(_PASSAGE)), ("passages", pa.list_(_PASSAGE)),
    ("items", pa.list_(pa.string())),
])
_FOUND_DDL = (
    "struct<n_words: bigint, n_hit: bigint, words: array<struct<start: bigint, end: bigint>>, "
    "passages: array<struct<start: bigint, end: bigint>>, items: array<string>>"
)


def normal_words(text: str | None) -> list[bytes]:
    """The words of a text in normal form, as UTF-8."""
    return (text or "").encode().translate(_NORMAL).split()


class Windows:
    """The word windows of benchmark items and, built once per worker, their automaton."""

    def __init__(self, items: list[tuple[str | None, str | None]], size: int = WINDOW_WORDS):
        found: dict[str, tuple[int, set[str]]] = defaultdict(lambda: (0, set()))
        for item, text in items:
            words = normal_words(text)
            for i in range(max(len(words) - size, 0) + 1 if words else 0):
                window = words[i: i + size]
                # Bytes as characters: the automaton takes strings.
                key = f" {b' '.join(window).decode('latin-1')} "
                owners = found.get(key, (0, set()))[1]
                found[key] = (len(window), owners | ({item} if item is not None else set()))
        self.windows = dict(found)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton | None:
        built = ahocorasick.Automaton()
        for window, found in self.windows.items():
            built.add_word(window, found)
        built.make_automaton()
        return built if self.windows else None

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged (first word, end word) intervals inside window occurrences, and the items that own them."""
        if self.automaton is None or not words:
            return [], set()
        normal = f" {b' '.join(words).decode('latin-1')} "
        matches = list(self.automaton.iter(normal))
        if not matches:
            return [], set()
        spaces = np.flatnonzero(np.frombuffer(normal.encode("latin-1"), np.uint8) == 32)
        ends = np.searchsorted(spaces, [end for end, _ in matches])
        spans = [(int(end) - length, int(end)) for end, (_, (length, _)) in zip(ends, matches, strict=True)]
        return merged(spans), set().union(*(owners for _, (_, owners) in matches))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching intervals joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def original_spans(text: str, words: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Character offsets in the original text of intervals of normal words."""
    if not words:
        return []
    raw = text.encode()
    inside = np.frombuffer(raw.translate(_NORMAL), np.uint8) != 32
    edges = np.diff(inside.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    characters = np.concatenate([[0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)])
    return [(int(characters[starts[a]]), int(characters[ends[b - 1]])) for a, b in words]


def _scan(windows: Broadcast, keep: list[str]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            before = batch.column(FOUND).to_pylist()
            rows = []
            for text, earlier in zip(batch.column("text"), before, strict=True):
                text = text.as_py() or ""
                words = normal_words(text)
                spans, items = windows.value.find(words)
                if earlier:
                    spans = merged(spans + [(x["start"], x["end"]) for x in earlier["words"]])
                    items |= set(earlier["items"])
                rows.append({
                    "n_words": len(words), "n_hit": sum(b - a for a, b in spans),
                    "words": [{"start": a, "end": b} for a, b in spans],
                    "passages": [{"start": a, "end": b} for a, b in original_spans(text, spans)],
                    "items": sorted(items),
                })
            yield pa.record_batch([*(batch.column(c) for c in keep), pa.array(rows, _FOUND_TYPE)], [*keep, FOUND])

    return scan


def find_benchmark(documents: DataFrame, benchmark: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The documents' columns (or those in ``keep``) with a struct column ``contamination``.

    It holds the number of words, the number inside benchmark windows, the hit
    passages as word and as character intervals, and the items found.  An item
    shorter than a window is one window; an item without words is none.  Windows
    of items without an id count as hits but name no item.  Null texts have no
    words.  A column already named ``contamination`` is replaced.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // AUTOMATON_BYTES) or 1
    keep = keep or [c for c in documents.columns if c != FOUND]
    rows = documents.drop(FOUND).withColumn(FOUND, F.lit(None).cast(_FOUND_DDL))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        windows = documents.sparkSession.sparkContext.broadcast(Windows([(r["item"], r["text"]) for r in own]))
        columns = keep if block == blocks - 1 else [c for c in rows.columns if c != FOUND]
        rows = rows.mapInArrow(_scan(windows, columns), rows.select(*columns, FOUND).schema)
    return rows


def is_contaminated(least_share: float = LEAST_SHARE) -> Column:
    """Whether enough of a document's words lie in benchmark windows."""
    found = F.col(FOUND)
    return (found["n_hit"] > 0) & (found["n_hit"] * round(1 / least_share) >= found["n_words"])


def keep_clean(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    return find_benchmark(documents, benchmark).where(~is_contaminated()).drop(FOUND)
