"""Packing tokenised documents into fixed-length training sequences.

Documents are tokenised and ended by a separator; only those longer than a
sequence are cut.  Pieces are placed online by best fit among a fixed number of
open sequences.  A bitset keyed by free space finds the tightest one that still
fits in constant time.  When all are open and none fits, the fullest closes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import repeat
from threading import Timer

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitwall.llm.batches import small
from pitwall.llm.tables import stored

SEQUENCE_TOKENS = 2048
SEPARATOR = 0

# Sequences a packing task keeps open, and pieces it packs.
OPEN_SEQUENCES = 512
PIECES_PER_TASK = 100_000

_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

# Words whose ids a worker remembers, and seconds without work after which it frees them.
_REMEMBERED = 700_000
_IDLE_SECONDS = 8


# Byte-level vocabularies write bytes that have no visible Latin-1 character as those from 256 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_SYMBOLS = {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(_VISIBLE)))}


def _byte_symbols(text: str) -> str:
    """A text's UTF-8 bytes in the characters that a byte-level vocabulary is written in."""
    return text.encode().decode("latin-1").translate(_SYMBOLS)


class CachedTokenizer:
    """Token ids of whole texts under a byte-level BPE vocabulary, remembering the ids of words.

    The vocabulary's splitter always cuts before a single space, and between
    letters, punctuation and single line breaks.  So the ids of a text are those of
    its space-separated words in a row, each with the space before it, and lines of
    letters with punctuation behind need no search for further cuts.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.line_break = [x.id for x in self.merge(_byte_symbols("\n"))]
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.idle: Timer | None = None
        self.clear()

    def clear(self) -> None:
        self.place: dict[str, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.start = np.zeros(_REMEMBERED, np.int64)
        self.texts = np.zeros(_REMEMBERED, np.int32)  # how many texts each word was looked up for
        self.used = 0

    def forget_rare(self) -> None:
        """Make room for new words: keep those of several texts, the most frequent half at most."""
        known = len(self.place)
        texts = self.texts[:known]
        least = max(2, int(np.partition(texts, known // 2)[known // 2]) + 1)
        kept = np.flatnonzero(texts >= least)
        words, texts = list(self.place), texts[kept]
        start, length = self.start[kept], self.start[kept + 1] - self.start[kept]
        ends = np.cumsum(length)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(start - ends + length, length)] if len(kept) else self.ids[:0]
        self.clear()
        self._add([words[i] for i in kept], ids, length)
        self.texts[: len(kept)] = texts // 2

    @contextmanager
    def in_use(self) -> Iterator[CachedTokenizer]:
        """Keep what is remembered for the worker's next task, but free it if none comes soon."""
        if self.idle:
            self.idle.cancel()
            self.idle.join()
        try:
            yield self
        finally:
            self.idle = Timer(_IDLE_SECONDS, self.clear)
            self.idle.daemon = True
            self.idle.start()

    def _add(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        """Remember words; their ids follow one another, ``sizes`` many each."""
        first, self.used = self.used, self.used + len(ids)
        if self.used > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(ids)), np.uint32)])
        self.ids[first: self.used] = ids
        known = len(self.place)
        if known + len(words) >= len(self.start):
            self.start, self.texts = (
                np.concatenate([x, np.zeros(max(len(x), len(words)), x.dtype)]) for x in (self.start, self.texts))
        self.start[known + 1: known + 1 + len(words)] = first + np.cumsum(sizes)
        self.place.update(zip(words, range(known, known + len(words)), strict=True))

    def _merged(self, word: str, before: str = "Ġ") -> list[int] | None:
        """Ids of lines of letters with punctuation behind them, after a space; None for other words."""
        ids = []
        for line in word.split("\n"):
            letters = line.rstrip(_PUNCTUATION)
            if not letters.isalpha():
                return None
            if ids:
                ids += self.line_break
            ids += [x.id for x in self.merge(before + (letters if letters.isascii() else _byte_symbols(letters)))]
            if letters != line:
                ids += [x.id for x in self.merge(line[len(letters):])]
            before = ""
        return ids

    def learn(self, words: set[str]) -> None:
        plain, ids, sizes, other = [], [], [], []
        for word in words:
            own = self._merged(word)
            if own is None:
                other.append(word)
            else:
                plain.append(word)
                ids += own
                sizes.append(len(own))
        if plain:
            self._add(plain, np.array(ids, np.uint32), np.array(sizes))
        if other:
            spaced = [" " + x for x in other]
            found = self.tokenizer.encode(spaced, is_pretokenized=True, add_special_tokens=False)
            self._add(other, np.array(found.ids, np.uint32), np.bincount(found.word_ids, minlength=len(other)))

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        first, *words = text.split(" ")
        ids = self._merged(first, "")
        if ids is None:
            ids = self.tokenizer.encode(first, add_special_tokens=False).ids
        ids = np.array(ids, np.uint32)
        if not words:
            return ids
        # Runs of spaces and control strings of the vocabulary reach over words.
        if "  " in text or any(x in text for x in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        place = np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))
        if place.min() < 0:
            if len(self.place) > _REMEMBERED:
                self.forget_rare()
                place = np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))
            missed = np.flatnonzero(place < 0)
            new = [words[i] for i in missed.tolist()]
            self.learn(set(new))
            place[missed] = np.fromiter(map(self.place.__getitem__, new), np.int64, len(new))
        self.texts[place] += 1
        start = self.start[place]
        length = self.start[place + 1] - start
        ends = np.cumsum(length)
        return np.concatenate([ids, self.ids[np.arange(ends[-1]) + np.repeat(start - ends + length, length)]])


@lru_cache(maxsize=1)
def tokenizer_at(path: str) -> CachedTokenizer:
    """The tokenizer of this worker."""
    return CachedTokenizer(path)


def pieces(documents: DataFrame, tokenizer: str, sequence: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]) of every document.

    ``tokenizer`` is the path of a vocabulary file that every worker can read.
    A null text counts as empty and gives the separator alone.  Of a document
    that is cut, the first piece takes what is left over from whole sequences.
    """
    rows = documents.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with tokenizer_at(tokenizer).in_use() as encoder:
            for batch in small(batches):
                yield _cut_batch(encoder, batch, sequence, with_ids)

    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    return rows.mapInArrow(cut, schema + ", ids array<int>" * with_ids)


def _cut_batch(encoder: CachedTokenizer, batch: pa.RecordBatch, sequence: int, with_ids: bool) -> pa.RecordBatch:
    row, piece, start, length, crc, ids = [], [], [], [], [], []
    for i, text in enumerate(batch.column("text")):
        found = np.append(encoder.encode(text.as_py() or ""), np.uint32(SEPARATOR)).astype("<u4")
        ends = range(len(found) % sequence or sequence, len(found) + 1, sequence)
        for n, end in enumerate(ends):
            first = max(end - sequence, 0) if n else 0
            own = found[first:end]
            row.append(i)
            piece.append(n)
            start.append(first)
            length.append(len(own))
            crc.append(zlib.crc32(own.tobytes()))
            ids.append(own.view(np.int32))
    columns = {
        "doc_id": batch.column("doc_id").take(pa.array(row, pa.int64())), "piece": pa.array(piece, pa.int32()),
        "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(crc, pa.int64()),
    }
    if with_ids:
        ends = pa.array(np.cumsum([0, *length]), pa.int32())
        columns["ids"] = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids)))
    return pa.record_batch(columns)


class OpenSequences:
    """Online best fit among a fixed number of open sequences.

    Bit f of ``free`` is set while some open sequence has f tokens of free space.
    """

    def __init__(self, sequence: int = SEQUENCE_TOKENS, most: int = OPEN_SEQUENCES):
        self.sequence, self.most = sequence, most
        self.free, self.open, self.made = 0, 0, 0
        self.by_space: list[list[int]] = [[] for _ in range(sequence + 1)]

    def _take(self, space: int) -> int:
        number = self.by_space[space].pop()
        if not self.by_space[space]:
            self.free &= ~(1 << space)
        self.open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """(sequence number, offset in it) for a piece of ``length`` tokens."""
        fitting = self.free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            space, number = self.sequence, self.made
            self.made += 1
            if length < space and self.open == self.most:
                self._take((self.free & -self.free).bit_length() - 1)
        left = space - length
        if left:
            self.by_space[left].append(number)
            self.free |= 1 << left
            self.open += 1
        return number, self.sequence - space


def pack(cut: DataFrame, n_pieces: int, sequence: int = SEQUENCE_TOKENS) -> DataFrame:
    """The rows of pieces() with ``sequence_id`` and ``offset``; column ``number`` must tell them apart.

    Pieces are dealt evenly over tasks by a hash and arrive in the order of
    another, so a repeated task places them alike.  A task leaves at most its
    open sequences part-filled.
    """
    tasks = -(-n_pieces // PIECES_PER_TASK) or 1

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, first = OpenSequences(sequence), TaskContext.get().partitionId() << 40
        for batch in small(batches):
            places = np.array([packer.place(n) for n in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
            yield pa.record_batch(
                [*batch.columns, pa.array(places[:, 0] + first), pa.array(places[:, 1])],
                [*batch.schema.names, "sequence_id", "offset"],
            )

    schema = cut.selectExpr("*", "0L AS sequence_id", "0L AS offset").schema
    dealt = cut.repartition(tasks, F.xxhash64("number")).sortWithinPartitions(F.hash("number"), "number")
    return dealt.mapInArrow(placed, schema)


def pack_documents(documents: DataFrame, tokenizer: str, sequence: int = SEQUENCE_TOKENS,
                   with_ids: bool = False) -> DataFrame:
    """The pieces of all documents with their places in sequences, and their token ids if asked for.

    Only lengths take part in the packing; ids join their places afterwards.
    """
    cut = pieces(documents, tokenizer, sequence, with_ids).withColumn("number", F.monotonically_increasing_id())
    cut = stored(cut)
    places = pack(cut.drop("ids"), cut.count(), sequence)
    return (places.join(cut.select("number", "ids"), "number") if with_ids else places).drop("number")
