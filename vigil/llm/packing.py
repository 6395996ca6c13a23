"""Documents packed into training sequences of a fixed length, with almost no padding.

Each task keeps a few sequences open and puts a document where it leaves the
least room.  One that fits nowhere tops up the fullest sequence, which is then
done, and goes on in another.  What is still open in the end is merged, first
inside each task, then over groups of tasks.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.scratch import stored
from vigil.llm.text import BLANK_SPLIT, Texts, Words, between, byte_values, LOWER, prefix_sums, slices

SEQUENCE_TOKENS = 4096
#: Sequences that a task keeps open.
OPEN_SEQUENCES = 32
#: Tasks whose last open sequences are merged in one.
MERGED_TASKS = 32
#: Number of the token behind each document.
END = 2
#: Distinct words whose tokens a task remembers before it starts afresh.
REMEMBERED_WORDS = 1 << 19
#: Bytes of tokens in one batch of results.
BATCH_BYTES = 4 << 20

PIECE = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long, open boolean"

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_STOP = np.zeros(256, bool)
_STOP[[*b",.;:!?"]] = True


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Encoder:
    """Token numbers of whole texts; equal words are cut into tokens once.

    The vocabulary never joins characters over white space, nor a letter with
    a stop behind it, so texts can be cut there.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark deals out the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The token numbers of all texts, and where those of each begin and end."""
        data = texts.data.tobytes()
        if b"<|" in data:  # such a mark may be one token, whatever stands around it
            found = [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(
                [data[a:b].decode() for a, b in zip(texts.offsets[:-1], texts.offsets[1:])], add_special_tokens=False)]
            return np.concatenate(found), np.concatenate(([0], np.cumsum([len(x) for x in found])))
        words = texts.words(BLANK_SPLIT)
        starts, ends = self.before_stops(words)
        hashes = between(prefix_sums(byte_values()[LOWER][texts.data]), starts, ends)
        distinct, example, word = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        place = np.array([self.known.get(h, -1) for h in distinct.tolist()], np.int64)
        new = np.flatnonzero(place < 0)
        if len(new):
            at = example[new]
            cut = self.tokenizer.encode_batch_fast([data[a:b].decode() for a, b in zip(starts[at], ends[at])], add_special_tokens=False)
            place[new] = np.arange(len(self.ends) - 1, len(self.ends) - 1 + len(new))
            self.known.update(zip(distinct[new].tolist(), place[new].tolist()))
            found = [x.ids for x in cut]
            self.ids = np.concatenate((self.ids, np.array([i for x in found for i in x], np.uint32)))
            self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum([len(x) for x in found])))
        place = place[word]
        counts = self.ends[place + 1] - self.ends[place]
        after = np.concatenate(([0], np.cumsum(counts)))
        ids = self.ids[np.arange(after[-1]) + np.repeat(self.ends[place] - after[:-1], counts)]
        return ids, after[np.searchsorted(starts, texts.offsets)]

    @staticmethod
    def before_stops(words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the words, each cut before a stop that follows a letter."""
        data = words.texts.data
        letter = _LETTER[data]
        accented = np.zeros(len(data), bool)  # U+00C0 to U+00FF but for the signs of multiplication and division
        accented[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        cut = np.flatnonzero(_STOP[data[1:]] & (letter | accented)[:-1]) + 1
        cut = np.setdiff1d(cut, words.starts, assume_unique=True)
        return np.sort(np.concatenate((words.starts, cut))), np.sort(np.concatenate((words.ends, cut)))


@cache
def encoder(path: str) -> Encoder:
    """One encoder for all tasks of a worker, which so share the words it remembers."""
    return Encoder(path)


@dataclass(frozen=True)
class Piece:
    """Some tokens of a document: its first is number ``start`` of ``doc_tokens``."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def split(self, n: int) -> tuple[Piece, Piece]:
        return replace(self, ids=self.ids[:n]), replace(self, ids=self.ids[n:], start=self.start + n)


@dataclass(order=True)
class Sequence:
    room: int
    number: int
    pieces: list[Piece] = field(default_factory=list, compare=False)


class Packer:
    """A bounded number of open sequences, each piece placed where it leaves the least room."""

    def __init__(self, size: int, limit: int, first_number: int = 0):
        self.size, self.limit, self.number = size, limit, first_number
        self.open: list[Sequence] = []  # by room

    def place(self, piece: Piece) -> Iterator[Sequence]:
        """Put the piece into open sequences; yields those that are full."""
        while len(piece.ids):
            at = bisect_left(self.open, len(piece.ids), key=lambda s: s.room)
            if at < len(self.open):
                into = self.open.pop(at)
            elif len(self.open) < self.limit:
                into = Sequence(self.size, self.number)
                self.number += 1
            else:
                into = self.open.pop(0)
            head, piece = piece.split(into.room)
            into.pieces.append(head)
            into.room -= len(head.ids)
            if into.room:
                insort(self.open, into)
            else:
                yield into

    def merge(self) -> Iterator[Sequence]:
        """Deal the emptiest sequences out to the others until one is open at most."""
        while len(self.open) > 1:
            self.limit = len(self.open) - 1
            for piece in self.open.pop().pieces:
                yield from self.place(piece)


def powers_of_two(sequence: Sequence, first_number: int) -> Iterator[Sequence]:
    """The same pieces in sequences whose lengths are powers of two, which need no padding."""
    pieces = sequence.pieces[::-1]
    left = sum(len(p.ids) for p in pieces)
    while left:
        size = 1 << (left.bit_length() - 1)
        out = Sequence(size, first_number)
        while out.room:
            head, tail = pieces.pop().split(out.room)
            out.pieces.append(head)
            out.room -= len(head.ids)
            if len(tail.ids):
                pieces.append(tail)
        yield out
        left, first_number = left - size, first_number + 1


def _batches(sequences: Iterable[tuple[Sequence, bool]]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset", "open"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]

    def batch() -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for sequence, is_open in sequences:
        offset = 0
        for p in sequence.pieces:
            rows.append((p.doc_id, p.start, p.ids.astype("<u4").tobytes(), p.doc_tokens, sequence.number, offset, is_open))
            offset += len(p.ids)
        size += 4 * offset
        if size >= BATCH_BYTES:
            yield batch()
            rows, size = [], 0
    if rows:
        yield batch()


def _first_number(level: int) -> int:
    """Sequence numbers of a task: its own 2**32 inside those of the level."""
    return (level << 56) + (TaskContext.get().partitionId() << 32)


def _packed(pieces: Iterable[Piece], packer: Packer, last: bool = False) -> Iterator[tuple[Sequence, bool]]:
    for piece in pieces:
        for full in packer.place(piece):
            yield full, False
    for full in packer.merge():
        yield full, False
    for rest in packer.open:
        if last:
            for short in powers_of_two(rest, packer.number):
                yield short, False
        else:
            yield rest, True


def packed(documents: DataFrame, path: str, size: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Every document's tokens, each followed by END, as pieces of sequences of ``size`` tokens.

    ``path`` names the vocabulary.  One row per piece: doc_id, start (its place
    in the document), ids (32-bit little-endian token numbers), doc_tokens,
    sequence_id and offset (its place in the sequence).  Every token is in one
    piece.  All sequences are full but for a few of the last tokens, whose
    lengths are powers of two.  A null or empty text is END alone; equal
    documents stay apart; without documents there are no rows.  A document's
    tokens must fit into memory, but may fill any number of sequences.
    """

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[Piece]:
            for batch in batches:
                for texts in slices(batch["text"]):
                    ids, ends = encoder(path).encode(texts)
                    for doc_id, a, b in zip(batch["doc_id"][texts.rows].to_pylist(), ends[:-1].tolist(), ends[1:].tolist()):
                        yield Piece(doc_id, 0, np.append(ids[a:b], np.uint32(END)), b - a + 1)

        yield from _batches(_packed(pieces(), Packer(size, open_sequences, _first_number(0))))

    columns = [c.split()[0] for c in PIECE.split(", ")][:-1]
    table = stored(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(first, PIECE), "packed")
    done = table.where("not open").select(*columns)
    waiting = table.where("open")
    level, tasks = 0, waiting.select("sequence_id").distinct().count()
    while tasks:
        level, groups = level + 1, -(-tasks // MERGED_TASKS)
        merged = stored(_merged(waiting, size, level, groups), "packed")
        done = done.union(merged.where("not open").select(*columns))
        waiting = merged.where("open")
        tasks = waiting.select("sequence_id").distinct().count() if groups > 1 else 0
    return done


def _merged(waiting: DataFrame, size: int, level: int, groups: int) -> DataFrame:
    """Open sequences packed together in ``groups`` tasks; the only task of all leaves none open."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (Piece(r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4"), r["doc_tokens"]) for batch in batches for r in batch.to_pylist())
        yield from _batches(_packed(pieces, Packer(size, 1, _first_number(level)), last=groups == 1))

    group = F.pmod(F.xxhash64("sequence_id"), F.lit(groups))
    return waiting.repartition(groups, group).sortWithinPartitions("sequence_id", "offset").mapInArrow(merge, PIECE)
