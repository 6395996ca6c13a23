"""Word language model: interpolated modified Kneser-Ney over word pairs.

Spark counts words, then pairs.  Each range of hashes or word numbers becomes
sorted arrays in files of a shared folder, which the workers map into memory
when they score texts; no process ever holds the whole model.  A word's number
is its place among the sorted hashes, so pairs are exact, and every text ends
with a token of its own, which also stands before its first word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.scratch import new_folder, runs_of, stored
from vigil.llm.text import BLANK_SPLIT, Texts, slices

END = np.uint64(0x5851F42D4C957F2D)
#: Counts that a task collects before it adds up equal ones.
PENDING = 4 << 20

_COUNTS = "bucket int, keys binary, counts binary"


class Tally:
    """Counts by key, of which equal keys are added up from time to time."""

    def __init__(self):
        self.keys, self.counts, self.size, self.settled = [], [], 0, 0

    def add(self, keys: np.ndarray, counts: np.ndarray | None = None) -> None:
        self.keys.append(keys)
        self.counts.append(np.ones(len(keys), np.uint64) if counts is None else counts)
        self.size += len(keys)
        if self.size > 2 * self.settled + PENDING:
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate(self.keys) if self.keys else np.zeros(0, np.uint64)
        counts = np.concatenate(self.counts) if self.counts else np.zeros(0, np.uint64)
        order = np.argsort(keys)
        keys = keys[order]
        new = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))[: len(keys)])
        keys, counts = keys[new], np.add.reduceat(counts[order], new) if len(new) else counts
        self.keys, self.counts, self.size, self.settled = [keys], [counts], len(keys), len(keys)
        return keys, counts

    def parts(self, buckets: np.ndarray, n: int) -> Iterator[pa.RecordBatch]:
        """The totals by bucket, which grows with the key."""
        keys, counts = self.keys[0], self.counts[0]
        bounds = np.searchsorted(buckets, np.arange(n + 1)).tolist()
        some = [(b, x, y) for b, (x, y) in enumerate(zip(bounds, bounds[1:])) if y > x]
        yield pa.record_batch({"bucket": pa.array([b for b, _, _ in some], pa.int32()), "keys": pa.array([keys[x:y].tobytes() for _, x, y in some], pa.binary()), "counts": pa.array([_narrow(counts[x:y]).tobytes() for _, x, y in some], pa.binary())})


def _narrow(counts: np.ndarray) -> np.ndarray:
    """The same counts in the smallest unsigned type that holds them all."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _added(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    tally = Tally()
    for row in zip(rows["keys"], rows["counts"]):
        keys, counts = (x.as_py() for x in row)
        tally.add(np.frombuffer(keys, np.uint64), np.frombuffer(counts, f"u{8 * len(counts) // len(keys)}").astype(np.uint64))
    return tally.total()


def _write(folder: str, name: str, values: np.ndarray) -> None:
    """A file that appears whole, also if a task runs twice."""
    os.makedirs(folder, exist_ok=True)
    own = f"{folder}/.{name}-{os.getpid()}-{os.urandom(4).hex()}.npy"
    np.save(own, values)
    os.replace(own, f"{folder}/{name}.npy")


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What keys counted once, twice and more often give up; ``counts`` has how many keys occur 1 to 4 times."""
    n1, n2, n3, n4 = (float(max(c, 1)) for c in counts)
    y = n1 / (n1 + 2 * n2)
    return np.array([0, *(min(max(k - (k + 1) * y * b / a, 0.05), k - 0.05) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))])


def _of_counts(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


@dataclass
class Model:
    """Where the arrays of a model lie, and the totals that belong to them."""

    folder: str
    buckets: int
    #: Number of words before each range of hashes, and of all words.
    offsets: np.ndarray
    tokens: int
    pair_discounts: np.ndarray | None = None
    word_discounts: np.ndarray | None = None
    pairs: int = 0
    word_share: float = 1.0

    @property
    def words(self) -> int:
        return int(self.offsets[-1])

    def file(self, name: str, bucket: int) -> np.ndarray:
        """An array mapped into memory, once in each process."""
        key = (name, bucket)
        files = self.__dict__.setdefault("_files", {})
        if key not in files:
            path = f"{self.folder}/{name}-{bucket}.npy"
            files[key] = np.load(path, mmap_mode="r") if os.path.exists(path) else np.zeros(0, np.uint64)
        return files[key]

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_files"}

    def bucket_of_hash(self, hashes: np.ndarray) -> np.ndarray:
        return (((hashes >> np.uint64(32)) * np.uint64(self.buckets)) >> np.uint64(32)).astype(np.int64)

    def bucket_of_word(self, numbers: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, numbers, "right") - 1

    def numbered(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's number, the number of words if it has none, and its count."""
        unique, which = np.unique(hashes, return_inverse=True)
        numbers, counts = np.full(len(unique), self.words), np.zeros(len(unique), np.int64)
        bounds = np.searchsorted(self.bucket_of_hash(unique), np.arange(self.buckets + 1))
        for b, (x, y) in enumerate(zip(bounds, bounds[1:])):
            known = self.file("hashes", b)
            if y > x and len(known):
                at = np.minimum(np.searchsorted(known, unique[x:y]), len(known) - 1)
                same = known[at] == unique[x:y]
                numbers[x:y] = np.where(same, at + self.offsets[b], self.words)
                counts[x:y] = np.where(same, self.file("counts", b)[at], 0)
        return numbers[which], counts[which]

    def by_word(self, name: str, numbers: np.ndarray, width: int) -> np.ndarray:
        """The rows of a table with one row a word; zeros for unknown words."""
        out = np.zeros((len(numbers), width))
        bucket = np.where(numbers < self.words, self.bucket_of_word(numbers), -1)
        for b in np.unique(bucket[bucket >= 0]):
            own, table = np.flatnonzero(bucket == b), self.file(name, b)
            if len(table):
                out[own] = table[numbers[own] - self.offsets[b]].reshape(-1, width)
        return out

    def pair_counts(self, keys: np.ndarray) -> np.ndarray:
        """Counts of sorted pairs."""
        out = np.zeros(len(keys))
        first = keys >> np.uint64(32)
        bounds = np.searchsorted(first, self.offsets)
        for b, (x, y) in enumerate(zip(bounds, bounds[1:])):
            known = self.file("pairs", b)
            if y > x and len(known):
                at = np.minimum(np.searchsorted(known, keys[x:y]), len(known) - 1)
                out[x:y] = np.where(known[at] == keys[x:y], self.file("pair_counts", b)[at], 0)
        return out

    def log10(self, before: np.ndarray, words: np.ndarray) -> np.ndarray:
        """log10 of the probability of each word after the one before it."""
        keys, which = np.unique((before.astype(np.uint64) << np.uint64(32)) | words.astype(np.uint64), return_inverse=True)
        before, words = (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        uniform = 1 / (self.words + 1)
        ahead = self.by_word("ahead", words, 1)[:, 0]
        less = self.word_discounts[np.minimum(ahead, 3).astype(np.int64)]
        word = (ahead - less) / max(self.pairs, 1) + self.word_share * uniform
        after = self.by_word("after", before, 4)
        total = np.maximum(after[:, 0], 1)
        share = np.where(after[:, 0] > 0, after[:, 1:] @ self.pair_discounts[1:] / total, 1)
        count = self.pair_counts(keys)
        less = self.pair_discounts[np.minimum(count, 3).astype(np.int64)]
        return np.log10((count - less) / total + share * word)[which]


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of some texts with an end after each text, and where each text begins."""
    words = texts.words(BLANK_SPLIT)
    first = words.first + np.arange(len(texts) + 1)
    out = np.full(first[-1], END)
    out[np.arange(len(words)) + words.text_of()] = words.hashes(lower=True)
    return out, first


def _before(numbers: np.ndarray, first: np.ndarray, end: int) -> np.ndarray:
    before = np.concatenate(([end], numbers[:-1]))
    before[first[:-1]] = end
    return before


def fit(documents: DataFrame) -> Model:
    """A model of the documents' texts, in files under the session's checkpoint folder.

    That folder must be mounted on all workers under the same path.  A null
    text counts as empty.
    """
    spark = documents.sparkSession
    url = urlparse(new_folder(spark, "language-model"))
    if url.scheme not in ("", "file"):
        raise ValueError(f"workers map the model into memory, so {url.geturl()} must be a mounted folder")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    model = Model(url.path, buckets, np.zeros(buckets + 1, np.int64), 0)
    texts = documents.select(F.col("text").cast("string"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for batch in batches:
            for part in slices(batch["text"]):
                tally.add(tokens(part)[0])
        yield from tally.parts(model.bucket_of_hash(tally.total()[0]), buckets)

    def write_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs_of(batches, ["bucket"]):
            bucket = rows["bucket"][0].as_py()
            hashes, counts = _added(rows)
            _write(model.folder, f"hashes-{bucket}", hashes)
            _write(model.folder, f"counts-{bucket}", _narrow(counts))
            yield pa.record_batch({"bucket": [bucket], "words": [len(hashes)], "tokens": [int(counts.sum(dtype=np.int64))]})

    by_bucket = lambda df: df.repartition(buckets, "bucket").sortWithinPartitions("bucket")
    sizes = by_bucket(texts.mapInArrow(count_words, _COUNTS)).mapInArrow(write_words, "bucket long, words long, tokens long").collect()
    words = np.zeros(buckets, np.int64)
    for row in sizes:
        words[row.bucket] = row.words
    model.offsets, model.tokens = np.concatenate(([0], np.cumsum(words))), sum(r.tokens for r in sizes)
    counted = Model(model.folder, buckets, model.offsets, model.tokens)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        end = int(counted.numbered(np.array([END]))[0][0])
        for batch in batches:
            for part in slices(batch["text"]):
                hashes, first = tokens(part)
                numbers, _ = counted.numbered(hashes)
                tally.add((_before(numbers, first, end).astype(np.uint64) << np.uint64(32)) | numbers.astype(np.uint64))
        keys, _ = tally.total()
        yield from tally.parts(counted.bucket_of_word((keys >> np.uint64(32)).astype(np.int64)), buckets)

    def write_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs_of(batches, ["bucket"]):
            bucket = rows["bucket"][0].as_py()
            keys, counts = _added(rows)
            _write(counted.folder, f"pairs-{bucket}", keys)
            _write(counted.folder, f"pair_counts-{bucket}", _narrow(counts))
            first = (keys >> np.uint64(32)).astype(np.int64) - counted.offsets[bucket]
            n = int(words[bucket])
            _write(counted.folder, f"after-{bucket}", np.stack([np.bincount(first, counts, n), *(np.bincount(first[own], minlength=n) for own in (counts == 1, counts == 2, counts > 2))], 1).astype(np.float64))
            tally = Tally()
            tally.add(keys & np.uint64(0xFFFFFFFF))
            second, _ = tally.total()
            for batch in tally.parts(counted.bucket_of_word(second.astype(np.int64)), buckets):
                told = pa.array([_of_counts(counts)] + [None] * (len(batch) - 1), pa.list_(pa.int64()))
                yield batch.append_column("of_counts", told)

    pairs = stored(by_bucket(texts.mapInArrow(count_pairs, _COUNTS)).mapInArrow(write_pairs, f"{_COUNTS}, of_counts array<long>"), "pairs")

    def write_ahead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs_of(batches, ["bucket"]):
            bucket = rows["bucket"][0].as_py()
            numbers, counts = _added(rows)
            ahead = np.zeros(int(words[bucket]), np.float64)
            ahead[numbers.astype(np.int64) - counted.offsets[bucket]] = counts
            _write(counted.folder, f"ahead-{bucket}", ahead)
            more = [int((counts == 1).sum()), int((counts == 2).sum()), int((counts > 2).sum()), int(counts.sum(dtype=np.int64))]
            yield pa.record_batch({"of_counts": pa.array([_of_counts(counts) + more], pa.list_(pa.int64()))})

    ahead = by_bucket(pairs.drop("of_counts")).mapInArrow(write_ahead, "of_counts array<long>").collect()
    of_words = np.sum([r.of_counts for r in ahead] or [[0] * 8], 0)
    totals = pairs.where("of_counts is not null").select(*(F.sum(F.col("of_counts")[i]) for i in range(4))).first()
    model.pair_discounts, model.word_discounts = _discounts([x or 0 for x in totals]), _discounts(of_words[:4])
    model.pairs = int(of_words[7])
    model.word_share = float(of_words[4:7] @ model.word_discounts[1:] / model.pairs) if model.pairs else 1.0
    return model


def scored(documents: DataFrame, model: Model) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, base_score and score.

    ``score`` is the log10 probability of the whole text with its end, so
    10 ** (-score / n_tokens) is its perplexity.  ``base_score`` is that of a
    model that adds one to the count of each word.  A null text counts as empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: Model = shared.value
        end = int(model.numbered(np.array([END]))[0][0])
        for batch in batches:
            for texts in slices(batch["text"]):
                hashes, first = tokens(texts)
                numbers, counts = model.numbered(hashes)
                base = np.log10((counts + 1) / (model.tokens + model.words + 1))
                score = model.log10(_before(numbers, first, end), numbers)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"][texts.rows], "n_tokens": pa.array(np.diff(first)), "n_known": pa.array(np.add.reduceat((counts > 0).astype(np.int64), first[:-1])),
                    "base_score": pa.array(np.add.reduceat(base, first[:-1])), "score": pa.array(np.add.reduceat(score, first[:-1])),
                })

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(work, "doc_id long, n_tokens long, n_known long, base_score double, score double")
