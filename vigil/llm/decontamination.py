"""Benchmark decontamination: verbatim matches of benchmark texts in documents.

Each task sorts suffixes of a shard of document words into a suffix array and
looks every benchmark suffix up in it by binary search, one word deeper at a
time.  That gives all places where at least a window of words agrees, and how
far the longest match goes.  Benchmark texts reach the tasks in blocks of
bounded size, and documents never leave their partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.text import ALNUM_SPLIT, Texts, between, prefix_sums, slices, windows

#: Consecutive words that a document must share with a benchmark text.
WINDOW_WORDS = 10
#: Benchmark text that is sent to every executor at once.
BLOCK_BYTES = 16 << 20
#: Document suffixes whose first words, so many at most, open no window are left out of the suffix array.
LEAD_WORDS = 4


class Benchmark:
    """One block of benchmark texts as word numbers, with every suffix that opens a window."""

    def __init__(self, ids: list[str], texts: list[str], window: int):
        found = list(slices(pa.array(texts, pa.large_string()), 1 << 62, 1 << 62)) or [Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))]
        words = found[0].words(ALNUM_SPLIT)
        hashes = words.hashes(lower=True)
        self.ids = ids
        self.vocabulary, numbers = np.unique(hashes, return_inverse=True)
        self.words = numbers + 1
        self.starts, ends, self.item = windows(words.first, window, short=True)
        self.window = ends - self.starts
        self.left = words.first[self.item + 1] - self.starts
        self.lead = int(min(LEAD_WORDS, self.window.min(initial=LEAD_WORDS)))
        self.leads = np.unique(between(prefix_sums(hashes), self.starts, self.starts + self.lead))

    def numbered(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's number in the vocabulary, from 1; 0 if it isn't there."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)


def suffix_array(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, depth: int) -> np.ndarray:
    """The starts in the order of the words that follow them up to their ends, ``depth`` words at most."""
    order = np.arange(len(starts))
    group = np.zeros(len(starts), np.int64)
    open_ = np.arange(len(starts))
    for d in range(depth):
        if not len(open_):
            break
        own = order[open_]
        at = starts[own] + d
        word = np.where(at < ends[own], words[np.minimum(at, len(words) - 1)], -1)
        by = np.lexsort((word, group[open_]))
        order[open_], word = own[by], word[by]
        new = np.concatenate(([True], (group[open_][1:] != group[open_][:-1]) | (word[1:] != word[:-1])))
        first = open_[np.flatnonzero(new)]
        group[open_] = first[np.cumsum(new) - 1]
        alone = new & np.append(new[1:], True)
        open_ = open_[~alone & (word >= 0)]
    return order


def search(suffixes: np.ndarray, ends: np.ndarray, words: np.ndarray, sought: Benchmark) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every benchmark suffix the range of document suffixes that share its window; for every document suffix its longest match in words."""
    low, high = np.zeros(len(sought.starts), np.int64), np.full(len(sought.starts), len(suffixes))
    first, last, longest = np.zeros_like(low), np.zeros_like(low), np.zeros(len(suffixes), np.int64)
    active = np.arange(len(low))
    depth = 0
    while len(active := active[(low[active] < high[active]) & (sought.left[active] > depth)]):
        word = sought.words[sought.starts[active] + depth]
        bounds = []
        for right in (False, True):
            a, b = low[active], high[active]
            while (going := a < b).any():
                middle = (a + b) // 2
                place = suffixes[np.minimum(middle, len(suffixes) - 1)] + depth
                there = np.where(place < ends[np.minimum(middle, len(suffixes) - 1)], words[np.minimum(place, len(words) - 1)], -1)
                up = going & ((there <= word) if right else (there < word))
                a, b = np.where(up, middle + 1, a), np.where(going & ~up, middle, b)
            bounds.append(a)
        low[active], high[active] = bounds
        depth += 1
        some = active[low[active] < high[active]]
        whole = some[sought.window[some] == depth]
        first[whole], last[whole] = low[whole], high[whole]
        some = some[sought.window[some] <= depth]
        reached = np.bincount(low[some], minlength=len(suffixes) + 1) - np.bincount(high[some], minlength=len(suffixes) + 1)
        longest[np.cumsum(reached)[:-1] > 0] = depth
    return first, last, longest


def matches(texts: Texts, sought: Benchmark) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word counts, a mark for each word inside a match, the texts and items of matches, and each text's longest."""
    words = texts.words(ALNUM_SPLIT)
    hashes, hit = words.hashes(lower=True), np.zeros(len(words) + 1, np.int64)
    starts, _, text = windows(words.first, sought.lead)
    starts_end = words.first[text + 1]
    opens = between(prefix_sums(hashes), starts, starts + sought.lead)
    kept = np.flatnonzero(np.isin(opens, sought.leads))
    starts, ends, text = starts[kept], starts_end[kept], text[kept]
    if not len(starts):
        return words.first, hit[:-1] > 0, *[np.zeros(0, np.int64)] * 2, np.zeros(len(texts), np.int64)
    numbers = sought.numbered(hashes)
    order = suffix_array(numbers, starts, ends, int(sought.left.max()))
    starts, ends, text = starts[order], ends[order], text[order]
    first, last, longest = search(starts, ends, numbers, sought)
    size = last - first
    which = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size) + first[which]
    np.add.at(hit, starts[place], 1)
    np.add.at(hit, starts[place] + sought.window[which], -1)
    pairs = np.unique(text[place] * len(sought.ids) + sought.item[which])
    length = np.zeros(len(texts), np.int64)
    np.maximum.at(length, text, longest)
    return words.first, np.cumsum(hit)[:-1] > 0, pairs // len(sought.ids), pairs % len(sought.ids), length


def _searched(block, last: bool):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sought: Benchmark = block.value
        for batch in batches:
            for texts in slices(batch["text"]):
                first, hit, text, item, length = matches(texts, sought)
                before = {k: batch[k][texts.rows].to_pylist() for k in ("hits", "item_ids", "longest")}
                items = [list(x or []) for x in before["item_ids"]]
                longest = np.array([x or 0 for x in before["longest"]], np.int64)
                for t, i in zip(text.tolist(), item.tolist()):
                    items[t].append(sought.ids[i])
                longest = np.maximum(longest, length)
                hits, n_hit = [], []
                for i, held in enumerate(before["hits"]):
                    own = hit[first[i] : first[i + 1]]
                    if held:
                        own = own | np.unpackbits(np.frombuffer(held, np.uint8), count=len(own)).astype(bool)
                    n_hit.append(int(own.sum()))
                    hits.append(np.packbits(own).tobytes() if n_hit[-1] and not last else None)
                out = {
                    "doc_id": batch["doc_id"][texts.rows], "text": pa.nulls(len(texts), pa.string()) if last else batch["text"][texts.rows],
                    "n_words": pa.array(np.diff(first), pa.int64()), "n_hit": pa.array(n_hit, pa.int64()), "hits": pa.array(hits, pa.binary()),
                    "item_ids": pa.array(items, pa.list_(pa.string())), "longest": pa.array(longest),
                }
                yield pa.record_batch(out)

    return work


def _blocks(benchmark: DataFrame, window: int) -> Iterator[Benchmark]:
    """The benchmark, a bounded amount of text at a time; one empty block if it has no text."""
    ids, texts, size, any_ = [], [], 0, False
    for item, text in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.col("text").cast("string")).where("text is not null").toLocalIterator():
        if ids and size + len(text) > BLOCK_BYTES // 4:
            yield Benchmark(ids, texts, window)
            ids, texts, size, any_ = [], [], 0, True
        ids.append(item)
        texts.append(text)
        size += len(text)
    if ids or not any_:
        yield Benchmark(ids, texts, window)


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, item_ids and longest.

    Words are lower-cased runs of ASCII letters, digits and characters beyond
    ASCII.  ``n_hit`` counts the document's words inside a match of ``window``
    words or of a whole shorter benchmark text, ``item_ids`` names the
    texts matched, in order and once each, and ``longest`` is the longest match
    in words.  A null text has no words, and a null item_id counts as ''.
    """
    sc = documents.sparkSession.sparkContext
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.lit(None).cast("long").alias("n_words"), F.lit(None).cast("long").alias("n_hit"),
                            F.lit(None).cast("binary").alias("hits"), F.lit(None).cast("array<string>").alias("item_ids"), F.lit(None).cast("long").alias("longest"))
    schema, blocks = rows.schema, [sc.broadcast(b) for b in _blocks(benchmark, window)]
    for i, block in enumerate(blocks):
        rows = rows.mapInArrow(_searched(block, i == len(blocks) - 1), schema)
    return rows.select("doc_id", "n_words", "n_hit", F.array_sort(F.array_distinct("item_ids")).alias("item_ids"), "longest")


def without_benchmark_texts(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents that share no window of words with a benchmark text."""
    hit = benchmark_matches(documents, benchmark, window).where("n_hit > 0").select(F.col("doc_id").alias("hit_id")).distinct()
    return documents.join(hit, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left_anti")
