"""Passages that documents repeat, as windows of so many words or bytes.

Levels of doubling length keep the work small.  At half the length, every
window is known by the least hash among the half-length windows inside it, so
neighbours share one, and only runs whose half-length window occurs again stay
candidates.  Runs that repeat as a whole are settled there; single windows of
full length are compared for the rest.

Texts are packed into blocks of a megabyte.  What a block asks about its
hashes goes to tasks by hash, each hash once a block, so a passage in a third
of all documents weighs no more there than one entry for each block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.scratch import runs_of, stored
from vigil.llm.text import BLANK_SPLIT, Texts, between, byte_values, every, prefix_sums, slices, windows

WORD_WINDOW = 20
BYTE_WINDOW = 200

#: Bytes of text in a block; each becomes about a hundred in memory.
BLOCK_BYTES = 1 << 20

#: Bits for a place in a block, in the keys that find the least hash.
PLACE_BITS = 28

REPEATED, FIRST, COMPARE = 1, 2, 4

_BLOCKS = "doc_ids array<long>, offsets binary, data binary"
_ASKED = "bucket int, block long, groups binary, hashes binary, doc_ids binary, many binary"
_ANSWERS = "block long, hashes binary, flags binary"


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts, by doc_id inside, null ids last."""
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        batch = batch.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
        for texts in slices(batch["text"], BLOCK_BYTES, max_rows=1 << 20):
            yield pa.record_batch({"doc_ids": pa.array([batch["doc_id"][texts.rows]], pa.list_(pa.int64())), "offsets": [pack(texts.offsets.tobytes())], "data": [pack(texts.data.tobytes())]})


def _unpacked(row: dict) -> Texts:
    unpack = zstandard.ZstdDecompressor().decompress
    return Texts(np.frombuffer(unpack(row["data"]), np.uint8), np.frombuffer(unpack(row["offsets"]), np.int64))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[: len(values) - (width - step)], values[width - step :])


class Runs:
    """The windows of a block, in runs that share the least half-length window."""

    def __init__(self, units: np.ndarray, first: np.ndarray, window: int):
        self.window, self.sums = window, prefix_sums(units)
        self.starts, _, self.text = windows(first, window)
        if not len(self.starts):
            self.begins = self.groups = self.hashes = np.zeros(0, np.uint64)
            self.run = np.zeros(0, np.int64)
            return
        half = window // 2
        halves = every(self.sums, half)
        low = np.uint64((1 << PLACE_BITS) - 1)
        placed = halves & ~low
        placed |= np.arange(len(halves), dtype=np.uint64)
        least = sliding_min(placed, window - half + 1)[self.starts]
        least &= low
        del placed
        new = np.concatenate(([True], (least[1:] != least[:-1]) | (self.text[1:] != self.text[:-1])))
        self.begins = np.flatnonzero(new)
        self.run = np.cumsum(new) - 1
        ends = np.append(self.begins[1:], len(new)) - 1
        self.groups = halves[least[self.begins].astype(np.int64)]
        self.hashes = between(self.sums, self.starts[self.begins], self.starts[ends] + window)


def local_classes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct hash occurs first, and whether it does again."""
    order = np.argsort(hashes, kind="stable")
    new = np.flatnonzero(np.concatenate(([True], hashes[order][1:] != hashes[order][:-1]))[: len(order)])
    return order[new], np.diff(np.append(new, len(order))) > 1


def _asked(block: int, groups: np.ndarray, hashes: np.ndarray, doc_ids: np.ndarray, many: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    bucket = (groups >> np.uint64(32)) % np.uint64(buckets)
    order = np.lexsort((doc_ids, bucket))
    bounds = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
    parts = [(b, order[x:y]) for b, (x, y) in enumerate(zip(bounds, bounds[1:])) if y > x]
    if parts:
        cut = lambda a: pa.array([a[p].tobytes() for _, p in parts], pa.binary())
        yield pa.record_batch({"bucket": pa.array([b for b, _ in parts], pa.int32()), "block": pa.array([block] * len(parts), pa.int64()), "groups": cut(groups), "hashes": cut(hashes), "doc_ids": cut(doc_ids), "many": cut(many)})


def _answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each hash and block: does it repeat, is the first occurrence there, and do others share its group."""
    for asked in runs_of(batches, ["bucket"]):
        blocks = asked["block"].to_numpy()
        joined = lambda name, kind: np.frombuffer(b"".join(asked[name].to_pylist()), kind)
        groups, hashes, doc_ids, many = joined("groups", np.uint64), joined("hashes", np.uint64), joined("doc_ids", np.int64), joined("many", bool)
        piece = np.repeat(np.arange(len(blocks)), [len(x) // 8 for x in asked["hashes"].to_pylist()])
        order = np.lexsort((blocks[piece], doc_ids, hashes, groups))
        g, h = groups[order], hashes[order]
        new_group = np.concatenate(([True], g[1:] != g[:-1]))
        new = new_group | np.concatenate(([True], h[1:] != h[:-1]))
        firsts = np.flatnonzero(new)
        class_of = np.cumsum(new) - 1
        total = np.add.reduceat(1 + many[order].astype(np.int64), firsts)
        group_of = np.cumsum(new_group) - 1
        shared = np.bincount(group_of[firsts])[group_of] > 1
        flags = np.where(total[class_of] > 1, REPEATED, 0) | np.where(new, FIRST, 0) | np.where(shared & new, COMPARE, 0)
        told = np.flatnonzero(flags & (REPEATED | COMPARE))
        back = order[told]
        by_piece = np.argsort(piece[back], kind="stable")
        back, flags = back[by_piece], flags[told][by_piece].astype(np.uint8)
        bounds = np.searchsorted(piece[back], np.arange(len(blocks) + 1))
        some = [(i, x, y) for i, (x, y) in enumerate(zip(bounds, bounds[1:])) if y > x]
        yield pa.record_batch({"block": pa.array([int(blocks[i]) for i, _, _ in some], pa.int64()), "hashes": pa.array([hashes[back[x:y]].tobytes() for _, x, y in some], pa.binary()), "flags": pa.array([flags[x:y].tobytes() for _, x, y in some], pa.binary())})


def _exchanged(asked: DataFrame, name: str) -> DataFrame:
    """The answers for each block, in one row: columns block, hashes_NAME and flags_NAME."""
    answers = asked.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_answered, _ANSWERS)
    pairs = answers.groupBy("block").agg(F.collect_list(F.struct("hashes", "flags")).alias("a"))
    return pairs.select("block", F.col("a.hashes").alias(f"hashes_{name}"), F.col("a.flags").alias(f"flags_{name}"))


def _flags(row: dict, name: str, hashes: np.ndarray) -> np.ndarray:
    """The flags answered for each of the hashes, 0 for none."""
    told = np.frombuffer(b"".join(row[f"hashes_{name}"] or []), np.uint64)
    if not len(told):
        return np.zeros(len(hashes), np.uint8)
    flags = np.frombuffer(b"".join(row[f"flags_{name}"]), np.uint8)
    order = np.argsort(told)
    at = np.minimum(np.searchsorted(told, hashes, sorter=order), len(told) - 1)
    return np.where(told[order[at]] == hashes, flags[order[at]], 0)


def _first_here(hashes: np.ndarray) -> np.ndarray:
    first = np.zeros(len(hashes), bool)
    first[local_classes(hashes)[0]] = True
    return first


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def _ids(row: dict) -> np.ndarray:
    return np.array([np.iinfo(np.int64).max if x is None else x for x in row["doc_ids"]], np.int64)


Units = Callable[[Texts], tuple[np.ndarray, np.ndarray]]


def marked(documents: DataFrame, units: Units, finish: Callable, schema: str, window: int, keep_first: bool) -> DataFrame:
    """Rows of ``finish(texts, covered)`` for all documents, doc_id in front.

    ``units`` gives the hashed words or bytes of some texts and where each
    text's begin; ``covered`` marks those inside a repeated window.  With
    ``keep_first``, the first occurrence of a window isn't repeated: the one
    in the smallest doc_id, then the earliest.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("text_hash", F.xxhash64("text"))
    blocks = stored(rows.mapInArrow(_packed, _BLOCKS).withColumn("block", F.monotonically_increasing_id()), "blocks")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def ask_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            runs = Runs(*units(_unpacked(row)), window)
            first, many = local_classes(runs.hashes)
            yield from _asked(row["block"], runs.groups[first], runs.hashes[first], _ids(row)[runs.text[runs.begins[first].astype(np.int64)]], many, buckets)

    def ask_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            runs = Runs(*units(_unpacked(row)), window)
            some = (_flags(row, "runs", runs.hashes) & COMPARE > 0) & _first_here(runs.hashes)
            at = np.flatnonzero(some[runs.run])
            hashes = between(runs.sums, runs.starts[at], runs.starts[at] + window)
            first, many = local_classes(hashes)
            yield from _asked(row["block"], hashes[first], hashes[first], _ids(row)[runs.text[at[first]]], many, buckets)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            texts = _unpacked(row)
            values, first = units(texts)
            runs = Runs(values, first, window)
            flags = _flags(row, "runs", runs.hashes)
            own = (flags & FIRST > 0) & _first_here(runs.hashes)
            again = (flags & REPEATED > 0) & ~(own & keep_first)
            removed = again[runs.run]
            at = np.flatnonzero(((flags & COMPARE > 0) & own & ~again)[runs.run])
            hashes = between(runs.sums, runs.starts[at], runs.starts[at] + window)
            told = _flags(row, "windows", hashes)
            removed[at] = (told & REPEATED > 0) & ~((told & FIRST > 0) & _first_here(hashes) & keep_first)
            ends = np.zeros(len(values) + 1, np.int64)
            starts = runs.starts[removed]
            ends[starts] += 1
            ends[starts + window] -= 1
            out = finish(texts, np.cumsum(ends)[:-1] > 0)
            yield pa.record_batch({"doc_id": pa.array(row["doc_ids"], pa.int64()), **out})

    asked = "block", "doc_ids", "offsets", "data"
    by_runs = stored(_exchanged(blocks.mapInArrow(ask_runs, _ASKED), "runs"), "runs")
    by_windows = _exchanged(blocks.join(by_runs, "block").mapInArrow(ask_windows, _ASKED), "windows")
    found = by_runs.join(by_windows, "block", "left")
    return blocks.select(*asked).join(found, "block", "left").mapInArrow(mark, f"doc_id long, {schema}")


def _bytes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    return byte_values()[texts.data], texts.offsets


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words = texts.words(BLANK_SPLIT)
    return words.hashes(), words.first


def _kept_bytes(texts: Texts, covered: np.ndarray) -> dict[str, pa.Array]:
    sums = np.concatenate(([0], np.cumsum(covered)))
    opens = covered.copy()
    opens[1:] &= ~covered[:-1]
    cuts = texts.offsets[:-1][texts.offsets[:-1] < len(covered)]
    opens[cuts] = covered[cuts]
    spans = np.concatenate(([0], np.cumsum(opens)))
    kept = texts.data[~covered].tobytes()
    at = texts.offsets - sums[texts.offsets]
    return {
        "n_bytes": pa.array(np.diff(texts.offsets)), "n_removed": pa.array(np.diff(sums[texts.offsets])), "n_spans": pa.array(np.diff(spans[texts.offsets])),
        "kept": pa.array([kept[a:b] for a, b in zip(at, at[1:])], pa.binary()),
    }


def _kept_words(texts: Texts, covered: np.ndarray) -> dict[str, pa.Array]:
    words = texts.words(BLANK_SPLIT)
    keep = ~covered
    # The kept words' bytes, and one space in front of each word but the first.
    sizes = (words.ends - words.starts)[keep] + 1
    at = np.concatenate(([0], np.cumsum(sizes)))
    source = np.repeat(words.starts[keep] - 1 - at[:-1], sizes) + np.arange(at[-1])
    data = texts.data[np.maximum(source, 0)]
    data[at[:-1]] = 0x20
    data = data.tobytes()
    counts = np.concatenate(([0], np.cumsum(keep)))[words.first]
    cuts = at[counts]
    return {
        "n_words": pa.array(words.counts), "n_removed": pa.array(words.counts - np.diff(counts)),
        "kept": pa.array([data[a + 1 : b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])], pa.string()),
    }


def _digests(finish: Callable) -> Callable:
    """The same, with the kept part's SHA-256 instead of the part."""

    def work(texts: Texts, covered: np.ndarray) -> dict[str, pa.Array]:
        out = finish(texts, covered)
        kept = [x.encode() if isinstance(x, str) else x for x in out.pop("kept").to_pylist()]
        return {**out, "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in kept])}

    return work


def without_repeated_words(documents: DataFrame, window: int = WORD_WINDOW, digest: bool = False) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and kept, the words left, joined by a space.

    Every window of words but its first occurrence is removed.  Documents count
    in order of doc_id, null last.  A null text has no words.  With ``digest``,
    kept_sha256 takes the place of kept.
    """
    finish, name = (_digests(_kept_words), "kept_sha256") if digest else (_kept_words, "kept")
    return marked(documents, _words, finish, f"n_words long, n_removed long, {name} string", window, keep_first=True)


def without_repeated_bytes(documents: DataFrame, window: int = BYTE_WINDOW, digest: bool = False) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans (runs removed) and kept, the bytes left.

    Every byte inside a window that starts anywhere else too is removed.  A
    null text has no bytes.  With ``digest``, kept_sha256 takes the place of kept.
    """
    finish, last = (_digests(_kept_bytes), "kept_sha256 string") if digest else (_kept_bytes, "kept binary")
    return marked(documents, _bytes, finish, f"n_bytes long, n_removed long, n_spans long, {last}", window, keep_first=False)
