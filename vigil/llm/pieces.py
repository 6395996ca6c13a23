"""SentencePiece encoding with seeded merge-dropout, and decoding.

Byte-pair encoding merges the best pair of neighbouring pieces until none is
left.  With dropout, a keyed hash of the text unit and of the pair's place
skips some candidates for good.  The key is made of the seed, the document and
the unit's place in it, so a word is cut in different ways wherever it occurs,
and decodes to the same text.

A unit is a run of spaces with the characters after it: no piece of the
vocabulary reaches over its ends.  The units of a slice are merged together,
one merge each per step, and equal ones once if there is no dropout; very long
ones use a heap.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.text import between, mix, prefix_sums

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
DROPOUT = 0.1
#: Characters handled at once, and the longest unit merged together with others.
SLICE_CHARS = 1 << 18
LONG_UNIT = 64

_PLACES = mix(np.arange(1, 4, dtype=np.uint64)) | np.uint64(1)


def model_path(folder: str | None = None) -> str:
    """The piece model in the folder, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


class Pieces:
    """A byte-pair vocabulary with byte fallback: its pieces, and which two make which."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        normal = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        ids = {pieces[i]: i for i in normal}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p[:-1] + p[1:] for p in ids) or any(c not in ids for p in ids for c in p):
            raise ValueError(f"{model_file}: pieces must have spaces in front only, and consist of pieces")
        self.size = size
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.character = np.full(0x110000, -1, np.int32)
        for p, i in ids.items():
            if len(p) == 1:
                self.character[ord(p)] = i
        self.character[ord(" ")] = ids[SPACE]
        self.character[ord(SPACE)] = -1  # or it would decode to a space
        order = sorted(normal, key=lambda i: -model.get_score(i))
        self.rank = np.zeros(size, np.int64)
        for n, i in enumerate(order):
            same = n and model.get_score(i) == model.get_score(order[n - 1])
            self.rank[i] = self.rank[order[n - 1]] if same else n
        made = sorted((ids[p[:k]] * size + ids[p[k:]], i) for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids)
        self.pairs, self.made = (np.array(x, np.int64) for x in zip(*made))
        # Most lookups end at a slot that no pair has.
        self.slots = np.full(1 << 21, -1, np.int32)
        self.slots[self.slot(self.pairs)] = np.arange(len(self.pairs))
        spelled = [p.replace(SPACE, " ").encode() for p in pieces]
        for b, i in enumerate(self.byte_ids):
            spelled[i] = bytes([b])
        self.lengths = np.array([len(s) for s in spelled])
        self.places = np.cumsum(self.lengths) - self.lengths
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)

    @staticmethod
    def slot(pairs: np.ndarray) -> np.ndarray:
        return ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(43)).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each two neighbours make; -1 if none."""
        pairs = np.where((left < 0) | (right < 0), -1, left * self.size + right)
        found = self.slots[self.slot(pairs)].astype(np.int64)
        out = np.where((found >= 0) & (self.pairs[found] == pairs), self.made[found], -1)
        unsure = np.flatnonzero((found >= 0) & (out < 0) & (pairs >= 0))  # two pairs share the slot
        at = np.minimum(np.searchsorted(self.pairs, pairs[unsure]), len(self.pairs) - 1)
        out[unsure] = np.where(self.pairs[at] == pairs[unsure], self.made[at], -1)
        return out

    def merge_all(self, symbols: np.ndarray, starts: np.ndarray, keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces of all units, the unit of each, and where it begins there.

        Unit i has the characters ``symbols[starts[i]:starts[i + 1]]``; its key
        decides which merges are skipped.
        """
        n = len(symbols)
        unit = np.repeat(np.arange(len(keys)), np.diff(starts))
        place = np.arange(n) - starts[unit]
        after, before, there = np.arange(1, n + 1), np.arange(-1, n - 1), np.ones(n, bool)
        made = np.full(n, -1)

        def offer(left: np.ndarray) -> None:
            """What the pieces at ``left`` make with the next ones."""
            right = after[left]
            inside = right < n
            inside[inside] = unit[right[inside]] == unit[left[inside]]
            made[left] = -1
            left, right = left[inside], right[inside]
            both = self.merged(symbols[left], symbols[right])
            some = np.flatnonzero(both >= 0)
            left, right, both = left[some], right[some], both[some]
            if dropout:
                end = np.minimum(after[right], starts[unit[left] + 1]) - starts[unit[left]]
                both[skipped(keys[unit[left]], place[left], place[right], end, dropout)] = -1
            made[left] = both

        offer(np.arange(n))
        while len(open_ := np.flatnonzero(made >= 0)):
            owner = unit[open_]
            first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            # The best rank of each unit; of equal ones, the leftmost.
            order = (self.rank[made[open_]] << 32) | np.arange(len(open_))
            at = open_[np.minimum.reduceat(order, first) & 0xFFFFFFFF]
            gone = after[at]
            symbols[at], after[at] = made[at], after[gone]
            there[gone], made[gone] = False, -1
            inside = after[at] < n
            before[after[at[inside]]] = at[inside]
            left = before[at]
            offer(np.concatenate((at, left[left >= 0])))
        return symbols[there], unit[there], place[there]

    def merge_one(self, symbols: list[int], key: int, dropout: float) -> tuple[list[int], list[int]]:
        """The same for one unit, with an agenda of candidates by rank, then place."""
        n = len(symbols)
        after, before, end = list(range(1, n + 1)), list(range(-1, n - 1)), list(range(1, n + 1))
        agenda: list[tuple[int, int, int, int, int]] = []

        def offer(lefts: list[int]) -> None:
            lefts = [i for i in lefts if i >= 0 and after[i] < n]
            if not lefts:
                return
            a, b = np.array(lefts), np.array([after[i] for i in lefts])
            made = self.merged(np.array([symbols[i] for i in lefts], np.int64), np.array([symbols[i] for i in b], np.int64))
            ends = np.array([end[i] for i in b])
            if dropout:
                made[skipped(np.full(len(a), key, np.uint64), a, b, ends, dropout)] = -1
            for i, j, e, m in zip(a.tolist(), b.tolist(), ends.tolist(), made.tolist()):
                if m >= 0:
                    heapq.heappush(agenda, (int(self.rank[m]), i, j, e, m))

        offer(list(range(n - 1)))
        gone = bytearray(n)
        while agenda:
            _, i, j, e, m = heapq.heappop(agenda)
            if gone[i] or gone[j] or after[i] != j or end[j] != e:
                continue
            symbols[i], end[i], after[i], gone[j] = m, e, after[j], 1
            if after[j] < n:
                before[after[j]] = i
            offer([before[i], i])
        left = [i for i in range(n) if not gone[i]]
        return [symbols[i] for i in left], left

    def encode(self, texts: list[str | None], keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """Piece numbers of all texts, and where each text's begin; equal texts with equal keys are cut alike."""
        lengths = np.array([len(t) + 1 if t else 0 for t in texts], np.int64)
        points = np.frombuffer("".join([" " + t for t in texts if t]).encode("utf-32-le", "surrogatepass"), np.uint32)
        if not len(points):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        space, line = points == 32, points == 10
        opens = space.copy()
        opens[1:] &= ~space[:-1]
        opens |= line
        opens[1:] |= line[:-1]
        opens[offsets[:-1][lengths > 0]] = True
        starts = np.append(np.flatnonzero(opens), len(points))
        text = np.searchsorted(offsets, starts[:-1], "right") - 1
        sums = prefix_sums(points.astype(np.uint64) + np.uint64(1))
        unit_key = between(sums, starts[:-1], starts[1:])
        if dropout:
            nth = np.arange(len(text)) - np.searchsorted(text, text)
            unit_key = mix(unit_key ^ mix(keys[text] + nth.astype(np.uint64)))
        _, first, which = np.unique(unit_key, return_index=True, return_inverse=True)

        symbols = self.character[points].astype(np.int64)
        symbols[symbols < 0] = -2 - points[symbols < 0].astype(np.int64)
        sizes = starts[first + 1] - starts[first]
        short = np.flatnonzero(sizes <= LONG_UNIT)
        at = np.concatenate(([0], np.cumsum(sizes[short])))
        picked = np.repeat(starts[first[short]] - at[:-1], sizes[short]) + np.arange(at[-1])
        found, unit, _ = self.merge_all(symbols[picked], at, unit_key[first[short]], dropout)
        unit = short[unit]
        for i in np.flatnonzero(sizes > LONG_UNIT):
            own, _ = self.merge_one(symbols[starts[first[i]] : starts[first[i] + 1]].tolist(), int(unit_key[first[i]]), dropout)
            found, unit = np.concatenate((found, own)), np.concatenate((unit, np.full(len(own), i)))
        order = np.argsort(unit, kind="stable")
        found, unit = self.with_bytes(found[order], unit[order])

        counts = np.bincount(unit, minlength=len(first))
        begins = np.cumsum(counts) - counts
        sizes = counts[which]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        ids = found[np.repeat(begins[which] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids.astype(np.int32), ends[np.searchsorted(starts[:-1], offsets)]

    def with_bytes(self, symbols: np.ndarray, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters without a piece become the pieces of their bytes."""
        unknown = np.flatnonzero(symbols < 0)
        if not len(unknown):
            return symbols, unit
        points, which = np.unique(-2 - symbols[unknown], return_inverse=True)
        spelled = [chr(p).encode("utf-8", "surrogatepass") for p in points.tolist()]
        sizes = np.ones(len(symbols), np.int64)
        sizes[unknown] = np.array([len(s) for s in spelled])[which]
        begins = np.cumsum(sizes) - sizes
        out = np.repeat(symbols, sizes)
        for k in range(4):
            have = np.array([s[k] if k < len(s) else -1 for s in spelled])[which]
            out[begins[unknown[have >= 0]] + k] = self.byte_ids[have[have >= 0]]
        return out, np.repeat(unit, sizes)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The texts whose piece numbers begin at the offsets."""
        sizes = self.lengths[ids]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        data = self.spelling[np.repeat(self.places[ids] - ends[:-1], sizes) + np.arange(ends[-1])].tobytes()
        cuts = ends[offsets].tolist()
        return [data[a + 1 : b].decode("utf-8", "surrogatepass") for a, b in zip(cuts, cuts[1:])]


def skipped(keys: np.ndarray, left: np.ndarray, right: np.ndarray, end: np.ndarray, dropout: float) -> np.ndarray:
    """Which candidates a unit's key leaves out: the pair of pieces from left to right to end."""
    place = left.astype(np.uint64) * _PLACES[0] + right.astype(np.uint64) * _PLACES[1] + end.astype(np.uint64) * _PLACES[2]
    return mix(keys ^ place) < np.uint64(min(int(dropout * 2.0**64), 2**64 - 1))


def _parts(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    start, size = 0, 0
    for i, t in enumerate(texts):
        if size and size + len(t or "") > SLICE_CHARS:
            yield start, i
            start, size = i, 0
        size += len(t or "")
    if texts:
        yield start, len(texts)


def encoded(documents: DataFrame, model_file: str, seed: int = 0, dropout: float = DROPOUT) -> DataFrame:
    """One row per document: doc_id, ids (piece numbers) and lossless, whether they decode to the text.

    Equal seeds give equal pieces.  Null and empty texts have no pieces.
    Without dropout, the pieces are those of the sentencepiece library, except
    that the character it writes for spaces is kept apart from them.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Pieces(model_file))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: Pieces = shared.value
        for batch in batches:
            texts, keys = batch["text"].to_pylist(), batch["key"].to_numpy()
            for a, b in _parts(texts):
                ids, offsets = pieces.encode(texts[a:b], mix(keys[a:b].astype(np.uint64)), dropout)
                same = [x == (t or "") for x, t in zip(pieces.decode(ids, offsets), texts[a:b])]
                yield pa.record_batch({"doc_id": batch["doc_id"][a:b], "ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)), "lossless": pa.array(same)})

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("key", F.xxhash64(F.lit(seed), "doc_id"))
    return rows.mapInArrow(work, "doc_id long, ids array<int>, lossless boolean")


def decoded(rows: DataFrame, model_file: str) -> DataFrame:
    """doc_id and text of rows with ids; null and empty ids give an empty text."""
    shared = rows.sparkSession.sparkContext.broadcast(Pieces(model_file))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            offsets = np.concatenate(([0], np.cumsum([len(x) if x.is_valid else 0 for x in ids]))).astype(np.int64)
            flat = ids.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": pa.array(shared.value.decode(flat, offsets), pa.string())})

    return rows.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")).mapInArrow(work, "doc_id long, text string")
