"""Quality rules: plain counts, and how far a text is from every known language.

References are histograms of the whole corpus by language: shares of kinds of
characters, and of the most common words.  A text far from all of them, in
Jensen-Shannon distance, is set aside if it is long enough to tell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.text import BLANK_SPLIT, TERM_SPLIT, Texts, between, byte_values, prefix_sums, slices, windows

MIN_WORDS = 50
REPEAT_PERCENT = 50

#: Words of a reference, and the slots by which words are counted.
COMMON_WORDS, WORD_SLOTS = 64, 8192
#: Distances beyond which a text has no known language's characters or words.
CHARACTER_LIMIT, WORD_LIMIT = 0.28, 0.45

#: Kinds of characters: other, white space, digit, capital, small letter, beyond ASCII, sentence mark, symbol.
KIND = np.zeros(256, np.uint8)
KIND[[0x20, *range(0x09, 0x0E)]] = 1
KIND[0x30:0x3A], KIND[0x41:0x5B], KIND[0x61:0x7B], KIND[0xC0:] = 2, 3, 4, 5
KIND[[ord(c) for c in ".,;:!?'\"()-"]] = 6
KIND[[ord(c) for c in "#*$%&|<>@[]{}=+/\\^_~`"]] = 7
KINDS = 8

SYMBOLS = np.zeros(256, bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True

_CONTINUES = (np.arange(256) & 0xC0) == 0x80


def histograms(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters by text and kind; the slot of every word, and its text."""
    text = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    kinds = np.bincount((text * KINDS + KIND[texts.data])[~_CONTINUES[texts.data]], minlength=len(texts) * KINDS).reshape(-1, KINDS)
    words = texts.words(TERM_SPLIT)
    return kinds, (words.hashes(lower=True) % np.uint64(WORD_SLOTS)).astype(np.int64), words.text_of()


def _repeats(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items occur twice or more in their text, and which are not the first of their kind."""
    order = np.lexsort((hashes, text))
    new = np.concatenate(([True], (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])))[: len(order)]
    again, later = np.zeros(len(order), bool), np.zeros(len(order), bool)
    again[order] = ~new | ~np.append(new[1:], True)[: len(order)]
    later[order] = ~new
    return again, later


def measures(texts: Texts) -> dict[str, np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of some texts."""
    n, data = len(texts), texts.data
    text = np.repeat(np.arange(n), np.diff(texts.offsets))
    words = texts.words(BLANK_SPLIT)
    starts, ends, owner = windows(words.first, 3)
    again, _ = _repeats(owner, between(prefix_sums(words.hashes()), starts, ends))
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[starts[again] + k] = True

    cuts = np.flatnonzero(data == 0x0A)
    begins = np.concatenate((texts.offsets[:-1], cuts + 1))
    stops = np.concatenate((texts.offsets[1:], texts.offsets[1:][text[cuts]]))
    order = np.lexsort((stops, begins))
    line_text = np.concatenate((np.arange(n), text[cuts]))[order]
    begins, stops = begins[order], stops[order]
    next_cut = np.append(cuts, len(data))[np.searchsorted(cuts, begins)]
    stops = np.minimum(stops, next_cut)
    worded = np.searchsorted(words.starts, stops) > np.searchsorted(words.starts, begins)
    _, later = _repeats(line_text[worded], between(prefix_sums(byte_values()[data]), begins[worded], stops[worded]))
    count = lambda where: np.bincount(where, minlength=n)
    return {
        "n_words": words.counts, "word_chars": count(text[BLANK_SPLIT[data] & ~_CONTINUES[data]]), "n_symbols": count(text[SYMBOLS[data]]),
        "n_dup_lines": count(line_text[worded][later]), "n_repeat_words": count(words.text_of()[covered]),
    }


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, 0 to 1, of each row of p to q."""
    p, q = p / np.maximum(p.sum(1, keepdims=True), 1), q / max(q.sum(), 1)
    middle = (p + q) / 2

    def told(a: np.ndarray) -> np.ndarray:
        return np.where(a > 0, a * np.log2(np.where(a > 0, a, 1) / np.where(middle > 0, middle, 1)), 0).sum(1)

    return np.sqrt(np.clip((told(p) + told(np.broadcast_to(q, p.shape))) / 2, 0, 1))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for texts in slices(batch["text"]):
            kinds, slots, text = histograms(texts)
            languages = np.array([x or "" for x in batch["lang"][texts.rows].to_pylist()], object)
            for language in set(languages):
                own = languages == language
                total = totals.setdefault(language, np.zeros(KINDS + WORD_SLOTS, np.int64))
                total[:KINDS] += kinds[own].sum(0)
                total[KINDS:] += np.bincount(slots[own[text]], minlength=WORD_SLOTS)
    for language, total in totals.items():
        slot = np.flatnonzero(total)
        yield pa.record_batch({"lang": pa.array([language] * len(slot), pa.string()), "slot": pa.array(slot, pa.int32()), "n": pa.array(total[slot])})


def references(documents: DataFrame) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(characters by kind, slots of common words, their counts with all others' last) of every language."""
    rows = documents.select(F.col("text").cast("string"), F.col("lang").cast("string"))
    counts = rows.mapInArrow(_counted, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    ranked = counts.withColumn("word", F.col("slot") >= KINDS).withColumn("place", F.row_number().over(Window.partitionBy("lang", "word").orderBy(F.desc("n"), "slot")))
    slot = F.when(F.col("word") & (F.col("place") > COMMON_WORDS), -1).otherwise(F.col("slot")).alias("slot")
    short = ranked.groupBy("lang", slot).agg(F.sum("n").alias("n")).groupBy("lang").agg(F.collect_list(F.struct("slot", "n")).alias("counts"))
    found = []
    for row in short.collect():
        counts = dict(map(tuple, row.counts))
        slots = np.array(sorted(s for s in counts if s >= KINDS), np.int64)
        found.append((np.array([counts.get(k, 0) for k in range(KINDS)], float), slots - KINDS, np.array([*(counts[s] for s in slots), counts.get(-1, 0)], float)))
    return found


def distances(texts: Texts, known: list) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distance to the nearest language, by characters and by common words."""
    kinds, slots, text = histograms(texts)
    by_kind, by_word = np.ones(len(texts)), np.ones(len(texts))
    for characters, common, counts in known:
        place = np.full(WORD_SLOTS, len(common))
        place[common] = np.arange(len(common))
        words = np.bincount(text * len(counts) + place[slots], minlength=len(texts) * len(counts)).reshape(-1, len(counts))
        by_kind, by_word = np.minimum(by_kind, distance(kinds, characters)), np.minimum(by_word, distance(words, counts))
    return by_kind, by_word


def judged(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, the measures, the two distances, base_failed and kept.

    ``base_failed`` marks texts of fewer than MIN_WORDS words, or with over
    REPEAT_PERCENT of them in repeated windows of three.  Others are kept if
    they are near some language by characters and by words.  A null text
    has no words; a missing language is one of its own.
    """
    shared = documents.sparkSession.sparkContext.broadcast(references(documents))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                found = measures(texts)
                by_kind, by_word = distances(texts, shared.value)
                failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > REPEAT_PERCENT * found["n_words"])
                kept = ~failed & (by_kind <= CHARACTER_LIMIT) & (by_word <= WORD_LIMIT)
                yield pa.record_batch({"doc_id": batch["doc_id"][texts.rows], **{k: pa.array(v, pa.int64()) for k, v in found.items()},
                                       "character_distance": by_kind, "word_distance": by_word, "base_failed": failed, "kept": kept})

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(work, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                                 "character_distance double, word_distance double, base_failed boolean, kept boolean")
