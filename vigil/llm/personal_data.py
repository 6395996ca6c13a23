"""Personal data, and the words that give it away.

Patterns find e-mail and IP addresses, payment cards and phone numbers.  The
words of documents with such a value are then weighed by what they tell about
it: the mutual information of word and value over all documents, as a share of
the information in the value itself.  A word that occurs with one value alone
reveals it fully and is removed; one beyond the threshold is replaced by its
kind.  That holds wherever the word stands, also in documents without the value.

A value in few documents shares too little with others for an estimate: it is
revealed by the words beside it that no document without it has.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.scratch import stored
from vigil.llm.text import LOWER, TERM_SPLIT, between, byte_values, distinct, prefix_sums, slices

KINDS = ("email", "ip", "card", "phone")
TERM = "term"

#: Words on either side of a rare value that may reveal it.
NEAR_TERMS = 5
#: Documents that a word and a value must share for an estimate; a value in fewer is rare.
SUPPORT = 3
#: Share of a value's information from which a word reveals it.
DISCLOSURE = 0.9

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_TERM = re.compile(r"[^\x09-\x0D\x20-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]+")

#: Bits that say which words are worth counting in all documents.
FILTER_BITS = 23


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; each holds one @, so it is looked for first."""
    low, at = 0, text.find("@")
    while at >= 0:
        before = text[low:at]
        start = low + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        low = domain.end() if domain else at + 1
        if domain:
            yield start, low
        at = text.find("@", low)


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """(number in KINDS, start, end) of each value, by kind, then start."""
    found = [(0, *span) for span in emails(text)]
    if not _DIGIT.search(text):
        return found
    if "." in text:
        found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdecimal() for c in m[0]) <= 15]
    return found


def near_terms(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """(number of the span, start, end) of the words near each span and outside all."""
    taken = sorted((s, e) for _, s, e in spans)
    for i, (_, start, end) in enumerate(spans):
        after = []
        for m in _TERM.finditer(text, end):
            after.append(m.span())
            if len(after) == NEAR_TERMS:
                break
        width = 64
        while True:
            low = max(0, start - width)
            before = [m.span() for m in _TERM.finditer(text, low, start)][bool(low) :]
            if len(before) >= NEAR_TERMS or not low:
                break
            width *= 2
        for s, e in before[-NEAR_TERMS:] + after:
            if not any(a < e and s < b for a, b in taken):
                yield i, s, e


def _hashes(texts: list[str]) -> np.ndarray:
    found = [between(prefix_sums(byte_values()[LOWER][t.data]), t.offsets[:-1], t.offsets[1:]) for t in slices(pa.array(texts, pa.large_string()))]
    return np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)


_SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
_NEAR = pa.struct([("entity", pa.int64()), ("term", pa.int64())])
_FOUND = "doc_id long, key long, spans array<struct<kind:int,start:int,end:int>>, entities array<long>, near array<struct<entity:long,term:long>>, words array<long>"


def _outside(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text without its values."""
    out, at = [], 0
    for start, end in sorted((s, e) for _, s, e in spans):
        out.append(text[at:start])
        at = max(at, end)
    return " ".join([*out, text[at:]])


def _distinct_words(texts: list[str]) -> Iterator[list[int]]:
    for part in slices(pa.array(texts, pa.large_string())):
        words = part.words(TERM_SPLIT)
        hashes = words.hashes(lower=True)
        for a, b in zip(words.first, words.first[1:]):
            yield distinct(hashes[a:b]).view(np.int64).tolist()


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, near, entities, terms, rest = [], [], [], [], []
        for row in range(len(batch)):
            text = batch["text"][row].as_py() or ""
            own = personal_spans(text)
            spans.append([{"kind": k, "start": s, "end": e} for k, s, e in own])
            near.append(list(near_terms(text, own)) if own else [])
            entities += [text[s:e] for _, s, e in own]
            terms += [text[s:e] for _, s, e in near[-1]]
            if own:
                rest.append(_outside(text, own))
        values, terms, words = iter(_hashes(entities).tolist()), iter(_hashes(terms).tolist()), _distinct_words(rest)
        entities = [[next(values) for _ in own] for own in spans]
        near = [[{"entity": own[i], "term": next(terms)} for i, _, _ in beside] for own, beside in zip(entities, near)]
        yield pa.record_batch({"doc_id": batch["doc_id"], "key": batch["key"], "spans": pa.array(spans, pa.list_(_SPAN)), "entities": pa.array(entities, pa.list_(pa.int64())),
                               "near": pa.array(near, pa.list_(_NEAR)), "words": pa.array([next(words) if own else [] for own in spans], pa.list_(pa.int64()))})


def _filter(terms: DataFrame):
    """Bits that are set for the hashes in column term, and for few others, on all workers."""
    slot = F.col("term").bitwiseAND((1 << FILTER_BITS) - 1)
    words = terms.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(term & 63 as int))")).alias("bits")).collect()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    if words:
        bits[[w.at for w in words]] = [w.bits for w in words]
    return terms.sparkSession.sparkContext.broadcast(bits.view(np.uint64))


def _passing(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes & np.uint64((1 << FILTER_BITS) - 1)
    return np.flatnonzero((bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1))


def _places(filter_):
    """Where each document has words that pass the filter, in code points."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                words = texts.words(TERM_SPLIT)
                hashes = words.hashes(lower=True)
                some = _passing(filter_.value, hashes)
                text = words.text_of()[some]
                points = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80)))
                start, end = (points[x[some]] - points[texts.offsets[text]] for x in (words.starts, words.ends))
                yield pa.record_batch({"key": batch["key"][texts.rows].take(pa.array(text)), "term": pa.array(hashes[some].view(np.int64)),
                                       "start": pa.array(start, pa.int32()), "end": pa.array(end, pa.int32())})

    return work


def _counted(filter_):
    """How many documents of each slice hold each word that passes the filter."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = filter_.value
        for batch in batches:
            for texts in slices(batch["text"]):
                words = texts.words(TERM_SPLIT)
                hashes = words.hashes(lower=True)
                some = _passing(bits, hashes)
                order = np.lexsort((words.text_of()[some], hashes[some]))
                hashes, text = hashes[some][order], words.text_of()[some][order]
                new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])))[: len(hashes)]
                term, n = np.unique(hashes[new], return_counts=True)
                yield pa.record_batch({"term": pa.array(term.view(np.int64)), "n": pa.array(n, pa.int64())})

    return work


def _key(documents: DataFrame) -> DataFrame:
    """doc_id and text with a key of both; rows that repeat both are one document."""
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.withColumn("key", F.xxhash64("doc_id", "text"))


def _revealing(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Columns key and terms: (start, end, whole) of all words that reveal a value, outside of values."""
    some = found.where("size(spans) > 0")
    held = some.select("key", F.explode(F.array_distinct("entities")).alias("entity")).distinct()
    values = stored(held.groupBy("entity").agg(F.count("*").alias("with_value")), "values")
    common, rare = values.where(F.col("with_value") >= SUPPORT), values.where(F.col("with_value") < SUPPORT)
    words = some.select("key", "words").dropDuplicates(["key"])
    together = (held.join(common, "entity").join(words, "key").select("entity", "with_value", F.explode("words").alias("term"))
                .groupBy("entity", "with_value", "term").agg(F.count("*").alias("both")).where(F.col("both") >= SUPPORT))
    beside = (some.select("key", F.inline("near")).distinct().join(rare, "entity")
              .groupBy("entity", "with_value", "term").agg(F.count("*").alias("both")))
    pairs = stored(together.unionByName(beside), "terms")
    counts = rows.select("text").mapInArrow(_counted(_filter(pairs)), "term long, n long").groupBy("term").agg(F.sum("n").alias("with_term"))
    total = F.lit(float(found.count()))
    # Repeated rows count in with_term but not in both, so the share is never overstated.
    told = F.log2(F.col("both") * total / (F.col("with_term") * F.col("with_value")))
    share = told / F.log2(total / F.col("with_value"))
    reveals = F.when(F.col("with_value") < SUPPORT, F.col("with_term") <= F.col("both")).otherwise(F.col("share") >= DISCLOSURE)
    revealing = stored(pairs.join(counts, "term").where(F.col("with_value") < total).withColumn("share", share).where(reveals)
                       .groupBy("term").agg(F.max("share").alias("share")), "revealing")
    places = rows.select("key", "text").mapInArrow(_places(_filter(revealing)), "key long, term long, start int, end int").join(revealing, "term")
    marked = places.groupBy("key").agg(F.array_sort(F.collect_set(F.struct("start", "end", (F.col("share") > 1 - 1e-9).alias("whole")))).alias("terms"))
    taken = some.select("key", "spans").dropDuplicates(["key"])
    apart = F.filter("terms", lambda t: ~F.exists(F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)), lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    return marked.join(taken, "key", "left").select("key", apart.alias("terms")).where("size(terms) > 0")


def joined_spans(spans: Column, kind) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"].cast("string"), s["end"].cast("string"))), ",")


def span_count(spans: Column, kind: int) -> Column:
    """How many spans are of the kind with this number in KINDS."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, spans (kind, start, end) and terms (start, end, whole).

    Offsets count code points, ends excluded.  ``spans`` are ordered by KINDS,
    then start.  ``terms`` are the words that reveal a value of any document.  A null
    text has none of either.
    """
    rows = _key(documents)
    found = stored(rows.mapInArrow(_scanned, _FOUND), "spans")
    terms = _revealing(rows, found)
    return found.select("doc_id", "key", "spans").join(terms, "key", "left").select(
        "doc_id", "spans", F.coalesce("terms", F.array().cast("array<struct<start:int,end:int,whole:boolean>>")).alias("terms"))


def _replacement(term: str) -> str:
    return "[NUMBER]" if term.isdigit() else "[NAME]" if term[:1].isupper() else "[WORD]"


def sanitised_text(text: str, terms: list[dict]) -> str:
    """The text with values replaced by their kind, and revealing words by theirs or by nothing."""
    cuts = [(s, e, f"[{KINDS[k].upper()}]") for k, s, e in personal_spans(text)]
    cuts += [(t["start"], t["end"], "" if t["whole"] else _replacement(text[t["start"] : t["end"]])) for t in terms]
    out, at = [], 0
    for start, end, new in sorted(cuts):
        if start >= at:
            out += [text[at:start], new]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _sanitised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t if t is None else sanitised_text(t, terms or []) for t, terms in zip(batch["text"].to_pylist(), batch["_terms"].to_pylist())]
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, batch.schema.field("text").type)).drop_columns(["_terms"])


def sanitised(documents: DataFrame) -> DataFrame:
    """The documents with their columns, personal data and revealing words taken out of the text."""
    rows = _key(documents)
    terms = _revealing(rows, stored(rows.mapInArrow(_scanned, _FOUND), "spans")).select(F.col("key").alias("_key"), F.col("terms").alias("_terms"))
    keyed = documents.withColumn("_key", F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")))
    return keyed.join(terms, "_key", "left").drop("_key").mapInArrow(_sanitised, documents.schema)
