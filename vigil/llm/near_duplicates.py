"""Near-duplicate documents: SetSketch bands propose groups, full sets decide.

Every document becomes its set of distinct five-word shingles.  Equal sets are
one class from then on, however many copies there are.  A SetSketch keeps, for
each of its registers, the least hash of the set on an exponential scale; such
registers agree between two sets about as often as the sets overlap, and those
of a union are the maxima.  Classes that agree in all registers of a band are
put into one group.  Inside a group, the likelihood of the registers gives an
estimate for a pair, and the full sets confirm the link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.components import components
from vigil.llm.scratch import runs_of, stored
from vigil.llm.text import BLANK_SPLIT, Texts, between, distinct, mix, prefix_sums, slices, windows

SHINGLE_WORDS = 5
#: Two documents are linked if their sets share at least this percentage of their union.
PERCENT = 85

REGISTERS = 256
#: Chance that no band shows a pair of sets right at the threshold.
MISSED = 5e-5
#: Base and rate of the registers' exponential scale, which ends at 2**16 - 1.
BASE, RATE = 1.001, 20.0

#: Classes of a group that one task compares at once with as many others.
BLOCK_CLASSES = 2048

_FACTORS = (mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of some texts, and the text of each."""
    words = texts.words(BLANK_SPLIT)
    starts, ends, text = windows(words.first, SHINGLE_WORDS, short=True)
    return between(prefix_sums(words.hashes(lower=True)), starts, ends), text


def registers(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """One row of registers for each set; ``firsts`` says where sets begin, none is empty."""
    upper = (hashes >> np.uint64(32)).astype(np.uint32)
    ranked = np.empty_like(upper)
    least = np.empty((len(firsts), REGISTERS))
    for i, factor in enumerate(_FACTORS):
        np.multiply(upper, factor, out=ranked)
        least[:, i] = np.minimum.reduceat(ranked, firsts)
    exponential = -np.log1p(-(least + 1) / (2.0**32 + 1))
    scaled = np.floor(1 - np.log(exponential / RATE) / np.log(BASE))
    return np.clip(scaled, 0, 2**16 - 1).astype(np.uint16)


def likeliest_overlap(one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """The Jaccard similarity under which the registers of two sets of known sizes are likeliest."""
    equal = (others == one).sum(1).astype(float)
    less = (others > one).sum(1).astype(float)
    more = REGISTERS - equal - less
    u, v = size / (size + sizes), sizes / (size + sizes)
    s = u * u * (equal + less) + v * v * (equal + more)
    return (s - np.sqrt(np.maximum(s * s - 4 * u * u * v * v * REGISTERS * equal, 0))) / (2 * u * v * REGISTERS)


def band_registers(percent: int) -> int:
    """The most registers a band can have without missing more pairs of that similarity than MISSED."""
    return max((n for n in range(1, REGISTERS + 1) if (1 - (percent / 100) ** n) ** (REGISTERS // n) <= MISSED), default=1)


def _sketched(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    width = band_registers(percent)
    bands = REGISTERS // width
    for batch in batches:
        for texts in slices(batch["text"]):
            hashes, text = shingles(texts)
            # Distinct shingles: 12 bits of a slice's text number, 52 of the hash.
            order = distinct((text.astype(np.uint64) << np.uint64(52)) | (hashes >> np.uint64(12)))
            owner = (order >> np.uint64(52)).astype(np.int64)
            sizes = np.bincount(owner, minlength=len(texts))
            full = np.flatnonzero(sizes)
            set_id = np.zeros(len(texts), np.uint64)
            keys = np.zeros((len(texts), bands), np.uint64)
            if len(full):
                values = order & np.uint64((1 << 52) - 1)
                firsts = np.searchsorted(owner, full)
                set_id[full] = mix(np.add.reduceat(mix(values + np.uint64(1)), firsts))
                found = registers(hashes, np.searchsorted(text, full))[:, : bands * width].reshape(len(full), bands, width)
                key = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(full), bands)).copy()
                for i in range(width):
                    key = mix(key * np.uint64(31) + found[:, :, i] + np.uint64(1))
                keys[full] = key
            empty = sizes == 0
            offsets = np.concatenate(([0], np.cumsum(np.where(empty, 0, bands)))).astype(np.int32)
            yield pa.record_batch({
                "doc_id": batch["doc_id"][texts.rows],
                "text_hash": batch["text_hash"][texts.rows],
                "n_shingles": pa.array(sizes, pa.int64()),
                "set_id": pa.array(set_id.view(np.int64), pa.int64(), mask=empty),
                "bands": pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[~empty].reshape(-1).view(np.int64))),
            })


def _set_ids(texts: Texts, hashes: np.ndarray, text: np.ndarray) -> tuple[list[np.ndarray], list[int]]:
    """Distinct shingles of each text, and the number that equal sets share."""
    sets = [distinct(x) for x in np.split(hashes, np.searchsorted(text, np.arange(1, len(texts))))]
    with np.errstate(over="ignore"):
        ids = [int(mix(np.array([mix(distinct(s >> np.uint64(12)) + np.uint64(1)).sum(dtype=np.uint64)]))[0].view(np.int64)) for s in sets]
    return sets, ids


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of the documents that stand for a class."""
    for batch in batches:
        for texts in slices(batch["text"]):
            sets, ids = _set_ids(texts, *shingles(texts))
            expected = batch["set_id"][texts.rows]
            right = [i for i, x in enumerate(expected.to_pylist()) if x == ids[i]]
            yield pa.record_batch({
                "set_id": expected.take(pa.array(right, pa.int64())),
                "cluster": batch["cluster"][texts.rows].take(pa.array(right, pa.int64())),
                "shingles": pa.array([sets[i].tobytes() for i in right], pa.binary()),
            })


def linked(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of sets over the threshold that connect all sets which such pairs connect.

    Sets that are connected already are not compared again.  The estimate only
    sets aside pairs five standard deviations under the threshold.
    """
    sizes = np.array([len(s) for s in sets])
    sketches = registers(np.concatenate(sets), np.cumsum(sizes) - sizes)
    floor = percent / 100 - 5 * np.sqrt(percent / 100 * (1 - percent / 100) / REGISTERS)
    root = np.arange(len(sets))
    for i in range(len(sets) - 1):
        others = i + 1 + np.flatnonzero(root[i + 1 :] != root[i])
        near = (100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i]))
        others = others[near]
        if not len(others):
            continue
        likely = likeliest_overlap(sketches[i], sketches[others], sizes[i], sizes[others])
        for j in others[np.argsort(-likely)][: int((likely >= floor).sum())]:
            if root[i] == root[j]:
                continue
            at = np.searchsorted(sets[j], sets[i])
            shared = int((sets[j][np.minimum(at, sizes[j] - 1)] == sets[i]).sum())
            if 100 * shared >= percent * int(sizes[i] + sizes[j] - shared):
                root[root == root[j]] = root[i]
                yield i, int(j)


def _links(percent: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs_of(batches, ["cluster", "part"]):
            ids = group["set_id"].to_pylist()
            pairs = list(linked([np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()], percent))
            yield pa.record_batch({"a": pa.array([ids[i] for i, _ in pairs], pa.int64()), "b": pa.array([ids[j] for _, j in pairs], pa.int64())})

    return work


def near_duplicate_groups(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept, text_hash and group_id.

    ``component_id`` is the smallest doc_id that links lead to, the document's
    own included, and ``kept`` marks the document it names.  Null and blank
    texts have no shingles and are linked with nothing.  Rows that repeat a
    doc_id are documents of their own; a null doc_id takes its group's
    component_id, and is kept only if it has no group with an id.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    hashed = rows.withColumn("text_hash", F.xxhash64("text"))
    sketches = stored(hashed.mapInArrow(lambda batches: _sketched(batches, percent), "doc_id long, text_hash long, n_shingles long, set_id long, bands array<long>"), "sketches")
    classes = sketches.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    keys = classes.select("set_id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b")).where("a != b")
    groups = components(keys.join(shared.select("key", "a"), "key").select("a", F.col("set_id").alias("b")))

    named = sketches.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    clustered = groups.select(F.col("node").alias("set_id"), F.col("component").alias("cluster")).join(named, "set_id")
    wanted = clustered.select(F.col("doc_id").alias("wanted_id"), "set_id", "cluster")
    sets = stored(rows.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id"))).select("text", "set_id", "cluster")
                  .mapInArrow(_full_sets, "set_id long, cluster long, shingles binary").dropDuplicates(["set_id"]), "sets")
    blocks = sets.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_CLASSES).cast("int").alias("blocks"))
    own, other = F.pmod(F.xxhash64("set_id"), F.col("blocks")), F.col("other")
    parts = (sets.join(blocks, "cluster").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("part", F.least(own, other) * F.col("blocks") + F.greatest(own, other)))
    links = (parts.select("cluster", "part", "set_id", "shingles").repartition("cluster", "part")
             .sortWithinPartitions("cluster", "part").mapInArrow(_links(percent), "a long, b long"))

    joined = components(links)
    names = (named.join(joined.select(F.col("node").alias("set_id"), "component"), "set_id", "left")
             .withColumn("component", F.coalesce("component", "set_id")))
    least = names.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    names = names.join(least, "component").select("set_id", "component_id", F.col("component").alias("group_id"))
    return (sketches.drop("bands").join(names, "set_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", F.col("component_id").eqNullSafe(F.col("doc_id")).alias("kept"),
                    "text_hash", "group_id"))


def without_near_duplicates(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One document of each group, and every document without words; rows that repeat id and text count once."""
    kept = near_duplicate_groups(documents, percent).where("kept").groupBy(
        F.col("doc_id").alias("kept_id"), F.coalesce("group_id", "text_hash")).agg(F.min("text_hash").alias("kept_hash"))
    hashed = documents.withColumn("kept_hash", F.xxhash64(F.col("text").cast("string")))
    same = hashed["doc_id"].eqNullSafe(kept["kept_id"]) & (hashed["kept_hash"] == kept["kept_hash"])
    return hashed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "kept_hash"]).drop("kept_hash")
