"""Toxicity scores: logistic regression over hashed word n-grams and skip-grams.

The model learns with follow-the-regularised-leader steps: each feature has a
learning rate of its own, and its weight stays zero until its evidence exceeds
the L1 penalty.  The few weights left are a small array for every executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.text import TERM_SPLIT, Texts, distinct, mix, slices

#: Weights are found by so many bits of a feature's hash.
FEATURE_BITS = 20
#: Labelled documents of either class that the model learns from at most.
SAMPLE_PER_CLASS = 10_000
PASSES = 3
#: Scale and offset of the learning rates, and the penalties.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 6.0, 1.0
THRESHOLD = 0.7


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of some texts, and the text of each: words, neighbours, and pairs around one word."""
    words = texts.words(TERM_SPLIT)
    hashes, text = words.hashes(lower=True), words.text_of()
    found, owners = [hashes], [text]
    for gap in (1, 2):
        same = text[gap:] == text[:-gap]
        found.append(mix(hashes[:-gap] * np.uint64(2 * gap + 1) + hashes[gap:])[same])
        owners.append(text[gap:][same])
    return (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(owners)


class Model:
    """The weight of every feature number, mostly zero, and a constant."""

    def __init__(self, weights: np.ndarray, constant: float):
        self.weights, self.constant = weights, constant

    def scores(self, texts: Texts) -> np.ndarray:
        feature, text = features(texts)
        weighing = self.weights[feature] != 0
        pairs = distinct((text[weighing] << FEATURE_BITS) | feature[weighing])
        total = np.bincount(pairs >> FEATURE_BITS, self.weights[pairs & ((1 << FEATURE_BITS) - 1)], len(texts))
        return 1 / (1 + np.exp(-np.clip(total + self.constant, -30, 30)))


def learned(examples: list[tuple[np.ndarray, int]], passes: int = PASSES) -> tuple[np.ndarray, float]:
    """Weights and constant after some passes over (distinct features, label)."""
    size = 1 << FEATURE_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((BETA + np.sqrt(n)) / ALPHA + L2)

    for _ in range(passes):
        for found, label in examples:
            own = np.append(found, size)
            w = weights(z[own], n[own])
            step = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            rate = (np.sqrt(n[own] + step * step) - np.sqrt(n[own])) / ALPHA
            z[own] += step - rate * w
            n[own] += step * step
    final = weights(z, n)
    return final[:-1].astype(np.float32), float(final[-1])


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch["text"]):
            feature, text = features(texts)
            pairs = distinct((text << FEATURE_BITS) | feature)
            own = np.split((pairs & ((1 << FEATURE_BITS) - 1)).astype(np.int32), np.searchsorted(pairs >> FEATURE_BITS, np.arange(1, len(texts))))
            yield pa.record_batch({"place": batch["place"][texts.rows], "toxic": batch["toxic"][texts.rows], "features": pa.array([x.tobytes() for x in own], pa.binary())})


def _trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = [(np.frombuffer(f, np.int32), y) for batch in batches for f, y in zip(batch["features"].to_pylist(), batch["toxic"].to_pylist())]
    weights, constant = learned(examples)
    used = np.flatnonzero(weights)
    yield pa.record_batch({"feature": pa.array([used.tolist()], pa.list_(pa.int32())), "weight": pa.array([weights[used].tolist()], pa.list_(pa.float32())), "constant": pa.array([constant])})


def fit(documents: DataFrame, labels: DataFrame) -> Model:
    """A model of ``labels.toxic``, learnt from SAMPLE_PER_CLASS documents of either label at most.

    The sample is the same in every run.  Rows without doc_id or label are left
    out; a document labelled both ways counts as toxic.  Without any labels, every text scores 0.5.
    """
    known = (labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).where("toxic in (0, 1) and doc_id is not null")
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).withColumn("place", F.xxhash64("doc_id")))
    sample = known.where("toxic = 0").orderBy("place").limit(SAMPLE_PER_CLASS).union(known.where("toxic = 1").orderBy("place").limit(SAMPLE_PER_CLASS))
    # Hashed anew: by the hash that chose them, the last ones learnt would all be of the rarer label.
    sample = sample.withColumn("place", F.xxhash64("place"))
    examples = (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(sample), "doc_id")
                .mapInArrow(_featured, "place long, toxic int, features binary"))
    row = (examples.repartition(1).sortWithinPartitions("place", "features")
           .mapInArrow(_trained, "feature array<int>, weight array<float>, constant double").first())
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    if row:
        weights[np.array(row.feature, np.int64)] = row.weight
    return Model(weights, row.constant if row else 0.0)


def toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """One row per document: doc_id, score (0 to 1) and predicted (1 from THRESHOLD on); a null text counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                yield pa.record_batch({"doc_id": batch["doc_id"][texts.rows], "score": pa.array(shared.value.scores(texts).astype(np.float64))})

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(scored, "doc_id long, score double").withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def without_toxic(documents: DataFrame, model: Model) -> DataFrame:
    """The documents whose text scores under THRESHOLD, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [shared.value.scores(texts) < THRESHOLD for texts in slices(batch["text"])]
            yield batch.filter(pa.array(np.concatenate(good) if good else np.zeros(0, bool)))

    return documents.mapInArrow(kept, documents.schema)
