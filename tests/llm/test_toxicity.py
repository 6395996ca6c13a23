"""Toxicity scores on held-out documents, and on odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from vigil.llm import toxicity
from vigil.llm.queries import table, toxicity_scores


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    got = toxicity_scores(spark, folder).where("held_out").join(table(spark, folder, "labels"), "doc_id")
    right, said, toxic = got.agg(F.sum(F.col("predicted") * F.col("toxic")), F.sum("predicted"), F.sum("toxic")).first()
    assert right / said > 0.95 and right / toxic > 0.5


def test_odd_rows(spark):
    rows = [(i, "you utter MORON, go away" if i % 2 else "what a fine day it is", i % 2) for i in range(60)]
    documents = spark.createDataFrame(rows + [(None, None, 7), (61, "", 7), (1, "a moron", 7), (62, "moron " * 50000, 7)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (3, None), (5, 1), (99, 0)], "doc_id long, toxic int")
    model = toxicity.fit(documents, labels)
    scores = {(r.doc_id, r.score > 0.7) for r in toxicity.toxicity(documents, model).collect()}
    assert {(1, True), (2, False), (61, False), (None, False), (62, True)} <= scores
    assert all(0 <= r.score <= 1 for r in toxicity.toxicity(documents, model).collect())
    assert toxicity.without_toxic(documents, model).where("toxic = 7").count() == 2
    assert {r.score for r in toxicity.toxicity(documents, toxicity.fit(documents, labels.limit(0))).collect()} == {0.5}


def test_clean_documents_stay_however_many_more_there_are(spark, monkeypatch):
    """The texts are made up for the test; the sample holds all toxic ones, and a tenth of the others."""
    monkeypatch.setattr(toxicity, "SAMPLE_PER_CLASS", 600)
    rng = random.Random(1)
    common, toxic = [f"w{i}" for i in range(300)], [f"slur{i}" for i in range(40)]
    rows = []
    for doc_id in range(6600):
        words = rng.choices(common, k=rng.randint(5, 40))
        if doc_id % 11 == 0:
            words[:2] = rng.choices(toxic, k=2)
        rows.append((doc_id, " ".join(words), int(doc_id % 11 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    kept = {r.doc_id for r in toxicity.without_toxic(table.select("doc_id", "text"), toxicity.fit(table, table)).collect()}
    caught, clean = 1 - sum(d % 11 == 0 for d in kept) / 600, sum(d % 11 > 0 for d in kept) / 6000
    assert clean > 0.97 and caught > 0.5, (clean, caught)


def test_a_document_labelled_both_ways_is_toxic(spark):
    rows = [(i, "scum trash idiot" if i % 2 else "fine good day") for i in range(200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i in range(200) for t in ({0, 1} if i % 2 else {0})], "doc_id long, toxic int")
    scores = toxicity.toxicity(documents, toxicity.fit(documents, labels)).collect()
    assert all((r.score > 0.5) == bool(r.doc_id % 2) for r in scores)
