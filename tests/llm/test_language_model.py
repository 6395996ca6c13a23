"""Probabilities sum to one, base scores equal plain counting, and known text is likelier."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from vigil.llm.language_model import fit, scored


def test_probabilities(spark):
    rng = random.Random(1)
    say = lambda: " ".join(rng.choice(["the cat", "a dog", "The mill", "sat", "ran", "on", "of", str(rng.randrange(30))]) for _ in range(rng.randrange(1, 20)))
    rows = [(i, say()) for i in range(80)] + [(80, None), (80, ""), (None, "the the the")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    model = fit(documents)
    assert model.words == len({w for _, t in rows for w in (t or "").lower().split()}) + 1
    every = np.arange(model.words + 1)
    for before in (0, 3, model.words):
        assert abs((10 ** model.log10(np.full(len(every), before), every)).sum() - 1) < 1e-9

    counts = Counter(w for _, t in rows for w in [*(t or "").lower().split(), None])
    n, v = sum(counts.values()), len(counts)
    new = [(1, "the cat sat"), (2, "sat cat the"), (3, "unheard of"), (4, None)]
    got = {r.doc_id: r for r in scored(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert model.tokens == n
    for doc, text in new:
        words = [*(text or "").split(), None]
        assert math.isclose(got[doc].base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))
        assert (got[doc].n_tokens, got[doc].n_known) == (len(words), sum(w in counts for w in words))
    assert got[1].score > got[2].score > -30 and model.tokens == n


def test_no_texts(spark):
    documents = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    row = scored(documents, fit(documents.limit(0))).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0.0, 0.0)
