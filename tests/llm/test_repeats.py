"""Repeated passages against comparing every window."""

from __future__ import annotations

import random
import re
from collections import Counter

from vigil.llm.repeats import without_repeated_bytes, without_repeated_words


def plain(rows, split, window, keep_first):
    units = [split(t or "") for _, t in sorted(rows)]
    places = [(tuple(u[i : i + window]), d, i) for d, u in enumerate(units) for i in range(len(u) - window + 1)]
    count, seen, removed = Counter(p[0] for p in places), set(), [set() for _ in units]
    for key, d, i in places:
        if key in seen if keep_first else count[key] > 1:
            removed[d].update(range(i, i + window))
        seen.add(key)
    return [(doc, len(u), len(r), [x for i, x in enumerate(u) if i not in r]) for (doc, _), u, r in zip(sorted(rows), units, removed)]


def corpus(rng, join):
    passages = [[rng.choice("abcdeé") + str(rng.randrange(9)) for _ in range(rng.randrange(4, 40))] for _ in range(6)]
    texts = []
    for _ in range(60):
        parts = [rng.choice(passages)[rng.randrange(3) :] if rng.random() < 0.5 else [str(rng.random())] * rng.randrange(1, 9) for _ in range(rng.randrange(7))]
        texts.append(join.join(w for p in parts for w in p))
    return list(enumerate([*texts, texts[3], None, "", " ", "x y " * 400, "z" * 900]))


def test_words(spark):
    rows = corpus(random.Random(7), " ")
    got = without_repeated_words(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), 8).collect()
    expected = plain(rows, lambda t: re.findall(r"[^\x20\x09-\x0D]+", t), 8, True)
    assert sorted(map(tuple, got)) == [(d, n, r, " ".join(k)) for d, n, r, k in expected]


def test_bytes(spark):
    rows = corpus(random.Random(8), ",")
    got = without_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), 30).collect()
    expected = plain(rows, lambda t: list(t.encode()), 30, False)
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in got) == [(d, n, r, bytes(k)) for d, n, r, k in expected]
    assert all((r.n_spans > 0) == (r.n_removed > 0) for r in got)


def test_odd_rows(spark):
    rows = [(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in without_repeated_words(documents, 4).collect()) == [(0, 6), (1, 0), (1, 6), (2, 0)]
    assert without_repeated_bytes(documents.limit(0)).count() == 0
