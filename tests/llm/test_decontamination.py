"""Benchmark matches against a plain search for every window."""

from __future__ import annotations

import random
import re

import vigil.llm.decontamination as decontamination
from vigil.llm.decontamination import benchmark_matches, without_benchmark_texts


def words_of(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower() if (text or "").isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), text).encode())


def plain(documents, benchmark, n):
    out = []
    for doc, text in documents:
        words, hit, items, longest = words_of(text), set(), set(), 0
        for item, passage in benchmark:
            sought = words_of(passage)
            for i in range(max(1, len(sought) - n + 1)) if sought else ():
                window = sought[i : i + n]
                for j in range(len(words) - len(window) + 1):
                    if words[j : j + len(window)] == window:
                        hit.update(range(j, j + len(window)))
                        items.add(str(item))
                        k = len(window)
                        while i + k < len(sought) and j + k < len(words) and sought[i + k] == words[j + k]:
                            k += 1
                        longest = max(longest, k)
        out.append((doc, len(words), len(hit), sorted(items), longest))
    return sorted(out, key=str)


def test_matches_equal_a_plain_search(spark, monkeypatch):
    rng = random.Random(5)
    say = lambda n: [rng.choice(["the", "of", "a", "été", "B2", "zu"]) for _ in range(n)]
    benchmark = [(i, " ".join(say(rng.randrange(1, 25)))) for i in range(12)] + [(90, None), (91, ""), (92, "!?"), (3, "the the the the")]
    documents = [(i, ", ".join(say(rng.randrange(0, 80)) + benchmark[i % 12][1].upper().split() + say(5))) for i in range(40)]
    documents += [(100, None), (101, ""), (102, "..."), (103, benchmark[0][1] * 300), (103, "of")]
    d = spark.createDataFrame(documents, "doc_id long, text string")
    b = spark.createDataFrame(benchmark, "item_id long, text string")
    for n in (3, 10):
        expected = plain(documents, benchmark, n)
        assert sorted(map(tuple, benchmark_matches(d, b, n).collect()), key=str) == expected
        with monkeypatch.context() as m:
            m.setattr(decontamination, "BLOCK_BYTES", 400)
            assert [x[:4] for x in sorted(map(tuple, benchmark_matches(d, b, n).collect()), key=str)] == [x[:4] for x in expected]


def test_removal(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    d = spark.createDataFrame([(1, "so " + passage, 1), (2, "a clean one two three", 2), (None, None, 3)], "doc_id long, text string, hits int")
    b = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert sorted(r.hits for r in without_benchmark_texts(d, b).collect()) == [2, 3]
    assert without_benchmark_texts(d, b.limit(0)).count() == 3
