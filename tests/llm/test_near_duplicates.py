"""Near-duplicate groups against comparing every pair of small documents."""

from __future__ import annotations

import random
import re

from corpus_pipeline import drop_near_duplicates
from vigil.llm.components import components
from vigil.llm.near_duplicates import REGISTERS, band_registers, near_duplicate_groups, without_near_duplicates


def word_sets(text, n=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))}


def by_all_pairs(rows, percent=85):
    sets = [word_sets(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc), doc)
    return sorted((doc, len(sets[i]), least[find(i)], doc == least[find(i)]) for i, (doc, _) in enumerate(rows))


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    base = [f"w{rng.randrange(3000)}" for _ in range(160)]
    texts = [edited(rng, base, rng.randrange(7)) for _ in range(120)]
    texts += [" ".join(f"w{rng.randrange(50)}" for _ in range(rng.randrange(1, 30))) for _ in range(40)]
    texts += [None, "", " \n\t ", "One two", "one TWO", "one two three four five", texts[0], texts[0].upper(), "é" * 70000, "x " * 9000, "x " * 8000]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    rows = list(zip(ids, texts))
    documents = spark.createDataFrame([(i, t, "a", 1) for i, t in rows], "doc_id long, text string, set_id string, cluster int")
    got = near_duplicate_groups(documents).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert sorted(map(tuple, got)) == by_all_pairs(rows)


def test_repeated_rows_and_null_ids(spark):
    text = "one two three four five six seven"
    rows = [(1, text), (1, text), (1, "another text of its own"), (None, text), (None, "a text without any id"), (4, None), (4, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    left = sorted(map(tuple, without_near_duplicates(documents).collect()), key=str)
    assert left == sorted([rows[0], rows[2], rows[4], rows[5]], key=str)
    assert near_duplicate_groups(documents.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(100, 101), (7, 7), (None, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({got[i] for i in range(1, 21)}) == 1 and got[100] == got[101] != got[1] and len(got) == 22


def test_training_documents_share_less_than_80_percent(spark):
    words = [f"w{i}" for i in range(100)]
    other = [*words[:30], "x", *words[31:60], "y", *words[61:]]
    one, two = word_sets(" ".join(words)), word_sets(" ".join(other))
    assert 0.80 < len(one & two) / len(one | two) < 0.82
    documents = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(other))], "doc_id long, text string")
    assert [r.doc_id for r in drop_near_duplicates(spark, documents, "").collect()] == [1]


def test_bands_find_links_at_every_threshold():
    for percent in range(10, 101):
        n = band_registers(percent)
        assert (1 - (percent / 100) ** n) ** (REGISTERS // n) < 1e-4, percent
