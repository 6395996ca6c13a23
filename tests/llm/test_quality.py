"""Measures against plain counting, and verdicts on texts of a small corpus."""

from __future__ import annotations

import random
import re
from collections import Counter

from vigil.llm.quality import judged


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    count = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    hit = {i + k for i in range(len(words) - 2) if count[tuple(words[i : i + 3])] > 1 for k in range(3)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        dup += line in seen and bool(re.search(r"[^\x20\x09-\x0D]", line))
        seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(hit)


def test_measures_and_verdicts(spark):
    rng = random.Random(4)
    say = lambda n: " ".join(rng.choice(["the", "of", "and", "Mill", "été", "river", "runs", *(f"w{rng.randrange(400)}" for _ in range(5))]) for _ in range(n))
    rows = [(i, rng.choice(["\n", " "]).join(say(rng.randrange(12)) for _ in range(rng.randrange(1, 9))) + "\n", "en") for i in range(80)]
    rows += [(100 + i, say(120), "en") for i in range(60)] + [(200, None, None), (201, "", "en"), (202, "a\n\n \na\nb|a\n a\na", "xx"), (203, "x " * 9000, None)]
    rows += [(300, " ".join(f"{rng.random()}|#{i}" for i in range(90)), "en")]
    got = {r.doc_id: r for r in judged(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    for doc, text, _ in rows:
        r = got[doc]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(text), text
    assert all(got[100 + i].kept for i in range(60)) and not got[300].kept and not got[300].base_failed and got[203].base_failed


def test_small_languages_are_known(spark):
    rows = [(i, " ".join(f"word{(7 * k + i) % 90}" for k in range(90)), f"l{i}") for i in range(70)]
    rows.append((100, " ".join("абвгдежзик"[k % 10] * (1 + k // 10) for k in range(60)), "small"))
    got = {r.doc_id: r for r in judged(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert got[100].kept and got[100].character_distance < 0.01
