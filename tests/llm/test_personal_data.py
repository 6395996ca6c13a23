"""Personal data spans against the plain patterns, and revealing words by hand.

All addresses, cards and phone numbers here are made up for the test.
"""

from __future__ import annotations

import hashlib
import random
import re

from vigil.llm.personal_data import KINDS, passes_luhn, personal_data, personal_spans, sanitised
from vigil.llm.queries import personal_data_spans

PLAIN = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda t: 16 <= len(d := re.sub("[ -]", "", t)) <= 19 and passes_luhn(d)),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 8 <= len(re.sub("[^0-9]", "", t)) <= 15),
]


def test_spans_equal_the_plain_patterns():
    rng = random.Random(2)
    parts = ["a@b.co", "@", ".", "x_y", "é", " ", "-", "+", "1", "22", "192.168.0.1", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 123456", "com", "%", "("]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        expected = [(k, *m.span()) for k, (pattern, good) in enumerate(PLAIN) for m in re.finditer(pattern, text) if good(m[0])]
        assert personal_spans(text) == expected, text
    assert personal_spans("a" * 300_000 + "1" * 300_000) == []


def test_query_counts_each_kind(spark, scratch_dir):
    texts = [None, "", "a@b.co and c@d.co", "at 192.168.0.1", "😀 4111 1111 1111 1111", "+49 (30) 123456", "+49 (30) 123456, 10.0.0.1, 10.0.0.2 or a@b.co"]
    spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    got = {r.doc_id: r for r in personal_data_spans(spark, scratch_dir).collect()}
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for _, r in sorted(got.items())] == [
        (0, 0, 0, 0), (0, 0, 0, 0), (2, 0, 0, 0), (0, 1, 0, 0), (0, 0, 1, 0), (0, 0, 0, 1), (1, 2, 0, 1)]
    for i, text in enumerate(texts):
        spans = [(k, *m.span()) for k, (pattern, good) in enumerate(PLAIN) for m in re.finditer(pattern, text or "") if good(m[0])]
        assert got[i].base_sha256 == hashlib.sha256(",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in spans).encode()).hexdigest()


def test_revealing_words(spark):
    rows = [(i, f"please ask Rumpel of the mill at rumpel@mill.example or call {i}") for i in range(4)]
    rows += [(10 + i, f"please ask the miller of the mill or call {i} at noon") for i in range(60)] + [(90, None), (91, ""), (None, "at other@mill.example"), (10, "please ask the miller of the mill or call 0 at noon")]
    documents = spark.createDataFrame([(i, t, "k", 1) for i, t in rows], "doc_id long, text string, key string, terms int")
    got = {r.doc_id: r for r in personal_data(documents).collect()}
    assert [(t.start, t.end) for t in got[1].terms] == [(11, 17)] and not got[10].terms and not got[90].spans
    texts = {(r.doc_id, r.text) for r in sanitised(documents).collect()}
    assert {(1, "please ask  of the mill at [EMAIL] or call 1"), (90, None), (91, ""), (None, "at [EMAIL]")} <= texts
    assert sanitised(documents).count() == len(rows) and sanitised(documents).columns == documents.columns
    assert personal_data(documents.limit(0)).count() == 0


def test_revealing_words_go_everywhere(spark):
    far = " and so on" * 5
    rows = [(i, f"please ask Rumpel{far} at rumpel@mill.example") for i in range(4)] + [(4, "é Rumpel and so on"), (5, "write to Zwerg at zwerg@mill.example"), (6, "write to them")]
    rows += [(10 + i, "please ask and so on at noon") for i in range(60)]
    got = {r.doc_id: r.text for r in sanitised(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == f"please ask [NAME]{far} at [EMAIL]" and "Rumpel" not in got[4] and got[4].startswith("é ") and got[4].endswith(" and so on")
    assert got[5] == "write to  at [EMAIL]" and got[6] == "write to them" and got[10] == rows[-1][1]
