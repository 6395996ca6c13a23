"""Pieces against the library's own, and exact round trips under dropout."""

from __future__ import annotations

import os

import numpy as np
import pytest

from vigil.llm.pieces import Pieces, decoded, encoded, model_path

TEXTS = ["", "  a  b   c ", "\n\n x\t y", "x" * 500 + " é" * 90, "日本 𝒳 ́ ", "a\n b", " ", "\n", "The miller of the mill, again and again."]

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of piece models")


def test_equal_to_the_library_without_dropout():
    from sentencepiece import SentencePieceProcessor

    ids, offsets = Pieces(model_path()).encode(TEXTS, np.zeros(len(TEXTS), np.uint64), 0)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == SentencePieceProcessor(model_file=model_path()).encode(TEXTS)


def test_round_trip_with_dropout(spark, medium):
    rows = [(i, t, 1) for i, t in enumerate([*TEXTS, "▁ is no space", None])]
    odd = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    documents = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text", "n_chars").union(odd)
    one, two = (encoded(documents, model_path(), seed, 0.2) for seed in (1, 2))
    assert one.where("not lossless").count() == 0
    assert one.exceptAll(encoded(documents, model_path(), 1, 0.2)).count() == 0 < one.exceptAll(two).count()
    back = {tuple(r) for r in decoded(encoded(odd, model_path(), 3, 0.5), model_path()).collect()}
    assert back == {(i, t or "") for i, t, _ in rows}


def test_a_word_is_cut_in_many_ways():
    pieces = Pieces(model_path())
    ids, offsets = pieces.encode([" again" * 400] * 2, np.array([1, 2], np.uint64), 0.3)
    one, two = ids[: offsets[1]].tolist(), ids[offsets[1] :].tolist()
    starts = [i for i, x in enumerate(one) if pieces.spelling[pieces.places[x]] == 0x20] + [len(one)]
    assert len({tuple(one[a:b]) for a, b in zip(starts, starts[1:])}) > 5 and one != two
