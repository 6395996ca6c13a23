"""Packed sequences against tokens of whole texts; the texts are made up for the test."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from vigil.llm import packing
from vigil.llm.packing import Packer, Piece

ODD = [None, "", " \n ", "don't stop.<|endoftext|>Me, I'm é,x÷, “,”. 'sx 12.5", "È.É,ß;ÿ! ×, ÷. é, Å.", "a " * 9000, "x" * 5000, "same", "same"]


def check(documents, found, size):
    """Every token in its place, in gapless sequences that are full or a power of two long."""
    tokenizer = Tokenizer.from_file(packing.vocabulary_path())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, len(r.ids) // 4))
    assert pieces.keys() == documents.keys()
    for doc_id, text in documents.items():
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END]
        own = sorted(pieces[doc_id])
        assert [i for _, ids, _ in own for i in ids] == want
        assert [start for start, _, _ in own] == np.cumsum([0] + [len(ids) for _, ids, _ in own])[:-1].tolist()
        assert {n for _, _, n in own} == {len(want)}
    lengths = []
    for places in sequences.values():
        places.sort()
        assert [offset for offset, _ in places] == np.cumsum([0] + [n for _, n in places])[:-1].tolist()
        lengths.append(sum(n for _, n in places))
    short = [n for n in lengths if n != size]
    assert all(n < size and n & (n - 1) == 0 for n in short) and len(short) == len(set(short))


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_every_token_is_in_one_gapless_sequence(spark, request, folder):
    documents = spark.read.parquet(os.path.join(request.getfixturevalue(folder), "documents.parquet")).repartition(7)
    found = packing.packed(documents, packing.vocabulary_path()).collect()
    check({r.doc_id: r.text for r in documents.collect()}, found, packing.SEQUENCE_TOKENS)


def test_odd_texts_over_more_tasks_than_merge_in_one(spark, monkeypatch):
    monkeypatch.setattr(packing, "MERGED_TASKS", 2)
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, open string").repartition(6)
    found = packing.packed(documents, packing.vocabulary_path(), size=64, open_sequences=3).collect()
    check(dict(enumerate(ODD)), found, 64)


def test_no_documents(spark):
    assert packing.packed(spark.createDataFrame([], "doc_id long, text string"), packing.vocabulary_path()).count() == 0


def test_a_piece_goes_where_it_leaves_the_least_room():
    def piece(n):
        return Piece(n, 0, np.zeros(n, np.uint32), n)

    packer = Packer(size=10, limit=2)
    assert not [s for n in (5, 7) for s in packer.place(piece(n))]
    assert not list(packer.place(piece(2)))  # fits into both, leaves less room beside 7
    assert [[p.doc_id for p in s.pieces] for s in packer.place(piece(7))] == [[7, 2, 7]]  # fits nowhere: tops up the fullest
    assert [(s.room, [p.doc_id for p in s.pieces]) for s in packer.open] == [(4, [7]), (5, [5])]
