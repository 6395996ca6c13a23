"""Repaired conversations against a search of all edits; the turns are made up for the test."""

import hashlib
import heapq
import itertools
import random
import re

import pytest

from vigil.llm import conversations
from vigil.llm.conversations import Repair, fingerprints


def plain(turns):
    """Faults, cost, edits and result of one conversation's turns (turn, role, text), by trying edits in the order of their cost."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", hashlib.sha256((t[2] or "").encode()).digest()))
    turns = [(n, role or "", text or "") for n, role, text in turns]
    faults, seen = [], set()
    for _, role, text in turns:
        shown = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    numbers = {n for n, _, _ in turns if n is not None}
    heap = [(0, "", 0, ())]
    while True:
        cost, audit, at, result = heapq.heappop(heap)
        initials = "".join(role[:1] or "-" for role, _ in result)
        if not re.fullmatch("(s?(ua)*u?)?", initials):
            continue
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            break
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, audit + "I", at, (*result, (role, ""))))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, result))
            if faults[at] not in ("blank", "duplicate"):
                more = 5 * (faults[at] == "truncated")
                heapq.heappush(heap, (cost + more, audit + "K", at + 1, (*result, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(heap, (cost + more + 1, audit + "R", at + 1, (*result, (other, text))))
    pairs = [(a[1][:1] + b[1][:1]) for a, b in itertools.pairwise(turns)]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in result).encode()).hexdigest())


def compare(spark, rows):
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, piece string").repartition(5)
    repair = Repair(table)
    found = {r.conv_id: tuple(r)[1:] for r in repair.report().join(fingerprints(repair.turns_after()), "conv_id", "left").collect()}
    nothing = hashlib.sha256().hexdigest()
    found = {k: (*v[:-1], v[-1] or nothing) for k, v in found.items()}
    assert found == {c: plain([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}


def made_up(conversations_, turns, seed):
    rng = random.Random(seed)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", None], ["Yes.", "No!", "Why?", "Well", "and so on", "Fine. ", "", " \n", None]
    for conv_id in range(conversations_):
        for turn in range(rng.randint(1, turns)):
            row = (conv_id, rng.choice([None, turn, turn, turn + 1]), rng.choice(roles), rng.choice(texts[:4] * 3 + texts) and rng.choice(texts[:4] * 3 + texts))
            yield from [row] * rng.choice([1, 1, 1, 1, 2, 3])


def test_short_conversations_with_every_fault(spark):
    compare(spark, list(made_up(150, 5, seed=1)))


@pytest.mark.parametrize("bits", [0, 1])
def test_conversations_in_several_pieces(spark, monkeypatch, bits):
    monkeypatch.setattr(conversations, "PIECE_BITS", bits)
    compare(spark, list(made_up(30, 7, seed=2 + bits)))


def test_no_turns(spark):
    repair = Repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert repair.report().count() == repair.turns_after().count() == fingerprints(repair.turns_after()).count() == 0


def test_pieces_run_again_only_as_far_as_vectors_differ():
    initials, faults = "ua" * 500, "-" * 1000
    assert conversations.still_the_same(initials, faults, (0, 0, 0, 0), conversations.END)
    assert not conversations.still_the_same("uuu", "bbb", (0, 0, 0, 0), conversations.END)
