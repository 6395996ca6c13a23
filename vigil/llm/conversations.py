"""Conversations repaired by the cheapest edits.

A sound conversation is an optional system message and then pairs of a user's
and an assistant's.  Turns may be kept, given another role, deleted, or inserted
without text; blank and repeated ones must go, and one that breaks off costs more
to keep than to delete.  The cheapest way is found backwards: the vector of what
each role before a turn still costs follows from that after it.

A conversation is cut into pieces of bounded length.  All start from a guessed
vector at once; then a piece whose successor came to another one runs again,
until vectors differ by constants only, which no choice depends on.  As a rule a
few turns suffice for that, so conversations of any length are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.scratch import stored

#: Pieces hold 2**PIECE_BITS different turns at most.
PIECE_BITS = 16
KEEP, REROLE, DELETE, INSERT, BROKEN_OFF = 0, 1, 2, 5, 5
BLANKS = " \t\n\x0b\x0c\r"

#: What stands before a turn: nothing, a system's, a user's or an assistant's; and the role that may follow an edit.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Costs behind the last turn: what must be inserted to end with an assistant's, or with nothing.
END = (0, 2 * INSERT, INSERT, 0)
LEGAL = {"su", "ua", "au"}

Vector = tuple[int, ...]
#: For each state before a turn: the edits up to and with it, the state behind, and their cost.
Moves = tuple[tuple[str, int, int], ...]


@cache
def step(after: Vector, initial: str, fault: str) -> tuple[Vector, Moves]:
    """The costs before a turn, less their minimum, from those behind it, and the cheapest edits.

    ``fault`` is blank, repeated, truncated (by initial) or '-'.
    """
    direct: list[list[tuple[int, str, int, int]]] = []
    for state in range(4):
        ways = [(DELETE + after[state], "D", state, DELETE)]
        if fault not in "br":
            extra = BROKEN_OFF if fault == "t" else 0
            if (state, initial) in AFTER:
                to = AFTER[state, initial]
                ways.append((KEEP + extra + after[to], "K", to, KEEP + extra))
            ways.append((REROLE + extra + after[NEXT[state]], "R", NEXT[state], REROLE + extra))
        direct.append(ways)
    best = [min(ways)[0] for ways in direct]
    for _ in range(2):  # no more insertions in a row are of use
        best = [min(b, INSERT + best[NEXT[s]]) for s, b in enumerate(best)]

    def edits(state: int) -> tuple[str, int, int]:
        first = {w[1]: w[1:] for w in direct[state] if w[0] == best[state]}
        if INSERT + best[NEXT[state]] == best[state]:
            first["I"] = ()
        if (least := min(first)) != "I":
            return first[least]
        rest, to, cost = edits(NEXT[state])
        return "I" + rest, to, INSERT + cost

    least = min(best)
    return tuple(b - least for b in best), tuple(edits(s) for s in range(4))


def costs_before(initials: str, faults: str, end: Vector) -> Vector:
    """The vector before a piece, from that behind it."""
    for i in range(len(initials) - 1, -1, -1):
        end, _ = step(end, initials[i], faults[i])
    return end


def still_the_same(initials: str, faults: str, old: Vector, new: Vector) -> bool:
    """Whether two vectors behind a piece lead to one before it; found at the first turn where they meet."""
    for i in range(len(initials) - 1, -1, -1):
        old, new = step(old, initials[i], faults[i])[0], step(new, initials[i], faults[i])[0]
        if old == new:
            return True
    return old == new


def cheapest(initials: str, faults: str, end: Vector) -> list[Moves]:
    """The best edits of every turn of a piece, for each state before it."""
    found = []
    for i in range(len(initials) - 1, -1, -1):
        end, moves = step(end, initials[i], faults[i])
        found.append(moves)
    return found[::-1]


def _with(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``left`` with what ``right`` has for them; null keys match null ones."""
    right = right.select(*[F.col(c).alias(f"_{c}" if c in keys else c) for c in right.columns])
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))
    return left.join(right, same, "left").drop(*[f"_{k}" for k in keys])


TURN = ["conv_id", "turn", "role", "digest"]


def _identified(turns: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return turns.select("conv_id", F.col("turn").cast("long"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"), text.alias("text"))


def pieces_of(turns: DataFrame) -> DataFrame:
    """Conversations as runs of different turns in order, with the initial of the role, fault and number of copies of each.

    Turns without a number come first, and those with the same one in the order
    of their roles.  Only small rows are sorted, and by all that orders them, so
    one conversation may take many tasks.
    """
    ending = F.right(F.rtrim(F.col("text"), F.lit(BLANKS)), F.lit(1))
    rows = _identified(turns).select(*TURN, ending.alias("ending")).groupBy(*TURN, "ending").agg(F.count(F.lit(1)).alias("copies"))
    firsts = (rows.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn")).alias("first"))
              .select("conv_id", F.col("first.turn").alias("turn"), "role", "digest", F.lit(True).alias("new")))
    rows = _with(rows, firsts, TURN)
    initial = F.substring("role", 1, 1)
    row = F.struct(
        "place", *TURN[1:], "copies",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        F.when(F.col("ending") == "", "b").when(F.col("new").isNull(), "r").when(~F.col("ending").isin(".", "!", "?"), "t").otherwise("-").alias("fault"))
    placed = rows.repartitionByRange(*TURN).sortWithinPartitions(*TURN).withColumn("place", F.monotonically_increasing_id())
    runs = placed.groupBy("conv_id", F.shiftright("place", PIECE_BITS).alias("_run")).agg(F.array_sort(F.collect_list(row)).alias("rows"))
    return stored(runs.select("conv_id", F.col("rows")[0]["place"].alias("piece"), "rows",
                              F.array_join("rows.initial", "").alias("initials"), F.array_join("rows.fault", "").alias("faults")), "conversations")


def _settled(pieces: DataFrame) -> DataFrame:
    """Of conversations in several pieces: piece, the vector behind it, and the state in which it is entered."""
    order = Window.partitionBy("conv_id").orderBy("piece")
    several = pieces.select("conv_id", "piece", "initials", "faults", F.count(F.lit(1)).over(Window.partitionBy("conv_id")).alias("n"),
                            F.lead("piece").over(order).isNull().alias("last")).where("n > 1")
    guess = F.when(F.col("last"), F.array(*map(F.lit, END))).otherwise(F.array(*[F.lit(0)] * 4))
    schema = "conv_id {}, piece long, initials string, faults string, end array<int>, start array<int>, changed boolean".format(pieces.schema["conv_id"].dataType.simpleString())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for r in rows:
                old, new = r["end"] and tuple(r["end"]), tuple(r.pop("behind"))
                r["changed"] = old != new and (old is None or not still_the_same(r["initials"], r["faults"], old, new))
                if r["changed"]:
                    r["start"] = list(costs_before(r["initials"], r["faults"], new))
                r["end"] = list(new)
            names = ["conv_id", "piece", "initials", "faults", "end", "start", "changed"]
            types = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.bool_()]
            yield pa.record_batch([pa.array([r[n] for r in rows], t) for n, t in zip(names, types)], names)

    nothing = F.lit(None).cast("array<int>")
    vectors = stored(several.select("conv_id", "piece", "initials", "faults", nothing.alias("end"), nothing.alias("start"), guess.alias("behind")).mapInArrow(run, schema), "vectors")
    while not vectors.where("changed").isEmpty():
        behind = F.coalesce(F.lead("start").over(order), F.array(*map(F.lit, END)))
        vectors = stored(vectors.drop("changed").withColumn("behind", behind).mapInArrow(run, schema), "vectors")

    def exits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for r in batch.to_pylist():
                states = range(4)
                for moves in cheapest(r["initials"], r["faults"], tuple(r["end"])):
                    states = [moves[s][1] for s in states]
                found.append(list(states))
            yield pa.record_batch({"conv_id": batch["conv_id"], "piece": batch["piece"], "end": batch["end"], "exits": pa.array(found, pa.list_(pa.int32()))})

    ways = vectors.mapInArrow(exits, schema.split(", piece")[0] + ", piece long, end array<int>, exits array<int>")
    chain = F.array_sort(F.collect_list(F.struct("piece", "end", "exits")))
    entered = F.aggregate("chain", F.struct(F.lit(0).alias("state"), F.array().cast("array<int>").alias("entries")), lambda done, p: F.struct(
        F.element_at(p["exits"], done["state"] + 1).alias("state"), F.concat(done["entries"], F.array(done["state"])).alias("entries")))
    return (ways.groupBy("conv_id").agg(chain.alias("chain")).select(F.inline(F.arrays_zip(F.col("chain.piece").alias("piece"), F.col("chain.end").alias("end"), entered["entries"].alias("entry")))))


def _traced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        audits, costs, kept = [], [], []
        for r in batch.to_pylist():
            state, audit, cost, own = r["entry"], [], 0, []
            for at, (moves, copies) in enumerate(zip(cheapest(r["initials"], r["faults"], tuple(r["end"])), r["copies"])):
                edits, to, price = moves[state]
                for _ in edits[:-1]:
                    state = NEXT[state]
                    own.append({"at": None, "role": ROLES[state]})
                if edits[-1] != "D":
                    own.append({"at": at, "role": ROLES[to] if edits[-1] == "R" else None})
                audit.append(edits + "D" * (copies - 1))
                cost += price + DELETE * (copies - 1)
                state = to
            if r["last"]:
                while END[state]:
                    state = NEXT[state]
                    audit.append("I")
                    cost += INSERT
                    own.append({"at": None, "role": ROLES[state]})
            audits.append("".join(audit))
            costs.append(cost)
            kept.append(own)
        yield pa.record_batch({"piece": batch["piece"], "audit": pa.array(audits, pa.string()), "cost": pa.array(costs, pa.int64()),
                               "kept": pa.array(kept, pa.list_(pa.struct([("at", pa.int32()), ("role", pa.string())])))})


class Repair:
    """The cheapest repair of all conversations in ``turns``: conv_id, turn, role and text.

    A null role or text counts as empty, a null turn as the first.  Equal turns
    of one number are copies.  Without turns there is nothing to report.
    """

    def __init__(self, turns: DataFrame):
        self.turns = turns
        pieces = pieces_of(turns)
        known = _settled(pieces)
        last = F.lead("piece").over(Window.partitionBy("conv_id").orderBy("piece")).isNull()
        todo = pieces.select("piece", "initials", "faults", F.col("rows.copies").alias("copies"), last.alias("last")).join(known, "piece", "left").select(
            "piece", "initials", "faults", "copies", "last", F.coalesce("end", F.array(*map(F.lit, END))).alias("end"), F.coalesce("entry", F.lit(0)).alias("entry"))
        edits = todo.mapInArrow(_traced, "piece long, audit string, cost long, kept array<struct<at int, role string>>")
        self.pieces = stored(pieces.join(edits, "piece"), "repaired")

    def report(self) -> DataFrame:
        """One row per conversation: its faults, and the edits that mend it.

        conv_id; gaps: numbers that no turn has; blank, duplicate and truncated
        turns, each counted once; illegal: neighbours whose roles can't follow
        each other; cost; audit: the edits in order, as K, R, D and I.
        """
        turns = F.array_distinct(F.array_compact("rows.turn"))

        def copies(fault: str) -> Column:
            return F.aggregate("rows", F.lit(0).cast("long"), lambda n, r: n + F.when(r["fault"] == fault, r["copies"]).otherwise(0))

        again = F.aggregate("rows", F.lit(0).cast("long"), lambda n, r: n + F.when(r["fault"] == "b", 0).otherwise(r["copies"] - 1))
        new_repeats = F.length(F.regexp_replace("faults", "[^r]", ""))
        pairs = F.transform(F.sequence(F.lit(1), F.length("initials")), lambda i: F.substring(F.col("initials"), i, F.lit(2)))
        legal = F.size(F.filter(pairs, lambda p: p.isin(*LEGAL)))
        n_turns = F.aggregate("rows", F.lit(0).cast("long"), lambda n, r: n + r["copies"])
        parts = self.pieces.select(
            "conv_id", "piece", "cost", "audit", copies("b").alias("blank"), (again + new_repeats).alias("duplicate"), F.length(F.regexp_replace("faults", "[^t]", "")).alias("truncated"),
            F.array_min(turns).alias("least"), F.array_max(turns).alias("most"), F.size(turns).alias("turns"), legal.alias("legal"), n_turns.alias("n"),
            F.left("initials", F.lit(1)).alias("first"), F.right("initials", F.lit(1)).alias("final"))
        before = F.lag(F.struct("most", "final")).over(Window.partitionBy("conv_id").orderBy("piece"))
        parts = parts.withColumn("before", before)
        shared = F.count_if(F.col("before.most") == F.col("least"))
        joined = F.count_if(F.concat("before.final", "first").isin(*LEGAL))
        audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("piece", "audit"))), lambda p: p["audit"]), "")
        return parts.groupBy("conv_id").agg(
            F.coalesce(F.max("most") - F.min("least") + 1 - F.sum("turns") + shared, F.lit(0)).alias("gaps"),
            *[F.sum(c).cast("long").alias(c) for c in ("blank", "duplicate", "truncated")],
            (F.sum("n") - 1 - F.sum("legal") - joined).alias("illegal"), F.sum("cost").alias("cost"), audit.alias("audit"))

    def turns_after(self) -> DataFrame:
        """The repaired conversations: conv_id, place (by which a conversation is in order), role and text."""
        kept = self.pieces.select("conv_id", "piece", "rows", F.posexplode("kept").alias("n", "kept")).select(
            "conv_id", F.struct("piece", "n").alias("place"), F.col("kept.role").alias("new_role"), F.element_at("rows", F.col("kept.at") + 1).alias("row"))
        kept = kept.select("conv_id", "place", "new_role", "row.turn", "row.role", "row.digest")
        texts = _identified(self.turns).groupBy(*TURN).agg(F.any_value("text").alias("text"))
        return _with(kept, texts, TURN).select("conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def fingerprints(turns: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of its turns in the order of ``place``, as lines of ``role:text``.

    Each conversation is hashed turn by turn, so none is ever held whole.
    """
    of = turns.schema["conv_id"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, digest, done = None, None, []

        def ready() -> pa.RecordBatch:
            return pa.record_batch([pa.array([c for c, _ in done], kind), pa.array([d for _, d in done], pa.string())], ["conv_id", "sha256"])

        kind = None
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if digest is None or conv_id != conversation:
                    if digest:
                        done.append((conversation, digest.hexdigest()))
                    conversation, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.encode())
            yield ready()
            done = []
        if digest:
            done.append((conversation, digest.hexdigest()))
            yield ready()

    rows = turns.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(hashed, f"conv_id {of}, sha256 string")
