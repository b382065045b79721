"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation may open with a system turn and then alternates
between user and assistant, ending with the assistant.  The cheapest edits
that restore this form are a shortest path through four states, so costs run
backwards over the turns (Viterbi).  Long conversations are cut into
chunks that run side by side:

1. Every chunk starts from a guess: the costs it would have if the
   conversation ended there.
2. Each chunk then gets the costs that its successor found.  Where they
   differ from those it started from by more than a constant, it runs again,
   but only up to the turn from which old and new costs differ by a constant:
   no choice changes before that.  Passes are repeated until nothing
   changes.  Usually the first few turns settle it.  Only a conversation
   whose costs never settle needs a pass for each of its chunks.
3. With the costs in place, every chunk follows the cheapest edits from each
   state it could be entered in, and the chunks are joined in order.

Costs are kept relative to the smallest one, so equal means equal up to a constant.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.numbering import number_within_groups
from quarry.session import checkpoint_root

CHUNK_TURNS = 4096
SPACES = " \t\n\v\f\r"
ENDS = [".", "!", "?"]
DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3

# States: nothing kept yet, after a system turn, after a user turn, after an assistant turn.
TURNS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
# Turns to add at the end in each state, and what they cost.
CLOSING = ("", "II", "I", "")
FINISH = tuple(INSERT * len(edits) for edits in CLOSING)

Costs = tuple[int, ...]
# For each state before a turn: its edits, the state after it and their cost.
Moves = list[tuple[str, int, int]]


def _added(state: int) -> int:
    """State after an added turn, which is the user's or the assistant's."""
    return 3 if state == 2 else 2


class TurnCosts:
    """Costs before a turn from the costs after it.  Few combinations exist, so each is worked out once."""

    def __init__(self):
        self.known: dict[tuple[Costs, str], tuple[Costs, Moves]] = {}

    def __call__(self, after: Costs, turn: str) -> tuple[Costs, Moves]:
        """``turn`` is the role's initial and a letter for the fault: b(lank), d(uplicate), t(runcated) or -."""
        if (after, turn) not in self.known:
            self.known[after, turn] = self._work_out(after, *turn)
        return self.known[after, turn]

    @staticmethod
    def _work_out(after: Costs, initial: str, fault: str) -> tuple[Costs, Moves]:
        costs, moves = [], []
        for state in range(4):
            options, at = [], state
            for added in range(3):
                edits = [("D", at, DELETE)]
                if fault not in "bd":
                    extra = TRUNCATED * (fault == "t")
                    edits.append(("R", _added(at), REROLE + extra))
                    if initial in TURNS[at]:
                        edits.append(("K", TURNS[at][initial], extra))
                options += [(INSERT * added + cost + after[to], "I" * added + edit, to, INSERT * added + cost)
                            for edit, to, cost in edits]
                at = _added(at)
            total, *move = min(options)
            costs.append(total)
            moves.append(tuple(move))
        return tuple(c - min(costs) for c in costs), moves


def turns_of(chunk: str) -> list[str]:
    return [chunk[i:i + 2] for i in range(0, len(chunk), 2)]


def costs_before(chunk: str, after: Costs, step: TurnCosts) -> Costs:
    for turn in reversed(turns_of(chunk)):
        after, _ = step(after, turn)
    return after


def corrected(chunk: str, guess: Costs, after: Costs, before: Costs, step: TurnCosts) -> Costs:
    """Costs before the chunk from the right costs after it, given those found from a guess."""
    for turn in reversed(turns_of(chunk)):
        guess, after = step(guess, turn)[0], step(after, turn)[0]
        if guess == after:
            return before
    return after


def cheapest_edits(chunk: str, after: Costs, step: TurnCosts) -> list[tuple[int, str, int]]:
    """For each state the chunk can be entered in: the state it is left in, the edits and their cost."""
    moves = []
    for turn in reversed(turns_of(chunk)):
        after, found = step(after, turn)
        moves.append(found)
    out = []
    for state in range(4):
        edits, total = [], 0
        for found in reversed(moves):
            edit, state, cost = found[state]
            edits.append(edit)
            total += cost
        out.append((state, "".join(edits), total))
    return out


def _settled(chunks: DataFrame) -> DataFrame:
    """``chunks`` with the right costs after each (``after``), up to a constant."""
    def guess(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        step = TurnCosts()
        for batch in batches:
            yield batch.assign(after=[FINISH] * len(batch), before=[costs_before(c, FINISH, step) for c in batch["turns"]])

    def correct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        step = TurnCosts()
        for batch in batches:
            before = [corrected(turns, tuple(guessed), tuple(right), tuple(found), step) for turns, guessed, right, found
                      in zip(batch["turns"], batch["after"], batch["right"], batch["before"])]
            yield batch.drop(columns=["right"]).assign(after=batch["right"], before=before)

    schema = "conversation string, chunk long, turns string, after array<int>, before array<int>"
    state = chunks.mapInPandas(guess, schema).checkpoint()
    while True:
        successor = state.where("chunk > 0").select("conversation", (F.col("chunk") - 1).alias("chunk"), F.col("before").alias("right"))
        joined = (state.join(successor, ["conversation", "chunk"], "left")
                  .withColumn("right", F.coalesce("right", F.array(*map(F.lit, FINISH)))))
        if joined.where("right <> after").isEmpty():
            return state
        state = joined.mapInPandas(correct, schema).checkpoint()


def _repaired_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest of each repaired conversation, from its edits followed by its turns in order."""
    def close() -> tuple[str, str]:
        add(len(edits) - at)
        return name, text.hexdigest()

    def keep(role: str, said: str) -> None:
        nonlocal state, empty
        state = TURNS[state][role[0]]
        text.update(("" if empty else "\n").encode() + f"{role}:{said}".encode("utf-8", "surrogatepass"))
        empty = False

    def add(count: int) -> None:
        for _ in range(count):
            keep("assistant" if state == 2 else "user", "")

    name = None
    for batch in batches:
        done = []
        for conversation, audit, role, said in zip(batch["conversation"], batch["audit"], batch["role"], batch["text"]):
            if isinstance(audit, str):
                if name is not None:
                    done.append(close())
                name, edits, at, state, empty, text = conversation, audit, 0, 0, True, hashlib.sha256()
                continue
            edit = next(i for i in range(at, len(edits)) if edits[i] != "I")
            add(edit - at)
            at = edit + 1
            if edits[edit] != "D":
                keep(role if edits[edit] == "K" else "assistant" if state == 2 else "user", said)
        yield pd.DataFrame(done, columns=["conversation", "repaired_sha256"])
    if name is not None:
        yield pd.DataFrame([close()], columns=["conversation", "repaired_sha256"])


def repair_conversations(conversations: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """Faults of each conversation and the cheapest edits that repair it.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Only
    the first fault of a turn counts: blank (no text but white space),
    duplicate (role and text seen earlier) or truncated (the last character
    is no full stop, exclamation or question mark).  Edits are K(eep),
    R(erole to user or assistant, costs 3), D(elete, 4) and I(nsert an empty
    user or assistant turn, 3); a truncated turn that stays costs 3.  Blank
    and duplicate turns are always deleted.  Of equally cheap repairs, the
    one whose letters come first in the alphabet is taken.

    Returns a row for each ``conv_id``: ``gaps`` (turn numbers missing between
    the first and the last), ``blank``, ``duplicate``, ``truncated``,
    ``illegal`` (neighbouring turns whose roles can't follow each other),
    ``cost``, ``audit`` (the edits' letters) and ``repaired_sha256`` (digest of
    the repaired ``role:text`` lines).

    A missing role or text counts as one space.  Turns go by number, missing
    numbers first, then by role and text.  Rows without conv_id are one
    conversation.  Repeated rows are duplicates.  Other columns are ignored.
    A conversation is dealt over tasks for all but its digest, which has to
    read the repaired text from start to end; it is streamed, never held.
    """
    checkpoint_root(conversations.sparkSession)
    order = ["turn", "role", "head", "mark"]
    said = conversations.select(F.coalesce(F.col("conv_id").cast("string"), F.lit(" ")).alias("conversation"), "turn",
                                *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    said = said.withColumns({"head": F.substring("text", 1, 32), "mark": F.unhex(F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text")))})
    trimmed = F.rtrim("text", F.lit(SPACES))
    fault = F.when(trimmed == "", "b").when(~F.right(trimmed, F.lit(1)).isin(ENDS), "t").otherwise("-")
    initial = F.substring("role", 1, 1)
    short = said.select("conversation", *order, F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("initial"), fault.alias("fault"))
    placed = (number_within_groups(short, ["conversation"], order, name="place", start=0)
              .select("conversation", "turn", "mark", "initial", "fault", "place").checkpoint())
    first = placed.groupBy("conversation", "mark").agg(F.min("place").alias("first"))
    fault = F.when((F.col("fault") != "b") & (F.col("place") > F.col("first")), "d").otherwise(F.col("fault"))
    listed = F.array_sort(F.collect_list(F.struct("place", F.concat("initial", fault).alias("code"))))
    chunks = (placed.join(first, ["conversation", "mark"])
              .groupBy("conversation", F.floor(F.col("place") / chunk_turns).alias("chunk"))
              .agg(F.array_join(F.transform(listed, lambda x: x["code"]), "").alias("turns")))

    def trace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        step = TurnCosts()
        for batch in batches:
            rows = []
            for conversation, chunk, turns, after in zip(batch["conversation"], batch["chunk"], batch["turns"], batch["after"]):
                left, edits, costs = zip(*cheapest_edits(turns, tuple(after), step))
                roles = turns[::2]
                illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
                rows.append((conversation, chunk, left, edits, costs, *map(turns[1::2].count, "bdt"), illegal, roles[0], roles[-1]))
            yield pd.DataFrame(rows, columns=columns)

    columns = ["conversation", "chunk", "left", "edits", "costs", "blank", "duplicate", "truncated", "illegal", "opens", "closes"]
    traced = _settled(chunks).mapInPandas(
        trace, "conversation string, chunk long, left array<int>, edits array<string>, costs array<long>, "
        "blank long, duplicate long, truncated long, illegal long, opens string, closes string")
    closing, finish = (f"array({', '.join(map(repr, values))})" for values in (CLOSING, FINISH))
    repairs = (traced.groupBy("conversation")
               .agg(F.array_sort(F.collect_list(F.struct(*columns[1:]))).alias("chunks"),
                    *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")])
               .withColumn("path", F.expr(
                   "aggregate(chunks, struct(0 as state, '' as audit, 0L as cost, 0L as illegal, '' as role), (done, c) -> struct("
                   "c.left[done.state] as state, concat(done.audit, c.edits[done.state]) as audit, done.cost + c.costs[done.state] as cost, "
                   "done.illegal + if(done.role = '' or done.role || c.opens in ('su', 'ua', 'au'), 0L, 1L) as illegal, c.closes as role))"))
               .select("conversation", "blank", "duplicate", "truncated", (F.col("illegal") + F.col("path.illegal")).alias("illegal"),
                       F.expr(f"path.cost + {finish}[path.state]").alias("cost"),
                       F.expr(f"path.audit || {closing}[path.state]").alias("audit")).checkpoint())

    numbers = placed.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    script = repairs.select("conversation", "audit").unionByName(said, allowMissingColumns=True)
    digests = (script.repartition("conversation")
               .sortWithinPartitions("conversation", F.col("audit").isNull(), *order)
               .select("conversation", "audit", "role", "text")
               .mapInPandas(_repaired_digests, "conversation string, repaired_sha256 string"))
    conv_id = F.nullif("conversation", F.lit(" ")).cast(conversations.schema["conv_id"].dataType).alias("conv_id")
    return (repairs.join(numbers, "conversation").join(digests, "conversation")
            .select(conv_id, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"))
