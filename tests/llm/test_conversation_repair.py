"""Repaired conversations against a plain search over all edits; every turn here is made up for the test."""

import hashlib
import random
import re

import pytest

from quarry.llm.conversation_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
STEPS = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_repair(rows):
    """Cheapest edits of one conversation, from the first turn to the last, with whole audits and texts."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults, best = set(), [], {"": (0, "", ())}

    def grown(best):
        for _ in range(2):
            for last, (cost, audit, out) in list(best.items()):
                role = "assistant" if last == "u" else "user"
                new = (cost + 3, audit + "I", (*out, f"{role}:"))
                if role[0] not in best or new[:2] < best[role[0]][:2]:
                    best[role[0]] = new
        return best

    for _, role, text in rows:
        words = re.sub(r"[ \t-\r]+\Z", "", text)
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))
        then = {}
        for last, (cost, audit, out) in grown(dict(best)).items():
            options = [(last, (cost + 4, audit + "D", out))]
            if faults[-1] not in ("blank", "duplicate"):
                more = 3 * (faults[-1] == "truncated")
                if role[:1] and role[:1] in STEPS[last]:
                    options.append((role[0], (cost + more, audit + "K", (*out, f"{role}:{text}"))))
                options += [(r[0], (cost + more + 3, audit + "R", (*out, f"{r}:{text}"))) for r in ("user", "assistant") if r[0] in STEPS[last]]
            for state, new in options:
                if state not in then or new[:2] < then[state][:2]:
                    then[state] = new
        best = then
    cost, audit, out = min(v for k, v in grown(best).items() if k in ("", "a"))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit,
            hashlib.sha256("\n".join(out).encode()).hexdigest())


def made_up(rng, turns):
    roles = ["user", "assistant"] * 4 + ["system", None, "", "tool"]
    return [(rng.choice([None, i, i, i + 1, i]), roles[i % 2] if rng.random() < 0.6 else rng.choice(roles),
             rng.choice(["Yes.", "No!", "Well", "", " \n", None, f"Line {i}. \n", f"Line {i}?", f"Cut {i}", "ü." * 50])) for i in range(turns)]


@pytest.mark.parametrize("chunk_turns", [3, 4096])
def test_repairs_equal_a_plain_search(spark, chunk_turns):
    rng = random.Random(chunk_turns)
    talks = {i: made_up(rng, rng.choice([1, 2, 3, 5, 8, 13, 30])) for i in range(60)}
    talks |= {None: made_up(rng, 9), 2**60 + 1: made_up(rng, 4), 2**60 + 3: made_up(rng, 4)}
    talks[100] = [(i, "tool", f"Line {i}.") for i in range(20)]  # costs that never settle
    talks[101] = [(1, "user", "Same.")] * 20
    table = spark.createDataFrame([(i, *r, "x") for i, rows in talks.items() for r in rows], SCHEMA).repartition(4)
    got = {r[0]: tuple(r[1:]) for r in repair_conversations(table, chunk_turns).collect()}
    assert got == {i: plain_repair(rows) for i, rows in talks.items()}


def test_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
