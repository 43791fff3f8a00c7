"""Repairs of conversations, against an exhaustive search on small ones."""

from __future__ import annotations

import random
import re
from functools import lru_cache

import pytest

from agrispark.llm import conversations

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def _cheapest(rows: list[tuple[str, str, str]]) -> tuple[int, str, tuple]:
    """(cost, edits, turns) of the cheapest repair; rows are (role, text, fault)."""

    @lru_cache(maxsize=None)
    def best(at: int, last: str, inserted: int):
        options = []
        if at == len(rows):
            if last in ("", "a"):
                options.append((0, "", ()))
        else:
            role, text, fault = rows[at]
            cost, edits, turns = best(at + 1, last, 0)
            options.append((cost + 2, "D" + edits, turns))
            if fault not in ("blank", "duplicate"):
                for name in {role, "user", "assistant"}:
                    if name[:1] and name[0] in NEXT[last]:
                        cost, edits, turns = best(at + 1, name[0], 0)
                        cost += 5 * (fault == "truncated") + (name != role)
                        options.append((cost, ("K" if name == role else "R") + edits, ((name, text), *turns)))
        if inserted < 3:
            for name in ("user", "assistant"):
                if name[0] in NEXT[last]:
                    cost, edits, turns = best(at, name[0], inserted + 1)
                    options.append((cost + 5, "I" + edits, ((name, ""), *turns)))
        return min(options, default=(10**9, "", ()))

    return best(0, "", 0)


def _expected(rows: list[tuple]) -> tuple:
    """Gaps, fault counts, illegal neighbours and cheapest repair of (turn, role, text) rows."""
    rows = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    seen, found = set(), []
    for _, role, text in rows:
        solid = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else \
            "truncated" if solid[-1] not in ".!?" else ""
        seen.add((role, text))
        found.append((role, text, fault))
    turns = {t for t, _, _ in rows if t is not None}
    initials = [r[:1] for _, r, _ in rows]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *(sum(f == name for _, _, f in found) for name in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), *_cheapest(found))


@pytest.fixture(scope="module")
def chats():
    """Made-up conversations with every fault, odd roles, nulls, ties and repeated rows."""
    rng = random.Random(8)
    made = {None: [(0, "user", "No id."), (1, "assistant", "None.")]}
    for conv in range(120):
        rows = []
        for i in range(rng.randint(1, 9)):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None])
            text = rng.choice(["Fine.", "Fine.", "Cut off", "", " \t", None, f"Turn {i}!", f"Why {i}? \n", "Ünd…"])
            rows.append((rng.choice([i, i, i, None, i + 3]), role, text))
        made[conv] = rows + rng.choices(rows, k=rng.choice([0, 0, 1]))
    return made


@pytest.mark.parametrize("part_rows", [1000, 2])
def test_repairs_match_exhaustive_search(spark, chats, monkeypatch, part_rows):
    """Whether conversations are whole or cut into many parts."""
    monkeypatch.setattr(conversations, "PART_ROWS", part_rows)
    rows = [(conv, *row, "x") for conv, own in chats.items() for row in own]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string")
    parts = conversations.cut_conversations(table).cache()
    repairs = conversations.plan_repairs(parts).cache()
    turns: dict = {}
    for row in conversations.repair_conversations(parts, repairs).orderBy("part").collect():
        turns.setdefault(row.conv_id, []).extend((t.role, t.text) for t in row.turns)
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit,
                         tuple(turns[r.conv_id])) for r in repairs.collect()}
    assert found == {conv: _expected(own) for conv, own in chats.items()}


def test_empty_table(spark):
    table = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    parts = conversations.cut_conversations(table)
    repairs = conversations.plan_repairs(parts)
    assert repairs.count() == 0 and conversations.repair_conversations(parts, repairs).count() == 0
