"""Repair of conversations whose turns were lost, repeated, cut off or given the wrong role.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in alternation. Edits lead there: Keep a row, Rerole it, Delete
it, or Insert an empty turn. A repair is a derivation: from "the first i rows
are repaired and the grammar is in state q", an edit deduces the next such item
at a cost. Items wait on an agenda and are taken lightest first, by cost, rows
used and edits so far. None of these can shrink in a deduction, so an item is
final when it is taken, and the search ends once the goals are.

Rows are sorted over all partitions and cut into parts of bounded length, also
where one conversation holds most rows. Each part gets the lightest derivation
between any two states of the grammar. Neighbouring parts deduce the same for
both together, pair by pair up a tree, until one span covers the conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: The most rows and characters of a part; a longer row is a part of its own.
PART_ROWS, PART_CHARS = 1_000, 4_000_000
#: What each edit costs, and what a row that breaks off costs unless it is deleted.
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED_COST = 5
#: By state, the role initials that may follow and the state each leads to.
GRAMMAR = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
#: States in which a conversation may end.
ENDS = (0, 3)
LEGAL_PAIRS = ("su", "ua", "au")

_SOLID = re.compile(r"[^\x20\x09-\x0D]")
_WHOLE = re.compile(r"[.!?][\x20\x09-\x0D]*\Z")
_FAULTS = ("blank", "duplicate", "truncated")

#: From a start to an end state: the least cost, and the edits that it takes.
Derivations = dict[tuple[int, int], tuple[int, str]]


def _deduce(rows: str, at: int, state: int) -> Iterator[tuple[int, int, int, str]]:
    """What one edit makes of an item: rows used, state, added cost, edit."""
    after = GRAMMAR[state]
    given = after["a" if "a" in after else "u"]  # where a turn of the fitting role leads
    yield at, given, COSTS["I"], "I"
    if at == len(rows):
        return
    yield at + 1, state, COSTS["D"], "D"
    row = rows[at]
    if row != "-":
        broken = TRUNCATED_COST * row.isupper()
        yield at + 1, given, COSTS["R"] + broken, "R"
        if row.lower() in after:
            yield at + 1, after[row.lower()], COSTS["K"] + broken, "K"


@lru_cache(maxsize=100_000)
def part_derivations(rows: str) -> Derivations:
    """The lightest edits of a part between all pairs of states that it can link.

    One character per row: its role initial, in upper case if the text breaks
    off; ``x`` for other roles; ``-`` if the row has to go. Of equally cheap
    edits, the first in ASCII order.
    """
    found: Derivations = {}
    for start in GRAMMAR:
        ends = {start, 2, 3} | ({1} if start == 0 and "s" in rows.lower() else set())
        goals, final = {(len(rows), end) for end in ends}, set()
        agenda = [(0, 0, "", start)]
        while goals:
            cost, used, edits, state = heappop(agenda)
            if (used, state) in final:
                continue
            final.add((used, state))
            if (used, state) in goals:
                goals.remove((used, state))
                found[start, state] = (cost, edits)
            for more, other, added, edit in _deduce(rows, used, state):
                if (more, other) not in final:
                    heappush(agenda, (cost + added, more, edits + edit, other))
    return found


def join_derivations(one: Derivations, other: Derivations) -> Derivations:
    """The lightest edits of two neighbouring spans together."""
    found: dict[tuple[int, int], tuple[int, str, str]] = {}
    for (start, middle), (cost, edits) in one.items():
        for (own, end), (added, more) in other.items():
            if own == middle:
                held = found.get((start, end))
                if (held is None or cost + added < held[0]
                        or cost + added == held[0] and edits + more < held[1] + held[2]):
                    found[start, end] = (cost + added, edits, more)
    return {ends: (cost, edits + more) for ends, (cost, edits, more) in found.items()}


def _map_rows(rows: DataFrame, make, fields: str) -> DataFrame:
    """New rows, as dicts, from each batch's rows, as dicts; conv_id keeps its type."""
    schema = T.StructType([T.StructField("conv_id", rows.schema["conv_id"].dataType),
                           *T.StructType.fromDDL(fields).fields])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        held, size = [], 0
        for row in make(row for batch in batches for row in batch.to_pylist()):
            held.append(row)
            size += 1 + row.pop("size", 0)
            if size > PART_CHARS or len(held) == PART_ROWS:
                yield pa.RecordBatch.from_pylist(held, arrow)
                held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, arrow)

    return rows.mapInArrow(run, schema)


def cut_conversations(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, role, text) in order, as parts of bounded length.

    Parts follow each other by number. Rows are ordered by turn, nulls first,
    then by role and text; a null role or text counts as one space. Copies of
    one row may lie in several parts. Other columns are left out.
    """

    def cut(rows: Iterator[dict]) -> Iterator[dict]:
        first = TaskContext.get().partitionId() << 32
        held, size, made = [], 0, 0
        for _, own in groupby(rows, key=lambda row: row["conv_id"]):
            for row in own:
                if held and (len(held) == PART_ROWS or size + len(row["text"]) > PART_CHARS):
                    yield part(held, first + made, size)
                    held, size, made = [], 0, made + 1
                held.append(row)
                size += len(row["text"])
            yield part(held, first + made, size)
            held, size, made = [], 0, made + 1

    def part(rows: list[dict], number: int, size: int) -> dict:
        prints = [hashlib.blake2b(f"{len(r['role'])}:{r['role']}{r['text']}".encode(), digest_size=16).digest()
                  for r in rows]
        return {"conv_id": rows[0]["conv_id"], "part": number, "prints": prints, "size": size,
                **{name + "s": [r[name] for r in rows] for name in ("turn", "role", "text")}}

    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")),
                        F.monotonically_increasing_id().alias("row"))
    # The row number lets copies of one row lie in several ranges.
    order = ["conv_id", "turn", "role", "text", "row"]
    return _map_rows(rows.repartitionByRange(*order).sortWithinPartitions(*order), cut,
                     "part long, turns array<long>, roles array<string>, texts array<string>, prints array<binary>")


def _seen_before(parts: DataFrame) -> DataFrame:
    """By part, the prints of rows that an earlier part of the conversation has too."""
    prints = parts.select("conv_id", "part", F.explode("prints").alias("print"))
    first = (prints.groupBy(F.col("conv_id").alias("own"), F.col("print").alias("known"))
             .agg(F.min("part").alias("first"), F.max("part").alias("last")).where("last > first"))
    again = prints.join(first, F.col("conv_id").eqNullSafe(F.col("own")) & (F.col("print") == F.col("known"))
                        & (F.col("part") > F.col("first")))
    return again.groupBy("part").agg(F.collect_set("print").alias("seen"))


def _summary(part: dict) -> dict:
    """Faults, turn numbers and derivations of one part."""
    seen, faults, rows = set(part["seen"] or ()), dict.fromkeys(_FAULTS, 0), []
    for role, text, mark in zip(part["roles"], part["texts"], part["prints"]):
        fault = ("blank" if not _SOLID.search(text) else "duplicate" if mark in seen
                 else None if _WHOLE.search(text) else "truncated")
        seen.add(mark)
        initial = role[0] if role[:1] in ("s", "u", "a") else "x"
        rows.append("-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
        if fault:
            faults[fault] += 1
    initials = [role[:1] for role in part["roles"]]
    known = [turn for turn in part["turns"] if turn is not None]
    return {"conv_id": part["conv_id"], "part": part["part"], "n_rows": len(rows), **faults,
            "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:])),
            "first": initials[0], "last": initials[-1],
            "low": min(known, default=None), "high": max(known, default=None), "n_turns": len(set(known)),
            "derivations": [{"start": start, "end": end, "cost": cost, "edits": edits}
                            for (start, end), (cost, edits) in part_derivations("".join(rows)).items()]}


def _report(conv_id, parts: list[dict]) -> dict:
    """Faults and lightest repair of a conversation, from the summaries of its parts."""
    parts = sorted(parts, key=lambda part: part["part"])
    spans = [{(d["start"], d["end"]): (d["cost"], d["edits"]) for d in part["derivations"]} for part in parts]
    while len(spans) > 1:
        joined = [join_derivations(*pair) for pair in zip(spans[::2], spans[1::2])]
        spans = joined + spans[len(joined) * 2:]
    cost, audit = min(spans[0][0, end] for end in ENDS)
    # Each part's share of the edits ends with its last row; insertions at the end go to the last part.
    used = [i for i, edit in enumerate(audit, 1) if edit != "I"]
    ends = [used[n - 1] for n in accumulate(part["n_rows"] for part in parts)]
    ends[-1] = len(audit)
    steps, at, turns = [], 0, 0
    for part, end in zip(parts, ends):
        steps.append({"part": part["part"], "turns_before": turns, "edits": audit[at:end]})
        turns += end - at - audit.count("D", at, end)
        at = end
    dated = [part for part in parts if part["n_turns"]]
    distinct = sum(p["n_turns"] for p in dated) - sum(a["high"] == b["low"] for a, b in zip(dated, dated[1:]))
    return {"conv_id": conv_id, "gaps": dated[-1]["high"] - dated[0]["low"] + 1 - distinct if dated else 0,
            **{name: sum(part[name] for part in parts) for name in _FAULTS},
            "illegal": sum(part["illegal"] for part in parts)
            + sum(a["last"] + b["first"] not in LEGAL_PAIRS for a, b in zip(parts, parts[1:])),
            "cost": cost, "audit": audit, "n_turns": turns, "steps": steps, "size": 2 * len(audit)}


def plan_repairs(parts: DataFrame) -> DataFrame:
    """Faults and lightest repair of every conversation, given its parts.

    Counts blank rows, duplicates (role and text seen earlier) and truncated
    ones (not ending in ``.``, ``!`` or ``?``), each row by its first fault;
    ``illegal``, the neighbours whose roles can't follow each other; and
    ``gaps``, the numbers missing among those of its turns. ``audit`` has the
    initials of the cheapest edits, of equally cheap ones the first in ASCII
    order; ``steps`` has them by part. Rows whose conv_id is null are one
    conversation.
    """
    seen = _seen_before(parts).withColumnRenamed("part", "own")
    summaries = _map_rows(
        parts.join(seen, F.col("part") == F.col("own"), "left").drop("own"), lambda rows: map(_summary, rows),
        "part long, n_rows long, blank long, duplicate long, truncated long, illegal long, first string, "
        "last string, low long, high long, n_turns long, "
        "derivations array<struct<start: int, end: int, cost: long, edits: string>>")
    own = summaries.groupBy("conv_id").agg(
        F.collect_list(F.struct(*(c for c in summaries.columns if c != "conv_id"))).alias("parts"))
    return _map_rows(
        own, lambda rows: (_report(row["conv_id"], row["parts"]) for row in rows),
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "n_turns long, steps array<struct<part: long, turns_before: long, edits: string>>")


def _repaired(part: dict) -> dict:
    """The turns that a part's edits leave."""
    turns, rows, number = [], zip(part["roles"], part["texts"]), part["turns_before"]
    for edit in part["edits"]:
        role, text = next(rows) if edit != "I" else ("", "")
        if edit == "D":
            continue
        if edit != "K":
            # An odd number of turns means that a system turn comes first.
            role = "user" if number % 2 == part["n_turns"] % 2 else "assistant"
        turns.append({"role": role, "text": text})
        number += 1
    return {"conv_id": part["conv_id"], "part": part["part"], "turns": turns,
            "size": sum(len(turn["text"]) for turn in turns)}


def repair_conversations(parts: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired ``turns`` (role and text) of each part, in the order of the parts."""
    steps = repairs.select("n_turns", F.inline("steps")).withColumnRenamed("part", "own")
    rows = parts.select("conv_id", "part", "roles", "texts").join(steps, F.col("part") == F.col("own"))
    return _map_rows(rows.drop("own"), lambda rows: map(_repaired, rows),
                     "part long, turns array<struct<role: string, text: string>>")
