"""Repair of conversations: the cheapest edits that make their roles alternate.

A repaired conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant.  Blank and repeated turns are
deleted; other turns are kept, given the other role or deleted, and missing ones
are inserted empty.

What the rest of a conversation costs depends only on the role that came before,
so a turn maps one short vector of costs to another.  Less its smallest cost,
such a vector is one of a few.  Tables hold, for every vector and every block of
turns of fixed length, the vector before the block and the cost that it adds:
a conversation is priced block by block, from its end, by lookup.  The edits are
then read from its start, where each block is expanded from its end again, so
that of all cheapest edits those that come first in the alphabet are chosen.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedlog.llm.text import WHITESPACE

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: States are the role before: none, system, user, assistant.  The next user or assistant leads to:
TURN = (2, 2, 3, 2)
ROLES = ("", "", "user", "assistant")
#: State after keeping a turn of each role, by the state before.
KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}, "-": {}}
#: A turn as the tables see it: its role, whether it is truncated; or that it has to go.
TURNS = [(role, cut) for role in KEPT for cut in (0, TRUNCATED)] + [None]
GONE = len(TURNS) - 1
#: Turns of a block.
BLOCK = 4
#: Costs of ending after each state.
END = (0, 2 * INSERT, INSERT, 0)

SCHEMA = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role:string,text:string>>")


def _before(after: tuple[int, ...], turn: int) -> tuple[int, ...]:
    """The costs by state before a turn, from those after it."""
    costs = [DELETE + c for c in after]
    if turn != GONE:
        role, cut = TURNS[turn]
        for state in range(4):
            costs[state] = min(costs[state], REROLE + cut + after[TURN[state]])
            if state in KEPT[role]:
                costs[state] = min(costs[state], KEEP + cut + after[KEPT[role][state]])
    for _ in range(2):
        costs = [min(c, INSERT + costs[TURN[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


@cache
def tables() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All vectors, then the vector before and the cost added for each turn and for each block."""
    vectors, before, added = [END], [], []
    for vector in vectors:
        row = [_before(vector, turn) for turn in range(len(TURNS))]
        added.append([min(costs) for costs in row])
        row = [tuple(c - min(costs) for c in costs) for costs in row]
        vectors += [v for v in dict.fromkeys(row) if v not in vectors]
        before.append([vectors.index(v) for v in row])
    one, cost = np.array(before), np.array(added)
    blocks, sums = one, cost
    for _ in range(BLOCK - 1):
        sums = (sums[:, None, :] + cost[blocks].transpose(0, 2, 1)).reshape(len(vectors), -1)
        blocks = one[blocks].transpose(0, 2, 1).reshape(len(vectors), -1)
    return vectors, one, cost, blocks, sums


@lru_cache(1 << 16)
def _expand(turns: bytes, after: int, state: int) -> tuple[str, int]:
    """The edits of a block that starts in ``state``, and the state after it."""
    vectors, one, cost, _, _ = tables()
    inner = [after]
    for turn in reversed(turns):
        inner.append(int(one[inner[-1], turn]))
    edits = ""
    for turn, before, then in zip(turns, inner[:0:-1], inner[-2::-1], strict=True):
        now, later = vectors[before], vectors[then]
        add = int(cost[then, turn])
        while True:
            left = now[state] + add
            if DELETE + later[state] == left:
                edits += "D"
                break
            if INSERT + now[TURN[state]] == now[state]:
                edits, state = edits + "I", TURN[state]
                continue
            role, cut = TURNS[turn]
            kept = KEPT[role].get(state)
            if kept is not None and KEEP + cut + later[kept] == left:
                edits, state = edits + "K", kept
            else:
                edits, state = edits + "R", TURN[state]
            break
    return edits, state


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Cost and initials of the cheapest edits, the first in ASCII order among equals."""
    _, one, cost, blocks, sums = tables()
    rest = len(turns) % BLOCK
    numbers = np.frombuffer(turns, np.uint8)[rest:].reshape(-1, BLOCK) @ len(TURNS) ** np.arange(BLOCK)[::-1]
    vector, total, after = 0, 0, []
    for number in numbers[::-1].tolist():
        after.append(vector)
        total += int(sums[vector, number])
        vector = int(blocks[vector, number])
    after.append(vector)
    for turn in reversed(turns[:rest]):
        total += int(cost[vector, turn])
        vector = int(one[vector, turn])
    total += tables()[0][vector][0]
    edits, state = _expand(turns[:rest], after.pop(), 0)
    parts = [edits]
    for at in range(rest, len(turns), BLOCK):
        edits, state = _expand(turns[at:at + BLOCK], after.pop(), state)
        parts.append(edits)
    return total, "".join(parts) + "I" * (END[state] // INSERT)


def apply_edits(rows: list[tuple[str, str]], edits: str) -> list[dict[str, str]]:
    """The (role, text) rows after the edits."""
    out, left, state = [], iter(rows), 0
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        state = KEPT[role[:1]][state] if edit == "K" else TURN[state]
        out.append({"role": role if edit == "K" else ROLES[state], "text": text})
    return out


def _repair(turns: list[int | None], rows: list[tuple[str, str]]) -> tuple:
    """One conversation's values for ``SCHEMA``."""
    known = {t for t in turns if t is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    seen, codes, counts = set(), bytearray(), [0, 0, 0]
    for role, text in rows:
        end = text.rstrip(WHITESPACE)[-1:]
        fault = 0 if not end else 1 if (role, text) in seen else 2 if end not in ".!?" else None
        seen.add((role, text))
        if fault is not None:
            counts[fault] += 1
        initial = role[:1] if role[:1] in KEPT else "-"
        codes.append(GONE if fault in (0, 1) else TURNS.index((initial, TRUNCATED if fault == 2 else 0)))
    initials = [role[:1] for role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    cost, edits = cheapest_edits(bytes(codes))
    return gaps, *counts, illegal, cost, edits, apply_edits(rows, edits)


def repair(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> DataFrame:
    """Per conversation: its faults, the cost and initials of the edits, and the repaired turns.

    Turns count in order of their number, those without one first, and equal
    numbers in order of role and text.  A null role or text counts as a space.
    ``gaps`` are missing numbers between the first and the last.  Each turn has
    at most one fault: ``blank``, ``duplicate`` (same role and text as an earlier
    turn) or ``truncated`` (no full stop, exclamation or question mark at its
    end).  ``illegal`` counts neighbours whose roles do not follow each other.
    Edits are Keep, Rerole, Delete and Insert.

    Turns stream through a task in sorted order, which holds one conversation at
    a time, as its result is one row.
    """
    space = lambda c: F.coalesce(F.col(c), F.lit(" "))
    rows = turns.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"), space(role).alias("role"),
                        space(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        current, numbers, said = None, [], []

        def ready() -> pa.RecordBatch:
            names = ["key", *(part.split()[0] for part in SCHEMA.split(", "))]
            types = [key_type, *[pa.int64()] * 6, pa.string(),
                     pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            key_type = batch.column(0).type
            for key, number, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if said and key != current:
                    out.append((current, *_repair(numbers, said)))
                    numbers, said = [], []
                    if len(out) == 500:
                        yield ready()
                current = key
                numbers.append(number)
                said.append((role, text))
        if said:
            out.append((current, *_repair(numbers, said)))
            yield ready()

    return (rows.repartition("key").sortWithinPartitions("key", "turn", "role", "text")
            .mapInArrow(run, f"key {kind}, {SCHEMA}").withColumnRenamed("key", key))
