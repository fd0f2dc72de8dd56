"""Conversation repair: the cheapest edits that make the roles of a conversation alternate.

A sound conversation is empty, or an optional system turn and then user and assistant turns in
pairs.  Every turn is kept, given another role or deleted, and turns without text may be inserted.
The edits are found by iterative-deepening A*: a depth-first search that tries the edits in ASCII
order and gives up beyond a cost bound, which then rises to the least cost that could still do.  A
table keeps, for every row and role state, the least cost that failed searches have left possible
from there, so no failure is explored twice.  The first accepted path costs least and comes first in
ASCII order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
# States: nothing written yet, after the system turn, after a user turn, after an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = [USER, USER, ASSISTANT, USER]
ROLES = {USER: "user", ASSISTANT: "assistant"}
# What it costs to end in each state: an open pair is completed by inserted turns.
END_COSTS = [0, 2 * INSERT_COST, INSERT_COST, 0]
# Rows searched at a time.  The search goes through stretches from the last to the first, so its
# time grows with the length of a conversation and its depth does not.
STRETCH = 64

WHITE = " \t\n\v\f\r"
COLUMNS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, turns array<struct<role:string,text:string>>")
_SCHEMA = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in
                     ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()),
                     ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def cheapest_edits(rows: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair, the ASCII-least one of several.

    ``rows`` has one character a turn: ``x`` for one that has to go, else the initial of its role,
    in upper case if its text is truncated.
    """
    least = [[0] * 4 for _ in rows] + [END_COSTS]

    def edits(i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """Edits in ASCII order, each with its cost and where it leads."""
        row, after = rows[i], NEXT[state]
        yield DELETE, DELETE_COST, i + 1, state
        yield INSERT, INSERT_COST, i, after
        if row != "x":
            extra = TRUNCATED_COST if row.isupper() else 0
            initial = row.lower()
            if state == EMPTY and initial == "s":
                yield KEEP, extra, i + 1, SYSTEM
            if initial == ROLES[after][0]:
                yield KEEP, extra, i + 1, after
            else:
                yield REROLE, REROLE_COST + extra, i + 1, after

    def search(i: int, state: int, left: int, stop: int) -> tuple[str, int] | None:
        """The first edits that lead to row ``stop`` for ``left`` at most, the rest included."""
        if i == stop:
            return "", state
        best = None
        for edit, cost, j, after in edits(i, state):
            need = cost + least[j][after]
            if need <= left:
                found = search(j, after, left - cost, stop)
                if found:
                    return edit + found[0], found[1]
                need = cost + least[j][after]
            best = need if best is None else min(best, need)
        least[i][state] = best
        return None

    stretches = [(a, min(a + STRETCH, len(rows))) for a in range(0, len(rows), STRETCH)]
    for a, b in reversed(stretches):
        for i in range(b - 1, a - 1, -1):
            sure = DELETE_COST if rows[i] == "x" else TRUNCATED_COST if rows[i].isupper() else 0
            least[i] = [sure + min(least[i + 1])] * 4
        for state in range(4) if a else [EMPTY]:
            while not search(a, state, least[a][state], b):
                pass
    audit, state = [], EMPTY
    for a, b in stretches:
        part, state = search(a, state, least[a][state], b)
        audit.append(part)
    audit.append(INSERT * (END_COSTS[state] // INSERT_COST))
    return least[0][EMPTY], "".join(audit)


def repaired(turns: list[tuple[str, str]], audit: str) -> list[dict]:
    """The turns after the edits."""
    out, i, state = [], 0, EMPTY
    for edit in audit:
        if edit == INSERT:
            state = NEXT[state]
            out.append({"role": ROLES[state], "text": ""})
            continue
        role, text = turns[i]
        i += 1
        if edit == KEEP and state == EMPTY and role[:1] == "s":
            state = SYSTEM
        elif edit != DELETE:
            state = NEXT[state]
            role = role if edit == KEEP else ROLES[state]
        if edit != DELETE:
            out.append({"role": role, "text": text})
    return out


def repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    """Faults, cheapest edits and repaired turns of one conversation, given in order."""
    seen, rows = set(), []
    counts = {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in turns:
        said = text.rstrip(WHITE)
        fault = ("blank" if not said else "duplicate" if (role, text) in seen
                 else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
        initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
        rows.append("x" if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
        if fault:
            counts[fault] += 1
    cost, audit = cheapest_edits("".join(rows))
    known = {n for n in numbers if n is not None}
    return {"gaps": max(known) - min(known) + 1 - len(known) if known else 0, **counts,
            "illegal": sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
            "cost": cost, "audit": audit, "turns": repaired(turns, audit)}


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
    done, size = [], 0
    for conv_id, own in groupby(rows, key=itemgetter(0)):
        own = list(own)
        done.append({"conv_id": conv_id, **repair([r[1] for r in own], [(r[2] or "", r[3] or "") for r in own])})
        size += len(own)
        if size >= 5_000:
            yield pa.RecordBatch.from_pylist(done, _SCHEMA)
            done, size = [], 0
    if done:
        yield pa.RecordBatch.from_pylist(done, _SCHEMA)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and the repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns are
    ordered by turn (null first), then role and text.  Null roles and texts count as empty, rows
    without a ``conv_id`` as one conversation.  ``blank``, ``duplicate`` and ``truncated`` count the
    turns by their first fault, ``gaps`` the missing turn numbers, ``illegal`` the neighbours whose
    roles may not follow each other.  ``audit`` has one letter an edit.  An empty table gives no rows.

    Rows are sorted and read as a stream, so a task holds one conversation at a time.
    """
    return (turns.select("conv_id", turns["turn"].cast("long").alias("turn"), "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_repair, COLUMNS))
