"""Repairing the structure of conversations with the least editing.

A conversation is well formed if its roles read `(s?(ua)+)?`: perhaps a system
turn, then pairs of user and assistant.  Turns may be kept, given the other role
or deleted, and empty turns inserted.  Reading the roles takes an automaton of four
states, so the cheapest edits are a shortest path through turns times states.

The path is found by Hirschberg's division.  Going forwards from the start and
backwards from the end, two vectors of four costs meet in the middle; they tell in
which state the best path passes there, and each half is solved the same way.  No
table of all turns is kept: memory grows by some bytes a turn, whatever the texts.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5  # for leaving a cut-off turn in

ROLES = {"u": "user", "a": "assistant"}
# What may follow when nothing, a system, a user or an assistant turn was read last.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
# Insertions that complete a conversation which ends in each state.
CLOSING = ("", INSERT * 2, INSERT, "")

NEVER = float("inf")
# Texts of a conversation that are held in memory; longer ones wait in a local file.
HELD_BYTES = 16_000_000

WHITE_SPACE = " \t\n\v\f\r"

REPAIRED = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
            "cost long, audit string, repaired_sha256 string")


class Turn(NamedTuple):
    """What the edits of a turn depend on."""

    role: str        # initial
    must_go: bool
    truncated: bool


@cache
def steps(turn: Turn) -> tuple[tuple[tuple[float, str], ...], ...]:
    """From each state to each: the cheapest edits that take a turn in, and their cost.

    Insertions come before the turn's own edit, so no such piece of an audit is the
    beginning of another; comparing audits piece by piece compares the whole.
    """
    table = []
    for start in range(4):
        best = [(NEVER, "")] * 4
        state, before = start, ""
        for _ in range(3):
            spent = len(before) * COSTS[INSERT]
            ways = [(spent + COSTS[DELETE], before + DELETE, state)]
            if not turn.must_go:
                left_in = spent + TRUNCATED_COST * turn.truncated
                if turn.role in NEXT[state]:
                    ways.append((left_in + COSTS[KEEP], before + KEEP, NEXT[state][turn.role]))
                ways += [(left_in + COSTS[REROLE], before + REROLE, NEXT[state][role])
                         for role in ROLES if role in NEXT[state]]
            for cost, edits, end in ways:
                best[end] = min(best[end], (cost, edits))
            state = USER if "u" in NEXT[state] else ASSISTANT
            before += INSERT
        table.append(tuple(best))
    return tuple(table)


def forwards(turns: list[Turn], start: int) -> list[tuple[float, int]]:
    """For each state after `turns`: the least cost, and the place of its audit in ASCII order."""
    reached = [(0.0 if state == start else NEVER, state) for state in range(4)]
    for turn in turns:
        table = steps(turn)
        found = [min((cost + table[state][end][0], place, table[state][end][1])
                     for state, (cost, place) in enumerate(reached)) for end in range(4)]
        order = sorted(range(4), key=lambda end: found[end][1:])
        reached = [(found[end][0], order.index(end)) for end in range(4)]
    return reached


def backwards(turns: list[Turn], goal: list[float]) -> list[float]:
    """For each state before `turns`: the least cost of getting to the end."""
    for turn in reversed(turns):
        table = steps(turn)
        goal = [min(table[start][end][0] + goal[end] for end in range(4)) for start in range(4)]
    return goal


def cheapest_edits(turns: list[Turn], start: int, goal: list[float]) -> Iterator[tuple[int, str]]:
    """Per turn the state after it and its edits; of equally cheap audits the least in ASCII order.

    `goal` says what it costs to end in each state.
    """
    if len(turns) == 1:
        end = min(range(4), key=lambda end: (steps(turns[0])[start][end][0] + goal[end],
                                             steps(turns[0])[start][end][1]))
        yield end, steps(turns[0])[start][end][1]
        return
    middle = len(turns) // 2
    there, on = forwards(turns[:middle], start), backwards(turns[middle:], goal)
    crossing = min(range(4), key=lambda state: (there[state][0] + on[state], there[state][1]))
    yield from cheapest_edits(turns[:middle], start,
                              [0.0 if state == crossing else NEVER for state in range(4)])
    yield from cheapest_edits(turns[middle:], crossing, goal)


class Conversation:
    """Reads a conversation's turns in order, then tells their faults and the repair."""

    def __init__(self) -> None:
        self.turns: list[Turn] = []
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self._numbers: list[int] = []  # first, last, how many
        self._seen: set[bytes] = set()
        self._texts = tempfile.SpooledTemporaryFile(HELD_BYTES)

    def add(self, number: int | None, role: str, text: str) -> None:
        row = f"{role}\0{text}".encode()
        digest = hashlib.blake2b(row, digest_size=16).digest()
        ink = text.rstrip(WHITE_SPACE)
        blank = not ink
        duplicate = not blank and digest in self._seen
        truncated = not blank and not duplicate and ink[-1] not in ".!?"
        self._seen.add(digest)
        self.blank += blank
        self.duplicate += duplicate
        self.truncated += truncated
        if self.turns:
            self.illegal += self.turns[-1].role + role[:1] not in ("su", "ua", "au")
        self.turns.append(Turn(role[:1], blank or duplicate, truncated))
        self._texts.write(len(row).to_bytes(8) + row)
        if number is not None:
            first, last, count = self._numbers or (number, None, 0)
            self._numbers = [first, number, count + (number != last)]

    def _rows(self) -> Iterator[tuple[str, str]]:
        self._texts.seek(0)
        for _ in self.turns:
            role, text = self._texts.read(int.from_bytes(self._texts.read(8))).decode().split(
                "\0", 1)
            yield role, text

    def repaired(self) -> tuple[int, int, int, int, int, int, str, str]:
        """gaps, blank, duplicate, truncated, illegal, cost, audit and the repaired text's digest."""
        closing = [float(len(edits) * COSTS[INSERT]) for edits in CLOSING]
        edits = list(cheapest_edits(self.turns, START, closing)) if self.turns else []
        cost = sum(COSTS[edit] for _, audit in edits for edit in audit)
        digest, lines, state = hashlib.sha256(), 0, START

        def write(role: str, text: str) -> None:
            nonlocal lines
            digest.update((f"\n{role}:{text}" if lines else f"{role}:{text}").encode())
            lines += 1

        def insert(times: int) -> None:
            nonlocal state
            for _ in range(times):
                role = "u" if "u" in NEXT[state] else "a"
                write(ROLES[role], "")
                state = NEXT[state][role]

        for (end, audit), turn, (role, text) in zip(edits, self.turns, self._rows(), strict=True):
            insert(len(audit) - 1)
            if audit[-1] != DELETE:
                cost += TRUNCATED_COST * turn.truncated
                write(role if audit[-1] == KEEP else ROLES["u" if end == USER else "a"], text)
            state = end
        cost += int(closing[state])
        audit = "".join(audit for _, audit in edits) + CLOSING[state]
        insert(len(CLOSING[state]))
        self._texts.close()
        first, last, count = self._numbers or (0, -1, 0)
        return (last - first + 1 - count, self.blank, self.duplicate, self.truncated, self.illegal,
                cost, audit, digest.hexdigest())


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read sorted turns; a conversation is repaired when the next one begins."""
    names = [column.split()[0] for column in REPAIRED.split(", ")]
    current, conversation = None, None
    for batch in batches:
        done = []
        for conv_id, number, role, text in zip(*(batch[c].to_pylist() for c in (
                "conv_id", "turn", "role", "text")), strict=True):
            if conversation is None or conv_id != current:
                if conversation is not None:
                    done.append((current, *conversation.repaired()))
                current, conversation = conv_id, Conversation()
            conversation.add(number, role, text)
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done], _ARROW)
    if conversation is not None:
        yield pa.RecordBatch.from_pylist([dict(zip(names, (current, *conversation.repaired())))],
                                         _ARROW)


_ARROW = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in
                    map(str.split, REPAIRED.split(", "))])


def repair_conversations(turns: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """The faults of every conversation and the cheapest edits that repair it.

    `turns` has conv_id, turn, role and text; a null role or text is one space.
    Turns are read by number (null first), those of one number by role and text.
    A turn's first fault counts: blank, duplicate (role and text came before) or
    truncated (its last character other than white space ends no sentence).

    Returns conv_id, gaps (missing turn numbers), blank, duplicate, truncated,
    illegal (neighbours that may not follow each other), cost, audit (the edits'
    initials in order) and repaired_sha256 (of the repaired `role:text` lines).
    Rows with a null conv_id are one conversation.  Conversations in `expected`
    (conv_id) of which no turn is left are returned as well, as sound and empty.

    A conversation is read by one task, as its digest asks for, but not held there:
    long texts wait in a local file of the task.
    """
    blank = F.lit(" ")
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        F.coalesce("role", blank).alias("role"),
                        F.coalesce("text", blank).alias("text"))
    repaired = (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
                .mapInArrow(_repair, REPAIRED))
    if expected is None:
        return repaired
    names = repaired.columns[1:]
    empty = dict.fromkeys(names[:-2], F.lit(0)) | {
        "audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    every = expected.select(F.col("conv_id").cast("long").alias("expected_id")).distinct()
    return every.join(repaired, F.col("expected_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("expected_id").alias("conv_id"),
        *(F.coalesce(name, empty[name]).alias(name) for name in names))
