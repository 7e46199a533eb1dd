"""Conversation repair against trying all edits. The chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from deskpulse.llm.conversations import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
NAMES = {"s": "system", "u": "user", "a": "assistant"}


def by_trying_all(rows: list[tuple[str, str]]) -> tuple[int, str, str]:
    """(cost, audit, repaired text) over every way to edit the rows, two insertions at a time."""
    ways = [(0, "", [])]
    seen = set()
    for place, (role, text) in enumerate([*rows, ("", "")]):
        ways = [(cost + 5 * n, audit + "I" * n, out + list(zip(added, [""] * n)))
                for cost, audit, out in ways for n in range(3)
                for added in itertools.product(("user", "assistant"), repeat=n)]
        if place < len(rows):
            ink = re.sub(r"[\x20\x09-\x0D]", "", text)
            cut = 5 * (ink[-1:] not in (".", "!", "?"))
            bad = not ink or (role, text) in seen
            seen.add((role, text))
            ways = [way for cost, audit, out in ways for way in [(cost + 2, audit + "D", out)] + (
                [] if bad else [(cost + cut, audit + "K", [*out, (role, text)])] + [
                    (cost + cut + 1, audit + "R", [*out, (new, text)])
                    for new in ("user", "assistant")])]
        # Later edits only tell whether this beginning can become a sound conversation.
        ways = [w for w in ways if re.fullmatch("(s?(ua)*u?)?", "".join(r[:1] or "-" for r, _ in w[2]))]
    sound = [w for w in ways if re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in w[2]))]
    cost, audit, out = min(sound, key=lambda way: way[:2])
    return cost, audit, "\n".join(f"{role}:{text}" for role, text in out)


def test_equals_trying_all_edits(spark):
    draw = random.Random(3)
    texts = ["Yes.", "No!", "Why", " ", "", "Fine. \n", "So?", "and", "x.y"]
    conversations = {i: [(draw.choice(["user", "assistant", "system", "user", "assistant", "tool"]),
                          draw.choice(texts) + (f"{i}." if draw.random() < .6 else ""))
                         for _ in range(draw.randint(1, 4))] for i in range(300)}
    rows = [(i, n, *row, "x") for i, turns in conversations.items() for n, row in enumerate(turns)]
    draw.shuffle(rows)
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got.keys() == conversations.keys()
    for i, turns in conversations.items():
        cost, audit, text = by_trying_all(turns)
        assert (got[i].cost, got[i].audit, got[i].repaired_sha256) == (
            cost, audit, hashlib.sha256(text.encode()).hexdigest()), turns


@pytest.mark.parametrize("audit", ["D", "RR", "D" + "K" * 998, "D" + "K" * 998 + "D"])
def test_conversations_that_begin_with_an_answer(spark, audit):
    rows = [(7, n, "user" if n % 2 else "assistant", f"{n} é.", "") for n in range(len(audit))]
    got = repair_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert (got.audit, got.gaps) == (audit, 0)


def test_faults_nulls_and_missing_conversations(spark):
    rows = [(1, None, "user", "Hi.", ""), (1, 3, "user", "Hi.", ""), (1, 3, "user", "Hi.", ""),
            (1, 6, None, "Well?", ""), (1, 9, "assistant", None, ""), (1, 10, "assistant", "So", ""),
            (None, None, "system", "Be kind.", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    expected = spark.createDataFrame([(1,), (2,), (None,), (2,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_conversations(turns, expected).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    kept = hashlib.sha256("user:Hi.\nassistant:Well?".encode()).hexdigest()
    # Numbers 4, 5, 7 and 8 are missing; the last turn is cut off.
    assert got[1] == (4, 1, 2, 1, 5, 9, "KDDRDD", kept)
    assert got[2] == (0, 0, 0, 0, 0, 0, "", nothing)
    assert got[None] == (0, 0, 0, 0, 0, 2, "D", nothing)
    assert repair_conversations(turns.limit(0)).count() == 0
