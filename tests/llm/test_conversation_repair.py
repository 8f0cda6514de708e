"""Conversation repair against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import functools
import hashlib
import random

import pytest

from venuelens.llm import conversation_repair

FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
SCHEMA = "conv_id long, turn long, role string, text string, place string, at int"


def _cheapest(kinds: str) -> tuple[int, str]:
    """The least (cost, edits) over every way to repair the turns."""
    @functools.cache
    def rest(at: int, last: str, inserted: int) -> tuple[int, str]:
        found = [(0, "")] if at == len(kinds) and last in ("", "a") else []

        def add(letter: str, cost: int, then: tuple[int, str]) -> None:
            found.append((cost + then[0], letter + then[1]))

        if inserted < 3:
            for role in FOLLOWERS[last].replace("s", ""):
                add("I", 3, rest(at, role, inserted + 1))
        if at < len(kinds):
            role, fault = "sua?"[int(kinds[at], 16) // 4], int(kinds[at], 16) % 4
            add("D", 4, rest(at + 1, last, 0))
            if fault in (0, 3):
                for new in FOLLOWERS[last]:
                    if new == role:
                        add("K", fault, rest(at + 1, new, 0))
                    elif new != "s":
                        add("R", 3 + fault, rest(at + 1, new, 0))
        return min(found, default=(10**9, ""))

    return rest(0, "", 0)


@pytest.mark.parametrize("stretch", [3, 64])
def test_edits_equal_a_full_search(monkeypatch, stretch):
    monkeypatch.setattr(conversation_repair, "_STRETCH", stretch)
    rng = random.Random(2)
    for kinds in ("0123456789abcdef", "04488", "48b7"):
        for _ in range(1200):
            turns = "".join(rng.choice(kinds) for _ in range(rng.randrange(14)))
            assert conversation_repair._search(turns) == _cheapest(turns), turns


def _repair(spark, rows):
    repaired = conversation_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))
    turns = repaired.turns.orderBy("place").collect()
    return ({r["conv_id"]: tuple(r)[1:] for r in repaired.conversations.collect()},
            {conv: [(t["role"], t["text"]) for t in turns if t["conv_id"] == conv] for conv in {t["conv_id"] for t in turns}})


def test_faults_edits_and_repaired_turns(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
            (2, 0, "user", "What is it?"), (2, 1, "user", "A stone."), (2, 5, "user", "Thanks!"),
            (3, 0, "user", "Same."), (3, 0, "user", "Same."), (3, 1, "assistant", "It was cut"), (3, 2, "user", " \t"),
            (None, None, None, None), (None, 4, "assistant", "Alone.")]
    found, turns = _repair(spark, [(*row, "clash", 1) for row in rows])
    # gaps, blank, duplicate, truncated, illegal, cost, edits
    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert found[2] == (3, 0, 0, 0, 2, *_cheapest("444"))
    assert found[3] == (0, 1, 1, 1, 1, 11, "KDKD")
    assert found[None] == (0, 1, 0, 0, 1, *_cheapest("d8"))
    assert turns[1] == [("system", "Be brief."), ("user", "Hello?"), ("assistant", "Hi.")]
    assert turns[3] == [("user", "Same."), ("assistant", "It was cut")]


def test_long_conversation_spans_blocks(spark):
    turns = [(7, k, "user" if k % 2 == 0 else "assistant", f"Line {k}.", None, None) for k in range(1500)]
    found, repaired = _repair(spark, [t for t in turns if t[1] != 701])
    assert found[7][0] == 1 and found[7][5] == 3 and found[7][6].count("I") == 1
    assert len(repaired[7]) == 1500 and [role for role, _ in repaired[7]] == [t[2] for t in turns]


def test_empty_table(spark):
    repaired = conversation_repair.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repaired.conversations.count() == repaired.turns.count() == 0


def test_hash_of_lines_in_order(spark):
    rows = [(1, k, f"line {k}") for k in range(50)] + [(2, 0, None), (2, 1, "é"), (None, 0, "x")]
    lines = spark.createDataFrame(rows, "conv long, place int, line string").repartition(5)
    found = dict(map(tuple, conversation_repair.hash_lines(lines, "conv", "place", "line").collect()))
    text = {1: "\n".join(f"line {k}" for k in range(50)), 2: "\né", None: "x"}
    assert found == {conv: hashlib.sha256(t.encode()).hexdigest() for conv, t in text.items()}
