"""Repaired conversations against a search over all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import random

import pytest

from wavekit.llm.conversations import SPACES, crossing_costs, edits_of, repair_report, repaired_turns

COLUMNS = "conv_id long, turn long, role string, text string, number int, plan string"
AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def searched(rows: list[tuple]) -> tuple:
    """(faults, cost, audit, digest) from the lowest (cost, audit) over all edits."""
    seen, faults = set(), []
    for _, role, text in rows:
        said = text.rstrip(SPACES)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "none" if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    best: dict[tuple, tuple] = {}
    for i in range(len(rows), -1, -1):
        for inserted in range(3, -1, -1):
            for state, role_next in AFTER.items():
                ways = []
                if i == len(rows):
                    ways += [(0, "", "")] if state in ("", "a") else []
                else:
                    _, role, text = rows[i]
                    ways.append((2, "D", state, ""))
                    if faults[i] in ("none", "truncated"):
                        extra = 5 * (faults[i] == "truncated")
                        if role[:1] == role_next or state == "" and role[:1] == "s":
                            ways.append((extra, "K", role[:1], f"{role}:{text}\n"))
                        ways.append((extra + 1, "R", role_next, f"{NAMES[role_next]}:{text}\n"))
                    ways = [(cost + best[i + 1, 0, to][0], edit + best[i + 1, 0, to][1], line + best[i + 1, 0, to][2]) for cost, edit, to, line in ways]
                if inserted < 3:
                    cost, audit, lines = best[i, inserted + 1, role_next]
                    ways.append((cost + 5, "I" + audit, f"{NAMES[role_next]}:\n" + lines))
                best[i, inserted, state] = min(ways) if ways else (10**9, "", "")
    cost, audit, lines = best[0, 0, ""]
    return *(faults.count(f) for f in ("blank", "duplicate", "truncated")), cost, audit, hashlib.sha256(lines[:-1].encode()).hexdigest()


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple]]:
    rnd = random.Random(3)
    texts = ["Yes.", "No!", "and then", "", " \n", "Why?", "It is so.", "Good. ", "x"]
    return {c: [(t, rnd.choice(["system", "user", "user", "assistant", "assistant", "tool"]), rnd.choice(texts) + str(t % 3) * (t % 4 == 0)) for t in range(rnd.randint(1, 12))] for c in range(150)}


@pytest.mark.parametrize("piece_turns", [65536, 3])
def test_repairs_are_the_cheapest_and_first_in_order(spark, conversations, piece_turns):
    rows = [(c, *turn, 1, "x") for c, turns in conversations.items() for turn in turns]
    random.Random(1).shuffle(rows)
    found = repair_report(spark.createDataFrame(rows, COLUMNS), "conv_id", "turn", "role", "text", piece_turns).collect()
    assert {r.conv_id: (r.blank, r.duplicate, r.truncated, r.cost, r.audit, r.repaired_sha256) for r in found} == {c: searched(turns) for c, turns in conversations.items()}


def test_odd_turns(spark):
    rows = [(1, None, "user", "Hello."), (1, 4, None, None), (1, 7, "assistant", "Hi."), (1, 7, "assistant", "Hi."), (None, 1, "user", "a. " * 100_000)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], COLUMNS)
    found = {r.conv_id: r for r in repair_report(table, "conv_id", "turn", "role", "text").collect()}
    assert (found[1].gaps, found[1].blank, found[1].duplicate, found[1].illegal, found[1].audit) == (2, 1, 1, 3, "KDKD")
    assert (found[None].gaps, found[None].cost, found[None].audit) == (0, 2, "D")
    repaired = repaired_turns(table, "conv_id", "turn", "role", "text").where("conv = 1").collect()
    assert [(r.turn, r.edit, r.new_role) for r in repaired] == [(None, "K", "user"), (4, "D", None), (7, "K", "assistant"), (7, "D", None)]
    assert repair_report(spark.createDataFrame([], COLUMNS), "conv_id", "turn", "role", "text").count() == 0


def test_a_long_conversation_of_equal_turns_is_solved_in_pieces(spark):
    table = spark.range(5000).selectExpr("7L AS conv_id", "id % 2 AS turn", "'user' AS role", "'Same.' AS text")
    found = repair_report(table, "conv_id", "turn", "role", "text", 100).first()
    assert (found.duplicate, found.cost, found.audit) == (4999, 10000, "D" * 5000)


def test_costs_across_a_piece_equal_those_of_its_edits():
    rnd = random.Random(5)
    for size in (1, 2, 7, 40):
        codes = bytes(rnd.choices(range(16), k=size))
        costs = crossing_costs(codes)
        for end in range(4):
            after = tuple(0.0 if state == end else 100.0 for state in range(4))
            for state in range(4):
                if costs[4 * end + state] < 50:
                    assert edits_of(codes, after, state)[1] == end
