"""Repair the structure of conversations with the fewest and cheapest edits.

A sound conversation is an optional system turn and then user and assistant in
turn, ending with the assistant. Which edits are cheapest depends on all later
turns, so costs are worked out backwards: for each turn, what the rest costs from
every state. A conversation is cut into pieces. Only the cost vectors between
pieces are kept, and within a piece only every so-many-th one, about the square
root of its turns. Walking forward, each block's vectors are worked out again to
choose the edits. Pieces are solved apart, so a conversation of any length is
shared out over many tasks.
"""

from __future__ import annotations

import functools
import hashlib
from collections import deque
from collections.abc import Iterator
from math import inf, isqrt

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavekit.llm.lineage import saved

PIECE_TURNS = 1 << 16

# States: what the repaired conversation so far ends with.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
KEPT_TRUNCATED = 5
AT_END = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)  # cost of the missing turns behind the last one, by state

# A turn's code is its role's initial (s, u, a, other) times 4 plus its fault.
FAULTS = ["none", "blank", "duplicate", "truncated"]
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
SPACES = " \t\n\x0b\x0c\r"

Costs = tuple[float, ...]


def choices(code: int, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) of the edits that use up a turn."""
    initial, fault = divmod(code, 4)
    yield DELETE, COSTS[DELETE], state
    if fault in (BLANK, DUPLICATE):
        return
    extra = KEPT_TRUNCATED if fault == TRUNCATED else 0
    if initial == 0 and state == START:
        yield KEEP, extra, SYSTEM
    elif initial + 1 == NEXT[state]:
        yield KEEP, extra, NEXT[state]
    yield REROLE, COSTS[REROLE] + extra, NEXT[state]


@functools.cache
def before(code: int, after: Costs) -> Costs:
    """Costs from each state on, in front of a turn, given those behind it."""
    costs = [min(cost + after[to] for _, cost, to in choices(code, state)) for state in range(4)]
    for _ in range(2):  # two inserted turns reach every state that inserting can reach
        costs = [min(c, COSTS[INSERT] + costs[NEXT[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


@functools.cache
def level(costs: Costs) -> Costs:
    """The same costs with the lowest at 0: choices depend on differences only, and few of these occur."""
    return tuple(c - min(costs) for c in costs)


@functools.cache
def tight(code: int, after: Costs, state: int) -> tuple[str, int]:
    """The ASCII-least edits of lowest total cost up to and with this turn, and the state they lead to."""
    costs, edits = before(code, after), ""
    while True:
        ways = [(edit, to) for edit, cost, to in choices(code, state) if cost + after[to] == costs[state]]
        if COSTS[INSERT] + costs[NEXT[state]] == costs[state]:
            ways.append((INSERT, NEXT[state]))
        edit, state = min(ways)
        edits += edit
        if edit != INSERT:
            return edits, state


def crossing_costs(codes: bytes) -> list[float]:
    """Lowest cost from each state in front of a piece to each state behind it, behind first."""
    out: list[float] = []
    for end in range(4):
        costs: Costs = tuple(0 if state == end else inf for state in range(4))
        total = 0
        for code in reversed(codes):
            costs = before(code, costs)
            total += min(costs)
            costs = level(costs)
        out += [c + total for c in costs]
    return out


def edits_of(codes: bytes, after: Costs, state: int) -> tuple[str, int]:
    """Edits of a piece, given the costs behind it and the state in front of it, and the state behind it."""
    block = isqrt(len(codes)) + 1
    after = level(after)
    checkpoints = []
    for at in range(len(codes) - 1, -1, -1):
        if at % block == block - 1 or at == len(codes) - 1:
            checkpoints.append(after)
        after = level(before(codes[at], after))
    edits = []
    for begin in range(0, len(codes), block):
        part = codes[begin : begin + block]
        behind = [checkpoints.pop()]
        for code in reversed(part[1:]):
            behind.append(level(before(code, behind[-1])))
        for code in part:
            edit, state = tight(code, behind.pop(), state)
            edits.append(edit)
    return "".join(edits), state


PIECE_COLUMNS = "conv {key}, number long, known boolean, turn long, role string, digest binary, codes binary"


def in_pieces(piece_turns: int):
    """Codes of sorted turns, in pieces that each belong to one conversation and know their first turn."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        head, codes = None, bytearray()

        def piece() -> dict:
            nonlocal number, codes
            number += 1
            row = dict(zip(("conv", "known", "turn", "role", "digest"), head)) | {"number": number, "codes": bytes(codes)}
            codes = bytearray()
            return row

        schema = None
        for batch in batches:
            schema = pa.schema([batch.schema.field("conv"), ("number", pa.int64()), *map(batch.schema.field, ("known", "turn", "role", "digest")), ("codes", pa.binary())])
            done = []
            for *place, code, copies in zip(*(batch[c].to_pylist() for c in ("conv", "known", "turn", "role", "digest", "code", "copies"))):
                if codes and head[0] != place[0]:
                    done.append(piece())
                again = code if code % 4 == BLANK else code // 4 * 4 + DUPLICATE
                while copies:
                    if not codes:
                        head = place
                    taken = min(copies, piece_turns - len(codes))
                    codes += bytes([code]) + bytes([again]) * (taken - 1)
                    code, copies = again, copies - taken
                    if len(codes) == piece_turns:
                        done.append(piece())
            yield pa.RecordBatch.from_pylist(done, schema)
        if codes:
            yield pa.RecordBatch.from_pylist([piece()], schema)

    return cut


def crossed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        costs = [crossing_costs(codes) for codes in batch["codes"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["conv"], batch["number"], pa.array(costs, pa.list_(pa.float64()))], ["conv", "number", "costs"])


def between_pieces(pieces: pa.Table) -> pa.Table:
    """The costs behind each piece of one conversation, from the last piece backwards."""
    pieces = pieces.sort_by([("number", "descending")])
    after, found = list(AT_END), []
    for costs in pieces["costs"].to_pylist():
        found.append(after)
        after = [min(costs[4 * end + state] + found[-1][end] for end in range(4)) for state in range(4)]
    last = [True] + [False] * (len(found) - 1)
    return pa.table([pieces["conv"], pieces["number"], pa.array(found, pa.list_(pa.float64())), pa.array(last)], ["conv", "number", "after", "last"])


def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each piece's edits and last state for every state that could stand in front of it."""
    for batch in batches:
        plans = []
        for codes, after, last in zip(*(batch[c].to_pylist() for c in ("codes", "after", "last"))):
            alone = after is None
            ways = [edits_of(codes, AT_END if alone else tuple(after), state) for state in ([START] if alone else range(4))]
            if alone or last:
                ways = [(edits + INSERT * (AT_END[state] // COSTS[INSERT]), state) for edits, state in ways]
            plans.append([{"edits": edits, "state": state} for edits, state in ways])
        plan = pa.array(plans, pa.list_(pa.struct({"edits": pa.string(), "state": pa.int32()})))
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("conv", "known", "turn", "role", "digest", "codes")), plan], ["conv", "known", "turn", "role", "digest", "codes", "plan"])


def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns with their edits, from sorted turns among which each piece's plan stands before its first turn."""
    conv, state = object(), START
    plans: deque[tuple[bytes, str]] = deque()
    codes, edits, at, place = b"", "", 0, 0
    for batch in batches:
        rows: list[tuple] = []

        def add(turn, role, fault, edit, text):
            nonlocal repaired
            repaired = (SYSTEM if repaired == START and role[:1] == "s" and edit == KEEP else NEXT[repaired]) if edit != DELETE else repaired
            new = None if edit == DELETE else role if edit == KEEP else ROLES[repaired]
            rows.append((conv, turn, role, fault, edit, new, text))

        for key, turn, role, text, held, plan in zip(*(batch[c].to_pylist() for c in ("conv", "turn", "role", "text", "codes", "plan"))):
            if key != conv:
                conv, state, repaired = key, START, START
                codes, edits, at, place = b"", "", 0, 0
            if plan is not None:
                way = plan[state if len(plan) > 1 else 0]
                plans.append((held, way["edits"]))
                state = way["state"]
                continue
            if place == len(codes):
                (codes, edits), at, place = plans.popleft(), 0, 0
            while edits[at] == INSERT:
                add(None, None, None, INSERT, "")
                at += 1
            add(turn, role, FAULTS[codes[place] % 4], edits[at], text)
            at, place = at + 1, place + 1
            if place == len(codes):
                for _ in edits[at:]:
                    add(None, None, None, INSERT, "")
        columns = list(zip(*rows)) or [()] * 7
        kinds = [batch.schema.field("conv").type, pa.int64(), *[pa.string()] * 5]
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["conv", "turn", "role", "fault", "edit", "new_role", "text"])


def repaired_turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """Every turn with the edit that repairs its conversation, and the turns to insert.

    Returns conv, turn, role, fault, edit, new_role and text. `fault` is the first of
    blank, duplicate (role and text seen earlier in the conversation) and
    truncated (no final `.`, `!` or `?`), else none. `edit` is K(eep), R(erole),
    D(elete) or I(nsert). New_role is null for deleted turns; inserted ones have
    no turn, role or fault and an empty text. Of equally cheap repairs the one
    whose edits come first in ASCII order is taken.

    A conversation's turns are taken by `turn`, nulls first; turns with the same
    number by role and then in an order that depends on the text alone. Null roles
    and texts count as one space. Repeated rows are duplicates. The rows of a
    conversation stand together and in order, in one partition, through which
    they are streamed. The search for edits is shared out in pieces of
    `piece_turns` turns.
    """
    key = turns.schema[conversation].dataType.simpleString()
    rows = turns.select(
        F.col(conversation).alias("conv"), F.col(turn).isNotNull().alias("known"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.md5("text")))
    place = ["conv", "known", "turn", "role", "digest"]
    said = F.rtrim("text", F.lit(SPACES))
    fault = F.when(said == "", BLANK).when(~F.right(said, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    initial = F.coalesce(F.array_position(F.array(*map(F.lit, "sua")), F.left("role", F.lit(1))), F.lit(0))
    initial = F.when(initial == 0, 3).otherwise(initial - 1)
    distinct = rows.select(*place, (initial * 4 + fault).cast("int").alias("code")).groupBy(*place, "code").agg(F.count("*").alias("copies"))
    distinct = saved(distinct)
    first = distinct.groupBy("conv", "role", "digest").agg(F.min(F.struct("known", "turn")).alias("first"), F.count("*").alias("times")).where("times > 1")
    coded = distinct.join(first, ["conv", "role", "digest"], "left")
    later = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.struct("known", "turn")) & (F.col("code") % 4 != BLANK)
    coded = coded.select(*place, F.when(later, F.col("code") - F.col("code") % 4 + DUPLICATE).otherwise(F.col("code")).alias("code"), "copies")
    ordered = coded.repartitionByRange(*place).sortWithinPartitions(*place)
    pieces = saved(ordered.mapInArrow(in_pieces(piece_turns), PIECE_COLUMNS.format(key=key)))

    long = pieces.groupBy("conv").count().where("count > 1").select("conv")
    costs = pieces.join(long, "conv", "left_semi").mapInArrow(crossed, f"conv {key}, number long, costs array<double>")
    between = costs.groupBy("conv").applyInArrow(between_pieces, f"conv {key}, number long, after array<double>, last boolean")
    plan = "array<struct<edits: string, state: int>>"
    plans = pieces.join(between, ["conv", "number"], "left").mapInArrow(
        solved, f"conv {key}, known boolean, turn long, role string, digest binary, codes binary, plan {plan}")
    none = [F.lit(None).cast(kind).alias(name) for name, kind in (("codes", "binary"), ("plan", plan))]
    together = rows.select(*place, "text", *none).union(plans.select(*place, F.lit(None).cast("string"), "codes", "plan"))
    together = together.repartition("conv").sortWithinPartitions(*place, F.col("plan").isNull())
    return together.mapInArrow(applied, f"conv {key}, turn long, role string, fault string, edit string, new_role string, text string")


SOUND_PAIRS = {"su", "ua", "au"}


def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of turns of one conversation."""
    names = ["conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    row, schema = None, None

    def finished() -> dict:
        spread = 0 if lowest is None else latest - lowest + 1 - distinct
        return row | {"gaps": spread, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

    for batch in batches:
        schema = pa.schema([batch.schema.field("conv"), *((n, pa.int64()) for n in names[1:7]), *((n, pa.string()) for n in names[7:])])
        done = []
        for conv, turn, role, fault, edit, new_role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if row is None or row["conv"] != conv:
                if row is not None:
                    done.append(finished())
                row = {"conv": conv} | dict.fromkeys(names[1:7], 0)
                audit, digest, opened = [], hashlib.sha256(), False
                lowest, latest, distinct, last_role = None, None, 0, None
            audit.append(edit)
            row["cost"] += COSTS[edit] + (KEPT_TRUNCATED if fault == "truncated" and edit != DELETE else 0)
            if edit != INSERT:
                if fault != "none":
                    row[fault] += 1
                if last_role is not None and last_role[:1] + role[:1] not in SOUND_PAIRS:
                    row["illegal"] += 1
                last_role = role
                if turn is not None and turn != latest:
                    lowest, latest, distinct = turn if lowest is None else lowest, turn, distinct + 1
            if edit != DELETE:
                digest.update((("\n" if opened else "") + f"{new_role}:{text}").encode())
                opened = True
        yield pa.RecordBatch.from_pylist(done, schema)
    if row is not None:
        yield pa.RecordBatch.from_pylist([finished()], schema)


def repair_report(turns: DataFrame, conversation: str, turn: str, role: str, text: str, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """One row a conversation: its faults, the cost and the edits of its repair, and a digest of the result.

    Columns: conversation, gaps (turn numbers missing between the first and the
    last), blank, duplicate, truncated (turns by fault), illegal (neighbouring
    turns whose roles may not follow each other), cost, audit (the edits'
    initials in order), repaired_sha256 (of the repaired `role:text` lines). A
    digest reads a conversation from end to end, so each is one task's stream,
    held a batch at a time.
    """
    repaired = repaired_turns(turns, conversation, turn, role, text, piece_turns)
    key = turns.schema[conversation].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return repaired.mapInArrow(reported, f"conv {key}, {counts}, audit string, repaired_sha256 string").withColumnRenamed("conv", conversation)
