"""Repair the structure of damaged conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by user
and assistant turns in pairs.  Rows are kept, given another role or deleted,
and missing turns are inserted; the cheapest mix of edits wins.

The search runs over symbols, not texts: each row is its role's first letter
and its fault.  Equal symbols in a row form a run.  Passing one row is a 4 x 4
table of costs between the four places that a conversation can be in, and
passing a run is a min-plus power of that table, put together from cached
squarings, so a run of a million rows takes twenty steps.  The costs at the
run ends then tell which edits to choose row by row.

Texts stay distributed: only symbols, two letters a row, come together per
conversation, and the repaired rows of a conversation are never collected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import Scratch

RENAME, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"
BLANKS = " \t\n\x0b\f\r"
#: Rows whose symbols travel as one piece.
BLOCK_BITS = 12

START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_LETTER = {USER: "u", ASSISTANT: "a"}
_AT_END = (0, 2 * INSERT, INSERT, 0)
_NEVER = float("inf")

Costs = tuple[float, ...]


def _edits(symbol: tuple[str, str], state: int) -> Iterator[tuple[str, int, str, int]]:
    """Edits of one row by letter: (letter, cost, turn left behind, next state)."""
    role, fault = symbol
    yield "D", DELETE, "-", state
    if fault in (BLANK, DUPLICATE):
        return
    extra = UNFINISHED if fault == TRUNCATED else 0
    after = _NEXT[state]
    if role == "s" and state == START:
        yield "K", extra, "s", SYSTEM
    elif role == _LETTER[after]:
        yield "K", extra, role, after
    yield "R", RENAME + extra, _LETTER[after], after


@lru_cache(maxsize=None)
def _power(symbol: tuple[str, str], squarings: int) -> tuple[Costs, ...]:
    """Least costs from state to state over 2**squarings equal rows, inserted turns included."""
    if squarings:
        half = _power(symbol, squarings - 1)
        return tuple(tuple(min(a + half[k][j] for k, a in enumerate(row)) for j in range(4)) for row in half)
    table = []
    for state in range(4):
        row, paid, at = [_NEVER] * 4, 0, state
        for _ in range(3):
            for _, cost, _, after in _edits(symbol, at):
                row[after] = min(row[after], paid + cost)
            paid, at = paid + INSERT, _NEXT[at]
        table.append(tuple(row))
    return tuple(table)


@lru_cache(maxsize=1 << 16)
def _before(symbol: tuple[str, str], rows: int, after: Costs) -> tuple[float, Costs]:
    """Costs still to pay before ``rows`` equal rows, given those after them; their minimum is set apart."""
    for bit in range(rows.bit_length()):
        if rows >> bit & 1:
            after = tuple(min(a + b for a, b in zip(row, after)) for row in _power(symbol, bit))
    least = min(after)
    return least, tuple(cost - least for cost in after)


@lru_cache(maxsize=1 << 16)
def _choice(symbol: tuple[str, str], state: int, after: Costs) -> tuple[str, str, int]:
    """Edits at one row, inserted turns first: letters, turns left behind, next state; ties go to the least letter."""
    least, before = _before(symbol, 1, after)
    letters = turns = ""
    while True:
        options = [(letter, turn, there, cost + after[there]) for letter, cost, turn, there in _edits(symbol, state)]
        there = _NEXT[state]
        options.append(("I", _LETTER[there], there, INSERT + least + before[there]))
        letter, turn, there, _ = min(o for o in options if o[3] == least + before[state])
        letters, turns, state = letters + letter, turns + turn, there
        if letter != "I":
            return letters, turns, state


def cheapest_edits(roles: str, faults: str) -> tuple[int, list[str], list[str]]:
    """Cost of the best repair, and per row its edits and the turns that they leave behind.

    ``roles`` and ``faults`` hold one letter a row.  Edits are K(eep), R(ename),
    D(elete) and I(nsert); a deleted row leaves ``-``.  Turns inserted after the
    last row stand with that row.  Without rows there is nothing to edit.
    """
    runs = [(symbol, len(list(rows))) for symbol, rows in groupby(zip(roles, faults))]
    ends, total, after = [], 0, _AT_END
    for symbol, rows in reversed(runs):
        ends.append(after)
        least, after = _before(symbol, rows, after)
        total += least
    total += after[START]
    state, edits, turns = START, [], []
    for symbol, rows in runs:
        later = [ends.pop()]
        for _ in range(rows - 1):
            later.append(_before(symbol, 1, later[-1])[1])
        for after in reversed(later):
            letters, left, state = _choice(symbol, state, after)
            edits.append(letters)
            turns.append(left)
    while edits and _AT_END[state]:
        state = _NEXT[state]
        edits[-1] += "I"
        turns[-1] += _LETTER[state]
    return int(total), edits, turns


_LEGAL = {"su", "ua", "au"}
_PLAN = pa.schema([
    ("conv_id", pa.int64()), ("at", pa.int64()), ("edits", pa.list_(pa.string())), ("turns", pa.list_(pa.string())),
    ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()), ("illegal", pa.int64()),
    ("cost", pa.int64()), ("audit", pa.string())])


def _planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block of a conversation; the report stands in its last one."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            roles = "".join(block["roles"] for block in row["blocks"])
            faults = "".join(block["faults"] for block in row["blocks"])
            cost, edits, turns = cheapest_edits(roles, faults)
            done = 0
            for block in row["blocks"]:
                end = done + len(block["roles"])
                out.append({"conv_id": row["conv_id"], "at": block["at"],
                            "edits": edits[done:end], "turns": turns[done:end]})
                done = end
            out[-1] |= {"blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE),
                        "truncated": faults.count(TRUNCATED), "cost": cost, "audit": "".join(edits),
                        "illegal": sum(a + b not in _LEGAL for a, b in zip(roles, roles[1:]))}
        yield pa.RecordBatch.from_pylist(out, _PLAN)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The report of every conversation and the rows of the repaired ones.

    ``turns`` needs conv_id (long), turn, role and text; other columns are
    ignored.  Rows of one turn are taken in the order of role and text, rows
    without a turn come first, and a null role or text counts as one blank.
    A row's first fault counts: blank text, role and text that stood earlier in the
    conversation, or a text that doesn't end in ``.``, ``!`` or ``?``.

    Report: conv_id, gaps (turn numbers missing between the first and the last),
    blank, duplicate, truncated, illegal (neighbours whose roles can't follow each
    other), cost, and audit, the edits' letters in order.
    Rows: conv_id, at and step (their order), edit, role and text.
    An empty table gives two empty tables.
    """
    scratch = Scratch(turns.sparkSession, "repair")
    text = F.rtrim(F.col("text"), F.lit(BLANKS))
    rows = scratch.store(
        turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
        .orderBy(F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), "role", "text")
        .withColumn("at", F.monotonically_increasing_id()))
    first = (rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("at").alias("at"))
             .select("at", F.lit(True).alias("first")))
    fault = (F.when(text == "", BLANK).when(F.col("first").isNull(), DUPLICATE)
             .when(~F.right(text, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    symbols = (rows.select("conv_id", "at", F.rpad(F.substring("role", 1, 1), 1, " ").alias("role"),
                           F.right(text, F.lit(1)).alias("text")).join(first, "at", "left")
               .select("conv_id", F.struct("at", "role", fault.alias("fault")).alias("row")))
    # Rows of one conversation in one file of the sort have successive numbers, so a block needs only its first.
    blocks = (symbols.groupBy("conv_id", F.shiftright("row.at", BLOCK_BITS)).agg(
                  F.sort_array(F.collect_list("row")).alias("rows"))
              .select("conv_id", F.struct(F.col("rows")[0].at.alias("at"), F.array_join("rows.role", "").alias("roles"),
                                          F.array_join("rows.fault", "").alias("faults")).alias("block")))
    plan = scratch.store(blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list("block")).alias("blocks"))
                         .mapInArrow(_planned, "conv_id long, at long, edits array<string>, turns array<string>, "
                                     "blank long, duplicate long, truncated long, illegal long, cost long, "
                                     "audit string"))
    gaps = rows.groupBy(F.col("conv_id").alias("id")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    report = (plan.where("audit IS NOT NULL").join(gaps, F.col("conv_id").eqNullSafe(F.col("id")))
              .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))
    edited = (plan.select("at", F.posexplode(F.arrays_zip("edits", "turns")).alias("n", "row"))
              .select((F.col("at") + F.col("n")).alias("at"), "row.*")
              .join(rows, "at")
              .select("conv_id", "at", "role", "text", "turns", F.posexplode(F.split("edits", "")).alias("step", "edit"))
              .where("edit <> 'D'"))
    named = F.when(F.substring("turns", F.col("step") + 1, F.lit(1)) == "u", "user").otherwise("assistant")
    return report, edited.select(
        "conv_id", "at", "step", "edit", F.when(F.col("edit") == "K", F.col("role")).otherwise(named).alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, state = None, None

    def done():
        return pa.RecordBatch.from_pydict({"conv_id": pa.array([current], pa.int64()), "sha256": [state.hexdigest()]})

    for batch in batches:
        for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if state is None or conv != current:
                if state is not None:
                    yield done()
                current, state = conv, hashlib.sha256()
            else:
                state.update(b"\n")
            state.update(f"{role}:{text}".encode())
    if state is not None:
        yield done()


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines; rows stream by, so length doesn't matter."""
    return (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "at", "step")
            .select("conv_id", "role", "text").mapInArrow(_digests, "conv_id long, sha256 string"))
