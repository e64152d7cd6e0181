"""Repair the turn structure of conversations at the least cost.

A good conversation is an optional system message, then user and assistant in turn, ending with the
assistant. Each conversation is read from its last row to its first. What is carried from row to row,
also across batches, is the least cost of repairing all that follows, for each of the four places in
that pattern where the row may stand. One small number per row remembers which edits that takes; the
first row then decides, and the edits are read off in order. Rows wait for that outside memory once a
conversation is large.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import Any, NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "Keep", "Rerole", "Delete", "Insert"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: Places in the pattern: at the start, after the system message, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEXT = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Cost of what must be inserted after the last row, by place.
AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)
HELD_BYTES = 16 << 20
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"


@lru_cache(maxsize=None)
def decide(after: tuple[int, ...], initial: str, fault: str | None) -> tuple[int, tuple[int, ...], tuple[tuple[str, int], ...]]:
    """One row's step: (common cost, remaining cost by place, edits and next place by place).

    `after` holds the costs of what follows. Of equally cheap edits the one that comes first in the alphabet is taken.
    """
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    ways: list[list[tuple[int, str, int]]] = []
    for place in range(4):
        own = [(DELETE_COST + after[place], DELETE, place)]
        if fault not in (BLANK, DUPLICATE):
            own.append((REROLE_COST + extra + after[NEXT[place]], REROLE, NEXT[place]))
            if (place, initial) in KEPT:
                own.append((extra + after[KEPT[place, initial]], KEEP, KEPT[place, initial]))
        ways.append(own)
    costs = [min(own)[0] for own in ways]
    for place in (USER, ASSISTANT, USER, START, SYSTEM):
        costs[place] = min(costs[place], INSERT_COST + costs[NEXT[place]])
    moves = []
    for place in range(4):
        edits, at = [], place
        while True:
            options = [way for way in ways[at] if way[0] == costs[at]]
            if INSERT_COST + costs[NEXT[at]] == costs[at]:
                options.append((costs[at], INSERT, NEXT[at]))
            _, edit, at = min(options)
            edits.append(edit)
            if edit != INSERT:
                break
        moves.append((",".join(edits), at))
    least = min(costs)
    return least, tuple(cost - least for cost in costs), tuple(moves)


class Pile:
    """Rows that come back in reverse order; all but the latest wait in a temporary file of the task."""

    def __init__(self) -> None:
        self.rows, self.size, self.file, self.parts = [], 0, None, []

    def push(self, row: tuple, size: int) -> None:
        """Put a row of about `size` bytes on top."""
        self.rows.append(row)
        self.size += size
        if self.size > HELD_BYTES:
            self.file = self.file or tempfile.TemporaryFile()
            self.parts.append(self.file.seek(0, 2))
            pickle.dump(self.rows, self.file)
            self.rows, self.size = [], 0

    def __iter__(self) -> Iterator[tuple]:
        yield from reversed(self.rows)
        for start in reversed(self.parts):
            self.file.seek(start)
            yield from reversed(pickle.load(self.file))


class Step(NamedTuple):
    """A row of the repaired conversation, a deleted one or an inserted one."""

    edit: str
    turn: int | None
    role: str
    text: str
    fault: str | None
    old_role: str


class Conversation:
    """The rows of a conversation from the last to the first, with the cost of repairing them."""

    def __init__(self, conv_id: Any) -> None:
        self.conv_id, self.cost, self.after, self.pile = conv_id, 0, AT_END, Pile()
        self.numbers: dict[tuple, int] = {}
        self.moves: list[tuple[tuple[str, int], ...]] = []

    def push(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        """Add the row before those already known."""
        cost, self.after, moves = decide(self.after, role[:1], fault)
        self.cost += cost
        if moves not in self.numbers:
            self.numbers[moves] = len(self.moves)
            self.moves.append(moves)
        self.pile.push((self.numbers[moves], turn, role, text, fault), len(text) + 100)

    @property
    def total_cost(self) -> int:
        """Cost of the cheapest repair of all rows."""
        return self.cost + self.after[START]

    def steps(self) -> Iterator[Step]:
        """The cheapest edits in order."""
        place = START
        for number, turn, role, text, fault in self.pile:
            edits, after = self.moves[number][place]
            for edit in edits.split(","):
                if edit == INSERT:
                    place = NEXT[place]
                    yield Step(edit, None, NAMES[place], "", None, "")
                else:
                    yield Step(edit, turn, NAMES[after] if edit == REROLE else role, text, fault, role)
            place = after
        while AT_END[place]:
            place = NEXT[place]
            yield Step(INSERT, None, NAMES[place], "", None, "")


def _streamed(rows: DataFrame, take: Callable[[Conversation], Iterator[tuple]], schema: str, row_limit: int = 20_000) -> DataFrame:
    """Apply `take` to every conversation; each is streamed through one task, last row first."""
    names = [field.split()[0] for field in schema.split(", ")]

    def stream(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, made, size = None, [], 0

        def results(conversation: Conversation | None) -> Iterator[pd.DataFrame]:
            nonlocal made, size
            for row in take(conversation) if conversation else ():
                made.append(row)
                size += sum(len(value) for value in row if isinstance(value, str))
                if len(made) >= row_limit or size > HELD_BYTES:
                    yield pd.DataFrame(made, columns=names, dtype=object)
                    made, size = [], 0

        for batch in batches:
            for conv_id, turn, role, text, fault in zip(*(batch[c].tolist() for c in ("conv_id", "turn", "role", "text", "fault"))):
                if current is None or current.conv_id != conv_id:
                    yield from results(current)
                    current = Conversation(conv_id)
                current.push(None if pd.isna(turn) else int(turn), role, text, fault)
        yield from results(current)
        yield pd.DataFrame(made, columns=names, dtype=object)

    word = r"[^\x20\x09-\x0D]"
    texts = rows.where("conv_id is not null").select(
        F.col("conv_id"), F.col("turn").cast("long").alias("turn"), *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    ).repartition("conv_id")
    repeat = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    last = F.regexp_extract("text", rf"({word})[\x20\x09-\x0D]*\z", 1)
    fault = F.when(last == "", BLANK).when(F.col("repeat") > 1, DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED)
    order = [F.desc_nulls_last("turn"), *(F.desc(c) for c in ("role", "text", "repeat"))]
    ordered = texts.withColumn("repeat", repeat).sortWithinPartitions("conv_id", *order)
    return ordered.select("conv_id", "turn", "role", "text", fault.alias("fault")).mapInPandas(stream, schema)


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Every row of all conversations with the edit that it gets, and the rows to insert.

    rows needs conv_id, turn, role and text; other columns are ignored. Rows are read by turn, those
    without one first, equal turns by role and text. A row's fault is the first of: blank (no visible
    character), duplicate (same role and text as an earlier row), truncated (does not end in `.`, `!` or
    `?`). Keeping a row costs nothing, giving it the role user or assistant 3, deleting it 4, inserting an
    empty user or assistant message 3, and leaving a truncated row 3 more; blank and duplicate rows are always
    deleted. The cheapest edits are taken, and of equally cheap ones those whose names come first.

    Returns conv_id, position (from 0), edit (Keep, Rerole, Delete, Insert), turn, role (the new one),
    text and fault. Null roles and texts are read as empty ones; rows without a conv_id are left out.
    """

    def take(conversation: Conversation) -> Iterator[tuple]:
        for position, step in enumerate(conversation.steps()):
            yield conversation.conv_id, position, step.edit, step.turn, step.role, step.text, step.fault

    key = rows.schema["conv_id"].dataType.simpleString()
    return _streamed(rows, take, f"conv_id {key}, position long, edit string, turn long, role string, text string, fault string")


def conversation_report(rows: DataFrame) -> DataFrame:
    """One row per conversation: what is wrong with it, and what its cheapest repair does.

    Input, faults and edits are those of `repair_conversations`. Returns conv_id, gaps (turn numbers missing
    between the first and the last one), blank, duplicate, truncated, illegal (neighbours whose roles may not
    follow each other), cost, audit (the initials of the edits in order) and repaired_sha256 (of the remaining
    rows as `role:text`, joined by line breaks, in UTF-8).
    """
    legal = {"su", "ua", "au"}

    def take(conversation: Conversation) -> Iterator[tuple]:
        faults, illegal, audit, digest = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0), 0, [], hashlib.sha256()
        before, first, last, distinct, started = None, None, None, 0, False
        for step in conversation.steps():
            audit.append(step.edit[0])
            if step.edit != INSERT:
                illegal += before is not None and before[:1] + step.old_role[:1] not in legal
                before = step.old_role
                if step.fault:
                    faults[step.fault] += 1
                if step.turn is not None:
                    distinct += step.turn != last
                    first, last = step.turn if first is None else first, step.turn
            if step.edit != DELETE:
                digest.update(f"{chr(10) * started}{step.role}:{step.text}".encode())
                started = True
        gaps = 0 if first is None else last - first + 1 - distinct
        yield conversation.conv_id, gaps, *faults.values(), illegal, conversation.total_cost, "".join(audit), digest.hexdigest()

    key = rows.schema["conv_id"].dataType.simpleString()
    return _streamed(rows, take, f"conv_id {key}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
