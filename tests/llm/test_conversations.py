"""The conversations here are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from shiftmetrics.llm import conversations

ROWS = "conv_id long, turn int, role string, text string, cost string"
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        ends = re.sub(r"[\x20\x09-\x0D]+", "", text)[-1:]
        found.append("blank" if not ends else "duplicate" if (role, text) in seen else None if ends in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows):
    """(cost, audit, repaired rows) by trying edits in order of cost, then of their initials."""
    wrong, queue = faults(rows), [(0, "", 0, ())]
    while True:
        cost, audit, at, made = heapq.heappop(queue)
        roles = "".join(role[:1] or "-" for role, _ in made)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, made
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        new = [("I", at, (*made, (role, ""))) for role in ("user", "assistant")]
        if at < len(rows):
            _, role, text = rows[at]
            new.append(("D", at + 1, made))
            if wrong[at] not in ("blank", "duplicate"):
                new += [("K", at + 1, (*made, (role, text))), *(("R", at + 1, (*made, (r, text))) for r in ("user", "assistant"))]
        for edit, after, result in new:
            extra = 3 if edit in "KR" and wrong[at] == "truncated" else 0
            heapq.heappush(queue, (cost + COSTS[edit] + extra, audit + edit, after, result))


def report(rows):
    key = lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])
    rows = sorted(((turn, role or "", text or "") for turn, role, text in rows), key=key)
    cost, audit, made = cheapest(rows)
    turns = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults(rows).count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in made).encode()).hexdigest())


@pytest.mark.parametrize("held", [1 << 24, 150])
def test_cheapest_edits_of_random_conversations(spark, monkeypatch, held):
    monkeypatch.setattr(conversations, "HELD_BYTES", held)
    draw, asked = random.Random(8), {}
    for conv in range(250):
        roles = draw.choice([["user", "assistant"], ["system", "user", "assistant", "tool", None, ""]])
        asked[conv] = [(draw.choice([None, *range(7)]), draw.choice(roles), draw.choice(["Yes.", "No! ", "and so", "well\n", "", " \t", "Why?", None])) for _ in range(draw.randrange(1, 6))]
    rows = spark.createDataFrame([(conv, *row, "kept") for conv, rows in asked.items() for row in rows], ROWS)
    found = {r.conv_id: tuple(r)[1:] for r in conversations.conversation_report(rows).collect()}
    assert found == {conv: report(rows) for conv, rows in asked.items()}


def test_repaired_rows_in_order(spark):
    rows = [(1, 3, "user", "Hello.", ""), (1, 1, "system", "Be kind.", ""), (1, 4, "user", " ", ""), (1, 5, "assistant", "Hi.", ""), (1, 9, "user", "Bye.", ""), (None, 1, "user", "Lost.", "")]
    found = conversations.repair_conversations(spark.createDataFrame(rows, ROWS)).orderBy("position").collect()
    assert [(r.edit, r.turn, r.role, r.text, r.fault) for r in found] == [
        ("Keep", 1, "system", "Be kind.", None), ("Keep", 3, "user", "Hello.", None), ("Delete", 4, "user", " ", "blank"),
        ("Keep", 5, "assistant", "Hi.", None), ("Keep", 9, "user", "Bye.", None), ("Insert", None, "assistant", "", None)]


def test_a_very_long_conversation_waits_outside_memory(spark, monkeypatch):
    monkeypatch.setattr(conversations, "HELD_BYTES", 1 << 16)
    rows = spark.range(60_000).selectExpr("7L conv_id", "int(id) turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Line ', id, '.') text")
    found = conversations.conversation_report(rows).first()
    text = "\n".join(f"{('user', 'assistant')[i % 2]}:Line {i}." for i in range(60_000))
    assert (found.cost, found.audit, found.repaired_sha256) == (0, "K" * 60_000, hashlib.sha256(text.encode()).hexdigest())


def test_no_conversations(spark):
    assert conversations.conversation_report(spark.createDataFrame([], ROWS)).collect() == []
