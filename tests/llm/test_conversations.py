"""Repair of conversations against a search through all edits, on chat turns that are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from doctables.llm.conversations import repair_conversations
from doctables.llm.turn_repair import cheapest_edits, kind_of

LEGAL = re.compile(r"(s?(ua)+)?")


def _search(turns: list[tuple[str, str, str]]) -> tuple[int, str, list[str]]:
    """Cheapest cost, then the first letters, then the turns: by trying edits in order of cost and letters."""
    queue, seen = [(0, "", 0, "", [])], set()
    while queue:
        cost, letters, at, roles, lines = heapq.heappop(queue)
        if at == len(turns) and LEGAL.fullmatch(roles):
            return cost, letters, lines
        state = (at, roles[-1:])
        if state in seen:
            continue
        seen.add(state)
        follows = lambda r: LEGAL.fullmatch(roles + r) or LEGAL.fullmatch(roles + r + "a") or LEGAL.fullmatch(roles + r + "ua")
        for role in ("user", "assistant"):
            if follows(role[0]):
                heapq.heappush(queue, (cost + 3, letters + "I", at, roles + role[0], [*lines, f"{role}:"]))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(queue, (cost + 4, letters + "D", at + 1, roles, lines))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                if role[:1] and follows(role[0]):
                    heapq.heappush(queue, (cost + extra, letters + "K", at + 1, roles + role[0], [*lines, f"{role}:{text}"]))
                for other in ("user", "assistant"):
                    if follows(other[0]):
                        heapq.heappush(queue, (cost + 3 + extra, letters + "R", at + 1, roles + other[0], [*lines, f"{other}:{text}"]))
    raise AssertionError


def _wanted(rows: list[tuple]) -> tuple:
    turns, seen = [], set()
    for _, role, text in rows:
        end = re.findall(r"[^\x20\x09-\x0D]", text or "")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "" if end[0] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role or "", text or "", fault))
    count = lambda fault: sum(f == fault for *_, f in turns)
    numbers = [t for t, *_ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, letters, lines = _search(turns)
    return gaps, count("blank"), count("duplicate"), count("truncated"), illegal, cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def _conversation(draw: random.Random, length: int) -> list[tuple]:
    roles = ["user", "assistant", "system", "tool", None]
    texts = ["Yes.", "No!", "Why?\n", "So", "", " \t\n", None, "Well . so", "é。"]
    numbers = sorted(draw.sample(range(3 * length + 1), length))
    return [(n, draw.choices(roles, [6, 6, 2, 1, 1])[0], f"{i if draw.random() < 0.7 else ''}{draw.choice(texts) or ''}" if draw.random() < 0.8 else draw.choice(texts))
            for i, n in enumerate(numbers)]


def test_repair_finds_the_cheapest_edits(spark):
    draw = random.Random(4)
    talks = {k: _conversation(draw, k % 14 + 1) for k in range(300)}
    talks[1000] = [(None, "user", "Hello.")]
    rows = [(k, *turn, "clash", 1) for k, turns in talks.items() for turn in turns]
    draw.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string, pass int")
    found = {r[0]: tuple(r)[1:] for r in repair_conversations(frame).collect()}
    assert found == {k: _wanted(turns) for k, turns in talks.items()}


def test_long_and_odd_conversations(spark):
    rows = [(None, i, "user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(30_001)]
    rows += [(7, 1, "user", "again."), (7, 1, "user", "again."), (7, 2, "assistant", "x" * 100_000)]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()}
    assert found[None].cost == 3 and found[None].audit == "K" * 30_001 + "I"
    assert (found[7].duplicate, found[7].truncated, found[7].cost) == (1, 1, 7) and found[7].audit == "KDK"
    assert repair_conversations(spark.createDataFrame([], "conv_id int, turn int, role string, text string")).count() == 0


@pytest.mark.parametrize("length", range(9))
def test_blocks_of_any_length(length):
    draw = random.Random(length)
    for _ in range(40):
        turns = [(draw.choice("suax"), str(i), draw.choice(["", "truncated", "blank"])) for i in range(length)]
        kinds = bytes(0 if fault == "blank" else kind_of(role, fault == "truncated") for role, _, fault in turns)
        assert cheapest_edits(kinds) == _search(turns)[:2]
