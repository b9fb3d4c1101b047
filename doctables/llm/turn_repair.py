"""The cheapest edits that give a sequence of chat turns a legal order of roles.

Legal is nothing at all, or an optional system turn and then user and
assistant in turn, the assistant last.  A dynamic programme over the states of
that order finds the cheapest edits, from the last turn back.  What it knows
at a turn is the cost to the end from each state.  Less the smallest of them,
only a few such vectors exist.  So the steps of all vectors over all blocks of
four turns are tabled once, and a conversation is read a block at a time.  The
edits are then traced from the first turn on, which takes the vectors within
each block again, turn by turn.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3

#: Kinds of turns: to be deleted, or a role's initial (any other: blank), complete or truncated.
ROLES = "sua "
KINDS = 1 + 2 * len(ROLES)
BLOCK = 4

START, SYSTEM, USER, ASSISTANT = range(4)
#: The state behind a turn that is made to fit, by the state before it.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE_OF = {USER: "user", ASSISTANT: "assistant"}
_FITS = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("a", USER): ASSISTANT, ("u", ASSISTANT): USER}
_END = (0, 2 * INSERT, INSERT, 0)


def kind_of(initial: str, truncated: bool) -> int:
    """The kind of a turn that may stay."""
    return 1 + 2 * ROLES.index(initial if initial in ("s", "u", "a") else " ") + truncated


def _edits(kind: int, after: tuple[int, ...], state: int) -> list[tuple[str, int, int]]:
    """Letter, cost to the end and next state of each edit that uses up a turn."""
    edits = [("D", DELETE + after[state], state)]
    if kind:
        extra = TRUNCATED * ((kind - 1) % 2)
        fits = _FITS.get((ROLES[(kind - 1) // 2], state))
        if fits is not None:
            edits.append(("K", KEEP + extra + after[fits], fits))
        edits.append(("R", REROLE + extra + after[NEXT[state]], NEXT[state]))
    return edits


def _step(kind: int, after: tuple[int, ...]) -> list[int]:
    """Costs to the end in front of a turn, given those behind it."""
    costs = [min(cost for _, cost, _ in _edits(kind, after, state)) for state in range(4)]
    for _ in range(4):
        costs = [min(costs[state], INSERT + costs[NEXT[state]]) for state in range(4)]
    return costs


class Tables(NamedTuple):
    start: list[int]  # cost of the first state in each vector
    step: list[list[int]]  # by vector behind and kind: the vector in front
    cost: list[list[int]]  # what is taken off that vector
    block_step: list[list[int]]  # the same for each block, a number with one digit for each turn
    block_cost: list[list[int]]
    trace: dict[tuple[int, int, int], tuple[str, int]]  # by vector behind, kind and state: letters and next state


@lru_cache(maxsize=1)
def tables() -> Tables:
    """Steps of every normalised vector over every turn and every block of turns; vector 0 is that of the end."""
    vectors, step, cost, trace = [_END], [], [], {}
    for after in vectors:  # grows as new vectors turn up
        step.append([])
        cost.append([])
        for kind in range(KINDS):
            costs = _step(kind, after)
            least = min(costs)
            vector = tuple(c - least for c in costs)
            if vector not in vectors:
                vectors.append(vector)
            step[-1].append(vectors.index(vector))
            cost[-1].append(least)
            for state in range(4):
                letters, at = "", state
                while True:
                    options = [("I", INSERT + costs[NEXT[at]], NEXT[at]), *_edits(kind, after, at)]
                    letter, _, to = min(o for o in options if o[1] == costs[at])
                    letters, at = letters + letter, to
                    if letter != "I":
                        break
                trace[len(step) - 1, kind, state] = letters, at
    one, paid = np.array(step), np.array(cost)
    blocks, block_cost = one, paid
    for _ in range(BLOCK - 1):  # one more turn in front
        block_cost = (block_cost[:, None, :] + paid[blocks].transpose(0, 2, 1)).reshape(len(vectors), -1)
        blocks = one[blocks].transpose(0, 2, 1).reshape(len(vectors), -1)
    return Tables([v[START] for v in vectors], step, cost, blocks.tolist(), block_cost.tolist(), trace)


def cheapest_edits(kinds: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation, given its turns' kinds.

    K keeps a turn, R gives it the role that fits, D deletes it, and I inserts
    one.  Of equally cheap edits, those whose letters come first in the
    alphabet count.
    """
    t = tables()
    blocks, odd = divmod(len(kinds), BLOCK)
    borders, vector, total = bytearray(blocks + 1), 0, 0
    for b in range(blocks, 0, -1):
        borders[b] = vector
        code = 0
        for kind in kinds[odd + (b - 1) * BLOCK:odd + b * BLOCK]:
            code = code * KINDS + kind
        total += t.block_cost[vector][code]
        vector = t.block_step[vector][code]
    borders[0] = vector
    for kind in reversed(kinds[:odd]):
        total += t.cost[vector][kind]
        vector = t.step[vector][kind]
    total += t.start[vector]

    letters, state = [], START
    for b in range(blocks + 1):
        part = kinds[odd + (b - 1) * BLOCK:odd + b * BLOCK] if b else kinds[:odd]
        behind, vector = [], borders[b]
        for kind in reversed(part):
            behind.append(vector)
            vector = t.step[vector][kind]
        for kind, vector in zip(part, reversed(behind)):
            edits, state = t.trace[vector, kind, state]
            letters.append(edits)
    letters.append("I" * {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}[state])
    return total, "".join(letters)
