"""Repeated passages against brute force, on made-up texts."""

from __future__ import annotations

import random

from doctables.llm.line_windows import remove_repeated_lines


def _brute(texts: dict[int, str | None]) -> dict[int, tuple[list[int], str | None]]:
    first, later = {}, []
    for i in sorted(texts):
        lines = (texts[i] or "").split("\n")
        full = [k for k, line in enumerate(lines) if line.strip(" \t\n\x0b\f\r")]
        for at in range(len(full)):
            for n in (1, 2, 3):
                run = full[at:at + n]
                if len(run) == n and (n == 3 or len(full) == n or sum(len(lines[k].split()) for k in run) > 50):
                    code = tuple(lines[k] for k in run)
                    if code in first:
                        later.append((i, set(run), *first[code]))
                    else:
                        first[code] = i, set(run)
    removed = {i: set() for i in texts}
    for i, run, home, kept in later:
        removed[i] |= run - kept if i == home else run
    left = lambda i: None if texts[i] is None else "\n".join(line for k, line in enumerate(texts[i].split("\n")) if k not in removed[i])
    return {i: (sorted(removed[i]), left(i)) for i in texts}


def test_equals_brute_force(spark):
    draw = random.Random(2)
    pool = ["a", "b b", "c", "", " ", "d " * 30, "e " * 60, "é"]
    texts = {i: "\n".join(draw.choices(pool, k=draw.randint(0, 9))) for i in range(150)} | {200: None, 201: "", 202: "\n\n"}
    found = remove_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)).collect()
    assert {r.doc_id: (r.removed, r.text) for r in found} == _brute(texts)


def test_very_many_equal_lines(spark):
    text = "the same line\n" * 100_000
    row = remove_repeated_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert len(row.removed) == 99_997 and row.text == "the same line\n" * 3
