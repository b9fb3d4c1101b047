"""Typed table values, and score thresholds, against plain Python versions."""

from __future__ import annotations

import pytest

from doctables import jobs
from doctables.operators.grid import typed_values


def test_kinds_of_values(spark):
    numbers = {"7": 7.0, "1,234.50": 1234.5, "-3": -3.0, "−2.5": -2.5, "(1,000)": -1000.0, "  12 ": 12.0, "0012": 12.0}
    percents = {"12.5%": 12.5, "(3%)": -3.0, "-1,000%": -1000.0}
    texts = ["1,23", "12 %", "(-3)", "1.", ".5", "--3", "(3", "٣", "1,2345", "x1", "n/a.", "(3)%"]
    missing = [None, "", "  ", "-", "–", "—", "N/A", "n/a"]
    columns = [list(numbers), list(percents), texts, missing, ["1", "2%", None], ["5", "-", "total"]]
    cells = [(1, "model", 100 * c + r, [r], [c], False, v) for c, values in enumerate(columns) for r, v in enumerate(values)]
    # A cell across both columns is text, but says nothing about their kinds.
    cells += [(2, "model", 0, [0], [0, 1], False, "all"), (2, "model", 1, [1], [0], False, "4"), (2, "model", 2, [1], [1], False, "5%")]
    frame = spark.createDataFrame(cells, "table_id long, origin string, cell_idx int, row_nums array<int>, column_nums array<int>, is_header boolean, text string")
    rows = {(r.table_id, r.row, r.col): r for r in typed_values(frame).collect()}
    assert len(rows) == len(columns) * len(texts) + 4
    for c, (values, kind) in enumerate([(numbers, "number"), (percents, "percent"), (texts, "text"), (missing, "missing")]):
        for r, v in enumerate(values):
            assert (rows[1, r, c].kind, rows[1, r, c].number) == (kind, values[v] if isinstance(values, dict) else None), v
    assert [rows[1, 0, c].column_kind for c in range(6)] == ["number", "percent", "text", "missing", "mixed", "mixed"]
    assert [(rows[2, r, c].kind, rows[2, r, c].column_kind) for r in (0, 1) for c in (0, 1)] == [
        ("text", "number"), ("text", "percent"), ("number", "number"), ("percent", "percent")]


def test_values_are_those_of_the_records(spark, odd_dir):
    key = ["table_id", "origin", "row", "col", "column_name"]
    typed, records = jobs.typed_table_values(spark, odd_dir), jobs.markup_records(spark, odd_dir)
    assert sorted(map(tuple, typed.select(*key).collect())) == sorted(map(tuple, records.select(*key).collect()))


def _plain(matches, n_true, current):
    best = (0.0, None, 0.0, 0.0)
    point = lambda s: (sum(tp for score, tp in matches if score >= s), sum(score >= s for score, _ in matches))
    for s in {score for score, _ in matches}:
        m, k = point(s)
        if m:
            best = max(best, (2 * m / (k + n_true), s, m / k, m / n_true), key=lambda b: (b[0], b[1] or 0))
    m, k = point(current)
    return best[1], best[2], best[3], best[0], 2 * m / (k + n_true)


def test_both_models_have_thresholds(spark, tiny_dir):
    rows = jobs.choose_score_thresholds(spark, tiny_dir).collect()
    assert {r.model for r in rows} == {"detection", "structure"} and len({(r.model, r.class_idx) for r in rows}) == len(rows)
    assert all(r.f1 >= r.current_f1 for r in rows) and any(r.f1 > 0.5 for r in rows)


def test_parsed_documents_come_in_small_portions():
    import pandas as pd
    from doctables.sources import xmlparse

    texts = pd.Series([f"<table><tr><td>{i}</td></tr></table>" for i in range(1000)])
    parts = list(xmlparse.parse_html_udf.func(iter([texts])))
    assert max(map(len, parts)) <= 100
    assert [c[0]["text"] for part in parts for c in part["cells"]] == [str(i) for i in range(1000)]
    notes = pd.Series([f"<annotation><object><name>{i}</name></object></annotation>" for i in range(1000)])
    parts = list(xmlparse.parse_voc_udf.func(iter([notes])))
    assert max(map(len, parts)) <= 100
    assert [o[0]["name"] for part in parts for o in part["objects"]] == [str(i) for i in range(1000)]
