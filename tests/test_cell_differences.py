"""Differences between two versions of a table: one worked by hand, and what must hold for all of them."""

from __future__ import annotations

from collections import Counter

from doctables import jobs
from doctables.operators.cell_differences import table_cell_differences


def test_differences_by_hand(spark):
    def grid(table, origin, *lines):
        return [(table, origin, r, c, v) for r, line in enumerate(lines) for c, v in enumerate(line) if v != "hole"]

    cells = [*grid(1, "annotator", "abc", "def", "ghi"), *grid(1, "model", "abc", "xyz", "dEf", "ghi"),  # a row too many, one letter off
             *grid(2, "annotator", "abc", "def"), *grid(2, "model", "ac", "df"),  # a column short
             *grid(3, "annotator", ["a", None], ["b", "c"]), *grid(3, "model", ["a", "hole"], ["b", "c"]),  # equal
             *grid(4, "annotator", "ab"), *grid(5, "model", "ab")]
    frame = spark.createDataFrame(cells, "table_id long, origin string, row int, col int, text string")
    none = (None, None, None)
    assert Counter(map(tuple, table_cell_differences(frame).collect())) == Counter([
        (1, "changed", 1, 1, "e", 2, 1, "E"), *[(1, "extra", *none, 1, c, v) for c, v in enumerate("xyz")],
        (2, "missing", 0, 1, "b", *none), (2, "missing", 1, 1, "e", *none)])


def test_all_tables(spark, odd_dir):
    grids = {}
    for r in jobs.markup_grid(spark, odd_dir).collect():
        grids.setdefault((r.table_id, r.origin), {})[r.row, r.col] = r.text or ""
    size = lambda g: (max(r for r, _ in g) + 1) * (max(c for _, c in g) + 1)
    found = {}
    for r in jobs.table_cell_differences(spark, odd_dir).collect():
        true, pred = grids[r.table_id, "annotator"], grids[r.table_id, "model"]
        found.setdefault(r.table_id, Counter())[r.kind] += 1
        assert r.true_text == (None if r.kind == "extra" else true.get((r.true_row, r.true_col), ""))
        assert r.pred_text == (None if r.kind == "missing" else pred.get((r.pred_row, r.pred_col), ""))
        assert r.true_text != r.pred_text
    both = {t for t, _ in grids if {(t, "annotator"), (t, "model")} <= grids.keys()}
    assert found.keys() == {t for t in both if grids[t, "annotator"] != grids[t, "model"]} and found
    for t, kinds in found.items():
        assert size(grids[t, "annotator"]) - kinds["missing"] == size(grids[t, "model"]) - kinds["extra"]
