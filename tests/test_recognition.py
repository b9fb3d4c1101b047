"""Recognition of small hand-worked tables, and annotated tables as truth for it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from doctables.operators import structure
from doctables.operators.evaluation import evaluate_structure
from doctables.session import joined_in_place

OBJECT = "crop_id long, query_idx int, label string, score double, x1 double, y1 double, x2 double, y2 double"
TOKEN = "crop_id long, span_num int, text string, line_num int, x1 double, y1 double, x2 double, y2 double"


def band(kind, n, size, other):
    """Boxes of n rows or columns of a table, each ``size`` long."""
    return [(f"table {kind}", *((0, i * size, other, (i + 1) * size) if kind == "row" else
                                (i * size, 0, (i + 1) * size, other))) for i in range(n)]


def objects(spark, crops):
    return spark.createDataFrame([(crop, q, label, 0.9 - q / 1000, *map(float, box))
                                  for crop, found in crops.items() for q, (label, *box) in enumerate(found)], OBJECT)


def words(spark, crops):
    """One word of 20 x 10 pixels at each given corner, each on its own line."""
    return spark.createDataFrame([(crop, i, text, i, float(x), float(y), x + 20.0, y + 10.0)
                                  for crop, found in crops.items() for i, (text, x, y) in enumerate(found)], TOKEN)


#: Crop 1: 3 rows x 2 columns under a header that spans both columns; crop 2: one column, header, two rows detected as
#: one cell; crop 3: as crop 1 without words, its second row found twice.
TABLES = {
    1: [("table", 0, 0, 200, 60), *band("row", 3, 20, 200), *band("column", 2, 100, 60),
        ("table column header", 0, 0, 200, 21), ("table spanning cell", 2, 1, 198, 19)],
    2: [("table", 0, 0, 100, 60), *band("row", 3, 20, 100), *band("column", 1, 100, 60),
        ("table column header", 0, 0, 100, 21), ("table spanning cell", 0, 20, 100, 60)],
    3: [("table", 0, 0, 200, 60), *band("row", 3, 20, 200), *band("column", 2, 100, 60), ("table row", 0, 22, 200, 41)],
}
WORDS = {1: [("Total", 90, 5), ("a", 10, 25), ("b", 110, 25), ("c", 10, 45), ("d", 110, 45)],
         2: [("Name", 10, 5), ("e", 10, 25), ("f", 10, 45)]}


@pytest.mark.parametrize("profile", ["extract", "evaluate"])
def test_cells_of_hand_worked_tables(spark, profile):
    found = structure.recognize(objects(spark, TABLES), words(spark, WORDS), profile)
    cells = {(r.crop_id, tuple(r.row_nums), tuple(r.column_nums)): (r.text, r.is_header) for r in found.cells.collect()}
    assert cells == {
        (1, (0,), (0, 1)): ("Total", True), (1, (1,), (0,)): ("a", False), (1, (1,), (1,)): ("b", False),
        (1, (2,), (0,)): ("c", False), (1, (2,), (1,)): ("d", False),
        (2, (0,), (0,)): ("Name", True), (2, (1, 2), (0,)): ("e f", False),
        **{(3, (r,), (c,)): ("", False) for r in range(3) for c in range(2)}}
    tables = {r.crop_id: (r.n_rows, r.n_cols, r.confidence) for r in found.tables.collect()}
    assert tables == {1: (3, 2, 1.0), 2: (3, 1, 1.0), 3: (3, 2, 0.0)}
    edges = found.bands.where("crop_id = 1 and axis = 'row' and idx = 1").first()
    assert (edges.x1, edges.y1, edges.x2, edges.y2) == (10.0, 25.0, 130.0, 35.0)  # drawn in to the words


def test_rows_stay_with_their_crop(spark, capsys):
    settings = ["spark.sql.adaptive.enabled", "spark.sql.requireAllClusterKeysForCoPartition"]
    before = [spark.conf.get(name) for name in settings]
    found = structure.recognize(objects(spark, TABLES), words(spark, WORDS))
    assert [spark.conf.get(name) for name in settings] == before
    with joined_in_place(spark):
        for part in (found.cells, found.bands):
            capsys.readouterr()
            part.explain()
            plan = capsys.readouterr().out
            assert "Join" in plan and "Exchange hashpartitioning" not in plan


def test_header_cells_need_one_parent_in_each_row_above(spark):
    spans = spark.createDataFrame([
        (1, 0, 0, True, [0], [0, 1]), (1, 0, 1, True, [0], [2, 3]), (1, 0, 2, True, [1], [0, 1]),
        (1, 0, 3, True, [1], [1, 2]), (1, 0, 4, True, [2], [1, 2]), (1, 0, 5, False, [4], [0, 3])],
        "crop_id long, table_q int, query_idx int, is_header boolean, row_nums array<int>, column_nums array<int>")
    assert {r.query_idx for r in structure._prune_header_tree(spans).collect()} == {0, 1, 2, 5}


def test_structure_scores_of_right_and_missing_tables(spark):
    truth = objects(spark, {1: TABLES[1], 2: TABLES[2]}).withColumn("score", F.lit(1.0))
    rows = {(r.scope, r.crop_id): r for r in evaluate_structure(truth, objects(spark, {1: TABLES[1]}), words(spark, WORDS)).collect()}
    right, missing = rows["table", 1], rows["table", 2]
    assert (right.grits_top, right.grits_con, right.grits_loc, right.acc_con, right.f_skip, right.f_blank) == (1.0,) * 6
    assert (right.n_rows, right.n_cols, right.n_cells, right.n_spanning, right.n_header_rows) == (3, 2, 5, 1, 1)
    assert (missing.grits_top, missing.grits_con, missing.f_skip) == (0.0, 0.0, 0.0)
    assert (rows["all", None].n, rows["all", None].grits_top) == (2, 0.5)


def test_overlap_join_copies_wide_boxes_little(spark):
    from doctables.functions.spatial import DEFAULT_TILE, _tiles, overlap_join
    box = lambda p: tuple(p + c for c in ("x1", "y1", "x2", "y2"))
    side = lambda p: spark.range(300).selectExpr("id % 7 AS page", f"id AS {p}id", f"id % 90 * 10.0 AS {p}x1", f"id % 50 * 9.0 AS {p}y1",
                                                 f"id % 90 * 10.0 + 700 AS {p}x2", f"id % 50 * 9.0 + 6 AS {p}y2")
    a, b = side("a"), side("b")
    pairs = overlap_join(a, b, ["page"], box("a"), box("b"))
    overlap = "greatest(ax1, bx1) < least(ax2, bx2) AND greatest(ay1, by1) < least(ay2, by2)"
    assert pairs.count() == a.join(b, "page").where(overlap).count() > 0
    # A row of a table as wide as its page.
    assert len(spark.range(1).select(_tiles(F.lit(0.0), F.lit(1700.0), DEFAULT_TILE).alias("t")).first().t) <= 8
