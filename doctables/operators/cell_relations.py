"""Which cells of an annotated table are neighbours, how far apart they are, and where they face each other.

A table's structure is one group of boxes, so everything here is partitioned
by crop once: grid positions, cells, their words and their neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import boxes
from ..session import dealt

_BOX = ["x1", "y1", "x2", "y2"]
COLUMN_CLASS, ROW_CLASS, SPAN_CLASSES = 1, 2, (4, 5)
#: Width in pixels of the box that connects two neighbours.
CONNECTOR = 6.0


def truth_cells(truth: DataFrame) -> DataFrame:
    """(crop_id, cell): the cells of each crop in ``truth``, the objects of annotated tables.

    A grid position is where a row and a column overlap.  Positions that are
    more than half covered by a spanning cell or projected header form one
    cell, with the one of the lowest ``obj_idx`` where several cover them.
    ``cell`` has its first position (``row``, ``col``), last row and column,
    hull and ``positions``.
    """
    def sorted_objects(classes: tuple[int, ...], *order: Column) -> Column:
        keys = [o.alias(f"k{i}") for i, o in enumerate(order)]
        return F.array_sort(F.collect_list(F.when(F.col("class_idx").isin(*classes), F.struct(*keys, "obj_idx", *_BOX))))

    crops = truth.groupBy("crop_id").agg(
        sorted_objects((ROW_CLASS,), F.col("y1") + F.col("y2")).alias("rows"),
        sorted_objects((COLUMN_CLASS,), F.col("x1") + F.col("x2")).alias("cols"),
        sorted_objects(SPAN_CLASSES).alias("spans"))
    grid = (crops.select("crop_id", "cols", "spans", F.posexplode("rows").alias("row", "r"))
            .select("crop_id", "spans", "row", "r", F.posexplode("cols").alias("col", "c"))
            .select("crop_id", "spans", "row", "col",
                    F.greatest("r.x1", "c.x1").alias("x1"), F.greatest("r.y1", "c.y1").alias("y1"),
                    F.least("r.x2", "c.x2").alias("x2"), F.least("r.y2", "c.y2").alias("y2"))
            .where("x1 < x2 and y1 < y2"))
    span = F.get(F.filter("spans", lambda s: boxes.iob(boxes.cols(), boxes.fields(s)) > 0.5), F.lit(0))["obj_idx"]
    grid = grid.withColumn("span", span)
    alone = [F.when(F.col("span").isNull(), F.col(c)).alias(f"own_{c}") for c in ("row", "col")]
    cells = grid.groupBy("crop_id", "span", *alone).agg(
        F.min(F.struct("row", "col")).alias("first"), F.max("row").alias("last_row"), F.max("col").alias("last_col"),
        *[F.min(c).alias(c) for c in _BOX[:2]], *[F.max(c).alias(c) for c in _BOX[2:]],
        F.collect_list(F.struct("row", "col")).alias("positions"))
    return cells.select("crop_id", F.struct("first.*", "last_row", "last_col", *_BOX, "positions").alias("cell"))


def cells_with_text(cells: DataFrame, tokens: DataFrame) -> DataFrame:
    """The rows of :func:`truth_cells` that hold words.

    A word belongs to the cell that covers most of it, the topmost and then
    the leftmost of several.  Words without text or outside all cells don't count.
    """
    # Words are small when shuffled, but their rows with cells are not: merged partitions would fill a task's memory.
    words = dealt(tokens.where(F.col("text") != "").select("crop_id", "span_num", *[F.col(c).alias("t" + c) for c in _BOX]), "crop_id")
    cell = boxes.fields(F.col("cell"))
    shared = words.join(cells, "crop_id").withColumn("shared", boxes.intersection(boxes.cols("t"), cell)).where("shared > 0")
    order = F.struct("shared", *[-F.col(f"cell.{c}") for c in ("y1", "x1", "row", "col")])
    return (shared.groupBy("crop_id", "span_num").agg(F.max_by("cell", order).alias("cell"))
            .groupBy("crop_id", "cell.row", "cell.col").agg(F.any_value("cell").alias("cell")).select("crop_id", "cell"))


def cell_neighbours(truth: DataFrame, tokens: DataFrame) -> DataFrame:
    """(crop_id, from_row, from_col, to_row, to_col, direction, gap, x1, y1, x2, y2): neighbouring cells with text.

    The neighbours of a cell are the next cells with text to the right in each
    of its rows ('H') and below in each of its columns ('V').  ``gap`` is the
    number of positions between them, the fewest where they meet in several
    rows or columns.  The box leads from one's edge to the other's, along the
    middle of what they share; its ends are swapped where the cells overlap.
    """
    full = cells_with_text(truth_cells(truth), tokens)
    placed = full.select("crop_id", "cell", F.explode("cell.positions").alias("at"))
    half = CONNECTOR / 2
    found = []
    for direction, lane, along, (near, far), (low, high) in (
            ("H", "row", "col", ("x1", "x2"), ("y1", "y2")), ("V", "col", "row", ("y1", "y2"), ("x1", "x2"))):
        lanes = placed.groupBy("crop_id", f"at.{lane}").agg(F.array_sort(F.collect_list(
            F.struct(F.col(f"at.{along}").alias("place"), "cell"))).alias("line"))
        pairs = lanes.select("crop_id", "line", F.explode(F.array_distinct("line.cell")).alias("a"))
        pairs = pairs.select("crop_id", "a", F.get(F.filter(
            "line", lambda p: p["place"] > F.col(f"a.last_{along}")), F.lit(0)).alias("next")).where("next is not null")
        middle = (F.greatest(f"a.{low}", f"next.cell.{low}") + F.least(f"a.{high}", f"next.cell.{high}")) / 2
        box = {near: F.col(f"a.{far}"), far: F.col(f"next.cell.{near}"), low: middle - half, high: middle + half}
        found.append(pairs.select(
            "crop_id", F.col("a.row").alias("from_row"), F.col("a.col").alias("from_col"),
            F.col("next.cell.row").alias("to_row"), F.col("next.cell.col").alias("to_col"), F.lit(direction).alias("direction"),
            (F.col("next.place") - F.col(f"a.last_{along}") - 1).alias("gap"), *[box[c].alias(c) for c in _BOX]))
    return found[0].unionByName(found[1]).groupBy("crop_id", "from_row", "from_col", "to_row", "to_col", "direction").agg(
        F.min("gap").alias("gap"), *[F.any_value(c).alias(c) for c in _BOX])
