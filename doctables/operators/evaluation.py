"""Table-structure evaluation: adjacency relations, grid similarity, summaries."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from ..functions.portable import ship_by_value
from ..session import materialize, materialize_in_place
from . import grid as _grid
from . import gridsim, structure

TRUTH, PRED = "annotator", "model"


def _paired_tables(cells: DataFrame) -> DataFrame:
    """table_id of tables that have cells from both origins."""
    return (cells.groupBy("table_id").agg(F.countDistinct("origin").alias("n"))
            .where(F.col("n") == 2).select("table_id"))


def markup_adjacency_scores(cells: DataFrame, tables: DataFrame | None = None) -> DataFrame:
    """Adjacency precision/recall/F of model vs annotator cells, with and without blanks.

    Scores ``tables``, or else the tables with cells from both origins.
    """
    cells = cells.where(F.col("origin").isin(TRUTH, PRED))
    tables = _paired_tables(cells) if tables is None else tables
    cells = cells.join(tables, "table_id", "left_semi")
    g = _grid.cells_to_grid(cells)
    out = None
    for suffix, skip in (("skip", True), ("blank", False)):
        rel = _grid.adjacency_relations(cells, g, skip_blanks=skip)
        truth = rel.where(F.col("origin") == TRUTH).drop("origin")
        pred = rel.where(F.col("origin") == PRED).drop("origin")
        s = _grid.relation_scores(truth, pred, tables, ["table_id"])
        s = s.select("table_id", *[F.col(c).alias(f"{c}_{suffix}") for c in ("precision", "recall", "f")])
        out = s if out is None else out.join(s, "table_id")
    return out.select("table_id", "precision_skip", "recall_skip", "f_skip",
                      "precision_blank", "recall_blank", "f_blank")


def metrics_summary(scores: DataFrame, cells: DataFrame,
                    metrics: tuple[str, ...] = ("f_skip", "f_blank", "precision_skip", "recall_skip")) -> DataFrame:
    """Count and unweighted means of the scores over simple, complex and all tables.

    A table is complex when its annotator markup has a cell covering more
    than one position.  One aggregate computes all three groups, so the three
    rows exist even when a group is empty (means then null).
    """
    complex_ = (cells.where(F.col("origin") == TRUTH)
                .groupBy("table_id")
                .agg(F.max(F.size("row_nums") * F.size("column_nums") > 1).alias("is_complex")))
    j = scores.join(complex_, "table_id", "left").fillna(False, ["is_complex"])
    aggs = []
    for g, cond in (("simple", ~F.col("is_complex")), ("complex", F.col("is_complex")), ("all", F.lit(True))):
        aggs.append(F.count_if(cond).alias(f"{g}__n"))
        aggs += [F.avg(F.when(cond, F.col(m))).alias(f"{g}__{m}") for m in metrics]
    wide = j.agg(*aggs)
    body = ", ".join(f"'{g}', {g}__n, " + ", ".join(f"{g}__{m}" for m in metrics)
                     for g in ("simple", "complex", "all"))
    return wide.selectExpr(f"stack(3, {body}) as (`group`, n, {', '.join(metrics)})")


# -- grid similarity -------------------------------------------------------------

#: What is compared at each position: its cell's relative span (topology), text (content) or box (location).
FEATURES = {"top": "rel_span", "con": "text", "loc": "box"}


def _dense(part: pd.DataFrame, n_rows: int, n_cols: int, feature: str) -> np.ndarray:
    if feature != "text":
        g = np.zeros((n_rows, n_cols, 4))
        for r, c, span in zip(part["row"], part["col"], part[feature]):
            if 0 <= r < n_rows and 0 <= c < n_cols:
                g[r, c] = span
    else:
        g = np.full((n_rows, n_cols), "", dtype=object)
        for r, c, t in zip(part["row"], part["col"], part["text"]):
            if 0 <= r < n_rows and 0 <= c < n_cols:
                g[r, c] = "" if t is None else t
    return g


def _score_pair(pdf: pd.DataFrame) -> pd.DataFrame:
    """Similarity of one table's true and predicted grids, by each feature that the positions carry."""
    row = {"table_id": int(pdf["table_id"].iloc[0])}
    sides = []
    for side in ("t", "p"):
        part = pdf[pdf["side"] == side]
        sides.append((part, *(int(part[n].max()) if len(part) else 0 for n in ("n_rows", "n_cols"))))
    for label, feature in FEATURES.items():
        if feature in pdf:
            s = gridsim.grid_similarity(*(_dense(*side, feature) for side in sides), "text" if feature == "text" else "box")
            row |= {f"grits_{label}": s["f"], f"grits_precision_{label}": s["precision"],
                    f"grits_recall_{label}": s["recall"], f"grits_upper_bound_{label}": s["upper_bound"]}
    return pd.DataFrame([row])


def grid_similarity_scores(truth_cells: DataFrame, pred_cells: DataFrame, key: str = "table_id") -> DataFrame:
    """GriTS topology and content per table from two cell tables keyed by ``key``; location if cells have a ``box``.

    Grid positions of both sides are shuffled by table and each pair is
    scored in one grouped pandas call; a table's groups are bounded by its
    cell count.  Scoring takes long for few bytes, so it runs at once in all
    partitions, which an adaptive plan would merge into a few.  ``acc_con`` is 1 when the content score is exactly 1.
    """
    parts = []
    extra = ("box",) if "box" in truth_cells.columns else ()
    for side, cells in (("t", truth_cells), ("p", pred_cells)):
        c = cells.withColumn("origin", F.lit(side))
        g = _grid.cells_to_grid(c, [key, "origin"], extra)
        ext = _grid.table_extent(c, [key, "origin"])
        parts.append(g.join(ext, [key, "origin"]).select(
            F.col(key).alias("table_id"), F.col("origin").alias("side"), "row", "col", "text",
            "rel_span", "n_rows", "n_cols", *extra))
    both = parts[0].unionByName(parts[1])
    schema = StructType([StructField("table_id", LongType()), *[
        StructField(f"{name}_{label}", DoubleType()) for label, feature in FEATURES.items() if feature in both.columns
        for name in ("grits", "grits_precision", "grits_recall", "grits_upper_bound")]])
    scored = materialize_in_place(both.groupBy("table_id").applyInPandas(_score_pair, schema))
    return scored.withColumn("acc_con", (F.col("grits_con") == 1.0).cast("double"))


def markup_grid_similarity(cells: DataFrame) -> DataFrame:
    """GriTS topology and content of model vs annotator markup per table."""
    cells = materialize(cells)  # parsed once for all steps below
    tables = _paired_tables(cells)
    c = cells.join(tables, "table_id", "left_semi")
    return grid_similarity_scores(c.where(F.col("origin") == TRUTH).drop("origin"),
                                  c.where(F.col("origin") == PRED).drop("origin"))


# -- recognised structure against annotated structure ---------------------------------

STRUCTURE_METRICS = ("grits_top", "grits_con", "grits_loc", "acc_con", "f_skip", "f_blank")


def evaluate_structure(truth: DataFrame, objects: DataFrame, tokens: DataFrame) -> DataFrame:
    """Recognised structure of each annotated crop against its annotated structure.

    ``truth`` and ``objects`` are structure objects, ``tokens`` crop tokens.
    Both sides go through the same recognition, each with its strongest table
    of the crop.  Rows of ``scope`` 'table' give one crop each: similarity of
    the grids by topology, content and location, adjacency with blanks skipped
    and kept, and the shape of the true table.  The rows 'simple', 'complex'
    (tables with a true spanning cell) and 'all' give counts and means.
    """
    crops = materialize(truth.select("crop_id").distinct())
    strongest = Window.partitionBy("crop_id").orderBy(F.col("score").desc(), "query_idx")

    def of(side: str, df: DataFrame) -> DataFrame:
        return df.join(crops, "crop_id", "left_semi").withColumn("crop_id", F.struct(F.lit(side).alias("origin"), "crop_id"))

    both = of(TRUTH, truth).unionByName(of(PRED, objects))
    tables = (both.where(F.col("label") == "table").withColumn("n", F.row_number().over(strongest))
              .where("n = 1").drop("n"))
    rec = structure.recognize(both.where(F.col("label") != "table").unionByName(tables),
                              of(TRUTH, tokens).unionByName(of(PRED, tokens)), "evaluate")
    cells = materialize_in_place(rec.cells.select(
        F.col("crop_id.crop_id").alias("table_id"), F.col("crop_id.origin").alias("origin"), "cell_idx", "row_nums",
        "column_nums", "is_header", "text", F.array("x1", "y1", "x2", "y2").alias("box")))
    true_cells, pred_cells = (cells.where(F.col("origin") == o).drop("origin") for o in (TRUTH, PRED))
    ids = crops.withColumnRenamed("crop_id", "table_id")
    shapes = true_cells.groupBy("table_id").agg(
        (F.max(F.array_max("row_nums")) + 1).alias("n_rows"), (F.max(F.array_max("column_nums")) + 1).alias("n_cols"),
        F.count(F.lit(1)).alias("n_cells"), F.count_if(F.size("row_nums") * F.size("column_nums") > 1).alias("n_spanning"),
        F.size(F.array_distinct(F.flatten(F.collect_list(F.when(F.col("is_header"), F.col("row_nums")))))).alias("n_header_rows"))
    shape = ["n_rows", "n_cols", "n_cells", "n_spanning", "n_header_rows"]
    scores = materialize(
        ids.join(grid_similarity_scores(true_cells, pred_cells), "table_id", "left").fillna(1.0)
        .join(markup_adjacency_scores(cells.drop("box"), ids), "table_id")
        .join(shapes, "table_id", "left").fillna(0, shape)
        .select("table_id", *STRUCTURE_METRICS, *[F.col(c).cast("long").alias(c) for c in shape]))
    means = metrics_summary(scores, cells, STRUCTURE_METRICS).withColumnRenamed("group", "scope")
    return (scores.select(F.lit("table").alias("scope"), F.col("table_id").alias("crop_id"), F.lit(1).cast("long").alias("n"),
                          *STRUCTURE_METRICS, *shape)
            .unionByName(means, allowMissingColumns=True))


ship_by_value(__name__)
ship_by_value(gridsim.__name__)
