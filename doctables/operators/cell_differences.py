"""Where the model's version of a table differs from the annotator's, cell by cell."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.portable import ship_by_value
from . import gridsim

_SCHEMA = ("table_id long, kind string, true_row int, true_col int, true_text string, "
           "pred_row int, pred_col int, pred_text string")
_NAMES = [field.split()[0] for field in _SCHEMA.split(", ")]


def _text_grid(cells: pd.DataFrame) -> np.ndarray:
    grid = np.full((cells["row"].max() + 1, cells["col"].max() + 1), "", object)
    grid[cells["row"], cells["col"]] = cells["text"]
    return grid


def _differences(cells: pd.DataFrame) -> pd.DataFrame:
    """Differences of one table, whose positions carry their ``origin``."""
    true, pred = (_text_grid(cells[cells["origin"] == origin]) for origin in ("annotator", "model"))
    # Equal texts get equal numbers, which compare much faster.
    codes = np.unique(np.concatenate([true.ravel(), pred.ravel()]).astype(str), return_inverse=True)[1]
    numbers = codes[:true.size].reshape(true.shape), codes[true.size:].reshape(pred.shape)
    rows, cols = gridsim.paired_lines(*numbers, lambda a, b: (a == b).astype(float))
    table, found = cells["table_id"].iloc[0], []
    for i, j in rows:
        found += [(table, "changed", i, k, true[i, k], j, m, pred[j, m]) for k, m in cols if true[i, k] != pred[j, m]]
    for side, (kind, grid) in enumerate((("missing", true), ("extra", pred))):
        alone = np.ones(grid.shape, bool)
        alone[np.ix_([r[side] for r in rows], [c[side] for c in cols])] = False
        none = (None, None, None)
        for r, c in np.argwhere(alone).tolist():
            own = (r, c, grid[r, c])
            found.append((table, kind, *own, *none) if side == 0 else (table, kind, *none, *own))
    return pd.DataFrame(found, columns=_NAMES).astype({c: "Int32" for c in _NAMES if c.endswith(("row", "col"))})


def table_cell_differences(grid: DataFrame) -> DataFrame:
    """(table_id, kind, true_row, true_col, true_text, pred_row, pred_col, pred_text), a row for each difference.

    ``grid`` has the positions of tables by the annotator (true) and the model
    (pred); tables of one of them only are left out.  Rows and columns are
    paired in order, so that the most texts are equal.  'changed' positions
    are in a paired row and column but differ; the others of the true table
    are 'missing', and those of the model's 'extra'.  Texts are compared
    exactly, and positions without a cell are ''.
    """
    both = grid.where("origin in ('annotator', 'model')").groupBy("table_id").agg(F.count_distinct("origin").alias("n")).where("n = 2")
    return (grid.join(both.select("table_id"), "table_id", "left_semi")
            .select("table_id", "origin", "row", "col", F.coalesce("text", F.lit("")).alias("text"))
            .groupBy("table_id").applyInPandas(_differences, _SCHEMA))


ship_by_value(__name__)
