"""Joins against small lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest lookup table that is broadcast to every task.
MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only when it is proven to hold at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger table is returned
    unhinted, so the planner falls back to a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def class_thresholds(model_classes: DataFrame, model: str) -> DataFrame:
    """(class_idx, label, threshold) of one model, broadcast when small."""
    return bounded_broadcast(
        model_classes.where(F.col("model") == model)
        .select("class_idx", "label", "threshold")
        .dropDuplicates(["class_idx"]))
