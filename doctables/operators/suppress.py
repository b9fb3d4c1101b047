"""Order-dependent suppression of overlapping objects.

In score order, an object is dropped when its overlap with an object that
survived before it meets a threshold.  Whether an earlier object survived
depends on the ones before it, so an anti-join gives wrong answers on
chains; the rule is a fold over each group's score-sorted array, run in the
JVM.  Groups are bounded by the model's slot count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import boxes

_BOX = ["x1", "y1", "x2", "y2"]


def _measure(s, x, measure: str):
    sb, xb = boxes.fields(s), boxes.fields(x)
    inter = boxes.intersection(sb, xb)
    if measure == "later":
        den = boxes.area(xb)
    elif measure == "earlier":
        den = boxes.area(sb)
    elif measure == "iou":
        den = boxes.area(sb) + boxes.area(xb) - inter
    else:
        raise ValueError(f"unknown measure {measure!r}")
    return inter, den


def suppress_overlaps(objects: DataFrame, key: list[str], threshold: float,
                      measure: str = "later", tie: str = "query_idx") -> DataFrame:
    """Survivors of greedy suppression per ``key`` group, with their 0-based ``rank``.

    Objects are visited by score descending (``tie`` ascending on equal
    scores).  ``measure`` is the overlap share of the later box ('later'),
    of the earlier box ('earlier') or IoU; a zero denominator never
    suppresses.
    """
    payload = [c for c in objects.columns if c not in key]
    per = objects.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct(
        (-F.col("score")).alias("_k0"), F.col(tie).alias("_k1"),
        *[F.col(c) for c in payload]))).alias("_objs"))
    elem = per.schema["_objs"].dataType

    def step(acc, x):
        def hit(s):
            inter, den = _measure(s, x, measure)
            return (den > 0) & (inter / den >= threshold)
        return F.when(F.exists(acc, hit), acc).otherwise(F.array_append(acc, x))

    kept = per.select(*key, F.aggregate("_objs", F.array().cast(elem), step).alias("_kept"))
    return (kept.select(*key, F.posexplode("_kept").alias("rank", "_o"))
            .select(*key, F.col("rank").cast("int"), *[F.col("_o")[c].alias(c) for c in payload]))
