"""The twelve numbers by which COCO tools sum up a detector: precision and recall by box size and detection limit.

Boxes are judged within one image and class, and counted over all images.
Only predictions that lie on some truth need matching, at each overlap
threshold and size range.  All others are false at every threshold, so they
are counted once for each size range.  A prediction's place among all of its
class is that count, corrected by the matched ones before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import boxes
from ..functions.running import running_sums
from .detection_eval import IOU_THRESHOLDS, N_RECALL_POINTS, interpolated_precision, reached_recall_point

#: Smallest and largest area in square pixels, ends included.
SIZES = {"all": (0.0, 1e10), "small": (0.0, 1024.0), "medium": (1024.0, 9216.0), "large": (9216.0, 1e10)}
LIMITS = (1, 10, 100)
_BOX = ["x1", "y1", "x2", "y2"]
_COUNTED, _ASIDE = 1, 2


def _within(area: Column, size: str) -> Column:
    return area.between(*SIZES[size])


def _matched(ranked: DataFrame, truth: DataFrame) -> DataFrame:
    """(image, class, query, size, t, hit) of every prediction that takes a truth; ``hit`` tells whether that one counts."""
    own = truth.select("image_id", "class_idx", "target_idx", *[F.col(c).alias("g" + c) for c in _BOX])
    pairs = ranked.join(own, ["image_id", "class_idx"]).withColumn("iou", boxes.iou(boxes.cols(), boxes.cols("g")))
    near = pairs.where(F.col("iou") >= min(IOU_THRESHOLDS)).groupBy("image_id", "class_idx", "place", "query_idx").agg(
        F.collect_list(F.struct("iou", F.col("target_idx").alias("g"), boxes.area(boxes.cols("g")).alias("area"))).alias("near"))
    images = near.groupBy("image_id", "class_idx").agg(F.array_sort(F.collect_list(F.struct("place", "query_idx", "near"))).alias("p"))
    sizes = F.array(*[F.struct(F.lit(s).alias("size"), F.lit(a).alias("least"), F.lit(b).alias("most")) for s, (a, b) in SIZES.items()])
    images = images.withColumn("s", F.explode(sizes)).withColumn("t", F.explode(F.array(*[F.lit(t) for t in IOU_THRESHOLDS])))

    def take(state: Column, x: Column) -> Column:
        free = F.filter(x["near"], lambda c: (c["iou"] >= F.col("t")) & ~F.array_contains(state["taken"], c["g"]))
        # Truths that count go before those set aside, then the larger overlap.
        best = F.array_max(F.transform(free, lambda c: F.struct(
            c["area"].between(F.col("s.least"), F.col("s.most")).alias("counted"), c["iou"].alias("iou"), c["g"].alias("g"))))
        hit = F.when(best.isNull(), 0).when(best["counted"], _COUNTED).otherwise(_ASIDE)
        return F.struct(F.when(best.isNull(), state["taken"]).otherwise(F.array_append(state["taken"], best["g"])).alias("taken"),
                        F.array_append(state["hits"], hit).alias("hits"))

    start = F.struct(F.array().cast("array<int>").alias("taken"), F.array().cast("array<int>").alias("hits"))
    hits = images.select("image_id", "class_idx", F.col("s.size").alias("size"), "t", "p", F.aggregate("p", start, take)["hits"].alias("hits"))
    hits = hits.select("image_id", "class_idx", "size", "t", F.explode(F.arrays_zip("p", "hits")).alias("z"))
    return hits.select("image_id", "class_idx", "size", "t", F.col("z.p.query_idx").alias("query_idx"), F.col("z.hits").alias("hit")).where("hit > 0")


def coco_summary(preds: DataFrame, truth: DataFrame) -> DataFrame:
    """One row: ``ap``, ``ap50``, ``ap75``, ``ap`` by size, ``ar1``, ``ar10``, ``ar100`` and ``ar`` by size.

    ``preds`` has (image_id, class_idx, query_idx, score) and a box, ``truth``
    (image_id, class_idx, target_idx) and a box.  Of each image and class, the
    100 predictions with the highest scores count.  For a size range, truths
    of other sizes are set aside.  A prediction takes one of them only if no
    other truth fits, and is then set aside too, like unmatched predictions of
    other sizes.  Classes without truth of a size have no part in its mean;
    without any, the value is -1.
    """
    place = F.row_number().over(Window.partitionBy("image_id", "class_idx").orderBy(F.desc("score"), "query_idx"))
    ranked = preds.join(truth.select("image_id").distinct(), "image_id", "left_semi").withColumn("place", place).where(F.col("place") <= max(LIMITS))
    order = [F.desc("score"), F.col("image_id"), F.col("query_idx")]
    area = boxes.area(boxes.cols())
    counted = ranked.withColumns({f"in_{s}": _within(area, s).cast("long") for s in SIZES})
    counted = running_sums(counted, ["class_idx"], order, [f"in_{s}" for s in SIZES])

    by_size = lambda prefix: F.coalesce(*[F.when(F.col("size") == s, F.col(f"{prefix}{s}")) for s in SIZES])
    hits = _matched(counted, truth).join(
        counted.select("image_id", "class_idx", "query_idx", "score", "place", *[f"{p}in_{s}" for s in SIZES for p in ("", "cum_")]),
        ["image_id", "class_idx", "query_idx"])
    hits = hits.select("image_id", "class_idx", "query_idx", "score", "place", "size", "t", by_size("cum_in_").alias("before"),
                       (F.col("hit") == _COUNTED).cast("long").alias("tp"),
                       ((F.col("hit") == _COUNTED) & (by_size("in_") == 0)).cast("long").alias("more"),
                       ((F.col("hit") == _ASIDE) & (by_size("in_") == 1)).cast("long").alias("fewer"))
    hits = running_sums(hits, ["class_idx", "size", "t"], order, ["tp", "more", "fewer"])

    sizes = F.array(*[F.when(_within(area, s), F.lit(s)) for s in SIZES])
    positives = truth.select("class_idx", F.explode(F.array_compact(sizes)).alias("size")).groupBy("class_idx", "size").agg(F.count("*").alias("positives"))
    found = hits.where("tp = 1").join(F.broadcast(positives), ["class_idx", "size"])
    precision = F.col("cum_tp") / (F.col("before") + F.col("cum_more") - F.col("cum_fewer"))
    keys = ["class_idx", "size", "t"]
    points = interpolated_precision(found.withColumns({"precision": precision, "k": reached_recall_point(F.col("cum_tp") / F.col("positives"))}), keys, "image_id")
    ap = points.groupBy(*keys).agg((F.sum("precision") / N_RECALL_POINTS).alias("ap"))
    recall = found.groupBy(*keys).agg(*[(F.count_if(F.col("place") <= d) / F.first("positives")).alias(f"ar{d}") for d in LIMITS])

    grid = positives.select("class_idx", "size", F.explode(F.array(*[F.lit(t) for t in IOU_THRESHOLDS])).alias("t"))
    grid = grid.join(ap, keys, "left").join(recall, keys, "left").na.fill(0.0)
    mean = lambda value, size, t=None: F.coalesce(F.avg(F.when(
        (F.col("size") == size) & (F.lit(True) if t is None else F.col("t") == t), F.col(value))), F.lit(-1.0))
    return grid.agg(mean("ap", "all").alias("ap"), mean("ap", "all", 0.5).alias("ap50"), mean("ap", "all", 0.75).alias("ap75"),
                    *[mean("ap", s).alias(f"ap_{s}") for s in ("small", "medium", "large")],
                    *[mean(f"ar{d}", "all").alias(f"ar{d}") for d in LIMITS],
                    *[mean("ar100", s).alias(f"ar_{s}") for s in ("small", "medium", "large")])
