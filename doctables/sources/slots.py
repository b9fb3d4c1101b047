"""Decoding of detector and structure-model query slots.

Each model emits a fixed number of slots per image: class logits and a
normalised ``(cx, cy, w, h)`` box.  Decoding takes the softmax arg-max
class, drops 'no object' and below-threshold slots, and scales the box to
pixels.  All of it is column arithmetic inside whole-stage codegen; the
class table is a fixed lookup and is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import boxes, scores
from ..functions.lookup import class_thresholds

NO_OBJECT = "no object"
SLOT_BOX = ["x1", "y1", "x2", "y2"]


def clean_detection_slots(slots: DataFrame) -> DataFrame:
    """Error-free detector slots, re-delivered copies once."""
    return (slots.where(F.col("error").isNull())
            .dropDuplicates(["image_id", "query_idx", "scored_at"]))


def _pixel_box(box_col: str, width, height) -> list:
    b = F.col(box_col)
    x = boxes.cxcywh_to_xyxy(b[0].cast("double"), b[1].cast("double"),
                             b[2].cast("double"), b[3].cast("double"), width, height)
    return boxes.select_box(x)


def decode_slots(slots: DataFrame, classes: DataFrame, key: list[str], width, height) -> DataFrame:
    """Arg-max class, threshold and pixel box for every slot of ``slots``."""
    idx, prob = scores.top_class(F.col("logits"))
    scored = slots.select(*key, idx.alias("class_idx"), prob.alias("score"),
                          *_pixel_box("box", width, height))
    return (scored.join(classes, "class_idx")
            .where((F.col("label") != NO_OBJECT) & (F.col("score") >= F.col("threshold")))
            .select(*key, "label", "score", *SLOT_BOX))


def decode_detection_slots(slots: DataFrame, scans: DataFrame, model_classes: DataFrame) -> DataFrame:
    """Page-pixel table objects from detector slots (pages with a positive size)."""
    from .scans import page_sizes
    sized = clean_detection_slots(slots).join(page_sizes(scans), "image_id")
    return decode_slots(sized, class_thresholds(model_classes, "detection"),
                        ["image_id", "query_idx"], F.col("width"), F.col("height"))


def decode_structure_slots(slots: DataFrame, model_classes: DataFrame) -> DataFrame:
    """Crop-pixel structure objects (rows, columns, headers, spans, tables)."""
    return decode_slots(slots, class_thresholds(model_classes, "structure"),
                        ["crop_id", "query_idx"], F.col("crop_width"), F.col("crop_height"))


def foreground_slots(slots: DataFrame, n_real_classes: int = 6) -> DataFrame:
    """Every structure slot with its best real class and that class's probability."""
    idx, prob = scores.best_of(F.col("logits"), n_real_classes)
    return slots.select("crop_id", "query_idx", idx.alias("label_idx"), prob.alias("score"),
                        *_pixel_box("box", F.col("crop_width"), F.col("crop_height")))


def detection_slot_scores(slots: DataFrame, scans: DataFrame, n_real_classes: int = 2) -> DataFrame:
    """Every error-free detector slot with its best real class, score and pixel box."""
    from .scans import page_sizes
    sized = clean_detection_slots(slots).join(page_sizes(scans), "image_id")
    idx, prob = scores.best_of(F.col("logits"), n_real_classes)
    return sized.select("image_id", "query_idx", idx.alias("class_idx"), prob.alias("score"),
                        "logits", "box", "width", "height",
                        *_pixel_box("box", F.col("width"), F.col("height")))


def _decode_sql(table: str, model: str, key: str, width: str, height: str, source: str) -> str:
    return f"""
WITH s AS ({source}),
d AS (SELECT *, list_transform(logits, lambda x: CAST(x AS DOUBLE)) AS l FROM s),
m AS (SELECT *, list_max(l) AS mx FROM d),
p AS (SELECT *, CAST(list_position(l, mx) - 1 AS INTEGER) AS class_idx,
             1.0 / list_sum(list_transform(l, lambda x: exp(x - mx))) AS score FROM m)
SELECT {key}, query_idx, c.label, score,
       (CAST(box[1] AS DOUBLE) - CAST(box[3] AS DOUBLE) / 2) * {width} AS x1,
       (CAST(box[2] AS DOUBLE) - CAST(box[4] AS DOUBLE) / 2) * {height} AS y1,
       (CAST(box[1] AS DOUBLE) + CAST(box[3] AS DOUBLE) / 2) * {width} AS x2,
       (CAST(box[2] AS DOUBLE) + CAST(box[4] AS DOUBLE) / 2) * {height} AS y2
FROM p JOIN model_classes c ON c.model = '{model}' AND c.class_idx = p.class_idx
WHERE c.label <> 'no object' AND score >= c.threshold
"""


#: Reference SQL (DuckDB) for decoded detector slots.
DECODE_DETECTION_SLOTS_SQL = _decode_sql(
    "detection_slots", "detection", "image_id", "width", "height",
    """SELECT d_img.*, sc.width, sc.height FROM
         (SELECT DISTINCT image_id, query_idx, scored_at, logits, box FROM detection_slots WHERE error IS NULL) d_img
       JOIN scans sc ON sc.image_id = d_img.image_id AND sc.width > 0 AND sc.height > 0""")

#: Reference SQL (DuckDB) for decoded structure slots.
DECODE_STRUCTURE_SLOTS_SQL = _decode_sql(
    "structure_slots", "structure", "crop_id", "crop_width", "crop_height",
    "SELECT DISTINCT crop_id, query_idx, logits, box, crop_width, crop_height FROM structure_slots")

#: Reference SQL (DuckDB) for every structure slot scored by its best real class.
FOREGROUND_SLOTS_SQL = """
WITH d AS (SELECT DISTINCT crop_id, query_idx, list_transform(logits, lambda x: CAST(x AS DOUBLE)) AS l,
                  box, crop_width, crop_height FROM structure_slots),
m AS (SELECT *, list_max(l) AS mx, list_max(l[1:6]) AS best FROM d)
SELECT crop_id, query_idx, CAST(list_position(l[1:6], best) - 1 AS INTEGER) AS label_idx,
       exp(best - mx) / list_sum(list_transform(l, lambda x: exp(x - mx))) AS score,
       (CAST(box[1] AS DOUBLE) - CAST(box[3] AS DOUBLE) / 2) * crop_width AS x1,
       (CAST(box[2] AS DOUBLE) - CAST(box[4] AS DOUBLE) / 2) * crop_height AS y1,
       (CAST(box[1] AS DOUBLE) + CAST(box[3] AS DOUBLE) / 2) * crop_width AS x2,
       (CAST(box[2] AS DOUBLE) + CAST(box[4] AS DOUBLE) / 2) * crop_height AS y2
FROM m
"""
