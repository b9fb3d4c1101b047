"""Table detections per page: fusion of two detectors, crops and reports.

Detector A is a layout model (its table boxes come from
:func:`doctables.sources.layout.layout_table_boxes`); detector B regresses
boxes from query slots (:func:`doctables.sources.slots.decode_detection_slots`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import boxes

FUSE_IOU = 0.7
CROP_PADDING = 10.0

_BOX = ["x1", "y1", "x2", "y2"]


def fuse_detections(a: DataFrame, b: DataFrame, iou_threshold: float = FUSE_IOU) -> DataFrame:
    """Greedy one-to-one fusion of A and B boxes per page.

    A boxes are visited in ``det_idx`` order; each takes the not yet taken B
    box with the highest IoU >= threshold (lowest ``query_idx`` on ties).  A
    match becomes the hull of both with the mean score and B's label.  The
    greedy choice depends on earlier choices, so it is a fold over each
    page's A array carrying the taken set.  Both sides are grouped by
    ``image_id`` and joined on it, which keeps one hash partitioning for the
    whole operator.
    """
    a_pages = a.groupBy("image_id").agg(F.array_sort(F.collect_list(F.struct(
        "det_idx", "x1", "y1", "x2", "y2", "score", "label"))).alias("A"))
    b_pages = b.groupBy("image_id").agg(F.array_sort(F.collect_list(F.struct(
        "query_idx", "x1", "y1", "x2", "y2", "score", "label"))).alias("B"))
    pages = a_pages.join(b_pages, "image_id", "full").select(
        "image_id",
        F.coalesce("A", F.array().cast(a_pages.schema["A"].dataType)).alias("A"),
        F.coalesce("B", F.array().cast(b_pages.schema["B"].dataType)).alias("B"))

    match_type = "array<struct<q:int,iou:double>>"

    def step(acc, x):
        ab = boxes.fields(x)
        cands = F.filter(
            F.transform(acc["B"], lambda y: F.struct(
                boxes.iou(ab, boxes.fields(y)).alias("iou"), (-y["query_idx"]).alias("nq"),
                y["query_idx"].alias("q"))),
            lambda c: (c["iou"] >= iou_threshold) & ~F.array_contains(acc["used"], c["q"]))
        best = F.array_max(cands)
        found = F.size(cands) > 0
        return F.struct(
            acc["B"].alias("B"),
            F.when(found, F.array_append(acc["used"], best["q"])).otherwise(acc["used"]).alias("used"),
            F.array_append(acc["m"], F.struct(
                F.when(found, best["q"]).alias("q"),
                F.when(found, best["iou"]).otherwise(F.lit(0.0)).alias("iou"))).alias("m"))

    init = F.struct(F.col("B").alias("B"), F.array().cast("array<int>").alias("used"),
                    F.array().cast(match_type).alias("m"))
    folded = pages.select("image_id", "A", "B", F.aggregate("A", init, step).alias("s"))
    folded = folded.select("image_id", "A", "B", F.col("s.used").alias("used"), F.col("s.m").alias("m"))

    b_by_q = "map_from_entries(transform(B, y -> struct(y.query_idx, y)))"
    a_rows = folded.select(
        "image_id",
        F.posexplode(F.arrays_zip("A", "m")).alias("det_idx", "z"),
        F.expr(b_by_q).alias("bq"))
    a_rows = a_rows.select(
        "image_id", F.col("det_idx").cast("int"), F.col("z.A").alias("a"),
        F.col("z.m").alias("m"), F.element_at("bq", F.col("z.m.q")).alias("bm"))
    matched = F.col("bm").isNotNull()
    hull = boxes.hull(boxes.fields(F.col("a")), boxes.fields(F.col("bm")))
    a_out = a_rows.select(
        "image_id", "det_idx",
        F.when(matched, F.lit("both")).otherwise(F.lit("a")).alias("source"),
        F.when(matched, F.col("bm.label")).otherwise(F.col("a.label")).alias("label"),
        F.when(matched, (F.col("a.score") + F.col("bm.score")) / 2).otherwise(F.col("a.score")).alias("score"),
        F.col("m.iou").alias("iou"),
        *[F.when(matched, h).otherwise(F.col("a")[n]).alias(n) for h, n in zip(hull, _BOX)])

    leftover = folded.select(
        "image_id", F.size("A").alias("n_a"),
        F.filter("B", lambda y: ~F.array_contains(F.col("used"), y["query_idx"])).alias("rest"))
    b_out = leftover.select("image_id", "n_a", F.posexplode("rest").alias("pos", "b")).select(
        "image_id", (F.col("n_a") + F.col("pos")).cast("int").alias("det_idx"),
        F.lit("b").alias("source"), F.col("b.label").alias("label"),
        F.col("b.score").alias("score"), F.lit(0.0).alias("iou"),
        *[F.col("b")[n].alias(n) for n in _BOX])
    return a_out.unionByName(b_out)


def crop_windows(fused: DataFrame, pages: DataFrame, padding: float = CROP_PADDING,
                 method: str = "combined") -> DataFrame:
    """Padded crop window of every detection, clamped to its page.

    ``pages`` needs image_id, stem, width and height.  ``crop_name`` names
    the crop file: ``{stem}_{method}_table_{det_idx}``.
    """
    j = fused.join(pages.select("image_id", "stem", "width", "height"), "image_id")

    def clamp(c, hi):
        return F.least(F.greatest(c, F.lit(0.0)), hi.cast("double"))

    return j.select(
        "image_id", "det_idx",
        F.concat(F.col("stem"), F.lit(f"_{method}_table_"), F.col("det_idx").cast("string")).alias("crop_name"),
        clamp(F.col("x1") - padding, F.col("width")).alias("wx1"),
        clamp(F.col("y1") - padding, F.col("height")).alias("wy1"),
        clamp(F.col("x2") + padding, F.col("width")).alias("wx2"),
        clamp(F.col("y2") + padding, F.col("height")).alias("wy2"),
        (F.col("label") == "table rotated").alias("rotated"))


def crops_by_method(a: DataFrame, b: DataFrame, fused: DataFrame, pages: DataFrame) -> DataFrame:
    """Crop windows of the layout model ('a'), the detector ('b') and both fused ('combined').

    The detector's boxes are numbered by ``query_idx`` within their page.
    """
    by_slot = Window.partitionBy("image_id").orderBy("query_idx")
    b = b.withColumn("det_idx", (F.row_number().over(by_slot) - 1).cast("int"))
    windows = [crop_windows(df, pages, method=m).select(F.lit(m).alias("method"), "*")
               for m, df in (("a", a), ("b", b), ("combined", fused))]
    return windows[0].unionByName(windows[1]).unionByName(windows[2])


def write_crops(crops: DataFrame, path: str) -> None:
    """Store :func:`crops_by_method` with one folder for each method."""
    crops.write.mode("overwrite").partitionBy("method").parquet(path)


def read_crops(spark: SparkSession, path: str, method: str) -> DataFrame:
    """The stored crops of one method; raises ValueError if there are none."""
    crops = spark.read.parquet(path).where(F.col("method") == method)
    if crops.isEmpty():
        raise ValueError(f"no crops of method {method!r} in {path}")
    return crops


def primary_table(decoded: DataFrame) -> DataFrame:
    """Per page the decoded table with the highest score (lowest query_idx on ties)."""
    cols = ["query_idx", "label", "score", *_BOX]
    best = F.max_by(F.struct(*cols), F.struct(F.col("score"), (-F.col("query_idx")).alias("nq")))
    return decoded.groupBy("image_id").agg(best.alias("t")).select("image_id", "t.*")


def detection_stats(pages: DataFrame, methods: dict[str, DataFrame]) -> DataFrame:
    """Per method: tables, pages with and without tables, mean tables per page with any.

    Per-page counts of every method are left-joined to the page list on
    image_id (one partitioning), then a single aggregate counts everything
    and ``stack`` turns the per-method columns into rows.
    """
    j = pages.select("image_id").distinct()
    names = list(methods)
    for i, name in enumerate(names):
        counts = methods[name].groupBy("image_id").agg(F.count(F.lit(1)).alias(f"_n{i}"))
        j = j.join(counts, "image_id", "left")
    aggs = [F.count(F.lit(1)).alias("_pages")]
    for i in range(len(names)):
        aggs += [F.coalesce(F.sum(f"_n{i}"), F.lit(0)).cast("bigint").alias(f"_t{i}"),
                 F.count_if(F.col(f"_n{i}") > 0).alias(f"_w{i}")]
    totals = j.agg(*aggs)
    stack = ", ".join(f"'{n}', _t{i}, _w{i}" for i, n in enumerate(names))
    rows = totals.selectExpr("_pages", f"stack({len(names)}, {stack}) as (method, tables, pages_with)")
    return rows.select(
        "method", "tables", "pages_with",
        (F.col("_pages") - F.col("pages_with")).alias("pages_without"),
        F.when(F.col("pages_with") > 0, F.col("tables") / F.col("pages_with"))
        .otherwise(F.lit(0.0)).alias("mean_per_page"))


def fusion_stats(fused: DataFrame) -> DataFrame:
    """Fused detections by source per page, plus an overall row (image_id null)."""
    return (fused.rollup("image_id")
            .agg(F.count_if(F.col("source") == "both").alias("n_both"),
                 F.count_if(F.col("source") == "a").alias("n_a"),
                 F.count_if(F.col("source") == "b").alias("n_b"),
                 F.count(F.lit(1)).alias("total")))


def detector_agreement(pages: DataFrame, a: DataFrame, b: DataFrame) -> DataFrame:
    """Pages where both detectors, only A, only B or neither found a table."""
    fa = a.select("image_id").distinct().withColumn("_a", F.lit(True))
    fb = b.select("image_id").distinct().withColumn("_b", F.lit(True))
    j = pages.select("image_id").distinct().join(fa, "image_id", "left").join(fb, "image_id", "left")
    ha, hb = F.col("_a").isNotNull(), F.col("_b").isNotNull()
    return j.agg(F.count_if(ha & hb).alias("both"), F.count_if(ha & ~hb).alias("only_a"),
                 F.count_if(~ha & hb).alias("only_b"), F.count_if(~ha & ~hb).alias("neither"))


def box_overlaps(a: DataFrame, b: DataFrame) -> DataFrame:
    """Four overlap measures for every (A box, B box) pair on the same page.

    An equi-join on image_id; a page has only a handful of boxes per
    detector, so the pairs stay small.
    """
    pa = a.select("image_id", "det_idx", *[F.col(c).alias("a_" + c) for c in _BOX])
    pb = b.select("image_id", "query_idx", *[F.col(c).alias("b_" + c) for c in _BOX])
    j = pa.join(pb, "image_id")
    ab, bb = boxes.cols("a_"), boxes.cols("b_")
    # greatest/least skip nulls, so a box with a missing coordinate gets no measures at all.
    known = F.lit(True)
    for c in (*ab, *bb):
        known = known & c.isNotNull()

    def measure(m):
        return F.when(known, m)
    return j.select("image_id", "det_idx", "query_idx",
                    measure(boxes.iou(ab, bb)).alias("iou"), measure(boxes.hull_iou(ab, bb)).alias("hull_iou"),
                    measure(boxes.iob(ab, bb)).alias("iob"), measure(boxes.giou(ab, bb)).alias("giou"))


def validate_unit_boxes(elements: DataFrame) -> DataFrame:
    """Reason a layout element's box is not a valid unit-square box, or null."""
    bb = F.col("bbox")
    shape_bad = bb.isNull() | (F.size(bb) != 4) | F.exists(bb, lambda v: v.isNull())
    x1, y1, x2, y2 = (bb[i] for i in range(4))
    reason = (F.when(shape_bad, F.lit("shape"))
              .when((x2 <= x1) | (y2 <= y1), F.lit("extent"))
              .when((x1 < 0) | (y1 < 0), F.lit("origin"))
              .when((x2 > 1) | (y2 > 1), F.lit("outside")))
    distinct = elements.select("image_id", "reading_order", "label", "bbox", "text").distinct()
    return distinct.select("image_id", "reading_order", "label",
                           reason.isNull().alias("is_valid"), reason.alias("reason"))


def tokens_in_boxes(containers: DataFrame, tokens: DataFrame, key: list[str],
                    min_share: float = 0.5) -> DataFrame:
    """(container key, token) pairs where the token lies mostly inside the container.

    An equi-join on image_id with the containment share as residual filter;
    zero-area tokens never belong.
    """
    c = containers.select(*key, *[F.col(n).alias("c_" + n) for n in _BOX])
    t = tokens.select("image_id", "span_num", "text", *[F.col(n).cast("double").alias("t_" + n) for n in _BOX])
    j = c.join(t, "image_id")
    tb, cb = boxes.cols("t_"), boxes.cols("c_")
    share = boxes.iob(tb, cb)
    return j.where((boxes.area(tb) > 0) & (share >= min_share)).select(*key, "span_num", "text")


def table_word_density(fused: DataFrame, tokens: DataFrame) -> DataFrame:
    """Tokens and characters lying mostly inside each fused detection (0 when none)."""
    inside = tokens_in_boxes(fused, tokens, ["image_id", "det_idx"])
    counts = inside.groupBy("image_id", "det_idx").agg(
        F.count(F.lit(1)).alias("n_tokens"), F.sum(F.char_length("text")).alias("n_chars"))
    return (fused.select("image_id", "det_idx").join(counts, ["image_id", "det_idx"], "left")
            .select("image_id", "det_idx",
                    F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
                    F.coalesce("n_chars", F.lit(0)).cast("bigint").alias("n_chars")))


def page_detection_json(fused: DataFrame, pages: DataFrame) -> DataFrame:
    """One JSON array of a page's fused detections (label, score, bbox, source)."""
    per = fused.groupBy("image_id").agg(F.array_sort(F.collect_list(F.struct(
        "det_idx", "label", "score", F.array(*_BOX).alias("bbox"), "source"))).alias("d"))
    j = per.join(pages.select("image_id", "stem"), "image_id")
    return j.select("image_id", "stem", F.to_json(F.transform(
        "d", lambda d: F.struct(d["label"].alias("label"), d["score"].alias("score"),
                                d["bbox"].alias("bbox"), d["source"].alias("source")))).alias("json"))


def _detection_sql():
    from ..sources.layout import LAYOUT_TABLE_BOXES_SQL
    from ..sources.scans import INGEST_SCANS_SQL
    from ..sources.slots import DECODE_DETECTION_SLOTS_SQL
    return LAYOUT_TABLE_BOXES_SQL, INGEST_SCANS_SQL, DECODE_DETECTION_SLOTS_SQL


_A_SQL, _PAGES_SQL, _B_SQL = _detection_sql()

#: Reference SQL (DuckDB) for the best detector table per page.
PRIMARY_TABLE_PER_PAGE_SQL = f"""
WITH b AS ({_B_SQL})
SELECT image_id, query_idx, label, score, x1, y1, x2, y2 FROM (
  SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY score DESC, query_idx) AS rn FROM b) WHERE rn = 1
"""

#: Reference SQL (DuckDB) for layout element box validation.
VALIDATE_LAYOUT_BOXES_SQL = """
WITH d AS (SELECT DISTINCT image_id, reading_order, label, bbox, text FROM layout_elements),
r AS (SELECT *, CASE
  WHEN bbox IS NULL OR len(bbox) <> 4 OR list_count(bbox) <> 4 THEN 'shape'
  WHEN bbox[3] <= bbox[1] OR bbox[4] <= bbox[2] THEN 'extent'
  WHEN bbox[1] < 0 OR bbox[2] < 0 THEN 'origin'
  WHEN bbox[3] > 1 OR bbox[4] > 1 THEN 'outside' END AS reason FROM d)
SELECT image_id, reading_order, label, reason IS NULL AS is_valid, reason FROM r
"""

#: Reference SQL (DuckDB) for detector agreement per page.
DETECTOR_AGREEMENT_SQL = f"""
WITH RECURSIVE a AS ({_A_SQL}), b AS ({_B_SQL}), p AS ({_PAGES_SQL}),
f AS (SELECT p.image_id, p.image_id IN (SELECT image_id FROM a) AS ha, p.image_id IN (SELECT image_id FROM b) AS hb FROM p)
SELECT count(*) FILTER (WHERE ha AND hb) AS both, count(*) FILTER (WHERE ha AND NOT hb) AS only_a,
       count(*) FILTER (WHERE hb AND NOT ha) AS only_b, count(*) FILTER (WHERE NOT ha AND NOT hb) AS neither
FROM f
"""

#: Reference SQL (DuckDB) for overlap measures of every layout/detector box pair.
DETECTOR_BOX_OVERLAPS_SQL = f"""
WITH RECURSIVE a AS ({_A_SQL}), b AS ({_B_SQL}),
j AS (
  SELECT a.image_id, a.det_idx, b.query_idx,
         greatest(least(a.x2, b.x2) - greatest(a.x1, b.x1), 0) * greatest(least(a.y2, b.y2) - greatest(a.y1, b.y1), 0) AS i,
         (a.x2 - a.x1) * (a.y2 - a.y1) AS area_a, (b.x2 - b.x1) * (b.y2 - b.y1) AS area_b,
         (greatest(a.x2, b.x2) - least(a.x1, b.x1)) * (greatest(a.y2, b.y2) - least(a.y1, b.y1)) AS hull,
         coalesce(a.x1 IS NOT NULL AND a.y1 IS NOT NULL AND a.x2 IS NOT NULL AND a.y2 IS NOT NULL
                  AND b.x1 IS NOT NULL AND b.y1 IS NOT NULL AND b.x2 IS NOT NULL AND b.y2 IS NOT NULL, false) AS known
  FROM a JOIN b ON a.image_id = b.image_id),
k AS (SELECT *, area_a + area_b - i AS u FROM j WHERE known),
n AS (SELECT image_id, det_idx, query_idx FROM j WHERE NOT known)
SELECT image_id, det_idx, query_idx, NULL::DOUBLE AS iou, NULL::DOUBLE AS hull_iou, NULL::DOUBLE AS iob,
       NULL::DOUBLE AS giou FROM n
UNION ALL
SELECT image_id, det_idx, query_idx,
       CASE WHEN u = 0 THEN 0 ELSE i / u END AS iou,
       CASE WHEN hull = 0 THEN 0 ELSE i / hull END AS hull_iou,
       CASE WHEN area_a = 0 THEN 0 ELSE i / area_a END AS iob,
       CASE WHEN u = 0 THEN 0 ELSE i / u END - CASE WHEN hull = 0 THEN 0 ELSE (hull - u) / hull END AS giou
FROM k
"""
