"""End-to-end plans composed from the operators.

* :func:`detect` - both detectors per page, fused, with crop windows;
* :func:`recognize_tables` - structure objects and crop tokens to
  recognised tables with cells, HTML and CSV;
* :func:`extract_tables` - pages to tables, linking each recognised crop to
  the fused detection it came from;
* :func:`run_stages` - the stages stored as Parquet datasets, reusing
  finished ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import Tables
from ..functions import boxes
from ..operators import detection, grid, structure
from ..operators import tokens as token_ops
from ..session import materialize_in_place
from ..sources import layout, ocr, scans, slots

KEY = structure.KEY


@dataclass
class Detection:
    pages: DataFrame       # registered pages
    a: DataFrame           # layout-model table boxes
    b: DataFrame           # detector table objects
    fused: DataFrame       # fused detections
    crops: DataFrame       # crop windows of the fused detections


def detect(t: Tables) -> Detection:
    """Detection stage from stored model outputs."""
    pages = scans.registered_scans(t.scans)
    a = layout.layout_table_boxes(layout.parse_replies(t.layout_replies), scans.page_sizes(t.scans))
    b = slots.decode_detection_slots(t.detection_slots, t.scans, t.model_classes)
    fused = detection.fuse_detections(a, b)
    crops = detection.crop_windows(fused, scans.page_stems(t.scans))
    return Detection(pages, a, b, fused, crops)


def detection_table(d: Detection) -> DataFrame:
    """One row per fused detection with its crop window and page stem."""
    return (d.fused.join(d.crops, ["image_id", "det_idx"])
            .join(d.pages.select("image_id", "stem"), "image_id"))


def recognition_documents(structure_slots: DataFrame, model_classes: DataFrame, page_tokens: DataFrame) -> DataFrame:
    """(crop_id, image_size, objects, tokens, document): all that recognition has on each crop, the document as JSON.

    Objects, words, cells and renderings are gathered by crop, each on its own,
    before they are joined, so none multiplies another.  Of several tables in a
    crop, the document has the one with the lowest ``table_q``.
    """
    def gathered(rows: DataFrame, name: str, order: str, *fields) -> DataFrame:
        items = F.array_sort(F.collect_list(F.struct(F.col(order).alias("at"), F.struct(*fields).alias("item"))))
        return rows.groupBy("crop_id").agg(F.transform(items, lambda x: x["item"]).alias(name))

    bbox = F.array("x1", "y1", "x2", "y2").alias("bbox")
    crops = token_ops.crops_of(structure_slots)
    objects = gathered(slots.decode_structure_slots(structure_slots, model_classes), "objects", "query_idx", "label", "score", bbox)
    words = gathered(token_ops.crop_tokens(crops, page_tokens), "tokens", "span_num", "span_num", "text", bbox)
    rec, summary = recognize_tables(structure_slots, model_classes, page_tokens)
    first = summary.groupBy("crop_id").agg(F.min_by(F.struct("table_q", "html", "csv", "confidence"), "table_q").alias("t"))
    first = first.select("crop_id", "t.*")
    cells = gathered(rec.cells.join(first.select("crop_id", "table_q"), KEY, "left_semi"), "cells", "cell_idx",
                     "row_nums", "column_nums", "is_header", "text", bbox)
    whole = crops.select("crop_id", F.array(F.col("crop_width").cast("int"), F.col("crop_height").cast("int")).alias("image_size"))
    for part in (objects, words, cells, first.drop("table_q")):
        whole = whole.join(part, "crop_id", "left")
    none = lambda part, name: F.coalesce(F.col(name), F.array().cast(part.schema[name].dataType)).alias(name)
    whole = whole.select("crop_id", "image_size", none(objects, "objects"), none(words, "tokens"), none(cells, "cells"), F.coalesce("html", F.lit("")).alias("html"),
                         F.coalesce("csv", F.lit("")).alias("csv"), F.coalesce("confidence", F.lit(0.0)).alias("confidence_score"))
    document = F.to_json(F.struct(*whole.columns[1:]), {"ignoreNullFields": "false"})
    return whole.select("crop_id", "image_size", "objects", "tokens", document.alias("document"))


def recognize_tables(structure_slots: DataFrame, model_classes: DataFrame, page_tokens: DataFrame,
                     profile: str = "extract") -> tuple[structure.Recognition, DataFrame]:
    """Recognise every crop's tables; returns the recognition and one summary row per table."""
    objects = slots.decode_structure_slots(structure_slots, model_classes)
    crop_toks = token_ops.crop_tokens(token_ops.crops_of(structure_slots), page_tokens)
    rec = structure.recognize(objects, crop_toks, profile)
    rec.cells = materialize_in_place(rec.cells)  # read once by each rendering below
    rec.tables = materialize_in_place(rec.tables)
    html = grid.to_html(rec.cells, rec.tables, KEY)
    csv = grid.to_csv(rec.cells, KEY)
    counts = rec.cells.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count_if(F.size("row_nums") * F.size("column_nums") > 1).alias("n_spanning"),
        F.count_if(F.col("is_header")).alias("n_header_cells"))
    crops = structure_slots.select("crop_id", "image_id").distinct()
    summary = (rec.tables.join(crops, "crop_id")
               .join(counts, KEY, "left").join(html, KEY, "left").join(csv, KEY, "left")
               .select("image_id", *KEY, "x1", "y1", "x2", "y2", "n_rows", "n_cols",
                       F.coalesce("n_cells", F.lit(0)).alias("n_cells"),
                       F.coalesce("n_spanning", F.lit(0)).alias("n_spanning"),
                       F.coalesce("n_header_cells", F.lit(0)).alias("n_header_cells"),
                       "confidence", "html", "csv"))
    return rec, summary


def link_crops_to_detections(structure_slots: DataFrame, fused_crops: DataFrame) -> DataFrame:
    """Match each stored crop window to the fused detection window it overlaps most (IoU)."""
    w = F.col("crop_window")
    crops = structure_slots.select("crop_id", "image_id", w[0].alias("a_x1"), w[1].alias("a_y1"),
                                   w[2].alias("a_x2"), w[3].alias("a_y2")).distinct()
    d = fused_crops.select("image_id", "det_idx", "crop_name", F.col("wx1").alias("b_x1"),
                           F.col("wy1").alias("b_y1"), F.col("wx2").alias("b_x2"), F.col("wy2").alias("b_y2"))
    j = crops.join(d, "image_id")
    iou = boxes.iou(boxes.cols("a_"), boxes.cols("b_"))
    best = j.select("crop_id", "det_idx", "crop_name", iou.alias("iou")).where(F.col("iou") > 0) \
        .groupBy("crop_id").agg(F.max_by(F.struct("det_idx", "crop_name", "iou"),
                                         F.struct("iou", (-F.col("det_idx")).alias("n"))).alias("m"))
    return best.select("crop_id", "m.det_idx", "m.crop_name", F.col("m.iou").alias("match_iou"))


def extract_tables(t: Tables, profile: str = "extract") -> DataFrame:
    """Pages and words to recognised tables, each linked to its page and detection."""
    d = detect(t)
    tokens = ocr.page_tokens(t.ocr_words)
    _, summary = recognize_tables(t.structure_slots, t.model_classes, tokens, profile)
    link = link_crops_to_detections(t.structure_slots, d.crops)
    return (summary.join(d.pages.select("image_id", "stem"), "image_id")
            .join(link, "crop_id", "left")
            .select("image_id", "stem", *KEY, "det_idx", "crop_name", "match_iou", "n_rows", "n_cols",
                    "n_cells", "n_spanning", "confidence", "html", "csv"))


def _long(df: DataFrame) -> DataFrame:
    """One-row frame of numeric columns to (metric, value) rows."""
    body = ", ".join(f"'{c}', cast({c} as double)" for c in df.columns)
    return df.selectExpr(f"stack({len(df.columns)}, {body}) as (metric, value)")


def recognition_stats(summary: DataFrame, objects: DataFrame) -> DataFrame:
    """Recognition report as (metric, value) rows.

    Tables with cells, HTML and CSV (counts and rates), total cells, crops
    with decoded objects, and mean, min and max of the positive confidences.
    """
    def rate(c):
        return F.when(F.count(F.lit(1)) > 0, F.count_if(c) / F.count(F.lit(1))).otherwise(F.lit(0.0))

    per = summary.agg(
        F.count(F.lit(1)).alias("tables"),
        F.count_if(F.col("n_cells") > 0).alias("tables_with_cells"),
        F.count_if(F.col("html").isNotNull()).alias("tables_with_html"),
        F.count_if(F.col("csv").isNotNull()).alias("tables_with_csv"),
        rate(F.col("n_cells") > 0).alias("cells_rate"),
        rate(F.col("html").isNotNull()).alias("html_rate"),
        rate(F.col("csv").isNotNull()).alias("csv_rate"),
        F.coalesce(F.sum("n_cells"), F.lit(0)).alias("total_cells"),
        F.avg(F.when(F.col("confidence") > 0, F.col("confidence"))).alias("mean_confidence"),
        F.min(F.when(F.col("confidence") > 0, F.col("confidence"))).alias("min_confidence"),
        F.max(F.when(F.col("confidence") > 0, F.col("confidence"))).alias("max_confidence"))
    crops = objects.agg(F.count_distinct("crop_id").alias("crops_with_objects"),
                        F.count(F.lit(1)).alias("total_objects"))
    return _long(crops).unionByName(_long(per))


def recognition_summary(objects: DataFrame, summary: DataFrame) -> DataFrame:
    """Per crop: decoded objects by label, tables, cells and whether HTML and CSV were produced."""
    by_label = objects.groupBy("crop_id", "label").agg(F.count(F.lit(1)).alias("n"))
    hist = by_label.groupBy("crop_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("label", "n")))).alias("objects_by_label"),
        F.sum("n").cast("bigint").alias("n_objects"))
    per = summary.groupBy("crop_id").agg(
        F.count(F.lit(1)).alias("n_tables"), F.sum("n_cells").cast("bigint").alias("n_cells"),
        F.bool_or(F.col("html").isNotNull()).alias("has_html"),
        F.bool_or(F.col("csv").isNotNull()).alias("has_csv"))
    return (hist.join(per, "crop_id", "left")
            .select("crop_id", "n_objects", "objects_by_label",
                    F.coalesce("n_tables", F.lit(0)).alias("n_tables"),
                    F.coalesce("n_cells", F.lit(0)).cast("bigint").alias("n_cells"),
                    F.coalesce("has_html", F.lit(False)).alias("has_html"),
                    F.coalesce("has_csv", F.lit(False)).alias("has_csv")))


# -- stored stages ------------------------------------------------------------------

#: Stage names in run order, each stored as one Parquet dataset.
STAGES = ("detections", "tokens", "tables")


def _stage_done(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def run_stages(t: Tables, out_dir: str, skip_detection: bool = False, skip_ocr: bool = False,
               profile: str = "extract") -> DataFrame:
    """Detection, OCR tokens and recognition as stored stages under ``out_dir``.

    A stage whose dataset is complete (Spark's ``_SUCCESS`` marker) is read
    back instead of recomputed, so a stopped run resumes at the first missing
    stage; ``skip_detection`` / ``skip_ocr`` demand that the stored stage be
    reused.  Later stages read the stored earlier ones, so each stage's plan
    starts from Parquet.  An empty stage fails the run.  Returns one row per
    stage: (stage, path, rows, reused).
    """
    spark = t.spark
    paths = {s: f"{out_dir.rstrip('/')}/{s}" for s in STAGES}
    report = []

    def stage(name: str, build, must_reuse: bool) -> DataFrame:
        done = _stage_done(spark, paths[name])
        if must_reuse and not done:
            raise RuntimeError(f"stage '{name}' was asked to be reused but is not stored at {paths[name]}")
        if not done:
            build().write.mode("overwrite").parquet(paths[name])
        stored = spark.read.parquet(paths[name])
        n = stored.count()
        if n == 0:
            raise RuntimeError(f"stage '{name}' produced no rows")
        report.append((name, paths[name], n, done))
        return stored

    stage("detections", lambda: detection_table(detect(t)), skip_detection)
    tokens = stage("tokens", lambda: ocr.page_tokens(t.ocr_words), skip_ocr)
    stage("tables", lambda: recognize_tables(t.structure_slots, t.model_classes, tokens, profile)[1], False)
    return spark.createDataFrame(report, "stage string, path string, rows long, reused boolean")


def stage_counts(t: Tables, out_dir: str) -> DataFrame:
    """(stage, output, n): what each stage stored under ``out_dir`` holds; missing stages are run first.

    Detection: crops found, crops kept (those with structure output) and pages
    with a detection JSON document; OCR: pages with a token set; recognition:
    tables with HTML and with CSV.
    """
    run_stages(t, out_dir)
    detections, tokens, tables = (t.spark.read.parquet(f"{out_dir.rstrip('/')}/{s}") for s in STAGES)
    kept = link_crops_to_detections(t.structure_slots, detections)
    parts = [
        ("detection", "crops_found", detections.agg(F.count(F.lit(1)).alias("n"))),
        ("detection", "crops_kept", kept.agg(F.count_distinct("crop_id").alias("n"))),
        ("ocr", "token_sets", tokens.agg(F.count_distinct("image_id").alias("n"))),
        ("recognition", "html", tables.agg(F.count_if(F.col("html").isNotNull()).alias("n"))),
        ("recognition", "csv", tables.agg(F.count_if(F.col("csv").isNotNull()).alias("n"))),
        ("detection", "json", detections.agg(F.count_distinct("image_id").alias("n"))),
    ]
    out = None
    for stage_name, output, df in parts:
        row = df.select(F.lit(stage_name).alias("stage"), F.lit(output).alias("output"), F.col("n").cast("bigint"))
        out = row if out is None else out.unionByName(row)
    return out
