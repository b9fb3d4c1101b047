"""Runnable jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the Parquet input
tables, and returns the job's result as a lazy DataFrame.  The functions
compose the operators of the package; shared intermediate results (page
tokens, decoded detections, fused detections ...) are built by the helpers
at the top so that every job derives them the same way.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .catalog import Tables
from .operators import detection
from .operators import grid as _grid
from .operators import tokens as _tokens_ops
from .session import materialize_in_place, shared_root
from .sources import layout, markup, ocr, scans, slots, voc


# -- shared intermediate results -------------------------------------------

def _registered(t: Tables) -> DataFrame:
    return scans.registered_scans(t.scans)


def _tokens(t: Tables) -> DataFrame:
    return ocr.page_tokens(t.ocr_words)


def _layout_boxes(t: Tables) -> DataFrame:
    return layout.layout_table_boxes(layout.parse_replies(t.layout_replies), scans.page_sizes(t.scans))


def _decoded(t: Tables) -> DataFrame:
    return slots.decode_detection_slots(t.detection_slots, t.scans, t.model_classes)


def _fused(t: Tables) -> DataFrame:
    return detection.fuse_detections(_layout_boxes(t), _decoded(t))


def _current_markup(t: Tables) -> DataFrame:
    return markup.current_table_markup(t.table_markup)


def _voc_objects(t: Tables) -> DataFrame:
    return voc.read_voc_annotations(t.voc_annotations, t.model_classes)


# -- sources -----------------------------------------------------------------

def ingest_scans(spark: SparkSession, root: str) -> DataFrame:
    """Registered page images, one per stem."""
    return _registered(Tables(spark, root))


def page_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each page's latest OCR run, numbered into lines."""
    return _tokens(Tables(spark, root))


def ocr_stats(spark: SparkSession, root: str) -> DataFrame:
    """OCR stage report: pages attempted, succeeded, failed and token counts."""
    t = Tables(spark, root)
    return ocr.ocr_stats(t.scans, _tokens(t))


def parse_layout_replies(spark: SparkSession, root: str) -> DataFrame:
    """Labelled fractional boxes of each image's latest layout reply."""
    return layout.parse_replies(Tables(spark, root).layout_replies)


def layout_table_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Layout-model table boxes in page pixels."""
    return _layout_boxes(Tables(spark, root))


def decode_detection_slots(spark: SparkSession, root: str) -> DataFrame:
    """Detector table objects above class thresholds, in page pixels."""
    return _decoded(Tables(spark, root))


def decode_structure_slots(spark: SparkSession, root: str) -> DataFrame:
    """Structure objects of every crop above class thresholds, in crop pixels."""
    t = Tables(spark, root)
    return slots.decode_structure_slots(t.structure_slots, t.model_classes)


def foreground_slots(spark: SparkSession, root: str) -> DataFrame:
    """Every structure slot scored by its best real class."""
    return slots.foreground_slots(Tables(spark, root).structure_slots)


def read_voc_annotations(spark: SparkSession, root: str) -> DataFrame:
    """One row per annotated object of every well-formed annotation file."""
    return _voc_objects(Tables(spark, root))


def current_table_markup(spark: SparkSession, root: str) -> DataFrame:
    """Current markup per (table, origin) after versions and deletions."""
    return _current_markup(Tables(spark, root))


# -- detection ---------------------------------------------------------------

def fuse_detections(spark: SparkSession, root: str) -> DataFrame:
    """Layout-model and detector boxes fused per page."""
    return _fused(Tables(spark, root))


def detect_with_snapping(spark: SparkSession, root: str) -> DataFrame:
    """Both detectors fused per page, the layout model's boxes widened to white space first."""
    from .operators import pixels
    t = Tables(spark, root)
    return detection.fuse_detections(pixels.snapped_table_boxes(layout.parse_replies(t.layout_replies), t.scans), _decoded(t))


def crop_windows(spark: SparkSession, root: str) -> DataFrame:
    """Padded, clamped crop window of every fused detection."""
    t = Tables(spark, root)
    return detection.crop_windows(_fused(t), scans.page_stems(t.scans))


def crops_by_method(spark: SparkSession, root: str) -> DataFrame:
    """Crop windows of each detection method side by side."""
    t = Tables(spark, root)
    a, b = _layout_boxes(t), _decoded(t)
    return detection.crops_by_method(a, b, detection.fuse_detections(a, b), scans.page_stems(t.scans))


def primary_table_per_page(spark: SparkSession, root: str) -> DataFrame:
    """The best detector table of each page."""
    return detection.primary_table(_decoded(Tables(spark, root)))


def detection_stats(spark: SparkSession, root: str) -> DataFrame:
    """Tables and pages with/without tables per detection method."""
    t = Tables(spark, root)
    a, b = _layout_boxes(t), _decoded(t)
    return detection.detection_stats(_registered(t), {
        "a": a, "b": b, "combined": detection.fuse_detections(a, b)})


def fusion_stats(spark: SparkSession, root: str) -> DataFrame:
    """Fused detections by source, per page and overall."""
    return detection.fusion_stats(_fused(Tables(spark, root)))


def detector_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Pages found by both detectors, one, or neither."""
    t = Tables(spark, root)
    return detection.detector_agreement(_registered(t), _layout_boxes(t), _decoded(t))


def detector_box_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """IoU, hull IoU, IoB and GIoU of every layout/detector box pair per page."""
    t = Tables(spark, root)
    return detection.box_overlaps(_layout_boxes(t), _decoded(t))


def validate_layout_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Validity and reason for each distinct layout element box."""
    return detection.validate_unit_boxes(Tables(spark, root).layout_elements)


def table_word_density(spark: SparkSession, root: str) -> DataFrame:
    """Tokens and characters inside each fused detection."""
    t = Tables(spark, root)
    return detection.table_word_density(_fused(t), _tokens(t))


def export_page_json(spark: SparkSession, root: str) -> DataFrame:
    """One JSON document of fused detections per registered page."""
    t = Tables(spark, root)
    return detection.page_detection_json(_fused(t), _registered(t))


# -- table markup --------------------------------------------------------------




def _markup_cells(t: Tables) -> DataFrame:
    return markup.markup_cells(_current_markup(t))


def markup_cells(spark: SparkSession, root: str) -> DataFrame:
    """Grid cells parsed from each table's current markup."""
    return _markup_cells(Tables(spark, root))


def markup_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every covered grid position of each parsed table."""
    return _grid.cells_to_grid(_markup_cells(Tables(spark, root)))


def markup_records(spark: SparkSession, root: str) -> DataFrame:
    """Body positions of each parsed table with header-derived column names."""
    return _grid.records(_markup_cells(Tables(spark, root)))


def table_cell_differences(spark: SparkSession, root: str) -> DataFrame:
    """Every cell in which the model's table differs from the annotator's."""
    from .operators import cell_differences
    return cell_differences.table_cell_differences(markup_grid(spark, root))


def join_continued_tables(spark: SparkSession, root: str) -> DataFrame:
    """Tables that run on over several pages as one, with running rows."""
    from .operators import continued_tables
    from .session import materialize
    t = Tables(spark, root)
    current = _current_markup(t)
    return continued_tables.join_continued_tables(
        materialize(markup.markup_cells(current)), current.select("table_id", "origin", "image_id"), _registered(t))


def typed_table_values(spark: SparkSession, root: str) -> DataFrame:
    """Body values of each parsed table as numbers, with the kind of each value and column."""
    return _grid.typed_values(_markup_cells(Tables(spark, root)))


def markup_csv(spark: SparkSession, root: str) -> DataFrame:
    """One CSV text per parsed table."""
    return _grid.to_csv(_markup_cells(Tables(spark, root)))


def markup_html(spark: SparkSession, root: str) -> DataFrame:
    """Normalised HTML per parsed table."""
    t = Tables(spark, root)
    current = _current_markup(t)
    parsed = markup.parsed_markup(current).where(F.col("p.ok")).select("table_id", "origin")
    return _grid.to_html(markup.markup_cells(current), parsed)


# -- tokens ------------------------------------------------------------------

def crop_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Page tokens mapped into each structure crop."""
    t = Tables(spark, root)
    return _tokens_ops.crop_tokens(_tokens_ops.crops_of(t.structure_slots), _tokens(t))


def pages_without_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Registered pages that recognition skips for lack of tokens."""
    t = Tables(spark, root)
    return _tokens_ops.pages_without_tokens(_registered(t), t.ocr_words, _tokens(t))


def _truth_tables(t: Tables) -> DataFrame:
    objs = _voc_objects(t).where(F.col("class_idx").isin(0, 1))
    return objs.join(_registered(t).select("stem", "image_id"), "stem")


def words_in_truth_tables(spark: SparkSession, root: str) -> DataFrame:
    """Page tokens lying mostly inside annotated table boxes."""
    t = Tables(spark, root)
    return _tokens_ops.words_in_tables(_truth_tables(t), _tokens(t))


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """Plain text of each page assembled from its tokens."""
    return _tokens_ops.page_text(_tokens(Tables(spark, root)))


def page_text_with_tables(spark: SparkSession, root: str) -> DataFrame:
    """Text of each page with its recognised tables as HTML in their places."""
    t = Tables(spark, root)
    html = markup_html(spark, root).where("origin = 'model'").select(F.col("table_id").alias("crop_id"), "html")
    return _tokens_ops.page_text_with_tables(_tokens(t), _tokens_ops.crops_of(t.structure_slots).join(html, "crop_id"))


def pdf_page_text(spark: SparkSession, root: str) -> DataFrame:
    """Plain text of born-digital pages from their PDF spans."""
    from .sources import pdf
    return pdf.pdf_page_text(Tables(spark, root).pdf_spans)


def document_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pages, tokens and characters per source document."""
    t = Tables(spark, root)
    return _tokens_ops.document_word_counts(_tokens(t), _registered(t))


def markup_adjacency_scores(spark: SparkSession, root: str) -> DataFrame:
    """Adjacency precision/recall/F of model vs annotator markup per table."""
    from .operators import evaluation
    return evaluation.markup_adjacency_scores(_markup_cells(Tables(spark, root)))


def metrics_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean adjacency scores over simple, complex and all tables."""
    from .operators import evaluation
    cells = _markup_cells(Tables(spark, root))
    return evaluation.metrics_summary(evaluation.markup_adjacency_scores(cells), cells)


def markup_grid_similarity(spark: SparkSession, root: str) -> DataFrame:
    """GriTS topology and content of model vs annotator markup per table."""
    from .operators import evaluation
    return evaluation.markup_grid_similarity(_markup_cells(Tables(spark, root)))


# -- structure recognition ----------------------------------------------------

def _crop_tokens(t: Tables) -> DataFrame:
    return _tokens_ops.crop_tokens(_tokens_ops.crops_of(t.structure_slots), _tokens(t))


def _structure_objects(t: Tables) -> DataFrame:
    return slots.decode_structure_slots(t.structure_slots, t.model_classes)


def _recognition(t: Tables, profile: str = "extract"):
    from .operators import structure
    return structure.recognize(_structure_objects(t), _crop_tokens(t), profile)


def suppress_overlapping_rows(spark: SparkSession, root: str) -> DataFrame:
    """Row detections of each crop after greedy overlap suppression."""
    from .operators.suppress import suppress_overlaps
    rows = (_structure_objects(Tables(spark, root)).where(F.col("label") == "table row")
            .select("crop_id", "query_idx", "score", "x1", "y1", "x2", "y2"))
    return suppress_overlaps(rows, ["crop_id"], 0.5, "later").select(
        "crop_id", "query_idx", "rank", "score", "x1", "y1", "x2", "y2")


def structure_grid_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cells of every recognised table with their text."""
    return materialize_in_place(_recognition(Tables(spark, root)).cells)


def table_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Confidence of every recognised table from token placement."""
    tables = _recognition(Tables(spark, root)).tables
    return materialize_in_place(tables.select("crop_id", "table_q", "n_rows", "n_cols", "confidence"))


def _structure_truth(t: Tables) -> DataFrame:
    from .operators import structure_truth as st
    annotated = t.voc_annotations.join(t.annotated_crops.select("xml_path").distinct(), "xml_path", "left_semi")
    return st.structure_truth(t.annotated_crops, voc.classed_objects(annotated, t.model_classes),
                              _tokens_ops.crops_of(t.structure_slots))


def structure_truth(spark: SparkSession, root: str) -> DataFrame:
    """Objects of each annotated table in the coordinates of its structure crop."""
    return _structure_truth(Tables(spark, root))


def cell_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Neighbouring cells of annotated tables: the relations that a structure model must find."""
    from .operators import cell_relations
    t = Tables(spark, root)
    return cell_relations.cell_neighbours(_structure_truth(t), _crop_tokens(t))


def raw_structure_grid(spark: SparkSession, root: str) -> DataFrame:
    """Grid positions of each crop from its structure boxes as detected."""
    from .operators import structure_truth as st
    return st.raw_grid(_structure_objects(Tables(spark, root)))


def raw_location_scores(spark: SparkSession, root: str) -> DataFrame:
    """How well each annotated crop's detected boxes lie on the annotated ones."""
    from .operators import structure_truth as st
    t = Tables(spark, root)
    return st.raw_location_scores(st.labelled_truth(_structure_truth(t), t.model_classes), _structure_objects(t))


def evaluate_structure(spark: SparkSession, root: str) -> DataFrame:
    """Recognised structure of each annotated table against its truth, then means."""
    from .operators import evaluation
    from .operators import structure_truth as st
    t = Tables(spark, root)
    return evaluation.evaluate_structure(st.labelled_truth(_structure_truth(t), t.model_classes),
                                         _structure_objects(t), _crop_tokens(t))


# -- whole stages ----------------------------------------------------------------

def _recognized(t: Tables):
    from .plans import pipelines
    return pipelines.recognize_tables(t.structure_slots, t.model_classes, _tokens(t))


def recognize_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every recognised table with shape, confidence, HTML and CSV."""
    return _recognized(Tables(spark, root))[1]


def export_recognition_json(spark: SparkSession, root: str) -> DataFrame:
    """One JSON document per table crop with its objects, words, cells, renderings and confidence."""
    from .plans import pipelines
    t = Tables(spark, root)
    return pipelines.recognition_documents(t.structure_slots, t.model_classes, _tokens(t))


def export_figures(spark: SparkSession, root: str) -> DataFrame:
    """The figures embedded in parsed pages, as named image files."""
    from .operators import figures
    t = Tables(spark, root)
    return figures.figure_files(t.layout_elements, _registered(t))


def annotation_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Larger spanning cells and projected headers of the files that table crops come from, by way of a stored index."""
    from .operators import annotation_index
    t = Tables(spark, root)
    index = f"{shared_root(spark)}/annotation-index-{uuid.uuid4().hex}"
    annotation_index.write_index(voc.classed_objects(t.voc_annotations, t.model_classes), index)
    return annotation_index.find_annotations(spark, index, images=t.annotated_crops, categories=[4, 5], above=9216.0, below=1e10)


def extract_tables(spark: SparkSession, root: str) -> DataFrame:
    """Pages with their words to recognised tables linked to their detections."""
    from .plans import pipelines
    return pipelines.extract_tables(Tables(spark, root))


def detect_tables(spark: SparkSession, root: str) -> DataFrame:
    """Both detectors per page, fused, with crop windows."""
    from .plans import pipelines
    return pipelines.detection_table(pipelines.detect(Tables(spark, root)))


def recognition_stats(spark: SparkSession, root: str) -> DataFrame:
    """Recognition outcome report as (metric, value) rows."""
    from .plans import pipelines
    t = Tables(spark, root)
    return pipelines.recognition_stats(_recognized(t)[1], _structure_objects(t))


def recognition_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per crop: decoded objects by label and what recognition produced."""
    from .plans import pipelines
    t = Tables(spark, root)
    return pipelines.recognition_summary(_structure_objects(t), _recognized(t)[1])


# -- training-set preparation ------------------------------------------------------

def _manifest(t: Tables, parsed: DataFrame | None = None) -> DataFrame:
    from .operators import datasets
    parsed = parsed if parsed is not None else voc.parsed_voc(t.voc_annotations)
    ok = parsed.where(F.col("p.ok")).select("stem", "split")
    return datasets.training_manifest(parsed.select("stem", "split"), ok, _registered(t))


def _coco(t: Tables, split: str = "val"):
    """COCO images and annotations; the annotation files are parsed once and stored for both indexes."""
    from .operators import datasets
    from .session import materialize
    parsed = materialize(voc.parsed_voc(t.voc_annotations))
    objects = voc.read_voc_annotations(t.voc_annotations, t.model_classes, parsed)
    return datasets.voc_to_coco(_manifest(t, parsed), objects, split)


def _sized_objects(t: Tables) -> DataFrame:
    from .operators import datasets
    return datasets.with_page_size(_voc_objects(t), _registered(t))


def training_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Training pages per split, with bounded unannotated negatives."""
    return _manifest(Tables(spark, root))


def voc_to_coco(spark: SparkSession, root: str) -> DataFrame:
    """COCO annotations of the validation split with dense ids."""
    return _coco(Tables(spark, root))[1]


def coco_targets(spark: SparkSession, root: str) -> DataFrame:
    """Normalised validation targets from COCO annotation deliveries."""
    from .operators import datasets
    from .sources import coco
    return datasets.coco_targets(coco.parsed_documents(Tables(spark, root).coco_files))


def coco_training_targets(spark: SparkSession, root: str) -> DataFrame:
    """Training targets from COCO annotation deliveries, with a random flip, crop and size for each image."""
    from .operators import datasets
    from .sources import coco
    return datasets.coco_training_targets(coco.parsed_documents(Tables(spark, root).coco_files))


def detection_training_targets(spark: SparkSession, root: str) -> DataFrame:
    """Training targets for the table detector, with a random cut and size for each annotated page."""
    from .operators import datasets
    t = Tables(spark, root)
    pages = _manifest(t).where("split = 'train'").join(_registered(t).select("stem", "width", "height"), "stem")
    return datasets.detection_training_targets(pages, voc.table_annotations(t.voc_annotations.where("split = 'train'")))


def annotations_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Validation annotations per category inside an area range."""
    from .operators import datasets
    return datasets.annotations_by_area(_coco(Tables(spark, root))[1])


def sample_pages(spark: SparkSession, root: str) -> DataFrame:
    """A seeded sample of registered pages."""
    from .operators import datasets
    return datasets.sample_pages(_registered(Tables(spark, root)))


def resize_annotations(spark: SparkSession, root: str) -> DataFrame:
    """Annotated boxes rescaled for a longest side of 1000 pixels."""
    from .operators import datasets
    return datasets.resize_boxes(_sized_objects(Tables(spark, root)), 1000.0).select(
        "stem", "obj_idx", "new_w", "new_h", "x1", "y1", "x2", "y2", "area")


def flip_annotations(spark: SparkSession, root: str) -> DataFrame:
    """Annotated boxes mirrored horizontally within their page."""
    from .operators import datasets
    return datasets.flip_boxes(_sized_objects(Tables(spark, root))).select(
        "stem", "obj_idx", "class_idx", "x1", "y1", "x2", "y2")


def crop_annotations(spark: SparkSession, root: str) -> DataFrame:
    """Annotated boxes cropped to a margin window around each table."""
    from .operators import datasets
    return datasets.crop_to_tables(_sized_objects(Tables(spark, root)))


def build_training_targets(spark: SparkSession, root: str) -> DataFrame:
    """Normalised training targets for the structure and detection recipes."""
    from .operators import datasets
    o = _sized_objects(Tables(spark, root))
    return (datasets.build_targets(o, "structure", train=True)
            .unionByName(datasets.build_targets(o, "detection", train=True)))


def truth_table_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Shape statistics of each annotated table."""
    from .operators import datasets
    return datasets.truth_table_shapes(_voc_objects(Tables(spark, root)))


# -- detector evaluation -----------------------------------------------------------

def _det_eval_inputs(t: Tables):
    from .operators import detection_eval as de
    truth = de.truth_boxes(voc.table_annotations(t.voc_annotations), _registered(t))
    scored = slots.detection_slot_scores(t.detection_slots, t.scans)
    scored = scored.join(truth.select("image_id").distinct(), "image_id", "left_semi")
    return truth, scored


def _curves(t: Tables):
    from .operators import detection_eval as de
    truth, scored = _det_eval_inputs(t)
    preds = scored.select("image_id", "query_idx", "class_idx", "score", "x1", "y1", "x2", "y2")
    return truth, de.pr_curves(de.greedy_matches(preds, truth), truth)


def evaluate_detection_ap(spark: SparkSession, root: str) -> DataFrame:
    """COCO-style AP, AP50 and AP75 of detector slots against annotated tables."""
    from .operators import detection_eval as de
    truth, curves = _curves(Tables(spark, root))
    return de.average_precision(curves, truth)


def evaluate_structure_ap(spark: SparkSession, root: str) -> DataFrame:
    """COCO summary of the structure model's slots against annotated tables, by box size and detection limit."""
    from .operators import coco_summary
    t = Tables(spark, root)
    truth = _structure_truth(t).withColumnsRenamed({"crop_id": "image_id", "obj_idx": "target_idx"})
    preds = slots.foreground_slots(t.structure_slots).withColumnsRenamed({"crop_id": "image_id", "label_idx": "class_idx"})
    return coco_summary.coco_summary(preds, truth)


def choose_score_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """The score threshold that serves each class of both models best on annotated data, next to the one in use."""
    from .operators import detection_eval as de
    t = Tables(spark, root)
    crops = _structure_truth(t).withColumnsRenamed({"crop_id": "image_id", "obj_idx": "target_idx"})
    objects = slots.foreground_slots(t.structure_slots).withColumnsRenamed({"crop_id": "image_id", "label_idx": "class_idx"})
    objects = objects.join(crops.select("image_id").distinct(), "image_id", "left_semi")
    truth, scored = _det_eval_inputs(t)
    found = []
    for model, preds, wanted in (("detection", scored, truth), ("structure", objects, crops)):
        classes = t.model_classes.where(F.col("model") == model).select("class_idx", "label", "threshold").distinct()
        found.append(de.best_thresholds(de.greedy_matches(preds, wanted, [0.5]), wanted, classes).select(F.lit(model).alias("model"), "*"))
    return found[0].unionByName(found[1])


def precision_recall_curve(spark: SparkSession, root: str) -> DataFrame:
    """Precision, score and F1 at each recall point at IoU 0.5."""
    from .operators import detection_eval as de
    truth, curves = _curves(Tables(spark, root))
    return de.precision_recall_table(curves, truth)


def _matching(t: Tables):
    from .operators import detection_eval as de
    truth, scored = _det_eval_inputs(t)
    costs = de.slot_truth_costs(scored, truth)
    return truth, scored, costs, de.match_slots(costs)


def match_structure_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Minimum-cost slot-to-truth matching per page: pair count and total cost."""
    from .operators import detection_eval as de
    return de.match_summary(_matching(Tables(spark, root))[3])


def prediction_errors(spark: SparkSession, root: str) -> DataFrame:
    """Per-page detector error measures after matching."""
    from .operators import detection_eval as de
    truth, scored, costs, pairs = _matching(Tables(spark, root))
    return de.prediction_errors(scored, truth, costs, pairs)


def topk_class_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of matched slots whose true class is among the top-k logits."""
    from .operators import detection_eval as de
    truth, scored, costs, pairs = _matching(Tables(spark, root))
    return de.topk_accuracy(scored, costs, pairs)


# -- training logs -------------------------------------------------------------------

def rolling_train_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Rolling median, mean, max and running mean of training loss per run."""
    from .operators import training_logs
    return training_logs.rolling_metrics(training_logs.parse_log(Tables(spark, root).train_log))


def smoothed_train_curves(spark: SparkSession, root: str) -> DataFrame:
    """Per run, train and test loss with gaps filled and exponentially smoothed."""
    from .operators import training_logs
    return training_logs.smoothed_curves(training_logs.parse_log(Tables(spark, root).train_log))


# -- layout elements to Markdown ------------------------------------------------------

def reflow_paragraphs(spark: SparkSession, root: str) -> DataFrame:
    """Paragraph text reflowed: hyphenation joined, wrapped lines merged, paragraph breaks kept."""
    from .operators import markdown
    return markdown.reflow_paragraphs(Tables(spark, root).layout_elements)


def normalize_formulas(spark: SparkSession, root: str) -> DataFrame:
    """Formula and text elements with bare LaTeX wrapped and newlines inside math made line breaks."""
    from .operators import markdown
    return markdown.normalize_formulas(Tables(spark, root).layout_elements)


def render_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Headings, list items and figures as Markdown blocks."""
    from .operators import markdown
    return markdown.render_blocks(Tables(spark, root).layout_elements)


def layout_tables_to_markdown(spark: SparkSession, root: str) -> DataFrame:
    """Table elements as HTML tables or Markdown pipe tables."""
    from .operators import markdown
    return markdown.layout_tables_to_markdown(Tables(spark, root).layout_elements)


def render_algorithms(spark: SparkSession, root: str) -> DataFrame:
    """Algorithm elements as a bold caption and a fenced body."""
    from .operators import markdown
    return markdown.render_algorithms(Tables(spark, root).layout_elements)


def layout_to_markdown(spark: SparkSession, root: str) -> DataFrame:
    """One Markdown text per page from its layout elements in reading order."""
    from .operators import markdown
    return markdown.page_markdown(Tables(spark, root).layout_elements)


def merge_document_markdown(spark: SparkSession, root: str) -> DataFrame:
    """One Markdown text per source document, pages in order with separators."""
    from .operators import markdown
    t = Tables(spark, root)
    return markdown.document_markdown(markdown.page_markdown(t.layout_elements), _registered(t))


def bundle_document_pages(spark: SparkSession, root: str) -> DataFrame:
    """One record per source document with its page count and ordered page element lists."""
    from .operators import markdown
    t = Tables(spark, root)
    return markdown.bundle_pages(t.layout_elements, _registered(t))


# -- exports, stages and pixels --------------------------------------------------------

def export_table_files(spark: SparkSession, root: str) -> DataFrame:
    """(path, content): each current table's HTML and CSV as named files per origin."""
    t = Tables(spark, root)
    current = _current_markup(t)
    cells = markup.markup_cells(current)
    parsed = markup.parsed_markup(current).where(F.col("p.ok")).select("table_id", "origin")
    html = _grid.to_html(cells, parsed)
    csv = _grid.to_csv(cells)

    def named(df: DataFrame, ext: str, col: str) -> DataFrame:
        return df.select(F.concat_ws("", "origin", F.lit("/"), F.col("table_id").cast("string"),
                                     F.lit(ext)).alias("path"), F.col(col).alias("content"))
    return named(html, ".html", "html").unionByName(named(csv, ".csv", "csv"))


def _run_dir(spark: SparkSession, name: str, root: str, tables: tuple[str, ...]) -> str:
    """A folder for a run over ``tables`` as they are now: later sessions find it again, changed input gets a new one."""
    import hashlib
    from .session import shared_root
    files = [F.col(f"_metadata.{c}") for c in ("file_path", "file_size", "file_modification_time")]
    state = [Tables(spark, root).read(t).select(*files).distinct().agg(
        F.sum(F.xxhash64("file_path", "file_size", "file_modification_time").cast("decimal(38,0)"))).first()[0] for t in tables]
    return f"{shared_root(spark)}/{name}-{hashlib.sha256(repr((root, state)).encode()).hexdigest()[:16]}"


def _stages_dir(spark: SparkSession, root: str) -> str:
    return _run_dir(spark, "stages", root, ("scans", "detection_slots", "layout_replies", "ocr_words", "structure_slots", "model_classes"))


def run_stages(spark: SparkSession, root: str) -> DataFrame:
    """Detection, OCR and recognition stored as stages, reusing finished ones on a rerun."""
    from .plans import pipelines
    return pipelines.run_stages(Tables(spark, root), _stages_dir(spark, root))


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Crops found and kept, token sets, HTML, CSV and JSON outputs of the stored stages."""
    from .plans import pipelines
    return pipelines.stage_counts(Tables(spark, root), _stages_dir(spark, root))


def raster_content_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Box of dark content on each page raster."""
    from .operators import pixels
    return pixels.raster_content_bounds(Tables(spark, root).scans)


def snap_to_whitespace(spark: SparkSession, root: str) -> DataFrame:
    """Layout table boxes widened until their edges run through white space."""
    from .operators import pixels
    t = Tables(spark, root)
    return pixels.snap_to_whitespace(_layout_boxes(t), t.scans)


def extract_crops(spark: SparkSession, root: str) -> DataFrame:
    """Each fused detection's crop cut from its page raster, rotated tables turned upright."""
    from .operators import pixels
    t = Tables(spark, root)
    windows = detection.crop_windows(_fused(t), scans.page_stems(t.scans))
    return pixels.extract_crops(windows, t.scans)


def run_model(spark: SparkSession, root: str) -> DataFrame:
    """Every registered page scored by a page model loaded once per worker, errors kept per row."""
    from .operators import pixels
    t = Tables(spark, root)
    pages = _registered(t).select("image_id").join(t.scans.select("image_id", "raster"), "image_id")
    return pixels.run_model(pages, pixels.InkDensityModel, "ink_share double, threshold int",
                            key=["image_id"], inputs=["raster"])
