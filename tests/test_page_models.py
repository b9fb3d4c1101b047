"""Page models of each kind, among them one that fails on a page."""

from __future__ import annotations

from doctables.functions.portable import ship_by_value
from doctables.operators import page_models

ship_by_value(__name__)


def _layout():
    return lambda page: {"prompt": "find boxes", "response": "find boxes[0.1,0.2,0.5,0.4] tab [0.1,0.5,0.5,0.9] para</s>"}


def _detector():
    def predict(page):
        if page["name"] == "bad":
            raise ValueError("no picture")
        return {"slots": [{"logits": [9.0, 0.0, 0.0], "box": [0.5, 0.5, 0.2, 0.4]}, {"logits": [0.0, 0.0, 9.0], "box": [0.5, 0.5, 1.0, 1.0]}]}
    return predict


def _ocr():
    word = lambda text, x, confidence=0.9: {"polygon": [[x, 10.0], [x + 30, 10.0], [x + 30, 20.0], [x, 20.0]], "text": text, "confidence": confidence}
    return lambda page: {"words": [] if page["name"] == "blank" else [word(" one ", 5.0), word("two", 50.0), word("unsure", 90.0, 0.1)]}


def test_answers_become_boxes_and_tokens(spark, scratch):
    pages = spark.createDataFrame([(1, 200, 100, "good"), (2, 100, 100, "bad"), (3, 100, 100, "blank")], "image_id long, width int, height int, name string")
    classes = spark.createDataFrame([("detection", i, label, 0.5) for i, label in enumerate(["table", "table rotated", "no object"])],
                                    "model string, class_idx int, label string, threshold double")
    models = {kind: (factory, ["name"]) for kind, factory in (("layout", _layout), ("detector", _detector), ("ocr", _ocr))}
    report = page_models.run_page_models(pages, models, classes, f"{scratch}/run")
    rows = {r.image_id: (r.layout_boxes, r.detector_boxes, r.tokens, r.layout_error, r.detector_error, r.ocr_error) for r in report.collect()}
    assert rows == {1: (1, 1, 2, None, None, None), 2: (1, 0, 2, None, "ValueError: no picture", None), 3: (1, 1, 0, None, None, None)}

    stored = lambda name: spark.read.parquet(f"{scratch}/run/{name}").where("image_id = 1").collect()
    assert [[round(r[c], 3) for c in ("x1", "y1", "x2", "y2")] for r in stored("detector_boxes")] == [[80, 30, 120, 70]]
    assert [(r.x1, r.y1, r.x2, r.y2) for r in stored("layout_boxes")] == [(20, 0, 100, 30)]
    assert sorted((r.text, r.x1, r.line_num) for r in stored("tokens")) == [("one", 5, 0), ("two", 50, 0)]
