"""Figures, recognition documents and the annotation index, read back and compared."""

from __future__ import annotations

import base64
import json
from pathlib import Path

from pyspark.sql import functions as F

from doctables import jobs
from doctables.operators import annotation_index, figures


def test_figures_by_hand(spark, scratch):
    data = base64.b64encode(b"\x00picture\xff").decode()
    texts = [f"data:image/jpeg;base64,{data}", f" {data}\n", "figures/a.png", "![](b.png)", "", None, "not base64", data[:-1], f"data:image/png,{data}", data]
    elements = [(1, i, "fig", t) for i, t in enumerate(texts)] + [(1, 0, "fig", texts[0]), (1, 50, "para", data), (2, 1000, "fig", data), (9, 1, "fig", data)]
    elements = spark.createDataFrame(elements, "image_id long, reading_order int, label string, text string")
    pages = spark.createDataFrame([(1, "one"), (2, "two")], "image_id long, stem string")
    files = figures.figure_files(elements, pages)
    found = {r.path: bytes(r.content) for r in files.collect()}
    assert found == dict.fromkeys(["figures/one_figure_000.jpeg", "figures/one_figure_001.png", "figures/one_figure_009.png", "figures/two_figure_1000.png"],
                                  b"\x00picture\xff")
    assert sorted(r.reading_order for r in figures.unread_figures(elements, pages).collect()) == [6, 7, 8]


def test_recognition_documents_hold_everything(spark, tiny_dir):
    rows = jobs.export_recognition_json(spark, tiny_dir).collect()
    slots = spark.read.parquet(f"{tiny_dir}/structure_slots.parquet")
    assert len(rows) == slots.select("crop_id").distinct().count()
    words = {(r.crop_id, r.span_num): r.text for r in jobs.crop_tokens(spark, tiny_dir).collect()}
    tables = {}
    for r in jobs.recognize_tables(spark, tiny_dir).orderBy("table_q", ascending=False).collect():
        tables[r.crop_id] = r
    assert sum(len(r.tokens) for r in rows) == len(words) and any(len(json.loads(r.document)["cells"]) > 1 for r in rows)
    for r in rows:
        read = json.loads(r.document)
        assert read["image_size"] == r.image_size
        assert read["objects"] == [o.asDict() for o in r.objects] and read["tokens"] == [t.asDict() for t in r.tokens]
        assert [t["span_num"] for t in read["tokens"]] == sorted(s for c, s in words if c == r.crop_id)
        table = tables.get(r.crop_id)
        assert (read["html"], read["csv"], read["confidence_score"], len(read["cells"])) == (
            (table.html or "", table.csv or "", table.confidence or 0, table.n_cells) if table else ("", "", 0, 0))


def test_index_lookups_read_matching_files_only(spark, odd_dir, scratch):
    objects = [(f"{i % 40}.xml", i, i % 6, 0.0, 0.0, float(i), 100.0) for i in range(600)]
    annotation_index.write_index(spark.createDataFrame(objects, "xml_path string, obj_idx int, class_idx int, x1 double, y1 double, x2 double, y2 double"), scratch)
    find = lambda **filters: annotation_index.find_annotations(spark, scratch, **filters)
    ids = lambda frame: {r.obj_idx for r in frame.collect()}
    assert ids(find()) == set(range(600))
    assert ids(find(categories=[4, 5])) == {i for i in range(600) if i % 6 > 3}
    assert ids(find(images=["3.xml", "none.xml"], above=4300.0, below=20300.0)) == {i for i in range(600) if i % 40 == 3 and 43 < i < 203}
    assert ids(annotation_index.annotations_by_id(spark, scratch, [("3.xml", 43), ("3.xml", 44), ("4.xml", 44)])) == {43, 44}
    every, few = len(find().inputFiles()), find(images=["3.xml"], categories=[1])
    assert len({r[0] for r in few.select(F.input_file_name()).collect()}) == 1 < every
    plan = few._jdf.queryExecution().executedPlan().toString()
    assert "image_bucket" in plan.split("PartitionFilters")[1].split("]")[0]


def test_annotation_lookup_equals_a_scan(spark, odd_dir):
    found = {(r.xml_path, r.obj_idx): (r.class_idx, r.area) for r in jobs.annotation_lookup(spark, odd_dir).collect()}
    stems = {r.xml_path for r in spark.read.parquet(f"{odd_dir}/annotated_crops.parquet").collect()}
    objects = spark.read.parquet(f"{odd_dir}/voc_annotations.parquet")
    from doctables.sources import voc
    classes = spark.read.parquet(f"{odd_dir}/model_classes.parquet")
    want = {(r.xml_path, r.obj_idx): (r.class_idx, (r.x2 - r.x1) * (r.y2 - r.y1)) for r in voc.classed_objects(objects, classes).collect()}
    assert found == {k: v for k, v in want.items() if k[0] in stems and v[0] in (4, 5) and 9216 < v[1] < 1e10} and found
