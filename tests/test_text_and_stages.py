"""Page text around tables, and stored stages that a later run picks up."""

from __future__ import annotations

from pathlib import Path

from doctables import jobs
from doctables.catalog import Tables
from doctables.operators.tokens import page_text_with_tables
from doctables.plans import pipelines


def test_tables_take_their_places(spark):
    tables = [(1, 11, 0.0, 100.0, 100.0, 200.0, "<table>B</table>"), (1, 12, 0.0, 20.0, 100.0, 50.0, "<table>A</table>"),
              (1, 10, 200.0, 100.0, 300.0, 200.0, "<table>side</table>"), (3, 13, 0.0, 0.0, 50.0, 50.0, "<table></table>")]
    # text, x, top, line: each word is 20 by 10; "half" lies half in a table, "flat" has no height.
    words = [("Before", 0, 5, 0), ("it", 30, 5, 0), ("inA", 10, 25, 1), ("half", 90, 30, 1), ("out", 95, 30, 1), ("after", 0, 60, 2),
             ("A", 30, 70, 3), ("inB", 10, 120, 4), ("beside", 120, 100, 5), ("", 0, 300, 6), ("end", 30, 300, 6)]
    tokens = [(1, i, t, x, y, x + 20, y + 10, line, 0) for i, (t, x, y, line) in enumerate(words)] + [
        (1, 90, "flat", 10, 120, 30, 120, 4, 0), (2, 0, "alone", 0, 0, 20, 10, 0, 0), (4, 0, "", 0, 0, 20, 10, 0, 0)]
    found = page_text_with_tables(
        spark.createDataFrame(tokens, "image_id long, span_num int, text string, x1 int, y1 int, x2 int, y2 int, line_num int, block_num int"),
        spark.createDataFrame(tables, "image_id long, crop_id long, wx1 double, wy1 double, wx2 double, wy2 double, html string"))
    assert {r.image_id: (r.text, r.n_tables) for r in found.collect()} == {
        1: ("Before it\n<table>A</table>\nout after A\n<table>side</table>\n<table>B</table>\nflat beside  end", 3),
        2: ("alone", 0), 3: ("<table></table>", 1), 4: ("", 0)}


def test_every_page_has_a_text(spark, odd_dir):
    found = {r.image_id: r for r in jobs.page_text_with_tables(spark, odd_dir).collect()}
    plain = {r.image_id: r.text for r in jobs.page_text(spark, odd_dir).collect()}
    assert plain.keys() <= found.keys() and any(r.n_tables for r in found.values())
    assert all(r.text == plain[i] for i, r in found.items() if not r.n_tables)
    assert all(r.text.count("<table>") == r.n_tables for r in found.values() if r.n_tables)


def test_counts_come_from_stored_stages(spark, tiny_dir, scratch):
    t = Tables(spark, tiny_dir)
    found = {(r.stage, r.output): r.n for r in pipelines.stage_counts(t, scratch).collect()}
    files = {p: p.stat().st_mtime_ns for p in Path(scratch).rglob("*.parquet")}
    assert found["ocr", "token_sets"] == jobs.page_text(spark, tiny_dir).count()
    assert found["detection", "crops_found"] == jobs.detect_tables(spark, tiny_dir).count() >= found["detection", "json"] > 0
    assert 0 < found["detection", "crops_kept"] <= t.structure_slots.select("crop_id").distinct().count()
    assert found["recognition", "html"] == spark.read.parquet(f"{scratch}/tables").where("html is not null").count() > 0

    again = pipelines.run_stages(t, scratch)
    assert [r.reused for r in again.collect()] == [True] * 3
    assert {(r.stage, r.output): r.n for r in pipelines.stage_counts(t, scratch).collect()} == found
    assert {p: p.stat().st_mtime_ns for p in Path(scratch).rglob("*.parquet")} == files
