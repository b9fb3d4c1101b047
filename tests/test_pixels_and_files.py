"""Raster bounds against a pixel loop, named-file export round trips, and per-row model errors."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import brute
from doctables import jobs
from doctables.sinks import write_named_files


def test_content_bounds_match_pixel_loop(spark, odd_dir):
    got = {r.image_id: (r.x1, r.y1, r.x2, r.y2) for r in jobs.raster_content_bounds(spark, odd_dir).collect()}
    scans = spark.read.parquet(f"{odd_dir}/scans.parquet").where("raster IS NOT NULL AND raster.channels = 1")
    rows = scans.select("image_id", "raster").limit(25).collect()
    assert rows
    for r in rows:
        ras = r.raster
        want = brute.content_box(bytes(ras.data), ras.width, ras.height)
        assert got[r.image_id] == want


def test_export_files_round_trip(spark, small_dir, scratch):
    files = jobs.export_table_files(spark, small_dir)
    out = os.path.join(scratch, "tables")
    written = write_named_files(files, out).collect()
    assert len(written) == files.count() > 0
    for row in files.limit(20).collect():
        with open(os.path.join(out, row.path), encoding="utf-8") as fh:
            assert fh.read() == (row.content or "")
    # Writing again replaces the files with the same content.
    write_named_files(files, out).collect()
    names = [n for _, _, fs in os.walk(out) for n in fs]
    assert len(names) == len(written) and not any(n.endswith(".tmp") for n in names)


def test_model_errors_are_kept_per_row(spark, odd_dir):
    out = jobs.run_model(spark, odd_dir)
    pages = jobs.ingest_scans(spark, odd_dir)
    assert out.count() == pages.count()
    bad = out.where(F.col("error").isNotNull())
    assert bad.where(F.col("ink_share").isNotNull()).count() == 0
    assert out.where(F.col("error").isNull() & ((F.col("ink_share") < 0) | (F.col("ink_share") > 1))).count() == 0
