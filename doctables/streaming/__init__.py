"""Streaming jobs: raw rows arrive over time and result tables stay current.

Each job reads one input table as a file stream, keeps its progress in a
checkpoint under the session's shared checkpoint folder, and maintains a
result table that equals the corresponding batch job over all rows seen.
Running a job again resumes the stream; once every input file has been
processed, it returns the stored result.  If the table was rewritten since,
the job starts over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import layout, ocr, scans
from .upserts import read_result, run_upsert_stream, stream_base, stream_table


def stream_page_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page tokens kept current as OCR rows arrive; a later run of a page replaces the earlier one."""
    base = stream_base(spark, "page_tokens", tables_dir, "ocr_words")
    source = stream_table(spark, tables_dir, "ocr_words")
    run_upsert_stream(source, "image_id", base, ocr.page_tokens, ocr.latest_run).awaitTermination()
    return read_result(spark, base, ocr.TOKEN_COLUMNS)


def stream_layout_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layout-model table boxes kept current as replies arrive; the latest reply per page wins."""
    base = stream_base(spark, "layout_boxes", tables_dir, "layout_replies")
    sizes = scans.page_sizes(spark.read.parquet(f"{tables_dir.rstrip('/')}/scans.parquet"))

    def compute(replies: DataFrame) -> DataFrame:
        return layout.layout_table_boxes(layout.parse_replies(replies), sizes)

    source = stream_table(spark, tables_dir, "layout_replies")
    run_upsert_stream(source, "image_id", base, compute, layout.newest_replies).awaitTermination()
    return read_result(spark, base, ["image_id", "det_idx", "x1", "y1", "x2", "y2", "score", "label"])
