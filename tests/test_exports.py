"""Stored tables, files and reports read back; text of born-digital pages; targets from COCO documents."""

import json
from pathlib import Path

import pytest
from doctables.sources.pdf import pdf_page_text
from doctables.sources.tokenfiles import read_token_files


def test_pdf_lines_keep_hyphens_and_lose_footnote_numbers(spark):
    spans = [(1, 0, 0, 0, " A well-", 0), (1, 1, 1, 0, "known", None), (1, 2, 1, 0, " 12 ", 1), (1, 3, 1, 0, "th", 5), (1, 4, 2, 0, "x -", 0),
             (1, 5, 3, 0, "7", 4), (1, 6, 0, 1, "  ", 0), (1, 7, 1, 1, "end ", 0), (2, 0, 0, 0, "+3", 1)]
    df = spark.createDataFrame(spans, "image_id long, span_num int, line_num int, block_num int, text string, flags int")
    assert dict(pdf_page_text(df).collect()) == {1: "A well-knownth x - 7 end", 2: ""}
