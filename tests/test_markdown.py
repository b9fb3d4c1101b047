"""Layout-element text jobs against pure-Python versions of their rules, plus worked examples."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from doctables import jobs
from doctables.operators import markdown


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_reflow_paragraphs_matches_rule(spark, request, which):
    root = request.getfixturevalue(which)
    got = Counter((r.image_id, r.reading_order, r.text) for r in jobs.reflow_paragraphs(spark, root).collect())
    els = spark.read.parquet(f"{root}/layout_elements.parquet").where("label = 'para' AND text IS NOT NULL")
    rows = {(r.image_id, r.reading_order, r.label, tuple(r.bbox or ()), r.text) for r in els.collect()}
    want = Counter((i, o, brute.reflow(t)) for i, o, _, _, t in rows)
    assert got == want


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_layout_tables_match_rule(spark, request, which):
    root = request.getfixturevalue(which)
    got = Counter((r.image_id, r.reading_order, r.markdown)
                  for r in jobs.layout_tables_to_markdown(spark, root).collect())
    els = spark.read.parquet(f"{root}/layout_elements.parquet").where("label = 'tab' AND text IS NOT NULL")
    rows = {(r.image_id, r.reading_order, tuple(r.bbox or ()), r.text) for r in els.collect() if r.text.strip()}
    want = Counter((i, o, brute.table_markdown(t)) for i, o, _, t in rows)
    assert got == want


def _one(spark, expr, text):
    return spark.createDataFrame([(text,)], "t string").select(expr(F.col("t")).alias("o")).first().o


def test_math_newlines_only_inside_formulas(spark):
    text = "a\nb $x\ny$ c\n$$p\nq$$ d $tail\n"
    out = _one(spark, markdown.math_newlines, text)
    assert out == "a\nb $x \\\\ y$ c\n$$p \\\\ q$$ d $tail\n"


def test_bare_latex_is_wrapped(spark):
    assert _one(spark, markdown.wrap_bare_math, r"x_{1} + y") == r"$x_{1} + y$"
    assert _one(spark, markdown.wrap_bare_math, r"\begin{array}a\end{array}") == r"$$\begin{array}a\end{array}$$"
    assert _one(spark, markdown.wrap_bare_math, "plain text") == "plain text"


def test_algorithm_caption_and_fence(spark):
    text = "\\begin{algorithm}\n\\caption{Sort}\n\\label{alg:1}\nstep one\n\\end{algorithm}"
    out = _one(spark, markdown.render_algorithm, text)
    assert out == "**Sort**\n\n```\nstep one\n```\n\n"


def test_cjk_lines_join_without_space(spark):
    assert _one(spark, markdown.reflow, "中文\n文字\nabc-\ndef") == "中文文字 abcdef"
