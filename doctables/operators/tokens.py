"""Page tokens placed into crops, tables and documents.

Every spatial step is an equi-join on the page key with an overlap share as
the residual filter; a page holds a bounded number of crops and tables, so
the joined pairs stay proportional to the tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import boxes
from ..functions.text import strip

MIN_SHARE = 0.5
_BOX = ["x1", "y1", "x2", "y2"]


def crops_of(structure_slots: DataFrame) -> DataFrame:
    """Distinct crops (crop_id, image_id, window corners, rotated, crop size)."""
    w = F.col("crop_window")
    return (structure_slots.select("crop_id", "image_id", "crop_window", "rotated",
                                   "crop_width", "crop_height").distinct()
            .select("crop_id", "image_id", w[0].alias("wx1"), w[1].alias("wy1"),
                    w[2].alias("wx2"), w[3].alias("wy2"), "rotated", "crop_width", "crop_height"))


def box_in_crop() -> list:
    """The page box ``x1..y2`` in the coordinates of the crop with window ``wx1..wy2``.

    Rotated crops are turned 90 degrees: ``[Hc - y2 - 1, x1, Hc - y1 - 1, x2]``
    with ``Hc`` the window height.
    """
    sx1, sy1 = F.col("x1") - F.col("wx1"), F.col("y1") - F.col("wy1")
    sx2, sy2 = F.col("x2") - F.col("wx1"), F.col("y2") - F.col("wy1")
    hc = F.col("wy2") - F.col("wy1")
    rot = F.col("rotated")
    return [F.when(rot, hc - sy2 - 1).otherwise(sx1).alias("x1"), F.when(rot, sx1).otherwise(sy1).alias("y1"),
            F.when(rot, hc - sy1 - 1).otherwise(sx2).alias("x2"), F.when(rot, sx2).otherwise(sy2).alias("y2")]


def crop_tokens(crops: DataFrame, tokens: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Page tokens mostly inside each crop window, in crop coordinates; a token may belong to several crops."""
    t = tokens.select("image_id", "span_num", "text", "line_num",
                      *[F.col(c).cast("double").alias(c) for c in _BOX])
    j = crops.join(t, "image_id")
    tb = boxes.cols()
    wb = (F.col("wx1"), F.col("wy1"), F.col("wx2"), F.col("wy2"))
    j = j.where((boxes.area(tb) > 0) & (boxes.iob(tb, wb) >= min_share))
    return j.select("crop_id", "image_id", "span_num", "text", *box_in_crop(), "line_num")


def pages_without_tokens(pages: DataFrame, ocr_words: DataFrame, tokens: DataFrame) -> DataFrame:
    """Registered pages with no non-empty token: reason 'missing' (never OCR'd) or 'empty'."""
    good = tokens.where(F.col("text") != "").select("image_id").distinct()
    seen = ocr_words.select("image_id").distinct().withColumn("_seen", F.lit(True))
    return (pages.select("image_id", "stem").join(good, "image_id", "left_anti")
            .join(seen, "image_id", "left")
            .select("image_id", "stem",
                    F.when(F.col("_seen").isNull(), F.lit("missing")).otherwise(F.lit("empty")).alias("reason")))


def words_in_tables(tables: DataFrame, tokens: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """(image_id, obj_idx, span_num, text) for tokens mostly inside each table box."""
    from .detection import tokens_in_boxes
    return tokens_in_boxes(tables, tokens, ["image_id", "obj_idx"], min_share)


def page_text(tokens: DataFrame, key: list[str] = ["image_id"]) -> DataFrame:
    """Plain text per page, or other ``key`` that begins with the page: tokens in (block, line, span) order.

    Tokens of a line are joined by one space; every line but the last is
    stripped; lines are joined by one space and the result stripped.  The
    input is hash-partitioned by page once, so the per-line and per-page
    aggregates both reuse that partitioning.
    """
    t = tokens.repartition("image_id")
    lines = t.groupBy(*key, "block_num", "line_num").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("span_num", "text"))),
                                 lambda x: x["text"]), " ").alias("line"))
    pages = lines.groupBy(*key).agg(
        F.array_sort(F.collect_list(F.struct("block_num", "line_num", "line"))).alias("ls"))
    n = F.size("ls")
    joined = F.array_join(F.transform(
        "ls", lambda x, i: F.when(i < n - 1, strip(x["line"])).otherwise(x["line"])), " ")
    return pages.select(*key, strip(joined).alias("text"))


def page_text_with_tables(tokens: DataFrame, tables: DataFrame) -> DataFrame:
    """(image_id, text, n_tables): each page's text with its tables as HTML in their places.

    ``tables`` are crops with their window and ``html``.  Tokens that lie
    mostly in a window are left out, as the table has them.  The others form
    passages between the tables, which follow each other by their top edge: a
    token comes after all tables that begin at or above its own top.
    """
    window = F.struct("wy1", "crop_id", "wx1", "wx2", "wy2")
    windows = tables.groupBy("image_id").agg(F.array_sort(F.collect_list(window)).alias("w"))
    inside = lambda w: boxes.iob(boxes.cols(), (w["wx1"], w["wy1"], w["wx2"], w["wy2"])) >= MIN_SHARE
    free = tokens.join(windows, "image_id", "left").withColumn("w", F.coalesce("w", F.array().cast(windows.schema["w"].dataType)))
    free = free.where(~F.exists("w", inside)).withColumn("place", 2 * F.size(F.filter("w", lambda w: w["wy1"] <= F.col("y1"))))
    order = Window.partitionBy("image_id").orderBy("wy1", "crop_id")
    placed = tables.select("image_id", (2 * F.row_number().over(order) - 1).alias("place"), F.col("html").alias("text"))
    parts = page_text(free, ["image_id", "place"]).unionByName(placed).groupBy("image_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "text"))).alias("p"), F.count_if(F.col("place") % 2 == 1).cast("int").alias("n_tables"))
    return parts.select("image_id", F.array_join(F.filter(F.col("p.text"), lambda t: t != ""), "\n").alias("text"), "n_tables")


def document_word_counts(tokens: DataFrame, pages: DataFrame) -> DataFrame:
    """Pages, tokens and characters per source document.

    Tokens are first reduced per page (on the page partitioning they already
    have), so the per-document aggregate sees one row per page and its
    partial aggregation absorbs very large documents.
    """
    per_page = tokens.groupBy("image_id").agg(F.count(F.lit(1)).alias("n"),
                                              F.sum(F.char_length("text")).alias("c"))
    j = per_page.join(pages.select("image_id", "source_file"), "image_id")
    return j.groupBy("source_file").agg(F.count(F.lit(1)).alias("pages"),
                                        F.sum("n").cast("bigint").alias("tokens"),
                                        F.sum("c").cast("bigint").alias("chars"))


def _tokens_sql():
    from ..functions.text import STRIP_SQL
    from ..sources.ocr import PAGE_TOKENS_SQL
    from ..sources.scans import INGEST_SCANS_SQL
    return STRIP_SQL, PAGE_TOKENS_SQL, INGEST_SCANS_SQL


_STRIP, _TOKENS, _PAGES = _tokens_sql()

#: Reference SQL (DuckDB) for each page's plain text.
PAGE_TEXT_SQL = f"""
WITH RECURSIVE t AS ({_TOKENS}),
l AS (SELECT image_id, block_num, line_num, string_agg(text, ' ' ORDER BY span_num) AS lt
      FROM t GROUP BY image_id, block_num, line_num),
r AS (SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY block_num DESC, line_num DESC) AS back FROM l)
SELECT image_id,
       {_STRIP.format("string_agg(CASE WHEN back = 1 THEN lt ELSE " + _STRIP.format("lt") + " END, ' ' ORDER BY block_num, line_num)")} AS text
FROM r GROUP BY image_id
"""

#: Reference SQL (DuckDB) for per-document word counts.
DOCUMENT_WORD_COUNTS_SQL = f"""
WITH RECURSIVE t AS ({_TOKENS}),
p AS ({_PAGES})
SELECT p.source_file, count(DISTINCT t.image_id) AS pages, count(*) AS tokens, CAST(sum(length(t.text)) AS BIGINT) AS chars
FROM t JOIN p ON p.image_id = t.image_id GROUP BY p.source_file
"""

#: Reference SQL (DuckDB) for registered pages without usable tokens.
PAGES_WITHOUT_TOKENS_SQL = f"""
WITH RECURSIVE t AS ({_TOKENS}),
p AS ({_PAGES})
SELECT p.image_id, p.stem,
       CASE WHEN EXISTS (SELECT 1 FROM ocr_words w WHERE w.image_id = p.image_id) THEN 'empty' ELSE 'missing' END AS reason
FROM p WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.image_id = p.image_id AND t.text <> '')
"""

#: Reference SQL (DuckDB) for page tokens mapped into structure crops.
CROP_TOKENS_SQL = f"""
WITH RECURSIVE t AS ({_TOKENS}),
c AS (SELECT DISTINCT crop_id, image_id, crop_window, rotated, crop_width, crop_height FROM structure_slots),
j AS (
  SELECT c.crop_id, c.image_id, c.rotated, crop_window[1] AS wx1, crop_window[2] AS wy1, crop_window[4] AS wy2,
         t.span_num, t.text, t.line_num, t.x1, t.y1, t.x2, t.y2,
         greatest(least(t.x2, crop_window[3]) - greatest(t.x1, crop_window[1]), 0)
           * greatest(least(t.y2, crop_window[4]) - greatest(t.y1, crop_window[2]), 0) AS inter,
         CAST((t.x2 - t.x1) AS DOUBLE) * (t.y2 - t.y1) AS area
  FROM c JOIN t ON t.image_id = c.image_id),
k AS (SELECT *, x1 - wx1 AS sx1, y1 - wy1 AS sy1, x2 - wx1 AS sx2, y2 - wy1 AS sy2, wy2 - wy1 AS hc
      FROM j WHERE area > 0 AND inter / area >= 0.5)
SELECT crop_id, image_id, span_num, text,
       CASE WHEN rotated THEN hc - sy2 - 1 ELSE sx1 END AS x1,
       CASE WHEN rotated THEN sx1 ELSE sy1 END AS y1,
       CASE WHEN rotated THEN hc - sy1 - 1 ELSE sx2 END AS x2,
       CASE WHEN rotated THEN sx2 ELSE sy2 END AS y2,
       line_num
FROM k
"""
