"""OCR words to page tokens.

Only the latest OCR run of a page counts, re-delivered rows count once and
low-confidence words are dropped.  Words are ordered top to bottom by the y
of their polygon's first point; a word opens a new line when its top differs
by more than ``line_gap`` pixels from the top of the word that opened the
current line.  That anchor rule is order dependent, so it is a fold over
each page's sorted word array, evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import strip

MIN_CONFIDENCE = 0.4
LINE_GAP = 15.0

TOKEN_COLUMNS = ["image_id", "span_num", "text", "x1", "y1", "x2", "y2",
                 "line_num", "block_num", "confidence"]


def latest_run(ocr_words: DataFrame) -> DataFrame:
    """Rows of each page's latest OCR run, each (image_id, ocr_at, word_idx) once."""
    latest = Window.partitionBy("image_id")
    return (ocr_words
            .withColumn("_latest", F.max("ocr_at").over(latest))
            .where(F.col("ocr_at") == F.col("_latest"))
            .drop("_latest")
            .dropDuplicates(["image_id", "ocr_at", "word_idx"]))


def kept_words(ocr_words: DataFrame, min_conf: float = MIN_CONFIDENCE) -> DataFrame:
    """Latest-run words above the confidence floor, with box and sort keys."""
    xs = F.transform("polygon", lambda p: p[0])
    ys = F.transform("polygon", lambda p: p[1])
    return (latest_run(ocr_words)
            .where(F.col("confidence") >= min_conf)
            .select(
                "image_id", "word_idx", "confidence",
                F.col("polygon")[0][1].alias("_order_y"),
                F.array_min(ys).alias("_min_y"),
                F.array_min(xs).cast("int").alias("x1"),
                F.array_min(ys).cast("int").alias("y1"),
                F.array_max(xs).cast("int").alias("x2"),
                F.array_max(ys).cast("int").alias("y2"),
                F.coalesce(strip(F.col("text")), F.lit("")).alias("text")))


def number_lines(words: DataFrame, line_gap: float = LINE_GAP) -> DataFrame:
    """Assign ``span_num`` and ``line_num`` per page with the anchor fold.

    ``words`` needs image_id, word_idx, _order_y, _min_y and the payload
    columns.  One page's words travel together (bounded by the page), sorted
    by (_order_y, word_idx).
    """
    payload = [c for c in words.columns if c not in ("image_id",)]
    per_page = (words.groupBy("image_id")
                .agg(F.array_sort(F.collect_list(F.struct(
                    F.col("_order_y").alias("k0"), F.col("word_idx").alias("k1"),
                    *[F.col(c) for c in payload]))).alias("w")))
    init = F.struct(F.lit(None).cast("double").alias("anchor"),
                    F.lit(-1).alias("line"),
                    F.array().cast("array<int>").alias("lines"))

    def step(acc, x):
        opens = acc["anchor"].isNull() | (F.abs(x["_min_y"] - acc["anchor"]) > line_gap)
        line = F.when(opens, acc["line"] + 1).otherwise(acc["line"])
        return F.struct(F.when(opens, x["_min_y"]).otherwise(acc["anchor"]).alias("anchor"),
                        line.alias("line"),
                        F.array_append(acc["lines"], line).alias("lines"))

    folded = per_page.select(
        "image_id", "w", F.aggregate("w", init, step)["lines"].alias("lines"))
    return (folded.select("image_id", F.posexplode("w").alias("span_num", "t"), "lines")
            .select("image_id", F.col("span_num").cast("int"), "t.*",
                    F.element_at("lines", F.col("span_num") + 1).alias("line_num")))


def page_tokens(ocr_words: DataFrame, min_conf: float = MIN_CONFIDENCE,
                line_gap: float = LINE_GAP) -> DataFrame:
    """One row per kept word of each page's latest run, numbered and lined."""
    numbered = number_lines(kept_words(ocr_words, min_conf), line_gap)
    return numbered.select(
        "image_id", "span_num", "text", "x1", "y1", "x2", "y2",
        F.col("line_num").cast("int"), F.lit(0).alias("block_num"), "confidence")


def token_documents(tokens: DataFrame) -> DataFrame:
    """One JSON token list per page (image_id, json), tokens in span order."""
    return (tokens.groupBy("image_id")
            .agg(F.array_sort(F.collect_list(F.struct(
                "span_num", "text",
                F.array(*[F.col(c).cast("double") for c in ("x1", "y1", "x2", "y2")]).alias("bbox"),
                "line_num", "block_num", "confidence"))).alias("tokens"))
            .select("image_id", F.to_json("tokens").alias("json")))


def token_page_counts(pages: DataFrame, tokens: DataFrame) -> DataFrame:
    """One row: registered pages with and without tokens."""
    have = tokens.select("image_id").distinct().withColumn("_has", F.lit(True))
    joined = pages.select("image_id").join(have, "image_id", "left")
    return joined.agg(F.count_if(F.col("_has").isNotNull()).alias("pages_with_tokens"),
                      F.count_if(F.col("_has").isNull()).alias("pages_without_tokens"))


def ocr_stats(scans: DataFrame, tokens: DataFrame) -> DataFrame:
    """Pages attempted, succeeded and failed, total and mean tokens per good page."""
    from .scans import image_files
    attempted = image_files(scans).select("image_id").distinct()
    per_page = tokens.groupBy("image_id").agg(F.count(F.lit(1)).alias("n"))
    joined = attempted.join(per_page, "image_id", "left")
    agg = joined.agg(F.count(F.lit(1)).alias("attempted"),
                     F.count_if(F.col("n") > 0).alias("succeeded"),
                     F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_tokens"))
    return agg.select(
        "attempted", "succeeded", (F.col("attempted") - F.col("succeeded")).alias("failed"),
        "total_tokens",
        F.when(F.col("succeeded") > 0, F.col("total_tokens") / F.col("succeeded"))
        .otherwise(F.lit(0.0)).alias("mean_tokens"))


def _page_tokens_sql(min_conf: float = MIN_CONFIDENCE, line_gap: float = LINE_GAP) -> str:
    from ..functions.text import STRIP_SQL
    return f"""
WITH RECURSIVE latest AS (
  SELECT DISTINCT ON (w.image_id, w.word_idx) w.*
  FROM ocr_words w
  JOIN (SELECT image_id, max(ocr_at) AS m FROM ocr_words GROUP BY image_id) l
    ON w.image_id = l.image_id AND w.ocr_at = l.m),
kept AS (
  SELECT image_id, word_idx, confidence, polygon[1][2] AS oy,
         list_min(list_transform(polygon, lambda p: p[2])) AS min_y,
         CAST(trunc(list_min(list_transform(polygon, lambda p: p[1]))) AS INTEGER) AS x1,
         CAST(trunc(list_min(list_transform(polygon, lambda p: p[2]))) AS INTEGER) AS y1,
         CAST(trunc(list_max(list_transform(polygon, lambda p: p[1]))) AS INTEGER) AS x2,
         CAST(trunc(list_max(list_transform(polygon, lambda p: p[2]))) AS INTEGER) AS y2,
         coalesce({STRIP_SQL.format('text')}, '') AS text
  FROM latest WHERE confidence >= {min_conf}),
ordered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY image_id ORDER BY oy, word_idx) - 1 AS INTEGER) AS span_num
  FROM kept),
lines AS (
  SELECT image_id, span_num, min_y AS anchor, 0 AS line_num FROM ordered WHERE span_num = 0
  UNION ALL
  SELECT o.image_id, o.span_num,
         CASE WHEN abs(o.min_y - l.anchor) > {line_gap} THEN o.min_y ELSE l.anchor END,
         CASE WHEN abs(o.min_y - l.anchor) > {line_gap} THEN l.line_num + 1 ELSE l.line_num END
  FROM lines l JOIN ordered o ON o.image_id = l.image_id AND o.span_num = l.span_num + 1)
SELECT o.image_id, o.span_num, o.text, o.x1, o.y1, o.x2, o.y2, CAST(l.line_num AS INTEGER) AS line_num,
       0 AS block_num, o.confidence
FROM ordered o JOIN lines l USING (image_id, span_num)
"""


#: Reference SQL (DuckDB) for page tokens.
PAGE_TOKENS_SQL = _page_tokens_sql()

#: Reference SQL (DuckDB) for the OCR stage report.
OCR_STATS_SQL = f"""
WITH tokens AS ({PAGE_TOKENS_SQL}),
attempted AS (
  SELECT DISTINCT image_id FROM scans
  WHERE regexp_matches(lower(file_name), '\\.(jpg|jpeg|png|tif|tiff|bmp)$')),
per_page AS (SELECT image_id, count(*) AS n FROM tokens GROUP BY image_id),
j AS (SELECT a.image_id, coalesce(p.n, 0) AS n FROM attempted a LEFT JOIN per_page p USING (image_id))
SELECT count(*) AS attempted, count(*) FILTER (WHERE n > 0) AS succeeded,
       count(*) FILTER (WHERE n = 0) AS failed, CAST(sum(n) AS BIGINT) AS total_tokens,
       CASE WHEN count(*) FILTER (WHERE n > 0) > 0
            THEN sum(n) / count(*) FILTER (WHERE n > 0) ELSE 0.0 END AS mean_tokens
FROM j
"""
