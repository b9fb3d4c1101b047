"""Stored layout-model replies to labelled boxes.

A reply is free text holding ``[x1,y1,x2,y2] label`` items, coordinates as
fractions of the page padded to a centred square.  Only the latest reply
per image counts.  Parsing is a regular-expression scan in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip

# One layout item: '[' four unsigned decimals separated by a comma and
# optional spaces ']' optional spaces, then a word label.
NUMBER = r"(\d*\.?\d+)"
ITEM_PATTERN = r"(?U)\[" + r",\s*".join([NUMBER] * 4) + r"\]\s*(\w+)"

#: Tokens the layout model emits around its answer.
SPECIAL_TOKENS = ("<pad>", "</s>")


def latest_replies(replies: DataFrame) -> DataFrame:
    """The reply with the latest ``received_at`` (then largest reply_id) per image.

    ``max_by`` aggregates partially before the shuffle, so an image with many
    retries costs one row per map task.
    """
    best = F.max_by(F.struct("reply_id", "prompt", "response"),
                    F.struct("received_at", "reply_id"))
    return (replies.groupBy("image_id").agg(best.alias("r"))
            .select("image_id", "r.reply_id", "r.prompt", "r.response"))


def newest_replies(replies: DataFrame) -> DataFrame:
    """The rows that :func:`latest_replies` takes, with all their columns, for tables that later replies are merged into."""
    rest = [c for c in replies.columns if c != "image_id"]
    return (replies.groupBy("image_id").agg(F.max_by(F.struct(*rest), F.struct("received_at", "reply_id")).alias("r"))
            .select("image_id", "r.*").select(*replies.columns))


def clean_response(response, prompt) -> F.Column:
    """Remove the echoed prompt and special tokens, then strip."""
    text = F.replace(response, prompt, F.lit(""))
    for token in SPECIAL_TOKENS:
        text = F.replace(text, F.lit(token), F.lit(""))
    return strip(text)


def parse_replies(replies: DataFrame) -> DataFrame:
    """One row per ``[x1,y1,x2,y2] label`` item of each image's latest reply."""
    latest = latest_replies(replies).select(
        "image_id", clean_response(F.col("response"), F.col("prompt")).alias("text"))
    groups = [F.regexp_extract_all("text", F.lit(ITEM_PATTERN), F.lit(i)) for i in range(1, 6)]
    zipped = latest.select("image_id", F.arrays_zip(*groups).alias("items"))
    exploded = zipped.select("image_id", F.posexplode("items").alias("elem_idx", "m"))
    fields = exploded.select("image_id", "elem_idx", F.col("m.*"))
    names = fields.columns[2:]
    return fields.select(
        "image_id", F.col("elem_idx").cast("int"),
        *[F.col(n).cast("double").alias(a) for n, a in zip(names[:4], ("fx1", "fy1", "fx2", "fy2"))],
        F.col(names[4]).alias("label"))


def square_boxes(parsed: DataFrame, page_sizes: DataFrame, table_label: str = "tab") -> DataFrame:
    """Table items in pixels of the square of side ``S = max(width, height)`` that the page is centred in, one or more each way."""
    tabs = (parsed.where(F.col("label") == table_label)
            .join(page_sizes, "image_id")
            .withColumn("S", F.greatest("width", "height")))

    def scaled(c):
        return F.least(F.greatest(F.floor(F.col(c) * F.col("S")), F.lit(0)), F.col("S")).cast("long")

    tabs = tabs.select("image_id", "elem_idx", "width", "height", "S",
                       scaled("fx1").alias("x1"), scaled("fy1").alias("y1"),
                       scaled("fx2").alias("x2"), scaled("fy2").alias("y2"))
    return (tabs.withColumn("x2", F.when(F.col("x2") <= F.col("x1"), F.col("x1") + 1).otherwise(F.col("x2")))
            .withColumn("y2", F.when(F.col("y2") <= F.col("y1"), F.col("y1") + 1).otherwise(F.col("y2"))))


def layout_table_boxes(parsed: DataFrame, page_sizes: DataFrame,
                       table_label: str = "tab", score: float = 0.95) -> DataFrame:
    """Table items in page pixels, each separated from the previous table box."""
    return separated_boxes(square_boxes(parsed, page_sizes, table_label), score)


def separated_boxes(tabs: DataFrame, score: float = 0.95) -> DataFrame:
    """Boxes of :func:`square_boxes` in page pixels, each separated from the previous one.

    In item order, a box overlapping the previous adjusted box starts at that
    box's bottom; this carries state from box to box, so it is a fold over each
    page's (few) table items.  The square offsets are then removed, the box
    clamped to the page, and empty boxes dropped.
    """
    per_page = (tabs.groupBy("image_id", "width", "height", "S")
                .agg(F.array_sort(F.collect_list(F.struct("elem_idx", "x1", "y1", "x2", "y2"))).alias("b")))
    box_type = "array<struct<elem_idx:int,x1:bigint,y1:bigint,x2:bigint,y2:bigint>>"

    def step(acc, x):
        prev = F.element_at(acc, -1)
        hit = (F.size(acc) > 0) & (x["x1"] < prev["x2"]) & (x["x2"] > prev["x1"]) \
            & (x["y1"] < prev["y2"]) & (x["y2"] > prev["y1"])
        y1 = F.when(hit, prev["y2"]).otherwise(x["y1"])
        y2 = F.when(hit & (x["y2"] <= y1), y1 + 1).otherwise(x["y2"])
        return F.array_append(acc, F.struct(x["elem_idx"].alias("elem_idx"), x["x1"].alias("x1"),
                                            y1.alias("y1"), x["x2"].alias("x2"), y2.alias("y2")))

    adjusted = per_page.select(
        "image_id", "width", "height", "S",
        F.explode(F.aggregate("b", F.array().cast(box_type), step)).alias("b"))
    ox = F.floor((F.col("S") - F.col("width")) / 2)
    oy = F.floor((F.col("S") - F.col("height")) / 2)

    def clamp(c, lo, hi):
        return F.least(F.greatest(c, F.lit(0)), hi)

    mapped = adjusted.select(
        "image_id", F.col("b.elem_idx").alias("elem_idx"),
        clamp(F.col("b.x1") - ox, 0, F.col("width")).alias("x1"),
        clamp(F.col("b.y1") - oy, 0, F.col("height")).alias("y1"),
        clamp(F.col("b.x2") - ox, 0, F.col("width")).alias("x2"),
        clamp(F.col("b.y2") - oy, 0, F.col("height")).alias("y2"),
    ).where((F.col("x2") > F.col("x1")) & (F.col("y2") > F.col("y1")))
    from pyspark.sql import Window
    order = Window.partitionBy("image_id").orderBy("elem_idx")
    return mapped.select(
        "image_id", (F.row_number().over(order) - 1).cast("int").alias("det_idx"),
        *[F.col(c).cast("double").alias(c) for c in ("x1", "y1", "x2", "y2")],
        F.lit(score).alias("score"), F.lit("table").alias("label"))


def _parse_replies_sql() -> str:
    from ..functions.text import STRIP_SQL
    num = r"(\d*\.?\d+)"
    item = r"\[" + r",\s*".join([num] * 4) + r"\]\s*([\p{L}\p{N}_]+)"
    cleaned = STRIP_SQL.format("replace(replace(replace(response, prompt, ''), '<pad>', ''), '</s>', '')")
    groups = ",\n       ".join(f"regexp_extract_all(t, '{item}', {i}) AS g{i}" for i in range(1, 6))
    return f"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY received_at DESC, reply_id DESC) AS rn
                 FROM layout_replies) WHERE rn = 1),
cleaned AS (SELECT image_id, {cleaned} AS t FROM latest),
m AS (SELECT image_id, {groups} FROM cleaned),
e AS (SELECT image_id, g1, g2, g3, g4, g5, generate_subscripts(g1, 1) AS i FROM m)
SELECT image_id, CAST(i - 1 AS INTEGER) AS elem_idx, CAST(g1[i] AS DOUBLE) AS fx1, CAST(g2[i] AS DOUBLE) AS fy1,
       CAST(g3[i] AS DOUBLE) AS fx2, CAST(g4[i] AS DOUBLE) AS fy2, g5[i] AS label
FROM e
"""


#: Reference SQL (DuckDB) for the parsed layout replies.
PARSE_LAYOUT_REPLIES_SQL = _parse_replies_sql()

#: Reference SQL (DuckDB) for the layout-model table boxes (the previous-box rule as a recursive CTE).
LAYOUT_TABLE_BOXES_SQL = f"""
WITH RECURSIVE parsed AS ({PARSE_LAYOUT_REPLIES_SQL}),
tabs AS (
  SELECT p.image_id, p.elem_idx, s.width AS W, s.height AS H, greatest(s.width, s.height) AS S,
         least(greatest(trunc(fx1 * greatest(s.width, s.height)), 0), greatest(s.width, s.height)) AS x1,
         least(greatest(trunc(fy1 * greatest(s.width, s.height)), 0), greatest(s.width, s.height)) AS y1,
         least(greatest(trunc(fx2 * greatest(s.width, s.height)), 0), greatest(s.width, s.height)) AS x2r,
         least(greatest(trunc(fy2 * greatest(s.width, s.height)), 0), greatest(s.width, s.height)) AS y2r
  FROM parsed p JOIN scans s ON s.image_id = p.image_id AND s.width > 0 AND s.height > 0
  WHERE p.label = 'tab'),
fixed AS (
  SELECT *, CASE WHEN x2r <= x1 THEN x1 + 1 ELSE x2r END AS x2, CASE WHEN y2r <= y1 THEN y1 + 1 ELSE y2r END AS y2,
         row_number() OVER (PARTITION BY image_id ORDER BY elem_idx) AS k
  FROM tabs),
adj AS (
  SELECT image_id, k, elem_idx, W, H, S, x1, y1, x2, y2 FROM fixed WHERE k = 1
  UNION ALL
  SELECT f.image_id, f.k, f.elem_idx, f.W, f.H, f.S, f.x1,
         CASE WHEN f.x1 < a.x2 AND f.x2 > a.x1 AND f.y1 < a.y2 AND f.y2 > a.y1 THEN a.y2 ELSE f.y1 END,
         f.x2,
         CASE WHEN f.x1 < a.x2 AND f.x2 > a.x1 AND f.y1 < a.y2 AND f.y2 > a.y1
              THEN greatest(f.y2, a.y2 + 1) ELSE f.y2 END
  FROM adj a JOIN fixed f ON f.image_id = a.image_id AND f.k = a.k + 1),
mapped AS (
  SELECT image_id, elem_idx,
         least(greatest(x1 - (S - W) // 2, 0), W) AS x1, least(greatest(y1 - (S - H) // 2, 0), H) AS y1,
         least(greatest(x2 - (S - W) // 2, 0), W) AS x2, least(greatest(y2 - (S - H) // 2, 0), H) AS y2
  FROM adj)
SELECT image_id, CAST(row_number() OVER (PARTITION BY image_id ORDER BY elem_idx) - 1 AS INTEGER) AS det_idx,
       CAST(x1 AS DOUBLE) AS x1, CAST(y1 AS DOUBLE) AS y1, CAST(x2 AS DOUBLE) AS x2, CAST(y2 AS DOUBLE) AS y2,
       CAST(0.95 AS DOUBLE) AS score, 'table' AS label
FROM mapped WHERE x2 > x1 AND y2 > y1
"""
