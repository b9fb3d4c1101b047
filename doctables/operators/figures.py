"""Figures that layout elements carry in their text, as image files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip

_URI = r"^data:image/([^;,]+);base64,"


def _embedded(elements: DataFrame, pages: DataFrame) -> DataFrame:
    """Figures with text of their own: ``kind`` of image, ``data`` in base64, and whether it ``decodes``."""
    text = strip(F.coalesce("text", F.lit("")))
    figures = (elements.where(F.col("label") == "fig").dropDuplicates(["image_id", "reading_order"])
               .select("image_id", "reading_order", text.alias("text"))
               .where((F.col("text") != "") & ~F.col("text").startswith("figures/") & ~F.col("text").startswith("![")))
    kind = F.regexp_extract("text", _URI, 1)
    figures = figures.join(pages.select("image_id", "stem"), "image_id").select(
        "image_id", "stem", "reading_order", F.when(kind == "", "png").otherwise(kind).alias("kind"), F.regexp_replace("text", _URI, "").alias("data"))
    whole = (F.length("data") % 4 == 0) & F.col("data").rlike(r"^[A-Za-z0-9+/]*={0,2}\z")
    return figures.withColumn("decodes", whole)


def figure_files(elements: DataFrame, pages: DataFrame) -> DataFrame:
    """(path, image_id, reading_order, content) of each embedded figure.

    Elements that link to a figure, or have no text, hold none.  A data URI
    names its type of image; other text is taken for PNG.
    """
    order = F.col("reading_order").cast("string")
    name = F.concat(F.lit("figures/"), "stem", F.lit("_figure_"), F.lpad(order, F.greatest(F.lit(3), F.length(order)), F.lit("0")), F.lit("."), "kind")
    return _embedded(elements, pages).where("decodes").select(name.alias("path"), "image_id", "reading_order", F.unbase64("data").alias("content"))


def unread_figures(elements: DataFrame, pages: DataFrame) -> DataFrame:
    """(image_id, reading_order) of embedded figures that are not valid base64."""
    return _embedded(elements, pages).where("not decodes").select("image_id", "reading_order")
