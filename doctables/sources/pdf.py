"""Text of born-digital pages from the spans of their PDF files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip

#: The bit of a span's style flags that marks superscript.
SUPERSCRIPT = 1


def pdf_page_text(spans: DataFrame) -> DataFrame:
    """(image_id, text): each page's spans with their own spacing, without superscript numbers.

    Lines are stripped and joined by a space, but for lines that end in a
    hyphen after a character: the next line follows at once.  A page without
    text left gives ''.
    """
    note = F.coalesce(F.col("flags").bitwiseAND(SUPERSCRIPT) == SUPERSCRIPT, F.lit(False)) & strip(F.col("text")).rlike(r"\A[+-]?[0-9]+\z")
    lines = spans.groupBy("image_id", "block_num", "line_num").agg(
        F.array_sort(F.collect_list(F.when(~note, F.struct("span_num", "text")))).alias("s"))
    line = F.when(F.size("s") > 0, F.struct("block_num", "line_num", F.array_join("s.text", "").alias("line")))
    pages = lines.groupBy("image_id").agg(F.array_sort(F.collect_list(line)).alias("l"))

    def spaced(x, i):
        text = strip(x["line"])
        joined = F.when((text == "") | text.rlike(r"[^ ]-\z"), text).otherwise(F.concat(text, F.lit(" ")))
        return F.when(i < F.size("l") - 1, joined).otherwise(x["line"])

    return pages.select("image_id", strip(F.array_join(F.transform("l", spaced), "")).alias("text"))
