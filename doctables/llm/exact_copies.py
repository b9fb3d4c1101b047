"""Exact deduplication by a content sort.

Rows are range-partitioned by their leading bytes and digest (Spark samples
the splitters), sorted within each partition by the whole normalised text,
and each run of fully equal neighbours keeps one row.

A text with very many copies would fill one task.  A first pass counts rows
by SHA-256; the copies of the most frequent texts are dealt over several
parts of bounded size, each a run of its own in the sort, and the counting
pass supplies the group's size and keeper.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doctables.llm.frames import numbered, restored

#: Texts whose copies are dealt over several parts; every other text has at most 1/10,000 of all rows.
SPLIT_TEXTS = 10_000


def _sorted_runs(docs: DataFrame, text: str, identifier: str, keep: str,
                 normalise: Callable[[Column], Column] | None, part_rows: int) -> tuple[DataFrame, dict[str, str]]:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep is 'smallest' or 'largest', not {keep!r}")
    frame, at = numbered(docs)
    key, words = F.col(at[identifier]), F.col(at[text])
    content = F.coalesce(normalise(words) if normalise else words, F.lit(""))
    rows = frame.withColumns({"content": content, "no_text": words.isNull()})
    if normalise is None:  # the text travels once, as content
        rows = rows.drop(at[text])
    rows = rows.withColumn("digest", F.sha2("content", 256))

    best = F.min if keep == "smallest" else F.max
    order = F.asc_nulls_last if keep == "smallest" else F.desc_nulls_last
    many = (rows.groupBy("digest").agg(F.count("*").alias("many_rows"), best(key).alias("many_keep"))
            .where(F.col("many_rows") > part_rows)
            .orderBy(F.desc("many_rows"), "digest").limit(SPLIT_TEXTS))
    rows = rows.join(F.broadcast(many), "digest", "left").withColumns({
        "part": F.when(F.col("many_rows").isNotNull(),
                       F.pmod(F.xxhash64(key), F.ceil(F.col("many_rows") / part_rows))).otherwise(F.lit(0)),
        "lead": F.substring("content", 1, 16)})

    runs = rows.repartitionByRange("lead", "digest", "part")
    run = Window.partitionBy("lead", "digest", "part", "content")
    runs = runs.withColumns({
        "place": F.row_number().over(run.orderBy(order(at[identifier]))),
        "run_rows": F.count("*").over(run),
        "run_keep": best(key).over(run)})
    runs = runs.withColumns({
        "keep_id": F.when(F.col("many_rows").isNull(), F.col("run_keep")).otherwise(F.col("many_keep")),
        "group_size": F.coalesce("many_rows", "run_rows")})
    runs = runs.withColumn("kept", (F.col("place") == 1) & key.eqNullSafe(F.col("keep_id")))
    if normalise is None:
        runs = runs.withColumn(at[text], F.when(~F.col("no_text"), F.col("content")))
    return runs, at


def mark_exact_copies(docs: DataFrame, *, text: str = "text", identifier: str = "doc_id", keep: str = "smallest",
                      normalise: Callable[[Column], Column] | None = None, part_rows: int = 1000) -> DataFrame:
    """One row per row of ``docs``: its identifier, and what became of its text.

    Columns: the identifier, ``keep_id`` (identifier of the row that stays),
    ``group_size`` (rows with this text), ``kept`` and ``text_sha256`` of the
    normalised text.  A null text equals an empty one.  Of rows that share
    text and identifier, one stays.  Null identifiers stay only if no other
    row has the text, and then one of them.  Other columns are ignored; an
    empty table gives an empty result.
    """
    runs, at = _sorted_runs(docs, text, identifier, keep, normalise, part_rows)
    return runs.select(F.col(at[identifier]).alias(identifier), "keep_id", "group_size", "kept",
                       F.col("digest").alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, *, text: str = "text", identifier: str = "doc_id", keep: str = "smallest",
                      normalise: Callable[[Column], Column] | None = None, part_rows: int = 1000) -> DataFrame:
    """The rows of ``docs`` that :func:`mark_exact_copies` keeps, with all their columns."""
    runs, _ = _sorted_runs(docs, text, identifier, keep, normalise, part_rows)
    return restored(runs.where("kept"), docs)
