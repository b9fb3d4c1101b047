"""Tables that run on over the following pages of a document, joined into one.

A document may have any number of pages, so no task walks through one.  Each
table is linked to the one before it by a join, and finds the start of its
chain in steps that double in length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .grid import TABLE_KEY, cells_to_grid, column_names, records, table_extent


def _chain_starts(links: DataFrame) -> DataFrame:
    """(id, start, rows): the first table of each linked table's chain, and the body rows before it.

    ``links`` has the same columns, with the previous table as ``start``.  A
    chain of n tables takes about log2(n) joins.
    """
    while True:
        further = links.select(F.col("id").alias("start"), F.col("start").alias("next"), F.col("rows").alias("more"))
        links = materialize(links.join(further, "start", "left").select(
            "id", F.coalesce("next", "start").alias("start"), (F.col("rows") + F.coalesce("more", F.lit(0))).alias("rows"),
            F.col("next").isNotNull().alias("moved")))
        if links.where("moved").isEmpty():
            return links.drop("moved")


def _neighbours(tables: DataFrame, pages: DataFrame) -> DataFrame:
    """(a, b): the last table of a page and the first of the next one, if they have equally many columns."""
    place = ["source_file", "page_num"]
    single = pages.withColumn("n", F.count("*").over(Window.partitionBy(*place))).where("n = 1").select("image_id", *place)
    ends = tables.join(single, "image_id").groupBy("id.origin", *place).agg(
        *[end(F.struct("id", "n_cols", "h", "n_rows", "names"), "id.table_id").alias(name) for end, name in ((F.min_by, "b"), (F.max_by, "a"))])
    before = ends.select("origin", "source_file", (F.col("page_num") + 1).alias("page_num"), "a")
    return before.join(ends.drop("a"), ["origin", *place]).where("a.n_cols = b.n_cols").select("a", "b")


def join_continued_tables(cells: DataFrame, tables: DataFrame, pages: DataFrame) -> DataFrame:
    """(table_id, origin, row, col, part_id, column_name, value): body rows of joined tables, numbered through all parts.

    ``cells`` are parsed cells, ``tables`` (table_id, origin, image_id) tells
    the page of each table, and ``pages`` are the registered pages.  The first
    table of a page continues the last one of the page before if it has as
    many columns, and either no header or the same column names.  One without
    a header takes over the names of the table that it continues.  Tables of
    pages that share their number stand alone, and those of other pages are
    left out.  ``table_id`` and the names are those of the first part.
    """
    named = column_names(cells, cells_to_grid(cells)).groupBy(*TABLE_KEY).agg(
        F.array_sort(F.collect_list(F.struct("col", "column_name")))["column_name"].alias("names"))
    known = tables.join(pages.select("image_id"), "image_id", "left_semi")
    known = materialize(known.join(table_extent(cells), TABLE_KEY).join(named, TABLE_KEY)
                        .select(F.struct(*TABLE_KEY).alias("id"), "image_id", "n_rows", "n_cols", "h", "names"))
    pairs = materialize(_neighbours(known, pages))

    def links(found: DataFrame) -> DataFrame:
        return found.select("b.id", F.col("a.id").alias("start"), (F.col("a.n_rows") - F.col("a.h") - 1).cast("long").alias("rows"))

    # Tables without a header continue any table of their width, so the names that reach each table are known first.
    headless = F.col("b.h") < 0
    heads = _chain_starts(links(pairs.where(headless))).select(F.col("id").alias("a_id"), F.col("start").alias("head"))
    names = known.select(F.col("id").alias("head"), F.col("names").alias("taken"))
    reached = pairs.withColumn("a_id", F.col("a.id")).join(heads.join(names, "head"), "a_id", "left")
    chains = _chain_starts(links(reached.where(headless | (F.col("b.names") == F.coalesce("taken", "a.names")))))

    parts = known.select("id", "h").join(chains, "id", "left").select(
        "id", "h", F.coalesce("start", "id").alias("head"), F.coalesce("rows", F.lit(0)).alias("before")).join(names, "head")
    return records(cells).withColumn("id", F.struct(*TABLE_KEY)).join(parts, "id").select(
        "head.table_id", "head.origin", (F.col("before") + F.col("row") - F.col("h") - 1).cast("int").alias("row"), "col",
        F.col("id.table_id").alias("part_id"), F.get("taken", F.col("col")).alias("column_name"), "value")
