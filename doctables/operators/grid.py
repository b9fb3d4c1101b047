"""Cell tables to grids, records, CSV and HTML.

Input cells have ``(table key, cell_idx, row_nums, column_nums, is_header,
text)``.  A grid position is owned by the last cell (largest cell_idx)
covering it.  Every operator is relational: explodes, aggregates keyed by
the table, and windows within one table row or column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import strip

TABLE_KEY = ["table_id", "origin"]


def cells_to_grid(cells: DataFrame, key: list[str] = TABLE_KEY, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per covered position with the winning cell, its relative span and its ``extra`` columns.

    ``rel_span = [min col - c, min row - r, max col + 1 - c, max row + 1 - r]``.
    """
    pos = cells.select(*key, "cell_idx", "is_header", "text", "row_nums", "column_nums", *extra,
                       F.explode("row_nums").alias("row")) \
        .select("*", F.explode("column_nums").alias("col"))
    winner = F.max_by(F.struct("cell_idx", "is_header", "text", "row_nums", "column_nums", *extra), "cell_idx")
    g = pos.groupBy(*key, "row", "col").agg(winner.alias("w"))
    r, c = F.col("row"), F.col("col")
    rel = F.array(F.array_min("w.column_nums") - c, F.array_min("w.row_nums") - r,
                  F.array_max("w.column_nums") + 1 - c, F.array_max("w.row_nums") + 1 - r)
    return g.select(*key, F.col("row").cast("int"), F.col("col").cast("int"),
                    F.col("w.cell_idx").alias("cell_idx"), F.col("w.text").alias("text"),
                    F.col("w.is_header").alias("is_header"), rel.cast("array<int>").alias("rel_span"),
                    *[F.col(f"w.{c}").alias(c) for c in extra])


def table_extent(cells: DataFrame, key: list[str] = TABLE_KEY) -> DataFrame:
    """Per table: n_rows, n_cols (1 + largest index) and h, the last header row (-1 if none)."""
    return cells.groupBy(*key).agg(
        (F.max(F.array_max("row_nums")) + 1).alias("n_rows"),
        (F.max(F.array_max("column_nums")) + 1).alias("n_cols"),
        F.coalesce(F.max(F.when(F.col("is_header"), F.array_max("row_nums"))), F.lit(-1)).alias("h"))


def column_names(cells: DataFrame, grid: DataFrame, key: list[str] = TABLE_KEY) -> DataFrame:
    """(key, col, column_name): distinct header texts of the column, top-down, joined by ' | '.

    Header positions without a cell count as a null value rendered ''.
    """
    ext = table_extent(cells, key)
    cols = ext.select(*key, "h", F.explode(F.sequence(F.lit(0), F.col("n_cols") - 1)).alias("col"))
    head = (cols.where(F.col("h") >= 0)
            .select(*key, "col", F.explode(F.sequence(F.lit(0), F.col("h"))).alias("row"))
            .join(grid.select(*key, "row", "col", "text"), [*key, "row", "col"], "left"))
    named = head.groupBy(*key, "col").agg(
        F.array_sort(F.collect_list(F.struct("row", "text"))).alias("v"))
    names = named.select(*key, "col", F.array_join(F.transform(
        F.array_distinct(F.transform("v", lambda x: x["text"])),
        lambda t: F.coalesce(t, F.lit(""))), " | ").alias("column_name"))
    return (cols.join(names, [*key, "col"], "left")
            .select(*key, F.col("col").cast("int"),
                    F.coalesce("column_name", F.lit("")).alias("column_name")))


def records(cells: DataFrame, key: list[str] = TABLE_KEY) -> DataFrame:
    """One row per body position (row > last header row, every column) with its name and value."""
    grid = cells_to_grid(cells, key)
    ext = table_extent(cells, key)
    body = (ext.select(*key, F.explode(F.sequence(F.col("h") + 1, F.col("n_rows") - 1)).alias("row"),
                       "n_cols", "h", "n_rows")
            .where((F.col("row") > F.col("h")) & (F.col("row") < F.col("n_rows")))
            .select(*key, "row", F.explode(F.sequence(F.lit(0), F.col("n_cols") - 1)).alias("col")))
    names = column_names(cells, grid, key)
    return (body.join(grid.select(*key, "row", "col", "text"), [*key, "row", "col"], "left")
            .join(names, [*key, "col"])
            .select(*key, F.col("row").cast("int"), F.col("col").cast("int"), "column_name",
                    F.col("text").alias("value")))


#: Texts that stand for a missing value, in lower case: among them an en dash and an em dash.
MISSING_VALUES = ("", "-", "\u2013", "\u2014", "n/a")
#: Digits, plain or in comma groups of three, with or without decimals and a percent sign.
_AMOUNT = r"(?:[0-9]+|[0-9]{1,3}(?:,[0-9]{3})+)(?:\.[0-9]+)?%?"
_NUMBER = rf"^(?:[-\u2212]?{_AMOUNT}|\({_AMOUNT}\))$"


def typed_values(cells: DataFrame, key: list[str] = TABLE_KEY) -> DataFrame:
    """(key, row, col, column_name, kind, number, column_kind): the values of :func:`records` as numbers.

    ``kind`` is 'number', 'percent', 'text' or 'missing'.  A leading minus or
    round brackets make a number negative; 12.5% gives 12.5.  ``column_kind``
    is the kind that all values of a column share, 'mixed' if they differ and
    'missing' if there are none; cells across several columns don't count.
    """
    wide = cells_to_grid(cells, key).select(*key, "row", "col", (F.col("rel_span")[2] - F.col("rel_span")[0] > 1).alias("wide"))
    value = F.coalesce(strip(F.col("value")), F.lit(""))
    typed = records(cells, key).join(wide, [*key, "row", "col"], "left").withColumn("v", value)
    typed = typed.withColumn("kind", F.when(F.lower("v").isin(*MISSING_VALUES), "missing").when(~F.col("v").rlike(_NUMBER), "text")
                             .when(F.contains("v", F.lit("%")), "percent").otherwise("number"))
    size = F.regexp_replace("v", r"[^0-9.]", "").try_cast("double")
    number = F.when(F.col("kind").isin("number", "percent"), F.when(F.col("v").rlike(r"^[-\u2212(]"), -size).otherwise(size))
    counted = F.when((F.col("kind") != "missing") & ~F.coalesce("wide", F.lit(False)), F.col("kind"))
    column = Window.partitionBy(*key, "col")
    least, most = F.min(counted).over(column), F.max(counted).over(column)
    return typed.select(*key, "row", "col", "column_name", "kind", number.alias("number"),
                        F.when(least.isNull(), "missing").when(least == most, least).otherwise("mixed").alias("column_kind"))


def _csv_field(c):
    needs = c.rlike('[,"\n\r]')
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.isNull(), F.lit("")).when(needs, quoted).otherwise(c)


def _joined_line(values):
    return F.concat(F.array_join(F.transform(values, lambda x: x["v"]), ","), F.lit("\n"))


def to_csv(cells: DataFrame, key: list[str] = TABLE_KEY) -> DataFrame:
    """One CSV text per table: header line of column names, then body rows in order."""
    grid = cells_to_grid(cells, key)
    names = column_names(cells, grid, key)
    header = names.groupBy(*key).agg(_joined_line(F.array_sort(F.collect_list(
        F.struct("col", _csv_field(F.col("column_name")).alias("v"))))).alias("header"))
    recs = records(cells, key)
    lines = recs.groupBy(*key, "row").agg(_joined_line(F.array_sort(F.collect_list(
        F.struct("col", _csv_field(F.col("value")).alias("v"))))).alias("line"))
    body = lines.groupBy(*key).agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("row", "line"))), lambda x: x["line"]), "").alias("body"))
    return (header.join(body, key, "left")
            .select(*key, F.concat("header", F.coalesce("body", F.lit(""))).alias("csv")))


def _escape_html(c):
    return F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")),
                     F.lit(">"), F.lit("&gt;"))


def to_html(cells: DataFrame, tables: DataFrame, key: list[str] = TABLE_KEY) -> DataFrame:
    """Normalised HTML per table in the header style of the structure exports.

    Cells sorted by (first row, first column) form one group per first row:
    ``<thead>`` when the group's first cell is a header, else ``<tr>``; the
    group's cells are ``th`` or ``td`` accordingly.  ``tables`` lists every
    table key so that tables without cells render as ``<table></table>``.
    """
    c = cells.select(*key, "cell_idx", "is_header", "text",
                     F.col("row_nums")[0].alias("r"), F.col("column_nums")[0].alias("c"),
                     F.size("column_nums").alias("cs"), F.size("row_nums").alias("rs"))
    attrs = F.concat(
        F.when(F.col("cs") > 1, F.concat(F.lit(' colspan="'), F.col("cs").cast("string"), F.lit('"'))).otherwise(F.lit("")),
        F.when(F.col("rs") > 1, F.concat(F.lit(' rowspan="'), F.col("rs").cast("string"), F.lit('"'))).otherwise(F.lit("")))
    c = c.select(*key, "r", "c", "cell_idx", "is_header",
                 attrs.alias("attrs"), _escape_html(F.coalesce("text", F.lit(""))).alias("body"))
    groups = c.groupBy(*key, "r").agg(F.array_sort(F.collect_list(
        F.struct("c", "cell_idx", "is_header", "attrs", "body"))).alias("cells"))
    head = F.col("cells")[0]["is_header"]
    tag = F.when(head, F.lit("th")).otherwise(F.lit("td"))
    group = F.when(head, F.lit("thead")).otherwise(F.lit("tr"))
    rendered = groups.select(*key, "r", F.concat(
        F.lit("<"), group, F.lit(">"),
        F.array_join(F.transform("cells", lambda x: F.concat(
            F.lit("<"), tag, x["attrs"], F.lit(">"), x["body"], F.lit("</"), tag, F.lit(">"))), ""),
        F.lit("</"), group, F.lit(">")).alias("g"))
    per_table = rendered.groupBy(*key).agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("r", "g"))), lambda x: x["g"]), "").alias("inner"))
    return (tables.select(*key).distinct().join(per_table, key, "left")
            .select(*key, F.concat(F.lit("<table>"), F.coalesce("inner", F.lit("")),
                                   F.lit("</table>")).alias("html")))


def adjacency_relations(cells: DataFrame, grid: DataFrame, key: list[str] = TABLE_KEY,
                        skip_blanks: bool = True) -> DataFrame:
    """Directed neighbour relations (key, from_cell, to_cell, from_text, to_text, direction).

    With ``skip_blanks`` the neighbour is the nearest non-blank cell to the
    right in each of the cell's rows ('h') and below in each of its columns
    ('v'), found with a forward-looking window over that row or column.
    Without it, the neighbour is the cell at the immediately next position.
    """
    blank = strip(F.col("text")) == ""
    base = cells.select(*key, "cell_idx", "text", "row_nums", "column_nums",
                        F.array_max("row_nums").alias("max_r"), F.array_max("column_nums").alias("max_c"))
    if skip_blanks:
        base = base.where(~blank)
    g = grid.select(*key, "row", "col", F.col("cell_idx").alias("to_cell"), F.col("text").alias("to_text"))
    out = []
    for direction, lane, along, limit, src in (("h", "row", "col", "max_c", "row_nums"),
                                               ("v", "col", "row", "max_r", "column_nums")):
        queries = base.select(*key, F.col("cell_idx").alias("from_cell"), F.col("text").alias("from_text"),
                              F.explode(src).alias(lane), F.col(limit).alias(along))
        if skip_blanks:
            targets = g.where(strip(F.col("to_text")) != "")
            events = (queries.select(*key, lane, along, "from_cell", "from_text",
                                     F.lit(None).cast("long").alias("to_cell"),
                                     F.lit(None).cast("string").alias("to_text"),
                                     F.lit(1).alias("_kind"))
                      .unionByName(targets.select(*key, lane, along,
                                                  F.lit(None).cast("int").alias("from_cell"),
                                                  F.lit(None).cast("string").alias("from_text"),
                                                  F.col("to_cell").cast("long"), "to_text",
                                                  F.lit(0).alias("_kind"))))
            # Walk each lane from its far end: the last target seen before a
            # query is the nearest one beyond it.  A growing frame keeps the
            # window linear in the lane length.
            w = (Window.partitionBy(*key, lane).orderBy(F.col(along).desc(), F.col("_kind").desc())
                 .rowsBetween(Window.unboundedPreceding, -1))
            nxt = F.last(F.when(F.col("_kind") == 0, F.struct("to_cell", "to_text")), ignorenulls=True).over(w)
            found = (events.select("*", nxt.alias("_n")).where(F.col("_kind") == 1)
                     .select(*key, "from_cell", "from_text", F.col("_n.to_cell").alias("to_cell"),
                             F.col("_n.to_text").alias("to_text"))
                     .where(F.col("to_cell").isNotNull()))
        else:
            q = queries.withColumn(along, F.col(along) + 1)
            found = q.join(g, [*key, lane, along]).select(*key, "from_cell", "from_text", "to_cell", "to_text")
        out.append(found.withColumn("direction", F.lit(direction)))
    rel = out[0].unionByName(out[1])
    rel = rel.where(F.col("from_cell") != F.col("to_cell"))
    return rel.dropDuplicates([*key, "from_cell", "to_cell", "direction"])


def relation_scores(truth: DataFrame, pred: DataFrame, tables: DataFrame, key: list[str]) -> DataFrame:
    """Multiset precision, recall and F of predicted vs true relations per table.

    ``tables`` lists the table keys to score (tables without relations on a
    side still get a row).  Precision is 1 with no predictions, recall 1 with
    no truth, and F is 0 when both are 0.
    """
    rel = ["from_text", "to_text", "direction"]
    tc = truth.groupBy(*key, *rel).agg(F.count(F.lit(1)).alias("nt"))
    pc = pred.groupBy(*key, *rel).agg(F.count(F.lit(1)).alias("np"))
    both = tc.join(pc, [*key, *rel], "full")
    per = both.groupBy(*key).agg(
        F.coalesce(F.sum("nt"), F.lit(0)).alias("n_true"),
        F.coalesce(F.sum("np"), F.lit(0)).alias("n_pred"),
        F.coalesce(F.sum(F.least(F.coalesce("nt", F.lit(0)), F.coalesce("np", F.lit(0)))), F.lit(0)).alias("matched"))
    j = tables.select(*key).distinct().join(per, key, "left").fillna(0, ["n_true", "n_pred", "matched"])
    p = F.when(F.col("n_pred") > 0, F.col("matched") / F.col("n_pred")).otherwise(F.lit(1.0))
    r = F.when(F.col("n_true") > 0, F.col("matched") / F.col("n_true")).otherwise(F.lit(1.0))
    j = j.select(*key, p.alias("precision"), r.alias("recall"))
    f = F.when(F.col("precision") + F.col("recall") > 0,
               2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0))
    return j.select(*key, "precision", "recall", f.alias("f"))
