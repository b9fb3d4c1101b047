"""Table-structure recognition: structure objects and tokens to table cells.

Input objects are decoded structure-model objects of each crop
(``crop_id, query_idx, label, score, x1..y2``) and tokens in crop
coordinates (``crop_id, span_num, text, line_num, x1..y2``).  Every table
object of a crop is one table, keyed by ``(crop_id, table_q)``.

Steps, all keyed by the table:

1. objects and tokens lying mostly (IoB >= 0.5) inside the table;
2. rows and columns: with tokens, containment suppression (the strongest
   band plus every band that wins a token) and removal of bands without
   text; without tokens, overlap suppression; then ordered top to bottom
   or left to right;
3. alignment: the table box spans the columns' x extent and the rows' y
   extent, rows take its width and columns its height;
4. with at least one row and two columns: header rows (the unbroken run
   from row 0 hit by a surviving header box) and spanning cells snapped to
   the rows and columns they cover, overlaps between spanning cells resolved
   by shrinking the weaker one; other tables take as header rows those lying
   mostly in a header box, and their spanning cells as detected;
5. grid cells = rows x columns; grid cells mostly inside a spanning cell are
   replaced by one merged cell;
6. cell text from tokens slotted into the cell holding most of them, a
   confidence from how well tokens fall into cells, and band edges
   tightened to the tokens.

Joins between slot-bounded objects (bands, headers, spanning cells) are
plain equi-joins on the table key; joins with tokens go through the tiled
overlap join, since tokens are unbounded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import boxes
from ..functions.spatial import overlap_join
from ..functions.text import strip
from ..session import dealt, joined_in_place, materialize
from .suppress import suppress_overlaps

KEY = ["crop_id", "table_q"]
_BOX = ["x1", "y1", "x2", "y2"]
ROW, COLUMN, HEADER = "table row", "table column", "table column header"
SPANNING, PROJECTED = "table spanning cell", "table projected row header"

#: Share of a token inside a container for containment tests.
CONTAIN = 0.5
#: Minimum share for slotting tokens into cells when filling text.
CELL_TEXT_SHARE = 0.001
#: Overlap-suppression thresholds when a table has no tokens.
ROW_NMS, COLUMN_NMS, HEADER_NMS = 0.5, 0.25, 0.05


@dataclass
class Recognition:
    """Results of :func:`recognize`, each a DataFrame keyed by the table."""

    tables: DataFrame      # key, table box, n_rows, n_cols, confidence
    bands: DataFrame       # key, axis ('row'/'column'), idx, box, is_header (final boxes)
    spans: DataFrame       # key, query_idx, row_nums, column_nums (null where not snapped), box, is_projected, score
    cells: DataFrame       # key, cell_idx, row_nums, column_nums, box, is_header, is_projected, text


def _renamed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) if c in _BOX else F.col(c) for c in df.columns])


def _inside(items: DataFrame, tables: DataFrame, item_key: list[str]) -> DataFrame:
    """(table key, item) pairs where the item lies mostly inside the table box."""
    it = _renamed(items, "i_")
    tb = tables.select("crop_id", "table_q", *[F.col(c).alias("t_" + c) for c in _BOX])
    j = overlap_join(it, tb, ["crop_id"], tuple("i_" + c for c in _BOX), tuple("t_" + c for c in _BOX))
    area = boxes.area(boxes.cols("i_"))
    return (j.where((area > 0) & (F.col("inter") / area >= CONTAIN))
            .select("crop_id", "table_q", *[c for c in items.columns if c != "crop_id" and c not in _BOX],
                    *[F.col("i_" + c).alias(c) for c in _BOX]))


def _token_shares(tokens: DataFrame, containers: DataFrame, cont_cols: list[str]) -> DataFrame:
    """(table key, container cols, span_num, text, share) for overlapping token/container pairs."""
    t = _renamed(tokens.select(*KEY, "span_num", "text", *_BOX), "t_")
    c = _renamed(containers.select(*KEY, *cont_cols, *_BOX), "c_")
    j = overlap_join(t, c, KEY, tuple("t_" + n for n in _BOX), tuple("c_" + n for n in _BOX))
    area = boxes.area(boxes.cols("t_"))
    return j.where(area > 0).select(*KEY, *cont_cols, "span_num", "text",
                                    (F.col("inter") / area).alias("share"))


def _refine_with_tokens(bands: DataFrame, tokens: DataFrame) -> DataFrame:
    """Containment suppression and removal of bands without text (tables with tokens)."""
    order = Window.partitionBy(*KEY, "axis").orderBy(F.col("score").desc(), "query_idx")
    ranked = bands.withColumn("srank", F.row_number().over(order))
    shares = _token_shares(tokens, ranked, ["axis", "srank"])
    best = shares.groupBy(*KEY, "axis", "span_num").agg(
        F.max_by("srank", F.struct("share", (-F.col("srank")).alias("n"))).alias("srank"),
        F.max("share").alias("share"))
    winners = best.where(F.col("share") >= CONTAIN).select(*KEY, "axis", "srank").distinct()
    with_text = (shares.where((F.col("share") >= CONTAIN) & (strip(F.col("text")) != ""))
                 .select(*KEY, "axis", "srank").distinct())
    kept = (ranked.join(winners.withColumn("_won", F.lit(True)), [*KEY, "axis", "srank"], "left")
            .where((F.col("srank") == 1) | F.col("_won").isNotNull())
            .join(with_text, [*KEY, "axis", "srank"], "left_semi"))
    return kept.select(*KEY, "axis", "query_idx", "score", *_BOX, "srank")


def _refine_without_tokens(bands: DataFrame) -> DataFrame:
    """Overlap suppression of rows (0.5) and columns (0.25) for tables without tokens."""
    out = []
    for axis, thr in (("row", ROW_NMS), ("column", COLUMN_NMS)):
        b = bands.where(F.col("axis") == axis).select(*KEY, "query_idx", "score", *_BOX)
        s = suppress_overlaps(b, KEY, thr, "later")
        out.append(s.select(*KEY, F.lit(axis).alias("axis"), "query_idx", "score", *_BOX,
                            (F.col("rank") + 1).alias("srank")))
    return out[0].unionByName(out[1])


def _order_bands(bands: DataFrame) -> DataFrame:
    """Number rows top to bottom (by y1 + y2) and columns left to right (by x1 + x2)."""
    pos = F.when(F.col("axis") == "row", F.col("y1") + F.col("y2")).otherwise(F.col("x1") + F.col("x2"))
    w = Window.partitionBy(*KEY, "axis").orderBy(pos, "srank")
    return bands.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def _align(bands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Table boxes from the band extents, and bands stretched to them."""
    is_row, is_col = F.col("axis") == "row", F.col("axis") == "column"
    tables = bands.groupBy(*KEY).agg(
        F.min(F.when(is_col, F.col("x1"))).alias("tx1"), F.min(F.when(is_row, F.col("y1"))).alias("ty1"),
        F.max(F.when(is_col, F.col("x2"))).alias("tx2"), F.max(F.when(is_row, F.col("y2"))).alias("ty2"),
        F.count_if(is_row).alias("n_rows"), F.count_if(is_col).alias("n_cols"))
    j = bands.join(tables, KEY)
    aligned = j.select(
        *KEY, "axis", "idx", "query_idx", "score",
        F.when(is_row, F.col("tx1")).otherwise(F.col("x1")).alias("x1"),
        F.when(is_col, F.col("ty1")).otherwise(F.col("y1")).alias("y1"),
        F.when(is_row, F.col("tx2")).otherwise(F.col("x2")).alias("x2"),
        F.when(is_col, F.col("ty2")).otherwise(F.col("y2")).alias("y2"))
    return tables, aligned


def _header_rows(members: DataFrame, rows: DataFrame) -> DataFrame:
    """(key, n_header): rows 0 .. n_header-1 are header rows.

    Headers are overlap-suppressed, then each surviving header (in score
    order) hits the rows it covers for at least half their height.  The hit
    list, ordered by header rank then row, gives the unbroken run from row
    0; when the first hit is row k > 0 the header is rows 0..k.
    """
    heads = members.where(F.col("label") == HEADER).select(*KEY, "query_idx", "score", *_BOX)
    heads = suppress_overlaps(heads, KEY, HEADER_NMS, "later")
    h = heads.select(*KEY, F.col("rank").alias("hrank"), F.col("y1").alias("hy1"), F.col("y2").alias("hy2"))
    r = rows.select(*KEY, "idx", "y1", "y2")
    j = h.join(r, KEY)
    height = F.col("y2") - F.col("y1")
    overlap = F.least("y2", "hy2") - F.greatest("y1", "hy1")
    hits = j.where((height > 0) & (overlap / height >= 0.5))
    w = Window.partitionBy(*KEY).orderBy("hrank", "idx")
    hits = hits.withColumn("p", F.row_number().over(w) - 1)
    agg = hits.groupBy(*KEY).agg(
        F.min(F.when(F.col("p") == 0, F.col("idx"))).alias("first"),
        F.min(F.when(F.col("idx") != F.col("p"), F.col("p"))).alias("brk"),
        F.count(F.lit(1)).alias("n"))
    return agg.select(*KEY, F.when(F.col("first") > 0, F.col("first") + 1)
                      .otherwise(F.coalesce("brk", "n")).cast("int").alias("n_header"))


def _rows_in_headers(members: DataFrame) -> DataFrame:
    """(key, query_idx) of detected rows lying mostly (IoB >= 0.5) inside some header box."""
    r = members.where(F.col("label") == ROW).select(*KEY, "query_idx", *[F.col(c).alias("r" + c) for c in _BOX])
    h = members.where(F.col("label") == HEADER).select(*KEY, *[F.col(c).alias("h" + c) for c in _BOX])
    row = boxes.cols("r")
    return (r.join(h, KEY).where((boxes.area(row) > 0) & (boxes.iob(row, boxes.cols("h")) >= CONTAIN))
            .select(*KEY, "query_idx").distinct())


def _detected_spans(members: DataFrame) -> DataFrame:
    """Spanning cells as detected: spanning cells before projected row headers, each in detection order."""
    projected = F.col("label") == PROJECTED
    order = Window.partitionBy(*KEY).orderBy(projected, "query_idx")
    return members.where(F.col("label").isin(SPANNING, PROJECTED)).select(
        *KEY, "query_idx", "score", projected.alias("is_projected"), F.lit(False).alias("is_header"),
        F.lit(None).cast("array<int>").alias("row_nums"), F.lit(None).cast("array<int>").alias("column_nums"),
        *_BOX, F.row_number().over(order).alias("span_rank"))


def _snap_spans(members: DataFrame, rows: DataFrame, cols: DataFrame, header_boundary: bool) -> DataFrame:
    """Spanning cells snapped to the rows and columns they cover by at least half.

    With ``header_boundary`` a span touching both header and body rows keeps
    the larger side (the header on ties).  A span must cover two or more grid
    positions; its box is the row hull intersected with the column hull.
    """
    sp = members.where(F.col("label").isin(SPANNING, PROJECTED)).select(
        *KEY, "query_idx", "score", (F.col("label") == PROJECTED).alias("is_projected"),
        *[F.col(c).alias("s" + c) for c in _BOX])
    r = rows.select(*KEY, F.col("idx").alias("r"), "is_header", *[F.col(c).alias("r" + c) for c in _BOX])
    rh = F.col("ry2") - F.col("ry1")
    rov = F.least("ry2", "sy2") - F.greatest("ry1", "sy1")
    rhits = sp.join(r, KEY).where((rh > 0) & (rov / rh >= 0.5))
    rset = rhits.groupBy(*KEY, "query_idx").agg(
        F.collect_list(F.struct("r", "is_header", "rx1", "ry1", "rx2", "ry2")).alias("rs"))
    c = cols.select(*KEY, F.col("idx").alias("c"), *[F.col(n).alias("c" + n) for n in _BOX])
    cw = F.col("cx2") - F.col("cx1")
    cov = F.least("cx2", "sx2") - F.greatest("cx1", "sx1")
    chits = sp.join(c, KEY).where((cw > 0) & (cov / cw >= 0.5))
    cset = chits.groupBy(*KEY, "query_idx").agg(
        F.array_sort(F.collect_list("c")).alias("column_nums"),
        F.min("cx1").alias("cx1"), F.max("cx2").alias("cx2"))
    j = sp.join(rset, [*KEY, "query_idx"]).join(cset, [*KEY, "query_idx"])
    if header_boundary:
        n_head = F.size(F.filter("rs", lambda x: x["is_header"]))
        n_body = F.size("rs") - n_head
        keep_head = (n_head > 0) & ((n_body == 0) | (n_body <= n_head))
        j = j.withColumn("rs", F.filter("rs", lambda x: x["is_header"] == keep_head)) \
             .withColumn("is_header", keep_head)
    else:
        j = j.withColumn("is_header", F.lit(False))
    rows_of = F.array_sort(F.transform("rs", lambda x: x["r"]))
    j = j.select(*KEY, "query_idx", "score", "is_projected", "is_header", "column_nums",
                 rows_of.alias("row_nums"),
                 F.greatest(F.array_min(F.transform("rs", lambda x: x["rx1"])), F.col("cx1")).alias("x1"),
                 F.array_min(F.transform("rs", lambda x: x["ry1"])).alias("y1"),
                 F.least(F.array_max(F.transform("rs", lambda x: x["rx2"])), F.col("cx2")).alias("x2"),
                 F.array_max(F.transform("rs", lambda x: x["ry2"])).alias("y2"))
    return j.where((F.size("row_nums") > 0) & (F.size("column_nums") > 0)
                   & ((F.size("row_nums") > 1) | (F.size("column_nums") > 1)))


def _shrink(r2, c2, r1, c1):
    """Shrink span 2's (rows, columns) until it no longer shares a grid position with span 1.

    Each iteration removes one shared end column (when span 2 has fewer rows
    than columns) or one shared end row, last end first; a shared interior
    empties that side.  At most |rows| + |columns| iterations are needed.
    """
    def step(st, _):
        rs, cs = st["r"], st["c"]
        common_r, common_c = F.array_intersect(rs, r1), F.array_intersect(cs, c1)
        overlap = (F.size(common_r) > 0) & (F.size(common_c) > 0)
        by_col = F.size(rs) < F.size(cs)
        cmax, cmin = F.array_max(cs), F.array_min(cs)
        rmax, rmin = F.array_max(rs), F.array_min(rs)
        empty = F.array().cast("array<int>")
        new_c = (F.when(F.array_contains(common_c, cmax), F.array_remove(cs, cmax))
                 .when(F.array_contains(common_c, cmin), F.array_remove(cs, cmin)).otherwise(empty))
        new_r = (F.when(F.array_contains(common_r, rmax), F.array_remove(rs, rmax))
                 .when(F.array_contains(common_r, rmin), F.array_remove(rs, rmin)).otherwise(empty))
        return F.struct(
            F.when(overlap & ~by_col, new_r).otherwise(rs).alias("r"),
            F.when(overlap & by_col, new_c).otherwise(cs).alias("c"))

    steps = F.sequence(F.lit(0), F.size(r2) + F.size(c2))
    return F.aggregate(steps, F.struct(r2.alias("r"), c2.alias("c")), step)


def _resolve_span_overlaps(spans: DataFrame) -> DataFrame:
    """In score order, shrink each span against every earlier one (dropped ones too).

    A span left with fewer than two grid positions is dropped.  Its box is
    kept as snapped.
    """
    cols = ["query_idx", "score", "is_projected", "is_header", "row_nums", "column_nums", *_BOX]
    per = spans.groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct(
        (-F.col("score")).alias("_k0"), F.col("query_idx").alias("_k1"), *[F.col(c) for c in cols]))).alias("s"))
    elem = per.schema["s"].dataType.elementType
    from pyspark.sql.types import ArrayType, BooleanType, StructField, StructType
    out_elem = StructType(list(elem.fields) + [StructField("dropped", BooleanType())])

    def outer(acc, x):
        shrunk = F.aggregate(acc, F.struct(x["row_nums"].alias("r"), x["column_nums"].alias("c")),
                             lambda st, y: _shrink(st["r"], st["c"], y["row_nums"], y["column_nums"]))
        r, c = shrunk["r"], shrunk["c"]
        dropped = (F.size(acc) > 0) & (((F.size(r) < 2) & (F.size(c) < 2)) | (F.size(r) == 0) | (F.size(c) == 0))
        shrunk_fields = {"row_nums": r, "column_nums": c}
        return F.array_append(acc, F.struct(
            *[shrunk_fields.get(f.name, x[f.name]).alias(f.name) for f in elem.fields],
            dropped.alias("dropped")))

    res = per.select(*KEY, F.explode(F.aggregate("s", F.array().cast(ArrayType(out_elem)), outer)).alias("o"))
    return (res.where(~F.col("o.dropped"))
            .select(*KEY, *[F.col("o")[c].alias(c) for c in cols]))


def _prune_header_tree(spans: DataFrame) -> DataFrame:
    """Drop header spans without exactly one parent in each row above them.

    A parent is a header span that ends above the span and covers all of its
    columns; spans that are dropped themselves still count as parents.
    """
    heads = spans.where("is_header").select(*KEY, "query_idx", "column_nums", F.array_min("row_nums").alias("top"))
    above = spans.where("is_header").select(*KEY, F.col("column_nums").alias("p_columns"), F.col("row_nums").alias("p_rows"))
    parents = (heads.join(above, KEY)
               .where((F.array_max("p_rows") < F.col("top")) & (F.size(F.array_except("column_nums", "p_columns")) == 0))
               .select(*KEY, "query_idx", F.explode("p_rows").alias("row"))
               .groupBy(*KEY, "query_idx", "row").agg(F.count(F.lit(1)).alias("n")))
    single = parents.where("n = 1").groupBy(*KEY, "query_idx").agg(F.count(F.lit(1)).alias("n_single"))
    fits = F.coalesce("n_single", F.lit(0)) == F.array_min("row_nums")
    return spans.join(single, [*KEY, "query_idx"], "left").where(~F.col("is_header") | fits).drop("n_single")


def _grid_cells(rows: DataFrame, cols: DataFrame) -> DataFrame:
    """Rows x columns of each table, with the intersection box and the row's header flag."""
    r = rows.select(*KEY, F.col("idx").alias("r"), "is_header", *[F.col(c).alias("r" + c) for c in _BOX])
    c = cols.select(*KEY, F.col("idx").alias("c"), *[F.col(n).alias("c" + n) for n in _BOX])
    j = r.join(c, KEY)
    return j.select(*KEY, "r", "c", "is_header",
                    F.greatest("rx1", "cx1").alias("x1"), F.greatest("ry1", "cy1").alias("y1"),
                    F.least("rx2", "cx2").alias("x2"), F.least("ry2", "cy2").alias("y2"))


def _merge_spans(grid: DataFrame, spans: DataFrame) -> DataFrame:
    """Cells: plain grid cells (column-major) then one merged cell per spanning cell.

    A grid cell more than half inside some spanning cell is a sub-cell and
    is replaced; a merged cell covers its sub-cells' rows and columns, its box
    is their hull, and it is a header only if all of them are.
    """
    g = grid.select(*KEY, "r", "c", "is_header", *[F.col(n).alias("g" + n) for n in _BOX])
    s = spans.select(*KEY, F.col("query_idx").alias("span_q"), "span_rank", "is_projected",
                     *[F.col(n).alias("s" + n) for n in _BOX])
    gb, sb = boxes.cols("g"), boxes.cols("s")
    cover = g.join(s, KEY).where(boxes.iob(gb, sb) > 0.5)
    merged = cover.groupBy(*KEY, "span_q", "span_rank", "is_projected").agg(
        F.array_sort(F.collect_set("r")).alias("row_nums"), F.array_sort(F.collect_set("c")).alias("column_nums"),
        F.bool_and("is_header").alias("is_header"),
        F.min("gx1").alias("x1"), F.min("gy1").alias("y1"), F.max("gx2").alias("x2"), F.max("gy2").alias("y2"))
    plain = g.join(cover.select(*KEY, "r", "c").distinct(), [*KEY, "r", "c"], "left_anti")
    n_plain = plain.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_plain"))
    pw = Window.partitionBy(*KEY).orderBy("c", "r")
    plain_cells = plain.select(
        *KEY, (F.row_number().over(pw) - 1).cast("int").alias("cell_idx"),
        F.array(F.col("r")).alias("row_nums"), F.array(F.col("c")).alias("column_nums"),
        "is_header", F.lit(False).alias("is_projected"),
        *[F.col("g" + n).alias(n) for n in _BOX])
    sw = Window.partitionBy(*KEY).orderBy("span_rank")
    span_cells = (merged.join(n_plain, KEY, "left")
                  .select(*KEY, (F.coalesce("n_plain", F.lit(0)) + F.row_number().over(sw) - 1)
                          .cast("int").alias("cell_idx"),
                          "row_nums", "column_nums", "is_header", "is_projected", *_BOX))
    return plain_cells.unionByName(span_cells)


def _band_hull_boxes(cells: DataFrame, rows: DataFrame, cols: DataFrame) -> DataFrame:
    """Each cell's box reset to (hull of its rows) intersected with (hull of its columns)."""
    rr = cells.select(*KEY, "cell_idx", F.explode("row_nums").alias("idx")).join(
        rows.select(*KEY, "idx", *_BOX), [*KEY, "idx"]).groupBy(*KEY, "cell_idx").agg(
        F.min("x1").alias("rx1"), F.min("y1").alias("ry1"), F.max("x2").alias("rx2"), F.max("y2").alias("ry2"))
    cc = cells.select(*KEY, "cell_idx", F.explode("column_nums").alias("idx")).join(
        cols.select(*KEY, "idx", *_BOX), [*KEY, "idx"]).groupBy(*KEY, "cell_idx").agg(
        F.min("x1").alias("cx1"), F.min("y1").alias("cy1"), F.max("x2").alias("cx2"), F.max("y2").alias("cy2"))
    return rr.join(cc, [*KEY, "cell_idx"]).select(
        *KEY, "cell_idx",
        F.greatest("rx1", "cx1").alias("x1"), F.greatest("ry1", "cy1").alias("y1"),
        F.least("rx2", "cx2").alias("x2"), F.least("ry2", "cy2").alias("y2"))


def assemble_text(tokens: DataFrame, key: list[str]) -> DataFrame:
    """Text per ``key`` group: tokens by (block, line, span), lines joined by a space.

    Each line's tokens are joined by one space; every line but the last is
    stripped; the joined result is stripped.
    """
    t = tokens if "block_num" in tokens.columns else tokens.withColumn("block_num", F.lit(0))
    lines = t.groupBy(*key, "block_num", "line_num").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("span_num", "text"))),
                                 lambda x: x["text"]), " ").alias("line"))
    per = lines.groupBy(*key).agg(F.array_sort(F.collect_list(
        F.struct("block_num", "line_num", "line"))).alias("ls"))
    n = F.size("ls")
    joined = F.array_join(F.transform(
        "ls", lambda x, i: F.when(i < n - 1, strip(x["line"])).otherwise(x["line"])), " ")
    return per.select(*key, strip(joined).alias("text"))


def _best_cells(tokens: DataFrame, cells: DataFrame) -> DataFrame:
    """Per (table, token): the cell holding most of it (lowest cell_idx on ties) and that share."""
    shares = _token_shares(tokens, cells, ["cell_idx"])
    return shares.groupBy(*KEY, "span_num").agg(
        F.max_by("cell_idx", F.struct("share", (-F.col("cell_idx")).alias("n"))).alias("cell_idx"),
        F.max("share").alias("share"))


def _confidence(tables: DataFrame, tokens: DataFrame, cells: DataFrame) -> DataFrame:
    """(mean + min) / 2 of each token's best cell share; uncovered tokens count 0; no tokens or cells give 0."""
    best = _best_cells(tokens, cells)
    all_tokens = tokens.select(*KEY, "span_num").join(best, [*KEY, "span_num"], "left")
    has_cells = cells.select(*KEY).distinct()
    per = (all_tokens.join(has_cells, KEY, "left_semi")
           .groupBy(*KEY).agg(F.avg(F.coalesce("share", F.lit(0.0))).alias("m"),
                              F.min(F.coalesce("share", F.lit(0.0))).alias("lo")))
    return (tables.select(*KEY).join(per, KEY, "left")
            .select(*KEY, F.coalesce((F.col("m") + F.col("lo")) / 2, F.lit(0.0)).alias("confidence")))


def _tighten(rows: DataFrame, cols: DataFrame, cells: DataFrame, assigned: DataFrame,
             n: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Move band edges to the extent of the tokens placed in their cells.

    A cell's tokens feed the left edge of its first column, the top of its
    first row, the right edge of its last column and the bottom of its last
    row.  Rows take their x edges from the outer columns and columns their y
    edges from the outer rows.  Cell boxes are then recomputed, keeping the
    old box when the new one is empty.
    """
    extents = assigned.groupBy(*KEY, "cell_idx").agg(*[F.min(c).alias(c) for c in _BOX[:2]], *[F.max(c).alias(c) for c in _BOX[2:]])
    placed = materialize(extents.join(cells.select(
        *KEY, "cell_idx", F.array_min("row_nums").alias("r0"), F.array_max("row_nums").alias("r1"),
        F.array_min("column_nums").alias("c0"), F.array_max("column_nums").alias("c1")), [*KEY, "cell_idx"]))
    min_x = placed.groupBy(*KEY, F.col("c0").alias("idx")).agg(F.min("x1").alias("min_x"))
    max_x = placed.groupBy(*KEY, F.col("c1").alias("idx")).agg(F.max("x2").alias("max_x"))
    min_y = placed.groupBy(*KEY, F.col("r0").alias("idx")).agg(F.min("y1").alias("min_y"))
    max_y = placed.groupBy(*KEY, F.col("r1").alias("idx")).agg(F.max("y2").alias("max_y"))
    first_col = min_x.where(F.col("idx") == 0).select(*KEY, F.col("min_x").alias("fx"))
    last_col = max_x.join(n, KEY).where(F.col("idx") == F.col("n_cols") - 1).select(*KEY, F.col("max_x").alias("lx"))
    first_row = min_y.where(F.col("idx") == 0).select(*KEY, F.col("min_y").alias("fy"))
    last_row = max_y.join(n, KEY).where(F.col("idx") == F.col("n_rows") - 1).select(*KEY, F.col("max_y").alias("ly"))
    r = (rows.join(min_y, [*KEY, "idx"], "left").join(max_y, [*KEY, "idx"], "left")
         .join(first_col, KEY, "left").join(last_col, KEY, "left"))
    rows2 = r.select(*KEY, "axis", "idx", "is_header", "query_idx", "score",
                     F.coalesce("fx", "x1").alias("x1"), F.coalesce("min_y", "y1").alias("y1"),
                     F.coalesce("lx", "x2").alias("x2"), F.coalesce("max_y", "y2").alias("y2"))
    c = (cols.join(min_x, [*KEY, "idx"], "left").join(max_x, [*KEY, "idx"], "left")
         .join(first_row, KEY, "left").join(last_row, KEY, "left"))
    cols2 = c.select(*KEY, "axis", "idx", "is_header", "query_idx", "score",
                     F.coalesce("min_x", "x1").alias("x1"), F.coalesce("fy", "y1").alias("y1"),
                     F.coalesce("max_x", "x2").alias("x2"), F.coalesce("ly", "y2").alias("y2"))
    new_boxes = _band_hull_boxes(cells, rows2, cols2)
    nb = new_boxes.select(*KEY, "cell_idx", *[F.col(b).alias("n" + b) for b in _BOX])
    j = cells.join(nb, [*KEY, "cell_idx"], "left")
    ok = boxes.area(boxes.cols("n")) > 0
    ok = F.coalesce(ok & (F.col("nx2") > F.col("nx1")), F.lit(False))
    cells2 = j.select(*[c for c in cells.columns if c not in _BOX],
                      *[F.when(ok, F.col("n" + b)).otherwise(F.col(b)).alias(b) for b in _BOX])
    return rows2, cols2, cells2


def recognize(objects: DataFrame, tokens: DataFrame, profile: str = "extract") -> Recognition:
    """Recognise every table object of every crop.

    ``objects``: decoded structure objects (crop_id, query_idx, label,
    score, x1..y2).  ``tokens``: tokens in crop coordinates (crop_id,
    span_num, text, line_num, x1..y2).  ``profile='extract'`` fills cells
    from all of the crop's tokens and snaps spanning cells without a header
    boundary; ``'evaluate'`` uses only the table's tokens, keeps spanning
    cells on one side of the header boundary and drops header cells that
    break the tree of headers.  ``crop_id`` may be of any type that joins.

    Objects and tokens are dealt by crop once; all further steps work on each
    crop's rows where they are.
    """
    if profile not in ("extract", "evaluate"):
        raise ValueError(f"unknown profile {profile!r}")
    with joined_in_place(objects.sparkSession):
        return _recognize(objects, tokens, profile)


def _recognize(objects: DataFrame, tokens: DataFrame, profile: str) -> Recognition:
    objects = objects.select("crop_id", "query_idx", "label", "score", *[F.col(c).cast("double") for c in _BOX])
    tokens = tokens.select("crop_id", "span_num", "text", "line_num", *[F.col(c).cast("double") for c in _BOX])
    objects = materialize(dealt(objects, "crop_id"))
    tokens = materialize(dealt(tokens, "crop_id"))
    tables = objects.where(F.col("label") == "table").select(
        "crop_id", F.col("query_idx").alias("table_q"), *_BOX)
    members = materialize(_inside(objects.where(F.col("label") != "table"), tables, ["crop_id", "query_idx"]))
    table_tokens = materialize(_inside(tokens, tables, ["crop_id", "span_num"]))

    raw = members.where(F.col("label").isin(ROW, COLUMN)).select(
        *KEY, F.when(F.col("label") == ROW, F.lit("row")).otherwise(F.lit("column")).alias("axis"),
        "query_idx", "score", *_BOX)
    has_tokens = table_tokens.select(*KEY).distinct()
    kept = _refine_with_tokens(raw.join(has_tokens, KEY, "left_semi"), table_tokens).unionByName(
        _refine_without_tokens(raw.join(has_tokens, KEY, "left_anti")))
    table_boxes, bands = _align(materialize(_order_bands(kept)))
    bands = materialize(bands)
    table_boxes = materialize(table_boxes)

    rows = bands.where(F.col("axis") == "row")
    cols = bands.where(F.col("axis") == "column")
    n = table_boxes.select(*KEY, "n_rows", "n_cols")
    refine_ok = n.where((F.col("n_rows") >= 1) & (F.col("n_cols") >= 2)).select(*KEY)
    refined, plain = (members.join(refine_ok, KEY, how) for how in ("left_semi", "left_anti"))
    heads = _header_rows(refined, rows)
    in_header = _rows_in_headers(plain).withColumn("in_header", F.lit(True))
    rows = (rows.join(heads, KEY, "left").join(in_header, [*KEY, "query_idx"], "left")
            .withColumn("is_header", F.coalesce("in_header", F.col("idx") < F.col("n_header"), F.lit(False)))
            .select(*rows.columns, "is_header"))
    rows = materialize(rows)
    cols = cols.withColumn("is_header", F.lit(False))
    spans = _resolve_span_overlaps(_snap_spans(refined, rows, cols, header_boundary=(profile == "evaluate")))
    if profile == "evaluate":
        spans = _prune_header_tree(spans)
    by_score = Window.partitionBy(*KEY).orderBy(F.col("score").desc(), "query_idx")
    spans = spans.withColumn("span_rank", F.row_number().over(by_score)).unionByName(_detected_spans(plain))
    spans = materialize(spans)

    grid = _grid_cells(rows, cols)
    cells = materialize(_merge_spans(grid, spans))
    fill_tokens = table_tokens if profile == "evaluate" else \
        tokens.join(tables.select("crop_id", "table_q"), "crop_id")
    confidence = _confidence(table_boxes, fill_tokens, cells)

    reset = _band_hull_boxes(cells, rows, cols)
    cells = materialize(cells.drop(*_BOX).join(reset, [*KEY, "cell_idx"]))
    best = _best_cells(fill_tokens, cells).where(F.col("share") >= CELL_TEXT_SHARE)
    assigned = materialize(fill_tokens.join(best.select(*KEY, "span_num", "cell_idx"), [*KEY, "span_num"]))
    text = assemble_text(assigned.select(*KEY, "cell_idx", "span_num", "line_num", "text"), [*KEY, "cell_idx"])
    cells = materialize(cells.join(text, [*KEY, "cell_idx"], "left")
                        .withColumn("text", F.coalesce("text", F.lit(""))))
    rows, cols, cells = _tighten(rows, cols, cells, assigned, n)

    tables_out = table_boxes.join(confidence, KEY).select(
        *KEY, F.col("tx1").alias("x1"), F.col("ty1").alias("y1"), F.col("tx2").alias("x2"),
        F.col("ty2").alias("y2"), "n_rows", "n_cols", "confidence")
    bands_out = rows.unionByName(cols).select(*KEY, "axis", "idx", "query_idx", "score", *_BOX, "is_header")
    return Recognition(tables=tables_out, bands=bands_out, spans=spans.drop("span_rank"),
                       cells=cells.select(*KEY, "cell_idx", "row_nums", "column_nums", "is_header",
                                          "is_projected", "text", *_BOX))
