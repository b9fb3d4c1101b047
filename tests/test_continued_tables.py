"""Tables over several pages: chains worked by hand, and the small tables against a walk through each document."""

from __future__ import annotations

from collections import Counter

from doctables import jobs
from doctables.operators.continued_tables import join_continued_tables

_CELLS = "table_id long, origin string, cell_idx int, row_nums array<int>, column_nums array<int>, is_header boolean, text string"


def _inputs(spark, tables, pages):
    """``tables``: (table_id, image_id, header names or None, number of body rows); each value names its table and row."""
    cells = []
    for table, _, names, rows in tables:
        lines = [(True, n) for n in [names] if n] + [(False, [f"{table}.{i}", "x"]) for i in range(rows)]
        cells += [(table, "model", 2 * r + c, [r], [c], head, v) for r, (head, values) in enumerate(lines) for c, v in enumerate(values)]
    return (spark.createDataFrame(cells, _CELLS), spark.createDataFrame([(t[0], "model", t[1]) for t in tables], "table_id long, origin string, image_id long"),
            spark.createDataFrame(pages, "image_id long, source_file string, page_num int"))


def _parts(frame):
    found = {}
    for r in frame.where("col = 0").collect():
        found.setdefault(r.table_id, []).append((r.row, r.value, r.part_id, r.column_name))
    for rows in found.values():
        rows.sort()
        assert [r[0] for r in rows] == list(range(len(rows))) and all(r[1].split(".")[0] == str(r[2]) for r in rows)
    return {table: (list(dict.fromkeys(r[2] for r in rows)), len(rows), {r[3] for r in rows}) for table, rows in found.items()}


def test_chains_by_hand(spark):
    ab, other = ["a", "b"], ["a", "c"]
    tables = [(1, 1, ab, 2), (2, 2, None, 3), (3, 3, ab, 1), (4, 4, None, 2), (5, 5, other, 1), (6, 6, None, 1),  # 5 has other names
              (7, 7, None, 1), (8, 7, ab, 1), (9, 8, ab, 1),  # two tables on a page
              (10, 10, ab, 1),  # page 9 has no table
              (20, 20, ab, 1), (21, 21, None, 1), (22, 22, None, 1), (23, 23, None, 1),  # two pages have number 2
              (30, 99, ab, 1)]  # an unknown page
    pages = [(i, "doc", i) for i in range(1, 11)] + [(20, "twice", 1), (21, "twice", 2), (22, "twice", 2), (23, "twice", 3)]
    assert _parts(join_continued_tables(*_inputs(spark, tables, pages))) == {
        1: ([1, 2, 3, 4], 8, {"a"}), 5: ([5, 6, 7], 3, {"a"}), 8: ([8, 9], 2, {"a"}), 10: ([10], 1, {"a"}),
        20: ([20], 1, {"a"}), 21: ([21], 1, {""}), 22: ([22], 1, {""}), 23: ([23], 1, {""})}


def test_a_long_chain(spark):
    tables = [(i, i, ["a", "b"] if i % 5 == 0 else None, 1) for i in range(150)]
    found = _parts(join_continued_tables(*_inputs(spark, tables, [(i, "doc", i) for i in range(150)])))
    assert found == {0: (list(range(150)), 150, {"a"})}


def test_no_row_is_lost_or_doubled(spark, small_dir):
    image = {(r.table_id, r.origin): r.image_id for r in jobs.current_table_markup(spark, small_dir).collect()}
    pages = {r.image_id: (r.source_file, r.page_num) for r in jobs.ingest_scans(spark, small_dir).collect()}
    shared = Counter(pages.values())
    names, headed, values, on_page = {}, set(), [], {}
    for r in jobs.markup_grid(spark, small_dir).collect():
        table = (r.table_id, r.origin)
        names.setdefault(table, {})[r.col] = ""
        if r.is_header:
            headed.add(table)
        if image[table] in pages:
            on_page.setdefault((r.origin, *pages[image[table]]), set()).add(table)
    for r in jobs.markup_records(spark, small_dir).collect():
        table = (r.table_id, r.origin)
        names[table][r.col] = r.column_name
        if image[table] in pages:
            values.append((table, r.row, r.col, r.value))
    width = {t: max(n) + 1 for t, n in names.items()}
    start, taken = {}, {}
    for (origin, source, number), tables in sorted(on_page.items()):
        for table in sorted(tables):
            before = on_page.get((origin, source, number - 1))
            start[table], taken[table] = table, names[table]
            if before and table == min(tables) and shared[source, number] == shared[source, number - 1] == 1:
                last = max(before)
                if width[last] == width[table] and (table not in headed or names[table] == taken[last]):
                    start[table], taken[table] = start[last], taken[last]
    found = jobs.join_continued_tables(spark, small_dir).collect()
    assert Counter((r.table_id, r.origin, r.part_id, r.col, r.value) for r in found) == Counter((*start[t], t[0], c, v) for t, _, c, v in values)
    assert any(r.table_id != r.part_id for r in found) and len({(r.table_id, r.origin, r.row, r.col) for r in found}) == len(found)
