"""Neighbouring cells: a table worked by hand, and all annotated tables against a plain loop over each grid."""

from __future__ import annotations

from pyspark.sql import functions as F

from doctables import jobs
from doctables.operators.cell_relations import cell_neighbours

_TRUTH = "crop_id long, obj_idx int, class_idx int, x1 double, y1 double, x2 double, y2 double"
_WORDS = "crop_id long, span_num int, text string, x1 double, y1 double, x2 double, y2 double"


def _plain(objects, words):
    """Neighbours of one table by loops: {(from row, from col, to row, to col, direction): (gap, box)}."""
    share = lambda a, b: max(0, min(a[2], b[2]) - max(a[0], b[0])) * max(0, min(a[3], b[3]) - max(a[1], b[1]))
    rows = [o[2] for o in sorted((o for o in objects if o[1] == 2), key=lambda o: (o[2][1] + o[2][3], o[0]))]
    cols = [o[2] for o in sorted((o for o in objects if o[1] == 1), key=lambda o: (o[2][0] + o[2][2], o[0]))]
    spans = sorted(o for o in objects if o[1] in (4, 5))
    cells, owner = {}, {}
    for i, r in enumerate(rows):
        for j, c in enumerate(cols):
            b = (max(r[0], c[0]), max(r[1], c[1]), min(r[2], c[2]), min(r[3], c[3]))
            if b[0] < b[2] and b[1] < b[3]:
                name = next((s[0] for s in spans if share(b, s[2]) > 0.5 * (b[2] - b[0]) * (b[3] - b[1])), (i, j))
                cells.setdefault(name, []).append((i, j, b))
                owner[i, j] = name
    hull = {n: (*(min(p[2][k] for p in ps) for k in (0, 1)), *(max(p[2][k] for p in ps) for k in (2, 3))) for n, ps in cells.items()}
    full = set()
    for text, w in words:
        best = min(((-share(w, b), b[1], b[0], cells[n][0][:2], n) for n, b in hull.items()), key=lambda x: x[:4], default=None)
        if text and best and best[0] < 0:
            full.add(best[4])
    found = {}
    for n in full:
        a = hull[n]
        for d in (1, 0):
            last = max(p[d] for p in cells[n])
            for lane in {p[1 - d] for p in cells[n]}:
                for k in range(last + 1, len(cols if d else rows)):
                    m = owner.get((lane, k) if d else (k, lane))
                    if m in full:
                        b, o = hull[m], 1 - d
                        mid = (max(a[d], b[d]) + min(a[d + 2], b[d + 2])) / 2
                        box = (a[2], mid - 3, b[0], mid + 3) if d else (mid - 3, a[3], mid + 3, b[1])
                        key = (*cells[n][0][:2], *cells[m][0][:2], "H" if d else "V")
                        found[key] = min(found.get(key, (10 ** 9,)), (k - last - 1, box))
                        break
    return found


def _rows(frame):
    found = {}
    for r in frame.collect():
        key = (r.from_row, r.from_col, r.to_row, r.to_col, r.direction)
        assert key not in found.setdefault(r.crop_id, {})
        found[r.crop_id][key] = (r.gap, (r.x1, r.y1, r.x2, r.y2))
    return found


def test_blank_between_and_spanning_header(spark):
    grid = [(1, i, 1, 100.0 * i, 0.0, 100.0 * i + 90, 90.0) for i in range(3)] + [(1, 3 + i, 2, 0.0, 30.0 * i, 290.0, 30.0 * i + 30) for i in range(3)]
    header = [(1, 9, 4, 0.0, 0.0, 190.0, 30.0)]
    at = [(0, 0), (1, 0), (1, 2), (2, 1)]
    words = [(1, i, "word", 100.0 * c + 5, 30.0 * r + 5, 100.0 * c + 40, 30.0 * r + 25) for i, (r, c) in enumerate(at)]
    words += [(1, 8, "", 205.0, 5.0, 240.0, 25.0), (1, 9, "outside", 400.0, 0.0, 440.0, 20.0), (2, 0, "no table", 0.0, 0.0, 9.0, 9.0)]
    found = _rows(cell_neighbours(spark.createDataFrame(grid + header, _TRUTH), spark.createDataFrame(words, _WORDS)))
    assert found == {1: {
        (1, 0, 1, 2, "H"): (1, (90.0, 42.0, 200.0, 48.0)),
        (0, 0, 1, 0, "V"): (0, (42.0, 30.0, 48.0, 30.0)),
        (0, 0, 2, 1, "V"): (1, (142.0, 30.0, 148.0, 60.0))}}


def test_tables_are_spread_over_tasks(spark):
    """Few tasks would hold many tables at once, however small their words are when shuffled."""
    crops = spark.range(64).select(F.col("id").alias("crop_id"))
    box = lambda *b: [F.lit(float(v)).alias(c) for v, c in zip(b, ("x1", "y1", "x2", "y2"))]
    parts = [(0, 1, (0, 0, 90, 30)), (1, 1, (100, 0, 190, 30)), (2, 2, (0, 0, 190, 30))]
    truth = spark.createDataFrame([], _TRUTH)
    for i, kind, b in parts:
        truth = truth.unionByName(crops.select("crop_id", F.lit(i).alias("obj_idx"), F.lit(kind).alias("class_idx"), *box(*b)))
    words = spark.createDataFrame([], _WORDS)
    for i in (0, 1):
        words = words.unionByName(crops.select("crop_id", F.lit(i).alias("span_num"), F.lit("word").alias("text"), *box(100 * i + 5, 5, 100 * i + 40, 25)))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # larger tables are not broadcast either
    try:
        tasks = cell_neighbours(truth, words).groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sum(t["count"] for t in tasks) == 64 and len(tasks) > 4


def test_all_annotated_tables(spark, small_dir):
    tables, words = {}, {}
    for r in jobs.structure_truth(spark, small_dir).collect():
        tables.setdefault(r.crop_id, []).append((r.obj_idx, r.class_idx, (r.x1, r.y1, r.x2, r.y2)))
    for r in jobs.crop_tokens(spark, small_dir).collect():
        words.setdefault(r.crop_id, []).append((r.text, (r.x1, r.y1, r.x2, r.y2)))
    wanted = {crop: _plain(objects, words.get(crop, [])) for crop, objects in tables.items()}
    wanted = {crop: found for crop, found in wanted.items() if found}
    assert len(wanted) > 20 and _rows(jobs.cell_neighbours(spark, small_dir)) == wanted
