"""Random targets for the table detector: repeatable, evenly spread, and true to the cut that they report."""

from __future__ import annotations

import pytest

from doctables import jobs

WIDTH, HEIGHT = 1000, 1400
#: A page has none, one or both of these tables and one without height.
TABLES = [(0, 0, 300.0, 300.0, 500.0, 420.0), (1, 1, 350.0, 700.0, 700.0, 900.0)]


@pytest.fixture(scope="module")
def inputs(spark):
    pages = spark.range(6000).selectExpr("concat('p', id) as stem", f"{WIDTH} as width", f"{HEIGHT} as height")
    tables = [(f"p{i}", *t) for i in range(6000) for t in TABLES[:i % 3]] + [("p0", 5, 0, 10.0, 10.0, 50.0, 10.0)]
    return pages, spark.createDataFrame(tables, "stem string, obj_idx int, class_idx int, x1 double, y1 double, x2 double, y2 double")


def test_training_pages_only(spark, odd_dir):
    rows = jobs.detection_training_targets(spark, odd_dir).collect()
    train = {r.stem for r in jobs.training_manifest(spark, odd_dir).where("split = 'train'").collect()}
    assert {r.stem for r in rows} == train and len({(r.stem, r.obj_idx) for r in rows}) == len(rows)
