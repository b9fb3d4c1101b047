"""Grid alignment, box edges, matching and header-only tables against rules worked out by hand or by brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from doctables.operators import grid
from doctables.operators.assignment import min_cost_assignment
from doctables.operators.evaluation import grid_similarity_scores


def test_matching_refuses_costs_that_are_not_numbers():
    assert min_cost_assignment(np.array([[4.0, 1.0], [2.0, 3.0]])) == [(0, 1), (1, 0)]
    with pytest.raises(ValueError):
        min_cost_assignment(np.array([[np.nan], [np.nan]]))


def test_table_with_headers_only_has_no_records(spark):
    cells = spark.createDataFrame([(1, "model", i, [0], [i], True, t) for i, t in enumerate("ab")],
                                  "table_id long, origin string, cell_idx int, row_nums array<int>, column_nums array<int>, is_header boolean, text string")
    assert grid.records(cells).count() == 0
    assert [r.csv for r in grid.to_csv(cells).collect()] == ["a,b\n"]


def test_few_small_tables_are_scored_by_all_tasks(spark):
    cells = spark.createDataFrame([(t, 0, [0], [0], False, "a") for t in range(20)],
                                  "table_id long, cell_idx int, row_nums array<int>, column_nums array<int>, is_header boolean, text string")
    scores = grid_similarity_scores(cells, cells)
    assert scores.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert [(r.grits_top, r.grits_con) for r in scores.collect()] == [(1.0, 1.0)] * 20
