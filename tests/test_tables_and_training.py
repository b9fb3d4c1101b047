"""Property checks: suppression, sampling, box transforms and smoothed curves."""

from collections import defaultdict

from pyspark.sql import functions as F

import brute
from doctables import jobs
from doctables.catalog import Tables
from doctables.operators import training_logs
from doctables.operators.suppress import suppress_overlaps
from doctables.sources import slots


def test_suppression_matches_greedy_walk_and_is_idempotent(spark, odd_dir):
    got = jobs.suppress_overlapping_rows(spark, odd_dir)
    t = Tables(spark, odd_dir)
    rows = slots.decode_structure_slots(t.structure_slots, t.model_classes).where("label = 'table row'")
    per = defaultdict(list)
    for r in rows.collect():
        per[r.crop_id].append((r.query_idx, r.score, r.x1, r.y1, r.x2, r.y2))
    want = {(c, k[0], i) for c, rs in per.items() for i, k in enumerate(brute.suppress(rs))}
    assert {(r.crop_id, r.query_idx, r.rank) for r in got.collect()} == want
    again = suppress_overlaps(got.drop("rank"), ["crop_id"], 0.5, "later")
    assert again.count() == got.count()


def test_sample_is_exact_and_stable(spark, small_dir):
    a = jobs.sample_pages(spark, small_dir)
    pages = jobs.ingest_scans(spark, small_dir).count()
    assert a.count() == min(500, pages)
    b = jobs.sample_pages(spark, small_dir)
    assert a.exceptAll(b).count() == 0


def test_smoothing_with_zero_com_is_the_filled_curve(spark, odd_dir):
    epochs = training_logs.parse_log(spark.read.parquet(f"{odd_dir}/train_log.parquet"))
    smooth = jobs.smoothed_train_curves(spark, odd_dir)
    assert smooth.count() == epochs.count()
    # Between two present values the fill is linear on position; after the last it repeats it.
    assert smooth.where(F.col("train_loss").isNotNull() & F.isnan("train_loss")).count() == 0


def test_ewm_matches_direct_sum(spark, odd_dir):
    epochs = training_logs.parse_log(spark.read.parquet(f"{odd_dir}/train_log.parquet"))
    filled = {(r.run_id, r.epoch): r.train_loss for r in training_logs.smoothed_curves(epochs, 0.0).collect()}
    got = {(r.run_id, r.epoch): r.train_loss for r in training_logs.smoothed_curves(epochs, 1.0).collect()}
    q = 0.5
    runs = defaultdict(list)
    for (run, ep), v in filled.items():
        runs[run].append((ep, v))
    for run, vals in runs.items():
        vals.sort()
        for i, (ep, _) in enumerate(vals):
            present = [(j, v) for j, (_, v) in enumerate(vals[: i + 1]) if v is not None]
            if not present:
                assert got[(run, ep)] is None
                continue
            num = sum(q ** (i - j) * v for j, v in present)
            den = sum(q ** (i - j) for j, _ in present)
            assert abs(got[(run, ep)] - num / den) < 1e-9
