"""Average precision and recall against a plain calculation, image by image."""

from __future__ import annotations

import random

import numpy as np
import pytest
from doctables.operators.coco_summary import SIZES, coco_summary

PRED = "image_id long, class_idx int, query_idx int, score double, x1 double, y1 double, x2 double, y2 double"
TRUTH = "image_id long, class_idx int, target_idx int, x1 double, y1 double, x2 double, y2 double"
T = [0.5 + 0.05 * i for i in range(10)]


def _area(b):
    return (b[2] - b[0]) * (b[3] - b[1])


def _iou(a, b):
    w, h = min(a[2], b[2]) - max(a[0], b[0]), min(a[3], b[3]) - max(a[1], b[1])
    common = max(w, 0) * max(h, 0)
    return common / (_area(a) + _area(b) - common)


def _class(preds, truth, size, limit, t):
    """Average precision and recall of one class; None without truth."""
    counts = lambda b: SIZES[size][0] <= _area(b) <= SIZES[size][1]
    positives = sum(counts(g[3:]) for g in truth)
    if not positives:
        return None
    rows = []
    for image in {p[0] for p in preds}:
        taken = set()
        for p in sorted((p for p in preds if p[0] == image), key=lambda p: (-p[3], p[2]))[:limit]:
            fits = [(counts(g[3:]), _iou(p[4:], g[3:]), g[2]) for g in truth if g[0] == image and g[2] not in taken and _iou(p[4:], g[3:]) >= t - 1e-12]
            if fits:
                best = max(fits)
                taken.add(best[2])
                if best[0]:
                    rows.append((-p[3], p[0], p[2], True))
            elif counts(p[4:]):
                rows.append((-p[3], p[0], p[2], False))
    hits = np.cumsum([r[3] for r in sorted(rows)])
    precision, recall = hits / np.arange(1, len(rows) + 1), hits / positives
    at = [max(precision[recall >= point], default=0.0) for point in np.linspace(0, 1, 101)]
    return np.mean(at), max(recall, default=0.0)


def _plain(preds, truth):
    def mean(which, size, limit=100, ts=T):
        found = [_class([p for p in preds if p[1] == c], [g for g in truth if g[1] == c], size, limit, t) for c in range(4) for t in ts]
        found = [f[which] for f in found if f]
        return np.mean(found) if found else -1.0

    return [mean(0, "all"), mean(0, "all", ts=[0.5]), mean(0, "all", ts=[0.75]), *[mean(0, s) for s in ("small", "medium", "large")],
            *[mean(1, "all", d) for d in (1, 10, 100)], *[mean(1, s) for s in ("small", "medium", "large")]]


@pytest.mark.parametrize("largest", [60, 400])
def test_summary_equals_a_plain_calculation(spark, largest):
    draw = random.Random(largest)
    truth, preds = [], []
    for image in range(12):
        for k in range(draw.randint(1, 14)):
            x, y = draw.randint(0, 200), draw.randint(0, 200)
            box = (x, y, x + draw.randint(5, largest), y + draw.randint(5, largest))
            truth.append((image, draw.choice([0, 0, 1, 3]), k, *map(float, box)))
        own = [g for g in truth if g[0] == image]
        for q in range(150 if image == 3 else draw.randint(0, 30)):
            g = draw.choice(own)
            box = [v + draw.randint(-4, 4) for v in g[3:]]
            preds.append((image, g[1] if draw.random() < 0.8 else 2, q, round(draw.random(), 2), *[box[0], box[1], max(box[2], box[0] + 1), max(box[3], box[1] + 1)]))
    preds.append((99, 0, 0, 1.0, 0.0, 0.0, 9.0, 9.0))  # an image without truth has no part
    found = coco_summary(spark.createDataFrame(preds, PRED).repartition(3), spark.createDataFrame(truth, TRUTH)).first()
    assert list(found) == pytest.approx(_plain([p for p in preds if p[0] != 99], truth), abs=1e-9)


def test_summary_without_truth_or_predictions(spark):
    none, truth = spark.createDataFrame([], PRED), spark.createDataFrame([(1, 0, 0, 0.0, 0.0, 10.0, 10.0)], TRUTH)
    assert list(coco_summary(none, truth).first()) == [0, 0, 0, 0, -1, -1, 0, 0, 0, 0, -1, -1]
    assert set(coco_summary(none, truth.limit(0)).first()) == {-1}
