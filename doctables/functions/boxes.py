"""Column expressions for axis-aligned boxes.

A box is a tuple of four columns ``(x1, y1, x2, y2)``: pixels or fractions,
origin top left, y pointing down.  Every function builds a plain Catalyst
expression, so it runs inside whole-stage code generation and also inside
higher-order-function lambdas (``transform``, ``aggregate``), where the
arguments are lambda variables.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Box = Sequence[Column]


def cols(prefix: str = "", names: Sequence[str] = ("x1", "y1", "x2", "y2")) -> tuple:
    """The four box columns named ``{prefix}x1`` ... ``{prefix}y2``."""
    return tuple(F.col(f"{prefix}{n}") for n in names)


def fields(struct: Column, names: Sequence[str] = ("x1", "y1", "x2", "y2")) -> tuple:
    """The four box fields of a struct column or lambda variable."""
    return tuple(struct[n] for n in names)


def from_array(arr: Column) -> tuple:
    """Box from a 4-element array column ``[x1, y1, x2, y2]``."""
    return tuple(arr[i] for i in range(4))


def area(b: Box) -> Column:
    """Signed area ``(x2 - x1) * (y2 - y1)``."""
    return (b[2] - b[0]) * (b[3] - b[1])


def intersection(a: Box, b: Box) -> Column:
    """Overlap area; 0 unless the boxes overlap with positive width and height."""
    w = F.least(a[2], b[2]) - F.greatest(a[0], b[0])
    h = F.least(a[3], b[3]) - F.greatest(a[1], b[1])
    return F.when((w > 0) & (h > 0), w * h).otherwise(F.lit(0.0))


def overlaps(a: Box, b: Box) -> Column:
    """True when the boxes overlap with positive extent in both axes."""
    return (a[0] < b[2]) & (a[2] > b[0]) & (a[1] < b[3]) & (a[3] > b[1])


def hull(a: Box, b: Box) -> tuple:
    """Smallest box enclosing both."""
    return (F.least(a[0], b[0]), F.least(a[1], b[1]),
            F.greatest(a[2], b[2]), F.greatest(a[3], b[3]))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def iou(a: Box, b: Box) -> Column:
    """Intersection over union; 0 when the union is 0."""
    inter = intersection(a, b)
    return _ratio(inter, area(a) + area(b) - inter)


def hull_iou(a: Box, b: Box) -> Column:
    """Intersection over the area of the enclosing box; 0 when that is 0."""
    return _ratio(intersection(a, b), area(hull(a, b)))


def iob(a: Box, b: Box) -> Column:
    """Share of ``a`` covered by ``b``: intersection / area(a); 0 when area(a) <= 0."""
    return _ratio(intersection(a, b), area(a))


def giou(a: Box, b: Box) -> Column:
    """Generalised IoU: ``iou - (hull - union) / hull``."""
    inter = intersection(a, b)
    union = area(a) + area(b) - inter
    enclosing = area(hull(a, b))
    return _ratio(inter, union) - _ratio(enclosing - union, enclosing)


def cxcywh_to_xyxy(cx: Column, cy: Column, w: Column, h: Column,
                   sx: Column | float = 1.0, sy: Column | float = 1.0) -> tuple:
    """Centre/size box to corners, scaled by ``sx`` and ``sy``."""
    return ((cx - w / 2) * sx, (cy - h / 2) * sy, (cx + w / 2) * sx, (cy + h / 2) * sy)


def xyxy_to_cxcywh(b: Box) -> tuple:
    """Corners to centre/size."""
    return ((b[0] + b[2]) / 2, (b[1] + b[3]) / 2, b[2] - b[0], b[3] - b[1])


def select_box(b: Box, names: Sequence[str] = ("x1", "y1", "x2", "y2")) -> list:
    """Aliased columns for a ``select``."""
    return [c.alias(n) for c, n in zip(b, names)]
