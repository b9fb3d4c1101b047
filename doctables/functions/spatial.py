"""Overlap joins between two box tables without enumerating all pairs.

Each box is exploded into the square tiles it touches, and the two sides
are equi-joined on (key, tile).  A pair of boxes that overlaps is kept only
in the tile holding the top-left corner of its intersection, so every
overlapping pair appears exactly once and no de-duplication shuffle is
needed.  Pairs that only touch (zero-area intersection) are dropped.  The
work grows with the number of nearby pairs instead of the product of the
two sides per page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import boxes

#: Side of a tile in pixels.  A band across a page touches a few tiles only, as each box is shuffled once for every tile.
DEFAULT_TILE = 512.0


def _tiles(x1: Column, x2: Column, tile: float) -> Column:
    lo = F.floor(F.least(x1, x2) / tile)
    hi = F.floor(F.greatest(x1, x2) / tile)
    return F.sequence(lo, hi)


def overlap_join(left: DataFrame, right: DataFrame, key: list[str],
                 lbox: tuple[str, str, str, str], rbox: tuple[str, str, str, str],
                 tile: float = DEFAULT_TILE) -> DataFrame:
    """All (left, right) row pairs with the same ``key`` whose boxes overlap.

    ``lbox`` and ``rbox`` name the box columns of each side; the names must
    differ between the sides.  Output has every column of both sides plus
    ``inter``, the intersection area.
    """
    def tiled(df, b):
        return (df.withColumn("_tx", F.explode(_tiles(F.col(b[0]), F.col(b[2]), tile)))
                .withColumn("_ty", F.explode(_tiles(F.col(b[1]), F.col(b[3]), tile))))

    lt, rt = tiled(left, lbox), tiled(right, rbox)
    j = lt.join(rt, [*key, "_tx", "_ty"])
    la = tuple(F.col(c) for c in lbox)
    ra = tuple(F.col(c) for c in rbox)
    ix1 = F.greatest(la[0], ra[0])
    iy1 = F.greatest(la[1], ra[1])
    own = (F.col("_tx") == F.floor(ix1 / tile)) & (F.col("_ty") == F.floor(iy1 / tile))
    inter = boxes.intersection(la, ra)
    return j.where(own & (inter > 0)).withColumn("inter", inter).drop("_tx", "_ty")
