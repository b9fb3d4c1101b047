"""Dense 0-based row numbers in a global sort order, without a one-partition window.

Rows are range-partitioned and sorted by the order columns;
``monotonically_increasing_id`` then encodes (partition, position).  Row
counts per partition form a table with one row per partition, whose running
sums are each partition's offset; it is broadcast back (its size is bounded
by the partition count).  The tagged rows are materialized once, because
range boundaries come from sampling and must not change between the count
and the numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

_POS_BITS = 33


def dense_index(df: DataFrame, order: list[str], name: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order`` (keys must be unique)."""
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    tagged = materialize(tagged.withColumn("_pid", F.shiftright("_mid", _POS_BITS))
                         .withColumn("_pos", F.col("_mid") - F.shiftleft("_pid", _POS_BITS)))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    out = tagged.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_off") + F.col("_pos")).cast("bigint")).drop("_mid", "_pid", "_pos", "_off")
