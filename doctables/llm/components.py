"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doctables.llm.batches import shared_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is connected with, for every node of the edges ``a``, ``b``.

    Each round links the neighbours of every node to the smallest of them,
    first the larger and then the smaller neighbours, until each component
    is a star.  The minima are stored before they are joined back: a join of
    two plain tables is one whose hot keys Spark splits over several tasks,
    so that a node may have very many neighbours.
    """
    spark = edges.sparkSession
    folder = f"{shared_folder(spark)}/components-{uuid.uuid4().hex}"

    def stored(rows: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    pairs = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    seen = None
    while True:
        both = pairs.select("u", "v").union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = stored(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = stored(larger.where("u <> v").distinct())
        least = stored(larger.groupBy("u").agg(F.min("v").alias("m")))
        smaller = larger.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = stored(smaller.union(least.select("u", F.col("m").alias("v"))).where("u <> v").distinct())
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        pairs.select(F.col("v").alias("node"), F.col("v").alias("root"))).distinct()
