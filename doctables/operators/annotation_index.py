"""A stored index of annotations, in which a lookup reads only the files that can match.

Files are partitioned by category and by a hash of the image, so both kinds of
lookup skip the others' folders; areas are skipped by the files' own
statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

IMAGE_BUCKETS = 16


def _bucket(image: Column) -> Column:
    return F.pmod(F.xxhash64(image), F.lit(IMAGE_BUCKETS)).cast("int")


def write_index(objects: DataFrame, path: str) -> None:
    """Store annotated objects (xml_path, obj_idx, class_idx, x1, y1, x2, y2) at ``path``, replacing what is there."""
    width, height = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    rows = objects.select("xml_path", "obj_idx", "class_idx", F.array("x1", "y1", width, height).alias("bbox"), (width * height).alias("area"))
    rows = rows.withColumn("image_bucket", _bucket(F.col("xml_path"))).repartition("class_idx", "image_bucket").sortWithinPartitions("class_idx", "image_bucket", "area")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("class_idx", "image_bucket").parquet(path)


def find_annotations(spark: SparkSession, path: str, *, images: DataFrame | list[str] | None = None, categories: list[int] | None = None,
                     above: float | None = None, below: float | None = None) -> DataFrame:
    """(xml_path, obj_idx, class_idx, bbox, area) of the annotations that pass all given filters.

    ``images`` are annotation files, as a list or a frame with ``xml_path``.
    ``above`` and ``below`` bound the area and are excluded.
    """
    rows = spark.read.parquet(path)
    if categories is not None:
        rows = rows.where(F.col("class_idx").isin(categories))
    if above is not None:
        rows = rows.where(F.col("area") > above)
    if below is not None:
        rows = rows.where(F.col("area") < below)
    if images is not None:
        if not isinstance(images, DataFrame):
            images = spark.createDataFrame([(i,) for i in images], "xml_path string")
        images = images.select("xml_path").distinct()
        # At most IMAGE_BUCKETS numbers; as constants, they tell the scan which folders to read.
        buckets = [r[0] for r in images.select(_bucket(F.col("xml_path"))).distinct().collect()]
        rows = rows.where(F.col("image_bucket").isin(buckets)).join(images, "xml_path", "left_semi")
    return rows.select("xml_path", "obj_idx", F.col("class_idx").cast("int").alias("class_idx"), "bbox", "area")


def annotations_by_id(spark: SparkSession, path: str, ids: list[tuple[str, int]]) -> DataFrame:
    """The annotations with these ids: file and position in it."""
    wanted = spark.createDataFrame(ids, "xml_path string, obj_idx int")
    return find_annotations(spark, path, images=wanted).join(wanted.distinct(), ["xml_path", "obj_idx"], "left_semi")
