"""Page-image registry: which scanned files are usable pages.

A scan row is an image when its extension (after the last dot, any case)
is an image format.  Corrupt files (no size or no raster) and older copies
of a re-scanned stem are set aside in a quarantine table, so every stem
maps to exactly one page downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import file_extension, file_stem

#: File extensions accepted as page images (compared lower-cased).
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "tif", "tiff", "bmp")

REGISTERED_COLUMNS = ["image_id", "stem", "source_file", "page_num", "width",
                      "height", "ingested_at"]


def image_files(scans: DataFrame) -> DataFrame:
    """Scan rows whose file extension is an image format, with their ``stem``."""
    return (scans.where(file_extension(F.col("file_name")).isin(*IMAGE_EXTENSIONS))
            .withColumn("stem", file_stem(F.col("file_name"))))


def classify_scans(scans: DataFrame) -> DataFrame:
    """Every image file with ``status``: 'ok', 'corrupt' or 'duplicate_stem'.

    Among non-corrupt files sharing a stem, the latest ``ingested_at`` (then
    the largest ``image_id``) is kept.  The window is partitioned by stem, so
    the shuffle spreads over stems; a stem has only a few copies.
    """
    files = image_files(scans)
    corrupt = (F.col("width").isNull() | (F.col("width") <= 0)
               | F.col("height").isNull() | (F.col("height") <= 0)
               | F.col("raster").isNull())
    files = files.withColumn("_corrupt", corrupt)
    by_stem = Window.partitionBy("stem", "_corrupt").orderBy(
        F.col("ingested_at").desc(), F.col("image_id").desc())
    return (files
            .withColumn("_rank", F.row_number().over(by_stem))
            .withColumn("status", F.when(F.col("_corrupt"), F.lit("corrupt"))
                        .when(F.col("_rank") > 1, F.lit("duplicate_stem"))
                        .otherwise(F.lit("ok")))
            .drop("_corrupt", "_rank"))


def registered_scans(scans: DataFrame) -> DataFrame:
    """One row per kept page image, keyed by ``image_id``; every stem once."""
    return classify_scans(scans).where(F.col("status") == "ok").select(*REGISTERED_COLUMNS)


def quarantined_scans(scans: DataFrame) -> DataFrame:
    """Corrupt and superseded image files with their ``reason``."""
    return (classify_scans(scans).where(F.col("status") != "ok")
            .select("image_id", F.col("status").alias("reason")))


def write_scan_registry(scans: DataFrame, registry_path: str, quarantine_path: str) -> None:
    """Write the registered pages and the quarantine as two Parquet tables."""
    classified = classify_scans(scans).select(*REGISTERED_COLUMNS, "status")
    classified.where(F.col("status") == "ok").drop("status") \
        .write.mode("overwrite").parquet(registry_path)
    classified.where(F.col("status") != "ok") \
        .select("image_id", F.col("status").alias("reason")) \
        .write.mode("overwrite").parquet(quarantine_path)


def page_sizes(scans: DataFrame) -> DataFrame:
    """(image_id, width, height) of raw scans with a positive size."""
    return (scans.where((F.col("width") > 0) & (F.col("height") > 0))
            .select("image_id", "width", "height"))


def page_stems(scans: DataFrame) -> DataFrame:
    """(image_id, stem, width, height) of every raw scan row."""
    return scans.select("image_id", file_stem(F.col("file_name")).alias("stem"), "width", "height")


#: Reference SQL (DuckDB) for the registered scans.
INGEST_SCANS_SQL = r"""
WITH files AS (
  SELECT *, CASE WHEN contains(file_name, '.') THEN regexp_extract(file_name, '^(.*)\.[^.]*$', 1)
                 ELSE file_name END AS stem
  FROM scans
  WHERE lower(regexp_extract(file_name, '\.([^.]*)$', 1)) IN ('jpg', 'jpeg', 'png', 'tif', 'tiff', 'bmp')),
good AS (
  SELECT * FROM files WHERE width > 0 AND height > 0 AND raster IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY stem ORDER BY ingested_at DESC, image_id DESC) AS rn FROM good)
SELECT image_id, stem, source_file, page_num, width, height, ingested_at FROM ranked WHERE rn = 1
"""
