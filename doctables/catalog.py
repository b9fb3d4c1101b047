"""Access to the raw input tables of the workload.

Tables are Parquet, one per name, under a root folder given by the caller.
Reads are lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "scans", "ocr_words", "detection_slots", "layout_replies",
    "structure_slots", "layout_elements", "table_markup", "voc_annotations",
    "train_log", "model_classes", "annotated_crops", "coco_files", "pdf_spans",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy handles to the workload's tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def scans(self) -> DataFrame:
        return self.read("scans")

    @cached_property
    def ocr_words(self) -> DataFrame:
        return self.read("ocr_words")

    @cached_property
    def detection_slots(self) -> DataFrame:
        return self.read("detection_slots")

    @cached_property
    def layout_replies(self) -> DataFrame:
        return self.read("layout_replies")

    @cached_property
    def structure_slots(self) -> DataFrame:
        return self.read("structure_slots")

    @cached_property
    def layout_elements(self) -> DataFrame:
        return self.read("layout_elements")

    @cached_property
    def table_markup(self) -> DataFrame:
        return self.read("table_markup")

    @cached_property
    def voc_annotations(self) -> DataFrame:
        return self.read("voc_annotations")

    @cached_property
    def annotated_crops(self) -> DataFrame:
        return self.read("annotated_crops")

    @cached_property
    def coco_files(self) -> DataFrame:
        return self.read("coco_files")

    @cached_property
    def pdf_spans(self) -> DataFrame:
        return self.read("pdf_spans")

    @cached_property
    def train_log(self) -> DataFrame:
        return self.read("train_log")

    @cached_property
    def model_classes(self) -> DataFrame:
        return self.read("model_classes")
