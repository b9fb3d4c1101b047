"""Texts of Arrow batches in portions of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

from doctables.session import checkpoint_dir, own_folder

#: Characters of text that a Python worker handles at once, apart from longer single texts.
PORTION = 1 << 22


def runs(texts: list[str], most: int = PORTION) -> Iterator[slice]:
    """Cut a list of texts into runs with about ``most`` characters each."""
    first = size = 0
    for i, t in enumerate(texts, 1):
        size += len(t)
        if size >= most or i == len(texts):
            yield slice(first, i)
            first, size = i, 0


def portions(batches: Iterable[pa.RecordBatch], text: str, most: int = PORTION) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut batches into runs of whole rows with about ``most`` characters; null texts become empty."""
    for batch in batches:
        texts = [t or "" for t in batch.column(text).to_pylist()]
        for run in runs(texts, most):
            yield batch.slice(run.start, run.stop - run.start), texts[run]


def shared_folder(spark: SparkSession) -> str:
    """The folder that driver and executors share: the session's checkpoint folder.

    A session without one gets a new temporary folder if it runs in one process, and an error otherwise.
    """
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        return checkpoint_dir(spark, fallback=own_folder(spark))
    return checkpoint_dir(spark)
