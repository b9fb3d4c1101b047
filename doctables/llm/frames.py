"""Column names that cannot clash with those of the caller's tables."""

from __future__ import annotations

import shutil
import tempfile
from functools import lru_cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame

import doctables


@lru_cache(maxsize=1)
def _ship_package(context: SparkContext) -> None:
    """Send this package to the executors, whose Python may not have it."""
    folder = Path(doctables.__file__).resolve().parent
    context.addPyFile(shutil.make_archive(f"{tempfile.mkdtemp(prefix='doctables-')}/doctables", "zip", folder.parent, folder.name))


def numbered(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Rename the columns of ``docs`` to ``c0``, ``c1``, ... and say which is which.

    Operators add working columns with names of their own to the renamed
    frame, whatever the caller's columns are called.  Of equal names, the
    first counts.  As every operator starts here, this also sees to it that
    the executors have the package.
    """
    _ship_package(docs.sparkSession.sparkContext)
    at: dict[str, str] = {}
    for i, name in enumerate(docs.columns):
        at.setdefault(name, f"c{i}")
    return docs.toDF(*[f"c{i}" for i in range(len(docs.columns))]), at


def restored(frame: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` alone, under their own names again."""
    return frame.select([f"c{i}" for i in range(len(docs.columns))]).toDF(*docs.columns)
