"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "doctables", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    UTC session time keeps timestamps comparable across engines; AQE
    coalesces small shuffles and splits skewed join partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared checkpoint folder the cluster names.

    The folder comes from ``spark.checkpoint.dir`` (or one already set on the
    context).  Only when neither is set, and a ``fallback`` is given, is the
    fallback installed; that is meant for tests and single-machine runs.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if fallback is None:
        raise RuntimeError("spark.checkpoint.dir is not set")
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir() or fallback


def own_folder(spark: SparkSession) -> str:
    """A new temporary folder, for sessions that run in one process only; executors elsewhere could not reach it."""
    if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
        raise RuntimeError("spark.checkpoint.dir must name a folder that driver and executors share")
    return tempfile.mkdtemp(prefix="doctables-")


def shared_root(spark: SparkSession) -> str:
    """The configured checkpoint folder itself, for what later sessions resume.

    Spark keeps each session's own checkpoints in a new folder below it.
    Only a session without a checkpoint folder, as on a single machine, gets a
    new temporary one, which later sessions don't find.
    """
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    folder = checkpoint_dir(spark, fallback=None if configured else own_folder(spark))
    return folder.rstrip("/").rpartition("/")[0]


def materialize(df, eager: bool = True):
    """Cut the lineage of ``df`` so later plans start from its stored rows.

    With a checkpoint folder configured (``spark.checkpoint.dir``), the rows
    are written there by ``checkpoint()``: reliable storage that survives
    lost executors.  Without one, the frame is persisted to memory and disk;
    lost blocks are then recomputed from lineage.  Either way the optimizer
    sees a leaf instead of re-optimising the whole upstream plan each time
    the result is reused.
    """
    spark = df.sparkSession
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return df.checkpoint(eager=eager)
    from pyspark import StorageLevel
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    if eager:
        out.count()
    return out


def dealt(df: DataFrame, *key: str) -> DataFrame:
    """``df`` with all rows of one ``key`` in one partition, in a number that does not depend on its size.

    Tables dealt alike are joined without a shuffle, see :func:`joined_in_place`.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key)


@contextmanager
def joined_in_place(spark: SparkSession) -> Iterator[None]:
    """Let joins that are planned meanwhile keep rows where they are if both sides are dealt by some of the join's columns.

    By default, Spark shuffles both sides again unless they are dealt by all
    of them, and adaptive plans forget how a stored table is dealt.  The
    session's own settings return afterwards.
    """
    wanted = {"spark.sql.requireAllClusterKeysForCoPartition": "false", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def materialize_in_place(df: DataFrame) -> DataFrame:
    """:func:`materialize` for a frame that joins tables which are dealt alike."""
    with joined_in_place(df.sparkSession):
        return materialize(df)
