"""Incremental tables kept current from a stream of raw rows.

Raw rows arrive in micro-batches in any order, possibly more than once.  A
table keeps those that still count, such as the newest version of each key
(``keep`` picks them), in hash buckets of the key.  A batch merges its rows
with those kept in the buckets it touches and recomputes the buckets' result
rows from them, so it costs no more than what these buckets hold, however long
the history.

Each bucket has two slots, and a batch writes the one that does not hold the
state before it.  If it is stopped and runs again, it starts from the same
state, so a replay changes nothing.  Result buckets are replaced whole by
dynamic partition overwrite; a mark row in each sees to it that a bucket
without any row left is replaced too.  Progress lives in the stream's
checkpoint folder, so a stopped query resumes after its last committed batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_root

#: Hash buckets of the result tables; a batch rewrites only the buckets it touches.
DEFAULT_BUCKETS = 64


def bucket_of(key: str, n_buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(n_buckets)).cast("int").alias("bucket")


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _write(rows: DataFrame, path: str, *parts: str) -> None:
    # Each task would write a file of its own to each bucket; large buckets are still dealt over several tasks.
    rows.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def _in_slots(slots: dict[int, int]) -> Column:
    """Rows in the given slot of each bucket; a filter on partition columns alone."""
    of = lambda slot: [b for b, s in slots.items() if s == slot]
    return (F.col("slot") == 0) & F.col("bucket").isin(of(0)) | (F.col("slot") == 1) & F.col("bucket").isin(of(1))


def apply_batch(batch: DataFrame, batch_id: int | None, key: str, base: str, compute: Callable[[DataFrame], DataFrame],
                keep: Callable[[DataFrame], DataFrame] | None = None, n_buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge raw rows into the table at ``base`` and refresh the result buckets that they touch.

    ``keep`` returns those of its rows that can still matter, with the columns
    they came with; by default all different ones stay.  Batches come with
    rising numbers; without one, the next number is taken.
    """
    spark, path = batch.sparkSession, f"{base}/state"
    rows = batch.select("*", bucket_of(key, n_buckets))
    # The touched buckets and their slots are at most ``n_buckets`` small integers.
    touched = [r.bucket for r in rows.select("bucket").distinct().collect()]
    if not touched:
        return
    state, before = _stored(spark, path), {}
    if state is not None:
        marks = state.where("is_mark" if batch_id is None else f"is_mark and batch < {batch_id}").groupBy("bucket")
        before = {r.bucket: r.m for r in marks.agg(F.max(F.struct("batch", "slot")).alias("m")).collect()}
        old = state.where(_in_slots({b: before[b].slot for b in touched if b in before}) & ~F.col("is_mark"))
        rows = rows.unionByName(old.select(*rows.columns))
    if batch_id is None:
        batch_id = 1 + max((m.batch for m in before.values()), default=-1)
    after = {b: 1 - before[b].slot if b in before else 0 for b in touched}
    kept = keep(rows.drop("bucket")) if keep else rows.drop("bucket").distinct()
    marks = spark.createDataFrame([(b, True) for b in touched], "bucket int, is_mark boolean")
    kept = kept.select("*", bucket_of(key, n_buckets), F.lit(False).alias("is_mark")).unionByName(marks, allowMissingColumns=True)
    slot = F.when(F.col("bucket").isin([b for b, s in after.items() if s]), 1).otherwise(0)
    _write(kept.withColumns({"slot": slot, "batch": F.lit(batch_id).cast("long")}), path, "bucket", "slot")

    stored = spark.read.parquet(path).where(_in_slots(after) & ~F.col("is_mark")).drop("bucket", "slot", "batch", "is_mark")
    result = compute(stored).select("*", bucket_of(key, n_buckets), F.lit(False).alias("is_mark"))
    _write(result.unionByName(marks, allowMissingColumns=True), f"{base}/result", "bucket")


def stream_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """One input table of ``tables_dir``, a file or a folder of files, read as a file stream.

    All files that are there make one batch: a batch rewrites the buckets that
    it touches, which with one file each would cost the files times the table.
    """
    path = f"{tables_dir.rstrip('/')}/{table}.parquet"
    stored = spark.read.parquet(path)
    stream = spark.readStream.format("parquet").schema(stored.schema)
    if any(file.endswith(f"/{table}.parquet") for file in stored.inputFiles()):  # streams read folders only
        return stream.option("pathGlobFilter", f"{table}.parquet").load(tables_dir)
    return stream.load(path)


def run_upsert_stream(source: DataFrame, key: str, base: str,
                      compute: Callable[[DataFrame], DataFrame], keep: Callable[[DataFrame], DataFrame] | None = None,
                      n_buckets: int = DEFAULT_BUCKETS, available_now: bool = True):
    """Start (or resume) the stream that keeps ``base/result`` current; returns the query."""
    def each(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch, batch_id, key, base, compute, keep, n_buckets)

    writer = (source.writeStream.foreachBatch(each)
              .option("checkpointLocation", f"{base}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_result(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(f"{base}/result").where("not is_mark").select(*columns)


def stream_base(spark: SparkSession, name: str, tables_dir: str, table: str) -> str:
    """Folder for the state, result and checkpoint of one stream over ``table``, under the shared checkpoint folder.

    A file stream reads each file once.  So the files read are written down,
    and if one of them is gone or has changed since, as when a table is
    rewritten, a new folder begins, and with it the stream.
    """
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    base = f"{shared_root(spark)}/stream-tables/{name}-{tag}"
    about = ["path", "length", "modificationTime"]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(f"{tables_dir.rstrip('/')}/{table}.parquet").select(*about)
    known, start = _stored(spark, f"{base}/files"), 0
    if known is not None:
        start = known.agg(F.max("start")).first()[0]
        known = known.where(F.col("start") == start).select(*about)
        if known.join(files, about, "left_anti").isEmpty():
            files = files.join(known, about, "left_anti")
        else:
            start += 1
    if known is None or not files.isEmpty():
        files.withColumn("start", F.lit(start)).write.mode("append").parquet(f"{base}/files")
    return f"{base}/{start}"
