"""Streaming upserts end equal to the batch jobs, whatever the arrival order, repeats or restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from doctables import jobs, streaming
from doctables.sources import ocr
from doctables.streaming.upserts import read_result, run_upsert_stream, stream_table


def _parts(df, folder, n):
    """Split ``df`` into ``n`` files that arrive one by one; later runs land in earlier files too."""
    for i in range(n):
        part = df.where(F.pmod(F.xxhash64("_r"), F.lit(n)) == i).drop("_r")
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))


def _stream(spark, folder, schema):
    return (spark.readStream.format("parquet").schema(schema).option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", 1).load(folder))


def test_page_tokens_stream_equals_batch(spark, small_dir, scratch):
    words = spark.read.parquet(f"{small_dir}/ocr_words.parquet")
    # Re-deliver a slice of rows so repeats arrive in another batch.
    repeated = words.unionAll(words.where(F.col("word_idx") < 3)).withColumn("_r", F.rand(7))
    src = os.path.join(scratch, "in")
    _parts(repeated, src, 4)
    base = os.path.join(scratch, "out")
    run_upsert_stream(_stream(spark, src, words.schema), "image_id", base, ocr.page_tokens, ocr.latest_run).awaitTermination()
    got = read_result(spark, base, ocr.TOKEN_COLUMNS)
    want = ocr.page_tokens(words)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # A restart with nothing new leaves the result as it is.
    run_upsert_stream(_stream(spark, src, words.schema), "image_id", base, ocr.page_tokens, ocr.latest_run).awaitTermination()
    assert read_result(spark, base, ocr.TOKEN_COLUMNS).count() == want.count()


@pytest.mark.parametrize("stream, batch", [(streaming.stream_page_tokens, jobs.page_tokens), (streaming.stream_layout_boxes, jobs.layout_table_boxes)])
def test_streams_equal_their_batch_jobs(spark, tiny_dir, stream, batch):
    got, want = stream(spark, tiny_dir), batch(spark, tiny_dir)
    assert sorted(got.columns) == sorted(want.columns)
    got = got.select(*want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0 < got.count()


def test_waiting_files_are_merged_at_once(spark, small_dir, scratch):
    words = spark.read.parquet(f"{small_dir}/ocr_words.parquet")
    words.repartition(6).write.parquet(os.path.join(scratch, "in", "ocr_words.parquet"))
    base = os.path.join(scratch, "out")
    source = stream_table(spark, os.path.join(scratch, "in"), "ocr_words")
    run_upsert_stream(source, "image_id", base, ocr.page_tokens, ocr.latest_run).awaitTermination()
    got, want = read_result(spark, base, ocr.TOKEN_COLUMNS), ocr.page_tokens(words)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # One batch wrote every bucket once, and no task left a small file in each of them.
    state = spark.read.parquet(f"{base}/state")
    assert [r.batch for r in state.select("batch").distinct().collect()] == [0]
    assert len(state.inputFiles()) <= 2 * state.select("bucket").distinct().count()
