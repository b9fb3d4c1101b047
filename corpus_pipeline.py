"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage is a function of a session, the documents that its predecessor
kept, and the folder of tables.  All but the last return documents with the
columns they came with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from doctables.catalog import read_table
from doctables.llm import curriculum, exact_copies, line_quality, near_copies, sentence_pieces
from doctables.llm.batches import shared_folder
from doctables.llm.queries import SENTENCE_PIECES, tokenizer_file


def keep_content(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents that are too short, repetitive or mostly boilerplate."""
    return line_quality.keep_good_documents(docs, line_quality.train_line_labels(docs, read_table(spark, tables_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_copies.drop_exact_copies(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its text."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source to its weight, in training order; documents of small sources come twice."""
    return curriculum.curriculum(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document of the mix, and the text that they decode to."""
    return sentence_pieces.encode_documents(docs, tokenizer_file(SENTENCE_PIECES))


STAGES = [
    ("quality rules", keep_content),
    ("exact deduplication", drop_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("sentence pieces", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; what each but the last returns is stored in the shared folder."""
    docs = read_table(spark, tables_dir, "documents")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return STAGES[-1][1](spark, docs, tables_dir)
