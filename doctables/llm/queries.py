"""One job per operator, over the tables in a folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doctables.catalog import read_table
from doctables.llm import (curriculum, exact_copies, interpolated_lm, line_quality, line_windows, near_copies, phrases, secret_tags,
                           sentence_pieces, sequence_files, token_counts)
from doctables.llm.batches import shared_folder

BYTE_PIECES = "byte_bpe_50k.json"
SENTENCE_PIECES = "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with identical texts; the one with the largest doc_id stays."""
    return exact_copies.mark_exact_copies(read_table(spark, tables_dir, "documents"), keep="largest")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes."""
    return curriculum.place_documents(read_table(spark, tables_dir, "documents"))


def token_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token sequences in Arrow files, and where the files have each document."""
    files = sequence_files.write_sequences(
        read_table(spark, tables_dir, "documents"), f"{shared_folder(spark)}/sequences-{uuid.uuid4().hex}", tokenizer_file(BYTE_PIECES))
    return sequence_files.read_documents(files)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, and whether it exceeds a context of 1,024."""
    counts = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file(BYTE_PIECES))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def sentence_piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text they decode to."""
    encoded = sentence_pieces.encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_file(SENTENCE_PIECES))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids_sha256",
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_copies.near_copy_components(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages of three lines or more, or of over 50 words, that an earlier one has."""
    return line_windows.remove_repeated_lines(read_table(spark, tables_dir, "documents"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are mostly content, with the counts behind the basic rules."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    field = line_quality.train_line_labels(docs, read_table(spark, tables_dir, "labels"))
    return line_quality.judge_documents(docs, field)


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of each document: counts by pattern, a digest of the pattern matches, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    found = secret_tags.find_secrets(docs, secret_tags.train_secret_tags(docs))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(F.filter("secrets", lambda s: s.kind != "tagged")), 256).alias("base_sha256"),
                        joined("secrets").alias("spans"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chances of all documents under models of single words and of word pairs."""
    return interpolated_lm.score_documents(read_table(spark, tables_dir, "documents"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))
