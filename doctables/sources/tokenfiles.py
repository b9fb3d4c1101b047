"""Token files in every accepted JSON shape, read into one token table.

A token document is a JSON list of tokens, an object holding the list under
``words`` or ``tokens``, or a single token object.  Each token has ``text``
and ``bbox`` and optionally ``span_num``, ``line_num`` and ``block_num``;
missing numbers default to the token's position in the list, 0 and 0.
Documents that are not valid JSON give no tokens.  Parsing is ``from_json``
in the JVM; the shape is decided from the document's top-level keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN_TYPE = "struct<text:string,bbox:array<double>,span_num:int,line_num:int,block_num:int>"
TOKEN_COLUMNS = ["image_id", "span_num", "text", "bbox", "line_num", "block_num"]


def read_token_documents(docs: DataFrame, key: str = "image_id", doc: str = "json") -> DataFrame:
    """One row per token of each ``(key, doc)`` document."""
    text = F.ltrim(F.col(doc))
    keys = F.json_object_keys(F.col(doc))
    as_list = F.from_json(F.col(doc), f"array<{TOKEN_TYPE}>")
    as_obj = F.from_json(F.col(doc), f"struct<words:array<{TOKEN_TYPE}>,tokens:array<{TOKEN_TYPE}>>")
    single = F.from_json(F.col(doc), TOKEN_TYPE)
    tokens = (F.when(text.startswith("[") & F.json_array_length(F.col(doc)).isNotNull(), as_list)
              .when(keys.isNotNull() & F.array_contains(keys, "words"), as_obj["words"])
              .when(keys.isNotNull() & F.array_contains(keys, "tokens"), as_obj["tokens"])
              .when(keys.isNotNull(), F.array(single)))
    exploded = docs.select(F.col(key), F.posexplode(tokens).alias("pos", "t"))
    return exploded.select(
        F.col(key).alias("image_id"),
        F.coalesce(F.col("t.span_num"), F.col("pos").cast("int")).alias("span_num"),
        F.col("t.text").alias("text"), F.col("t.bbox").alias("bbox"),
        F.coalesce(F.col("t.line_num"), F.lit(0)).alias("line_num"),
        F.coalesce(F.col("t.block_num"), F.lit(0)).alias("block_num"))


def read_token_files(spark, path: str, key_pattern: str = r"([0-9]+)[^/]*\.json$") -> DataFrame:
    """Read a folder of ``*.json`` token files (one document per file); the key is parsed from the file name."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(path)
    docs = files.select(F.regexp_extract("path", key_pattern, 1).cast("long").alias("image_id"),
                        F.col("content").cast("string").alias("json"))
    return read_token_documents(docs)
