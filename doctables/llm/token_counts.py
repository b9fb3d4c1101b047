"""Token counts of documents without their token ids.

Each Python worker keeps a table with the number of pieces of every distinct
pre-token it has met, each of which goes to the tokenizer once.  A document's
count is the sum of pieces over its pre-tokens, each times its frequency in
the document.  Documents stay where they are read: nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doctables.llm.batches import portions
from doctables.llm.frames import numbered
from doctables.llm.pieces import part_table


def count_tokens(docs: DataFrame, tokenizer: str, *, text: str = "text", identifier: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: its identifier, ``n_bytes`` (UTF-8) and ``n_tokens``.

    Counts hold no begin, end or other added tokens.  A null or empty text
    has none.  Each row stands alone, so repeated rows, null identifiers and
    empty tables need no care.
    """
    frame, at = numbered(docs)
    rows = frame.select(F.col(at[identifier]).alias("id"), F.col(at[text]).alias("text"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in portions(batches, "text"):
            yield pa.record_batch({"id": batch.column("id"), "n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64()),
                                   "n_tokens": pa.array(part_table(tokenizer).counts(texts), pa.int64())})

    counts = rows.mapInArrow(count, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counts.withColumnRenamed("id", identifier)
