"""SentencePiece encoding and decoding with a table of distinct words.

Pieces don't cross the marker that starts a word, so each distinct marked
word is segmented once and its ids are put back at the word's positions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doctables.llm.batches import portions
from doctables.llm.frames import numbered
from doctables.llm.pieces import part_table


def encode_documents(docs: DataFrame, model: str, *, text: str = "text", identifier: str = "doc_id",
                     begin: bool = True, end: bool = True) -> DataFrame:
    """One row per row of ``docs``: its identifier, ``ids`` (as the library encodes the text) and ``decoded``.

    ``ids_sha256`` is the digest of the ids as little-endian unsigned 32-bit integers.

    A null or empty text has the begin and end ids only, and decodes to an
    empty text.  Each row stands alone, so repeated rows, null identifiers
    and empty tables need no care.
    """
    frame, at = numbered(docs)
    rows = frame.select(F.col(at[identifier]).alias("id"), F.col(at[text]).alias("text"))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = part_table(model, 250_000)
        processor = table.vocabulary.processor
        first, last = (np.array([i] * on, "<u4").tobytes() for i, on in ((processor.bos_id(), begin), (processor.eos_id(), end)))
        for batch, texts in portions(batches, "text", 1 << 21):
            ids = [first + found + last for found in table.ids(texts)]
            offsets = np.cumsum([0, *[len(i) // 4 for i in ids]], dtype=np.int32)
            flat = np.frombuffer(b"".join(ids), "<i4")
            decoded = processor.decode([np.frombuffer(i, "<u4").tolist() for i in ids])
            yield pa.record_batch({"id": batch.column("id"), "ids": pa.ListArray.from_arrays(offsets, flat),
                                   "ids_sha256": [sha256(i).hexdigest() for i in ids], "decoded": pa.array(decoded, pa.string())})

    out = rows.mapInArrow(encode, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>, ids_sha256 string, decoded string")
    return out.withColumnRenamed("id", identifier)
