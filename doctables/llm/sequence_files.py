"""Token sequences of equal length in Arrow files, ready for memory-mapped training.

A file holds record batches with fixed-size lists: ``tokens``, the mask
``valid`` (false: padding behind the file's last document) and the mask
``ends`` (true: last token of a document).  Sequence i of a memory-mapped
file is a slice of its buffers, without any copy.  ``documents`` has the
identifiers of the documents that end in a sequence.

Documents follow one another in ascending order of their identifiers, within
a file and from file to file.  No document crosses two files.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doctables.llm.batches import portions
from doctables.llm.frames import numbered
from doctables.llm.pieces import part_table
from doctables.session import materialize

#: Sequences in a record batch.
BATCH = 256


def _record_batches(tokens: np.ndarray, ends: np.ndarray, identifiers: list[int | None], length: int) -> Iterator[pa.RecordBatch]:
    """Cut one file's tokens into sequences; ``ends`` has the position of each document's last token."""
    count = -(-len(tokens) // length)
    padded = np.zeros(count * length, tokens.dtype)
    padded[:len(tokens)] = tokens
    valid, last = np.arange(count * length) < len(tokens), np.zeros(count * length, bool)
    last[ends] = True
    documents = np.searchsorted(ends, np.arange(count + 1) * length).astype(np.int32)
    columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), length) for x in (padded, valid, last)]
    columns.append(pa.ListArray.from_arrays(pa.array(documents), pa.array(identifiers, pa.int64())))
    table = pa.table(columns, names=["tokens", "valid", "ends", "documents"])
    yield from table.to_batches(max_chunksize=BATCH)


def _write(folder: str, name: str, batches: Iterator[pa.RecordBatch]) -> str:
    """Write a file under a name of its own, then give it its final one: a repeated task replaces it whole."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    draft = f"{path}/_{name}-{uuid.uuid4().hex}"
    first = next(batches)
    with store.open_output_stream(draft) as stream, pa.ipc.new_file(stream, first.schema) as file:
        file.write_batch(first)
        for batch in batches:
            file.write_batch(batch)
    store.move(draft, f"{path}/{name}")
    return f"{folder}/{name}"


def write_sequences(docs: DataFrame, folder: str, tokenizer: str, *, text: str = "text", identifier: str = "doc_id",
                    end_id: int = 0, length: int = 2048, file_tokens: int = 1 << 22) -> DataFrame:
    """Encode ``docs``, put ``end_id`` behind each, and write them below ``folder``, a URI that all executors reach.

    Returns one row per file: ``path``, ``start`` (tokens in the files before
    it) and ``tokens``.  Identifiers are integers; null ones come first, and
    rows that share one follow by text.  A null or empty text is its end id
    alone.  An empty table gives no files.
    """
    frame, at = numbered(docs)
    rows = frame.select(F.col(at[identifier]).cast("long").alias("id"), F.coalesce(at[text], F.lit("")).alias("text"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, table = TaskContext.get().partitionId(), part_table(tokenizer, 2_000_000)
        kind = np.uint16 if max(end_id, table.vocabulary.size - 1) < 1 << 16 else np.uint32
        end = np.array([end_id], "<u4").tobytes()
        pieces, identifiers, sizes, files = [], [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal pieces, identifiers, sizes, files
            name = f"part-{part:06d}-{files:05d}.arrow"
            total = sum(sizes)
            path = _write(folder, name, _record_batches(np.concatenate(pieces), np.cumsum(sizes) - 1, identifiers, length))
            found = pa.record_batch({"path": [path], "part": pa.array([part], pa.int32()), "file": pa.array([files], pa.int32()),
                                     "tokens": pa.array([total], pa.int64())})
            pieces, identifiers, sizes, files = [], [], [], files + 1
            return found

        for batch, texts in portions(batches, "text", 1 << 21):
            encoded = [ids + end for ids in table.ids(texts)]
            pieces.append(np.frombuffer(b"".join(encoded), "<u4").astype(kind))
            identifiers += batch.column("id").to_pylist()
            sizes += [len(ids) // 4 for ids in encoded]
            if sum(sizes) >= file_tokens:
                yield flush()
        if sizes:
            yield flush()

    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    files = materialize(ordered.mapInArrow(write, "path string, part int, file int, tokens long"))
    before = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    return files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"), "tokens")


def read_documents(files: DataFrame) -> DataFrame:
    """Documents in the files that :func:`write_sequences` lists, from the files alone.

    Columns: ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` (with the end id) and ``ids_crc32`` (of its ids as
    little-endian unsigned 32-bit integers).
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"])
                with store.open_input_file(path) as source:
                    found = pa.ipc.open_file(source).read_all().combine_chunks()
                tokens, valid, ends = (found[c].chunk(0).flatten() for c in ("tokens", "valid", "ends"))
                tokens = tokens.to_numpy()[:pa.compute.sum(valid).as_py()].astype("<u4")
                stops = np.flatnonzero(ends.to_numpy(zero_copy_only=False)) + 1
                starts = np.append(0, stops[:-1])
                raw = memoryview(tokens.tobytes())
                checks = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(starts.tolist(), stops.tolist(), strict=True)]
                yield pa.record_batch({"doc_id": found["documents"].chunk(0).flatten(), "start": pa.array(starts + row["start"], pa.int64()),
                                       "n_tokens": pa.array(stops - starts, pa.int64()), "ids_crc32": pa.array(checks, pa.int64())})

    files = files.repartition(max(1, files.count()))  # a task per file
    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
