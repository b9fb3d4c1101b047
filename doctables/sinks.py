"""Named-file sinks: one file per row, written whole or not at all.

Spark's writers name their own part files; exports that need a file per
table or document take a ``(path, content)`` table instead.  Each task
writes its rows through the Hadoop-compatible file system of the target
(``pyarrow.fs``), first to a hidden temporary name and then renamed over
the final one, so a reader never sees half a file and a retried task just
writes the same file again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame


def write_named_files(files: DataFrame, out_dir: str) -> DataFrame:
    """Write each ``content``, text or bytes, to ``out_dir/path``; returns (path, bytes) of what was written.

    Paths are relative and must stay below ``out_dir``.  The returned frame
    is lazy: evaluating it performs the writes.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs
        filesystem, root = fs.FileSystem.from_uri(out_dir)
        root = root.rstrip("/")
        for pdf in batches:
            sizes = []
            for rel, content in zip(pdf["path"], pdf["content"]):
                if rel.startswith("/") or ".." in rel.split("/"):
                    raise ValueError(f"path escapes the output folder: {rel}")
                target = f"{root}/{rel}"
                parent, name = target.rsplit("/", 1)
                filesystem.create_dir(parent, recursive=True)
                tmp = f"{parent}/.{name}.{uuid.uuid4().hex}.tmp"
                data = content.encode("utf-8") if isinstance(content, str) else bytes(content or b"")
                with filesystem.open_output_stream(tmp) as out:
                    out.write(data)
                filesystem.move(tmp, target)
                sizes.append(len(data))
            yield pd.DataFrame({"path": pdf["path"], "bytes": sizes})

    return files.select("path", "content").mapInPandas(run, "path string, bytes long")
