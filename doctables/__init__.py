"""doctables: document-table extraction as Spark DataFrame jobs.

The package turns stored model outputs over page images (table detector
slots, layout-model replies, table-structure slots, OCR words) into
structured tables, exports and quality reports.  Every operator is a plain
``DataFrame -> DataFrame`` function; the runnable jobs over a folder of
Parquet tables live in :mod:`doctables.jobs`.
"""

__all__ = ["session", "catalog", "jobs"]
