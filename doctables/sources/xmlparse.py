"""Per-document XML parsing helpers, run as Arrow-batched pandas UDFs.

Well-formedness is decided by the Python standard-library XML parser; a
document that fails to parse yields ``ok = false`` and its error message,
and no content.  Everything after parsing (lookups, explodes, joins) is done
by Spark on the returned arrays.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import functions as F

from ..functions.portable import ship_by_value
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, StringType,
                               StructField, StructType)

VOC_OBJECT = StructType([
    StructField("name", StringType()),
    StructField("has_box", BooleanType()),
    StructField("xmin", DoubleType()), StructField("ymin", DoubleType()),
    StructField("xmax", DoubleType()), StructField("ymax", DoubleType()),
])
VOC_RESULT = StructType([
    StructField("ok", BooleanType()),
    StructField("error", StringType()),
    StructField("objects", ArrayType(VOC_OBJECT)),
])

HTML_CELL = StructType([
    StructField("row_nums", ArrayType(IntegerType())),
    StructField("column_nums", ArrayType(IntegerType())),
    StructField("is_header", BooleanType()),
    StructField("text", StringType()),
])
HTML_RESULT = StructType([
    StructField("ok", BooleanType()),
    StructField("error", StringType()),
    StructField("cells", ArrayType(HTML_CELL)),
])


def _float(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def voc_objects(xml: str | None) -> dict:
    """Objects of one annotation file: name and the last bndbox's corners."""
    if xml is None:
        return {"ok": False, "error": "missing document", "objects": None}
    try:
        root = ET.fromstring(xml)
    except ET.ParseError as exc:
        return {"ok": False, "error": str(exc), "objects": None}
    objects = []
    for obj in root.iter("object"):
        name_el = obj.find("name")
        name = name_el.text if name_el is not None else None
        coords = None
        for box in obj.findall("bndbox"):
            coords = [_float(box.findtext(k)) for k in ("xmin", "ymin", "xmax", "ymax")]
        has_box = coords is not None and all(v is not None for v in coords)
        xmin, ymin, xmax, ymax = coords if has_box else (None, None, None, None)
        objects.append({"name": name, "has_box": has_box, "xmin": xmin, "ymin": ymin,
                        "xmax": xmax, "ymax": ymax})
    return {"ok": True, "error": None, "objects": objects}


def html_cells(html: str | None) -> dict:
    """Grid cells of one table's markup.

    Rows advance on each ``<tr>``, and on a ``<thead>`` that has no ``<tr>``
    inside.  A cell takes the lowest free column of its row and occupies
    rowspan x colspan positions.  It is a header when it is a ``th`` or lies
    inside a ``thead`` (or a ``th``).
    """
    if html is None:
        return {"ok": False, "error": "missing document", "cells": None}
    try:
        root = ET.fromstring(html)
    except ET.ParseError as exc:
        return {"ok": False, "error": str(exc), "cells": None}
    occupied: dict[int, set] = {}
    cells = []
    row = -1
    stack = [(root, False)]
    try:
        while stack:
            el, in_header = stack.pop()
            if el.tag == "tr" or (el.tag == "thead" and el.find(".//tr") is None):
                row += 1
            if el.tag in ("td", "th"):
                colspan = int(el.attrib.get("colspan", 1))
                rowspan = int(el.attrib.get("rowspan", 1))
                taken = occupied.setdefault(row, set())
                col = 0
                while col in taken:
                    col += 1
                rows = list(range(row, row + rowspan))
                columns = list(range(col, col + colspan))
                for r in rows:
                    occupied.setdefault(r, set()).update(columns)
                cells.append({"row_nums": rows, "column_nums": columns,
                              "is_header": el.tag == "th" or in_header,
                              "text": " ".join(el.itertext())})
            child_header = in_header or el.tag in ("th", "thead")
            for child in reversed(list(el)):
                stack.append((child, child_header))
    except ValueError as exc:
        return {"ok": False, "error": str(exc), "cells": None}
    return {"ok": True, "error": None, "cells": cells}


#: Documents whose contents a Python worker holds at once; parsed, they take many times their text.
DOCUMENTS_AT_ONCE = 64


def parsed_portions(texts: Iterator[pd.Series], parse: Callable[[str | None], dict], columns: list[str]) -> Iterator[pd.DataFrame]:
    """What ``parse`` gives for each text, in order, a few documents at a time."""
    for batch in texts:
        for start in range(0, len(batch), DOCUMENTS_AT_ONCE):
            yield pd.DataFrame([parse(x) for x in batch.iloc[start:start + DOCUMENTS_AT_ONCE]], columns=columns)


@F.pandas_udf(VOC_RESULT)
def parse_voc_udf(xml: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    return parsed_portions(xml, voc_objects, ["ok", "error", "objects"])


@F.pandas_udf(HTML_RESULT)
def parse_html_udf(html: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    return parsed_portions(html, html_cells, ["ok", "error", "cells"])


# Spark may move a deterministic function to where it is run once for a filter and again for its result.
parse_voc_udf = parse_voc_udf.asNondeterministic()
parse_html_udf = parse_html_udf.asNondeterministic()

ship_by_value(__name__)
