"""String expressions shared by the text jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space.  Spark's ``trim`` only removes
# spaces, so stripping uses a Unicode-aware pattern instead.
_EDGE_SPACE = r"^[\s\p{Z}\x1c-\x1f]+|[\s\p{Z}\x1c-\x1f]+$"


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, "(?U)" + _EDGE_SPACE, "")


def is_blank(c: Column) -> Column:
    """True for null or white-space-only text."""
    return c.isNull() | (strip(c) == "")


def char_count(c: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(c)


def file_stem(name: Column) -> Column:
    """File name before the last dot (the whole name when there is no dot)."""
    return F.when(name.contains("."), F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)


def file_extension(name: Column) -> Column:
    """Lower-cased text after the last dot; '' when there is none."""
    return F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1))


def base_name(path: Column) -> Column:
    """Last path component."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


# DuckDB form of :func:`strip`, for reference SQL: ``{}`` is the argument.
STRIP_SQL = (r"regexp_replace({}, '^[\s\x0b\x1c-\x1f\x{{85}}\p{{Z}}]+|[\s\x0b\x1c-\x1f\x{{85}}\p{{Z}}]+$', '', 'g')")
