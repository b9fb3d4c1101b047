"""Softmax decoding of per-slot logits, kept in the JVM.

``logits`` is an array column.  Probabilities are ``exp(x - max) / sum``,
which is exact softmax computed without overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_double(logits: Column) -> Column:
    return F.transform(logits, lambda x: x.cast("double"))


def _exp_sum(logits: Column, m: Column) -> Column:
    return F.aggregate(logits, F.lit(0.0), lambda acc, x: acc + F.exp(x.cast("double") - m))


def argmax(logits: Column) -> Column:
    """0-based index of the largest value; lowest index on ties."""
    return (F.array_position(logits, F.array_max(logits)) - 1).cast("int")


def top_class(logits: Column) -> tuple[Column, Column]:
    """(class index, probability) of the most probable class."""
    d = _as_double(logits)
    m = F.array_max(d)
    return argmax(d), F.lit(1.0) / _exp_sum(d, m)


def best_of(logits: Column, n_classes: int) -> tuple[Column, Column]:
    """(class index, probability) of the most probable among the first ``n_classes``.

    The probability is still normalised over all classes.
    """
    d = _as_double(logits)
    m = F.array_max(d)
    head = F.slice(d, 1, n_classes)
    best = F.array_max(head)
    return argmax(head), F.exp(best - m) / _exp_sum(d, m)


def probability(logits: Column, idx: Column) -> Column:
    """Softmax probability of class ``idx`` (0-based)."""
    d = _as_double(logits)
    m = F.array_max(d)
    return F.exp(F.element_at(d, idx + 1) - m) / _exp_sum(d, m)


def softmax(logits: Column) -> Column:
    """The full probability array."""
    d = _as_double(logits)
    m = F.array_max(d)
    total = _exp_sum(d, m)
    return F.transform(d, lambda x: F.exp(x - m) / total)
