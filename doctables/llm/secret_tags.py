"""Secrets in texts: fixed patterns, and a conditional random field that finds more of their like.

The field tags words as begin, inside or outside of a secret.  Its features
are the word's shape, the words on both sides, and how many odd words the text
has.  Odd words are those that could be a secret: they have a digit, "=" or a
capital behind a small letter, or are long.  All others are always outside, so
Viterbi decoding only has to go through the runs of odd words.

It is trained on what the patterns find in a sample of the same texts, so it
learns what stands where assigned secrets and access keys do.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doctables.llm import crf
from doctables.llm.batches import portions
from doctables.llm.frames import numbered
from doctables.llm.words import owners, read_words

#: Texts that train the field: as many with a likely secret as without, those with the smallest hashes.
TRAINING_TEXTS = 1000

#: Odd words of each text that train the field, those at secrets first; all texts are scanned whole.
TRAINING_WORDS = 200
#: Characters from which on any word could be a secret; the patterns ask as many of an assigned value.
LONG = 12

#: Letters that stand for digits where the field learns secrets of letters alone.
_LETTERS = str.maketrans("0123456789", "qWeRtYuIoP")
_NAMES = ("passw", "secret", "token", "api")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_LIKELY = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA[A-Z0-9]{14}"
KINDS = ("assign", "access", "hex", "tagged")
_VALUE = re.compile(r"""(?:.*[=:])?["'(]*([^"'=:]{6,}?)["'.,;:!?)]*""", re.DOTALL)

Span = tuple[int, int, int]  # start, number of its kind, end


def pattern_spans(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """Matches of the patterns, and where the values of assignments and access keys are."""
    spans, values = [], []
    if any(name in text.lower() for name in _NAMES):
        for m in _ASSIGN.finditer(text):
            if len(m[2]) >= LONG:
                spans.append((m.start(), 0, m.end()))
                values.append(m.span(2))
    for m in _ACCESS.finditer(text):
        spans.append((m.start(), 1, m.end()))
        values.append(m.span())
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return spans, values


class OddWords:
    """Words of many texts that could be secrets: spans in characters, runs of neighbours, and features."""

    def __init__(self, texts: list[str]):
        words = read_words(texts)
        data, start, end = words.data, words.start, words.end
        sums = lambda flags: np.append(0, np.cumsum(flags, dtype=np.int64))
        total = lambda flags: (lambda s: s[end] - s[start])(sums(flags))
        # Between the characters of a word, its first byte has none before it.
        turns = lambda flags: (lambda s: s[end] - s[start + 1])(sums(np.append(False, flags)))
        digit, upper, lower = ((data >= ord(a)) & (data <= ord(b)) for a, b in ("09", "AZ", "az"))
        chars = sums((data & 0xC0) != 0x80)
        size, digits, equals = chars[end] - chars[start], total(digit), total(data == ord("="))
        rises = turns(lower[:-1] & upper[1:])
        is_odd = (digits > 0) | (equals > 0) | (rises > 0) | (size >= LONG)
        odd = np.flatnonzero(is_odd)
        owner = owners(words.first)
        self.text = owner[odd]
        base = chars[words.text_start[self.text]]
        self.start, self.end = chars[start[odd]] - base, chars[end[odd]] - base
        new = np.ones(len(odd), bool)
        new[1:] = (np.diff(odd) > 1) | (np.diff(self.text) > 0)
        self.first = np.append(np.flatnonzero(new), len(odd))

        capitals, small = total(upper), total(lower)
        inner = sums(data == ord("."))
        joined = (total((data == ord("@")) | (data == ord("/"))) > 0) | (inner[end - 1] > inner[start])
        shape = np.column_stack([
            np.minimum(size, 60) / 20, digits / size, capitals / size, small / size, (size - digits - capitals - small) / size,
            turns(digit[:-1] != digit[1:]) / size, rises / size, size >= LONG, (digits > 0) & (capitals + small > 0), digits == size,
            equals > 0, joined])
        assigns = np.isin(data[end - 1], [ord("="), ord(":")])
        around = np.column_stack([np.ones(len(size)), small == size, assigns])
        beside = [np.where((owner.take(odd + i, mode="clip") == self.text)[:, None] & ((odd + i >= 0) & (odd + i < len(owner)))[:, None],
                           around.take(odd + i, axis=0, mode="clip"), 0) for i in (-1, 1)] if len(odd) else [around, around]
        count, of = np.bincount(self.text, minlength=len(texts))[self.text], np.diff(words.first)[self.text]
        self.features = np.column_stack([np.ones(len(odd)), shape[odd], *[x[:len(odd)] for x in beside], np.log1p(count), count / of])


def _lettered(text: str, values: list[tuple[int, int]]) -> str:
    """The text with letters for the digits of these values."""
    for a, b in values:
        text = text[:a] + text[a:b].translate(_LETTERS) + text[b:]
    return text


def training_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Labels and features of up to ``TRAINING_WORDS`` odd words of each text, and where each run of them begins.

    Most secrets have digits, which alone would then tell them.  So texts
    with a secret come a second time, with letters for its digits.
    """
    values = [pattern_spans(t)[1] for t in texts]
    again = [i for i, own in enumerate(values) if own]
    odd = OddWords([*texts, *[_lettered(texts[i], values[i]) for i in again]])
    labels = np.zeros(len(odd.text), np.int8)
    for t, i in enumerate([*range(len(texts)), *again]):
        a, b = np.searchsorted(odd.text, (t, t + 1))
        for start, end in values[i]:
            within = a + np.flatnonzero((odd.end[a:b] > start) & (odd.start[a:b] < end))
            labels[within[:1]], labels[within[1:]] = 1, 2
    near = np.convolve(np.append(labels > 0, False), [1, 1, 1])[1:-2] > 0
    order = np.lexsort((~near, labels == 0, odd.text))
    place = np.arange(len(order)) - np.searchsorted(odd.text, odd.text)
    taken = np.sort(order[place < TRAINING_WORDS])
    run = np.searchsorted(odd.first, taken, side="right")
    new = np.ones(len(taken), bool)
    new[1:] = (np.diff(taken) > 1) | (np.diff(run) > 0)
    return labels[taken], odd.features[taken], np.append(np.flatnonzero(new), len(taken))


def train_secret_tags(docs: DataFrame, *, text: str = "text") -> crf.Chain | None:
    """A field with the labels 0, outside, 1, begin, and 2, inside; none if the patterns find nothing in ``docs``."""
    frame, at = numbered(docs)
    rows = frame.select(F.col(at[text]).alias("text"), F.xxhash64(at[text]).alias("hash")).where(F.length("text") > 0)
    found = rows.select("hash", F.col("text").rlike(_LIKELY).alias("likely"))
    place = F.row_number().over(Window.partitionBy("likely").orderBy("hash"))
    few = found.withColumn("place", place).where(F.col("place") <= TRAINING_TEXTS).select("hash").distinct()
    some = rows.join(F.broadcast(few), "hash").dropDuplicates(["hash"])

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in portions(batches, "text", 1 << 20):
            labels, features, first = training_words(texts)
            runs = list(zip(first.tolist(), first[1:].tolist()))
            yield pa.record_batch({"labels": pa.array([labels[a:b].tobytes() for a, b in runs], pa.binary()),
                                   "features": pa.array([features[a:b].tobytes() for a, b in runs], pa.binary())})

    found = sorted((bytes(r.labels), bytes(r.features)) for r in some.select("text").mapInArrow(label, "labels binary, features binary").collect())
    labels = np.frombuffer(b"".join([x for x, _ in found]), np.int8)
    if not labels.any():
        return None
    features = np.frombuffer(b"".join([x for _, x in found])).reshape(len(labels), -1)
    return crf.train(features, labels, np.cumsum([0, *[len(x) for x, _ in found]]), 3)


def _tagged(texts: list[str], field: crf.Chain, spans: list[list[Span]]) -> None:
    """Add to each text's spans those of tagged words that meet none of them."""
    odd = OddWords(texts)
    labels = crf.decode(field, odd.features, odd.first) if len(odd.text) else []
    at = np.flatnonzero(labels)
    i = 0
    while i < len(at):
        j = i + 1
        while j < len(at) and at[j] == at[j - 1] + 1 and labels[at[j]] == 2 and odd.text[at[j]] == odd.text[at[i]]:
            j += 1
        t, start, end = int(odd.text[at[i]]), int(odd.start[at[i]]), int(odd.end[at[j - 1]])
        value = _VALUE.fullmatch(texts[t], start, end)
        if value and not any(a < value.end(1) and value.start(1) < b for a, _, b in spans[t]):
            spans[t].append((value.start(1), 3, value.end(1)))
        i = j


def find_secrets(docs: DataFrame, field: crf.Chain | None, *, text: str = "text", identifier: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: its identifier and ``secrets``, an array of ``kind``, ``start`` and ``end``.

    Positions are in code points, the end exclusive, in order of start and
    then of kind.  Pattern matches always stay; the field adds spans of kind
    ``tagged`` beside them.  A null or empty text has none.  Each row stands
    alone, so repeated rows and null identifiers need no care.
    """
    frame, at = numbered(docs)
    rows = frame.select(F.col(at[identifier]).alias("id"), F.col(at[text]).alias("text"))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in portions(batches, "text", 1 << 20):
            spans = [pattern_spans(t)[0] for t in texts]
            if field:
                _tagged(texts, field, spans)
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(own)] for own in spans]
            yield pa.record_batch({"id": batch.column("id"), "secrets": pa.array(found, kind)})

    out = rows.mapInArrow(find, f"id {rows.schema['id'].dataType.simpleString()}, secrets array<struct<kind: string, start: bigint, end: bigint>>")
    return out.withColumnRenamed("id", identifier)
