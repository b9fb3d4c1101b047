"""Quality rules on lines: a conditional random field tells content from boilerplate.

Each line is described by its shares of letters, capitals, digits and signs,
its length and its repeated words.  Viterbi decoding labels all lines of a
document together, and the share of its characters in content lines decides
whether the document stays.

The field is trained on labelled documents: lines of good ones are content,
lines of bad ones boilerplate at first.  As bad documents have good lines
too, those that a first field takes for content are relabelled for a second.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doctables.llm import crf
from doctables.llm.batches import portions
from doctables.llm.frames import numbered, restored
from doctables.llm.words import Words, mixed, owners, read_words, span_codes, windows

#: Labelled documents of either kind that train the field, those with the smallest hashes of their identifiers.
TRAINING_DOCUMENTS = 1000
#: Longer labelled documents don't train it.
TRAINING_LINES = 200

_SIGNS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CLASSES = np.stack([
    np.isin(np.arange(256), list(range(65, 91))), np.isin(np.arange(256), list(range(97, 123))),
    np.isin(np.arange(256), list(range(48, 58))), _SIGNS, np.isin(np.arange(256), list(b"!?")),
    np.isin(np.arange(256), list(b".,;:")), np.arange(256) == 32])


def _repeats(owner: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which codes equal an earlier one of the same owner, and which equal any other one."""
    key = mixed(code + mixed(owner + 1))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    earlier, other = np.zeros(len(code), bool), np.zeros(len(code), bool)
    earlier[order[1:]] = same
    other[order[1:]] = same
    other[order[:-1]] |= same
    return earlier, other


class Lines:
    """Lines with a word, of many texts: their spans, features and counts by text."""

    def __init__(self, texts: list[str]):
        words = read_words(texts)
        self.words = words
        ends = np.flatnonzero(words.data == 10)  # every text has one behind it
        starts = np.append(0, ends[:-1] + 1)
        word_first = np.searchsorted(words.start, np.append(starts, len(words.data)))
        full = np.diff(word_first) > 0
        self.start, self.end = starts[full], ends[full]
        self.first = np.searchsorted(self.start, words.text_start)
        self.repeated, _ = _repeats(owners(self.first), span_codes(words.data, self.start, self.end))
        self._features(words, word_first[:-1][full], word_first[1:][full])

    def _features(self, words: Words, first: np.ndarray, last: np.ndarray) -> None:
        size = self.end - self.start
        share = np.empty((len(size), len(_CLASSES)))
        for i, kind in enumerate(_CLASSES):
            total = np.append(0, np.cumsum(kind[words.data], dtype=np.int64))
            share[:, i] = (total[self.end] - total[self.start]) / size
        line = np.repeat(np.arange(len(first)), last - first)
        again, _ = _repeats(line, words.code)
        again = np.bincount(line[again], minlength=len(first)) / (last - first)
        # Few words repeat by chance alone, so long lines count for more.
        self.features = np.column_stack([np.ones(len(size)), np.log1p(size) / 5, 3 * np.sqrt(share), again, again > 0.5, self.repeated])


def document_counts(lines: Lines) -> dict[str, np.ndarray]:
    """Words, their characters, signs, repeated lines and words in repeated windows of five, by text."""
    words = lines.words
    texts = len(words.first) - 1
    by_text = lambda flags, owner: np.bincount(owner[flags], minlength=texts)
    total = lambda flags: (lambda sums: sums[words.text_start[1:]] - sums[words.text_start[:-1]])(np.append(0, np.cumsum(flags, dtype=np.int64)))
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.start] += 1
    inside[words.end] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    code, at = windows(words, 5)
    owner = owners(words.first)
    _, again = _repeats(owner[at], code)
    covered = np.zeros(len(owner) + 5, np.int64)
    covered[at[again]] += 1
    covered[at[again] + 5] -= 1
    return {"n_words": np.diff(words.first), "word_chars": total(inside & ((words.data & 0xC0) != 0x80)),
            "n_symbols": total(_SIGNS[words.data]), "n_dup_lines": by_text(lines.repeated, owners(lines.first)),
            "n_repeat_words": by_text(np.cumsum(covered)[:len(owner)] > 0, owner)}


def train_line_labels(docs: DataFrame, labels: DataFrame, *, text: str = "text", identifier: str = "doc_id",
                      quality: str = "quality") -> crf.Chain | None:
    """A field with the labels 0, boilerplate, and 1, content, from documents of quality 0 and 1.

    Without labelled documents of both kinds there is none.
    """
    frame, at = numbered(docs)
    chosen = None
    for kind in (0, 1):
        some = (labels.where(F.col(quality) == kind).select(F.col(identifier).alias("id"), F.lit(kind).alias("good")).where("id is not null")
                .distinct().orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCUMENTS))
        chosen = some if chosen is None else chosen.union(some)
    rows = frame.select(F.col(at[identifier]).alias("id"), F.col(at[text]).alias("text")).where(F.col("text").isNotNull())

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in portions(batches, "text", 1 << 20):
            lines = Lines(texts)
            each = [lines.features[a:b] for a, b in zip(lines.first, lines.first[1:])]
            fit = [0 < len(x) <= TRAINING_LINES for x in each]
            yield pa.record_batch({"good": batch.column("good").filter(pa.array(fit)), "id": batch.column("id").filter(pa.array(fit)),
                                   "features": pa.array([x.tobytes() for x, ok in zip(each, fit) if ok], pa.binary())})

    kind = rows.schema["id"].dataType.simpleString()
    # At most a few thousand labels, and the features of as many documents.
    found = rows.join(F.broadcast(chosen), "id").select("id", "good", "text").mapInArrow(describe, f"good int, id {kind}, features binary")
    found = sorted((r.good, bytes(r.features)) for r in found.dropDuplicates(["id"]).collect())
    if len({good for good, _ in found}) < 2:
        return None
    width = Lines(["x"]).features.shape[1]
    parts = [np.frombuffer(f).reshape(-1, width) for _, f in found]
    features, first = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
    good = np.repeat([g for g, _ in found], np.diff(first))
    draft = crf.train(features, good, first, 2)
    return crf.train(features, good | crf.decode(draft, features, first), first, 2)


def _judged(frame: DataFrame, text: str, keep_text: bool, field: crf.Chain | None, least_content: float) -> DataFrame:
    carried = [f for f in frame.schema if keep_text or f.name != text]

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in portions(batches, text, 1 << 20):
            lines = Lines(texts)
            counts = document_counts(lines)
            content = crf.decode(field, lines.features, lines.first) if field else np.ones(len(lines.start), np.int8)
            size, of = lines.end - lines.start, owners(lines.first)
            share = np.bincount(of, size * content, len(texts)) / np.maximum(1, np.bincount(of, size, len(texts)))
            failed = (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])
            yield pa.record_batch({**{f.name: batch.column(f.name) for f in carried},
                                   **{name: pa.array(n, pa.int64()) for name, n in counts.items()}, "content_share": pa.array(share, pa.float64()),
                                   "base_failed": pa.array(failed), "kept": pa.array(~failed & (share >= least_content))})

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in carried)
    return frame.mapInArrow(judge, f"{fields}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                                   "content_share double, base_failed boolean, kept boolean")


def judge_documents(docs: DataFrame, field: crf.Chain | None, *, text: str = "text", identifier: str = "doc_id",
                    least_content: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: its identifier, counts, ``content_share``, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts with fewer than 10 words, or with over 20 %
    of them in windows of five words that repeat.  Others are kept if at
    least ``least_content`` of their bytes are in content lines; without a
    field, all lines are content.  A null or empty text has no words and
    fails.  Each row stands alone, so repeated rows need no care.
    """
    frame, at = numbered(docs)
    rows = _judged(frame.select(at[identifier], at[text]), at[text], False, field, least_content)
    return rows.withColumnRenamed(at[identifier], identifier)


def keep_good_documents(docs: DataFrame, field: crf.Chain | None, *, text: str = "text", least_content: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_documents` keeps, with all their columns."""
    frame, at = numbered(docs)
    return restored(_judged(frame, at[text], True, field, least_content).where("kept"), docs)
