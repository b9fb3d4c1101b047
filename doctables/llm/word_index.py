"""A full-text index over the words of many texts: a Burrows-Wheeler transform of word ids.

Suffixes are sorted by their first few words only, as phrases are short.  All
occurrences of a phrase then are one interval of the sorted suffixes.  The
words in front of an interval's suffixes extend the phrase to the left, the
next words of its suffixes to the right.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np


class Phrases(NamedTuple):
    """Phrases of one length, one for each interval."""
    head: np.ndarray  # id of the first word
    rest: np.ndarray  # number of the remaining words' phrase among those one word shorter
    count: np.ndarray


def _pair_ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.unique(first.astype(np.int64) * (int(second.max(initial=0)) + 1) + second, return_inverse=True)[1]


class WordIndex:
    """Over ``ids``, where 0 ends a run of words and all words are above 0."""

    def __init__(self, ids: np.ndarray, depth: int):
        text = np.append(0, ids).astype(np.int64)
        later = lambda ranks, by: np.append(ranks[by:], np.zeros(min(by, len(ranks)), ranks.dtype))
        ranks, sorted_by = text, 1
        while sorted_by < depth:
            ranks, sorted_by = _pair_ranks(ranks, later(ranks, sorted_by)), 2 * sorted_by
        order = np.argsort(ranks, kind="stable")
        self.first = text[order]
        self.before = text[order - 1]
        #: For each suffix, the place of the suffix that has one more word in front.
        self.longer = np.empty(len(text), np.int64)
        self.longer[np.argsort(self.before, kind="stable")] = np.arange(len(text))
        self.depth = depth
        self.words = np.count_nonzero(text)

    def _intervals(self, rest: np.ndarray) -> tuple[np.ndarray, Phrases]:
        """Number the intervals of suffixes that share their first word and ``rest``, where that is not negative."""
        rows = np.flatnonzero(rest >= 0)
        head, tail = self.first[rows], rest[rows]
        new = np.ones(len(rows), bool)
        new[1:] = (head[1:] != head[:-1]) | (tail[1:] != tail[:-1])
        phrase = np.full(len(rest), -1)
        phrase[rows] = np.cumsum(new) - 1
        return phrase, Phrases(head[new], tail[new], np.diff(np.append(np.flatnonzero(new), len(rows))))

    def phrases(self, wanted: Callable[[Phrases], np.ndarray] | None = None) -> Iterator[Phrases]:
        """All phrases of one word, then of two, up to ``depth``.

        ``wanted`` says which phrases of each length to keep; longer ones then
        are a word in front of a phrase that was kept.
        """
        rest = np.where(self.first > 0, 0, -1)
        for _ in range(self.depth):
            phrase, found = self._intervals(rest)
            if wanted is not None:
                keep = wanted(found)
                phrase = np.append(np.where(keep, np.cumsum(keep) - 1, -1), -1)[phrase]
                found = Phrases(*(part[keep] for part in found))
            yield found
            rows = np.flatnonzero((phrase >= 0) & (self.before > 0))
            rest = np.full(len(phrase), -1)
            rest[self.longer[rows]] = phrase[rows]
