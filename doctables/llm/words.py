"""Words of many texts at once, as 64-bit codes in numpy arrays.

A word is a run of characters other than space, tab and the line and page
separators of ASCII.  Equal words have equal codes on every machine; among a
billion different words, two share a code with a chance of about 3%.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

_GAPS = np.zeros(256, bool)
_GAPS[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers over all 64-bit integers, one to one."""
    codes = np.asarray(codes).astype(np.uint64)
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


_BYTES = mixed(np.arange(1, 257))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    return tuple(np.cumprod(np.full(1 << bits, b, np.uint64)) for b in (_BASE, pow(_BASE, -1, 1 << 64)))


def span_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A code for the bytes of each span, from one polynomial over all of ``data``."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers(max(20, int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * up[:len(data)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts])


class Words(NamedTuple):
    data: np.ndarray  # bytes of all texts, a line end behind each
    text_start: np.ndarray  # first byte of each text, and the end of data
    start: np.ndarray  # first byte of each word
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray  # first word of each text, and the number of words


def read_words(texts: list[str], fold_case: bool = False) -> Words:
    """Words of ``texts``; with ``fold_case``, A to Z count as lower case."""
    raw = [t.encode() for t in texts]
    data = np.frombuffer(b"\n".join([*raw, b""]), np.uint8)
    text_start = np.cumsum([0, *[len(r) + 1 for r in raw]])
    if fold_case:
        data = _LOWER[data]
    inside = np.concatenate([[False], ~_GAPS[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    return Words(data, text_start, start, end, span_codes(data, start, end), np.searchsorted(start, text_start))


def owners(first: np.ndarray) -> np.ndarray:
    """For each item, the number of the text it belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of every ``length`` consecutive words within one text, and the index of the first word of each."""
    last = np.repeat(words.first[1:], np.diff(words.first)) - length
    at = np.flatnonzero(np.arange(len(words.code)) <= last)
    code = np.zeros(len(at), np.uint64)
    for i in range(length):
        code = code * np.uint64(_BASE) + words.code[at + i]
    return mixed(code), at


def shingle_sets(texts: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes of ``length`` consecutive words of each text, sorted, and where each text's codes begin.

    A text with fewer words has their whole sequence as its only code.
    """
    words = read_words(texts, fold_case=True)
    code, at = windows(words, length)
    owner = owners(words.first)[at]
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < length))
    whole = np.zeros(len(short), np.uint64)
    for i in range(length - 1):
        more = i < count[short]
        whole[more] = whole[more] * np.uint64(_BASE) + words.code[words.first[short[more]] + i]
    code, owner = np.append(code, mixed(whole + np.uint64(1))), np.append(owner, short)
    order = np.lexsort((code, owner))
    code, owner = code[order], owner[order]
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (owner[1:] != owner[:-1])
    return code[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))
