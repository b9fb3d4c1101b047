"""Tokenizer files, and tables of text parts that are encoded once each.

No token reaches from the end of a word over the following space.  So a text
can be cut there, each distinct part be encoded once, and the ids of the text
be put together from those of its parts.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np

#: A visible character never shares a token with a following space.
_CUT = re.compile(r"(?<=[\w!-~])(?= )")
#: A space behind another character.  Starting with the space itself, the search skips from one to the next.
_OTHER_SPACE = re.compile(r" (?<=[^\w!-~] )")
_SPACED_WORD = re.compile(r" \S+")
_MARKED = re.compile("▁+[^▁]*")
#: Words that the tokenizers library gets as one text.
_TOGETHER = 2000


def _raw(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class JsonPieces:
    """A byte-level vocabulary of the tokenizers library; special strings in texts count as the library's default has it."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks fill the cores
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        a, self.line, b, all_ids = self._ids(["a", "\n", " b", "a\n b"])
        self.lines_part_words = len(self.line) == 1 and a + self.line + b == all_ids

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def cut(self, text: str) -> list[str]:
        if not text:
            return []
        if text[0] == " " or _OTHER_SPACE.search(text):
            return _CUT.split(text)
        first, *others = text.split(" ")
        return [first, *[" " + word for word in others]]

    def encode(self, parts: list[str]) -> list[bytes]:
        """Ids of each part, 4 bytes each.  Plain words go many at a time, a line each."""
        plain, other = [], []
        for i, part in enumerate(parts):
            alone = _SPACED_WORD.fullmatch(part) and not any(s in part for s in self.special)
            (plain if alone and self.lines_part_words else other).append(i)
        out = [b""] * len(parts)
        for i, ids in zip(other, self._ids([parts[i] for i in other]), strict=True):
            out[i] = _raw(ids)
        groups = [plain[i:i + _TOGETHER] for i in range(0, len(plain), _TOGETHER)]
        for group, ids in zip(groups, self._ids(["\n".join([parts[i] for i in g]) for g in groups]), strict=True):
            ids = np.array(ids, "<u4")
            ends = np.append(np.flatnonzero(ids == self.line[0]), len(ids)) * 4
            raw, start = ids.tobytes(), 0
            for i, end in zip(group, ends.tolist(), strict=True):
                out[i], start = raw[start:end], end + 4
        return out


class MarkedPieces:
    """A sentencepiece model none of whose pieces crosses from a word to a following space marker."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        self.processor = SentencePieceProcessor(model_file=path)
        self.size = self.processor.get_piece_size()
        if any(re.search("[^▁]▁", self.processor.id_to_piece(i)) for i in range(self.size)):
            raise ValueError("this model has pieces that cross the start of a word; its texts can't be cut into words")

    def cut(self, text: str) -> list[str]:
        """Words with their leading space markers; the library puts one before the text."""
        return _MARKED.findall("▁" + text.replace(" ", "▁")) if text else []

    def encode(self, parts: list[str]) -> list[bytes]:
        """Ids of each part, 4 bytes each.  The library marks the start of each part anew, so that marker is left out."""
        ids = self.processor.encode([p[1:] for p in parts], num_threads=1)
        alone = [self.processor.piece_to_id("▁")]
        return [_raw(found if len(p) > 1 else alone) for p, found in zip(parts, ids, strict=True)]


@lru_cache(maxsize=4)
def vocabulary(path: str) -> JsonPieces | MarkedPieces:
    """The vocabulary in a ``.json`` or ``.model`` file, loaded once per Python worker."""
    return MarkedPieces(path) if path.endswith(".model") else JsonPieces(path)


class PartTable:
    """Ids of distinct parts: each is encoded once while the table, of bounded size, holds it."""

    def __init__(self, path: str, most: int):
        self.vocabulary, self.most, self.known = vocabulary(path), most, {}

    def _parts(self, texts: Iterable[str]) -> list[list[str]]:
        """The parts of each text, all of them in the table."""
        parts = [self.vocabulary.cut(t) for t in texts]
        found = set(chain.from_iterable(parts))
        new = found.difference(self.known)
        if len(self.known) + len(new) > self.most:
            self.known, new = {}, found
        new = list(new)
        self.known.update(zip(new, self.vocabulary.encode(new), strict=True))
        return parts

    def ids(self, texts: Iterable[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers, without begin or end ids."""
        return [b"".join(map(self.known.__getitem__, parts)) for parts in self._parts(texts)]

    def counts(self, texts: Iterable[str]) -> list[int]:
        """Number of tokens of each text: pieces of each distinct part, times its frequency in the text."""
        return [sum([n * len(self.known[part]) for part, n in Counter(parts).items()]) // 4 for parts in self._parts(texts)]


@lru_cache(maxsize=1)
def part_table(path: str, most: int = 1_000_000) -> PartTable:
    """The table of this Python worker, which later tasks go on filling; a million parts take about 200 MB."""
    return PartTable(path, most)
