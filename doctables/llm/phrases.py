"""Collocations: phrases whose words occur together more often than apart.

Each task indexes its texts by language and counts phrases in the index.  A
phrase can only be frequent if all its words are.  So words are counted first,
and then all phrases of frequent words, both as short codes.  What is frequent
goes to all tasks as a bitmap of fixed size, in which some rare phrases pass for
frequent, but never the reverse.  The last pass counts exactly whatever is in
the bitmap.  The counts of all tasks are summed by phrase.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doctables.llm.batches import portions
from doctables.llm.code_counts import CODE_BITS, frequent_codes, in_map
from doctables.llm.frames import numbered
from doctables.llm.word_index import Phrases, WordIndex
from doctables.llm.words import mixed, span_codes
from doctables.session import materialize

#: Characters of one language that are indexed together.
INDEXED = 1 << 22

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_ENDS = np.zeros(256, bool)
_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAPS = _ENDS.copy()
_GAPS[[0x20, 0x09]] = True


class _Shard:
    """Texts of one language that are indexed together."""

    def __init__(self):
        self.size, self.codes, self.known, self.words = 0, [], [], []

    def add(self, texts: list[str], spelled: bool) -> None:
        data = _LOWER[np.frombuffer("\n".join([*texts, ""]).encode(), np.uint8)]
        inside = np.concatenate([[False], ~_GAPS[data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        start, end = edges[::2], edges[1::2]
        code = span_codes(data, start, end) | np.uint64(1)
        piece = np.cumsum(_ENDS[data])[start]
        self.codes.append(np.insert(code, np.flatnonzero(np.diff(piece)) + 1, np.uint64(0)))
        self.codes.append(np.zeros(1, np.uint64))
        self.size += len(data)
        if spelled:
            known, at = np.unique(code, return_index=True)
            self.known.append(known)
            self.words += [data[a:b].tobytes() for a, b in zip(start[at], end[at])]

    def index(self, depth: int) -> tuple[WordIndex, np.ndarray]:
        """The index, and the code of each word id; id 0 has none."""
        codes, ids = np.unique(np.concatenate([np.zeros(1, np.uint64), *self.codes]), return_inverse=True)
        return WordIndex(ids[1:], depth), codes

    def spellings(self) -> pa.Array:
        """The word of each id."""
        _, at = np.unique(np.concatenate(self.known), return_index=True)
        return pa.concat_arrays([pa.array([b""], pa.binary()), pa.array(self.words, pa.binary()).take(pa.array(at))]).cast(pa.string())


def _shards(batches: Iterable[pa.RecordBatch], spelled: bool) -> Iterator[tuple[str, _Shard]]:
    """Gather texts by language, as many as are indexed together."""
    open_shards: dict[str, _Shard] = {}
    for batch, texts in portions(batches, "text", 1 << 20):
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in sorted(set(langs)):
            shard = open_shards.setdefault(lang, _Shard())
            shard.add([texts[i] for i in np.flatnonzero(langs == lang)], spelled)
            if shard.size >= INDEXED:
                yield lang, open_shards.pop(lang)
    yield from open_shards.items()


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mixed(first * np.uint64(3) + mixed(second))


def _short(codes: np.ndarray) -> np.ndarray:
    """Codes as they are counted; phrases that share one by chance only pass for more frequent."""
    return codes >> np.uint64(64 - CODE_BITS)


def _no_words(lang: str) -> np.ndarray:
    """The code of the empty phrase, from which those of a language's phrases are built."""
    return mixed(np.frombuffer(lang.encode().ljust(8 * (len(lang.encode()) // 8 + 1), b"\0"), np.uint64)).sum(keepdims=True)


def _coded(index: WordIndex, codes: np.ndarray, lang: str,
           wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[Phrases, np.ndarray]]:
    """Phrases of each length with their codes, where ``wanted`` takes the first word and the code."""
    shorter = _no_words(lang)

    def keep(found: Phrases) -> np.ndarray:
        nonlocal shorter
        code = _joined(codes[found.head], shorter[found.rest])
        kept = wanted(found.head, _short(code))
        shorter = code[kept]
        return kept

    for found in index.phrases(keep):
        yield found, _short(shorter)


def count_phrases(docs: DataFrame, *, text: str = "text", lang: str = "lang", longest: int = 4, least: int = 30) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``count`` of all phrases that occur ``least`` times or more in a language.

    Phrases have 1 to ``longest`` words, joined by spaces, within a stretch
    free of line ends and of ``. , ; : ! ?``.  A to Z count as lower case.
    One more row for each language, with an empty phrase, has the number of all
    its words.  A null text is empty and a null language is ``und``.
    """
    frame, at = numbered(docs)
    rows = frame.select(F.coalesce(F.col(at[lang]).cast("string"), F.lit("und")).alias("lang"), F.col(at[text]).alias("text"))

    def words(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for name, shard in _shards(batches, False):
            for found, code in _coded(*shard.index(1), name, lambda head, code: np.ones(len(head), bool)):
                yield code, found.count

    known = frequent_codes(rows, words, least)

    def of_frequent_words(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for name, shard in _shards(batches, False):
            index, codes = shard.index(longest)
            often = in_map(known.value, _short(_joined(codes, _no_words(name))))
            for found, code in _coded(index, codes, name, lambda head, code: often[head]):
                yield code, found.count

    shared = frequent_codes(rows, of_frequent_words, least)

    def phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, shard in _shards(batches, True):
            index, codes = shard.index(longest)
            words = shard.spellings()
            levels = [found for found, _ in _coded(index, codes, name, lambda head, code: in_map(shared.value, code))]
            spelled = words.take(pa.array(levels[0].head))
            out = [(np.array([index.words]), pa.array([""])), (levels[0].count, spelled)]
            for level in levels[1:]:
                spelled = pc.binary_join_element_wise(words.take(pa.array(level.head)), spelled.take(pa.array(level.rest)), " ")
                out.append((level.count, spelled))
            for count, phrase in out:
                yield pa.record_batch({"lang": pa.array([name] * len(count), pa.string()), "phrase": phrase, "count": count.astype(np.int64)})

    counted = rows.mapInArrow(phrases, "lang string, phrase string, count long")
    counted = counted.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    counted = counted.select("lang", "phrase", F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " "))).alias("words"), "count")
    return counted.where((F.col("count") >= least) | (F.col("words") == 0))


def collocations(docs: DataFrame, *, text: str = "text", lang: str = "lang", longest: int = 4, least: int = 30,
                 most: int = 2000, inside: int = 80) -> DataFrame:
    """The ``most`` best phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``a`` counts the phrase.  Cut in two after any word, its parts occur ``l``
    and ``r`` times; the score is 2,000,000 a / (l + r), rounded down, at the
    cut where it is lowest, the first one of equals.  Phrases of which
    ``inside`` % or more of all occurrences lie in one longer phrase give way
    to that.  Equal scores go by ``a`` and then by the phrase's bytes.  ``n``
    counts all words of the language.  Texts without phrases give no row.
    """
    counted = materialize(count_phrases(docs, text=text, lang=lang, longest=longest, least=least))
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    many = counted.where("words > 1").withColumnRenamed("count", "a")

    cuts = many.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns({"left": part(F.lit(1), F.col("k")), "right": part(F.col("k") + 1, F.col("words") - F.col("k"))})
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counted.select("lang", F.col("phrase").alias(side), F.col("count").alias(count)), ["lang", side])
    cuts = cuts.withColumn("score", F.expr("cast(2000000 * cast(a as decimal(25, 0)) div (cast(l as decimal(25, 0)) + r) as bigint)"))
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # Whatever a phrase lies in has, on the way to it, a phrase that is one word longer and at least as frequent.
    longer = many.where("words > 2").select("lang", "a", F.explode(F.array(
        part(F.lit(1), F.col("words") - 1), part(F.lit(2), F.col("words") - 1))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    best = best.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | F.expr(f"100 * cast(longer as decimal(25, 0)) < {inside} * cast(a as decimal(25, 0))"))

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    best = best.withColumn("rank", rank).where(F.col("rank") <= most)
    totals = counted.where("words = 0").select("lang", F.col("count").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
