"""Phrases and fingerprints against brute force, on rows that the tests make."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from doctables.llm import code_counts, phrases, spot_signatures
from doctables.llm.word_index import WordIndex

SCHEMA = "text string, lang string, count int, phrase string, part int"


def _texts(count: int, seed: int) -> list[str]:
    """Made-up texts with few words, so that phrases repeat."""
    draw = random.Random(seed)
    words = ["a", "B", "b", "cé", "d\x1c", "ee", "　", "F"]
    return ["".join(draw.choice(words) + draw.choices([" ", "\t ", ". ", ",", "\n", "!"], [20, 3, 1, 1, 1, 1])[0] for _ in range(draw.randint(0, 60)))
            for _ in range(count)]


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _brute(rows: list[tuple[str | None, str | None]], least: int, most: int) -> list[tuple]:
    count, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            count[lang].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in count.items():
        many = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in many.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in many.items()):
                continue
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("indexed, tasks", [(50, 30), (1 << 23, 3)])
def test_collocations(spark, monkeypatch, indexed, tasks):
    monkeypatch.setattr(phrases, "INDEXED", indexed)
    texts = _texts(120, 1)
    rows = [(t, ["en", "de", None, "und", ""][i % 5]) for i, t in enumerate(texts)] + [(None, "en"), ("", None), (None, None), ("x" * 90_000, "long")]
    rows += rows[:9]
    rows += 9 * [("often paired", "alone")] + 9 * [("often" + 60 * ".", "alone")]  # no pair in many a shard
    docs = spark.createDataFrame([(*r, 1, "p", None) for r in rows], SCHEMA).repartition(tasks)
    for least, most in ((3, 1000), (9, 5)):
        found = phrases.collocations(docs, least=least, most=most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()
        assert sorted(map(tuple, found)) == _brute(rows, least, most)
        assert found


def test_collocations_of_nothing(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert phrases.collocations(spark.createDataFrame([(None, None, 1, "", 1)], SCHEMA)).count() == 0


def test_word_index_counts_every_phrase():
    draw = np.random.default_rng(3)
    ids = draw.integers(0, 5, 400)
    wanted = Counter()
    for i in range(len(ids)):
        for k in range(1, 5):
            if i + k <= len(ids) and ids[i:i + k].all():
                wanted[tuple(ids[i:i + k].tolist())] += 1
    found, shorter = {}, []
    for level in WordIndex(ids, 4).phrases():
        spelled = [(int(h), *(shorter[r] if shorter else ())) for h, r in zip(level.head, level.rest)]
        found |= dict(zip(spelled, level.count.tolist()))
        shorter = spelled
    assert found == wanted


def _signatures(text: str | None) -> set[tuple]:
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    common = set(spot_signatures.COMMON_WORDS)
    content = [(w, words[i - 1] if i and words[i - 1] in common else None) for i, w in enumerate(words) if w not in common]
    return {(a, w, content[i + 1][0]) for i, (w, a) in enumerate(content[:-1]) if a}


def test_signatures_follow_common_words(spark, monkeypatch):
    monkeypatch.setattr(spot_signatures, "OTHER_ANCHORS", 2**31 - 1)  # common words alone
    pool = [*"the of and der la".split(), *"stone river green walks sings Häuser".split()]
    draw = random.Random(5)
    texts = [" ".join(draw.choices(pool, k=60)) + "." for _ in range(30)]
    pairs = spark.createDataFrame(list(zip(texts, texts[1:])), "a string, b string")
    for side in "ab":
        pairs = spot_signatures.with_signatures(pairs, side, f"{side}_own")
    for row in pairs.select("a", "b", "a_own", spot_signatures.likeness("a_own", "b_own").alias("near"),
                            spot_signatures.likeness("a_own", "b_own", least=0.99).alias("pruned")).collect():
        a, b = _signatures(row.a), _signatures(row.b)
        assert len(row.a_own) == len(a)
        assert row.near == pytest.approx(len(a & b) / len(a | b))
        assert row.pruned == (0 if min(len(a), len(b)) < 0.99 * max(len(a), len(b)) else row.near)


def test_fingerprints_of_odd_texts(spark):
    texts = [None, "", " .\n", "the", "One", "one!", "漢字" * 40_000, "river " * 20_000]
    rows = spot_signatures.with_signatures(spark.createDataFrame([(t,) for t in texts], "text string"), "text", "own")
    found = [r[0] for r in rows.select(spot_signatures.written("own")).collect()]
    assert found[:3] == ["", "", ""] and found[4] == found[5] != found[3]
    assert all(len(f) % 8 == 0 and f for f in found[3:])


@pytest.mark.parametrize("gathered", [5, 1 << 22])
def test_frequent_codes_over_many_tasks(spark, monkeypatch, gathered):
    monkeypatch.setattr(code_counts, "GATHERED", gathered)
    draw = np.random.default_rng(7)
    pool = np.append(draw.integers(0, 1 << code_counts.CODE_BITS, 200), [0, 1, (1 << code_counts.CODE_BITS) - 1])
    drawn = draw.choice(pool, 3000, p=np.arange(1, 204) / np.arange(1, 204).sum())

    def count(batches):
        for batch in batches:
            yield batch.column("code").to_numpy().astype(np.uint64), np.ones(len(batch), np.int64)

    rows = spark.createDataFrame([(int(c),) for c in drawn], "code long").repartition(5)
    often = Counter(drawn.tolist())
    place = lambda code: code >> code_counts.CODE_BITS - code_counts.MAP_BITS
    frequent = {place(c) for c, n in often.items() if n >= 15}
    bits = code_counts.frequent_codes(rows, count, 15).value
    assert code_counts.in_map(bits, pool.astype(np.uint64)).tolist() == [place(int(c)) in frequent for c in pool]
    assert 0 < np.unpackbits(bits).sum() == len(frequent) < len(often)
