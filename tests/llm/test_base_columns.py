"""Jobs over whole tables, with null, repeated and very long texts, against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import pytest

from doctables.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def tables(spark, odd_dir, tmp_path_factory):
    """The small tables with made-up texts added; the secrets among them are invented for this test."""
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id", "text", "lang", "source")
    key = "AKIA" + "Q7" * 8
    extra = [None, "", " \n\t", "one word \u0085", "a b c d e " * 30_000, "\n".join(["same line again"] * 20_000), "x" * 300_000,
             f"Ünï {key} PassWord = 'abcdefghij12' token:short api-key: 0123456789abcdef0123 {key}{key}", "API_KEY=\"AbCdEfGhIjKl\" secret : deadbeefdeadbeef01"]
    made = spark.createDataFrame([(10 ** 9 + i, t, "en", None) for i, t in enumerate(extra * 2)], docs.schema)
    docs.unionByName(made).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(os.path.join(odd_dir, "labels.parquet")).write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def texts(spark, tables):
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]


def _same(frame, columns, wanted):
    assert Counter(map(tuple, frame.select(*columns).collect())) == Counter(wanted)


def test_quality_counts(spark, tables, texts):
    def count(doc, text):
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)})
        lines = [line for line in text.split("\n") if WORD.search(line)]
        return (doc, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated,
                len(words) < 10 or 100 * repeated > 20 * len(words))

    found = queries.quality_rules(spark, tables)
    _same(found, ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"], [count(*t) for t in texts])
    assert found.where("base_failed and kept").count() == 0


def test_secret_patterns(spark, tables, texts):
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

    def scan(doc, text):
        kinds = [[m.span() for m in re.finditer(assign, text) if len(m[2]) >= 12],
                 [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18],
                 [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]]
        spans = sorted((a, k, b) for k, found in enumerate(kinds) for a, b in found)
        digest = hashlib.sha256(",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in spans).encode()).hexdigest()
        return (doc, *map(len, kinds), digest)

    found = queries.secret_scan(spark, tables)
    wanted = [scan(*t) for t in texts]
    assert all(sum(w[k] for w in wanted) > 2 for k in (1, 2, 3))
    _same(found, ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256"], wanted)


def test_word_model(spark, tables, texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = [(doc, doc is not None and zlib.crc32(str(doc).encode()) % 7 == 2, [*WORD.findall(text.translate(lower)), None]) for doc, text in texts]
    learned = Counter(t for _, out, words in tokens if not out for t in words)
    total = learned.total()
    rows = queries.language_model_scores(spark, tables).collect()
    assert {r.train_tokens for r in rows} == {total}
    found = sorted(((r.doc_id, r.held_out, r.n_tokens, r.n_known), r.base_score) for r in rows)
    chance = lambda t: math.log10((learned[t] + 1) / (total + len(learned) + 1))
    wanted = sorted(((doc, out, len(words), sum(t in learned for t in words)), sum(map(chance, words))) for doc, out, words in tokens)
    assert [f[0] for f in found] == [w[0] for w in wanted]
    assert all(f[1] == pytest.approx(w[1], rel=1e-9) for f, w in zip(found, wanted))
