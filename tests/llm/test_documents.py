"""Operators on documents against brute force, on small tables with nulls, repeated rows and clashing columns."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from doctables.llm import (crf, curriculum, exact_copies, interpolated_lm, line_quality, line_windows, near_copies, secret_tags,
                           sentence_pieces, sequence_files, token_counts)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, digest string, kept int, id long"


def _prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(words))


def _rows() -> list[tuple]:
    long = _prose(1, 400)
    near = long.split(" ")
    near[100] = "changed"
    texts = [long, " ".join(near), long, _prose(2, 60), None, "", "  \n", "one two", "One two", "one  two　x\x1c y", "é😀 ▁ <|endoftext|> b",
             "\n".join([_prose(i, 9) for i in (5, 6, 7, 8)]), "\n".join([_prose(9, 9), "", *[_prose(i, 9) for i in (5, 6, 7)]]),
             "same line here\n" * 6, "x" * 50_000, _prose(3, 30)]
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "d", 1, 7) for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[4], (None, _prose(3, 30), "s1", None, None, None), (None, None, None, None, None, None), (3, "another text", "é", "", 0, 0)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _same(found, wanted) -> None:
    assert sorted(map(tuple, found), key=repr) == sorted(map(tuple, wanted), key=repr)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("part_rows", [1, 1000])
@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_copies(docs, empty, keep, part_rows):
    groups = defaultdict(list)
    for row in _rows():
        groups[row[1] or ""].append(row[0])
    best = {t: (min if keep == "smallest" else max)((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    found = exact_copies.mark_exact_copies(docs, keep=keep, part_rows=part_rows).collect()
    _same([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found],
          [(r[0], best[r[1] or ""], len(groups[r[1] or ""]), hashlib.sha256((r[1] or "").encode()).hexdigest()) for r in _rows()])
    assert sum(r.kept for r in found) == len(groups)
    kept = exact_copies.drop_exact_copies(docs, keep=keep, part_rows=part_rows)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_copies.mark_exact_copies(empty).count() == 0


def test_source_mix_meets_its_targets(spark, docs, empty):
    rows = [(i, _prose(i, 20 + i % 7), ["a", "b", None][min(i % 10, 2)]) for i in range(900)]
    many = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in curriculum.place_documents(many).collect()}
    sizes, taken = defaultdict(int), defaultdict(int)
    for i, text, source in rows:
        sizes[source] += len(text.split(" "))
        taken[source] += found[i].taken
        assert found[i].size == len(text.split(" ")) and found[i].taken in (0, found[i].size, 2 * found[i].size)
    # a (weight 3) and b (weight 1) can give no more than twice their words.
    rest = 1.5 * sum(sizes.values()) - 2 * sizes["a"] - 2 * sizes["b"]
    for source, target in (("a", 2 * sizes["a"]), ("b", 2 * sizes["b"]), (None, rest)):
        assert abs(taken[source] - target) <= 26
        assert {round(found[i].target, 3) for i, _, s in rows if s == source} == {round(target, 3)}
    assert curriculum.curriculum(many).count() == sum(len(r.positions) for r in found.values())
    assert curriculum.place_documents(docs).count() == docs.count() and curriculum.curriculum(docs).columns == docs.columns
    assert curriculum.place_documents(empty).count() == 0


def test_curriculum_follows_the_schedules(spark):
    rows = [(i, "w " * 10, "ab"[i % 2]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = [r.source for r in curriculum.curriculum(docs, schedules=((2.0, 0.0), (0.0, 2.0)), budget=1.0).collect()]
    assert len(mix) == 2000 and abs(mix[:500].count("a") - 437) < 25 and abs(mix[1500:].count("a") - 62) < 25


def test_tokens_equal_the_libraries(spark, docs, empty, tmp_path):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(_tokenizer("byte_bpe_50k.json"))
    ids = lambda t: library.encode(t or "", add_special_tokens=False).ids
    counts = token_counts.count_tokens(docs, _tokenizer("byte_bpe_50k.json"))
    _same(counts.collect(), [(r[0], len((r[1] or "").encode()), len(ids(r[1]))) for r in _rows()])

    wanted, start = [], 0
    for row in sorted(_rows(), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        own = [*ids(row[1]), 0]
        wanted.append((row[0], start, len(own), zlib.crc32(np.array(own, "<u4").tobytes())))
        start += len(own)
    files = sequence_files.write_sequences(docs, f"file://{tmp_path}", _tokenizer("byte_bpe_50k.json"), length=16, file_tokens=100)
    _same(sequence_files.read_documents(files).collect(), wanted)
    assert sequence_files.read_documents(sequence_files.write_sequences(empty, f"file://{tmp_path}", _tokenizer("byte_bpe_50k.json"))).count() == 0

    library = SentencePieceProcessor(model_file=_tokenizer("piece_bpe_32k.model"))
    encoded = [(r[0], library.encode(r[1] or "", add_bos=True, add_eos=True)) for r in _rows()]
    found = sentence_pieces.encode_documents(docs, _tokenizer("piece_bpe_32k.model")).collect()
    _same([(r.doc_id, r.ids, r.decoded) for r in found], [(i, own, library.decode(own)) for i, own in encoded])


def test_near_copies_equal_all_comparisons(spark, docs, empty):
    draw = random.Random(4)
    rows = [(r[0], r[1]) for r in _rows()]
    for i in range(100, 220):  # copies of one text with up to a tenth of its words changed
        words = _prose(50, 120).split(" ")
        for _ in range(draw.randint(0, 12)):
            words[draw.randrange(120)] = str(draw.random())
        rows.append((i, " ".join(words)))
    sets = []
    for _, text in rows:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and root[i] != root[j]:
                root = [root[j] if x == root[i] else x for x in root]
    smallest = {x: min((rows[i][0] for i in range(len(rows)) if root[i] == x and rows[i][0] is not None), default=None) for x in root}
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_copies.near_copy_components(table).collect()
    _same([(r.doc_id, r.n_shingles, r.component_id) for r in found], [(rows[i][0], len(sets[i]), smallest[root[i]]) for i in range(len(rows))])
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= {0, 3, 5, 6, 7} and kept.where("doc_id = 1").count() == 0
    assert near_copies.near_copy_components(empty).count() == 0


def test_near_copies_with_null_or_shared_identifiers(spark):
    def pair(seed):
        words = _prose(seed, 100).split(" ")
        return [" ".join(words), " ".join([*words[:-1], "changed"])]

    nameless, shared, mixed, alone = pair(60), pair(61), pair(62), [_prose(i, 50) for i in range(70, 76)]
    rows = [*[(None, t) for t in nameless], *[(1, t) for t in shared], (None, mixed[0]), (2, mixed[1]), *[(None, t) for t in alone[:3]], *[(1, t) for t in alone[3:]]]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.text: r.doc_id for r in near_copies.drop_near_copies(table).collect()}
    assert len(found) == 9 and set(alone) < set(found) and found[mixed[1]] == 2
    assert len(set(nameless) & set(found)) == len(set(shared) & set(found)) == 1
    marked = near_copies.near_copy_components(table).collect()
    assert sum(r.kept for r in marked) == 9 and sum(r.component_id is None for r in marked) == 5


def test_repeated_passages(docs, empty):
    found = {(r.doc_id, r.text): r for r in line_windows.remove_repeated_lines(docs).collect()}
    by_id = {i: r for (i, _), r in found.items()}
    assert by_id[11].removed == [] and by_id[12].removed == [2, 3, 4] and by_id[12].text == _prose(9, 9) + "\n"
    assert by_id[13].removed == [3, 4, 5] and by_id[0].text == _rows()[0][1]
    assert line_windows.remove_repeated_lines(empty).count() == 0


def test_repeated_passages_of_one_or_two_lines(spark):
    long, half, other = _prose(1, 51), _prose(2, 30), _prose(3, 30)
    texts = [f"{long}\n{half}\n\n{other}\nend", f"a\n{long}\nb\nc", f"a\nd\n{half}\n{other}", f"e\n{half}\nf\ng", "short\n\ntext", "short\ntext", "short",
             f"{long}\n{long}", "short"]
    found = line_windows.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.removed for r in found} == {0: [], 1: [1], 2: [2, 3], 3: [], 4: [], 5: [0, 1], 6: [], 7: [0, 1], 8: [0]}


def test_random_field_finds_the_best_labels():
    draw = np.random.default_rng(0)
    chain, first = crf.Chain(draw.normal(size=(4, 3)), draw.normal(size=(4, 3))), np.array([0, 5, 5, 6, 10])
    features = draw.normal(size=(10, 4))
    found = crf.decode(chain, features, first)
    for a, b in zip(first, first[1:]):
        ways = [tuple(np.unravel_index(i, (3,) * (b - a))) for i in range(3 ** (b - a))] if a < b else []
        score = lambda way: sum((features[a + i] @ chain.emit)[x] + chain.move[way[i - 1] + 1 if i else 0][x] for i, x in enumerate(way))
        assert not ways or tuple(found[a:b]) == max(ways, key=score)


def test_quality_rules_tell_labelled_junk(spark, docs, empty):
    junk = lambda i: "\n".join("!! ".join(_prose(1000 + 9 * i + k, 20).upper().split(" ")) for k in range(3))
    rows = [(i, junk(i) if i % 4 == 0 else _prose(i, 60) + ".\n" + _prose(5000 + i, 30) + ".", int(i % 4 > 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    field = line_quality.train_line_labels(table.select("doc_id", "text"), table.where("doc_id < 200").select("doc_id", "quality"))
    assert all(r.kept == (r.doc_id % 4 > 0) for r in line_quality.judge_documents(table, field).where("doc_id >= 200").collect())
    assert line_quality.train_line_labels(docs, table.where("false")) is None
    found = line_quality.judge_documents(docs, None).collect()
    assert len(found) == docs.count() and {r.doc_id for r in found if r.kept} == {None, 0, 1, 2, 3, 11, 12, 15}
    repeated = next(r for r in found if r.doc_id == 13)
    assert (repeated.n_words, repeated.n_dup_lines, repeated.n_repeat_words, repeated.base_failed) == (18, 5, 18, True)
    assert line_quality.keep_good_documents(docs, None).columns == docs.columns and line_quality.judge_documents(empty, None).count() == 0


def test_secrets(spark, docs, empty):
    draw = random.Random(1)
    secret = lambda: "".join(draw.choices("0123456789abcdefghijkXYZ", k=24))
    # All of these credentials are made up for the test.
    rows = [(i, f'{_prose(i, 20)} token = "{secret()}" {_prose(5000 + i, 9)} 4711 or 10.1.2.3 {_prose(i + 1, 5)}') for i in range(200)]
    field = secret_tags.train_secret_tags(spark.createDataFrame(rows, "doc_id long, text string"))
    hidden = secret()
    text = f'é {_prose(5, 8)} credential = "{hidden}" and 4711 PASSWORD: {"aB3" * 5} AKIA{"Q" * 14} {"0a" * 8}'
    found = secret_tags.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"), field).first().secrets
    spans = {(s.kind, text[s.start:s.end]) for s in found}
    assert spans == {("tagged", hidden), ("assign", "PASSWORD: " + "aB3" * 5), ("access", "AKIA" + "Q" * 14), ("hex", "0a" * 8)}
    assert secret_tags.train_secret_tags(docs) is None and secret_tags.train_secret_tags(empty) is None
    assert secret_tags.find_secrets(docs, field).count() == docs.count() and secret_tags.find_secrets(empty, field).count() == 0


def test_secrets_of_letters_alone(spark):
    draw = random.Random(3)
    # All of these credentials are made up for the test.
    secret = lambda: "".join(draw.choices("0123456789abcdefghijkXYZ", k=24))
    rows = [(i, f'{_prose(i, 20)} Token: "{secret()}", {_prose(5000 + i, 9)} unquestionably iPhone 4711 {_prose(i + 1, 5)}') for i in range(200)]
    field = secret_tags.train_secret_tags(spark.createDataFrame(rows, "doc_id long, text string"))
    text = f'{_prose(5, 8)} credential: "qWeRtYuIoPaSdFgHjKlZ", {_prose(6, 8)} incomprehensible McDonald {_prose(7, 8)}'
    found = secret_tags.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"), field).first().secrets
    assert [(s.kind, text[s.start:s.end]) for s in found] == [("tagged", "qWeRtYuIoPaSdFgHjKlZ")]


def test_long_texts_give_few_training_words():
    # The credential is made up for the test.
    text = f'{"4711 word " * 3000} 12 {"13 " * 3000} token = "{"a1B2" * 6}" end'
    labels, features, first = secret_tags.training_words([text, "no 1 here", ""])
    assert len(labels) == len(features) == first[-1] == 2 * secret_tags.TRAINING_WORDS + 1 and sum(labels > 0) == 2


def test_word_pairs_predict_held_out_texts(spark, docs, empty):
    follows = {w: [_prose(n * 7 + k, 1) for k in range(3)] for n, w in enumerate(_prose(1, 40).split(" "))}
    draw = random.Random(2)
    texts = [" ".join(x for w in draw.choices(list(follows), k=30) for x in (w, draw.choice(follows[w]))) for _ in range(400)]
    found = interpolated_lm.score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("held_out").collect()
    assert sum(r.score for r in found) > 0.8 * sum(r.base_score for r in found)
    scores = interpolated_lm.score_documents(docs).collect()
    assert len(scores) == docs.count() and all(np.isfinite(r.score) for r in scores)
    assert interpolated_lm.score_documents(empty).count() == 0


def test_pipeline_stages(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    encoded = corpus_pipeline.run(spark, tiny_dir)
    assert 0 < encoded.select("doc_id").distinct().count() < docs.count()
    known = {r.doc_id: r.text for r in docs.collect()}
    assert all(r.decoded == known[r.doc_id] for r in encoded.collect())
