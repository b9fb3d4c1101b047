"""Language-model scores by deleted interpolation of word pairs and words.

The chance of a word after another is a mix of its share among the followers
of that word, and its smoothed share among all words.  The weight of the mix
hangs on how often the first word occurs.  Weights are learned by
expectation-maximisation on a part of the training documents, with counts
that leave this part out.

Documents are dealt into blocks.  A block lists its distinct words and pairs,
each list cut by ranges of codes; each range adds up what all blocks have,
and answers every block with the corpus counts of its own entries.  So a
frequent word costs one entry for each block, and no task sees all words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doctables.llm.batches import runs
from doctables.llm.frames import numbered
from doctables.llm.words import mixed, owners, read_words
from doctables.session import materialize

#: Characters in a block of documents, about.
BLOCK = 8_000_000
_END = np.uint64(0x5851F42D4C957F2D)
#: A pair's evidence in 16 bits: 4 for the frequency of its first word, 12 for a logarithm in steps of 1/48 octave.
_STEPS, _LOWEST, _LEVELS = 48, -80, 4096


def _pack(numbers: np.ndarray) -> bytes:
    """64-bit integers by byte position, so that the many equal high bytes compress well."""
    return np.ascontiguousarray(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack(raw: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _tokens(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Codes of all words with an end behind each text, codes of the pairs they form with the token before, and their texts."""
    found = []
    for run in runs(texts, 1 << 20):
        words = read_words(texts[run], fold_case=True)
        tokens = np.full(len(words.code) + run.stop - run.start, _END)
        tokens[np.arange(len(words.code)) + owners(words.first)] = words.code
        before = np.append(_END, tokens[:-1])
        text = owners(words.first + np.arange(len(words.first))) + run.start
        found.append((tokens, mixed(before * np.uint64(0x9E3779B97F4A7C15) + tokens), text))
    return tuple(map(np.concatenate, zip(*found)))


def _distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, and each code's place among them; leaner than numpy's own."""
    order = np.argsort(codes)
    codes = codes[order]
    new = np.append(True, codes[1:] != codes[:-1])
    place = np.empty(len(codes), np.int32)
    place[order] = np.cumsum(new, dtype=np.int32) - 1
    return codes[new], place


def _evidence(first: np.ndarray, pair: np.ndarray, word: np.ndarray) -> np.ndarray:
    """16 bits for the counts of each pair, its first and its second word.

    The logarithm is that of pair / first / (word + 1): times the number of
    tokens and words, this is the ratio of both chances that are mixed.
    """
    bucket = np.where(first > 0, 1 + np.minimum(14, np.log2(np.maximum(first, 1)) // 2), 0).astype(np.int64)
    level = np.log2(np.maximum(pair, 1) / np.maximum(first, 1) / (word + 1.0))
    level = np.clip(np.round((level - _LOWEST) * _STEPS), 1, _LEVELS - 1).astype(np.int64)
    return (bucket * _LEVELS + np.where((pair > 0) & (first > 0), level, 0)).astype(np.uint16)


def _ratios(tokens_and_words: float) -> np.ndarray:
    """The ratio of both chances for each level."""
    ratio = tokens_and_words * 2.0 ** (np.arange(_LEVELS) / _STEPS + _LOWEST)
    ratio[0] = 0
    return ratio


def learn_weights(evidence: np.ndarray, ratio: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The pairs' weight for each frequency of the first word, from counts of held-out evidence."""
    seen = evidence.reshape(16, _LEVELS)
    weight = np.full(16, 0.5)
    for _ in range(rounds):
        part = weight[:, None] * ratio / (1 - weight[:, None] + weight[:, None] * ratio)
        weight = np.clip((seen * part).sum(axis=1) / np.maximum(1, seen.sum(axis=1)), 0, 1 - 1e-6)
    weight[0] = 0  # a first word never seen says nothing
    return weight


def score_documents(docs: DataFrame, *, text: str = "text", identifier: str = "doc_id", folds: int = 7,
                    held_out: int = 2, deleted: int = 3) -> DataFrame:
    """One row per row of ``docs``: its identifier, ``held_out``, counts, ``base_score`` and ``score``, log10 chances of the text.

    Documents are dealt to ``folds`` by the CRC-32 of their identifiers.  The
    model learns from all but fold ``held_out``; its mixture weights come
    from fold ``deleted``.  Letter case of A to Z doesn't count.  Each text
    ends with an end token, which is all that a null or empty one has.
    ``base_score`` is that of single words with one added to each count.
    Rows with a null identifier are learned from.  Repeated rows count as
    often as they occur.  An empty table gives an empty result.
    """
    frame, at = numbered(docs)
    rows = frame.select(F.col(at[identifier]).alias("id"), F.coalesce(at[text], F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    blocks = 1 + int((rows.agg(F.sum(F.length("text") + 1)).first()[0] or 0) // BLOCK)
    rows = rows.withColumns({"fold": F.coalesce(F.crc32(F.col("id").cast("string")) % folds, F.lit(-1)).cast("int"),
                             "block": F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int")})

    def ask(block: pa.Table) -> pa.Table:
        """A block's distinct words and pairs with their own counts, a row for each range of codes; codes as steps, which are short."""
        *found, owner = _tokens(block["text"].to_pylist())
        fold, out = block["fold"].to_numpy()[owner], []
        for pairs in (1, 0):
            codes, place = _distinct(found.pop())
            kept = np.bincount(place[(fold != held_out) & (fold != deleted)], minlength=len(codes))
            trial = np.bincount(place[fold == deleted], minlength=len(codes))
            cuts = np.searchsorted((codes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32), np.arange(blocks + 1))
            out += [{"block": block["block"][0].as_py(), "pairs": pairs, "range": r, "codes": _pack(np.diff(codes[a:b], prepend=np.uint64(0))),
                     "kept": _pack(kept[a:b]), "trial": _pack(trial[a:b])} for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        return pa.Table.from_pylist(out, question)

    def answer(asked: pa.Table) -> pa.Table:
        """Corpus counts for each block; ``new`` and ``new_kept`` count each learned entry for one block only."""
        parts = [[_unpack(raw) for raw in asked[c].to_pylist()] for c in ("codes", "kept", "trial")]
        parts[0] = [np.cumsum(steps, dtype=np.uint64) for steps in parts[0]]
        sizes = np.cumsum([0, *map(len, parts[0])])
        codes, kept, trial = map(np.concatenate, parts)
        _, first, place = np.unique(codes, return_index=True, return_inverse=True)
        kept, trial = (np.bincount(place, x) for x in (kept, trial))
        owner = np.zeros(len(codes), bool)
        owner[first] = True
        new = [owner & (x[place] > 0) for x in (kept + trial, kept)]
        spans = list(zip(sizes, sizes[1:]))
        return pa.table({"block": asked["block"], "pairs": asked["pairs"], "range": asked["range"],
                         "kept": pa.array([_pack(kept[place[a:b]]) for a, b in spans], pa.binary()),
                         "trial": pa.array([_pack(trial[place[a:b]]) for a, b in spans], pa.binary()),
                         "new": pa.array([int(new[0][a:b].sum()) for a, b in spans], pa.int64()),
                         "new_kept": pa.array([int(new[1][a:b].sum()) for a, b in spans], pa.int64())})

    def weigh(block: pa.Table, answers: pa.Table) -> pa.Table:
        """What each text of a block says of the model, short of the weights and the size of the corpus."""
        *found, owner = _tokens(block["text"].to_pylist())
        fold, texts = block["fold"].to_numpy(), block.num_rows
        rows, counts = answers.select(["pairs", "range"]).to_pylist(), {}
        order = sorted(range(len(rows)), key=lambda i: rows[i]["range"])
        for pairs in (1, 0):
            place, own = _distinct(found.pop())[1], [i for i in order if rows[i]["pairs"] == pairs]
            kept, trial = (np.concatenate([_unpack(answers[c][i].as_py()) for i in own]).astype(np.int64) for c in ("kept", "trial"))
            counts[pairs] = kept, kept + trial, place
        new = [sum(answers[c][i].as_py() for i in own) for c in ("new", "new_kept")]

        def evidence(first: int, stop: int, trained: int) -> bytes:
            """That of the tokens of one text, from counts of the kept documents (0) or of all learned ones (1)."""
            (word, at), (pair, pair_at) = ((counts[k][trained], counts[k][2][first:stop]) for k in (0, 1))
            before = np.append(counts[0][2][-1], at[:-1])  # behind an end, like the block's last token, comes a start
            return _evidence(word[before], pair[pair_at], word[at]).tobytes()

        end = np.searchsorted(owner, np.arange(texts + 1)).tolist()
        spans = list(zip(end, end[1:]))
        word = counts[0][1][counts[0][2]]
        once = np.arange(texts) == 0
        return pa.table({
            "id": block["id"], "held_out": pa.array(fold == held_out), "learned": pa.array(fold != held_out), "kept": pa.array((fold != held_out) & (fold != deleted)),
            "n_tokens": pa.array(np.bincount(owner, minlength=texts), pa.int64()), "n_known": pa.array(np.bincount(owner, word > 0, texts).astype(np.int64)),
            "log_counts": pa.array(np.bincount(owner, np.log10(word + 1.0), texts)),
            "evidence": pa.array([evidence(a, b, 1) for a, b in spans], pa.binary()),
            "trial": pa.array([evidence(a, b, 0) if f == deleted else b"" for (a, b), f in zip(spans, fold)], pa.binary()),
            "new": pa.array(once * new[0], pa.int64()), "new_kept": pa.array(once * new[1], pa.int64())})

    question = pa.schema([("block", pa.int32()), ("pairs", pa.int32()), ("range", pa.int32()), ("codes", pa.binary()), ("kept", pa.binary()), ("trial", pa.binary())])
    asked = rows.groupBy("block").applyInArrow(ask, "block int, pairs int, range int, codes binary, kept binary, trial binary")
    answers = asked.groupBy("pairs", "range").applyInArrow(answer, "block int, pairs int, range int, kept binary, trial binary, new long, new_kept long")
    weighed = materialize(rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        weigh, f"id {kind}, held_out boolean, learned boolean, kept boolean, n_tokens long, n_known long, log_counts double, "
               "evidence binary, trial binary, new long, new_kept long"))

    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column("trial").to_pylist()), np.uint16), minlength=1 << 16)
        seen = np.flatnonzero(total)
        yield pa.record_batch({"evidence": pa.array(seen, pa.int64()), "n": pa.array(total[seen], pa.int64())})

    size = weighed.agg(*[F.coalesce(F.sum(x), F.lit(0)) for x in (
        F.when(F.col("learned"), F.col("n_tokens")), F.col("new"), F.when(F.col("kept"), F.col("n_tokens")), F.col("new_kept"))]).first()
    tokens, smooth, smooth_kept = size[0], size[0] + size[1] + 1, size[2] + size[3] + 1
    trials = np.zeros(1 << 16)
    for row in weighed.select("trial").mapInArrow(tally, "evidence long, n long").groupBy("evidence").agg(F.sum("n")).collect():  # 65,536 at most
        trials[row[0]] = row[1]
    weight = learn_weights(trials, _ratios(smooth_kept))[:, None]
    gain = np.log10(1 - weight + weight * _ratios(smooth)).ravel()

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gains = [float(gain[np.frombuffer(e, np.uint16)].sum()) for e in batch.column("evidence").to_pylist()]
            yield batch.drop_columns(["evidence"]).append_column("gain", pa.array(gains, pa.float64()))

    scored = weighed.select("id", "held_out", "n_tokens", "n_known", "log_counts", "evidence").mapInArrow(
        score, f"id {kind}, held_out boolean, n_tokens long, n_known long, log_counts double, gain double")
    base = F.col("log_counts") - F.col("n_tokens") * float(np.log10(smooth))
    return scored.select(F.col("id").alias(identifier), "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         base.alias("base_score"), (base + F.col("gain")).alias("score"))
