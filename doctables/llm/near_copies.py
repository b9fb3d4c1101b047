"""Near-duplicate detection by chosen-path branching over minwise tokens.

A document is its set of word shingles, sketched by minwise tokens.  In each
of several independent trees, a node opens a few positions of the sketch at
random, and a document follows one branch per open position, named by its
token there.  On average a pair at the wanted similarity keeps one branch in
common from level to level, while unlike documents part.  Documents of a
final node are compared by sketch.  What that leaves together is compared by
full shingle sets, which alone decide the links.

Two documents at a similarity of exactly 0.75 meet in a tree with a chance
of 0.47, so 16 trees miss 1 such pair in 25,000, and fewer of closer ones.
Documents with equal sets go through all of this as one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doctables.llm.batches import portions
from doctables.llm.components import connected_components
from doctables.llm.frames import numbered, restored
from doctables.llm.words import mixed, shingle_sets
from doctables.session import materialize

SKETCH = 128
#: Documents compared with one another in one task; larger nodes and groups are dealt over several.
TOGETHER = 4096
#: Bytes of shingle sets compared with one another in one task, apart from larger single sets.
TOGETHER_BYTES = 1 << 26
#: Standard deviations of a sketch's estimate that a pair may lie below the wanted similarity.
SLACK = 4.0


def _sketches(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Minwise tokens (16 bits) of each non-empty set."""
    starts = first[:-1][np.diff(first) > 0]
    turns = mixed(np.arange(1, SKETCH + 1)) | np.uint64(1)
    out = np.empty((len(starts), SKETCH), np.uint16)
    for i, turn in enumerate(turns):
        out[:, i] = np.minimum.reduceat((codes ^ (turn >> np.uint64(7))) * turn >> np.uint64(16), starts) & np.uint64(0xFFFF)
    return out


def _paths(sketches: np.ndarray, trees: int, depth: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Final nodes of each sketch: row numbers and node codes."""
    chance = np.uint64(int((1 << 32) / (similarity * SKETCH)))
    rows, nodes = np.tile(np.arange(len(sketches)), trees), np.repeat(mixed(np.arange(trees) + 1000), len(sketches))
    places = mixed(np.arange(SKETCH) + 5000)
    for _ in range(depth):
        found = []
        for at in range(0, len(rows), 1 << 14):
            row, node = rows[at:at + (1 << 14)], nodes[at:at + (1 << 14)]
            i, place = np.nonzero(mixed(node[:, None] ^ places) >> np.uint64(32) < chance)
            token = sketches[row[i], place].astype(np.uint64)
            found.append((row[i], mixed(node[i] + places[place] * (token + np.uint64(1)))))
        rows, nodes = (np.concatenate(x) if x else np.zeros(0, t) for x, t in zip(zip(*found), (np.int64, np.uint64))) if found else (rows, nodes)
    return rows, nodes


def _roots(count: int, alike: Iterator[tuple[int, np.ndarray]]) -> np.ndarray:
    """The first member of each member's component, given for each member those it is like."""
    root = np.arange(count)
    for i, others in alike:
        met = np.unique(root[np.append(others, i)])
        if len(met) > 1:
            root[np.isin(root, met)] = met[0]
    return root


def _alike_sketches(sketches: np.ndarray, least: float) -> Iterator[tuple[int, np.ndarray]]:
    for i in range(1, len(sketches)):
        yield i, np.flatnonzero((sketches[:i] == sketches[i]).sum(axis=1) >= least * SKETCH)


def _alike_sets(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """By an inverted index: for each code, the sets that have it."""
    sizes = np.array([len(s) for s in sets])
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)[np.argsort(code, kind="stable")]
    first = np.append(0, np.cumsum(np.bincount(code)))
    ends = np.cumsum(sizes)
    for i in range(1, len(sets)):
        own = code[ends[i] - sizes[i]:ends[i]]
        common = np.bincount(np.concatenate([owner[first[c]:first[c + 1]] for c in own]), minlength=len(sets))[:i]
        yield i, np.flatnonzero(100 * common >= percent * (sizes[:i] + sizes[i] - common))


def _links(codes: pa.ChunkedArray, roots: np.ndarray) -> pa.Table:
    codes = codes.to_numpy()
    linked = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table({"a": codes[linked], "b": codes[roots[linked]]})


def _dealt(members: DataFrame, group: str, size: Column | None = None) -> DataFrame:
    """Split large groups into parts, such that any two members meet in a pair of parts.

    Groups are large with over ``TOGETHER`` members, or if their ``size``
    comes to over ``TOGETHER_BYTES``.  Adds ``meeting``.  Groups with one
    member are left out.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("members"), F.sum(F.lit(0) if size is None else size).alias("bytes")).where("members > 1")
    share = F.greatest(F.col("members") / TOGETHER, F.col("bytes") / TOGETHER_BYTES)
    rows = members.join(sizes, group).withColumn("parts", F.when(share <= 1, 1).otherwise(F.ceil(2 * share)).cast("int"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("code"), F.col("parts")).cast("int"))
    other = F.explode(F.when(F.col("parts") == 1, F.array(F.lit(-1))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.withColumn("other", other)
    return rows.withColumn("meeting", F.when(F.col("other") < 0, F.lit("")).otherwise(
        F.concat_ws(" ", F.least("part", "other"), F.greatest("part", "other")))).drop("members", "bytes", "parts", "part", "other")


def _components(docs: DataFrame, text: str, identifier: str, percent: int, length: int, trees: int, depth: int) -> DataFrame:
    """For each row of ``docs``: ``id``, ``same`` (a hash of its text), ``size`` of its set, ``component_id`` and ``kept``.

    Identifiers may be null or shared by different texts, so a text is told by ``place``: its identifier, nulls last, and its hash.
    """
    frame, at = numbered(docs)
    rows = frame.select(F.col(at[identifier]).alias("id"), F.col(at[text]).alias("text"), F.xxhash64(at[text]).alias("same"))
    kind = rows.schema["id"].dataType.simpleString()

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in portions(batches, "text", 1 << 20):
            codes, first = shingle_sets(texts, length)
            size = np.diff(first)
            total = np.append(np.uint64(0), np.cumsum(mixed(codes)))
            sketches = np.zeros((len(texts), SKETCH), np.uint16)
            if len(codes):
                sketches[size > 0] = _sketches(codes, first)
            yield pa.record_batch({"id": batch.column("id"), "same": batch.column("same"), "size": pa.array(size, pa.int64()),
                                   "code": (total[first[1:]] - total[first[:-1]]).view(np.int64),
                                   "sketch": pa.array([s.tobytes() for s in sketches], pa.binary())})

    def branch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint16).reshape(-1, SKETCH)
            found, nodes = _paths(sketches, trees, depth, percent / 100)
            yield pa.record_batch({"code": batch.column("code").to_numpy()[found], "node": nodes.view(np.int64)})

    def compare_sketches(node: pa.Table) -> pa.Table:
        sketches = np.frombuffer(b"".join(node["sketch"].to_pylist()), np.uint16).reshape(-1, SKETCH)
        share = percent / 100
        least = share - SLACK * (share * (1 - share) / SKETCH) ** 0.5
        return _links(node["code"], _roots(len(sketches), _alike_sketches(sketches, least)))

    def full_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in portions(batches, "text", 1 << 20):
            codes, first = shingle_sets(texts, length)
            yield pa.record_batch({"code": batch.column("code"), "group": batch.column("group"),
                                   "shingles": pa.array([codes[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())})

    def compare_sets(group: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
        return _links(group["code"], _roots(len(sets), _alike_sets(sets, percent)))

    sketched = materialize(rows.mapInArrow(sketch, f"id {kind}, same long, size long, code long, sketch binary"))
    place = F.struct(F.col("id").isNull().alias("nameless"), "id", "same")
    sets = sketched.where("size > 0").groupBy("code").agg(F.min(place).alias("place"), F.min("sketch").alias("sketch"))
    sets = materialize(sets)

    nodes = _dealt(sets.select("code", "sketch").mapInArrow(branch, "code long, node long").distinct(), "node")
    likely = nodes.join(sets.select("code", "sketch"), "code").groupBy("node", "meeting").applyInArrow(compare_sketches, "a long, b long")
    groups = connected_components(likely).select(F.col("node").alias("code"), F.col("root").alias("group"))

    wanted = groups.join(sets.select("code", "place"), "code").select("code", "group", F.col("place.id").alias("of"), F.col("place.same").alias("hash"))
    members = rows.join(wanted, F.col("id").eqNullSafe(F.col("of")) & (F.col("same") == F.col("hash"))).select("code", "group", "text")
    members = members.mapInArrow(full_sets, "code long, group long, shingles binary").dropDuplicates(["code"])
    links = _dealt(members, "group", F.octet_length("shingles")).groupBy("group", "meeting").applyInArrow(compare_sets, "a long, b long")
    linked = connected_components(links).withColumnRenamed("node", "code")

    smallest = linked.join(sets.select("code", "place"), "code").groupBy("root").agg(F.min("place").alias("first"))
    linked = linked.join(smallest, "root").select("code", "first")
    named = sets.select("code", "place").join(linked, "code", "left").select("code", F.coalesce("first", "place").alias("first"))
    rows = sketched.select("id", "same", "size", F.when(F.col("size") > 0, F.col("code")).alias("code")).join(named, "code", "left")
    worded = F.col("size") > 0
    return rows.select("id", "same", "size", F.when(worded, F.col("first.id")).otherwise(F.col("id")).alias("component_id"),
                       (~worded | place.eqNullSafe(F.col("first"))).alias("kept"))


def near_copy_components(docs: DataFrame, *, text: str = "text", identifier: str = "doc_id", percent: int = 75,
                         length: int = 5, trees: int = 16, depth: int = 2) -> DataFrame:
    """One row per row of ``docs``: its identifier, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of ``length`` consecutive words
    (letter case of A to Z aside) share at least ``percent`` % of their
    union.  ``component_id`` is the smallest identifier reachable over links,
    and ``kept`` marks the row that has it; of different texts that share it,
    one.  Texts without a word, null ones too, are linked with nothing.
    Repeated rows share their result.  A row with a null identifier is kept
    only if all it is linked with have none.
    """
    rows = _components(docs, text, identifier, percent, length, trees, depth)
    return rows.select(F.col("id").alias(identifier), F.col("size").alias("n_shingles"), "component_id", "kept")


def drop_near_copies(docs: DataFrame, *, text: str = "text", identifier: str = "doc_id", percent: int = 75,
                     length: int = 5, trees: int = 16, depth: int = 2) -> DataFrame:
    """The rows of ``docs`` without those linked, directly or not, to a row with a smaller identifier.

    All columns stay.  Null identifiers come last.  Of linked rows that share
    the smallest identifier, the text decides.  Texts without a word stay.
    """
    gone = _components(docs, text, identifier, percent, length, trees, depth).where("not kept").select("id", "same").distinct()
    frame, at = numbered(docs)
    kept = frame.join(gone, F.col(at[identifier]).eqNullSafe(F.col("id")) & (F.xxhash64(at[text]) == F.col("same")), "left_anti")
    return restored(kept, docs)
