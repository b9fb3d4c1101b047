"""Which codes occur often in all, out of the counts that many tasks make.

Codes have 36 bits and are dealt into pieces by their first bits.  A task sends
one compressed block for each piece: the steps between its sorted codes, and
their counts.  That takes about a quarter of the data that a row for each code
would.  What is frequent becomes a bitmap of fixed size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

CODE_BITS = 36
#: Bits of the map of frequent codes: 16 MB, at any number of codes.
MAP_BITS = 27
PIECE_BITS = 12
#: Bits of a count, which needs to go no further than what counts as frequent.
COUNT_BITS = 64 - CODE_BITS
#: Codes that are gathered before they are summed.
GATHERED = 1 << 22

_INSIDE = CODE_BITS - PIECE_BITS


def _joint(codes: np.ndarray, counts: np.ndarray, most: int) -> np.ndarray:
    """Code and count in one number, which sorts by code; counts go up to ``most``."""
    return codes.astype(np.uint64) << np.uint64(COUNT_BITS) | np.minimum(counts, most).astype(np.uint64)


def _summed(joint: list[np.ndarray], most: int) -> np.ndarray:
    """Each code once, in order, with the sum of its counts."""
    both = np.concatenate(joint)
    both.sort()
    code = both >> np.uint64(COUNT_BITS)
    first = np.flatnonzero(np.append(True, code[1:] != code[:-1])[:len(code)])
    both &= np.uint64((1 << COUNT_BITS) - 1)
    return _joint(code[first], np.add.reduceat(both, first), most) if len(first) else both


def _parts(joint: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return joint >> np.uint64(COUNT_BITS), joint & np.uint64((1 << COUNT_BITS) - 1)


def _packed(codes: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted codes of one piece with their counts, equal bytes of all numbers together."""
    steps = np.diff(codes.astype("<u4"), prepend=np.uint32(0))
    numbers = np.stack([steps, counts.astype("<u4")])
    return pa.compress(numbers.view(np.uint8).reshape(2, -1, 4).transpose(0, 2, 1).tobytes(), codec="zstd", asbytes=True)


def _unpacked(block: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(pa.decompress(block, 8 * size, codec="zstd"), np.uint8).reshape(2, 4, size)
    steps, counts = np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u4")[..., 0]
    return np.cumsum(steps, dtype=np.uint32), counts


def _blocks(codes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row for each piece that has codes."""
    piece = (codes >> np.uint64(_INSIDE)).astype(np.int32)
    edges = np.flatnonzero(np.append(True, piece[1:] != piece[:-1])[:len(piece)])
    inside = codes & np.uint64((1 << _INSIDE) - 1)
    blocks = [_packed(inside[a:b], counts[a:b]) for a, b in zip(edges, np.append(edges[1:], len(codes)))]
    return pa.record_batch({"piece": piece[edges], "size": np.diff(np.append(edges, len(codes))).astype(np.int32),
                            "block": pa.array(blocks, pa.binary())})


def frequent_codes(rows: DataFrame, count: Callable[[Iterable[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]],
                   least: int) -> Broadcast:
    """A map, for every task, of the codes that ``count`` finds ``least`` times or more in all ``rows``.

    ``count`` takes the batches of a task and gives arrays of codes with their
    counts; a code may come repeatedly.  Some rare codes pass for frequent,
    but never the reverse.
    """
    if least >> COUNT_BITS:
        raise ValueError(f"least must be below {1 << COUNT_BITS}")

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joint, size = [np.zeros(0, np.uint64)], 0
        for codes, counts in count(batches):
            joint.append(_joint(codes, counts, least))
            size += len(codes)
            if size >= GATHERED:
                joint = [_summed(joint, least)]
                if 2 * len(joint[0]) >= GATHERED:
                    yield _blocks(*_parts(joint[0]))
                    joint = [joint[0][:0]]
                size = len(joint[0])
        yield _blocks(*_parts(_summed(joint, least)))

    def piece_map(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joint, size, limit = [], 0, GATHERED
        for batch in batches:
            for length, block in zip(batch.column("size").to_pylist(), batch.column("block").to_pylist()):
                joint.append(_joint(*_unpacked(block, length), least))
                size += length
                if size >= limit:
                    joint = [_summed(joint, least)]
                    size = len(joint[0])
                    limit = max(GATHERED, 2 * size)
        code, often = _parts(_summed(joint, least))
        bits = np.zeros(1 << MAP_BITS - PIECE_BITS, bool)
        bits[code[often >= least] >> np.uint64(CODE_BITS - MAP_BITS)] = True
        yield pa.record_batch({"piece": pa.array([key[0].as_py()], pa.int32()), "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    pieces = rows.mapInArrow(blocks, "piece int, size int, block binary").groupBy("piece").applyInArrow(piece_map, "piece int, bits binary")
    frequent = np.zeros((1 << PIECE_BITS, 1 << MAP_BITS - PIECE_BITS - 3), np.uint8)
    for row in pieces.collect():
        frequent[row["piece"]] = np.frombuffer(row["bits"], np.uint8)
    return rows.sparkSession.sparkContext.broadcast(frequent.ravel())


def in_map(frequent: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Which of ``codes`` are frequent."""
    place = codes >> np.uint64(CODE_BITS - MAP_BITS)
    return frequent[place >> np.uint64(3)] << (place & np.uint64(7)).astype(np.uint8) & 128 > 0
