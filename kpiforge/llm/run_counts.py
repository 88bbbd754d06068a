"""Counts of token runs in a compact form, for exchanges with one count per different run of a large corpus.

A run is some token numbers (32 bits), last token first; many runs are an array with one
row per place in the run.  Frequent tokens have small numbers, so a packed token costs a
byte or two.  Runs with the same tokens before the last one always go to the same part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.llm import words

#: Runs that are summed at once, besides those already summed.
CHUNK = 1 << 21
#: The upper bits of a key come from the tokens before the last one, and tell the part.
_UPPER = np.uint64(16)
_LOWER = np.uint64(48)
MAX_PARTS = 1 << 13
PACKED = "part int, n int, packed binary"
PACKED_FIELDS = [("part", pa.int32()), ("n", pa.int32()), ("packed", pa.binary())]
Counts = tuple[np.ndarray, np.ndarray]


def hashes(run: Iterable[np.ndarray]) -> np.ndarray:
    """A hash of every run."""
    out = np.uint64(0)
    for tokens in run:
        out = words.mix(out + tokens)
    return out


def run_keys(run: np.ndarray | list[np.ndarray]) -> np.ndarray:
    """The keys of runs; those of runs with the same tokens before the last one lie close together."""
    own = hashes(run)
    if len(run) > 1:
        own = (hashes(run[1:]) >> _LOWER << _LOWER) | (own >> _UPPER)
    return own.view(np.int64)


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts the keys, and where each different key starts in it."""
    order = np.argsort(keys)
    keys = keys[order]
    return order, np.flatnonzero(np.concatenate([np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1]]))


def _summed(held: list[Counts]) -> Counts:
    runs, counts = np.concatenate([x for x, _ in held], axis=1), np.concatenate([c for _, c in held])
    if not len(counts):
        return runs, counts
    order, first = grouped(run_keys(runs))
    return runs[:, order[first]], np.add.reduceat(counts[order], first)


def total(counted: Iterable[Counts], order: int) -> Counts:
    """Every different run once, by key, with the sum of its counts; memory depends on the different runs."""
    held = [(np.empty((order, 0), np.uint32), np.empty(0, np.int64))]
    waiting = 0
    for one in counted:
        held.append(one)
        waiting += len(one[1])
        if waiting > max(CHUNK, len(held[0][1])):
            held, waiting = [_summed(held)], 0
    return _summed(held)


def _planes(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones, and so on: the upper ones are mostly zeros."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _from_planes(data: memoryview, kind: type, n: int) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8, n * size).reshape(size, n).T).view(kind).reshape(n)


def _packed(runs: np.ndarray, counts: np.ndarray, parts: int) -> pa.RecordBatch:
    part = ((run_keys(runs) >> np.int64(_LOWER)) + (1 << 15)) * parts >> np.int64(_UPPER)
    cuts = np.searchsorted(part, np.arange(parts + 1))
    codec, rows = pa.Codec("zstd"), []
    for i in np.flatnonzero(np.diff(cuts)):
        own = slice(cuts[i], cuts[i + 1])
        data = b"".join([*(_planes(x[own]) for x in runs), _planes(counts[own])])
        rows.append({"part": i, "n": cuts[i + 1] - cuts[i], "packed": codec.compress(data, asbytes=True)})
    return pa.RecordBatch.from_pylist(rows, pa.schema(PACKED_FIELDS))


def pack(counted: Iterable[Counts], parts: int) -> Iterator[pa.RecordBatch]:
    """The counts in packed rows; equal runs that come close together are summed before."""
    held, waiting = [], 0
    for one in counted:
        held.append(one)
        waiting += len(one[1])
        if waiting >= CHUNK:
            yield _packed(*_summed(held), parts)
            held, waiting = [], 0
    if held:
        yield _packed(*_summed(held), parts)


def unpack(batches: Iterable[pa.RecordBatch], order: int) -> Iterator[Counts]:
    codec = pa.Codec("zstd")
    for batch in batches:
        for n, packed in zip(batch.column("n").to_pylist(), batch.column("packed")):
            data = memoryview(codec.decompress(packed.as_buffer(), n * (4 * order + 8), asbytes=True))
            runs = np.stack([_from_planes(data[4 * n * i :], np.uint32, n) for i in range(order)])
            yield runs, _from_planes(data[4 * n * order :], np.int64, n)


def by_part(packed: DataFrame, parts: int) -> DataFrame:
    """Each part of the runs in a task of its own."""
    return packed.repartitionById(parts, F.col("part"))
