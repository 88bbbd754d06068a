"""Look-up tables larger than a worker's memory: sorted arrays in files that workers map into memory.

The folder must be mounted under the same path on every machine, as the one in
``spark.checkpoint.dir`` is where it is a shared disk.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Stands for this count or a larger one where counts take one byte.
_FULL = 255


def mounted(folder: str) -> str:
    """The folder as a path that workers can open."""
    parts = urlparse(folder)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"{folder} can't be mapped into memory; use a shared folder that is mounted on every machine")
    return parts.path


def write_arrays(folder: str, keys: np.ndarray, values: np.ndarray, exact: bool = True) -> None:
    """Write sorted, distinct keys (int64) and a row of counts for each as one file of ``folder``.

    The keys' range is cut into equal cells with a few keys each.  Without ``exact``, a key
    is stored as the 32 bits after those that tell its cell.  A count takes one byte; rows
    with one over 254 are also kept in full.  A task that runs again writes the same file
    under the same name.
    """
    if not len(keys):
        return
    offsets = keys.view(np.uint64) - keys[:1].view(np.uint64)
    shift = min(max(int(offsets[-1]).bit_length() - max(len(keys).bit_length() - 4, 0), 0), 63)
    cells = offsets >> np.uint64(shift)
    first = np.searchsorted(cells, np.arange(int(cells[-1]) + 2, dtype=np.uint64)).astype(np.int64)
    drop = 0 if exact else max(shift - 32, 0)
    own = (offsets >> np.uint64(drop)).astype(np.uint64 if exact else np.uint32)
    large = np.flatnonzero((values >= _FULL).any(axis=1))
    head = np.array([len(keys), len(large), len(first), shift, drop, exact, keys[0], keys[-1]], np.int64)
    os.makedirs(folder, exist_ok=True)
    name = f"{folder}/{int(keys[0]) + (1 << 63):020d}"
    fresh = f"{name}.{uuid.uuid4().hex}"
    with open(fresh, "wb") as file:
        for array in (head, first, large, values[large], own, np.minimum(values, _FULL).astype(np.uint8)):
            file.write(np.ascontiguousarray(array).data)
    os.replace(fresh, f"{name}.counts")


def with_arrays(table: DataFrame, folder: str, counts: list[str]) -> DataFrame:
    """``table``, which also goes into ``folder`` as arrays, one file per partition, when it is computed.

    Its column ``key`` holds distinct keys (long), and each range of keys lies in one
    partition; the columns ``counts`` go into the arrays with it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            yield batch
            parts += [batch.select(["key", *counts])] if len(batch) else []
        if parts:
            keys = np.concatenate([b.column(0).to_numpy() for b in parts])
            write_arrays(folder, keys, np.concatenate([np.stack([c.to_numpy() for c in b.columns[1:]], axis=1) for b in parts]))

    return table.sortWithinPartitions("key").mapInArrow(run, table.schema)


class _File:
    """One file of ``write_arrays``, mapped into memory."""

    def __init__(self, path: str, width: int) -> None:
        data = np.memmap(path, np.uint8, "r").view(np.ndarray)
        n, n_large, n_first, shift, drop, exact, self.start, self.last = data[:64].view(np.int64).tolist()
        self._kind = np.uint64 if exact else np.uint32
        self._shift, self._drop = np.uint64(shift), np.uint64(drop)
        sizes = [8 * n_first, 8 * n_large, 8 * n_large * width, np.dtype(self._kind).itemsize * n]
        first, large, values, own, small = np.split(data[64:], np.cumsum(sizes))
        self._first, self._large, self._own = first.view(np.int64), large.view(np.int64), own.view(self._kind)
        self._values, self._small = values.view(np.int64).reshape(-1, width), small.reshape(-1, width)

    def __len__(self) -> int:
        return len(self._own)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The row of every key, -1 for unknown ones."""
        inside = keys <= self.last
        offsets = np.where(inside, keys, self.start).view(np.uint64) - np.array([self.start]).view(np.uint64)
        cells = (offsets >> self._shift).astype(np.int64)
        wanted = (offsets >> self._drop).astype(self._kind)
        low, stop = self._first[cells], self._first[cells + 1]
        # Halving steps pass all smaller keys of the cell.
        for bit in reversed(range(int((stop - low).max()).bit_length())):
            ahead = low + (1 << bit)
            low = np.where((ahead <= stop) & (self._own.take(ahead - 1, mode="clip") < wanted), ahead, low)
        found = inside & (low < stop) & (self._own.take(low, mode="clip") == wanted)
        return np.where(found, low, -1)

    def counts(self, at: np.ndarray) -> np.ndarray:
        out = self._small[at].astype(np.int64)
        full = np.flatnonzero((out == _FULL).any(axis=1))
        out[full] = self._values[np.searchsorted(self._large, at[full])]
        return out


class HashArrays:
    """The counts of keys written by ``write_arrays``; only heads of files are read before it is asked for keys."""

    def __init__(self, folder: str, width: int) -> None:
        names = sorted(x for x in os.listdir(folder) if x.endswith(".counts")) if os.path.isdir(folder) else []
        self._width = width
        self._files = [_File(f"{folder}/{x}", width) for x in names]
        self._first = np.array([x.start for x in self._files], np.int64)
        self._before = np.cumsum([0, *map(len, self._files)])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """A row of counts per key, in order; zeros for unknown keys.  ``keys`` are sorted."""
        return self.find_places(keys)[0]

    def find_places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Also the place of every key among all stored ones, -1 for unknown keys."""
        out, places = np.zeros((len(keys), self._width), np.int64), np.full(len(keys), -1)
        cuts = [*np.searchsorted(keys, self._first), len(keys)]
        for file, before, a, b in zip(self._files, self._before, cuts, cuts[1:]):
            if a < b:
                at = file.places(keys[a:b])
                known = np.flatnonzero(at >= 0)
                out[a + known], places[a + known] = file.counts(at[known]), before + at[known]
        return out, places
