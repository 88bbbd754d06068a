"""Words of many texts at once: positions and 64-bit hashes from the texts' UTF-8 bytes.

Words are runs of bytes other than the six ASCII white-space characters.  Work
goes in slices of about a megabyte, so memory does not depend on the batch size
(one longer text is a slice of its own).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = 0x9E3779B97F4A7C17  # odd, and 3 mod 4, so powers differ in their low bits
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _VALUES.copy()
_LOWER_VALUES[65:91] = _VALUES[97:123]
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2 ** 64, at least n of them."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        _powers[base] = have
    return have


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


@dataclass
class Texts:
    """A slice of consecutive texts and its words.

    ``data`` are the bytes of all texts, text i being ``data[bounds[i]:bounds[i + 1]]``.
    Word j is ``data[start[j]:end[j]]``; text i has the words ``first[i]`` to ``first[i + 1]``.
    """

    row: int
    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A hash per word; with ``lower``, A-Z count as a-z."""
        return span_hashes(self.data, self.start, self.end, lower)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.first))


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every run ``values[start:end]``; equal runs give equal hashes."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values))[: len(values)], out=sums[1:])
    return mix((sums[end] - sums[start]) * _power(_INVERSE, len(values) + 1)[start])


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of every ``data[start:end]``; equal bytes give equal hashes in every process."""
    return range_hashes((_LOWER_VALUES if lower else _VALUES)[data], start, end)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive values, in order; empty if there are fewer."""
    n = len(values) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + values[k : k + n]
    return mix(out)


def counts_between(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set in each ``flags[bounds[i]:bounds[i + 1]]``."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[bounds])


def slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a column of texts (null: empty) into slices with their words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(bounds, bounds[row] + slice_bytes, "right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield _slice(row, data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row])
        row = stop


def _slice(row: int, data: np.ndarray, bounds: np.ndarray) -> Texts:
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = ~_SPACE[data]
    begins = word[1:] & ~word[:-1]
    ends = word[:-1] & ~word[1:]
    inner = bounds[1:-1]
    begins[inner] |= word[inner + 1]
    ends[inner] |= word[inner]
    start = np.flatnonzero(begins)
    return Texts(row, data, bounds, start, np.flatnonzero(ends), np.searchsorted(start, bounds))
