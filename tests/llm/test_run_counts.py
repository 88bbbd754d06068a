"""Counts of runs stay whole and small in exchanges and in the stored arrays."""

from collections import Counter

import numpy as np

from kpiforge.llm.hash_arrays import HashArrays, write_arrays
from kpiforge.llm.run_counts import pack, run_keys, total, unpack


def test_runs_take_few_bytes(tmp_path):
    rng = np.random.default_rng(1)
    numbers = np.minimum(rng.zipf(1.3, 300_000), 1 << 20).astype(np.uint32)
    runs = np.stack([numbers[2:], numbers[1:-1], numbers[:-2]])
    ones = np.ones(runs.shape[1], np.int64)
    batches = list(pack([(runs[:, ::2], ones[::2]), (runs[:, 1::2], ones[1::2])], 4))
    back, counts = total(unpack(batches, 3), 3)
    assert dict(zip(zip(*back.tolist()), counts.tolist())) == Counter(zip(*runs.tolist()))
    assert sum(b.nbytes for b in batches) < 8 * len(counts)

    keys = run_keys(back)
    write_arrays(str(tmp_path), keys, counts[:, None], exact=False)
    assert sum(f.stat().st_size for f in tmp_path.iterdir()) < 7 * len(counts)
    arrays = HashArrays(str(tmp_path), 1)
    assert (arrays.find(keys)[:, 0] == counts).all()
    assert not arrays.find(np.sort(keys ^ 0x5555_5555_5555)).any()
