"""Run a pandas function per key with an explicit spread over tasks.

``groupBy().applyInPandas`` lets adaptive execution merge small shuffles into a
few tasks, which suits byte-heavy work but starves CPU-heavy fits of small
inputs.  Here keys are hashed straight into a fixed number of tasks, which
adaptive execution keeps, and each task streams its sorted rows one key at a
time, so memory holds a single group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame


def spread_apply(
    df: DataFrame,
    key: str,
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    slots: int | None = None,
) -> DataFrame:
    """Apply ``func`` to every key's rows (one pandas frame per key) across ``slots`` tasks."""
    n = slots or df.sparkSession.sparkContext.defaultParallelism
    spread = df.repartition(n, key).sortWithinPartitions(key)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: pd.DataFrame | None = None
        for batch in batches:
            if batch.empty:
                continue
            if pending is not None:
                batch = pd.concat([pending, batch], ignore_index=True)
            last = batch[key].iloc[-1]
            done = batch[batch[key] != last]
            pending = batch[batch[key] == last]
            for _, group in done.groupby(key, sort=False):
                yield func(group.reset_index(drop=True))
        if pending is not None and not pending.empty:
            yield func(pending.reset_index(drop=True))

    return spread.mapInPandas(run, schema)
