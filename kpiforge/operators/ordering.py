"""Positions under a global order without funnelling rows through one task.

A window with no partition key moves every row to a single task.  Instead the
rows are range-partitioned on the order, each range is numbered locally, and a
tiny table of per-range totals (one row per shuffle partition) supplies the
offsets.  The ranged rows are checkpointed first so that every consumer sees
the same partition numbers, even after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.session import checkpoint, shuffle_partitions

PART = "_range_part"


def _sort_key(c: Column | str) -> Column:
    return F.col(c).asc_nulls_last() if isinstance(c, str) else c


def running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    weights: dict[str, Column],
    partitions: int | None = None,
) -> DataFrame:
    """Add one column per entry of ``weights``: the sum of that weight over all rows strictly earlier in ``order``.

    Ties in ``order`` are numbered in an arbitrary but fixed way.  Sort keys may
    carry their own direction and null placement (``F.col(c).desc_nulls_last()``).
    """
    spark = df.sparkSession
    keys = [_sort_key(c) for c in order]
    n = partitions or shuffle_partitions(spark)
    weighted = df.repartitionByRange(n, *keys).withColumns({f"_w_{name}": w for name, w in weights.items()})
    ranged = checkpoint(weighted.withColumn(PART, F.spark_partition_id()))
    earlier = Window.partitionBy(PART).orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(PART).agg(*[F.sum(f"_w_{name}").alias(f"_t_{name}") for name in weights])
    # One row per shuffle partition, so a single ordered window here is bounded by the partition count.
    before_part = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        PART,
        *[F.coalesce(F.sum(f"_t_{name}").over(before_part), F.lit(0)).alias(f"_o_{name}") for name in weights],
    )
    local = ranged.withColumns(
        {f"_l_{name}": F.coalesce(F.sum(f"_w_{name}").over(earlier), F.lit(0)) for name in weights}
    )
    out = local.join(F.broadcast(offsets), PART).withColumns(
        {name: (F.col(f"_o_{name}") + F.col(f"_l_{name}")).cast("long") for name in weights}
    )
    helper = [PART] + [f"_{k}_{name}" for name in weights for k in ("w", "l", "o")]
    return out.drop(*helper)


def rows_before(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "before",
    weight: str | None = None,
    partitions: int | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``name``: the number of rows (or summed ``weight``) strictly earlier in ``order``.

    Where rows are numbered, ``prepare`` adds costly columns after they are
    range-partitioned, so these are computed once, in parallel, and not for the
    sample that picks the range bounds.
    """
    if weight is not None:
        return running_totals(df, order, {name: F.col(weight)}, partitions)
    return _row_numbers(df, order, name, partitions, prepare)


# monotonically_increasing_id puts the partition index above bit 33 and the row's place below it.
_ROW_BITS = 33


def _row_numbers(
    df: DataFrame, order: Sequence[Column | str], name: str, partitions: int | None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Rows before each row, counted without a second shuffle.

    Each range is sorted in place, so a row's place inside its partition comes
    from ``monotonically_increasing_id`` taken right after the sort; the
    checkpoint fixes both numbers before anything reads them.
    """
    spark = df.sparkSession
    keys = [_sort_key(c) for c in order]
    n = partitions or shuffle_partitions(spark)
    ranged = df.repartitionByRange(n, *keys)
    if prepare is not None:
        ranged = prepare(ranged)
    ranged = (
        ranged.sortWithinPartitions(*keys)
        .withColumn(PART, F.spark_partition_id())
        .withColumn("_row_id", F.monotonically_increasing_id())
    )
    ranged = checkpoint(ranged)
    local = F.col("_row_id") - F.shiftleft(F.col(PART).cast("long"), _ROW_BITS)
    totals = ranged.groupBy(PART).agg(F.count(F.lit(1)).alias("_part_total"))
    # One row per shuffle partition, so a single ordered window here is bounded by the partition count.
    offsets = totals.select(
        PART,
        F.coalesce(
            F.sum("_part_total").over(Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), PART)
        .withColumn(name, (F.col("_offset") + local).cast("long"))
        .drop(PART, "_row_id", "_offset")
    )


def global_rank(df: DataFrame, order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """1-based row number of every row under ``order``."""
    return rows_before(df, order, name="_before").withColumn(
        name, F.col("_before") + F.lit(1)
    ).drop("_before")


def positions_within(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column | str], name: str = "pos"
) -> DataFrame:
    """0-based row number within each group under ``order``.

    A group may hold most of the rows: the global numbering spreads it over many
    range partitions, and each group's first position comes from a grouped minimum.
    """
    numbered = rows_before(df, [*groups, *order], name="_before")
    starts = numbered.groupBy(*groups).agg(F.min("_before").alias("_start"))
    return (
        numbered.join(starts, [*groups])
        .withColumn(name, F.col("_before") - F.col("_start"))
        .drop("_before", "_start")
    )
