"""Hard negatives for contrastive training: rows of another label that score close below an anchor's positives.

Anchors are scored along a spanning tree of short edges that starts at the origin.
A row's score at an anchor differs from the score at the parent anchor by at most
the length of the edge times the length of the row.  So the parent's score, or
the bounds it was left with, bound the score of every row, and only rows whose
bounds overlap the range still wanted are scored again.  Two walks are needed: the
first finds the best positives, which set the ranges in which the second looks.

Anchors are a given share of the rows.  They are cut into blocks of similar ones,
and every block meets all rows, in parts, so no task holds more than one block and
a batch of rows.  Only the best few rows of each part leave a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiforge.operators.ordering import rows_before

SCALE = 256
LARGEST = 1 << 22  # of a scaled component; keeps sums of products exact
BLOCK = 4096
PART_ROWS = 1 << 20


def spanning_tree(points: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """A minimum spanning tree from the origin over ``points``: the order of a walk, parents (-1: origin) and edge lengths.

    Parents come before their children, and the child with the most points below it comes last.
    """
    squares = (points * points).sum(axis=1)
    near, parent, inside, added = squares.copy(), np.full(len(points), -1), np.zeros(len(points), bool), []
    for _ in range(len(points)):
        i = int(np.argmin(np.where(inside, np.inf, near)))
        inside[i] = True
        added.append(i)
        away = np.maximum(squares + squares[i] - 2 * (points @ points[i]), 0)
        closer = ~inside & (away < near)
        near[closer], parent[closer] = away[closer], i
    below = np.ones(len(points), np.int64)
    for i in reversed(added):
        if parent[i] >= 0:
            below[parent[i]] += below[i]
    children: dict[int, list[int]] = {}
    for i in sorted(added, key=lambda i: below[i]):
        children.setdefault(int(parent[i]), []).append(i)
    order, todo = [], children.get(-1, [])[::-1]
    while todo:
        order.append(i := todo.pop())
        todo += children.get(i, [])[::-1]
    return order, parent, np.sqrt(near)


class Best:
    """The first rows by descending score, then ascending id, of those within a range of scores."""

    def __init__(self, size: int, low: float = -np.inf, high: float = np.inf) -> None:
        self.size, self.low, self.high = size, low, high
        self.scores, self.ids = np.empty(0), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fit = (scores >= self.low) & (scores <= self.high)
        if not fit.any():
            return
        scores, ids = np.append(self.scores, scores[fit]), np.append(self.ids, ids[fit])
        order = np.lexsort((ids, -scores))[: self.size]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.size:
            self.low = self.scores[-1]


class Walk:
    """The anchors of one block, and what has been found for each."""

    def __init__(self, numbers, ids, labels, vectors, wanted: list[list[Best]], same_label: bool) -> None:
        self.numbers, self.ids, self.labels, self.vectors = numbers, ids, labels, vectors
        self.wanted, self.same_label = wanted, same_label
        self.order, self.parent, self.edge = spanning_tree(vectors)
        self.last_child = {int(self.parent[i]): i for i in self.order}
        self.scored = 0

    def score(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        lengths = np.sqrt((vectors * vectors).sum(axis=1)) * (1 + 1e-9)
        nothing = np.zeros(len(ids))
        live = {-1: (nothing, nothing)}
        for i in self.order:
            parent = int(self.parent[i])
            middle, reach = live.pop(parent) if self.last_child[parent] == i else live[parent]
            reach = reach + self.edge[i] * lengths
            best = [b for b in self.wanted[i] if b.low <= b.high]
            if best:
                able = (labels == self.labels[i]) if self.same_label else (labels != self.labels[i])
                able &= ids != self.ids[i]
                able &= (middle + reach >= min(b.low for b in best) - 0.5) & (middle - reach <= max(b.high for b in best) + 0.5)
                at = np.flatnonzero(able)
                if len(at):
                    exact = vectors[at] @ self.vectors[i]
                    middle = middle.copy()
                    middle[at], reach[at] = exact, 0
                    self.scored += len(at)
                    for b in best:
                        b.add(exact, ids[at])
            if i in self.last_child:
                live[i] = middle, reach

    def found(self) -> pa.RecordBatch:
        rows = [(n, slot, b) for n, all_best in zip(self.numbers, self.wanted) for slot, b in enumerate(all_best) if len(b.ids)]
        sizes = [len(b.ids) for *_, b in rows]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat([n for n, *_ in rows], sizes).astype(np.int64)),
                pa.array(np.repeat([slot for _, slot, _ in rows], sizes).astype(np.int32)),
                pa.array(np.concatenate([np.empty(0, np.int64), *[b.ids for *_, b in rows]])),
                pa.array(np.concatenate([np.empty(0), *[b.scores for *_, b in rows]]).astype(np.int64)),
            ],
            ["number", "slot", "id", "score"],
        )


def scaled(rows: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int = SCALE) -> DataFrame:
    """``id``, ``label`` and ``vector`` (32-bit numbers, floor(scale * x)) of the rows that can take part."""
    width = rows.agg(F.max(F.size(vector_col))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(2)
            lengths = np.array(values.value_lengths())
            out = np.zeros((len(batch), max(width, 1)))
            with np.errstate(invalid="ignore", over="ignore"):
                flat = np.floor(values.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
                out[np.arange(out.shape[1]) < lengths[:, None]] = flat
                able = np.flatnonzero((np.abs(out) <= LARGEST).all(axis=1))
            vectors = pa.array([x.tobytes() for x in out[able].astype("<i4")], pa.binary())
            yield pa.RecordBatch.from_arrays([*[c.take(pa.array(able)) for c in batch.columns[:2]], vectors], ["id", "label", "vector"])

    known = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>"))
    schema = T.StructType([*known.schema.fields[:2], T.StructField("vector", T.BinaryType())])
    return known.dropna().mapInArrow(run, schema)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), "<i4").reshape(len(vectors), -1).astype(np.float64)


def _best(
    anchors: DataFrame, rows: DataFrame, blocks: int, parts: int, wanted: Callable[[list[int] | None], list[Best]], same_label: bool
) -> DataFrame:
    """``number`` of the anchor, ``slot`` among its wanted lists, ``id`` and ``score``: the best rows of every part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A block's anchors come first, then the rows of one part.
        group, waiting, walk = None, [], None
        for batch in batches:
            key = np.array([batch.column("block"), batch.column("part")])
            anchor = np.array(batch.column("number").is_valid())
            cuts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0) | (anchor[1:] != anchor[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(batch)]):
                if a == b:
                    continue
                some = batch.slice(a, b - a)
                if group != tuple(key[:, a]):
                    if walk:
                        yield walk.found()
                    group, waiting, walk = tuple(key[:, a]), [], None
                if anchor[a]:
                    waiting.append(some)
                    continue
                if walk is None:
                    own = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
                    lists = [wanted(x) for x in own.column("positives").to_pylist()]
                    walk = Walk(own.column("number").to_pylist(), *_columns(own), lists, same_label)
                walk.score(*_columns(some))
        if walk:
            yield walk.found()

    def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        labels = batch.column("label").to_numpy(zero_copy_only=False)
        return batch.column("id").to_numpy(), labels, _matrix(batch.column("vector"))

    all_parts, all_blocks = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    met = anchors.withColumn("part", all_parts).unionByName(
        rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).withColumn("block", all_blocks), allowMissingColumns=True
    )
    dealt = met.repartition(blocks * parts, "block", "part").sortWithinPartitions("block", "part", F.col("number").asc_nulls_last())
    return dealt.mapInArrow(run, "number long, slot int, id long, score long")


def _first(found: DataFrame, n: int) -> DataFrame:
    """The first ``n`` of every anchor and slot, with their ``rank`` from 1."""
    order = Window.partitionBy("number", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(
    rows: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best rows of other labels within a range of scores.

    ``anchor`` is a condition on ``id`` and ``label``.  A score is the inner product of
    the scaled whole-number vectors.  Positives are the anchor's best other rows of its
    label; negatives score between ``low`` and ``high`` percent of the positive.  Ties go
    to the smaller id.  Columns: anchor_id, positive_id, rank (int, from 1), negative_id,
    positive_score, negative_score (long); nothing where no row is in range.

    Rows with a null id, label, vector or component, a component that isn't finite, or one
    beyond 2**22 after scaling take no part.  Shorter vectors count as filled up with
    zeros.  Every row counts, also under a repeated id, but none that shares the
    anchor's id; other columns are left out.
    """
    spark = rows.sparkSession
    able = scaled(rows, id_col, label_col, vector_col)
    numbered = rows_before(able.where(anchor), ["label", "id"], "number").withColumn("block", (F.col("number") / BLOCK).cast("int"))
    n_anchors, n_rows = numbered.count(), able.count()
    blocks = max(1, -(-n_anchors // BLOCK))
    parts = max(-(-n_rows // PART_ROWS), -(-2 * spark.sparkContext.defaultParallelism // blocks))

    anchors = numbered.withColumn("positives", F.lit(None).cast("array<long>"))
    near = _first(_best(anchors, able, blocks, parts, lambda _: [Best(positives)], True), positives).drop("slot")
    scores = F.sort_array(F.collect_list(F.struct("rank", "id", "score")))  # at most ``positives`` of them
    known = numbered.join(near.groupBy("number").agg(scores.alias("near")), "number").withColumn("positives", F.col("near.score"))
    stored = known.checkpoint()

    def ranges(scores: list[int]) -> list[Best]:
        return [Best(negatives, -(-low * s // 100), high * s // 100) for s in scores]

    anchors = stored.select("number", "block", "id", "label", "vector", "positives")
    found = _first(_best(anchors, able, blocks, parts, ranges, False), negatives)
    positive = F.get("near", F.col("slot"))
    return found.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).join(
        stored.select("number", F.col("id").alias("anchor_id"), "near"), "number"
    ).select(
        "anchor_id", positive["id"].alias("positive_id"), F.col("rank").cast("int"), "negative_id",
        positive["score"].alias("positive_score"), "negative_score",
    )
