"""Trie of the openings that conversations share, with the characters that sharing them saves.

A node is a distinct sequence of first turns.  Every conversation becomes a row of
running 128-bit digests, one per opening; texts are not moved.  A count-min sketch
of all digests then screens them: it never counts too few, so an opening counted
once belongs to one conversation alone, and so does everything after it.  Those
tails become nodes where they are.  Only openings that may be shared are exchanged
and grouped exactly.  A fuller sketch (very many openings) sends more of them
there, and the result stays the same.

Sums over subtrees need no walk through the trie: every node is counted at its
smallest conversation, summed up from the end of that conversation to its start,
and then over the conversations of each node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiforge.llm.words import mix
from kpiforge.session import run_dir

MAX_CELLS = 1 << 25  # cells of a sketch row; a task takes four bytes for each
_SLICE = 1 << 13
_PATHS = "conv_id long, first array<long>, second array<long>, chars array<int>"
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: two digests of each of its openings, and the characters of each turn."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        F.col("turn").alias("turn"),
        F.xxhash64(role, text).alias("x"),
        F.xxhash64(F.lit(1), text, role).alias("y"),
        F.char_length(text).alias("chars"),
    )
    rows = turns.select(F.col("conv_id").cast("long"), turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list("t"))  # leaves out the nulls of conversations without turns
    lists = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(ordered.alias("t")).select("conv_id", "t.x", "t.y", "t.chars")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y, chars = batch.columns[1:]
            ends = np.cumsum([0, *x.value_lengths().to_pylist()])
            begins = np.repeat(ends[:-1], np.diff(ends))
            place = (np.arange(ends[-1]) - begins).astype(np.uint64)
            lists = []
            for salt, column in ((1, x), (2, y)):
                turn = mix(column.flatten().to_numpy().view(np.uint64) ^ mix(place * np.uint64(4) + np.uint64(salt)))
                running = np.concatenate([[np.uint64(0)], np.bitwise_xor.accumulate(turn)])
                digests = (running[1:] ^ running[begins]).view(np.int64)
                lists.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(digests)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists, chars], ["conv_id", "first", "second", "chars"])

    return lists.mapInArrow(run, _PATHS)


def _cells(column: pa.Array, cells: int) -> np.ndarray:
    return column.flatten().to_numpy().view(np.uint64) & np.uint64(cells - 1)


def repeated_cells(paths: DataFrame, cells: int) -> np.ndarray:
    """A count-min sketch of two rows, cut down to what screening asks: which cells were hit more than once."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, more = np.zeros((2, cells), bool), np.zeros((2, cells), bool)
        for batch in batches:
            for row in (0, 1):
                hit, n = np.unique(_cells(batch.column(row), cells), return_counts=True)
                more[row, hit] |= once[row, hit] | (n > 1)
                once[row, hit] = True
        parts = [np.packbits(x).reshape(-1, _SLICE // 8) for x in (once, more)]
        used = np.flatnonzero(parts[0].any(axis=1))
        for some in np.array_split(used, len(used) // 4096 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(some), *[pa.array([r.tobytes() for r in x[some]], pa.binary()) for x in parts]], names)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[int, int]] = {}
        for batch in batches:
            for part, once, more in zip(*(c.to_pylist() for c in batch.columns)):
                once, more = int.from_bytes(once), int.from_bytes(more)
                had, twice = merged.get(part, (0, 0))
                merged[part] = had | once, twice | more | had & once
        more = [twice.to_bytes(_SLICE // 8) for _, twice in merged.values()]
        yield pa.RecordBatch.from_arrays([pa.array(merged, pa.int64()), pa.array(more, pa.binary())], ["part", "more"])

    names = ["part", "once", "more"]
    sketches = paths.select("first", "second").mapInArrow(sketch, "part long, once binary, more binary")
    out = np.zeros((2 * cells // _SLICE, _SLICE // 8), np.uint8)
    for part, more in sketches.repartition("part").mapInArrow(merge, "part long, more binary").collect():  # a bit per cell
        out[part] = np.frombuffer(more, np.uint8)
    return out.reshape(2, -1)


def screened(paths: DataFrame, repeated: np.ndarray) -> DataFrame:
    """``paths`` with ``n_open``: how many openings come before the first that is surely the conversation's own."""
    cells = repeated.shape[1] * 8

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = np.ones(len(batch.column(1).flatten()), bool)
            for row in (0, 1):
                at = _cells(batch.column(row + 1), cells)
                shared &= (repeated[row, at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
            ends = np.cumsum([0, *batch.column(1).value_lengths().to_pylist()])
            alone = np.append(np.flatnonzero(~shared), len(shared))
            first = alone[np.searchsorted(alone, ends[:-1])]
            n_open = np.minimum(first, ends[1:]) - ends[:-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(n_open, pa.int32())], [*batch.schema.names, "n_open"])

    return paths.mapInArrow(run, T.StructType([*paths.schema, T.StructField("n_open", T.IntegerType())]))


def _ends(rows: DataFrame) -> DataFrame:
    """A digest of the ascending ``conv_id`` of every (first, second), read in order and never held together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            first, second, ids = (c.to_numpy() for c in batch.columns)
            if not len(ids):
                continue
            cut = np.flatnonzero((first[1:] != first[:-1]) | (second[1:] != second[:-1])) + 1
            done = []
            for a, b in zip([0, *cut], [*cut, len(ids)]):
                text = ",".join(map(str, ids[a:b].tolist())).encode()
                if key == (first[a], second[a]):
                    digest.update(b"," + text)
                else:
                    if key:
                        done.append((*key, digest.hexdigest()))
                    key, digest = (first[a], second[a]), hashlib.sha256(text)
            if done:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*done))], names)
        if key:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*key, digest.hexdigest())], names)

    names = ["first", "second", "ends_sha256"]
    ordered = rows.repartition("first", "second").sortWithinPartitions("first", "second", "conv_id")
    return ordered.mapInArrow(run, "first long, second long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, max_cells: int = MAX_CELLS) -> DataFrame:
    """The nodes of the trie of all conversations, from the root (no turns) on.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by ``turn``, null
    first; repeated turn numbers have a fixed order of their own.  A null role or text
    is empty; rows without conv_id are left out.  ``conversations`` (conv_id) may name
    further ones without turns.  No conversations give no nodes.

    Per node: ``conv_id`` (the smallest of its conversations), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes from
    here on), ``saved_tokens`` (over the nodes from here on: conversations beyond the
    first, times the characters of the last turn) and ``ends_sha256`` (of the
    ascending, comma-joined conv_id of conversations that end here).
    """
    spark = turns.sparkSession
    path = run_dir(spark, "prefix_trie")
    openings(turns, conversations).write.parquet(f"{path}/paths")
    paths = spark.read.schema(_PATHS).parquet(f"{path}/paths")
    n_convs, smallest, n_turns = paths.agg(F.count("*"), F.min("conv_id"), F.coalesce(F.sum(F.size("chars")), F.lit(0))).first()
    cells = min(max_cells, max(_SLICE, 1 << (8 * n_turns).bit_length()))
    screened(paths, repeated_cells(paths, cells)).write.parquet(f"{path}/screened")
    known = spark.read.schema(f"{_PATHS}, n_open int").parquet(f"{path}/screened").withColumn("size", F.size("chars"))

    # Openings that may be shared, and of every tail the first node, which has its parent there.
    zipped = F.slice(F.arrays_zip("first", "second", "chars"), 1, F.col("n_open") + 1)
    rows = known.select("conv_id", "n_open", "size", F.posexplode(zipped).alias("at", "t")).select(
        "conv_id",
        (F.col("at") + 1).alias("depth"),
        "t.*",
        (F.col("at") >= F.col("n_open")).alias("alone"),
        (F.col("at") + 1 < F.col("size")).alias("goes_on"),
    )
    key = ["first", "second"]
    groups = rows.where("NOT alone").groupBy(*key).agg(
        F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), F.max("goes_on").alias("inner")
    )
    own = {"node": F.col("conv_id"), "n_convs": F.lit(1).cast("long"), "inner": F.lit(False)}  # a tail has one leaf
    shared = rows.where("NOT alone").join(groups, key)
    tops = rows.where("alone").withColumns(own)
    # The root has every conversation; its counts are known, so it needs no exchange.
    root = known.select(
        "conv_id", F.lit(0).alias("depth"), *[F.lit(0).cast("long").alias(c) for c in key], F.lit(0).alias("chars"),
        F.lit(False).alias("alone"), (F.col("size") > 0).alias("goes_on"),
        F.lit(smallest).cast("long").alias("node"), F.lit(n_convs).cast("long").alias("n_convs"), F.lit(n_turns > 0).alias("inner"),
    )
    members = shared.unionByName(tops).unionByName(root)

    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    counted = F.col("node") == F.col("conv_id")
    summed = members.select(
        *key, "conv_id", "depth", "alone", "goes_on", "n_convs",
        F.lead("node").over(upwards).alias("parent"),
        F.lag(counted.cast("long"), 1, 0).over(upwards).alias("child"),
        F.sum((counted & ~F.col("inner")).cast("long")).over(upwards).alias("leaves"),
        F.sum(F.when(counted, (F.col("n_convs") - 1) * F.col("chars")).otherwise(0)).over(upwards).alias("saved"),
    )
    nodes = summed.groupBy(*key, "depth").agg(
        F.min("conv_id").alias("conv_id"),
        F.min("parent").alias("parent_conv_id"),
        F.max("n_convs").alias("n_convs"),
        F.sum(F.when(F.col("alone"), F.col("goes_on").cast("long")).otherwise(F.col("child"))).alias("n_children"),
        F.sum("leaves").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"),
        F.max(F.when(F.col("alone") & ~F.col("goes_on"), F.col("conv_id"))).alias("ends_alone"),
    )
    last = [F.coalesce(F.try_element_at(F.col(c), F.lit(-1)), F.lit(0)).alias(c) for c in key]
    ends = _ends(known.where("n_open = size").select(*last, "conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    alone = F.sha2(F.col("ends_alone").cast("string"), 256)
    grouped = nodes.join(ends, key, "left").withColumn("ends_sha256", F.coalesce("ends_sha256", alone, F.lit(_NO_ENDS)))

    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    goes_on = F.col("depth") < F.col("size")
    tails = known.where("size > n_open + 1").select("conv_id", "size", F.explode(F.sequence(F.col("n_open") + 2, "size")).alias("depth"))
    tails = tails.select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), one.alias("n_convs"), goes_on.cast("long").alias("n_children"),
        one.alias("n_leaves"), none.alias("saved_tokens"),
        F.when(goes_on, F.lit(_NO_ENDS)).otherwise(F.sha2(F.col("conv_id").cast("string"), 256)).alias("ends_sha256"),
    )
    return grouped.select(columns).unionByName(tails).withColumn("depth", F.col("depth").cast("long"))
