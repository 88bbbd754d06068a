"""Packing of documents into training sequences of a fixed number of tokens.

Where a document goes depends only on its length, and there are no more lengths
than tokens in a sequence.  So the packing is worked out on the number of
documents of every length: a sequence is filled greedily, longest document
first; then its smallest document gives way to two unpacked ones that leave a
smaller gap, as long as there are such.  The same filling is repeated while
documents of its lengths last.  That plan has a few rows per length, however
many documents there are.  Documents are numbered among those of their length and
look up their place in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiforge.llm import word_bpe
from kpiforge.session import run_dir

CONTEXT = 2048
END_ID = 0
_NUMBER_BITS = 48  # of a document among those of its length, below the length


def _largest(available: np.ndarray) -> np.ndarray:
    """For every n, the largest available length up to n, or 0."""
    return np.maximum.accumulate(np.where(available > 0, np.arange(len(available)), 0))


def _filling(left: np.ndarray, context: int) -> dict[int, int]:
    """Lengths of one sequence, longest first, and how many documents of each it takes."""
    fits, taken, gap = _largest(left), {}, context
    length = int(fits[gap])
    while length:
        taken[length] = min(int(left[length]), gap // length)
        gap -= length * taken[length]
        length = int(fits[min(gap, length - 1)])
    while gap:
        smallest = min(taken)
        room = gap + smallest
        free = left.copy()
        free[list(taken)] -= list(taken.values())
        fits = _largest(free)
        first = np.flatnonzero(free[:room])
        second = fits[np.minimum(first, room - first)]
        second = np.where((second == first) & (free[first] < 2), fits[np.maximum(first - 1, 0)], second)
        both = np.where(second > 0, first + second, 0)
        if not len(both) or both.max() <= smallest:
            break
        best = len(both) - 1 - int(np.argmax(both[::-1]))
        taken[smallest] -= 1
        if not taken[smallest]:
            del taken[smallest]
        for length in (int(first[best]), int(second[best])):
            taken[length] = taken.get(length, 0) + 1
        gap = room - int(both[best])
    return taken


def plan(counts: np.ndarray, context: int = CONTEXT) -> np.ndarray:
    """Where documents go, given how many there are of every length from 0 to ``context``.

    A row (length, number, uses, sequence, offset) says: from that number on,
    documents of that length go ``uses`` at a time into consecutive sequences,
    side by side from ``offset``.
    """
    left, given, rows, sequence = counts.astype(np.int64), np.zeros(len(counts), np.int64), [], 0
    left[0] = 0
    while left.any():
        taken, offset = _filling(left, context), 0
        copies = min(int(left[length]) // uses for length, uses in taken.items())
        for length, uses in taken.items():
            rows.append((length, given[length], uses, sequence, offset))
            offset += length * uses
            given[length] += uses * copies
            left[length] -= uses * copies
        sequence += copies
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def place(pieces: DataFrame, length_col: str = "length", context: int = CONTEXT) -> DataFrame:
    """``pieces`` with the sequence and the offset at which each of them goes: ``sequence_id`` and ``offset`` (long).

    Lengths lie between 1 and ``context``; others, null included, are an error.
    Sequences have no gap between pieces.  Every row counts, repeated ones too.
    An existing column named like a new one is replaced.  The rows are written to
    the checkpoint folder once, since their numbers must not change later.
    """
    pieces = pieces.drop("sequence_id", "offset")

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, part = np.zeros(context + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            lengths = batch.column(at).cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False)
            if len(lengths) and not (lengths.min() >= 1 and lengths.max() <= context):
                raise ValueError(f"a piece must have 1 to {context} tokens")
            order = np.argsort(lengths, kind="stable")
            ranked = lengths[order]
            nth = np.empty(len(lengths), np.int64)
            nth[order] = np.arange(len(ranked)) - np.searchsorted(ranked, ranked) + seen[ranked]
            seen += np.bincount(lengths, minlength=context + 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(lengths), part, np.int64)), pa.array(nth)], schema.names
            )

    at = pieces.columns.index(length_col)
    schema = T.StructType([*pieces.schema, T.StructField("_part", T.LongType()), T.StructField("_nth", T.LongType())])
    path = run_dir(pieces.sparkSession, "packing")
    pieces.mapInArrow(numbered, schema).write.parquet(path)
    stored = pieces.sparkSession.read.schema(schema).parquet(path)

    # One row per task and length, so a window over a length sees one row per task.
    earlier = Window.partitionBy(length_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    tasks = stored.groupBy("_part", length_col).agg(F.count("*").alias("_n"))
    counts = np.zeros(context + 1, np.int64)
    for length, n in tasks.groupBy(length_col).agg(F.sum("_n")).collect():  # at most one row per length
        counts[length] = n
    rows = plan(counts, context)
    starts = rows[:, 0] << _NUMBER_BITS | rows[:, 1]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(at).cast(pa.int64()).to_numpy()
            number = batch.column(batch.num_columns - 1).to_numpy()
            _, first, uses, sequence, offset = rows[np.searchsorted(starts, lengths << _NUMBER_BITS | number, "right") - 1].T
            copy, slot = np.divmod(number - first, uses)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence + copy), pa.array(offset + slot * lengths)], out.names
            )

    out = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    before = tasks.select("_part", length_col, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    known = stored.join(before, ["_part", length_col])
    return known.select(*[known[f"`{c}`"] for c in pieces.columns], (F.col("_before") + F.col("_nth")).alias("_number")).mapInArrow(placed, out)


def encoded_pieces(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    context: int = CONTEXT,
    end_id: int = END_ID,
    with_ids: bool = True,
) -> DataFrame:
    """The token ids of every whole text (null: empty) with ``end_id`` after them, cut only where longer than ``context``.

    Columns: ``id_col``, ``piece`` (int, from 0), ``start`` (the document's ids before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers) and, unless
    ``with_ids`` is false, ``ids`` (array<int>).  Every row is a document, repeated ids
    included; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, end = word_bpe.encoder(tokenizer), np.array([end_id], "<i4").tobytes()
        for batch in batches:
            row = 0
            for texts in word_bpe.text_slices(batch.column(1)):
                owner, piece, start, cut = [], [], [], []
                for i, ids in enumerate(coder.encode_all(texts), row):
                    ids += end
                    for k, at in enumerate(range(0, len(ids), 4 * context)):
                        owner.append(i)
                        piece.append(k)
                        start.append(at // 4)
                        cut.append(ids[at : at + 4 * context])
                row += len(texts)
                lengths = np.array([len(x) // 4 for x in cut], np.int64)
                columns = [
                    batch.column(0).take(pa.array(owner, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                    pa.array(lengths), pa.array([zlib.crc32(x) for x in cut], pa.int64()),
                ]
                if with_ids:
                    ends = np.cumsum([0, *lengths]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(cut), "<i4"))))
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    kept = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    schema = T.StructType([kept.schema[0]]).add("piece", "integer").add("start", "long").add("length", "long").add("ids_crc32", "long")
    if with_ids:
        schema = schema.add("ids", T.ArrayType(T.IntegerType()))
    return kept.mapInArrow(run, schema)


def sequences(placed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from placed pieces with their ``ids``: ``sequence_id`` and ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))  # no more than a sequence holds
    return placed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda x: x["ids"])).alias("ids"))


def packed_documents(docs: DataFrame, tokenizer: str, context: int = CONTEXT, end_id: int = END_ID) -> DataFrame:
    """Where every piece of every document goes, with its number of ids and their checksum, but without the ids."""
    return place(encoded_pieces(docs, tokenizer, context=context, end_id=end_id, with_ids=False), context=context)
