"""A language model of word sequences with interpolated modified Kneser-Ney smoothing.

Spark counts words and runs of up to ``order`` words over all training texts.  The
counts are stored as sorted arrays of hashes that workers map into memory, so
scoring needs no shuffle and no worker holds the model.  A token is a word with A-Z
as a-z, or the end of a text; the token before the first one is the start.

Words are told apart by 64-bit hashes and then numbered, frequent ones first; runs of
numbers are exchanged in packed form (see ``run_counts``), once per length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiforge.llm import words
from kpiforge.llm.hash_arrays import HashArrays, mounted, with_arrays, write_arrays
from kpiforge.llm.run_counts import MAX_PARTS, PACKED, PACKED_FIELDS, by_part, grouped, hashes, pack, run_keys, total, unpack
from kpiforge.session import run_dir

ORDER = 3
END, START = np.uint64(0x5EED_0000_0000_0001), np.uint64(0x57A7_0000_0000_0002)
#: Stands for every token before the start.
NONE = np.uint64(0)
#: Tokens with more than this share of the text get the smallest numbers.
FREQUENT = 2.0**-20
#: Tokens of text per part of the runs.
PART_TOKENS = 1 << 21
#: Numbers of what stands before a text, and of tokens without one.
_NONE, _START, _UNKNOWN = np.uint32(0), np.uint32(1), np.uint32(0xFFFFFFFF)
STATS = ["c1", "c2", "c3", "c4", "n_full", "total"]


def _tokens(part: words.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of a slice, and the place of each text's first token."""
    return np.insert(part.hashes(lower=True), part.first[1:], END), part.first + np.arange(len(part) + 1)


def _counted_tokens(texts: DataFrame) -> DataFrame:
    """``key`` and ``c``: how often every token occurs in some part of the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in words.slices(batch.column(0)))
        tokens, counts = total(((x[None], np.ones(len(x), np.int64)) for x in (_tokens(part)[0] for part in parts)), 1)
        for i in range(0, len(counts), 1 << 16):
            own = slice(i, i + (1 << 16))
            yield pa.RecordBatch.from_arrays([pa.array(tokens[0, own].view(np.int64)), pa.array(counts[own])], ["key", "c"])

    return texts.mapInArrow(run, "key long, c long")


@lru_cache(2)
def _numbering(folder: str) -> tuple[HashArrays, np.ndarray]:
    """The tokens' counts, and by place among them the smaller numbers of frequent ones, as sorted places and numbers."""
    return HashArrays(f"{folder}/token_arrays", 1), np.load(f"{folder}/frequent.npy")


def _numbered(folder: str, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number and the count of every token."""
    arrays, (frequent, small) = _numbering(folder)
    different, back = np.unique(tokens.view(np.int64), return_inverse=True)
    counts, places = arrays.find_places(different)
    numbers = np.where(places >= 0, places + len(small) + 2, int(_UNKNOWN))
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, places), len(frequent) - 1)
        numbers = np.where(frequent[at] == places, small[at], numbers)
    numbers[different == NONE.view(np.int64)] = _NONE
    numbers[different == START.view(np.int64)] = _START
    return numbers.astype(np.uint32)[back], counts[back, 0]


def _before(numbers: np.ndarray, first: np.ndarray, order: int) -> list[np.ndarray]:
    """The ``order - 1`` tokens before each one, nearest first; ``first`` are the places of the texts' first tokens."""
    place = np.arange(len(numbers)) - np.repeat(first[:-1], np.diff(first))
    return [np.where(place > i, np.roll(numbers, i + 1), np.where(place == i, _START, _NONE)) for i in range(order - 1)]


def _counted_runs(texts: DataFrame, order: int, folder: str, parts: int) -> DataFrame:
    """How often every run of ``order`` tokens occurs in some part of the texts, packed.

    Shorter runs from the start of a text are filled up with ``NONE``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (_tokens(part) for batch in batches for part in words.slices(batch.column(0)))
        numbered = ((_numbered(folder, tokens)[0], first) for tokens, first in found)
        return pack(((np.stack([x, *_before(x, first, order)]), np.ones(len(x), np.int64)) for x, first in numbered), parts)

    return texts.mapInArrow(run, PACKED)


def _stored_runs(packed: DataFrame, order: int, parts: int, folder: str) -> DataFrame:
    """Write the arrays of runs of ``order`` tokens and of how the tokens before the last one continue.

    The result has the packed runs that are one token shorter, and a row per part with
    how many full runs there are, with counts of one to four too, and the sum of their counts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, counts = total(unpack(batches, order), order)
        write_arrays(f"{folder}/run{order}_arrays", run_keys(runs), counts[:, None], exact=False)
        full = runs[-1] != _NONE
        c = counts[full]
        if order > 1:
            if len(c):
                before = hashes(runs[1:, full]).view(np.int64)
                at, first = grouped(before)
                sums = [np.add.reduceat(x[at].astype(np.int64), first) for x in (c, c == 1, c == 2, c > 2)]
                write_arrays(f"{folder}/followed{order}_arrays", before[at[first]], np.stack(sums, axis=1), exact=False)
            # Shorter runs count by the different tokens before them; nothing stands before the start, so there each occurrence counts.
            for batch in pack([(runs[:-1], np.where(full, 1, counts))], parts):
                yield pa.RecordBatch.from_arrays([*batch.columns, *[pa.nulls(len(batch), pa.int64())] * len(STATS)], schema=schema)
        stats = [*(np.count_nonzero(c == k) for k in (1, 2, 3, 4)), len(c), int(c.sum())]
        yield pa.RecordBatch.from_pylist([dict(zip(STATS, stats))], schema)

    schema = pa.schema([*PACKED_FIELDS, *((x, pa.int64()) for x in STATS)])
    return by_part(packed, parts).mapInArrow(run, ", ".join([PACKED, *(f"{x} long" for x in STATS)]))


def _discounts(few: list[int]) -> tuple[float, float, float]:
    """What to take off counts of one, two, and three or more, from how many counts are one to four."""
    if not all(few):  # too little text to tell
        return 0.5, 0.75, 0.9
    y = few[0] / (few[0] + 2 * few[1])
    return tuple(min(max(k - (k + 1) * y * few[k] / few[k - 1], 0.05), k - 0.05) for k in (1, 2, 3))


@dataclass(frozen=True)
class Model:
    """Where the arrays are, the totals over the training texts, and the discounts of runs of one token, two, and so on."""

    folder: str
    order: int
    n_tokens: int
    n_words: int
    n_pairs: int
    discounts: tuple[tuple[float, float, float], ...]
    spare: float


def train(docs: DataFrame, text_col: str = "text", order: int = ORDER) -> Model:
    """Count all texts of ``docs`` (null: empty) and write the model into a new run folder.

    A token is judged by the ``order - 1`` tokens before it; ``order`` is 2 at least.
    """
    if order < 2:
        raise ValueError("the order of the model must be 2 or more")
    spark = docs.sparkSession
    texts = docs.select(F.col(text_col).cast("string"))
    out = run_dir(spark, "kneser_ney")
    folder = mounted(out)

    # Summed first, so finding the ranges doesn't read the texts again.
    counted = _counted_tokens(texts).groupBy("key").agg(F.sum("c").alias("c")).repartitionByRange("key")
    with_arrays(counted, f"{folder}/token_arrays", ["c"]).write.parquet(f"{out}/token", compression="zstd")
    tokens = spark.read.parquet(f"{out}/token")
    n_tokens, n_words = tokens.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    # No more than 1 / FREQUENT tokens can be that frequent.
    frequent = tokens.where(F.col("c") > n_tokens * FREQUENT).orderBy("key").toArrow()
    places = HashArrays(f"{folder}/token_arrays", 1).find_places(frequent["key"].to_numpy())[1]
    rank = np.argsort(np.argsort(-frequent["c"].to_numpy(), kind="stable"))
    os.makedirs(folder, exist_ok=True)
    np.save(f"{folder}/frequent.npy", np.stack([places, rank + 2]))

    parts = min(max(spark.sparkContext.defaultParallelism, -(-n_tokens // PART_TOKENS)), MAX_PARTS)
    runs = _counted_runs(texts, order, folder, parts)
    discounts = []
    for n in range(order, 0, -1):
        _stored_runs(runs, n, parts, folder).write.parquet(f"{out}/run{n}")
        written = spark.read.parquet(f"{out}/run{n}")
        *few, n_runs, n_pairs = written.agg(*(F.coalesce(F.sum(x), F.lit(0)) for x in STATS)).first()
        discounts.append(_discounts(few))
        runs = written.where("part is not null").select("part", "n", "packed")
    by_count = few[0], few[1], n_runs - few[0] - few[1]
    spare = sum(d * n for d, n in zip(discounts[-1], by_count)) / n_pairs if n_pairs else 1.0
    return Model(folder, order, n_tokens, n_words, n_pairs, tuple(reversed(discounts)), spare)


@lru_cache(2)
def _arrays(folder: str, order: int) -> tuple[list[HashArrays], list[HashArrays]]:
    """The counts of runs of one token, two, and so on, and of what follows one token, two, and so on."""
    runs = [HashArrays(f"{folder}/run{n}_arrays", 1) for n in range(1, order + 1)]
    return runs, [HashArrays(f"{folder}/followed{n}_arrays", 4) for n in range(2, order + 1)]


def _left(counts: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    """Counts after their discounts."""
    return counts - np.array([0.0, *discounts])[np.minimum(counts, 3)]


def _find(arrays: HashArrays, keys: np.ndarray) -> np.ndarray:
    different, back = np.unique(keys, return_inverse=True)
    return arrays.find(different)[back]


def token_scores(model: Model, tokens: np.ndarray, before: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Per token its count in training and its probability after the tokens before it, nearest first; all are hashes."""
    numbers, count = _numbered(model.folder, tokens)
    return count, _probabilities(model, numbers, [_numbered(model.folder, x)[0] for x in before])


def _probabilities(model: Model, tokens: np.ndarray, before: list[np.ndarray]) -> np.ndarray:
    runs, followed = _arrays(model.folder, model.order)
    alone = _find(runs[0], run_keys([tokens]))[:, 0]
    p = _left(alone, model.discounts[0]) / max(model.n_pairs, 1) + model.spare / (model.n_words + 1)
    for n in range(1, model.order):
        after, *few = _find(followed[n - 1], hashes(before[:n]).view(np.int64)).T
        together = _find(runs[n], run_keys([tokens, *before[:n]]))[:, 0]
        held_back = sum(d * k for d, k in zip(model.discounts[n], few))
        p = np.where(after > 0, (_left(together, model.discounts[n]) + held_back * p) / np.maximum(after, 1), p)
    return p


def score(docs: DataFrame, model: Model, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` with every whole text's tokens and log10 probabilities.

    ``n_known`` tokens occur in training; ``base_score`` is that of single words with
    half a count added to each, ``score`` that of the model.  A null text only has its
    end.  Every row gives one row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Larger slices ask each file of the model less often.
            for part in words.slices(batch.column(len(keep)), 4 * words.SLICE_BYTES):
                tokens, first = _tokens(part)
                numbers, count = _numbered(model.folder, tokens)
                p = _probabilities(model, numbers, _before(numbers, first, model.order))
                base = np.log10((count + 0.5) / (model.n_tokens + 0.5 * (model.n_words + 1)))
                own = [c[part.row : part.row + len(part)] for c in batch.columns[: len(keep)]]
                sums = [np.add.reduceat(x, first[:-1]) for x in ((count > 0).astype(np.int64), base, np.log10(p))]
                yield pa.RecordBatch.from_arrays([*own, pa.array(np.diff(first)), *map(pa.array, sums)], schema.names)

    source = docs.select(*keep, F.col(text_col).cast("string").alias("__text"))
    schema = T.StructType(source.schema.fields[:-1]).add("n_tokens", "long").add("n_known", "long").add("base_score", "double").add("score", "double")
    return source.mapInArrow(run, schema)


def held_out_scores(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Score all documents by a model of four fifths of them, told apart by a checksum of their id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    marked = docs.select("doc_id", "text", held_out.alias("held_out"))
    model = train(marked.where("not held_out"), order=order)
    return score(marked, model, ["doc_id", "held_out"]).withColumn("train_tokens", F.lit(model.n_tokens).cast("long"))
