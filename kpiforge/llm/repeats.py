"""Removal of passages that repeat earlier ones anywhere in the corpus.

Every run of 20 words (a window) holds an anchor: the 6-word run in it whose hash
is smallest.  Equal windows have equal anchors, so documents meet on the anchors
that occur more than once.  All windows around one anchor form a stretch.  Where a
whole stretch repeats an earlier one, it goes as a whole; where stretches with the
same anchor differ, the match is extended window by window to where it ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiforge.llm import words
from kpiforge.session import run_dir

WINDOW = 20
ANCHOR = 6
_PLACE = (1 << 28) - 1  # low bits of a hash that give way to its position


def _stretches(part: words.Texts) -> tuple[np.ndarray, ...]:
    """Per stretch: text number, first window, number of windows, hash of the anchor, hash of all its words."""
    hashes = part.hashes()
    if len(hashes) < WINDOW:
        return (np.empty(0, np.int64),) * 5
    runs = words.window_hashes(hashes, ANCHOR)
    low = (runs & ~np.uint64(_PLACE)) | np.arange(len(runs), dtype=np.uint64)
    width = 1
    span = WINDOW - ANCHOR + 1
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if span > width:
        low = np.minimum(low[: len(hashes) - WINDOW + 1], low[span - width :])
    text = part.text_of_word()
    start = np.flatnonzero(text[: len(low)] == text[WINDOW - 1 :])
    anchor = (low[start] & np.uint64(_PLACE)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    count = np.diff(first, append=len(anchor))
    begin = start[first]
    stretch = words.range_hashes(hashes, begin, begin + count + WINDOW - 1)
    return text[begin], begin - part.first[text[begin]], count, runs[anchor[first]], stretch


def _anchored(docs: DataFrame) -> DataFrame:
    """``id``, ``at`` (word), ``n`` (windows), ``anchor`` and ``stretch`` of every stretch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch.column(1)):
                text, at, n, anchor, stretch = _stretches(part)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(text + part.row)),
                        pa.array(at, pa.int32()),
                        pa.array(n, pa.int32()),
                        pa.array(anchor.view(np.int64)),
                        pa.array(stretch.view(np.int64)),
                    ],
                    ["id", "at", "n", "anchor", "stretch"],
                )

    schema = T.StructType([docs.schema["id"]]).add("at", "integer").add("n", "integer").add("anchor", "long").add("stretch", "long")
    return docs.mapInArrow(run, schema)


def _windows(stretches: DataFrame) -> DataFrame:
    """``window`` (hash), ``id`` and ``at`` of all windows of the stretches that ``spans`` lists."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                wanted = np.array([(x["at"], x["n"]) for x in batch.column("spans")[i].as_py()], np.int64)
                (part,) = words.slices(batch.column("text").slice(i, 1))
                own = part.hashes()
                own = words.range_hashes(own, np.arange(max(0, len(own) - WINDOW + 1)), np.arange(WINDOW, len(own) + 1))
                at = np.concatenate([np.arange(a, a + n) for a, n in wanted])
                at = at[at < len(own)]
                ids = batch.column("id").take(pa.array(np.full(len(at), i)))
                yield pa.RecordBatch.from_arrays([ids, pa.array(at, pa.int32()), pa.array(own[at].view(np.int64))], ["id", "at", "window"])

    return stretches.mapInArrow(run, T.StructType([stretches.schema["id"]]).add("at", "integer").add("window", "long"))


def _later(rows: DataFrame, *key: str) -> DataFrame:
    """The rows whose key also occurs at an earlier place."""
    place = F.struct("id", "at")
    firsts = rows.groupBy(*key).agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1")
    return rows.join(firsts, list(key)).where(place > F.col("first"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``id``, ``from`` and ``to`` (words, exclusive) of windows that repeat an earlier one; spans may overlap.

    ``docs`` has the columns ``id`` and ``text``, the text as binary UTF-8.
    """
    spark = docs.sparkSession
    as_string = F.col("text").cast("string").alias("text")
    rows = _anchored(docs.select("id", as_string))
    often = rows.groupBy("anchor").count().where("count > 1").select("anchor")
    out = run_dir(spark, "repeated_anchors")
    rows.join(often, "anchor", "left_semi").write.parquet(out)
    met = spark.read.parquet(out)

    whole = _later(met, "anchor", "stretch").select("id", F.col("at").alias("from"), (F.col("at") + F.col("n") + WINDOW - 1).alias("to"))

    # Only the first of equal stretches can hold the first of equal windows.
    distinct = met.groupBy("anchor", "stretch").agg(F.min(F.struct("id", "at", "n")).alias("first"))
    several = distinct.groupBy("anchor").count().where("count > 1").select("anchor")
    open_ends = distinct.join(several, "anchor", "left_semi").select("first.*").groupBy("id").agg(F.collect_list(F.struct("at", "n")).alias("spans"))
    near = open_ends.withColumnRenamed("id", "other")
    windows = _windows(docs.join(near, F.col("id").eqNullSafe(F.col("other"))).select("id", as_string, "spans"))
    parts = _later(windows, "window").select("id", F.col("at").alias("from"), (F.col("at") + WINDOW).alias("to"))
    return whole.unionByName(parts)


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``n_words``, ``n_removed`` and ``kept``, its words outside repeated passages joined by spaces.

    A word goes if a window over it has the same words as an earlier one: in a
    document with a smaller id (null is the smallest), or further up in the same
    one.  All windows are judged on the input.  A null text has no words.  Rows with
    equal ids count as one document: they don't repeat each other.
    """
    # The same columns here and in ``repeated_spans``, so that one exchange of all texts serves both joins.
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    spans = repeated_spans(named).groupBy(F.col("id").alias("other")).agg(F.collect_set(F.struct("from", "to")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                found = (text.as_py() or b"").split()
                sizes.append(len(found))
                stay = np.ones(len(found), bool)
                for span in spans.as_py() or ():
                    stay[span["from"] : span["to"]] = False
                removed.append(len(found) - int(stay.sum()))
                kept.append(b" ".join(compress(found, stay.tolist()) if removed[-1] else found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                [id_col, "n_words", "n_removed", "kept"],
            )

    joined = named.join(spans, F.col("id").eqNullSafe(F.col("other")), "left").drop("other")
    schema = T.StructType([docs.schema[id_col]]).add("n_words", "long").add("n_removed", "long").add("kept", "string")
    return joined.mapInArrow(run, schema)


def report(docs: DataFrame) -> DataFrame:
    """Per document its words, how many are removed, and a digest of the text that stays."""
    return drop_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
