"""Removal of repeated lines across documents, equal or up to a few edits apart.

Two lines within k edits share one of k + 1 segments of the shorter line, near the
same place.  Every distinct line is indexed by its own segments and probes the
segments that lines of up to k fewer characters could share with it; lines that
meet are compared by banded edit distance.  Short lines are within a few edits of
many others that say something else, so they only count as repeats when equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.session import run_dir

MAX_EDITS = 2
MIN_CHARS = 20


def _segment(length: Column, number: int, max_edits: int) -> tuple[Column, Column]:
    """Start (from 0) and size of a segment; sizes differ by one at most and add up to the length."""
    size = lambda i: F.floor((length + i) / (max_edits + 1)).cast("int")
    start = F.lit(0)
    for i in range(number):
        start += size(i)
    return start, size(number)


def _shifts(segment: int, shorter_by: int, max_edits: int) -> range:
    """Where a shared segment can stand in the longer line, relative to its place in the shorter one.

    Edits left of the segment shift it, and those right of it must make up the rest
    of the difference in length; one of the two sides has few enough edits.
    """
    left, right = segment, max_edits - segment
    return range(max(-left, shorter_by - right), min(left, shorter_by + right) + 1)


def _keys(line: Column, length: Column, max_edits: int, own: bool) -> Column:
    """Hashes of the line's own segments, or of those that other lines could share with it."""
    keys = []
    for shorter_by in range(max_edits + 1):
        for segment in range(max_edits + 1):
            start, size = _segment(length - shorter_by, segment, max_edits)
            for shift in _shifts(segment, shorter_by, max_edits):
                if own == (shorter_by == 0 and shift == 0):
                    place = F.xxhash64(length - shorter_by, F.lit(segment), line.substr(start + shift + 1, size))
                    # A start before the line would count from its end.
                    keys.append(place if shift >= 0 else F.when(start + shift >= 0, place))
    return F.array(*keys)


def _has_content(text: Column) -> Column:
    return text.rlike(r"\S")


def lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int = 1) -> DataFrame:
    """The lines of ``min_chars`` or more characters, without blank ones: ``id``, ``at`` (from 0), ``line`` and its hash ``h``."""
    all_lines = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(F.col(text_col), "\n")).alias("at", "line"))
    return all_lines.where((F.length("line") >= min_chars) & _has_content(F.col("line"))).withColumn("h", F.xxhash64("line"))


def near_lines(docs: DataFrame, id_col: str, text_col: str, max_edits: int, min_chars: int) -> DataFrame:
    """Pairs (``h``, ``other``) of hashes of different lines within ``max_edits`` edits, in both directions."""
    n = F.length("line")
    keyed = lines(docs, id_col, text_col, min_chars).select(
        "h", F.struct(_keys(F.col("line"), n, max_edits, True).alias("own"), _keys(F.col("line"), n, max_edits, False).alias("far")).alias("keys")
    )
    # Repeats of a line fall together before anything meets by segment.
    distinct = keyed.groupBy("h").agg(F.min("keys").alias("keys"))
    own = distinct.select("h", F.explode("keys.own").alias("key"))
    probes = distinct.select(
        F.col("h").alias("other"), F.explode(F.concat("keys.own", "keys.far")).alias("key")
    ).where(F.col("key").isNotNull())
    met = own.join(probes, "key").where(F.col("h") != F.col("other"))
    pairs = met.select(F.least("h", "other").alias("h"), F.greatest("h", "other").alias("other")).distinct()

    # Written, their size is known when the texts of these lines are fetched.
    out = run_dir(docs.sparkSession, "near_lines")
    pairs.write.parquet(out)
    pairs = docs.sparkSession.read.parquet(out)
    wanted = pairs.select(F.explode(F.array("h", "other")).alias("h")).distinct()
    texts = lines(docs, id_col, text_col, min_chars).select("h", "line").join(wanted, "h", "left_semi").dropDuplicates(["h"])
    close = (
        pairs.join(texts, "h")
        .join(texts.select(F.col("h").alias("other"), F.col("line").alias("line2")), "other")
        .where(F.levenshtein("line", "line2", max_edits) >= 0)
        .select("h", "other")
    )
    return close.select(F.inline(F.array(F.struct("h", "other"), F.struct(F.col("other").alias("h"), F.col("h").alias("other")))))


def repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Per document with such lines, the places ``removed`` (from 0) of lines that an earlier line repeats.

    Earlier is a smaller id, or the same document and a smaller place; null ids come
    first.  An earlier line counts whether or not it is removed itself.  Lines under
    ``min_chars`` characters repeat equal lines only, and blank lines always stay.
    Rows with equal ids are one document.
    """
    places = lines(docs, id_col, text_col).select("h", F.struct("id", "at").alias("place"))
    firsts = places.groupBy("h").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    near = near_lines(docs, id_col, text_col, max_edits, min_chars)
    nearest = (
        near.join(firsts.select(F.col("h").alias("other"), "first"), "other")
        .unionByName(firsts.where("n > 1").select("h", "first", F.col("h").alias("other")))
        .groupBy("h").agg(F.min("first").alias("first"))
    )
    later = places.join(nearest, "h").where(F.col("place") > F.col("first"))
    return later.groupBy(F.col("place.id").alias("id")).agg(F.array_sort(F.collect_set("place.at")).alias("removed"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the repeated lines of their texts; documents that only had such lines go.

    All columns stay, and texts without repeated lines, null or empty ones too, are
    unchanged.
    """
    marks = repeated_lines(docs, id_col, text_col).select(F.col("id").alias("__id"), F.col("removed").alias("__removed"))
    found = F.split(F.col(text_col), "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(found) - 1), F.col("__removed"))
    joined = docs.join(marks, docs[id_col].eqNullSafe(marks["__id"]), "left")
    left = F.when(F.col("__removed").isNull(), F.col(text_col)).otherwise(
        F.array_join(F.transform(stay, lambda i: F.get(found, i)), "\n")
    )
    return (
        joined.withColumn(text_col, left)
        .where(F.col("__removed").isNull() | _has_content(F.col(text_col)))
        .select(*docs.columns)
    )


def report(docs: DataFrame) -> DataFrame:
    """Per document its number of lines, how many are repeats, and their places (from 0)."""
    marks = repeated_lines(docs)
    sizes = docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"))
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    return sizes.join(marks, sizes["doc_id"].eqNullSafe(marks["id"]), "left").select(
        "doc_id", "n_lines", F.size(removed).cast("long").alias("n_removed"), removed.alias("removed")
    )
