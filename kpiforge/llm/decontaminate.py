"""Benchmark decontamination: find the words of training texts that stand in a passage of a test item.

A window is a run of 13 item words, or a whole shorter item.  Every window of
13 words covers exactly one aligned block of 7, so a text is scanned by its
blocks: their hashes meet the broadcast set of all 7-word runs of the items, and
only around a hit are whole windows compared, word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 13
#: Words are digits, small ASCII letters and everything outside ASCII.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_BROADCAST_WINDOWS = 500_000


def words_of(text: Column) -> Column:
    """The normalised words of a text; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lower, NOT_WORD), lambda w: w != "")


def _runs(words: Column, width: int, step: int = 1) -> Column:
    """Starts of the runs of ``width`` words at every ``step``-th word; null if there are none."""
    last = F.size(words) - width
    return F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step)))


def _small(df: DataFrame) -> DataFrame:
    """Broadcast a side that stays within the bound; a larger one is left to the planner."""
    return F.broadcast(df) if df.limit(MAX_BROADCAST_WINDOWS + 1).count() <= MAX_BROADCAST_WINDOWS else df


def windows(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The distinct windows of all items: ``item``, ``width`` and the ``words`` in it."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("all"))
    items = items.where(F.size("all") > 0).withColumn("width", F.least(F.size("all"), F.lit(WINDOW)))
    starts = F.sequence(F.lit(0), F.size("all") - F.col("width"))
    return items.select("item", "width", "all", F.explode(starts).alias("at")).select(
        "item", "width", F.slice("all", F.col("at") + 1, F.col("width")).alias("words")
    ).distinct()


def occurrences(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every window that occurs in a text: ``id``, ``start`` (word position), ``width`` and ``item``."""
    known = windows(benchmark)
    texts = docs.select(F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("all"))
    found = None
    for width in sorted(r.width for r in known.select("width").distinct().collect()):  # 13 values at most
        one = known.where(F.col("width") == width)
        block = (width + 1) // 2
        seeds = one.select(
            F.explode(F.transform(_runs(F.col("words"), block), lambda i: F.xxhash64(F.slice("words", i + 1, block)))).alias("seed")
        ).distinct()
        blocks = F.transform(_runs(F.col("all"), block, block), lambda i: F.xxhash64(F.slice("all", i + 1, block)))
        near = (
            texts.select("id", "all", F.posexplode(blocks).alias("n", "seed"))
            .join(_small(seeds), "seed")
            .withColumn("from", F.greatest(F.col("n") * block + block - width, F.lit(0)))
            .select("id", "from", F.slice("all", F.col("from") + 1, F.col("n") * block + width - F.col("from")).alias("near"))
        )
        whole = (
            near.select("id", "from", "near", F.explode(_runs(F.col("near"), width)).alias("at"))
            .select("id", (F.col("from") + F.col("at")).alias("start"), F.slice("near", F.col("at") + 1, width).alias("words"))
            .join(_small(one), "words")
            .select("id", "start", "width", "item")
        )
        found = whole if found is None else found.unionByName(whole)
    if found is None:
        return texts.select("id", F.lit(0).alias("start"), F.lit(0).alias("width"), F.lit("").alias("item")).limit(0)
    return found


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its words, hit words and the items it holds passages of.

    ``items`` are sorted as strings; ``contaminated`` documents have at least one word
    in twenty inside such passages.  A null text has no words; items without words
    count for nothing; an empty benchmark hits nothing.  Rows that repeat an id each
    give a row with the hits of all of them.
    """
    spans = F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("width")).alias("end"))))
    # Count each word once, though windows overlap: go through the spans in order.
    covered = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("to"), F.lit(0).alias("n")),
        lambda a, s: F.struct(
            F.greatest(a.to, s.end).alias("to"), (a.n + F.greatest(s.end - F.greatest(s.start, a.to), F.lit(0))).alias("n")
        ),
        lambda a: a.n.cast("long"),
    )
    hits = occurrences(docs, benchmark, id_col, text_col).groupBy("id").agg(
        covered.alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items")
    )
    sizes = docs.select(F.col(id_col), F.size(words_of(F.col(text_col))).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return sizes.join(hits, sizes[id_col].eqNullSafe(hits["id"]), "left").select(
        id_col,
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def clean_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their own columns."""
    bad = contamination(docs, benchmark, id_col, text_col).where("contaminated").select(F.col(id_col).alias("__bad")).distinct()
    return docs.join(bad, docs[id_col].eqNullSafe(bad["__bad"]), "left_anti")


def report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document its word counts, the number of items found in it and a digest of their sorted ids."""
    return contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
