"""Exact distribution of encoded document lengths, and the token totals of any context limit.

Documents are grouped by their length, so the histogram has as many rows as there
are different lengths, however many documents there are.  Sums from its upper end
answer totals, quantiles and truncated totals without reading a text again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.llm.bpe import encoder


def lengths(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """One row ``n_tokens`` (long) per document; a null or empty text has 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer)
        for batch in batches:
            counts = [len(coder.encode(x.as_py() or "")) // 4 for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.int64())], ["n_tokens"])

    return docs.select(F.col(text_col).cast("string")).mapInArrow(run, "n_tokens long")


def length_histogram(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """One row per length that occurs, with sums over all documents at least that long.

    ``n_docs`` have exactly ``n_tokens`` tokens; ``docs_from`` and ``tokens_from`` count
    documents of that length or more and their tokens; ``docs_to`` counts those of
    that length or less; ``tokens_cut`` is the corpus total if every document is cut
    to ``n_tokens``.  No documents give no rows.
    """
    counts = lengths(docs, tokenizer, text_col).groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
    # The window sees one row per distinct length, not per document.
    longer = Window.orderBy(F.desc("n_tokens"))
    shorter = Window.orderBy("n_tokens")
    tokens = F.col("n_docs") * F.col("n_tokens")
    return (
        counts.withColumn("docs_from", F.sum("n_docs").over(longer))
        .withColumn("tokens_from", F.sum(tokens).over(longer))
        .withColumn("docs_to", F.sum("n_docs").over(shorter))
        .withColumn("tokens_cut", F.sum(tokens).over(shorter) + F.col("n_tokens") * (F.col("docs_from") - F.col("n_docs")))
    )


def cut_total(histogram: DataFrame, limit: int) -> DataFrame:
    """The number of tokens left if every document is cut to ``limit``: one row, column ``tokens``."""
    return histogram.agg(
        F.coalesce(F.sum(F.col("n_docs") * F.least(F.col("n_tokens"), F.lit(limit).cast("long"))), F.lit(0)).alias("tokens")
    )


def length_quantile(histogram: DataFrame, share: float) -> DataFrame:
    """The smallest length that at least ``share`` of the documents don't exceed: one row, null without documents."""
    total = F.col("docs_to") + F.col("docs_from") - F.col("n_docs")
    return histogram.where(F.col("docs_to") >= F.lit(share) * total).agg(F.min("n_tokens").alias("n_tokens"))
