"""From raw documents to token ids: five stages, each written and read again as the next one's input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpiforge.llm import bpe, decontaminate, line_dedup, near_duplicates, quality
from kpiforge.llm.jobs import tokenizer_path
from kpiforge.session import run_dir, spread
from kpiforge.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the weighed votes of the quality rules keep."""
    return quality.good_documents(spread(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the lines that an earlier line repeats; documents left without text go."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without large passages of the benchmark."""
    return decontaminate.clean_documents(docs, read_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every text, and the text ``decoded`` from them to compare with it."""
    return bpe.decode(bpe.encode(docs, tokenizer_path()), tokenizer_path())


STAGES = [
    ("quality_rules", keep_good_texts),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; what each returns stays in a new run folder."""
    docs = read_table(spark, folder, "documents")
    out = run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
