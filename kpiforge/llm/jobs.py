"""Corpus jobs over a data folder: each applies one operator to its whole table with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kpiforge.llm import (
    bpe,
    decontaminate,
    kneser_ney,
    line_dedup,
    near_duplicates,
    packing,
    quality,
    repeats,
    secret_scan,
    token_files,
    token_lengths,
)
from kpiforge.session import spread
from kpiforge.tables import read_table


def tokenizer_path() -> str:
    """The vocabulary that the jobs encode with, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def word_tokenizer_path() -> str:
    """The vocabulary with word ends, in the same folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return spread(read_table(spark, folder, "documents").select("doc_id", "text", *columns))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in passages of benchmark items, and whether that contaminates it."""
    return decontaminate.report(_documents(spark, folder), read_table(spark, folder, "benchmark"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of ids, digest of the ids and digest of the decoded text of every document."""
    return bpe.digests(_documents(spark, folder), tokenizer_path())


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, with the findings that only one source holds marked as live."""
    return secret_scan.report(_documents(spark, folder, "source"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the weighed votes of the quality rules keep it."""
    return quality.verdicts(_documents(spark, folder))


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Documents by encoded length, with the sums that answer totals for any context limit."""
    return token_lengths.length_histogram(_documents(spark, folder), tokenizer_path())


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document that repeat an earlier line of the corpus, up to two edits."""
    return line_dedup.report(_documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, and what is left without passages of 20 words or more that stand earlier."""
    return repeats.report(_documents(spark, folder))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, by shingles of four words, and which document stays."""
    return near_duplicates.near_duplicates(_documents(spark, folder), shingle=4)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by a language model of four fifths of them."""
    return kneser_ney.held_out_scores(_documents(spark, folder))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Place, number and checksum of every document's ids, read back from compressed token files."""
    return token_files.stored_ids(_documents(spark, folder), tokenizer_path())


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where the ids of every document go in training sequences of 2,048 tokens."""
    return packing.packed_documents(_documents(spark, folder), word_tokenizer_path())
