"""Cleaning pipeline for a text corpus: from raw documents to token ids.

Every stage takes ``(spark, docs, tables_dir)`` and returns the documents that it keeps, with the
columns they came with; the last one adds token ids. :func:`run` stores the result of each stage as
Parquet in the shared checkpoint folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from darkscope.llm import benchmark_leaks, bpe, line_copies, near_copies, quality
from darkscope.llm.tables import Scratch, read_documents, tokenizer_file
from darkscope.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good_documents(docs, read_table(spark, tables_dir, "labels", ("doc_id", "quality")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that resemble an earlier one, and the documents that consist of such lines only."""
    return line_copies.remove_line_copies(docs, drop_emptied=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return near_copies.keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return benchmark_leaks.remove_leaking_documents(
        docs, read_table(spark, tables_dir, "benchmark", ("item_id", "text")))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of every text and the text decoded from them."""
    return bpe.encode_documents(docs, bpe.read_vocabulary(tokenizer_file(bpe.VOCABULARY)))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line deduplication", drop_repeated_lines),
    ("near-copy removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-pair encoding", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    scratch = Scratch(spark, "pipeline")
    docs = read_documents(spark, tables_dir)
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, tables_dir))
    return docs
