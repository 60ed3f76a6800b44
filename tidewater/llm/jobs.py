"""Corpus jobs: each reads its tables from a folder and returns its operator's whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import (class_lm, decontamination, filter_audit, jaccard_join, licenses, mixing, passages, pii,
                           quality_rules, token_counts, warc)
from tidewater.llm.storage import new_path
from tidewater.session import table_path
from tidewater.sources.stream import table_stream

AUDIT_BATCHES = 8  # micro-batches that a backlog of documents is taken in at most


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and return the merged index of the archives."""
    return warc.archive_and_index(_table(spark, data_dir, "pages"), new_path(spark, "archives"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_rules.quality_report(_table(spark, data_dir, "documents"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated so that small sources weigh more, in random order."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold, within a few edits."""
    return decontamination.leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and disclosing terms in every document."""
    return pii.personal_data_report(_table(spark, data_dir, "documents"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that documents share with others, up to small changes."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"))


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document under a class-based language model of the corpus."""
    return class_lm.class_model_scores(_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of similar documents that each document belongs to."""
    return jaccard_join.jaccard_groups(_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Exact token count of every document; the tokenizer defaults to one in the folder TOKENIZER_DIR."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), tokenizer_file)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each text filter removes in every order of the filters, per source, kept by a stream of documents."""
    docs = _table(spark, data_dir, "documents")
    files = -(-len(docs.inputFiles()) // AUDIT_BATCHES)
    stream = table_stream(spark, data_dir, "documents", docs.schema, max_files_per_trigger=max(1, files))
    return filter_audit.audit(filter_audit.count_failures(stream, _table(spark, data_dir, "labels"), new_path(spark, "audit")))
