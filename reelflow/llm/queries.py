"""Corpus jobs over a folder of landed tables: each reads its tables whole and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelflow.llm import (exact_dedup, packing, personal_data, phrase_index, prefix_counts, quality, repeated_passages,
                          simhash, token_records, url_filter, warc, whitening)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def token_record_digests(spark: SparkSession, root: str) -> DataFrame:
    """Export the corpus as token records, and say where each document's ids lie in them."""
    return token_records.token_record_digests(_table(spark, root, "documents"))


def kept_text_digests(spark: SparkSession, root: str) -> DataFrame:
    """Remove passages of 50 words and more that earlier documents have."""
    return repeated_passages.kept_text_digests(_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC records and read them back."""
    return warc.archived_pages(_table(spark, root, "pages"))


def fingerprint_components(spark: SparkSession, root: str) -> DataFrame:
    """Group near-duplicate documents by fingerprint."""
    return simhash.fingerprint_components(_table(spark, root, "documents"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that are equal but for white space."""
    return exact_dedup.exact_duplicates(_table(spark, root, "documents"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block each page by its address."""
    return url_filter.page_verdicts(_table(spark, root, "pages"), _table(spark, root, "labels"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Find benchmark passages in every document."""
    return phrase_index.benchmark_contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def selected_documents(spark: SparkSession, root: str) -> DataFrame:
    """Select documents of good quality by a model fitted on the labelled ones."""
    return quality.selected_documents(_table(spark, root, "documents"), _table(spark, root, "labels"))


def packed_document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return packing.packed_document_pieces(_table(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Find personal data in every document."""
    return personal_data.personal_data_spans(_table(spark, root, "documents"))


def token_budgets(spark: SparkSession, root: str) -> DataFrame:
    """Count every document's tokens, and say which exceed a context of 512 and where to cut them."""
    return prefix_counts.token_budgets(_table(spark, root, "documents"))


def whitened_components(spark: SparkSession, root: str) -> DataFrame:
    """Whiten all embeddings, one row per vector and component."""
    return whitening.whitened_components(_table(spark, root, "embeddings"))
