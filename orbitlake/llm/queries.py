"""Each operator of this package applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orbitlake.llm import (
    exact_duplicates,
    fingerprints,
    language_rules,
    mixing,
    near_duplicates,
    page_text,
    pieces,
    quality,
    surrogates,
    toxicity,
    url_filter,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones."""
    return toxicity.toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as token ids, with the text that they decode to."""
    return pieces.encoded(_table(spark, folder, "documents"), keep=["doc_id"])


def depersonalised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates for personal data. The environment
    variable SURROGATE_KEY must hold the key; keep it secret and keep it, since
    equal keys give equal surrogates."""
    return surrogates.with_surrogates(_table(spark, folder, "documents"), os.environ.get("SURROGATE_KEY"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document is, and whether to keep it."""
    return quality.quality(_table(spark, folder, "documents"), keep=["doc_id"])


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    return page_text.page_texts(_table(spark, folder, "pages"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that every document belongs to."""
    return exact_duplicates.exact_duplicates(_table(spark, folder, "documents"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document goes into a mix of all sources."""
    return mixing.source_mixture(_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and what an edit does to it."""
    return fingerprints.edit_fingerprints(_table(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked."""
    return url_filter.url_verdicts(_table(spark, folder, "pages"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document passes the quality rules."""
    return language_rules.judged(_table(spark, folder, "documents"))
