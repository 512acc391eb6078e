"""Typed readers for the stored tables a deployment keeps in one folder.

Every reader declares its schema, so a scan never infers types and column
pruning and filter pushdown reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitlake import schemas
from orbitlake.functions.values import nan_to_null


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def approach_log(spark: SparkSession, root: str) -> DataFrame:
    """The parsed approach log appended by earlier ingest runs."""
    return read_table(spark, root, "neo_approaches", schemas.APPROACH_LOG_SCHEMA)


def prediction_log(spark: SparkSession, root: str) -> DataFrame:
    """The prediction log of past scoring runs, NaN probabilities as NULL."""
    df = read_table(spark, root, "neo_predictions", schemas.PREDICTION_LOG_SCHEMA)
    return df.withColumn("hazard_probability", nan_to_null(F.col("hazard_probability")))


def feed_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "neo_feed_responses", schemas.FEED_RESPONSE_SCHEMA)


def browse_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "neo_browse_pages", schemas.BROWSE_PAGE_SCHEMA)


def lookups(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "neo_lookups", schemas.LOOKUP_SCHEMA)


def model_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_runs", schemas.MODEL_RUNS_SCHEMA)


def model_aliases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_aliases", schemas.MODEL_ALIASES_SCHEMA)


def feature_view(table: DataFrame, labels: list[str] | None = None, name: str | None = None) -> DataFrame:
    """A read view over a stored table: every column except the declared
    labels (batch reads for scoring and monitoring leave them out), and,
    with ``name``, a temporary view for SQL users."""
    view = table.drop(*(labels or []))
    if name:
        view.createOrReplaceTempView(name)
    return view
