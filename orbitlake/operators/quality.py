"""Data-quality checks: row count, NULL cells, surplus duplicate rows, NULL
ratio and a health flag, globally or per group (a true daily check)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def data_quality(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    min_rows: int = 5,
    max_null_ratio: float = 0.05,
) -> DataFrame:
    """rows, null_cells, duplicate_rows, null_ratio, healthy.

    Duplicates are rows minus distinct rows over ``columns``, NULLs equal to
    each other (a struct of the columns is never NULL itself). Health needs
    rows >= min_rows and null_ratio < max_null_ratio; an empty input is
    unhealthy. Duplicates do not affect health.
    """
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(_nulls(columns)).cast("bigint").alias("null_cells"),
        F.count_distinct(F.struct(*[F.col(c) for c in columns])).alias("_distinct"),
    )
    return _judged(agg, list(by), len(columns), min_rows, max_null_ratio)


def data_quality_by_run(
    spans: DataFrame, columns: Sequence[str], min_rows: int = 5, max_null_ratio: float = 0.05
) -> DataFrame:
    """``data_quality`` per ``run`` of rows that the runs ``first_run`` to
    ``last_run`` see. Whole rows are compared once, not once per run: equal ones
    leave the distinct spans that see them, of which there are few."""
    seen = ["first_run", "last_run"]
    each = F.explode(F.sequence(*seen)).alias("run")
    per_span = spans.groupBy(*seen).agg(F.count(F.lit(1)).alias("rows"), F.sum(_nulls(columns)).alias("null_cells"))
    sums = per_span.select("rows", "null_cells", each).groupBy("run").agg(
        F.sum("rows").alias("rows"), F.sum("null_cells").cast("bigint").alias("null_cells")
    )
    equal = spans.groupBy(*columns).agg(F.collect_set(F.struct(*seen)).alias("_spans"))
    runs = F.array_distinct(F.flatten(F.transform("_spans", lambda s: F.sequence(s["first_run"], s["last_run"]))))
    distinct = equal.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count(F.lit(1)).alias("_distinct"))
    return _judged(sums.join(distinct, "run"), ["run"], len(columns), min_rows, max_null_ratio)


def _nulls(columns: Sequence[str]) -> Column:
    return sum((F.col(c).isNull().cast("int") for c in columns), F.lit(0))


def _judged(agg: DataFrame, by: list[str], k: int, min_rows: int, max_null_ratio: float) -> DataFrame:
    ratio = F.when(F.col("rows") > 0, F.col("null_cells") / (F.col("rows") * F.lit(k)))
    healthy = F.coalesce((F.col("rows") >= min_rows) & (ratio < max_null_ratio), F.lit(False))
    return agg.select(
        *by,
        "rows",
        F.coalesce(F.col("null_cells"), F.lit(0)).cast("bigint").alias("null_cells"),
        (F.col("rows") - F.col("_distinct")).alias("duplicate_rows"),
        ratio.cast("double").alias("null_ratio"),
        healthy.alias("healthy"),
    )
