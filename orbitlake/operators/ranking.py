"""Exact running totals and neighbours over an ordered column, at scale.

A running sum over a window partitioned only by group would send each
group (a feature, a model version) to one task. Instead rows are sorted over
all tasks by group and ordering value, each task sums up its own part of a
group, and the parts are offset by the totals of those before them (a small
table: a row per group and task). Spark picks the ranges, so a group of any size
is split, and the cost of a row does not depend on the number of parts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitlake.sources.store import materialize


def running_totals(
    df: DataFrame, by: Sequence[str], order_col: str, value_cols: Sequence[str], parts: int | None = None
) -> DataFrame:
    """For rows unique per (by, order_col), append ``cum_<v>``: the sum of
    ``v`` over rows of the same group with order_col <= this row's, and
    ``tot_<v>``, the group total. ``parts`` sets the number of sorted parts, which
    otherwise follows from the data's size; the result is the same."""
    by = list(by)
    ranges = [parts] if parts else []
    # Checkpointed, so that a part stays the same part in both steps.
    placed = materialize(df.repartitionByRange(*ranges, *by, order_col)).select("*", F.spark_partition_id().alias("_part"))
    sums = placed.groupBy(*by, "_part").agg(*[F.sum(v).alias(f"_sum_{v}") for v in value_cols])
    below = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = sums.select(
        *by,
        "_part",
        *[F.coalesce(F.sum(f"_sum_{v}").over(below), F.lit(0)).alias(f"_off_{v}") for v in value_cols],
        *[F.sum(f"_sum_{v}").over(whole).alias(f"tot_{v}") for v in value_cols],
    )
    within = Window.partitionBy(*by, "_part").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    local = placed.select("*", *[F.sum(v).over(within).alias(f"_run_{v}") for v in value_cols])
    return local.join(offsets, [*by, "_part"]).select(
        *df.columns,
        *[(F.col(f"_off_{v}") + F.col(f"_run_{v}")).alias(f"cum_{v}") for v in value_cols],
        *[F.col(f"tot_{v}") for v in value_cols],
    )


def with_previous(df: DataFrame, by: Sequence[str], order_col: str, chunk: Column, value_cols: Sequence[str]) -> DataFrame:
    """For rows unique per (by, order_col), append the struct ``previous``: the
    ``value_cols`` of the row before in the group, null for its first row.

    ``chunk`` is a value of ``order_col`` that never falls as that column grows,
    such as the day of a time. Only rows of one chunk are ordered in one task, and
    then one row per chunk, so a group may hold any share of the rows."""
    by = list(by)
    value = F.struct(*value_cols)
    rows = materialize(df.withColumn("_chunk", chunk))
    ends = rows.groupBy(*by, "_chunk").agg(F.max_by(value, order_col).alias("_end"))
    carried = F.lag("_end").over(Window.partitionBy(*by).orderBy("_chunk"))
    near = F.lag(value).over(Window.partitionBy(*by, "_chunk").orderBy(order_col))
    found = rows.withColumn("_near", near).join(ends.select(*by, "_chunk", carried.alias("_carried")), [*by, "_chunk"])
    return found.select(*df.columns, F.coalesce("_near", "_carried").alias("previous"))
