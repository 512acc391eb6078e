"""As-of views for many run dates in one plan.

Monitoring a run date T uses only data that existed before T: the feature
table built from log rows ingested before T, its latest-per-asteroid table,
and the predictions scored before T. Recomputing those tables for every T
would repeat the whole build hundreds of times. Instead each row version
gets the interval of run days at which it is visible, and in which window.
Joins and tests work on these spans, one row per version however many runs see
it; only narrow rows that are summed up at once are repeated for every run.

All intervals are inclusive ranges of run days. With T a UTC midnight, a
row ingested at time i is visible from day date(i) + 1, and a version stops
being current on the day its successor becomes visible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitlake import schemas
from orbitlake.functions.values import date_lit, utc_date
from orbitlake.operators import feature_table as ft
from orbitlake.operators.latest import latest_per_key
from orbitlake.sources.store import task_count

KEYS = schemas.APPROACH_KEYS
#: Feature rows per task where each becomes a row per feature.
ROWS_PER_TASK = 100_000


def feature_versions(log: DataFrame) -> DataFrame:
    """Validated feature rows, one per version, with ``from_day`` (first run
    day that sees it) and ``to_day`` (last run day it is current; NULL when
    never replaced). Versions hidden by a same-instant successor are dropped."""
    valid = ft.valid_log(log).dropDuplicates([*KEYS, "batch_id", "ingested_at"])
    order = Window.partitionBy(*KEYS).orderBy("ingested_at", "batch_id")
    nxt = F.lead("ingested_at").over(order)
    with_next = valid.withColumn("_next", nxt)
    kept = with_next.where(F.col("_next").isNull() | (F.col("_next") > F.col("ingested_at")))
    out = ft.with_derived_features(kept.select(*schemas.PARSED_COLUMNS, "ingested_at", "_next"))
    return out.select(
        *schemas.FEATURE_TABLE_COLUMNS,
        F.date_add(utc_date(F.col("ingested_at")), 1).alias("from_day"),
        utc_date(F.col("_next")).alias("to_day"),
    )


def known_on(days: DataFrame, log: DataFrame, columns: list[str]) -> DataFrame:
    """What the feature table held for an approach at the end of a day, and
    what it holds now.

    ``days`` has the approach keys and ``day``, repeated or not. Returned per
    distinct row: ``then`` (batch_id, ingested_at and ``row``, a struct of
    ``columns``; null if nothing valid was there yet) and ``now``, the same
    over the whole log.

    Both sides are first reduced to one row per key and calendar day, so the
    ordered part of a key is bounded by the days of the history, however often
    the key was written or asked for.
    """
    valid = ft.valid_log(log).select(*KEYS, *columns, "ingested_at", "batch_id", utc_date(F.col("ingested_at")).alias("day"))
    daily = latest_per_key(valid, [*KEYS, "day"], ["ingested_at", "batch_id"])
    held = F.struct("batch_id", "ingested_at", F.struct(*columns).alias("row"))
    versions = daily.select(*KEYS, "day", F.lit(False).alias("asked"), held.alias("held"))
    asked = days.select(*KEYS, "day").distinct().withColumn("asked", F.lit(True))
    # A version of the same day comes before the question.
    order = Window.partitionBy(*KEYS).orderBy("day", "asked")
    last = F.last("held", ignorenulls=True)
    both = versions.unionByName(asked, allowMissingColumns=True).select(
        *KEYS,
        "day",
        "asked",
        last.over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("then"),
        last.over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("now"),
    )
    return both.where("asked").drop("asked")


def latest_bounds(versions: DataFrame) -> DataFrame:
    """Per approach key: ``last_latest_day``, the last run day on which no
    later approach of the same asteroid is visible yet (NULL: open)."""
    keys = versions.groupBy(*KEYS).agg(F.min("from_day").alias("_first_day"))
    # One row per (asteroid, approach day): bounded by the days in the
    # history, whatever the number of rows an asteroid has.
    later = Window.partitionBy("asteroid_id").orderBy(F.desc("close_approach_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return keys.select(*KEYS, F.date_sub(F.min("_first_day").over(later), 1).alias("last_latest_day"))


def span(lo: Column, hi: Column, first: dt.date, last: dt.date, step_days: int) -> tuple[Column, Column]:
    """The numbers k of the first and the last grid run day first + k * step_days
    (up to ``last``) within lo..hi (hi NULL: open). Where no run day falls in
    between, the first number is the greater one."""
    start, end = date_lit(first), date_lit(last)
    hi = F.least(F.coalesce(hi, end), end)
    return (
        F.ceil(F.greatest(F.datediff(lo, start), F.lit(0)) / F.lit(step_days)).cast("int"),
        F.floor(F.datediff(hi, start) / F.lit(step_days)).cast("int"),
    )


def with_span(df: DataFrame, lo: Column, hi: Column, first: dt.date, last: dt.date, step_days: int) -> DataFrame:
    """The rows that some grid run day within lo..hi sees, with the numbers of the
    first and last one as ``first_run`` and ``last_run`` instead of the days
    between which the version is current."""
    k_first, k_last = span(lo, hi, first, last, step_days)
    seen = df.select("*", k_first.alias("first_run"), k_last.alias("last_run")).where("first_run <= last_run")
    return seen.drop("from_day", "to_day")


def per_run(spans: DataFrame, first: dt.date, step_days: int) -> DataFrame:
    """One row per row and run that sees it, with the run's day as ``run_date``."""
    runs = spans.select("*", F.explode(F.sequence("first_run", "last_run")).alias("_run")).drop("first_run", "last_run")
    return runs.withColumn("run_date", run_day("_run", first, step_days)).drop("_run")


def run_day(number: str, first: dt.date, step_days: int) -> Column:
    return F.date_add(date_lit(first), (F.col(number) * step_days).cast("int"))


def _current(days: int) -> tuple[Column, Column]:
    """The run days T with a row in [T - days, T)."""
    d = F.col("close_approach_date")
    top = F.date_add(d, days)
    return F.greatest(F.col("from_day"), F.date_add(d, 1)), F.least(F.coalesce(F.col("to_day"), top), top)


def current_spans(versions: DataFrame, first, last, step: int, days: int = 7) -> DataFrame:
    """Feature rows in the runs' current windows [T - days, T)."""
    return with_span(versions, *_current(days), first, last, step)


def drift_spans(
    versions: DataFrame, columns: list[str], first, last, step: int, current_days: int = 7, baseline_days: int = 90
) -> DataFrame:
    """``columns`` of the feature rows that drift tests compare, with the runs that
    see a row in the current window [T - current_days, T) as ``current_first`` and
    ``current_last``, and those that see it as its asteroid's latest row in the
    baseline window before that as ``reference_first`` and ``reference_last``. The
    rows lie in tasks of bounded size."""
    bounds = latest_bounds(versions)
    d = F.col("close_approach_date")
    lo = F.greatest(F.col("from_day"), F.date_add(d, current_days + 1))
    top = F.date_add(d, current_days + baseline_days)
    hi = F.least(F.coalesce(F.col("to_day"), top), F.coalesce(F.col("last_latest_day"), top), top)
    reference, current = span(lo, hi, first, last, step), span(*_current(current_days), first, last, step)
    return (
        versions.select(*KEYS, *columns, "from_day", "to_day")
        .repartition(task_count(versions.sparkSession, versions.count(), ROWS_PER_TASK), *KEYS)
        .join(bounds, KEYS)
        .select(
            *columns,
            reference[0].alias("reference_first"),
            reference[1].alias("reference_last"),
            current[0].alias("current_first"),
            current[1].alias("current_last"),
        )
        .where("reference_first <= reference_last or current_first <= current_last")
    )


def label_spans(versions: DataFrame, first, last, step: int, lag_days: int = 30, window_days: int = 7) -> DataFrame:
    """Feature labels in the runs' label windows [T - lag - window, T - lag)."""
    d = F.col("close_approach_date")
    lo = F.greatest(F.col("from_day"), F.date_add(d, lag_days + 1))
    top = F.date_add(d, lag_days + window_days)
    hi = F.least(F.coalesce(F.col("to_day"), top), top)
    return with_span(versions.select(*KEYS, schemas.LABEL, "from_day", "to_day"), lo, hi, first, last, step)


def prediction_versions(preds_log: DataFrame) -> DataFrame:
    """Prediction rows, one per version, with from_day and to_day."""
    rows = preds_log.dropDuplicates([*KEYS, "scored_at"])
    order = Window.partitionBy(*KEYS).orderBy("scored_at")
    return rows.select(
        "*",
        F.date_add(utc_date(F.col("scored_at")), 1).alias("from_day"),
        utc_date(F.lead("scored_at").over(order)).alias("to_day"),
    )


def recent_prediction_spans(pv: DataFrame, first, last, step: int, days: int = 7) -> DataFrame:
    """Current predictions with close_approach_date >= T - days."""
    top = F.date_add(F.col("close_approach_date"), days)
    hi = F.least(F.coalesce(F.col("to_day"), top), top)
    return with_span(pv, F.col("from_day"), hi, first, last, step)


def lagged_prediction_spans(pv: DataFrame, first, last, step: int, lag_days: int = 30, window_days: int = 7) -> DataFrame:
    """Current predictions with close_approach_date in [T - lag - window, T - lag]."""
    d = F.col("close_approach_date")
    lo = F.greatest(F.col("from_day"), F.date_add(d, lag_days))
    top = F.date_add(d, lag_days + window_days)
    hi = F.least(F.coalesce(F.col("to_day"), top), top)
    return with_span(pv, lo, hi, first, last, step)


def seen_together(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of the same approach, with the runs that see both. A key has at most
    one current version a day on either side, so few spans of it meet."""
    other = right.withColumnsRenamed({"first_run": "_first", "last_run": "_last"})
    both = left.join(other, KEYS).withColumns(
        {"first_run": F.greatest("first_run", "_first"), "last_run": F.least("last_run", "_last")}
    )
    return both.where("first_run <= last_run").drop("_first", "_last")


def run_days(spark, first: dt.date, last: dt.date, step: int) -> DataFrame:
    """The grid of run days as a one-column frame (small: one row per run)."""
    return spark.range(1).select(
        F.explode(F.sequence(date_lit(first), date_lit(last), F.expr(f"INTERVAL {step} DAYS"))).alias("run_date")
    )
