"""Monitoring over a whole period: every run date's checks in one plan.

The checks are the ones of the weekly monitoring run, per run date, over the
as-of row spans of ``orbitlake.operators.asof``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitlake import schemas
from orbitlake.functions.values import as_date
from orbitlake.operators import asof, drift, metrics, quality
from orbitlake.operators import predictions as pops
from orbitlake.sources import tables
from orbitlake.sources.store import FeatureStore, materialize

HISTORY_START = dt.date(2024, 1, 8)
HISTORY_END = dt.date(2026, 1, 1)
WEEKLY_START = dt.date(2024, 4, 8)
WEEKLY_END = dt.date(2025, 12, 29)

BY = ["run_date"]


def drift_tests(versions: DataFrame, first, last, step: int, alpha: float = 0.05) -> DataFrame:
    rows = asof.drift_spans(versions, schemas.MODEL_FEATURES, first, last, step)
    runs = max((last - first).days // step + 1, 0)
    tests = drift.ks_test_by_run(rows, schemas.MODEL_FEATURES, runs, alpha)
    return tests.withColumn("run_date", asof.run_day("run", first, step)).drop("run")


def drift_weekly_history(
    spark: SparkSession, root: str, first=WEEKLY_START, last=WEEKLY_END, alpha: float = 0.05
) -> DataFrame:
    """Per-feature KS drift tests for every week from ``first`` to ``last``,
    each as of its own run date."""
    versions = materialize(asof.feature_versions(tables.approach_log(spark, root)))
    tests = drift_tests(versions, as_date(first), as_date(last), 7, alpha)
    return tests.select(
        F.col("run_date").alias("as_of"), "feature", "statistic", "p_value", "drifted", "n_reference", "n_current"
    )


def _metric_rows(frame: DataFrame, names: dict[str, str]) -> DataFrame:
    cols = [F.struct(F.lit(m).alias("metric"), F.col(c).cast("double").alias("value")) for m, c in names.items()]
    return frame.select("run_date", F.inline(F.array(*cols))).where(F.col("value").isNotNull())


def history_metrics(spark: SparkSession, log: DataFrame, preds_log: DataFrame, first: dt.date, last: dt.date, step: int = 1) -> DataFrame:
    """Monitoring metric rows for every run day in [first, last]."""
    days = asof.run_days(spark, first, last, step)
    versions = materialize(asof.feature_versions(log))

    current = asof.current_spans(versions, first, last, step)
    dq = quality.data_quality_by_run(current, schemas.QUALITY_COLUMNS)
    dq = dq.withColumn("run_date", asof.run_day("run", first, step))
    dq = days.join(dq, BY, "left").select(
        "run_date",
        F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("null_cells", F.lit(0)).alias("null_cells"),
        F.coalesce("duplicate_rows", F.lit(0)).alias("duplicate_rows"),
        "null_ratio",
        F.coalesce("healthy", F.lit(False)).alias("healthy"),
    )

    summary = drift.drift_summary(drift_tests(versions, first, last, step), by=BY)
    summary = days.join(summary, BY, "left").select(
        "run_date",
        F.coalesce("drifted_features", F.lit(0)).alias("drifted_features"),
        F.coalesce("share_drifted", F.lit(0.0)).alias("share_drifted"),
        F.coalesce("dataset_drift", F.lit(False)).alias("dataset_drift"),
        F.coalesce("alert", F.lit(False)).alias("alert"),
    )

    scores = ["predicted_hazardous", "hazard_probability"]
    pv = asof.prediction_versions(preds_log).select(*schemas.APPROACH_KEYS, *scores, "from_day", "to_day")
    recent = asof.recent_prediction_spans(pv, first, last, step)
    dist = pops.score_distribution(asof.per_run(recent, first, step), by=BY)
    dist = days.join(dist, BY, "left").select(
        "run_date", F.coalesce("n_predictions", F.lit(0)).alias("n_predictions"), "mean_proba", "std_proba", "pct_hazardous"
    )

    lagged = asof.lagged_prediction_spans(pv, first, last, step)
    both = asof.seen_together(lagged, asof.label_spans(versions, first, last, step))
    pairs = asof.per_run(materialize(both.select(schemas.LABEL, *scores, "first_run", "last_run")), first, step)
    evaluated = pairs.groupBy(*BY).agg(F.count(F.lit(1)).alias("n_evaluated"))
    conf = metrics.confusion(pairs.where(F.col("predicted_hazardous").isNotNull()), schemas.LABEL, "predicted_hazardous", by=BY)
    auc = metrics.roc_auc(pairs, schemas.LABEL, "hazard_probability", by=BY)
    runs_with_lag = asof.per_run(lagged.select("first_run", "last_run").distinct(), first, step).distinct()
    perf = (
        runs_with_lag.join(evaluated, BY, "left")
        .join(conf.select("run_date", "f1", "precision", "recall"), BY, "left")
        .join(auc.select("run_date", "roc_auc"), BY, "left")
        .select("run_date", F.coalesce("n_evaluated", F.lit(0)).alias("n_evaluated"), "f1", "precision", "recall", "roc_auc")
    )

    rows = (
        _metric_rows(
            dq,
            {
                "dq_rows": "rows",
                "dq_null_cells": "null_cells",
                "dq_duplicate_rows": "duplicate_rows",
                "dq_null_ratio": "null_ratio",
                "dq_healthy": "healthy",
            },
        )
        .unionByName(
            _metric_rows(
                summary,
                {
                    "drifted_features": "drifted_features",
                    "share_drifted": "share_drifted",
                    "dataset_drift": "dataset_drift",
                    "alert": "alert",
                },
            )
        )
        .unionByName(
            _metric_rows(
                dist,
                {
                    "n_predictions": "n_predictions",
                    "mean_proba": "mean_proba",
                    "std_proba": "std_proba",
                    "pct_hazardous": "pct_hazardous",
                },
            )
        )
        .unionByName(
            _metric_rows(
                perf,
                {
                    "perf_n_evaluated": "n_evaluated",
                    "perf_f1": "f1",
                    "perf_precision": "precision",
                    "perf_recall": "recall",
                    "perf_roc_auc": "roc_auc",
                },
            )
        )
    )
    return rows.select(
        "run_date",
        F.date_sub("run_date", 7).alias("window_start"),
        F.col("run_date").alias("window_end"),
        "metric",
        "value",
    )


def monitoring_history(
    spark: SparkSession, root: str, first=HISTORY_START, last=HISTORY_END, store: FeatureStore | None = None
) -> DataFrame:
    """The monitoring metrics of every day from ``first`` to ``last``, each
    as of that day, kept in the monitoring table."""
    store = store or FeatureStore.fresh(spark, "monitoring-history")
    rows = history_metrics(
        spark, tables.approach_log(spark, root), tables.prediction_log(spark, root), as_date(first), as_date(last)
    )
    store.monitoring.upsert(rows)
    return store.monitoring.read().where(F.col("run_date").between(as_date(first), as_date(last)))
