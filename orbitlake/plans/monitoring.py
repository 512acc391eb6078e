"""Monitoring: data quality, feature drift, score distribution and lagged
accuracy, each as of a run date T that sees only data existing before T.

Windows, with T the run date (all bounds are days):
  current features      [T - 7, T)
  drift baseline        [T - 97, T - 7), from the latest-per-asteroid table
  recent predictions    close_approach_date >= T - 7
  lagged predictions    [T - 37, T - 30]
  their labels          [T - 37, T - 30)
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitlake import schemas
from orbitlake.functions.values import as_date, date_lit
from orbitlake.operators import drift, metrics, quality
from orbitlake.operators import feature_table as ft
from orbitlake.operators import predictions as pops
from orbitlake.plans.defaults import DEFAULT_AS_OF
from orbitlake.sources import tables
from orbitlake.sources.store import FeatureStore, materialize


@dataclass(frozen=True)
class Windows:
    as_of: dt.date
    current_days: int = 7
    baseline_days: int = 90
    lag_days: int = 30

    @property
    def current(self) -> tuple[dt.date, dt.date]:
        return self.as_of - dt.timedelta(days=self.current_days), self.as_of

    @property
    def baseline(self) -> tuple[dt.date, dt.date]:
        end = self.as_of - dt.timedelta(days=self.current_days)
        return end - dt.timedelta(days=self.baseline_days), end

    @property
    def lagged(self) -> tuple[dt.date, dt.date]:
        """Inclusive bounds of the lagged predictions."""
        end = self.as_of - dt.timedelta(days=self.lag_days)
        return end - dt.timedelta(days=self.current_days), end


def between_days(df: DataFrame, start: dt.date, end: dt.date, col: str = "close_approach_date") -> DataFrame:
    """Rows with ``col`` in [start, end)."""
    return df.where((F.col(col) >= date_lit(start)) & (F.col(col) < date_lit(end)))


def features_as_of(log: DataFrame, as_of) -> DataFrame:
    """The feature table as it stood at the start of ``as_of``."""
    return ft.build_feature_table(ft.ingested_before(log, as_of))


def recent_features(log: DataFrame, w: Windows) -> DataFrame:
    """All feature rows that the checks of one run read, computed once.

    An approach from before the baseline is never an asteroid's latest one
    inside it, so older rows are left out before any shuffle."""
    return materialize(features_as_of(log, w.as_of).where(F.col("close_approach_date") >= date_lit(w.baseline[0])))


def drift_input(recent: DataFrame, w: Windows) -> DataFrame:
    """Current and baseline feature rows, tagged by side."""
    current = between_days(recent, *w.current).withColumn("side", F.lit(drift.CURRENT))
    baseline = between_days(ft.build_latest_table(recent), *w.baseline).withColumn("side", F.lit(drift.REFERENCE))
    return current.unionByName(baseline)


def feature_drift(recent: DataFrame, w: Windows, alpha: float = 0.05) -> DataFrame:
    long = drift.long_format(drift_input(recent, w), schemas.MODEL_FEATURES)
    return drift.ks_test(long, ["feature"], alpha=alpha)


def as_of_date(value) -> dt.date:
    return as_date(value) or DEFAULT_AS_OF


def ks_drift(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, alpha: float = 0.05) -> DataFrame:
    """Per model feature: KS test of this week's approaches against the
    previous 90 days of the latest-per-asteroid table."""
    w = Windows(as_of_date(as_of))
    return feature_drift(recent_features(tables.approach_log(spark, root), w), w, alpha)


def drift_summary(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, drift_share: float = 0.5, alert_threshold: float = 0.5
) -> DataFrame:
    """Tested and drifted features, drifted share, dataset drift and alert."""
    return drift.drift_summary(ks_drift(spark, root, as_of), drift_share, alert_threshold)


def approx_ks_drift(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, bins: int = 500) -> DataFrame:
    """Binned estimate of each feature's KS statistic, same windows as ks_drift."""
    w = Windows(as_of_date(as_of))
    wide = drift_input(recent_features(tables.approach_log(spark, root), w), w)
    return drift.approx_ks_statistic(wide, schemas.MODEL_FEATURES, bins=bins)


def data_quality(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Quality of the last seven days of features: rows, NULL cells,
    duplicates, NULL ratio, health."""
    w = Windows(as_of_date(as_of))
    current = between_days(features_as_of(tables.approach_log(spark, root), w.as_of), *w.current)
    return quality.data_quality(current, schemas.QUALITY_COLUMNS)


def data_quality_daily(spark: SparkSession, root: str) -> DataFrame:
    """The quality check per approach day over the whole feature table."""
    feats = ft.build_feature_table(tables.approach_log(spark, root))
    return quality.data_quality(feats, schemas.QUALITY_COLUMNS, by=["close_approach_date"])


def recent_scores(preds_log: DataFrame, as_of) -> DataFrame:
    w = Windows(as_of_date(as_of))
    table = pops.prediction_table(preds_log, w.as_of, ["predicted_hazardous", "hazard_probability"])
    return table.where(F.col("close_approach_date") >= date_lit(w.current[0]))


def prediction_distribution(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Count, mean and spread of recent hazard probabilities and the share
    predicted hazardous."""
    return pops.score_distribution(recent_scores(tables.prediction_log(spark, root), as_of))


def prediction_distribution_daily(spark: SparkSession, root: str) -> DataFrame:
    """The score distribution per approach day over the whole prediction table."""
    table = pops.prediction_table(tables.prediction_log(spark, root), None, ["predicted_hazardous", "hazard_probability"])
    return pops.score_distribution(table, by=["close_approach_date"])


def lagged_predictions(preds_log: DataFrame, w: Windows) -> DataFrame:
    start, end = w.lagged
    table = pops.prediction_table(preds_log, w.as_of, ["predicted_hazardous", "hazard_probability"])
    return table.where(F.col("close_approach_date").between(date_lit(start), date_lit(end)))


def lagged_pairs(features: DataFrame, preds_log: DataFrame, w: Windows) -> DataFrame:
    """Month-old predictions joined to the labels now known for the same approaches."""
    labels = between_days(features, *w.lagged).select(*schemas.APPROACH_KEYS, schemas.LABEL)
    preds = lagged_predictions(preds_log, w).select(*schemas.APPROACH_KEYS, "predicted_hazardous", "hazard_probability")
    return preds.join(labels, schemas.APPROACH_KEYS).select(
        *schemas.APPROACH_KEYS, "predicted_hazardous", "hazard_probability", schemas.LABEL
    )


def lagged_prediction_labels(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    w = Windows(as_of_date(as_of))
    features = ft.build_feature_table(ft.ingested_before(tables.approach_log(spark, root), w.as_of), [schemas.LABEL])
    return lagged_pairs(features, tables.prediction_log(spark, root), w)


def performance(
    pairs: DataFrame,
    by: Sequence[str] = (),
    label: str = schemas.LABEL,
    predicted: str = "predicted_hazardous",
    probability: str = "hazard_probability",
) -> DataFrame:
    """n_evaluated, f1, precision, recall and roc_auc of prediction/label pairs,
    one row or one per group ``by``; all four metrics NULL when there is nothing
    to evaluate. A missing class or probability leaves a pair out of the metrics
    that need it."""
    by = list(by)
    pairs = materialize(pairs)
    n = pairs.groupBy(*by).agg(F.count(F.lit(1)).alias("n_evaluated"))
    conf = metrics.confusion(pairs.where(F.col(predicted).isNotNull()), label, predicted, by).select(
        *by, "f1", "precision", "recall"
    )
    auc = metrics.roc_auc(pairs, label, probability, by).select(*by, "roc_auc")
    if by:
        # Groups are few; a null group is one, too.
        for part in (conf, auc):
            theirs = part.select(*[F.col(c).alias(f"_{c}") if c in by else F.col(c) for c in part.columns])
            same = functools.reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by])
            n = n.join(theirs, same, "left").drop(*[f"_{c}" for c in by])
        zero = {c: F.coalesce(c, F.lit(0.0)) for c in ("f1", "precision", "recall")}
        return n.select(*by, "n_evaluated", *[v.alias(c) for c, v in zero.items()], "roc_auc")
    # Each side is one global aggregate row, so these joins pair single rows.
    row = (
        n.withColumn("_k", F.lit(1))
        .join(conf.withColumn("_k", F.lit(1)), "_k", "left")
        .join(auc.withColumn("_k", F.lit(1)), "_k", "left")
    )
    empty = F.col("n_evaluated") == 0
    return row.select(
        "n_evaluated",
        *[F.when(~empty, F.col(c)).alias(c) for c in ("f1", "precision", "recall", "roc_auc")],
    )


def lagged_performance(
    spark: SparkSession,
    root: str,
    as_of=DEFAULT_AS_OF,
    keys: Sequence[str] = tuple(schemas.APPROACH_KEYS),
    label: str = schemas.LABEL,
    predicted: str = "predicted_hazardous",
    probability: str = "hazard_probability",
    labels: DataFrame | None = None,
) -> DataFrame:
    """Accuracy of month-old predictions against the labels now known, or
    against other ``labels`` with the columns ``keys`` and ``label``."""
    if labels is None:
        return performance(lagged_prediction_labels(spark, root, as_of), (), label, predicted, probability)
    scores = lagged_predictions(tables.prediction_log(spark, root), Windows(as_of_date(as_of)))
    return performance(scores.join(labels.select(*keys, label), list(keys)), (), label, predicted, probability)


def labelled_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The whole prediction table joined to the whole feature table's labels."""
    table = pops.prediction_table(
        tables.prediction_log(spark, root), None, ["model_version", "predicted_hazardous", "hazard_probability"]
    )
    labels = ft.build_feature_table(tables.approach_log(spark, root), [schemas.LABEL])
    return table.join(labels, schemas.APPROACH_KEYS)


def classification_metrics_by_version(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and class-1 metrics of stored predictions per model version."""
    pairs = labelled_predictions(spark, root).where(F.col("predicted_hazardous").isNotNull())
    return metrics.confusion(pairs, schemas.LABEL, "predicted_hazardous", by=["model_version"])


def roc_auc_by_version(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC area of stored probabilities per model version."""
    return metrics.roc_auc(labelled_predictions(spark, root), schemas.LABEL, "hazard_probability", by=["model_version"])


def decision_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Per model version, the probability threshold that would have served it best,
    beside the F1 of the usual 0.5: hazardous asteroids are rare."""
    return metrics.best_threshold(labelled_predictions(spark, root), schemas.LABEL, "hazard_probability", by=["model_version"])


def approx_roc_auc_by_version(spark: SparkSession, root: str) -> DataFrame:
    """Binned ROC area of stored probabilities per model version."""
    return metrics.approx_roc_auc(
        labelled_predictions(spark, root), schemas.LABEL, "hazard_probability", by=["model_version"]
    )


def approx_feature_quantiles(
    spark: SparkSession, root: str, quantiles: tuple[float, ...] = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
) -> DataFrame:
    """Approximate quantiles of every model feature over the whole feature
    table (rank error at most 1/10,000 of n), with exact value counts."""
    feats = ft.build_feature_table(tables.approach_log(spark, root))
    long = drift.long_format(feats.withColumn("side", F.lit("all")), schemas.MODEL_FEATURES)
    agg = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", list(quantiles), 10000).alias("_q")
    )
    all_features = spark.createDataFrame([(f,) for f in schemas.MODEL_FEATURES], "feature string")
    full = all_features.join(agg, "feature", "left")
    entries = F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("quantile"), F.col("_q").alias("value"))
    return full.select(
        "feature",
        F.coalesce("n", F.lit(0)).alias("n"),
        F.inline(F.when(F.col("_q").isNotNull(), entries).otherwise(
            F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("quantile"), F.array(*[F.lit(None).cast("double") for _ in quantiles]).alias("value"))
        )),
    ).select("feature", "quantile", "n", "value")


# ---------------------------------------------------------------- the weekly run


def _metric_rows(one_row: DataFrame, names: dict[str, str]) -> DataFrame:
    """Unpivot a one-row frame into (metric, value) rows; booleans as 1/0,
    NULL values dropped."""
    cols = [F.struct(F.lit(m).alias("metric"), F.col(c).cast("double").alias("value")) for m, c in names.items()]
    return one_row.select(F.inline(F.array(*cols))).where(F.col("value").isNotNull())


def monitoring_metrics(log: DataFrame, preds_log: DataFrame, as_of, alpha: float = 0.05) -> tuple[DataFrame, DataFrame]:
    """(metric rows, per-feature drift rows) of one monitoring run."""
    w = Windows(as_of_date(as_of))
    recent = recent_features(log, w)
    dq = quality.data_quality(between_days(recent, *w.current), schemas.QUALITY_COLUMNS)
    tests = materialize(feature_drift(recent, w, alpha))
    summary = drift.drift_summary(tests)
    dist = pops.score_distribution(recent_scores(preds_log, w.as_of))
    lagged = lagged_predictions(preds_log, w)
    perf = performance(lagged_pairs(recent, preds_log, w))
    perf = perf.where(lagged.exists())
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
    start = w.as_of - dt.timedelta(days=w.current_days)
    framed = rows.select(
        date_lit(w.as_of).alias("run_date"),
        date_lit(start).alias("window_start"),
        date_lit(w.as_of).alias("window_end"),
        "metric",
        "value",
    )
    return framed, tests.withColumn("run_date", date_lit(w.as_of))


def monitoring_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, store: FeatureStore | None = None) -> DataFrame:
    """The weekly monitoring run: metric rows go to the monitoring table,
    per-feature drift rows to the drift table (a rerun replaces both); the ``alert`` metric
    is 1 when at least half the tested features drifted."""
    store = store or FeatureStore.fresh(spark, "monitoring")
    rows, tests = monitoring_metrics(tables.approach_log(spark, root), tables.prediction_log(spark, root), as_of)
    store.drift.upsert(tests)
    store.monitoring.upsert(rows)
    return store.monitoring.read().where(F.col("run_date") == date_lit(as_of_date(as_of)))


def events_value_drift(spark: SparkSession, root: str, as_of="2024-01-31", alpha: float = 0.05) -> DataFrame:
    """KS drift of event values per event type: last week against the 90 days before."""
    t = as_of_date(as_of)
    events = tables.read_table(spark, root, "events").select("event_type", "ts", "value")
    day = F.to_date("ts")
    side = (
        F.when((day >= date_lit(t - dt.timedelta(days=7))) & (day < date_lit(t)), F.lit(drift.CURRENT))
        .when((day >= date_lit(t - dt.timedelta(days=97))) & (day < date_lit(t - dt.timedelta(days=7))), F.lit(drift.REFERENCE))
    )
    long = events.select(
        F.col("event_type").alias("feature"), side.alias("side"), F.col("value").cast("double").alias("value")
    ).where(F.col("side").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value") & F.col("feature").isNotNull())
    return drift.ks_test(long, ["feature"], alpha=alpha)
