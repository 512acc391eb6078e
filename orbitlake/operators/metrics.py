"""Classification metrics against labels: confusion counts, class-1
precision/recall/F1, and the exact area under the ROC curve.

All metrics take an optional ``by`` list, so one pass serves every model
version, day or segment. A zero denominator gives 0 for precision, recall
and F1; the ROC area is NULL unless both classes occur.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitlake.operators.ranking import running_totals
from orbitlake.sources.store import materialize


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion(df: DataFrame, label: str, predicted: str, by: Sequence[str] = ()) -> DataFrame:
    """tp, fp, tn, fn, accuracy, precision, recall and f1 of class 1."""
    y, p = F.col(label), F.col(predicted)
    counts = df.groupBy(*by).agg(
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 0)).alias("tn"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
    )
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return counts.select(
        *by,
        "tp",
        "fp",
        "tn",
        "fn",
        F.try_divide((tp + tn).cast("double"), (tp + fp + tn + fn).cast("double")).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def _auc_from_counts(counts: DataFrame, by: list[str], parts: int | None = None) -> DataFrame:
    """counts: one row per (by, score) with pos and neg. Exact area with
    ties counting half: sum(pos * (neg_below + neg / 2)) / (P * N)."""
    cum = running_totals(counts, by, "score", ["neg"], parts)
    part = F.col("pos").cast("double") * ((F.col("cum_neg") - F.col("neg")).cast("double") + F.col("neg") / F.lit(2.0))
    agg = cum.groupBy(*by).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum(part).alias("_u")
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_u") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
    )
    return agg.select(*by, "positives", "negatives", auc.alias("roc_auc"))


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = (), parts: int | None = None) -> DataFrame:
    """Exact ROC area per group: positives, negatives, roc_auc. Rows with a
    NULL or NaN score or label are ignored."""
    by = list(by)
    s = F.col(score).cast("double")
    rows = df.where(s.isNotNull() & ~F.isnan(s) & F.col(label).isNotNull())
    counts = rows.groupBy(*by, s.alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    return _auc_from_counts(counts, by, parts)


def best_threshold(df: DataFrame, label: str, score: str, by: Sequence[str] = (), default: float = 0.5) -> DataFrame:
    """Per group, the score from which on calling a row class 1 gives the highest
    F1 (of equal ones the highest score), its f1, precision and recall, and the F1
    at ``default``. Every distinct score is tried. Rows with a NULL or NaN score or
    label are ignored; without positive labels there is no threshold."""
    by = list(by)
    s = F.col(score).cast("double")
    known = df.where(s.isNotNull() & ~F.isnan(s) & F.col(label).isin(0, 1))
    counts = known.groupBy(*by, s.alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    cum = running_totals(counts, by, "score", ["pos", "neg"])
    tp = F.col("tot_pos") - F.col("cum_pos") + F.col("pos")
    called = tp + F.col("tot_neg") - F.col("cum_neg") + F.col("neg")
    tried = F.struct(
        _ratio(2 * tp, called + F.col("tot_pos")).alias("f1"),
        F.col("score").alias("threshold"),
        _ratio(tp, called).alias("precision"),
        _ratio(tp, F.col("tot_pos")).alias("recall"),
    )
    above = F.col("score") >= default
    found = cum.groupBy(*by).agg(
        F.sum(F.col("pos") + F.col("neg")).alias("rows"),
        F.sum("pos").alias("_positives"),
        F.sum(F.when(above, F.col("pos")).otherwise(0)).alias("_tp"),
        F.sum(F.when(above, F.col("pos") + F.col("neg")).otherwise(0)).alias("_called"),
        F.max(tried).alias("_best"),
    )
    best = [F.when(F.col("_positives") > 0, F.col(f"_best.{c}")).alias(c) for c in ("threshold", "f1", "precision", "recall")]
    return found.select(*by, "rows", *best, _ratio(2 * F.col("_tp"), F.col("_called") + F.col("_positives")).alias("default_f1"))


def approx_roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = (), bins: int = 500) -> DataFrame:
    """ROC area from binned scores, at most about 1 / ``bins`` off.

    Bins are cut at approximate quantiles of each class of each group, so
    apart from one repeated score a bin holds at most 1 / bins of either
    class, however close together the scores lie. Pairs in one bin count
    half. The edges (groups x 2 x bins) and the binned counts are small.
    """
    by = list(by)
    s = F.col(score).cast("double")
    rows = df.where(s.isNotNull() & ~F.isnan(s) & F.col(label).isin(0, 1))
    rows = materialize(rows.select(*by, s.alias("_score"), F.col(label).alias("_label")))
    probs = [i / bins for i in range(1, bins)]
    cuts = rows.groupBy(*by, "_label").agg(F.percentile_approx("_score", probs, 10 * bins).alias("cuts"))
    edges = {0.0} | {r[0] for r in cuts.select(F.explode("cuts")).distinct().collect()}
    splits = [float("-inf"), *sorted(e for e in edges if math.isfinite(e)), float("inf")]
    binned = Bucketizer(splits=splits, inputCol="_score", outputCol="score").transform(rows)
    counts = binned.groupBy(*by, "score").agg(
        F.count_if(F.col("_label") == 1).alias("pos"), F.count_if(F.col("_label") == 0).alias("neg")
    )
    return _auc_from_counts(counts, by)
