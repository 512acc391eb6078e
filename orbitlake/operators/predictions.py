"""Operators over the prediction log and the keyed prediction table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitlake import schemas
from orbitlake.functions.values import date_lit, utc_date, utc_midnight
from orbitlake.operators.latest import latest_per_key

MODEL_PREDICTION = "model_prediction"
CATALOG = "nasa_catalog"


def scored_before(log: DataFrame, day: str | dt.date | None) -> DataFrame:
    return log if day is None else log.where(F.col("scored_at") < utc_midnight(day))


def prediction_table(
    log: DataFrame, as_of: str | dt.date | None = None, columns: Sequence[str] | None = None
) -> DataFrame:
    """Per (asteroid_id, close_approach_date), the latest-scored row (among
    rows scored before ``as_of`` when given); exact repeats count once.

    ``columns`` limits the carried columns to what the caller reads: the
    winning row travels through the shuffle as one struct, which column
    pruning cannot see into."""
    rows = scored_before(log, as_of)
    if columns is not None:
        keep = [*schemas.APPROACH_KEYS, "scored_at", *[c for c in columns if c not in (*schemas.APPROACH_KEYS, "scored_at")]]
        rows = rows.select(*keep)
    return latest_per_key(rows, schemas.APPROACH_KEYS, ["scored_at"])


def score_distribution(preds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """n_predictions, mean and sample standard deviation of the probability,
    and the share predicted hazardous."""
    p = F.col("hazard_probability")
    agg = preds.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_predictions"),
        F.avg(p).alias("mean_proba"),
        F.stddev_samp(p).alias("std_proba"),
        F.count_if(F.col("predicted_hazardous") == 1).alias("_hazardous"),
    )
    return agg.select(
        *by,
        "n_predictions",
        "mean_proba",
        "std_proba",
        F.try_divide(F.col("_hazardous").cast("double"), F.col("n_predictions").cast("double")).alias("pct_hazardous"),
    )


def provenance(first_observed: Column, cutoff: Column) -> Column:
    """``model_prediction`` when the object was first observed strictly after
    the training cutoff, else ``nasa_catalog`` (also when either is NULL)."""
    return F.when(first_observed > cutoff, F.lit(MODEL_PREDICTION)).otherwise(F.lit(CATALOG))


def in_date_range(df: DataFrame, start, end, col: str = "close_approach_date") -> DataFrame:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= date_lit(start))
    if end is not None:
        cond = cond & (F.col(col) <= date_lit(end))
    return df.where(cond)


def scoring_summary(log: DataFrame) -> DataFrame:
    """Per UTC scoring date: distinct rows scored, new and known objects, hazardous.

    Rows equal in (asteroid_id, close_approach_date, scored_at) are copies,
    so only that key is shuffled to drop repeats."""
    distinct = log.select(*schemas.PREDICTION_LOG_COLUMNS).dropDuplicates([*schemas.APPROACH_KEYS, "scored_at"])
    return distinct.groupBy(utc_date(F.col("scored_at")).alias("scoring_date")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("source") == MODEL_PREDICTION).alias("new_objects"),
        F.count_if(F.col("source") == CATALOG).alias("known_objects"),
        F.count_if(F.col("predicted_hazardous") == 1).alias("hazardous"),
    )


def class_changes(scores: DataFrame) -> DataFrame:
    """Scores whose class differs from that of the approach's score before.

    ``scores`` has one row per approach and scored_at. An approach has a score
    per scoring run at most, so its ordered part is small."""
    order = Window.partitionBy(*schemas.APPROACH_KEYS).orderBy("scored_at")
    before = {"scored_at": "previous_scored_at", "hazard_probability": "previous_probability", "model_version": "previous_version"}
    found = scores.select(
        *scores.columns,
        F.lag("predicted_hazardous").over(order).alias("_before"),
        *[F.lag(c).over(order).alias(name) for c, name in before.items()],
    ).where(F.col("predicted_hazardous") != F.col("_before"))
    return found.select(
        *schemas.APPROACH_KEYS,
        "scored_at",
        "name",
        "predicted_hazardous",
        "hazard_probability",
        "model_version",
        *before.values(),
    )
