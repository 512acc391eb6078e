"""Prediction-table queries behind the dashboard and the scoring audit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orbitlake import schemas
from orbitlake.functions.display import hazard_percent, status_label
from orbitlake.functions.values import as_date, date_lit, strict_date
from orbitlake.operators import feature_table as ft
from orbitlake.operators import predictions as pops
from orbitlake.operators.latest import latest_per_key
from orbitlake.operators.registry import param
from orbitlake.plans.defaults import DEFAULT_AS_OF
from orbitlake.plans.registry import resolve_champion
from orbitlake.sources import tables
from orbitlake.sources.store import FeatureStore


def provenance_tag(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """Tag every feature row ``model_prediction`` when its object was first
    observed after the training cutoff of model ``version`` (default: the
    current champion), else ``nasa_catalog``."""
    runs = tables.model_runs(spark, root)
    if version is None:
        champ = resolve_champion(spark, root)
        cutoff = champ.training_cutoff if champ else None
    else:
        row = runs.where(F.col("model_version") == version).select(
            strict_date(param(F.col("params"), "training_cutoff")).alias("c")
        ).first()
        cutoff = row["c"] if row else None
    feats = ft.build_feature_table(tables.approach_log(spark, root), ["first_observation_date"])
    return feats.select(
        "asteroid_id",
        "close_approach_date",
        "first_observation_date",
        pops.provenance(F.col("first_observation_date"), F.lit(cutoff).cast("date")).alias("source"),
    )


def prediction_store_upsert(
    spark: SparkSession, root: str, day=DEFAULT_AS_OF, store: FeatureStore | None = None
) -> DataFrame:
    """Apply the scoring output of ``day`` to the prediction table stored
    from everything scored before it, and return the merged table."""
    day = as_date(day)
    log = tables.prediction_log(spark, root)
    if store is None:
        store = FeatureStore.fresh(spark, "predictions")
        store.predictions.upsert(pops.prediction_table(log, day))
    batch = pops.scored_before(log, day + dt.timedelta(days=1)).where(
        F.col("scored_at") >= F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))
    )
    store.predictions.upsert(latest_per_key(batch, schemas.APPROACH_KEYS, ["scored_at"]))
    return store.predictions.read()


def scoring_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per scoring day: rows scored, new and known objects, hazardous predictions."""
    return pops.scoring_summary(tables.prediction_log(spark, root))


def dashboard_summary(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Headline numbers of a date range (default: all history), with the
    champion's version and cutoff, in one pass over the prediction table."""
    table = pops.prediction_table(
        tables.prediction_log(spark, root), None, ["predicted_hazardous", "hazard_probability", "source"]
    )
    day = F.col("close_approach_date")
    in_range = F.lit(True)
    if start is not None:
        in_range = in_range & (day >= date_lit(start))
    if end is not None:
        in_range = in_range & (day <= date_lit(end))
    p = F.col("hazard_probability")
    agg = table.agg(
        F.count_if(in_range).alias("total"),
        F.count_if(in_range & (F.col("predicted_hazardous") == 1)).alias("hazardous"),
        F.count_if(in_range & (F.col("predicted_hazardous") == 0)).alias("safe"),
        F.count_if(in_range & (F.col("source") == pops.MODEL_PREDICTION)).alias("new_objects"),
        F.avg(F.when(in_range, p)).alias("mean_probability"),
        F.min(day).alias("_first"),
        F.max(day).alias("_last"),
    )
    champ = resolve_champion(spark, root)
    return agg.select(
        "total",
        "hazardous",
        "safe",
        "new_objects",
        "mean_probability",
        F.lit(champ.version if champ else None).cast("bigint").alias("champion_version"),
        F.lit(champ.training_cutoff if champ else None).cast("date").alias("champion_cutoff"),
        F.coalesce(F.datediff("_last", "_first") + 1, F.lit(0)).cast("int").alias("history_days"),
    )


def top_hazard_approaches(spark: SparkSession, root: str, k: int = 10, start=None, end=None) -> DataFrame:
    """The k approaches most likely hazardous in a date range (default: all)."""
    table = pops.in_date_range(
        pops.prediction_table(tables.prediction_log(spark, root), None, ["name", "hazard_probability"]), start, end
    )
    order = [F.desc("hazard_probability"), F.asc("asteroid_id"), F.asc("close_approach_date")]
    top = table.where(F.col("hazard_probability").isNotNull()).orderBy(*order).limit(k)
    # k rows: ranking them needs no partitioning.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "asteroid_id",
        "close_approach_date",
        "name",
        "hazard_probability",
    )


def ranked_report(preds: DataFrame, k: int | None = None) -> DataFrame:
    """Dashboard rows sorted by probability, with display columns."""
    ordered = preds.orderBy(F.desc_nulls_last("hazard_probability"), *schemas.APPROACH_KEYS)
    if k is not None:
        ordered = ordered.limit(k)
    return ordered.select(
        F.col("name").alias("Asteroid"),
        F.col("close_approach_date").alias("Close Approach"),
        F.to_date("first_observation_date").alias("Discovered"),
        status_label(F.col("predicted_hazardous")).alias("Status"),
        hazard_percent(F.col("hazard_probability")).alias("Hazard %"),
        F.col("source").alias("Source"),
        F.col("asteroid_id").alias("ID"),
    )


def ranked_report_query(spark: SparkSession, root: str, start=None, end=None, k: int | None = None) -> DataFrame:
    """Dashboard rows of a date range (default: all history), ranked by
    probability with display columns; ``k`` keeps the top rows."""
    table = pops.in_date_range(pops.prediction_table(tables.prediction_log(spark, root)), start, end)
    return ranked_report(table, k)


def dashboard_job(spark: SparkSession, root: str, start=None, end=None, k: int | None = None) -> tuple[DataFrame, DataFrame]:
    """What the dashboard shows for a range or all history: the headline
    summary and the ranked rows."""
    return dashboard_summary(spark, root, start, end), ranked_report_query(spark, root, start, end, k)
