"""Audits of stored scores: what they were based on, what has changed since,
and how model versions compare."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitlake import schemas
from orbitlake.functions.features import with_derived_features
from orbitlake.functions.values import utc_date
from orbitlake.operators import asof
from orbitlake.operators import feature_table as ft
from orbitlake.operators import landing as lops
from orbitlake.operators import predictions as pops
from orbitlake.plans.monitoring import performance
from orbitlake.plans.registry import resolve_champion
from orbitlake.plans.training import champion_model, store_scores
from orbitlake.sources import tables
from orbitlake.sources.store import FeatureStore, materialize

KEYS = schemas.APPROACH_KEYS
#: The stored model inputs; the derived ones follow from them.
INPUTS = schemas.RAW_FEATURES + schemas.ORBITAL_FEATURES


def with_known_features(scores: DataFrame, log: DataFrame) -> DataFrame:
    """``scores`` with ``then`` and ``revised``.

    ``then`` holds the model inputs that the feature table had for the approach
    when it was scored, or null; a scoring run reads all that its UTC day
    ingested. ``revised`` tells whether any input is another today (null equals
    null), and is null without inputs."""
    dated = scores.withColumn("day", utc_date(F.col("scored_at")))
    known = asof.known_on(dated, log, INPUTS)
    changed = ~F.col("then.row").eqNullSafe(F.col("now.row"))
    known = known.select(*KEYS, "day", "then", F.when(F.col("then").isNotNull(), changed).alias("revised"))
    return dated.join(known, [*KEYS, "day"], "left").drop("day")


def scored_feature_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The features behind every stored score as they stood when it was made,
    with the log row they come from, and whether they have been revised since."""
    scores = tables.prediction_log(spark, root).select(*KEYS, "scored_at", "model_version", "hazard_probability")
    known = with_known_features(scores.dropDuplicates([*KEYS, "scored_at"]), tables.approach_log(spark, root))
    flat = known.select(*scores.columns, "revised", "then.batch_id", "then.ingested_at", "then.row.*")
    return with_derived_features(flat).select(
        *scores.columns, "batch_id", "ingested_at", *schemas.MODEL_FEATURES, "revised"
    )


def rows_needing_scores(features: DataFrame, predictions: DataFrame, log: DataFrame) -> DataFrame:
    """Feature rows whose stored score is missing or stale, with the first
    ``reason`` that applies: never_scored, no_score, no_features or revised."""
    scores = predictions.select(*KEYS, "scored_at", "hazard_probability")
    p = F.col("hazard_probability")
    stale = (
        F.when(p.isNull() | F.isnan(p), "no_score").when(F.col("then").isNull(), "no_features").when(F.col("revised"), "revised")
    )
    judged = with_known_features(scores, log).select(*KEYS, F.coalesce(stale, F.lit("current")).alias("reason"))
    found = features.join(judged, KEYS, "left").withColumn("reason", F.coalesce("reason", F.lit("never_scored")))
    return found.where(F.col("reason") != "current")


def scoring_catch_up(spark: SparkSession, root: str, store: FeatureStore | None = None) -> DataFrame:
    """Score every approach that was never scored, or whose features have been
    revised since, with the champion, and store the scores.

    An older champion's score alone is no reason. A second run finds nothing, and
    then no model is loaded and nothing is written. Without a store, one is built
    from the prediction log first."""
    if store is None:
        store = FeatureStore.fresh(spark, "catch-up")
        store.predictions.upsert(pops.prediction_table(tables.prediction_log(spark, root)))
    log = tables.approach_log(spark, root)
    rows = materialize(rows_needing_scores(ft.build_feature_table(log), store.predictions.read(), log))
    if rows.isEmpty():
        none = spark.createDataFrame([], schemas.PREDICTION_LOG_SCHEMA).withColumn("reason", F.lit(""))
        return none.select(*KEYS[:1], "name", KEYS[1], "first_observation_date", "reason", *schemas.PREDICTION_OUTPUTS)
    champion = resolve_champion(spark, root, store=store)
    # The scores know every row of the log, also one stamped ahead of this clock.
    newest = log.agg(F.max("ingested_at").alias("t")).first()["t"]
    scored_at = F.greatest(F.current_timestamp(), F.lit(newest))
    return store_scores(store, rows, champion_model(spark, root, store, champion), champion, scored_at)


def version_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of model versions on the approaches that both scored.

    The scores of an approach, one per version, are gathered and paired there,
    so the log is never joined to itself; pairs are counted before they move."""
    log = tables.prediction_log(spark, root).select(*KEYS, "model_version", "predicted_hazardous", "scored_at")
    scores = pops.latest_per_key(log, [*KEYS, "model_version"], ["scored_at"]).where("predicted_hazardous IS NOT NULL")
    one = F.struct(F.col("model_version").alias("version"), (F.col("predicted_hazardous") == 1).alias("hazardous"))
    by_approach = scores.groupBy(*KEYS).agg(F.sort_array(F.collect_list(one)).alias("scores")).where(F.size("scores") > 1)
    labels = ft.build_feature_table(tables.approach_log(spark, root), [schemas.LABEL])
    later = F.transform("scores", lambda a, i: F.transform(
        F.filter("scores", lambda _, j: j > i), lambda b: F.struct(a.alias("a"), b.alias("b"))
    ))
    pairs = by_approach.join(labels, KEYS).select(
        (F.col(schemas.LABEL) == 1).alias("y"), F.explode(F.flatten(later)).alias("pair")
    ).select("y", F.col("pair.a.version").alias("version_a"), F.col("pair.b.version").alias("version_b"),
             F.col("pair.a.hazardous").alias("a"), F.col("pair.b.hazardous").alias("b"))
    y, a, b = F.col("y"), F.col("a"), F.col("b")

    def f1(found):
        """2 tp / (2 tp + fp + fn): the last two are what differs from the label."""
        both = 2 * F.count_if(found & y)
        return F.coalesce(F.try_divide(both.cast("double"), (both + F.count_if(found != y)).cast("double")), F.lit(0.0))

    return pairs.groupBy("version_a", "version_b").agg(
        F.count(F.lit(1)).alias("common"),
        F.count_if((a == y) & (b == y)).alias("both_right"),
        F.count_if((a == y) & (b != y)).alias("only_a_right"),
        F.count_if((a != y) & (b == y)).alias("only_b_right"),
        F.count_if((a != y) & (b != y)).alias("both_wrong"),
        f1(a).alias("f1_a"),
        f1(b).alias("f1_b"),
    )


def hazard_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every rescoring that turned an approach from safe to hazardous or back,
    with the score before it."""
    log = tables.prediction_log(spark, root).where("predicted_hazardous IS NOT NULL")
    distinct = log.dropDuplicates([*KEYS, "scored_at"])
    return pops.class_changes(distinct)


def catalogue_label_performance(
    spark: SparkSession,
    root: str,
    keys: Sequence[str] = ("asteroid_id",),
    label: str = schemas.LABEL,
    predicted: str = "predicted_hazardous",
    probability: str = "hazard_probability",
    labels: DataFrame | None = None,
) -> DataFrame:
    """All stored predictions against the newest catalogue label of their
    asteroid, for new and known objects apart (``source``). Other ``labels``,
    with the columns ``keys`` and ``label``, may take the catalogue's place."""
    if labels is None:
        labels = lops.newest_flags(tables.browse_pages(spark, root), tables.lookups(spark, root))
    scores = pops.prediction_table(tables.prediction_log(spark, root), None, ["source", predicted, probability])
    pairs = scores.join(labels.select(*keys, label), list(keys))
    return performance(pairs, by=["source"], label=label, predicted=predicted, probability=probability)
