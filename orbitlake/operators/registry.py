"""Model registry operators: champion resolution, the promotion gate and
its replay.

The registry is two small tables: training runs (version, run id, time,
params, metrics, importances) and alias events (alias, version, time). The
champion at a moment is the version named by the latest ``champion`` event
at or before it (ties: larger event_id). Registry windows run over all runs
in time order: the registry grows by one run per training job, not with the
data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitlake.functions.values import strict_date

CHAMPION = "champion"


def param(params: Column, key: str) -> Column:
    return F.get(F.filter(params, lambda p: p["key"] == key), 0)["value"]


def metric(metrics: Column, key: str) -> Column:
    return F.get(F.filter(metrics, lambda p: p["key"] == key), 0)["value"]


def champion_event(aliases: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """At most one row: the latest champion event at or before ``as_of``."""
    ev = aliases.where(F.col("alias") == CHAMPION)
    if as_of is not None:
        ev = ev.where(F.col("set_at") <= F.lit(as_of))
    best = ev.agg(F.max(F.struct("set_at", "event_id", "model_version")).alias("_e"))
    return best.where(F.col("_e").isNotNull()).select(
        F.col("_e.model_version").alias("model_version"), F.col("_e.set_at").alias("set_at")
    )


def current_champion(runs: DataFrame, aliases: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """model_version, set_at, run_id, trained_at, training_cutoff and f1 of
    the champion at ``as_of``; no row when there is none."""
    ev = champion_event(aliases, as_of)
    return ev.join(runs, "model_version", "left").select(
        "model_version",
        "set_at",
        "run_id",
        "trained_at",
        strict_date(param(F.col("params"), "training_cutoff")).alias("training_cutoff"),
        metric(F.col("metrics"), "f1").alias("f1"),
    )


def champion_gate(
    runs: DataFrame, aliases: DataFrame, metric_name: str = "f1", auto_promote: bool = True, force: bool = False
) -> DataFrame:
    """For each run as challenger: the champion of the moment it was trained
    (latest champion event strictly before trained_at), both metric values
    (0 when absent) and whether the gate promotes."""
    events = aliases.where(F.col("alias") == CHAMPION).select(
        F.col("set_at").alias("t"), F.lit(1).alias("kind"), F.col("event_id").alias("seq"), F.col("model_version").alias("champ"), F.lit(None).cast("bigint").alias("model_version")
    )
    challengers = runs.select(
        F.col("trained_at").alias("t"), F.lit(0).alias("kind"), F.col("model_version").alias("seq"), F.lit(None).cast("bigint").alias("champ"), "model_version"
    )
    timeline = Window.orderBy("t", "kind", "seq").rowsBetween(Window.unboundedPreceding, 0)
    asof = events.unionByName(challengers).select(
        "model_version", "kind", F.last("champ", ignorenulls=True).over(timeline).alias("champion_version")
    ).where(F.col("kind") == 0).drop("kind")
    score = F.coalesce(metric(F.col("metrics"), metric_name), F.lit(0.0))
    scores = runs.select("model_version", score.alias("_score"))
    with_champ = asof.join(scores, "model_version").join(
        scores.select(F.col("model_version").alias("champion_version"), F.col("_score").alias("champion_metric")),
        "champion_version",
        "left",
    )
    no_champ = F.col("champion_version").isNull()
    promote = F.lit(force) | (F.lit(auto_promote) & (no_champ | (F.col("_score") >= F.col("champion_metric"))))
    return with_champ.select(
        "model_version",
        "champion_version",
        F.col("_score").alias("challenger_metric"),
        F.when(~no_champ, F.col("champion_metric")).alias("champion_metric"),
        promote.alias("promote"),
    )


def replay_promotions(runs: DataFrame, metric_name: str = "f1") -> DataFrame:
    """Replay the automatic gate over all runs in training order.

    A run is promoted when there is no champion yet or its score is at least
    the champion's. The champion's score is then always the running maximum
    of the scores so far, so each decision is: score >= max of all earlier
    scores; the champion after a run is the last promoted run so far.
    """
    score = F.coalesce(metric(F.col("metrics"), metric_name), F.lit(0.0))
    order = Window.orderBy("trained_at", "model_version")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    scored = runs.select("model_version", "trained_at", score.alias("score"))
    decided = scored.withColumn("_best_before", F.max("score").over(earlier)).withColumn(
        "promoted", F.col("_best_before").isNull() | (F.col("score") >= F.col("_best_before"))
    )
    return decided.select(
        "model_version",
        "score",
        "promoted",
        F.last(F.when(F.col("promoted"), F.col("model_version")), ignorenulls=True).over(upto).alias("champion_after"),
    )
