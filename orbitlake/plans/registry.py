"""Registry queries: who is champion, and what the promotion gate decides."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orbitlake.functions.values import as_date
from orbitlake.operators import registry as reg
from orbitlake.sources import tables
from orbitlake.sources.store import FeatureStore


@dataclass(frozen=True)
class Champion:
    version: int
    training_cutoff: dt.date | None
    f1: float | None


def midnight(day) -> dt.datetime:
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def registry_tables(spark: SparkSession, root: str, store: FeatureStore | None = None) -> tuple[DataFrame, DataFrame]:
    """(model runs, alias events) of the folder and, with a store, those that
    its training jobs have added."""
    runs, aliases = tables.model_runs(spark, root), tables.model_aliases(spark, root)
    if store is None:
        return runs, aliases
    return runs.unionByName(store.model_runs.read()), aliases.unionByName(store.model_aliases.read())


def current_champion(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The champion at ``as_of`` (default: after every event), one row or none."""
    return reg.current_champion(tables.model_runs(spark, root), tables.model_aliases(spark, root), as_of)


def resolve_champion(
    spark: SparkSession, root: str, as_of: dt.datetime | None = None, store: FeatureStore | None = None
) -> Champion | None:
    """Resolve the champion once, so version and cutoff always agree."""
    row = reg.current_champion(*registry_tables(spark, root, store), as_of).first()
    if row is None:
        return None
    return Champion(int(row["model_version"]), row["training_cutoff"], row["f1"])


def champion_gate(
    spark: SparkSession, root: str, metric: str = "f1", auto_promote: bool = True, force: bool = False
) -> DataFrame:
    """Per recorded run, whether the gate would promote it over the champion of that moment."""
    return reg.champion_gate(tables.model_runs(spark, root), tables.model_aliases(spark, root), metric, auto_promote, force)


def champion_history_replay(spark: SparkSession, root: str, metric: str = "f1") -> DataFrame:
    """Every recorded run replayed through the automatic gate in training order."""
    return reg.replay_promotions(tables.model_runs(spark, root), metric)
