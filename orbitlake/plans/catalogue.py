"""Jobs that use each asteroid's newest landed catalogue record."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orbitlake import schemas
from orbitlake.functions.features import with_derived_features
from orbitlake.operators import feature_table as ft
from orbitlake.operators import model as mdl
from orbitlake.operators import revisions
from orbitlake.operators.latest import latest_per_key
from orbitlake.plans.ingest import write_batch
from orbitlake.plans.registry import resolve_champion
from orbitlake.plans.training import champion_model
from orbitlake.sources import tables
from orbitlake.sources.store import FeatureStore, materialize


def catalogue_refresh(spark: SparkSession, root: str, store: FeatureStore | None = None) -> DataFrame:
    """Bring stored feature rows up to date with newer catalogue records, since
    labels and orbits are revised later, and return the rows that changed.

    Both feature tables are updated; a second run finds nothing to change. Rows
    that the approach log does not hold stay as they are. Without a store, one is
    built from the log first."""
    log = tables.approach_log(spark, root)
    if store is None:
        store = FeatureStore.fresh(spark, "refresh")
        store.features.upsert(ft.build_feature_table(log))
        store.latest.upsert(ft.build_latest_table(store.features.read()))
    versions = ft.latest_versions(ft.valid_log(log).select(*schemas.APPROACH_KEYS, "ingested_at", "batch_id")).drop("batch_id")
    stored = store.features.read().select(*schemas.PARSED_COLUMNS).join(versions, schemas.APPROACH_KEYS)
    found = revisions.catalogue_records(tables.browse_pages(spark, root), tables.lookups(spark, root), *revisions.description_columns())
    newest = latest_per_key(found, ["asteroid_id"], ["fetched_at", *revisions.ORDER])
    changed = with_derived_features(revisions.refreshed(stored, newest))
    changed = materialize(changed.select(*schemas.FEATURE_TABLE_COLUMNS, "label_changed"))
    write_batch(spark, changed, store)
    return changed


def future_approach_scores(
    spark: SparkSession, root: str, start: dt.date | str = "2026-01-01", store: FeatureStore | None = None
) -> DataFrame:
    """Early warning: the champion's score of every Earth approach from ``start``
    on that landed pages and lookups list. Ingest keeps only an object's first."""
    parsed = revisions.listed_approaches(tables.browse_pages(spark, root), tables.lookups(spark, root), start)
    rows = ft.feature_rows(ft.passes_validation(parsed))
    champion = resolve_champion(spark, root, store=store)
    scored = mdl.score(champion_model(spark, root, store, champion), rows, str(champion.version) if champion else None)
    return scored.select(
        "asteroid_id",
        "name",
        "close_approach_date",
        "relative_velocity_kmh",
        "miss_distance_km",
        "predicted_hazardous",
        "hazard_probability",
        "model_version",
    )
