"""Ingest jobs: landed responses and the approach log into the two feature tables.

Both tables are keyed: the feature table by (asteroid_id,
close_approach_date), the latest-per-asteroid table by asteroid_id. Every
job computes its batch once (checkpointed, so the two writes and the run log
reuse it) and upserts it, so replaying a job changes nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitlake import schemas
from orbitlake.functions.values import as_date
from orbitlake.operators import feature_table as ft
from orbitlake.operators import landing as lops
from orbitlake.operators import records
from orbitlake.plans.defaults import DEFAULT_AS_OF
from orbitlake.plans.landing import chosen_page_objects, latest_feed_day
from orbitlake.sources import landed, tables
from orbitlake.sources.store import FeatureStore, checkpoint_root, materialize

ONE_DAY = dt.timedelta(days=1)


@dataclass
class IngestResult:
    rows: DataFrame
    wrote: bool


def write_batch(spark: SparkSession, rows: DataFrame, store: FeatureStore, received: int | None = None) -> IngestResult:
    """Upsert feature rows into the feature table, then refresh the
    latest-per-asteroid table, then log the run. An empty batch writes
    nothing; if the first write fails the second is not attempted."""
    checkpoint_root(spark)
    rows = rows.select(*schemas.FEATURE_TABLE_COLUMNS).checkpoint(eager=True)
    if not store.features.upsert(rows):
        return IngestResult(rows, False)
    store.latest.upsert(ft.merge_latest(store.latest.read(), rows))
    summary = rows.agg(
        F.count(F.lit(1)).alias("rows_parsed"),
        F.count_if(F.col(schemas.LABEL) == 1).alias("hazardous_rows"),
        F.count_distinct("asteroid_id").alias("distinct_objects"),
    ).select(
        F.current_timestamp().alias("run_at"),
        F.lit(received).cast("bigint").alias("rows_received"),
        "rows_parsed",
        "hazardous_rows",
        "distinct_objects",
    )
    store.ingest_log.append(summary)
    return IngestResult(rows, True)


# ---------------------------------------------------------------- approach log


def feature_table_build(spark: SparkSession, root: str, store: FeatureStore | None = None) -> DataFrame:
    """The keyed feature table over the whole approach log, written to the store."""
    store = store or FeatureStore.fresh(spark, "features")
    store.features.upsert(ft.build_feature_table(tables.approach_log(spark, root)))
    return store.features.read()


def dedup_table_build(spark: SparkSession, root: str, store: FeatureStore | None = None) -> DataFrame:
    """The latest-per-asteroid table over the whole approach log, written to the store."""
    store = store or FeatureStore.fresh(spark, "latest")
    features = ft.build_feature_table(tables.approach_log(spark, root))
    store.latest.upsert(ft.build_latest_table(features))
    return store.latest.read()


def day_batch(log: DataFrame, day: dt.date | str) -> DataFrame:
    """Feature rows of the log rows ingested on ``day`` (UTC), latest version per key."""
    day = as_date(day)
    return ft.build_feature_table(ft.ingested_between(log, day, day + ONE_DAY))


def feature_table_upsert(
    spark: SparkSession, root: str, day: dt.date | str = DEFAULT_AS_OF, store: FeatureStore | None = None
) -> DataFrame:
    """Apply the batch ingested on ``day`` to the feature table stored from
    everything ingested before it, and return the merged table."""
    log = tables.approach_log(spark, root)
    if store is None:
        store = FeatureStore.fresh(spark, "upsert")
        store.features.upsert(ft.build_feature_table(ft.ingested_before(log, day)))
    store.features.upsert(day_batch(log, day))
    return store.features.read()


def dedup_table_refresh(
    spark: SparkSession, root: str, day: dt.date | str = DEFAULT_AS_OF, store: FeatureStore | None = None
) -> DataFrame:
    """Merge the batch ingested on ``day`` into the latest-per-asteroid table
    stored from everything ingested before it; newer approaches win."""
    log = tables.approach_log(spark, root)
    if store is None:
        store = FeatureStore.fresh(spark, "refresh")
        store.latest.upsert(ft.build_latest_table(ft.build_feature_table(ft.ingested_before(log, day))))
    incoming = day_batch(log, day)
    store.latest.upsert(ft.merge_latest(store.latest.read(), incoming))
    return store.latest.read()


# ---------------------------------------------------------------- landed feeds


def listing_features(flat: DataFrame, lookups: DataFrame) -> DataFrame:
    """Feature columns of accepted listings, beside the columns that they
    carry: orbits from the lookups, the critical-value rule, derivation."""
    return ft.with_derived_features(ft.passes_validation(lops.with_orbits(flat, lookups)))


def feed_batch(responses: DataFrame, lookups: DataFrame, start, end) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(listings, rejects, feature rows) for the feed-date keys in [start, end].

    Accepted listings are flattened and the latest listing per approach key
    wins (fetched_at, response_id, position). Only the winners look up their
    orbit, so an object that every response lists costs one row per approach.
    """
    window = lops.in_day_window(landed.feed_listings(responses), start, end)
    listings = materialize(lops.parsed_listings(window))
    rejects = listings.where("reason IS NOT NULL").select(*schemas.FEED_REJECT_SCHEMA.names)
    latest = lops.latest_listing_per_key(listings.where("reason IS NULL").drop("reason"))
    return listings, rejects, listing_features(latest, lookups).select(*schemas.FEATURE_TABLE_COLUMNS)


def run_feed_ingest(
    spark: SparkSession, responses: DataFrame, lookups: DataFrame, start, end, store: FeatureStore
) -> IngestResult:
    """Ingest the feed days [start, end]: quarantine rejects, upsert both tables."""
    listings, rejects, rows = feed_batch(responses, lookups, start, end)
    store.quarantine.upsert(rejects)
    return write_batch(spark, rows, store, received=listings.count())


def ingest_feed_daily(
    spark: SparkSession, root: str, day: dt.date | str | None = None, store: FeatureStore | None = None
) -> DataFrame:
    """Daily ingest of one feed day (default: the latest landed day)."""
    day = as_date(day) or latest_feed_day(spark, root)
    if day is None:
        # Nothing has landed: nothing to ingest or write.
        return spark.createDataFrame([], schemas.FEATURE_TABLE_SCHEMA)
    store = store or FeatureStore.fresh(spark, "daily")
    result = run_feed_ingest(spark, tables.feed_responses(spark, root), tables.lookups(spark, root), day, day, store)
    return result.rows


def ingest_feed_weekly(
    spark: SparkSession,
    root: str,
    start: dt.date | str | None = None,
    as_of: dt.date | str | None = None,
    store: FeatureStore | None = None,
) -> DataFrame:
    """Weekly catch-up ingest of [start, start + 6], by default the week
    before the run date (the day after the latest landed feed day)."""
    if start is None and as_of is None:
        last = latest_feed_day(spark, root)
        if last is None:
            # Nothing has landed: nothing to ingest or write.
            return spark.createDataFrame([], schemas.FEATURE_TABLE_SCHEMA)
        as_of = last + ONE_DAY
    start, end = lops.week_window(start, as_of)
    store = store or FeatureStore.fresh(spark, "weekly")
    result = run_feed_ingest(spark, tables.feed_responses(spark, root), tables.lookups(spark, root), start, end, store)
    return result.rows


def ingest_repair(spark: SparkSession, root: str, store: FeatureStore | None = None) -> DataFrame:
    """Find and add the landed approaches that the feature table lacks.

    For every feed day ever landed: how many rows its ingest gives
    (``expected_rows``) and how many of them are not stored (``missing_rows``).
    All days are reconciled in one plan. Missing rows are added to the feature
    table and merged into the latest-per-asteroid table; stored rows stay as
    they are, so a second run finds nothing missing. Without a store, one is
    built from the approach log first.
    """
    if store is None:
        store = FeatureStore.fresh(spark, "repair")
        store.features.upsert(ft.build_feature_table(tables.approach_log(spark, root)))
        store.latest.upsert(ft.build_latest_table(store.features.read()))
    responses = tables.feed_responses(spark, root)
    parsed = lops.parsed_listings(landed.feed_listings(responses))
    accepted = parsed.where("reason IS NULL AND feed_date IS NOT NULL").drop("reason")
    # A day counts its own latest listings, whatever other days list.
    per_day = listing_features(lops.latest_listing_per_key(accepted, "feed_date"), tables.lookups(spark, root))
    stored = store.features.read().select(*schemas.APPROACH_KEYS, F.lit(True).alias("_stored"))
    expected = materialize(per_day.join(stored, schemas.APPROACH_KEYS, "left"))

    counts = expected.groupBy("feed_date").agg(
        F.count(F.lit(1)).alias("expected_rows"), F.count_if(F.col("_stored").isNull()).alias("missing_rows")
    )
    zero = F.lit(0).cast("bigint")
    report = materialize(
        landed.feed_days(responses).join(counts, "feed_date", "left").select(
            "feed_date", *[F.coalesce(c, zero).alias(c) for c in ("expected_rows", "missing_rows")]
        )
    )
    missing = lops.latest_listing_per_key(expected.where("_stored IS NULL").drop("_stored", "feed_date"))
    if not missing.isEmpty():
        write_batch(spark, missing, store)
    return report


# ---------------------------------------------------------------- catalogue pages


def backfill_batch(pages: DataFrame, start_page: int | None = 0, max_pages: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(rejects, feature rows) of a backfill over a page range: the latest
    successful fetch per page, each asteroid's first accepted object in page
    order (before the critical-value rule), with its own orbit data."""
    objects = chosen_page_objects(pages, start_page or 0, max_pages)
    rejects = records.rejected(objects).select(
        "fetch_id", "page_number", "position", records.object_id(F.col("obj")).alias("asteroid_id"), "reason"
    )
    first = lops.first_seen_rows(lops.flat_browse(objects))
    rows = ft.feature_rows(ft.passes_validation(first))
    return rejects, rows


def ingest_backfill(
    spark: SparkSession,
    root: str,
    start_page: int | None = 0,
    max_pages: int | None = None,
    store: FeatureStore | None = None,
) -> DataFrame:
    """Backfill both feature tables from landed catalogue pages."""
    store = store or FeatureStore.fresh(spark, "backfill")
    rejects, rows = backfill_batch(tables.browse_pages(spark, root), start_page, max_pages)
    store.browse_quarantine.upsert(rejects)
    return write_batch(spark, rows, store).rows
