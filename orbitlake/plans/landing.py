"""Queries over landed API responses: what arrived, what parses, what fails."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitlake.functions.values import as_date
from orbitlake.operators import landing as ops
from orbitlake.operators import refetch, revisions
from orbitlake.sources import landed, tables
from orbitlake.sources.store import FeatureStore


def latest_feed_day(spark: SparkSession, root: str) -> dt.date | None:
    """The most recent day key among successful feed responses (the day a
    daily run would ingest last)."""
    row = ops.landed.feed_listings(tables.feed_responses(spark, root)).agg(F.max("feed_date")).first()
    return row[0] if row else None


def run_date_after_feeds(spark: SparkSession, root: str) -> dt.date | None:
    day = latest_feed_day(spark, root)
    return day + dt.timedelta(days=1) if day else None


def feed_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per object listing of every successful feed response."""
    return ops.listing_rows(landed.feed_listings(tables.feed_responses(spark, root)))


def feed_reject_report(spark: SparkSession, root: str, store: FeatureStore | None = None) -> DataFrame:
    """Every rejected feed listing with its first failing rule, written to
    the quarantine table."""
    store = store or FeatureStore.fresh(spark, "quarantine")
    report = ops.reject_report(landed.feed_listings(tables.feed_responses(spark, root)))
    store.quarantine.upsert(report)
    return store.quarantine.read()


def feed_window(
    spark: SparkSession,
    root: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Listing counts per (feed_date, asteroid_id) in an inclusive day window,
    by default the week before the run date (the day after the latest landed
    feed day)."""
    start, end = as_date(start), as_date(end)
    if start is None and end is None:
        run_date = as_date(as_of) or run_date_after_feeds(spark, root)
        if run_date is None:
            return ops.window_listing_counts(landed.feed_listings(tables.feed_responses(spark, root)).limit(0))
        start, end = ops.week_window(None, run_date)
    elif end is None:
        end = start + dt.timedelta(days=6)
    elif start is None:
        start = end - dt.timedelta(days=6)
    listings = ops.in_day_window(landed.feed_listings(tables.feed_responses(spark, root)), start, end)
    return ops.window_listing_counts(listings)


def approx_distinct_objects_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per feed day: listings with an id, and an estimate of distinct objects
    (within a few percent) that needs no exact distinct shuffle."""
    return ops.approx_distinct_per_day(landed.feed_listings(tables.feed_responses(spark, root)))


def feed_envelope_check(spark: SparkSession, root: str) -> DataFrame:
    """Per response: status, declared against actual listings, and day keys
    against the requested window."""
    return ops.envelope_check(tables.feed_responses(spark, root))


def browse_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per object on every successful catalogue page fetch."""
    return ops.browse_rows(landed.browse_objects(tables.browse_pages(spark, root)))


def browse_page_range(spark: SparkSession, root: str, start_page: int | None = 0, max_pages: int | None = None) -> DataFrame:
    """Per page number in the range, the latest successful fetch a backfill
    would use, and how many successful fetches the page has."""
    fetches = ops.page_range(landed.page_fetches(tables.browse_pages(spark, root)), start_page, max_pages)
    return ops.latest_fetch_per_page(fetches)


def browse_flat_records(spark: SparkSession, root: str) -> DataFrame:
    """Accepted catalogue objects in the parsed 18-column form with their own orbit."""
    flat = ops.flat_browse(landed.browse_objects(tables.browse_pages(spark, root)))
    return flat.drop("page_number")


def chosen_page_objects(pages: DataFrame, start_page: int | None = None, max_pages: int | None = None) -> DataFrame:
    """Objects of the latest successful fetch of each page (optionally in a range)."""
    fetches = landed.page_fetches(pages)
    if start_page is not None or max_pages:
        fetches = ops.page_range(fetches, start_page, max_pages)
    chosen = ops.latest_fetch_per_page(fetches).select("fetch_id")
    return landed.browse_objects(pages).join(chosen, "fetch_id", "left_semi")


def first_seen_objects(spark: SparkSession, root: str) -> DataFrame:
    """Per asteroid, its first accepted catalogue record in page order and
    the number of accepted copies."""
    objects = chosen_page_objects(tables.browse_pages(spark, root))
    return ops.first_seen(ops.flat_browse(objects))


def lookup_approaches(spark: SparkSession, root: str) -> DataFrame:
    """Every close approach of each asteroid's latest successful lookup."""
    return ops.lookup_approaches(tables.lookups(spark, root))


def orbit_table(spark: SparkSession, root: str) -> DataFrame:
    """One leniently cast orbit record per looked-up asteroid."""
    return ops.orbit_table(tables.lookups(spark, root))


def orbit_history(spark: SparkSession, root: str) -> DataFrame:
    """Every revision of each asteroid's orbit with its period of validity, so
    that features can be rebuilt as they were known at any time."""
    return revisions.orbit_history(tables.browse_pages(spark, root), tables.lookups(spark, root))


def refetch_plan(
    spark: SparkSession, root: str, start: dt.date | str = "2024-01-01", end: dt.date | str = "2025-12-31"
) -> DataFrame:
    """Every request still to make: feed days from ``start`` to ``end``, catalogue
    pages and orbits that never landed. A failed fetch counts as none."""
    responses = tables.feed_responses(spark, root)
    return (
        refetch.feed_requests(responses, start, end)
        .union(refetch.page_requests(tables.browse_pages(spark, root)))
        .union(refetch.orbit_requests(responses, tables.lookups(spark, root)))
    )


def enrich_orbits(
    spark: SparkSession, root: str, start: dt.date | str | None = None, end: dt.date | str | None = None
) -> DataFrame:
    """Accepted feed listings of a day window (default: all days) with orbits
    attached from the lookups."""
    listings = ops.in_day_window(landed.feed_listings(tables.feed_responses(spark, root)), start, end)
    return ops.enriched_listings(listings, tables.lookups(spark, root)).drop("fetched_at")


def lookup_health(spark: SparkSession, root: str) -> DataFrame:
    """Daily health of the landed orbit lookups."""
    return ops.lookup_health(tables.lookups(spark, root))


def landed_duplicate_responses(spark: SparkSession, root: str) -> DataFrame:
    """Feed responses whose body exactly repeats an earlier one."""
    return ops.duplicate_responses(tables.feed_responses(spark, root))


def approach_version_changes(spark: SparkSession, root: str) -> DataFrame:
    """Approach keys written more than once with different values."""
    return ops.approach_version_changes(tables.approach_log(spark, root))


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL, NaN and blank counts per column of the raw approach log."""
    return ops.column_null_profile(tables.approach_log(spark, root))


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per ingest batch of the approach log: received, parsed, hazardous and distinct counts."""
    return ops.ingest_summary(tables.approach_log(spark, root))
