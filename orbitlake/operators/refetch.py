"""Requests still to make, so that no feed day, catalogue page or orbit is missing.

Each function returns (kind, first_item, last_item, missing): one request, or one
run of page requests, the items that it covers and how many of them are missing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlake.functions.values import date_lit
from orbitlake.operators import records
from orbitlake.operators.ranking import with_previous
from orbitlake.sources import landed

#: Days that one feed request returns.
FEED_DAYS = 7
#: Page numbers that are ordered in one task.
PAGES_PER_CHUNK = 100_000


def feed_requests(responses: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Seven-day windows over the days from ``start`` to ``end`` that no landed
    response has, each from the first missing day that none before it covers."""
    days = responses.sparkSession.range(1).select(F.explode(F.sequence(date_lit(start), date_lit(end))).alias("feed_date"))
    missing = days.join(landed.feed_days(responses), "feed_date", "left_anti")
    # One value per day of the period asked for, whatever the size of the tables.
    ordered = missing.agg(F.array_sort(F.collect_list("feed_date")).alias("days"))

    def add(windows, day):
        last = F.try_element_at(windows, F.lit(-1))
        new = F.struct(day.alias("first"), F.lit(1).cast("long").alias("missing"))
        more = F.struct(last["first"].alias("first"), (last["missing"] + 1).alias("missing"))
        covered = F.coalesce(F.datediff(day, last["first"]) < FEED_DAYS, F.lit(False))
        before = F.slice(windows, F.lit(1), F.greatest(F.size(windows) - 1, F.lit(0)))
        return F.when(covered, F.concat(before, F.array(more))).otherwise(F.concat(windows, F.array(new)))

    none = F.array().cast("array<struct<first: date, missing: bigint>>")
    windows = ordered.select(F.inline(F.aggregate("days", none, add)))
    last = F.date_add("first", FEED_DAYS - 1)
    return windows.select(F.lit("feed").alias("kind"), F.col("first").cast("string").alias("first_item"), last.cast("string").alias("last_item"), "missing")


def page_requests(pages: DataFrame) -> DataFrame:
    """Runs of catalogue pages that never landed, up to the number of pages that
    the latest landed one states."""
    body = F.try_parse_json("body")
    ok = pages.where(F.col("http_status") == landed.OK).withColumn("obj", body).where("obj IS NOT NULL AND NOT is_variant_null(obj)")
    total = F.try_variant_get("obj", "$.page.total_pages", "bigint")
    latest = ok.select("fetched_at", "fetch_id", total.alias("total")).agg(F.max_by("total", F.struct("fetched_at", "fetch_id")).alias("total"))
    number = latest.first()["total"] or 0
    ends = pages.sparkSession.createDataFrame([(-1,), (number,)], "page_number long")
    found = ok.select(F.col("page_number").cast("long")).where(F.col("page_number").between(0, number - 1)).union(ends).distinct()
    chunk = F.floor(F.col("page_number") / PAGES_PER_CHUNK)
    gaps = with_previous(found, [], "page_number", chunk, ["page_number"]).withColumn("before", F.col("previous.page_number"))
    return gaps.where("page_number - before > 1").select(
        F.lit("page").alias("kind"),
        (F.col("before") + 1).cast("string").alias("first_item"),
        (F.col("page_number") - 1).cast("string").alias("last_item"),
        (F.col("page_number") - F.col("before") - 1).alias("missing"),
    )


def orbit_requests(responses: DataFrame, lookups: DataFrame) -> DataFrame:
    """Every object that a landed feed lists and no landed lookup describes."""
    listed = landed.feed_listings(responses).select(records.object_id(F.col("obj")).alias("asteroid_id"))
    wanted = listed.where("asteroid_id IS NOT NULL").distinct().join(landed.parsed_lookups(lookups).select("asteroid_id"), "asteroid_id", "left_anti")
    item = F.col("asteroid_id")
    return wanted.select(F.lit("orbit").alias("kind"), item.alias("first_item"), item.alias("last_item"), F.lit(1).cast("long").alias("missing"))
