"""Landed API responses: feed days, catalogue pages and single-object lookups.

Bodies are JSON text. Each is parsed once with ``from_json`` into a schema
whose objects are ``variant``: typed access is then a path lookup, and a key
that is absent (SQL NULL) stays distinguishable from a key holding JSON null.
That distinction decides whether an object is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEED_BODY = "struct<element_count: bigint, near_earth_objects: map<string, array<variant>>>"
BROWSE_BODY = (
    "struct<page: struct<size: bigint, total_elements: bigint, total_pages: bigint, number: bigint>,"
    " near_earth_objects: array<variant>>"
)

OK = 200


def parse_feed(responses: DataFrame) -> DataFrame:
    """Successful feed responses with their parsed body in column ``feed``."""
    return responses.where(F.col("http_status") == OK).withColumn("feed", F.from_json("body", FEED_BODY))


def feed_listings(responses: DataFrame) -> DataFrame:
    """One row per object listing of every successful response.

    Columns: response_id, fetched_at, start_date, end_date, feed_date (the
    day key as date), feed_key (the key as text), position (0-based within
    the key's list) and obj (the object as variant). An empty map, a missing
    map or a failed response gives no rows.
    """
    parsed = parse_feed(responses).drop("body")
    days = parsed.select(
        "response_id",
        "fetched_at",
        "start_date",
        "end_date",
        F.explode("feed.near_earth_objects").alias("feed_key", "objects"),
    )
    return days.select(
        "response_id",
        "fetched_at",
        "start_date",
        "end_date",
        F.try_to_date("feed_key", "yyyy-MM-dd").alias("feed_date"),
        "feed_key",
        F.posexplode("objects").alias("position", "obj"),
    )


def feed_days(responses: DataFrame) -> DataFrame:
    """Every valid day key of the successful responses, also of days without objects."""
    keys = parse_feed(responses).select(F.explode(F.map_keys("feed.near_earth_objects")).alias("feed_key"))
    days = keys.select(F.try_to_date("feed_key", "yyyy-MM-dd").alias("feed_date"))
    return days.where(F.col("feed_date").isNotNull()).distinct()


def browse_objects(pages: DataFrame) -> DataFrame:
    """One row per object on every successful catalogue fetch.

    Columns: fetch_id, crawl_id, fetched_at, page_number, total_pages (from
    the envelope), position (0-based) and obj. A page without an object list
    counts as empty.
    """
    ok = pages.where(F.col("http_status") == OK).withColumn("page", F.from_json("body", BROWSE_BODY))
    return ok.select(
        "fetch_id",
        "crawl_id",
        "fetched_at",
        "page_number",
        F.col("page.page.total_pages").alias("total_pages"),
        F.posexplode("page.near_earth_objects").alias("position", "obj"),
    )


def page_fetches(pages: DataFrame) -> DataFrame:
    """Successful catalogue fetches with the envelope's total page count."""
    ok = pages.where(F.col("http_status") == OK).withColumn("page", F.from_json("body", BROWSE_BODY))
    return ok.select(
        "fetch_id", "crawl_id", "fetched_at", "page_number", F.col("page.page.total_pages").alias("total_pages")
    )


def parsed_lookups(lookups: DataFrame) -> DataFrame:
    """Successful lookups whose body parses, with the body as variant ``obj``."""
    ok = lookups.where(F.col("http_status") == OK).withColumn("obj", F.try_parse_json("body"))
    return ok.where(F.col("obj").isNotNull() & ~F.is_variant_null("obj")).drop("body")
