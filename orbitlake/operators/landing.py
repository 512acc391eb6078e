"""Operators over landed responses: listings, envelopes, orbits, audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitlake import schemas
from orbitlake.functions.values import as_date, date_lit, lenient_double, strict_date, utc_date
from orbitlake.operators import records
from orbitlake.operators.feature_table import typed_log
from orbitlake.operators.latest import first_per_key, latest_per_key
from orbitlake.sources import landed


def listing_rows(listings: DataFrame) -> DataFrame:
    """Feed listings as (response_id, feed_date, position, asteroid_id, n_approaches)."""
    return listings.select(
        "response_id",
        "feed_date",
        "position",
        records.object_id(F.col("obj")).alias("asteroid_id"),
        records.approach_count(F.col("obj")).alias("n_approaches"),
    )


def reject_report(listings: DataFrame) -> DataFrame:
    """Rejected feed listings with the first reason that applies."""
    return records.rejected(listings).select(
        "response_id",
        "feed_date",
        "position",
        records.object_id(F.col("obj")).alias("asteroid_id"),
        "reason",
    )


def in_day_window(listings: DataFrame, start: dt.date | str | None, end: dt.date | str | None) -> DataFrame:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("feed_date") >= date_lit(start))
    if end is not None:
        cond = cond & (F.col("feed_date") <= date_lit(end))
    return listings.where(cond)


def week_window(start: dt.date | str | None = None, as_of: dt.date | str | None = None) -> tuple[dt.date, dt.date]:
    """An inclusive seven-day window: [start, start + 6], by default the week
    before ``as_of``."""
    if start is None:
        start = as_date(as_of) - dt.timedelta(days=7)
    start = as_date(start)
    return start, start + dt.timedelta(days=6)


def window_listing_counts(listings: DataFrame) -> DataFrame:
    """Per (feed_date, asteroid_id): listings (repeats counted) and distinct responses."""
    ids = listings.select(
        "feed_date", "response_id", records.object_id(F.col("obj")).alias("asteroid_id")
    ).where(F.col("asteroid_id").isNotNull())
    return ids.groupBy("feed_date", "asteroid_id").agg(
        F.count(F.lit(1)).alias("listings"), F.count_distinct("response_id").alias("responses")
    )


def approx_distinct_per_day(listings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per feed day: exact listings with an id, and a HyperLogLog++ estimate
    of distinct ids (relative standard deviation ``rsd``). A day without any id
    counts 0."""
    ids = listings.select("feed_date", records.object_id(F.col("obj")).alias("asteroid_id"))
    return ids.groupBy("feed_date").agg(
        F.count("asteroid_id").alias("listings"),
        F.approx_count_distinct("asteroid_id", rsd).cast("double").alias("distinct_objects"),
    )


def envelope_check(responses: DataFrame) -> DataFrame:
    """One row per response: status and body checks against the requested window."""
    parsed = responses.withColumn(
        "feed", F.when(F.col("http_status") == landed.OK, F.from_json("body", landed.FEED_BODY))
    )
    neo = F.col("feed.near_earth_objects")
    ok = neo.isNotNull()
    keys = F.map_keys(neo)
    start = F.try_to_date("start_date", "yyyy-MM-dd")
    end = F.try_to_date("end_date", "yyyy-MM-dd")
    key_dates = F.transform(keys, lambda k: F.try_to_date(k, "yyyy-MM-dd"))
    inside = F.array_distinct(F.filter(key_dates, lambda d: d.between(start, end)))
    listings = F.aggregate(F.map_values(neo), F.lit(0).cast("bigint"), lambda acc, a: acc + F.size(a))
    outside = F.size(F.filter(key_dates, lambda d: d.isNull() | (d < start) | (d > end)))
    missing = F.datediff(end, start) + 1 - F.size(inside)
    return parsed.select(
        "response_id",
        ok.alias("ok_status"),
        F.when(ok, F.col("feed.element_count")).alias("element_count"),
        F.when(ok, listings).alias("listings"),
        F.when(ok, F.coalesce(F.col("feed.element_count") == listings, F.lit(False))).otherwise(False).alias(
            "count_matches"
        ),
        F.when(ok, outside).cast("int").alias("days_outside"),
        F.when(ok, missing).cast("int").alias("days_missing"),
    )


def browse_rows(objects: DataFrame) -> DataFrame:
    obj = F.col("obj")
    return objects.select(
        "fetch_id",
        "page_number",
        "position",
        records.object_id(obj).alias("asteroid_id"),
        records.approach_count(obj).alias("n_approaches"),
        (records.present(obj, "$.orbital_data") & ~records.json_null(obj, "$.orbital_data")).alias("has_orbit"),
    )


def latest_fetch_per_page(fetches: DataFrame) -> DataFrame:
    """Per page number, its latest successful fetch and the number of fetches."""
    return fetches.groupBy("page_number").agg(
        F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id"),
        F.count(F.lit(1)).alias("fetches"),
    )


def page_range(fetches: DataFrame, start_page: int | None = 0, max_pages: int | None = None) -> DataFrame:
    """Fetches of pages start_page .. min(start_page + max_pages, total_pages) - 1;
    max_pages of 0 or None is unbounded. total_pages comes from each fetch's
    envelope."""
    start_page = start_page or 0
    cond = (F.col("page_number") >= start_page) & (F.col("page_number") < F.col("total_pages"))
    if max_pages:
        cond = cond & (F.col("page_number") < start_page + max_pages)
    return fetches.where(cond)


def flat_browse(objects: DataFrame) -> DataFrame:
    """Accepted catalogue objects in the 18-column parsed form, with their own orbit."""
    acc = records.accepted(objects)
    return acc.select("fetch_id", "page_number", "position", *records.flat_columns(F.col("obj")))


def first_seen(flat: DataFrame) -> DataFrame:
    """Per asteroid: the first accepted object in (page_number, position)
    order, and the number of accepted copies."""
    first = F.min(F.struct("page_number", "position", "fetch_id"))
    return flat.groupBy("asteroid_id").agg(first.alias("_f"), F.count(F.lit(1)).alias("copies")).select(
        "asteroid_id",
        F.col("_f.page_number").alias("page_number"),
        F.col("_f.position").alias("position"),
        F.col("_f.fetch_id").alias("fetch_id"),
        "copies",
    )


def first_seen_rows(flat: DataFrame) -> DataFrame:
    """The first accepted object of each asteroid, as parsed rows."""
    return first_per_key(flat.select("page_number", "position", *schemas.PARSED_COLUMNS), ["asteroid_id"], ["page_number", "position"])


def latest_lookups(lookups: DataFrame, *columns: Column) -> DataFrame:
    """``columns`` (read from the parsed body ``obj``) of each asteroid's latest
    successful lookup whose body parses. Bodies themselves don't move."""
    ok = landed.parsed_lookups(lookups).select("asteroid_id", "fetched_at", "lookup_id", *columns)
    return latest_per_key(ok, ["asteroid_id"], ["fetched_at", "lookup_id"]).drop("fetched_at")


def orbit_table(lookups: DataFrame) -> DataFrame:
    """One orbit record per asteroid from its latest successful lookup."""
    return latest_lookups(lookups, *records.orbit_columns(F.col("obj"), "$.orbital_data"))


def lookup_approaches(lookups: DataFrame) -> DataFrame:
    """Every close approach of each asteroid's latest lookup, with its own values."""
    found = F.transform(
        F.try_variant_get("obj", "$.close_approach_data", "array<variant>"),
        lambda a: F.struct(
            strict_date(F.try_variant_get(a, "$.close_approach_date", "string")).alias("close_approach_date"),
            lenient_double(F.try_variant_get(a, "$.relative_velocity.kilometers_per_hour", "string")).alias(
                "relative_velocity_kmh"
            ),
            lenient_double(F.try_variant_get(a, "$.miss_distance.kilometers", "string")).alias("miss_distance_km"),
        ),
    )
    latest = latest_lookups(lookups, found.alias("approaches"))
    return latest.select("asteroid_id", F.posexplode("approaches").alias("position", "a")).select("asteroid_id", "position", "a.*")


LISTING_COLUMNS = ["response_id", "fetched_at", "feed_date", "position"]


def parsed_listings(listings: DataFrame) -> DataFrame:
    """Every feed listing with its parsed columns (the orbit is not in it) and
    the reason that it is rejected for, null if it is accepted. Later steps
    read these columns, so each object is parsed once."""
    flat = records.flat_columns(F.col("obj"), fallback_date=F.col("feed_key"), with_orbit=False)
    return records.with_reject_reason(listings).select(*LISTING_COLUMNS, "reason", *flat)


def with_orbits(flat: DataFrame, lookups: DataFrame) -> DataFrame:
    """``flat`` with the orbit columns of each asteroid's latest lookup, null
    without one. Only lookups of these asteroids are parsed."""
    wanted = lookups.join(flat.select("asteroid_id").distinct(), "asteroid_id", "left_semi")
    orbits = orbit_table(wanted).drop("lookup_id")
    carried = [c for c in flat.columns if c not in schemas.PARSED_COLUMNS]
    return flat.join(orbits, "asteroid_id", "left").select(*carried, *schemas.PARSED_COLUMNS)


def enriched_listings(listings: DataFrame, lookups: DataFrame) -> DataFrame:
    """Accepted feed listings flattened, with orbits only from the lookups."""
    return with_orbits(parsed_listings(listings).where("reason IS NULL").drop("reason"), lookups)


def newest_flags(pages: DataFrame, lookups: DataFrame) -> DataFrame:
    """Per asteroid, the hazard flag of its newest catalogue record, from
    catalogue pages and lookups alike.

    At equal times a lookup wins, then the larger lookup or fetch id, then the
    later position. An absent flag counts as 0; records whose flag is null or no
    boolean, or that have no id, say nothing."""
    obj = F.col("obj")
    flag = F.try_variant_get(obj, records.HAZARD_FLAG, "variant")
    told = flag.isNull() | (F.schema_of_variant(flag) == "BOOLEAN")
    label = F.coalesce(F.try_variant_get(obj, records.HAZARD_FLAG, "boolean").cast("int"), F.lit(0)).alias(schemas.LABEL)
    listed = landed.browse_objects(pages).where(told).select(
        records.object_id(obj).alias("asteroid_id"), "fetched_at", F.lit(0).alias("kind"), F.col("fetch_id").alias("id"), "position", label
    )
    looked_up = landed.parsed_lookups(lookups).where(told).select(
        "asteroid_id", "fetched_at", F.lit(1).alias("kind"), F.col("lookup_id").alias("id"), F.lit(0).alias("position"), label
    )
    both = listed.unionByName(looked_up).where("asteroid_id IS NOT NULL")
    return latest_per_key(both, ["asteroid_id"], ["fetched_at", "kind", "id", "position"]).select("asteroid_id", schemas.LABEL)


def lookup_health(lookups: DataFrame) -> DataFrame:
    """Per UTC fetch date: lookups, successes, unknown ids, failures, distinct
    ids and ids that got no success that day."""
    per_id = lookups.select(
        utc_date(F.col("fetched_at")).alias("fetch_date"), "asteroid_id", "http_status"
    ).groupBy("fetch_date", "asteroid_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("http_status") == 200).alias("ok"),
        F.count_if(F.col("http_status") == 404).alias("nf"),
    )
    return per_id.groupBy("fetch_date").agg(
        F.sum("n").alias("lookups"),
        F.sum("ok").alias("ok"),
        F.sum("nf").alias("not_found"),
        (F.sum("n") - F.sum("ok") - F.sum("nf")).alias("failed"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count_if(F.col("ok") == 0).alias("ids_without_success"),
    )


def duplicate_responses(responses: DataFrame) -> DataFrame:
    """Responses whose body repeats an earlier response's body exactly.

    Bodies are grouped by their SHA-256 digest, so only the digest is
    shuffled, not the text.
    """
    ok = responses.where((F.col("http_status") == 200) & F.col("body").isNotNull()).select(
        "response_id", F.sha2("body", 256).alias("digest")
    )
    groups = ok.groupBy("digest").agg(
        F.min("response_id").alias("first_response_id"), F.count(F.lit(1)).alias("copies")
    ).where(F.col("copies") > 1)
    return ok.join(groups, "digest").where(F.col("response_id") > F.col("first_response_id")).select(
        "response_id", "first_response_id", "copies"
    )


def approach_version_changes(log: DataFrame) -> DataFrame:
    """Approach keys written with at least two different versions."""
    keys = ["asteroid_id", "close_approach_date"]
    value_cols = [c for c in log.columns if c not in keys + ["batch_id", "ingested_at"]]
    agg = log.groupBy(*keys).agg(
        F.count_distinct(F.struct(*value_cols)).alias("versions"),
        F.count_distinct("batch_id").alias("batches"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        (F.min(schemas.LABEL) != F.max(schemas.LABEL)).alias("label_changed"),
    )
    return agg.where(F.col("versions") >= 2)


def column_null_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, NaNs (doubles only) and blank strings (strings only)."""
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        col = F.col(c)
        aggs.append(F.count_if(col.isNull()).alias(f"_n{i}"))
        if types[c] in ("double", "float"):
            aggs.append(F.count_if(F.isnan(col)).alias(f"_x{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"_x{i}"))
        if types[c] == "string":
            aggs.append(F.count_if(col.rlike(r"^\s*$")).alias(f"_b{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"_b{i}"))
    one = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("_rows").alias("rows"),
                F.col(f"_n{i}").alias("nulls"),
                F.col(f"_x{i}").alias("nans"),
                F.col(f"_b{i}").alias("blanks"),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    return one.select(F.inline(entries))


def ingest_summary(log: DataFrame) -> DataFrame:
    """Per ingest batch: rows received, rows passing validation, hazardous
    rows among them, distinct objects among them, and the batch time."""
    typed = typed_log(log)
    valid = F.col("close_approach_date").isNotNull()
    for c in schemas.CRITICAL_COLUMNS:
        valid = valid & F.col(c).isNotNull()
    flagged = typed.select("batch_id", "ingested_at", "asteroid_id", schemas.LABEL, valid.alias("_ok"))
    return flagged.groupBy("batch_id").agg(
        F.min("ingested_at").alias("ingested_at"),
        F.count(F.lit(1)).alias("rows_received"),
        F.count_if("_ok").alias("rows_parsed"),
        F.count_if(F.col("_ok") & (F.col(schemas.LABEL) == 1)).alias("hazardous_rows"),
        F.count_distinct(F.when(F.col("_ok"), F.col("asteroid_id"))).alias("distinct_objects"),
    )


def latest_listing_per_key(flat: DataFrame, *more_keys: str) -> DataFrame:
    """Per (asteroid_id, close_approach_date) and ``more_keys``, the listing
    with the latest fetched_at, then response_id, then position."""
    return latest_per_key(flat, [*more_keys, *schemas.APPROACH_KEYS], ["fetched_at", "response_id", "position"])
