"""Landed catalogue records over time: what was known of an asteroid, and when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitlake import schemas
from orbitlake.functions.values import date_lit, lenient_double, strict_date, utc_date
from orbitlake.operators import records
from orbitlake.operators.latest import first_per_key, latest_per_key
from orbitlake.operators.ranking import running_totals, with_previous
from orbitlake.sources import landed
from orbitlake.sources.store import materialize

ORBIT = [*schemas.ORBITAL_FEATURES, "first_observation_date"]
#: Of records fetched at the same time, the last in this order counts.
ORDER = ["kind", "id", "position"]


def catalogue_records(pages: DataFrame, lookups: DataFrame, *columns: Column) -> DataFrame:
    """asteroid_id, fetched_at, the columns of ``ORDER`` and ``columns`` (read from
    the object ``obj``) of every landed lookup and every object on a landed
    catalogue page. Objects without an id are left out."""
    listed = landed.browse_objects(pages).select(
        records.object_id(F.col("obj")).alias("asteroid_id"), "fetched_at", F.lit(0).alias("kind"), F.col("fetch_id").alias("id"), "position", *columns
    )
    looked_up = landed.parsed_lookups(lookups).select(
        "asteroid_id", "fetched_at", F.lit(1).alias("kind"), F.col("lookup_id").alias("id"), F.lit(0).alias("position"), *columns
    )
    return listed.unionByName(looked_up).where("asteroid_id IS NOT NULL")


def has_orbit(obj: Column) -> Column:
    return records.present(obj, "$.orbital_data") & ~records.json_null(obj, "$.orbital_data")


def orbit_versions(orbits: DataFrame) -> DataFrame:
    """The periods in which an asteroid's orbit stayed the same.

    ``orbits`` has the orbit columns for each (asteroid_id, fetched_at). A version
    starts wherever any of them differs from the record before (null equals null),
    and is valid until the next one starts; the last has no end. An asteroid may
    have any number of records: they are ordered by day, and versions numbered by
    running totals."""
    found = with_previous(orbits.select("asteroid_id", "fetched_at", *ORBIT), ["asteroid_id"], "fetched_at", utc_date(F.col("fetched_at")), ORBIT)
    starts = (~F.struct(*ORBIT).eqNullSafe(F.col("previous"))).cast("long")
    numbered = running_totals(found.withColumn("starts", starts).drop("previous"), ["asteroid_id"], "fetched_at", ["starts"])
    versions = materialize(
        numbered.groupBy("asteroid_id", F.col("cum_starts").alias("version")).agg(
            F.min("fetched_at").alias("valid_from"),
            F.count(F.lit(1)).alias("records"),
            F.min_by(F.struct(*ORBIT), "fetched_at").alias("orbit"),
        )
    )
    ends = versions.select("asteroid_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(ends, ["asteroid_id", "version"], "left").select("asteroid_id", "valid_from", "valid_to", "records", "orbit.*")


def orbit_history(pages: DataFrame, lookups: DataFrame) -> DataFrame:
    """Every version of each asteroid's orbit from landed pages and lookups."""
    obj = F.col("obj")
    found = catalogue_records(pages, lookups, has_orbit(obj).alias("known"), *records.orbit_columns(obj, "$.orbital_data"))
    return orbit_versions(latest_per_key(found.where("known").drop("known"), ["asteroid_id", "fetched_at"], ORDER))


#: What an approach itself tells; all other parsed columns describe the object.
APPROACH = ["asteroid_id", "close_approach_date", "relative_velocity_kmh", "miss_distance_km"]
DESCRIPTION = [c for c in schemas.PARSED_COLUMNS if c not in APPROACH]


def description_columns() -> list[Column]:
    """The columns of ``DESCRIPTION`` from the object ``obj``, null where it
    doesn't tell them."""
    obj = F.col("obj")
    told = F.struct(*records.flat_columns(obj, with_flags=False), *records.told_flags(obj))
    return [told[c].alias(c) for c in DESCRIPTION]


def refreshed(stored: DataFrame, newest: DataFrame) -> DataFrame:
    """The rows of ``stored`` (parsed columns and ingested_at) that change when
    their asteroid's record in ``newest`` (fetched_at and ``DESCRIPTION``) is
    later than they are, as they are then, with label_changed.

    Values that the record doesn't tell stay as they are."""
    new = newest.select("asteroid_id", "fetched_at", F.struct(*DESCRIPTION).alias("new"))
    both = stored.join(new, "asteroid_id").where("fetched_at > ingested_at")
    after = F.struct(*[F.coalesce(F.col(f"new.{c}"), F.col(c)).alias(c) for c in DESCRIPTION])
    both = both.select(*APPROACH, F.struct(*DESCRIPTION).alias("old"), after.alias("after"))
    changed = both.where(~F.col("old").eqNullSafe(F.col("after")))
    label = F.col(f"old.{schemas.LABEL}").eqNullSafe(F.col(f"after.{schemas.LABEL}"))
    return changed.select(*APPROACH, "after.*", (~label).alias("label_changed"))


def listed_approaches(pages: DataFrame, lookups: DataFrame, start: dt.date | str) -> DataFrame:
    """Every Earth approach from ``start`` on in each asteroid's newest complete
    record, as parsed rows. Approaches without a valid date, velocity or distance
    are left out; of equal dates the first listed counts."""
    obj = F.col("obj")

    def read(a: Column) -> Column:
        return F.struct(
            F.try_variant_get(a, "$.orbiting_body", "string").alias("body"),
            strict_date(F.try_variant_get(a, "$.close_approach_date", "string")).alias("close_approach_date"),
            lenient_double(F.try_variant_get(a, "$.relative_velocity.kilometers_per_hour", "string")).alias("relative_velocity_kmh"),
            lenient_double(F.try_variant_get(a, "$.miss_distance.kilometers", "string")).alias("miss_distance_km"),
        )

    def wanted(a: Column) -> Column:
        numbers = a["relative_velocity_kmh"].isNotNull() & a["miss_distance_km"].isNotNull()
        return (a["body"] == "Earth") & (a["close_approach_date"] >= date_lit(start)) & numbers

    listed = F.filter(F.transform(F.try_variant_get(obj, "$.close_approach_data", "array<variant>"), read), wanted)
    found = catalogue_records(pages, lookups, records.described(obj).alias("complete"), listed.alias("approaches"), *description_columns())
    newest = latest_per_key(found.where("complete").drop("complete"), ["asteroid_id"], ["fetched_at", *ORDER])
    rows = newest.select("asteroid_id", *DESCRIPTION, F.posexplode("approaches").alias("place", "approach"))
    rows = rows.withColumns({c: F.coalesce(c, F.lit(0)) for c in ("is_sentry_object", schemas.LABEL)})
    rows = rows.select("asteroid_id", "place", *DESCRIPTION, "approach.*").drop("body")
    return first_per_key(rows, schemas.APPROACH_KEYS, ["place"]).select(*schemas.PARSED_COLUMNS)
