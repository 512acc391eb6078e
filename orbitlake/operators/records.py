"""Flatten and validate one landed object into the parsed approach columns.

An object is rejected, with the first reason that applies, when:

1. ``no_approaches``: close_approach_data is missing, null or empty;
2. ``missing_id`` / ``null_id``: id is absent / JSON null;
3. ``missing_name``: name is absent (an explicit null name is kept);
4. ``missing_diameter``: estimated_diameter.kilometers is absent or null;
5. ``null_flag``: the hazard or sentry flag is JSON null (absent means 0);
6. ``bad_velocity`` / ``bad_distance``: the first approach's
   kilometers_per_hour / miss kilometers is absent or not a number after
   trimming blanks.

Only the first approach of an object is used; a numeric id becomes its
digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitlake.functions.values import lenient_double, nan_to_null, strict_date
from orbitlake.schemas import ORBITAL_FEATURES

REJECT_REASONS = [
    "no_approaches",
    "missing_id",
    "null_id",
    "missing_name",
    "missing_diameter",
    "null_flag",
    "bad_velocity",
    "bad_distance",
]

# Source field in orbital_data for each orbit column.
ORBIT_FIELDS = {
    "moid_au": "minimum_orbit_intersection",
    "perihelion_dist_au": "perihelion_distance",
    "aphelion_dist_au": "aphelion_distance",
    "eccentricity": "eccentricity",
    "semi_major_axis_au": "semi_major_axis",
    "inclination_deg": "inclination",
    "jupiter_tisserand": "jupiter_tisserand_invariant",
}

HAZARD_FLAG = "$.is_potentially_hazardous_asteroid"
SENTRY_FLAG = "$.is_sentry_object"
FIRST = "$.close_approach_data[0]"


def _get(obj: Column, path: str, type_: str = "variant") -> Column:
    return F.try_variant_get(obj, path, type_)


def present(obj: Column, path: str) -> Column:
    return _get(obj, path).isNotNull()


def json_null(obj: Column, path: str) -> Column:
    return F.coalesce(F.is_variant_null(_get(obj, path)), F.lit(False))


def object_id(obj: Column) -> Column:
    return _get(obj, "$.id", "string")


def approach_count(obj: Column) -> Column:
    return F.coalesce(F.size(_get(obj, "$.close_approach_data", "array<variant>")), F.lit(0))


def first_velocity(obj: Column) -> Column:
    return lenient_double(_get(obj, f"{FIRST}.relative_velocity.kilometers_per_hour", "string"))


def first_distance(obj: Column) -> Column:
    return lenient_double(_get(obj, f"{FIRST}.miss_distance.kilometers", "string"))


def reject_reason(obj: Column) -> Column:
    km = "$.estimated_diameter.kilometers"
    return (
        F.when(approach_count(obj) == 0, F.lit("no_approaches"))
        .when(~present(obj, "$.id"), F.lit("missing_id"))
        .when(json_null(obj, "$.id"), F.lit("null_id"))
        .when(~present(obj, "$.name"), F.lit("missing_name"))
        .when(~present(obj, km) | json_null(obj, km), F.lit("missing_diameter"))
        .when(json_null(obj, HAZARD_FLAG) | json_null(obj, SENTRY_FLAG), F.lit("null_flag"))
        .when(first_velocity(obj).isNull(), F.lit("bad_velocity"))
        .when(first_distance(obj).isNull(), F.lit("bad_distance"))
    )


def described(obj: Column) -> Column:
    """Whether an object has a name, a diameter and no null flag: all that
    validation asks of the object itself, whatever its approaches."""
    km = "$.estimated_diameter.kilometers"
    flags = json_null(obj, HAZARD_FLAG) | json_null(obj, SENTRY_FLAG)
    return present(obj, "$.name") & present(obj, km) & ~json_null(obj, km) & ~flags


def told_flags(obj: Column) -> list[Column]:
    """The sentry and hazard flags, null where the object doesn't tell them."""
    paths = {"is_sentry_object": SENTRY_FLAG, "is_potentially_hazardous": HAZARD_FLAG}
    return [_get(obj, path, "boolean").cast("int").alias(name) for name, path in paths.items()]


def _flag(obj: Column, path: str) -> Column:
    return F.coalesce(_get(obj, path, "boolean").cast("int"), F.lit(0))


def orbit_columns(orbit_obj: Column, field_prefix: str) -> list[Column]:
    """The seven orbit columns and first_observation_date from an orbit block,
    cast leniently: a bad value becomes NULL and the row stays."""
    cols = [
        lenient_double(_get(orbit_obj, f"{field_prefix}.{ORBIT_FIELDS[c]}", "string")).alias(c)
        for c in ORBITAL_FEATURES
    ]
    cols.append(strict_date(_get(orbit_obj, f"{field_prefix}.first_observation_date", "string")).alias("first_observation_date"))
    return cols


def flat_columns(obj: Column, fallback_date: Column | None = None, with_orbit: bool = True, with_flags: bool = True) -> list[Column]:
    """The 18 parsed columns of an accepted object, in table order.

    ``fallback_date`` is used when the first approach has no date (the feed's
    day key). Without ``with_orbit`` the orbit columns are left out, for
    callers that attach orbits from elsewhere; without ``with_flags`` the two
    flags are, for callers that must know which were absent.
    """
    km = "$.estimated_diameter.kilometers"
    date_text = _get(obj, f"{FIRST}.close_approach_date", "string")
    if fallback_date is not None:
        date_text = F.coalesce(date_text, fallback_date.cast("string"))
    cols = [
        object_id(obj).alias("asteroid_id"),
        _get(obj, "$.name", "string").alias("name"),
        strict_date(date_text).alias("close_approach_date"),
        nan_to_null(_get(obj, f"{km}.estimated_diameter_min", "double")).alias("est_diameter_min_km"),
        nan_to_null(_get(obj, f"{km}.estimated_diameter_max", "double")).alias("est_diameter_max_km"),
        nan_to_null(_get(obj, "$.absolute_magnitude_h", "double")).alias("absolute_magnitude_h"),
        first_velocity(obj).alias("relative_velocity_kmh"),
        first_distance(obj).alias("miss_distance_km"),
    ]
    if with_flags:
        cols.append(_flag(obj, SENTRY_FLAG).alias("is_sentry_object"))
    if with_orbit:
        cols += orbit_columns(obj, "$.orbital_data")
    if with_flags:
        cols.append(_flag(obj, HAZARD_FLAG).alias("is_potentially_hazardous"))
    return cols


def with_reject_reason(listings: DataFrame, obj: str = "obj") -> DataFrame:
    return listings.withColumn("reason", reject_reason(F.col(obj)))


def accepted(listings: DataFrame, obj: str = "obj") -> DataFrame:
    """Listings that pass validation."""
    return with_reject_reason(listings, obj).where(F.col("reason").isNull()).drop("reason")


def rejected(listings: DataFrame, obj: str = "obj") -> DataFrame:
    """Listings that fail validation, with the first reason that applies."""
    return with_reject_reason(listings, obj).where(F.col("reason").isNotNull())
