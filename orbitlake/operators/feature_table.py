"""Build the keyed feature table and the latest-per-asteroid table.

The feature table holds one row per (asteroid_id, close_approach_date): the
latest version of that approach (latest ingested_at, then greatest batch_id),
typed, with NaN stored as NULL, rows lacking a critical value dropped, and the
five derived features appended. The latest-per-asteroid table holds, for each
asteroid, its feature row with the latest approach date; training sets and
drift baselines read it so no asteroid is counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlake import schemas
from orbitlake.functions.features import with_derived_features
from orbitlake.functions.values import nan_to_null, strict_date, utc_midnight
from orbitlake.operators.latest import latest_per_entity, latest_per_key

_DOUBLE_LOG_COLUMNS = [
    c for c in schemas.RAW_FEATURES + schemas.ORBITAL_FEATURES if c != "is_sentry_object"
]


def typed_log(log: DataFrame) -> DataFrame:
    """Approach-log rows typed: dates parsed strictly (invalid gives NULL),
    NaN as NULL. Version columns (batch_id, ingested_at) are kept."""
    out = []
    for c in log.columns:
        if c in ("close_approach_date", "first_observation_date"):
            out.append(strict_date(F.col(c)).alias(c))
        elif c in _DOUBLE_LOG_COLUMNS:
            out.append(nan_to_null(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return log.select(*out)


def passes_validation(df: DataFrame) -> DataFrame:
    """Rows with a valid approach date and no critical value missing."""
    cond = F.col("close_approach_date").isNotNull()
    for c in schemas.CRITICAL_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def valid_log(log: DataFrame) -> DataFrame:
    """Typed log rows that pass validation, still carrying their version."""
    return passes_validation(typed_log(log))


def ingested_before(log: DataFrame, day: str | dt.date) -> DataFrame:
    return log.where(F.col("ingested_at") < utc_midnight(day))


def ingested_between(log: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Rows ingested in [start, end) (00:00 UTC bounds)."""
    return log.where((F.col("ingested_at") >= utc_midnight(start)) & (F.col("ingested_at") < utc_midnight(end)))


def latest_versions(valid: DataFrame) -> DataFrame:
    """Per approach key, the version with the latest ingested_at, then the
    greatest batch_id; exact repeats count once."""
    return latest_per_key(valid, schemas.APPROACH_KEYS, ["ingested_at", "batch_id"])


def feature_rows(parsed: DataFrame) -> DataFrame:
    """Parsed rows (the 18 columns) to feature-table rows with derived columns."""
    return with_derived_features(parsed.select(*schemas.PARSED_COLUMNS)).select(*schemas.FEATURE_TABLE_COLUMNS)


_DERIVATION_INPUTS = ["est_diameter_min_km", "est_diameter_max_km", "relative_velocity_kmh", "miss_distance_km"]


def build_feature_table(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The feature table over every row of an approach log.

    ``columns`` limits the result (beyond the key) to what the caller reads,
    so the version choice shuffles only those columns; validation still sees
    every column it needs."""
    valid = valid_log(log)
    if columns is None:
        return feature_rows(latest_versions(valid))
    wanted = [c for c in columns if c not in schemas.APPROACH_KEYS]
    derived = [c for c in wanted if c in schemas.DERIVED_FEATURES]
    carried = [c for c in wanted if c not in derived]
    if derived:
        carried += [c for c in _DERIVATION_INPUTS if c not in carried]
    latest = latest_versions(valid.select(*schemas.APPROACH_KEYS, *carried, "ingested_at", "batch_id"))
    if derived:
        latest = with_derived_features(latest)
    return latest.select(*schemas.APPROACH_KEYS, *wanted)


def build_latest_table(features: DataFrame) -> DataFrame:
    """One row per asteroid: its feature row with the latest approach date."""
    return latest_per_entity(features).select(*schemas.FEATURE_TABLE_COLUMNS)


def merge_latest(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming feature rows into a latest-per-asteroid table.

    Per asteroid the latest approach date wins; at equal dates the incoming
    row wins; a row without a date loses. Only asteroids present in the batch
    change.
    """
    cols = schemas.FEATURE_TABLE_COLUMNS
    both = stored.select(*cols, F.lit(0).alias("_incoming")).unionByName(
        incoming.select(*cols, F.lit(1).alias("_incoming"))
    )
    touched = both.join(incoming.select("asteroid_id").distinct(), "asteroid_id", "left_semi")
    winner = latest_per_key(
        touched,
        ["asteroid_id"],
        [F.col("close_approach_date").isNotNull(), F.col("close_approach_date"), F.col("_incoming")],
    )
    return winner.select(*cols)
