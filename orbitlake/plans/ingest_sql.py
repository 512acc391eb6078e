"""DuckDB statements of what the approach-log queries return, over the
tables registered as views under their names. Tests compare the Spark
queries with them."""

from __future__ import annotations

from orbitlake.plans.landing_sql import (
    BROWSE_OBJECTS,
    FEED_LISTINGS,
    LATEST_FETCH,
    LATEST_LOOKUP,
    ORBIT_TABLE,
    flat_columns,
    reason,
)
from orbitlake.plans.sql_common import no_nan, strict_date

DOUBLES = [
    "est_diameter_min_km",
    "est_diameter_max_km",
    "absolute_magnitude_h",
    "relative_velocity_kmh",
    "miss_distance_km",
    "moid_au",
    "perihelion_dist_au",
    "aphelion_dist_au",
    "eccentricity",
    "semi_major_axis_au",
    "inclination_deg",
    "jupiter_tisserand",
]


def feature_table(where: str = "TRUE") -> str:
    """The feature table over the log rows matching ``where``, as a query."""
    doubles = ",\n    ".join(f"{no_nan(c)} AS {c}" for c in DOUBLES)
    return f"""
WITH typed AS (
  SELECT asteroid_id, name, {strict_date('close_approach_date')} AS close_approach_date,
    {doubles},
    is_sentry_object, {strict_date('first_observation_date')} AS first_observation_date,
    is_potentially_hazardous, batch_id, ingested_at
  FROM neo_approaches WHERE {where}
), valid AS (
  SELECT * FROM typed
  WHERE close_approach_date IS NOT NULL AND est_diameter_min_km IS NOT NULL
    AND absolute_magnitude_h IS NOT NULL AND moid_au IS NOT NULL
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY asteroid_id, close_approach_date
                               ORDER BY ingested_at DESC, batch_id DESC) AS rn
  FROM valid
), base AS (
  SELECT *, (est_diameter_min_km + est_diameter_max_km) / 2.0 AS mean_d FROM latest WHERE rn = 1
)
SELECT asteroid_id, name, close_approach_date, est_diameter_min_km, est_diameter_max_km,
  absolute_magnitude_h, relative_velocity_kmh, miss_distance_km, is_sentry_object, moid_au,
  perihelion_dist_au, aphelion_dist_au, eccentricity, semi_major_axis_au, inclination_deg,
  jupiter_tisserand, first_observation_date, is_potentially_hazardous,
  mean_d AS est_diameter_mean_km,
  mean_d / CASE WHEN miss_distance_km < 1e-9 THEN 1e-9 ELSE miss_distance_km END AS diameter_to_distance_ratio,
  pow(mean_d, 3) * pow(relative_velocity_kmh, 2) AS kinetic_energy_proxy,
  ln(1 + miss_distance_km) AS log_miss_distance_km,
  ln(1 + pow(mean_d, 3) * pow(relative_velocity_kmh, 2)) AS log_kinetic_energy_proxy
FROM base
"""


def latest_table(where: str = "TRUE") -> str:
    """The latest-per-asteroid table over the log rows matching ``where``."""
    return f"""
WITH f AS ({feature_table(where)}),
r AS (SELECT *, row_number() OVER (PARTITION BY asteroid_id ORDER BY close_approach_date DESC) AS rn FROM f)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
"""


# The default day of the upsert queries (see plans.defaults).
_NEXT_DAY = "TIMESTAMPTZ '2025-07-02 00:00:00+00'"

EXPECTED_SQL = {
    "feature_table_build": feature_table(),
    "dedup_table_build": latest_table(),
    "feature_table_upsert": feature_table(f"ingested_at < {_NEXT_DAY}"),
    "dedup_table_refresh": latest_table(f"ingested_at < {_NEXT_DAY}"),
    "approach_log_stream": feature_table(),
}


def _derived(source: str) -> str:
    """The critical-value rule and the derived features over parsed rows."""
    return f"""
WITH v AS (
  SELECT *, (est_diameter_min_km + est_diameter_max_km) / 2.0 AS mean_d FROM ({source})
  WHERE close_approach_date IS NOT NULL AND est_diameter_min_km IS NOT NULL
    AND absolute_magnitude_h IS NOT NULL AND moid_au IS NOT NULL
)
SELECT asteroid_id, name, close_approach_date, est_diameter_min_km, est_diameter_max_km,
  absolute_magnitude_h, relative_velocity_kmh, miss_distance_km, is_sentry_object, moid_au,
  perihelion_dist_au, aphelion_dist_au, eccentricity, semi_major_axis_au, inclination_deg,
  jupiter_tisserand, first_observation_date, is_potentially_hazardous,
  mean_d AS est_diameter_mean_km,
  mean_d / CASE WHEN miss_distance_km < 1e-9 THEN 1e-9 ELSE miss_distance_km END AS diameter_to_distance_ratio,
  pow(mean_d, 3) * pow(relative_velocity_kmh, 2) AS kinetic_energy_proxy,
  ln(1 + miss_distance_km) AS log_miss_distance_km,
  ln(1 + pow(mean_d, 3) * pow(relative_velocity_kmh, 2)) AS log_kinetic_energy_proxy
FROM v"""


def feed_ingest(window: str) -> str:
    """Feed ingest over the day keys satisfying ``window`` (a condition on feed_date)."""
    return _derived(f"""
WITH {FEED_LISTINGS}, {LATEST_LOOKUP}, {ORBIT_TABLE}, acc AS (
  SELECT fetched_at, response_id, position,
  {flat_columns('o', fallback_date='feed_key', orbit=False)}
  FROM listings, (SELECT max(feed_date) AS last_day FROM listings) AS b
  WHERE {reason('o')} IS NULL AND {window}
), joined AS (
  SELECT acc.* EXCLUDE (fetched_at, response_id, position), orbits.* EXCLUDE (asteroid_id, lookup_id),
    row_number() OVER (PARTITION BY acc.asteroid_id, acc.close_approach_date
                       ORDER BY acc.fetched_at DESC, acc.response_id DESC, acc.position DESC) AS rn
  FROM acc LEFT JOIN orbits USING (asteroid_id)
)
SELECT * EXCLUDE (rn) FROM joined WHERE rn = 1""")


EXPECTED_SQL["ingest_feed_daily"] = feed_ingest("feed_date = last_day")
EXPECTED_SQL["ingest_feed_weekly"] = feed_ingest("feed_date BETWEEN last_day - 6 AND last_day")
EXPECTED_SQL["ingest_feed_stream"] = feed_ingest("TRUE")
EXPECTED_SQL["ingest_backfill"] = _derived(f"""
WITH {BROWSE_OBJECTS}, {LATEST_FETCH}, inrange AS (
  SELECT objects.* FROM objects JOIN chosen USING (fetch_id)
  WHERE objects.page_number >= 0 AND objects.page_number < objects.total_pages
), acc AS (
  SELECT page_number, position,
  {flat_columns('o')}
  FROM inrange WHERE {reason('o')} IS NULL
), firsts AS (
  SELECT *, row_number() OVER (PARTITION BY asteroid_id ORDER BY page_number, position) AS rn FROM acc
)
SELECT * EXCLUDE (rn, page_number, position) FROM firsts WHERE rn = 1""")
