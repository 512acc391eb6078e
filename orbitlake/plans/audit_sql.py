"""DuckDB statements of what the audits of stored scores return."""

from __future__ import annotations

from orbitlake import schemas
from orbitlake.plans.ingest_sql import DOUBLES, feature_table
from orbitlake.plans.sql_common import no_nan, strict_date

_INPUTS = [*DOUBLES, "is_sentry_object"]
_DIFFERENT = " OR ".join(f"then_.{c} IS DISTINCT FROM now_.{c}" for c in _INPUTS)

#: Every pair of a score and a log row that it could have read, the best ranked first.
SNAPSHOT = f"""
WITH scores AS (
  SELECT DISTINCT asteroid_id, close_approach_date, scored_at, model_version, {no_nan('hazard_probability')} AS hazard_probability
  FROM neo_predictions
), valid AS (
  SELECT asteroid_id, {strict_date('close_approach_date')} AS close_approach_date, is_sentry_object, batch_id, ingested_at,
    {", ".join(f"{no_nan(c)} AS {c}" for c in DOUBLES)}
  FROM neo_approaches
), usable AS (
  SELECT DISTINCT * FROM valid WHERE close_approach_date IS NOT NULL AND est_diameter_min_km IS NOT NULL
    AND absolute_magnitude_h IS NOT NULL AND moid_au IS NOT NULL
), then_ AS (
  SELECT s.asteroid_id AS a, s.close_approach_date AS d, s.scored_at AS t, u.* EXCLUDE (asteroid_id, close_approach_date)
  FROM scores s JOIN usable u USING (asteroid_id, close_approach_date)
  WHERE u.ingested_at < date_trunc('day', s.scored_at) + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY s.asteroid_id, s.close_approach_date, s.scored_at
                             ORDER BY u.ingested_at DESC, u.batch_id DESC) = 1
), derived AS (
  SELECT *, (est_diameter_min_km + est_diameter_max_km) / 2.0 AS est_diameter_mean_km FROM then_
)
SELECT s.*, then_.batch_id, then_.ingested_at, {", ".join(f"then_.{c}" for c in schemas.RAW_FEATURES + schemas.ORBITAL_FEATURES)},
  then_.est_diameter_mean_km,
  then_.est_diameter_mean_km / CASE WHEN then_.miss_distance_km < 1e-9 THEN 1e-9 ELSE then_.miss_distance_km END
    AS diameter_to_distance_ratio,
  pow(then_.est_diameter_mean_km, 3) * pow(then_.relative_velocity_kmh, 2) AS kinetic_energy_proxy,
  ln(1 + then_.miss_distance_km) AS log_miss_distance_km,
  ln(1 + pow(then_.est_diameter_mean_km, 3) * pow(then_.relative_velocity_kmh, 2)) AS log_kinetic_energy_proxy,
  CASE WHEN then_.a IS NOT NULL THEN {_DIFFERENT} END AS revised
FROM scores s
LEFT JOIN derived then_ ON then_.a = s.asteroid_id AND then_.d = s.close_approach_date AND then_.t = s.scored_at
LEFT JOIN ({feature_table()}) now_ ON now_.asteroid_id = s.asteroid_id AND now_.close_approach_date = s.close_approach_date
"""

HEAD_TO_HEAD = f"""
WITH latest AS (
  SELECT * FROM neo_predictions
  QUALIFY row_number() OVER (PARTITION BY asteroid_id, close_approach_date, model_version ORDER BY scored_at DESC) = 1
), scored AS (
  SELECT l.asteroid_id, l.close_approach_date, l.model_version AS v, l.predicted_hazardous AS p, f.is_potentially_hazardous AS y
  FROM latest l JOIN ({feature_table()}) f USING (asteroid_id, close_approach_date)
  WHERE l.predicted_hazardous IS NOT NULL
)
SELECT a.v AS version_a, b.v AS version_b, count(*) AS common,
  count(*) FILTER (a.p = a.y AND b.p = a.y) AS both_right, count(*) FILTER (a.p = a.y AND b.p != a.y) AS only_a_right,
  count(*) FILTER (a.p != a.y AND b.p = a.y) AS only_b_right, count(*) FILTER (a.p != a.y AND b.p != a.y) AS both_wrong,
  coalesce(2.0 * count(*) FILTER (a.p = 1 AND a.y = 1) / nullif(count(*) FILTER (a.p = 1) + count(*) FILTER (a.y = 1), 0), 0) AS f1_a,
  coalesce(2.0 * count(*) FILTER (b.p = 1 AND a.y = 1) / nullif(count(*) FILTER (b.p = 1) + count(*) FILTER (a.y = 1), 0), 0) AS f1_b
FROM scored a JOIN scored b ON a.asteroid_id = b.asteroid_id AND a.close_approach_date = b.close_approach_date AND a.v < b.v
GROUP BY ALL
"""

STATUS_CHANGES = f"""
WITH scores AS (
  SELECT DISTINCT ON (asteroid_id, close_approach_date, scored_at) * REPLACE ({no_nan('hazard_probability')} AS hazard_probability)
  FROM neo_predictions WHERE predicted_hazardous IS NOT NULL
)
SELECT asteroid_id, close_approach_date, scored_at, name, predicted_hazardous, hazard_probability, model_version,
  lag(scored_at) OVER w AS previous_scored_at, lag(hazard_probability) OVER w AS previous_probability,
  lag(model_version) OVER w AS previous_version
FROM scores
WINDOW w AS (PARTITION BY asteroid_id, close_approach_date ORDER BY scored_at)
QUALIFY predicted_hazardous != lag(predicted_hazardous) OVER w
"""

EXPECTED_SQL = {
    "scored_feature_snapshot": SNAPSHOT,
    "version_head_to_head": HEAD_TO_HEAD,
    "hazard_status_changes": STATUS_CHANGES,
}
