"""DuckDB statements of what the monitoring queries return, at the default
run date 2025-07-01 (see plans.defaults)."""

from __future__ import annotations

from orbitlake.plans.ingest_sql import feature_table

T = "DATE '2025-07-01'"
T_TS = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"

QUALITY_COLUMNS = [
    "asteroid_id", "name", "close_approach_date", "est_diameter_min_km", "est_diameter_max_km",
    "absolute_magnitude_h", "relative_velocity_kmh", "miss_distance_km", "is_sentry_object", "moid_au",
    "perihelion_dist_au", "aphelion_dist_au", "eccentricity", "semi_major_axis_au", "inclination_deg",
    "jupiter_tisserand", "first_observation_date", "est_diameter_mean_km", "diameter_to_distance_ratio",
    "kinetic_energy_proxy", "log_miss_distance_km", "log_kinetic_energy_proxy",
]


def prediction_table(where: str = "TRUE") -> str:
    """Per approach key, the latest-scored prediction among rows matching ``where``."""
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT asteroid_id, name, close_approach_date, first_observation_date, predicted_hazardous,
    CASE WHEN isnan(hazard_probability) THEN NULL ELSE hazard_probability END AS hazard_probability,
    model_version, source, scored_at,
    row_number() OVER (PARTITION BY asteroid_id, close_approach_date ORDER BY scored_at DESC) AS rn
  FROM neo_predictions WHERE {where}
) WHERE rn = 1"""


def quality(source: str, by: str | None = None) -> str:
    nulls = " + ".join(f"CAST({c} IS NULL AS INT)" for c in QUALITY_COLUMNS)
    tup = ", ".join(QUALITY_COLUMNS)
    group = f"GROUP BY {by}" if by else ""
    sel = f"{by}, " if by else ""
    return f"""
WITH q AS (
  SELECT {sel}count(*) AS rows, coalesce(sum({nulls}), 0) AS null_cells,
         count(*) - count(DISTINCT ({tup})) AS duplicate_rows
  FROM ({source}) {group}
)
SELECT {sel}rows, null_cells, duplicate_rows,
  CASE WHEN rows > 0 THEN null_cells / (rows * 22.0) END AS null_ratio,
  coalesce(rows >= 5 AND null_cells / (rows * 22.0) < 0.05, false) AS healthy
FROM q"""


def distribution(source: str, by: str | None = None) -> str:
    group = f"GROUP BY {by}" if by else ""
    sel = f"{by}, " if by else ""
    return f"""
SELECT {sel}count(*) AS n_predictions, avg(hazard_probability) AS mean_proba,
  stddev_samp(hazard_probability) AS std_proba,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE predicted_hazardous = 1) / count(*)::DOUBLE END AS pct_hazardous
FROM ({source}) {group}"""


def auc(source: str, label: str, score: str, by: str | None = None) -> str:
    """Exact ROC area (ties half) of ``source`` per ``by``: positives, negatives, roc_auc."""
    g = by or "NULL"
    return f"""
WITH s AS (
  SELECT {g} AS g, {score} AS score, count(*) FILTER (WHERE {label} = 1) AS pos, count(*) FILTER (WHERE {label} = 0) AS neg
  FROM ({source}) WHERE {score} IS NOT NULL AND NOT isnan({score}) AND {label} IS NOT NULL GROUP BY ALL
), c AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY g ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM s
)
SELECT g{' AS ' + by if by else ''}, sum(pos) AS positives, sum(neg) AS negatives,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc
FROM c GROUP BY g"""


def confusion(source: str, by: str | None = None) -> str:
    group = f"GROUP BY {by}" if by else ""
    sel = f"{by}, " if by else ""
    return f"""
WITH c AS (
  SELECT {sel}
    count(*) FILTER (WHERE predicted_hazardous = 1 AND is_potentially_hazardous = 1) AS tp,
    count(*) FILTER (WHERE predicted_hazardous = 1 AND is_potentially_hazardous = 0) AS fp,
    count(*) FILTER (WHERE predicted_hazardous = 0 AND is_potentially_hazardous = 0) AS tn,
    count(*) FILTER (WHERE predicted_hazardous = 0 AND is_potentially_hazardous = 1) AS fn
  FROM ({source}) {group}
)
SELECT {sel}tp, fp, tn, fn,
  CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn) / (tp + fp + tn + fn)::DOUBLE END AS accuracy,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp)::DOUBLE ELSE 0.0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn)::DOUBLE ELSE 0.0 END AS recall,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn)::DOUBLE ELSE 0.0 END AS f1
FROM c"""


F_T = feature_table(f"ingested_at < {T_TS}")
P_T = prediction_table(f"scored_at < {T_TS}")
LAGGED = f"""
SELECT p.asteroid_id, p.close_approach_date, p.predicted_hazardous, p.hazard_probability, f.is_potentially_hazardous
FROM ({P_T}) p JOIN ({F_T}) f USING (asteroid_id, close_approach_date)
WHERE p.close_approach_date BETWEEN {T} - 37 AND {T} - 30
  AND f.close_approach_date >= {T} - 37 AND f.close_approach_date < {T} - 30"""
LABELLED = f"""
SELECT p.*, f.is_potentially_hazardous
FROM ({prediction_table()}) p JOIN ({feature_table()}) f USING (asteroid_id, close_approach_date)"""

#: Each distinct probability of a version tried as its threshold, the best first.
DECISION_THRESHOLD = f"""
WITH scored AS (
  SELECT model_version, hazard_probability AS p, is_potentially_hazardous AS y FROM ({LABELLED}) WHERE hazard_probability IS NOT NULL
), counts AS (
  SELECT model_version, p, count(*) AS n, sum(y) AS pos FROM scored GROUP BY ALL
), tried AS (
  SELECT *, sum(n) OVER above AS called, sum(pos) OVER above AS tp, sum(pos) OVER (PARTITION BY model_version) AS positives,
    sum(n) OVER (PARTITION BY model_version) AS rows
  FROM counts WINDOW above AS (PARTITION BY model_version ORDER BY p DESC)
), usual AS (
  SELECT model_version,
    coalesce(2.0 * count(*) FILTER (y = 1 AND p >= 0.5) / nullif(count(*) FILTER (p >= 0.5) + sum(y), 0), 0) AS default_f1
  FROM scored GROUP BY ALL
)
SELECT model_version, rows, CASE WHEN positives > 0 THEN p END AS threshold,
  CASE WHEN positives > 0 THEN 2.0 * tp / (called + positives) END AS f1, CASE WHEN positives > 0 THEN tp / called END AS precision,
  CASE WHEN positives > 0 THEN tp / positives END AS recall, default_f1
FROM tried JOIN usual USING (model_version)
QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY 2.0 * tp / (called + positives) DESC, p DESC) = 1"""

EXPECTED_SQL = {
    "decision_threshold": DECISION_THRESHOLD,
    "data_quality": quality(f"SELECT * FROM ({F_T}) WHERE close_approach_date >= {T} - 7 AND close_approach_date < {T}"),
    "data_quality_daily": quality(feature_table(), by="close_approach_date"),
    "prediction_distribution": distribution(f"SELECT * FROM ({P_T}) WHERE close_approach_date >= {T} - 7"),
    "prediction_distribution_daily": distribution(prediction_table(), by="close_approach_date"),
    "lagged_prediction_labels": LAGGED,
    "lagged_performance": f"""
WITH n AS (SELECT count(*) AS n_evaluated FROM ({LAGGED})),
c AS ({confusion(f"SELECT * FROM ({LAGGED}) WHERE predicted_hazardous IS NOT NULL")}),
a AS ({auc(LAGGED, "is_potentially_hazardous", "hazard_probability")})
SELECT n_evaluated,
  CASE WHEN n_evaluated > 0 THEN c.f1 END AS f1,
  CASE WHEN n_evaluated > 0 THEN c.precision END AS precision,
  CASE WHEN n_evaluated > 0 THEN c.recall END AS recall,
  CASE WHEN n_evaluated > 0 THEN a.roc_auc END AS roc_auc
FROM n, c LEFT JOIN a ON TRUE""",
    "classification_metrics_by_version": confusion(
        f"SELECT * FROM ({LABELLED}) WHERE predicted_hazardous IS NOT NULL", by="model_version"
    ),
    "roc_auc_by_version": auc(LABELLED, "is_potentially_hazardous", "hazard_probability", by="model_version"),
}
