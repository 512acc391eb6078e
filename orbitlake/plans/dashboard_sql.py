"""DuckDB statements of what the prediction-table and dashboard queries return."""

from __future__ import annotations

from orbitlake.plans.ingest_sql import feature_table
from orbitlake.plans.sql_common import strict_date
from orbitlake.plans.monitoring_sql import prediction_table

CHAMPION = """
SELECT a.model_version, a.set_at, r.run_id, r.trained_at,
  %s AS training_cutoff,
  list_filter(r.metrics, lambda x: x.key = 'f1')[1].value AS f1
FROM (SELECT * FROM model_aliases WHERE alias = 'champion' %%s ORDER BY set_at DESC, event_id DESC LIMIT 1) a
LEFT JOIN model_runs r USING (model_version)""" % strict_date("list_filter(r.params, lambda x: x.key = 'training_cutoff')[1].value")

CURRENT_CHAMPION = CHAMPION % ""

EXPECTED_SQL = {
    "provenance_tag": f"""
WITH c AS ({CURRENT_CHAMPION})
SELECT f.asteroid_id, f.close_approach_date, f.first_observation_date,
  CASE WHEN f.first_observation_date > (SELECT training_cutoff FROM c) THEN 'model_prediction' ELSE 'nasa_catalog' END AS source
FROM ({feature_table()}) f""",
    "prediction_store_upsert": prediction_table("scored_at < TIMESTAMPTZ '2025-07-02 00:00:00+00'"),
    "prediction_log_stream": prediction_table(),
    "scoring_summary": """
WITH d AS (SELECT DISTINCT ON (asteroid_id, close_approach_date, scored_at) * FROM neo_predictions)
SELECT CAST(scored_at AT TIME ZONE 'UTC' AS DATE) AS scoring_date, count(*) AS total,
  count(*) FILTER (WHERE source = 'model_prediction') AS new_objects,
  count(*) FILTER (WHERE source = 'nasa_catalog') AS known_objects,
  count(*) FILTER (WHERE predicted_hazardous = 1) AS hazardous
FROM d GROUP BY ALL""",
    "dashboard_summary": f"""
WITH p AS ({prediction_table()}), c AS ({CURRENT_CHAMPION})
SELECT count(*) AS total, count(*) FILTER (WHERE predicted_hazardous = 1) AS hazardous,
  count(*) FILTER (WHERE predicted_hazardous = 0) AS safe,
  count(*) FILTER (WHERE source = 'model_prediction') AS new_objects,
  avg(hazard_probability) AS mean_probability,
  (SELECT model_version FROM c) AS champion_version, (SELECT training_cutoff FROM c) AS champion_cutoff,
  coalesce(date_diff('day', min(close_approach_date), max(close_approach_date)) + 1, 0) AS history_days
FROM p""",
    "top_hazard_approaches": f"""
SELECT row_number() OVER (ORDER BY hazard_probability DESC, asteroid_id, close_approach_date) AS rank,
  asteroid_id, close_approach_date, name, hazard_probability
FROM ({prediction_table()}) WHERE hazard_probability IS NOT NULL
ORDER BY hazard_probability DESC, asteroid_id, close_approach_date LIMIT 10""",
}
