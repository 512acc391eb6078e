"""DuckDB statements of what the registry queries return."""

from __future__ import annotations

from orbitlake.plans.dashboard_sql import CURRENT_CHAMPION

SCORE = "coalesce(list_filter(metrics, lambda x: x.key = 'f1')[1].value, 0.0)"

EXPECTED_SQL = {
    "current_champion": CURRENT_CHAMPION,
    "champion_gate": f"""
WITH runs AS (SELECT model_version, trained_at, {SCORE} AS score FROM model_runs),
champ AS (
  SELECT r.model_version,
    (SELECT a.model_version FROM model_aliases a WHERE a.alias = 'champion' AND a.set_at < r.trained_at
     ORDER BY a.set_at DESC, a.event_id DESC LIMIT 1) AS champion_version
  FROM runs r
)
SELECT c.model_version, c.champion_version, r.score AS challenger_metric, cr.score AS champion_metric,
  c.champion_version IS NULL OR r.score >= cr.score AS promote
FROM champ c JOIN runs r USING (model_version) LEFT JOIN runs cr ON cr.model_version = c.champion_version""",
    "champion_history_replay": f"""
WITH RECURSIVE ordered AS (
  SELECT model_version, {SCORE} AS score, row_number() OVER (ORDER BY trained_at, model_version) AS i FROM model_runs
), walk AS (
  SELECT i, model_version, score, true AS promoted, model_version AS champion_after, score AS champion_score
  FROM ordered WHERE i = 1
  UNION ALL
  SELECT o.i, o.model_version, o.score, o.score >= w.champion_score,
    CASE WHEN o.score >= w.champion_score THEN o.model_version ELSE w.champion_after END,
    CASE WHEN o.score >= w.champion_score THEN o.score ELSE w.champion_score END
  FROM walk w JOIN ordered o ON o.i = w.i + 1
)
SELECT model_version, score, promoted, champion_after FROM walk""",
}
