"""The drift windows and statistic of ks_drift, stated independently in DuckDB."""

import pytest

from orbitlake import schemas
from orbitlake.plans import monitoring
from orbitlake.plans.ingest_sql import feature_table, latest_table
from tests.compare import duck
from tests.conftest import data_dir

T = "DATE '2025-07-01'"
BEFORE_T = "ingested_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'"


def ks_statement() -> str:
    cols = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in schemas.MODEL_FEATURES)
    names = ", ".join(schemas.MODEL_FEATURES)
    return f"""
WITH cur AS (
  SELECT 'current' AS side, {cols} FROM ({feature_table(BEFORE_T)})
  WHERE close_approach_date >= {T} - 7 AND close_approach_date < {T}
), ref AS (
  SELECT 'reference' AS side, {cols} FROM ({latest_table(BEFORE_T)})
  WHERE close_approach_date >= {T} - 97 AND close_approach_date < {T} - 7
), long AS (
  UNPIVOT (SELECT * FROM cur UNION ALL SELECT * FROM ref) ON {names} INTO NAME feature VALUE value
), clean AS (SELECT * FROM long WHERE value IS NOT NULL AND NOT isnan(value)),
sizes AS (
  SELECT feature, count(*) FILTER (WHERE side = 'reference') AS n, count(*) FILTER (WHERE side = 'current') AS m
  FROM clean GROUP BY feature
), counts AS (
  SELECT feature, value, count(*) FILTER (WHERE side = 'reference') AS r, count(*) FILTER (WHERE side = 'current') AS c
  FROM clean GROUP BY feature, value
), cum AS (
  SELECT feature, sum(r) OVER w AS cr, sum(c) OVER w AS cc FROM counts
  WINDOW w AS (PARTITION BY feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT s.feature, max(abs(cr / s.n - cc / s.m)) AS statistic, s.n AS n_reference, s.m AS n_current
FROM cum JOIN sizes s USING (feature) WHERE s.n >= 2 AND s.m >= 2
GROUP BY s.feature, s.n, s.m"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ks_drift_windows_and_statistic(spark, folder):
    root = data_dir(folder)
    want = {r[0]: (r[1], r[2], r[3]) for r in duck(root).execute(ks_statement()).fetchall()}
    got = {r["feature"]: (r["statistic"], r["n_reference"], r["n_current"]) for r in monitoring.ks_drift(spark, root).collect()}
    assert set(got) == set(want)
    for f, (stat, n, m) in want.items():
        assert got[f][1:] == (n, m)
        assert got[f][0] == pytest.approx(stat, abs=1e-12)
