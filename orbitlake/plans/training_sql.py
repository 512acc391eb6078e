"""DuckDB statements of what the training-set queries return, at the
default run date 2025-07-01 and cutoff 2025-06-24."""

from __future__ import annotations

from orbitlake.plans.ingest_sql import latest_table

SPLIT = """CASE
    WHEN ('0x' || substr(md5('42:' || asteroid_id), 1, 8))::BIGINT / 4294967296.0 < 0.6 THEN 'train'
    WHEN ('0x' || substr(md5('42:' || asteroid_id), 1, 8))::BIGINT / 4294967296.0 < 0.8 THEN 'validation'
    ELSE 'test' END"""

TRAINING_SET = f"""
SELECT *, {SPLIT} AS split
FROM ({latest_table("ingested_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'")})
WHERE first_observation_date <= DATE '2025-06-24'"""

EXPECTED_SQL = {
    "training_set": TRAINING_SET,
    "class_weight": f"""
SELECT count(*) FILTER (WHERE is_potentially_hazardous = 0) AS negatives,
  count(*) FILTER (WHERE is_potentially_hazardous = 1) AS positives,
  sqrt(count(*) FILTER (WHERE is_potentially_hazardous = 0) / count(*) FILTER (WHERE is_potentially_hazardous = 1)::DOUBLE) AS weight
FROM ({TRAINING_SET}) WHERE split = 'train'""",
}
