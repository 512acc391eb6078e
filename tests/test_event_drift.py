"""Drift of event values on made-up events, against every possible arrangement."""

import datetime as dt
from itertools import combinations

import pytest

from orbitlake.plans import monitoring


def _distance(a, b) -> float:
    return max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in (*a, *b))


def test_event_drift_compares_a_week_with_ninety_days(spark, tmp_path):
    now, before = [1.0, 2.5, 3.5], [2.0, 3.0, 4.0, 5.0]

    def events(kind, day, values):
        return [(kind, dt.datetime.fromisoformat(f"{day}T12:00+00:00"), v) for v in values]

    rows = events("a", "2024-01-24", now[:2]) + events("a", "2024-01-30", now[2:]) + events("a", "2024-01-30", [None, float("nan")])
    rows += events("a", "2024-01-23", before[:1]) + events("a", "2023-10-26", before[1:])
    rows += events("a", "2024-01-31", [99.0]) + events("a", "2023-10-25", [-99.0])  # outside both windows
    rows += events("b", "2024-01-25", [1.0, 2.0]) + events(None, "2024-01-25", [1.0])  # nothing to compare with
    spark.createDataFrame(rows, "event_type string, ts timestamp, value double").write.parquet(f"{tmp_path}/events.parquet")
    found = monitoring.events_value_drift(spark, str(tmp_path)).collect()
    assert [(r["feature"], r["n_reference"], r["n_current"]) for r in found] == [("a", 4, 3)]
    wanted = _distance(now, before)
    pool = range(7)
    splits = [_distance(c, [x for x in pool if x not in c]) for c in combinations(pool, 3)]
    assert found[0]["statistic"] == pytest.approx(wanted)
    assert found[0]["p_value"] == pytest.approx(sum(d >= wanted - 1e-9 for d in splits) / len(splits))
    assert found[0]["drifted"] is False
