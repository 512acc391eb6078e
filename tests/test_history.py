"""Period monitoring equals the single-run queries on each of its days."""

import datetime as dt

import pytest

from orbitlake.plans import history, monitoring
from orbitlake.sources import tables
from tests.compare import spark_rows
from tests.conftest import data_dir


def _rows(df, cols):
    return [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in spark_rows(df, cols)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weekly_history_matches_single_runs(spark, folder):
    root = data_dir(folder)
    day = dt.date(2025, 7, 7)
    cols = ["feature", "statistic", "p_value", "drifted", "n_reference", "n_current"]
    hist = history.drift_weekly_history(spark, root, day, day)
    assert _rows(hist, cols) == _rows(monitoring.ks_drift(spark, root, day), cols)


@pytest.mark.parametrize("day", [dt.date(2024, 3, 3), dt.date(2025, 7, 1), dt.date(2025, 12, 30)])
def test_monitoring_history_matches_single_runs(spark, day):
    root = data_dir("sf0.01")
    log, preds = tables.approach_log(spark, root), tables.prediction_log(spark, root)
    cols = ["run_date", "window_start", "window_end", "metric", "value"]
    hist = history.history_metrics(spark, log, preds, day, day)
    single, _ = monitoring.monitoring_metrics(log, preds, day)
    assert _rows(hist, cols) == _rows(single, cols)
