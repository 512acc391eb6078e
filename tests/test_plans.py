"""Physical plans: filters reach the scans, upserts read only touched
partitions, and row-level work stays in the JVM."""

import contextlib
import io

from orbitlake.operators import feature_table as ft
from orbitlake.plans import dashboard, monitoring
from orbitlake.sources import tables
from orbitlake.sources.store import FeatureStore
from tests.conftest import data_dir


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_ingest_window_is_pushed_to_the_scan(spark):
    log = tables.approach_log(spark, data_dir("sf0.01"))
    text = plan(ft.build_feature_table(ft.ingested_between(log, "2025-07-01", "2025-07-02")))
    assert "GreaterThanOrEqual(ingested_at" in text and "LessThan(ingested_at" in text


def test_upsert_reads_only_touched_partitions(spark, tmp_path):
    root = data_dir("sf0.01")
    store = FeatureStore(spark, str(tmp_path / "store"))
    log = tables.approach_log(spark, root)
    store.features.upsert(ft.build_feature_table(ft.ingested_before(log, "2025-07-01")))
    batch = ft.build_feature_table(ft.ingested_between(log, "2025-07-01", "2025-07-02"))
    text = plan(store.features.lookup(batch))
    assert "PartitionFilters: [" in text and "approach_month" in text.split("PartitionFilters: [")[1].split("]")[0]


def test_projection_reaches_the_scan(spark):
    text = plan(dashboard.top_hazard_approaches(spark, data_dir("sf0.01")))
    schema = text.split("ReadSchema: ")[1].splitlines()[0]
    assert "first_observation_date" not in schema and "model_version" not in schema


def test_no_python_or_global_window_over_rows(spark):
    root = data_dir("sf0.01")
    for df in (
        ft.build_feature_table(tables.approach_log(spark, root)),
        monitoring.lagged_prediction_labels(spark, root),
        monitoring.data_quality_daily(spark, root),
    ):
        text = plan(df)
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
        # Versions and groups are chosen by aggregation, never by a window.
        assert ") Window" not in text
