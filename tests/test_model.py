"""Laws of the fitted classifier and the queries built on it, at sf0.01.

One 300-round fit is made and reused by every test here.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orbitlake import schemas
from orbitlake.operators import metrics
from orbitlake.operators import model as mdl
from orbitlake.plans import training
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def fitted(spark, root):
    return training.fitted_model(spark, root)


def test_scores_every_training_row_and_beats_floor(spark, root, fitted):
    out = training.train_classifier(spark, root)
    data = fitted[2]
    assert out.count() == data.count()
    bad = out.where((F.col("hazard_probability") < 0) | (F.col("hazard_probability") > 1)).count()
    assert bad == 0
    assert out.where((F.col("hazard_probability") >= 0.5) != (F.col("predicted_hazardous") == 1)).count() == 0
    test = out.where(F.col("split") == "test").join(data.select("asteroid_id", schemas.LABEL), "asteroid_id")
    auc = metrics.roc_auc(test, schemas.LABEL, "hazard_probability").first()["roc_auc"]
    assert auc >= 0.9


def test_validation_curve(spark, root, fitted):
    model, _, data = fitted
    curve = {r["round"]: r["validation_auc"] for r in training.validation_curve(spark, root).collect()}
    assert sorted(curve) == list(range(1, 301))
    assert all(0.0 <= v <= 1.0 for v in curve.values())
    val = mdl.score(model, data.where(F.col("split") == "validation"))
    full = metrics.roc_auc(val, schemas.LABEL, "hazard_probability").first()["roc_auc"]
    assert curve[300] == pytest.approx(full, abs=1e-9)


def test_feature_importance_laws(spark, root, fitted):
    rows = training.feature_importance(spark, root).collect()
    assert rows
    assert all(r["feature"] in schemas.MODEL_FEATURES and r["splits"] >= 1 and r["gain"] > 0 for r in rows)
    assert sum(r["splits"] for r in rows) <= 300 * 7


def test_batch_score_one_row_per_input_and_nulls(spark, root, fitted):
    model = fitted[0]
    out = training.batch_score(spark, root, start=dt.date(2025, 6, 1), end=dt.date(2025, 7, 1))
    assert out.select("model_version").distinct().count() == 1
    assert out.count() == out.select(*schemas.APPROACH_KEYS).distinct().count()
    # A made-up row with most features missing is still scored.
    row = {c: None for c in schemas.FEATURE_TABLE_COLUMNS}
    row.update(asteroid_id="x", close_approach_date=dt.date(2025, 1, 1), moid_au=0.01)
    df = spark.createDataFrame([tuple(row[c] for c in schemas.FEATURE_TABLE_COLUMNS)], schemas.FEATURE_TABLE_SCHEMA)
    p = mdl.score(model, df, "1").first()["hazard_probability"]
    assert 0.0 <= p <= 1.0


def test_saved_model_round_trip(spark, root, fitted, tmp_path):
    from pyspark.ml import PipelineModel

    model, _, data = fitted
    model.write().overwrite().save(str(tmp_path / "m"))
    again = PipelineModel.load(str(tmp_path / "m"))
    a = {r[0]: r[1] for r in mdl.score(model, data).select("asteroid_id", "hazard_probability").collect()}
    b = {r[0]: r[1] for r in mdl.score(again, data).select("asteroid_id", "hazard_probability").collect()}
    assert a == b


def test_training_job_laws(spark, root, fitted, tmp_path):
    from orbitlake.sources.store import FeatureStore

    store = FeatureStore(spark, str(tmp_path / "store"))
    row = training.training_job(spark, root, store=store).first()
    sizes = {r["split"]: r["n"] for r in fitted[2].groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert (row["train_rows"], row["validation_rows"], row["test_rows"]) == (
        sizes["train"], sizes["validation"], sizes["test"]
    )
    assert row["tp"] + row["fp"] + row["tn"] + row["fn"] == row["test_rows"]
    assert row["f1"] == pytest.approx(2 * row["tp"] / (2 * row["tp"] + row["fp"] + row["fn"]))
    assert row["model_version"] == 29
    runs = store.model_runs.read().collect()
    assert len(runs) == 1 and runs[0]["model_version"] == 29
    cutoff = [p["value"] for p in runs[0]["params"] if p["key"] == "training_cutoff"]
    assert cutoff == ["2025-06-24"]


def test_weekly_backtest_two_weeks(spark, root):
    params = mdl.TreeParams(rounds=5)
    rows = training.weekly_retrain_backtest(spark, root, dt.date(2025, 6, 1), dt.date(2025, 6, 14), params).collect()
    assert [r["week_start"] for r in rows] == [dt.date(2025, 6, 1), dt.date(2025, 6, 8)]
    for r in rows:
        assert r["training_cutoff"] == r["week_start"] - dt.timedelta(days=7)
        assert r["tp"] + r["fp"] + r["tn"] + r["fn"] == r["scored_rows"] > 0
        assert r["roc_auc"] is None or 0.0 <= r["roc_auc"] <= 1.0


def test_sundays():
    assert training.sundays(dt.date(2025, 6, 2), dt.date(2025, 6, 22)) == [
        dt.date(2025, 6, 8), dt.date(2025, 6, 15), dt.date(2025, 6, 22)
    ]
