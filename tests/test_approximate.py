"""Approximate queries stay within their stated error of the exact answers."""

import random

import pytest

from orbitlake import schemas
from orbitlake.operators import feature_table as ft
from orbitlake.operators import metrics
from orbitlake.plans import landing, monitoring
from orbitlake.plans.landing_sql import FEED_LISTINGS
from orbitlake.sources import tables
from tests.compare import duck
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


def test_distinct_objects_within_five_percent(spark, root):
    exact = dict(
        duck(root).execute(
            f"WITH {FEED_LISTINGS} SELECT feed_date, count(DISTINCT json_extract_string(o, '$.id')) FROM listings "
            "WHERE json_extract_string(o, '$.id') IS NOT NULL GROUP BY ALL"
        ).fetchall()
    )
    got = {r["feed_date"]: r["distinct_objects"] for r in landing.approx_distinct_objects_daily(spark, root).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_roc_auc_binned_within_tolerance(spark, root):
    exact = {r["model_version"]: r for r in monitoring.roc_auc_by_version(spark, root).collect()}
    approx = {r["model_version"]: r for r in monitoring.approx_roc_auc_by_version(spark, root).collect()}
    assert set(exact) == set(approx)
    for v, e in exact.items():
        a = approx[v]
        assert (a["positives"], a["negatives"]) == (e["positives"], e["negatives"])
        if e["roc_auc"] is None:
            assert a["roc_auc"] is None
        else:
            assert abs(a["roc_auc"] - e["roc_auc"]) <= 0.005


@pytest.mark.parametrize("scale", [1.0, 1e-6, 1e-12])
def test_roc_auc_binned_however_close_the_scores(spark, scale):
    rnd = random.Random(5)
    rows = [(y, scale * (0.0 if rnd.random() < 0.3 else rnd.betavariate(2 + 2 * y, 3))) for y in (0, 1, 0, 0) * 1500]
    df = spark.createDataFrame(rows, "y int, s double")
    exact, approx = (f(df, "y", "s").first()["roc_auc"] for f in (metrics.roc_auc, metrics.approx_roc_auc))
    assert abs(exact - approx) <= 0.0025


def test_ks_binned_within_tolerance(spark, root):
    exact = {r["feature"]: r for r in monitoring.ks_drift(spark, root).collect()}
    approx = {r["feature"]: r for r in monitoring.approx_ks_drift(spark, root).collect()}
    assert set(exact) == set(approx)
    for f, e in exact.items():
        a = approx[f]
        assert (a["n_reference"], a["n_current"]) == (e["n_reference"], e["n_current"])
        assert abs(a["statistic"] - e["statistic"]) <= max(0.005, 0.05 * e["statistic"])


def test_quantile_ranks(spark, root):
    feats = ft.build_feature_table(tables.approach_log(spark, root))
    values = {
        f: sorted(r[0] for r in feats.select(f).where(f"{f} IS NOT NULL AND NOT isnan({f})").collect())
        for f in schemas.MODEL_FEATURES
    }
    for r in monitoring.approx_feature_quantiles(spark, root).collect():
        vals = values[r["feature"]]
        assert r["n"] == len(vals)
        if not vals:
            assert r["value"] is None
            continue
        below = sum(v < r["value"] for v in vals)
        upto = sum(v <= r["value"] for v in vals)
        target, slack = r["quantile"] * len(vals), 0.001 * len(vals) + 1
        assert below - slack <= target <= upto + slack
