"""Audits of made-up scores, with results worked out by hand."""

import datetime as dt
import json

import pytest

from orbitlake import schemas
from orbitlake.operators import model as mdl
from orbitlake.plans import audit, training
from orbitlake.sources.store import FeatureStore
from tests.conftest import data_dir
from tests.landed_rows import at, listed, log_row, prediction, write

DAY = "2025-03-01"


def _folder(spark, tmp_path, log=(), scores=()):
    root = str(tmp_path / "tables")
    write(spark, root, "neo_approaches", schemas.APPROACH_LOG_SCHEMA, list(log))
    write(spark, root, "neo_predictions", schemas.PREDICTION_LOG_SCHEMA, list(scores))
    return root


def test_snapshot_reads_the_version_of_the_day(spark, tmp_path):
    """Versions of 1, 2 and 5 January; scores before, on and between them."""
    log = [
        log_row("1", DAY, "2025-01-01T10:00", 1, moid_au=0.1),
        log_row("1", DAY, "2025-01-02T23:59", 2, moid_au=0.2),
        log_row("1", DAY, "2025-01-02T23:59", 3, moid_au=0.3),
        log_row("1", DAY, "2025-01-05T00:00", 4, moid_au=0.4),
        log_row("1", DAY, "2025-01-06T00:00", 5, moid_au=None),  # never valid
        log_row("2", DAY, "2025-01-01", 1, eccentricity=None),
    ]
    times = ["2024-12-31T23:00", "2025-01-01T00:00", "2025-01-02T01:00", "2025-01-04T12:00", "2025-01-05T00:00"]
    scores = [prediction("1", DAY, t) for t in times] + [prediction("2", DAY, times[-1], p=float("nan"))]
    root = _folder(spark, tmp_path, log + log[:2], scores + scores)
    rows = audit.scored_feature_snapshot(spark, root).collect()
    found = {(r["asteroid_id"], r["scored_at"].replace(tzinfo=dt.timezone.utc)): (r["batch_id"], r["moid_au"], r["revised"]) for r in rows}
    expected = [(None, None, None), (1, 0.1, True), (3, 0.3, True), (3, 0.3, True), (4, 0.4, False)]
    assert len(rows) == 6
    assert found == {("1", at(t)): e for t, e in zip(times, expected)} | {("2", at(times[-1])): (1, 0.5, False)}
    assert [r["hazard_probability"] for r in rows if r["asteroid_id"] == "2"] == [None]


def test_catch_up_scores_what_is_stale_once(spark, tmp_path, monkeypatch):
    log = [log_row(str(i), DAY, "2025-01-02", moid_au=0.2) for i in range(6)]
    log += [log_row("4", DAY, "2025-01-01", moid_au=0.1), log_row("5", DAY, "2025-01-01", moid_au=0.2)]
    scores = [
        prediction("1", DAY, "2025-01-03", p=None),
        prediction("2", DAY, "2025-01-01"),  # nothing was ingested yet
        prediction("3", DAY, "2025-01-03"),
        prediction("4", DAY, "2025-01-01"),
        prediction("5", DAY, "2025-01-01"),  # written again with the same values
        prediction("9", DAY, "2025-01-01"),  # no features at all
    ]
    root = _folder(spark, tmp_path, log, scores)
    for name in ("model_runs", "model_aliases"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    model = training.fitted_model(spark, data_dir("sf0.001"), params=mdl.TreeParams(rounds=2))[0]
    monkeypatch.setattr(audit, "champion_model", lambda *_: model)
    store = FeatureStore(spark, str(tmp_path / "s"))
    store.predictions.upsert(spark.read.parquet(f"{root}/neo_predictions.parquet"))

    out = audit.scoring_catch_up(spark, root, store)
    rows = {r["asteroid_id"]: r for r in out.collect()}
    assert {a: r["reason"] for a, r in rows.items()} == {"0": "never_scored", "1": "no_score", "2": "no_features", "4": "revised"}
    assert all(0 <= r["hazard_probability"] <= 1 and r["model_version"] for r in rows.values())
    assert store.predictions.read().count() == 7
    # Nothing is left to do, so no model is asked for.
    monkeypatch.setattr(audit, "champion_model", None)
    again = audit.scoring_catch_up(spark, root, store)
    assert again.isEmpty() and again.columns == out.columns


def test_versions_head_to_head(spark, tmp_path):
    """Labels 1, 1, 0, 0; version 10 scores three approaches, 9 all, 2 one."""
    log = [log_row(str(i), DAY, "2025-01-01", is_potentially_hazardous=int(i < 2)) for i in range(4)]
    told = {"9": [1, 0, 1, 0], "10": [1, 1, 1, None], "2": [None, None, None, 1]}
    scores = [prediction(str(i), DAY, "2025-01-02", p, version=v) for v, ps in told.items() for i, p in enumerate(ps)]
    scores += [prediction("1", DAY, "2025-01-01", 1, version="9"), prediction("8", DAY, "2025-01-01", 1, version="9")]
    root = _folder(spark, tmp_path, log, scores)
    found = sorted(tuple(r) for r in audit.version_head_to_head(spark, root).collect())
    assert found == [("10", "9", 3, 1, 1, 0, 1, pytest.approx(0.8), 0.5), ("2", "9", 1, 0, 0, 1, 0, 0.0, 0.0)]


def test_status_changes(spark, tmp_path):
    classes = [0, 0, 1, None, 1, 0]
    scores = [prediction("1", DAY, f"2025-01-0{i + 1}", c, p=i / 10, version=str(i)) for i, c in enumerate(classes)]
    root = _folder(spark, tmp_path, [], scores[::-1] + scores + [prediction("2", DAY, "2025-01-01", 1)])
    rows = sorted(audit.hazard_status_changes(spark, root).collect(), key=lambda r: r["scored_at"])
    assert [(r["model_version"], r["predicted_hazardous"], r["previous_version"], r["previous_probability"]) for r in rows] == [
        ("2", 1, "1", 0.1),
        ("5", 0, "4", 0.4),
    ]


def test_catalogue_labels(spark, tmp_path):
    """Asteroid 1 turns hazardous by a later lookup; the flag of 2 says nothing
    in its newest record; 3 has none, which means 0; 4 has only a text."""
    root = _folder(spark, tmp_path, [], [
        prediction("1", DAY, "2025-01-01", 0),
        prediction("1", "2025-04-01", "2025-01-01", 1, p=0.9),
        prediction("2", DAY, "2025-01-01", 1, source="model_prediction"),
        prediction("3", DAY, "2025-01-01", 0, p=float("nan")),
        prediction("4", DAY, "2025-01-01", 1),
    ])
    absent = listed("3", DAY)
    del absent["is_potentially_hazardous_asteroid"]
    pages = [[listed("1", DAY), listed("2", DAY, True), absent], [listed("2", DAY, None), listed("4", DAY, "true"), listed(None, DAY)]]
    fetched = [(i, 1, at(f"2025-01-0{i + 1}"), i, 200, json.dumps({"near_earth_objects": p})) for i, p in enumerate(pages)]
    write(spark, root, "neo_browse_pages", schemas.BROWSE_PAGE_SCHEMA, fetched)
    looked_up = [(1, "1", at("2025-01-01"), 200, json.dumps(listed("1", DAY, True))), (2, "1", at("2025-02-01"), 200, "no json")]
    write(spark, root, "neo_lookups", schemas.LOOKUP_SCHEMA, looked_up)
    found = {r["source"]: tuple(r)[1:] for r in audit.catalogue_label_performance(spark, root).collect()}
    assert found == {
        # Labels 1, 1, 0 for classes 0, 1, 0: one hit, one miss.
        "nasa_catalog": (3, pytest.approx(2 / 3), 1.0, 0.5, None),
        "model_prediction": (1, 1.0, 1.0, 1.0, None),
    }
    other = spark.createDataFrame([("1", dt.date(2025, 3, 1), 0)], "asteroid_id string, close_approach_date date, truth int")
    row = audit.catalogue_label_performance(spark, root, schemas.APPROACH_KEYS, "truth", labels=other).first()
    assert (row["n_evaluated"], row["f1"]) == (1, 0.0)
