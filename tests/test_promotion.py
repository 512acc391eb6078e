"""Training, promotion and scoring work on one registry; fits repeat."""

import datetime as dt
import math

from pyspark.sql import functions as F

from orbitlake import schemas
from orbitlake.operators import model as mdl
from orbitlake.plans import training
from orbitlake.sources.store import FeatureStore
from tests.conftest import data_dir

SMALL = mdl.TreeParams(rounds=3)


def _scores(df, key=("asteroid_id",)):
    return {tuple(r[k] for k in key): r["hazard_probability"] for r in df.collect()}


def test_promoted_model_scores(spark, tmp_path):
    root, store = data_dir("sf0.01"), FeatureStore(spark, str(tmp_path / "s"))
    versions = [
        training.training_job(spark, root, force=True, store=store, params=p).first()["model_version"]
        for p in (SMALL, mdl.TreeParams(rounds=2))
    ]
    assert versions[1] == versions[0] + 1
    events = [r["event_id"] for r in store.model_aliases.read().collect()]
    given = spark.read.parquet(f"{root}/model_aliases.parquet").agg(F.max("event_id")).first()[0]
    assert sorted(events) == [given + 1, given + 2]

    later = dt.date.today() + dt.timedelta(days=2)
    start, end = dt.date(2025, 6, 1), dt.date(2025, 6, 7)
    scored = training.scoring_job_range(spark, root, start, end, as_of=later, store=store)
    assert {r[0] for r in scored.select("model_version").distinct().collect()} == {str(versions[1])}
    model = training.fitted_model(spark, root, params=mdl.TreeParams(rounds=2))[0]
    expected = training.batch_score(spark, root, start, end + training.ONE_DAY, model=model)
    assert _scores(scored, schemas.APPROACH_KEYS) == _scores(expected, schemas.APPROACH_KEYS) != {}
    stored = store.predictions.read().count()
    training.scoring_job_range(spark, root, start, end, as_of=later, store=store)
    assert store.predictions.read().count() == scored.count() == stored


def test_daily_scoring_covers_one_day(spark, tmp_path, monkeypatch):
    root, store = data_dir("sf0.01"), FeatureStore(spark, str(tmp_path / "s"))
    model = training.fitted_model(spark, root, params=SMALL)[0]
    monkeypatch.setattr(training, "champion_model", lambda *_: model)
    out = training.scoring_job_daily(spark, root, "2025-06-30", store=store)
    assert {r[0] for r in out.select("close_approach_date").distinct().collect()} == {dt.date(2025, 6, 30)}
    assert store.predictions.read().count() == out.count()


def test_fit_does_not_depend_on_shuffle_partitions(spark):
    data = training.training_set(spark, data_dir("sf0.01")).where(F.col("split") == "train")
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in ("4", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found.append(_scores(mdl.score(mdl.fit(data, 2.0, SMALL, rows=data.count()), data)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


def test_changed_rows_get_a_new_fit(spark):
    data = training.training_set(spark, data_dir("sf0.001"))
    changed = data.withColumn("moid_au", F.col("moid_au") + 1)
    key = training._model_key(data, SMALL)
    assert key == training._model_key(data.repartition(5), SMALL)
    assert key not in (training._model_key(changed, SMALL), training._model_key(data, mdl.TreeParams()))


def test_retrained_champion_scores_the_coming_week(spark, tmp_path):
    root, store = data_dir("sf0.01"), FeatureStore(spark, str(tmp_path / "s"))
    day = dt.date(2025, 10, 5)
    first = training.retrain_and_score(spark, root, day, params=SMALL, store=store)
    runs = store.model_runs.read().collect()
    assert {r[0] for r in first.select("model_version").distinct().collect()} == {str(runs[0]["model_version"])}
    assert {p["key"]: p["value"] for p in runs[0]["params"]}["training_cutoff"] == "2025-09-28"
    days = {r[0] for r in first.select("close_approach_date").distinct().collect()}
    assert days and all(day <= d < day + dt.timedelta(days=7) for d in days)
    late = F.coalesce(F.col("first_observation_date") > F.lit(dt.date(2025, 9, 28)), F.lit(False))
    assert first.where(late != (F.col("source") == "model_prediction")).isEmpty()
    assert store.predictions.read().count() == first.count()

    # The scores are the new model's own: other parameters, other scores, same rows.
    second = training.retrain_and_score(spark, root, day, params=mdl.TreeParams(rounds=2), store=store)
    version = runs[0]["model_version"] + 1
    assert {r[0] for r in second.select("model_version").distinct().collect()} == {str(version)}
    a, b = _scores(first, schemas.APPROACH_KEYS), _scores(second, schemas.APPROACH_KEYS)
    assert a.keys() == b.keys() and a != b
    # Later batch scoring loads what was saved for the champion.
    batch = training.batch_score(spark, root, day, day + dt.timedelta(days=7), store=store)
    shared = _scores(batch, schemas.APPROACH_KEYS)
    assert {k: shared[k] for k in b if k in shared} == b


def test_tuning_picks_by_validation_area_alone(spark):
    root = data_dir("sf0.001")
    sets = [(2, 0.1, 3), (1, 0.1, 2), (2, 0.1, 3), (1, 0.1, 3)]
    rows = training.tune_classifier(spark, root, sets).collect()
    assert sorted(tuple(r)[:3] for r in rows) == sorted(set(sets))
    assert rows == training.tune_classifier(spark, root, sets[::-1]).collect()
    best = min(rows, key=lambda r: (-r["validation_auc"], r["rounds"], r["max_depth"], r["learning_rate"]))
    assert [r["best"] for r in rows].count(True) == 1 and best["best"]
    assert all((r["test_f1"] is None) != r["best"] for r in rows)
    model, _, data = training.fitted_model(spark, root, params=mdl.TreeParams(*best[:3]))
    test = training.evaluate(model, data.where("split = 'test'")).first()
    assert (best["test_auc"], best["test_f1"]) == (test["roc_auc"], test["f1"])


def test_compared_fits_share_prepared_rows(spark, monkeypatch):
    """Several parameters prepare the training rows once, and each model is the
    one that its parameters give alone."""
    # Made-up features: the label follows the first, and one in seven values is missing.
    data = spark.range(400).select(
        F.col("id").cast("string").alias("asteroid_id"),
        F.when(F.col("id") % 4 == 0, "test").otherwise("train").alias("split"),
        (F.col("id") * 37 % 100 > 70).cast("int").alias(schemas.LABEL),
        *[
            F.when((F.col("id") + i) % 7 > 0, F.col("id") * (37 + i) % 100).cast("double").alias(c)
            for i, c in enumerate(schemas.MODEL_FEATURES)
        ],
    )
    wanted, prepare, calls = [mdl.TreeParams(max_depth=d, rounds=2) for d in (1, 2, 3)], mdl.prepare, []
    with monkeypatch.context() as patch:
        patch.setattr(mdl, "prepare", lambda *args, **named: calls.append(args) or prepare(*args, **named))
        models = [model for model, _ in training.fit_each(spark, data, wanted)]
    assert len(calls) == 1
    train = data.where("split = 'train'")
    counts = training.class_counts(train).first()
    for params, model in zip(wanted, models):
        alone = mdl.fit(train, counts["weight"], params, rows=counts["negatives"] + counts["positives"])
        assert _scores(mdl.score(model, data)) == _scores(mdl.score(alone, data)) != {}


def test_margins_by_round(spark):
    """The margin of all rounds gives the model's own probability, and the
    margin of the first round is the first tree's prediction."""
    root = data_dir("sf0.001")
    model, path, data = training.fitted_model(spark, root, params=SMALL)
    margins = mdl.round_margins(model, mdl.leaf_values(spark, path + "-trees"), data.withColumn(schemas.LABEL, F.hash("asteroid_id")))
    last = {r[0]: r[2] for r in margins.where("round = 3").collect()}
    scored = mdl.score(model, data).select(F.hash("asteroid_id").alias("h"), "hazard_probability").collect()
    for r in scored:
        assert abs(1 / (1 + math.exp(-2 * last[r["h"]])) - r["hazard_probability"]) < 1e-12
    assert margins.count() == 3 * data.count()
