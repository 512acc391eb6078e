"""Training and scoring jobs.

training_set -> class_weight -> fit -> evaluate on the test split ->
record the run -> promotion gate; then batch scoring with the champion,
provenance tagging and an upsert into the prediction table.

A fit is deterministic for given rows and parameters, so a fitted model is
saved under a key derived from them and loaded again by later queries instead
of being refitted.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitlake import schemas
from orbitlake.functions.values import as_date, date_lit
from orbitlake.operators import feature_table as ft
from orbitlake.operators import metrics
from orbitlake.operators import model as mdl
from orbitlake.operators import predictions as pops
from orbitlake.plans.defaults import DEFAULT_AS_OF
from orbitlake.operators.registry import metric as metric_of
from orbitlake.plans.registry import Champion, midnight, registry_tables, resolve_champion
from orbitlake.sources import tables
from orbitlake.sources.store import FeatureStore, checkpoint_root, materialize, read_if_exists

SPLITS = (("train", 0.6), ("validation", 0.2), ("test", 0.2))
ONE_DAY = dt.timedelta(days=1)
#: Fits that run at once when parameters are compared.
SIDE_BY_SIDE = 4


def split_column(entity: str = "asteroid_id", seed: int = 42) -> F.Column:
    """train / validation / test from a hash of (seed, entity) alone: stable
    across runs and partitionings, and an entity never lands in two splits."""
    h = F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(entity))), 1, 8), 16, 10).cast("double")
    u = h / F.lit(4294967296.0)
    out, edge = None, 0.0
    for name, share in SPLITS[:-1]:
        edge += share
        out = (F.when(u < edge, F.lit(name)) if out is None else out.when(u < edge, F.lit(name)))
    return out.otherwise(F.lit(SPLITS[-1][0]))


def default_cutoff(as_of, cutoff):
    return as_date(cutoff) or (as_date(as_of) - dt.timedelta(days=7))


def build_training_set(log: DataFrame, as_of, cutoff=None, seed: int = 42) -> DataFrame:
    """Latest row per asteroid among rows ingested before ``as_of``, first
    observed by the cutoff (a NULL date fails), with its split."""
    latest = ft.build_latest_table(ft.build_feature_table(ft.ingested_before(log, as_of)))
    kept = latest.where(F.col("first_observation_date") <= date_lit(default_cutoff(as_of, cutoff)))
    return kept.withColumn("split", split_column(seed=seed))


def training_set(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, cutoff=None, seed: int = 42) -> DataFrame:
    """The leakage-safe training set with a 60/20/20 split by asteroid."""
    return build_training_set(tables.approach_log(spark, root), as_of, cutoff, seed)


def class_counts(train: DataFrame) -> DataFrame:
    """negatives, positives and weight = sqrt(negatives / positives); the
    query fails when either class is absent."""
    agg = train.agg(
        F.count_if(F.col(schemas.LABEL) == 0).alias("negatives"),
        F.count_if(F.col(schemas.LABEL) == 1).alias("positives"),
    )
    missing = (F.col("negatives") == 0) | (F.col("positives") == 0)
    weight = F.when(missing, F.raise_error(F.lit("both classes are needed in the training split")).cast("double")).otherwise(
        F.sqrt(F.col("negatives") / F.col("positives"))
    )
    return agg.select("negatives", "positives", weight.alias("weight"))


def class_weight(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, cutoff=None) -> DataFrame:
    """The positive-class weight of the training split."""
    return class_counts(training_set(spark, root, as_of, cutoff).where(F.col("split") == "train"))


_MODELS: dict[str, PipelineModel] = {}


def _model_key(train: DataFrame, params: mdl.TreeParams) -> str:
    """A name for the fit of these rows: their number and a hash of them all,
    whatever their order, with the parameters."""
    stamp = train.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*sorted(train.columns)))).first()
    raw = json.dumps([list(stamp), params.as_dict()], sort_keys=True)
    return hashlib.sha256(raw.encode()).hexdigest()[:16]


def fitted_model(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, cutoff=None, params: mdl.TreeParams = mdl.TreeParams()
) -> tuple[PipelineModel, str, DataFrame]:
    """(model, saved path, training set) for the given inputs; fitted once
    and saved, then loaded."""
    data = materialize(training_set(spark, root, as_of, cutoff))
    return *fit_once(spark, data, params), data


def fit_once(spark: SparkSession, data: DataFrame, params: mdl.TreeParams) -> tuple[PipelineModel, str]:
    """(model, saved path) of the fit of a training set's train split, loaded
    if it was fitted before."""
    return fit_each(spark, data, [params])[0]


def fit_each(
    spark: SparkSession, data: DataFrame, wanted: Sequence[mdl.TreeParams]
) -> list[tuple[PipelineModel, str]]:
    """``fit_once`` for several parameters. New fits share the prepared training
    rows and run side by side: a boosting round is a few short jobs, which leave
    most of a cluster idle."""
    train = data.where(F.col("split") == "train")
    keys = [_model_key(train, params) for params in wanted]
    paths = {key: f"{checkpoint_root(spark).rstrip('/')}/orbitlake-models/{key}" for key in keys}
    for key, path in paths.items():
        if key not in _MODELS:
            # Written last, so it exists only beside a model saved whole.
            saved = read_if_exists(spark, path + "-saved", spark.range(0).schema)
            if saved is not None and not saved.isEmpty():
                _MODELS[key] = PipelineModel.load(path)
    missing = {key: params for key, params in zip(keys, wanted) if key not in _MODELS}
    if missing:
        counts = class_counts(train).first()
        n_train = int(counts["negatives"]) + int(counts["positives"])
        steps, prepared = mdl.prepare(train, float(counts["weight"]), rows=n_train)

        def fitted(key: str) -> PipelineModel:
            model, path = mdl.boost(steps, prepared, missing[key]), paths[key]
            model.write().overwrite().save(path)
            mdl.boosted_trees(model).write().overwrite().save(path + "-trees")
            spark.range(1).write.mode("overwrite").parquet(path + "-saved")
            return model

        with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
            _MODELS.update(zip(missing, pool.map(inheritable_thread_target(spark)(fitted), missing)))
    return [(_MODELS[key], paths[key]) for key in keys]


def train_classifier(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, cutoff=None, params: mdl.TreeParams = mdl.TreeParams()
) -> DataFrame:
    """Fit on the train split; score every training-set row."""
    model, _, data = fitted_model(spark, root, as_of, cutoff, params)
    scored = mdl.score(model, data)
    return scored.select("asteroid_id", "split", "hazard_probability", "predicted_hazardous")


def validation_curve(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, cutoff=None, params: mdl.TreeParams = mdl.TreeParams()
) -> DataFrame:
    """Validation ROC area of the model made of the first r trees, r = 1..rounds."""
    model, path, data = fitted_model(spark, root, as_of, cutoff, params)
    margins = mdl.round_margins(model, mdl.leaf_values(spark, path + "-trees"), data.where(F.col("split") == "validation"))
    auc = metrics.roc_auc(margins, schemas.LABEL, "margin", by=["round"])
    return auc.select("round", F.col("roc_auc").alias("validation_auc"))


def feature_importance(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, cutoff=None) -> DataFrame:
    """Split count and mean split gain of each feature the model uses."""
    _, path, _ = fitted_model(spark, root, as_of, cutoff)
    return mdl.split_gains(spark, path + "-trees")


def evaluate(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """One row: confusion counts, class-1 metrics and ROC area on ``rows``."""
    scored = mdl.score(model, rows)
    conf = metrics.confusion(scored, schemas.LABEL, "predicted_hazardous")
    auc = metrics.roc_auc(scored, schemas.LABEL, "hazard_probability").select("roc_auc")
    return conf.withColumn("_k", F.lit(1)).join(auc.withColumn("_k", F.lit(1)), "_k", "left").drop("_k")


def _saved_model(store: FeatureStore, version: int) -> str:
    return f"{store.root}/models/{version}"


def champion_model(spark: SparkSession, root: str, store: FeatureStore | None, champion: Champion | None) -> PipelineModel:
    """The champion's own model if a training job saved it in the store. For
    a version that is only recorded, the default fit stands in."""
    if champion and store and not store.model_runs.read().where(F.col("model_version") == champion.version).isEmpty():
        return PipelineModel.load(_saved_model(store, champion.version))
    return fitted_model(spark, root)[0]


def training_job(
    spark: SparkSession,
    root: str,
    as_of=DEFAULT_AS_OF,
    cutoff=None,
    auto_promote: bool = True,
    force: bool = False,
    metric: str = "f1",
    store: FeatureStore | None = None,
    params: mdl.TreeParams = mdl.TreeParams(),
) -> DataFrame:
    """The weekly training run: split, fit, test, record, promote."""
    as_of = as_date(as_of)
    cutoff = default_cutoff(as_of, cutoff)
    store = store or FeatureStore.fresh(spark, "training")
    model, path, data = fitted_model(spark, root, as_of, cutoff, params)
    runs, aliases = registry_tables(spark, root, store)
    version = int((runs.agg(F.max("model_version")).first()[0] or 0) + 1)
    sizes = {r["split"]: r["n"] for r in data.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    test = evaluate(model, data.where(F.col("split") == "test")).first().asDict()
    champ = resolve_champion(spark, root, midnight(as_of), store)
    challenger = test.get(metric) or 0.0
    champ_score = (champ.f1 or 0.0) if champ and metric == "f1" else None
    if champ and metric != "f1":
        row = runs.where(F.col("model_version") == champ.version).select(metric_of(F.col("metrics"), metric)).first()
        champ_score = (row[0] if row else None) or 0.0
    promoted = force or (auto_promote and (champ is None or challenger >= champ_score))
    model.write().overwrite().save(_saved_model(store, version))
    trained_at = dt.datetime.now(dt.timezone.utc)
    importances = mdl.split_gains(spark, path + "-trees").select(
        F.struct("feature", F.col("gain").alias("gain")).alias("fi")
    ).agg(F.collect_list("fi").alias("feature_importance"))
    recorded = {**params.as_dict(), "training_cutoff": cutoff.isoformat()}
    metric_names = ["f1", "precision", "recall", "accuracy", "roc_auc", "tp", "fp", "fn", "tn"]
    run = importances.select(
        F.lit(version).cast("bigint").alias("model_version"),
        F.lit(f"run-{version}-{as_of.isoformat()}").alias("run_id"),
        F.lit(trained_at).alias("trained_at"),
        F.array(*[F.struct(F.lit(k).alias("key"), F.lit(v).alias("value")) for k, v in recorded.items()]).alias("params"),
        F.array(
            *[
                F.struct(F.lit(k).alias("key"), F.lit(None if test.get(k) is None else float(test[k])).cast("double").alias("value"))
                for k in metric_names
            ]
        ).alias("metrics"),
        "feature_importance",
    )
    store.model_runs.append(run)
    if promoted:
        event = int((aliases.agg(F.max("event_id")).first()[0] or 0) + 1)
        store.model_aliases.append(
            spark.range(1).select(
                F.lit(event).cast("bigint").alias("event_id"),
                F.lit("champion").alias("alias"),
                F.lit(version).cast("bigint").alias("model_version"),
                F.lit(trained_at).alias("set_at"),
            )
        )
    out = [
        (
            version,
            cutoff,
            int(sizes.get("train", 0)),
            int(sizes.get("validation", 0)),
            int(sizes.get("test", 0)),
            int(test["tp"]),
            int(test["fp"]),
            int(test["tn"]),
            int(test["fn"]),
            test["accuracy"],
            test["precision"],
            test["recall"],
            test["f1"],
            test["roc_auc"],
            bool(promoted),
        )
    ]
    return spark.createDataFrame(
        out,
        "model_version bigint, training_cutoff date, train_rows bigint, validation_rows bigint, test_rows bigint, "
        "tp bigint, fp bigint, tn bigint, fn bigint, accuracy double, precision double, recall double, f1 double, "
        "roc_auc double, promoted boolean",
    )


# ---------------------------------------------------------------- scoring


def batch_score(
    spark: SparkSession,
    root: str,
    start=None,
    end=None,
    model: PipelineModel | None = None,
    version=None,
    store: FeatureStore | None = None,
) -> DataFrame:
    """Feature rows with close_approach_date in [start, end) (default: all),
    scored: class-1 probability, class, and the model version. By default the
    current champion scores, with the model that ``store`` holds for it."""
    if model is None or version is None:
        champion = resolve_champion(spark, root, store=store)
        if model is None:
            model = champion_model(spark, root, store, champion)
        if version is None and champion:
            version = champion.version
    feats = ft.build_feature_table(tables.approach_log(spark, root))
    if start is not None:
        feats = feats.where(F.col("close_approach_date") >= date_lit(start))
    if end is not None:
        feats = feats.where(F.col("close_approach_date") < date_lit(end))
    return mdl.score(model, feats, None if version is None else str(version))


def store_scores(
    store: FeatureStore, rows: DataFrame, model: PipelineModel, champion: Champion | None, scored_at=None
) -> DataFrame:
    """Score feature rows, tag where each object was known from, upsert the
    prediction table and log the run. The rows are read through a view without
    the label. Other columns of ``rows`` are returned, but not stored."""
    version = str(champion.version) if champion else None
    cutoff = champion.training_cutoff if champion else None
    features = tables.feature_view(rows, [schemas.LABEL])
    carried = [c for c in features.columns if c not in schemas.FEATURE_TABLE_COLUMNS]
    scored = materialize(
        mdl.score(model, features, version).select(
            "asteroid_id",
            "name",
            "close_approach_date",
            "first_observation_date",
            *carried,
            "predicted_hazardous",
            "hazard_probability",
            "model_version",
            pops.provenance(F.col("first_observation_date"), F.lit(cutoff).cast("date")).alias("source"),
        )
    )
    store.predictions.upsert(scored.withColumn("scored_at", F.current_timestamp() if scored_at is None else scored_at))
    store.scoring_log.append(
        scored.agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(F.col("source") == pops.MODEL_PREDICTION).alias("new_objects"),
            F.count_if(F.col("source") == pops.CATALOG).alias("known_objects"),
            F.count_if(F.col("predicted_hazardous") == 1).alias("hazardous"),
        ).withColumn("run_at", F.current_timestamp())
    )
    return scored


def rows_to_score(spark: SparkSession, root: str, start, end_exclusive, as_of) -> DataFrame:
    """Feature rows dated in [start, end_exclusive), as ingested before ``as_of``."""
    log = ft.ingested_before(tables.approach_log(spark, root), as_of)
    dated = (F.col("close_approach_date") >= date_lit(start)) & (F.col("close_approach_date") < date_lit(end_exclusive))
    return materialize(ft.build_feature_table(log).where(dated))


def run_scoring(spark: SparkSession, root: str, start, end_exclusive, as_of, store: FeatureStore) -> DataFrame:
    """Score feature rows dated in [start, end_exclusive) that were ingested
    before ``as_of`` with the champion at ``as_of`` (resolved once). Empty input
    returns before any model is loaded."""
    feats = rows_to_score(spark, root, start, end_exclusive, as_of)
    if feats.isEmpty():
        return spark.createDataFrame([], schemas.PREDICTION_LOG_SCHEMA).drop("scored_at")
    champion = resolve_champion(spark, root, midnight(as_of), store)
    return store_scores(store, feats, champion_model(spark, root, store, champion), champion)


def scoring_job_daily(spark: SparkSession, root: str, day=None, store: FeatureStore | None = None) -> DataFrame:
    """Score the approaches of ``day`` (default: the day before the default
    run date) with the champion of the next midnight."""
    day = as_date(day) or (DEFAULT_AS_OF - ONE_DAY)
    store = store or FeatureStore.fresh(spark, "scoring")
    return run_scoring(spark, root, day, day + ONE_DAY, day + ONE_DAY, store)


def scoring_job_range(
    spark: SparkSession, root: str, start=None, end=None, as_of=None, store: FeatureStore | None = None
) -> DataFrame:
    """Rescore the inclusive range [start, end] (default: the week before the
    default run date) with the champion at ``as_of`` (default: end + 1 day)."""
    end = as_date(end) or (DEFAULT_AS_OF - ONE_DAY)
    start = as_date(start) or (end - dt.timedelta(days=6))
    as_of = as_date(as_of) or (end + ONE_DAY)
    store = store or FeatureStore.fresh(spark, "rescoring")
    return run_scoring(spark, root, start, end + ONE_DAY, as_of, store)


def retrain_and_score(
    spark: SparkSession,
    root: str,
    as_of=dt.date(2025, 10, 5),
    cutoff=None,
    params: mdl.TreeParams = mdl.TreeParams(),
    store: FeatureStore | None = None,
) -> DataFrame:
    """Retrain as of a day, promote the new model whatever its metrics, and
    score the week from that day on with the model as it was saved: the answer
    to a drift alert."""
    as_of = as_date(as_of)
    store = store or FeatureStore.fresh(spark, "retraining")
    training_job(spark, root, as_of, cutoff, force=True, store=store, params=params)
    week = as_of + dt.timedelta(days=7)
    feats = rows_to_score(spark, root, as_of, week, week)
    # The promotion just recorded is the latest event, whatever day as_of is.
    champion = resolve_champion(spark, root, store=store)
    return store_scores(store, feats, champion_model(spark, root, store, champion), champion)


def tune_classifier(
    spark: SparkSession,
    root: str,
    sets: Sequence[tuple[int, float, int]] = ((3, 0.05, 300), (3, 0.1, 300), (5, 0.05, 300), (5, 0.1, 300)),
    as_of=DEFAULT_AS_OF,
    cutoff=None,
) -> DataFrame:
    """Compare sets of (max_depth, learning_rate, rounds) on the validation
    split and test the best one.

    All sets share one checkpointed training set and run side by side. The best
    set has the largest validation ROC area, then fewer rounds, the smaller
    depth and the smaller learning rate; only that one sees the test split.
    """
    sets = sorted({(int(d), float(r), int(n)) for d, r, n in sets})
    data = materialize(training_set(spark, root, as_of, cutoff))
    validation = data.where(F.col("split") == "validation")

    wanted = [mdl.TreeParams(max_depth=depth, learning_rate=rate, rounds=rounds) for depth, rate, rounds in sets]
    models = [model for model, _ in fit_each(spark, data, wanted)] if sets else []

    def area(model: PipelineModel) -> float | None:
        scored = metrics.roc_auc(mdl.score(model, validation), schemas.LABEL, "hazard_probability").first()
        return scored["roc_auc"] if scored else None

    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        areas = pool.map(inheritable_thread_target(spark)(area), models)
        found = dict(zip(sets, zip(models, areas)))

    def rank(one: tuple[int, float, int]) -> tuple:
        depth, rate, rounds = one
        score = found[one][1]
        return (score is None, -(score or 0.0), rounds, depth, rate)

    best = min(sets, key=rank, default=None)
    test = evaluate(found[best][0], data.where(F.col("split") == "test")).first() if best else None
    rows = [
        (*one, found[one][1], one == best, test["roc_auc"] if one == best else None, test["f1"] if one == best else None)
        for one in sets
    ]
    return spark.createDataFrame(
        rows,
        "max_depth int, learning_rate double, rounds int, validation_auc double, best boolean, test_auc double, test_f1 double",
    )


# ---------------------------------------------------------------- backtest


def sundays(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every Sunday from ``first`` to ``last`` (a calendar list, not data)."""
    start = first + dt.timedelta(days=(6 - first.weekday()) % 7)
    return [start + dt.timedelta(days=7 * k) for k in range(((last - start).days // 7) + 1) if start <= last]


def weekly_retrain_backtest(
    spark: SparkSession,
    root: str,
    first=dt.date(2024, 1, 7),
    last=dt.date(2025, 12, 21),
    params: mdl.TreeParams = mdl.TreeParams(),
) -> DataFrame:
    """For every Sunday S in [first, last]: fit on the training set as of S
    (cutoff S - 7 days), then score the approaches dated in the next week
    [S, S + 7) as ingested by S + 7, and evaluate them against their labels.

    Each week is one distributed fit; the loop runs over calendar weeks,
    never over data. One row per week: week_start, training_cutoff,
    train_rows, scored_rows, tp, fp, tn, fn, f1, roc_auc (NULL with one
    class or nothing to score).
    """
    log = tables.approach_log(spark, root)
    out = []
    for sunday in sundays(as_date(first), as_date(last)):
        cutoff = sunday - dt.timedelta(days=7)
        data = build_training_set(log, sunday, cutoff)
        train = data.where(F.col("split") == "train")
        counts = train.agg(
            F.count_if(F.col(schemas.LABEL) == 0).alias("neg"), F.count_if(F.col(schemas.LABEL) == 1).alias("pos")
        ).first()
        nxt = sunday + dt.timedelta(days=7)
        week = ft.build_feature_table(ft.ingested_before(log, nxt)).where(
            (F.col("close_approach_date") >= date_lit(sunday)) & (F.col("close_approach_date") < date_lit(nxt))
        )
        if not counts["neg"] or not counts["pos"]:
            out.append((sunday, cutoff, counts["neg"] + counts["pos"], week.count(), None, None, None, None, None, None))
            continue
        model = mdl.fit(train, (counts["neg"] / counts["pos"]) ** 0.5, params, rows=counts["neg"] + counts["pos"])
        scored = mdl.score(model, week)
        conf = metrics.confusion(scored, schemas.LABEL, "predicted_hazardous").first()
        auc = metrics.roc_auc(scored, schemas.LABEL, "hazard_probability").first()
        n = conf["tp"] + conf["fp"] + conf["tn"] + conf["fn"]
        out.append(
            (sunday, cutoff, counts["neg"] + counts["pos"], n, conf["tp"], conf["fp"], conf["tn"], conf["fn"],
             conf["f1"] if n else None, auc["roc_auc"] if auc else None)
        )
    return spark.createDataFrame(
        out,
        "week_start date, training_cutoff date, train_rows bigint, scored_rows bigint, tp bigint, fp bigint, "
        "tn bigint, fn bigint, f1 double, roc_auc double",
    )
