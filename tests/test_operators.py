"""Operator cases worked by hand, and brute-force checks on small inputs.

All rows here are made up for the tests.
"""

import datetime as dt
import itertools
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from orbitlake import schemas
from orbitlake.functions.stats import ks_exact_pvalue
from orbitlake.functions.values import lenient_double, strict_date
from orbitlake.operators import drift, metrics, quality, records
from orbitlake.operators import feature_table as ft
from orbitlake.operators import predictions as pops
from orbitlake.operators import registry as reg
from orbitlake.operators.ranking import running_totals
from orbitlake.plans.training import class_counts, split_column
from orbitlake.sources.store import KeyedTable
from tests.landed_rows import listed, orbit


def ks_frame(spark, ref, cur, feature="x"):
    rows = [(feature, "reference", float(v)) for v in ref] + [(feature, "current", float(v)) for v in cur]
    return spark.createDataFrame(rows, "feature string, side string, value double")


def brute_ks(ref, cur):
    pts = sorted(set(ref) | set(cur))
    return max(abs(sum(r <= p for r in ref) / len(ref) - sum(c <= p for c in cur) / len(cur)) for p in pts)


def brute_exact_p(ref, cur):
    """Share of all splits of the pooled values whose statistic reaches the observed one."""
    pooled = list(ref) + list(cur)
    d = brute_ks(ref, cur)
    hits = total = 0
    for idx in itertools.combinations(range(len(pooled)), len(ref)):
        a = [pooled[i] for i in idx]
        b = [pooled[i] for i in range(len(pooled)) if i not in idx]
        total += 1
        hits += brute_ks(a, b) >= d - 1e-12
    return hits / total


@pytest.mark.parametrize(
    "ref, cur, stat, p, drifted",
    [
        ([1, 2, 3], [4, 5, 6], 1.0, 0.1, False),
        ([1, 2, 3, 4], [5, 6, 7, 8], 1.0, 2 / 70, True),
        ([1, 1, 2, 2], [1, 2, 2, 2], 0.25, None, None),
    ],
)
def test_ks_hand_cases(spark, ref, cur, stat, p, drifted):
    row = drift.ks_test(ks_frame(spark, ref, cur)).first()
    assert row["statistic"] == pytest.approx(stat)
    if p is not None:
        assert row["p_value"] == pytest.approx(p)
        assert row["drifted"] is drifted


def test_ks_exact_pvalue_matches_enumeration():
    rnd = random.Random(7)
    for n, m in [(3, 4), (4, 4), (5, 3), (2, 6)]:
        values = rnd.sample(range(100), n + m)
        ref, cur = values[:n], values[n:]
        d = brute_ks(ref, cur)
        dnum = round(d * n * m)
        assert ks_exact_pvalue(n, m, dnum) == pytest.approx(brute_exact_p(ref, cur))


def test_ks_statistic_with_ties_in_any_number_of_parts(spark):
    rnd = random.Random(3)
    ref = [rnd.randint(0, 30) for _ in range(400)]
    cur = [rnd.randint(5, 40) for _ in range(300)]
    expected = brute_ks(ref, cur)
    for parts in (None, 1, 4):
        row = drift.ks_test(ks_frame(spark, ref, cur), parts=parts).first()
        assert row["statistic"] == pytest.approx(expected)
        assert (row["n_reference"], row["n_current"]) == (400, 300)


def test_ks_limit_distribution(spark):
    # Survival function of the Kolmogorov distribution at a few points.
    from orbitlake.functions.stats import ks_limit_pvalue

    df = spark.createDataFrame([(0.5,), (1.0,), (1.36,), (2.0,)], "z double")
    got = [r[0] for r in df.select(ks_limit_pvalue(F.col("z"))).collect()]
    want = [2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * z * z) for k in range(1, 200)) for z in (0.5, 1.0, 1.36, 2.0)]
    assert got == pytest.approx(want, rel=1e-9)


def test_ks_skips_small_sides(spark):
    assert drift.ks_test(ks_frame(spark, [1.0], [1.0, 2.0])).count() == 0


def test_approx_ks_close_to_exact(spark):
    rnd = random.Random(5)
    rows = [("reference", rnd.gauss(0, 1)) for _ in range(3000)] + [("current", rnd.gauss(0.2, 1)) for _ in range(500)]
    wide = spark.createDataFrame(rows, "side string, x double")
    approx = drift.approx_ks_statistic(wide, ["x"]).first()
    exact = brute_ks([v for s, v in rows if s == "reference"], [v for s, v in rows if s == "current"])
    assert abs(approx["statistic"] - exact) <= max(0.005, 0.05 * exact)


def test_drift_summary_thresholds(spark):
    tests = spark.createDataFrame([(f"f{i}", i < 3) for i in range(5)], "feature string, drifted boolean")
    row = drift.drift_summary(tests).first()
    assert (row["tested_features"], row["drifted_features"], row["alert"]) == (5, 3, True)
    assert row["share_drifted"] == pytest.approx(0.6)
    empty = drift.drift_summary(tests.limit(0)).first()
    assert (empty["tested_features"], empty["share_drifted"], empty["dataset_drift"]) == (0, 0.0, False)


def test_roc_auc_ties_count_half(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "y int, s double")
    assert metrics.roc_auc(df, "y", "s").first()["roc_auc"] == pytest.approx(0.875)


def test_roc_auc_matches_pair_count(spark):
    rnd = random.Random(11)
    rows = [(rnd.randint(0, 1), round(rnd.random(), 1), rnd.choice("ab")) for _ in range(500)]
    df = spark.createDataFrame(rows, "y int, s double, g string")
    for parts in (None, 3):
        got = {r["g"]: r["roc_auc"] for r in metrics.roc_auc(df, "y", "s", by=["g"], parts=parts).collect()}
        for g in "ab":
            pos = [s for y, s, k in rows if k == g and y == 1]
            neg = [s for y, s, k in rows if k == g and y == 0]
            want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
            assert got[g] == pytest.approx(want)
    approx = {r["g"]: r["roc_auc"] for r in metrics.approx_roc_auc(df, "y", "s", by=["g"]).collect()}
    assert approx == pytest.approx(got, abs=0.005)


def test_roc_auc_one_class_is_null(spark):
    df = spark.createDataFrame([(1, 0.2), (1, 0.4)], "y int, s double")
    assert metrics.roc_auc(df, "y", "s").first()["roc_auc"] is None


def test_confusion_metrics(spark):
    df = spark.createDataFrame([(1, 1), (0, 0), (1, 1), (0, 0)], "y int, p int")
    row = metrics.confusion(df, "y", "p").first()
    assert (row["f1"], row["precision"], row["recall"], row["accuracy"]) == (1.0, 1.0, 1.0, 1.0)
    zero = metrics.confusion(spark.createDataFrame([(0, 0)], "y int, p int"), "y", "p").first()
    assert (zero["tn"], zero["f1"], zero["precision"], zero["recall"]) == (1, 0.0, 0.0, 0.0)


def test_class_weight(spark):
    def weight(neg, pos):
        df = spark.createDataFrame([(0,)] * neg + [(1,)] * pos, f"{schemas.LABEL} int")
        return class_counts(df).first()["weight"]

    assert weight(90, 10) == pytest.approx(3.0)
    assert weight(20, 20) == pytest.approx(1.0)
    with pytest.raises(Exception):
        weight(5, 0)


def test_data_quality(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", None), ("c", None)], "k string, v double")
    row = quality.data_quality(df, ["k", "v"]).first()
    assert (row["rows"], row["null_cells"], row["duplicate_rows"], row["healthy"]) == (4, 2, 1, False)
    assert row["null_ratio"] == pytest.approx(2 / 8)
    empty = quality.data_quality(df.limit(0), ["k", "v"]).first()
    assert (empty["rows"], empty["null_ratio"], empty["healthy"]) == (0, None, False)


def test_lenient_double_and_strict_date(spark):
    df = spark.createDataFrame(
        [("1.5",), ("2",), ("0",), (None,), ("not-a-number",), ("  .05 ",), ("NaN",), ("",)], "v string"
    )
    got = [r[0] for r in df.select(lenient_double(F.col("v"))).collect()]
    assert got == [1.5, 2.0, 0.0, None, None, 0.05, None, None]
    dates = spark.createDataFrame([("2024-01-05",), ("not-a-date",), ("2015-02-30",), ("2024-1-5",), (None,)], "d string")
    assert [r[0] for r in dates.select(strict_date(F.col("d"))).collect()] == [dt.date(2024, 1, 5), None, None, None, None]


def _object(**overrides):
    """A made-up catalogue object in the landed JSON shape."""
    obj = listed("808", "2024-05-17", hazardous=True, orbital_data=orbit("0.25", "1999-12-31"))
    for key, value in overrides.items():
        if value is _DROP:
            obj.pop(key)
        else:
            obj[key] = value
    return obj


_DROP = object()


def _objects(spark, objs):
    df = spark.createDataFrame([(i, json.dumps(o)) for i, o in enumerate(objs)], "position int, body string")
    return df.select("position", F.parse_json("body").alias("obj"))


def test_reject_reasons(spark):
    approach = _object()["close_approach_data"][0]
    bad_speed = dict(approach, relative_velocity={"kilometers_per_hour": "not-a-number"})
    cases = [
        (_object(close_approach_data=[]), "no_approaches"),
        (_object(close_approach_data=_DROP), "no_approaches"),
        (_object(id=_DROP), "missing_id"),
        (_object(id=None), "null_id"),
        (_object(name=_DROP), "missing_name"),
        (_object(estimated_diameter=_DROP), "missing_diameter"),
        (_object(is_sentry_object=None), "null_flag"),
        (_object(close_approach_data=[bad_speed]), "bad_velocity"),
        (_object(close_approach_data=[dict(approach, miss_distance={})]), "bad_distance"),
        (_object(name=None), None),
        (_object(is_sentry_object=_DROP), None),
        (_object(id=12345), None),
    ]
    got = records.with_reject_reason(_objects(spark, [c for c, _ in cases])).orderBy("position").collect()
    assert [r["reason"] for r in got] == [want for _, want in cases]


def test_flattened_record(spark):
    df = _objects(spark, [_object(id=12345, is_sentry_object=_DROP)])
    row = df.select(*records.flat_columns(F.col("obj"))).first()
    assert row["asteroid_id"] == "12345"
    assert row["is_sentry_object"] == 0 and row["is_potentially_hazardous"] == 1
    assert row["close_approach_date"] == dt.date(2024, 5, 17)
    assert row["moid_au"] == 0.25 and row["eccentricity"] is None
    assert row["first_observation_date"] == dt.date(1999, 12, 31)


def _parsed(spark, **overrides):
    base = {c: None for c in schemas.PARSED_COLUMNS}
    # Made up so that the mean diameter is 1 km.
    base |= {"asteroid_id": "808", "name": "held", "close_approach_date": dt.date(2024, 5, 17), "is_sentry_object": 0}
    base |= {"est_diameter_min_km": 0.5, "est_diameter_max_km": 1.5, "absolute_magnitude_h": 18.0, "moid_au": 0.25}
    base |= {"relative_velocity_kmh": 3000.0, "miss_distance_km": 4e5, "is_potentially_hazardous": 0}
    base.update(overrides)
    return spark.createDataFrame([tuple(base[c] for c in schemas.PARSED_COLUMNS)], schemas.PARSED_SCHEMA)


def test_derived_features(spark):
    row = ft.feature_rows(_parsed(spark)).first()
    assert row["est_diameter_mean_km"] == pytest.approx(1.0)
    assert row["diameter_to_distance_ratio"] == pytest.approx(2.5e-6)
    assert row["kinetic_energy_proxy"] == pytest.approx(9e6)
    assert row["log_miss_distance_km"] == pytest.approx(math.log(400_001))
    assert row["log_kinetic_energy_proxy"] == pytest.approx(math.log(9_000_001))
    zero = ft.feature_rows(_parsed(spark, miss_distance_km=0.0)).first()
    assert zero["diameter_to_distance_ratio"] == pytest.approx(1e9)


def test_critical_nulls(spark):
    assert ft.passes_validation(_parsed(spark, moid_au=None)).count() == 0
    assert ft.passes_validation(_parsed(spark, eccentricity=None)).count() == 1


def test_provenance(spark):
    df = spark.createDataFrame([(dt.date(2015, 1, 1),), (dt.date(2024, 1, 1),), (None,)], "d date")
    tagged = [r[0] for r in df.select(pops.provenance(F.col("d"), F.lit(dt.date(2020, 1, 1)))).collect()]
    assert tagged == ["nasa_catalog", "model_prediction", "nasa_catalog"]
    none = [r[0] for r in df.select(pops.provenance(F.col("d"), F.lit(None).cast("date"))).collect()]
    assert none == ["nasa_catalog"] * 3


def test_upsert_is_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"], schemas.T.StructType([
        schemas.T.StructField("k", schemas.T.StringType()), schemas.T.StructField("v", schemas.T.IntegerType())]))
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    assert table.upsert(first)
    batch = spark.createDataFrame([("b", 3), ("c", 4)], "k string, v int")
    table.upsert(batch)
    once = sorted(table.read().collect())
    table.upsert(batch)
    assert sorted(table.read().collect()) == once == [("a", 1), ("b", 3), ("c", 4)]
    assert table.upsert(batch.limit(0)) is False


def test_latest_merge_keeps_newer(spark):
    stored = ft.feature_rows(_parsed(spark, close_approach_date=dt.date(2024, 3, 1)))
    older = ft.feature_rows(_parsed(spark, close_approach_date=dt.date(2024, 1, 1), name="late"))
    same = ft.feature_rows(_parsed(spark, close_approach_date=dt.date(2024, 3, 1), name="new"))
    assert ft.merge_latest(stored, older).first()["name"] == "held"
    assert ft.merge_latest(stored, same).first()["name"] == "new"


def test_split_is_stable(spark):
    ids = spark.range(5000).select(F.col("id").cast("string").alias("asteroid_id"))
    a = {r[0]: r[1] for r in ids.select("asteroid_id", split_column()).collect()}
    b = {r[0]: r[1] for r in ids.repartition(7).select("asteroid_id", split_column()).collect()}
    assert a == b
    shares = {s: sum(v == s for v in a.values()) / len(a) for s in ("train", "validation", "test")}
    assert shares == pytest.approx({"train": 0.6, "validation": 0.2, "test": 0.2}, abs=0.02)


def test_replay_matches_sequential_gate(spark):
    rnd = random.Random(2)
    scores = [rnd.choice([None, 0.5, 0.6, 0.7, 0.7, 0.8]) for _ in range(30)]
    start = dt.datetime(2024, 1, 1)
    rows = [
        (i + 1, start + dt.timedelta(days=7 * i), [] if s is None else [("f1", s)]) for i, s in enumerate(scores)
    ]
    runs = spark.createDataFrame(rows, "model_version bigint, trained_at timestamp, metrics array<struct<key:string,value:double>>")
    got = {r["model_version"]: (r["promoted"], r["champion_after"]) for r in reg.replay_promotions(runs).collect()}
    champ, champ_score = None, None
    for i, s in enumerate(scores):
        s = s or 0.0
        promoted = champ is None or s >= champ_score
        if promoted:
            champ, champ_score = i + 1, s
        assert got[i + 1] == (promoted, champ)


def test_running_totals_agree_in_any_number_of_parts(spark):
    rnd = random.Random(9)
    df = spark.createDataFrame([(rnd.choice("ab"), float(i), rnd.randint(0, 5)) for i in range(300)], "g string, o double, v int")
    for by in (["g"], []):
        data = df if by else df.where("g = 'a'")
        one = sorted(running_totals(data, by, "o", ["v"], parts=1).collect())
        many = sorted(running_totals(data, by, "o", ["v"], parts=6).collect())
        assert one == many


def test_week_window():
    from orbitlake.operators.landing import week_window

    assert week_window("2024-01-01") == (dt.date(2024, 1, 1), dt.date(2024, 1, 7))
    assert week_window(None, dt.date(2024, 6, 15)) == (dt.date(2024, 6, 8), dt.date(2024, 6, 14))


def test_page_range(spark):
    from orbitlake.operators.landing import page_range

    fetches = spark.createDataFrame([(p, 100) for p in range(60)], "page_number int, total_pages bigint")
    pages = sorted(r[0] for r in page_range(fetches, 50, 2).select("page_number").collect())
    assert pages == [50, 51]
    assert page_range(fetches, 58, 0).count() == 2
    short = spark.createDataFrame([(p, 55) for p in range(60)], "page_number int, total_pages bigint")
    assert sorted(r[0] for r in page_range(short, 50, 10).select("page_number").collect()) == [50, 51, 52, 53, 54]


def test_gate_flags(spark):
    runs = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), [("f1", 0.9)]), (2, dt.datetime(2024, 2, 1), [("f1", 0.5)])],
        "model_version bigint, trained_at timestamp, metrics array<struct<key:string,value:double>>",
    )
    aliases = spark.createDataFrame(
        [(1, "champion", 1, dt.datetime(2024, 1, 2))], "event_id bigint, alias string, model_version bigint, set_at timestamp"
    )

    def promote(**kw):
        return {r["model_version"]: r["promote"] for r in reg.champion_gate(runs, aliases, **kw).collect()}

    assert promote() == {1: True, 2: False}
    assert promote(auto_promote=False) == {1: False, 2: False}
    assert promote(auto_promote=False, force=True) == {1: True, 2: True}


def test_ranked_report_rounds_half_to_even(spark):
    import numpy as np

    from orbitlake.functions.display import hazard_percent

    rnd = random.Random(4)
    probs = [0.00125, 0.01015, 0.5, 0.123456] + [rnd.random() for _ in range(200)]
    df = spark.createDataFrame([(p,) for p in probs], "p double")
    got = [r[0] for r in df.select(hazard_percent(F.col("p"))).collect()]
    assert got == [float(np.round(p * 100, 2)) for p in probs]


def test_ranked_report_order_and_columns(spark):
    from orbitlake.plans.dashboard import ranked_report

    rows = [
        ("b", "B", dt.date(2024, 1, 2), dt.date(2020, 1, 1), 1, 0.9, "1", "nasa_catalog"),
        ("a", "A", dt.date(2024, 1, 1), None, 0, None, "1", "nasa_catalog"),
        ("c", "C", dt.date(2024, 1, 3), dt.date(2021, 1, 1), 0, 0.2, "1", "model_prediction"),
    ]
    df = spark.createDataFrame(rows, "asteroid_id string, name string, close_approach_date date, first_observation_date date, "
                               "predicted_hazardous int, hazard_probability double, model_version string, source string")
    out = ranked_report(df).collect()
    assert [r["ID"] for r in out] == ["b", "c", "a"]
    assert list(out[0].asDict()) == ["Asteroid", "Close Approach", "Discovered", "Status", "Hazard %", "Source", "ID"]
    assert (out[0]["Status"], out[0]["Hazard %"], out[2]["Status"]) == ("Hazardous", 90.0, "Safe")
    assert ranked_report(df.limit(0)).columns == list(out[0].asDict())


def test_feature_view_drops_labels(spark):
    from orbitlake.sources.tables import feature_view

    df = spark.createDataFrame([("a", 1, 0.5)], "asteroid_id string, is_potentially_hazardous int, moid_au double")
    view = feature_view(df, ["is_potentially_hazardous"], name="features_view_test")
    assert view.columns == ["asteroid_id", "moid_au"]
    assert spark.sql("SELECT count(*) FROM features_view_test").first()[0] == 1


def test_ingest_with_nothing_landed_writes_nothing(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from orbitlake.plans import ingest, landing
    from orbitlake.sources.store import FeatureStore

    # Made-up landing folder: only a rate-limited response arrived.
    folder = tmp_path / "landed"
    folder.mkdir()
    pq.write_table(
        pa.table(
            {
                "response_id": pa.array([1], pa.int64()),
                "fetched_at": pa.array([dt.datetime(2025, 1, 2)], pa.timestamp("us", tz="UTC")),
                "start_date": ["2025-01-01"],
                "end_date": ["2025-01-01"],
                "http_status": pa.array([429], pa.int32()),
                "body": ['{"error": {"code": "OVER_RATE_LIMIT"}}'],
            }
        ),
        str(folder / "neo_feed_responses.parquet"),
    )
    store = FeatureStore(spark, str(tmp_path / "s"))
    assert ingest.ingest_feed_daily(spark, str(folder), store=store).count() == 0
    assert ingest.ingest_feed_weekly(spark, str(folder), store=store).count() == 0
    assert landing.feed_window(spark, str(folder)).count() == 0
    assert not store.features.exists()
    row = landing.feed_envelope_check(spark, str(folder)).first()
    assert (row["ok_status"], row["element_count"], row["count_matches"]) == (False, None, False)


def test_replayed_feed_ingest_changes_nothing(spark, tmp_path):
    from orbitlake.plans import ingest
    from orbitlake.sources.store import FeatureStore
    from tests.compare import spark_rows
    from tests.conftest import data_dir

    root = data_dir("odd")
    store = FeatureStore(spark, str(tmp_path / "s"))
    ingest.ingest_feed_weekly(spark, root, store=store)
    tables_once = [spark_rows(t.read(), t.read().columns) for t in (store.features, store.latest, store.quarantine)]
    ingest.ingest_feed_weekly(spark, root, store=store)
    tables_twice = [spark_rows(t.read(), t.read().columns) for t in (store.features, store.latest, store.quarantine)]
    assert tables_once == tables_twice


def test_replayed_prediction_day_changes_nothing(spark, tmp_path):
    from orbitlake.plans import dashboard
    from orbitlake.sources import tables
    from orbitlake.sources.store import FeatureStore
    from tests.compare import spark_rows
    from tests.conftest import data_dir

    root = data_dir("odd")
    day = dt.date(2025, 7, 1)
    store = FeatureStore(spark, str(tmp_path / "p"))
    store.predictions.upsert(pops.prediction_table(tables.prediction_log(spark, root), day))
    once = dashboard.prediction_store_upsert(spark, root, day, store=store)
    first = spark_rows(once, once.columns)
    again = dashboard.prediction_store_upsert(spark, root, day, store=store)
    assert spark_rows(again, again.columns) == first
    whole = pops.prediction_table(tables.prediction_log(spark, root), day + dt.timedelta(days=1))
    assert spark_rows(whole.select(*once.columns), once.columns) == first


def test_only_decimal_numbers_are_read(spark):
    from orbitlake.functions.values import lenient_double

    texts = ["1d", "2f", "NaN", "Infinity", "0x1", "", " .5 ", "-1.", "1e3", "+2.5E-1", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(lenient_double(F.col("t")).alias("v"))
    assert [r.v for r in rows.collect()] == [None] * 6 + [0.5, -1.0, 1000.0, 0.25, None]
