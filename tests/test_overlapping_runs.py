"""Checks of many runs at once equal the same checks of each run."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from orbitlake.operators import asof, drift, quality

RUNS = 6


@pytest.fixture
def small_steps(spark):
    """Many sorted parts, each handed over in small batches."""
    conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.execution.arrow.maxRecordsPerBatch": "5"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_drift_of_every_run_equals_single_tests(spark, small_steps):
    rnd = random.Random(5)
    rows = []
    for _ in range(400):
        spans = [rnd.randint(0, RUNS - 1) for _ in range(4)]
        # "a" has many equal values, "b" few, and both have gaps.
        a = rnd.choice([None, float("nan"), 0.0, -0.0, 1.0, 1.0, 2.0, float("inf")])
        rows.append((a, rnd.choice([None, rnd.random()]), *spans))
    df = spark.createDataFrame(rows, "a double, b double, " + ", ".join(f"{c} int" for c in drift.SPANS))
    columns = ["feature", "statistic", "p_value", "drifted", "n_reference", "n_current"]
    found = drift.ks_test_by_run(df, ["a", "b"], RUNS).select("run", *columns).collect()
    assert len(found) == 2 * RUNS
    for run in range(RUNS):
        sides = [
            df.where(F.lit(run).between(F.col(f"{side}_first"), F.col(f"{side}_last"))).withColumn("side", F.lit(side))
            for side in (drift.REFERENCE, drift.CURRENT)
        ]
        single = drift.ks_test(drift.long_format(sides[0].unionByName(sides[1]), ["a", "b"])).select(*columns).collect()
        assert sorted(tuple(r)[1:] for r in found if r["run"] == run) == sorted(map(tuple, single))


def test_drift_without_rows_or_runs(spark):
    none = spark.createDataFrame([], "a double, " + ", ".join(f"{c} int" for c in drift.SPANS))
    assert drift.ks_test_by_run(none, ["a"], RUNS).count() == 0
    assert drift.ks_test_by_run(none, ["a"], 0).count() == 0


def test_quality_by_run(spark):
    rows = [("x", 1, 0, 2), ("x", 1, 1, 3), ("x", 1, 1, 3), ("y", None, 2, 2)]
    df = spark.createDataFrame(rows, "k string, v int, first_run int, last_run int")
    found = quality.data_quality_by_run(df, ["k", "v"], min_rows=3, max_null_ratio=0.1).orderBy("run").collect()
    assert [tuple(r) for r in found] == [
        (0, 1, 0, 0, 0.0, False), (1, 3, 0, 2, 0.0, True), (2, 4, 1, 2, 0.125, False), (3, 2, 0, 1, 0.0, False)
    ]


def test_runs_that_compare_a_row(spark):
    day = dt.date(2024, 1, 1)
    rows = [("a", day, day + dt.timedelta(1)), ("b", day, day + dt.timedelta(1))]
    rows.append(("b", day + dt.timedelta(19), day + dt.timedelta(20)))
    df = spark.createDataFrame(rows, "asteroid_id string, close_approach_date date, from_day date")
    versions = df.withColumn("to_day", F.lit(None).cast("date")).withColumn("x", F.concat("asteroid_id", F.dayofmonth("close_approach_date")))
    found = asof.drift_spans(versions, ["x"], dt.date(2024, 1, 8), dt.date(2024, 3, 31), 7).collect()
    # "b" leaves the baseline when its next approach is known.
    assert sorted(map(tuple, found)) == [("a1", 1, 11, 0, 0), ("b1", 1, 1, 0, 0), ("b20", 3, 11, 2, 2)]


def test_tasks_hold_a_bounded_share_of_the_values(spark, monkeypatch):
    """Also where most rows have one value, which then falls to several tasks."""
    monkeypatch.setattr(drift, "VALUES_PER_TASK", 300)
    rnd = random.Random(3)
    rows = [(rnd.choice([1.0] * 8 + [0.5, 2.0]), rnd.random(), *(rnd.choice([(0, 1, 1, 0), (1, 0, 0, 1)]))) for _ in range(3000)]
    df = spark.createDataFrame(rows, "a double, b double, " + ", ".join(f"{c} int" for c in drift.SPANS))
    dealt = drift.sorted_values(df, ["a", "b"], 40).groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert dealt < 3000 * 2 / 40 * 4
    columns = ["feature", "statistic", "p_value", "drifted", "n_reference", "n_current"]
    side = F.when(F.col("reference_first") == 0, drift.REFERENCE).otherwise(drift.CURRENT)
    single = drift.ks_test(drift.long_format(df.withColumn("side", side), ["a", "b"])).select(*columns).collect()
    found = drift.ks_test_by_run(df, ["a", "b"], 2).select("run", *columns).collect()
    assert sorted(map(tuple, found)) == sorted((run, *r) for run in range(2) for r in map(tuple, single))
