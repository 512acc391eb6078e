"""Keyed tables keep exactly the rows they should, also when a month runs
empty, Spark's marker file is missing or a write fails."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from orbitlake.operators import feature_table as ft
from orbitlake.plans import monitoring
from orbitlake.sources.store import FeatureStore, KeyedTable
from orbitlake.streaming.jobs import refresh_latest
from tests.conftest import data_dir
from tests.test_operators import _parsed

ROW = "k string, day date, v int"


def _table(spark, path, by_month=True):
    schema = spark.createDataFrame([], ROW).schema
    month = [("month", F.date_format("day", "yyyy-MM"))] if by_month else None
    return KeyedTable(spark, str(path), ["k", "day"], schema, month)


def _rows(spark, *rows):
    return spark.createDataFrame([(k, dt.date(2024, m, 1), v) for k, m, v in rows], ROW)


def _held(table):
    return sorted((r["k"], r["day"].month, r["v"]) for r in table.read().collect())


@pytest.mark.parametrize("by_month", [True, False])
def test_removed_rows_stay_away(spark, tmp_path, by_month):
    table = _table(spark, tmp_path / "t", by_month)
    table.upsert(_rows(spark, ("a", 1, 1), ("b", 2, 2)))
    gone = _rows(spark, ("a", 1, 0), ("never", 3, 0))
    for _ in range(2):
        assert table.upsert(_rows(spark).limit(0), replace_keys=gone)
        assert _held(table) == [("b", 2, 2)]
    table.upsert(_rows(spark, ("a", 1, 5)))
    assert _held(table) == [("a", 1, 5), ("b", 2, 2)]


def test_table_without_marker_file_keeps_its_rows(spark, tmp_path):
    marker = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    spark.conf.set(marker, "false")
    try:
        table = _table(spark, tmp_path / "t")
        table.upsert(_rows(spark, ("a", 1, 1)))
        assert not os.path.exists(tmp_path / "t" / "_SUCCESS")
        table.upsert(_rows(spark, ("b", 1, 2)))
    finally:
        spark.conf.unset(marker)
    assert _held(table) == [("a", 1, 1), ("b", 1, 2)]


@pytest.mark.parametrize("by_month", [True, False])
def test_failed_write_leaves_the_table(spark, tmp_path, by_month):
    table = _table(spark, tmp_path / "t", by_month)
    table.upsert(_rows(spark, ("a", 1, 1), ("b", 1, 2)))
    stored = table._stored()
    fails = F.when(F.col("k") == "b", F.raise_error(F.lit("made up for the test")).cast("int")).otherwise(7)
    with pytest.raises(Exception, match="made up for the test"):
        table._write(stored.withColumn("v", fails))
    assert _held(table) == [("a", 1, 1), ("b", 1, 2)]


def test_latest_table_follows_removed_approaches(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path / "s"))
    both = [ft.feature_rows(_parsed(spark, close_approach_date=dt.date(2024, m, 1))) for m in (1, 3)]
    for rows, left in ((both[1], dt.date(2024, 1, 1)), (both[0], None)):
        if left:
            store.features.upsert(both[0].unionByName(both[1]))
            refresh_latest(store, both[0])
        store.features.upsert(rows.limit(0), replace_keys=rows)
        refresh_latest(store, rows)
        assert [r["close_approach_date"] for r in store.latest.read().collect()] == ([left] if left else [])


def test_repeated_monitoring_run_replaces_its_metrics(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path / "s"))
    root = data_dir("sf0.001")
    once = sorted(monitoring.monitoring_job(spark, root, store=store).collect())
    again = sorted(monitoring.monitoring_job(spark, root, store=store).collect())
    assert len({r["metric"] for r in once}) == len(once) == len(again) > 0
    assert [r["metric"] for r in once] == [r["metric"] for r in again]
    drift = store.drift.read()
    assert drift.count() == drift.select("run_date", "feature").distinct().count()


def test_rejects_without_a_date_are_kept_once(spark, tmp_path):
    """A listing under a day key that is no date has no feed_date, which is
    part of its key."""
    table = FeatureStore(spark, str(tmp_path / "s")).quarantine
    reject = spark.createDataFrame([(1, None, 0, "7", "null_flag")], table.schema)
    for _ in range(2):
        table.upsert(reject)
    assert table.read().collect() == reject.collect() == table.lookup(reject).collect()
    table.upsert(reject.limit(0), replace_keys=reject)
    assert table.read().isEmpty()
