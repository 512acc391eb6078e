"""Streams give the batch result whatever the arrival order, and a restart
that sees replayed files changes nothing."""

import os

import pyarrow.parquet as pq

from orbitlake import schemas
from orbitlake.operators import feature_table as ft
from orbitlake.plans import ingest
from orbitlake.sources import tables
from orbitlake.sources.store import FeatureStore
from orbitlake.streaming import jobs
from tests.compare import spark_rows
from tests.conftest import data_dir


def _land_in_pieces(source_file, folder, name, order_col, pieces=4, reverse=True):
    """Split a table into files landed newest-first, as late data arrives."""
    table = pq.read_table(source_file).sort_by([(order_col, "descending" if reverse else "ascending")])
    os.makedirs(os.path.join(folder, f"{name}.parquet"), exist_ok=True)
    step = -(-table.num_rows // pieces)
    paths = []
    for i in range(pieces):
        path = os.path.join(folder, f"{name}.parquet", f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _same(a, b, keys):
    cols = a.columns
    assert spark_rows(a, cols) == spark_rows(b.select(*cols), cols)


def test_approach_stream_equals_batch_and_survives_replay(spark, tmp_path):
    src = data_dir("sf0.01")
    landing = str(tmp_path / "landing")
    paths = _land_in_pieces(os.path.join(src, "neo_approaches.parquet"), landing, "neo_approaches", "ingested_at")
    store = FeatureStore(spark, str(tmp_path / "store"))
    streamed = jobs.approach_log_stream(spark, landing, store=store, max_files=1)
    batch = ft.build_feature_table(tables.approach_log(spark, src))
    _same(streamed, batch, schemas.APPROACH_KEYS)
    latest = ft.build_latest_table(batch)
    _same(store.latest.read(), latest, ["asteroid_id"])

    # A replayed file lands after a restart: nothing changes.
    with open(paths[0], "rb") as f:
        data = f.read()
    with open(os.path.join(landing, "neo_approaches.parquet", "part-replay.parquet"), "wb") as f:
        f.write(data)
    again = jobs.approach_log_stream(spark, landing, store=store, max_files=1)
    _same(again, batch, schemas.APPROACH_KEYS)


def test_prediction_stream_equals_latest_per_key(spark, tmp_path):
    src = data_dir("sf0.01")
    landing = str(tmp_path / "landing")
    _land_in_pieces(os.path.join(src, "neo_predictions.parquet"), landing, "neo_predictions", "scored_at")
    streamed = jobs.prediction_log_stream(spark, landing, store=FeatureStore(spark, str(tmp_path / "s")), max_files=1)
    from orbitlake.operators import predictions as pops

    _same(streamed, pops.prediction_table(tables.prediction_log(spark, src)), schemas.APPROACH_KEYS)


def test_feed_stream_equals_batch_over_all_days(spark, tmp_path):
    src = data_dir("sf0.01")
    landing = str(tmp_path / "landing")
    _land_in_pieces(os.path.join(src, "neo_feed_responses.parquet"), landing, "neo_feed_responses", "fetched_at", pieces=3)
    os.symlink(os.path.join(src, "neo_lookups.parquet"), os.path.join(landing, "neo_lookups.parquet"))
    store = FeatureStore(spark, str(tmp_path / "s"))
    streamed = jobs.ingest_feed_stream(spark, landing, store=store, max_files=1)
    _, _, batch = ingest.feed_batch(tables.feed_responses(spark, src), tables.lookups(spark, src), None, None)
    _same(streamed, batch, schemas.APPROACH_KEYS)
    _same(store.latest.read(), ft.build_latest_table(batch), ["asteroid_id"])
