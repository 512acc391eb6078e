"""Streaming ingest: landed files as a stream, keyed tables as the sink.

Each stream uses a file source, ``trigger(availableNow=True)`` and a
checkpoint, so a run consumes everything landed so far and a restart resumes
where the last one stopped. No watermark is used: late data must still
update the tables. Arrival order is not version order, so every micro-batch
is merged by version: per key the stored row and the batch rows compete, and
the latest version (fetched_at / ingested_at / scored_at, with their
tie-breakers) wins. Replaying a file therefore changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitlake import schemas
from orbitlake.operators import feature_table as ft
from orbitlake.operators import landing as lops
from orbitlake.operators import predictions as pops
from orbitlake.operators.latest import latest_per_key
from orbitlake.sources import landed, tables
from orbitlake.sources.store import FeatureStore, KeyedTable, approach_period, checkpoint_root, match_rows, materialize


def _is_file(spark: SparkSession, folder: str, name: str) -> bool:
    """Whether the table is one file: then it is the only one to read."""
    files = spark.read.schema("_ int").parquet(f"{folder}/{name}").inputFiles()
    return len(files) == 1 and files[0].endswith(f"/{name}") and not files[0].endswith(f"/{name}/{name}")


def file_stream(spark: SparkSession, root: str, name: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """The table ``name`` under ``root`` as a file stream: a folder
    ``<name>.parquet/`` whose files land over time, or a single file of
    that name."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_file(spark, root, f"{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(os.path.join(root, f"{name}.parquet"))


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def merge_by_version(table: KeyedTable, batch: DataFrame, keys: list[str], version: list[str]) -> DataFrame:
    """Per key of ``batch``: the stored row or a batch row, whichever has the
    greatest ``version``. Returns the winners (to be upserted)."""
    stored = table.lookup(batch)
    return latest_per_key(stored.unionByName(batch.select(*stored.columns)), keys, version)


def refresh_latest(store: FeatureStore, changed: DataFrame) -> None:
    """Bring the latest-per-asteroid table up to date with approaches that
    changed in the feature table.

    Only those approaches are read, and the stored latest rows of their
    asteroids. An asteroid whose latest approach is gone needs all its rows to
    find the next one; without any row left it leaves the table."""
    keys = materialize(changed.select(*schemas.APPROACH_KEYS).distinct())
    current = store.features.lookup(keys)
    gone = match_rows(keys, current, schemas.APPROACH_KEYS, "left_anti")
    held = store.latest.lookup(keys)
    lost = materialize(match_rows(held, gone, schemas.APPROACH_KEYS, "left_semi").select("asteroid_id"))
    rows = ft.merge_latest(match_rows(held, lost, schemas.ENTITY_KEYS, "left_anti"), current)
    if lost.isEmpty():
        store.latest.upsert(rows)
        return
    left = store.features.read().join(lost, "asteroid_id", "left_semi")
    rest = match_rows(rows, lost, schemas.ENTITY_KEYS, "left_anti")
    store.latest.upsert(rest.unionByName(ft.build_latest_table(left)), replace_keys=lost)


# ---------------------------------------------------------------- approach log


APPROACH_STATE = T.StructType(
    list(schemas.FEATURE_TABLE_SCHEMA.fields)
    + [T.StructField("_ingested_at", T.TimestampType()), T.StructField("_batch_id", T.LongType())]
)


def approach_log_stream(
    spark: SparkSession, root: str, store: FeatureStore | None = None, max_files: int | None = None
) -> DataFrame:
    """Maintain both feature tables from the approach log read as a stream."""
    store = store or FeatureStore.fresh(spark, "approach-stream")
    checkpoint_root(spark)
    state = KeyedTable(
        spark, os.path.join(store.root, "_approach_versions"), schemas.APPROACH_KEYS, APPROACH_STATE, partition_by=approach_period()
    )
    version = ["_ingested_at", "_batch_id"]

    def handle(batch: DataFrame, _epoch: int) -> None:
        valid = ft.valid_log(batch.select(*[f.name for f in schemas.APPROACH_LOG_SCHEMA.fields]))
        latest = ft.latest_versions(valid)
        rows = ft.feature_rows(latest).join(
            latest.select(*schemas.APPROACH_KEYS, F.col("ingested_at").alias("_ingested_at"), F.col("batch_id").alias("_batch_id")),
            schemas.APPROACH_KEYS,
        )
        winners = merge_by_version(state, rows, schemas.APPROACH_KEYS, version).checkpoint(eager=True)
        if not state.upsert(winners):
            return
        store.features.upsert(winners.drop(*version))
        refresh_latest(store, winners)

    stream = file_stream(spark, root, "neo_approaches", schemas.APPROACH_LOG_SCHEMA, max_files)
    run_available(stream, handle, os.path.join(store.root, "_checkpoints", "approach_log"))
    return store.features.read()


# ---------------------------------------------------------------- landed feeds


LISTING_STATE = T.StructType(
    list(schemas.PARSED_SCHEMA.fields)
    + [
        T.StructField("_fetched_at", T.TimestampType()),
        T.StructField("_response_id", T.LongType()),
        T.StructField("_position", T.IntegerType()),
    ]
)


def ingest_feed_stream(
    spark: SparkSession, root: str, store: FeatureStore | None = None, max_files: int | None = None
) -> DataFrame:
    """Keep the feature tables current from feed responses read as a stream.

    The winning listing per approach key is kept as state before the
    critical-value rule, so a newer listing that fails the rule removes the
    key from the feature table, as a batch ingest over all responses would.
    """
    store = store or FeatureStore.fresh(spark, "feed-stream")
    checkpoint_root(spark)
    state = KeyedTable(
        spark, os.path.join(store.root, "_listing_versions"), schemas.APPROACH_KEYS, LISTING_STATE, partition_by=approach_period()
    )
    version = ["_fetched_at", "_response_id", "_position"]
    lookups = tables.lookups(spark, root)

    def handle(batch: DataFrame, _epoch: int) -> None:
        listings = materialize(lops.parsed_listings(landed.feed_listings(batch)))
        store.quarantine.upsert(listings.where("reason IS NOT NULL").select(*schemas.FEED_REJECT_SCHEMA.names))
        flat = lops.latest_listing_per_key(listings.where("reason IS NULL").drop("reason"))
        latest = lops.with_orbits(flat, lookups).select(
            *schemas.PARSED_COLUMNS,
            F.col("fetched_at").alias("_fetched_at"),
            F.col("response_id").alias("_response_id"),
            F.col("position").alias("_position"),
        )
        winners = merge_by_version(state, latest, schemas.APPROACH_KEYS, version).checkpoint(eager=True)
        if not state.upsert(winners):
            return
        rows = ft.feature_rows(ft.passes_validation(winners))
        store.features.upsert(rows, replace_keys=winners.select(*schemas.APPROACH_KEYS).where(F.col("close_approach_date").isNotNull()))
        refresh_latest(store, winners)

    stream = file_stream(spark, root, "neo_feed_responses", schemas.FEED_RESPONSE_SCHEMA, max_files)
    run_available(stream, handle, os.path.join(store.root, "_checkpoints", "feed"))
    return store.features.read()


# ---------------------------------------------------------------- prediction log


def prediction_log_stream(
    spark: SparkSession, root: str, store: FeatureStore | None = None, max_files: int | None = None
) -> DataFrame:
    """Maintain the keyed prediction table from the prediction log read as a stream."""
    store = store or FeatureStore.fresh(spark, "prediction-stream")
    checkpoint_root(spark)

    def handle(batch: DataFrame, _epoch: int) -> None:
        clean = batch.withColumn("hazard_probability", F.nanvl("hazard_probability", F.lit(None).cast("double")))
        latest = pops.prediction_table(clean)
        winners = merge_by_version(store.predictions, latest, schemas.APPROACH_KEYS, ["scored_at"]).checkpoint(eager=True)
        store.predictions.upsert(winners)

    stream = file_stream(spark, root, "neo_predictions", schemas.PREDICTION_LOG_SCHEMA, max_files)
    run_available(stream, handle, os.path.join(store.root, "_checkpoints", "predictions"))
    return store.predictions.read()
