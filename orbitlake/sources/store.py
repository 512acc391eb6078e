"""Keyed Parquet tables: upsert by primary key, quarantine and metric sinks.

A keyed table is a partitioned Parquet folder. An upsert writes
the incoming rows in place of stored rows with the same key and keeps every
other row. Only partitions that the batch touches are rewritten (dynamic
partition overwrite), so a daily batch costs the size of the batch and of the
months it lands in, not of the whole table. The merged partitions are
checkpointed before the overwrite, because they are computed from the very
files being replaced. One writer per table is assumed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitlake import schemas

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints
    (``spark.checkpoint.dir``); without it, a folder under the SQL
    warehouse, which is also shared storage on a cluster."""
    conf = spark.conf.get(_CHECKPOINT_CONF, None)
    if conf:
        return conf.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"


def checkpoint_root(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a directory, and return the
    shared root that jobs write their tables and models under."""
    root = shared_root(spark)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage (a reliable checkpoint in the
    shared checkpoint folder), for reduced tables that several later steps
    read."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def task_count(spark: SparkSession, amount: int, per_task: int) -> int:
    """Tasks for an amount of work: one per core, or more where a task would get
    more than ``per_task``, so that its memory doesn't grow with the data."""
    return max(spark.sparkContext.defaultParallelism, -(-amount // per_task))


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's tables, beside the checkpoint folder."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/orbitlake-{label}-{uuid.uuid4().hex[:12]}"


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet folder ``path``, or None if there is none."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def match_rows(rows: DataFrame, others: DataFrame, keys: list[str], how: str) -> DataFrame:
    """``rows`` with (``left_semi``) or without (``left_anti``) a row of the
    same key in ``others``. Null key parts match each other."""
    others = others.select(*[F.col(k).alias(f"_other_{k}") for k in keys])
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_other_{k}"))
    return rows.join(others, same, how)


#: Partitions of a table that names none: few enough for small tables; Spark
#: still splits a large one over many tasks.
KEY_BUCKETS = 8
_REMOVED = "_removed"


class KeyedTable:
    """A Parquet table with a primary key.

    Null is a key part like any other, so a row without one is replaced, too.
    ``partition_by`` is a list of (column name, Column) pairs derived from the
    key; by default rows are partitioned by a hash of the key. The derived
    columns are stored as Hive-style partitions and dropped again on read.

    Every write replaces only the partitions it touches, from files staged
    beside them, so a job that fails while writing leaves the table as it was.
    A removed row stays as a flagged row that ``read`` leaves out: a partition
    never runs empty, which an overwrite by partition could not express.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: list[str],
        schema: T.StructType,
        partition_by: list[tuple[str, object]] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.schema = schema
        self.partition_by = partition_by or [("key_bucket", F.pmod(F.xxhash64(*keys), F.lit(KEY_BUCKETS)))]

    @property
    def _partition_names(self) -> list[str]:
        return [name for name, _ in self.partition_by]

    def _stored(self) -> DataFrame | None:
        """All stored rows, removed ones too, or None before the first write."""
        schema = T.StructType(list(self.schema.fields)).add(_REMOVED, "boolean")
        for name in self._partition_names:
            schema = schema.add(name, "string")
        return read_if_exists(self.spark, self.path, schema)

    def exists(self) -> bool:
        return self._stored() is not None

    def read(self) -> DataFrame:
        stored = self._stored()
        if stored is None:
            return self.spark.createDataFrame([], self.schema)
        return stored.where(~F.coalesce(_REMOVED, F.lit(False))).select(*self.schema.names)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """The rows with these keys, read from the partitions they fall in."""
        stored = self._stored()
        if stored is None:
            return self.spark.createDataFrame([], self.schema)
        placed = keys.select(*self.keys).distinct()
        for name, value in self.partition_by:
            placed = placed.withColumn(name, value.cast("string"))
        found = match_rows(self._touched(stored, placed), placed, self.keys, "left_semi")
        return found.where(~F.coalesce(_REMOVED, F.lit(False))).select(*self.schema.names)

    def upsert(self, batch: DataFrame, replace_keys: DataFrame | None = None) -> bool:
        """Replace stored rows whose key is in ``batch``; add new keys.

        ``batch`` must hold at most one row per key. With ``replace_keys``,
        stored rows with those keys are removed even when ``batch`` has no
        row for them. Without any row or key, nothing is written and the
        result is False; replaying a batch leaves the table as it was.
        """
        rows = batch.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields], F.lit(False).alias(_REMOVED))
        if replace_keys is not None:
            types = {f.name: f.dataType for f in self.schema.fields}
            gone = replace_keys.select(*[F.col(k).cast(types[k]).alias(k) for k in self.keys]).distinct()
            gone = match_rows(gone, rows, self.keys, "left_anti").withColumn(_REMOVED, F.lit(True))
            rows = rows.unionByName(gone, allowMissingColumns=True)
        for name, value in self.partition_by:
            rows = rows.withColumn(name, value.cast("string"))
        rows = materialize(rows)
        if rows.isEmpty():
            return False
        stored = self._stored()
        if stored is not None:
            kept = match_rows(self._touched(stored, rows), rows, self.keys, "left_anti")
            # Computed in full before the files it comes from are replaced.
            rows = materialize(kept.unionByName(rows))
        self._write(rows)
        return True

    def _touched(self, stored: DataFrame, rows: DataFrame) -> DataFrame:
        """Stored rows of the partitions that ``rows`` fall in; only those
        folders are scanned. The values (months, buckets) are bounded by the
        calendar or by KEY_BUCKETS."""
        for name in self._partition_names:
            values = [r[0] for r in rows.select(name).distinct().collect()]
            hit = F.col(name).isin([v for v in values if v is not None])
            stored = stored.where(hit | F.col(name).isNull() if None in values else hit)
        return stored

    def _write(self, rows: DataFrame) -> None:
        # Range-cluster by (partition, key): each task writes a contiguous
        # slice of partitions, so the file count stays near tasks +
        # partitions, and a large partition is still split across tasks.
        rows = rows.repartitionByRange(*self._partition_names, *self.keys)
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*self._partition_names).parquet(self.path)


class AppendTable:
    """An append-only Parquet table: run logs and the model registry."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None):
        self.spark = spark
        self.path = path
        self.schema = schema

    def append(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        """All rows; a table with a schema is empty before its first row."""
        if self.schema is None:
            return self.spark.read.parquet(self.path)
        stored = read_if_exists(self.spark, self.path, self.schema)
        return self.spark.createDataFrame([], self.schema) if stored is None else stored


def approach_period() -> list[tuple[str, Column]]:
    """The partitions of tables keyed by approach: months from 2000 to 2049, where
    daily runs write, and decades outside, of which catalogues list three
    centuries with few approaches each."""
    day = F.col("close_approach_date")
    recent = F.year(day).between(2000, 2049)
    decade = F.concat(F.floor(F.year(day) / 10).cast("string"), F.lit("0s"))
    return [("approach_month", F.when(recent, F.date_format(day, "yyyy-MM")).otherwise(decade))]


class FeatureStore:
    """The tables one deployment maintains, rooted in one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.features = KeyedTable(
            spark,
            os.path.join(root, "asteroid_features"),
            schemas.APPROACH_KEYS,
            schemas.FEATURE_TABLE_SCHEMA,
            partition_by=approach_period(),
        )
        self.latest = KeyedTable(
            spark, os.path.join(root, "asteroid_features_latest"), schemas.ENTITY_KEYS, schemas.FEATURE_TABLE_SCHEMA
        )
        self.predictions = KeyedTable(
            spark,
            os.path.join(root, "asteroid_predictions"),
            schemas.APPROACH_KEYS,
            schemas.PREDICTION_LOG_SCHEMA,
            partition_by=approach_period(),
        )
        # Keyed by listing, so replaying an ingest leaves the quarantine as it was.
        self.quarantine = KeyedTable(
            spark,
            os.path.join(root, "ingest_quarantine"),
            ["response_id", "feed_date", "position"],
            schemas.FEED_REJECT_SCHEMA,
        )
        self.browse_quarantine = KeyedTable(
            spark, os.path.join(root, "backfill_quarantine"), ["fetch_id", "position"], schemas.BROWSE_REJECT_SCHEMA
        )
        self.ingest_log = AppendTable(spark, os.path.join(root, "ingest_log"))
        # Keyed by run date, so repeating a run replaces its metrics.
        run_month = [("run_month", F.date_format(F.col("run_date"), "yyyy-MM"))]
        self.monitoring = KeyedTable(
            spark, os.path.join(root, "monitoring_metrics"), ["run_date", "metric"], schemas.MONITORING_SCHEMA, run_month
        )
        self.drift = KeyedTable(
            spark, os.path.join(root, "feature_drift"), ["run_date", "feature"], schemas.DRIFT_SCHEMA, run_month
        )
        self.scoring_log = AppendTable(spark, os.path.join(root, "scoring_log"))
        self.model_runs = AppendTable(spark, os.path.join(root, "model_runs"), schemas.MODEL_RUNS_SCHEMA)
        self.model_aliases = AppendTable(spark, os.path.join(root, "model_aliases"), schemas.MODEL_ALIASES_SCHEMA)

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "FeatureStore":
        return cls(spark, new_workspace(spark, label))
