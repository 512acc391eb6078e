"""The hazard classifier as a Spark ML pipeline, and what we read back from it.

Pipeline: cast the 18 features to double, impute missing values with the
training medians (so NULL counts as missing, not zero, and scoring rows with
NULL features works), assemble, and fit gradient-boosted trees with positive
rows weighted by sqrt(negatives / positives).

Split gains and the values of leaves come from the node table of the saved
model (at most rounds x 2^(depth+1) nodes).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from orbitlake import schemas
from orbitlake.sources.store import materialize

FEATURES = schemas.MODEL_FEATURES
IMPUTED = [f"_imputed_{c}" for c in FEATURES]
WEIGHT = "_class_weight"


@dataclass(frozen=True)
class TreeParams:
    max_depth: int = 3
    learning_rate: float = 0.05
    rounds: int = 300
    seed: int = 42
    max_bins: int = 128

    def as_dict(self) -> dict[str, str]:
        return {
            "max_depth": str(self.max_depth),
            "learning_rate": str(self.learning_rate),
            "n_estimators": str(self.rounds),
            "random_state": str(self.seed),
            "max_bins": str(self.max_bins),
        }


def as_model_input(df: DataFrame) -> DataFrame:
    """The feature columns cast to double, beside everything else."""
    return df.select(*[c for c in df.columns if c not in FEATURES], *[F.col(c).cast("double").alias(c) for c in FEATURES])


def with_class_weight(train: DataFrame, weight: float) -> DataFrame:
    return train.withColumn(WEIGHT, F.when(F.col(schemas.LABEL) == 1, F.lit(weight)).otherwise(F.lit(1.0)))


def preparation() -> Pipeline:
    imputer = Imputer(inputCols=FEATURES, outputCols=IMPUTED, strategy="median")
    assembler = VectorAssembler(inputCols=IMPUTED, outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[imputer, assembler])


def classifier(params: TreeParams) -> GBTClassifier:
    return GBTClassifier(
        featuresCol="features",
        labelCol=schemas.LABEL,
        weightCol=WEIGHT,
        maxDepth=params.max_depth,
        stepSize=params.learning_rate,
        maxIter=params.rounds,
        seed=params.seed,
        maxBins=params.max_bins,
        subsamplingRate=1.0,
        checkpointInterval=10,
    )


ROWS_PER_PARTITION = 60_000


def prepare(train: DataFrame, weight: float, rows: int) -> tuple[PipelineModel, DataFrame]:
    """The fitted preparation steps and the training rows after them, computed
    once for any number of fits.

    Boosting runs several small jobs per round, so the rows are laid out in about
    one partition per 60,000 rows: enough tasks to keep every core busy on a large
    set, few enough that a small one does not pay scheduling costs hundreds of
    times over. Their lineage is cut, since each of those tasks would carry it.
    Rows are placed and ordered by asteroid, so the same rows give the same model
    whatever the session's settings."""
    data = with_class_weight(as_model_input(train), weight).withColumn(
        schemas.LABEL, F.col(schemas.LABEL).cast("double")
    )
    data = data.repartition(max(1, -(-rows // ROWS_PER_PARTITION)), "asteroid_id").sortWithinPartitions("asteroid_id")
    steps = preparation().fit(data)
    return steps, materialize(steps.transform(data).select(schemas.LABEL, WEIGHT, "features"))


def boost(steps: PipelineModel, prepared: DataFrame, params: TreeParams) -> PipelineModel:
    """The preparation steps, followed by trees fitted to the prepared rows."""
    return PipelineModel([*steps.stages, classifier(params).fit(prepared)])


def fit(train: DataFrame, weight: float, params: TreeParams, rows: int) -> PipelineModel:
    """Fit the whole pipeline to ``rows`` training rows."""
    return boost(*prepare(train, weight, rows), params)


def score(model: PipelineModel, df: DataFrame, version: str | None = None) -> DataFrame:
    """Input columns unchanged, plus hazard_probability (class 1),
    predicted_hazardous (probability >= 0.5) and model_version."""
    types = dict(df.dtypes)
    out = model.transform(as_model_input(df))
    p = vector_to_array("probability")[1]
    return out.select(
        *[F.col(c).cast(types[c]) if c in FEATURES else F.col(c) for c in df.columns],
        (p >= 0.5).cast("int").alias("predicted_hazardous"),
        p.alias("hazard_probability"),
        F.lit(version).cast("string").alias("model_version"),
    )


def boosted_trees(model: PipelineModel) -> GBTClassificationModel:
    return model.stages[-1]


def leaf_values(spark: SparkSession, gbt_path: str) -> DataFrame:
    """One row with ``leaves``: for each tree of a saved model, what its leaves
    predict, in the order in which the model numbers them (at most rounds x
    2^depth numbers)."""
    nodes = spark.read.parquet(f"{gbt_path}/data").select("treeID", "nodeData.*").where(F.col("leftChild") < 0)
    trees = nodes.groupBy("treeID").agg(F.sort_array(F.collect_list(F.struct("id", "prediction"))).alias("leaves"))
    values = F.transform("leaves", lambda leaf: leaf["prediction"])
    ordered = trees.agg(F.sort_array(F.collect_list(F.struct("treeID", values.alias("values")))).alias("trees"))
    return ordered.select(F.transform("trees", lambda tree: tree["values"]).alias("leaves"))


def round_margins(model: PipelineModel, leaves: DataFrame, df: DataFrame) -> DataFrame:
    """One row per (input row, round r): the label and ``margin``, the raw score
    of the first r trees. The fitted model tells the leaf that a row falls into
    in every tree; the margin is the running sum of their values. Probabilities
    rise with the margin, so ranking metrics per round can use it."""
    trees = boosted_trees(model).copy().setLeafCol("_leaf")
    prepared = model.stages[1].transform(model.stages[0].transform(as_model_input(df)))
    found = trees.transform(prepared).select(schemas.LABEL, vector_to_array("_leaf").alias("_leaf"))
    of_tree = leaves.first()["leaves"]
    steps = np.zeros((len(of_tree), max(map(len, of_tree))))
    for row, values, weight in zip(steps, of_tree, trees.treeWeights):
        row[: len(values)] = np.multiply(values, weight)

    @pandas_udf(T.ArrayType(T.DoubleType()))
    def margins(leaf: pd.Series) -> pd.Series:
        if leaf.empty:
            return leaf
        return pd.Series(list(np.cumsum(steps[np.arange(len(steps)), np.stack(leaf).astype("int64")], axis=1)))

    return found.select(schemas.LABEL, F.posexplode(margins("_leaf")).alias("round", "margin")).withColumn(
        "round", F.col("round") + 1
    )


def split_gains(spark: SparkSession, gbt_path: str) -> DataFrame:
    """Per feature used by at least one split: split count and mean gain."""
    nodes = spark.read.parquet(f"{gbt_path}/data").select("nodeData.*").where(F.col("leftChild") >= 0)
    names = F.array(*[F.lit(c) for c in FEATURES])
    return nodes.groupBy(F.col("split.featureIndex").alias("_f")).agg(
        F.count(F.lit(1)).alias("splits"), F.avg("gain").alias("gain")
    ).select(F.get(names, F.col("_f")).alias("feature"), "splits", "gain")
