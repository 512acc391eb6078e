"""The margins after each boosting round, on made-up rows."""

import random

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from orbitlake import schemas
from orbitlake.operators import model as mdl

ROUNDS = 4


def test_margins_add_up_to_the_models_raw_score(spark, tmp_path):
    rnd = random.Random(1)
    rows = [(str(i), i % 2, *[rnd.random() + (i % 2) * 0.3 for _ in mdl.FEATURES]) for i in range(60)]
    df = spark.createDataFrame(rows, ["asteroid_id", schemas.LABEL, *mdl.FEATURES])
    model = mdl.fit(df, 1.0, mdl.TreeParams(rounds=ROUNDS), rows=60)
    mdl.boosted_trees(model).write().save(str(tmp_path / "trees"))
    leaves = mdl.leaf_values(spark, str(tmp_path / "trees"))
    found = mdl.round_margins(model, leaves, df).collect()
    assert sorted(r["round"] for r in found) == sorted(list(range(1, ROUNDS + 1)) * 60)
    raw = [r[0] for r in model.transform(mdl.as_model_input(df)).select(vector_to_array("rawPrediction")[1]).collect()]
    last = [r["margin"] for r in found if r["round"] == ROUNDS]
    assert sorted(last) == pytest.approx(sorted(raw))
    assert mdl.round_margins(model, leaves, df.where(F.lit(False))).count() == 0
