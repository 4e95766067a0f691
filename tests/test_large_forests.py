"""Test random forests trained by subtree: training rules and partition-independent scores."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import RandomForestClassifier
from oxywarn.models.learners import Forest
from oxywarn.models.training_set import TrainingSet
from oxywarn.runtime import materialize
from tests.conftest import override_settings


@pytest.mark.parametrize("max_cells", [1, 100])
def test_large_forest_balances_classes_and_bypasses_mllib(
    spark, monkeypatch, max_cells
):
    df = spark.range(120_000, numPartitions=2).selectExpr(
        "id AS case_id", "0 AS seq", "id % 2 AS x", "int(id % 20 IN (0, 1, 3, 5)) AS y"
    )
    monkeypatch.setattr(
        RandomForestClassifier, "_fit", lambda *_: pytest.fail("held by MLlib")
    )
    with override_settings(spark, branchCells=max_cells):
        (scorer,) = Forest().scorers(spark, [TrainingSet.of(df, ["x"])])
        scores = (
            scorer(df, "score").groupBy("x", "score").count().orderBy("x").collect()
        )
    assert [row["count"] for row in scores] == [60_000, 60_000]
    assert [row.score for row in scores] == pytest.approx([4 / 13, 12 / 19], abs=1e-3)


def test_leaves_with_same_prediction_are_merged_across_tasks(spark):
    df = spark.range(4000, numPartitions=1).selectExpr(
        "id AS case_id",
        "0 AS seq",
        "id % 4 AS x",
        "int(id div 4 % 10 <= pow(id % 4, 2)) AS y",
    )
    results = []
    for max_cells in (1, 100):
        with override_settings(spark, heldForestRows=0, branchCells=max_cells):
            (scorer,) = Forest(n_trees=5).scorers(spark, [TrainingSet.of(df, ["x"])])
            results.append(dict(scorer(df, "score").select("x", "score").collect()))
    assert results[0] == results[1]
    assert results[0][0] == results[0][1] < 0.5 < results[0][3]
