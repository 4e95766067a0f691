"""Test that histogram-based boosting fits the same model as MLlib in far fewer Spark jobs."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from oxywarn.models import boosting, tree_growth
from oxywarn.models.learners import GBTLearner, with_score
from oxywarn.models.training_set import TrainingSet
from oxywarn.runtime import materialize
from tests.compare import assert_same_rows
from tests.conftest import override_settings


@pytest.fixture(scope="module")
def training(spark) -> TrainingSet:
    """Build continuous, discrete and sparse features with more rows than MLlib's binning sample."""
    df = spark.range(25_000, numPartitions=2).select(
        (F.col("id") % 7).alias("case_id"),
        F.col("id").alias("seq"),
        F.randn(1).alias("smooth"),
        F.round(F.randn(20) * 2).alias("coarse"),
        F.when(F.rand(300) < 0.3, F.randn(4000)).otherwise(0.0).alias("sparse"),
    )
    signal = F.col("smooth") * F.col("coarse") + F.col("sparse") + F.randn(50_000)
    labeled_df = materialize(df.withColumn("y", (signal > 1).cast("int")), "rows")
    return TrainingSet.of(labeled_df, ["smooth", "coarse", "sparse"])


@pytest.mark.parametrize("cells_per_task", [2_000, 2_000_000])
def test_single_and_multi_task_scores_match_mllib(spark, training, cells_per_task):
    with override_settings(spark, boostingCells=cells_per_task):
        model = GBTLearner(n_trees=7).fit(training)
    *feature_stages, _ = model.stages
    features_df = PipelineModel(feature_stages).transform(training.weighted())
    mllib_model = GBTClassifier(labelCol="y", maxIter=7, maxDepth=3, seed=42).fit(
        features_df
    )
    columns = [*training.rows.columns, vector_to_array("probability")[1].alias("score")]
    expected = (
        PipelineModel([*feature_stages, mllib_model])
        .transform(training.rows)
        .select(columns)
    )
    assert_same_rows(model.transform(training.rows).select(columns), expected)
    assert_same_rows(with_score(training.rows, model), expected)


def test_small_fit_does_not_launch_a_job_per_tree(spark, training):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "boosting")
    try:
        assert GBTLearner().fit(training).stages[-1].getNumTrees == 100
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("boosting")) < 50


def test_single_large_fit_uses_all_cores(spark, training, monkeypatch):
    partition_counts = []
    original_boost = boosting._boost_across_tasks

    def spy_boost(blocks, *args):
        partition_counts.append(blocks.getNumPartitions())
        return original_boost(blocks, *args)

    monkeypatch.setattr(boosting, "_boost_across_tasks", spy_boost)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)
    with override_settings(spark, boostingCells=2_000):
        GBTLearner(n_trees=1).fit(training)
        GBTLearner(n_trees=1).scorers(spark, [training, training])
    assert partition_counts == [12, 6, 6]


def test_pending_trees_apply_only_to_cells_in_requested_nodes(monkeypatch):
    rng = np.random.default_rng(5)
    bins = rng.integers(0, 8, (3, 500), np.uint8)
    block = tree_growth.create_block(
        bins, bins[0] > rng.integers(0, 8, 500), np.ones(500, int), 8
    )
    first_tree = tree_growth.grow_tree(
        lambda *args: tree_growth.histograms(block, *args, True, 8), 2, 1.0
    )
    original_advanced = tree_growth.advanced
    cell_counts = []
    expected = tree_growth.histograms(
        original_advanced(block, [first_tree]), first_tree, [1], False, 8
    )

    def spy_advanced(cells, trees):
        cell_counts.append(len(cells["margin"]))
        return original_advanced(cells, trees)

    monkeypatch.setattr(tree_growth, "advanced", spy_advanced)
    assert (
        tree_growth.histograms(block, first_tree, [1], False, 8, [first_tree])
        == expected
    ).all()
    assert cell_counts == [first_tree[1]["count"]]


def test_fit_uses_all_rows_when_row_count_is_underestimated(training):
    undercounted_set = TrainingSet(
        training.rows, training.features, 24_000, training.n_pos
    )
    scores = with_score(
        training.rows, GBTLearner(n_trees=1).fit(undercounted_set)
    ).toPandas()
    margins = np.log(scores.score / (1 - scores.score)) / 2
    assert margins.mean() == pytest.approx(2 * scores.y.mean() - 1)


@pytest.mark.parametrize("n_edges", [0, 31, 300])
def test_binning_uses_smallest_dtype_and_assigns_ties_to_left_bin(n_edges):
    edges = np.arange(n_edges) / 10
    values = np.array([*edges, -np.inf, np.inf, np.nan, 0.05], np.float32)
    (bins,) = tree_growth.bin_features([values], [edges])
    assert (bins == edges.searchsorted(values)).all()
    assert bins.itemsize == 1 + (n_edges > 255)


def test_fitted_model_scores_without_saving_and_matches_reloaded_model(
    training, tmp_path, monkeypatch
):
    model = GBTLearner(n_trees=4).fit(training)
    model.save(str(tmp_path / "model"))
    expected = with_score(training.rows, PipelineModel.load(str(tmp_path / "model")))

    def fail_on_save(*_):
        raise AssertionError("the model was saved")

    monkeypatch.setattr(type(model.stages[-1]), "save", fail_on_save)
    assert sorted(with_score(training.rows, model).collect()) == sorted(
        expected.collect()
    )


def test_rows_are_preaggregated_to_one_count_per_cell(spark):
    df = spark.range(1000, numPartitions=1).selectExpr(
        "float(id) AS x", "int(id % 2) AS y"
    )
    cells = boosting._count_cells_by_batch(df, [np.array([99.0])], 32).collect()
    assert sorted((*cell, count) for cell, count in cells) == [
        (0, 0, 50),
        (0, 1, 50),
        (1, 0, 450),
        (1, 1, 450),
    ]


def test_consecutive_rows_with_equal_bins_are_scored_once(monkeypatch):
    stump = [{"weight": 1.0, "value": 0.0, "feature": 1, "cut": 0, "left": 1}]
    stump += [{"value": -1.0}, {"value": 1.0}]
    bins = np.array([[0, 0, 0, 0, 1, 1], [0, 0, 1, 1, 1, 0]], np.uint8)
    original_advanced = tree_growth.advanced
    cell_counts = []

    def spy_advanced(cells, trees):
        cell_counts.append(len(cells["margin"]))
        return original_advanced(cells, trees)

    monkeypatch.setattr(tree_growth, "advanced", spy_advanced)
    expected = 1 / (1 + np.exp(np.where(bins[1], -2, 2)))
    assert (tree_growth.predict_probabilities(bins, [stump]) == expected).all()
    assert cell_counts == [4]
