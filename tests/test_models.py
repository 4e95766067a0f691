"""Tests for classifier convergence, held-out accuracy and data leakage."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier

from oxywarn.config import (
    ALL_FEATURES,
    BASIC_FEATURES,
    LONG_FEATURES,
    NATIVE_RATE_TASK,
    Task,
)
from oxywarn.models import newton, personal, training_set
from oxywarn.models.alert_model import AlertModel
from oxywarn.models.learners import GBTLearner, Forest, with_score
from oxywarn.models.personal import score_with_per_case_models
from oxywarn.models.training_set import TrainingSet
from oxywarn.operators.features import build_model_rows
from oxywarn.operators.folds import chronological_split, leave_one_out_scaling
from oxywarn.runtime import materialize
from oxywarn.sources.saved_task import TaskMismatchError
from oxywarn.sources.tables import read_table, stream_table
from oxywarn.streaming import monitors
from tests import brute_force
from tests.compare import assert_same_rows, run_sql
from tests.conftest import override_settings


def held_out_auc(scores) -> float:
    test_scores = scores[scores.split == "test"]
    return brute_force.roc_auc(test_scores.y, test_scores.score)


@pytest.mark.parametrize("separation", [0.0, 1.0, 50.0])
def test_newton_solver_converges_to_zero_gradient(separation):
    rng = np.random.default_rng(1)
    y = (np.arange(300) < 20).astype(int)
    signal = rng.normal(size=300) + separation * y
    features = np.column_stack([signal, signal, np.zeros(300), rng.normal(size=300)])
    beta = newton.fit(np.column_stack([features, np.ones(300)]), y)
    assert brute_force.logistic_objective(features, y, beta)[1] < 1e-7


def test_gbt_trains_on_all_rows_without_weights(ward):
    train_set = TrainingSet.of(
        materialize(build_model_rows(ward), "rows"), BASIC_FEATURES
    )
    model = GBTLearner(n_trees=5).fit(train_set)
    *feature_stages, _ = model.stages
    prepared_df = (
        PipelineModel(feature_stages).transform(train_set.weighted()).drop("weight")
    )
    assert prepared_df.count() == train_set.n_rows

    unweighted_gbt = GBTClassifier(labelCol="y", maxIter=5, maxDepth=3, seed=42).fit(
        prepared_df
    )
    reference_model = PipelineModel([*feature_stages, unweighted_gbt])
    assert_same_rows(
        with_score(train_set.rows, model), with_score(train_set.rows, reference_model)
    )


def test_forest_splits_into_subforests_with_distinct_seeds():
    subforests = Forest().groves()
    assert sum(subforest.n_trees for subforest in subforests) == 300
    assert len({subforest.seed for subforest in subforests}) == len(subforests)
    assert {(subforest.depth, subforest.min_leaf_rows) for subforest in subforests} == {
        (30, 2)
    }


@pytest.mark.parametrize("claimed", [1, 10**9])
def test_trees_bootstrap_from_all_rows_at_any_scale(
    spark, ward, tmp_path, monkeypatch, claimed
):
    base = TrainingSet.of(materialize(build_model_rows(ward), "rows"), LONG_FEATURES)
    inflated = TrainingSet(
        base.rows, base.features, claimed * base.n_rows, claimed * base.n_pos
    )
    for limit_name in ("_MIN_TASK_ROWS", "_MAX_TASK_ROWS"):
        monkeypatch.setattr(training_set, limit_name, claimed * 1500)
    assert inflated.n_tasks == 3
    Forest(n_trees=4).groves()[0].fit(inflated).stages[-1].save(str(tmp_path / "trees"))
    nodes = (
        spark.read.parquet(str(tmp_path / "trees" / "data"))
        .select("nodeData.*")
        .toPandas()
    )
    np.testing.assert_allclose(nodes.query("id == 0").rawCount, base.n_rows, rtol=0.08)
    assert nodes.rawCount.min() == 2


def test_forest_score_is_weighted_mean_of_mllib_subforest_scores(spark, ward):
    train_set = TrainingSet.of(
        materialize(build_model_rows(ward), "rows"), LONG_FEATURES
    )
    forest = Forest(n_trees=5, depth=8, max_grove_trees=3)
    (scorer,) = forest.scorers(spark, [train_set])
    df = scorer(train_set.rows, "whole")
    for i, subforest in enumerate(forest.groves()):
        df = with_score(df, subforest.fit(train_set)).withColumnRenamed(
            "score", f"grove{i}"
        )
    scores = df.toPandas()
    expected = (2 * scores.grove0 + 3 * scores.grove1) / 5
    np.testing.assert_allclose(scores.whole, expected, atol=1e-12)


@pytest.fixture(scope="module")
def personal_rows(ward):
    split_df = chronological_split(
        ward.where("case_id <= 3"), NATIVE_RATE_TASK, LONG_FEATURES
    )
    return materialize(
        split_df.select("case_id", "seq", "split", "y", *LONG_FEATURES), "rows"
    )


def test_distributed_fit_of_skewed_cases_matches_in_task_fit(
    spark, personal_rows, monkeypatch
):
    baseline = score_with_per_case_models(personal_rows, LONG_FEATURES).toPandas()
    table_labels = []

    def materialize_spy(df, label):
        table_labels.append(label)
        return materialize(df, label)

    monkeypatch.setattr(personal, "materialize", materialize_spy)
    with override_settings(
        spark, heavyGroupRows=int(baseline.case_id.value_counts().min())
    ):
        actual = score_with_per_case_models(personal_rows, LONG_FEATURES).toPandas()
    merged = baseline.merge(
        actual, "outer", ["case_id", "seq", "split", "y"], validate="1:1"
    )
    np.testing.assert_allclose(merged.score_x, merged.score_y, atol=1e-10)
    assert 3 < table_labels.count("searches") < 12
    for _, train in merged.query("split == 'train'").groupby("case_id"):
        score_cols = (train.score_x, train.score_y)
        alerts = [
            score >= brute_force.tune_threshold(train.y, score, 0.9)
            for score in score_cols
        ]
        assert alerts[0].equals(alerts[1])


@pytest.fixture(scope="module")
def saved_model(ward, tmp_path_factory):
    folder = tmp_path_factory.mktemp("model")
    return folder, AlertModel.load_or_train(ward, folder, learner=GBTLearner(n_trees=5))


def run_live_alerts(spark, data_dir, model, folder):
    feed_df = stream_table(spark, data_dir, "monitor_feed")
    cases_df = read_table(spark, data_dir, "case_list")
    return monitors.alerts(feed_df, cases_df, model, folder).drain()


def test_streaming_alerts_from_reloaded_model_match_batch_alerts(
    spark, ward, saved_model, odd_dir, tmp_path
):
    folder, trained_model = saved_model
    reloaded_model = AlertModel.load_or_train(ward.limit(0), folder)
    streamed_df = run_live_alerts(spark, odd_dir, reloaded_model, tmp_path)
    features_df = spark.createDataFrame(
        run_sql("stream_rolling_features", odd_dir)
    ).dropna()
    assert_same_rows(streamed_df, trained_model.alerts(features_df).drop(*ALL_FEATURES))


def test_loading_saved_model_raises_on_task_mismatch(ward, saved_model):
    with pytest.raises(TaskMismatchError, match="'window_sec': 60"):
        AlertModel.load_or_train(ward, saved_model[0], task=Task(window_sec=30))


def test_streaming_alerts_predict_desaturations(spark, saved_model, ward_dir, tmp_path):
    alerts = run_live_alerts(spark, ward_dir, saved_model[1], tmp_path).toPandas()
    assert (alerts.alert == (alerts.score >= alerts.threshold)).all()
    labelled = alerts.merge(run_sql("stream_delayed_labels", ward_dir).to_pandas())
    assert brute_force.roc_auc(labelled.y, labelled.score) > 0.8
