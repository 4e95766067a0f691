"""Test that large logistic regression fits avoid unnecessary shuffles and caching."""

import time

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array

from oxywarn.config import BASIC_FEATURES
from oxywarn.models import logistic, training_set
from oxywarn.models.learners import LogisticLearner, with_score
from oxywarn.models.training_set import TrainingSet
from oxywarn.operators.features import build_model_rows
from oxywarn.runtime import materialize
from tests import brute_force
from tests.compare import assert_same_rows
from tests.conftest import override_settings


def test_multi_task_logistic_fit_does_not_shuffle(ward, monkeypatch):
    df = materialize(build_model_rows(ward).repartition(3), "rows")
    expected = LogisticLearner(5).fit(TrainingSet.of(df, BASIC_FEATURES)).stages[-1]

    def fail_on_repartition(*_):
        raise AssertionError("the rows were shuffled")

    monkeypatch.setattr(training_set, "_MAX_TASK_ROWS", 1500)
    monkeypatch.setattr(type(df), "repartition", fail_on_repartition)
    model = LogisticLearner(5).fit(TrainingSet.of(df, BASIC_FEATURES)).stages[-1]
    np.testing.assert_allclose(
        model.coefficients.toArray(), expected.coefficients.toArray()
    )


def test_large_folds_are_cached_one_at_a_time(spark, ward, monkeypatch):
    active_fits, concurrency_levels = [], []

    def fake_fit(_, training):
        active_fits.append(training)
        time.sleep(0.1)
        concurrency_levels.append(len(active_fits))
        active_fits.pop()

    monkeypatch.setattr(LogisticLearner, "fit", fake_fit)
    folds = [TrainingSet(ward, BASIC_FEATURES, 10**10, 10**9)] * 5
    assert len(LogisticLearner().scorers(spark, folds)) == 5
    assert concurrency_levels == [1] * 5


@pytest.fixture(scope="module")
def training(ward) -> TrainingSet:
    return TrainingSet.of(materialize(build_model_rows(ward), "rows"), BASIC_FEATURES)


@pytest.mark.parametrize("guess_rows", [1, 200])
def test_large_fit_converges_without_caching_all_rows(
    spark, training, monkeypatch, guess_rows
):
    cached_row_counts = []
    original_fit = LogisticRegression._fit

    def spy_fit(classifier, df):
        cached_row_counts.append(df.count())
        return original_fit(classifier, df)

    monkeypatch.setattr(LogisticRegression, "_fit", spy_fit)
    monkeypatch.setattr(logistic, "_GUESS_ROWS", guess_rows)
    with override_settings(spark, cachedFitRows=100):
        model = LogisticLearner().fit(training).stages[-1]
    assert sum(cached_row_counts) <= 100
    pdf = training.rows.toPandas()
    features, y = pdf[list(BASIC_FEATURES)].to_numpy(), pdf.y.to_numpy()
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    actual_loss, mllib_loss = (
        brute_force.logistic_objective(
            features, y, np.append(x.coefficients, x.intercept)
        )[0]
        for x in (model, LogisticLearner().fit(training).stages[-1])
    )
    assert actual_loss <= mllib_loss * (1 + 1e-10)


def test_logistic_scores_match_mllib_without_udfs(spark, training, tmp_path, capsys):
    with override_settings(spark, cachedFitRows=100):
        LogisticLearner().fit(training).save(str(tmp_path / "model"))
    model = PipelineModel.load(str(tmp_path / "model"))
    scored_df = with_score(training.rows, model)
    scored_df.explain()
    assert "UDF" not in capsys.readouterr().out
    score = vector_to_array("probability")[1].alias("score")
    assert_same_rows(
        scored_df, model.transform(training.rows).select(*training.rows.columns, score)
    )
