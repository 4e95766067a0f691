"""Tests that tuning finds exact thresholds for large folds without sorting all their scores."""

import numpy as np
import pandas as pd
import pytest

from oxywarn.operators import curves, thresholds
from oxywarn.operators.thresholds import RecallTarget, tune_thresholds, tune_cascade
from oxywarn.runtime import materialize
from tests import brute_force
from tests.conftest import override_settings


@pytest.fixture(scope="module")
def scores() -> pd.DataFrame:
    """Return labelled scores for five folds.

    The folds cover a predictive model, a chance-level model, ties with out-of-range and
    non-finite scores, no positive labels, and a small sample.
    """
    rng = np.random.default_rng(3)
    score, draws = rng.random((2, 3000))
    edge_scores = np.append(
        np.round(1.4 * score[:-30] - 0.2, 2), [np.nan, np.inf, -np.inf] * 10
    )
    folds = [
        (score, draws < score),
        (score, draws < 0.3),
        (edge_scores, draws < score),
        (score, draws < 0),
        (score[:50], draws[:50] < score[:50]),
    ]
    fold_data = [
        {"fold": n, "score": x, "y": y.astype(int)} for n, (x, y) in enumerate(folds)
    ]
    return pd.concat(map(pd.DataFrame, fold_data), ignore_index=True)


def test_large_fold_thresholds_are_exact_with_few_curve_points(
    spark, scores, monkeypatch
):
    train_df = materialize(
        spark.createDataFrame(scores).replace(np.nan, None), "scores"
    )
    point_counts = []
    targets = {
        "low": RecallTarget(0.1),
        "high": RecallTarget(0.8),
        "all": RecallTarget(1.0),
    }
    expected = sorted(tune_thresholds(train_df, ["fold"], **targets).collect())

    def pr_curve_spy(df, *args):
        point_counts.append(df.where("fold = 0").select("score").distinct().count())
        return curves.pr_curve(df, *args)

    monkeypatch.setattr(thresholds, "pr_curve", pr_curve_spy)
    monkeypatch.setattr(thresholds, "_BANDS", 128)
    with override_settings(spark, heavyGroupRows=2000):
        actual = sorted(tune_thresholds(train_df, ["fold"], **targets).collect())
    assert actual == expected
    assert point_counts[0] < 750
    first_fold = scores[scores.fold == 0]
    assert actual[0].high == brute_force.tune_threshold(
        first_fold.y, first_fold.score, 0.8
    )


@pytest.mark.parametrize("final_recall", [0.3, 0.75, 0.95])
def test_large_fold_cascade_thresholds_are_exact_with_few_curve_points(
    spark, scores, monkeypatch, final_recall
):
    # In the second fold, the second model performs worse than an always-alert baseline.
    lift = np.where(scores.fold == 1, -0.5, 0.5) * scores.y
    cascade_scores = scores.assign(
        score2=np.random.default_rng(4).random(len(scores)) ** (1 - lift)
    )
    train_df = materialize(
        spark.createDataFrame(cascade_scores).replace(np.nan, None), "scores"
    )
    point_counts = []
    expected = sorted(tune_cascade(train_df, ["fold"], 0.8, final_recall).collect())

    def pr_curve_spy(df, keys, score, census):
        point_counts.append(df.where("fold = 0").select(score).distinct().count())
        return curves.pr_curve(df, keys, score, census)

    monkeypatch.setattr(thresholds, "pr_curve", pr_curve_spy)
    monkeypatch.setattr(thresholds, "_BANDS", 128)
    with override_settings(spark, heavyGroupRows=2000):
        actual = sorted(tune_cascade(train_df, ["fold"], 0.8, final_recall).collect())
    assert actual == expected
    assert max(point_counts) < 750
