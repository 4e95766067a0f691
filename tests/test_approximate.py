"""Test that approximations stay within their error bounds, even on tiny or degenerate groups."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from oxywarn.operators import approximate
from oxywarn.queries import logged_scores, recordings
from tests import brute_force
from tests.compare import run_sql


@pytest.fixture(scope="module")
def scores() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    groups = []
    for size in (1, 2, 5, 10, 50, 6000):
        y = rng.permutation(np.arange(size) % 2 == 0).astype("int32")
        base_scores = rng.beta(2 + y, 3)
        distributions = {
            "spread": base_scores,
            "tied": base_scores.round(1),
            "crowded": 0.5 + base_scores * 1e-12,
            "constant": np.full(size, 0.3),
            "cliff": np.where(
                y == 1,
                base_scores,
                np.quantile(base_scores[y == 1], 0.1995) - base_scores * 1e-9,
            ),
        }
        for name, score in distributions.items():
            groups.append(
                pd.DataFrame({"group": f"{name} {size}", "y": y, "score": score})
            )
    return pd.concat(groups, ignore_index=True)


def to_spark_df(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(pa.Table.from_pandas(pdf)).repartition(7)


def test_approximate_roc_auc_is_within_tolerance(spark, scores):
    results = approximate.approximate_roc_auc(
        to_spark_df(spark, scores), ["group"]
    ).collect()
    assert len(results) == scores.group.nunique()
    for actual in results:
        rows = scores[scores.group == actual.group]
        assert (actual.n_pos, actual.n_neg) == (rows.y.sum(), len(rows) - rows.y.sum())
        if actual.n_neg == 0:
            assert actual.roc_auc is None
        else:
            exact = brute_force.roc_auc(rows.y, rows.score)
            assert actual.roc_auc == pytest.approx(exact, abs=0.005)


def test_approximate_recall_threshold_is_within_tolerance(spark, scores):
    results = approximate.approximate_recall_threshold(
        to_spark_df(spark, scores), ["group"]
    ).collect()
    assert len(results) == scores.group.nunique()
    for actual in results:
        y, score = (
            scores[name][scores.group == actual.group] for name in ("y", "score")
        )
        exact = brute_force.tune_threshold(y, score, 0.8)
        expected_metrics = brute_force.precision_recall(y, score >= actual.threshold)
        assert (actual.n_train, actual.n_pos) == (len(y), y.sum())
        assert (actual.precision, actual.recall) == expected_metrics
        assert actual.recall >= 0.8
        assert (
            actual.precision
            >= brute_force.precision_recall(y, score >= exact)[0] - 0.01
        )


def test_logged_fold_metrics_are_within_tolerance(spark, odd_dir):
    keys = ["study_id", "fold"]
    actual = (
        logged_scores.approx_recall_threshold(spark, odd_dir).toPandas().set_index(keys)
    )
    exact = (
        run_sql("recall_target_threshold", odd_dir).to_pandas().set_index(keys).dropna()
    )
    assert (actual.precision - exact.precision).between(-0.01, 0).all()

    aucs = (
        logged_scores.approx_roc_auc(spark, odd_dir).where("split = 'test'").toPandas()
    )
    exact = (
        run_sql("roc_auc_by_fold", odd_dir)
        .to_pandas()
        .set_index(keys)
        .test_auc.dropna()
    )
    assert (aucs.set_index(keys).roc_auc.dropna() - exact).between(-0.005, 0.005).all()


def test_approximate_cadence_is_within_tolerance(spark, odd_dir):
    steps = run_sql("sample_steps", odd_dir).to_pandas().query("step > 0")
    results = recordings.approx_cadence(spark, odd_dir).collect()
    assert {case.case_id for case in results} == set(steps.case_id)
    for case in results:
        case_steps = steps.step[steps.case_id == case.case_id]
        assert (case.n_steps, case.dense) == (len(case_steps), case.dt_ms < 500)
        assert (
            min((case_steps <= case.dt_ms).mean(), (case_steps >= case.dt_ms).mean())
            >= 0.49
        )


def test_approximate_feature_quantiles_are_within_tolerance(spark, small_dir):
    table = run_sql("model_table", small_dir).to_pandas()
    results = recordings.approx_feature_quantiles(spark, small_dir).collect()
    assert len(results) == 13 * 2 * 7
    for row in results:
        values = table[row.feature][table.y == row.y]
        tolerance = 1e-9 * abs(row.quantile)
        assert row.n_values == len(values)
        assert 100 * (values <= row.quantile + tolerance).mean() >= row.percent - 0.5
        assert 100 * (values < row.quantile - tolerance).mean() <= row.percent + 0.5
