"""Tests for the prediction task's rules, using inputs small enough to verify by hand."""

import pytest
from pyspark.sql import functions as F

from oxywarn.config import Task, Vote
from oxywarn.functions.reshape import alias_columns
from oxywarn.operators import curves, metrics, profiling, series, thresholds, votes
from oxywarn.operators.cleaning import MissingColumnsError
from oxywarn.operators.features import build_feature_table, build_model_rows
from oxywarn.operators.metrics import meets_threshold
from oxywarn.operators.ordered import TIME_ORDER, Windows
from oxywarn.operators.thresholds import RecallTarget
from tests import odd_tables


def make_recording_df(spark, t_ms=None, hr=None, spo2=None):
    n = len(t_ms or hr or spo2)
    columns = (
        t_ms or odd_tables.regular_timestamps(1000, n),
        hr or [70] * n,
        spo2 or [99] * n,
    )
    rows = [(1, seq, *values) for seq, values in enumerate(zip(*columns))]
    return spark.createDataFrame(odd_tables.as_arrow("vital_samples", rows))


def collect_column(df, col_name):
    return [row[col_name] for row in sorted(df.collect(), key=lambda row: row.seq)]


@pytest.fixture(scope="module")
def scored(spark):
    y = [1, 0, 1, 1, 0, 1, 0, 0]
    score = [0.9, 0.8, 0.8, 0.6, 0.4, 0.3, 0.2, 0.1]
    score2 = [0.7, 0.2, 0.6, 0.5, 0.55, 0.1, 0.9, 0.9]
    rows = [
        (1, 0, "train", 1, n, n, 99, *row)
        for n, row in enumerate(zip(y, score, score2))
    ]
    return spark.createDataFrame(odd_tables.as_arrow("fold_scores", rows))


def test_duplicate_timestamps_affect_only_all_steps_cadence(spark):
    case = profiling.compute_cadences(
        make_recording_df(spark, [0, 0, 1000, 2024, 2024])
    ).first()
    assert (case.dt_ms, case.dt_all_ms, case.w, case.short_w, case.h) == (
        1012,
        500,
        59,
        19,
        296,
    )


@pytest.mark.parametrize(
    "mean_bin_time, times", [(False, [100, 2100]), (True, [350, 2225])]
)
def test_downsampling_averages_bins_without_filling_gaps(spark, mean_bin_time, times):
    high_rate_df = make_recording_df(
        spark,
        [100, 350, 600, 2100, 2350],
        [60, 62, 64, None, None],
        [99, None, 97, 96, 98],
    )
    resampled_df = series.prepare_series(
        high_rate_df, Task(mean_bin_time=mean_bin_time)
    )
    assert sorted(resampled_df.select("t_ms", "hr", "spo2").collect()) == [
        (times[0], 62, 98),
        (times[1], None, 97),
    ]


def test_label_includes_current_sample_and_uses_strict_threshold(spark):
    samples_df = make_recording_df(spark, spo2=[99, 99, 98, 97, 99, None, None, None])
    labelled_df = build_feature_table(samples_df, ["y"], Task(horizon_sec=3))
    assert collect_column(labelled_df, "y") == [0, 1, 1, 1, 0, 0, 0, 0]
    stricter_df = build_feature_table(
        samples_df, ["y"], Task(event_threshold=99, horizon_sec=1)
    )
    assert collect_column(stricter_df, "y") == [0, 0, 1, 1, 0, 0, 0, 0]


def test_computes_features_over_three_second_window(spark):
    samples_df = make_recording_df(
        spark, hr=list(range(60, 74, 2)), spo2=[100, 99, 99, 98, 97, 97, 96]
    )
    first, second = sorted(build_model_rows(samples_df, Task(window_sec=3)).collect())
    assert (first.seq, second.seq) == (5, 6)
    assert first[6:11] == pytest.approx((68, 2, 66, 70, 0.002))
    assert first[11:] == pytest.approx(
        (292 / 3, 3**-0.5, 97, 98, -2 / 3000, -3, 97, -2 / 3000)
    )


def test_masking_and_partial_short_min_are_opt_in(spark):
    samples_df = make_recording_df(spark, spo2=[99, 98, 0, 100, 100])
    default_df = build_feature_table(samples_df, ["spo2_min_short"], Task(window_sec=9))
    assert collect_column(default_df, "spo2_min_short") == [None, None, 0, 0, 0]
    task = Task(window_sec=9, mask_implausible=True, partial_short_min=True)
    masked_df = build_feature_table(samples_df, ["spo2_min_short"], task)
    assert collect_column(masked_df, "spo2_min_short") == [99, 98, 98, 98, 100]


def test_missing_signal_column_raises(spark):
    with pytest.raises(MissingColumnsError, match="spo2"):
        build_model_rows(make_recording_df(spark, [0, 1000]).drop("spo2"))


def test_vote_requires_full_window_and_can_stay_active_after_alert(spark):
    alerts_df = make_recording_df(spark, hr=[1, 1, 0, 1, 0, 0, 1, 1])
    windows = Windows(["case_id"], TIME_ORDER)
    votes_df = votes.with_votes(alerts_df, windows, F.col("hr") == 1, [Vote(2, 3)])
    assert collect_column(votes_df, "vote_2_3") == [0, 0, 1, 1, 0, 0, 0, 1]


def test_tied_scores_share_pr_point_and_count_half_in_roc_auc(scored):
    points = curves.pr_curve(scored, ["fold"]).select("threshold", "tp", "fp").collect()
    assert sorted(points, reverse=True)[:3] == [(0.9, 1, 0), (0.8, 2, 1), (0.6, 3, 1)]
    assert curves.roc_auc(scored, ["fold"]).first().roc_auc == 0.78125


def test_max_precision_threshold_is_not_always_highest(scored):
    targets = {
        f"t{n}": RecallTarget(recall)
        for n, recall in enumerate([0, 0.5, 0.75, 0.8, 1.1])
    }
    assert thresholds.tune_thresholds(scored, ["fold"], **targets).first()[1:] == (
        0.9,
        0.6,
        0.6,
        0.3,
        0.5,
    )


def test_lowest_qualifying_and_best_f1_thresholds(scored):
    rules = (
        thresholds.lowest_qualifying_threshold(0.75).threshold,
        thresholds.best_f1().threshold,
    )
    assert curves.pr_curve(scored, ["fold"]).agg(*rules).first() == (0.1, 0.3)


@pytest.mark.parametrize("max_checks, t2", [(None, 0.5), (2, 0.1)])
def test_strided_search_can_miss_optimal_stage2_threshold(scored, max_checks, t2):
    cascade = thresholds.tune_cascade(scored, ["fold"], max_checks=max_checks).first()
    assert (cascade.t1, cascade.t2) == (0.3, t2)


def test_counts_alert_changes_between_two_models(scored):
    agg_exprs = metrics.alert_change_aggregates(
        meets_threshold(0.3), meets_threshold(0.5, "score2")
    )
    counts = scored.agg(*alias_columns(agg_exprs)).first().asDict()
    assert counts == {"added": 2, "removed": 2, "recovered": 0, "lost": 1}


def test_summary_averages_metrics_over_valid_cases(spark):
    # (case_id, roc_auc, tn, fp, fn, tp) for four evaluated cases; a fifth has only one class.
    cases = [
        (1, 0.8494328598, 4664, 677, 421, 1349),
        (3, 0.8148707507, 9798, 1716, 933, 909),
        (4, 0.6478732332, 2207, 2420, 1279, 2340),
        (5, 0.779759516, 9765, 53, 792, 10),
    ]
    cells = [
        (*case[:2], *divmod(n, 2), size)
        for case in cases
        for n, size in enumerate(case[2:])
    ]
    confusion_df = spark.createDataFrame(
        cells, ["case_id", "roc_auc", "y", "alert", "size"]
    )
    samples_df = confusion_df.withColumn("seq", F.explode(F.sequence(F.lit(1), "size")))
    metrics_df = metrics.alert_metrics(
        samples_df, ["case_id", "roc_auc"], F.col("alert") == 1
    )
    skipped_df = spark.sql("SELECT 2L AS case_id, 'one_class_test' AS status")
    all_cases_df = metrics_df.withColumn("status", F.lit("ok")).unionByName(
        skipped_df, allowMissingColumns=True
    )
    expected = [
        0.7729840899,
        0.4156141348,
        0.4786721294,
        0.4248483254,
        1216.5,
        856.25,
        4,
        5,
        0.8,
    ]
    summary = metrics.summarize_valid(all_cases_df, [], 0.8).first()
    assert list(summary) == pytest.approx(expected, abs=1e-9)
