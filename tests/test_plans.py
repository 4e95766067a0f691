"""Tests for the physical plan properties that determine whether jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from oxywarn.operators import skew
from oxywarn.operators.ordered import apply_per_case
from oxywarn.operators.skew import attach
from oxywarn.queries import logged_scores, recordings
from oxywarn.runtime import materialize
from tests.compare import assert_same_rows, run_sql
from tests.conftest import override_settings, spark_conf


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed data: case 0 has half of the rows, and half of those share one timestamp."""
    seq = F.col("id")
    df = spark.range(40_000, numPartitions=4).select(
        F.when(seq % 2 == 0, 0).otherwise(seq % 200).alias("case_id"),
        seq.alias("seq"),
        F.greatest(seq, F.lit(20_000)).cast("double").alias("t_ms"),
    )
    return materialize(df, "skewed")


def test_preprocessing_and_features_share_one_shuffle(spark, small_dir, plan_of):
    ops = parse_operators(plan_of(recordings.rolling_features(spark, small_dir)))
    assert [ops.count(name) for name in ("Scan", "Exchange", "Sort", "MapInArrow")] == [
        1,
        1,
        2,
        1,
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    plan = plan_of(logged_scores.roc_auc_by_case(spark, small_dir))
    assert "EqualTo(split,test)" in plan
    assert "score2" not in plan and "t_ms" not in plan
    assert "spo2" not in plan_of(recordings.case_cadence(spark, small_dir))


@pytest.mark.parametrize(
    "query",
    [
        recordings.fold_scaler_stats,
        recordings.label_definition_grid,
        logged_scores.threshold_sweep,
        logged_scores.alert_lead_times,
    ],
)
def test_grid_and_pairing_queries_avoid_cross_joins(spark, small_dir, plan_of, query):
    ops = set(parse_operators(plan_of(query(spark, small_dir))))
    assert not ops & {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"}


def test_fixed_length_window_uses_native_window_operator(spark, small_dir, plan_of):
    ops = parse_operators(plan_of(recordings.smoothed_trend(spark, small_dir)))
    assert "Window" in ops and "MapInArrow" not in ops


def test_preview_limit_is_applied_before_shuffle(spark, small_dir, plan_of):
    ops = parse_operators(plan_of(recordings.series_head_tail(spark, small_dir)))
    assert ops.index("WindowGroupLimit") < ops.index("Exchange")


def test_skewed_case_is_split_across_partitions(spark, skewed):
    def add_row_index(df, windows):
        return windows.numbered(df).withColumn("task", F.spark_partition_id())

    no_coalescing = spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    with override_settings(spark, heavyGroupRows=2000, pieceRows=500), no_coalescing:
        skewed_case = (
            apply_per_case(skewed, add_row_index).toPandas().query("case_id == 0")
        )
    assert (skewed_case.idx == skewed_case.seq // 2).all()
    assert skewed_case.task.value_counts(normalize=True).max() < 0.35


def test_splits_all_groups_when_skewed_keys_exceed_broadcast_limit(
    spark, skewed, monkeypatch, plan_of
):
    def add_row_index(df, windows):
        return windows.numbered(df).withColumn("way", F.lit(type(windows).__name__))

    monkeypatch.setattr(skew, "MAX_BROADCAST_GROUPS", 3)
    no_auto_broadcast = spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    with override_settings(spark, heavyGroupRows=100), no_auto_broadcast:
        indexed_df = apply_per_case(skewed, add_row_index)
        assert "BroadcastHashJoin" not in parse_operators(plan_of(indexed_df))
        result = indexed_df.toPandas()
    assert set(result.way) == {"PiecewiseWindows"} and len(result) == skewed.count()
    assert (result.idx == result.groupby("case_id").seq.rank() - 1).all()


def test_large_lookup_is_broadcast_only_for_skewed_keys(spark, skewed, plan_of):
    counts_df = materialize(skewed.groupBy("case_id").count(), "facts")
    no_auto_broadcast = spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    with override_settings(
        spark, heavyGroupRows=2000, broadcastValues=10
    ), no_auto_broadcast:
        joined_df = attach(skewed, counts_df, ["case_id"])
        assert {"SortMergeJoin", "BroadcastHashJoin", "Union"} <= set(
            parse_operators(plan_of(joined_df))
        )
        assert joined_df.count() == skewed.count()


def test_partition_count_scales_with_row_count(spark, skewed):
    def add_running_count(df, windows):
        counted_df = windows.running(df, n=(F.sum, F.lit(1)))
        return counted_df.withColumn("task", F.spark_partition_id())

    with override_settings(spark, heavyGroupRows=2000, pieceRows=100, taskRows=600):
        result = apply_per_case(skewed, add_running_count).toPandas()
    assert (result.n == result.groupby("case_id").seq.rank()).all()
    # Partition IDs are assigned independently for the skewed and non-skewed cases.
    assert result.groupby([result.case_id == 0, "task"]).size().max() <= 2000


def test_size_based_partitioning_adds_no_extra_shuffle(spark, small_dir, plan_of):
    with override_settings(spark, taskRows=500):
        ops = parse_operators(plan_of(recordings.rolling_features(spark, small_dir)))
    assert [ops.count(name) for name in ("Scan", "Exchange", "Sort", "MapInArrow")] == [
        1,
        1,
        2,
        1,
    ]


def test_size_based_partitioning_preserves_feature_values(spark, odd_dir):
    with override_settings(spark, heavyGroupRows=300, pieceRows=100, taskRows=500):
        features_df = recordings.rolling_features(spark, odd_dir)
        assert_same_rows(features_df, run_sql("rolling_features", odd_dir))
