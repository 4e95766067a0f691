"""Data coverage reports: usable rows, positive labels, and where rows are dropped."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oxywarn.config import ALL_FEATURES, DEFAULT_TASK, FEATURE_SETS, Task
from oxywarn.functions import rolling
from oxywarn.functions.time import horizon_rows
from oxywarn.operators.features import (
    desaturation_label,
    build_feature_table,
    is_complete,
    get_null_check_features,
)
from oxywarn.operators.folds import (
    has_both_labels,
    label_counts,
    count_classes,
    n_training_rows,
)
from oxywarn.operators.frames import Frames, RollingStatistic
from oxywarn.operators.ordered import Windows
from oxywarn.operators.profiling import row_counts
from oxywarn.operators.series import apply_per_series


def model_row_counts(samples: DataFrame, task: Task = DEFAULT_TASK) -> DataFrame:
    """Return ``label_counts`` for every case that has a cadence, requiring all features."""
    features = get_null_check_features(ALL_FEATURES)
    return label_counts(build_feature_table(samples, ["y", *features], task), features)


def count_rows_and_labels(samples: DataFrame, task: Task = DEFAULT_TASK) -> DataFrame:
    """Join ``row_counts`` and ``label_counts`` per case, with zeros for filtered-out cases."""
    counts = model_row_counts(samples, task)
    return (
        row_counts(samples)
        .join(counts, "case_id", "left")
        .fillna(0, counts.columns[1:])
    )


def class_balance(samples: DataFrame, task: Task = DEFAULT_TASK) -> DataFrame:
    """Return each case's model row count, class counts and positive label rate."""
    n_rows, n_pos = F.col("n_rows"), F.col("n_pos")
    return count_rows_and_labels(samples, task).select(
        "case_id",
        n_rows,
        n_pos,
        (n_rows - n_pos).alias("n_neg"),
        F.try_divide(n_pos, n_rows).alias("event_rate"),
        count_classes(n_rows, n_pos).alias("n_classes"),
    )


def stage_counts(samples: DataFrame, task: Task = DEFAULT_TASK) -> DataFrame:
    """Count rows per case after each pipeline stage, from loading to the chronological split."""
    n_model = F.col("n_rows")
    return count_rows_and_labels(samples, task).select(
        "case_id",
        "n_loaded",
        "n_timed",
        "n_series",
        n_model.alias("n_model"),
        n_training_rows(n_model).alias("n_train"),
        (n_model - n_training_rows(n_model)).alias("n_test"),
    )


def feature_set_coverage(samples: DataFrame, task: Task = DEFAULT_TASK) -> DataFrame:
    """Count samples with no null features, and positives among them, per case and feature set."""
    completeness_checks = {
        name: is_complete(get_null_check_features(features))
        for name, features in FEATURE_SETS.items()
    }
    coverage = [
        F.struct(
            F.lit(name).alias("feature_set"),
            F.count("*").alias("n_series"),
            F.count_if(has_all_features).alias("n_complete"),
            F.count_if(has_all_features & (F.col("y") == 1)).alias("n_pos"),
        )
        for name, has_all_features in completeness_checks.items()
    ]
    feature_table = build_feature_table(
        samples, ["y", *get_null_check_features(ALL_FEATURES)], task
    )
    cases = feature_table.groupBy("case_id").agg(F.array(*coverage).alias("coverage"))
    return cases.select("case_id", F.inline("coverage"))


def label_grid(
    samples: DataFrame,
    spo2_limits: Sequence[int] = (90, 94, 98),
    horizons_sec: Sequence[int] = (60, 300, 600),
    task: Task = DEFAULT_TASK,
) -> DataFrame:
    """Compute the event rate and number of two-class cases for each SpO2 limit and horizon."""
    grid = {f"y{i}": pair for i, pair in enumerate(product(spo2_limits, horizons_sec))}
    window_sizes = {
        f"rows_{sec}": horizon_rows(F.col("dt_ms"), sec) for sec in horizons_sec
    }
    minima = {
        f"min_{sec}": RollingStatistic(rolling.minimum_ahead, f"rows_{sec}", ["spo2"])
        for sec in horizons_sec
    }

    def add_minima(df: DataFrame, frames: Frames) -> DataFrame:
        return frames.rolling(df, minima, **window_sizes)

    def compute_future_minima(series: DataFrame, windows: Windows) -> DataFrame:
        spo2_series = series.drop("hr", "resampled")
        return windows.sliding(
            spo2_series, add_minima, after=window_sizes[f"rows_{max(horizons_sec)}"]
        )

    positive_counts = [
        F.sum(desaturation_label(F.col(f"min_{sec}"), limit)).alias(name)
        for name, (limit, sec) in grid.items()
    ]
    future_minima = apply_per_series(samples, task, compute_future_minima)
    cases = future_minima.groupBy("case_id").agg(
        F.count("*").alias("n_rows"), *positive_counts
    )
    outcomes = [
        F.struct(
            F.lit(limit).alias("spo2_limit"),
            F.lit(horizon_sec).alias("horizon_sec"),
            F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
            F.zeroifnull(F.sum(name)).alias("n_pos"),
            (F.sum(name) / F.sum("n_rows")).alias("event_rate"),
            F.count_if(has_both_labels("n_rows", name)).alias("n_two_class"),
        )
        for name, (limit, horizon_sec) in grid.items()
    ]
    return cases.agg(F.array(*outcomes).alias("outcomes")).select(F.inline("outcomes"))
