"""Trailing-window heart rate and SpO2 features, and the forward-looking label.

Window sizes are row counts derived from the ``dt_ms`` column, so windows ignore gaps in time.
"""

import re
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oxywarn.config import ALL_FEATURES, DEFAULT_TASK, SIGNALS, Task
from oxywarn.functions import rolling
from oxywarn.functions.numbers import to_flag
from oxywarn.functions.time import horizon_rows, short_window_rows, window_rows
from oxywarn.operators.frames import Frames, RollingStatistic
from oxywarn.operators.ordered import Windows
from oxywarn.operators.series import apply_per_series

DIFF_ROWS = 5


def lookback_rows(task: Task) -> Column:
    """Return the number of preceding rows that a sample's features can depend on."""
    return F.greatest(window_rows(F.col("dt_ms"), task.window_sec), F.lit(DIFF_ROWS))


def lookahead_rows(task: Task) -> Column:
    """Return the number of following rows that a sample's label can depend on."""
    return horizon_rows(F.col("dt_ms"), task.horizon_sec) - 1


def desaturation_label(future_min: Column, event_threshold: float) -> Column:
    """Return 1 if the minimum SpO2 within the horizon is below the threshold, otherwise 0.

    Missing readings do not count as a desaturation. The horizon is truncated at the recording's end.
    """
    return to_flag(future_min < event_threshold)


def with_features(
    series: DataFrame, windows: Windows, task: Task, names: Sequence[str]
) -> DataFrame:
    """Add the columns in ``names`` to every sample of ``series``.

    Besides the model features, ``names`` may include the label ``y``, the minimum SpO2 within the
    horizon (``future_min``), the timestamp of the horizon's last sample if it has been recorded
    (``horizon_end_ms``), and the short-term minimum of an incomplete window (``spo2_min_partial``).
    """
    required_cols = {"future_min" if name == "y" else name for name in names}
    statistics = {
        name: definition
        for name, definition in _get_statistic_definitions(task).items()
        if name in required_cols
    }
    window_size = window_rows(F.col("dt_ms"), task.window_sec)

    def add_rolling_statistics(df: DataFrame, frames: Frames) -> DataFrame:
        return frames.rolling(
            df,
            statistics,
            window=window_size,
            short_window=short_window_rows(window_size),
            diff_rows=DIFF_ROWS,
            horizon=horizon_rows(F.col("dt_ms"), task.horizon_sec),
        )

    feature_table = windows.sliding(
        series, add_rolling_statistics, lookback_rows(task), lookahead_rows(task)
    )
    if "y" in names:
        feature_table = feature_table.withColumn(
            "y", desaturation_label(F.col("future_min"), task.event_threshold)
        )
    return feature_table.select(*series.columns, *names)


def build_feature_table(
    samples: DataFrame,
    names: Sequence[str],
    task: Task = DEFAULT_TASK,
    mark_resampled: bool = False,
) -> DataFrame:
    """Prepare the samples and add ``names`` via ``with_features``, keeping rows with null features.

    If ``mark_resampled`` is set, a ``resampled`` column flags the cases that were resampled.
    """

    def add_features(series: DataFrame, windows: Windows) -> DataFrame:
        input_series = series if mark_resampled else series.drop("resampled")
        return with_features(input_series, windows, task, names)

    return apply_per_series(samples, task, add_features).drop("dt_ms")


def get_null_check_features(features: Sequence[str]) -> list[str]:
    """Return the minimal subset of ``features`` needed to check that none of them is null.

    A signal's mean, std, min and max are null together, so checking one is enough. A job that only
    counts complete samples need not compute the other three.
    """
    feature_by_input: dict[str, str] = {}
    for name in features:
        feature_by_input.setdefault(re.sub("_(mean|std|min|max)$", "", name), name)
    return list(feature_by_input.values())


def is_complete(features: Sequence[str]) -> Column:
    """Check whether all ``features`` are non-null."""
    return reduce(and_, [F.col(name).isNotNull() for name in features])


def build_model_rows(
    samples: DataFrame,
    task: Task = DEFAULT_TASK,
    features: Sequence[str] = ALL_FEATURES,
) -> DataFrame:
    """Return the labelled samples whose ``features`` are all non-null.

    Incomplete samples are dropped only after contributing to their neighbours' windows and labels.
    """
    return build_feature_table(samples, ["y", *features], task).filter(
        is_complete(features)
    )


def _get_statistic_definitions(task: Task) -> dict[str, RollingStatistic]:
    """Return the rolling statistics available to ``with_features``, keyed by column name."""
    long_term = {}
    for signal in SIGNALS:
        long_term |= {
            f"{signal}_mean": RollingStatistic(rolling.mean, "window", [signal]),
            f"{signal}_std": RollingStatistic(rolling.deviation, "window", [signal]),
            f"{signal}_min": RollingStatistic(rolling.minimum, "window", [signal]),
            f"{signal}_max": RollingStatistic(rolling.maximum, "window", [signal]),
            f"{signal}_slope": RollingStatistic(
                rolling.slope, "window", [signal, "t_ms"]
            ),
        }
    # Short-term features capture desaturations too sudden to affect the long-term statistics.
    short_minimum = (
        rolling.minimum_of_present if task.partial_short_min else rolling.minimum
    )
    short_term = {
        "spo2_diff_5": RollingStatistic(rolling.change, "diff_rows", ["spo2"]),
        "spo2_min_short": RollingStatistic(short_minimum, "short_window", ["spo2"]),
        "spo2_min_partial": RollingStatistic(
            rolling.minimum_of_present, "short_window", ["spo2"]
        ),
        "spo2_slope_short": RollingStatistic(
            rolling.slope, "short_window", ["spo2", "t_ms"]
        ),
    }
    lookahead = {
        "future_min": RollingStatistic(rolling.minimum_ahead, "horizon", ["spo2"]),
        "horizon_end_ms": RollingStatistic(rolling.last_ahead, "horizon", ["t_ms"]),
    }
    return long_term | short_term | lookahead
