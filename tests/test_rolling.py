"""Tests for rolling statistics against a row-by-row reference, across window sizes and batches."""

import math
import statistics

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oxywarn.config import ALL_FEATURES
from oxywarn.functions import rolling
from oxywarn.operators.features import build_feature_table
from oxywarn.sources.tables import read_table
from tests.compare import assert_same_rows, run_sql
from tests.conftest import spark_conf

# Plausible readings, a missing value, and an outlier that must not affect later windows.
READINGS = st.sampled_from([97.0, 98.0, 98.1, 98.1, 98.1, 99.5, math.nan, 1e9])
SERIES = st.tuples(
    st.sampled_from([2, 3, 4, 7, 13, 2**62]), st.lists(READINGS, min_size=1)
)


def full_window_reference(agg_func):
    def compute_expected(values, row_idx, length):
        window = values[max(0, row_idx + 1 - length) : row_idx + 1]
        return agg_func(window) if len(drop_nans(window)) == length else math.nan

    return compute_expected


def partial_window_reference(agg_func):
    def compute_expected(values, row_idx, length):
        window = drop_nans(values[max(0, row_idx + 1 - length) : row_idx + 1])
        return agg_func(window) if window else math.nan

    return compute_expected


def drop_nans(values):
    return [value for value in values if not math.isnan(value)]


REFERENCE_IMPLEMENTATIONS = {
    rolling.minimum: full_window_reference(min),
    rolling.maximum: full_window_reference(max),
    rolling.mean: full_window_reference(statistics.mean),
    rolling.deviation: full_window_reference(statistics.stdev),
    rolling.minimum_of_present: partial_window_reference(min),
    rolling.change: lambda x, i, n: x[i] - x[i - n] if i >= n else math.nan,
    rolling.minimum_ahead: lambda x, i, n: min(
        drop_nans(x[i : i + n]), default=math.nan
    ),
    rolling.last_ahead: lambda x, i, n: x[i + n - 1] if i + n <= len(x) else math.nan,
}


@pytest.mark.parametrize("function", REFERENCE_IMPLEMENTATIONS)
@settings(deadline=None, database=None)
@given(batch=st.lists(SERIES, min_size=1, max_size=5))
def test_batched_series_match_row_by_row_reference(function, batch):
    sizes = [len(values) for _, values in batch]
    window = rolling.RollingWindow(
        np.repeat([n for n, _ in batch], sizes), np.cumsum([0, *sizes[:-1]])
    )
    actual = function(window, np.concatenate([values for _, values in batch]))
    expected = [
        REFERENCE_IMPLEMENTATIONS[function](x, i, n)
        for n, x in batch
        for i in range(len(x))
    ]
    np.testing.assert_allclose(actual, expected, rtol=1e-11)


def test_mean_of_constant_window_is_exact_for_all_lengths():
    for length in range(3, 130):
        window = rolling.RollingWindow(np.full(length, length), np.array([0]))
        assert rolling.mean(window, np.full(length, 98.6))[-1] == 98.6


def test_slope_is_nan_when_time_delta_is_zero():
    window = rolling.RollingWindow(np.full(4, 2), np.array([0]))
    slopes = rolling.slope(window, np.array([1.0, 2, 3, 8]), np.array([5, 5, 5, 8]))
    np.testing.assert_array_equal(slopes, [math.nan, math.nan, math.nan, 2])


def test_features_are_identical_across_batch_sizes_and_row_order(spark, odd_dir):
    samples_df = read_table(spark, odd_dir, "vital_samples")
    cols = ["y", *ALL_FEATURES, "future_min"]
    baseline = build_feature_table(samples_df, cols).orderBy("case_id", "seq").toArrow()
    assert_same_rows(
        baseline, run_sql("windowed_samples", odd_dir).select(baseline.column_names)
    )
    with spark_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        rebatched = (
            build_feature_table(samples_df.repartition(5), cols)
            .orderBy("case_id", "seq")
            .toArrow()
        )
    assert rebatched.equals(baseline)
