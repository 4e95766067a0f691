"""Rolling statistics with a window length that varies by recording.

Spark's window frames require literal bounds, but a minute can be 60 rows in one recording and 12 in
another. These functions handle that case inside ``Frames.rolling`` tasks. Each takes a
``RollingWindow`` and one array per input column (NaN if missing) and returns one value per row.

Windows are decomposed into segments of 1, 2, 4, ... rows, so the cost is logarithmic in the window
length. Results depend only on the values in the window, not on chunk or batch boundaries.

This module depends only on NumPy and is serialized with the tasks that use it.
"""

import numpy as np


class RollingWindow:
    """Per-row window bounds for a batch of concatenated series.

    Args:
        length: The window length in rows, constant within a series.
        start_indices: The index of the first row of each series.
    """

    def __init__(self, length: np.ndarray, start_indices: np.ndarray) -> None:
        series_sizes = np.diff(start_indices, append=len(length))
        self.length = length
        self.rows = np.arange(len(length))
        self.position = self.rows - start_indices.repeat(series_sizes)
        self.n_behind = np.minimum(length, self.position + 1)
        self.n_ahead = np.minimum(
            length, series_sizes.repeat(series_sizes) - self.position
        )

    def if_full(self, values: np.ndarray) -> np.ndarray:
        """Mask ``values`` with NaN where the trailing window is incomplete."""
        return np.where(self.n_behind == self.length, values, np.nan)


def minimum(span: RollingWindow, values: np.ndarray) -> np.ndarray:
    """Return the trailing minimum, or NaN if the window is incomplete or contains NaN."""
    return span.if_full(_rolling_extreme(np.minimum, span.n_behind, values))


def maximum(span: RollingWindow, values: np.ndarray) -> np.ndarray:
    """Return the trailing maximum, or NaN if the window is incomplete or contains NaN."""
    return span.if_full(_rolling_extreme(np.maximum, span.n_behind, values))


def mean(span: RollingWindow, values: np.ndarray) -> np.ndarray:
    """Return the trailing mean, or NaN if the window is incomplete or contains NaN.

    A constant window returns its exact value. Summing would introduce rounding errors that vary
    with window length, which a model could mistake for signal.
    """
    last_change = np.maximum.accumulate(
        np.where(values != np.roll(values, 1), span.rows, 0)
    )
    is_constant = span.rows - last_change >= span.length - 1
    return span.if_full(
        np.where(is_constant, values, _rolling_sum(span, values) / span.length)
    )


def deviation(span: RollingWindow, values: np.ndarray) -> np.ndarray:
    """Return the trailing sample standard deviation, or NaN if the window is incomplete or has NaN.

    Each segment accumulates differences from its own last value. This avoids precision loss when
    values share a large offset, and gives exactly 0 for a constant window.
    """

    def recenter_segment_sums(end_indices: np.ndarray) -> np.ndarray:
        (total, sum_squares), offset = (
            segment_sums.take(end_indices, axis=1),
            values[end_indices] - values,
        )
        shifted_total = total + size * offset
        return np.stack([shifted_total, sum_squares + offset * (total + shifted_total)])

    segment_sums, window_sums = np.stack([values - values] * 2), np.zeros(
        (2, len(values))
    )
    for size in _segment_sizes(span.n_behind.max()):
        has_segment, end_indices = _locate_segment(span, size)
        np.add(
            window_sums,
            recenter_segment_sums(end_indices),
            out=window_sums,
            where=has_segment,
        )
        segment_sums += recenter_segment_sums(span.rows - size)
    n = span.if_full(span.length)
    return np.sqrt((n * window_sums[1] - window_sums[0] ** 2) / (n * (n - 1)))


def minimum_of_present(span: RollingWindow, values: np.ndarray) -> np.ndarray:
    """Return the trailing minimum, ignoring NaN and allowing partial windows."""
    return _rolling_extreme(np.fmin, span.n_behind, values)


def change(span: RollingWindow, values: np.ndarray) -> np.ndarray:
    """Return the difference between each value and the value one window length earlier."""
    lagged = values.take(span.rows - span.length, mode="clip")
    return np.where(span.position >= span.length, values - lagged, np.nan)


def slope(span: RollingWindow, values: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Return the ``change`` per unit of time, or NaN if the elapsed time is zero."""
    return _divide_or_nan(change(span, values), change(span, times))


def minimum_ahead(span: RollingWindow, values: np.ndarray) -> np.ndarray:
    """Return the minimum of the window starting at each row; skips NaN, allows partial windows."""
    return _rolling_extreme(np.fmin, span.n_ahead[::-1], values[::-1])[::-1]


def last_ahead(span: RollingWindow, values: np.ndarray) -> np.ndarray:
    """Return the last value of the window starting at each row, or NaN if it is incomplete."""
    return np.where(
        span.n_ahead == span.length, values[span.rows + span.n_ahead - 1], np.nan
    )


def _rolling_extreme(
    combine: np.ufunc, n_rows: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Compute a rolling min or max by doubling the window up to ``n_rows``; overlap is harmless."""
    row_indices = np.arange(len(values))
    for size in _segment_sizes(n_rows.max() - 1):
        values = combine(values, values[row_indices - np.clip(n_rows - size, 0, size)])
    return values


def _rolling_sum(span: RollingWindow, values: np.ndarray) -> np.ndarray:
    segment_sums = values
    window_sums = np.zeros(len(values))
    for size in _segment_sizes(span.n_behind.max()):
        has_segment, end_indices = _locate_segment(span, size)
        np.add(
            window_sums, segment_sums[end_indices], out=window_sums, where=has_segment
        )
        segment_sums = segment_sums + np.roll(segment_sums, size)
    return window_sums


def _segment_sizes(n_rows: int) -> list[int]:
    return [2**power for power in range(int(n_rows).bit_length())]


def _locate_segment(span: RollingWindow, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of windows that have a ``size``-row segment, and the segments' end indices.

    Within a window, larger segments precede smaller ones.
    """
    return (span.n_behind & size) > 0, span.rows - (span.n_behind & (size - 1))


def _divide_or_nan(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    return dividend / np.where(divisor == 0, np.nan, divisor)
