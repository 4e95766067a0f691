"""Helpers for relative times (numeric milliseconds) and their conversion to row counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_WINDOW_ROWS = 3

# Doubles at or above this magnitude are already integers, and ``floor`` could overflow a long.
_MAX_EXACT_INTEGER = 2.0**53


def ms_to_minutes(t_ms: Column) -> Column:
    """Convert milliseconds to minutes."""
    return t_ms / 60_000


def time_bin(t_ms: Column, bin_ms: int) -> Column:
    """Floor ``t_ms`` to the start of its bin; negative times round toward negative infinity."""
    position = t_ms / bin_ms
    return (
        F.when(F.abs(position) < _MAX_EXACT_INTEGER, F.floor(position)).otherwise(
            position
        )
        * bin_ms
    )


def window_rows(dt_ms: Column, window_sec: int) -> Column:
    """Return the feature window length in rows for a sampling period of ``dt_ms``."""
    return _clip_lower(F.floor(window_sec * 1000 / dt_ms), MIN_WINDOW_ROWS)


def short_window_rows(window_length: Column) -> Column:
    """Return the fast-drop window length in rows: a third of the feature window."""
    return _clip_lower(F.floor(window_length / 3), MIN_WINDOW_ROWS)


def horizon_rows(dt_ms: Column, horizon_sec: int) -> Column:
    """Return the label horizon in rows, including the current row."""
    return _clip_lower(F.floor(horizon_sec * 1000 / dt_ms), 1)


def _clip_lower(count: Column, lower_bound: int) -> Column:
    """Clip ``count`` to at least ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    return F.when(count < lower_bound, lower_bound).otherwise(count)
