"""Validate and clean raw readings for the time-series operators."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oxywarn.config import PLAUSIBLE_RANGE, SIGNALS
from oxywarn.functions.numbers import finite_or_null

SAMPLE_KEY = ("case_id", "seq")
MEASURES = ("t_ms", *SIGNALS)
SAMPLE_COLUMNS = (*SAMPLE_KEY, *MEASURES)


class MissingColumnsError(ValueError):
    """Raised when an input table is missing required columns."""


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Fail fast with ``MissingColumnsError`` if ``df`` lacks any column in ``names``."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"input lacks the columns {missing}; it has {df.columns}"
        )


def normalize_samples(samples: DataFrame) -> DataFrame:
    """Select the sample columns, replacing NaN and infinite values with null."""
    require_columns(samples, SAMPLE_COLUMNS)
    measures = [
        finite_or_null(F.col(name).cast("double")).alias(name) for name in MEASURES
    ]
    return samples.select(*SAMPLE_KEY, *measures)


def get_timed_samples(samples: DataFrame) -> DataFrame:
    """Return normalized samples with a timestamp. Rows with null signals still count in windows."""
    return normalize_samples(samples).filter(F.col("t_ms").isNotNull())


def get_sample_times(samples: DataFrame) -> DataFrame:
    """Return ``get_timed_samples`` without the signal columns, for time-only calculations."""
    return get_timed_samples(samples).drop(*SIGNALS)


def is_implausible(signal: str) -> Column:
    """Check whether the signal is outside its physically plausible range; false for nulls."""
    return F.coalesce(~F.col(signal).between(*PLAUSIBLE_RANGE[signal]), F.lit(False))


def plausible_or_null(signal: str) -> Column:
    """Return the signal, or null if it is outside its physically plausible range."""
    return F.when(F.col(signal).between(*PLAUSIBLE_RANGE[signal]), F.col(signal))


def mask_implausible(samples: DataFrame) -> DataFrame:
    """Set implausible readings to null and flag them in ``<signal>_masked``, keeping all rows."""
    return samples.withColumns(
        {f"{signal}_masked": is_implausible(signal) for signal in SIGNALS}
        | {signal: plausible_or_null(signal) for signal in SIGNALS}
    )
