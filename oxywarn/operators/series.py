"""Operators for measuring sampling intervals and downsampling recordings.

Window frames are row-based, so each recording needs a *cadence*: its median sampling interval.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oxywarn.config import DEFAULT_TASK, SIGNALS, Task
from oxywarn.functions.time import time_bin
from oxywarn.operators.cleaning import (
    SAMPLE_COLUMNS,
    mask_implausible,
    get_timed_samples,
)
from oxywarn.operators.ordered import Calculation, Windows, apply_per_case


def with_steps(rows: DataFrame, windows: Windows) -> DataFrame:
    """Add ``step_ms``, the time since the previous sample."""
    lagged = windows.previous(rows, previous_ms=F.col("t_ms"))
    return lagged.withColumn("step_ms", F.col("t_ms") - F.col("previous_ms")).drop(
        "previous_ms"
    )


def with_cadence(
    rows: DataFrame, windows: Windows, name: str, count_zero_steps: bool = False
) -> DataFrame:
    """Add each case's median sampling interval as column ``name``, or null if it has no intervals.

    Zero-length intervals are excluded by default so duplicate readings do not affect the median.
    """
    step = F.col("step_ms")
    if not count_zero_steps:
        step = F.when(step > 0, step)
    return windows.median(rows, name, step, derive=with_steps)


def bin_aggregates() -> list[Column]:
    """Return the aggregate expressions that reduce a time bin to a single sample."""
    return [
        F.min("seq").alias("seq"),
        F.count("*").alias("n_rows"),
        F.min("t_ms").alias("t_ms"),
        F.avg("t_ms").alias("t_mean_ms"),
        *[_stable_mean(signal).alias(signal) for signal in SIGNALS],
    ]


def resample(samples: DataFrame, bin_ms: int = DEFAULT_TASK.bin_ms) -> DataFrame:
    """Average the samples by case and time bin. Empty bins are not filled."""
    t_bin = time_bin(F.col("t_ms"), bin_ms).alias("t_bin")
    return get_timed_samples(samples).groupBy("case_id", t_bin).agg(*bin_aggregates())


def downsample_dense_cases(rows: DataFrame, windows: Windows, task: Task) -> DataFrame:
    """Downsample dense cases by averaging over time bins, leaving other cases unchanged.

    Adds the case's cadence before (``dt_raw_ms``) and after (``dt_ms``) downsampling, both
    nullable, and a ``resampled`` flag.
    """
    is_dense = F.coalesce(F.col("dt_raw_ms") < task.dense_below_ms, F.lit(False))
    add_cadence = partial(
        with_cadence, windows=windows, count_zero_steps=task.count_zero_steps
    )
    flagged = add_cadence(rows, name="dt_raw_ms").withColumn("resampled", is_dense)
    if not task.dense_below_ms or not windows.may_hold(flagged, F.col("resampled")):
        return flagged.withColumn("dt_ms", F.col("dt_raw_ms"))

    # Give each sample of a sparse case its own bin so all cases share one pass and one shuffle.
    case_cols = ["dt_raw_ms", "resampled"]
    t_bin = F.when(F.col("resampled"), time_bin(F.col("t_ms"), task.bin_ms))
    bin_keys = {"t_bin": t_bin, "alone": F.when(~F.col("resampled"), F.col("seq"))}
    binned = windows.subgroups(
        flagged.withColumns(bin_keys), *case_cols, *bin_keys
    ).agg(*bin_aggregates())
    if task.mean_bin_time:
        binned = binned.withColumn("t_ms", F.col("t_mean_ms"))
    return add_cadence(binned.select(*SAMPLE_COLUMNS, *case_cols), name="dt_ms")


def apply_per_series(
    samples: DataFrame, task: Task, transform: Calculation
) -> DataFrame:
    """Preprocess the recordings according to ``task`` and apply ``transform(series, windows)``.

    ``series`` contains the samples, ``dt_ms`` and ``resampled`` for cases with enough rows and a
    positive cadence. Both steps share one shuffle, except for skewed cases.
    """

    def prepare_and_transform(rows: DataFrame, windows: Windows) -> DataFrame:
        if task.min_rows:
            with_counts = windows.totals(rows, n_timed=F.count("*"))
            rows = with_counts.filter(F.col("n_timed") >= task.min_rows).drop("n_timed")
        series = downsample_dense_cases(rows, windows, task).filter(F.col("dt_ms") > 0)
        return transform(series.drop("dt_raw_ms"), windows)

    readings = get_timed_samples(samples)
    if task.mask_implausible:
        readings = mask_implausible(readings).select(*SAMPLE_COLUMNS)
    return apply_per_case(readings, prepare_and_transform)


def prepare_series(samples: DataFrame, task: Task = DEFAULT_TASK) -> DataFrame:
    """Return the preprocessed samples used for features and labels, with each case's cadence."""
    return apply_per_series(
        samples,
        task,
        lambda series, _: series.select(*SAMPLE_COLUMNS, "dt_ms", "resampled"),
    )


def _stable_mean(signal: str) -> Column:
    """Compute the mean, avoiding floating-point error when all values are equal."""
    return F.when(F.min(signal) == F.max(signal), F.min(signal)).otherwise(
        F.avg(signal)
    )
