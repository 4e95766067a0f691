"""Data profiling for recordings: completeness, sampling intervals, distributions and trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oxywarn.config import DEFAULT_TASK, SIGNALS, STUDY_TASK, Task
from oxywarn.functions.reshape import stack_records
from oxywarn.functions.time import (
    horizon_rows,
    ms_to_minutes,
    short_window_rows,
    window_rows,
)
from oxywarn.operators.cleaning import (
    MEASURES,
    SAMPLE_COLUMNS,
    get_sample_times,
    is_implausible,
    mask_implausible,
    normalize_samples,
    plausible_or_null,
    get_timed_samples,
)
from oxywarn.operators.frames import Frames
from oxywarn.operators.ordered import TIME_ORDER, Windows, apply_per_case
from oxywarn.operators.series import downsample_dense_cases, with_cadence, with_steps
from oxywarn.operators.skew import attach
from oxywarn.runtime import materialize

# A time step longer than this many sampling periods counts as a gap.
GAP_PERIODS = 2


def row_counts(samples: DataFrame) -> DataFrame:
    """Return total and timestamped row counts and each signal's missing ratio per case."""
    return (
        normalize_samples(samples)
        .groupBy("case_id")
        .agg(
            F.count("*").alias("n_loaded"),
            F.count("t_ms").alias("n_timed"),
            *[_missing_ratio(signal).alias(f"missing_{signal}") for signal in SIGNALS],
        )
    )


def missing_ratios(samples: DataFrame) -> DataFrame:
    """Compute missing ratios per case and column, ranked by descending missing count."""
    counts = (
        normalize_samples(samples)
        .groupBy("case_id")
        .agg(
            F.count("*").alias("n_rows"),
            *[_n_missing(name).alias(name) for name in MEASURES],
        )
        .unpivot(["case_id", "n_rows"], list(MEASURES), "column_name", "n_missing")
    )
    rank_window = Window.partitionBy("case_id").orderBy(
        F.desc("n_missing"), "column_name"
    )
    return counts.select(
        "case_id",
        "column_name",
        "n_rows",
        "n_missing",
        (F.col("n_missing") / F.col("n_rows")).alias("missing_ratio"),
        F.row_number().over(rank_window).alias("missing_rank"),
    )


def signal_profile(samples: DataFrame) -> DataFrame:
    """Profile missing values, implausible values and the valid value range per case and signal."""
    has_time = F.col("t_ms").isNotNull()

    def build_profile(signal: str) -> Column:
        valid_value = F.when(has_time, plausible_or_null(signal))
        return F.struct(
            F.lit(signal).alias("signal"),
            F.count("*").alias("n_loaded"),
            _missing_ratio(signal).alias("missing_ratio"),
            F.count("t_ms").alias("n_timed"),
            F.count_if(has_time & is_implausible(signal)).alias("n_implausible"),
            F.count(valid_value).alias("n_valid"),
            F.min(valid_value).alias("min_value"),
            F.max(valid_value).alias("max_value"),
        )

    profiles = F.array(*map(build_profile, SIGNALS)).alias("profiles")
    cases = normalize_samples(samples).groupBy("case_id").agg(profiles)
    return cases.select("case_id", F.inline("profiles"))


def compute_cadences(samples: DataFrame, task: Task = DEFAULT_TASK) -> DataFrame:
    """Compute each case's raw sampling period and the corresponding window lengths in rows.

    ``dt_ms`` is the median positive time step; ``dt_all_ms`` also includes zero-length steps.
    """

    def measure_cadence(df: DataFrame, windows: Windows) -> DataFrame:
        df = with_cadence(df, windows, "dt_ms")
        df = with_cadence(df, windows, "dt_all_ms", count_zero_steps=True)
        return df.groupBy("case_id").agg(*_constant_aggregates("dt_ms", "dt_all_ms"))

    window_length = window_rows(F.col("dt_ms"), task.window_sec)
    cases = row_counts(samples).join(
        apply_per_case(get_sample_times(samples), measure_cadence), "case_id", "left"
    )
    return cases.select(
        "case_id",
        "n_timed",
        "dt_ms",
        "dt_all_ms",
        window_length.alias("w"),
        short_window_rows(window_length).alias("short_w"),
        horizon_rows(F.col("dt_ms"), task.horizon_sec).alias("h"),
    )


def check_eligibility(samples: DataFrame, task: Task = STUDY_TASK) -> DataFrame:
    """Check each case's length and cadence for ``task``, reporting the first failure or ``ok``."""

    def measure_cadence(df: DataFrame, windows: Windows) -> DataFrame:
        series = downsample_dense_cases(df, windows, task)
        return series.groupBy("case_id").agg(
            *_constant_aggregates("dt_raw_ms", "dt_ms")
        )

    status = (
        F.when(F.col("n_timed") < task.min_rows, "too_few_rows")
        .when(F.zeroifnull("dt_raw_ms") == 0, "no_cadence")
        .when(F.col("dt_ms").isNull(), "no_cadence_after_resample")
        .otherwise("ok")
    )
    cases = row_counts(samples).join(
        apply_per_case(get_timed_samples(samples), measure_cadence), "case_id", "left"
    )
    return cases.select(
        "case_id", "n_timed", "dt_raw_ms", "dt_ms", status.alias("verdict")
    )


def profile_time_steps(samples: DataFrame) -> DataFrame:
    """Count duplicate timestamps, gaps and out-of-order rows per case.

    All of these distort row-based windows.
    """

    def compute_step_stats(df: DataFrame, windows: Windows) -> DataFrame:
        step = F.col("step_ms")
        gap = F.when(step > GAP_PERIODS * F.col("dt_ms"), step)
        steps = with_steps(with_cadence(df, windows, "dt_ms"), windows)
        steps, seq_windows = windows.reordered(steps, "seq")
        with_max_time = seq_windows.running(steps, newest_ms=(F.max, F.col("t_ms")))
        return with_max_time.groupBy("case_id").agg(
            F.count(step).alias("n_steps"),
            F.count_if(step == 0).alias("n_zero"),
            *_constant_aggregates("dt_ms"),
            F.count(gap).alias("n_gaps"),
            F.zeroifnull(F.sum(gap)).alias("gap_ms"),
            F.max(step).alias("max_step_ms"),
            F.count_if(F.col("t_ms") < F.col("newest_ms")).alias("n_late"),
        )

    return apply_per_case(get_sample_times(samples), compute_step_stats)


def histograms(samples: DataFrame, bins: int = 30) -> DataFrame:
    """Count plausible values per case and signal in equal-width bins from minimum to maximum.

    The last bin includes its upper edge, empty bins are retained, and a constant signal is given
    a range of one unit.
    """
    keys = ["case_id", "signal"]
    readings = stack_records(
        {"signal": name, "value": plausible_or_null(name)} for name in SIGNALS
    )
    values = (
        get_timed_samples(samples).select("case_id", readings).dropna(subset="value")
    )
    margin = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    bounds = values.groupBy(*keys).agg(
        (F.min("value") - margin).alias("lo"), (F.max("value") + margin).alias("hi")
    )
    lo = F.col("lo")
    value_range = F.col("hi") - F.col("lo")
    bin_index = F.col("bin")
    assigned_bin = F.least(
        F.floor((F.col("value") - lo) * bins / value_range), F.lit(bins - 1)
    )
    bin_counts = (
        attach(values, materialize(bounds, "spans"), keys)
        .groupBy(*keys, "lo", "hi", assigned_bin.cast("int").alias("bin"))
        .count()
        .groupBy(*keys, "lo", "hi")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts")
        )
    )
    return bin_counts.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        *keys,
        bin_index,
        (lo + bin_index * value_range / bins).alias("bin_lo"),
        (lo + (bin_index + 1) * value_range / bins).alias("bin_hi"),
        F.zeroifnull(F.try_element_at("counts", bin_index)).alias("n_values"),
    )


def smoothed_trend(samples: DataFrame, length: int = 60) -> DataFrame:
    """Return masked signals with time in minutes and rolling means over up to ``length`` rows."""

    def add_rolling_means(df: DataFrame, frames: Frames) -> DataFrame:
        means = {
            f"{name}_roll": frames.over_at_most(F.avg(name), length) for name in SIGNALS
        }
        return df.withColumns(means)

    masked_df = mask_implausible(get_timed_samples(samples)).select(*SAMPLE_COLUMNS)
    smoothed_df = apply_per_case(
        masked_df,
        lambda df, windows: windows.sliding(df, add_rolling_means, before=length),
    )
    t_min = ms_to_minutes(F.col("t_ms")).alias("t_min")
    return smoothed_df.select("case_id", "seq", t_min, *SIGNALS, "hr_roll", "spo2_roll")


def head_and_tail(samples: DataFrame, length: int = 10) -> DataFrame:
    """Return the first and last ``length`` readings of each case.

    Spark applies the rank limit before the shuffle, so no task receives all of a long case.
    """

    def take_top_n(side: str, order: list[Column]) -> DataFrame:
        pos = (
            F.row_number()
            .over(Window.partitionBy("case_id").orderBy(*order))
            .alias("pos")
        )
        ranked_df = get_timed_samples(samples).select(
            "case_id", F.lit(side).alias("side"), pos, "seq", *MEASURES
        )
        return ranked_df.filter(F.col("pos") <= length)

    head = take_top_n("head", [F.asc(name) for name in TIME_ORDER])
    return head.unionByName(take_top_n("tail", [F.desc(name) for name in TIME_ORDER]))


def _n_missing(column: str) -> Column:
    return F.count_if(F.col(column).isNull())


def _missing_ratio(column: str) -> Column:
    return _n_missing(column) / F.count("*")


def _constant_aggregates(*names: str) -> list[Column]:
    """Build ``first`` aggregates for columns that are constant within a case."""
    return [F.first(name).alias(name) for name in names]
