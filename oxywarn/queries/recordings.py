"""Queries that profile and prepare the stored recordings in ``vital_samples``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oxywarn.config import ALL_FEATURES, LONG_FEATURES
from oxywarn.operators import (
    approximate,
    cleaning,
    coverage,
    episodes,
    folds,
    profiling,
    series,
)
from oxywarn.operators.features import (
    build_feature_table,
    build_model_rows,
    get_null_check_features,
)
from oxywarn.operators.skew import attach
from oxywarn.plans.ingest import ModelTableStore, SampleStore, revise_and_refresh
from oxywarn.runtime import run_concurrently, new_scratch_path
from oxywarn.sources.tables import read_table


def missing_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each case's columns by missing-value ratio."""
    return profiling.missing_ratios(_read_samples(spark, data_dir))


def plausibility_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timestamped samples with physically impossible readings set to null and flagged."""
    return cleaning.mask_implausible(
        cleaning.get_timed_samples(_read_samples(spark, data_dir))
    )


def case_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each case's sampling period and the resulting window sizes in rows."""
    return profiling.compute_cadences(_read_samples(spark, data_dir))


def approx_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each case's sampling period with at most 1% rank error."""
    return approximate.approximate_cadences(_read_samples(spark, data_dir))


def case_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which cases are long and regular enough for the studies, with exclusion reasons."""
    return profiling.check_eligibility(_read_samples(spark, data_dir))


def time_step_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each case's gaps, duplicate timestamps and out-of-order rows."""
    return profiling.profile_time_steps(_read_samples(spark, data_dir))


def signal_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin histograms of heart rate and SpO2 for each case."""
    return profiling.histograms(_read_samples(spark, data_dir))


def smoothed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both signals and their 60-row trailing means, with time in minutes."""
    return profiling.smoothed_trend(_read_samples(spark, data_dir))


def series_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last ten readings of each case."""
    return profiling.head_and_tail(_read_samples(spark, data_dir))


def desaturation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each desaturation episode with its duration and depth."""
    return episodes.find_desaturations(_read_samples(spark, data_dir))


def resample_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each case to one averaged reading per second."""
    return series.resample(_read_samples(spark, data_dir))


def adaptive_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample only high-frequency cases to per-second means; add each case's final cadence."""
    return series.prepare_series(_read_samples(spark, data_dir))


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten one-minute rolling statistics of heart rate and SpO2 for each sample."""
    return build_feature_table(_read_samples(spark, data_dir), LONG_FEATURES).drop(
        "hr", "spo2"
    )


def fast_drop_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the short-window SpO2 features for each sample."""
    feature_names = [
        "spo2_diff_5",
        "spo2_min_short",
        "spo2_min_partial",
        "spo2_slope_short",
    ]
    return build_feature_table(_read_samples(spark, data_dir), feature_names).drop(
        "hr", "spo2"
    )


def desaturation_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample with its minimum SpO2 over the next five minutes and the derived label."""
    return build_feature_table(
        _read_samples(spark, data_dir), ["future_min", "y"]
    ).drop("hr")


def label_definition_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event rate and usable case count for each label threshold and horizon."""
    return coverage.label_grid(_read_samples(spark, data_dir))


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and return the table of complete feature rows and their labels."""
    store = ModelTableStore(spark, new_scratch_path(spark, "model-table"))
    store.build(_read_samples(spark, data_dir))
    return store.read().drop("refreshed")


def sample_revision_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ``sample_revisions`` into the stored samples and return the result."""
    store = SampleStore(spark, new_scratch_path(spark, "samples"))
    store.load(_read_samples(spark, data_dir))
    store.revise(read_table(spark, data_dir, "sample_revisions"))
    return store.read().drop("revised_at")


def model_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the cases in ``sample_revisions`` and return the refreshed model table."""
    samples = _read_samples(spark, data_dir)
    folder = new_scratch_path(spark, "refresh")
    initial_loaders = (
        SampleStore(spark, folder).load,
        ModelTableStore(spark, folder).build,
    )
    run_concurrently(spark, lambda load: load(samples), initial_loaders)
    return revise_and_refresh(read_table(spark, data_dir, "sample_revisions"), folder)


def feature_set_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable rows and positive labels per feature set and case."""
    return coverage.feature_set_coverage(_read_samples(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven percentiles per feature and label with at most 0.5% rank error."""
    return approximate.feature_quantiles(
        build_model_rows(_read_samples(spark, data_dir))
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each case's usable sample count and positive label rate."""
    return coverage.class_balance(_read_samples(spark, data_dir))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each case's rows at every stage from loading to the chronological split."""
    return coverage.stage_counts(_read_samples(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the first 80% of each case's model rows to training and the rest to testing."""
    split_df = folds.chronological_split(
        _read_samples(spark, data_dir), features=get_null_check_features(ALL_FEATURES)
    )
    return split_df.select("case_id", "seq", "idx", "t_ms", "y", "split")


def fold_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, before training, which listed stored cases support leave-one-case-out evaluation."""
    listed_cases = read_table(spark, data_dir, "case_list").filter(
        F.col("origin") == "store"
    )
    samples = attach(
        _read_samples(spark, data_dir),
        listed_cases.select("case_id"),
        ["case_id"],
        "left_semi",
    )
    return folds.leave_one_out_status(coverage.model_row_counts(samples), listed_cases)


def fold_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training set sizes and balanced class weights for each held-out case."""
    return folds.leave_one_out_weights(
        coverage.model_row_counts(_read_samples(spark, data_dir))
    )


def fold_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each held-out case, compute feature means and standard deviations over the others."""
    return folds.leave_one_out_scaling(build_model_rows(_read_samples(spark, data_dir)))


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vital_samples")
