"""Queries that run a streaming job over an entire input table and return the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oxywarn.models.alert_model import AlertModel
from oxywarn.queries.logged_scores import CASE_KEYS, SPLIT_KEYS
from oxywarn.runtime import new_scratch_path
from oxywarn.sources import filesystem
from oxywarn.sources.tables import read_table, stream_table
from oxywarn.streaming import exports, monitors, scores


def stream_case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each incoming case file added to the model table, or why it added nothing."""
    lines = stream_table(spark, data_dir, "trend_lines")
    return (
        exports.from_lines(lines, new_scratch_path(spark, "exports"))
        .drain()
        .drop("problem")
    )


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate monitor messages and route each to the samples or to quarantine."""
    return monitors.ingest(
        _read_feed(spark, data_dir), new_scratch_path(spark, "feed")
    ).drain()


def stream_resample_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the live feed to one averaged reading per case and second."""
    return monitors.resample(
        _read_feed(spark, data_dir), new_scratch_path(spark, "seconds")
    ).drain()


def stream_signal_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and implausible readings per live monitor and minute."""
    return monitors.signal_quality(
        _read_feed(spark, data_dir), new_scratch_path(spark, "quality")
    ).drain()


def stream_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's 13 features for each live sample."""
    cases = read_table(spark, data_dir, "case_list")
    folder = new_scratch_path(spark, "features")
    return monitors.features(_read_feed(spark, data_dir), cases, folder).drain()


def stream_delayed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the live samples whose five-minute outcome is known."""
    cases = read_table(spark, data_dir, "case_list")
    folder = new_scratch_path(spark, "labels")
    return monitors.labels(_read_feed(spark, data_dir), cases, folder).drain()


def stream_live_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the live feed and generate alerts using a model trained on the stored recordings."""
    cases = read_table(spark, data_dir, "case_list")
    folder = new_scratch_path(spark, "alerts")
    samples = read_table(spark, data_dir, "vital_samples")
    model = AlertModel.load_or_train(samples, filesystem.join(folder, "model"))
    if model is None:
        return spark.createDataFrame([], monitors.ALERT_SCHEMA)
    return monitors.alerts(_read_feed(spark, data_dir), cases, model, folder).drain()


def stream_vote_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out case's alarm raise and clear events under a five-of-seven vote."""
    test_scores = stream_table(spark, data_dir, "fold_scores").filter(
        F.col("split") == "test"
    )
    return scores.alarms(
        test_scores, CASE_KEYS, new_scratch_path(spark, "alarms")
    ).drain()


def stream_alert_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running alert metrics for each fold and split."""
    fold_scores = stream_table(spark, data_dir, "fold_scores")
    return scores.running_metrics(
        fold_scores, SPLIT_KEYS, new_scratch_path(spark, "metrics")
    ).drain()


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "monitor_feed")
