"""Streaming jobs for the live bedside monitor feed."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oxywarn.config import ALL_FEATURES, DEFAULT_TASK, SIGNALS, Task
from oxywarn.functions.numbers import finite_or_null, to_flag
from oxywarn.functions.reshape import alias_columns
from oxywarn.models.alert_model import AlertModel
from oxywarn.operators.cleaning import is_implausible, plausible_or_null
from oxywarn.operators.features import (
    is_complete,
    lookahead_rows,
    lookback_rows,
    with_features,
)
from oxywarn.operators.ordered import TIME_ORDER, apply_per_group
from oxywarn.operators.series import bin_aggregates
from oxywarn.operators.skew import attach
from oxywarn.runtime import run_concurrently
from oxywarn.sources import filesystem
from oxywarn.sources.saved_task import ensure_task_matches
from oxywarn.streaming.incremental import (
    SLOT_MS,
    SlotLog,
    build_incremental_job,
    with_slot,
)
from oxywarn.streaming.job import StreamJob

# Readings that take longer than this to reach the gateway are too stale for real-time alerting.
MAX_DELAY_MS = 120_000

ALERT_SCHEMA = (
    "case_id bigint, seq bigint, t_ms bigint, score double, threshold double, alert int"
)

# Changing a monitor's sampling period starts a new series.
_MONITOR_KEYS = ("case_id", "dt_ms")
_SAMPLE_COLUMNS = ("case_id", "seq", "t_ms")


def route_messages(feed: DataFrame) -> DataFrame:
    """Convert timestamps to milliseconds and add a ``route``: ``ok``, ``late`` or ``untimed``."""
    t_ms = F.unix_millis("measured_at")
    received_ms = F.unix_millis("received_at")
    delay_ms = received_ms - t_ms
    route = (
        F.when(t_ms.isNull(), "untimed")
        .when(delay_ms > MAX_DELAY_MS, "late")
        .otherwise("ok")
    )
    return feed.select(
        "case_id",
        "seq",
        t_ms.alias("t_ms"),
        received_ms.alias("received_ms"),
        delay_ms.alias("delay_ms"),
        *[finite_or_null(F.col(signal)).alias(signal) for signal in SIGNALS],
        route.alias("route"),
    )


def ingest(feed: DataFrame, folder: str) -> StreamJob:
    """Write each message exactly once: to ``samples`` if on time, otherwise to ``quarantine``."""
    spark = feed.sparkSession
    is_on_time = F.col("route") == "ok"
    samples = SlotLog(spark, filesystem.join(folder, "samples"), ["case_id"])
    quarantine = SlotLog(spark, filesystem.join(folder, "quarantine"), ["case_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        df_by_sink = {
            samples: batch_df.filter(is_on_time),
            quarantine: batch_df.filter(~is_on_time),
        }
        run_concurrently(
            spark, lambda sink: sink.add(df_by_sink[sink], batch_id), df_by_sink
        )

    def read_result() -> DataFrame:
        return samples.read().unionByName(quarantine.read()).drop("slot", "received_ms")

    return StreamJob(
        with_slot(route_messages(feed), "received_ms"),
        folder,
        process_batch,
        read_result,
    )


def resample(
    feed: DataFrame, folder: str, bin_ms: int = DEFAULT_TASK.bin_ms
) -> StreamJob:
    """Incrementally compute the average reading per case and time bin."""

    def aggregate_bins(rows: DataFrame) -> DataFrame:
        return rows.groupBy("case_id", "slot", t_bin).agg(*bin_aggregates())

    t_bin = _bin_start(bin_ms).alias("t_bin")
    columns = ["case_id", "t_bin", "t_ms", "n_rows", *SIGNALS]
    return build_incremental_job(
        _filter_on_time_samples(feed), folder, ["case_id"], aggregate_bins, columns
    )


def signal_quality(feed: DataFrame, folder: str) -> StreamJob:
    """Track null rates and implausible reading counts per monitor and minute."""
    metrics = {
        "n_rows": F.count("*"),
        **{f"missing_{name}": F.avg(to_flag(F.col(name).isNull())) for name in SIGNALS},
        "n_implausible": F.count_if(is_implausible("hr") | is_implausible("spo2")),
    }

    def compute_metrics(rows: DataFrame) -> DataFrame:
        minute = _bin_start(60_000).alias("minute_ms")
        return rows.groupBy("case_id", "slot", minute).agg(*alias_columns(metrics))

    columns = ["case_id", "minute_ms", *metrics]
    return build_incremental_job(
        _filter_on_time_samples(feed), folder, ["case_id"], compute_metrics, columns
    )


def features(
    feed: DataFrame, cases: DataFrame, folder: str, task: Task = DEFAULT_TASK
) -> StreamJob:
    """Incrementally compute per-sample features for ``cases`` with a positive ``period_ms``."""
    transform = partial(_with_features, task=task)
    lookback = lookback_rows(task)
    return _build_monitor_job(
        feed, cases, folder, task, transform, ALL_FEATURES, before=lookback
    )


def labels(
    feed: DataFrame, cases: DataFrame, folder: str, task: Task = DEFAULT_TASK
) -> StreamJob:
    """Label a sample 1 as soon as a desaturation follows, or 0 if its horizon ends without one."""

    def compute_final_labels(rows: DataFrame) -> DataFrame:
        labeled_df = _with_features(rows, task, ["y", "horizon_end_ms"])
        return labeled_df.filter(
            (F.col("y") == 1) | F.col("horizon_end_ms").isNotNull()
        )

    return _build_monitor_job(
        feed,
        cases,
        folder,
        task,
        compute_final_labels,
        ["y"],
        after=lookahead_rows(task),
    )


def alerts(
    feed: DataFrame, cases: DataFrame, model: AlertModel, folder: str
) -> StreamJob:
    """Score every live sample that has all features, and alert at the model's threshold."""
    task = model.task

    def score_samples(rows: DataFrame) -> DataFrame:
        return model.alerts(
            _with_features(rows, task).filter(is_complete(ALL_FEATURES))
        )

    columns = ["score", "threshold", "alert"]
    return _build_monitor_job(
        feed, cases, folder, task, score_samples, columns, before=lookback_rows(task)
    )


def _filter_on_time_samples(feed: DataFrame) -> DataFrame:
    return (
        route_messages(feed)
        .filter(F.col("route") == "ok")
        .select(*_SAMPLE_COLUMNS, *SIGNALS)
    )


def _build_monitor_job(
    feed: DataFrame,
    cases: DataFrame,
    folder: str,
    task: Task,
    transform: Callable[[DataFrame], DataFrame],
    columns: Sequence[str],
    **window_bounds: Column,
) -> StreamJob:
    """Build a job that incrementally computes ``columns`` for each monitor's on-time samples.

    Uses the monitor's configured sampling period, since the median observed interval would leak
    future data.
    """
    ensure_task_matches(feed.sparkSession, folder, task)
    periods_df = cases.filter(F.col("period_ms") > 0).selectExpr(
        "case_id", "period_ms AS dt_ms"
    )
    with_period = partial(attach, facts=periods_df, keys=["case_id"])
    return build_incremental_job(
        _filter_on_time_samples(feed),
        folder,
        _MONITOR_KEYS,
        transform,
        [*_SAMPLE_COLUMNS, *columns],
        prepare=with_period,
        **window_bounds,
    )


def _bin_start(bin_ms: int) -> Column:
    if SLOT_MS % bin_ms:
        raise ValueError(f"a bin of {bin_ms} ms does not divide a slot of {SLOT_MS} ms")
    return F.col("t_ms") - F.pmod("t_ms", F.lit(bin_ms))


def _with_features(
    rows: DataFrame, task: Task, names: Sequence[str] = ALL_FEATURES
) -> DataFrame:
    if task.mask_implausible:
        rows = rows.withColumns(
            {signal: plausible_or_null(signal) for signal in SIGNALS}
        )
    return apply_per_group(
        rows, _MONITOR_KEYS, TIME_ORDER, partial(with_features, task=task, names=names)
    )
