"""Group samples into desaturation and alarm episodes, and compute alert lead times."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oxywarn.config import DEFAULT_TASK, Task
from oxywarn.functions.numbers import to_flag, stable_mean
from oxywarn.functions.reshape import alias_columns, stack_records
from oxywarn.operators.cleaning import get_timed_samples
from oxywarn.operators.ordered import TIME_ORDER, Windows, apply_per_case

# Exclusive upper bounds on the duration (first to last reading) of short and medium desaturations.
SHORT_DROP_MS = 15_000
MEDIUM_DROP_MS = 60_000


def runs(
    rows: DataFrame, windows: Windows, is_active: Column, **aggregations: Column
) -> DataFrame:
    """Return one row per maximal run of consecutive active rows, numbered from 1 per group."""
    active_rows = windows.previous(rows, was_active=to_flag(is_active)).filter(
        is_active
    )
    numbered = windows.running(
        active_rows, episode=(F.sum, 1 - F.zeroifnull("was_active"))
    )
    return numbered.groupBy(*windows.keys, "episode").agg(
        F.min("t_ms").alias("start_ms"),
        F.max("t_ms").alias("end_ms"),
        F.count("*").alias("n_rows"),
        *alias_columns(aggregations),
    )


def find_desaturations(samples: DataFrame, task: Task = DEFAULT_TASK) -> DataFrame:
    """Find each desaturation's length and minimum SpO2. A null ends one; a time gap does not."""
    is_low = F.col("spo2") < task.event_threshold
    return apply_per_case(
        get_timed_samples(samples),
        lambda rows, windows: runs(rows, windows, is_low, min_spo2=F.min("spo2")),
    )


def alarms(rows: DataFrame, windows: Windows, alert: Column) -> DataFrame:
    """Return each run of alerts with its peak score; it is a ``false_alarm`` if all labels are 0."""
    return runs(
        rows, windows, alert, peak_score=F.max("score"), false_alarm=F.max("y") == 0
    )


def count_alarm_onsets(
    rows: DataFrame, windows: Windows, variants: Mapping[str, str]
) -> DataFrame:
    """Count total and false alarm onsets (0-to-1 transitions) per group and ``variant``."""
    lagged = windows.previous(
        rows, **{f"was_{name}": F.col(name) for name in variants.values()}
    )
    counts, records = {}, []
    for variant, name in variants.items():
        is_onset = F.col(name) > F.zeroifnull(f"was_{name}")
        counts[f"{name}_all"] = F.count_if(is_onset)
        counts[f"{name}_false"] = F.count_if(is_onset & (F.col("y") == 0))
        totals = {
            "n_alarms": F.col(f"{name}_all"),
            "n_false_starts": F.col(f"{name}_false"),
        }
        records.append({"variant": variant, **totals})
    group_counts = lagged.groupBy(*windows.keys).agg(*alias_columns(counts))
    return group_counts.select(*windows.keys, stack_records(records))


def lead_times(
    rows: DataFrame, windows: Windows, alert: Column, task: Task
) -> DataFrame:
    """Compute the warning count and longest lead time within the horizon before each desaturation.

    A warning is an ``alert`` while SpO2 is still normal. Joining onsets to warnings would be
    quadratic. Instead, each onset emits a boundary marker at both ends of its horizon, and one
    reverse scan gives every marker the number of subsequent warnings and the time of the next one.
    """
    t_ms, weight = F.col("t_ms"), F.col("weight")
    is_low = F.col("spo2") < task.event_threshold
    # A warning emits one event of weight 0. An onset emits a start (+1) and an end (-1) marker.
    weights = F.when(is_low & ~F.col("was_low"), F.lit([1, -1])).when(
        alert & ~is_low, F.lit([0])
    )
    exploded = windows.previous(rows, was_low=is_low).withColumn(
        "weight", F.explode(weights)
    )
    # Boundary markers have a null seq, so they sort before warnings with the same timestamp.
    events = exploded.select(
        *windows.keys,
        weight,
        F.col("seq").alias("onset_seq"),
        t_ms.alias("onset_ms"),
        F.when(weight == 1, t_ms - task.horizon_sec * 1000)
        .otherwise(t_ms)
        .alias("t_ms"),
        F.when(weight == 0, F.col("seq")).alias("seq"),
    )
    boundaries = windows.running(
        events,
        reverse=True,
        n_following=(F.sum, to_flag(weight == 0)),
        next_ms=(F.min, F.when(weight == 0, t_ms)),
    ).filter(weight != 0)
    n_warnings = F.sum(weight * F.col("n_following"))
    return boundaries.groupBy(
        *windows.keys, F.col("onset_seq").alias("seq"), "onset_ms"
    ).agg(
        n_warnings.alias("n_warnings"),
        F.when(n_warnings > 0, F.col("onset_ms") - F.min("next_ms")).alias("lead_ms"),
    )


def warned_drops(
    rows: DataFrame, windows: Windows, alert: Column, task: Task
) -> DataFrame:
    """Return ``lead_times`` joined with the ``duration_ms`` of each desaturation."""
    rows = windows.settled(rows)
    is_low = F.col("spo2") < task.event_threshold
    desaturations = runs(
        rows, windows, is_low, seq=F.min_by("seq", F.struct(*TIME_ORDER))
    )
    join_keys = [*windows.keys, "seq"]
    durations = desaturations.select(
        *join_keys, (F.col("end_ms") - F.col("start_ms")).alias("duration_ms")
    )
    return lead_times(rows, windows, alert, task).join(durations, join_keys)


def summarize_warnings_by_duration(
    desaturations: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate ``warned_drops`` to warning rate and mean lead time per group and duration bucket."""
    duration = F.col("duration_ms")
    duration_bucket = F.when(duration < SHORT_DROP_MS, "short").when(
        duration < MEDIUM_DROP_MS, "medium"
    )
    return desaturations.groupBy(
        *keys, duration_bucket.otherwise("long").alias("drop_length")
    ).agg(
        F.count("*").alias("n_drops"),
        F.count("lead_ms").alias("n_warned"),
        (F.count("lead_ms") / F.count("*")).alias("warned_share"),
        stable_mean("lead_ms").alias("mean_lead_ms"),
    )
