"""Streaming jobs that consume model scores."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from oxywarn.config import DEFAULT_THRESHOLD, VOTES, Vote
from oxywarn.operators.metrics import alert_metrics, meets_threshold
from oxywarn.operators.ordered import TIME_ORDER, apply_per_group
from oxywarn.operators.votes import transitions
from oxywarn.sources import filesystem
from oxywarn.sources.keyed_table import KeyedTable
from oxywarn.streaming.incremental import build_incremental_job
from oxywarn.streaming.job import StreamJob


def running_metrics(
    scores_df: DataFrame,
    keys: Sequence[str],
    folder: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> StreamJob:
    """Maintain running alert metrics per group in ``folder/metrics``.

    The state is four counters per group. Each batch upserts totals rather than increments, so
    replays are idempotent.
    """
    table = KeyedTable(scores_df.sparkSession, filesystem.join(folder, "metrics"), keys)
    metrics_df = alert_metrics(scores_df, keys, meets_threshold(threshold))
    return StreamJob(
        metrics_df,
        folder,
        lambda batch_df, _: table.replace(batch_df),
        table.read,
        output_mode="update",
    )


def alarms(
    scores_df: DataFrame,
    keys: Sequence[str],
    folder: str,
    threshold: float = DEFAULT_THRESHOLD,
    vote: Vote = VOTES[0],
) -> StreamJob:
    """Apply a voting rule to each series' alerts and record when its alarm is raised or cleared."""
    find_transitions = partial(transitions, alert=meets_threshold(threshold), vote=vote)
    return build_incremental_job(
        scores_df.select(*keys, *TIME_ORDER, "score"),
        folder,
        keys,
        lambda df: apply_per_group(df, keys, TIME_ORDER, find_transitions),
        [*keys, "seq", "t_ms", "transition"],
        before=vote.window,
        sparse=True,
    )
