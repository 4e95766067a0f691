"""Alert debouncing by voting over a sliding window of recent samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oxywarn.config import Vote
from oxywarn.functions.numbers import to_flag
from oxywarn.operators.frames import Frames
from oxywarn.operators.ordered import Windows


def with_votes(
    rows: DataFrame, windows: Windows, alert: Column, votes: Sequence[Vote]
) -> DataFrame:
    """Add a 0/1 column named after each voting rule. The value is 0 until the window is full."""

    def add_vote_columns(rows: DataFrame, frames: Frames) -> DataFrame:
        return rows.withColumns(
            {vote.name: _vote_passes(frames, alert, vote) for vote in votes}
        )

    return windows.sliding(
        rows, add_vote_columns, before=max(vote.window for vote in votes)
    )


def transitions(
    rows: DataFrame, windows: Windows, alert: Column, vote: Vote
) -> DataFrame:
    """Return the samples at which the debounced alarm is ``raised`` or ``cleared``."""

    def detect_transitions(rows: DataFrame, frames: Frames) -> DataFrame:
        state = F.col("state")
        change = state - F.zeroifnull(frames.lag(state, 1))
        transition = F.when(change > 0, "raised").when(change < 0, "cleared")
        with_state = rows.withColumn("state", _vote_passes(frames, alert, vote))
        return with_state.withColumn("transition", transition).drop("state")

    return windows.sliding(rows, detect_transitions, before=vote.window).dropna(
        subset="transition"
    )


def _vote_passes(frames: Frames, alert: Column, vote: Vote) -> Column:
    return to_flag(frames.over_last(F.count_if(alert), vote.window) >= vote.needed)
