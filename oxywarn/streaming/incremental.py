"""Incrementally maintain exact time series results despite late, duplicate or out-of-order rows.

A watermark would drop rows that arrive too late, and without one state grows unbounded. Instead,
history is stored in a table and divided into *slots*: time buckets of a few minutes per series.
Each micro-batch recomputes only the slots that its rows can affect, using the same operators as
the batch jobs, and replaces them in the output table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oxywarn.operators.skew import attach
from oxywarn.runtime import materialize
from oxywarn.sources import filesystem
from oxywarn.sources.keyed_table import KeyedTable
from oxywarn.streaming.job import StreamJob, batch_tag

SLOT_MS = 300_000

# Initial lookback per batch, in slots. Older slots are used only for series with too few rows.
NEAR_SLOTS = 12


def with_slot(df: DataFrame, time_ms_col: str = "t_ms") -> DataFrame:
    """Add a ``slot`` column containing each row's time bucket."""
    return df.withColumn("slot", F.floor(F.col(time_ms_col) / SLOT_MS))


class SlotLog:
    """The history of a stream, deduplicated on the series ``keys`` and ``seq``."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        self.keys = list(keys)
        self.slot_keys = [*keys, "slot"]
        self.table = KeyedTable(spark, path, [*self.slot_keys, "batch"])

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append unseen rows. Duplicates share a slot, so only the batch's slots are checked."""
        if self.table.has(batch_tag(batch_id)):
            return
        new_df = df.distinct()
        if self.table.exists():
            new_df = materialize(new_df, "batch")
            existing_df = self.table.read(new_df.select(self.slot_keys).distinct())
            new_df = new_df.join(existing_df, [*self.keys, "seq"], "left_anti").select(
                df.columns
            )
        batch_df = new_df.withColumn("batch", F.lit(batch_id).cast("long"))
        self.table.replace(
            batch_df.sortWithinPartitions(self.slot_keys), tag=batch_tag(batch_id)
        )

    def read(self, slots: DataFrame | None = None) -> DataFrame:
        """Read the rows in ``slots``, or all rows by default."""
        return self.table.read(slots).drop("batch")

    def affected_slots(
        self, batch_id: int, before: Column | int, after: Column | int
    ) -> DataFrame:
        """Find the slots needed to update the results for a batch, using only index row counts.

        Given a window of ``before`` preceding and ``after`` following rows, a slot is ``stale`` if
        its window overlaps a slot changed by the batch. A slot is needed if it overlaps the window
        of a stale slot.
        """
        changed_slots = self.table.changed_by(batch_tag(batch_id))
        if all(isinstance(bound, int) and bound == 0 for bound in (before, after)):
            return changed_slots.select(*self.slot_keys, F.lit(True).alias("stale"))

        index = self._index_within_reach(
            changed_slots, batch_id, F.lit(before) + F.lit(after)
        )
        slot_counts = index.groupBy(self.slot_keys).agg(
            F.sum("n_rows").alias("n_rows"),
            (F.max("batch") == batch_id).alias("touched"),
        )
        asc_window = Window.partitionBy(self.keys).orderBy("slot")
        desc_window = Window.partitionBy(self.keys).orderBy(F.desc("slot"))
        start = F.col("end") - F.col("n_rows")
        end = F.col("end")

        def overlaps_flagged_slot(
            flag_col: str, lookback: Column | int, lookahead: Column | int
        ) -> Column:
            rows_since = start - F.max(F.when(F.col(flag_col), end)).over(asc_window)
            rows_until = F.min(F.when(F.col(flag_col), start)).over(desc_window) - end
            return F.coalesce(
                (rows_since < lookback) | (rows_until < lookahead), F.lit(False)
            )

        return (
            slot_counts.withColumn("end", F.sum("n_rows").over(asc_window))
            .withColumn("stale", overlaps_flagged_slot("touched", before, after))
            .withColumn("needed", overlaps_flagged_slot("stale", after, before))
            .filter("needed")
            .select(*self.slot_keys, "stale")
        )

    def _index_within_reach(
        self, changed_slots: DataFrame, batch_id: int, lookback: Column
    ) -> DataFrame:
        """Return index entries of the changed series, covering ``lookback`` pre-batch rows."""
        is_recent = (
            F.col("slot")
            >= (changed_slots.agg(F.min("slot")).first()[0] or 0) - NEAR_SLOTS
        )
        recent_entries = materialize(
            self.table.index(changed_slots.select(self.keys)).filter(is_recent), "index"
        )
        batch_slot = F.when(F.col("batch") == batch_id, F.col("slot"))
        precedes_batch = F.col("slot") < F.min(batch_slot).over(
            Window.partitionBy(self.keys)
        )
        preceding_counts = recent_entries.withColumn(
            "n_rows", F.when(precedes_batch, F.col("n_rows")).otherwise(0)
        )
        slot_counts = preceding_counts.groupBy(self.slot_keys).agg(
            F.sum("n_rows").alias("n_rows")
        )
        # Slots are recomputed in full, so a partly affected slot needs lookback from its first row.
        available_lookback = (F.sum("n_rows") - F.max("n_rows")).alias("spare")
        series_needing_history = (
            slot_counts.groupBy(self.keys)
            .agg(available_lookback)
            .filter(F.col("spare") < lookback)
            .select(self.keys)
        )
        return recent_entries.unionByName(
            self.table.index(series_needing_history).filter(~is_recent)
        )


def build_incremental_job(
    stream: DataFrame,
    folder: str,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    output_columns: Sequence[str],
    before: Column | int = 0,
    after: Column | int = 0,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    sparse: bool = False,
) -> StreamJob:
    """Build a job that keeps ``folder/output`` equal to ``transform`` applied to all rows so far.

    Args:
        stream: Input rows with ``seq`` and ``t_ms``. Exact duplicates are dropped.
        keys: Columns that identify a series.
        transform: A batch transformation that preserves ``keys`` and ``slot``.
        output_columns: Columns to include in the result.
        before: Preceding rows used by ``transform``, as a count or an expression over ``keys``.
        after: Following rows used by ``transform``.
        prepare: Preprocessing applied to each micro-batch before it is stored.
        sparse: Set when few rows produce a result. Results are then replaced per row instead of
            per slot, and unchanged rows are not rewritten.
    """
    spark = stream.sparkSession
    history = SlotLog(spark, filesystem.join(folder, "history"), keys)
    output_keys = [*history.slot_keys, "seq"] if sparse else history.slot_keys
    output = KeyedTable(spark, filesystem.join(folder, "output"), output_keys)
    stored_columns = list(dict.fromkeys([*output_columns, *history.slot_keys]))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = batch_tag(batch_id)
        history.add(prepare(batch_df), batch_id)
        if not output.exists():
            output.replace(transform(history.read()).select(stored_columns), tag=tag)
        elif not output.has(tag):
            required_slots = materialize(
                history.affected_slots(batch_id, before, after), "slots"
            )
            stale_keys = required_slots.filter("stale").drop("stale")
            input_df = materialize(
                history.read(required_slots.drop("stale")), "context"
            )
            recomputed_df = attach(
                transform(input_df), stale_keys, history.slot_keys, "left_semi"
            ).select(stored_columns)
            if sparse:
                recomputed_df, stale_keys = _compute_upserts_and_deletes(
                    output, materialize(recomputed_df, "results"), stale_keys
                )
            output.replace(recomputed_df, scope=stale_keys, tag=tag)

    return StreamJob(
        with_slot(stream),
        folder,
        process_batch,
        lambda: output.read().select(*output_columns),
    )


def _compute_upserts_and_deletes(
    output: KeyedTable, recomputed_df: DataFrame, slots: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Diff against ``output`` within ``slots``, returning the rows to upsert and keys to delete."""
    current_df = output.read(slots)
    return recomputed_df.subtract(current_df), current_df.subtract(
        recomputed_df
    ).select(output.keys)
