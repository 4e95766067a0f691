"""Skew-aware window calculations over ordered groups of any size.

A window function processes each group in a single task. This works for most recordings and folds
and lets chained windows share one shuffle, but does not scale to skewed keys, such as one patient
with a third of all rows. ``apply_per_group`` therefore uses two strategies and unions the results:

* light groups use ``Windows``, whose methods are plain window functions;
* heavy groups use ``PiecewiseWindows``, which indexes rows with one distributed sort and applies
  the same windows to consecutive chunks. Each chunk either overlaps its neighbors or is adjusted
  by the aggregates of the preceding chunks.

Operators are written once against the ``Windows`` interface and give the same result either way.
Both strategies scale the partition count with the row count to bound memory per task.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from oxywarn.functions.numbers import to_flag, integer_divide
from oxywarn.functions.reshape import alias_columns
from oxywarn.operators.frames import Frames
from oxywarn.operators.skew import HeavyGroups, find_heavy_groups
from oxywarn.runtime import (
    repartition_if_needed,
    materialize,
    get_setting,
    estimate_num_partitions,
)

TIME_ORDER = ("t_ms", "seq")

# Chunk size increases to keep the chunk count within this limit, which bounds per-chunk metadata.
MAX_CHUNKS = 20_000

# Row index column for heavy groups, preserved across chained calculations.
_POSITION = "_position"

# ``monotonically_increasing_id`` starts the IDs of partition N at N times this value.
_IDS_PER_PARTITION = 2**33

# Functions that merge the running aggregate of preceding chunks with that of the current chunk.
_COMBINE = {
    F.sum: lambda acc, current: F.coalesce(acc + current, acc, current),
    F.min: F.least,
    F.max: F.greatest,
}

Accumulation = tuple[Callable[[Column], Column], Column]
Calculation = Callable[[DataFrame, "Windows"], DataFrame]
FrameCalculation = Callable[[DataFrame, Frames], DataFrame]


class Windows:
    """Window calculations for ordered groups that each fit in a single task.

    Each calculation adds columns to its input. ``order`` must be unique within a group. After
    filtering, call ``settled`` before any method that depends on row adjacency: ``previous``,
    ``numbered`` or ``sliding``.
    """

    def __init__(
        self, keys: Sequence[str], order: Sequence[str], n_tasks: int | None = None
    ) -> None:
        self.keys = list(keys)
        self.order = list(order)
        self.n_tasks = n_tasks

    def settled(self, df: DataFrame) -> DataFrame:
        """Prepare an intermediate result for further calculations, repartitioning if needed."""
        # Spark loses partitioning information when rows pass through Python.
        return repartition_if_needed(df, self.n_tasks, *self.keys)

    def reordered(self, df: DataFrame, *order: str) -> tuple[DataFrame, "Windows"]:
        """Pair a derived DataFrame that has a different order or fewer rows with new windows."""
        return df, Windows(self.keys, order, self.n_tasks)

    def subgroups(self, df: DataFrame, *columns: str) -> GroupedData:
        """Group by the group keys and additional ``columns``."""
        return df.groupBy(*self.keys, *columns)

    def may_hold(self, df: DataFrame, condition: Column) -> bool:
        """Return False only if no row matches ``condition``.

        The data is only checked where doing so can avoid shuffles.
        """
        return True

    def sliding(
        self,
        df: DataFrame,
        transform: FrameCalculation,
        before: Column | int = 0,
        after: Column | int = 0,
    ) -> DataFrame:
        """Apply ``transform(df, frames)``, which adds sliding window columns.

        It may read at most ``before`` preceding rows and ``after`` following rows.
        """
        return transform(df, Frames(self.keys, self.order, self.n_tasks))

    def previous(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add each value lagged by one row, null for the first row of a group."""

        def add_lags(df: DataFrame, frames: Frames) -> DataFrame:
            return df.withColumns(
                {name: frames.lag(value, 1) for name, value in values.items()}
            )

        return self.sliding(df, add_lags, before=1)

    def running(
        self,
        df: DataFrame,
        *,
        reverse: bool = False,
        strict: bool = False,
        **specs: Accumulation,
    ) -> DataFrame:
        """Add running aggregates, each given as ``name=(F.sum | F.min | F.max, value)``.

        ``reverse`` accumulates from the group's last row; ``strict`` excludes the current row.
        """
        window = _cumulative_window(self.keys, self.order, reverse, strict)
        return df.withColumns(
            {name: agg(x).over(window) for name, (agg, x) in specs.items()}
        )

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add ``idx``, the zero-based row index within each group."""
        return self.running(df, idx=(F.sum, F.lit(1))).withColumn(
            "idx", F.col("idx") - 1
        )

    def totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to every row."""
        window = Window.partitionBy(*self.keys)
        return df.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )

    def median(
        self, df: DataFrame, name: str, value: Column, derive: Calculation
    ) -> DataFrame:
        """Add the exact median of ``value`` per group, ignoring nulls.

        ``derive`` adds the temporary columns that ``value`` depends on; they are dropped afterward.
        """
        with_median = self.totals(derive(df, self), **{name: F.median(value)})
        return with_median.select(*df.columns, name)


class PiecewiseWindows(Windows):
    """Chunked implementation of ``Windows`` for heavy (skewed) groups of any size."""

    def __init__(
        self, keys: Sequence[str], order: Sequence[str], heavy: HeavyGroups
    ) -> None:
        super().__init__(
            keys,
            order,
            estimate_num_partitions(heavy.members.sparkSession, heavy.n_rows),
        )
        self._heavy = heavy
        self._n_rows = heavy.n_rows

    def settled(self, df: DataFrame) -> DataFrame:
        """Range-partition, sort and materialize the rows, then assign a contiguous row index."""
        spark = df.sparkSession
        sort_cols = [*self.keys, *self.order]
        n_required = math.ceil(self._n_rows / get_setting(spark, "heavyGroupRows"))
        n_partitions = min(
            max(n_required, spark.sparkContext.defaultParallelism), MAX_CHUNKS
        )
        sorted_df = df.repartitionByRange(
            n_partitions, *sort_cols
        ).sortWithinPartitions(*sort_cols)
        materialized_df = materialize(
            sorted_df.withColumn(_POSITION, F.monotonically_increasing_id()), "heavy"
        )

        partition_id = integer_divide(F.col(_POSITION), _IDS_PER_PARTITION).cast("int")
        partition_sizes = dict(materialized_df.groupBy(partition_id).count().collect())
        offsets = F.lit(
            np.cumsum([0, *(partition_sizes.get(i, 0) for i in range(n_partitions))])
        )
        position = F.get(offsets, partition_id) + F.col(_POSITION) % _IDS_PER_PARTITION
        return materialized_df.withColumn(_POSITION, position)

    def reordered(self, df: DataFrame, *order: str) -> tuple[DataFrame, Windows]:
        materialized_df = materialize(df.drop(_POSITION), "derived")
        if find_heavy_groups(materialized_df, self.keys) is None:
            return _partition_light_groups(
                materialized_df,
                self.keys,
                order,
                materialized_df.count() if self.n_tasks else 0,
            )
        resized_groups = replace(self._heavy, n_rows=materialized_df.count())
        return materialized_df, PiecewiseWindows(self.keys, order, resized_groups)

    def subgroups(self, df: DataFrame, *columns: str) -> GroupedData:
        return super().subgroups(
            repartition_if_needed(df, self.n_tasks, *self.keys, *columns), *columns
        )

    def may_hold(self, df: DataFrame, condition: Column) -> bool:
        return not df.filter(condition).isEmpty()

    def sliding(
        self,
        df: DataFrame,
        transform: FrameCalculation,
        before: Column | int = 0,
        after: Column | int = 0,
    ) -> DataFrame:
        """Apply ``transform`` per chunk, replicating rows to adjacent chunks that need them."""
        chunk_size = F.greatest(
            *map(F.lit, (get_setting(df.sparkSession, "pieceRows"), before, after))
        )
        chunk_id = integer_divide(F.col(_POSITION), chunk_size)
        offset = F.col(_POSITION) % chunk_size
        target_chunks = F.sequence(
            chunk_id - to_flag(offset < after),
            chunk_id + to_flag(chunk_size - offset <= before),
        )
        replicated_df = self._positioned(df).withColumn(
            "_piece", F.explode(target_chunks)
        )
        frames = Frames([*self.keys, "_piece"], [_POSITION], self.n_tasks)
        result = transform(
            repartition_if_needed(replicated_df, self.n_tasks, *frames.partition),
            frames,
        )
        return result.filter(F.col("_piece") == chunk_id).drop("_piece")

    def running(
        self,
        df: DataFrame,
        *,
        reverse: bool = False,
        strict: bool = False,
        **specs: Accumulation,
    ) -> DataFrame:
        chunk_size = max(
            get_setting(df.sparkSession, "pieceRows"),
            math.ceil(self._n_rows / MAX_CHUNKS),
        )
        chunked_df = self._positioned(df).withColumn(
            "_piece", integer_divide(F.col(_POSITION), chunk_size)
        )
        chunk_keys = [*self.keys, "_piece"]
        aggregates = {name: agg(x) for name, (agg, x) in specs.items()}

        carry_window = _cumulative_window(self.keys, ["_piece"], reverse, strict=True)
        carry = F.struct(
            *[
                agg(name).over(carry_window).alias(name)
                for name, (agg, _) in specs.items()
            ]
        )
        chunk_totals = chunked_df.groupBy(*chunk_keys).agg(*alias_columns(aggregates))
        carry_df = chunk_totals.select(*chunk_keys, carry.alias("_carry"))

        chunk_window = _cumulative_window(chunk_keys, [_POSITION], reverse, strict)
        combined = {
            name: _COMBINE[agg](
                F.col("_carry")[name], aggregates[name].over(chunk_window)
            )
            for name, (agg, _) in specs.items()
        }
        with_carry = repartition_if_needed(
            self._with_facts(chunked_df, carry_df, "_piece"), self.n_tasks, *chunk_keys
        )
        return with_carry.withColumns(combined).drop("_piece", "_carry")

    def numbered(self, df: DataFrame) -> DataFrame:
        with_group_start = self.totals(df, idx=F.min(_POSITION))
        return with_group_start.withColumn("idx", F.col(_POSITION) - F.col("idx"))

    def totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        df = self._positioned(df)
        return self._with_facts(
            df, df.groupBy(*self.keys).agg(*alias_columns(aggregates))
        )

    def median(
        self, df: DataFrame, name: str, value: Column, derive: Calculation
    ) -> DataFrame:
        df = self._positioned(df)
        non_null_df = (
            derive(df, self)
            .select(*self.keys, value.alias("value"))
            .dropna(subset="value")
        )
        value_counts, value_windows = self.reordered(
            non_null_df.groupBy(*self.keys, "value").count(), "value"
        )
        with_total = value_windows.totals(value_counts, n=F.sum("count"))
        ranked_df = value_windows.running(with_total, rank=(F.sum, F.col("count")))
        lower = F.min(F.when(2 * F.col("rank") >= F.col("n"), F.col("value")))
        upper = F.min(F.when(2 * F.col("rank") > F.col("n"), F.col("value")))
        medians = ranked_df.groupBy(*self.keys).agg(((lower + upper) / 2).alias(name))
        return self._with_facts(df, medians)

    def _positioned(self, df: DataFrame) -> DataFrame:
        return df if _POSITION in df.columns else self.settled(df)

    def _with_facts(
        self, df: DataFrame, facts: DataFrame, *extra_join_keys: str
    ) -> DataFrame:
        """Left-join ``facts``, which has at most one row per heavy group or per chunk.

        Materializing it first keeps the query plan of ``df`` from doubling with each chained call.
        """
        return self._heavy.join(
            df, materialize(facts, "carry"), "left", *extra_join_keys
        )


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: Calculation,
    census: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform(df, windows)`` per group, splitting heavy groups across tasks.

    ``df`` is read more than once, so pass a scan or a materialized table. If given, ``census`` is
    used to size the groups; it should be cheaper to read and have at least as many rows per group.
    """
    census = df if census is None else census
    heavy = find_heavy_groups(census, keys)
    n_rows = census.count()
    if heavy is None:
        return transform(*_partition_light_groups(df, keys, order, n_rows))
    light_df = transform(
        *_partition_light_groups(heavy.exclude(df), keys, order, n_rows - heavy.n_rows)
    )
    heavy_df = transform(heavy.select(df), PiecewiseWindows(keys, order, heavy))
    return light_df.unionByName(heavy_df.drop(_POSITION))


def apply_per_case(samples: DataFrame, transform: Calculation) -> DataFrame:
    """Run ``apply_per_group`` with samples grouped by case and ordered by time."""
    return apply_per_group(samples, ["case_id"], TIME_ORDER, transform)


def _partition_light_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n_rows: int
) -> tuple[DataFrame, Windows]:
    """Partition light groups by key, sized for ``n_rows``, so windows need no further shuffle."""
    n_partitions = estimate_num_partitions(df.sparkSession, n_rows)
    return repartition_if_needed(df, n_partitions, *keys), Windows(
        keys, order, n_partitions
    )


def _cumulative_window(
    keys: Sequence[str], order: Sequence[str], reverse: bool, strict: bool
) -> WindowSpec:
    direction = F.desc if reverse else F.asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, -1 if strict else 0)
