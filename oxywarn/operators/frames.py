"""Sliding windows over ordered rows, with fixed or per-recording lengths."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from oxywarn.functions import rolling
from oxywarn.runtime import limit_batches_by_rows

# Pickle by value so the statistics can run on executors without this package installed.
cloudpickle.register_pickle_by_value(rolling)

Batches = Iterator[pa.RecordBatch]


class RollingStatistic(NamedTuple):
    """A ``functions.rolling`` function, the name of its window length, and its input columns."""

    function: Callable[..., np.ndarray]
    length: str
    inputs: Sequence[str]


@dataclass(frozen=True)
class Frames:
    """Partitioning and ordering for sliding windows; see ``Windows.sliding``.

    Attributes:
        partition: Window partition columns. A window partition is an entire light group or one
            chunk of a heavy group.
        order: Sort columns within a window partition.
        n_tasks: Number of shuffle partitions; chosen by Spark by default.
    """

    partition: Sequence[str]
    order: Sequence[str]
    n_tasks: int | None = None

    def over_last(self, aggregate: Column, length: int) -> Column:
        """Evaluate ``aggregate`` over the last ``length`` rows; null until the window is full."""
        is_full = F.row_number().over(self._window) >= length
        return F.when(is_full, self.over_at_most(aggregate, length))

    def over_at_most(self, aggregate: Column, length: int) -> Column:
        """Evaluate ``aggregate`` over the last ``length`` rows, allowing partial windows."""
        return aggregate.over(self._window.rowsBetween(1 - length, 0))

    def lag(self, value: Column, offset: int) -> Column:
        """Return ``value`` lagged by ``offset`` rows."""
        return F.lag(value, offset).over(self._window)

    def rolling(
        self,
        df: DataFrame,
        statistics: Mapping[str, RollingStatistic],
        **lengths: Column | int
    ) -> DataFrame:
        """Add rolling ``statistics`` whose ``lengths`` are constant only within a window partition.

        All statistics are computed in one Arrow pass, which needs no extra shuffle or sort after
        other windows over the same partitions. Spark cannot prune columns through it, so select
        the required columns first.
        """
        if not statistics:
            return df
        limit_batches_by_rows(df.sparkSession)
        length_cols = sorted({statistic.length for statistic in statistics.values()})
        with_lengths = df.withColumns(
            {name: F.lit(lengths[name]) for name in length_cols}
        )
        repartition_args = (
            [self.n_tasks, *self.partition] if self.n_tasks else self.partition
        )
        sorted_df = with_lengths.repartition(*repartition_args).sortWithinPartitions(
            *self.partition, *self.order
        )
        schema = StructType(
            [*df.schema, *(StructField(x, DoubleType()) for x in statistics)]
        )
        return sorted_df.mapInArrow(
            _make_rolling_mapper(self.partition, length_cols, statistics), schema
        )

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.partition).orderBy(*self.order)


def _make_rolling_mapper(
    partition_cols: Sequence[str],
    length_cols: list[str],
    statistics: Mapping[str, RollingStatistic],
) -> Callable[[Batches], Batches]:
    """Build the ``mapInArrow`` function for sorted rows, as a closure so it is pickled by value."""
    specs = {name: tuple(statistic) for name, statistic in statistics.items()}

    def find_partition_starts(table: pa.Table) -> np.ndarray:
        keys = [table[name].to_numpy() for name in partition_cols]
        key_changed = np.any([key[1:] != key[:-1] for key in keys], axis=0)
        return np.append(0, np.flatnonzero(key_changed) + 1)

    def with_statistics(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        starts = find_partition_starts(table)
        windows = {
            name: rolling.RollingWindow(table[name].to_numpy(), starts)
            for name in length_cols
        }
        result = table.drop_columns(length_cols)
        for name, (function, length_col, inputs) in specs.items():
            values = function(
                windows[length_col], *[table[column].to_numpy() for column in inputs]
            )
            result = result.append_column(name, pa.array(values, from_pandas=True))
        return result

    def map_batches(batches: Batches) -> Batches:
        # A window partition may continue in the next batch. Buffer only its trailing rows and the
        # already emitted rows their windows need, so memory does not grow with partition size.
        buffered, n_emitted = [], 0
        for batch in batches:
            table = pa.Table.from_batches([*buffered, batch])
            last_start = find_partition_starts(table)[-1]
            max_length = max(table[name][-1].as_py() for name in length_cols)
            n_ready = max(last_start, len(table) - max_length)
            if n_ready > n_emitted:
                yield from with_statistics(table)[n_emitted:n_ready].to_batches()
            n_evicted = max(last_start, n_ready - max_length)
            buffered = table[n_evicted:].to_batches()
            n_emitted = n_ready - n_evicted
        if buffered:
            yield from with_statistics(pa.Table.from_batches(buffered))[
                n_emitted:
            ].to_batches()

    return map_batches
