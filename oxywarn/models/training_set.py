"""Training data, weighted and partitioned for MLlib."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oxywarn.operators.cleaning import SAMPLE_KEY

# A fit scans its rows hundreds of times, so partitions should be neither too small nor too large.
_MIN_TASK_ROWS = 100_000
_MAX_TASK_ROWS = 1_000_000

# Without the class count in the label metadata, every random forest fit scans the data to infer it.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class TrainingSet:
    """Training rows with their counts and the number of concurrent fits (``n_fits``)."""

    rows: DataFrame
    features: Sequence[str]
    n_rows: int
    n_pos: int
    n_fits: int = 1

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str]) -> "TrainingSet":
        n_rows, n_pos = df.agg(F.count("*"), F.count_if(F.col("y") == 1)).first()
        return cls(df, features, n_rows, n_pos)

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.n_pos < self.n_rows

    @property
    def n_tasks(self) -> int:
        """A task count that uses every core, subject to the partition size limits."""
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        min_tasks, max_tasks = (
            math.ceil(self.n_rows / size) for size in (_MAX_TASK_ROWS, _MIN_TASK_ROWS)
        )
        return max(min_tasks, min(cores, max_tasks))

    @cached_property
    def scaling(self) -> dict[str, tuple[float, float]]:
        """The standardization parameters of each feature, from ``center_and_scale``."""
        moments = (
            self.weighted_in_place().agg(*map(center_and_scale, self.features)).first()
        )
        return dict(zip(self.features, map(tuple, moments)))

    def weighted(self) -> DataFrame:
        """Return all rows with a balanced class ``weight``, partitioned and sorted by sample key.

        MLlib's random sampling depends on row position. A deterministic order gives the same model
        for any file layout, and the same samples when a lost partition is recomputed.
        """
        sorted_df = self.rows.repartition(
            self.n_tasks, *SAMPLE_KEY
        ).sortWithinPartitions(*SAMPLE_KEY)
        return self._with_weight(sorted_df)

    def weighted_in_place(self) -> DataFrame:
        """Return the ``weighted`` rows without a shuffle, for fits that only sum over rows.

        Data that fits in one partition is still sorted, so floating-point sums are reproducible.
        """
        if self.n_tasks == 1:
            return self.weighted()
        return self._with_weight(self.rows.coalesce(self.n_tasks))

    def _with_weight(self, df: DataFrame) -> DataFrame:
        weight = balanced_weight(F.lit(self.n_rows), F.lit(self.n_pos)).alias("weight")
        return df.select(
            *self.features,
            F.col("y").alias("y", metadata=_BINARY_LABEL_METADATA),
            weight,
        )


def center_and_scale(feature: str) -> Column:
    """Aggregate a feature's mean and population standard deviation (scale 1 if it is constant)."""
    scale = F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature)).otherwise(
        1.0
    )
    return F.struct(F.avg(feature).alias("center"), scale.alias("scale"))


def balanced_weight(n_rows: Column, n_pos: Column) -> Column:
    """Return the row weight that gives both classes the same total weight."""
    return n_rows / 2 / F.when(F.col("y") == 1, n_pos).otherwise(n_rows - n_pos)
