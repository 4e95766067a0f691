"""Range partitioning by ``doc_id``, so that no single task has to sort the whole table."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The block size grows to stay within this count, which bounds the total per-block state.
MAX_BLOCKS = 500_000

# Ids sampled per block to choose the boundaries; more samples give more evenly sized blocks.
_PROBES_PER_BLOCK = 16


@dataclass(frozen=True)
class IdBlocks:
    """Contiguous id ranges. Block ``n`` has inclusive upper bound ``bounds[n]``, an existing id.

    The last block is unbounded and may be empty. Block assignment depends only on the id, so it is
    deterministic across task retries.
    """

    bounds: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame, block_rows: int) -> "IdBlocks":
        """Build blocks of about ``block_rows`` rows for any id distribution. Reads only ids."""
        ids = docs.select(F.col("doc_id").cast("long")).dropna()
        block_rows = max(block_rows, math.ceil(ids.count() / MAX_BLOCKS))
        sample_interval = math.ceil(block_rows / _PROBES_PER_BLOCK)
        sampled_ids = (
            ids.filter(F.pmod(F.xxhash64("doc_id"), F.lit(sample_interval)) == 0)
            .distinct()
            .toArrow()
        )
        step = math.ceil(block_rows / sample_interval)
        return cls(np.sort(sampled_ids["doc_id"].to_numpy())[step - 1 :: step])

    @property
    def last(self) -> int:
        return len(self.bounds)

    def block(self, doc_id: Column) -> Column:
        """Find the block index of an id by binary search; null ids map to the last block."""
        bounds = long_array_literal(self.bounds)
        strides = F.lit([2**bit for bit in reversed(range(self.last.bit_length() + 1))])

        def advance(index: Column, stride: Column) -> Column:
            exceeds_bound = F.get(bounds, index + stride - 1) < doc_id
            return F.when(exceeds_bound, index + stride).otherwise(index)

        return F.when(doc_id.isNull(), self.last).otherwise(
            F.aggregate(strides, F.lit(0), advance)
        )

    def is_bound(self, doc_id: Column, block: Column) -> Column:
        """Return whether ``doc_id`` is the upper bound of its ``block``."""
        return F.coalesce(
            F.get(long_array_literal(self.bounds), block) == doc_id, F.lit(False)
        )


def long_array_literal(values: np.ndarray) -> Column:
    """Build a constant long array from a single literal instead of one literal per element."""
    if len(values) == 0:
        return F.array().cast("array<bigint>")
    return F.split(F.lit(",".join(map(str, values.tolist()))), ",").cast(
        "array<bigint>"
    )
