"""Pack documents into training sequences, minimizing splits and keeping near duplicates apart.

Implements best-fit decreasing (Ding et al. 2024, "Fewer Truncations Improve Language Modeling")
with conflict constraints. A sequence, or *bin*, never holds two members of the same duplicate
cluster, which would teach the model to copy, or more than a set number of documents per source.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oxywarn.runtime import materialize

_PLACEMENT_SCHEMA = (
    "doc_id long, source string, cluster string, token_start long, n_tokens long, "
    "bin_id long, bin_offset long"
)


@dataclass(frozen=True)
class PackingRules:
    """Bin packing constraints.

    Attributes:
        capacity: Maximum number of tokens per bin.
        max_per_source: Maximum number of chunks from the same source per bin.
        pool_pieces: Approximate number of chunks packed together in one task's memory. Larger
            pools improve bin utilization only slightly.
    """

    capacity: int = 2048
    max_per_source: int = 1
    pool_pieces: int = 8192

    def __post_init__(self) -> None:
        if min(self.capacity, self.max_per_source, self.pool_pieces) < 1:
            raise ValueError(
                "capacity, max_per_source and pool_pieces must be positive"
            )


@dataclass(slots=True)
class _Bin:
    """An open bin. Bit ``s`` of ``sources[k]`` is set once it holds over ``k`` chunks of ``s``."""

    sources: list[int]
    clusters: int = 0

    def admits(self, source_bit: int, cluster_bit: int) -> bool:
        return not (self.sources[-1] & source_bit or self.clusters & cluster_bit)

    def add(self, source_bit: int, cluster_bit: int) -> None:
        self.clusters |= cluster_bit
        source_count = sum(bool(bitmap & source_bit) for bitmap in self.sources)
        self.sources[source_count] |= source_bit


def pack_documents(docs: DataFrame, rules: PackingRules = PackingRules()) -> DataFrame:
    """Assign every token of ``docs`` (``doc_id``, ``n_tokens``, ``source``, ``cluster``) to a bin.

    Only documents longer than a bin are split, into full-size chunks and a remainder. Chunks are
    hash-partitioned into pools of bounded size, so a hot source or cluster is spread across all
    pools. The result does not depend on the order or partitioning of the input.

    A null source or cluster never conflicts. A document whose ``n_tokens`` is null or not positive
    produces one empty chunk. Null ids and duplicate rows are packed like any others. Empty input
    produces an empty result, and other columns are ignored.

    Returns:
        One row per chunk: ``doc_id``, ``source``, ``cluster``, its ``token_start`` in the document,
        its ``n_tokens``, its ``bin_id`` (not consecutive) and its ``bin_offset`` in that bin.
    """
    length = F.greatest(F.col("n_tokens").cast("long"), F.lit(0)).alias("length")
    conflict_cols = [F.col(name).cast("string") for name in ("source", "cluster")]
    normalized_df = docs.select(F.col("doc_id").cast("long"), *conflict_cols, length)
    # Count duplicate rows here and number them below, so they are also spread across the pools.
    counts_df = materialize(
        normalized_df.groupBy(normalized_df.columns).count(), "lengths"
    )

    n_chunks = F.greatest(F.ceil(F.col("length") / rules.capacity), F.lit(1))
    total_chunks = counts_df.agg(F.sum(n_chunks * F.col("count"))).first()[0] or 1
    n_pools = math.ceil(total_chunks / rules.pool_pieces)
    token_start = F.col("piece") * rules.capacity
    chunk_hash = F.xxhash64(*normalized_df.columns, "repeat", "piece")
    chunks_df = (
        _repeat_rows(counts_df)
        .withColumn("piece", _explode_range(n_chunks))
        .select(
            "doc_id",
            "source",
            "cluster",
            token_start.alias("token_start"),
            F.least(F.col("length") - token_start, F.lit(rules.capacity)).alias(
                "n_tokens"
            ),
            chunk_hash.alias("draw"),
            F.pmod(chunk_hash, F.lit(n_pools)).alias("pool"),
        )
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("n_tokens", "descending"), ("draw", "ascending")])
        columns = [pool[name].to_pylist() for name in ("n_tokens", "source", "cluster")]
        bin_indices, offsets = zip(*best_fit(*columns, rules))
        pool_id = pool["pool"][0].as_py()
        bin_ids = pa.array(
            [pool_id + bin_idx * n_pools for bin_idx in bin_indices], pa.int64()
        )
        placements = pool.drop_columns(["draw", "pool"]).append_column(
            "bin_id", bin_ids
        )
        return placements.append_column("bin_offset", pa.array(offsets, pa.int64()))

    return chunks_df.groupBy("pool").applyInArrow(pack_pool, _PLACEMENT_SCHEMA)


def best_fit(
    lengths: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    rules: PackingRules,
) -> Iterator[tuple[int, int]]:
    """Assign each chunk, in input order, to the fullest eligible bin; ties go to the oldest bin.

    Yields:
        Each chunk's bin index and its offset in that bin.
    """
    bins: list[_Bin] = []
    bins_by_free_space: list[tuple[int, int]] = []
    for length, source_bit, cluster_bit in zip(
        lengths, _iter_conflict_bits(sources), _iter_conflict_bits(clusters)
    ):
        for i in range(
            bisect_left(bins_by_free_space, (length, 0)), len(bins_by_free_space)
        ):
            if bins[bins_by_free_space[i][1]].admits(source_bit, cluster_bit):
                free_space, bin_idx = bins_by_free_space.pop(i)
                break
        else:
            free_space, bin_idx = rules.capacity, len(bins)
            bins.append(_Bin([0] * rules.max_per_source))
        bins[bin_idx].add(source_bit, cluster_bit)
        insort(bins_by_free_space, (free_space - length, bin_idx))
        yield bin_idx, rules.capacity - free_space


def _iter_conflict_bits(values: Sequence[Hashable]) -> Iterator[int]:
    """Map each value to a one-bit mask. Nulls and unique values cannot conflict and map to 0."""
    duplicates = [
        value
        for value, n in Counter(values).most_common()
        if n > 1 and value is not None
    ]
    bit_by_value = {value: 1 << position for position, value in enumerate(duplicates)}
    return (bit_by_value.get(value, 0) for value in values)


def _repeat_rows(counts_df: DataFrame, batch_size: int = 2**16) -> DataFrame:
    """Repeat each row ``count`` times, indexed by ``repeat``, in batches to bound array size."""
    batches_df = counts_df.withColumn(
        "run", _explode_range(F.ceil(F.col("count") / batch_size))
    )
    offset = F.col("run") * batch_size
    exploded_df = batches_df.withColumn(
        "step", _explode_range(F.least(F.col("count") - offset, F.lit(batch_size)))
    )
    return exploded_df.withColumn("repeat", offset + F.col("step"))


def _explode_range(stop: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), stop - 1))
