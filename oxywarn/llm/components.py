"""Connected components by randomised contraction (after Bögeholz, Brand and Todor 2020).

Each task finds the local components of a bounded partition of the edges. Every node is then mapped
to one of its local components, chosen by a random ranking. This contracts a constant fraction of
the nodes, so the number of iterations is logarithmic in the graph size for any topology.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oxywarn.runtime import materialize

MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, task_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``component``, identified by a member node's id.

    Args:
        edges: A materialized edge list with non-null long node ids in columns ``a`` and ``b``.
        task_links: Approximate maximum number of edges a task holds in memory; must be at least 2.
    """
    contractions: list[DataFrame] = []
    while True:
        n_partitions = max(1, math.ceil(edges.count() / task_links))
        partitioned = edges.select("a", "b").repartition(n_partitions)
        components = materialize(
            partitioned.mapInArrow(_find_local_components, "node long, component long"),
            "stars",
        )
        if n_partitions == 1:
            break
        rank = F.xxhash64(F.lit(len(contractions)), "component")
        assignments = components.groupBy("node").agg(
            F.min_by("component", rank).alias("component")
        )
        contractions.append(materialize(assignments, "mergers"))
        remapped = map_to_components(
            map_to_components(components.toDF("a", "b"), "a", contractions[-1]),
            "b",
            contractions[-1],
        )
        canonical_edges = remapped.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        )
        edges = materialize(
            canonical_edges.filter(F.col("a") != F.col("b")).distinct(), "links"
        )
    for contraction in reversed(contractions):
        components = materialize(
            map_to_components(contraction, "component", components), "components"
        )
    return components


def map_to_components(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace node ids in ``column`` with their component ids; unmatched nodes keep their own id."""
    lookup = components.select(
        F.col("node").alias(column), F.col("component").alias("_name")
    )
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, F.coalesce("_name", column)).select(df.columns)


def _find_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each node with the smallest node id it is connected to within the partition."""
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoint_indices = np.unique(np.hstack(edge_arrays), return_inverse=True)
    a, b = endpoint_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch([nodes, nodes[root]], names=["node", "component"])
