"""Vectorised training and scoring of MLlib's ``GBTClassifier`` model.

Trees use only binned features, so rows with identical bins and label are aggregated into one
*cell* with a count. Tasks store the cells as arrays, and each tree level takes one histogram
aggregation. Rows are not subsampled.
"""

import json
import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from oxywarn.models import tree_growth
from oxywarn.models.training_set import TrainingSet
from oxywarn.models.tree_growth import Tree
from oxywarn.runtime import (
    materialize,
    once,
    new_scratch_path,
    scratch_scope,
    get_setting,
)
from oxywarn.sources import filesystem

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(tree_growth)

# Cells per block, chosen so that the working arrays fit in the CPU cache.
_BLOCK_CELLS = 60_000

# Persisting margins costs more than reapplying a few trees, so persist only at this interval.
_TREES_PER_CHECKPOINT = 5

# Blocks are read hundreds of times, so cache them as is, without compression.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# Trees and bin edges of the models fitted here, so scoring can skip saving and reading them back.
_FITTED_TREE_CACHE: WeakKeyDictionary = WeakKeyDictionary()

_SAVED_NODE_SCHEMA = """
    treeID int, nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>,
        rawCount: bigint, gain: double, leftChild: int, rightChild: int,
        split: struct<
            featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>
"""


def fit(training_set: TrainingSet, classifier: GBTClassifier) -> GBTClassificationModel:
    """Fit a model using the classifier's number of trees, depth, bins, step size and seed.

    Features are rounded to single precision, and rows are unweighted.
    """
    spark = training_set.rows.sparkSession
    n_bins = classifier.getMaxBins()
    columns = [*(F.col(name).cast("float") for name in training_set.features), "y"]
    weights = [1.0] + [classifier.getStepSize()] * (classifier.getMaxIter() - 1)
    with scratch_scope(spark):
        feature_rows = training_set.weighted().select(columns[:-1])
        edges = compute_bin_edges(
            feature_rows, training_set.n_rows, n_bins, classifier.getSeed()
        )
        # As in MLlib, a larger sample than expected can give a feature an extra bin.
        n_bins = max(n_bins, *(len(feature_edges) + 1 for feature_edges in edges))
        cells = materialize(
            _count_cells(training_set.rows.select(columns), edges, n_bins), "cells"
        )
        n_tasks = _choose_task_count(spark, cells.count(), training_set.n_fits)
        blocks = _build_blocks(cells, n_tasks, n_bins)
        boost = _boost_in_task if n_tasks == 1 else _boost_across_tasks
        trees = boost(blocks, weights, classifier.getMaxDepth(), n_bins)
        model = _to_mllib_model(spark, trees, edges, classifier)
    _FITTED_TREE_CACHE[model] = trees, edges
    return model


def probability(model: GBTClassificationModel, features: Sequence[Column]) -> Column:
    """Return the predicted probability of label 1. ``features`` must be non-null."""
    trees, edges = _FITTED_TREE_CACHE.get(model) or _trees_of(model)

    @F.arrow_udf("double")
    def predict_batch(*columns: pa.Array) -> pa.Array:
        bins = tree_growth.bin_features(
            [column.to_numpy() for column in columns], edges
        )
        return pa.array(tree_growth.predict_probabilities(bins, trees))

    return predict_batch(*features)


@once
def _trees_of(model: GBTClassificationModel) -> tuple[list[Tree], list[np.ndarray]]:
    """Save the model to read back its trees, and derive bin edges from their split thresholds."""
    spark = SparkSession.active()
    with scratch_scope(spark):
        path = new_scratch_path(spark, "trees")
        model.save(path)
        node_rows = spark.read.parquet(filesystem.join(path, "data")).collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}
    trees = []
    for tree_id, weight in enumerate(model.treeWeights):
        tree, queue = [], [nodes[tree_id, 0]]
        while len(tree) < len(queue):
            node = queue[len(tree)]
            tree.append({"value": node.prediction})
            if node.leftChild >= 0:
                feature, (threshold,), _ = node.split
                tree[-1] |= {"feature": feature, "cut": threshold, "left": len(queue)}
                queue += [
                    nodes[tree_id, node.leftChild],
                    nodes[tree_id, node.rightChild],
                ]
        tree[0]["weight"] = weight
        trees.append(tree)
    splits = [node for tree in trees for node in tree if "left" in node]
    thresholds = (
        [x["cut"] for x in splits if x["feature"] == n]
        for n in range(model.numFeatures)
    )
    edges = list(map(np.unique, thresholds))
    for split in splits:
        split["cut"] = int(edges[split["feature"]].searchsorted(split["cut"]))
    return trees, edges


def compute_bin_edges(
    rows: DataFrame, n_rows: int, n_bins: int, seed: int
) -> list[np.ndarray]:
    """Compute each column's bin edges as MLlib does, sampling exactly the same rows."""
    spark = rows.sparkSession
    fraction = min(1.0, max(n_bins**2, 10_000) / n_rows)
    if fraction < 1:
        # The Python sampling APIs would select different rows, which would change the model.
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        sampled_rdd = rows._jdf.rdd().sample(False, fraction, sample_seed)
        rows = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, rows._jdf.schema()), spark
        )
    columns = rows.toArrow().columns
    return [
        _quantile_edges(x.to_numpy().astype(float), fraction * n_rows, n_bins)
        for x in columns
    ]


def _quantile_edges(values: np.ndarray, n_expected: float, n_bins: int) -> np.ndarray:
    """Return the midpoints between adjacent values that form roughly equal-frequency bins."""
    distinct, counts = np.unique(values[values != 0], return_counts=True)
    n_zeros = n_expected - counts.sum()
    if n_zeros > 100 * np.finfo(float).eps * counts.sum():
        zero_index = distinct.searchsorted(0)
        distinct = np.insert(distinct, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, n_zeros)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    edges = []
    cumulative_counts = counts.cumsum().tolist()
    target = stride = n_expected / n_bins
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target) < abs(next_count - target):
            edges.append(midpoint)
            target += stride
    return np.array(edges)


def _count_cells(
    rows: DataFrame, edges: Sequence[np.ndarray], n_bins: int
) -> DataFrame:
    """Count rows per ``cell``, a binary key of the bin indices followed by the label."""
    return (
        _count_cells_by_batch(rows, edges, n_bins)
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
    )


def _count_cells_by_batch(
    rows: DataFrame, edges: Sequence[np.ndarray], n_bins: int
) -> DataFrame:
    """Pre-aggregate cell counts per batch. With few features, this yields far fewer rows."""
    dtype = np.min_scalar_type(n_bins)

    def bin_and_count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = tree_growth.bin_features(
                [x.to_numpy() for x in batch.columns[:-1]], edges
            )
            packed = np.column_stack([*bins, batch["y"].to_numpy()]).astype(
                dtype, order="C"
            )
            cell_type = pa.binary(packed.shape[1] * dtype.itemsize)
            cells = pa.Array.from_buffers(
                cell_type, len(packed), [None, pa.py_buffer(packed)]
            )
            cell_counts = cells.cast(pa.binary()).value_counts()
            yield pa.record_batch(cell_counts.flatten(), names=["cell", "count"])

    return rows.mapInArrow(bin_and_count, "cell binary, count long")


def _choose_task_count(spark: SparkSession, n_cells: int, n_fits: int) -> int:
    """Return enough tasks to hold all cells; if more than one, at least this fit's share of cores."""
    min_tasks = math.ceil(n_cells / get_setting(spark, "boostingCells"))
    return (
        max(min_tasks, spark.sparkContext.defaultParallelism // n_fits)
        if min_tasks > 1
        else min_tasks
    )


def _build_blocks(cells: DataFrame, n_tasks: int, n_bins: int) -> RDD:
    """Pack cells into blocks, partitioned and sorted by content so sums round deterministically."""
    dtype = np.min_scalar_type(n_bins)

    def pack_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        columns = [
            [b"".join(table["cell"].to_numpy())],
            [table["count"].to_numpy().tobytes()],
        ]
        return pa.record_batch(columns, names=["cells", "counts"])

    def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _BLOCK_CELLS:
                yield pack_block(buffer)
                buffer = []
        if buffer:
            yield pack_block(buffer)

    def unpack_block(row: Row) -> dict:
        counts = np.frombuffer(row.counts, np.int64)
        fields = np.frombuffer(row.cells, dtype).reshape(len(counts), -1).T
        return tree_growth.create_block(fields[:-1], fields[-1], counts, n_bins)

    partitioned = cells.repartition(n_tasks, "cell").sortWithinPartitions(
        F.xxhash64("cell"), "cell"
    )
    return partitioned.mapInArrow(
        coalesce_batches, "cells binary, counts binary"
    ).rdd.map(unpack_block)


def _boost_across_tasks(
    blocks: RDD, weights: list[float], depth: int, n_bins: int
) -> list[Tree]:
    """Run distributed boosting with one job per tree level. Only histograms reach the driver."""
    trees, pending_trees, cached_rdds = [], (), [blocks.persist(_STORAGE_LEVEL)]

    def aggregate_histograms(tree: Tree, nodes: list[int]) -> np.ndarray:
        is_first_tree = not trees

        def compute_block_histograms(block: dict) -> np.ndarray:
            return tree_growth.histograms(
                block, tree, nodes, is_first_tree, n_bins, pending_trees
            )

        histograms = cached_rdds[-1].map(compute_block_histograms).reduce(np.add)
        if len(cached_rdds) > 1:
            cached_rdds.pop(0).unpersist()
        return histograms

    try:
        for weight in weights:
            if len(pending_trees) == _TREES_PER_CHECKPOINT:
                updated_blocks = cached_rdds[-1].map(
                    partial(tree_growth.advanced, trees=pending_trees)
                )
                cached_rdds.append(updated_blocks.persist(_STORAGE_LEVEL))
                pending_trees = ()
            trees.append(tree_growth.grow_tree(aggregate_histograms, depth, weight))
            pending_trees += (trees[-1],)
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return trees


def _boost_in_task(
    blocks: RDD, weights: list[float], depth: int, n_bins: int
) -> list[Tree]:
    """Boost a small input in one task, where the overhead of hundreds of jobs would dominate."""

    def boost(local_blocks: list[dict]) -> list[Tree]:
        def aggregate_histograms(tree: Tree, nodes: list[int]) -> np.ndarray:
            return sum(
                tree_growth.histograms(x, tree, nodes, not trees, n_bins)
                for x in local_blocks
            )

        trees = []
        for weight in weights:
            trees.append(tree_growth.grow_tree(aggregate_histograms, depth, weight))
            local_blocks = [
                tree_growth.advanced(block, trees[-1:]) for block in local_blocks
            ]
        return trees

    return blocks.glom().flatMap(boost).collect()


def _to_mllib_model(
    spark: SparkSession,
    trees: list[Tree],
    edges: Sequence[np.ndarray],
    classifier: GBTClassifier,
) -> GBTClassificationModel:
    """Write the trees in MLlib's format and load them as a model. Node variances are not kept."""

    def build_metadata(class_name: str, **extra_fields: int) -> str:
        params = {
            param.name: value for param, value in classifier.extractParamMap().items()
        }
        metadata = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": uuid.uuid4().hex,
            "paramMap": params if extra_fields else {},
            "defaultParamMap": {},
        }
        return json.dumps(metadata | extra_fields)

    def encode_node(node: dict) -> tuple:
        count, value = node["count"], node["value"]
        common_fields = (
            value,
            math.nan,
            [float(count), count * value, math.nan],
            count,
        )
        if "left" not in node:
            return (*common_fields, -1.0, -1, -1, (-1, [], -1))
        split = (node["feature"], [float(edges[node["feature"]][node["cut"]])], -1)
        return (*common_fields, node["gain"], node["left"], node["left"] + 1, split)

    def write_parquet(name: str, rows: list[tuple], schema: str) -> None:
        df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), schema)
        df.write.parquet(filesystem.join(path, name))

    path = new_scratch_path(spark, "trees")
    tree_metadata = build_metadata("regression.DecisionTreeRegressionModel")
    node_rows = [
        (n, (i, *encode_node(x)))
        for n, tree in enumerate(trees)
        for i, x in enumerate(tree)
    ]
    write_parquet("data", node_rows, _SAVED_NODE_SCHEMA)
    tree_rows = [(n, tree_metadata, tree[0]["weight"]) for n, tree in enumerate(trees)]
    write_parquet(
        "treesMetadata", tree_rows, "treeID int, metadata string, weights double"
    )
    sizes = {"numFeatures": len(edges), "numTrees": len(trees)}
    model_metadata = build_metadata("classification.GBTClassificationModel", **sizes)
    filesystem.write_text(
        spark, filesystem.join(path, "metadata", "part-00000"), model_metadata
    )
    return GBTClassificationModel.load(path)
