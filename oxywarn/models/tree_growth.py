"""Histogram-based gradient-boosted tree training, following MLlib's ``GBTClassifier``.

Each tree level needs only sums over the rows, so the result is the same whether they are computed
in one task or aggregated by Spark. This module depends only on NumPy and is shipped to executors.
"""

from collections.abc import Callable, Sequence

import numpy as np

# A batch of aggregated samples: ``bins`` (one row per feature), label ``sign``, the ``count`` of
# rows each represents, ``margin`` under the current ensemble, and per-bin row counts (``totals``).
Block = dict[str, np.ndarray]

# A list of nodes, parents first, each with a row ``count`` and a ``value``. An internal node routes
# ``feature`` bins <= ``cut`` to the node at index ``left``, and the rest to ``left + 1``.
# The root also holds the ``weight`` of the tree.
Tree = list[dict]

# Relative tolerance for treating gains as tied, to allow for floating-point error.
_TIE_TOLERANCE = 1e-12


def bin_features(
    columns: Sequence[np.ndarray], edges: Sequence[np.ndarray]
) -> np.ndarray:
    """Return bin indices (number of ``edges`` exceeded), one row per feature; NaN exceeds all."""
    bins = np.empty(
        (len(edges), len(columns[0])), np.min_scalar_type(max(map(len, edges)))
    )
    for feature_bins, column, feature_edges in zip(bins, columns, edges):
        at_or_below_edge = column.astype(float) <= feature_edges[:, None]
        feature_bins[:] = len(feature_edges) - at_or_below_edge.view(np.uint8).sum(
            axis=0, dtype=bins.dtype
        )
    return bins


def predict_probabilities(bins: np.ndarray, trees: Sequence[Tree]) -> np.ndarray:
    """Predict the probability of label 1 for each sample binned by ``bin_features``.

    Rolling statistics change slowly, so consecutive samples often share bins and are scored once.
    """
    is_run_start = np.ones(bins.shape[1], bool)
    is_run_start[1:] = (bins[:, 1:] != bins[:, :-1]).any(axis=0)
    deduplicated = {
        "bins": bins.compress(is_run_start, axis=1),
        "margin": np.zeros(is_run_start.sum()),
    }
    scores = 1 / (1 + np.exp(-2 * advanced(deduplicated, trees)["margin"]))
    return scores.take(is_run_start.cumsum() - 1)


def create_block(
    bins: np.ndarray, y: np.ndarray, count: np.ndarray, n_bins: int
) -> Block:
    """Create a block with its margins initialized to zero."""
    return {
        "bins": np.ascontiguousarray(bins),
        "sign": 2 * y.astype(np.int8) - 1,
        "count": count.astype(np.min_scalar_type(count.max())),
        "margin": np.zeros(len(y)),
        "totals": _sum_by_bin(bins, [count.astype(float)], n_bins)[0],
    }


def advanced(block: Block, trees: Sequence[Tree]) -> Block:
    """Return a copy of the block with the weighted outputs of ``trees`` added to its margins."""
    margin = block["margin"]
    for tree in trees:
        values = np.array([node["value"] for node in tree]) * tree[0]["weight"]
        margin = margin + values.take(_assign_leaves(block["bins"], tree), mode="clip")
    return block | {"margin": margin}


def histograms(
    block: Block,
    tree: Tree,
    node_ids: Sequence[int],
    is_first_tree: bool,
    n_bins: int,
    pending_trees: Sequence[Tree] = (),
) -> np.ndarray:
    """Compute row counts and residual sums by feature and bin for each of ``node_ids``.

    ``pending_trees`` are not yet in the block's margins and are applied only to the nodes' samples.
    """

    def compute_residuals(samples: Block) -> np.ndarray:
        sign = samples["sign"].astype(float)
        margin = advanced(samples, pending_trees)["margin"]
        residuals = (
            sign if is_first_tree else 4 * sign / (1 + np.exp(2 * sign * margin))
        )
        return residuals * samples["count"]

    if len(tree) == 1:
        (sums,) = _sum_by_bin(block["bins"], [compute_residuals(block)], n_bins)
        return np.array([[block["totals"], sums]])
    node_masks = _compute_node_masks(block["bins"], tree)
    node_histograms = []
    for node_id in node_ids:
        indices = np.flatnonzero(node_masks[node_id])
        # All indices are in range, and clipping is faster than bounds checking.
        samples = {
            key: block[key].take(indices, -1, mode="clip")
            for key in block.keys() - {"totals"}
        }
        values = [samples["count"].astype(float), compute_residuals(samples)]
        node_histograms.append(_sum_by_bin(samples["bins"], values, n_bins))
    return np.array(node_histograms)


def grow_tree(
    compute_histograms: Callable[[Tree, list[int]], np.ndarray],
    depth: int,
    weight: float,
) -> Tree:
    """Grow one regression tree, calling ``compute_histograms`` over all rows once per level.

    Only the smaller child of each split is scanned. Its sibling is derived by histogram subtraction.
    """
    tree = [{"weight": weight}]
    level = {0: compute_histograms(tree, [0])[0]}
    tree[0] |= _create_node(*level[0][:, 0].sum(axis=1))
    for remaining_depth in reversed(range(depth)):
        parents = [
            node_id
            for node_id, histogram in level.items()
            if _try_split_leaf(tree, node_id, histogram)
        ]
        if not remaining_depth or not parents:
            break
        sibling_pairs = [
            (tree[parent]["left"], tree[parent]["left"] + 1) for parent in parents
        ]
        sibling_pairs = [
            sorted(pair, key=lambda child: tree[child]["count"])
            for pair in sibling_pairs
        ]
        parent_level, level = level, {}
        smaller_histograms = compute_histograms(
            tree, [smaller for smaller, _ in sibling_pairs]
        )
        for parent, (smaller, larger), histogram in zip(
            parents, sibling_pairs, smaller_histograms
        ):
            sibling_histogram = parent_level[parent] - histogram
            level |= {
                smaller: histogram,
                larger: sibling_histogram * (sibling_histogram[0] > 0),
            }
    return tree


def _try_split_leaf(tree: Tree, node_id: int, histogram: np.ndarray) -> bool:
    """Apply the split that reduces variance most (first on ties); return False if none does."""
    left = histogram.cumsum(axis=2)
    right = left[:, :, -1:] - left
    mean_diff = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(right[0], 1)
    gains = left[0] * right[0] * (mean_diff / tree[node_id]["count"]) ** 2
    best_gain = float(gains.max())
    if best_gain <= (_TIE_TOLERANCE * tree[node_id]["value"]) ** 2:
        return False
    feature, split_bin = divmod(
        int(np.argmax(gains >= best_gain * (1 - _TIE_TOLERANCE))), gains.shape[1]
    )
    tree[node_id] |= {
        "feature": feature,
        "cut": split_bin,
        "gain": best_gain,
        "left": len(tree),
    }
    tree.extend(_create_node(*side[:, feature, split_bin]) for side in (left, right))
    return True


def _create_node(count: float, residual_sum: float) -> dict:
    return {"count": int(count), "value": float(residual_sum / count)}


def _assign_leaves(bins: np.ndarray, tree: Tree) -> np.ndarray:
    """Return each sample's leaf index, resolved bottom-up by selecting a child at each node."""
    leaf_ids = list(np.arange(len(tree), dtype=np.min_scalar_type(len(tree))))
    for node_id, node in reversed(list(enumerate(tree))):
        if "left" in node:
            left, right = leaf_ids[node["left"] : node["left"] + 2]
            left_mask = bins[node["feature"]] <= node["cut"]
            leaf_ids[node_id] = right ^ (left_mask.view(np.uint8) * (left ^ right))
    return leaf_ids[0]


def _compute_node_masks(bins: np.ndarray, tree: Tree) -> list[np.ndarray]:
    """Return a boolean mask of the samples that reach each node."""
    masks = [np.ones(bins.shape[1], bool)] * len(tree)
    for node_id, node in enumerate(tree):
        if "left" in node:
            left_mask = masks[node_id] & (bins[node["feature"]] <= node["cut"])
            masks[node["left"] : node["left"] + 2] = (
                left_mask,
                masks[node_id] ^ left_mask,
            )
    return masks


def _sum_by_bin(
    bins: np.ndarray, values: Sequence[np.ndarray], n_bins: int
) -> np.ndarray:
    """Sum each array in ``values`` by feature and bin, two features per ``bincount`` call."""
    sums = np.empty((len(values), len(bins), n_bins))
    for first in range(0, len(bins), 2):
        second = min(first + 1, len(bins) - 1)
        offsets = bins[first].astype(np.min_scalar_type(n_bins**2)) * n_bins
        joint_bins = (offsets + bins[second]).astype(np.intp)
        for out, weights in zip(sums, values):
            joint_histogram = np.bincount(joint_bins, weights, n_bins**2).reshape(
                n_bins, n_bins
            )
            out[first], out[second] = joint_histogram.sum(axis=1), joint_histogram.sum(
                axis=0
            )
    return sums
