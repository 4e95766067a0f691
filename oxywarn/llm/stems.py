"""Word-prefix (stem) features and sparse logistic regression models trained on them.

A *stem* is a prefix of a lowercased word or run of symbols; a trailing space marks a complete word.
This lets inflected forms share features. Each stem produces three binary *features*: present,
repeated and dense. A single slur can therefore carry the same weight regardless of document length,
while a word that also has benign uses can contribute only when it is frequent.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from oxywarn.llm.calibration import sigmoid

STEM_LENGTHS = (4, 5, 6, 8, 32)
FEATURES_PER_STEM = 3

# A stem is dense in a text if it occurs at least once per this many words.
_DENSE_WORDS = 250

_MAX_SWEEPS = 200
_TOLERANCE = 1e-2


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A binary matrix in coordinate (COO) format: text ``rows[n]`` has feature ``features[n]``."""

    n_rows: int
    rows: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class LinearModel:
    """A logistic regression model over sparse binary features and a few dense inputs."""

    feature_weights: np.ndarray
    input_weights: np.ndarray
    intercept: float

    def probability(
        self, matrix: SparseBinaryMatrix, dense_inputs: np.ndarray
    ) -> np.ndarray:
        weights = self.feature_weights[matrix.features]
        sparse_logits = np.bincount(matrix.rows, weights, matrix.n_rows)
        return sigmoid(
            sparse_logits
            + (dense_inputs * self.input_weights).sum(axis=1)
            + self.intercept
        )


def distinct_stems(texts: pa.Array) -> pa.ListArray:
    """Return the distinct stems of each text."""
    rows, word_ids, stems = _extract_stems(texts)
    encoded = pc.dictionary_encode(stems)
    rows, stem_ids, _ = _count_stems(rows, word_ids, encoded.indices.to_numpy())
    offsets = rows.searchsorted(np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(offsets, encoded.dictionary.take(stem_ids))


def extract_stem_features(texts: pa.Array, vocabulary: list[str]) -> SparseBinaryMatrix:
    """Build the binary feature matrix of ``texts`` for the stems in ``vocabulary``."""
    rows, word_ids, stems = _extract_stems(texts)
    n_words = np.bincount(rows, minlength=len(texts))
    vocabulary_ids = pc.index_in(stems, pa.array(vocabulary, stems.type)).fill_null(-1)
    rows, stem_ids, counts = _count_stems(rows, word_ids, vocabulary_ids.to_numpy())
    indicators = np.column_stack(
        [counts > 0, counts > 1, counts * _DENSE_WORDS >= n_words[rows]]
    )
    entries, feature_types = np.nonzero(indicators)
    return SparseBinaryMatrix(
        len(texts), rows[entries], stem_ids[entries] * FEATURES_PER_STEM + feature_types
    )


def fit_linear_model(
    matrix: SparseBinaryMatrix,
    dense_inputs: np.ndarray,
    labels: np.ndarray,
    feature_mask: np.ndarray,
    penalty: float,
) -> LinearModel:
    """Fit logistic regression with L1 strength ``penalty`` using coordinate descent.

    Sparse feature weights are constrained to be non-negative, so benign text cannot offset them.
    If there are no positive labels, the model always predicts 0.

    Args:
        labels: 0 or 1 for each row, or NaN to exclude the row from training.
        feature_mask: Whether each sparse feature may have a nonzero weight.
    """
    n_sparse = len(feature_mask)
    labeled_rows = np.flatnonzero(~np.isnan(labels))
    if not (labels == 1).any():
        return LinearModel(np.zeros(n_sparse), np.zeros(dense_inputs.shape[1]), -np.inf)
    train_mask = feature_mask[matrix.features] & ~np.isnan(labels[matrix.rows])
    by_feature = np.argsort(matrix.features[train_mask], kind="stable")
    rows = matrix.rows[train_mask][by_feature]
    features = matrix.features[train_mask][by_feature]
    offsets = features.searchsorted(np.arange(n_sparse + 1))
    columns = [
        (rows[start:end], np.ones(end - start)) for start, end in pairwise(offsets)
    ]
    columns += [
        (labeled_rows, values)
        for values in (*dense_inputs[labeled_rows].T, np.ones(len(labeled_rows)))
    ]

    weights = np.zeros(len(columns))
    margins = np.zeros(len(labels))
    for _ in range(_MAX_SWEEPS):
        negative_gradient = np.bincount(
            features, (labels - sigmoid(margins))[rows], n_sparse
        )
        active_set = np.flatnonzero(
            (weights[:n_sparse] > 0) | (negative_gradient > penalty)
        )
        previous_weights = weights.copy()
        for j in [*reversed(range(n_sparse, len(columns))), *active_set]:
            row_ids, values = columns[j]
            column_penalty = penalty if j < len(columns) - 1 else 0.0
            new_weight = _newton_step(
                weights[j], margins[row_ids], labels[row_ids], values, column_penalty
            )
            new_weight = max(new_weight, 0.0) if j < n_sparse else new_weight
            margins[row_ids] += (new_weight - weights[j]) * values
            weights[j] = new_weight
        if np.abs(weights - previous_weights).max() < _TOLERANCE:
            break
    return LinearModel(weights[:n_sparse], weights[n_sparse:-1], float(weights[-1]))


def _newton_step(
    weight: float,
    margins: np.ndarray,
    labels: np.ndarray,
    values: np.ndarray,
    penalty: float,
) -> float:
    """Return the weight after one soft-thresholded Newton step.

    The step is clipped to [-1, 1], beyond which the local curvature is unreliable.
    """
    p = sigmoid(margins)
    curvature = (p * (1 - p)) @ values**2 + 1e-9
    unpenalized = weight + (labels - p) @ values / curvature
    thresholded = np.sign(unpenalized) * max(
        abs(unpenalized) - penalty / curvature, 0.0
    )
    return min(max(thresholded, weight - 1), weight + 1)


def _extract_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each word's row index and id, and the distinct words' stems grouped by prefix length."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", r" \0 "
    )
    word_lists = pc.utf8_split_whitespace(normalized)
    encoded = pc.dictionary_encode(word_lists.flatten())
    space = pa.scalar(" ", encoded.dictionary.type)
    terminated_words = pc.binary_join_element_wise(
        encoded.dictionary, pa.scalar("", space.type), space
    )
    stems = pa.concat_arrays(
        [pc.utf8_slice_codeunits(terminated_words, 0, n) for n in STEM_LENGTHS]
    )
    rows = pc.list_parent_indices(word_lists).to_numpy()
    word_ids = encoded.indices.to_numpy()
    # Drop the empty strings produced by leading or trailing whitespace.
    is_nonempty = word_ids != encoded.dictionary.index("").as_py()
    return rows[is_nonempty], word_ids[is_nonempty], stems


def _count_stems(
    rows: np.ndarray, word_ids: np.ndarray, stem_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row index, stem id and count of each distinct (text, stem) pair.

    ``stem_ids`` holds an id for each stem from ``_extract_stems``, or -1 to ignore that stem.
    """
    stem_ids = stem_ids.reshape(len(STEM_LENGTHS), len(stem_ids) // len(STEM_LENGTHS))
    has_known_stem = (stem_ids >= 0).any(axis=0)[word_ids]
    word_stems = stem_ids[:, word_ids[has_known_stem]]
    packed_keys = (rows[has_known_stem].astype(np.int64) << 32 | word_stems)[
        word_stems >= 0
    ]
    unique_keys, counts = np.unique(packed_keys, return_counts=True)
    return unique_keys >> 32, unique_keys & 0xFFFFFFFF, counts
