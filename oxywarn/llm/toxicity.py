"""Multi-label toxicity classification with a classifier chain (Read et al. 2011).

Each category has a linear model over a text's stems and the predicted probabilities of the
preceding categories. Training on in-sample predictions would overweight those probabilities, so
each model is trained on out-of-fold predictions, for which the document is held out of both
feature selection and fitting.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oxywarn.llm.batches import apply_text_udf, build_struct_array
from oxywarn.llm.corpus import resolve_labels, sampling_hash, sample_texts
from oxywarn.llm.stems import (
    FEATURES_PER_STEM,
    LinearModel,
    SparseBinaryMatrix,
    distinct_stems,
    fit_linear_model,
    extract_stem_features,
)

# Minimum z-score of a stem's association with a category for it to be a candidate feature.
_MIN_ASSOCIATION = 3.0


@dataclass(frozen=True)
class ChainTrainingConfig:
    """Training parameters for a classifier chain.

    Attributes:
        sample_rows: Maximum number of labelled documents to train on.
        max_stems: Maximum number of candidate stems per model. Together with ``sample_rows``, it
            bounds the size of the design matrix; texts stay on the executors.
        penalty: Regularisation cost per unit of weight. A stem needs roughly this many documents
            unexplained by other features to get a non-zero weight.
    """

    sample_rows: int = 20_000
    n_folds: int = 3
    max_stems: int = 1_000
    penalty: float = 1.0


@dataclass(frozen=True)
class ClassifierChain:
    """An ordered chain of models, one per category, sharing a ``vocabulary`` of stems."""

    categories: Sequence[str]
    vocabulary: list[str]
    links: Sequence[LinearModel]

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of per-category probabilities for each text, without truncating it.

        A null or empty text has no stems and is scored like a non-toxic one.
        """
        result_type = pa.struct(
            [(category, pa.float64()) for category in self.categories]
        )

        def predict_batch(texts: pa.Array) -> pa.Array:
            stem_matrix = extract_stem_features(texts, self.vocabulary)
            chain_probs = np.empty((len(texts), 0))
            for model in self.links:
                chain_probs = np.column_stack(
                    [chain_probs, model.probability(stem_matrix, chain_probs)]
                )
            return build_struct_array(result_type, *chain_probs.T)

        return apply_text_udf(text, predict_batch, result_type)


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: ChainTrainingConfig = ChainTrainingConfig(),
) -> ClassifierChain:
    """Fit a chain on the ``text`` of ``docs``, given one 0/1 column of ``labels`` per category.

    List specific categories first and the overall label last. The tables are joined on ``doc_id``.
    Null ids, null labels and conflicting labels are ignored, and rows are deduplicated. A category
    with no positive examples (for instance, when the tables are empty) always gets probability 0.
    Other columns of both tables are ignored.
    """
    label_cols = [f"label_{index}" for index in range(len(categories))]
    resolved_labels = resolve_labels(
        labels.select("doc_id", *categories).toDF("doc_id", *label_cols), label_cols
    )
    fold = F.pmod(sampling_hash("fold"), F.lit(config.n_folds))
    sample = sample_texts(
        docs, resolved_labels.withColumn("fold", fold), config.sample_rows
    )

    selected_stems = _rank_stems(sample, label_cols, config).collect()
    vocabulary = list(dict.fromkeys(row.stem for row in sorted(selected_stems)))
    stem_to_index = {stem: index for index, stem in enumerate(vocabulary)}
    feature_masks = np.zeros(
        (len(label_cols), config.n_folds + 1, len(vocabulary)), bool
    )
    for row in selected_stems:
        feature_masks[row.category, row.left_out, stem_to_index[row.stem]] = True
    feature_masks = feature_masks.repeat(FEATURES_PER_STEM, axis=2)

    stem_matrix, table = _build_design_matrix(sample, vocabulary)
    folds = table["fold"].to_numpy()
    chain_probs = np.empty((stem_matrix.n_rows, 0))
    models = []
    for label_col, masks in zip(label_cols, feature_masks):
        targets = table[label_col].cast(pa.float64()).to_numpy()
        models.append(
            fit_linear_model(
                stem_matrix, chain_probs, targets, masks[-1], config.penalty
            )
        )
        if label_col != label_cols[-1]:
            oof_probs = predict_out_of_fold(
                stem_matrix, chain_probs, targets, folds, masks[:-1], config.penalty
            )
            chain_probs = np.column_stack([chain_probs, oof_probs])
    return ClassifierChain(tuple(categories), vocabulary, models)


def predict_out_of_fold(
    stem_matrix: SparseBinaryMatrix,
    inputs: np.ndarray,
    labels: np.ndarray,
    folds: np.ndarray,
    feature_masks: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Predict each fold's probabilities by fitting on the other folds with its own feature mask."""
    predictions = np.zeros(stem_matrix.n_rows)
    for fold, mask in enumerate(feature_masks):
        train_labels = np.where(folds == fold, np.nan, labels)
        model = fit_linear_model(stem_matrix, inputs, train_labels, mask, penalty)
        predictions[folds == fold] = model.probability(stem_matrix, inputs)[
            folds == fold
        ]
    return predictions


def _rank_stems(
    sample: DataFrame, names: Sequence[str], config: ChainTrainingConfig
) -> DataFrame:
    """Rank the stems most associated with each ``category``, per held-out fold (``left_out``).

    A ``left_out`` value of ``n_folds`` means that no fold is held out.
    """
    category_folds = [
        (c, f) for c in range(len(names)) for f in range(config.n_folds + 1)
    ]
    count_exprs = [
        F.count_if((F.col(names[c]) == label) & (F.col("fold") != f)).alias(
            f"n_{c}_{f}_{label}"
        )
        for c, f in category_folds
        for label in (0, 1)
    ]
    totals = sample.agg(*count_exprs).first()

    def z_score(c: int, f: int) -> Column:
        """Compute the z statistic of a stem's 2 x 2 contingency table."""
        neg, pos = (F.col(f"n_{c}_{f}_{label}").cast("double") for label in (0, 1))
        n_neg, n_pos = (float(totals[f"n_{c}_{f}_{label}"]) for label in (0, 1))
        variance = (
            (neg + pos)
            * (n_neg + n_pos - neg - pos)
            * n_neg
            * n_pos
            / max(n_neg + n_pos, 1)
        )
        z = F.when(pos >= 2, F.try_divide(pos * n_neg - neg * n_pos, F.sqrt(variance)))
        return F.struct(
            F.lit(c).alias("category"), F.lit(f).alias("left_out"), z.alias("z")
        )

    stems = apply_text_udf("text", distinct_stems, pa.list_(pa.string()))
    by_stem = sample.select("fold", *names, F.explode(stems).alias("stem")).groupBy(
        "stem"
    )
    scored = by_stem.agg(*count_exprs).select(
        "stem", F.inline(F.array(*[z_score(*x) for x in category_folds]))
    )
    rank_window = Window.partitionBy("category", "left_out").orderBy(
        F.desc("z"), "stem"
    )
    ranked = scored.filter(F.col("z") >= _MIN_ASSOCIATION).select(
        F.row_number().over(rank_window).alias("rank"), "stem", "category", "left_out"
    )
    return ranked.filter(F.col("rank") <= config.max_stems)


def _build_design_matrix(
    sample: DataFrame, vocabulary: list[str]
) -> tuple[SparseBinaryMatrix, pa.Table]:
    """Collect the sample as a sparse document-feature matrix and a table of non-text columns."""

    def extract_feature_indices(texts: pa.Array) -> pa.Array:
        stem_matrix = extract_stem_features(texts, vocabulary)
        offsets = stem_matrix.rows.searchsorted(np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets, stem_matrix.features)

    encoded = sample.withColumn(
        "features",
        apply_text_udf("text", extract_feature_indices, pa.list_(pa.int32())),
    )
    table = encoded.drop("text").toArrow().sort_by("doc_id")
    features = table["features"].combine_chunks()
    row_indices = pc.list_parent_indices(features).to_numpy()
    return (
        SparseBinaryMatrix(len(table), row_indices, features.flatten().to_numpy()),
        table,
    )
