"""Language identification: predict the language whose character model has the lowest cross-entropy.

Even the best model may fit poorly, for example on an unknown language or on noise. Its excess bits
per character over that language's baseline are therefore calibrated into the probability that the
text is in a known language. Calibration uses two-fold cross-validation: every training document is
scored by the models trained on the other fold. Each document provides a positive example (its best
model) and a negative example that simulates an unknown language (its second-best model).
"""

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oxywarn.functions.reshape import union_all
from oxywarn.llm.batches import build_struct_array, sanitize_text
from oxywarn.llm.calibration import Calibration
from oxywarn.llm.corpus import sampling_hash
from oxywarn.llm.kneser_ney import (
    UNIFORM_BITS,
    LanguageModels,
    count_ngrams,
    estimate,
    ngram_reader,
)
from oxywarn.runtime import materialize

UNDETERMINED = "und"

_PREDICTION_TYPE = pa.struct(
    {
        "lang": pa.string(),
        "score": pa.float64(),
        "bits": pa.float64(),
        "rejected": pa.bool_(),
    }
)
_TOP_LANGUAGE_TYPE = pa.struct(
    {"is_best": pa.bool_(), "language": pa.int64(), "steps": pa.int64()}
)

# Cross-entropy is quantized to this resolution, so its histogram does not grow with the table.
_STEPS_PER_BIT = 1024


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training settings for the identifier. Both the models and the calibration use every document.

    Attributes:
        order: Number of characters per n-gram.
        max_common: Maximum number of terms, across all models, sent to the executors. The rest
            are joined, so this affects the query plan but not the result.
        false_rejections: Maximum fraction of calibration documents to reject, rounded up to a
            whole document so that a single outlier cannot disable rejection in a small corpus.
    """

    order: int = 4
    discount: float = 0.75
    max_common: int = 2_000_000
    false_rejections: float = 0.001


@dataclass(frozen=True)
class RejectionRule:
    """Rule for rejecting texts whose best model fits poorly, calibrated on ``n_documents``."""

    usual_bits: np.ndarray
    calibration: Calibration
    threshold: float
    n_documents: int

    def is_known(self, language_idx: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Return the probability of a known language, given the best model's index and ``bits``."""
        return self.calibration.probability(
            (bits - self.usual_bits[language_idx])[:, None]
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models with a calibrated rejection rule."""

    models: LanguageModels
    rejection: RejectionRule

    @property
    def languages(self) -> list[str]:
        return list(self.models.common)

    def identify(self, docs: DataFrame, output_col: str = "verdict") -> DataFrame:
        """Add a struct column ``output_col`` with the prediction for each row's full ``text``.

        ``lang`` is the language with the fewest ``bits`` per character, with ties broken by name.
        ``score`` is the probability that it is correct, and ``rejected`` means no known language
        fits. Null texts and texts without letters are labelled ``und``, scored 0 and rejected. If
        no language was trained, all texts are ``und``, but only those without letters are rejected.
        Duplicate rows and other columns are preserved.
        """
        predict = partial(_predict_languages, self.languages, self.rejection)
        return self.models.measure(docs, output_col, predict, _PREDICTION_TYPE)

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        """Drop the rows that ``identify`` rejects, preserving the input columns."""
        temp_col = f"verdict_{uuid.uuid4().hex}"
        return (
            self.identify(docs, temp_col)
            .filter(~F.col(temp_col)["rejected"])
            .drop(temp_col)
        )


def fit_language_identifier(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageIdentifier:
    """Fit an identifier on the ``text`` and ``lang`` of ``docs``, assigning folds by ``doc_id``.

    Rows with a null ``lang`` or without letters are ignored, and duplicate rows count every time.
    Empty input produces an identifier with no languages. Other columns are ignored.
    """
    reader = ngram_reader(config.order)
    labelled_df = docs.dropna(subset="lang")
    fold = F.pmod(sampling_hash("calibration"), F.lit(2))
    fold_lang_key = F.concat(fold.cast("string"), "lang").alias("part")
    ngram_counts = count_ngrams(
        labelled_df.select(fold_lang_key, sanitize_text().alias("text")), reader
    )
    counts = materialize(ngram_counts, "counts")

    def fit_models(counts_df: DataFrame) -> LanguageModels:
        by_language = counts_df.groupBy(
            F.substr("part", F.lit(2)).alias("lang"), "gram"
        )
        totals_df = by_language.agg(F.sum("count").alias("count"))
        return estimate(totals_df, config.order, config.discount, config.max_common)

    out_of_fold_counts = [
        counts.filter(~counts.part.startswith(str(fold_id))) for fold_id in range(2)
    ]
    # Fit sequentially so the driver holds the collected terms of only one set of models at a time.
    models, *out_of_fold_models = map(fit_models, [counts, *out_of_fold_counts])
    pa.default_memory_pool().release_unused()
    languages = list(models.common)
    if not all(fold_models.common for fold_models in out_of_fold_models):
        no_rejection = RejectionRule(
            np.zeros(len(languages)), Calibration(np.zeros(1), 0.0), 0.0, 0
        )
        return LanguageIdentifier(models, no_rejection)
    top_two_df = union_all(
        _get_top_two_languages(
            labelled_df.filter(fold == fold_id).select("text"), fold_models, languages
        )
        for fold_id, fold_models in enumerate(out_of_fold_models)
    )
    histogram = top_two_df.groupBy(_TOP_LANGUAGE_TYPE.names).count().toArrow()
    rejection = _fit_rejection(histogram, len(languages), config.false_rejections)
    return LanguageIdentifier(models, rejection)


def _predict_languages(
    languages: Sequence[str],
    rejection: RejectionRule,
    entropies: np.ndarray,
    lengths: np.ndarray,
) -> pa.Array:
    has_no_letters = lengths == 0
    if not languages:
        return pa.array(
            [(UNDETERMINED, 0.0, None, x) for x in has_no_letters.tolist()],
            _PREDICTION_TYPE,
        )
    best_idx = entropies.argmin(axis=1)
    bits = entropies.min(axis=1)
    likelihood_ratios = np.exp2((bits[:, None] - entropies) * lengths[:, None])
    known_probability = rejection.is_known(best_idx, bits)
    return build_struct_array(
        _PREDICTION_TYPE,
        np.where(has_no_letters, UNDETERMINED, np.array(languages, object)[best_idx]),
        np.where(
            has_no_letters, 0.0, known_probability / likelihood_ratios.sum(axis=1)
        ),
        pa.array(bits, mask=has_no_letters),
        has_no_letters | (known_probability < rejection.threshold),
    )


def _get_top_two_languages(
    docs: DataFrame, models: LanguageModels, languages: Sequence[str]
) -> DataFrame:
    """Return two rows per text with letters: the best model (``is_best``) and the second best.

    Each row has the model's index in ``languages`` and its bits per character in ``steps``.
    """
    language_indices = [languages.index(language) for language in models.common]

    def select_top_two(entropies: np.ndarray, lengths: np.ndarray) -> pa.Array:
        has_letters = lengths > 0
        # Include a uniform baseline model so there is a second best even with a single language.
        bits = np.full((has_letters.sum(), len(languages) + 1), UNIFORM_BITS)
        bits[:, language_indices] = entropies[has_letters]
        top_indices = np.argsort(bits, axis=1, kind="stable")[:, :2]
        steps = np.rint(
            np.take_along_axis(bits, top_indices, axis=1) * _STEPS_PER_BIT
        ).astype(int)
        is_best = np.tile([True, False], len(bits))
        pairs = build_struct_array(
            _TOP_LANGUAGE_TYPE, is_best, top_indices.ravel(), steps.ravel()
        )
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(2 * has_letters)), pairs)

    scored_df = models.measure(
        docs, "leaders", select_top_two, pa.list_(_TOP_LANGUAGE_TYPE)
    )
    # With a plain ``inline``, Spark would filter out empty lists first by scoring every text again,
    # in a second Python worker per task.
    return scored_df.select(F.inline_outer("leaders")).dropna(subset="is_best")


def _fit_rejection(
    histogram: pa.Table, n_languages: int, false_rejection_rate: float
) -> RejectionRule:
    """Fit the rejection rule from the ``count`` of each distinct ``_get_top_two_languages`` row."""
    histogram = histogram.sort_by(
        [(name, "ascending") for name in _TOP_LANGUAGE_TYPE.names]
    )
    is_best, language_indices, steps, counts = (
        column.to_numpy() for column in histogram.columns
    )
    bits = steps / _STEPS_PER_BIT
    baseline_bits = np.full(
        n_languages + 1, _weighted_median(bits[is_best], counts[is_best])
    )
    for language_idx in np.unique(language_indices[is_best]):
        mask = is_best & (language_indices == language_idx)
        baseline_bits[language_idx] = _weighted_median(bits[mask], counts[mask])

    excess_bits = (bits - baseline_bits[language_indices])[:, None]
    calibration = Calibration.fit(excess_bits, is_best, counts)
    n_documents = int(counts[is_best].sum())
    rank = math.ceil(false_rejection_rate * (n_documents - 1))
    (threshold,) = _values_at_ranks(
        calibration.probability(excess_bits[is_best]), counts[is_best], rank
    )
    return RejectionRule(
        baseline_bits, calibration, min(0.5, float(threshold)), n_documents
    )


def _weighted_median(values: np.ndarray, counts: np.ndarray) -> float:
    return _values_at_ranks(
        values, counts, (counts.sum() - 1) // 2, counts.sum() // 2
    ).mean()


def _values_at_ranks(values: np.ndarray, counts: np.ndarray, *ranks: int) -> np.ndarray:
    """Return the values at the zero-based sorted ``ranks``, treating ``counts`` as frequencies."""
    order = np.argsort(values)
    return values[order][counts[order].cumsum().searchsorted(ranks, side="right")]
